"""Which items occur together in most baskets, without listing the pairs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpointed

# Items in the baskets for each block of items that is counted by one task.
BLOCK_ITEMS = 500_000
# Items looked up at once while a very frequent item is counted.
STEP = 1 << 20


def top_partners(content: DataFrame, k: int) -> DataFrame:
    """``item, rank, other, n``: the ``k`` others that share most baskets with each item.

    ``content(basket, item)`` holds distinct rows with items numbered from 0; ties
    go to the smaller number. The items are divided into blocks. Each basket
    goes once to every block that it has an item of, and a block's task counts
    the partners of one item after the other. So pairs are neither shuffled nor
    kept, and a task holds no more than the baskets of its block.
    """
    baskets = checkpointed(content.groupBy("basket").agg(F.collect_list("item").alias("items"))
                           .where(F.size("items") > 1).select("items"))
    n = baskets.agg(F.sum(F.size("items"))).first()[0] or 0
    blocks = max(3 * content.sparkSession.sparkContext.defaultParallelism, n // BLOCK_ITEMS)

    def count(key: tuple, table: pa.Table) -> pa.Table:
        return _block_partners(table["items"].combine_chunks(), key[0].as_py(), blocks, k)

    dealt = baskets.select(F.explode(F.array_distinct(F.transform("items", lambda i: i % blocks))).alias("block"),
                           "items")
    return dealt.groupBy("block").applyInArrow(count, "item int, rank int, other int, n long")


def _block_partners(baskets: pa.ListArray, block: int, blocks: int, k: int) -> pa.Table:
    items, lengths = baskets.flatten().to_numpy(), baskets.value_lengths().to_numpy().astype(np.int64)
    starts, size = np.cumsum(lengths) - lengths, int(items.max()) + 1
    own = np.flatnonzero(items % blocks == block)
    own = own[np.argsort(items[own], kind="stable")]
    numbers, first = np.unique(items[own], return_index=True)
    holders = np.split(np.searchsorted(starts, own, side="right") - 1, first[1:])
    found = []
    for item, rows in zip(numbers, holders):
        others, n = _counts(items, starts[rows], lengths[rows], size)
        others, n = others[others != item], n[others != item]
        if len(n) > k:
            least = np.partition(n, -k)[-k]
            above = np.flatnonzero(n > least)
            best = np.concatenate([above, np.flatnonzero(n == least)[:k - len(above)]])
            others, n = others[best], n[best]
        order = np.lexsort((others, -n))
        found.append((np.full(len(n), item), np.arange(1, len(n) + 1), others[order], n[order]))
    columns = [np.concatenate(x) for x in zip(*found)]
    return pa.table([pa.array(x.astype(t)) for x, t in zip(columns, ("int32", "int32", "int32", "int64"))],
                    names=["item", "rank", "other", "n"])


def _counts(items: np.ndarray, starts: np.ndarray, lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The items of some baskets in ascending order, and in how many of them each occurs."""
    ends = np.cumsum(lengths)

    def taken(a: int, b: int) -> np.ndarray:
        before = ends[a:b] - lengths[a:b]
        return items[np.repeat(starts[a:b] - before, lengths[a:b]) + np.arange(before[0], ends[b - 1])]

    if ends[-1] < max(size, 1000):
        return np.unique(taken(0, len(ends)), return_counts=True)
    cuts = np.unique([0, *np.searchsorted(ends, np.arange(STEP, ends[-1], STEP)), len(ends)])
    counts = np.zeros(size, dtype=np.int64)
    for a, b in zip(cuts, cuts[1:]):
        counts += np.bincount(taken(a, b), minlength=size)
    found = np.flatnonzero(counts)
    return found, counts[found]
