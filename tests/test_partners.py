"""Items that share most baskets, against counting every pair."""

from collections import Counter
from itertools import permutations
from random import Random

import pyarrow as pa
import pytest

from quarry.operators import partners


def every_pair(baskets: list, k: int) -> list:
    pairs, found = Counter(p for b in baskets for p in permutations(b, 2)), []
    for item in sorted({a for a, _ in pairs}):
        best = sorted((-n, b) for (a, b), n in pairs.items() if a == item)[:k]
        found += [(item, rank, b, -n) for rank, (n, b) in enumerate(best, 1)]
    return found


@pytest.mark.parametrize("items,number", [(30, 400), (3000, 150)])
def test_blocks_match_every_pair(monkeypatch, items, number):
    monkeypatch.setattr(partners, "STEP", 500)  # so that frequent items are counted in several steps
    draw = Random(1)
    baskets = [draw.sample(range(items), draw.randint(2, 25)) for _ in range(number)]
    got = []
    for block in range(4):
        own = [b for b in baskets if any(i % 4 == block for i in b)]
        table = partners._block_partners(pa.array(own, pa.list_(pa.int32())), block, 4, 5)
        got += zip(*(table[c].to_pylist() for c in table.column_names))
    assert sorted(got) == every_pair(baskets, 5)


def test_one_basket_goes_to_each_block_once(spark):
    baskets = [[0, 1, 2, 3], [1, 2], [4], [2, 3, 0]]
    content = spark.createDataFrame([(b, i) for b, items in enumerate(baskets) for i in items], "basket int, item int")
    assert sorted(map(tuple, partners.top_partners(content, 2).collect())) == every_pair(baskets, 2)
    assert partners.top_partners(content.limit(0), 2).count() == 0
