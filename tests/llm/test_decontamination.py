"""Benchmark passages: planted ones are found, with edits too, and clean documents are not."""

import random
from collections import Counter

from quarry.llm.decontamination import benchmark_leaks, benchmark_matches
from tests.llm.conftest import prose


def test_finds_exact_and_slightly_edited_passages(spark):
    item, other = prose(1, 60), prose(2, 30)
    edited = item.split()
    edited[-2] = "changed"
    docs = spark.createDataFrame([
        (1, prose(10, 200) + " " + item + " " + prose(11, 90)), (2, item.upper().replace(" ", ", ")),
        (3, prose(12, 40) + " " + " ".join(edited)), (4, " ".join(item.split()[:30])),
        (5, prose(13, 400)), (6, None), (7, ""), (8, other + "\n" + other), (9, "tiny one"),
        (None, item)], "doc_id long, text string")
    items = spark.createDataFrame([(1, item), (2, other), (3, None), (4, ""), (5, "Tiny one!")],
                                  "item_id long, text string")
    got = {(r.doc_id, r.item_id): (r.start, round(r.similarity, 2))
           for r in benchmark_matches(docs, items).collect()}
    assert got.keys() == {(1, 1), (2, 1), (3, 1), (8, 2), (9, 5)}
    assert got[1, 1] == (200, 1.0) and got[2, 1] == (0, 1.0) and got[8, 2][0] == 0
    assert 0.8 <= got[3, 1][1] < 1


def test_finds_every_verbatim_passage(spark, sf01):
    texts = {name: spark.read.parquet(f"{sf01}/{name}.parquet").collect()
             for name in ("documents", "benchmark")}
    expected = {(d.doc_id, b.item_id) for b in texts["benchmark"] for d in texts["documents"]
                if d.text and b.text in d.text}
    got = {(r.doc_id, r.item_id) for r in benchmark_leaks(spark, sf01).collect()}
    assert got == expected and got


def test_odd_and_empty_tables(spark, odd_documents):
    items = spark.createDataFrame([(1, "same text here")], "item_id long, text string")
    assert [r.doc_id for r in benchmark_matches(odd_documents, items).collect()] == [5]
    assert benchmark_matches(odd_documents, items.limit(0)).count() == 0
    assert benchmark_matches(odd_documents.limit(0), items).count() == 0


def _best_similarity(doc: list, item: list, items: list) -> float:
    """Highest weighted shingle similarity of ``item`` and any window of ``doc`` as long as it."""
    def shingles(words):
        return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}

    held = Counter(s for other in items for s in shingles(other))
    own, best = shingles(item), 0.0
    for start in range(len(doc)):
        window = shingles(doc[start:start + len(item)])
        both, either = (sum(1 / held.get(s, 1) for s in part) for part in (own & window, own | window))
        best = max(best, both / either)
    return best


def test_finds_what_comparing_every_window_finds(spark):
    draw = random.Random(4)
    items = [[f"w{draw.randrange(100_000)}" for _ in range(n)] for n in range(46, 66)]
    docs = []
    for item in items * 12:
        edited, n = list(item), draw.randint(1, 7)
        for place in draw.choice([[0], [len(item) - n], [draw.randrange(5, 35)], [0, len(item) - 3]]):
            put_in = draw.choice([n, n, n, 0, 2 * n])
            edited[place:place + n] = [f"new{draw.randrange(100_000)}" for _ in range(put_in)]
        around = [[f"x{draw.randrange(100_000)}" for _ in range(30)] for _ in range(2)]
        docs.append(around[0] + edited + around[1])
    expected = {}
    for i, doc in enumerate(docs):
        similarity = _best_similarity(doc, items[i % len(items)], items)
        if similarity >= 0.8 - 1e-9:
            expected[i, i % len(items)] = round(similarity, 6)
    got = benchmark_matches(
        spark.createDataFrame([(i, " ".join(d)) for i, d in enumerate(docs)], "doc_id long, text string"),
        spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string"))
    assert {(r.doc_id, r.item_id): round(r.similarity, 6) for r in got.collect()} == expected
    assert 50 < len(expected) < len(docs)
