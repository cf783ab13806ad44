"""Passage removal against a direct comparison of all windows."""

import re

import pytest

from quarry.llm.substring_dedup import (DIFFERENCE_COVERS, passage_removal_digests,
                                        remove_repeated_passages)
from tests.llm.conftest import prose


def removed_by_hand(rows, window):
    """(doc_id, kept text, words, removed) of each row, from a dictionary of all windows."""
    words = [(doc, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for doc, text in rows]
    first = {}
    for doc, w in words:
        for i in range(len(w) - window + 1):
            key = tuple(w[i:i + window])
            first[key] = min(doc, first.get(key, doc))
    out = []
    for doc, w in words:
        gone = set()
        for i in range(len(w) - window + 1):
            if first[tuple(w[i:i + window])] < doc:
                gone.update(range(i, i + window))
        out.append((doc, " ".join(x for i, x in enumerate(w) if i not in gone), len(w), len(gone)))
    return sorted(out)


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_covers_have_every_difference(period):
    cover = DIFFERENCE_COVERS[period]
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize("window", [5, 12, 50])
@pytest.mark.parametrize("sieve_bits", [8, 28])
def test_matches_direct_comparison(spark, window, sieve_bits):
    passage, near = prose(99, window), prose(98, 3 * window)
    rows = [(i, prose(i, 10 * i) + "\n" + " ".join(passage.split()[i % 2:]) + "  " + prose(i + 50, i))
            for i in range(12)]
    rows += [(20, near), (21, near + " tail"), (22, near.replace(near.split()[window], "x")),
             (23, near), (24, None), (25, ""), (26, "echo " * 200), (27, "echo " * 90), (3, near)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = remove_repeated_passages(docs, window, sieve_bits=sieve_bits).collect()
    assert sorted(tuple(r) for r in got) == removed_by_hand(rows, window)


def test_whole_small_table_matches(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet")
            .select("doc_id", "text").collect()]
    got = passage_removal_digests(spark, sf001).select("doc_id", "n_words", "n_removed").collect()
    expected = [(d, n, gone) for d, _, n, gone in removed_by_hand(rows, 50)]
    assert sorted(tuple(r) for r in got) == expected
    assert sum(gone for *_, gone in expected) > 0


def test_odd_rows_and_clashing_columns(spark, odd_documents):
    got = remove_repeated_passages(odd_documents.withColumn("n_words", odd_documents.lang))
    assert got.columns == [*odd_documents.columns, "n_words", "n_removed"]
    assert got.count() == odd_documents.count()
    assert remove_repeated_passages(odd_documents.limit(0)).count() == 0
    no_id = spark.createDataFrame([(None, prose(1, 60)), (4, prose(1, 60))],
                                  "doc_id long, text string")
    assert [r.n_removed for r in remove_repeated_passages(no_id).collect()] == [0, 0]
