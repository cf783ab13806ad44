"""Similar groups against a comparison of all pairs."""

import random
import re

import pytest

from quarry.llm import jaccard_groups
from quarry.llm.components import connected_components
from quarry.llm.jaccard_groups import near_duplicate_classes, similar_groups
from tests.llm.conftest import prose


def components_by_hand(rows, size, percent):
    """Sorted (doc_id, set size, least reachable id) from all pairs of documents."""
    sets = []
    for doc, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        w = re.findall(r"[^\x20\x09-\x0D]+", lower)
        shingles = {tuple(w[i:i + size]) for i in range(len(w) - size + 1)}
        sets.append((doc, shingles or ({tuple(w)} if w else set())))
    least = {doc: doc for doc, _ in sets}

    def root(x):
        while least[x] != x:
            x = least[x]
        return x

    for i, (a, x) in enumerate(sets):
        for b, y in sets[:i]:
            if x and y and min(len(x), len(y)) * 100 >= percent * max(len(x), len(y)) \
                    and 100 * len(x & y) >= percent * len(x | y):
                ra, rb = root(a), root(b)
                least[max(ra, rb)] = min(ra, rb)
    return sorted((doc, len(s), root(doc)) for doc, s in sets)


@pytest.mark.parametrize("size,percent", [(4, 85), (5, 80), (1, 50)])
def test_matches_all_pairs(spark, size, percent):
    rows, base = [], prose(1, 300).split()
    for i in range(40):  # a chain of small edits, and copies with other letter case and spaces
        base[(i * 37) % 300] = f"edit{i}"
        rows.append((100 - i, " ".join(base)))
    rows += [(i, prose(i, 50 + i)) for i in range(200, 230)]
    rows += [(300, prose(205, 255).upper()), (301, prose(205, 255)), (302, "one two"),
             (303, "One  TWO\n"), (304, "two one"), (305, None), (306, ""), (307, " \t"),
             (308, prose(206, 206) + " more")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = similar_groups(docs, size, percent).collect()
    assert sorted(tuple(r) for r in got) == components_by_hand(rows, size, percent)


def test_family_of_half_alike_copies_in_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(jaccard_groups, "BLOCK_SHINGLES", 2000)
    draw, base, rows = random.Random(5), prose(1, 120).split(), []
    for doc in range(150):
        words = list(base)
        for _ in range(draw.randrange(12)):
            words[draw.randrange(120)] = f"edit{draw.randrange(9)}"
        rows.append((doc, " ".join(words)))
    draw.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    expected = components_by_hand(rows, 4, 85)
    assert 10 < len({root for _, _, root in expected}) < 140
    assert sorted(tuple(r) for r in similar_groups(docs, 4, 85).collect()) == expected


def test_whole_small_table_matches(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet")
            .select("doc_id", "text").collect()]
    got = near_duplicate_classes(spark, sf001).collect()
    assert sorted(tuple(r) for r in got) == components_by_hand(rows, 4, 85)


def test_odd_rows(spark, odd_documents):
    got = {(r.doc_id, r.n_shingles, r.component_id) for r in similar_groups(odd_documents).collect()}
    assert {(5, 1, 5), (2, 0, 2), (3, 0, 3), (9, 0, 9)} <= got and len(got) == 7
    assert similar_groups(odd_documents.limit(0)).count() == 0
    no_id = spark.createDataFrame([(None, "a b"), (4, "a b")], "doc_id long, text string")
    assert {(r.doc_id, r.component_id) for r in similar_groups(no_id).collect()} == {
        (None, None), (4, 4)}


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 30)] + [(100, i) for i in range(101, 140)]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.component for r in got} == {1, 100} and len(got) == 70
