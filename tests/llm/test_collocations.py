"""Phrase statistics against direct counting of every phrase."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa

from quarry.llm import collocations as c
from quarry.llm.collocations import collocations
from quarry.llm.staging import BATCH_CONF

TO_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(rows, longest: int, least: int) -> set:
    """Counts each phrase at each place, and each cut of it."""
    total, f = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(TO_LOWER)):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            f.update((lang, *words[i:j]) for i in range(len(words))
                     for j in range(i + 1, min(i + longest, len(words)) + 1))
    frequent = {g: a for g, a in f.items() if len(g) > 2 and a >= least}
    inside = {(g[0], *g[i:j]) for g, a in frequent.items() for i in range(1, len(g))
              for j in range(i + 2, len(g) + 1) if j - i < len(g) - 1 and a >= f[(g[0], *g[i:j])]}
    out = set()
    for (lang, *words), a in frequent.items():
        if (lang, *words) not in inside:
            parts = [(f[(lang, *words[:k])], f[(lang, *words[k:])]) for k in range(1, len(words))]
            score, k = min((1000 * a * total[lang] // (l * r), k) for k, (l, r) in enumerate(parts))
            out.add((lang, " ".join(words), a, *parts[k], total[lang], score))
    return out


def test_matches_direct_counting(spark, sf001, odd_documents):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("lang", "text")
    rows = docs.unionByName(odd_documents.select("lang", "text")).unionByName(spark.createDataFrame(
        [("en", "New York\tCity,new  york city! NEW york city\x0bnew york; city"),
         (None, "\x1cé\xa0x \x1cé\xa0x a\r\na a"), ("en", "a a a a a a a a")] * 3, "lang string, text string"))
    for least in (2, 5):
        got = {tuple(r) for r in collocations(rows, longest=4, least=least).collect()}
        assert got == brute_force(rows.collect(), 4, least)


def test_long_texts_are_cut_between_pieces(spark, monkeypatch):
    text = b"one two three. four five, six " * 50
    monkeypatch.setattr(c, "_BLOCK", 100)
    parts = list(c._parts(text))
    assert b"".join(parts) == text and len(parts) > 5
    assert all(p.rstrip(b" ")[-1:] in b".," for p in parts[:-1])


def test_texts_and_grams_pass_in_small_batches(spark, odd_documents):
    spark.conf.unset(BATCH_CONF)
    collocations(odd_documents.limit(0))
    assert spark.conf.get(BATCH_CONF) == "4m"

    frequent = np.full(c._PAIR_BITS // 8 + 4096, 255, np.uint8)
    texts = pa.RecordBatch.from_pydict({"lang": ["en"], "text": ["a b c d e f " * 20_000]})
    grams = list(c._longest_grams(frequent, 5)([texts]))
    assert sum(g.num_rows for g in grams) == 6 * 20_000 - 1
    assert max(g.num_rows for g in grams) <= 40_000
    assert grams[-1].column(1)[-1].as_py() == "e f"


def test_scores_of_large_counts_are_exact(spark):
    a, n, l, r = 9_000_000_000, 16_000_000_000_000, 9_100_000_000, 9_200_000_000
    got = spark.range(1).selectExpr(c.SCORE.format(a=f"{a}L", n=f"{n}L", l=f"{l}L", r=f"{r}L")).first()[0]
    assert got == 1000 * a * n // (l * r)


def test_empty_table(spark, odd_documents):
    assert collocations(odd_documents.limit(0)).count() == 0
