"""Spelling variants against a comparison of every two words."""

import re
import zlib
from collections import Counter

from pyspark.sql import functions as F

from quarry.llm.spelling_variants import document_word_forms, group_variants, letter_runs

TO_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_force(counts: dict, times: int = 10) -> set:
    out = {}
    for word, n in counts.items():
        near = sorted((-counts[x], x) for x in counts if abs(len(x) - len(word)) < 2 and one_apart(x, word))
        form = near[0][1] if near and -near[0][0] >= times * n else None
        out[word] = [form, n, len(near), counts.get(form)]
    rows = set()
    for word, (form, *rest) in out.items():
        root = word
        while out[root][0]:
            root = out[root][0]
        rows.add((word, form, root, *rest))
    return rows


def test_made_up_words(spark):
    counts = {"letters": 2000, "leters": 150, "letter": 150, "leterz": 12, "eterz": 1, "lettres": 7, "étude": 30,
              "etude": 3, "éétude": 300, "a": 1, "": 5, "aaaa": 4, "aaa": 40, "b": 10, "stop": 1, "spot": 10}
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert {tuple(r) for r in group_variants(words).collect()} == brute_force(counts)
    assert group_variants(words.limit(0)).count() == 0


def test_documents_table(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    counts = Counter()
    for doc_id, text in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = run.translate(TO_LOWER)
            h = zlib.crc32(f"{doc_id}:{run}".encode())
            at = h % len(run)
            counts[run[:at] + run[at + 1:] if h % 31 == 0 else run] += 1
    # Words of nine letters or more keep the comparison of all pairs short.
    counts = {w: n for w, n in counts.items() if len(w) >= 9 and n >= 2}
    got = {tuple(r) for r in document_word_forms(spark, sf001, shortest=9).collect()}
    assert got == brute_force(counts)


def test_runs_of_odd_texts(spark):
    df = spark.createDataFrame([("ÀB×c d_e\nÉÿĀz",), ("",), (None,)], "text string")
    assert [r[0] for r in df.select(letter_runs(F.col("text"))).collect()] == [
        ["Àb×c", "d", "e", "Éÿ", "z"], [], None]
