"""Text functions against a direct Python statement of their rules, on random text."""

from __future__ import annotations

import re
import statistics

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.functions.text import mean_word_length, median_word_length, normalized_tokens

# Random text drawn from letters, digits, punctuation, spaces, tabs, line breaks and
# letters outside ASCII.
ALPHABET = "abcXYZ 09.,'-\t\n\r éßİK"
texts = st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=40)),
                 min_size=1, max_size=30)


def _tokens(text: str, join_lines: bool) -> list[str]:
    low = text.lower()
    if join_lines:
        low = re.sub(r"[\r\n]", " ", low)
    kept = re.sub(r"[^a-z ]", "", low)
    return [t for t in kept.split(" ") if t]


def _lengths(text: str) -> list[int]:
    return [len(w) for w in text.split(" ")]


@settings(max_examples=8, deadline=None)
@given(texts)
def test_word_lengths_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "text string")
    rows = df.select("text", mean_word_length("text").alias("m"),
                     median_word_length("text").alias("d")).collect()
    for row in rows:
        if row.text is None:
            assert row.m is None and row.d is None
            continue
        lens = _lengths(row.text)
        assert abs(row.m - sum(lens) / len(lens)) < 1e-12
        assert row.d == float(statistics.median(lens))


@settings(max_examples=8, deadline=None)
@given(texts, st.booleans())
def test_tokens_match_python(spark, values, join_lines):
    df = spark.createDataFrame([(v,) for v in values], "text string")
    rows = df.select("text", normalized_tokens(F.col("text"), join_lines).alias("t")).collect()
    for row in rows:
        if row.text is None:
            assert row.t is None
        else:
            assert row.t == _tokens(row.text, join_lines)


def _fields(line: str) -> list[str]:
    if line.endswith("\r"):
        line = line[:-1]
    line = line.rstrip(",")
    return [] if line == "" else line.split(",")


# Random feed lines made up for the test: fields, commas, quotes, spaces and carriage returns.
feed_lines = st.lists(st.text(alphabet='Store1,2."NA \rTRUE', max_size=30), min_size=1, max_size=30)


@settings(max_examples=8, deadline=None)
@given(feed_lines)
@example(["a,,\r\r", "a\r\r", "Store,x\r", ",,,", "a,\r,", "\r"])
def test_feed_fields_match_python(spark, values):
    from quarry.sources.delimited import with_feed_fields
    df = spark.createDataFrame([(v,) for v in values], "line string")
    rows = with_feed_fields(df).collect()
    for row in rows:
        want = _fields(row.line)
        assert row.fields == want and row.n_fields == len(want)
        assert row.is_header == (bool(want) and want[0] == "Store")
