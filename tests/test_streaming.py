"""Streams: final state equals the batch answer, across batches and a restart."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from quarry.streaming import aggregates as agg
from quarry.streaming import jobs, sinks
from tests.oracle import assert_matches_sql, normalized


@pytest.mark.parametrize("name,sql", [
    ("windowed_bank_stats", jobs.WINDOWED_BANK_STATS_SQL),
    ("streaming_bank_totals", jobs.STREAMING_BANK_TOTALS_SQL),
    ("running_word_counts", jobs.RUNNING_WORD_COUNTS_SQL),
    ("word_count_batch_snapshots", jobs.RUNNING_WORD_COUNTS_SQL),
])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_stream_final_state_matches_sql(spark, request, folder, name, sql):
    tables = request.getfixturevalue(folder)
    assert_matches_sql(getattr(jobs, name)(spark, tables), tables, sql)


@pytest.mark.parametrize("name", ["windowed_bank_stats_watermarked", "bank_stats_by_processing_time"])
def test_other_window_streams_cover_every_bank(spark, sf01, name):
    got = getattr(jobs, name)(spark, sf01)
    banks = spark.read.parquet(sf01 + "/bank_accounts.parquet").select("bank_name").distinct()
    assert got.select("bank_name").distinct().count() == banks.count()
    assert set(got.columns) == {"bank_name", "window_start", "window_end", "count", "sum", "avg"}


def _stage(spark, table, parts):
    """Splits a table into several Parquet files in a fresh folder, one per arrival."""
    folder = tempfile.mkdtemp(prefix="quarry-arrivals-")
    df = spark.read.parquet(table).withColumn("_part", F.pmod(F.xxhash64(*spark.read.parquet(table).columns), F.lit(parts)))
    pieces = [df.where(F.col("_part") == i).drop("_part") for i in range(parts)]
    return folder, pieces


def _arrive(piece, folder, i):
    tmp = tempfile.mkdtemp(prefix="quarry-piece-")
    piece.coalesce(1).write.mode("overwrite").parquet(tmp + "/p")
    name = [f for f in os.listdir(tmp + "/p") if f.endswith(".parquet")][0]
    os.replace(f"{tmp}/p/{name}", f"{folder}/part-{i}.parquet")


def test_windowed_stats_survive_a_restart(spark, sf01):
    table = sf01 + "/bank_accounts.parquet"
    folder, pieces = _stage(spark, table, 3)
    out = tempfile.mkdtemp(prefix="quarry-out-") + "/w"
    ckpt = out + "-ckpt"
    _arrive(pieces[0], folder, 0)
    _arrive(pieces[1], folder, 1)
    q = jobs.windowed_bank_stats_job(spark, folder, out, ckpt, trigger={"availableNow": True})
    q.awaitTermination(300)
    _arrive(pieces[2], folder, 2)
    q = jobs.windowed_bank_stats_job(spark, folder, out, ckpt, trigger={"availableNow": True})
    q.awaitTermination(300)
    got = sinks.latest_rows(spark, out, jobs.WINDOW_KEYS)
    want = agg.windowed_bank_stats(spark.read.parquet(table))
    assert normalized(got.collect()) == normalized(want.select(*got.columns).collect())


def test_word_snapshots_survive_a_restart(spark, sf01):
    table = sf01 + "/corpus_lines.parquet"
    folder, pieces = _stage(spark, table, 2)
    prefix = tempfile.mkdtemp(prefix="quarry-out-") + "/snap"
    _arrive(pieces[0], folder, 0)
    q = jobs.word_count_snapshots_job(spark, folder, prefix, prefix + ".ckpt", trigger={"availableNow": True})
    q.awaitTermination(300)
    _arrive(pieces[1], folder, 1)
    q = jobs.word_count_snapshots_job(spark, folder, prefix, prefix + ".ckpt", trigger={"availableNow": True})
    q.awaitTermination(300)
    got = jobs.read_word_count_snapshot(spark, prefix)
    want = agg.running_word_counts(spark.read.parquet(table))
    assert normalized(got.collect()) == normalized(want.collect())


def test_running_counts_hand_worked(spark):
    lines = spark.createDataFrame([("a b a",), ("b  c",)], "line string")
    got = {r.word: r["count"] for r in agg.running_word_counts(lines).collect()}
    assert got == {"a": 2, "b": 2, "c": 1, "": 1}


def test_windows_hand_worked(spark):
    rows = [("k", 10.0, "2020-01-01 00:00:05"), ("k", 30.0, "2020-01-01 00:00:59"),
            ("k", 7.0, "2020-01-01 00:01:00"), (None, 4.0, "2020-01-01 00:00:10")]
    df = spark.createDataFrame(rows, "bank_name string, balance double, t string") \
        .withColumn("arrived_at", F.to_timestamp("t"))
    got = {(r.bank_name, r.window_start.minute): (r["count"], r.sum, r.avg)
           for r in agg.windowed_bank_stats(df).collect()}
    assert got == {("k", 0): (2, 40.0, 20.0), ("k", 1): (1, 7.0, 7.0), (None, 0): (0, 4.0, 4.0)}


def test_emit_updates_runs_on_a_builtin_sink(spark, sf01):
    stream = jobs.stream_parquet(spark, sf01, jobs.ACCOUNT_STREAM_SCHEMA, glob="bank_accounts.parquet")
    ckpt = tempfile.mkdtemp(prefix="quarry-emit-") + "/c"
    query = sinks.emit_updates(agg.bank_totals(stream), sink="noop", mode="complete",
                               every="1 second", checkpoint=ckpt)
    try:
        query.processAllAvailable()
        assert query.lastProgress is not None
    finally:
        query.stop()


def test_watermark_drops_rows_far_behind(spark, sf01):
    table = sf01 + "/bank_accounts.parquet"
    rows = spark.read.parquet(table).withColumn("_i", F.col("_metadata.row_index"))
    total = rows.count()
    folder = tempfile.mkdtemp(prefix="quarry-arrivals-")
    parts = 6
    for i in range(parts):
        piece = rows.where((F.col("_i") * parts / total).cast("int") == i).drop("_i")
        _arrive(piece, folder, i)
    outs = {}
    for label, mark in (("plain", None), ("marked", "10 minutes")):
        out = tempfile.mkdtemp(prefix="quarry-out-") + "/w"
        q = jobs.windowed_bank_stats_job(spark, folder, out, out + "-ckpt", watermark=mark,
                                         trigger={"availableNow": True}, max_files_per_trigger=1)
        q.awaitTermination(300)
        outs[label] = {(r.bank_name, r.window_start): r.sum
                       for r in sinks.latest_rows(spark, out, jobs.WINDOW_KEYS).collect()}
    plain, marked = outs["plain"], outs["marked"]
    assert set(marked) <= set(plain)
    # Some rows stamped hours before their neighbours arrive after the watermark passed them.
    assert marked != plain


def test_file_jobs_resume_without_losing_or_repeating_rows(spark, scratch):
    # Made-up feed lines and account records.
    def feed():
        return jobs.feed_sales_totals(spark, f"{scratch}/feed", f"{scratch}/totals",
                                      f"{scratch}/bad", f"{scratch}/feed-state").collect()

    def put(rows, folder):
        spark.createDataFrame([(r,) for r in rows], "line string").coalesce(1).write.mode("append").text(
            f"{scratch}/{folder}")

    put(["Store,Dept,Date,Sales,Holiday", "1,2,2010-02-05,10.5,FALSE", "broken,line"], "feed")
    assert [tuple(r) for r in feed()] == [(1, 1, 10.5, "2010-02-05")]
    put(["1,3,2010-02-12,NaN,TRUE\r", "x,3,2010-02-12,2,TRUE"], "feed")
    assert {tuple(r) for r in feed()} == {(1, 2, 10.5, "2010-02-12"), (None, 1, 2.0, "2010-02-12")}
    assert [r.value for r in spark.read.text(f"{scratch}/bad").collect()] == ["broken,line"]

    def load():
        return sorted(r.account_id for r in jobs.load_new_accounts(
            spark, f"{scratch}/accounts", f"{scratch}/table", f"{scratch}/account-state").collect())

    put(["1,a,b,2.5,s,c,01/02/1983,k", "2,a,b,2.5,s,c,01/02/1983,k"], "accounts")
    assert load() == [1, 2]
    put(["2,a,b,2.5,s,c,01/02/1983,k", "3,a,b,2.5,s,c,01/02/1983,k"], "accounts")
    assert load() == [1, 2, 3]
