"""Session helpers: shared folder, fresh output folders, reliable checkpoints."""

from __future__ import annotations

import os

from quarry.session import build_session, checkpointed, new_output_dir, shared_dir, table_path


def test_shared_folder_and_outputs(spark):
    folder = shared_dir(spark)
    assert folder and folder == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    a, b = new_output_dir(spark, "x"), new_output_dir(spark, "x")
    assert a != b and a.startswith(folder) and not os.path.exists(a)


def test_checkpointed_cuts_lineage(spark):
    df = spark.range(10).selectExpr("id * 2 AS v")
    cut = checkpointed(df)
    assert sorted(r.v for r in cut.collect()) == list(range(0, 20, 2))
    assert "Range" not in cut._jdf.queryExecution().optimizedPlan().toString()


def test_build_session_returns_the_running_session(spark):
    assert build_session() is not None
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
    assert table_path("/data", "reviews") == "/data/reviews.parquet"
