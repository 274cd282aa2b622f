"""Staging intermediate results in the shared checkpoint folder."""

from __future__ import annotations

import os

from grantlake import session


def local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def test_stage_writes_once_and_reads_back(spark):
    df = spark.range(100).withColumnRenamed("id", "n")
    staged, location = session.stage(df)
    assert location is not None and location.startswith(session.checkpoint_dir(spark).rstrip("/"))
    assert os.path.isdir(local(location))
    assert "FileScan parquet" in staged._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.n for r in staged.collect()) == list(range(100))
    session.drop_stage(spark, staged, location)
    assert not os.path.exists(local(location))


def test_cut_lineage_returns_the_same_rows(spark):
    df = spark.range(10).selectExpr("id * 2 AS n")
    assert sorted(r.n for r in session.cut_lineage(df).collect()) == [i * 2 for i in range(10)]
    assert sorted(r.n for r in session.cut_lineage(df, persist_fallback=False).collect()) == [i * 2 for i in range(10)]


def test_job_folders_are_fresh_and_shared(spark):
    a, b = session.job_folder(spark, "run"), session.job_folder(spark, "run")
    assert a != b
    assert a.startswith(session.checkpoint_dir(spark).rstrip("/"))
