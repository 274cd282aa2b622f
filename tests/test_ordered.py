"""Positions, running totals and dense ranks with a group holding most rows."""

from __future__ import annotations

import random

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from grantlake.operators import ordered


def sample_frame(spark, n_hot=3000, n_small=200, seed=3):
    rng = random.Random(seed)
    rows = [("hot", f"k{i:05d}", float(rng.randint(0, 50))) for i in range(n_hot)]
    rows += [(f"g{i % 17}", f"s{i:05d}", float(rng.randint(0, 50))) for i in range(n_small)]
    rows += [(None, f"n{i:05d}", float(rng.randint(0, 5))) for i in range(40)]
    return spark.createDataFrame(rows, "g string, k string, v double"), pd.DataFrame(rows, columns=["g", "k", "v"])


def test_running_totals_match_window(spark):
    df, pdf = sample_frame(spark)
    out = ordered.running_totals(df, ["g"], [F.col("v").desc(), F.col("k").asc()], ["v"], num_partitions=8)
    got = {(r.g, r.k): (r._pos, r._run_v) for r in out.collect()}
    pdf = pdf.assign(g=pdf.g.fillna("<null>")).sort_values(["g", "v", "k"], ascending=[True, False, True])
    pdf["pos"] = pdf.groupby("g").cumcount() + 1
    pdf["run"] = pdf.groupby("g")["v"].cumsum()
    for row in pdf.itertuples():
        key = (None if row.g == "<null>" else row.g, row.k)
        assert got[key] == (row.pos, row.run)


def test_hot_group_spans_partitions(spark):
    df, _ = sample_frame(spark)
    ranged = df.repartitionByRange(8, F.col("g").asc_nulls_first(), F.col("v"), F.col("k"))
    per_partition = ranged.where(F.col("g") == "hot").groupBy(F.spark_partition_id()).count().count()
    assert per_partition > 1


def test_dense_ranks(spark):
    df, pdf = sample_frame(spark)
    out = ordered.dense_ranks(df.where(F.col("g").isNotNull()), ["g"], "v", num_partitions=8)
    got = {(r.g, r.k): r.rank for r in out.collect()}
    pdf = pdf.dropna(subset=["g"])
    pdf["rank"] = pdf.groupby("g")["v"].rank(method="dense", ascending=False).astype(int)
    assert got == {(r.g, r.k): r.rank for r in pdf.itertuples()}


def test_median_positions(spark):
    df, pdf = sample_frame(spark)
    out = ordered.value_at_positions(
        df, ["g"], "v", ["k"],
        {"lo": F.floor((F.col("_n") + 1) / 2), "hi": F.floor(F.col("_n") / 2) + 1},
        num_partitions=8,
    )
    got = {r.g: ((r.lo + r.hi) / 2, r._n) for r in out.collect()}
    want = pdf.assign(g=pdf.g.where(pdf.g.notna(), None)).groupby("g", dropna=False)["v"].agg(["median", "count"])
    for g, row in want.iterrows():
        key = None if pd.isna(g) else g
        assert got[key] == (row["median"], row["count"])


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_positions_with_a_column_outside_the_sort(spark, reuse):
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        rows = spark.range(200_000).select(
            (F.col("id") % 3).alias("g"), F.xxhash64("id").alias("v"), F.concat(F.lit("note "), "id").alias("note")
        )
        placed = ordered.running_totals(rows, ["g"], [F.col("v").asc()], num_partitions=7)
        plain = F.row_number().over(Window.partitionBy("g").orderBy("v"))
        assert placed.withColumn("_plain", plain).where("_pos <> _plain").count() == 0
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
