"""Approximate reports stay within their stated error against exact answers."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from grantlake.operators import analytics
from grantlake.sources.tables import read_tables


def test_distinct_beneficiaries_estimate(spark, sf_medium):
    t = read_tables(spark, sf_medium)
    estimate = analytics.approx_distinct_beneficiaries(t.aiuti)
    exact = (
        t.aiuti.where(F.col("CAR").isNotNull())
        .groupBy("CAR", "ANNO")
        .agg(F.count_distinct("CODICE_FISCALE_BENEFICIARIO").alias("exact"))
    )
    joined = estimate.join(exact, ["CAR", "ANNO"], "full")
    assert joined.where(F.col("exact").isNull() | F.col("beneficiaries_estimate").isNull()).count() == 0
    small_wrong = joined.where((F.col("exact") < 100) & (F.col("beneficiaries_estimate") != F.col("exact"))).count()
    far = joined.where(F.abs(F.col("beneficiaries_estimate") - F.col("exact")) > 0.05 * F.col("exact")).count()
    assert (small_wrong, far) == (0, 0)


def test_median_rank_error(spark, sf_medium):
    t = read_tables(spark, sf_medium)
    conc = analytics.region_concessions(t.aiuti, t.componenti, t.strumenti).fillna({"region": "<none>"})
    approx = analytics.approx_median_grant_size(t.aiuti, t.componenti, t.strumenti).fillna({"region": "<none>"})
    w = Window.partitionBy("region").orderBy("aid", "COR")
    ranked = conc.withColumn("pos", F.row_number().over(w)).withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("region")))
    within = (
        ranked.join(approx, "region")
        .where(F.col("aid") == F.col("approx_median_aid"))
        .where(F.abs(F.col("pos") - (F.col("n") + 1) / 2) <= F.greatest(F.lit(1.0), F.col("n") * 0.01))
        .select("region")
        .distinct()
        .count()
    )
    assert within == approx.count()
    assert approx.join(conc.groupBy("region").count(), "region").where(F.col("concessions") != F.col("count")).count() == 0


def test_top_sectors_thresholds(spark, sf_medium):
    t = read_tables(spark, sf_medium)
    sector = F.upper(F.trim(F.col("SETTORE_ATTIVITA")))
    exact = t.componenti.select(sector.alias("sector")).where(F.col("sector").isNotNull() & (F.col("sector") != "")).groupBy("sector").count()
    total = exact.agg(F.sum("count")).first()[0]
    reported = {r.sector: r.components_estimate for r in analytics.approx_top_sectors(t.componenti).collect()}
    for r in exact.collect():
        if r["count"] >= 0.01 * total:
            assert r.sector in reported and abs(reported[r.sector] - r["count"]) <= 0.005 * total
        if r["count"] < 0.005 * total:
            assert r.sector not in reported
