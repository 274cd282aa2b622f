"""Budget forecasts on made-up measures, and on the last stored year held out."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from grantlake.operators import measures
from grantlake.sources.tables import read_table, read_tables


def series(spark, rows):
    return spark.createDataFrame(rows, "CAR string, budget double, first_year int, aid array<double>")


def test_exhaustion_years(spark):
    steady = series(spark, [
        ("steady", 1000.0, 2020, [100.0] * 4),
        ("spent", 250.0, 2020, [100.0] * 4),
        ("lasting", 1e9, 2020, [100.0] * 4),
        ("new", 260.0, 2023, [100.0]),
        ("revoked", 100.0, 2022, [50.0, -50.0]),
    ])
    got = {r.CAR: r for r in measures.forecast_exhaustion(steady, 2023).collect()}
    assert {c: (r.exhausted, r.exhaustion_year) for c, r in got.items() if c != "revoked"} == {
        "steady": (False, 2029), "spent": (True, 2022), "lasting": (False, None), "new": (False, 2025),
    }
    assert (got["new"].earliest_year, got["new"].latest_year) == (2025, 2027)
    assert got["revoked"].spent == 0.0 and not got["revoked"].exhausted


def held_out_errors(known, held_out) -> tuple[float, float]:
    """Absolute errors over the year after ``known``: by the chosen rates, and by repeating the last year."""
    rates = measures.choose_rates(known)
    trend = measures.smoothed("aid", *rates)
    errors = known.join(held_out, "CAR").select(
        F.abs(trend["pace"] + trend["change"] - F.col("actual")), F.abs(F.element_at("aid", -1) - F.col("actual"))
    ).toDF("trend", "last")
    return tuple(errors.agg(F.sum("trend"), F.sum("last")).first())


def test_trends_beat_the_last_year(spark):
    rng = random.Random(3)
    rows, actual = [], []
    for i in range(300):
        start, growth = rng.uniform(50, 200), rng.uniform(-3, 12)
        aid = [start + growth * y + rng.gauss(0, 40) for y in range(9)]
        rows.append((f"m{i}", 1e6, 2015, aid[:-1]))
        actual.append((f"m{i}", aid[-1]))
    trend, last = held_out_errors(series(spark, rows), spark.createDataFrame(actual, "CAR string, actual double"))
    assert trend < 0.9 * last


def test_trends_beat_the_last_year_on_stored_grants(spark, sf_medium):
    t = read_tables(spark, sf_medium)
    yearly = measures.yearly_measure_aid(
        t.aiuti, t.componenti, t.strumenti, read_table(spark, sf_medium, "aid_measures")
    ).cache()
    actual = yearly.where("ANNO = 2024").select("CAR", F.col("aid").alias("actual"))
    trend, last = held_out_errors(measures.measure_series(yearly, 2023), actual)
    assert 0 < trend < last


def test_an_instrument_reached_twice_counts_once(spark):
    aiuti = spark.createDataFrame(
        [("M", "1", 2020, "B"), ("M", "1", 2020, "B"), ("M", "2", 2021, "B"), ("M", "3", 2023, "B"), ("M", "1", 2020, None)],
        "CAR string, COR string, ANNO int, CODICE_FISCALE_BENEFICIARIO string",
    )
    componenti = spark.createDataFrame(
        [("k1", "M", "1", "R", 2020), ("k1", "M", "1", "R", 2020), ("k2", "M", "2", "R", 2021), (None, "M", "3", "R", 2023),
         ("k1", "M", "1", "other", 2020)],
        "ID_COMPONENTE_AIUTO string, CAR_AIUTO string, COR_AIUTO string, COD_REGOLAMENTO string, ANNO int",
    )
    strumenti = spark.createDataFrame(
        [("k1", "s", "s", 60.0, 60.0, 2020), ("k1", "s", "s", 60.0, 60.0, 2020), ("k2", "s", "s", 50.0, 50.0, 2021)],
        "ID_COMPONENTE_AIUTO string, COD_STRUMENTO string, DES_STRUMENTO string, ELEMENTO_DI_AIUTO double, "
        "IMPORTO_NOMINALE double, ANNO int",
    )
    for years, want in ((1, []), (2, [(2021, 110.0)]), (4, [(2021, 110.0), (2023, 110.0)])):
        ceilings = spark.createDataFrame([("R", 100.0, years)], "COD_REGOLAMENTO string, MASSIMALE double, FINESTRA_ANNI int")
        found = measures.ceilings_by_regulation(aiuti, componenti, strumenti, ceilings)
        assert sorted((r.ANNO, r.window_aid) for r in found.collect()) == want
