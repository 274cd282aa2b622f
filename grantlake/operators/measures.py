"""Aid measures against their rules: budgets, ceilings and dates of validity.

Instruments link to components and grants of their own year only, so the aid of
several years is the sum of the yearly sums.  Reports over spans of years
therefore gather one row a year, at most a few dozen for each measure or
beneficiary, whatever the number of grants behind them.

**When a budget runs out.**  A measure's pace (aid a year) and its yearly change are
followed by double exponential smoothing (Holt's method), from its first year with a
grant on.  How fast both adapt is chosen once for all measures: each pair of rates
forecasts every year from the years before it, and the pair with the smallest
absolute errors in total is taken.  The typical error of a measure's own forecasts gives the
early and the late end of the forecast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantlake.functions.cleansing import concession_date
from grantlake.operators.linkage import (
    COMPONENT_GRANT_KEY,
    COMPONENT_KEY,
    GRANT_KEY,
    all_not_null,
    instrument_amounts,
    with_linked_aid,
)
from grantlake.session import cut_lineage

CF = "CODICE_FISCALE_BENEFICIARIO"

# The year stored for dates such as 9999-99-99.
NO_REAL_YEAR = 9999


def yearly_measure_aid(aiuti: DataFrame, componenti: DataFrame, strumenti: DataFrame, budgets: DataFrame) -> DataFrame:
    """``CAR, ANNO, budget, aid`` for each measure with a budget and each known year with a grant."""
    grants = aiuti.where(F.col("CAR").isNotNull() & (F.col("ANNO") > 0))
    present = grants.select("CAR", "ANNO").distinct()
    yearly = with_linked_aid(present, grants, componenti, strumenti, ["CAR", "ANNO"])
    funded = budgets.where("DOTAZIONE > 0").select("CAR", F.col("DOTAZIONE").alias("budget"))
    return yearly.join(funded, "CAR").select("CAR", "ANNO", "budget", "aid")


def budget_utilisation(aiuti: DataFrame, componenti: DataFrame, strumenti: DataFrame, budgets: DataFrame) -> DataFrame:
    """Share of each measure's budget granted in each year, and up to it."""
    yearly = yearly_measure_aid(aiuti, componenti, strumenti, budgets)
    so_far = F.sum("aid").over(Window.partitionBy("CAR").orderBy("ANNO"))
    return yearly.select(
        "CAR", "ANNO", "budget", F.col("aid").alias("aid_total"),
        (F.col("aid") / F.col("budget")).alias("share"), (so_far / F.col("budget")).alias("cumulative_share"),
    )


def grants_outside_validity(aiuti: DataFrame, measures: DataFrame) -> DataFrame:
    """Distinct concessions dated before the first or after the last day of their measure."""
    dated = aiuti.where(F.col("COR").isNotNull() & F.col("CAR").isNotNull()).select(
        "COR", "CAR", concession_date(F.col("DATA_CONCESSIONE")).alias("grant_date")
    )
    validity = measures.select("CAR", "DATA_INIZIO", "DATA_FINE")
    early = F.date_diff("DATA_INIZIO", "grant_date")
    late = F.date_diff("grant_date", "DATA_FINE")
    outside = dated.where(F.col("grant_date").isNotNull()).join(validity, "CAR").withColumn(
        "days_outside", F.when(early > 0, early).when(late > 0, late)
    )
    return outside.where(F.col("days_outside").isNotNull()).select(
        "COR", "CAR", "grant_date", "DATA_INIZIO", "DATA_FINE", "days_outside"
    ).distinct()


def ceilings_by_regulation(
    aiuti: DataFrame, componenti: DataFrame, strumenti: DataFrame, ceilings: DataFrame
) -> DataFrame:
    """Beneficiaries whose aid under one regulation exceeds its ceiling within its window of years.

    An instrument that several components or grants lead to counts once for
    each beneficiary and regulation.
    """
    holders = aiuti.where(all_not_null([CF, *GRANT_KEY])).select(CF, *GRANT_KEY).distinct()
    under = componenti.where(all_not_null(["COD_REGOLAMENTO", *COMPONENT_GRANT_KEY])).select(
        F.col("CAR_AIUTO").alias("CAR"), F.col("COR_AIUTO").alias("COR"), "ANNO", "COD_REGOLAMENTO", "ID_COMPONENTE_AIUTO"
    ).distinct()
    reached = holders.join(under, GRANT_KEY).select(CF, "COD_REGOLAMENTO", *COMPONENT_KEY).distinct()
    # Components without an id lead to no instrument, but their year counts as one with a grant.
    amounts = instrument_amounts(strumenti).select(*COMPONENT_KEY, "aid")
    paid = reached.where(F.col("ID_COMPONENTE_AIUTO").isNotNull()).join(amounts, COMPONENT_KEY)
    group = [CF, "COD_REGOLAMENTO"]
    yearly = reached.select(*group, "ANNO", F.lit(0.0).alias("aid")).union(paid.select(*group, "ANNO", "aid")).groupBy(
        *group, "ANNO"
    ).agg(F.sum("aid").alias("aid"))
    years = yearly.groupBy(*group).agg(F.collect_list(F.struct("ANNO", "aid")).alias("years"))
    ended = years.join(ceilings, "COD_REGOLAMENTO").withColumn("ANNO", F.explode("years.ANNO")).where("ANNO > 0")
    within = F.expr("filter(years, y -> y.ANNO <= ANNO AND y.ANNO > ANNO - FINESTRA_ANNI)")
    window_aid = F.aggregate(within, F.lit(0.0), lambda total, year: total + year["aid"])
    return ended.select(*group, "ANNO", window_aid.alias("window_aid"), "MASSIMALE").where("window_aid > MASSIMALE")


def measure_overlap(aiuti: DataFrame, componenti: DataFrame, strumenti: DataFrame) -> DataFrame:
    """Pairs of measures that fund common beneficiaries, with these beneficiaries' aid from each.

    ``overlap`` is the share of the common ones among the beneficiaries of the measure with fewer.
    Pairs are made within the measures of one beneficiary, of which the catalogue has a few hundred at most.
    """
    grants = aiuti.where(F.col("CAR").isNotNull() & F.col(CF).isNotNull())
    funded = cut_lineage(
        with_linked_aid(grants.select(CF, "CAR").distinct(), grants, componenti, strumenti, [CF, "CAR"]).select(CF, "CAR", "aid"),
        persist_fallback=False,
    )
    sizes = funded.groupBy("CAR").agg(F.count(F.lit(1)).alias("funded"))
    a = funded.select(CF, F.col("CAR").alias("car_a"), F.col("aid").alias("aid_a"))
    b = funded.select(CF, F.col("CAR").alias("car_b"), F.col("aid").alias("aid_b"))
    common = a.join(b, CF).where("car_a < car_b").groupBy("car_a", "car_b").agg(
        F.count(F.lit(1)).alias("beneficiaries"), F.sum("aid_a").alias("aid_a"), F.sum("aid_b").alias("aid_b")
    )
    sized = common.join(sizes.toDF("car_a", "funded_a"), "car_a").join(sizes.toDF("car_b", "funded_b"), "car_b")
    return sized.select(
        "car_a", "car_b", "beneficiaries", "aid_a", "aid_b",
        (F.col("beneficiaries") / F.least("funded_a", "funded_b")).alias("overlap"),
    )


# ---------------------------------------------------------------------------
# Forecast
# ---------------------------------------------------------------------------

# Rates tried for the pace and for its yearly change.  The pair (1, 0) repeats the last year's aid.
PACE_RATES = [0.2, 0.4, 0.7, 1.0]
CHANGE_RATES = [0.0, 0.2, 0.5]

# A budget that lasts longer than this is reported without a year.
HORIZON_YEARS = 50


def measure_series(yearly: DataFrame, last_year: int) -> DataFrame:
    """``CAR, budget, first_year, aid``: the aid of every year from the first with a grant to ``last_year``."""
    known = yearly.where(F.col("ANNO") <= last_year).groupBy("CAR", "budget").agg(
        F.min("ANNO").alias("first_year"), F.map_from_entries(F.collect_list(F.struct("ANNO", "aid"))).alias("_aid")
    )
    years = F.sequence("first_year", F.lit(last_year))
    return known.select(
        "CAR", "budget", "first_year", F.transform(years, lambda y: F.coalesce(F.col("_aid")[y], F.lit(0.0))).alias("aid")
    )


def smoothed(aid: str, pace_rate: float, change_rate: float) -> F.Column:
    """Pace and yearly change after the last year of ``aid``, and the errors of all one-year forecasts on the way."""
    return F.expr(f"""aggregate(
        slice({aid}, 2, size({aid})),
        named_struct('pace', {aid}[0], 'change', 0D, 'error', 0D, 'squares', 0D, 'forecasts', 0),
        (s, x) -> named_struct(
            'pace', {pace_rate}D * x + (1 - {pace_rate}D) * (s.pace + s.change),
            'change', {change_rate}D * ({pace_rate}D * x + (1 - {pace_rate}D) * (s.pace + s.change) - s.pace)
                      + (1 - {change_rate}D) * s.change,
            'error', s.error + abs(x - s.pace - s.change),
            'squares', s.squares + pow(x - s.pace - s.change, 2),
            'forecasts', s.forecasts + 1))""")


def choose_rates(series: DataFrame) -> tuple[float, float]:
    """The rates whose one-year forecasts were off by least, over all measures and years."""
    pairs = [(p, c) for p in PACE_RATES for c in CHANGE_RATES]
    errors = series.agg(*[F.sum(smoothed("aid", *pair)["error"]).alias(f"e{i}") for i, pair in enumerate(pairs)]).first()
    return min(zip(pairs, errors), key=lambda found: found[1] or 0.0)[0]


def forecast_exhaustion(series: DataFrame, last_year: int) -> DataFrame:
    """The year in which each measure's budget runs out, with an early and a late estimate.

    A budget spent by ``last_year`` gives the year in which it was spent, without a range.  No year
    means that the budget outlasts ``HORIZON_YEARS`` at that pace.  A measure with grants in one year only
    has no forecasts to judge by; half of its pace stands for its typical error.
    """
    trend = series.withColumn("_t", smoothed("aid", *choose_rates(series)))
    spent = F.aggregate("aid", F.lit(0.0), lambda total, x: total + x)
    typical_error = F.when(F.col("_t.forecasts") > 0, F.sqrt(F.col("_t.squares") / F.col("_t.forecasts"))).otherwise(
        F.abs("_t.pace") / 2
    )
    found = trend.select(
        "CAR", "budget", "first_year", "aid", spent.alias("spent"), F.greatest("_t.pace", F.lit(0.0)).alias("pace"),
        F.col("_t.change").alias("yearly_change"), typical_error.alias("typical_error"),
    )
    # Running totals of the past, to find the year in which the budget was spent.
    past = """first_year - 1 + get(filter(sequence(1, size(aid)), n ->
        aggregate(slice(aid, 1, n), 0D, (total, x) -> total + x) >= budget), 0)"""

    def runs_out(error: str) -> F.Column:
        ahead = f"""{last_year} + get(filter(sequence(1, {HORIZON_YEARS}), n -> aggregate(
            sequence(1, n), spent, (total, k) -> total + greatest(pace + k * yearly_change + ({error}), 0D)) >= budget), 0)"""
        return F.expr(f"CASE WHEN spent >= budget THEN {past} ELSE {ahead} END").cast("int")

    return found.select(
        "CAR", "budget", "spent", "pace", "yearly_change", "typical_error", (F.col("spent") >= F.col("budget")).alias("exhausted"),
        runs_out("0D").alias("exhaustion_year"),
        runs_out("typical_error").alias("earliest_year"), runs_out("-typical_error").alias("latest_year"),
    )


def budget_exhaustion_forecast(
    aiuti: DataFrame, componenti: DataFrame, strumenti: DataFrame, budgets: DataFrame, last_year: int | None = None
) -> DataFrame:
    """``forecast_exhaustion`` of all measures with a budget and a grant.

    ``last_year`` is the last complete year of the data; by default the last real year with a grant.
    """
    yearly = cut_lineage(
        yearly_measure_aid(aiuti, componenti, strumenti, budgets).where(F.col("ANNO") < NO_REAL_YEAR), persist_fallback=False
    )
    last_year = last_year or yearly.agg(F.max("ANNO")).first()[0] or 0
    return forecast_exhaustion(measure_series(yearly, last_year), last_year)
