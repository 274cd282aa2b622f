"""Analytic reports over the stored tables.

Most reports need "the aid of a set of grant rows": the sum of
``ELEMENTO_DI_AIUTO`` (or ``IMPORTO_NOMINALE``) over the distinct instrument
rows linked to any grant row of the set.  ``linkage.linked_aid`` computes it
for any grouping; the functions here choose the grouping and the measures.

Hot groups (one measure or region with a large share of the rows) are
handled by partial aggregation, by ``ordered`` for positions and running
totals, and by Spark's window group limit for top-K.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantlake.functions.cleansing import concession_date, normalize_region, normalize_sector
from grantlake.operators import ordered
from grantlake.operators.linkage import (
    COMPONENT_KEY,
    instrument_amounts,
    join_null_safe,
    linked_aid,
    with_linked_aid,
)
from grantlake.session import cut_lineage


def _grouped_aid(grants: DataFrame, componenti: DataFrame, strumenti: DataFrame, group_columns: list[str]) -> DataFrame:
    """One row per group present in ``grants`` with ``aid`` and ``nominal`` (0.0 if unlinked)."""
    groups = grants.select(*group_columns).distinct()
    return with_linked_aid(groups, grants, componenti, strumenti, group_columns)


def aid_by_region_year(aiuti: DataFrame, componenti: DataFrame, strumenti: DataFrame) -> DataFrame:
    g = aiuti.withColumn("region", normalize_region(F.col("REGIONE_BENEFICIARIO")))
    measures = g.groupBy("ANNO", "region").agg(F.count_distinct("COR").alias("grants"))
    out = with_linked_aid(measures, g, componenti, strumenti, ["ANNO", "region"])
    return out.select("ANNO", "region", "grants", F.col("aid").alias("aid_total"), F.col("nominal").alias("nominal_total"))


def aid_by_measure(aiuti: DataFrame, componenti: DataFrame, strumenti: DataFrame) -> DataFrame:
    g = aiuti.where(F.col("CAR").isNotNull())
    known_year = F.when(F.col("ANNO") != 0, F.col("ANNO"))
    measures = g.groupBy("CAR").agg(
        F.count_distinct("COR").alias("grants"),
        F.count_distinct("CODICE_FISCALE_BENEFICIARIO").alias("beneficiaries"),
        F.min(known_year).alias("first_year"),
        F.max(known_year).alias("last_year"),
    )
    out = with_linked_aid(measures, g, componenti, strumenti, ["CAR"])
    return out.select(
        "CAR", "grants", "beneficiaries",
        F.col("aid").alias("aid_total"), F.col("nominal").alias("nominal_total"),
        "first_year", "last_year",
    )


def beneficiary_year_aid(aiuti: DataFrame, componenti: DataFrame, strumenti: DataFrame) -> DataFrame:
    g = aiuti.where(F.col("CODICE_FISCALE_BENEFICIARIO").isNotNull())
    return _grouped_aid(g, componenti, strumenti, ["ANNO", "CODICE_FISCALE_BENEFICIARIO"])


def top_beneficiaries_by_aid(aiuti: DataFrame, componenti: DataFrame, strumenti: DataFrame, k: int = 10) -> DataFrame:
    """The K beneficiaries with the most aid per year (ties by code ascending).

    The ``row_number() <= K`` filter lets Spark keep only K rows per year in
    each task before the shuffle, so a year never gathers all its
    beneficiaries in one place.
    """
    per = beneficiary_year_aid(aiuti, componenti, strumenti)
    w = Window.partitionBy("ANNO").orderBy(F.col("aid").desc(), F.col("CODICE_FISCALE_BENEFICIARIO").asc())
    return (
        per.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("ANNO", F.col("rank").cast("int").alias("rank"), "CODICE_FISCALE_BENEFICIARIO", F.col("aid").alias("aid_total"))
    )


def _dated_concessions(aiuti: DataFrame) -> DataFrame:
    """Grant rows with a beneficiary, a COR and a real concession date."""
    return aiuti.withColumn("_date", concession_date(F.col("DATA_CONCESSIONE"))).where(
        F.col("CODICE_FISCALE_BENEFICIARIO").isNotNull() & F.col("COR").isNotNull() & F.col("_date").isNotNull()
    )


def beneficiary_cumulative_aid(aiuti: DataFrame, componenti: DataFrame, strumenti: DataFrame) -> DataFrame:
    keys = ["CODICE_FISCALE_BENEFICIARIO", "COR"]
    g = _dated_concessions(aiuti)
    measures = g.groupBy(*keys).agg(F.min("_date").alias("concession_date"))
    per = with_linked_aid(measures, g, componenti, strumenti, keys)
    run = ordered.running_totals(
        per.select(*keys, "concession_date", "aid"),
        ["CODICE_FISCALE_BENEFICIARIO"],
        [F.col("concession_date").asc(), F.col("COR").asc()],
        ["aid"],
    )
    return run.select(*keys, "concession_date", "aid", F.col("_run_aid").alias("cumulative_aid"))


def three_year_aid_ceiling_check(
    aiuti: DataFrame, componenti: DataFrame, strumenti: DataFrame, ceiling: float = 200000.0
) -> DataFrame:
    """Beneficiaries whose aid over years Y-2..Y exceeds ``ceiling``.

    Instruments link within one year, so a three-year window's aid is the sum
    of the three yearly aids.  Each yearly figure is sent to the three
    windows it belongs to and summed there: a join-free sliding window.
    """
    # Read twice (the windows and the years present): staged once.
    yearly = cut_lineage(beneficiary_year_aid(aiuti, componenti, strumenti), persist_fallback=False)
    spread = yearly.select(
        "CODICE_FISCALE_BENEFICIARIO",
        F.explode(F.array(F.col("ANNO"), F.col("ANNO") + 1, F.col("ANNO") + 2)).alias("window_end"),
        "aid",
    )
    windows = spread.groupBy("CODICE_FISCALE_BENEFICIARIO", "window_end").agg(F.sum("aid").alias("window_aid"))
    present = yearly.where(F.col("ANNO") > 0).select("CODICE_FISCALE_BENEFICIARIO", F.col("ANNO").alias("window_end"))
    return (
        windows.join(present, ["CODICE_FISCALE_BENEFICIARIO", "window_end"], "left_semi")
        .where(F.col("window_aid") > F.lit(ceiling))
        .select("CODICE_FISCALE_BENEFICIARIO", F.col("window_end").cast("int").alias("ANNO"), "window_aid")
    )


def instrument_type_mix(strumenti: DataFrame) -> DataFrame:
    per = strumenti.groupBy("ANNO", "COD_STRUMENTO").agg(
        F.count(F.lit(1)).alias("instruments"),
        F.sum("IMPORTO_NOMINALE").alias("nominal_total"),
        F.sum("ELEMENTO_DI_AIUTO").alias("aid_total"),
    )
    # One row per year and instrument code: a small table, so a per-year window is cheap.
    year_total = F.sum("aid_total").over(Window.partitionBy("ANNO"))
    return per.withColumn(
        "aid_share", F.when(year_total != 0, F.col("aid_total") / year_total)
    )


def _component_cells_aid(component_cells: DataFrame, strumenti: DataFrame, cell_columns: list[str]) -> DataFrame:
    """Aid per cell, over distinct instrument rows linked to the cell's component rows.

    Partitioned by component key, the de-duplication and the join to the
    instrument amounts share one shuffle.
    """
    reached = (
        component_cells.where(F.col("ID_COMPONENTE_AIUTO").isNotNull())
        .select(*cell_columns, *COMPONENT_KEY)
        .distinct()
    )
    return reached.join(instrument_amounts(strumenti), COMPONENT_KEY).groupBy(*cell_columns).agg(
        F.sum("aid").alias("aid_total")
    )


def sector_distribution(componenti: DataFrame, strumenti: DataFrame) -> DataFrame:
    comps = componenti.distinct().withColumn("sector", normalize_sector(F.col("SETTORE_ATTIVITA")))
    counts = comps.groupBy("sector").agg(F.count(F.lit(1)).alias("components"))
    aid = _component_cells_aid(comps, strumenti, ["sector"])
    return join_null_safe(counts, aid, ["sector"]).select(
        "sector", "components", F.coalesce("aid_total", F.lit(0.0)).alias("aid_total")
    )


CUBE_COLUMNS = ["ANNO", "COD_REGOLAMENTO", "COD_OBIETTIVO"]


def _cube_cells(df: DataFrame, carry: list[str]) -> DataFrame:
    """Each row once per grouping set of the cube, with ``level`` bits for rolled-up columns."""
    sets = []
    for level in range(8):
        sets.append(
            F.struct(
                F.lit(level).alias("level"),
                *[
                    (F.lit(None).cast(df.schema[c].dataType) if level & (4 >> i) else F.col(c)).alias(f"_c{i}")
                    for i, c in enumerate(CUBE_COLUMNS)
                ],
            )
        )
    exploded = df.select(*carry, F.explode(F.array(*sets)).alias("_cell"))
    return exploded.select(
        *carry, F.col("_cell.level").alias("level"),
        *[F.col(f"_cell._c{i}").alias(f"cell_{c}") for i, c in enumerate(CUBE_COLUMNS)],
    )


def regulation_objective_cube(componenti: DataFrame, strumenti: DataFrame) -> DataFrame:
    comps = componenti.distinct()
    counts = (
        comps.cube(*CUBE_COLUMNS)
        .agg(F.count(F.lit(1)).alias("components"), F.grouping_id().alias("level"))
        .withColumn("level", F.col("level").cast("int"))
    )
    cell_cols = ["level", *[f"cell_{c}" for c in CUBE_COLUMNS]]
    cells = _cube_cells(comps, COMPONENT_KEY)
    aid = _component_cells_aid(cells, strumenti, cell_cols).select(
        "level", *[F.col(f"cell_{c}").alias(c) for c in CUBE_COLUMNS], "aid_total"
    )
    joined = join_null_safe(counts, aid, ["level", *CUBE_COLUMNS])
    return joined.select(*CUBE_COLUMNS, "level", "components", F.coalesce("aid_total", F.lit(0.0)).alias("aid_total"))


def region_year_subtotals(aiuti: DataFrame, componenti: DataFrame, strumenti: DataFrame) -> DataFrame:
    g = aiuti.withColumn("_region", normalize_region(F.col("REGIONE_BENEFICIARIO")))
    null_int = F.lit(None).cast("int")
    null_str = F.lit(None).cast("string")
    cells = g.select(
        "CAR", "COR", "ANNO",
        F.explode(
            F.array(
                F.struct(F.lit(0).alias("level"), F.col("_region").alias("region"), F.col("ANNO").alias("year")),
                F.struct(F.lit(1).alias("level"), F.col("_region").alias("region"), null_int.alias("year")),
                F.struct(F.lit(3).alias("level"), null_str.alias("region"), null_int.alias("year")),
            )
        ).alias("_cell"),
    ).select("CAR", "COR", "ANNO", "_cell.level", "_cell.region", "_cell.year")
    keys = ["level", "region", "year"]
    measures = cells.groupBy(*keys).agg(F.count_distinct("COR").alias("grants"))
    out = with_linked_aid(measures, cells, componenti, strumenti, keys)
    return out.select("region", F.col("year").alias("ANNO"), F.col("level").cast("int").alias("level"), "grants", F.col("aid").alias("aid_total"))


def monthly_concession_trend(aiuti: DataFrame, componenti: DataFrame, strumenti: DataFrame) -> DataFrame:
    g = aiuti.withColumn("month", F.trunc(concession_date(F.col("DATA_CONCESSIONE")), "month")).where(
        F.col("month").isNotNull()
    )
    measures = g.groupBy("month").agg(F.count_distinct("COR").alias("grants"))
    cur = cut_lineage(with_linked_aid(measures, g, componenti, strumenti, ["month"]), persist_fallback=False)
    prev = cur.select(F.add_months("month", 1).alias("month"), F.col("aid").alias("prev_aid_total"))
    return (
        cur.join(prev, "month", "left")
        .select(
            "month", "grants", F.col("aid").alias("aid_total"),
            F.coalesce("prev_aid_total", F.lit(0.0)).alias("prev_aid_total"),
        )
        .withColumn("change", F.col("aid_total") - F.col("prev_aid_total"))
    )


def beneficiary_type_share(aiuti: DataFrame, componenti: DataFrame, strumenti: DataFrame) -> DataFrame:
    per = _grouped_aid(aiuti, componenti, strumenti, ["ANNO", "DES_TIPO_BENEFICIARIO"])
    years = _grouped_aid(aiuti, componenti, strumenti, ["ANNO"]).select("ANNO", F.col("aid").alias("_year_aid"))
    return per.join(years, "ANNO").select(
        "ANNO", "DES_TIPO_BENEFICIARIO", F.col("aid").alias("aid_total"),
        F.when(F.col("_year_aid") != 0, F.col("aid") / F.col("_year_aid")).alias("share"),
    )


def region_concessions(aiuti: DataFrame, componenti: DataFrame, strumenti: DataFrame) -> DataFrame:
    """One row per (normalised region, non-null COR) with its aid."""
    g = aiuti.withColumn("region", normalize_region(F.col("REGIONE_BENEFICIARIO"))).where(F.col("COR").isNotNull())
    return _grouped_aid(g, componenti, strumenti, ["region", "COR"])


def median_grant_size_by_region(aiuti: DataFrame, componenti: DataFrame, strumenti: DataFrame) -> DataFrame:
    """Exact median aid per concession in each region.

    The two middle positions are found by a range-partitioned sort
    (``ordered``), so a large region is spread over many tasks instead of
    one task collecting all its values.
    """
    conc = region_concessions(aiuti, componenti, strumenti)
    picked = ordered.value_at_positions(
        conc,
        ["region"],
        "aid",
        ["COR"],
        {"_lo": F.floor((F.col("_n") + 1) / 2), "_hi": F.floor(F.col("_n") / 2) + 1},
    )
    return picked.select(
        "region", F.col("_n").alias("concessions"), ((F.col("_lo") + F.col("_hi")) / 2).alias("median_aid")
    )


def approx_median_grant_size(
    aiuti: DataFrame, componenti: DataFrame, strumenti: DataFrame, accuracy: int = 10000
) -> DataFrame:
    """Approximate median per region from a mergeable quantile sketch.

    ``percentile_approx`` returns a value of the data whose rank error is at
    most 1/``accuracy`` of the count; sketches merge map-side, so a hot
    region costs no more than any other.
    """
    conc = region_concessions(aiuti, componenti, strumenti)
    return conc.groupBy("region").agg(
        F.count(F.lit(1)).alias("concessions"),
        F.percentile_approx("aid", 0.5, accuracy).alias("approx_median_aid"),
    )


HISTOGRAM_BANDS = [
    (0.0, "zero"),
    (1000.0, "0-1k"),
    (10000.0, "1k-10k"),
    (100000.0, "10k-100k"),
    (1000000.0, "100k-1M"),
]


def amount_band(amount) -> F.Column:
    """Nominal-amount band; each upper bound belongs to its band."""
    expr = F.when(amount < 0, F.lit("negative"))
    for upper, label in HISTOGRAM_BANDS:
        expr = expr.when(amount <= upper, F.lit(label))
    return expr.otherwise(F.lit("over 1M"))


def grant_amount_histogram(aiuti: DataFrame, componenti: DataFrame, strumenti: DataFrame) -> DataFrame:
    g = aiuti.where(F.col("COR").isNotNull())
    conc = _grouped_aid(g, componenti, strumenti, ["ANNO", "COR"])
    return (
        conc.withColumn("band", amount_band(F.col("nominal")))
        .groupBy("ANNO", "band")
        .agg(F.count(F.lit(1)).alias("concessions"), F.sum("nominal").alias("nominal_total"))
    )


def beneficiary_rank_in_region(aiuti: DataFrame, componenti: DataFrame, strumenti: DataFrame) -> DataFrame:
    g = aiuti.withColumn("region", normalize_region(F.col("REGIONE_BENEFICIARIO"))).where(
        F.col("region").isNotNull() & F.col("CODICE_FISCALE_BENEFICIARIO").isNotNull()
    )
    per = _grouped_aid(g, componenti, strumenti, ["region", "CODICE_FISCALE_BENEFICIARIO"]).select(
        "region", "CODICE_FISCALE_BENEFICIARIO", F.col("aid").alias("aid_total")
    )
    return ordered.dense_ranks(per, ["region"], "aid_total", descending=True)


def latest_grant_per_beneficiary(aiuti: DataFrame, componenti: DataFrame, strumenti: DataFrame) -> DataFrame:
    g = _dated_concessions(aiuti)
    cf = "CODICE_FISCALE_BENEFICIARIO"
    candidates = g.groupBy(cf, "_date", "COR").agg(F.min("CAR").alias("CAR"))
    latest = candidates.groupBy(cf).agg(F.max(F.struct("_date", "COR", "CAR")).alias("_best")).select(
        cf,
        F.col("_best._date").alias("concession_date"),
        F.col("_best.COR").alias("COR"),
        F.col("_best.CAR").alias("CAR"),
    )
    aid = linked_aid(g, componenti, strumenti, [cf, "COR"])
    return (
        latest.join(aid, [cf, "COR"], "left")
        .select(cf, "concession_date", "COR", "CAR", F.coalesce("aid", F.lit(0.0)).alias("aid"))
    )


def measure_year_growth(aiuti: DataFrame, componenti: DataFrame, strumenti: DataFrame) -> DataFrame:
    g = aiuti.where(F.col("CAR").isNotNull())
    per = cut_lineage(_grouped_aid(g, componenti, strumenti, ["CAR", "ANNO"]), persist_fallback=False)
    prev = per.select("CAR", (F.col("ANNO") + 1).alias("ANNO"), F.col("aid").alias("prev_aid_total"))
    return (
        per.where(F.col("ANNO") > 0)
        .join(prev, ["CAR", "ANNO"], "left")
        .select("CAR", "ANNO", F.col("aid").alias("aid_total"), F.coalesce("prev_aid_total", F.lit(0.0)).alias("prev_aid_total"))
        .withColumn("change", F.col("aid_total") - F.col("prev_aid_total"))
    )


def large_grant_outliers(
    aiuti: DataFrame, componenti: DataFrame, strumenti: DataFrame, min_concessions: int = 100
) -> DataFrame:
    """Concessions above their measure's 99th percentile of aid.

    p99 is the value at ascending position ceil(0.99 n), found with the
    range-partitioned ``ordered`` operator: the measure holding a tenth of
    all grants is sorted across many tasks.
    """
    g = aiuti.where(F.col("CAR").isNotNull() & F.col("COR").isNotNull())
    conc = cut_lineage(_grouped_aid(g, componenti, strumenti, ["CAR", "COR"]), persist_fallback=False)
    p99 = ordered.value_at_positions(
        conc, ["CAR"], "aid", ["COR"], {"p99": F.floor((F.col("_n") * 99 + 99) / 100)}
    ).where(F.col("_n") >= min_concessions)
    return (
        conc.join(p99.select("CAR", "p99"), "CAR")
        .where(F.col("aid") > F.col("p99"))
        .select("CAR", "COR", "aid", "p99")
    )


def cup_project_totals(aiuti: DataFrame, componenti: DataFrame, strumenti: DataFrame) -> DataFrame:
    g = aiuti.where(F.col("CUP").isNotNull() & (F.col("CUP") != ""))
    measures = g.groupBy("CUP").agg(
        F.count_distinct("COR").alias("grants"),
        F.count_distinct("CODICE_FISCALE_BENEFICIARIO").alias("beneficiaries"),
    )
    out = with_linked_aid(measures, g, componenti, strumenti, ["CUP"])
    return out.select("CUP", "grants", "beneficiaries", F.col("aid").alias("aid_total"))


def measure_beneficiary_concentration(aiuti: DataFrame, componenti: DataFrame, strumenti: DataFrame) -> DataFrame:
    g = aiuti.where(F.col("CAR").isNotNull() & F.col("CODICE_FISCALE_BENEFICIARIO").isNotNull())
    per = _grouped_aid(g, componenti, strumenti, ["CAR", "CODICE_FISCALE_BENEFICIARIO"])
    totals = per.groupBy("CAR").agg(
        F.count(F.lit(1)).alias("beneficiaries"),
        F.sum("aid").alias("_total"),
        F.sum(F.col("aid") * F.col("aid")).alias("_sq"),
        F.max("aid").alias("_top"),
    )
    return totals.where(F.col("_total") > 0).select(
        "CAR",
        "beneficiaries",
        (F.col("_sq") / (F.col("_total") * F.col("_total"))).alias("hhi"),
        (F.col("_top") / F.col("_total")).alias("top_share"),
    )


def approx_distinct_beneficiaries(aiuti: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Distinct beneficiaries per measure and year from HLL sketches.

    The sketch keeps an exact list of hashed values while it is small, so
    counts below a few hundred are exact, and its estimate stays within about
    1% (lgConfigK 14) beyond that.  Sketches merge map-side.
    """
    g = aiuti.where(F.col("CAR").isNotNull())
    return g.groupBy("CAR", "ANNO").agg(
        F.coalesce(
            F.hll_sketch_estimate(F.hll_sketch_agg("CODICE_FISCALE_BENEFICIARIO", lg_config_k)), F.lit(0)
        )
        .cast("double")
        .alias("beneficiaries_estimate")
    )


def approx_top_sectors(componenti: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Sectors carrying at least ``min_share`` of all components with a sector.

    Sector codes come from a fixed list, so each task combines its rows to
    at most one count per code before the shuffle; the counts reported are
    exact, which is within any error bound.
    """
    sectors = componenti.select(normalize_sector(F.col("SETTORE_ATTIVITA")).alias("sector")).where(
        F.col("sector").isNotNull()
    )
    counts = sectors.groupBy("sector").agg(F.count(F.lit(1)).alias("components_estimate"))
    # The total is one number, computed by a map-side combined count.
    total = sectors.count()
    return counts.where(F.col("components_estimate") >= F.lit(total * min_share)).select(
        "sector", "components_estimate"
    )

