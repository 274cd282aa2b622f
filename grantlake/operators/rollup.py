"""Per-grant rollup: one row per grant with instrument totals and code lists.

Semantics (those of the registry's export):

* grants left-join components on ``(CAR, COR, ANNO)``, then instruments on
  ``(ID_COMPONENTE_AIUTO, ANNO)``; nulls never match and repeated rows
  multiply, so a record stored twice in one file sums to eight times;
* one output row per distinct ``ANNO`` plus the 13 grant attributes;
* the two totals are 0.0 and the counts 0 when nothing matches, and the
  code lists are the distinct non-null codes sorted by code point and
  joined with ``|`` (``''`` when none).

Plan.  The join fan-out is never materialised.  Children are first reduced
to one row per grant key (``CAR_AIUTO, COR_AIUTO, ANNO``).  Every grant row
of a group shares that key, so a group's total is its row count times the
key's child total, which is exactly what the fanned-out join would add up.
The wide grant text is scanned once and shuffled once, by join key: that
partitioning clusters every rollup group (hash aggregation, no sort) and
serves the join to the child totals.  Grant rows with a null key get a join
key that matches nothing, spread by a hash of their group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlake.operators.linkage import (
    COMPONENT_GRANT_KEY,
    GRANT_KEY,
    UNMATCHED_KEY_PREFIX,
    all_not_null,
    any_null,
    join_components_instruments,
)
from grantlake.schemas import ROLLUP_GROUP_COLUMNS, ROLLUP_MEASURE_COLUMNS

ROLLUP_KEY = ["ANNO", *ROLLUP_GROUP_COLUMNS]
ROLLUP_COLUMNS = [*ROLLUP_GROUP_COLUMNS, "ANNO", *ROLLUP_MEASURE_COLUMNS]
CODE_SEPARATOR = "|"


def code_list(values_set) -> F.Column:
    """Distinct codes sorted by code point and joined with ``|``; '' when empty."""
    return F.coalesce(F.array_join(F.array_sort(values_set), CODE_SEPARATOR), F.lit(""))


def child_totals(componenti: DataFrame, strumenti: DataFrame) -> DataFrame:
    """Rollup measures of the component/instrument fan-out, per grant key.

    ``size(collect_set(id))`` counts distinct components: a grant has few of
    them, and unlike ``count(DISTINCT ...)`` beside the other aggregates it
    needs no extra shuffle.
    """
    children = join_components_instruments(
        componenti.where(all_not_null(COMPONENT_GRANT_KEY)), strumenti
    )
    return children.groupBy(*COMPONENT_GRANT_KEY).agg(
        F.sum("IMPORTO_NOMINALE").alias("_nominal"),
        F.sum("ELEMENTO_DI_AIUTO").alias("_aid"),
        F.size(F.collect_set("ID_COMPONENTE_AIUTO")).cast("bigint").alias("_components"),
        F.max(F.col("ID_COMPONENTE_AIUTO").isNull().cast("bigint")).alias("_null_component"),
        F.count("COD_STRUMENTO").alias("_instruments"),
        code_list(F.collect_set("COD_STRUMENTO")).alias("_codes"),
        code_list(F.collect_set("SETTORE_ATTIVITA")).alias("_sectors"),
    )


def grant_rollup(
    aiuti: DataFrame, componenti: DataFrame, strumenti: DataFrame, count_null_component: bool = False
) -> DataFrame:
    """One row per grant (``ANNO`` + 13 attributes) with the six rollup measures.

    ``NUM_COMPONENTI`` counts distinct non-null component ids, 0 when none.
    With ``count_null_component`` a missing or null id counts as one more
    value, as a distinct count that treats null as a value does: a grant
    with no component then has 1.
    """
    totals = child_totals(componenti, strumenti)

    # One scan and one shuffle of the wide grant text.  Rows are partitioned
    # by a join key: the grant key, or, when the grant key has a null, a
    # value no child can carry, derived from the whole group so that a
    # group's rows stay together and keyless groups spread over all tasks.
    # Identical grant rows are counted once per group; every row of a group
    # shares the join key, so the group's totals are its row count times the
    # key's child totals.  Grouping on the join key as well (it depends on
    # the group alone) lets the same partitioning serve the grouping and the
    # join.
    keyless = any_null(GRANT_KEY)
    unmatched = F.concat(F.lit(UNMATCHED_KEY_PREFIX), F.xxhash64(*ROLLUP_KEY).cast("string"))
    join_key = [
        F.when(keyless, unmatched).otherwise(F.col("CAR")).alias("_k_car"),
        F.when(keyless, unmatched).otherwise(F.col("COR")).alias("_k_cor"),
        F.coalesce(F.col("ANNO"), F.lit(0)).alias("_k_anno"),
    ]
    groups = (
        aiuti.select(*ROLLUP_KEY, *join_key)
        .repartition("_k_car", "_k_cor", "_k_anno")
        .groupBy("_k_car", "_k_cor", "_k_anno", *ROLLUP_KEY)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    joined = groups.join(
        totals,
        (groups["_k_car"] == totals["CAR_AIUTO"])
        & (groups["_k_cor"] == totals["COR_AIUTO"])
        & (groups["_k_anno"] == totals["ANNO"]),
        "left",
    )
    n = groups["_n"]
    matched = joined.select(
        *[groups[c] for c in ROLLUP_KEY],
        F.coalesce(totals["_nominal"] * n, F.lit(0.0)).alias("IMPORTO_NOMINALE_TOTALE"),
        F.coalesce(totals["_aid"] * n, F.lit(0.0)).alias("ELEMENTO_DI_AIUTO_TOTALE"),
        (
            F.coalesce(totals["_components"], F.lit(0))
            + (F.coalesce(totals["_null_component"], F.lit(1)) if count_null_component else F.lit(0))
        ).cast("bigint").alias("NUM_COMPONENTI"),
        F.coalesce(totals["_instruments"] * n, F.lit(0)).cast("bigint").alias("NUM_STRUMENTI"),
        F.coalesce(totals["_codes"], F.lit("")).alias("COD_STRUMENTI"),
        F.coalesce(totals["_sectors"], F.lit("")).alias("SETTORI_ATTIVITA"),
    )
    return matched.select(*ROLLUP_COLUMNS)


def yearly_aid_element_total(strumenti: DataFrame) -> DataFrame:
    """Total aid element of all instrument rows per year, in year order."""
    return (
        strumenti.groupBy("ANNO")
        .agg(F.sum("ELEMENTO_DI_AIUTO").alias("tot"))
        .orderBy("ANNO")
    )


def rollup_total_reconciliation(aiuti: DataFrame, componenti: DataFrame, strumenti: DataFrame) -> DataFrame:
    """Per year, nominal stored as instruments against nominal the rollup reports.

    The difference exposes what repeated rows (which multiply in the rollup),
    null keys and unlinked instruments (which drop out of it) do to totals.
    """
    stored = strumenti.groupBy("ANNO").agg(F.sum("IMPORTO_NOMINALE").alias("instruments_total"))
    rolled = (
        grant_rollup(aiuti, componenti, strumenti)
        .groupBy("ANNO")
        .agg(F.sum("IMPORTO_NOMINALE_TOTALE").alias("rollup_total"))
    )
    return (
        stored.join(rolled, "ANNO", "full")
        .select(
            "ANNO",
            F.coalesce("instruments_total", F.lit(0.0)).alias("instruments_total"),
            F.coalesce("rollup_total", F.lit(0.0)).alias("rollup_total"),
        )
        .withColumn("difference", F.col("rollup_total") - F.col("instruments_total"))
    )
