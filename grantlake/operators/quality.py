"""Data-quality checks over the stored tables.

In anti-joins a row whose key has a null can never match; it joins under a
key that matches nothing (a hash of the row), so the null key does not pile
every keyless row onto one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlake.operators.linkage import (
    COMPONENT_GRANT_KEY,
    COMPONENT_KEY,
    GRANT_KEY,
    all_not_null,
    any_null,
    unmatched_join_keys,
)
from grantlake.schemas import GRANT_COLUMNS

CF = "CODICE_FISCALE_BENEFICIARIO"


def anti_join_keyed(left: DataFrame, right: DataFrame, left_keys: list[str], right_keys: list[str]) -> DataFrame:
    """Left rows with no right row of equal, non-null keys (null keys never match).

    A left row with a null key joins under a key that matches nothing, so it
    survives without piling up on the null key's partition.
    """
    r = right.select(*[F.col(rk).alias(f"__k{i}") for i, rk in enumerate(right_keys)]).where(
        all_not_null([f"__k{i}" for i in range(len(right_keys))])
    ).distinct()
    join_keys = unmatched_join_keys(left, left_keys)
    if join_keys is None:
        cond = [left[lk] == r[f"__k{i}"] for i, lk in enumerate(left_keys)]
        keyed = left.where(all_not_null(left_keys)).join(r, cond, "left_anti")
        return keyed.unionByName(left.where(any_null(left_keys)))
    tagged = left.select(*[F.col(c) for c in left.columns], *join_keys)
    cond = [tagged[f"__lk{i}"] == r[f"__k{i}"] for i in range(len(left_keys))]
    return tagged.join(r, cond, "left_anti").select(*left.columns)


def orphan_components(aiuti: DataFrame, componenti: DataFrame) -> DataFrame:
    return anti_join_keyed(componenti, aiuti, COMPONENT_GRANT_KEY, GRANT_KEY)


def orphan_instruments(componenti: DataFrame, strumenti: DataFrame) -> DataFrame:
    return anti_join_keyed(strumenti, componenti, COMPONENT_KEY, COMPONENT_KEY)


def grants_without_components(aiuti: DataFrame, componenti: DataFrame) -> DataFrame:
    grants = aiuti.select("ANNO", "CAR", "COR", "FILE_SOURCE", "DATA_CONCESSIONE")
    return anti_join_keyed(grants, componenti, GRANT_KEY, COMPONENT_GRANT_KEY)


def aid_element_exceeds_nominal(strumenti: DataFrame) -> DataFrame:
    return strumenti.where(F.col("ELEMENTO_DI_AIUTO") > F.col("IMPORTO_NOMINALE")).withColumn(
        "excess", F.col("ELEMENTO_DI_AIUTO") - F.col("IMPORTO_NOMINALE")
    )


def zero_amount_instruments(strumenti: DataFrame) -> DataFrame:
    zero_nom = F.col("IMPORTO_NOMINALE") == 0
    zero_el = F.col("ELEMENTO_DI_AIUTO") == 0
    counted = strumenti.groupBy("ANNO", "COD_STRUMENTO").agg(
        F.count_if(zero_nom).alias("zero_nominal"),
        F.count_if(zero_el).alias("zero_element"),
        F.count_if(zero_nom & zero_el).alias("both_zero"),
        F.count(F.lit(1)).alias("rows"),
    )
    return counted.where((F.col("zero_nominal") > 0) | (F.col("zero_element") > 0))


def unknown_year_grants(aiuti: DataFrame, first: int = 2000, last: int = 2030) -> DataFrame:
    odd = aiuti.where((F.col("ANNO") == 0) | (F.col("ANNO") < first) | (F.col("ANNO") > last))
    return odd.groupBy("DATA_CONCESSIONE").agg(
        F.min("ANNO").alias("ANNO"), F.count(F.lit(1)).alias("rows")
    )


# Shapes of Italian fiscal codes: an 11-digit company number, or a 16-character
# personal code (six letters, two digits, a letter, two digits, a letter,
# three digits, a letter).
COMPANY_NUMBER = "^[0-9]{11}\\z"
PERSONAL_CODE = "^[A-Za-z]{6}[0-9]{2}[A-Za-z][0-9]{2}[A-Za-z][0-9]{3}[A-Za-z]\\z"


def fiscal_code_kind(code) -> F.Column:
    return (
        F.when(code.rlike(COMPANY_NUMBER), F.lit("company"))
        .when(code.rlike(PERSONAL_CODE), F.lit("person"))
        .otherwise(F.lit("invalid"))
    )


def fiscal_code_shape_check(aiuti: DataFrame) -> DataFrame:
    return (
        aiuti.groupBy(CF)
        .agg(F.count(F.lit(1)).alias("grants"))
        .select(CF, fiscal_code_kind(F.col(CF)).alias("kind"), "grants")
    )


def normalized_name(name) -> F.Column:
    """Lower-cased, dots removed, white-space runs collapsed to one space, trimmed."""
    collapsed = F.regexp_replace(F.regexp_replace(F.lower(name), "\\.", ""), "(?U)\\s+", " ")
    return F.regexp_replace(collapsed, "^ | $", "")


def beneficiary_name_variants(aiuti: DataFrame) -> DataFrame:
    names = (
        aiuti.where(F.col(CF).isNotNull() & F.col("DENOMINAZIONE_BENEFICIARIO").isNotNull())
        .select(CF, F.col("DENOMINAZIONE_BENEFICIARIO").alias("name"))
        .distinct()
    )
    return (
        names.groupBy(CF)
        .agg(
            F.count(F.lit(1)).alias("names"),
            F.count_distinct(normalized_name(F.col("name"))).alias("normalized_names"),
            F.array_sort(F.collect_list("name")).alias("name_list"),
        )
        .where(F.col("names") >= 2)
    )


NEAR_DUPLICATE_KEY = [CF, "CAR", "DATA_CONCESSIONE", "CUP"]


def near_duplicate_grants(aiuti: DataFrame) -> DataFrame:
    pairs = aiuti.where(all_not_null([*NEAR_DUPLICATE_KEY, "COR"])).select(*NEAR_DUPLICATE_KEY, "COR").distinct()
    return (
        pairs.groupBy(*NEAR_DUPLICATE_KEY)
        .agg(F.count(F.lit(1)).alias("cor_count"), F.array_sort(F.collect_list("COR")).alias("cors"))
        .where(F.col("cor_count") >= 2)
    )


def duplicate_concession_codes(aiuti: DataFrame) -> DataFrame:
    row = F.struct(*[F.col(c) for c in GRANT_COLUMNS])
    return (
        aiuti.where(F.col("COR").isNotNull())
        .groupBy("COR")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("FILE_SOURCE").alias("files"),
            F.min(row).eqNullSafe(F.max(row)).alias("identical"),
        )
        .where(F.col("rows") >= 2)
    )


def distinct_grants(aiuti: DataFrame) -> DataFrame:
    return aiuti.select(*GRANT_COLUMNS).distinct()


def grants_per_source_file(aiuti: DataFrame) -> DataFrame:
    return aiuti.groupBy("FILE_SOURCE").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("COR").alias("concessions"),
        F.count_distinct("ANNO").alias("years"),
        F.min("ANNO").alias("min_year"),
        F.max("ANNO").alias("max_year"),
    )


def instrument_code_descriptions(strumenti: DataFrame) -> DataFrame:
    """Instrument codes recorded with more than one description, and those descriptions."""
    pairs = (
        strumenti.where(F.col("COD_STRUMENTO").isNotNull() & F.col("DES_STRUMENTO").isNotNull())
        .groupBy("COD_STRUMENTO", "DES_STRUMENTO")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    return (
        pairs.groupBy("COD_STRUMENTO")
        .agg(
            F.count(F.lit(1)).alias("descriptions"),
            F.sum("_rows").alias("instruments"),
            F.array_sort(F.collect_list("DES_STRUMENTO")).alias("description_list"),
        )
        .where(F.col("descriptions") >= 2)
    )


def concessions_across_years(aiuti: DataFrame) -> DataFrame:
    """Concession codes stored under more than one year, with the years and the dates behind them."""
    per_year = (
        aiuti.where(F.col("COR").isNotNull())
        .groupBy("COR", "ANNO")
        .agg(F.count(F.lit(1)).alias("_rows"), F.collect_set("DATA_CONCESSIONE").alias("_dates"))
    )
    return (
        per_year.groupBy("COR")
        .agg(
            F.count(F.lit(1)).alias("years"),
            F.sum("_rows").alias("rows"),
            F.array_sort(F.collect_list("ANNO")).alias("year_list"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("_dates")))).alias("dates"),
        )
        .where(F.col("years") >= 2)
    )
