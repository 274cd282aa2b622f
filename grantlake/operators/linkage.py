"""Joins between grants, components and instruments.

The three tables link on

* ``aiuti(CAR, COR, ANNO)`` -> ``componenti(CAR_AIUTO, COR_AIUTO, ANNO)``
* ``componenti(ID_COMPONENTE_AIUTO, ANNO)`` -> ``strumenti(ID_COMPONENTE_AIUTO, ANNO)``

``ANNO`` is part of every key: the tables are partitioned by year and a child
stored under another year never matches.  A null key never matches.

Null keys get special treatment in every join here: a row whose key has a
null joins under a key that matches nothing, a hash of the row, instead of
the null key.  A hash-partitioned join would otherwise route all keyless
rows to the single partition of the null key, one reducer holding them all.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from grantlake.schemas import COMPONENT_COLUMNS, GRANT_COLUMNS, INSTRUMENT_COLUMNS

GRANT_KEY = ["CAR", "COR", "ANNO"]
COMPONENT_GRANT_KEY = ["CAR_AIUTO", "COR_AIUTO", "ANNO"]
COMPONENT_KEY = ["ID_COMPONENTE_AIUTO", "ANNO"]


def all_not_null(columns: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])


def any_null(columns: list[str]) -> Column:
    return ~all_not_null(columns)


# Prefix of the join key given to rows whose key has a null; control
# characters never survive ingest, so no stored code starts with it.
UNMATCHED_KEY_PREFIX = "\u0000no-key:"


def unmatched_join_keys(df: DataFrame, keys: list[str]) -> list[Column] | None:
    """Join-key columns where a row with a null key gets a value that matches nothing.

    The first string key of such a row becomes a prefixed hash of the whole
    row, so keyless rows spread over all tasks instead of sharing the null
    key's single partition.  Returns ``None`` when no key is a string.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    text_keys = [k for k in keys if isinstance(types[k], T.StringType)]
    if not text_keys:
        return None
    keyless = any_null(keys)
    spread = F.concat(F.lit(UNMATCHED_KEY_PREFIX), F.xxhash64(*[F.col(c) for c in df.columns]).cast("string"))
    out = []
    for i, k in enumerate(keys):
        if k == text_keys[0]:
            out.append(F.when(keyless, spread).otherwise(F.col(k)).alias(f"__lk{i}"))
        else:
            out.append(F.col(k).alias(f"__lk{i}"))
    return out


def left_join_keyed(
    left: DataFrame,
    right: DataFrame,
    left_keys: list[str],
    right_keys: list[str],
    right_columns: list[str],
) -> DataFrame:
    """``left LEFT JOIN right`` on equal, non-null keys.

    Output: every left column, then ``right_columns``.  Left rows with a null
    key cannot match; they take part in the same join under a key that
    matches nothing (one scan of ``left``, no pile-up on the null key).
    """
    right_types = {f.name: f.dataType for f in right.schema.fields}
    renamed = right.select(
        *[F.col(rk).alias(f"__k{i}") for i, rk in enumerate(right_keys)],
        *[F.col(c) for c in right_columns],
    ).where(all_not_null([f"__k{i}" for i in range(len(right_keys))]))
    join_keys = unmatched_join_keys(left, left_keys)
    if join_keys is None:
        cond = [left[lk] == renamed[f"__k{i}"] for i, lk in enumerate(left_keys)]
        keyed = left.where(all_not_null(left_keys)).join(renamed, cond, "left").select(
            *[left[c] for c in left.columns], *[renamed[c] for c in right_columns]
        )
        keyless = left.where(any_null(left_keys)).select(
            *[F.col(c) for c in left.columns],
            *[F.lit(None).cast(right_types[c]).alias(c) for c in right_columns],
        )
        return keyed.unionByName(keyless)
    tagged = left.select(*[F.col(c) for c in left.columns], *join_keys)
    cond = [tagged[f"__lk{i}"] == renamed[f"__k{i}"] for i in range(len(left_keys))]
    return tagged.join(renamed, cond, "left").select(
        *[tagged[c] for c in left.columns], *[renamed[c] for c in right_columns]
    )


def join_grants_components(aiuti: DataFrame, componenti: DataFrame) -> DataFrame:
    """Each grant row with each matching component row; unmatched grants once, with nulls."""
    extra = [c for c in COMPONENT_COLUMNS if c not in ("CAR_AIUTO", "COR_AIUTO", "ANNO")]
    return left_join_keyed(
        aiuti.select(*GRANT_COLUMNS), componenti, GRANT_KEY, COMPONENT_GRANT_KEY, extra
    )


def join_components_instruments(componenti: DataFrame, strumenti: DataFrame) -> DataFrame:
    """Each component row with each matching instrument row; unmatched components once, with nulls."""
    extra = [c for c in INSTRUMENT_COLUMNS if c not in ("ID_COMPONENTE_AIUTO", "ANNO")]
    return left_join_keyed(
        componenti.select(*COMPONENT_COLUMNS), strumenti, COMPONENT_KEY, COMPONENT_KEY, extra
    )


# ---------------------------------------------------------------------------
# Aid linked to a set of grants
# ---------------------------------------------------------------------------


def instrument_amounts(strumenti: DataFrame) -> DataFrame:
    """Aid and nominal per component key, each distinct instrument row counted once.

    Distinct instrument rows sharing ``(ID_COMPONENTE_AIUTO, ANNO)`` link to
    exactly the same grants, so they can be summed per key before any join.
    Partitioning by the key first lets the de-duplication, the sum and the
    later join on the key share one shuffle.
    """
    return (
        strumenti.where(all_not_null(COMPONENT_KEY))
        .select(*INSTRUMENT_COLUMNS)
        .distinct()
        .groupBy(*COMPONENT_KEY)
        .agg(
            F.sum("ELEMENTO_DI_AIUTO").alias("aid"),
            F.sum("IMPORTO_NOMINALE").alias("nominal"),
        )
    )


def component_links(componenti: DataFrame) -> DataFrame:
    """Distinct (component key -> grant key) edges with no null part, partitioned by grant key."""
    return (
        componenti.select(*COMPONENT_KEY, *COMPONENT_GRANT_KEY[:2])
        .where(all_not_null(COMPONENT_KEY + COMPONENT_GRANT_KEY))
        .distinct()
    )


def linked_aid(
    groups: DataFrame,
    componenti: DataFrame,
    strumenti: DataFrame,
    group_columns: list[str],
) -> DataFrame:
    """Aid and nominal of each group of grant rows.

    ``groups`` holds grant rows (at least ``CAR``, ``COR``, ``ANNO``) tagged
    with ``group_columns``.  A group's aid sums ``ELEMENTO_DI_AIUTO`` (its
    nominal ``IMPORTO_NOMINALE``) over the distinct instrument rows linked to
    any of its grant rows, so an instrument reached through several grant
    rows or components of the group counts once.  Groups with no linked
    instrument are absent here; callers default them to 0.0.

    The plan joins on near-unique keys only: group tags to grant keys (one
    shuffle by grant key, shared with the component edges), then to
    component keys (one shuffle by component key, shared with the instrument
    amounts).  A hot group (one measure, one region) is only ever
    aggregated, combined map-side, never joined on.
    """
    tags = [F.col(c).alias(f"__g{i}") for i, c in enumerate(group_columns)]
    tag_names = [f"__g{i}" for i in range(len(group_columns))]
    keyed = (
        groups.where(all_not_null(GRANT_KEY))
        .select(*tags, F.col("CAR").alias("__car"), F.col("COR").alias("__cor"), F.col("ANNO").alias("__anno"))
        .distinct()
    )
    links = component_links(componenti)
    reached = (
        keyed.join(
            links,
            (keyed["__car"] == links["CAR_AIUTO"])
            & (keyed["__cor"] == links["COR_AIUTO"])
            & (keyed["__anno"] == links["ANNO"]),
        )
        .select(*tag_names, "ID_COMPONENTE_AIUTO", links["ANNO"])
        .distinct()
    )
    return (
        reached.join(instrument_amounts(strumenti), COMPONENT_KEY)
        .groupBy(*tag_names)
        .agg(F.sum("aid").alias("aid"), F.sum("nominal").alias("nominal"))
        .select(*[F.col(t).alias(c) for t, c in zip(tag_names, group_columns)], "aid", "nominal")
    )


def join_null_safe(left: DataFrame, right: DataFrame, columns: list[str], how: str = "left") -> DataFrame:
    """Join on ``columns`` where nulls compare equal (groups keyed by a null value)."""
    cond = reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in columns])
    others = [c for c in right.columns if c not in columns]
    return left.join(right, cond, how).select(*[left[c] for c in left.columns], *[right[c] for c in others])


def with_linked_aid(
    measures: DataFrame,
    grants: DataFrame,
    componenti: DataFrame,
    strumenti: DataFrame,
    group_columns: list[str],
) -> DataFrame:
    """Attach ``aid`` and ``nominal`` (0.0 when nothing links) to per-group ``measures``.

    ``measures`` has one row per group.  The two per-group tables are merged
    by a union and a group-by rather than a join: grouping treats a null
    group value as a value, and each side ships one partial row per group.
    """
    amounts = linked_aid(grants, componenti, strumenti, group_columns)
    measure_columns = [c for c in measures.columns if c not in group_columns]
    left = measures.select(
        *group_columns, *measure_columns, F.lit(True).alias("_present"),
        F.lit(None).cast("double").alias("aid"), F.lit(None).cast("double").alias("nominal"),
    )
    right = amounts.select(
        *group_columns,
        *[F.lit(None).cast(measures.schema[c].dataType).alias(c) for c in measure_columns],
        F.lit(None).cast("boolean").alias("_present"), "aid", "nominal",
    )
    merged = left.unionByName(right).groupBy(*group_columns).agg(
        *[F.first(c, ignorenulls=True).alias(c) for c in measure_columns],
        F.max("_present").alias("_present"),
        F.coalesce(F.sum("aid"), F.lit(0.0)).alias("aid"),
        F.coalesce(F.sum("nominal"), F.lit(0.0)).alias("nominal"),
    )
    return merged.where(F.col("_present")).select(*measures.columns, "aid", "nominal")
