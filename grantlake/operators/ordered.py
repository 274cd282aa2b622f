"""Positions and running totals inside groups, safe for hot groups.

``Window.partitionBy(g).orderBy(o)`` sorts each whole group in one task; a
region or measure holding a third of all rows would then sit on one
executor.  ``running_totals`` computes the same result without that limit:

1. range-partition on ``(group, order)``: the sampler cuts a large group into
   many consecutive partitions, each sorted locally;
2. per partition and group, a local running total (a window keyed by the
   partition id, so no partition-sized group exists);
3. per partition and group, the partition's subtotal; a group continuing
   from earlier partitions gets the sum of those subtotals as an offset.
   Only the first group of a partition can continue from an earlier one,
   so the offset table has at most one row per partition and is broadcast
   with that bound.

The order given must be total (add a unique tiebreaker) so recomputed
partitions reproduce the same positions.

The input feeds several branches (local totals, subtotals, group counts),
so it is staged once (``cut_lineage``) instead of recomputing whatever
produced it for each branch.  So are the range-partitioned rows with their
partition ids: partitioned twice, the same rows may be cut at other places.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantlake.session import cut_lineage

POSITION = "_pos"


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def running_totals(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    value_cols: list[str] = (),
    num_partitions: int | None = None,
    stage_input: bool = True,
) -> DataFrame:
    """Add ``_pos`` (1-based position in group) and ``_run_<v>`` running sums.

    ``order`` is a list of sort expressions (ascending or descending).
    """
    n = _partitions(df, num_partitions)
    if stage_input:
        df = cut_lineage(df, persist_fallback=False)
    sort_spec = [*[F.col(c).asc_nulls_first() for c in group_cols], *order]
    tagged = (
        df.repartitionByRange(n, *sort_spec)
        .sortWithinPartitions(*sort_spec)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    # Both branches below match rows by partition, so they must see the same ones.
    tagged = cut_lineage(tagged)

    local_w = Window.partitionBy("_pid", *group_cols).orderBy("_mid").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = tagged.select(
        *df.columns,
        "_pid",
        F.count(F.lit(1)).over(local_w).alias("_lpos"),
        *[F.sum(v).over(local_w).alias(f"_l_{v}") for v in value_cols],
    )

    subtotal = tagged.groupBy("_pid", *group_cols).agg(
        F.count(F.lit(1)).alias("_cnt"), *[F.sum(v).alias(f"_t_{v}") for v in value_cols]
    )
    before_w = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = subtotal.select(
        "_pid",
        *group_cols,
        F.sum("_cnt").over(before_w).alias("_ocnt"),
        *[F.sum(f"_t_{v}").over(before_w).alias(f"_o_{v}") for v in value_cols],
    ).where(F.col("_ocnt").isNotNull())

    lo, of = local.alias("_loc"), F.broadcast(offsets.alias("_off"))
    cond = reduce(
        lambda a, b: a & b,
        [F.col("_loc._pid") == F.col("_off._pid"), *[F.col(f"_loc.{c}").eqNullSafe(F.col(f"_off.{c}")) for c in group_cols]],
    )
    joined = lo.join(of, cond, "left")
    return joined.select(
        *[F.col(f"_loc.{c}").alias(c) for c in df.columns],
        (F.col("_loc._lpos") + F.coalesce(F.col("_off._ocnt"), F.lit(0))).alias(POSITION),
        *[
            (F.col(f"_loc._l_{v}") + F.coalesce(F.col(f"_off._o_{v}"), F.lit(0))).alias(f"_run_{v}")
            for v in value_cols
        ],
    )


def group_counts(df: DataFrame, group_cols: list[str], name: str = "_n") -> DataFrame:
    return df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias(name))


def dense_ranks(
    df: DataFrame,
    group_cols: list[str],
    value_col: str,
    descending: bool = True,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``rank``: the dense rank of ``value_col`` inside each group.

    Dense rank is the position of the value among the group's distinct
    values, so positions are taken over distinct (group, value) pairs and
    joined back.
    """
    df = cut_lineage(df, persist_fallback=False)
    distinct_values = df.select(*group_cols, value_col).distinct()
    order = [F.col(value_col).desc_nulls_last() if descending else F.col(value_col).asc_nulls_first()]
    ranked = running_totals(distinct_values, group_cols, order, num_partitions=num_partitions)
    keys = [*group_cols, value_col]
    left, right = df.alias("_l"), ranked.alias("_r")
    cond = reduce(lambda a, b: a & b, [F.col(f"_l.{c}").eqNullSafe(F.col(f"_r.{c}")) for c in keys])
    return left.join(right, cond).select(
        *[F.col(f"_l.{c}").alias(c) for c in df.columns], F.col(f"_r.{POSITION}").cast("int").alias("rank")
    )


def value_at_positions(
    df: DataFrame,
    group_cols: list[str],
    value_col: str,
    tiebreak: list[str],
    positions: dict[str, Column],
    num_partitions: int | None = None,
) -> DataFrame:
    """Per group, the ascending-order value of ``value_col`` at named positions.

    ``positions`` maps an output name to an expression over ``_n`` (the
    group's row count) giving a 1-based position.  Returns one row per group
    with ``_n`` and one column per name.
    """
    df = cut_lineage(df.select(*group_cols, value_col, *tiebreak), persist_fallback=False)
    order = [F.col(value_col).asc_nulls_first(), *[F.col(c).asc_nulls_first() for c in tiebreak]]
    placed = running_totals(df, group_cols, order, num_partitions=num_partitions, stage_input=False)
    counts = group_counts(df, group_cols).alias("_c")
    placed = placed.alias("_p")
    cond = reduce(lambda a, b: a & b, [F.col(f"_p.{c}").eqNullSafe(F.col(f"_c.{c}")) for c in group_cols])
    with_n = placed.join(counts, cond).select(
        *[F.col(f"_p.{c}").alias(c) for c in group_cols], F.col(f"_p.{value_col}").alias(value_col),
        F.col(f"_p.{POSITION}").alias(POSITION), F.col("_c._n").alias("_n"),
    )
    wanted = reduce(lambda a, b: a | b, [F.col(POSITION) == expr for expr in positions.values()])
    picked = with_n.where(wanted)
    return picked.groupBy(*group_cols).agg(
        F.first("_n").alias("_n"),
        *[F.max(F.when(F.col(POSITION) == expr, F.col(value_col))).alias(name) for name, expr in positions.items()],
    )
