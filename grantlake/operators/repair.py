"""Repeated and parentless rows of the stored tables, set apart from those to keep.

Equal rows are first merged into one with a count.  All further work is on these, so
a row loaded a million times costs no more than one, and what is set aside
is stored once with its ``copies``.

Whole rows are the keys here, so a task must hold all of its rows.  The number of tasks
therefore follows the number of rows, and each table is sorted out once, in staged rows
from which both the kept ones and those set aside are read.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantlake.operators.linkage import COMPONENT_GRANT_KEY, COMPONENT_KEY, GRANT_KEY, all_not_null, unmatched_join_keys
from grantlake.session import drop_stage, stage
from grantlake.sources.tables import GrantTables

# Stored rows that one task merges or joins, about 50 MB of grants in memory.
ROWS_PER_TASK = 50_000


@dataclass(frozen=True)
class Separated:
    """Rows of one table to keep, and those set aside with their ``reason`` and ``copies``; both read staged rows."""

    kept: DataFrame
    aside: DataFrame
    staged: tuple[DataFrame, str | None]

    def drop(self) -> None:
        """Release the staged rows once both frames have been written."""
        drop_stage(self.kept.sparkSession, *self.staged)


def _tasks(rows: DataFrame) -> int:
    return max(rows.sparkSession.sparkContext.defaultParallelism, math.ceil(rows.count() / ROWS_PER_TASK))


def _merged(rows: DataFrame, keys: list[str], tasks: int) -> DataFrame:
    """Equal rows as one with its ``copies``, rows of equal ``keys`` in one task."""
    columns = [c for c in rows.columns if c not in keys] + keys
    # Copies meet within their part of the input first, so a row with very many doesn't land in one task.
    near = rows.withColumn("_part", F.spark_partition_id()).repartition(tasks, "_part", *keys)
    counted = near.groupBy("_part", *columns).agg(F.count(F.lit(1)).alias("copies"))
    return counted.repartition(tasks, *keys).groupBy(*columns).agg(F.sum("copies").alias("copies"))


def _separated(marked: DataFrame, columns: list[str]) -> Separated:
    """Both frames of a table's merged rows, which say whether one copy is ``kept`` and why others are not."""
    staged = stage(marked.select(*columns, "copies", "reason", "kept"))
    rest = staged[0].withColumn("copies", F.col("copies") - F.col("kept").cast("bigint")).where("copies > 0")
    return Separated(staged[0].where("kept").select(*columns), rest.select(*columns, "copies", "reason"), staged)


def _separate_grants(aiuti: DataFrame) -> Separated:
    """Grants equal but for their source file are one; the smallest file name stays."""
    same = [c for c in aiuti.columns if c != "FILE_SOURCE"]
    by_file = Window.partitionBy(*same).orderBy(F.col("FILE_SOURCE").asc_nulls_last())
    merged = _merged(aiuti, same, _tasks(aiuti))
    return _separated(
        merged.withColumns({"kept": F.row_number().over(by_file) == 1, "reason": F.lit("repeated")}), aiuti.columns
    )


def _separate_children(rows: DataFrame, parents: DataFrame, keys: list[str], parent_keys: list[str]) -> Separated:
    tasks = _tasks(rows)
    # A row with a null key gets one that matches nothing.
    joined = [f"__lk{i}" for i in range(len(keys))]
    merged = _merged(rows.select("*", *unmatched_join_keys(rows, keys)), joined, tasks)
    known = parents.where(all_not_null(parent_keys)).select(*parent_keys).toDF(*joined).repartition(tasks, *joined).distinct()
    marked = merged.join(known.withColumn("kept", F.lit(True)), joined, "left").withColumn(
        "kept", F.coalesce("kept", F.lit(False))
    )
    return _separated(marked.withColumn("reason", F.when(F.col("kept"), "repeated").otherwise("orphan")), rows.columns)


def separate(stored: GrantTables) -> dict[str, Separated]:
    """Each table's rows to keep and rows to set aside.

    A component without a grant is an orphan, and so is an instrument whose components are all orphans or missing.
    """
    components = _separate_children(stored.componenti, stored.aiuti, COMPONENT_GRANT_KEY, GRANT_KEY)
    return {
        "aiuti": _separate_grants(stored.aiuti),
        "componenti": components,
        "strumenti": _separate_children(stored.strumenti, components.kept, COMPONENT_KEY, COMPONENT_KEY),
    }
