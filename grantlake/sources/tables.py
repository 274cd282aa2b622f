"""Scans of the stored tables (parquet, with declared schemas).

A dataset root holds one folder per table, Hive-partitioned by ``ANNO``
(``aiuti/ANNO=2022/part-*.parquet``), as the ingest job writes it.  A root may
also hold a table as a single Parquet file named ``<table>.parquet`` where
``ANNO`` is an ordinary column; both layouts read the same way.

Reads always use the declared schema: columns missing from an older file
come back as null, and no type is ever inferred from the data.  A filter on
``ANNO`` prunes partition folders; filters on other columns and the column
selection reach the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from grantlake.schemas import TABLE_NAMES, TABLE_SCHEMAS


def table_locations(root: str, table: str) -> list[str]:
    """Candidate locations of ``table`` under ``root``, in order of preference."""
    root = root.rstrip("/")
    return [f"{root}/{table}", f"{root}/{table}.parquet"]


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read one stored table with its declared schema, all partitions."""
    if table not in TABLE_SCHEMAS:
        raise ValueError(f"unknown table {table!r}; expected one of {list(TABLE_SCHEMAS)}")
    schema = TABLE_SCHEMAS[table]
    last_error: Exception | None = None
    for location in table_locations(root, table):
        try:
            df = spark.read.schema(schema).parquet(location)
        except (AnalysisException, SparkRuntimeException) as exc:
            if "INVALID_PARTITION_VALUE" in str(exc):
                df = _read_skipping_odd_year_folders(spark, location, schema)
            elif "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
                last_error = exc
                continue
            else:
                raise
        # Partition discovery appends ANNO last; restore the stored order.
        return df.select(*[F.col(c) for c in schema.fieldNames()])
    raise FileNotFoundError(f"table {table!r} not found under {root}") from last_error


def _read_skipping_odd_year_folders(spark: SparkSession, location: str, schema: T.StructType) -> DataFrame:
    """Read a year-partitioned table some of whose ``ANNO=`` folders are not integers.

    Such folders (``ANNO=x``) are skipped: the year is read as text and only
    integer folder names are kept.  The filter is on the partition column
    alone, so Spark still prunes by folder and never opens the skipped files.
    """
    as_text = T.StructType(
        [T.StructField(f.name, T.StringType() if f.name == "ANNO" else f.dataType, True) for f in schema.fields]
    )
    df = spark.read.schema(as_text).parquet(location)
    return df.where(F.col("ANNO").rlike("^-?[0-9]{1,9}$")).withColumn("ANNO", F.col("ANNO").cast("int"))


def empty_table(spark: SparkSession, table: str) -> DataFrame:
    """A typed, empty stand-in for a table (or a year) that has no rows."""
    return spark.createDataFrame([], TABLE_SCHEMAS[table])


@dataclass(frozen=True)
class GrantTables:
    """The three stored tables of one dataset."""

    aiuti: DataFrame
    componenti: DataFrame
    strumenti: DataFrame

    def views(self, prefix: str = "") -> dict[str, DataFrame]:
        return {f"{prefix}aiuti": self.aiuti, f"{prefix}componenti": self.componenti, f"{prefix}strumenti": self.strumenti}

    def register(self, prefix: str = "") -> None:
        """Register the three tables as temporary views for Spark SQL."""
        for name, df in self.views(prefix).items():
            df.createOrReplaceTempView(name)


def read_tables(spark: SparkSession, root: str, optional: tuple[str, ...] = ()) -> GrantTables:
    """Read all three stored tables of a dataset root.

    Tables named in ``optional`` may be absent; an empty table of the declared
    schema stands in for them, so joins keep their left rows.
    """
    frames = []
    for t in TABLE_NAMES:
        try:
            frames.append(read_table(spark, root, t))
        except FileNotFoundError:
            if t not in optional:
                raise
            frames.append(empty_table(spark, t))
    return GrantTables(*frames)


def with_required_columns(df: DataFrame, table: str) -> DataFrame:
    """Give a DataFrame in hand every declared column of ``table``, in order.

    Missing columns are added as typed nulls; present ones are cast to the
    declared type.  Extra columns are dropped.
    """
    schema = TABLE_SCHEMAS[table]
    present = set(df.columns)
    return df.select(
        *[
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def partition_years(aiuti: DataFrame) -> DataFrame:
    """The distinct concession years of the grant table, ascending.

    On a partitioned table this is answered from the folder names alone
    (``ANNO`` is a partition column), so no data file is scanned.
    """
    return aiuti.select("ANNO").where(F.col("ANNO").isNotNull()).distinct().orderBy("ANNO")


def read_year(spark: SparkSession, root: str, table: str, year: int) -> DataFrame:
    """One year of one table; the filter prunes every other partition folder."""
    return read_table(spark, root, table).where(F.col("ANNO") == F.lit(year))
