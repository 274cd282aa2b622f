"""Delimited-text exports of a table and of the per-grant rollup.

The CSV writer is set up so every value reads back unchanged: quotes are
escaped by doubling, outer white space is kept, a null is written as an
empty field and ``''`` as a quoted empty field, and values with line breaks
are quoted (read them back with ``multiLine``).  Amounts are written in
Java's shortest round-trip form, so they read back as the same doubles.

Exports are written by many tasks as part files.  The rollup export writes
all years in one job partitioned by ``ANNO`` and then renames each year's
folder to ``{stem}_{year}{ext}``.
"""

from __future__ import annotations

import uuid
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_DELIMITER = ","
DEFAULT_EXTENSION = ".csv"

_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "encoding": "UTF-8",
}

_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "nullValue": "",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}

# The reader folds a quoted empty field into null; reading it as this marker
# first keeps '' and null apart.
_EMPTY_MARKER = "\u0001empty\u0001"


def write_delimited(df: DataFrame, location: str, delimiter: str = DEFAULT_DELIMITER, mode: str = "errorifexists") -> None:
    """Write ``df`` whole as delimited text with a header row (part files in ``location``)."""
    df.write.mode(mode).options(**_WRITE_OPTIONS).option("sep", delimiter).csv(location)


def read_delimited(spark: SparkSession, locations: str | list[str], schema: T.StructType, delimiter: str = DEFAULT_DELIMITER) -> DataFrame:
    """Read delimited text written by ``write_delimited`` with a declared schema."""
    raw = (
        spark.read.schema(schema)
        .options(**_READ_OPTIONS)
        .option("emptyValue", _EMPTY_MARKER)
        .option("sep", delimiter)
        .csv(locations)
    )
    return raw.select(
        *[
            F.when(F.col(f.name) == _EMPTY_MARKER, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f.name)
            for f in schema.fields
        ],
        F.col("_metadata.file_path").alias("_file_path"),
    )


def split_output_name(output: str) -> tuple[str, str, str]:
    """``(parent, stem, extension)`` of an output name; the extension defaults to ``.csv``."""
    p = PurePosixPath(output)
    return str(p.parent), p.stem, (p.suffix or DEFAULT_EXTENSION)


def yearly_output_name(output: str, year: int) -> str:
    parent, stem, ext = split_output_name(output)
    return f"{parent}/{stem}_{year}{ext}"


def _hadoop_fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def write_by_year(df: DataFrame, output: str, delimiter: str = DEFAULT_DELIMITER, single_file: bool = False) -> list[str]:
    """Write ``df`` as one delimited output per ``ANNO``, named ``{stem}_{ANNO}{ext}``.

    One job writes every year (partitioned by ``ANNO``, rebalanced so a big
    year is written by many tasks); each year folder is then renamed to its
    output name.  If any of these outputs exists, none is written.  ``single_file``
    writes each year with a single task and moves that one file to the
    output name, so each year is exactly one file; it suits small exports
    only, as one task then writes a whole year.
    Returns the output locations, in year order.
    """
    spark = df.sparkSession
    parent, stem, _ = split_output_name(output)
    staging = f"{parent}/_{stem}_staging-{uuid.uuid4().hex[:12]}"
    arranged = df.repartition("ANNO") if single_file else df.hint("rebalance", "ANNO")
    (
        arranged.write.mode("errorifexists")
        .options(**_WRITE_OPTIONS)
        .option("sep", delimiter)
        .partitionBy("ANNO")
        .csv(staging)
    )
    fs, staging_path = _hadoop_fs(spark, staging)
    outputs = []
    statuses = fs.listStatus(staging_path)
    years = sorted(
        int(s.getPath().getName().split("=", 1)[1])
        for s in statuses
        if s.isDirectory() and s.getPath().getName().startswith("ANNO=")
    )
    targets = {year: yearly_output_name(output, year) for year in years}
    taken = [target for target in targets.values() if fs.exists(_hadoop_fs(spark, target)[1])]
    if taken:
        fs.delete(staging_path, True)  # made by this run
        raise FileExistsError(f"nothing exported, already there: {', '.join(taken)}")
    for year, target in targets.items():
        _, target_path = _hadoop_fs(spark, target)
        source = spark._jvm.org.apache.hadoop.fs.Path(staging_path, f"ANNO={year}")
        if single_file:
            parts = [st.getPath() for st in fs.listStatus(source) if st.getPath().getName().startswith("part-")]
            if len(parts) != 1:
                raise OSError(f"expected one part file for {year}, found {len(parts)}")
            source = parts[0]
        if not fs.rename(source, target_path):
            raise OSError(f"could not move {source} to {target}")
        outputs.append(target)
    # The staging folder was made by this run and now holds only markers.
    fs.delete(staging_path, True)
    return outputs


def read_by_year(spark: SparkSession, outputs: list[str], schema: T.StructType, delimiter: str = DEFAULT_DELIMITER) -> DataFrame:
    """Read yearly outputs back, taking ``ANNO`` from each output's name."""
    if not outputs:
        return spark.createDataFrame([], T.StructType([*schema.fields, T.StructField("ANNO", T.IntegerType())]))
    df = read_delimited(spark, outputs, schema, delimiter)
    # The year is in the output's name: a folder of part files or a single file.
    year = F.regexp_extract(F.col("_file_path"), "_(-?[0-9]+)[^/_]*(/part-[^/]*)?$", 1).cast("int")
    return df.withColumn("ANNO", year).drop("_file_path")
