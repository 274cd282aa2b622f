"""Export jobs: a stored table, and the per-grant rollup by year, as delimited text; and a masked copy for release.

Each job writes its output and returns the output read back, so a caller
can check that the export is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from grantlake.operators.privacy import mask_persons
from grantlake.operators.rollup import ROLLUP_COLUMNS, grant_rollup
from grantlake.schemas import ROLLUP_GROUP_COLUMNS, ROLLUP_MEASURE_COLUMNS, TABLE_SCHEMAS
from grantlake.session import job_folder
from grantlake.sinks import delimited
from grantlake.sinks.parquet import write_table_replacing_all, write_tables
from grantlake.sources.tables import read_table, read_tables

# Rollup file layout: the 13 grant attributes, then the six measures.
ROLLUP_FILE_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ROLLUP_GROUP_COLUMNS]
    + [
        T.StructField("IMPORTO_NOMINALE_TOTALE", T.DoubleType()),
        T.StructField("ELEMENTO_DI_AIUTO_TOTALE", T.DoubleType()),
        T.StructField("NUM_COMPONENTI", T.LongType()),
        T.StructField("NUM_STRUMENTI", T.LongType()),
        T.StructField("COD_STRUMENTI", T.StringType()),
        T.StructField("SETTORI_ATTIVITA", T.StringType()),
    ]
)


def export_masked(spark: SparkSession, root: str, output_root: str, secret: str) -> DataFrame:
    """Write the dataset with natural persons masked to ``output_root``; its grant table read back.

    The same code and ``secret`` give the same pseudonym in every release, so releases can be joined.
    """
    released = read_tables(spark, root).views()
    released["aiuti"] = mask_persons(released["aiuti"], secret)
    write_tables([(df, f"{output_root}/{name}", name) for name, df in released.items()], write_table_replacing_all)
    return read_table(spark, output_root, "aiuti")


def masked_release(spark: SparkSession, root: str, secret: str = "example") -> DataFrame:
    """``export_masked`` into a folder of this run."""
    return export_masked(spark, root, job_folder(spark, "release"), secret)


def export_table(spark: SparkSession, root: str, table: str, output: str, delimiter: str = ",") -> DataFrame:
    """Write ``table`` whole to ``output`` with a header; the output read back."""
    delimited.write_delimited(read_table(spark, root, table), output, delimiter)
    return delimited.read_delimited(spark, output, TABLE_SCHEMAS[table], delimiter).drop("_file_path")


def export_rollup_by_year(spark: SparkSession, root: str, output: str, delimiter: str = ",", single_file: bool = False) -> DataFrame:
    """Write the per-grant rollup as ``{stem}_{ANNO}{ext}`` outputs; the outputs read back."""
    t = read_tables(spark, root, optional=("componenti", "strumenti"))
    rolled = grant_rollup(t.aiuti, t.componenti, t.strumenti)
    ordered_cols = [*ROLLUP_GROUP_COLUMNS, *ROLLUP_MEASURE_COLUMNS, "ANNO"]
    outputs = delimited.write_by_year(rolled.select(*ordered_cols), output, delimiter, single_file)
    return delimited.read_by_year(spark, outputs, ROLLUP_FILE_SCHEMA, delimiter).select(*ROLLUP_COLUMNS)


def table_delimited_export(spark: SparkSession, root: str, table: str = "aiuti", delimiter: str = ",") -> DataFrame:
    """Export one stored table to a fresh folder; the rows read back."""
    return export_table(spark, root, table, f"{job_folder(spark, 'export')}/{table}.csv", delimiter)


def grant_rollup_export(spark: SparkSession, root: str, delimiter: str = ",") -> DataFrame:
    """Export the rollup by year to a fresh folder; the rows read back."""
    return export_rollup_by_year(spark, root, f"{job_folder(spark, 'rollup-export')}/rollup.csv", delimiter)
