"""The ingest job: an XML delivery corpus to three year-partitioned tables.

Steps, all on Spark:

1. the input is checked before anything is written, so a wrong path never
   wipes an existing dataset;
2. the corpus is sanitized and parsed once; the flat rows are cut from
   their lineage (checkpoint in the shared folder) so the three table
   writes and the reports read them instead of parsing again, and deleted
   once the tables are written;
3. ``aiuti``, ``componenti`` and ``strumenti`` are written as Parquet
   partitioned by ``ANNO`` with the declared schemas, each replacing its
   whole earlier table (years absent now disappear too);
4. failed files are quarantined: they contribute no rows, the others load,
   and their paths go to a text failure list (one per line), which replaces
   an earlier run's; after a clean run there is none;
5. the result is the number of rows written to each table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlake.operators import normalize
from grantlake.plans.deliveries import read_deliveries
from grantlake.schemas import DELIVERY_NAMESPACE, REGISTRY_NAMESPACE
from grantlake.session import cut_lineage, drop_stage, job_folder, stage
from grantlake.sinks.failure_list import FAILURE_LIST, path_exists, write_failure_list
from grantlake.sinks.parquet import write_table_replacing_all, write_tables
from grantlake.sources import xml_files
from grantlake.sources.tables import read_table

@dataclass(frozen=True)
class IngestResult:
    counts: DataFrame
    report: DataFrame
    failures: DataFrame


def row_counts(report: DataFrame) -> DataFrame:
    """Rows written per table, from the per-file report of the files that loaded."""
    totals = report.where(~F.col("failed")).agg(
        F.coalesce(F.sum("grants"), F.lit(0)).alias("aiuti"),
        F.coalesce(F.sum("components"), F.lit(0)).alias("componenti"),
        F.coalesce(F.sum("instruments"), F.lit(0)).alias("strumenti"),
    )
    return totals.select(
        F.explode(
            F.array(
                *[F.struct(F.lit(t).alias("table_name"), F.col(t).cast("bigint").alias("row_count"))
                  for t in ("aiuti", "componenti", "strumenti")]
            )
        ).alias("_t")
    ).select("_t.table_name", "_t.row_count")


def ingest_corpus(files: DataFrame, output_root: str, namespace: str, any_name: bool = False) -> IngestResult:
    """Parse ``files`` once and write the three tables and the failure list under ``output_root``.

    Only names ending in ``.xml`` are read, unless ``any_name`` is set.
    """
    rows, staged = stage(xml_files.parse_corpus(files, namespace, any_name=any_name))
    parsed = xml_files.ParsedCorpus(rows)
    root = output_root.rstrip("/")
    write_tables(
        [
            (normalize.grants(parsed), f"{root}/aiuti", "aiuti"),
            (normalize.components(parsed), f"{root}/componenti", "componenti"),
            (normalize.instruments(parsed), f"{root}/strumenti", "strumenti"),
        ],
        write_table_replacing_all,
    )
    report = cut_lineage(normalize.file_report(parsed))
    if staged:
        drop_stage(files.sparkSession, rows, staged)
    failures = report.where(F.col("failed")).select("path")
    write_failure_list(failures, f"{root}/{FAILURE_LIST}")
    return IngestResult(row_counts(report), report, failures)


def ingest_directory(
    spark: SparkSession, input_dir: str, output_root: str, namespace: str = REGISTRY_NAMESPACE
) -> IngestResult:
    """Ingest every ``*.xml`` file below ``input_dir`` into ``output_root``."""
    if not path_exists(spark, input_dir):
        raise FileNotFoundError(f"input {input_dir} does not exist; output left as it was")
    files = xml_files.read_xml_files(spark, input_dir).union(xml_files.empty_xml_files(spark, input_dir))
    if files.select("path").isEmpty():
        raise FileNotFoundError(f"no {xml_files.XML_SUFFIX} file below {input_dir}; output left as it was")
    return ingest_corpus(files, output_root, namespace)


def ingest_file(
    spark: SparkSession, path: str, output_root: str, namespace: str = REGISTRY_NAMESPACE
) -> IngestResult:
    """Ingest one file, whatever its name, as the whole input."""
    if not path_exists(spark, path):
        raise FileNotFoundError(f"input {path} does not exist; output left as it was")
    return ingest_corpus(xml_files.read_single_file(spark, path), output_root, namespace, any_name=True)


def single_file_ingest(spark: SparkSession, root: str, namespace: str = DELIVERY_NAMESPACE) -> DataFrame:
    """Load the deliveries that a folder ingest passes over for their names; their grants."""
    files = read_deliveries(spark, root).where(~F.col("path").endswith(xml_files.XML_SUFFIX))
    out = job_folder(spark, "single-files")
    ingest_corpus(files, out, namespace, any_name=True)
    return read_table(spark, out, "aiuti")


def xml_to_tables_ingest(spark: SparkSession, root: str, namespace: str = DELIVERY_NAMESPACE) -> DataFrame:
    """Ingest the dataset's delivered files into a fresh dataset; rows written per table."""
    files = read_deliveries(spark, root)
    return ingest_corpus(files, job_folder(spark, "ingest"), namespace).counts
