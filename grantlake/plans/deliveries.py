"""Queries over the delivered XML files of a dataset root.

The deliveries are a table ``aid_files`` (path, modification_time,
size_bytes, content) under the root, either a folder or ``aid_files.parquet``.
Every function takes ``(spark, root)`` plus optional parameters and returns
a lazy DataFrame; each one parses the files it needs once.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlake.functions.cleansing import concession_date, is_amount
from grantlake.operators import normalize
from grantlake.schemas import AMOUNT_COLUMNS, DELIVERY_NAMESPACE
from grantlake.session import cut_lineage, job_folder
from grantlake.sinks.failure_list import FAILURE_LIST, write_failure_list
from grantlake.sources import xml_files
from grantlake.sources.tables import table_locations

DELIVERY_TABLE = "aid_files"


def read_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """The delivered files of a dataset root as a corpus."""
    for location in table_locations(root, DELIVERY_TABLE):
        try:
            return xml_files.corpus_from_table(spark.read.parquet(location))
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "Path does not exist" not in str(exc):
                raise
    raise FileNotFoundError(f"no {DELIVERY_TABLE} under {root}")


def parsed_deliveries(spark: SparkSession, root: str, namespace: str = DELIVERY_NAMESPACE) -> xml_files.ParsedCorpus:
    """The delivered files parsed into flat record rows (lazy; parsed when used)."""
    return xml_files.parse(read_deliveries(spark, root), namespace)


def xml_file_listing(spark: SparkSession, root: str) -> DataFrame:
    """Every delivered path ending in ``.xml`` (case-sensitive), with size and arrival time."""
    listed = xml_files.xml_file_listing(read_deliveries(spark, root))
    return listed.select("path", "size_bytes", "modification_time")


def xml_sanitize(spark: SparkSession, root: str) -> DataFrame:
    """Each ``.xml`` file's bytes without the control characters XML forbids, and how many went."""
    listed = xml_files.xml_file_listing(read_deliveries(spark, root))
    return xml_files.sanitize(listed).select("path", "content", "removed")


def grants_from_xml(spark: SparkSession, root: str, namespace: str = DELIVERY_NAMESPACE) -> DataFrame:
    """One grant row per record of the files that parse, in the stored layout."""
    return normalize.grants(parsed_deliveries(spark, root, namespace))


def components_from_xml(spark: SparkSession, root: str, namespace: str = DELIVERY_NAMESPACE) -> DataFrame:
    """One component row per component of each parsed record."""
    return normalize.components(parsed_deliveries(spark, root, namespace))


def instruments_from_xml(spark: SparkSession, root: str, namespace: str = DELIVERY_NAMESPACE) -> DataFrame:
    """One instrument row per instrument of each parsed component."""
    return normalize.instruments(parsed_deliveries(spark, root, namespace))


def ingest_file_report(spark: SparkSession, root: str, namespace: str = DELIVERY_NAMESPACE) -> DataFrame:
    """Per ``.xml`` file: whether it failed and the rows it gives each table."""
    return normalize.file_report(parsed_deliveries(spark, root, namespace))


def failed_files_manifest(spark: SparkSession, root: str, namespace: str = DELIVERY_NAMESPACE) -> DataFrame:
    """The ``.xml`` files that are not one well-formed document after cleaning.

    Their paths are also written as a text list in a fresh run folder, if there are any.
    """
    status = parsed_deliveries(spark, root, namespace).file_status()
    failures = cut_lineage(status.where(F.col("failed")).select("path"), persist_fallback=False)
    write_failure_list(failures, f"{job_folder(spark, 'failed-files')}/{FAILURE_LIST}")
    return failures


def xml_namespace_check(spark: SparkSession, root: str, namespace: str = DELIVERY_NAMESPACE) -> DataFrame:
    """Root namespace and registry record count of each file that parses."""
    status = parsed_deliveries(spark, root, namespace).file_status()
    return status.where(~F.col("failed")).select(
        "path", "root_namespace", "records", (F.col("records") > 0).alias("in_registry")
    )


def invalid_amount_audit(spark: SparkSession, root: str, namespace: str = DELIVERY_NAMESPACE) -> DataFrame:
    """Every delivered amount that is not an ASCII decimal number and so is stored as 0.0."""
    inst = normalize.instruments(parsed_deliveries(spark, root, namespace), lineage=True)
    per_field = inst.select(
        "path",
        F.col("_COR").alias("COR"),
        "ID_COMPONENTE_AIUTO",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("field"), F.col(f"_raw_{c}").alias("raw")) for c in AMOUNT_COLUMNS])
        ).alias("_f"),
    ).select("path", "COR", "ID_COMPONENTE_AIUTO", "_f.field", "_f.raw")
    return per_field.where(~is_amount(F.col("raw")))


def invalid_date_audit(spark: SparkSession, root: str, namespace: str = DELIVERY_NAMESPACE) -> DataFrame:
    """Delivered grants whose concession date is missing or not a real ``YYYY-MM-DD`` date."""
    g = normalize.grants(parsed_deliveries(spark, root, namespace), lineage=True)
    return g.where(concession_date(F.col("DATA_CONCESSIONE")).isNull()).select(
        "path", "COR", "DATA_CONCESSIONE", "ANNO"
    )


def duplicate_file_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Files delivered more than once under different paths with identical bytes.

    Files are grouped by the SHA-256 of their content; the group's first copy
    is the earliest arrival (then the smallest path).  Grouping ships one
    small row per file, never the content.
    """
    # Hashing reads every byte once; the small (path, arrival, hash) table is
    # staged so the grouping and the join back do not read the bytes again.
    files = cut_lineage(
        read_deliveries(spark, root).where(F.col("size_bytes") > 0).select(
            "path", "modification_time", F.sha2(F.col("content"), 256).alias("content_sha256")
        ),
        persist_fallback=False,
    )
    groups = (
        files.groupBy("content_sha256")
        .agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("modification_time", "path")).alias("_first"))
        .where(F.col("copies") >= 2)
    )
    return files.join(groups, "content_sha256").select(
        "path", "content_sha256", "copies", F.col("_first.path").alias("first_path"), "modification_time"
    )


def late_file_deliveries(
    spark: SparkSession, root: str, lag_days: int = 90, namespace: str = DELIVERY_NAMESPACE
) -> DataFrame:
    """Files that arrived more than ``lag_days`` after the latest concession they report."""
    parsed = parsed_deliveries(spark, root, namespace)
    g = normalize.grants(parsed, lineage=True)
    latest = (
        g.select("path", concession_date(F.col("DATA_CONCESSIONE")).alias("d"))
        .where(F.col("d").isNotNull())
        .groupBy("path")
        .agg(F.max("d").alias("latest_concession"))
    )
    files = read_deliveries(spark, root).select("path", "modification_time")
    arrival_day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("modification_time")) / 86400).cast("int"))
    return (
        latest.join(files, "path")
        .select(
            "path", "latest_concession", "modification_time",
            F.datediff(arrival_day, F.col("latest_concession")).alias("lag_days"),
        )
        .where(F.col("lag_days") > lag_days)
    )
