"""The list of files that an ingest could not read: a text file, one path a line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FAILURE_LIST = "failures"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jvm_path)


def write_failure_list(failures: DataFrame, location: str) -> None:
    """Write failed paths one per line, in place of an earlier run's list.

    The text lies in a partition folder of ``location``, which a run without
    failures doesn't write: Spark's overwrite then leaves no list at all.
    """
    spark = failures.sparkSession
    if not failures.isEmpty() or path_exists(spark, location):
        listed = failures.select("path", F.lit("failed").alias("status"))
        listed.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("status").text(location)
