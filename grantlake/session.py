"""Session settings and the shared checkpoint folder.

The jobs rely on adaptive query execution for join strategy, partition
coalescing and skew splitting; ``build_session`` sets those switches for a
standalone run.  On a cluster, pass an existing session instead.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import SparkSession

# Settings every job of this library expects; a cluster session may add more.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming state (one entry per concession code for the dedup stream)
    # lives off-heap in RocksDB and spills to local disk, not in executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(master: str | None = None, app_name: str = "grantlake", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        spark.sparkContext.setCheckpointDir(value)
        return spark.sparkContext.getCheckpointDir()
    return None


def stage(df, spark: SparkSession | None = None):
    """Materialise ``df`` once in the shared checkpoint folder; ``(frame reading it, location)``.

    Used where one expensive stage (the XML parse, a round of label
    propagation) feeds several outputs.  The rows are written as a Parquet
    table under the checkpoint folder the session names: computed once,
    kept when an executor is lost, and read back with column pruning by
    every consumer.  Without a configured checkpoint folder the frame is
    persisted instead (memory, then local disk), which a lost executor
    recomputes from the source; the location is then ``None``.
    """
    spark = spark or df.sparkSession
    base = checkpoint_dir(spark)
    if base is None:
        return df.persist(StorageLevel.MEMORY_AND_DISK), None
    location = f"{base.rstrip('/')}/grantlake-stage-{uuid.uuid4().hex}"
    df.write.parquet(location)
    return spark.read.parquet(location), location


def cut_lineage(df, spark: SparkSession | None = None, persist_fallback: bool = True):
    """``stage`` without the location: the frame reading the staged rows.

    With ``persist_fallback=False`` and no checkpoint folder the frame is
    returned as it is: the caller's branches then recompute it, but nothing
    stays cached in a long-lived session.
    """
    spark = spark or df.sparkSession
    if not persist_fallback and checkpoint_dir(spark) is None:
        return df
    return stage(df, spark)[0]


def drop_stage(spark: SparkSession, frame, location: str | None) -> None:
    """Release a staged frame made earlier in this run (its folder, or its cache)."""
    if location is None:
        frame.unpersist()
        return
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def job_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's output, in the cluster's shared storage.

    It lies under the checkpoint folder the session names, or under the SQL
    warehouse folder when none is set; both are shared by every executor.
    """
    base = checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir")
    return f"{base.rstrip('/')}/grantlake-runs/{name}-{uuid.uuid4().hex[:12]}"
