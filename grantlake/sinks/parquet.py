"""Year-partitioned Parquet writes of the stored tables.

Writes are hash-rebalanced on ``ANNO`` with adaptive execution splitting any
year that is larger than the advisory partition size, so a big year is
written by many tasks in files of a sensible size, and a small one by few.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from grantlake.sources.tables import with_required_columns


def _prepared(df: DataFrame, table: str) -> DataFrame:
    return with_required_columns(df, table).hint("rebalance", "ANNO")


def write_table_replacing_all(df: DataFrame, table_dir: str, table: str) -> None:
    """Write ``df`` as the whole table: every earlier year folder is replaced, absent years included."""
    (
        _prepared(df, table)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("ANNO")
        .parquet(table_dir)
    )


def write_table_replacing_years(df: DataFrame, table_dir: str, table: str) -> None:
    """Replace only the year folders ``df`` has rows for; every other year stays untouched on disk."""
    (
        _prepared(df, table)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("ANNO")
        .parquet(table_dir)
    )


def append_table(df: DataFrame, table_dir: str, table: str) -> None:
    """Add ``df``'s rows to the table."""
    _prepared(df, table).write.mode("append").partitionBy("ANNO").parquet(table_dir)


def write_tables(writes: list[tuple], writer) -> None:
    """Run independent table writes as concurrent Spark jobs.

    ``writes`` holds ``(frame, folder, table)`` triples that read the same
    staged input; submitting them together keeps every core busy while one
    job waits on its last, largest task.
    """
    with ThreadPoolExecutor(max_workers=len(writes)) as pool:
        for future in [pool.submit(writer, df, folder, table) for df, folder, table in writes]:
            future.result()


def _files_below(fs, folder) -> list:
    """Paths of all files in ``folder`` and its subfolders."""
    found, files = fs.listFiles(folder, True), []
    while found.hasNext():
        files.append(found.next().getPath())
    return files


def _move(fs, file, place) -> None:
    fs.mkdirs(place.getParent())
    if not fs.rename(file, place):
        raise OSError(f"could not move {file.toString()} to {place.toString()}")


def move_years(spark: SparkSession, table_dir: str, archive_dir: str, years: list[int]) -> None:
    """Move the files of some years from one table folder to another, without rewriting them.

    Each file is renamed, so at every moment it lies in exactly one of the two
    folders: after a crash, a repeated call moves what is left, and no row is lost or
    doubled.  Both folders must lie on one file system that renames files atomically.
    """
    hadoop = spark._jvm.org.apache.hadoop.fs
    source = hadoop.Path(table_dir)
    fs = source.getFileSystem(spark._jsc.hadoopConfiguration())
    for year in years:
        folder = hadoop.Path(source, f"ANNO={year}")
        if not fs.exists(folder):
            continue
        for file in _files_below(fs, folder):
            _move(fs, file, hadoop.Path(hadoop.Path(archive_dir, folder.getName()), file.getName()))


def append_once(df: DataFrame, folder: str, staged: str, fmt: str = "parquet", partition_by: tuple[str, ...] = ()) -> None:
    """Add ``df``'s rows to the files in ``folder`` once, however often the same append is repeated.

    The rows are written whole to ``staged``, a folder of this append alone, whose
    files are then renamed into ``folder``.  A repeated call finds that write complete
    and renames only what is left, so a crash at any point neither loses nor repeats
    rows.  Both folders must lie on one file system.
    """
    spark = df.sparkSession
    hadoop = spark._jvm.org.apache.hadoop.fs
    target = hadoop.Path(folder)
    fs = target.getFileSystem(spark._jsc.hadoopConfiguration())
    source = fs.makeQualified(hadoop.Path(staged))
    if not fs.exists(hadoop.Path(source, "_SUCCESS")):
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static").format(fmt)
        (writer.partitionBy(*partition_by) if partition_by else writer).save(staged)
    fs.mkdirs(target)
    for file in _files_below(fs, source):
        if not file.getName().startswith("_"):
            _move(fs, file, hadoop.Path(target, file.toString()[len(source.toString()) + 1:]))


def append_table_once(df: DataFrame, table_dir: str, table: str, staged: str) -> None:
    """``append_once`` for a stored table, in the layout that every other write of it uses."""
    append_once(_prepared(df, table), table_dir, staged, partition_by=("ANNO",))
