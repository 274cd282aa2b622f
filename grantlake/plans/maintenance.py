"""Keeping a stored dataset current with new deliveries.

* ``replace_delivered_years`` loads a delivery and replaces, table by table,
  only the year partitions the delivery has rows for; every other year
  folder stays untouched on disk (dynamic partition overwrite).
* ``upsert_concessions`` merges delivered grants into the stored ones by
  concession code, the latest delivery winning, and replaces the components
  and instruments of the upserted concessions by the delivered ones.
* ``concession_amendments`` lists what such a merge would change in amounts and dates.
* ``archive_years`` moves old years out of the dataset into an archive.
* ``rebuild_consistent`` writes the dataset anew without repeated and parentless rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlake.functions.cleansing import concession_date
from grantlake.operators import normalize, repair
from grantlake.operators.linkage import (
    COMPONENT_GRANT_KEY,
    COMPONENT_KEY,
    GRANT_KEY,
    all_not_null,
    any_null,
    with_linked_aid,
)
from grantlake.plans.deliveries import read_deliveries
from grantlake.schemas import COMPONENT_COLUMNS, DELIVERY_NAMESPACE, GRANT_COLUMNS, INSTRUMENT_COLUMNS, TABLE_NAMES
from grantlake.session import cut_lineage, drop_stage, job_folder, stage
from grantlake.sinks.failure_list import FAILURE_LIST, write_failure_list
from grantlake.sinks.parquet import move_years, write_table_replacing_all, write_table_replacing_years, write_tables
from grantlake.sources import tables, xml_files


def replace_delivered_years(files: DataFrame, dataset_root: str, namespace: str) -> None:
    """Replace, per table, the stored years the delivery holds with the delivered rows."""
    rows, staged = stage(xml_files.parse_corpus(files, namespace))
    parsed = xml_files.ParsedCorpus(rows)
    root = dataset_root.rstrip("/")
    write_tables(
        [
            (normalize.grants(parsed), f"{root}/aiuti", "aiuti"),
            (normalize.components(parsed), f"{root}/componenti", "componenti"),
            (normalize.instruments(parsed), f"{root}/strumenti", "strumenti"),
        ],
        write_table_replacing_years,
    )
    failures = normalize.file_report(parsed).where(F.col("failed")).select("path")
    write_failure_list(failures, f"{root}/{FAILURE_LIST}")
    if staged:
        drop_stage(files.sparkSession, rows, staged)


@dataclass(frozen=True)
class Upserted:
    """The merged tables and the concession codes (``COR``) that were delivered."""

    tables: tables.GrantTables
    delivered: DataFrame


def _without(rows: DataFrame, keys: list[str], gone: DataFrame) -> DataFrame:
    """``rows`` whose key is not in ``gone``; a key with a null never is, so such rows skip the join."""
    kept = rows.where(all_not_null(keys)).join(gone.toDF(*keys), keys, "left_anti").select(*rows.columns)
    return rows.where(any_null(keys)).unionByName(kept)


def latest_records(delivered: DataFrame, columns: list[str] = GRANT_COLUMNS) -> DataFrame:
    """The delivered grant record that counts for each non-null COR: ``columns``, its ``path`` and ``rec_no``.

    It is the one that arrived last; then the greatest path and the last in document order decide.
    """
    # Every parsed row carries its file's arrival time, so no join back to the files is needed.
    order = F.struct("arrival_us", "path", "rec_no")
    return (
        delivered.where(F.col("COR").isNotNull())
        .groupBy("COR")
        .agg(F.max(F.struct(order.alias("_o"), *columns)).alias("_w"))
        .select(*[F.col(f"_w.{c}") for c in columns], F.col("_w._o.path").alias("path"), F.col("_w._o.rec_no").alias("rec_no"))
    )


def upsert_concessions(stored: tables.GrantTables, parsed: xml_files.ParsedCorpus) -> Upserted:
    """Merge delivered grants into the stored ones by ``COR`` (exact text).

    For each delivered non-null COR one record wins: latest arrival, then
    greatest path, then last in document order.  Result: the winners, every
    delivered grant without a COR, and every stored grant whose COR is null
    or was not delivered.  Stored components of delivered concessions go, and
    with them the instruments linked to them; the kept records bring their own.
    """
    delivered = normalize.grants(parsed, lineage=True)
    without_code = delivered.where(F.col("COR").isNull())
    kept = latest_records(delivered).select(*GRANT_COLUMNS).unionByName(without_code.select(*GRANT_COLUMNS))
    # These are needed several times, so they are found without moving whole records.
    records = latest_records(delivered, []).select("path", "rec_no").unionByName(without_code.select("path", "rec_no"))
    codes = delivered.where(F.col("COR").isNotNull()).select("COR").distinct()

    def of_kept_records(rows: DataFrame, columns: list[str]) -> DataFrame:
        return rows.join(records, ["path", "rec_no"], "left_semi").select(*columns)

    replaced = (
        stored.componenti.where(all_not_null(["COR_AIUTO", *COMPONENT_KEY]))
        .join(codes.toDF("COR_AIUTO"), "COR_AIUTO", "left_semi")
        .select(*COMPONENT_KEY).distinct()
    )
    components = of_kept_records(normalize.components(parsed, lineage=True), COMPONENT_COLUMNS)
    instruments = of_kept_records(normalize.instruments(parsed, lineage=True), INSTRUMENT_COLUMNS)
    merged = tables.GrantTables(
        kept.unionByName(_without(stored.aiuti, ["COR"], codes)),
        components.unionByName(_without(stored.componenti, ["COR_AIUTO"], codes)),
        instruments.unionByName(_without(stored.strumenti, COMPONENT_KEY, replaced)),
    )
    return Upserted(merged, codes)


def write_upserted(
    spark: SparkSession, root: str, files: DataFrame, output_root: str, namespace: str
) -> tuple[tables.GrantTables, DataFrame]:
    """Merge ``files`` into the dataset at ``root`` and write the result as a whole dataset at ``output_root``.

    Returns the tables written and the delivered concession codes.
    """
    rows, staged = stage(xml_files.parse_corpus(files, namespace))
    parsed = xml_files.ParsedCorpus(rows)
    result = upsert_concessions(tables.read_tables(spark, root), parsed)
    write_tables(
        [(df, f"{output_root}/{name}", name) for name, df in result.tables.views().items()], write_table_replacing_all
    )
    failures = normalize.file_report(parsed).where(F.col("failed")).select("path")
    write_failure_list(failures, f"{output_root}/{FAILURE_LIST}")
    codes = cut_lineage(result.delivered)
    if staged:
        drop_stage(spark, rows, staged)
    return tables.read_tables(spark, output_root), codes


def concession_upsert(spark: SparkSession, root: str, namespace: str = DELIVERY_NAMESPACE) -> DataFrame:
    """Upsert the dataset's deliveries into its stored tables; the merged grant table."""
    files = read_deliveries(spark, root)
    return write_upserted(spark, root, files, job_folder(spark, "upsert"), namespace)[0].aiuti


def concession_totals(merged: tables.GrantTables, delivered: DataFrame) -> DataFrame:
    """Each concession's components and aid, and whether its code is among the ``delivered`` ones."""
    grants = merged.aiuti.where(F.col("COR").isNotNull())
    keys = grants.where(all_not_null(GRANT_KEY)).select(*GRANT_KEY).distinct()
    components = (
        merged.componenti.where(all_not_null(COMPONENT_GRANT_KEY)).distinct()
        .join(keys.toDF(*COMPONENT_GRANT_KEY), COMPONENT_GRANT_KEY, "left_semi")
        .groupBy(F.col("COR_AIUTO").alias("COR")).agg(F.count(F.lit(1)).alias("components"))
    )
    concessions = (
        grants.select("COR").distinct()
        .join(delivered.select("COR", F.lit(True).alias("delivered")), "COR", "left")
        .join(components, "COR", "left")
        .select("COR", F.coalesce("delivered", F.lit(False)).alias("delivered"),
                F.coalesce("components", F.lit(0)).cast("bigint").alias("components"))
    )
    totals = with_linked_aid(concessions, grants, merged.componenti, merged.strumenti, ["COR"])
    return totals.withColumnsRenamed({"aid": "aid_total", "nominal": "nominal_total"})


def registry_refresh(spark: SparkSession, root: str, namespace: str = DELIVERY_NAMESPACE) -> DataFrame:
    """Merge the dataset's deliveries into all three tables, then total every concession's current aid."""
    files = read_deliveries(spark, root)
    return concession_totals(*write_upserted(spark, root, files, job_folder(spark, "refresh"), namespace))


# Amounts that differ by no more than this, in euro, are equal.
AMOUNT_TOLERANCE = 0.005


def _versions(grants: DataFrame, componenti: DataFrame, strumenti: DataFrame, when: str) -> DataFrame:
    """Each concession's latest date, aid and nominal amount, named for ``when``."""
    dated = grants.groupBy("COR").agg(F.max(concession_date(F.col("DATA_CONCESSIONE"))).alias("date"))
    found = with_linked_aid(dated, grants, componenti, strumenti, ["COR"])
    return found.select("COR", *[F.col(c).alias(f"{c}_{when}") for c in ("date", "aid", "nominal")])


def amendments(stored: tables.GrantTables, parsed: xml_files.ParsedCorpus) -> DataFrame:
    """Concessions both stored and delivered whose date or amounts differ, with both versions.

    The delivered version is the one record that an upsert would keep, with that record's own
    components and instruments only.
    """
    records = latest_records(normalize.grants(parsed, lineage=True))
    codes = records.select("COR")

    def own(rows: DataFrame, keys: list[str]) -> DataFrame:
        """Rows of the chosen records; their keys name the record, so that no other record's rows link to them."""
        record = F.concat("path", F.lit("\n"), F.col("rec_no").cast("string"), F.lit("\n"))
        return rows.join(records.select("path", "rec_no"), ["path", "rec_no"], "left_semi").withColumns(
            {k: F.concat(record, k) for k in keys}
        )

    after = _versions(
        records,
        own(normalize.components(parsed, lineage=True), ["ID_COMPONENTE_AIUTO"]),
        own(normalize.instruments(parsed, lineage=True), ["ID_COMPONENTE_AIUTO"]),
        "after",
    )
    before = _versions(stored.aiuti.join(codes, "COR", "left_semi"), stored.componenti, stored.strumenti, "before")
    changed = (
        ~F.col("date_before").eqNullSafe(F.col("date_after"))
        | (F.abs(F.col("aid_before") - F.col("aid_after")) > AMOUNT_TOLERANCE)
        | (F.abs(F.col("nominal_before") - F.col("nominal_after")) > AMOUNT_TOLERANCE)
    )
    return before.join(after, "COR").where(changed).select(
        "COR", *[f"{c}_{when}" for c in ("date", "aid", "nominal") for when in ("before", "after")]
    )


def concession_amendments(spark: SparkSession, root: str, namespace: str = DELIVERY_NAMESPACE) -> DataFrame:
    """Concessions re-delivered with a changed date or changed amounts, before and after."""
    rows = cut_lineage(xml_files.parse_corpus(read_deliveries(spark, root), namespace))
    return amendments(tables.read_tables(spark, root), xml_files.ParsedCorpus(rows))


def archive_years(spark: SparkSession, dataset_root: str, archive_root: str, years: list[int]) -> DataFrame:
    """Move ``years`` of all three tables from a year-partitioned dataset to an archive of the same layout.

    A year's rows join those that the archive may hold of it already.  A year
    that a table lacks is no error, and other years' files aren't touched.  An interrupted
    run can be repeated: see ``move_years``.  Returns the rows of every table and year where they now
    are: ``table_name, ANNO, archived, row_count``.
    """
    for name in TABLE_NAMES:
        move_years(spark, f"{dataset_root.rstrip('/')}/{name}", f"{archive_root.rstrip('/')}/{name}", years)
    counts = []
    for root, archived in ((dataset_root, False), (archive_root, True)):
        for name, df in tables.read_tables(spark, root, optional=tuple(TABLE_NAMES)).views().items():
            held = df.where(F.col("ANNO").isin(years)) if archived else df
            counts.append(held.groupBy("ANNO").agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), "ANNO", F.lit(archived).alias("archived"), "row_count"
            ))
    return reduce(DataFrame.union, counts)


def rebuild_consistent(stored: tables.GrantTables, output_root: str) -> None:
    """Write the rows to keep as a dataset at ``output_root``, and the others to ``quarantine/<table>`` below it.

    Quarantined rows stand there once, with their ``reason`` (``repeated`` or ``orphan``) and number of ``copies``.
    """
    separated = repair.separate(stored)
    write_tables([(s.kept, f"{output_root}/{name}", name) for name, s in separated.items()], write_table_replacing_all)
    for name, parts in separated.items():
        parts.aside.write.mode("overwrite").parquet(f"{output_root}/quarantine/{name}")
        parts.drop()


def consistent_dataset_build(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the dataset without repeats and orphans; the rows stored, kept and set aside per table and year."""
    stored, output = tables.read_tables(spark, root), job_folder(spark, "consistent")
    rebuild_consistent(stored, output)
    kept = tables.read_tables(spark, output).views()
    counts = []
    for name, df in stored.views().items():
        aside = spark.read.parquet(f"{output}/quarantine/{name}")
        for rows, reason, copies in (
            (df, F.lit("stored"), F.lit(1)), (kept[name], F.lit("kept"), F.lit(1)), (aside, F.col("reason"), F.col("copies")),
        ):
            counts.append(rows.select(F.lit(name).alias("table_name"), "ANNO", reason.alias("reason"), copies.cast("bigint").alias("n")))
    by_reason = {"stored_rows": "stored", "kept_rows": "kept", "repeated_rows": "repeated", "orphaned_rows": "orphan"}
    return reduce(DataFrame.union, counts).groupBy("table_name", "ANNO").agg(
        *[F.sum(F.when(F.col("reason") == reason, F.col("n")).otherwise(0)).alias(c) for c, reason in by_reason.items()]
    )


def dataset_years(spark: SparkSession, root: str) -> DataFrame:
    """Rows of each table and amounts by year, to compare a dataset with what was loaded into it."""
    counted = {"aiuti": "grants", "componenti": "components", "strumenti": "instruments"}
    parts = []
    for name, df in tables.read_tables(spark, root).views().items():
        amounts = [F.col(c) if name == "strumenti" else F.lit(0.0) for c in ("ELEMENTO_DI_AIUTO", "IMPORTO_NOMINALE")]
        parts.append(df.select(
            "ANNO", *[F.lit(int(table == name)).cast("bigint").alias(c) for table, c in counted.items()],
            amounts[0].alias("aid_total"), amounts[1].alias("nominal_total"),
        ))
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return rows.groupBy("ANNO").agg(
        *[F.sum(c).alias(c) for c in counted.values()],
        *[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in ("aid_total", "nominal_total")],
    )
