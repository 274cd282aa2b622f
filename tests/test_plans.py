"""Plan checks: partition pruning, column pruning, no Python in SQL jobs, one XML parse."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from grantlake.operators import normalize
from grantlake.operators.rollup import grant_rollup
from grantlake.plans.maintenance import upsert_concessions
from grantlake.session import cut_lineage
from grantlake.sinks.parquet import write_table_replacing_all
from grantlake.sources import tables, xml_files
from tests.test_jobs import record
from tests.test_xml import NS, corpus, document

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def partitioned_copy(spark, source_root):
    root = tempfile.mkdtemp(prefix="dataset-")
    for t in tables.TABLE_NAMES:
        write_table_replacing_all(tables.read_table(spark, source_root, t), f"{root}/{t}", t)
    return root


def test_year_filter_prunes_partitions(spark, sf_small):
    root = partitioned_copy(spark, sf_small)
    df = tables.read_year(spark, root, "aiuti", 2022)
    plan = plan_text(df)
    assert "PartitionFilters: [isnotnull(ANNO" in plan and "= 2022)" in plan
    assert df.count() == tables.read_table(spark, sf_small, "aiuti").where("ANNO = 2022").count()


def test_both_layouts_read_alike(spark, sf_small):
    root = partitioned_copy(spark, sf_small)
    for t in tables.TABLE_NAMES:
        a, b = tables.read_table(spark, root, t), tables.read_table(spark, sf_small, t)
        assert a.columns == b.columns
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_missing_column_reads_as_null(spark):
    root = tempfile.mkdtemp(prefix="old-")
    spark.createDataFrame([("C", "1", 2022)], "CAR string, COR string, ANNO int").write.partitionBy("ANNO").parquet(
        os.path.join(root, "aiuti")
    )
    row = tables.read_table(spark, root, "aiuti").first()
    assert (row.CAR, row.COR, row.ANNO, row.CUP, row.FILE_SOURCE) == ("C", "1", 2022, None, None)


def test_rollup_is_pruned_and_stays_in_the_jvm(spark, sf_small):
    t = tables.read_tables(spark, sf_small)
    plan = plan_text(grant_rollup(t.aiuti, t.componenti, t.strumenti))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "BASE_GIURIDICA_NAZIONALE" not in plan
    assert "DES_STRUMENTO" not in plan


def test_staged_rows_are_not_parsed_again(spark):
    files = corpus(spark, {"a.xml": document(record("1", "2021-01-01"))})
    raw = xml_files.parse_corpus(files, NS)
    assert "MapInArrow" in plan_text(raw)
    staged = xml_files.ParsedCorpus(cut_lineage(raw))
    for frame in (normalize.grants(staged), normalize.components(staged), normalize.instruments(staged)):
        plan = plan_text(frame)
        assert "MapInArrow" not in plan and "FileScan parquet" in plan
    assert normalize.grants(staged).where(F.col("COR") == "1").count() == 1


def test_upserted_components_do_not_move_whole_grants(spark, sf_small):
    rows = cut_lineage(xml_files.parse_corpus(corpus(spark, {"a.xml": document(record("1", "2020-01-01"))}), NS))
    merged = upsert_concessions(tables.read_tables(spark, sf_small), xml_files.ParsedCorpus(rows)).tables
    assert "DESCRIZIONE_PROGETTO" in plan_text(merged.aiuti)
    for children in (merged.componenti, merged.strumenti):
        assert "DESCRIZIONE_PROGETTO" not in plan_text(children)


def test_odd_year_folders_are_skipped(spark, sf_small):
    import shutil

    root = partitioned_copy(spark, sf_small)
    years = sorted(r.ANNO for r in tables.partition_years(tables.read_table(spark, root, "aiuti")).collect())
    first = os.path.join(root, "aiuti", f"ANNO={years[0]}")
    shutil.copytree(first, os.path.join(root, "aiuti", "ANNO=x"))
    df = tables.read_table(spark, root, "aiuti")
    assert sorted(r.ANNO for r in tables.partition_years(df).collect()) == years
    assert df.count() == tables.read_table(spark, sf_small, "aiuti").count()
    assert "PartitionFilters" in plan_text(tables.read_year(spark, root, "aiuti", years[0]))
