"""Jobs that write: ingest, per-year replacement, upsert and delimited exports."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from grantlake.plans import export, ingest, maintenance
from grantlake.sinks import delimited
from grantlake.sources import xml_files
from grantlake.sources.tables import read_table, read_tables
from tests.test_xml import NS, RECORD, corpus, document


def listing(folder: str) -> list[str]:
    return sorted(n for n in os.listdir(folder) if not n.startswith("."))


def record(cor: str, date: str, car: str = "M1", amount: str = "10") -> str:
    """A made-up AIUTO record with one component and one instrument."""
    return (
        f"<AIUTO><CAR>{car}</CAR><COR>{cor}</COR><DATA_CONCESSIONE>{date}</DATA_CONCESSIONE>"
        f"<COMPONENTI_AIUTO><COMPONENTE_AIUTO><ID_COMPONENTE_AIUTO>K{cor}</ID_COMPONENTE_AIUTO>"
        f"<STRUMENTI_AIUTO><STRUMENTO_AIUTO><IMPORTO_NOMINALE>{amount}</IMPORTO_NOMINALE></STRUMENTO_AIUTO>"
        f"</STRUMENTI_AIUTO></COMPONENTE_AIUTO></COMPONENTI_AIUTO></AIUTO>"
    )


def test_ingest_replaces_everything_and_lists_failures(spark):
    out = tempfile.mkdtemp(prefix="ingest-")
    first = corpus(spark, {
        "a.xml": document(record("1", "2021-01-01") + record("2", "2022-05-05")),
        "bad.xml": document(RECORD)[:-30],
    })
    result = ingest.ingest_corpus(first, out, NS)
    counts = {r.table_name: r.row_count for r in result.counts.collect()}
    assert counts == {"aiuti": 2, "componenti": 2, "strumenti": 2}
    assert listing(os.path.join(out, "aiuti")) == ["ANNO=2021", "ANNO=2022", "_SUCCESS"]
    assert [r.value for r in spark.read.text(os.path.join(out, "failures")).collect()] == ["bad.xml"]

    second = corpus(spark, {"b.xml": document(record("3", "2023-01-01"))})
    ingest.ingest_corpus(second, out, NS)
    assert listing(os.path.join(out, "aiuti")) == ["ANNO=2023", "_SUCCESS"]
    assert spark.read.text(os.path.join(out, "failures")).count() == 0
    assert [x for x in listing(os.path.join(out, "failures")) if x != "_SUCCESS"] == []
    tables = read_tables(spark, out)
    assert [r.COR for r in tables.aiuti.collect()] == ["3"]
    assert tables.strumenti.first().IMPORTO_NOMINALE == 10.0


def test_ingest_checks_input_first(spark):
    out = tempfile.mkdtemp(prefix="ingest-")
    marker = os.path.join(out, "keep.txt")
    open(marker, "w").close()
    with pytest.raises(FileNotFoundError):
        ingest.ingest_directory(spark, os.path.join(out, "missing"), out, NS)
    assert os.path.exists(marker)


def test_ingest_directory_reads_only_xml(spark):
    base = tempfile.mkdtemp(prefix="landing-")
    os.makedirs(os.path.join(base, "in", "deep dir"))
    with open(os.path.join(base, "in", "deep dir", "x +1.xml"), "wb") as fh:
        fh.write(document(record("1", "2021-01-01")))
    with open(os.path.join(base, "in", "note.txt"), "wb") as fh:
        fh.write(document(record("2", "2021-01-01")))
    out = os.path.join(base, "out")
    result = ingest.ingest_directory(spark, os.path.join(base, "in"), out, NS)
    assert [r.path for r in result.report.collect()] == ["deep dir/x +1.xml"]
    assert [r.FILE_SOURCE for r in read_table(spark, out, "aiuti").collect()] == ["x +1.xml"]


def test_replace_delivered_years(spark):
    dataset = tempfile.mkdtemp(prefix="dataset-")
    ingest.ingest_corpus(corpus(spark, {"a.xml": document(record("1", "2021-01-01") + record("2", "2022-01-01"))}), dataset, NS)
    mtime_before = os.path.getmtime(os.path.join(dataset, "aiuti", "ANNO=2021"))
    maintenance.replace_delivered_years(corpus(spark, {"b.xml": document(record("9", "2022-03-03"))}), dataset, NS)
    aiuti = sorted((r.ANNO, r.COR) for r in read_table(spark, dataset, "aiuti").collect())
    assert aiuti == [(2021, "1"), (2022, "9")]
    assert os.path.getmtime(os.path.join(dataset, "aiuti", "ANNO=2021")) == mtime_before
    comps = sorted((r.ANNO, r.ID_COMPONENTE_AIUTO) for r in read_table(spark, dataset, "componenti").collect())
    assert comps == [(2021, "K1"), (2022, "K9")]


def test_upsert_latest_delivery_wins(spark):
    stored_dir = tempfile.mkdtemp(prefix="stored-")
    ingest.ingest_corpus(corpus(spark, {"s.xml": document(record("1", "2021-01-01", car="OLD") + record("2", "2021-01-01"))}), stored_dir, NS)
    stored = read_tables(spark, stored_dir)
    t0, t1 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    files = spark.createDataFrame(
        [
            ("d1.xml", t0, 0, bytearray(document(record("1", "2021-01-01", car="MID")))),
            ("d2.xml", t1, 0, bytearray(document(record("1", "2021-01-01", car="NEW") + record("1", "2021-01-01", car="LAST", amount="70")))),
            ("d3.xml", t0, 0, bytearray(document("<AIUTO><CAR>NOCOR</CAR></AIUTO>"))),
        ],
        "path string, modification_time timestamp, size_bytes bigint, content binary",
    )
    result = maintenance.upsert_concessions(stored, xml_files.parse(files, NS))
    merged = result.tables
    rows = sorted((r.COR or "-", r.CAR) for r in merged.aiuti.collect())
    assert rows == [("-", "NOCOR"), ("1", "LAST"), ("2", "M1")]
    comps = sorted((r.COR_AIUTO or "-", r.ID_COMPONENTE_AIUTO) for r in merged.componenti.collect())
    assert comps == [("1", "K1"), ("2", "K2")]
    assert sorted((r.ID_COMPONENTE_AIUTO, r.IMPORTO_NOMINALE) for r in merged.strumenti.collect()) == [("K1", 70.0), ("K2", 10.0)]
    totals = sorted(tuple(r) for r in maintenance.concession_totals(merged, result.delivered).collect())
    assert totals == [("1", True, 1, 0.0, 70.0), ("2", False, 1, 0.0, 10.0)]


# Values chosen to trip a delimited writer: the delimiter, quotes, line breaks,
# outer spaces, non-ASCII letters, and empty strings next to nulls.
AWKWARD = ["a,b", 'say "hi"', "two\nlines", "  padded  ", "città ¼", "", None, "semi;colon|pipe"]


@pytest.mark.parametrize("delimiter", [",", "|", ";", "\t"])
def test_delimited_round_trip(spark, delimiter):
    rows = [(v, AWKWARD[(i + 1) % len(AWKWARD)], 12345678.9 + i, i) for i, v in enumerate(AWKWARD)]
    df = spark.createDataFrame(rows, "a string, b string, x double, ANNO int")
    out = os.path.join(tempfile.mkdtemp(prefix="csv-"), "t.txt")
    delimited.write_delimited(df, out, delimiter)
    back = delimited.read_delimited(spark, out, df.schema, delimiter).drop("_file_path")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


def test_rollup_export_names_one_output_per_year(spark, sf_small):
    folder = tempfile.mkdtemp(prefix="rollup-")
    back = export.export_rollup_by_year(spark, sf_small, os.path.join(folder, "rollup.txt"), "|")
    names = listing(folder)
    years = sorted(r.ANNO for r in read_table(spark, sf_small, "aiuti").select("ANNO").distinct().collect())
    assert names == [f"rollup_{y}.txt" for y in years]
    header = None
    for part in os.listdir(os.path.join(folder, names[0])):
        if part.startswith("part-"):
            with open(os.path.join(folder, names[0], part), encoding="utf-8") as fh:
                header = fh.readline().rstrip("\n")
            break
    assert header.split("|")[:3] == ["CAR", "TITOLO_MISURA", "DES_TIPO_MISURA"]
    assert header.split("|")[-6:] == [
        "IMPORTO_NOMINALE_TOTALE", "ELEMENTO_DI_AIUTO_TOTALE", "NUM_COMPONENTI", "NUM_STRUMENTI", "COD_STRUMENTI", "SETTORI_ATTIVITA",
    ]
    from grantlake.plans.rollup import grant_rollup
    expected = grant_rollup(spark, sf_small)
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0
    with pytest.raises(FileExistsError):
        export.export_rollup_by_year(spark, sf_small, os.path.join(folder, "rollup.txt"), "|")


def test_table_export_round_trip(spark, sf_small):
    out = os.path.join(tempfile.mkdtemp(prefix="export-"), "aiuti.csv")
    back = export.export_table(spark, sf_small, "aiuti", out, ";")
    stored = read_table(spark, sf_small, "aiuti")
    assert back.exceptAll(stored).count() == 0 and stored.exceptAll(back).count() == 0
    assert back.where(F.col("CUP") == "").count() == stored.where(F.col("CUP") == "").count()


def test_rollup_export_single_files(spark, sf_small):
    folder = tempfile.mkdtemp(prefix="rollup-single-")
    back = export.export_rollup_by_year(spark, sf_small, os.path.join(folder, "agg"), ",", single_file=True)
    names = listing(folder)
    assert names and all(n.startswith("agg_") and n.endswith(".csv") for n in names)
    assert all(os.path.isfile(os.path.join(folder, n)) for n in names)
    from grantlake.plans.rollup import grant_rollup
    expected = grant_rollup(spark, sf_small)
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0


def test_single_file_of_any_name(spark):
    base = tempfile.mkdtemp(prefix="single-")
    for name, content in (("dump.TXT", document(record("1", "2021-01-01"))), ("empty.dat", b"")):
        with open(os.path.join(base, name), "wb") as fh:
            fh.write(content)
    ingest.ingest_file(spark, os.path.join(base, "dump.TXT"), os.path.join(base, "out"), NS)
    assert [(r.COR, r.FILE_SOURCE) for r in read_table(spark, os.path.join(base, "out"), "aiuti").collect()] == [("1", "dump.TXT")]
    result = ingest.ingest_file(spark, os.path.join(base, "empty.dat"), os.path.join(base, "none"), NS)
    assert [r.path for r in result.failures.collect()] == ["empty.dat"]


def test_export_by_year_writes_nothing_if_one_output_exists(spark):
    folder = tempfile.mkdtemp(prefix="clash-")
    rows = spark.createDataFrame([("a", 2020), ("b", 2021)], "name string, ANNO int")
    delimited.write_by_year(rows.where("ANNO = 2021"), os.path.join(folder, "out.csv"))
    with pytest.raises(FileExistsError):
        delimited.write_by_year(rows, os.path.join(folder, "out.csv"))
    assert listing(folder) == ["out_2021.csv"]


def year_files(root: str) -> set[str]:
    return {
        os.path.relpath(os.path.join(folder, name), root)
        for folder, _, names in os.walk(root) for name in names if name.endswith(".parquet")
    }


def test_archived_years_leave_and_others_stay(spark):
    dataset, archive = tempfile.mkdtemp(prefix="dataset-"), os.path.join(tempfile.mkdtemp(prefix="archive-"), "old")
    dates = ["2016-01-01", "2016-02-01", "2017-05-05", "2020-01-01", "unknown"]
    ingest.ingest_corpus(
        corpus(spark, {"a.xml": document("".join(record(str(i), d) for i, d in enumerate([*dates, dates[0]])))}), dataset, NS
    )
    before = year_files(dataset)
    # As if an earlier run had stopped after its first file.
    first = min(f for f in before if "ANNO=2016" in f)
    os.makedirs(os.path.dirname(os.path.join(archive, first)))
    os.rename(os.path.join(dataset, first), os.path.join(archive, first))
    moved = maintenance.archive_years(spark, dataset, archive, [2016, 2017, 2018])
    per_table = [(0, False, 1), (2016, True, 3), (2017, True, 1), (2020, False, 1)]
    assert sorted(map(tuple, moved.collect())) == [(t, *x) for t in ("aiuti", "componenti", "strumenti") for x in per_table]
    assert year_files(dataset) == {f for f in before if "ANNO=2016" not in f and "ANNO=2017" not in f}
    assert year_files(archive) == before - year_files(dataset)

    # Rows of an archived year that arrive later join those in the archive.
    late = corpus(spark, {"b.xml": document(record("9", "2016-09-09"))})
    maintenance.replace_delivered_years(late, dataset, NS)
    again = maintenance.archive_years(spark, dataset, archive, [2016])
    assert ("aiuti", 2016, True, 4) in set(map(tuple, again.collect()))


def test_amendments(spark):
    def stored(*records):
        root = tempfile.mkdtemp(prefix="stored-")
        files = {f"{i}.xml": document(r) for i, r in enumerate(records)}
        ingest.ingest_corpus(corpus(spark, files), root, NS)
        return read_tables(spark, root)

    tables = stored(
        record("same", "2020-01-01"), record("amount", "2020-01-01"), record("date", "2020-01-01"),
        record("date", "2020-03-01", amount="20"), record("lost", "2020-01-01"), record("unread", "n/a"), record("absent", "2020-01-01"),
        record("close", "2020-01-01", amount="10.004"),
    )
    new = document(
        record("same", "2020-01-01") + record("amount", "2020-01-01", amount="99") + record("amount", "2020-01-01", amount="12")
        + record("date", "2020-01-01") + record("lost", "soon") + record("unread", "2020") + record("new", "2020-01-01")
        + record("close", "2020-01-01")
    )
    found = maintenance.amendments(tables, xml_files.parse(corpus(spark, {"new.xml": new}), NS))
    first, march = dt.date(2020, 1, 1), dt.date(2020, 3, 1)
    assert found.columns == [
        "COR", "date_before", "date_after", "aid_before", "aid_after", "nominal_before", "nominal_after"
    ]
    assert sorted(map(tuple, found.collect())) == [
        ("amount", first, first, 0.0, 0.0, 10.0, 12.0),
        ("date", march, first, 0.0, 0.0, 30.0, 10.0),
        ("lost", first, None, 0.0, 0.0, 10.0, 10.0),
    ]
