"""Masked releases and rebuilt datasets, against plain Python over the same rows."""

from __future__ import annotations

import os
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from grantlake.operators import repair
from grantlake.operators.privacy import mask_persons, pseudonym
from grantlake.operators.quality import fiscal_code_kind
from grantlake.plans import export, maintenance
from grantlake.schemas import TABLE_SCHEMAS
from grantlake.sources.tables import GrantTables, read_tables

PERSON = re.compile(r"[A-Za-z]{6}[0-9]{2}[A-Za-z][0-9]{2}[A-Za-z][0-9]{3}[A-Za-z]")
HIDDEN = ["DENOMINAZIONE_BENEFICIARIO", "TITOLO_PROGETTO", "DESCRIZIONE_PROGETTO"]
CF = "CODICE_FISCALE_BENEFICIARIO"


def stored_rows(root: str, table: str) -> list[dict]:
    names = TABLE_SCHEMAS[table].fieldNames()
    return [{c: r[c] for c in names} for r in pq.read_table(os.path.join(root, f"{table}.parquet")).to_pylist()]


def test_only_persons_are_masked(spark, sf_small):
    released = [r.asDict() for r in export.masked_release(spark, sf_small).collect()]
    codes = {r[CF] for r in released}

    def visible(row, is_person):
        return tuple(None if is_person and c in [CF, *HIDDEN] else v for c, v in row.items())

    stored = stored_rows(sf_small, "aiuti")
    persons = {r[CF] for r in stored if r[CF] and PERSON.fullmatch(r[CF])}
    assert persons and not persons & codes
    assert Counter(visible(r, (r[CF] or "").startswith("P-")) for r in released) == Counter(
        visible(r, r[CF] in persons) for r in stored
    )
    assert len([c for c in codes if c and c.startswith("P-")]) == len({p.upper() for p in persons})


def test_pseudonyms(spark):
    code = "RSSMRA80A01H501U"  # made up for this test
    df = spark.createDataFrame([(code,), (code.lower(),), ("RSSMRA80A01H501V",)], f"{CF} string")
    first, lower, other = df.select(pseudonym(F.col(CF), "a")).collect()
    again = df.select(pseudonym(F.col(CF), "b"), fiscal_code_kind(pseudonym(F.col(CF), "a"))).first()
    assert first == lower != other and again[0] != first[0] and again[1] == "invalid"
    empty = spark.createDataFrame([], TABLE_SCHEMAS["aiuti"])
    assert mask_persons(empty, "a").count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rebuilt_dataset(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    if not os.path.isdir(root):
        pytest.skip("no such copy of the tables")
    grants, components, instruments = (stored_rows(root, t) for t in ("aiuti", "componenti", "strumenti"))
    counts = Counter()

    def sort_out(table, rows, has_parent):
        seen, kept = set(), []
        for row in rows:
            key = tuple(v for c, v in row.items() if c != "FILE_SOURCE")
            verdict = "orphan" if not has_parent(row) else "repeated" if key in seen else "kept"
            if verdict == "kept":
                seen.add(key)
                kept.append(row)
            counts[table, row["ANNO"], verdict] += 1
            counts[table, row["ANNO"], "stored"] += 1
        return kept

    sort_out("aiuti", grants, lambda r: True)
    parents = {(r["CAR"], r["COR"], r["ANNO"]) for r in grants if None not in (r["CAR"], r["COR"])}
    kept = sort_out("componenti", components, lambda r: (r["CAR_AIUTO"], r["COR_AIUTO"], r["ANNO"]) in parents)
    ids = {(r["ID_COMPONENTE_AIUTO"], r["ANNO"]) for r in kept if r["ID_COMPONENTE_AIUTO"] is not None}
    sort_out("strumenti", instruments, lambda r: (r["ID_COMPONENTE_AIUTO"], r["ANNO"]) in ids)
    want = {
        (t, y, *(counts[t, y, v] for v in ("stored", "kept", "repeated", "orphan"))) for t, y, _ in counts
    }
    assert set(map(tuple, maintenance.consistent_dataset_build(spark, root).collect())) == want


def test_a_second_repair_sets_nothing_aside(spark, sf_small):
    once = repair.separate(read_tables(spark, sf_small))
    again = repair.separate(GrantTables(*[once[t].kept for t in ("aiuti", "componenti", "strumenti")]))
    assert [again[t].aside.count() for t in again] == [0, 0, 0]


def test_tasks_of_a_repair_hold_few_rows(spark, monkeypatch):
    monkeypatch.setattr(repair, "ROWS_PER_TASK", 20, raising=False)
    # 400 grants, one of them stored 300 times more; each has a component but the last.
    key = "string(n % 7) CAR{0}", "{1} COR{0}", "int(2018 + n % 3) ANNO"
    grants = spark.range(700).selectExpr("least(id, 399) n", "id").selectExpr(
        *[k.format("", "string(n)") for k in key], "concat('f', id % 3) FILE_SOURCE"
    )
    components = spark.range(400).selectExpr("id n").selectExpr(
        "string(n) ID_COMPONENTE_AIUTO", *[k.format("_AIUTO", "if(n = 399, null, string(n))") for k in key]
    )
    instruments = components.selectExpr("ID_COMPONENTE_AIUTO", "concat('x', ID_COMPONENTE_AIUTO) COD_STRUMENTO", "ANNO")
    done = repair.separate(GrantTables(grants, components, instruments))
    for table, kept in (("aiuti", 400), ("componenti", 399), ("strumenti", 399)):
        by_task = [r["count"] for r in done[table].kept.groupBy(F.input_file_name()).count().collect()]
        assert sum(by_task) == kept and max(by_task) < 100
    aside = {t: {(r.reason, r.n) for r in done[t].aside.groupBy("reason").agg(F.sum("copies").alias("n")).collect()} for t in done}
    assert aside == {"aiuti": {("repeated", 300)}, "componenti": {("orphan", 1)}, "strumenti": {("orphan", 1)}}
