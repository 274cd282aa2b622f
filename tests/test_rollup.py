"""Per-grant rollup: the registry export's worked example and the join edge cases.

All grants, components and instruments here are made up for the tests.
"""

from __future__ import annotations

import pytest

from grantlake.operators.rollup import grant_rollup, rollup_total_reconciliation
from grantlake.sources.tables import with_required_columns

GRANT_ATTRS = [
    "TITOLO_MISURA", "DES_TIPO_MISURA", "TITOLO_PROGETTO", "DESCRIZIONE_PROGETTO", "DATA_CONCESSIONE", "CUP",
    "DENOMINAZIONE_BENEFICIARIO", "CODICE_FISCALE_BENEFICIARIO", "DES_TIPO_BENEFICIARIO", "REGIONE_BENEFICIARIO",
    "FILE_SOURCE",
]


def grants(spark, rows):
    """rows: (CAR, COR, ANNO, label) -> grant rows whose other attributes derive from the label."""
    data = [(car, cor, anno, *[f"{a}-{label}" for a in GRANT_ATTRS]) for car, cor, anno, label in rows]
    schema = ", ".join(["CAR string", "COR string", "ANNO int", *[f"{a} string" for a in GRANT_ATTRS]])
    return with_required_columns(spark.createDataFrame(data, schema), "aiuti")


def components(spark, rows):
    data = [(i, car, cor, anno, s) for i, car, cor, anno, s in rows]
    return with_required_columns(spark.createDataFrame(data, "ID_COMPONENTE_AIUTO string, CAR_AIUTO string, COR_AIUTO string, ANNO int, SETTORE_ATTIVITA string"), "componenti")


def instruments(spark, rows):
    data = [(i, c, n, e, anno) for i, c, n, e, anno in rows]
    return with_required_columns(
        spark.createDataFrame(data, "ID_COMPONENTE_AIUTO string, COD_STRUMENTO string, IMPORTO_NOMINALE double, ELEMENTO_DI_AIUTO double, ANNO int"),
        "strumenti",
    )


def by_car(df):
    return {r["CAR"]: r for r in df.collect()}


def test_totals_and_lists_of_two_grants(spark):
    # A bakery's grant in three parts, one of them a loan and a guarantee, and a ferry's in one.
    a = grants(spark, [("BAKERY", "b-1", 2019, 1), ("FERRY", "f-9", 2021, 2)])
    c = components(spark, [
        ("oven", "BAKERY", "b-1", 2019, "C.10.71"), ("shop", "BAKERY", "b-1", 2019, "G.47.24"),
        ("van", "BAKERY", "b-1", 2019, "C.10.71"), ("hull", "FERRY", "f-9", 2021, "H.50.10"),
    ])
    s = instruments(spark, [
        ("oven", "loan", 8000.0, 640.0, 2019), ("oven", "guarantee", 2500.0, 75.5, 2019), ("van", "loan", 1200.0, 96.0, 2019),
        ("hull", "subsidy", 70000.0, 70000.0, 2021),
    ])
    out = by_car(grant_rollup(a, c, s))
    told = {k: (r.IMPORTO_NOMINALE_TOTALE, r.ELEMENTO_DI_AIUTO_TOTALE, r.NUM_COMPONENTI, r.NUM_STRUMENTI,
                r.COD_STRUMENTI, r.SETTORI_ATTIVITA) for k, r in out.items()}
    assert told == {
        "BAKERY": (11700.0, 811.5, 3, 3, "guarantee|loan", "C.10.71|G.47.24"),
        "FERRY": (70000.0, 70000.0, 1, 1, "subsidy", "H.50.10"),
    }


def test_column_order(spark):
    a = grants(spark, [("CAR1", "COR1", 2022, 1)])
    out = grant_rollup(a, components(spark, []), instruments(spark, []))
    assert out.columns[:13] == [
        "CAR", "TITOLO_MISURA", "DES_TIPO_MISURA", "TITOLO_PROGETTO", "DESCRIZIONE_PROGETTO", "DATA_CONCESSIONE",
        "CUP", "DENOMINAZIONE_BENEFICIARIO", "CODICE_FISCALE_BENEFICIARIO", "DES_TIPO_BENEFICIARIO",
        "REGIONE_BENEFICIARIO", "FILE_SOURCE", "COR",
    ]
    assert out.columns[13:] == [
        "ANNO", "IMPORTO_NOMINALE_TOTALE", "ELEMENTO_DI_AIUTO_TOTALE", "NUM_COMPONENTI", "NUM_STRUMENTI",
        "COD_STRUMENTI", "SETTORI_ATTIVITA",
    ]
    row = out.first()
    assert (row.IMPORTO_NOMINALE_TOTALE, row.NUM_COMPONENTI, row.NUM_STRUMENTI, row.COD_STRUMENTI) == (0.0, 0, 0, "")


@pytest.mark.parametrize(
    "case, expected",
    [
        ("no_component", (0.0, 0, 0)),
        ("null_cor", (0.0, 0, 0)),
        ("component_without_instrument", (0.0, 1, 0)),
        ("instrument_without_code", (10.0, 1, 0)),
        ("record_twice", (80.0, 1, 8)),
        ("component_in_other_year", (0.0, 0, 0)),
    ],
)
def test_edge_cases(spark, case, expected):
    g, c, s = [("G", "C1", 2022, 1)], [], []
    if case == "null_cor":
        g = [("G", None, 2022, 1)]
        c = [("K1", "G", None, 2022, "S")]
        s = [("K1", "X", 10.0, 1.0, 2022)]
    elif case == "component_without_instrument":
        c = [("K1", "G", "C1", 2022, "S")]
    elif case == "instrument_without_code":
        c = [("K1", "G", "C1", 2022, "S")]
        s = [("K1", None, 10.0, 1.0, 2022)]
    elif case == "record_twice":
        g = g * 2
        c = [("K1", "G", "C1", 2022, "S")] * 2
        s = [("K1", "X", 10.0, 1.0, 2022)] * 2
    elif case == "component_in_other_year":
        c = [("K1", "G", "C1", 2021, "S")]
        s = [("K1", "X", 10.0, 1.0, 2021)]
    out = grant_rollup(grants(spark, g), components(spark, c), instruments(spark, s)).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.IMPORTO_NOMINALE_TOTALE, r.NUM_COMPONENTI, r.NUM_STRUMENTI) == expected


def test_year_without_children_keeps_grants(spark):
    a = grants(spark, [("G1", "C1", 2021, 1), ("G2", "C2", 2022, 2)])
    c = components(spark, [("K2", "G2", "C2", 2022, "S")])
    s = instruments(spark, [("K2", "X", 5.0, 1.0, 2022)])
    out = by_car(grant_rollup(a, c, s))
    assert out["G1"].IMPORTO_NOMINALE_TOTALE == 0.0 and out["G1"].ANNO == 2021
    assert out["G2"].IMPORTO_NOMINALE_TOTALE == 5.0


def test_empty_string_code_counts_as_value(spark):
    a = grants(spark, [("G", "C1", 2022, 1)])
    c = components(spark, [("K1", "G", "C1", 2022, "")])
    s = instruments(spark, [("K1", "", 1.0, 1.0, 2022), ("K1", "B", 1.0, 1.0, 2022)])
    r = grant_rollup(a, c, s).first()
    assert r.COD_STRUMENTI == "|B"
    assert r.SETTORI_ATTIVITA == ""
    assert r.NUM_STRUMENTI == 2


def test_reconciliation_shows_multiplication(spark):
    a = grants(spark, [("G", "C1", 2022, 1)] * 2)
    c = components(spark, [("K1", "G", "C1", 2022, "S")])
    s = instruments(spark, [("K1", "X", 10.0, 1.0, 2022), ("K9", "X", 7.0, 1.0, 2023)])
    rows = {r.ANNO: r for r in rollup_total_reconciliation(a, c, s).collect()}
    assert (rows[2022].instruments_total, rows[2022].rollup_total, rows[2022].difference) == (10.0, 20.0, 10.0)
    assert (rows[2023].instruments_total, rows[2023].rollup_total) == (7.0, 0.0)


def test_null_component_parity_flag(spark):
    a = grants(spark, [("G1", "C1", 2022, 1), ("G2", "C2", 2022, 2), ("G3", None, 2022, 3), ("G4", "C4", 2022, 4)])
    c = components(spark, [("K1", "G1", "C1", 2022, "S"), (None, "G4", "C4", 2022, "S"), ("K4", "G4", "C4", 2022, "S")])
    s = instruments(spark, [])
    default = {r.CAR: r.NUM_COMPONENTI for r in grant_rollup(a, c, s).collect()}
    parity = {r.CAR: r.NUM_COMPONENTI for r in grant_rollup(a, c, s, count_null_component=True).collect()}
    assert default == {"G1": 1, "G2": 0, "G3": 0, "G4": 1}
    assert parity == {"G1": 1, "G2": 1, "G3": 1, "G4": 2}


def test_missing_child_tables_give_zeros(spark, sf_small):
    import tempfile

    from grantlake.plans import rollup as rollup_jobs
    from grantlake.sources.tables import read_table

    root = tempfile.mkdtemp(prefix="grants-only-")
    read_table(spark, sf_small, "aiuti").write.partitionBy("ANNO").parquet(f"{root}/aiuti")
    from pyspark.sql import functions as F

    out = rollup_jobs.grant_rollup(spark, root)
    stored = read_table(spark, sf_small, "aiuti")
    assert out.count() == stored.select(*[c for c in stored.columns if c != "BASE_GIURIDICA_NAZIONALE"]).distinct().count()
    totals = out.agg(
        F.max("IMPORTO_NOMINALE_TOTALE"), F.max("NUM_COMPONENTI"), F.max("NUM_STRUMENTI"),
        F.max("COD_STRUMENTI"), F.max("SETTORI_ATTIVITA"),
    ).first()
    assert tuple(totals) == (0.0, 0, 0, "", "")
