"""Graph grouping, sector model and amount anomaly flags."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from grantlake.operators import graph, models
from grantlake.sources.tables import read_tables, with_required_columns


def aiuti_rows(spark, rows):
    df = spark.createDataFrame(rows, "CODICE_FISCALE_BENEFICIARIO string, CUP string")
    return with_required_columns(df, "aiuti")


def test_groups_follow_shared_projects(spark):
    # A chain a-b-c through two projects, a pair d-e, a loner f, and codes
    # whose project code is missing or empty (no link).
    rows = [("c", "P1"), ("b", "P1"), ("b", "P2"), ("a", "P2"), ("e", "P3"), ("d", "P3"), ("d", "P3"),
            ("f", "P4"), ("g", None), ("h", ""), ("i", ""), (None, "P1")]
    got = {r.CODICE_FISCALE_BENEFICIARIO: (r.group_code, r.group_size) for r in graph.beneficiary_groups(aiuti_rows(spark, rows)).collect()}
    assert got == {
        "a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "d": ("d", 2), "e": ("d", 2),
        "f": ("f", 1), "g": ("g", 1), "h": ("h", 1), "i": ("i", 1),
    }


@pytest.mark.parametrize("order", ["descending", "shuffled"])
def test_long_chain_settles_in_a_few_rounds(spark, monkeypatch, order):
    names = [f"n{i:04d}" for i in range(1000)]
    if order == "descending":
        names = [*names[:1], *names[:0:-1]]
    if order == "shuffled":
        random.Random(5).shuffle(names)
    rows = [(names[i + k], f"P{i}") for i in range(999) for k in (0, 1)]
    rounds = []
    step = graph._large_step
    monkeypatch.setattr(graph, "_large_step", lambda edges: rounds.append(1) or step(edges))
    out = graph.beneficiary_groups(aiuti_rows(spark, rows))
    assert {(r.group_code, r.group_size) for r in out.collect()} == {("n0000", 1000)}
    assert len(rounds) <= 24


def test_components_of_odd_edges(spark):
    edges = [(5, 4), (4, 5), (5, 4), (9, 9), (None, 4), (7, None), (3, 8), (8, 6)]
    found = graph.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {(r.node, r.component) for r in found} == {(4, 4), (5, 4), (9, 9), (3, 3), (8, 3), (6, 3)}
    assert len(found) == 6
    assert graph.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_sector_model_is_scored_against_majority(spark, sf_medium):
    t = read_tables(spark, sf_medium)
    texts = models.component_texts(t.aiuti, t.componenti)
    result = models.evaluate_sector_model(texts)
    assert result.test_rows > 100
    assert 0.0 <= result.accuracy <= 1.0 and 0.0 < result.majority_accuracy <= 1.0


def test_imputation_falls_back_to_most_common_sector_without_signal(spark):
    # Made-up components whose text says nothing about the sector.
    rows = [(f"K{i}", "M", f"{i}", 2022, ["A.01", "A.01", "C.25"][i % 3]) for i in range(300)]
    rows += [(f"X{i}", "M", f"x{i}", 2022, None) for i in range(5)]
    comps = with_required_columns(
        spark.createDataFrame(rows, "ID_COMPONENTE_AIUTO string, CAR_AIUTO string, COR_AIUTO string, ANNO int, SETTORE_ATTIVITA string"),
        "componenti",
    )
    grants = with_required_columns(spark.createDataFrame([("M", str(i), 2022, "progetto") for i in range(300)],
                                                         "CAR string, COR string, ANNO int, TITOLO_PROGETTO string"), "aiuti")
    out = models.sector_imputation(grants, comps).collect()
    assert len(out) == 5
    assert {(r.proposed_sector, r.method) for r in out} == {("A.01", "most_common")}
    assert abs(out[0].confidence - 2 / 3) < 1e-9


def test_sector_model_learns_a_clear_signal(spark):
    # Made-up components whose project text names the sector.
    rng = random.Random(5)
    words = {"A.01": "agricoltura campi", "C.25": "metalli officina", "J.62": "software piattaforma"}
    rows = []
    for i in range(600):
        sector = rng.choice(list(words))
        rows.append((f"K{i}", f"M{i}", f"{i}", 2022, sector, f"progetto {words[sector]} numero {i}"))
    texts = spark.createDataFrame(rows, "ID_COMPONENTE_AIUTO string, CAR_AIUTO string, COR_AIUTO string, ANNO int, sector string, text string")
    result = models.evaluate_sector_model(texts)
    assert result.accuracy > 0.95 > result.majority_accuracy


def test_sector_model_does_not_grow_with_combinations_of_codes(spark):
    # Made-up components that hold 40 codes in 780 different pairs.
    words = {f"A.{i:02d}": "parola" + chr(97 + i // 26) + chr(97 + i % 26) for i in range(40)}
    codes = list(words)
    rows = [(f"{a};{b}", f"progetto {words[a]} {words[b]}") for a in codes for b in codes if a < b]
    rows += [("A.01;A.01; ", "progetto"), (None, "progetto")]
    texts = spark.createDataFrame(rows, "sector string, text string")
    model = models.fit_sector_model(texts)
    assert sorted(model.stages[0].labels) == codes
    assert model.stages[-1].theta.numRows == 40
    named = spark.createDataFrame(list(words.items()), "code string, text string")
    assert all(r.code == r.proposed_sector for r in models.propose_sectors(model, named).collect())


def test_sector_imputation_covers_missing(spark, sf_small):
    t = read_tables(spark, sf_small)
    proposed = models.sector_imputation(t.aiuti, t.componenti)
    assert proposed.select("method").distinct().count() == 1
    missing = t.componenti.where(
        F.col("SETTORE_ATTIVITA").isNull() | (F.trim(F.col("SETTORE_ATTIVITA")) == "")
    ).count()
    assert proposed.count() == missing
    assert proposed.where(F.col("proposed_sector").isNull()).count() == 0


def test_amount_anomalies_flag_planted_outlier(spark):
    rng = random.Random(11)
    comps = [(f"K{i}", "M1", f"C{i}", 2022) for i in range(200)]
    inst = [(f"K{i}", "1.1", round(rng.uniform(900, 1100), 2), round(rng.uniform(500, 800), 2), 2022) for i in range(199)]
    inst.append(("K199", "1.1", 5_000_000.0, 10.0, 2022))
    inst.append(("K0", "1.1", 0.0, 0.0, 2022))
    c = with_required_columns(spark.createDataFrame(comps, "ID_COMPONENTE_AIUTO string, CAR_AIUTO string, COR_AIUTO string, ANNO int"), "componenti")
    s = with_required_columns(
        spark.createDataFrame(inst, "ID_COMPONENTE_AIUTO string, COD_STRUMENTO string, IMPORTO_NOMINALE double, ELEMENTO_DI_AIUTO double, ANNO int"),
        "strumenti",
    )
    flagged = {(r.ID_COMPONENTE_AIUTO, r.reason) for r in models.amount_anomalies(c, s).collect()}
    assert ("K199", "unusual amount for its context") in flagged
    assert ("K0", "zero nominal amount") in flagged
    assert len(flagged) <= 5


def test_imputation_uses_the_classifier_when_text_carries_the_sector(spark):
    # Made-up grants whose project titles name the sector of their component.
    rng = random.Random(9)
    words = {"A.01": "agricoltura campi", "C.25": "metalli officina", "J.62": "software piattaforma"}
    grants, comps, truth = [], [], {}
    for i in range(600):
        sector = rng.choice(list(words))
        grants.append(("M", str(i), 2022, f"progetto {words[sector]}"))
        known = i >= 20
        comps.append((f"K{i}", "M", str(i), 2022, sector if known else None))
        if not known:
            truth[f"K{i}"] = sector
    a = with_required_columns(spark.createDataFrame(grants, "CAR string, COR string, ANNO int, TITOLO_PROGETTO string"), "aiuti")
    c = with_required_columns(
        spark.createDataFrame(comps, "ID_COMPONENTE_AIUTO string, CAR_AIUTO string, COR_AIUTO string, ANNO int, SETTORE_ATTIVITA string"),
        "componenti",
    )
    out = models.sector_imputation(a, c).collect()
    assert {r.method for r in out} == {"naive_bayes"}
    assert {r.ID_COMPONENTE_AIUTO: r.proposed_sector for r in out} == truth
