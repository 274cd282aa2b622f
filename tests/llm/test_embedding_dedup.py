"""Links between vectors against plain SQL and all cosines."""

from __future__ import annotations

import numpy as np

from grantlake.llm import embedding_dedup
from grantlake.llm.embedding_dedup import SIMILAR_VECTOR_LINKS_SQL, link_similar, similar_vector_report
from tests.oracle import assert_same_rows


def test_links_equal_sql(spark, sf_medium):
    found = similar_vector_report(spark, sf_medium).select("vec_id", "n_links")
    assert assert_same_rows(found, SIMILAR_VECTOR_LINKS_SQL, sf_medium) > 0


def test_recall_components_and_large_filters(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "CELL", 16)
    r = np.random.default_rng(4)
    centres = r.standard_normal((60, 64))
    # Clusters of 1 to 60 vectors whose cosines lie around the bound.
    v = np.concatenate([c + r.uniform(0.05, 0.3) * r.standard_normal((n + 1, 64)) for n, c in enumerate(centres)])
    frame = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(v)], "vec_id long, embedding array<double>")
    rows = {x.vec_id: x for x in link_similar(frame.repartition(4)).collect()}
    unit = v / np.linalg.norm(v, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    found = np.array([rows[i].n_links for i in range(len(v))])
    assert (found <= near.sum(axis=1)).all()
    assert found.sum() >= 0.99 * near.sum()
    group = np.arange(len(v))
    for _ in range(len(v)):
        group = np.minimum(group, np.where(near, group[None, :], len(v)).min(axis=1))
    assert np.mean([rows[i].component_id == g for i, g in enumerate(group)]) > 0.99
    assert all(x.kept == (x.vec_id == x.component_id) for x in rows.values())


def test_odd_vectors(spark):
    rows = [(5, [1.0, 0.0]), (3, [1.0, 0.0]), (9, [2.0, 0.01]), (1, None), (2, [0.0, 0.0]), (4, [float("nan"), 1.0]),
            (6, [None, 1.0]), (7, []), (0, None), (8, [0.0, 1e200]), (8, [0.0, 1e200]), (10, [-1.0, 0.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = sorted((r.vec_id, r.n_links, r.component_id, r.kept) for r in link_similar(frame).collect())
    alone = [(i, 0, i, True) for i in (0, 1, 2, 4, 6, 7, 10)]
    assert found == sorted([*alone, (3, 2, 3, True), (5, 2, 3, False), (9, 2, 3, False), *[(8, 1, 8, True)] * 2])
    assert link_similar(frame.where("false")).count() == 0
