"""Top-k search against plain SQL and a brute-force search."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from grantlake.llm import top_k_search
from grantlake.llm.top_k_search import NEAREST_VECTORS_SQL, STEP, Search, nearest_vectors, top_k
from tests.oracle import assert_same_rows


def test_equals_sql(spark, sf_medium):
    assert assert_same_rows(nearest_vectors(spark, sf_medium), NEAREST_VECTORS_SQL, sf_medium) >= 50


def test_odd_vectors_and_several_query_blocks(spark, monkeypatch):
    monkeypatch.setattr(top_k_search, "QUERY_BYTES", 200)
    monkeypatch.setattr(top_k_search, "LONGEST", 4)
    r = random.Random(8)
    rows = [(i, [r.choice([-1.0, 0.0, 0.5, 0.001]) * (1 + i % 5) for _ in range(3)]) for i in range(200)]
    rows += [(200, None), (201, [1.0, None, 0.0]), (202, [math.nan] * 3), (203, [math.inf, 0.0, 0.0]), (204, []),
             (205, [2.0]), (None, [9.0] * 3), (10, rows[10][1])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(4)
    whole = [(i, [math.floor(256 * x) for x in v] + [0] * (3 - len(v))) for i, v in rows
             if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    expected = {}
    for q, v in whole:
        if q % 10 == 0:
            scores = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in whole if i != q)
            expected[q] = [(i, -s) for s, i in scores[:4]]
    found = {}
    for row in top_k(frame, F.col("vec_id") % 10 == 0, k=4).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append((row.vec_id, row.score))
    assert found == expected
    assert top_k(frame.where("false"), F.lit(True)).count() == 0


def test_longer_vectors_late_in_a_batch_are_found():
    search = Search(np.array([-1]), np.array([[10.0, 0.0]]), np.eye(2), 1)
    search.offer(np.array([0]), np.array([[50.0, 0.0]]), np.array([0]))
    lengths = np.concatenate([np.linspace(40, 1, 2 * STEP), np.linspace(90, 60, STEP)])  # two files in one batch
    ids = np.arange(1, len(lengths) + 1)
    search.offer(ids, np.stack([lengths, 0 * lengths], axis=1), ids)
    assert search.best[["id", "score"]].tolist() == [(2 * STEP + 1, 900)]


@pytest.mark.parametrize("query_bytes", [8 << 20, 4])
def test_all_vectors_of_a_repeated_query_id_are_searched(spark, monkeypatch, query_bytes):
    monkeypatch.setattr(top_k_search, "QUERY_BYTES", query_bytes)
    rows = [(0, [1.0, 0.0]), (0, [0.0, 1.0]), (0, [0.0, 1.0]), (1, [5.0, 4.5]), (2, [0.0, 4.0]), (3, [3.0, 0.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = top_k(frame, F.col("vec_id") == 0, k=3).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in found] == [(1, 5 << 16), (2, 4 << 16), (3, 3 << 16)]
