"""Vector codes against a plain version that looks at every codebook entry."""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict

import numpy as np
import pytest

from grantlake.llm.vector_codes import Grid, compress_vectors, vector_code_report, with_label_errors

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain(rows, parts=16, entries=64, rounds=2):
    """(vec_id, code, error, label_error, all entries) for each usable row."""
    rows = [(i, v, label) for i, v, label in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    width = -(-max((len(v) for _, v, _ in rows), default=1) // parts)
    cut = []
    for i, v, label in sorted(rows, key=lambda r: (r[0], r[1])):
        whole = [math.floor(256 * x) for x in v] + [0] * (width * parts - len(v))
        cut.append((i, label, [whole[p * width : (p + 1) * width] for p in range(parts)]))
    books = [[c[2][p] for c in cut[:entries]] for p in range(parts)]

    def nearest(p, x):
        return min((sum((a - b) ** 2 for a, b in zip(x, e)), k) for k, e in enumerate(books[p]))

    for _ in range(rounds):
        groups = [defaultdict(list) for _ in books]
        for _, _, x in cut:
            for p in range(parts):
                groups[p][nearest(p, x[p])[1]].append(x[p])
        for p, found in enumerate(groups):
            for k, members in found.items():
                books[p][k] = [sum(column) // len(members) for column in zip(*members)]
    coded, labels = [], defaultdict(int)
    for i, label, x in cut:
        found = [nearest(p, x[p]) for p in range(parts)]
        error = sum(d for d, _ in found)
        labels[label] += error
        coded.append((i, bytes(k for _, k in found).hex(), error, label))
    digest = hashlib.sha256(",".join(str(c) for book in books for e in book for c in e).encode()).hexdigest()
    return sorted((i, code, error, labels[label], digest) for i, code, error, label in coded)


def test_report_equals_plain_version(spark, sf_medium):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf_medium}/embeddings.parquet").select("vec_id", "embedding", "label").collect()]
    assert sorted(map(tuple, vector_code_report(spark, sf_medium).collect())) == plain(rows)


@pytest.mark.parametrize("spread", [0.0, 2.0, 40.0, 5000.0])
def test_a_grid_cell_keeps_every_entry_that_can_be_nearest(spread):
    random = np.random.default_rng(int(spread))
    grid = Grid(np.round(random.normal(0, spread, (64, 4))).astype(np.int64))
    parts = np.round(random.normal(0, 1.2 * spread + 1, (5000, 4))).astype(np.int64)
    distances = ((parts[:, None] - grid.entries) ** 2).sum(axis=2)
    for _ in range(2):  # the second time from memory
        entry, distance = grid.nearest(parts)
        assert (entry == distances.argmin(axis=1)).all() and (distance == distances.min(axis=1)).all()


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        (5, [0.5, -0.25, 1.0], 1), (5, [0.5, -0.25, 1.0], 1), (3, [1e30, 0.0], None), (4, [-0.001], None), (6, [], 2),
        (7, None, 1), (8, [nan], 1), (9, [inf, 0.0], 1), (10, [None, 1.0], 1),
    ]
    vectors = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' AS ERROR", "label AS code")
    coded, books = compress_vectors(vectors, parts=2, entries=3)
    found = with_label_errors(coded).collect()
    assert sorted(r.vec_id for r in found) == [3, 4, 5, 5, 6] and books.shape == (2, 3, 2)
    for label in (1, 2, None):
        assert {r.label_error for r in found if r.label == label} == {sum(r.error for r in found if r.label == label)}
    empty, books = compress_vectors(vectors.where("vec_id > 6"))
    assert with_label_errors(empty).count() == 0 and books.shape[1] == 0
