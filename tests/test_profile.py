"""Column profiles against a plain count of the same values."""

from __future__ import annotations

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from grantlake.operators.profile import column_profile
from grantlake.plans.quality import stored_tables_profile


def profile(name: str, values: list) -> tuple:
    held = [v + 0.0 if isinstance(v, float) else v for v in values if v is not None]
    texts = sorted((v for v in held if isinstance(v, str)), key=lambda v: v.encode())
    numbers = sorted(v for v in held if not isinstance(v, str))
    counts = Counter(held)
    return (
        name, len(values), len(values) - len(held), sum(not v.strip() for v in texts), len(counts),
        max(counts.values(), default=0), *((texts[0], texts[-1]) if texts else (None, None)),
        *((numbers[0], numbers[-1]) if numbers else (None, None)),
    )


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stored_tables(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    if not os.path.isdir(root):
        pytest.skip("no such copy of the tables")
    want = set()
    for table in ("aiuti", "componenti", "strumenti"):
        columns = pq.read_table(os.path.join(root, f"{table}.parquet")).to_pydict()
        want |= {(table, *profile(name, values)) for name, values in columns.items()}
    assert set(map(tuple, stored_tables_profile(spark, root).collect())) == want


def test_odd_values(spark):
    rows = [(0.0, "a", None), (-0.0, "A", None), (0.0, " 　", None), (None, "", None), (2.5, "x" * 500, None), (2.5, "x" * 500, None)]
    df = spark.createDataFrame(rows, "n double, t string, empty string")
    want = {profile(c, [r[i] for r in rows]) for i, c in enumerate(df.columns)}
    assert set(map(tuple, column_profile(df).collect())) == want
    assert column_profile(df.limit(0)).where("row_count = 0 AND distinct_values = 0 AND top_count = 0").count() == 3
