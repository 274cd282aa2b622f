"""Compare a Spark result with plain SQL run on DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in os.listdir(data_dir):
        table, extension = os.path.splitext(name)
        if extension == ".parquet":
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{os.path.join(data_dir, name)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(value, digits: int):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if hasattr(value, "as_integer_ratio") and not isinstance(value, (int, bool)):
        return round(float(value), digits)
    return value


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(spark_df, sql: str, data_dir: str, digits: int = 4, ordered: bool = False) -> int:
    """Assert the Spark frame and the SQL give the same multiset of rows (same column names)."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(sql, data_dir)
    assert [c.lower() for c in s_cols] == [c.lower() for c in d_cols], (s_cols, d_cols)
    s_norm = [tuple(_norm(v, digits) for v in r) for r in s_rows]
    d_norm = [tuple(_norm(v, digits) for v in r) for r in d_rows]
    if ordered:
        assert s_norm == d_norm
    else:
        s_count, d_count = Counter(s_norm), Counter(d_norm)
        only_spark = list((s_count - d_count).elements())[:5]
        only_sql = list((d_count - s_count).elements())[:5]
        assert not only_spark and not only_sql, f"spark-only {only_spark}\nsql-only {only_sql}"
    return len(s_rows)
