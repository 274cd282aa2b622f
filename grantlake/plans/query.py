"""User query forms over a stored dataset: preview, condition, SQL, years.

* ``table_preview`` — the first N rows of a table, in no particular order;
* ``table_condition_filter`` — rows of a table satisfying a boolean SQL
  expression, with no row limit;
* ``table_sql_query`` — the user's Spark SQL, unchanged, over the three
  tables registered as views ``aiuti``, ``componenti`` and ``strumenti``;
* ``partition_years`` — the concession years present, ascending.

All return lazy DataFrames: a limit, filter or projection in them reaches
the Parquet scan (partition pruning on ``ANNO``, pushed filters, pruned
columns).  A condition and a full query are separate functions, so a
condition that merely mentions the word "from" is never mistaken for SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlake.sources import tables

DEFAULT_TABLE = "aiuti"
DEFAULT_PREVIEW_ROWS = 10
DEFAULT_CONDITION = "ANNO >= 2020"
# The documented example: total aid element per year, in year order.
DEFAULT_SQL = "SELECT ANNO, SUM(ELEMENTO_DI_AIUTO) AS tot FROM strumenti GROUP BY ANNO ORDER BY ANNO"


def table_preview(spark: SparkSession, root: str, table: str = DEFAULT_TABLE, n: int = DEFAULT_PREVIEW_ROWS) -> DataFrame:
    """The first ``n`` rows of ``table``; which rows is unspecified."""
    return tables.read_table(spark, root, table).limit(n)


def table_condition_filter(
    spark: SparkSession, root: str, table: str = DEFAULT_TABLE, condition: str = DEFAULT_CONDITION
) -> DataFrame:
    """Every row of ``table`` for which ``condition`` is true (null or false excluded)."""
    return tables.read_table(spark, root, table).where(F.expr(condition))


def table_sql_query(spark: SparkSession, root: str, sql: str = DEFAULT_SQL) -> DataFrame:
    """Run ``sql`` unchanged over the three tables as temporary views."""
    tables.read_tables(spark, root).register()
    return spark.sql(sql)


def partition_years(spark: SparkSession, root: str) -> DataFrame:
    """Concession years present in the grant table, ascending."""
    return tables.partition_years(tables.read_table(spark, root, "aiuti"))


TABLE_CONDITION_FILTER_SQL = f"SELECT * FROM aiuti WHERE {DEFAULT_CONDITION}"
TABLE_SQL_QUERY_SQL = DEFAULT_SQL
PARTITION_YEARS_SQL = "SELECT DISTINCT ANNO FROM aiuti WHERE ANNO IS NOT NULL ORDER BY ANNO"
