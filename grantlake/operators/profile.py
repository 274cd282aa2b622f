"""Profile of a table's columns: gaps, distinct values, range and the most common value.

Two aggregations serve all columns together.  The first keeps a few running figures a
column and moves one row a task.  The second counts each column's values; a value
that fills a column is counted in every task first, so it reaches the next one as a single
row from each.  Long texts are counted by their SHA-256 there, to move 32 bytes instead of thousands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from grantlake.functions.cleansing import UNICODE_WHITESPACE

# Texts longer than this are counted by their hash.
LONG_TEXT = 64


def _figures(field: T.StructField) -> F.Column:
    """The running figures of one column, as a struct."""
    value = F.col(field.name)
    is_text = isinstance(field.dataType, T.StringType)
    text = value if is_text else F.lit(None).cast("string")
    number = F.lit(None).cast("double") if is_text else value.cast("double") + F.lit(0.0)  # -0.0 becomes 0.0
    return F.struct(
        F.lit(field.name).alias("column_name"), F.count(F.lit(1)).alias("row_count"),
        F.count_if(value.isNull()).alias("nulls"),
        F.count_if(F.btrim(text, F.lit(UNICODE_WHITESPACE)) == "").alias("blanks"),
        F.min(text).alias("min_text"), F.max(text).alias("max_text"),
        F.min(number).alias("min_number"), F.max(number).alias("max_number"),
    )


def _counted_form(field: T.StructField) -> F.Column:
    """A text that is equal for equal values only."""
    value = F.col(field.name)
    if isinstance(field.dataType, T.StringType):
        hashed = F.concat(F.lit("#"), F.sha2(value.cast("binary"), 256))
        return F.when(F.length(value) > LONG_TEXT, hashed).otherwise(F.concat(F.lit("="), value)).alias(field.name)
    if isinstance(field.dataType, T.DoubleType):
        value = value + F.lit(0.0)
    return value.cast("string").alias(field.name)


def column_profile(df: DataFrame) -> DataFrame:
    """One row for each text or number column of ``df``.

    Text that differs in case or spaces is different; '' is a value, and blank
    like any text of white space only.  Without a value, the ranges are null and ``top_count`` is 0.
    """
    fields = df.schema.fields
    figures = df.agg(F.array(*[_figures(f) for f in fields]).alias("_all")).select(F.inline("_all"))
    values = df.select(*[_counted_form(f) for f in fields]).unpivot([], df.columns, "column_name", "_value")
    counted = values.where("_value IS NOT NULL").groupBy("column_name", "_value").agg(F.count(F.lit(1)).alias("_n"))
    tops = counted.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("distinct_values"), F.max("_n").alias("top_count")
    )
    return figures.join(tops, "column_name", "left").fillna(0, ["distinct_values", "top_count"]).select(
        "column_name", "row_count", "nulls", "blanks", "distinct_values", "top_count",
        "min_text", "max_text", "min_number", "max_number",
    )
