"""Column cleansing: control characters, text values, amounts, years and dates."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from grantlake.functions import cleansing, text


def evaluate(spark, expr_fn, values, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(expr_fn(F.col("v"))).collect()]


@pytest.mark.parametrize(
    "raw, cleaned",
    [
        ("a\x01b", "ab"),
        ("a&#2;b", "ab"),
        ("a&#x1F;b", "ab"),
        ("a&#xB;b", "ab"),
        ("a&#x01;b", "ab"),
        ("a&#011;b", "ab"),
        ("a&#0;b", "ab"),
        ("a&#9;b&#10;c&#13;d", "a&#9;b&#10;c&#13;d"),
        ("&#xBC;&#xEF;&#101;", "&#xBC;&#xEF;&#101;"),
        ("tab\tnl\ncr\r", "tab\tnl\ncr\r"),
    ],
)
def test_strip_forbidden_controls(spark, raw, cleaned):
    assert evaluate(spark, cleansing.strip_forbidden_controls, [raw]) == [cleaned]


def test_clean_text(spark):
    values = [None, "", "   ", "\t007\n", " x y　", "x"]
    assert evaluate(spark, cleansing.clean_text, values) == [None, None, "", "007", "x y", "x"]


def test_parse_amount(spark):
    values = ["1000.00", "1e3", "-5", None, "", "abc", "1.000,50", "1d", "nan", "inf", "1_000", "0x10", "+2.5E-1"]
    assert evaluate(spark, cleansing.parse_amount, values) == [
        1000.0, 1000.0, -5.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.25,
    ]


def test_derive_year(spark):
    values = ["2022-01-01", "2022-01-01+01:00", "2022", "20220101", None, "202", "01/02/2022", "22-01-01", "9999-99-99"]
    assert evaluate(spark, cleansing.derive_year, values) == [2022, 2022, 2022, 2022, 0, 0, 0, 0, 9999]


def test_concession_date(spark):
    values = ["2022-01-01", "2022-01-01+01:00", "2022", "20220101", "9999-99-99", "2023-02-29", "2024-02-29", None]
    assert evaluate(spark, cleansing.concession_date, values) == [
        dt.date(2022, 1, 1), dt.date(2022, 1, 1), None, None, None, None, dt.date(2024, 2, 29), None,
    ]


def test_search_form_folds_case_and_accents(spark):
    assert evaluate(spark, text.search_form, ["Qualità CITTÀ Über", "café"]) == ["qualita citta uber", "cafe"]
    assert text.search_terms(["Qualità", "città"]) == ["qualita", "citta"]


def test_trim_set_equals_unicode_whitespace_pattern(spark):
    rows = [(c, chr(c) + "x" + chr(c)) for c in range(0x10000) if not 0xD800 <= c <= 0xDFFF]
    df = spark.createDataFrame(rows, "c int, s string")
    out = df.select(
        F.regexp_replace("s", cleansing.OUTER_WHITESPACE, "").alias("pattern"),
        cleansing.clean_text(F.col("s")).alias("trimmed"),
    )
    assert out.where(F.col("pattern") != F.col("trimmed")).count() == 0
    assert out.where(F.col("trimmed") == "x").count() == len(cleansing.UNICODE_WHITESPACE)


def test_terms_and_texts_are_folded_alike(spark):
    values = ["Qualità", "qualità", "한국", "a⃝b", "कि"]
    rows = spark.createDataFrame([(v,) for v in values], "v string")
    assert [r[0] for r in rows.select(text.fold_accents(F.col("v"))).collect()] == [text.fold_accents_py(v) for v in values]
