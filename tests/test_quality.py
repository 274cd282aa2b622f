"""Quality checks on small made-up tables with the cases they look for."""

from __future__ import annotations

from pyspark.sql import functions as F

from grantlake.operators import quality
from grantlake.operators.quality import fiscal_code_kind
from grantlake.sources.tables import with_required_columns


def test_instrument_code_descriptions(spark):
    rows = [("1.1", "Sovvenzione"), ("1.1", "Sovvenzione"), ("1.1", "Contributo"), ("2.1", "Prestito"),
            (None, "X"), ("3.1", None), ("3.1", "Garanzia")]
    s = with_required_columns(spark.createDataFrame(rows, "COD_STRUMENTO string, DES_STRUMENTO string"), "strumenti")
    out = [tuple(r) for r in quality.instrument_code_descriptions(s).collect()]
    assert out == [("1.1", 2, 3, ["Contributo", "Sovvenzione"])]


def test_concessions_across_years(spark):
    rows = [("C1", 2021, "2021-05-01"), ("C1", 2022, "2022-05-01"), ("C1", 2022, "2022-05-01"),
            ("C2", 2021, "2021-01-01"), ("C2", 2021, "2021-01-02"), (None, 2020, "x"), (None, 2021, "y"),
            ("C3", 0, None), ("C3", 2023, "2023-01-01")]
    a = with_required_columns(spark.createDataFrame(rows, "COR string, ANNO int, DATA_CONCESSIONE string"), "aiuti")
    out = sorted(tuple(r) for r in quality.concessions_across_years(a).collect())
    assert out == [
        ("C1", 2, 3, [2021, 2022], ["2021-05-01", "2022-05-01"]),
        ("C3", 2, 2, [0, 2023], ["2023-01-01"]),
    ]


def test_beneficiary_name_variants(spark):
    rows = [("A", "Rossi S.R.L."), ("A", "ROSSI  srl "), ("A", "Rossi S.R.L."), ("B", "Verdi"), ("B", "Verdi"),
            ("C", "Bar Uno"), ("C", "Bar Due"), (None, "X"), (None, "Y"), ("D", None), ("D", "Neri")]
    a = with_required_columns(
        spark.createDataFrame(rows, "CODICE_FISCALE_BENEFICIARIO string, DENOMINAZIONE_BENEFICIARIO string"), "aiuti"
    )
    out = sorted(tuple(r) for r in quality.beneficiary_name_variants(a).collect())
    assert out == [("A", 2, 1, ["ROSSI  srl ", "Rossi S.R.L."]), ("C", 2, 2, ["Bar Due", "Bar Uno"])]


def test_fiscal_codes_end_with_their_last_character(spark):
    codes = [("12345678901",), ("12345678901\n",), ("ABCDEF12G34H567I",), ("ABCDEF12G34H567I\n",)]
    kinds = spark.createDataFrame(codes, "code string").select(fiscal_code_kind(F.col("code"))).collect()
    assert [k[0] for k in kinds] == ["company", "invalid", "person", "invalid"]
