"""Masking of beneficiaries who are natural persons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantlake.operators.quality import CF, fiscal_code_kind

# Columns whose free text may name the person.
NAMING_COLUMNS = ["DENOMINAZIONE_BENEFICIARIO", "TITOLO_PROGETTO", "DESCRIZIONE_PROGETTO"]


def pseudonym(code: Column, secret: str) -> Column:
    """A name for a code that only holders of ``secret`` can derive again; case doesn't matter.

    The inner hash keeps the outer one from being continued with more text.  The
    result has another length than any fiscal code, so it can't pass for one.
    """
    key = F.sha2(F.lit(secret), 256)
    return F.concat(F.lit("P-"), F.sha2(F.concat(key, F.sha2(F.concat(key, F.upper(code)), 256)), 256))


def mask_persons(aiuti: DataFrame, secret: str) -> DataFrame:
    """``aiuti`` with persons' codes replaced by pseudonyms and their free text removed; other rows stay as they are."""
    is_person = F.coalesce(fiscal_code_kind(F.col(CF)) == "person", F.lit(False))
    masked = {c: F.when(~is_person, F.col(c)) for c in NAMING_COLUMNS}
    masked[CF] = F.when(is_person, pseudonym(F.col(CF), secret)).otherwise(F.col(CF))
    return aiuti.withColumns(masked)
