"""Parsed XML rows to the three stored tables, with built-in expressions only.

Field values are the raw text of the first child element of each name.
Here they become column values: missing or empty text gives null, text
that is only white space gives ``''``, anything else is trimmed of Unicode
white space.  ``ANNO`` comes from the first four characters of the
concession date, amounts from a strict ASCII decimal pattern (else 0.0) and
``FILE_SOURCE`` from the last segment of the file path.

Rows of failed files never reach this point: the parser emits only a status
row for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlake.functions.cleansing import clean_text, derive_year, parse_amount
from grantlake.schemas import (
    COMPONENT_COLUMNS,
    COMPONENT_XML_FIELDS,
    GRANT_COLUMNS,
    GRANT_XML_FIELDS,
    INSTRUMENT_COLUMNS,
)
from grantlake.sources.xml_files import ParsedCorpus, file_base_name

LINEAGE_COLUMNS = ["path", "rec_no", "comp_no", "inst_no"]


def _cleaned(name: str) -> F.Column:
    return clean_text(F.col(name))


def grants(parsed: ParsedCorpus, lineage: bool = False) -> DataFrame:
    """One grant row per record, in the stored ``aiuti`` layout."""
    rows = parsed.of_kind("grant")
    values = {c: _cleaned(c) for c in GRANT_XML_FIELDS}
    values["ANNO"] = derive_year(_cleaned("DATA_CONCESSIONE"))
    values["FILE_SOURCE"] = file_base_name(F.col("path"))
    extra = [F.col("path"), F.col("rec_no"), F.col("arrival_us")] if lineage else []
    return rows.select(*[values[c].alias(c) for c in GRANT_COLUMNS], *extra)


def components(parsed: ParsedCorpus, lineage: bool = False) -> DataFrame:
    """One component row per ``COMPONENTE_AIUTO`` with its grant's CAR, COR and year."""
    rows = parsed.of_kind("component")
    values = {c: _cleaned(c) for c in COMPONENT_XML_FIELDS}
    values["CAR_AIUTO"] = _cleaned("CAR")
    values["COR_AIUTO"] = _cleaned("COR")
    values["ANNO"] = derive_year(_cleaned("DATA_CONCESSIONE"))
    extra = [F.col("path"), F.col("rec_no"), F.col("comp_no")] if lineage else []
    return rows.select(*[values[c].alias(c) for c in COMPONENT_COLUMNS], *extra)


def instruments(parsed: ParsedCorpus, lineage: bool = False) -> DataFrame:
    """One instrument row per ``STRUMENTO_AIUTO``, amounts read as numbers (0.0 when unreadable)."""
    rows = parsed.of_kind("instrument")
    values = {
        "ID_COMPONENTE_AIUTO": _cleaned("ID_COMPONENTE_AIUTO"),
        "COD_STRUMENTO": _cleaned("COD_STRUMENTO"),
        "DES_STRUMENTO": _cleaned("DES_STRUMENTO"),
        "ELEMENTO_DI_AIUTO": parse_amount(_cleaned("ELEMENTO_DI_AIUTO")),
        "IMPORTO_NOMINALE": parse_amount(_cleaned("IMPORTO_NOMINALE")),
        "ANNO": derive_year(_cleaned("DATA_CONCESSIONE")),
    }
    extra = (
        [F.col("path"), F.col("rec_no"), F.col("comp_no"), F.col("inst_no"), _cleaned("COR").alias("_COR"),
         _cleaned("ELEMENTO_DI_AIUTO").alias("_raw_ELEMENTO_DI_AIUTO"),
         _cleaned("IMPORTO_NOMINALE").alias("_raw_IMPORTO_NOMINALE")]
        if lineage
        else []
    )
    return rows.select(*[values[c].alias(c) for c in INSTRUMENT_COLUMNS], *extra)


def file_report(parsed: ParsedCorpus) -> DataFrame:
    """Per file: failed flag and the rows it gave each table (0 when failed)."""
    return parsed.file_status().select(
        "path",
        "failed",
        F.col("records").alias("grants"),
        F.col("components"),
        F.col("instruments"),
    )
