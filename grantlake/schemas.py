"""Declared schemas of the three stored tables and of the file corpus.

Every text field is a string so codes keep their leading zeros; ``ANNO`` is
the concession year (0 when unknown) and the two amounts are doubles that are
never null after ingest.  The same schemas are used for writing and reading,
so a column missing from an older file reads back as null instead of
breaking the scan.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The registry namespace of the public state-aid XML dumps.
REGISTRY_NAMESPACE = "http://www.rna.it/RNA_aiuto/schema"

# Namespace of the registry deliveries kept in an ``aid_files`` table.
DELIVERY_NAMESPACE = "http://registry.example/aid/schema"

# Grant columns, in stored order.
GRANT_COLUMNS = [
    "CAR",
    "TITOLO_MISURA",
    "DES_TIPO_MISURA",
    "BASE_GIURIDICA_NAZIONALE",
    "CODICE_FISCALE_BENEFICIARIO",
    "DENOMINAZIONE_BENEFICIARIO",
    "TITOLO_PROGETTO",
    "DESCRIZIONE_PROGETTO",
    "CUP",
    "REGIONE_BENEFICIARIO",
    "DES_TIPO_BENEFICIARIO",
    "COR",
    "DATA_CONCESSIONE",
    "ANNO",
    "FILE_SOURCE",
]

# Grant fields read from an AIUTO record (everything but ANNO and FILE_SOURCE).
GRANT_XML_FIELDS = [c for c in GRANT_COLUMNS if c not in ("ANNO", "FILE_SOURCE")]

# Component columns, in stored order.
COMPONENT_COLUMNS = [
    "ID_COMPONENTE_AIUTO",
    "CAR_AIUTO",
    "COR_AIUTO",
    "COD_PROCEDIMENTO",
    "DES_PROCEDIMENTO",
    "COD_REGOLAMENTO",
    "DES_REGOLAMENTO",
    "COD_OBIETTIVO",
    "DES_OBIETTIVO",
    "SETTORE_ATTIVITA",
    "ANNO",
]

# Component fields read from a COMPONENTE_AIUTO element.
COMPONENT_XML_FIELDS = [
    "ID_COMPONENTE_AIUTO",
    "COD_PROCEDIMENTO",
    "DES_PROCEDIMENTO",
    "COD_REGOLAMENTO",
    "DES_REGOLAMENTO",
    "COD_OBIETTIVO",
    "DES_OBIETTIVO",
    "SETTORE_ATTIVITA",
]

# Instrument columns, in stored order.
INSTRUMENT_COLUMNS = [
    "ID_COMPONENTE_AIUTO",
    "COD_STRUMENTO",
    "DES_STRUMENTO",
    "ELEMENTO_DI_AIUTO",
    "IMPORTO_NOMINALE",
    "ANNO",
]

# Instrument fields read from a STRUMENTO_AIUTO element.
INSTRUMENT_XML_FIELDS = ["COD_STRUMENTO", "DES_STRUMENTO", "ELEMENTO_DI_AIUTO", "IMPORTO_NOMINALE"]

AMOUNT_COLUMNS = ["ELEMENTO_DI_AIUTO", "IMPORTO_NOMINALE"]


def _struct(columns: list[str], typed: dict[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(c, typed.get(c, T.StringType()), True) for c in columns])


AIUTI_SCHEMA = _struct(GRANT_COLUMNS, {"ANNO": T.IntegerType()})
COMPONENTI_SCHEMA = _struct(COMPONENT_COLUMNS, {"ANNO": T.IntegerType()})
STRUMENTI_SCHEMA = _struct(
    INSTRUMENT_COLUMNS,
    {"ELEMENTO_DI_AIUTO": T.DoubleType(), "IMPORTO_NOMINALE": T.DoubleType(), "ANNO": T.IntegerType()},
)

# Code tables kept beside the stored ones: a measure's regulation, budget and validity, and a
# regulation's ceiling for one beneficiary within a window of years.
MEASURES_SCHEMA = _struct(
    ["CAR", "COD_REGOLAMENTO", "DOTAZIONE", "DATA_INIZIO", "DATA_FINE"],
    {"DOTAZIONE": T.DoubleType(), "DATA_INIZIO": T.DateType(), "DATA_FINE": T.DateType()},
)
CEILINGS_SCHEMA = _struct(
    ["COD_REGOLAMENTO", "MASSIMALE", "FINESTRA_ANNI"], {"MASSIMALE": T.DoubleType(), "FINESTRA_ANNI": T.IntegerType()}
)

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "aiuti": AIUTI_SCHEMA,
    "componenti": COMPONENTI_SCHEMA,
    "strumenti": STRUMENTI_SCHEMA,
    "aid_measures": MEASURES_SCHEMA,
    "regulation_ceilings": CEILINGS_SCHEMA,
}

# The tables that hold grant data, partitioned by year.
TABLE_NAMES = ["aiuti", "componenti", "strumenti"]

# A delivered file: where it came from, when it arrived and its bytes.
FILE_CORPUS_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("modification_time", T.TimestampType(), True),
        T.StructField("size_bytes", T.LongType(), True),
        T.StructField("content", T.BinaryType(), True),
    ]
)

# The 13 grant attributes the per-grant rollup groups on, in output order.
ROLLUP_GROUP_COLUMNS = [
    "CAR",
    "TITOLO_MISURA",
    "DES_TIPO_MISURA",
    "TITOLO_PROGETTO",
    "DESCRIZIONE_PROGETTO",
    "DATA_CONCESSIONE",
    "CUP",
    "DENOMINAZIONE_BENEFICIARIO",
    "CODICE_FISCALE_BENEFICIARIO",
    "DES_TIPO_BENEFICIARIO",
    "REGIONE_BENEFICIARIO",
    "FILE_SOURCE",
    "COR",
]

# The six rollup measures, in output order.
ROLLUP_MEASURE_COLUMNS = [
    "IMPORTO_NOMINALE_TOTALE",
    "ELEMENTO_DI_AIUTO_TOTALE",
    "NUM_COMPONENTI",
    "NUM_STRUMENTI",
    "COD_STRUMENTI",
    "SETTORI_ATTIVITA",
]
