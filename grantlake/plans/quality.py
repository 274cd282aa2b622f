"""Data-quality and lineage jobs over a stored dataset root, with equivalent SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlake.functions.text import search_form, search_terms, words
from grantlake.operators import profile, quality
from grantlake.sources.tables import read_table, read_tables


def orphan_components(spark: SparkSession, root: str) -> DataFrame:
    """Components whose grant is not stored (same CAR, COR and year)."""
    t = read_tables(spark, root)
    return quality.orphan_components(t.aiuti, t.componenti)


def orphan_instruments(spark: SparkSession, root: str) -> DataFrame:
    """Instruments whose component is not stored (same id and year)."""
    t = read_tables(spark, root)
    return quality.orphan_instruments(t.componenti, t.strumenti)


def grants_without_components(spark: SparkSession, root: str) -> DataFrame:
    """Grants with no component in the same year."""
    t = read_tables(spark, root)
    return quality.grants_without_components(t.aiuti, t.componenti)


def aid_element_exceeds_nominal(spark: SparkSession, root: str) -> DataFrame:
    """Instruments whose aid element is above their nominal amount."""
    return quality.aid_element_exceeds_nominal(read_table(spark, root, "strumenti"))


def zero_amount_instruments(spark: SparkSession, root: str) -> DataFrame:
    """Zero-amount instruments per year and instrument code."""
    return quality.zero_amount_instruments(read_table(spark, root, "strumenti"))


def unknown_year_grants(spark: SparkSession, root: str, first: int = 2000, last: int = 2030) -> DataFrame:
    """Grants with an unknown or implausible year, by the date text behind it."""
    return quality.unknown_year_grants(read_table(spark, root, "aiuti"), first, last)


def fiscal_code_shape_check(spark: SparkSession, root: str) -> DataFrame:
    """Each beneficiary fiscal code classified as company, person or invalid."""
    return quality.fiscal_code_shape_check(read_table(spark, root, "aiuti"))


def beneficiary_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Fiscal codes recorded under several name spellings."""
    return quality.beneficiary_name_variants(read_table(spark, root, "aiuti"))


def near_duplicate_grants(spark: SparkSession, root: str) -> DataFrame:
    """Same beneficiary, measure, date and project under different concession codes."""
    return quality.near_duplicate_grants(read_table(spark, root, "aiuti"))


def duplicate_concession_codes(spark: SparkSession, root: str) -> DataFrame:
    """Concession codes stored more than once, with row and file counts."""
    return quality.duplicate_concession_codes(read_table(spark, root, "aiuti"))


def distinct_grants(spark: SparkSession, root: str) -> DataFrame:
    """The grant table without exact repeated rows."""
    return quality.distinct_grants(read_table(spark, root, "aiuti"))


def grants_per_source_file(spark: SparkSession, root: str) -> DataFrame:
    """Stored grant rows, concessions and years per source file."""
    return quality.grants_per_source_file(read_table(spark, root, "aiuti"))


def title_word_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences and concessions per lower-cased word of the project titles."""
    aiuti = read_table(spark, root, "aiuti")
    tokens = aiuti.select("COR", F.explode(words(F.col("TITOLO_PROGETTO"))).alias("word"))
    tokens = tokens.withColumn("word", F.lower("word"))
    return tokens.groupBy("word").agg(
        F.count(F.lit(1)).alias("occurrences"), F.count_distinct("COR").alias("grants")
    )


def instrument_code_descriptions(spark: SparkSession, root: str) -> DataFrame:
    """Instrument codes recorded with more than one description."""
    return quality.instrument_code_descriptions(read_table(spark, root, "strumenti"))


def concessions_across_years(spark: SparkSession, root: str) -> DataFrame:
    """Concession codes stored under more than one year."""
    return quality.concessions_across_years(read_table(spark, root, "aiuti"))


def stored_tables_profile(spark: SparkSession, root: str) -> DataFrame:
    """Missing, empty and distinct values, range and most common value's weight of every stored column."""
    profiles = [
        profile.column_profile(df).select(F.lit(name).alias("table_name"), "*")
        for name, df in read_tables(spark, root).views().items()
    ]
    return profiles[0].union(profiles[1]).union(profiles[2])


DEFAULT_SEARCH_TERMS = ["qualità"]


def project_text_search(spark: SparkSession, root: str, terms: list[str] | None = None) -> DataFrame:
    """Grants whose project title and description together hold every search word.

    Case and accents are ignored; words are whole runs of letters or digits.
    """
    wanted = search_terms(terms if terms is not None else DEFAULT_SEARCH_TERMS)
    aiuti = read_table(spark, root, "aiuti")
    text = F.concat_ws(" ", F.col("TITOLO_PROGETTO"), F.col("DESCRIZIONE_PROGETTO"))
    tokens = words(search_form(text))
    cond = F.lit(True)
    for term in wanted:
        cond = cond & F.array_contains(tokens, F.lit(term))
    return aiuti.where(cond).select("COR", "CAR", "ANNO", "TITOLO_PROGETTO")


ORPHAN_COMPONENTS_SQL = """
SELECT c.* FROM componenti c
WHERE NOT EXISTS (SELECT 1 FROM aiuti a
                  WHERE a.CAR = c.CAR_AIUTO AND a.COR = c.COR_AIUTO AND a.ANNO = c.ANNO)
"""

ORPHAN_INSTRUMENTS_SQL = """
SELECT s.* FROM strumenti s
WHERE NOT EXISTS (SELECT 1 FROM componenti c
                  WHERE c.ID_COMPONENTE_AIUTO = s.ID_COMPONENTE_AIUTO AND c.ANNO = s.ANNO)
"""

GRANTS_WITHOUT_COMPONENTS_SQL = """
SELECT a.ANNO, a.CAR, a.COR, a.FILE_SOURCE, a.DATA_CONCESSIONE FROM aiuti a
WHERE NOT EXISTS (SELECT 1 FROM componenti c
                  WHERE c.CAR_AIUTO = a.CAR AND c.COR_AIUTO = a.COR AND c.ANNO = a.ANNO)
"""

AID_ELEMENT_EXCEEDS_NOMINAL_SQL = """
SELECT *, ELEMENTO_DI_AIUTO - IMPORTO_NOMINALE AS excess FROM strumenti
WHERE ELEMENTO_DI_AIUTO > IMPORTO_NOMINALE
"""

ZERO_AMOUNT_INSTRUMENTS_SQL = """
SELECT ANNO, COD_STRUMENTO,
       count(*) FILTER (WHERE IMPORTO_NOMINALE = 0) AS zero_nominal,
       count(*) FILTER (WHERE ELEMENTO_DI_AIUTO = 0) AS zero_element,
       count(*) FILTER (WHERE IMPORTO_NOMINALE = 0 AND ELEMENTO_DI_AIUTO = 0) AS both_zero,
       count(*) AS rows
FROM strumenti GROUP BY 1, 2
HAVING count(*) FILTER (WHERE IMPORTO_NOMINALE = 0 OR ELEMENTO_DI_AIUTO = 0) > 0
"""

UNKNOWN_YEAR_GRANTS_SQL = """
SELECT DATA_CONCESSIONE, min(ANNO) AS ANNO, count(*) AS rows FROM aiuti
WHERE ANNO = 0 OR ANNO < 2000 OR ANNO > 2030 GROUP BY 1
"""

FISCAL_CODE_SHAPE_CHECK_SQL = """
SELECT CODICE_FISCALE_BENEFICIARIO,
       CASE WHEN regexp_full_match(CODICE_FISCALE_BENEFICIARIO, '[0-9]{11}') THEN 'company'
            WHEN regexp_full_match(CODICE_FISCALE_BENEFICIARIO,
                 '[A-Za-z]{6}[0-9]{2}[A-Za-z][0-9]{2}[A-Za-z][0-9]{3}[A-Za-z]') THEN 'person'
            ELSE 'invalid' END AS kind,
       count(*) AS grants
FROM aiuti GROUP BY 1
"""

NEAR_DUPLICATE_GRANTS_SQL = """
SELECT CODICE_FISCALE_BENEFICIARIO, CAR, DATA_CONCESSIONE, CUP,
       count(DISTINCT COR) AS cor_count, list_sort(list(DISTINCT COR)) AS cors
FROM aiuti
WHERE COR IS NOT NULL AND CODICE_FISCALE_BENEFICIARIO IS NOT NULL AND CAR IS NOT NULL
  AND DATA_CONCESSIONE IS NOT NULL AND CUP IS NOT NULL
GROUP BY 1, 2, 3, 4 HAVING count(DISTINCT COR) >= 2
"""

DUPLICATE_CONCESSION_CODES_SQL = """
SELECT COR, count(*) AS rows, count(DISTINCT FILE_SOURCE) AS files,
       count(DISTINCT (CAR, TITOLO_MISURA, DES_TIPO_MISURA, BASE_GIURIDICA_NAZIONALE, CODICE_FISCALE_BENEFICIARIO,
                       DENOMINAZIONE_BENEFICIARIO, TITOLO_PROGETTO, DESCRIZIONE_PROGETTO, CUP, REGIONE_BENEFICIARIO,
                       DES_TIPO_BENEFICIARIO, COR, DATA_CONCESSIONE, ANNO, FILE_SOURCE)) = 1 AS identical
FROM aiuti WHERE COR IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
"""

DISTINCT_GRANTS_SQL = "SELECT DISTINCT * FROM aiuti"

GRANTS_PER_SOURCE_FILE_SQL = """
SELECT FILE_SOURCE, count(*) AS rows, count(DISTINCT COR) AS concessions, count(DISTINCT ANNO) AS years,
       min(ANNO) AS min_year, max(ANNO) AS max_year
FROM aiuti GROUP BY 1
"""

TITLE_WORD_FREQUENCY_SQL = """
SELECT word, count(*) AS occurrences, count(DISTINCT COR) AS grants
FROM (SELECT COR, lower(unnest(regexp_extract_all(TITOLO_PROGETTO, '[\\p{L}\\p{Nd}]+'))) AS word FROM aiuti)
GROUP BY 1
"""

PROJECT_TEXT_SEARCH_SQL = """
SELECT COR, CAR, ANNO, TITOLO_PROGETTO FROM aiuti
WHERE list_contains(regexp_extract_all(lower(strip_accents(concat_ws(' ', TITOLO_PROGETTO, DESCRIZIONE_PROGETTO))),
                                       '[\\p{L}\\p{Nd}]+'), 'qualita')
"""

INSTRUMENT_CODE_DESCRIPTIONS_SQL = """
SELECT COD_STRUMENTO, count(*) AS descriptions, sum(n) AS instruments, list_sort(list(DES_STRUMENTO)) AS description_list
FROM (SELECT COD_STRUMENTO, DES_STRUMENTO, count(*) AS n FROM strumenti
      WHERE COD_STRUMENTO IS NOT NULL AND DES_STRUMENTO IS NOT NULL GROUP BY 1, 2)
GROUP BY 1 HAVING count(*) >= 2
"""

CONCESSIONS_ACROSS_YEARS_SQL = """
SELECT COR, count(DISTINCT ANNO) AS years, count(*) AS rows, list_sort(list(DISTINCT ANNO)) AS year_list,
       list_sort(list(DISTINCT DATA_CONCESSIONE) FILTER (WHERE DATA_CONCESSIONE IS NOT NULL)) AS dates
FROM aiuti WHERE COR IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT ANNO) >= 2
"""
