"""Rollup and link jobs over a stored dataset root.

Each job takes ``(spark, root)`` and returns a lazy DataFrame.  The SQL
constants state the same results in plain SQL over views named after the
tables; the test-suite runs them on DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grantlake.operators import linkage, rollup
from grantlake.sources.tables import read_tables


CHILD_TABLES = ("componenti", "strumenti")


def grant_rollup(spark: SparkSession, root: str, count_null_component: bool = False) -> DataFrame:
    """One row per grant with instrument totals, counts and code lists.

    A dataset without component or instrument tables still yields every
    grant, with zero totals and empty code lists.
    """
    t = read_tables(spark, root, optional=CHILD_TABLES)
    return rollup.grant_rollup(t.aiuti, t.componenti, t.strumenti, count_null_component)


def join_grants_components(spark: SparkSession, root: str) -> DataFrame:
    """Every grant with its components; grants with none kept once."""
    t = read_tables(spark, root)
    return linkage.join_grants_components(t.aiuti, t.componenti)


def join_components_instruments(spark: SparkSession, root: str) -> DataFrame:
    """Every component with its instruments; components with none kept once."""
    t = read_tables(spark, root)
    return linkage.join_components_instruments(t.componenti, t.strumenti)


def yearly_aid_element_total(spark: SparkSession, root: str) -> DataFrame:
    """Total aid element of all instruments per year, in year order."""
    return rollup.yearly_aid_element_total(read_tables(spark, root).strumenti)


def rollup_total_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per year, stored instrument nominal against the rollup's nominal."""
    t = read_tables(spark, root)
    return rollup.rollup_total_reconciliation(t.aiuti, t.componenti, t.strumenti)


_ROLLUP_GROUP = """CAR, TITOLO_MISURA, DES_TIPO_MISURA, TITOLO_PROGETTO, DESCRIZIONE_PROGETTO,
       DATA_CONCESSIONE, CUP, DENOMINAZIONE_BENEFICIARIO, CODICE_FISCALE_BENEFICIARIO,
       DES_TIPO_BENEFICIARIO, REGIONE_BENEFICIARIO, FILE_SOURCE, COR, ANNO"""

GRANT_ROLLUP_SQL = f"""
WITH fanout AS (
  SELECT a.*, c.ID_COMPONENTE_AIUTO, c.SETTORE_ATTIVITA,
         s.COD_STRUMENTO, s.IMPORTO_NOMINALE, s.ELEMENTO_DI_AIUTO
  FROM aiuti a
  LEFT JOIN componenti c
    ON a.CAR = c.CAR_AIUTO AND a.COR = c.COR_AIUTO AND a.ANNO = c.ANNO
  LEFT JOIN strumenti s
    ON c.ID_COMPONENTE_AIUTO = s.ID_COMPONENTE_AIUTO AND c.ANNO = s.ANNO
)
SELECT {_ROLLUP_GROUP},
       coalesce(sum(IMPORTO_NOMINALE), 0.0) AS IMPORTO_NOMINALE_TOTALE,
       coalesce(sum(ELEMENTO_DI_AIUTO), 0.0) AS ELEMENTO_DI_AIUTO_TOTALE,
       count(DISTINCT ID_COMPONENTE_AIUTO) AS NUM_COMPONENTI,
       count(COD_STRUMENTO) AS NUM_STRUMENTI,
       coalesce(array_to_string(list_sort(list(DISTINCT COD_STRUMENTO)
                FILTER (WHERE COD_STRUMENTO IS NOT NULL)), '|'), '') AS COD_STRUMENTI,
       coalesce(array_to_string(list_sort(list(DISTINCT SETTORE_ATTIVITA)
                FILTER (WHERE SETTORE_ATTIVITA IS NOT NULL)), '|'), '') AS SETTORI_ATTIVITA
FROM fanout
GROUP BY {_ROLLUP_GROUP}
"""

JOIN_GRANTS_COMPONENTS_SQL = """
SELECT a.*, c.ID_COMPONENTE_AIUTO, c.COD_PROCEDIMENTO, c.DES_PROCEDIMENTO, c.COD_REGOLAMENTO,
       c.DES_REGOLAMENTO, c.COD_OBIETTIVO, c.DES_OBIETTIVO, c.SETTORE_ATTIVITA
FROM aiuti a
LEFT JOIN componenti c
  ON a.CAR = c.CAR_AIUTO AND a.COR = c.COR_AIUTO AND a.ANNO = c.ANNO
"""

JOIN_COMPONENTS_INSTRUMENTS_SQL = """
SELECT c.*, s.COD_STRUMENTO, s.DES_STRUMENTO, s.ELEMENTO_DI_AIUTO, s.IMPORTO_NOMINALE
FROM componenti c
LEFT JOIN strumenti s
  ON c.ID_COMPONENTE_AIUTO = s.ID_COMPONENTE_AIUTO AND c.ANNO = s.ANNO
"""

YEARLY_AID_ELEMENT_TOTAL_SQL = """
SELECT ANNO, sum(ELEMENTO_DI_AIUTO) AS tot FROM strumenti GROUP BY ANNO ORDER BY ANNO
"""

ROLLUP_TOTAL_RECONCILIATION_SQL = f"""
WITH rolled AS ({GRANT_ROLLUP_SQL}),
stored AS (SELECT ANNO, sum(IMPORTO_NOMINALE) AS t FROM strumenti GROUP BY ANNO),
per_year AS (SELECT ANNO, sum(IMPORTO_NOMINALE_TOTALE) AS t FROM rolled GROUP BY ANNO)
SELECT coalesce(s.ANNO, r.ANNO) AS ANNO,
       coalesce(s.t, 0.0) AS instruments_total,
       coalesce(r.t, 0.0) AS rollup_total,
       coalesce(r.t, 0.0) - coalesce(s.t, 0.0) AS difference
FROM stored s FULL OUTER JOIN per_year r ON s.ANNO = r.ANNO
"""
