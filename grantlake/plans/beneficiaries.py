"""Jobs about beneficiaries over a stored dataset root, with equivalent SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grantlake.operators import beneficiaries
from grantlake.sources.tables import read_table, read_tables


def beneficiary_register(spark: SparkSession, root: str) -> DataFrame:
    """The clean beneficiary table: one row per fiscal code."""
    t = read_tables(spark, root)
    return beneficiaries.beneficiary_register(t.aiuti, t.componenti, t.strumenti)


def beneficiary_fuzzy_matching(spark: SparkSession, root: str) -> DataFrame:
    """Beneficiaries recorded under different or damaged fiscal codes."""
    return beneficiaries.match_beneficiaries(read_table(spark, root, "aiuti"))


BENEFICIARY_REGISTER_SQL = """
WITH a AS (SELECT *, upper(trim(REGIONE_BENEFICIARIO)) AS region_key FROM aiuti WHERE CODICE_FISCALE_BENEFICIARIO IS NOT NULL),
v AS (SELECT CODICE_FISCALE_BENEFICIARIO AS k, 'name' AS c, DENOMINAZIONE_BENEFICIARIO AS v FROM a
      UNION ALL SELECT CODICE_FISCALE_BENEFICIARIO, 'type', DES_TIPO_BENEFICIARIO FROM a
      UNION ALL SELECT CODICE_FISCALE_BENEFICIARIO, 'region', region_key FROM a),
ranked AS (SELECT k, c, v, row_number() OVER (PARTITION BY k, c ORDER BY count(*) DESC, v) AS r
           FROM v WHERE v <> '' GROUP BY k, c, v),
linked AS (SELECT DISTINCT a.CODICE_FISCALE_BENEFICIARIO AS k, s.*
           FROM a JOIN componenti c ON a.CAR = c.CAR_AIUTO AND a.COR = c.COR_AIUTO AND a.ANNO = c.ANNO
                  JOIN strumenti s ON s.ID_COMPONENTE_AIUTO = c.ID_COMPONENTE_AIUTO AND s.ANNO = c.ANNO),
aid AS (SELECT k, sum(ELEMENTO_DI_AIUTO) AS aid FROM linked GROUP BY k)
SELECT CODICE_FISCALE_BENEFICIARIO,
       (SELECT v FROM ranked WHERE k = CODICE_FISCALE_BENEFICIARIO AND c = 'name' AND r = 1) AS name,
       (SELECT v FROM ranked WHERE k = CODICE_FISCALE_BENEFICIARIO AND c = 'type' AND r = 1) AS type,
       (SELECT v FROM ranked WHERE k = CODICE_FISCALE_BENEFICIARIO AND c = 'region' AND r = 1) AS region,
       count(DISTINCT COR) AS grants, count(DISTINCT CAR) AS measures,
       min(nullif(ANNO, 0)) AS first_year, max(nullif(ANNO, 0)) AS last_year,
       coalesce((SELECT aid FROM aid WHERE k = CODICE_FISCALE_BENEFICIARIO), 0.0) AS aid_total
FROM a GROUP BY CODICE_FISCALE_BENEFICIARIO
"""
