"""Model and graph jobs over a stored dataset root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grantlake.operators import graph, models
from grantlake.sources.tables import read_tables


def sector_imputation_model(spark: SparkSession, root: str) -> DataFrame:
    """A proposed activity sector for every component stored without one."""
    t = read_tables(spark, root)
    return models.sector_imputation(t.aiuti, t.componenti)


def amount_anomaly_model(spark: SparkSession, root: str) -> DataFrame:
    """Instruments whose amounts are implausible for their measure, type and year."""
    t = read_tables(spark, root)
    return models.amount_anomalies(t.componenti, t.strumenti)


def beneficiary_entity_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Fiscal codes grouped into the components that shared project codes connect."""
    return graph.beneficiary_groups(read_tables(spark, root).aiuti)


BENEFICIARY_ENTITY_RESOLUTION_SQL = """
WITH RECURSIVE
nodes AS (SELECT DISTINCT CODICE_FISCALE_BENEFICIARIO AS n FROM aiuti WHERE CODICE_FISCALE_BENEFICIARIO IS NOT NULL),
e AS (SELECT DISTINCT CODICE_FISCALE_BENEFICIARIO AS n, CUP AS h FROM aiuti
      WHERE CODICE_FISCALE_BENEFICIARIO IS NOT NULL AND CUP IS NOT NULL AND CUP <> ''),
pairs AS (SELECT DISTINCT a.n AS src, b.n AS dst FROM e a JOIN e b ON a.h = b.h),
reach(src, dst) AS (
  SELECT n, n FROM nodes
  UNION
  SELECT r.src, p.dst FROM reach r JOIN pairs p ON r.dst = p.src
),
lab AS (SELECT src AS n, min(dst) AS g FROM reach GROUP BY 1)
SELECT n AS CODICE_FISCALE_BENEFICIARIO, g AS group_code, count(*) OVER (PARTITION BY g) AS group_size FROM lab
"""
