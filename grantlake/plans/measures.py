"""Jobs that hold aid measures against their budgets, ceilings and dates, with equivalent SQL.

The dataset root also holds the code tables ``aid_measures`` and ``regulation_ceilings``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grantlake.operators import measures
from grantlake.sources.tables import read_table, read_tables


def measure_budget_utilisation(spark: SparkSession, root: str) -> DataFrame:
    """Share of each measure's budget granted per year and so far."""
    t = read_tables(spark, root)
    return measures.budget_utilisation(t.aiuti, t.componenti, t.strumenti, read_table(spark, root, "aid_measures"))


def budget_exhaustion_forecast(spark: SparkSession, root: str, last_year: int | None = None) -> DataFrame:
    """When each measure's budget will run out at the pace of past grants, with a range."""
    t = read_tables(spark, root)
    budgets = read_table(spark, root, "aid_measures")
    return measures.budget_exhaustion_forecast(t.aiuti, t.componenti, t.strumenti, budgets, last_year)


def grants_outside_measure_validity(spark: SparkSession, root: str) -> DataFrame:
    """Concessions granted before their measure came into force or after it expired."""
    return measures.grants_outside_validity(read_table(spark, root, "aiuti"), read_table(spark, root, "aid_measures"))


def de_minimis_ceiling_by_regulation(spark: SparkSession, root: str) -> DataFrame:
    """Beneficiaries whose aid under one regulation exceeds that regulation's ceiling."""
    t = read_tables(spark, root)
    ceilings = read_table(spark, root, "regulation_ceilings")
    return measures.ceilings_by_regulation(t.aiuti, t.componenti, t.strumenti, ceilings)


def measure_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Which measures fund the same beneficiaries, and with how much aid."""
    t = read_tables(spark, root)
    return measures.measure_overlap(t.aiuti, t.componenti, t.strumenti)


MEASURE_BUDGET_UTILISATION_SQL = """
WITH m AS (SELECT DISTINCT a.CAR, a.ANNO, b.DOTAZIONE AS budget
           FROM aiuti a JOIN aid_measures b ON a.CAR = b.CAR WHERE b.DOTAZIONE > 0 AND a.ANNO > 0),
linked AS (SELECT DISTINCT a.CAR, s.*
           FROM aiuti a JOIN componenti c ON a.CAR = c.CAR_AIUTO AND a.COR = c.COR_AIUTO AND a.ANNO = c.ANNO
                        JOIN strumenti s ON s.ID_COMPONENTE_AIUTO = c.ID_COMPONENTE_AIUTO AND s.ANNO = c.ANNO)
SELECT CAR, ANNO, budget,
       coalesce((SELECT sum(ELEMENTO_DI_AIUTO) FROM linked l WHERE l.CAR = m.CAR AND l.ANNO = m.ANNO), 0.0) AS aid_total,
       coalesce((SELECT sum(ELEMENTO_DI_AIUTO) FROM linked l WHERE l.CAR = m.CAR AND l.ANNO = m.ANNO), 0.0) / budget AS share,
       coalesce((SELECT sum(ELEMENTO_DI_AIUTO) FROM linked l WHERE l.CAR = m.CAR AND l.ANNO BETWEEN 1 AND m.ANNO), 0.0)
           / budget AS cumulative_share
FROM m
"""

GRANTS_OUTSIDE_MEASURE_VALIDITY_SQL = """
WITH g AS (SELECT DISTINCT COR, CAR, try_cast(left(DATA_CONCESSIONE, 10) AS DATE) AS grant_date FROM aiuti
           WHERE regexp_full_match(left(DATA_CONCESSIONE, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND COR IS NOT NULL)
SELECT COR, g.CAR, grant_date, DATA_INIZIO, DATA_FINE,
       CASE WHEN grant_date < DATA_INIZIO THEN DATA_INIZIO - grant_date ELSE grant_date - DATA_FINE END AS days_outside
FROM g JOIN aid_measures m ON g.CAR = m.CAR
WHERE grant_date < DATA_INIZIO OR grant_date > DATA_FINE
"""

DE_MINIMIS_CEILING_BY_REGULATION_SQL = """
WITH l AS (SELECT DISTINCT a.CODICE_FISCALE_BENEFICIARIO, c.COD_REGOLAMENTO, c.ID_COMPONENTE_AIUTO, c.ANNO
           FROM aiuti a JOIN componenti c ON a.CAR = c.CAR_AIUTO AND a.COR = c.COR_AIUTO AND a.ANNO = c.ANNO
           WHERE a.CODICE_FISCALE_BENEFICIARIO IS NOT NULL),
ends AS (SELECT DISTINCT CODICE_FISCALE_BENEFICIARIO, COD_REGOLAMENTO, ANNO FROM l WHERE ANNO > 0),
paid AS (SELECT DISTINCT l.CODICE_FISCALE_BENEFICIARIO, l.COD_REGOLAMENTO, s.*
         FROM l JOIN strumenti s ON s.ID_COMPONENTE_AIUTO = l.ID_COMPONENTE_AIUTO AND s.ANNO = l.ANNO)
SELECT e.CODICE_FISCALE_BENEFICIARIO, e.COD_REGOLAMENTO, e.ANNO, sum(p.ELEMENTO_DI_AIUTO) AS window_aid, r.MASSIMALE
FROM ends e JOIN regulation_ceilings r ON e.COD_REGOLAMENTO = r.COD_REGOLAMENTO
     JOIN paid p ON p.CODICE_FISCALE_BENEFICIARIO = e.CODICE_FISCALE_BENEFICIARIO
                AND p.COD_REGOLAMENTO = e.COD_REGOLAMENTO AND p.ANNO BETWEEN e.ANNO - r.FINESTRA_ANNI + 1 AND e.ANNO
GROUP BY ALL HAVING sum(p.ELEMENTO_DI_AIUTO) > r.MASSIMALE
"""

MEASURE_OVERLAP_SQL = """
WITH f AS (SELECT DISTINCT CODICE_FISCALE_BENEFICIARIO AS k, CAR FROM aiuti
           WHERE CAR IS NOT NULL AND CODICE_FISCALE_BENEFICIARIO IS NOT NULL),
linked AS (SELECT DISTINCT a.CODICE_FISCALE_BENEFICIARIO AS k, a.CAR, s.*
           FROM aiuti a JOIN componenti c ON a.CAR = c.CAR_AIUTO AND a.COR = c.COR_AIUTO AND a.ANNO = c.ANNO
                        JOIN strumenti s ON s.ID_COMPONENTE_AIUTO = c.ID_COMPONENTE_AIUTO AND s.ANNO = c.ANNO),
paid AS (SELECT f.k, f.CAR, coalesce(sum(ELEMENTO_DI_AIUTO), 0.0) AS aid
         FROM f LEFT JOIN linked l ON l.k = f.k AND l.CAR = f.CAR GROUP BY 1, 2),
n AS (SELECT CAR, count(*) AS n FROM f GROUP BY 1)
SELECT a.CAR AS car_a, b.CAR AS car_b, count(*) AS beneficiaries, sum(a.aid) AS aid_a, sum(b.aid) AS aid_b,
       count(*) / least(any_value(x.n), any_value(y.n)) AS overlap
FROM paid a JOIN paid b ON a.k = b.k AND a.CAR < b.CAR JOIN n x ON x.CAR = a.CAR JOIN n y ON y.CAR = b.CAR
GROUP BY 1, 2
"""
