"""Analytic report jobs over a stored dataset root.

Each job takes ``(spark, root)`` and returns a lazy DataFrame.  The SQL
constants give the same answers in plain SQL over views named after the
tables (run on DuckDB by the tests).  In the SQL, ``inst`` is the aid and
nominal per component key over distinct instrument rows and ``links`` the
component-to-grant edges; a group's aid joins its grant keys to both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grantlake.operators import analytics
from grantlake.sources.tables import read_tables


def _tables(spark: SparkSession, root: str):
    t = read_tables(spark, root)
    return t.aiuti, t.componenti, t.strumenti


def aid_by_region_year(spark: SparkSession, root: str) -> DataFrame:
    """Aid and nominal per beneficiary region and year."""
    return analytics.aid_by_region_year(*_tables(spark, root))


def aid_by_measure(spark: SparkSession, root: str) -> DataFrame:
    """Grants, beneficiaries, totals and active years per aid measure."""
    return analytics.aid_by_measure(*_tables(spark, root))


def top_beneficiaries_by_aid(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The K beneficiaries receiving the most aid in each year."""
    return analytics.top_beneficiaries_by_aid(*_tables(spark, root), k=k)


def beneficiary_cumulative_aid(spark: SparkSession, root: str) -> DataFrame:
    """Running aid total per beneficiary, concession by concession in date order."""
    return analytics.beneficiary_cumulative_aid(*_tables(spark, root))


def three_year_aid_ceiling_check(spark: SparkSession, root: str, ceiling: float = 200000.0) -> DataFrame:
    """Beneficiaries whose aid over three consecutive years exceeds a ceiling."""
    return analytics.three_year_aid_ceiling_check(*_tables(spark, root), ceiling=ceiling)


def instrument_type_mix(spark: SparkSession, root: str) -> DataFrame:
    """Counts, amounts and aid share per instrument type and year."""
    return analytics.instrument_type_mix(read_tables(spark, root).strumenti)


def sector_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Components and aid per activity sector code."""
    t = read_tables(spark, root)
    return analytics.sector_distribution(t.componenti, t.strumenti)


def regulation_objective_cube(spark: SparkSession, root: str) -> DataFrame:
    """Aid for every combination of year, regulation and objective, with all subtotals."""
    t = read_tables(spark, root)
    return analytics.regulation_objective_cube(t.componenti, t.strumenti)


def region_year_subtotals(spark: SparkSession, root: str) -> DataFrame:
    """Aid per region and year, per region, and in total."""
    return analytics.region_year_subtotals(*_tables(spark, root))


def monthly_concession_trend(spark: SparkSession, root: str) -> DataFrame:
    """Monthly concessions and aid, with the change from the previous month."""
    return analytics.monthly_concession_trend(*_tables(spark, root))


def beneficiary_type_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of each year's aid per beneficiary type."""
    return analytics.beneficiary_type_share(*_tables(spark, root))


def median_grant_size_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Exact median aid per concession in each region."""
    return analytics.median_grant_size_by_region(*_tables(spark, root))


def approx_median_grant_size(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median aid per concession in each region (rank error under 1%)."""
    return analytics.approx_median_grant_size(*_tables(spark, root))


def grant_amount_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Concessions per nominal-amount band and year."""
    return analytics.grant_amount_histogram(*_tables(spark, root))


def beneficiary_rank_in_region(spark: SparkSession, root: str) -> DataFrame:
    """Dense rank of beneficiaries by aid inside their region."""
    return analytics.beneficiary_rank_in_region(*_tables(spark, root))


def latest_grant_per_beneficiary(spark: SparkSession, root: str) -> DataFrame:
    """Each beneficiary's most recent concession and its aid."""
    return analytics.latest_grant_per_beneficiary(*_tables(spark, root))


def measure_year_growth(spark: SparkSession, root: str) -> DataFrame:
    """Year-over-year change in aid per measure."""
    return analytics.measure_year_growth(*_tables(spark, root))


def large_grant_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Concessions above the 99th percentile of aid of their measure."""
    return analytics.large_grant_outliers(*_tables(spark, root))


def cup_project_totals(spark: SparkSession, root: str) -> DataFrame:
    """Aid per public project code across the grants sharing it."""
    return analytics.cup_project_totals(*_tables(spark, root))


def measure_beneficiary_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Herfindahl index and top share of each measure's aid over beneficiaries."""
    return analytics.measure_beneficiary_concentration(*_tables(spark, root))


def approx_distinct_beneficiaries(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct beneficiaries per measure and year."""
    return analytics.approx_distinct_beneficiaries(read_tables(spark, root).aiuti)


def approx_top_sectors(spark: SparkSession, root: str) -> DataFrame:
    """Sector codes carrying at least 1% of all components."""
    return analytics.approx_top_sectors(read_tables(spark, root).componenti)


# ---------------------------------------------------------------------------
# Equivalent SQL
# ---------------------------------------------------------------------------

# Shared CTEs: amounts per component key over distinct instrument rows, and
# component -> grant edges.
LINK_CTES = """
inst AS (
  SELECT ID_COMPONENTE_AIUTO AS id, ANNO AS y, sum(ELEMENTO_DI_AIUTO) AS aid, sum(IMPORTO_NOMINALE) AS nominal
  FROM (SELECT DISTINCT * FROM strumenti) s
  WHERE ID_COMPONENTE_AIUTO IS NOT NULL
  GROUP BY 1, 2
),
links AS (
  SELECT DISTINCT ID_COMPONENTE_AIUTO AS id, ANNO AS y, CAR_AIUTO AS car, COR_AIUTO AS cor
  FROM componenti
  WHERE ID_COMPONENTE_AIUTO IS NOT NULL AND CAR_AIUTO IS NOT NULL AND COR_AIUTO IS NOT NULL
)"""


def _group_aid_cte(name: str, rows: str, keys: list[str]) -> str:
    """CTE ``name`` with the aid and nominal of each group of grant rows in ``rows``."""
    k = ", ".join(keys)
    kg = ", ".join(f"g.{c}" for c in keys)
    return f"""
{name} AS (
  SELECT {k}, sum(i.aid) AS aid, sum(i.nominal) AS nominal
  FROM (SELECT DISTINCT {kg}, l.id, l.y
        FROM {rows} g JOIN links l ON g.CAR = l.car AND g.COR = l.cor AND g.ANNO = l.y) r
  JOIN inst i ON r.id = i.id AND r.y = i.y
  GROUP BY {k}
)"""


def _null_safe(left: str, right: str, keys: list[str]) -> str:
    return " AND ".join(f"{left}.{c} IS NOT DISTINCT FROM {right}.{c}" for c in keys)


AID_BY_REGION_YEAR_SQL = f"""
WITH {LINK_CTES},
g AS (SELECT *, upper(trim(REGIONE_BENEFICIARIO)) AS region FROM aiuti),
{_group_aid_cte("ga", "g", ["ANNO", "region"])},
m AS (SELECT ANNO, region, count(DISTINCT COR) AS grants FROM g GROUP BY 1, 2)
SELECT m.ANNO, m.region, m.grants, coalesce(ga.aid, 0.0) AS aid_total, coalesce(ga.nominal, 0.0) AS nominal_total
FROM m LEFT JOIN ga ON {_null_safe("m", "ga", ["ANNO", "region"])}
"""

AID_BY_MEASURE_SQL = f"""
WITH {LINK_CTES},
g AS (SELECT * FROM aiuti WHERE CAR IS NOT NULL),
{_group_aid_cte("ga", "g", ["CAR"])},
m AS (SELECT CAR, count(DISTINCT COR) AS grants, count(DISTINCT CODICE_FISCALE_BENEFICIARIO) AS beneficiaries,
             min(CASE WHEN ANNO <> 0 THEN ANNO END) AS first_year, max(CASE WHEN ANNO <> 0 THEN ANNO END) AS last_year
      FROM g GROUP BY 1)
SELECT m.CAR, m.grants, m.beneficiaries, coalesce(ga.aid, 0.0) AS aid_total, coalesce(ga.nominal, 0.0) AS nominal_total,
       m.first_year, m.last_year
FROM m LEFT JOIN ga ON m.CAR = ga.CAR
"""

_BENEFICIARY_YEAR = f"""
WITH {LINK_CTES},
g AS (SELECT * FROM aiuti WHERE CODICE_FISCALE_BENEFICIARIO IS NOT NULL),
{_group_aid_cte("ga", "g", ["ANNO", "CODICE_FISCALE_BENEFICIARIO"])},
per AS (SELECT DISTINCT g.ANNO, g.CODICE_FISCALE_BENEFICIARIO, coalesce(ga.aid, 0.0) AS aid
        FROM g LEFT JOIN ga ON g.ANNO = ga.ANNO AND g.CODICE_FISCALE_BENEFICIARIO = ga.CODICE_FISCALE_BENEFICIARIO)"""

TOP_BENEFICIARIES_BY_AID_SQL = f"""{_BENEFICIARY_YEAR}
SELECT ANNO, CAST(rn AS INTEGER) AS rank, CODICE_FISCALE_BENEFICIARIO, aid AS aid_total
FROM (SELECT *, row_number() OVER (PARTITION BY ANNO ORDER BY aid DESC, CODICE_FISCALE_BENEFICIARIO) AS rn FROM per)
WHERE rn <= 10
"""

THREE_YEAR_AID_CEILING_CHECK_SQL = f"""{_BENEFICIARY_YEAR}
SELECT p.CODICE_FISCALE_BENEFICIARIO, p.ANNO, sum(q.aid) AS window_aid
FROM per p JOIN per q ON p.CODICE_FISCALE_BENEFICIARIO = q.CODICE_FISCALE_BENEFICIARIO
                      AND q.ANNO BETWEEN p.ANNO - 2 AND p.ANNO
WHERE p.ANNO > 0
GROUP BY 1, 2
HAVING sum(q.aid) > 200000.0
"""

_VALID_DATE = (
    "CASE WHEN regexp_matches(substr(DATA_CONCESSIONE, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') "
    "THEN try_cast(substr(DATA_CONCESSIONE, 1, 10) AS DATE) END"
)

_DATED = f"""
g AS (SELECT *, {_VALID_DATE} AS d FROM aiuti
      WHERE CODICE_FISCALE_BENEFICIARIO IS NOT NULL AND COR IS NOT NULL AND {_VALID_DATE} IS NOT NULL)"""

BENEFICIARY_CUMULATIVE_AID_SQL = f"""
WITH {LINK_CTES}, {_DATED},
{_group_aid_cte("ga", "g", ["CODICE_FISCALE_BENEFICIARIO", "COR"])},
per AS (SELECT g.CODICE_FISCALE_BENEFICIARIO, g.COR, min(g.d) AS concession_date
        FROM g GROUP BY 1, 2)
SELECT per.CODICE_FISCALE_BENEFICIARIO, per.COR, per.concession_date, coalesce(ga.aid, 0.0) AS aid,
       sum(coalesce(ga.aid, 0.0)) OVER (PARTITION BY per.CODICE_FISCALE_BENEFICIARIO
                                        ORDER BY per.concession_date, per.COR
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_aid
FROM per LEFT JOIN ga ON per.CODICE_FISCALE_BENEFICIARIO = ga.CODICE_FISCALE_BENEFICIARIO AND per.COR = ga.COR
"""

LATEST_GRANT_PER_BENEFICIARY_SQL = f"""
WITH {LINK_CTES}, {_DATED},
{_group_aid_cte("ga", "g", ["CODICE_FISCALE_BENEFICIARIO", "COR"])},
best AS (SELECT CODICE_FISCALE_BENEFICIARIO, d, COR, min(CAR) AS CAR,
                row_number() OVER (PARTITION BY CODICE_FISCALE_BENEFICIARIO ORDER BY d DESC, COR DESC) AS rn
         FROM g GROUP BY 1, 2, 3)
SELECT b.CODICE_FISCALE_BENEFICIARIO, b.d AS concession_date, b.COR, b.CAR, coalesce(ga.aid, 0.0) AS aid
FROM best b LEFT JOIN ga ON b.CODICE_FISCALE_BENEFICIARIO = ga.CODICE_FISCALE_BENEFICIARIO AND b.COR = ga.COR
WHERE b.rn = 1
"""

INSTRUMENT_TYPE_MIX_SQL = """
WITH per AS (SELECT ANNO, COD_STRUMENTO, count(*) AS instruments, sum(IMPORTO_NOMINALE) AS nominal_total,
                    sum(ELEMENTO_DI_AIUTO) AS aid_total
             FROM strumenti GROUP BY 1, 2)
SELECT *, CASE WHEN sum(aid_total) OVER (PARTITION BY ANNO) <> 0
               THEN aid_total / sum(aid_total) OVER (PARTITION BY ANNO) END AS aid_share
FROM per
"""

_COMPONENT_INST = """
inst AS (
  SELECT ID_COMPONENTE_AIUTO AS id, ANNO AS y, sum(ELEMENTO_DI_AIUTO) AS aid
  FROM (SELECT DISTINCT * FROM strumenti) s WHERE ID_COMPONENTE_AIUTO IS NOT NULL GROUP BY 1, 2
)"""

SECTOR_DISTRIBUTION_SQL = f"""
WITH {_COMPONENT_INST},
c AS (SELECT DISTINCT *, CASE WHEN upper(trim(SETTORE_ATTIVITA)) = '' THEN NULL
                              ELSE upper(trim(SETTORE_ATTIVITA)) END AS sector FROM componenti),
cnt AS (SELECT sector, count(*) AS components FROM c GROUP BY 1),
aid AS (SELECT r.sector, sum(i.aid) AS aid_total
        FROM (SELECT DISTINCT sector, ID_COMPONENTE_AIUTO AS id, ANNO AS y FROM c WHERE ID_COMPONENTE_AIUTO IS NOT NULL) r
        JOIN inst i ON r.id = i.id AND r.y = i.y GROUP BY 1)
SELECT cnt.sector, cnt.components, coalesce(aid.aid_total, 0.0) AS aid_total
FROM cnt LEFT JOIN aid ON cnt.sector IS NOT DISTINCT FROM aid.sector
"""

REGULATION_OBJECTIVE_CUBE_SQL = f"""
WITH {_COMPONENT_INST},
c AS (SELECT DISTINCT * FROM componenti),
cnt AS (SELECT ANNO, COD_REGOLAMENTO, COD_OBIETTIVO, CAST(grouping(ANNO, COD_REGOLAMENTO, COD_OBIETTIVO) AS INTEGER) AS level,
               count(*) AS components
        FROM c GROUP BY CUBE (ANNO, COD_REGOLAMENTO, COD_OBIETTIVO)),
lv AS (SELECT unnest(range(8)) AS level),
cells AS (SELECT DISTINCT lv.level,
                 CASE WHEN lv.level & 4 = 0 THEN c.ANNO END AS ANNO,
                 CASE WHEN lv.level & 2 = 0 THEN c.COD_REGOLAMENTO END AS COD_REGOLAMENTO,
                 CASE WHEN lv.level & 1 = 0 THEN c.COD_OBIETTIVO END AS COD_OBIETTIVO,
                 c.ID_COMPONENTE_AIUTO AS id, c.ANNO AS y
          FROM c CROSS JOIN lv WHERE c.ID_COMPONENTE_AIUTO IS NOT NULL),
aid AS (SELECT cells.level, cells.ANNO, cells.COD_REGOLAMENTO, cells.COD_OBIETTIVO, sum(i.aid) AS aid_total
        FROM cells JOIN inst i ON cells.id = i.id AND cells.y = i.y GROUP BY 1, 2, 3, 4)
SELECT cnt.ANNO, cnt.COD_REGOLAMENTO, cnt.COD_OBIETTIVO, cnt.level, cnt.components,
       coalesce(aid.aid_total, 0.0) AS aid_total
FROM cnt LEFT JOIN aid ON cnt.level = aid.level AND {_null_safe("cnt", "aid", ["ANNO", "COD_REGOLAMENTO", "COD_OBIETTIVO"])}
"""

REGION_YEAR_SUBTOTALS_SQL = f"""
WITH {LINK_CTES},
base AS (SELECT *, upper(trim(REGIONE_BENEFICIARIO)) AS r FROM aiuti),
g AS (SELECT CAR, COR, ANNO, 0 AS level, r AS region, ANNO AS year FROM base
      UNION ALL SELECT CAR, COR, ANNO, 1, r, NULL FROM base
      UNION ALL SELECT CAR, COR, ANNO, 3, NULL, NULL FROM base),
{_group_aid_cte("ga", "g", ["level", "region", "year"])},
m AS (SELECT level, region, year, count(DISTINCT COR) AS grants FROM g GROUP BY 1, 2, 3)
SELECT m.region, CAST(m.year AS INTEGER) AS ANNO, CAST(m.level AS INTEGER) AS level, m.grants,
       coalesce(ga.aid, 0.0) AS aid_total
FROM m LEFT JOIN ga ON {_null_safe("m", "ga", ["level", "region", "year"])}
"""

MONTHLY_CONCESSION_TREND_SQL = f"""
WITH {LINK_CTES},
g AS (SELECT *, date_trunc('month', {_VALID_DATE})::DATE AS month FROM aiuti WHERE {_VALID_DATE} IS NOT NULL),
{_group_aid_cte("ga", "g", ["month"])},
m AS (SELECT month, count(DISTINCT COR) AS grants FROM g GROUP BY 1),
cur AS (SELECT m.month, m.grants, coalesce(ga.aid, 0.0) AS aid FROM m LEFT JOIN ga ON m.month = ga.month)
SELECT c.month, c.grants, c.aid AS aid_total, coalesce(p.aid, 0.0) AS prev_aid_total,
       c.aid - coalesce(p.aid, 0.0) AS change
FROM cur c LEFT JOIN cur p ON p.month = (c.month - INTERVAL 1 MONTH)::DATE
"""

BENEFICIARY_TYPE_SHARE_SQL = f"""
WITH {LINK_CTES},
{_group_aid_cte("ga", "aiuti", ["ANNO", "DES_TIPO_BENEFICIARIO"])},
{_group_aid_cte("ya", "aiuti", ["ANNO"])},
m AS (SELECT DISTINCT ANNO, DES_TIPO_BENEFICIARIO FROM aiuti),
per AS (SELECT m.ANNO, m.DES_TIPO_BENEFICIARIO, coalesce(ga.aid, 0.0) AS aid_total
        FROM m LEFT JOIN ga ON m.ANNO = ga.ANNO AND m.DES_TIPO_BENEFICIARIO IS NOT DISTINCT FROM ga.DES_TIPO_BENEFICIARIO)
SELECT per.ANNO, per.DES_TIPO_BENEFICIARIO, per.aid_total,
       CASE WHEN coalesce(ya.aid, 0.0) <> 0 THEN per.aid_total / ya.aid END AS share
FROM per LEFT JOIN ya ON per.ANNO = ya.ANNO
"""

_REGION_CONCESSIONS = f"""
WITH {LINK_CTES},
g AS (SELECT *, upper(trim(REGIONE_BENEFICIARIO)) AS region FROM aiuti WHERE COR IS NOT NULL),
{_group_aid_cte("ga", "g", ["region", "COR"])},
conc AS (SELECT DISTINCT g.region, g.COR, coalesce(ga.aid, 0.0) AS aid
         FROM g LEFT JOIN ga ON g.region IS NOT DISTINCT FROM ga.region AND g.COR = ga.COR)"""

MEDIAN_GRANT_SIZE_BY_REGION_SQL = f"""{_REGION_CONCESSIONS}
SELECT region, count(*) AS concessions, median(aid) AS median_aid FROM conc GROUP BY 1
"""

GRANT_AMOUNT_HISTOGRAM_SQL = f"""
WITH {LINK_CTES},
g AS (SELECT * FROM aiuti WHERE COR IS NOT NULL),
{_group_aid_cte("ga", "g", ["ANNO", "COR"])},
conc AS (SELECT DISTINCT g.ANNO, g.COR, coalesce(ga.nominal, 0.0) AS amount
         FROM g LEFT JOIN ga ON g.ANNO = ga.ANNO AND g.COR = ga.COR)
SELECT ANNO,
       CASE WHEN amount < 0 THEN 'negative' WHEN amount = 0 THEN 'zero' WHEN amount <= 1000 THEN '0-1k'
            WHEN amount <= 10000 THEN '1k-10k' WHEN amount <= 100000 THEN '10k-100k'
            WHEN amount <= 1000000 THEN '100k-1M' ELSE 'over 1M' END AS band,
       count(*) AS concessions, sum(amount) AS nominal_total
FROM conc GROUP BY 1, 2
"""

BENEFICIARY_RANK_IN_REGION_SQL = f"""
WITH {LINK_CTES},
g AS (SELECT *, upper(trim(REGIONE_BENEFICIARIO)) AS region FROM aiuti
      WHERE upper(trim(REGIONE_BENEFICIARIO)) IS NOT NULL AND CODICE_FISCALE_BENEFICIARIO IS NOT NULL),
{_group_aid_cte("ga", "g", ["region", "CODICE_FISCALE_BENEFICIARIO"])},
per AS (SELECT DISTINCT g.region, g.CODICE_FISCALE_BENEFICIARIO, coalesce(ga.aid, 0.0) AS aid_total
        FROM g LEFT JOIN ga ON g.region = ga.region AND g.CODICE_FISCALE_BENEFICIARIO = ga.CODICE_FISCALE_BENEFICIARIO)
SELECT region, CODICE_FISCALE_BENEFICIARIO, aid_total,
       CAST(dense_rank() OVER (PARTITION BY region ORDER BY aid_total DESC) AS INTEGER) AS rank
FROM per
"""

MEASURE_YEAR_GROWTH_SQL = f"""
WITH {LINK_CTES},
g AS (SELECT * FROM aiuti WHERE CAR IS NOT NULL),
{_group_aid_cte("ga", "g", ["CAR", "ANNO"])},
per AS (SELECT DISTINCT g.CAR, g.ANNO, coalesce(ga.aid, 0.0) AS aid
        FROM g LEFT JOIN ga ON g.CAR = ga.CAR AND g.ANNO = ga.ANNO)
SELECT p.CAR, p.ANNO, p.aid AS aid_total, coalesce(q.aid, 0.0) AS prev_aid_total, p.aid - coalesce(q.aid, 0.0) AS change
FROM per p LEFT JOIN per q ON p.CAR = q.CAR AND q.ANNO = p.ANNO - 1
WHERE p.ANNO > 0
"""

LARGE_GRANT_OUTLIERS_SQL = f"""
WITH {LINK_CTES},
g AS (SELECT * FROM aiuti WHERE CAR IS NOT NULL AND COR IS NOT NULL),
{_group_aid_cte("ga", "g", ["CAR", "COR"])},
conc AS (SELECT DISTINCT g.CAR, g.COR, coalesce(ga.aid, 0.0) AS aid
         FROM g LEFT JOIN ga ON g.CAR = ga.CAR AND g.COR = ga.COR),
ranked AS (SELECT *, row_number() OVER (PARTITION BY CAR ORDER BY aid, COR) AS pos,
                  count(*) OVER (PARTITION BY CAR) AS n FROM conc),
p AS (SELECT CAR, aid AS p99 FROM ranked WHERE n >= 100 AND pos = (n * 99 + 99) // 100)
SELECT conc.CAR, conc.COR, conc.aid, p.p99 FROM conc JOIN p ON conc.CAR = p.CAR WHERE conc.aid > p.p99
"""

CUP_PROJECT_TOTALS_SQL = f"""
WITH {LINK_CTES},
g AS (SELECT * FROM aiuti WHERE CUP IS NOT NULL AND CUP <> ''),
{_group_aid_cte("ga", "g", ["CUP"])},
m AS (SELECT CUP, count(DISTINCT COR) AS grants, count(DISTINCT CODICE_FISCALE_BENEFICIARIO) AS beneficiaries
      FROM g GROUP BY 1)
SELECT m.CUP, m.grants, m.beneficiaries, coalesce(ga.aid, 0.0) AS aid_total FROM m LEFT JOIN ga ON m.CUP = ga.CUP
"""

MEASURE_BENEFICIARY_CONCENTRATION_SQL = f"""
WITH {LINK_CTES},
g AS (SELECT * FROM aiuti WHERE CAR IS NOT NULL AND CODICE_FISCALE_BENEFICIARIO IS NOT NULL),
{_group_aid_cte("ga", "g", ["CAR", "CODICE_FISCALE_BENEFICIARIO"])},
per AS (SELECT DISTINCT g.CAR, g.CODICE_FISCALE_BENEFICIARIO, coalesce(ga.aid, 0.0) AS aid
        FROM g LEFT JOIN ga ON g.CAR = ga.CAR AND g.CODICE_FISCALE_BENEFICIARIO = ga.CODICE_FISCALE_BENEFICIARIO),
t AS (SELECT CAR, count(*) AS beneficiaries, sum(aid) AS total, sum(aid * aid) AS sq, max(aid) AS top FROM per GROUP BY 1)
SELECT CAR, beneficiaries, sq / (total * total) AS hhi, top / total AS top_share FROM t WHERE total > 0
"""
