"""Jobs for staff planning: retention, causes of change and labour regions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from healthreg.operators import movement, regions
from healthreg.plans.backfill import PERIOD_BACKFILL_SQL
from healthreg.plans.curation import IN_STATE_RULE_SQL
from healthreg.plans.history import IDX_SQL, PERIOD_SQL, PROFESSIONAL_TENURE_SQL
from healthreg.sources.tables import read_table


def retention_curves(spark: SparkSession, root: str) -> DataFrame:
    """How long professionals of each occupation stay at a facility."""
    return movement.retention(read_table(spark, root, "work_assignments"))


def workforce_change_causes(spark: SparkSession, root: str, state: int = 35) -> DataFrame:
    """Why each professional joined or left the state's curated workforce."""
    tables = ("work_assignments", "facility_registry", "municipality_registry", "occupation_codes", "professional_registry")
    return movement.change_causes(*(read_table(spark, root, table) for table in tables), state)


def labour_market_regions(spark: SparkSession, root: str) -> DataFrame:
    """Municipalities grouped by the professionals whom they share."""
    return regions.labour_regions(read_table(spark, root, "work_assignments"))


RETENTION_CURVES_SQL = f"""
WITH span AS (SELECT min(PERIODO) AS a, max(PERIODO) AS b FROM work_assignments),
spells AS (
  SELECT row_number() OVER () AS id, t.*, LAST_PERIOD < b AS over
  FROM ({PROFESSIONAL_TENURE_SQL}) t, span WHERE FIRST_PERIOD > a
),
codes AS (
  SELECT s.id, w.CO_CBO, count(DISTINCT w.PERIODO) AS n
  FROM spells s JOIN work_assignments w ON w.CO_PROFISSIONAL_SUS = s.CO_PROFISSIONAL_SUS AND w.CO_UNIDADE = s.CO_UNIDADE
   AND w.PERIODO BETWEEN s.FIRST_PERIOD AND s.LAST_PERIOD
  WHERE w.CO_CBO IS NOT NULL GROUP BY 1, 2
),
main AS (SELECT id, CO_CBO FROM codes QUALIFY row_number() OVER (PARTITION BY id ORDER BY n DESC, CO_CBO) = 1),
s AS (SELECT m.CO_CBO, s.MONTHS, s.over FROM spells s LEFT JOIN main m ON m.id = s.id),
steps AS (SELECT CO_CBO, CAST(unnest(range(1, max(MONTHS) + 1)) AS INTEGER) AS T FROM s GROUP BY CO_CBO),
counts AS (
  SELECT g.CO_CBO, g.T, count(*) FILTER (WHERE s.MONTHS >= g.T) AS AT_RISK, count(*) FILTER (WHERE s.MONTHS = g.T AND s.over) AS ENDED
  FROM steps g JOIN s ON s.CO_CBO IS NOT DISTINCT FROM g.CO_CBO GROUP BY 1, 2
)
SELECT *, product(1 - ENDED / AT_RISK) OVER (PARTITION BY CO_CBO ORDER BY T) AS STAYING FROM counts
"""

WORKFORCE_CHANGE_CAUSES_SQL = f"""
WITH w AS (SELECT DISTINCT CO_PROFISSIONAL_SUS AS p, {IDX_SQL.format(p='PERIODO')} AS i FROM ({PERIOD_BACKFILL_SQL})),
months AS (SELECT DISTINCT {IDX_SQL.format(p='PERIODO')} AS i FROM work_assignments),
changes AS (
  SELECT coalesce(c.p, b.p) AS p, coalesce(c.i, b.i + 1) AS i, b.p IS NULL AS joined
  FROM w c FULL JOIN w b ON c.p = b.p AND c.i = b.i + 1 WHERE c.p IS NULL OR b.p IS NULL
),
lacking AS (
  SELECT p, i, joined, {PERIOD_SQL.format(i='(CASE WHEN joined THEN i - 1 ELSE i END)')} AS month
  FROM changes WHERE i IN (SELECT i FROM months) AND i - 1 IN (SELECT i FROM months)
),
places AS (
  SELECT PERIODO, CO_UNIDADE, count(*) FILTER (WHERE code = 35) AS own, count(*) FILTER (WHERE code IS NULL) AS unreadable,
         count(*) FILTER (WHERE code = 35 AND CO_MUNICIPIO_GESTOR IN (SELECT CO_MUNICIPIO FROM municipality_registry WHERE CO_MUNICIPIO IS NOT NULL)) AS found
  FROM (SELECT *, {IN_STATE_RULE_SQL.format(c='CO_ESTADO_GESTOR')} AS code FROM facility_registry) GROUP BY 1, 2
),
failed AS (
  SELECT l.p, l.i, l.joined,
         CASE WHEN a.PERIODO IS NULL THEN 0 WHEN f.PERIODO IS NULL THEN 1 WHEN own = 0 AND unreadable = 0 THEN 2 WHEN own = 0 THEN 3
              WHEN found = 0 THEN 4 WHEN o.CO_CBO IS NULL THEN 5 ELSE 6 END AS step
  FROM lacking l LEFT JOIN work_assignments a ON a.PERIODO = l.month AND a.CO_PROFISSIONAL_SUS = l.p
  LEFT JOIN places f ON f.PERIODO = a.PERIODO AND f.CO_UNIDADE = a.CO_UNIDADE
  LEFT JOIN (SELECT DISTINCT CO_CBO FROM occupation_codes) o ON o.CO_CBO = a.CO_CBO
)
SELECT {PERIOD_SQL.format(i='i')} AS PERIODO, p AS CO_PROFISSIONAL_SUS, CASE WHEN joined THEN 'joined' ELSE 'left' END AS CHANGE,
       ['{"', '".join(movement.CAUSES)}'][max(step) + 1] AS CAUSE
FROM failed GROUP BY p, i, joined
"""
