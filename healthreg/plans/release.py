"""Jobs that publish the workforce: open data and changes to the served table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from healthreg.operators import curate, release
from healthreg.plans._params import resolve_period
from healthreg.plans.backfill import ASSIGNMENT_STREAM_CURATE_SQL
from healthreg.plans.curation import curated_workforce
from healthreg.session import state_dir
from healthreg.sinks.tables import stage
from healthreg.sinks.versions import current, read_version, replace_table
from healthreg.sources.tables import read_month

LEAST_PROFESSIONALS = 5

WORKFORCE_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in curate.WORKFORCE_COLUMNS])


def anonymised_workforce_release(
    spark: SparkSession, root: str, period: str | None = None, k: int = LEAST_PROFESSIONALS, out: str | None = None
) -> DataFrame:
    """The month's professionals by municipality and occupation, in groups of at
    least ``k``; smaller ones are merged step by step. The number of withheld
    triples goes to ``<out>/withheld`` (PERIODO, TRIPLES)."""
    period = resolve_period(spark, root, "work_assignments", period)
    out = out or state_dir(spark, "workforce_release", root)
    published, withheld = release.generalise(read_month(spark, root, "work_assignments", period), k)
    report = withheld.agg(F.count(F.lit(1)).alias("TRIPLES")).select(F.lit(period).alias("PERIODO"), "TRIPLES")
    replace_table(report, f"{out}/withheld", period)
    return published


def serving_table_delta(spark: SparkSession, root: str, period: str | None = None, state: int = 35, out: str | None = None) -> DataFrame:
    """Bring the served workforce (``<out>/workforce``, a versioned table) from
    the month before ``period`` to ``period``, and return the changes.

    If the table does not hold the month before, that month is curated instead.
    The changed table replaces the old one in a single step."""
    period = resolve_period(spark, root, "work_assignments", period)
    out = out or state_dir(spark, f"workforce_delta_{state}", root)
    table, before = f"{out}/workforce", month_before(period)

    def rows(month: str) -> DataFrame:
        return curated_workforce(spark, root, month, state).select(*curate.WORKFORCE_COLUMNS)

    if list(current(spark, table)) == [before]:
        old = read_version(spark, table, WORKFORCE_SCHEMA)
    else:
        old = stage(rows(before), "workforce-before")
    changes = stage(release.bag_difference(old, rows(period)), "workforce-delta")
    replace_table(release.apply_difference(old, changes), table, period)
    return changes


def month_before(period: str) -> str:
    """The calendar month before a ``yyyyMM`` period."""
    year, month = int(period[:4]), int(period[4:])
    return f"{year - (month == 1):04d}{(month - 2) % 12 + 1:02d}"


_COLUMNS = ", ".join(curate.WORKFORCE_COLUMNS)

SERVING_TABLE_DELTA_SQL = f"""
WITH m AS (
  SELECT max(PERIODO) AS p, strftime(strptime(max(PERIODO) || '01', '%Y%m%d') - INTERVAL 1 MONTH, '%Y%m') AS q FROM work_assignments
),
wf AS ({ASSIGNMENT_STREAM_CURATE_SQL}),
d AS (
  SELECT {_COLUMNS}, sum(CASE PERIODO WHEN (SELECT p FROM m) THEN 1 WHEN (SELECT q FROM m) THEN -1 ELSE 0 END) AS n
  FROM wf GROUP BY {_COLUMNS}
)
SELECT {_COLUMNS}, CASE WHEN n > 0 THEN 'insert' ELSE 'delete' END AS CHANGE, abs(n)::BIGINT AS COPIES FROM d WHERE n != 0
"""

ANONYMISED_WORKFORCE_RELEASE_SQL = """
WITH t0 AS (
  SELECT DISTINCT CO_PROFISSIONAL_SUS AS p, substr(CO_UNIDADE, 1, 6) AS m, CO_CBO AS o FROM work_assignments
  WHERE PERIODO = (SELECT max(PERIODO) FROM work_assignments)
    AND CO_PROFISSIONAL_SUS IS NOT NULL AND CO_UNIDADE IS NOT NULL AND CO_CBO IS NOT NULL
),
g1 AS (SELECT m, o, count(DISTINCT p) AS n FROM t0 GROUP BY ALL),
t1 AS (SELECT t0.* FROM t0 JOIN g1 USING (m, o) WHERE n < 5),
g2 AS (SELECT m, substr(o, 1, 4) AS o4, count(DISTINCT p) AS n FROM t1 GROUP BY ALL),
t2 AS (SELECT t1.* FROM t1 JOIN g2 ON t1.m = g2.m AND substr(t1.o, 1, 4) = o4 WHERE n < 5),
g3 AS (SELECT m, count(DISTINCT p) AS n FROM t2 GROUP BY ALL),
t3 AS (SELECT t2.* FROM t2 JOIN g3 USING (m) WHERE n < 5),
g4 AS (SELECT substr(m, 1, 2) AS s, count(DISTINCT p) AS n FROM t3 GROUP BY ALL)
SELECT 1 AS LEVEL, substr(m, 1, 2) AS STATE, m AS MUNICIPALITY, o AS OCCUPATION, n AS PROFESSIONALS FROM g1 WHERE n >= 5
UNION ALL SELECT 2, substr(m, 1, 2), m, o4, n FROM g2 WHERE n >= 5
UNION ALL SELECT 3, substr(m, 1, 2), m, NULL, n FROM g3 WHERE n >= 5
UNION ALL SELECT 4, s, NULL, NULL, n FROM g4 WHERE n >= 5
"""
