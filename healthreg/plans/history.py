"""History jobs: current directory, versions, diffs, flows, spells, dedup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from healthreg.operators import history as hist
from healthreg.operators import names, scd2
from healthreg.plans.reports import STRIP
from healthreg.session import state_dir
from healthreg.sinks.versions import read_version, replace_table
from healthreg.sources.tables import read_table


def facility_current_directory(spark: SparkSession, root: str) -> DataFrame:
    """One current row per facility from the latest month listing it."""
    return hist.current_directory(read_table(spark, root, "facility_registry"))


def facility_snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    """Facilities added, removed or changed against the month before."""
    return hist.snapshot_diff(read_table(spark, root, "facility_registry"))


def facility_lifetimes(spark: SparkSession, root: str) -> DataFrame:
    """First and last listing, months listed, gaps and staffed months per facility."""
    return hist.lifetimes(read_table(spark, root, "facility_registry"), read_table(spark, root, "work_assignments"))


def professional_tenure(spark: SparkSession, root: str) -> DataFrame:
    """Continuous spells of each professional at each facility."""
    return hist.tenure(read_table(spark, root, "work_assignments"))


def workforce_month_over_month(spark: SparkSession, root: str) -> DataFrame:
    """Headcount, joiners and leavers per facility and month."""
    return hist.month_over_month(read_table(spark, root, "work_assignments"))


def professional_transfers(spark: SparkSession, root: str) -> DataFrame:
    """Moves of professionals between facilities from one month to the next."""
    return hist.transfers(read_table(spark, root, "work_assignments"))


def professional_name_canonical(spark: SparkSession, root: str) -> DataFrame:
    """One canonical name per professional across all monthly listings."""
    return names.canonical_names(read_table(spark, root, "professional_registry"))


def population_code_repair(spark: SparkSession, root: str) -> DataFrame:
    """Fill '#N/A' population codes from state 35 municipality names."""
    return names.repair_population_codes(read_table(spark, root, "population_lookup"), read_table(spark, root, "municipality_registry"))


def facility_history_scd2(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge every month that the stored history does not hold yet, older ones
    included, into the versioned facility history table
    (``<out>/facility_history``) and return it. A facility's closed and new
    versions appear together, in one step."""
    out = out or state_dir(spark, "facility_history", root)
    target = f"{out}/facility_history"
    history = read_version(spark, target, scd2.HISTORY_SCHEMA)
    replace_table(scd2.merge_months(history, read_table(spark, root, "facility_registry")), target)
    return read_version(spark, target, scd2.HISTORY_SCHEMA)


DEDUP_COLUMNS = (
    "PERIODO", "CO_UNIDADE", "CO_PROFISSIONAL_SUS", "CO_CBO", "TP_SUS_NAO_SUS", "IND_VINCULO",
    "QT_CARGA_HORARIA_AMBULATORIAL", "QT_CARGA_HORARIA_OUTROS", "QT_CARGA_HOR_HOSP_SUS", "DT_ATUALIZACAO", "DT_CARGA",
)


def assignment_dedup(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Compact the work assignments to one row per distinct record with its
    earliest arrival, written partitioned by month (``<out>/assignments``)."""
    out = out or state_dir(spark, "assignment_dedup", root)
    compact = hist.dedup_records(read_table(spark, root, "work_assignments"))
    compact.write.mode("overwrite").partitionBy("PERIODO").parquet(f"{out}/assignments")
    schema = read_table(spark, root, "work_assignments").schema
    return spark.read.schema(schema).parquet(f"{out}/assignments").select(*DEDUP_COLUMNS)


_NULLS_FIRST = ", ".join(f"{c} NULLS FIRST" for c in hist.TRACKED)
_TRACKED = ", ".join(hist.TRACKED)

FACILITY_CURRENT_DIRECTORY_SQL = f"""
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY CO_UNIDADE ORDER BY PERIODO DESC,
         try_strptime(DT_ATUALIZACAO, '%d/%m/%Y') DESC NULLS LAST, {_NULLS_FIRST}) AS rn
  FROM facility_registry WHERE CO_UNIDADE IS NOT NULL
)
SELECT CO_UNIDADE, PERIODO AS LAST_PERIOD, {_TRACKED}, PERIODO = (SELECT max(PERIODO) FROM facility_registry) AS ACTIVE
FROM r WHERE rn = 1
"""

IDX_SQL = "(CAST(substr({p}, 1, 4) AS INTEGER) * 12 + CAST(substr({p}, 5, 2) AS INTEGER) - 1)"
PERIOD_SQL = "(lpad(CAST({i} // 12 AS VARCHAR), 4, '0') || lpad(CAST({i} % 12 + 1 AS VARCHAR), 2, '0'))"

_SET = "list_sort(list(DISTINCT coalesce({c}, chr(0))))"

FACILITY_SNAPSHOT_DIFF_SQL = f"""
WITH s AS (
  SELECT CO_UNIDADE, {IDX_SQL.format(p='PERIODO')} AS idx,
         {', '.join(_SET.format(c=c) + ' AS ' + c for c in hist.TRACKED)}
  FROM facility_registry WHERE CO_UNIDADE IS NOT NULL GROUP BY 1, 2
),
months AS (SELECT DISTINCT {IDX_SQL.format(p='PERIODO')} AS idx FROM facility_registry),
targets AS (SELECT idx FROM months WHERE idx > (SELECT min(idx) FROM months)),
pairs AS (
  SELECT coalesce(c.CO_UNIDADE, p.CO_UNIDADE) AS CO_UNIDADE, coalesce(c.idx, p.idx + 1) AS idx,
         c.CO_UNIDADE IS NOT NULL AS in_cur, p.CO_UNIDADE IS NOT NULL AS in_prev,
         list_filter([{', '.join(f"CASE WHEN c.{c} <> p.{c} THEN '{c}' END" for c in hist.TRACKED)}], lambda x: x IS NOT NULL) AS diff
  FROM s c FULL OUTER JOIN s p ON c.CO_UNIDADE = p.CO_UNIDADE AND c.idx = p.idx + 1
)
SELECT {PERIOD_SQL.format(i='idx')} AS PERIODO, CO_UNIDADE,
       CASE WHEN NOT in_prev THEN 'added' WHEN NOT in_cur THEN 'removed' ELSE 'changed' END AS CHANGE,
       CASE WHEN in_prev AND in_cur THEN diff ELSE [] END AS COLUMNS_CHANGED
FROM pairs WHERE idx IN (SELECT idx FROM targets) AND (NOT in_prev OR NOT in_cur OR len(diff) > 0)
"""

FACILITY_LIFETIMES_SQL = f"""
WITH f AS (SELECT CO_UNIDADE, min(PERIODO) AS a, max(PERIODO) AS b, CAST(count(DISTINCT PERIODO) AS INTEGER) AS n
           FROM facility_registry WHERE CO_UNIDADE IS NOT NULL GROUP BY 1),
s AS (SELECT CO_UNIDADE, CAST(count(DISTINCT PERIODO) AS INTEGER) AS m FROM work_assignments WHERE CO_UNIDADE IS NOT NULL GROUP BY 1)
SELECT f.CO_UNIDADE, a AS FIRST_PERIOD, b AS LAST_PERIOD, n AS MONTHS_LISTED,
       CAST({IDX_SQL.format(p='b')} - {IDX_SQL.format(p='a')} + 1 - n AS INTEGER) AS MONTHS_MISSING,
       coalesce(s.m, 0) AS MONTHS_STAFFED
FROM f LEFT JOIN s ON s.CO_UNIDADE = f.CO_UNIDADE
"""

PROFESSIONAL_TENURE_SQL = f"""
WITH d AS (SELECT DISTINCT CO_PROFISSIONAL_SUS, CO_UNIDADE, {IDX_SQL.format(p='PERIODO')} AS idx
           FROM work_assignments WHERE CO_PROFISSIONAL_SUS IS NOT NULL AND CO_UNIDADE IS NOT NULL),
r AS (SELECT *, idx - row_number() OVER (PARTITION BY CO_PROFISSIONAL_SUS, CO_UNIDADE ORDER BY idx) AS run FROM d)
SELECT CO_PROFISSIONAL_SUS, CO_UNIDADE, {PERIOD_SQL.format(i='min(idx)')} AS FIRST_PERIOD,
       {PERIOD_SQL.format(i='max(idx)')} AS LAST_PERIOD, CAST(count(*) AS INTEGER) AS MONTHS
FROM r GROUP BY CO_PROFISSIONAL_SUS, CO_UNIDADE, run
"""

_MEMBERS = """
WITH d AS (SELECT DISTINCT {a}, {b}, {idx} AS idx FROM work_assignments WHERE {a} IS NOT NULL AND {b} IS NOT NULL),
months AS (SELECT DISTINCT {idx} AS idx FROM work_assignments),
m AS (
  SELECT coalesce(c.{a}, p.{a}) AS {a}, coalesce(c.{b}, p.{b}) AS {b}, coalesce(c.idx, p.idx + 1) AS idx,
         c.idx IS NOT NULL AS in_cur, p.idx IS NOT NULL AS in_prev
  FROM d c FULL OUTER JOIN d p ON c.{a} = p.{a} AND c.{b} = p.{b} AND c.idx = p.idx + 1
)"""

WORKFORCE_MONTH_OVER_MONTH_SQL = _MEMBERS.format(a="CO_UNIDADE", b="CO_PROFISSIONAL_SUS", idx=IDX_SQL.format(p="PERIODO")) + f"""
SELECT CO_UNIDADE, {PERIOD_SQL.format(i='idx')} AS PERIODO, count(*) FILTER (WHERE in_cur) AS HEADCOUNT,
       count(*) FILTER (WHERE in_cur AND NOT in_prev) AS JOINERS, count(*) FILTER (WHERE in_prev AND NOT in_cur) AS LEAVERS
FROM m WHERE idx IN (SELECT idx FROM months WHERE idx > (SELECT min(idx) FROM months))
GROUP BY CO_UNIDADE, idx
"""

PROFESSIONAL_TRANSFERS_SQL = _MEMBERS.format(a="CO_PROFISSIONAL_SUS", b="CO_UNIDADE", idx=IDX_SQL.format(p="PERIODO")) + f"""
SELECT a.CO_PROFISSIONAL_SUS, {PERIOD_SQL.format(i='a.idx')} AS PERIODO, a.CO_UNIDADE AS FROM_UNIDADE, b.CO_UNIDADE AS TO_UNIDADE
FROM m a JOIN m b ON a.CO_PROFISSIONAL_SUS = b.CO_PROFISSIONAL_SUS AND a.idx = b.idx
WHERE a.in_prev AND NOT a.in_cur AND b.in_cur AND NOT b.in_prev AND a.idx IN (SELECT idx FROM months)
"""

NAME_KEY_SQL = "regexp_replace(" + STRIP.format(c="upper(strip_accents({c}))") + ", '\\s+', ' ', 'g')"

PROFESSIONAL_NAME_CANONICAL_SQL = f"""
WITH p AS (SELECT * FROM professional_registry WHERE CO_PROFISSIONAL_SUS IS NOT NULL),
k AS (SELECT CO_PROFISSIONAL_SUS, {NAME_KEY_SQL.format(c='NO_PROFISSIONAL')} AS key, count(*) AS n
      FROM p WHERE NO_PROFISSIONAL IS NOT NULL GROUP BY 1, 2),
best AS (SELECT CO_PROFISSIONAL_SUS, key FROM (
           SELECT *, row_number() OVER (PARTITION BY CO_PROFISSIONAL_SUS ORDER BY n DESC, key) AS rn FROM k) WHERE rn = 1)
SELECT p.CO_PROFISSIONAL_SUS, any_value(best.key) AS NAME, CAST(count(DISTINCT p.NO_PROFISSIONAL) AS INTEGER) AS N_SPELLINGS,
       CAST(count(DISTINCT p.PERIODO) AS INTEGER) AS N_MONTHS, min(p.PERIODO) AS FIRST_PERIOD, max(p.PERIODO) AS LAST_PERIOD
FROM p LEFT JOIN best ON best.CO_PROFISSIONAL_SUS = p.CO_PROFISSIONAL_SUS
GROUP BY p.CO_PROFISSIONAL_SUS
"""

POPULATION_CODE_REPAIR_SQL = f"""
WITH cand AS (SELECT DISTINCT {NAME_KEY_SQL.format(c='NO_MUNICIPIO')} AS key, CO_MUNICIPIO FROM municipality_registry
              WHERE starts_with(CO_MUNICIPIO, '35') AND NO_MUNICIPIO IS NOT NULL),
k AS (SELECT key, count(*) AS n, min(CO_MUNICIPIO) AS code FROM cand GROUP BY 1),
r AS (SELECT p.*, CASE WHEN co_municipio IS NOT DISTINCT FROM '#N/A' THEN {NAME_KEY_SQL.format(c='no_municipio')} END AS key
      FROM population_lookup p)
SELECT CASE WHEN co_municipio IS DISTINCT FROM '#N/A' THEN co_municipio WHEN k.n = 1 THEN k.code END AS co_municipio,
       no_municipio, populacao,
       CASE WHEN co_municipio IS DISTINCT FROM '#N/A' THEN 'original' WHEN k.n IS NULL THEN 'unmatched'
            WHEN k.n = 1 THEN 'matched' ELSE 'ambiguous' END AS MATCH_STATUS
FROM r LEFT JOIN k ON k.key = r.key
"""

ASSIGNMENT_DEDUP_SQL = f"""
SELECT {', '.join(DEDUP_COLUMNS[:-1])}, min(DT_CARGA) AS DT_CARGA
FROM work_assignments GROUP BY ALL
"""

FACILITY_HISTORY_SCD2_SQL = f"""
WITH v AS (
  SELECT CO_UNIDADE, PERIODO, {_TRACKED} FROM (
    SELECT *, row_number() OVER (PARTITION BY CO_UNIDADE, PERIODO ORDER BY {_NULLS_FIRST}) AS rn
    FROM facility_registry WHERE CO_UNIDADE IS NOT NULL) WHERE rn = 1
),
c AS (
  SELECT *, CASE WHEN lag(PERIODO) OVER w IS NULL
                   OR {' OR '.join(f'{c} IS DISTINCT FROM lag({c}) OVER w' for c in hist.TRACKED)} THEN 1 ELSE 0 END AS s
  FROM v WINDOW w AS (PARTITION BY CO_UNIDADE ORDER BY PERIODO)
),
g AS (SELECT *, sum(s) OVER (PARTITION BY CO_UNIDADE ORDER BY PERIODO) AS run FROM c)
SELECT CO_UNIDADE, {', '.join(f'any_value({c}) AS {c}' for c in hist.TRACKED)}, min(PERIODO) AS VALID_FROM, max(PERIODO) AS VALID_TO,
       run = max(run) OVER (PARTITION BY CO_UNIDADE) AS IS_CURRENT
FROM g GROUP BY CO_UNIDADE, run
"""


