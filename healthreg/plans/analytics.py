"""Workforce and service analytics jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from healthreg.operators import analytics as an

from healthreg.plans import curation
from healthreg.plans._params import resolve_period
from healthreg.plans.reports import INT_CODE, STRIP
from healthreg.sources.tables import read_month, read_table


def _wa(spark, root):
    return read_table(spark, root, "work_assignments")


def facility_headcount(spark: SparkSession, root: str) -> DataFrame:
    """Per facility and month nationwide: assignments, professionals,
    occupations and public-system assignments."""
    return an.facility_headcount(_wa(spark, root))


def sus_share_by_facility(spark: SparkSession, root: str) -> DataFrame:
    """Public-system share of each facility's assignments per month."""
    return an.sus_share(_wa(spark, root))


def weekly_hours_by_professional(spark: SparkSession, root: str) -> DataFrame:
    """Contracted weekly hours of each professional per month."""
    return an.weekly_hours(_wa(spark, root))


def facility_weekly_capacity(spark: SparkSession, root: str) -> DataFrame:
    """Contracted weekly hours per facility and month by public-system flag."""
    return an.weekly_capacity(_wa(spark, root))


def multi_facility_professionals(spark: SparkSession, root: str) -> DataFrame:
    """Professionals working at two or more facilities in the same month."""
    return an.multi_facility(_wa(spark, root))


def workforce_entrants(spark: SparkSession, root: str) -> DataFrame:
    """Per month: active professionals, first appearances and last appearances."""
    return an.entrants(_wa(spark, root))


def occupation_trend(spark: SparkSession, root: str) -> DataFrame:
    """Monthly professionals per occupation with the change from the month before."""
    return an.occupation_trend(_wa(spark, root))


def top_occupations(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The k occupations employing most professionals in each month."""
    return an.top_occupations(_wa(spark, root), read_table(spark, root, "occupation_codes"), k)


def workforce_rollup(spark: SparkSession, root: str, period: str | None = None) -> DataFrame:
    """Assignment and professional counts of one month at every level."""
    period = resolve_period(spark, root, "work_assignments", period)
    return an.rollup(read_month(spark, root, "work_assignments", period), read_month(spark, root, "facility_registry", period))


def state_workforce_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per managing state and month: facilities, staffing, professionals, assignments, public share."""
    return an.state_summary(read_table(spark, root, "facility_registry"), _wa(spark, root))


def occupation_mix_by_municipality(spark: SparkSession, root: str, period: str | None = None) -> DataFrame:
    """Occupation mix of each state 35 municipality's curated workforce."""
    return an.occupation_mix(curation.curated_workforce(spark, root, period, 35, "2000-01-01"))


def municipality_workforce_per_capita(spark: SparkSession, root: str, period: str | None = None) -> DataFrame:
    """Professionals per 1,000 inhabitants for each state 35 municipality."""
    wf = curation.curated_workforce(spark, root, period, 35, "2000-01-01")
    return an.per_capita(wf, read_table(spark, root, "population_lookup"))


def facility_rank_by_workforce(spark: SparkSession, root: str, period: str | None = None, k: int = 10) -> DataFrame:
    """The k largest facilities of each state 35 municipality by professionals."""
    return an.rank_by_workforce(curation.curated_workforce(spark, root, period, 35, "2000-01-01"), k)


def service_coverage_by_municipality(spark: SparkSession, root: str, period: str | None = None) -> DataFrame:
    """State 35 facilities offering each service, per municipality."""
    period = resolve_period(spark, root, "facility_services", period)
    fac = curation.in_state_facilities(spark, root, period)
    return an.service_coverage(fac, read_month(spark, root, "facility_services", period), read_table(spark, root, "service_classes"))


def municipalities_without_service(spark: SparkSession, root: str, period: str | None = None) -> DataFrame:
    """State 35 municipalities and catalogue services no local facility offers."""
    period = resolve_period(spark, root, "facility_services", period)
    coverage = service_coverage_by_municipality(spark, root, period)
    return an.missing_services(read_table(spark, root, "municipality_registry"), read_table(spark, root, "service_classes"), coverage)


def facility_service_profile(spark: SparkSession, root: str) -> DataFrame:
    """Sorted catalogue services offered by each facility per month."""
    return an.service_profile(read_table(spark, root, "facility_services"), read_table(spark, root, "service_classes"))


def headcount_revision_triangle(spark: SparkSession, root: str) -> DataFrame:
    """How each month's professionals per state were revised as late rows kept
    arriving: one row per month and month of knowledge."""
    return an.headcount_revisions(_wa(spark, root))


def service_bundles(spark: SparkSession, root: str, period: str | None = None) -> DataFrame:
    """Sets of specialised services that the month's facilities commonly offer together."""
    period = resolve_period(spark, root, "facility_services", period)
    return an.service_bundles(read_month(spark, root, "facility_services", period))


FLAG = "upper(" + STRIP.format(c="TP_SUS_NAO_SUS") + ")"


def _hours(c: str) -> str:
    t = STRIP.format(c=c)
    return f"coalesce(CASE WHEN regexp_matches({t}, '^[0-9]+$') THEN TRY_CAST({t} AS BIGINT) END, 0)"


FACILITY_HEADCOUNT_SQL = f"""
SELECT CO_UNIDADE, PERIODO, count(*) AS ASSIGNMENTS, count(DISTINCT CO_PROFISSIONAL_SUS) AS PROFESSIONALS,
       count(DISTINCT CO_CBO) AS OCCUPATIONS, count(*) FILTER (WHERE {FLAG} = 'S') AS SUS_ASSIGNMENTS
FROM (SELECT DISTINCT * FROM work_assignments WHERE CO_UNIDADE IS NOT NULL)
GROUP BY CO_UNIDADE, PERIODO
"""

SUS_SHARE_BY_FACILITY_SQL = f"""
SELECT CO_UNIDADE, PERIODO, s AS SUS_ROWS, n AS NON_SUS_ROWS, u AS UNKNOWN_ROWS,
       CASE WHEN s + n > 0 THEN s / (s + n) END AS SUS_SHARE
FROM (SELECT CO_UNIDADE, PERIODO,
             count(*) FILTER (WHERE {FLAG} = 'S') AS s, count(*) FILTER (WHERE {FLAG} = 'N') AS n,
             count(*) FILTER (WHERE {FLAG} IS NULL OR {FLAG} NOT IN ('S', 'N')) AS u
      FROM work_assignments WHERE CO_UNIDADE IS NOT NULL GROUP BY CO_UNIDADE, PERIODO)
"""

WEEKLY_HOURS_BY_PROFESSIONAL_SQL = f"""
SELECT CO_PROFISSIONAL_SUS, PERIODO, count(*) AS ASSIGNMENTS, count(DISTINCT CO_UNIDADE) AS FACILITIES,
       sum({_hours('QT_CARGA_HORARIA_AMBULATORIAL')}) AS HOURS_AMBULATORIAL,
       sum({_hours('QT_CARGA_HORARIA_OUTROS')}) AS HOURS_OTHER,
       sum({_hours('QT_CARGA_HOR_HOSP_SUS')}) AS HOURS_HOSPITAL,
       sum({_hours('QT_CARGA_HORARIA_AMBULATORIAL')} + {_hours('QT_CARGA_HORARIA_OUTROS')} + {_hours('QT_CARGA_HOR_HOSP_SUS')}) AS TOTAL_HOURS
FROM (SELECT DISTINCT * FROM work_assignments WHERE CO_PROFISSIONAL_SUS IS NOT NULL)
GROUP BY CO_PROFISSIONAL_SUS, PERIODO
"""

_TOTAL = f"({_hours('QT_CARGA_HORARIA_AMBULATORIAL')} + {_hours('QT_CARGA_HORARIA_OUTROS')} + {_hours('QT_CARGA_HOR_HOSP_SUS')})"

FACILITY_WEEKLY_CAPACITY_SQL = f"""
SELECT CO_UNIDADE, PERIODO,
       coalesce(sum(h) FILTER (WHERE f = 'S'), 0) AS HOURS_SUS,
       coalesce(sum(h) FILTER (WHERE f = 'N'), 0) AS HOURS_NON_SUS,
       coalesce(sum(h) FILTER (WHERE f IS NULL OR f NOT IN ('S', 'N')), 0) AS HOURS_UNKNOWN,
       sum(h) AS HOURS_TOTAL
FROM (SELECT CO_UNIDADE, PERIODO, {FLAG} AS f, {_TOTAL} AS h
      FROM (SELECT DISTINCT * FROM work_assignments WHERE CO_UNIDADE IS NOT NULL))
GROUP BY CO_UNIDADE, PERIODO
"""

MULTI_FACILITY_PROFESSIONALS_SQL = """
SELECT CO_PROFISSIONAL_SUS, PERIODO, CAST(count(*) AS INTEGER) AS N_FACILITIES, list_sort(list(CO_UNIDADE)) AS FACILITIES,
       CAST(count(DISTINCT substr(CO_UNIDADE, 1, 2)) AS INTEGER) AS N_STATES
FROM (SELECT DISTINCT CO_PROFISSIONAL_SUS, PERIODO, CO_UNIDADE FROM work_assignments
      WHERE CO_PROFISSIONAL_SUS IS NOT NULL AND CO_UNIDADE IS NOT NULL)
GROUP BY CO_PROFISSIONAL_SUS, PERIODO HAVING count(*) >= 2
"""

WORKFORCE_ENTRANTS_SQL = """
WITH pm AS (SELECT DISTINCT CO_PROFISSIONAL_SUS, PERIODO FROM work_assignments WHERE CO_PROFISSIONAL_SUS IS NOT NULL),
span AS (SELECT CO_PROFISSIONAL_SUS, min(PERIODO) AS f, max(PERIODO) AS l FROM pm GROUP BY 1)
SELECT m.PERIODO,
       (SELECT count(*) FROM pm WHERE pm.PERIODO = m.PERIODO) AS ACTIVE,
       (SELECT count(*) FROM span WHERE span.f = m.PERIODO) AS ENTRANTS,
       (SELECT count(*) FROM span WHERE span.l = m.PERIODO) AS LEAVERS
FROM (SELECT DISTINCT PERIODO FROM work_assignments) m
"""

OCCUPATION_TREND_SQL = """
WITH months AS (SELECT DISTINCT PERIODO FROM work_assignments),
c AS (SELECT CO_CBO, PERIODO, count(DISTINCT CO_PROFISSIONAL_SUS) AS n FROM work_assignments WHERE CO_CBO IS NOT NULL GROUP BY 1, 2),
f AS (SELECT CO_CBO, min(PERIODO) AS first FROM c GROUP BY 1),
g AS (SELECT f.CO_CBO, m.PERIODO, coalesce(c.n, 0) AS PROFESSIONALS
      FROM f JOIN months m ON m.PERIODO >= f.first LEFT JOIN c ON c.CO_CBO = f.CO_CBO AND c.PERIODO = m.PERIODO)
SELECT CO_CBO, PERIODO, PROFESSIONALS, PROFESSIONALS - lag(PROFESSIONALS) OVER (PARTITION BY CO_CBO ORDER BY PERIODO) AS CHANGE
FROM g
"""

TOP_OCCUPATIONS_SQL = f"""
WITH c AS (SELECT PERIODO, CO_CBO, count(DISTINCT CO_PROFISSIONAL_SUS) AS PROFESSIONALS
           FROM work_assignments WHERE CO_CBO IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY PERIODO ORDER BY PROFESSIONALS DESC) AS INTEGER) AS RANK FROM c),
d AS (SELECT CO_CBO, min(upper({STRIP.format(c='DS_ATIVIDADE_PROFISSIONAL')})) AS DESCRIPTION FROM occupation_codes GROUP BY 1)
SELECT r.PERIODO, r.CO_CBO, d.DESCRIPTION, r.PROFESSIONALS, r.RANK FROM r LEFT JOIN d ON d.CO_CBO = r.CO_CBO WHERE r.RANK <= 20
"""

WORKFORCE_ROLLUP_SQL = """
WITH p AS (SELECT max(PERIODO) AS p FROM work_assignments),
rows AS (
  SELECT substr(a.CO_UNIDADE, 1, 2) AS STATE, substr(a.CO_UNIDADE, 1, 6) AS MUNICIPALITY, a.CO_UNIDADE, a.CO_PROFISSIONAL_SUS
  FROM work_assignments a
  WHERE a.PERIODO = (SELECT p FROM p)
    AND a.CO_UNIDADE IN (SELECT CO_UNIDADE FROM facility_registry WHERE PERIODO = (SELECT p FROM p))
)
SELECT CAST(3 - (GROUPING(STATE) + GROUPING(MUNICIPALITY) + GROUPING(CO_UNIDADE)) AS INTEGER) AS LEVEL,
       STATE, MUNICIPALITY, CO_UNIDADE, count(*) AS ASSIGNMENTS, count(DISTINCT CO_PROFISSIONAL_SUS) AS PROFESSIONALS
FROM rows GROUP BY ROLLUP (STATE, MUNICIPALITY, CO_UNIDADE)
"""

STATE_WORKFORCE_SUMMARY_SQL = f"""
WITH fs AS (SELECT DISTINCT PERIODO, CO_UNIDADE, {INT_CODE.format(c='CO_ESTADO_GESTOR')} AS STATE
            FROM facility_registry WHERE CO_UNIDADE IS NOT NULL),
fs2 AS (SELECT * FROM fs WHERE STATE IS NOT NULL),
pf AS (SELECT PERIODO, CO_UNIDADE, count(*) AS n, count(*) FILTER (WHERE {FLAG} = 'S') AS s,
              count(*) FILTER (WHERE {FLAG} IN ('S', 'N')) AS sn
       FROM work_assignments GROUP BY 1, 2),
base AS (SELECT fs2.STATE, fs2.PERIODO, count(*) AS FACILITIES, count(pf.n) AS STAFFED_FACILITIES,
                coalesce(sum(pf.n), 0) AS ASSIGNMENTS, sum(pf.s) AS s, sum(pf.sn) AS sn
         FROM fs2 LEFT JOIN pf ON pf.PERIODO = fs2.PERIODO AND pf.CO_UNIDADE = fs2.CO_UNIDADE GROUP BY 1, 2),
prof AS (SELECT fs2.STATE, fs2.PERIODO, count(DISTINCT a.CO_PROFISSIONAL_SUS) AS PROFESSIONALS
         FROM fs2 JOIN work_assignments a ON a.PERIODO = fs2.PERIODO AND a.CO_UNIDADE = fs2.CO_UNIDADE GROUP BY 1, 2)
SELECT base.STATE, base.PERIODO, FACILITIES, STAFFED_FACILITIES, coalesce(PROFESSIONALS, 0) AS PROFESSIONALS, ASSIGNMENTS,
       CASE WHEN sn > 0 THEN s / sn END AS SUS_SHARE
FROM base LEFT JOIN prof ON prof.STATE = base.STATE AND prof.PERIODO = base.PERIODO
"""

OCCUPATION_MIX_BY_MUNICIPALITY_SQL = f"""
WITH {curation.WORKFORCE_CTE},
agg AS (SELECT CO_MUNICIPIO, CO_CBO, min(DS_ATIVIDADE_PROFISSIONAL) AS DS_ATIVIDADE_PROFISSIONAL, count(*) AS ASSIGNMENTS,
               count(DISTINCT CO_PROFISSIONAL_SUS) AS PROFESSIONALS FROM wf GROUP BY 1, 2)
SELECT *, ASSIGNMENTS / sum(ASSIGNMENTS) OVER (PARTITION BY CO_MUNICIPIO) AS SHARE FROM agg
"""

MUNICIPALITY_WORKFORCE_PER_CAPITA_SQL = f"""
WITH {curation.WORKFORCE_CTE},
pop AS (SELECT TRY_CAST(co_municipio AS INTEGER) AS CO_MUNICIPIO, min(no_municipio) AS NO_MUNICIPIO,
               sum(TRY_CAST(populacao AS BIGINT)) AS POPULACAO
        FROM population_lookup WHERE regexp_matches(co_municipio, '^[0-9]+$') GROUP BY 1),
w AS (SELECT {INT_CODE.format(c='CO_MUNICIPIO')} AS CO_MUNICIPIO, count(DISTINCT CO_PROFISSIONAL_SUS) AS n FROM wf GROUP BY 1)
SELECT pop.CO_MUNICIPIO, NO_MUNICIPIO, POPULACAO, coalesce(w.n, 0) AS PROFESSIONALS,
       CASE WHEN POPULACAO <> 0 THEN coalesce(w.n, 0) * 1000.0 / POPULACAO END AS PER_1000
FROM pop LEFT JOIN w ON w.CO_MUNICIPIO = pop.CO_MUNICIPIO
"""

FACILITY_RANK_BY_WORKFORCE_SQL = f"""
WITH {curation.WORKFORCE_CTE},
h AS (SELECT CO_MUNICIPIO, CO_UNIDADE, count(DISTINCT CO_PROFISSIONAL_SUS) AS HEADCOUNT FROM wf GROUP BY 1, 2),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY CO_MUNICIPIO ORDER BY HEADCOUNT DESC) AS INTEGER) AS RANK FROM h)
SELECT * FROM r WHERE RANK <= 10
"""

SERVICE_COVERAGE_CTE = f"""
cov_period AS (SELECT max(PERIODO) AS p FROM facility_services),
cov_fac AS (
  SELECT DISTINCT e.CO_UNIDADE, m.CO_MUNICIPIO
  FROM facility_registry e JOIN municipality_registry m ON e.CO_MUNICIPIO_GESTOR = m.CO_MUNICIPIO
  WHERE e.PERIODO = (SELECT p FROM cov_period) AND {curation.STATE_35_SQL}
),
coverage AS (
  SELECT f.CO_MUNICIPIO, s.CO_SERVICO, count(DISTINCT s.CO_UNIDADE) AS FACILITIES, count(DISTINCT s.CO_CLASSIFICACAO) AS CLASSES
  FROM facility_services s JOIN cov_fac f ON f.CO_UNIDADE = s.CO_UNIDADE
  WHERE s.PERIODO = (SELECT p FROM cov_period)
    AND EXISTS (SELECT 1 FROM service_classes c WHERE c.CO_SERVICO_ESPECIALIZADO = s.CO_SERVICO AND c.CO_CLASSIFICACAO_SERVICO = s.CO_CLASSIFICACAO)
  GROUP BY 1, 2
)"""

SERVICE_COVERAGE_BY_MUNICIPALITY_SQL = f"WITH {SERVICE_COVERAGE_CTE}\nSELECT * FROM coverage"

MUNICIPALITIES_WITHOUT_SERVICE_SQL = f"""
WITH {SERVICE_COVERAGE_CTE},
mun AS (SELECT CO_MUNICIPIO, min(NO_MUNICIPIO) AS NO_MUNICIPIO FROM municipality_registry WHERE starts_with(CO_MUNICIPIO, '35') GROUP BY 1),
svc AS (SELECT DISTINCT CO_SERVICO_ESPECIALIZADO AS CO_SERVICO FROM service_classes WHERE CO_SERVICO_ESPECIALIZADO IS NOT NULL)
SELECT mun.CO_MUNICIPIO, mun.NO_MUNICIPIO, svc.CO_SERVICO FROM mun CROSS JOIN svc
WHERE NOT EXISTS (SELECT 1 FROM coverage c WHERE c.CO_MUNICIPIO = mun.CO_MUNICIPIO AND c.CO_SERVICO = svc.CO_SERVICO)
"""

FACILITY_SERVICE_PROFILE_SQL = """
SELECT CO_UNIDADE, PERIODO, list_sort(list(DISTINCT CO_SERVICO)) AS SERVICES,
       list_sort(list(DISTINCT CO_SERVICO || '-' || CO_CLASSIFICACAO)) AS CLASS_KEYS,
       CAST(count(DISTINCT CO_SERVICO || '-' || CO_CLASSIFICACAO) AS INTEGER) AS N_CLASSES
FROM facility_services s
WHERE CO_UNIDADE IS NOT NULL
  AND EXISTS (SELECT 1 FROM service_classes c WHERE c.CO_SERVICO_ESPECIALIZADO = s.CO_SERVICO AND c.CO_CLASSIFICACAO_SERVICO = s.CO_CLASSIFICACAO)
GROUP BY CO_UNIDADE, PERIODO
"""

HEADCOUNT_REVISION_TRIANGLE_SQL = """
WITH r AS (SELECT substr(CO_UNIDADE, 1, 2) AS STATE, PERIODO, CO_PROFISSIONAL_SUS AS p, date_trunc('month', DT_CARGA) AS a
           FROM work_assignments WHERE CO_UNIDADE IS NOT NULL AND CO_PROFISSIONAL_SUS IS NOT NULL),
k AS (SELECT STATE, PERIODO, unnest(generate_series(
        strptime(PERIODO || '01', '%Y%m%d') + INTERVAL 1 MONTH,
        (SELECT date_trunc('month', max(DT_CARGA)) FROM work_assignments)::TIMESTAMP, INTERVAL 1 MONTH)) AS seen
      FROM (SELECT DISTINCT STATE, PERIODO FROM r)),
c AS (SELECT k.STATE, k.PERIODO, k.seen, count(DISTINCT r.p) AS n
      FROM k LEFT JOIN r ON r.STATE = k.STATE AND r.PERIODO = k.PERIODO AND r.a <= k.seen GROUP BY ALL)
SELECT STATE, PERIODO, strftime(seen, '%Y%m') AS KNOWN_AT, n AS PROFESSIONALS,
       n - lag(n) OVER (PARTITION BY STATE, PERIODO ORDER BY seen) AS REVISION FROM c
"""
