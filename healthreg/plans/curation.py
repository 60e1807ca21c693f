"""Curated workforce and services of one month, and the in-state facility
table they share.

These are the registry's two published curated tables: who works where, in
which occupation (``CURATED_ESTABELECIMENTOS``; one row per work assignment,
despite the name) and which service classes each facility offers
(``CURATED_SERVICOS``), both for the facilities managed by one state.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from healthreg.operators import curate
from healthreg.plans._params import resolve_as_of, resolve_period
from healthreg.session import state_dir
from healthreg.sinks.files import clustered_for_write
from healthreg.sources.tables import read_month, read_table


def in_state_facilities(spark: SparkSession, root: str, period: str | None = None, state: int = 35) -> DataFrame:
    """The month's facilities managed by ``state``, each with its managing
    municipality: the intermediate both curated tables are built on."""
    period = resolve_period(spark, root, "facility_registry", period)
    return curate.facility_municipality(
        read_month(spark, root, "facility_registry", period),
        read_table(spark, root, "municipality_registry"),
        state,
    )


def curated_workforce(
    spark: SparkSession,
    root: str,
    period: str | None = None,
    state: int = 35,
    as_of: dt.date | str | None = None,
) -> DataFrame:
    """Every work assignment of ``period`` at an in-state facility, with the
    professional's name, the occupation, the facility and its municipality,
    stamped with the ingestion date ``as_of``."""
    period = resolve_period(spark, root, "work_assignments", period)
    as_of = resolve_as_of(spark, as_of)
    fac = curate.facility_municipality(
        read_month(spark, root, "facility_registry", period),
        read_table(spark, root, "municipality_registry"),
        state,
    )
    wf = curate.workforce(
        read_month(spark, root, "work_assignments", period),
        fac,
        read_table(spark, root, "occupation_codes"),
        read_month(spark, root, "professional_registry", period),
    )
    return curate.stamped(wf, as_of)


def curated_services(
    spark: SparkSession,
    root: str,
    period: str | None = None,
    state: int = 35,
    as_of: dt.date | str | None = None,
) -> DataFrame:
    """Every service class offered in ``period`` by an in-state facility, with
    the class description, stamped with ``as_of``."""
    period = resolve_period(spark, root, "facility_services", period)
    as_of = resolve_as_of(spark, as_of)
    fac = curate.facility_municipality(
        read_month(spark, root, "facility_registry", period),
        read_table(spark, root, "municipality_registry"),
        state,
    )
    sv = curate.services(
        read_month(spark, root, "facility_services", period),
        read_table(spark, root, "service_classes"),
        fac,
    )
    return curate.stamped(sv, as_of)


def national_workforce(spark: SparkSession, root: str, period: str, as_of: dt.date) -> DataFrame:
    """Curated workforce of one month for every managing state in one plan;
    the state integer leads as ``STATE``. Rows whose state code is not an
    integer belong to no state and drop out."""
    fac = curate.facility_municipality(
        read_month(spark, root, "facility_registry", period),
        read_table(spark, root, "municipality_registry"),
        state=None,
    ).where(F.col("STATE").isNotNull())
    wf = curate.workforce(
        read_month(spark, root, "work_assignments", period),
        fac,
        read_table(spark, root, "occupation_codes"),
        read_month(spark, root, "professional_registry", period),
        carry=("STATE",),
    )
    return curate.stamped(wf, as_of)


NATIONAL_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in curate.WORKFORCE_COLUMNS]
    + [
        T.StructField("DATA_INGESTAO", T.DateType()),
        T.StructField("STATE", T.IntegerType()),
        T.StructField("PERIODO", T.StringType()),
    ]
)


def national_workforce_by_state(
    spark: SparkSession,
    root: str,
    period: str | None = None,
    as_of: dt.date | str | None = None,
    out: str | None = None,
) -> DataFrame:
    """Write the curated workforce of ``period`` for every state at once, one
    folder per month and state (``PERIODO=p/STATE=s``), and return it.

    Rewriting a month replaces that month's folder as a whole (a state that
    no longer has rows loses its old ones) and leaves other months as they are.
    """
    period = resolve_period(spark, root, "work_assignments", period)
    as_of = resolve_as_of(spark, as_of)
    out = out or state_dir(spark, "national_workforce_by_month", root)
    df = national_workforce(spark, root, period, as_of)
    clustered_for_write(df, ["STATE"]).write.mode("overwrite").partitionBy("STATE").parquet(f"{out}/PERIODO={period}")
    written = spark.read.schema(NATIONAL_SCHEMA).parquet(out).where(F.col("PERIODO") == F.lit(period))
    return written.select("STATE", *curate.WORKFORCE_COLUMNS, "DATA_INGESTAO")


# SQL stating the results of the jobs above, with their default parameters: the latest
# month of the main table, state 35 and today's date.

IN_STATE_RULE_SQL = (
    "TRY_CAST(CASE WHEN regexp_matches(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '^[+-]?[0-9]+$') "
    "THEN regexp_replace({c}, '^\\s+|\\s+$', '', 'g') END AS INTEGER)"
)

STATE_35_SQL = IN_STATE_RULE_SQL.format(c="e.CO_ESTADO_GESTOR") + " = 35"

IN_STATE_FACILITIES_SQL = f"""
SELECT e.CO_UNIDADE, e.NO_FANTASIA, e.NO_BAIRRO, m.NO_MUNICIPIO, m.CO_MUNICIPIO, m.CO_SIGLA_ESTADO, e.CO_CEP
FROM facility_registry e
JOIN municipality_registry m ON e.CO_MUNICIPIO_GESTOR = m.CO_MUNICIPIO
WHERE e.PERIODO = (SELECT max(PERIODO) FROM facility_registry)
  AND {STATE_35_SQL}
"""

# Common table expressions other queries build on: ``wf`` is the curated
# workforce of the latest assignment month, ``sv`` the curated services of
# the latest service month.
WORKFORCE_CTE = f"""
wf_period AS (SELECT max(PERIODO) AS p FROM work_assignments),
wf_fac AS (
  SELECT e.CO_UNIDADE, e.NO_FANTASIA, e.NO_BAIRRO, m.NO_MUNICIPIO, m.CO_MUNICIPIO, m.CO_SIGLA_ESTADO, e.CO_CEP
  FROM facility_registry e JOIN municipality_registry m ON e.CO_MUNICIPIO_GESTOR = m.CO_MUNICIPIO
  WHERE e.PERIODO = (SELECT p FROM wf_period) AND {STATE_35_SQL}
),
wf AS (
  SELECT a.CO_UNIDADE, a.CO_PROFISSIONAL_SUS, d.NO_PROFISSIONAL, a.CO_CBO, a.TP_SUS_NAO_SUS,
         o.DS_ATIVIDADE_PROFISSIONAL, f.NO_FANTASIA, f.NO_BAIRRO, f.NO_MUNICIPIO, f.CO_MUNICIPIO,
         f.CO_SIGLA_ESTADO, f.CO_CEP, current_date AS DATA_INGESTAO
  FROM work_assignments a
  JOIN wf_fac f ON a.CO_UNIDADE = f.CO_UNIDADE
  JOIN occupation_codes o ON a.CO_CBO = o.CO_CBO
  JOIN professional_registry d ON a.CO_PROFISSIONAL_SUS = d.CO_PROFISSIONAL_SUS AND d.PERIODO = a.PERIODO
  WHERE a.PERIODO = (SELECT p FROM wf_period)
)"""

SERVICES_CTE = f"""
sv_period AS (SELECT max(PERIODO) AS p FROM facility_services),
sv_fac AS (
  SELECT e.CO_UNIDADE
  FROM facility_registry e JOIN municipality_registry m ON e.CO_MUNICIPIO_GESTOR = m.CO_MUNICIPIO
  WHERE e.PERIODO = (SELECT p FROM sv_period) AND {STATE_35_SQL}
),
sv AS (
  SELECT s.CO_UNIDADE, s.CO_SERVICO, s.CO_CLASSIFICACAO, c.DS_CLASSIFICACAO_SERVICO, current_date AS DATA_INGESTAO
  FROM facility_services s
  JOIN sv_fac f ON s.CO_UNIDADE = f.CO_UNIDADE
  JOIN service_classes c ON s.CO_SERVICO = c.CO_SERVICO_ESPECIALIZADO AND s.CO_CLASSIFICACAO = c.CO_CLASSIFICACAO_SERVICO
  WHERE s.PERIODO = (SELECT p FROM sv_period)
)"""

CURATED_WORKFORCE_SQL = f"WITH {WORKFORCE_CTE}\nSELECT * FROM wf"

CURATED_SERVICES_SQL = f"WITH {SERVICES_CTE}\nSELECT * FROM sv"

NATIONAL_WORKFORCE_BY_STATE_SQL = f"""
WITH p AS (SELECT max(PERIODO) AS p FROM work_assignments),
fac AS (
  SELECT {IN_STATE_RULE_SQL.format(c='e.CO_ESTADO_GESTOR')} AS STATE,
         e.CO_UNIDADE, e.NO_FANTASIA, e.NO_BAIRRO, m.NO_MUNICIPIO, m.CO_MUNICIPIO, m.CO_SIGLA_ESTADO, e.CO_CEP
  FROM facility_registry e JOIN municipality_registry m ON e.CO_MUNICIPIO_GESTOR = m.CO_MUNICIPIO
  WHERE e.PERIODO = (SELECT p FROM p)
)
SELECT f.STATE, a.CO_UNIDADE, a.CO_PROFISSIONAL_SUS, d.NO_PROFISSIONAL, a.CO_CBO, a.TP_SUS_NAO_SUS,
       o.DS_ATIVIDADE_PROFISSIONAL, f.NO_FANTASIA, f.NO_BAIRRO, f.NO_MUNICIPIO, f.CO_MUNICIPIO,
       f.CO_SIGLA_ESTADO, f.CO_CEP, current_date AS DATA_INGESTAO
FROM work_assignments a
JOIN fac f ON a.CO_UNIDADE = f.CO_UNIDADE AND f.STATE IS NOT NULL
JOIN occupation_codes o ON a.CO_CBO = o.CO_CBO
JOIN professional_registry d ON a.CO_PROFISSIONAL_SUS = d.CO_PROFISSIONAL_SUS AND d.PERIODO = a.PERIODO
WHERE a.PERIODO = (SELECT p FROM p)
"""
