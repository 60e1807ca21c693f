"""Resumable backfills of the curated tables over every month, and the
month upsert of a workforce history table.

Curated output is kept as a versioned table with one part for each ``PERIODO``;
a month is always replaced whole and in one step, never appended to.
Pending months are curated some at a time in one job that joins on the month
as well as on the keys, instead of one job per month. Completed months are
recorded in a progress table together with the ingestion date as soon as their
data has been committed; a rerun with the same date skips them, so a stopped
run loses at most the months of one job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from healthreg.operators import curate
from healthreg.plans._params import resolve_as_of
from healthreg.plans.curation import STATE_35_SQL
from healthreg.session import state_dir
from healthreg.sinks.files import path_exists
from healthreg.sinks.versions import read_version, replace_parts
from healthreg.sources.tables import read_table

# Months curated in one job.
MONTHS_PER_JOB = 6

PROGRESS_SCHEMA = "PERIODO string, AS_OF date, DONE_AT timestamp"

WORKFORCE_HISTORY_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in curate.WORKFORCE_COLUMNS]
    + [T.StructField("DATA_INGESTAO", T.DateType()), T.StructField("PERIODO", T.StringType())]
)
SERVICES_HISTORY_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in curate.SERVICES_COLUMNS]
    + [T.StructField("DATA_INGESTAO", T.DateType()), T.StructField("PERIODO", T.StringType())]
)


def _months(df: DataFrame) -> list[str]:
    """The distinct months of a monthly table (bounded by the calendar)."""
    return sorted(r[0] for r in df.select("PERIODO").distinct().collect() if r[0] is not None)


def _done(spark: SparkSession, out: str, as_of: dt.date) -> set[str]:
    if not path_exists(spark, f"{out}/_progress"):
        return set()
    # a later run replaced the rows of earlier ones, so only it counts
    last = spark.read.schema(PROGRESS_SCHEMA).parquet(f"{out}/_progress").groupBy("PERIODO").agg(F.max_by("AS_OF", "DONE_AT").alias("AS_OF"))
    return {r[0] for r in last.where(F.col("AS_OF") == F.lit(as_of)).select("PERIODO").collect()}


def _record(spark: SparkSession, out: str, months: list[str], as_of: dt.date) -> None:
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    rows = [(m, as_of, now) for m in months]
    spark.createDataFrame(rows, PROGRESS_SCHEMA).write.mode("append").parquet(f"{out}/_progress")


def _backfill(spark, root, out, as_of, fact, build, schema, lead):
    months = _months(read_table(spark, root, fact))
    pending = [m for m in months if m not in _done(spark, out, as_of)]
    for start in range(0, len(pending), MONTHS_PER_JOB):
        some = pending[start : start + MONTHS_PER_JOB]
        replace_parts(build(some), f"{out}/data", "PERIODO", some)
        _record(spark, out, some, as_of)
    data = read_version(spark, f"{out}/data", schema, "PERIODO").where(F.col("PERIODO").isin(months))
    return data.select("PERIODO", *lead, "DATA_INGESTAO")


def curated_workforce_months(spark: SparkSession, root: str, months: list[str], state: int, as_of: dt.date) -> DataFrame:
    """Curated workforce of several months in one plan, with ``PERIODO``."""
    keys = ("PERIODO",)

    def monthly(name):
        return read_table(spark, root, name).where(F.col("PERIODO").isin(months))

    fac = curate.facility_municipality(monthly("facility_registry"), read_table(spark, root, "municipality_registry"), state, keys)
    assignments = curate.at_places_of(monthly("work_assignments"), fac)
    wf = curate.workforce(assignments, fac, read_table(spark, root, "occupation_codes"), monthly("professional_registry"), keys)
    return curate.stamped(wf, as_of)


def curated_services_months(spark: SparkSession, root: str, months: list[str], state: int, as_of: dt.date) -> DataFrame:
    """Curated services of several months in one plan, with ``PERIODO``."""
    keys = ("PERIODO",)

    def monthly(name):
        return read_table(spark, root, name).where(F.col("PERIODO").isin(months))

    fac = curate.facility_municipality(monthly("facility_registry"), read_table(spark, root, "municipality_registry"), state, keys)
    sv = curate.services(monthly("facility_services"), read_table(spark, root, "service_classes"), fac, keys)
    return curate.stamped(sv, as_of)


def period_backfill(
    spark: SparkSession, root: str, as_of: dt.date | str | None = None, state: int = 35, out: str | None = None
) -> DataFrame:
    """Curated workforce of every month of ``work_assignments`` that lacks
    output for ``as_of``; returns all months, ``PERIODO`` first."""
    as_of = resolve_as_of(spark, as_of)
    out = out or state_dir(spark, f"workforce_backfill_{state}", root)
    return _backfill(
        spark, root, out, as_of, "work_assignments",
        lambda months: curated_workforce_months(spark, root, months, state, as_of),
        WORKFORCE_HISTORY_SCHEMA, curate.WORKFORCE_COLUMNS,
    )


def curated_workforce_by_period_range(
    spark: SparkSession,
    root: str,
    first: str | None = None,
    last: str | None = None,
    state: int = 35,
    as_of: dt.date | str | None = None,
) -> DataFrame:
    """Curated workforce of the months from ``first`` to ``last`` (by default
    all), ``PERIODO`` first, in one job. Nothing is stored, so the result does
    not depend on earlier runs."""
    months = [
        m for m in _months(read_table(spark, root, "work_assignments")) if (first is None or m >= first) and (last is None or m <= last)
    ]
    rows = curated_workforce_months(spark, root, months, state, resolve_as_of(spark, as_of))
    return rows.select("PERIODO", *curate.WORKFORCE_COLUMNS, "DATA_INGESTAO")


def services_backfill(
    spark: SparkSession, root: str, as_of: dt.date | str | None = None, state: int = 35, out: str | None = None
) -> DataFrame:
    """Curated services of every month of ``facility_services`` that lacks
    output for ``as_of``; returns all months, ``PERIODO`` first."""
    as_of = resolve_as_of(spark, as_of)
    out = out or state_dir(spark, f"services_backfill_{state}", root)
    return _backfill(
        spark, root, out, as_of, "facility_services",
        lambda months: curated_services_months(spark, root, months, state, as_of),
        SERVICES_HISTORY_SCHEMA, curate.SERVICES_COLUMNS,
    )


def upsert_month(spark: SparkSession, history_path: str, rows: DataFrame, period: str) -> DataFrame:
    """Replace month ``period`` of a versioned history table with ``rows``
    (curated workforce without ``PERIODO``), leaving the other months untouched,
    and return the table. Readers see the old month or the new one, never an
    empty or doubled one, and running it twice gives the same table."""
    replace_parts(rows.withColumn("PERIODO", F.lit(period)), history_path, "PERIODO", [period])
    return read_version(spark, history_path, WORKFORCE_HISTORY_SCHEMA, "PERIODO").select(
        "PERIODO", *curate.WORKFORCE_COLUMNS, "DATA_INGESTAO"
    )


def _all_months_sql(select: str, joins: str) -> str:
    return f"""
WITH fac AS (
  SELECT e.PERIODO, e.CO_UNIDADE, e.NO_FANTASIA, e.NO_BAIRRO, m.NO_MUNICIPIO, m.CO_MUNICIPIO, m.CO_SIGLA_ESTADO, e.CO_CEP
  FROM facility_registry e JOIN municipality_registry m ON e.CO_MUNICIPIO_GESTOR = m.CO_MUNICIPIO
  WHERE {STATE_35_SQL}
)
{select}
{joins}
"""


PERIOD_BACKFILL_SQL = _all_months_sql(
    """SELECT a.PERIODO, a.CO_UNIDADE, a.CO_PROFISSIONAL_SUS, d.NO_PROFISSIONAL, a.CO_CBO, a.TP_SUS_NAO_SUS,
       o.DS_ATIVIDADE_PROFISSIONAL, f.NO_FANTASIA, f.NO_BAIRRO, f.NO_MUNICIPIO, f.CO_MUNICIPIO,
       f.CO_SIGLA_ESTADO, f.CO_CEP, current_date AS DATA_INGESTAO""",
    """FROM work_assignments a
JOIN fac f ON f.PERIODO = a.PERIODO AND f.CO_UNIDADE = a.CO_UNIDADE
JOIN occupation_codes o ON o.CO_CBO = a.CO_CBO
JOIN professional_registry d ON d.PERIODO = a.PERIODO AND d.CO_PROFISSIONAL_SUS = a.CO_PROFISSIONAL_SUS""",
)

SERVICES_BACKFILL_SQL = _all_months_sql(
    """SELECT s.PERIODO, s.CO_UNIDADE, s.CO_SERVICO, s.CO_CLASSIFICACAO, c.DS_CLASSIFICACAO_SERVICO, current_date AS DATA_INGESTAO""",
    """FROM facility_services s
JOIN fac f ON f.PERIODO = s.PERIODO AND f.CO_UNIDADE = s.CO_UNIDADE
JOIN service_classes c ON c.CO_SERVICO_ESPECIALIZADO = s.CO_SERVICO AND c.CO_CLASSIFICACAO_SERVICO = s.CO_CLASSIFICACAO""",
)

# The stream-curated workforce holds the same rows without the ingestion date.
ASSIGNMENT_STREAM_CURATE_SQL = "SELECT * EXCLUDE (DATA_INGESTAO) FROM (" + PERIOD_BACKFILL_SQL + ")"
