"""Typed serving tables: schema checks, all-or-nothing refresh, population load."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from healthreg.functions.codes import strip_ws
from healthreg.plans import curation
from healthreg.plans._params import resolve_as_of, resolve_period
from healthreg.session import state_dir
from healthreg.sinks.contracts import CURATED_ESTABELECIMENTOS, CURATED_SERVICOS, POPULACAO, violations
from healthreg.sinks.files import write_curated
from healthreg.sinks.tables import create_table, load_csv, replace_contents
from healthreg.sources.delimited import read_delimited
from healthreg.sources.tables import read_table


def stored_text(df: DataFrame) -> DataFrame:
    """Text columns without outer white space, as the curated CSV stores them."""
    return df.select(*[strip_ws(c).alias(c) if t == "string" else F.col(c) for c, t in df.dtypes])


def schema_violations(
    spark: SparkSession,
    root: str,
    period: str | None = None,
    as_of: dt.date | str | None = None,
) -> DataFrame:
    """Every value of the month's curated workforce that the typed serving
    schema would reject, one row per value, identified by its row's
    facility, professional and occupation codes."""
    period = resolve_period(spark, root, "work_assignments", period)
    wf = stored_text(curation.curated_workforce(spark, root, period, 35, as_of))
    return violations(wf, CURATED_ESTABELECIMENTOS, carry=("CO_UNIDADE", "CO_PROFISSIONAL_SUS", "CO_CBO"))


def serving_table_refresh(
    spark: SparkSession,
    root: str,
    period: str | None = None,
    as_of: dt.date | str | None = None,
    out: str | None = None,
    table: str = "CURATED_SERVICOS",
) -> DataFrame:
    """Write the month's curated services as CSV, load that CSV into the typed
    serving table, replacing all its rows, and return the table.

    The CSV is written first (in parallel, one folder per period); the load
    reads it back, binds columns by position and validates every row before
    the table is touched. A violation raises and the table keeps its rows.
    """
    period = resolve_period(spark, root, "facility_services", period)
    as_of = resolve_as_of(spark, as_of)
    out = out or state_dir(spark, "serving", root)
    folder = write_curated(curation.curated_services(spark, root, period, 35, as_of), f"{out}/curated", "curated_servicos", period)
    create_table(spark, table, CURATED_SERVICOS, f"{out}/tables/{table.lower()}")
    return load_csv(spark, folder, table, CURATED_SERVICOS)


def population_rows(text: DataFrame) -> DataFrame:
    """Population text rows ready for typing: the code '#N/A' becomes NULL
    and the name loses its outer white space. Bound by position."""
    code, name, pop = text.columns[:3]
    return text.select(
        F.when(F.col(code) != F.lit("#N/A"), F.col(code)).alias("CO_MUNICIPIO"),
        strip_ws(name).alias("NO_MUNICIPIO"),
        F.col(pop).alias("POPULACAO"),
    )


def load_population(spark: SparkSession, text: DataFrame, table: str = "POPULACAO", location: str | None = None) -> DataFrame:
    """Load population text rows into the typed table ``table``, creating it
    from its declared schema when absent. Any violating row fails the load
    and leaves the table's earlier rows unchanged."""
    create_table(spark, table, POPULACAO, location)
    return replace_contents(spark, population_rows(text), table, POPULACAO)


def load_population_csv(spark: SparkSession, path: str, table: str = "POPULACAO", location: str | None = None) -> DataFrame:
    """Same as :func:`load_population`, reading the comma file with its lower-case header."""
    text = read_delimited(spark, path, sep=",", required=("co_municipio", "no_municipio", "populacao"))
    return load_population(spark, text.select("co_municipio", "no_municipio", "populacao"), table, location)


def population_table_load(spark: SparkSession, root: str, out: str | None = None, table: str = "POPULACAO") -> DataFrame:
    """Load the population lookup of ``root`` into the typed table ``table``."""
    out = out or state_dir(spark, "serving", root)
    text = read_table(spark, root, "population_lookup").select("co_municipio", "no_municipio", "populacao")
    return load_population(spark, text, table, f"{out}/tables/{table.lower()}")


STRIP_SQL = "regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


def _violation_sql(f) -> str:
    if f.kind in ("varchar", "char"):
        bad = f"length(rtrim({f.name})) > {f.length}"
    else:
        bad = f"NOT (regexp_matches({f.name}, '^[+-]?[0-9]+$') AND TRY_CAST({f.name} AS INTEGER) IS NOT NULL)"
    return (
        f"SELECT CO_UNIDADE, CO_PROFISSIONAL_SUS, CO_CBO, '{f.name}' AS COLUMN_NAME, {f.name} AS BAD_VALUE "
        f"FROM stored WHERE {f.name} IS NOT NULL AND {bad}"
    )


SCHEMA_VIOLATIONS_SQL = (
    f"WITH {curation.WORKFORCE_CTE},\nstored AS (SELECT "
    + ", ".join(STRIP_SQL.format(c=f.name) + f" AS {f.name}" for f in CURATED_ESTABELECIMENTOS.fields if f.kind != "date")
    + " FROM wf)\n"
    + "\nUNION ALL\n".join(_violation_sql(f) for f in CURATED_ESTABELECIMENTOS.fields if f.kind != "date")
)

SERVING_TABLE_REFRESH_SQL = f"""
WITH {curation.SERVICES_CTE}
SELECT {STRIP_SQL.format(c='CO_UNIDADE')} AS CO_UNIDADE,
       TRY_CAST({STRIP_SQL.format(c='CO_SERVICO')} AS INTEGER) AS CO_SERVICO,
       TRY_CAST({STRIP_SQL.format(c='CO_CLASSIFICACAO')} AS INTEGER) AS CO_CLASSIFICACAO,
       {STRIP_SQL.format(c='DS_CLASSIFICACAO_SERVICO')} AS DS_CLASSIFICACAO_SERVICO,
       DATA_INGESTAO
FROM sv
"""

POPULATION_TABLE_LOAD_SQL = f"""
SELECT TRY_CAST(NULLIF(co_municipio, '#N/A') AS INTEGER) AS CO_MUNICIPIO,
       {STRIP_SQL.format(c='no_municipio')} AS NO_MUNICIPIO,
       TRY_CAST(populacao AS INTEGER) AS POPULACAO
FROM population_lookup
"""

__all__ = [
    "load_population",
    "load_population_csv",
    "population_table_load",
    "schema_violations",
    "serving_table_refresh",
]
