"""The curation's intermediate steps as jobs of their own.

Each step of the curated tables can be run and inspected separately: the
state filter, every join, the typed form of the workforce, the raw member
scan of a landed month and the curated CSV output read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from healthreg.operators import curate
from healthreg.plans import curation, landing
from healthreg.plans._params import resolve_as_of, resolve_period
from healthreg.plans.serving import STRIP_SQL, stored_text
from healthreg.session import state_dir
from healthreg.sinks.contracts import CURATED_ESTABELECIMENTOS, CURATED_SERVICOS, conform, value_violates
from healthreg.sinks.files import write_curated
from healthreg.sinks.tables import read_csv_rows
from healthreg.sources import archives as arch
from healthreg.sources.tables import read_month, read_table


def state_filter(spark: SparkSession, root: str, period: str | None = None, state: int = 35) -> DataFrame:
    """Facility rows of the month whose managing state reads as ``state``."""
    period = resolve_period(spark, root, "facility_registry", period)
    return curate.in_state(read_month(spark, root, "facility_registry", period), state)


def service_class_join(spark: SparkSession, root: str, period: str | None = None) -> DataFrame:
    """The month's facility services with their class description (two-column key)."""
    period = resolve_period(spark, root, "facility_services", period)
    s = read_month(spark, root, "facility_services", period).select("CO_UNIDADE", "CO_SERVICO", "CO_CLASSIFICACAO")
    c = read_table(spark, root, "service_classes")
    joined = s.join(c, (s["CO_SERVICO"] == c["CO_SERVICO_ESPECIALIZADO"]) & (s["CO_CLASSIFICACAO"] == c["CO_CLASSIFICACAO_SERVICO"]))
    return joined.select("CO_UNIDADE", "CO_SERVICO", "CO_CLASSIFICACAO", "DS_CLASSIFICACAO_SERVICO")


def service_facility_join(spark: SparkSession, root: str, period: str | None = None, state: int = 35) -> DataFrame:
    """Classed services restricted to in-state facilities (a join, not a filter)."""
    period = resolve_period(spark, root, "facility_services", period)
    fac = curation.in_state_facilities(spark, root, period, state)
    return curate.services(read_month(spark, root, "facility_services", period), read_table(spark, root, "service_classes"), fac)


def assignment_occupation_join(spark: SparkSession, root: str, period: str | None = None) -> DataFrame:
    """The month's work assignments with the occupation description."""
    period = resolve_period(spark, root, "work_assignments", period)
    a = read_month(spark, root, "work_assignments", period).select("CO_UNIDADE", "CO_PROFISSIONAL_SUS", "CO_CBO", "TP_SUS_NAO_SUS")
    return a.join(read_table(spark, root, "occupation_codes").select("CO_CBO", "DS_ATIVIDADE_PROFISSIONAL"), "CO_CBO").select(
        "CO_UNIDADE", "CO_PROFISSIONAL_SUS", "CO_CBO", "TP_SUS_NAO_SUS", "DS_ATIVIDADE_PROFISSIONAL"
    )


def assignment_facility_join(spark: SparkSession, root: str, period: str | None = None, state: int = 35) -> DataFrame:
    """Assignments with occupation, restricted to in-state facilities, with
    the facility's name and location columns."""
    period = resolve_period(spark, root, "work_assignments", period)
    fac = curation.in_state_facilities(spark, root, period, state)
    return assignment_occupation_join(spark, root, period).join(fac, "CO_UNIDADE").select(
        "CO_UNIDADE", "CO_PROFISSIONAL_SUS", "CO_CBO", "TP_SUS_NAO_SUS", "DS_ATIVIDADE_PROFISSIONAL",
        "NO_FANTASIA", "NO_BAIRRO", "NO_MUNICIPIO", "CO_MUNICIPIO", "CO_SIGLA_ESTADO", "CO_CEP",
    )


def assignment_professional_join(spark: SparkSession, root: str, period: str | None = None, state: int = 35) -> DataFrame:
    """The previous step with the professional's name: the curated
    workforce before the ingestion date is added."""
    period = resolve_period(spark, root, "work_assignments", period)
    prof = read_month(spark, root, "professional_registry", period).select("CO_PROFISSIONAL_SUS", "NO_PROFISSIONAL")
    return assignment_facility_join(spark, root, period, state).join(prof, "CO_PROFISSIONAL_SUS").select(*curate.WORKFORCE_COLUMNS)


def schema_conform(
    spark: SparkSession, root: str, period: str | None = None, as_of: dt.date | str | None = None
) -> DataFrame:
    """The month's curated workforce typed by the serving schema, with
    ``VIOLATES`` marking rows the schema would reject (their values that
    do not parse are NULL in the typed columns)."""
    wf = stored_text(curation.curated_workforce(spark, root, period, 35, as_of))
    bad = F.lit(False)
    for f in CURATED_ESTABELECIMENTOS.fields:
        bad = bad | value_violates(f, F.col(f.name))
    flagged = wf.withColumn("VIOLATES", bad)
    return conform(flagged, CURATED_ESTABELECIMENTOS, keep=("VIOLATES",))


def snapshot_csv_scan(spark: SparkSession, root: str, table: str = "tbEstabelecimento", out: str | None = None) -> DataFrame:
    """Land the newest month whose archives are sound (once) and read one of
    its raw tables by header, as ISO-8859-1 text."""
    out = out or state_dir(spark, "landing", root)
    listing = read_table(spark, root, "snapshot_archives").withColumn("PERIODO", arch.name_period_col())
    periods = sorted((r[0] for r in listing.select("PERIODO").distinct().collect() if r[0]), reverse=True)
    for period in periods:  # most often the newest month is sound, and no other archive is opened
        month = listing.where(F.col("PERIODO") == period).drop("PERIODO")
        if arch.integrity(month).where("STATUS != 'ok'").isEmpty():
            return landing.read_raw_month(spark, landing.land_month(spark, month, period, out))[table]
    raise FileNotFoundError("no sound monthly archive in the landing listing")


def curated_csv_sink(spark: SparkSession, root: str, period: str | None = None, as_of: dt.date | str | None = None, out: str | None = None) -> DataFrame:
    """Write the month's curated services as CSV files in a folder of their own
    (replacing that month's output only) and read them back by position."""
    period = resolve_period(spark, root, "facility_services", period)
    as_of = resolve_as_of(spark, as_of)
    out = out or state_dir(spark, "curated_csv", root)
    path = write_curated(curation.curated_services(spark, root, period, 35, as_of), out, "curated_servicos", period)
    return read_csv_rows(spark, path, CURATED_SERVICOS)


STATE_FILTER_SQL = f"""
SELECT * FROM facility_registry e
WHERE PERIODO = (SELECT max(PERIODO) FROM facility_registry) AND {curation.STATE_35_SQL}
"""

SERVICE_CLASS_JOIN_SQL = """
SELECT s.CO_UNIDADE, s.CO_SERVICO, s.CO_CLASSIFICACAO, c.DS_CLASSIFICACAO_SERVICO
FROM facility_services s
JOIN service_classes c ON s.CO_SERVICO = c.CO_SERVICO_ESPECIALIZADO AND s.CO_CLASSIFICACAO = c.CO_CLASSIFICACAO_SERVICO
WHERE s.PERIODO = (SELECT max(PERIODO) FROM facility_services)
"""

SERVICE_FACILITY_JOIN_SQL = f"WITH {curation.SERVICES_CTE}\nSELECT * EXCLUDE (DATA_INGESTAO) FROM sv"

ASSIGNMENT_OCCUPATION_JOIN_SQL = """
SELECT a.CO_UNIDADE, a.CO_PROFISSIONAL_SUS, a.CO_CBO, a.TP_SUS_NAO_SUS, o.DS_ATIVIDADE_PROFISSIONAL
FROM work_assignments a JOIN occupation_codes o ON a.CO_CBO = o.CO_CBO
WHERE a.PERIODO = (SELECT max(PERIODO) FROM work_assignments)
"""

ASSIGNMENT_FACILITY_JOIN_SQL = f"""
WITH {curation.WORKFORCE_CTE}
SELECT a.CO_UNIDADE, a.CO_PROFISSIONAL_SUS, a.CO_CBO, a.TP_SUS_NAO_SUS, o.DS_ATIVIDADE_PROFISSIONAL,
       f.NO_FANTASIA, f.NO_BAIRRO, f.NO_MUNICIPIO, f.CO_MUNICIPIO, f.CO_SIGLA_ESTADO, f.CO_CEP
FROM work_assignments a
JOIN occupation_codes o ON a.CO_CBO = o.CO_CBO
JOIN wf_fac f ON a.CO_UNIDADE = f.CO_UNIDADE
WHERE a.PERIODO = (SELECT p FROM wf_period)
"""

ASSIGNMENT_PROFESSIONAL_JOIN_SQL = f"WITH {curation.WORKFORCE_CTE}\nSELECT * EXCLUDE (DATA_INGESTAO) FROM wf"

_STRIP = STRIP_SQL


def _typed(f) -> str:
    col = _STRIP.format(c=f.name)
    if f.kind == "integer":
        return f"CASE WHEN regexp_matches({col}, '^[+-]?[0-9]+$') THEN TRY_CAST({col} AS INTEGER) END AS {f.name}"
    if f.kind == "date":
        return f.name
    return f"{col} AS {f.name}"


def _bad(f) -> str:
    col = _STRIP.format(c=f.name)
    if f.kind == "integer":
        return f"({f.name} IS NOT NULL AND NOT (regexp_matches({col}, '^[+-]?[0-9]+$') AND TRY_CAST({col} AS INTEGER) IS NOT NULL))"
    if f.kind == "date":
        return "false"
    return f"({f.name} IS NOT NULL AND length(rtrim({col})) > {f.length})"


SCHEMA_CONFORM_SQL = (
    f"WITH {curation.WORKFORCE_CTE}\nSELECT "
    + ", ".join(_typed(f) for f in CURATED_ESTABELECIMENTOS.fields)
    + ", "
    + " OR ".join(_bad(f) for f in CURATED_ESTABELECIMENTOS.fields)
    + " AS VIOLATES FROM wf"
)

CURATED_CSV_SINK_SQL = (
    f"WITH {curation.SERVICES_CTE}\nSELECT "
    + ", ".join(_STRIP.format(c=c) + f" AS {c}" for c in curate.SERVICES_COLUMNS)
    + ", strftime(DATA_INGESTAO, '%Y-%m-%d') AS DATA_INGESTAO FROM sv"
)
