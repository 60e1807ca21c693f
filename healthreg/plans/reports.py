"""Data-quality report jobs over the registry tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from healthreg.operators import quality
from healthreg.plans._params import resolve_period
from healthreg.session import state_dir
from healthreg.sinks.tables import stage
from healthreg.sources.tables import LOOKUP_TABLES, MONTHLY_TABLES, read_month, read_table

ALL_RAW_TABLES = MONTHLY_TABLES + LOOKUP_TABLES


def state_code_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every raw managing-state value over all months and how the numeric
    state rule reads it."""
    return quality.state_code_audit(read_table(spark, root, "facility_registry"))


def postcode_quarantine(spark: SparkSession, root: str, period: str | None = None, out: str | None = None) -> DataFrame:
    """Normalise the month's facility postcodes; write quarantined rows and
    clean rows to their own tables (``<out>/quarantined``, ``<out>/clean``,
    one folder per month) and return all rows."""
    period = resolve_period(spark, root, "facility_registry", period)
    out = out or state_dir(spark, "postcodes", root)
    rows = quality.postcode_quarantine(read_month(spark, root, "facility_registry", period))
    rows = stage(rows, "postcodes")
    rows.where("QUARANTINED").write.mode("overwrite").parquet(f"{out}/quarantined/PERIODO={period}")
    rows.where("NOT QUARANTINED").write.mode("overwrite").parquet(f"{out}/clean/PERIODO={period}")
    return rows


def duplicate_row_report(spark: SparkSession, root: str) -> DataFrame:
    """Exact repeated rows per raw table and month."""
    return quality.duplicate_rows({t: read_table(spark, root, t) for t in ALL_RAW_TABLES})


def raw_table_profile(spark: SparkSession, root: str) -> DataFrame:
    """NULLs, blanks, distinct values and longest value of every text column."""
    return quality.column_profile({t: read_table(spark, root, t) for t in ALL_RAW_TABLES})


VOLUME_KEYS = {
    "facility_registry": "CO_UNIDADE",
    "work_assignments": "CO_UNIDADE",
    "professional_registry": "CO_PROFISSIONAL_SUS",
    "facility_services": "CO_UNIDADE",
}


def snapshot_volume_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows and distinct keys per monthly table and month, with the change."""
    return quality.volume({t: (read_table(spark, root, t), k) for t, k in VOLUME_KEYS.items()})


def orphan_key_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows each curation join silently drops, per month."""
    r = {t: read_table(spark, root, t) for t in ALL_RAW_TABLES}
    return quality.orphan_keys(
        r["facility_registry"],
        r["municipality_registry"],
        r["facility_services"],
        r["service_classes"],
        r["work_assignments"],
        r["occupation_codes"],
        r["professional_registry"],
    )


def service_catalog_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Service and class codes missing from the class catalogue."""
    return quality.catalog_gaps(read_table(spark, root, "facility_services"), read_table(spark, root, "service_classes"))


def unlisted_professionals(spark: SparkSession, root: str) -> DataFrame:
    """Professionals with assignments but missing from the month's listing."""
    return quality.unlisted_professionals(read_table(spark, root, "work_assignments"), read_table(spark, root, "professional_registry"))


def late_row_report(spark: SparkSession, root: str, grace_days: int = 7) -> DataFrame:
    """Rows that reached the landing zone after their month closed plus the grace period."""
    return quality.late_rows(read_table(spark, root, "work_assignments"), grace_days)


STRIP = "regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
INT_CODE = (
    "TRY_CAST(CASE WHEN regexp_matches(" + STRIP + ", '^[+-]?[0-9]+$') THEN " + STRIP + " END AS INTEGER)"
)

STATE_CODE_AUDIT_SQL = f"""
SELECT CO_ESTADO_GESTOR AS RAW_VALUE, count(*) AS ROWS,
       {INT_CODE.format(c='CO_ESTADO_GESTOR')} AS STATE_CODE,
       coalesce({INT_CODE.format(c='CO_ESTADO_GESTOR')} = 35, false) AS IN_STATE_35
FROM facility_registry GROUP BY CO_ESTADO_GESTOR
"""

POSTCODE_QUARANTINE_SQL = f"""
WITH r AS (
  SELECT PERIODO, CO_UNIDADE, CO_CEP, {STRIP.format(c='CO_CEP')} AS t
  FROM facility_registry WHERE PERIODO = (SELECT max(PERIODO) FROM facility_registry)
), n AS (
  SELECT *, CASE WHEN regexp_matches(t, '^[0-9]{{5}}-[0-9]{{3}}$') THEN replace(t, '-', '') ELSE t END AS t8 FROM r
), c AS (
  SELECT *, CASE WHEN regexp_matches(t8, '^[0-9]{{8}}$') AND t8 <> '00000000' THEN t8 END AS cep FROM n
)
SELECT PERIODO, CO_UNIDADE, CO_CEP, cep AS CEP_NORMALIZADO, cep IS NULL AS QUARANTINED,
       CASE WHEN cep IS NOT NULL THEN NULL
            WHEN CO_CEP IS NULL OR t = '' THEN 'missing'
            WHEN t8 = '00000000' THEN 'zeros' ELSE 'format' END AS REASON
FROM c
"""


def _dup_sql(table: str, monthly: bool) -> str:
    if not monthly:
        return (
            f"SELECT '{table}' AS TABLE_NAME, CAST(NULL AS VARCHAR) AS PERIODO, (SELECT count(*) FROM {table}) AS ROWS, "
            f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS DISTINCT_ROWS"
        )
    return (
        f"SELECT '{table}' AS TABLE_NAME, a.PERIODO, a.ROWS, b.DISTINCT_ROWS "
        f"FROM (SELECT PERIODO, count(*) AS ROWS FROM {table} GROUP BY PERIODO) a "
        f"JOIN (SELECT PERIODO, count(*) AS DISTINCT_ROWS FROM (SELECT DISTINCT * FROM {table}) GROUP BY PERIODO) b "
        f"ON a.PERIODO = b.PERIODO"
    )


DUPLICATE_ROW_REPORT_SQL = (
    "SELECT TABLE_NAME, PERIODO, ROWS, DISTINCT_ROWS, ROWS - DISTINCT_ROWS AS REPEATED_ROWS FROM (\n"
    + "\nUNION ALL\n".join(_dup_sql(t, t in MONTHLY_TABLES) for t in ALL_RAW_TABLES)
    + "\n)"
)

SNAPSHOT_VOLUME_REPORT_SQL = (
    "WITH v AS (\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{t}' AS TABLE_NAME, PERIODO, count(*) AS ROWS, count(DISTINCT {k}) AS KEYS FROM {t} GROUP BY PERIODO"
        for t, k in VOLUME_KEYS.items()
    )
    + "\n), i AS (SELECT *, CAST(substr(PERIODO, 1, 4) AS INTEGER) * 12 + CAST(substr(PERIODO, 5, 2) AS INTEGER) - 1 AS IDX FROM v)\n"
    "SELECT a.TABLE_NAME, a.PERIODO, a.ROWS, a.KEYS, a.ROWS - b.ROWS AS ROWS_CHANGE\n"
    "FROM i a LEFT JOIN i b ON a.TABLE_NAME = b.TABLE_NAME AND b.IDX = a.IDX - 1"
)

ORPHAN_KEY_REPORT_SQL = """
SELECT PERIODO, 'facility_municipality' AS JOIN_NAME, count(*) AS ROWS_TOTAL,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM municipality_registry m WHERE m.CO_MUNICIPIO = f.CO_MUNICIPIO_GESTOR)) AS ROWS_ORPHAN
FROM facility_registry f GROUP BY PERIODO
UNION ALL
SELECT PERIODO, 'service_class', count(*),
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM service_classes c WHERE c.CO_SERVICO_ESPECIALIZADO = s.CO_SERVICO AND c.CO_CLASSIFICACAO_SERVICO = s.CO_CLASSIFICACAO))
FROM facility_services s GROUP BY PERIODO
UNION ALL
SELECT PERIODO, 'service_facility', count(*),
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM facility_registry f WHERE f.PERIODO = s.PERIODO AND f.CO_UNIDADE = s.CO_UNIDADE))
FROM facility_services s GROUP BY PERIODO
UNION ALL
SELECT PERIODO, 'assignment_occupation', count(*),
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM occupation_codes o WHERE o.CO_CBO = a.CO_CBO))
FROM work_assignments a GROUP BY PERIODO
UNION ALL
SELECT PERIODO, 'assignment_facility', count(*),
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM facility_registry f WHERE f.PERIODO = a.PERIODO AND f.CO_UNIDADE = a.CO_UNIDADE))
FROM work_assignments a GROUP BY PERIODO
UNION ALL
SELECT PERIODO, 'assignment_professional', count(*),
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM professional_registry p WHERE p.PERIODO = a.PERIODO AND p.CO_PROFISSIONAL_SUS = a.CO_PROFISSIONAL_SUS))
FROM work_assignments a GROUP BY PERIODO
"""

SERVICE_CATALOG_GAPS_SQL = """
SELECT s.CO_SERVICO, s.CO_CLASSIFICACAO, count(*) AS ROWS, count(DISTINCT s.CO_UNIDADE) AS FACILITIES,
       coalesce(bool_or(EXISTS (SELECT 1 FROM service_classes c WHERE c.CO_SERVICO_ESPECIALIZADO = s.CO_SERVICO
            AND regexp_matches(s.CO_CLASSIFICACAO, '^[0-9]{1,2}$') AND c.CO_CLASSIFICACAO_SERVICO = lpad(s.CO_CLASSIFICACAO, 3, '0'))), false) AS PADDED_MATCH
FROM facility_services s
WHERE NOT EXISTS (SELECT 1 FROM service_classes c WHERE c.CO_SERVICO_ESPECIALIZADO = s.CO_SERVICO AND c.CO_CLASSIFICACAO_SERVICO = s.CO_CLASSIFICACAO)
GROUP BY s.CO_SERVICO, s.CO_CLASSIFICACAO
"""

UNLISTED_PROFESSIONALS_SQL = """
SELECT a.CO_PROFISSIONAL_SUS, a.PERIODO, count(*) AS ASSIGNMENTS, count(DISTINCT a.CO_UNIDADE) AS FACILITIES,
       EXISTS (SELECT 1 FROM professional_registry p WHERE p.CO_PROFISSIONAL_SUS = a.CO_PROFISSIONAL_SUS) AS LISTED_OTHER_MONTHS
FROM work_assignments a
WHERE a.CO_PROFISSIONAL_SUS IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM professional_registry p WHERE p.CO_PROFISSIONAL_SUS = a.CO_PROFISSIONAL_SUS AND p.PERIODO = a.PERIODO)
GROUP BY a.CO_PROFISSIONAL_SUS, a.PERIODO
"""

LATE_ROW_REPORT_SQL = """
WITH d AS (
  SELECT PERIODO,
         epoch_us(DT_CARGA) - epoch_us(strptime(PERIODO || '01', '%Y%m%d') + INTERVAL 1 MONTH) AS us
  FROM work_assignments
)
SELECT PERIODO, count(*) AS ROWS, count(*) FILTER (WHERE us > 7 * 86400000000) AS LATE_ROWS,
       max(us) / 86400000000.0 AS MAX_DELAY_DAYS
FROM d GROUP BY PERIODO
"""


def _profile_sql(table: str, columns: list[str], monthly: bool) -> str:
    month = "PERIODO" if monthly else "CAST(NULL AS VARCHAR)"
    parts = []
    for c in columns:
        parts.append(
            f"SELECT '{table}' AS TABLE_NAME, {month} AS PERIODO, '{c}' AS COLUMN_NAME, count(*) AS ROWS, "
            f"count(*) FILTER (WHERE {c} IS NULL) AS NULLS, "
            f"count(*) FILTER (WHERE {c} IS NOT NULL AND {STRIP.format(c=c)} = '') AS BLANKS, "
            f"count(DISTINCT {c}) AS DISTINCT_VALUES, CAST(max(length({c})) AS INTEGER) AS MAX_LENGTH "
            f"FROM {table}" + (" GROUP BY PERIODO" if monthly else "")
        )
    return "\nUNION ALL\n".join(parts)


RAW_TEXT_COLUMNS = {
    "facility_registry": ["CO_UNIDADE", "NU_UNIDADE", "NO_RAZAO_SOCIAL", "NO_FANTASIA", "NO_LOGRADOURO", "NU_ENDERECO",
                          "NO_BAIRRO", "CO_CEP", "CO_ESTADO_GESTOR", "CO_MUNICIPIO_GESTOR", "TP_UNIDADE", "DT_ATUALIZACAO"],
    "work_assignments": ["CO_UNIDADE", "CO_PROFISSIONAL_SUS", "CO_CBO", "TP_SUS_NAO_SUS", "IND_VINCULO",
                         "QT_CARGA_HORARIA_AMBULATORIAL", "QT_CARGA_HORARIA_OUTROS", "QT_CARGA_HOR_HOSP_SUS", "DT_ATUALIZACAO"],
    "professional_registry": ["CO_PROFISSIONAL_SUS", "NO_PROFISSIONAL", "CO_CNS", "DT_ATUALIZACAO"],
    "facility_services": ["CO_UNIDADE", "CO_SERVICO", "CO_CLASSIFICACAO", "TP_CARACTERISTICA", "CO_AMBULATORIAL_SUS"],
    "municipality_registry": ["CO_MUNICIPIO", "NO_MUNICIPIO", "CO_SIGLA_ESTADO", "CO_UF", "NU_AREA_KM2"],
    "occupation_codes": ["CO_CBO", "DS_ATIVIDADE_PROFISSIONAL"],
    "service_classes": ["CO_SERVICO_ESPECIALIZADO", "CO_CLASSIFICACAO_SERVICO", "DS_CLASSIFICACAO_SERVICO"],
    "population_lookup": ["co_municipio", "no_municipio", "populacao"],
}

# The expected-result SQL names the text columns of the published table layout.
RAW_TABLE_PROFILE_SQL = "\nUNION ALL\n".join(
    _profile_sql(t, cols, t in MONTHLY_TABLES) for t, cols in RAW_TEXT_COLUMNS.items()
)
