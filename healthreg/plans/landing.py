"""Landing the monthly archives and the monthly refresh built on them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from healthreg.functions.periods import default_period
from healthreg.operators import curate
from healthreg.plans._params import resolve_as_of
from healthreg.session import qualified, state_dir
from healthreg.sinks.contracts import CURATED_ESTABELECIMENTOS, CURATED_SERVICOS, count_violating_rows
from healthreg.sinks.files import path_exists, write_curated
from healthreg.sinks.jdbc import refresh_jdbc
from healthreg.sinks.tables import create_table, load_checked, loaded_label, read_csv_rows, stage
from healthreg.sources import archives as arch
from healthreg.sources.delimited import read_delimited, with_line_breaks
from healthreg.sources.tables import read_table


def archive_integrity_check(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Classify every file of the landing listing as a sound monthly archive
    or a file to quarantine, and record the quarantined ones in a table
    (``<out>/quarantine``) so that extraction never touches them."""
    out = out or state_dir(spark, "landing", root)
    result = stage(arch.integrity(read_table(spark, root, "snapshot_archives")), "integrity")
    result.where(F.col("STATUS") != "ok").write.mode("overwrite").parquet(f"{out}/quarantine")
    return result


def pending_periods(spark: SparkSession, root: str) -> DataFrame:
    """Monthly archives present in the landing listing whose extraction is
    not complete according to the extraction manifest."""
    return arch.pending(read_table(spark, root, "snapshot_archives"), read_table(spark, root, "extraction_manifest"))


def land_and_record(spark: SparkSession, archives: DataFrame, manifest: DataFrame, out: str) -> DataFrame:
    """Land the archives that neither ``manifest`` nor an earlier run calls
    complete under ``<out>/members``, and return the manifest afterwards.

    ``<out>/journal`` gets an entry as soon as an archive has landed whole, so
    after a stop the next run extracts only the rest."""
    out = qualified(spark, out)
    done = arch.complete_archives(archives, manifest).select("path").union(arch.read_journal(spark, f"{out}/journal").select("ARCHIVE_PATH"))
    arch.land(archives.join(done.distinct(), "path", "left_anti"), f"{out}/members", f"{out}/journal")
    return stage(arch.settled(archives, manifest, arch.read_journal(spark, f"{out}/journal")), "manifest")


def snapshot_landing(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Extract every pending monthly archive into per-month folders, once,
    and return the manifest after the run. A rerun after a stop extracts
    only the archives that had not landed whole."""
    out = out or state_dir(spark, "landing", root)
    return land_and_record(spark, read_table(spark, root, "snapshot_archives"), read_table(spark, root, "extraction_manifest"), out)


def snapshot_schema_check(spark: SparkSession, root: str) -> DataFrame:
    """Header and record shape of every archive member against the columns
    the curation needs (missing and extra names, records, malformed records)."""
    return arch.member_shapes(read_table(spark, root, "snapshot_archives"), curate.REQUIRED_COLUMNS)


# Serving tables of a refresh, by the argument that names them.
SERVING_TABLES = {"services_table": "CURATED_SERVICOS", "workforce_table": "CURATED_ESTABELECIMENTOS"}


class UnsoundArchives(ValueError):
    """A month's archives are corrupt or unsafe, or lack a table; nothing was curated."""


class RefreshRejected(RuntimeError):
    """A serving table was not replaced because its rows violate its schema."""

    def __init__(self, report: list[tuple]):
        super().__init__(f"serving tables kept their previous rows: {report}")
        self.report = report


def land_month(spark: SparkSession, archives: DataFrame, period: str, out: str) -> dict[str, list[str]]:
    """Land one month's archives under ``<out>/members``, unless an earlier run
    did and all their members are still there. Returns the paths of every raw
    table's members; of those with equal bytes, as when a month is delivered
    twice, only one."""
    out = qualified(spark, out)
    paths = sorted(r[0] for r in archives.select("path").collect())

    def recorded():
        landed = arch.read_journal(spark, f"{out}/journal").where(F.col("ARCHIVE_PATH").isin(paths))
        return landed.orderBy("ARCHIVE_PATH").collect()

    def path_of(entry) -> str:
        return arch.member_path(f"{out}/members", entry.ARCHIVE_PATH, period, entry.MEMBER_NAME)

    entries = recorded()
    lost = {e.ARCHIVE_PATH for e in entries if not path_exists(spark, path_of(e))}
    missing = [p for p in paths if p in lost or all(e.ARCHIVE_PATH != p for e in entries)]
    if missing:
        arch.land(archives.where(F.col("path").isin(missing)), f"{out}/members", f"{out}/journal")
        entries = recorded()
    members = {}
    for table in curate.REQUIRED_COLUMNS:
        by_content = {e.SHA256: path_of(e) for e in reversed(entries) if e.MEMBER_NAME == f"{table}{period}.csv"}
        members[table] = sorted(by_content.values())
    return members


def read_raw_month(spark: SparkSession, members: dict[str, list[str]]) -> dict[str, DataFrame]:
    """The seven raw tables of a month, each the union of its members, read by
    header as ISO-8859-1 text. A table without any member and a missing required
    column raise before anything is curated; a record with too few or too many
    fields fails the job that reads it."""
    lacking = [table for table in curate.REQUIRED_COLUMNS if not members[table]]
    if lacking:
        raise UnsoundArchives(f"no archive of the month holds {', '.join(lacking)}")
    broken = with_line_breaks(spark, [path for paths in members.values() for path in paths])
    tables = {}
    for table, required in curate.REQUIRED_COLUMNS.items():
        for path in members[table]:
            multiline = path.rsplit("/", 1)[1] in broken
            df = read_delimited(spark, path, sep=";", encoding="ISO-8859-1", required=required, multiline=multiline, strict=True)
            tables[table] = tables[table].unionByName(df, allowMissingColumns=True) if table in tables else df
    return tables


def monthly_refresh(
    spark: SparkSession,
    root: str,
    period: str | None = None,
    as_of: dt.date | str | None = None,
    state: int = 35,
    out: str | None = None,
    services_table: str = "CURATED_SERVICOS",
    workforce_table: str = "CURATED_ESTABELECIMENTOS",
    jdbc_url: str | None = None,
    jdbc_properties: dict[str, str] | None = None,
    catalog_tables: bool = True,
) -> DataFrame:
    """Take one month from its landing archives to curated CSV files and
    refreshed serving tables; return one report row per serving table.

    Serving tables are Spark catalog tables (``catalog_tables``) and, when
    ``jdbc_url`` is given, database tables of the same names refreshed
    through Spark's JDBC writer (truncate, then load); both are refreshed
    only from rows that all fit the schema.

    ``period`` defaults to three calendar months before ``as_of`` (the run
    date), and ``as_of`` is the one ingestion date of the whole run. The
    month's archives are checked first: a corrupt or unsafe one fails the run
    before anything is written; other files named for the month are ignored.
    Archives are landed once (a rerun skips those whose members the landing
    folder still holds), members delivered twice count once, the curated tables are written as
    CSV replacing only this month's folders, and each serving table is
    replaced only when all its rows fit the schema; otherwise it keeps its
    rows and its report row says ``LOADED = false``.
    """
    as_of = resolve_as_of(spark, as_of)
    period = period or default_period(as_of)
    out = out or state_dir(spark, "refresh", root)
    listing = read_table(spark, root, "snapshot_archives")
    month = listing.where(arch.name_period_col() == F.lit(period))
    checks = arch.integrity(month).where("STATUS != 'not_archive'").select("path", "STATUS").collect()
    if not checks:
        raise FileNotFoundError(f"no archive for period {period} in the landing listing")
    unsound = [(r.path, r.STATUS) for r in checks if r.STATUS in ("corrupt", "unsafe")]
    if unsound:
        raise UnsoundArchives(f"archives of {period} cannot be used: {unsound}")
    paths = sorted(r.path for r in checks)

    raw = read_raw_month(spark, land_month(spark, month.where(F.col("path").isin(paths)), period, out))

    facilities = curate.facility_municipality(raw["tbEstabelecimento"], raw["tbMunicipio"], state)
    facilities = stage(facilities, "facilities")  # shared by both outputs; computed once
    outputs = {
        "curated_servicos": (
            curate.stamped(curate.services(raw["rlEstabServClass"], raw["tbClassificacaoServico"], facilities), as_of),
            CURATED_SERVICOS,
            services_table,
        ),
        "curated_estabelecimentos": (
            curate.stamped(
                curate.workforce(raw["tbCargaHorariaSus"], facilities, raw["tbAtividadeProfissional"], raw["tbDadosProfissionalSus"]),
                as_of,
            ),
            CURATED_ESTABELECIMENTOS,
            workforce_table,
        ),
    }
    # every curated file is written and validated before any table is touched
    checked = []
    for name, (df, contract, table) in outputs.items():
        folder = write_curated(df, f"{out}/curated", name, period)
        text = read_csv_rows(spark, folder, contract)
        checked.append((contract, table, text, text.count(), count_violating_rows(text, contract)))
    report = []
    for contract, table, text, rows, bad in checked:
        if bad == 0:
            if catalog_tables:
                create_table(spark, table, contract, f"{out}/tables/{table.lower()}")
                load_checked(spark, text, table, contract, label=period)
            if jdbc_url:
                refresh_jdbc(text, jdbc_url, table, contract, jdbc_properties)
        report.append((contract.name, period, rows, bad, bad == 0))
    return spark.createDataFrame(
        report, "TABLE_NAME string, PERIODO string, ROWS_CURATED bigint, ROWS_VIOLATING bigint, LOADED boolean"
    )


def run_monthly_refresh(spark: SparkSession, root: str, **kwargs) -> DataFrame:
    """Scheduler entry point: like :func:`monthly_refresh`, but the run ends
    in failure (raises :class:`RefreshRejected`) when a table was rejected."""
    report = monthly_refresh(spark, root, **kwargs)
    rows = [tuple(r) for r in report.collect()]
    if not all(r[4] for r in rows):
        raise RefreshRejected(rows)
    return report


def refresh_latest_month(
    spark: SparkSession, root: str, as_of: dt.date | str | None = None, out: str | None = None, **kwargs
) -> DataFrame:
    """Catch-up refresh of the newest month whose archives are all sound.

    Months are tried newest first by archive name; only the candidate
    month's archives are opened, and a month with an unsound archive is
    skipped before anything is written for it. Months older than the one that a
    serving table holds are not tried: they would replace newer rows.
    """
    held = [loaded_label(spark, kwargs.get(name, table)) or "" for name, table in SERVING_TABLES.items()]
    listing = read_table(spark, root, "snapshot_archives")
    periods = sorted({r[0] for r in listing.select(arch.name_period_col()).distinct().collect() if r[0]}, reverse=True)
    for period in periods:
        if period < max(held):
            raise UnsoundArchives(f"no month from {max(held)} on, which the serving tables hold, has only sound archives")
        try:
            return monthly_refresh(spark, root, period=period, as_of=as_of, out=out, **kwargs)
        except UnsoundArchives:
            continue
    raise FileNotFoundError("no sound monthly archive in the landing listing")


PENDING_PERIODS_SQL = """
WITH named AS (
  SELECT path, regexp_extract(path, '([^/]*)$', 1) AS name FROM snapshot_archives
),
archives AS (
  SELECT path, substr(name, 19, 6) AS PERIODO FROM named
  WHERE regexp_matches(lower(name), '^registry_snapshot_[0-9]{6}\\.zip$')
),
expected AS (
  SELECT a.path, a.PERIODO, t.tbl || a.PERIODO || '.csv' AS member
  FROM archives a CROSS JOIN (VALUES ('tbEstabelecimento'), ('tbMunicipio'), ('tbCargaHorariaSus'),
       ('tbAtividadeProfissional'), ('tbDadosProfissionalSus'), ('rlEstabServClass'),
       ('tbClassificacaoServico')) AS t(tbl)
)
SELECT DISTINCT e.PERIODO, e.path AS ARCHIVE_PATH
FROM expected e
WHERE NOT EXISTS (
  SELECT 1 FROM extraction_manifest m
  WHERE m.ARCHIVE_PATH = e.path AND m.MEMBER_NAME = e.member AND m.DT_CONCLUSAO IS NOT NULL
)
"""
