"""Months put together from all archives delivered for them, and archives taken
apart by state."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from healthreg.operators import curate
from healthreg.plans._params import resolve_as_of
from healthreg.session import qualified, state_dir
from healthreg.sinks.tables import stage
from healthreg.sinks.versions import replace_table
from healthreg.sources import deliveries, splitting
from healthreg.sources.archives import integrity
from healthreg.sources.tables import read_table

KEYS = ("PERIODO",)


def delivery_consolidation(
    spark: SparkSession, root: str, as_of: dt.date | str | None = None, state: int = 35, out: str | None = None
) -> DataFrame:
    """Curated workforce of every month whose seven raw tables can be put
    together from the archives in ``archive_deliveries``, ``PERIODO`` first.

    Besides, versioned tables under ``out`` tell what became of the deliveries:
    ``supply`` (the archive that supplied each member), ``set_aside`` (archives
    and members that cannot be read, and why), ``incomplete`` (months and the
    tables that they lack) and ``curated_services``.
    """
    as_of = resolve_as_of(spark, as_of)
    out = out or state_dir(spark, f"deliveries_{state}", root)
    archives = read_table(spark, root, "archive_deliveries")
    members = stage(deliveries.delivered_members(archives), "delivered-members")
    supply = stage(deliveries.current_members(archives, members), "supply")
    held = members.where("PERIODO is not null").groupBy("PERIODO").agg(F.lit(0)).select("PERIODO").join(
        supply.groupBy("PERIODO").agg(F.collect_set("TABLE_NAME").alias("tables")), "PERIODO", "left"
    )
    lacking = F.array_except(F.array(*map(F.lit, curate.REQUIRED_COLUMNS)), F.coalesce("tables", F.array().cast("array<string>")))
    incomplete = stage(held.select("PERIODO", F.array_sort(lacking).alias("LACKING")).where(F.size("LACKING") > 0), "incomplete")

    complete = supply.join(incomplete, "PERIODO", "left_anti")
    records = stage(deliveries.parse_members(archives, complete, curate.REQUIRED_COLUMNS), "delivered-records")

    def table(name: str) -> DataFrame:
        values = [F.col("VALUES")[i].alias(c) for i, c in enumerate(curate.REQUIRED_COLUMNS[name])]
        return records.where(F.col("TABLE_NAME") == name).select(*KEYS, *values)

    facilities = stage(curate.facility_municipality(table("tbEstabelecimento"), table("tbMunicipio"), state, KEYS), "facilities")
    services = curate.services(table("rlEstabServClass"), table("tbClassificacaoServico"), facilities, KEYS)
    workforce = curate.workforce(
        table("tbCargaHorariaSus"), facilities, table("tbAtividadeProfissional"), table("tbDadosProfissionalSus"), KEYS
    )
    replace_table(supply, f"{out}/supply")
    replace_table(members.where("PROBLEM is not null"), f"{out}/set_aside")
    replace_table(incomplete, f"{out}/incomplete")
    replace_table(curate.stamped(services, as_of), f"{out}/curated_services")
    return curate.stamped(workforce, as_of)


def state_archive_split(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write each sound monthly archive anew for every managing state, with the
    records that the state's curation reads, under ``<out>/archives``. Returns
    one row per member written.

    Files that are no sound monthly archives are left out and listed in the
    versioned table ``<out>/left_out``.
    """
    out = qualified(spark, out or state_dir(spark, "state_archives", root))
    archives = read_table(spark, root, "snapshot_archives")
    status = stage(integrity(archives), "integrity")
    replace_table(status.where("STATUS != 'ok'"), f"{out}/left_out")
    sound = archives.join(status.where("STATUS = 'ok'").select("path").distinct(), "path", "left_semi")
    records = stage(splitting.archive_records(sound), "archive-records")
    return stage(splitting.write_archives(splitting.records_by_state(records), f"{out}/archives"), "state-archives")
