"""Snapshot archives in the landing folder, as a table of files.

The input is a DataFrame with ``path`` and ``content`` columns, the shape of
``spark.read.format("binaryFile")``. Names and manifests are handled with
DataFrame operations; only opening a ZIP needs Python, done per archive
inside ``mapInPandas`` tasks, with archives spread over tasks by path.
"""

from __future__ import annotations

import datetime as dt
import re
import zipfile
import zlib

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from healthreg.session import ship_package
from healthreg.sinks.files import path_exists
from healthreg.sinks.tables import stage
from healthreg.sources import zipmembers as zm

INTEGRITY_SCHEMA = "path string, PERIODO string, STATUS string, N_MEMBERS int"
MANIFEST_SCHEMA = "PERIODO string, ARCHIVE_PATH string, MEMBER_NAME string, QT_LINHAS bigint, DT_CONCLUSAO timestamp"
JOURNAL_SCHEMA = MANIFEST_SCHEMA + ", SHA256 string"
SHAPE_SCHEMA = (
    "ARCHIVE_PATH string, MEMBER_NAME string, TABLE_NAME string, MISSING array<string>, "
    "EXTRA array<string>, RECORDS bigint, BAD_RECORDS bigint"
)


def file_name_col(path: str = "path"):
    """The last segment of a path column."""
    return F.regexp_extract(F.col(path), r"([^/]*)$", 1)


def name_period_col(path: str = "path"):
    """Six digits after 'registry_snapshot_' in the file name, else NULL."""
    p = F.regexp_extract(file_name_col(path), r"registry_snapshot_([0-9]{6})", 1)
    return F.when(p != "", p)


def batch_col(path: str = "path"):
    """The folder holding the archive (its landing batch)."""
    return F.regexp_extract(F.col(path), r"([^/]*)/[^/]*$", 1)


def expected_members_col(period):
    """The seven member names a month's archive must hold."""
    return F.array(*[F.concat(F.lit(t), period, F.lit(".csv")) for t in zm.RAW_TABLES])


def with_content(archives: DataFrame) -> DataFrame:
    """(path, content); content is NULL for a listing without bytes, in
    which case tasks read each archive from storage by its path."""
    content = F.col("content") if "content" in archives.columns else F.lit(None).cast("binary")
    return archives.select("path", content.alias("content"))


def _by_archive(archives: DataFrame) -> DataFrame:
    ship_package(archives.sparkSession)
    n = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return archives.repartition(n, "path")


def integrity(archives: DataFrame) -> DataFrame:
    """Classify every file: ok, incomplete, unsafe, corrupt or not_archive."""

    def classify(batches):
        for pdf in batches:
            rows = []
            for path, content in zip(pdf["path"], pdf["content"]):
                period = zm.period_of(path)
                status, n, _ = zm.inspect(content, period, path)
                rows.append((path, period, status, n))
            out = pd.DataFrame(rows, columns=["path", "PERIODO", "STATUS", "N_MEMBERS"])
            out["N_MEMBERS"] = pd.array(out["N_MEMBERS"], dtype="Int32")
            yield out

    return _by_archive(with_content(archives)).mapInPandas(classify, INTEGRITY_SCHEMA)


def latest_records(manifest: DataFrame) -> DataFrame:
    """One manifest row per (archive, member): the one landed last."""
    best = F.max(F.struct("DT_CONCLUSAO", "QT_LINHAS", "PERIODO")).alias("b")
    return manifest.groupBy("ARCHIVE_PATH", "MEMBER_NAME").agg(best).select(
        "b.PERIODO", "ARCHIVE_PATH", "MEMBER_NAME", "b.QT_LINHAS", "b.DT_CONCLUSAO"
    )


def complete_archives(archives: DataFrame, manifest: DataFrame) -> DataFrame:
    """Archives (path, PERIODO) whose manifest holds all seven members of
    their month, each at least once with a completion time."""
    a = archives.select("path", name_period_col().alias("PERIODO")).where(F.col("PERIODO").isNotNull())
    expected = a.select("path", F.explode(expected_members_col(F.col("PERIODO"))).alias("member"))
    landed = manifest.where(F.col("DT_CONCLUSAO").isNotNull()).select("ARCHIVE_PATH", "MEMBER_NAME")
    missing = expected.join(
        landed,
        (expected["path"] == landed["ARCHIVE_PATH"]) & (expected["member"] == landed["MEMBER_NAME"]),
        "left_anti",
    )
    return a.join(missing.select("path"), "path", "left_anti")


def pending(archives: DataFrame, manifest: DataFrame) -> DataFrame:
    """Monthly archives (by name: registry_snapshot_yyyyMM.zip, any case)
    whose extraction is not complete. Content is not inspected."""
    named = archives.select("path").where(file_name_col().rlike(r"(?i)^registry_snapshot_[0-9]{6}\.zip$"))
    done = complete_archives(named, manifest)
    return named.join(done, "path", "left_anti").select(name_period_col().alias("PERIODO"), F.col("path").alias("ARCHIVE_PATH"))


def read_journal(spark: SparkSession, journal: str) -> DataFrame:
    """The members that landing runs recorded, one row each, with the digests
    of their contents."""
    if not path_exists(spark, journal):
        return spark.createDataFrame([], JOURNAL_SCHEMA)
    return spark.read.schema(JOURNAL_SCHEMA).json(journal)


def settled(archives: DataFrame, manifest: DataFrame, landed: DataFrame) -> DataFrame:
    """The manifest after a run: what was ``landed``, and the latest records of
    archives that ``manifest`` calls complete or that are not in the listing."""
    named = [field.split()[0] for field in MANIFEST_SCHEMA.split(", ")]
    done = complete_archives(archives, manifest).select("path").union(landed.select("ARCHIVE_PATH")).distinct()
    latest = latest_records(manifest.select(named).unionByName(landed.select(named)))
    return latest.join(done, latest["ARCHIVE_PATH"] == done["path"], "left_semi").unionByName(
        latest.join(archives.select("path"), latest["ARCHIVE_PATH"] == archives["path"], "left_anti").join(
            done, latest["ARCHIVE_PATH"] == done["path"], "left_anti"
        )
    )


def _entry(period: str, path: str, member: str, records: int, digest: str) -> dict:
    now = dt.datetime.now(dt.timezone.utc).isoformat(timespec="microseconds")
    return {"PERIODO": period, "ARCHIVE_PATH": path, "MEMBER_NAME": member, "QT_LINHAS": int(records), "DT_CONCLUSAO": now, "SHA256": digest}


def land(archives: DataFrame, dest: str, journal: str) -> None:
    """Extract every monthly archive of the listing into ``dest``.

    A member lands under ``dest/<batch folder>/<PERIODO>/<MEMBER_NAME>``. Once
    all members of an archive are in place, its file is added to ``journal``, so
    a run that stops half way has recorded what it finished. Archives that
    cannot be read, or hold a member whose name would leave the destination,
    write nothing and are not recorded; files that are not ZIP archives are
    ignored. Input is never deleted.
    """
    named = with_content(archives).select("path", "content", name_period_col().alias("PERIODO"), batch_col().alias("BATCH"))
    todo = named.where(F.col("PERIODO").isNotNull())

    def extract(batches):
        for pdf in batches:
            for path, content, period, batch in zip(pdf["path"], pdf["content"], pdf["PERIODO"], pdf["BATCH"]):
                status, _, _ = zm.inspect(content, period, path)
                if status not in ("ok", "incomplete"):
                    continue
                target = f"{dest.rstrip('/')}/{batch}" if batch else dest
                members = zm.land_members(content, period, target, path)
                zm.record_archive(journal, path, [_entry(period, path, *member) for member in members])
            yield pdf[["path"]]

    if "content" in archives.columns:
        _by_archive(todo).mapInPandas(extract, "path string").write.format("noop").mode("overwrite").save()
    else:
        land_by_member(todo.drop("content"), dest, journal)


STAGED_SCHEMA = "path string, PERIODO string, BATCH string, MEMBER_NAME string, TMP string, QT_LINHAS bigint, SHA256 string, OK boolean"


def land_by_member(todo: DataFrame, dest: str, journal: str) -> None:
    """Land archives read in place from storage, one member per task.

    1. Per archive: directory-level checks; unreadable or unsafe archives
       (and files that are not archives) drop out here.
    2. Per member: stream it to a temporary name; zipfile verifies its
       checksum as it reads.
    3. Per archive: move its members into place and record it when all of them
       verified, otherwise remove the temporary files. So an archive lands whole
       or not at all.
    """
    spark = todo.sparkSession
    ship_package(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))

    def members(batches):
        for pdf in batches:
            rows = []
            for path, period, batch in zip(pdf["path"], pdf["PERIODO"], pdf["BATCH"]):
                status, names = zm.list_members(path, period)
                if status == "readable":
                    rows += [(path, period, batch, n) for n in names]
            yield pd.DataFrame(rows, columns=["path", "PERIODO", "BATCH", "MEMBER_NAME"])

    def target(batch):
        return f"{dest.rstrip('/')}/{batch}" if batch else dest

    def extract(batches):
        for pdf in batches:
            rows = [
                (path, period, batch, member, *zm.stage_member(path, member, period, target(batch)))
                for path, period, batch, member in zip(pdf["path"], pdf["PERIODO"], pdf["BATCH"], pdf["MEMBER_NAME"])
            ]
            yield pd.DataFrame(rows, columns=[field.split()[0] for field in STAGED_SCHEMA.split(", ")]).astype({"QT_LINHAS": "int64", "OK": "bool"})

    def commit(archive: pd.DataFrame) -> pd.DataFrame:
        sound = bool(archive["OK"].all())
        for row in archive.itertuples():
            zm.commit_member(row.TMP, row.MEMBER_NAME, row.PERIODO, target(row.BATCH), sound)
        if sound:
            path = archive["path"].iloc[0]
            entries = [_entry(row.PERIODO, path, row.MEMBER_NAME, row.QT_LINHAS, row.SHA256) for row in archive.itertuples()]
            zm.record_archive(journal, path, entries)
        return archive[["path"]]

    listed = todo.repartition(parts, "path").mapInPandas(members, "path string, PERIODO string, BATCH string, MEMBER_NAME string")
    staged = stage(listed.repartition(parts, "path", "MEMBER_NAME").mapInPandas(extract, STAGED_SCHEMA), "landing-members")
    staged.groupBy("path").applyInPandas(commit, "path string").write.format("noop").mode("overwrite").save()


def member_path(dest: str, archive_path: str, period: str, member: str) -> str:
    """Where a landed member lives: ``dest/<batch folder>/<period>/<member>``."""
    batch = archive_path.rstrip("/").rsplit("/", 2)[-2] if archive_path.count("/") >= 2 else ""
    base = f"{dest.rstrip('/')}/{batch}" if batch else dest.rstrip("/")
    return f"{base}/{period}/{member}"


def _shape_row(path: str, name: str, raw, required: dict[str, tuple[str, ...]]) -> tuple:
    table = re.sub(r"([0-9]{6})?\.csv$", "", name, flags=re.IGNORECASE)
    header, records, bad = zm.member_shape(raw)
    need = required.get(table, ())
    missing = sorted(c for c in need if c not in header)
    extra = sorted({c for c in header if c not in need})
    return (path, name, table, missing, extra, records, bad)


def _shape_frame(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(
        rows, columns=["ARCHIVE_PATH", "MEMBER_NAME", "TABLE_NAME", "MISSING", "EXTRA", "RECORDS", "BAD_RECORDS"]
    ).astype({"RECORDS": "int64", "BAD_RECORDS": "int64"})


def member_shapes(archives: DataFrame, required: dict[str, tuple[str, ...]]) -> DataFrame:
    """Header and record shape of every .csv member of every readable ZIP.

    With the bytes in the listing, one task per archive; with a listing read
    by path, one task per member, each streaming its member from storage.
    """
    if "content" not in archives.columns:
        return _member_shapes_in_place(archives.select("path"), required)

    def shapes(batches):
        for pdf in batches:
            rows = []
            for path, content in zip(pdf["path"], pdf["content"]):
                status, _, names = zm.inspect(content, zm.period_of(path), path)
                if status in ("not_archive", "corrupt"):
                    continue
                with zm.open_archive(path, content) as source, zipfile.ZipFile(source) as z:
                    for name in names:
                        if name.lower().endswith(".csv"):
                            with z.open(name) as raw:
                                rows.append(_shape_row(path, name, raw, required))
            yield _shape_frame(rows)

    return _by_archive(with_content(archives)).mapInPandas(shapes, SHAPE_SCHEMA)


def _member_shapes_in_place(listing: DataFrame, required: dict[str, tuple[str, ...]]) -> DataFrame:
    ship_package(listing.sparkSession)
    parts = int(listing.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))

    def members(batches):
        for pdf in batches:
            rows = []
            for path in pdf["path"]:
                status, names = zm.list_members(path, zm.period_of(path))
                if status in ("readable", "unsafe"):
                    rows += [(path, n) for n in names if n.lower().endswith(".csv")]
            yield pd.DataFrame(rows, columns=["path", "MEMBER_NAME"])

    def shapes(batches):
        for pdf in batches:
            rows = []
            for path, name in zip(pdf["path"], pdf["MEMBER_NAME"]):
                try:
                    with zm.open_archive(path, None) as source, zipfile.ZipFile(source) as z, z.open(name) as raw:
                        rows.append(_shape_row(path, name, raw, required))
                except (zipfile.BadZipFile, zlib.error, EOFError, OSError, RuntimeError):
                    continue  # a member that cannot be read has no shape to report
            yield _shape_frame(rows)

    listed = listing.repartition(parts, "path").mapInPandas(members, "path string, MEMBER_NAME string")
    return listed.repartition(parts, "path", "MEMBER_NAME").mapInPandas(shapes, SHAPE_SCHEMA)
