"""Monthly snapshots delivered in parts: partial, corrected and damaged archives.

Every member of every archive is checked on its own. The newest sound version of
a member counts for its folder, and a month's table is the union of its members
over all folders.
"""

from __future__ import annotations

import csv
import hashlib
import io
import re
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from healthreg.session import ship_package
from healthreg.sources.archives import with_content
from healthreg.sources.zipmembers import CHUNK, RAW_TABLES, ZIP_SIGNATURE, open_archive

MEMBER_NAME = re.compile(rf"({'|'.join(RAW_TABLES)})([0-9]{{6}})\.csv")
DAMAGE = (zipfile.BadZipFile, zlib.error, EOFError, OSError, NotImplementedError, ValueError)
# Records handed to Spark at once.
RECORDS = 10_000

MEMBERS_SCHEMA = "path string, MEMBER_NAME string, TABLE_NAME string, PERIODO string, SHA256 string, PROBLEM string"


def _check(archive: zipfile.ZipFile, info: zipfile.ZipInfo) -> tuple[str | None, str | None]:
    """(SHA-256, problem) of one member; reading it to the end checks it."""
    if info.flag_bits & 1:
        return None, "encrypted"
    digest = hashlib.sha256()
    try:
        with archive.open(info) as member:
            while chunk := member.read(CHUNK):
                digest.update(chunk)
    except DAMAGE:
        return None, "damaged"
    return digest.hexdigest(), None


def delivered_members(archives: DataFrame) -> DataFrame:
    """One row per registry member of every ZIP archive, known by content, with
    its digest or its PROBLEM: 'encrypted' or 'damaged'. An archive without a
    readable directory, as when it is cut off, gives one row: 'unreadable'."""
    ship_package(archives.sparkSession)
    parts = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                with open_archive(path, content.as_py()) as source:
                    if bytes(source.read(4)) != ZIP_SIGNATURE:
                        continue
                    source.seek(0)
                    try:
                        with zipfile.ZipFile(source) as archive:
                            for info in archive.infolist():
                                if found := MEMBER_NAME.fullmatch(info.filename):
                                    rows.append((path, info.filename, *found.groups(), *_check(archive, info)))
                    except DAMAGE:
                        rows.append((path, None, None, None, None, "unreadable"))
            names = [field.split()[0] for field in MEMBERS_SCHEMA.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in (zip(*rows) if rows else [[]] * 6)], names)

    return with_content(archives).repartition(parts, "path").mapInArrow(check, MEMBERS_SCHEMA)


def current_members(archives: DataFrame, members: DataFrame) -> DataFrame:
    """The members that make up each month: per folder and name the newest sound
    version (of equally new ones that of the greatest path), and members with
    equal bytes only once."""
    sound = members.where("PROBLEM is null").join(archives.select("path", "modificationTime"), "path")
    folder = F.regexp_extract("path", r"^(.*)/[^/]*$", 1)
    newest = sound.groupBy(folder.alias("FOLDER"), "MEMBER_NAME").agg(
        F.max(F.struct("modificationTime", "path", "TABLE_NAME", "PERIODO", "SHA256")).alias("m")
    )
    return newest.groupBy("MEMBER_NAME", "m.TABLE_NAME", "m.PERIODO", "m.SHA256").agg(F.min("m.path").alias("path"))


def parse_members(archives: DataFrame, members: DataFrame, columns: dict[str, tuple[str, ...]]) -> DataFrame:
    """(TABLE_NAME, PERIODO, VALUES) for every record of ``members``: the values
    of the table's ``columns``, found by name in the header; empty fields are
    NULL. One task reads one member, as a ZIP member cannot be split."""
    ship_package(archives.sparkSession)
    parts = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    schema = "TABLE_NAME string, PERIODO string, VALUES array<string>"

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                path, name, table, period, content = (batch.column(c)[row].as_py() for c in ("path", "MEMBER_NAME", "TABLE_NAME", "PERIODO", "content"))
                with open_archive(path, content) as source, zipfile.ZipFile(source) as archive, archive.open(name) as member:
                    reader = csv.reader(io.TextIOWrapper(member, encoding="ISO-8859-1", newline=""), delimiter=";")
                    header = next(reader, [])
                    lacking = [c for c in columns[table] if c not in header]
                    if lacking:
                        raise ValueError(f"{name} of {path} lacks the column(s) {', '.join(lacking)}")
                    places = [header.index(c) for c in columns[table]]
                    values: list[list[str | None]] = []
                    for record in reader:
                        if record:
                            if len(record) != len(header):
                                raise ValueError(f"malformed record near line {reader.line_num} of {name} in {path}")
                            values.append([record[i] or None for i in places])
                        if len(values) == RECORDS:
                            yield _rows(table, period, values)
                            values = []
                    yield _rows(table, period, values)

    chosen = members.select("path", "MEMBER_NAME", "TABLE_NAME", "PERIODO").join(with_content(archives), "path")
    return chosen.repartition(parts, "path", "MEMBER_NAME").mapInArrow(parse, schema)


def _rows(table: str, period: str, values: list[list[str | None]]) -> pa.RecordBatch:
    n = len(values)
    columns = [pa.array([table] * n, pa.string()), pa.array([period] * n, pa.string()), pa.array(values, pa.list_(pa.string()))]
    return pa.RecordBatch.from_arrays(columns, ["TABLE_NAME", "PERIODO", "VALUES"])
