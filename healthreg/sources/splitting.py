"""Splitting national archives into one archive per managing state.

Records keep their bytes: they are cut out of the members, dealt to the states
that need them, and joined again in their old order.
"""

from __future__ import annotations

import csv
import hashlib
import uuid
import zipfile
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from healthreg.operators.curate import state_code
from healthreg.session import ship_package
from healthreg.sources.archives import with_content
from healthreg.sources.zipmembers import CHUNK, RAW_TABLES, expected_members, file_name, open_archive, open_destination, period_of

# The columns that decide which states need a record; the other tables go to all.
KEYS = {
    "tbEstabelecimento": ("CO_UNIDADE", "CO_ESTADO_GESTOR"),
    "tbCargaHorariaSus": ("CO_UNIDADE", "CO_PROFISSIONAL_SUS"),
    "rlEstabServClass": ("CO_UNIDADE",),
    "tbDadosProfissionalSus": ("CO_PROFISSIONAL_SUS",),
}
KEY_COLUMNS = ("CO_UNIDADE", "CO_PROFISSIONAL_SUS", "CO_ESTADO_GESTOR")
# Records handed to Spark at once.
RECORDS = 10_000

RECORD_SCHEMA = (
    "path string, PERIODO string, TABLE_NAME string, POSITION long, RECORD binary, "
    + ", ".join(f"{c} string" for c in KEY_COLUMNS)
)
REPORT_SCHEMA = "PERIODO string, ARCHIVE_PATH string, STATE int, MEMBER_NAME string, RECORDS bigint, SHA256 string"


def raw_records(member: BinaryIO) -> Iterator[bytes]:
    """The records of a delimited file with their line ends; quoted fields may
    hold line breaks. Blank lines between records are no records."""
    held: list[bytes] = []
    quoted = False
    for line in member:
        held.append(line)
        quoted ^= line.count(b'"') % 2 == 1
        if not quoted:
            record = b"".join(held)
            held = []
            if record.strip(b"\r\n"):
                yield record
    if held:
        yield b"".join(held)


def _fields(record: bytes) -> list[str]:
    return next(csv.reader([record.decode("ISO-8859-1")], delimiter=";"), [])


def archive_records(archives: DataFrame) -> DataFrame:
    """Every record of the seven tables of sound monthly archives, as its bytes
    with its keys. POSITION 0 is the header, which is empty if the file is."""
    ship_package(archives.sparkSession)
    parts = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    names = [field.split()[0] for field in RECORD_SCHEMA.split(", ")]

    def batch_of(path: str, period: str, table: str, rows: list[tuple]) -> pa.RecordBatch:
        position, record, *keys = zip(*rows)
        same = [pa.array([value] * len(rows), pa.string()) for value in (path, period, table)]
        columns = [*same, pa.array(position, pa.int64()), pa.array(record, pa.binary()), *(pa.array(k, pa.string()) for k in keys)]
        return pa.RecordBatch.from_arrays(columns, names)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                period = period_of(path)
                with open_archive(path, content.as_py()) as source, zipfile.ZipFile(source) as archive:
                    for table, name in zip(RAW_TABLES, expected_members(period)):
                        with archive.open(name) as member:
                            records = raw_records(member)
                            header = next(records, b"")
                            columns = _fields(header)
                            places = {c: columns.index(c) for c in KEYS.get(table, ())}
                            rows: list[tuple] = [(0, header, None, None, None)]
                            for position, record in enumerate(records, 1):
                                fields = _fields(record) if places else []
                                rows.append((position, record, *(fields[places[c]] or None if c in places else None for c in KEY_COLUMNS)))
                                if len(rows) == RECORDS:
                                    yield batch_of(path, period, table, rows)
                                    rows = []
                            if rows:
                                yield batch_of(path, period, table, rows)

    return with_content(archives).repartition(parts, "path").mapInArrow(cut, RECORD_SCHEMA)


def records_by_state(records: DataFrame) -> DataFrame:
    """The records with each STATE whose curation reads them. Facilities and
    professionals count for a state if any archive of the month says so."""
    facilities = records.where("TABLE_NAME = 'tbEstabelecimento' and POSITION > 0").withColumn("STATE", state_code()).where("STATE is not null")
    units = facilities.where("CO_UNIDADE is not null").select("PERIODO", "CO_UNIDADE", "STATE").distinct()
    at_units = records.where("TABLE_NAME in ('tbCargaHorariaSus', 'rlEstabServClass') and POSITION > 0").join(units, ["PERIODO", "CO_UNIDADE"])
    staff = at_units.where("CO_PROFISSIONAL_SUS is not null").select("PERIODO", "CO_PROFISSIONAL_SUS", "STATE").distinct()
    people = records.where("TABLE_NAME = 'tbDadosProfissionalSus' and POSITION > 0").join(staff, ["PERIODO", "CO_PROFISSIONAL_SUS"])
    common = records.where((F.col("POSITION") == 0) | ~F.col("TABLE_NAME").isin(*KEYS))
    everywhere = common.join(facilities.select("PERIODO", "STATE").distinct(), "PERIODO")
    columns = ("path", "PERIODO", "STATE", "TABLE_NAME", "POSITION", "RECORD")
    parts = [part.select(*columns) for part in (facilities, at_units, people, everywhere)]
    return parts[0].union(parts[1]).union(parts[2]).union(parts[3])


def archive_place(dest: str, path: str, period: str, state: int) -> str:
    """Where a state's version of an archive lies; archives of different folders
    may have equal names."""
    folder = hashlib.sha256(path.encode("utf-8")).hexdigest()[:12]
    return f"{dest.rstrip('/')}/STATE={state}/{period}/{folder}/{file_name(path)}"


def write_archives(records: DataFrame, dest: str) -> DataFrame:
    """Write one ZIP archive under ``dest`` per archive and state; one row for
    each of its members. A task writes one record after the other, so an archive
    of any size fits; it appears under its name once it is whole."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        report: list[tuple] = []
        archive = member = output = digest = current = temporary = None
        count = 0

        def end_member() -> None:
            if member is not None:
                member.close()
                path, period, state, table = current
                report.append((period, path, state, f"{table}{period}.csv", count, digest.hexdigest()))

        def end_archive() -> None:
            if archive is not None:
                archive.close()
                output.close()
                filesystem, final = open_destination(archive_place(dest, current[0], current[1], current[2]))
                filesystem.move(temporary, final)

        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("path", "PERIODO", "STATE", "TABLE_NAME")]
            for *key, position, record in zip(*columns, batch.column("POSITION").to_pylist(), batch.column("RECORD").to_pylist()):
                if key != current:
                    end_member()
                    if current is None or key[:3] != current[:3]:
                        end_archive()
                        filesystem, final = open_destination(archive_place(dest, key[0], key[1], key[2]))
                        folder = final.rsplit("/", 1)[0]
                        filesystem.create_dir(folder, recursive=True)
                        temporary = f"{folder}/.{uuid.uuid4().hex}"
                        output = filesystem.open_output_stream(temporary, buffer_size=CHUNK)
                        archive = zipfile.ZipFile(output, "w", zipfile.ZIP_DEFLATED)
                    entry = zipfile.ZipInfo(f"{key[3]}{key[1]}.csv")
                    entry.compress_type = zipfile.ZIP_DEFLATED
                    member, digest, count, current = archive.open(entry, "w", force_zip64=True), hashlib.sha256(), 0, key
                member.write(record)
                digest.update(record)
                count += position > 0
        end_member()
        end_archive()
        fields = [field.split() for field in REPORT_SCHEMA.split(", ")]
        types = {"string": pa.string(), "int": pa.int32(), "bigint": pa.int64()}
        values = zip(*report) if report else [[]] * len(fields)
        yield pa.RecordBatch.from_arrays([pa.array(v, types[t]) for v, (_, t) in zip(values, fields)], [name for name, _ in fields])

    order = ["path", "PERIODO", "STATE", "TABLE_NAME", "POSITION"]
    return records.repartition("path", "STATE").sortWithinPartitions(*order).mapInArrow(write, REPORT_SCHEMA)
