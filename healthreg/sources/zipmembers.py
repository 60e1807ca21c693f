"""Per-archive helpers that run inside Spark tasks.

A ZIP archive cannot be split, so each archive is handled by one task; its
members are streamed, never loaded whole. Spark distributes the archives,
repartitioned by path so that different archives land on different tasks.
"""

from __future__ import annotations

import csv
import hashlib
import io
import json
import re
import uuid
import zipfile
import zlib

from pyarrow import fs as pafs

# The seven raw tables of a monthly snapshot, each delivered as a member
# named table + yyyyMM + '.csv'.
RAW_TABLES = (
    "tbEstabelecimento",
    "tbMunicipio",
    "tbCargaHorariaSus",
    "tbAtividadeProfissional",
    "tbDadosProfissionalSus",
    "rlEstabServClass",
    "tbClassificacaoServico",
)

ZIP_SIGNATURE = b"PK\x03\x04"
ARCHIVE_NAME = re.compile(r"registry_snapshot_([0-9]{6})\.zip$", re.IGNORECASE)
PERIOD_IN_NAME = re.compile(r"registry_snapshot_([0-9]{6})")
CHUNK = 1 << 20


def expected_members(period: str | None) -> list[str]:
    """The seven member names a month's archive must hold."""
    return [f"{t}{period}.csv" for t in RAW_TABLES] if period else []


def file_name(path: str) -> str:
    """The last segment of a path."""
    return path.rstrip("/").rsplit("/", 1)[-1]


def period_of(path: str) -> str | None:
    """The six digits after 'registry_snapshot_' in the file name."""
    m = PERIOD_IN_NAME.search(file_name(path))
    return m.group(1) if m else None


def unsafe_name(name: str) -> bool:
    """True when extracting ``name`` would leave the destination folder."""
    if name.startswith(("/", "\\")) or re.match(r"^[A-Za-z]:", name):
        return True
    return any(part == ".." for part in re.split(r"[/\\]", name))


def open_archive(path: str, content: bytes | None):
    """A seekable file object over an archive: its bytes when the listing
    carries them, otherwise the file itself, opened from storage by path (so
    archives larger than a row can hold are read in place)."""
    if content is not None:
        return io.BytesIO(content)
    filesystem, p = open_destination(path)
    return filesystem.open_input_file(p)


def inspect(content, period: str | None, path: str | None = None) -> tuple[str, int | None, list[str]]:
    """(status, member count, member names) of one file.

    Status, the first that applies: not_archive, corrupt (unreadable
    directory or a member failing its checksum), unsafe, incomplete, ok.
    ``content`` is the file's bytes, or None to read it from ``path``.
    """
    try:
        source = open_archive(path, content) if content is not None or path else None
    except OSError:
        return "not_archive", None, []
    if source is None:
        return "not_archive", None, []
    with source:
        head = source.read(4)
        source.seek(0)
        if bytes(head) != ZIP_SIGNATURE:
            return "not_archive", None, []
        return _inspect_zip(source, period)


def _inspect_zip(source, period: str | None) -> tuple[str, int | None, list[str]]:
    try:
        with zipfile.ZipFile(source) as z:
            infos = z.infolist()
            for info in infos:
                with z.open(info) as member:
                    while member.read(CHUNK):
                        pass
    except (zipfile.BadZipFile, zlib.error, EOFError, OSError, RuntimeError, ValueError):  # RuntimeError: encrypted
        return "corrupt", None, []
    names = [i.filename for i in infos]
    if any(unsafe_name(n) for n in names):
        return "unsafe", len(names), names
    if not period or not set(expected_members(period)) <= set(names):
        return "incomplete", len(names), names
    return "ok", len(names), names


class RecordCounter:
    """Counts CSV records in a byte stream, honouring quoted line breaks."""

    def __init__(self) -> None:
        self.in_quotes = False
        self.records = 0
        self.pending = False  # bytes seen since the last record end

    def feed(self, chunk: bytes) -> None:
        pieces = chunk.split(b"\n")
        for i, piece in enumerate(pieces):
            if piece.count(b'"') % 2:
                self.in_quotes = not self.in_quotes
            if piece.strip(b"\r"):
                self.pending = True
            if i < len(pieces) - 1 and not self.in_quotes:
                if self.pending:
                    self.records += 1
                self.pending = False

    def total(self) -> int:
        return self.records + (1 if self.pending else 0)


def member_shape(raw, encoding: str = "ISO-8859-1", sep: str = ";") -> tuple[list[str], int, int]:
    """(header names, records after the header, records whose field count
    differs from the header's) of a delimited member stream."""
    text = io.TextIOWrapper(raw, encoding=encoding, newline="")
    reader = csv.reader(text, delimiter=sep, quotechar='"', doublequote=True)
    header = next(reader, [])
    records = bad = 0
    for row in reader:
        if not row:
            continue
        records += 1
        if len(row) != len(header):
            bad += 1
    return header, records, bad


def open_destination(dest: str):
    """(pyarrow filesystem, base path) for a folder URI or local path."""
    if dest.startswith("file:"):
        return pafs.LocalFileSystem(), re.sub(r"^file:(//)?", "", dest)
    if "://" in dest:
        return pafs.FileSystem.from_uri(dest)
    return pafs.LocalFileSystem(), dest


def land_members(content, period: str, dest: str, path: str | None = None):
    """Stream every member of an archive to ``dest/period/name``.

    Each member is written under a temporary name and moved into place once
    complete, so a reader never sees half a member; a retried task simply
    rewrites the same bytes. Yields (member name, records after the header,
    SHA-256 of its bytes).
    """
    filesystem, base = open_destination(dest)
    folder = f"{base.rstrip('/')}/{period}"
    filesystem.create_dir(folder, recursive=True)
    with open_archive(path, content) as source, zipfile.ZipFile(source) as z:
        for info in z.infolist():
            if info.is_dir():
                continue
            final = f"{folder}/{info.filename}"
            parent = final.rsplit("/", 1)[0]
            if parent != folder:
                filesystem.create_dir(parent, recursive=True)
            tmp = f"{parent}/.landing-{uuid.uuid4().hex}"
            with z.open(info) as src, filesystem.open_output_stream(tmp) as out:
                records, digest = copy_member(src, out)
            filesystem.move(tmp, final)
            yield info.filename, records, digest


def copy_member(source, out) -> tuple[int, str]:
    """Copy a member; returns its records after the header and its SHA-256."""
    counter, digest = RecordCounter(), hashlib.sha256()
    while chunk := source.read(CHUNK):
        counter.feed(chunk)
        digest.update(chunk)
        out.write(chunk)
    return max(counter.total() - 1, 0), digest.hexdigest()


def record_archive(journal: str, archive_path: str, entries: list[dict]) -> None:
    """Write the journal's file on one archive, once all its members are in
    place: one JSON line for each. A retried task writes the same file again."""
    filesystem, folder = open_destination(journal)
    filesystem.create_dir(folder, recursive=True)
    tmp = f"{folder}/.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(tmp) as out:
        out.write("".join(json.dumps(entry) + "\n" for entry in entries).encode("utf-8"))
    filesystem.move(tmp, f"{folder}/{hashlib.sha256(archive_path.encode('utf-8')).hexdigest()}.json")


def list_members(path: str, period: str | None) -> tuple[str, list[str]]:
    """Directory-level check of an archive read in place: (status, member
    names), with status not_archive, corrupt (directory unreadable), unsafe
    or readable. Member checksums are verified later, while extracting."""
    try:
        source = open_archive(path, None)
    except OSError:
        return "not_archive", []
    with source:
        if bytes(source.read(4)) != ZIP_SIGNATURE:
            return "not_archive", []
        source.seek(0)
        try:
            with zipfile.ZipFile(source) as z:
                names = [i.filename for i in z.infolist() if not i.is_dir()]
        except (zipfile.BadZipFile, OSError, RuntimeError, ValueError):
            return "corrupt", []
    if any(unsafe_name(n) for n in names):
        return "unsafe", names
    return "readable", names


def stage_member(path: str, member: str, period: str, dest: str) -> tuple[str, int, str | None, bool]:
    """Stream one member to a temporary name beside its final place. Returns
    (temporary path, records after the header, SHA-256, checksum ok)."""
    filesystem, base = open_destination(dest)
    folder = f"{base.rstrip('/')}/{period}"
    final = f"{folder}/{member}"
    parent = final.rsplit("/", 1)[0]
    filesystem.create_dir(parent, recursive=True)
    tmp = f"{parent}/.landing-{uuid.uuid4().hex}"
    try:
        with open_archive(path, None) as source, zipfile.ZipFile(source) as z, z.open(member) as src:
            with filesystem.open_output_stream(tmp) as out:
                records, digest = copy_member(src, out)
    except (zipfile.BadZipFile, zlib.error, EOFError, OSError, RuntimeError):
        return tmp, 0, None, False
    return tmp, records, digest, True


def commit_member(tmp: str, member: str, period: str, dest: str, keep: bool) -> None:
    """Move a staged member into place, or remove the temporary file this
    run wrote when its archive is not landed. A retried task finds the
    temporary file already gone and has nothing left to do."""
    filesystem, base = open_destination(dest)
    if filesystem.get_file_info(tmp).type == pafs.FileType.NotFound:
        return
    if keep:
        filesystem.move(tmp, f"{base.rstrip('/')}/{period}/{member}")
    else:
        filesystem.delete_file(tmp)
