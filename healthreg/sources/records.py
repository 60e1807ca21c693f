"""Records of delimited text files, cut out in parallel.

A quoted field may hold line breaks, so a line break ends a record only outside
quotes, and a task that starts in the middle of a file cannot tell by looking.
The quotes of every block of a file are counted first. The number of quotes
before a block says whether it begins inside a field, and then each block's
records can be cut out on their own.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from healthreg.session import qualified, ship_package
from healthreg.sinks.files import file_system
from healthreg.sources.zipmembers import open_destination

BLOCK_BYTES = 32 * 2**20
# Read at once beyond a block, to complete its last record.
TAIL_BYTES = 2**16
QUOTE, LINE_FEED = ord('"'), ord("\n")


def record_ends(data: bytes, quoted: bool) -> np.ndarray:
    """Positions of the line feeds that end a record, for data that begins
    inside quotes or not."""
    found = np.frombuffer(data, np.uint8)
    feeds = np.flatnonzero(found == LINE_FEED)
    before = np.searchsorted(np.flatnonzero(found == QUOTE), feeds)
    return feeds[(before + quoted) % 2 == 0]


def block_records(source, start: int, end: int, quoted: bool) -> Iterator[bytes]:
    """The records that begin after a record's end in bytes ``start`` to ``end``
    of a file, and the first record of the file if ``start`` is 0."""
    source.seek(start)
    data = source.read(end - start)
    ends = record_ends(data, quoted)
    if start and not len(ends):
        return
    first = int(ends[0]) + 1 if start else 0
    open_ = (data.count(b'"') + quoted) % 2
    last = int(ends[-1]) + 1 if len(ends) else 0
    for a, b in zip([first, *(ends[ends >= first] + 1).tolist()], ends[ends >= first].tolist()):
        yield data[a:b]
    rest = [data[last:]]
    while more := source.read(TAIL_BYTES):
        closing = record_ends(more, bool(open_))
        if len(closing):
            rest.append(more[: int(closing[0])])
            break
        rest.append(more)
        open_ = (open_ + more.count(b'"')) % 2
    yield b"".join(rest)


def read_records(spark: SparkSession, paths: Sequence[str], encoding: str = "UTF-8") -> DataFrame:
    """(record) for every record of the files after the first, the header.
    Records keep their quotes and inner line breaks; blank ones are left out.
    ``encoding`` must write quotes and line feeds as ASCII does."""
    ship_package(spark)
    sizes = []
    for path in paths:
        fs, file = file_system(spark, path)
        sizes.append((qualified(spark, path), fs.getFileStatus(file).getLen()))
    begins = F.explode(F.sequence(F.lit(0), F.greatest("size", F.lit(1)) - 1, F.lit(BLOCK_BYTES)))
    blocks = spark.createDataFrame(sizes, "path string, size long").select("path", "size", begins.alias("start"))
    tasks = sum(max(1, -(-size // BLOCK_BYTES)) for _, size in sizes)
    dealt = blocks.repartition(tasks, "path", "start")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            quotes = []
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                filesystem, name = open_destination(path)
                with filesystem.open_input_file(name) as source:
                    source.seek(start)
                    quotes.append(source.read(BLOCK_BYTES).count(b'"'))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(quotes, pa.int64())], [*batch.schema.names, "quotes"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                filesystem, name = open_destination(row["path"])
                with filesystem.open_input_file(name) as source:
                    records = block_records(source, row["start"], min(row["start"] + BLOCK_BYTES, row["size"]), bool(row["before"] % 2))
                    if not row["start"]:
                        next(records)
                    texts = [r.rstrip(b"\r").decode(encoding) for r in records]
                    yield pa.RecordBatch.from_arrays([pa.array([t for t in texts if t], pa.string())], ["record"])

    earlier = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    counted = dealt.mapInArrow(count, "path string, size long, start long, quotes long")
    placed = counted.withColumn("before", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)))
    return placed.repartition(tasks, "path", "start").mapInArrow(cut, "record string")
