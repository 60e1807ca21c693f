"""Watch the landing folder and land each new monthly archive once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from healthreg.plans.landing import land_and_record
from healthreg.session import state_dir
from healthreg.sources.archives import MANIFEST_SCHEMA, read_journal, settled
from healthreg.sources.tables import read_table
from healthreg.streaming.common import run_batches, table_stream


def archive_arrival_stream(spark: SparkSession, root: str, out: str | None = None, max_files: int | None = None) -> DataFrame:
    """Land each archive of the listing as it arrives, exactly once across
    restarts, starting from the given extraction manifest; returns the
    manifest after the stream. Each micro-batch is handled like a landing
    run: done archives keep their rows, others are extracted and recorded."""
    out = out or state_dir(spark, "archive_arrival_stream", root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        land_and_record(batch.sparkSession, batch, read_table(batch.sparkSession, root, "extraction_manifest"), out)

    run_batches(table_stream(spark, root, "snapshot_archives", max_files), handle, f"{out}/_checkpoint")
    given = read_table(spark, root, "extraction_manifest")
    return settled(read_table(spark, root, "snapshot_archives"), given, read_journal(spark, f"{out}/journal"))


BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def watch_landing_folder(
    spark: SparkSession,
    folder: str,
    out: str,
    manifest: DataFrame | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Watch a landing folder (batch subfolders included) and land each new
    archive once, member by member, straight from storage; returns the
    manifest afterwards.

    The stream lists files with the ``binaryFile`` source but never reads
    their bytes into rows (the content column is dropped before landing), so
    archives of any size are handled. ``manifest`` seeds the run with
    members already extracted elsewhere.
    """
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA).option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    files = reader.load(folder)
    seed = manifest if manifest is not None else spark.createDataFrame([], MANIFEST_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        land_and_record(batch.sparkSession, batch.drop("content"), seed, out)

    run_batches(files, handle, f"{out}/_checkpoint")
    return settled(spark.createDataFrame([], BINARY_FILE_SCHEMA), seed, read_journal(spark, f"{out}/journal"))
