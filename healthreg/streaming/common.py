"""Sources, run helpers and the per-batch log pattern shared by the jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from healthreg.sinks.files import path_exists
from healthreg.sources.tables import read_table


def table_stream(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """A registry table read as a stream of new files (one Parquet dataset
    per table under ``root``)."""
    schema = read_table(spark, root, name).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = f"{root.rstrip('/')}/{name}.parquet"
    if is_directory(spark, path):
        return reader.parquet(path)
    # A table stored as one file: watch its folder, filtered to that name.
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder on its (Hadoop) file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def run_available(writer, checkpoint: str) -> None:
    """Process everything available now, then stop (restartable)."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def run_batches(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Run ``handler(batch, batch_id)`` on every available micro-batch."""
    run_available(stream.writeStream.foreachBatch(handler), checkpoint)


def write_log(df: DataFrame, path: str, batch_id: int, partition: Sequence[str] = ()) -> None:
    """Write one batch's contribution under ``batch_id``, replacing any
    earlier attempt of the same batch (a replay after a restart)."""
    out = df.withColumn("BATCH_ID", F.lit(batch_id).cast("long"))
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition, "BATCH_ID")
        .parquet(path)
    )


def read_log(spark: SparkSession, path: str, schema: str, upto: int | None = None, before: int | None = None) -> DataFrame:
    """Rows of a batch log, optionally only batches ``<= upto`` or ``< before``."""
    full = f"{schema}, BATCH_ID long"
    if not path_exists(spark, path):
        return spark.createDataFrame([], full)
    df = spark.read.schema(full).parquet(path)
    if upto is not None:
        df = df.where(F.col("BATCH_ID") <= F.lit(upto))
    if before is not None:
        df = df.where(F.col("BATCH_ID") < F.lit(before))
    return df
