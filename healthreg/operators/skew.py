"""Shuffles that keep tasks small: for large inputs and for very frequent keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from healthreg.sinks.files import file_system

# Bytes of Parquet files whose rows one task groups.
GROUPED_BYTES = 16 * 1024 * 1024


def partitions_for(rows: DataFrame) -> int:
    """Into how many partitions ``rows`` are shuffled: as many as the session
    sets, and more when the files behind them are large."""
    spark, size = rows.sparkSession, 0
    for path in rows.inputFiles():
        fs, file = file_system(spark, path)
        size += fs.getFileStatus(file).getLen()
    return max(int(spark.conf.get("spark.sql.shuffle.partitions", "200")), -(-size // GROUPED_BYTES))


def gathered(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` with equal ``keys`` in one partition, for aggregates by these and
    further columns.

    An aggregate of nearly distinct rows gains nothing from combining them
    before the shuffle, but holds all rows of a file split in memory for it. It
    finds rows gathered by its keys in place, and the number of partitions grows
    with the input, so a task's memory does not.
    """
    partitions = partitions_for(rows)
    if partitions > int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")):
        return rows.repartition(partitions, *keys)
    return rows.repartition(*keys)


def aggregate_for_join(df: DataFrame, keys: str | list[str], *aggregates: Column) -> DataFrame:
    """Aggregate by ``keys`` for a join on them.

    Spark splits the large partitions of a join only if both sides are shuffled
    for it. A plain aggregate is already partitioned by the keys, so all rows of
    a large hospital would stay in one task. Grouping by the keys and their hash
    gives the same groups but leaves that shuffle to the join.
    """
    names = [keys] if isinstance(keys, str) else keys
    return df.groupBy(*names, F.hash(*names).alias("_hash")).agg(*aggregates).drop("_hash")
