"""Aggregates that are joined back to rows with very frequent keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aggregate_for_join(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Aggregate by ``key`` for a join on ``key``.

    Spark splits the large partitions of a join only if both sides are
    shuffled for it. A plain aggregate is already partitioned by the key, so
    all rows of a frequent key would stay in one task. Grouping by the key and
    its hash gives the same groups but leaves that shuffle to the join.
    """
    return df.groupBy(key, F.hash(key).alias("_hash")).agg(*aggregates).drop("_hash")
