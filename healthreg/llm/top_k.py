"""Exact nearest vectors by inner product, with the threshold algorithm.

Vectors are dealt to blocks. In a block, one list per dimension holds the
vectors in the order of that component. A query walks down all lists at once,
from the end where its own component gains most, and scores every vector it
meets for the first time. No vector further down can score more than the sum
of the current list entries times the query's components; once that bound is
below the query's k-th best score, the rest of the block is skipped.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from healthreg.session import ship_package
from healthreg.sources.tables import read_table

SCALE = 1024
K = 10
# Vectors and queries that one task compares at a time.
BLOCK_VECTORS, BLOCK_QUERIES = 16_384, 8_192
# Fewest vectors worth a block of their own when there are idle cores.
LEAST_VECTORS = 1_024
# List entries read in the first step of a walk; each step reads twice as many.
FIRST_DEPTH = 16


class SortedLists:
    """The lists of one block of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.lists = np.argsort(self.vectors, axis=0, kind="stable")
        self.values = np.take_along_axis(self.vectors, self.lists, 0)

    def search(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and scores of the ``k`` best vectors but the query's own,
        best first; of equal scores the smaller id comes first."""
        used = np.flatnonzero(query)
        weights = query[used]
        n = len(self.ids)
        seen = self.ids == query_id
        best, scores = np.zeros(0, np.int64), np.zeros(0, query.dtype)
        depth, step = 0, FIRST_DEPTH
        while depth < n:
            end = min(n, depth + step)
            # positive components read their list from the top, others from below
            rows = np.where(weights > 0, n - 1 - np.arange(depth, end)[:, None], np.arange(depth, end)[:, None])
            met = np.zeros(n, bool)
            met[self.lists[rows, used] if len(used) else np.arange(n)] = True
            new = np.flatnonzero(met & ~seen)
            seen |= met
            best = np.concatenate([best, new])
            scores = np.concatenate([scores, self.vectors[new] @ query])
            top = np.lexsort((best, -scores))[:k]
            best, scores = best[top], scores[top]
            bound = (self.values[rows[-1], used] * weights).sum()
            # a vector further down may still equal the bound and have a smaller id
            if not len(used) or len(best) == k and scores[-1] > bound or seen.all():
                break
            depth, step = end, 2 * step
        return best, scores


def _whole(vectors: pd.Series) -> np.ndarray:
    """Integer components, as floats where these hold all scores exactly."""
    values = np.stack(vectors.to_numpy()).astype(np.int64)
    largest = float(np.abs(values).max(initial=0))
    return values.astype(np.float64) if largest**2 * values.shape[1] < 2**53 else values


def _each(n: int) -> Column:
    """One row for each number below ``n``."""
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))


def top_k(vectors: DataFrame, queries: DataFrame, k: int = K) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every query.

    Both inputs have ``vec_id`` and ``embedding``; components x count as
    floor(1024 x). Returns (query_id, rank, vec_id, score), ranks from 1, ties
    to the smaller ``vec_id``; a query with fewer candidates has fewer rows. A
    vector of a query's own id is no candidate. Vectors that are NULL, empty or
    hold a NULL or non-finite component take no part, and vectors are compared
    with those of equal length only. Repeated rows count once.
    """
    spark = vectors.sparkSession
    ship_package(spark)

    def usable(df: DataFrame) -> DataFrame:
        whole = F.transform("embedding", lambda x: F.floor(F.lit(SCALE) * x.cast("double")).cast("long"))
        finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
        df = df.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite)
        return df.select("vec_id", whole.alias("v"), F.size("embedding").alias("length")).distinct()

    candidates, asked = usable(vectors), usable(queries)
    n, m = vectors.count(), queries.count()
    cores = spark.sparkContext.defaultParallelism
    blocks = max(-(-n // BLOCK_VECTORS), min(cores, n // LEAST_VECTORS), 1)
    parts = max(-(-m // BLOCK_QUERIES), 1)

    # every block of vectors meets every part of the queries once
    left = candidates.select(
        "vec_id", "v", "length", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"), _each(parts).alias("part")
    )
    right = asked.select(
        "vec_id", "v", "length", _each(blocks).alias("block"), F.pmod(F.xxhash64("vec_id"), F.lit(parts)).alias("part")
    )

    def search(found: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(found) and len(asked):
            both = _whole(pd.concat([found["v"], asked["v"]]))
            lists = SortedLists(found["vec_id"].to_numpy(), both[: len(found)])
            for query_id, query in zip(asked["vec_id"], both[len(found) :]):
                best, scores = lists.search(query_id, query, k)
                rows.append((np.full(len(best), query_id), lists.ids[best], scores.astype(np.int64)))
        columns = [np.concatenate(c) for c in zip(*rows)] if rows else [np.zeros(0, np.int64)] * 3
        return pd.DataFrame(dict(zip(["query_id", "vec_id", "score"], columns)))

    keys = ["length", "block", "part"]
    partial = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = partial.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 10 nearest vectors for every hundredth vector of the table."""
    vectors = read_table(spark, root, "embeddings")
    return top_k(vectors, vectors.where(F.col("vec_id") % 100 == 0))
