"""Approximate answers that stay cheap over the full history.

Sketches are built with Spark's mergeable aggregates (HyperLogLog++ and
quantile summaries), so partial results combine across partitions and a hot
group never needs its rows in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from healthreg.functions.codes import hours, state_prefix
from healthreg.operators.analytics import HOURS_COLUMNS

# Relative standard deviation of the distinct-count sketch: 1% keeps every
# estimate well inside a 5% error bound.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error about 1 / accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def distinct_professionals(assignments: DataFrame) -> DataFrame:
    """Estimated distinct professionals per state (code prefix) and month."""
    rows = assignments.where(F.col("CO_UNIDADE").isNotNull() & F.col("CO_PROFISSIONAL_SUS").isNotNull())
    return rows.groupBy(state_prefix("CO_UNIDADE").alias("STATE"), "PERIODO").agg(
        F.approx_count_distinct("CO_PROFISSIONAL_SUS", DISTINCT_RSD).cast("long").alias("PROFESSIONALS_EST")
    )


# HLL sketch size: 2^14 registers, relative standard error about 0.8%.
SKETCH_LG_K = 14


def professional_sketches(assignments: DataFrame) -> DataFrame:
    """One mergeable HyperLogLog sketch of professional codes per state and
    month. Sketches of different months can be unioned later (for example
    distinct professionals over a year) without touching the rows again."""
    rows = assignments.where(F.col("CO_UNIDADE").isNotNull() & F.col("CO_PROFISSIONAL_SUS").isNotNull())
    return rows.groupBy(state_prefix("CO_UNIDADE").alias("STATE"), "PERIODO").agg(
        F.hll_sketch_agg("CO_PROFISSIONAL_SUS", SKETCH_LG_K).alias("SKETCH")
    )


def sketch_estimates(sketches: DataFrame) -> DataFrame:
    """Distinct-count estimates from stored sketches."""
    return sketches.select("STATE", "PERIODO", F.hll_sketch_estimate("SKETCH").cast("long").alias("PROFESSIONALS_EST"))


def hours_quantiles(assignments: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of weekly hours per assignment,
    per occupation, with the exact row count."""
    total = hours(HOURS_COLUMNS[0]) + hours(HOURS_COLUMNS[1]) + hours(HOURS_COLUMNS[2])
    rows = assignments.where(F.col("CO_CBO").isNotNull()).select("CO_CBO", total.alias("h"))
    q = F.percentile_approx("h", [0.5, 0.9], QUANTILE_ACCURACY)
    return rows.groupBy("CO_CBO").agg(F.count(F.lit(1)).alias("ROWS"), q.alias("q")).select(
        "CO_CBO", "ROWS", F.col("q")[0].cast("int").alias("P50"), F.col("q")[1].cast("int").alias("P90")
    )


def heavy_hitters(assignments: DataFrame, share: float = 0.01) -> DataFrame:
    """Facilities holding at least ``share`` of a month's assignment rows.

    Counts per (month, facility) are exact and combined map-side, so a
    facility with a third of all rows is reduced to one partial count per
    task before the shuffle; the month totals come from the same counts.
    """
    per = assignments.groupBy("PERIODO", "CO_UNIDADE").agg(F.count(F.lit(1)).alias("c"))
    totals = per.groupBy("PERIODO").agg(F.sum("c").alias("N"))
    hits = per.where(F.col("CO_UNIDADE").isNotNull()).join(totals, "PERIODO")
    return hits.where(F.col("c") >= F.lit(share) * F.col("N")).select("PERIODO", "CO_UNIDADE", F.col("c").alias("ROWS_EST"))


def stratified_sample(assignments: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Every assignment of the professionals chosen in each state stratum.

    A professional is chosen when a 64-bit hash of (seed, stratum, code),
    mapped to [0, 1), falls below ``fraction``: the choice depends only on
    those three, so it holds across months and reruns, and each professional
    is an independent Bernoulli draw.
    """
    state = state_prefix("CO_UNIDADE")
    h = F.xxhash64(F.lit(seed), state, F.col("CO_PROFISSIONAL_SUS"))
    u = F.shiftrightunsigned(h, 11) / F.lit(float(2**53))
    rows = assignments.where(F.col("CO_PROFISSIONAL_SUS").isNotNull()).withColumn("STATE", state)
    return rows.where(u < F.lit(fraction)).select("STATE", *assignments.columns)
