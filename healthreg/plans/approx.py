"""Approximate and sampling jobs over the work assignments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from healthreg.operators import approx
from healthreg.session import state_dir
from healthreg.sinks.versions import read_version, replace_parts
from healthreg.sources.tables import read_table

SKETCH_SCHEMA = T.StructType(
    [
        T.StructField("STATE", T.StringType()),
        T.StructField("SKETCH", T.BinaryType()),
        T.StructField("CONTENT", T.StringType()),
        T.StructField("PERIODO", T.StringType()),
    ]
)


def approx_distinct_professionals(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Estimated distinct professionals per state and month (within 5%).

    Sketches are kept per state and month under ``<out>/sketches``, with a
    checksum of the month's rows. A run sketches the months, of any age, whose
    checksum has changed, and answers from the stored sketches.
    """
    out = out or state_dir(spark, "professional_sketches", root)
    target = f"{out}/sketches"
    wa = read_table(spark, root, "work_assignments")
    content = F.sum(F.xxhash64("CO_UNIDADE", "CO_PROFISSIONAL_SUS").cast("decimal(38, 0)")).cast("string")
    current = dict(wa.groupBy("PERIODO").agg(content).collect())  # one row a month
    stored = dict(read_version(spark, target, SKETCH_SCHEMA, "PERIODO").select("PERIODO", "CONTENT").distinct().collect())
    changed = [month for month, mark in current.items() if stored.get(month) != mark]
    if changed:
        rows = wa.where(F.col("PERIODO").isin(changed))
        marks = spark.createDataFrame([(m, current[m]) for m in changed], "PERIODO string, CONTENT string")
        replace_parts(approx.professional_sketches(rows).join(marks, "PERIODO"), target, "PERIODO", changed)
    return approx.sketch_estimates(read_version(spark, target, SKETCH_SCHEMA, "PERIODO").where(F.col("PERIODO").isin(list(current))))


def approx_hours_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of weekly hours per occupation."""
    return approx.hours_quantiles(read_table(spark, root, "work_assignments"))


def heavy_hitter_facilities(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Facilities holding at least 1% of a month's assignment rows."""
    return approx.heavy_hitters(read_table(spark, root, "work_assignments"), share)


def stratified_assignment_sample(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Reproducible 1% sample of professionals per state with all their assignments."""
    return approx.stratified_sample(read_table(spark, root, "work_assignments"), fraction, seed)


# Exact answers the estimates are checked against.
EXACT_DISTINCT_PROFESSIONALS_SQL = """
SELECT substr(CO_UNIDADE, 1, 2) AS STATE, PERIODO, count(DISTINCT CO_PROFISSIONAL_SUS) AS PROFESSIONALS
FROM work_assignments WHERE CO_UNIDADE IS NOT NULL AND CO_PROFISSIONAL_SUS IS NOT NULL GROUP BY 1, 2
"""

HEAVY_HITTER_FACILITIES_SQL = """
WITH c AS (SELECT PERIODO, CO_UNIDADE, count(*) AS n FROM work_assignments GROUP BY 1, 2),
t AS (SELECT PERIODO, sum(n) AS total FROM c GROUP BY 1)
SELECT c.PERIODO, c.CO_UNIDADE, c.n AS ROWS_EST FROM c JOIN t USING (PERIODO)
WHERE c.CO_UNIDADE IS NOT NULL AND c.n >= 0.01 * t.total
"""
