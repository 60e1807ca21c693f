"""The registry tables as stored in the lake: one Parquet dataset per table
under a root folder, every registry column text, monthly tables carrying the
snapshot month in ``PERIODO``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Tables delivered once per month; they carry PERIODO.
MONTHLY_TABLES = ("facility_registry", "work_assignments", "professional_registry", "facility_services")
# Lookups that do not grow with the registry.
LOOKUP_TABLES = ("municipality_registry", "occupation_codes", "service_classes", "population_lookup")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root``.

    Filters and projections applied later reach the Parquet scan, so a month
    filter on ``PERIODO`` prunes row groups (or whole folders when the table
    is partitioned by month).
    """
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_month(spark: SparkSession, root: str, name: str, period: str) -> DataFrame:
    """Rows of a monthly table for one ``yyyyMM`` period."""
    return read_table(spark, root, name).where(F.col("PERIODO") == F.lit(period))


def latest_period(spark: SparkSession, root: str, name: str) -> str:
    """The largest ``PERIODO`` of a monthly table (one small aggregate)."""
    row = read_table(spark, root, name).agg(F.max("PERIODO").alias("p")).first()
    if row is None or row["p"] is None:
        raise ValueError(f"table {name} under {root} has no period")
    return row["p"]
