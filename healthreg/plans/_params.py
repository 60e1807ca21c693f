"""Defaults shared by the jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from healthreg.functions.periods import as_date
from healthreg.sources.tables import latest_period


def resolve_period(spark: SparkSession, root: str, table: str, period: str | None) -> str:
    """``period`` if given, else the latest month of ``table``."""
    if period is not None:
        period = str(period)
        if len(period) != 6 or not period.isdigit():
            raise ValueError(f"period must be yyyyMM, got {period!r}")
        return period
    return latest_period(spark, root, table)


def resolve_as_of(spark: SparkSession, as_of: dt.date | str | None) -> dt.date:
    """``as_of`` as a date; today in the session time zone when None."""
    return as_date(as_of, spark)
