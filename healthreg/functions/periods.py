"""Periods are snapshot months written as ``yyyyMM`` text."""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def shift_months(date_col: str | Column, lag: int = 3) -> Column:
    """The date ``lag`` calendar months earlier, clamped to the month's end
    (2024-05-31 minus three months is 2024-02-29)."""
    return F.add_months(_col(date_col), -lag)


def period_key(date_col: str | Column) -> Column:
    """The ``yyyyMM`` period of a date."""
    return F.date_format(_col(date_col), "yyyyMM")


def month_index(period: str | Column) -> Column:
    """Months since year 0 of a ``yyyyMM`` text; consecutive months differ by 1.

    Malformed text gives NULL rather than an error.
    """
    p = _col(period)
    year = F.substring(p, 1, 4).try_cast("int")
    month = F.substring(p, 5, 2).try_cast("int")
    ok = p.rlike(r"^[0-9]{6}$")
    return F.when(ok, year * 12 + month - 1)


def period_from_index(index: str | Column) -> Column:
    """Inverse of :func:`month_index`."""
    i = _col(index)
    year = F.floor(i / 12).cast("int")
    month = (i - year * 12 + 1).cast("int")
    return F.concat(F.lpad(year.cast("string"), 4, "0"), F.lpad(month.cast("string"), 2, "0"))


def previous_period(period: str | Column) -> Column:
    """The calendar month before a ``yyyyMM`` period (202401 -> 202312)."""
    return period_from_index(month_index(period) - 1)


def stamp(df: DataFrame, as_of: dt.date, name: str = "DATA_INGESTAO") -> DataFrame:
    """Append the ingestion date as the last column: one literal per run."""
    return df.withColumn(name, F.lit(as_of).cast("date"))


def run_date(spark: SparkSession) -> dt.date:
    """Today in the session's time zone, evaluated once on the driver."""
    tz = spark.conf.get("spark.sql.session.timeZone", "UTC")
    return dt.datetime.now(ZoneInfo(tz)).date()


def default_period(as_of: dt.date, lag: int = 3) -> str:
    """The ``yyyyMM`` period ``lag`` calendar months before ``as_of``."""
    index = as_of.year * 12 + as_of.month - 1 - lag
    return f"{index // 12:04d}{index % 12 + 1:02d}"


def as_date(value: dt.date | str | None, spark: SparkSession) -> dt.date:
    """Normalise an ``as_of`` argument: a date, an ISO text, or None for today."""
    if value is None:
        return run_date(spark)
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))
