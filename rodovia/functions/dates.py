"""Day arithmetic for daily runs."""

from __future__ import annotations

import datetime as _dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Time zone of the business; a run date defaults to "today" there.
BUSINESS_TZ = "America/Sao_Paulo"


def as_date(value) -> _dt.date:
    """Accept a date, datetime or 'YYYY-MM-DD' text."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.datetime.strptime(str(value), "%Y-%m-%d").date()


def today_in_business_tz() -> _dt.date:
    return _dt.datetime.now(ZoneInfo(BUSINESS_TZ)).date()


def relative_day(run_date, days: int) -> _dt.date:
    """The day ``days`` away from ``run_date`` (−1 is yesterday, +1 tomorrow)."""
    return as_date(run_date) + _dt.timedelta(days=days)


def day_sequence(start: Column, end: Column) -> Column:
    """Array of every date from start to end inclusive; empty when start > end.

    ``sequence`` alone would count backwards for a reversed range."""
    return F.when(start <= end, F.sequence(start, end, F.expr("INTERVAL 1 DAY"))).otherwise(
        F.array().cast("array<date>")
    )


def date_range(spark: SparkSession, start, end, name: str = "dia") -> DataFrame:
    """One-column DataFrame of the days from ``start`` to ``end`` inclusive (none if reversed)."""
    s, e = as_date(start), as_date(end)
    bounds = spark.createDataFrame([(s, e)], T.StructType([
        T.StructField("s", T.DateType()), T.StructField("e", T.DateType())]))
    return bounds.select(F.explode(day_sequence(F.col("s"), F.col("e"))).alias(name))
