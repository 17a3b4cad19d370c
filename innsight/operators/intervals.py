"""Interval predicates and bucketing on timestamps.

Predicates are plain comparisons on the timestamp column so that Catalyst
pushes them into the Parquet scan (row-group skipping) and, on tables
partitioned by reading date, into partition pruning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOURLY_SPAN_LIMIT = dt.timedelta(hours=72)


def moment(v) -> Column:
    """A date, time or ISO text as a naive timestamp."""
    if isinstance(v, str):
        v = dt.datetime.fromisoformat(v)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        v = dt.datetime.combine(v, dt.time())
    return F.lit(v).cast("timestamp_ntz")


def half_open(df: DataFrame, start=None, end=None, ts: str = "timestamp") -> DataFrame:
    """Keep start <= ts < end; a missing bound does not filter."""
    c = F.col(ts)
    if start is not None:
        df = df.where(c >= moment(start))
    if end is not None:
        df = df.where(c < moment(end))
    return df


def closed(df: DataFrame, start=None, end=None, ts: str = "timestamp") -> DataFrame:
    """Keep start <= ts <= end; a missing bound does not filter."""
    c = F.col(ts)
    if start is not None:
        df = df.where(c >= moment(start))
    if end is not None:
        df = df.where(c <= moment(end))
    return df


def series_unit(start=None, end=None) -> str:
    """'hour' for intervals of at most 72 hours, else 'day' (also when unbounded)."""
    if start is None or end is None:
        return "day"
    s = dt.datetime.fromisoformat(start) if isinstance(start, str) else start
    e = dt.datetime.fromisoformat(end) if isinstance(end, str) else end
    return "hour" if (e - s) <= HOURLY_SPAN_LIMIT else "day"


def unit_hours(unit: str) -> float:
    return 1.0 if unit == "hour" else 24.0


def floor_5min(ts: Column) -> Column:
    """Start of the five-minute slot holding ``ts`` (seconds past the grid stay in it)."""
    return ts - F.make_dt_interval(F.lit(0), F.lit(0), F.minute(ts) % 5, F.extract(F.lit("SECOND"), ts))


def time_of_day(ts: Column) -> Column:
    """Hours since midnight with minutes as a fraction; seconds ignored."""
    return F.hour(ts) + F.minute(ts) / 60.0


def month_days(spark, year: int, month: int):
    """Every calendar day of one month as a one-column DataFrame ``day``."""
    first = dt.date(year, month, 1)
    nxt = dt.date(year + (month == 12), month % 12 + 1, 1)
    return spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(nxt - dt.timedelta(days=1)))).alias("day"))
