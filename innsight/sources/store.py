"""Resumable results per day, computed again where their input has changed.

A store keeps, for each day, a fingerprint of the input that its result was made
from.  An update computes the days whose fingerprint is new or has changed - so a
late row brings its day up to date, and others stay untouched - and adds them as a
new run.  Fingerprints are written last: a run that failed before counts for nothing.
Nothing is deleted or replaced; readers take each day from the run that its newest
fingerprint names.

The days themselves are few (365 a year) and handled as a list.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.session import RUN, latest_run, new_run_id

DAY = "day"
Days = list[dt.date]


@dataclass
class Daily:
    """A table whose days can be read by themselves; ``rows`` are all of them, as they are stored."""

    rows: DataFrame
    on_days: Callable[[Days], DataFrame]


def as_daily(rows: DataFrame | Daily) -> Daily:
    return rows if isinstance(rows, Daily) else Daily(rows, lambda days: rows.where(on_days(days)))


def fingerprints(rows: DataFrame, ts: str = "timestamp", reach: int = 0, also: object = None) -> dict[dt.date, str]:
    """A fingerprint of each day's rows in any order, and of the ``reach`` days before it that its result looks back on.

    ``also`` is anything else that results depend on.
    """
    h = F.xxhash64(*rows.columns)
    halves = F.sum(h.bitwiseAND(F.lit(0xFFFFFFFF))), F.sum(F.shiftright(h, 32))
    days = {day: (n, low, high) for day, n, low, high in rows.where(F.col(ts).isNotNull()).groupBy(F.to_date(ts)).agg(F.count("*"), *halves).collect()}
    return {day: hashlib.sha256(repr([also, *[days.get(day - dt.timedelta(days=back)) for back in range(reach + 1)]]).encode()).hexdigest()
            for day in days}


def on_days(days: Days, ts: str = "timestamp") -> Column:
    """Whether a row belongs to one of the days; the outer bounds can be checked against a file's statistics."""
    if not days:
        return F.lit(False)
    bound = lambda day: F.lit(day).cast("timestamp_ntz")
    return (F.col(ts) >= bound(min(days))) & (F.col(ts) < bound(max(days) + dt.timedelta(days=1))) & F.to_date(ts).isin(days)


def inputs(spark: SparkSession, path: str) -> DataFrame | None:
    """(day, fingerprint, run) of the newest run of each day; None before the first run."""
    try:
        return latest_run(spark.read.parquet(f"{path}_input").withColumn("of", F.col(RUN)), [DAY]).withColumnRenamed("of", RUN)
    except AnalysisException:
        return None


def update(spark: SparkSession, path: str, prints: dict[dt.date, str], compute: Callable[[Days], DataFrame], force: bool = False) -> DataFrame:
    """Bring the store up to date and return its rows for the days of ``prints``.

    ``compute`` gets the days to build and returns rows with a column ``day``; with
    ``force`` these are all days.
    """
    known = inputs(spark, path)
    before = {} if force or known is None else {r[DAY]: r["fingerprint"] for r in known.collect()}
    todo = sorted(day for day, own in prints.items() if before.get(day) != own)
    if todo:
        run = new_run_id()
        compute(todo).withColumn(RUN, F.lit(run)).write.mode("append").partitionBy(DAY, RUN).parquet(path)
        done = spark.createDataFrame([(day, prints[day], run) for day in todo], f"{DAY} date, fingerprint string, {RUN} string")
        done.coalesce(1).write.mode("append").parquet(f"{path}_input")
    elif known is None:
        return compute([])
    current = inputs(spark, path).where(F.col(DAY).isin(list(prints))).select(DAY, RUN)
    return spark.read.parquet(path).join(F.broadcast(current), [DAY, RUN], "left_semi").drop(RUN)
