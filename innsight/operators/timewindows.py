"""Trailing time-range windows computed in day slices with halos.

A trailing window of L seconds over one key needs only the rows of the last
L seconds.  Rows are partitioned by (key, day); each day also receives halo
copies of the rows of the preceding L seconds, so a range frame evaluated
inside one (key, day) partition equals the frame over the key's whole
history.  A key holding a third of all rows (the event hall) is therefore
spread over one task per day instead of landing in a single task.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EPOCH = dt.datetime(1970, 1, 1)
DAY_SECONDS = 86_400


def epoch_seconds(ts: Column) -> Column:
    """Seconds since 1970-01-01 of a naive timestamp (no time zone involved)."""
    return F.timestamp_diff("SECOND", F.lit(EPOCH).cast("timestamp_ntz"), ts)


def from_epoch_seconds(seconds: Column) -> Column:
    """The naive timestamp that lies ``seconds`` after 1970-01-01."""
    return F.lit(EPOCH).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds.cast("decimal(18,6)"))


def with_halo(df: DataFrame, ts: str, max_lookback_s: int, slice_s: int = DAY_SECONDS) -> DataFrame:
    """Add ``_slice`` and ``_halo``: each row once in its own slice, plus copies in
    the following slices whose start lies within ``max_lookback_s`` after it."""
    sec = epoch_seconds(F.col(ts))
    own = F.floor(sec / slice_s)
    reach = F.floor((sec + F.lit(max_lookback_s)) / slice_s)
    extra = max(1, math.ceil(max_lookback_s / slice_s))
    targets = F.sequence(own, F.least(reach, own + extra))
    return (df.withColumn("_sec", sec)
            .withColumn("_slice", F.explode(targets))
            .withColumn("_halo", F.col("_slice") != F.floor(F.col("_sec") / slice_s)))


def trailing(df: DataFrame, keys: list[str], ts: str, frames: dict[str, tuple[int, bool, str, str]],
             slice_s: int = DAY_SECONDS, carry: str | None = None) -> DataFrame:
    """Trailing aggregates over [ts - L, ts] for each key and time, evaluated slice by slice.

    Rows of one key and time share their frames, so they are summed first and give
    one row: a slice holds no more rows than it has times.  With ``carry`` the result has
    a row for each value of that column instead, without a join to the rows; rows of one
    key and time that are equal in it are copies and count once.

    ``frames`` maps an output name to (L seconds, include current timestamp,
    value column, "mean" | "sum" | "count" | "running").  With include=False the
    frame is [ts - L, ts - 1s], which excludes every row sharing the current
    timestamp.  "running" is the mean since the slice start minus the longest
    frame length (the slice's halo), e.g. a day's replay window.
    Each frame is a difference of two running sums (rows up to the frame's end
    minus rows before its start): running frames are incremental, where a
    moving frame would re-aggregate all of its rows for every row.
    """
    max_l = max(f[0] for f in frames.values())
    values = {f[2] for f in frames.values()}
    if carry:  # dealt by key and time, copies are dropped and rows summed in one shuffle
        df = df.repartition(*keys, ts).dropDuplicates([*keys, ts, carry])
    rows = df.groupBy(*keys, ts).agg(*[F.coalesce(F.sum(F.col(v).cast("double")), F.lit(0.0)).alias(f"_sum_{v}") for v in values],
                                     *[F.count(v).alias(f"_n_{v}") for v in values],
                                     *([F.collect_list(carry).alias(carry)] if carry else []))
    rows = with_halo(rows, ts, max_l, slice_s)
    if carry:
        rows = rows.withColumn(carry, F.when(~F.col("_halo"), F.col(carry)))
    base = Window.partitionBy(*keys, "_slice").orderBy("_sec")
    upto = lambda end: base.rangeBetween(Window.unboundedPreceding, end)
    for name, (length, include, value, kind) in frames.items():
        end = 0 if include else -1
        v, n = F.col(f"_sum_{value}"), F.col(f"_n_{value}")
        s_all = F.coalesce(F.sum(v).over(upto(end)), F.lit(0.0)) - F.coalesce(F.sum(v).over(upto(-length - 1)), F.lit(0.0))
        n_all = F.coalesce(F.sum(n).over(upto(end)), F.lit(0)) - F.coalesce(F.sum(n).over(upto(-length - 1)), F.lit(0))
        if kind == "running":
            tot_n = F.sum(n).over(upto(end))
            expr = F.when(tot_n > 0, F.sum(v).over(upto(end)) / tot_n)
        elif kind == "count":
            expr = n_all
        elif kind == "sum":
            expr = F.when(n_all > 0, s_all)
        else:
            expr = F.when(n_all > 0, s_all / n_all)
        rows = rows.withColumn(name, expr)
    own = rows.where(~F.col("_halo"))
    return own.select(*([F.explode(carry).alias(carry)] if carry else []), *keys, ts, *frames)
