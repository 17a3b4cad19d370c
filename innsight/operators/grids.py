"""Dense time grids: fill the gaps of per-key time series with zeros.

The grid is generated per key from the key's own first and last bucket with
``sequence`` + ``explode``, so its size is proportional to the time span of
each key, never to a cross product of keys and all buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _interval(unit: str):
    return F.expr({"hour": "INTERVAL 1 HOUR", "day": "INTERVAL 1 DAY",
                   "5min": "INTERVAL 5 MINUTES"}[unit])


def fill_series(agg: DataFrame, keys: list[str], bucket: str, unit: str,
                fill: dict[str, float]) -> DataFrame:
    """One row per key and bucket from the key's first to last bucket.

    ``agg`` holds one row per (keys, bucket) with data; missing buckets get the
    values of ``fill``.  Both sides of the join are already aggregated.
    """
    bounds = agg.groupBy(*keys).agg(F.min(bucket).alias("_lo"), F.max(bucket).alias("_hi"))
    grid = bounds.select(*keys, F.explode(F.sequence("_lo", "_hi", _interval(unit))).alias(bucket))
    out = grid.join(agg, keys + [bucket], "left")
    for c, v in fill.items():
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(v)))
    return out
