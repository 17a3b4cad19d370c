"""The row at a place of an order, without sorting the rows.

Pivots are drawn at random from the rows that are left, one pass counts the rows
before and at each of them, and only rows between the two pivots around the place go
on.  No task and no driver holds more than the pivots.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows that each pass tries as cuts.
PIVOTS = 16


def key_at(rows: DataFrame, key: str, place: int, pivots: int = PIVOTS) -> Column | None:
    """The struct ``key`` at a 1-based place in ascending order; None if there is no such row."""
    if place < 1:
        return None
    kind = rows.schema[key].dataType
    left, before, turn = rows.select(key), 0, 0
    while True:
        turn += 1
        tried = [F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for f, v in zip(kind, r[0])])
                 for r in left.orderBy(F.xxhash64(F.lit(turn), F.struct(key))).limit(pivots).collect()]
        if not tried:
            return None
        counts = left.agg(*[F.count_if(F.col(key) < p) for p in tried], *[F.count_if(F.col(key) == p) for p in tried]).first()
        low, high = None, None
        for p, less, equal in zip(tried, counts, counts[len(tried):]):
            if before + less < place <= before + less + equal:
                return p
            if before + less < place and (low is None or less + equal > low[0]):
                low = less + equal, p
            if before + less >= place and (high is None or less < high[0]):
                high = less, p
        if low:
            left = left.where(F.col(key) > low[1])
            before += low[0]
        if high:
            left = left.where(F.col(key) < high[1])


def quantile(rows: DataFrame, value: str, q: float) -> float | None:
    """The exact ``q``-quantile of a column of numbers, between its two nearest values in proportion; NULLs don't count."""
    keys = rows.where(F.col(value).isNotNull()).select(F.struct(value).alias("key"))
    place = q * (keys.count() - 1)
    if place < 0:
        return None
    places = sorted({math.floor(place) + 1, math.ceil(place) + 1})
    low, *high = [keys.select(key_at(keys, "key", p)[value]).first()[0] for p in places]
    return low + (high[0] - low) * (place - math.floor(place)) if high else float(low)
