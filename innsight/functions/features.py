"""Column expressions for model features: cyclic time, scaling and label clean-up."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "Unknown"
# Label texts read as missing (compared lower-cased and trimmed).
MISSING_LABELS = ("", "none", "nan", "null", "unknown")


def clamp(c: Column, lo: float, hi: float) -> Column:
    return F.when(c.isNull(), F.lit(None)).otherwise(F.least(F.greatest(c, F.lit(lo)), F.lit(hi)))


def cyclic(value: Column, period: float) -> tuple[Column, Column]:
    angle = F.lit(2 * math.pi) * value / F.lit(period)
    return F.sin(angle), F.cos(angle)


def hour_and_weekday(ts: Column) -> list[Column]:
    """hour_sin, hour_cos (period 24) and dow_sin, dow_cos (Monday 0, period 7)."""
    hs, hc = cyclic(F.hour(ts), 24.0)
    ds, dc = cyclic(F.weekday(ts), 7.0)
    return [hs.alias("hour_sin"), hc.alias("hour_cos"), ds.alias("dow_sin"), dc.alias("dow_cos")]


def scaled_temp(c: Column) -> Column:
    """Temperature on [0, 1]: clip to -20..50, shift by 20, divide by 70."""
    return (clamp(c, -20.0, 50.0) + 20.0) / 70.0


def scaled_error(c: Column) -> Column:
    """Temperature difference on [0, 1]: clip to -20..20, shift by 20, divide by 40."""
    return (clamp(c, -20.0, 20.0) + 20.0) / 40.0


def text_or_unknown(c: Column) -> Column:
    """NULL or empty text reads 'Unknown'; other text is kept as stored."""
    return F.when(c.isNull() | (c == ""), F.lit(UNKNOWN)).otherwise(c)


def clean_label(c: Column) -> Column:
    """Trimmed label; NULL, empty, 'none', 'nan', 'null', 'unknown' (any case) read 'Unknown'."""
    t = F.trim(c)
    return F.when(t.isNull() | F.lower(t).isin(*MISSING_LABELS), F.lit(UNKNOWN)).otherwise(t)


def one_hot(c: Column, vocabulary: list[str]) -> Column:
    """Fixed-vocabulary one-hot array: NULL or empty reads 'Unknown'; text outside
    the vocabulary maps to the 'Unknown' slot when there is one, else the first."""
    text = text_or_unknown(c)
    fallback = UNKNOWN if UNKNOWN in vocabulary else vocabulary[0]
    value = F.when(text.isin(*vocabulary), text).otherwise(F.lit(fallback))
    return F.array(*[F.when(value == v, 1.0).otherwise(0.0) for v in vocabulary])
