"""Equal-width histograms over a numeric column.

Two aggregations: one global (min, max, mean, count) read back as a handful
of numbers, then one grouped count per bin with map-side partial
aggregation.  Every bin is reported, empty ones with count 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bin_index(x: Column, lo: float, hi: float, bins: int) -> Column:
    """1-based bin of ``x`` on [lo, hi] in ``bins`` equal bins; hi falls in the last."""
    if hi == lo:
        return F.lit(1)
    width = (hi - lo) / bins
    return F.least(F.floor((x - F.lit(lo)) / F.lit(width)).cast("int") + 1, F.lit(bins))


def equal_width(df: DataFrame, value: str, bins: int, count_name: str = "rows",
                extra: dict[str, Column] | None = None) -> DataFrame:
    """(bin, bin_lo, bin_hi, count) for all bins, plus global aggregates in ``extra``.

    ``extra`` maps output names to aggregate expressions (for example a mean)
    evaluated once over all values and repeated on every bin row.
    """
    vals = df.select(F.col(value).alias("_v")).where(F.col("_v").isNotNull())
    extra = extra or {}
    stats = vals.agg(F.min("_v").alias("lo"), F.max("_v").alias("hi"),
                     *[e.alias(k) for k, e in extra.items()]).first()
    spark = df.sparkSession
    schema = f"bin int, bin_lo double, bin_hi double, {count_name} bigint" + "".join(
        f", {k} double" for k in extra)
    if stats is None or stats["lo"] is None:
        return spark.createDataFrame([], schema)
    lo, hi = float(stats["lo"]), float(stats["hi"])
    width = (hi - lo) / bins
    counts = (vals.groupBy(bin_index(F.col("_v"), lo, hi, bins).alias("bin"))
              .agg(F.count(F.lit(1)).alias(count_name)))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    out = (grid.join(counts, "bin", "left")
           .select("bin",
                   (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("bin_lo"),
                   (F.lit(lo) + F.col("bin") * F.lit(width)).alias("bin_hi"),
                   F.coalesce(F.col(count_name), F.lit(0)).cast("bigint").alias(count_name)))
    for k in extra:
        v = stats[k]
        out = out.withColumn(k, F.lit(None if v is None else float(v)).cast("double"))
    return out
