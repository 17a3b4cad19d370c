"""Daily weather charts: monthly means, daily trend, extreme days, histograms.

The weather table holds one row per day, so it is small and fixed in size;
the jobs are still plain aggregations so they stay distributed if the table
grows to many sites.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from innsight.operators import histogram
from innsight.sources.tables import Tables


def monthly_means(weather: DataFrame) -> DataFrame:
    """Mean max and min per calendar month over all years, all twelve months shown."""
    agg = (weather.groupBy(F.month("obs_date").alias("month"))
           .agg(F.avg("max_temp").alias("avg_max_temp"), F.avg("min_temp").alias("avg_min_temp")))
    months = weather.sparkSession.range(1, 13).select(F.col("id").cast("int").alias("month"))
    return months.join(agg, "month", "left").where(F.col("month").isNotNull())


def trend(weather: DataFrame) -> DataFrame:
    return (weather.where(F.col("max_temp").isNotNull() & F.col("min_temp").isNotNull())
            .select("obs_date", "max_temp", "min_temp",
                    (F.col("max_temp") - F.col("min_temp")).alias("temp_range")))


def extreme_days(weather: DataFrame, k: int = 10) -> DataFrame:
    """Top-k hottest (by max) and coldest (by min) days, ties to the earlier date."""
    hot = (weather.where(F.col("max_temp").isNotNull())
           .orderBy(F.col("max_temp").desc(), "obs_date").limit(k)
           .select(F.lit("hottest").alias("kind"), "obs_date", F.col("max_temp").alias("temp")))
    cold = (weather.where(F.col("min_temp").isNotNull())
            .orderBy(F.col("min_temp").asc(), "obs_date").limit(k)
            .select(F.lit("coldest").alias("kind"), "obs_date", F.col("min_temp").alias("temp")))
    # Each side is at most k rows, so ranking them is a tiny local step.
    w = Window.partitionBy("kind").orderBy(
        F.when(F.col("kind") == "hottest", -F.col("temp")).otherwise(F.col("temp")), "obs_date")
    return (hot.union(cold).withColumn("rank", F.row_number().over(w))
            .select("kind", "rank", "obs_date", "temp"))


def histograms(weather: DataFrame, bins: int = 20) -> DataFrame:
    parts = []
    for measure in ("max_temp", "min_temp"):
        h = histogram.equal_width(weather, measure, bins, "days", {"mean": F.avg("_v")})
        parts.append(h.select(F.lit(measure).alias("measure"), "*"))
    return functools.reduce(DataFrame.union, parts)


def weather_monthly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_means(Tables(spark, data_dir).weather)


def weather_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return trend(Tables(spark, data_dir).weather)


def weather_extreme_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return extreme_days(Tables(spark, data_dir).weather)


def weather_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    return histograms(Tables(spark, data_dir).weather)


WEATHER_MONTHLY_MEANS_SQL = """
SELECT m.month, avg(w.max_temp) AS avg_max_temp, avg(w.min_temp) AS avg_min_temp
FROM (SELECT CAST(range AS INTEGER) AS month FROM range(1, 13)) m
LEFT JOIN daily_weather w ON month(w.obs_date) = m.month GROUP BY m.month
"""

WEATHER_TREND_SQL = """
SELECT obs_date, max_temp, min_temp, max_temp - min_temp AS temp_range FROM daily_weather
WHERE max_temp IS NOT NULL AND min_temp IS NOT NULL
"""

WEATHER_EXTREME_DAYS_SQL = """
SELECT kind, CAST(rank AS INTEGER) AS rank, obs_date, temp FROM (
  SELECT 'hottest' AS kind, row_number() OVER (ORDER BY max_temp DESC, obs_date) AS rank, obs_date, max_temp AS temp
  FROM daily_weather WHERE max_temp IS NOT NULL
  UNION ALL
  SELECT 'coldest', row_number() OVER (ORDER BY min_temp, obs_date), obs_date, min_temp
  FROM daily_weather WHERE min_temp IS NOT NULL) t WHERE rank <= 10
"""

WEATHER_HISTOGRAMS_SQL = """
WITH v AS (SELECT 'max_temp' AS measure, max_temp AS x FROM daily_weather WHERE max_temp IS NOT NULL
           UNION ALL SELECT 'min_temp', min_temp FROM daily_weather WHERE min_temp IS NOT NULL),
s AS (SELECT measure, min(x) AS lo, max(x) AS hi, avg(x) AS mean FROM v GROUP BY measure),
b AS (SELECT v.measure, CASE WHEN s.hi = s.lo THEN 1 ELSE
        least(CAST(floor((x - s.lo) / ((s.hi - s.lo) / 20)) AS INTEGER) + 1, 20) END AS bin
      FROM v JOIN s USING (measure))
SELECT s.measure, g.bin, s.lo + (g.bin - 1) * ((s.hi - s.lo) / 20) AS bin_lo, s.lo + g.bin * ((s.hi - s.lo) / 20) AS bin_hi,
  (SELECT count(*) FROM b WHERE b.measure = s.measure AND b.bin = g.bin) AS days, s.mean
FROM s, (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 21)) g
"""
