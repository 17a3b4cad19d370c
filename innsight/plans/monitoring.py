"""Watching the sensor data itself: samples that are missing, and readings that
no longer look like those the models were trained on."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from innsight.operators import ranking, splits
from innsight.operators.timewindows import epoch_seconds, from_epoch_seconds
from innsight.session import materialize
from innsight.sources.tables import CLEAN_CLIMATE_SQL, Tables, with_clean

SLOT_SECONDS = 300
DRIFT_FEATURES = ("outside_temp", "room_temp", "setpoint", "ideal_temp", "size_m2", "pir_motion")


def missing_slots(sensors: dict[str, DataFrame]) -> DataFrame:
    """Every run of five-minute slots without a row, between a room's first and last row of a sensor.

    Any row fills its slot, so repeated rows need no cleaning first.
    """
    slot = F.floor(epoch_seconds(F.col("timestamp")) / SLOT_SECONDS)
    filled = functools.reduce(DataFrame.unionByName, [
        rows.where(F.col("timestamp").isNotNull()).select(F.lit(name).alias("sensor"), "room_number", slot.alias("slot")).distinct()
        for name, rows in sensors.items()])
    before = F.lag("slot").over(Window.partitionBy("sensor", "room_number").orderBy("slot"))
    gaps = filled.withColumn("before", before).where(F.col("slot") > F.col("before") + 1)
    return gaps.select("sensor", "room_number", from_epoch_seconds((F.col("before") + 1) * SLOT_SECONDS).alias("gap_start"),
                       from_epoch_seconds((F.col("slot") - 1) * SLOT_SECONDS).alias("gap_end"),
                       (F.col("slot") - F.col("before") - 1).alias("missing_slots"))


def drift(climate: DataFrame) -> DataFrame:
    """How the newest fifth of the readings differs from the rest, for each feature.

    ``max_shift`` is the largest gap between the two parts' distribution functions.
    Readings are first counted by value, so only distinct values are put in order.
    """
    split = splits.chronological(climate.select("timestamp", "reading_id", *DRIFT_FEATURES), ["timestamp", "reading_id"],
                                 F.to_date("timestamp"))
    values = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in DRIFT_FEATURES])
    counts = materialize(split.select("split", F.inline(values)).groupBy("feature", "value").agg(
        F.count_if(F.col("split") == splits.TRAIN).alias("train"), F.count_if(F.col("split") == splits.TEST).alias("recent")))
    known = F.col("value").isNotNull()

    def figures(part: str) -> list:
        n = F.sum(F.when(known, F.col(part)))
        return [F.coalesce(n, F.lit(0)).alias(f"{part}_values"),
                F.coalesce(F.try_divide(F.sum(F.when(~known, F.col(part))), F.sum(part)), F.lit(0.0)).alias(f"{part}_null_share"),
                F.try_divide(F.sum(F.when(F.col(part) > 0, F.col("value") * F.col(part))), n).alias(f"{part}_mean")]

    stats = counts.groupBy("feature").agg(*figures("train"), *figures("recent"))
    shares = counts.where(known).join(stats, "feature").select(
        "feature", "value", (F.try_divide("train", "train_values") - F.try_divide("recent", "recent_values")).alias("share"))
    # NaN comes last, as in the order of the values.
    degree = F.floor(F.nanvl(F.col("value"), F.lit(float("inf"))) * 16)
    summed = ranking.two_level_cumulative(shares.where("share IS NOT NULL"), ["feature"], degree, "value", "share", "gap", "n")
    shift = summed.groupBy("feature").agg(F.max(F.abs("gap")).alias("max_shift"))
    features = climate.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, DRIFT_FEATURES))).alias("feature"))
    out = features.join(stats, "feature", "left").join(shift, "feature", "left")
    zero = {f"{part}_{what}": 0 for part in ("train", "recent") for what in ("values", "null_share")}
    return out.na.fill(zero).select("feature", "train_values", "recent_values", "train_null_share", "recent_null_share",
                                    "train_mean", "recent_mean", "max_shift")


# ---- jobs over a data folder ------------------------------------------------------

def sensor_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outages of every room's lamp, climate and motion sensors."""
    t = Tables(spark, data_dir)
    return missing_slots({"lamp": t.raw("lamp_readings"), "climate": t.raw("climate_readings"), "motion": t.raw("motion_readings")})


def climate_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shift of recent climate readings against the older ones that models learn from."""
    return drift(Tables(spark, data_dir).climate)


# ---- reference SQL (DuckDB) -------------------------------------------------------

SENSOR_GAP_REPORT_SQL = """
WITH filled AS (
  SELECT DISTINCT sensor, room_number, time_bucket(INTERVAL 5 MINUTES, timestamp) AS slot FROM (
    SELECT 'lamp' AS sensor, room_number, timestamp FROM lamp_readings
    UNION ALL SELECT 'climate', room_number, timestamp FROM climate_readings
    UNION ALL SELECT 'motion', room_number, timestamp FROM motion_readings) s WHERE timestamp IS NOT NULL),
step AS (SELECT *, lead(slot) OVER (PARTITION BY sensor, room_number ORDER BY slot) AS after FROM filled)
SELECT sensor, room_number, slot + INTERVAL 5 MINUTES AS gap_start, after - INTERVAL 5 MINUTES AS gap_end,
  CAST(epoch(after - slot) / 300 - 1 AS BIGINT) AS missing_slots
FROM step WHERE after > slot + INTERVAL 5 MINUTES"""

CLIMATE_DRIFT_REPORT_SQL = with_clean("""
SELECT f.feature, count(v) FILTER (WHERE old) AS train_values, count(v) FILTER (WHERE NOT old) AS recent_values,
  coalesce(avg(CAST(v IS NULL AS INT)) FILTER (WHERE old), 0) AS train_null_share,
  coalesce(avg(CAST(v IS NULL AS INT)) FILTER (WHERE NOT old), 0) AS recent_null_share,
  avg(v) FILTER (WHERE old) AS train_mean, avg(v) FILTER (WHERE NOT old) AS recent_mean, any_value(s.max_shift) AS max_shift
FROM f LEFT JOIN (
  SELECT feature, max(abs(a / na - b / nb)) AS max_shift FROM (
    SELECT feature, count(*) FILTER (WHERE old) OVER upto AS a, count(*) FILTER (WHERE NOT old) OVER upto AS b,
      count(*) FILTER (WHERE old) OVER whole AS na, count(*) FILTER (WHERE NOT old) OVER whole AS nb
    FROM f WHERE v IS NOT NULL WINDOW upto AS (PARTITION BY feature ORDER BY v RANGE UNBOUNDED PRECEDING), whole AS (PARTITION BY feature)) w
  WHERE na > 0 AND nb > 0 GROUP BY feature) s USING (feature)
GROUP BY f.feature
""", CLEAN_CLIMATE_SQL, """
r AS (SELECT *, row_number() OVER (ORDER BY timestamp, reading_id)
    <= greatest(1, least(count(*) OVER () - 1, floor(count(*) OVER () * 0.8))) AS old FROM clean_climate)""", "\nf AS (" + " UNION ALL ".join(
    f"SELECT '{f}' AS feature, CAST({f} AS DOUBLE) AS v, old FROM r" for f in DRIFT_FEATURES) + ")")
