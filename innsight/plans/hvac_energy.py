"""HVAC energy accounting: per-sample power, per-mode totals, a dominant-mode
full-power baseline, time shares, bucketed series and the combined report.

All jobs read the cleaned climate rows, keep a half-open interval
[start, end) (a missing bound does not filter) and compute every room at once.
Each aggregate is one hash aggregation keyed by room (partial aggregation
map-side, one shuffle); the series joins two already aggregated frames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.functions import hvac as H
from innsight.operators import grids, intervals
from innsight.session import materialize, run_dir
from innsight.sources.tables import CLEAN_CLIMATE_SQL, Tables, with_clean


def power_rows(climate: DataFrame, start=None, end=None) -> DataFrame:
    """Power and energy of every climate sample in [start, end)."""
    rows = intervals.half_open(climate, start, end)
    mode = H.mode_label(F.col("hvac_mode"))
    power = H.hvac_power_w(mode, F.col("room_temp"), F.col("setpoint"), F.col("outside_temp"),
                           F.col("size_m2"), F.col("room_state"), F.col("pir_motion"))
    return (rows.select("reading_id", "room_number", "timestamp", mode.alias("mode"),
                        power.alias("power_w"))
            .withColumn("energy_wh", F.col("power_w") * H.SAMPLE_HOURS))


def energy_by_mode(rows: DataFrame) -> DataFrame:
    return (rows.groupBy("room_number", "mode")
            .agg(F.count(F.lit(1)).alias("samples"), F.avg("power_w").alias("avg_power_w"),
                 F.sum("energy_wh").alias("energy_wh"))
            .select("room_number", "mode", "samples", (F.col("samples") * 5).alias("minutes"),
                    H.rated_power_w(F.col("mode")).alias("rated_w"), "avg_power_w", "energy_wh"))


def _baseline(heating_rows, cooling_rows):
    dominant = F.when(heating_rows >= cooling_rows, "heating").otherwise("cooling")
    return dominant, H.rated_power_w(dominant)


def energy_summary(rows: DataFrame) -> DataFrame:
    """Per room: energy by mode against the dominant mode drawn at rated power.

    The dominant mode is heating unless cooling has more samples.
    """
    is_heat, is_cool = F.col("mode") == "heating", F.col("mode") == "cooling"
    agg = rows.groupBy("room_number").agg(
        F.sum("energy_wh").alias("total_wh"),
        F.coalesce(F.sum(F.when(is_heat, F.col("energy_wh"))), F.lit(0.0)).alias("heating_wh"),
        F.coalesce(F.sum(F.when(is_cool, F.col("energy_wh"))), F.lit(0.0)).alias("cooling_wh"),
        F.count_if(is_heat).alias("_heat_n"), F.count_if(is_cool).alias("_cool_n"),
        F.count(F.lit(1)).alias("n_rows"))
    dominant, max_power = _baseline(F.col("_heat_n"), F.col("_cool_n"))
    max_wh = max_power * F.col("n_rows") * H.SAMPLE_HOURS
    return (agg.withColumn("dominant_mode", dominant).withColumn("max_power_w", max_power)
            .withColumn("max_wh", max_wh)
            .withColumn("saved_wh", F.col("max_wh") - F.col("total_wh"))
            .withColumn("saved_pct", F.when(F.col("max_wh") == 0, 0.0)
                        .otherwise(100.0 * F.col("saved_wh") / F.col("max_wh")))
            .select("room_number", "total_wh", "heating_wh", "cooling_wh", "max_wh", "saved_wh",
                    "saved_pct", "dominant_mode", "max_power_w",
                    ((F.col("_heat_n") + F.col("_cool_n")) * 5).alias("active_minutes"),
                    (F.col("n_rows") * 5).alias("total_minutes"), "n_rows"))


def time_share(rows: DataFrame) -> DataFrame:
    """Minutes and share of heating, cooling and off per room."""
    shown = rows.where(F.col("mode").isin("heating", "cooling", "off"))
    per_mode = shown.groupBy("room_number", "mode").agg((F.count(F.lit(1)) * 5).alias("minutes"))
    per_room = per_mode.groupBy("room_number").agg(F.sum("minutes").alias("_room_minutes"))
    return (per_mode.join(per_room, "room_number")
            .select("room_number", "mode", "minutes",
                    (100.0 * F.col("minutes") / F.col("_room_minutes")).alias("share_pct")))


def energy_series(rows: DataFrame, unit: str, summary: DataFrame | None = None) -> DataFrame:
    """Energy per room and bucket, gaps filled with 0, with a full-power baseline
    of the room's dominant-mode rated power times the bucket length."""
    summary = energy_summary(rows) if summary is None else summary
    agg = (rows.groupBy("room_number", F.date_trunc(unit, "timestamp").alias("bucket"))
           .agg(F.sum("energy_wh").alias("energy_wh")))
    filled = grids.fill_series(agg, ["room_number"], "bucket", unit, {"energy_wh": 0.0})
    return (filled.join(summary.select("room_number", "max_power_w"), "room_number")
            .select("room_number", "bucket", "energy_wh",
                    (F.col("max_power_w") * intervals.unit_hours(unit)).alias("baseline_wh")))


def energy_report(climate: DataFrame, out_dir: str, start=None, end=None) -> DataFrame:
    """Write the per-mode, time-share, series and summary tables under ``out_dir``
    and return the summary (read back from its written table)."""
    rows = materialize(power_rows(climate, start, end))
    summary = energy_summary(rows)
    energy_by_mode(rows).write.parquet(f"{out_dir}/by_mode")
    time_share(rows).write.parquet(f"{out_dir}/time_share")
    energy_series(rows, intervals.series_unit(start, end), summary).write.parquet(f"{out_dir}/series")
    summary.write.parquet(f"{out_dir}/summary")
    return climate.sparkSession.read.parquet(f"{out_dir}/summary")


# ---- jobs over a data folder (whole tables, no interval) -------------------------

def hvac_power_rows(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    return power_rows(Tables(spark, data_dir).between("climate_readings", start, end), start, end)


def hvac_energy_by_mode(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    return energy_by_mode(power_rows(Tables(spark, data_dir).between("climate_readings", start, end), start, end))


def hvac_energy_summary(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    return energy_summary(power_rows(Tables(spark, data_dir).between("climate_readings", start, end), start, end))


def hvac_time_share(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    return time_share(power_rows(Tables(spark, data_dir).between("climate_readings", start, end), start, end))


def hvac_energy_series(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    rows = power_rows(Tables(spark, data_dir).between("climate_readings", start, end), start, end)
    return energy_series(rows, intervals.series_unit(start, end))


def hvac_energy_report(spark: SparkSession, data_dir: str, start=None, end=None,
                       out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or run_dir(spark, "hvac_energy_report")
    return energy_report(Tables(spark, data_dir).between("climate_readings", start, end), out_dir, start, end)


# ---- reference SQL (DuckDB) of the whole-table forms ---------------------------

POWER_ROWS_SQL = """
power_rows AS (
  SELECT reading_id, room_number, timestamp, coalesce(lower(hvac_mode), 'off') AS mode,
    CASE WHEN room_temp IS NULL OR setpoint IS NULL OR outside_temp IS NULL THEN 0.0
      WHEN trim(coalesce(lower(hvac_mode), 'off')) = 'heating' THEN least(greatest(
        (420.0 + 260.0 * greatest(setpoint - room_temp, 0.0) + 32.0 * greatest(setpoint - outside_temp, 0.0))
        * sf * ocf, 0.0), 2000.0)
      WHEN trim(coalesce(lower(hvac_mode), 'off')) = 'cooling' THEN least(greatest(
        (380.0 + 230.0 * greatest(room_temp - setpoint, 0.0) + 30.0 * greatest(outside_temp - setpoint, 0.0))
        * sf * ocf, 0.0), 1500.0)
      ELSE 0.0 END AS power_w
  FROM (SELECT *,
      least(greatest(coalesce(size_m2, 35.0) / 35.0, 0.70), 1.45) AS sf,
      CASE lower(trim(room_state))
        WHEN 'vacant' THEN 0.55 WHEN 'cleaning' THEN 0.75
        WHEN 'occupied' THEN CASE WHEN coalesce(pir_motion, 0) <> 0 THEN 1.10 ELSE 0.95 END
        ELSE CASE WHEN coalesce(pir_motion, 0) <> 0 THEN 1.0 ELSE 0.85 END END AS ocf
    FROM clean_climate) c)"""

HVAC_POWER_ROWS_SQL = with_clean("""
SELECT reading_id, room_number, timestamp, mode, power_w, power_w * (5.0 / 60.0) AS energy_wh FROM power_rows
""", CLEAN_CLIMATE_SQL, POWER_ROWS_SQL)

HVAC_ENERGY_BY_MODE_SQL = with_clean("""
SELECT room_number, mode, count(*) AS samples, 5 * count(*) AS minutes,
  CASE mode WHEN 'heating' THEN 2000.0 WHEN 'cooling' THEN 1500.0 ELSE 0.0 END AS rated_w,
  avg(power_w) AS avg_power_w, sum(power_w * (5.0 / 60.0)) AS energy_wh
FROM power_rows GROUP BY room_number, mode
""", CLEAN_CLIMATE_SQL, POWER_ROWS_SQL)

_SUMMARY_BODY = """
summary AS (
  SELECT room_number, total_wh, heating_wh, cooling_wh, max_wh, max_wh - total_wh AS saved_wh,
    CASE WHEN max_wh = 0 THEN 0.0 ELSE 100.0 * (max_wh - total_wh) / max_wh END AS saved_pct,
    dominant_mode, max_power_w, 5 * (heat_n + cool_n) AS active_minutes, 5 * n_rows AS total_minutes, n_rows
  FROM (SELECT *, max_power_w * n_rows * 5.0 / 60.0 AS max_wh FROM (
    SELECT room_number, sum(power_w * (5.0 / 60.0)) AS total_wh,
      coalesce(sum(CASE WHEN mode = 'heating' THEN power_w * (5.0 / 60.0) END), 0.0) AS heating_wh,
      coalesce(sum(CASE WHEN mode = 'cooling' THEN power_w * (5.0 / 60.0) END), 0.0) AS cooling_wh,
      count(*) FILTER (WHERE mode = 'heating') AS heat_n, count(*) FILTER (WHERE mode = 'cooling') AS cool_n,
      count(*) AS n_rows,
      CASE WHEN count(*) FILTER (WHERE mode = 'heating') >= count(*) FILTER (WHERE mode = 'cooling')
           THEN 'heating' ELSE 'cooling' END AS dominant_mode,
      CASE WHEN count(*) FILTER (WHERE mode = 'heating') >= count(*) FILTER (WHERE mode = 'cooling')
           THEN 2000.0 ELSE 1500.0 END AS max_power_w
    FROM power_rows GROUP BY room_number) a) b)"""

HVAC_ENERGY_SUMMARY_SQL = with_clean("SELECT * FROM summary", CLEAN_CLIMATE_SQL, POWER_ROWS_SQL,
                                     _SUMMARY_BODY)

HVAC_TIME_SHARE_SQL = with_clean("""
SELECT room_number, mode, minutes, 100.0 * minutes / sum(minutes) OVER (PARTITION BY room_number) AS share_pct
FROM (SELECT room_number, mode, 5 * count(*) AS minutes FROM power_rows
      WHERE mode IN ('heating', 'cooling', 'off') GROUP BY room_number, mode) t
""", CLEAN_CLIMATE_SQL, POWER_ROWS_SQL)

HVAC_ENERGY_SERIES_SQL = with_clean("""
SELECT g.room_number, g.bucket, coalesce(a.energy_wh, 0.0) AS energy_wh, s.max_power_w * 24.0 AS baseline_wh
FROM (SELECT room_number, unnest(generate_series(min(bucket), max(bucket), INTERVAL 1 DAY)) AS bucket
      FROM (SELECT room_number, date_trunc('day', timestamp) AS bucket FROM power_rows) x GROUP BY room_number) g
LEFT JOIN (SELECT room_number, date_trunc('day', timestamp) AS bucket, sum(power_w * (5.0 / 60.0)) AS energy_wh
           FROM power_rows GROUP BY 1, 2) a ON a.room_number = g.room_number AND a.bucket = g.bucket
JOIN summary s ON s.room_number = g.room_number
""", CLEAN_CLIMATE_SQL, POWER_ROWS_SQL, _SUMMARY_BODY)

HVAC_ENERGY_REPORT_SQL = HVAC_ENERGY_SUMMARY_SQL
