"""Lighting energy accounting and lighting charts.

A lit row is a real fixture (lamp_location <> 'none') with a positive level.
Its actual and full-brightness watts come from the dimmer calibration via
two broadcast equi-joins against a lookup whose size is bounded by the
device-level domain (see ``functions.lighting.watts_lookup``).  Every report
is then one hash aggregation keyed by room (and lamp, type or bucket).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.functions import lighting as L
from innsight.operators import grids, intervals
from innsight.session import materialize, run_dir
from innsight.sources.tables import CLEAN_LAMPS_SQL, Tables, with_clean

SLOTS_PER_DAY = 288


def lit_rows(lamps: DataFrame, dimmer_levels: DataFrame, start=None, end=None) -> DataFrame:
    """Lit rows in [start, end) with actual_wh and max_wh per row."""
    rows = intervals.half_open(lamps, start, end)
    rows = rows.where(L.is_lit(F.col("lamp_location"), F.col("value"))).select(
        "reading_id", "room_number", "timestamp", "lamp_location", "value")
    rows = L.with_lamp_watts(rows, L.watts_lookup(dimmer_levels))
    return (rows.withColumn("actual_wh", F.col("actual_w") * L.SAMPLE_HOURS)
            .withColumn("max_wh", F.col("max_w") * L.SAMPLE_HOURS))


def _sums():
    return [F.coalesce(F.sum("actual_wh"), F.lit(0.0)).alias("actual_wh"),
            F.coalesce(F.sum("max_wh"), F.lit(0.0)).alias("max_wh")]


def _pct(saved, full):
    return F.when(full == 0, 0.0).otherwise(100.0 * saved / full)


def by_lamp(rows: DataFrame) -> DataFrame:
    agg = rows.groupBy("room_number", "lamp_location").agg(*_sums())
    return agg.withColumn("saved_pct", _pct(F.col("max_wh") - F.col("actual_wh"), F.col("max_wh")))


def summary(rows: DataFrame) -> DataFrame:
    agg = rows.groupBy("room_number").agg(*_sums(), F.count(F.lit(1)).alias("n_rows"))
    saved = F.col("max_wh") - F.col("actual_wh")
    return agg.select("room_number", "actual_wh", "max_wh", saved.alias("saved_wh"),
                      _pct(saved, F.col("max_wh")).alias("saved_pct"), "n_rows")


def dimmable_summary(rows: DataFrame) -> DataFrame:
    agg = (rows.where(L.is_dimmable(F.col("lamp_location"))).groupBy("room_number")
           .agg(*_sums(), F.count_distinct("lamp_location").alias("n_lamps")))
    saved = F.col("max_wh") - F.col("actual_wh")
    return agg.select("room_number", "actual_wh", "max_wh", saved.alias("saved_wh"),
                      _pct(saved, F.col("max_wh")).alias("saved_pct"), "n_lamps")


def led_vs_bulb(rows: DataFrame) -> DataFrame:
    return rows.groupBy("room_number", L.lamp_type(F.col("lamp_location")).alias("lamp_type")).agg(*_sums())


def series(rows: DataFrame, unit: str) -> DataFrame:
    agg = (rows.groupBy("room_number", F.date_trunc(unit, "timestamp").alias("bucket")).agg(*_sums()))
    return grids.fill_series(agg, ["room_number"], "bucket", unit, {"actual_wh": 0.0, "max_wh": 0.0}) \
        .select("room_number", "bucket", "actual_wh", "max_wh")


def room_report(rows: DataFrame) -> DataFrame:
    """Room totals with the dimmable share in one aggregation."""
    dim = L.is_dimmable(F.col("lamp_location"))
    z = F.lit(0.0)
    agg = rows.groupBy("room_number").agg(
        *_sums(), F.count(F.lit(1)).alias("n_rows"),
        F.coalesce(F.sum(F.when(dim, F.col("actual_wh"))), z).alias("dim_actual_wh"),
        F.coalesce(F.sum(F.when(dim, F.col("max_wh"))), z).alias("dim_max_wh"),
        F.count_distinct(F.when(dim, F.col("lamp_location"))).alias("n_dim_lamps"))
    saved = F.col("max_wh") - F.col("actual_wh")
    return agg.select("room_number", "actual_wh", "max_wh", saved.alias("saved_wh"),
                      _pct(saved, F.col("max_wh")).alias("saved_pct"), "n_rows", "dim_actual_wh", "dim_max_wh",
                      _pct(F.col("dim_max_wh") - F.col("dim_actual_wh"), F.col("dim_max_wh")).alias("dim_saved_pct"),
                      "n_dim_lamps")


def energy_report(lamps: DataFrame, dimmer_levels: DataFrame, out_dir: str, start=None, end=None) -> DataFrame:
    """Write per-lamp, lamp-type, series and room tables; return the room table."""
    rows = materialize(lit_rows(lamps, dimmer_levels, start, end))
    by_lamp(rows).write.parquet(f"{out_dir}/by_lamp")
    led_vs_bulb(rows).write.parquet(f"{out_dir}/lamp_type")
    series(rows, intervals.series_unit(start, end)).write.parquet(f"{out_dir}/series")
    room_report(rows).write.parquet(f"{out_dir}/summary")
    return lamps.sparkSession.read.parquet(f"{out_dir}/summary")


def day_trend(lamps: DataFrame) -> DataFrame:
    """Mean level per five-minute slot for every (room, lamp, day), all 288 slots.

    Two aggregations: slot means, then one bounded map of at most 288 slot
    means per (room, lamp, day) that the dense grid reads from, so no join
    against a generated grid is needed.
    """
    ts = F.col("timestamp")
    rows = lamps.where(F.col("value").isNotNull() & F.col("lamp_location").isNotNull())
    slot = ((F.hour(ts) * 60 + F.minute(ts)) / 5).cast("int")
    per_slot = (rows.groupBy("room_number", "lamp_location", F.to_date(ts).alias("day"), slot.alias("slot"))
                .agg(F.avg("value").alias("v")))
    per_day = (per_slot.groupBy("room_number", "lamp_location", "day")
               .agg(F.map_from_entries(F.collect_list(F.struct("slot", "v"))).alias("_m")))
    dense = per_day.select("room_number", "lamp_location", "day", "_m",
                           F.explode(F.sequence(F.lit(0), F.lit(SLOTS_PER_DAY - 1))).alias("slot"))
    return dense.select(
        "room_number", "lamp_location", "day",
        (F.col("day").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), F.col("slot") * 5))
        .alias("slot_start"),
        F.coalesce(F.element_at("_m", F.col("slot")), F.lit(0.0)).alias("value"))


def daily_mean(lamps: DataFrame) -> DataFrame:
    return (lamps.where(F.col("value").isNotNull())
            .groupBy("room_number", F.to_date("timestamp").alias("day"))
            .agg(F.avg("value").alias("mean_value"), F.count(F.lit(1)).alias("rows"))
            .select("room_number", "day", F.date_format("day", "dd.MM.yyyy").alias("day_label"),
                    "mean_value", "rows"))


def value_map(lamps: DataFrame, room_number=None, lamp_location: str | None = None) -> DataFrame:
    rows = lamps.where(F.col("value").isNotNull())
    if room_number is not None:
        rows = rows.where(F.col("room_number") == room_number)
    if lamp_location is not None:
        rows = rows.where(F.col("lamp_location") == lamp_location)
    return rows.select("reading_id", "room_number", "lamp_location", F.to_date("timestamp").alias("day"),
                       intervals.time_of_day(F.col("timestamp")).alias("time_of_day"), "value")


# ---- jobs over a data folder ------------------------------------------------------

def _rows(spark, data_dir, start, end):
    t = Tables(spark, data_dir)
    lamps = t.between("lamp_readings", start, end, L.is_lit(F.col("lamp_location"), F.col("value")))
    return lit_rows(lamps, t.dimmer, start, end)


def dimmer_power(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.dimmer_power(Tables(spark, data_dir).dimmer)


def lighting_energy_by_lamp(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    return by_lamp(_rows(spark, data_dir, start, end))


def lighting_energy_summary(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    return summary(_rows(spark, data_dir, start, end))


def lighting_dimmable_summary(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    return dimmable_summary(_rows(spark, data_dir, start, end))


def lighting_led_vs_bulb(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    return led_vs_bulb(_rows(spark, data_dir, start, end))


def lighting_energy_series(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    return series(_rows(spark, data_dir, start, end), intervals.series_unit(start, end))


def lighting_energy_report(spark: SparkSession, data_dir: str, start=None, end=None,
                           out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    return energy_report(t.between("lamp_readings", start, end), t.dimmer, out_dir or run_dir(spark, "lighting_energy_report"), start, end)


def lighting_day_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return day_trend(Tables(spark, data_dir).lamps)


def lighting_daily_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_mean(Tables(spark, data_dir).lamps)


def lamp_value_map(spark: SparkSession, data_dir: str, room_number=None, lamp_location=None) -> DataFrame:
    return value_map(Tables(spark, data_dir).lamps, room_number, lamp_location)


# ---- reference SQL (DuckDB) -------------------------------------------------------

DIMMER_SQL = """
dimmer AS (SELECT level, v_led * i_led_ua / 1000000.0 AS p_led_w, v_bulb * i_bulb_ma / 1000.0 AS p_bulb_w
           FROM dimmer_levels WHERE level IS NOT NULL)"""

LIT_SQL = """
lit AS (
  SELECT l.reading_id, l.room_number, l.timestamp, l.lamp_location, l.value,
    CASE WHEN l.lamp_location IN ('hidden_top', 'dinner_table', 'table', 'bed_left', 'bed_right') THEN d.p_led_w
         WHEN l.lamp_location IN ('closet', 'corridor_left', 'corridor_right', 'shower', 'cabinet', 'sink') THEN f.p_bulb_w
    END * (5.0 / 60.0) AS actual_wh,
    CASE WHEN l.lamp_location IN ('hidden_top', 'dinner_table', 'table', 'bed_left', 'bed_right') THEN f.p_led_w
         WHEN l.lamp_location IN ('closet', 'corridor_left', 'corridor_right', 'shower', 'cabinet', 'sink') THEN f.p_bulb_w
    END * (5.0 / 60.0) AS max_wh
  FROM clean_lamps l
  LEFT JOIN dimmer d ON d.level = CAST(round_even(trunc(l.value) * 254 / 100.0, 0) AS INTEGER)
  LEFT JOIN (SELECT * FROM dimmer WHERE level = 203) f ON true
  WHERE l.lamp_location <> 'none' AND l.value IS NOT NULL AND l.value > 0)"""

DIMMER_POWER_SQL = with_clean("SELECT level, p_led_w, p_bulb_w FROM dimmer", DIMMER_SQL)

LIGHTING_ENERGY_BY_LAMP_SQL = with_clean("""
SELECT room_number, lamp_location, coalesce(sum(actual_wh), 0.0) AS actual_wh, coalesce(sum(max_wh), 0.0) AS max_wh,
  CASE WHEN coalesce(sum(max_wh), 0.0) = 0 THEN 0.0
       ELSE 100.0 * (coalesce(sum(max_wh), 0.0) - coalesce(sum(actual_wh), 0.0)) / coalesce(sum(max_wh), 0.0) END AS saved_pct
FROM lit GROUP BY room_number, lamp_location
""", CLEAN_LAMPS_SQL, DIMMER_SQL, LIT_SQL)

LIGHTING_ENERGY_SUMMARY_SQL = with_clean("""
SELECT room_number, a AS actual_wh, m AS max_wh, m - a AS saved_wh,
  CASE WHEN m = 0 THEN 0.0 ELSE 100.0 * (m - a) / m END AS saved_pct, n AS n_rows
FROM (SELECT room_number, coalesce(sum(actual_wh), 0.0) AS a, coalesce(sum(max_wh), 0.0) AS m, count(*) AS n
      FROM lit GROUP BY room_number) t
""", CLEAN_LAMPS_SQL, DIMMER_SQL, LIT_SQL)

LIGHTING_DIMMABLE_SUMMARY_SQL = with_clean("""
SELECT room_number, a AS actual_wh, m AS max_wh, m - a AS saved_wh,
  CASE WHEN m = 0 THEN 0.0 ELSE 100.0 * (m - a) / m END AS saved_pct, n AS n_lamps
FROM (SELECT room_number, coalesce(sum(actual_wh), 0.0) AS a, coalesce(sum(max_wh), 0.0) AS m,
        count(DISTINCT lamp_location) AS n
      FROM lit WHERE lamp_location IN ('hidden_top', 'dinner_table', 'table', 'bed_left', 'bed_right')
      GROUP BY room_number) t
""", CLEAN_LAMPS_SQL, DIMMER_SQL, LIT_SQL)

LIGHTING_LED_VS_BULB_SQL = with_clean("""
SELECT room_number, CASE WHEN lamp_location IN ('hidden_top', 'dinner_table', 'table', 'bed_left', 'bed_right')
  THEN 'Dimmable LED' ELSE 'Non-dimmable bulb' END AS lamp_type,
  coalesce(sum(actual_wh), 0.0) AS actual_wh, coalesce(sum(max_wh), 0.0) AS max_wh
FROM lit GROUP BY 1, 2
""", CLEAN_LAMPS_SQL, DIMMER_SQL, LIT_SQL)

LIGHTING_ENERGY_SERIES_SQL = with_clean("""
SELECT g.room_number, g.bucket, coalesce(a.actual_wh, 0.0) AS actual_wh, coalesce(a.max_wh, 0.0) AS max_wh
FROM (SELECT room_number, unnest(generate_series(min(date_trunc('day', timestamp)), max(date_trunc('day', timestamp)),
        INTERVAL 1 DAY)) AS bucket FROM lit GROUP BY room_number) g
LEFT JOIN (SELECT room_number, date_trunc('day', timestamp) AS bucket, coalesce(sum(actual_wh), 0.0) AS actual_wh,
             coalesce(sum(max_wh), 0.0) AS max_wh FROM lit GROUP BY 1, 2) a
  ON a.room_number = g.room_number AND a.bucket = g.bucket
""", CLEAN_LAMPS_SQL, DIMMER_SQL, LIT_SQL)

LIGHTING_ENERGY_REPORT_SQL = with_clean("""
SELECT room_number, a AS actual_wh, m AS max_wh, m - a AS saved_wh,
  CASE WHEN m = 0 THEN 0.0 ELSE 100.0 * (m - a) / m END AS saved_pct, n AS n_rows,
  da AS dim_actual_wh, dm AS dim_max_wh, CASE WHEN dm = 0 THEN 0.0 ELSE 100.0 * (dm - da) / dm END AS dim_saved_pct,
  nd AS n_dim_lamps
FROM (SELECT room_number, coalesce(sum(actual_wh), 0.0) AS a, coalesce(sum(max_wh), 0.0) AS m, count(*) AS n,
        coalesce(sum(actual_wh) FILTER (WHERE lamp_location IN ('hidden_top', 'dinner_table', 'table', 'bed_left', 'bed_right')), 0.0) AS da,
        coalesce(sum(max_wh) FILTER (WHERE lamp_location IN ('hidden_top', 'dinner_table', 'table', 'bed_left', 'bed_right')), 0.0) AS dm,
        count(DISTINCT lamp_location) FILTER (WHERE lamp_location IN ('hidden_top', 'dinner_table', 'table', 'bed_left', 'bed_right')) AS nd
      FROM lit GROUP BY room_number) t
""", CLEAN_LAMPS_SQL, DIMMER_SQL, LIT_SQL)

LIGHTING_DAY_TREND_SQL = with_clean("""
SELECT k.room_number, k.lamp_location, k.day, CAST(k.day AS TIMESTAMP) + to_minutes(CAST(s.slot * 5 AS BIGINT)) AS slot_start,
  coalesce(v.value, 0.0) AS value
FROM (SELECT DISTINCT room_number, lamp_location, CAST(timestamp AS DATE) AS day FROM clean_lamps
      WHERE value IS NOT NULL AND lamp_location IS NOT NULL) k
CROSS JOIN (SELECT CAST(range AS INTEGER) AS slot FROM range(0, 288)) s
LEFT JOIN (SELECT room_number, lamp_location, CAST(timestamp AS DATE) AS day,
             CAST((hour(timestamp) * 60 + minute(timestamp)) // 5 AS INTEGER) AS slot, avg(value) AS value
           FROM clean_lamps WHERE value IS NOT NULL AND lamp_location IS NOT NULL GROUP BY 1, 2, 3, 4) v
  ON v.room_number = k.room_number AND v.lamp_location = k.lamp_location AND v.day = k.day AND v.slot = s.slot
""", CLEAN_LAMPS_SQL)

LIGHTING_DAILY_MEAN_SQL = with_clean("""
SELECT room_number, CAST(timestamp AS DATE) AS day, strftime(CAST(timestamp AS DATE), '%d.%m.%Y') AS day_label,
  avg(value) AS mean_value, count(*) AS rows FROM clean_lamps WHERE value IS NOT NULL GROUP BY 1, 2, 3
""", CLEAN_LAMPS_SQL)

LAMP_VALUE_MAP_SQL = with_clean("""
SELECT reading_id, room_number, lamp_location, CAST(timestamp AS DATE) AS day,
  hour(timestamp) + minute(timestamp) / 60.0 AS time_of_day, value FROM clean_lamps WHERE value IS NOT NULL
""", CLEAN_LAMPS_SQL)
