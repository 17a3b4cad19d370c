"""Energy of stretches of time: what each hotel stay used, and what vacant rooms did."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from innsight.functions import lighting as L
from innsight.operators import ranking
from innsight.plans import hvac_energy
from innsight.plans.hvac_energy import POWER_ROWS_SQL
from innsight.plans.lighting_energy import DIMMER_SQL, LIT_SQL
from innsight.session import materialize
from innsight.sources.tables import CLEAN_BOOKINGS_SQL, CLEAN_CLIMATE_SQL, CLEAN_LAMPS_SQL, CLEAN_MOTION_SQL, Tables, with_clean

CLOCK_TIME = r"^([01]\d|2[0-3]):[0-5]\d$"


def energy_moments(climate: DataFrame, lamps: DataFrame, dimmer_levels: DataFrame) -> DataFrame:
    """Energy and sensor rows of each room, time and system, with the ``day``."""
    hvac = hvac_energy.power_rows(climate).groupBy("room_number", "timestamp").agg(
        F.sum("energy_wh").alias("hvac_wh"), F.count("*").alias("climate_rows"))
    lit = L.with_lamp_watts(lamps.select("room_number", "timestamp", "lamp_location", "value"), L.watts_lookup(dimmer_levels))
    wh = F.when(L.is_lit(F.col("lamp_location"), F.col("value")), F.col("actual_w") * L.SAMPLE_HOURS)
    light = lit.groupBy("room_number", "timestamp").agg(F.sum(wh).alias("lighting_wh"), F.count("*").alias("lamp_rows"))
    return hvac.unionByName(light, allowMissingColumns=True).withColumn("day", F.to_date("timestamp"))


def stay_days(bookings: DataFrame, *readings: DataFrame) -> DataFrame:
    """Each stay's ``start`` (check-in, included) and ``end`` (check-out, excluded), once for each ``day`` that it touches.

    Stays are cut to the days that have readings, so a mistyped year costs nothing.
    """
    times = functools.reduce(DataFrame.union, [r.select("timestamp") for r in readings])
    first, last = times.agg(F.to_date(F.min("timestamp")), F.to_date(F.max("timestamp"))).first()

    def moment(which: str):
        clock = F.when(F.col(f"{which}_time").rlike(CLOCK_TIME), F.col(f"{which}_time"))
        return F.col(f"{which}_date").cast("timestamp_ntz") + F.make_dt_interval(
            F.lit(0), F.substring(clock, 1, 2).cast("int"), F.substring(clock, 4, 2).cast("int"))

    stays = bookings.select("reservation_id", "room_number", "total_nights", moment("check_in").alias("start"), moment("check_out").alias("end"))
    day_in = F.greatest(F.to_date("start"), F.lit(first).cast("date"))
    day_out = F.least(F.to_date("end"), F.lit(last).cast("date"))
    return stays.where((F.col("start") < F.col("end")) & (day_in <= day_out)).withColumn("day", F.explode(F.sequence(day_in, day_out)))


def energy_of_stays(bookings: DataFrame, climate: DataFrame, lamps: DataFrame, dimmer_levels: DataFrame) -> DataFrame:
    """HVAC and lighting energy between check-in (included) and check-out (excluded).

    Sensor rows are summed by room and time, then meet the stays on room and day.
    """
    used, nights = energy_moments(climate, lamps, dimmer_levels), stay_days(bookings, climate, lamps)
    within = used.join(nights, ["room_number", "day"]).where((F.col("timestamp") >= F.col("start")) & (F.col("timestamp") < F.col("end")))
    sums = within.groupBy("reservation_id", "room_number", "total_nights").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("hvac_wh", "lighting_wh", "climate_rows", "lamp_rows")])
    total = F.col("hvac_wh") + F.col("lighting_wh")
    return sums.select("reservation_id", "room_number", "hvac_wh", "lighting_wh", total.alias("total_wh"),
                       F.try_divide(total, F.col("total_nights")).alias("wh_per_night"), "climate_rows", "lamp_rows")


def vacant_spells(motion: DataFrame) -> DataFrame:
    """Longest runs of a room's motion rows with the state vacant; rows without a state are left out.

    A spell ends with the room's next row, or five minutes after its last one.
    """
    rows = motion.where(F.trim("room_state") != "").select(
        "room_number", "timestamp", "reading_id", (F.lower(F.trim("room_state")) == "vacant").alias("vacant"))
    numbered = ranking.sorted_positions(rows, ["room_number"], ["timestamp", "reading_id"])
    turns = ranking.blocked_rows_window(numbered, ["room_number"], "rn", {"before": lambda w: F.lag("vacant").over(w)}, lookback_rows=1)
    # From here on there is a row for each change of state, not for each sample.
    turns = turns.where(~F.col("vacant").eqNullSafe(F.col("before")))
    last = numbered.groupBy("room_number").agg((F.max("timestamp") + F.expr("INTERVAL 5 MINUTES")).alias("last"))
    turns = turns.withColumn("next", F.lead("timestamp").over(Window.partitionBy("room_number").orderBy("rn")))
    return turns.where("vacant").join(last, "room_number").select(
        F.col("reading_id").alias("first_reading_id"), "room_number", F.col("timestamp").alias("spell_start"), F.coalesce("next", "last").alias("spell_end"))


def energy_of_vacant_spells(motion: DataFrame, bookings: DataFrame, climate: DataFrame, lamps: DataFrame, dimmer_levels: DataFrame) -> DataFrame:
    """Energy that rooms used while they stood vacant, and whether they were booked when that began."""
    spells = materialize(vacant_spells(motion))
    start, end = F.col("spell_start"), F.col("spell_end")
    days = spells.withColumn("day", F.explode(F.sequence(F.to_date(start), F.to_date(end))))
    used = energy_moments(climate, lamps, dimmer_levels).join(days, ["room_number", "day"]).where((F.col("timestamp") >= start) & (F.col("timestamp") < end))
    sums = used.groupBy("first_reading_id").agg(*[F.sum(c).alias(c) for c in ("hvac_wh", "lighting_wh")])
    begun = spells.withColumn("day", F.to_date(start)).join(stay_days(bookings, motion), ["room_number", "day"])
    booked = begun.where((start >= F.col("start")) & (start < F.col("end"))).select("first_reading_id", F.lit(True).alias("booked")).distinct()
    return spells.join(sums, "first_reading_id", "left").join(booked, "first_reading_id", "left").select(
        *spells.columns, *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("hvac_wh", "lighting_wh")], F.coalesce("booked", F.lit(False)).alias("booked"))


def energy_per_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy of every reservation whose room has readings during the stay."""
    t = Tables(spark, data_dir)
    return energy_of_stays(t.bookings, t.climate, t.lamps, t.dimmer)


def energy_while_vacant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every spell in which a room stood vacant, with its energy."""
    t = Tables(spark, data_dir)
    return energy_of_vacant_spells(t.motion, t.bookings, t.climate, t.lamps, t.dimmer)


_STAYS_SQL = """
stays AS (SELECT *, check_in_date + CAST(check_in_time AS TIME) AS a, check_out_date + CAST(check_out_time AS TIME) AS b FROM clean_bookings
  WHERE regexp_full_match(check_in_time, '([01][0-9]|2[0-3]):[0-5][0-9]') AND regexp_full_match(check_out_time, '([01][0-9]|2[0-3]):[0-5][0-9]'))"""

ENERGY_WHILE_VACANT_SQL = with_clean("""
SELECT s.*, coalesce((SELECT sum(power_w * 5 / 60) FROM power_rows p WHERE p.room_number = s.room_number AND p.timestamp >= spell_start AND p.timestamp < spell_end), 0) AS hvac_wh,
  coalesce((SELECT sum(lit.actual_wh) FROM clean_lamps c JOIN lit USING (reading_id)
            WHERE c.room_number = s.room_number AND c.timestamp >= spell_start AND c.timestamp < spell_end), 0) AS lighting_wh,
  EXISTS (SELECT 1 FROM stays b WHERE b.room_number = s.room_number AND spell_start >= b.a AND spell_start < b.b) AS booked
FROM (SELECT arg_min(reading_id, (timestamp, reading_id)) AS first_reading_id, room_number, min(timestamp) AS spell_start,
        max(coalesce(after, timestamp + INTERVAL 5 MINUTES)) AS spell_end
      FROM runs WHERE vacant GROUP BY room_number, run) s
""", CLEAN_BOOKINGS_SQL, _STAYS_SQL, CLEAN_CLIMATE_SQL, POWER_ROWS_SQL, CLEAN_LAMPS_SQL, DIMMER_SQL, LIT_SQL, CLEAN_MOTION_SQL, """
m AS (SELECT *, lower(trim(room_state)) = 'vacant' AS vacant, lead(timestamp) OVER (PARTITION BY room_number ORDER BY timestamp, reading_id) AS after,
    row_number() OVER (PARTITION BY room_number ORDER BY timestamp, reading_id) AS n
  FROM clean_motion WHERE trim(room_state) <> '')""", """
runs AS (SELECT *, n - row_number() OVER (PARTITION BY room_number, vacant ORDER BY n) AS run FROM m)""")

ENERGY_PER_STAY_SQL = with_clean("""
SELECT s.reservation_id, s.room_number, coalesce(sum(hvac), 0) AS hvac_wh, coalesce(sum(light), 0) AS lighting_wh,
  coalesce(sum(hvac), 0) + coalesce(sum(light), 0) AS total_wh,
  (coalesce(sum(hvac), 0) + coalesce(sum(light), 0)) / nullif(s.total_nights, 0) AS wh_per_night,
  count(*) FILTER (WHERE kind = 'c') AS climate_rows, count(*) FILTER (WHERE kind = 'l') AS lamp_rows
FROM (SELECT *, check_in_date + CAST(check_in_time AS TIME) AS a, check_out_date + CAST(check_out_time AS TIME) AS b FROM clean_bookings
      WHERE regexp_full_match(check_in_time, '([01][0-9]|2[0-3]):[0-5][0-9]')
        AND regexp_full_match(check_out_time, '([01][0-9]|2[0-3]):[0-5][0-9]')) s
JOIN (SELECT room_number, timestamp, 'c' AS kind, power_w * 5 / 60 AS hvac, NULL AS light FROM power_rows
      UNION ALL SELECT c.room_number, c.timestamp, 'l', NULL, lit.actual_wh FROM clean_lamps c LEFT JOIN lit USING (reading_id)) u
  ON u.room_number = s.room_number AND u.timestamp >= s.a AND u.timestamp < s.b
GROUP BY s.reservation_id, s.room_number, s.total_nights
""", CLEAN_BOOKINGS_SQL, CLEAN_CLIMATE_SQL, POWER_ROWS_SQL, CLEAN_LAMPS_SQL, DIMMER_SQL, LIT_SQL)
