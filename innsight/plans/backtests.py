"""Back-tests of the recommendation policies and the savings reports built on them.

The HVAC back-test replays the energy-saving setpoint on every climate
sample; the lighting back-test replays the rule-based lamp recommendation at
every timestamp for the five dimmable lamps, with recent means from
windows (day slices with halos, two-level running sums) instead of
re-filtering history per timestamp.  Savings reports keep one stored result
per day so reruns only compute new days.
"""

from __future__ import annotations

import datetime as dt
import functools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from innsight.functions import hvac as H
from innsight.functions import lighting as L
from innsight.operators import intervals, timewindows
from innsight.plans import features as feature_plans
from innsight.plans.features import _SETPOINT_TARGETS_SQL as _TARGETS
from innsight.session import RUN, new_run_id, run_dir
from innsight.sources import store
from innsight.sources.tables import CLEAN_CLIMATE_SQL, CLEAN_LAMPS_SQL, MOMENT, Tables, with_clean

HOUR = 3600
DAY = 86_400
#: Columns that a day's replay depends on.
HVAC_INPUTS = ("reading_id", "room_number", "timestamp", "room_temp", "outside_temp", "setpoint", "ideal_temp", "size_m2", "hvac_mode", "ac_persona",
               "room_state", "pir_motion")
REPLAYED = ("lamp_location", "value", "room_state", "lighting_persona")
LIGHTING_INPUTS = (*MOMENT, *REPLAYED)
ALL_TIME, HOTEL = "all_available_days", "hotel"


# ---- HVAC -------------------------------------------------------------------------

def hvac_rows(climate: DataFrame, room_number=None, start=None, end=None) -> DataFrame:
    """Per sample in [start, end]: current versus recommended setpoint, modes, power, energy."""
    rows = climate if room_number is None else climate.where(F.col("room_number") == room_number)
    rows = intervals.closed(rows, start, end)
    out = feature_plans.setpoint_targets(rows, keep=["room_number", "timestamp", "setpoint"])
    return out.select(
        "reading_id", "room_number", "timestamp", F.coalesce("setpoint", F.lit(0.0)).alias("setpoint"), "recommended_setpoint", "current_energy_mode",
        "target_mode", "current_power_w", "target_power_w",
        (F.col("current_power_w") * H.SAMPLE_HOURS).alias("current_wh"),
        (F.col("target_power_w") * H.SAMPLE_HOURS).alias("recommended_wh")) \
        .withColumn("saved_wh", F.col("current_wh") - F.col("recommended_wh"))


def _three_way(df: DataFrame, actual: str, ai: str, full: str) -> list:
    a, i, m = F.col(actual), F.col(ai), F.col(full)
    pct = lambda num, den: F.when(den == 0, 0.0).otherwise(100.0 * num / den)
    return [pct(m - a, m).alias("saved_vs_max_pct"), pct(m - i, m).alias("ai_vs_max_pct"),
            pct(a - i, a).alias("ai_vs_actual_pct")]


def hvac_daily(backtest: DataFrame) -> DataFrame:
    """Per room and day: actual, recommended and dominant-mode full-power energy."""
    heat = F.count_if(F.col("current_energy_mode") == "heating")
    cool = F.count_if(F.col("current_energy_mode") == "cooling")
    agg = backtest.groupBy("room_number", F.to_date("timestamp").alias("day")).agg(
        F.sum("current_wh").alias("actual_wh"), F.sum("recommended_wh").alias("ai_wh"),
        F.count(F.lit(1)).alias("rows"), heat.alias("_heat"), cool.alias("_cool"))
    rated = F.when(F.col("_heat") >= F.col("_cool"), H.RATED_POWER_W["heating"]).otherwise(H.RATED_POWER_W["cooling"])
    agg = agg.withColumn("max_wh", rated * F.col("rows") * H.SAMPLE_HOURS)
    return agg.select("room_number", "day", "actual_wh", "ai_wh", "max_wh",
                      *_three_way(agg, "actual_wh", "ai_wh", "max_wh"), "rows", "_heat", "_cool")


def _monthly_totals(daily: DataFrame) -> DataFrame:
    month = F.date_trunc("month", F.col("day").cast("timestamp_ntz")).cast("date").alias("month")
    return daily.groupBy("room_number", month).agg(
        F.sum("actual_wh").alias("actual_wh"), F.sum("ai_wh").alias("ai_wh"),
        F.sum("max_wh").alias("max_wh"), F.sum("rows").alias("rows"),
        F.sum("_heat").alias("_heat"), F.sum("_cool").alias("_cool"))


def _month_rated_wh() -> Column:
    """Full-power energy of a month from its own dominant mode over all its rows."""
    rated = F.when(F.col("_heat") >= F.col("_cool"), H.RATED_POWER_W["heating"]).otherwise(H.RATED_POWER_W["cooling"])
    return rated * F.col("rows") * H.SAMPLE_HOURS


def hvac_monthly(daily: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Two monthly roll-ups: baseline as the sum of daily baselines, and baseline
    recomputed from the month's dominant mode over all its rows."""
    agg = _monthly_totals(daily)
    from_daily = agg.select("room_number", "month", "actual_wh", "ai_wh", "max_wh",
                            *_three_way(agg, "actual_wh", "ai_wh", "max_wh"), "rows")
    re = agg.withColumn("max_wh", _month_rated_wh())
    recomputed = re.select("room_number", "month", "actual_wh", "ai_wh", "max_wh",
                           *_three_way(re, "actual_wh", "ai_wh", "max_wh"), "rows")
    return from_daily, recomputed


def hvac_monthly_both(daily: DataFrame) -> DataFrame:
    """Both monthly roll-ups in one table, told apart by ``baseline``
    (``sum_of_daily`` or ``recomputed``); one aggregation feeds both rows."""
    agg = _monthly_totals(daily)
    both = agg.select("room_number", "month", "actual_wh", "ai_wh", "rows", F.inline(F.array(
        F.struct(F.lit("sum_of_daily").alias("baseline"), F.col("max_wh").alias("max_wh")),
        F.struct(F.lit("recomputed").alias("baseline"), _month_rated_wh().alias("max_wh")))))
    return both.select("room_number", "month", "baseline", "actual_wh", "ai_wh", "max_wh",
                       *_three_way(both, "actual_wh", "ai_wh", "max_wh"), "rows")


def stored_hvac(climate: DataFrame | store.Daily, path: str, summed: Callable[[DataFrame], DataFrame], force: bool = False) -> DataFrame:
    """The back-test of each day, ``summed`` and stored."""
    table = store.as_daily(climate)
    return store.update(table.rows.sparkSession, path, store.fingerprints(table.rows.select(*HVAC_INPUTS)), lambda days: summed(hvac_rows(table.on_days(days))), force)


def hvac_savings(climate: DataFrame | store.Daily, out_dir: str, force: bool = False) -> DataFrame:
    """Daily HVAC savings stored per day (resumable), with the monthly roll-ups written beside.

    Days with new or late rows are computed again.
    """
    daily = stored_hvac(climate, f"{out_dir}/daily", hvac_daily, force)
    from_daily, recomputed = hvac_monthly(daily)
    # The roll-ups cover the whole store as it is now: one new run folder each time.
    run = f"{RUN}={new_run_id()}"
    from_daily.write.parquet(f"{out_dir}/monthly_from_daily/{run}")
    recomputed.write.parquet(f"{out_dir}/monthly_recomputed/{run}")
    return daily.select("room_number", "day", "actual_wh", "ai_wh", "max_wh", "saved_vs_max_pct", "ai_vs_max_pct",
                        "ai_vs_actual_pct", "rows")


# ---- lighting ---------------------------------------------------------------------

def lamp_moments(rows: DataFrame, level: Column) -> DataFrame:
    """One row for each room and time: occupancy and persona of its last reading, and ``lamps`` with the last
    ``level`` of each dimmable lamp (NULL without a reading), the sum ``v`` of its levels and their number ``n``."""
    def last(text: Column, known: list[str]) -> Column:
        """The last reading's text, by its number: Spark sums numbers up in a hash table, but has to sort for texts."""
        names = F.array(*map(F.lit, known))
        return F.element_at(names, F.max_by(F.array_position(names, text).cast("int"), "reading_id"))

    def lamp(name: str) -> Column:
        own = F.col("lamp_location") == name
        return F.struct(F.lit(name).alias("lamp"), F.max_by(F.when(own, level), F.when(own, F.col("reading_id"))).alias("level"),
                        F.coalesce(F.sum(F.when(own, level)), F.lit(0.0)).alias("v"), F.count_if(own).alias("n"))

    return rows.groupBy("room_number", "timestamp").agg(
        last(L.normalise_occupancy(F.col("room_state")), list(L.OCCUPANCY_STATES)).alias("occupancy"),
        last(L.normalise_persona(F.col("lighting_persona")), [*L.PERSONA_POLICY, L.UNKNOWN_PERSONA]).alias("persona"),
        F.array(*map(lamp, L.DIMMABLE_LAMPS)).alias("lamps"))


def lighting_replay(lamps: DataFrame, dimmer_levels: DataFrame, room_number=None, start=None, end=None,
                    lookback_hours: int = 24, restart_daily: bool = False) -> DataFrame:
    """Rule-based lamp recommendation replayed at every timestamp of the interval
    for the five dimmable lamps.

    Context (occupancy, persona) is the row recorded at that timestamp; the
    current level is the lamp's reading at that timestamp (0 when absent); recent
    means are the lamp's means over the last 1 h and 3 h and its running mean
    since the replay window opened (start - lookback, or each day's start -
    lookback with ``restart_daily``).
    """
    rows = lamps.where(F.col("lamp_location") != L.NO_LAMP)
    if room_number is not None:
        rows = rows.where(F.col("room_number") == room_number)
    lo = None
    if start is not None:
        s = dt.datetime.fromisoformat(start) if isinstance(start, str) else start
        lo = s - dt.timedelta(hours=lookback_hours)
    rows = intervals.closed(rows, lo, end)
    v = F.coalesce("value", F.lit(0.0))
    slots = timewindows.with_halo(lamp_moments(rows, v), "timestamp", max(3, lookback_hours if restart_daily else 0) * HOUR)
    # A room's day is moved with one row for each time, and has one for each lamp only then.
    slots = slots.repartition("room_number", "_slice").select("room_number", "timestamp", "occupancy", "persona", "_sec", "_slice", "_halo", F.inline("lamps"))
    of_slice = Window.partitionBy("room_number", "lamp", "_slice").orderBy("_sec")

    def so_far(total: Column | str, seconds_ago: int = 0) -> Column:
        return F.coalesce(F.sum(total).over(of_slice.rangeBetween(Window.unboundedPreceding, -seconds_ago)), F.lit(0))

    def trailing_mean(seconds: int) -> Column:
        return F.try_divide(so_far("v") - so_far("v", seconds + 1), so_far("n") - so_far("n", seconds + 1))

    means = {"mean_1h": trailing_mean(HOUR), "mean_3h": trailing_mean(3 * HOUR)}
    if restart_daily:
        # A slice begins with the lookback of its day.
        slots = slots.withColumns(means | {"mean_24h": F.try_divide(so_far("v"), so_far("n"))})
    else:
        own = {c: so_far(F.when(~F.col("_halo"), F.col(c))) for c in ("v", "n")}
        slots = slots.withColumns(means | {f"today_{c}": total for c, total in own.items()})
        # One row for each room, lamp and day.
        days = rows.where(L.is_dimmable(F.col("lamp_location"))).groupBy(
            "room_number", F.col("lamp_location").alias("lamp"), F.floor(timewindows.epoch_seconds(F.col("timestamp")) / DAY).alias("_slice")).agg(
            F.sum(v).alias("v"), F.count("*").alias("n"))
        earlier = Window.partitionBy("room_number", "lamp").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
        days = days.select("room_number", "lamp", "_slice", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"before_{c}") for c in ("v", "n")])
        slots = slots.join(days, ["room_number", "lamp", "_slice"], "left").withColumn(
            "mean_24h", F.try_divide(F.col("before_v") + F.col("today_v"), F.col("before_n") + F.col("today_n")))
    out = intervals.closed(slots.where(~F.col("_halo")), start, end).select(
        "room_number", "timestamp", "lamp", "occupancy", "persona", F.coalesce("level", F.lit(0.0)).alias("current_level"),
        *[F.when(F.col("n") > 0, F.col(c)).otherwise(0.0).alias(c) for c in ("mean_1h", "mean_3h", "mean_24h")])
    level, _ = L.rule_level(F.col("lamp"), F.col("current_level"),
                            [F.col("mean_1h"), F.col("mean_3h"), F.col("mean_24h")], F.col("occupancy"),
                            F.col("persona"))
    out = out.withColumn("recommended_level", level).withColumn("_full", F.lit(L.LEVEL_MAX))
    lookup = L.watts_lookup(dimmer_levels)
    out = L.with_level_energy(out, lookup, "lamp", "current_level", "current_wh")
    out = L.with_level_energy(out, lookup, "lamp", "_full", "full_brightness_wh")
    out = L.with_level_energy(out, lookup, "lamp", "recommended_level", "recommended_wh")
    return out.select("room_number", "timestamp", "lamp", "occupancy", "persona", "current_level",
                      "recommended_level", "current_wh", "full_brightness_wh", "recommended_wh",
                      (F.col("full_brightness_wh") - F.col("recommended_wh")).alias("energy_change_wh"))


def lighting_monthly(replay: DataFrame) -> DataFrame:
    """Energy of a replay per room and month: as recorded, as recommended and at full brightness."""
    agg = replay.groupBy("room_number", F.date_format("timestamp", "yyyy-MM").alias("month")).agg(
        F.sum("current_wh").alias("actual_wh"), F.sum("recommended_wh").alias("ai_wh"), F.sum("full_brightness_wh").alias("max_wh"))
    return agg.select("*", *_three_way(agg, "actual_wh", "ai_wh", "max_wh"))


def by_period(hours: DataFrame, keys: list[str], **sums: Column) -> DataFrame:
    """``sums`` for each of ``keys`` and hour, day, month and all time, in one aggregation.

    ``hours`` has the column ``hour``.  ``period`` names the kind of period and
    ``period_start`` its start, which all time has none of.
    """
    periods = {"hour": F.col("hour"), "day": F.date_trunc("day", "hour"), "month": F.date_trunc("month", "hour")}
    rows = hours.select("*", *[start.alias(f"of_{p}") for p, start in periods.items()])
    kinds = [[*keys, f"of_{p}"] for p in periods]
    found = rows.groupingSets([*kinds, keys], *keys, *[f"of_{p}" for p in periods]).agg(*[total.alias(name) for name, total in sums.items()])
    start = F.coalesce(*[F.col(f"of_{p}") for p in periods])
    period = functools.reduce(lambda kind, p: kind.when(F.col(f"of_{p}").isNotNull(), p), periods, F.when(F.lit(False), ""))
    return found.select(*keys, period.otherwise(ALL_TIME).alias("period"), start.alias("period_start"), *sums)


def lighting_hours(replay: DataFrame) -> DataFrame:
    """Energy and records of a lighting replay per room and hour."""
    hour = F.date_trunc("hour", "timestamp")
    return replay.groupBy("room_number", F.to_date("timestamp").alias("day"), hour.alias("hour")).agg(
        F.sum("current_wh").alias("current_wh"), F.sum("recommended_wh").alias("recommended_wh"),
        F.sum("full_brightness_wh").alias("full_brightness_wh"), F.count("*").alias("records"))


def stored_lighting_hours(lamps: DataFrame | store.Daily, dimmer_levels: DataFrame, out_dir: str, force: bool = False) -> DataFrame:
    """Hourly sums of the daily replay, stored per day.

    A day's replay looks back to the start of the day before, so a late row changes
    its own day and the next.
    """
    table = store.as_daily(lamps)

    def compute(days: store.Days) -> DataFrame:
        rows = table.on_days(sorted({*days, *(d - dt.timedelta(days=1) for d in days)}))
        return lighting_hours(lighting_replay(rows, dimmer_levels, restart_daily=True).where(store.on_days(days)))

    calibration = sorted(map(str, L.watts_lookup(dimmer_levels).collect()))  # 510 rows at most
    prints = store.fingerprints(table.rows.where(F.col("lamp_location") != L.NO_LAMP).select(*LIGHTING_INPUTS), reach=1, also=calibration)
    return store.update(dimmer_levels.sparkSession, f"{out_dir}/hourly", prints, compute, force)


def lighting_savings(lamps: DataFrame | store.Daily, dimmer_levels: DataFrame, out_dir: str, force: bool = False) -> DataFrame:
    """Lighting savings per room by hour, day, month and in all, from the stored daily replay."""
    energy = ("current_wh", "recommended_wh", "full_brightness_wh")
    found = by_period(stored_lighting_hours(lamps, dimmer_levels, out_dir, force), ["room_number"], **{c: F.sum(c) for c in energy})
    return found.select("*", *_three_way(found, *energy))


# ---- both systems -----------------------------------------------------------------

def hvac_hours(backtest: DataFrame) -> DataFrame:
    """Energy, records and modes of an HVAC back-test per room and hour.

    ``day_max_wh`` is the hour's part of its day's full-power energy, which a month adds up.
    """
    mode = F.col("current_energy_mode")
    hours = backtest.groupBy("room_number", F.to_date("timestamp").alias("day"), F.date_trunc("hour", "timestamp").alias("hour")).agg(
        F.sum("current_wh").alias("current_wh"), F.sum("recommended_wh").alias("recommended_wh"), F.count("*").alias("records"),
        F.count_if(mode == "heating").alias("heating"), F.count_if(mode == "cooling").alias("cooling"))
    day = Window.partitionBy("room_number", "day")
    return hours.withColumn("day_max_wh", full_power_wh(F.sum("heating").over(day), F.sum("cooling").over(day), F.col("records")))


def full_power_wh(heating: Column, cooling: Column, records: Column) -> Column:
    """Energy of ``records`` samples at the rated power of the mode that more of them had; heating wins a tie."""
    return F.when(heating >= cooling, H.RATED_POWER_W["heating"]).otherwise(H.RATED_POWER_W["cooling"]) * records * H.SAMPLE_HOURS


def statement(hvac: DataFrame, lighting: DataFrame) -> DataFrame:
    """Savings of both systems for each room and the hotel, by hour, day, month and in all."""
    energy = {"actual_wh": F.sum("current_wh"), "ai_wh": F.sum("recommended_wh"), "records": F.sum("records")}
    climate = by_period(hvac, ["room_number"], **energy, heating=F.sum("heating"), cooling=F.sum("cooling"), day_max_wh=F.sum("day_max_wh"))
    full = F.when(F.col("period") == "month", F.col("day_max_wh")).otherwise(full_power_wh(F.col("heating"), F.col("cooling"), F.col("records")))
    lamps = by_period(lighting, ["room_number"], **energy, max_wh=F.sum("full_brightness_wh"))
    period = (F.when(F.col("period") == "hour", F.date_format("period_start", "yyyy-MM-dd HH:00:00")).when(F.col("period") == "day", F.date_format("period_start", "yyyy-MM-dd"))
              .when(F.col("period") == "month", F.date_format("period_start", "yyyy-MM")).otherwise(ALL_TIME))
    columns = ["room_number", period.alias("period"), "actual_wh", "ai_wh", "max_wh", "records"]
    rooms = climate.withColumn("max_wh", full).select(F.lit("hvac").alias("system"), *columns).unionByName(
        lamps.select(F.lit("lighting").alias("system"), *columns))
    # Rooms once as themselves and once as a part of the hotel.
    scopes = F.explode(F.array(F.col("room_number").cast("string"), F.lit(HOTEL)))
    found = rooms.withColumn("scope", scopes).groupBy("system", "scope", "period").agg(
        *[F.sum(c).alias(c) for c in ("actual_wh", "ai_wh", "max_wh", "records")])
    return found.select("system", "scope", "period", "actual_wh", "ai_wh", "max_wh", *_three_way(found, "actual_wh", "ai_wh", "max_wh"), "records")


# ---- jobs over a data folder ------------------------------------------------------

def daily(tables: Tables, name: str) -> store.Daily:
    """A sensor table by days, cleaned when they are read; files of other days are not opened."""
    def read(days: store.Days) -> DataFrame:
        bounds = (min(days), max(days) + dt.timedelta(days=1)) if days else (None, None)
        if name == "lamp_readings":
            return tables.lamps_by_moment(*REPLAYED, start=bounds[0], end=bounds[1], where=store.on_days(days))
        return tables.between(name, *bounds, where=store.on_days(days))
    return store.Daily(tables.stored(name), read)


def hvac_backtest(spark: SparkSession, data_dir: str, room_number=None, start=None, end=None,
                  out_dir: str | None = None) -> DataFrame:
    rows = hvac_rows(Tables(spark, data_dir).between("climate_readings", start, end), room_number, start, end)
    out_dir = out_dir or run_dir(spark, "hvac_backtest")
    (rows.groupBy("room_number").agg(*[F.sum(c).alias(c) for c in ("current_wh", "recommended_wh", "saved_wh")],
                                     F.count(F.lit(1)).alias("rows"))
     .write.parquet(f"{out_dir}/room_totals"))
    return rows


def hvac_savings_report(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        force: bool = False) -> DataFrame:
    return hvac_savings(daily(Tables(spark, data_dir), "climate_readings"), out_dir or run_dir(spark, "hvac_savings"), force)


def hvac_monthly_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly HVAC savings per room with the full-power baseline taken both ways:
    summed from each day's dominant mode, and recomputed from the month's."""
    return hvac_monthly_both(hvac_daily(hvac_rows(Tables(spark, data_dir).climate)))


def lighting_backtest(spark: SparkSession, data_dir: str, room_number=None, start=None, end=None,
                      lookback_hours: int = 24) -> DataFrame:
    t = Tables(spark, data_dir)
    return lighting_replay(t.lamps_by_moment(*REPLAYED), t.dimmer, room_number, start, end, lookback_hours)


def lighting_monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly lighting savings of every room had it followed the rule's advice."""
    t = Tables(spark, data_dir)
    return lighting_monthly(lighting_replay(t.lamps_by_moment(*REPLAYED), t.dimmer, restart_daily=True))


def lighting_savings_report(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            force: bool = False) -> DataFrame:
    t = Tables(spark, data_dir)
    return lighting_savings(daily(t, "lamp_readings"), t.dimmer, out_dir or run_dir(spark, "lighting_savings"), force)


def savings_statement(spark: SparkSession, data_dir: str, out_dir: str | None = None, force: bool = False) -> DataFrame:
    """One statement of HVAC and lighting savings: rooms and hotel, by hour, day, month and in all.

    Hourly results are stored per day in ``out_dir``; a later run only computes days
    that are new or have late rows, or all with ``force``.
    """
    t, out_dir = Tables(spark, data_dir), out_dir or run_dir(spark, "savings")
    hvac = stored_hvac(daily(t, "climate_readings"), f"{out_dir}/hvac_hourly", hvac_hours, force)
    return statement(hvac, stored_lighting_hours(daily(t, "lamp_readings"), t.dimmer, f"{out_dir}/lighting", force))


# ---- reference SQL (DuckDB) -------------------------------------------------------

HVAC_BACKTEST_SQL = with_clean("""
SELECT c.reading_id, c.room_number, c.timestamp, coalesce(c.setpoint, 0.0) AS setpoint, t.recommended_setpoint,
  t.current_energy_mode, t.target_mode, t.current_power_w, t.target_power_w,
  t.current_power_w * (5.0 / 60.0) AS current_wh, t.target_power_w * (5.0 / 60.0) AS recommended_wh,
  t.current_power_w * (5.0 / 60.0) - t.target_power_w * (5.0 / 60.0) AS saved_wh
FROM clean_climate c JOIN setpoint_targets t USING (reading_id)
""", CLEAN_CLIMATE_SQL, _TARGETS)

HVAC_SAVINGS_REPORT_SQL = with_clean("""
SELECT room_number, day, actual_wh, ai_wh, max_wh,
  CASE WHEN max_wh = 0 THEN 0.0 ELSE 100.0 * (max_wh - actual_wh) / max_wh END AS saved_vs_max_pct,
  CASE WHEN max_wh = 0 THEN 0.0 ELSE 100.0 * (max_wh - ai_wh) / max_wh END AS ai_vs_max_pct,
  CASE WHEN actual_wh = 0 THEN 0.0 ELSE 100.0 * (actual_wh - ai_wh) / actual_wh END AS ai_vs_actual_pct, rows
FROM (SELECT c.room_number, CAST(c.timestamp AS DATE) AS day, sum(t.current_power_w * (5.0 / 60.0)) AS actual_wh,
        sum(t.target_power_w * (5.0 / 60.0)) AS ai_wh, count(*) AS rows,
        CASE WHEN count(*) FILTER (WHERE t.current_energy_mode = 'heating')
                  >= count(*) FILTER (WHERE t.current_energy_mode = 'cooling') THEN 2000.0 ELSE 1500.0 END
          * count(*) * (5.0 / 60.0) AS max_wh
      FROM clean_climate c JOIN setpoint_targets t USING (reading_id) GROUP BY 1, 2) d
""", CLEAN_CLIMATE_SQL, _TARGETS)

# Dimming factor, cap and least level of each lighting persona, and of any other.
_POLICY_SQL = """
policy(persona, factor, cap, min_on) AS (VALUES ('StaticBright', 0.90, 75, 35), ('Balanced', 0.78, 60, 25), ('Routine', 0.75, 55, 25),
  ('NightFocused', 0.68, 45, 15), ('StaticDim', 0.62, 35, 10), ('Housekeeping', 1.0, 80, 80))"""

# The lighting replay: the table advice has the recorded and the advised level of each lamp at each time.
_REPLAY_SQL = (CLEAN_LAMPS_SQL, _POLICY_SQL, """
watts AS (SELECT level, v_led * i_led_ua / 1e6 * 5 / 60 AS wh FROM dimmer_levels)""", """
l AS (SELECT room_number, timestamp, reading_id, lamp_location AS lamp, coalesce(value, 0) AS v, trim(room_state) AS state,
  trim(lighting_persona) AS persona FROM clean_lamps WHERE lamp_location <> 'none')""", """
moment AS (SELECT room_number, timestamp, lamp, arg_max(v, reading_id) AS level, sum(v) AS s, count(*) AS n FROM l GROUP BY ALL)""", """
past AS (SELECT a.room_number, a.timestamp, a.lamp, any_value(a.level) AS level, sum(b.s) / sum(b.n) AS m24,
    sum(b.s) FILTER (WHERE b.timestamp >= a.timestamp - INTERVAL 1 HOUR) / sum(b.n) FILTER (WHERE b.timestamp >= a.timestamp - INTERVAL 1 HOUR) AS m1,
    sum(b.s) FILTER (WHERE b.timestamp >= a.timestamp - INTERVAL 3 HOURS) / sum(b.n) FILTER (WHERE b.timestamp >= a.timestamp - INTERVAL 3 HOURS) AS m3
  FROM moment a JOIN moment b ON a.room_number = b.room_number AND a.lamp = b.lamp AND b.timestamp <= a.timestamp
    AND b.timestamp >= CAST(CAST(a.timestamp AS DATE) - 1 AS TIMESTAMP)
  GROUP BY ALL)""", """
context AS (SELECT room_number, timestamp, arg_max(struct_pack(state, persona), reading_id) AS c FROM l GROUP BY ALL)""", """
advice AS (SELECT room_number, timestamp, level,
    CASE WHEN state = 'Vacant' OR level <= 0 THEN 0 WHEN state = 'Cleaning' OR persona = 'Housekeeping' THEN 80
      ELSE round_even(least(level, greatest(min_on, factor * least(level, coalesce(recent, level), cap))), 0) END AS advice
  FROM (SELECT c.room_number, c.timestamp, c.c.state AS state, c.c.persona AS persona, coalesce(p.level, 0) AS level,
          coalesce(y.factor, 0.75) AS factor, coalesce(y.cap, 55) AS cap, coalesce(y.min_on, 20) AS min_on,
          list_median(list_filter([p.m1, p.m3, p.m24], lambda m: m > 0)) AS recent
        FROM context c CROSS JOIN (VALUES ('hidden_top'), ('dinner_table'), ('table'), ('bed_left'), ('bed_right')) d(lamp)
        LEFT JOIN past p ON p.room_number = c.room_number AND p.timestamp = c.timestamp AND p.lamp = d.lamp
        LEFT JOIN policy y ON y.persona = c.c.persona) x)""")

LIGHTING_MONTHLY_ROLLUP_SQL = with_clean("""
SELECT room_number, month, actual_wh, ai_wh, max_wh,
  CASE WHEN max_wh = 0 THEN 0.0 ELSE 100.0 * (max_wh - actual_wh) / max_wh END AS saved_vs_max_pct,
  CASE WHEN max_wh = 0 THEN 0.0 ELSE 100.0 * (max_wh - ai_wh) / max_wh END AS ai_vs_max_pct,
  CASE WHEN actual_wh = 0 THEN 0.0 ELSE 100.0 * (actual_wh - ai_wh) / actual_wh END AS ai_vs_actual_pct
FROM (SELECT a.room_number, strftime(a.timestamp, '%Y-%m') AS month, sum(coalesce(wl.wh, 0)) AS actual_wh,
        sum(coalesce(wa.wh, 0)) AS ai_wh, sum((SELECT wh FROM watts WHERE level = 203)) AS max_wh
      FROM advice a
      LEFT JOIN watts wl ON a.level > 0 AND wl.level = round_even(round_even(a.level, 0) * 254 / 100.0, 0)
      LEFT JOIN watts wa ON a.advice > 0 AND wa.level = round_even(round_even(a.advice, 0) * 254 / 100.0, 0)
      GROUP BY 1, 2) m
""", *_REPLAY_SQL)

HVAC_MONTHLY_ROLLUPS_SQL = with_clean("""
SELECT room_number, month, baseline, actual_wh, ai_wh, max_wh,
  CASE WHEN max_wh = 0 THEN 0.0 ELSE 100.0 * (max_wh - actual_wh) / max_wh END AS saved_vs_max_pct,
  CASE WHEN max_wh = 0 THEN 0.0 ELSE 100.0 * (max_wh - ai_wh) / max_wh END AS ai_vs_max_pct,
  CASE WHEN actual_wh = 0 THEN 0.0 ELSE 100.0 * (actual_wh - ai_wh) / actual_wh END AS ai_vs_actual_pct, rows
FROM (
  SELECT room_number, month, 'sum_of_daily' AS baseline, actual_wh, ai_wh, max_wh, rows FROM monthly
  UNION ALL
  SELECT room_number, month, 'recomputed', actual_wh, ai_wh,
    CASE WHEN heat >= cool THEN 2000.0 ELSE 1500.0 END * rows * (5.0 / 60.0), rows FROM monthly) b
""", CLEAN_CLIMATE_SQL, _TARGETS, """
daily AS (
  SELECT c.room_number, CAST(c.timestamp AS DATE) AS day, sum(t.current_power_w * (5.0 / 60.0)) AS actual_wh,
    sum(t.target_power_w * (5.0 / 60.0)) AS ai_wh, count(*) AS rows,
    count(*) FILTER (WHERE t.current_energy_mode = 'heating') AS heat,
    count(*) FILTER (WHERE t.current_energy_mode = 'cooling') AS cool
  FROM clean_climate c JOIN setpoint_targets t USING (reading_id) GROUP BY 1, 2)""", """
monthly AS (
  SELECT room_number, CAST(date_trunc('month', day) AS DATE) AS month, sum(actual_wh) AS actual_wh,
    sum(ai_wh) AS ai_wh, sum(CASE WHEN heat >= cool THEN 2000.0 ELSE 1500.0 END * rows * (5.0 / 60.0)) AS max_wh,
    sum(rows) AS rows, sum(heat) AS heat, sum(cool) AS cool
  FROM daily GROUP BY 1, 2)""")

SAVINGS_STATEMENT_SQL = with_clean("""
SELECT system, scope, period, actual_wh, ai_wh, max_wh, CASE WHEN max_wh = 0 THEN 0.0 ELSE 100.0 * (max_wh - actual_wh) / max_wh END AS saved_vs_max_pct,
  CASE WHEN max_wh = 0 THEN 0.0 ELSE 100.0 * (max_wh - ai_wh) / max_wh END AS ai_vs_max_pct,
  CASE WHEN actual_wh = 0 THEN 0.0 ELSE 100.0 * (actual_wh - ai_wh) / actual_wh END AS ai_vs_actual_pct, records
FROM (SELECT system, scope, period, sum(actual_wh) AS actual_wh, sum(ai_wh) AS ai_wh, sum(max_wh) AS max_wh, CAST(sum(records) AS BIGINT) AS records
      FROM (SELECT *, unnest([CAST(room_number AS VARCHAR), 'hotel']) AS scope FROM rooms) r GROUP BY ALL) t
""", *_REPLAY_SQL, CLEAN_CLIMATE_SQL, _TARGETS, """
moments AS (SELECT room_number, timestamp, unnest([13, 10, 7, 0]) AS form, mode, actual_wh, ai_wh
  FROM (SELECT c.room_number, c.timestamp, t.current_energy_mode AS mode, t.current_power_w * 5 / 60 AS actual_wh, t.target_power_w * 5 / 60 AS ai_wh
        FROM clean_climate c JOIN setpoint_targets t USING (reading_id)) m)""", """
hvac AS (SELECT room_number, form, CASE form WHEN 0 THEN 'all_available_days' WHEN 13 THEN strftime(timestamp, '%Y-%m-%d %H:00:00') ELSE strftime(timestamp, '%Y-%m-%d')[:form] END AS period, sum(actual_wh) AS actual_wh, sum(ai_wh) AS ai_wh, count(*) AS records,
    count(*) * 5 / 60 * CASE WHEN count(*) FILTER (WHERE mode = 'heating') >= count(*) FILTER (WHERE mode = 'cooling') THEN 2000 ELSE 1500 END AS max_wh
  FROM moments GROUP BY ALL)""", """
rooms AS (
  SELECT 'hvac' AS system, h.room_number, h.period, h.actual_wh, h.ai_wh, h.records, CASE WHEN h.form = 7 THEN
      (SELECT sum(d.max_wh) FROM hvac d WHERE d.form = 10 AND d.room_number = h.room_number AND d.period[:7] = h.period) ELSE h.max_wh END AS max_wh
  FROM hvac h
  UNION ALL
  SELECT 'lighting', a.room_number, CASE form WHEN 0 THEN 'all_available_days' WHEN 13 THEN strftime(a.timestamp, '%Y-%m-%d %H:00:00') ELSE strftime(a.timestamp, '%Y-%m-%d')[:form] END, sum(coalesce(wl.wh, 0)), sum(coalesce(wa.wh, 0)), count(*),
    count(*) * (SELECT wh FROM watts WHERE level = 203)
  FROM advice a CROSS JOIN (SELECT DISTINCT form FROM moments) f
  LEFT JOIN watts wl ON a.level > 0 AND wl.level = round_even(round_even(a.level, 0) * 254 / 100.0, 0)
  LEFT JOIN watts wa ON a.advice > 0 AND wa.level = round_even(round_even(a.advice, 0) * 254 / 100.0, 0)
  GROUP BY ALL)""")
