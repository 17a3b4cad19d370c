"""Feature and training frames built with windows over sensor history.

Windows never run over a whole key in one task: time-range windows use
``operators.timewindows`` (day slices with halos) and row-count windows use
``operators.ranking`` (exact positions in two levels, then bounded blocks
with halos).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from innsight.functions import features as X
from innsight.functions import hvac as H
from innsight.functions import lighting as L
from innsight.operators import ranking, timewindows
from innsight.operators.intervals import floor_5min
from innsight.plans import motion as motion_plans
from innsight.session import materialize
from innsight.sources.tables import (CLEAN_BOOKINGS_SQL, CLEAN_CLIMATE_SQL, CLEAN_LAMPS_SQL, CLEAN_MOTION_SQL,
                                     Tables, with_clean)

HOUR = 3600
PERSONA_WINDOW_S = 4 * HOUR
MIN_WINDOW_ROWS = 12
#: Columns of lamp readings that no feature is made of.
NO_LAMP_FEATURES = ("floor", "address", "pir_persona")


# ---- lamp windows -----------------------------------------------------------------

def dominant(rows: DataFrame, keys: list[str], label: str, name: str, count: Column | None = None) -> DataFrame:
    """Most frequent non-NULL ``label`` per key, ties to the alphabetically smallest.

    ``count`` says how many readings a row stands for, if not one.

    Counted as a plain (codegen) aggregation per (key, label), then one pick per key,
    so the wide feature aggregation stays a hash aggregation.
    """
    counts = rows.where(F.col(label).isNotNull()).groupBy(*keys, label).agg(F.sum(F.lit(1) if count is None else count).alias("_n"))
    return counts.groupBy(*keys).agg(F.min_by(label, F.struct((-F.col("_n")).alias("n"), F.col(label))).alias(name))


def trailing_means(lamps: DataFrame) -> DataFrame:
    """Mean level over [ts-1h, ts] and [ts-3h, ts] per room and lamp, current row included.

    Repeated readings count once.
    """
    rows = lamps.where(F.col("lamp_location").isNotNull()).select(
        "reading_id", "room_number", "lamp_location", "timestamp", "value")
    out = timewindows.trailing(rows, ["room_number", "lamp_location"], "timestamp", {
        "mean_1h": (HOUR, True, "value", "mean"),
        "mean_3h": (3 * HOUR, True, "value", "mean"),
    }, carry="reading_id")
    return out.select("reading_id", "room_number", "lamp_location", "timestamp", "mean_1h", "mean_3h")


def in_lamp_order(lamps: DataFrame) -> DataFrame:
    """Lamp rows with ``value_clean``, numbered by ``rn`` in the order of room, lamp and time.

    Repeated readings count once.  Numbered rows stay as they are, so a job that needs
    the order several times can sort once.
    """
    if "rn" in lamps.columns:
        return lamps
    rows = lamps.withColumns({"_lamp": F.coalesce("lamp_location", F.lit(X.UNKNOWN)),
                              "value_clean": X.clamp(F.coalesce("value", F.lit(0.0)), 0.0, L.LEVEL_MAX)})
    order = ["room_number", "_lamp", "timestamp", "reading_id"]
    return ranking.sorted_positions(ranking.sorted_once(rows, order), [], order)


def with_history(lamps: DataFrame, across_lamps: bool = True, margin: int = 0) -> DataFrame:
    """Lamp rows with ``value_clean`` and its past-only means over the last 12 and 36 rows of
    the lamp and the last 288 of the room (room rows taken in lamp, time order).

    In that order a lamp's first rows follow the last ones of the lamp before, which may
    be later.  Without ``across_lamps`` they are left out, and no row depends on later ones.
    Repeated readings count once.

    With a ``margin`` the rows stay in their blocks, for more windows: each block has that
    many rows before it with their history and one row after it, marked ``_halo``.
    """
    rows = ranking.in_blocks(in_lamp_order(lamps), "rn", lookback_rows=288 + margin, lookahead_rows=min(margin, 1))
    # Both windows share their blocks, one shuffle and one sort.
    lamp = Window.partitionBy("_b", "room_number", "_lamp").orderBy("rn")
    room = Window.partitionBy("_b", "room_number").orderBy("_lamp", "rn") if across_lamps else lamp
    rows = rows.withColumn("room_mean_24h", ranking.past_rows_mean("value_clean", 288, room))
    rows = rows.withColumns({"lamp_mean_1h": ranking.past_rows_mean("value_clean", 12, lamp),
                             "lamp_mean_3h": ranking.past_rows_mean("value_clean", 36, lamp)})
    return rows if margin else rows.where(~F.col("_halo")).drop("_b", "_halo")


def history_features(lamps: DataFrame) -> DataFrame:
    """Each lamp reading's level with the means of its lamp's and its room's earlier rows."""
    rows = with_history(lamps.select("reading_id", "room_number", "lamp_location", "timestamp", "value"))
    return rows.select("reading_id", "value_clean", "lamp_mean_1h", "lamp_mean_3h", "room_mean_24h")


def target_level() -> Column:
    """Energy-saving level of a row of ``with_history`` from persona policy and recent history."""
    occupancy = F.coalesce("room_state", F.lit(X.UNKNOWN))
    persona = F.coalesce("lighting_persona", F.lit(X.UNKNOWN))
    factor, cap, min_on = L.policy_columns(persona)
    actual = F.col("value_clean")
    recents = F.filter(F.array("lamp_mean_1h", "lamp_mean_3h", "room_mean_24h"), lambda v: v.isNotNull())
    n = F.size(recents)
    srt = F.array_sort(recents)
    median = F.when(n == 0, F.lit(None)).when(
        n % 2 == 1, F.element_at(srt, ((n + 1) / 2).cast("int"))).otherwise(
        (F.element_at(srt, (n / 2).cast("int")) + F.element_at(srt, (n / 2 + 1).cast("int"))) / 2.0)
    recent = F.when(median.isNull() | (median <= 0), actual).otherwise(median)
    dimmed = F.greatest(F.least(actual, recent, cap) * factor, min_on)
    level = X.clamp(F.rint(dimmed), 0.0, L.LEVEL_MAX)
    return (F.when((occupancy == "Vacant") | (F.col("reservation_active") == "No"), 0.0)
            .when((occupancy == "Cleaning") | (persona == "Housekeeping"),
                  F.when(actual > 0, L.LEVEL_MAX).otherwise(0.0))
            .when(actual <= 0, 0.0)
            .otherwise(level))


def target_levels(lamps: DataFrame) -> DataFrame:
    rows = with_history(lamps.select("reading_id", "room_number", "lamp_location", "timestamp", "value", "room_state",
                                     "lighting_persona", "reservation_active"))
    return rows.select("reading_id", "value_clean", target_level().alias("recommended_level"))


def lamp_features(lamps: DataFrame, *more: Column | str, across_lamps: bool = True, margin: int = 0) -> DataFrame:
    """Features and scaled energy-saving level of each lamp reading; ``more`` adds columns made from
    the row, its history and its ``recommended_level``.  ``margin`` is that of ``with_history``."""
    rows = with_history(lamps.drop(*NO_LAMP_FEATURES), across_lamps, margin).withColumn("recommended_level", target_level())
    return rows.select(
        "reading_id",
        (X.clamp(F.coalesce("value", F.lit(0.0)), 0.0, 80.0) / 80.0).alias("value_s"),
        X.clamp(F.coalesce("pir_motion", F.lit(0)), 0, 1).cast("double").alias("pir"),
        (X.clamp(F.col("n_occupants"), 0, 8) / 8.0).alias("occupants_s"),
        (X.clamp(F.col("active_actors"), 0, 8) / 8.0).alias("actors_s"),
        F.coalesce("hurry_morning", F.lit(0.0)).alias("hurry_morning"),
        F.coalesce("lazy_day", F.lit(0.0)).alias("lazy_day"),
        F.coalesce("forgetful", F.lit(0.0)).alias("forgetful"),
        *X.hour_and_weekday(F.col("timestamp")),
        F.col("_lamp").alias("lamp_location"),
        F.coalesce("reservation_active", F.lit(X.UNKNOWN)).alias("reservation_active"),
        F.coalesce("room_state", F.lit(X.UNKNOWN)).alias("occupancy"),
        F.coalesce("lighting_persona", F.lit(X.UNKNOWN)).alias("persona"),
        (F.col("recommended_level") / 80.0).alias("target_s"), *more)


def slot_profiles(lamps: DataFrame) -> DataFrame:
    """Per room and five-minute slot: mean level of each lamp, context means, dominant label."""
    rows = lamps.select("room_number", floor_5min(F.col("timestamp")).alias("slot"), "lamp_location",
                        F.coalesce("value", F.lit(0.0)).alias("v"), "n_occupants", "active_actors",
                        "pir_motion", "lighting_persona")
    levels = [F.coalesce(F.avg(F.when(F.col("lamp_location") == lamp, F.col("v"))), F.lit(0.0)).alias(f"level_{lamp}")
              for lamp in L.ALL_LAMPS]
    agg = rows.groupBy("room_number", "slot").agg(
        *levels,
        F.avg(F.coalesce("n_occupants", F.lit(0))).alias("occupants_mean"),
        F.avg(F.coalesce("active_actors", F.lit(0))).alias("actors_mean"),
        F.avg(F.coalesce("pir_motion", F.lit(0))).alias("motion_mean"))
    agg = agg.join(dominant(rows, ["room_number", "slot"], "lighting_persona", "_label"), ["room_number", "slot"], "left")
    hours = F.hour("slot") + F.minute("slot") / 60.0
    hs, hc = X.cyclic(hours, 24.0)
    return agg.select("room_number", "slot", *[f"level_{lamp}" for lamp in L.ALL_LAMPS],
                      "occupants_mean", "actors_mean", "motion_mean",
                      F.coalesce("_label", F.lit(X.UNKNOWN)).alias("label"), hs.alias("hour_sin"),
                      hc.alias("hour_cos"))


def window_parts(lamps: DataFrame, *keys: str) -> DataFrame:
    """Lamp rows of one room and time (and ``keys``) summed to one row, from which ``window_features``
    describes any window: a window's size doesn't depend on the number of its room's lamps."""
    v = X.clamp(F.coalesce("value", F.lit(0.0)), 0.0, L.LEVEL_MAX)
    return lamps.groupBy("room_number", "timestamp", *keys).agg(
        F.count(F.lit(1)).alias("n"), F.sum(v).alias("sum"), F.sum(v * v).alias("squares"), F.max(v).alias("top"),
        F.sum(F.coalesce("pir_motion", F.lit(0))).alias("motion"), F.sum("n_occupants").alias("occupants"),
        F.count("n_occupants").alias("n_counted"), F.max("n_occupants").alias("most_occupants"), F.sum("active_actors").alias("actors"),
        F.count("active_actors").alias("n_acting"), F.count_if(v > 0).alias("lit"),
        *[F.count_if((v > 0) & (F.col("lamp_location") == lamp)).alias(f"lit_{lamp}") for lamp in L.ALL_LAMPS])


def merged_parts(parts: DataFrame, *keys: str) -> DataFrame:
    """``window_parts`` summed by ``keys`` and hour of the day; ``timestamp`` is the first of each."""
    own = [c for c in parts.columns if c not in (*keys, "timestamp", "room_number", "lighting_persona", "_s")]
    merge = {c: F.max if c in ("top", "most_occupants") else F.sum for c in own}
    return parts.groupBy(*keys, F.hour("timestamp").alias("_hour")).agg(
        F.min("timestamp").alias("timestamp"), *[f(c).alias(c) for c, f in merge.items()]).drop("_hour")


def window_features() -> list[Column]:
    """Aggregates over ``window_parts`` that describe the lamp rows of a window."""
    hour, n, total, lit = F.hour("timestamp"), F.sum("n"), F.sum("sum"), F.sum("lit")
    # Levels are multiples of a half, so these sums are exact.
    variance = F.greatest(n * F.sum("squares") - total * total, F.lit(0.0)) / (n * (n - 1))
    aggs = [n.alias("rows"), (total / n).alias("value_mean"), F.when(n > 1, F.sqrt(variance)).otherwise(0.0).alias("value_std"),
            F.max("top").alias("value_max"), (lit / n).alias("lit_ratio"), (F.sum("motion") / n).alias("motion_rate"),
            F.try_divide(F.sum("occupants"), F.sum("n_counted")).alias("occupants_mean"),
            F.max("most_occupants").cast("double").alias("occupants_max"),
            F.try_divide(F.sum("actors"), F.sum("n_acting")).alias("actors_mean")]
    aggs += [F.coalesce(F.sum(F.when(hour == h, F.col("sum"))) / F.sum(F.when(hour == h, F.col("n"))), F.lit(0.0)).alias(f"hour_{h:02d}")
             for h in range(24)]
    return aggs + [F.coalesce(F.try_divide(F.sum(f"lit_{lamp}"), lit), F.lit(0.0)).alias(f"share_{lamp}") for lamp in L.ALL_LAMPS]


def persona_windows(lamps: DataFrame, stride_minutes: int = 60) -> DataFrame:
    """Four-hour sliding windows per room, (end - 4h, end], ends every ``stride``
    from the room's first timestamp + 4h; windows with fewer than 12 rows dropped.

    Rows are summed by panes, the longest stretches that windows share as a whole.
    Only panes are copied to the windows that hold them, then one aggregation per
    (room, window) builds the feature row.
    """
    stride = stride_minutes * 60
    pane = math.gcd(stride, PERSONA_WINDOW_S)
    rows = lamps.where((F.col("reservation_active") == "Yes") & F.col("lamp_location").isNotNull()
                       & F.col("lighting_persona").isNotNull())
    rows = materialize(window_parts(rows, "lighting_persona")).withColumn("_s", timewindows.epoch_seconds(F.col("timestamp")))
    bounds = rows.groupBy("room_number").agg(F.min("_s").alias("_first"), F.max("_s").alias("_last"))
    rows = rows.join(bounds, "room_number").withColumn("_pane", F.ceil((F.col("_s") - F.col("_first")) / pane))
    # Hours stay apart, as features tell them apart.
    rows = merged_parts(rows, "room_number", "lighting_persona", "_pane", "_first", "_last")
    t = F.col("_pane") * pane
    k_lo = F.greatest(F.ceil((t - PERSONA_WINDOW_S) / stride), F.lit(0))
    k_hi = F.ceil(t / stride) - 1
    k_max = F.floor((F.col("_last") - F.col("_first") - PERSONA_WINDOW_S) / stride)
    k_top = F.least(k_hi, k_max)
    rows = rows.where(k_top >= k_lo).withColumn("_k", F.explode(F.sequence(k_lo, k_top)))
    aggs = [*window_features(), F.first("_first").alias("_first")]
    out = rows.groupBy("room_number", "_k").agg(*aggs).where(F.col("rows") >= MIN_WINDOW_ROWS)
    out = out.join(dominant(rows, ["room_number", "_k"], "lighting_persona", "label", F.col("n")), ["room_number", "_k"])
    return out.select("room_number", timewindows.from_epoch_seconds(F.col("_first") + PERSONA_WINDOW_S + F.col("_k") * stride)
                      .alias("window_end"), *[c for c in out.columns if c not in ("room_number", "_k", "_first")])


# ---- motion and climate -----------------------------------------------------------

def occupancy_rows(motion: DataFrame, bookings: DataFrame, horizon: int = 12, labelled: bool = True,
                   more: tuple[Column, ...] = ()) -> DataFrame:
    """Motion features per sample with the room state ``horizon`` samples ahead as label.

    A room's newest samples have no label yet; they are left out unless ``labelled`` is false.
    ``more`` adds columns made from the sample.
    """
    rows = motion.select("reading_id", "room_number", "timestamp", "room_state", "guest_id", "adults", "children",
                         F.coalesce("pir_motion", F.lit(0)).alias("pir_motion"))
    rows = ranking.two_level_rank(rows, ["room_number"], [F.to_date("timestamp")], ["timestamp", "reading_id"])
    rows = ranking.blocked_rows_window(rows, ["room_number"], "rn", {
        "motion_mean_1h": lambda w: F.avg("pir_motion").over(w.rowsBetween(-11, 0)),
        "motion_sum_1h": lambda w: F.sum("pir_motion").over(w.rowsBetween(-11, 0)),
        "label": lambda w: F.lead("room_state", horizon).over(w),
    }, lookback_rows=11, lookahead_rows=horizon)
    rows = rows.where(F.col("label").isNotNull()) if labelled else rows
    rows = motion_plans.guest_features(rows, bookings, tuple(c for c in rows.columns if c not in ("reading_id", "guest_id")))
    return rows.select(
        "reading_id", "room_number", "timestamp", "pir_motion", "motion_mean_1h",
        F.col("motion_sum_1h").cast("bigint").alias("motion_sum_1h"),
        (F.coalesce("adults", F.lit(0)) + F.coalesce("children", F.lit(0))).cast("int").alias("guests"),
        F.col("guest_id").isNotNull().cast("int").alias("active_guest"),
        *X.hour_and_weekday(F.col("timestamp")), "price_per_night", "label", *more)


def climate_features(climate: DataFrame, *more: Column | str) -> DataFrame:
    """Features and persona label of each climate sample; ``more`` adds columns of the row."""
    z = F.lit(0.0)
    num = lambda c: F.coalesce(F.col(c), z)
    return climate.select(
        "reading_id",
        (X.clamp(F.coalesce("floor", F.lit(0)), 0, 30) / 30.0).alias("floor_s"),
        (X.clamp(num("size_m2"), 0.0, 120.0) / 120.0).alias("size_s"),
        X.scaled_temp(num("outside_temp")).alias("outside_s"), X.scaled_temp(num("room_temp")).alias("room_s"),
        X.scaled_temp(num("setpoint")).alias("setpoint_s"), X.scaled_temp(num("ideal_temp")).alias("ideal_s"),
        X.scaled_error(num("room_temp") - num("setpoint")).alias("temp_err_s"),
        X.scaled_error(num("room_temp") - num("ideal_temp")).alias("comfort_err_s"),
        X.clamp(F.coalesce("pir_motion", F.lit(0)), 0, 1).cast("double").alias("pir"),
        F.col("guest_id").isNotNull().cast("double").alias("has_guest"),
        *X.hour_and_weekday(F.col("timestamp")),
        *[X.text_or_unknown(F.col(c)).alias(c) for c in
          ("facade", "room_type", "hvac_mode", "occupant_state", "pir_persona", "room_state")],
        X.clean_label(F.col("ac_persona")).alias("label"), *more)


def setpoint_targets(climate: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Energy-saving setpoint per sample that never raises the estimated power.

    ``keep`` names further columns carried through."""
    keep = keep or []
    z = F.lit(0.0)
    room, sp, out, size = (F.coalesce(F.col(c), z) for c in ("room_temp", "setpoint", "outside_temp", "size_m2"))
    m = F.lower("hvac_mode")
    current = H.inferred_mode(m, room, sp, out, "off")
    delta = H.saving_delta_c(F.col("room_state"), F.col("ac_persona"))
    lo, hi = H.TARGET_SETPOINT_RANGE
    raw_target = F.when(current == "heating", sp - delta).when(current == "cooling", sp + delta).otherwise(sp)
    target = H.half_step(X.clamp(raw_target, lo, hi))
    target_mode = (F.when((current == "heating") & ~(room < target - H.MODE_DEADBAND_C), "off")
                   .when((current == "cooling") & ~(room > target + H.MODE_DEADBAND_C), "off")
                   .otherwise(current))
    power = lambda mode, setp: H.hvac_power_w(mode, room, setp, out, size, F.col("room_state"), F.col("pir_motion"))
    rows = climate.select(*keep, "reading_id", room.alias("_room"), sp.alias("_sp"), F.col("ideal_temp").alias("_ideal"),
                          current.alias("current_energy_mode"), target.alias("_t"), target_mode.alias("_tm"),
                          power(current, sp).alias("current_power_w"), power(target_mode, target).alias("_tp"),
                          delta.alias("energy_saving_delta_c"))
    raises = F.col("_tp") > F.col("current_power_w")
    ideal = F.coalesce("_ideal", "_sp")
    return rows.select(
        *keep, "reading_id",
        F.when(raises, H.half_step(X.clamp(F.col("_sp"), lo, hi))).otherwise(F.col("_t")).alias("recommended_setpoint"),
        F.when(raises, F.col("current_power_w")).otherwise(F.col("_tp")).alias("target_power_w"),
        F.when(raises, F.col("current_energy_mode")).otherwise(F.col("_tm")).alias("target_mode"),
        "current_power_w", "current_energy_mode",
        F.abs(F.col("_room") - ideal).alias("target_comfort_gap_c"), "energy_saving_delta_c")


def setpoint_targets_rowwise(climate: DataFrame) -> DataFrame:
    """Variant of ``setpoint_targets`` with the row-by-row precedence: the vacancy
    delta wins over persona deltas, the mode at a candidate setpoint uses the
    0.4 / 0.6 dead-bands, and a candidate is rejected only when it raises power
    by more than 1e-6 W.  Power uses the recorded temperatures (NULL gives 0 W);
    mode decisions read NULL temperatures as 0."""
    z = F.lit(0.0)
    room, sp, out = (F.coalesce(F.col(c), z) for c in ("room_temp", "setpoint", "outside_temp"))
    current = F.when(H.serving_mode(F.col("hvac_mode"), room, sp, out) == "idle", "off") \
        .otherwise(H.serving_mode(F.col("hvac_mode"), room, sp, out))
    occ = F.lower(F.trim(F.col("room_state")))
    persona = F.regexp_replace(F.lower(F.trim(F.col("ac_persona"))), "_", "")
    delta = (F.when(occ == "vacant", H.VACANT_DELTA_C).when(persona == "energysaver", H.ENERGY_SAVER_DELTA_C)
             .when(persona.isin(*H.COMFORT_PERSONAS), H.COMFORT_DELTA_C).otherwise(H.DEFAULT_DELTA_C))
    lo, hi = H.TARGET_SETPOINT_RANGE
    first = H.half_step(X.clamp(F.when(current == "heating", sp - delta).when(current == "cooling", sp + delta)
                                .otherwise(sp), lo, hi))
    power = lambda mode, setp: H.hvac_power_w(mode, F.col("room_temp"), setp, F.col("outside_temp"),
                                              F.col("size_m2"), F.col("room_state"), F.col("pir_motion"))
    rows = climate.select("reading_id", room.alias("_room"), sp.alias("_sp"), "ideal_temp",
                          current.alias("current_energy_mode"), delta.alias("energy_saving_delta_c"),
                          first.alias("_t1"), "room_temp", "outside_temp", "size_m2", "room_state", "pir_motion")
    rows = rows.withColumn("current_power_w", power(F.col("current_energy_mode"), F.col("_sp")))
    m1 = H.candidate_mode(F.col("current_energy_mode"), F.col("_room"), F.col("_t1"))
    rows = rows.withColumn("_m1", m1).withColumn("_p1", power(F.col("_m1"), F.col("_t1")))
    fallback = H.half_step(X.clamp(F.col("_sp"), lo, hi))
    rejected = F.col("_p1") > F.col("current_power_w") + 1e-6
    rows = rows.withColumn("recommended_setpoint", F.when(rejected, fallback).otherwise(F.col("_t1")))
    m2 = H.candidate_mode(F.col("current_energy_mode"), F.col("_room"), F.col("recommended_setpoint"))
    rows = rows.withColumn("target_mode", F.when(rejected, m2).otherwise(F.col("_m1")))
    rows = rows.withColumn("target_power_w", F.when(rejected, power(F.col("target_mode"),
                                                                     F.col("recommended_setpoint")))
                           .otherwise(F.col("_p1")))
    ideal = F.when(F.coalesce("ideal_temp", z) != 0, F.col("ideal_temp")).when(F.col("_sp") != 0, F.col("_sp")) \
        .otherwise(22.0)
    return rows.select("reading_id", "recommended_setpoint", "target_power_w", "target_mode", "current_power_w",
                       "current_energy_mode", F.abs(F.col("_room") - ideal).alias("target_comfort_gap_c"),
                       "energy_saving_delta_c")


def sequences(climate: DataFrame, length: int = 24, stride: int = 1, horizon: int = 12) -> DataFrame:
    """Rolling fixed-length sequences of [room_temp, setpoint, outside_temp] per room."""
    z = F.lit(0.0)
    rows = climate.select("reading_id", "room_number", "timestamp",
                          F.array(F.coalesce("room_temp", z), F.coalesce("setpoint", z),
                                  F.coalesce("outside_temp", z)).alias("_f"),
                          X.clean_label(F.col("ac_persona")).alias("label"))
    rows = ranking.two_level_rank(rows, ["room_number"], [F.to_date("timestamp")], ["timestamp", "reading_id"])
    rows = ranking.blocked_rows_window(rows, ["room_number"], "rn", {
        "features": lambda w: F.collect_list("_f").over(w.rowsBetween(-(length - 1), 0)),
        "horizon_label": lambda w: F.lead("label", horizon).over(w),
    }, lookback_rows=length - 1, lookahead_rows=horizon)
    keep = (F.col("rn") >= length) & (((F.col("rn") - length) % stride) == 0)
    return rows.where(keep).select("room_number", F.col("timestamp").alias("end_ts"),
                                   F.col("reading_id").alias("end_reading_id"), "features", "label",
                                   "horizon_label")


# Room types of the occupancy sequence steps, one indicator each (other text: all zero).
SEQUENCE_ROOM_TYPES = ["Deluxe", "Standard", "Suite", "Unknown"]


def motion_step() -> Column:
    """What sequence models read of one motion sample: motion, guests and time."""
    z = F.lit(0.0)
    adults, children = (F.coalesce(F.col(c).cast("double"), z) for c in ("adults", "children"))
    return F.array(F.coalesce(F.col("pir_motion").cast("double"), z), adults, children, adults + children,
                   F.when(F.col("guest_id").isNull(), z).otherwise(F.lit(1.0)), *X.hour_and_weekday(F.col("timestamp")))


def motion_sequences(motion: DataFrame, length: int = 12, horizon: int = 12, stride: int = 3) -> DataFrame:
    """Every ``stride``-th motion sample that ends ``length`` samples of its room, as ``steps`` of
    motion, guests and time, labelled with the room state ``horizon`` samples later.

    Ends whose label is missing or beyond the room's last sample are left out.
    """
    rows = motion.select("reading_id", "room_number", "timestamp", "guest_id", "room_state", motion_step().alias("_f"))
    rows = ranking.two_level_rank(rows, ["room_number"], [F.to_date("timestamp")], ["timestamp", "reading_id"])
    rows = ranking.blocked_rows_window(rows, ["room_number"], "rn", {
        "steps": lambda w: F.collect_list("_f").over(w.rowsBetween(-(length - 1), 0)),
        "label": lambda w: F.lead("room_state", horizon).over(w),
    }, lookback_rows=length - 1, lookahead_rows=horizon)
    return rows.where((F.col("rn") >= length) & (((F.col("rn") - length) % stride) == 0) & F.col("label").isNotNull())


def occupancy_sequences(motion: DataFrame, bookings: DataFrame, length: int = 12, horizon: int = 12,
                        stride: int = 3) -> DataFrame:
    """Motion sequences with the stay of the end sample's guest.

    Scaled stay figures and room-type indicators follow in each step, with one row
    for each booking if the guest has several.
    """
    z = F.lit(0.0)
    ends = motion_sequences(motion, length, horizon, stride)
    booked = motion_plans.training_join(ends, bookings, ("steps", "label"))
    days, amount = F.coalesce(F.col("stay_duration").cast("double"), z), F.coalesce(F.col("total_amount"), z)
    room_type = F.coalesce(F.col("room_type"), F.lit(X.UNKNOWN))
    stay = F.array(F.coalesce(F.col("total_nights").cast("double"), z) / 30.0, amount / 2000.0, days / 30.0,
                   F.when(days == 0, z).otherwise(amount / days) / 500.0,
                   *[F.when(room_type == t, 1.0).otherwise(z) for t in SEQUENCE_ROOM_TYPES])
    return booked.select("room_number", F.col("timestamp").alias("end_ts"), F.col("reading_id").alias("end_reading_id"),
                         F.col("reservation_id").alias("end_reservation_id"), "steps", stay.alias("stay"), "label").select(
        "room_number", "end_ts", "end_reading_id", "end_reservation_id",
        F.transform("steps", lambda s: F.concat(s, F.col("stay"))).alias("features"), "label")


# Step layout of the lighting-persona sequences: one mean level per lamp in
# alphabetical order, then the context means, then the hour of the slot.
SEQUENCE_LAMPS = sorted(L.ALL_LAMPS)
SEQUENCE_CONTEXT = ["pir_motion", "n_occupants", "active_actors", "hurry_morning", "lazy_day", "forgetful"]

#: Columns that persona sequences are made of, beside a reading's id, room and time.
PERSONA_INPUTS = ("lamp_location", "value", "reservation_active", "lighting_persona", *SEQUENCE_CONTEXT)


def lamp_moments(lamps: DataFrame) -> DataFrame:
    """Sums and counts that slot means are made of, one row for each room and time."""
    z = F.lit(0.0)
    level = X.clamp(F.coalesce("value", z), 0.0, L.LEVEL_MAX) / L.LEVEL_MAX
    return lamps.groupBy("room_number", "timestamp").agg(
        F.count("*").alias("rows"), *[F.sum(F.coalesce(F.col(c).cast("double"), z)).alias(c) for c in SEQUENCE_CONTEXT],
        *[F.sum(F.when(F.col("lamp_location") == lamp, level)).alias(f"level_{lamp}") for lamp in SEQUENCE_LAMPS],
        *[F.count_if(F.col("lamp_location") == lamp).alias(f"rows_{lamp}") for lamp in SEQUENCE_LAMPS])


def slot_means(moments: DataFrame, *keys: str) -> DataFrame:
    """``means`` of each key: the level of every lamp on 0..1 (0 when absent), then the context."""
    levels = [F.coalesce(F.try_divide(F.sum(f"level_{lamp}"), F.sum(f"rows_{lamp}")), F.lit(0.0)) for lamp in SEQUENCE_LAMPS]
    return moments.groupBy(*keys).agg(F.array(*levels, *[F.sum(c) / F.sum("rows") for c in SEQUENCE_CONTEXT]).alias("means"))


def slot_step(means: Column, hour: Column) -> Column:
    """What sequence models read of one slot: its means, all 0 without rows, and its hour on a circle."""
    empty = F.array_repeat(F.lit(0.0), len(SEQUENCE_LAMPS) + len(SEQUENCE_CONTEXT))
    return F.concat(F.coalesce(means, empty), F.array(*X.cyclic(hour, 24.0)))


def with_persona(lamps: DataFrame) -> DataFrame:
    """Lamp rows of reserved rooms whose lighting persona is known, with their five-minute ``slot``."""
    rows = lamps.where((F.col("reservation_active") == "Yes") & F.col("lighting_persona").isNotNull())
    return rows.withColumn("slot", floor_5min(F.col("timestamp")))


def persona_steps(lamps: DataFrame) -> DataFrame:
    """One step for each room and five-minute slot of rows with a persona, with the slot's dominant persona."""
    rows = with_persona(lamps)
    means = slot_means(lamp_moments(rows).withColumn("slot", floor_5min(F.col("timestamp"))), "room_number", "slot")
    steps = means.join(dominant(rows, ["room_number", "slot"], "lighting_persona", "label"), ["room_number", "slot"])
    return steps.select("room_number", "slot", slot_step(F.col("means"), F.hour("slot")).alias("_f"), "label")


def day_sequences(lamps: DataFrame) -> DataFrame:
    """All 288 slots of each room and day that has rows with a persona, with the day's dominant one."""
    rows = with_persona(lamps).withColumn("day", F.to_date("slot"))
    moments = lamp_moments(rows).withColumn("day", F.to_date("timestamp"))
    at = F.floor((F.hour("timestamp") * 60 + F.minute("timestamp")) / 5)
    means = slot_means(moments.withColumn("at", at), "room_number", "day", "at")
    days = means.groupBy("room_number", "day").agg(F.map_from_entries(F.collect_list(F.struct("at", "means"))).alias("filled"))
    slots = F.sequence(F.lit(0).cast("long"), F.lit(287).cast("long"))
    steps = F.transform(slots, lambda i: slot_step(F.element_at("filled", i), F.floor(i / 12)))
    return days.join(dominant(rows, ["room_number", "day"], "lighting_persona", "label"), ["room_number", "day"]).select(
        "room_number", "day", steps.alias("steps"), "label")


def persona_sequences(lamps: DataFrame, length: int = 24, stride: int = 6) -> DataFrame:
    """Rolling sequences of ``length`` slot steps per room, every ``stride``-th end
    slot, labelled with the dominant persona of the end slot."""
    steps = ranking.two_level_rank(persona_steps(lamps), ["room_number"], [F.to_date("slot")], ["slot"])
    steps = ranking.blocked_rows_window(steps, ["room_number"], "rn", {
        "features": lambda w: F.collect_list("_f").over(w.rowsBetween(-(length - 1), 0)),
    }, lookback_rows=length - 1)
    keep = (F.col("rn") >= length) & (((F.col("rn") - length) % stride) == 0)
    return steps.where(keep).select("room_number", F.col("slot").alias("end_slot"), "features", "label")


# ---- jobs over a data folder ------------------------------------------------------

def lamp_trailing_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return trailing_means(Tables(spark, data_dir).lamps_with_copies)


def lamp_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return history_features(Tables(spark, data_dir).lamps_with_copies)


def lighting_target_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return target_levels(Tables(spark, data_dir).lamps_with_copies)


def lamp_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return lamp_features(Tables(spark, data_dir).lamps_with_copies)


def lighting_slot_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-long lamp profiles of every room, labelled with the day's lighting persona."""
    return day_sequences(Tables(spark, data_dir).lamps_by_moment(*PERSONA_INPUTS))


def slot_profiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return slot_profiles(Tables(spark, data_dir).lamps)


def lighting_persona_windows(spark: SparkSession, data_dir: str, stride_minutes: int = 60) -> DataFrame:
    return persona_windows(Tables(spark, data_dir).lamps, stride_minutes)


def occupancy_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return occupancy_rows(t.motion, t.bookings)


def climate_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate_features(Tables(spark, data_dir).climate)


def setpoint_targets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return setpoint_targets(Tables(spark, data_dir).climate)


def fixed_length_sequences(spark: SparkSession, data_dir: str, length: int = 24, stride: int = 1) -> DataFrame:
    return sequences(Tables(spark, data_dir).climate, length, stride)


def occupancy_horizon_sequences(spark: SparkSession, data_dir: str, length: int = 12, horizon: int = 12,
                                stride: int = 3) -> DataFrame:
    t = Tables(spark, data_dir)
    return occupancy_sequences(t.motion, t.bookings, length, horizon, stride)


def setpoint_targets_rowwise_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The row-by-row variant of the energy-saving setpoint over every climate row."""
    return setpoint_targets_rowwise(Tables(spark, data_dir).climate)


def lighting_persona_sequences(spark: SparkSession, data_dir: str, length: int = 24, stride: int = 6) -> DataFrame:
    return persona_sequences(Tables(spark, data_dir).lamps_by_moment(*PERSONA_INPUTS), length, stride)


# ---- reference SQL (DuckDB) -------------------------------------------------------

_CYCLIC_SQL = """sin(2 * pi() * hour(timestamp) / 24.0) AS hour_sin, cos(2 * pi() * hour(timestamp) / 24.0) AS hour_cos,
  sin(2 * pi() * (isodow(timestamp) - 1) / 7.0) AS dow_sin, cos(2 * pi() * (isodow(timestamp) - 1) / 7.0) AS dow_cos"""

LAMP_TRAILING_MEANS_SQL = with_clean("""
SELECT reading_id, room_number, lamp_location, timestamp,
  avg(value) OVER (PARTITION BY room_number, lamp_location ORDER BY timestamp
                   RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND CURRENT ROW) AS mean_1h,
  avg(value) OVER (PARTITION BY room_number, lamp_location ORDER BY timestamp
                   RANGE BETWEEN INTERVAL 3 HOUR PRECEDING AND CURRENT ROW) AS mean_3h
FROM clean_lamps WHERE lamp_location IS NOT NULL
""", CLEAN_LAMPS_SQL)

_HISTORY_SQL = """
history AS (
  SELECT reading_id, value_clean,
    avg(value_clean) OVER (PARTITION BY room_number, lamp ORDER BY timestamp, reading_id
                           ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) AS lamp_mean_1h,
    avg(value_clean) OVER (PARTITION BY room_number, lamp ORDER BY timestamp, reading_id
                           ROWS BETWEEN 36 PRECEDING AND 1 PRECEDING) AS lamp_mean_3h,
    avg(value_clean) OVER (PARTITION BY room_number ORDER BY lamp, timestamp, reading_id
                           ROWS BETWEEN 288 PRECEDING AND 1 PRECEDING) AS room_mean_24h
  FROM (SELECT reading_id, room_number, timestamp, coalesce(lamp_location, 'Unknown') AS lamp,
          least(greatest(coalesce(value, 0.0), 0.0), 80.0) AS value_clean FROM clean_lamps) r)"""

LAMP_HISTORY_FEATURES_SQL = with_clean("SELECT * FROM history", CLEAN_LAMPS_SQL, _HISTORY_SQL)


def _policy_case(i: int) -> str:
    whens = " ".join(f"WHEN '{name}' THEN {params[i]}" for name, params in L.PERSONA_POLICY.items())
    return f"CASE coalesce(lighting_persona, 'Unknown') {whens} ELSE {L.DEFAULT_POLICY[i]} END"


_TARGETS_SQL = f"""
targets AS (
  SELECT reading_id, value_clean,
    CASE WHEN coalesce(room_state, 'Unknown') = 'Vacant' OR reservation_active = 'No' THEN 0.0
         WHEN coalesce(room_state, 'Unknown') = 'Cleaning' OR coalesce(lighting_persona, 'Unknown') = 'Housekeeping'
           THEN CASE WHEN value_clean > 0 THEN 80.0 ELSE 0.0 END
         WHEN value_clean <= 0 THEN 0.0
         ELSE least(greatest(round_even(greatest(least(value_clean,
                CASE WHEN med IS NULL OR med <= 0 THEN value_clean ELSE med END, cap) * factor, min_on), 0), 0.0), 80.0)
    END AS recommended_level
  FROM (SELECT h.*, l.room_state, l.lighting_persona, l.reservation_active,
          list_aggregate(list_filter([h.lamp_mean_1h, h.lamp_mean_3h, h.room_mean_24h], lambda x: x IS NOT NULL), 'median') AS med,
          {_policy_case(0)} AS factor, {_policy_case(1)} AS cap, {_policy_case(2)} AS min_on
        FROM history h JOIN clean_lamps l USING (reading_id)) t)"""

LIGHTING_TARGET_LEVELS_SQL = with_clean("SELECT * FROM targets", CLEAN_LAMPS_SQL, _HISTORY_SQL, _TARGETS_SQL)

LAMP_FEATURE_ROWS_SQL = with_clean(f"""
SELECT l.reading_id, least(greatest(coalesce(value, 0.0), 0.0), 80.0) / 80.0 AS value_s,
  CAST(least(greatest(coalesce(pir_motion, 0), 0), 1) AS DOUBLE) AS pir,
  least(greatest(n_occupants, 0), 8) / 8.0 AS occupants_s, least(greatest(active_actors, 0), 8) / 8.0 AS actors_s,
  coalesce(hurry_morning, 0.0) AS hurry_morning, coalesce(lazy_day, 0.0) AS lazy_day,
  coalesce(forgetful, 0.0) AS forgetful, {_CYCLIC_SQL},
  coalesce(lamp_location, 'Unknown') AS lamp_location, coalesce(reservation_active, 'Unknown') AS reservation_active,
  coalesce(room_state, 'Unknown') AS occupancy, coalesce(lighting_persona, 'Unknown') AS persona,
  t.recommended_level / 80.0 AS target_s
FROM clean_lamps l JOIN targets t USING (reading_id)
""", CLEAN_LAMPS_SQL, _HISTORY_SQL, _TARGETS_SQL)

_LEVELS_SQL = ", ".join(
    f"coalesce(avg(v) FILTER (WHERE lamp_location = '{lamp}'), 0.0) AS level_{lamp}" for lamp in L.ALL_LAMPS)

SLOT_PROFILES_SQL = with_clean(f"""
SELECT a.room_number, a.slot, {", ".join(f"level_{lamp}" for lamp in L.ALL_LAMPS)}, occupants_mean, actors_mean,
  motion_mean, coalesce(lb.label, 'Unknown') AS label,
  sin(2 * pi() * (hour(a.slot) + minute(a.slot) / 60.0) / 24.0) AS hour_sin,
  cos(2 * pi() * (hour(a.slot) + minute(a.slot) / 60.0) / 24.0) AS hour_cos
FROM (SELECT room_number, slot, {_LEVELS_SQL}, avg(coalesce(n_occupants, 0)) AS occupants_mean,
        avg(coalesce(active_actors, 0)) AS actors_mean, avg(coalesce(pir_motion, 0)) AS motion_mean
      FROM s GROUP BY room_number, slot) a
LEFT JOIN (SELECT room_number, slot, lighting_persona AS label FROM s WHERE lighting_persona IS NOT NULL
           GROUP BY room_number, slot, lighting_persona
           QUALIFY row_number() OVER (PARTITION BY room_number, slot ORDER BY count(*) DESC, lighting_persona) = 1) lb
  ON lb.room_number = a.room_number AND lb.slot = a.slot
""", CLEAN_LAMPS_SQL, """
s AS (SELECT *, coalesce(value, 0.0) AS v,
        date_trunc('minute', timestamp) - to_minutes(CAST(minute(timestamp) % 5 AS BIGINT)) AS slot FROM clean_lamps)""")

_WINDOW_AGGS_SQL = ",\n  ".join(
    [f"coalesce(avg(v) FILTER (WHERE hour(timestamp) = {h}), 0.0) AS hour_{h:02d}" for h in range(24)]
    + [f"CASE WHEN count(*) FILTER (WHERE v > 0) > 0 THEN (count(*) FILTER (WHERE v > 0 AND lamp_location = '{lamp}'))"
       f" / (count(*) FILTER (WHERE v > 0)) ELSE 0.0 END AS share_{lamp}" for lamp in L.ALL_LAMPS])

LIGHTING_PERSONA_WINDOWS_SQL = with_clean(f"""
SELECT a.*, lb.label FROM (
  SELECT room_number, window_end, count(*) AS rows, avg(v) AS value_mean, coalesce(stddev_samp(v), 0.0) AS value_std,
    max(v) AS value_max, avg(CASE WHEN v > 0 THEN 1.0 ELSE 0.0 END) AS lit_ratio,
    avg(coalesce(pir_motion, 0)) AS motion_rate, avg(n_occupants) AS occupants_mean,
    CAST(max(n_occupants) AS DOUBLE) AS occupants_max, avg(active_actors) AS actors_mean,
  {_WINDOW_AGGS_SQL}
  FROM j GROUP BY room_number, window_end HAVING count(*) >= 12) a
JOIN (SELECT room_number, window_end, lighting_persona AS label FROM j GROUP BY 1, 2, 3
      QUALIFY row_number() OVER (PARTITION BY room_number, window_end ORDER BY count(*) DESC, lighting_persona) = 1) lb
  USING (room_number, window_end)
""", CLEAN_LAMPS_SQL, """
f AS (SELECT *, least(greatest(coalesce(value, 0.0), 0.0), 80.0) AS v FROM clean_lamps
      WHERE reservation_active = 'Yes' AND lamp_location IS NOT NULL AND lighting_persona IS NOT NULL)""", """
e AS (SELECT room_number, unnest(generate_series(min(timestamp) + INTERVAL 4 HOUR, max(timestamp), INTERVAL 60 MINUTE))
        AS window_end FROM f GROUP BY room_number)""", """
j AS (SELECT e.window_end, f.* FROM e JOIN f ON f.room_number = e.room_number
        AND f.timestamp > e.window_end - INTERVAL 4 HOUR AND f.timestamp <= e.window_end)""")

_GUEST_PRICE_SQL = """
price AS (
  SELECT m.reading_id, CASE WHEN b.guest_id IS NOT NULL AND coalesce(b.stay_duration, 0) <> 0
      THEN coalesce(b.total_amount, 0.0) / b.stay_duration ELSE 0.0 END AS price_per_night
  FROM clean_motion m LEFT JOIN (SELECT * FROM clean_bookings WHERE guest_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY guest_id ORDER BY reservation_id) = 1) b ON m.guest_id = b.guest_id)"""

OCCUPANCY_FEATURE_ROWS_SQL = with_clean(f"""
SELECT w.reading_id, room_number, timestamp, pir_motion, motion_mean_1h, motion_sum_1h, guests, active_guest,
  hour_sin, hour_cos, dow_sin, dow_cos, p.price_per_night, label
FROM (SELECT reading_id, room_number, timestamp, coalesce(pir_motion, 0) AS pir_motion,
        avg(coalesce(pir_motion, 0)) OVER (PARTITION BY room_number ORDER BY timestamp, reading_id
                                           ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS motion_mean_1h,
        CAST(sum(coalesce(pir_motion, 0)) OVER (PARTITION BY room_number ORDER BY timestamp, reading_id
                                                ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS BIGINT) AS motion_sum_1h,
        CAST(coalesce(adults, 0) + coalesce(children, 0) AS INTEGER) AS guests,
        CASE WHEN guest_id IS NOT NULL THEN 1 ELSE 0 END AS active_guest, {_CYCLIC_SQL},
        lead(room_state, 12) OVER (PARTITION BY room_number ORDER BY timestamp, reading_id) AS label
      FROM clean_motion) w JOIN price p USING (reading_id)
WHERE label IS NOT NULL
""", CLEAN_MOTION_SQL, CLEAN_BOOKINGS_SQL, _GUEST_PRICE_SQL)

_CLEAN_LABEL_SQL = """CASE WHEN trim(ac_persona) IS NULL OR lower(trim(ac_persona)) IN ('', 'none', 'nan', 'null', 'unknown')
  THEN 'Unknown' ELSE trim(ac_persona) END"""

CLIMATE_FEATURE_ROWS_SQL = with_clean(f"""
SELECT reading_id, least(greatest(coalesce(floor, 0), 0), 30) / 30.0 AS floor_s,
  least(greatest(coalesce(size_m2, 0.0), 0.0), 120.0) / 120.0 AS size_s,
  (least(greatest(coalesce(outside_temp, 0.0), -20.0), 50.0) + 20.0) / 70.0 AS outside_s,
  (least(greatest(coalesce(room_temp, 0.0), -20.0), 50.0) + 20.0) / 70.0 AS room_s,
  (least(greatest(coalesce(setpoint, 0.0), -20.0), 50.0) + 20.0) / 70.0 AS setpoint_s,
  (least(greatest(coalesce(ideal_temp, 0.0), -20.0), 50.0) + 20.0) / 70.0 AS ideal_s,
  (least(greatest(coalesce(room_temp, 0.0) - coalesce(setpoint, 0.0), -20.0), 20.0) + 20.0) / 40.0 AS temp_err_s,
  (least(greatest(coalesce(room_temp, 0.0) - coalesce(ideal_temp, 0.0), -20.0), 20.0) + 20.0) / 40.0 AS comfort_err_s,
  CAST(least(greatest(coalesce(pir_motion, 0), 0), 1) AS DOUBLE) AS pir,
  CASE WHEN guest_id IS NOT NULL THEN 1.0 ELSE 0.0 END AS has_guest, {_CYCLIC_SQL},
  coalesce(facade, 'Unknown') AS facade, coalesce(room_type, 'Unknown') AS room_type,
  coalesce(hvac_mode, 'Unknown') AS hvac_mode, coalesce(occupant_state, 'Unknown') AS occupant_state,
  coalesce(pir_persona, 'Unknown') AS pir_persona, coalesce(room_state, 'Unknown') AS room_state,
  {_CLEAN_LABEL_SQL} AS label
FROM clean_climate
""", CLEAN_CLIMATE_SQL)


def _power_sql(mode: str, sp: str) -> str:
    return f"""CASE WHEN trim({mode}) = 'heating' THEN least(greatest((420.0 + 260.0 * greatest({sp} - rt, 0.0)
      + 32.0 * greatest({sp} - ot, 0.0)) * sf * ocf, 0.0), 2000.0)
    WHEN trim({mode}) = 'cooling' THEN least(greatest((380.0 + 230.0 * greatest(rt - {sp}, 0.0)
      + 30.0 * greatest(ot - {sp}, 0.0)) * sf * ocf, 0.0), 1500.0) ELSE 0.0 END"""


_SETPOINT_TARGETS_SQL = f"""
c0 AS (
  SELECT reading_id, coalesce(room_temp, 0.0) AS rt, coalesce(setpoint, 0.0) AS sp, coalesce(outside_temp, 0.0) AS ot,
    ideal_temp, least(greatest(coalesce(size_m2, 0.0) / 35.0, 0.70), 1.45) AS sf,
    CASE lower(trim(room_state)) WHEN 'vacant' THEN 0.55 WHEN 'cleaning' THEN 0.75
      WHEN 'occupied' THEN CASE WHEN coalesce(pir_motion, 0) <> 0 THEN 1.10 ELSE 0.95 END
      ELSE CASE WHEN coalesce(pir_motion, 0) <> 0 THEN 1.0 ELSE 0.85 END END AS ocf,
    lower(hvac_mode) AS m, lower(room_state) AS st, replace(lower(ac_persona), '_', '') AS p
  FROM clean_climate),
c1 AS (
  SELECT *, CASE WHEN m IN ('heating', 'cooling') THEN m
      WHEN rt < sp - 0.4 OR ot <= 12 THEN 'heating' WHEN rt > sp + 0.4 OR ot >= 27 THEN 'cooling' ELSE 'off' END AS cur,
    CASE WHEN p IN ('alwaysoncomfort', 'preconditioning', 'housekeeping') THEN 0.5 WHEN p = 'energysaver' THEN 1.5
      WHEN st = 'vacant' THEN 2.0 ELSE 1.0 END AS delta FROM c0),
c2 AS (
  SELECT *, round_even(least(greatest(CASE WHEN cur = 'heating' THEN sp - delta WHEN cur = 'cooling' THEN sp + delta
      ELSE sp END, 14.0), 28.0) * 2, 0) / 2 AS t FROM c1),
c3 AS (
  SELECT *, CASE WHEN cur = 'heating' AND NOT (rt < t - 0.4) THEN 'off'
      WHEN cur = 'cooling' AND NOT (rt > t + 0.4) THEN 'off' ELSE cur END AS tm FROM c2),
c4 AS (SELECT *, {_power_sql('cur', 'sp')} AS cp, {_power_sql('tm', 't')} AS tp FROM c3),
setpoint_targets AS (
  SELECT reading_id,
    CASE WHEN tp > cp THEN round_even(least(greatest(sp, 14.0), 28.0) * 2, 0) / 2 ELSE t END AS recommended_setpoint,
    CASE WHEN tp > cp THEN cp ELSE tp END AS target_power_w, CASE WHEN tp > cp THEN cur ELSE tm END AS target_mode,
    cp AS current_power_w, cur AS current_energy_mode, abs(rt - coalesce(ideal_temp, sp)) AS target_comfort_gap_c,
    delta AS energy_saving_delta_c
  FROM c4)"""

SETPOINT_TARGETS_SQL = with_clean("SELECT * FROM setpoint_targets", CLEAN_CLIMATE_SQL, _SETPOINT_TARGETS_SQL)

FIXED_LENGTH_SEQUENCES_SQL = with_clean(f"""
SELECT room_number, end_ts, end_reading_id, features, label, horizon_label FROM (
  SELECT room_number, timestamp AS end_ts, reading_id AS end_reading_id,
    list([coalesce(room_temp, 0.0), coalesce(setpoint, 0.0), coalesce(outside_temp, 0.0)])
      OVER (PARTITION BY room_number ORDER BY timestamp, reading_id ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS features,
    {_CLEAN_LABEL_SQL} AS label,
    lead({_CLEAN_LABEL_SQL}, 12) OVER (PARTITION BY room_number ORDER BY timestamp, reading_id) AS horizon_label,
    row_number() OVER (PARTITION BY room_number ORDER BY timestamp, reading_id) AS rn
  FROM clean_climate) t WHERE rn >= 24
""", CLEAN_CLIMATE_SQL)

OCCUPANCY_HORIZON_SEQUENCES_SQL = with_clean("""
SELECT e.room_number, e.timestamp AS end_ts, e.reading_id AS end_reading_id, b.reservation_id AS end_reservation_id,
  list_transform(e.steps, lambda s: list_concat(s, [
    coalesce(CAST(b.total_nights AS DOUBLE), 0.0) / 30.0, coalesce(b.total_amount, 0.0) / 2000.0,
    coalesce(CAST(b.stay_duration AS DOUBLE), 0.0) / 30.0,
    CASE WHEN coalesce(b.stay_duration, 0) = 0 THEN 0.0 ELSE coalesce(b.total_amount, 0.0) / b.stay_duration END / 500.0,
    CASE WHEN coalesce(b.room_type, 'Unknown') = 'Deluxe' THEN 1.0 ELSE 0.0 END,
    CASE WHEN coalesce(b.room_type, 'Unknown') = 'Standard' THEN 1.0 ELSE 0.0 END,
    CASE WHEN coalesce(b.room_type, 'Unknown') = 'Suite' THEN 1.0 ELSE 0.0 END,
    CASE WHEN coalesce(b.room_type, 'Unknown') = 'Unknown' THEN 1.0 ELSE 0.0 END])) AS features, e.label
FROM ends e LEFT JOIN clean_bookings b ON e.guest_id = b.guest_id
""", CLEAN_MOTION_SQL, CLEAN_BOOKINGS_SQL, """
ends AS (
  SELECT * FROM (
    SELECT room_number, timestamp, reading_id, guest_id, list([
        coalesce(CAST(pir_motion AS DOUBLE), 0.0), coalesce(CAST(adults AS DOUBLE), 0.0), coalesce(CAST(children AS DOUBLE), 0.0),
        coalesce(CAST(adults AS DOUBLE), 0.0) + coalesce(CAST(children AS DOUBLE), 0.0), CASE WHEN guest_id IS NULL THEN 0.0 ELSE 1.0 END,
        sin(2 * pi() * hour(timestamp) / 24.0), cos(2 * pi() * hour(timestamp) / 24.0),
        sin(2 * pi() * (isodow(timestamp) - 1) / 7.0), cos(2 * pi() * (isodow(timestamp) - 1) / 7.0)])
        OVER (w ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS steps,
      lead(room_state, 12) OVER w AS label, row_number() OVER w AS rn
    FROM clean_motion WINDOW w AS (PARTITION BY room_number ORDER BY timestamp, reading_id)) t
  WHERE rn >= 12 AND (rn - 12) % 3 = 0 AND label IS NOT NULL)""")

LIGHTING_PERSONA_SEQUENCES_SQL = with_clean("""
SELECT room_number, end_slot, features, label FROM (
  SELECT room_number, slot AS end_slot, list(step) OVER (w ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS features,
    label, row_number() OVER w AS rn
  FROM steps WINDOW w AS (PARTITION BY room_number ORDER BY slot)) t
WHERE rn >= 24 AND (rn - 24) % 6 = 0
""", CLEAN_LAMPS_SQL, """
s AS (
  SELECT room_number, date_trunc('minute', timestamp) - to_minutes(CAST(minute(timestamp) % 5 AS BIGINT)) AS slot,
    lamp_location, least(greatest(coalesce(value, 0.0), 0.0), 80.0) / 80.0 AS v,
    coalesce(CAST(pir_motion AS DOUBLE), 0.0) AS pir_motion, coalesce(CAST(n_occupants AS DOUBLE), 0.0) AS n_occupants,
    coalesce(CAST(active_actors AS DOUBLE), 0.0) AS active_actors,
    coalesce(CAST(hurry_morning AS DOUBLE), 0.0) AS hurry_morning, coalesce(CAST(lazy_day AS DOUBLE), 0.0) AS lazy_day,
    coalesce(CAST(forgetful AS DOUBLE), 0.0) AS forgetful, lighting_persona
  FROM clean_lamps
  WHERE reservation_active = 'Yes' AND lighting_persona IS NOT NULL AND timestamp IS NOT NULL
    AND room_number IS NOT NULL)""", """
labels AS (
  SELECT room_number, slot, lighting_persona AS label FROM s GROUP BY room_number, slot, lighting_persona
  QUALIFY row_number() OVER (PARTITION BY room_number, slot ORDER BY count(*) DESC, lighting_persona) = 1)""", """
steps AS (
  SELECT a.room_number, a.slot, [lv0, lv1, lv2, lv3, lv4, lv5, lv6, lv7, lv8, lv9, lv10, pm, no, aa, hm, ld, fg,
    sin(2 * pi() * hour(a.slot) / 24.0), cos(2 * pi() * hour(a.slot) / 24.0)] AS step, l.label
  FROM (SELECT room_number, slot,
          coalesce(avg(v) FILTER (WHERE lamp_location = 'bed_left'), 0.0) AS lv0,
          coalesce(avg(v) FILTER (WHERE lamp_location = 'bed_right'), 0.0) AS lv1,
          coalesce(avg(v) FILTER (WHERE lamp_location = 'cabinet'), 0.0) AS lv2,
          coalesce(avg(v) FILTER (WHERE lamp_location = 'closet'), 0.0) AS lv3,
          coalesce(avg(v) FILTER (WHERE lamp_location = 'corridor_left'), 0.0) AS lv4,
          coalesce(avg(v) FILTER (WHERE lamp_location = 'corridor_right'), 0.0) AS lv5,
          coalesce(avg(v) FILTER (WHERE lamp_location = 'dinner_table'), 0.0) AS lv6,
          coalesce(avg(v) FILTER (WHERE lamp_location = 'hidden_top'), 0.0) AS lv7,
          coalesce(avg(v) FILTER (WHERE lamp_location = 'shower'), 0.0) AS lv8,
          coalesce(avg(v) FILTER (WHERE lamp_location = 'sink'), 0.0) AS lv9,
          coalesce(avg(v) FILTER (WHERE lamp_location = 'table'), 0.0) AS lv10,
          avg(pir_motion) AS pm, avg(n_occupants) AS no, avg(active_actors) AS aa,
          avg(hurry_morning) AS hm, avg(lazy_day) AS ld, avg(forgetful) AS fg
        FROM s GROUP BY room_number, slot) a
  JOIN labels l ON l.room_number = a.room_number AND l.slot = a.slot)""")

# The 17 means of a slot: lamp levels on 0..1, then the context.
SLOT_MEANS_SQL = "[" + ", ".join(
    [f"coalesce(avg(least(greatest(coalesce(value, 0), 0), 80) / 80.0) FILTER (WHERE lamp_location = '{lamp}'), 0.0)"
     for lamp in SEQUENCE_LAMPS] + [f"avg(coalesce({c}, 0))" for c in SEQUENCE_CONTEXT]) + "]"

LIGHTING_SLOT_SEQUENCES_SQL = with_clean(f"""
SELECT d.room_number, d.day, list(list_concat(coalesce(m.means, list_transform(range(17), lambda x: 0.0::DOUBLE)),
    [sin(2 * pi() * (i // 12) / 24), cos(2 * pi() * (i // 12) / 24)]) ORDER BY i) AS steps, any_value(d.label) AS label
FROM (SELECT room_number, day, lighting_persona AS label FROM (
        SELECT room_number, day, lighting_persona, count(*) AS n FROM h GROUP BY ALL)
      QUALIFY row_number() OVER (PARTITION BY room_number, day ORDER BY n DESC, lighting_persona) = 1) d
CROSS JOIN range(288) t(i)
LEFT JOIN (SELECT room_number, day, place, {SLOT_MEANS_SQL} AS means FROM h GROUP BY ALL) m
  ON m.room_number = d.room_number AND m.day = d.day AND m.place = i
GROUP BY d.room_number, d.day
""", CLEAN_LAMPS_SQL, """
h AS (SELECT *, CAST(timestamp AS DATE) AS day, (hour(timestamp) * 60 + minute(timestamp)) // 5 AS place
  FROM clean_lamps WHERE reservation_active = 'Yes' AND lighting_persona IS NOT NULL)""")
