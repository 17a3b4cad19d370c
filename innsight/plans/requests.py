"""Request-driven jobs: for every (room, as_of, lookback) request, read the
room's recent history and answer with lookups, profiles, rule predictions
and recommendations.  All requests are answered in one distributed plan;
history is joined through ``operators.asof`` (hour-bucketed range joins).
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from innsight.functions import features as X
from innsight.functions import hvac as H
from innsight.functions import lighting as L
from innsight.functions import scores as S
from innsight.operators import asof
from innsight.operators.running_totals import window_totals
from innsight.operators.timewindows import epoch_seconds, from_epoch_seconds
from innsight.plans import features as feature_plans
from innsight.plans.features import _SETPOINT_TARGETS_SQL, SLOT_MEANS_SQL
from innsight.session import materialize
from innsight.sources.tables import (CLEAN_CLIMATE_SQL, CLEAN_LAMPS_SQL, CLEAN_MOTION_SQL, Tables,
                                     with_clean)

SLOTS_PER_DAY = 288
SLOTS_PER_HOUR, SLOT_SECONDS = 12, 300
OCCUPANCY_CLASSES = ("Occupied", "Vacant", "Cleaning")
NO_HISTORY_OCCUPANCY = {"Occupied": 0.30, "Vacant": 0.65, "Cleaning": 0.05}
LIGHTING_PERSONA_CLASSES = ("Balanced", "Routine", "StaticBright", "StaticDim", "NightFocused", "Housekeeping",
                            "Unknown")
DEFAULT_LIGHTING_LOOKBACK_H = 24
DEFAULT_LOOKBACK_H = 1
OTHER_LAMPS = ""
#: Columns that lighting rules read beside a reading's id, room and time.
RULE_INPUTS = ("lamp_location", "value", "lighting_persona", "active_actors")


# ---- lookups and profiles ---------------------------------------------------------

def latest_per_lamp(requests: DataFrame, lamps: DataFrame) -> DataFrame:
    rows = lamps.where(F.col("lamp_location").isNotNull()).select(
        "room_number", "lamp_location", "timestamp", "reading_id", "value")
    out = asof.latest_as_of(requests, rows, "lamp_location", ["value"])
    return out.select("request_id", "lamp_location", "reading_id", "timestamp", "value")


def day_profile(requests: DataFrame, lamps: DataFrame) -> DataFrame:
    """Mean level per five-minute slot of the request's day up to as_of; 288 rows per request."""
    # One row for each time, however many lamps the room has.
    rows = lamps.where(F.col("value").isNotNull() & ~F.col("lamp_location").eqNullSafe(L.NO_LAMP)).groupBy(
        "room_number", "timestamp").agg(F.sum("value").alias("v"), F.count("*").alias("n"))
    day_start = F.to_date("as_of").cast("timestamp_ntz")
    hist = asof.request_history(requests, rows, start=day_start)
    ts = F.col("timestamp")
    slot = ((F.hour(ts) * 60 + F.minute(ts)) / 5).cast("int")
    per_slot = hist.groupBy("request_id", slot.alias("slot")).agg((F.sum("v") / F.sum("n")).alias("v"))
    maps = per_slot.groupBy("request_id").agg(F.map_from_entries(F.collect_list(F.struct("slot", "v"))).alias("_m"))
    grid = requests.select("request_id", F.explode(F.sequence(F.lit(0), F.lit(SLOTS_PER_DAY - 1))).alias("slot"))
    return (grid.join(maps, "request_id", "left")
            .select("request_id", "slot", F.coalesce(F.element_at("_m", F.col("slot")), F.lit(0.0)).alias("level")))


def climate_sequences(requests: DataFrame, climate: DataFrame, length: int = 24,
                      pad_with_zeros: bool = False, default_hours: int = DEFAULT_LOOKBACK_H) -> DataFrame:
    """The last ``length`` [room_temp, setpoint, outside_temp] of the request's
    history, the first one (or zeros) repeated in front when the history is shorter."""
    z = F.lit(0.0)
    rows = climate.select("room_number", "timestamp", "reading_id",
                          F.array(F.coalesce("room_temp", z), F.coalesce("setpoint", z),
                                  F.coalesce("outside_temp", z)).alias("f"))
    hist = asof.request_history(requests, rows, default_hours)
    # A request's history spans at most its lookback, so the list per request is bounded.
    agg = hist.groupBy("request_id").agg(
        F.array_sort(F.collect_list(F.struct("timestamp", "reading_id", "f"))).alias("_h"))
    n = F.size("_h")
    last = F.transform(F.slice("_h", F.greatest(n - length + 1, F.lit(1)), length), lambda s: s["f"])
    first = F.array(F.lit(0.0), F.lit(0.0), F.lit(0.0)) if pad_with_zeros else F.element_at("_h", 1)["f"]
    pad = F.array_repeat(first, F.greatest(F.lit(length) - n, F.lit(0)))
    return agg.select("request_id", F.concat(pad, last).alias("features"), n.cast("int").alias("history_rows"))


def recent_slots(requests: DataFrame, lamps: DataFrame, n_slots: int = 24) -> DataFrame:
    """The last ``n_slots`` five-minute slots of each request with lamp history, the
    slot of ``as_of`` last: lamp levels, context means and hour, as lighting models read them."""
    hist = asof.request_history(requests, feature_plans.lamp_moments(lamps), DEFAULT_LIGHTING_LOOKBACK_H)
    last = F.floor(epoch_seconds(F.col("as_of")) / SLOT_SECONDS)
    back = last - F.floor(epoch_seconds(F.col("timestamp")) / SLOT_SECONDS)
    means = feature_plans.slot_means(hist.withColumn("back", back).withColumn("last", last), "request_id", "last", "back")
    filled = F.map_from_entries(F.collect_list(F.when(F.col("back") < n_slots, F.struct("back", "means"))))
    slots = F.sequence(F.lit(n_slots - 1).cast("long"), F.lit(0).cast("long"), F.lit(-1).cast("long"))
    steps = F.transform(slots, lambda i: feature_plans.slot_step(
        F.element_at("filled", i), F.pmod(F.floor((F.col("last") - i) / SLOTS_PER_HOUR), F.lit(24))))
    return means.groupBy("request_id", "last").agg(filled.alias("filled")).select(
        "request_id", from_epoch_seconds(F.col("last") * SLOT_SECONDS).alias("last_slot"), steps.alias("steps"))


def windows_of_requests(requests: DataFrame, sensors: dict[str, DataFrame]) -> DataFrame:
    """Every pair of a request and a sensor row of its room's lookback window."""
    parts = [asof.request_history(requests, rows.select("room_number", "reading_id", "timestamp"), DEFAULT_LOOKBACK_H)
             .select("request_id", F.lit(name).alias("sensor"), "reading_id", "timestamp") for name, rows in sensors.items()]
    return functools.reduce(DataFrame.unionByName, parts)


# ---- rule predictions -------------------------------------------------------------

def occupancy_rule(requests: DataFrame, motion: DataFrame, with_history_flag: bool = False) -> DataFrame:
    """Occupancy scores from recent motion, normalised to probabilities
    (fixed default scores for requests without history)."""
    rows = motion.select("room_number", "timestamp", "reading_id", "pir_motion", "room_state", "guest_id",
                         "adults", "children")
    hist = asof.request_history(requests, rows, DEFAULT_LOOKBACK_H)
    latest = F.struct("timestamp", "reading_id", "room_state", "guest_id", "adults", "children")
    agg = hist.groupBy("request_id").agg(
        F.avg(F.coalesce("pir_motion", F.lit(0))).alias("motion_rate"),
        F.coalesce(F.sum("pir_motion"), F.lit(0)).cast("bigint").alias("motion_count"),
        F.max(latest).alias("_l"))
    scored = agg.select("request_id", "motion_rate", "motion_count",
                        *[p.alias(f"p_{c.lower()}") for c, p in occupancy_chances().items()])
    out = requests.select("request_id").join(scored, "request_id", "left")
    p = {c: F.coalesce(F.col(f"p_{c.lower()}"), F.lit(NO_HISTORY_OCCUPANCY[c])) for c in OCCUPANCY_CLASSES}
    pred, conf = S.top_class(p)
    flag = [F.col("motion_count").isNotNull().alias("has_history")] if with_history_flag else []
    return out.select("request_id", pred.alias("prediction"), conf.alias("confidence"),
                      *[p[c].alias(f"p_{c.lower()}") for c in OCCUPANCY_CLASSES],
                      F.coalesce("motion_rate", F.when(F.col("motion_count").isNull(), 0.0)).alias("motion_rate"),
                      F.coalesce("motion_count", F.lit(0)).cast("bigint").alias("motion_count"), *flag)


def occupancy_chances() -> dict[str, Column]:
    """Probability of each room state from ``motion_rate``, ``motion_count`` and the last motion row ``_l``."""
    st = F.col("_l.room_state")
    guest = F.col("_l.guest_id").isNotNull()
    people = F.coalesce(F.col("_l.adults"), F.lit(0)) + F.coalesce(F.col("_l.children"), F.lit(0))
    rate, count = F.col("motion_rate"), F.col("motion_count")
    occ = (F.lit(0.20) + F.when(st == "Occupied", 0.42).otherwise(0.0)
           + F.when(guest | (people > 0), 0.28).otherwise(0.0)
           + F.when(rate > 0.12, 0.24).when(rate > 0.02, 0.12).otherwise(0.0))
    vac = (F.lit(0.20) + F.when(st == "Vacant", 0.42).otherwise(0.0)
           - F.when(guest | (people > 0), 0.08).otherwise(0.0)
           + F.when(rate > 0.12, 0.0).when(rate > 0.02, 0.0).otherwise(0.22)
           + F.when((st == "Vacant") & (count == 0), 0.30).otherwise(0.0))
    cln = (F.lit(0.03) + F.when(st == "Cleaning", 0.42).otherwise(0.0)
           + F.when((st == "Cleaning") | ((count >= 3) & ~guest), 0.22).otherwise(0.0))
    return S.normalise({"Occupied": occ, "Vacant": vac, "Cleaning": cln})


def lighting_persona_rule(requests: DataFrame, lamps: DataFrame, with_history_flag: bool = False) -> DataFrame:
    """Lighting persona scores from recent lamp history (label shares plus level rules)."""
    v = X.clamp(F.coalesce("value", F.lit(0.0)), 0.0, L.LEVEL_MAX)
    lamp_row = ~F.col("lamp_location").eqNullSafe(L.NO_LAMP)
    night = (F.hour("timestamp") >= 22) | (F.hour("timestamp") < 6)
    labelled = lamp_row & F.col("lighting_persona").isNotNull()
    kinds = {"rows": F.lit(True), "lamps": lamp_row, "on": lamp_row & (v > 0), "night": lamp_row & night, "day": lamp_row & ~night, "labelled": labelled,
             **{c: labelled & (F.col("lighting_persona") == c) for c in LIGHTING_PERSONA_CLASSES}}
    sums = {f"n_{k}": F.when(rows, 1).otherwise(0) for k, rows in kinds.items()} | {f"v_{k}": F.when(kinds[k], v) for k in ("on", "night", "day")}
    sums["actors"] = F.coalesce("active_actors", F.lit(0))
    totals = window_totals(requests, lamps, ["room_number"], {"all": asof.window_start(requests, DEFAULT_LIGHTING_LOOKBACK_H)}, sums, F.struct("timestamp"))

    def mean(total: str, rows: str) -> Column:
        return F.coalesce(F.try_divide(f"{total}_all", f"n_{rows}_all"), F.lit(0.0))

    agg = totals.where("n_rows_all > 0").select(
        "request_id", mean("v_on", "on").alias("mean_on_level"), mean("n_on", "lamps").alias("lit_ratio"),
        mean("v_night", "night").alias("night_level"), mean("v_day", "day").alias("day_level"), mean("actors", "rows").alias("active_actors_mean"),
        F.col("n_labelled_all").alias("_labelled"), *[F.col(f"n_{c}_all").alias(f"_n_{c}") for c in LIGHTING_PERSONA_CLASSES])
    nl, dl = F.col("night_level"), F.col("day_level")
    agg = agg.withColumn("night_share", F.when(nl + dl != 0, nl / (nl + dl)).otherwise(0.0))
    mean_on, lit, share = F.col("mean_on_level"), F.col("lit_ratio"), F.col("night_share")
    base = {c: F.lit(0.02) + F.when(F.col("_labelled") > 0, F.col(f"_n_{c}") / F.col("_labelled") * 0.35)
            .otherwise(0.0) for c in LIGHTING_PERSONA_CLASSES}
    bright, dim = mean_on >= 55, (mean_on <= 28) & (lit > 0.05)
    base["StaticBright"] = base["StaticBright"] + F.when(bright, 0.32).otherwise(0.0)
    base["StaticDim"] = base["StaticDim"] + F.when(~bright & dim, 0.30).otherwise(0.0)
    middle = ~bright & ~dim
    base["Balanced"] = (base["Balanced"] + F.when(middle, 0.18).otherwise(0.0)
                        + F.when((lit >= 0.20) & (lit <= 0.75) & (mean_on >= 25) & (mean_on <= 60), 0.20).otherwise(0.0))
    base["Routine"] = (base["Routine"] + F.when(middle, 0.14).otherwise(0.0)
                       + F.when((F.col("active_actors_mean") > 1.5) & (lit > 0.35), 0.12).otherwise(0.0))
    base["NightFocused"] = base["NightFocused"] + F.when((share > 0.58) & (mean_on <= 50), 0.30).otherwise(0.0)
    base["Housekeeping"] = base["Housekeeping"] + F.when((mean_on >= 75) & (lit > 0.40), 0.10).otherwise(0.0)
    probs = S.normalise(base)
    scored = agg.select("request_id", S.as_map(probs).alias("probabilities"), "mean_on_level", "lit_ratio",
                        "night_share", "night_level", "day_level", "active_actors_mean")
    out = requests.select("request_id").join(scored, "request_id", "left")
    empty = S.as_map({c: F.lit(1.0 if c == "Unknown" else 0.0) for c in LIGHTING_PERSONA_CLASSES})
    prob_map = F.coalesce("probabilities", empty)
    flag = [F.col("probabilities").isNotNull().alias("has_history")] if with_history_flag else []
    p = {c: prob_map[c] for c in LIGHTING_PERSONA_CLASSES}
    pred, conf = S.top_class(p)
    return out.select("request_id", pred.alias("prediction"), conf.alias("confidence"), prob_map.alias("probabilities"),
                      *[F.coalesce(c, F.lit(0.0)).alias(c) for c in
                        ("mean_on_level", "lit_ratio", "night_share", "night_level", "day_level", "active_actors_mean")], *flag)


def climate_persona_fallback(requests: DataFrame, climate: DataFrame) -> DataFrame:
    """The latest recorded temperature persona in the request's history."""
    rows = climate.select("room_number", "timestamp", "reading_id", "ac_persona")
    hist = asof.request_history(requests, rows, DEFAULT_LOOKBACK_H)
    agg = hist.groupBy("request_id").agg(F.max(F.struct("timestamp", "reading_id", "ac_persona")).alias("_l"),
                                         F.count(F.lit(1)).alias("history_rows"))
    out = requests.select("request_id").join(agg, "request_id", "left")
    return out.select("request_id", F.coalesce(X.clean_label(F.col("_l.ac_persona")), F.lit(X.UNKNOWN))
                      .alias("persona"), F.col("_l.timestamp").alias("latest_ts"),
                      F.coalesce("history_rows", F.lit(0)).cast("bigint").alias("history_rows"))


# ---- recommendations --------------------------------------------------------------

def setpoint_advice(requests: DataFrame, climate: DataFrame, overrides: DataFrame | None = None) -> DataFrame:
    """Recommended setpoint, action and power from the room's latest sample in the window.

    ``overrides`` (request_id, room_state, ac_persona) replaces the recorded
    occupancy and persona of that sample by predicted ones.
    """
    hist = asof.request_history(requests, climate, DEFAULT_LOOKBACK_H)
    latest = hist.groupBy("request_id").agg(F.max_by(F.struct(*climate.columns), F.struct("timestamp", "reading_id"))
                                            .alias("_r")).select("request_id", "_r.*")
    if overrides is not None:
        latest = (latest.join(overrides.select("request_id", F.col("room_state").alias("_st"),
                                               F.col("ac_persona").alias("_p")), "request_id", "left")
                  .withColumn("room_state", F.coalesce("_st", "room_state"))
                  .withColumn("ac_persona", F.coalesce("_p", "ac_persona")).drop("_st", "_p"))
    out = feature_plans.setpoint_targets(latest, keep=["request_id", "setpoint"])
    lo, hi = H.SERVED_SETPOINT_RANGE
    rec = H.half_step(X.clamp(F.col("recommended_setpoint"), lo, hi))
    cur = F.coalesce(F.col("setpoint"), F.lit(0.0))
    return out.select("request_id", "reading_id", cur.alias("current_setpoint"), rec.alias("recommended_setpoint"),
                      (rec - cur).alias("delta"), H.setpoint_action(rec - cur).alias("action"), "target_mode",
                      "current_power_w", "target_power_w",
                      (F.col("current_power_w") * H.SAMPLE_HOURS).alias("current_wh"),
                      (F.col("target_power_w") * H.SAMPLE_HOURS).alias("target_wh"))


def lamp_recommendations(requests: DataFrame, lamps: DataFrame, dimmer_levels: DataFrame,
                         occupancy: Column | None = None, persona: Column | None = None) -> DataFrame:
    """Rule-based level, reason and energy for each of the eleven lamps of every
    request with lamp history, with the room summary on every row."""
    # Lamps of other names only tell that the room has history.
    known = F.when(F.col("lamp_location").isin(*L.ALL_LAMPS), F.col("lamp_location")).otherwise(OTHER_LAMPS)
    rows = lamps.where(F.col("lamp_location") != L.NO_LAMP).select(
        "room_number", "timestamp", "reading_id", known.alias("lamp_location"), F.coalesce("value", F.lit(0.0)).alias("v"))
    start = asof.window_start(requests, DEFAULT_LIGHTING_LOOKBACK_H)
    starts = {"24h": start, **{f"{h}h": F.greatest(start, F.col("as_of") - F.make_dt_interval(F.lit(0), F.lit(h))) for h in (1, 3)}}
    asked = requests.withColumn("lamp_location", F.explode(F.array(*[F.lit(x) for x in (*sorted(L.ALL_LAMPS), OTHER_LAMPS)])))
    totals = window_totals(asked, rows, ["room_number", "lamp_location"], starts, {"v": F.col("v"), "n": F.lit(1)}, F.struct("timestamp", "reading_id", "v"))
    # A request has a row for each lamp, with or without readings; its room needs one reading.
    of_request = Window.partitionBy("request_id")
    totals = totals.withColumn("room_rows", F.sum("n_24h").over(of_request)).where((F.col("room_rows") > 0) & (F.col("lamp_location") != OTHER_LAMPS))
    occ = L.normalise_occupancy(F.col("occupancy") if occupancy is None else occupancy)
    per = L.normalise_persona(F.col("persona") if persona is None else persona)
    read = F.col("n_24h") > 0
    recs = totals.join(requests.select("request_id", occ.alias("occupancy"), per.alias("persona")), "request_id").select(
        "request_id", F.col("lamp_location").alias("lamp"), "occupancy", "persona",
        F.when(read, F.col("last.v")).otherwise(0.0).alias("current_level"),
        *[F.coalesce(F.try_divide(f"v_{w}", f"n_{w}"), F.lit(0.0)).alias(f"mean_{w}") for w in ("1h", "3h", "24h")],
        F.when(read, F.col("last.timestamp")).alias("last_seen"))
    level, reason = L.rule_level(F.col("lamp"), F.col("current_level"),
                                 [F.col("mean_1h"), F.col("mean_3h"), F.col("mean_24h")],
                                 F.col("occupancy"), F.col("persona"))
    recs = recs.withColumn("recommended_level", level).withColumn("reason", reason)
    lookup = L.watts_lookup(dimmer_levels)
    recs = L.with_level_energy(recs, lookup, "lamp", "current_level", "actual_wh")
    recs = L.with_level_energy(recs, lookup, "lamp", "recommended_level", "recommended_wh")
    recs = recs.withColumn("_full", F.lit(L.LEVEL_MAX))
    recs = L.with_level_energy(recs, lookup, "lamp", "_full", "_full_wh").drop("_full")
    dim = L.is_dimmable(F.col("lamp"))
    recs = recs.withColumn("lamp_type", L.lamp_type(F.col("lamp"))).withColumn(
        "saved_wh", F.when(dim, F.col("actual_wh") - F.col("recommended_wh")).otherwise(0.0))
    room = {
        "room_actual_wh": F.sum(F.when(dim, F.col("actual_wh")).otherwise(0.0)),
        "room_recommended_wh": F.sum(F.when(dim, F.col("recommended_wh")).otherwise(0.0)),
        "room_max_dimmable_wh": F.sum(F.when(dim, F.col("_full_wh")).otherwise(0.0)),
        "room_all_lamps_actual_wh": F.sum("actual_wh"), "room_all_lamps_recommended_wh": F.sum("recommended_wh"),
        "room_active_lamps": F.count_if(F.col("current_level") > 0),
        "room_recommended_active_lamps": F.count_if(F.col("recommended_level") > 0),
        "room_recommended_active_dimmable_lamps": F.count_if(dim & (F.col("recommended_level") > 0))}
    recs = recs.select("*", *[total.over(of_request).alias(name) for name, total in room.items()])
    a, r, m = F.col("room_actual_wh"), F.col("room_recommended_wh"), F.col("room_max_dimmable_wh")
    return recs.select(
        "request_id", "lamp", "lamp_type", "occupancy", "persona", "current_level", "recommended_level",
        "mean_1h", "mean_3h", "mean_24h", "actual_wh", "recommended_wh", "saved_wh", "last_seen", "reason",
        "room_actual_wh", "room_recommended_wh", (a - r).alias("room_saved_wh"),
        F.when(a != 0, 100.0 * (a - r) / a).otherwise(0.0).alias("room_saved_pct"), "room_max_dimmable_wh",
        F.greatest(m - r, F.lit(0.0)).alias("room_max_baseline_saved_wh"),
        F.when(m != 0, 100.0 * F.greatest(m - r, F.lit(0.0)) / m).otherwise(0.0).alias("room_max_baseline_saved_pct"),
        "room_all_lamps_actual_wh", "room_all_lamps_recommended_wh", "room_active_lamps", "room_recommended_active_lamps",
        "room_recommended_active_dimmable_lamps")


def past_lamp_features(requests: DataFrame, lamps: DataFrame, motion_window_h: int = 1) -> DataFrame:
    """Past-only features per request and lamp within 24 hours before ``as_of``: lamp
    means over 1, 3 and 24 hours, 3-hour on-rate, room means over 1 and 24 hours and
    the room's motion rate.

    A lamp's latest reading is its current state, so only readings before it are
    history, also for the room; empty windows give 0.  Readings of one lamp and time
    are summed before they meet the requests, however many fixtures there are.
    """
    v = X.clamp(F.coalesce("value", F.lit(0.0)), 0.0, L.LEVEL_MAX)
    moments = asof.with_hour(lamps).where(F.col("lamp_location").isNotNull() & (F.col("lamp_location") != L.NO_LAMP)).groupBy(
        "room_number", asof.HOUR, "timestamp", "lamp_location").agg(
        F.count("*").alias("n"), F.sum(v).alias("v"), F.count_if(v > 0).alias("on"), F.sum(F.coalesce("pir_motion", F.lit(0))).alias("pir"))
    hist = asof.request_history(requests, moments, start=F.col("as_of") - F.expr("INTERVAL 24 HOURS"))

    def since(hours: int) -> Column:
        return F.col("timestamp") >= F.col("as_of") - F.make_dt_interval(F.lit(0), F.lit(hours))

    def share(total: Column, rows: Column) -> Column:
        return F.coalesce(F.try_divide(total, rows), F.lit(0.0))

    # Sums over each window with the latest reading, which is taken off again: so hours are summed where they lie.
    windows = {"v": (1, 3, 24), "n": (1, 3, 24), "on": (3,)}
    lamp = hist.groupBy("request_id", "as_of", "lamp_location").agg(
        F.max("timestamp").alias("timestamp"), *[F.max_by(c, "timestamp").alias(f"last_{c}") for c in windows],
        *[F.sum(F.when(since(h), F.col(c))).alias(f"{c}_{h}") for c, hours in windows.items() for h in hours])

    def past(total: str, hours: int) -> Column:
        return F.col(f"{total}_{hours}") - F.when(since(hours), F.col(f"last_{total}")).otherwise(0)

    # A row for each request and lamp, which the room's windows go on from.
    lamp = materialize(lamp.select(
        "request_id", "lamp_location", F.col("timestamp").alias("latest"),
        *[share(past("v", h), past("n", h)).alias(f"lamp_mean_{h}h") for h in (1, 3, 24)], share(past("on", 3), past("n", 3)).alias("lamp_on_rate_3h")))

    def rate(total: str, hours: int) -> Column:
        own = (F.col("timestamp") < F.col("latest")) & since(hours)
        return share(F.sum(F.when(own, F.col(total))), F.sum(F.when(own, F.col("n"))))

    room = hist.groupBy("room_number", asof.HOUR, "request_id", "as_of", "timestamp").agg(*[F.sum(c).alias(c) for c in ("n", "v", "pir")])
    room = room.join(lamp.select("request_id", "latest").distinct(), "request_id").groupBy("request_id", "latest").agg(
        rate("v", 1).alias("room_mean_1h"), rate("v", 24).alias("room_mean_24h"), rate("pir", motion_window_h).alias("room_motion_rate_1h"))
    return lamp.join(room, ["request_id", "latest"]).drop("latest")


# ---- jobs over a data folder ------------------------------------------------------

def recent_slot_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lamp levels and context of each request's last two hours, the input of lighting sequence models."""
    t = Tables(spark, data_dir)
    return recent_slots(t.requests, t.lamps)


def requests_in_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests paired with the lamp, climate and motion rows of their lookback window."""
    t = Tables(spark, data_dir)
    return windows_of_requests(t.requests, {"lamp": t.lamps, "climate": t.climate, "motion": t.motion})


def latest_reading_per_lamp(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return latest_per_lamp(t.requests, t.lamps)


def request_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return day_profile(t.requests, t.lamps)


def request_sequences(spark: SparkSession, data_dir: str, length: int = 24) -> DataFrame:
    t = Tables(spark, data_dir)
    return climate_sequences(t.requests, t.climate, length)


def occupancy_rule_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return occupancy_rule(t.requests, t.motion)


def lighting_persona_rule_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return lighting_persona_rule(t.requests, t.lamps_by_moment(*RULE_INPUTS))


def temperature_persona_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return climate_persona_fallback(t.requests, t.climate)


def setpoint_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return setpoint_advice(t.requests, t.climate)


def lighting_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return lamp_recommendations(t.requests, t.lamps_by_moment("lamp_location", "value"), t.dimmer)


def lamp_past_features(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    rows = t.lamps_with_copies.select("reading_id", "room_number", "timestamp", "lamp_location", "value", "pir_motion")
    return past_lamp_features(t.requests, asof.by_hour(rows))


def chained_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occupancy and personas are predicted first (rules), then passed into the
    lighting and setpoint recommendations; one row per request."""
    t = Tables(spark, data_dir)
    req = t.requests
    occ = occupancy_rule(req.withColumn("lookback_hours", F.lit(1)), t.motion).select(
        "request_id", F.col("prediction").alias("occupancy_prediction"), F.col("confidence").alias("occupancy_confidence"))
    lamps = t.lamps_by_moment(*RULE_INPUTS)
    light_p = lighting_persona_rule(req, lamps).select(
        "request_id", F.col("prediction").alias("lighting_persona_prediction"))
    climate_p = climate_persona_fallback(req, t.climate).select(
        "request_id", F.col("persona").alias("climate_persona_prediction"))
    # Written once: one row for each request, which both recommendations go on from.
    chained = materialize(req.join(occ, "request_id").join(light_p, "request_id").join(climate_p, "request_id"))
    lights = lamp_recommendations(
        chained.withColumn("occupancy", F.col("occupancy_prediction"))
        .withColumn("persona", F.col("lighting_persona_prediction")), lamps, t.dimmer)
    light_summary = lights.groupBy("request_id").agg(
        F.first("room_actual_wh").alias("lighting_actual_wh"),
        F.first("room_recommended_wh").alias("lighting_recommended_wh"),
        F.first("room_saved_pct").alias("lighting_saved_pct"))
    overrides = chained.select("request_id", F.col("occupancy_prediction").alias("room_state"),
                               F.when(F.col("climate_persona_prediction") != X.UNKNOWN,
                                      F.col("climate_persona_prediction")).alias("ac_persona"))
    setpoint = setpoint_advice(req, t.climate, overrides).select(
        "request_id", "recommended_setpoint", "action", "target_mode", "current_wh", "target_wh")
    return (chained.select("request_id", "room_number", "as_of", "occupancy_prediction", "occupancy_confidence",
                           "lighting_persona_prediction", "climate_persona_prediction")
            .join(light_summary, "request_id", "left").join(setpoint, "request_id", "left"))


# ---- reference SQL (DuckDB) -------------------------------------------------------

_WINDOW_SQL = "l.room_number = r.room_number AND l.timestamp >= r.as_of - to_hours(CAST(coalesce(r.lookback_hours, 1) AS BIGINT)) AND l.timestamp <= r.as_of"

LATEST_READING_PER_LAMP_SQL = with_clean("""
SELECT request_id, lamp_location, reading_id, timestamp, value FROM (
  SELECT r.request_id, l.lamp_location, l.reading_id, l.timestamp, l.value
  FROM advice_requests r JOIN clean_lamps l ON l.room_number = r.room_number AND l.timestamp <= r.as_of
  WHERE l.lamp_location IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY r.request_id, l.lamp_location ORDER BY l.timestamp DESC, l.reading_id DESC) = 1) t
""", CLEAN_LAMPS_SQL)

REQUESTS_IN_WINDOW_SQL = with_clean("\nUNION ALL\n".join(
    f"SELECT r.request_id, '{sensor}' AS sensor, l.reading_id, l.timestamp FROM advice_requests r JOIN {table} l ON {_WINDOW_SQL}"
    for sensor, table in (("lamp", "clean_lamps"), ("climate", "clean_climate"), ("motion", "clean_motion"))),
    CLEAN_LAMPS_SQL, CLEAN_CLIMATE_SQL, CLEAN_MOTION_SQL)

RECENT_SLOT_GRID_SQL = with_clean(f"""
SELECT r.request_id, r.last_slot, list(list_concat(coalesce(m.means, list_transform(range(17), lambda x: 0.0::DOUBLE)),
    [sin(2 * pi() * hour(g.slot) / 24), cos(2 * pi() * hour(g.slot) / 24)]) ORDER BY g.slot) AS steps
FROM (SELECT DISTINCT request_id, last_slot FROM h) r
JOIN (SELECT DISTINCT request_id, last_slot - to_minutes(5 * i) AS slot FROM h, range(24) t(i)) g USING (request_id)
LEFT JOIN (SELECT request_id, slot, {SLOT_MEANS_SQL} AS means FROM h GROUP BY ALL) m USING (request_id, slot)
GROUP BY r.request_id, r.last_slot
""", CLEAN_LAMPS_SQL, """
h AS (SELECT r.request_id, time_bucket(INTERVAL 5 MINUTES, r.as_of) AS last_slot, time_bucket(INTERVAL 5 MINUTES, l.timestamp) AS slot, l.*
  FROM advice_requests r JOIN clean_lamps l ON l.room_number = r.room_number AND l.timestamp <= r.as_of
    AND l.timestamp >= r.as_of - to_hours(CAST(coalesce(r.lookback_hours, 24) AS BIGINT)))""")

REQUEST_DAY_PROFILE_SQL = with_clean("""
SELECT r.request_id, s.slot, coalesce(v.level, 0.0) AS level
FROM advice_requests r CROSS JOIN (SELECT CAST(range AS INTEGER) AS slot FROM range(0, 288)) s
LEFT JOIN (
  SELECT r.request_id, CAST((hour(l.timestamp) * 60 + minute(l.timestamp)) // 5 AS INTEGER) AS slot, avg(l.value) AS level
  FROM advice_requests r JOIN clean_lamps l ON l.room_number = r.room_number
    AND l.timestamp >= CAST(CAST(r.as_of AS DATE) AS TIMESTAMP) AND l.timestamp <= r.as_of
  WHERE l.value IS NOT NULL AND l.lamp_location IS DISTINCT FROM 'none' GROUP BY 1, 2) v
  ON v.request_id = r.request_id AND v.slot = s.slot
""", CLEAN_LAMPS_SQL)

REQUEST_SEQUENCES_SQL = with_clean(f"""
SELECT request_id, list_concat(list_transform(range(greatest(24 - n, 0)), lambda i: first_f), last_f) AS features,
  CAST(n AS INTEGER) AS history_rows
FROM (SELECT request_id, count(*) AS n, first(f ORDER BY timestamp, reading_id) AS first_f,
        list(f ORDER BY timestamp, reading_id) FILTER (WHERE rd <= 24) AS last_f
      FROM (SELECT r.request_id, l.timestamp, l.reading_id,
              [coalesce(l.room_temp, 0.0), coalesce(l.setpoint, 0.0), coalesce(l.outside_temp, 0.0)] AS f,
              row_number() OVER (PARTITION BY r.request_id ORDER BY l.timestamp DESC, l.reading_id DESC) AS rd
            FROM advice_requests r JOIN clean_climate l ON {_WINDOW_SQL}) h
      GROUP BY request_id) t
""", CLEAN_CLIMATE_SQL)

_D = "CAST({} AS DOUBLE)"

OCCUPANCY_RULE_PREDICTION_SQL = with_clean(f"""
SELECT request_id,
  CASE WHEN po >= pv AND po >= pc THEN 'Occupied' WHEN pv >= pc THEN 'Vacant' ELSE 'Cleaning' END AS prediction,
  greatest(po, pv, pc) AS confidence, po AS p_occupied, pv AS p_vacant, pc AS p_cleaning,
  CASE WHEN nohist THEN 0.0 ELSE motion_rate END AS motion_rate, CAST(coalesce(motion_count, 0) AS BIGINT) AS motion_count
FROM (SELECT r.request_id, q.request_id IS NULL AS nohist, q.motion_rate, q.motion_count,
        coalesce(q.po0, {_D.format(0.30)}) AS po, coalesce(q.pv0, {_D.format(0.65)}) AS pv,
        coalesce(q.pc0, {_D.format(0.05)}) AS pc
      FROM advice_requests r LEFT JOIN (
        SELECT request_id, motion_rate, motion_count,
          CASE WHEN go + gv + gc > 0 THEN go / (go + gv + gc) ELSE 1.0 / 3 END AS po0,
          CASE WHEN go + gv + gc > 0 THEN gv / (go + gv + gc) ELSE 1.0 / 3 END AS pv0,
          CASE WHEN go + gv + gc > 0 THEN gc / (go + gv + gc) ELSE 1.0 / 3 END AS pc0
        FROM (SELECT request_id, motion_rate, motion_count, greatest(so, 0.0) AS go, greatest(sv, 0.0) AS gv,
                greatest(sc, 0.0) AS gc FROM s) p) q USING (request_id)) z
""", CLEAN_MOTION_SQL, f"""
h AS (SELECT r.request_id, l.* FROM advice_requests r JOIN clean_motion l ON {_WINDOW_SQL})""", """
lt AS (SELECT * FROM h QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY timestamp DESC, reading_id DESC) = 1)""", """
a AS (SELECT request_id, avg(coalesce(pir_motion, 0)) AS motion_rate, CAST(coalesce(sum(pir_motion), 0) AS BIGINT) AS motion_count
      FROM h GROUP BY request_id)""", f"""
s AS (
  SELECT a.request_id, a.motion_rate, a.motion_count,
    {_D.format(0.20)} + CASE WHEN lt.room_state = 'Occupied' THEN {_D.format(0.42)} ELSE 0.0 END
      + CASE WHEN lt.guest_id IS NOT NULL OR coalesce(lt.adults, 0) + coalesce(lt.children, 0) > 0 THEN {_D.format(0.28)} ELSE 0.0 END
      + CASE WHEN motion_rate > 0.12 THEN {_D.format(0.24)} WHEN motion_rate > 0.02 THEN {_D.format(0.12)} ELSE 0.0 END AS so,
    {_D.format(0.20)} + CASE WHEN lt.room_state = 'Vacant' THEN {_D.format(0.42)} ELSE 0.0 END
      - CASE WHEN lt.guest_id IS NOT NULL OR coalesce(lt.adults, 0) + coalesce(lt.children, 0) > 0 THEN {_D.format(0.08)} ELSE 0.0 END
      + CASE WHEN motion_rate > 0.12 THEN 0.0 WHEN motion_rate > 0.02 THEN 0.0 ELSE {_D.format(0.22)} END
      + CASE WHEN lt.room_state = 'Vacant' AND motion_count = 0 THEN {_D.format(0.30)} ELSE 0.0 END AS sv,
    {_D.format(0.03)} + CASE WHEN lt.room_state = 'Cleaning' THEN {_D.format(0.42)} ELSE 0.0 END
      + CASE WHEN lt.room_state = 'Cleaning' OR (motion_count >= 3 AND lt.guest_id IS NULL) THEN {_D.format(0.22)} ELSE 0.0 END AS sc
  FROM a JOIN lt USING (request_id))""")

TEMPERATURE_PERSONA_FALLBACK_SQL = with_clean(f"""
SELECT r.request_id,
  CASE WHEN lt.request_id IS NULL OR trim(lt.ac_persona) IS NULL
         OR lower(trim(lt.ac_persona)) IN ('', 'none', 'nan', 'null', 'unknown') THEN 'Unknown'
       ELSE trim(lt.ac_persona) END AS persona,
  lt.timestamp AS latest_ts, coalesce(c.n, 0) AS history_rows
FROM advice_requests r
LEFT JOIN (SELECT * FROM h QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY timestamp DESC, reading_id DESC) = 1) lt
  USING (request_id)
LEFT JOIN (SELECT request_id, count(*) AS n FROM h GROUP BY request_id) c USING (request_id)
""", CLEAN_CLIMATE_SQL, f"""
h AS (SELECT r.request_id, l.* FROM advice_requests r JOIN clean_climate l ON {_WINDOW_SQL})""")

SETPOINT_RECOMMENDATION_SQL = with_clean(f"""
SELECT request_id, reading_id, cur AS current_setpoint, rec AS recommended_setpoint, rec - cur AS delta,
  CASE WHEN abs(rec - cur) < 0.25 THEN 'keep' WHEN rec - cur > 0 THEN 'raise' ELSE 'lower' END AS action,
  target_mode, current_power_w, target_power_w, current_power_w * (5.0 / 60.0) AS current_wh,
  target_power_w * (5.0 / 60.0) AS target_wh
FROM (SELECT lt.request_id, lt.reading_id, coalesce(lt.setpoint, 0.0) AS cur,
        round_even(least(greatest(t.recommended_setpoint, 16.0), 28.0) * 2, 0) / 2 AS rec,
        t.target_mode, t.current_power_w, t.target_power_w
      FROM (SELECT r.request_id, l.reading_id, l.setpoint, l.timestamp
            FROM advice_requests r JOIN clean_climate l ON {_WINDOW_SQL}
            QUALIFY row_number() OVER (PARTITION BY r.request_id ORDER BY l.timestamp DESC, l.reading_id DESC) = 1) lt
      JOIN setpoint_targets t USING (reading_id)) x
""", CLEAN_CLIMATE_SQL, _SETPOINT_TARGETS_SQL)
