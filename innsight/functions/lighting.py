"""Lamp vocabulary, dimmer calibration and the lighting energy policy.

A lamp row is a five-minute sample of one fixture; its energy in Wh is the
fixture's power at its dimmer level times 5/60.  Dimmable fixtures are LEDs
whose power is read from the calibration table at the device level; on/off
fixtures are bulbs drawn at full level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_HOURS = 5.0 / 60.0

# Dimmable LED fixtures and on/off bulb fixtures, by stored lamp name.
DIMMABLE_LAMPS = ("hidden_top", "dinner_table", "table", "bed_left", "bed_right")
ON_OFF_LAMPS = ("closet", "corridor_left", "corridor_right", "shower", "cabinet", "sink")
ALL_LAMPS = DIMMABLE_LAMPS + ON_OFF_LAMPS
NO_LAMP = "none"

# Levels are recorded on 0..100 and driven on the device scale 0..254; full
# brightness is recorded level 80, device level 203.
DEVICE_LEVEL_MAX = 254
FULL_DEVICE_LEVEL = 203
LEVEL_MAX = 80.0

LED_KIND = "led"
BULB_KIND = "bulb"

LAMP_TYPE_DIMMABLE = "Dimmable LED"
LAMP_TYPE_OTHER = "Non-dimmable bulb"

# Lighting persona policy: (dimming factor, level cap, minimum level when on);
# any other persona reads as Unknown and gets the default policy.
PERSONA_POLICY = {
    "StaticBright": (0.90, 75.0, 35.0),
    "Balanced": (0.78, 60.0, 25.0),
    "Routine": (0.75, 55.0, 25.0),
    "NightFocused": (0.68, 45.0, 15.0),
    "StaticDim": (0.62, 35.0, 10.0),
    "Housekeeping": (1.00, 80.0, 80.0),
}
DEFAULT_POLICY = (0.75, 55.0, 20.0)
UNKNOWN_PERSONA = "Unknown"
OCCUPANCY_STATES = ("Occupied", "Vacant", "Cleaning")

# Reasons given with a rule-based lamp recommendation.
REASON_VACANT = "Nobody is in the room, so the lamp can be off."
REASON_CLEANING_ON_OFF = "The room is being cleaned: a switched lamp that is on stays on."
REASON_CLEANING_DIMMABLE = "The room is being cleaned: a dimmed lamp gets full working light."
REASON_ALREADY_OFF = "The last reading shows this lamp off; it is left so."
REASON_ON_OFF = "This lamp can only be switched, so it keeps its state."
REASON_POLICY = "Level for %s guests: at most %d, current level times %.2f, usual level lately %.1f."


def is_dimmable(lamp: Column) -> Column:
    return lamp.isin(*DIMMABLE_LAMPS)


def is_on_off(lamp: Column) -> Column:
    return lamp.isin(*ON_OFF_LAMPS)


def is_lit(lamp: Column, value: Column) -> Column:
    """A lamp row draws power: a real fixture with a positive level."""
    return (lamp != NO_LAMP) & value.isNotNull() & (value > 0)


def device_level(value: Column) -> Column:
    """Recorded level truncated to an integer, mapped 0..100 to 0..254, ties to even."""
    level = F.when(value.isNotNull(), F.floor(F.abs(value)) * F.signum(value))
    return F.rint(level * DEVICE_LEVEL_MAX / 100.0).cast("int")


def dimmer_power(dimmer_levels: DataFrame) -> DataFrame:
    """Electrical power per calibrated device level: LED watts = V * uA / 1e6 and
    bulb watts = V * mA / 1e3, NULL when an input is NULL.  Levels absent from
    the table produce no row; nothing is interpolated."""
    return (dimmer_levels.where(F.col("level").isNotNull())
            .select("level",
                    (F.col("v_led") * F.col("i_led_ua") / 1_000_000.0).alias("p_led_w"),
                    (F.col("v_bulb") * F.col("i_bulb_ma") / 1_000.0).alias("p_bulb_w")))


def watts_lookup(dimmer_levels: DataFrame) -> DataFrame:
    """Long-form power table (kind, level, watts) for kinds 'led' and 'bulb'.

    Its size is bounded by construction: levels are restricted to the device
    range 0..254 and made unique, so it holds at most 2 * 255 rows and is safe
    to broadcast whatever the size of the fact table.
    """
    p = (dimmer_power(dimmer_levels)
         .where(F.col("level").between(0, DEVICE_LEVEL_MAX))
         .groupBy("level").agg(F.first("p_led_w").alias("p_led_w"), F.first("p_bulb_w").alias("p_bulb_w")))
    return p.select(F.col("level"), F.inline(F.array(
        F.struct(F.lit(LED_KIND).alias("kind"), F.col("p_led_w").alias("watts")),
        F.struct(F.lit(BULB_KIND).alias("kind"), F.col("p_bulb_w").alias("watts")))))


def with_lamp_watts(rows: DataFrame, lookup: DataFrame, lamp: str = "lamp_location",
                    value: str = "value", actual: str = "actual_w", full: str = "max_w") -> DataFrame:
    """Add the row's power at its level (``actual``) and at full brightness (``full``).

    Dimmable lamps use LED watts at their device level (NULL when the level is
    not calibrated) and LED watts at full level; on/off lamps use bulb watts at
    full level for both; any other lamp text gets NULL.  Two broadcast
    equi-joins against the bounded lookup, no shuffle of the fact rows.
    """
    lamp_c, value_c = F.col(lamp), F.col(value)
    kind = F.when(is_dimmable(lamp_c), LED_KIND).when(is_on_off(lamp_c), BULB_KIND)
    level = F.when(is_dimmable(lamp_c), device_level(value_c)).otherwise(F.lit(FULL_DEVICE_LEVEL))
    at_level = F.broadcast(lookup.select(F.col("kind").alias("_wk"), F.col("level").alias("_wl"),
                                         F.col("watts").alias(actual)))
    at_full = F.broadcast(lookup.where(F.col("level") == FULL_DEVICE_LEVEL)
                          .select(F.col("kind").alias("_wk"), F.col("watts").alias(full)))
    return (rows.withColumn("_wk", kind).withColumn("_wl", level)
            .join(at_level, ["_wk", "_wl"], "left")
            .join(at_full, ["_wk"], "left")
            .drop("_wk", "_wl"))


def lamp_type(lamp: Column) -> Column:
    return F.when(is_dimmable(lamp), LAMP_TYPE_DIMMABLE).otherwise(LAMP_TYPE_OTHER)


def policy_columns(persona: Column) -> tuple[Column, Column, Column]:
    """(factor, cap, min_on) of a lighting persona, the default policy otherwise."""
    def pick(i: int) -> Column:
        expr = None
        for name, params in PERSONA_POLICY.items():
            expr = (F.when(persona == name, params[i]) if expr is None
                    else expr.when(persona == name, params[i]))
        return expr.otherwise(DEFAULT_POLICY[i])
    return pick(0), pick(1), pick(2)


def normalise_persona(persona: Column) -> Column:
    p = F.trim(persona)
    return F.when(p.isin(*PERSONA_POLICY), p).otherwise(F.lit(UNKNOWN_PERSONA))


def normalise_occupancy(occupancy: Column) -> Column:
    o = F.trim(occupancy)
    return F.when(o.isin(*OCCUPANCY_STATES), o).otherwise(F.lit("Occupied"))


def positive_median(values: list[Column]) -> Column:
    """Median of the values that are non-NULL and positive; NULL when none."""
    arr = F.array_sort(F.filter(F.array(*values), lambda v: v.isNotNull() & (v > 0)))
    n = F.size(arr)
    mid = F.element_at(arr, ((n + 1) / 2).cast("int"))
    pair = (F.element_at(arr, (n / 2).cast("int")) + F.element_at(arr, (n / 2 + 1).cast("int"))) / 2.0
    return F.when(n == 0, F.lit(None)).when(n % 2 == 1, mid).otherwise(pair)


def rule_level(lamp: Column, current: Column, means: list[Column], occupancy: Column,
               persona: Column) -> tuple[Column, Column]:
    """Rule-based recommended level and its reason for one lamp.

    Vacant -> off; cleaning or housekeeping -> full when on; off stays off;
    on/off lamps stay on; dimmable lamps follow the persona policy on the
    median of the positive recent means, never above the current level.
    """
    factor, cap, min_on = policy_columns(persona)
    recent = F.coalesce(positive_median(means), current)
    dimmed = F.least(F.greatest(F.least(current, recent, cap) * factor, min_on), current)
    level = (F.when(occupancy == "Vacant", 0.0)
             .when((occupancy == "Cleaning") | (persona == "Housekeeping"),
                   F.when(current > 0, LEVEL_MAX).otherwise(0.0))
             .when(current <= 0, 0.0)
             .when(is_on_off(lamp), LEVEL_MAX)
             .otherwise(F.rint(dimmed)))
    reason = (F.when(occupancy == "Vacant", REASON_VACANT)
              .when((occupancy == "Cleaning") | (persona == "Housekeeping"),
                    F.when(is_on_off(lamp), REASON_CLEANING_ON_OFF).otherwise(REASON_CLEANING_DIMMABLE))
              .when(current <= 0, REASON_ALREADY_OFF)
              .when(is_on_off(lamp), REASON_ON_OFF)
              .otherwise(F.format_string(REASON_POLICY, persona, cap.cast("int"), factor, recent)))
    return level, reason


def with_level_energy(rows: DataFrame, lookup: DataFrame, lamp: str, level: str, out: str) -> DataFrame:
    """Energy in Wh of one five-minute sample of ``lamp`` at ``level``: the level is
    rounded half to even, mapped to the device scale and looked up (bulbs at full
    level); 0 for levels <= 0, the 'none' lamp or an uncalibrated level."""
    lamp_c, level_c = F.col(lamp), F.col(level)
    kind = F.when(is_dimmable(lamp_c), LED_KIND).when(is_on_off(lamp_c), BULB_KIND)
    device = F.when(is_dimmable(lamp_c), F.rint(F.rint(level_c) * DEVICE_LEVEL_MAX / 100.0).cast("int")) \
        .otherwise(F.lit(FULL_DEVICE_LEVEL))
    w = F.broadcast(lookup.select(F.col("kind").alias(f"_{out}_k"), F.col("level").alias(f"_{out}_l"),
                                  F.col("watts").alias(f"_{out}_w")))
    joined = (rows.withColumn(f"_{out}_k", kind).withColumn(f"_{out}_l", device)
              .join(w, [f"_{out}_k", f"_{out}_l"], "left"))
    energy = F.when((level_c > 0) & (lamp_c != NO_LAMP), F.coalesce(F.col(f"_{out}_w"), F.lit(0.0)) * SAMPLE_HOURS) \
        .otherwise(0.0)
    return joined.withColumn(out, energy).drop(f"_{out}_k", f"_{out}_l", f"_{out}_w")


def hardware_constraint(lamp: Column, current: Column, model_level: Column) -> Column:
    """A model's level as served: a lamp that is off stays off; an on/off lamp
    snaps to full or off."""
    return (F.when(current <= 0, 0.0)
            .when(is_on_off(lamp), F.when(model_level > 0, LEVEL_MAX).otherwise(0.0))
            .otherwise(model_level))
