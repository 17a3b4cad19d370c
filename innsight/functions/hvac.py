"""Column expressions of the HVAC power model, mode inference and setpoint policy.

One climate row is a five-minute sample, so energy in Wh is power * 5/60.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SAMPLE_HOURS = 5.0 / 60.0

# Rated electrical power in watts of the two active HVAC modes.
RATED_POWER_W = {"heating": 2000.0, "cooling": 1500.0}

# Power model per active mode: base watts, watts per degree of room gap, watts
# per degree of weather gap, cap in watts.
MODE_POWER_MODEL = {
    "heating": (420.0, 260.0, 32.0, 2000.0),
    "cooling": (380.0, 230.0, 30.0, 1500.0),
}

# Occupancy factor on the lower-cased, trimmed room state.
OCCUPANCY_FACTOR_VACANT = 0.55
OCCUPANCY_FACTOR_CLEANING = 0.75
OCCUPANCY_FACTOR_OCCUPIED = (1.10, 0.95)   # with motion, without motion
OCCUPANCY_FACTOR_OTHER = (1.0, 0.85)       # with motion, without motion

REFERENCE_ROOM_SIZE_M2 = 35.0
SIZE_FACTOR_RANGE = (0.70, 1.45)

# Dead-bands (degrees C) and outside temperatures that infer a mode.
MODE_DEADBAND_C = 0.4
HEATING_OUTSIDE_C = 12.0
COOLING_OUTSIDE_C = 27.0

# Setpoint bounds for energy-saving targets and for served recommendations.
TARGET_SETPOINT_RANGE = (14.0, 28.0)
SERVED_SETPOINT_RANGE = (16.0, 28.0)

# Setpoint relaxation in degrees by room state and climate persona (persona
# rules are applied after the vacancy rule and win over it).
DEFAULT_DELTA_C = 1.0
VACANT_DELTA_C = 2.0
ENERGY_SAVER_DELTA_C = 1.5
COMFORT_PERSONAS = ("alwaysoncomfort", "preconditioning", "housekeeping")
COMFORT_DELTA_C = 0.5


def clamp(c: Column, lo: float, hi: float) -> Column:
    """Clip to [lo, hi]; NULL stays NULL (Spark's least/greatest skip NULLs)."""
    return F.when(c.isNull(), F.lit(None)).otherwise(F.least(F.greatest(c, F.lit(lo)), F.lit(hi)))


def half_step(c: Column) -> Column:
    """Round to the nearest 0.5, ties to even."""
    return F.rint(c * 2.0) / 2.0


def mode_label(hvac_mode: Column) -> Column:
    """Lower-cased recorded mode, NULL read as 'off'."""
    return F.coalesce(F.lower(hvac_mode), F.lit("off"))


def occupancy_factor(room_state: Column, pir_motion: Column) -> Column:
    state = F.lower(F.trim(room_state))
    motion = pir_motion.isNotNull() & (pir_motion != 0)
    return (F.when(state == "vacant", OCCUPANCY_FACTOR_VACANT)
            .when(state == "cleaning", OCCUPANCY_FACTOR_CLEANING)
            .when(state == "occupied", F.when(motion, OCCUPANCY_FACTOR_OCCUPIED[0])
                  .otherwise(OCCUPANCY_FACTOR_OCCUPIED[1]))
            .otherwise(F.when(motion, OCCUPANCY_FACTOR_OTHER[0]).otherwise(OCCUPANCY_FACTOR_OTHER[1])))


def size_factor(size_m2: Column) -> Column:
    size = F.coalesce(size_m2, F.lit(REFERENCE_ROOM_SIZE_M2))
    return F.least(F.greatest(size / REFERENCE_ROOM_SIZE_M2, F.lit(SIZE_FACTOR_RANGE[0])),
                   F.lit(SIZE_FACTOR_RANGE[1]))


def hvac_power_w(mode: Column, room_temp: Column, setpoint: Column, outside_temp: Column,
                 size_m2: Column, room_state: Column, pir_motion: Column) -> Column:
    """Estimated electrical power of one sample in watts.

    0 unless the trimmed mode is heating or cooling and all three temperatures
    are known; otherwise the mode's linear model of room and weather gaps,
    scaled by room size and occupancy and clipped to [0, cap].
    """
    m = F.trim(mode)
    known = room_temp.isNotNull() & setpoint.isNotNull() & outside_temp.isNotNull()
    scale = size_factor(size_m2) * occupancy_factor(room_state, pir_motion)

    def model(name: str, room_gap: Column, weather_gap: Column) -> Column:
        base, per_room, per_weather, cap = MODE_POWER_MODEL[name]
        raw = (F.lit(base) + F.lit(per_room) * F.greatest(room_gap, F.lit(0.0))
               + F.lit(per_weather) * F.greatest(weather_gap, F.lit(0.0))) * scale
        return F.least(F.greatest(raw, F.lit(0.0)), F.lit(cap))

    heat = model("heating", setpoint - room_temp, setpoint - outside_temp)
    cool = model("cooling", room_temp - setpoint, outside_temp - setpoint)
    return (F.when(known & (m == "heating"), heat)
            .when(known & (m == "cooling"), cool)
            .otherwise(F.lit(0.0)))


def rated_power_w(mode: Column) -> Column:
    return (F.when(mode == "heating", RATED_POWER_W["heating"])
            .when(mode == "cooling", RATED_POWER_W["cooling"]).otherwise(0.0))


def inferred_mode(mode_lower: Column, room_temp: Column, setpoint: Column, outside_temp: Column,
                  idle_label: str = "off") -> Column:
    """Recorded heating/cooling kept; otherwise heating when the room is below the
    dead-band or it is cold outside, cooling when above or hot outside."""
    return (F.when(mode_lower.isin("heating", "cooling"), mode_lower)
            .when((room_temp < setpoint - MODE_DEADBAND_C) | (outside_temp <= HEATING_OUTSIDE_C), "heating")
            .when((room_temp > setpoint + MODE_DEADBAND_C) | (outside_temp >= COOLING_OUTSIDE_C), "cooling")
            .otherwise(idle_label))


def saving_delta_c(room_state: Column, ac_persona: Column) -> Column:
    persona = F.regexp_replace(F.lower(ac_persona), "_", "")
    return (F.when(persona.isin(*COMFORT_PERSONAS), COMFORT_DELTA_C)
            .when(persona == "energysaver", ENERGY_SAVER_DELTA_C)
            .when(F.lower(room_state) == "vacant", VACANT_DELTA_C)
            .otherwise(DEFAULT_DELTA_C))


def setpoint_action(delta: Column) -> Column:
    return F.when(F.abs(delta) < 0.25, "keep").when(delta > 0, "raise").otherwise("lower")


def serving_mode(hvac_mode: Column, room_temp: Column, setpoint: Column, outside_temp: Column) -> Column:
    """Mode reported with a served setpoint: recorded heating/cooling (trimmed, any
    case) kept; else cooling when the room is above the dead-band or it is hot
    outside, then heating when below or cold; otherwise 'idle'."""
    m = F.lower(F.trim(F.coalesce(hvac_mode, F.lit(""))))
    return (F.when(m.isin("heating", "cooling"), m)
            .when((room_temp > setpoint + MODE_DEADBAND_C) | (outside_temp >= COOLING_OUTSIDE_C), "cooling")
            .when((room_temp < setpoint - MODE_DEADBAND_C) | (outside_temp <= HEATING_OUTSIDE_C), "heating")
            .otherwise("idle"))


# Dead-band (degrees C) that switches an idle room into heating or cooling at a
# candidate setpoint.
IDLE_DEADBAND_C = 0.6


def candidate_mode(current_mode: Column, room_temp: Column, setpoint: Column) -> Column:
    """Mode the room would run at a candidate setpoint: an active mode continues
    only beyond the 0.4 dead-band; an idle room starts beyond 0.6."""
    room = F.coalesce(room_temp, F.lit(0.0))
    return (F.when(current_mode == "heating", F.when(room < setpoint - MODE_DEADBAND_C, "heating").otherwise("off"))
            .when(current_mode == "cooling", F.when(room > setpoint + MODE_DEADBAND_C, "cooling").otherwise("off"))
            .when(room < setpoint - IDLE_DEADBAND_C, "heating")
            .when(room > setpoint + IDLE_DEADBAND_C, "cooling")
            .otherwise("off"))
