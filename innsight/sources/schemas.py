"""Fixed schemas of the input tables and of their cleaned forms."""

from __future__ import annotations

from pyspark.sql import types as T


def _schema(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


S, I, L, D, TS, DT = (T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(),
                      T.TimestampNTZType(), T.DateType())

RAW_LAMP_READINGS = _schema([
    ("reading_id", L), ("timestamp", TS), ("room_number", I), ("floor", I), ("address", S),
    ("lamp_location", S), ("value", D), ("room_state", S), ("reservation_active", S),
    ("pir_motion", I), ("pir_persona", S), ("lighting_persona", S), ("n_occupants", I),
    ("active_actors", I), ("hurry_morning", S), ("lazy_day", S), ("forgetful", S),
])

RAW_CLIMATE_READINGS = _schema([
    ("reading_id", L), ("timestamp", TS), ("room_number", I), ("floor", I), ("facade", S),
    ("room_type", S), ("size_m2", D), ("outside_temp", D), ("room_temp", D), ("setpoint", D),
    ("ideal_temp", D), ("hvac_mode", S), ("ac_persona", S), ("occupant_state", S),
    ("pir_persona", S), ("room_state", S), ("pir_motion", I), ("guest_id", S),
])

RAW_MOTION_READINGS = _schema([
    ("reading_id", L), ("timestamp", TS), ("room_number", I), ("pir_motion", I),
    ("room_state", S), ("persona", S), ("adults", I), ("children", I), ("guest_id", L),
])

RAW_BOOKINGS = _schema([
    ("reservation_id", L), ("guest_id", L), ("first_name", S), ("last_name", S), ("gender", S),
    ("email", S), ("phone", S), ("nationality", S), ("birthdate", S), ("address", S),
    ("city", S), ("postal_code", S), ("country", S), ("check_in_date", S),
    ("check_out_date", S), ("room_number", I), ("floor_number", I), ("room_type", S),
    ("adults", I), ("children", I), ("total_nights", I), ("total_amount", D),
    ("payment_status", S), ("booking_date", S), ("check_in_time", S), ("check_out_time", S),
    ("stay_duration", I),
])

DAILY_WEATHER = _schema([("obs_date", DT), ("max_temp", D), ("min_temp", D)])

DIMMER_LEVELS = _schema([
    ("level", I), ("lux_led", D), ("v_led", D), ("i_led_ua", D), ("lux_bulb", D),
    ("v_bulb", D), ("i_bulb_ma", D),
])

MODEL_CHOICES = _schema([("request_id", L), ("occupancy_model", S), ("lighting_persona_model", S), ("lamp_level_model", S),
                         ("setpoint_model", S)])

ADVICE_REQUESTS = _schema([
    ("request_id", L), ("room_number", I), ("as_of", TS), ("lookback_hours", I),
    ("occupancy", S), ("persona", S),
])

MODEL_REPORTS = _schema([
    ("report_id", L), ("model_name", S), ("task", S), ("written_at", TS), ("body", S),
])

RAW_SCHEMAS: dict[str, T.StructType] = {
    "lamp_readings": RAW_LAMP_READINGS,
    "climate_readings": RAW_CLIMATE_READINGS,
    "motion_readings": RAW_MOTION_READINGS,
    "bookings": RAW_BOOKINGS,
    "daily_weather": DAILY_WEATHER,
    "dimmer_levels": DIMMER_LEVELS,
    "advice_requests": ADVICE_REQUESTS,
    "model_choices": MODEL_CHOICES,
    "model_reports": MODEL_REPORTS,
}

# Cleaned forms: text flags become numbers, guest ids integers, text dates dates.
CLEAN_LAMP_READINGS = _schema(
    [(f.name, f.dataType) for f in RAW_LAMP_READINGS.fields if f.name not in
     ("hurry_morning", "lazy_day", "forgetful")]
    + [("hurry_morning", D), ("lazy_day", D), ("forgetful", D)])

CLEAN_CLIMATE_READINGS = _schema(
    [(f.name, f.dataType) for f in RAW_CLIMATE_READINGS.fields if f.name != "guest_id"]
    + [("guest_id", L)])

CLEAN_MOTION_READINGS = RAW_MOTION_READINGS

BOOKING_DATE_COLUMNS = ("birthdate", "check_in_date", "check_out_date", "booking_date")

CLEAN_BOOKINGS = _schema([
    (f.name, DT if f.name in BOOKING_DATE_COLUMNS else f.dataType) for f in RAW_BOOKINGS.fields
])
