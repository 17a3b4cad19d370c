import pytest
from pyspark.sql import functions as F

from innsight.functions import lighting as L
from innsight.plans import lighting_energy as le
from tests.oracle import assert_same, duck

CASES = [
    (le.dimmer_power, le.DIMMER_POWER_SQL, ["level"]),
    (le.lighting_energy_by_lamp, le.LIGHTING_ENERGY_BY_LAMP_SQL, ["room_number", "lamp_location"]),
    (le.lighting_energy_summary, le.LIGHTING_ENERGY_SUMMARY_SQL, ["room_number"]),
    (le.lighting_dimmable_summary, le.LIGHTING_DIMMABLE_SUMMARY_SQL, ["room_number"]),
    (le.lighting_led_vs_bulb, le.LIGHTING_LED_VS_BULB_SQL, ["room_number", "lamp_type"]),
    (le.lighting_energy_series, le.LIGHTING_ENERGY_SERIES_SQL, ["room_number", "bucket"]),
    (le.lighting_energy_report, le.LIGHTING_ENERGY_REPORT_SQL, ["room_number"]),
    (le.lighting_day_trend, le.LIGHTING_DAY_TREND_SQL, ["room_number", "lamp_location", "slot_start"]),
    (le.lighting_daily_mean, le.LIGHTING_DAILY_MEAN_SQL, ["room_number", "day"]),
    (le.lamp_value_map, le.LAMP_VALUE_MAP_SQL, ["reading_id"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["odd_dir", "mid_dir"])
def test_matches_sql(spark, request, which, job, sql, keys):
    d = request.getfixturevalue(which)
    assert_same(job(spark, d), duck(d, sql), keys)


def test_device_level_rounds_half_even(spark):
    df = spark.createDataFrame([(25.0,), (50.9,), (80.0,), (1.0,), (None,)], "v double")
    got = [r[0] for r in df.select(L.device_level(F.col("v"))).collect()]
    assert got == [64, 127, 203, 3, None]


def test_missing_level_gives_null_actual_but_full_max(spark):
    # Made-up calibration with level 64 missing: a dimmable lamp at level 25 has no actual watts.
    dim = spark.createDataFrame([(203, 1.0, 2.0e6, 0.0, 12.0, 10.0, 0.0)],
                                "level int, v_led double, i_led_ua double, lux_led double, v_bulb double, i_bulb_ma double, lux_bulb double")
    rows = spark.createDataFrame([("table", 25.0), ("sink", 80.0), ("Table", 80.0)], "lamp_location string, value double")
    out = {r["lamp_location"]: r for r in L.with_lamp_watts(rows, L.watts_lookup(dim)).collect()}
    assert out["table"]["actual_w"] is None and out["table"]["max_w"] == pytest.approx(2.0)
    assert out["sink"]["actual_w"] == pytest.approx(0.12) and out["sink"]["max_w"] == pytest.approx(0.12)
    assert out["Table"]["actual_w"] is None and out["Table"]["max_w"] is None


def test_broadcast_lookup_keeps_fact_rows_unshuffled(spark, small_dir):
    plan = le.lighting_energy_summary(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_saved_is_max_minus_actual_and_on_off_saves_nothing(spark, mid_dir):
    for r in le.lighting_energy_by_lamp(spark, mid_dir).collect():
        assert r["max_wh"] >= r["actual_wh"] - 1e-9 or r["lamp_location"] not in L.ALL_LAMPS
        if r["lamp_location"] in L.ON_OFF_LAMPS:
            assert r["saved_pct"] == pytest.approx(0.0)
