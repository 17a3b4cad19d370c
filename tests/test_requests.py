import pytest

from innsight.plans import requests as rq
from tests.oracle import assert_same, duck, moved_by_reading

CASES = [
    (rq.latest_reading_per_lamp, rq.LATEST_READING_PER_LAMP_SQL, ["request_id", "lamp_location"]),
    (rq.request_day_profile, rq.REQUEST_DAY_PROFILE_SQL, ["request_id", "slot"]),
    (rq.request_sequences, rq.REQUEST_SEQUENCES_SQL, ["request_id"]),
    (rq.occupancy_rule_prediction, rq.OCCUPANCY_RULE_PREDICTION_SQL, ["request_id"]),
    (rq.temperature_persona_fallback, rq.TEMPERATURE_PERSONA_FALLBACK_SQL, ["request_id"]),
    (rq.setpoint_recommendation, rq.SETPOINT_RECOMMENDATION_SQL, ["request_id"]),
    (rq.requests_in_window, rq.REQUESTS_IN_WINDOW_SQL, ["request_id", "sensor", "reading_id"]),
    (rq.recent_slot_grid, rq.RECENT_SLOT_GRID_SQL, ["request_id"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["odd_dir", "mid_dir"])
def test_matches_sql(spark, request, which, job, sql, keys):
    d = request.getfixturevalue(which)
    assert_same(job(spark, d), duck(d, sql), keys)


def test_persona_probabilities_are_a_distribution(spark, mid_dir):
    rows = rq.lighting_persona_rule_prediction(spark, mid_dir).collect()
    assert rows
    for r in rows:
        p = r["probabilities"]
        assert set(p) == set(rq.LIGHTING_PERSONA_CLASSES)
        assert abs(sum(p.values()) - 1.0) < 1e-9 and all(0 <= v <= 1 for v in p.values())
        assert p[r["prediction"]] == max(p.values()) and r["confidence"] == p[r["prediction"]]


def test_lighting_recommendation_rules(spark, mid_dir):
    rows = rq.lighting_recommendation(spark, mid_dir).collect()
    assert rows
    from innsight.functions import lighting as L
    by_req = {}
    for r in rows:
        by_req.setdefault(r["request_id"], []).append(r)
        assert 0 <= r["recommended_level"] <= max(r["current_level"], 80)
        if r["current_level"] <= 0:
            assert r["recommended_level"] == 0
        if r["lamp"] in L.ON_OFF_LAMPS:
            assert r["saved_wh"] == 0 and r["recommended_level"] in (0.0, 80.0)
        if r["occupancy"] == "Vacant":
            assert r["recommended_level"] == 0
    for lamps in by_req.values():
        assert sorted(x["lamp"] for x in lamps) == sorted(L.ALL_LAMPS)
        s = lamps[0]
        dim = [x for x in lamps if x["lamp"] in L.DIMMABLE_LAMPS]
        assert s["room_actual_wh"] == pytest.approx(sum(x["actual_wh"] for x in dim))
        assert s["room_saved_wh"] == pytest.approx(s["room_actual_wh"] - s["room_recommended_wh"])


def test_chained_and_past_features_cover_requests(spark, mid_dir):
    n = duck(mid_dir, "SELECT count(*) AS n FROM advice_requests")["n"][0]
    chained = rq.chained_recommendation(spark, mid_dir)
    rows = chained.collect()
    assert len(rows) == n
    empty = [r for r in rows if r["occupancy_prediction"] == "Vacant" and r["lighting_actual_wh"] is not None]
    assert empty and all(r["lighting_recommended_wh"] == 0 for r in empty)
    feats = rq.lamp_past_features(spark, mid_dir).collect()
    for r in feats:
        assert 0 <= r["lamp_on_rate_3h"] <= 1 and 0 <= r["room_mean_24h"] <= 80


def test_past_features_leave_out_the_current_reading(spark):
    rows = [("09:00", "table", 10.0, 1), ("09:30", "table", 30.0, 0), ("09:30", "table", 50.0, 0), ("09:50", "table", 80.0, 1),
            ("09:50", "sink", 80.0, 1), ("10:10", "table", 0.0, 1)]
    lamps = spark.createDataFrame(rows, "t string, lamp_location string, value double, pir_motion int").selectExpr(
        "1 AS room_number", "CAST('2024-06-18 ' || t || ':00' AS timestamp_ntz) AS timestamp", "lamp_location", "value", "pir_motion")
    asked = spark.sql("SELECT 7L AS request_id, 1 AS room_number, TIMESTAMP_NTZ '2024-06-18 10:05:00' AS as_of, 1 AS lookback_hours")
    found = {r.lamp_location: r for r in rq.past_lamp_features(asked, lamps).collect()}
    table, sink = found["table"], found["sink"]
    assert (table.lamp_mean_1h, table.lamp_mean_3h, table.lamp_on_rate_3h) == (40.0, 30.0, 1.0)
    assert (table.room_mean_1h, table.room_mean_24h, table.room_motion_rate_1h) == (40.0, 30.0, 0.0)
    assert (sink.lamp_mean_24h, sink.lamp_on_rate_3h, sink.room_mean_24h) == (0.0, 0.0, 30.0)


def test_past_features_move_readings_by_room_and_hour_only(spark, small_dir):
    assert moved_by_reading(rq.lamp_past_features(spark, small_dir)) == 0


def test_recommendations_move_lamp_readings_by_room_and_time_only(spark, small_dir):
    assert moved_by_reading(rq.lighting_recommendation(spark, small_dir)) == 0
    assert moved_by_reading(rq.lighting_persona_rule_prediction(spark, small_dir)) == 0
    assert moved_by_reading(rq.chained_recommendation(spark, small_dir)) == 1  # climate readings
