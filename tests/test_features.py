import pytest
from innsight.plans import features as fe
from innsight.sources.tables import Tables
from tests.oracle import assert_same, duck, moved_by_reading, shuffles

CASES = [
    (fe.lamp_trailing_means, fe.LAMP_TRAILING_MEANS_SQL, ["reading_id"]),
    (fe.lamp_history_features, fe.LAMP_HISTORY_FEATURES_SQL, ["reading_id"]),
    (fe.lighting_target_levels, fe.LIGHTING_TARGET_LEVELS_SQL, ["reading_id"]),
    (fe.lamp_feature_rows, fe.LAMP_FEATURE_ROWS_SQL, ["reading_id"]),
    (fe.slot_profiles_job, fe.SLOT_PROFILES_SQL, ["room_number", "slot"]),
    (fe.lighting_persona_windows, fe.LIGHTING_PERSONA_WINDOWS_SQL, ["room_number", "window_end"]),
    (fe.occupancy_feature_rows, fe.OCCUPANCY_FEATURE_ROWS_SQL, ["reading_id"]),
    (fe.climate_feature_rows, fe.CLIMATE_FEATURE_ROWS_SQL, ["reading_id"]),
    (fe.setpoint_targets_job, fe.SETPOINT_TARGETS_SQL, ["reading_id"]),
    (fe.fixed_length_sequences, fe.FIXED_LENGTH_SEQUENCES_SQL, ["end_reading_id"]),
    (fe.lighting_persona_sequences, fe.LIGHTING_PERSONA_SEQUENCES_SQL, ["room_number", "end_slot"]),
    (fe.occupancy_horizon_sequences, fe.OCCUPANCY_HORIZON_SEQUENCES_SQL, ["end_reading_id", "end_reservation_id"]),
    (fe.lighting_slot_sequences, fe.LIGHTING_SLOT_SEQUENCES_SQL, ["room_number", "day"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["odd_dir", "mid_dir"])
def test_matches_sql(spark, request, which, job, sql, keys):
    d = request.getfixturevalue(which)
    assert_same(job(spark, d), duck(d, sql), keys)


def test_rowwise_setpoint_targets_laws(spark, odd_dir):
    rows = fe.setpoint_targets_rowwise(Tables(spark, odd_dir).climate).collect()
    assert rows
    for r in rows:
        assert 14 <= r["recommended_setpoint"] <= 28 and (r["recommended_setpoint"] * 2) % 1 == 0
        assert r["target_power_w"] >= 0 and r["target_mode"] in ("heating", "cooling", "off")
        assert r["energy_saving_delta_c"] in (0.5, 1.0, 1.5, 2.0)


def test_history_counts_rows_of_many_fixtures_at_one_time(spark):
    # Forty fixtures of one lamp name report at the same time, then one a little later.
    lamps = spark.range(41).selectExpr(
        "id AS reading_id", "50 AS room_number", "'table' AS lamp_location", "CAST(id AS double) AS value",
        "TIMESTAMP_NTZ '2024-06-18 00:00:00' + make_dt_interval(0, 0, IF(id < 40, 0, 5)) AS timestamp")
    found = {r.reading_id: r for r in fe.history_features(lamps).collect()}
    assert found[0].lamp_mean_1h is None and found[0].room_mean_24h is None
    assert (found[3].lamp_mean_1h, found[3].room_mean_24h) == (1.0, 1.0)
    assert (found[40].lamp_mean_1h, found[40].lamp_mean_3h, found[40].room_mean_24h) == (33.5, 21.5, 19.5)


def test_horizon_label_counts_samples_not_bookings(spark):
    # One guest with two bookings; the state changes with every sample.
    motion = spark.range(30).selectExpr("id AS reading_id", "TIMESTAMP_NTZ '2024-06-18 00:00:00' + make_dt_interval(0, 0, 5 * id) AS timestamp",
                                        "1 AS room_number", "CAST(id % 2 AS int) AS pir_motion", "'s' || id AS room_state", "2 AS adults",
                                        "0 AS children", "5L AS guest_id")
    bookings = spark.createDataFrame([(1, 5, "Suite", 3, 900.0, 3), (2, 5, None, 1, None, 0)],
                                     "reservation_id long, guest_id long, room_type string, total_nights int, total_amount double, stay_duration int")
    found = fe.occupancy_sequences(motion, bookings).collect()
    assert sorted((r.end_reading_id, r.end_reservation_id, r.label) for r in found) == [
        (i, b, f"s{i + 12}") for i in (11, 14, 17) for b in (1, 2)]
    assert all(len(r.features) == 12 and [s[0] for s in r.features] == [(r.end_reading_id - 11 + k) % 2 for k in range(12)] for r in found)


@pytest.mark.parametrize("job", [fe.trailing_means, fe.history_features, fe.target_levels, fe.lamp_features])
def test_repeated_readings_count_once(spark, small_dir, job):
    lamps = Tables(spark, small_dir).lamps.where("room_number % 4 = 1")
    once, twice = (sorted(job(rows).collect(), key=lambda r: r.reading_id) for rows in (lamps, lamps.union(lamps)))
    assert once and twice == once


def test_trailing_means_shuffle_readings_twice(spark, small_dir):
    assert shuffles(fe.lamp_trailing_means(spark, small_dir)) == 2


def test_persona_sequences_move_readings_by_room_and_time_only(spark, small_dir):
    assert moved_by_reading(fe.lighting_persona_sequences(spark, small_dir)) == 0
    assert moved_by_reading(fe.lighting_slot_sequences(spark, small_dir)) == 0
