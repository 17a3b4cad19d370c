import pytest

from innsight.plans import evaluation, monitoring, stays
from tests.oracle import assert_same, duck

CASES = [
    (monitoring.sensor_gap_report, monitoring.SENSOR_GAP_REPORT_SQL, ["sensor", "room_number", "gap_start"]),
    (monitoring.climate_drift_report, monitoring.CLIMATE_DRIFT_REPORT_SQL, ["feature"]),
    (stays.energy_per_stay, stays.ENERGY_PER_STAY_SQL, ["reservation_id"]),
    (stays.energy_while_vacant, stays.ENERGY_WHILE_VACANT_SQL, ["first_reading_id"]),
    (evaluation.occupancy_confidence_table, evaluation.OCCUPANCY_CONFIDENCE_TABLE_SQL, ["prediction", "threshold_pct"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["odd_dir", "mid_dir"])
def test_matches_sql(spark, request, which, job, sql, keys):
    d = request.getfixturevalue(which)
    assert_same(job(spark, d), duck(d, sql), keys)


def test_gap_runs_over_midnight(spark):
    times = ["2024-06-17 23:50:07", "2024-06-17 23:50:07", "2024-06-18 00:05:00", "2024-06-18 00:10:00", None]
    rows = spark.createDataFrame([(t,) for t in times], "t string").selectExpr("101 AS room_number", "CAST(t AS timestamp_ntz) AS timestamp")
    found = [tuple(map(str, r)) for r in monitoring.missing_slots({"lamp": rows}).collect()]
    assert found == [("lamp", "101", "2024-06-17 23:55:00", "2024-06-18 00:00:00", "2")]


def test_drift_of_separate_and_missing_values(spark):
    rows = [(i, 20.0 if i < 8 else 25.0, None if i < 8 else 1) for i in range(10)]
    climate = spark.createDataFrame(rows, "reading_id long, room_temp double, pir_motion int").selectExpr(
        "*", "timestamp_ntz '2024-06-17 00:00:00' + make_dt_interval(0, CAST(reading_id AS int)) AS timestamp", "21D AS setpoint",
        "CAST(NULL AS double) AS outside_temp", "21D AS ideal_temp", "30D AS size_m2")
    found = {r.feature: r for r in monitoring.drift(climate).collect()}
    assert (found["room_temp"].max_shift, found["room_temp"].train_mean, found["room_temp"].recent_mean) == (1.0, 20.0, 25.0)
    assert (found["setpoint"].max_shift, found["setpoint"].recent_values) == (0.0, 2)
    assert (found["pir_motion"].max_shift, found["pir_motion"].train_null_share, found["pir_motion"].recent_mean) == (None, 1.0, 1.0)
    assert len(monitoring.drift(climate.limit(0)).collect()) == 6
