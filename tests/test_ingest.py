import datetime as dt

import pytest
from pyspark.sql import functions as F

from innsight.plans import backtests, features, hvac_energy, lighting_energy
from innsight.sources import ingest
from innsight.sources.tables import CLEAN_DIR_CONF, SchemaMismatch, Tables, clean_lamp_readings
from tests.oracle import assert_same, duck, shuffles

CASES = [
    (ingest.ingest_lamp_readings, ingest.INGEST_LAMP_READINGS_SQL, ["reading_id"]),
    (ingest.ingest_climate_readings, ingest.INGEST_CLIMATE_READINGS_SQL, ["reading_id"]),
    (ingest.ingest_motion_readings, ingest.INGEST_MOTION_READINGS_SQL, ["reading_id"]),
    (ingest.ingest_bookings, ingest.INGEST_BOOKINGS_SQL, ["reservation_id"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, odd_dir, job, sql, keys):
    assert_same(job(spark, odd_dir), duck(odd_dir, sql), keys)


def test_skip_then_force_and_report(spark, odd_dir, tmp_path):
    target = str(tmp_path / "lamps")
    raw = Tables(spark, odd_dir).raw("lamp_readings")
    first = ingest.ingest_sensor_table(raw, "lamp_readings", target)
    n_null = raw.where(F.col("timestamp").isNull()).count()
    assert first.loaded and first.quarantined == n_null
    assert first.rows_read == first.repeats_dropped + first.quarantined + first.rows_written
    assert first.repeats_dropped > 0
    again = ingest.ingest_sensor_table(raw, "lamp_readings", target)
    assert not again.loaded
    forced = ingest.ingest_sensor_table(raw, "lamp_readings", target, force=True)
    assert forced.loaded and forced.rows_written == first.rows_written
    assert ingest.read_side_table(spark, target).where("reason IS NOT NULL").count() == n_null
    assert ingest.PARTITION_COLUMN in spark.read.parquet(target).columns
    assert ingest.read_clean_table(spark, target, "lamp_readings").count() == first.rows_written


def test_output_independent_of_order_and_repeats(spark, odd_dir):
    raw = Tables(spark, odd_dir).raw("lamp_readings")
    shuffled = raw.union(raw.sample(0.3, seed=1)).orderBy(F.rand(7))
    a = sorted(clean_lamp_readings(raw).collect(), key=lambda r: r["reading_id"])
    b = sorted(clean_lamp_readings(shuffled).collect(), key=lambda r: r["reading_id"])
    assert a == b


def test_rows_are_shuffled_once_to_be_loaded(spark, odd_dir, tmp_path):
    raw = Tables(spark, odd_dir).raw("lamp_readings")
    rows = clean_lamp_readings(raw, order=["timestamp"])
    assert shuffles(rows) == 1
    assert sorted(rows.collect()[:50], key=lambda r: (r.timestamp, r.reading_id)) == rows.collect()[:50]
    ingest.ingest_sensor_table(raw, "lamp_readings", str(tmp_path / "lamps"))
    # Tasks hold whole days but at their edges, so days and tasks add up to the most files there can be.
    files = list((tmp_path / "lamps").glob("run=*/reading_date=*/part-*.parquet"))
    assert len(files) < len({f.parent for f in files}) + spark.sparkContext.defaultParallelism + 8


def test_schema_is_validated(spark, odd_dir, tmp_path):
    raw = Tables(spark, odd_dir).raw("lamp_readings").drop("value")
    with pytest.raises(SchemaMismatch):
        ingest.ingest_sensor_table(raw, "lamp_readings", str(tmp_path / "x"))


def test_csv_export_headers_and_bad_dates(spark, tmp_path):
    # Made-up reservation rows for the test, with raw CSV headers and unparsable dates.
    path = tmp_path / "bookings.csv"
    cols = [f.name for f in ingest.schemas.RAW_BOOKINGS.fields]
    header = [c.replace("_", " ").title().replace("Check In", "Check-in").replace("Check Out", "Check-out")
              for c in cols]
    row = {c: "" for c in cols}
    row.update(reservation_id="1", guest_id="7", room_number="101", check_in_date="2024-06-31",
               check_out_date="15/06/2024", birthdate="1990-01-02", total_amount="10.5", first_name=" Ånne ")
    path.write_text(",".join(header) + "\n" + ",".join(row[c] for c in cols) + "\n")
    raw = ingest.read_csv_export(spark, str(path), "bookings")
    target = str(tmp_path / "bookings")
    rep = ingest.ingest_bookings_table(raw, target)
    out = ingest.read_clean_table(spark, target, "bookings").first()
    assert out["check_in_date"] is None and out["check_out_date"] is None
    assert str(out["birthdate"]) == "1990-01-02" and out["first_name"] == " Ånne "
    assert rep.flagged == 1


def test_jobs_read_ingested_tables(spark, small_dir, tmp_path):
    def rows_from(source):
        job = features.lamp_trailing_means(spark, small_dir)
        return sorted(job.collect())

    cleaned_on_read = rows_from("lamp_readings.parquet")
    ingest.ingest_lamp_readings(spark, small_dir, f"{tmp_path}/lamp_readings")
    spark.conf.set(CLEAN_DIR_CONF, str(tmp_path))
    try:
        assert rows_from(str(tmp_path)) == cleaned_on_read
        assert_same(lighting_energy.lighting_energy_by_lamp(spark, small_dir),
                    duck(small_dir, lighting_energy.LIGHTING_ENERGY_BY_LAMP_SQL))
    finally:
        spark.conf.unset(CLEAN_DIR_CONF)


def test_interval_jobs_read_only_the_days_they_need(spark, small_dir, tmp_path):
    ingest.ingest_climate_readings(spark, small_dir, target=str(tmp_path / "climate_readings"))
    whole = Tables(spark, small_dir).climate
    first, last = (d.isoformat() for d in whole.selectExpr("to_date(min(timestamp)) + 1", "to_date(min(timestamp)) + 2").first())
    expected = hvac_energy.hvac_energy_by_mode(spark, small_dir, first, last).collect()
    spark.conf.set(CLEAN_DIR_CONF, str(tmp_path))
    try:
        found = hvac_energy.hvac_energy_by_mode(spark, small_dir, first, last)
        assert {r[:3] for r in found.collect()} == {r[:3] for r in expected}
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "reading_date" in plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
        days = backtests.daily(Tables(spark, small_dir), "climate_readings").on_days([dt.date.fromisoformat(first)])
        assert {r[0].isoformat() for r in days.selectExpr("to_date(timestamp)").distinct().collect()} == {first}
    finally:
        spark.conf.unset(CLEAN_DIR_CONF)
