"""Streams end with the result of the batch job, also over restarts and late files."""

import os

import pytest
from pyspark.sql import functions as F

from innsight.plans import hvac_energy, lighting_energy
from innsight.sources.tables import Tables
from innsight.streaming import hourly, lamp_ingest
from tests.oracle import assert_same


@pytest.fixture(params=["whole", "two arrivals"])
def arrivals(request, spark, small_dir, tmp_path):
    """Runs a stream job over the small tables, at once or with a restart between two arrivals of files.

    The second arrival repeats some rows of the first.
    """
    def run(job, table):
        if request.param == "whole":
            return job(spark, small_dir)
        rows, folder, work = Tables(spark, small_dir).raw(table), str(tmp_path / "data"), str(tmp_path / "work")
        part = F.pmod(F.xxhash64("reading_id"), F.lit(4))
        Tables(spark, small_dir).dimmer.write.parquet(os.path.join(folder, "dimmer_levels.parquet"))
        rows.where(part < 2).write.parquet(os.path.join(folder, f"{table}.parquet"))
        job(spark, folder, work)
        rows.where(part > 0).write.mode("append").parquet(os.path.join(folder, f"{table}.parquet"))
        return job(spark, folder, work)
    return run


def test_lamp_ingest_stream_equals_batch(spark, small_dir, arrivals):
    got = arrivals(lamp_ingest.stream_lamp_ingest, "lamp_readings")
    assert_same(got, Tables(spark, small_dir).lamps.toPandas(), ["reading_id"])


def test_hourly_lighting_stream_equals_batch(spark, small_dir, arrivals):
    got = arrivals(hourly.stream_hourly_lighting_energy, "lamp_readings")
    t = Tables(spark, small_dir)
    batch = (lighting_energy.lit_rows(t.lamps, t.dimmer)
             .groupBy("room_number", F.date_trunc("hour", "timestamp").alias("hour"))
             .agg(F.coalesce(F.sum("actual_wh"), F.lit(0.0)).alias("actual_wh"),
                  F.coalesce(F.sum("max_wh"), F.lit(0.0)).alias("max_wh"), F.count(F.lit(1)).alias("rows")))
    assert_same(got, batch.toPandas(), ["room_number", "hour"])


def test_hourly_hvac_stream_equals_batch(spark, small_dir, arrivals):
    got = arrivals(hourly.stream_hourly_hvac_energy, "climate_readings")
    rows = hvac_energy.power_rows(Tables(spark, small_dir).climate)
    batch = (rows.groupBy("room_number", F.date_trunc("hour", "timestamp").alias("hour"))
             .agg(F.sum("energy_wh").alias("energy_wh"), F.count(F.lit(1)).alias("samples"),
                  F.count_if(F.col("mode").isin("heating", "cooling")).alias("active_samples")))
    assert_same(got, batch.toPandas(), ["room_number", "hour"])
