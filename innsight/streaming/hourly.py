"""Hourly energy per room maintained from the lamp and climate reading streams.

Each stream is deduplicated by reading id and aggregated per (room, hour)
without a watermark, so late rows revise their own hour whatever their
delay (the state holds one row per room-hour).  The query runs in update
mode: every micro-batch emits the new totals of the hours it touched, and
``foreachBatch`` writes them to ``updates/batch_id=N/run=R``, a new folder per
attempt, so a batch replayed after a restart adds an identical copy instead of
replacing files.  The current table is the latest total per (room, hour)
across the update log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from innsight.functions import hvac as H
from innsight.functions import lighting as L
from innsight.session import RUN, new_run_id, run_dir
from innsight.sources import schemas
from innsight.sources.tables import Tables, clean_climate_readings, clean_lamp_readings
from innsight.streaming.lamp_ingest import keep_state_on_disk, table_files


def _writer(log_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        path = f"{log_dir}/batch_id={batch_id}/{RUN}={new_run_id()}"
        batch.withColumn("_batch", F.lit(batch_id)).write.parquet(path)
    return write


def _start(agg: DataFrame, log_dir: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    keep_state_on_disk(agg.sparkSession)
    w = (agg.writeStream.outputMode("update").foreachBatch(_writer(log_dir))
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def current_totals(spark: SparkSession, log_dir: str, keys=("room_number", "hour")) -> DataFrame:
    """Latest emitted total of every (room, hour): one aggregate over the update log."""
    log = spark.read.parquet(log_dir)
    values = [c for c in log.columns if c not in (*keys, "_batch", "batch_id", RUN)]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.struct("batch_id", RUN)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def lighting_hourly(spark: SparkSession, landing: str, dimmer_levels: DataFrame, log_dir: str, checkpoint: str,
                    available_now: bool = True) -> StreamingQuery:
    raw = spark.readStream.schema(schemas.RAW_LAMP_READINGS).parquet(landing)
    rows = clean_lamp_readings(raw).where(L.is_lit(F.col("lamp_location"), F.col("value")))
    # Stream-static broadcast join against the bounded calibration lookup.
    rows = L.with_lamp_watts(rows.select("reading_id", "room_number", "timestamp", "lamp_location", "value"),
                             L.watts_lookup(dimmer_levels))
    agg = rows.groupBy("room_number", F.date_trunc("hour", "timestamp").alias("hour")).agg(
        F.coalesce(F.sum(F.col("actual_w") * L.SAMPLE_HOURS), F.lit(0.0)).alias("actual_wh"),
        F.coalesce(F.sum(F.col("max_w") * L.SAMPLE_HOURS), F.lit(0.0)).alias("max_wh"),
        F.count(F.lit(1)).alias("rows"))
    return _start(agg, log_dir, checkpoint, available_now)


def hvac_hourly(spark: SparkSession, landing: str, log_dir: str, checkpoint: str,
                available_now: bool = True) -> StreamingQuery:
    raw = spark.readStream.schema(schemas.RAW_CLIMATE_READINGS).parquet(landing)
    rows = clean_climate_readings(raw)
    mode = H.mode_label(F.col("hvac_mode"))
    power = H.hvac_power_w(mode, F.col("room_temp"), F.col("setpoint"), F.col("outside_temp"), F.col("size_m2"),
                           F.col("room_state"), F.col("pir_motion"))
    agg = rows.groupBy("room_number", F.date_trunc("hour", "timestamp").alias("hour")).agg(
        F.sum(power * H.SAMPLE_HOURS).alias("energy_wh"), F.count(F.lit(1)).alias("samples"),
        F.count_if(mode.isin("heating", "cooling")).alias("active_samples"))
    return _start(agg, log_dir, checkpoint, available_now)


# ---- jobs over a data folder ------------------------------------------------------

def stream_hourly_lighting_energy(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Totals over the lamp table's files read as a stream; ``work`` keeps the progress between calls."""
    work = work or run_dir(spark, "stream_hourly_lighting")
    source = table_files(data_dir, "lamp_readings")
    lighting_hourly(spark, source, Tables(spark, data_dir).dimmer, f"{work}/updates", f"{work}/checkpoint").awaitTermination()
    return current_totals(spark, f"{work}/updates").select("room_number", "hour", "actual_wh", "max_wh", "rows")


def stream_hourly_hvac_energy(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Totals over the climate table's files read as a stream; ``work`` keeps the progress between calls."""
    work = work or run_dir(spark, "stream_hourly_hvac")
    source = table_files(data_dir, "climate_readings")
    hvac_hourly(spark, source, f"{work}/updates", f"{work}/checkpoint").awaitTermination()
    return current_totals(spark, f"{work}/updates").select("room_number", "hour", "energy_wh", "samples", "active_samples")
