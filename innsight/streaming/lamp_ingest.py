"""Continuous ingest of lamp readings arriving as files.

The stream reads the landing folder with the fixed raw schema, sends rows
with a NULL timestamp to a quarantine table, drops repeated reading ids
across the whole stream (a streaming deduplication whose state holds one key
per reading id, in RocksDB, so on disk rather than in an executor's memory) and appends the clean
rows to a table partitioned by reading date.  Both sinks are file sinks with
their own checkpoints, which makes every micro-batch exactly-once: stopping
and restarting at any point neither loses nor repeats rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from innsight.session import run_dir
from innsight.sources import schemas
from innsight.sources.ingest import NULL_TIMESTAMP, PARTITION_COLUMN, read_clean_table
from innsight.sources.tables import clean_lamp_readings

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def keep_state_on_disk(spark: SparkSession) -> None:
    """Streaming state goes to RocksDB: it grows with the stream and must not fill an executor's memory."""
    spark.conf.set(STATE_STORE, ROCKSDB_PROVIDER)


def table_files(data_dir: str, table: str) -> str:
    """Where a stream finds the files of a table: a pattern, as streams take a plain path for a folder
    and a table may also be a single file."""
    return os.path.join(data_dir, f"{{{table}.parquet}}")


def lamp_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.RAW_LAMP_READINGS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def start_lamp_ingest(spark: SparkSession, landing: str, target: str, checkpoint: str,
                      available_now: bool = True, max_files_per_trigger: int | None = None
                      ) -> list[StreamingQuery]:
    """Start the quarantine and clean-table queries; returns both handles."""
    keep_state_on_disk(spark)
    raw = lamp_stream(spark, landing, max_files_per_trigger)
    quarantine = raw.where(F.col("timestamp").isNull()).withColumn("reason", F.lit(NULL_TIMESTAMP))
    clean = clean_lamp_readings(raw).withColumn(PARTITION_COLUMN, F.to_date("timestamp"))

    def trig(w):
        return w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")

    q_quarantine = trig(quarantine.writeStream.format("parquet").outputMode("append")
                        .option("path", f"{target}_quarantine")
                        .option("checkpointLocation", f"{checkpoint}/quarantine")).start()
    q_clean = trig(clean.writeStream.format("parquet").outputMode("append").partitionBy(PARTITION_COLUMN)
                   .option("path", target).option("checkpointLocation", f"{checkpoint}/clean")).start()
    return [q_quarantine, q_clean]


def run_until_idle(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()


def clean_table(spark: SparkSession, target: str) -> DataFrame:
    return read_clean_table(spark, target, "lamp_readings")


def stream_lamp_ingest(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Ingest the table's files as a stream; a later call with the same ``work`` folder takes up new files only."""
    work = work or run_dir(spark, "stream_lamp_ingest")
    run_until_idle(start_lamp_ingest(spark, table_files(data_dir, "lamp_readings"), f"{work}/clean", f"{work}/checkpoint"))
    return clean_table(spark, f"{work}/clean")
