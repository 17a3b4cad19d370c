"""Ingest jobs: raw export -> typed, deduplicated tables.

Each job validates the input schema, sends rows with a NULL timestamp to a
quarantine table with a reason, drops repeated reading ids, and writes the
clean rows partitioned by reading date so later jobs prune by day.  A load is
skipped when the target already holds rows, unless forced; a forced load
writes a new run folder under the target, and readers take the newest run
(earlier loads are never deleted).  Every run returns a report of rows read, repeats
dropped and rows quarantined.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from innsight.session import RUN, latest_run, new_run_id, run_dir
from innsight.sources import schemas
from innsight.sources.tables import (CLEAN_BOOKINGS_SQL, CLEAN_CLIMATE_SQL, CLEAN_LAMPS_SQL, CLEAN_MOTION_SQL,
                                     PARTITION_COLUMN, Tables, clean_bookings, clean_climate_readings, clean_lamp_readings,
                                     clean_motion_readings, read_clean_table, strict_date, validate_schema, with_clean)

NULL_TIMESTAMP = "timestamp is NULL"

_SENSOR_CLEANERS = {
    "lamp_readings": clean_lamp_readings,
    "climate_readings": clean_climate_readings,
    "motion_readings": clean_motion_readings,
}


@dataclass(frozen=True)
class LoadReport:
    table: str
    loaded: bool
    rows_read: int
    repeats_dropped: int
    quarantined: int
    rows_written: int
    flagged: int = 0


def clean_header(name: str) -> str:
    """'Check-in Date' -> 'check_in_date': lower case, spaces and hyphens to underscores."""
    return re.sub(r"[ \-]", "_", name.strip()).lower()


def read_csv_export(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a CSV export with a header: every field as text, headers cleaned,
    empty fields as NULL, then each column cast to the table's fixed type
    (text that does not parse becomes NULL instead of failing the load)."""
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    raw = raw.toDF(*[clean_header(c) for c in raw.columns])
    target = schemas.RAW_SCHEMAS[table]
    missing = [f.name for f in target.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"{table}: CSV lacks columns {missing}")
    return raw.select([F.col(f.name).try_cast(f.dataType).alias(f.name) if not isinstance(f.dataType, T.StringType)
                       else F.col(f.name) for f in target.fields])


def holds_rows(spark: SparkSession, path: str) -> bool:
    try:
        return spark.read.parquet(path).limit(1).count() > 0
    except AnalysisException:
        return False


def ingest_sensor_table(raw: DataFrame, table: str, target: str, force: bool = False) -> LoadReport:
    """Validate, quarantine, deduplicate and write one sensor table."""
    spark = raw.sparkSession
    validate_schema(raw, schemas.RAW_SCHEMAS[table], table)
    if holds_rows(spark, target) and not force:
        return LoadReport(table, False, 0, 0, 0, 0)
    counts = raw.agg(F.count(F.lit(1)).alias("read"),
                     F.count_if(F.col("timestamp").isNull()).alias("quarantined")).first()
    run = f"{RUN}={new_run_id()}"
    (raw.where(F.col("timestamp").isNull())
     .withColumn("reason", F.lit(NULL_TIMESTAMP))
     .write.parquet(f"{target}_quarantine/{run}"))
    # In time order each task holds a few whole days, or a part of a heavy one, instead of
    # writing one small file for every day.
    clean = _SENSOR_CLEANERS[table](raw, order=["timestamp"])
    (clean.withColumn(PARTITION_COLUMN, F.to_date("timestamp"))
     .write.partitionBy(PARTITION_COLUMN).parquet(f"{target}/{run}"))
    written = spark.read.parquet(f"{target}/{run}").count()
    return LoadReport(table, True, counts["read"], counts["read"] - counts["quarantined"] - written,
                      counts["quarantined"], written)


def read_side_table(spark: SparkSession, target: str, suffix: str = "quarantine") -> DataFrame:
    """The side output of the newest load of ``target`` (``quarantine`` rows, or
    ``unparsed_dates`` of the bookings)."""
    return latest_run(spark.read.parquet(f"{target}_{suffix}"))


def unparsed_dates(raw: DataFrame) -> DataFrame:
    """(reservation_id, column, text) for every date text that did not parse."""
    parts = [raw.where(F.col(c).isNotNull() & strict_date(F.col(c)).isNull())
             .select("reservation_id", F.lit(c).alias("column"), F.col(c).alias("text"))
             for c in schemas.BOOKING_DATE_COLUMNS]
    out = parts[0]
    for p in parts[1:]:
        out = out.union(p)
    return out


def ingest_bookings_table(raw: DataFrame, target: str, force: bool = False) -> LoadReport:
    """Validate, type and write the reservations; list unparsable date texts beside them."""
    spark = raw.sparkSession
    raw = raw.toDF(*[clean_header(c) for c in raw.columns])
    validate_schema(raw, schemas.RAW_BOOKINGS, "bookings")
    if holds_rows(spark, target) and not force:
        return LoadReport("bookings", False, 0, 0, 0, 0)
    run = f"{RUN}={new_run_id()}"
    unparsed_dates(raw).write.parquet(f"{target}_unparsed_dates/{run}")
    clean_bookings(raw).write.parquet(f"{target}/{run}")
    written = spark.read.parquet(f"{target}/{run}").count()
    bad = spark.read.parquet(f"{target}_unparsed_dates/{run}").select("reservation_id").distinct().count()
    return LoadReport("bookings", True, written, 0, 0, written, flagged=bad)


# ---- jobs over a data folder ------------------------------------------------------

def _ingest_query(spark: SparkSession, data_dir: str, table: str, target: str | None, force: bool) -> DataFrame:
    target = target or f"{run_dir(spark, 'ingest')}/{table}"
    ingest_sensor_table(Tables(spark, data_dir).raw(table), table, target, force)
    return read_clean_table(spark, target, table)


def ingest_lamp_readings(spark: SparkSession, data_dir: str, target: str | None = None,
                         force: bool = False) -> DataFrame:
    return _ingest_query(spark, data_dir, "lamp_readings", target, force)


def ingest_climate_readings(spark: SparkSession, data_dir: str, target: str | None = None,
                            force: bool = False) -> DataFrame:
    return _ingest_query(spark, data_dir, "climate_readings", target, force)


def ingest_motion_readings(spark: SparkSession, data_dir: str, target: str | None = None,
                           force: bool = False) -> DataFrame:
    return _ingest_query(spark, data_dir, "motion_readings", target, force)


def ingest_bookings(spark: SparkSession, data_dir: str, target: str | None = None,
                    force: bool = False) -> DataFrame:
    target = target or f"{run_dir(spark, 'ingest')}/bookings"
    ingest_bookings_table(Tables(spark, data_dir).raw("bookings"), target, force)
    return read_clean_table(spark, target, "bookings")


# ---- reference SQL (DuckDB) -------------------------------------------------------

INGEST_LAMP_READINGS_SQL = with_clean("SELECT * FROM clean_lamps", CLEAN_LAMPS_SQL)
INGEST_CLIMATE_READINGS_SQL = with_clean("SELECT * FROM clean_climate", CLEAN_CLIMATE_SQL)
INGEST_MOTION_READINGS_SQL = with_clean("SELECT * FROM clean_motion", CLEAN_MOTION_SQL)
INGEST_BOOKINGS_SQL = with_clean("SELECT * FROM clean_bookings", CLEAN_BOOKINGS_SQL)
