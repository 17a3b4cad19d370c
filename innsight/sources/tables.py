"""Reading the input tables with schema validation, and their cleaned forms.

Sensor tables arrive with repeated rows (same ``reading_id``), rows with a NULL
timestamp, empty strings standing for missing text and numbers stored as text.
``clean_*`` turns them into the typed, deduplicated rows every other job reads.
In production the ingest jobs write the cleaned tables once (partitioned by
reading date) and downstream jobs read those; the same jobs also run straight off
the raw export.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from innsight.operators import intervals, ranking
from innsight.session import latest_run
from innsight.sources import schemas

#: Folder with the tables that the ingest jobs wrote, each under its name.
CLEAN_DIR_CONF = "innsight.clean.dir"


#: What tells a reading apart, and when and where it was taken.
MOMENT = ("reading_id", "room_number", "timestamp")


class SchemaMismatch(ValueError):
    """The file's columns or types differ from the fixed schema of its table."""


def validate_schema(df: DataFrame, expected: T.StructType, table: str) -> DataFrame:
    """Fail unless ``df`` has exactly the expected column names and types, in order."""
    got = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    want = [(f.name, f.dataType.simpleString()) for f in expected.fields]
    if got != want:
        missing = [w for w in want if w not in got]
        extra = [g for g in got if g not in want]
        raise SchemaMismatch(f"{table}: missing {missing}, unexpected {extra}")
    return df


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table and check it against its fixed schema."""
    df = spark.read.parquet(table_path(data_dir, name))
    return validate_schema(df, schemas.RAW_SCHEMAS[name], name)


def blank_to_null(c: Column) -> Column:
    """The empty string stands for a missing value in the exports."""
    return F.when(c != "", c)


def text_to_double(c: Column) -> Column:
    """Parse text such as '0', '1.0'; empty, 'nan' or unparsable text gives NULL."""
    v = c.try_cast("double")
    return F.when(~F.isnan(v), v)


def text_to_guest_id(c: Column) -> Column:
    """'4000000123' and '4000000123.0' give 4000000123; other text gives NULL."""
    t = F.trim(c)
    digits = F.regexp_extract(t, r"^(-?[0-9]+)(\.0)?$", 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def strict_date(c: Column) -> Column:
    """A date only when the text is exactly a valid calendar date YYYY-MM-DD."""
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(c, "yyyy-MM-dd"))


def _normalise_strings(df: DataFrame, target: T.StructType, overrides: dict[str, Column]) -> DataFrame:
    cols = []
    for f in target.fields:
        if f.name in overrides:
            cols.append(overrides[f.name].cast(f.dataType).alias(f.name))
        elif isinstance(df.schema[f.name].dataType, T.StringType):
            cols.append(blank_to_null(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def _dedupe_readings(df: DataFrame, where: Column | None = None, order: list[str] | None = None, copies: bool = False) -> DataFrame:
    # Rows that share a reading_id are identical copies, so a row predicate gives
    # the same answer on every copy and runs before deduplication: only matching
    # rows are shuffled.  Deduplicating on reading_id alone (rather than on all
    # columns) lets Catalyst prune the columns a job does not use below the
    # deduplication, down to the Parquet scan; the aggregate has a map-side
    # partial step, so a heavily repeated id collapses before the shuffle.
    df = df.where(F.col("timestamp").isNotNull())
    if where is not None:
        df = df.where(where)
    if copies:
        return df
    if order:
        return ranking.sorted_once(df, [*order, "reading_id"])
    return df.dropDuplicates(["reading_id"])


def by_moment(rows: DataFrame, *columns: str) -> DataFrame:
    """Id, room, time and ``columns`` of sensor rows, each reading once and those of one room and time together."""
    return rows.select(*MOMENT, *columns).repartition("room_number", "timestamp").distinct()


def clean_lamp_readings(raw: DataFrame, where: Column | None = None, order: list[str] | None = None, copies: bool = False) -> DataFrame:
    """Clean lamp rows that match ``where``, sorted by ``order`` and reading id if an order is given.

    With ``copies`` repeated readings stay, for jobs that drop them in a shuffle of their own.
    """
    flags = {c: text_to_double(F.col(c)) for c in ("hurry_morning", "lazy_day", "forgetful")}
    return _dedupe_readings(_normalise_strings(raw, schemas.CLEAN_LAMP_READINGS, flags), where, order, copies)


def clean_climate_readings(raw: DataFrame, where: Column | None = None, order: list[str] | None = None) -> DataFrame:
    over = {"guest_id": text_to_guest_id(F.col("guest_id"))}
    return _dedupe_readings(_normalise_strings(raw, schemas.CLEAN_CLIMATE_READINGS, over), where, order)


def clean_motion_readings(raw: DataFrame, where: Column | None = None, order: list[str] | None = None) -> DataFrame:
    return _dedupe_readings(_normalise_strings(raw, schemas.CLEAN_MOTION_READINGS, {}), where, order)


def clean_bookings(raw: DataFrame) -> DataFrame:
    dates = {c: strict_date(F.col(c)) for c in schemas.BOOKING_DATE_COLUMNS}
    return _normalise_strings(raw, schemas.CLEAN_BOOKINGS, dates)


_CLEANERS = {
    "lamp_readings": clean_lamp_readings,
    "climate_readings": clean_climate_readings,
    "motion_readings": clean_motion_readings,
    "bookings": clean_bookings,
}


_CLEAN_SCHEMAS = {
    "lamp_readings": schemas.CLEAN_LAMP_READINGS,
    "climate_readings": schemas.CLEAN_CLIMATE_READINGS,
    "motion_readings": schemas.CLEAN_MOTION_READINGS,
    "bookings": schemas.CLEAN_BOOKINGS,
}


#: Partition column of ingested sensor tables: the date of ``timestamp``.
PARTITION_COLUMN = "reading_date"


def read_clean_table(spark: SparkSession, target: str, table: str, start=None, end=None) -> DataFrame:
    """A written clean table (its newest load) with its fixed schema columns
    (partition columns dropped); only folders of the days from ``start`` to ``end`` are read."""
    rows = latest_run(spark.read.parquet(target))
    if start is not None:
        rows = rows.where(F.col(PARTITION_COLUMN) >= F.to_date(intervals.moment(start)))
    if end is not None:
        rows = rows.where(F.col(PARTITION_COLUMN) <= F.to_date(intervals.moment(end)))
    return rows.select(*_CLEAN_SCHEMAS[table].names)


@dataclass
class Tables:
    """Access to the input tables of one data folder.

    Sensor and booking tables are read from the folder of ingested tables that the
    setting ``CLEAN_DIR_CONF`` names; without it they are cleaned on read.

    ``clean(name)`` returns the cleaned rows of a sensor or booking table;
    ``raw(name)`` the validated file as stored.  Cleaned frames are built once
    per ``Tables`` object so a job that reads a table twice shares one plan.
    """

    spark: SparkSession
    data_dir: str
    _cache: dict[str, DataFrame] = field(default_factory=dict)

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def clean(self, name: str) -> DataFrame:
        if name not in self._cache:
            ingested = self.spark.conf.get(CLEAN_DIR_CONF, None)
            if name not in _CLEANERS:
                self._cache[name] = self.raw(name)
            elif ingested:
                self._cache[name] = read_clean_table(self.spark, os.path.join(ingested, name), name)
            else:
                self._cache[name] = _CLEANERS[name](self.raw(name))
        return self._cache[name]

    def clean_where(self, name: str, where: Column) -> DataFrame:
        """Cleaned rows matching ``where`` (a predicate on cleaned columns), filtered
        before the reading-id deduplication so non-matching rows are never shuffled."""
        if name == "bookings" or self.spark.conf.get(CLEAN_DIR_CONF, None):
            return self.clean(name).where(where)
        return _CLEANERS[name](self.raw(name), where)

    def stored(self, name: str) -> DataFrame:
        """A sensor table as it is stored: the ingested one if there is one, else the raw export."""
        return self.clean(name) if self.spark.conf.get(CLEAN_DIR_CONF, None) else self.raw(name)

    def lamps_by_moment(self, *columns: str, start=None, end=None, where: Column | None = None) -> DataFrame:
        """Id, room, time and ``columns`` of the clean lamp rows, those of one room and time together;
        bounds and ``where`` as in ``between``.

        Copies are dropped in the shuffle that brings them together, so jobs that sum
        the rows of each room and time go on without another.
        """
        if self.spark.conf.get(CLEAN_DIR_CONF, None) or (where is None and "lamp_readings" in self._cache):
            rows = self.lamps if where is None else self.between("lamp_readings", start, end, where)
            return rows.select(*MOMENT, *columns)
        raw = intervals.closed(self.raw("lamp_readings"), start, end)
        return by_moment(clean_lamp_readings(raw, where, copies=True), *columns)

    def between(self, name: str, start=None, end=None, where: Column | None = None, order: list[str] | None = None) -> DataFrame:
        """Cleaned sensor rows from ``start`` to ``end``, both included, that match ``where``,
        sorted by ``order`` and reading id if an order is given.

        The bounds reach the scan: files of other days are not read, and their rows
        not shuffled.
        """
        ingested = self.spark.conf.get(CLEAN_DIR_CONF, None)
        if ingested:
            rows = intervals.closed(read_clean_table(self.spark, os.path.join(ingested, name), name, start, end), start, end)
            rows = rows if where is None else rows.where(where)
            return rows.orderBy(*order, "reading_id") if order else rows
        return _CLEANERS[name](intervals.closed(self.raw(name), start, end), where, order)

    def before(self, until) -> "Tables":
        """The same tables as if read at ``until``: without sensor rows of that time and later."""
        sensors = ("lamp_readings", "climate_readings", "motion_readings")
        return Tables(self.spark, self.data_dir, {name: intervals.half_open(self.clean(name), end=until) for name in sensors})

    @property
    def lamps(self) -> DataFrame:
        return self.clean("lamp_readings")

    @property
    def lamps_with_copies(self) -> DataFrame:
        """Lamp rows, repeated readings included, for jobs that drop copies in a shuffle of their own."""
        if "lamp_readings" in self._cache or self.spark.conf.get(CLEAN_DIR_CONF, None):
            return self.lamps
        return clean_lamp_readings(self.raw("lamp_readings"), copies=True)

    @property
    def climate(self) -> DataFrame:
        return self.clean("climate_readings")

    @property
    def motion(self) -> DataFrame:
        return self.clean("motion_readings")

    @property
    def bookings(self) -> DataFrame:
        return self.clean("bookings")

    @property
    def weather(self) -> DataFrame:
        return self.raw("daily_weather")

    @property
    def dimmer(self) -> DataFrame:
        return self.raw("dimmer_levels")

    @property
    def requests(self) -> DataFrame:
        return self.raw("advice_requests")

    @property
    def reports(self) -> DataFrame:
        return self.raw("model_reports")


# DuckDB forms of the cleaned tables, used as common table expressions by the
# reference SQL of the jobs (views named after the raw tables).
CLEAN_LAMPS_SQL = """
clean_lamps AS (
  SELECT reading_id, timestamp, room_number, floor, NULLIF(address, '') AS address,
    NULLIF(lamp_location, '') AS lamp_location, value, NULLIF(room_state, '') AS room_state,
    NULLIF(reservation_active, '') AS reservation_active, pir_motion,
    NULLIF(pir_persona, '') AS pir_persona, NULLIF(lighting_persona, '') AS lighting_persona,
    n_occupants, active_actors,
    CASE WHEN NOT isnan(TRY_CAST(hurry_morning AS DOUBLE)) THEN TRY_CAST(hurry_morning AS DOUBLE) END AS hurry_morning,
    CASE WHEN NOT isnan(TRY_CAST(lazy_day AS DOUBLE)) THEN TRY_CAST(lazy_day AS DOUBLE) END AS lazy_day,
    CASE WHEN NOT isnan(TRY_CAST(forgetful AS DOUBLE)) THEN TRY_CAST(forgetful AS DOUBLE) END AS forgetful
  FROM lamp_readings WHERE timestamp IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY timestamp) = 1)"""

CLEAN_CLIMATE_SQL = """
clean_climate AS (
  SELECT reading_id, timestamp, room_number, floor, NULLIF(facade, '') AS facade,
    NULLIF(room_type, '') AS room_type, size_m2, outside_temp, room_temp, setpoint, ideal_temp,
    NULLIF(hvac_mode, '') AS hvac_mode, NULLIF(ac_persona, '') AS ac_persona,
    NULLIF(occupant_state, '') AS occupant_state, NULLIF(pir_persona, '') AS pir_persona,
    NULLIF(room_state, '') AS room_state, pir_motion,
    CASE WHEN regexp_full_match(trim(guest_id), '-?[0-9]+(\\.0)?')
         THEN TRY_CAST(regexp_extract(trim(guest_id), '^(-?[0-9]+)', 1) AS BIGINT) END AS guest_id
  FROM climate_readings WHERE timestamp IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY timestamp) = 1)"""

CLEAN_MOTION_SQL = """
clean_motion AS (
  SELECT reading_id, timestamp, room_number, pir_motion, NULLIF(room_state, '') AS room_state,
    NULLIF(persona, '') AS persona, adults, children, guest_id
  FROM motion_readings WHERE timestamp IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY timestamp) = 1)"""

CLEAN_BOOKINGS_SQL = """
clean_bookings AS (
  SELECT reservation_id, guest_id, NULLIF(first_name, '') AS first_name, NULLIF(last_name, '') AS last_name,
    NULLIF(gender, '') AS gender, NULLIF(email, '') AS email, NULLIF(phone, '') AS phone,
    NULLIF(nationality, '') AS nationality,
    CASE WHEN regexp_full_match(birthdate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(birthdate AS DATE) END AS birthdate,
    NULLIF(address, '') AS address, NULLIF(city, '') AS city, NULLIF(postal_code, '') AS postal_code,
    NULLIF(country, '') AS country,
    CASE WHEN regexp_full_match(check_in_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(check_in_date AS DATE) END AS check_in_date,
    CASE WHEN regexp_full_match(check_out_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(check_out_date AS DATE) END AS check_out_date,
    room_number, floor_number, NULLIF(room_type, '') AS room_type, adults, children, total_nights,
    total_amount, NULLIF(payment_status, '') AS payment_status,
    CASE WHEN regexp_full_match(booking_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(booking_date AS DATE) END AS booking_date,
    NULLIF(check_in_time, '') AS check_in_time, NULLIF(check_out_time, '') AS check_out_time, stay_duration
  FROM bookings)"""


def with_clean(sql_body: str, *ctes: str) -> str:
    """Prefix a query with the cleaned-table CTEs it uses."""
    return "WITH " + ",".join(ctes) + "\n" + sql_body


def scan(spark: SparkSession, data_dir: str, table: str, columns: list[str] | None = None,
         clean: bool = True) -> DataFrame:
    """Column-pruned read of one table; the projection
    reaches the Parquet reader, so only the named columns are read."""
    t = Tables(spark, data_dir)
    df = t.clean(table) if clean else t.raw(table)
    return df.select(*columns) if columns else df
