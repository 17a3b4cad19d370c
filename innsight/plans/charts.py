"""Generic chart data: bar sums, x/y point pairs and equal-width histograms of
any column, with columns addressed by stored name or display label."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.operators import histogram
from innsight.plans.browse import display_label
from innsight.sources.tables import CLEAN_BOOKINGS_SQL, CLEAN_LAMPS_SQL, CLEAN_MOTION_SQL, Tables, with_clean


class ChartRefused(ValueError):
    """The requested chart cannot be drawn from this column."""


def resolve(df: DataFrame, name: str) -> str:
    """Stored column for a stored name or display label, matched case-insensitively."""
    for known in (lambda c: c, display_label):
        found = {known(c).lower(): c for c in df.columns}
        if name.lower() in found:
            return found[name.lower()]
    raise ChartRefused(f"unknown column {name!r}")


def bar(df: DataFrame, x: str, y: str) -> DataFrame:
    """Sum of y per x; NULL, blank and 'None' x removed."""
    xc, yc = resolve(df, x), resolve(df, y)
    text = F.col(xc).cast("string")
    keep = F.col(xc).isNotNull() & (F.trim(text) != "") & (text != "None")
    return df.where(keep).groupBy(F.col(xc).alias("x")).agg(F.sum(yc).alias("y"))


def points(df: DataFrame, x: str, y: str) -> DataFrame:
    """(x, y) pairs of a scatter or line chart, rows with a NULL side dropped."""
    xc, yc = resolve(df, x), resolve(df, y)
    return df.select(F.col(xc).alias("x"), F.col(yc).alias("y")).where(F.col("x").isNotNull() & F.col("y").isNotNull())


def column_histogram(df: DataFrame, column: str, bins: int = 30) -> DataFrame:
    c = resolve(df, column)
    return histogram.equal_width(df.select(F.col(c).cast("double").alias(c)), c, bins, "rows",
                                 {"mean": F.avg("_v")})


# The data browser's preset bar charts: chart id, table, x column, y column
# (columns by display label or stored name, as a user would pick them).
BAR_PRESETS = (
    ("room_type_pricing", "bookings", "Room Type", "Total Amount"),
    ("payment_status", "bookings", "Payment Status", "Total Amount"),
    ("room_state_distribution", "motion_readings", "room_state", "pir_motion"),
    ("lamp_location_comparison", "lamp_readings", "lamp_location", "Value"),
)


def preset_bar_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data of every preset bar chart in one table: the sum of y per x value,
    tagged with the chart id.  Each preset is one partial-aggregated group-by."""
    t = Tables(spark, data_dir)
    parts = [bar(t.clean(table), x, y).select(F.lit(chart).alias("chart"), F.col("x").cast("string").alias("x"),
                                              F.col("y").cast("double").alias("y"))
             for chart, table, x, y in BAR_PRESETS]
    return functools.reduce(DataFrame.unionByName, parts)


def preset_point_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points of the preset scatter and line charts in one table, tagged with the chart id.

    Each chart fills the x column of its own type; points without x or y are left out.
    """
    t = Tables(spark, data_dir)
    charts = (
        ("price_vs_nights", t.bookings, "reservation_id", "x_number", "total_amount", "total_nights"),
        ("booking_trends", t.bookings, "reservation_id", "x_date", "check_in_date", "total_amount"),
        ("reservation_light_scatter", t.lamps, "reading_id", "x_text", "reservation_active", "value"),
    )
    types = {"x_number": "double", "x_date": "date", "x_text": "string"}
    parts = [rows.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(
        F.lit(chart).alias("chart"), F.col(row_id).alias("row_id"),
        *[(F.col(x) if kind == axis else F.lit(None)).cast(of).alias(kind) for kind, of in types.items()],
        F.col(y).cast("double").alias("y")) for chart, rows, row_id, axis, x, y in charts]
    return functools.reduce(DataFrame.unionByName, parts)


PRESET_POINT_CHARTS_SQL = with_clean("""
SELECT 'price_vs_nights' AS chart, reservation_id AS row_id, total_amount AS x_number, NULL::DATE AS x_date, NULL::VARCHAR AS x_text,
  CAST(total_nights AS DOUBLE) AS y FROM clean_bookings WHERE total_amount IS NOT NULL AND total_nights IS NOT NULL
UNION ALL SELECT 'booking_trends', reservation_id, NULL, check_in_date, NULL, total_amount FROM clean_bookings
  WHERE check_in_date IS NOT NULL AND total_amount IS NOT NULL
UNION ALL SELECT 'reservation_light_scatter', reading_id, NULL, NULL, reservation_active, value FROM clean_lamps
  WHERE reservation_active IS NOT NULL AND value IS NOT NULL
""", CLEAN_BOOKINGS_SQL, CLEAN_LAMPS_SQL)


def _bar_sql(chart: str, table: str, x: str, y: str) -> str:
    return (f"SELECT '{chart}' AS chart, CAST({x} AS VARCHAR) AS x, CAST(sum({y}) AS DOUBLE) AS y FROM {table} "
            f"WHERE {x} IS NOT NULL AND trim(CAST({x} AS VARCHAR)) <> '' AND CAST({x} AS VARCHAR) <> 'None' "
            f"GROUP BY {x}")


PRESET_BAR_CHARTS_SQL = with_clean("\nUNION ALL\n".join([
    _bar_sql("room_type_pricing", "clean_bookings", "room_type", "total_amount"),
    _bar_sql("payment_status", "clean_bookings", "payment_status", "total_amount"),
    _bar_sql("room_state_distribution", "clean_motion", "room_state", "pir_motion"),
    _bar_sql("lamp_location_comparison", "clean_lamps", "lamp_location", "value"),
]), CLEAN_BOOKINGS_SQL, CLEAN_MOTION_SQL, CLEAN_LAMPS_SQL)
