"""Requests joined to sensor history: range joins and as-of lookups.

A request (room, as_of, lookback) needs the room's rows in
[as_of - lookback, as_of].  Joining on the room alone would pair every
request with the room's whole history.  Instead each request is exploded to
the hour buckets its window touches (at most lookback + 1 of them) and joined
on (room, hour bucket) with the exact range as a residual predicate.  Fact
rows are never duplicated, and a room holding many rows is spread over one
join key per hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from innsight.operators.timewindows import epoch_seconds

HOUR_S = 3600
#: The hour of a row's time, counted from 1970.
HOUR = "hour_number"


def _hour_bucket(ts: Column) -> Column:
    return F.floor(epoch_seconds(ts) / HOUR_S)


def by_hour(rows: DataFrame) -> DataFrame:
    """Rows with their ``HOUR``, each once and those of one room and hour together, so that
    ``request_history`` and sums by room and hour need no further shuffle."""
    return with_hour(rows).repartition("room_number", HOUR).distinct()


def with_hour(rows: DataFrame) -> DataFrame:
    return rows if HOUR in rows.columns else rows.withColumn(HOUR, _hour_bucket(F.col("timestamp")))


def window_start(requests: DataFrame, default_hours: int) -> Column:
    hours = F.coalesce(F.col("lookback_hours"), F.lit(default_hours))
    return F.col("as_of") - F.make_dt_interval(F.lit(0), hours)


def request_history(requests: DataFrame, rows: DataFrame, default_hours: int = 1,
                    max_hours: int | None = None, start: Column | None = None) -> DataFrame:
    """Pairs (request, row) with row.timestamp in [window start, as_of] of the request's room.

    ``requests`` needs request_id, room_number, as_of (and lookback_hours unless
    ``start`` is given); ``rows`` needs room_number and timestamp, and keeps its ``HOUR`` if it has one.
    """
    lo = start if start is not None else window_start(requests, default_hours)
    req = requests.select("request_id", F.col("room_number").alias("_room"), F.col("as_of").alias("_as_of"),
                          lo.alias("_from"))
    req = req.withColumn("_hb", F.explode(F.sequence(_hour_bucket(F.col("_from")), _hour_bucket(F.col("_as_of")))))
    facts = with_hour(rows)
    joined = facts.join(req, (facts["room_number"] == req["_room"]) & (facts[HOUR] == req["_hb"]))
    return (joined.where((F.col("timestamp") >= F.col("_from")) & (F.col("timestamp") <= F.col("_as_of")))
            .select(*[facts[c] for c in rows.columns], "request_id", F.col("_as_of").alias("as_of")))


def latest_as_of(requests: DataFrame, rows: DataFrame, key: str, value_cols: list[str]) -> DataFrame:
    """For each request and each ``key`` value of its room, the latest row with
    timestamp <= as_of (ties: largest reading_id), with no lookback limit.

    Two stages keep every step bounded: rows in the request's own hour bucket
    are matched directly; for older history, each (room, key, hour) keeps only
    its last row, and an ordered scan over those hourly summaries per
    (room, key), interleaved with the requests, carries the latest one forward.
    """
    order = F.struct("timestamp", "reading_id", *value_cols)
    # Many rows may share a key and a time; only the last of them can be an answer.
    rows = rows.groupBy("room_number", key, "timestamp").agg(F.max(order).alias("_row"))
    rows = rows.select("room_number", key, "timestamp", *[F.col("_row")[c].alias(c) for c in ["reading_id", *value_cols] if c != key])
    rows = rows.withColumn("_hb", _hour_bucket(F.col("timestamp")))
    req = requests.select("request_id", "room_number", "as_of", _hour_bucket(F.col("as_of")).alias("_hb"))

    same_hour = (rows.join(req, ["room_number", "_hb"]).where(F.col("timestamp") <= F.col("as_of"))
                 .groupBy("request_id", "room_number", key).agg(F.max(order).alias("_same")))

    hourly = rows.groupBy("room_number", key, "_hb").agg(F.max(order).alias("_last"))
    keys_of_room = hourly.select("room_number", key).distinct()
    markers = req.join(keys_of_room, "room_number").select(
        "room_number", key, "_hb", "request_id", F.lit(None).cast(hourly.schema["_last"].dataType).alias("_last"))
    summaries = hourly.select("room_number", key, "_hb", F.lit(None).cast("bigint").alias("request_id"), "_last")
    # Within one hour the markers sort before the summary, so a request carries
    # forward only the summaries of earlier hours.
    w = (Window.partitionBy("room_number", key).orderBy("_hb", F.col("request_id").isNotNull().desc())
         .rowsBetween(Window.unboundedPreceding, -1))
    carried = (summaries.unionByName(markers)
               .withColumn("_prev", F.last("_last", ignorenulls=True).over(w))
               .where(F.col("request_id").isNotNull() & F.col("_prev").isNotNull())
               .select("request_id", "room_number", key, "_prev"))
    both = carried.join(same_hour, ["request_id", "room_number", key], "full")
    best = F.coalesce(F.col("_same"), F.col("_prev"))
    return both.select("request_id", "room_number", key, *[best[c].alias(c) for c in
                                                            ["timestamp", "reading_id", *value_cols]])
