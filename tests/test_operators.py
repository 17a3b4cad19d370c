import datetime as dt

import pytest
from pyspark.sql import functions as F

from innsight.functions import features as X
from innsight.functions import hvac as H
from innsight.functions import lighting as L
from innsight.operators import intervals, ranking, splits, timewindows
from innsight.plans import charts
from innsight.sources.tables import Tables, scan
from tests.oracle import shuffles


def test_two_level_rank_equals_global_row_number(spark):
    rows = [(i % 3, dt.datetime(2024, 1, 1 + (i * 7) % 5, i % 24), i) for i in range(300)]
    df = spark.createDataFrame(rows, "k int, ts timestamp_ntz, id long")
    got = {r["id"]: r["rn"] for r in ranking.two_level_rank(df, ["k"], [F.to_date("ts")], ["ts", "id"]).collect()}
    for k in range(3):
        ordered = sorted((r for r in rows if r[0] == k), key=lambda r: (r[1], r[2]))
        assert [got[r[2]] for r in ordered] == list(range(1, len(ordered) + 1))


def test_two_level_rank_keeps_the_callers_columns(spark):
    # Columns named like generic scratch columns must come through untouched.
    df = spark.createDataFrame([(1, dt.datetime(2024, 1, 1, h), h, 2.0 * h, 7) for h in range(5)],
                               "k int, ts timestamp_ntz, id long, _size double, _n int")
    out = ranking.two_level_rank(df, ["k"], [F.to_date("ts")], ["ts", "id"])
    assert out.columns == ["k", "ts", "id", "_size", "_n", "rn"]
    assert sorted((r["rn"], r["_size"], r["_n"]) for r in out.collect()) == [(h + 1, 2.0 * h, 7) for h in range(5)]


def test_sorted_positions_split_a_hot_time(spark):
    # All but ten rows share one key and one time.
    rows = spark.range(500).selectExpr("IF(id < 490, 'hall', 'room') AS k", "CAST(id < 490 AS int) AS t", "id")
    found = ranking.sorted_positions(rows.repartition(5), ["k"], ["t", "id"]).collect()
    assert {r.id: r.rn for r in found} == {i: i + 1 if i < 490 else i - 489 for i in range(500)}
    whole = ranking.sorted_positions(rows.repartition(5), [], ["k", "t", "id"]).collect()
    assert sorted((r.id, r.rn) for r in whole) == [(i, i + 1) for i in range(500)]
    assert ranking.sorted_positions(rows.limit(0), ["k"], ["t", "id"]).count() == 0


def test_copies_are_dropped_in_the_shuffle_of_the_sort(spark):
    rows = spark.range(300).selectExpr("id % 7 AS k", "IF(id % 5 = 0, NULL, id) AS t", "id", "CAST(id AS string) AS v")
    found = ranking.sorted_once(rows.union(rows), ["k", "t", "id"])
    assert shuffles(found) == 1
    assert found.collect() == rows.orderBy("k", "t", "id").collect()


def test_blocked_window_equals_plain_window(spark):
    # Blocks of 7 rows with a 3-row lookback and 2-row lookahead, against the plain window.
    df = spark.range(60).select((F.col("id") % 2).alias("k"), (F.floor(F.col("id") / 2) + 1).alias("rn"),
                                (F.col("id") * 1.5).alias("v"))
    from pyspark.sql import Window
    plain = df.withColumn("m", F.avg("v").over(Window.partitionBy("k").orderBy("rn").rowsBetween(-3, -1))) \
        .withColumn("n", F.lead("v", 2).over(Window.partitionBy("k").orderBy("rn")))
    blocked = ranking.blocked_rows_window(df, ["k"], "rn", {
        "m": lambda w: F.avg("v").over(w.rowsBetween(-3, -1)), "n": lambda w: F.lead("v", 2).over(w)},
        lookback_rows=3, lookahead_rows=2, block_rows=7)
    assert sorted(plain.collect()) == sorted(blocked.collect())


def test_halo_windows_equal_plain_range_window(spark):
    rows = [(1, dt.datetime(2024, 1, 1) + dt.timedelta(minutes=37 * i), float(i)) for i in range(200)]
    df = spark.createDataFrame(rows, "k int, ts timestamp_ntz, v double")
    got = timewindows.trailing(df, ["k"], "ts", {"m": (3 * 3600, True, "v", "mean"),
                                                 "p": (3600, False, "v", "count")}).collect()
    by_ts = {r["ts"]: r for r in got}
    assert len(got) == 200
    for _, ts, _ in rows:
        window = [r[2] for r in rows if ts - dt.timedelta(hours=3) <= r[1] <= ts]
        past = [1 for r in rows if ts - dt.timedelta(hours=1) <= r[1] < ts]
        assert by_ts[ts]["m"] == pytest.approx(sum(window) / len(window))
        assert by_ts[ts]["p"] == len(past)


def test_running_sum_in_two_levels(spark):
    rows = [(1, dt.datetime(2024, 1, 1 + i // 10, i % 10), 1.0) for i in range(50)] + [(1, dt.datetime(2024, 1, 2, 3), 5.0)]
    df = spark.createDataFrame(rows, "k int, ts timestamp_ntz, v double")
    out = ranking.two_level_cumulative(df, ["k"], F.to_date("ts"), "ts", "v", "s", "n").collect()
    for r in out:
        expect = [x[2] for x in rows if x[1] <= r["ts"]]
        assert r["s"] == pytest.approx(sum(expect)) and r["n"] == len(expect)


def test_modes_and_constraints(spark):
    df = spark.createDataFrame([("heating", 20.0, 21.0), ("off", 22.0, 21.0), ("off", 21.3, 21.0), (None, 21.0, 21.0)],
                               "m string, room double, sp double")
    got = [r[0] for r in df.select(H.candidate_mode(F.col("m"), F.col("room"), F.col("sp"))).collect()]
    assert got == ["heating", "cooling", "off", "off"]
    served = df.select(H.serving_mode(F.col("m"), F.col("room"), F.col("sp"), F.lit(20.0))).collect()
    assert [r[0] for r in served] == ["heating", "cooling", "idle", "idle"]
    lamps = spark.createDataFrame([("sink", 40.0, 12.0), ("table", 0.0, 30.0), ("table", 50.0, 31.0)],
                                  "lamp string, cur double, model double")
    out = [r[0] for r in lamps.select(L.hardware_constraint(F.col("lamp"), F.col("cur"), F.col("model"))).collect()]
    assert out == [80.0, 0.0, 31.0]


def test_one_hot_and_month_days(spark):
    df = spark.createDataFrame([("East",), (None,), ("Up",)], "f string")
    got = [r[0] for r in df.select(X.one_hot(F.col("f"), ["East", "North", "Unknown"])).collect()]
    assert got == [[1.0, 0.0, 0.0], [0.0, 0.0, 1.0], [0.0, 0.0, 1.0]]
    assert intervals.month_days(spark, 2024, 2).count() == 29


def test_charts_and_scan(spark, small_dir):
    lamps = Tables(spark, small_dir).lamps
    bars = charts.bar(lamps, "Lamp Location", "value").collect()
    assert bars and all(r["x"] not in (None, "", "None") for r in bars)
    with pytest.raises(charts.ChartRefused):
        charts.bar(lamps, "no such column", "value")
    assert charts.bar(lamps, "reading_id", "value").count() == lamps.count()
    assert charts.points(lamps, "timestamp", "value").count() > 0
    assert charts.column_histogram(lamps, "value").count() == 30
    s = scan(spark, small_dir, "lamp_readings", ["reading_id", "value"])
    assert s.columns == ["reading_id", "value"] and s.count() == lamps.count()
    plan = s._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<reading_id:bigint,timestamp:timestamp_ntz,value:double>" in plan


def test_chronological_split_cuts_between_rows_of_one_time(spark):
    day = "2024-06-0%d 10:00:00"
    rows = [(day % (1 + i // 6), i) for i in range(10)]  # six rows at one time, four at the next
    df = spark.createDataFrame(rows, "t string, id long").selectExpr("CAST(t AS timestamp_ntz) AS t", "id")
    found = {r.id: r.split for r in splits.chronological(df, ["t", "id"], F.to_date("t")).collect()}
    assert found == {i: "train" if i < 8 else "test" for i in range(10)}
    found = {r.id: r.split for r in splits.chronological(df, ["t", "id"], F.to_date("t"), (0.3, 0.6)).collect()}
    assert found == {i: "train" if i < 3 else "validation" if i < 6 else "test" for i in range(10)}
    assert splits.chronological(df.limit(0), ["t", "id"], F.to_date("t")).count() == 0
