import statistics

import pytest
from pyspark.sql import functions as F

from innsight.functions import lighting as L
from innsight.plans import backtests as bt
from innsight.sources.tables import Tables
from tests.oracle import assert_same, duck, moved_by_reading

CASES = [
    (bt.hvac_backtest, bt.HVAC_BACKTEST_SQL, ["reading_id"]),
    (bt.hvac_savings_report, bt.HVAC_SAVINGS_REPORT_SQL, ["room_number", "day"]),
    (bt.hvac_monthly_rollups, bt.HVAC_MONTHLY_ROLLUPS_SQL, ["room_number", "month", "baseline"]),
    (bt.lighting_monthly_rollup, bt.LIGHTING_MONTHLY_ROLLUP_SQL, ["room_number", "month"]),
    (bt.savings_statement, bt.SAVINGS_STATEMENT_SQL, ["system", "scope", "period"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["odd_dir", "mid_dir"])
def test_matches_sql(spark, request, which, job, sql, keys):
    d = request.getfixturevalue(which)
    assert_same(job(spark, d), duck(d, sql), keys)


def test_savings_store_is_resumable(spark, small_dir, tmp_path):
    out = str(tmp_path / "hvac")
    first = bt.hvac_savings_report(spark, small_dir, out_dir=out).collect()
    days = spark.read.parquet(f"{out}/daily").select("day").distinct().count()
    again = bt.hvac_savings_report(spark, small_dir, out_dir=out).collect()
    assert sorted(first) == sorted(again)
    assert spark.read.parquet(f"{out}/daily").select("day").distinct().count() == days
    forced = bt.hvac_savings_report(spark, small_dir, out_dir=out, force=True).collect()
    assert sorted(forced) == sorted(first)
    # The forced run adds a run folder next to the first one instead of replacing it.
    assert spark.read.parquet(f"{out}/daily").select("run").distinct().count() == 2
    for name in ("monthly_from_daily", "monthly_recomputed"):
        assert spark.read.parquet(f"{out}/{name}").count() > 0


def _rule(lamp, cur, means, occ, persona):
    if occ == "Vacant":
        return 0.0
    if occ == "Cleaning" or persona == "Housekeeping":
        return 80.0 if cur > 0 else 0.0
    if cur <= 0:
        return 0.0
    if lamp in L.ON_OFF_LAMPS:
        return 80.0
    factor, cap, min_on = L.PERSONA_POLICY.get(persona, L.DEFAULT_POLICY)
    pos = [m for m in means if m > 0]
    recent = statistics.median(pos) if pos else cur
    return float(round(min(max(min(cur, recent, cap) * factor, min_on), cur)))


def test_lighting_replay_matches_brute_force(spark, small_dir):
    lamps = Tables(spark, small_dir).lamps
    room = lamps.where("room_number <> 50").select(F.min("room_number")).first()[0]
    got = {(r["timestamp"], r["lamp"]): r for r in bt.lighting_backtest(spark, small_dir, room_number=room).collect()}
    rows = (lamps.where((F.col("room_number") == room) & (F.col("lamp_location") != "none"))
            .select("timestamp", "reading_id", "lamp_location", "room_state", "lighting_persona", "value").toPandas())
    rows["value"] = rows["value"].fillna(0.0)
    times = sorted(rows["timestamp"].unique())
    assert len(got) == 5 * len(times)
    import pandas as pd
    for t in times[:: max(1, len(times) // 40)]:
        t = pd.Timestamp(t)
        now = rows[rows["timestamp"] == t].sort_values("reading_id")
        ctx = now.iloc[-1]
        occ = ctx["room_state"] if ctx["room_state"] in ("Occupied", "Vacant", "Cleaning") else "Occupied"
        persona = ctx["lighting_persona"] if ctx["lighting_persona"] in L.PERSONA_POLICY else "Unknown"
        for lamp in L.DIMMABLE_LAMPS:
            hist = rows[(rows["lamp_location"] == lamp) & (rows["timestamp"] <= t)]
            cur_rows = now[now["lamp_location"] == lamp]
            cur = float(cur_rows.iloc[-1]["value"]) if len(cur_rows) else 0.0
            m = lambda since: (hist[hist["timestamp"] >= since]["value"].mean() if len(hist[hist["timestamp"] >= since]) else 0.0)
            means = [m(t - pd.Timedelta(hours=1)), m(t - pd.Timedelta(hours=3)), hist["value"].mean() if len(hist) else 0.0]
            r = got[(t.to_pydatetime(), lamp)]
            assert r["current_level"] == pytest.approx(cur)
            assert r["recommended_level"] == _rule(lamp, cur, means, occ, persona), (t, lamp)


def test_monthly_baselines_differ_when_the_dominant_mode_flips(spark):
    # Day 1 is mostly heating (10 rows), day 2 mostly cooling (20 rows): summed daily
    # baselines use 2000 W then 1500 W, the recomputed month uses cooling throughout.
    import datetime as dt
    daily = spark.createDataFrame(
        [(101, dt.date(2024, 1, 1), 5.0, 4.0, 2000.0 * 10 * 5 / 60, 10, 8, 2),
         (101, dt.date(2024, 1, 2), 7.0, 6.0, 1500.0 * 20 * 5 / 60, 20, 3, 15)],
        "room_number int, day date, actual_wh double, ai_wh double, max_wh double, rows long, _heat long, _cool long")
    got = {r["baseline"]: r for r in bt.hvac_monthly_both(daily).collect()}
    assert got["sum_of_daily"]["max_wh"] == pytest.approx((2000.0 * 10 + 1500.0 * 20) * 5 / 60)
    assert got["recomputed"]["max_wh"] == pytest.approx(1500.0 * 30 * 5 / 60)
    assert got["recomputed"]["rows"] == 30 and got["sum_of_daily"]["actual_wh"] == pytest.approx(12.0)
    full = got["recomputed"]["max_wh"]
    assert got["recomputed"]["ai_vs_max_pct"] == pytest.approx(100.0 * (full - 10.0) / full)


def test_lighting_savings_of_a_new_day_equal_a_full_run(spark, small_dir, tmp_path):
    t = Tables(spark, small_dir)
    lamps, out = t.lamps, str(tmp_path / "lighting")
    last = lamps.agg(F.to_date(F.max("timestamp"))).first()[0]
    bt.lighting_savings(lamps.where(F.to_date("timestamp") < F.lit(last)), t.dimmer, out).collect()
    grown = sorted(bt.lighting_savings(lamps, t.dimmer, out).collect(), key=str)
    whole = sorted(bt.lighting_savings(lamps, t.dimmer, str(tmp_path / "whole")).collect(), key=str)
    assert len(grown) == len(whole) > 0
    for a, b in zip(grown, whole):
        assert a[:3] == b[:3] and a[3:] == pytest.approx(b[3:])


def test_late_rows_change_their_days_only(spark, small_dir, tmp_path):
    t, out = Tables(spark, small_dir), str(tmp_path)
    days = [r[0] for r in t.climate.select(F.to_date("timestamp")).distinct().sort(F.to_date("timestamp")).collect()]
    late = (F.to_date("timestamp") == F.lit(days[1])) & (F.col("reading_id") % 3 == 0)

    def report(climate, lamps):
        hvac = bt.stored_hvac(climate, f"{out}/hvac", bt.hvac_hours)
        return sorted(map(str, bt.statement(hvac, bt.stored_lighting_hours(lamps, t.dimmer, f"{out}/lamps"))
                          .selectExpr("system", "scope", "period", "round(actual_wh, 6)", "round(ai_wh, 6)", "round(max_wh, 6)", "records").collect()))

    def runs(name):
        return {r.day: r.n for r in spark.read.parquet(f"{out}/{name}").groupBy("day").agg(F.count_distinct("run").alias("n")).collect()}

    report(t.climate.where(~late), t.lamps.where(~late))
    grown = report(t.climate, t.lamps)
    assert {d for d, n in runs("hvac").items() if n > 1} == {days[1]}
    assert {d for d, n in runs("lamps/hourly").items() if n > 1} == set(days[1:3])  # the day after looks back on it
    assert report(t.climate, t.lamps) == grown and max(runs("hvac").values()) == 2
    out = str(tmp_path / "whole")
    assert report(t.climate, t.lamps) == grown


def test_savings_of_an_interrupted_run_do_not_count(spark, small_dir, tmp_path):
    climate, out = Tables(spark, small_dir).climate, str(tmp_path / "hvac")
    first = bt.hvac_savings(climate, out)
    expected = sorted(first.collect())
    # A run that wrote results but no fingerprints, as if it was lost in between.
    spark.read.parquet(f"{out}/daily").withColumn("run", F.lit("99999999")).withColumn("actual_wh", F.lit(-1.0)).write.mode("append").partitionBy(
        "day", "run").parquet(f"{out}/daily")
    assert sorted(bt.hvac_savings(climate, out).collect()) == expected


def test_a_lighting_replay_moves_readings_by_room_and_time_only(spark, small_dir):
    assert moved_by_reading(bt.lighting_backtest(spark, small_dir)) == 0
    assert moved_by_reading(bt.lighting_monthly_rollup(spark, small_dir)) == 0


def test_stored_savings_read_their_days_without_a_shuffle_by_reading(spark, small_dir):
    tables = Tables(spark, small_dir)
    day = tables.lamps.select(F.to_date(F.min("timestamp"))).first()[0]
    rows = bt.daily(Tables(spark, small_dir), "lamp_readings").on_days([day])
    assert moved_by_reading(rows) == 0
    assert rows.count() == tables.lamps.where(F.to_date("timestamp") == F.lit(day)).count() > 0
