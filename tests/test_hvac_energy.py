import pytest
from pyspark.sql import Row

from innsight.functions import hvac as H
from innsight.plans import hvac_energy as he
from tests.oracle import assert_same, duck

CASES = [
    (he.hvac_power_rows, he.HVAC_POWER_ROWS_SQL, ["reading_id"]),
    (he.hvac_energy_by_mode, he.HVAC_ENERGY_BY_MODE_SQL, ["room_number", "mode"]),
    (he.hvac_energy_summary, he.HVAC_ENERGY_SUMMARY_SQL, ["room_number"]),
    (he.hvac_time_share, he.HVAC_TIME_SHARE_SQL, ["room_number", "mode"]),
    (he.hvac_energy_series, he.HVAC_ENERGY_SERIES_SQL, ["room_number", "bucket"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["odd_dir", "mid_dir"])
def test_matches_sql(spark, request, which, job, sql, keys):
    d = request.getfixturevalue(which)
    assert_same(job(spark, d), duck(d, sql), keys)


def test_report_writes_side_tables(spark, small_dir, tmp_path):
    out = str(tmp_path / "report")
    summary = he.hvac_energy_report(spark, small_dir, out_dir=out)
    assert_same(summary, he.hvac_energy_summary(spark, small_dir).toPandas(), ["room_number"])
    for name in ("by_mode", "time_share", "series"):
        assert spark.read.parquet(f"{out}/{name}").count() > 0


def test_power_edge_cases(spark):
    rows = spark.createDataFrame([
        Row(m="heating", rt=None, sp=22.0, ot=10.0, size=None, st="Occupied", pm=1),
        Row(m=" heating", rt=18.0, sp=22.0, ot=10.0, size=None, st="Occupied", pm=1),
        Row(m="cooling", rt=30.0, sp=22.0, ot=40.0, size=100.0, st="VACANT", pm=0),
        Row(m="idle", rt=30.0, sp=22.0, ot=40.0, size=10.0, st=None, pm=None),
    ], "m string, rt double, sp double, ot double, size double, st string, pm int")
    from pyspark.sql import functions as F
    p = [r[0] for r in rows.select(H.hvac_power_w(F.col("m"), F.col("rt"), F.col("sp"), F.col("ot"),
                                                 F.col("size"), F.col("st"), F.col("pm"))).collect()]
    assert p[0] == 0.0
    assert p[1] == pytest.approx(min((420 + 260 * 4 + 32 * 12) * 1.0 * 1.10, 2000))
    assert p[2] == pytest.approx(min((380 + 230 * 8 + 30 * 18) * 1.45 * 0.55, 1500))
    assert p[3] == 0.0


def test_interval_is_half_open(spark, small_dir):
    full = he.hvac_power_rows(spark, small_dir)
    lo = full.agg({"timestamp": "min"}).first()[0]
    part = he.hvac_power_rows(spark, small_dir, start=lo, end=lo.replace(hour=lo.hour + 1))
    assert part.where(f"timestamp = '{lo.replace(hour=lo.hour + 1)}'").count() == 0
    assert part.count() > 0
