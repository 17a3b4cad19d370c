import pytest
from pyspark.sql import functions as F

from innsight.operators import splits
from innsight.plans import evaluation as ev
from innsight.plans import features as fe
from tests.oracle import assert_same, duck

CASES = [
    (ev.persona_label_frame, ev.PERSONA_LABEL_FRAME_SQL, ["reading_id"]),
    (ev.class_weights, ev.CLASS_WEIGHTS_SQL, ["label"]),
    (ev.chronological_split, ev.CHRONOLOGICAL_SPLIT_SQL, ["reading_id"]),
    (ev.evenly_spaced_sample, ev.EVENLY_SPACED_SAMPLE_SQL, ["reading_id"]),
    (ev.classification_report, ev.CLASSIFICATION_REPORT_SQL, ["class"]),
    (ev.confusion_matrix_job, ev.CONFUSION_MATRIX_SQL, ["actual", "predicted"]),
    (ev.regression_metrics, ev.REGRESSION_METRICS_SQL, None),
    (ev.error_by_group, ev.ERROR_BY_GROUP_SQL, ["group_value"]),
    (ev.report_metric_extraction, ev.REPORT_METRIC_EXTRACTION_SQL, ["report_id", "metric"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["odd_dir", "mid_dir"])
def test_matches_sql(spark, request, which, job, sql, keys):
    d = request.getfixturevalue(which)
    assert_same(job(spark, d), duck(d, sql), keys)


def test_stratified_split_laws(spark, mid_dir):
    windows = fe.lighting_persona_windows(spark, mid_dir)
    a = ev.stratified_split(spark, mid_dir).collect()
    b = ev.stratified_split(spark, mid_dir).collect()
    assert sorted(a) == sorted(b)
    labels = {(r["room_number"], r["window_end"]): r["label"] for r in windows.collect()}
    assert len(a) == len(labels)
    per = {}
    for r in a:
        lab = labels[(r["room_number"], r["window_end"])]
        n, t = per.get(lab, (0, 0))
        per[lab] = (n + 1, t + (r["split"] == "test"))
    if min(n for n, _ in per.values()) < 2:
        total = sum(t for _, t in per.values())
        assert 0.1 * len(a) <= total <= 0.3 * len(a)
    else:
        for lab, (n, t) in per.items():
            assert abs(t - 0.2 * n) <= 1, (lab, n, t)


def test_stratified_split_is_exact_per_class(spark):
    rows = [(i, "A" if i % 3 else "B") for i in range(301)]
    df = spark.createDataFrame(rows, "k long, label string")
    out = splits.stratified(df, "label", ["k"]).collect()
    for lab, n in (("A", 200), ("B", 101)):
        t = sum(1 for r in out if r["label"] == lab and r["split"] == "test")
        assert abs(t - 0.2 * n) <= 1


def test_chronological_three_way_and_single_row(spark):
    import datetime as dt
    rows = [(i, dt.datetime(2024, 1, 1 + i % 20, i % 24)) for i in range(100)]
    df = spark.createDataFrame(rows, "reading_id long, timestamp timestamp_ntz")
    out = splits.chronological(df, ["timestamp", "reading_id"], F.to_date("timestamp"), (0.8, 0.9)).collect()
    counts = {s: sum(1 for r in out if r["split"] == s) for s in ("train", "validation", "test")}
    assert counts == {"train": 80, "validation": 10, "test": 10}
    order = sorted(rows, key=lambda r: (r[1], r[0]))
    train_ids = {r[0] for r in order[:80]}
    assert {r["reading_id"] for r in out if r["split"] == "train"} == train_ids
    one = splits.chronological(df.limit(1), ["timestamp", "reading_id"], F.to_date("timestamp")).collect()
    assert [r["split"] for r in one] == ["train"]


def test_report_metrics_pick_the_right_numbers(spark):
    # Made-up report text for the test.
    body = "\n".join(["Model: m", "              precision    recall  f1-score   support",
                      "          A    0.5000    0.2500    0.3333         4",
                      "    accuracy                        0.7500         8",
                      "   macro avg    0.6000    0.5000    0.4444         8",
                      "Balanced accuracy: 0.6250", "MAE: 1.5", "R2: -0.25", "Energy saving (model): 12.5%"])
    import datetime as dt
    df = spark.createDataFrame([(1, "m", "t", dt.datetime(2024, 1, 1), body)],
                               "report_id long, model_name string, task string, written_at timestamp_ntz, body string")
    got = {r["metric"]: r["value"] for r in ev.report_metrics(df).collect()}
    assert got == {"accuracy": 0.75, "macro_f1": 0.4444, "balanced_accuracy": 0.625, "MAE": 1.5, "R2": -0.25,
                   "saving_model_pct": 12.5}
