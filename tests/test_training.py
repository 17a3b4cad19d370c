import collections

import pytest
from pyspark.sql import functions as F

from innsight.operators import splits
from innsight.plans import features as FP
from innsight.plans import training as T
from innsight.sources.tables import Tables


def _check_distribution(rows):
    for r in rows:
        p = r["probabilities"]
        assert all(0 <= v <= 1 for v in p.values())
        assert abs(sum(p.values()) - 1) < 1e-6
        assert p[r["prediction"]] >= max(p.values()) - 1e-12


def _majority_share(train_labels, test_labels):
    top = collections.Counter(train_labels).most_common(1)[0][0]
    return sum(1 for x in test_labels if x == top) / len(test_labels)


def test_occupancy_classifier_laws(spark, mid_dir, tmp_path):
    t = Tables(spark, mid_dir)
    out = T.occupancy_classifier(spark, mid_dir, out_dir=str(tmp_path / "occ")).collect()
    frame = T.occupancy_frame(t.motion, t.bookings)
    split = splits.chronological(frame, ["timestamp", "reading_id"], F.to_date("timestamp")).collect()
    test_ids = sorted(r["reading_id"] for r in split if r["split"] == "test")
    assert sorted(r["reading_id"] for r in out) == test_ids
    _check_distribution(out)
    acc = sum(r["label"] == r["prediction"] for r in out) / len(out)
    assert acc >= _majority_share([r["label"] for r in split if r["split"] == "train"], [r["label"] for r in out])
    assert spark.read.text(str(tmp_path / "occ" / "metadata")).count() == 1
    matrix = spark.read.parquet(str(tmp_path / "occ" / "confusion_matrix"))
    assert matrix.agg(F.sum("count")).first()[0] == len(out)


def _macro_f1(pairs):
    classes = {a for a, _ in pairs} | {p for _, p in pairs}
    f1s = []
    for c in classes:
        tp = sum(1 for a, p in pairs if a == c and p == c)
        fp = sum(1 for a, p in pairs if a != c and p == c)
        fn = sum(1 for a, p in pairs if a == c and p != c)
        pr = tp / (tp + fp) if tp + fp else 0.0
        rc = tp / (tp + fn) if tp + fn else 0.0
        f1s.append(2 * pr * rc / (pr + rc) if pr + rc else 0.0)
    return sum(f1s) / len(f1s)


def test_lighting_persona_classifier_laws(spark, mid_dir, tmp_path):
    out = T.lighting_persona_classifier(spark, mid_dir, out_dir=str(tmp_path / "lp")).collect()
    _check_distribution(out)
    windows = FP.persona_windows(Tables(spark, mid_dir).lamps)
    split = splits.stratified(windows, "label", ["room_number", "window_end"]).collect()
    assert len(out) == sum(r["split"] == "test" for r in split)
    top = collections.Counter(r["label"] for r in split if r["split"] == "train").most_common(1)[0][0]
    model = _macro_f1([(r["label"], r["prediction"]) for r in out])
    base = _macro_f1([(r["label"], top) for r in out])
    assert model >= base


def test_climate_persona_classifier_laws(spark, mid_dir, tmp_path):
    out = T.climate_persona_classifier(spark, mid_dir, out_dir=str(tmp_path / "cp")).collect()
    _check_distribution(out)
    labels = {r["label"] for r in out}
    recalls = [sum(1 for r in out if r["label"] == c and r["prediction"] == c) / sum(1 for r in out if r["label"] == c)
               for c in labels]
    k = len(next(iter(out))["probabilities"])
    assert sum(recalls) / len(recalls) >= 1 / k


def test_sequence_persona_classifier_laws(spark, mid_dir, tmp_path):
    out = T.sequence_persona_classifier(spark, mid_dir, out_dir=str(tmp_path / "sp")).collect()
    _check_distribution(out)
    seqs = FP.sequences(Tables(spark, mid_dir).climate).where("label <> 'Unknown'")
    split = splits.chronological(seqs, ["end_ts", "end_reading_id"], F.to_date("end_ts")).collect()
    assert sorted(r["end_reading_id"] for r in out) == sorted(r["end_reading_id"] for r in split if r["split"] == "test")
    acc = sum(r["label"] == r["prediction"] for r in out) / len(out)
    assert acc >= _majority_share([r["label"] for r in split if r["split"] == "train"], [r["label"] for r in out])


def test_regressors_laws(spark, mid_dir, tmp_path):
    lamp = T.lamp_level_regressor(spark, mid_dir, out_dir=str(tmp_path / "ll")).collect()
    assert all(r["prediction"] == round(r["prediction"]) and 0 <= r["prediction"] <= 80 for r in lamp)
    metrics = spark.read.parquet(str(tmp_path / "ll" / "metrics")).first()
    assert metrics["mae"] <= metrics["mean_baseline_mae"]
    assert spark.read.parquet(str(tmp_path / "ll" / "energy_saving")).count() == 1
    sp = T.setpoint_regressor(spark, mid_dir, out_dir=str(tmp_path / "sp")).collect()
    assert all(14 <= r["prediction"] <= 28 and (r["prediction"] * 2) == round(r["prediction"] * 2) for r in sp)
    metrics = spark.read.parquet(str(tmp_path / "sp" / "metrics")).first()
    assert metrics["mae"] <= metrics["mean_baseline_mae"]


def test_serving_features_reach_the_newest_samples(spark, mid_dir):
    t = Tables(spark, mid_dir)
    last = t.motion.groupBy("room_number").agg(F.max_by("reading_id", F.struct("timestamp", "reading_id")).alias("reading_id"))
    rows = T.occupancy_frame(t.motion, t.bookings, labelled=False)
    assert last.join(rows, "reading_id", "left_anti").count() == 0
    assert rows.count() == t.motion.count()


def test_regression_metrics_of_equal_targets(spark):
    rows = spark.createDataFrame([(20.0, 21.0), (20.0, 19.0)], "target double, prediction double")
    found = T._regression_metrics(rows, 20.0).first()
    assert (found["r2"], found["mae"], found["rows"]) == (0.0, 1.0, 2)


def test_rooms_are_predicted_by_models_that_never_saw_them(spark, mid_dir, tmp_path):
    rows = T.unseen_room_validation(spark, mid_dir, out_dir=str(tmp_path)).collect()
    frame = T.E.label_frame(Tables(spark, mid_dir).climate)
    assert sorted(r["reading_id"] for r in rows) == sorted(r["reading_id"] for r in frame.collect())
    _check_distribution(rows)
    folds = collections.defaultdict(set)
    for r in rows:
        folds[r["fold"]].add(r["room_number"])
    assert len({room for own in folds.values() for room in own}) == sum(map(len, folds.values())) == len(folds) == 3
    total = spark.read.parquet(str(tmp_path / "accuracy")).where("room IS NULL").first()
    assert total["accuracy"] == pytest.approx(sum(r["label"] == r["prediction"] for r in rows) / len(rows)) and total["rows"] == len(rows)


def test_room_folds_are_even(spark):
    sizes = collections.Counter(r["fold"] for r in T.room_folds(spark.range(23).selectExpr("CAST(id AS INT) AS room_number")).collect())
    assert sorted(sizes.values()) == [4, 4, 5, 5, 5]


def test_one_room_cannot_be_validated(spark, mid_dir, tmp_path):
    climate = Tables(spark, mid_dir).climate
    room = climate.first()["room_number"]
    assert T.validate_unseen_rooms(climate.where(F.col("room_number") == room), str(tmp_path)) is None
