"""Model training, evaluation and batch scoring on ``pyspark.ml``.

Every trainer builds its labelled frame with the feature jobs, splits it
with the exact split operators, fits one ``Pipeline`` (median imputation and
scaling of numeric features, indexing of categorical ones, a tree ensemble),
returns one row per test row with the prediction and class probabilities,
and saves the fitted pipeline with a metadata row and test metrics.
Tree ensembles train in parallel on the executors; nothing is collected.
"""

from __future__ import annotations

import functools
import json

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import (Imputer, IndexToString, StandardScaler, StringIndexer, VectorAssembler,
                                VectorSizeHint)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.functions import features as X
from innsight.functions import hvac as H
from innsight.functions import lighting as L
from innsight.operators import asof, ranking, splits
from innsight.plans import evaluation as E
from innsight.plans import features as FP
from innsight.plans import requests as RQ
from innsight.session import materialize, run_dir
from innsight.sources.tables import Tables

SEED = 42
FOLDS = 5
TRAIN, TEST = splits.TRAIN, splits.TEST
LABEL_INDEX = "_label_idx"
IMPUTED, INDEXED = "_imp_", "_idx_"


class NoTrainingRows(ValueError):
    """There is nothing to learn from."""


def _stages(numeric: list[str], categorical: list[str], vector_cols: dict[str, int] | None = None):
    imputed = [IMPUTED + c for c in numeric]
    vector_cols = vector_cols or {}
    stages = [VectorSizeHint(inputCol=c, size=n, handleInvalid="error") for c, n in vector_cols.items()]
    if numeric:
        stages.append(Imputer(strategy="median", inputCols=numeric, outputCols=imputed))
    indexed = [INDEXED + c for c in categorical]
    stages += [StringIndexer(inputCol=c, outputCol=i, handleInvalid="keep") for c, i in zip(categorical, indexed)]
    stages.append(VectorAssembler(inputCols=imputed + indexed + list(vector_cols), outputCol="_raw",
                                  handleInvalid="keep"))
    stages.append(StandardScaler(inputCol="_raw", outputCol="_features", withMean=False, withStd=True))
    return stages


def feature_of(column: str) -> str:
    """The feature that a prepared column stands for."""
    return column.removeprefix(IMPUTED).removeprefix(INDEXED)


def _forest_classifier(weight: str | None, trees: int = 40, depth: int = 10):
    kw = {"weightCol": weight} if weight else {}
    return RandomForestClassifier(featuresCol="_features", labelCol=LABEL_INDEX, numTrees=trees, maxDepth=depth,
                                  maxBins=64, seed=SEED, **kw)


def fit_classifier(train: DataFrame, label: str, numeric: list[str], categorical: list[str],
                   weight: str | None = None, vector_cols: dict[str, int] | None = None) -> PipelineModel:
    if train.isEmpty():
        raise NoTrainingRows(label)
    label_idx = StringIndexer(inputCol=label, outputCol=LABEL_INDEX, handleInvalid="error")
    stages = [label_idx] + _stages(numeric, categorical, vector_cols) + [_forest_classifier(weight)]
    return Pipeline(stages=stages).fit(train)


def classes_of(model: PipelineModel) -> list[str]:
    return list(model.stages[0].labels)


def predict_classes(model: PipelineModel, rows: DataFrame, keep: list[str]) -> DataFrame:
    """Prediction, class-probability map and confidence for each row."""
    classes = classes_of(model)
    # The first stage numbers the labels, which rows to predict may lack or have new ones of.
    scored = PipelineModel(model.stages[1:]).transform(rows)
    probs = vector_to_array("probability")
    names = F.array(*[F.lit(c) for c in classes])
    to_label = IndexToString(inputCol="prediction", outputCol="_pred", labels=classes)
    scored = to_label.transform(scored)
    return scored.select(*keep, F.col("_pred").alias("prediction"),
                         F.map_from_arrays(names, probs).alias("probabilities"),
                         F.array_max(probs).alias("confidence"))


def fit_regressor(train: DataFrame, label: str, numeric: list[str], categorical: list[str],
                  trees: int = 30, depth: int = 10, vector_cols: dict[str, int] | None = None) -> PipelineModel:
    if train.isEmpty():
        raise NoTrainingRows(label)
    reg = RandomForestRegressor(featuresCol="_features", labelCol=label, numTrees=trees, maxDepth=depth, maxBins=64,
                                seed=SEED)
    return Pipeline(stages=_stages(numeric, categorical, vector_cols) + [reg]).fit(train)


def save(model: PipelineModel, out_dir: str, metadata: dict, metrics: DataFrame | None = None) -> None:
    """Persist the fitted pipeline, one JSON metadata row and the test metrics."""
    model.write().save(f"{out_dir}/model")
    spark = metrics.sparkSession if metrics is not None else SparkSession.getActiveSession()
    spark.createDataFrame([(json.dumps(metadata, default=str),)], "metadata string") \
        .write.text(f"{out_dir}/metadata")
    if metrics is not None:
        metrics.write.parquet(f"{out_dir}/metrics")


# ---- occupancy ----------------------------------------------------------------------

OCCUPANCY_NUMERIC = ["pir_motion", "motion_mean_1h", "motion_sum_1h", "guests", "active_guest", "hour_sin",
                     "hour_cos", "dow_sin", "dow_cos", "price_per_night"]
OCCUPANCY_CATEGORICAL = ["current_state"]


def occupancy_frame(motion: DataFrame, bookings: DataFrame, labelled: bool = True) -> DataFrame:
    state = X.text_or_unknown(F.col("room_state")).alias("current_state")
    return FP.occupancy_rows(motion, bookings, labelled=labelled, more=(state,)).withColumn("motion_sum_1h", F.col("motion_sum_1h").cast("double"))


def train_occupancy(motion: DataFrame, bookings: DataFrame, out_dir: str) -> DataFrame:
    """Room state one hour ahead; chronological 80/20 split; classes weighted by frequency."""
    frame = occupancy_frame(motion, bookings)
    split = splits.chronological(frame, ["timestamp", "reading_id"], F.to_date("timestamp"))
    train = split.where(F.col("split") == TRAIN)
    test = split.where(F.col("split") == TEST)
    w = E.weights(train).select("label", "weight")
    model = fit_classifier(train.join(F.broadcast(w), "label"), "label", OCCUPANCY_NUMERIC,
                           OCCUPANCY_CATEGORICAL, weight="weight")
    out = predict_classes(model, test, ["reading_id", "label"])
    pairs = out.select(F.col("label").alias("actual"), F.col("prediction").alias("predicted"))
    report = E.report(pairs)
    save(model, out_dir, {"task": "occupancy", "classes": classes_of(model),
                          "features": OCCUPANCY_NUMERIC + OCCUPANCY_CATEGORICAL,
                          "train_rows": train.count(), "test_rows": test.count()}, report)
    labels = sorted(r[0] for r in pairs.select(F.explode(F.array("actual", "predicted"))).distinct().collect())
    E.confusion_matrix(pairs, labels).write.parquet(f"{out_dir}/confusion_matrix")
    return out.select("reading_id", "label", "prediction", "probabilities")


# ---- lighting persona ---------------------------------------------------------------

def _window_numeric(windows: DataFrame) -> list[str]:
    return [c for c in windows.columns if c not in ("room_number", "window_end", "label", "split")]


def train_lighting_persona(lamps: DataFrame, out_dir: str) -> DataFrame:
    """Dominant lighting persona of four-hour windows; stratified 80/20 split (seed 42)."""
    windows = FP.persona_windows(lamps, 60)
    numeric = _window_numeric(windows)
    split = splits.stratified(windows, "label", ["room_number", "window_end"], 0.2, SEED)
    train, test = split.where(F.col("split") == TRAIN), split.where(F.col("split") == TEST)
    model = fit_classifier(train, "label", numeric, [])
    out = predict_classes(model, test, ["room_number", "window_end", "label"])
    pairs = out.select(F.col("label").alias("actual"), F.col("prediction").alias("predicted"))
    save(model, out_dir, {"task": "lighting_persona", "classes": classes_of(model), "features": numeric},
         E.report(pairs))
    classes = classes_of(model)
    E.confusion_matrix(pairs, classes).write.parquet(f"{out_dir}/confusion_matrix")
    return out.select("room_number", "window_end", "label", "prediction", "probabilities")


# ---- climate persona ----------------------------------------------------------------

CLIMATE_NUMERIC = ["floor_s", "size_s", "outside_s", "room_s", "setpoint_s", "ideal_s", "temp_err_s",
                   "comfort_err_s", "pir", "has_guest", "hour_sin", "hour_cos", "dow_sin", "dow_cos"]
CLIMATE_CATEGORICAL = ["facade", "room_type", "hvac_mode", "occupant_state", "pir_persona", "room_state"]


def train_climate_persona(climate: DataFrame, out_dir: str) -> DataFrame:
    """Temperature persona per sample; time-quantile split, stratified when a class misses the test side."""
    frame = E.with_common_labels(FP.climate_features(climate, "timestamp"))
    split = splits.time_quantile_split(frame, "timestamp", 0.8)
    missing = (split.where(F.col("split") == TRAIN).select("label").distinct()
               .join(split.where(F.col("split") == TEST).select("label").distinct(), "label", "left_anti"))
    if missing.limit(1).count() > 0:
        split = splits.stratified(frame, "label", ["reading_id"], 0.2, SEED)
    train, test = split.where(F.col("split") == TRAIN), split.where(F.col("split") == TEST)
    model = fit_classifier(train, "label", CLIMATE_NUMERIC, CLIMATE_CATEGORICAL)
    out = predict_classes(model, test, ["reading_id", "label"])
    report = E.report(out.select(F.col("label").alias("actual"), F.col("prediction").alias("predicted")))
    save(model, out_dir, {"task": "temperature_persona", "classes": classes_of(model)}, report)
    return out.select("reading_id", "label", "prediction", "probabilities")


def room_folds(rows: DataFrame, folds: int = FOLDS) -> DataFrame:
    """The rooms of ``rows`` with their ``fold``; folds differ by one room at most, and fewer rooms have one each."""
    rooms = rows.select("room_number").distinct().withColumn("drawn", F.xxhash64(F.lit(SEED), "room_number"))
    placed = ranking.sorted_positions(rooms, [], ["drawn", "room_number"], "place")
    return placed.select("room_number", ((F.col("place") - 1) % folds).cast("int").alias("fold"))


def validate_unseen_rooms(climate: DataFrame, out_dir: str) -> DataFrame | None:
    """Temperature persona of each sample, predicted by a model that never saw its room; None with fewer than two rooms.

    Accuracy and balanced accuracy are written for each room and in total.
    """
    frame = E.with_common_labels(FP.climate_features(climate, "room_number"))
    rows = materialize(frame.join(room_folds(frame), "room_number"))
    folds = sorted(r[0] for r in rows.select("fold").distinct().collect())
    if len(folds) < 2:
        return None
    parts = []
    for fold in folds:
        model = fit_classifier(rows.where(F.col("fold") != fold), "label", CLIMATE_NUMERIC, CLIMATE_CATEGORICAL)
        parts.append(predict_classes(model, rows.where(F.col("fold") == fold), ["reading_id", "room_number", "fold", "label"]))
    out = materialize(functools.reduce(DataFrame.unionByName, parts).drop("confidence"))
    hit = F.avg((F.col("label") == F.col("prediction")).cast("double"))
    recalls = out.withColumn("room", F.explode(F.array("room_number", F.lit(None)))).groupBy("room", "label").agg(hit.alias("recall"), F.count("*").alias("n"))
    recalls.groupBy("room").agg((F.sum(F.col("recall") * F.col("n")) / F.sum("n")).alias("accuracy"), F.avg("recall").alias("balanced_accuracy"),
                                F.sum("n").alias("rows")).write.parquet(f"{out_dir}/accuracy")
    return out


def train_sequence_persona(climate: DataFrame, out_dir: str, length: int = 24) -> DataFrame:
    """Temperature persona from fixed-length climate sequences, flattened to one vector."""
    seqs = FP.sequences(climate, length, 1).where(F.col("label") != X.UNKNOWN)
    seqs = seqs.withColumn("seq", array_to_vector(F.flatten("features")))
    split = splits.chronological(seqs, ["end_ts", "end_reading_id"], F.to_date("end_ts"))
    train, test = split.where(F.col("split") == TRAIN), split.where(F.col("split") == TEST)
    model = fit_classifier(train, "label", [], [], vector_cols={"seq": 3 * length})
    out = predict_classes(model, test, ["end_reading_id", "label"])
    report = E.report(out.select(F.col("label").alias("actual"), F.col("prediction").alias("predicted")))
    save(model, out_dir, {"task": "temperature_persona_sequence", "classes": classes_of(model),
                          "sequence_length": length}, report)
    return out.select("end_reading_id", "label", "prediction", "probabilities")


# ---- regressors -------------------------------------------------------------------

LAMP_NUMERIC = ["value_s", "pir", "occupants_s", "actors_s", "hurry_morning", "lazy_day", "forgetful", "hour_sin",
                "hour_cos", "dow_sin", "dow_cos", "lamp_mean_1h", "lamp_mean_3h", "room_mean_24h"]
LAMP_CATEGORICAL = ["lamp_location", "reservation_active", "occupancy", "persona"]


def _regression_metrics(out: DataFrame, train_mean: float) -> DataFrame:
    """Errors of the test rows; R2 is 0 if all their targets are equal."""
    err = F.col("prediction") - F.col("target")
    spread = F.var_pop("target") * F.count(F.lit(1))
    return out.agg(F.avg(F.abs(err)).alias("mae"), F.sqrt(F.avg(err * err)).alias("rmse"),
                   F.when(spread > 0, 1 - F.sum(err * err) / spread).otherwise(0.0).alias("r2"),
                   F.avg(F.abs(F.lit(train_mean) - F.col("target"))).alias("mean_baseline_mae"),
                   F.count(F.lit(1)).alias("rows"))


def lamp_level_frame(lamps: DataFrame, *more: Column | str, across_lamps: bool = True, margin: int = 0) -> DataFrame:
    """Features and energy-saving ``target`` level of every lamp reading (other arguments as in ``features.lamp_features``)."""
    return FP.lamp_features(
        lamps, "lamp_mean_1h", "lamp_mean_3h", "room_mean_24h", F.col("recommended_level").alias("target"), "timestamp", "room_number",
        F.col("lamp_location").alias("_lamp"), F.coalesce("value", F.lit(0.0)).alias("_value"), *more, across_lamps=across_lamps, margin=margin)


def lamp_prediction() -> Column:
    """A lamp model's prediction as a level: a whole number in 0..80."""
    return X.clamp(F.rint(F.col("prediction")), 0.0, L.LEVEL_MAX)


def evaluate_lamp_level(split: DataFrame, key: str, dimmer_levels: DataFrame, out_dir: str, task: str,
                        numeric: list[str], vector_cols: dict[str, int] | None = None) -> DataFrame:
    """Fit on the training rows, predict the test rows, save model, errors and energy savings."""
    train, test = split.where(F.col("split") == TRAIN), split.where(F.col("split") == TEST)
    model = fit_regressor(train, "target", numeric, LAMP_CATEGORICAL, vector_cols=vector_cols)
    out = model.transform(test).withColumn("prediction", lamp_prediction()).select(key, "target", "prediction", "_lamp", "_value")
    train_mean = train.agg(F.avg("target")).first()[0]
    lookup = L.watts_lookup(dimmer_levels)
    energy = out
    for level, name in (("_value", "_cur"), ("target", "_tgt"), ("prediction", "_mdl")):
        energy = L.with_level_energy(energy, lookup, "_lamp", level, name)
    save(model, out_dir, {"task": task, "features": numeric + LAMP_CATEGORICAL + list(vector_cols or {})},
         _regression_metrics(out, train_mean))
    _savings(energy, F.col("_cur"), F.col("_tgt"), F.col("_mdl")).write.parquet(f"{out_dir}/energy_saving")
    return out.select(key, "target", "prediction")


def _savings(rows: DataFrame, current: Column, target: Column, model: Column) -> DataFrame:
    """Share of the current energy that the targets and the model's predictions save."""
    sums = rows.agg(F.sum(current).alias("c"), F.sum(target).alias("t"), F.sum(model).alias("m"))
    pct = lambda x: F.when(F.col("c") == 0, 0.0).otherwise(100.0 * (F.col("c") - F.col(x)) / F.col("c"))
    return sums.select(pct("t").alias("saving_target_pct"), pct("m").alias("saving_model_pct"))


def train_lamp_level(lamps: DataFrame, dimmer_levels: DataFrame, out_dir: str) -> DataFrame:
    """Energy-saving lamp level; chronological 80/20 split; prediction rounded and clipped to 0..80."""
    split = splits.chronological(lamp_level_frame(lamps), ["timestamp", "reading_id"], F.to_date("timestamp"))
    return evaluate_lamp_level(split, "reading_id", dimmer_levels, out_dir, "lighting_level", LAMP_NUMERIC)


SETPOINT_CATEGORICAL = CLIMATE_CATEGORICAL + ["occupancy", "persona"]


def setpoint_frame(climate: DataFrame) -> DataFrame:
    """Features and energy-saving ``target`` setpoint of every climate reading."""
    rows = FP.setpoint_targets(climate, keep=[c for c in climate.columns if c != "reading_id"])
    known = [F.coalesce(c, F.lit(0.0)).alias(a) for c, a in
             (("room_temp", "_room"), ("outside_temp", "_out"), ("size_m2", "_size"), ("setpoint", "_setpoint"))]
    return FP.climate_features(
        rows, "room_number", "timestamp", X.text_or_unknown(F.col("room_state")).alias("occupancy"),
        X.text_or_unknown(F.col("ac_persona")).alias("persona"), *known, F.col("room_state").alias("_state"),
        F.col("pir_motion").alias("_pir"), F.col("recommended_setpoint").alias("target"), "current_power_w", "target_power_w",
        "current_energy_mode").drop("label")


def power_at(mode: Column, setpoint: Column) -> Column:
    """Power of a ``setpoint_frame`` row's room in another mode and at another setpoint."""
    return H.hvac_power_w(mode, F.col("_room"), setpoint, F.col("_out"), F.col("_size"), F.col("_state"), F.col("_pir"))


def evaluate_setpoint(split: DataFrame, key: str, out_dir: str, task: str, numeric: list[str],
                      vector_cols: dict[str, int] | None = None) -> DataFrame:
    """Fit on the training rows, predict the test rows, save model, predictions, errors and energy savings."""
    train, test = split.where(F.col("split") == TRAIN), split.where(F.col("split") == TEST)
    model = fit_regressor(train, "target", numeric, SETPOINT_CATEGORICAL, vector_cols=vector_cols)
    lo, hi = H.TARGET_SETPOINT_RANGE
    out = model.transform(test).withColumn("prediction", H.half_step(X.clamp(F.col("prediction"), lo, hi)))
    train_mean = train.agg(F.avg("target")).first()[0]
    mode = H.candidate_mode(F.col("current_energy_mode"), F.col("_room"), F.col("prediction"))
    _savings(out, F.col("current_power_w"), F.col("target_power_w"), power_at(mode, F.col("prediction"))) \
        .write.parquet(f"{out_dir}/energy_saving")
    save(model, out_dir, {"task": task, "features": numeric + SETPOINT_CATEGORICAL + list(vector_cols or {})},
         _regression_metrics(out, train_mean))
    out.select(key, "target", "prediction").write.parquet(f"{out_dir}/predictions")
    return out.select(key, "target", "prediction")


def train_setpoint(climate: DataFrame, out_dir: str) -> DataFrame:
    """Energy-saving setpoint; chronological split; prediction clipped to 14..28 on the 0.5 grid."""
    split = splits.chronological(setpoint_frame(climate), ["timestamp", "reading_id"], F.to_date("timestamp"))
    return evaluate_setpoint(split, "reading_id", out_dir, "setpoint", CLIMATE_NUMERIC)


# ---- serving features ------------------------------------------------------------------

def request_occupancy_features(requests: DataFrame, motion: DataFrame, bookings: DataFrame) -> DataFrame:
    """Occupancy model features of each request: those of the room's latest motion
    sample in the request's window."""
    feats = occupancy_frame(motion, bookings, labelled=False).drop("label")
    rows = motion.select("reading_id", "room_number", "timestamp")
    hist = asof.request_history(requests, rows, RQ.DEFAULT_LOOKBACK_H)
    latest = hist.groupBy("request_id").agg(F.max_by("reading_id", F.struct("timestamp", "reading_id"))
                                            .alias("reading_id"))
    return latest.join(feats.drop("room_number", "timestamp"), "reading_id")


# ---- jobs over a data folder ------------------------------------------------------

def occupancy_classifier(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    return train_occupancy(t.motion, t.bookings, out_dir or run_dir(spark, "occupancy_classifier"))


def lighting_persona_classifier(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return train_lighting_persona(Tables(spark, data_dir).lamps, out_dir or run_dir(spark, "lighting_persona"))


def climate_persona_classifier(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return train_climate_persona(Tables(spark, data_dir).climate, out_dir or run_dir(spark, "climate_persona"))


def sequence_persona_classifier(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return train_sequence_persona(Tables(spark, data_dir).climate, out_dir or run_dir(spark, "sequence_persona"))


def lamp_level_regressor(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    return train_lamp_level(t.lamps_with_copies, t.dimmer, out_dir or run_dir(spark, "lamp_level"))


def setpoint_regressor(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return train_setpoint(Tables(spark, data_dir).climate, out_dir or run_dir(spark, "setpoint"))


def unseen_room_validation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """How well temperature personas are recognised in rooms that a model never saw."""
    found = validate_unseen_rooms(Tables(spark, data_dir).climate, out_dir or run_dir(spark, "unseen_rooms"))
    columns = "reading_id bigint, room_number int, fold int, label string, prediction string, probabilities map<string,double>"
    return spark.createDataFrame([], columns) if found is None else found
