"""Training frames, splits and evaluation reports.

Metrics are computed from a confusion table aggregated on the executors
(one row per (actual, predicted) pair of labels), so only label-sized data
is ever combined; nothing is collected row by row.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from innsight.functions import features as X
from innsight.functions import scores as S
from innsight.operators import ranking, splits, timewindows
from innsight.plans import features as feature_plans
from innsight.plans import requests as request_plans
from innsight.plans.features import _SETPOINT_TARGETS_SQL
from innsight.session import run_dir
from innsight.sources.tables import CLEAN_CLIMATE_SQL, CLEAN_MOTION_SQL, Tables, with_clean

MIN_CLASS_ROWS = 25
OCCUPANCY_LABELS = ("Occupied", "Vacant", "Cleaning")
FORECAST_HORIZON = 12
CONFIDENCE_STEPS = range(0, 100, 5)


# ---- label frames, weights and splits ---------------------------------------------

def with_common_labels(rows: DataFrame, min_rows: int = MIN_CLASS_ROWS) -> DataFrame:
    """Rows with a known ``label`` that at least ``min_rows`` rows have."""
    rows = rows.where(F.col("label") != X.UNKNOWN)
    common = rows.groupBy("label").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_rows)
    return rows.join(common.select("label"), "label", "left_semi")


def label_frame(climate: DataFrame, min_rows: int = MIN_CLASS_ROWS) -> DataFrame:
    """Climate rows with a cleaned persona label; unknown labels and rare classes removed."""
    rows = climate.select("reading_id", "room_number", "timestamp", X.clean_label(F.col("ac_persona")).alias("label"))
    return with_common_labels(rows, min_rows)


def weights(labelled: DataFrame, label: str = "label") -> DataFrame:
    """n per class, weight = N / (K * max(n, 1)) and weight / mean weight."""
    counts = labelled.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    # One row per class: the windows below run over the small class table only.
    all_rows = Window.partitionBy()
    w = F.sum("n").over(all_rows) / (F.count(F.lit(1)).over(all_rows) * F.greatest(F.col("n"), F.lit(1)))
    out = counts.withColumn("weight", w)
    return out.withColumn("weight_norm", F.col("weight") / F.avg("weight").over(all_rows)).select(
        F.col(label).alias("label"), "n", "weight", "weight_norm")


# ---- persistence forecast and classification metrics -----------------------------

def persistence_pairs(motion: DataFrame, horizon: int = FORECAST_HORIZON) -> DataFrame:
    """(actual, predicted): the room state ``horizon`` samples later versus now."""
    rows = motion.select("reading_id", "room_number", "timestamp", "room_state")
    rows = ranking.two_level_rank(rows, ["room_number"], [F.to_date("timestamp")], ["timestamp", "reading_id"])
    rows = ranking.blocked_rows_window(rows, ["room_number"], "rn", {
        "actual": lambda w: F.lead("room_state", horizon).over(w)}, lookahead_rows=horizon)
    return (rows.where(F.col("actual").isNotNull() & F.col("room_state").isNotNull())
            .select("actual", F.col("room_state").alias("predicted")))


def confusion_counts(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("actual", "predicted").agg(F.count(F.lit(1)).alias("count"))


def _safe_div(a: Column, b: Column) -> Column:
    return F.when(b == 0, 0.0).otherwise(a / b)


def report(pairs: DataFrame) -> DataFrame:
    """Per-class precision, recall, F1, support plus accuracy, macro, weighted and
    balanced-accuracy rows.

    One lineage: every confusion cell counts once for its actual class and once
    for its predicted class, the per-class table (one row per label) is then
    folded by one global aggregate that also emits the summary rows, so the
    pairs are computed once and never joined back.
    """
    cm = confusion_counts(pairs)
    zero = F.lit(0).cast("bigint")
    roles = cm.select(F.inline(F.array(
        F.struct(F.col("actual").alias("class"), F.col("count").alias("support"), zero.alias("predicted_n"),
                 F.when(F.col("actual") == F.col("predicted"), F.col("count")).otherwise(zero).alias("tp")),
        F.struct(F.col("predicted").alias("class"), zero.alias("support"), F.col("count").alias("predicted_n"),
                 zero.alias("tp")))))
    per = roles.groupBy("class").agg(*[F.sum(c).alias(c) for c in ("support", "predicted_n", "tp")])
    p = _safe_div(F.col("tp"), F.col("predicted_n"))
    r = _safe_div(F.col("tp"), F.col("support"))
    per = per.select("class", p.alias("precision"), r.alias("recall"), "support", "tp")
    per = per.withColumn("f1", _safe_div(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")))

    def row(name, p_, r_, f_, n_):
        return F.struct(name.alias("class"), p_.alias("precision"), r_.alias("recall"), f_.alias("f1"),
                        n_.alias("support"))

    totals = per.agg(
        F.collect_list(row(F.col("class"), F.col("precision"), F.col("recall"), F.col("f1"), F.col("support")))
        .alias("classes"),
        F.sum("tp").alias("tp"),
        F.sum("support").alias("n"), F.avg("precision").alias("mp"), F.avg("recall").alias("mr"),
        F.avg("f1").alias("mf"),
        _safe_div(F.sum(F.col("precision") * F.col("support")), F.sum("support")).alias("wp"),
        _safe_div(F.sum(F.col("recall") * F.col("support")), F.sum("support")).alias("wr"),
        _safe_div(F.sum(F.col("f1") * F.col("support")), F.sum("support")).alias("wf"),
        F.avg(F.when(F.col("support") > 0, F.col("recall"))).alias("ba"))
    accuracy = _safe_div(F.coalesce(F.col("tp"), F.lit(0)), F.col("n"))
    n = F.col("n")
    summary = F.array(
        row(F.lit("accuracy"), accuracy, accuracy, accuracy, n),
        row(F.lit("macro avg"), F.col("mp"), F.col("mr"), F.col("mf"), n),
        row(F.lit("weighted avg"), F.col("wp"), F.col("wr"), F.col("wf"), n),
        row(F.lit("balanced accuracy"), F.col("ba"), F.col("ba"), F.col("ba"), n))
    return totals.select(F.inline(F.concat(F.col("classes"), summary)))


def confusion_matrix(pairs: DataFrame, labels=OCCUPANCY_LABELS) -> DataFrame:
    """All label pairs of a fixed list with counts and row-normalised percentages."""
    spark = pairs.sparkSession
    grid = spark.createDataFrame([(a, p) for a in labels for p in labels], "actual string, predicted string")
    cm = confusion_counts(pairs.where(F.col("actual").isin(*labels) & F.col("predicted").isin(*labels)))
    full = grid.join(cm, ["actual", "predicted"], "left").fillna(0, ["count"])
    row_tot = full.groupBy("actual").agg(F.sum("count").alias("_row"))
    return (full.join(row_tot, "actual")
            .select("actual", "predicted", F.col("count").cast("bigint").alias("count"),
                    _safe_div(100.0 * F.col("count"), F.col("_row")).alias("row_pct")))


# ---- regression metrics -----------------------------------------------------------

def setpoint_pairs(climate: DataFrame) -> DataFrame:
    pairs = feature_plans.setpoint_targets(climate, keep=["room_number", "room_type", "timestamp", "setpoint"])
    return pairs.withColumns({"prediction": F.coalesce("setpoint", F.lit(0.0)), "target": F.col("recommended_setpoint")}).drop("setpoint")


def regression_report(pairs: DataFrame) -> DataFrame:
    err = F.col("prediction") - F.col("target")
    agg = pairs.agg(
        F.count(F.lit(1)).alias("rows"), F.avg(F.abs(err)).alias("mae"), F.sqrt(F.avg(err * err)).alias("rmse"),
        F.sum(err * err).alias("_ss_res"), (F.var_pop("target") * F.count(F.lit(1))).alias("_ss_tot"),
        F.avg("target").alias("mean_target"), F.avg("prediction").alias("mean_prediction"),
        F.sum("current_power_w").alias("current_energy"), F.sum("target_power_w").alias("target_energy"),
        F.avg("target_comfort_gap_c").alias("mean_comfort_gap"))
    return agg.select(
        "rows", "mae", "rmse",
        F.when(F.coalesce(F.col("_ss_tot"), F.lit(0.0)) == 0, 0.0)
        .otherwise(1 - F.col("_ss_res") / F.col("_ss_tot")).alias("r2"),
        "mean_target", "mean_prediction", "current_energy", "target_energy",
        _safe_div(100.0 * (F.col("current_energy") - F.col("target_energy")), F.col("current_energy"))
        .alias("target_saving_pct"), "mean_comfort_gap")


def error_groups(pairs: DataFrame, group: str = "room_type", k: int = 12) -> DataFrame:
    """The k groups with the largest mean absolute error, ties by group text."""
    agg = (pairs.where(F.col(group).isNotNull())
           .groupBy(F.col(group).cast("string").alias("group_value"))
           .agg(F.avg(F.abs(F.col("prediction") - F.col("target"))).alias("mae"), F.count(F.lit(1)).alias("rows")))
    top = agg.orderBy(F.col("mae").desc(), "group_value").limit(k)
    # At most k rows remain: ranking them is a tiny local step.
    w = Window.orderBy(F.col("mae").desc(), "group_value")
    return top.withColumn("rank", F.row_number().over(w))


# ---- saved report texts -----------------------------------------------------------

NUMBER = r"(-?[0-9]+(?:\.[0-9]+)?)"
# Metric name and the pattern of its line in a saved evaluation report.
REPORT_METRIC_PATTERNS = {
    "accuracy": r"^\s*accuracy\s+.*?(-?[0-9]+\.[0-9]+)",
    "macro_f1": r"^\s*macro avg\s+\S+\s+\S+\s+" + NUMBER,
    "MAE": r"^\s*MAE:\s*" + NUMBER,
    "RMSE": r"^\s*RMSE:\s*" + NUMBER,
    "R2": r"^\s*R2:\s*" + NUMBER,
    "balanced_accuracy": r"^\s*Balanced accuracy:\s*" + NUMBER,
    "saving_target_pct": r"^\s*Energy saving \(target\):\s*" + NUMBER + "%",
    "saving_model_pct": r"^\s*Energy saving \(model\):\s*" + NUMBER + "%",
}


def report_metrics(reports: DataFrame) -> DataFrame:
    """One row per (report, metric) found in the report body; the first matching line wins."""
    lines = reports.select("report_id", "model_name", "task", "written_at",
                           F.posexplode(F.split("body", "\n")).alias("_pos", "_line"))
    found = lines.select("report_id", "model_name", "task", "written_at", "_pos", F.inline(F.array(*[
        F.struct(F.lit(name).alias("metric"), F.regexp_extract("_line", pat, 1).alias("_text"))
        for name, pat in REPORT_METRIC_PATTERNS.items()]))).where(F.col("_text") != "")
    first = found.groupBy("report_id", "model_name", "task", "written_at", "metric").agg(
        F.min_by("_text", "_pos").alias("_text"))
    return first.select("report_id", "model_name", "task", "written_at", "metric",
                        F.col("_text").cast("double").alias("value"))


def side_by_side(metrics: DataFrame) -> DataFrame:
    """The latest report of each model, one column per metric."""
    latest = (metrics.groupBy("model_name").agg(F.max("written_at").alias("written_at")))
    rows = metrics.join(latest, ["model_name", "written_at"], "left_semi")
    return rows.groupBy("model_name", "task", "written_at", "report_id").pivot(
        "metric", list(REPORT_METRIC_PATTERNS)).agg(F.first("value"))


# ---- forecasts by confidence --------------------------------------------------------

def forecasts(motion: DataFrame, bookings: DataFrame) -> DataFrame:
    """The rule's occupancy forecast at each labelled motion row, from the hour up to it."""
    rows = motion.withColumn("pir", F.coalesce("pir_motion", F.lit(0)))
    hour = timewindows.trailing(rows, ["room_number"], "timestamp", {"motion_rate": (3600, True, "pir", "mean"), "motion_count": (3600, True, "pir", "sum")})
    last = rows.groupBy("room_number", "timestamp").agg(F.max(F.struct("reading_id", "room_state", "guest_id", "adults", "children")).alias("_l"))
    prediction, confidence = S.top_class(request_plans.occupancy_chances())
    told = hour.join(last, ["room_number", "timestamp"]).select("room_number", "timestamp", prediction.alias("prediction"), confidence.alias("confidence"))
    labelled = feature_plans.occupancy_rows(motion, bookings).select("room_number", "timestamp", "label")
    return labelled.join(told, ["room_number", "timestamp"])


def by_confidence(told: DataFrame) -> DataFrame:
    """How many forecasts of each state reach each confidence, and how many of these came true."""
    right = F.lower(F.trim("prediction")) == F.lower(F.trim("label"))
    steps = [F.struct(F.lit(t).alias("threshold_pct"), F.count_if(F.round("confidence", 6) >= t / 100).alias("accepted"),
                      F.count_if((F.round("confidence", 6) >= t / 100) & right).alias("correct")) for t in CONFIDENCE_STEPS]
    counts = told.groupBy("prediction").agg(F.count("*").alias("n"), F.array(*steps).alias("steps"))
    # A state that was never forecast has rows too.
    states = told.sparkSession.createDataFrame([(s, t) for s in OCCUPANCY_LABELS for t in CONFIDENCE_STEPS], "prediction string, threshold_pct int")
    found = states.join(counts.select("prediction", "n", F.inline("steps")), ["prediction", "threshold_pct"], "left").na.fill(0)
    return found.select("prediction", "threshold_pct", "accepted", (F.col("n") - F.col("accepted")).alias("deferred"), "correct",
                        F.try_divide("correct", "accepted").alias("hit_rate"))


# ---- jobs over a data folder ------------------------------------------------------

def occupancy_confidence_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hit rates of occupancy forecasts by confidence, to decide which may act."""
    t = Tables(spark, data_dir)
    return by_confidence(forecasts(t.motion, t.bookings))


def persona_label_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_frame(Tables(spark, data_dir).climate).select("reading_id", "room_number", "timestamp", "label")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return weights(label_frame(Tables(spark, data_dir).climate))


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    frame = label_frame(Tables(spark, data_dir).climate)
    return splits.chronological(frame, ["timestamp", "reading_id"], F.to_date("timestamp")).select(
        "reading_id", "split")


def stratified_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    windows = feature_plans.persona_windows(Tables(spark, data_dir).lamps)
    return splits.stratified(windows, "label", ["room_number", "window_end"], 0.2, seed).select(
        "room_number", "window_end", "split")


def evenly_spaced_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    targets = feature_plans.setpoint_targets(Tables(spark, data_dir).climate)
    sample = splits.evenly_spaced(targets, "reading_id", F.floor(F.col("reading_id") / (1 << 20)))
    return sample.select("reading_id", "recommended_setpoint")


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return report(persistence_pairs(Tables(spark, data_dir).motion))


def confusion_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return confusion_matrix(persistence_pairs(Tables(spark, data_dir).motion))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return regression_report(setpoint_pairs(Tables(spark, data_dir).climate))


def error_by_group(spark: SparkSession, data_dir: str, group: str = "room_type") -> DataFrame:
    return error_groups(setpoint_pairs(Tables(spark, data_dir).climate), group)


def report_metric_extraction(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    metrics = report_metrics(Tables(spark, data_dir).reports)
    side_by_side(metrics).write.parquet(out_dir or run_dir(spark, "model_comparison"))
    return metrics


# ---- reference SQL (DuckDB) -------------------------------------------------------

_LABEL_FRAME_SQL = """
labelled AS (
  SELECT reading_id, room_number, timestamp, label FROM (
    SELECT reading_id, room_number, timestamp,
      CASE WHEN trim(ac_persona) IS NULL OR lower(trim(ac_persona)) IN ('', 'none', 'nan', 'null', 'unknown')
           THEN 'Unknown' ELSE trim(ac_persona) END AS label FROM clean_climate) t
  WHERE label <> 'Unknown' QUALIFY count(*) OVER (PARTITION BY label) >= 25)"""

PERSONA_LABEL_FRAME_SQL = with_clean("SELECT * FROM labelled", CLEAN_CLIMATE_SQL, _LABEL_FRAME_SQL)

CLASS_WEIGHTS_SQL = with_clean("""
SELECT label, n, weight, weight / avg(weight) OVER () AS weight_norm FROM (
  SELECT label, n, sum(n) OVER () / (count(*) OVER () * greatest(n, 1)) AS weight
  FROM (SELECT label, count(*) AS n FROM labelled GROUP BY label) c) w
""", CLEAN_CLIMATE_SQL, _LABEL_FRAME_SQL)

CHRONOLOGICAL_SPLIT_SQL = with_clean("""
SELECT reading_id, CASE WHEN rn <= greatest(1, least(n - 1, CAST(floor(n * 0.8) AS BIGINT))) THEN 'train' ELSE 'test' END AS split
FROM (SELECT reading_id, row_number() OVER (ORDER BY timestamp, reading_id) AS rn, count(*) OVER () AS n FROM labelled) t
""", CLEAN_CLIMATE_SQL, _LABEL_FRAME_SQL)

EVENLY_SPACED_SAMPLE_SQL = with_clean("""
SELECT reading_id, recommended_setpoint FROM (
  SELECT reading_id, recommended_setpoint, row_number() OVER (ORDER BY reading_id) - 1 AS pos, count(*) OVER () AS n
  FROM setpoint_targets) t
WHERE pos IN (SELECT DISTINCT CASE WHEN least(n, 6000) = 1 THEN 0 ELSE (i * (n - 1)) // (least(n, 6000) - 1) END
              FROM (SELECT count(*) AS n FROM setpoint_targets) c, range(0, 6000) r(i) WHERE i < least(n, 6000))
""", CLEAN_CLIMATE_SQL, _SETPOINT_TARGETS_SQL)

_PAIRS_SQL = """
pairs AS (
  SELECT actual, predicted FROM (
    SELECT room_state AS predicted,
      lead(room_state, 12) OVER (PARTITION BY room_number ORDER BY timestamp, reading_id) AS actual FROM clean_motion) t
  WHERE actual IS NOT NULL AND predicted IS NOT NULL)"""

CLASSIFICATION_REPORT_SQL = with_clean("""
SELECT class, precision, recall, f1, CAST(support AS BIGINT) AS support FROM per2
UNION ALL SELECT 'accuracy', tp / n, tp / n, tp / n, CAST(n AS BIGINT) FROM tot
UNION ALL SELECT 'macro avg', mp, mr, mf, CAST(n AS BIGINT) FROM tot
UNION ALL SELECT 'weighted avg', wp, wr, wf, CAST(n AS BIGINT) FROM tot
UNION ALL SELECT 'balanced accuracy', ba, ba, ba, CAST(n AS BIGINT) FROM tot
""", CLEAN_MOTION_SQL, _PAIRS_SQL, """
cls AS (SELECT actual AS class FROM pairs UNION SELECT predicted FROM pairs)""", """
per AS (
  SELECT class, CASE WHEN pn = 0 THEN 0.0 ELSE tp / pn END AS precision,
    CASE WHEN sup = 0 THEN 0.0 ELSE tp / sup END AS recall, sup AS support, tp FROM (
    SELECT c.class, (SELECT count(*) FROM pairs WHERE actual = c.class AND predicted = c.class) AS tp,
      (SELECT count(*) FROM pairs WHERE actual = c.class) AS sup,
      (SELECT count(*) FROM pairs WHERE predicted = c.class) AS pn FROM cls c) x)""", """
per2 AS (SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
         FROM per)""", """
tot AS (SELECT sum(support) AS n, sum(tp) AS tp, avg(precision) AS mp, avg(recall) AS mr, avg(f1) AS mf,
          sum(precision * support) / sum(support) AS wp, sum(recall * support) / sum(support) AS wr,
          sum(f1 * support) / sum(support) AS wf, avg(recall) FILTER (WHERE support > 0) AS ba FROM per2)""")

CONFUSION_MATRIX_SQL = with_clean("""
SELECT a.l AS actual, p.l AS predicted,
  (SELECT count(*) FROM pairs WHERE actual = a.l AND predicted = p.l) AS count,
  CASE WHEN (SELECT count(*) FROM pairs WHERE actual = a.l AND predicted IN ('Occupied', 'Vacant', 'Cleaning')) = 0 THEN 0.0
    ELSE 100.0 * (SELECT count(*) FROM pairs WHERE actual = a.l AND predicted = p.l)
      / (SELECT count(*) FROM pairs WHERE actual = a.l AND predicted IN ('Occupied', 'Vacant', 'Cleaning')) END AS row_pct
FROM (SELECT unnest(['Occupied', 'Vacant', 'Cleaning']) AS l) a, (SELECT unnest(['Occupied', 'Vacant', 'Cleaning']) AS l) p
""", CLEAN_MOTION_SQL, _PAIRS_SQL)

_SETPOINT_PAIRS_SQL = """
spairs AS (
  SELECT c.reading_id, c.room_type, coalesce(c.setpoint, 0.0) AS prediction, t.recommended_setpoint AS target,
    t.current_power_w, t.target_power_w, t.target_comfort_gap_c
  FROM clean_climate c JOIN setpoint_targets t USING (reading_id))"""

REGRESSION_METRICS_SQL = with_clean("""
SELECT count(*) AS rows, avg(abs(prediction - target)) AS mae, sqrt(avg((prediction - target) * (prediction - target))) AS rmse,
  CASE WHEN coalesce(var_pop(target) * count(*), 0) = 0 THEN 0.0
       ELSE 1 - sum((prediction - target) * (prediction - target)) / (var_pop(target) * count(*)) END AS r2,
  avg(target) AS mean_target, avg(prediction) AS mean_prediction, sum(current_power_w) AS current_energy,
  sum(target_power_w) AS target_energy,
  CASE WHEN sum(current_power_w) = 0 THEN 0.0
       ELSE 100.0 * (sum(current_power_w) - sum(target_power_w)) / sum(current_power_w) END AS target_saving_pct,
  avg(target_comfort_gap_c) AS mean_comfort_gap
FROM spairs
""", CLEAN_CLIMATE_SQL, _SETPOINT_TARGETS_SQL, _SETPOINT_PAIRS_SQL)

ERROR_BY_GROUP_SQL = with_clean("""
SELECT group_value, mae, rows, CAST(rank AS INTEGER) AS rank FROM (
  SELECT room_type AS group_value, avg(abs(prediction - target)) AS mae, count(*) AS rows,
    row_number() OVER (ORDER BY avg(abs(prediction - target)) DESC, room_type) AS rank
  FROM spairs WHERE room_type IS NOT NULL GROUP BY room_type) t WHERE rank <= 12
""", CLEAN_CLIMATE_SQL, _SETPOINT_TARGETS_SQL, _SETPOINT_PAIRS_SQL)

REPORT_METRIC_EXTRACTION_SQL = """
WITH lines AS (
  SELECT report_id, model_name, task, written_at, unnest(string_split(body, chr(10))) AS line,
    unnest(range(1, len(string_split(body, chr(10))) + 1)) AS pos FROM model_reports),
found AS (""" + "\n  UNION ALL ".join(
    f"SELECT report_id, model_name, task, written_at, pos, '{name}' AS metric, "
    f"regexp_extract(line, '{pat}', 1) AS txt FROM lines" for name, pat in REPORT_METRIC_PATTERNS.items()) + """)
SELECT report_id, model_name, task, written_at, metric, CAST(arg_min(txt, pos) AS DOUBLE) AS value
FROM found WHERE txt <> '' GROUP BY ALL
"""

# Each labelled motion row stands in for a request about its room and time.
OCCUPANCY_CONFIDENCE_TABLE_SQL = f"""
WITH rows AS ({feature_plans.OCCUPANCY_FEATURE_ROWS_SQL}),
advice_requests AS (SELECT reading_id AS request_id, room_number, timestamp AS as_of, 1 AS lookback_hours FROM rows),
told AS ({request_plans.OCCUPANCY_RULE_PREDICTION_SQL})
SELECT s.prediction, t.threshold_pct, count(*) FILTER (WHERE sure) AS accepted, count(*) FILTER (WHERE NOT sure) AS deferred,
  count(*) FILTER (WHERE sure AND hit) AS correct, count(*) FILTER (WHERE sure AND hit) / nullif(count(*) FILTER (WHERE sure), 0) AS hit_rate
FROM (VALUES ('Occupied'), ('Vacant'), ('Cleaning')) s(prediction) CROSS JOIN (SELECT CAST(range AS INTEGER) AS threshold_pct FROM range(0, 100, 5)) t
LEFT JOIN (SELECT told.prediction, round(confidence, 6) AS confidence, lower(trim(told.prediction)) = lower(trim(label)) AS hit
           FROM told JOIN rows ON rows.reading_id = told.request_id) f ON f.prediction = s.prediction
LEFT JOIN LATERAL (SELECT f.confidence >= t.threshold_pct / 100 AS sure) c ON true
GROUP BY ALL
"""
