"""Saved models by task, name and version, with what they were trained on and how well they did."""

from __future__ import annotations

import datetime as dt
import json
import threading
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexerModel, VectorAssembler
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from innsight.plans import training as T

ENTRY = ("task string, name string, trained_until timestamp_ntz, path string, classes array<string>, features array<string>, "
         "metrics string, registered_at timestamp")


class Registry:
    """Models below one folder; ``catalog`` lists them, a row for each.

    A model is listed once it is saved with its metrics, so a training run that broke
    off is not found and starts again in a folder of its own.  Models may be trained
    side by side; they are listed one after the other, as appends to one folder must be.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self._listing = threading.Lock()

    def catalog(self):
        try:
            return self.spark.read.schema(ENTRY).parquet(f"{self.path}/catalog")
        except AnalysisException:
            return self.spark.createDataFrame([], ENTRY)

    def model(self, task: str, name: str, trained_until: dt.datetime | None, train: Callable[[str], object]) -> PipelineModel | None:
        """The model of that version, trained and listed first if it is missing; None if there is nothing to train it on."""
        own = (F.col("task") == task) & (F.col("name") == name) & F.col("trained_until").eqNullSafe(F.lit(trained_until).cast("timestamp_ntz"))
        with self._listing:
            found = self.catalog().where(own).orderBy(F.desc("registered_at")).first()
        if found:
            return PipelineModel.load(f"{found.path}/model")
        now = dt.datetime.now(dt.timezone.utc)
        version = f"{trained_until:%Y%m%d%H%M}" if trained_until else "all"
        path = f"{self.path}/{task}/{name}/{version}-{now:%Y%m%d%H%M%S%f}"
        try:
            train(path)
        except T.NoTrainingRows:
            return None
        model = PipelineModel.load(f"{path}/model")
        first, inputs = model.stages[0], next(s for s in model.stages if isinstance(s, VectorAssembler)).getInputCols()
        classes = T.classes_of(model) if isinstance(first, StringIndexerModel) and first.getOutputCol() == T.LABEL_INDEX else None
        # A row for each class, or one in all.
        metrics = [r.asDict() for r in self.spark.read.parquet(f"{path}/metrics").collect()]
        entry = (task, name, trained_until, path, classes, [T.feature_of(c) for c in inputs], json.dumps(metrics), now)
        with self._listing:
            self.spark.createDataFrame([entry], ENTRY).coalesce(1).write.mode("append").parquet(f"{self.path}/catalog")
        return model
