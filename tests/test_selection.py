import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from innsight.operators import selection


def test_quantiles_equal_those_of_all_values(spark):
    rng = random.Random(2)
    values = [rng.choice((1, 1, 1, 5, rng.randint(-50, 50))) for _ in range(777)] + [None] * 50
    rows = spark.createDataFrame([(v,) for v in values], "v long").repartition(5)
    known = [v for v in values if v is not None]
    for q in (0.0, 0.33, 0.5, 0.8, 1.0):
        assert selection.quantile(rows, "v", q) == pytest.approx(np.quantile(known, q))
    assert selection.quantile(rows.where("v IS NULL"), "v", 0.5) is None
    assert selection.quantile(rows.where("v = 5").limit(1), "v", 0.8) == 5


def test_places_beyond_the_rows_have_no_key(spark):
    rows = spark.range(5).select(F.struct("id").alias("key"))
    assert selection.key_at(rows, "key", 0) is None and selection.key_at(rows, "key", 6) is None
