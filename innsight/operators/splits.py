"""Train/test splits and samples with exact sizes and no single-task window.

Global and per-class positions come from ``ranking.two_level_rank``; random
splits draw a repeatable uniform number from a hash of the row key and the
seed, so the same input and seed give the same split on every run and on
every recomputation after a lost executor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innsight.operators.ranking import two_level_rank
from innsight.operators.selection import quantile
from innsight.operators.timewindows import EPOCH
from innsight.session import materialize

TRAIN, VALIDATION, TEST = "train", "validation", "test"


def train_count(n: int, fraction: float) -> int:
    """Rows before the cut: max(1, min(n - 1, floor(n * fraction)))."""
    return max(1, min(n - 1, int(n * fraction)))


def row_at(df: DataFrame, order: list[str], day_col: Column, position: int) -> Column:
    """The ``order`` values, as a struct, of the row at a 1-based position in ``order``.

    Rows are counted by day, then by time within that day; only the rows at that
    one time are sorted.
    """
    def literal(column: str, value) -> Column:
        return F.lit(None if value is None else str(value)).cast(df.schema[column].dataType)

    time, *rest = order
    counts = df.groupBy(day_col.alias("day")).count().orderBy("day").collect()
    for day, n in counts:
        if position <= n:
            break
        position -= n
    times = df.where(day_col.eqNullSafe(F.lit(day))).groupBy(time).count().orderBy(time).collect()
    for at, n in times:
        if position <= n:
            break
        position -= n
    row = df.where(F.col(time).eqNullSafe(literal(time, at))).orderBy(*rest).select(*order).offset(position - 1).limit(1).first()
    return F.struct(*[literal(c, v).alias(c) for c, v in zip(order, row)])


def chronological(df: DataFrame, order: list[str], day_col: Column, fractions=(0.8,),
                  name: str = "split") -> DataFrame:
    """Earliest rows train, then validation (two fractions), the rest test."""
    df = materialize(df)
    n = df.count()
    if n == 0:
        return df.withColumn(name, F.lit(None).cast("string"))
    place = F.struct(*order)
    cuts = [train_count(n, f) for f in fractions]
    label = F.when(place <= row_at(df, order, day_col, cuts[0]), TRAIN)
    if len(cuts) > 1:
        label = label.when(place <= row_at(df, order, day_col, max(cuts)), VALIDATION)
    return df.withColumn(name, label.otherwise(TEST))


def unit_hash(keys: list[str], seed: int) -> Column:
    """A repeatable number in [0, 1) from the row key and the seed."""
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])
    return (F.pmod(h, F.lit(1 << 40)).cast("double") / float(1 << 40))


def stratified(df: DataFrame, label: str, keys: list[str], test_fraction: float = 0.2, seed: int = 42,
               name: str = "split") -> DataFrame:
    """Per class, the round(test_fraction * n_class) rows with the smallest hash go to test;
    when a class has fewer than 2 rows, a plain hash split over all rows instead."""
    u = unit_hash(keys, seed)
    sizes = df.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    if sizes.where(F.col("_n") < 2).limit(1).count() > 0:
        return df.withColumn(name, F.when(u < test_fraction, TEST).otherwise(TRAIN))
    rows = df.withColumn("_u", u)
    ranked = two_level_rank(rows, [label], [F.floor(F.col("_u") * 1024)], ["_u", *keys], "_pos")
    ranked = ranked.join(sizes, label)
    n_test = F.round(F.col("_n") * test_fraction)
    return ranked.withColumn(name, F.when(F.col("_pos") <= n_test, TEST).otherwise(TRAIN)).drop("_u", "_pos", "_n")


def time_quantile_split(df: DataFrame, ts: str, q: float = 0.8, name: str = "split") -> DataFrame:
    """Rows at or before the q-quantile of the timestamps train, later rows test."""
    micros = F.timestamp_diff("MICROSECOND", F.lit(EPOCH).cast("timestamp_ntz"), F.col(ts))
    cut = quantile(materialize(df.select(micros.alias("at"))), "at", q)
    return df.withColumn(name, F.when(micros <= F.lit(cut), TRAIN).otherwise(TEST))


def evenly_spaced(df: DataFrame, order: str, bucket: Column, m_max: int = 6000) -> DataFrame:
    """At most ``m_max`` rows at positions floor(i * (n - 1) / (m - 1)) of the order."""
    n = df.count()
    if n == 0:
        return df.limit(0)
    m = min(n, m_max)
    spark = df.sparkSession
    if m == 1:
        positions = spark.range(1).select(F.lit(1).cast("long").alias("_pos"))
    else:
        positions = spark.range(m).select(
            (F.expr(f"(id * {n - 1}) div {m - 1}") + 1).cast("long").alias("_pos")).distinct()
    ranked = two_level_rank(df, [], [bucket], [order], "_pos")
    # At most m_max positions: a bounded table, safe to broadcast.
    return ranked.join(F.broadcast(positions), "_pos").drop("_pos")
