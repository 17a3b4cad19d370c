"""Exact row positions without a single-partition window.

A window with no (or a coarse) PARTITION BY moves every row of a key into one
task.  ``two_level_rank`` instead numbers rows inside small slices (for
example one key and one day), counts the slices, and turns the cumulative
counts of earlier slices into offsets.  Only the slice-count table, which
has one row per (key, slice), is ordered per key; the fact rows are ranked
in slice-sized partitions.  Where a key's slices can grow without bound,
``sorted_positions`` numbers rows over a range sort instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from innsight.session import materialize


def two_level_rank(df: DataFrame, keys: list[str], slice_cols: list[Column | str],
                   order: list[Column | str], name: str = "rn") -> DataFrame:
    """Add ``name`` = 1-based position of each row within ``keys`` in the order
    (slice_cols..., order...).  ``slice_cols`` must be monotone in that order
    (e.g. the day of the timestamp that leads ``order``)."""
    slice_names = []
    for i, c in enumerate(slice_cols):
        n = f"_rank_slice{i}"
        df = df.withColumn(n, F.col(c) if isinstance(c, str) else c)
        slice_names.append(n)
    part = keys + slice_names
    # Slice sizes come from the same partitioning as the row numbers, so the
    # count table reuses that shuffle instead of reading the input again.
    local = (df.withColumn("_rank_local", F.row_number().over(Window.partitionBy(*part).orderBy(*order)))
             .withColumn("_rank_size", F.count(F.lit(1)).over(Window.partitionBy(*part))))
    counts = local.groupBy(*part).agg(F.max("_rank_size").alias("_rank_n"))
    w = Window.orderBy(*slice_names) if not keys else Window.partitionBy(*keys).orderBy(*slice_names)
    offsets = counts.withColumn(
        "_rank_offset", F.coalesce(F.sum("_rank_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return (local.join(offsets.drop("_rank_n"), part)
            .withColumn(name, F.col("_rank_offset") + F.col("_rank_local"))
            .drop("_rank_local", "_rank_offset", "_rank_size", *slice_names))


def sorted_once(df: DataFrame, order: list[str]) -> DataFrame:
    """Rows sorted by ``order``.  Rows equal in all of its columns are copies, of which one stays.

    Copies meet in the ranges of the sort, so one shuffle does for both.
    """
    return df.repartitionByRange(*order).dropDuplicates(order).orderBy(*order)


def sorted_positions(df: DataFrame, keys: list[str], order: list[str], name: str = "rn") -> DataFrame:
    """Add ``name`` = 1-based position of each row within ``keys`` in ``order``.

    All rows are sorted into ranges of about equal size, whatever key, day or time
    they belong to, so a key with many rows at one time is split like any other.
    With ``order`` unique the positions are exact.  Without ``keys`` they run over
    the whole table.
    """
    rows = materialize(df.orderBy(*keys, *order).withColumn("_at", F.monotonically_increasing_id()))
    # The id holds a row's partition above its place in that partition.
    part, place = F.shiftright("_at", 33), F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy(part.alias("_part")).count().select("_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    # One row for each partition of the sort: safe to broadcast.
    rows = rows.join(F.broadcast(offsets), part == F.col("_part")).withColumn(name, F.col("_before") + place + 1)
    rows = rows.drop("_at", "_part", "_before")
    if keys:
        first = rows.groupBy(*keys).agg(F.min(name).alias("_first"))
        rows = rows.join(first, keys).withColumn(name, F.col(name) - F.col("_first") + 1).drop("_first")
    return rows


def in_blocks(df: DataFrame, rn: str, lookback_rows: int = 0, lookahead_rows: int = 0, block_rows: int = 100_000) -> DataFrame:
    """Cut rows into blocks ``_b`` of ``block_rows`` consecutive positions ``rn``.

    Each block also receives copies, marked ``_halo``, of the ``lookback_rows`` rows
    before it and the ``lookahead_rows`` rows after it.
    """
    if max(lookback_rows, lookahead_rows) >= block_rows:
        raise ValueError("lookback and lookahead must be shorter than a block")
    def block(moved: int) -> Column:
        return F.floor((F.col(rn) - 1 + moved) / block_rows)

    blocks = F.sequence(F.greatest(block(-lookahead_rows), F.lit(0)), block(lookback_rows))
    return df.select("*", F.explode(blocks).alias("_b")).withColumn("_halo", F.col("_b") != block(0))


def blocked_rows_window(df: DataFrame, keys: list[str], rn: str, value_exprs: dict,
                        lookback_rows: int = 0, lookahead_rows: int = 0,
                        block_rows: int = 100_000) -> DataFrame:
    """Row-count windows over each key computed in bounded blocks.

    Any frame reaching at most as far as the block's halo, evaluated inside the
    block, equals the frame over the whole key.  ``value_exprs`` maps output names
    to functions of the ordered window spec,
    e.g. ``{"m": lambda w: F.avg("v").over(w.rowsBetween(-12, -1))}``.
    """
    out = in_blocks(df, rn, lookback_rows, lookahead_rows, block_rows)
    w = Window.partitionBy(*keys, "_b").orderBy(rn)
    for name, fn in value_exprs.items():
        out = out.withColumn(name, fn(w))
    return out.where(~F.col("_halo")).drop("_b", "_halo")


def two_level_cumulative(df: DataFrame, keys: list[str], slice_col: Column, order: str, value: str,
                         sum_name: str, count_name: str) -> DataFrame:
    """Running sum and count of ``value`` per key over all rows with order <= current
    (peers included), computed per slice plus offsets of the earlier slices."""
    w_local = Window.partitionBy(*keys, "_cs").orderBy(order).rangeBetween(Window.unboundedPreceding, 0)
    rows = (df.withColumn("_cs", slice_col)
            .withColumn("_ls", F.sum(value).over(w_local)).withColumn("_lc", F.count(value).over(w_local)))
    totals = rows.groupBy(*keys, "_cs").agg(F.sum(value).alias("_ts"), F.count(value).alias("_tc"))
    w = (Window.orderBy("_cs") if not keys else Window.partitionBy(*keys).orderBy("_cs")) \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_cs", F.coalesce(F.sum("_ts").over(w), F.lit(0.0)).alias("_os"),
                            F.coalesce(F.sum("_tc").over(w), F.lit(0)).alias("_oc"))
    return (rows.join(offsets, keys + ["_cs"])
            .withColumn(sum_name, F.col("_os") + F.col("_ls"))
            .withColumn(count_name, F.col("_oc") + F.col("_lc"))
            .drop("_cs", "_ls", "_lc", "_os", "_oc"))


def past_rows_mean(value: str, n: int, window: WindowSpec) -> Column:
    """Mean of ``value`` over the ``n`` rows before the current one, NULL when there is none.

    It is a difference of two running sums: a moving frame would add up all of its
    rows again for every row.
    """
    def past(aggregate: Callable[[str], Column], rows: int) -> Column:
        return F.coalesce(aggregate(value).over(window.rowsBetween(Window.unboundedPreceding, -rows)), F.lit(0))

    rows = past(F.count, 1) - past(F.count, n + 1)
    return F.when(rows > 0, (past(F.sum, 1) - past(F.sum, n + 1)) / rows)
