"""Mixing sources to target weights by pivotal dependent rounding.

Each source gets a target in words.  Its documents get the same fractional number
of copies, and rounding keeps the source's words near the target: two documents
with fractional copies trade words, in a random direction that keeps both expected
numbers, until one of them has whole copies; the other meets the next.  Documents
meet in blocks of about ``BLOCK_ROWS``, the one left over from each block goes on to
the next level, and so on to one for each source: a reduction tree.

A document with over one hundredth of its source's words would move the total by
much.  These, a hundred at most, are rounded first, and the rest makes up for it.

Chances are drawn from hashes of the ids, so reruns agree.

Defined results: documents without a source are a source of their own, the last
one; a NULL text has no words; rows that share an id are rounded each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from innsight.llm.corpus import read_corpus, spaced_words, stored, uniform

WEIGHTS = (5, 2, 1)
SHARE, MAX_COPIES = 1.5, 2
BLOCK_ROWS, LARGE_PART = 64, 100


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: int = MAX_COPIES) -> DataFrame:
    """source, source_size, n and target for ``sizes`` (source, size).

    Sources in code point order take the weights in turn.  No target exceeds ``most``
    times its source's words; what a source can't take goes to the others by weight.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = stored(sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), F.pmod(rank, F.lit(len(weights))) + 1)), "sources")
    total = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    limit = F.col("source_size") * most
    order = Window.orderBy(limit / F.col("weight"), "source")
    before = F.coalesce(F.sum(limit).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rest = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    # Words for each unit of weight, once the sources before have taken all they can; at its highest nobody is left above the limit.
    level = sources.select(((F.lit(total) - before) / rest).alias("level")).agg(F.max("level")).first()[0] or 0.0
    return sources.select("source", "source_size", "n", F.least(limit.cast("double"), level * F.col("weight")).alias("target"))


def copies_of(x: Column, chance: Column) -> Column:
    return (F.floor(x) + F.when(chance < x - F.floor(x), 1).otherwise(0)).cast("int")


def rounded_large(rows: DataFrame, most: int) -> DataFrame:
    """For each source: ``done`` (id, size, copies) of its large documents, and the words ``given`` and ``seen``."""
    one = F.struct(F.col("size"), F.xxhash64("id").alias("h"), F.col("id"))
    groups = rows.groupBy("source", "source_size", "target").agg(F.sort_array(F.collect_list(one), False).alias("large"))
    kind = f"array<struct<id:{dict(rows.dtypes)['id']},size:bigint,copies:int>>"
    start = F.struct(F.lit(0).cast("long").alias("given"), F.lit(0).cast("long").alias("seen"), F.array().cast(kind).alias("done"))

    def take(state: Column, row: Column) -> Column:
        wanted = (F.col("target") - state["given"]) / (F.col("source_size") - state["seen"])
        copies = copies_of(F.least(F.greatest(wanted, F.lit(0.0)), F.lit(float(most))), uniform(F.lit("large"), row["id"]))
        return F.struct((state["given"] + copies * row["size"]).alias("given"), (state["seen"] + row["size"]).alias("seen"),
                        F.concat(state["done"], F.array(F.struct(row["id"].alias("id"), row["size"].alias("size"), copies.alias("copies")))).alias("done"))

    return groups.select("source", F.aggregate("large", start, take).alias("r")).select("source", "r.*")


def trade(a: Column, b: Column, chance: Column) -> tuple[Column, Column]:
    """The parts of a copy that a and b (size, part) have after trading words: one of them is then 0 or 1."""
    to_a, to_b = F.least((1 - a["part"]) * a["size"], b["part"] * b["size"]), F.least(a["part"] * a["size"], (1 - b["part"]) * b["size"])
    up = chance * (to_a + to_b) < to_b
    part_a = (F.when(up & (to_a == (1 - a["part"]) * a["size"]), 1.0).when(~up & (to_b == a["part"] * a["size"]), 0.0)
              .when(up, a["part"] + to_a / a["size"]).otherwise(a["part"] - to_b / a["size"]))
    part_b = (F.when(up & (to_a == b["part"] * b["size"]), 0.0).when(~up & (to_b == (1 - b["part"]) * b["size"]), 1.0)
              .when(up, b["part"] - to_a / b["size"]).otherwise(b["part"] + to_b / b["size"]))
    return part_a, part_b


def round_block(level: int) -> Column:
    """The rows of the column ``block`` (size, id, whole, part) after trading; only the last may still have a fraction."""

    def meet(state: Column, row: Column) -> Column:
        held = state["held"]
        part_held, part_row = trade(held, row, uniform(F.lit(level), row["id"]))
        ends = (part_held == 0.0) | (part_held == 1.0)
        held, row = held.withField("part", part_held), row.withField("part", part_row)
        return F.struct(F.when(ends, row).otherwise(held).alias("held"),
                        F.concat(state["done"], F.array(F.when(ends, held).otherwise(row))).alias("done"))

    start = F.struct(F.element_at("block", 1).alias("held"), F.slice("block", 1, 0).alias("done"))
    return F.aggregate(F.slice("block", F.lit(2), F.size("block")), start, meet, lambda s: F.concat(s["done"], F.array(s["held"])))


def mixed(rows: DataFrame, targets: DataFrame, most: int = MAX_COPIES) -> DataFrame:
    """``rows`` (id, source, size) with source_size, target and copies, an int from 0 to ``most``."""
    known = rows.join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
    is_large = F.col("size") * LARGE_PART > F.col("source_size")
    large = stored(rounded_large(known.where(is_large), most), "large")
    left = targets.join(large.select(F.col("source").alias("s"), "given", "seen"), F.col("source").eqNullSafe(F.col("s")), "left")
    wanted = (F.col("target") - F.coalesce("given", F.lit(0))) / F.greatest(F.col("source_size") - F.coalesce("seen", F.lit(0)), F.lit(1))
    left = left.select(*targets.columns, F.least(F.greatest(wanted, F.lit(0.0)), F.lit(float(most))).alias("x"))
    small = rows.join(left.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).where(~is_large)

    done = [large.select("source", F.inline("done")),
            small.where("size = 0").select("source", "id", "size", copies_of(F.col("x"), uniform(F.lit("empty"), "id")).alias("copies"))]
    active = small.where("size > 0").select("source", "n", "size", "id", F.floor("x").cast("int").alias("whole"), (F.col("x") - F.floor("x")).alias("part"))
    widest, level = targets.agg(F.max("n")).first()[0] or 0, 0
    while True:
        blocks = F.ceil(F.col("n") / BLOCK_ROWS)
        groups = active.groupBy("source", blocks.alias("n"), F.pmod(F.xxhash64(F.lit(level), "id"), blocks).alias("at")).agg(
            F.sort_array(F.collect_list(F.struct("size", "id", "whole", "part"))).alias("block"))
        traded = groups.select("source", "n", round_block(level).alias("block"))
        traded = stored(traded.select("source", "n", F.size("block").alias("last"), F.posexplode("block").alias("i", "row"))
                        .select("source", "n", (F.col("i") + 1 == F.col("last")).alias("over"), "row.*"), "mix")
        widest, level = -(-widest // BLOCK_ROWS), level + 1
        whole = traded if widest <= 1 else traded.where("NOT over")
        done.append(whole.select("source", "id", "size", copies_of(F.col("whole") + F.col("part"), uniform(F.lit("last"), "id")).alias("copies")))
        if widest <= 1:
            break
        active = traded.where("over")
    result = done[0]
    for part in done[1:]:
        result = result.unionByName(part)
    return result.join(targets.select(F.col("source").alias("s"), "source_size", "target"), F.col("source").eqNullSafe(F.col("s"))).drop("s")


def word_count(text: Column) -> Column:
    return F.size(spaced_words(text)).cast("long")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix takes, repeats counted."""
    docs = read_corpus(spark, data_dir, "documents")
    rows = stored(docs.select(F.col("doc_id").alias("id"), "source", word_count(F.col("text")).alias("size")), "sizes")
    return mixed(rows, source_targets(rows)).select(F.col("id").alias("doc_id"), "size", "source_size", "target",
                                                    (F.col("copies") * F.col("size")).alias("taken"))
