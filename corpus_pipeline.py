"""A training corpus from raw documents, in five stages.

Each stage is a function ``(spark, docs, data_dir) -> DataFrame`` that works on all
documents the one before it kept.  ``run`` writes every stage's documents to the
shared folder and goes on from the files.

Defined results for all stages: an empty table gives an empty one; texts are handled
whole, however long; columns beside those of documents pass through, also under names
that a stage uses itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.llm import decontamination, language, mixing, repeated_lines, simhash
from innsight.llm.corpus import read_corpus, row_key, spare_name, stored

#: Share of a text's n-grams that must be known in some language.
MIN_LANGUAGE_SCORE = 0.2


def in_known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents written in one of the languages that the labelled ones have.

    Texts that are NULL or have no letter are in none, and go.  Repeated rows are judged alike.
    """
    found = spare_name(docs, "_language")
    judged = docs.withColumn(found, language.language_of(spark, language.train_filter(docs), F.col("text")))
    return judged.where((F.col(found)["lang"] != language.UNKNOWN) & (F.col(found)["score"] >= MIN_LANGUAGE_SCORE)).drop(found)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages that occurred before; those with nothing else go.

    NULL and empty texts stay as they are, as do rows without an id.  Equal rows with one id count as one document.
    """
    removed = spare_name(docs, "_removed")
    left = repeated_lines.without_repeats(docs, removed=removed)
    left = left.where((F.col(removed) == 0) | F.col("text").rlike(r"[^ \t-\r]"))
    return left.withColumn("n_chars", F.when(F.col(removed) == 0, F.col("n_chars")).otherwise(F.length("text")).cast("long")).drop(removed)


def one_of_each_near_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies.

    Texts without words - NULL, empty or blank - are copies of each other.  A row without an id stays only
    if its group has no other.
    """
    rows = simhash.near_duplicates(docs, keep=(row_key(F.col("doc_id"), F.col("text")).alias("key"),))
    first = rows.groupBy("root").agg(F.min(F.struct(F.isnull("doc_id"), "key")).alias("first"))
    key, kept = spare_name(docs, "_key"), spare_name(docs, "_kept")
    keyed = docs.withColumn(key, row_key(F.col("doc_id"), F.col("text")))
    return keyed.join(first.select(F.col("first.key").alias(kept)), F.col(key) == F.col(kept), "left_semi").dropDuplicates([key]).drop(key)


def without_test_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that share no window of words with a test item.

    NULL and empty texts share none, and stay.
    """
    hits = spare_name(docs, "_hits")
    found = decontamination.benchmark_hits(docs, read_corpus(spark, data_dir, "benchmark"), column=hits)
    return found.where(F.col(hits)["n_hit"] == 0).drop(hits)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it, numbered by ``copy``.

    Rows without a source are a source of their own.
    """
    rows = stored(docs.select(row_key(F.col("doc_id"), F.col("text")).alias("id"), "source", mixing.word_count(F.col("text")).alias("size")), "sizes")
    copies = mixing.mixed(rows, mixing.source_targets(rows)).where("copies > 0").groupBy("id").agg(F.max("copies").alias("n"))
    key, taken, n, copy = (spare_name(docs, c) for c in ("_key", "_taken", "_n", "copy"))
    taken_rows = copies.select(F.col("id").alias(taken), F.col("n").alias(n))
    joined = docs.withColumn(key, row_key(F.col("doc_id"), F.col("text"))).join(taken_rows, F.col(key) == F.col(taken))
    return joined.select(*[F.col(f"`{c}`") for c in docs.columns], F.explode(F.sequence(F.lit(1), F.col(n))).alias(copy))


STAGES = [
    ("language", in_known_language),
    ("passages", without_repeated_passages),
    ("near_copies", one_of_each_near_copy),
    ("test_items", without_test_items),
    ("mix", mixed_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of a data folder."""
    docs = read_corpus(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
