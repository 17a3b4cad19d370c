"""Importance resampling: drawing the documents that look most like a target corpus.

Runs of words are hashed to buckets.  A bucket's gain is the logarithm of how much
more often it occurs in the target than in the documents, and a document's weight
is the sum of the gains of its features, looked up in one array.  A Gumbel number
drawn from the document's id is added; the highest sums are then a sample without
replacement, with chances in proportion to the exponentials of the weights.

The place of the cut is found by quickselect over all scored rows: pivots are
drawn at random from the rows that are left, one pass counts the rows before and
at each of them, and only rows between the two pivots around the place go on.
Winners alone are sorted and ranked.

Defined results: a NULL or empty text has no features and weight 0; a NULL id
draws as the empty id does and comes last among equal scores; rows that share id
and score are drawn each, in the order in which they were read; other columns are
ignored; an empty table gives no rows.  A text is handled whole, however long.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.llm.corpus import read_corpus, stored
from innsight.llm.decontamination import folded_words
from innsight.operators.ranking import sorted_positions
from innsight.operators.selection import key_at

BUCKETS, LONGEST_RUN = 10_000, 1
MIN_WORDS, DRAWN_PERCENT, SEED = 20, 10, 2024
#: Words whose buckets a worker remembers.
KNOWN_WORDS = 500_000


class BucketOf(dict):
    """The bucket of each word, worked out once for usual ones."""

    def __init__(self, buckets: int):
        super().__init__()
        self.buckets = buckets

    def __missing__(self, word: bytes) -> int:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        found = self[word] = zlib.crc32(word) % self.buckets
        return found


def features(text: str | None, bucket_of: BucketOf, longest: int = LONGEST_RUN) -> tuple[int, np.ndarray]:
    """Number of words, and the bucket of every run of 1 to ``longest`` words."""
    words = folded_words(text)
    found = [np.fromiter(map(bucket_of.__getitem__, words), np.int64, len(words))]
    for size in range(2, longest + 1):
        runs = [zlib.crc32(b" ".join(words[i:i + size])) % bucket_of.buckets for i in range(len(words) - size + 1)]
        found.append(np.asarray(runs, np.int64))
    return len(words), np.concatenate(found)


def bucket_counts(texts: DataFrame, text: str = "text", buckets: int = BUCKETS, longest: int = LONGEST_RUN) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bucket_of, total = BucketOf(buckets), np.zeros(buckets, np.int64)
        for batch in batches:
            for one in batch["text"]:
                total += np.bincount(features(one, bucket_of, longest)[1], minlength=buckets)
        at = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": at, "n": total[at]})

    parts = texts.select(F.col(text).alias("text")).mapInPandas(count, "bucket long, n long")
    counts = np.zeros(buckets, np.int64)
    for bucket, n in parts.groupBy("bucket").agg(F.sum("n")).collect():  # a row for each bucket at most
        counts[bucket] = n
    return counts


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of each bucket's share in the target over its share in the source, rounded down."""
    size, all_source, all_target = len(source), float(source.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1.0) * (all_source + size) / ((s + 1.0) * (all_target + size))))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def gumbel(doc_id: Column, seed: int = SEED) -> Column:
    """1000 times a Gumbel number that seed and id decide, rounded down."""
    named = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(named, 256), 1, 8), 16, 10).cast("long")
    return F.floor(-1000 * F.ln(-F.ln((h + 0.5) / F.lit(4294967296.0))))


def resampled(docs: DataFrame, target: DataFrame, doc_id: str = "doc_id", text: str = "text", target_text: str = "text",
              percent: int = DRAWN_PERCENT, min_words: int = MIN_WORDS, buckets: int = BUCKETS, longest: int = LONGEST_RUN,
              seed: int = SEED) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank`` of each row; rank is NULL unless drawn.

    Drawn are ``percent`` of 100 of the documents with at least ``min_words`` words.
    The array of gains has a fixed size and is sent to each worker once.
    """
    spark = docs.sparkSession
    gain = spark.sparkContext.broadcast(gains(bucket_counts(docs, text, buckets, longest), bucket_counts(target, target_text, buckets, longest)))
    known: list[BucketOf] = []

    @F.pandas_udf("n_words long, n_features long, weight long")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        if not known:
            known.append(BucketOf(buckets))
        found = [(n, len(own), int(gain.value[own].sum())) for n, own in (features(t, known[0], longest) for t in texts)]
        return pd.DataFrame(found, columns=["n_words", "n_features", "weight"])

    weighed = docs.select(F.col(doc_id).alias("doc_id"), weigh(F.col(text)).alias("w")).select("doc_id", "w.*")
    scored = stored(weighed.select("*", (F.col("weight") + gumbel(F.col("doc_id"), seed)).alias("score"), F.monotonically_increasing_id().alias("at")),
                    "importance")
    key = F.struct((-F.col("score")).alias("score"), F.isnull("doc_id").alias("no_id"), "doc_id", "at")
    keyed = scored.withColumn("key", key)
    fit = keyed.where(F.col("n_words") >= min_words)
    last = key_at(fit, "key", percent * fit.count() // 100)
    if last is None:
        return scored.drop("at").withColumn("rank", F.lit(None).cast("long"))
    drawn = (F.col("n_words") >= min_words) & (F.col("key") <= last)
    ranked = sorted_positions(keyed.where(drawn), [], ["key"], "rank")
    rest = keyed.where(~drawn).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(rest).drop("key", "at")


def document_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight, score and rank of every document against the test items."""
    found = resampled(read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_features", "weight", "score", F.col("rank").cast("long").alias("rank"))
