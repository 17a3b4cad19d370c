"""Language-model scores of texts from n-gram counts in a log-frequency Bloom filter.

All words and word pairs of the training texts are counted and enter a Bloom filter,
with their count rounded down to a power of two: an n-gram of level q is entered once
for each level up to q.  Its count is found by asking for level 1, 2 and so on until
the filter says no.

The filter grows with the corpus, so it is kept in segments, as files, and no worker
holds more than one.  Texts are scored in slices: a slice asks each segment for its
n-grams at once, packed into one row, and the answers meet the slice's texts again,
where pair and word probabilities are blended.  Pairs that never occurred fall back on
their second word.

Beside the model's score, each text gets its exact smoothed unigram score.  Words
that make up at least one in ``FREQUENT`` tokens are a bounded table, known to each
worker; only the others are joined with their counts.

Words are identified by 64-bit hashes, n-grams in a segment by 32 bits of theirs.

Defined results: a NULL or empty text is scored as its end token alone; without
training texts every score is 0; repeated rows are scored each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from innsight.llm.corpus import read_corpus, slices, stored
from innsight.llm.language import held_out

FREQUENT = 1 << 22
ADDED = 0.1
#: Training tokens for each segment of the filter, and the least number of segments as a power of two.
SEGMENT_TOKENS, LEAST_BITS = 1 << 21, 8
BITS_PER_ENTRY, PROBES = 12, 5
#: Times that a word must occur for its followers to weigh half.
TRUST = 20
END = xxhash.xxh3_64_intdigest(b"\n")


def mix(keys: np.ndarray, salt: int) -> np.ndarray:
    keys = (keys + np.uint64(salt)) * np.uint64(0x9E3779B97F4A7C15)
    keys = (keys ^ keys >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return keys ^ keys >> np.uint64(32)


def tokens_of(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all texts' tokens, each text with its end, and the position of each text's first."""
    digest, hashes, starts = xxhash.xxh3_64_intdigest, [], []
    for text in texts:
        starts.append(len(hashes))
        hashes += map(digest, text.encode("utf-8", "replace").lower().split())
        hashes.append(END)
    return np.array(hashes, np.uint64), np.array(starts, np.int64)


def pairs_of(tokens: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Each token's hash together with the one before it; a text starts behind an end."""
    before = np.roll(tokens, 1)
    before[starts] = END
    return mix(mix(before, 1) + tokens, 2)


def ngrams_of(tokens: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """All words and pairs, the words first."""
    return np.concatenate([tokens, pairs_of(tokens, starts)])


def count_words(texts: DataFrame) -> DataFrame:
    """(key, n) over the column ``text``; each slice of a partition is summed before the shuffle."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, part in slices(batch["text"].tolist()):
                key, n = np.unique(tokens_of(part)[0], return_counts=True)
                yield pd.DataFrame({"key": key.view(np.int64), "n": n})

    return texts.select("text").mapInPandas(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def by_segment(keys: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For sorted keys: the segments they fall in, where each one's keys end, and what tells keys of a segment apart."""
    segment = (keys >> np.uint64(64 - bits)).astype(np.int32)
    ends = np.append(np.flatnonzero(segment[1:] != segment[:-1]) + 1, len(keys))
    return segment[ends - 1], ends, (keys & np.uint64(0xFFFFFFFF)).astype(np.uint32)


def packed(values: np.ndarray, ends: np.ndarray) -> list[bytes]:
    return [values[a:b].tobytes() for a, b in zip([0, *ends[:-1]], ends)]


def unpacked(parts: pd.Series, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(parts), kind)


def places(keys: np.ndarray, level: int, size: int) -> Iterator[np.ndarray]:
    """The bits of a segment of ``size`` bytes that stand for the keys' entries of a level."""
    keys = keys.astype(np.uint64) + np.uint64(level)
    first, step = mix(keys, 3), mix(keys, 4) | np.uint64(1)
    for i in range(PROBES):
        yield ((first + np.uint64(i) * step) % np.uint64(8 * size)).astype(np.int64)


def levels_in(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Each key's level in a segment, 0 if it is not held."""
    found, left, level = np.zeros(len(keys), np.uint8), np.arange(len(keys)), 0
    while len(left) and len(bits):
        level += 1
        held = np.ones(len(left), bool)
        for at in places(keys[left], level, len(bits)):
            held &= bits[at >> 3] >> (at & 7).astype(np.uint8) & 1 > 0
        left = left[held]
        found[left] = level
    return found


def middle(level):
    """The count that stands for a level."""
    return np.where(level > 0, 0.72 * 2.0 ** level - 0.44 * (level < 2), 0.0)


@dataclass
class CountFilter:
    """A Bloom filter in 2 ** ``bits`` segments (segment, held); an n-gram's first bits say which one holds all its levels."""

    segments: DataFrame
    bits: int

    @staticmethod
    def build(texts: DataFrame, bits: int) -> "CountFilter":
        """All words and pairs of the column ``text``."""

        def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for _, part in slices(batch["text"].tolist()):
                    keys, n = np.unique(ngrams_of(*tokens_of(part)), return_counts=True)
                    segment, ends, keys = by_segment(keys, bits)
                    yield pd.DataFrame({"segment": segment, "keys": packed(keys, ends), "n": packed(n.astype(np.uint32), ends)})

        def fill(rows: pd.DataFrame) -> pd.DataFrame:
            keys, at = np.unique(unpacked(rows["keys"], np.uint32), return_inverse=True)
            levels = np.floor(np.log2(np.bincount(at, unpacked(rows["n"], np.uint32))) + 1e-9).astype(np.int64) + 1
            size = 64 + int(levels.sum()) * BITS_PER_ENTRY // 8
            held = np.zeros(8 * size, np.uint8)
            for level in range(1, levels.max() + 1):
                for place in places(keys[levels >= level], level, size):
                    held[place] = 1
            return pd.DataFrame({"segment": rows["segment"].iloc[:1], "held": [np.packbits(held, bitorder="little").tobytes()]})

        counted = texts.select("text").mapInPandas(count, "segment int, keys binary, n binary")
        return CountFilter(stored(counted.groupBy("segment").applyInPandas(fill, "segment int, held binary"), "ngram-filter"), bits)

    def levels(self, asked: DataFrame) -> DataFrame:
        """(slice, segment, levels) for ``asked`` (slice, segment, keys)."""

        def answer(asked: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
            held = unpacked(own["held"], np.uint8)
            found = levels_in(held, unpacked(asked["keys"], np.uint32))
            ends = asked["keys"].map(len).to_numpy(np.int64).cumsum() // 4
            return pd.DataFrame({"slice": asked["slice"], "segment": asked["segment"], "levels": packed(found, ends) if len(asked) else []})

        return asked.groupBy("segment").cogroup(self.segments.groupBy("segment")).applyInPandas(answer, "slice long, segment int, levels binary")

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """The counts of a few n-grams, each as the middle of its level, 0 if it is not held."""
        order = np.argsort(keys)
        segment, ends, rest = by_segment(keys[order], self.bits)
        asked = pd.DataFrame({"slice": 0, "segment": segment, "keys": packed(rest, ends)})
        answers = self.levels(self.segments.sparkSession.createDataFrame(asked, "slice long, segment int, keys binary")).orderBy("segment").toPandas()
        found = np.zeros(len(keys))
        found[order] = middle(unpacked(answers["levels"], np.uint8).astype(np.float64))
        return found


@dataclass
class Totals:
    """What each worker knows: corpus totals, and the frequent words with their counts in key order."""

    tokens: int
    types: int
    scale: float  # of the filter's word counts, so that they sum up to the corpus
    keys: np.ndarray
    counts: np.ndarray

    def unigram_log(self, n):
        return np.log10((n + ADDED) / (self.tokens + ADDED * (self.types + 1)))

    def score(self, texts: list[str], levels: np.ndarray) -> dict[str, pa.Array]:
        """Scores of a slice of texts; ``levels`` are those of its n-grams in key order."""
        tokens, starts = tokens_of(texts)
        lengths = np.diff(np.append(starts, len(tokens)))
        text = np.repeat(np.arange(len(texts)), lengths)
        _, ngram = np.unique(ngrams_of(tokens, starts), return_inverse=True)
        held = middle(levels.astype(np.float64))[ngram]
        word, at = np.unique(tokens, return_inverse=True)

        near = np.minimum(np.searchsorted(self.keys, word), max(len(self.keys) - 1, 0))
        known = self.keys[near] == word if len(self.keys) else np.zeros(len(word), bool)
        exact = np.where(known, self.unigram_log(self.counts[near] if len(self.keys) else 0), 0.0)

        own, pair = held[: len(tokens)] * self.scale, held[len(tokens):]
        alone = np.where(own > 0, own, 1) / (self.tokens + 1)
        before = np.roll(own, 1)
        before[starts] = own[starts + lengths - 1]
        pair = np.minimum(pair, before)
        trust = before / (before + TRUST)
        blended = np.log10(trust * pair / np.maximum(before, 1) + (1 - trust) * alone)

        other = np.flatnonzero(~known[at])
        other = other[np.lexsort((tokens[other], text[other]))]
        key, of = tokens[other], text[other]
        new = np.flatnonzero(np.append(True, (key[1:] != key[:-1]) | (of[1:] != of[:-1]))[: len(key)])
        times, key = np.diff(np.append(new, len(key))), key[new].view(np.int64)
        cut = pa.array(np.searchsorted(of[new], np.arange(len(texts) + 1)), pa.int32())

        def total(values):
            return np.bincount(text, values, len(texts))

        return {"n_tokens": pa.array(lengths), "n_known": pa.array(total(known[at]).astype(np.int64)), "base_score": pa.array(total(exact[at])),
                "score": pa.array(total(blended)), "other": pa.ListArray.from_arrays(cut, pa.array(key)),
                "times": pa.ListArray.from_arrays(cut, pa.array(times))}


@dataclass
class Model(Totals):
    filter: CountFilter

    def totals(self) -> Totals:
        return Totals(self.tokens, self.types, self.scale, self.keys, self.counts)


def train(texts: DataFrame, text: str = "text", frequent: int = FREQUENT) -> tuple[Model, DataFrame]:
    """The model, and the exact counts (key, n) of all words."""
    texts = texts.select(F.coalesce(F.col(text), F.lit("")).alias("text"))
    words = stored(count_words(texts), "word-counts")
    level = F.floor(F.log2("n") + 1e-9) + 1
    tokens, types, shown = 0, 0, 0.0
    for q, n, k in words.groupBy(level.alias("level")).agg(F.sum("n"), F.count("n")).collect():
        tokens, types, shown = tokens + n, types + k, shown + k * float(middle(np.float64(q)))
    common = words.where(F.col("n") * frequent >= tokens).orderBy("key").toArrow()
    keys = common["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    counts = CountFilter.build(texts, max(LEAST_BITS, (tokens // SEGMENT_TOKENS).bit_length()))
    return Model(tokens, types, tokens / shown if shown else 1.0, keys[order], common["n"].to_numpy()[order], counts), words


def sliced(docs: DataFrame, bits: int) -> DataFrame:
    """The rows of ``docs`` (row, text and others) with their slice, and for each slice and segment a row with the n-grams to ask for."""
    added = [T.StructField("slice", T.LongType()), T.StructField("segment", T.IntegerType()), T.StructField("keys", T.BinaryType())]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, part in slices(batch.column("text").to_pylist()):
                own = batch.slice(start, len(part))
                number, names = own.column("row")[0].as_py(), [*batch.schema.names, "slice", "segment", "keys"]
                yield pa.RecordBatch.from_arrays([*own.columns, pa.array([number] * len(part), pa.int64()), pa.nulls(len(part), pa.int32()),
                                                  pa.nulls(len(part), pa.binary())], names)
                segment, ends, keys = by_segment(np.unique(ngrams_of(*tokens_of(part))), bits)
                yield pa.RecordBatch.from_arrays([*[pa.nulls(len(ends), c.type) for c in own.columns], pa.array([number] * len(ends), pa.int64()),
                                                  pa.array(segment), pa.array(packed(keys, ends), pa.binary())], names)

    return docs.mapInArrow(cut, T.StructType([T.StructField(f.name, f.dataType) for f in docs.schema] + added))


def scored(docs: DataFrame, model: Model, words: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of each row with n_tokens, n_known, base_score and score."""
    shared = docs.sparkSession.sparkContext.broadcast(model.totals())
    docs = docs.select(*keep, F.monotonically_increasing_id().alias("row"), F.col(text).alias("text"))
    parts = stored(sliced(docs, model.filter.bits), "slices")
    answers = model.filter.levels(parts.where("segment IS NOT NULL").select("slice", "segment", "keys"))

    def score(rows: pa.Table, answers: pa.Table) -> pa.Table:
        levels = b"".join(answers.sort_by("segment")["levels"].to_pylist())
        found = shared.value.score([t or "" for t in rows["text"].to_pylist()], np.frombuffer(levels, np.uint8))
        return pa.table({**{c: rows[c] for c in (*keep, "row")}, **found})

    counts, sums, lists = ("n_tokens", "n_known"), ("base_score", "score"), ("other", "times")
    kinds = {**dict.fromkeys(counts, T.LongType()), **dict.fromkeys(sums, T.DoubleType()), **dict.fromkeys(lists, T.ArrayType(T.LongType()))}
    result = T.StructType([T.StructField(f.name, f.dataType) for f in docs.schema if f.name != "text"] + [T.StructField(*k) for k in kinds.items()])
    rows = parts.where("segment IS NULL").select(*keep, "row", "slice", "text")
    rows = stored(rows.groupBy("slice").cogroup(answers.groupBy("slice")).applyInArrow(score, result), "scores")
    other = rows.select("row", F.inline(F.arrays_zip(F.col("other").alias("key"), F.col("times").alias("times"))))
    n = F.coalesce("n", F.lit(0))
    log = F.log10((n + ADDED) / (model.tokens + ADDED * (model.types + 1)))
    rest = (other.join(words, "key", "left").groupBy("row")
            .agg(F.sum(F.when(n > 0, F.col("times")).otherwise(0)).alias("known"), F.sum(F.col("times") * log).alias("log")))
    return rows.join(rest, "row", "left").select(
        *keep, "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        (F.col("base_score") + F.coalesce("log", F.lit(0.0))).alias("base_score"), "score")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of every document, learned from nine tenths of them."""
    docs = read_corpus(spark, data_dir, "documents").withColumn("held_out", held_out(F.col("doc_id"), 10, 0))
    model, words = train(docs.where("NOT held_out"))
    found = scored(docs, model, words, keep=("doc_id", "held_out"))
    return found.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
