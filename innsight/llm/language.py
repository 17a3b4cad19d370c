"""Language identification with one Bloom filter that answers for all languages.

The filter's cells are bitmasks with a bit for each language.  A character n-gram
that is usual in a language sets that language's bit in a few cells; the AND of an
n-gram's cells gives all languages that contain it.  For a text, each language's
share of contained n-grams is corrected for the filter's false positives, and the
largest share decides.

An n-gram is usual in a language if it makes up at least ``MIN_SHARE`` of the
n-grams of its training texts, so a language has 1 / ``MIN_SHARE`` of them at most
and the filter's size is bounded.

Defined results: a text that is NULL or has no letter is ``und`` with score 0, as
is every text if there is nothing to learn from; of equal languages the first by
name wins; repeated rows are judged each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.llm.corpus import read_corpus, sample_of_each, slices, stored

GRAM_CHARS = 4
MIN_SHARE = 2e-5
TRAINING_ROWS = 50_000
CELLS, PROBES = 1 << 21, 3
UNKNOWN = "und"
MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def grams(text: str, size: int = GRAM_CHARS) -> np.ndarray:
    """Hashes of the n-grams of ``text`` in lower case; runs without letters count as one space each."""
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
    points = np.where((points >= 0xC0) | (points >= 97) & (points <= 122), points, 32).astype(np.uint64)
    keep = np.append(True, points[:-1] != 32) | (points != 32)
    points = points[keep]
    if len(points) < size:
        return np.zeros(0, np.uint64)
    out = points[: len(points) - size + 1].copy()
    for i in range(1, size):
        out = out * np.uint64(0x100000001B3) + points[i: len(points) - size + 1 + i]
    return out ^ out >> np.uint64(29)


def cells_of(hashes: np.ndarray) -> list[np.ndarray]:
    return [(hashes * m >> np.uint64(40)).astype(np.int64) % CELLS for m in MULTIPLIERS[:PROBES]]


@dataclass
class LanguageFilter:
    """``masks`` has a row of cells for each 64 languages; ``chance`` is each language's false-positive rate."""

    languages: list[str]
    masks: np.ndarray
    chance: np.ndarray

    @staticmethod
    def build(usual: dict[str, np.ndarray]) -> "LanguageFilter":
        languages = sorted(usual)
        masks = np.zeros((1 + len(languages) // 64, CELLS), np.uint64)
        chance = np.zeros(len(languages))
        for i, lang in enumerate(languages):
            bit = np.uint64(1 << i % 64)
            for cells in cells_of(usual[lang]):
                masks[i // 64, cells] |= bit
            chance[i] = np.mean(masks[i // 64] & bit > 0) ** PROBES
        return LanguageFilter(languages, masks, chance)

    def predict(self, text: str | None) -> tuple[str, float]:
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        total, found = 0, np.zeros(len(self.languages))
        for at in range(0, len(text), 1_000_000):
            hashes = grams(text[max(0, at - GRAM_CHARS + 1): at + 1_000_000])
            total += len(hashes)
            cells = cells_of(hashes)
            for row, masks in enumerate(self.masks):
                held = np.bitwise_and.reduce([masks[c] for c in cells])
                for i in range(64 * row, min(64 * row + 64, len(found))):
                    found[i] += np.count_nonzero(held & np.uint64(1 << i % 64))
        share = np.clip((found / max(total, 1) - self.chance) / (1 - self.chance), 0, 1)
        best = int(share.argmax())
        return self.languages[best], float(share[best])


def train_filter(labelled: DataFrame, text: str = "text", lang: str = "lang", doc_id: str = "doc_id",
                 rows: int = TRAINING_ROWS, min_share: float = MIN_SHARE) -> LanguageFilter:
    """Learn from about ``rows`` labelled rows, all of rare languages; ``doc_id`` only draws the sample."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, texts in batch.groupby("lang")["text"]:
                for _, part in slices(texts.tolist()):
                    gram, n = np.unique(grams("\n".join(part)), return_counts=True)
                    yield pd.DataFrame({"lang": name, "gram": gram.view(np.int64), "n": n})

    known = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    known = sample_of_each(known, rows, doc_id, lang).select(F.col(lang).alias("lang"), F.col(text).alias("text"))
    counts = stored(known.mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")),
                    "language-grams")
    usual = {}
    for name, total in counts.groupBy("lang").agg(F.sum("n")).collect():
        own = counts.where((F.col("lang") == name) & (F.col("n") >= min_share * total)).select("gram")
        usual[name] = own.toArrow()["gram"].to_numpy().view(np.uint64)
    return LanguageFilter.build(usual)


def language_of(spark: SparkSession, model: LanguageFilter, text: Column) -> Column:
    """A struct (lang, score) for each text. ``model`` has a fixed size and is sent to each worker once."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang", "score"])

    return predict(text)


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document is kept from training: by the checksum of its id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_corpus(spark, data_dir, "documents")
    out = held_out(F.col("doc_id"), 4, 2)
    model = train_filter(docs.where(~out))
    found = docs.select("doc_id", out.alias("held_out"), language_of(spark, model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
