"""Secrets in texts: known patterns, and strings that look random to a language model.

Two character Markov models are compared on every long token: one of random
strings, one of ordinary identifiers and words.  A token whose log-likelihood
ratio per character is above a threshold is reported as ``random``.  The models
learn from labelled tokens: values found by the patterns against all others, in
bounded samples of texts with such values and of texts without.

Defined results: a NULL or empty text has no spans; without any secret to learn
from, only patterns report; repeated rows are judged each.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.llm.corpus import read_corpus, sample_of_each

#: Kinds in their order of output, with the pattern, the group whose length counts, and the least length.
PATTERNS = {
    "assign": (re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII), 1, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
RANDOM = "random"
TOKEN = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
TRAINING_ROWS = 20_000
#: Natural-log likelihood ratio per character from which a token counts as random: 0 is equally likely as either.
MIN_RATIO = 0.0


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of the known patterns, those of one kind without overlap from the left."""
    return [(*m.span(), kind) for kind, (pattern, group, least) in PATTERNS.items()
            for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]


def secret_values(text: str) -> list[str]:
    """Long tokens within what the known patterns take for secrets, without the names in front of them."""
    return [token for pattern, group, least in PATTERNS.values() for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least
            for token in TOKEN.findall(m.group(group))]


def in_order(spans: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    kinds = [*PATTERNS, RANDOM]
    return sorted(spans, key=lambda s: (s[0], kinds.index(s[2]), s[1]))


def other_tokens(text: str, spans: list[tuple[int, int, str]]) -> list[tuple[int, int]]:
    """Long tokens that touch none of ``spans``."""
    taken, at, free = sorted((a, b) for a, b, _ in spans), 0, []
    reached = 0  # end of the spans that start before the current token's end
    for token in TOKEN.finditer(text):
        while at < len(taken) and taken[at][0] < token.end():
            reached = max(reached, taken[at][1])
            at += 1
        if reached <= token.start():
            free.append(token.span())
    return free


def transitions(token: str) -> np.ndarray:
    """Each character with the one before it, as a number; a token starts behind character 0."""
    chars = np.frombuffer(b"\0" + token.encode("ascii"), np.uint8).astype(np.int64)
    return chars[:-1] * 128 + chars[1:]


def train_ratios(texts: DataFrame, text: str = "text", doc_id: str = "doc_id", rows: int = TRAINING_ROWS) -> np.ndarray | None:
    """Log-likelihood ratio of each transition, random against ordinary; None without any secret."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros((2, 128 * 128), np.int64)
        for batch in batches:
            for t in batch["text"]:
                for value in secret_values(t):
                    np.add.at(counts[1], transitions(value), 1)
                for a, b in other_tokens(t, pattern_spans(t)):
                    np.add.at(counts[0], transitions(t[a:b]), 1)
        label, pair = counts.nonzero()
        yield pd.DataFrame({"label": label, "pair": pair, "n": counts[label, pair]})

    @F.pandas_udf("boolean")
    def has_secret(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: bool(pattern_spans(t))).astype(bool)

    known = texts.where(F.col(text).isNotNull()).select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    known = sample_of_each(known.withColumn("secret", has_secret("text")), rows, "doc_id", "secret").select("text")
    counted = known.mapInPandas(count, "label long, pair long, n long").groupBy("label", "pair").agg(F.sum("n").alias("n")).toPandas()
    if not (counted["label"] == 1).any():
        return None
    counts = np.full((2, 128, 128), 0.1)
    counts[counted["label"], counted["pair"] // 128, counted["pair"] % 128] += counted["n"]
    rates = np.log(counts / counts.sum(axis=2, keepdims=True))
    return (rates[1] - rates[0]).ravel()


def find_secrets(text: str | None, ratios: np.ndarray | None, min_ratio: float = MIN_RATIO) -> list[tuple[int, int, str]]:
    """All spans of a text in order: patterns, and tokens that the models call random."""
    spans = pattern_spans(text or "")
    if ratios is not None and text:
        spans += [(a, b, RANDOM) for a, b in other_tokens(text, spans) if ratios[transitions(text[a:b])].mean() >= min_ratio]
    return in_order(spans)


def secret_spans(ratios: np.ndarray | None, min_ratio: float = MIN_RATIO):
    """The spans of a text column as an array of (start, end, kind), as a UDF."""

    @F.pandas_udf("array<struct<start:int,end:int,kind:string>>")
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"start": a, "end": b, "kind": k} for a, b, k in find_secrets(t, ratios, min_ratio)] for t in texts],
                         dtype=object)

    return spans


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by pattern, and all spans in code points."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    found = docs.select("doc_id", secret_spans(train_ratios(docs))(F.col("text")).alias("found"))

    def number(kind):
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("found", lambda s: s["kind"] != RANDOM)
    return found.select("doc_id", *map(number, PATTERNS), F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"))
