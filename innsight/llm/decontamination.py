"""Benchmark decontamination: which words of a document also stand in a test item.

Test items are cut into windows of consecutive words.  One Aho-Corasick automaton
holds all windows; each word of the items has a number of three digits there, so
that no state has many ways on.  A document is read once, from its first to its
last word, and a match ends at a word's position.  Only documents with a match are then read
again to map these words to character offsets of the original text.

Defined results: a NULL or empty text has no words and no hits; items without
words match nothing; items with equal windows are all reported; repeated rows are
judged each; columns beside the named ones are ignored.
"""

from __future__ import annotations

import re
from collections import defaultdict

import ahocorasick
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.llm.corpus import read_corpus, stored

WINDOW_WORDS = 10
#: Item words that one automaton takes; it needs about 400 bytes for each of them.
AUTOMATON_WORDS = 250_000
#: Digits, letters a-z and everything beyond ASCII make up words.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
FOLDED = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
#: The digits of a word's number are characters of three ranges of 85, the first without an end; other words share one.
DIGITS, OTHER_WORD = 3, "\0\0\0"
HITS = ("n_words long, n_hit long, items array<string>, first_word array<int>, end_word array<int>, "
        "start array<int>, end array<int>")


def folded_words(text: str | None) -> list[bytes]:
    """Words in lower case (A-Z only), as UTF-8."""
    return (text or "").encode("utf-8", "replace").translate(FOLDED).split()


def word_code(number: int) -> str:
    return chr(171 + number // 7225) + chr(86 + number // 85 % 85) + chr(1 + number % 85)


def build_automaton(items: list[tuple[str, str]], window: int = WINDOW_WORDS):
    """(word codes, automaton) for (item id, text) pairs; the automaton is None without any word."""
    codes: dict[bytes, str] = {}
    found: dict[str, set[str]] = defaultdict(set)
    for item, text in items:
        line = [codes.setdefault(w, word_code(len(codes))) for w in folded_words(text)]
        for i in range(max(1, len(line) - window + 1) if line else 0):
            found["".join(line[i:i + window])].add(item)
    if not found:
        return codes, None
    automaton = ahocorasick.Automaton()
    for key, ids in found.items():
        automaton.add_word(key, (len(key) // DIGITS, sorted(ids)))
    automaton.make_automaton()
    return codes, automaton


def merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Half-open ranges in order, with touching and overlapping ones joined."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(ranges):
        if out and a <= out[-1][1]:
            out[-1] = out[-1][0], max(b, out[-1][1])
        else:
            out.append((a, b))
    return out


def find_hits(text: str | None, codes: dict[bytes, str], automaton, known: tuple | None = None) -> tuple:
    """The fields of ``HITS`` for one text; ``known`` has those found with earlier automata."""
    words = folded_words(text)
    items, ranges = (set(known[0]), list(zip(known[1], known[2]))) if known else (set(), [])
    if automaton and words:
        code = codes.get
        for last, (size, ids) in automaton.iter("".join([code(w, OTHER_WORD) for w in words])):
            ranges.append((last // DIGITS - size + 1, last // DIGITS + 1))
            items.update(ids)
    if not ranges:
        return len(words), 0, [], [], [], [], []
    ranges = merged(ranges)
    spans = [m.span() for m in WORD.finditer(text)]
    return (len(words), sum(b - a for a, b in ranges), sorted(items), [a for a, _ in ranges], [b for _, b in ranges],
            [spans[a][0] for a, _ in ranges], [spans[b - 1][1] for _, b in ranges])


def _scanner(shared: Broadcast, window: int):
    """The UDF that scans texts with the items of ``shared``; a worker builds its automaton once."""
    built = []

    @F.pandas_udf(HITS)
    def scan(text: pd.Series, items: pd.Series, first: pd.Series, end: pd.Series) -> pd.DataFrame:
        if not built:
            built.append(build_automaton(shared.value, window))
        rows = [find_hits(t, *built[0], known) for t, *known in zip(text, items, first, end)]
        return pd.DataFrame(rows, columns=[c.split()[0] for c in HITS.split(", ")])

    return scan


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                   item_texts: tuple[str, ...] = ("text",), window: int = WINDOW_WORDS,
                   automaton_words: int = AUTOMATON_WORDS, column: str = "hits") -> DataFrame:
    """``docs`` with a struct ``column``: word counts, found items, and hit ranges in words and characters.

    ``item_texts`` names the columns with questions and answers.  Items beyond
    ``automaton_words`` are spread over several automata, one pass each, so that
    what a worker holds stays bounded.
    """
    spark = docs.sparkSession
    parts = [benchmark.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("item"), F.col(c).alias("text"))
             for c in item_texts]
    items = parts[0]
    for p in parts[1:]:
        items = items.unionByName(p)
    items = items.where(F.col("text").isNotNull())
    words = items.agg(F.sum(F.regexp_count("text", F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")))).first()[0] or 0
    blocks = 1 + words // automaton_words
    none = F.array().cast("array<int>")
    known: tuple[Column, ...] = (F.array().cast("array<string>"), none, none)
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        shared = spark.sparkContext.broadcast([tuple(r) for r in own.collect()])
        docs = docs.withColumn(column, _scanner(shared, window)(F.col(text), *known))
        known = tuple(F.col(column)[c] for c in ("items", "first_word", "end_word"))
        if block + 1 < blocks:
            docs = stored(docs, "decontamination")
    return docs


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document: its words, those that stand in a test item's window, and the items found."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    hits = benchmark_hits(docs, read_corpus(spark, data_dir, "benchmark"))
    return hits.select("doc_id", "hits.n_words", "hits.n_hit", F.size("hits.items").cast("long").alias("n_items"),
                       F.sha2(F.array_join("hits.items", ","), 256).alias("items_sha256"),
                       (F.col("hits.n_hit") > 0).alias("contaminated"),
                       F.arrays_zip("hits.start", "hits.end").alias("spans"))
