"""Quality rules for documents and for the hosts they come from.

Every text is measured and checked against rules.  Failures are counted for each
host; a host's failure rate is shrunk towards that of all hosts by a beta prior
fitted to the hosts' rates, so that a few bad documents don't condemn a small
host.  Documents of a host that fails a rule too often are dropped with it.

Defined results: a NULL text has no words and fails; documents without a host are
judged by their own measures alone; repeated rows are judged and counted each.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.llm.corpus import LINE_SPACES, read_corpus, spaced_words, stored

WINDOW_WORDS = 3
SYMBOLS = "#*$%&|<>"
#: Rules that drop a document by itself, and further ones that count for its host only.
OWN_RULES = {"short": "n_words < 50", "repetitive": "100 * n_repeat_words > 50 * n_words"}
HOST_RULES = {**OWN_RULES, "symbols": "10 * n_symbols > word_chars", "repeated_lines": "n_dup_lines > 0 AND 20 * n_dup_lines > n_words"}
#: Failure rate, after shrinking, above which a host is dropped.
MAX_HOST_RATE = 0.5


def without(text: Column, chars: str) -> Column:
    return reduce(lambda t, c: F.replace(t, F.lit(c), F.lit("")), chars, text)


def tail(array: str, start: int) -> Column:
    """The elements of an array column from position ``start`` on."""
    return F.slice(array, F.lit(start), F.size(array) + 1)


def measured(docs: DataFrame) -> DataFrame:
    """The measures of each text of ``docs`` (doc_id, host, text), all computed within the row.

    n_words; word_chars (characters in words); n_symbols; n_dup_lines (lines with a
    word that equal an earlier one); n_repeat_words (words in three-word windows
    that occur twice or more in the text).
    """
    text = F.coalesce("text", F.lit(""))
    ids, done = ["doc_id", "host"], ["doc_id", "host", "n_words", "word_chars", "n_symbols", "n_dup_lines"]
    rows = docs.select(*ids, spaced_words(text).alias("words"), F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^ \t-\r]")).alias("lines"),
                       F.length(without(text, " \n" + LINE_SPACES)).alias("word_chars"),
                       (F.length(text) - F.length(without(text, SYMBOLS))).alias("n_symbols"))
    rows = rows.select(*ids, F.size("words").alias("n_words"), "word_chars", "n_symbols", "words",
                       (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
                       F.zip_with("words", tail("words", 2), lambda a, b: F.xxhash64(a, b)).alias("pairs"))
    whole = F.greatest(F.size("words") - 2, F.lit(0))
    rows = rows.select(*done, F.zip_with(F.slice("pairs", F.lit(1), whole), F.slice("words", F.lit(3), whole),
                                         lambda pair, word: F.xxhash64(pair, word)).alias("windows"))
    # Most texts repeat no window; the others sort theirs, so that equal ones lie side by side.
    ordered = F.sort_array(F.transform("windows", lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
    rows = rows.select(*done, F.when(F.size(F.array_distinct("windows")) < F.size("windows"), ordered).alias("ordered"))
    both = F.zip_with("ordered", tail("ordered", 2), lambda a, b: F.when(a["w"] == b["w"], F.array(a["i"], b["i"])))
    rows = rows.select(*done, F.sort_array(F.array_distinct(F.flatten(F.array_compact(both)))).alias("starts"))
    new = F.zip_with("starts", tail("starts", 2), lambda a, b: F.least(F.lit(WINDOW_WORDS), F.coalesce(b - a, F.lit(WINDOW_WORDS))))
    repeated = F.coalesce(F.aggregate(new, F.lit(0), lambda total, n: total + n), F.lit(0))
    return rows.select(*ids, *[F.col(c).cast("long") for c in done[2:]], repeated.cast("long").alias("n_repeat_words"))


def host_rates(rows: DataFrame, rules: dict[str, str] = HOST_RULES) -> DataFrame:
    """Each host's documents and its failure rate by rule, shrunk by the rule's beta prior."""
    hosts = rows.where("host IS NOT NULL").groupBy("host").agg(
        F.count("*").alias("n_docs"), *[F.count_if(F.expr(rule)).alias(name) for name, rule in rules.items()])
    sums = hosts.agg(F.count("*").alias("hosts"), F.sum("n_docs").alias("docs"), *[F.sum(r).alias(r) for r in rules],
                     *[F.sum(F.col(r) * F.col(r) / F.col("n_docs")).alias(f"{r}_squares") for r in rules]).first()
    rates = []
    for rule in rules:
        mean = (sums[rule] or 0) / (sums["docs"] or 1)
        spread = mean * (1 - mean)
        # How far the hosts' rates differ beyond what chance does to samples of their sizes.
        between = (sums[f"{rule}_squares"] or 0) / (sums["docs"] or 1) - mean**2 - spread * sums["hosts"] / (sums["docs"] or 1)
        weight = min(max(spread / between - 1, 1.0), 1e6) if between > 0 else 1e6
        rates.append(((F.col(rule) + mean * weight) / (F.col("n_docs") + weight)).alias(rule))
    return hosts.select("host", "n_docs", *rates)


def judged(docs: DataFrame, doc_id: str = "doc_id", host: str = "source", text: str = "text", max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """Measures of each document with base_failed (by its own measures), host_failed and kept."""
    rows = stored(measured(docs.select(F.col(doc_id).alias("doc_id"), F.col(host).alias("host"), F.col(text).alias("text"))), "measures")
    failing = host_rates(rows).where(F.greatest(*HOST_RULES) > max_rate).select("host", F.lit(True).alias("failing"))
    own = F.expr(" OR ".join(f"({r})" for r in OWN_RULES.values()))
    out = rows.join(failing, "host", "left").withColumns({"base_failed": own, "host_failed": F.coalesce("failing", F.lit(False))})
    return out.drop("failing").withColumn("kept", ~F.col("base_failed") & ~F.col("host_failed"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document; its source is its host."""
    return judged(read_corpus(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "host_failed")
