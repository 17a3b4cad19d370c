"""Removing passages that repeat across documents, by windows of three lines.

A line ends at a line break or behind a sentence, so a passage is found whatever
its layout.  Where ``SPAN_WORDS`` words follow each other without such an end, a line
also ends behind the one with the least hash.  These places depend on the words around
them only, so two copies of a passage are cut alike, and any 50 words hold three whole
lines.  Every three consecutive lines are a window.  Windows that occur more
than once in the corpus stay where they occur first, by document id and position;
the words covered by later occurrences are removed.  Neighbouring ones are one passage,
so lists and verse count as a whole.

All windows are shuffled once, with their place; texts are cut again only by words.
Windows that a good part of all documents hold are dealt to many tasks.

Defined results: a text of fewer than three lines is one window; passages of under
``MIN_CHARS`` characters stay; NULL and empty texts stay; equal rows with
one id count as one document; a document without an id stays as it is.  Texts are
handled whole, however long, and columns of any name pass through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from innsight.llm.corpus import read_corpus, spare_name, stored

WINDOW_LINES = 3
MIN_CHARS = 60
#: A power of two.
SPAN_WORDS = 8
#: A window's place is its first word and, in the last bits, its number of words; the hash's last bits go above it.
SIZE_BITS, PLACE_BITS = 5, 36
#: Documents looked at to find very common windows, how many of them make one common, and the tasks that share it.
SKEW_SAMPLE, COMMON, SHARES = 4096, 82, 256


def words_of(text: Column) -> Column:
    """A text's words, cut at spaces and behind other white space, which stays; runs of these give blank words."""
    return F.split(F.regexp_replace(text, r"([\t-\r])", "$1 "), " ")


def hashes_of(words: Column) -> Column:
    """Each word's hash, NULL for blank ones, so that hashes of windows pass over them."""
    bare = F.transform(words, lambda x: F.rtrim(x, F.lit("\t\n\x0b\x0c\r")))
    return F.transform(bare, lambda x: F.when(x != "", F.xxhash64(x)))


def windows(docs: DataFrame) -> DataFrame:
    """(w, doc_id, place): the hash and place of each window of ``docs`` (doc_id, text)."""
    low = (1 << 31) - 1
    df = docs.where("doc_id IS NOT NULL AND text != ''").select("doc_id", words_of(F.col("text")).alias("words"))
    df = df.withColumn("hashes", hashes_of(F.col("words")))

    def mark(word: Column, at: Column) -> Column:
        """The word's hash above its place, counted down so that the last of equal words is least; below 0 at the end of a line."""
        own = F.get(F.col("hashes"), at)
        rank = (F.when(own.isNull(), F.lit(low << 32)).when(F.substring(word, -1, 1).isin("\n", "\r", ".", "!", "?"), F.lit(-1 << 63))
                .otherwise(own.bitwiseAND(F.lit(low << 32))))
        return rank.bitwiseOR(F.lit(low) - at)

    df = df.select("doc_id", "hashes", F.transform("words", mark).alias("least"))

    def least_of_two(step: int) -> Column:
        return F.transform("least", lambda m, at: F.least(m, F.get(F.col("least"), at - step)))

    step = 1
    while step < SPAN_WORDS:
        df, step = df.withColumn("least", least_of_two(step)), 2 * step
    # The least of each span up to a word; these come in the order of their places, as spans move on word by word.
    # Before the first whole span, only ends of lines count.
    new = F.filter("least", lambda m, at: ((m < 0) | (at >= SPAN_WORDS - 1))
                   & ((at == 0) | (m != F.get(F.col("least"), at - 1)) | ((m >= 0) & (at == SPAN_WORDS - 1))))
    places = F.transform(new, lambda m: (F.lit(low + 1) - m.bitwiseAND(F.lit(low))).cast("int"))
    df = df.select("doc_id", "hashes", F.concat(F.filter(places, lambda p: p < F.size("hashes")), F.array(F.size("hashes"))).alias("ends"))

    def window(end: Column, at: Column) -> Column:
        start = F.when(at == 0, 0).otherwise(F.get(F.col("ends"), at - 1))
        size = F.coalesce(F.get(F.col("ends"), at + WINDOW_LINES - 1), F.size("hashes")) - start
        return F.struct(F.xxhash64(F.slice("hashes", start + 1, size)).alias("w"),
                        (start.cast("long") * (1 << SIZE_BITS) + size).alias("place"))

    count = F.greatest(F.size("ends") - WINDOW_LINES + 1, F.lit(1))
    return df.select("doc_id", F.inline(F.transform(F.slice("ends", F.lit(1), count), window))).select("w", "doc_id", "place")


def common_windows(docs: DataFrame) -> list[int]:
    """Windows that at least one document in fifty holds, as a sample of documents shows; they only steer how rows are dealt out."""
    every = max(docs.count() // SKEW_SAMPLE, 1)
    sample = windows(docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0))
    counts = sample.groupBy("w").count().where(F.col("count") >= COMMON)
    return [r.w for r in counts.orderBy(F.desc("count")).limit(1000).collect()]


def later_windows(docs: DataFrame) -> DataFrame:
    """(w, doc_id, place): windows of ``docs`` (doc_id, text) that occurred before."""
    common = common_windows(docs)
    is_common = F.col("w").isin(common) if common else F.lit(False)
    share = F.when(is_common, F.pmod(F.xxhash64("doc_id"), F.lit(SHARES)).cast("int")).otherwise(0)
    order = Window.partitionBy("w", "share").orderBy("doc_id", "place")
    rows = windows(docs).withColumn("share", share).withColumn("nth", F.rank().over(order))
    if not common:
        return rows.where("nth > 1").select("w", "doc_id", "place")
    # Of a common window, each share has a first occurrence; only the first of these stays.
    rows = stored(rows.where((F.col("nth") > 1) | is_common).select("w", "doc_id", "place", "nth"), "windows")
    first = rows.where((F.col("nth") == 1) & is_common).groupBy("w").agg(F.min(F.struct("doc_id", "place")).alias("first"))
    rows = rows.join(F.broadcast(first), "w", "left")
    return rows.where((F.col("nth") > 1) | (F.struct("doc_id", "place") != F.col("first"))).select("w", "doc_id", "place")


def without_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", removed: str = "n_removed") -> DataFrame:
    """``docs`` with repeated passages taken out of ``text``; the column ``removed`` counts the words taken out."""
    again = later_windows(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")))
    key, found, words, hashes, passages = (spare_name(docs, n) for n in ("_key", "_found", "_words", "_hashes", "_passages"))
    place = F.lit((1 << PLACE_BITS) - 1)
    again = again.groupBy(F.col("doc_id").alias(key)).agg(
        F.collect_set(F.shiftleft("w", PLACE_BITS).bitwiseOR(F.col("place"))).alias(found))
    rows = docs.join(again, F.col(doc_id) == F.col(key), "left")
    rows = rows.withColumn(words, words_of(F.when(F.col(found).isNotNull(), F.col(text)))).withColumn(hashes, hashes_of(F.col(words)))

    def start(f: Column) -> Column:
        return F.shiftright(f.bitwiseAND(place), SIZE_BITS).cast("int")

    def end(f: Column) -> Column:
        return start(f) + f.bitwiseAND(F.lit((1 << SIZE_BITS) - 1)).cast("int")

    def is_own(f: Column) -> Column:
        """Rows may share an id; a window counts for the row that has it at this place."""
        w = F.xxhash64(F.slice(hashes, start(f) + 1, end(f) - start(f)))
        return (end(f) <= F.size(hashes)) & (F.shiftleft(w, PLACE_BITS) == f.bitwiseAND(F.lit(-1 << PLACE_BITS)))

    spans = F.transform(F.filter(found, is_own), lambda f: F.struct(start(f).alias("a"), end(f).alias("b")))
    rows = rows.withColumn(found, F.sort_array(spans))
    # Windows that touch are one passage: it begins where the one before ends earlier, and ends where the next begins later.
    begins = F.filter(found, lambda s, i: (i == 0) | (s["a"] > F.get(F.col(found), i - 1)["b"]))
    stops = F.filter(found, lambda s, i: (i == F.size(found) - 1) | (F.get(F.col(found), i + 1)["a"] > s["b"]))
    rows = rows.withColumn(passages, F.zip_with(begins, stops, lambda s, e: F.struct(s["a"].alias("a"), e["b"].alias("b"))))
    rows = rows.withColumn(passages, F.filter(
        passages, lambda p: F.length(F.array_join(F.slice(words, p["a"] + 1, p["b"] - p["a"]), " ")) + 1 >= MIN_CHARS))

    def kept(b: Column, i: Column) -> Column:
        """The text from a passage's end to the next passage or the text's end."""
        stop = F.coalesce(F.get(F.col(passages), i)["a"], F.size(words))
        part = F.array_join(F.slice(words, b + 1, stop - b), " ")
        return F.when(stop == b, "").when(stop == F.size(words), part).otherwise(F.concat(part, F.lit(" ")))

    behind = F.concat(F.array(F.lit(0)), F.transform(passages, lambda p: p["b"]))
    text_left = F.regexp_replace(F.array_join(F.transform(behind, kept), ""), r"([\t-\r]) ", "$1")
    count = F.aggregate(passages, F.lit(0), lambda n, p: n + p["b"] - p["a"])
    none = F.coalesce(F.size(passages) <= 0, F.lit(True))
    # A generator keeps later filters on the text from being moved below, where they would put it together twice.
    result = F.struct(F.when(none, F.col(text)).otherwise(text_left).alias(key), F.when(none, 0).otherwise(count).cast("long").alias(removed))
    rows = rows.select(*[F.col(f"`{c}`") for c in docs.columns if c != text], F.inline(F.array(result)))
    return rows.select(*[F.col(key).alias(text) if c == text else F.col(f"`{c}`") for c in docs.columns], removed)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without passages that occurred before, and the number of words taken out."""
    return without_repeats(read_corpus(spark, data_dir, "documents").select("doc_id", "text"))
