"""Near-duplicate documents by SimHash, compared at the anchors of a covering code.

A document's fingerprint has 64 bits.  Anchors are the words of the Hamming code
over bits 1 to 63 (bit 0 is free): every fingerprint lies within one bit of an
anchor.  Two fingerprints that differ in two bits have one between them, so both
lie within two bits of its anchor.  Each fingerprint is therefore copied to all
anchors within two bits - 32 at most - and compared only with the others there.
At most 4,034 different fingerprints fit around one anchor, whatever the data.

Texts with equal fingerprints are one fingerprint from here on, so groups of
copies cost nothing.  Linked fingerprints are joined into components by hooking
each on its smallest neighbour and contracting, in distributed rounds.

Defined results: a text without words has fingerprint zero and is linked like any
other; a component whose ids are all NULL has a NULL id; repeated rows stay.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.llm.corpus import read_corpus, stored

SHINGLE_WORDS, MAX_BITS, HASH_SEED = 3, 2, 42


def fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """Bit i is set if it is set in over half of the shingles' hashes. Signed, as Spark stores it."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-1].tolist()]
    ends = (ends[min(shingle, len(words)) - 1:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[a:b], HASH_SEED) for a, b in zip(starts, ends)), np.uint64, len(ends))
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 65536):
        bits = np.unpackbits(hashes[i:i + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(shingle: int = SHINGLE_WORDS):
    """The fingerprint of a text column, as a UDF."""

    @F.pandas_udf("long")
    def of(text: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in text], dtype="int64")

    return of


def anchors(fp: Column) -> Column:
    """All anchors within two bits of a fingerprint.

    The syndrome s is the exclusive or of the positions of the set bits; the
    anchors are reached by flipping bits i and i^s, and bit 0 counts for nothing.
    """
    signed = [sum(1 << p for p in range(64) if p >> k & 1) for k in range(6)]
    signed = [m - (1 << 64) if m >> 63 else m for m in signed]
    s = sum((F.shiftleft(F.bit_count(fp.bitwiseAND(F.lit(m))) % 2, k) for k, m in enumerate(signed)), F.lit(0))
    one = F.lit(1).cast("long")

    def flipped(i: Column) -> Column:
        # Shift counts are taken from columns, which the shift functions of the API don't accept.
        return F.call_function("shiftleft", one, i)

    plain = fp.bitwiseAND(F.lit(-2))
    pairs = F.filter(F.sequence(F.lit(0), F.lit(63)), lambda i: i < i.bitwiseXOR(s))
    near = F.transform(pairs, lambda i: plain.bitwiseXOR(flipped(i)).bitwiseXOR(flipped(i.bitwiseXOR(s))).bitwiseAND(F.lit(-2)))
    return F.when(s == 0, F.array(plain)).otherwise(near)


def local_links(group: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect the fingerprints of one anchor as all their close pairs do, one for each but the first."""
    left, links = np.sort(group), []
    while len(left):
        queue, left = [left[0]], left[1:]
        for at in queue:  # grows while it is read
            near = np.bitwise_count((left ^ at).view(np.uint64)) <= max_bits
            links += [(int(at), int(x)) for x in left[near]]
            queue.extend(left[near])
            left = left[~near]
    return links


def close_fingerprints(fps: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect the different fingerprints ``fp`` of ``fps`` within ``max_bits`` bits."""
    if not 0 <= max_bits <= 2:
        raise ValueError("anchors within two bits find pairs that differ in two bits at most")

    @F.pandas_udf("array<struct<a:long,b:long>>")
    def links(groups: pd.Series) -> pd.Series:
        return pd.Series([[{"a": a, "b": b} for a, b in local_links(np.asarray(g, np.int64), max_bits)] for g in groups])

    # Fingerprints take little room but have many anchors: without a number of its own this step would run in a few tasks.
    spread = fps.select("fp").repartition(int(fps.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    near = (spread.select("fp", F.explode(anchors(F.col("fp"))).alias("anchor"))
            .groupBy("anchor").agg(F.collect_set("fp").alias("group")).where(F.size("group") > 1))
    return near.select(F.inline(links("group"))).distinct()


def connected(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); nodes have one root if links connect them.

    In each round every node moves to its smallest neighbour, if that is smaller,
    and links follow.  Fingerprints are in random order, so a constant share of
    the nodes vanishes each time.
    """
    edges = stored(links.union(links.select("b", "a")).distinct(), "links")
    roots = edges.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct()
    while not edges.isEmpty():
        up = edges.groupBy("a").agg(F.least("a", F.min("b")).alias("up"))
        roots = stored(roots.join(up, roots.root == up.a, "left").select("node", F.coalesce("up", "root").alias("root")), "roots")
        ends = up.select(F.col("a").alias("b"), F.col("up").alias("up_b"))
        moved = edges.join(up, "a").join(ends, "b").where("up != up_b")
        edges = stored(moved.select(F.col("up").alias("a"), F.col("up_b").alias("b")).distinct(), "links")
    return roots


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS, keep: tuple[Column, ...] = ()) -> DataFrame:
    """``doc_id``, ``fp``, ``component_id`` and ``root`` for each row.

    ``component_id`` is the smallest id of all documents reached over links, and
    ``root`` a fingerprint that stands for the component.  ``keep`` adds columns
    made from the row.
    """
    rows = stored(docs.select(F.col(doc_id).alias("doc_id"), fingerprints(shingle)(F.col(text)).alias("fp"), *keep), "fingerprints")
    first = rows.groupBy("fp").agg(F.min("doc_id").alias("first"))
    roots = connected(close_fingerprints(first.select("fp"), max_bits))
    grouped = first.join(roots, first.fp == roots.node, "left").select("fp", "first", F.coalesce("root", "fp").alias("root"))
    ids = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    return rows.join(grouped.select("fp", "root").join(ids, "root"), "fp")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and component of every document."""
    found = near_duplicates(read_corpus(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
