"""Compressing vectors to short codes, with nearest entries found in a GNAT.

Vectors are made whole numbers and cut into equal parts.  Each part position has a
codebook, improved in a few rounds: every part goes to its nearest entry, and every
entry becomes the mean of its parts.  A vector's code is the number of the nearest
entry for each part.

Nearest entries are searched in a geometric near-neighbour access tree.  A node has
a few entries as split points; each other entry belongs to the child of its nearest
split point.  The node keeps, for each split point and child, the least and largest
distance between them.  A part's distance to a split point then rules out all
children that lie strictly farther away than the best entry so far.  Distances are
rounded towards keeping a child, and what is left is compared by exact squared
distances in whole numbers, so ties go to the lower entry.

Tasks only return sums and counts for each entry, so the codebooks are all that
the driver sees.

Defined results: vectors that are NULL or hold a NULL, NaN or infinite component
are left out; with fewer vectors than entries a codebook has that many; an empty
table gives no rows; rows that share an id are coded each, and of equal ids those
with the smaller vector come first when codebooks start.  Vectors of different or
indivisible length, and components of ``LARGEST`` and more, are refused.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.llm.corpus import read_corpus, stored

PARTS, ENTRIES, ROUNDS, SCALE = 8, 16, 6, 4096
#: Squared distances of scaled components below this fit 64 bits, for up to 1,024 in a part.
LARGEST = 8192.0
SPLIT_POINTS = 4
#: A distance as a floating-point number is off by less than this share of it.
ROUNDING = 2.0 ** -48


def squared(parts: np.ndarray, entry: np.ndarray) -> np.ndarray:
    """Exact squared distances of whole-number rows to one entry."""
    apart = parts - entry
    return np.einsum("ij,ij->i", apart, apart)


@dataclass
class Gnat:
    """A node: split points by number, and for each of their children the distances from every split point."""

    entries: np.ndarray
    splits: list[int]
    children: list["Gnat | None"] = field(default_factory=list)
    least: np.ndarray | None = None
    largest: np.ndarray | None = None

    @staticmethod
    def build(entries: np.ndarray, numbers: list[int] | None = None, degree: int = SPLIT_POINTS) -> "Gnat":
        """A tree over the entries with these numbers (all, if None)."""
        numbers = list(range(len(entries))) if numbers is None else numbers
        splits = [numbers[0]]
        while len(splits) < min(degree, len(numbers)):  # far from one another
            near = np.min([squared(entries[numbers], entries[s]) for s in splits], axis=0)
            near[[numbers.index(s) for s in splits]] = -1
            splits.append(numbers[int(near.argmax())])
        node = Gnat(entries, splits)
        rest = [n for n in numbers if n not in splits]
        if rest:
            apart = np.sqrt(np.array([squared(entries[rest], entries[s]) for s in splits], np.float64))
            home = apart.argmin(axis=0)
            node.least, node.largest = np.full((2, len(splits), len(splits)), np.nan)
            for child in range(len(splits)):
                own = np.flatnonzero(home == child)
                node.children.append(Gnat.build(entries, [rest[i] for i in own], degree) if len(own) else None)
                if len(own):
                    node.least[:, child] = apart[:, own].min(axis=1) * (1 - ROUNDING)
                    node.largest[:, child] = apart[:, own].max(axis=1) * (1 + ROUNDING)
        return node

    def search(self, parts: np.ndarray, best: np.ndarray, number: np.ndarray, rows: np.ndarray) -> None:
        """Improve ``best`` (squared distance) and ``number`` of these ``rows`` of ``parts``."""
        own = parts[rows]
        to_split = np.array([squared(own, self.entries[s]) for s in self.splits])
        for s, apart in zip(self.splits, to_split):
            nearer = (apart < best[rows]) | (apart == best[rows]) & (s < number[rows])
            best[rows[nearer]], number[rows[nearer]] = apart[nearer], s
        apart = np.sqrt(to_split.astype(np.float64))
        for child, node in enumerate(self.children):
            if node is None:
                continue
            reach = np.sqrt(best[rows].astype(np.float64)) * (1 + ROUNDING)
            out = ((apart * (1 - ROUNDING) - self.largest[:, child, None] > reach)
                   | (self.least[:, child, None] - apart * (1 + ROUNDING) > reach)).any(axis=0)
            if not out.all():
                node.search(parts, best, number, rows[~out])


def nearest(parts: np.ndarray, tree: Gnat) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each row's nearest entry; the lower number wins ties."""
    best, number = np.full(len(parts), np.iinfo(np.int64).max), np.full(len(parts), len(tree.entries))
    tree.search(parts, best, number, np.arange(len(parts)))
    return number, best


def whole_vectors(vectors: DataFrame, vector: str, scale: int = SCALE) -> tuple[Column, Column]:
    """Whether a row is kept, and its vector in whole numbers: floor(scale * x)."""
    x = F.col(vector)
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    small = F.assert_true(F.forall(x, lambda v: F.abs(v) < LARGEST), f"components must be below {LARGEST}")
    return x.isNotNull() & finite, F.when(small.isNull(), F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("int")))


def matrix(column: pd.Series, parts: int) -> np.ndarray:
    """Rows, part positions and components of a column of vectors."""
    whole = np.stack(column.to_numpy()).astype(np.int64)
    return whole.reshape(len(whole), parts, -1)


def improved(rows: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks (part, entry, component) after one round over ``rows`` (vector)."""
    trees = [Gnat.build(book) for book in books]

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums, counts = np.zeros_like(books), np.zeros(books.shape[:2], np.int64)
        for batch in batches:
            if len(batch):
                vectors = matrix(batch["vector"], len(books))
                for p, tree in enumerate(trees):
                    number, _ = nearest(vectors[:, p], tree)
                    np.add.at(sums[p], number, vectors[:, p])
                    counts[p] += np.bincount(number, minlength=len(counts[p]))
        part, entry = np.nonzero(counts)
        found = {"part": part, "entry": entry, "n": counts[part, entry]}
        yield pd.DataFrame(found | {f"x{i}": sums[part, entry, i] for i in range(books.shape[2])})

    sums = [f"x{i}" for i in range(books.shape[2])]
    added = rows.mapInPandas(add, ", ".join(f"{c} long" for c in ("part", "entry", "n", *sums)))
    books = books.copy()
    # One row for each entry of a codebook, whatever the number of vectors.
    for part, entry, n, *total in added.groupBy("part", "entry").agg(*[F.sum(c) for c in ("n", *sums)]).collect():
        books[part, entry] = np.array(total, np.int64) // n
    return books


def codebooks(rows: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (part, entry, component) for ``rows`` (id, vector); entries start from the smallest ids."""
    lengths = [n for n, in rows.select(F.size("vector")).distinct().limit(2).collect()]
    if not lengths:
        return np.zeros((parts, 0, 0), np.int64)
    if len(lengths) > 1 or not lengths[0] or lengths[0] % parts:
        raise ValueError(f"vectors must have one length, a multiple of {parts}")
    first = rows.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).toPandas()
    books = matrix(first["vector"], parts).transpose(1, 0, 2).copy()
    for _ in range(rounds):
        books = improved(rows, books)
    return books


def coded(rows: DataFrame, books: np.ndarray) -> DataFrame:
    """``rows`` with ``entries``, the number of the nearest entry for each part, and ``error``, their squared distances' sum."""
    trees = [Gnat.build(book) for book in books] if books.size else []

    @F.pandas_udf("entries array<int>, error long")
    def encode(column: pd.Series) -> pd.DataFrame:
        vectors = matrix(column, len(books))
        found = [nearest(vectors[:, p], tree) for p, tree in enumerate(trees)]
        return pd.DataFrame({"entries": list(np.stack([n for n, _ in found], axis=1).astype(np.int32)), "error": np.sum([d for _, d in found], axis=0)})

    return rows.withColumn("coded", encode("vector")).select("*", "coded.*").drop("coded")


def decoded(entries: Column, books: np.ndarray, scale: int = SCALE) -> Column:
    """The vector that a code stands for."""
    book = F.lit([[[(x + 0.5) / scale for x in entry] for entry in part] for part in books.tolist()])
    return F.flatten(F.transform(entries, lambda entry, part: book[part][entry]))


def compressed(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", keep: tuple[str, ...] = (), parts: int = PARTS,
               entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """(rows, codebooks): ``id``, the columns to ``keep``, ``entries`` and ``error`` of each usable vector."""
    usable, whole = whole_vectors(vectors, vector, scale)
    rows = stored(vectors.where(usable).select(F.col(vec_id).alias("id"), F.struct(*keep).alias("kept") if keep else F.lit(None).alias("kept"),
                                               whole.alias("vector")), "vectors")
    books = codebooks(rows.select("id", "vector"), parts, entries, rounds)
    found = coded(rows, books)
    return found.select("id", *[F.col("kept")[c].alias(c) for c in keep], "entries", "error"), books


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and error of every embedding, with the error of all that share its label."""
    found, books = compressed(read_corpus(spark, data_dir, "embeddings"), keep=("label",))
    found = stored(found, "codes")
    # Written first, so that the planner knows the sizes and can split a label with very many rows.
    labels = stored(found.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label-errors")
    text = ",".join(str(x) for x in books.ravel().tolist())
    code = F.array_join(F.transform("entries", lambda n: F.lower(F.lpad(F.hex(n), 2, "0"))), "")
    return found.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        F.col("id").alias("vec_id"), code.alias("code"), "error", "label_error",
        F.lit(hashlib.sha256(text.encode()).hexdigest()).alias("codebooks_sha256"))
