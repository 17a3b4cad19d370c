"""Helpers shared by the corpus operators: tables, words, samples and stored results."""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.session import run_dir

LINE_SPACES = "\t\n\x0b\x0c\r"
#: Characters of text that one vectorised step handles; a longer text is a step of its own.
SLICE_CHARS = 2_000_000


def read_corpus(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, f"{table}.parquet"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and go on from the files.

    Several branches can then read it without computing it again, and a lost
    executor only costs a new read.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spaced_words(text: Column) -> Column:
    """Words of a text: runs without spaces, tabs and line breaks. NULL has none."""
    flat = F.coalesce(text, F.lit(""))
    for c in LINE_SPACES:
        flat = F.replace(flat, F.lit(c), F.lit(" "))
    return F.array_remove(F.split(flat, " "), "")


def row_key(doc_id: Column, text: Column) -> Column:
    """What tells rows apart: the id and the text's hash.

    As a struct it also compares equal where a part is NULL.  Rows with the same
    id and text share one key, and so one decision.
    """
    return F.struct(doc_id.alias("id"), F.xxhash64(text).alias("text"))


def uniform(*parts: Column) -> Column:
    """A number in [0, 1) drawn from the hash of ``parts``: reruns draw the same."""
    return F.xxhash64(*parts).bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))


def sample_of_each(df: DataFrame, rows: int, key: str, kind: str) -> DataFrame:
    """About ``rows`` rows of ``df``, chosen by the hash of ``key`` for each value of ``kind`` by itself.

    Values share the rows evenly; those with fewer give all they have, and leave the rest to others.
    """
    sizes = sorted((n, value) for value, n in df.groupBy(kind).count().collect())
    shares, left = [], rows
    for i, (n, value) in enumerate(sizes):
        taken = min(n, max(left // (len(sizes) - i), 1))
        left -= taken
        shares += [F.lit(value), F.lit(taken / n)]
    return df.where(uniform(F.lit("sample"), F.col(key)) < F.create_map(*shares)[F.col(kind)]) if sum(n for n, _ in sizes) > rows else df


def spare_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def slices(texts: Sequence[str | None]) -> Iterator[tuple[int, list[str]]]:
    """Consecutive texts of up to ``SLICE_CHARS`` together, with the first one's position. None becomes ''."""
    start, part, size = 0, [], 0
    for i, text in enumerate(texts):
        text = text or ""
        if part and size + len(text) > SLICE_CHARS:
            yield start, part
            start, part, size = i, [], 0
        part.append(text)
        size += len(text)
    if part:
        yield start, part
