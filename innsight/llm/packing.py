"""Packing tokenised documents into training sequences of one length.

Each partition keeps a few open sequences.  A document goes whole into the open one
that it fills best; if none has the room, the fullest takes its first tokens and is
emitted full, and the rest looks for a place again.  So sequences are full, and few
documents are cut.  Documents longer than a sequence first give all full ones.

What is still open at the end of a partition is merged: the remainders of
``MERGED_PARTITIONS`` partitions are packed together in the same way, and so on to
one last group, whose last sequence alone may need padding.  A partition leaves at
most ``OPEN`` unfilled sequences, so each merge handles a bounded number of tokens.

Tokens are kept as bytes: unsigned numbers of 32 bits, lowest byte first.

Defined results: a NULL or empty text is its end token alone; rows that share an id
are packed each; names of special tokens in a text are ordinary text; other columns
are ignored; an empty table gives no rows.  Texts are tokenised whole.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.llm.corpus import read_corpus
from innsight.session import run_dir

SEQUENCE_TOKENS, OPEN, MERGED_PARTITIONS, END_TOKEN = 2048, 16, 64, 1
#: Tokens that a task gathers before it hands rows on.
BATCH_TOKENS = 1 << 20
VOCABULARY = "byte_bpe_50k.tiktoken"
#: How the vocabulary's tokenizer splits a text before it merges bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = "doc_id {id}, doc_tokens long, start long, tokens binary, sequence_id long, offset long"

#: Tokens of a piece of a document: (document's id, its tokens, tokens before the piece, the piece's tokens).
Piece = tuple[object, int, int, np.ndarray]
Encode = Callable[[str], list[int]]


def byte_pair_encoder(ranks: bytes) -> Encode:
    """Encoder for the content of a rank file: a line with a base64 token and its number for each token."""
    known = {base64.b64decode(token): int(number) for token, number in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=WORDS, mergeable_ranks=known, special_tokens={}).encode_ordinary


class OpenSequences:
    """At most ``most`` sequences under way, each a list of pieces; full ones are given back."""

    def __init__(self, size: int, most: int):
        self.size, self.most = size, most
        self.free: list[int] = []
        self.pieces: list[list[Piece]] = []

    def place(self, piece: Piece) -> Iterator[list[Piece]]:
        """Put the piece into open sequences and give back those that it fills."""
        doc_id, total, start, tokens = piece
        while len(tokens):
            room = [free for free in self.free if free >= len(tokens)]
            if room:
                at = self.free.index(min(room))
            elif len(self.free) < self.most:
                at = len(self.free)
                self.free.append(self.size)
                self.pieces.append([])
            else:
                at = self.free.index(min(self.free))
            put, tokens = tokens[:self.free[at]], tokens[self.free[at]:]
            self.pieces[at].append((doc_id, total, start, put))
            start += len(put)
            self.free[at] -= len(put)
            if not self.free[at]:
                self.free.pop(at)
                yield self.pieces.pop(at)

    def merged(self) -> Iterator[list[Piece]]:
        """Everything still open, one after another; only the last sequence may have room left."""
        left, self.free, self.pieces, self.most = self.pieces, [], [], 1
        for sequence in left:
            for piece in sequence:
                yield from self.place(piece)
        yield from self.pieces


class Rows:
    """Collects pieces as rows of ``PIECES`` and gives them out in batches."""

    def __init__(self, schema: pa.Schema, first_id: int):
        self.schema, self.next_id = schema, first_id
        self.rows: list[tuple] = []
        self.tokens = 0

    def add(self, sequence: list[Piece], done: bool = True) -> Iterator[pa.RecordBatch]:
        offset = 0
        for doc_id, total, start, tokens in sequence:
            self.rows.append((doc_id, total, start, tokens.astype("<u4").tobytes(), self.next_id if done else None, offset if done else None))
            offset += len(tokens)
        self.next_id += done
        self.tokens += offset
        if self.tokens >= BATCH_TOKENS:
            yield self.batch()

    def batch(self) -> pa.RecordBatch:
        columns = list(zip(*self.rows)) or [[] for _ in self.schema]
        self.rows, self.tokens = [], 0
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, self.schema)], schema=self.schema)


def arrow_schema(id_type: pa.DataType) -> pa.Schema:
    return pa.schema([("doc_id", id_type), ("doc_tokens", pa.int64()), ("start", pa.int64()), ("tokens", pa.binary()),
                      ("sequence_id", pa.int64()), ("offset", pa.int64())])


def written(pieces: DataFrame) -> DataFrame:
    """Pieces stored in the shared folder, and read from there."""
    path = run_dir(pieces.sparkSession, "packing")
    pieces.write.option("compression", "zstd").parquet(path)
    return pieces.sparkSession.read.schema(pieces.schema).parquet(path)


def packed(docs: DataFrame, ranks: bytes, doc_id: str = "doc_id", text: str = "text", end_token: int = END_TOKEN, size: int = SEQUENCE_TOKENS,
           most_open: int = OPEN) -> DataFrame:
    """Pieces (``PIECES``) of all documents: sequence ``sequence_id`` has its tokens from ``offset`` on.

    ``ranks`` is the content of the vocabulary's rank file, sent to each worker once.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(ranks)
    schema = PIECES.format(id=docs.select(doc_id).dtypes[0][1])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, opened, rows = byte_pair_encoder(shared.value), OpenSequences(size, most_open), None
        part = TaskContext.get().partitionId()
        for batch in batches:
            rows = rows or Rows(arrow_schema(batch.schema.field("doc_id").type), part << 32)
            for name, one in zip(batch["doc_id"], batch["text"]):
                tokens = np.array([*encode(one.as_py() or ""), end_token], np.uint32)
                full = len(tokens) // size * size
                for start in range(0, full, size):
                    yield from rows.add([(name.as_py(), len(tokens), start, tokens[start:start + size])])
                for sequence in opened.place((name.as_py(), len(tokens), full, tokens[full:])):
                    yield from rows.add(sequence)
        if rows:
            for sequence in opened.pieces:
                yield from rows.add(sequence, done=False)
            yield rows.batch()

    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    # The partition that a remainder comes from; sequences of later merges have ids of their own.
    stored = written(texts.mapInArrow(pack, schema).withColumn("part", F.spark_partition_id().cast("long")))
    done, left = [stored.where("sequence_id IS NOT NULL")], stored.where("sequence_id IS NULL")
    widest, level = left.agg(F.max("part")).first()[0], 0
    while widest is not None:
        widest, level = widest // MERGED_PARTITIONS, level + 1
        groups = left.withColumn("part", F.floor(F.col("part") / MERGED_PARTITIONS)).groupBy("part")
        merged = written(groups.applyInArrow(merger(size, most_open, level, last=widest == 0), schema + ", part long"))
        done.append(merged.where("sequence_id IS NOT NULL"))
        if widest == 0:
            break
        left = merged.where("sequence_id IS NULL")
    pieces = done[0]
    for more in done[1:]:
        pieces = pieces.unionByName(more)
    return pieces.drop("part")


def merger(size: int, most_open: int, level: int, last: bool) -> Callable:
    """Packs the remainders of one group; those of the ``last`` group leave none."""

    def merge(key: tuple, table: pa.Table) -> pa.Table:
        part, opened = key[0].as_py(), OpenSequences(size, most_open)
        rows = Rows(arrow_schema(table.schema.field("doc_id").type), (level << 56) + (part << 32))
        out: list[pa.RecordBatch] = []
        # The same order on every run, and large pieces first.
        order = sorted(table.select(["doc_id", "doc_tokens", "start", "tokens"]).to_pylist(),
                       key=lambda r: (-len(r["tokens"]), str(r["doc_id"]), r["start"], r["tokens"]))
        for row in order:
            for sequence in opened.place((row["doc_id"], row["doc_tokens"], row["start"], np.frombuffer(row["tokens"], "<u4"))):
                out += rows.add(sequence)
        for sequence in opened.merged() if last else opened.pieces:
            out += rows.add(sequence, done=last)
        found = pa.Table.from_batches([*out, rows.batch()])
        return found.append_column("part", pa.array([part] * len(found), pa.int64()))

    return merge


def document_packing(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of every document lies; ``tokenizer_dir`` defaults to the environment's ``TOKENIZER_DIR``."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        found = packed(read_corpus(spark, data_dir, "documents"), file.read())
    length = F.octet_length("tokens") / 4
    return found.select("doc_id", "start", length.cast("long").alias("length"), F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
