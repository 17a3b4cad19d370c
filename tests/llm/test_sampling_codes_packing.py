"""Importance resampling, vector codes and packing against plain single-machine versions."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from innsight.llm import importance, packing, vector_codes
from innsight.operators.selection import key_at
from tests.llm.conftest import ITEMS, rows
from tests.llm.test_documents import lower, same

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


# ---- importance resampling

def plain_importance(docs, items, percent=10):
    def buckets(text):
        return [zlib.crc32(w.encode()) % 10000 for w in WORD.findall(lower(text))]

    s, t = (Counter(b for x in texts for b in buckets(x)) for texts in ([d[1] for d in docs], items))
    total_s, total_t = sum(s.values()), sum(t.values())
    found = []
    for doc_id, text, *_ in docs:
        own = buckets(text)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (total_s + 10000) / ((s[b] + 1) * (total_t + 10000)))) for b in own)
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        found.append([doc_id, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None])
    order = sorted((r for r in found if r[1] >= 20), key=lambda r: (-r[3], r[0] is None, r[0]))
    for i, row in enumerate(order[:percent * len(order) // 100]):
        row[4] = i + 1
    return [tuple(r) for r in found]


def test_importance_of_documents(spark, corpus):
    found = importance.document_importance(spark, corpus).collect()
    same(found, plain_importance(rows(), [*ITEMS, ITEMS[0], ITEMS[0]]))
    assert any(r["rank"] for r in found)


def test_drawn_share_and_longer_runs(spark, docs):
    target = spark.createDataFrame([(r[1],) for r in rows()[8:12]], "text string")
    found = importance.resampled(docs, target, percent=50, longest=3, min_words=5).collect()
    fit = [r for r in found if r["n_words"] >= 5]
    drawn = [r for r in found if r["rank"]]
    assert sorted(r["rank"] for r in drawn) == list(range(1, len(fit) // 2 + 1))
    assert min(r["score"] for r in drawn) >= max(r["score"] for r in fit if not r["rank"])
    assert all(r["n_features"] == sum(max(0, r["n_words"] - k) for k in range(3)) for r in found)


@pytest.mark.parametrize("place", [1, 2, 77, 500, 999, 1000])
def test_key_at_a_place_among_many_ties(spark, place):
    keys = [(0 if i % 3 else i % 10, i) for i in range(1000)]
    frame = spark.createDataFrame(keys, "a long, b long").select(F.struct("a", "b").alias("key")).repartition(5)
    at = key_at(frame, "key", place, pivots=3)
    assert tuple(frame.select(at.alias("at")).first()["at"]) == sorted(keys)[place - 1]


def test_no_key_beyond_the_rows(spark):
    frame = spark.range(3).select(F.struct("id").alias("key"))
    assert key_at(frame, "key", 0) is None and key_at(frame, "key", 4) is None


# ---- vector codes

def plain_codes(vectors, parts=8, entries=16, rounds=6):
    """Every part against every entry. ``vectors`` has (id, vector, label)."""
    kept = [(i, [math.floor(4096 * float(x)) for x in v], label) for i, v, label in vectors
            if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: (r[0] is None, r[0], r[1]))
    size = len(kept[0][1]) // parts
    cut = [[tuple(v[p * size:(p + 1) * size]) for p in range(parts)] for _, v, _ in kept]
    books = [[v[p] for v in cut[:entries]] for p in range(parts)]

    def nearest(p, part):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), n) for n, entry in enumerate(books[p]))

    for _ in range(rounds):
        for p in range(parts):
            own = defaultdict(list)
            for v in cut:
                own[nearest(p, v[p])[1]].append(v[p])
            books[p] = [tuple(sum(x) // len(own[n]) for x in zip(*own[n])) if own[n] else entry for n, entry in enumerate(books[p])]
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    found = [(i, [nearest(p, v[p]) for p in range(parts)], label) for (i, _, label), v in zip(kept, cut)]
    total = Counter()
    for _, codes, label in found:
        total[label] += sum(d for d, _ in codes)
    return [(i, "".join(f"{n:02x}" for _, n in codes), sum(d for d, _ in codes), total[label], digest) for i, codes, label in found]


def made_vectors(n, seed=3, step=0.0):
    """Clustered vectors made up for the test; with ``step``, components lie on a coarse grid, so distances tie."""
    rng = random.Random(seed)
    centres = [[rng.uniform(-1, 1) for _ in range(16)] for _ in range(9)]
    out = []
    for i in range(n):
        v = [x + rng.gauss(0, 0.1) for x in rng.choice(centres)]
        out.append((i * 3 % n, [round(x / step) * step for x in v] if step else v, rng.choice((None, 1, 2, 2))))
    return out


@pytest.mark.parametrize("step", [0.0, 0.5, 4.0])
def test_codes_of_embeddings(spark, tmp_path, step):
    vectors = made_vectors(301, step=step)
    vectors += [vectors[5], vectors[5], (1000, None, 1), (-1, [None] + [0.5] * 15, 1), (-2, [float("nan")] * 16, None), (-3, [float("inf")] * 16, 2)]
    frame = spark.createDataFrame(vectors, "vec_id long, embedding array<float>, label int").selectExpr("*", "1 AS id", "'x' AS error", "2 AS entries")
    frame.repartition(4).write.parquet(str(tmp_path / "embeddings.parquet"))
    stored = [(r.vec_id, r.embedding, r.label) for r in frame.collect()]
    same(vector_codes.embedding_codes(spark, str(tmp_path)).collect(), plain_codes(stored))


def test_fewer_vectors_than_entries_and_none(spark, tmp_path):
    few = made_vectors(3)
    for name, part in (("few", few), ("none", [])):
        spark.createDataFrame(part, "vec_id long, embedding array<double>, label int").write.parquet(str(tmp_path / name / "embeddings.parquet"))
    found = vector_codes.embedding_codes(spark, str(tmp_path / "few")).collect()
    same(found, plain_codes(few))
    assert {r.error for r in found} == {0}
    assert vector_codes.embedding_codes(spark, str(tmp_path / "none")).count() == 0


@pytest.mark.parametrize("vectors", [[(1, [0.5] * 8), (2, [0.5] * 16)], [(1, [0.5] * 9)], [(1, [9000.0] * 8)]])
def test_vectors_that_do_not_fit_are_refused(spark, vectors):
    with pytest.raises(Exception, match="one length|must be below"):
        vector_codes.compressed(spark.createDataFrame(vectors, "vec_id long, embedding array<double>"))


def test_decoded_vectors_are_as_near_as_their_error_says(spark):
    vectors = {i: v for i, v, _ in made_vectors(400)}
    frame = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>")
    found, books = vector_codes.compressed(frame)
    for r in found.withColumn("near", vector_codes.decoded(F.col("entries"), books)).collect():
        apart = sum((a - b) ** 2 for a, b in zip(vectors[r.id], r.near))
        assert math.isclose(math.sqrt(apart), math.sqrt(r.error) / 4096, abs_tol=4 / 4096)


@pytest.mark.parametrize("entries, spread", [(1, 50), (16, 3), (256, 50), (300, 1)])
def test_tree_finds_the_nearest_entry(entries, spread):
    rng = np.random.default_rng(entries)
    book, parts = (rng.integers(-spread, spread, (n, 4)) for n in (entries, 2000))
    number, apart = vector_codes.nearest(parts, vector_codes.Gnat.build(book))
    every = ((parts[:, None] - book[None]) ** 2).sum(axis=2)
    assert (number == every.argmin(axis=1)).all() and (apart == every.min(axis=1)).all()


# ---- packing

@pytest.fixture(scope="module")
def tokenizer():
    tokenizers = pytest.importorskip("tokenizers")
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    found = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found.encode_special_tokens = True
    return found


def sequences(pieces, size):
    """Checks that sequences have no gaps and returns their lengths."""
    lengths = Counter()
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == lengths[r.sequence_id]
        lengths[r.sequence_id] += r.length
    assert max(lengths.values(), default=0) <= size
    return lengths


def test_packed_documents_are_whole(spark, corpus, tokenizer):
    found = packing.document_packing(spark, corpus).collect()
    lengths = sequences(found, 2048)
    assert sum(n < 2048 for n in lengths.values()) <= 1
    expected = [(r[0], [*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 1]) for r in rows()]
    of = defaultdict(list)
    for doc_id, tokens in expected:
        of[doc_id].append(tokens)
    assert sum(r.length for r in found) == sum(len(t) for _, t in expected)
    for r in found:
        assert any(zlib.crc32(np.array(t[r.start:r.start + r.length], "<u4").tobytes()) == r.ids_crc32 and len(t) == r.doc_tokens for t in of[r.doc_id])
    once = [i for i, texts in of.items() if len(texts) == 1]
    for doc_id in once:
        own = sorted((r.start, r.length) for r in found if r.doc_id == doc_id)
        assert [s for s, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))] and sum(n for _, n in own) == len(of[doc_id][0])


def test_remainders_of_many_partitions_are_merged(spark, tokenizer, monkeypatch):
    monkeypatch.setattr(packing, "MERGED_PARTITIONS", 3)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY), "rb") as file:
        ranks = file.read()
    docs = spark.range(400, numPartitions=20).selectExpr("CAST(id AS STRING) AS name", "repeat('word ', CAST(id % 90 AS INT)) AS body", "1 AS tokens", "2 AS part")
    found = packing.packed(docs, ranks, "name", "body", size=64, most_open=4).withColumn("length", (F.octet_length("tokens") / 4).cast("int")).collect()
    lengths = sequences(found, 64)
    assert sum(n < 64 for n in lengths.values()) <= 1
    texts = defaultdict(list)
    for r in sorted(found, key=lambda r: r.start):
        texts[r.doc_id] += np.frombuffer(r.tokens, "<u4").tolist()
    assert texts == {str(i): [*tokenizer.encode("word " * (i % 90), add_special_tokens=False).ids, 1] for i in range(400)}


def test_documents_stay_whole_where_they_fit():
    opened = packing.OpenSequences(10, 3)
    out = []
    for i, n in enumerate([6, 7, 8, 3, 4, 2, 5]):
        out += opened.place((i, n, 0, np.arange(n)))
    assert [[(p[0], len(p[3])) for p in s] for s in out] == [[(1, 7), (3, 3)], [(0, 6), (4, 4)], [(2, 8), (5, 2)]]
    assert [len(p[3]) for s in opened.pieces for p in s] == [5]


def test_empty_tables_give_no_rows(spark, empty, tokenizer):
    assert importance.document_importance(spark, empty).count() == packing.document_packing(spark, empty).count() == 0
