"""The corpus pipeline, stage by stage on odd rows and as a whole."""

import pytest

import corpus_pipeline
from innsight.llm import decontamination


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES, ids=[n for n, _ in corpus_pipeline.STAGES])
def test_stage_keeps_the_columns_and_takes_odd_rows(spark, corpus, empty, name, stage):
    docs = spark.read.parquet(f"{corpus}/documents.parquet").selectExpr("*", "1 AS _key", "2 AS copy", "3 AS _removed")
    found = stage(spark, docs, corpus)
    assert found.columns == docs.columns + ["copy_"] * (name == "mix")
    assert 0 < found.count() <= 2 * docs.count()
    assert stage(spark, docs.limit(0), empty).count() == 0


def test_one_document_of_each_group_stays(spark, docs, corpus):
    kept = [(r.doc_id, r.text) for r in corpus_pipeline.one_of_each_near_copy(spark, docs, corpus).collect()]
    texts = [t for _, t in kept]
    assert len(set(texts)) == len(texts) and (3, "another text under a used id") in kept and (None, "no id at all") in kept


def test_clean_documents_pass_all_filters(spark, corpus):
    def text(i):
        return " ".join(f"{w}{'abcdefghij'[i % 10]}{'klmnopqrst'[i // 10]}" for w in ("river", "stone", "house", "light", "garden") * 3) + "."

    docs = spark.createDataFrame([(i, text(i), "en", "s", 1) for i in range(40)], "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, corpus)
    assert docs.count() == 40


def test_whole_pipeline(spark, corpus):
    found = corpus_pipeline.run(spark, corpus)
    benchmark = spark.read.parquet(f"{corpus}/benchmark.parquet")
    assert found.count() > 0 and decontamination.benchmark_hits(found.drop("hits"), benchmark).where("hits.n_hit > 0").count() == 0
