"""A small corpus, made up for the tests: odd texts, copies, and empty tables."""

import random

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
ITEMS = ["one two three four five six seven eight nine ten eleven twelve", "Short item", "", None,
         "ünï 7 seven? one, two; three four five six seven eight nine ten"]


def prose(rng, words):
    return " ".join("".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 7))) for _ in range(words))


def texts():
    rng = random.Random(5)
    base = [prose(rng, rng.randint(3, 90)) for _ in range(30)]
    near = base[0].split()
    near[len(near) // 2] = "changed"
    return [
        None, "", " ", "\n\n", "a", "A\u00a0b\u2003c", "É!ÈCOLE\x0b\x1fx\x7fy", *base, base[0], base[0], " ".join(near), base[1] + " more",
        "x " * 400, "same line here.\n" * 30, "Say: ONE two three-four five six SEVEN eight nine ten! eleven", "short ITEM and short item",
        base[2] + "\n" + ITEMS[4] + "\n" + base[3], "### " * 20 + base[4], "K" + "ſ" * 5 + "ecret: abcdefgh",
        prose(rng, 9000), "".join(rng.choice("\t\r\x0c ab\n") for _ in range(500)),
    ]


def rows():
    found = [(i, t, ("en", "de", None)[i % 3], ("b", "a", "é", None)[i % 4], len(t or "")) for i, t in enumerate(texts())]
    return [*found, found[9], found[9], (None, "no id at all", "en", None, 12), (3, "another text under a used id", None, "a", 28)]


@pytest.fixture(scope="session")
def docs(spark):
    return spark.createDataFrame(rows(), DOCS).repartition(3).cache()


@pytest.fixture(scope="session")
def corpus(spark, docs, tmp_path_factory):
    """A data folder with the tables of the corpus, and columns that jobs may use as names themselves."""
    at = str(tmp_path_factory.mktemp("corpus"))
    docs.selectExpr("*", "1 AS n_words", "'x' AS hits", "2 AS row", "3 AS size").write.parquet(f"{at}/documents.parquet")
    items = [(i, t) for i, t in enumerate(ITEMS)] + [(0, ITEMS[0]), (10, ITEMS[0])]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{at}/benchmark.parquet")
    urls = [None, "", "no scheme", "http://", "HTTP://A.Com?q=/", "http://a.example.com/en/x", "http://www.example.com/en/", "x://Net/es/",
            "http://b.net/fr/1#/", "http://b.net/en/1"] + [f"http://h{i}.example.{t}/{p}/{i}" for i in range(9) for t in ("com", "net", "org") for p in ("en", "es", "fr")]
    spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").write.parquet(f"{at}/pages.parquet")
    return at


@pytest.fixture(scope="session")
def empty(spark, corpus, tmp_path_factory):
    at = str(tmp_path_factory.mktemp("empty"))
    for t in ("documents", "benchmark", "pages"):
        spark.read.parquet(f"{corpus}/{t}.parquet").limit(0).write.parquet(f"{at}/{t}.parquet")
    return at
