"""Jobs over documents and URLs against plain single-machine versions."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest
import xxhash

from innsight.llm import decontamination, language, mixing, quality, scoring, secret_scan, simhash, urls
from tests.llm.conftest import ITEMS, rows

JOBS = [decontamination.document_contamination, language.document_languages, mixing.document_mix, quality.document_quality,
        scoring.document_scores, secret_scan.document_secrets, simhash.document_near_duplicates, urls.page_url_verdicts]
SPACED = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]+", lambda m: m.group().lower(), text or "")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def same(found, expected):
    def order(row):
        return tuple((x is None, str(x)) for x in row)

    assert sorted(map(tuple, found), key=order) == sorted(expected, key=order)


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_empty_tables_give_no_rows(spark, empty, job):
    assert job(spark, empty).count() == 0


def contamination(row):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(row[1]))
    hit, items = set(), set()
    for i, item in [*enumerate(ITEMS), (10, ITEMS[0])]:
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(item))
        size = min(10, len(own))
        for a in range(len(own) - size + 1 if own else 0):
            for b in range(len(words) - size + 1):
                if words[b:b + size] == own[a:a + size]:
                    hit |= set(range(b, b + size))
                    items.add(str(i))
    return row[0], len(words), len(hit), len(items), sha(",".join(sorted(items))), bool(hit)


def test_words_shared_with_test_items(spark, corpus):
    found = decontamination.document_contamination(spark, corpus)
    same(found.drop("spans").collect(), [contamination(r) for r in rows()])
    text = {r[0]: r[1] for r in rows()}
    spans = {r.doc_id: [text[r.doc_id][a:b] for a, b in r.spans] for r in found.where("contaminated").collect()}
    assert ["ONE two three-four five six SEVEN eight nine ten! eleven"] in spans.values()
    assert ["short ITEM", "short item"] in spans.values()


def test_items_spread_over_several_automata(docs, spark):
    items = spark.createDataFrame(list(enumerate(ITEMS)), "item_id long, text string")
    one, many = (decontamination.benchmark_hits(docs, items, automaton_words=n).select("doc_id", "text", "hits") for n in (1000, 6))
    same(one.collect(), [tuple(r) for r in many.collect()])


def measures(row):
    text = row[1] or ""
    words = SPACED.findall(text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    again = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if SPACED.search(x)]
    return (row[0], len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again),
            len(words) < 50 or 100 * len(again) > 50 * len(words))


def test_text_measures(spark, corpus):
    found = quality.document_quality(spark, corpus)
    same(found.drop("kept", "host_failed").collect(), [measures(r) for r in rows()])
    assert found.where("kept AND base_failed").count() == 0


def test_a_bad_host_takes_its_documents_along_and_a_small_one_does_not(spark):
    good, bad = " ".join(f"w{i}" for i in range(80)), "too short"
    texts = [("fine", good)] * 60 + [("poor", bad)] * 55 + [("poor", good)] * 5 + [("mixed", good)] * 40 + [("mixed", bad)] * 3 + [("tiny", good), ("tiny", bad)]
    docs = spark.createDataFrame([(i, *t) for i, t in enumerate(texts)], "doc_id long, source string, text string")
    kept = {(r.host, r.n_words > 50): r.kept for r in quality.judged(docs).collect()}
    assert kept[("fine", True)] and kept[("mixed", True)] and not kept[("poor", True)] and not kept[("poor", False)]


def shingle_fingerprint(text):
    words = SPACED.findall(lower(text))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_components(spark, corpus):
    prints = [(r[0], shingle_fingerprint(r[1])) for r in rows()]
    group = {fp: fp for _, fp in prints}
    for _ in group:
        for a, b in combinations(group, 2):
            if (a ^ b).bit_count() <= 2:
                group[a] = group[b] = min(group[a], group[b])
    least = {g: min((i for i, fp in prints if group[fp] == g and i is not None), default=None) for g in group.values()}
    same(simhash.document_near_duplicates(spark, corpus).collect(), [(i, f"{fp:016x}", least[group[fp]]) for i, fp in prints])


def test_chains_of_close_fingerprints_are_one_component(spark):
    chain = [0]
    for i in range(60):
        chain.append(chain[-1] ^ 1 << i ^ 1 << (i * 7 + 3) % 64)
    prints = sorted({x - (1 << 64) if x >> 63 else x for x in chain} | {0x0F0F0F0F0F0F0F0F})
    links = simhash.close_fingerprints(spark.createDataFrame([(x,) for x in prints], "fp long"))
    roots = simhash.connected(links).collect()
    assert len({r.root for r in roots}) == 1 and len(roots) == len(prints) - 1


def test_tokens_beside_known_spans():
    text = " ".join(["abcdefghijklmnopqrst"] * 60)
    for seed in range(50):
        spans = [(a, a + 1 + (a * 7 + seed) % 90, "hex") for a in range(seed, len(text), 37 + 5 * seed)]
        free = [(a, a + 20) for a in range(0, len(text), 21) if not any(x < a + 20 and a < y for x, y, _ in spans)]
        assert secret_scan.other_tokens(text, spans) == free


def test_base_secrets_and_random_strings(spark, corpus):
    def base(row):
        text, spans = row[1] or "", []
        assign = r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
        for n, (kind, pattern) in enumerate([("assign", assign), ("access", "AKIA[A-Z0-9]+"), ("hex", "[0-9a-f]+")]):
            for m in re.finditer(pattern, text):
                if len(m[2]) >= 6 if n == 0 else len(m[0]) >= (20, 24)[n - 1]:
                    spans.append((m.start(), n, kind, m.end()))
        spans.sort()
        kinds = Counter(s[2] for s in spans)
        return row[0], kinds["assign"], kinds["access"], kinds["hex"], sha(",".join(f"{k}:{a}:{b}" for a, _, k, b in spans))

    same(secret_scan.document_secrets(spark, corpus).drop("spans").collect(), [base(r) for r in rows()])


def test_random_strings_stand_out_from_long_words(spark):
    # Credentials and words here are made up for the test.
    def token(i, chars="0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"):
        return "".join(chars[b % len(chars)] for b in hashlib.sha256(str(i).encode()).digest())

    texts = [f"internationalisation_of_names uncharacteristically some_configuration_value secret: {token(i)}" for i in range(50)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    ratios = secret_scan.train_ratios(table)
    text = f"reconfiguration_of_values {token('new')} uncharacteristically"
    assert [text[a:b] for a, b, _ in secret_scan.find_secrets(text, ratios)] == [token("new")]


def test_names_of_secrets_are_not_learned_as_secrets():
    # Made-up credentials.
    assert secret_scan.secret_values('secret=q7Zk2Xw9Lp4Vt8Rb x password: "short1"') == ["q7Zk2Xw9Lp4Vt8Rb"]
    assert secret_scan.secret_values("AKIA" + "Q7" * 9) == ["AKIA" + "Q7" * 9]


def test_few_secrets_are_learned_from_a_sample(spark):
    # The credentials are made up for the test.
    texts = [(i, "internationalisation_of_names") for i in range(5000)] + [(9000 + i, f"secret: q7Zk2Xw9Lp4Vt8Rb{i}") for i in range(3)]
    assert secret_scan.train_ratios(spark.createDataFrame(texts, "doc_id long, text string"), rows=50) is not None


def test_url_rules(spark, corpus):
    found = {r.page_id: r for r in urls.page_url_verdicts(spark, corpus).collect()}
    expected = ["", "", "", "", ("a.com", "", None), ("a.example.com", "/en/x", "example.com/en/"), ("www.example.com", "/en/", "www.example.com/en/"),
                ("net", "/es/", "net/es/"), ("b.net", "/fr/1", "net/fr/"), ("b.net", "/en/1", None)]
    for i, e in enumerate(expected):
        assert (found[i].host, found[i].path, found[i].rule) == (e or ("", "", None))
    assert all(r.verdict == urls.RULES[r.rule] for r in found.values() if r.rule)
    assert {found[i].verdict for i in range(4)} == {"allow"}


def test_url_models_hold_up_with_many_addresses(spark):
    # Made-up addresses, all different: both kinds use the same letters, but put them together in other syllables.
    rng = random.Random(8)
    kinds = {"com": ["".join(rng.sample("aeilnorst", 3)) for _ in range(60)], "net": ["".join(rng.sample("aeilnorst", 3)) for _ in range(60)]}

    def address(kind, top):
        words = ["".join(rng.choices(kinds[kind], k=rng.randint(2, 3))) for _ in range(3)]
        return f"http://{words[0]}.{top}/es/{words[1]}/{words[2]}-{rng.randint(1, 999)}"

    pages = [(i, address(kind, kind), None) for i in range(20_000) for kind in kinds] + [(i, address(kind, "org"), kind) for i in range(1000) for kind in kinds]
    found = urls.judged_urls(spark.createDataFrame(pages, "page_id long, url string, kind string").withColumnRenamed("kind", "score"), key="page_id")
    expected = {address: kind for _, address, kind in pages if kind}
    told = [(r.verdict == "allow") == (expected[f"http://{r.host}{r.path}"] == "com") for r in found.where("rule IS NULL").collect()]
    assert len(told) == 2000 and sum(told) >= 0.85 * len(told)


def test_url_models_tell_addresses_apart(spark):
    names = [f"http://blog{i}.example/{w}/{i * 37 % 101}" for i in range(150) for w in ("notes", "casino-bonus")]
    table = spark.createDataFrame(list(enumerate(names)), "page_id long, url string")
    rules = {f"blog{i}.example/{w}/": v for i in range(0, 60) for w, v in (("notes", "allow"), ("casino-bonus", "block"))}
    free = urls.judged_urls(table, rules=rules).where("rule IS NULL").collect()
    assert len(free) == 180 and all((r.verdict == "block") == ("casino" in r.path) for r in free)


def test_exact_part_of_scores(spark, corpus):
    import zlib

    training, end = Counter(), "\n"
    out = {i for i, *_ in rows() if i is not None and zlib.crc32(str(i).encode()) % 10 == 0}
    for i, text, *_ in rows():
        if i not in out:
            training.update([*SPACED.findall(lower(text)), end])
    n, v = sum(training.values()), len(training)
    found = defaultdict(list)
    for r in scoring.document_scores(spark, corpus).collect():
        assert r.held_out == (r.doc_id in out) and r.train_tokens == n and r.score <= 0
        found[r.doc_id].append((r.n_tokens, r.n_known, round(r.base_score, 6)))
    expected = defaultdict(list)
    for i, text, *_ in rows():
        words = [*SPACED.findall(lower(text)), end]
        base = sum(math.log10((training[w] + 0.1) / (n + 0.1 * (v + 1))) for w in words)
        expected[i].append((len(words), sum(training[w] > 0 for w in words), round(base, 6)))
    assert {k: sorted(x) for k, x in found.items()} == {k: sorted(x) for k, x in expected.items()}


def test_rare_words_are_joined_and_the_filter_finds_counts(spark, docs):
    model, words = scoring.train(docs, frequent=40)
    exact = {r.key: r.n for r in words.collect()}
    assert 0 < len(model.keys) < len(exact)
    import numpy as np

    keys = np.array(list(exact), np.int64)
    read, known = model.filter.counts(keys.view(np.uint64)), np.array(list(exact.values()))
    near = (read > known * 0.6) & (read < known * 1.6)
    assert near.mean() > 0.99
    one = scoring.scored(docs, *scoring.train(docs)).select("doc_id", "n_known", "n_tokens", "base_score").collect()
    two = scoring.scored(docs, model, words).select("doc_id", "n_known", "n_tokens", "base_score").collect()
    same([(*r[:3], round(r[3], 6)) for r in one], [(*r[:3], round(r[3], 6)) for r in two])


def test_rare_words_and_pairs_count_in_a_large_corpus(spark):
    import numpy as np
    from pyspark.sql import functions as F

    often = spark.range(0, 360, 1, 8).select(F.repeat(F.lit("of "), 100_000).alias("text"))
    model, _ = scoring.train(often.unionByName(spark.createDataFrame([("seldom seen",)], "text string")))
    tokens, starts = scoring.tokens_of(["seldom seen"])
    pairs = scoring.pairs_of(tokens, starts)
    assert model.tokens > 1 << 25
    assert list(model.filter.counts(np.concatenate([tokens[:2], pairs[:2]]))) == [1, 1, 1, 1]


def test_held_out_texts_score_better_where_pairs_are_usual(spark):
    usual = [(i, "red fox runs home. blue cat sits still. " * 3) for i in range(40)]
    model, words = scoring.train(spark.createDataFrame(usual, "doc_id long, text string"))
    new = spark.createDataFrame([(1, "blue cat sits still. red fox runs home."), (2, "still. fox sits red cat home. runs blue")], "doc_id long, text string")
    score = {r.doc_id: r for r in scoring.scored(new, model, words).collect()}
    assert score[1].score > score[2].score + 2 and abs(score[1].base_score - score[2].base_score) < 1e-9


def test_languages_of_held_out_texts(spark):
    import random

    rng = random.Random(1)
    parts = {"aa": ["ka", "to", "ri", "mu", "ne"], "bb": ["sch", "ung", "eit", "ver", "ach"], "cc": ["ción", "dad", "est", "ado", "ñe"]}

    def text(lang, words=12):
        return " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(words))

    train = [(i, text(lang, 60), lang) for i in range(60) for lang in parts] + [(999, None, "aa"), (998, "x", None)]
    model = language.train_filter(spark.createDataFrame(train, "doc_id long, text string, lang string"))
    assert model.languages == ["aa", "bb", "cc"]
    assert sum(model.predict(text(lang))[0] == lang for lang in parts for _ in range(50)) >= 148
    assert model.predict(None) == model.predict("12 ?!") == model.predict("10 ½ ² ⅷ") == ("und", 0.0)


def test_rare_languages_are_learned_from_a_sample(spark):
    rare = [f"r{i}" for i in range(10)]
    train = [(i, "many usual words", "aa") for i in range(5000)] + [(9000 + i, f"few words {lang}", lang) for i, lang in enumerate(rare)]
    model = language.train_filter(spark.createDataFrame(train, "doc_id long, text string, lang string"), rows=200)
    assert model.languages == ["aa", *rare]


def test_seventy_languages_share_a_filter():
    import numpy as np

    usual = {f"l{i:02}": language.grams(f"word{chr(0x400 + i)}{chr(0x500 + i)}ing") for i in range(70)}
    model = language.LanguageFilter.build(usual)
    assert [model.predict(f"Word{chr(0x400 + i)}{chr(0x500 + i)}ing!")[0] for i in (0, 63, 64, 69)] == ["l00", "l63", "l64", "l69"]
    assert np.all(model.chance < 0.01)


def test_mix_meets_its_targets(spark):
    sizes = [(i, s, 1 + i * 7919 % 1000 + (30_000 if i % 500 == 0 else 0)) for i in range(6000) for s in [("a", "b", "c", None)[min(i % 7, 3)]]]
    table = spark.createDataFrame(sizes, "id long, source string, size long")
    targets = mixing.source_targets(table)
    found = mixing.mixed(table, targets).collect()
    assert sorted(r.id for r in found) == list(range(6000))
    goal = {r.source: r for r in targets.collect()}
    total = sum(s for *_, s in sizes)
    assert math.isclose(sum(r.target for r in goal.values()), 1.5 * total, rel_tol=1e-9)
    for source, g in goal.items():
        assert g.target <= 2 * g.source_size
        assert abs(sum(r.copies * r.size for r in found if r.source == source) - g.target) < 0.01 * g.target
    assert {r.copies for r in found} <= {0, 1, 2}
    assert sorted(map(tuple, found), key=str) == sorted(map(tuple, mixing.mixed(table.repartition(5), targets).collect()), key=str)


def test_mix_of_odd_rows(spark, corpus):
    found = mixing.document_mix(spark, corpus).collect()
    assert len(found) == len(rows()) and all(0 <= r.taken <= 2 * r.size for r in found)
    same([r[:2] for r in found], [(r[0], len(SPACED.findall(r[1] or ""))) for r in rows()])
