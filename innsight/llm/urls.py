"""URL filtering by curated rules and, where none fits, by two character models.

Variable-order Markov models of accepted and of rejected URLs are trained on the
URLs that the rules decide.  A character's probability blends all context lengths:
each passes on to the next shorter one as far as it has seen little.  The
difference of the log-likelihoods per character is compared with a threshold that
is calibrated on URLs kept from training.

Every context is counted under its full hash, so one that was never seen is told from
others and leaves its character to shorter ones, however many URLs there are.  The
models learn from about ``TRAINING_CHARS`` characters of each kind of URL, which bounds
them to about 100 MB; all URLs are judged.

Defined results: a URL that is NULL or without ``://`` has an empty host and path,
fits no rule and is allowed, as every URL is if the rules decide none of one kind;
repeated rows are judged each; URLs of over ``LONGEST_LEARNED`` characters are judged,
but not learned from; columns beside the named ones are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.llm.corpus import read_corpus, uniform

ALLOW, BLOCK = "allow", "block"
RULES = {"com/": ALLOW, "example.com/en/": BLOCK, "www.example.com/en/": ALLOW, "net/es/": BLOCK, "net/fr/": BLOCK}
ORDERS, PRIOR = 6, 2.0
TRAINING_CHARS, LONGEST_LEARNED = 1_000_000, 2_000
CALIBRATION_SHARE = 0.2


def host_of(url: Column) -> Column:
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def rule_of(host: Column, path: Column, rules: dict[str, str] = RULES) -> Column:
    """The longest rule (rule, verdict) that fits the host or a parent domain and starts the path; else NULL."""
    ordered = [(*r.partition("/"), r) for r in sorted(rules, key=lambda r: (-len(r), r))]
    known = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(rules[r]).alias("verdict"), F.lit(f".{domain}").alias("domain"), F.lit(f"/{rest}").alias("path"))
                      for domain, _, rest, r in ordered])
    address = F.concat(F.lit("."), host)
    return F.get(F.filter(known, lambda r: address.endswith(r["domain"]) & path.startswith(r["path"])), 0)


def contexts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each character's contexts and of context and character together, by context length."""
    chars = np.frombuffer(b"\0" * (ORDERS - 1) + text.encode("utf-8", "replace") + b"\n", np.uint8).astype(np.uint64)
    n = len(chars) - ORDERS + 1
    last, context = chars[ORDERS - 1:], np.full(n, 7, np.uint64)
    before, both = [], []
    for order in range(ORDERS):
        if order:
            context = (context ^ chars[ORDERS - 1 - order: ORDERS - 1 - order + n] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
            context ^= context >> np.uint64(31)
        before.append(context)
        mixed = (context ^ last + np.uint64(257)) * np.uint64(0xC2B2AE3D27D4EB4F)
        both.append(mixed ^ mixed >> np.uint64(33))
    return np.array(before), np.array(both)


@dataclass
class Counts:
    """How often rejected and accepted URLs (rows 0 and 1 of ``n``) had each hash of the sorted ``seen``."""

    seen: np.ndarray
    n: np.ndarray

    def of(self, hashes: np.ndarray) -> np.ndarray:
        """Both counts of each hash, 0 for those never seen."""
        at = np.searchsorted(self.seen, hashes) % len(self.seen)
        return np.where(self.seen[at] == hashes, self.n[:, at], 0)


def counted(urls: DataFrame) -> Counts | None:
    """Counts over a sample of ``urls`` (accepted, shown); None if one kind has no URL."""
    short = urls.where(F.length("shown") <= LONGEST_LEARNED)
    chars = dict(short.groupBy("accepted").agg(F.sum(F.length("shown") + 1)).collect())
    if len(chars) < 2:
        return None
    share = F.when(F.col("accepted"), TRAINING_CHARS / chars[True]).otherwise(TRAINING_CHARS / chars[False])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for accepted, texts in batch.groupby("accepted")["shown"]:
                seen, n = np.unique(np.concatenate([np.ravel(contexts(t)) for t in texts]), return_counts=True)
                yield pd.DataFrame({"seen": seen.view(np.int64), "rejected": 0 if accepted else n, "accepted": n if accepted else 0})

    sample = short.where(uniform(F.lit("training"), F.col("shown")) < share).select("accepted", "shown")
    rows = sample.mapInPandas(count, "seen long, rejected long, accepted long").groupBy("seen").agg(F.sum("rejected").alias("no"), F.sum("accepted").alias("yes")).toArrow()
    seen = rows["seen"].to_numpy().view(np.uint64)
    order = seen.argsort()
    return Counts(seen[order], np.array([rows[c].to_numpy()[order] for c in ("no", "yes")], np.float32)) if len(seen) else None


def ratio(text: str, counts: Counts) -> float:
    """Log-likelihood per character as an accepted URL less that as a rejected one."""
    context, pair = map(counts.of, contexts(text))
    p = np.full((2, context.shape[2]), 1 / 256)
    for order in range(ORDERS):
        p = (pair[:, order] + PRIOR * p) / (context[:, order] + PRIOR)
    rejected, accepted = np.log(p).mean(axis=1)
    return float(accepted - rejected)


def ratios(spark: SparkSession, counts: Counts):
    """``ratio`` of a text column, as a UDF."""
    shared = spark.sparkContext.broadcast(counts)

    @F.pandas_udf("double")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([ratio(t, shared.value) for t in texts], dtype="float64")

    return of


def calibrated(scored: DataFrame, bins: int = 400, reach: float = 4.0) -> float:
    """The ratio that best parts ``scored`` (accepted, score): both classes' error rates together are least."""
    cell = F.greatest(F.lit(0), F.least(F.lit(bins - 1), F.floor((F.col("score") + reach) * bins / (2 * reach)))).cast("int")
    held = np.zeros((2, bins))
    for accepted, at, n in scored.groupBy("accepted", cell.alias("cell")).count().collect():
        held[int(accepted), at] = n
    if not held.any(axis=1).all():
        return 0.0
    below = np.concatenate([[0], (held[1] / held[1].sum() - held[0] / held[0].sum()).cumsum()])
    best = np.flatnonzero(below <= below.min() + 1e-12)
    return float((best[0] + best[-1]) / 2 * 2 * reach / bins - reach)


def judged_urls(urls: DataFrame, url: str = "url", key: str = "page_id", rules: dict[str, str] = RULES) -> DataFrame:
    """``key``, host, path, rule, verdict and score (NULL where a rule decides) of each URL."""
    spark = urls.sparkSession
    parts = urls.select(F.col(key).alias("key"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    parts = parts.select("*", rule_of(F.col("host"), F.col("path"), rules).alias("fit"), F.concat("host", "path").alias("shown"))
    parts, verdict = parts.select("*", "fit.rule", F.col("fit.verdict").alias("ruled")), F.col("ruled")
    known = parts.select("shown", (verdict == ALLOW).alias("accepted")).where("accepted IS NOT NULL")
    kept_back = uniform(F.lit("calibration"), F.col("shown")) < CALIBRATION_SHARE
    counts = counted(known.where(~kept_back))
    if counts is None:
        return parts.select(F.col("key").alias(key), "host", "path", "rule", F.coalesce(verdict, F.lit(ALLOW)).alias("verdict"),
                            F.lit(None).cast("double").alias("score"))
    score = ratios(spark, counts)
    least = calibrated(known.where(kept_back).select("accepted", score("shown").alias("score")))
    scored = parts.withColumn("score", F.when(F.col("rule").isNull() & (F.col("shown") != ""), score("shown")))
    return scored.select(F.col("key").alias(key), "host", "path", "rule",
                         F.coalesce(verdict, F.when(F.col("score") < least, BLOCK), F.lit(ALLOW)).alias("verdict"), "score")


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page's URL."""
    return judged_urls(read_corpus(spark, data_dir, "pages").select("page_id", "url"))
