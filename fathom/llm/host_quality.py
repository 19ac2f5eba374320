"""Quality rules judged per host.

Every document is tested against simple text rules. A host is judged by its failure rate for
each rule, shrunk towards the rate of all hosts with a beta prior fitted to the spread between
hosts, so a host with a few unlucky documents is not condemned. The verdict then applies to
all of the host's documents.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.llm.batches import map_texts, read_documents, saved

RULES = {
    "few_words": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
}
BASE_RULES = ("few_words", "repetitive")
MAX_HOST_RATE = 0.5

_WHITE = np.frombuffer(b"\x20\t\n\x0b\x0c\r", np.uint8)
_SYMBOLS = np.frombuffer(b"#*$%&|<>", np.uint8)


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of three words found at least twice in the text."""
    if len(words) < 4:
        return 0
    h = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = h[:-2] * np.uint64(0x9E3779B97F4A7C15) + (h[1:-1] ^ (h[1:-1] >> np.uint64(29))) * np.uint64(
        0xC2B2AE3D27D4EB4F) + h[2:]
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    twice = np.zeros(len(words), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    covered = twice.copy()
    covered[1:] |= twice[:-1]
    covered[2:] |= twice[:-2]
    return int(covered.sum())


def text_counts(text: bytes) -> tuple[int, ...]:
    """(words, code points in words, symbols, lines with a word, of these equal to an earlier
    one, words in repeated three-word windows)."""
    words = text.split()
    n = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    lines = [x for x in text.split(b"\n") if x and not x.isspace()]
    return (len(words), int(n.sum() - n[128:192].sum() - n[_WHITE].sum()), int(n[_SYMBOLS].sum()),
            len(lines), len(lines) - len(set(lines)), repeated_words(words))


COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


def apply_rules(docs: DataFrame, host: str = "source") -> DataFrame:
    """Text counts of every document and a boolean `fails_<rule>` for each rule. Null texts
    count as empty, which fails `few_words`."""
    def make():
        def compute(texts):
            return dict(zip(COUNTS, zip(*map(text_counts, texts), strict=True), strict=True))
        return compute

    counted = map_texts(docs, make, ", ".join(f"{c} long" for c in COUNTS), ("doc_id", host))
    return counted.select("*", *[F.expr(rule).alias(f"fails_{name}") for name, rule in RULES.items()])


def judge_hosts(ruled: DataFrame, host: str = "source", max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """One row per host: `host_docs`, the shrunk failure rate `rate_<rule>` of each rule and
    `host_ok`, false if one of them exceeds `max_rate`. Documents without a host form one host.

    The prior of a rule is Beta(m*s, (1-m)*s): m is the mean host rate and s follows from the
    variance between hosts beyond what binomial noise explains (method of moments)."""
    hosts = ruled.groupBy(host).agg(F.count(F.lit(1)).alias("host_docs"), *[
        F.sum(F.col(f"fails_{r}").cast("long")).alias(f"failed_{r}") for r in RULES])
    size = F.col("host_docs")
    rate = {r: F.col(f"failed_{r}") / size for r in RULES}
    moments = hosts.agg(F.avg(1 / size).alias("noise"), *[F.avg(x).alias(f"m_{r}") for r, x in rate.items()],
                        *[F.var_pop(x).alias(f"v_{r}") for r, x in rate.items()]).first()
    shrunk = []
    for r in RULES:
        m, v = moments[f"m_{r}"] or 0.0, moments[f"v_{r}"] or 0.0
        between = v - m * (1 - m) * (moments["noise"] or 0.0)
        strength = min(max(m * (1 - m) / between - 1, 1.0), 1000.0) if between > 0 else 1000.0
        shrunk.append(((F.col(f"failed_{r}") + m * strength) / (size + strength)).alias(f"rate_{r}"))
    judged = hosts.select(host, "host_docs", *shrunk)
    return judged.withColumn("host_ok", F.greatest(*[F.col(f"rate_{r}") for r in RULES]) <= max_rate)


def filter_by_host(docs: DataFrame, host: str = "source", max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """Every document with its counts, rule results, host rates, `base_failed` and `kept`:
    it passes the base rules and its host is acceptable."""
    ruled = saved(apply_rules(docs, host), "rules")
    verdicts = judge_hosts(ruled, host, max_rate).withColumnRenamed(host, "judged_host")
    base_failed = F.greatest(*[F.col(f"fails_{r}") for r in BASE_RULES])
    return (ruled.join(verdicts, F.col(host).eqNullSafe(F.col("judged_host")))
            .drop("judged_host").withColumn("base_failed", base_failed)
            .withColumn("kept", ~base_failed & F.col("host_ok")))


def host_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: text counts, whether it fails a base rule, and whether it stays."""
    return filter_by_host(read_documents(spark, root)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "host_ok", *[f"fails_{r}" for r in RULES])
