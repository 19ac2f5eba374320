"""Collocations against a plain count of all phrases."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from fathom.llm import phrases

SCHEMA = "doc_id long, text string, lang string, phrase string, part int"


def plain_collocations(rows, threshold, top, max_words=3):
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for n in range(1, max_words + 1):
                counts[lang or "und"].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= threshold}
        inside = {p[i:i + n] for p, a in frequent.items() for n in range(2, len(p)) for i in range(len(p) - n + 1)
                  if 100 * a >= 50 * f[p[i:i + n]]}
        scored = []
        for p, a in frequent.items():
            if p not in inside:
                score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, rank, p.decode(), -a, left, right, totals[lang], -score)
                for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("block_bytes", [8 << 20, 2000])
def test_collocations(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(phrases, "BLOCK_BYTES", block_bytes)
    rng = random.Random(3)
    words = ["New", "york", "new", "É", "é", "city\tof", "lights.", "a", "b,", "x:y", "über", "\x0bend", "a  b"]
    rows = [(i % 90, " ".join(rng.choices(words, range(1, 14), k=rng.choice([1, 3, 60]))), rng.choice(["en", None, "und"]),
             "x", 1) for i in range(150)]
    rows += [(1, None, "en", None, None), (None, "", "fr", None, 2), (None, "a b " * 3000, "en", "p", 3)] + rows[:40]
    got = phrases.collocations(spark.createDataFrame(rows, SCHEMA).repartition(3), top=15)
    assert sorted(map(tuple, got.collect())) == plain_collocations(rows, 10, 15)
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_scores_of_large_counts(spark):
    a, left, right = 3_000_000_000_001, 3_000_000_000_017, 4_000_000_000_003
    cuts = spark.createDataFrame([(a, left, right)], "a long, l long, r long")
    assert phrases.score_cuts(cuts).first().score == 10**6 * a * a // (left * right)


def test_summaries_keep_every_frequent_key():
    rng = np.random.default_rng(5)
    stream = np.concatenate([rng.integers(0, 50_000, 60_000), np.repeat(np.arange(900_000, 900_300), 10)]).astype(np.uint32)
    rng.shuffle(stream)
    summary = phrases.Summary(len(stream) // 10 + 1)
    for part in np.array_split(stream, 12):
        summary.merge(*np.unique(part, return_counts=True))
    assert len(summary.keys) <= summary.capacity and summary.lost < 10
    keys, counts = np.unique(stream, return_counts=True)
    assert set(keys[counts >= 10]) <= set(summary.may_reach(10))
