"""Collocations: phrases whose words stand together far more often than apart.

Counting every phrase would shuffle about as many different phrases as the corpus has words, most of
them seen once. Instead two passes are made. The first one deals hashes of phrases to partitions and
merges them there in Misra-Gries summaries. A summary has more counters than its mass (occurrences)
divided by the threshold, so every phrase that reaches the threshold survives. Each block of texts
then learns which of its own phrases survived, and the second pass counts those exactly.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fathom.llm.batches import read_documents, saved

BLOCK_BYTES = 8 << 20      # text of a block, and text per summary

# Pieces end at these characters; A-Z count as a-z, and a tab separates words like a space.
_ENDS = b".,;:!?\n\x0b\x0c\r"
_UPPER = bytes(range(65, 91))
_TABLE = bytes.maketrans(_ENDS + _UPPER + b"\t", b"." * len(_ENDS) + _UPPER.lower() + b" ")
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def phrases_of(texts: list[bytes], max_words: int, seed: int = 0):
    """(words, per length the start, count and hash of every distinct phrase) of some texts.

    A phrase of n words that starts at s is words[s:s + n]; it never reaches beyond a piece."""
    words = b" . ".join(t.translate(_TABLE).replace(b".", b" . ") for t in texts).split()
    numbers = defaultdict(count(1).__next__, {b".": 0})
    ids = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    hashes = _mix(np.fromiter((xxhash.xxh3_64_intdigest(w, seed) for w in numbers), np.uint64, len(numbers)))
    # `code` and `hashed` tell the phrase of n words that starts at each place; code 0 stands for none.
    code, hashed, found = ids, hashes[ids], []
    for n in range(1, max_words + 1):
        if n > 1:
            code = np.where((code[:-1] > 0) & (ids[n - 1:] > 0), code[:-1] * len(numbers) + ids[n - 1:], 0)
            hashed = _mix(hashed[:-1] * _FACTOR + hashes[ids[n - 1:]])
            code = pd.factorize(np.append(0, code))[0][1:]
        counts = np.bincount(code, minlength=1)
        start = np.zeros(len(counts), np.int64)
        start[code[::-1]] = np.arange(len(code) - 1, -1, -1)
        found.append((start[1:], counts[1:], hashed[start[1:]]))
    return words, found


class Summary:
    """A Misra-Gries summary: at most `capacity` keys with counters. A key's counter falls short of its
    count by at most `lost`, which never exceeds the mass divided by `capacity` + 1."""

    def __init__(self, capacity: int):
        self.capacity, self.lost = capacity, 0
        self.keys, self.counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def merge(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Add counters of other keys. Where too many are left, all lose the largest that has no place."""
        keys, counts = np.concatenate([self.keys, keys]), np.concatenate([self.counts, counts])
        order = np.argsort(keys)
        keys = keys[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
        self.keys, self.counts = keys[first], np.add.reduceat(counts[order], first) if len(first) else counts
        if len(self.keys) > self.capacity:
            place = len(self.keys) - self.capacity - 1
            least = np.partition(self.counts, place)[place]
            self.counts, self.lost = self.counts - least, self.lost + int(least)
            left = self.counts > 0
            self.keys, self.counts = self.keys[left], self.counts[left]

    def may_reach(self, threshold: int) -> np.ndarray:
        """The keys that can have `threshold` occurrences."""
        return self.keys[self.counts + self.lost >= threshold]


def _by_language(table: pa.Table):
    """(language, texts) of a block."""
    languages = table.column("lang").to_pylist()
    texts = table.column("text").cast(pa.binary()).to_pylist()
    for lang in sorted(set(languages)):
        yield lang, [t for t, own in zip(texts, languages, strict=True) if own == lang], xxhash.xxh3_64_intdigest(lang)


def _parts_of(hashes: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    return (hashes % np.uint64(parts)).astype(np.int64), (hashes >> np.uint64(32)).astype(np.uint32)


def _place(part, keys: np.ndarray) -> np.ndarray:
    """Partition and key as one number."""
    return (np.asarray(part, np.uint64) << np.uint64(32)) + keys


def _among(x: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which elements of `x` the sorted array `known` holds."""
    if not len(known):
        return np.zeros(len(x), bool)
    return known[np.minimum(np.searchsorted(known, x), len(known) - 1)] == x


def surviving_phrases(blocks: DataFrame, parts: int, max_words: int, threshold: int) -> DataFrame:
    """(block, part, keys): the hashes of each block's phrases that the summaries keep. All phrases with
    `threshold` occurrences are among them."""
    def deal(table: pa.Table) -> pa.Table:
        block = table.column("block")[0].as_py()
        found = [f for _, texts, seed in _by_language(table) for f in phrases_of(texts, max_words, seed)[1]]
        counts, hashes = (np.concatenate([f[i] for f in found]) for i in (1, 2))
        part, keys = _parts_of(hashes, parts)
        order = np.argsort(_place(part, keys))
        part, keys, counts = part[order], keys[order], counts[order].astype(np.uint32)
        own = np.unique(part)
        ends = np.searchsorted(part, own, "right")[:-1]
        return pa.table({"part": own, "block": np.full(len(own), block),
                         "keys": pa.array([k.tobytes() for k in np.split(keys, ends)][:len(own)], pa.binary()),
                         "counts": pa.array([c.tobytes() for c in np.split(counts, ends)][:len(own)], pa.binary())})

    def keep(table: pa.Table) -> pa.Table:
        keys = [np.frombuffer(k, np.uint32) for k in table.column("keys").to_pylist()]
        counts = [np.frombuffer(c, np.uint32) for c in table.column("counts").to_pylist()]
        summary = Summary(int(sum(c.sum(dtype=np.int64) for c in counts)) // threshold + 1)
        held = []
        for i in range(len(keys)):
            held.append(i)
            if i == len(keys) - 1 or sum(len(keys[j]) for j in held) > summary.capacity:
                summary.merge(np.concatenate([keys[j] for j in held]), np.concatenate([counts[j] for j in held]))
                held = []
        frequent = summary.may_reach(threshold)
        kept = [k[_among(k, frequent)].tobytes() for k in keys]
        return pa.table({"block": table.column("block"), "part": table.column("part"), "keys": pa.array(kept, pa.binary())})

    dealt = blocks.groupBy("block").applyInArrow(deal, "part long, block long, keys binary, counts binary")
    return dealt.groupBy("part").applyInArrow(keep, "block long, part long, keys binary")


def frequent_phrases(docs: DataFrame, max_words: int = 3, threshold: int = 10) -> DataFrame:
    """(lang, phrase, words, f) of every phrase of 1 to `max_words` words that occurs `threshold` times or
    more in the texts of a language, as a saved table. An entry with 0 words counts all word occurrences.

    Documents without language belong to `und`; null texts count as empty."""
    texts = docs.where("text is not null").select(F.coalesce("lang", F.lit("und")).alias("lang"), "text", "doc_id")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // BLOCK_BYTES + 1
    blocks = texts.select("lang", "text", F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)).alias("block"))

    def count_known(table: pa.Table, survivors: pa.Table) -> pa.Table:
        known = [_place(p, np.frombuffer(k, np.uint32)) for p, k in zip(
            survivors.column("part").to_pylist(), survivors.column("keys").to_pylist(), strict=True)]
        known = np.sort(np.concatenate(known)) if known else np.zeros(0, np.uint64)
        rows = {"lang": [], "phrase": [], "words": [], "f": []}
        for lang, texts, seed in _by_language(table):
            words, found = phrases_of(texts, max_words, seed)
            rows["phrase"].append("")
            rows["words"].append(0)
            rows["f"].append(int(found[0][1].sum()))
            for n, (start, f, hashes) in enumerate(found, 1):
                part, keys = _parts_of(hashes, parts)
                at = np.flatnonzero(_among(_place(part, keys), known))
                rows["phrase"] += [b" ".join(words[s:s + n]).decode() for s in start[at].tolist()]
                rows["words"] += [n] * len(at)
                rows["f"] += f[at].tolist()
            rows["lang"] += [lang] * (len(rows["f"]) - len(rows["lang"]))
        return pa.table(rows, schema=pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("words", pa.int32()),
                                                ("f", pa.int64())]))
    survivors = surviving_phrases(blocks, parts, max_words, threshold)
    counted = blocks.groupBy("block").cogroup(survivors.groupBy("block")).applyInArrow(
        count_known, "lang string, phrase string, words int, f long")
    return saved(counted.groupBy("lang", "phrase", "words").agg(F.sum("f").alias("f"))
                 .where((F.col("f") >= threshold) | (F.col("words") == 0)), "phrases")


def score_cuts(cuts: DataFrame) -> DataFrame:
    """Add `score` = floor(1000000 * a * a / (l * r)) in whole-number arithmetic of 38 digits."""
    a, left, right = (f"cast({c} as decimal(19, 0))" for c in "alr")
    return cuts.withColumn("score", F.expr(f"(cast({a} * {a} as decimal(32, 0)) * 1000000) div ({left} * {right})"))


def collocations(docs: DataFrame, max_words: int = 3, threshold: int = 10, top: int = 2000,
                 inside: int = 50) -> DataFrame:
    """The `top` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    A phrase of 2 to `max_words` words with a >= `threshold` occurrences is cut in two; l and r count the
    occurrences of its parts, and the cut with the lowest score stands for it. A phrase is left out if a
    longer one that holds it occurs at least `inside` hundredths as often. n counts all words."""
    counts = frequent_phrases(docs, max_words, threshold)
    whole = counts.where("words > 1").select("lang", "phrase", "words", F.col("f").alias("a"))
    word = F.split("phrase", " ")
    cuts = (whole.select("lang", "phrase", "a", word.alias("w"), F.explode(F.expr("sequence(1, words - 1)")).alias("k"))
            .select("lang", "phrase", "a", "k", F.expr("array_join(slice(w, 1, k), ' ')").alias("left"),
                    F.expr("array_join(slice(w, k + 1, size(w) - k), ' ')").alias("right")))
    parts = counts.where(f"words between 1 and {max_words - 1}")
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(parts.select("lang", F.col("phrase").alias(side), F.col("f").alias(name)), ["lang", side])
    scored = score_cuts(cuts).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    held = (whole.where("words > 2").select("lang", "words", F.col("a").alias("longer"), word.alias("w"))
            .select("*", F.explode(F.expr("sequence(2, words - 1)")).alias("size"))
            .select("*", F.explode(F.expr("sequence(1, words - size + 1)")).alias("at"))
            .groupBy("lang", F.expr("array_join(slice(w, at, size), ' ')").alias("phrase"))
            .agg(F.max("longer").alias("longer")))
    left = (scored.join(held, ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | (100 * F.col("longer") < inside * F.col("a"))))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = left.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = counts.where("words = 0").select("lang", F.col("f").alias("n"))
    return ranked.join(F.broadcast(totals), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def corpus_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest collocations of two or three words in each language."""
    return collocations(read_documents(spark, root))
