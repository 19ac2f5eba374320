"""Toxicity scores from the nearest labelled examples.

Labelled documents teach which words mark toxic texts, and become examples: TF-IDF vectors over
those words. A text is compared with the examples by exact cosine, and the nearest ones vote,
weighted by the inverse of their distance. An inverted index holds the examples in blocks with the
largest weight of each word per block, so blocks that cannot reach the nearest examples found so far
are skipped. The votes that examples get from each other calibrate the score.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.llm.batches import map_texts, read_documents, saved
from fathom.llm.quality_model import fold

# Labelled documents the model may learn from: a bound on what is collected for fitting.
MAX_EXAMPLES = 20_000
NEIGHBOURS = 30
BLOCK = 64             # examples per block of the index

_WORD = re.compile(r"\w+")


def word_counts(text: bytes) -> Counter:
    """How often each word stands in a text, letter case ignored."""
    return Counter(_WORD.findall(text.decode("utf-8", "replace").lower()))


class Examples:
    """A block-max inverted index of labelled TF-IDF vectors of length 1.

    `words` maps each word to its inverse document frequency, `vectors` holds one dict of word
    counts per example, and `unmarked` is the share of toxic ones among texts with none of the words."""

    def __init__(self, words: dict[str, float], ids: list, vectors: list[dict[str, int]], labels: list[int],
                 unmarked: float):
        self.idf, self.ids, self.unmarked = words, ids, unmarked
        self.labels = np.array(labels, float)
        self.n_blocks = -(-len(ids) // BLOCK)
        postings = {w: [] for w in words}
        for i, vector in enumerate(vectors):
            for w, x in self.weigh(vector).items():
                postings[w].append((i, x))
        self.postings = {}
        for w, found in postings.items():
            at = np.array([i for i, _ in found], np.int64)
            weight = np.array([x for _, x in found])
            top = np.zeros(self.n_blocks)
            np.maximum.at(top, at // BLOCK, weight)
            self.postings[w] = at, weight, np.searchsorted(at, np.arange(self.n_blocks + 1) * BLOCK), top
        self.slope, self.offset = 1.0, 0.0
        self._calibrate(vectors)

    def weigh(self, counts: dict[str, int]) -> dict[str, float]:
        """The TF-IDF vector, of length 1, of a text's word counts; empty without known words."""
        raw = {w: (1 + np.log(n)) * self.idf[w] for w, n in counts.items() if w in self.idf}
        length = np.sqrt(sum(x * x for x in raw.values()))
        return {w: x / length for w, x in raw.items()}

    def nearest(self, vector: dict[str, float], k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """(examples, cosines) of the k examples with the largest cosines above 0; ties by number."""
        lists = [(x, *self.postings[w]) for w, x in vector.items()]
        bound = sum(x * top for x, _, _, _, top in lists)
        found, cosines, least = np.zeros(0, np.int64), np.zeros(0), 0.0
        for b in np.argsort(-bound, kind="stable"):
            if bound[b] <= 0 or bound[b] < least - 1e-9:
                break
            scores = np.zeros(BLOCK)
            for x, at, weight, start, _ in lists:
                part = slice(start[b], start[b + 1])
                scores[at[part] - b * BLOCK] += x * weight[part]
            hit = np.flatnonzero(scores)
            found, cosines = np.append(found, hit + b * BLOCK), np.append(cosines, scores[hit])
            if len(found) > k:
                best = np.lexsort((found, -cosines))[:k]
                found, cosines = found[best], cosines[best]
                least = cosines[-1]
        order = np.lexsort((found, -cosines))
        return found[order], cosines[order]

    def vote(self, found: np.ndarray, cosines: np.ndarray) -> float:
        """Share of toxic examples among the given ones, near ones counting more; `unmarked` counts as one more."""
        weights = cosines / (1.02 - cosines)
        return float((weights @ self.labels[found] + self.unmarked) / (weights.sum() + 1))

    def score(self, counts: dict[str, int]) -> tuple[float, np.ndarray, np.ndarray]:
        """(probability of being toxic, nearest examples, their cosines) of a text."""
        vector = self.weigh(counts)
        if not vector:
            return self.unmarked, np.zeros(0, np.int64), np.zeros(0)
        found, cosines = self.nearest(vector)
        return float(self._probability(self.vote(found, cosines))), found, cosines

    def _probability(self, vote):
        return 1 / (1 + np.exp(-(self.slope * _log_odds(vote) + self.offset)))

    def _calibrate(self, vectors: list[dict[str, int]]) -> None:
        """Fit slope and offset of the log odds to the votes that each example gets from the others."""
        if len(np.unique(self.labels)) < 2:
            return
        votes = []
        for i, vector in enumerate(vectors):
            found, cosines = self.nearest(self.weigh(vector), NEIGHBOURS + 1)
            others = np.flatnonzero(found != i)[:NEIGHBOURS]
            votes.append(self.vote(found[others], cosines[others]))
        x = np.stack([_log_odds(np.array(votes)), np.ones(len(votes))], 1)
        fit = np.array([1.0, 0.0])
        for _ in range(25):
            # Newton steps, held near the plain votes when few examples speak.
            p = 1 / (1 + np.exp(-x @ fit))
            slope = x.T @ (self.labels - p) - (fit - [1, 0])
            fit = fit + np.linalg.solve((x.T * (p * (1 - p))) @ x + np.eye(2), slope)
        self.slope, self.offset = max(fit[0], 0.0), fit[1]


def _log_odds(p):
    p = np.clip(p, 1e-6, 1 - 1e-6)
    return np.log(p / (1 - p))


def learn(docs: DataFrame, labels: DataFrame, label: str = "toxic", max_examples: int = MAX_EXAMPLES) -> Examples:
    """Learn from at most `max_examples` labelled documents, drawn by a hash of their id.

    A word marks toxic texts if more of them hold it than chance explains among that many words.
    Rows without id or a 0/1 label teach nothing, contradictory labels of an id count as 0, and of
    documents that repeat an id one counts. Without any example every score is 0."""
    known = labels.where(F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.min(label).alias("label"))
    chosen = known.where("doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)

    def count(texts):
        counts = [word_counts(t) for t in texts]
        return {"words": [list(c) for c in counts], "counts": [list(c.values()) for c in counts]}
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    examples = saved(map_texts(texts, lambda: count, "words array<string>, counts array<int>", ("doc_id", "label"))
                     .groupBy("doc_id", "label").agg(F.min(F.struct("words", "counts")).alias("w"))
                     .select("doc_id", "label", "w.words", "w.counts"), "examples")
    totals = examples.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    n, toxic = totals
    words = examples.select("doc_id", "label", F.explode(F.arrays_zip("words", "counts")).alias("w")).select(
        "doc_id", "label", F.col("w.words").alias("word"), F.col("w.counts").alias("n"))
    frequencies = words.groupBy("word").agg(F.count("*").alias("df"), F.sum("label").alias("marked"))
    share = toxic / max(n, 1)
    clean = F.col("df") - F.col("marked")

    def surprise(seen, expected):
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0)
    excess = 2 * (surprise(F.col("marked"), F.col("df") * share) + surprise(clean, F.col("df") * (1 - share)))
    n_words = frequencies.count()
    telling = (frequencies.where((F.col("marked") > F.col("df") * share) & (excess > 2 * np.log(max(n_words, 2))))
               if 0 < toxic < n else frequencies.limit(0))
    # At most one word per 2 ln(n_words) units of the labels' information passes, so this is small.
    idf = {r.word: float(np.log(1 + n / r.df)) for r in telling.select("word", "df").collect()}
    rows = (words.join(F.broadcast(telling.select("word")), "word").groupBy("doc_id", "label")
            .agg(F.map_from_entries(F.collect_list(F.struct("word", "n"))).alias("vector"))
            .orderBy("doc_id").collect())
    rest = n - len(rows)
    unmarked = (toxic - sum(r.label for r in rows) + 0.5 * share) / (rest + 0.5) if n else 0.0
    return Examples(idf, [r.doc_id for r in rows], [r.vector for r in rows], [r.label for r in rows], float(unmarked))


def score_toxicity(docs: DataFrame, model: Examples, shown: int = 3) -> DataFrame:
    """`score` (probability of being toxic) and `evidence`, the nearest examples with their label
    and cosine, of every document. Null and empty texts are scored as texts without marking words."""
    def compute(texts):
        results = [model.score(word_counts(t)) for t in texts]
        return {"score": [s for s, _, _ in results],
                "evidence": [[{"example": model.ids[i], "label": int(model.labels[i]), "cosine": float(c)}
                              for i, c in zip(found[:shown], cosines, strict=False)] for _, found, cosines in results]}
    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_texts(docs, lambda: compute,
                     f"score double, evidence array<struct<example: {kind}, label: int, cosine: double>>")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document by a model that learns from four fifths of the ids."""
    docs = read_documents(spark, root)
    model = learn(docs, read_documents(spark, root, "labels").where(fold(5) != 0))
    return score_toxicity(docs, model).select(
        "doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "evidence")
