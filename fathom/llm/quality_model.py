"""Quality classifier: a generalised additive model with pairwise interactions.

Each text feature is cut into bins and has a lookup table of score contributions; selected
pairs of features have a small two-way table. Cyclic boosting learns them: every round fits one
shallow tree per table to the current gradient and adds a small step. A score is then a sum of
table entries, which can be read and explained feature by feature.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.llm.batches import map_texts, read_documents, saved

FEATURES = ("log_words", "word_length", "letters", "capitals", "digits", "symbols", "punctuation", "bars",
            "exclamations", "non_ascii", "distinct_words", "short_words", "repeated_lines", "line_length")

# Labelled rows the model may learn from: a bound on what is collected for fitting.
MAX_TRAINING_ROWS = 20_000


def _byte_class(chars: bytes) -> np.ndarray:
    mask = np.zeros(256)
    mask[list(chars)] = 1
    return mask


_UPPER, _LOWER = (_byte_class(bytes(range(a, a + 26))) for a in (65, 97))
_CLASSES = np.stack([_UPPER + _LOWER, _UPPER, _byte_class(b"0123456789"), _byte_class(b"#$%&*<>@^_~{}[]\\/=+"),
                     _byte_class(b".,;:?'\"-()"), _byte_class(b"|"), _byte_class(b"!"),
                     _byte_class(bytes(range(128, 256)))], axis=1)


def text_features(text: bytes) -> list[float]:
    """The FEATURES of one text; an empty text has zeros."""
    words = text.split()
    if not words:
        return [0.0] * len(FEATURES)
    n = len(words)
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    inside = counts.sum() - counts[32] - counts[9:14].sum()
    letters, capitals, *shares = counts @ _CLASSES / inside
    lines = [x for x in text.split(b"\n") if x]
    return [float(np.log1p(n)), inside / n, letters, capitals / max(letters, 1e-9), *shares, len(set(words)) / n,
            sum(len(w) <= 3 for w in words) / n, 1 - len(set(lines)) / len(lines), n / len(lines)]


@dataclass
class AdditiveModel:
    """Bin edges and score tables; `pairs` maps two features to the table of their coarse bins."""
    intercept: float
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    coarse: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        total = np.full(len(x), self.intercept)
        for j, table in enumerate(self.tables):
            total += table[np.searchsorted(self.edges[j], x[:, j], "right")]
        for (i, j), table in self.pairs.items():
            total += table[np.searchsorted(self.coarse[i], x[:, i], "right"),
                           np.searchsorted(self.coarse[j], x[:, j], "right")]
        return 1 / (1 + np.exp(-total))


def _gain(g, h):
    return g * g / (h + 1.0)


def _leaves(g: np.ndarray, h: np.ndarray, depth: int) -> np.ndarray:
    """Newton steps of a tree of the given depth over histogram bins."""
    if depth and len(g) > 1:
        left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
        gains = _gain(left_g, left_h) + _gain(g.sum() - left_g, h.sum() - left_h)
        cut = int(np.argmax(gains)) + 1
        if gains[cut - 1] > _gain(g.sum(), h.sum()) + 1e-9:
            return np.concatenate([_leaves(g[:cut], h[:cut], depth - 1), _leaves(g[cut:], h[cut:], depth - 1)])
    return np.full(len(g), g.sum() / (h.sum() + 1.0))


def _quadrants(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and steps of the best tree that splits both features of a pair once."""
    cg, ch = (np.pad(x.cumsum(0).cumsum(1), ((1, 0), (1, 0))) for x in (g, h))
    best, steps = -1.0, np.zeros_like(g)
    for a in range(1, g.shape[0]):
        for b in range(1, g.shape[1]):
            q = [(c[a, b], c[a, -1] - c[a, b], c[-1, b] - c[a, b], c[-1, -1] - c[a, -1] - c[-1, b] + c[a, b])
                 for c in (cg, ch)]
            gain = sum(_gain(x, y) for x, y in zip(*q, strict=True))
            if gain > best:
                v = [x / (y + 1.0) for x, y in zip(*q, strict=True)]
                best = gain
                steps = np.block([[np.full((a, b), v[0]), np.full((a, g.shape[1] - b), v[1])],
                                  [np.full((g.shape[0] - a, b), v[2]),
                                   np.full((g.shape[0] - a, g.shape[1] - b), v[3])]])
    return best, steps


def fit(x: np.ndarray, y: np.ndarray, rounds: int = 150, rate: float = 0.1, bins: int = 32, coarse_bins: int = 6,
        n_pairs: int = 6) -> AdditiveModel:
    """Learn a model from features and 0/1 labels. Without rows every score is 0.5; with one
    class only, the (smoothed) share of label 1."""
    share = (y.sum() + 0.5) / (len(y) + 1)
    model = AdditiveModel(float(np.log(share / (1 - share))))
    if len(np.unique(y)) < 2:
        return model

    def cuts(column, k):
        return np.unique(np.quantile(column, np.arange(1, k) / k))

    model.edges = [cuts(c, bins) for c in x.T]
    model.coarse = [cuts(c, coarse_bins) for c in x.T]
    model.tables = [np.zeros(len(e) + 1) for e in model.edges]
    fine = [np.searchsorted(e, c, "right") for e, c in zip(model.edges, x.T, strict=True)]
    rough = [np.searchsorted(e, c, "right") for e, c in zip(model.coarse, x.T, strict=True)]
    total = np.full(len(y), model.intercept)

    def gradient():
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for j, at in enumerate(fine):
            g, h = (np.bincount(at, v, len(model.tables[j])) for v in gradient())
            step = rate * _leaves(g, h, 2)
            model.tables[j] += step
            total += step[at]

    def grids(i, j):
        shape = len(model.coarse[i]) + 1, len(model.coarse[j]) + 1
        code = rough[i] * shape[1] + rough[j]
        return code, [np.bincount(code, v, shape[0] * shape[1]).reshape(shape) for v in gradient()]

    gains = {(i, j): _quadrants(*grids(i, j)[1])[0] for i in range(len(fine)) for j in range(i)}
    for pair in sorted(gains, key=gains.get, reverse=True)[:n_pairs]:
        model.pairs[pair] = np.zeros((len(model.coarse[pair[0]]) + 1, len(model.coarse[pair[1]]) + 1))
    for _ in range(rounds // 3):
        for pair, table in model.pairs.items():
            code, (g, h) = grids(*pair)
            step = rate * _quadrants(g, h)[1]
            table += step
            total += step.ravel()[code]
    return model


def featurise(docs: DataFrame, keep=("doc_id",)) -> DataFrame:
    """`features`, an array in the order of FEATURES, of every document."""
    return map_texts(docs, lambda: lambda texts: {"features": [text_features(t) for t in texts]},
                     "features array<double>", keep)


def train(features: DataFrame, labels: DataFrame, label: str = "quality",
          max_rows: int = MAX_TRAINING_ROWS) -> AdditiveModel:
    """Fit a model on at most `max_rows` labelled documents, drawn by a hash of their id.
    Rows without id or a 0/1 label teach nothing; contradictory labels of an id count as 0."""
    known = labels.where(F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.min(label).alias("label"))
    rows = (features.join(known, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id", "features").limit(max_rows)
            .select("features", "label").toPandas())
    x = np.array(rows["features"].tolist(), dtype=float).reshape(-1, len(FEATURES))
    return fit(x, rows["label"].to_numpy(dtype=float))


def score(features: DataFrame, model: AdditiveModel) -> DataFrame:
    """The rows of `featurise` with `score` (0 to 1) in place of the features."""
    kept = [c for c in features.columns if c != "features"]
    schema = ", ".join([f"`{c}` {features.schema[c].dataType.simpleString()}" for c in kept] + ["score double"])

    def run(batches):
        for b in batches:
            x = b.column("features").flatten().to_numpy().reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([*[b.column(c) for c in kept], pa.array(model.score(x))],
                                             names=[*kept, "score"])
    return features.mapInArrow(run, schema)


def fold(n: int):
    """Remainder of the CRC-32 of `doc_id` as text; documents without id have remainder 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % n, F.lit(0))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document by a model that learns from two thirds of the ids."""
    features = saved(featurise(read_documents(spark, root)), "features")
    labels = read_documents(spark, root, "labels").where(fold(3) != 1)
    scored = score(features, train(features, labels))
    return scored.select("doc_id", (fold(3) == 1).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents that a model trained on `labels` scores at `threshold` or more, with all
    their columns. Empty texts are scored like any other."""
    features = saved(featurise(docs), "features")
    model = train(features, labels)

    def good(batches):
        for b in batches:
            x = [text_features(t or b"") for t in b.column("text").cast(pa.binary()).to_pylist()]
            yield b.filter(pa.array(model.score(np.array(x).reshape(-1, len(FEATURES))) >= threshold))
    return docs.mapInArrow(good, docs.schema)
