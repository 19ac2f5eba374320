"""Hard negatives: vectors of another label that score almost as high as a positive.

Vectors are packed into R-trees: sorted and tiled by one coordinate after the other, so that each
box of the tree covers a small range. The corners of a box bound the inner product that any vector
in it can have with a query. A best-first search opens the box with the highest bound and leaves
out boxes that lie outside the wanted scores or strictly below the k-th best score found so far.

Queries are answered in blocks of bounded size, each broadcast to the trees of all vectors. A tree
answers a whole block at once and returns k rows for a query at most.
"""

from __future__ import annotations

import heapq
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fathom.llm.batches import read_documents, saved

TREE_ROWS = 8192       # vectors of one tree
LEAF_ROWS = 256
FANOUT = 8             # boxes below a box
ANCHOR_BLOCK = 8192    # anchors searched for at once: with 5 pairs each of 64 components, 20 MB
QUERIES_AT_ONCE = 4096 # queries compared with a leaf at once


def clean_vectors(rows: DataFrame, scale: int = 256) -> DataFrame:
    """(id, label, vector) of the rows (vec_id, embedding, label) that have an id, a label and a vector of
    finite components; each component becomes the next whole number below `scale` times its value.
    Of rows that repeat an id one counts. Short vectors are compared as if they ended in zeros."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x * 1.0) < float("inf"), F.lit(False)))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    return (rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
            .groupBy(F.col("vec_id").alias("id"))
            .agg(F.min(F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector"))).alias("v"))
            .select("id", "v.*"))


def matrix(vectors, width: int | None = None) -> np.ndarray:
    """One row per vector; short vectors end in zeros, components beyond `width` don't count."""
    width = max(map(len, vectors), default=0) if width is None else width
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors, strict=True):
        row[:min(len(v), width)] = v[:width]
    return out


def pack_order(x: np.ndarray, leaf: int = LEAF_ROWS) -> np.ndarray:
    """Order of the rows that puts neighbours together: sort by the widest-spread coordinate, cut into
    equal tiles, and sort each tile by the next one, until a tile fills one leaf."""
    coordinates = np.argsort(-x.var(axis=0), kind="stable") if len(x) else []

    def tile(rows, depth):
        if len(rows) <= leaf or depth == len(coordinates):
            return [rows]
        rows = rows[np.argsort(x[rows, coordinates[depth]], kind="stable")]
        leaves = -(-len(rows) // leaf)
        step = -(-leaves // min(FANOUT, leaves)) * leaf
        return [part for at in range(0, len(rows), step) for part in tile(rows[at:at + step], depth + 1)]
    return np.concatenate(tile(np.arange(len(x)), 0)) if len(x) else np.zeros(0, np.int64)


class Tree:
    """An R-tree over `x` (one row per vector) with the ids and labels of the rows."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, x: np.ndarray):
        order = pack_order(x)
        self.ids, self.labels, self.x = ids[order], labels[order], x[order]
        starts = np.arange(0, len(x), LEAF_ROWS)
        self.levels = [(np.minimum.reduceat(self.x, starts), np.maximum.reduceat(self.x, starts))]
        while len(self.levels[-1][0]) > 1:
            low, high = self.levels[-1]
            starts = np.arange(0, len(low), FANOUT)
            self.levels.append((np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)))

    def bounds(self, level: int, boxes: slice, queries: "Queries", at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest score that the queries `at` can have with a vector of each box."""
        low, high = (side[boxes].T for side in self.levels[level])
        up, down = queries.up[at], queries.down[at]
        return up @ low + down @ high, up @ high + down @ low

    def search(self, queries: "Queries", best: "Best") -> None:
        """Add to `best` every row of the tree that belongs to the best of a query."""
        everyone = np.arange(len(queries.ids))
        if queries.same:
            everyone = everyone[np.isin(queries.labels, self.labels)]
        top = len(self.levels) - 1
        queue = [(0.0, top, 0, everyone, *(b[:, 0] for b in self.bounds(top, slice(0, 1), queries, everyone)))]
        while queue:
            _, level, box, at, least, most = heapq.heappop(queue)
            open_ = (most >= best.kth[at]) & (most >= queries.low[at]) & (least <= queries.high[at])
            at = at[open_]
            if not len(at):
                continue
            if level == 0:
                rows = slice(box * LEAF_ROWS, (box + 1) * LEAF_ROWS)
                for some in np.split(at, range(QUERIES_AT_ONCE, len(at), QUERIES_AT_ONCE)):
                    best.add(some, self.ids[rows],
                             queries.scores(some, self.ids[rows], self.labels[rows], self.x[rows]))
                continue
            below = slice(box * FANOUT, min((box + 1) * FANOUT, len(self.levels[level - 1][0])))
            least, most = self.bounds(level - 1, below, queries, at)
            for i, child in enumerate(range(below.start, below.stop)):
                heapq.heappush(queue, (-float(most[:, i].max()), level - 1, child, at, least[:, i], most[:, i]))


class Queries:
    """A block of queries: vectors, the label wanted (`same`) or unwanted, and the scores allowed."""

    def __init__(self, ids, labels, x, low, high, same: bool):
        self.ids, self.labels, self.x, self.low, self.high, self.same = ids, labels, x, low, high, same
        self.up, self.down = np.maximum(x, 0), np.minimum(x, 0)

    def scores(self, at, ids, labels, x) -> np.ndarray:
        """Inner products of the queries `at` with the rows; -inf where a row doesn't qualify."""
        s = self.x[at] @ x.T
        fits = (self.labels[at][:, None] == labels) == self.same
        fits &= (self.ids[at][:, None] != ids) & (s >= self.low[at][:, None]) & (s <= self.high[at][:, None])
        return np.where(fits, s, -np.inf)


class Best:
    """The k best rows of each query, by score and then by smaller id."""

    def __init__(self, n: int, k: int):
        self.k, self.kth = k, np.full(n, -np.inf)
        self.ids, self.scores = np.full((n, k), np.iinfo(np.int64).max), np.full((n, k), -np.inf)

    def add(self, at: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        if scores.shape[1] > self.k:
            # A row below the k-th best of this leaf is none of the best.
            own = np.partition(scores, -self.k, axis=1)[:, -self.k]
        else:
            own = np.full(len(at), -np.inf)
        query, row = np.nonzero((scores >= np.maximum(own, self.kth[at])[:, None]) & (scores > -np.inf))
        if not len(query):
            return
        changed = np.unique(query)
        of = np.concatenate([query, np.repeat(changed, self.k)])
        all_ids = np.concatenate([ids[row], self.ids[at[changed]].ravel()])
        all_scores = np.concatenate([scores[query, row], self.scores[at[changed]].ravel()])
        order = np.lexsort((all_ids, -all_scores, of))
        first = np.searchsorted(of[order], changed)
        chosen = order[first[:, None] + np.arange(self.k)]
        self.ids[at[changed]], self.scores[at[changed]] = all_ids[chosen], all_scores[chosen]
        self.kth[at[changed]] = all_scores[chosen[:, -1]]


def deal_to_trees(vectors: DataFrame) -> DataFrame:
    """`vectors` as a saved table whose files hold neighbours, one tree each: ranges of label, then of
    the first component. Equal vectors are spread by id."""
    parts = max(1, -(-vectors.count() // TREE_ROWS))
    first = F.coalesce(F.get("vector", F.lit(0)), F.lit(0.0))
    return saved(vectors.withColumn("first", first).repartitionByRange(parts, "label", "first", "id")
                 .select("id", "label", "vector"), "vectors")


def trees_of(batches, width: int):
    """The R-trees of one partition, of TREE_ROWS vectors at most."""
    held, n = [], 0
    for batch in batches:
        for at in range(0, batch.num_rows, TREE_ROWS):
            part = batch.slice(at, TREE_ROWS)
            if n + part.num_rows > TREE_ROWS:
                yield _tree(held, width)
                held, n = [], 0
            held.append(part)
            n += part.num_rows
    if n:
        yield _tree(held, width)


def _tree(batches, width: int) -> Tree:
    ids, labels, vectors = (c.combine_chunks() for c in pa.Table.from_batches(batches).columns)
    if (np.diff(vectors.offsets.to_numpy()) == width).all():
        x = vectors.flatten().to_numpy().reshape(-1, width)
    else:
        x = matrix(vectors.to_pylist(), width)
    return Tree(ids.to_numpy(), labels.to_numpy(), x)


def best_rows(dealt: DataFrame, queries: Queries, k: int) -> DataFrame:
    """(query, id, score, rank): the k best rows of each query, numbered by its place in `queries`,
    among all rows of `dealt`. Equal scores are ranked by smaller id."""
    sent = dealt.sparkSession.sparkContext.broadcast(queries)

    def run(batches):
        asked = sent.value
        best = Best(len(asked.ids), k)
        for tree in trees_of(batches, asked.x.shape[1]):
            tree.search(asked, best)
        query, place = np.nonzero(best.scores > -np.inf)
        yield pa.RecordBatch.from_arrays(
            [pa.array(query), pa.array(best.ids[query, place]), pa.array(best.scores[query, place].astype(np.int64))],
            names=["query", "id", "score"])
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return (dealt.mapInArrow(run, "query long, id long, score long")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   least: int = 50, most: int = 95) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    `vectors` comes from `clean_vectors`; its rows where `is_anchor` holds are the anchors. Each is paired
    with the `positives` best rows of its label, and each pair with the `negatives` best rows of other
    labels that score between `least` and `most` hundredths of the positive. Pairs without such rows,
    and so an empty table, give none. Scores are exact below 2^53."""
    dealt = deal_to_trees(vectors)
    anchors = dealt.where(is_anchor)
    blocks = max(1, -(-anchors.count() // ANCHOR_BLOCK))
    parts = []
    for n in range(blocks):
        asked = anchors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == n).toPandas()
        ids, labels, x = asked["id"].to_numpy(np.int64), asked["label"].to_numpy(np.int64), matrix(asked["vector"].tolist())
        everything = np.full(len(ids), np.inf)
        pairs = best_rows(dealt, Queries(ids, labels, x, -everything, everything, True), positives).toPandas()
        of, score = pairs["query"].to_numpy(), pairs["score"].to_numpy()
        windows = Queries(ids[of], labels[of], x[of], -(-least * score // 100), most * score // 100, False)
        pairs = dealt.sparkSession.createDataFrame(
            list(zip(range(len(of)), ids[of].tolist(), pairs["id"].tolist(), score.tolist(), strict=True)),
            "query long, anchor_id long, positive_id long, positive_score long")
        parts.append(best_rows(dealt, windows, negatives).join(F.broadcast(pairs), "query").select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score")))
    return reduce(DataFrame.union, parts)


def mined_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives of every fiftieth vector. Labels are mended first: where the id is divisible by 7,
    the table holds the label before the right one."""
    rows = read_documents(spark, root, "embeddings")
    mended = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(clean_vectors(rows.withColumn("label", mended)), F.col("id") % 50 == 0)
