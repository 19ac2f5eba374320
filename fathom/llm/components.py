"""Connected components of a distributed graph."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fathom.llm.batches import saved


TASK_EDGES = 1_000_000   # edges reduced to a forest in one task


def spanning_edges(edges: DataFrame) -> DataFrame:
    """The edges (a, b) without those that, within their partition, join what earlier ones
    already connect. Components stay the same; what is left of a partition is a forest."""
    def run(batches):
        above = {}

        def top(node):
            while (up := above.get(node, node)) != node:
                above[node] = above.get(up, up)
                node = up
            return node

        for batch in batches:
            left = []
            for a, b in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                one, other = top(a), top(b)
                if one != other:
                    above[max(one, other)] = min(one, other)
                    left.append((a, b))
            yield pa.RecordBatch.from_arrays([pa.array([e[k] for e in left], pa.int64()) for k in (0, 1)],
                                             names=["a", "b"])
    return edges.select("a", "b").where("a != b").mapInArrow(run, "a long, b long")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node in `edges` (columns a, b); a component is named by its
    smallest node.

    Edges are first reduced to forests, per partition and then for many partitions together.
    Every pass gives each node, and the node that its label names, the smallest label among its
    neighbours, and then follows labels one step further, so whole trees merge at once and long
    chains shrink quickly. Labels stay in Spark; the driver only learns whether a pass changed
    something."""
    parts = saved(spanning_edges(edges), "forest")
    forest = spanning_edges(parts.coalesce(parts.count() // TASK_EDGES + 1))
    both = saved(forest.union(forest.select("b", "a")).distinct(), "edges")
    labels = saved(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")),
                   "labels")
    while True:
        near = (both.join(labels, both.b == labels.node).groupBy(F.col("a").alias("node"))
                .agg(F.min("component").alias("near")))
        moved = labels.join(near, "node").select("node", F.col("component").alias("old"),
                                                 F.least("component", "near").alias("to"))
        hooked = (moved.union(moved.select(F.col("old").alias("node"), F.lit(None).cast("long"), "to"))
                  .groupBy("node").agg(F.max("old").alias("old"), F.min("to").alias("to")))
        onward = labels.select(F.col("node").alias("to"), F.col("component").alias("next"))
        passed = saved(hooked.join(onward, "to", "left").select(
            "node", F.least("to", F.coalesce("next", "to")).alias("component"), "old"), "labels")
        labels = passed.select("node", "component")
        if passed.where("component != old").isEmpty():
            return labels
