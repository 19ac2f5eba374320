"""Authority of pages from the links between them, whatever the query.

Authorities a solve a(v) = (1 - damping)/N + damping * (D/N + sum of a(u)/out(u) over pages u that link
to v), where D is the sum over nodes without links. The first two terms are the same for every node,
so a is a multiple of the solution x of x(v) = 1 + damping * sum of x(u)/out(u), and nodes without
links need no exchange of their own. Most nodes of a crawl are link targets that were never fetched:
rounds run over pages that link to other pages only, and one last step carries their values to all nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fathom.session import cut


def rank_pages(pages: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 1e-9) -> DataFrame:
    """(url, n_inlinks, authority) of every page and every link target.

    `pages` has url, `links` has source (a page) and target. Repeated links count once and links of a
    page to itself don't count. Authorities are positive and sum to 1; their errors add up to less than
    `tolerance`. Without pages there are no rows."""
    links = links.where("source != target").select("source", "target").distinct()
    links = cut(links.join(links.groupBy("source").agg(F.count("*").alias("out")), "source"))
    between = cut(links.join(links.select(F.col("source").alias("target")).distinct(), "target", "left_semi"))

    # x is the sum of what each round passes on; `moving` is the amount on its way.
    moving = links.select(F.col("source").alias("url")).distinct().withColumn("x", F.lit(1.0))
    total = moving
    while not between.isEmpty():
        moving = cut(between.join(moving, between.source == moving.url).groupBy(F.col("target").alias("url"))
                     .agg(F.sum(damping * F.col("x") / F.col("out")).alias("x")))
        total = total.unionByName(moving)
        if (moving.agg(F.sum("x")).first()[0] or 0.0) * damping / (1 - damping) < tolerance:
            break
    total = total.groupBy("url").agg(F.sum("x").alias("x"))
    received = (links.join(total, links.source == total.url).groupBy(F.col("target").alias("url"))
                .agg(F.sum(damping * F.col("x") / F.col("out")).alias("x"), F.count("*").alias("n_inlinks")))
    nodes = (pages.select("url").distinct().withColumns({"x": F.lit(0.0), "n_inlinks": F.lit(0).cast("long")})
             .unionByName(received).groupBy("url")
             .agg(F.sum("n_inlinks").alias("n_inlinks"), (1 + F.sum("x")).alias("x")))
    nodes = cut(nodes)
    whole = nodes.agg(F.sum("x")).first()[0] or 1.0
    return nodes.select("url", "n_inlinks", (F.col("x") / whole).alias("authority"))

