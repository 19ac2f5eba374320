"""Out-links: assigning them to allow-listed sites and finding new frontier URLs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fathom.functions.joins import bounded_broadcast


def sites_by_host(sites: DataFrame) -> DataFrame:
    """(host, prefixes): per host its allow-listed prefixes, longest first. One row per
    host, so the link join is an equi-join on host with no residual theta condition."""
    return sites.groupBy("host").agg(F.sort_array(F.collect_list(F.struct(
        F.length("url_prefix").alias("len"), "url_prefix", "site_id")), asc=False).alias("prefixes"))


def match_sites(links: DataFrame, sites: DataFrame) -> DataFrame:
    """Links (response_id, pos, host, path, ...) with the site whose prefix is the longest
    literal prefix of host + path on the same host ('_' and '%' are plain characters);
    links without one are dropped.

    The per-host prefix lists are broadcast (the allow-list is checked to be small),
    so matching happens where the links are, without a shuffle of the links."""
    target = F.concat(F.col("host"), F.col("path"))
    j = links.join(bounded_broadcast(sites_by_host(sites)), "host")
    best = F.get(F.filter("prefixes", lambda p: target.startswith(p["url_prefix"])), 0)
    return j.withColumn("_best", best).where(F.col("_best").isNotNull()) \
        .withColumn("site_id", F.col("_best.site_id")).drop("_best", "prefixes")


def discover_urls(matched: DataFrame, frontier: DataFrame) -> DataFrame:
    """(site_id, path, n_sources, first_seen): linked (site_id, path) pairs the frontier
    lacks, with how many captures link to each and when the first was fetched."""
    pairs = matched.groupBy("site_id", "path").agg(
        F.count_distinct("response_id").alias("n_sources"), F.min("fetched_at").alias("first_seen"))
    return pairs.join(frontier.select("site_id", "path"), ["site_id", "path"], "left_anti")
