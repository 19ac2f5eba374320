"""Reports on crawled pages: links that lead nowhere, the versions of each page, and shared text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fathom.functions.http import trim_ws
from fathom.functions.joins import WIDE_ROWS_MAX, bounded_broadcast
from fathom.functions.urls import normalize_url_columns
from fathom.session import cut


def last_visits(captures: DataFrame, urls: DataFrame) -> DataFrame:
    """(url, status, visited_at) of the last visit of every URL, whether captured or only recorded in
    the frontier. `captures` are valid and have norm_url; `urls` are frontier rows with their URL.
    At equal times a capture counts before a row, then the larger id."""
    head = F.coalesce("head_status", F.lit(599))
    status = F.when((head == 200) & F.col("get_status").isNotNull(), F.col("get_status")).otherwise(head)
    seen = captures.select(F.col("norm_url").alias("url"), F.col("fetched_at").alias("visited_at"),
                           F.lit(1).alias("captured"), F.col("response_id").alias("id"), status.alias("status"))
    noted = urls.where("last_check_time is not null").select(
        "url", F.col("last_check_time").alias("visited_at"), F.lit(0).alias("captured"), F.col("url_id").alias("id"),
        F.col("last_scrape_status").alias("status"))
    last = F.max(F.struct("visited_at", "captured", "id", "status")).alias("v")
    return seen.unionByName(noted).groupBy("url").agg(last).select("url", "v.status", "v.visited_at")


def broken_links(links: DataFrame, visits: DataFrame) -> DataFrame:
    """(page_url, target_url, status, visited_at) of the links (source, target) whose target failed at
    its last visit. Targets never visited, or lost by the crawler's own error (status 0), aren't broken."""
    failed = cut(visits.where("status not in (0, 200)").withColumnRenamed("url", "target"))
    pairs = links.where("source != target").select("source", "target").distinct()
    return pairs.join(bounded_broadcast(failed, row_bytes=F.length("target") + 32), "target").select(
        F.col("source").alias("page_url"), F.col("target").alias("target_url"), F.col("status").cast("int"), "visited_at")


def page_history(pages: DataFrame) -> DataFrame:
    """(url, version, valid_from, valid_until, captures, content_text): one row for each run of successive
    captures with the same text. `pages` has url, response_id, fetched_at and content_text; captures
    without text are left out."""
    in_time = Window.partitionBy("url").orderBy("fetched_at", "response_id")
    changed = ~F.col("content_text").eqNullSafe(F.lag("content_text").over(in_time))
    marked = pages.where("content_text is not null").withColumn("changed", changed.cast("int"))
    runs = (marked.withColumn("version", F.sum("changed").over(in_time).cast("int")).groupBy("url", "version")
            .agg(F.min("fetched_at").alias("valid_from"), F.count(F.lit(1)).alias("captures"),
                 F.first("content_text").alias("content_text")))
    until = F.lead("valid_from").over(Window.partitionBy("url").orderBy("version"))
    return runs.select("url", "version", "valid_from", until.alias("valid_until"), "captures", "content_text")


def text_lines(text: Column) -> Column:
    """The non-empty lines of a text, each with single spaces and trimmed."""
    lines = F.transform(F.split(text, "\n"), lambda s: F.trim(F.regexp_replace(s, r"\p{IsWhite_Space}+", " ")))
    return F.filter(lines, lambda s: s != "")


def with_host(docs: DataFrame) -> DataFrame:
    """Add `host`, that of the canonical URL; null unless this is an absolute http or https URL."""
    url = F.lower(trim_ws(F.col("canonical_url")))
    host = F.when(url.rlike(r"^https?://[^/?#]"), normalize_url_columns(url)["host"])
    return docs.withColumn("host", host)


def common_lines(docs: DataFrame, min_docs: int = 3, min_percent: float = 10) -> DataFrame:
    """(host, line, n_docs): lines that at least `min_docs` documents and `min_percent` percent of the
    documents of a host hold. `docs` has host and lines."""
    hosted = docs.where("host is not null")
    size = hosted.groupBy("host").agg(F.count(F.lit(1)).alias("size"))
    held = (hosted.select("host", F.explode(F.array_distinct("lines")).alias("line")).groupBy("host", "line")
            .agg(F.count(F.lit(1)).alias("n_docs")).where(F.col("n_docs") >= min_docs))
    return (held.join(bounded_broadcast(size), "host").where(F.col("n_docs") * 100 >= F.col("size") * min_percent)
            .select("host", "line", "n_docs"))


def strip_boilerplate(docs: DataFrame, common: DataFrame) -> DataFrame:
    """(doc_id, content_distinct, n_removed): each document without the common lines of its host.

    A line is common only if a fixed share of the host's documents hold it, so a host has few of them
    and they travel to the documents as one list."""
    lists = cut(common.groupBy("host").agg(F.collect_list("line").alias("common")))
    size = F.aggregate("common", F.lit(64), lambda n, line: n + F.octet_length(line) + 16)
    shared = F.coalesce(F.array_intersect("lines", "common"), F.array().cast("array<string>"))
    kept = F.filter("lines", lambda line: ~F.array_contains(F.col("shared"), line))
    return (docs.join(bounded_broadcast(lists, WIDE_ROWS_MAX, row_bytes=size), "host", "left")
            .select("doc_id", "lines", shared.alias("shared")).select("doc_id", "lines", kept.alias("kept"))
            .select("doc_id", F.array_join("kept", "\n").alias("content_distinct"),
                    (F.size("lines") - F.size("kept")).cast("int").alias("n_removed")))
