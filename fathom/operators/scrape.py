"""Crawl outcomes: classify each fetched target and extract its page record.

The first rule that applies wins:

1. HEAD status not 200                       -> 'failed' with that status
2. HEAD robots noindex or non-HTML type      -> 'no_index'
3. HEAD ETag or Last-Modified shows no change -> 'unchanged'
4. GET status missing or not 200             -> 'failed' with it (599 when missing)
5. robots meta noindex                        -> 'no_index'
6. body that cannot be processed             -> 'error' with status 0
7. otherwise                                  -> 'scraped' with status 200 and the record

Rules 1-4 are JVM expressions over headers; only pages that pass them are
parsed, in one Arrow pass that adds the page record to the row where it is
(no shuffle of bodies, no join back).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fathom.operators import extract
from fathom.operators.screening import (DEFAULT_AGE_SECONDS, head_screen, next_visit,
                                        unchanged_test, validators)
from fathom.functions.http import header, robots_nofollow

OUTCOME_COLUMNS = ["url_id", "response_id", "fetched_at", "outcome", "status", "etag", "last_modified",
                   "next_scrape_after", "title", "description", "canonical_url", "n_links"]


def classify(fetched: DataFrame, default_age: int = DEFAULT_AGE_SECONDS) -> DataFrame:
    """Outcomes of fetched targets.

    `fetched` has one row per (target, capture): url_id, response_id, norm_url,
    fetched_at, head_status (599 for no response), head_headers, get_status,
    get_headers, body, prior_etag, prior_last_modified. The result adds outcome,
    status and the page record (etag, last_modified, next_scrape_after, title,
    description, canonical_url, content, region, links, n_links)."""
    head_status = F.coalesce(F.col("head_status"), F.lit(599))
    head_outcome, _ = head_screen(head_status, F.col("head_headers"))
    hv = validators("head", F.col("head_headers"))
    unchanged, _ = unchanged_test(hv["head_etag"], hv["head_last_modified"], F.col("prior_etag"),
                                  F.col("prior_last_modified"))
    get_status = F.coalesce(F.col("get_status"), F.lit(599))
    pre = (F.when(head_outcome == "failed", "failed").when(head_outcome == "no_index", "no_index")
           .when(unchanged, "unchanged").when(get_status != 200, "get_failed")
           .when(F.col("body").isNull(), "error").otherwise("parse"))
    gv = validators("get", F.col("get_headers"))
    # Everything that needs the header maps is evaluated here, in the JVM, so the
    # maps never travel to Python; the parse pass then adds the page record in
    # place, without a shuffle or a join back.
    staged = fetched.select(
        "url_id", "response_id", "norm_url", "fetched_at", "body",
        pre.alias("_pre"), head_status.alias("_head_status"), get_status.alias("_get_status"),
        robots_nofollow(header(F.col("head_headers"), "x-robots-tag")).alias("header_nofollow"),
        gv["get_etag"].alias("_get_etag"), gv["get_last_modified"].alias("_get_lm"),
        next_visit(F.col("fetched_at"), F.col("get_headers"), default_age).alias("_next"),
        (pre == "parse").alias("_parse"))
    j = extract.add_page_facts(staged, "_parse")
    kind = (F.when(F.col("_pre") == "get_failed", "failed")
            .when((F.col("_pre") == "parse") & ~F.coalesce(F.col("parsed"), F.lit(False)), "error")
            .when((F.col("_pre") == "parse") & F.col("meta_noindex"), "no_index")
            .when(F.col("_pre") == "parse", "scraped").otherwise(F.col("_pre")))
    scraped = kind == "scraped"
    status = (F.when(kind == "failed", F.when(F.col("_pre") == "failed", F.col("_head_status"))
                     .otherwise(F.col("_get_status")))
              .when(kind == "error", F.lit(0)).when(scraped, F.lit(200)))

    def payload(c):
        return F.when(scraped, c)

    return j.select(
        "url_id", "response_id", "norm_url", "fetched_at", kind.alias("outcome"),
        status.cast("int").alias("status"),
        payload(F.col("_get_etag")).alias("etag"),
        payload(F.col("_get_lm")).alias("last_modified"),
        payload(F.col("_next")).alias("next_scrape_after"),
        payload(F.col("title")).alias("title"),
        payload(F.col("description")).alias("description"),
        payload(F.col("canonical_url")).alias("canonical_url"),
        payload(F.col("language")).alias("language"),
        payload(F.col("content")).alias("content"),
        payload(F.col("region")).alias("region"),
        payload(F.col("links")).alias("links"),
        payload(F.size("links")).cast("int").alias("n_links"),
    )


def fetched_from_targets(targets_with_capture: DataFrame, now) -> DataFrame:
    """Shape targets paired by `captures.first_capture_after` into classify's input;
    a target without a capture is a network failure at `now`."""
    c = F.col("capture")
    return targets_with_capture.select(
        "url_id", c["response_id"].alias("response_id"), F.col("url").alias("norm_url"),
        F.coalesce(c["fetched_at"], F.lit(now)).alias("fetched_at"),
        F.coalesce(c["head_status"], F.lit(599)).alias("head_status"),
        c["head_headers"].alias("head_headers"), c["get_status"].alias("get_status"),
        c["get_headers"].alias("get_headers"), c["body"].alias("body"),
        "prior_etag", "prior_last_modified")
