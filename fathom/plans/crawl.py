"""Crawl jobs composed from the operators: a round at a time, or every capture at once.

A round selects the URLs due at `now`, pairs each with its first capture at or
after `now`, classifies and extracts, then updates the frontier (visits and
newly linked URLs) and the document collection. Frontier and documents of a
round are published together as one snapshot with a completion marker written
last, so a reader never sees one updated without the other.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.session import cut
from fathom.operators import captures as cap
from fathom.operators import documents as docs_op
from fathom.operators import frontier as fr
from fathom.operators import links as ln
from fathom.operators import scrape as sc
from fathom.operators.captures import DEFAULT_NOW
from fathom.operators.screening import DEFAULT_AGE_SECONDS
from fathom.plans import store
from fathom.schemas import FRONTIER_COLUMNS

# How a round draws its batch from the due URLs: spread evenly over sites, or uniformly over URLs.
STRATEGIES = {"by_site": fr.sample_by_site, "uniform": fr.sample_uniform}


def round_outcomes(sites: DataFrame, frontier: DataFrame, captures: DataFrame, now=DEFAULT_NOW,
                   targets: DataFrame | None = None, default_age: int = DEFAULT_AGE_SECONDS) -> DataFrame:
    """Outcomes of one round: the due targets (or the given `targets`) fetched from captures.
    Pages are visited again after `default_age` seconds at the earliest."""
    if targets is None:
        targets = fr.resolve_targets(fr.due_urls(frontier, now), sites)
    paired = cap.first_capture_after(captures, targets, now)
    return sc.classify(sc.fetched_from_targets(paired, now), default_age)


def capture_outcomes(sites: DataFrame, frontier: DataFrame, captures: DataFrame,
                     default_age: int = DEFAULT_AGE_SECONDS) -> DataFrame:
    """Outcomes of every valid capture against every frontier row of its URL (lock and
    due state ignored); a capture of no tracked URL gives one 'untracked' row."""
    clean = cap.with_norm_url(cap.clean_captures(captures))
    urls = fr.frontier_urls(frontier, sites).select(
        "url_id", "url", F.col("etag").alias("prior_etag"),
        F.col("last_modified").alias("prior_last_modified"))
    j = clean.join(urls, clean.norm_url == urls.url, "left")
    tracked = j.where(F.col("url_id").isNotNull()).drop("url")
    untracked = j.where(F.col("url_id").isNull()).select(
        F.lit(None).cast("bigint").alias("url_id"), "response_id", "norm_url", "fetched_at")
    out = sc.classify(tracked, default_age)
    return out.unionByName(untracked.withColumn("outcome", F.lit("untracked")), allowMissingColumns=True)


def round_links(outcomes: DataFrame, sites: DataFrame) -> DataFrame:
    """(response_id, pos, site_id, path, fetched_at) of links of scraped pages matched to sites."""
    links = (outcomes.where(F.col("outcome") == "scraped")
             .select("response_id", "fetched_at", F.explode("links").alias("l"))
             .select("response_id", "fetched_at", "l.pos", "l.url", "l.host", "l.path")
             .dropDuplicates(["response_id", "pos"]))
    return ln.match_sites(links, sites)


def assign_url_ids(frontier: DataFrame) -> DataFrame:
    """Give rows without a url_id a stable id derived from (site_id, path).

    Ids of enqueued URLs live above 2^62, far from the serial ids of the store, and
    are a pure function of the key, so a retried task assigns the same ids."""
    derived = F.lit(1 << 62).bitwiseOR(F.xxhash64("site_id", "path").bitwiseAND(F.lit((1 << 62) - 1)))
    return frontier.withColumn("url_id", F.coalesce(F.col("url_id"), derived))


def next_frontier(frontier: DataFrame, outcomes: DataFrame, sites: DataFrame) -> DataFrame:
    """The frontier after a round: visits recorded, then newly linked URLs added."""
    visited = fr.apply_outcomes(frontier, outcomes)
    found = ln.discover_urls(round_links(outcomes, sites), frontier)
    return fr.enqueue(visited, found)


def publish_round(spark: SparkSession, path: str, frontier: DataFrame, documents: DataFrame,
                  rejects: DataFrame | None = None, **info) -> str:
    """Write frontier, documents (with tombstones) and rejects, then the marker."""
    tables = {"frontier": frontier.select(*FRONTIER_COLUMNS), "documents": documents}
    if rejects is not None:
        tables["rejects"] = rejects
    return store.write_tables(spark, path, tables, **info)


def crawl_round(spark: SparkSession, sites: DataFrame, frontier: DataFrame, documents: DataFrame,
                captures: DataFrame, path: str, now=DEFAULT_NOW, n: int | None = None,
                seed: int = 0, strategy: str = "by_site", default_age: int = DEFAULT_AGE_SECONDS) -> str:
    """One crawl round end to end, published as a snapshot at `path`.

    With `n`, the round visits a batch of n due URLs, drawn by `strategy` (see
    STRATEGIES); otherwise every due URL."""
    targets = None
    if n is not None:
        targets = persisted_batch(spark, sites, frontier, path + "-batch", now, n, seed, strategy)
    outcomes = round_outcomes(sites, frontier, captures, now, targets, default_age)
    outcomes = cut(outcomes)
    new_frontier = assign_url_ids(next_frontier(frontier, outcomes, sites))
    new_docs, rejects = docs_op.update_documents(documents, outcomes)
    return publish_round(spark, path, new_frontier, new_docs, rejects, now=now.isoformat())


def batch_path(path: str, now, n: int, seed: int, strategy: str = "by_site") -> str:
    """Folder of the batch with these parameters; times without a zone are UTC."""
    utc = now.astimezone(dt.timezone.utc) if now.tzinfo else now
    return os.path.join(path, f"now={utc.strftime('%Y%m%dT%H%M%S.%f')}-n={n}-seed={seed}-{strategy}")


def persisted_batch(spark: SparkSession, sites: DataFrame, frontier: DataFrame, path: str, now, n: int,
                    seed: int, strategy: str = "by_site") -> DataFrame:
    """A batch of target URLs drawn by `strategy`, written once under `path` for each `now`, `n`,
    `seed` and strategy; a restarted round reads the written batch instead of drawing again."""
    path = batch_path(path, now, n, seed, strategy)
    if not store.is_published(spark, path):
        due = fr.due_of_loaded_sites(frontier, sites, now)
        batch = fr.resolve_targets(STRATEGIES[strategy](due, n, seed), sites)
        store.write_tables(spark, path, {"batch": batch}, now=now.isoformat(), n=n, seed=seed)
    return store.read_table(spark, path, "batch")


def crawl_rounds(spark: SparkSession, sites: DataFrame, frontier: DataFrame, documents: DataFrame,
                 captures: DataFrame, path: str, start=DEFAULT_NOW, rounds: int = 3,
                 step=dt.timedelta(days=1), n: int | None = None, seed: int = 0, strategy: str = "by_site",
                 default_age: int = DEFAULT_AGE_SECONDS) -> list[str]:
    """Repeat rounds at start, start + step, ... until nothing is due or `rounds` ran.
    Each round reads the previous round's published snapshot, which also cuts the lineage."""
    published = []
    cur_frontier, cur_docs = frontier, documents
    now = start
    for i in range(rounds):
        if fr.due_of_loaded_sites(cur_frontier, sites, now).limit(1).count() == 0:
            break
        out = os.path.join(path, f"round-{i:04d}")
        crawl_round(spark, sites, cur_frontier, cur_docs, captures, out, now, n, seed + i,
                    strategy, default_age)
        published.append(out)
        cur_frontier = store.read_table(spark, out, "frontier")
        cur_docs = store.read_table(spark, out, "documents")
        now = now + step
    return published


def compare_strategies(spark: SparkSession, sites: DataFrame, frontier: DataFrame, captures: DataFrame,
                       now=DEFAULT_NOW, n: int = 1000, seed: int = 0, rounds: int = 7,
                       default_age: int = DEFAULT_AGE_SECONDS) -> DataFrame:
    """(strategy, round, targets, sites, first_visits, scraped, discovered) of daily rounds from `now`,
    each strategy crawling on its own from the same frontier. Rounds without due URLs give zeros."""
    rows = []
    for name, strategy in (("random", "uniform"), ("random_by_url_base", "by_site")):
        current = frontier
        for k in range(rounds):
            at = now + dt.timedelta(days=k)
            batch = cut(STRATEGIES[strategy](fr.due_of_loaded_sites(current, sites, at), n, seed + k))
            drawn = batch.agg(F.count(F.lit(1)), F.count_distinct("site_id"),
                              F.count_if(F.col("last_check_time").isNull())).first()
            scraped = discovered = 0
            if drawn[0]:
                outcomes = cut(round_outcomes(sites, current, captures, at, fr.resolve_targets(batch, sites), default_age))
                scraped = outcomes.where("outcome = 'scraped'").count()
                # Only the URLs that links add have no id yet.
                following = cut(next_frontier(current, outcomes, sites))
                discovered = following.where("url_id is null").count()
                current = assign_url_ids(following)
            rows.append((name, k + 1, *drawn, scraped, discovered))
    return spark.createDataFrame(rows, "strategy string, round int, targets long, sites long, first_visits long, "
                                       "scraped long, discovered long")
