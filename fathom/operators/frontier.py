"""The site allow-list and the crawl frontier: selection, audits and updates.

The allow-list is small next to the frontier, so it is broadcast after a size
check; the frontier is only ever scanned, filtered, aggregated with map-side
partial aggregation, or joined on keys, never collected. Sampling is seeded
by hashing (seed, key), so a draw is repeatable whatever the partitioning and
never needs a global shuffle of the frontier: a huge site is ranked in parts,
each trimmed to n rows, before its rows meet in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fathom.functions.http import trim_ws
from fathom.functions.joins import bounded_broadcast
from fathom.schemas import FRONTIER_COLUMNS

DEFAULT_NOW = dt.datetime(2026, 5, 15, tzinfo=dt.timezone.utc)
_STATE_TYPES = [("etag", "string"), ("no_scrape_before", "timestamp"), ("last_modified", "timestamp"),
                ("last_check_time", "timestamp"), ("last_scrape_status", "int")]

SITE_PARTS = 64    # parts in which the URLs of one site are ranked before they meet


def null_state() -> list:
    """Typed null crawl-state columns of a URL never visited."""
    return [F.lit(None).cast(t).alias(c) for c, t in _STATE_TYPES]


# ------------------------------------------------------------------------- sites

def load_sites(sites_raw: DataFrame) -> DataFrame:
    """(site_id, url_prefix, host, prefix_path): prefixes trimmed and lower-cased, empty
    ones dropped, equal ones collapsed to the smallest site_id."""
    norm = sites_raw.select("site_id", F.lower(trim_ws(F.col("url_prefix"))).alias("url_prefix")) \
        .where(F.col("url_prefix").isNotNull() & (F.col("url_prefix") != ""))
    kept = norm.groupBy("url_prefix").agg(F.min("site_id").alias("site_id"))
    slash = F.instr("url_prefix", "/")
    return kept.select(
        "site_id", "url_prefix",
        F.when(slash > 0, F.expr("substring(url_prefix, 1, instr(url_prefix, '/') - 1)"))
        .otherwise(F.col("url_prefix")).alias("host"),
        F.when(slash > 0, F.expr("substring(url_prefix, instr(url_prefix, '/'))"))
        .otherwise(F.lit("")).alias("prefix_path"))


def site_aliases(sites_raw: DataFrame, sites: DataFrame) -> DataFrame:
    """(site_id, kept_site_id): every raw site id mapped to the loaded site that holds
    its normalised prefix."""
    norm = sites_raw.select("site_id", F.lower(trim_ws(F.col("url_prefix"))).alias("url_prefix"))
    return norm.join(sites.select(F.col("site_id").alias("kept_site_id"), "url_prefix"), "url_prefix") \
        .select("site_id", "kept_site_id")


def seed_frontier(sites: DataFrame) -> DataFrame:
    """One seed row per loaded site at the site's own path ('/' for a bare host)."""
    path = F.when(F.col("prefix_path") != "", F.col("prefix_path")).otherwise(F.lit("/"))
    return sites.select("site_id", path.alias("path"), *null_state())


def frontier_urls(frontier: DataFrame, sites: DataFrame) -> DataFrame:
    """Frontier rows of loaded sites with their absolute URL 'https://' + host + path."""
    s = bounded_broadcast(sites.select("site_id", "host"))
    return frontier.join(s, "site_id").withColumn(
        "url", F.concat(F.lit("https://"), F.col("host"), F.col("path")))


# ---------------------------------------------------------------------- selection

def due_urls(frontier: DataFrame, now=DEFAULT_NOW) -> DataFrame:
    """Unlocked frontier rows not held back past `now` (a row held until exactly `now`
    is due). The predicate is pushed into the Parquet scan."""
    unlocked = F.col("lock").isNull() if "lock" in frontier.columns else F.lit(True)
    return frontier.where(unlocked & (
        F.col("no_scrape_before").isNull() | (F.col("no_scrape_before") <= F.lit(now)))) \
        .select(*FRONTIER_COLUMNS)


def due_of_loaded_sites(frontier: DataFrame, sites: DataFrame, now=DEFAULT_NOW) -> DataFrame:
    return due_urls(frontier, now).join(bounded_broadcast(sites.select("site_id")), "site_id",
                                        "left_semi")


def due_sites(frontier: DataFrame, sites: DataFrame, now=DEFAULT_NOW) -> DataFrame:
    """(site_id, url_prefix, n_due) of loaded sites with at least one due URL."""
    counts = due_urls(frontier, now).groupBy("site_id").agg(F.count(F.lit(1)).alias("n_due"))
    return counts.join(bounded_broadcast(sites.select("site_id", "url_prefix")), "site_id") \
        .select("site_id", "url_prefix", "n_due")


def _draw_key(seed: int, *cols) -> F.Column:
    return F.xxhash64(F.lit(seed), *cols)


def sample_uniform(due: DataFrame, n: int = 1000, seed: int = 0) -> DataFrame:
    """n due URLs drawn uniformly over URLs by a seeded hash order (a distributed top-n)."""
    return (due.withColumn("_k", _draw_key(seed, F.col("url_id")))
            .orderBy("_k", "url_id").limit(n).drop("_k"))


def sample_by_site(due: DataFrame, n: int = 1000, seed: int = 0) -> DataFrame:
    """n due URLs spread evenly over sites: round-robin over sites in a seeded order,
    each site's URLs in a seeded order. Any two sites' counts differ by at most one
    unless the smaller one ran out of due URLs.

    URLs are ranked within parts of a site first, so that only the first n of each part
    meet in one task, however many URLs the site has and however large n is."""
    order = [_draw_key(seed, F.col("url_id")), F.col("url_id")]
    parts = Window.partitionBy("site_id", "_part").orderBy(*order)
    first = (due.withColumn("_part", F.pmod(F.xxhash64("url_id"), F.lit(SITE_PARTS)))
             .withColumn("_rank", F.row_number().over(parts)).where(F.col("_rank") <= n).drop("_part", "_rank"))
    ranked = (first.withColumn("_rank", F.row_number().over(Window.partitionBy("site_id").orderBy(*order)))
              .where(F.col("_rank") <= n))
    return (ranked.withColumn("_k", _draw_key(seed, F.col("site_id"), F.col("_rank")))
            .orderBy("_rank", "_k", "site_id").limit(n).drop("_rank", "_k"))


def resolve_targets(due: DataFrame, sites: DataFrame) -> DataFrame:
    """(url_id, site_id, path, url, prior_etag, prior_last_modified) of due rows of loaded
    sites; the URL is 'https://' + host + path (paths are absolute)."""
    return frontier_urls(due, sites).select(
        "url_id", "site_id", "path", "url", F.col("etag").alias("prior_etag"),
        F.col("last_modified").alias("prior_last_modified"))


# ---------------------------------------------------------------- audits, cleanup

def release_locks(frontier: DataFrame) -> DataFrame:
    """Every row with its lock cleared; had_lock tells which rows held one."""
    return frontier.select(*FRONTIER_COLUMNS, F.col("lock").isNotNull().alias("had_lock"))


def remove_sites(sites_raw: DataFrame, frontier: DataFrame, ids: list[int]) -> tuple[DataFrame, DataFrame]:
    """(remaining sites, remaining frontier): deleting sites deletes their URLs."""
    ids = [int(i) for i in ids]
    keep = F.col("site_id").isNull() | ~F.col("site_id").isin(ids)
    return sites_raw.where(keep), frontier.where(keep)


def _beyond_first(df: DataFrame, cols: list[str]) -> DataFrame:
    nonnull = df.where(F.expr(" and ".join(f"{c} is not null" for c in cols)))
    return nonnull.groupBy(*cols).agg(F.count(F.lit(1)).alias("n")) \
        .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("n_violations"))


def check_constraints(sites_raw: DataFrame, frontier: DataFrame) -> DataFrame:
    """(rule, n_violations) for the eight not-null, unique and foreign-key rules."""
    def rule(name, df):
        return df.select(F.lit(name).alias("rule"), "n_violations")

    def count_if(df, cond):
        return df.agg(F.count_if(cond).cast("bigint").alias("n_violations"))

    orphans = frontier.where(F.col("site_id").isNotNull()).join(
        bounded_broadcast(sites_raw.select("site_id").where(F.col("site_id").isNotNull()).distinct()),
        "site_id", "left_anti")
    parts = [
        rule("sites.id_not_null", count_if(sites_raw, F.col("site_id").isNull())),
        rule("sites.id_unique", _beyond_first(sites_raw, ["site_id"])),
        rule("sites.prefix_not_null", count_if(sites_raw, F.col("url_prefix").isNull())),
        rule("sites.prefix_unique", _beyond_first(sites_raw, ["url_prefix"])),
        rule("frontier.id_unique", _beyond_first(frontier, ["url_id"])),
        rule("frontier.not_null", count_if(frontier, F.col("site_id").isNull() | F.col("path").isNull())),
        rule("frontier.site_exists", orphans.agg(F.count(F.lit(1)).alias("n_violations"))),
        rule("frontier.key_unique", _beyond_first(frontier, ["site_id", "path"])),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------------------------ updates

def enqueue(frontier: DataFrame, discovered: DataFrame) -> DataFrame:
    """The frontier plus one fresh row (null url_id and state) per discovered
    (site_id, path) it lacks; existing rows are untouched."""
    new = discovered.select("site_id", "path").distinct().join(
        frontier.select("site_id", "path"), ["site_id", "path"], "left_anti")
    fresh = new.select(F.lit(None).cast("bigint").alias("url_id"), "site_id", "path", *null_state())
    return frontier.select(*FRONTIER_COLUMNS).unionByName(fresh)


def latest_outcome_per_url(outcomes: DataFrame) -> DataFrame:
    """One outcome per url_id: the one fetched last (then the largest response_id)."""
    cols = ["url_id", "response_id", "fetched_at", "outcome", "status", "etag", "last_modified",
            "next_scrape_after"]
    g = outcomes.where(F.col("url_id").isNotNull()).groupBy("url_id").agg(
        F.max_by(F.struct(*cols[1:]), F.struct(F.col("fetched_at"), F.col("response_id"))).alias("o"))
    return g.select("url_id", *[F.col(f"o.{c}").alias(c) for c in cols[1:]])


def apply_outcomes(frontier: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Record each visit in the frontier. Every outcome sets last_check_time; 'scraped'
    stores status 200, the new ETag and date (even null) and the next visit time;
    'unchanged' and 'no_index' retry after a day, 'failed' after a week with its status,
    'error' after an hour with status 0. Rows without an outcome are unchanged."""
    o = latest_outcome_per_url(outcomes).select(
        "url_id", F.col("fetched_at").alias("o_at"), F.col("outcome").alias("o_kind"),
        F.col("status").alias("o_status"), F.col("etag").alias("o_etag"),
        F.col("last_modified").alias("o_lm"), F.col("next_scrape_after").alias("o_next"))
    j = frontier.select(*FRONTIER_COLUMNS).join(o, "url_id", "left")
    kind = F.col("o_kind")
    hit = kind.isNotNull()
    scraped = kind == "scraped"
    status = (F.when(scraped, F.lit(200)).when(kind == "failed", F.col("o_status"))
              .when(kind == "error", F.lit(0)).otherwise(F.col("last_scrape_status")))
    etag = F.when(scraped, F.col("o_etag")).otherwise(F.col("etag"))
    lm = F.when(scraped, F.col("o_lm")).otherwise(F.col("last_modified"))
    nsb = (F.when(scraped, F.col("o_next"))
           .when(kind.isin("unchanged", "no_index"), F.col("o_at") + F.expr("INTERVAL 1 DAY"))
           .when(kind == "failed", F.col("o_at") + F.expr("INTERVAL 7 DAYS"))
           .when(kind == "error", F.col("o_at") + F.expr("INTERVAL 1 HOUR"))
           .otherwise(F.col("no_scrape_before")))
    return j.select(
        "url_id", "site_id", "path", etag.alias("etag"), nsb.alias("no_scrape_before"),
        lm.alias("last_modified"),
        F.when(hit, F.col("o_at")).otherwise(F.col("last_check_time")).alias("last_check_time"),
        F.when(hit, status).otherwise(F.col("last_scrape_status")).cast("int").alias("last_scrape_status"))


# ------------------------------------------------------ the same results in plain SQL (DuckDB)
# Plain SQL statements of the same results over the raw tables, used to test the
# jobs above. `now` is the default 2026-05-15T00:00:00Z.

LOADED_SITES_SQL = r"""
WITH n AS (
  SELECT site_id, lower(regexp_replace(url_prefix, '^\s+|\s+$', '', 'g')) AS url_prefix FROM url_bases
), k AS (
  SELECT url_prefix, min(site_id) AS site_id FROM n
  WHERE url_prefix IS NOT NULL AND url_prefix <> '' GROUP BY url_prefix
)
SELECT site_id, url_prefix,
  CASE WHEN strpos(url_prefix, '/') > 0 THEN substr(url_prefix, 1, strpos(url_prefix, '/') - 1)
       ELSE url_prefix END AS host,
  CASE WHEN strpos(url_prefix, '/') > 0 THEN substr(url_prefix, strpos(url_prefix, '/')) ELSE '' END AS prefix_path
FROM k
"""

SEED_FRONTIER_SQL = f"""
SELECT site_id, CASE WHEN prefix_path <> '' THEN prefix_path ELSE '/' END AS path,
  NULL::VARCHAR AS etag, NULL::TIMESTAMPTZ AS no_scrape_before, NULL::TIMESTAMPTZ AS last_modified,
  NULL::TIMESTAMPTZ AS last_check_time, NULL::INTEGER AS last_scrape_status
FROM ({LOADED_SITES_SQL}) s
"""

DUE_URLS_SQL = """
SELECT url_id, site_id, path, etag, no_scrape_before, last_modified, last_check_time, last_scrape_status
FROM scraped_urls
WHERE lock IS NULL AND (no_scrape_before IS NULL OR no_scrape_before <= TIMESTAMPTZ '2026-05-15 00:00:00+00')
"""

DUE_SITES_SQL = f"""
SELECT s.site_id, s.url_prefix, count(*) AS n_due
FROM ({DUE_URLS_SQL}) d JOIN ({LOADED_SITES_SQL}) s ON d.site_id = s.site_id
GROUP BY s.site_id, s.url_prefix
"""

RESOLVE_TARGETS_SQL = f"""
SELECT d.url_id, d.site_id, d.path, 'https://' || s.host || d.path AS url,
  d.etag AS prior_etag, d.last_modified AS prior_last_modified
FROM ({DUE_URLS_SQL}) d JOIN ({LOADED_SITES_SQL}) s ON d.site_id = s.site_id
"""

RELEASE_LOCKS_SQL = """
SELECT url_id, site_id, path, etag, no_scrape_before, last_modified, last_check_time, last_scrape_status,
  lock IS NOT NULL AS had_lock
FROM scraped_urls
"""

CHECK_CONSTRAINTS_SQL = """
SELECT 'sites.id_not_null' AS rule, count(*) FILTER (WHERE site_id IS NULL) AS n_violations FROM url_bases
UNION ALL SELECT 'sites.id_unique', count(site_id) - count(DISTINCT site_id) FROM url_bases
UNION ALL SELECT 'sites.prefix_not_null', count(*) FILTER (WHERE url_prefix IS NULL) FROM url_bases
UNION ALL SELECT 'sites.prefix_unique', count(url_prefix) - count(DISTINCT url_prefix) FROM url_bases
UNION ALL SELECT 'frontier.id_unique', count(url_id) - count(DISTINCT url_id) FROM scraped_urls
UNION ALL SELECT 'frontier.not_null', count(*) FILTER (WHERE site_id IS NULL OR path IS NULL) FROM scraped_urls
UNION ALL SELECT 'frontier.site_exists', count(*) FROM scraped_urls f
  WHERE f.site_id IS NOT NULL AND f.site_id NOT IN (SELECT site_id FROM url_bases WHERE site_id IS NOT NULL)
UNION ALL SELECT 'frontier.key_unique',
  count(*) FILTER (WHERE site_id IS NOT NULL AND path IS NOT NULL)
  - (SELECT count(*) FROM (SELECT DISTINCT site_id, path FROM scraped_urls
                           WHERE site_id IS NOT NULL AND path IS NOT NULL))
  FROM scraped_urls
"""

# The frontier as exported: what a lossless dump and restore must give back.
FRONTIER_EXPORT_SQL = """
SELECT url_id, site_id, path, etag, no_scrape_before, last_modified, last_check_time, last_scrape_status, lock
FROM scraped_urls
"""

# The frontier left after deleting the three sites with the smallest ids (and their URLs).
REMOVE_SMALLEST_SITES_SQL = """
SELECT url_id, site_id, path FROM scraped_urls
WHERE site_id IS NULL OR site_id NOT IN (
  SELECT site_id FROM url_bases WHERE site_id IS NOT NULL ORDER BY site_id LIMIT 3)
"""
