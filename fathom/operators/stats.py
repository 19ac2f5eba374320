"""Crawl coverage statistics.

Each figure is a partial-then-final hash aggregate over at most two frontier
columns, so a site holding a large share of the frontier costs one partial
row per task, not a hot shuffle partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def site_stats(sites_raw: DataFrame, frontier: DataFrame) -> DataFrame:
    """(site_id, url_prefix, tracked, checked) for every allow-listed site, sites without
    URLs showing 0 and 0; URLs of unknown sites appear nowhere."""
    counts = frontier.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("tracked"),
        F.count_if(F.col("last_check_time").isNotNull()).alias("checked"))
    return sites_raw.select("site_id", "url_prefix").join(counts, "site_id", "left").select(
        "site_id", "url_prefix", F.coalesce("tracked", F.lit(0)).cast("bigint").alias("tracked"),
        F.coalesce("checked", F.lit(0)).cast("bigint").alias("checked"))


def crawl_health(visits: DataFrame, frontier: DataFrame) -> DataFrame:
    """Per site and UTC day, the visits by outcome and their lag: the seconds between the time
    a URL was due, as its previous visit left it, and its fetch (negative when early).

    `visits` holds (url_id, response_id, fetched_at, outcome, nsb_after), `nsb_after` being
    the due time that the visit leaves; `frontier` holds the state before the first visit."""
    before = F.lag("nsb_after").over(Window.partitionBy("url_id").orderBy("fetched_at", "response_id"))
    due = (visits.withColumn("left", before)
           .join(frontier.select("url_id", "site_id", "no_scrape_before"), "url_id")
           .withColumn("due", F.coalesce("left", "no_scrape_before")))
    lag = (F.unix_micros("fetched_at") - F.unix_micros("due")) / 1e6
    day = F.date_from_unix_date(F.floor(F.unix_micros("fetched_at") / F.lit(86_400_000_000)).cast("int"))
    kinds = {"scraped": "scraped", "unchanged": "unchanged", "no_index": "no_index", "failed": "failed",
             "errors": "error"}
    return due.groupBy("site_id", day.alias("day")).agg(
        F.count("*").alias("visits"), *[F.count_if(F.col("outcome") == k).alias(c) for c, k in kinds.items()],
        F.avg(lag).alias("avg_lag_seconds"), F.max(lag).alias("max_lag_seconds"))


def site_stats_page(stats: DataFrame, after: int | None = None, size: int = 20) -> DataFrame:
    """The `size` rows with the smallest site_id above `after` (null reads as 0), with
    next_after, the largest site_id on the page, on every row."""
    page = stats.where(F.col("site_id") > F.lit(after if after is not None else 0)) \
        .orderBy("site_id").limit(size)
    return page.withColumn("next_after", F.max("site_id").over(Window.partitionBy()))


def crawl_totals(frontier: DataFrame) -> DataFrame:
    """One row: tracked URLs, checked URLs and the checked share as a whole percentage
    (rounded half up; null for an empty frontier)."""
    agg = frontier.agg(F.count(F.lit(1)).alias("tracked"),
                       F.count_if(F.col("last_check_time").isNotNull()).alias("checked"))
    t, c = F.col("tracked"), F.col("checked")
    percent = F.when(t > 0, F.expr("(checked * 200 + tracked) div (tracked * 2)"))
    return agg.select(t.cast("bigint").alias("tracked"), c.cast("bigint").alias("checked"),
                      percent.cast("int").alias("percent"))


# ------------------------------------------------------ the same results in plain SQL (DuckDB)

SITE_STATS_SQL = """
SELECT b.site_id, b.url_prefix, count(f.site_id) AS tracked, count(f.last_check_time) AS checked
FROM url_bases b LEFT JOIN scraped_urls f ON f.site_id = b.site_id
GROUP BY b.site_id, b.url_prefix
"""

SITE_STATS_PAGE_SQL = f"""
WITH page AS (
  SELECT * FROM ({SITE_STATS_SQL}) s WHERE site_id > 0 ORDER BY site_id LIMIT 20
)
SELECT *, max(site_id) OVER () AS next_after FROM page
"""

CRAWL_TOTALS_SQL = """
SELECT count(*) AS tracked, count(last_check_time) AS checked,
  CASE WHEN count(*) > 0 THEN CAST(floor((count(last_check_time) * 200 + count(*)) / (2 * count(*))) AS INTEGER)
  END AS percent
FROM scraped_urls
"""
