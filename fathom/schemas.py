"""Declared schemas of every table the engine reads or writes.

Tables are always read with these schemas, never inferred, so a malformed
export fails loudly at the scan instead of silently changing types.
"""

from pyspark.sql import types as T

HEADERS = T.MapType(T.StringType(), T.StringType())

LOCK = T.StructType([
    T.StructField("lock_owner", T.StringType()),
    T.StructField("lock_acquired_at", T.TimestampType()),
])

# The allow-list of sites: a scheme-less URL prefix per site.
SITES_RAW = T.StructType([
    T.StructField("site_id", T.LongType()),
    T.StructField("url_prefix", T.StringType()),
])

# The crawl frontier as exported from its store.
FRONTIER = T.StructType([
    T.StructField("url_id", T.LongType()),
    T.StructField("site_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("etag", T.StringType()),
    T.StructField("no_scrape_before", T.TimestampType()),
    T.StructField("last_modified", T.TimestampType()),
    T.StructField("last_check_time", T.TimestampType()),
    T.StructField("last_scrape_status", T.IntegerType()),
    T.StructField("lock", LOCK),
])

# Frontier columns without the lock, as written by the crawl jobs.
FRONTIER_STATE = T.StructType([f for f in FRONTIER.fields if f.name != "lock"])

# One captured HEAD + GET exchange.
CAPTURES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("head_status", T.IntegerType()),
    T.StructField("head_headers", HEADERS),
    T.StructField("get_status", T.IntegerType()),
    T.StructField("get_headers", HEADERS),
    T.StructField("body", T.StringType()),
])

# The document collection as indexed.
DOCUMENTS = T.StructType([
    T.StructField("doc_id", T.StringType()),
    T.StructField("canonical_url", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("etag", T.StringType()),
    T.StructField("last_scraped", T.TimestampType()),
    T.StructField("last_updated", T.TimestampType()),
])

# The search query log.
QUERIES = T.StructType([
    T.StructField("query_id", T.LongType()),
    T.StructField("q", T.StringType()),
    T.StructField("asked_at", T.TimestampType()),
])

TABLES = {
    "url_bases": SITES_RAW,
    "scraped_urls": FRONTIER,
    "http_responses": CAPTURES,
    "indexed_pages": DOCUMENTS,
    "search_queries": QUERIES,
}

FRONTIER_COLUMNS = [f.name for f in FRONTIER_STATE.fields]
DOCUMENT_FIELDS = ["doc_id", "canonical_url", "title", "description", "etag",
                   "last_scraped", "last_updated"]
HIT_COLUMNS = ["query_id", "rank", "doc_id", "score", "canonical_url", "title",
               "description", "last_scraped", "snippet"]
