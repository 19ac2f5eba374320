"""Response screening: cheap header-only decisions made before any page is parsed.

Everything here is a projection over header maps evaluated in the JVM, so the
crawler can discard failed, non-HTML, noindex and unchanged responses without
sending their bodies to Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fathom.functions.http import (header, parse_etag, parse_http_date, robots_nofollow,
                                   robots_noindex)

DEFAULT_AGE_SECONDS = 86_400
# Latest instant a timestamp can hold: 9999-12-31 23:59:59.999999 UTC, in microseconds.
MAX_MICROS = 253_402_300_799_999_999


def validators(prefix: str, headers: Column) -> dict[str, Column]:
    return {f"{prefix}_etag": parse_etag(header(headers, "etag")),
            f"{prefix}_last_modified": parse_http_date(header(headers, "last-modified"))}


def extract_validators(captures: DataFrame) -> DataFrame:
    """(response_id, head_etag, head_last_modified, get_etag, get_last_modified)."""
    cols = {**validators("head", F.col("head_headers")), **validators("get", F.col("get_headers"))}
    return captures.select("response_id", *[c.alias(n) for n, c in cols.items()])


def header_robots(captures: DataFrame) -> DataFrame:
    """Add header_noindex and header_nofollow from the HEAD X-Robots-Tag header."""
    tag = header(F.col("head_headers"), "x-robots-tag")
    return captures.withColumn("header_noindex", robots_noindex(tag)) \
        .withColumn("header_nofollow", robots_nofollow(tag))


def head_screen(status: Column, head_headers: Column) -> tuple[Column, Column]:
    """(outcome, reason) from the HEAD response alone: 'failed'/'status' unless 200,
    'no_index' for a robots noindex header or a missing or non-HTML content type
    (compared case-sensitively), else 'pass' with a null reason."""
    noindex = robots_noindex(header(head_headers, "x-robots-tag"))
    ctype = header(head_headers, "content-type")
    html = F.coalesce(ctype.startswith("text/html"), F.lit(False))
    outcome = (F.when(status != 200, "failed").when(noindex, "no_index").when(~html, "no_index")
               .otherwise("pass"))
    reason = (F.when(status != 200, "status").when(noindex, "robots_header")
              .when(~html, "content_type"))
    return outcome, reason


def screen_responses(captures: DataFrame) -> DataFrame:
    """(response_id, outcome, reason, status) of each capture's HEAD response."""
    status = F.coalesce(F.col("head_status"), F.lit(599))
    outcome, reason = head_screen(status, F.col("head_headers"))
    return captures.select("response_id", outcome.alias("outcome"), reason.alias("reason"),
                           status.alias("status"))


def unchanged_test(new_etag: Column, new_date: Column, prior_etag: Column,
                   prior_date: Column) -> tuple[Column, Column]:
    """(unchanged, by): by ETag when the new one is non-empty and equals the prior one,
    else by date when both dates exist and the new one is not later."""
    by_etag = F.coalesce((new_etag != "") & (new_etag == prior_etag), F.lit(False))
    by_date = F.coalesce(new_date <= prior_date, F.lit(False))
    by = F.when(by_etag, "etag").when(by_date, "date")
    return by_etag | by_date, by


def detect_unchanged(pairs: DataFrame) -> DataFrame:
    """(response_id, url_id, unchanged, by) for captures paired with frontier rows.
    `pairs` carries head_headers and the row's etag and last_modified."""
    v = validators("head", F.col("head_headers"))
    unchanged, by = unchanged_test(v["head_etag"], v["head_last_modified"], F.col("etag"),
                                   F.col("last_modified"))
    return pairs.select("response_id", "url_id", unchanged.alias("unchanged"), by.alias("by"))


def next_visit(fetched_at: Column, get_headers: Column, default_age: int = DEFAULT_AGE_SECONDS) -> Column:
    """The latest of fetched_at + default_age, fetched_at + the first 'max-age=N' of
    Cache-Control, and a valid Expires date; candidates past year 9999 are ignored."""
    base = F.unix_micros(fetched_at)
    digits = F.regexp_extract(header(get_headers, "cache-control"), r"max-age=(\d+)", 1)
    # Ages of more than twelve digits lie far past year 9999; they are dropped before any sum.
    digits = F.regexp_replace(digits, r"^0+(?=\d)", "")
    n = F.when(F.length(digits).between(1, 12), digits.try_cast("bigint"))
    max_age_micros = base + n * F.lit(1_000_000)
    max_age = F.when(max_age_micros <= F.lit(MAX_MICROS),
                     F.timestamp_micros(max_age_micros))
    default = F.timestamp_micros(base + F.lit(default_age * 1_000_000))
    expires = parse_http_date(header(get_headers, "expires"))
    return F.greatest(default, max_age, expires)


def next_crawl_time(captures: DataFrame, default_age: int = DEFAULT_AGE_SECONDS) -> DataFrame:
    """(response_id, next_scrape_after) of each capture whose GET returned 200."""
    return captures.where(F.col("get_status") == 200).select(
        "response_id",
        next_visit(F.col("fetched_at"), F.col("get_headers"), default_age).alias("next_scrape_after"))


# ------------------------------------------------------ the same results in plain SQL (DuckDB)
# Plain SQL statements of the same results over the raw tables, used to test the
# jobs above.

def _header_sql(m: str, name: str) -> str:
    return f"list_filter(map_entries({m}), lambda e: lower(e.key) = '{name}')[1].value"


def _etag_sql(v: str) -> str:
    return (f"CASE WHEN {v} IS NULL OR {v} = '' THEN NULL ELSE regexp_replace(CASE WHEN starts_with({v}, 'W/') "
            f"THEN substr({v}, 3) ELSE {v} END, '^\"|\"$', '', 'g') END")


def _date_sql(v: str) -> str:
    imf = r"'^\s*[A-Za-z]{3}, (\d{2}) ([A-Za-z]{3}) (\d{4}) (\d{2}):(\d{2}):(\d{2}) GMT\s*$'"
    iso = r"'^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|z|[+-]\d{2}(:?\d{2})?)$'"
    month = (f"list_position(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'], "
             f"regexp_extract({v}, {imf}, 2))")
    parts = ", ".join(f"CAST(regexp_extract({v}, {imf}, {i}) AS INTEGER)" for i in (3,)) + f", {month}, " + \
        ", ".join(f"CAST(regexp_extract({v}, {imf}, {i}) AS INTEGER)" for i in (1, 4, 5)) + \
        f", CAST(regexp_extract({v}, {imf}, 6) AS DOUBLE)"
    return (f"CASE WHEN regexp_matches({v}, {imf}) AND {month} > 0 THEN try(make_timestamptz({parts}, 'UTC')) "
            f"WHEN regexp_matches({v}, {iso}) THEN TRY_CAST({v} AS TIMESTAMPTZ) END")


EXTRACT_VALIDATORS_SQL = f"""
SELECT response_id,
  {_etag_sql(_header_sql('head_headers', 'etag'))} AS head_etag,
  {_date_sql(_header_sql('head_headers', 'last-modified'))} AS head_last_modified,
  {_etag_sql(_header_sql('get_headers', 'etag'))} AS get_etag,
  {_date_sql(_header_sql('get_headers', 'last-modified'))} AS get_last_modified
FROM (SELECT DISTINCT ON (response_id) * FROM http_responses)
"""

_ROBOTS_NOINDEX_SQL = ("coalesce(list_contains(list_transform(string_split(" + _header_sql("head_headers", "x-robots-tag")
                       + r", ','), lambda p: lower(regexp_replace(p, '^\s+|\s+$', '', 'g'))), 'noindex'), false)")

SCREEN_RESPONSES_SQL = f"""
WITH c AS (
  SELECT response_id, coalesce(head_status, 599) AS status, {_ROBOTS_NOINDEX_SQL} AS noindex,
    coalesce(starts_with({_header_sql('head_headers', 'content-type')}, 'text/html'), false) AS html
  FROM (SELECT DISTINCT ON (response_id) * FROM http_responses)
)
SELECT response_id,
  CASE WHEN status <> 200 THEN 'failed' WHEN noindex THEN 'no_index' WHEN NOT html THEN 'no_index'
       ELSE 'pass' END AS outcome,
  CASE WHEN status <> 200 THEN 'status' WHEN noindex THEN 'robots_header' WHEN NOT html THEN 'content_type'
       END AS reason,
  status
FROM c
"""

NEXT_CRAWL_TIME_SQL = f"""
WITH c AS (
  SELECT response_id, fetched_at,
    regexp_extract({_header_sql('get_headers', 'cache-control')}, 'max-age=(\\d+)', 1) AS digits,
    {_date_sql(_header_sql('get_headers', 'expires'))} AS expires
  FROM (SELECT DISTINCT ON (response_id) * FROM http_responses) WHERE get_status = 200
)
SELECT response_id, greatest(
  fetched_at + INTERVAL {DEFAULT_AGE_SECONDS} SECOND,
  CASE WHEN digits <> '' AND TRY_CAST(digits AS HUGEINT) IS NOT NULL
        AND epoch_us(fetched_at) + TRY_CAST(digits AS HUGEINT) * 1000000 <= {MAX_MICROS}
       THEN make_timestamptz(CAST(epoch_us(fetched_at) + TRY_CAST(digits AS HUGEINT) * 1000000 AS BIGINT)) END,
  expires) AS next_scrape_after
FROM c
"""
