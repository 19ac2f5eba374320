"""Captured HTTP exchanges: validation, de-duplication, URL normalisation, pairing.

Captures are the crawler's input: one row per HEAD + GET exchange. Redelivered
captures repeat a whole row under the same response_id; de-duplication keeps
one per id with an aggregate whose map-side partial step collapses copies
before the shuffle, so even an id repeated across a third of the input moves
one row per partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fathom.functions.joins import bounded_broadcast
from fathom.functions.urls import normalize_url_columns

DEFAULT_NOW = dt.datetime(2026, 5, 15, tzinfo=dt.timezone.utc)

CAPTURE_COLUMNS = ["response_id", "url", "fetched_at", "head_status", "head_headers", "get_status",
                   "get_headers", "body"]

_GOOD_URL = r"(?s)^[Hh][Tt][Tt][Pp][Ss]?://(?:[^/?#\s@]*@)?[^/?#\s@:][^/?#\s]*([/?#].*)?$"


def _status_ok(c):
    return c.isNull() | c.between(100, 599)


def validation_reason(c: DataFrame) -> DataFrame:
    """Add `reason` (null when valid) and `valid`: the first rule a capture breaks."""
    url_blank = F.col("url").isNull() | (F.regexp_replace("url", r"^\s+|\s+$", "") == "")
    reason = (F.when(url_blank, "missing_url")
              .when(~F.col("url").rlike(_GOOD_URL), "bad_url")
              .when(F.col("fetched_at").isNull(), "missing_time")
              .when(~(_status_ok(F.col("head_status")) & _status_ok(F.col("get_status"))), "bad_status")
              .when(F.col("get_status").isNotNull() & F.col("head_status").isNull(), "get_without_head")
              .when(F.col("body").isNotNull() & F.col("get_status").isNull(), "body_without_get"))
    return c.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


def validate_captures(captures: DataFrame) -> DataFrame:
    """(response_id, valid, reason) for every input row, redeliveries included."""
    return validation_reason(captures).select("response_id", "valid", "reason")


def split_valid(captures: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid captures, quarantined captures with their reason)."""
    r = validation_reason(captures)
    return (r.where("valid").select(*CAPTURE_COLUMNS),
            r.where(~F.col("valid")).select(*CAPTURE_COLUMNS, "reason"))


def dedupe_captures(captures: DataFrame) -> DataFrame:
    """One row per distinct response_id; rows sharing an id are exact copies."""
    return captures.dropDuplicates(["response_id"]).select(*CAPTURE_COLUMNS)


def clean_captures(captures: DataFrame) -> DataFrame:
    """Valid captures, once each."""
    valid, _ = split_valid(captures)
    return dedupe_captures(valid)


def with_norm_url(captures: DataFrame) -> DataFrame:
    """Add norm_url, the capture URL in the form frontier URLs are built in."""
    return captures.withColumn("norm_url", normalize_url_columns(F.col("url"))["norm_url"])


def normalize_capture_urls(captures: DataFrame) -> DataFrame:
    """(response_id, norm_url, host, path, query) per distinct capture."""
    cols = normalize_url_columns(F.col("url"))
    return dedupe_captures(captures).select(
        "response_id", cols["norm_url"].alias("norm_url"), cols["host"].alias("host"),
        cols["path"].alias("path"), cols["query"].alias("query"))


def late_captures(captures: DataFrame, urls: DataFrame) -> DataFrame:
    """Captures taken before the last check of their URL, which updates must ignore.

    `urls` holds every tracked URL (url_id, url, last_check_time)."""
    c = with_norm_url(dedupe_captures(captures)).select("response_id", "norm_url", "fetched_at")
    u = urls.where(F.col("last_check_time").isNotNull()).select("url_id", "url", "last_check_time")
    j = c.join(u, c.norm_url == u.url).where(F.col("fetched_at") < F.col("last_check_time"))
    lag = F.floor((F.unix_micros("last_check_time") - F.unix_micros("fetched_at")) / F.lit(1_000_000))
    return j.select("response_id", "url_id", "fetched_at", "last_check_time",
                    lag.cast("bigint").alias("lag_seconds"))


def latest_capture_per_url(captures: DataFrame, urls: DataFrame) -> DataFrame:
    """Per tracked URL the newest valid capture taken after its last check, with the
    number of such captures. `urls` holds (url_id, url, last_check_time)."""
    c = with_norm_url(clean_captures(captures)).select("response_id", "norm_url", "fetched_at",
                                                       "head_status")
    u = urls.select("url_id", "url", "last_check_time")
    j = c.join(u, c.norm_url == u.url).where(
        F.col("last_check_time").isNull() | (F.col("fetched_at") > F.col("last_check_time")))
    g = j.groupBy("url_id").agg(
        F.max(F.struct("fetched_at", "response_id", "head_status")).alias("m"),
        F.count(F.lit(1)).alias("n_captures"))
    return g.select("url_id", "m.response_id", "m.fetched_at", "m.head_status", "n_captures")


def first_capture_after(captures: DataFrame, targets: DataFrame, now=DEFAULT_NOW) -> DataFrame:
    """Each target (url_id, url, ...) with its first capture at or after `now`.

    Captures of other URLs are dropped where they are read, so only bodies of targets
    are shuffled. The others are reduced to one per URL by a partial-then-final aggregate,
    so a URL fetched many times adds one row per task to the shuffle, not many. Redelivered
    copies share (fetched_at, response_id) and collapse in the same aggregate, so no
    separate de-duplication (another shuffle of bodies) is needed. A target without
    a capture keeps a null `capture` struct."""
    wanted = bounded_broadcast(targets.select(F.col("url").alias("norm_url")), row_bytes=F.length("norm_url") + 32)
    c = (with_norm_url(captures).where(F.col("fetched_at") >= F.lit(now))
         .join(wanted, "norm_url", "left_semi"))
    first = c.groupBy("norm_url").agg(F.min_by(F.struct(
        "fetched_at", "response_id", "head_status", "head_headers", "get_status", "get_headers",
        "body"), F.struct("fetched_at", "response_id")).alias("capture"))
    return targets.join(first, targets.url == first.norm_url, "left").drop("norm_url")


def attach_responses(captures: DataFrame, targets: DataFrame, now=DEFAULT_NOW) -> DataFrame:
    """(url_id, url, response_id, fetched_at, head_status, get_status) per target: its first
    capture at or after `now`; without one, fetched_at = now and head_status 599."""
    j = first_capture_after(captures, targets, now)
    return j.select("url_id", "url", F.col("capture.response_id").alias("response_id"),
                    F.coalesce(F.col("capture.fetched_at"), F.lit(now)).alias("fetched_at"),
                    F.coalesce(F.col("capture.head_status"), F.lit(599)).alias("head_status"),
                    F.col("capture.get_status").alias("get_status"))


# ------------------------------------------------------ the same results in plain SQL (DuckDB)
# Plain SQL statements of the same results over the raw tables, used to test the
# jobs above. `now` is the default 2026-05-15T00:00:00Z.

VALIDATE_CAPTURES_SQL = r"""
SELECT response_id, reason IS NULL AS valid, reason FROM (
  SELECT response_id, CASE
    WHEN url IS NULL OR regexp_replace(url, '^\s+|\s+$', '', 'g') = '' THEN 'missing_url'
    WHEN NOT regexp_full_match(url, '(?s)[Hh][Tt][Tt][Pp][Ss]?://([^/?#\s@]*@)?[^/?#\s@:][^/?#\s]*([/?#].*)?') THEN 'bad_url'
    WHEN fetched_at IS NULL THEN 'missing_time'
    WHEN (head_status IS NOT NULL AND (head_status < 100 OR head_status > 599))
      OR (get_status IS NOT NULL AND (get_status < 100 OR get_status > 599)) THEN 'bad_status'
    WHEN get_status IS NOT NULL AND head_status IS NULL THEN 'get_without_head'
    WHEN body IS NOT NULL AND get_status IS NULL THEN 'body_without_get'
  END AS reason
  FROM http_responses
)
"""

DEDUPE_CAPTURES_SQL = """
SELECT DISTINCT ON (response_id) response_id, url, fetched_at, head_status, head_headers, get_status,
  get_headers, body
FROM http_responses
"""

NORM_URL_PARTS_SQL = r"""
SELECT response_id, url, fetched_at, head_status, head_headers, get_status, get_headers, body,
  regexp_full_match(url, '(?s)([A-Za-z][A-Za-z0-9+.\-]*)://([^/?#]*)([^?#]*)(\?[^#]*)?(#.*)?') AS ok,
  lower(regexp_extract(url, '(?s)^([A-Za-z][A-Za-z0-9+.\-]*)://', 1)) AS scheme,
  regexp_extract(url, '(?s)^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)', 1) AS authority,
  regexp_extract(url, '(?s)^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*([^?#]*)', 1) AS raw_path,
  regexp_extract(url, '(?s)^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*[^?#]*(\?[^#]*)?', 1) AS raw_query
FROM (""" + DEDUPE_CAPTURES_SQL + """)
"""

NORMALIZED_CAPTURES_SQL = r"""
WITH p AS (""" + NORM_URL_PARTS_SQL + r"""),
h AS (
  SELECT *,
    regexp_matches(authority, ':[0-9]*$') AS has_port,
    regexp_extract(authority, ':([0-9]*)$', 1) AS port,
    lower(regexp_replace(authority, ':[0-9]*$', '')) AS hostname,
    CASE scheme WHEN 'http' THEN '80' WHEN 'https' THEN '443' WHEN 'ws' THEN '80' WHEN 'wss' THEN '443'
                WHEN 'ftp' THEN '21' ELSE '' END AS default_port
  FROM p
), n AS (
  SELECT *,
    CASE WHEN has_port AND port <> '' AND port <> default_port THEN hostname || ':' || port ELSE hostname END AS host,
    CASE WHEN raw_path = '' THEN '/' ELSE raw_path END AS path,
    CASE WHEN raw_query <> '' THEN substr(raw_query, 2) END AS query
  FROM h
)
SELECT response_id, url, fetched_at, head_status, head_headers, get_status, get_headers, body,
  CASE WHEN ok THEN scheme || '://' || host || path || coalesce('?' || query, '') END AS norm_url,
  CASE WHEN ok THEN host END AS host, CASE WHEN ok THEN path END AS path,
  CASE WHEN ok THEN query END AS query
FROM n
"""

NORMALIZE_CAPTURE_URLS_SQL = f"""
SELECT response_id, norm_url, host, path, query FROM ({NORMALIZED_CAPTURES_SQL})
"""

_URLS_SQL = """
SELECT f.url_id, 'https://' || s.host || f.path AS url, f.etag, f.last_modified, f.last_check_time
FROM scraped_urls f JOIN ({sites}) s ON f.site_id = s.site_id
"""

LATE_CAPTURES_SQL = """
SELECT c.response_id, u.url_id, c.fetched_at, u.last_check_time,
  CAST(floor((epoch_us(u.last_check_time) - epoch_us(c.fetched_at)) / 1000000) AS BIGINT) AS lag_seconds
FROM ({captures}) c JOIN ({urls}) u ON c.norm_url = u.url
WHERE u.last_check_time IS NOT NULL AND c.fetched_at < u.last_check_time
"""

LATEST_CAPTURE_PER_URL_SQL = """
WITH valid AS (
  SELECT response_id FROM ({validate}) WHERE valid
), pairs AS (
  SELECT u.url_id, c.response_id, c.fetched_at, c.head_status
  FROM ({captures}) c JOIN ({urls}) u ON c.norm_url = u.url
  WHERE c.response_id IN (SELECT response_id FROM valid)
    AND (u.last_check_time IS NULL OR c.fetched_at > u.last_check_time)
)
SELECT url_id, m.response_id, m.fetched_at, m.head_status, n_captures FROM (
  SELECT url_id, arg_max(struct_pack(response_id, fetched_at, head_status), (fetched_at, response_id)) AS m,
    count(*) AS n_captures
  FROM pairs GROUP BY url_id
)
"""

ATTACH_RESPONSES_SQL = """
WITH c AS (
  SELECT norm_url, m.response_id, m.fetched_at, m.head_status, m.get_status FROM (
    SELECT norm_url, arg_min(struct_pack(response_id, fetched_at, head_status, get_status),
                             (fetched_at, response_id)) AS m
    FROM ({captures}) WHERE fetched_at >= TIMESTAMPTZ '2026-05-15 00:00:00+00'
    GROUP BY norm_url
  )
)
SELECT t.url_id, t.url, c.response_id, coalesce(c.fetched_at, TIMESTAMPTZ '2026-05-15 00:00:00+00') AS fetched_at,
  coalesce(c.head_status, 599) AS head_status, c.get_status
FROM ({targets}) t LEFT JOIN c ON c.norm_url = t.url
"""


def _pairing_sql():
    from fathom.operators.frontier import LOADED_SITES_SQL, RESOLVE_TARGETS_SQL
    urls = _URLS_SQL.format(sites=LOADED_SITES_SQL)
    late = LATE_CAPTURES_SQL.format(captures=NORMALIZED_CAPTURES_SQL, urls=urls)
    latest = LATEST_CAPTURE_PER_URL_SQL.format(validate=VALIDATE_CAPTURES_SQL, captures=NORMALIZED_CAPTURES_SQL,
                                               urls=urls)
    attach = ATTACH_RESPONSES_SQL.format(captures=NORMALIZED_CAPTURES_SQL, targets=RESOLVE_TARGETS_SQL)
    return late, latest, attach


LATE_CAPTURES_SQL, LATEST_CAPTURE_PER_URL_SQL, ATTACH_RESPONSES_SQL = _pairing_sql()
