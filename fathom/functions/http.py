"""HTTP header expressions, all evaluated in the JVM.

Header maps keep the server's spelling of names, so lookups match names in any
case. Values are raw: quoted and weak ETags, HTTP dates in IMF-fixdate form,
ISO instants, and junk that must parse to null rather than fail the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month abbreviations of IMF-fixdate (RFC 9110), in calendar order.
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

_IMF = r"^\s*[A-Za-z]{3}, (\d{2}) ([A-Za-z]{3}) (\d{4}) (\d{2}):(\d{2}):(\d{2}) GMT\s*$"
_ISO = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|z|[+-]\d{2}(:?\d{2})?)$"
# Trim of white space at both ends, including tabs and newlines (Spark's trim keeps them).
_EDGE_WS = r"^[\s\x{00A0}\x{FEFF}]+|[\s\x{00A0}\x{FEFF}]+$"


def trim_ws(c: Column) -> Column:
    return F.regexp_replace(c, _EDGE_WS, "")


def header(headers: Column, name: str) -> Column:
    """Value of header `name` (matched in any case) in a header map; null when absent."""
    return F.get(F.map_values(F.map_filter(headers, lambda k, v: F.lower(k) == name.lower())), 0)


def parse_etag(value: Column) -> Column:
    """Normalised ETag: null when absent or empty; a leading 'W/' dropped, then one
    double quote at each end."""
    v = F.when(value.isNotNull() & (value != ""), value)
    v = F.when(v.startswith("W/"), F.substring(v, 3, 1 << 30)).otherwise(v)
    return F.regexp_replace(v, r'^"|"$', "")


def parse_http_date(value: Column) -> Column:
    """UTC timestamp of an IMF-fixdate ('Fri, 01 Dec 2023 12:00:00 GMT') or of an ISO-8601
    instant with 'Z' or an offset; anything else gives null."""
    months = F.create_map(*[x for i, m in enumerate(MONTHS) for x in (F.lit(m), F.lit(f"{i + 1:02d}"))])

    def g(i: int) -> Column:
        return F.regexp_extract(value, _IMF, i)

    mon = months[g(2)]
    iso_from_imf = F.concat(g(3), F.lit("-"), mon, F.lit("-"), g(1), F.lit("T"), g(4), F.lit(":"), g(5),
                            F.lit(":"), g(6), F.lit("Z"))
    imf = F.when(value.rlike(_IMF) & mon.isNotNull(),
                 F.try_to_timestamp(iso_from_imf, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")))
    iso = F.when(value.rlike(_ISO), value.try_cast("timestamp"))
    return F.coalesce(imf, iso)


def robots_noindex(value: Column) -> Column:
    return _robots_has(value, "noindex")


def robots_nofollow(value: Column) -> Column:
    return _robots_has(value, "nofollow")


def _robots_has(value: Column, token: str) -> Column:
    """True when some comma-separated piece of `value`, trimmed and lower-cased, equals
    `token` exactly; false for a null value."""
    pieces = F.transform(F.split(value, ","), lambda p: F.lower(trim_ws(p)))
    return F.coalesce(F.array_contains(pieces, token), F.lit(False))
