"""Join helpers that broadcast only what is proven small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a side may have to be broadcast; beyond this the join shuffles both sides
# (with adaptive skew splitting) instead. Narrow rows (ids, short strings, numbers)
# may use the default; sides with long text or arrays pass a smaller bound so the
# broadcast stays in the tens of megabytes.
BROADCAST_MAX_ROWS = 2_000_000
WIDE_ROWS_MAX = 100_000


# Bytes a broadcast side may hold, for sides whose row width varies (text, arrays).
BROADCAST_MAX_BYTES = 64 * 1024 * 1024


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, row_bytes=None,
                      max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """`df` marked for broadcast when it holds at most `max_rows` rows (and, when
    `row_bytes` estimates each row's size, at most `max_bytes` in total), else unchanged.

    The check reads at most `max_rows + 1` rows, so it stays cheap when the side
    turns out to be large. Pass a persisted or checkpointed frame to avoid
    computing it twice."""
    head = df.limit(max_rows + 1)
    if row_bytes is None:
        small = head.count() <= max_rows
    else:
        r = head.agg(F.count(F.lit(1)).alias("n"), F.sum(row_bytes).alias("b")).first()
        small = r["n"] <= max_rows and (r["b"] or 0) <= max_bytes
    return F.broadcast(df) if small else df
