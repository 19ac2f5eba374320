"""Page extraction: one parse of each page on the executors, then projections.

`page_facts` runs the tolerant HTML reader over Arrow batches with
`mapInArrow`; it is the only Python stage of the crawl. Every page is parsed
exactly once and all extracted fields come out together, so titles,
descriptions, content, canonicals and links are cheap projections of one
table. Only the columns the reader needs cross into Python, and screening
happens before this stage, so bodies that will not be indexed are never parsed.
"""

from __future__ import annotations

from typing import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from fathom.functions import html as H
from fathom.functions.urls import other_scheme_url, parse_absolute, resolve

LINK = T.StructType([
    T.StructField("pos", T.IntegerType()),
    T.StructField("url", T.StringType()),
    T.StructField("host", T.StringType()),
    T.StructField("path", T.StringType()),
])

FACTS = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("parsed", T.BooleanType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("meta_noindex", T.BooleanType()),
    T.StructField("meta_nofollow", T.BooleanType()),
    T.StructField("region", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("content_text", T.StringType()),
    T.StructField("canonical_url", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("hrefs", T.ArrayType(T.StringType())),
    T.StructField("links", T.ArrayType(LINK)),
])


def _resolve_links(hrefs, base_url: str):
    base = parse_absolute(base_url) if base_url else None
    out = []
    if base is None:
        return out
    for pos, href in enumerate(hrefs):
        u = resolve(href, base)
        if u is None or u.scheme != "https" or u.path == "/":
            continue
        url = u.href()
        if url == base_url:
            continue
        out.append({"pos": pos, "url": url, "host": u.netloc, "path": u.path})
    return out


def _facts_row(response_id, base_url, body, header_nofollow) -> dict:
    try:
        f = H.read_page(body)
    except Exception:
        return {"response_id": response_id, "parsed": False}
    meta_noindex, meta_nofollow = H.robots_flags(f.robots)
    canonical = base_url
    if f.canonical_href is not None and base_url:
        base = parse_absolute(base_url)
        u = resolve(f.canonical_href, base) if base is not None else None
        canonical = (u.href() if u is not None else other_scheme_url(f.canonical_href)) or base_url
    follow = not (bool(header_nofollow) or meta_nofollow)
    hrefs = list(f.hrefs) if follow else []
    return {
        "response_id": response_id,
        "parsed": True,
        "title": H.page_title(f),
        "description": H.clean(f.description),
        "meta_noindex": meta_noindex,
        "meta_nofollow": meta_nofollow,
        "region": f.region,
        "content": f.region_html(body),
        "content_text": f.region_text(),
        "canonical_url": canonical,
        "language": H.primary_language(f.lang),
        "hrefs": hrefs,
        "links": _resolve_links(hrefs, base_url),
    }


# Pages whose facts and links are held at once; a batch of rows may have far more.
PAGES_AT_ONCE = 256


def _few_at_once(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for start in range(0, len(pdf), PAGES_AT_ONCE):
            yield pdf.iloc[start:start + PAGES_AT_ONCE]


def _read_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cols = [f.name for f in FACTS.fields]
    for pdf in _few_at_once(batches):
        rows = [_facts_row(r, u, b, nf) for r, u, b, nf in
                zip(pdf["response_id"], pdf["norm_url"], pdf["body"], pdf["header_nofollow"])]
        yield pd.DataFrame(rows, columns=cols)


def _arrow_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in parts of so few pages that these can be held as Python strings."""
    for batch in batches:
        for start in range(0, batch.num_rows, PAGES_AT_ONCE):
            yield batch.slice(start, PAGES_AT_ONCE)


def _read_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    frames = (pd.DataFrame(part.to_pydict(), dtype=object) for part in _arrow_parts(batches))
    for facts in _read_batches(frames):
        yield pa.RecordBatch.from_pylist(facts.astype(object).where(facts.notna(), None).to_dict("records"),
                                         schema=to_arrow_schema(FACTS))


def _with_facts(out: T.StructType):
    """Adds the facts of pages to their rows; `out` has the columns kept, then those of the facts."""
    arrow = to_arrow_schema(out)
    used = ["_parse", "response_id", "norm_url", "body", "header_nofollow"]
    kept = arrow.names[:1 - len(FACTS)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _arrow_parts(batches):
            facts = [_facts_row(rid, url, body, nofollow) if parse and body is not None else {}
                     for parse, rid, url, body, nofollow in zip(*(part.column(c).to_pylist() for c in used))]
            yield pa.RecordBatch.from_arrays(
                [part.column(f.name).cast(f.type) if i < len(kept) else pa.array([x.get(f.name) for x in facts], f.type)
                 for i, f in enumerate(arrow)], schema=arrow)
    return run


def add_page_facts(rows: DataFrame, parse: str = "_parse") -> DataFrame:
    """Parse, in the same pass and without any shuffle, the bodies of rows whose boolean
    column `parse` is true, and add the FACTS columns to every row (null when not parsed).

    `rows` needs response_id, norm_url, body and header_nofollow; the body is dropped
    from the output."""
    keep = [c for c in rows.columns if c != "body"]
    # Timestamps cross into Python as UTC microseconds, so the pass never depends on
    # the session time zone.
    stamps = [c for c in keep if isinstance(rows.schema[c].dataType, T.TimestampType)]
    prepared = rows.select(*[F.unix_micros(c).alias(c) if c in stamps else F.col(c) for c in keep],
                           F.when(F.col(parse), F.col("body")).alias("body")) \
        .withColumnRenamed(parse, "_parse")
    keep = ["_parse" if c == parse else c for c in keep]
    passthrough = T.StructType([prepared.schema[c] for c in keep])
    out = T.StructType(list(passthrough.fields) + [f for f in FACTS.fields if f.name != "response_id"])
    parsed = prepared.select(*keep, "body").mapInArrow(_with_facts(out), out) \
        .withColumnRenamed("_parse", parse)
    return parsed.select(*[F.timestamp_micros(c).alias(c) if c in stamps else F.col(c)
                           for c in parsed.columns])


def page_facts(pages: DataFrame) -> DataFrame:
    """Parse every page once. Input columns: response_id, norm_url, body (non-null),
    header_nofollow. Output: the FACTS columns, one row per input row."""
    return (pages.where(F.col("body").isNotNull())
            .select("response_id", "norm_url", "body",
                    F.coalesce(F.col("header_nofollow"), F.lit(False)).alias("header_nofollow"))
            .mapInPandas(_read_batches, FACTS))


def raw_links(facts: DataFrame) -> DataFrame:
    """(response_id, pos, href): the kept raw link targets, in first-occurrence order."""
    return facts.select("response_id", F.posexplode("hrefs").alias("pos", "href")) \
        .select("response_id", F.col("pos").cast("int"), "href")


def resolved_links(facts: DataFrame) -> DataFrame:
    """(response_id, pos, url, host, path): links resolved to absolute https URLs worth
    enqueuing (no root paths, no links back to the page itself)."""
    return facts.select("response_id", F.explode("links").alias("l")) \
        .select("response_id", "l.pos", "l.url", "l.host", "l.path")
