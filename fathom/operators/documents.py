"""The document collection: building, rejecting, upserting and alias deletion.

Document ids are name-based (version 5) UUIDs of the canonical URL, computed
with JVM expressions (SHA-1 over namespace bytes + UTF-8 URL), so equal
canonical URLs collapse to one document without any lookup.

Writes and deletes are resolved as events in one aggregate per doc_id: the
latest event wins (deletes after writes at equal times), and a delete stays as a
tombstone so that an older write arriving later can never revive a document.
Many pages may name one canonical URL; the per-id `max_by` aggregate is
partially computed before the shuffle, so a hot id costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fathom.functions.http import trim_ws
from fathom.operators.index import clean_content
from fathom.session import cut

# Namespace of document ids (a UUID): ids must equal those of existing collections.
DOC_NAMESPACE = "1f0365d8-2a44-6ef0-a5ff-7804559ef9c4"

# Columns of a rebuilt collection: the page's language and the version of the extraction.
REINDEX_COLUMNS = ["language", "index_version"]

DOC_COLUMNS = ["doc_id", "canonical_url", "title", "description", "etag", "last_scraped", "last_updated"]


def uuid5(name: Column, namespace: str = DOC_NAMESPACE) -> Column:
    """RFC 4122 version-5 UUID (lower-case hyphenated text) of the UTF-8 string `name`."""
    h = F.sha1(F.concat(F.unhex(F.lit(namespace.replace("-", ""))), F.encode(name, "UTF-8")))
    variant = F.lower(F.conv(
        ((F.conv(F.substring(h, 17, 1), 16, 10).cast("int").bitwiseAND(3)).bitwiseOR(8)).cast("string"),
        10, 16))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4),
                       F.concat(F.lit("5"), F.substring(h, 14, 3)),
                       F.concat(variant, F.substring(h, 18, 3)), F.substring(h, 21, 12))


def build_documents(scraped: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One document per 'scraped' outcome: id from the canonical URL, last_scraped the
    fetch time, last_updated the GET Last-Modified, source_url the page's own URL.
    Columns named in `extra` are kept."""
    return scraped.where(F.col("outcome") == "scraped").select(
        "response_id", "url_id", uuid5(F.col("canonical_url")).alias("doc_id"), "canonical_url",
        "title", "description", "etag", F.col("fetched_at").alias("last_scraped"),
        F.col("last_modified").alias("last_updated"), F.col("norm_url").alias("source_url"),
        "content", *extra)


def split_rejects(docs: DataFrame) -> DataFrame:
    """Add `reason` ('null_content', 'blank_canonical' or null) and `accepted`."""
    reason = (F.when(F.col("content").isNull(), "null_content")
              .when(F.coalesce(trim_ws(F.col("canonical_url")), F.lit("")) == "", "blank_canonical"))
    return docs.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())


def _events(existing: DataFrame, incoming: DataFrame, deletes: DataFrame | None) -> DataFrame:
    payload = ["canonical_url", "title", "description", "etag", "last_scraped", "last_updated", "content",
               "content_cleaned"]
    for c in REINDEX_COLUMNS:
        if c in incoming.columns:
            payload.append(c)
            if c not in existing.columns:
                existing = existing.withColumn(c, F.lit(None).cast(incoming.schema[c].dataType))
    if "content_cleaned" not in existing.columns:
        existing = existing.withColumn("content_cleaned", F.lit(None).cast("string"))
    if "content_cleaned" not in incoming.columns:
        incoming = incoming.withColumn("content_cleaned", F.lit(None).cast("string"))
    types = {c: existing.schema[c].dataType for c in payload}

    def key(t, kind, incoming_flag, source_url, response_id):
        return F.struct(t.alias("t"), F.lit(kind).alias("kind"), F.lit(incoming_flag).alias("incoming"),
                        source_url.cast("string").alias("source_url"),
                        response_id.cast("bigint").alias("response_id")).alias("k")

    def write(df, incoming_flag, source_url, response_id):
        return df.select("doc_id", key(F.col("last_scraped"), 0, incoming_flag, source_url, response_id),
                         F.struct(*[F.col(c).cast(types[c]).alias(c) for c in payload],
                                  F.lit(False).alias("deleted")).alias("v"))

    def delete(df, at, response_id):
        values = [at.alias(c) if c == "last_scraped" else F.lit(None).cast(types[c]).alias(c)
                  for c in payload]
        return df.select("doc_id", key(at, 1, 1, F.lit(None), response_id),
                         F.struct(*values, F.lit(True).alias("deleted")).alias("v"))

    null = F.lit(None)
    if "deleted" in existing.columns:
        events = write(existing.where(~F.col("deleted")), 0, null, null).unionByName(
            delete(existing.where(F.col("deleted")), F.col("last_scraped"), null))
    else:
        events = write(existing, 0, null, null)
    events = events.unionByName(write(incoming, 1, F.col("source_url"), F.col("response_id")))
    if deletes is not None:
        events = events.unionByName(delete(deletes, F.col("deleted_at"), F.col("response_id")))
    return events


def resolve_events(existing: DataFrame, incoming: DataFrame, deletes: DataFrame | None = None) -> DataFrame:
    """(doc_id, <payload>, deleted): per doc_id the latest event. Writes order by
    (last_scraped, incoming over existing, source_url, response_id); a delete at the
    same time as a write comes after it. Deleted rows are tombstones whose
    last_scraped is the deletion time; `existing` may itself carry tombstones."""
    ev = _events(existing, incoming, deletes)
    g = ev.groupBy("doc_id").agg(F.max_by("v", "k").alias("v"))
    return g.select("doc_id", "v.*")


def upsert_documents(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Whole-document replacement per doc_id; the latest write wins."""
    return live(resolve_events(existing, incoming)).select(*DOC_COLUMNS, "content")


def clean_where_missing(resolved: DataFrame) -> DataFrame:
    """Fill `content_cleaned` only where it is missing (new or replaced documents);
    documents carried over keep the text cleaned when they were first stored, so a
    round never re-cleans the whole collection."""
    resolved = cut(resolved)
    missing = F.col("content_cleaned").isNull() & F.col("content").isNotNull()
    fresh = clean_content(resolved.where(missing).drop("content_cleaned"))
    return resolved.where(~missing).unionByName(fresh.select(*resolved.columns))


def alias_deletes(scraped: DataFrame) -> DataFrame:
    """(doc_id, deleted_at, response_id): a scraped page whose own URL differs from its
    canonical URL deletes the document keyed by its own URL."""
    s = scraped.where((F.col("outcome") == "scraped") & (F.col("norm_url") != F.col("canonical_url")))
    return s.select(uuid5(F.col("norm_url")).alias("doc_id"), F.col("fetched_at").alias("deleted_at"),
                    "response_id")


def drop_aliases(existing: DataFrame, incoming: DataFrame, scraped: DataFrame) -> DataFrame:
    """Live documents and tombstones after upserting `incoming` and applying alias deletes."""
    return resolve_events(existing, incoming, alias_deletes(scraped))


def live(resolved: DataFrame) -> DataFrame:
    return resolved.where(~F.col("deleted"))


def update_documents(existing: DataFrame, outcomes: DataFrame,
                     version: int | None = None) -> tuple[DataFrame, DataFrame]:
    """(collection with tombstones, rejected documents) after applying every scraped
    outcome: build, reject, upsert, delete aliases; content_cleaned of the winners.

    With `version`, documents built from outcomes also record it as `index_version`, and
    their page's `language`; both are null for documents kept as they were."""
    docs = build_documents(outcomes, () if version is None else ("language",))
    if version is not None:
        docs = docs.withColumn("index_version", F.lit(version))
    docs = split_rejects(docs)
    accepted = docs.where("accepted")
    rejected = docs.where(~F.col("accepted")).select("response_id", "url_id", "doc_id", "reason",
                                                     "source_url")
    resolved = drop_aliases(existing, accepted, outcomes)
    return clean_where_missing(resolved), rejected


def stale_documents(docs: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Documents still searchable although the latest visit of their URL, after they were
    indexed, failed or found the page not indexable: (doc_id, canonical_url, last_scraped,
    outcome, status, checked_at). Documents are only replaced or alias-deleted, so such
    pages stay in the index until a later successful visit; this lists them.

    The latest outcome per URL is reduced with a partial aggregate before the join,
    so a URL visited many times adds one row per task to the shuffle."""
    latest = (outcomes.where(F.col("outcome").isin("scraped", "unchanged", "no_index", "failed", "error"))
              .groupBy("norm_url").agg(F.max_by(F.struct("outcome", "status", "fetched_at"),
                                                F.struct("fetched_at", "response_id")).alias("o")))
    d = docs.select("doc_id", "canonical_url", "last_scraped",
                    trim_ws(F.col("canonical_url")).alias("_url"))
    j = d.join(latest, d["_url"] == latest["norm_url"])
    return j.where(F.col("o.outcome").isin("failed", "no_index") & (F.col("o.fetched_at") > F.col("last_scraped"))) \
        .select("doc_id", "canonical_url", "last_scraped", F.col("o.outcome").alias("outcome"),
                F.col("o.status").alias("status"), F.col("o.fetched_at").alias("checked_at"))
