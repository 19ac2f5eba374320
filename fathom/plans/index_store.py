"""The stored search index: postings, term and corpus statistics, result fields.

Layout of an index folder:

    docs/      doc_id, canonical_url, title, description, last_scraped, content_cleaned
               (each file sorted by doc_id, so hit lookups can skip row groups)
    postings/  term, doc_id, tf, doc_len (the terms of a document follow each other, so
               its id and length take next to no room and searches pass them on as one
               row; files hold different documents, so a very frequent term is spread
               over all files instead of filling one)
    terms/     term, df
    corpus/    n_docs, avg_len (one row)
    positions/ term, doc_id, positions; only in an index built for phrase search
    _published written last; readers ignore a folder without it

Searches read only these stores. Documents are cleaned once, when the docs
store is written; postings and statistics are derived from that stored text.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.operators import index as ix
from fathom.operators import search as srch
from fathom.operators.advanced import positional_postings
from fathom.plans.store import is_published, mark_published

DOC_FIELDS = ["doc_id", "canonical_url", "title", "description", "last_scraped", "content_cleaned"]
POSTING_FIELDS = ["term", "doc_id", "tf", "doc_len"]


@dataclass
class SearchIndex:
    path: str
    docs: DataFrame
    postings: DataFrame
    terms: DataFrame
    n_docs: int
    avg_len: float
    positions: DataFrame | None = None


def write_index_tables(spark: SparkSession, docs_cleaned: DataFrame, path: str, fields=tuple(DOC_FIELDS)) -> None:
    """Write docs, postings, terms and corpus of the cleaned documents, then the marker."""
    (docs_cleaned.select(*fields).sortWithinPartitions("doc_id")
     .write.mode("overwrite").parquet(os.path.join(path, "docs")))
    stored = spark.read.parquet(os.path.join(path, "docs"))
    ix.build_postings(stored).write.mode("overwrite").parquet(os.path.join(path, "postings"))
    p = spark.read.parquet(os.path.join(path, "postings"))
    ix.term_stats(p).write.mode("overwrite").parquet(os.path.join(path, "terms"))
    ix.corpus_stats(p).coalesce(1).write.mode("overwrite").parquet(os.path.join(path, "corpus"))
    mark_published(spark, path)


def build_search_index(spark: SparkSession, documents: DataFrame, path: str) -> SearchIndex:
    """Clean the documents' content and build the full index under `path`."""
    write_index_tables(spark, ix.clean_content(documents), path)
    return open_index(spark, path)


def build_positional_index(spark: SparkSession, docs_cleaned: DataFrame, path: str) -> SearchIndex:
    """Build an index of cleaned documents that also finds phrases and knows languages."""
    write_index_tables(spark, docs_cleaned, path, fields=[*DOC_FIELDS, "language"])
    index = open_index(spark, path)
    (positional_postings(index.docs).sortWithinPartitions("term")
     .write.mode("overwrite").parquet(os.path.join(path, "positions")))
    return replace(index, positions=spark.read.parquet(os.path.join(path, "positions")))


def open_index(spark: SparkSession, path: str) -> SearchIndex:
    """Open a published index folder."""
    if not is_published(spark, path):
        raise FileNotFoundError(f"no published search index at {path}")
    corpus = spark.read.parquet(os.path.join(path, "corpus")).first()
    return SearchIndex(
        path=path,
        docs=spark.read.parquet(os.path.join(path, "docs")),
        postings=spark.read.parquet(os.path.join(path, "postings")),
        terms=spark.read.parquet(os.path.join(path, "terms")),
        n_docs=int(corpus["n_docs"]) if corpus and corpus["n_docs"] else 0,
        avg_len=float(corpus["avg_len"]) if corpus and corpus["avg_len"] is not None else 0.0,
    )


def search_index(queries: DataFrame, index: SearchIndex, fuzzy: bool = True, size: int = 10,
                 offset: int = 0) -> DataFrame:
    """Answer a table of queries against a stored index."""
    return srch.search(queries, index.postings, index.terms, index.docs, index.n_docs,
                       index.avg_len, fuzzy=fuzzy, size=size, offset=offset)


def refresh_index(spark: SparkSession, old: SearchIndex, changed_docs: DataFrame,
                  deleted_ids: DataFrame, path: str) -> SearchIndex:
    """Write a new index at `path` equal to a rebuild, re-tokenising only changed documents.

    `changed_docs` are replaced or added documents (with content); `deleted_ids`
    (doc_id) are removed. Untouched documents keep their stored postings; the
    postings of changed and deleted ones are dropped with an anti-join on doc_id,
    and term and corpus statistics are recomputed from the merged postings."""
    gone = changed_docs.select("doc_id").unionByName(deleted_ids.select("doc_id")).distinct()
    fresh = ix.clean_content(changed_docs).select(*DOC_FIELDS)
    kept_docs = old.docs.join(gone, "doc_id", "left_anti").select(*DOC_FIELDS)
    (kept_docs.unionByName(fresh).sortWithinPartitions("doc_id")
     .write.mode("overwrite").parquet(os.path.join(path, "docs")))
    fresh_stored = (spark.read.parquet(os.path.join(path, "docs"))
                    .join(changed_docs.select("doc_id").distinct(), "doc_id", "left_semi"))
    kept_postings = old.postings.join(gone, "doc_id", "left_anti").select(*POSTING_FIELDS)
    merged = kept_postings.unionByName(ix.build_postings(fresh_stored).select(*POSTING_FIELDS))
    merged.write.mode("overwrite").parquet(os.path.join(path, "postings"))
    p = spark.read.parquet(os.path.join(path, "postings"))
    ix.term_stats(p).write.mode("overwrite").parquet(os.path.join(path, "terms"))
    ix.corpus_stats(p).coalesce(1).write.mode("overwrite").parquet(os.path.join(path, "corpus"))
    mark_published(spark, path)
    return open_index(spark, path)


def changes_between(before: DataFrame, after: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(changed, deleted) documents from a collection `before` (live documents) to a
    snapshot `after` (with tombstones): changed are live documents that are new or whose
    scrape time, URL or content differ; deleted are tombstoned ids."""
    def fingerprint(df):
        return F.xxhash64(F.col("last_scraped"), F.col("canonical_url"), F.col("content"))

    changed = (after.where(~F.col("deleted")).drop("deleted", "content_cleaned")
               .join(before.select("doc_id", fingerprint(before).alias("_before")), "doc_id", "left")
               .where(F.col("_before").isNull() | (F.col("_before") != fingerprint(after)))
               .drop("_before"))
    deleted = after.where(F.col("deleted")).select("doc_id")
    return changed, deleted


def postings_sorted(p: DataFrame) -> DataFrame:
    return p.select("term", "doc_id", F.col("tf").cast("int"), F.col("doc_len").cast("int"))
