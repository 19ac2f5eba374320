"""Inverted-index construction: cleaned text, postings and corpus statistics.

A document's postings are counted within its own row, from its sorted tokens, so
a task holds one document at a time and nothing is shuffled. Only documents whose
id occurs in several rows are aggregated, by (term, doc_id), to merge their counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fathom.functions.joins import bounded_broadcast
from fathom.functions.text import clean_html, tokens
from fathom.session import cut

INDEXED_FIELDS = ("content_cleaned", "content", "title", "description")


def clean_content(docs: DataFrame) -> DataFrame:
    """Add `content_cleaned`: the document's HTML content with markup removed, entities
    decoded, trimmed and lower-cased. Null content gives null; empty content gives ''."""
    return docs.withColumn("content_cleaned", clean_html(F.col("content")))


def _postings_of(texts: DataFrame, text_col: str, docs: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Postings of `texts`, which has one row per row of `docs` and value of `extra`."""
    toks = (texts.select(*extra, "doc_id", F.sort_array(tokens(F.lower(F.col(text_col)))).alias("toks"))
            .where(F.size("toks") > 0))
    # Equal tokens stand together: a term's count is the distance to where the next term starts.
    starts = toks.withColumn("starts", F.expr(
        "filter(sequence(0, size(toks) - 1), i -> not (toks[i] <=> get(toks, i - 1)))"))
    counted = starts.select(*extra, "doc_id", F.size("toks").alias("doc_len"), F.expr(
        "inline(transform(starts, (at, k) -> struct(toks[at] as term, coalesce(get(starts, k + 1), size(toks)) - at as tf)))"))
    found = counted.select(*extra, "term", "doc_id", "tf", "doc_len")

    again = cut(docs.groupBy("doc_id").count().where("count > 1").select(F.col("doc_id").alias("again")))
    if again.isEmpty():
        return found
    again, same = bounded_broadcast(again), F.col("doc_id").eqNullSafe(F.col("again"))
    merged = (found.join(again, same, "left_semi").groupBy(*extra, "term", "doc_id", "doc_len")
              .agg(F.sum("tf").cast("int").alias("tf")))
    return found.join(again, same, "left_anti").unionByName(merged)


def build_postings(docs: DataFrame, text_col: str = "content_cleaned") -> DataFrame:
    """One row per (term, doc_id) with the term's count `tf` in the document and the
    document's token count `doc_len`. Documents without tokens have no rows."""
    return _postings_of(docs, text_col, docs)


def field_postings(docs: DataFrame, fields=INDEXED_FIELDS) -> DataFrame:
    """Postings of every indexed text field, keyed by (field, term, doc_id).

    The fields are stacked into one (field, text) column first, so all four are
    tokenised and counted in a single pass."""
    stacked = docs.select("doc_id", F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f).alias("text")) for f in fields
    ])).alias("f")).select("doc_id", "f.field", "f.text").where(F.col("text").isNotNull())
    return _postings_of(stacked, "text", docs, extra=("field",))


def term_stats(postings: DataFrame) -> DataFrame:
    """(term, df): the number of documents holding each term."""
    return postings.groupBy("term").agg(F.count(F.lit(1)).alias("df"))


def corpus_stats(postings: DataFrame) -> DataFrame:
    """One row: n_docs (documents with a token) and avg_len (mean token count)."""
    return postings.agg(F.count_distinct("doc_id").alias("n_docs"),
                        F.sum("tf").alias("total")) \
        .select("n_docs", (F.col("total") / F.col("n_docs")).alias("avg_len"))


def index_stats(postings: DataFrame) -> DataFrame:
    """Per term its document frequency, with the corpus size and mean length on every row.

    The corpus figures form a single-row aggregate; it is read once and attached
    as literals, so the per-term table never meets a join."""
    corpus = corpus_stats(postings).first()
    n_docs = corpus["n_docs"] if corpus else 0
    avg_len = corpus["avg_len"] if corpus else None
    return term_stats(postings).select(
        "term", "df", F.lit(n_docs).cast("bigint").alias("n_docs"),
        F.lit(avg_len).cast("double").alias("avg_len"))
