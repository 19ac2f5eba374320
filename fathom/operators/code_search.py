"""Search in the code samples of documents, for texts such as `===` or `std::`.

Word search drops symbols, so code has an index of its own: for every document with samples, the
distinct runs of one to three characters in them. A query looks up its rarest run only, and the
documents that hold it are then searched for the query as it stands.
"""

from __future__ import annotations

from typing import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fathom.functions.html import read_page
from fathom.functions.joins import bounded_broadcast
from fathom.functions.text import plain_text
from fathom.plans.store import read_table, write_tables
from fathom.session import cut

GRAM = 3               # longest run of characters that the index holds
WORD = r"[\p{L}\p{M}\p{Nd}_]"


def one_spaced(text: Column) -> Column:
    """Every run of white space as one space, the ends trimmed."""
    return F.trim(F.regexp_replace(text, r"(?U)\s+", " "))


def code_samples(content: str) -> list[str]:
    """Texts of the outermost <pre> and <code> elements of an HTML document, in order, each in one line."""
    texts = (" ".join(plain_text(content[start:end]).split()) for start, end in read_page(content).code)
    return [t for t in texts if t]


def _read_samples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        yield pd.DataFrame({"doc_id": pdf["doc_id"], "code": ["\n".join(code_samples(c)) for c in pdf["content"]]})


def write_code_index(spark: SparkSession, docs: DataFrame, path: str) -> str:
    """Write `samples` (doc_id, code, with one sample a line) and `grams` (gram, doc_id) under `path`."""
    has_code = F.col("content").rlike("(?i)<(pre|code)")
    samples = docs.where(has_code).select("doc_id", "content").mapInPandas(_read_samples, "doc_id string, code string")
    samples = cut(samples.where("code != ''"))
    runs = F.flatten(F.transform(F.sequence(F.lit(1), F.lit(GRAM)), lambda n: F.transform(
        F.sequence(F.lit(1), F.greatest(F.char_length("code") - n + 1, F.lit(1))), lambda i: F.substring("code", i, n))))
    grams = samples.select("doc_id", F.explode(F.array_distinct(runs)).alias("gram"))
    return write_tables(spark, path, {"samples": samples, "grams": grams.repartition("gram", "doc_id")
                                      .sortWithinPartitions("gram")})


def occurrences(query: str, code: str) -> Column:
    """How often column `query` stands in column `code`, overlaps included, without cutting a word or a
    run of one repeated character at either end."""
    def literal(text):
        return F.concat(F.lit(r"\Q"), F.replace(text, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))

    def word_edge(end, pattern):
        return F.when(end.rlike(WORD), F.lit(pattern)).otherwise("")
    q = F.col(query)
    first, last = F.substring(q, 1, 1), F.substring(q, -1, 1)
    pattern = F.concat(F.lit("(?<!"), literal(first), F.lit(")"), word_edge(first, f"(?<!{WORD})"),
                       F.lit("(?="), literal(q), F.lit("(?!"), literal(last), F.lit(")"),
                       word_edge(last, f"(?!{WORD})"), F.lit(")"))
    return F.regexp_count(F.col(code), pattern)


def search_code(spark: SparkSession, queries: DataFrame, docs: DataFrame, path: str, size: int = 10) -> DataFrame:
    """(query_id, rank, doc_id, matches, canonical_url, title): per query, the `size` documents whose code
    holds it most often, against the index at `path`. Null and blank queries give no rows."""
    samples, grams = read_table(spark, path, "samples"), read_table(spark, path, "grams")
    asked = queries.select("query_id", one_spaced(F.col("q")).alias("text")).where("text != ''")
    texts = cut(asked.select("text").distinct())
    own = F.array_distinct(F.transform(F.sequence(F.lit(1), F.greatest(F.char_length("text") - GRAM + 1, F.lit(1))),
                                       lambda i: F.substring("text", i, GRAM)))
    runs = cut(texts.select("text", F.explode(own).alias("gram")))
    sizes = (grams.join(bounded_broadcast(runs.select("gram").distinct()), "gram", "left_semi")
             .groupBy("gram").agg(F.count("*").alias("n")))
    known = runs.join(sizes, "gram", "left")
    # A run that no document holds rules its query out.
    rarest = (known.groupBy("text").agg(F.min_by("gram", F.struct(F.coalesce("n", F.lit(0)), "gram")).alias("gram"),
                                        F.min(F.coalesce("n", F.lit(0))).alias("n")).where("n > 0").select("text", "gram"))
    candidates = grams.join(bounded_broadcast(cut(rarest)), "gram").select("text", "doc_id")
    counted = (samples.join(candidates, "doc_id").select("text", "doc_id", occurrences("text", "code").alias("matches"))
               .where("matches > 0"))
    order = Window.partitionBy("text").orderBy(F.desc("matches"), "doc_id")
    best = cut(counted.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size))
    fields = docs.select("doc_id", "canonical_url", "title")
    return asked.join(best.join(fields, "doc_id"), "text").select(
        "query_id", "rank", "doc_id", F.col("matches").cast("long").alias("matches"), "canonical_url", "title")
