"""What readers search for: how well the collection answers each logged query, and better wordings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fathom.functions.text import tokens
from fathom.session import cut


def asked_queries(queries: DataFrame) -> DataFrame:
    """(terms, asked, first_asked, last_asked) per distinct token sequence; queries without tokens share ''."""
    terms = F.coalesce(F.concat_ws(" ", tokens(F.lower("q"))), F.lit(""))
    return queries.groupBy(terms.alias("terms")).agg(
        F.count(F.lit(1)).alias("asked"), F.min("asked_at").alias("first_asked"), F.max("asked_at").alias("last_asked"))
