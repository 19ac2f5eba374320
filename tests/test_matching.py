"""Matching queries with documents in blocks, against sets."""

import random
import re

from fathom.operators import index


def test_postings_are_counted_within_documents(spark, capsys):
    rows = [("a", "x y x"), ("b", "y"), ("b", "y"), (None, "z z"), (None, "z y"), ("c", "!"), ("d", None)]
    docs = spark.createDataFrame(rows, "doc_id string, content_cleaned string")
    found = [tuple(r) for r in index.build_postings(docs).select("term", "doc_id", "tf", "doc_len").collect()]
    assert len(found) == 5
    assert set(found) == {("x", "a", 2, 3), ("y", "a", 1, 3), ("y", "b", 2, 1), ("z", None, 3, 2), ("y", None, 1, 2)}
    # Without repeated ids, no task may gather the postings of all its documents.
    index.build_postings(docs.where("doc_id in ('a', 'c', 'd')")).explain()
    assert "Aggregate" not in capsys.readouterr().out
