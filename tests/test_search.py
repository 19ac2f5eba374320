"""Ranking fixture: five tiny documents with scores computed by hand from BM25."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from fathom.plans import index_store

DOCS = [
    ("d1", "spark sql joins spark tables"),
    ("d2", "spark streaming guide"),
    ("d3", "spork and knife"),
    ("d4", "select from tables"),
    ("d5", "html form guide"),
]
QUERIES = ["spark", "spark tables", "form", "stremaing", "sq", "spark html", None, "  ", "===",
           "SPARK   ", "Spark\tTables"]


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    t = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    docs = spark.createDataFrame(
        [(d, f"https://docs.test/{d}", f"<p>{text}</p>", None, None, None, t, None) for d, text in DOCS],
        "doc_id string, canonical_url string, content string, title string, description string, "
        "etag string, last_scraped timestamp, last_updated timestamp")
    return index_store.build_search_index(spark, docs, str(tmp_path_factory.mktemp("idx")))


@pytest.fixture(scope="module")
def queries(spark):
    return spark.createDataFrame([(i, q) for i, q in enumerate(QUERIES)], "query_id long, q string")


def hits(index, queries, fuzzy=True, size=10, offset=0):
    out = index_store.search_index(queries, index, fuzzy=fuzzy, size=size, offset=offset).collect()
    got = {}
    for r in sorted(out, key=lambda r: (r.query_id, r.rank)):
        got.setdefault(QUERIES[r.query_id], []).append((r.doc_id, round(r.score, 6)))
    return got


def test_fuzzy_ranking(index, queries):
    got = hits(index, queries)
    assert got["spark"] == [("d1", 0.483213), ("d2", 0.418061), ("d3", 0.334449)]
    assert got["spark tables"] == [("d1", 0.816912)]
    assert got["form"] == [("d5", 0.661994), ("d4", 0.496496)]
    assert got["stremaing"] == [("d2", 0.58844)]
    assert "sq" not in got and "spark html" not in got
    assert got["SPARK   "] == got["spark"]
    assert got["Spark\tTables"] == got["spark tables"]
    assert not any(q in got for q in (None, "  ", "==="))


def test_exact_ranking(index, queries):
    got = hits(index, queries, fuzzy=False)
    assert got["spark"] == [("d1", 0.483213), ("d2", 0.418061)]
    assert got["form"] == [("d5", 0.661994)]


def test_exact_matches_are_fuzzy_matches(index, queries):
    exact = hits(index, queries, fuzzy=False)
    fuzzy = hits(index, queries)
    for q, rows in exact.items():
        assert {d for d, _ in rows} <= {d for d, _ in fuzzy[q]}


def test_paging(index, queries):
    first = hits(index, queries, size=1, offset=0)
    second = hits(index, queries, size=1, offset=1)
    assert first["spark"] == [("d1", 0.483213)]
    assert second["spark"] == [("d2", 0.418061)]


def test_results_do_not_depend_on_partitioning(spark, index, queries):
    base = sorted(map(tuple, index_store.search_index(queries, index).collect()))
    for parts in (1, 7):
        shuffled = queries.repartition(parts).orderBy(F.rand(seed=parts))
        assert sorted(map(tuple, index_store.search_index(shuffled, index).collect())) == base
