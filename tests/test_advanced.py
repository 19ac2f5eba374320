"""Search with phrases and filters, and the rebuilt collection with languages."""

import os

import pytest

from fathom import jobs
from fathom.operators.index import build_postings, corpus_stats, term_stats

DOCS = ("doc_id string, canonical_url string, title string, description string, last_scraped timestamp, "
        "content_cleaned string, language string")


def queries(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "query_id long, q string")


DOCUMENTS = [("a", "https://One.test/x", "getting started with streaming data streaming", "en"),
             ("b", "https://two.test:8443/", "started getting data streaming", None),
             ("c", "http://one.test", "getting started guide", "de"),
             ("d", "/relative", "streeming started. getting: started", "en")]


@pytest.fixture(scope="module")
def rebuilt(spark, data_dir):
    return jobs.reindex_documents(spark, os.path.join(data_dir, "sf0.01")).cache()


def test_rebuilt_collection(spark, data_dir, rebuilt):
    before = jobs.update_documents(spark, os.path.join(data_dir, "sf0.01"))
    assert rebuilt.groupBy("doc_id").count().where("count > 1").count() == 0
    # Pages that look unchanged are read as well, so no document is older than before.
    older = rebuilt.alias("r").join(before.alias("b"), "doc_id").where("r.last_scraped < b.last_scraped")
    assert older.count() == 0 and rebuilt.where("index_version = 2").count() >= before.join(
        rebuilt.where("index_version = 2"), "doc_id").count() > 0
    assert rebuilt.where("index_version is null and language is not null").count() == 0
    languages = {r.language for r in rebuilt.select("language").distinct().collect()}
    assert "en" in languages and all(x is None or (x == x.strip().lower() and "-" not in x) for x in languages)
