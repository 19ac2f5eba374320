"""Document ids, upserts, alias deletion and tombstones on small made-up rows."""

import uuid

from pyspark.sql import functions as F

from fathom.operators import documents as D

from conftest import ts

DOCS = ("doc_id string, canonical_url string, content string, title string, description string, "
        "etag string, last_scraped timestamp, last_updated timestamp")
OUTCOMES = ("response_id long, url_id long, norm_url string, fetched_at timestamp, outcome string, "
            "canonical_url string, title string, description string, etag string, last_modified timestamp, "
            "content string")


def test_uuid5_matches_python(spark):
    urls = ["https://docs.test/guide", "https://例え.test/ü?q=1", ""]
    got = [r[0] for r in spark.createDataFrame([(u,) for u in urls], "u string")
           .select(D.uuid5(F.col("u"))).collect()]
    ns = uuid.UUID(D.DOC_NAMESPACE)
    assert got == [str(uuid.uuid5(ns, u)) for u in urls]
    assert got[0] == "b22c9cd9-3a0e-598a-b888-373e89c63669"


def doc_id(url):
    return str(uuid.uuid5(uuid.UUID(D.DOC_NAMESPACE), url))


def test_alias_is_deleted_and_stays_deleted(spark):
    a, b = "https://docs.test/a", "https://docs.test/b"
    existing = spark.createDataFrame([(doc_id(a), a, "<p>old a</p>", "A", None, None, ts(2024, 1, 1), None)], DOCS)
    outcomes = spark.createDataFrame([
        (1, 1, a, ts(2024, 1, 2), "scraped", b, "B", None, None, None, "<p>b</p>"),
    ], OUTCOMES)
    resolved, rejects = D.update_documents(existing, outcomes)
    live = {r.doc_id: r for r in D.live(resolved).collect()}
    assert set(live) == {doc_id(b)} and live[doc_id(b)].content_cleaned == "b"
    assert rejects.count() == 0
    # An older write of A arriving later cannot revive it.
    late = spark.createDataFrame([(2, 1, a, ts(2024, 1, 1, 12), "scraped", a, "A2", None, None, None, "<p>a</p>")],
                                 OUTCOMES)
    again, _ = D.update_documents(resolved.drop("content_cleaned"), late)
    assert {r.doc_id for r in D.live(again).collect()} == {doc_id(b)}


def test_upsert_tie_breaks(spark):
    u = "https://docs.test/x"
    t = ts(2024, 1, 1)
    existing = spark.createDataFrame([(doc_id(u), u, "<p>old</p>", "old", None, None, t, None)], DOCS)
    incoming = spark.createDataFrame([
        (5, 1, doc_id(u), u, "new-a", None, None, t, None, "https://docs.test/a", "<p>a</p>"),
        (6, 2, doc_id(u), u, "new-b", None, None, t, None, "https://docs.test/b", "<p>b</p>"),
    ], "response_id long, url_id long, doc_id string, canonical_url string, title string, description string, "
       "etag string, last_scraped timestamp, last_updated timestamp, source_url string, content string")
    got = D.upsert_documents(existing, incoming).collect()
    assert len(got) == 1 and got[0].title == "new-b"
    swapped = D.upsert_documents(existing, incoming.orderBy(F.desc("response_id"))).collect()
    assert swapped[0].title == "new-b"


def test_rejects(spark):
    outcomes = spark.createDataFrame([
        (1, 1, "https://docs.test/a", ts(2024, 1, 1), "scraped", "https://docs.test/a", None, None, None, None, None),
        (2, 2, "https://docs.test/b", ts(2024, 1, 1), "scraped", "  ", None, None, None, None, "<p>x</p>"),
        (3, 3, "https://docs.test/c", ts(2024, 1, 1), "scraped", "https://docs.test/c", None, None, None, None, "x"),
    ], OUTCOMES)
    got = {r.response_id: r.reason for r in D.split_rejects(D.build_documents(outcomes)).collect()}
    assert got == {1: "null_content", 2: "blank_canonical", 3: None}


def test_upsert_is_idempotent_and_order_free(spark, data_dir):
    import os
    from fathom.operators import frontier as fr
    from fathom.plans import crawl
    from fathom.sources import tables
    root = os.path.join(data_dir, "sf0.001")
    sites = fr.load_sites(tables.sites_raw(spark, root))
    out = crawl.capture_outcomes(sites, tables.frontier(spark, root), tables.captures(spark, root))
    accepted = D.split_rejects(D.build_documents(out)).where("accepted")
    existing = tables.documents(spark, root)
    once = D.upsert_documents(existing, accepted)
    twice = D.upsert_documents(once, accepted)
    shuffled = D.upsert_documents(existing, accepted.repartition(5).orderBy(F.rand(seed=1)))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    assert once.exceptAll(shuffled).count() == 0 and shuffled.exceptAll(once).count() == 0
    assert once.select("doc_id").distinct().count() == once.count()


def test_stale_documents(spark):
    t0, t1, t2 = ts(2024, 1, 1), ts(2024, 1, 2), ts(2024, 1, 3)
    docs = spark.createDataFrame([
        ("a", "https://docs.test/a", t1), ("b", "https://docs.test/b ", t1), ("c", "https://docs.test/c", t1),
        ("d", "https://docs.test/d", t1)], "doc_id string, canonical_url string, last_scraped timestamp")
    outcomes = spark.createDataFrame([
        (1, "https://docs.test/a", t2, "failed", 503),        # later failure: stale
        (2, "https://docs.test/b", t2, "no_index", None),     # later noindex (padded canonical): stale
        (3, "https://docs.test/c", t0, "failed", 500),        # failure before indexing: not stale
        (4, "https://docs.test/d", t1, "failed", 500),
        (5, "https://docs.test/d", t2, "scraped", 200),       # recovered: not stale
    ], "response_id long, norm_url string, fetched_at timestamp, outcome string, status int")
    got = {r.doc_id: (r.outcome, r.status, r.checked_at) for r in D.stale_documents(docs, outcomes).collect()}
    assert got == {"a": ("failed", 503, t2), "b": ("no_index", None, t2)}
