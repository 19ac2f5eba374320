"""Capture validation, URL normalisation, de-duplication and dumps.

URLs and headers are made up for the tests."""

import os
from fathom.operators import captures as cap
from fathom.sources import tables

from conftest import ts

CAPS = ("response_id long, url string, fetched_at timestamp, head_status int, head_headers map<string,string>, "
        "get_status int, get_headers map<string,string>, body string")


def test_validation_reasons(spark):
    t = ts(2024, 1, 1)
    rows = [
        (1, "https://docs.test/a", t, 200, None, 200, None, "x"),
        (2, None, t, 200, None, None, None, None),
        (3, "  ", t, 200, None, None, None, None),
        (4, "ftp://docs.test/a", t, 200, None, None, None, None),
        (5, "https://bad host/a", t, 200, None, None, None, None),
        (6, "https://docs.test/a", None, 200, None, None, None, None),
        (7, "https://docs.test/a", t, 700, None, None, None, None),
        (8, "https://docs.test/a", t, None, None, 200, None, None),
        (9, "https://docs.test/a", t, 200, None, None, None, "body"),
        (10, "HTTP://Docs.test", t, None, None, None, None, None),
    ]
    got = {r.response_id: r.reason for r in cap.validate_captures(spark.createDataFrame(rows, CAPS)).collect()}
    assert got == {1: None, 2: "missing_url", 3: "missing_url", 4: "bad_url", 5: "bad_url", 6: "missing_time",
                   7: "bad_status", 8: "get_without_head", 9: "body_without_get", 10: None}


def test_normalize_urls(spark):
    t = ts(2024, 1, 1)
    urls = ["HTTPS://Docs.Test:443/A/b?ref=nav#frag", "https://docs.test", "http://x.test:80/p?",
            "https://x.test:8443/p", "not a url"]
    df = spark.createDataFrame([(i, u, t, 200, None, None, None, None) for i, u in enumerate(urls)], CAPS)
    got = {r.response_id: (r.norm_url, r.host, r.path, r.query) for r in cap.normalize_capture_urls(df).collect()}
    assert got[0] == ("https://docs.test/A/b?ref=nav", "docs.test", "/A/b", "ref=nav")
    assert got[1] == ("https://docs.test/", "docs.test", "/", None)
    assert got[2] == ("http://x.test/p?", "x.test", "/p", "")
    assert got[3][0] == "https://x.test:8443/p"
    assert got[4] == (None, None, None, None)


def test_dedupe_is_idempotent(spark, data_dir):
    caps = tables.captures(spark, os.path.join(data_dir, "odd"))
    once = cap.dedupe_captures(caps)
    n_ids = caps.select("response_id").distinct().count()
    assert once.count() == n_ids
    assert cap.dedupe_captures(once).count() == n_ids
