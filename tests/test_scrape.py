"""Crawl outcomes of single scripted exchanges: the crawler's behaviour table.

Pages, headers and URLs below are made up for the tests."""

import datetime as dt

import pytest

from fathom.operators import scrape as sc
from fathom.operators.captures import first_capture_after
from fathom.functions import html as H

from conftest import ts

T = ts(2024, 1, 1)
URL = "https://docs.test/guide"
PLAIN = ("<html><head></head><body><p>Intro</p><a href='https://docs.test/api'>api</a>"
         "<link rel='canonical' href='https://docs.test/v2/guide'></body></html>")
SCHEMA = ("url_id long, response_id long, norm_url string, fetched_at timestamp, head_status int, "
          "head_headers map<string,string>, get_status int, get_headers map<string,string>, body string, "
          "prior_etag string, prior_last_modified timestamp")


def run(spark, cases):
    rows = []
    for i, c in enumerate(cases):
        head = {"content-type": "text/html", **c.get("head", {})}
        get = {"content-type": "text/html", **c.get("get", {})}
        rows.append((i, i, c.get("url", URL), T, c.get("head_status", 200), head, c.get("get_status", 200), get,
                     c.get("body", PLAIN), c.get("prior_etag"), c.get("prior_lm")))
    out = sc.classify(spark.createDataFrame(rows, SCHEMA)).collect()
    return {r.url_id: r for r in out}


def test_plain_page(spark):
    r = run(spark, [{}])[0]
    assert r.outcome == "scraped" and r.status == 200
    assert r.title is None and r.description is None and r.etag is None and r.last_modified is None
    assert r.canonical_url == "https://docs.test/v2/guide"
    assert [l.url for l in r.links] == ["https://docs.test/api"]
    assert r.region == "body" and r.content.startswith("<body>")
    assert r.next_scrape_after == T + dt.timedelta(hours=24)


@pytest.mark.parametrize("get,want", [
    ({"cache-control": "max-age=600", "expires": "Mon, 01 Jan 2024 00:10:00 GMT"}, T + dt.timedelta(hours=24)),
    ({"cache-control": "max-age=172800", "expires": "Tue, 02 Jan 2024 23:00:00 GMT"}, T + dt.timedelta(hours=48)),
    ({"cache-control": "max-age=172800", "expires": "Wed, 03 Jan 2024 01:00:00 GMT"}, T + dt.timedelta(hours=49)),
    ({"Cache-Control": "MAX-AGE=999999"}, T + dt.timedelta(hours=24)),
    ({"cache-control": "s-maxage=999999"}, T + dt.timedelta(hours=24)),
    ({"cache-control": "max-age=99999999999999999999999"}, T + dt.timedelta(hours=24)),
    ({"expires": "0"}, T + dt.timedelta(hours=24)),
])
def test_next_visit(spark, get, want):
    assert run(spark, [{"get": get}])[0].next_scrape_after == want


def test_screening_and_precedence(spark):
    cases = [
        {"head": {"content-type": "application/pdf"}},                 # 0 not html
        {"head": {"X-Robots-Tag": "noindex"}},                         # 1 header noindex
        {"head_status": 599},                                          # 2 network error
        {"head_status": 503},                                          # 3 bad status
        {"head": {"ETag": '"v7"'}, "prior_etag": "v7"},                # 4 same etag
        {"head": {"last-modified": "Fri, 01 Dec 2023 12:00:00 GMT"},
         "prior_lm": ts(2023, 12, 1, 12)},                             # 5 same date
        {"body": "<meta name='robots' content='noindex'><body>x</body>"},  # 6 meta noindex
        {"get_status": 500},                                           # 7 get fails
        {"head_status": 404, "head": {"x-robots-tag": "noindex"}},     # 8 precedence
        {"head": {"ETag": 'W/"v7"'}, "prior_etag": "v7"},              # 9 weak etag
        {"head": {"ETag": '"v8"', "Last-Modified": "Fri, 01 Dec 2023 12:00:00 GMT"},
         "prior_etag": "v7", "prior_lm": ts(2023, 12, 1, 12)},         # 10 new etag, old date
        {"head": {"content-type": "TEXT/HTML"}},                       # 11 case-sensitive type
        {"head": {"x-robots-tag": "none"}},                            # 12 'none' is ignored
        {"get_status": None},                                          # 13 no GET response
        {"body": None},                                                # 14 no body
    ]
    r = run(spark, cases)
    want = ["no_index", "no_index", "failed", "failed", "unchanged", "unchanged", "no_index", "failed",
            "failed", "unchanged", "unchanged", "no_index", "scraped", "failed", "error"]
    assert [r[i].outcome for i in range(len(cases))] == want
    assert r[2].status == 599 and r[3].status == 503 and r[7].status == 500 and r[8].status == 404
    assert r[13].status == 599 and r[14].status == 0
    assert r[0].status is None and r[4].status is None


def test_nofollow_and_links(spark):
    body_links = ("<body><a href='http://docs.test/x'>a</a><a href='/'>b</a><a href='/api'>c</a>"
                  "<a href='/api'>d</a><a>e</a><a href=''>f</a><a href='  '>g</a>"
                  "<a href='/ext' rel='external NoFollow'>h</a><a href='/guide'>i</a>"
                  "<a href='#top'>j</a></body>")
    cases = [
        {"head": {"X-Robots-Tag": "nofollow"}},
        {"body": "<meta name='robots' content='NoIndex , NOFOLLOW'><body>x</body>"},
        {"body": "<meta name='robots' content='nofollow'>" + PLAIN},
        {"body": body_links},
    ]
    r = run(spark, cases)
    assert r[0].outcome == "scraped" and r[0].links == [] and r[0].n_links == 0
    assert r[1].outcome == "no_index"
    assert r[2].outcome == "scraped" and r[2].links == []
    assert [l.url for l in r[3].links] == ["https://docs.test/api", "https://docs.test/guide#top"]


def test_validators_from_get(spark):
    r = run(spark, [{"get": {"ETag": '"v8"', "Last-Modified": "Fri, 01 Dec 2023 12:00:00 GMT"}}])[0]
    assert r.etag == "v8" and r.last_modified == ts(2023, 12, 1, 12)


def test_extraction_rules():
    f = H.read_page("<title>  </title><meta name='title' content=' Intro '><body>x</body>")
    assert H.page_title(f) == "Intro"
    f = H.read_page("<main hidden>a</main><div role=\"main\">b<p>c</div><body>d")
    assert f.region == "role_main" and f.region_text() == "bc"
    f = H.read_page("<meta name='description'><meta name='description' content='later'>")
    assert H.clean(f.description) is None
    f = H.read_page("<p>unclosed <main>m<script>'</main>'</script> &amp; more")
    assert f.region == "main" and f.region_text() == "m & more"
    f = H.read_page("<!-- <a href='/c'>x</a> --><a href='/a' rel=nofollow>a</a><a href=/b>b</a>")
    assert f.hrefs == ["/b"]


def test_relative_canonical(spark):
    r = run(spark, [{"body": "<link rel='canonical' href=' /v2/guide '><body>x</body>"},
                    {"body": "<link rel='canonical'><body>x</body>"}])
    assert r[0].canonical_url == "https://docs.test/v2/guide"
    assert r[1].canonical_url == URL


def test_first_capture_after_now(spark):
    caps = spark.createDataFrame([
        (1, "https://docs.test/a", ts(2024, 1, 2), 200, None, None, None, None),
        (2, "HTTPS://Docs.Test:443/a#x", ts(2024, 1, 1, 12), 200, None, None, None, None),
        (3, "https://docs.test/a", ts(2023, 12, 31), 200, None, None, None, None),
        (3, "https://docs.test/a", ts(2023, 12, 31), 200, None, None, None, None),
    ], "response_id long, url string, fetched_at timestamp, head_status int, "
       "head_headers map<string,string>, get_status int, get_headers map<string,string>, body string")
    targets = spark.createDataFrame([(10, "https://docs.test/a"), (11, "https://docs.test/b")],
                                    "url_id long, url string")
    got = {r.url_id: r.capture for r in first_capture_after(caps, targets, T).collect()}
    assert got[10].response_id == 2 and got[11] is None


def test_pages_are_read_few_at_once():
    import pandas as pd

    from fathom.operators import extract
    n = 3 * extract.PAGES_AT_ONCE + 1
    pages = pd.DataFrame({"response_id": range(n), "norm_url": "https://docs.test/a", "body": "<p>made up</p>",
                          "header_nofollow": False})
    parts = list(extract._read_batches(iter([pages])))
    assert max(map(len, parts)) == extract.PAGES_AT_ONCE
    assert [i for p in parts for i in p["response_id"]] == list(range(n))


def test_rows_of_a_large_batch_are_held_few_at_once():
    import tracemalloc

    import pyarrow as pa
    from pyspark.sql import types as T

    from fathom.operators import extract
    n = 16 * extract.PAGES_AT_ONCE
    kept = T.StructType().add("_parse", "boolean").add("response_id", "long").add("norm_url", "string").add("header_nofollow", "boolean")
    out = T.StructType([*kept, *(f for f in extract.FACTS if f.name != "response_id")])
    pages = pa.RecordBatch.from_pydict({
        "_parse": [False] * n, "response_id": list(range(n)), "norm_url": ["https://docs.test/a"] * n,
        "header_nofollow": [None] * n, "body": ["made up " * 1000] * n})
    tracemalloc.start()
    ids = [i for part in extract._with_facts(out)(iter([pages])) for i in part.column("response_id").to_pylist()]
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert ids == list(range(n)) and most < pages.nbytes / 3
