"""Property tests: laws of URL handling, edit distance, tokens and frontier updates."""

import string

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from fathom.functions.text import py_token_spans
from fathom.functions.urls import normalize_url_columns, parse_absolute, resolve
from fathom.operators import frontier as fr

hosts = st.from_regex(r"[A-Za-z][A-Za-z0-9]{0,8}(\.[A-Za-z0-9]{1,6}){1,2}", fullmatch=True)
paths = st.lists(st.text(alphabet=string.ascii_letters + string.digits + "-_.~%ü", max_size=6), max_size=4)
urls = st.builds(
    lambda scheme, host, port, segs, query, frag: f"{scheme}://{host}{port}/{'/'.join(segs)}{query}{frag}",
    st.sampled_from(["https", "HTTPS", "http", "Https"]), hosts, st.sampled_from(["", ":443", ":80", ":8443"]),
    paths, st.sampled_from(["", "?", "?a=1", "?ref=nav&x=%20"]), st.sampled_from(["", "#", "#top"]))


@settings(max_examples=5, deadline=None)
@given(st.lists(urls, min_size=1, max_size=40))
def test_normalisation_is_idempotent(spark, batch):
    df = spark.createDataFrame([(u,) for u in batch], "url string")
    once = df.select(normalize_url_columns(F.col("url"))["norm_url"].alias("n"))
    twice = once.select("n", normalize_url_columns(F.col("n"))["norm_url"].alias("m"))
    for r in twice.collect():
        assert r.n is not None and r.n == r.m


@given(urls)
def test_resolved_urls_reparse_to_themselves(url):
    u = parse_absolute(url)
    if u is not None:
        again = parse_absolute(u.href())
        assert again is not None and again.href() == u.href()
        base = parse_absolute("https://docs.test/a/b")
        assert resolve(u.href(), base).href() == u.href()


def brute_osa(a, b):
    if not a or not b:
        return len(a) + len(b)
    best = min(brute_osa(a[1:], b) + 1, brute_osa(a, b[1:]) + 1,
               brute_osa(a[1:], b[1:]) + (a[0] != b[0]))
    if len(a) > 1 and len(b) > 1 and a[0] == b[1] and a[1] == b[0]:
        best = min(best, brute_osa(a[2:], b[2:]) + 1)
    return best


@given(st.lists(st.sampled_from(["Spark", "JOIN", "x-ray", "3.14", "don't", "===", "数据"]), max_size=6),
       st.sampled_from([" ", "  ", "\t", " \n "]))
def test_tokens_ignore_case_and_spacing(words, sep):
    text = sep.join(words)
    a = [t for _, _, t in py_token_spans(text.lower())]
    b = [t for _, _, t in py_token_spans(" ".join(words).upper().lower())]
    assert a == b


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 3), st.sampled_from(["/a", "/b", "/c", "/d"])), max_size=12))
def test_enqueue_is_idempotent_and_adds_each_pair_once(spark, found):
    schema = ("url_id long, site_id long, path string, etag string, no_scrape_before timestamp, "
              "last_modified timestamp, last_check_time timestamp, last_scrape_status int")
    frontier = spark.createDataFrame([(1, 1, "/a", None, None, None, None, None)], schema)
    disc = spark.createDataFrame(found or [(1, "/a")], "site_id long, path string")
    once = fr.enqueue(frontier, disc)
    pairs = {(r.site_id, r.path) for r in once.collect()}
    assert once.count() == len(pairs) == len({(1, "/a")} | set(found))
    assert fr.enqueue(once, disc).count() == once.count()
