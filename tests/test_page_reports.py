"""Broken links, page versions and shared lines on small tables."""

from pyspark.sql import functions as F

from fathom.operators import page_reports as pr


def stamped(df, *columns):
    return df.withColumns({c: F.timestamp_seconds(c) for c in columns})


def test_broken_links(spark):
    captures = stamped(spark.createDataFrame([
        (1, "a", 10, 200, 404), (2, "a", 20, 200, 200), (3, "b", 10, None, None), (4, "c", 10, 200, 500),
        (5, "d", 30, 503, None), (6, "f", 5, 200, None)],
        "response_id long, norm_url string, fetched_at long, head_status int, get_status int"), "fetched_at")
    urls = stamped(spark.createDataFrame([
        (1, "c", 10, 200), (2, "d", 31, 0), (3, "e", 9, 410), (4, "f", 6, None), (5, "g", None, 404), (6, "h", 1, 404),
        (7, "h", 1, 429)], "url_id long, url string, last_check_time long, last_scrape_status int"), "last_check_time")
    links = spark.createDataFrame([("p", t) for t in "abcdefghh"] + [("b", "b"), ("q", "b")], "source string, target string")
    got = pr.broken_links(links, pr.last_visits(captures, urls)).collect()
    # At equal times the capture of c decides, and of two rows for h the one with the larger id.
    assert sorted((r.page_url, r.target_url, r.status) for r in got) == [
        ("p", "b", 599), ("p", "c", 500), ("p", "e", 410), ("p", "h", 429), ("q", "b", 599)]


def test_page_history(spark):
    rows = [("u", 1, 10, "x"), ("u", 2, 20, "x"), ("u", 4, 30, "x "), ("u", 3, 30, "y"), ("u", 5, 35, None),
            ("u", 6, 40, "x "), ("u", 7, 50, "x"), ("v", 8, 5, "")]
    pages = stamped(spark.createDataFrame(rows, "url string, response_id long, fetched_at long, content_text string"),
                    "fetched_at")
    got = pr.page_history(pages).withColumns({c: F.unix_seconds(c) for c in ("valid_from", "valid_until")})
    assert sorted(map(tuple, got.collect())) == [
        ("u", 1, 10, 30, 2, "x"), ("u", 2, 30, 30, 1, "y"), ("u", 3, 30, 50, 2, "x "), ("u", 4, 50, None, 1, "x"),
        ("v", 1, 5, None, 1, "")]


def test_shared_lines(spark):
    menu = "home   docs"
    docs = [(f"a{i}", f" HTTPS://A.test/{i}", f"{menu}\n\n  text {i}\n{menu} \nend") for i in range(3)]
    docs += [("b1", "https://b.test/1", f"{menu}\nend"), ("n1", "relative/path", menu), ("n2", None, None)]
    lined = pr.with_host(spark.createDataFrame(docs, "doc_id string, canonical_url string, content_cleaned string")).select(
        "doc_id", "host", pr.text_lines(F.coalesce("content_cleaned", F.lit(""))).alias("lines"))
    common = pr.common_lines(lined)
    assert sorted(map(tuple, common.collect())) == [("a.test", "end", 3), ("a.test", "home docs", 3)]
    got = {r.doc_id: (r.content_distinct, r.n_removed) for r in pr.strip_boilerplate(lined, common).collect()}
    assert got == {**{f"a{i}": (f"text {i}", 3) for i in range(3)}, "b1": ("home docs\nend", 0),
                   "n1": ("home docs", 0), "n2": ("", 0)}
    assert pr.common_lines(lined, min_docs=4).isEmpty()
