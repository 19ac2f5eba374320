"""Sites, frontier selection, updates and statistics on small made-up tables."""

import datetime as dt

from fathom.operators import frontier as fr
from fathom.operators import links as ln
from fathom.operators import stats as st

from conftest import ts

T = ts(2024, 1, 1)
FRONTIER = ("url_id long, site_id long, path string, etag string, no_scrape_before timestamp, "
            "last_modified timestamp, last_check_time timestamp, last_scrape_status int, "
            "lock struct<lock_owner:string,lock_acquired_at:timestamp>")


def frontier(spark, rows):
    full = [(r + (None,) * 9)[:9] for r in rows]
    return spark.createDataFrame(full, FRONTIER)


def sites_raw(spark, rows):
    return spark.createDataFrame(rows, "site_id long, url_prefix string")


def test_load_sites(spark):
    raw = sites_raw(spark, [(1, "docs.test"), (2, " Docs.Test"), (3, "docs.test/api/"), (4, "\tGo.dev\n"),
                            (5, "   "), (6, "x.test/en/")])
    got = {r.site_id: (r.url_prefix, r.host, r.prefix_path) for r in fr.load_sites(raw).collect()}
    assert got == {1: ("docs.test", "docs.test", ""), 3: ("docs.test/api/", "docs.test", "/api/"),
                   4: ("go.dev", "go.dev", ""), 6: ("x.test/en/", "x.test", "/en/")}
    seeds = {r.site_id: r.path for r in fr.seed_frontier(fr.load_sites(raw)).collect()}
    assert seeds == {1: "/", 3: "/api/", 4: "/", 6: "/en/"}


def test_due_boundary(spark):
    f = frontier(spark, [(1, 1, "/a"), (2, 1, "/b", None, T), (3, 1, "/c", None, T + dt.timedelta(microseconds=1)),
                         (4, 1, "/d", None, None, None, None, None, ("w", T))])
    assert sorted(r.url_id for r in fr.due_urls(f, T).collect()) == [1, 2]


def test_sample_by_site_balance(spark):
    rows = [(i, 1 if i < 50 else 2 if i < 53 else 3, f"/{i}") for i in range(60)]
    due = frontier(spark, rows).select(*fr.FRONTIER_COLUMNS)
    for seed in range(3):
        batch = fr.sample_by_site(due, 10, seed).collect()
        counts = {s: sum(1 for r in batch if r.site_id == s) for s in (1, 2, 3)}
        assert len(batch) == 10 and counts[2] == 3 and counts[1] + counts[3] == 7
        assert abs(counts[1] - counts[3]) <= 1
        again = fr.sample_by_site(due.repartition(5), 10, seed).collect()
        assert sorted(r.url_id for r in again) == sorted(r.url_id for r in batch)
    uni = fr.sample_uniform(due, 10, 1).collect()
    assert len({r.url_id for r in uni}) == 10
    assert sorted(r.url_id for r in fr.sample_uniform(due.repartition(3), 10, 1).collect()) == \
        sorted(r.url_id for r in uni)


def test_match_sites_longest_prefix(spark):
    sites = fr.load_sites(sites_raw(spark, [(1, "docs.test"), (2, "docs.test/api/"), (3, "a_b.test")]))
    links = spark.createDataFrame([
        (1, 0, "docs.test", "/api/x"), (1, 1, "docs.test", "/guide"), (1, 2, "docs.test.evil.test", "/x"),
        (1, 3, "axb.test", "/y"), (1, 4, "docs.test", "/apix")], "response_id long, pos int, host string, path string")
    got = {r.pos: r.site_id for r in ln.match_sites(links, sites).collect()}
    assert got == {0: 2, 1: 1, 4: 1}


def test_apply_outcomes_and_backoff(spark):
    f = frontier(spark, [(i, 1, f"/{i}", "old", None, ts(2023, 1, 1), None, 200) for i in range(6)])
    out = spark.createDataFrame([
        (0, 10, T, "unchanged", None, None, None, None),
        (1, 11, T, "failed", 503, None, None, None),
        (2, 12, T, "error", 0, None, None, None),
        (3, 13, T, "scraped", 200, None, ts(2023, 6, 1), T + dt.timedelta(days=3)),
        (4, 14, T, "no_index", None, None, None, None),
    ], "url_id long, response_id long, fetched_at timestamp, outcome string, status int, etag string, "
       "last_modified timestamp, next_scrape_after timestamp")
    once = fr.apply_outcomes(f, out)
    got = {r.url_id: r for r in once.collect()}
    assert got[0].no_scrape_before == T + dt.timedelta(days=1) and got[0].etag == "old"
    assert got[1].no_scrape_before == T + dt.timedelta(days=7) and got[1].last_scrape_status == 503
    assert got[2].no_scrape_before == T + dt.timedelta(hours=1) and got[2].last_scrape_status == 0
    assert got[3].etag is None and got[3].last_modified == ts(2023, 6, 1) and got[3].last_scrape_status == 200
    assert got[4].last_scrape_status == 200 and got[4].last_check_time == T
    assert got[5].last_check_time is None and got[5].etag == "old"
    twice = fr.apply_outcomes(once, out)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_enqueue_idempotent(spark):
    f = frontier(spark, [(1, 1, "/a")]).select(*fr.FRONTIER_COLUMNS)
    found = spark.createDataFrame([(1, "/a"), (1, "/b"), (1, "/b"), (2, "/c")], "site_id long, path string")
    once = fr.enqueue(f, found)
    assert once.count() == 3
    assert fr.enqueue(once, found).count() == 3


def test_stats_paging_and_totals(spark):
    raw = sites_raw(spark, [(i, f"s{i}.test") for i in range(1, 46)])
    f = frontier(spark, [(1, 1, "/a", None, None, None, T), (2, 1, "/b"), (3, 99, "/x", None, None, None, T)])
    stats = st.site_stats(raw, f)
    rows = {r.site_id: (r.tracked, r.checked) for r in stats.collect()}
    assert rows[1] == (2, 1) and rows[2] == (0, 0) and len(rows) == 45
    sizes, after = [], None
    while True:
        page = st.site_stats_page(stats, after, 20).collect()
        if not page:
            break
        sizes.append(len(page))
        after = page[0].next_after
        assert after == max(r.site_id for r in page)
    assert sizes == [20, 20, 5]
    t = st.crawl_totals(f).first()
    assert (t.tracked, t.checked, t.percent) == (3, 2, 67)
    empty = st.crawl_totals(f.where("false")).first()
    assert (empty.tracked, empty.checked, empty.percent) == (0, 0, None)


def test_check_constraints(spark):
    raw = sites_raw(spark, [(1, "a.test"), (1, "b.test"), (None, "a.test"), (3, None)])
    f = frontier(spark, [(1, 1, "/a"), (1, 1, "/a"), (2, 7, "/b"), (3, None, "/c")])
    got = {r.rule: r.n_violations for r in fr.check_constraints(raw, f).collect()}
    assert got == {"sites.id_not_null": 1, "sites.id_unique": 1, "sites.prefix_not_null": 1,
                   "sites.prefix_unique": 1, "frontier.id_unique": 1, "frontier.not_null": 1,
                   "frontier.site_exists": 1, "frontier.key_unique": 1}
