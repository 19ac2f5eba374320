"""Crawl rounds: repeatable, consistent snapshots, batch reuse on restart."""

import datetime as dt
import os

from pyspark.sql import functions as F

from fathom.operators import captures as captures_op
from fathom.operators import frontier as fr
from fathom.plans import crawl, store
from fathom.sources import tables


def test_round_is_repeatable_and_consistent(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    sites = fr.load_sites(tables.sites_raw(spark, root))
    args = (tables.frontier(spark, root), tables.documents(spark, root), tables.captures(spark, root))
    a = crawl.crawl_round(spark, sites, *args[:2], args[2], os.path.join(scratch, "a"), n=50, seed=3)
    b = crawl.crawl_round(spark, sites, *args[:2], args[2], os.path.join(scratch, "b"), n=50, seed=3)
    fa, fb = store.read_table(spark, a, "frontier"), store.read_table(spark, b, "frontier")
    assert fa.exceptAll(fb).count() == 0 and fb.exceptAll(fa).count() == 0
    # Existing rows never repeat; every (site_id, path) appears once.
    assert fa.groupBy("site_id", "path").count().where("count > 1").count() == \
        args[0].groupBy("site_id", "path").count().where("count > 1").count()
    # Exactly the batch was visited.
    batch = store.read_table(spark, crawl.batch_path(a + "-batch", crawl.DEFAULT_NOW, 50, 3), "batch")
    visited = fa.join(args[0].select("url_id", F.col("last_check_time").alias("before")), "url_id") \
        .where(F.col("last_check_time").isNotNull() & (F.col("before").isNull() | (F.col("last_check_time") != F.col("before"))))
    assert visited.select("url_id").exceptAll(batch.select("url_id")).count() == 0
    docs = store.read_table(spark, a, "documents")
    assert docs.select("doc_id").distinct().count() == docs.count()


def test_restarted_round_reuses_its_batch(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    sites = fr.load_sites(tables.sites_raw(spark, root))
    f = tables.frontier(spark, root)
    path = os.path.join(scratch, "batch")
    first = crawl.persisted_batch(spark, sites, f, path, crawl.DEFAULT_NOW, 20, 1)
    # The frontier has lost rows meanwhile: a restart still reads the batch that was drawn.
    again = crawl.persisted_batch(spark, sites, f.limit(5), path, crawl.DEFAULT_NOW, 20, 1)
    assert sorted(r.url_id for r in first.collect()) == sorted(r.url_id for r in again.collect())
    # Other parameters, down to the microsecond, draw their own batch.
    later = crawl.DEFAULT_NOW + dt.timedelta(microseconds=1)
    for now, seed in ((crawl.DEFAULT_NOW, 2), (later, 1)):
        other = crawl.persisted_batch(spark, sites, f.limit(5), path, now, 20, seed)
        assert other.count() <= 5


def test_round_draws_uniformly_and_keeps_the_given_cache_age(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    sites = fr.load_sites(tables.sites_raw(spark, root))
    f, captures = tables.frontier(spark, root), tables.captures(spark, root)
    drawn = crawl.persisted_batch(spark, sites, f, os.path.join(scratch, "u"), crawl.DEFAULT_NOW, 40, 2, "uniform")
    want = fr.sample_uniform(fr.due_of_loaded_sites(f, sites), 40, 2)
    assert sorted(r.url_id for r in drawn.collect()) == sorted(r.url_id for r in want.collect())
    age = 400 * 86400
    out = crawl.round_outcomes(sites, f, captures, default_age=age).where("outcome = 'scraped'")
    assert out.count() > 0
    assert out.where(F.unix_micros("next_scrape_after") < F.unix_micros("fetched_at") + age * 1_000_000).count() == 0


def test_bodies_of_other_urls_are_dropped_before_the_shuffle(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    targets = spark.createDataFrame([(1, "https://docs.test/a")], "url_id long, url string")
    plan = captures_op.first_capture_after(tables.captures(spark, root), targets)._jdf.queryExecution().executedPlan().toString()
    # Read from the bottom up: the semi join comes before the first exchange by URL.
    lines = plan.splitlines()
    semi = max(i for i, line in enumerate(lines) if "LeftSemi" in line)
    assert "BroadcastHashJoin" in lines[semi]
    assert semi > max(i for i, line in enumerate(lines) if "Exchange hashpartitioning(norm_url" in line)


def test_strategies_agree_when_every_due_url_is_drawn(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    sites = fr.load_sites(tables.sites_raw(spark, root))
    f, captures = tables.frontier(spark, root), tables.captures(spark, root)
    due = fr.due_of_loaded_sites(f, sites)
    n_due, due_sites = due.count(), due.select("site_id").distinct().count()
    rows = {(r.strategy, r.round): r for r in crawl.compare_strategies(spark, sites, f, captures, n=n_due, rounds=1).collect()}
    uniform, by_site = rows["random", 1], rows["random_by_url_base", 1]
    assert uniform[1:] == by_site[1:]
    assert (uniform.targets, uniform.sites) == (n_due, due_sites)
    few = {r.strategy: r for r in crawl.compare_strategies(spark, sites, f, captures, n=50, rounds=1).collect()}
    assert few["random_by_url_base"].sites == 50 and few["random"].targets == 50
