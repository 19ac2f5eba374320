"""Refreshing the stored index equals rebuilding it from the updated collection."""

import os

from fathom.operators import documents as D
from fathom.operators import frontier as fr
from fathom.plans import crawl, index_store
from fathom.sources import tables


def test_refresh_equals_rebuild(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.01")
    sites = fr.load_sites(tables.sites_raw(spark, root))
    docs = tables.documents(spark, root)
    old = index_store.build_search_index(spark, docs, os.path.join(scratch, "old"))
    outcomes = crawl.capture_outcomes(sites, tables.frontier(spark, root), tables.captures(spark, root))
    resolved, _ = D.update_documents(docs, outcomes)
    resolved = spark.createDataFrame(resolved.drop("content_cleaned").collect(), resolved.drop("content_cleaned").schema)
    changed, deleted = index_store.changes_between(docs, resolved)
    assert changed.count() > 0 and deleted.count() > 0
    new = index_store.refresh_index(spark, old, changed, deleted, os.path.join(scratch, "new"))
    full = index_store.build_search_index(spark, D.live(resolved).drop("deleted"), os.path.join(scratch, "full"))
    for a, b in ((new.postings, full.postings), (new.terms, full.terms), (new.docs, full.docs)):
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert (new.n_docs, round(new.avg_len, 9)) == (full.n_docs, round(full.avg_len, 9))
    # Applying the same changes again changes nothing.
    again = index_store.refresh_index(spark, new, changed, deleted, os.path.join(scratch, "again"))
    assert again.postings.exceptAll(new.postings).count() == 0 and new.postings.exceptAll(again.postings).count() == 0
