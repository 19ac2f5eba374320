"""Ready-to-run jobs over a folder of crawl tables.

Every function takes a SparkSession and the folder holding the crawl tables
(`url_bases`, `scraped_urls`, `http_responses`, `indexed_pages`,
`search_queries`, one Parquet file or folder each) and returns the job's result
as a DataFrame. Jobs that publish stores write them under a fresh folder inside
the session's checkpoint folder (see `fathom.session.work_dir`).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.functions.joins import bounded_broadcast
from fathom.operators import advanced, authority, code_search
from fathom.operators import captures as cap
from fathom.operators import documents as docs_op
from fathom.operators import extract
from fathom.operators import frontier as fr
from fathom.operators import index as ix
from fathom.operators import links as ln
from fathom.operators import page_reports, query_log
from fathom.operators import scrape as sc
from fathom.operators import screening as scr
from fathom.operators import search as srch
from fathom.operators import semantic
from fathom.operators import stats as st
from fathom.operators.captures import DEFAULT_NOW
from fathom.plans import crawl, index_store, store
from fathom.schemas import FRONTIER_COLUMNS
from fathom.session import cut, work_dir
from fathom.sources import tables


# ---------------------------------------------------------------- index and search

def clean_content(spark: SparkSession, root: str) -> DataFrame:
    """Searchable plain text of every indexed document."""
    return ix.clean_content(tables.documents(spark, root)).select("doc_id", "content_cleaned")


def build_postings(spark: SparkSession, root: str) -> DataFrame:
    """Term counts per document of the cleaned text of every indexed document."""
    return ix.build_postings(cut(ix.clean_content(tables.documents(spark, root))))


def field_postings(spark: SparkSession, root: str) -> DataFrame:
    """Postings of the four indexed fields: cleaned text, raw HTML, title, description."""
    return ix.field_postings(cut(ix.clean_content(tables.documents(spark, root))))


def index_stats(spark: SparkSession, root: str) -> DataFrame:
    """Document frequency per term with the corpus size and mean document length."""
    return ix.index_stats(cut(build_postings(spark, root)))


def _index(spark: SparkSession, root: str, index_path: str | None = None) -> index_store.SearchIndex:
    """The published index at `index_path` when given, else a fresh index of the collection."""
    if index_path is not None:
        return index_store.open_index(spark, index_path)
    return index_store.build_search_index(spark, tables.documents(spark, root),
                                          work_dir(spark, "search-index"))


def build_search_index(spark: SparkSession, root: str) -> DataFrame:
    """Build and store the search index of the document collection; returns its postings."""
    return index_store.postings_sorted(_index(spark, root).postings)


def analyze_queries(spark: SparkSession, root: str) -> DataFrame:
    """Ordered tokens of every logged query."""
    return srch.analyze_queries(tables.queries(spark, root))


def _expansions(spark: SparkSession, root: str, idx: index_store.SearchIndex, fuzzy: bool = True):
    analyzed = srch.analyze_queries(tables.queries(spark, root))
    exp = cut(srch.expand_tokens(analyzed, idx.terms, fuzzy=fuzzy))
    return analyzed, exp


def expand_fuzzy(spark: SparkSession, root: str) -> DataFrame:
    """Vocabulary terms within the allowed edit distance of every query token."""
    idx = _index(spark, root)
    analyzed, exp = _expansions(spark, root, idx)
    return analyzed.join(exp, "token").select("query_id", "pos", "term", "edits", "weight")


def _scored(spark: SparkSession, root: str, size: int | None = None):
    """Scores (or, with `size`, top hits) per query_id, computed once per distinct
    token sequence and joined back to the query ids."""
    idx = _index(spark, root)
    keys = srch.query_keys(tables.queries(spark, root))
    dq = cut(srch.distinct_queries(keys))
    qmap = keys.join(dq.select("qtext", "qkey"), "qtext").select("query_id", "qkey")
    positions = srch.distinct_positions(dq)
    exp = cut(srch.expand_tokens(positions, idx.terms))
    scored = srch.score_matches(positions, exp, idx.postings, idx.n_docs, idx.avg_len, best=size)
    if size is not None:
        scored = srch.top_hits(scored, size=size)
    return scored.join(bounded_broadcast(qmap), "qkey").drop("qkey")


def match_all_terms(spark: SparkSession, root: str) -> DataFrame:
    """Documents matching every token of each query through some fuzzy expansion."""
    return _scored(spark, root).select("query_id", "doc_id")


def score_bm25(spark: SparkSession, root: str) -> DataFrame:
    """BM25 score of every (query, matching document) pair."""
    return _scored(spark, root).select("query_id", "doc_id", "score")


def top_hits(spark: SparkSession, root: str, size: int = 10) -> DataFrame:
    """The ten best documents of every query, ranked."""
    return _scored(spark, root, size).select("query_id", F.col("rank").cast("int"), "doc_id", "score")


def snippets(spark: SparkSession, root: str) -> DataFrame:
    """A short lower-case fragment of each top hit's text around its first matched term."""
    idx = _index(spark, root)
    hits = index_store.search_index(tables.queries(spark, root), idx)
    return hits.select("query_id", "rank", "snippet")


def search(spark: SparkSession, root: str, index_path: str | None = None) -> DataFrame:
    """Ten best documents per logged query, typo-tolerant and all-terms, with snippets.
    Pass `index_path` to search a published index instead of building one."""
    return index_store.search_index(tables.queries(spark, root), _index(spark, root, index_path))


def search_exact(spark: SparkSession, root: str, index_path: str | None = None) -> DataFrame:
    """The batch search with typo tolerance off."""
    return index_store.search_index(tables.queries(spark, root), _index(spark, root, index_path), fuzzy=False)


def search_page(spark: SparkSession, root: str, page: int = 2, size: int = 10,
                index_path: str | None = None) -> DataFrame:
    """Results ranked (page-1)*size+1 .. page*size of every logged query."""
    return index_store.search_index(tables.queries(spark, root), _index(spark, root, index_path),
                                    size=size, offset=(page - 1) * size)


# ---------------------------------------------------------------- sites and frontier

def _sites(spark: SparkSession, root: str) -> DataFrame:
    return fr.load_sites(tables.sites_raw(spark, root))


def load_sites(spark: SparkSession, root: str) -> DataFrame:
    """The allow-list normalised to one row per distinct prefix, with host and path."""
    return _sites(spark, root)


def seed_frontier(spark: SparkSession, root: str) -> DataFrame:
    """The first frontier URL of every allow-listed site, inside the site's own scope."""
    return fr.seed_frontier(_sites(spark, root))


def due_urls(spark: SparkSession, root: str, now=DEFAULT_NOW) -> DataFrame:
    """Frontier URLs that may be fetched at `now`."""
    return fr.due_urls(tables.frontier(spark, root), now)


def due_sites(spark: SparkSession, root: str, now=DEFAULT_NOW) -> DataFrame:
    """Allow-listed sites with at least one due URL, with how many."""
    return fr.due_sites(tables.frontier(spark, root), _sites(spark, root), now)


def _due_loaded(spark, root, now):
    return fr.due_of_loaded_sites(tables.frontier(spark, root), _sites(spark, root), now)


def sample_uniform(spark: SparkSession, root: str, n: int = 1000, seed: int = 0,
                   now=DEFAULT_NOW) -> DataFrame:
    """A seeded uniform draw of n due URLs."""
    return fr.sample_uniform(_due_loaded(spark, root, now), n, seed).select("url_id", "site_id", "path")


def sample_by_site(spark: SparkSession, root: str, n: int = 1000, seed: int = 0,
                   now=DEFAULT_NOW) -> DataFrame:
    """A seeded draw of n due URLs balanced over sites."""
    return fr.sample_by_site(_due_loaded(spark, root, now), n, seed).select("url_id", "site_id", "path")


def resolve_targets(spark: SparkSession, root: str, now=DEFAULT_NOW) -> DataFrame:
    """Due URLs as absolute targets with the validators of their last visit."""
    return fr.resolve_targets(fr.due_urls(tables.frontier(spark, root), now), _sites(spark, root))


def select_crawl_batch(spark: SparkSession, root: str, now=DEFAULT_NOW, n: int = 1000, seed: int = 0,
                       batch_dir: str | None = None) -> DataFrame:
    """The next crawl batch, persisted with its parameters; a published batch with the
    same parameters is reused instead of drawing again."""
    batch_dir = batch_dir or work_dir(spark, "crawl-batch")
    return crawl.persisted_batch(spark, _sites(spark, root), tables.frontier(spark, root), batch_dir, now, n, seed)


def release_locks(spark: SparkSession, root: str) -> DataFrame:
    """The imported frontier with all crawler locks cleared."""
    return fr.release_locks(tables.frontier(spark, root))


def remove_sites(spark: SparkSession, root: str, ids: list[int] | None = None) -> DataFrame:
    """Delete sites (default: the three smallest ids) and their URLs; publishes both
    remaining tables and returns the remaining frontier."""
    raw = tables.sites_raw(spark, root)
    if ids is None:
        ids = [r.site_id for r in raw.where(F.col("site_id").isNotNull())
               .select("site_id").orderBy("site_id").limit(3).collect()]
    sites_left, frontier_left = fr.remove_sites(raw, tables.frontier(spark, root), ids)
    path = store.write_tables(spark, work_dir(spark, "remove-sites"),
                              {"sites": sites_left, "frontier": frontier_left})
    return store.read_table(spark, path, "frontier").select("url_id", "site_id", "path")


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Violations of the not-null, unique and foreign-key rules a URL store enforces."""
    return fr.check_constraints(tables.sites_raw(spark, root), tables.frontier(spark, root))


def site_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per site, URLs tracked and checked."""
    return st.site_stats(tables.sites_raw(spark, root), tables.frontier(spark, root))


def site_stats_page(spark: SparkSession, root: str, after: int | None = None, size: int = 20) -> DataFrame:
    """One keyset page of the per-site statistics."""
    return st.site_stats_page(site_stats(spark, root), after, size)


def crawl_totals(spark: SparkSession, root: str) -> DataFrame:
    """URLs tracked, checked and the checked percentage."""
    return st.crawl_totals(tables.frontier(spark, root))


def coverage_report(spark: SparkSession, root: str) -> DataFrame:
    """Publish per-site statistics and the totals row; returns the per-site rows."""
    path = store.write_tables(spark, work_dir(spark, "coverage"), {
        "sites": site_stats(spark, root), "totals": crawl_totals(spark, root)})
    return store.read_table(spark, path, "sites")


# ----------------------------------------------------------------------- captures

def validate_captures(spark: SparkSession, root: str) -> DataFrame:
    """Validity and first broken rule of every captured exchange; publishes the valid
    captures and, with their reason, the quarantined ones."""
    captures = tables.captures(spark, root)
    valid, bad = cap.split_valid(captures)
    store.write_tables(spark, work_dir(spark, "validated"), {"captures": valid, "quarantine": bad})
    return cap.validate_captures(captures)


def dedupe_captures(spark: SparkSession, root: str) -> DataFrame:
    """Captures without redeliveries."""
    return cap.dedupe_captures(tables.captures(spark, root))


def normalize_capture_urls(spark: SparkSession, root: str) -> DataFrame:
    """Capture URLs in the form used for frontier URLs."""
    return cap.normalize_capture_urls(tables.captures(spark, root))


def _urls(spark, root):
    return fr.frontier_urls(tables.frontier(spark, root), _sites(spark, root))


def late_captures(spark: SparkSession, root: str) -> DataFrame:
    """Captures older than the last check of their URL."""
    return cap.late_captures(tables.captures(spark, root), _urls(spark, root))


def latest_capture_per_url(spark: SparkSession, root: str) -> DataFrame:
    """The newest valid capture of each tracked URL taken after its last check."""
    return cap.latest_capture_per_url(tables.captures(spark, root), _urls(spark, root))


def attach_responses(spark: SparkSession, root: str, now=DEFAULT_NOW) -> DataFrame:
    """Each due target paired with its first capture at or after `now`."""
    return cap.attach_responses(tables.captures(spark, root), resolve_targets(spark, root, now), now)


# ---------------------------------------------------------------------- screening

def extract_validators(spark: SparkSession, root: str) -> DataFrame:
    """Normalised ETag and Last-Modified of each capture's HEAD and GET."""
    return scr.extract_validators(cap.dedupe_captures(tables.captures(spark, root)))


def _facts(spark: SparkSession, root: str) -> DataFrame:
    """Parse every distinct capture with a body once (cut from its lineage)."""
    c = scr.header_robots(cap.with_norm_url(cap.dedupe_captures(tables.captures(spark, root))))
    return cut(extract.page_facts(c))


def robots_flags(spark: SparkSession, root: str) -> DataFrame:
    """noindex / nofollow in the HEAD X-Robots-Tag header and the first robots meta."""
    c = scr.header_robots(cap.dedupe_captures(tables.captures(spark, root)))
    f = _facts(spark, root).select("response_id", "meta_noindex", "meta_nofollow")
    return c.join(f, "response_id", "left").select(
        "response_id", "header_noindex", "header_nofollow",
        F.coalesce("meta_noindex", F.lit(False)).alias("meta_noindex"),
        F.coalesce("meta_nofollow", F.lit(False)).alias("meta_nofollow"))


def screen_responses(spark: SparkSession, root: str) -> DataFrame:
    """HEAD-only verdict per capture: failed, not indexable, or passes."""
    return scr.screen_responses(cap.dedupe_captures(tables.captures(spark, root)))


def detect_unchanged(spark: SparkSession, root: str) -> DataFrame:
    """Whether each capture shows its tracked page unchanged, and by which test."""
    c = cap.with_norm_url(cap.dedupe_captures(tables.captures(spark, root)))
    u = _urls(spark, root).select("url_id", "url", "etag", "last_modified")
    return scr.detect_unchanged(c.join(u, c.norm_url == u.url))


def next_crawl_time(spark: SparkSession, root: str, default_age: int = scr.DEFAULT_AGE_SECONDS) -> DataFrame:
    """When to revisit each successfully fetched page."""
    return scr.next_crawl_time(cap.dedupe_captures(tables.captures(spark, root)), default_age)


# --------------------------------------------------------------------- extraction

def extract_titles(spark: SparkSession, root: str) -> DataFrame:
    """Title of each fetched page."""
    return _facts(spark, root).select("response_id", "title")


def extract_descriptions(spark: SparkSession, root: str) -> DataFrame:
    """Meta description of each fetched page."""
    return _facts(spark, root).select("response_id", "description")


def extract_main_content(spark: SparkSession, root: str) -> DataFrame:
    """Main-content region of each fetched page."""
    return _facts(spark, root).select("response_id", "region", "content", "content_text")


def extract_canonicals(spark: SparkSession, root: str) -> DataFrame:
    """Canonical URL of each fetched page."""
    return _facts(spark, root).select("response_id", "canonical_url")


def extract_links(spark: SparkSession, root: str) -> DataFrame:
    """Distinct raw link targets of each fetched page."""
    return extract.raw_links(_facts(spark, root))


def resolve_links(spark: SparkSession, root: str) -> DataFrame:
    """Links resolved to absolute https URLs worth enqueuing."""
    return extract.resolved_links(_facts(spark, root))


# ------------------------------------------------------------------ crawl outcomes

def scrape_pages(spark: SparkSession, root: str, now=DEFAULT_NOW) -> DataFrame:
    """Outcome and page record of every URL due at `now`, fetched from captures."""
    out = crawl.round_outcomes(_sites(spark, root), tables.frontier(spark, root),
                               tables.captures(spark, root), now)
    return out.select(*sc.OUTCOME_COLUMNS)


def _round(spark, root, now=DEFAULT_NOW) -> DataFrame:
    return cut(crawl.round_outcomes(_sites(spark, root), tables.frontier(spark, root),
                                tables.captures(spark, root), now))


def _all_outcomes(spark, root) -> DataFrame:
    return cut(crawl.capture_outcomes(_sites(spark, root), tables.frontier(spark, root),
                                  tables.captures(spark, root)))


def scrape_captures(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of every valid capture; publishes outcomes, out-links and the quarantine."""
    raw = tables.captures(spark, root)
    _, quarantine = cap.split_valid(raw)
    out = _all_outcomes(spark, root)
    resolved = (out.where(F.col("outcome") == "scraped")
                .select("response_id", F.explode("links").alias("l"))
                .select("response_id", "l.pos", "l.url", "l.host", "l.path").dropDuplicates(["response_id", "pos"]))
    matched = crawl.round_links(out, _sites(spark, root))
    path = store.write_tables(spark, work_dir(spark, "scrape-captures"), {
        "quarantine": quarantine, "outcomes": out.drop("content", "links"), "links": resolved,
        "site_links": matched})
    return store.read_table(spark, path, "outcomes").select(*sc.OUTCOME_COLUMNS)


def apply_outcomes(spark: SparkSession, root: str, now=DEFAULT_NOW) -> DataFrame:
    """The frontier after recording the visits of the round at `now`."""
    return fr.apply_outcomes(tables.frontier(spark, root), _round(spark, root, now))


def update_frontier(spark: SparkSession, root: str, now=DEFAULT_NOW) -> DataFrame:
    """Visits of the round at `now` and newly linked URLs, published as a snapshot with
    the document collection; returns the frontier."""
    frontier = tables.frontier(spark, root)
    out = _round(spark, root, now)
    sites = _sites(spark, root)
    new_frontier = crawl.next_frontier(frontier, out, sites)
    new_docs, rejects = docs_op.update_documents(tables.documents(spark, root), out)
    path = crawl.publish_round(spark, work_dir(spark, "update-frontier"), new_frontier, new_docs, rejects)
    return store.read_table(spark, path, "frontier").select(*FRONTIER_COLUMNS)


def match_sites(spark: SparkSession, root: str) -> DataFrame:
    """Links of scraped captures assigned to the allow-listed site with the longest prefix."""
    return crawl.round_links(_all_outcomes(spark, root), _sites(spark, root)).select(
        "response_id", "pos", "site_id", "path")


def discover_urls(spark: SparkSession, root: str) -> DataFrame:
    """Linked URLs the frontier does not hold yet."""
    matched = crawl.round_links(_all_outcomes(spark, root), _sites(spark, root))
    return ln.discover_urls(matched, tables.frontier(spark, root))


def enqueue_links(spark: SparkSession, root: str) -> DataFrame:
    """The frontier with newly discovered URLs inserted (existing rows untouched)."""
    frontier = tables.frontier(spark, root)
    return fr.enqueue(frontier, discover_urls(spark, root))


# ---------------------------------------------------------------------- documents

def _built(spark, root) -> DataFrame:
    return docs_op.split_rejects(docs_op.build_documents(_all_outcomes(spark, root)))


def build_documents(spark: SparkSession, root: str) -> DataFrame:
    """One index document per scraped capture."""
    return _built(spark, root).select("response_id", "url_id", "doc_id", "canonical_url", "title",
                                      "description", "etag", "last_scraped", "last_updated", "source_url")


def split_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Acceptance of each built document; publishes the rejected ones with their reason."""
    built = cut(_built(spark, root))
    store.write_tables(spark, work_dir(spark, "rejects"), {
        "rejects": built.where(~F.col("accepted")).select("response_id", "url_id", "doc_id", "reason",
                                                          "source_url")})
    return built.select("response_id", "url_id", "doc_id", "accepted", "reason")


def upsert_documents(spark: SparkSession, root: str) -> DataFrame:
    """The indexed collection after whole-document upserts of every accepted document."""
    accepted = _built(spark, root).where("accepted")
    return docs_op.upsert_documents(tables.documents(spark, root), accepted).select(*docs_op.DOC_COLUMNS)


def drop_aliases(spark: SparkSession, root: str) -> DataFrame:
    """Live documents after upserts and deletion of documents stored under alias URLs."""
    out = _all_outcomes(spark, root)
    accepted = docs_op.split_rejects(docs_op.build_documents(out)).where("accepted")
    resolved = docs_op.drop_aliases(tables.documents(spark, root), accepted, out)
    return docs_op.live(resolved).select(*docs_op.DOC_COLUMNS)


def _updated_docs(spark, root):
    frontier = tables.frontier(spark, root)
    out = _all_outcomes(spark, root)
    sites = _sites(spark, root)
    new_docs, rejects = docs_op.update_documents(tables.documents(spark, root), out)
    # A capture older than its URL's last visit may still bring a document but no visit.
    checked = frontier.where("last_check_time is not null").select("url_id", F.col("last_check_time").alias("_last"))
    timely = out.join(checked, "url_id", "left").where("_last is null or fetched_at >= _last").drop("_last")
    new_frontier = crawl.assign_url_ids(crawl.next_frontier(frontier, timely, sites))
    path = crawl.publish_round(spark, work_dir(spark, "update-documents"), new_frontier, new_docs, rejects)
    return path


def update_documents(spark: SparkSession, root: str) -> DataFrame:
    """Apply every scraped capture to the collection and publish it with the frontier."""
    path = _updated_docs(spark, root)
    snap = store.read_table(spark, path, "documents")
    return docs_op.live(snap).select(*docs_op.DOC_COLUMNS, "content_cleaned")


def _reindexed(spark: SparkSession, root: str, version: int = 2) -> str:
    """Publish the collection rebuilt from every capture, also of pages that look unchanged."""
    unknown = tables.frontier(spark, root).withColumns({"etag": F.lit(None).cast("string"),
                                                        "last_modified": F.lit(None).cast("timestamp")})
    out = cut(crawl.capture_outcomes(_sites(spark, root), unknown, tables.captures(spark, root)))
    docs, rejects = docs_op.update_documents(tables.documents(spark, root), out, version)
    return store.write_tables(spark, work_dir(spark, "reindexed"), {"documents": docs, "rejects": rejects})


def reindex_documents(spark: SparkSession, root: str, version: int = 2) -> DataFrame:
    """Rebuild the document collection from stored captures after the extraction changed to
    `version`, also for pages that look unchanged, with each page's language."""
    docs = docs_op.live(store.read_table(spark, _reindexed(spark, root, version), "documents"))
    return docs.select(*docs_op.DOC_COLUMNS, "content_cleaned", *docs_op.REINDEX_COLUMNS)


def advanced_search(spark: SparkSession, root: str, language: str | None = "en") -> DataFrame:
    """Answer the logged queries with exact phrases in quotes and `site:` and `lang:` filters over
    the rebuilt collection, by default only with documents in the reader's language."""
    docs = docs_op.live(store.read_table(spark, _reindexed(spark, root), "documents"))
    index = index_store.build_positional_index(spark, docs, work_dir(spark, "search-index"))
    return advanced.advanced_search(tables.queries(spark, root), index.postings, index.positions, index.terms,
                                    index.docs, index.n_docs, index.avg_len, language)


def search_code(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents whose code samples hold each logged query most often, as it stands."""
    docs = docs_op.live(store.read_table(spark, _updated_docs(spark, root), "documents"))
    path = code_search.write_code_index(spark, docs, work_dir(spark, "code-index"))
    return code_search.search_code(spark, tables.queries(spark, root), docs, path)


def semantic_search(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents closest to each logged query by learned text vectors."""
    path = semantic.write_vector_index(spark, _index(spark, root).postings, work_dir(spark, "vectors"))
    return semantic.semantic_search(spark, tables.queries(spark, root), path)


def _page_links(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """(url of every scraped page, the links (source, target) that its latest capture holds)."""
    scraped = _all_outcomes(spark, root).where("outcome = 'scraped'")
    latest = scraped.groupBy("norm_url").agg(F.max_by("response_id", F.struct("fetched_at", "response_id")).alias("response_id"))
    links = crawl.round_links(scraped.join(latest.select("response_id"), "response_id", "left_semi"), _sites(spark, root))
    linked = links.join(latest, "response_id").select(
        F.col("norm_url").alias("source"), F.concat(F.lit("https://"), "host", "path").alias("target"))
    return latest.select(F.col("norm_url").alias("url")), linked


def rank_pages(spark: SparkSession, root: str) -> DataFrame:
    """Authority of every page and link target: how many important pages link to it."""
    return authority.rank_pages(*_page_links(spark, root))


def broken_links(spark: SparkSession, root: str) -> DataFrame:
    """Links between documentation pages whose target failed at its last visit."""
    captures = cap.with_norm_url(cap.clean_captures(tables.captures(spark, root)))
    return page_reports.broken_links(_page_links(spark, root)[1],
                                     page_reports.last_visits(captures, _urls(spark, root)))


def strip_boilerplate(spark: SparkSession, root: str, min_docs: int = 3, min_percent: float = 10) -> DataFrame:
    """The searched text of every document without the lines that many pages of its host share;
    publishes these lines."""
    docs = docs_op.live(store.read_table(spark, _updated_docs(spark, root), "documents"))
    lined = page_reports.with_host(docs).select(
        "doc_id", "host", page_reports.text_lines(F.coalesce("content_cleaned", F.lit(""))).alias("lines"))
    path = store.write_tables(spark, work_dir(spark, "boilerplate"), {
        "common_lines": page_reports.common_lines(lined, min_docs, min_percent)})
    return page_reports.strip_boilerplate(lined, store.read_table(spark, path, "common_lines"))


def query_report(spark: SparkSession, root: str) -> DataFrame:
    """How often each query was asked and how many documents answer it."""
    idx = _index(spark, root)
    return query_log.query_report(tables.queries(spark, root), idx.postings, idx.terms)


def suggest_corrections(spark: SparkSession, root: str) -> DataFrame:
    """A better wording for logged queries that no document answers as typed."""
    idx = _index(spark, root)
    report = cut(query_log.query_report(tables.queries(spark, root), idx.postings, idx.terms))
    return query_log.suggest_corrections(report, idx.postings, idx.terms)


def refresh_search_index(spark: SparkSession, root: str) -> DataFrame:
    """Update a stored index with the documents changed by all captures, without a
    full rebuild; returns the refreshed postings."""
    old = _index(spark, root)
    path = _updated_docs(spark, root)
    snap = store.read_table(spark, path, "documents")
    changed, deleted = index_store.changes_between(tables.documents(spark, root), snap)
    new = index_store.refresh_index(spark, old, changed, deleted, work_dir(spark, "search-index"))
    return index_store.postings_sorted(new.postings)


def stale_documents(spark: SparkSession, root: str) -> DataFrame:
    """Indexed documents whose URL's latest later visit failed or was not indexable."""
    docs_now = docs_op.live(store.read_table(spark, _updated_docs(spark, root), "documents"))
    return docs_op.stale_documents(docs_now, _all_outcomes(spark, root))
