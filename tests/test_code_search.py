"""Code search against a literal scan of all samples."""

import os

import regex

from fathom.functions.text import plain_text
from fathom.operators import code_search
from fathom.plans import store

DOCS = "doc_id string, canonical_url string, title string, content string"


def plain_matches(query, sample):
    """Places where `query` stands without cutting a word or a run of one character."""
    word = regex.compile(r"[\p{L}\p{M}\p{Nd}_]")

    def joined(a, b):
        return a == b or bool(word.match(a) and word.match(b))
    return sum(sample.startswith(query, i) and not (i and joined(sample[i - 1], query[0]))
               and not (i + len(query) < len(sample) and joined(query[-1], sample[i + len(query)]))
               for i in range(len(sample)))


SAMPLES = ["a === b == c", "json.on on", "x std::vec std::", "a?.b ?. \\Eq \\Q", "<<>> aXaXa aba ba", "é_1 é", "f(x)  {\n\treturn 1 }",
           "$x [a-z]* 100% '' \"q\"", "😀=😀 😀😀"]
QUERIES = ["===", "==", "on", "std::", "?.", "\\E", "\\Q", "Xa", "aXa", "é", "x", " f(x) {  return 1 ", "[a-z]*", "''", "😀", "", " ", None,
           "aba", "a", "return", "absent", "b ==", "STD::"]


def test_literal_matches(spark, scratch):
    rows = [(f"d{i}", f"https://a.test/{i}", f"t{i}", "<p>on ===</p><pre>" + s.replace("&", "&amp;").replace("<", "&lt;") + "</pre>")
            for i, s in enumerate(SAMPLES)]
    rows += [("e", "u", "t", "<code>on</code> on <pre>on <code>on</code> <b>o</b>n</pre><CODE>on"), ("f", "u", None, ""), ("g", "u", None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    path = code_search.write_code_index(spark, docs, os.path.join(scratch, "code"))
    asked = spark.createDataFrame(list(enumerate(QUERIES)), "query_id long, q string")
    got = {(r.query_id, r.doc_id): r.matches for r in code_search.search_code(spark, asked, docs, path, 100).collect()}
    texts = {f"d{i}": [" ".join(s.split())] for i, s in enumerate(SAMPLES)} | {"e": ["on", "on on on", "on"]}
    expected = {}
    for i, q in enumerate(QUERIES):
        q = " ".join((q or "").split())
        for doc, samples in texts.items():
            if q and (n := sum(plain_matches(q, s) for s in samples)):
                expected[i, doc] = n
    assert got == expected and got[2, "e"] == 5


def test_ranks_and_empty_index(spark, scratch):
    docs = spark.createDataFrame([(str(i), "u", "t", "<pre>" + "go " * (i % 4) + "</pre>") for i in range(9)], DOCS)
    path = code_search.write_code_index(spark, docs, os.path.join(scratch, "code"))
    asked = spark.createDataFrame([(1, "go"), (2, " go")], "query_id long, q string")
    rows = sorted(code_search.search_code(spark, asked, docs, path, 3).collect())
    assert [(r.query_id, r.rank, r.doc_id, r.matches) for r in rows] == [
        (q, rank, doc, n) for q in (1, 2) for rank, doc, n in ((1, "3", 3), (2, "7", 3), (3, "2", 2))]
    empty = code_search.write_code_index(spark, docs.limit(0), os.path.join(scratch, "none"))
    assert code_search.search_code(spark, asked, docs, empty).count() == 0
    assert store.read_table(spark, path, "samples").count() == 6
    assert plain_text("<b>A</b>&lt;") == "A<"
