import os

from pyspark.sql import functions as F

from fathom.functions.text import clean_html, py_clean_html, py_token_spans, tokens
from fathom.sources import tables


def test_clean_example(spark):
    df = spark.createDataFrame([("<p> Fast <b>JOIN</b>s &amp; scans </p>",), ("",), (None,)], "c string")
    got = [r[0] for r in df.select(clean_html(F.col("c"))).collect()]
    assert got == ["fast joins & scans", "", None]


def test_clean_rules(spark):
    rows = [
        ("<p>a</p><p>b</p>", "a\n\nb"),
        ("<b>a</b>b", "ab"),
        ("x<!-- <p>hidden</p> -->y", "xy"),
        ("<script>var a = '<p>';</script>text<style>p{}</style>", "text"),
        ("&lt;div&gt;", "<div>"),
        ("<span>A</span><em>B</em><code>C</code>", "abc"),
        ("  <div> inner  space </div>  ", "inner  space"),
    ]
    df = spark.createDataFrame(rows, "c string, want string")
    for r in df.select(clean_html(F.col("c")).alias("got"), "want", "c").collect():
        assert r.got == r.want == py_clean_html(r.c)


def test_tokens_examples(spark):
    text = "array.prototype.map don't 3.14 foo_bar x-ray std::vec === 数据库 Ünïcode"
    got = spark.createDataFrame([(text,)], "t string").select(tokens(F.lower("t"))).first()[0]
    assert got == ["array.prototype.map", "don't", "3.14", "foo_bar", "x", "ray", "std", "vec",
                   "数据库", "ünïcode"]
    assert [t for _, _, t in py_token_spans(text.lower())] == got


def test_jvm_and_python_cleaning_agree(spark, data_dir):
    docs = tables.documents(spark, os.path.join(data_dir, "sf0.01"))
    rows = docs.select("content", clean_html(F.col("content")).alias("c")).collect()
    assert rows
    for r in rows:
        assert r.c == py_clean_html(r.content)


def test_texts_are_decoded_few_at_once():
    import tracemalloc

    import pyarrow as pa

    from fathom.functions import text
    texts = pa.array([f"{i} &lt;" + "X" * 5000 + "&gt; " for i in range(16 * text.TEXTS_AT_ONCE)])
    tracemalloc.start()
    decoded = text._decode_trim_lower.func(texts)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert decoded.to_pylist() == [f"{i} <" + "x" * 5000 + ">" for i in range(len(texts))]
    assert most < texts.nbytes / 3
