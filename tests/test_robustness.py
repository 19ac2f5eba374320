"""Odd headers, links and pages never end a job or lose text; all values are made up."""

import itertools
import os
import time

import pytest
from pyspark.sql import functions as F

from fathom.functions.html import read_page
from fathom.functions.text import clean_html
from fathom.functions.urls import parse_absolute, resolve
from fathom.operators.screening import next_visit

from conftest import ts


@pytest.mark.parametrize(("href", "url"), [
    ("https:/api", "https://docs.test/api"), ("https:api", "https://docs.test/api"),
    ("https://other.test/x", "https://other.test/x"), ("\\a\\b?q=a\\b", "https://docs.test/a/b?q=a\\b"),
    ("/s?q=a\\b#c\\d", "https://docs.test/s?q=a\\b#c\\d"), ("https://faß.test/", "https://xn--fa-hia.test/"),
    ("https://docs.test:" + "9" * 5000 + "/", None), ("https://docs.test:000443/x", "https://docs.test/x"),
])
def test_link_resolution(href, url):
    found = resolve(href, parse_absolute("https://docs.test/guide"))
    assert (found and found.href()) == url


def test_long_ages_are_ignored(spark):
    ages = ["60", "0" * 40 + "86401", *("9" * n for n in (13, 20, 30, 33, 38, 45, 60))]
    rows = spark.createDataFrame([(i, ts(2026, 5, 15), {"Cache-Control": f"max-age={a}"}) for i, a in enumerate(ages)],
                                 "i int, at timestamp, h map<string,string>")
    got = {r.i: r.n for r in rows.select("i", next_visit(F.col("at"), F.col("h")).alias("n")).collect()}
    assert got == {i: ts(2026, 5, 16, 0, 0, int(i == 1)) for i in range(len(ages))}


@pytest.mark.parametrize(("page", "text"), [
    ('<p>a</p><script>x="<!--"</script><p>b</p>', "a\n\nb"), ("a<!-- <script> -->b", "ab"),
    ('<p title="x > y">a</p>', "a"), ("<b data-x='>'>a</b> b", "a b"), ('<p title="open>a</p>', "a"),
    ("<p " + "x='1' " * 5000 + ">a</p>", "a"),
])
def test_cleaning(spark, page, text):
    got = spark.createDataFrame([(page,)], "h string").select(clean_html(F.col("h")).alias("t")).first().t
    assert got == text


def test_stray_end_tags_are_read_quickly():
    began = time.monotonic()
    read_page("<i>" * 20_000 + "</b>" * 25_000)
    assert time.monotonic() - began < 2
