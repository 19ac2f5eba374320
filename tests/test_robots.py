"""Robots rules: precedence, groups, escapes and missing files."""

import pytest

from fathom.operators.robots import apply_robots_rules

FILE = """﻿User-agent: OtherBot
User-agent: DocsBot  # both
Disallow: /private/
Allow: /private/open
Disallow: /*.pdf$
Disallow: /a%7eb
Disallow: /ü
Disallow: /same
Allow: /same
Disallow: /a.c

User-agent: *
Disallow: /
User-agent: docsbot
Disallow: /later
Disallow:
"""


@pytest.mark.parametrize("host,path,allowed,rule", [
    ("h", "/private/x", False, "/private/"), ("h", "/private/open/x", True, "/private/open"),
    ("h", "/x.pdf", False, "/*.pdf$"), ("h", "/x.pdfs", True, None), ("h", "/a~b", False, "/a%7eb"),
    ("h", "/%c3%bcx", False, "/ü"), ("h", "/same", True, "/same"), ("h", "/later/x", False, "/later"),
    ("h", "/Private/x", True, None), ("h", "/abc", True, None), ("h", "/", True, None),
    ("down", "/x", False, None), ("missing", "/x", True, None), ("none", "/x", True, None)])
def test_rules(verdicts, host, path, allowed, rule):
    assert verdicts[host + path] == (allowed, rule)


@pytest.fixture(scope="module")
def verdicts(spark):
    files = spark.createDataFrame([("h", 200, FILE), ("down", 503, None), ("missing", 404, None)],
                                  "host string, status int, text string")
    cases = test_rules.pytestmark[0].args[1]
    urls = spark.createDataFrame([(i, c[0] + c[1], c[0], c[1]) for i, c in enumerate(cases)],
                                 "url_id long, url string, host string, path string")
    return {r.url: (r.allowed, r.rule) for r in apply_robots_rules(urls, files).collect()}
