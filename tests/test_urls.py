"""Link resolution by WHATWG rules for http(s) URLs (hosts and paths are made up)."""

import pytest

from fathom.functions.urls import other_scheme_url, parse_absolute, resolve

BASE = "https://docs.test/guide/intro"


@pytest.mark.parametrize("href,want", [
    ("/api", "https://docs.test/api"),
    ("api", "https://docs.test/guide/api"),
    ("../x/./y/../z", "https://docs.test/x/z"),
    ("./", "https://docs.test/guide/"),
    ("..", "https://docs.test/"),
    ("/a/%2e%2E/b", "https://docs.test/b"),
    ("//Other.Test:443/p", "https://other.test/p"),
    ("HTTPS://Docs.Test:8443/p", "https://docs.test:8443/p"),
    ("http://docs.test:80/p", "http://docs.test/p"),
    ("\\\\evil.test\\x", "https://evil.test/x"),
    ("/a b/ä?q=ä b#f g", "https://docs.test/a%20b/%C3%A4?q=%C3%A4%20b#f%20g"),
    ("?q=1", "https://docs.test/guide/intro?q=1"),
    ("#top", "https://docs.test/guide/intro#top"),
    ("  /api\t\n ", "https://docs.test/api"),
    ("https:other", "https://docs.test/guide/other"),
    ("https://bücher.test/x", "https://xn--bcher-kva.test/x"),
    ("https://docs.test", "https://docs.test/"),
])
def test_resolution(href, want):
    assert resolve(href, parse_absolute(BASE)).href() == want


@pytest.mark.parametrize("href", ["mailto:a@docs.test", "javascript:void(0)", "https://bad host/",
                                  "https://docs.test:99999/", "https://", "data:text/plain,x"])
def test_unresolvable_or_not_crawlable(href):
    assert resolve(href, parse_absolute(BASE)) is None


def test_canonical_links_keep_other_schemes():
    assert other_scheme_url(" URN:isbn:0-395 ") == "urn:isbn:0-395"
    assert other_scheme_url("app://Host/a/../b c?q#f") == "app://Host/b%20c?q#f"
    assert other_scheme_url("file:/a/./b") == "file:///a/b"
    assert other_scheme_url("https://a.test/") is other_scheme_url("/path") is other_scheme_url("") is None
