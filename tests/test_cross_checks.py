"""The HTML reader and the cleaning rules agree with independent html.parser versions
on every stored page and captured body of the test tables."""

import html
import os
from html.parser import HTMLParser

import duckdb
import pytest

from fathom.functions import html as H
from fathom.functions.text import INLINE_TAGS, py_clean_html


class Stripper(HTMLParser):
    """Markup removal written against the standard library parser."""

    def __init__(self):
        super().__init__(convert_charrefs=False)
        self.out, self.skip = [], 0

    def _tag(self, tag):
        self.out.append("" if tag in INLINE_TAGS else "\n")

    def handle_starttag(self, tag, attrs):
        self.skip += tag in ("script", "style")
        self._tag(tag)

    def handle_startendtag(self, tag, attrs):
        self._tag(tag)

    def handle_endtag(self, tag):
        if tag in ("script", "style"):
            self.skip = max(0, self.skip - 1)
        self._tag(tag)

    def handle_data(self, data):
        if not self.skip:
            self.out.append(data)

    def handle_entityref(self, name):
        if not self.skip:
            self.out.append(f"&{name};")

    def handle_charref(self, name):
        if not self.skip:
            self.out.append(f"&#{name};")

    def handle_decl(self, decl):
        self.out.append("\n")

    def handle_pi(self, data):
        self.out.append("\n")


class Facts(HTMLParser):
    """First title / metas / canonical and the followable links, via html.parser."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.title, self.in_title, self.parts, self.metas = None, False, [], {}
        self.canon, self.hrefs = None, []

    def handle_starttag(self, tag, attrs):
        a = {}
        for k, v in attrs:
            a.setdefault(k, v if v is not None else "")
        if tag == "meta" and a.get("name") in ("title", "description", "robots"):
            self.metas.setdefault(a["name"], a.get("content"))
        if tag == "link" and self.canon is None and a.get("rel") == "canonical" and (a.get("href") or "").strip():
            self.canon = a["href"].strip()
        if tag == "a":
            href, rel = (a.get("href") or "").strip(), a.get("rel")
            nofollow = rel is not None and "nofollow" in [r.lower() for r in rel.split()]
            if href and not nofollow and href not in self.hrefs:
                self.hrefs.append(href)
        if tag == "title" and self.title is None:
            self.in_title = True

    def handle_endtag(self, tag):
        if tag == "title" and self.in_title:
            self.in_title, self.title = False, "".join(self.parts)

    def handle_data(self, data):
        if self.in_title:
            self.parts.append(data)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cleaning_matches_stdlib_parser(data_dir, folder):
    rows = duckdb.sql(f"SELECT content FROM '{os.path.join(data_dir, folder)}/indexed_pages.parquet'").fetchall()
    assert rows
    for (content,) in rows:
        if content is None:
            continue
        s = Stripper()
        s.feed(content)
        s.close()
        assert py_clean_html(content) == html.unescape("".join(s.out)).strip().lower()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_page_facts_match_stdlib_parser(data_dir, folder):
    rows = duckdb.sql(f"SELECT body FROM '{os.path.join(data_dir, folder)}/http_responses.parquet' "
                      "WHERE body IS NOT NULL").fetchall()
    assert rows
    for (body,) in rows:
        f = H.read_page(body)
        p = Facts()
        p.feed(body)
        p.close()
        assert (f.title, f.meta_title, f.description, f.robots, f.canonical_href, f.hrefs) == \
            (p.title, p.metas.get("title"), p.metas.get("description"), p.metas.get("robots"), p.canon, p.hrefs)
