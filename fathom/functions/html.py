"""Tolerant one-pass HTML reader for the page-extraction stage.

The reader scans the raw page once and collects every fact the crawler needs:
title, description, robots meta, canonical link, the main-content region and
the anchors. It follows the forgiving rules browsers and common HTML parsers
use: tag and attribute names are case-insensitive, the first of a repeated
attribute wins, unclosed elements close at the end of input, comments and the
text of script and style hold no elements, title and textarea hold only text,
and entities in text and attribute values are decoded. The DOM is never built:
elements are tracked on an open-element stack only as far as needed to know
where the content region ends.
"""

from __future__ import annotations

import html
import re
from collections import Counter

VOID = frozenset("area base basefont bgsound br col command embed frame hr image img input isindex "
                 "keygen link meta param source track wbr".split())
CODE = ("pre", "code")
RAW_TEXT = frozenset(("script", "style"))
ESCAPABLE_RAW_TEXT = frozenset(("title", "textarea"))

# Opening the key element closes the listed elements while they are the current one.
_P_CLOSERS = ("address article aside blockquote details dialog div dl fieldset figcaption figure "
              "footer form h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav ol p pre section table ul")
IMPLIED_CLOSE = {t: frozenset(("p",)) for t in _P_CLOSERS.split()}
IMPLIED_CLOSE.update({
    "li": frozenset(("li",)),
    "dt": frozenset(("dt", "dd")),
    "dd": frozenset(("dt", "dd")),
    "tr": frozenset(("tr", "th", "td")),
    "th": frozenset(("th", "td")),
    "td": frozenset(("th", "td")),
    "tbody": frozenset(("thead", "tbody", "tr", "th", "td")),
    "tfoot": frozenset(("thead", "tbody", "tr", "th", "td")),
    "option": frozenset(("option",)),
    "optgroup": frozenset(("optgroup", "option")),
    "body": frozenset(("head",)),
})

_START = re.compile(r"<([A-Za-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.S)
_START_LOOSE = re.compile(r"<([A-Za-z][^\s/>]*)([^>]*)>", re.S)
_END = re.compile(r"</([A-Za-z][^\s/>]*)[^>]*>", re.S)
_ATTR = re.compile(r"([^\s\"'>/=][^\s\"'>=]*)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]*)))?", re.S)
_WS = re.compile(r"\s+")


def _attrs(raw: str) -> dict[str, str]:
    out: dict[str, str] = {}
    for m in _ATTR.finditer(raw):
        name = m.group(1).lower()
        if name in out:
            continue
        val = m.group(2) if m.group(2) is not None else m.group(3) if m.group(3) is not None else m.group(4)
        out[name] = html.unescape(val) if val else ""
    return out


def _raw_text_end(text: str, pos: int, name: str) -> tuple[int, int]:
    """(end of the raw text, position after the closing tag) for an element opened at `pos`."""
    pat = re.compile(r"</" + name + r"(?=[\s/>])[^>]*>", re.I)
    m = pat.search(text, pos)
    if m is None:
        return len(text), len(text)
    return m.start(), m.end()


class PageFacts:
    __slots__ = ("title", "meta_title", "description", "robots", "canonical_href", "hrefs",
                 "region", "region_start", "region_end", "texts", "lang", "code")

    def __init__(self):
        self.title = None            # text of the first <title>, or None when there is none
        self.meta_title = None       # content of the first <meta name="title"> (None if absent)
        self.description = None      # content of the first <meta name="description">
        self.robots = None           # content of the first <meta name="robots">
        self.canonical_href = None   # first non-blank <link rel="canonical"> href, trimmed
        self.hrefs = []              # distinct trimmed followable <a href>, in order
        self.region = None
        self.region_start = None
        self.region_end = None
        self.texts = []              # (offset, decoded text) of text outside script/style
        self.lang = None             # lang attribute of the first <html> ('' if it has none)
        self.code = []               # [start, end] of the outermost <pre> and <code> elements

    def region_html(self, page: str) -> str | None:
        if self.region is None:
            return None
        return page[self.region_start:self.region_end]

    def region_text(self) -> str | None:
        if self.region is None:
            return None
        parts = [t for off, t in self.texts if self.region_start <= off < self.region_end]
        return _WS.sub(" ", "".join(parts)).strip()


def read_page(page: str) -> PageFacts:
    """Scan `page` once and return its facts."""
    facts = PageFacts()
    stack: list[list] = []        # [name, start offset, role-of-candidate or None]
    meta_seen = {"title": False, "description": False, "robots": False}
    found = {"main": None, "role_main": None, "body": None}   # [start, end] when found
    open_names = Counter()        # elements on the stack by name: most stray end tags need no search
    seen_hrefs = set()
    n = len(page)
    pos = 0

    def close_top(end: int):
        el = stack.pop()
        open_names[el[0]] -= 1
        if el[2] is not None:
            found[el[2]][1] = end
        if el[0] in CODE and not any(open_names[c] for c in CODE):
            facts.code[-1][1] = end

    def text(off: int, raw: str):
        if raw:
            facts.texts.append((off, html.unescape(raw) if "&" in raw else raw))

    while pos < n:
        lt = page.find("<", pos)
        if lt == -1:
            text(pos, page[pos:])
            break
        if lt > pos:
            text(pos, page[pos:lt])
        nxt = page[lt + 1:lt + 2]
        if page.startswith("<!--", lt):
            e = page.find("-->", lt + 4)
            pos = n if e == -1 else e + 3
            continue
        if nxt in ("!", "?"):
            e = page.find(">", lt + 2)
            pos = n if e == -1 else e + 1
            continue
        if nxt == "/":
            m = _END.match(page, lt)
            if m is None:
                if page[lt + 2:lt + 3].isalpha():
                    break            # unterminated end tag at the end of input
                e = page.find(">", lt + 2)
                if e == -1:
                    text(lt, page[lt:])
                    break
                pos = e + 1
                continue
            name = m.group(1).lower()
            for k in range(len(stack) - 1 if open_names[name] else -1, -1, -1):
                if stack[k][0] == name:
                    while len(stack) > k + 1:
                        close_top(lt)
                    close_top(m.end())
                    break
            pos = m.end()
            continue
        if nxt.isalpha():
            m = _START.match(page, lt) or _START_LOOSE.match(page, lt)
            if m is None:
                break                # unterminated tag at the end of input is dropped
            name = m.group(1).lower()
            attrs = _attrs(m.group(2))
            closes = IMPLIED_CLOSE.get(name)
            if closes:
                while stack and stack[-1][0] in closes:
                    close_top(lt)
            role = None
            if name == "main" and "hidden" not in attrs and found["main"] is None:
                role = "main"
            elif attrs.get("role") == "main" and found["role_main"] is None:
                role = "role_main"
            elif name == "body" and found["body"] is None:
                role = "body"
            if role is not None:
                found[role] = [lt, None]
            if name == "meta":
                key = attrs.get("name")
                if key in meta_seen and not meta_seen[key]:
                    meta_seen[key] = True
                    value = attrs.get("content")
                    if key == "title":
                        facts.meta_title = value
                    elif key == "description":
                        facts.description = value
                    else:
                        facts.robots = value
            elif name == "link":
                if facts.canonical_href is None and attrs.get("rel") == "canonical":
                    href = (attrs.get("href") or "").strip()
                    if href:
                        facts.canonical_href = href
            elif name == "a":
                href = (attrs.get("href") or "").strip()
                rel = attrs.get("rel")
                nofollow = rel is not None and "nofollow" in (r.lower() for r in rel.split())
                if href and not nofollow and href not in seen_hrefs:
                    seen_hrefs.add(href)
                    facts.hrefs.append(href)
            elif name == "html" and facts.lang is None:
                facts.lang = attrs.get("lang", "")
            elif name in CODE and not any(open_names[c] for c in CODE):
                facts.code.append([lt, n])
            pos = m.end()
            if name in VOID:
                if role is not None:
                    found[role][1] = pos
                continue
            stack.append([name, lt, role])
            open_names[name] += 1
            if name in RAW_TEXT or name in ESCAPABLE_RAW_TEXT:
                body_end, after = _raw_text_end(page, pos, name)
                if name in ESCAPABLE_RAW_TEXT:
                    text(pos, page[pos:body_end])
                    if name == "title" and facts.title is None:
                        raw = page[pos:body_end]
                        facts.title = html.unescape(raw) if "&" in raw else raw
                close_top(after)
                pos = after
            continue
        text(lt, "<")
        pos = lt + 1

    while stack:
        close_top(n)
    for role in ("main", "role_main", "body"):
        if found[role] is not None:
            facts.region = role
            facts.region_start, facts.region_end = found[role]
            break
    return facts


def clean(value: str | None) -> str | None:
    """Trimmed value, or None when absent or blank."""
    if value is None:
        return None
    value = value.strip()
    return value or None


def primary_language(value: str | None) -> str | None:
    """Primary part of a language tag, lower-case ('en' for 'en-US'); None when blank."""
    return clean(value.strip().lower().split("-", 1)[0]) if value else None


def page_title(f: PageFacts) -> str | None:
    return clean(f.title) or clean(f.meta_title)


def robots_flags(value: str | None) -> tuple[bool, bool]:
    """(noindex, nofollow) of a robots directive: comma-separated, trimmed, case-folded,
    exact tokens only."""
    if not value:
        return False, False
    tokens = {t.strip().lower() for t in value.split(",")}
    return "noindex" in tokens, "nofollow" in tokens
