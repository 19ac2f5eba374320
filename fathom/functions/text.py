"""Text analysis shared by indexing and search.

Tokens approximate Unicode word boundaries: runs of letters and marks that may
be joined by '.', ':' or an apostrophe, runs of digits that may be joined by
'.', ',', ';' or an apostrophe, and runs of underscores, all glued together.
So 'array.prototype.map', "don't", '3.14' and 'foo_bar' stay whole, while
'x-ray' and 'std::vec' split and '===' yields nothing. The possessive form keeps
the JVM regex engine from deep backtracking on very long tokens.
"""

from __future__ import annotations

import html
import re

import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Token pattern for the JVM (java.util.regex) and for Python's `regex` module.
TOKEN_PATTERN = r"(?:[\p{L}\p{M}]+(?:[.:'’][\p{L}\p{M}]+)*+|\p{N}+(?:[.,;'’]\p{N}+)*+|_+)++"
# The same tokens for engines without possessive quantifiers (DuckDB tests).
TOKEN_PATTERN_PLAIN = r"(?:[\p{L}\p{M}]+(?:[.:'’][\p{L}\p{M}]+)*|\p{N}+(?:[.,;'’]\p{N}+)*|_+)+"

_TOKEN_RE = regex.compile(TOKEN_PATTERN)


def tokens(text: Column) -> Column:
    """Array of the tokens of `text` (lower-case it first), in order; null text gives null."""
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)


def py_token_spans(text: str):
    """(start, end, token) of every token of `text`, offsets in code points."""
    return [(m.start(), m.end(), m.group(0)) for m in _TOKEN_RE.finditer(text)]


# Inline elements whose tags vanish without a break when markup is stripped.
INLINE_TAGS = ("a", "abbr", "b", "code", "em", "i", "kbd", "mark", "q", "s", "small", "span",
               "strong", "sub", "sup", "u", "var")

_COMMENT = r"<!--.*?(?:-->|\Z)"
_RAW_TEXT = r"<(script|style)\b[^>]*>.*?(?:</\1\s*>|\Z)"
# A tag ends at the first '>' outside a quoted attribute value, or at any if a quote stays open.
_REST_OF_TAG = r"""(?:[^>=]*+(?:=\s*+(?:"[^"]*+"|'[^']*+')?+[^>=]*+)*+|[^>]*)>"""
_INLINE_TAG = r"</?(?:" + "|".join(INLINE_TAGS) + r")(?=[\s/>])" + _REST_OF_TAG
_OTHER_TAG = r"</?[A-Za-z]" + _REST_OF_TAG + r"|<![^>]*>|<\?[^>]*>"

# JVM flavour of the same rules (java.util.regex; (?is) = dot-all, case-insensitive).
# Comments and raw text in one pattern: whichever begins first hides the other.
_JVM_HIDDEN = (r"(?is)<!--.*?(?:-->|\z)|<script\b[^>]*>.*?(?:</script\s*>|\z)"
               r"|<style\b[^>]*>.*?(?:</style\s*>|\z)")
_JVM_INLINE_TAG = r"(?i)</?(?:" + "|".join(INLINE_TAGS) + r")(?=[\s/>])" + _REST_OF_TAG
_JVM_OTHER_TAG = r"</?[A-Za-z]" + _REST_OF_TAG + r"|<![^>]*>|<\?[^>]*>"


def strip_markup(content: Column) -> Column:
    """Remove HTML markup on the JVM: comments and script/style text vanish, inline tags
    vanish without a break, every other tag becomes a newline. Entities stay encoded."""
    out = F.regexp_replace(content, _JVM_HIDDEN, "")
    out = F.regexp_replace(out, _JVM_INLINE_TAG, "")
    return F.regexp_replace(out, _JVM_OTHER_TAG, "\n")


# Texts held as Python strings at once; a batch of rows may have far more.
TEXTS_AT_ONCE = 256


@F.arrow_udf(T.StringType())
def _decode_trim_lower(s: pa.Array) -> pa.Array:
    """Decode HTML entities once, trim white space at both ends, lower-case."""
    return pa.concat_arrays([pa.array([None if v is None else html.unescape(v).strip().lower()
                                       for v in s.slice(at, TEXTS_AT_ONCE).to_pylist()], pa.string())
                             for at in range(0, len(s) or 1, TEXTS_AT_ONCE)])


def clean_html(content: Column) -> Column:
    """Searchable plain text of an HTML fragment: markup stripped (on the JVM), then
    entities decoded, trimmed and lower-cased in one Arrow-batched step. Empty gives ''."""
    return _decode_trim_lower(strip_markup(content))


_PY_MARKUP = re.compile("|".join([_COMMENT, _RAW_TEXT]), re.S | re.I)
_PY_INLINE = re.compile(_INLINE_TAG, re.I)
_PY_OTHER = re.compile(_OTHER_TAG)


def plain_text(content: str) -> str:
    """Text of an HTML fragment by the rules of `clean_html`, untrimmed and in its own letter case."""
    out = _PY_MARKUP.sub("", content)
    out = _PY_INLINE.sub("", out)
    out = _PY_OTHER.sub("\n", out)
    return html.unescape(out)


def py_clean_html(content: str | None) -> str | None:
    """Plain-Python twin of `clean_html`, used by tests as an independent check."""
    return None if content is None else plain_text(content).strip().lower()
