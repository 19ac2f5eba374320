"""Secret scan: credential patterns plus random strings exposed by a tokenizer.

A byte-pair vocabulary spends few tokens on words and identifiers and many on random
strings, so a low number of characters per token marks text that nobody would write by
hand. Digests, UUIDs, numbers and identifiers made of words are excluded.
"""

from __future__ import annotations

import base64
import re
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.llm.batches import map_texts, packed, read_documents, tokenizer_file, unpacked

KINDS = ("assign", "access", "hex", "random")
KEYWORDS = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
ASSIGN = re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE)
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
HEX = re.compile(rb"(?<![0-9a-f])[0-9a-f]{24,}")
CANDIDATE = re.compile(rb"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}")

# Lengths in hex digits of MD5, SHA-1, SHA-224, SHA-256, SHA-384 and SHA-512 digests.
DIGEST_LENGTHS = frozenset({32, 40, 56, 64, 96, 128})
UUID = re.compile(rb"[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}")
ALL_HEX = re.compile(rb"[0-9a-f]+|[0-9A-F]+")
# Words in camel case and numbers, joined by separators; a number stands alone or behind a word.
IDENTIFIER = re.compile(rb"([A-Za-z]*[0-9]{0,8}([/+_-]|$))+")
WORD = re.compile(rb"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
MIN_WORD_CHARS = 3                     # per token of each word, and per word of an identifier

# Split pattern of the byte-level vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MAX_CHARS_PER_TOKEN = 2.0

_HEX_CLASS = bytes(49 if c in b"0123456789abcdef" else 48 for c in range(256))


@lru_cache(maxsize=1)
def load_encoding(path: str):
    """The tiktoken encoding of a rank file."""
    import tiktoken

    with open(path, "rb") as f:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, f)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def is_known(text: bytes) -> bool:
    """True for digests, UUIDs and numbers, which are no secrets by themselves."""
    text = text.rstrip(b"=")
    return bool((len(text) in DIGEST_LENGTHS and ALL_HEX.fullmatch(text)) or UUID.fullmatch(text) or text.isdigit())


def is_identifier(text: bytes, encoding) -> bool:
    """True for words joined by separators or camel case, when each takes few tokens."""
    text = text.rstrip(b"=")
    if not IDENTIFIER.fullmatch(text):
        return False
    words = WORD.findall(text)
    return sum(map(len, words)) >= MIN_WORD_CHARS * len(words) and all(
        len(encoding.encode_ordinary(w.decode().lower())) <= max(1, len(w) // MIN_WORD_CHARS) for w in words)


def find_secrets(text: bytes, encoding, max_ratio: float = MAX_CHARS_PER_TOKEN) -> list[tuple[int, int, int]]:
    """Spans (start, end, index into KINDS) in bytes, sorted; a random string inside a pattern
    match is reported as the pattern only."""
    found = []
    low = text.lower()
    if any(k in low for k in KEYWORDS):
        found += [(m.start(), m.end(), 0) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if b"AKIA" in text:
        found += [(m.start(), m.end(), 1) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    if b"1" * 24 in text.translate(_HEX_CLASS):
        found += [(m.start(), m.end(), 2) for m in HEX.finditer(text)]
    if max(map(len, text.split()), default=0) >= 20:
        known, at, reach = sorted(found), 0, 0
        for m in CANDIDATE.finditer(text):
            while at < len(known) and known[at][0] <= m.start():
                reach, at = max(reach, known[at][1]), at + 1
            if (m.end() > reach and not is_known(m[0])
                    and len(m[0]) <= max_ratio * len(encoding.encode_ordinary(m[0].decode()))
                    and not is_identifier(m[0], encoding)):
                found.append((m.start(), m.end(), 3))
    return sorted(found, key=lambda x: (x[0], x[2]))


def in_code_points(text: bytes, spans: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """The spans of `find_secrets` as positions in code points."""
    if text.isascii() or not spans:
        return spans
    at, seen, where = 0, 0, {}
    for byte in sorted({x for s, e, _ in spans for x in (s, e)}):
        seen += len(text[at:byte].decode())
        at, where[byte] = byte, seen
    return [(where[s], where[e], k) for s, e, k in spans]


def scan_secrets(docs: DataFrame, vocabulary: str, keep=("doc_id",)) -> DataFrame:
    """Every secret of every text: `secrets`, an array of (kind, start, end) in code points
    with end exclusive, ordered by start. Null and empty texts have none."""
    def make():
        encoding = load_encoding(vocabulary)

        def compute(texts):
            return {"secrets": [[{"kind": KINDS[k], "start": s, "end": e}
                                 for s, e, k in in_code_points(t, find_secrets(t, encoding))] for t in texts]}
        return compute

    return map_texts(docs, make, "secrets array<struct<kind:string,start:int,end:int>>", keep)


def redact_secrets(docs: DataFrame, vocabulary: str, mask: str = "[secret]") -> DataFrame:
    """The documents with each secret in `text` replaced by `mask`; all columns stay, and
    `n_chars`, where present, is recounted. Texts without a secret are unchanged."""
    def make():
        encoding = load_encoding(vocabulary)

        def clean(text):
            out, at = [], 0
            for s, e, _ in find_secrets(text, encoding):
                if e > at:
                    out += [text[at:s], mask.encode()] if s >= at else []
                    at = e
            return b"".join([*out, text[at:]]).decode()
        return lambda texts: {"redacted": [clean(t) for t in texts]}

    return unpacked(map_texts(packed(docs), make, "redacted string", ("row",)), "redacted", docs.columns)


def secret_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: counts of each credential pattern, a digest of the pattern matches, and
    all spans including random strings, written kind:start:end and joined by commas."""
    found = scan_secrets(read_documents(spark, root), tokenizer_file("byte_bpe_50k.tiktoken"))

    def count(kind):
        return F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long")

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    patterns = F.filter("secrets", lambda s: s.kind != "random")
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
                        count("hex").alias("n_hex"), F.sha2(joined(patterns), 256).alias("base_sha256"),
                        joined(F.col("secrets")).alias("spans"), count("random").alias("n_random"))
