"""Context-triggered piecewise fingerprints of documents.

A rolling hash over the last seven bytes marks chunk boundaries wherever it hits a value that
depends only on the content, so an edit changes the chunks around it and no others. Every chunk
becomes one character of a signature. A fingerprint `size:signature:signature` holds the
signatures for a block size and its double; two fingerprints are compared by edit distance where
they have a block size in common.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fathom.llm.batches import map_texts

ALPHABET = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)
WINDOW = 7
MIN_BLOCK = 3
TARGET = 64       # the block size is chosen so that a signature has about 32 to 64 characters
COMMON = 4        # characters in a row that two signatures must share to be alike at all

_WEIGHTS = np.array([pow(0x01000193, i, 1 << 32) for i in range(WINDOW)], np.uint32)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint32(16))) * np.uint32(0x7FEB352D)
    x = (x ^ (x >> np.uint32(15))) * np.uint32(0x846CA68B)
    return x ^ (x >> np.uint32(16))


def _signature(rolling: np.ndarray, block: int) -> str:
    """One character per chunk; a chunk ends where the rolling hash triggers."""
    ends = np.flatnonzero(rolling % np.uint32(block) == block - 1) + 1
    starts = np.concatenate([[0], ends[ends < len(rolling)]])
    chunks = _mix(np.add.reduceat(_mix(rolling), starts, dtype=np.uint32))
    return ALPHABET[chunks & np.uint32(63)].tobytes().decode()


def fingerprint(text: bytes) -> str:
    """The fingerprint of a text in UTF-8; an empty text has `3::`. Equal texts have equal ones."""
    if not text:
        return f"{MIN_BLOCK}::"
    data = np.frombuffer(text, np.uint8).astype(np.uint32) + np.uint32(1)
    rolling = data * _WEIGHTS[0]
    for back in range(1, min(WINDOW, len(data))):
        rolling[back:] += data[:-back] * _WEIGHTS[back]
    rolling = _mix(rolling)
    block = MIN_BLOCK
    while block * TARGET < len(data):
        block *= 2
    first = _signature(rolling, block)
    while len(first) < TARGET // 2 and block > MIN_BLOCK:
        block //= 2
        first = _signature(rolling, block)
    return f"{block}:{first}:{_signature(rolling, 2 * block)}"


def _alike(a: str, b: str) -> float:
    """1 less the share of characters to insert and delete; 0 without a common run."""
    if a == b:
        return 1.0
    run = min(COMMON, len(a), len(b))
    if not run or {a[i:i + run] for i in range(len(a) - run + 1)}.isdisjoint(
            b[i:i + run] for i in range(len(b) - run + 1)):
        return 0.0
    # Longest common subsequence, all of `a` at once in the bits of one integer.
    where: dict[str, int] = {}
    for i, c in enumerate(a):
        where[c] = where.get(c, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for c in b:
        hit = row & where.get(c, 0)
        row = (row + hit | row - hit) & full
    return 2 * (len(a) - row.bit_count()) / (len(a) + len(b))


def likeness(one: str, other: str) -> float:
    """Likeness (0 to 1) of two fingerprints; 0 if their block sizes have nothing in common."""
    if one == other:
        return 1.0
    size, *a = one.split(":")
    size2, *b = other.split(":")
    size, size2 = int(size), int(size2)
    if size == size2:
        return max(_alike(a[0], b[0]), _alike(a[1], b[1]) if a[1] and b[1] else 0.0)
    if size == 2 * size2:
        return _alike(a[0], b[1])
    return _alike(a[1], b[0]) if 2 * size == size2 else 0.0


def fingerprint_documents(docs: DataFrame, keep=("doc_id",)) -> DataFrame:
    """`fingerprint` of every text; null counts as empty."""
    return map_texts(docs, lambda: lambda texts: {"fingerprint": [fingerprint(t) for t in texts]},
                     "fingerprint string", keep)


def fingerprint_likeness(one: Column, other: Column) -> Column:
    """Column form of `likeness`; null if a side is null."""
    def compare(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([None if x is None or y is None else likeness(x, y)
                          for x, y in zip(a, b, strict=True)], dtype=float)
    return F.pandas_udf(compare, "double")(one, other)
