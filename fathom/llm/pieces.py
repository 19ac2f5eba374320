"""Encoding and decoding with a SentencePiece vocabulary.

An Aho-Corasick automaton over the pieces reports, at each position of a text, every piece that
ends there (the node's own piece and, along its output links, all shorter ones). One pass settles
from these matches how the text up to each position is segmented. In a unigram model, scores are log
probabilities and the best sum wins, which is the Viterbi segmentation. In a BPE model, scores order
merges: of the pieces that end at a position, the right one is that which merging leaves apart from
the piece before it. Characters without a piece fall back to bytes, so every text decodes to itself.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.llm.batches import Remembered, map_texts, read_documents, tokenizer_file

SPACE = "▁"
CHUNKS = re.compile(rf"{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+|\n+")
UNKNOWN_PENALTY = 10.0


class PieceCodec:
    """Encoder and decoder over a SentencePiece model file."""

    def __init__(self, path: str):
        import ahocorasick
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.automaton = ahocorasick.Automaton()
        self.bytes_of, self.byte_ids, scores = [], {}, []
        crossing = False
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.bytes_of.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                self.bytes_of.append(b"")
            else:
                self.automaton.add_word(piece, (len(piece), model.get_score(i), i))
                self.bytes_of.append(piece.replace(SPACE, " ").encode())
                scores.append(model.get_score(i))
                crossing |= CHUNKS.fullmatch(piece) is None
        self.automaton.make_automaton()
        self.unknown = min(scores) - UNKNOWN_PENALTY
        self.whole = crossing  # a piece spans two chunks: segment texts as a whole
        # Merge ranks are whole numbers, log probabilities aren't.
        self.merges = all(s == int(s) for s in scores)
        self.scores = {p: s for p, (_, s, _) in self.automaton.items()}
        self.texts = {i: p for p, (_, _, i) in self.automaton.items()} | {-1: ""}
        self.apart = Remembered(self._stay_apart)
        self.chunks = Remembered(lambda chunk: array("i", self.segment(chunk)).tobytes())

    def _stay_apart(self, pair: int) -> bool:
        """Whether merging the characters of two pieces, the best-scoring neighbours first, gives these two.
        The first one may be none; `pair` is its id plus 1, times the number of pieces, plus the second one's id."""
        left, right = divmod(pair, len(self.bytes_of))
        pieces = [self.texts[left - 1], self.texts[right]]
        parts = [c for p in pieces for c in p]
        while len(parts) > 1:
            merged = [self.scores.get(a + b, -math.inf) for a, b in zip(parts, parts[1:], strict=False)]
            best = max(merged)
            if best == -math.inf:
                break
            at = merged.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts == [p for p in pieces if p]

    def segment(self, text: str) -> list[int]:
        """Ids of the segmentation of a text."""
        return self._segment_merged(text) if self.merges else self._segment_scored(text)

    def _segment_merged(self, text: str) -> list[int]:
        start, last = list(range(-1, len(text))), [-1] * (len(text) + 1)
        apart, n = self.apart, len(self.bytes_of)
        for at, (length, _, piece) in self.automaton.iter(text):
            begin = at + 1 - length
            if apart[(last[begin] + 1) * n + piece]:
                start[at + 1], last[at + 1] = begin, piece
        return self._read_back(text, start, last)

    def _segment_scored(self, text: str) -> list[int]:
        """Ids of the best-scoring segmentation; of equal ones, that with the longest last piece."""
        best, start, last = [0.0] * (len(text) + 1), list(range(-1, len(text))), [-1] * (len(text) + 1)
        done, unknown = 0, self.unknown
        for at, (length, score, piece) in self.automaton.iter(text):
            end = at + 1
            while done < end:  # a position is first reached by its last character in bytes
                done += 1
                best[done] = best[done - 1] + unknown
            total, begin = best[end - length] + score, end - length
            if total > best[end] or total == best[end] and begin < start[end]:
                best[end], start[end], last[end] = total, begin, piece
        return self._read_back(text, start, last)

    def _read_back(self, text: str, start: list[int], last: list[int]) -> list[int]:
        """Ids from the last piece (-1: none) of each position and where it starts."""
        ids, at = [], len(text)
        while at:
            begin = start[at]
            ids += [last[at]] if last[at] >= 0 else [self.byte_ids[b] for b in reversed(text[begin:at].encode())]
            at = begin
        return ids[::-1]

    def _plain(self, text: str) -> bytes:
        text = text.replace(" ", SPACE)
        return b"".join(map(self.chunks.__getitem__, [text] if self.whole else CHUNKS.findall(text)))

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text, which is read as if a space stood before it. The character
        that stands for a space inside pieces is itself written in bytes."""
        if not text:
            return np.zeros(0, np.int32)
        mark = np.array([self.byte_ids[b] for b in SPACE.encode()], np.int32).tobytes()
        return np.frombuffer(mark.join(map(self._plain, (" " + text).split(SPACE))), np.int32)

    def decode(self, ids) -> str:
        """The text of token ids; the inverse of `encode`."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")[1:]


@lru_cache(maxsize=1)
def load_codec(path: str) -> PieceCodec:
    """The codec of a model file, kept by the process so that its next task finds it warm."""
    return PieceCodec(path)


def encode_documents(docs: DataFrame, model: str, keep=("doc_id",)) -> DataFrame:
    """`token_ids` of every text (null and empty: none) and `round_trip`, whether decoding
    them gives the text back."""
    def make():
        codec = load_codec(model)

        def compute(texts):
            texts = [t.decode() for t in texts]
            ids = [codec.encode(t) for t in texts]
            return {"token_ids": ids, "round_trip": [codec.decode(i.tolist()) == t
                                                    for i, t in zip(ids, texts, strict=True)]}
        return compute

    return map_texts(docs, make, "token_ids array<int>, round_trip boolean", keep)


def decode_documents(tokens: DataFrame, model: str, keep=("doc_id",)) -> DataFrame:
    """The texts of a table with `token_ids`; null ids give an empty text."""
    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = load_codec(model)
        for ids in batches:
            yield pd.Series([codec.decode(i) if i is not None else "" for i in ids], dtype=object)

    return tokens.select(*keep, decode("token_ids").alias("text"))


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of every document under the 32,000-piece vocabulary."""
    return encode_documents(read_documents(spark, root), tokenizer_file("piece_bpe_32k.model")).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids", "round_trip")
