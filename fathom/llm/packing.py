"""Packing tokenised documents into sequences by a grouping genetic algorithm.

A solution is a set of sequences, not a list of places: crossover takes whole well-filled
sequences from one parent, drops the other parent's sequences that share a document with them, and
best-fits the displaced documents again. Islands evolve shares of the documents in parallel. The
well-filled sequences of an island's elite are final; the documents of its other sequences migrate
to new islands, where they meet those of all others, until a last round settles the rest.
"""

from __future__ import annotations

import random
import zlib
from array import array
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.llm.batches import Remembered, map_texts, read_documents, saved, tokenizer_file

CAPACITY = 2048
END = 0                  # id written after each document
ISLAND_DOCS = 4_000
POPULATION = 6
GENERATIONS = 15
MIGRATIONS = 2           # rounds in which badly filled sequences are given up
WELL_FILLED = 0.998


# Byte-level vocabularies write each byte as a letter: printable Latin-1 bytes as themselves, the
# others as the letters from U+0100 on.
BYTE_LETTERS = {b: 256 + i for i, b in enumerate((*range(33), *range(127, 161), 173))}


class WordEncoder:
    """Token ids of texts by a lower-casing tokenizer that never joins words: each word is
    encoded once."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.words = Remembered(self._word)

    def _word(self, word: bytes) -> bytes:
        # A full stop or comma after a letter is a token of its own.
        if len(word) > 1 and word[-1:] in b".," and word[-2:-1].isalpha():
            return self.words[word[:-1]] + self.words[word[-1:]]
        text = word.decode()
        lower = text.lower()
        if text.isalpha() and lower.isalpha() and "Σ" not in text and is_normalized("NFC", text):
            # Plain letters need no normalising or splitting but for their case.
            letters = lower.encode().decode("latin-1").translate(BYTE_LETTERS)
            return array("I", [t.id for t in self.model.tokenize(letters)]).tobytes()
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def encode(self, text: bytes) -> bytes:
        """Ids as little-endian unsigned 32-bit numbers."""
        return b"".join(map(self.words.__getitem__, text.split()))


@lru_cache(maxsize=1)
def load_encoder(path: str) -> WordEncoder:
    """The encoder of a tokenizer file, kept by the process for its next task."""
    return WordEncoder(path)


def cut_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, keep=("doc_id",)) -> DataFrame:
    """Documents as token pieces: `piece` (from 0), `start`, `length`, `ids_crc32` and the token `ids`. Only
    documents longer than `capacity` have several. A null or empty text is its end token alone."""
    def make():
        encoder = load_encoder(tokenizer)

        def pieces(text):
            ids = encoder.encode(text) + array("I", [END]).tobytes()
            return [{"piece": i, "start": i * capacity, "length": len(part) // 4, "ids_crc32": zlib.crc32(part),
                     "ids": np.frombuffer(part, np.int32)}
                    for i, part in enumerate(ids[at:at + 4 * capacity] for at in range(0, len(ids), 4 * capacity))]
        return lambda texts: {"pieces": [pieces(t) for t in texts]}

    return map_texts(docs, make, "pieces array<struct<piece:int,start:bigint,length:bigint,ids_crc32:bigint,ids:array<int>>>",
                     keep).selectExpr(*[f"`{c}`" for c in keep], "inline(pieces)")


class Gaps:
    """Open sequences by free space; the tightest one that fits is found in a bit mask."""

    def __init__(self, bins: list[list[int]], sizes: list[int], capacity: int):
        self.bins, self.sizes, self.capacity = bins, sizes, capacity
        self.mask, self.by_gap = 0, [[] for _ in range(capacity + 1)]
        for b in bins:
            self._open(b, capacity - sum(sizes[i] for i in b))

    def _open(self, b: list[int], gap: int) -> None:
        self.by_gap[gap].append(b)
        self.mask |= 1 << gap

    def best_fit(self, items: list[int]) -> list[list[int]]:
        """Place the items, longest first, each where it leaves the least space."""
        for i in sorted(items, key=self.sizes.__getitem__, reverse=True):
            size = self.sizes[i]
            fitting = self.mask >> size
            if fitting:
                gap = (fitting & -fitting).bit_length() - 1 + size
                b = self.by_gap[gap].pop()
                if not self.by_gap[gap]:
                    self.mask ^= 1 << gap
            else:
                b, gap = [], self.capacity
                self.bins.append(b)
            b.append(i)
            self._open(b, gap - size)
        return self.bins


def _filled(b: list[int], sizes: list[int]) -> int:
    return sum(map(sizes.__getitem__, b))


def crossover(one: list[list[int]], other: list[list[int]], sizes: list[int], capacity: int,
              rng: random.Random) -> list[list[int]]:
    """A child with the best-filled sequences of `one` and what is left of `other`."""
    ranked = sorted(one, key=lambda b: _filled(b, sizes), reverse=True)
    injected = ranked[:max(1, int(len(ranked) * rng.uniform(0.3, 0.9)))]
    taken = {i for b in injected for i in b}
    kept, displaced = [list(b) for b in injected], []
    for b in other:
        if taken.isdisjoint(b) and _filled(b, sizes) >= 0.97 * capacity:
            kept.append(list(b))
        else:
            displaced += [i for i in b if i not in taken]
    # A little disorder among the displaced lets other combinations meet.
    rng.shuffle(displaced)
    late = displaced[:len(displaced) // 4]
    bins = Gaps(kept, sizes, capacity).best_fit(displaced[len(late):])
    return Gaps(bins, sizes, capacity).best_fit(late)


def evolve(sizes: list[int], capacity: int = CAPACITY, seed: int = 0) -> list[list[int]]:
    """Sequences (lists of places in `sizes`) that hold every document once."""
    rng, everyone = random.Random(seed), range(len(sizes))
    least = -(-sum(sizes) // capacity)

    def fitness(bins):
        return -len(bins), sum(_filled(b, sizes) ** 2 for b in bins)

    population = [Gaps([], sizes, capacity).best_fit(list(everyone))]
    while len(population) < POPULATION and len(population[0]) > least:
        late = set(rng.sample(everyone, len(sizes) // 4))
        first = Gaps([], sizes, capacity).best_fit([i for i in everyone if i not in late])
        population.append(Gaps(first, sizes, capacity).best_fit(list(late)))
    population.sort(key=fitness, reverse=True)
    for _ in range(GENERATIONS):
        if len(population[0]) <= least:
            break
        one, other = rng.sample(population, 2)
        population[-1] = crossover(*sorted((one, other), key=fitness, reverse=True), sizes, capacity, rng)
        population.sort(key=fitness, reverse=True)
    return population[0]


def pack(pieces: DataFrame, capacity: int = CAPACITY, island_docs: int = ISLAND_DOCS) -> DataFrame:
    """`pieces` with `sequence_id` and `offset`, their place in a sequence of at most `capacity`
    tokens. Every row with a `length` from 1 to `capacity` gets one; repeated rows count each."""
    items = saved(pieces.withColumn("item", F.monotonically_increasing_id()), "pieces")
    full = items.where(F.col("length") >= capacity).withColumns(
        {"sequence_id": F.col("item"), "offset": F.lit(0).cast("long")})
    short = items.where(F.col("length") < capacity)
    # Only lengths take part in the search for places.
    done, rest = [], short.select("item", "length")
    schema = full.select("item", "length", "sequence_id", "offset").schema

    def settle(last: bool, turn: int):
        def run(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
            table = table.drop(["island"]).sort_by("item")
            sizes, item = table.column("length").to_pylist(), table.column("item").to_numpy()
            sequence, offset = np.full(len(sizes), -1), np.zeros(len(sizes), np.int64)
            for b in evolve(sizes, capacity, turn):
                if last or _filled(b, sizes) >= WELL_FILLED * capacity:
                    at = 0
                    for i in sorted(b):
                        sequence[i], offset[i] = item[min(b)], at
                        at += sizes[i]
            return table.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))
        return run

    for turn in range(MIGRATIONS + 1):
        islands = max(1, round(rest.count() / island_docs))
        dealt = rest.withColumn("island", F.pmod(F.hash("item", F.lit(turn)), F.lit(islands)))
        packed = saved(dealt.groupBy("island").applyInArrow(settle(turn == MIGRATIONS, turn), schema), "packed")
        done.append(packed.where("sequence_id >= 0"))
        rest = packed.where("sequence_id < 0").drop("sequence_id", "offset")
    places = done[0]
    for more in done[1:]:
        places = places.unionByName(more)
    return full.unionByName(short.join(places.drop("length"), "item")).drop("item")


def pack_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Tokenise the documents and pack them: (doc_id, piece, start, length, ids_crc32, ids,
    sequence_id, offset). The `ids` of a sequence's pieces, in order of `offset`, are its tokens."""
    return pack(cut_pieces(docs, tokenizer))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in training sequences of 2,048 tokens."""
    return pack_documents(read_documents(spark, root), tokenizer_file("word_bpe_49k.json")).drop("ids")
