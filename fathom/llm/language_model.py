"""Language-model scores by a hashed maximum-entropy model.

Every word of the training text is a leaf of a binary tree of classes, and its probability is
that of all decisions on the way to it. Each decision is a maximum-entropy model of its own: the
logarithmic odds by word counts plus a sum of feature weights. Features are the words at distances
1 to 4 (skips) and the pair of the last two words, hashed together with the decision.

Common words, whose number is bounded, have leaves by a Huffman code, which every task holds. Rare
words share one leaf of it, below which the bits of their hashes decide. The number of these levels
grows with the number of rare words, so most have a leaf of their own; those that meet in one have
their smoothed share of its tokens, as has one unknown word, so all probabilities add up to 1.

The weights are partitioned by the last word: each part learns from all training tokens
that follow its words, then scores all tokens that do. The number of parts grows with the tokens to
be scored, and no task holds the weights of another part.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from fathom.llm.batches import read_documents, saved

HISTORY = 4
RARE = 1 << 31                         # word numbers from here on are hashes of rare words
BEFORE = RARE - 1                      # stands for the words before a text
MAX_COMMON = 300_000                   # words whose counts every task may hold
PART_TOKENS = 8_000_000                # tokens of one part of the weights
ROW_BITS = 20                          # each part has 2 ** ROW_BITS weights for each kind of feature
BLOCK_TOKENS = 1 << 20                 # tokens that travel together
BATCH_TOKENS = 1 << 16
SLICE = 1 << 12                        # tokens whose decisions are worked out at a time
RATE = 0.3
SMOOTHING = 0.1

END_WORD = xxhash.xxh3_64_intdigest(b"\n")


def word_hashes(text: bytes) -> np.ndarray:
    """64-bit hashes of the lower-case words of a text and of its end."""
    words = text.lower().split()
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    return np.append(h, np.uint64(END_WORD)).view(np.int64)


@dataclass
class Vocabulary:
    """Common words (sorted hashes) with their counts and numbers, the most frequent first."""
    words: np.ndarray
    counts: np.ndarray
    numbers: np.ndarray
    tokens: int
    distinct: int
    least: int          # words with at least this count are common

    def look_up(self, h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(count, number) of each word; the count is 0 for words that are not common."""
        rare = (h.view(np.uint64) >> np.uint64(33)).astype(np.int64) + RARE
        if not len(self.words):
            return np.zeros(len(h), np.int64), rare
        at = np.minimum(np.searchsorted(self.words, h), len(self.words) - 1)
        known = self.words[at] == h
        return self.counts[at] * known, np.where(known, self.numbers[at], rare)


def code_lengths(masses: np.ndarray) -> np.ndarray:
    """The depth of each leaf of the Huffman tree."""
    n = len(masses)
    heap = [(m, i) for i, m in enumerate(masses.tolist())]
    heapq.heapify(heap)
    above, depth = [0] * (2 * n - 1), [0] * (2 * n - 1)
    for node in range(n, 2 * n - 1):
        mass, first = heapq.heappop(heap)
        above[first] = above[heap[0][1]] = node
        heapq.heapreplace(heap, (mass + heap[0][0], node))
    for node in range(2 * n - 3, -1, -1):
        depth[node] = depth[above[node]] + 1
    return np.array(depth[:n], np.int64)


class Tree:
    """The decisions that lead to each word number."""

    def __init__(self, v: Vocabulary):
        masses = np.empty(len(v.words) + 1)
        masses[v.numbers] = v.counts
        masses[-1] = v.tokens - v.counts.sum() + SMOOTHING
        self.bits = min(31, max(1, (v.distinct - len(v.words)).bit_length()))
        self.lengths = code_lengths(masses)
        self.codes = np.zeros(len(masses), np.int64)
        order, at, code, inner = np.argsort(self.lengths, kind="stable"), 0, 0, 0
        # At each depth leaves come first; the nodes behind them are numbered through.
        shift = []
        for depth, n in enumerate(np.bincount(self.lengths).tolist()):
            self.codes[order[at:at + n]] = code + np.arange(n)
            at, code = at + n, code + n
            shift.append(inner - code)
            inner, code = inner + (1 << depth) - code, code * 2
        self.shift = np.array(shift, np.int64)
        sides = np.zeros(2 * inner)
        for depth in range(len(shift) - 1):
            below = np.flatnonzero(self.lengths > depth)
            way = self.codes[below] >> (self.lengths[below] - depth - 1)
            np.add.at(sides, way + 2 * self.shift[depth], masses[below])
        self.odds = np.append(np.log(sides[1::2] / sides[::2]), 0).astype(np.float32)

    def decisions(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(place of the word in `numbers`, node, side taken) of all decisions, word by word."""
        rare = numbers >= RARE
        leaf = np.where(rare, len(self.codes) - 1, numbers)
        top, code = self.lengths[leaf], self.codes[leaf]
        code[rare] = code[rare] << self.bits | (numbers[rare] - RARE) >> (31 - self.bits)
        length = top + rare * self.bits
        word = np.repeat(np.arange(len(numbers)), length)
        depth = np.arange(len(word)) - np.repeat(np.cumsum(length) - length, length)
        way = code[word] >> (length[word] - depth - 1)
        node = (way >> 1) + self.shift[np.minimum(depth, len(self.shift) - 1)]
        low = np.flatnonzero(depth >= top[word])
        level = np.int64(1) << (depth[low] - top[word[low]])
        node[low] = len(self.odds) + level + ((way[low] >> 1) & (level - 1))
        return word, node, way & 1


class Part:
    """One part of the weights: a table for each kind of feature."""

    def __init__(self, tree: Tree):
        self.tree = tree
        self.weights = np.zeros((HISTORY + 1, 1 << ROW_BITS), np.float32)
        self.speed = np.zeros_like(self.weights)

    def predict(self, numbers: np.ndarray, history: np.ndarray):
        """(place of the word, side taken, logarithmic odds, rows of each table) of all decisions."""
        # The way to a word is found once, however often the word occurs.
        words, at = np.unique(numbers, return_inverse=True)
        way, nodes, sides = self.tree.decisions(words.astype(np.int64))
        n = np.bincount(way, minlength=len(words))
        length = n[at]
        word = np.repeat(np.arange(len(numbers)), length)
        way = np.arange(len(word)) + np.repeat((np.cumsum(n) - n)[at] - np.cumsum(length) + length, length)
        odds = self.tree.odds[np.minimum(nodes, len(self.tree.odds) - 1)][way]
        mixed = (nodes.astype(np.uint32) * np.uint32(0xC2B2AE35))[way]
        codes = history.astype(np.uint32) * np.uint32(0x9E3779B1)
        codes = [*codes, (codes[0] ^ codes[0] >> np.uint32(15)) * np.uint32(0x85EBCA6B) + codes[1]]
        rows = np.empty((len(codes), len(word)), np.int32)
        for code, weights, row in zip(codes, self.weights, rows, strict=True):
            x = (code ^ code >> np.uint32(15))[word]
            x ^= mixed
            x *= np.uint32(0x27D4EB2F)
            x >>= np.uint32(32 - ROW_BITS)
            row[:] = x
            odds += weights[row]
        return word, sides[way], odds, rows

    def learn(self, numbers: np.ndarray, history: np.ndarray) -> None:
        """One adaptive gradient step."""
        found = [self.predict(numbers[at:at + SLICE], history[:, at:at + SLICE]) for at in range(0, len(numbers), SLICE)]
        error = np.concatenate([side - 1 / (1 + np.exp(-odds)) for _, side, odds, _ in found])
        rows = np.concatenate([rows for *_, rows in found], axis=1)
        del found
        for weights, speed, row in zip(self.weights, self.speed, rows, strict=True):
            step = np.bincount(row, error, len(weights)).astype(np.float32)
            speed += step * step
            weights += RATE * step / np.sqrt(speed + 1)

    def log10(self, numbers: np.ndarray, history: np.ndarray) -> np.ndarray:
        """Logarithm of the probability of each word's leaf."""
        logs = [np.zeros(0)]
        for at in range(0, len(numbers), SLICE):
            word, side, odds, _ = self.predict(numbers[at:at + SLICE], history[:, at:at + SLICE])
            against = np.exp(np.where(side, -odds, odds).clip(max=80))
            logs.append(np.bincount(word, -np.log1p(against), len(numbers[at:at + SLICE])) / math.log(10))
        return np.concatenate(logs)


def histories(texts: list[np.ndarray]) -> np.ndarray:
    """The numbers of the words at distances 1 to HISTORY before each token, one row for each."""
    padded = [np.concatenate([np.full(HISTORY, BEFORE), t]) for t in texts]
    return np.stack([np.concatenate([p[HISTORY - d:len(p) - d] for p in padded]) for d in range(1, HISTORY + 1)])


def parts_of(history: np.ndarray, v: Vocabulary, parts: int) -> np.ndarray:
    """The part of the weights for each history: by the last word, and for words so frequent that
    they would fill a large share of a part also by the words before it."""
    spread = np.ones(len(v.words) + 1, np.int64)
    spread[v.numbers] += v.counts * 4 // PART_TOKENS
    last = history[0]
    earlier = (history[1] * 31 + history[2]) * 31 + history[3]
    code = last * 1_000_003 + earlier % spread[np.minimum(last, len(v.words))]
    code = code.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return ((code >> np.uint64(33)) % np.uint64(parts)).astype(np.int64)


def pack(columns: np.ndarray) -> bytes:
    """Rows of 32-bit numbers, compressed; bytes of equal weight lie together."""
    planes = np.ascontiguousarray(columns, "<u4").view(np.uint8).reshape(len(columns), -1, 4).transpose(0, 2, 1)
    return columns.shape[1].to_bytes(4, "little") + pa.Codec("zstd").compress(planes.tobytes(), asbytes=True)


def unpack(data: bytes) -> np.ndarray:
    n, rows = int.from_bytes(data[:4], "little"), HISTORY + 2
    planes = pa.Codec("zstd").decompress(data[4:], rows * n * 4, asbytes=True)
    planes = np.frombuffer(planes, np.uint8).reshape(rows, 4, n).transpose(0, 2, 1)
    return np.ascontiguousarray(planes).view("<u4")[:, :, 0]


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n) over all texts; a word is given by its hash, and each text ends with one more."""
    def run(batches):
        for batch in batches:
            texts = batch.column(0).cast(pa.binary()).to_pylist()
            for at in range(0, len(texts), 4096):
                words, n = np.unique(np.concatenate([word_hashes(t or b"") for t in texts[at:at + 4096]]),
                                     return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(n.astype(np.int64))], names=["word", "n"])
    return docs.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def common_words(counts: DataFrame, most: int = MAX_COMMON) -> Vocabulary:
    """The most frequent words, at most `most`, cut at a count so that ties stay together."""
    level = F.floor(F.log2("n") * 8)
    steps = (counts.groupBy(level.alias("level")).agg(F.count("*").alias("words"), F.sum("n").alias("tokens"),
                                                      F.min("n").alias("least")).orderBy(F.desc("level")).collect())
    held, least = 0, 1 << 62
    for s in steps:
        held += s["words"]
        if held > most:
            break
        least = s["least"]
    rows = counts.where(F.col("n") >= least).toPandas().sort_values("word")
    words, n = rows["word"].to_numpy(np.int64), rows["n"].to_numpy(np.int64)
    numbers = np.empty(len(words), np.int64)
    numbers[np.lexsort((words, -n))] = np.arange(len(words))
    return Vocabulary(words, n, numbers, sum(s["tokens"] for s in steps), sum(s["words"] for s in steps), least)


def number_texts(docs: DataFrame, training: Column, v: Vocabulary, keep) -> DataFrame:
    """One row for each text: its number `row` (texts of one task follow each other), whether the
    model learns from it, its sums by word counts, and the numbers of its words as bytes of equal weight."""
    shared = docs.sparkSession.sparkContext.broadcast(v)
    new = T.StructType.fromDDL("row long, learn boolean, n_tokens long, n_common long, log_common double, "
                               "rare array<long>, numbers binary")
    out = T.StructType([*(T.StructField(c, docs.schema[c].dataType) for c in keep), *new])
    arrow = to_arrow_schema(out)

    def run(batches):
        words, row = shared.value, TaskContext.get().partitionId() << 40
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                piece = batch.slice(at, 256)
                found = []
                for text, learn in zip(piece.column(len(keep)).cast(pa.binary()).to_pylist(),
                                       piece.column(len(keep) + 1).to_pylist(), strict=True):
                    h = word_hashes(text or b"")
                    n, numbers = words.look_up(h)
                    known = n > 0
                    planes = numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T
                    found.append((row, bool(learn), len(h), known.sum(), np.log10(n[known] + SMOOTHING).sum(),
                                  h[~known], planes.tobytes()))
                    row += 1
                columns = [piece.column(i) for i in range(len(keep))] + list(zip(*found, strict=True))
                yield pa.RecordBatch.from_arrays([c.cast(f.type) if isinstance(c, pa.Array) else pa.array(c, f.type)
                                                  for c, f in zip(columns, arrow, strict=True)], schema=arrow)

    return docs.select(*keep, "text", training.alias("learn")).mapInArrow(run, out)


def deal_tokens(numbered: DataFrame, v: Vocabulary, parts: int) -> DataFrame:
    """The tokens for each part of the weights, in blocks of successive texts (`row` of the first): the
    text's place in the block times two, plus one for training texts, the word's number and its history.

    Histories are worked out from the stored numbers, so only the exchange by part holds them."""
    shared = numbered.sparkSession.sparkContext.broadcast(v)

    def packed(first, held, learns):
        place = np.repeat(np.arange(len(held)) * 2 + np.array(learns, np.int64), list(map(len, held)))
        history = histories(held)
        part = parts_of(history, shared.value, parts)
        order = np.argsort(part, kind="stable")
        columns = np.array([place, np.concatenate(held), *history], np.uint32)[:, order]
        found, starts = np.unique(part[order], return_index=True)
        data = [pack(c) for c in np.split(columns, starts[1:], axis=1)]
        return pa.RecordBatch.from_arrays([pa.array([first] * len(found), pa.int64()), pa.array(found, pa.int32()),
                                           pa.array(data, pa.binary())], names=["row", "part", "tokens"])

    def run(batches):
        first, size, held, learns = 0, 0, [], []
        for batch in batches:
            for row, learn, data in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if held and (size >= BLOCK_TOKENS or row != first + len(held)):
                    yield packed(first, held, learns)
                    size, held, learns = 0, [], []
                first = first if held else row
                planes = np.frombuffer(data, np.uint8).reshape(4, -1)
                held.append(np.ascontiguousarray(planes.T).view("<u4")[:, 0].astype(np.int64))
                learns.append(learn)
                size += len(held[-1])
        if held:
            yield packed(first, held, learns)

    return numbered.select("row", "learn", "numbers").mapInArrow(run, "row long, part int, tokens binary")


def learn_and_score(blocks: list[tuple[int, bytes]], part: Part):
    """Learn from the training tokens of all blocks, then yield (block, sums of its texts)."""
    held, size = [], 0
    for i, (_, data) in enumerate(blocks):
        tokens = unpack(data)
        held.append(tokens[1:, tokens[0] % 2 == 1])
        size += held[-1].shape[1]
        if size >= BATCH_TOKENS or i == len(blocks) - 1:
            tokens = np.concatenate(held, axis=1)
            for at in range(0, size, BATCH_TOKENS):
                part.learn(tokens[0, at:at + BATCH_TOKENS], tokens[1:, at:at + BATCH_TOKENS])
            held, size = [], 0
    for block, data in blocks:
        tokens = unpack(data)
        logs = [part.log10(tokens[1, at:at + BATCH_TOKENS], tokens[2:, at:at + BATCH_TOKENS])
                for at in range(0, tokens.shape[1], BATCH_TOKENS)]
        yield block, np.bincount(tokens[0] // 2, np.concatenate(logs))


def model_scores(packed: DataFrame, v: Vocabulary) -> DataFrame:
    """(row, log_model): for each text the logarithm of the probability of its words' leaves."""
    shared = packed.sparkSession.sparkContext.broadcast(Tree(v))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = sorted((b, t) for batch in batches for b, t in
                        zip(batch.column("row").to_pylist(), batch.column("tokens").to_pylist(), strict=True))
        for block, sums in learn_and_score(blocks, Part(shared.value)):
            yield pa.RecordBatch.from_pydict({"row": [block], "sums": [sums.astype(np.float32).tobytes()]})

    def add(table: pa.Table) -> pa.Table:
        sums = [np.frombuffer(s, np.float32) for s in table.column("sums").to_pylist()]
        total = np.zeros(max(map(len, sums)))
        for s in sums:
            total[:len(s)] += s
        return pa.table({"row": table.column("row")[0].as_py() + np.arange(len(total)), "log_model": total})

    return (packed.groupBy("part").applyInArrow(run, "row long, sums binary")
            .groupBy("row").applyInArrow(add, "row long, log_model double"))


def score_texts(docs: DataFrame, training: Column, keep=("doc_id",)) -> DataFrame:
    """Every text with `n_tokens` (its words and its end), `n_known` (those seen in training),
    `train_tokens`, `base_score` (log10 probability by word shares alone) and `score` (by the model),
    which learns from the texts where `training` holds.

    Null and empty texts are their end alone. With no training text every word is unknown."""
    counts = saved(count_words(docs.where(training)), "counts")
    v = common_words(counts)
    bits = Tree(v).bits
    numbered = saved(number_texts(docs, training, v, keep), "numbered")
    tokens = numbered.agg(F.sum("n_tokens")).first()[0] or 0
    model = model_scores(deal_tokens(numbered, v, -(-tokens // PART_TOKENS) or 1), v)

    leaf = F.shiftrightunsigned("word", 64 - bits).alias("leaf")
    known = counts.where(F.col("n") < v.least)
    leaves = known.groupBy(leaf).agg((F.sum("n") + SMOOTHING * (F.count("*") + 1)).alias("mass"))
    texts = numbered.drop("learn", "numbers")
    log_n = F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)
    rare = (texts.select("row", F.explode("rare").alias("word")).join(known, "word", "left")
            .withColumn("leaf", leaf).join(leaves, "leaf", "left").groupBy("row")
            .agg(F.count("n").alias("n_rare"), F.sum(log_n).alias("log_rare"),
                 F.sum(log_n - F.log10(F.coalesce("mass", F.lit(SMOOTHING)))).alias("log_inside")))
    base = math.log10(v.tokens + SMOOTHING * (v.distinct + 1))
    return texts.join(model, "row").join(rare, "row", "left").select(
        *keep, "n_tokens", (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(v.tokens).cast("long").alias("train_tokens"),
        (F.col("log_common") + F.coalesce("log_rare", F.lit(0.0)) - base * F.col("n_tokens")).alias("base_score"),
        (F.col("log_model") + F.coalesce("log_inside", F.lit(0.0))).alias("score"))


def language_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all documents by a model that learns from nine tenths of the ids."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(False))
    docs = read_documents(spark, root).withColumn("held_out", held_out)
    return score_texts(docs, ~F.col("held_out"), ("doc_id", "held_out"))
