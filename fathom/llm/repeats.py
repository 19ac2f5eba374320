"""Exact removal of passages that repeat across or within documents.

Every byte covered by a string of LENGTH bytes that also starts earlier in the collection is cut.
Equal strings are found without sorting all suffixes: each string of LENGTH bytes is represented by
its smallest GRAM-byte hash (its anchor), and neighbouring strings that share an anchor form one run.

1. Runs are grouped by anchor. If all runs of an anchor are equal, all but the first are repeats.
2. Only where an anchor has different runs, such as at the edges of copied passages, the single
   strings of these runs are grouped by their own hash, and all but the first are repeats.

Within each slice of documents equal runs and strings are combined before they are shuffled, so a
passage found in a large part of all documents brings one row per slice. Strings are compared by
64-bit hashes of their bytes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fathom.llm.batches import packed, read_documents, saved, unpacked

LENGTH = 100
GRAM = 50
BLOCK = 1 << 16         # string starts hashed at once
SLICE_ROWS = 1024       # documents whose runs are combined before the shuffle
NO_ID = -(1 << 63)      # stands for a missing doc_id, which sorts first

_RANDOM = np.random.default_rng(77)
_BYTE = _RANDOM.integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = 0x5851F42D4C957F2D
_POWERS = np.cumprod(np.full(BLOCK + LENGTH, _STEP, np.uint64))
_INVERSE = np.cumprod(np.full(BLOCK + LENGTH, pow(_STEP, -1, 1 << 64), np.uint64))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _sums(data: np.ndarray) -> np.ndarray:
    """Prefix sums from which the hash of any range of `data` follows."""
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE[data] * _POWERS[:len(data)])])


def _hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return _mix((sums[ends] - sums[starts]) * _INVERSE[starts])


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """For each window of `width` values, the place of the first smallest one."""
    at, size = np.arange(len(values), dtype=np.int32), 1
    while size < width:
        shift = min(size, width - size)
        right = values[shift:] < values[:-shift]
        at = np.where(right, at[shift:], at[:-shift])
        values = np.where(right, values[shift:], values[:-shift])
        size += shift
    return at


def runs(text: bytes) -> tuple[np.ndarray, ...]:
    """(anchor hash, run hash, first start, number of starts) of all runs of a text."""
    found = []
    for at in range(0, len(text) - LENGTH + 1, BLOCK):
        data = np.frombuffer(text, np.uint8)[at:at + BLOCK + LENGTH - 1]
        sums, n = _sums(data), len(data) - GRAM + 1
        grams = _mix((sums[GRAM:] - sums[:n]) * _INVERSE[:n])
        anchor = _smallest(grams, LENGTH - GRAM + 1)
        first = np.concatenate([[0], np.flatnonzero(anchor[1:] != anchor[:-1]) + 1])
        end = np.append(first[1:], len(anchor))
        found.append((grams[anchor[first]], _hashes(sums, first, end - 1 + LENGTH), first + at, end - first))
    if not found:
        return tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64))
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def string_hashes(text: bytes, start: int, n: int) -> np.ndarray:
    """Hashes of the strings of LENGTH bytes at `n` starts (at most BLOCK)."""
    sums, at = _sums(np.frombuffer(text, np.uint8)[start:start + n + LENGTH - 1]), np.arange(n)
    return _hashes(sums, at, at + LENGTH)


def _repeated(values: np.ndarray) -> np.ndarray:
    """Rows whose value occurs more than once, grouped by value and otherwise in order."""
    order = np.argsort(values, kind="stable")
    same = values[order[1:]] == values[order[:-1]]
    twice = np.zeros(len(values), bool)
    twice[1:] |= same
    twice[:-1] |= same
    return order[twice]


def _later(values: np.ndarray, key: np.ndarray, start: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Those of `rows` that have a row of equal value with a smaller (key, start)."""
    if not len(rows):
        return rows
    rows = rows[np.lexsort((start[rows], key[rows], values[rows]))]
    v, k, s = values[rows], key[rows], start[rows]
    new = np.concatenate([[True], v[1:] != v[:-1]])
    first = np.flatnonzero(new)[np.cumsum(new) - 1]
    return rows[(k != k[first]) | (s != s[first])]


def _table(**columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns.values()], names=list(columns))


# What is known of a run: nothing yet, its anchor has different runs, or it is a repeat.
OPEN, MIXED, REPEAT = 0, 1, 2


def _find_runs(batches):
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE_ROWS):
            part = batch.slice(at, SLICE_ROWS)
            keys, versions = part.column(0).to_numpy(), part.column(1).to_numpy()
            found = [runs(t or b"") for t in part.column(2).cast(pa.binary()).to_pylist()]
            doc = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
            anchor, run, start, n = map(np.concatenate, zip(*found, strict=True))
            key, state = keys[doc], np.zeros(len(doc), np.int8)
            again = _repeated(anchor)
            repeat = _later(run, key, start, again)
            state[repeat] = REPEAT
            left = again[state[again] == OPEN]
            anchors, runs_left = anchor[left], run[left]
            new = np.concatenate([[True], anchors[1:] != anchors[:-1]])[:len(left)]
            group = np.cumsum(new) - 1
            differs = np.zeros(len(left), bool)
            if len(left):
                mixed = np.zeros(group[-1] + 1, bool)
                mixed[group[runs_left != runs_left[np.flatnonzero(new)[group]]]] = True
                differs = mixed[group]
            state[left[differs]] = MIXED
            # One row per slice speaks for a mixed anchor; the others are dealt out evenly.
            alone = np.concatenate([repeat, left[differs & ~new]])
            anchor[alone] = _mix(key[alone].astype(np.uint64) * np.uint64(31) + start[alone].astype(np.uint64))
            yield _table(anchor=anchor.view(np.int64), run=run.view(np.int64), key=key, version=versions[doc],
                         start=start.astype(np.int32), n=n.astype(np.int32), state=state)


def _find_strings(batches):
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE_ROWS):
            part = batch.slice(at, SLICE_ROWS)
            hashes, docs, starts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for i, (text, marks) in enumerate(zip(part.column(2).cast(pa.binary()).to_pylist(),
                                                  part.column(3).to_pylist(), strict=True)):
                for m in marks or ():
                    hashes.append(string_hashes(text, m["start"], m["n"]))
                    docs.append(np.full(m["n"], i))
                    starts.append(np.arange(m["start"], m["start"] + m["n"]))
            string, doc, start = map(np.concatenate, (hashes, docs, starts))
            key = part.column(0).to_numpy()[doc]
            later = _later(string, key, start, _repeated(string))
            known = np.zeros(len(string), bool)
            known[later] = True
            # Neighbouring repeats of a document become one row, dealt out evenly.
            later = np.sort(later)
            new = np.concatenate([[True], (np.diff(doc[later]) != 0) | (np.diff(start[later]) != 1)])[:len(later)]
            head = later[new]
            n = np.ones(len(string), np.int32)
            n[head] = np.diff(np.append(np.flatnonzero(new), len(later)))
            string[head] = _mix(string[head] + start[head].astype(np.uint64) + key[head].astype(np.uint64))
            rows = np.concatenate([np.flatnonzero(~known), head])
            yield _table(string=string[rows].view(np.int64), key=key[rows],
                         version=part.column(1).to_numpy()[doc[rows]], start=start[rows].astype(np.int32), n=n[rows],
                         known=known[rows])


def covered(marks, n_bytes: int) -> list[tuple[int, int]]:
    """Maximal spans covered by the strings at the marked starts."""
    spans: list[list[int]] = []
    for start, n in sorted((m["start"], m["n"]) for m in marks or ()):
        end = min(start + n - 1 + LENGTH, n_bytes)
        if spans and start <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], end)
        else:
            spans.append([start, end])
    return [tuple(s) for s in spans]


def cut_repeats(docs: DataFrame, keep=("doc_id",)) -> DataFrame:
    """Every document with `n_bytes`, `spans` (start, end in bytes: the repeated parts), `kept`
    (the remaining bytes) and `kept_text` (the same without characters that a cut split).

    Order is by doc_id (missing ids first), then by start. Rows that share an id are versions of
    one document: equal strings at the same start are one occurrence. Null texts count as empty."""
    spark = docs.sparkSession
    keyed = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("key"),
                        F.coalesce(F.hash("text"), F.lit(0)).alias("version"), "text", *keep)
    texts = keyed.select("key", "version", "text")

    found = texts.mapInArrow(_find_runs, "anchor long, run long, key long, version int, start int, n int, state byte")
    anchor = Window.partitionBy("anchor")
    place = F.rank().over(Window.partitionBy("anchor", "run").orderBy("key", "start"))
    several = (F.min("run").over(anchor) != F.max("run").over(anchor)) | (F.max("state").over(anchor) == MIXED)
    judged = found.select("key", "version", "start", "n", "state", place.alias("place"), several.alias("several"))
    marks = saved(judged.select("key", "version", "start", "n", (
        (F.col("state") == REPEAT) | (F.col("place") > 1)).alias("repeat"), "several")
        .where("repeat or several").drop("several"), "runs")

    def per_document(rows, name):
        return rows.groupBy("key", "version").agg(F.collect_set(F.struct("start", "n")).alias(name))

    # Both joins below read the texts through the same exchange.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = keyed.repartition(parts, "key", "version")
    unsure = dealt.join(per_document(marks.where("not repeat"), "marks"), ["key", "version"], "left")
    strings = unsure.select("key", "version", "text", "marks").mapInArrow(
        _find_strings, "string long, key long, version int, start int, n int, known boolean")
    place = F.rank().over(Window.partitionBy("string").orderBy("key", "start"))
    repeats = strings.withColumn("place", place).where("known or place > 1").select("key", "version", "start", "n")
    repeats = repeats.union(marks.where("repeat").select("key", "version", "start", "n"))
    marked = dealt.join(per_document(repeats, "marks"), ["key", "version"], "left")

    def cut(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                rows = []
                for text, found in zip(part.column(0).cast(pa.binary()).to_pylist(), part.column(1).to_pylist(),
                                       strict=True):
                    text = text or b""
                    spans, kept, last = covered(found, len(text)), [], 0
                    for start, end in spans:
                        kept.append(text[last:start])
                        last = end
                    kept = [*kept, text[last:]]
                    rows.append((len(text), [{"start": s, "end": e} for s, e in spans], b"".join(kept),
                                 "".join(k.decode("utf-8", "ignore") for k in kept)))
                new = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), TYPES, strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns[2:], *new],
                                                 names=[*part.schema.names[2:], "n_bytes", "spans", "kept", "kept_text"])

    types = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep)
    return marked.select("text", "marks", *keep).mapInArrow(
        cut, f"{types}, n_bytes long, spans array<struct<start:int,end:int>>, kept binary, kept_text string")


TYPES = (pa.int64(), pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])), pa.binary(), pa.string())


def repeats_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its size, how much of it repeats earlier text, and a digest of the rest."""
    cut = cut_repeats(read_documents(spark, root))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s.end - s.start)
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """The documents with repeated passages cut from `text` and `n_chars`, where present,
    recounted. All rows stay, also those whose text is then empty; null texts stay null."""
    ids = F.col("row")[f"c{docs.columns.index('doc_id')}"]
    return unpacked(cut_repeats(packed(docs).withColumn("doc_id", ids), ("row",)), "kept_text", docs.columns)
