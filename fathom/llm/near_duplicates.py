"""Near-duplicate documents by SetSketch registers.

A document is its set of word shingles. Each register keeps the smallest of the exponentially
distributed hash values of the set, truncated to exponentially spaced steps, so registers of equal
documents agree and those of similar ones mostly do. Registers are taken in bands; documents that
agree in a band are candidates, and their similarity is estimated from all registers jointly by
maximum likelihood. Links are confirmed on the full sets.

Equal sets are collapsed first, and no list of all pairs of a group is made. In a bucket, members
are compared with a centre. By the triangle inequality, two linked documents lie at most 0.2 apart
as seen from it, so those near the centre form its family and need no other comparison there. The rest
of a bucket is compared by registers. In a family, each document is confirmed against the one with the
smallest id; only documents that are not linked to it meet the others. Both comparisons go in blocks of
bounded size, whose links are reduced to a spanning forest before they leave the task.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.functions.joins import bounded_broadcast
from fathom.llm.batches import map_texts, read_documents, saved
from fathom.llm.components import connected_components

BANDS, ROWS = 32, 4
BASE = 1.02                # ratio between neighbouring register steps
TOP = (1 << 15) - 1        # largest register value
# Estimated similarity to a centre from which a document belongs to its family, and from which
# everything it can be linked with does too. They differ by the 0.2 that links may bridge and by
# over three standard errors of the estimate.
IN_FAMILY, ONLY_FAMILY = 0.15, 0.48
BLOCK = 256                # sets compared at once
LEAST_EQUAL = 64           # equal registers of linked sets: of 128, they expect 102 or more, give or take 5

_SEED = np.random.default_rng(20240229)
_FACTORS = _SEED.integers(0, 1 << 31, BANDS * ROWS, np.uint32)[:, None] * np.uint32(2) + np.uint32(1)
_OFFSETS = _SEED.integers(0, 1 << 32, BANDS * ROWS, np.uint64).astype(np.uint32)[:, None]
_BAND_SALT = _SEED.integers(0, 1 << 63, BANDS, np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def shingle_set(text: bytes, words_each: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of `words_each` words; a shorter text is one
    shingle and a text without words has none. A-Z count as a-z."""
    words = text.lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(words_each, len(words))
    n = len(words) - size + 1
    out = _mix(h[:n] + np.uint64(size))
    for i in range(1, size):
        out = _mix(out * np.uint64(0xD6E8FEB86659FD93) + h[i:n + i])
    return np.unique(out)


def registers(shingles: np.ndarray) -> np.ndarray:
    """SetSketch registers of a non-empty set."""
    low = np.full(BANDS * ROWS, 0xFFFFFFFF, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 1024):
        np.minimum(low, (short[at:at + 1024] * _FACTORS + _OFFSETS).min(axis=1), out=low)
    exponential = -np.log1p(-(low + 0.5) / 2.0**32)
    return np.clip(np.floor(1 - np.log(exponential / 20) / math.log(BASE)), 0, TOP).astype(np.int16)


def band_keys(regs: np.ndarray) -> np.ndarray:
    """One bucket key per band."""
    return _mix(regs.view(np.uint64) + _BAND_SALT).view(np.int64)


def estimate(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Maximum-likelihood similarity of pairs of sets from their registers (one row each) and sizes.

    With u and v the sizes' shares, a register of the first set is larger with probability
    p(u - v*J) and smaller with p(v - u*J), where p(x) = -log_base(1 - x * (base - 1) / base)."""
    more, less = (a > b).sum(1)[:, None], (a < b).sum(1)[:, None]
    u = (size_a / (size_a + size_b))[:, None]
    v = 1 - u
    similarity = np.linspace(0, 1, 101)[None, :] * np.minimum(u / v, v / u)

    def p(x):
        return np.clip(-np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / math.log(BASE), 1e-12, 1)

    up, down = p(u - v * similarity), p(v - u * similarity)
    fit = more * np.log(up) + less * np.log(down) + (a.shape[1] - more - less) * np.log(np.clip(1 - up - down, 1e-12, 1))
    return similarity[np.arange(len(a)), fit.argmax(1)]


def sketch(docs: DataFrame, words_each: int, keep=("doc_id",)) -> DataFrame:
    """`n_shingles`, `set_id` (equal for equal sets) and `buckets` of every document; texts
    without words have no set and no buckets."""
    def compute(texts):
        sets = [shingle_set(t, words_each) for t in texts]
        return {"n_shingles": [len(s) for s in sets],
                "set_id": [_set_id(s) if len(s) else None for s in sets],
                "buckets": [band_keys(registers(s)) if len(s) else None for s in sets]}
    return map_texts(docs, lambda: compute, "n_shingles long, set_id long, buckets array<long>", keep)


def _set_id(shingles: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63)


def full_sets(docs: DataFrame, words_each: int) -> DataFrame:
    """(set_id, registers, shingles) of the given documents, one row per distinct set."""
    def compute(texts):
        sets = [shingle_set(t, words_each) for t in texts]
        return {"set_id": [_set_id(s) for s in sets], "registers": [registers(s).tobytes() if len(s) else b"" for s in sets],
                "shingles": [s.tobytes() for s in sets]}
    return (map_texts(docs, lambda: compute, "set_id long, registers binary, shingles binary", ())
            .dropDuplicates(["set_id"]))


def _measure_pairs(pairs: DataFrame, sets: DataFrame, column: str, measure) -> DataFrame:
    """The pairs (a, b) with `likeness`, which `measure` finds from `column` and the set sizes.
    Members (b) are fetched first and centres (a) last, as few centres serve many members."""
    side = sets.select("set_id", column, (F.length("shingles") / 8).cast("long").alias("n"))
    wide = (pairs.join(side.toDF("b", "data_b", "n_b"), "b").join(side.toDF("a", "data_a", "n_a"), "a")
            .select("a", "b", "data_a", "data_b", "n_a", "n_b"))

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                found = measure(*(part.column(i).to_pylist() for i in (2, 3)),
                                *(part.column(i).to_numpy() for i in (4, 5)))
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(found, pa.float64())],
                                                 names=["a", "b", "likeness"])
    return wide.mapInArrow(run, "a long, b long, likeness double")


def estimate_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs with their estimated similarity."""
    def measure(a, b, n_a, n_b):
        return estimate(*(np.frombuffer(b"".join(x), np.int16).reshape(len(x), -1) for x in (a, b)), n_a, n_b)
    return _measure_pairs(pairs, sets, "registers", measure)


def confirm_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sets have a similarity of at least `percent` hundredths."""
    def similar(a, b, n_a, n_b):
        shared = np.array([len(np.intersect1d(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), True))
                           for x, y in zip(a, b, strict=True)], np.int64)
        return (100 * shared >= percent * (n_a + n_b - shared)).astype(float)
    return _measure_pairs(pairs, sets, "shingles", similar).where("likeness = 1").select("a", "b")


def find_families(members: DataFrame, sets: DataFrame) -> DataFrame:
    """(set_id, family) of all sets that have something in common with another one; linked sets
    are in the same family. `members` holds (bucket, set_id, doc_id)."""
    centres = saved(members.groupBy("bucket").agg(F.min_by("set_id", F.struct("doc_id", "set_id")).alias("centre")), "centres")
    pairs = (members.join(centres, "bucket").where("set_id != centre")
             .select(F.col("centre").alias("a"), F.col("set_id").alias("b")).distinct())
    measured = saved(estimate_pairs(pairs, sets).where(F.col("likeness") >= IN_FAMILY), "related")
    # Centres have met their whole bucket; sets close to one leave with it.
    close = measured.where(F.col("likeness") >= ONLY_FAMILY)
    gone = (centres.toDF("bucket", "a").join(close, "a").select("bucket", F.col("b").alias("set_id"))
            .union(centres.toDF("bucket", "set_id"))).distinct()
    far = saved(members.join(gone, ["bucket", "set_id"], "left_anti").select("bucket", "set_id"), "members")
    return connected_components(measured.select("a", "b").union(likely_links(far, sets))).toDF("set_id", "family")


def likely_links(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (a, b) that connect, within each bucket, all sets that agree in `LEAST_EQUAL` registers.
    A bucket is compared in blocks, so a task never holds more than two of them."""
    blocks = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select(
        "bucket", F.ceil(F.col("n") / BLOCK).alias("blocks"))
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks"))
    meeting = (members.join(blocks, "bucket").withColumn("own", own)
               .select("bucket", "set_id", "own", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
               .select("bucket", "set_id", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two")))

    def connect(table: pa.Table) -> pa.Table:
        ids, regs = table.column("set_id").to_numpy(), _register_columns(table.column("registers"))
        return _pairs(spanning_links(_equal_registers(regs, regs) >= LEAST_EQUAL, ids, ids))
    return (meeting.join(sets.select("set_id", "registers"), "set_id").groupBy("bucket", "one", "two")
            .applyInArrow(connect, "a long, b long"))


def _register_columns(registers) -> np.ndarray:
    """Registers of several sets, one column per set."""
    return np.frombuffer(b"".join(registers.to_pylist()), np.int16).reshape(len(registers), -1).T.copy()


def _equal_registers(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    equal = np.zeros((a.shape[1], b.shape[1]), np.uint8)
    for x, y in zip(a, b, strict=True):
        equal += x[:, None] == y
    return equal


def _pairs(links: list[tuple[int, int]]) -> pa.Table:
    return pa.table([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], names=["a", "b"])


def link_blocks(a: list[np.ndarray], b: list[np.ndarray], percent: int) -> np.ndarray:
    """Which sets of `a` (rows) and `b` (columns) reach the similarity."""
    sizes = [np.array(list(map(len, x)), np.int64) for x in (a, b)]
    _, column = np.unique(np.concatenate([*a, *b]), return_inverse=True)
    row = np.repeat(np.arange(len(a) + len(b)), np.concatenate(sizes))
    order, shared = np.argsort(column, kind="stable"), np.zeros((len(a), len(b)), np.float32)
    column, row = column[order], row[order]
    for start in range(0, int(column[-1]) + 1, 8192):
        at, end = np.searchsorted(column, (start, start + 8192))
        has = np.zeros((len(a) + len(b), 8192), np.float32)
        has[row[at:end], column[at:end] - start] = 1
        shared += has[:len(a)] @ has[len(a):].T
    return 100 * shared >= percent * (sizes[0][:, None] + sizes[1] - shared)


def link_candidates(a: pa.Table, b: pa.Table, percent: int) -> np.ndarray:
    """Which sets of `a` (rows) and `b` (columns) reach the similarity; a set is not linked to itself.
    Both hold set_id, registers and shingles.

    Only sets that agree with one of the other side in `LEAST_EQUAL` registers are compared in full."""
    sets_a, sets_b = a.column("shingles"), b.column("shingles")
    other = a.column("set_id").to_numpy()[:, None] != b.column("set_id").to_numpy()
    likely = (_equal_registers(*(_register_columns(x.column("registers")) for x in (a, b))) >= LEAST_EQUAL) & other
    linked = np.zeros(likely.shape, bool)
    rows, columns = np.flatnonzero(likely.any(1)), np.flatnonzero(likely.any(0))
    if len(rows):
        full = link_blocks(*([np.frombuffer(sets[i].as_py(), np.uint64) for i in at]
                             for sets, at in ((sets_a, rows), (sets_b, columns))), percent)
        linked[np.ix_(rows, columns)] = full & other[np.ix_(rows, columns)]
    return linked


def spanning_links(linked: np.ndarray, a: np.ndarray, b: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect what `linked` connects, one per set and component."""
    top = np.arange(len(a))
    while True:
        side = np.where(linked, top[:, None], len(a)).min(0, initial=len(a))
        new = np.minimum(top, np.where(linked, side, len(a)).min(1, initial=len(a)))
        if (new == top).all():
            break
        top = new
    return ([(a[i], a[t]) for i, t in enumerate(top) if i != t]
            + [(b[j], a[t]) for j, t in enumerate(side) if t < len(a)])


def link_within_families(families: DataFrame, sets: DataFrame, first: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect all linked sets; `first` gives each set's smallest doc_id."""
    known = families.join(first, "set_id")
    centres = known.groupBy("family").agg(F.min_by("set_id", F.struct("doc_id", "set_id")).alias("centre"),
                                          F.count("*").alias("size"))
    placed = saved(known.join(centres, "family").select("set_id", "family", "centre", "size"), "families")
    links = saved(confirm_pairs(placed.where("set_id != centre").select(
        F.col("centre").alias("a"), F.col("set_id").alias("b")), sets, percent), "links")

    alone = saved(placed.where("set_id != centre").join(links.select(F.col("b").alias("set_id")), "set_id", "left_anti"), "alone")
    open_ = alone.groupBy("family").agg(F.ceil(F.count("*") / BLOCK).alias("askers"), F.ceil(F.first("size") / BLOCK).alias("asked"))

    def dealt(rows, own, other):
        """Each set with its own block and, one row each, the blocks of the other side."""
        columns = [F.col(c).alias(c) for c in ("family", "set_id", "registers", "shingles")]
        return (rows.select("set_id", "family").join(open_, "family").join(sets, "set_id")
                .select(*columns, F.pmod(F.xxhash64("set_id"), F.col(own)).alias("own"),
                        F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)).alias("other")))

    def connect(asking: pa.Table, asked: pa.Table) -> pa.Table:
        if not asking.num_rows or not asked.num_rows:
            return _pairs([])
        return _pairs(spanning_links(link_candidates(asking, asked, percent),
                                     *(x.column("set_id").to_pylist() for x in (asking, asked))))
    met = dealt(alone, "askers", "asked").groupBy("family", "own", "other").cogroup(
        dealt(placed, "asked", "askers").groupBy("family", "other", "own")).applyInArrow(connect, "a long, b long")
    return links.union(met)


def link_sets(docs: DataFrame, sketched: DataFrame, words_each: int, percent: int) -> DataFrame:
    """(set_id, component) of the distinct sets that are linked to another one."""
    distinct = (sketched.where("set_id is not null").groupBy("set_id")
                .agg(F.min("doc_id").alias("doc_id"), F.first("buckets").alias("buckets")))
    entries = distinct.select("set_id", "doc_id", F.explode("buckets").alias("bucket"))
    crowded = entries.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    members = saved(entries.join(crowded, "bucket"), "members")
    first = members.select("set_id", "doc_id").distinct()
    wanted = members.select(F.col("doc_id").alias("wanted")).distinct()
    # Where the ids are few enough to broadcast, the texts are filtered without a shuffle.
    sets = saved(full_sets(docs.select("doc_id", "text").join(
        bounded_broadcast(saved(wanted, "wanted")), F.col("doc_id").eqNullSafe(F.col("wanted")), "left_semi"), words_each), "sets")
    links = saved(link_within_families(find_families(members, sets), sets, first, percent), "links")
    return connected_components(links).toDF("set_id", "component")


def near_duplicate_groups(docs: DataFrame, words_each: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document: documents are linked when the
    similarity (intersection over union) of their shingle sets reaches `percent` hundredths, and a
    component is named by the smallest doc_id that links reach.

    Texts without words are linked with nothing. Rows that repeat an id with the same text belong
    together. Documents without id are linked like others and named by null only among themselves."""
    sketched = saved(sketch(docs, words_each), "sketches")
    linked = link_sets(docs, sketched, words_each, percent)
    first = sketched.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("first"))
    named = first.join(linked, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    by_set = named.join(smallest, "component").select("set_id", "component_id")
    return sketched.join(by_set, "set_id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("set_id").isNull(), F.col("doc_id"))
        .otherwise(F.col("component_id")).alias("component_id"))


def near_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate documents by two-word shingles, and which document stays."""
    groups = near_duplicate_groups(read_documents(spark, root), words_each=2)
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(docs: DataFrame, words_each: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near duplicates (that with the smallest id; without ids, any), with all
    its columns. Rows are told apart by id and text: of rows that repeat both, one stays, and a different
    text with the same id, or without id, stays unless it has a near duplicate of its own."""
    version = F.xxhash64("text")
    sketched = saved(sketch(docs.select("doc_id", "text", version.alias("version")), words_each, ("doc_id", "version")),
                     "sketches")
    linked = link_sets(docs, sketched, words_each, percent)
    rows = (sketched.where("set_id is not null").select("doc_id", "version", "set_id").distinct()
            .join(linked, "set_id", "left").withColumn("component", F.coalesce("component", "set_id")))
    name = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "version")
    first = rows.groupBy("component").agg(F.min(name).alias("first"))
    gone = saved(rows.join(first, "component").where(~F.col("first").eqNullSafe(name)).select("doc_id", "version"), "gone")
    left = docs.join(gone, docs["doc_id"].eqNullSafe(gone["doc_id"]) & (F.xxhash64(docs["text"]) == gone["version"]), "left_anti")
    return left.dropDuplicates(["doc_id", "text"])
