"""Operators that compare or combine documents, against brute-force versions on made-up texts."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fathom.llm import components, language_model, near_duplicates, packing, repeats
from fathom.llm.batches import tokenizer_file


def made_up_texts(seed=0, families=6, copies=12):
    """Families of copies with a few changed words, some exact, some far from the first."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 6))) for _ in range(500)]
    texts = ["", None, "one", "One", "one two", "é ü", "one two one two"]
    for _ in range(families):
        base = rng.choices(vocabulary, k=rng.randint(5, 120))
        for _ in range(copies):
            own = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, len(base) // 12, len(base) // 6])):
                own[rng.randrange(len(own))] = rng.choice(vocabulary)
            texts.append(" ".join(own))
    rng.shuffle(texts)
    return texts


def frame(spark, texts):
    return spark.createDataFrame([(i * 3, t, "x", "y") for i, t in enumerate(texts)],
                                 "doc_id long, text string, component string, set_id string").repartition(3)


def components_by_hand(texts, words_each, percent):
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i:i + words_each]) for i in range(max(1, len(w) - words_each + 1))} if w else set())
    parent = list(range(len(texts)))

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                x, y = sorted((top(i), top(j)))
                parent[y] = x
    return {i * 3: (len(s), top(i) * 3) for i, s in enumerate(sets)}


@pytest.mark.parametrize("words_each", [2, 5])
def test_near_duplicates(spark, words_each):
    texts = made_up_texts(words_each)
    groups = near_duplicates.near_duplicate_groups(frame(spark, texts), words_each)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in groups.collect()} == components_by_hand(texts, words_each, 80)


def test_one_document_of_each_group_stays(spark):
    docs = spark.createDataFrame([(5, "a b c d e f g"), (2, "a b c d e f g"), (2, "a b c d e f g"), (9, None), (None, "q")],
                                 "doc_id long, text string")
    kept = near_duplicates.drop_near_duplicates(docs)
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == [(2, "a b c d e f g"), (9, None), (None, "q")]
    assert near_duplicates.drop_near_duplicates(docs.limit(0)).count() == 0


def test_different_texts_with_one_id_stay(spark):
    a, b, c = "a b c d e f g", "h i j k l m n", "o p q r s t u"
    rows = [(1, a), (None, a), (None, b), (2, c), (2, a), (None, b)]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in rows], "doc_id long, text string, version string, gone string")
    kept = near_duplicates.drop_near_duplicates(docs)
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == [(1, a), (2, c), (None, b)]


def test_clashing_columns_survive_the_removal_of_repeats(spark):
    names = ["key", "version", "marks", "kept", "spans", "was_null", "row", "text_id"]
    docs = spark.createDataFrame([(1, "a b", *names)], "doc_id long, text string, " + ", ".join(f"`{n}` string" for n in names))
    assert tuple(repeats.without_repeats(docs).first()) == (1, "a b", *names)


def test_estimate_is_close():
    rng = np.random.default_rng(1)
    for shared in (100, 500, 900):
        a, b = rng.integers(0, 1 << 63, (2, 1000), np.uint64) * np.uint64(2)
        b[:shared] = a[:shared]
        got = near_duplicates.estimate(*(near_duplicates.registers(x)[None] for x in (a, b)), np.array([1000]), np.array([1000]))
        assert abs(got[0] - shared / (2000 - shared)) < 0.15


def test_components_of_a_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    got = {r.node: r.component for r in components.connected_components(edges).collect()}
    assert got == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def repeats_by_hand(texts):
    seen, out = set(), {}
    for i, t in enumerate(texts):
        b = (t or "").encode()
        gone = bytearray(len(b))
        for s in range(len(b) - repeats.LENGTH + 1):
            if (w := b[s:s + repeats.LENGTH]) in seen:
                gone[s:s + repeats.LENGTH] = b"\1" * repeats.LENGTH
            seen.add(w)
        out[i * 3] = bytes(c for c, g in zip(b, gone, strict=True) if not g)
    return out


def test_repeats(spark):
    texts = [*made_up_texts(7), "ab" * 300, "é" * 200, "x" * 99, "x" * 100, "x" * 101]
    got = {r.doc_id: r for r in repeats.cut_repeats(frame(spark, texts)).collect()}
    assert {i: bytes(r.kept) for i, r in got.items()} == repeats_by_hand(texts)
    for i, r in got.items():
        assert r.n_bytes - sum(s.end - s.start for s in r.spans) == len(r.kept)
    passage = "this passage stands in two documents and is long enough to be found again " * 2
    docs = spark.createDataFrame([(1, "a " + passage, 3), (2, passage + "end", 4), (3, None, 5), (None, "z", 6)],
                                 "doc_id long, text string, n_chars long")
    rows = {r.doc_id: r for r in repeats.without_repeats(docs).collect()}
    assert rows[2].text == "end" and rows[2].n_chars == 3 and rows[3].text is None and rows[None].text == "z"
    assert repeats.without_repeats(docs.limit(0)).count() == 0


def test_packing(spark):
    rng = random.Random(2)
    texts = [" ".join(rng.choices(["it's", "Über", "data,", "42", "😀", "end."], k=rng.choice([3, 300, 900, 4000])))
             for _ in range(60)] + [None, "", "<|endoftext|> x"]
    path = tokenizer_file("word_bpe_49k.json")
    rows = packing.pack_documents(frame(spark, texts), path).collect()
    tokenizer, expected = Tokenizer.from_file(path), {}
    for i, t in enumerate(texts):
        ids = np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], "<u4")
        for k in range(0, len(ids), 2048):
            expected[i * 3, k // 2048] = (k, len(ids[k:k + 2048]), zlib.crc32(ids[k:k + 2048].tobytes()), ids[k:k + 2048].tolist())
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32, r.ids) for r in rows} == expected
    sequences = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert sequences.setdefault(r.sequence_id, 0) == r.offset
        sequences[r.sequence_id] += r.length
    assert max(sequences.values()) <= 2048
    # Two pieces of more than half a sequence never share one.
    assert len(sequences) <= 1 + max(-(-sum(sequences.values()) // 2048), sum(r.length > 1024 for r in rows))


def test_evolution_keeps_every_document():
    rng = random.Random(4)
    sizes = [rng.randint(300, 1200) for _ in range(300)]
    bins = packing.evolve(sizes)
    assert sorted(i for b in bins for i in b) == list(range(300))
    assert all(sum(sizes[i] for i in b) <= packing.CAPACITY for b in bins)
    plain = packing.Gaps([], sizes, packing.CAPACITY).best_fit(list(range(300)))
    assert len(bins) <= len(plain)


def test_language_model(spark):
    rng = random.Random(6)
    tongues = [["the", "of", "and", "house", "rain"], ["der", "und", "die", "haus", "regen"]]
    texts = [" ".join(rng.choices(rng.choice(tongues), k=80)) for _ in range(300)] + [None, "", "unseen words"]
    docs = frame(spark, texts)
    rows = {r.doc_id: r for r in language_model.score_texts(docs, F.col("doc_id") % 10 != 0).collect()}
    counts = Counter(w for i, t in enumerate(texts) if i * 3 % 10 for w in [*(t or "").split(), None])
    n, v = sum(counts.values()), len(counts)
    for i, t in enumerate(texts):
        words = [*(t or "").split(), None]
        base = sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in words)
        r = rows[i * 3]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), n)
        assert r.base_score == pytest.approx(base) and r.score < 0
    unseen = [rows[i * 3] for i in range(300) if i * 3 % 10 == 0]
    assert sum(r.score for r in unseen) > 0.9 * sum(r.base_score for r in unseen)


def test_probabilities_add_up():
    rng = np.random.default_rng(0)
    words = np.sort(rng.integers(-2**63, 2**63 - 1, 480))
    counts = rng.permutation(np.arange(480, 0, -1)) + 5
    numbers = np.empty(480, np.int64)
    numbers[np.argsort(-counts)] = np.arange(480)
    v = language_model.Vocabulary(words, counts, numbers, int(counts.sum()) + 300, 600, 6)
    part = language_model.Part(language_model.Tree(v))
    assert part.tree.bits == 7
    leaves = np.concatenate([np.arange(480), language_model.RARE + (np.arange(128) << 24)])
    history = np.repeat([[3], [language_model.RARE + 5], [7], [language_model.BEFORE]], len(leaves), axis=1)
    before = part.log10(leaves, history)
    assert before[numbers] == pytest.approx(np.log10(counts / (v.tokens + 0.1)), abs=1e-4)
    for _ in range(5):
        part.learn(rng.choice(leaves, 5000), rng.choice(leaves, (4, 5000)))
        part.learn(leaves[-9:], history[:, :9])
    after = part.log10(leaves, history)
    assert abs(after - before).max() > 0.1
    assert (10 ** before).sum() == pytest.approx(1, abs=1e-4) and (10 ** after).sum() == pytest.approx(1, abs=1e-4)


@pytest.mark.parametrize("common", [300_000, 50])
def test_every_word_is_predicted_from_four_words_before(spark, monkeypatch, common):
    # Each of 1,500 equally frequent words is told by the word four places before it alone.
    monkeypatch.setattr(language_model.common_words, "__defaults__", (common,))
    monkeypatch.setattr(language_model, "PART_TOKENS", 40_000)
    rng = random.Random(1)
    texts = [" ".join(f"{kind}{n}" if kind else rng.choice("xyz") for kind in ("a", "", "", "", "b"))
             for n in range(750) for _ in range(40)]
    docs = frame(spark, texts)
    rows = language_model.score_texts(docs, F.col("doc_id") % 10 != 0).where("doc_id % 10 = 0").collect()
    gain = sum(r.score - r.base_score for r in rows) / len(rows)
    assert gain > 2


def test_components_equal_a_plain_search(spark):
    rng = np.random.default_rng(3)
    pairs = [tuple(map(int, p)) for p in rng.integers(0, 400, (260, 2))]
    pairs += pairs[:40] + [(7, 7), (1000, 1001), (1001, 1002), (1002, 1000)] + [(n, n + 1) for n in range(2000, 2060)]
    name = {n: n for p in pairs if p[0] != p[1] for n in p}
    for _ in name:
        for a, b in pairs:
            if a != b:
                name[a] = name[b] = min(name[a], name[b])
    edges = spark.createDataFrame(pairs, "a long, b long").repartition(5)
    assert {r.node: r.component for r in components.connected_components(edges).collect()} == name


def test_language_model_tokens_keep_their_packed_width():
    columns = np.arange(12 * (language_model.HISTORY + 2), dtype=np.int64).reshape(-1, 12) + language_model.RARE
    tokens = language_model.unpack(language_model.pack(columns))
    assert (tokens == columns).all()
    assert tokens.nbytes == 4 * columns.size
