"""Toxicity scores: exact nearest examples, held-out accuracy, odd input. All texts are made up."""

import math
import random

import numpy as np
import pytest

from fathom.llm import toxicity

SCHEMA = "doc_id long, text string, score string, label string"


def made_up_documents(n=1500):
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefghij", k=4)) for _ in range(300)]
    rows, labels = [], []
    for i in range(n):
        toxic = i % 8 == 0
        text = rng.choices(words, k=rng.randint(5, 60)) + (rng.choices(["grumpf", "Snarl!", "growl"], k=3) if toxic else [])
        rng.shuffle(text)
        rows.append((i, " ".join(text), "x", "y"))
        labels.append((i, int(toxic)))
    return rows, labels


def test_held_out_texts(spark):
    rows, labels = made_up_documents()
    odd = [(9001, None, None, None), (9002, "", None, None), (None, "grumpf growl", None, None), (9003, "x" * 200_000, "", ""), rows[8]]
    docs = spark.createDataFrame(rows + odd, SCHEMA)
    known = spark.createDataFrame([p for p in labels if p[0] % 3] + [(9001, None), (None, 1), (9002, 7)], "doc_id long, toxic int")
    model = toxicity.learn(docs, known)
    assert set(model.idf) == {"grumpf", "snarl", "growl"}
    got = toxicity.score_toxicity(docs, model).collect()
    assert len(got) == len(rows) + len(odd)
    truth = dict(labels)
    held_out = [r for r in got if r.doc_id is not None and r.doc_id % 3 == 0 and r.doc_id in truth]
    assert all((r.score >= 0.5) == bool(truth[r.doc_id]) for r in held_out)
    by_id = {r.doc_id: r for r in got}
    assert by_id[9001].score == by_id[9002].score == by_id[9003].score < 0.05 and by_id[None].score > 0.5
    assert by_id[None].evidence[0].label == 1


@pytest.mark.parametrize("known", [[], [(1, 0)], [(1, 1), (2, 1)]])
def test_few_labels(spark, known):
    docs = spark.createDataFrame(made_up_documents(20)[0], SCHEMA)
    model = toxicity.learn(docs, spark.createDataFrame(known, "doc_id long, toxic int"))
    share = float(bool(known) and known[0][1])
    assert {r.score for r in toxicity.score_toxicity(docs, model).collect()} == {share}
    assert toxicity.score_toxicity(docs.limit(0), model).count() == 0


def test_nearest_examples_are_exact():
    rng = random.Random(2)
    words = {f"w{i}": rng.uniform(0.5, 5) for i in range(40)}
    vectors = [{w: rng.randint(1, 4) for w in rng.sample(list(words), rng.randint(1, 8))} for _ in range(700)]
    model = toxicity.Examples(words, list(range(700)), vectors, [i % 2 for i in range(700)], 0.1)
    for query in vectors[:40]:
        q = model.weigh(query)
        assert math.isclose(sum(x * x for x in q.values()), 1)
        plain = np.array([sum(x * q.get(w, 0) for w, x in model.weigh(v).items()) for v in vectors])
        found, cosines = model.nearest(q, 12)
        assert np.allclose(cosines, np.sort(plain)[::-1][:12]) and np.allclose(plain[found], cosines)
