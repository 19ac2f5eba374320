"""Page authority against a dense solution of the same equations."""

import numpy as np
import pytest

from fathom.operators.authority import rank_pages


def dense(pages, links, damping=0.85):
    links = {(a, b) for a, b in links if a != b}
    nodes = sorted(set(pages) | {n for link in links for n in link})
    at, n = {u: i for i, u in enumerate(nodes)}, len(nodes)
    m = np.zeros((n, n))
    for a, b in links:
        m[at[b], at[a]] = 1 / sum(x == a for x, _ in links)
    m[:, m.sum(0) == 0] = 1 / n
    x = np.linalg.solve(np.eye(n) - damping * m, np.full(n, (1 - damping) / n))
    return {u: (sum(b == u for _, b in links), x[at[u]]) for u in nodes}


@pytest.mark.parametrize("seed", [1, 2])
def test_authority(spark, seed):
    rng = np.random.default_rng(seed)
    pages = [f"p{i}" for i in range(30)]
    links = [(f"p{a}", f"p{b}" if c else f"t{b}") for a, b, c in rng.integers(0, (20, 30, 2), (90, 3))]
    links += links[:9] + [("p1", "p1"), ("p2", "p3"), ("p3", "p2")]
    got = rank_pages(spark.createDataFrame([(p,) for p in pages + pages[:3]], "url string"),
                     spark.createDataFrame(links, "source string, target string")).collect()
    expected = dense(pages, links)
    assert {r.url: r.n_inlinks for r in got} == {u: n for u, (n, _) in expected.items()}
    assert all(abs(r.authority - expected[r.url][1]) < 1e-9 for r in got)
    assert sum(r.authority for r in got) == pytest.approx(1)


def test_without_links(spark):
    none = spark.createDataFrame([], "source string, target string")
    got = rank_pages(spark.createDataFrame([("a",), ("b",)], "url string"), none).collect()
    assert sorted(map(tuple, got)) == [("a", 0, 0.5), ("b", 0, 0.5)]
    assert rank_pages(spark.createDataFrame([], "url string"), none).count() == 0
