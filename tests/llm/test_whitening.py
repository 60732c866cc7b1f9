import numpy as np
import pytest
from pyspark.sql import functions as F

from riskpair.llm.whitening import leading_components, on_grid, whiten

GRID = "vec_id long, v array<long>"


def check(rows, vectors, components):
    """Compare with the eigenvectors of the whole covariance; `vectors` maps an id to its vector."""
    x = np.array([vectors[i] for i in vectors])
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(0)
    centre = distinct - sums / n
    e, u = np.linalg.eigh(centre.T @ centre / n)
    e, u = e[::-1], u[:, ::-1]
    count = min(components, int((e > 1e-9 * e[0]).sum()))
    found = {(r.vec_id, r.component): r for r in rows}
    assert sorted(found) == sorted((i, c + 1) for i in vectors for c in range(count)) and len(found) == len(rows)
    for c in range(count):
        want = (x - sums / n) @ u[:, c] / np.sqrt(e[c])
        got = np.array([found[i, c + 1].whitened for i in vectors])
        assert np.allclose(got * np.sign(got @ want), want, atol=1e-8)
        assert found[next(iter(vectors)), c + 1].explained == pytest.approx(e[c] / e.sum())
    for i, own in vectors.items():
        r = found[i, 1]
        assert r.n == n and r.deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(own, sums)) and r.identity_error < 1e-9


def test_matches_the_full_covariance(spark):
    draw = np.random.default_rng(1)
    x = (10 * draw.standard_normal((3000, 40)) * np.linspace(1, 2, 40) @ np.linalg.qr(draw.standard_normal((40, 40)))[0]).astype(int) + 1_000_000
    x[:1000] = x[0]
    vectors = {i: v for i, v in enumerate(x.tolist())}
    docs = spark.createDataFrame(list(vectors.items()), GRID).withColumns({c: F.lit("x") for c in ("n", "component", "vector", "whitened")})
    check(whiten(docs, "vec_id", "v", 6).collect(), vectors, 6)


def test_few_directions_and_odd_rows(spark):
    vectors = {0: [1, 2, 3], 1: [2, 4, 3], 2: [3, 6, 3], 3: [3, 6, 3]}
    odd = [(4, None), (5, [1, None, 2]), (6, []), (7, [1, 2])]
    rows = spark.createDataFrame([*vectors.items(), *odd], GRID)
    check(whiten(rows, "vec_id", "v").collect(), vectors, 16)
    assert whiten(rows.where("vec_id = 3"), "vec_id", "v").count() == 0
    assert whiten(rows.limit(0), "vec_id", "v").count() == 0


def test_grid_rounds_down_and_leaves_out_what_is_no_number(spark):
    nan, inf = float("nan"), float("inf")
    rows = spark.createDataFrame([(0, [0.5, -0.01]), (1, None), (2, [nan]), (3, [-inf]), (4, [None])], "vec_id long, v array<float>")
    assert [tuple(r) for r in on_grid(rows, "v", 64).collect()] == [(0, [32, -1])]


@pytest.mark.parametrize("top", [1.0, 1.5, 1e4])
def test_close_and_distant_eigenvalues(top):
    draw = np.random.default_rng(2)
    u = np.linalg.qr(draw.standard_normal((80, 80)))[0]
    e = np.r_[top, np.linspace(0.99, 0.8, 79)]
    passes = []
    multiply = lambda block: passes.append(1) or u @ (e[:, None] * (u.T @ block))
    found, vectors, _ = leading_components(multiply, 80, 8)
    assert np.allclose(found, e[:8], rtol=1e-12) and np.allclose(np.abs(u[:, :8].T @ vectors), np.eye(8), atol=1e-8)
    assert len(passes) < 150
