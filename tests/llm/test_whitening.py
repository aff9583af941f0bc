import numpy as np
import pytest

from tarmac.llm.whitening import fit_whitening, packed, whitened_components, whole_vectors

SCHEMA = "vec_id bigint, embedding array<float>, component string, n int"


def frame(spark, vectors):
    return spark.createDataFrame([(i, v, "x", 1) for i, v in enumerate(vectors)], SCHEMA)


def expected(vectors, count=8):
    """Means, variances and directions from the whole covariance matrix."""
    x = np.floor(1024 * np.array(vectors, np.float32).astype(float)) + 100_000
    centred = x - x.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(x))
    order = np.argsort(-values)[:count]
    return x.astype(int), centred @ directions[:, order] / np.sqrt(values[order]), values[order] / values.sum()


def test_same_as_the_covariance_matrix(spark):
    rng = np.random.default_rng(3)
    good = (rng.standard_normal((300, 12)) * np.linspace(3, 0.1, 12) + rng.standard_normal(12)).round(3).tolist()
    odd = [None, [], [None] * 12, [float("nan")] + [1.0] * 11, [float("inf")] + [1.0] * 11, [1.0, 2.0]]
    rows = whitened_components(frame(spark, good + odd + good[:1]).repartition(5)).collect()
    x, white, explained = expected(good + good[:1])
    n = len(x)
    assert len(rows) == n * 8 and {r["n"] for r in rows} == {n}
    exact = [sum((n * int(v) - int(s)) ** 2 for v, s in zip(row, x.sum(axis=0))) for row in x]
    got = np.zeros((n, 8))
    for r in rows:
        i = min(r["vec_id"], n - 1)
        assert int(r["deviation"]) == exact[i]
        assert r["explained"] == pytest.approx(explained[r["component"] - 1], rel=1e-9)
        assert r["identity_error"] < 1e-9
        got[i, r["component"] - 1] = r["whitened"]
    signs = np.sign((got * white).sum(axis=0))
    assert np.abs(got * signs - white).max() < 1e-8


def test_equal_and_flat_directions(spark):
    # Four directions of the same spread, two flat ones.
    corners = [[float(s) if k == axis else 0.0 for k in range(6)] for axis in range(4) for s in (-1, 1)]
    blocks = packed(whole_vectors(frame(spark, corners)))
    for seed in range(8):
        fit = fit_whitening(blocks, seed=seed)
        assert len(fit.variances) == 4
        assert fit.variances == pytest.approx([1024**2 / 4] * 4)
        assert np.allclose(fit.components.T @ fit.components, np.eye(4)) and np.allclose(fit.components[4:], 0)


def test_more_flat_directions_than_a_step_takes(spark):
    # Thirty entries that only differ in three directions, one of them far narrower than the others.
    rng = np.random.default_rng(5)
    spread = rng.standard_normal((200, 3)) * [50, 50, 0.05]
    vectors = (np.round(spread * 1024) / 1024) @ np.eye(3, 30)
    fit = fit_whitening(packed(whole_vectors(frame(spark, vectors.tolist()))))
    _, _, explained = expected(vectors, 3)
    assert fit.variances / fit.total_variance == pytest.approx(explained, rel=1e-4)


def test_nothing_to_scale_by(spark):
    for vectors in ([], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 3):
        assert whitened_components(frame(spark, vectors)).collect() == []


def test_large_tables_keep_exact_deviations():
    from tarmac.llm.whitening import Whitening, _deviations

    n = 10**10
    fit = Whitening(n, np.array([100_000 * n, 100_000 * n]), None, None, 1.0)
    assert [int(v) for v in _deviations(np.array([[100_500, 99_000]]), fit).to_pylist()] == [(500**2 + 1000**2) * n**2]
