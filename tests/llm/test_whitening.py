"""Whitened vectors against numpy, on vectors made up for the test."""

import math

import numpy as np
import pytest

from ledgerlane.llm.whitening import scatter, centred_blocks, whiten

SCHEMA = "vec_id long, embedding array<float>, component string"


def _vectors(n, size):
    draw = np.random.default_rng(4)
    base = draw.normal(size=(n, size)) * np.linspace(2, 0.2, size) @ draw.normal(size=(size, size))
    return base.astype("float32") / 4


def test_whitening_matches_numpy(spark):
    vectors = _vectors(700, 7)
    odd = [None, [], [1.0] * 6 + [None], [math.nan] + [0.0] * 6, [math.inf] + [0.0] * 6]
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(vectors)]
    rows += [(None, vectors[0].tolist(), "clash")] + [(5, vectors[1].tolist(), "clash")] * 900
    rows += [(10_000 + i, v, "clash") for i, v in enumerate(odd)]
    got = whiten(spark.createDataFrame(rows, SCHEMA).repartition(6)).collect()

    x = np.floor(vectors.astype("float64") * 256).astype("int64")
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    covariance = np.cov(fit.T, bias=True)
    values, directions = np.linalg.eigh(covariance)
    assert len(got) == 4 * (len(vectors) + 901) and {r.n for r in got} == {n}
    assert {r.identity_error for r in got}.pop() < 1e-9
    for k in range(1, 5):
        part = [r for r in got if r.component == k]
        mine = {r.vec_id: r.whitened for r in part if r.vec_id not in (None, 5)}
        plain = (x - sums / n) @ directions[:, -k] / values[-k] ** 0.5
        plain = np.array([plain[i] for i in mine])
        found = np.array(list(mine.values()))
        assert np.allclose(found, plain * np.sign(plain @ found), atol=1e-9)
        assert {r.explained for r in part}.pop() == pytest.approx(values[-k] / values.sum())
    exact = {i: int(sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[i], sums))) for i in range(700)}
    assert all(r.deviation == exact[r.vec_id] for r in got if r.vec_id not in (None, 5))


def test_rows_are_split_over_tasks_without_changing_the_sum(spark, monkeypatch):
    monkeypatch.setattr("ledgerlane.llm.whitening.TASK_BYTES", 4096)
    monkeypatch.setattr("ledgerlane.llm.whitening.ROWS_PER_BLOCK", 16)
    x = np.arange(600).reshape(200, 3) % 17
    rows = spark.createDataFrame([(i, r) for i, r in enumerate(x.tolist())], "index long, x array<long>")
    assert np.array_equal(scatter(centred_blocks(rows, [0.0] * 3, 200)), x.T @ x)


def test_vectors_without_variance(spark):
    """Copies of one vector, fewer entries than components, no usable vector, mixed lengths."""
    same = spark.createDataFrame([(i, [0.5, 0.25], "") for i in range(3)], SCHEMA)
    assert [(r.component, r.n, r.deviation, r.whitened, r.explained, r.identity_error)
            for r in whiten(same).where("vec_id = 1").orderBy("component").collect()] == [
        (1, 1, 0, None, None, None), (2, 1, 0, None, None, None)]
    line = spark.createDataFrame([(0, [0.0, 1.0], ""), (1, [1.0, 1.0], "")], SCHEMA)
    found = whiten(line).orderBy("component", "vec_id").collect()
    assert [r.whitened and abs(r.whitened) for r in found] == pytest.approx([1.0, 1.0, None, None])
    assert whiten(same.where("vec_id > 5")).collect() == []
    with pytest.raises(ValueError):
        whiten(spark.createDataFrame([(0, [0.0, 1.0], ""), (1, [1.0], "")], SCHEMA))
