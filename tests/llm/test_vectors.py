"""Whitening and hard negatives on small made-up vectors, against plain numpy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from strideflow.llm import hard_negatives, whitening

ODD = [(900, None, 1), (901, [float("nan")] * 8, 1), (902, [1.0, None] * 4, 1), (903, [float("inf")] * 8, 1), (904, [], 1),
       (905, [1.0, 2.0], 1), (906, [1e30] * 8, 1)]


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")


def whole(vector):
    return np.floor(256 * np.array(vector)).astype(np.int64)


@pytest.mark.parametrize("values", [
    np.linspace(100, 1, 24), np.r_[5.0, np.ones(11), np.zeros(12)], np.r_[1 + 1e-12 * np.arange(12), np.zeros(12)], np.zeros(24)])
def test_eigenvectors_are_exact_even_when_eigenvalues_agree(values):
    turn = np.linalg.qr(np.random.default_rng(1).standard_normal((24, 24)))[0]
    covariance = (turn * values) @ turn.T
    found, vectors = whitening.eigenpairs((covariance + covariance.T) / 2)
    assert np.allclose(found, np.sort(values)[::-1], atol=1e-13 * max(values.max(), 1))
    assert np.abs(vectors.T @ vectors - np.eye(24)).max() < 1e-15
    assert np.abs(covariance @ vectors - vectors * found).max() <= 1e-14 * max(values.max(), 1)


def test_whitening_matches_numpy(spark):
    draw = np.random.default_rng(2)
    rows = [(k, (draw.standard_normal(8) * np.arange(1, 9)).tolist(), k) for k in range(200)]
    rows += [(k, rows[3][1], 0) for k in range(300, 350)] + [(3, rows[3][1], 3)]  # copies count once
    got = whitening.whiten(table(spark, rows + ODD), keep=["vec_id", "label"]).collect()
    assert len(got) == 4 * len(rows)
    fit = np.unique([whole(r[1]) for r in rows], axis=0)
    n, mean = len(fit), fit.mean(0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    vectors = {r[0]: whole(r[1]) for r in rows}
    signs = {}
    for r in got:
        x, c = vectors[r.row.vec_id], -r.component
        want = (x - mean) @ axes[:, c] / np.sqrt(values[c])
        assert abs(r.whitened - signs.setdefault(c, np.sign(want * r.whitened)) * want) < 1e-9
        assert r.n == n and r.deviation == ((n * x - fit.sum(0)) ** 2).sum()
        assert abs(r.explained - values[c] / values.sum()) < 1e-12 and r.identity_error < 1e-10


def test_whitening_without_variance(spark):
    one = whitening.whiten(table(spark, [(1, [0.5, 0.5], 1), (2, [0.5, 0.5], 1)]), keep=["vec_id"]).collect()
    assert len(one) == 4 and all((r.n, r.deviation, r.whitened, r.explained, r.identity_error) == (1, 0, None, None, None) for r in one)
    line = whitening.whiten(table(spark, [(1, [1.0, 1.0], 1), (2, [0.0, 0.0], 1)]), keep=["vec_id"]).collect()
    assert sorted((r.component, r.whitened is None) for r in line) == [(1, False), (1, False), (2, True), (2, True)]
    assert whitening.whiten(table(spark, ODD[:5]), keep=["vec_id"]).count() == 0


def plain_negatives(rows):
    ids, labels, x = np.array([r[0] for r in rows]), np.array([r[2] for r in rows]), np.stack([whole(r[1]) for r in rows])
    out = []
    for a in np.flatnonzero(ids % 10 == 0):
        score = x @ x[a]
        order = np.lexsort((ids, -score))
        for p in [i for i in order if i != a and labels[i] == labels[a]][:5]:
            fits = [i for i in order if labels[i] != labels[a] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            out += [(ids[a], ids[p], k + 1, ids[i], score[p], score[i]) for k, i in enumerate(fits[:10])]
    return sorted(tuple(map(int, r)) for r in out)


@pytest.mark.parametrize("size, pass_anchors", [(8, 8192), (8, 7), (70, 8192)])
def test_hard_negatives_match_all_pairs(spark, monkeypatch, size, pass_anchors):
    monkeypatch.setattr(hard_negatives, "PASS_ANCHORS", pass_anchors)
    draw = np.random.default_rng(3)
    rows = [(k, (draw.standard_normal(size) + 0.5).round(1).tolist(), k % 3) for k in range(3000 if size == 8 else 300)]
    rows += [(5000 + k, rows[k % 20][1], k % 2) for k in range(60)] + [(6001, [0.0] * size, 1)]  # ties, and a zero vector
    found = hard_negatives.mine(table(spark, rows + ODD + [(6010, rows[0][1], None), (None, rows[0][1], 1)]), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == plain_negatives(rows)


def test_intervals_hold_every_inner_product():
    draw = np.random.default_rng(4)
    x = np.r_[draw.standard_normal((200, 70)), np.zeros((1, 70)), np.ones((1, 70))]
    turn = hard_negatives.rotation(70)
    a, b = hard_negatives.encode(x, turn, 7), hard_negatives.encode(x, turn, 4)
    estimate, error = hard_negatives.intervals(a, np.linalg.norm(x, axis=1), b, 70)
    assert (np.abs(x @ x.T - estimate) <= error + 1e-4).all() and error.mean() < 0.3 * 70


def test_no_anchors_and_no_rows(spark):
    rows = table(spark, [(1, [1.0, 2.0], 1), (2, [1.0, 2.0], 2)])
    assert hard_negatives.mine(rows, F.col("vec_id") == 7).count() == 0
    assert hard_negatives.mine(rows, F.col("vec_id") == 1).count() == 0  # no positives
    assert hard_negatives.mine(rows.limit(0), F.lit(True)).count() == 0
