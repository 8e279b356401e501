"""Embedding operators against plain numpy, on made-up vectors with odd rows."""

import numpy as np
import pytest

from pickwise.llm.hard_negatives import WINDOW, angles, hard_negatives, score_bounds, scores
from pickwise.llm.whitening import whitened_components

SCHEMA = "vec_id long, embedding array<float>, label int, x string, block string"


def embedding_rows(n=900, size=12, seed=1):
    """Vectors around three centres, with equal ones, a zero, and rows that can't take part."""
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(3, size))
    label = draw.integers(0, 3, n)
    vectors = (centres[label] + draw.normal(size=(n, size)) * 0.4).astype(np.float32)
    vectors[5] = vectors[6] = vectors[100]
    vectors[7] = 0
    rows = [(int(i), v.tolist(), int(k), "clash", "clash") for i, (v, k) in enumerate(zip(vectors, label))]
    bad = [None, [None] * size, [float("nan")] * size, [float("inf")] + [0.0] * (size - 1), [1.0], []]
    rows += [(n + i, v, 1, "clash", "clash") for i, v in enumerate(bad)]
    return [*rows, (None, rows[0][1], 1, "clash", "clash"), rows[3]]


def usable(rows, size=12):
    return [r for r in rows if r[0] is not None and r[1] is not None and len(r[1]) == size and None not in r[1] and np.isfinite(r[1]).all()]


def test_whitening_matches_the_covariance(spark):
    rows = embedding_rows()
    got = whitened_components(spark.createDataFrame(rows, SCHEMA), 4).collect()
    known = usable(rows)
    x = np.array([np.floor(np.array(r[1], float) * 64).astype(np.int64) + 1_000_000 for r in known])
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    variances, components = np.linalg.eigh(np.cov(fit.T, bias=True))
    variances, components = variances[::-1][:4], components[:, ::-1][:, :4]
    plain = (x - total / n) @ components / np.sqrt(variances)
    assert len(got) == 4 * len(known)
    for place in range(4):
        own = {r["vec_id"]: r for r in got if r["component"] == place + 1}
        found = np.array([own[r[0]]["whitened"] for r in known])
        sign = np.sign(found @ plain[:, place])
        assert np.allclose(found * sign, plain[:, place], atol=1e-8)
        one = own[0]
        assert one["explained"] == pytest.approx(variances[place] / np.trace(np.cov(fit.T, bias=True)))
        assert one["identity_error"] < 1e-9 and one["n"] == n
    assert {r["vec_id"]: r["deviation"] for r in got} == {r[0]: int(((n * v - total) ** 2).sum()) for r, v in zip(known, x)}


def test_vectors_without_spread(spark):
    assert whitened_components(spark.createDataFrame([], SCHEMA)).count() == 0
    same = [(i, [1.0, 2.0], 0, "", "") for i in range(3)]
    assert whitened_components(spark.createDataFrame(same, SCHEMA)).count() == 0
    line = [(i, [float(i), 2.0 * i], 0, "", "") for i in range(5)]
    assert whitened_components(spark.createDataFrame(line, SCHEMA)).count() == 5  # a line has one direction


def test_bounds_hold_for_every_pair():
    draw = np.random.default_rng(4)
    a, b = (np.floor(draw.normal(size=(n, 6)) * draw.integers(1, 300, (n, 1))).astype(np.int64) for n in (40, 200))
    pivots = b[:5] / np.linalg.norm(b[:5], axis=1)[:, None]
    angle, length = angles(b, pivots)
    low, high = score_bounds(angles(a, pivots), np.stack([angle, angle], axis=1), np.stack([length, length], axis=1))
    score = scores(a, b)
    assert (low <= score).all() and (score <= high).all()
    assert (high < np.linalg.norm(a, axis=1)[:, None] * length * 0.9).mean() > 0.1  # they do exclude something


def plain_negatives(rows, every, k=5, least=80):
    known = {r[0]: r for r in usable(rows) if r[2] is not None}
    x = {i: np.floor(np.array(r[1], float) * 256).astype(np.int64) for i, r in known.items()}
    found = []
    for a in known:
        if a % every:
            continue
        ranked = sorted((-int(x[a] @ x[i]), i) for i in known if i != a)
        for p, positive in [r for r in ranked if known[r[1]][2] == known[a][2]][:k]:
            below = [r for r in ranked if known[r[1]][2] != known[a][2] and least * -p <= 100 * -r[0] <= 100 * -p][:k]
            found += [(a, positive, rank, i, -p, -s) for rank, (s, i) in enumerate(below, 1)]
    return sorted(found)


def test_hard_negatives_match_a_full_comparison(spark, monkeypatch):
    from pickwise.llm import hard_negatives as module

    monkeypatch.setattr(module, "ROWS", 300)
    monkeypatch.setattr(module, "ANCHORS", 20)
    rows = embedding_rows(4 * WINDOW) + [(5000, [0.5] * 12, None, "", "")]
    got = hard_negatives(spark.createDataFrame(rows, SCHEMA), every=20)
    assert sorted(map(tuple, got.collect())) == plain_negatives(rows, 20)
    assert hard_negatives(spark.createDataFrame([], SCHEMA)).count() == 0


def test_blocks_of_vectors_never_pass_through_the_driver(spark):
    found = hard_negatives(spark.createDataFrame(embedding_rows(), SCHEMA), every=20)
    assert found.collect()
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
