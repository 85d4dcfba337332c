"""The attention classifier: gradients, masks, accuracy and explanations."""

from __future__ import annotations

import os

import numpy as np

from conftest import data_root
from leafline.operators import attention
from leafline.plans import recommender


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    x, y, p = rng.normal(size=(9, 6)), rng.integers(0, 4, 9), attention.init_params(6, 4, hidden=7)
    _, gradients = attention.loss_and_gradients(p, x, y)
    for name, weights in p.items():
        for _ in range(4):
            at, losses = tuple(rng.integers(0, n) for n in weights.shape), []
            for step in (1e-6, -1e-6):
                moved = {k: v.copy() for k, v in p.items()}
                moved[name][at] += step
                losses.append(attention.loss_and_gradients(moved, x, y)[0])
            assert np.isclose((losses[0] - losses[1]) / 2e-6, gradients[name][at], atol=1e-6)


def test_sparsemax_is_the_nearest_point():
    rng = np.random.default_rng(1)
    scores = rng.normal(size=(50, 5)) * 2
    masks = attention.sparsemax(scores)
    assert np.allclose(masks.sum(axis=1), 1) and (masks >= 0).all() and (masks == 0).any()
    for other in rng.dirichlet(np.ones(5), 200):
        assert (np.sum((masks - scores) ** 2, axis=1) <= np.sum((other - scores) ** 2, axis=1) + 1e-9).all()
    assert np.allclose(attention.sparsemax(np.zeros((1, 4))), 0.25)


def test_predictions_are_right_and_explained(spark):
    rows = recommender.explained_predictions(spark, os.path.join(data_root(), "sf0.1")).collect()
    masks, importance = np.array([r.attention for r in rows]), np.array([r.importance for r in rows])
    assert np.mean([r.label == r.pred_label for r in rows]) >= 0.9
    assert masks.shape[1:] == (5, 10) and (masks >= 0).all() and np.allclose(masks.sum(axis=2), 1) and np.mean(masks == 0) >= 0.25
    assert np.allclose(importance.sum(axis=1), 1) and importance[:, :3].sum(axis=1).mean() < 0.2
    assert (importance >= masks.min(axis=1) - 1e-9).all() and (importance <= masks.max(axis=1) + 1e-9).all()
