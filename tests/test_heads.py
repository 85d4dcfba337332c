"""Health-model heads: gradients against finite differences, loss example, training."""

from __future__ import annotations

import math

import numpy as np
import pytest

from leafline.operators import heads
from leafline.plans import health_model


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    p = heads.init_params(6, sensors=7, classes=7, seed=1)
    x = rng.normal(size=(5, 6))
    s = rng.normal(size=(5, 7))
    y = np.array([0, 3, 6, 2, 2])
    t = np.full(5, 0.5)
    g = heads.gradients(p, heads.forward(p, x, s), y, t)
    for name in ["wv1", "bv2", "wf1", "ws1", "wi1", "bi2", "ws2"]:
        flat = p[name].reshape(-1)
        for idx in rng.choice(flat.size, size=min(5, flat.size), replace=False):
            old = flat[idx]
            flat[idx] = old + 1e-6
            up = heads.multitask_loss(heads.forward(p, x, s), y, t)
            flat[idx] = old - 1e-6
            down = heads.multitask_loss(heads.forward(p, x, s), y, t)
            flat[idx] = old
            assert g[name].reshape(-1)[idx] == pytest.approx((up - down) / 2e-6, abs=1e-6)


def test_loss_with_zero_logits():
    p = {k: np.zeros_like(v) for k, v in heads.init_params(4).items()}
    c = heads.forward(p, np.ones((3, 4)), np.zeros((3, 7)))
    assert heads.multitask_loss(c, np.array([0, 1, 2]), np.full(3, 0.5)) == pytest.approx(0.9 * math.log(7))


def test_fit_heads_predicts_test_split(spark, sf001, scratch):
    out = health_model.fit_health_heads(spark, sf001, epochs=5, out_dir=scratch).toPandas()
    assert (out.label_id == out.pred_id).mean() >= 0.95
    assert out.path.is_unique
    assert all(abs(sum(p) - 1) < 1e-9 for p in out.probs)
    log = spark.read.parquet(scratch + "/val_log").count()
    assert log == 5
    losses = spark.read.parquet(scratch + "/batch_log").where("loss IS NOT NULL").groupBy("epoch").avg("loss").toPandas()
    by_epoch = losses.set_index("epoch")["avg(loss)"]
    assert by_epoch[5] < by_epoch[1]
    report = health_model.evaluate_health_heads(spark, sf001, out_dir=scratch + "/reports", model_dir=scratch).toPandas()
    assert len(report) and spark.read.parquet(scratch + "/reports/confusion_matrix").groupBy().sum().count() == 1


def test_training_does_not_depend_on_partitions(spark, sf0001, scratch):
    data = health_model.labeled_embeddings(spark, sf0001)
    train, val = data.where("split = 'train'"), data.where("split = 'val'")
    weights = [
        heads.fit(spark, train.repartition(n), val, 576, f"{scratch}/{n}", epochs=2, group_rows=20)[0] for n in (1, 5)
    ]
    assert all(np.allclose(weights[0][k], weights[1][k], rtol=0, atol=1e-9) for k in weights[0])
