"""Crop recommender: held-out accuracy, identical reload, set-points within limits."""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.linalg import Vectors

from leafline.operators import crop_model
from leafline.functions.vocab import SETPOINT_LIMITS
from leafline.plans import recommender


def test_training_table(spark, sf001, scratch):
    t = recommender.training_table(spark, sf001, out_dir=scratch).toPandas()
    assert t.sample_id.is_unique and (t.split == "test").sum() == math.ceil(0.2 * len(t))
    assert all(len(f) == 10 for f in t.features)


def test_reload_scores_identically_and_is_accurate(spark, sf001, scratch):
    out = recommender.save_load_check(spark, sf001, scratch).toPandas()
    assert out.identical.all()
    scored = recommender.score_saved(spark, sf001, scratch).toPandas()
    assert scored.sample_id.is_unique
    assert (scored.label == scored.pred_label).mean() >= 0.9
    assert all(abs(sum(p) - 1) < 1e-9 and min(p) >= 0 for p in scored.probs)


def test_setpoints_within_limits_and_published(spark, sf0001, scratch):
    sp = recommender.setpoint_table(spark, sf0001, scratch).toPandas()
    for name, (lo, hi) in SETPOINT_LIMITS.items():
        assert sp[name].between(lo, hi).all()
    unknown = spark.createDataFrame([(1, None, 1, "strawberry")], "farm_id long, ts timestamp, seq long, selected_crop string")
    rec = recommender.publish(unknown, spark.createDataFrame(sp)).first()
    assert rec.status == "unknown crop" and rec.ai_output.suggested_conditions is None


def test_setpoint_network_equals_the_trained_model(spark):
    rng = np.random.default_rng(3)
    rows = [(Vectors.dense(x), float(x[0] + x[1] > 0) + float(x[2] > 0.5)) for x in rng.normal(size=(60, 4))]
    table = spark.createDataFrame(rows, ["features", "label"])
    model = MultilayerPerceptronClassifier(layers=[4, 7, 5, 3], maxIter=15, seed=1).fit(table)
    params = crop_model._unpack(model.weights.toArray(), [4, 7, 5, 3])
    for row in model.transform(table).collect():
        ours = crop_model._forward(params, row.features.toArray())[-1]
        assert np.abs(ours - row.probability.toArray()).max() < 1e-9


def test_setpoint_search_raises_the_wanted_crop(spark):
    rng = np.random.default_rng(5)
    rows = [(Vectors.dense(x), float(np.argmax(x[:3]))) for x in rng.normal(size=(200, 4))]
    model = MultilayerPerceptronClassifier(layers=[4, 8, 3], maxIter=60, seed=1).fit(spark.createDataFrame(rows, ["features", "label"]))
    params = crop_model._unpack(model.weights.toArray(), [4, 8, 3])
    for crop in range(3):
        start = np.zeros(4)
        before, slope = crop_model._prob_grad(params, start, crop)
        after, _ = crop_model._prob_grad(params, start + 0.1 * slope / np.linalg.norm(slope), crop)
        assert after > before
