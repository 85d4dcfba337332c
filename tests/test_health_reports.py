"""Classifier reports against SQL checks and the published 525-frame report."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, duck
from leafline.functions.vocab import HEALTH_CLASSES
from leafline.operators import evaluation
from leafline.plans import health


@pytest.mark.parametrize("fn,sql", [
    (health.frame_predictions, health.PREDICT_FRAME_CLASSES_SQL),
    (health.frame_accuracy, health.FRAME_ACCURACY_SQL),
    (health.frame_confusion_matrix, health.CONFUSION_MATRIX_SQL),
    (health.frame_classification_report, health.CLASSIFICATION_REPORT_SQL),
    (health.frame_per_class_accuracy, health.PER_CLASS_ACCURACY_SQL),
    (health.run_training_curves, health.TRAINING_CURVES_SQL),
    (health.run_best_epoch, health.BEST_EPOCH_SQL),
])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, fn, sql):
    tables = request.getfixturevalue(which)
    assert_same_rows(fn(spark, tables), duck(sql, tables))


# A confusion matrix consistent with the published per-class precision and
# recall (its off-diagonal cells are invented to fit the column totals).
PUBLISHED = [
    [67, 8, 0, 0, 0, 0, 0],
    [0, 64, 11, 0, 0, 0, 0],
    [19, 0, 53, 3, 0, 0, 0],
    [0, 0, 0, 75, 0, 0, 0],
    [0, 0, 0, 11, 61, 0, 3],
    [0, 0, 0, 0, 2, 63, 10],
    [0, 0, 0, 0, 7, 5, 63],
]


def test_published_report(spark):
    rows = [(t, p) for t in range(7) for p in range(7) for _ in range(PUBLISHED[t][p])]
    scored = spark.createDataFrame(rows, "true_id int, pred_id int")
    matrix = evaluation.confusion_matrix(spark, scored)
    report = {r.row: r for r in evaluation.classification_report(spark, matrix).collect()}
    assert round(report["accuracy"].f1, 4) == 0.8495
    assert report["accuracy"].support == 525
    assert round(report["macro avg"].precision, 4) == 0.8522
    assert round(report["macro avg"].recall, 4) == 0.8495
    assert round(report["macro avg"].f1, 4) == 0.8482
    assert round(report["Healthy"].precision, 4) == 0.7791
    assert round(report["Phosphorus Deficiency"].f1, 4) == 0.9146
    per = {r.true_id: r for r in evaluation.per_class_accuracy(spark, matrix).collect()}
    assert per[3].accuracy == 1.0 and per[0].label == HEALTH_CLASSES[0]


def test_best_epoch_example_and_patience(spark):
    curves = spark.createDataFrame(
        [(1, 1, 0.5), (1, 2, 0.7), (1, 3, 0.7), (1, 4, 0.6), (2, 1, 0.0), (2, 2, 0.0), (2, 3, 0.9), (3, 1, None)],
        "run_id long, epoch int, val_acc double",
    )
    out = {r.run_id: r for r in evaluation.best_epoch(curves).collect()}
    assert out[1].best_epoch == 2 and out[1].epochs == 4
    assert out[2].best_epoch == 3
    assert out[3].best_epoch is None and out[3].epochs == 1
    stopped = {r.run_id: r for r in evaluation.best_epoch(curves, patience=2).collect()}
    assert stopped[2].best_epoch is None
    assert stopped[1].best_epoch == 2


def test_absent_class_has_zero_accuracy(spark):
    scored = spark.createDataFrame([(0, 0), (1, 0)], "true_id int, pred_id int")
    per = {r.true_id: r for r in evaluation.per_class_accuracy(spark, evaluation.confusion_matrix(spark, scored)).collect()}
    assert per[5].total == 0 and per[5].accuracy == 0.0
    report = {r.row: r for r in evaluation.classification_report(spark, evaluation.confusion_matrix(spark, scored)).collect()}
    assert report["Water Stress"].precision == 0.0
