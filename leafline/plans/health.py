"""Leaf-health classifier reports from camera frames, reviews and training logs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leafline.functions.columns import argmax, class_name
from leafline.functions.vocab import HEALTH_CLASSES
from leafline.operators import evaluation
from leafline.operators.sensors import fused_vector
from leafline.plans.sensors import frame_diagnoses
from leafline.sources.tables import read_table

_NAMES_SQL = "[" + ", ".join(f"'{n}'" for n in HEALTH_CLASSES) + "]"
_LOWER_NAMES_SQL = "[" + ", ".join(f"'{n.lower()}'" for n in HEALTH_CLASSES) + "]"


def frame_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted health class of every frame that has class probabilities."""
    frames = read_table(spark, tables_dir, "camera_frames")
    return evaluation.predict_from_probs(frames).select("frame_id", "pred_id", "pred_label", "confidence")


PREDICT_FRAME_CLASSES_SQL = f"""
SELECT frame_id,
       CAST(list_position(neural_probs, list_max(neural_probs)) - 1 AS INTEGER) AS pred_id,
       {_NAMES_SQL}[list_position(neural_probs, list_max(neural_probs))] AS pred_label,
       list_max(neural_probs) AS confidence
FROM camera_frames WHERE neural_probs IS NOT NULL
"""

# Frames with probabilities whose latest review names a class.
_SCORED_SQL = f"""
latest AS (
  SELECT frame_id, label FROM (
    SELECT frame_id, label,
           ROW_NUMBER() OVER (PARTITION BY frame_id ORDER BY reviewed_at DESC, review_id DESC) AS rn
    FROM frame_reviews) WHERE rn = 1),
truth AS (
  SELECT frame_id,
         list_position({_LOWER_NAMES_SQL}, lower(regexp_replace(label, '^\\s+|\\s+$', '', 'g'))) - 1 AS true_id
  FROM latest),
scored AS (
  SELECT f.frame_id, f.model_version, t.true_id,
         list_position(f.neural_probs, list_max(f.neural_probs)) - 1 AS pred_id
  FROM camera_frames f JOIN truth t ON f.frame_id = t.frame_id
  WHERE f.neural_probs IS NOT NULL AND t.true_id IS NOT NULL AND t.true_id >= 0)
"""


def _scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.scored_frames(
        read_table(spark, tables_dir, "camera_frames"), read_table(spark, tables_dir, "frame_reviews")
    )


def frame_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy of the deployed classifier against the latest reviews, per model version."""
    return evaluation.accuracy_by(_scored(spark, tables_dir), ["model_version"]).select(
        "model_version", "total", "correct", "accuracy"
    )


FRAME_ACCURACY_SQL = f"""
WITH {_SCORED_SQL}
SELECT model_version, COUNT(*) AS total, COUNT(*) FILTER (WHERE true_id = pred_id) AS correct,
       COUNT(*) FILTER (WHERE true_id = pred_id) / GREATEST(COUNT(*), 1) AS accuracy
FROM scored GROUP BY model_version
"""


def frame_confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense 7 x 7 true-by-predicted counts of reviewed frames."""
    return evaluation.confusion_matrix(spark, _scored(spark, tables_dir))


_GRID_SQL = f"""
grid AS (
  SELECT t.i AS true_id, p.i AS pred_id, {_NAMES_SQL}[t.i + 1] AS true_label, {_NAMES_SQL}[p.i + 1] AS pred_label
  FROM range(0, {len(HEALTH_CLASSES)}) t(i), range(0, {len(HEALTH_CLASSES)}) p(i)),
cm AS (
  SELECT g.true_id::INTEGER AS true_id, g.pred_id::INTEGER AS pred_id, g.true_label, g.pred_label,
         (SELECT COUNT(*) FROM scored s WHERE s.true_id = g.true_id AND s.pred_id = g.pred_id) AS n
  FROM grid g)
"""

CONFUSION_MATRIX_SQL = f"WITH {_SCORED_SQL}, {_GRID_SQL} SELECT * FROM cm"


def frame_classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision, recall, F1 and support per class plus accuracy, macro and weighted rows."""
    return evaluation.classification_report(spark, frame_confusion_matrix(spark, tables_dir))


CLASSIFICATION_REPORT_SQL = f"""
WITH {_SCORED_SQL}, {_GRID_SQL},
per AS (
  SELECT true_id,
         SUM(n) AS support,
         SUM(CASE WHEN true_id = pred_id THEN n ELSE 0 END) AS tp,
         (SELECT SUM(n) FROM cm c2 WHERE c2.pred_id = cm.true_id) AS predicted
  FROM cm GROUP BY true_id),
m AS (
  SELECT {_NAMES_SQL}[true_id + 1] AS row,
         CASE WHEN predicted > 0 THEN tp / predicted ELSE 0.0 END AS precision,
         CASE WHEN support > 0 THEN tp / support ELSE 0.0 END AS recall,
         support, tp
  FROM per),
c AS (
  SELECT row, precision, recall,
         CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1,
         support, tp FROM m),
t AS (SELECT SUM(support) AS total, SUM(tp) AS correct FROM c)
SELECT row, precision, recall, f1, support FROM c
UNION ALL SELECT 'accuracy', NULL, NULL, CASE WHEN total > 0 THEN correct / total ELSE 0.0 END, total FROM t
UNION ALL SELECT 'macro avg', AVG(precision), AVG(recall), AVG(f1), (SELECT total FROM t) FROM c
UNION ALL SELECT 'weighted avg',
  CASE WHEN SUM(support) > 0 THEN SUM(precision * support) / SUM(support) ELSE 0.0 END,
  CASE WHEN SUM(support) > 0 THEN SUM(recall * support) / SUM(support) ELSE 0.0 END,
  CASE WHEN SUM(support) > 0 THEN SUM(f1 * support) / SUM(support) ELSE 0.0 END,
  (SELECT total FROM t) FROM c
"""


def frame_per_class_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each true class's reviewed frames predicted correctly."""
    return evaluation.per_class_accuracy(spark, frame_confusion_matrix(spark, tables_dir))


PER_CLASS_ACCURACY_SQL = f"""
WITH {_SCORED_SQL}, {_GRID_SQL}
SELECT true_id, {_NAMES_SQL}[true_id + 1] AS label, SUM(n) AS total,
       SUM(CASE WHEN true_id = pred_id THEN n ELSE 0 END) AS correct,
       SUM(CASE WHEN true_id = pred_id THEN n ELSE 0 END) / GREATEST(SUM(n), 1) AS accuracy
FROM cm GROUP BY true_id
"""


def run_training_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and epoch: batches, mean batch loss and validation accuracy."""
    return evaluation.training_curves(read_table(spark, tables_dir, "train_batches")).select(
        "run_id", "epoch", "batches", "train_loss", "val_acc"
    )


TRAINING_CURVES_SQL = """
WITH d AS (SELECT DISTINCT ON (run_id, epoch, batch_id) * FROM train_batches)
SELECT run_id, epoch, COUNT(*) AS batches,
       CASE WHEN COUNT(*) FILTER (WHERE isnan(loss)) > 0 THEN 'NaN'::DOUBLE ELSE AVG(loss) END AS train_loss,
       MAX(CASE WHEN val_correct IS NOT NULL AND val_total IS NOT NULL AND val_total <> 0
                THEN val_correct / val_total END) AS val_acc
FROM d GROUP BY run_id, epoch
"""


def run_best_epoch(spark: SparkSession, tables_dir: str, patience: int | None = None) -> DataFrame:
    """Each run's best epoch by validation accuracy, the checkpoint evaluation loads."""
    return evaluation.best_epoch(run_training_curves(spark, tables_dir), patience)


BEST_EPOCH_SQL = f"""
WITH curves AS ({TRAINING_CURVES_SQL}),
w AS (
  SELECT run_id, epoch, val_acc,
         COALESCE(MAX(val_acc) OVER (PARTITION BY run_id ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0) AS best_before
  FROM curves WHERE val_acc IS NOT NULL),
imp AS (SELECT run_id, epoch, val_acc FROM w WHERE val_acc > GREATEST(best_before, 0.0)),
last AS (SELECT run_id, arg_max(epoch, epoch) AS best_epoch, arg_max(val_acc, epoch) AS best_val_acc FROM imp GROUP BY run_id),
n AS (SELECT run_id, COUNT(*) AS epochs FROM curves GROUP BY run_id)
SELECT n.run_id, CAST(last.best_epoch AS INTEGER) AS best_epoch, last.best_val_acc, n.epochs
FROM n LEFT JOIN last ON n.run_id = last.run_id
"""


def fused_diagnosis_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often camera and fused diagnosis agree with people's latest reviews, per source and class."""
    truth = evaluation.latest_review_labels(read_table(spark, tables_dir, "frame_reviews")).where("true_id IS NOT NULL")
    frames = frame_diagnoses(spark, tables_dir).join(truth.select("frame_id", "true_id"), "frame_id")
    return frames.groupBy("source", "true_id").agg(
        F.count(F.lit(1)).alias("frames"),
        F.count_if(argmax(F.col("neural_probs")) == F.col("true_id")).alias("camera_correct"),
        F.count_if(F.col("diagnosis_id") == F.col("true_id")).alias("diagnosis_correct"),
    ).select("source", "true_id", class_name(F.col("true_id")).alias("label"), "frames", "camera_correct", "diagnosis_correct")


def fusion_weight_accuracy(spark: SparkSession, tables_dir: str, percents: Sequence[int] = range(0, 101, 10)) -> DataFrame:
    """How many reviewed frames each weight of the camera against the sensor gate would diagnose rightly."""
    truth = evaluation.latest_review_labels(read_table(spark, tables_dir, "frame_reviews")).where("true_id IS NOT NULL")
    frames = frame_diagnoses(spark, tables_dir).join(truth.select("frame_id", "true_id"), "frame_id")
    right = {p: argmax(fused_vector(F.col("neural_probs"), F.col("gate"), p / 100)) == F.col("true_id") for p in percents}
    counts = frames.agg(F.count(F.lit(1)).alias("frames"), *[F.count_if(hit).alias(str(p)) for p, hit in right.items()])
    rows = F.inline(F.array(*[F.struct(F.lit(p).alias("camera_percent"), "frames", F.col(str(p)).alias("correct")) for p in percents]))
    return counts.select(rows).withColumn("accuracy", F.col("correct") / F.greatest("frames", F.lit(1)))
