"""Classifier evaluation: predictions, accuracy, confusion matrix, reports, curves.

Inputs are prediction tables ``(…, true_id, pred_id)`` of any size; every
aggregation first collapses them to at most classes x classes counts with
partial aggregation, so the report logic only ever touches tiny tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leafline.functions.columns import argmax, class_name, trim_space
from leafline.functions.vocab import HEALTH_CLASSES


def predict_from_probs(frames: DataFrame, probs_col: str = "neural_probs", names: Sequence[str] = HEALTH_CLASSES) -> DataFrame:
    """Arg-max class (ties to the lowest position), its name and probability."""
    return (
        frames.where(F.col(probs_col).isNotNull())
        .withColumn("pred_id", argmax(F.col(probs_col)))
        .withColumn("pred_label", class_name(F.col("pred_id"), names))
        .withColumn("confidence", F.array_max(F.col(probs_col)))
    )


def latest_review_labels(reviews: DataFrame, names: Sequence[str] = HEALTH_CLASSES) -> DataFrame:
    """Per frame, the class id of its latest review (by reviewed_at, then review_id).

    Labels match class names after trimming white space and ignoring case.
    Frames whose latest review names no class get a null ``true_id``.
    """
    latest = reviews.groupBy("frame_id").agg(
        F.max_by(F.col("label"), F.struct("reviewed_at", "review_id")).alias("label")
    )
    lowered = F.array(*[F.lit(n.lower()) for n in names])
    pos = F.array_position(lowered, F.lower(trim_space(F.col("label"))))
    return latest.withColumn("true_id", F.when(pos > 0, (pos - 1).cast("int")))


def scored_frames(frames: DataFrame, reviews: DataFrame) -> DataFrame:
    """Frames with probabilities whose latest review names a class: true and predicted ids."""
    labels = latest_review_labels(reviews).where(F.col("true_id").isNotNull()).select("frame_id", "true_id")
    preds = predict_from_probs(frames).select("frame_id", "model_version", "pred_id")
    return preds.join(labels, on="frame_id", how="inner")


def accuracy_by(scored: DataFrame, groups: Sequence[str]) -> DataFrame:
    """total, correct and correct / max(total, 1) per group."""
    return (
        scored.groupBy(*groups)
        .agg(
            F.count(F.lit(1)).alias("total"),
            F.count_if(F.col("true_id") == F.col("pred_id")).alias("correct"),
        )
        .withColumn("accuracy", F.col("correct") / F.greatest(F.col("total"), F.lit(1)))
    )


def _class_grid(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    k = len(names)
    return spark.createDataFrame(
        [(t, p, names[t], names[p]) for t in range(k) for p in range(k)],
        "true_id int, pred_id int, true_label string, pred_label string",
    )


def confusion_matrix(spark: SparkSession, scored: DataFrame, names: Sequence[str] = HEALTH_CLASSES) -> DataFrame:
    """Dense true x predicted counts, zero cells included (k*k rows)."""
    counts = scored.groupBy("true_id", "pred_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        _class_grid(spark, names)
        .join(counts, on=["true_id", "pred_id"], how="left")
        .withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("long"))
        .select("true_id", "pred_id", "true_label", "pred_label", "n")
    )


def classification_report(spark: SparkSession, matrix: DataFrame, names: Sequence[str] = HEALTH_CLASSES) -> DataFrame:
    """Per-class precision, recall, F1 and support plus accuracy, macro and weighted rows.

    Built from a dense confusion matrix; any 0/0 is 0.
    """
    per_true = matrix.groupBy("true_id").agg(
        F.sum("n").alias("support"),
        F.sum(F.when(F.col("true_id") == F.col("pred_id"), F.col("n")).otherwise(0)).alias("tp"),
    )
    per_pred = matrix.groupBy(F.col("pred_id").alias("true_id")).agg(F.sum("n").alias("predicted"))
    zero = F.lit(0.0)

    def ratio(num, den):
        return F.when(den > 0, num / den).otherwise(zero)

    classes = (
        per_true.join(per_pred, on="true_id", how="inner")
        .withColumn("precision", ratio(F.col("tp"), F.col("predicted")))
        .withColumn("recall", ratio(F.col("tp"), F.col("support")))
        .withColumn(
            "f1",
            F.when(F.col("precision") + F.col("recall") > 0,
                   2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))).otherwise(zero),
        )
        .withColumn("row", class_name(F.col("true_id"), names))
    )
    totals = classes.agg(
        F.sum("support").alias("total"),
        F.sum("tp").alias("correct"),
        F.avg("precision").alias("macro_p"),
        F.avg("recall").alias("macro_r"),
        F.avg("f1").alias("macro_f1"),
        F.sum(F.col("precision") * F.col("support")).alias("wp"),
        F.sum(F.col("recall") * F.col("support")).alias("wr"),
        F.sum(F.col("f1") * F.col("support")).alias("wf"),
    )
    total = F.col("total")
    summary = totals.select(
        F.explode(
            F.array(
                F.struct(F.lit("accuracy").alias("row"), F.lit(None).cast("double").alias("precision"),
                         F.lit(None).cast("double").alias("recall"), ratio(F.col("correct"), total).alias("f1"),
                         total.alias("support")),
                F.struct(F.lit("macro avg").alias("row"), F.col("macro_p").alias("precision"),
                         F.col("macro_r").alias("recall"), F.col("macro_f1").alias("f1"), total.alias("support")),
                F.struct(F.lit("weighted avg").alias("row"), ratio(F.col("wp"), total).alias("precision"),
                         ratio(F.col("wr"), total).alias("recall"), ratio(F.col("wf"), total).alias("f1"),
                         total.alias("support")),
            )
        ).alias("r")
    ).select("r.*")
    return classes.select("row", "precision", "recall", "f1", F.col("support").cast("long")).unionByName(
        summary.withColumn("support", F.col("support").cast("long"))
    )


def per_class_accuracy(spark: SparkSession, matrix: DataFrame, names: Sequence[str] = HEALTH_CLASSES) -> DataFrame:
    """Diagonal over max(row total, 1) for every class id, present or not."""
    return (
        matrix.groupBy("true_id")
        .agg(
            F.sum("n").alias("total"),
            F.sum(F.when(F.col("true_id") == F.col("pred_id"), F.col("n")).otherwise(0)).alias("correct"),
        )
        .withColumn("label", class_name(F.col("true_id"), names))
        .withColumn("accuracy", F.col("correct") / F.greatest(F.col("total"), F.lit(1)))
        .select("true_id", "label", F.col("total").cast("long"), F.col("correct").cast("long"), "accuracy")
    )


def training_curves(batches: DataFrame) -> DataFrame:
    """Per (run, epoch): distinct batches, mean batch loss (NaN if any is NaN), val accuracy."""
    distinct = batches.dropDuplicates(["run_id", "epoch", "batch_id"])
    both = F.col("val_correct").isNotNull() & F.col("val_total").isNotNull()
    return distinct.groupBy("run_id", "epoch").agg(
        F.count(F.lit(1)).alias("batches"),
        F.avg("loss").alias("train_loss"),
        F.max(F.when(both & (F.col("val_total") != 0), F.col("val_correct") / F.col("val_total"))).alias("val_acc"),
    )


def best_epoch(curves: DataFrame, patience: int | None = None) -> DataFrame:
    """Per run: the last strict improvement of val_acc over the best so far (from 0).

    Epochs with null val_acc are skipped.  With ``patience`` the walk stops
    after that many epochs in a row without an improvement.  Runs have one
    row per epoch, so the per-run windows stay small.
    """
    epochs = curves.groupBy("run_id").agg(F.count(F.lit(1)).alias("epochs"))
    valid = curves.where(F.col("val_acc").isNotNull())
    by_run = Window.partitionBy("run_id").orderBy("epoch")
    walk = (
        valid.withColumn(
            "_best_before",
            F.coalesce(F.max("val_acc").over(by_run.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)),
        )
        .withColumn("_improves", F.col("val_acc") > F.greatest(F.col("_best_before"), F.lit(0.0)))
        .withColumn("_step", F.row_number().over(by_run))
    )
    if patience is not None:
        last_imp = F.coalesce(
            F.max(F.when(F.col("_improves"), F.col("_step"))).over(by_run.rowsBetween(Window.unboundedPreceding, 0)),
            F.lit(0),
        )
        walk = walk.withColumn("_since", F.col("_step") - last_imp)
        stop = F.min(F.when(F.col("_since") >= F.lit(patience), F.col("_step"))).over(Window.partitionBy("run_id"))
        walk = walk.withColumn("_stop", stop).where(F.col("_stop").isNull() | (F.col("_step") <= F.col("_stop")))
    best = walk.where("_improves").groupBy("run_id").agg(
        F.max_by(F.col("epoch"), F.col("_step")).alias("best_epoch"),
        F.max_by(F.col("val_acc"), F.col("_step")).alias("best_val_acc"),
    )
    return (
        epochs.join(best, on="run_id", how="left")
        .select("run_id", F.col("best_epoch").cast("int"), "best_val_acc", F.col("epochs").cast("long"))
    )
