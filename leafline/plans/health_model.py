"""Leaf-health model jobs on frozen embeddings: scoring, loss, training, evaluation."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leafline.functions.columns import class_name
from leafline.operators import augmentation, clustering, evaluation, heads, images, tabular, training
from leafline.operators.encoder import DESCRIPTOR_WIDTH, pooled_descriptor
from leafline.session import job_folder
from leafline.sources import leaf_archive
from leafline.sources.tables import read_table


def labeled_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct embeddings of labeled images with split, class id and intensity target 0.5."""
    emb = clustering.distinct_embeddings(read_table(spark, tables_dir, "leaf_embeddings"))
    labeled = leaf_archive.labeled_files(read_table(spark, tables_dir, "leaf_files")).select(
        "path", "split", "label_id", F.col("intensity").cast("double").alias("intensity")
    )
    return emb.join(labeled, on="path", how="inner")


def _width(df: DataFrame) -> int:
    return len(df.select("embedding").first()[0])


def head_scores(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Visual and fused logits, intensity and prediction of every embedding (seeded weights)."""
    emb = clustering.distinct_embeddings(read_table(spark, tables_dir, "leaf_embeddings"))
    params = heads.init_params(_width(emb), seed=seed)
    return heads.score(spark, emb, params)


def batch_multitask_loss(spark: SparkSession, tables_dir: str, size: int = 32, seed: int = 42) -> DataFrame:
    """Multitask loss per training batch of labeled embeddings (seeded weights, epoch 1)."""
    data = labeled_embeddings(spark, tables_dir)
    params = heads.init_params(_width(data), seed=seed)
    batches = tabular.assign_batches(data.select("path"), "path", size, (1,), seed)
    rows = data.join(batches, on="path")
    bc = spark.sparkContext.broadcast(params)

    def fn(g: pd.DataFrame) -> pd.DataFrame:
        x = np.stack(g["embedding"].to_numpy())
        c = heads.forward(bc.value, x, np.zeros((len(g), 7)))
        loss = heads.multitask_loss(c, g["label_id"].to_numpy().astype(int), g["intensity"].to_numpy())
        return pd.DataFrame({"batch_id": [int(g["batch_id"].iloc[0])], "rows": [len(g)], "loss": [loss]})

    return rows.groupBy("batch_id").applyInPandas(fn, "batch_id long, rows long, loss double")


def fit_health_heads(spark: SparkSession, tables_dir: str, epochs: int = 20, out_dir: str | None = None) -> DataFrame:
    """Train the heads on 'train', keep the best 'val' epoch, predict 'test'.

    Writes the training log (per-batch losses, per-epoch validation counts)
    and the best checkpoint under ``out_dir``.
    """
    out_dir = out_dir or job_folder(spark, "health_heads")
    data = labeled_embeddings(spark, tables_dir).persist()
    width = _width(data)
    best, _, val_log = heads.fit(
        spark, data.where("split = 'train'"), data.where("split = 'val'"), width, out_dir, epochs=epochs
    )
    spark.createDataFrame(val_log, "epoch int, val_correct long, val_total long").write.parquet(
        os.path.join(out_dir, "val_log")
    )
    training.save_weights(spark, best, os.path.join(out_dir, "checkpoint"))
    out = heads.score(spark, data.where("split = 'test'"), best, keep=["label_id"]).select("path", "label_id", "pred_id", "probs")
    out.write.parquet(os.path.join(out_dir, "test_predictions"))
    data.unpersist()
    return spark.read.parquet(os.path.join(out_dir, "test_predictions"))


def train_health_classifier(spark: SparkSession, tables_dir: str, epochs: int = 20, seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """Train the heads straight from the labeled images, augmented anew in every epoch.

    Leaves are segmented once; each epoch draws and encodes a new view of every
    'train' image.  The epoch with the best 'val' accuracy is written to
    ``out_dir``/checkpoint.  Returns a row per epoch: mean loss, validation
    counts and whether its weights were kept.
    """
    out_dir = out_dir or job_folder(spark, "health_classifier")
    labeled = leaf_archive.labeled_files(read_table(spark, tables_dir, "leaf_files"))
    segmented = images.write_segmented(
        leaf_archive.decoded_images(labeled), f"{out_dir}/segmented",
        lambda rows: leaf_archive.with_folder_labels(rows).withColumn("intensity", F.lit(0.5)))

    def encoded(rows: DataFrame, epoch: int | None = None) -> DataFrame:
        def fn(path, bgr, label_id, intensity):
            view = bgr if epoch is None else augmentation.training_view(bgr, augmentation.draw(seed, epoch, path))
            return {"path": path, "embedding": pooled_descriptor(view), "label_id": label_id, "intensity": intensity}

        return images.map_images(
            rows, fn, "path string, embedding array<float>, label_id int, intensity double", extra=["label_id", "intensity"])

    encoded(segmented.where("split = 'val'")).write.parquet(f"{out_dir}/validation")
    val = spark.read.parquet(f"{out_dir}/validation")
    best, kept, val_log = heads.fit(
        spark, segmented.where("split = 'train'"), val, DESCRIPTOR_WIDTH, out_dir, epochs=epochs, seed=seed, augment=encoded)
    training.save_weights(spark, best, f"{out_dir}/checkpoint")
    losses = spark.read.parquet(f"{out_dir}/batch_log").where("loss IS NOT NULL").groupBy("epoch").agg(F.avg("loss").alias("loss"))
    counts = spark.createDataFrame(val_log, "epoch int, val_correct long, val_total long")
    return counts.join(losses, "epoch", "left").select("epoch", "loss", "val_correct", "val_total", (F.col("epoch") == kept).alias("kept"))


def evaluate_health_heads(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, model_dir: str | None = None
) -> DataFrame:
    """Load the best checkpoint, score the test split and write the three reports.

    Without the ``model_dir`` of an earlier training, one is run first.  Returns
    the classification report; the confusion matrix and per-class accuracy are
    written beside it.
    """
    out_dir = out_dir or job_folder(spark, "health_evaluation")
    if model_dir is None:
        fit_health_heads(spark, tables_dir, out_dir=out_dir)
    params = training.load_weights(spark, os.path.join(model_dir or out_dir, "checkpoint"))
    test = labeled_embeddings(spark, tables_dir).where("split = 'test'").withColumnRenamed("label_id", "true_id")
    scored = heads.score(spark, test, params, keep=["true_id"])
    matrix = evaluation.confusion_matrix(spark, scored)
    matrix.write.parquet(os.path.join(out_dir, "confusion_matrix"))
    evaluation.per_class_accuracy(spark, spark.read.parquet(os.path.join(out_dir, "confusion_matrix"))).write.parquet(os.path.join(out_dir, "per_class_accuracy"))
    report = evaluation.classification_report(spark, spark.read.parquet(os.path.join(out_dir, "confusion_matrix")))
    report.write.parquet(os.path.join(out_dir, "classification_report"))
    return spark.read.parquet(os.path.join(out_dir, "classification_report"))


def live_frame_diagnoses(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Diagnose every camera frame that has an embedding with the saved heads of the leaf archive.

    ``model_dir`` is the folder of an earlier ``fit_health_heads``; without one, heads are fitted and saved first.
    """
    if model_dir is None:
        model_dir = job_folder(spark, "health_heads")
        fit_health_heads(spark, tables_dir, out_dir=model_dir)
    params = training.load_weights(spark, os.path.join(model_dir, "checkpoint"))
    frames = read_table(spark, tables_dir, "frame_embeddings").where("embedding IS NOT NULL")
    return heads.score(spark, frames, params, key="frame_id").select(
        "frame_id", "pred_id", class_name(F.col("pred_id")).alias("pred_label"), "probs")
