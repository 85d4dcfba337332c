"""Random views: repeatable, colour math against the standard library; contrastive head and image training."""

from __future__ import annotations

import colorsys
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from leafline.operators import training
from leafline.plans import health_model
from leafline.plans import images as plans


def _leaf(size: int = 30) -> np.ndarray:
    """A made-up image with a green square on purple."""
    img = np.full((size, size, 3), (170, 60, 110), np.uint8)
    img[8:20, 5:22] = (50, 155, 60)
    return img


def test_image_classifier_keeps_its_best_epoch(spark, sf0001, scratch):
    log = health_model.train_health_classifier(spark, sf0001, epochs=3, out_dir=scratch).toPandas().sort_values("epoch")
    assert log.epoch.tolist() == [1, 2, 3] and log.loss.notna().all() and log.kept.sum() == 1
    assert log.val_correct[log.kept].item() == log.val_correct.max()
    assert spark.read.parquet(f"{scratch}/checkpoint").count() == 16


def test_training_without_rows_keeps_the_weights(spark, scratch):
    weights = {"w": np.ones((2, 2))}
    empty = spark.createDataFrame([], "path string, x double")
    out = training.train_epoch(empty, weights, lambda p, b: (0.0, p), f"{scratch}/log", 1)
    assert np.array_equal(out["w"], weights["w"])


def test_training_views_are_drawn_by_several_tasks(spark, sf0001):
    assert plans.augmented_training_images(spark, sf0001, epochs=1).select(F.spark_partition_id()).distinct().count() > 1
