"""Leaf-image jobs: catalog the archive, decode, colour-correct, mask and segment."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from leafline.functions.vocab import HEALTH_CLASSES, HEALTH_FOLDERS
from leafline.operators import augmentation, images, tabular
from leafline.operators.ordering import time_chunk
from leafline.session import job_folder
from leafline.sources import leaf_archive
from leafline.sources.tables import read_table


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "leaf_files")


def unlabeled_image_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Image files directly inside the unlabeled folder."""
    return leaf_archive.unlabeled_files(_files(spark, tables_dir)).select("path", "length", "modification_time")


_SUFFIX_SQL = "regexp_matches(lower(path), '\\.(png|jpe?g)$')"

SCAN_IMAGE_FILES_SQL = f"""
SELECT path, length, modification_time FROM leaf_files
WHERE regexp_matches(path, '^farmdata/unlabeled/[^/]+$') AND {_SUFFIX_SQL}
"""


def labeled_image_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labeled image files with split and class from their folders."""
    return leaf_archive.labeled_files(_files(spark, tables_dir)).select("path", "split", "label", "label_id", "intensity")


_FOLDERS_SQL = "[" + ", ".join(f"'{f}'" for f in HEALTH_FOLDERS) + "]"
_CLASSES_SQL = "[" + ", ".join(f"'{c}'" for c in HEALTH_CLASSES) + "]"

_LABELED_SQL = f"""
labeled AS (
  SELECT path, split, {_CLASSES_SQL}[list_position({_FOLDERS_SQL}, folder)] AS label,
         CAST(list_position({_FOLDERS_SQL}, folder) - 1 AS INTEGER) AS label_id, CAST(0.5 AS FLOAT) AS intensity
  FROM (SELECT path, split_part(path, '/', 3) AS split, split_part(path, '/', 4) AS folder,
               len(string_split(path, '/')) AS parts
        FROM leaf_files WHERE starts_with(path, 'farmdata/leaves/') AND {_SUFFIX_SQL})
  WHERE parts = 5 AND split IN ('train', 'val', 'test') AND list_position({_FOLDERS_SQL}, folder) IS NOT NULL)
"""

SCAN_LABELED_IMAGES_SQL = f"WITH {_LABELED_SQL} SELECT * FROM labeled"


def labeled_class_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labeled files per class with their percentage of all labeled files."""
    labeled = leaf_archive.labeled_files(_files(spark, tables_dir))
    counts = labeled.groupBy("label_id", "label").agg(F.count(F.lit(1)).alias("image_count"))
    total = labeled.agg(F.count(F.lit(1)).alias("_total"))
    return (
        counts.join(F.broadcast(total), how="cross")
        .withColumn("percentage", F.bround(F.col("image_count") * 100.0 / F.col("_total"), 2))
        .select("label_id", "label", "image_count", "percentage")
    )


CLASS_DISTRIBUTION_SQL = f"""
WITH {_LABELED_SQL}
SELECT label_id, label, COUNT(*) AS image_count,
       round_even(COUNT(*) * 100.0 / (SELECT COUNT(*) FROM labeled), 2) AS percentage
FROM labeled GROUP BY label_id, label
"""


def balanced_images(spark: SparkSession, tables_dir: str, n: int | None = None, seed: int = 42) -> DataFrame:
    """The same number of labeled files in every class (default: the smallest class size)."""
    labeled = leaf_archive.labeled_files(_files(spark, tables_dir)).select("path", "label")
    return tabular.balance_classes(labeled, "label", "path", n, seed)


def balanced_three_way_split(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Balanced files split per class into floor(0.8n) train, floor(0.1n) val, rest test."""
    return tabular.three_way_split(balanced_images(spark, tables_dir, seed=seed), "label", "path", seed).select(
        "path", "label", "split"
    )


def image_channel_sums(spark: SparkSession, tables_dir: str, counts: Observation | None = None) -> DataFrame:
    """Every decodable image file: size, stored channels and RGB channel sums.

    Files that fail to decode are left out and counted in the same pass: once
    the result has been computed, ``counts.get`` holds ``decoded`` and ``failed``.
    """
    files = leaf_archive.decode_all(_files(spark, tables_dir)).observe(
        counts or Observation(),
        F.count_if(F.col("error").isNull()).alias("decoded"), F.count_if(F.col("error").isNotNull()).alias("failed"))
    return images.channel_sums(files.where("error IS NULL"))


def undecodable_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Image-named files that fail to decode, with the reason."""
    return leaf_archive.undecodable(_files(spark, tables_dir))


def ingest_archive(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Catalog the archive into an image table partitioned by split.

    Writes ``images/`` (partitioned by split) and ``quarantine/`` (paths that
    do not decode) under ``out_dir`` -- by default a fresh folder under the
    session's checkpoint root -- and returns the written image table, which
    cuts the decode lineage for every later job.
    """
    out_dir = out_dir or job_folder(spark, "leaf_archive")
    decoded = leaf_archive.with_folder_labels(leaf_archive.decode_all(_files(spark, tables_dir)))
    decoded = decoded.persist()
    (
        decoded.where(F.col("error").isNull())
        .select("path", "split", "label", "label_id", "height", "width", "channels_in", "pixels")
        .write.partitionBy("split").parquet(os.path.join(out_dir, "images"))
    )
    decoded.where(F.col("error").isNotNull()).select("path", "error").write.parquet(
        os.path.join(out_dir, "quarantine")
    )
    decoded.unpersist()
    table = spark.read.parquet(os.path.join(out_dir, "images"))
    return table.select("path", "split", "label", "label_id", "height", "width", "pixels")


def undecodable_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Image files that fail to decode, with the reason."""
    decoded = leaf_archive.decode_all(_files(spark, tables_dir))
    return decoded.where(F.col("error").isNotNull()).select("path", F.col("error").alias("reason"))


def _decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return leaf_archive.decoded_images(_files(spark, tables_dir))


def white_balance_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Channel means of every image after grey-world white balance."""
    return images.white_balance_means(_decoded(spark, tables_dir))


def channel_gain_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Channel means of every image after the fixed grow-light correction."""
    return images.channel_gain_means(_decoded(spark, tables_dir))


def excess_green_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Excess-green mask area of every image."""
    return images.excess_green_area(_decoded(spark, tables_dir))


def hsv_mask_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HSV-box mask area of every image."""
    return images.hsv_area(_decoded(spark, tables_dir))


def clean_mask_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leaf-mask area before and after morphological cleaning."""
    return images.clean_mask_areas(_decoded(spark, tables_dir))


def segmented_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segmented leaves with background zeroed (pixels kept for reuse)."""
    return images.segment_leaves(_decoded(spark, tables_dir))


def segment_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Segment every image, write the segmented table for reuse, report areas and sums."""
    out_dir = out_dir or job_folder(spark, "segmented")
    segmented_images(spark, tables_dir).write.parquet(out_dir)
    return spark.read.parquet(out_dir).select("path", "leaf_pixels", "sum_r", "sum_g", "sum_b")


def augmented_training_images(spark: SparkSession, tables_dir: str, seed: int = 42, epochs: int = 5) -> DataFrame:
    """One random 224 x 224 view of every segmented training image for each epoch, with its class."""
    train = leaf_archive.labeled_files(_files(spark, tables_dir)).where("split = 'train'")
    segmented = images.segment_leaves(leaf_archive.decoded_images(leaf_archive.spread(train)))
    return leaf_archive.with_folder_labels(augmentation.augment_training(segmented, seed, epochs)).drop("split")


def resize_report(spark: SparkSession, tables_dir: str, size: int = 224) -> DataFrame:
    """Per segmented image: normalized tensor shape and per-channel means."""
    return images.tensor_summary(images.segment_leaves(_decoded(spark, tables_dir)), size)


def canopy_growth(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """How much of the camera's view the leaves fill on each tray, day by day.

    Photos that do not decode are written to ``out_dir``/quarantine with the reason.
    """
    out_dir = out_dir or job_folder(spark, "canopy")
    photos = read_table(spark, tables_dir, "camera_photos").select(F.col("frame_id").cast("string").alias("path"), "content")
    decoded = leaf_archive.decode_contents(photos).persist()
    decoded.where("error IS NOT NULL").select(F.col("path").cast("long").alias("frame_id"), "error").write.parquet(f"{out_dir}/quarantine")

    def fn(path, bgr):
        mask, _ = images.segment(bgr)
        return {"frame_id": int(path), "share": float(mask.sum()) / mask.size}

    images.map_images(decoded.where("error IS NULL"), fn, "frame_id long, share double").write.parquet(f"{out_dir}/shares")
    decoded.unpersist()
    frames = read_table(spark, tables_dir, "camera_frames").select("frame_id", "tray_id", "ts")
    day = F.timestamp_seconds(time_chunk(F.col("ts"), 86400) * 86400).cast("date")
    return spark.read.parquet(f"{out_dir}/shares").join(frames, "frame_id").groupBy("tray_id", day.alias("day")).agg(
        F.count(F.lit(1)).alias("photos"), F.avg("share").alias("leaf_share"))
