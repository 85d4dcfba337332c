"""JPEG photos, saved encoders and live frame diagnoses."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck
from leafline.functions.jpeg import JpegError, decode_jpeg
from leafline.functions.vocab import HEALTH_CLASSES
from leafline.operators import clustering, evaluation
from leafline.plans import crops, health, health_model, images, sensors
from leafline.sources.tables import read_table


def grey_jpeg(means: list[int], width: int) -> bytes:
    """A made-up grey JPEG of 8 x 8 blocks without detail: a code of four bits tells the size of the step to the next mean."""
    def section(mark: int, body: bytes) -> bytes:
        return bytes([0xFF, mark]) + (len(body) + 2).to_bytes(2, "big") + body

    sizes = bytes([0, 0, 0, 12]) + bytes(12)
    bits, before = "", 0
    for mean in means:
        step = (mean - 128) - before  # with a quantizer of 8, a coefficient is the mean itself
        before = mean - 128
        size = abs(step).bit_length()
        bits += f"{size:04b}" + (f"{step if step > 0 else step + 2**size - 1:0{size}b}" if size else "") + "0"
    bits += "1" * (-len(bits) % 8)
    data = int(bits, 2).to_bytes(len(bits) // 8, "big").replace(b"\xff", b"\xff\x00")
    height = 8 * math.ceil(8 * len(means) / width)
    return (
        b"\xff\xd8" + section(0xDB, b"\0" + bytes([8] * 64)) + section(0xC0, bytes([8, 0, height, 0, width, 1, 1, 0x11, 0]))
        + section(0xC4, b"\x00" + sizes + bytes(range(12))) + section(0xC4, b"\x10" + bytes([1]) + bytes(15) + b"\0")
        + section(0xDA, bytes([1, 1, 0, 0, 63, 0])) + data + b"\xff\xd9")


def test_jpeg_blocks_have_their_means():
    content = grey_jpeg([10, 200, 128, 255], 16)
    pixels, channels = decode_jpeg(content)
    assert channels == 1 and pixels.shape == (16, 16, 3)
    assert [int(pixels[y, x, 0]) for y in (0, 8) for x in (0, 8)] == [10, 200, 128, 255]
    assert (pixels[:8, :8] == 10).all() and (pixels[8:, 8:] == 255).all()
    for broken in (content[:-2], content[:60], b"", b"\xff\xd8", content[:-5] + b"\xff\xd9"):
        with pytest.raises(JpegError):
            decode_jpeg(broken)


def test_canopy_counts_every_usable_photo(spark, sf001, scratch):
    days = images.canopy_growth(spark, sf001, f"{scratch}/out").collect()
    failed = spark.read.parquet(f"{scratch}/out/quarantine")
    assert sum(r.photos for r in days) + failed.count() == read_table(spark, sf001, "camera_photos").count()
    assert failed.where("error IS NULL").count() == 0
    assert all(0 <= r.leaf_share <= 1 for r in days) and np.mean([r.leaf_share for r in days]) > 0.05


def test_encoders_are_scored_together_as_one_by_one(spark):
    rng = np.random.default_rng(3)
    rows = [(e, f"{i}", int(i % 3), [float(v) for v in rng.normal(i % 3, 1 + e, 4)]) for e in (0, 1) for i in range(40)]
    points = spark.createDataFrame([*rows, (1, "alone", 5, [9.0] * 4)], "encoder_id long, path string, cluster int, embedding array<double>")
    scaled = clustering.standardize_each(points, "encoder_id").persist()
    together = clustering.silhouette_of_each(scaled, "encoder_id", clustering.stats_of_each(scaled, "encoder_id"), block=15)
    for encoder in (0, 1):
        one = points.where(F.col("encoder_id") == encoder)
        one = clustering.standardize(one, clustering.fit_standardizer(one))
        assert math.isclose(together[encoder], clustering.silhouette_exact(spark, one)[2], rel_tol=1e-9)


def test_live_frames_are_mostly_diagnosed_rightly(spark, sf001):
    rows = health_model.live_frame_diagnoses(spark, sf001).persist()
    assert rows.count() == read_table(spark, sf001, "frame_embeddings").where("embedding IS NOT NULL").count()
    truth = evaluation.latest_review_labels(read_table(spark, sf001, "frame_reviews")).where("true_id IS NOT NULL")
    found = rows.join(truth, "frame_id").collect()
    assert np.mean([r.pred_id == r.true_id for r in found]) > 0.8
    assert all(math.isclose(sum(r.probs), 1) and r.pred_label == HEALTH_CLASSES[r.pred_id] for r in found)


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_reports_equal_their_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_same_rows(sensors.conditions_before_illness(spark, folder), duck(sensors.CONDITIONS_BEFORE_ILLNESS_SQL, folder))
    assert_same_rows(crops.csv_profile(spark, folder), duck(crops.PROFILE_CROP_CSV_SQL, folder))


def test_the_usual_fusion_weight_gives_the_usual_diagnoses(spark, sf0001):
    weights = {r.camera_percent: r for r in health.fusion_weight_accuracy(spark, sf0001).collect()}
    usual = health.fused_diagnosis_accuracy(spark, sf0001).agg(F.sum("diagnosis_correct"), F.sum("frames")).first()
    assert len(weights) == 11 and (weights[70].correct, weights[70].frames) == tuple(usual)
