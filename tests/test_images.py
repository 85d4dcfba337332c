"""Image jobs: SQL checks for listings, hand-made PNGs for pixel operators."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation

from conftest import assert_same_rows, duck
from leafline.functions.png import PngError, decode_png, encode_png
from leafline.operators import images
from leafline.plans import images as plans
from leafline.sources import leaf_archive


@pytest.mark.parametrize("fn,sql", [
    (plans.unlabeled_image_files, plans.SCAN_IMAGE_FILES_SQL),
    (plans.labeled_image_files, plans.SCAN_LABELED_IMAGES_SQL),
    (plans.labeled_class_distribution, plans.CLASS_DISTRIBUTION_SQL),
])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, fn, sql):
    tables = request.getfixturevalue(which)
    assert_same_rows(fn(spark, tables), duck(sql, tables))


def _disc(x0=14, y0=14, radius=8, size=32):
    img = np.zeros((size, size, 3), dtype=np.uint8)
    img[:, :] = (110, 60, 170)
    yy, xx = np.mgrid[0:size, 0:size]
    inside = (xx - x0) ** 2 + (yy - y0) ** 2 <= radius ** 2
    img[inside] = (60, 155, 50)
    img[1, 1] = (60, 155, 50)
    return img, inside


def _files_df(spark, entries):
    t = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(p, t, len(b), b) for p, b in entries],
                                 "path string, modification_time timestamp, length long, content binary")


def test_png_roundtrip_and_corrupt():
    img, _ = _disc()
    back, ch = decode_png(encode_png(img))
    assert ch == 3 and np.array_equal(back, img)
    grey, ch = decode_png(encode_png(img[:, :, 0]))
    assert ch == 1 and np.array_equal(grey[:, :, 2], img[:, :, 0])
    with pytest.raises(PngError):
        decode_png(encode_png(img)[:-20])


def test_decode_and_segment_hand_made_images(spark):
    img, inside = _disc()
    black = np.zeros((24, 24, 3), dtype=np.uint8)
    # Made-up archive rows for the test: a leaf disc, an all-black image,
    # a truncated file and a non-image under an image folder.
    files = _files_df(spark, [
        ("farmdata/leaves/train/Healthy/a.png", encode_png(img)),
        ("farmdata/leaves/train/Healthy/b.PNG", encode_png(black)),
        ("farmdata/leaves/train/Healthy/c.png", encode_png(img)[:50]),
        ("farmdata/leaves/train/Healthy/notes.txt", b"hello"),
    ])
    sums = {r.path: r for r in images.channel_sums(leaf_archive.decoded_images(files)).collect()}
    assert set(sums) == {"farmdata/leaves/train/Healthy/a.png", "farmdata/leaves/train/Healthy/b.PNG"}
    assert sums["farmdata/leaves/train/Healthy/a.png"].sum_r == int(img[:, :, 0].sum())
    bad = leaf_archive.undecodable(files).collect()
    assert [r.path for r in bad] == ["farmdata/leaves/train/Healthy/c.png"]
    seg = {r.path: r for r in images.segment_leaves(leaf_archive.decoded_images(files)).collect()}
    leaf = seg["farmdata/leaves/train/Healthy/a.png"]
    raw = inside.copy()
    raw[1, 1] = True
    assert np.array_equal(images.raw_leaf_mask(img[:, :, ::-1]), raw)
    expected = _brute_open_close(raw)
    assert leaf.leaf_pixels == int(expected.sum()) and not expected[1, 1]
    assert leaf.sum_g == int(155 * expected.sum())
    assert seg["farmdata/leaves/train/Healthy/b.PNG"].leaf_pixels == 0


def _brute_morph(mask, erode):
    h, w = mask.shape
    out = np.zeros_like(mask)
    for y in range(h):
        for x in range(w):
            vals = [mask[y + dy - 2, x + dx - 2] for dy in range(5) for dx in range(5)
                    if images.ELLIPSE_5X5[dy, dx] and 0 <= y + dy - 2 < h and 0 <= x + dx - 2 < w]
            out[y, x] = all(vals) if erode else any(vals)
    return out


def _brute_open_close(mask):
    for erode in (True, True, False, False, False, False, True, True):
        mask = _brute_morph(mask, erode)
    return mask


def test_morphology_matches_brute_force():
    rng = np.random.default_rng(7)
    mask = rng.random((17, 23)) < 0.6
    assert np.array_equal(images.open_close(mask), _brute_open_close(mask))


def test_isolated_pixel_never_survives():
    mask = np.zeros((20, 20), dtype=bool)
    mask[10, 10] = True
    assert images.open_close(mask).sum() == 0


def test_tensor_shape_and_normalization():
    img = np.full((32, 32, 3), 124, dtype=np.uint8)
    t = images.to_tensor(img[:, :, ::-1], 224)
    assert t.shape == (3, 224, 224)
    assert t[0].mean() == pytest.approx((124 / 255 - 0.485) / 0.229, abs=1e-5)


def test_balance_and_three_way_split(spark, sf001):
    bal = plans.balanced_images(spark, sf001).toPandas()
    sizes = bal.groupby("label").size()
    assert sizes.nunique() == 1
    split = plans.balanced_three_way_split(spark, sf001).toPandas()
    for _, grp in split.groupby("label"):
        n = len(grp)
        assert (grp.split == "train").sum() == math.floor(0.8 * n)
        assert (grp.split == "val").sum() == n // 10
    again = plans.balanced_three_way_split(spark, sf001).toPandas()
    assert split.sort_values("path").split.tolist() == again.sort_values("path").split.tolist()


def test_split_counts_for_737(spark):
    df = spark.createDataFrame([(f"p{i}", "A") for i in range(737)], "path string, label string")
    from leafline.operators import tabular
    out = tabular.three_way_split(df, "label", "path").groupBy("split").count().collect()
    assert {r.split: r["count"] for r in out} == {"train": 589, "val": 73, "test": 75}


def test_ingest_archive_writes_tables(spark, sf0001, scratch):
    table = plans.ingest_archive(spark, sf0001, scratch)
    rows = table.collect()
    assert all(len(r.pixels) == r.height * r.width * 3 for r in rows)
    quarantine = spark.read.parquet(scratch + "/quarantine").count()
    decoded = plans.image_channel_sums(spark, sf0001).count()
    assert len(rows) == decoded and quarantine == plans.undecodable_images(spark, sf0001).count()


def test_every_image_file_is_decoded_or_listed_as_broken(spark, sf0001):
    broken = {r.path for r in plans.undecodable_files(spark, sf0001).where("reason <> ''").collect()}
    counts = Observation()
    decoded = {r.path for r in plans.image_channel_sums(spark, sf0001, counts).collect()}
    assert counts.get == {"decoded": len(decoded), "failed": len(broken)}
    files = {r["path"] for r in duck("SELECT path FROM leaf_files WHERE regexp_matches(lower(path), '[.](png|jpe?g)$')", sf0001)}
    assert not broken & decoded and broken | decoded == files


def test_large_batches_are_decoded_in_pieces():
    batch = pd.DataFrame({"path": [f"{i}.png" for i in range(1200)], "content": [b"no image"] * 1200})
    decoded = list(leaf_archive._decode_batches(iter([batch])))
    assert max(map(len, decoded)) <= 500 and pd.concat(decoded)["path"].tolist() == batch["path"].tolist()
