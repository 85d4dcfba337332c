"""Pixel operators over image tables (path, height, width, pixels in BGR bytes).

Every operator is a narrow ``mapInPandas`` stage: images stay in their
partition, no shuffle, and each task handles one Arrow batch of images at a
time.  The per-image math is NumPy; steps that the segmentation chain uses
together are fused into one pass so pixels are decoded from bytes once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from leafline.functions.vocab import GROW_LIGHT_GAINS, IMAGENET_MEAN, IMAGENET_STD, LEAF_HSV_BOXES

# 5x5 elliptical structuring element: centre of the top and bottom rows plus
# the three full middle rows (17 cells).
ELLIPSE_5X5 = np.array(
    [
        [0, 0, 1, 0, 0],
        [1, 1, 1, 1, 1],
        [1, 1, 1, 1, 1],
        [1, 1, 1, 1, 1],
        [0, 0, 1, 0, 0],
    ],
    dtype=bool,
)


# Rows that a task hands back to Spark at a time: a 224 x 224 image may take over half a megabyte.
_ROWS_OUT = 64


def as_bgr(height: int, width: int, pixels: bytes) -> np.ndarray:
    return np.frombuffer(pixels, dtype=np.uint8).reshape(int(height), int(width), 3)


def map_images(
    images: DataFrame,
    fn: Callable[[str, np.ndarray], dict | list[dict]],
    schema: T.StructType | str,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Apply ``fn(path, bgr)`` to every image; it returns one output row as a dict, or a list of them."""
    cols = ["path", "height", "width", "pixels", *extra]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for rec in batch.itertuples(index=False):
                bgr = as_bgr(rec.height, rec.width, rec.pixels)
                row = fn(rec.path, bgr, *[getattr(rec, e) for e in extra]) if extra else fn(rec.path, bgr)
                rows += row if isinstance(row, list) else [row]
                if len(rows) >= _ROWS_OUT:
                    yield pd.DataFrame(rows, columns=names)
                    rows = []
            yield pd.DataFrame(rows, columns=names)

    out_schema = schema if isinstance(schema, T.StructType) else T._parse_datatype_string(schema)
    names = out_schema.fieldNames()
    return images.select(*cols).mapInPandas(run, out_schema)


# ---------------------------------------------------------------- pixel math

def white_balance(bgr: np.ndarray) -> np.ndarray:
    """Grey-world balance in float32: scale channel c by mean-of-means / mean_c."""
    img = bgr.astype(np.float32)
    means = np.array([img[:, :, c].mean(dtype=np.float32) for c in range(3)], dtype=np.float32) + np.float32(1e-6)
    grey = np.float32(means.sum(dtype=np.float32) / np.float32(3.0))
    out = img * (grey / means)[None, None, :]
    return np.clip(out, 0, 255).astype(np.uint8)


def channel_gains(bgr: np.ndarray, gains_rgb: Sequence[float] = GROW_LIGHT_GAINS) -> np.ndarray:
    """Multiply red, green and blue by fixed gains, clip at 255 and truncate."""
    g = np.array([gains_rgb[2], gains_rgb[1], gains_rgb[0]], dtype=np.float32)
    return np.clip(bgr.astype(np.float32) * g[None, None, :], 0, 255).astype(np.uint8)


def excess_green(bgr: np.ndarray, threshold: float = 10.0) -> np.ndarray:
    """Mask of 255 * (2G - R - B) / (R + G + B + 1e-6) > threshold."""
    b, g, r = (bgr[:, :, i].astype(np.float64) for i in range(3))
    index = 255.0 * (2 * g - r - b) / (r + g + b + 1e-6)
    return index > threshold


def hsv_8bit(bgr: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit HSV: H = hue degrees / 2 rounded (0-179), S = 255 * (V - min) / V rounded, V = max."""
    b, g, r = (bgr[:, :, i].astype(np.int32) for i in range(3))
    v = np.maximum(np.maximum(r, g), b)
    mn = np.minimum(np.minimum(r, g), b)
    diff = v - mn
    with np.errstate(divide="ignore", invalid="ignore"):
        s = np.where(v > 0, np.floor(255.0 * diff / np.where(v > 0, v, 1) + 0.5), 0)
        d = np.where(diff > 0, diff, 1).astype(np.float64)
        hue = np.where(
            v == r, 60.0 * (g - b) / d, np.where(v == g, 120.0 + 60.0 * (b - r) / d, 240.0 + 60.0 * (r - g) / d)
        )
    hue = np.where(diff == 0, 0.0, hue)
    hue = np.where(hue < 0, hue + 360.0, hue)
    h = np.floor(hue / 2.0 + 0.5).astype(np.int32) % 180
    return h, s.astype(np.int32), v


def hsv_boxes(bgr: np.ndarray, boxes=LEAF_HSV_BOXES) -> np.ndarray:
    """Mask of pixels inside any HSV box, bounds included."""
    h, s, v = hsv_8bit(bgr)
    mask = np.zeros(h.shape, dtype=bool)
    for (h0, s0, v0), (h1, s1, v1) in boxes:
        mask |= (h >= h0) & (h <= h1) & (s >= s0) & (s <= s1) & (v >= v0) & (v <= v1)
    return mask


def _morph(mask: np.ndarray, kernel: np.ndarray, erode: bool) -> np.ndarray:
    """One erosion or dilation; cells outside the image are ignored."""
    kh, kw = kernel.shape
    cy, cx = kh // 2, kw // 2
    pad = np.pad(mask, ((cy, cy), (cx, cx)), constant_values=erode)
    out = np.ones_like(mask) if erode else np.zeros_like(mask)
    h, w = mask.shape
    for dy in range(kh):
        for dx in range(kw):
            if kernel[dy, dx]:
                window = pad[dy:dy + h, dx:dx + w]
                out = (out & window) if erode else (out | window)
    return out


def open_close(mask: np.ndarray, iterations: int = 2, kernel: np.ndarray = ELLIPSE_5X5) -> np.ndarray:
    """Opening (erode, then dilate, ``iterations`` times each) followed by closing."""
    m = mask
    for _ in range(iterations):
        m = _morph(m, kernel, erode=True)
    for _ in range(iterations):
        m = _morph(m, kernel, erode=False)
    for _ in range(iterations):
        m = _morph(m, kernel, erode=False)
    for _ in range(iterations):
        m = _morph(m, kernel, erode=True)
    return m


def raw_leaf_mask(bgr: np.ndarray) -> np.ndarray:
    """Excess-green OR HSV mask, both on the white-balanced image."""
    balanced = white_balance(bgr)
    return excess_green(balanced) | hsv_boxes(balanced)


def segment(bgr: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cleaned leaf mask and the original pixels with the background set to 0."""
    mask = open_close(raw_leaf_mask(bgr))
    return mask, np.where(mask[:, :, None], bgr, 0).astype(np.uint8)


def _resize_weights(n_in: int, n_out: int) -> np.ndarray:
    """Antialiased bilinear (triangle filter) resampling matrix, shape (n_out, n_in)."""
    scale = n_in / n_out
    support = max(scale, 1.0)
    centers = (np.arange(n_out) + 0.5) * scale
    src = np.arange(n_in) + 0.5
    w = np.maximum(0.0, 1.0 - np.abs(src[None, :] - centers[:, None]) / support)
    return w / w.sum(axis=1, keepdims=True)


def resize(rgb: np.ndarray, size: int) -> np.ndarray:
    """Resize an (H, W, 3) image to (size, size, 3) float64 with a triangle filter."""
    if rgb.shape[:2] == (size, size):
        return rgb.astype(np.float64)
    wy = _resize_weights(rgb.shape[0], size)
    wx = _resize_weights(rgb.shape[1], size)
    colours = np.ascontiguousarray(np.moveaxis(rgb, 2, 0), np.float64)
    return np.moveaxis(wy @ colours @ wx.T, 0, 2)


def to_tensor(bgr: np.ndarray, size: int = 224) -> np.ndarray:
    """Resize, scale to 0-1 and normalize per channel: (3, size, size) float32, RGB."""
    rgb = bgr[:, :, ::-1]
    if rgb.shape[:2] == (size, size) and rgb.dtype == np.uint8:
        # Without resizing there are only 256 values per colour.
        values = ((np.arange(256)[:, None] / 255.0 - np.array(IMAGENET_MEAN)) / np.array(IMAGENET_STD)).astype(np.float32)
        return np.stack([values[:, c].take(rgb[:, :, c]) for c in range(3)])
    x = resize(rgb, size) / 255.0
    x = (x - np.array(IMAGENET_MEAN)) / np.array(IMAGENET_STD)
    return np.ascontiguousarray(x.transpose(2, 0, 1), dtype=np.float32)


# -------------------------------------------------------- DataFrame operators

def channel_sums(images: DataFrame) -> DataFrame:
    """Size, stored channels and per-channel pixel sums (RGB) of each image."""
    def fn(path, bgr, channels_in):
        s = bgr.reshape(-1, 3).sum(axis=0, dtype=np.int64)
        return {"path": path, "height": bgr.shape[0], "width": bgr.shape[1], "channels_in": int(channels_in),
                "sum_r": int(s[2]), "sum_g": int(s[1]), "sum_b": int(s[0])}

    schema = "path string, height int, width int, channels_in int, sum_r bigint, sum_g bigint, sum_b bigint"
    return map_images(images, fn, schema, extra=["channels_in"])


def _means(path: str, bgr: np.ndarray) -> dict:
    m = bgr.reshape(-1, 3).mean(axis=0, dtype=np.float64)
    return {"path": path, "mean_r": float(m[2]), "mean_g": float(m[1]), "mean_b": float(m[0])}


MEANS_SCHEMA = "path string, mean_r double, mean_g double, mean_b double"


def white_balance_means(images: DataFrame) -> DataFrame:
    """Channel means of each grey-world balanced image."""
    return map_images(images, lambda p, bgr: _means(p, white_balance(bgr)), MEANS_SCHEMA)


def channel_gain_means(images: DataFrame, gains_rgb: Sequence[float] = GROW_LIGHT_GAINS) -> DataFrame:
    """Channel means after the fixed grow-light correction."""
    return map_images(images, lambda p, bgr: _means(p, channel_gains(bgr, gains_rgb)), MEANS_SCHEMA)


def excess_green_area(images: DataFrame, threshold: float = 10.0) -> DataFrame:
    """Pixel count and excess-green mask area of each image, as stored."""
    def fn(path, bgr):
        return {"path": path, "pixels": int(bgr.shape[0] * bgr.shape[1]), "mask_area": int(excess_green(bgr, threshold).sum())}

    return map_images(images, fn, "path string, pixels bigint, mask_area bigint")


def hsv_area(images: DataFrame) -> DataFrame:
    """Area of the HSV-box mask of each image, as stored."""
    return map_images(images, lambda p, bgr: {"path": p, "mask_area": int(hsv_boxes(bgr).sum())}, "path string, mask_area bigint")


def clean_mask_areas(images: DataFrame) -> DataFrame:
    """Raw and cleaned leaf-mask areas (masks from the white-balanced image)."""
    def fn(path, bgr):
        raw = raw_leaf_mask(bgr)
        return {"path": path, "raw_area": int(raw.sum()), "clean_area": int(open_close(raw).sum())}

    return map_images(images, fn, "path string, raw_area bigint, clean_area bigint")


SEGMENTED_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("pixels", T.BinaryType()),
    T.StructField("leaf_pixels", T.LongType()),
    T.StructField("sum_r", T.LongType()),
    T.StructField("sum_g", T.LongType()),
    T.StructField("sum_b", T.LongType()),
])


def segment_leaves(images: DataFrame) -> DataFrame:
    """Segmented images (background zeroed) with leaf area and channel sums."""
    def fn(path, bgr):
        mask, out = segment(bgr)
        s = out.reshape(-1, 3).sum(axis=0, dtype=np.int64)
        return {"path": path, "height": bgr.shape[0], "width": bgr.shape[1], "pixels": out.tobytes(),
                "leaf_pixels": int(mask.sum()), "sum_r": int(s[2]), "sum_g": int(s[1]), "sum_b": int(s[0])}

    return map_images(images, fn, SEGMENTED_SCHEMA)


def write_segmented(images: DataFrame, folder: str, add: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """Segment images once for repeated use, spread over at least as many files as there are cores.

    ``add`` may add columns first, such as labels from the path.  The files of
    small images would otherwise be read back by few tasks, though each image
    takes long to process.
    """
    segmented = add(segment_leaves(images))
    spark = images.sparkSession
    segmented.repartition(spark.sparkContext.defaultParallelism, "path").write.parquet(folder)
    return spark.read.parquet(folder)


def resize_normalize(images: DataFrame, size: int = 224) -> DataFrame:
    """Normalized (3, size, size) tensors, flattened channel-first as array<float>."""
    def fn(path, bgr):
        return {"path": path, "size": size, "tensor": to_tensor(bgr, size).reshape(-1)}

    return map_images(images, fn, "path string, size int, tensor array<float>")


def tensor_summary(images: DataFrame, size: int = 224) -> DataFrame:
    """Per image: tensor shape and per-channel mean of the normalized tensor."""
    def fn(path, bgr):
        t = to_tensor(bgr, size)
        m = t.reshape(3, -1).mean(axis=1, dtype=np.float64)
        return {"path": path, "channels": 3, "height": size, "width": size,
                "mean_r": float(m[0]), "mean_g": float(m[1]), "mean_b": float(m[2])}

    return map_images(images, fn, "path string, channels int, height int, width int, mean_r double, mean_g double, mean_b double")
