"""The leaf-image archive: listing, labels from folders, and decoding.

The archive is a file listing with the raw bytes in a column.  Listing and
labeling are pure path expressions (pushed into the scan as filters);
decoding runs in ``mapInPandas`` so only image rows reach Python, in Arrow
batches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leafline.functions import jpeg, png
from leafline.functions.batches import pieces
from leafline.functions.columns import IMAGE_SUFFIX
from leafline.functions.vocab import HEALTH_CLASSES, HEALTH_FOLDERS

UNLABELED_ROOT = "farmdata/unlabeled"
LABELED_ROOT = "farmdata/leaves"
SPLITS = ("train", "val", "test")

_LABELED_PATTERN = (
    "^" + LABELED_ROOT + "/(" + "|".join(SPLITS) + ")/(" + "|".join(HEALTH_FOLDERS) + ")/[^/]+$"
)


def image_candidates(files: DataFrame) -> DataFrame:
    """Files whose name ends in .png, .jpg or .jpeg in any case."""
    return files.where(F.col("path").rlike(IMAGE_SUFFIX))


def unlabeled_files(files: DataFrame, root: str = UNLABELED_ROOT) -> DataFrame:
    """Image files directly inside ``root`` (no deeper folders)."""
    return image_candidates(files.where(F.col("path").rlike("^" + root + "/[^/]+$")))


def with_folder_labels(files: DataFrame) -> DataFrame:
    """Add split, label, label_id from root/SPLIT/CLASS_FOLDER/NAME paths (null elsewhere)."""
    split = F.regexp_extract(F.col("path"), _LABELED_PATTERN, 1)
    folder = F.regexp_extract(F.col("path"), _LABELED_PATTERN, 2)
    pos = F.array_position(F.array(*[F.lit(f) for f in HEALTH_FOLDERS]), folder)
    matched = folder != ""
    return files.withColumns({
        "split": F.when(matched, split),
        "label": F.when(matched, F.element_at(F.array(*[F.lit(c) for c in HEALTH_CLASSES]), pos.cast("int"))),
        "label_id": F.when(matched, (pos - 1).cast("int")),
    })


def labeled_files(files: DataFrame) -> DataFrame:
    """Labeled image files with split, label, label_id and the default intensity 0.5."""
    return (
        with_folder_labels(image_candidates(files.where(F.col("path").rlike(_LABELED_PATTERN))))
        .withColumn("intensity", F.lit(0.5).cast("float"))
    )


def spread(files: DataFrame) -> DataFrame:
    """Deal files out to all cores, for work that takes far longer than moving them; the table may come in few pieces."""
    return files.repartition(2 * files.sparkSession.sparkContext.defaultParallelism, "path")


DECODED_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("channels_in", T.IntegerType()),
    T.StructField("pixels", T.BinaryType()),
    T.StructField("error", T.StringType()),
])


def _decode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in pieces(batches):
        out = {"path": [], "height": [], "width": [], "channels_in": [], "pixels": [], "error": []}
        for path, content in zip(batch["path"], batch["content"]):
            out["path"].append(path)
            try:
                rgb, stored = jpeg.decode_jpeg(content) if content.startswith(jpeg.SIGNATURE) else png.decode_png(content)
                out["height"].append(rgb.shape[0])
                out["width"].append(rgb.shape[1])
                out["channels_in"].append(stored)
                out["pixels"].append(np.ascontiguousarray(rgb[:, :, ::-1]).tobytes())
                out["error"].append(None)
            except (png.PngError, jpeg.JpegError) as exc:
                out["height"].append(None)
                out["width"].append(None)
                out["channels_in"].append(None)
                out["pixels"].append(None)
                out["error"].append(str(exc) or "undecodable")
        yield pd.DataFrame(out).astype({"height": "Int32", "width": "Int32", "channels_in": "Int32"})


def decode_all(files: DataFrame) -> DataFrame:
    """Decode candidate image files; ``error`` is null for decoded rows.

    ``pixels`` is height*width*3 bytes, row by row, blue-green-red per pixel
    (Spark's image layout).  Grey is copied to all channels, alpha dropped.
    """
    return decode_contents(image_candidates(files))


def decode_contents(files: DataFrame) -> DataFrame:
    """As :func:`decode_all`, for rows of ``path`` and ``content`` whatever their names; PNG and JPEG are told apart by their bytes."""
    return files.select("path", "content").mapInPandas(_decode_batches, DECODED_SCHEMA)


def decoded_images(files: DataFrame) -> DataFrame:
    """Only the files that decode."""
    return decode_all(files).where(F.col("error").isNull()).drop("error")


def undecodable(files: DataFrame) -> DataFrame:
    """Candidate files that fail to decode, with the reason."""
    return decode_all(files).where(F.col("error").isNotNull()).select("path", "error")


def write_files(files: DataFrame, folder: str) -> DataFrame:
    """Write each ``content`` unchanged to ``stored_as`` below a shared folder; lists path and stored_as.

    A task that runs again writes the same bytes to the same places.
    """
    def fn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, content in zip(batch["stored_as"], batch["content"]):
                store.create_dir(f"{root}/{name}".rsplit("/", 1)[0], recursive=True)
                with store.open_output_stream(f"{root}/{name}") as out:
                    out.write(content)
            yield batch[["path", "stored_as"]]

    return files.select("path", "stored_as", "content").mapInPandas(fn, "path string, stored_as string")


def read_class_folders(spark: SparkSession, folder: str) -> DataFrame:
    """Files below ``folder``/SPLIT/CLASS with split and class name; their bytes are not read."""
    found = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    name = F.substring_index("path", folder.rstrip("/").rsplit("/", 1)[-1] + "/", -1)
    parts = F.split(name, "/")
    return found.select(name.alias("stored_as"), parts[0].alias("split"), F.replace(parts[1], F.lit("_"), F.lit(" ")).alias("label"))
