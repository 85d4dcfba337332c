"""Declared schemas of the farm tables and readers that apply them.

Every reader passes an explicit schema, so a job never pays for schema
inference and a changed file fails loudly instead of silently retyping a
column.  Readers are lazy: Catalyst prunes unused columns and pushes filters
into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from leafline.functions.vocab import CROP_NUMERICS

CONDITIONS = T.StructType(
    [T.StructField(name, T.DoubleType()) for name in ("temperature", "humidity", "ph", "N", "P", "K")]
)

SCHEMAS: dict[str, T.StructType] = {
    "trays": T.StructType([
        T.StructField("tray_id", T.LongType()),
        T.StructField("farm_id", T.LongType()),
        T.StructField("tray_name", T.StringType()),
        T.StructField("rack_level", T.IntegerType()),
        T.StructField("installed_at", T.TimestampType()),
    ]),
    "farm_docs": T.StructType([
        T.StructField("farm_id", T.LongType()),
        T.StructField("available_crops", T.ArrayType(T.StringType())),
        T.StructField("selected_crop", T.StringType()),
        T.StructField("sensors", CONDITIONS),
        T.StructField("ai_output", T.StructType([
            T.StructField("predicted_crop", T.StringType()),
            T.StructField("suggested_conditions", CONDITIONS),
        ])),
    ]),
    "crop_samples": T.StructType(
        [T.StructField("sample_id", T.LongType())]
        + [T.StructField(c, T.DoubleType()) for c in CROP_NUMERICS]
        + [
            T.StructField("soil_type", T.StringType()),
            T.StructField("water_source_type", T.IntegerType()),
            T.StructField("growth_stage", T.IntegerType()),
            T.StructField("label", T.StringType()),
        ]
    ),
    "sensor_packets": T.StructType([
        T.StructField("tray_id", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("device_ts", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]),
    "camera_frames": T.StructType([
        T.StructField("frame_id", T.LongType()),
        T.StructField("tray_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("seq", T.LongType()),
        T.StructField("neural_probs", T.ArrayType(T.DoubleType())),
        T.StructField("model_version", T.StringType()),
    ]),
    "frame_reviews": T.StructType([
        T.StructField("review_id", T.LongType()),
        T.StructField("frame_id", T.LongType()),
        T.StructField("reviewer", T.IntegerType()),
        T.StructField("label", T.StringType()),
        T.StructField("reviewed_at", T.TimestampType()),
    ]),
    "leaf_files": T.StructType([
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]),
    "leaf_embeddings": T.StructType([
        T.StructField("path", T.StringType()),
        T.StructField("encoder", T.StringType()),
        T.StructField("embedding", T.ArrayType(T.FloatType())),
    ]),
    "train_batches": T.StructType([
        T.StructField("run_id", T.LongType()),
        T.StructField("epoch", T.IntegerType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("loss", T.DoubleType()),
        T.StructField("val_correct", T.LongType()),
        T.StructField("val_total", T.LongType()),
    ]),
    "crop_selections": T.StructType([
        T.StructField("farm_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("seq", T.LongType()),
        T.StructField("selected_crop", T.StringType()),
        T.StructField("client", T.IntegerType()),
    ]),
    "camera_photos": T.StructType([
        T.StructField("frame_id", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]),
    "frame_embeddings": T.StructType([
        T.StructField("frame_id", T.LongType()),
        T.StructField("embedding", T.ArrayType(T.FloatType())),
    ]),
    "leaf_encoders": T.StructType(
        [T.StructField("encoder_id", T.LongType()), T.StructField("saved_at", T.TimestampType())]
        + [T.StructField(c, T.ArrayType(T.DoubleType())) for c in ("kernels_1", "bias_1", "kernels_2", "bias_2")]
    ),
    "crop_models": T.StructType(
        [T.StructField("model_id", T.LongType()), T.StructField("saved_at", T.TimestampType()),
         T.StructField("crops", T.ArrayType(T.StringType()))]
        + [T.StructField(c, T.ArrayType(T.DoubleType())) for c in (
            "start", "hidden_weights", "hidden_bias", "output_weights", "output_bias", "knots")]
    ),
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one farm table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))



def stream_table(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """Read the Parquet files of ``path``, a folder or a single file, as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # As a pattern, the path may lead to one file as well as to a folder of files.
    return reader.parquet(path.rstrip("/")[:-1] + f"[{path.rstrip('/')[-1]}]")
