"""Farm state documents and operators' crop selections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leafline.functions.vocab import CROPS, DEFAULT_SELECTED_CROP
from leafline.operators.ordering import lag_across_chunks, time_chunk

CONDITION_FIELDS = ("temperature", "humidity", "ph", "N", "P", "K")


def zero_conditions() -> Column:
    return F.struct(*[F.lit(0.0).alias(c) for c in CONDITION_FIELDS])


def default_document(farm_id: Column, crops: Sequence[str] = CROPS) -> list[Column]:
    """Columns of the document a new farm starts with."""
    return [
        farm_id.alias("farm_id"),
        F.array(*[F.lit(c) for c in crops]).alias("available_crops"),
        F.lit(DEFAULT_SELECTED_CROP).alias("selected_crop"),
        zero_conditions().alias("sensors"),
        F.struct(F.lit("").alias("predicted_crop"), zero_conditions().alias("suggested_conditions")).alias("ai_output"),
    ]


def missing_documents(trays: DataFrame, docs: DataFrame) -> DataFrame:
    """Default documents for farms that own trays but have no document (anti-join)."""
    farms = trays.select("farm_id").distinct()
    return farms.join(docs.select("farm_id"), on="farm_id", how="left_anti").select(*default_document(F.col("farm_id")))


def selection_changes(selections: DataFrame, chunk_seconds: int = 86400) -> DataFrame:
    """Rows where a farm's selected crop is non-empty and differs from the last emitted one.

    Exact repeats count once.  Because a row equal to the last emitted crop
    does not change it, "differs from the last emitted" is "differs from the
    previous non-empty selection", a lag over the filtered rows in (ts, seq)
    order.  The lag is taken per (farm, day) and stitched across days so a
    busy farm does not become one task.
    """
    rows = (
        selections.dropDuplicates(["farm_id", "seq"])
        .where(F.col("selected_crop").isNotNull() & (F.col("selected_crop") != ""))
        .select("farm_id", "ts", "seq", "selected_crop")
        .withColumn("_chunk", time_chunk(F.col("ts"), chunk_seconds))
    )
    lagged = lag_across_chunks(rows, ["farm_id"], ["ts", "seq"], ["selected_crop"], "_chunk", prefix="_prev_")
    return lagged.where(
        F.col("_prev_selected_crop").isNull() | (F.col("_prev_selected_crop") != F.col("selected_crop"))
    ).select("farm_id", "ts", "seq", "selected_crop")


def last_change(changes: DataFrame) -> DataFrame:
    """Per farm, its latest change by (ts, seq): the prediction to publish."""
    return changes.groupBy("farm_id").agg(
        F.max_by(F.struct("selected_crop", "ts", "seq"), F.struct("ts", "seq")).alias("_c")
    ).select(
        "farm_id",
        F.col("_c.selected_crop").alias("predicted_crop"),
        F.col("_c.ts").alias("updated_ts"),
        F.col("_c.seq").alias("updated_seq"),
    )


def sync_documents(trays: DataFrame, docs: DataFrame, changes: DataFrame) -> DataFrame:
    """Every farm's document: existing or default, with its latest published crop."""
    farms = trays.select("farm_id").unionByName(docs.select("farm_id")).distinct()
    latest = last_change(changes).select("farm_id", "predicted_crop")
    existing = docs.select(
        "farm_id", "available_crops", "selected_crop",
        F.col("ai_output.predicted_crop").alias("_doc_prediction"), F.lit(True).alias("_has_doc"),
    )
    joined = farms.join(existing, on="farm_id", how="left").join(latest, on="farm_id", how="left")
    is_new = F.col("_has_doc").isNull()
    return joined.select(
        "farm_id",
        F.when(is_new, F.array(*[F.lit(c) for c in CROPS])).otherwise(F.col("available_crops")).alias("available_crops"),
        F.when(is_new, F.lit(DEFAULT_SELECTED_CROP)).otherwise(F.col("selected_crop")).alias("selected_crop"),
        F.coalesce(
            F.col("predicted_crop"), F.when(is_new, F.lit("")).otherwise(F.col("_doc_prediction"))
        ).alias("predicted_crop"),
        is_new.alias("is_new"),
    )


def period_conditions(changes: DataFrame, readings: DataFrame, chunk_seconds: int = 86400) -> DataFrame:
    """Per selection change: its period, and count and means of the farm's readings in it.

    A reading belongs to the farm's last change at or before it.  Changes and
    readings are merged in time order per farm and day; a day without an
    earlier change of its own takes the last one of the days before.
    """
    start = F.struct("ts", "seq")
    events = changes.select("farm_id", F.col("ts").alias("at"), F.lit(0).alias("kind"), start.alias("change")).unionByName(
        readings.select("farm_id", F.col("device_ts").alias("at"), F.lit(1).alias("kind"), *CONDITION_FIELDS),
        allowMissingColumns=True,
    ).withColumn("day", time_chunk(F.col("at"), chunk_seconds))
    before = Window.partitionBy("farm_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = events.groupBy("farm_id", "day").agg(F.max("change").alias("_last")).select(
        "farm_id", "day", F.max("_last").over(before).alias("carried"))
    in_day = Window.partitionBy("farm_id", "day").orderBy("at", "kind").rowsBetween(Window.unboundedPreceding, 0)
    means = (
        events.withColumn("change", F.max("change").over(in_day)).where("kind = 1").join(carried, ["farm_id", "day"])
        .groupBy("farm_id", F.coalesce("change", "carried").getField("seq").alias("seq"))
        .agg(F.count(F.lit(1)).alias("readings"), *[F.avg(c).alias(c) for c in CONDITION_FIELDS])
    )
    starts = changes.withColumn("day", time_chunk(F.col("ts"), chunk_seconds))
    ends = lag_across_chunks(starts, ["farm_id"], ["ts", "seq"], ["seq"], "day", prefix="_prev_").select(
        "farm_id", F.col("_prev_seq").alias("seq"), F.col("ts").alias("period_end"))
    return changes.join(ends, ["farm_id", "seq"], "left").join(means, ["farm_id", "seq"], "left").select(
        "farm_id", "seq", "selected_crop", F.col("ts").alias("period_start"), "period_end",
        F.coalesce("readings", F.lit(0)).alias("readings"), *CONDITION_FIELDS)
