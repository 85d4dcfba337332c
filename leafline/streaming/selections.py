"""Follow operators' crop selections as a stream.

Spark's keyed state holds each farm's selections in (ts, seq) order.  A
micro-batch puts its rows, late ones too, into that order and emits only what
changes by it: selections that now differ from the one before, and earlier
emitted ones that no longer do.  No micro-batch reads earlier input again, and
a restarted query goes on from the state in its checkpoint.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from leafline.sources.tables import SCHEMAS, stream_table
from leafline.streaming import upserts

#: sign is 1 for a change and -1 for one that is taken back.
CHANGES = T.StructType([
    T.StructField("farm_id", T.LongType()), T.StructField("ts", T.TimestampType()), T.StructField("seq", T.LongType()),
    T.StructField("selected_crop", T.StringType()), T.StructField("sign", T.IntegerType()), T.StructField("is_last", T.BooleanType()),
])
PREDICTIONS = T.StructType([
    T.StructField("farm_id", T.LongType()), T.StructField("predicted_crop", T.StringType()),
    T.StructField("updated_ts", T.TimestampType()), T.StructField("updated_seq", T.LongType()),
])
_STATE = "at array<bigint>, seq array<bigint>, crop array<string>"


def _changes(rows: pd.DataFrame) -> pd.DataFrame:
    """Rows, in order, whose crop differs from the one before."""
    return rows[rows["crop"] != rows["crop"].shift()]


def _follow(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    old = pd.DataFrame(dict(zip(("at", "seq", "crop"), state.get if state.exists else ([], [], []))), dtype=object)
    new = pd.concat([old, *batches]).drop_duplicates("seq").sort_values(["at", "seq"], ignore_index=True)
    state.update(tuple(new[c].tolist() for c in ("at", "seq", "crop")))
    before, after = _changes(old), _changes(new)
    gone, come = before[~before["seq"].isin(after["seq"])].assign(sign=-1), after[~after["seq"].isin(before["seq"])].assign(sign=1)
    # The farm's last change comes along each time, as its published crop may fall back to an earlier one.
    out = pd.concat([gone.assign(is_last=False), come.assign(is_last=False), after.tail(1).assign(sign=0, is_last=True)])
    yield pd.DataFrame({
        "farm_id": np.int64(key[0]), "ts": pd.to_datetime(out["at"].astype("int64"), unit="us", utc=True), "seq": out["seq"].astype("int64"),
        "selected_crop": out["crop"], "sign": out["sign"].astype("int32"), "is_last": out["is_last"].astype(bool),
    })


def selection_updates(selections: DataFrame) -> DataFrame:
    """Changes to each farm's list of selection changes, from a stream of selections.

    Empty and null selections never count.  The state of a farm grows with its
    non-empty selections, 24 bytes and a crop name each.
    """
    rows = selections.where("selected_crop <> ''").select("farm_id", F.unix_micros("ts").alias("at"), "seq", F.col("selected_crop").alias("crop"))
    return rows.groupBy("farm_id").applyInPandasWithState(_follow, CHANGES, _STATE, "append", GroupStateTimeout.NoTimeout)


def _write(out_dir: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        # A micro-batch that runs again replaces its own partition.
        batch.where("NOT is_last").drop("is_last").withColumn("batch", F.lit(batch_id)).write.partitionBy("batch").mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").parquet(f"{out_dir}/changes")
        last = batch.where("is_last").select(
            "farm_id", F.col("selected_crop").alias("predicted_crop"), F.col("ts").alias("updated_ts"), F.col("seq").alias("updated_seq"))
        upserts.upsert(last, f"{out_dir}/ai_output", ["farm_id"])
        batch.unpersist()

    return run


def start_selection_changes(spark: SparkSession, source: str, out_dir: str, max_files: int | None = None, every: str | None = None) -> StreamingQuery:
    """Start the query that keeps the changes and each farm's published crop below ``out_dir``.

    Its checkpoint lies there too.  It ends when it has read all files of
    ``source``, or goes on in steps of ``every``.
    """
    upserts.create(spark, f"{out_dir}/ai_output", PREDICTIONS)
    writer = selection_updates(stream_table(spark, source, SCHEMAS["crop_selections"], max_files)).writeStream.foreachBatch(_write(out_dir)).option(
        "checkpointLocation", f"{out_dir}/checkpoint")
    return (writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)).start()


def changes_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The selection changes that stand."""
    schema = T.StructType([f for f in CHANGES if f.name != "is_last"] + [T.StructField("batch", T.LongType())])
    log = spark.read.schema(schema).parquet(f"{out_dir}/changes")
    return log.groupBy("farm_id", "ts", "seq", "selected_crop").agg(F.sum("sign").alias("sign")).where("sign > 0").drop("sign")


def published_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The published prediction of each farm: its last change."""
    return upserts.read(spark, f"{out_dir}/ai_output", PREDICTIONS)
