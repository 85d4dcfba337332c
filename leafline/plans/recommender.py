"""Crop recommender jobs: training data, model training, set-points and publishing."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.ml.functions import vector_to_array

from leafline.functions.vocab import CROPS, SETPOINT_LIMITS
from leafline.operators import attention, crop_model, farms, tabular, training
from leafline.plans.sensors import latest_values
from leafline.session import job_folder
from leafline.sources.tables import read_table


def _samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "crop_samples")


def training_table(spark: SparkSession, tables_dir: str, seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """Prepared crop features with an exact stratified 80/20 split.

    Writes ``train/`` and ``test/`` feature tables and the fitted preparation
    state under ``out_dir`` and returns the written rows.
    """
    out_dir = out_dir or job_folder(spark, "crop_training")
    samples = _samples(spark, tables_dir)
    prep = crop_model.fit_prep(samples)
    prepared = crop_model.prepare(spark, samples, prep)
    split = tabular.stratified_split(spark, samples.select("sample_id", "label"), "label", "sample_id", 0.2, seed)
    table = prepared.select("sample_id", "features", "label_id").join(split.select("sample_id", "split"), on="sample_id")
    table.write.partitionBy("split").parquet(os.path.join(out_dir, "features"))
    spark.createDataFrame([(prep.to_json(),)], "prep string").coalesce(1).write.parquet(
        os.path.join(out_dir, "prep")
    )
    return spark.read.parquet(os.path.join(out_dir, "features")).select("sample_id", "features", "label_id", "split")


def fit_recommender(spark: SparkSession, tables_dir: str, model_dir: str, seed: int = 42):
    """Prepare, split, train with early stopping and save the model with its state."""
    samples = _samples(spark, tables_dir)
    prep = crop_model.fit_prep(samples)
    prepared = crop_model.prepare(spark, samples, prep)
    split = tabular.stratified_split(spark, samples.select("sample_id", "label"), "label", "sample_id", 0.2, seed)
    data = crop_model.model_inputs(prepared.join(split.select("sample_id", "split"), on="sample_id"), prep).persist()
    train_all = data.where(F.col("split") == "train")
    is_val = crop_model.validation_mask("sample_id")
    n_in = sum(prep.cardinalities) + 7
    model, history = crop_model.train_mlp(
        train_all.where(~is_val), train_all.where(is_val), n_in, len(prep.labels), seed=seed
    )
    crop_model.save(model, prep, model_dir)
    data.unpersist()
    return model, prep, history


def score_saved(spark: SparkSession, tables_dir: str, model_dir: str, seed: int = 42) -> DataFrame:
    """Score the held-out test rows with the model reloaded from ``model_dir``."""
    model, prep = crop_model.load(spark, model_dir)
    samples = _samples(spark, tables_dir)
    split = tabular.stratified_split(spark, samples.select("sample_id", "label"), "label", "sample_id", 0.2, seed)
    test = split.where(F.col("split") == "test").select("sample_id")
    prepared = crop_model.prepare(spark, samples.join(test, on="sample_id"), prep)
    scored = crop_model.score(model, crop_model.model_inputs(prepared, prep), prep.labels)
    return scored.select("sample_id", "label", "pred_label", "probs")


def train_crop_recommender(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Train, save, reload and score the test rows: one row per test sample."""
    model_dir = model_dir or job_folder(spark, "crop_model")
    fit_recommender(spark, tables_dir, model_dir)
    return score_saved(spark, tables_dir, model_dir)


def save_load_check(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Score the test rows with the in-memory and the reloaded model side by side."""
    model_dir = model_dir or job_folder(spark, "crop_model")
    model, prep, _ = fit_recommender(spark, tables_dir, model_dir)
    samples = _samples(spark, tables_dir)
    split = tabular.stratified_split(spark, samples.select("sample_id", "label"), "label", "sample_id", 0.2, 42)
    test = crop_model.model_inputs(
        crop_model.prepare(spark, samples.join(split.where("split = 'test'").select("sample_id"), on="sample_id"), prep), prep
    )
    before = crop_model.score(model, test, prep.labels).select("sample_id", F.col("probs").alias("probs_before"))
    reloaded, prep2 = crop_model.load(spark, model_dir)
    test2 = crop_model.model_inputs(
        crop_model.prepare(spark, samples.join(split.where("split = 'test'").select("sample_id"), on="sample_id"), prep2), prep2
    )
    after = crop_model.score(reloaded, test2, prep2.labels).select("sample_id", F.col("probs").alias("probs_after"), "pred_label")
    return before.join(after, on="sample_id").withColumn(
        "identical", F.col("probs_before") == F.col("probs_after")
    )


def setpoint_table(spark: SparkSession, tables_dir: str, model_dir: str | None = None, crops=CROPS) -> DataFrame:
    """Suggested growing conditions per crop, searched from the lowest-id test row."""
    model_dir = model_dir or job_folder(spark, "crop_model")
    model, prep, _ = fit_recommender(spark, tables_dir, model_dir)
    samples = _samples(spark, tables_dir)
    split = tabular.stratified_split(spark, samples.select("sample_id", "label"), "label", "sample_id", 0.2, 42)
    first_test = split.where("split = 'test'").agg(F.min("sample_id").alias("sample_id"))
    start = crop_model.model_inputs(crop_model.prepare(spark, samples.join(first_test, on="sample_id"), prep), prep)
    start = start.select(vector_to_array(F.col("x")).alias("x0"))
    wanted = spark.createDataFrame([(c,) for c in crops], "crop string")
    requests = wanted.join(F.broadcast(start), how="cross")
    return crop_model.suggest_setpoints(spark, requests, model, prep)


def publish(changes: DataFrame, setpoints: DataFrame) -> DataFrame:
    """Attach the selected crop's set-points to each change as an ai_output record.

    The set-point table has one row per crop (bounded by the crop list), so it
    is broadcast.  A crop without set-points gets null conditions and the
    status 'unknown crop'.
    """
    sp = setpoints.select(
        F.col("crop").alias("selected_crop"),
        F.struct(*[F.col(c) for c in SETPOINT_LIMITS]).alias("suggested_conditions"),
    )
    joined = changes.join(F.broadcast(sp), on="selected_crop", how="left")
    return joined.select(
        "farm_id", "ts", "seq",
        F.struct(F.col("selected_crop").alias("predicted_crop"), F.col("suggested_conditions")).alias("ai_output"),
        F.when(F.col("suggested_conditions").isNull(), F.lit("unknown crop")).otherwise(F.lit("ok")).alias("status"),
    )


def published_setpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every crop-selection change with the ai_output record it publishes."""
    changes = farms.selection_changes(read_table(spark, tables_dir, "crop_selections"))
    return publish(changes, setpoint_table(spark, tables_dir))


def setpoint_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Farm documents after publishing each farm's latest change: last write wins."""
    published = published_setpoints(spark, tables_dir)
    latest = published.groupBy("farm_id").agg(
        F.max_by(F.struct("ai_output", "status", "ts", "seq"), F.struct("ts", "seq")).alias("_p")
    ).select("farm_id", "_p.ai_output", "_p.status", F.col("_p.ts").alias("updated_ts"), F.col("_p.seq").alias("updated_seq"))
    docs = farms.sync_documents(
        read_table(spark, tables_dir, "trays"), read_table(spark, tables_dir, "farm_docs"),
        farms.selection_changes(read_table(spark, tables_dir, "crop_selections")),
    ).select("farm_id", "available_crops", "selected_crop", "is_new")
    return docs.join(latest, on="farm_id", how="left")


def setpoints_of_saved_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suggested growing conditions for every crop by every saved model, without training."""
    return crop_model.setpoints_of_saved(read_table(spark, tables_dir, "crop_models"))


def crops_for_trays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The crop that suits each tray's current sensor values best, by the newest saved model."""
    models = read_table(spark, tables_dir, "crop_models")
    newest = models.agg(F.max_by(F.struct("*"), F.struct("saved_at", "model_id")).alias("m")).first().m
    values = latest_values(spark, tables_dir, ("N", "P", "K", "temperature", "humidity", "ph"))
    if newest is None:
        return values.select("tray_id", F.lit(None).cast("long").alias("model_id"), F.lit(None).cast("string").alias("crop"),
                             F.lit(None).cast("double").alias("probability"))
    return crop_model.match_crops(values, newest)


def published_predictions(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Write each farm's whole ai_output record after its latest selection change; the last write wins.

    Conditions are those the newest saved model suggests.  Records are only
    appended and the newest per farm counts, so writing twice changes nothing.
    """
    models = read_table(spark, tables_dir, "crop_models")
    newest = models.agg(F.max_by("model_id", F.struct("saved_at", "model_id")).alias("model_id"))
    setpoints = crop_model.setpoints_of_saved(models.join(newest, "model_id", "left_semi"))
    latest = farms.last_change(farms.selection_changes(read_table(spark, tables_dir, "crop_selections"))).select(
        "farm_id", F.col("updated_ts").alias("ts"), F.col("updated_seq").alias("seq"), F.col("predicted_crop").alias("selected_crop"))
    folder = f"{state_dir or job_folder(spark, 'farm_state')}/ai_output"
    publish(latest, setpoints).write.mode("append").parquet(folder)
    records = spark.read.parquet(folder).groupBy("farm_id").agg(
        F.max_by(F.struct("ai_output", "ts", "seq"), F.struct("ts", "seq")).alias("r"))
    return records.select("farm_id", "r.ai_output.predicted_crop", F.col("r.ts").alias("updated_ts"), F.col("r.seq").alias("updated_seq"))


def explained_predictions(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Predict every test sample's crop by sequential attention and tell which inputs counted.

    The features and the preparation state are written below ``model_dir`` with
    the fitted weights.
    """
    model_dir = model_dir or job_folder(spark, "attention_model")
    table = training_table(spark, tables_dir, out_dir=model_dir)
    labels = crop_model.CropPrep.from_json(spark.read.parquet(f"{model_dir}/prep").first()["prep"]).labels
    train = table.where("split = 'train'").select(F.col("sample_id").cast("string").alias("path"), "features", "label_id")
    params = attention.fit(train, len(table.first()["features"]), len(labels), model_dir)
    training.save_weights(spark, params, f"{model_dir}/weights")
    names = F.array(*[F.lit(name) for name in labels])
    return attention.explain(
        table.where("split = 'test'").withColumn("label", F.element_at(names, F.col("label_id") + 1)), params, labels, ["sample_id", "label"])
