"""Crop recommender: preparation state, MLP training with early stopping, set-points.

The classifier is MLlib's multilayer perceptron (sigmoid hidden layers,
softmax output), trained in rounds from the previous round's weights so that
validation accuracy can stop it early.  Its weights are model-sized; the
set-point search evaluates the same network and its input gradient in NumPy
inside ``mapInPandas`` over a table of (crop, start row) requests.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import MultilayerPerceptronClassificationModel, MultilayerPerceptronClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leafline.functions.columns import argmax
from leafline.functions.normal import SCORE_LIMIT, norm_cdf, norm_ppf
from leafline.functions.vocab import CROP_CATEGORICALS, CROP_LABEL, CROP_NUMERICS, SETPOINT_LIMITS
from leafline.operators import tabular


@dataclass
class CropPrep:
    """Everything needed to turn a raw crop row into model features."""

    means: dict
    modes: dict
    codes: dict
    knots: dict

    def to_json(self) -> str:
        return json.dumps({"means": self.means, "modes": self.modes, "codes": self.codes, "knots": self.knots})

    @staticmethod
    def from_json(text: str) -> "CropPrep":
        d = json.loads(text)
        return CropPrep(d["means"], d["modes"], d["codes"], d["knots"])

    @property
    def labels(self) -> list[str]:
        return list(self.codes[CROP_LABEL])

    @property
    def cardinalities(self) -> list[int]:
        return [len(self.codes[c]) for c in CROP_CATEGORICALS]


def fit_prep(samples: DataFrame) -> CropPrep:
    """Fit imputers, code dictionaries and quantile knots on the whole table."""
    samples = tabular.nulls_for_nan(samples, CROP_NUMERICS)
    means = tabular.fit_means(samples, CROP_NUMERICS)
    imputed = tabular.impute_mean(samples, means)
    modes = tabular.fit_modes(imputed, CROP_CATEGORICALS)
    imputed = tabular.impute_mode(imputed, modes)
    codes = tabular.fit_codes(imputed, [*CROP_CATEGORICALS, CROP_LABEL])
    knots = tabular.fit_quantiles(imputed, CROP_NUMERICS).knots
    return CropPrep(means, modes, codes, knots)


def prepare(spark: SparkSession, samples: DataFrame, prep: CropPrep, with_label: bool = True) -> DataFrame:
    """features = [3 codes, 7 normal scores]; label_id when the label is present."""
    df = tabular.impute_mean(tabular.nulls_for_nan(samples, CROP_NUMERICS), prep.means)
    df = tabular.impute_mode(df, prep.modes)
    cols = [*CROP_CATEGORICALS, CROP_LABEL] if with_label else list(CROP_CATEGORICALS)
    df = tabular.encode_labels(spark, df, {c: prep.codes[c] for c in cols})
    df = tabular.quantile_normalize(df, tabular.QuantileModel(prep.knots))
    df = tabular.assemble_features(df, [c + "_code" for c in CROP_CATEGORICALS], CROP_NUMERICS)
    if with_label:
        df = df.withColumn("label_id", F.col(CROP_LABEL + "_code"))
    return df


def model_inputs(df: DataFrame, prep: CropPrep, features: str = "features", out: str = "x") -> DataFrame:
    """One-hot the three codes and append the seven scores, as an MLlib vector."""
    parts = []
    for i, card in enumerate(prep.cardinalities):
        parts.extend([F.when(F.col(features)[i] == j, F.lit(1.0)).otherwise(F.lit(0.0)) for j in range(card)])
    parts.extend([F.col(features)[3 + i] for i in range(len(CROP_NUMERICS))])
    return df.withColumn(out, array_to_vector(F.array(*parts)))


def validation_mask(id_col: str, fraction: float = 0.15, seed: int = 7):
    """A repeatable hash sample of the training rows held out for early stopping."""
    u = (F.xxhash64(F.lit(seed), F.col(id_col)) % 1_000_000 + 1_000_000) % 1_000_000
    return u < F.lit(int(fraction * 1_000_000))


def train_mlp(
    train: DataFrame, valid: DataFrame, n_in: int, n_out: int, hidden: Sequence[int] = (64, 32),
    max_epochs: int = 50, patience: int = 1, round_epochs: int = 10, seed: int = 42,
) -> tuple[MultilayerPerceptronClassificationModel, list[tuple[int, float]]]:
    """Fit in rounds from the previous weights, ``max_epochs`` passes in all; keep the best by validation accuracy.

    Training stops after ``patience`` rounds that did not raise the accuracy.
    """
    layers = [n_in, *hidden, n_out]
    train = train.select("x", F.col("label_id").cast("double").alias("label")).persist()
    valid = valid.select("x", F.col("label_id").cast("double").alias("label")).persist()
    weights = None
    best, best_acc, since, history = None, -1.0, 0, []
    for done in range(0, max_epochs, round_epochs):
        passes = min(round_epochs, max_epochs - done)
        est = MultilayerPerceptronClassifier(
            layers=layers, featuresCol="x", labelCol="label", maxIter=passes, seed=seed, blockSize=128,
            tol=1e-9,
        )
        if weights is not None:
            est = est.setInitialWeights(weights)
        model = est.fit(train)
        weights = model.weights
        scored = model.transform(valid)
        acc = scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0] or 0.0
        history.append((done + passes, float(acc)))
        if acc > best_acc:
            best, best_acc, since = model, acc, 0
        else:
            since += 1
            if since >= patience:
                break
    train.unpersist()
    valid.unpersist()
    return best, history


def score(model: MultilayerPerceptronClassificationModel, df: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Class probabilities in code order, arg-max (ties to lowest code) and its crop name."""
    scored = model.transform(df).withColumn("probs", vector_to_array(F.col("probability")))
    pred = argmax(F.col("probs"))
    return scored.withColumn("pred_id", pred).withColumn(
        "pred_label", F.element_at(F.array(*[F.lit(c) for c in labels]), pred + 1)
    )


def save(model: MultilayerPerceptronClassificationModel, prep: CropPrep, path: str) -> None:
    """Persist the network and its preparation state side by side."""
    model.write().save(os.path.join(path, "mlp"))
    spark = SparkSession.getActiveSession()
    spark.createDataFrame([(prep.to_json(),)], "prep string").coalesce(1).write.parquet(
        os.path.join(path, "prep")
    )


def load(spark: SparkSession, path: str) -> tuple[MultilayerPerceptronClassificationModel, CropPrep]:
    model = MultilayerPerceptronClassificationModel.load(os.path.join(path, "mlp"))
    prep = CropPrep.from_json(spark.read.parquet(os.path.join(path, "prep")).first()[0])
    return model, prep


# ------------------------------------------------------------ set-point search

def _unpack(weights: np.ndarray, layers: Sequence[int]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Each layer is stored as its (in x out) matrix, row by row, followed by its bias."""
    out, pos = [], 0
    for a, b in zip(layers[:-1], layers[1:]):
        w = weights[pos:pos + a * b].reshape(a, b)
        pos += a * b
        bias = weights[pos:pos + b]
        pos += b
        out.append((w, bias))
    return out


def _forward(params, x: np.ndarray):
    """Activations of every layer for one input or for many, one a row."""
    acts = [x]
    h = x
    for i, (w, b) in enumerate(params):
        z = h @ w + b
        if i < len(params) - 1:
            h = 1.0 / (1.0 + np.exp(-z))
        else:
            e = np.exp(z - z.max(axis=-1, keepdims=True))
            h = e / e.sum(axis=-1, keepdims=True)
        acts.append(h)
    return acts


def _prob_grad(params, x: np.ndarray, cls) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each input's class ``cls`` and its gradient with respect to the input."""
    acts = _forward(params, x)
    p = acts[-1]
    wanted = np.eye(p.shape[-1])[cls]
    prob = (p * wanted).sum(axis=-1, keepdims=True)
    grad = (prob * (wanted - p)) @ params[-1][0].T
    for (w, _), a in zip(params[-2::-1], acts[-2:0:-1]):
        grad = (grad * a * (1 - a)) @ w.T
    return prob[..., 0], grad


def search_inputs(params, x0: np.ndarray, cls, free: np.ndarray, steps: int = 100, lr: float = 0.1,
                  bound: float = 3.0) -> tuple[np.ndarray, np.ndarray]:
    """Adam ascent on the class probabilities over the free inputs, clamped to +-bound; one search a row."""
    x = x0.copy()
    m = np.zeros_like(x)
    v = np.zeros_like(x)
    b1, b2, eps = 0.9, 0.999, 1e-8
    for t in range(1, steps + 1):
        g = -_prob_grad(params, x, cls)[1] * free
        m = b1 * m + (1 - b1) * g
        v = b2 * v + (1 - b2) * g * g
        step = lr * (m / (1 - b1 ** t)) / (np.sqrt(v / (1 - b2 ** t)) + eps)
        x = np.where(free > 0, np.clip(x - step, -bound, bound), x)
    return x, _prob_grad(params, x, cls)[0]


def real_units(scores: np.ndarray, knots: np.ndarray, limits: tuple[float, float]) -> np.ndarray:
    """Values at the given normal scores by the fitted knots, clamped into the limits."""
    places = norm_cdf(np.clip(scores, -SCORE_LIMIT, SCORE_LIMIT))
    return np.clip(np.interp(places, np.linspace(0, 1, len(knots)), knots), *limits)


def suggest_setpoints(
    spark: SparkSession, requests: DataFrame, model: MultilayerPerceptronClassificationModel, prep: CropPrep,
    limits: Mapping[str, tuple[float, float]] = SETPOINT_LIMITS,
) -> DataFrame:
    """For each request (crop, x0 model input vector), inputs maximizing that crop's probability.

    Categorical inputs stay fixed; the seven numeric scores move.  Results
    are mapped back to real units with the fitted knots and clipped to the
    set-point limits.  Weights and knots are model-sized and broadcast.
    """
    layers = list(model.getLayers())
    bc = spark.sparkContext.broadcast((np.asarray(model.weights.toArray()), layers, prep.knots, prep.labels))
    n_cat = sum(prep.cardinalities)
    names = list(limits)

    def fn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights, lay, knots, labels = bc.value
        params = _unpack(weights, lay)
        free = np.concatenate([np.zeros(n_cat), np.ones(len(CROP_NUMERICS))])
        for b in batches:
            known = b["crop"].isin(labels)
            out = pd.DataFrame({"crop": b["crop"], **dict.fromkeys([*names, "probability"], np.nan)}).astype(
                dict.fromkeys([*names, "probability"], "Float64"))
            out["status"] = np.where(known, "ok", "unknown crop")
            out.loc[~known, [*names, "probability"]] = pd.NA
            if known.any():
                wanted = np.array([labels.index(c) for c in b["crop"][known]])
                x, p = search_inputs(params, np.stack(b["x0"][known].to_numpy()).astype(float), wanted, free)
                for n in names:
                    out.loc[known, n] = real_units(x[:, n_cat + CROP_NUMERICS.index(n)], np.asarray(knots[n]), limits[n])
                out.loc[known, "probability"] = p
            yield out

    schema = "crop string, " + ", ".join(f"{n} double" for n in names) + ", probability double, status string"
    return requests.select("crop", "x0").mapInPandas(fn, schema)


# ------------------------------------------------------- saved one-layer models

def saved_network(row) -> tuple[list, np.ndarray]:
    """Layers of a stored model as (inputs x outputs, bias), and its knots, one line per numeric input."""
    hidden, out = np.asarray(row["hidden_bias"]), np.asarray(row["output_bias"])
    layers = [
        (np.asarray(row["hidden_weights"]).reshape(hidden.size, -1).T, hidden),
        (np.asarray(row["output_weights"]).reshape(out.size, -1).T, out),
    ]
    return layers, np.asarray(row["knots"]).reshape(len(CROP_NUMERICS), -1)


def setpoints_of_saved(models: DataFrame, limits: Mapping[str, tuple[float, float]] = SETPOINT_LIMITS) -> DataFrame:
    """Growing conditions that maximize each crop's probability, for every stored model and crop."""
    def fn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, row in batch.iterrows():
                layers, knots = saved_network(row)
                start = np.asarray(row["start"], dtype=float)
                free = (np.arange(start.size) >= start.size - len(CROP_NUMERICS)).astype(float)
                crops = np.arange(len(row["crops"]))
                x, _ = search_inputs(layers, np.tile(start, (crops.size, 1)), crops, free)
                scores = dict(zip(CROP_NUMERICS, x[:, -len(CROP_NUMERICS):].T))
                yield pd.DataFrame({"model_id": row["model_id"], "crop": row["crops"], **{
                    n: real_units(scores[n], knots[CROP_NUMERICS.index(n)], limits[n]) for n in limits}})

    # The search is long against the size of a row, so rows are spread over all cores.
    spread = models.repartition(models.sparkSession.sparkContext.defaultParallelism, "model_id")
    return spread.mapInPandas(fn, "model_id long, crop string, " + ", ".join(f"{n} double" for n in limits))


def match_crops(trays: DataFrame, model) -> DataFrame:
    """The crop that a stored model finds likeliest under each tray's sensor values.

    Values that are missing, and inputs without a sensor, keep the model's
    start.  Trays without any value get no crop.
    """
    layers, knots = saved_network(model)
    start, crops, model_id = np.asarray(model["start"], dtype=float), np.asarray(model["crops"]), model["model_id"]
    sensed = [n for n in CROP_NUMERICS if n in trays.columns]
    first = start.size - len(CROP_NUMERICS)

    def fn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            x = np.tile(start, (len(b), 1))
            values = b[sensed].to_numpy(dtype=float, na_value=np.nan)
            for i, n in enumerate(sensed):
                at = CROP_NUMERICS.index(n)
                has = ~np.isnan(values[:, i])
                score = norm_ppf(tabular.knot_probabilities(values[has, i], knots[at]))
                x[has, first + at] = np.clip(score, -SCORE_LIMIT, SCORE_LIMIT)
            p = _forward(layers, x)[-1]
            any_value = ~np.isnan(values).all(axis=1)
            yield pd.DataFrame({
                "tray_id": b["tray_id"], "model_id": model_id,
                "crop": pd.Series(crops[p.argmax(axis=1)], index=b.index).where(any_value, None),
                "probability": pd.Series(p.max(axis=1), index=b.index, dtype="Float64").where(any_value, pd.NA),
            })

    return trays.select("tray_id", *sensed).mapInPandas(fn, "tray_id long, model_id long, crop string, probability double")
