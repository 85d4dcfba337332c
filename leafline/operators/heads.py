"""Leaf-health model heads on frozen embeddings: scoring, multitask loss, training.

Heads: visual (width -> 256, hard-swish -> classes), intensity (width -> 128,
ReLU -> 1, sigmoid), sensor (7 -> 64, ReLU -> 64, ReLU) and fused
([embedding, sensor features] -> 256, ReLU -> classes).  The prediction is
the arg-max of the fused logits.  The loss is 0.4 * CE(visual) + 0.5 *
CE(fused) + 0.1 * MSE(intensity).

Training is data-parallel (see ``training``).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leafline.functions.batches import pieces
from leafline.operators import training

SHAPES = {
    "wv1": ("d", 256), "bv1": (256,), "wv2": (256, "c"), "bv2": ("c",),
    "wi1": ("d", 128), "bi1": (128,), "wi2": (128, 1), "bi2": (1,),
    "ws1": ("s", 64), "bs1": (64,), "ws2": (64, 64), "bs2": (64,),
    "wf1": ("d+64", 256), "bf1": (256,), "wf2": (256, "c"), "bf2": ("c",),
}
LOSS_WEIGHTS = (0.4, 0.5, 0.1)


def init_params(width: int, sensors: int = 7, classes: int = 7, seed: int = 42) -> dict[str, np.ndarray]:
    """Uniform(-1/sqrt(fan_in), 1/sqrt(fan_in)) initialization, seeded."""
    rng = np.random.default_rng(seed)
    dims = {"d": width, "c": classes, "s": sensors, "d+64": width + 64}
    params = {}
    for name, shape in SHAPES.items():
        real = tuple(dims[x] if isinstance(x, str) else x for x in shape)
        fan_in = real[0] if name.startswith("w") else dims_fan(name, dims)
        bound = 1.0 / np.sqrt(fan_in)
        params[name] = rng.uniform(-bound, bound, size=real)
    return params


def dims_fan(name: str, dims: dict) -> int:
    weight = "w" + name[1:]
    shape = SHAPES[weight]
    first = shape[0]
    return dims[first] if isinstance(first, str) else first


def _softmax(z: np.ndarray) -> np.ndarray:
    z = z - z.max(axis=1, keepdims=True)
    e = np.exp(z)
    return e / e.sum(axis=1, keepdims=True)


def _hswish(x):
    return x * np.clip(x + 3.0, 0.0, 6.0) / 6.0


def _hswish_grad(x):
    return np.where(x < -3.0, 0.0, np.where(x > 3.0, 1.0, (2.0 * x + 3.0) / 6.0))


def forward(p: dict, x: np.ndarray, s: np.ndarray) -> dict:
    c = {"x": x, "s": s}
    c["hv"] = x @ p["wv1"] + p["bv1"]
    c["av"] = _hswish(c["hv"])
    c["visual"] = c["av"] @ p["wv2"] + p["bv2"]
    c["hi"] = x @ p["wi1"] + p["bi1"]
    c["ai"] = np.maximum(c["hi"], 0.0)
    c["li"] = (c["ai"] @ p["wi2"] + p["bi2"])[:, 0]
    c["intensity"] = 1.0 / (1.0 + np.exp(-c["li"]))
    c["hs1"] = s @ p["ws1"] + p["bs1"]
    c["as1"] = np.maximum(c["hs1"], 0.0)
    c["hs2"] = c["as1"] @ p["ws2"] + p["bs2"]
    c["as2"] = np.maximum(c["hs2"], 0.0)
    c["f"] = np.concatenate([x, c["as2"]], axis=1)
    c["hf"] = c["f"] @ p["wf1"] + p["bf1"]
    c["af"] = np.maximum(c["hf"], 0.0)
    c["fused"] = c["af"] @ p["wf2"] + p["bf2"]
    return c


def _ce(logits: np.ndarray, y: np.ndarray) -> np.ndarray:
    z = logits - logits.max(axis=1, keepdims=True)
    return np.log(np.exp(z).sum(axis=1)) - z[np.arange(len(y)), y]


def multitask_loss(c: dict, y: np.ndarray, target: np.ndarray) -> float:
    """0.4 * mean CE(visual) + 0.5 * mean CE(fused) + 0.1 * mean squared intensity error."""
    wv, wf, wi = LOSS_WEIGHTS
    return float(wv * _ce(c["visual"], y).mean() + wf * _ce(c["fused"], y).mean()
                 + wi * ((c["intensity"] - target) ** 2).mean())


def gradients(p: dict, c: dict, y: np.ndarray, target: np.ndarray) -> dict:
    """Gradients of ``multitask_loss`` with respect to every parameter."""
    wv, wf, wi = LOSS_WEIGHTS
    n = len(y)
    onehot = np.zeros_like(c["visual"])
    onehot[np.arange(n), y] = 1.0
    g = {}
    d_visual = wv * (_softmax(c["visual"]) - onehot) / n
    g["wv2"] = c["av"].T @ d_visual
    g["bv2"] = d_visual.sum(0)
    d_hv = (d_visual @ p["wv2"].T) * _hswish_grad(c["hv"])
    g["wv1"] = c["x"].T @ d_hv
    g["bv1"] = d_hv.sum(0)
    d_fused = wf * (_softmax(c["fused"]) - onehot) / n
    g["wf2"] = c["af"].T @ d_fused
    g["bf2"] = d_fused.sum(0)
    d_hf = (d_fused @ p["wf2"].T) * (c["hf"] > 0)
    g["wf1"] = c["f"].T @ d_hf
    g["bf1"] = d_hf.sum(0)
    d_as2 = (d_hf @ p["wf1"].T)[:, c["x"].shape[1]:]
    d_hs2 = d_as2 * (c["hs2"] > 0)
    g["ws2"] = c["as1"].T @ d_hs2
    g["bs2"] = d_hs2.sum(0)
    d_hs1 = (d_hs2 @ p["ws2"].T) * (c["hs1"] > 0)
    g["ws1"] = c["s"].T @ d_hs1
    g["bs1"] = d_hs1.sum(0)
    inten = c["intensity"]
    d_li = wi * 2.0 * (inten - target) * inten * (1 - inten) / n
    g["wi2"] = c["ai"].T @ d_li[:, None]
    g["bi2"] = np.array([d_li.sum()])
    d_hi = (d_li[:, None] @ p["wi2"].T) * (c["hi"] > 0)
    g["wi1"] = c["x"].T @ d_hi
    g["bi1"] = d_hi.sum(0)
    return g


def _arrays(b: pd.DataFrame, sensors: int):
    x = np.stack(b["embedding"].to_numpy()).astype(np.float64)
    s = np.stack(b["sensor"].to_numpy()).astype(np.float64) if "sensor" in b else np.zeros((len(b), sensors))
    return x, s


def score(spark: SparkSession, df: DataFrame, params: dict, sensors: int = 7, keep: Sequence[str] = (), key: str = "path") -> DataFrame:
    """Visual and fused logits, intensity, fused probabilities and prediction per row, with the columns ``keep``."""
    bc = spark.sparkContext.broadcast(params)

    def fn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        p = bc.value
        for b in pieces(batches):
            x, s = _arrays(b, sensors)
            c = forward(p, x, s)
            probs = _softmax(c["fused"])
            yield pd.DataFrame({
                key: b[key],
                **{k: b[k] for k in keep},
                "visual_logits": list(c["visual"]),
                "fused_logits": list(c["fused"]),
                "intensity": c["intensity"],
                "probs": list(probs),
                "pred_id": np.argmax(c["fused"], axis=1).astype(np.int32),
            })

    schema = T.StructType([
        df.schema[key],
        *[df.schema[k] for k in keep],
        T.StructField("visual_logits", T.ArrayType(T.DoubleType())),
        T.StructField("fused_logits", T.ArrayType(T.DoubleType())),
        T.StructField("intensity", T.DoubleType()),
        T.StructField("probs", T.ArrayType(T.DoubleType())),
        T.StructField("pred_id", T.IntegerType()),
    ])
    cols = [key, *keep, "embedding"] + (["sensor"] if "sensor" in df.columns else [])
    return df.select(*cols).mapInPandas(fn, schema)


def fit(
    spark: SparkSession, train: DataFrame, val: DataFrame, width: int, out_dir: str, epochs: int = 20, lr: float = 1e-3,
    seed: int = 42, classes: int = 7, sensors: int = 7, batch: int = 32, group_rows: int = 2000,
    augment: Callable[[DataFrame, int], DataFrame] | None = None,
) -> tuple[dict, int, list[tuple]]:
    """Train the heads; keep the epoch with the best validation accuracy (earliest on ties).

    ``augment`` turns the training rows into those of an epoch, if they change
    from one to the next.  Tasks write the loss of every batch to
    ``out_dir``/batch_log.  Returns the best weights, their epoch and a row
    (epoch, correct, total) per epoch.  There is one group for every
    ``group_rows`` training rows.
    """
    params = init_params(width, sensors, classes, seed)
    groups = max(1, math.ceil(train.count() / group_rows))

    def batch_gradients(p: dict, b: pd.DataFrame) -> tuple[float, dict]:
        x, s = _arrays(b, sensors)
        y, t = b["label_id"].to_numpy().astype(int), b["intensity"].to_numpy().astype(float)
        c = forward(p, x, s)
        return multitask_loss(c, y, t), gradients(p, c, y, t)

    best, best_epoch, best_acc = params, 0, -1.0
    val_log = []
    for epoch in range(1, epochs + 1):
        rows = (augment(train, epoch) if augment else train).select("path", "embedding", "label_id", "intensity")
        params = training.train_epoch(rows, params, batch_gradients, f"{out_dir}/batch_log/epoch={epoch}", epoch, seed, groups, batch, lr)
        res = score(spark, val, params, sensors, keep=["label_id"]).agg(
            F.count_if(F.col("pred_id") == F.col("label_id")).alias("c"), F.count(F.lit(1)).alias("n")).first()
        val_log.append((epoch, res.c, res.n))
        if res.c / max(res.n, 1) > best_acc:
            best, best_epoch, best_acc = params, epoch, res.c / max(res.n, 1)
    return best, best_epoch, val_log
