"""A classifier that decides in steps and tells which inputs counted.

Each step draws a mask over the inputs from what the step before has seen, sees
only the masked inputs and adds its vote to the class scores.  Masks come from
sparsemax: weights of at least 0 that sum to 1, with exact zeros for inputs that
do not matter.  An input's importance is its mean weight over the steps, each
counting by its share in the prediction.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leafline.operators import training

STEPS = 5
HIDDEN = 48
# Reward for masks that rest on few inputs.
FOCUS = 0.02


def init_params(inputs: int, classes: int, steps: int = STEPS, hidden: int = HIDDEN, seed: int = 42) -> training.Weights:
    """Seeded starting weights."""
    rng, p = np.random.default_rng(seed), {"bias": np.zeros(classes)}
    for t in range(steps):
        seen = hidden if t else inputs
        p |= {
            f"ask{t}": rng.normal(0, 1 / np.sqrt(seen), (seen, inputs)), f"ask_bias{t}": rng.normal(0, 0.3, inputs),
            f"see{t}": rng.normal(0, 2 / np.sqrt(inputs), (inputs, hidden)), f"see_bias{t}": np.zeros(hidden),
            f"vote{t}": rng.normal(0, 1 / np.sqrt(hidden), (hidden, classes)),
        }
    return p


def sparsemax(scores: np.ndarray) -> np.ndarray:
    """The nearest point to each row among weights of at least 0 that sum to 1."""
    ordered = -np.sort(-scores, axis=1)
    sums, place = np.cumsum(ordered, axis=1) - 1, np.arange(1, scores.shape[1] + 1)
    kept = np.sum(ordered * place > sums, axis=1)
    return np.maximum(scores - (sums[np.arange(len(scores)), kept - 1] / kept)[:, None], 0)


def forward(p: training.Weights, x: np.ndarray) -> dict[str, list | np.ndarray]:
    """Masks, hidden values and votes of each step, and class probabilities."""
    out = {"masks": [], "hidden": [], "votes": []}
    seen = x
    for t in range(sum(name.startswith("vote") for name in p)):
        out["masks"].append(sparsemax(seen @ p[f"ask{t}"] + p[f"ask_bias{t}"]))
        seen = np.maximum((out["masks"][-1] * x) @ p[f"see{t}"] + p[f"see_bias{t}"], 0)
        out["hidden"].append(seen)
        out["votes"].append(seen @ p[f"vote{t}"])
    scores = sum(out["votes"]) + p["bias"]
    powers = np.exp(scores - scores.max(axis=1, keepdims=True))
    return out | {"probs": powers / powers.sum(axis=1, keepdims=True)}


def loss_and_gradients(p: training.Weights, x: np.ndarray, labels: np.ndarray, focus: float = FOCUS) -> tuple[float, training.Weights]:
    """Mean cross-entropy minus ``focus`` times the summed squared mask weights, and its gradients."""
    c, n = forward(p, x), len(x)
    masks = c["masks"]
    loss = -np.mean(np.log(c["probs"][np.arange(n), labels] + 1e-300)) - focus * sum(np.sum(m**2) for m in masks) / n
    off = c["probs"].copy()
    off[np.arange(n), labels] -= 1
    off /= n
    g, from_next = {"bias": off.sum(axis=0)}, 0.0
    for t in reversed(range(len(masks))):
        hidden, mask = c["hidden"][t], masks[t]
        g[f"vote{t}"] = hidden.T @ off
        d_hidden = (off @ p[f"vote{t}"].T + from_next) * (hidden > 0)
        g[f"see{t}"], g[f"see_bias{t}"] = (mask * x).T @ d_hidden, d_hidden.sum(axis=0)
        d_mask = (d_hidden @ p[f"see{t}"].T) * x - 2 * focus * mask / n
        # Only inputs with a weight react, and their changes cancel out.
        kept = mask > 0
        d_ask = np.where(kept, d_mask - (d_mask * kept).sum(axis=1, keepdims=True) / kept.sum(axis=1, keepdims=True), 0)
        seen = c["hidden"][t - 1] if t else x
        g[f"ask{t}"], g[f"ask_bias{t}"] = seen.T @ d_ask, d_ask.sum(axis=0)
        from_next = d_ask @ p[f"ask{t}"].T
    return float(loss), {name: g[name] for name in p}


def importance(c: dict, predicted: np.ndarray) -> np.ndarray:
    """Mean mask of each row; a step counts by how much it speaks for or against the predicted class."""
    shares = np.stack([np.abs(v[np.arange(len(v)), predicted]) for v in c["votes"]], axis=1) + 1e-12
    shares /= shares.sum(axis=1, keepdims=True)
    return np.einsum("nt,nti->ni", shares, np.stack(c["masks"], axis=1))


def fit(rows: DataFrame, inputs: int, classes: int, out_dir: str, epochs: int = 30, lr: float = 0.01, batch: int = 64,
        group_rows: int = 20_000, seed: int = 42) -> training.Weights:
    """Train on rows (path, features, label_id); tasks write the loss of every batch to ``out_dir``/batch_log.

    There is one training group for every ``group_rows`` rows; their weights are averaged after each epoch.
    """
    params, groups = init_params(inputs, classes, seed=seed), -(-rows.count() // group_rows) or 1

    def gradients(p: training.Weights, b: pd.DataFrame) -> tuple[float, training.Weights]:
        return loss_and_gradients(p, np.stack(b["features"].to_numpy()), b["label_id"].to_numpy(int))

    for epoch in range(1, epochs + 1):
        step = lr * (1 + np.cos(np.pi * (epoch - 1) / epochs)) / 2
        params = training.train_epoch(rows, params, gradients, f"{out_dir}/batch_log/epoch={epoch}", epoch, seed, groups, batch, step)
    return params


def explain(rows: DataFrame, params: training.Weights, labels: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """The columns ``keep`` with pred_label, the attention of each step and the importance of each input."""
    shared = rows.sparkSession.sparkContext.broadcast(params)
    names = np.array(labels, object)

    def fn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if len(b):
                c = forward(shared.value, np.stack(b["features"].to_numpy()))
                best = c["probs"].argmax(axis=1)
                yield b[list(keep)].assign(
                    pred_label=names[best], attention=[[m.tolist() for m in row] for row in np.stack(c["masks"], axis=1)],
                    importance=list(importance(c, best)))

    kinds = ", ".join(f"{c} {rows.schema[c].dataType.simpleString()}" for c in keep)
    return rows.select(*keep, F.col("features")).mapInPandas(fn, f"{kinds}, pred_label string, attention array<array<double>>, importance array<double>")
