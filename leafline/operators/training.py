"""Data-parallel training of small networks by averaged weights.

A seeded hash of its path puts every row into a group.  Each epoch the groups
run mini-batch AdamW steps over their rows in a new seeded order, starting from
the same weights, and Spark averages the groups' weights by row count.  A task
holds one Arrow batch of rows, the driver one set of weights, and the result
does not depend on how rows are partitioned.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

Weights = dict[str, np.ndarray]
# Loss of a mini-batch and its gradient by weight name.
Gradients = Callable[[Weights, pd.DataFrame], tuple[float, Weights]]


class AdamW:
    """AdamW with gradient-norm clipping over mini-batches given one after the other."""

    def __init__(self, params: Weights, lr: float, decay: float = 1e-4, clip: float = 1.0):
        self.params = {k: v.copy() for k, v in params.items()}
        self.lr, self.decay, self.clip, self.steps = lr, decay, clip, 0
        self.m = {k: np.zeros_like(v) for k, v in params.items()}
        self.v = {k: np.zeros_like(v) for k, v in params.items()}

    def step(self, g: Weights) -> None:
        scale = min(1.0, self.clip / (np.sqrt(sum(float((v ** 2).sum()) for v in g.values())) + 1e-6))
        self.steps += 1
        for k, gradient in g.items():
            gk, p = gradient * scale, self.params[k]
            self.m[k] = 0.9 * self.m[k] + 0.1 * gk
            self.v[k] = 0.999 * self.v[k] + 0.001 * gk * gk
            mean, spread = self.m[k] / (1 - 0.9 ** self.steps), self.v[k] / (1 - 0.999 ** self.steps)
            self.params[k] = p * (1 - self.lr * self.decay) - self.lr * mean / (np.sqrt(spread) + 1e-8)


def group_of(seed: int, groups: int) -> Column:
    """The training group of a row, drawn from its path."""
    return F.pmod(F.xxhash64(F.lit(seed), "path"), F.lit(groups))


def _flatten(p: Weights) -> np.ndarray:
    return np.concatenate([v.ravel() for v in p.values()])


def _unflatten(flat: np.ndarray, like: Weights) -> Weights:
    ends = np.cumsum([v.size for v in like.values()])
    return {k: part.reshape(v.shape) for (k, v), part in zip(like.items(), np.split(flat, ends[:-1]))}


def _train_groups(
    batches: Iterator[pd.DataFrame], params: Weights, gradients: Gradients, size: int, lr: float, decay: float,
) -> Iterator[pd.DataFrame]:
    """Steps over rows that come sorted by group; each group's last row carries its weights and row count."""
    group, opt, rest, rows, number = None, None, None, 0, 0

    def step(b: pd.DataFrame) -> pd.DataFrame:
        loss, g = gradients(opt.params, b)
        opt.step(g)
        return pd.DataFrame({"part": [group], "batch": [number], "loss": [loss], "n": [None], "weights": [None]})

    def finish() -> Iterator[pd.DataFrame]:
        if rest is not None and len(rest):
            yield step(rest)
        if group is not None:
            yield pd.DataFrame({"part": [group], "batch": [None], "loss": [None], "n": [rows], "weights": [_flatten(opt.params)]})

    for batch in batches:
        for key, part in batch.groupby("part", sort=False):
            if key != group:
                yield from finish()
                group, opt, rest, rows, number = int(key), AdamW(params, lr, decay), None, 0, 0
            rows += len(part)
            rest = part if rest is None else pd.concat([rest, part])
            while len(rest) >= size:
                yield step(rest.iloc[:size])
                rest, number = rest.iloc[size:], number + 1
    yield from finish()


def train_epoch(
    rows: DataFrame, params: Weights, gradients: Gradients, log: str, epoch: int, seed: int = 42, groups: int = 1,
    batch: int = 32, lr: float = 1e-3, decay: float = 1e-4,
) -> Weights:
    """One epoch over ``rows`` (path and what ``gradients`` reads); returns the averaged weights.

    The loss of every batch is written to the Parquet folder ``log``, which must
    not exist.  Without rows the weights stay as they are.
    """
    spark = rows.sparkSession
    shared = spark.sparkContext.broadcast(params)
    ordered = (
        rows.withColumn("part", group_of(seed, groups))
        .withColumn("order", F.xxhash64(F.lit(seed), F.lit(epoch), "path"))
        .repartition(groups, "part").sortWithinPartitions("part", "order", "path")
    )
    ordered.mapInPandas(
        lambda batches: _train_groups(batches, shared.value, gradients, batch, lr, decay),
        "part long, batch long, loss double, n long, weights array<double>",
    ).write.parquet(log)
    shared.unpersist()
    trained = spark.read.parquet(log).where("weights IS NOT NULL")
    # Grouped by a constant: no rows give no average instead of an error.
    mean = trained.groupBy(F.lit("all")).agg(Summarizer.mean(array_to_vector("weights"), F.col("n").cast("double")).alias("mean")).first()
    return _unflatten(mean["mean"].toArray(), params) if mean else params


def save_weights(spark: SparkSession, params: Weights, folder: str) -> None:
    """Write one row per weight array to a new folder."""
    spark.createDataFrame(
        [(k, list(v.shape), v.ravel().astype(float).tolist()) for k, v in params.items()],
        "name string, shape array<int>, values array<double>",
    ).write.parquet(folder)


def load_weights(spark: SparkSession, folder: str) -> Weights:
    """Read what ``save_weights`` wrote."""
    return {r["name"]: np.asarray(r["values"]).reshape(r["shape"]) for r in spark.read.parquet(folder).collect()}
