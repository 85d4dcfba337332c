"""Score the quality of whole documents from their passages.

Multiple-instance learning: labels exist for documents, not passages.  Every
passage of up to 200 words becomes a vector of writing features and an encoder
embeds it; gated attention learns how much each passage counts, and the
weighted sum of embeddings gives the document's score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leafline.llm.common import read_corpus, small_text_batches, text_or_empty
from leafline.llm.word_hashes import slices, words_of

PASSAGE_WORDS = 200
# At most so many labelled documents train the network.
TRAINING_DOCS = 3000
HIDDEN = 16

# Bytes counted per passage: lower case, upper case, digits, non-ASCII, blanks, line ends, and groups of signs.
_KINDS = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n\r", ".,;:", "!?", "|", "%#$&*", "<>{}[]\\/=_+@~^`")
_KIND_OF = np.full(256, len(_KINDS), np.uint8)
for _k, _chars in enumerate(_KINDS):
    _KIND_OF[list(_chars.encode())] = _k
_KIND_OF[128:] = len(_KINDS) + 1
N_KINDS = len(_KINDS) + 2
N_FEATURES = N_KINDS + 6


def passage_features(texts: list | pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage of every text, and the number of passages per text.

    A text without words has one passage, of its other characters.
    """
    features, counts = [], []
    for _, part in slices(texts):
        words = words_of(part)
        n = np.maximum(1, -(-words.counts // PASSAGE_WORDS))
        first = np.cumsum(n) - n
        base = np.cumsum(words.counts) - words.counts
        passage = first[words.text] + (np.arange(len(words.text)) - base[words.text]) // PASSAGE_WORDS
        total = int(n.sum())
        # A passage reaches from its first word, or its text's start, to the next passage.
        begin = np.empty(total, np.int64)
        opens = np.flatnonzero(np.diff(passage, prepend=-1))
        begin[passage[opens]] = words.start[opens]
        begin[first] = words.text_start[:-1]
        end = np.append(begin[1:], len(words.data))
        where = np.repeat(np.arange(total), end - begin)
        kinds = np.bincount(where * N_KINDS + _KIND_OF[words.data], minlength=total * N_KINDS).reshape(total, N_KINDS)
        size = (end - begin)[:, None]
        n_words = np.bincount(passage, minlength=total)
        some = np.maximum(n_words, 1)
        distinct = _distinct(passage, words.hashes, total)
        same = np.flatnonzero((words.hashes[1:] == words.hashes[:-1]) & (passage[1:] == passage[:-1]))
        letters = np.bincount(passage, weights=words.end - words.start, minlength=total)
        features.append(np.column_stack([
            np.sqrt(kinds / size), distinct / some, np.bincount(passage[same], minlength=total) / some,
            np.log1p(n_words) / 5, letters / some / 10, n_words / size[:, 0] * 5, n_words == 0]))
        counts.append(n)
    if not features:
        return np.zeros((0, N_FEATURES)), np.zeros(0, np.int64)
    return np.concatenate(features), np.concatenate(counts)


def _distinct(passage: np.ndarray, hashes: np.ndarray, total: int) -> np.ndarray:
    """Number of distinct words in each passage."""
    order = np.argsort((passage.astype(np.uint64) << np.uint64(40)) | (hashes >> np.uint64(24)))
    p, h = passage[order], hashes[order]
    new = np.ones(len(p), bool)
    new[1:] = (p[1:] != p[:-1]) | (h[1:] != h[:-1])
    return np.bincount(p[new], minlength=total)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class AttentionScorer:
    """Passage encoder, gated attention and output layer, with the scaling of the features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def forward(self, x: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
        """All layer values; ``score`` has one value per document, ``attention`` one per passage."""
        w, first = self.weights, np.cumsum(counts) - counts
        x = np.clip((x - self.mean) / self.scale, -6, 6)
        h = np.tanh(x @ w["encode"] + w["encode_bias"])
        view, gate = np.tanh(h @ w["view"]), _sigmoid(h @ w["gate"])
        energy = (view * gate) @ w["attend"]
        weight = np.exp(energy - np.repeat(np.maximum.reduceat(energy, first), counts))
        weight /= np.repeat(np.add.reduceat(weight, first), counts)
        pooled = np.add.reduceat(weight[:, None] * h, first)
        return {"x": x, "h": h, "view": view, "gate": gate, "attention": weight, "pooled": pooled, "score": _sigmoid(pooled @ w["out"] + w["bias"][0])}

    def gradients(self, x: np.ndarray, counts: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        """Slopes of the mean cross-entropy."""
        w, v, doc = self.weights, self.forward(x, counts), np.repeat(np.arange(len(counts)), counts)
        slope = (v["score"] - label) / len(label)
        pooled = slope[:, None] * w["out"]
        pull = (pooled[doc] * v["h"]).sum(axis=1)
        energy = v["attention"] * (pull - np.repeat(np.add.reduceat(v["attention"] * pull, np.cumsum(counts) - counts), counts))
        both = energy[:, None] * w["attend"]
        view, gate = both * v["gate"] * (1 - v["view"] ** 2), both * v["view"] * v["gate"] * (1 - v["gate"])
        h = (v["attention"][:, None] * pooled[doc] + view @ w["view"].T + gate @ w["gate"].T) * (1 - v["h"] ** 2)
        return {
            "encode": v["x"].T @ h, "encode_bias": h.sum(axis=0), "view": v["h"].T @ view, "gate": v["h"].T @ gate,
            "attend": (v["view"] * v["gate"]).T @ energy, "out": v["pooled"].T @ slope, "bias": np.array([slope.sum()]),
        }

    def scores(self, texts: list | pd.Series) -> np.ndarray:
        """The score of each whole text, 0 to 1."""
        x, counts = passage_features(texts)
        return self.forward(x, counts)["score"] if len(counts) else np.zeros(0)


def fit(x: np.ndarray, counts: np.ndarray, label: np.ndarray, steps: int = 400, rate: float = 0.02, seed: int = 5) -> AttentionScorer:
    """Train on documents' passages by Adam with weight decay; repeatable for the same rows in the same order."""
    rng = np.random.default_rng(seed)
    shapes = {"encode": (N_FEATURES, HIDDEN), "encode_bias": HIDDEN, "view": (HIDDEN, HIDDEN), "gate": (HIDDEN, HIDDEN), "attend": HIDDEN, "out": HIDDEN, "bias": 1}
    model = AttentionScorer(x.mean(axis=0), x.std(axis=0) + 0.02, {k: rng.normal(0, 0.25, s) for k, s in shapes.items()})
    first, second = ({k: np.zeros(s) for k, s in shapes.items()} for _ in range(2))
    for step in range(1, steps + 1):
        for k, g in model.gradients(x, counts, label).items():
            g = g + 1e-4 * model.weights[k]
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.999 * second[k] + 0.001 * g**2
            model.weights[k] = model.weights[k] - rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", limit: int = TRAINING_DOCS) -> AttentionScorer:
    """Train from at most ``limit`` labelled documents, drawn by a hash of their key.

    Features are made on the executors; only those of the drawn documents reach
    the driver.  Rows with a null key or label teach nothing.  Without labelled
    documents every text scores one half.
    """
    small_text_batches(docs.sparkSession)
    lot = F.xxhash64(key, F.lit("training"))
    drawn = labels.filter(F.col(label).isNotNull()).groupBy(key).agg(F.max(label).cast("double").alias("_label")).orderBy(lot, key).limit(limit)

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        x, counts = passage_features(texts)
        return pd.Series([part.ravel() for part in np.split(x, np.cumsum(counts)[:-1])], dtype=object)

    rows = docs.select(key, text_or_empty(text).alias("_text")).join(F.broadcast(drawn), key).select(
        key, "_label", features("_text").alias("_x")).toPandas().sort_values(key)
    if rows.empty:
        return AttentionScorer(np.zeros(N_FEATURES), np.ones(N_FEATURES), {
            "encode": np.zeros((N_FEATURES, 1)), "encode_bias": np.zeros(1), "view": np.zeros((1, 1)), "gate": np.zeros((1, 1)),
            "attend": np.zeros(1), "out": np.zeros(1), "bias": np.zeros(1)})
    x = np.concatenate(list(rows["_x"])).reshape(-1, N_FEATURES)
    return fit(x, np.fromiter((len(r) // N_FEATURES for r in rows["_x"]), np.int64), rows["_label"].to_numpy())


def score_quality(docs: DataFrame, model: AttentionScorer, text: str = "text", out: str = "score") -> DataFrame:
    """Add ``out``, the quality of each whole text from 0 to 1; null texts score as empty ones.

    Only the text counts, so equal texts score equally.  A column already named
    ``out`` is replaced.
    """
    small_text_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.scores(texts))

    return docs.withColumn(out, score(text_or_empty(text)))


def is_held_out(key: str = "doc_id"):
    """Whether a document is kept from training: the CRC-32 of its id as text leaves 1 when divided by 3."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 1


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; a third of the labels is held out from training."""
    docs = read_corpus(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit_quality(docs, read_corpus(spark, tables_dir, "labels").filter(~is_held_out()))
    return score_quality(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
