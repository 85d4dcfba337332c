"""Short fingerprints of whole texts whose likeness estimates shared wording.

One-permutation MinHash: every run of five words is hashed once, the top bits
choose one of 256 bins and the smallest rest stays there.  Empty bins borrow
from a bin drawn by a hash of (bin, attempt) until one is filled, the optimal
densification.  Four low bits of each bin are kept, so a fingerprint is 256 hex
digits; the likeness corrects for bins that agree by chance.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leafline.llm.common import small_text_batches, text_or_empty
from leafline.llm.word_hashes import mixed, shingles_of, slices, words_of

BINS = 256
BITS = 4
_BIN_SHIFT = np.uint64(56)
_EMPTY = np.uint64(2**64 - 1)


def densified(bins: np.ndarray) -> np.ndarray:
    """Fill empty bins of every row that has a filled one, each from a bin drawn by (bin, attempt)."""
    filled = bins != _EMPTY
    out = bins.copy()
    row, col = np.nonzero(~filled & filled.any(axis=1, keepdims=True))
    attempt = 0
    while len(row):
        attempt += 1
        drawn = (mixed(col.astype(np.uint64) + np.uint64(attempt * BINS)) >> _BIN_SHIFT).astype(np.int64)
        good = filled[row, drawn]
        out[row[good], col[good]] = bins[row[good], drawn[good]]
        row, col = row[~good], col[~good]
    return out


def fingerprints_of(texts: pd.Series | list) -> list[str]:
    """The fingerprint of each text; texts without words get an empty one."""
    out: list[str] = []
    for _, part in slices(texts):
        hashes, counts = shingles_of(words_of(part))
        row = np.repeat(np.arange(len(part)), counts)
        bins = np.full(len(part) * BINS, _EMPTY, np.uint64)
        np.minimum.at(bins, row * BINS + (hashes >> _BIN_SHIFT).astype(np.int64), hashes & np.uint64(2**56 - 1))
        low = (mixed(densified(bins.reshape(-1, BINS))) & np.uint64(2**BITS - 1)).astype(np.uint8)
        packed = (low[:, ::2] << BITS) | low[:, 1::2]
        out += [p.tobytes().hex() if n else "" for p, n in zip(packed, counts)]
    return out


def add_fingerprints(docs: DataFrame, text: str = "text", out: str = "fingerprint") -> DataFrame:
    """Add ``out``, the fingerprint of each whole text.

    Equal texts have equal fingerprints.  Null texts, and texts without words,
    have the empty fingerprint.  A column already named ``out`` is replaced.
    """
    small_text_batches(docs.sparkSession)

    @F.pandas_udf("string")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series(fingerprints_of(texts), dtype=object)

    return docs.withColumn(out, fingerprint(text_or_empty(text)))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common five-word runs of two fingerprinted texts, 0 to 1.

    The share of equal bins m holds chance hits: m = c + (1 - c) * likeness with
    c = 1 / 2**bits.  Two empty fingerprints are alike (1), an empty and a
    filled one are not (0).
    """

    @F.pandas_udf("double")
    def compare(left: pd.Series, right: pd.Series) -> pd.Series:
        x, y = (np.frombuffer("".join(s.str.ljust(BINS, "-")).encode(), np.uint8).reshape(-1, BINS) for s in (left, right))
        chance = 1 / 2**BITS
        share = np.clip(((x == y).mean(axis=1) - chance) / (1 - chance), 0, 1)
        return pd.Series(share)

    return F.when(a == b, 1.0).when((a == "") | (b == ""), 0.0).otherwise(compare(a, b))
