"""Rewrite texts for fill-in-the-middle training, and restore them.

A text is cut twice between units, a unit being a word with the white space
before it (or white space that ends the text).  The three parts are then moved:
prefix-suffix-middle or suffix-prefix-middle, each behind its own mark.

Texts are moved as one block of bytes.  A difference array notes at each cut by
how much the bytes from there on are displaced; its running sum gives every
byte its new place, and one scatter writes all texts.  The way back is a gather
with the same sums, taken from the marks of the rewritten text alone.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leafline.llm.common import read_corpus, small_text_batches, text_or_empty
from leafline.llm.word_hashes import slices

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
PLAIN, PSM, SPM = "plain", "psm", "spm"
SEED = 42
# Percent of texts that are rewritten, and percent of those with the suffix first.
REWRITTEN_PERCENT, SUFFIX_FIRST_PERCENT = 50, 80

_MARK = len(PREFIX)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_SPLIT = "struct<n_units: bigint, form: string, prefix_chars: bigint, middle_chars: bigint, text: string>"


def _displaced(size: int, starts: np.ndarray, ends: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """For each of ``size`` places its own position plus the shift of the segment it lies in."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, starts, shifts)
    np.subtract.at(change, ends, shifts)
    return np.arange(size) + np.cumsum(change[:-1])


def _bounds(parts: Sequence[bytes]) -> np.ndarray:
    return np.concatenate(([0], np.cumsum([len(p) for p in parts]))).astype(np.int64)


def split_texts(texts: list[bytes], draws: np.ndarray, rewritten: int, suffix_first: int) -> list[tuple]:
    """(units, form, prefix and middle characters, new text) of each text; ``draws`` holds four numbers per text."""
    data, bounds = np.frombuffer(b"".join(texts), np.uint8), _bounds(texts)
    start, end = bounds[:-1], bounds[1:]
    # A unit ends where white space follows a word, and at the end of its text.
    last = np.zeros(len(data), bool)
    last[end[end > start] - 1] = True
    space = _SPACE[data]
    last[:-1] |= ~space[:-1] & space[1:]
    unit_ends = np.flatnonzero(last) + 1
    first_unit = np.searchsorted(unit_ends, start, "right")
    units = np.searchsorted(unit_ends, end, "right") - first_unit
    around = np.sort(draws[:, :2] % (units + 1)[:, None], axis=1)
    places = np.concatenate((unit_ends, [0]))
    cut, back = (np.where(k > 0, places[first_unit + k - 1], start) for k in around.T)

    marked = np.array([PREFIX in t or SUFFIX in t or MIDDLE in t for t in texts], bool)
    plain = (units == 0) | marked | (draws[:, 2] % 100 >= rewritten)
    spm = ~plain & (draws[:, 3] % 100 < suffix_first)
    new_bounds = np.concatenate(([0], np.cumsum(end - start + np.where(plain, 0, 3 * _MARK))))
    at = new_bounds[:-1]
    # Where each part's mark goes; the part follows it.  Plain texts keep their parts in place.
    size_p, size_s = cut - start, end - back
    mark_p = at + np.where(spm, _MARK + size_s, 0)
    mark_s = at + np.where(spm, 0, _MARK + size_p)
    mark_m = at + 2 * _MARK + size_p + size_s
    behind = np.where(plain, 0, _MARK)
    to_p, to_s, to_m = (np.where(plain, at + part - start, mark + behind) for part, mark in ((start, mark_p), (back, mark_s), (cut, mark_m)))
    target = _displaced(
        len(data), np.concatenate((start, cut, back)), np.concatenate((cut, back, end)),
        np.concatenate((to_p - start, to_m - cut, to_s - back)))
    out = np.empty(new_bounds[-1], np.uint8)
    out[target] = data
    for mark, place in ((PREFIX, mark_p), (SUFFIX, mark_s), (MIDDLE, mark_m)):
        out[place[~plain][:, None] + np.arange(_MARK)] = np.frombuffer(mark, np.uint8)

    chars = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    moved = out.tobytes()
    return [
        (int(n), PLAIN if same else SPM if swapped else PSM, None if same else int(p), None if same else int(m), moved[a:b].decode("utf-8", "replace"))
        for n, same, swapped, p, m, a, b in zip(
            units, plain, spm, chars[cut] - chars[start], chars[back] - chars[cut], new_bounds[:-1], new_bounds[1:])
    ]


def joined_texts(texts: list[bytes], forms: Sequence[str]) -> list[str]:
    """The original of each rewritten text, from its marks and form."""
    data, bounds = np.frombuffer(b"".join(texts), np.uint8), _bounds(texts)
    pieces, sizes = [], []  # (start, end) in the rewritten bytes, in the original's order
    for text, form, at in zip(texts, forms, bounds.tolist()):
        size = len(text)
        if form == PLAIN:
            parts = [(0, size)]
        else:
            second, middle = text.index(PREFIX if form == SPM else SUFFIX), text.index(MIDDLE)
            one, two = (_MARK, second), (second + _MARK, middle)
            parts = [two, (middle + _MARK, size), one] if form == SPM else [one, (middle + _MARK, size), two]
        pieces += [(at + a, at + b) for a, b in parts]
        sizes.append(sum(b - a for a, b in parts))
    source = np.array(pieces, np.int64).reshape(-1, 2)
    lengths = source[:, 1] - source[:, 0]
    ends = np.cumsum(lengths)
    starts = ends - lengths
    whole = data[_displaced(int(ends[-1]) if len(ends) else 0, starts, ends, source[:, 0] - starts)].tobytes()
    cuts = np.concatenate(([0], np.cumsum(sizes))).astype(np.int64).tolist()
    return [whole[a:b].decode("utf-8", "replace") for a, b in zip(cuts, cuts[1:])]


def _draws(key: str, seed: int) -> Column:
    """Four numbers below 2**32 that depend on the seed and the row's key only."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), text_or_empty(key)), 256)
    return F.array(*[F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)])


def split_middles(
    docs: DataFrame, key: str = "doc_id", text: str = "text", out: str = "split", seed: int = SEED,
    rewritten: int = REWRITTEN_PERCENT, suffix_first: int = SUFFIX_FIRST_PERCENT,
) -> DataFrame:
    """Add ``out``: n_units, form, prefix_chars, middle_chars and the rewritten text.

    Cuts and form follow from ``seed`` and ``key`` alone, so a rerun gives the
    same rows; equal keys draw the same numbers, null keys too.  Null texts
    count as empty.  Empty texts and texts that hold a mark themselves stay
    plain, with null prefix_chars and middle_chars.  A column already named
    ``out`` is replaced.
    """
    small_text_batches(docs.sparkSession)

    @F.pandas_udf(_SPLIT)
    def split(texts: pd.Series, draws: pd.Series) -> pd.DataFrame:
        numbers = np.array(draws.tolist(), np.int64).reshape(-1, 4)
        rows = [row for first, part in slices(texts)
                for row in split_texts(part, numbers[first:first + len(part)], rewritten, suffix_first)]
        table = pd.DataFrame(rows, columns=["n_units", "form", "prefix_chars", "middle_chars", "text"])
        return table.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    return docs.withColumn(out, split(text_or_empty(text), _draws(key, seed)))


def restore_texts(docs: DataFrame, text: Column, form: Column, out: str = "restored") -> DataFrame:
    """Add ``out``, the text as it was before :func:`split_middles`; a null text or form gives an empty text."""
    small_text_batches(docs.sparkSession)

    @F.pandas_udf("string")
    def restore(texts: pd.Series, forms: pd.Series) -> pd.Series:
        return pd.Series([t for first, part in slices(texts) for t in joined_texts(part, forms[first:first + len(part)])], dtype=object)

    known = F.when(form.isNotNull(), text)
    return docs.withColumn(out, restore(F.coalesce(known, F.lit("")), F.coalesce(F.when(text.isNotNull(), form), F.lit(PLAIN))))


def rewritten_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite every document for fill-in-the-middle training and prove that it can be restored."""
    docs = read_corpus(spark, tables_dir, "documents").select("doc_id", "text")
    new = split_middles(docs).select("doc_id", "split.*")
    return restore_texts(new, F.col("text"), F.col("form")).select(
        "doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("text", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"),
    )
