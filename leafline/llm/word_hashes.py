"""Vectorised word and shingle hashes for batches of texts.

A word is a run of ASCII letters and digits and of any non-ASCII characters,
with A-Z lower-cased.  All texts of a batch are laid end to end as UTF-8 bytes;
a prefix sum of byte x power gives every word's polynomial hash at once, so no
Python object is made per word.  Hashes are equal on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

SHINGLE_WORDS = 5
_SLICE_BYTES = 1_000_000
_POWER = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_MIX = np.uint64(0xD6E8FEB86659FD93)

_WORD_BYTE = np.zeros(256, np.uint8)
for _b in (*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)):
    _WORD_BYTE[_b] = _b
for _b in range(0x41, 0x5B):
    _WORD_BYTE[_b] = _b + 32

_powers: dict[int, np.ndarray] = {}


def _power_table(base: np.uint64, size: int) -> np.ndarray:
    table = _powers.get(int(base))
    if table is None or len(table) < size:
        steps = np.full(max(size, _SLICE_BYTES + 200_000), base, np.uint64)
        steps[0] = 1
        table = _powers[int(base)] = np.cumprod(steps, dtype=np.uint64)
    return table[:size]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a xorshift-multiply finaliser)."""
    values = values ^ (values >> np.uint64(32))
    values = values * _MIX
    values ^= values >> np.uint64(32)
    values *= _MIX
    values ^= values >> np.uint64(32)
    return values


@dataclass
class Words:
    """Words of a slice of texts: hash, text number, and byte range inside ``data``."""

    data: np.ndarray
    text_start: np.ndarray
    hashes: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    counts: np.ndarray


def slices(texts: Sequence[str | None]) -> Iterator[tuple[int, list[bytes]]]:
    """Cut a batch into (first index, encoded texts) of about 1 MB; null is empty."""
    first, size, part = 0, 0, []
    for i, text in enumerate(texts):
        raw = (text or "").encode("utf-8", "replace")
        if part and size + len(raw) > _SLICE_BYTES:
            yield first, part
            first, size, part = i, 0, []
        part.append(raw)
        size += len(raw) + 1
    if part:
        yield first, part


def words_of(texts: list[bytes], letters: np.ndarray = _WORD_BYTE) -> Words:
    """Find and hash every word of the encoded texts.

    ``letters`` gives the value of each byte inside a word, 0 for bytes between words.
    """
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    sizes = np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts))
    text_start = np.concatenate(([0], np.cumsum(sizes)))
    low = letters[data]
    inside = np.concatenate(([False], low > 0, [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    start, end = edges[::2], edges[1::2]
    sums = np.cumsum(low * _power_table(_POWER, len(low)), dtype=np.uint64)
    before = np.where(start > 0, sums[start - 1], np.uint64(0))
    hashes = mixed((sums[end - 1] - before) * _power_table(_INVERSE, len(low))[start]) if len(start) else start.astype(np.uint64)
    bounds = np.searchsorted(start, text_start)
    counts = np.diff(bounds)
    return Words(data, text_start, hashes, np.repeat(np.arange(len(texts)), counts), start, end, counts)


def shingles_of(words: Words, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, and the number of runs per text.

    A text of fewer words, but not none, has one shingle: all its words.
    Runs come in text order and may repeat.
    """
    counts, n = words.counts, len(words.hashes)
    out = np.zeros(n, np.uint64)
    ends = np.repeat(np.cumsum(counts), counts)
    at = np.arange(n)
    for k in range(width):
        m = n - k
        if m <= 0:
            break
        part = mixed(words.hashes[k:] + np.uint64(k))
        out[:m] = np.where(at[:m] + k < ends[:m], out[:m] * _POWER + part, out[:m])
    firsts = ends - np.repeat(counts, counts)
    keep = (at + width <= ends) | (at == firsts) & (ends - firsts < width)
    return mixed(out[keep]), np.where(counts == 0, 0, np.maximum(counts - width + 1, 1))
