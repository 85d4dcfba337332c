"""Byte-level BPE: encode whole texts to token ids and decode ids to text.

Encoding keeps an index from each pair of tokens to the list of all positions in
a batch where it occurs.  Pairs are taken in ascending merge rank and merged at
all their positions at once; only the lists of the pairs beside a merge change.
Only words a worker has not met yet enter the index; every text is then put
together from its words.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Iterable

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leafline.llm.common import read_corpus, small_text_batches, text_or_empty

# Words a worker remembers before it starts anew; bounds its memory to some 200 MB.
REMEMBERED_WORDS = 1_000_000
_PAIR_BASE = 1 << 31
_NONE = 1 << 40
_WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# The same words for texts of ASCII, Latin letters and common punctuation, where the standard module is faster.
_LATIN = r"A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-ɏ"
_LATIN_WORD = re.compile(rf" ?[{_LATIN}]+|'(?:[stmd]|re|ve|ll)| ?[0-9]+| ?[^\s0-9{_LATIN}]+|\s+(?!\S)|\s+")
_NOT_LATIN = re.compile(r"[^\t\n\r\x20-\x7e\xa1-\xb1\xb4-\xb8\xbb\xbf-ɏ‐-‧]")


def _split_words(text: str) -> list[str]:
    return (_WORD if _NOT_LATIN.search(text) else _LATIN_WORD).findall(text)


def _byte_letters() -> dict[str, int]:
    """The printable letter that a byte-level vocabulary writes for each byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    letters = {chr(b): b for b in plain}
    for k, b in enumerate(b for b in range(256) if b not in set(plain)):
        letters[chr(256 + k)] = b
    return letters


class BytePairs:
    """A byte-level BPE vocabulary with its merge ranks."""

    def __init__(self, definition: str):
        """``definition``: the JSON text of a tokenizer file with a byte-level BPE model."""
        spec = json.loads(definition)
        vocab, letters = spec["model"]["vocab"], _byte_letters()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        pieces = {i: bytes(letters[c] for c in t) for t, i in vocab.items() if t not in self.special}
        pieces |= {i: t.encode() for t, i in self.special.items()}
        table = [pieces.get(i, b"") for i in range(max(pieces) + 1)]
        self._piece_size = np.fromiter(map(len, table), np.int64, len(table))
        self._piece_start = np.cumsum(self._piece_size) - self._piece_size
        self._piece_bytes = np.frombuffer(b"".join(table), np.uint8)
        self._first = np.zeros(256, np.int64)
        for letter, b in letters.items():
            self._first[b] = vocab[letter]
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        pairs = np.array([vocab[a] * _PAIR_BASE + vocab[b] for a, b in merges], np.int64)
        self._made = np.array([vocab[a + b] for a, b in merges], np.int64)
        self._pair_rank = np.argsort(pairs)
        self._pairs = pairs[self._pair_rank]
        self._byte_ranks = self._ranks(np.repeat(self._first, 256), np.tile(self._first, 256)).reshape(256, 256)
        self._split = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))) if self.special else None
        self._known: dict[str, bytes] = {}

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair; ``_NONE`` for pairs that never merge."""
        wanted = left.astype(np.int64) * _PAIR_BASE + right
        at = np.minimum(np.searchsorted(self._pairs, wanted), len(self._pairs) - 1)
        return np.where(self._pairs[at] == wanted, self._pair_rank[at], _NONE)

    def merge_words(self, words: list[str]) -> list[bytes]:
        """Token ids of each word, as packed 32-bit integers.

        A merged token only takes part in merges of higher rank, so every rank
        comes up once.  ``rank`` tells for each position which pair starts there
        now: lists keep positions whose pair has changed since.
        """
        raw = [w.encode("utf-8", "replace") for w in words]
        data = np.frombuffer(b"".join(raw), np.uint8)
        size = np.fromiter(map(len, raw), np.int64, len(raw))
        word_ends = np.cumsum(size)
        end = len(data)  # stands for "no neighbour in this word"
        token = np.append(self._first[data], -1)
        after, before = np.arange(1, end + 2), np.arange(-1, end)
        after[word_ends[size > 0] - 1] = after[end] = end
        before[(word_ends - size)[size > 0]] = before[end] = end
        rank = np.full(end + 1, _NONE, np.int64)
        index: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def enter(places: np.ndarray, ranks: np.ndarray) -> None:
            """Put places into the lists of the pairs that start there."""
            rank[places] = ranks
            known = np.flatnonzero(ranks != _NONE)
            if not len(known):
                return
            places, ranks = places[known], ranks[known]
            order = np.argsort(ranks, kind="stable")
            places, ranks = places[order], ranks[order]
            starts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist()]
            for pair, a, b in zip(ranks[starts].tolist(), starts, [*starts[1:], len(ranks)]):
                if pair not in index:
                    index[pair] = []
                    heapq.heappush(active, pair)
                index[pair].append(places[a:b])

        joint = np.flatnonzero(after[:end] != end)
        enter(joint, self._byte_ranks[data[joint], data[joint + 1]])
        while active:
            pair = heapq.heappop(active)
            lists = index.pop(pair)
            at = lists[0] if len(lists) == 1 else np.sort(np.concatenate(lists))
            at = at[rank[at] == pair]
            if len(lists) > 1 and len(at) > 1:
                at = at[np.concatenate(([True], at[1:] != at[:-1]))]
            if not len(at):
                continue
            follows = after[at[:-1]] == at[1:]
            if follows.any():  # a run like a-a-a, whose pairs overlap: every second one is merged
                number = np.arange(len(at))
                at = at[(number - np.maximum.accumulate(np.where(np.concatenate(([True], ~follows)), number, 0))) % 2 == 0]
            gone = after[at]
            token[at], token[gone], rank[gone] = self._made[pair], -1, _NONE
            after[at] = after[gone]
            before[after[at]] = at
            left = before[at]
            beside = np.concatenate((at, left[(left != end) & (rank[left] != pair)]))  # merged ones are there already
            right = after[beside]
            enter(beside, np.where(right == end, _NONE, self._ranks(token[beside], token[right])))
        kept = token >= 0
        packed = token[kept].astype(np.int32).tobytes()
        cuts = (4 * np.concatenate(([0], np.cumsum(kept)))[np.concatenate(([0], word_ends))]).tolist()
        return [packed[a:b] for a, b in zip(cuts, cuts[1:])]

    def _words(self, text: str) -> list[str]:
        if self._split is None or not self._split.search(text):
            return _split_words(text)
        words, at = [], 0
        for match in self._split.finditer(text):
            words += _split_words(text[at:match.start()])
            words.append(match.group())
            at = match.end()
        return words + _split_words(text[at:])

    def encode(self, texts: Iterable[str | None]) -> list[np.ndarray]:
        """Token ids of each text; strings of special tokens become those tokens, null is empty."""
        known = self._known
        split = [self._words(t or "") for t in texts]
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        if not known:
            known.update({t: np.int32(i).tobytes() for t, i in self.special.items()})
        new = list(set().union(*split).difference(known))
        known.update(zip(new, self.merge_words(new)))
        return [np.frombuffer(b"".join(map(known.__getitem__, words)), np.int32) for words in split]

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids, special tokens included."""
        size = self._piece_size[ids]
        shift = np.repeat(self._piece_start[ids] - (np.cumsum(size) - size), size)
        return self._piece_bytes[shift + np.arange(len(shift))].tobytes().decode("utf-8", "replace")


_loaded: dict[str, BytePairs] = {}


def _vocabulary(shared) -> BytePairs:
    """The vocabulary of a broadcast definition, built once per worker."""
    if shared.value not in _loaded:
        _loaded.clear()
        _loaded[shared.value] = BytePairs(shared.value)
    return _loaded[shared.value]


def _definition(spark: SparkSession, path: str):
    """Broadcast a tokenizer file, read through Spark so that any store works; its size is that of one vocabulary."""
    rows = spark.read.text(path if "://" in path else f"file://{os.path.abspath(path)}", wholetext=True)
    return spark.sparkContext.broadcast(rows.first()[0])


def encoder(spark: SparkSession, path: str):
    """A column function from text to token ids by the tokenizer file at ``path``."""
    shared = _definition(spark, path)

    @F.pandas_udf("array<int>")
    def encode(texts: pd.Series) -> pd.Series:
        return pd.Series(_vocabulary(shared).encode(texts), dtype=object)

    return encode


def decoder(spark: SparkSession, path: str):
    """A column function from token ids to text by the tokenizer file at ``path``."""
    shared = _definition(spark, path)

    @F.pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        vocabulary = _vocabulary(shared)
        return pd.Series(["" if x is None else vocabulary.decode(np.asarray(x, np.int64)) for x in ids], dtype=object)

    return decode


def encode_texts(docs: DataFrame, tokenizer: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add ``ids``, the token ids of each whole text.

    Null and empty texts get an empty list.  Rows are neither joined nor
    reordered, repeated rows stay, and a column already named ``ids`` is replaced.
    """
    small_text_batches(docs.sparkSession)
    return docs.withColumn(ids, encoder(docs.sparkSession, tokenizer)(text_or_empty(text)))


def decode_ids(docs: DataFrame, tokenizer: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Add ``text``, decoded from the ids; null ids give an empty text."""
    small_text_batches(docs.sparkSession)
    return docs.withColumn(text, decoder(docs.sparkSession, tokenizer)(F.col(ids)))


def ids_digest(ids: Column) -> Column:
    """SHA-256 of the decimal ids joined by commas."""
    return F.sha2(F.concat_ws(",", ids.cast("array<string>")), 256)


def corpus_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document, decode it again, and report counts and digests of both.

    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR and
    holds ``byte_bpe_50k.json``.
    """
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = encode_texts(read_corpus(spark, tables_dir, "documents").select("doc_id", "text"), tokenizer)
    return decode_ids(docs, tokenizer).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        ids_digest(F.col("token_ids")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
