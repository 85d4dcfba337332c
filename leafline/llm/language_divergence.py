"""Quality rules: keep documents whose characters and common words are spread as in their language.

Each document has two histograms: of character classes, and of the common words
of its language with one bin for all other words.  The reference of a language
comes from all its documents that pass the fixed rules, every document counting
alike: the median share of each class, which junk does not shift, and the mean
share of each common word.  A document is dropped if the Jensen-Shannon distance
of either histogram to the reference exceeds a limit; histograms of short texts
say little, so each distance counts from a minimum length on.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leafline.llm.common import read_corpus, saved, small_text_batches, text_or_empty
from leafline.llm.word_hashes import Words, shingles_of, slices, words_of

# Fixed rules: a document fails with fewer words, or if more percent of its words lie in repeated windows.
MIN_WORDS = 20
REPEATED_PERCENT = 30
WINDOW_WORDS = 8
SYMBOLS = b"#*$%&|<>"
# Languages with fewer passing documents have no reference of their own.
REFERENCE_TEXTS = 50
COMMON_WORDS = 100
# Steps in which shares of character classes are counted for their medians.
SHARE_STEPS = 1000
# Largest distance (0 to 1) and least length for it to count.
CHARACTER_LIMIT, CHARACTER_LENGTH = 0.2, 200
WORD_LIMIT, WORD_LENGTH = 0.45, 200
# Word counts that a task holds before it hands them on.
HELD_WORDS = 1_000_000

_SPACE = (0x20, *range(0x09, 0x0E))
# White space separates words here; NUL takes the free value of the space.
_NOT_SPACE = np.arange(256, dtype=np.uint8)
_NOT_SPACE[list(_SPACE)] = 0
_NOT_SPACE[0] = 0x20

CLASSES = ("small letters", "capitals", "digits", "white space", "sentence marks", "signs", "beyond ASCII")
_CLASS = np.full(256, CLASSES.index("signs"), np.uint8)
for _name, _bytes in (
    ("small letters", range(0x61, 0x7B)), ("capitals", range(0x41, 0x5B)), ("digits", range(0x30, 0x3A)),
    ("white space", _SPACE), ("sentence marks", b".,;:!?'\"()-"), ("beyond ASCII", range(0xC0, 0x100)),
):
    _CLASS[list(_bytes)] = CLASSES.index(_name)
_CLASS[0x80:0xC0] = len(CLASSES)  # later bytes of a character count with its first

_SIGNALS = {name: "bigint" for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")}


def _per_text(marks: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Number of marked places inside each text."""
    return np.diff(np.concatenate(([0], np.cumsum(marks)))[bounds])


def repeated_words(words: Words, width: int = WINDOW_WORDS) -> np.ndarray:
    """Per text, the words that lie in runs of ``width`` words found at least twice in it."""
    counts = words.counts
    runs, per_text = shingles_of(words, width)
    text = np.repeat(np.arange(len(counts)), per_text)
    first = np.concatenate(([0], np.cumsum(counts)))[:-1]
    at = np.arange(len(runs)) - np.repeat(np.cumsum(per_text) - per_text, per_text) + first[text]
    order = np.lexsort((runs, text))
    same = (runs[order][1:] == runs[order][:-1]) & (text[order][1:] == text[order][:-1])
    twice = np.concatenate((same, [False])) | np.concatenate(([False], same)) if len(runs) else np.zeros(0, bool)
    cover = np.zeros(len(words.hashes) + width + 1, np.int64)
    np.add.at(cover, at[order][twice], 1)
    np.subtract.at(cover, at[order][twice] + width, 1)
    return _per_text(np.cumsum(cover)[:len(words.hashes)] > 0, np.concatenate(([0], np.cumsum(counts))))


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def signals_of(texts: list[bytes]) -> pd.DataFrame:
    """Word, character, symbol and repetition counts of each text."""
    words = words_of(texts, _NOT_SPACE)
    symbol = np.zeros(256, bool)
    symbol[list(SYMBOLS)] = True
    inside = (_NOT_SPACE[words.data] > 0) & ((words.data & 0xC0) != 0x80)
    return pd.DataFrame({
        "n_words": words.counts, "word_chars": _per_text(inside, words.text_start),
        "n_symbols": _per_text(symbol[words.data], words.text_start),
        "n_dup_lines": [repeated_lines(t) for t in texts], "n_repeat_words": repeated_words(words),
    })


def fails_rules(signals: pd.DataFrame) -> pd.Series:
    """Whether a text is too short or repeats itself too much."""
    return (signals["n_words"] < MIN_WORDS) | (100 * signals["n_repeat_words"] > REPEATED_PERCENT * signals["n_words"])


def character_shares(words: Words) -> np.ndarray:
    """Share of each character class per text, zeros for an empty text."""
    n, size = len(words.counts), len(CLASSES) + 1
    # One space was put behind every text.
    kinds = _CLASS[words.data] + size * np.repeat(np.arange(n), np.diff(words.text_start))
    counts = np.bincount(kinds, minlength=n * size).reshape(n, size)[:, :-1].astype(float)
    counts[:, CLASSES.index("white space")] -= 1
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def distance(shares: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance, 0 to 1, of each row of ``shares`` to its row of ``reference``."""
    middle = (shares + reference) / 2

    def part(p: np.ndarray) -> np.ndarray:
        return np.sum(p * np.log2(np.divide(p, middle, out=np.ones_like(p), where=p > 0)), axis=1)

    return np.sqrt(np.clip((part(shares) + part(reference)) / 2, 0, 1))


@dataclass
class Reference:
    """Usual histograms of one language; ``words`` are sorted hashes of its common words."""

    characters: np.ndarray
    words: np.ndarray
    word_shares: np.ndarray

    def distances(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Distances of each text by characters and by common words."""
        n, size = len(words.counts), len(self.words) + 1
        place = np.minimum(np.searchsorted(self.words, words.hashes), size - 2)
        place = np.where(self.words[place] == words.hashes, place, size - 1)
        counts = np.bincount(place + size * words.text, minlength=n * size).reshape(n, size)
        shares = counts / np.maximum(words.counts, 1)[:, None]
        return tuple(distance(a, np.broadcast_to(b, a.shape)) for a, b in (
            (character_shares(words), self.characters), (shares, self.word_shares)))


def _histograms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per language: the summed shares of every word, and how many texts have each share of each character class."""
    held: list[pd.DataFrame] = []

    def summed() -> pd.DataFrame:
        return pd.concat(held).groupby(["lang", "kind", "item"], as_index=False, sort=False)["share"].sum()

    for batch in batches:
        for first, texts in slices(batch["text"]):
            langs = batch["lang"].iloc[first:first + len(texts)].to_numpy()
            passes = ~fails_rules(signals_of(texts)).to_numpy()
            texts, langs = [t for t, ok in zip(texts, passes) if ok], langs[passes]
            if not texts:
                continue
            words = words_of(texts)
            share = 1 / np.maximum(words.counts, 1)
            steps = np.rint(character_shares(words) * SHARE_STEPS).astype(np.int64)
            steps += np.arange(len(CLASSES)) * (SHARE_STEPS + 1)
            held += [
                pd.DataFrame({"lang": langs[words.text], "kind": "word", "item": words.hashes.astype(np.int64), "share": share[words.text]}),
                pd.DataFrame({"lang": np.repeat(langs, len(CLASSES)), "kind": "class", "item": steps.ravel(), "share": 1.0}),
            ]
            if sum(map(len, held)) > HELD_WORDS:
                held = [summed()]
                if len(held[0]) > HELD_WORDS // 2:
                    yield held.pop()
    if held:
        yield summed()


def language_references(docs: DataFrame, text: str = "text", lang: str = "lang", common_words: int = COMMON_WORDS) -> dict[str, Reference]:
    """References of all languages with enough passing texts, counted over the whole table.

    Rows without a text or language take no part.  What comes back is some
    hundred numbers per language.
    """
    small_text_batches(docs.sparkSession)
    known = docs.select(F.col(lang).cast("string").alias("lang"), F.col(text).cast("string").alias("text")).dropna()
    counted = known.mapInPandas(_histograms, "lang string, kind string, item long, share double")
    sums = saved(counted.groupBy("lang", "kind", "item").agg(F.sum("share").alias("share")))
    sums = sums.withColumn("class", F.when(F.col("kind") == "class", F.floor(F.col("item") / (SHARE_STEPS + 1))))
    by_share = Window.partitionBy("lang", "class").orderBy("item")
    texts = F.sum("share").over(Window.partitionBy("lang", "class"))
    medians = (
        sums.where("kind = 'class'").withColumns({"texts": texts, "below": F.sum("share").over(by_share)})
        .where("2 * below >= texts").groupBy("lang", "class").agg(F.min("item").alias("item"), F.first("texts").alias("texts"))
        .where(F.col("texts") >= REFERENCE_TEXTS).collect())
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("share"), "item"))
    words = sums.where("kind = 'word'").withColumn("rank", rank).where(F.col("rank") <= common_words)
    characters, common = {}, {}
    for row in medians:
        characters.setdefault(row.lang, np.zeros(len(CLASSES)))[row["class"]] = row.item % (SHARE_STEPS + 1)
    texts_of = {row.lang: row.texts for row in medians}
    for row in words.where(F.col("lang").isin(list(characters))).collect():
        common.setdefault(row.lang, []).append((row.item % 2**64, row.share / texts_of[row.lang]))
    out = {}
    for name, best in sorted(common.items()):
        hashes, shares = np.array([w for w, _ in best], np.uint64), np.array([s for _, s in best])
        order = np.argsort(hashes)
        out[name] = Reference(characters[name] / characters[name].sum(), hashes[order], np.append(shares[order], max(0.0, 1 - shares.sum())))
    return out


def judge(docs: DataFrame, references: dict[str, Reference], text: str = "text", lang: str = "lang", out: str = "rules") -> DataFrame:
    """Add ``out``: the counts of each text, its two distances, base_failed and kept.

    Texts in a language without a reference are held against the nearest one;
    without any reference both distances are null and the fixed rules alone
    decide.  Null and empty texts have no words and fail.  A column already
    named ``out`` is replaced.
    """
    spark = docs.sparkSession
    small_text_batches(spark)
    shared = spark.sparkContext.broadcast(references)
    fields = _SIGNALS | {"character_distance": "double", "word_distance": "double", "base_failed": "boolean", "kept": "boolean"}

    @F.pandas_udf(f"struct<{', '.join(f'{name}: {kind}' for name, kind in fields.items())}>")
    def measure(texts: pd.Series, langs: pd.Series) -> pd.DataFrame:
        rows = []
        for first, part in slices(texts):
            table, words = signals_of(part), words_of(part)
            own, known = langs.iloc[first:first + len(part)].to_numpy(), shared.value
            best = np.full((len(part), 2), np.nan)
            for name, reference in known.items():
                both = np.stack(reference.distances(words), axis=1)
                nearer = ~(best.sum(axis=1) <= both.sum(axis=1))
                use = np.array([mine == name or mine not in known and near for mine, near in zip(own, nearer)], bool)
                best[use] = both[use]
            table["character_distance"], table["word_distance"] = best.T
            table["base_failed"] = fails_rules(table)
            strange = (
                (best[:, 0] > CHARACTER_LIMIT) & (table["word_chars"] >= CHARACTER_LENGTH)
                | (best[:, 1] > WORD_LIMIT) & (table["n_words"] >= WORD_LENGTH))
            table["kept"] = ~table["base_failed"] & ~strange
            rows.append(table)
        return pd.concat(rows, ignore_index=True) if rows else pd.DataFrame(columns=list(fields))

    return docs.withColumn(out, measure(text_or_empty(text), text_or_empty(lang)))


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report for every document its counts and whether the quality rules keep it."""
    docs = read_corpus(spark, tables_dir, "documents").select("doc_id", "lang", "text")
    return judge(docs, language_references(docs)).select("doc_id", "rules.*")
