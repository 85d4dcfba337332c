"""Find benchmark items inside training documents and cut them out.

All items go into one generalised suffix automaton over their words.  A
document's words stream through it, tracking the longest match that ends at
each word; wherever that match covers a window of an item, its words are hit.
A window is 13 consecutive words of an item, or a whole item of fewer words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leafline.llm.common import read_corpus, saved, small_text_batches, text_or_empty
from leafline.llm.word_hashes import slices, words_of

WINDOW_WORDS = 13
# A document is contaminated if at least one word in this many is hit.
COVERAGE = 20
# Item words in one automaton, which takes about 600 bytes for each in every worker; more items are searched for in further passes.
AUTOMATON_WORDS = 300_000

_FOUND = "struct<n_words: bigint, hits: array<struct<first: int, end: int>>, items: array<string>>"


class ItemAutomaton:
    """A generalised suffix automaton of word sequences, with the items that each state's words occur in."""

    def __init__(self, window: int = WINDOW_WORDS):
        self.window = window
        self.step: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.items: list[set[str]] = [set()]
        self.whole: dict[int, set[str]] = {}
        self.n_words, self.shortest = 0, window
        self._codes: dict[int, int] = {}
        self._ends: list[tuple[list[int], str]] = []

    def _state(self, length: int, step: dict[int, int], link: int) -> int:
        self.step.append(step)
        self.length.append(length)
        self.link.append(link)
        self.items.append(set())
        return len(self.step) - 1

    def _split(self, parent: int, word: int, target: int) -> int:
        """Give the part of ``target`` that continues ``parent`` directly a state of its own."""
        copy = self._state(self.length[parent] + 1, dict(self.step[target]), self.link[target])
        self.link[target] = copy
        while parent >= 0 and self.step[parent].get(word) == target:
            self.step[parent][word] = copy
            parent = self.link[parent]
        return copy

    def add(self, item: str, hashes: np.ndarray) -> None:
        """Add the words of one item; an item without words has no window."""
        if not len(hashes):
            return
        words = [self._codes.setdefault(h, len(self._codes)) for h in hashes.tolist()]
        last = 0
        for word in words:
            target = self.step[last].get(word)
            if target is not None:
                last = target if self.length[target] == self.length[last] + 1 else self._split(last, word, target)
                continue
            new, parent = self._state(self.length[last] + 1, {}, 0), last
            while parent >= 0 and word not in self.step[parent]:
                self.step[parent][word] = new
                parent = self.link[parent]
            if parent >= 0:
                target = self.step[parent][word]
                self.link[new] = target if self.length[target] == self.length[parent] + 1 else self._split(parent, word, target)
            last = new
        self._ends.append((words, item))
        self.n_words += len(words)
        self.shortest = min(self.shortest, len(words))

    def finish(self) -> ItemAutomaton:
        """Note for every state which items hold its words, and prepare the word lookup."""
        for words, item in self._ends:
            state = 0
            for word in words:
                state = up = self.step[state][word]
                while up > 0 and item not in self.items[up]:
                    self.items[up].add(item)
                    up = self.link[up]
            if len(words) < self.window:
                self.whole.setdefault(state, set()).add(item)
        hashes = np.fromiter(self._codes, np.uint64, len(self._codes))
        order = np.argsort(hashes)
        self.hashes, self.codes = hashes[order], order.astype(np.int64)
        self.maybe = np.zeros(1 << 16, bool)
        self.maybe[self.hashes >> np.uint64(48)] = True
        del self._codes, self._ends
        return self

    def codes_of(self, hashes: np.ndarray) -> np.ndarray:
        """The automaton's code of each word, -1 for words that no item has."""
        codes = np.full(len(hashes), -1, np.int64)
        likely = np.flatnonzero(self.maybe[hashes >> np.uint64(48)])
        at = np.minimum(np.searchsorted(self.hashes, hashes[likely]), len(self.hashes) - 1)
        codes[likely] = np.where(self.hashes[at] == hashes[likely], self.codes[at], -1)
        return codes

    def matches(self, words: list[int]) -> Iterator[tuple[int, int, set[str]]]:
        """(first word, end, items) of each window that occurs in the words."""
        state = length = 0
        for i, word in enumerate(words):
            while state and word not in self.step[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.step[state]:
                state, length = self.step[state][word], length + 1
            if length < self.shortest:
                continue
            up, inside = state, length  # the words that match, then ever shorter ends of them
            while up > 0:
                short = self.length[self.link[up]]
                if short < self.window <= inside:
                    yield i + 1 - self.window, i + 1, self.items[up]
                if up in self.whole and self.length[up] <= inside:
                    yield i + 1 - self.length[up], i + 1, self.whole[up]
                up, inside = self.link[up], short


def _joined(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted ranges without overlap that cover the same words."""
    out: list[tuple[int, int]] = []
    for first, end in sorted(ranges):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((first, end))
    return out


def search(texts: list[str | None], automaton: ItemAutomaton) -> list[tuple[int, list[tuple[int, int]], set[str]]]:
    """Per text: its number of words, the ranges of hit words, and the items found."""
    out: list[tuple[int, list[tuple[int, int]], set[str]]] = []
    for _, part in slices(texts):
        words = words_of(part)
        codes = automaton.codes_of(words.hashes)
        # Only runs of item words as long as the shortest window can hold one.
        known = np.concatenate(([-1], np.where(codes >= 0, words.text, -1), [-1]))
        edge = np.flatnonzero(known[1:] != known[:-1])
        begins, ends = edge[:-1], edge[1:]
        long = (ends - begins >= automaton.shortest) & (known[begins + 1] >= 0) if len(edge) else np.zeros(0, bool)
        base = np.cumsum(words.counts) - words.counts
        found = [(int(n), [], set()) for n in words.counts]
        for begin, end in zip(begins[long].tolist(), ends[long].tolist()):
            text = int(words.text[begin])
            shift = begin - int(base[text])
            for first, last, items in automaton.matches(codes[begin:end].tolist()):
                found[text][1].append((first + shift, last + shift))
                found[text][2].update(items)
        out += [(n, _joined(ranges), items) for n, ranges, items in found]
    return out


def _automata(items: DataFrame, item: str, text: str, window: int, limit: int) -> Iterator[ItemAutomaton]:
    """Automata of at most ``limit`` words each (or one item), read item by item."""
    automaton = ItemAutomaton(window)
    for row in items.select(F.col(item).cast("string"), text_or_empty(text)).toLocalIterator():
        if row[0] is None:
            continue
        hashes = words_of([row[1].encode("utf-8", "replace")]).hashes
        if automaton.n_words and automaton.n_words + len(hashes) > limit:
            yield automaton.finish()
            automaton = ItemAutomaton(window)
        automaton.add(row[0], hashes)
    if automaton.n_words:
        yield automaton.finish()


def find_items(
    docs: DataFrame, items: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text",
    out: str = "found", window: int = WINDOW_WORDS, automaton_words: int = AUTOMATON_WORDS,
) -> DataFrame:
    """Add ``out``: n_words, the ranges ``hits`` of hit words, and the ``items`` found.

    Null and empty texts have no words and no hits; items without an id or
    without words are never found; repeated items count once.  A column already
    named ``out`` is replaced.  The automaton that each worker gets holds at
    most ``automaton_words`` words; further items take further passes.
    """
    spark = docs.sparkSession
    small_text_batches(spark)
    nothing = F.struct(
        F.lit(0).cast("long").alias("n_words"), F.array().cast("array<struct<first: int, end: int>>").alias("hits"),
        F.array().cast("array<string>").alias("items"),
    )
    passes = 0
    for automaton in _automata(items, item, item_text, window, automaton_words):
        if passes:
            docs = saved(docs)
        docs = docs.withColumn(out, _searcher(spark.sparkContext.broadcast(automaton))(
            text_or_empty(text), F.col(out) if passes else nothing))
        passes += 1
    if not passes:
        docs = docs.withColumn(out, _searcher(spark.sparkContext.broadcast(None))(text_or_empty(text), nothing))
    return docs


def _searcher(shared):
    @F.pandas_udf(_FOUND)
    def find(texts: pd.Series, before: pd.DataFrame) -> pd.DataFrame:
        automaton = shared.value
        if automaton is None:
            found = [(int(n), [], set()) for _, part in slices(texts) for n in words_of(part).counts]
        else:
            found = search(texts, automaton)
        rows = []
        for (n, hits, items), old_hits, old_items in zip(found, before["hits"], before["items"]):
            if len(old_hits):
                hits = _joined(hits + [(h["first"], h["end"]) for h in old_hits])
            rows.append((n, [{"first": a, "end": b} for a, b in hits], sorted(items.union(old_items))))
        return pd.DataFrame(rows, columns=["n_words", "hits", "items"])

    return find


def hit_words(found: str = "found") -> Column:
    """Number of hit words."""
    return F.aggregate(f"{found}.hits", F.lit(0).cast("long"), lambda n, h: n + h["end"] - h["first"])


def is_contaminated(found: str = "found", coverage: int = COVERAGE) -> Column:
    """Whether any word is hit and hits cover at least one word in ``coverage``."""
    return (hit_words(found) > 0) & (hit_words(found) * coverage >= F.col(f"{found}.n_words"))


def cut_hits(docs: DataFrame, text: str = "text", found: str = "found") -> DataFrame:
    """Remove every hit passage from ``text``, from its first word to its last.

    Null texts stay null; texts without hits are left as they are.
    """
    small_text_batches(docs.sparkSession)

    @F.pandas_udf("string")
    def cut(texts: pd.Series, hits: pd.Series) -> pd.Series:
        out = []
        for value, ranges in zip(texts, hits):
            if value is not None and ranges is not None and len(ranges):
                raw = value.encode("utf-8", "replace")
                words, kept, at = words_of([raw]), [], 0
                for r in ranges:
                    kept.append(raw[at:words.start[r["first"]]])
                    at = int(words.end[r["end"] - 1])
                value = b"".join([*kept, raw[at:]]).decode("utf-8", "replace")
            out.append(value)
        return pd.Series(out, dtype=object)

    return docs.withColumn(text, F.when(F.size(f"{found}.hits") > 0, cut(F.col(text), F.col(f"{found}.hits"))).otherwise(F.col(text)))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report for every document which benchmark items it holds and whether they contaminate it."""
    docs = read_corpus(spark, tables_dir, "documents").select("doc_id", "text")
    return find_items(docs, read_corpus(spark, tables_dir, "benchmark")).select(
        "doc_id",
        F.col("found.n_words").alias("n_words"),
        hit_words().alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "found.items"), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )
