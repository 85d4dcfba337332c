"""Tell how a set of document filters interact, in whatever order they run.

Every document is reduced to the set of filters that it fails.  Per part of the
corpus, a decision diagram holds how many documents have each set: one level
per filter, a pass and a fail branch, equal branches shared, and the counts of
all documents below each node.  Swapping two neighbouring levels in place turns
the diagram of one filter order into that of another, so all orders follow from
one build.  The path on which everything passes gives an order's steps: the
fail branch at each node holds what that filter removes.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leafline.llm.common import read_corpus, small_text_batches, text_or_empty

# The audited filters, by letter; a document fails
FILTERS = "ABCDE"
MIN_WORDS = 100  # A: with fewer words,
DISTINCT_PERCENT = 80  # B: if fewer of its words are distinct,
CAPITAL_PERCENT = 10  # C: if more of its characters are A to Z,
SIGNS = b"#$%&*|"  # D: if it holds one of these,
# E: if a document with a smaller id has the same text.

_CAPITALS = bytes(range(0x41, 0x5B))
COUNTS = ("documents", "good", "toxic")
STEPS = (
    "filter_order string, step int, kept bigint, removed bigint, redundant bigint, unique_fails bigint, "
    "good_lost bigint, toxic_lost bigint, shapley bigint"
)


class FailureDiagram:
    """A decision diagram over filters whose leaves are counts; bit i of a mask stands for filter i."""

    def __init__(self, counts: Mapping[int, Sequence[int]], filters: int):
        self.order = list(range(filters))
        self.branches: list[tuple[int, int] | None] = []
        self.totals: list[np.ndarray] = []
        self._known: dict[tuple, int] = {}
        width = len(next(iter(counts.values()), (0,)))
        self.levels: list[set[int]] = [set() for _ in range(filters)]

        def node(level: int, mask: int) -> int:
            if level == filters:
                return self._leaf(tuple(int(n) for n in counts.get(mask, (0,) * width)))
            return self._inner(level, node(level + 1, mask), node(level + 1, mask | 1 << level))

        self.root = node(0, 0)

    def _add(self, key: tuple, branches: tuple[int, int] | None, total: np.ndarray) -> int:
        self._known[key] = len(self.branches)
        self.branches.append(branches)
        self.totals.append(total)
        return len(self.branches) - 1

    def _leaf(self, count: tuple[int, ...]) -> int:
        found = self._known.get(("leaf", count))
        return self._add(("leaf", count), None, np.array(count, np.int64)) if found is None else found

    def _inner(self, level: int, passed: int, failed: int) -> int:
        key = (level, passed, failed)
        found = self._known.get(key)
        if found is None:
            found = self._add(key, (passed, failed), self.totals[passed] + self.totals[failed])
        self.levels[level].add(found)
        return found

    def swap(self, level: int) -> None:
        """Exchange the filters of ``level`` and the next one; nodes above and below stay as they are."""
        upper = [(n, *self.branches[n]) for n in self.levels[level]]
        for stale in (level, level + 1):
            self._known = {k: v for k, v in self._known.items() if k[0] != stale}
        self.levels[level + 1] = set()
        for node, passed, failed in upper:
            (pp, pf), (fp, ff) = self.branches[passed], self.branches[failed]
            self.branches[node] = self._inner(level + 1, pp, fp), self._inner(level + 1, pf, ff)
            self._known[level, *self.branches[node]] = node
        self.order[level], self.order[level + 1] = self.order[level + 1], self.order[level]

    def steps(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(filter, counts kept, counts removed) along the path on which everything passes."""
        node = self.root
        for filter_no in self.order:
            node, failed = self.branches[node]
            yield filter_no, self.totals[node], self.totals[failed]


def neighbour_swaps(n: int) -> Iterator[int]:
    """Positions to swap with the next one so that every order of ``n`` things comes up once."""
    if n < 2:
        return
    at_end, inner = True, neighbour_swaps(n - 1)
    while True:
        # The last thing wanders through the others; between its walks they change their own order.
        yield from range(n - 2, -1, -1) if at_end else range(n - 1)
        step = next(inner, None)
        if step is None:
            return
        yield step + 1 if at_end else step
        at_end = not at_end


@dataclass(frozen=True)
class Audit:
    """What every filter does at its place in every order; ``counts`` maps masks to document, good and toxic counts."""

    counts: Mapping[int, Sequence[int]]
    names: str = FILTERS

    def rows(self) -> list[tuple]:
        diagram, orders = FailureDiagram(self.counts, len(self.names)), []
        for swap in (None, *neighbour_swaps(len(self.names))):
            if swap is not None:
                diagram.swap(swap)
            orders.append(("".join(self.names[i] for i in diagram.order), list(diagram.steps())))
        fails = [sum(c[0] for m, c in self.counts.items() if m >> i & 1) for i in range(len(self.names))]
        alone = [self.counts.get(1 << i, (0,))[0] for i in range(len(self.names))]
        shares = [0] * len(self.names)
        for _, steps in orders:
            for i, _, removed in steps:
                shares[i] += int(removed[0])
        return [
            (order, at + 1, int(kept[0]), int(gone[0]), int(fails[i] - gone[0]), int(alone[i]), int(gone[1]), int(gone[2]), shares[i])
            for order, steps in orders for at, (i, kept, gone) in enumerate(steps)
        ]


def failed_filters(text: str) -> int:
    """Mask of the filters A to D that a text fails."""
    raw = text.encode("utf-8", "replace")
    words = raw.split()  # bytes are split at ASCII white space only
    return (
        (len(words) < MIN_WORDS)
        | (100 * len(set(words)) < DISTINCT_PERCENT * len(words)) << 1
        | (100 * (len(raw) - len(raw.translate(None, _CAPITALS))) > CAPITAL_PERCENT * len(text)) << 2
        | (len(raw.translate(None, SIGNS)) < len(raw)) << 3
    )


def failure_counts(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """Documents per part and mask of failed filters: (part, mask, documents, good, toxic).

    ``docs`` has doc_id and text, ``labels`` doc_id, quality and toxic.  Null
    texts count as empty, a null part as ''.  A document without an id is
    nobody's copy, repeated rows of one id are not copies of each other, and
    repeated labels of an id count once, the larger value.
    """
    small_text_batches(docs.sparkSession)

    @F.pandas_udf("int")
    def failed(texts: pd.Series) -> pd.Series:
        return pd.Series([failed_filters(t) for t in texts], dtype="int32")

    text = text_or_empty("text")
    slim = docs.select("doc_id", text_or_empty(part).alias("part"), failed(text).alias("mask"), F.sha2(text, 256).alias("digest"))
    known = labels.groupBy("doc_id").agg(
        F.coalesce(F.max("quality") == 1, F.lit(False)).cast("int").alias("good"),
        F.coalesce(F.max("toxic") == 1, F.lit(False)).cast("int").alias("toxic"))
    kind = ["part", "mask", "good", "toxic"]
    rows = slim.join(known, "doc_id", "left").fillna(0, ["good", "toxic"]).groupBy("digest", *kind, "doc_id").agg(F.count(F.lit(1)).alias("n"))
    # Per text and kind only the first id and the totals are left, however many copies there are.
    named = F.when(F.col("doc_id").isNotNull(), F.col("n"))
    kinds = rows.groupBy("digest", *kind).agg(
        F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "n"))).alias("first"),
        F.sum("n").alias("n"), F.coalesce(F.sum(named), F.lit(0)).alias("named"))
    original = F.min("first.doc_id").over(Window.partitionBy("digest"))
    copies = F.col("named") - F.when(F.col("first.doc_id") == original, F.col("first.n")).otherwise(0)
    duplicate = 1 << FILTERS.index("E")
    split = F.explode(F.array(
        F.struct("mask", (F.col("n") - F.col("copies")).alias("documents")),
        F.struct((F.col("mask") + duplicate).alias("mask"), F.col("copies").alias("documents"))))
    return (
        kinds.withColumn("copies", copies).select("part", "good", "toxic", split.alias("s")).where("s.documents > 0")
        .groupBy("part", "s.mask").agg(
            F.sum("s.documents").alias("documents"),
            F.sum(F.col("s.documents") * F.col("good")).alias("good"),
            F.sum(F.col("s.documents") * F.col("toxic")).alias("toxic"))
    )


def filter_steps(counts: DataFrame, names: str = FILTERS) -> DataFrame:
    """Every step of every filter order per part, from the output of :func:`failure_counts`.

    A group holds at most one row per set of filters.  An empty table gives no rows.
    """

    def audit(group: pd.DataFrame) -> pd.DataFrame:
        by_mask = {int(m): tuple(c) for m, *c in group[["mask", *COUNTS]].itertuples(index=False)}
        out = pd.DataFrame(Audit(by_mask, names).rows(), columns=[c.split()[0] for c in STEPS.split(", ")])
        out.insert(0, "part", group["part"].iloc[0])
        return out

    return counts.groupBy("part").applyInPandas(audit, f"part string, {STEPS}")


def document_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report per language what each filter removes in every order of the five filters."""
    docs, labels = (read_corpus(spark, tables_dir, name) for name in ("documents", "labels"))
    return filter_steps(failure_counts(docs.select("doc_id", "lang", "text"), labels))
