"""Place documents in shards of equal row counts that keep equal texts together.

Balanced label propagation: every document starts in a shard drawn from its id.
In each round, documents linked by an equal text look where their neighbours
are and ask to join them in the shard that holds most of them, or in another
one if that lacks the room.  Shards take the largest groups first, up to their
quota; who is turned away asks again in the next round.  A group is cut only if
no shard has room for all of it.  Unlinked documents then even out the counts,
so that they differ by at most one.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leafline.llm.common import read_corpus, saved, text_or_empty
from leafline.operators.ordering import rank_within_groups

SHARDS = 40
_HIGHEST = (1 << 63) - 1


def start_of(key: str, shards: int) -> Column:
    """The shard in which a row starts, drawn from its key."""
    return F.pmod(F.xxhash64(key, F.lit("start")), F.lit(shards)).cast("int")


def pieces_of(rows: int, free: list[int]) -> list[tuple[int, int]]:
    """Cut a group into pieces (rows, shard) as large as the room allows; lowers ``free``."""
    pieces = []
    while rows:
        shard = min(range(len(free)), key=lambda s: (free[s] < rows, free[s] if free[s] >= rows else -free[s]))
        pieces.append((min(rows, free[shard]), shard))
        free[shard] -= pieces[-1][0]
        rows -= pieces[-1][0]
    return pieces


def _pick(ends: str, shards: str, rank: str) -> Column:
    """The shard of the run in which ``rank`` lies."""
    return F.element_at(shards, F.size(F.filter(ends, lambda e: e <= F.col(rank))) + 1)


def _ends(runs: Sequence[tuple[int, int]]) -> tuple[list[int], list[int]]:
    """Where each run ends, and its shard."""
    return list(accumulate(n for n, _ in runs)), [shard for _, shard in runs]


def admit(bids: Iterable[tuple[int, int, int]], free: list[int]) -> dict[tuple[int, int], int]:
    """How many of the bids (rows, shard, number of such groups) each shard takes; lowers ``free`` accordingly.

    Once groups of one size are turned away, smaller ones must wait for the
    next round, as they could take the room that the larger ones still need.
    """
    taken: dict[tuple[int, int], int] = {}
    by_size: dict[int, list[tuple[int, int]]] = defaultdict(list)
    for rows, shard, n in bids:
        by_size[rows].append((shard, n))
    for rows in sorted(by_size, reverse=True):
        turned_away = False
        for shard, n in sorted(by_size[rows]):
            taken[rows, shard] = min(n, free[shard] // rows)
            free[shard] -= taken[rows, shard] * rows
            turned_away |= taken[rows, shard] < n
        if turned_away:
            break
    return taken


def propagate(votes: DataFrame, free: list[int]) -> tuple[DataFrame, DataFrame]:
    """Move groups (_group, shard, n, _rows) to their members' shards, round by round.

    Returns (_group, _moved) of the groups that found a shard, and the votes of
    those that fit nowhere.  ``free`` is the room of each shard and is lowered.
    """
    found = None
    while True:
        room = F.array(*[F.lit(n).cast("long") for n in free])
        fitting = F.filter(F.sequence(F.lit(0), F.lit(len(free) - 1)), lambda s: F.element_at(room, s + 1) >= F.col("_rows"))
        lot = F.xxhash64("_group", F.lit(sum(free)))
        other = F.when(F.size(fitting) > 0, F.element_at(fitting, (F.pmod(lot, F.size(fitting)) + 1).cast("int")))
        near = F.when(F.element_at(room, F.col("shard") + 1) >= F.col("_rows"), F.struct("n", F.xxhash64("_group", "shard").alias("lot"), "shard"))
        bids = votes.groupBy("_group", "_rows").agg(F.max(near)["shard"].alias("near")).withColumn("_goal", F.coalesce("near", other)).drop("near")
        bids = saved(bids.where("_goal IS NOT NULL").withColumn("_order", F.xxhash64("_group")))
        taken = admit([tuple(r) for r in bids.groupBy("_rows", "_goal").count().collect()], free)
        if not any(taken.values()):
            return found if found is not None else bids.select("_group", F.col("_goal").alias("_moved")), votes
        limits = votes.sparkSession.createDataFrame([(*of, n) for of, n in taken.items()], "_rows long, _goal int, _taken long")
        moved = saved(rank_within_groups(bids, ["_rows", "_goal"], "_order", "_group", "_nth").join(F.broadcast(limits), ["_rows", "_goal"]).where(
            "_nth < _taken").select("_group", F.col("_goal").alias("_moved")))
        found = moved if found is None else found.unionByName(moved)
        votes = saved(votes.join(moved, "_group", "left_anti"))


def gather(docs: DataFrame, key: str, group: str, quota: Sequence[int]) -> DataFrame:
    """Add ``_moved``, the shard of each row that shares its group with others, else null, and ``cut``.

    No shard gets more rows than its quota.  ``cut`` tells whether the row's
    group lies in several shards.
    """
    spark = docs.sparkSession
    votes = docs.filter(F.col(group).isNotNull()).groupBy(F.col(group).alias("_group"), start_of(key, len(quota)).alias("shard")).agg(
        F.count(F.lit(1)).alias("n"))
    votes = saved(votes.withColumn("_rows", F.sum("n").over(Window.partitionBy("_group"))).where("_rows > 1"))
    free = list(quota)

    def cut(groups: DataFrame) -> list[tuple]:
        # All these groups are larger than any room that is left, so there are fewer of them than shards.
        named = groups.select("_group", "_rows").distinct().orderBy(F.desc("_rows"), "_group").collect()
        return [(name, *_ends(pieces_of(rows, free))) for name, rows in named]

    cuts = cut(votes.where(F.col("_rows") > max(quota)))
    placed, left = propagate(votes.where(F.col("_rows") <= max(quota)), free)
    cuts += cut(left)
    moved = docs.join(placed, F.col(group) == F.col("_group"), "left").drop("_group").withColumn("cut", F.lit(False))
    if not cuts:
        return moved
    kind = docs.schema[group].dataType.simpleString()
    pieces = F.broadcast(spark.createDataFrame(cuts, f"_group {kind}, _ends array<long>, _shards array<int>"))
    in_pieces = rank_within_groups(
        docs.join(pieces, F.col(group) == F.col("_group")).withColumn("_order", F.xxhash64(key, F.lit("piece"))), ["_group"], "_order", key, "_nth",
    ).withColumns({"_moved": _pick("_ends", "_shards", "_nth"), "cut": F.size("_shards") > 1})
    return moved.join(pieces, F.col(group) == F.col("_group"), "left_anti").unionByName(in_pieces.select(moved.columns))


def place(docs: DataFrame, key: str = "doc_id", group: str = "group", shards: int = SHARDS) -> DataFrame:
    """Add ``shard``, ``slot`` and ``cut``; shard sizes differ by at most one.

    Slots are gapless from 0 in each shard.  ``cut`` tells of rows whose links
    were cut because their group lies in several shards.
    ``key`` must be unique; ``group`` names what keeps rows together, null for
    rows on their own.  Only groups that no shard can hold whole are cut, into
    pieces as large as the room allows.  An empty table gives an empty result.
    """
    docs = saved(docs.drop("shard", "slot", "cut"))
    total = docs.count()
    quota = [total // shards + (s < total % shards) for s in range(shards)]
    # A full shard gives up only rows on their own; groups fit its quota.
    lot = F.xxhash64(key).bitwiseAND(F.lit(_HIGHEST))
    ranked = rank_within_groups(
        gather(docs, key, group, quota).withColumns({
            "_from": F.coalesce("_moved", start_of(key, shards)),
            "_order": F.when(F.col("_moved").isNull(), lot).otherwise(lot - F.lit(_HIGHEST) - F.lit(1)),
        }), ["_from"], "_order", key, "_rank")
    ranked = saved(ranked.drop("_moved", "_order"))
    held = {r["_from"]: r["count"] for r in ranked.groupBy("_from").count().collect()}
    spare, gap, before_spare, before_gap = 0, 0, [], []
    for s in range(shards):
        before_spare.append(spare)
        before_gap.append(gap)
        spare += max(0, held.get(s, 0) - quota[s])
        gap += max(0, quota[s] - held.get(s, 0))

    def at(values: list[int], i: Column) -> Column:
        return F.element_at(F.array(*[F.lit(v).cast("long") for v in values]), (i + 1).cast("int"))

    number = at(before_spare, F.col("_from")) + F.col("_rank") - at(quota, F.col("_from"))
    filled = F.size(F.filter(F.array(*[F.lit(v).cast("long") for v in before_gap]), lambda v: v <= F.col("_number"))) - 1
    return (
        ranked.withColumn("_number", F.when(F.col("_rank") >= at(quota, F.col("_from")), number))
        .withColumn("shard", F.when(F.col("_number").isNull(), F.col("_from")).otherwise(filled).cast("int"))
        .withColumn("slot", F.when(F.col("_number").isNull(), F.col("_rank")).otherwise(
            at([held.get(s, 0) for s in range(shards)], F.col("shard")) + F.col("_number") - at(before_gap, F.col("shard"))))
        .drop("_from", "_rank", "_number")
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spread all documents over 40 shards with equal row counts, equal texts together."""
    docs = read_corpus(spark, tables_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(text_or_empty("text").cast("binary")).alias("text_crc32"),
        F.md5(text_or_empty("text").cast("binary")).alias("group"),
    )
    return place(docs).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "cut")
