"""Join documents whose five-word shingles are at least 80 % alike, and group them.

A chosen-path join finds the candidates.  Documents with equal shingle sets
count as one set, and each set is embedded as 64 min-hash tokens.  In each of
several runs, sets that agree on a sampled token share a bucket.  Large buckets
are split again on further sampled tokens, small ones are compared by brute
force.  With 12 runs a pair at the limit is missed with a probability below
1 %, and less within a group, where many paths connect its members.  Every pair
of sets in a candidate group is then compared exactly on its whole shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leafline.llm.common import read_corpus, saved, small_text_batches, text_or_empty
from leafline.llm.components import components
from leafline.llm.word_hashes import shingles_of, slices, words_of

SIMILARITY = 0.8
TOKENS = 64
RUNS = 12
# Buckets of at most so many sets are compared by brute force.
SMALL_BUCKET = 2048
# Three standard deviations of the estimate below the wanted similarity.
MARGIN = 3 * np.sqrt(SIMILARITY * (1 - SIMILARITY) / TOKENS)
# Shingles and sets of one block in the exact comparison; a larger group is compared block by block.
BLOCK_SHINGLES = 400_000
BLOCK_SETS = 1500
# The sets of a large bucket meet its smallest id in so many tasks.
SPREAD = 32

_rng = np.random.default_rng(11)
_FACTORS = _rng.integers(0, 2**63, TOKENS, np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _rng.integers(0, 2**63, TOKENS, np.uint64)


def token_sets(texts: pd.Series | list) -> Iterator[tuple[int, bytes, bytes]]:
    """(number of distinct shingles, digest of the set, its 64 min-hash tokens) of each text."""
    for _, part in slices(texts):
        hashes, counts = shingles_of(words_of(part))
        row = np.repeat(np.arange(len(part), dtype=np.int64), counts)
        order = np.lexsort((hashes, row))
        hashes = hashes[order]
        new = np.ones(len(row), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
        hashes, sizes = hashes[new], np.bincount(row[new], minlength=len(part))
        some = np.flatnonzero(sizes)
        tokens = np.zeros((len(part), TOKENS), np.uint32)
        digest = np.zeros((len(part), 2), np.uint64)
        if len(some):
            first = (np.cumsum(sizes) - sizes)[some]
            for k in range(TOKENS):
                tokens[some, k] = np.minimum.reduceat(hashes * _FACTORS[k] + _SHIFTS[k], first) >> np.uint64(32)
            digest[some, 0] = np.add.reduceat(hashes, first)
            digest[some, 1] = np.add.reduceat((hashes ^ (hashes >> np.uint64(29))) * _FACTORS[0], first)
        for n, d, t in zip(sizes.tolist(), digest, tokens):
            yield n, d.tobytes(), t.tobytes()


def _alike(tokens: np.ndarray) -> np.ndarray:
    """Number of equal tokens of every pair of rows."""
    equal = np.zeros((len(tokens), len(tokens)), np.uint8)
    for column in tokens.T:
        equal += column[:, None] == column[None, :]
    return equal


def _leaders(near: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The smallest id in the connected part of each row of a symmetric relation."""
    lead = ids.copy()
    high = np.iinfo(np.int64).max
    while True:
        reached = np.minimum(lead, np.where(near, lead[None, :], high).min(axis=1))
        if (reached == lead).all():
            return lead
        lead = reached


def _lists(column: pa.Array) -> Iterator[tuple[int, int]]:
    ends = column.offsets.to_pylist()
    return zip(ends, ends[1:])


def _bucket_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that connect the similar sets of each small bucket, by brute force."""
    for batch in batches:
        bucket = batch.column(0)
        rows = bucket.values
        ids = rows.field("id").to_numpy(zero_copy_only=False)
        tokens = np.frombuffer(b"".join(rows.field("tokens").to_pylist()), np.uint32).reshape(-1, TOKENS)
        out = []
        for a, b in _lists(bucket):
            lead = _leaders(_alike(tokens[a:b]) >= (SIMILARITY - MARGIN) * TOKENS, ids[a:b])
            moved = lead != ids[a:b]
            if moved.any():
                out.append(np.stack([ids[a:b][moved], lead[moved]]))
        found = np.concatenate(out, axis=1) if out else np.zeros((2, 0), np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(found[0]), pa.array(found[1])], ["a", "b"])


def _equal_share(a: str, b: str) -> Column:
    """Share of equal tokens of two sets."""
    places = F.sequence(F.lit(0), F.lit(TOKENS - 1))
    equal = F.filter(places, lambda i: F.col(a).substr(i * 4 + 1, F.lit(4)) == F.col(b).substr(i * 4 + 1, F.lit(4)))
    return F.size(equal) / TOKENS


def candidate_links(sets: DataFrame, runs: int = RUNS, small: int = SMALL_BUCKET) -> DataFrame:
    """Links (a, b) that connect all sets (id, tokens) which may be similar.

    Each run starts from one token.  In a bucket of more than ``small`` sets,
    every set is first compared with the bucket's smallest id.  Sets nearly
    equal to it leave: whatever is similar to them is linked to that id too.
    The others go on, split on one or two tokens drawn by the bucket's path.
    """
    start = F.array(*[F.xxhash64(F.lit(r), F.substring("tokens", 4 * (r * TOKENS // runs) + 1, 4)) for r in range(runs)])
    paths = saved(sets.select("id", F.explode(start).alias("path")))
    links, depth = [], 0
    while True:
        counts = paths.groupBy("path").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("lead")).filter("n > 1")
        shared = saved(paths.join(counts, "path"))
        buckets = shared.filter(F.col("n") <= small).join(sets, "id").groupBy("path").agg(
            F.collect_list(F.struct("id", "tokens")).alias("rows")).select("rows")
        links.append(saved(buckets.mapInArrow(_bucket_links, "a long, b long").distinct()))
        large = shared.filter(F.col("n") > small)
        if not large.limit(1).count():
            break
        depth += 1
        leads = large.select("lead").distinct().join(sets.select(F.col("id").alias("lead"), F.col("tokens").alias("lead_tokens")), "lead")
        leads = leads.withColumn("spread", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
        spread = large.join(sets, "id").withColumn("spread", F.pmod(F.xxhash64("id"), F.lit(SPREAD)).cast("int"))
        near = saved(spread.join(leads, ["lead", "spread"]).withColumn("share", _equal_share("tokens", "lead_tokens")).drop("lead_tokens", "spread"))
        links.append(near.filter((F.col("share") >= SIMILARITY - MARGIN) & (F.col("id") != F.col("lead"))).select(F.col("id").alias("a"), F.col("lead").alias("b")).distinct())
        draw = [F.pmod(F.xxhash64("path", F.lit(depth), F.lit(j)), F.lit(TOKENS)).cast("int") for j in range(2)]
        step = [F.xxhash64("path", d, F.col("tokens").substr(d * 4 + 1, F.lit(4))) for d in draw]
        twice = F.pmod(F.xxhash64("path", F.lit(depth)), F.lit(4)) == 0  # 1.25 tokens on average, one over the similarity
        paths = saved(near.filter(F.col("share") < 1 - (1 - SIMILARITY) / 4).select(
            "id", F.explode(F.when(twice, F.array(*step)).otherwise(F.array(step[0]))).alias("path")))
    found = links[0]
    for more in links[1:]:
        found = found.unionByName(more)
    return found


def _compare_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Exact links inside each cell: per set its number of linked documents and the smallest id it is connected to."""
    for batch in batches:
        for i in range(batch.num_rows):
            cell = batch.column(0).slice(i, 1).flatten()
            ids, block, copies = (cell.field(c).to_numpy(zero_copy_only=False) for c in ("id", "block", "copies"))
            shingles = cell.field("shingles")
            sizes = np.diff(shingles.offsets.to_numpy())
            values = shingles.flatten().to_numpy()
            _, code, seen = np.unique(values, return_inverse=True, return_counts=True)
            row = np.repeat(np.arange(len(ids)), sizes)
            kept = seen[code] > 1
            row, (used, code) = row[kept], np.unique(code[kept], return_inverse=True)
            common = np.zeros((len(ids), len(ids)), np.float32)
            order = np.argsort(code, kind="stable")
            row, code = row[order], code[order]
            width = 2048
            for first in range(0, len(used), width):
                a, b = np.searchsorted(code, (first, first + width))
                part = np.zeros((len(ids), min(width, len(used) - first)), np.float32)
                part[row[a:b], code[a:b] - first] = 1
                common += part @ part.T
            near = common >= SIMILARITY * (sizes[:, None] + sizes[None, :] - common) - 1e-3
            np.fill_diagonal(near, False)
            if block.min() != block.max():
                near &= block[:, None] != block[None, :]  # pairs inside a block have a cell of their own
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), pa.array(_leaders(near, ids)), pa.array((near @ copies).astype(np.int64))], ["id", "lead", "links"])


def similar_sets(docs: DataFrame, sets: DataFrame, groups: DataFrame) -> DataFrame:
    """Compare all sets of a candidate group exactly: (id, lead, links) per set and cell.

    A group of more shingles or sets than a block holds is cut into blocks, and each
    pair of blocks is a cell of its own.
    """
    members = saved(groups.join(sets.select("id", "size", "copies"), "id"))
    blocks = members.groupBy("component").agg(F.ceil(F.greatest(
        F.sum("size") / BLOCK_SHINGLES, F.count(F.lit(1)) / BLOCK_SETS)).cast("int").alias("blocks"))
    placed = members.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))

    @F.pandas_udf("array<long>")
    def shingles(texts: pd.Series) -> pd.Series:
        out = []
        for _, part in slices(texts):
            hashes, counts = shingles_of(words_of(part))
            out += [np.unique(x).view(np.int64) for x in np.split(hashes, np.cumsum(counts)[:-1])]
        return pd.Series(out, dtype=object)

    wanted = docs.join(placed, "id").select("component", "blocks", "block", "id", "copies", shingles("text").alias("shingles")).dropDuplicates(["id"])
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    cells = wanted.select("*", other).groupBy("component", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y")).agg(
        F.collect_list(F.struct("id", "block", "copies", "shingles")).alias("rows"))
    return cells.select("rows").mapInArrow(_compare_cells, "id long, lead long, links long")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", runs: int = RUNS, small: int = SMALL_BUCKET) -> DataFrame:
    """The class and links of every document: (key, class_id, n_links).

    ``key`` is a unique integer; repeated rows count as copies, and a row without
    a key belongs to the class of its copies, if any.  ``class_id`` is the smallest key among the
    documents connected by links; ``n_links`` counts the other documents that are
    at least 80 % alike, copies included.  Texts of fewer than five words are
    one shingle; texts without words, null ones included, are linked only if equal.
    """
    spark = docs.sparkSession
    small_text_batches(spark)
    rows = docs.select(F.col(key).cast("long").alias("id"), text_or_empty(text).alias("text"))

    @F.pandas_udf("struct<size: int, digest: binary, tokens: binary>")
    def embed(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(list(token_sets(texts)), columns=["size", "digest", "tokens"])

    digest = F.when(F.col("e.size") > 0, F.col("e.digest")).otherwise(F.unhex(F.md5(F.col("text").cast("binary"))))
    embedded = saved(rows.withColumn("e", embed("text")).select("id", F.col("e.size").alias("size"), digest.alias("digest"), F.col("e.tokens").alias("tokens")))
    copies = saved(embedded.groupBy("digest", "size").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies")))
    sets = saved(embedded.filter("size > 0").select("id", "size", "tokens").join(copies.select(F.col("first").alias("id"), "copies"), "id").dropDuplicates(["id"]))
    groups = components(candidate_links(sets, runs, small))
    exact = saved(similar_sets(rows, sets, groups))
    linked = components(exact.select(F.col("id").alias("a"), F.col("lead").alias("b")))
    per_set = copies.join(exact.groupBy(F.col("id").alias("first")).agg(F.sum("links").alias("links")), "first", "left").join(
        linked.withColumnRenamed("id", "first"), "first", "left").select(
        "digest", "size", F.coalesce("component", "first").alias("class_id"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    return embedded.select("id", "digest", "size").join(per_set, ["digest", "size"]).select(F.col("id").alias(key), "class_id", "n_links")


def document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents into classes of near copies."""
    return near_duplicates(read_corpus(spark, tables_dir, "documents"))
