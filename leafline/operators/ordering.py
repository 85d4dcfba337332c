"""Ranking and ordered scans that stay parallel under skewed keys.

A plain ``row_number() OVER (PARTITION BY g ORDER BY k)`` sorts each group in
one task; when one class, tray or farm holds a third of all rows that task
becomes the job.  These helpers split every group into sub-ranges, work on the
sub-ranges in parallel, and stitch the results together with a small table of
per-sub-range summaries (one row per group and sub-range).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leafline.functions.columns import stable_hash

# A 64-bit hash shifted right by this many bits gives 2**10 ordered buckets.
_BUCKET_SHIFT = 54


def hash_order_key(seed: int, *cols: str) -> Column:
    """A repeatable pseudo-random order key for rows, fixed by ``seed``."""
    return stable_hash(F.lit(seed), *cols)


def rank_within_groups(
    df: DataFrame,
    groups: Sequence[str],
    order_key: str,
    tie_breaker: str,
    rank_col: str = "rank",
) -> DataFrame:
    """Add a 0-based rank of each row inside its group by (order_key, tie_breaker).

    ``order_key`` must be a long.  Rows are cut into 1024 ordered buckets by the
    key's top bits; each (group, bucket) is ranked on its own and shifted by the
    number of rows in the group's earlier buckets.  No task ever sorts more
    than one bucket of one group.
    """
    g = list(groups)
    bucketed = df.withColumn("_bucket", F.shiftright(F.col(order_key), _BUCKET_SHIFT))
    counts = bucketed.groupBy(*g, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(
                Window.partitionBy(*g).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).drop("_n")
    local = F.row_number().over(Window.partitionBy(*g, "_bucket").orderBy(order_key, tie_breaker)) - 1
    return (
        bucketed.withColumn("_local", local)
        .join(offsets, on=[*g, "_bucket"], how="inner")
        .withColumn(rank_col, (F.col("_offset") + F.col("_local")).cast("long"))
        .drop("_bucket", "_local", "_offset")
    )


def time_chunk(ts: Column, chunk_seconds: int) -> Column:
    """Index of the fixed-length time chunk that holds ``ts``."""
    return F.floor(F.unix_micros(ts) / F.lit(chunk_seconds * 1_000_000)).cast("long")


def lag_across_chunks(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    chunk: str,
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prefix + v``: each value of the previous row of the same key.

    Rows are ordered by ``order`` within a key, and ``chunk`` must be
    non-decreasing in that order (a time chunk of the ordering timestamp).
    Lags are taken inside each (key, chunk); the first row of a chunk takes
    the last row of the key's previous non-empty chunk, found in the small
    per-chunk summary.  A key's rows thus never need to meet in one task.
    """
    k = list(keys)
    in_chunk = Window.partitionBy(*k, chunk).orderBy(*order)
    last_struct = F.struct(*[F.col(c) for c in order], *[F.col(v).alias(f"_v_{v}") for v in values])
    summary = (
        df.groupBy(*k, chunk)
        .agg(F.max(last_struct).alias("_last"))
        .withColumn("_prev_last", F.lag("_last").over(Window.partitionBy(*k).orderBy(chunk)))
        .drop("_last")
    )
    out = df.withColumn("_first_in_chunk", F.row_number().over(in_chunk) == 1)
    for v in values:
        out = out.withColumn(f"_lag_{v}", F.lag(v).over(in_chunk))
    out = out.join(summary, on=[*k, chunk], how="inner")
    for v in values:
        out = out.withColumn(
            prefix + v,
            F.when(F.col("_first_in_chunk"), F.col("_prev_last").getField(f"_v_{v}")).otherwise(F.col(f"_lag_{v}")),
        ).drop(f"_lag_{v}")
    return out.drop("_first_in_chunk", "_prev_last")


def running_sum_across_chunks(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    chunk: str,
    out_col: str,
) -> DataFrame:
    """Add ``out_col``: the running sum of ``value`` per key in ``order``, inclusive.

    Same chunking idea as ``lag_across_chunks``: local running sums per
    (key, chunk) plus an offset, the total of the key's earlier chunks.
    """
    k = list(keys)
    in_chunk = Window.partitionBy(*k, chunk).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    totals = (
        df.groupBy(*k, chunk)
        .agg(F.sum(value).alias("_chunk_total"))
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("_chunk_total").over(
                    Window.partitionBy(*k).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0.0),
            ),
        )
        .drop("_chunk_total")
    )
    return (
        df.withColumn("_local_sum", F.sum(value).over(in_chunk))
        .join(totals, on=[*k, chunk], how="inner")
        .withColumn(out_col, F.col("_offset") + F.col("_local_sum"))
        .drop("_local_sum", "_offset")
    )
