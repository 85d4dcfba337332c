"""Tabular feature preparation: impute, encode, quantile-normalize, clip, split.

Each fitted step has a ``fit_*`` that returns a small model (one value, one
dictionary or at most 1000 knots per column -- bounded by the number of
columns and categories, never by the number of rows) and a lazy transform
that applies it.  Fits run as single aggregation passes with partial
(map-side) aggregation, so only per-column summaries cross the network.
"""

from __future__ import annotations

import json
import math
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from leafline.functions.columns import clamp, nan_to_null
from leafline.functions.normal import SCORE_LIMIT, norm_cdf, norm_ppf
from leafline.operators.ordering import hash_order_key, rank_within_groups

# Ranges into which a column's values are cut to be ranked side by side.
_RANK_RANGES = 256


def nulls_for_nan(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Turn NaN into null in the given double columns."""
    return df.withColumns({c: nan_to_null(c) for c in cols})


# ---------------------------------------------------------------- imputation

def fit_means(df: DataFrame, cols: Sequence[str]) -> dict[str, float | None]:
    """Mean of the non-null values of each column (NaN counts as null)."""
    row = df.agg(*[F.avg(nan_to_null(c)).alias(c) for c in cols]).first()
    return {c: (None if row[c] is None else float(row[c])) for c in cols}


def impute_mean(df: DataFrame, means: Mapping[str, float | None]) -> DataFrame:
    """Replace null (and NaN) by the fitted mean; columns without a mean stay null."""
    return df.withColumns(
        {c: F.coalesce(nan_to_null(c), F.lit(m).cast("double")) for c, m in means.items()}
    )


def fit_modes(df: DataFrame, cols: Sequence[str]) -> dict[str, object]:
    """Most frequent non-null value per column; ties go to the smallest value.

    Strings compare by code point (Spark's binary order), numbers by value.
    """
    row = df.agg(*[F.mode(F.col(c), True).alias(c) for c in cols]).first()
    return {c: row[c] for c in cols}


def impute_mode(df: DataFrame, modes: Mapping[str, object]) -> DataFrame:
    """Replace null by the fitted mode, keeping each column's type."""
    types = dict(df.dtypes)
    return df.withColumns(
        {c: F.coalesce(F.col(c), F.lit(m).cast(types[c])) for c, m in modes.items()}
    )


# ------------------------------------------------------------------ encoding

def fit_codes(df: DataFrame, cols: Sequence[str]) -> dict[str, list]:
    """Sorted distinct non-null values per column; a value's code is its index.

    Values sort in their own type: text by code point, integers by value.  The
    dictionaries are bounded by the columns' cardinality.
    """
    out: dict[str, list] = {}
    for c in cols:
        values = [r[0] for r in df.select(c).where(F.col(c).isNotNull()).distinct().collect()]
        out[c] = sorted(values)
    return out


def encode_column(
    spark: SparkSession, df: DataFrame, column: str, values: Sequence, out_col: str
) -> DataFrame:
    """Add ``out_col`` = code of ``column`` in the fitted dictionary.

    An unseen non-null value raises an error at execution time, as a model
    must never score a category it was not trained on.
    """
    types = pa.schema([("_value", to_arrow_type(df.schema[column].dataType)), (out_col, pa.int32())])
    # From an Arrow table Spark knows the dictionary's size and can choose the join by it.
    table = spark.createDataFrame(pa.table([list(values), range(len(values))], schema=types))
    unseen = F.raise_error(F.concat(F.lit(f"unseen value in {column}: "), F.col(column).cast("string"))).cast("int")
    return df.join(table, F.col(column) == F.col("_value"), "left").withColumn(
        out_col, F.when(F.col(column).isNull() | F.col(out_col).isNotNull(), F.col(out_col)).otherwise(unseen)
    ).drop("_value")


def encode_labels(
    spark: SparkSession, df: DataFrame, codes: Mapping[str, Sequence], suffix: str = "_code"
) -> DataFrame:
    """Add ``<column><suffix>`` codes for every fitted dictionary."""
    for c, values in codes.items():
        df = encode_column(spark, df, c, values, c + suffix)
    return df


def category_dims(spark: SparkSession, df: DataFrame, cat_cols: Sequence[str]) -> DataFrame:
    """Position of each categorical in the feature vector and its distinct count."""
    row = df.agg(*[F.count_distinct(c).alias(c) for c in cat_cols]).first()
    return spark.createDataFrame(
        [(c, i, int(row[c])) for i, c in enumerate(cat_cols)],
        "column_name string, position int, cardinality bigint",
    )


def assemble_features(df: DataFrame, code_cols: Sequence[str], numeric_cols: Sequence[str], out_col: str = "features") -> DataFrame:
    """Pack categorical codes first, then numerics, into one array<double>."""
    parts = [F.col(c).cast("double") for c in code_cols] + [F.col(c).cast("double") for c in numeric_cols]
    return df.withColumn(out_col, F.array(*parts))


# --------------------------------------------------------- quantile transform

@dataclass
class QuantileModel:
    """Per-column knots: values at evenly spaced probabilities 0..1."""

    knots: dict[str, list[float]] = field(default_factory=dict)

    def to_json(self) -> str:
        return json.dumps({"knots": self.knots})

    @staticmethod
    def from_json(text: str) -> "QuantileModel":
        return QuantileModel(knots={k: list(v) for k, v in json.loads(text)["knots"].items()})


def fit_quantiles(
    df: DataFrame,
    cols: Sequence[str],
    max_knots: int = 1000,
    approximate: bool = False,
    accuracy: int = 100_000,
) -> QuantileModel:
    """Fit m = min(max_knots, n) knots per column, n its non-null count.

    Exact knots interpolate linearly between the values at ranks around
    p*(n-1); see ``_values_at_ranks``.
    ``approximate=True`` uses ``percentile_approx`` whose buffer is bounded by
    ``accuracy`` regardless of the data, for very large tables.
    """
    df = df.select(*[nan_to_null(c).alias(c) for c in cols])
    counts = df.agg(*[F.count(c).alias(c) for c in cols]).first().asDict()
    sizes = {c: min(max_knots, n) for c, n in counts.items()}
    filled = [c for c in cols if sizes[c]]
    knots: dict[str, list[float]] = {c: [] for c in cols}
    if approximate and filled:
        row = df.agg(*[F.percentile_approx(
            c, [i / max(sizes[c] - 1, 1) for i in range(sizes[c])], accuracy).cast("array<double>").alias(c) for c in filled]).first()
        knots.update({c: list(row[c]) for c in filled})
    elif filled:
        # Knot i sits at position i*(n-1)/(m-1), between two ranks.
        places = {c: [divmod(i * (counts[c] - 1), max(sizes[c] - 1, 1)) for i in range(sizes[c])] for c in filled}
        ranks = {c: sorted({min(lo + up, counts[c] - 1) for lo, _ in places[c] for up in (0, 1)}) for c in filled}
        at = _values_at_ranks(df, ranks)
        for c in filled:
            knots[c] = [_lerp(at[c, lo], at[c, min(lo + 1, counts[c] - 1)], rest / max(sizes[c] - 1, 1)) for lo, rest in places[c]]
    return QuantileModel(knots=knots)


def _values_at_ranks(df: DataFrame, ranks: Mapping[str, Sequence[int]]) -> dict[tuple[str, int], float]:
    """The values that stand at the given 0-based ranks of each column's sorted values, exactly.

    Approximate quantiles cut each column into ranges.  Rows are counted per
    value and ranked inside their range, so no task holds all values of a
    column; only the values at the wanted ranks come back.
    """
    cols = list(ranks)
    shares = [i / _RANK_RANGES for i in range(1, _RANK_RANGES)]
    cuts = df.agg(*[F.percentile_approx(c, shares, 10_000).alias(c) for c in cols]).first()
    splits = [[-math.inf, *sorted({float(v) for v in cuts[c] if math.isfinite(v)}), math.inf] for c in cols]
    ranges = [f"_range_{i}" for i in range(len(cols))]
    cut = Bucketizer(splitsArray=splits, inputCols=cols, outputCols=ranges, handleInvalid="keep").transform(df)
    values = cut.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("name"), F.col(r).alias("range"), F.col(c).alias("value")) for c, r in zip(cols, ranges)
    ]))).where("value IS NOT NULL").groupBy("name", "range", "value").agg(F.count(F.lit(1)).alias("n"))
    starts, before = {}, dict.fromkeys(cols, 0)
    for row in values.groupBy("name", "range").agg(F.sum("n").alias("n")).orderBy("name", "range").collect():
        starts[row.name, row.range] = (before[row.name], before[row.name] + row.n)
        before[row.name] += row.n
    wanted = [(c, r, [k - lo for k in ranks[c][bisect_left(ranks[c], lo):bisect_left(ranks[c], hi)]])
              for (c, r), (lo, hi) in starts.items()]
    asked = df.sparkSession.createDataFrame(wanted, "name string, range double, ranks array<long>")
    upto = F.sum("n").over(Window.partitionBy("name", "range").orderBy("value").rowsBetween(Window.unboundedPreceding, 0))
    # One row per range: at most 256 a column, so it may be broadcast.
    found = values.withColumn("upto", upto).join(F.broadcast(asked), ["name", "range"]).select(
        "name", "range", "value", F.explode(F.filter("ranks", lambda k: (k < F.col("upto")) & (k >= F.col("upto") - F.col("n")))).alias("rank"))
    return {(r.name, starts[r.name, r.range][0] + r["rank"]): float(r.value) for r in found.collect()}


def _lerp(a: float, b: float, t: float) -> float:
    """a + (b - a) * t, exact at both ends and for equal neighbours."""
    if t == 0.0 or a == b:
        return a
    if t < 0.5:
        return a + (b - a) * t
    return b - (b - a) * (1.0 - t)


def knot_probabilities(values: np.ndarray, knots: np.ndarray) -> np.ndarray:
    """Empirical CDF by linear interpolation of knots, middle of runs of equal knots."""
    m = knots.shape[0]
    refs = np.linspace(0.0, 1.0, m) if m > 1 else np.zeros(1)
    out = np.full(values.shape, np.nan)
    ok = ~np.isnan(values)
    x = values[ok]
    hi = np.searchsorted(knots, x, side="right") - 1
    lo = np.searchsorted(knots, x, side="left")
    hi_c = np.clip(hi, 0, m - 1)
    lo_c = np.clip(lo, 0, m - 1)
    exact = (lo < m) & (knots[lo_c] == x)
    mid = 0.5 * (refs[lo_c] + refs[hi_c])
    nxt = np.clip(hi_c + 1, 0, m - 1)
    span = knots[nxt] - knots[hi_c]
    with np.errstate(divide="ignore", invalid="ignore"):
        lin = refs[hi_c] + (x - knots[hi_c]) * (refs[nxt] - refs[hi_c]) / span
    p = np.where(exact, mid, lin)
    p = np.where(x <= knots[0], 0.0, p)
    p = np.where(x >= knots[-1], 1.0, p)
    out[ok] = p
    return out


def _forward(knots: list[float]):
    k = np.asarray(knots, dtype=np.float64)

    def fn(s: pd.Series) -> pd.Series:
        x = s.to_numpy(dtype=np.float64, na_value=np.nan)
        if k.size == 0:
            return pd.Series(np.full(x.shape, np.nan))
        scores = np.clip(norm_ppf(knot_probabilities(x, k)), -SCORE_LIMIT, SCORE_LIMIT)
        return pd.Series(scores)

    return F.pandas_udf(fn, T.DoubleType())


def _inverse(knots: list[float]):
    k = np.asarray(knots, dtype=np.float64)

    def fn(s: pd.Series) -> pd.Series:
        z = s.to_numpy(dtype=np.float64, na_value=np.nan)
        if k.size == 0:
            return pd.Series(np.full(z.shape, np.nan))
        refs = np.linspace(0.0, 1.0, k.size) if k.size > 1 else np.zeros(1)
        out = np.full(z.shape, np.nan)
        ok = ~np.isnan(z)
        out[ok] = np.interp(norm_cdf(z[ok]), refs, k)
        return pd.Series(out)

    return F.pandas_udf(fn, T.DoubleType())


def quantile_score(column: Column, knots: list[float]) -> Column:
    """Normal score of ``column`` under the fitted knots (Arrow-batched UDF)."""
    return _forward(knots)(column)


def quantile_restore(column: Column, knots: list[float]) -> Column:
    """Map normal scores back to original units with the fitted knots."""
    return _inverse(knots)(column)


def quantile_normalize(df: DataFrame, model: QuantileModel) -> DataFrame:
    """Replace each fitted column by its clipped normal score; nulls stay null."""
    return df.withColumns({c: quantile_score(nan_to_null(c), k) for c, k in model.knots.items()})


def quantile_inverse(df: DataFrame, model: QuantileModel) -> DataFrame:
    """Replace each fitted column of normal scores by its value in original units."""
    return df.withColumns({c: quantile_restore(F.col(c), k) for c, k in model.knots.items()})


# ------------------------------------------------------------------- clipping

def clip_to_limits(df: DataFrame, limits: Mapping[str, tuple[float, float]], keep: Sequence[str] = ()) -> DataFrame:
    """Keep ``keep`` plus the limited columns, each clamped into its closed range."""
    return df.select(*keep, *[clamp(nan_to_null(c), lo, hi).alias(c) for c, (lo, hi) in limits.items()])


# ------------------------------------------------------------------- sampling

def _largest_remainder_quotas(counts: Mapping[object, int], total_take: int) -> dict[object, int]:
    n = sum(counts.values())
    if n == 0:
        return {}
    base = {k: (total_take * c) // n for k, c in counts.items()}
    rest = total_take - sum(base.values())
    order = sorted(counts, key=lambda k: (-((total_take * counts[k]) % n), k))
    for k in order[:rest]:
        base[k] += 1
    return base


def stratified_split(
    spark: SparkSession,
    df: DataFrame,
    label: str,
    id_col: str,
    test_fraction: float = 0.2,
    seed: int = 42,
    split_col: str = "split",
) -> DataFrame:
    """Mark exactly ceil(test_fraction * n) rows 'test', shared among labels.

    A label with n_c rows gets floor(t * n_c / n) test rows and the leftover
    rows go to the largest fractional parts (ties to the smaller label).
    Rows are ranked inside their label by a seeded hash of the id, so the
    choice is repeatable whatever the partitioning; the ranking is bucketed
    so a dominant label does not end up in one task.
    """
    counts = {r[label]: int(r["n"]) for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(counts.values())
    t = math.ceil(round(test_fraction * n, 9))
    quotas = _largest_remainder_quotas(counts, t)
    quota_df = spark.createDataFrame(
        [(k, v) for k, v in quotas.items()],
        T.StructType([T.StructField(label, df.schema[label].dataType), T.StructField("_quota", T.LongType())]),
    )
    ranked = rank_within_groups(df.withColumn("_key", hash_order_key(seed, id_col)), [label], "_key", id_col, "_rank")
    return (
        ranked.join(quota_df, on=label, how="left")
        .withColumn(split_col, F.when(F.col("_rank") < F.col("_quota"), F.lit("test")).otherwise(F.lit("train")))
        .drop("_key", "_rank", "_quota")
    )


def balance_classes(df: DataFrame, label: str, id_col: str, n: int | None = None, seed: int = 42) -> DataFrame:
    """Keep min(n, class size) rows of each class; n defaults to the smallest class."""
    if n is None:
        row = df.groupBy(label).agg(F.count(F.lit(1)).alias("c")).agg(F.min("c")).first()
        n = int(row[0]) if row and row[0] is not None else 0
    ranked = rank_within_groups(df.withColumn("_key", hash_order_key(seed, id_col)), [label], "_key", id_col, "_rank")
    return ranked.where(F.col("_rank") < F.lit(n)).select(df.columns)


def three_way_split(df: DataFrame, label: str, id_col: str, seed: int = 42, split_col: str = "split") -> DataFrame:
    """Per class of n rows: floor(0.8n) 'train', floor(0.1n) 'val', the rest 'test'."""
    # A salt keeps this order independent of the one that chose the rows.
    keyed = df.withColumn("_key", F.xxhash64(F.lit(seed), F.lit("three-way split"), F.col(id_col)))
    ranked = rank_within_groups(keyed, [label], "_key", id_col, "_rank")
    sizes = df.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    n_train = F.floor(F.col("_n") * 8 / 10)
    n_val = F.floor(F.col("_n") / 10)
    return (
        ranked.join(sizes, on=label, how="inner")
        .withColumn(
            split_col,
            F.when(F.col("_rank") < n_train, F.lit("train"))
            .when(F.col("_rank") < n_train + n_val, F.lit("val"))
            .otherwise(F.lit("test")),
        )
        .drop("_key", "_rank", "_n")
    )


def assign_batches(
    df: DataFrame, id_col: str, size: int = 8, epochs: Sequence[int] = (1, 2, 3, 4, 5), seed: int = 42, drop_last: bool = False
) -> DataFrame:
    """Reshuffle rows each epoch into batches of ``size``; batch ids count from 0.

    The order inside an epoch is a seeded hash of (epoch, id): repeatable for
    the same seed and epoch, independent of partitioning.
    """
    exploded = df.select(F.explode(F.array(*[F.lit(int(e)) for e in epochs])).alias("epoch"), F.col(id_col))
    keyed = exploded.withColumn("_key", F.xxhash64(F.lit(seed), F.col("epoch"), F.col(id_col)))
    ranked = rank_within_groups(keyed, ["epoch"], "_key", id_col, "_rank")
    out = ranked.withColumn("batch_id", F.floor(F.col("_rank") / F.lit(size)).cast("long"))
    if drop_last:
        totals = df.agg(F.count(F.lit(1))).first()[0]
        full = (int(totals) // size)
        out = out.where(F.col("batch_id") < F.lit(full))
    return out.select("epoch", id_col, "batch_id")
