"""Embedding statistics: standardization, k-means pseudo-labels, cluster scores, PCA.

Vectors are ``array<double>`` columns; MLlib vectors appear only at MLlib
calls.  Per-dimension statistics come from MLlib's ``Summarizer`` in one
aggregation pass; per-cluster statistics are grouped aggregations whose
results are model-sized (clusters x width) and combined on the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leafline.functions.batches import pieces
from leafline.operators.ordering import hash_order_key, rank_within_groups


def distinct_embeddings(emb: DataFrame, key: str = "path") -> DataFrame:
    """One row per key with a non-null embedding, as array<double>."""
    return (
        emb.where(F.col("embedding").isNotNull())
        .dropDuplicates([key])
        .select(key, F.col("embedding").cast("array<double>").alias("embedding"))
    )


@dataclass
class Standardizer:
    """Per-dimension mean and population deviation."""

    mean: np.ndarray
    std: np.ndarray
    count: int

    def to_arrays(self) -> dict[str, np.ndarray]:
        return {"mean": self.mean, "std": self.std, "count": np.array([self.count])}

    @classmethod
    def from_arrays(cls, arrays: dict[str, np.ndarray]) -> Standardizer:
        return cls(arrays["mean"], arrays["std"], int(arrays["count"][0]))


def fit_standardizer(df: DataFrame, col: str = "embedding") -> Standardizer:
    """Mean and population (divide by n) deviation of every dimension, one pass."""
    row = df.select(
        Summarizer.metrics("mean", "variance", "count").summary(array_to_vector(F.col(col))).alias("s")
    ).first()
    return _standardizer(row.s)


def _standardizer(summary) -> Standardizer:
    n = int(summary["count"])
    mean = summary["mean"].toArray()
    var = summary["variance"].toArray() * ((n - 1) / n if n > 0 else 0.0)
    return Standardizer(mean=mean, std=np.sqrt(np.maximum(var, 0.0)), count=n)


def standardize(df: DataFrame, model: Standardizer, col: str = "embedding", out_col: str | None = None) -> DataFrame:
    """(x - mean) / deviation per dimension; 0 where the deviation is 0."""
    mean, std = model.mean, model.std
    safe = np.where(std > 0, std, 1.0)

    def fn(s: pd.Series) -> pd.Series:
        if len(s) == 0:
            return s
        return pd.concat([pd.Series(list(np.where(std > 0, (np.stack(part.to_numpy()) - mean) / safe, 0.0))) for part in pieces([s])])

    udf = F.pandas_udf(fn, T.ArrayType(T.DoubleType()))
    return df.withColumn(out_col or col, udf(F.col(col)))


# ------------------------------------------------------------------- k-means

def kmeans_labels(
    df: DataFrame, k: int = 7, seed: int = 42, starts: int = 10, col: str = "embedding", key: str = "path",
    max_iter: int = 100,
) -> tuple[DataFrame, float]:
    """Cluster ids 0..k-1 numbered by each cluster's smallest key, and the best cost.

    Runs MLlib k-means ``starts`` times (seeds seed..seed+starts-1) and keeps
    the run with the lowest within-cluster sum of squares.
    """
    vectors = df.select(key, array_to_vector(F.col(col)).alias("features")).persist()
    best_model, best_cost = None, math.inf
    for i in range(starts):
        model = KMeans(k=k, seed=seed + i, maxIter=max_iter, tol=1e-9, featuresCol="features").fit(vectors)
        cost = model.summary.trainingCost
        if cost < best_cost:
            best_model, best_cost = model, cost
    assigned = best_model.transform(vectors).select(key, F.col("prediction").alias("_raw"))
    order = assigned.groupBy("_raw").agg(F.min(key).alias("_first"))
    renumber = order.withColumn("cluster_id", (F.row_number().over(Window.orderBy("_first")) - 1).cast("int"))
    out = assigned.join(F.broadcast(renumber.select("_raw", "cluster_id")), on="_raw").select(key, "cluster_id")
    vectors.unpersist()
    return out, best_cost


def _nearest(x: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centre of each row, and the squared distance to it."""
    apart = (x**2).sum(axis=1)[:, None] - 2 * x @ centres.T + (centres**2).sum(axis=1)
    best = apart.argmin(axis=1)
    return best, np.maximum(apart[np.arange(len(x)), best], 0)


def _spread_start(sample: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """Starting centres drawn far from each other: each by its squared distance to those before."""
    chosen = [sample[rng.integers(len(sample))]]
    while len(chosen) < k:
        _, apart = _nearest(sample, np.stack(chosen))
        chosen.append(sample[rng.choice(len(sample), p=apart / apart.sum()) if apart.sum() > 0 else rng.integers(len(sample))])
    return np.stack(chosen)


def kmeans_for_each(
    points: DataFrame, ks: Sequence[int], starts: int = 10, seed: int = 42, col: str = "embedding", key: str = "path",
    sample_rows: int = 2000, iterations: int = 50,
) -> dict[int, np.ndarray]:
    """The best centres of several k-means runs for each number of clusters.

    All runs of all sizes go on side by side: each pass over the points serves
    them all, and a task hands back one sum per centre.  Starts are drawn from
    at most ``sample_rows`` points; every pass covers all points.
    """
    spark = points.sparkSession
    rng = np.random.default_rng(seed)
    sample = np.array([r[0] for r in points.orderBy(F.xxhash64(F.lit(seed), key), key).select(col).limit(sample_rows).collect()])
    runs = {(k, i): _spread_start(sample, k, rng) for k in ks for i in range(starts)}
    found: dict[tuple[int, int], tuple[float, np.ndarray]] = {}
    for _ in range(iterations):
        shared = spark.sparkContext.broadcast(runs)

        def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = {run: [np.zeros(len(c)), np.zeros(c.shape), 0.0] for run, c in shared.value.items()}
            for b in pieces(batches):
                x = np.stack(b[col].to_numpy())
                for run, centres in shared.value.items():
                    best, apart = _nearest(x, centres)
                    member = (best[:, None] == np.arange(len(centres))).astype(float)
                    for held, more in zip((0, 1, 2), (member.sum(axis=0), member.T @ x, apart.sum())):
                        total[run][held] = total[run][held] + more
            yield pd.DataFrame(
                [(k, i, c, n[c], v[c], cost if c == 0 else 0.0) for (k, i), (n, v, cost) in total.items() for c in range(k)],
                columns=["k", "run", "cluster", "n", "total", "cost"])

        parts = points.select(col).mapInPandas(sums, "k int, run int, cluster int, n double, total array<double>, cost double")
        rows = parts.groupBy("k", "run", "cluster").agg(
            F.sum("n").alias("n"), Summarizer.sum(array_to_vector("total")).alias("total"), F.sum("cost").alias("cost")).collect()
        moved: dict[tuple[int, int], np.ndarray] = {run: c.copy() for run, c in runs.items()}
        cost, empty = dict.fromkeys(runs, 0.0), set()
        for r in rows:
            cost[r.k, r.run] += r.cost
            if r.n:
                moved[r.k, r.run][r.cluster] = r.total.toArray() / r.n
            else:
                empty.add((r.k, r.run))
        shared.unpersist()
        for run in runs:
            found[run] = (np.inf if run in empty else cost[run], runs[run])
        runs = {run: c for run, c in moved.items() if not np.allclose(c, runs[run], atol=1e-9)}
        if not runs:
            break
    return {k: min((found[k, i] for i in range(starts)), key=lambda f: f[0])[1] for k in ks}


def assign_clusters(points: DataFrame, centres: np.ndarray, col: str = "embedding", out: str = "cluster") -> DataFrame:
    """Add the number of the nearest centre, ties to the first."""

    @F.pandas_udf("int")
    def nearest(vectors: pd.Series) -> pd.Series:
        found = [_nearest(np.stack(part.to_numpy()), centres)[0] for part in pieces([vectors])]
        return pd.Series(np.concatenate(found) if found else [], dtype="int32")

    return points.withColumn(out, nearest(col))


def cluster_distribution(assignments: DataFrame, cluster: str = "cluster_id") -> DataFrame:
    """Count and percentage (2 places, ties to even) of rows per cluster."""
    counts = assignments.groupBy(cluster).agg(F.count(F.lit(1)).alias("image_count"))
    total = assignments.agg(F.count(F.lit(1)).alias("_total"))
    return (
        counts.join(F.broadcast(total), how="cross")
        .withColumn("percentage", F.bround(F.col("image_count") * 100.0 / F.col("_total"), 2))
        .drop("_total")
    )


# ------------------------------------------------------------ cluster scores

@dataclass
class ClusterStats:
    sizes: np.ndarray
    centroids: np.ndarray
    sq_norms: np.ndarray

    @property
    def n(self) -> int:
        return int(self.sizes.sum())

    @property
    def k(self) -> int:
        return int(self.sizes.size)


def cluster_stats(df: DataFrame, col: str = "embedding", cluster: str = "cluster") -> tuple[list, ClusterStats]:
    """Size, centroid and summed squared norm of each cluster (k x width to the driver)."""
    rows = (
        df.groupBy(cluster)
        .agg(Summarizer.metrics("mean", "count", "normL2").summary(array_to_vector(F.col(col))).alias("s"))
        .orderBy(cluster)
        .collect()
    )
    ids = [r[cluster] for r in rows]
    if not rows:
        return ids, ClusterStats(np.zeros(0), np.zeros((0, 0)), np.zeros(0))
    sizes = np.array([r.s["count"] for r in rows], dtype=np.float64)
    centroids = np.stack([r.s["mean"].toArray() for r in rows])
    sq = np.array([float(np.sum(r.s["normL2"].toArray() ** 2)) for r in rows])
    return ids, ClusterStats(sizes, centroids, sq)


def within_dispersion(stats: ClusterStats) -> float:
    """Summed squared distance of all points to their cluster's centroid."""
    return max(float(np.sum(stats.sq_norms - stats.sizes * np.sum(stats.centroids ** 2, axis=1))), 0.0)


def calinski_harabasz(stats: ClusterStats) -> float | None:
    """Between- over within-cluster dispersion; 1 when W = 0; None unless 2 <= k <= n-1."""
    n, k = stats.n, stats.k
    if not (2 <= k <= n - 1):
        return None
    overall = (stats.centroids * stats.sizes[:, None]).sum(axis=0) / n
    between = float(np.sum(stats.sizes * np.sum((stats.centroids - overall) ** 2, axis=1)))
    within = within_dispersion(stats)
    if within == 0.0:
        return 1.0
    return (between / (k - 1)) / (within / (n - k))


def mean_distance_to_centroid(
    spark: SparkSession, df: DataFrame, ids: list, stats: ClusterStats, col: str = "embedding", cluster: str = "cluster"
) -> dict:
    """Per cluster, the mean Euclidean distance of members to the centroid.

    Centroids (k x width) are broadcast; the distances are summed per cluster.
    """
    cents = spark.sparkContext.broadcast({cid: stats.centroids[i] for i, cid in enumerate(ids)})

    def fn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        c = cents.value
        for b in pieces(batches):
            apart = np.stack(b[col].to_numpy()) - np.stack([c[cid] for cid in b[cluster]])
            yield pd.DataFrame({cluster: b[cluster], "d": np.linalg.norm(apart, axis=1)})

    schema = T.StructType([df.schema[cluster], T.StructField("d", T.DoubleType())])
    rows = df.select(col, cluster).mapInPandas(fn, schema).groupBy(cluster).agg(F.avg("d").alias("s")).collect()
    return {r[cluster]: r["s"] for r in rows}


def davies_bouldin(spread: dict, ids: list, stats: ClusterStats) -> float | None:
    """Mean over clusters of the worst (s_i + s_j) / |c_i - c_j|; identical centroids skipped."""
    n, k = stats.n, stats.k
    if not (2 <= k <= n - 1):
        return None
    s = np.array([spread[c] for c in ids])
    worst = []
    for i in range(k):
        ratios = []
        for j in range(k):
            if i == j:
                continue
            sep = float(np.linalg.norm(stats.centroids[i] - stats.centroids[j]))
            if sep > 0:
                ratios.append((s[i] + s[j]) / sep)
        worst.append(max(ratios) if ratios else 0.0)
    return float(np.mean(worst))


def nearest_centre_hits(
    known: DataFrame, tested: DataFrame, col: str = "embedding", cluster: str = "cluster",
) -> tuple[int, int | None]:
    """Number of ``tested`` points, and of those nearest to their own cluster's centre among the ``known`` ones.

    Ties go to the smallest cluster.  Without tested or known points there is nothing to count: None.
    """
    ids, stats = cluster_stats(known, col, cluster)
    count = tested.count()
    if not ids or not count:
        return count, None

    @F.pandas_udf("boolean")
    def hit(vectors: pd.Series, own: pd.Series) -> pd.Series:
        if not len(vectors):
            return pd.Series([], dtype=bool)
        apart = np.linalg.norm(np.stack(vectors.to_numpy())[:, None, :] - stats.centroids[None], axis=2)
        return pd.Series(np.array(ids)[apart.argmin(axis=1)] == own.to_numpy())

    return count, tested.where(hit(col, cluster)).count()


def _distance_sums(left: np.ndarray, right: np.ndarray, right_cluster: np.ndarray, clusters: np.ndarray) -> np.ndarray:
    """For each left point, the summed distance to right points of each cluster."""
    return _distances(left, right) @ _members(right_cluster, clusters)


def _distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    sq = (left ** 2).sum(1)[:, None] + (right ** 2).sum(1)[None, :]
    sq -= 2.0 * left @ right.T
    np.maximum(sq, 0.0, out=sq)
    return np.sqrt(sq, out=sq)


def _members(of: np.ndarray, clusters: np.ndarray) -> np.ndarray:
    return (of[:, None] == clusters[None, :]).astype(np.float64)


def point_blocks(n: int, block: int = 12_000, least: int = 8) -> int:
    """Number of blocks into which ``n`` points are dealt to compare all pairs: enough for many tasks, none too large for one."""
    return max(least, math.ceil(n / block))


def _in_pairs(df: DataFrame, key: str, blocks: int) -> DataFrame:
    """Deal points into blocks and send each to every pair (_left, _right) of blocks that holds its own."""
    own, other = F.col("_block"), F.col("_other")
    return df.withColumn("_block", F.pmod(hash_order_key(0, key), F.lit(blocks)).cast("int")).withColumn(
        "_other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).withColumns(
        {"_left": F.least(own, other), "_right": F.greatest(own, other)}).drop("_other")


def _pair_sums(pair: pd.DataFrame, col: str, cluster: str, clusters: np.ndarray) -> np.ndarray:
    """For each point of two blocks, the summed distance to the other block's points of each cluster."""
    first = (pair["_block"] == pair["_left"]).to_numpy()
    points, member = np.stack(pair[col].to_numpy()), _members(pair[cluster].to_numpy(), clusters)
    sums = np.zeros(member.shape)
    same = pair["_left"].iloc[0] == pair["_right"].iloc[0]
    right = np.flatnonzero(first if same else ~first)
    against = points[right]
    for left in np.split(np.flatnonzero(first), range(500, int(first.sum()), 500)):
        apart = _distances(points[left], against)
        sums[left] = apart @ member[right]
        if not same:
            sums[right] += apart.T @ member[left]
    return sums


def silhouette_exact(
    spark: SparkSession, df: DataFrame, col: str = "embedding", cluster: str = "cluster", key: str = "path",
    block: int = 12_000,
) -> tuple[int, int, float | None]:
    """Exact mean silhouette by blocked all-pairs distance sums.

    A hash deals the points into blocks of about ``block`` rows.  Each pair of
    blocks meets once, in a group that emits for each of its points the distance
    sums per cluster -- never per pair.  So a point is sent once per block, and
    each distance is computed once.  The work is inherently quadratic;
    ``silhouette_sample_estimate`` is the scalable one.
    """
    counts = {r[cluster]: int(r["n"]) for r in df.groupBy(cluster).agg(F.count(F.lit(1)).alias("n")).collect()}
    n, k = sum(counts.values()), len(counts)
    if not (2 <= k <= n - 1):
        return n, k, None
    clusters = np.array(sorted(counts))
    blocks = point_blocks(n, block)
    pairs = _in_pairs(df.select(key, cluster, col), key, blocks)

    def fn(pair: pd.DataFrame) -> pd.DataFrame:
        sums = _pair_sums(pair, col, cluster, clusters)
        return pd.DataFrame({key: np.repeat(pair[key].to_numpy(), k), "_to": np.tile(clusters, len(pair)), "_sum": sums.ravel()})

    schema = T.StructType([T.StructField(key, T.StringType()), T.StructField("_to", df.schema[cluster].dataType),
                           T.StructField("_sum", T.DoubleType())])
    sums = pairs.groupBy("_left", "_right").applyInPandas(fn, schema).groupBy(key, "_to").agg(F.sum("_sum").alias("_sum"))
    return n, k, _silhouette_from_sums(spark, df, sums, counts, key, cluster, exclude_self=True)


def _silhouette_from_sums(spark, df, sums, counts, key, cluster, exclude_self: bool) -> float:
    size = spark.createDataFrame([(c, int(v)) for c, v in counts.items()],
                                 T.StructType([T.StructField("_to", df.schema[cluster].dataType), T.StructField("_size", T.LongType())]))
    per = sums.join(F.broadcast(size), on="_to").join(df.select(key, cluster), on=key)
    own = F.col("_to") == F.col(cluster)
    mean_d = F.when(own, F.col("_sum") / F.greatest(F.col("_size") - 1, F.lit(1))).otherwise(F.col("_sum") / F.col("_size"))
    scored = per.groupBy(key).agg(
        F.max(F.when(own, mean_d)).alias("a"),
        F.min(F.when(~own, mean_d)).alias("b"),
        F.max(F.when(own, F.col("_size"))).alias("own_size"),
    )
    s = F.when(F.col("own_size") <= 1, F.lit(0.0)).otherwise(
        F.when(F.greatest("a", "b") > 0, (F.col("b") - F.col("a")) / F.greatest("a", "b")).otherwise(F.lit(0.0))
    )
    return float(scored.agg(F.avg(s)).first()[0])


def silhouette_sample_estimate(
    spark: SparkSession, df: DataFrame, col: str = "embedding", cluster: str = "cluster", key: str = "path",
    per_cluster: int = 512, seed: int = 42,
) -> tuple[int, int, float | None]:
    """Silhouette with mean distances taken to a seeded sample of each cluster.

    Each cluster contributes at most ``per_cluster`` reference points (the
    first by a seeded hash), so the broadcast reference set is bounded by
    clusters x per_cluster x width, its size checked before broadcasting.
    Clusters no larger than the sample are used whole, so their means are
    exact.  Every point is scored; n and k are exact.
    """
    counts = {r[cluster]: int(r["n"]) for r in df.groupBy(cluster).agg(F.count(F.lit(1)).alias("n")).collect()}
    n, k = sum(counts.values()), len(counts)
    if not (2 <= k <= n - 1):
        return n, k, None
    keyed = df.withColumn("_key", hash_order_key(seed, key))
    ranked = rank_within_groups(keyed, [cluster], "_key", key, "_rank")
    refs = ranked.where(F.col("_rank") < per_cluster).select(key, cluster, col).collect()
    width = len(refs[0][col]) if refs else 0
    budget = 512 * 1024 * 1024
    if len(refs) * max(width, 1) * 8 > budget:
        raise ValueError("reference sample too large to broadcast; lower per_cluster")
    ref_keys = [r[key] for r in refs]
    ref_vec = np.array([r[col] for r in refs], dtype=np.float64)
    ref_cl = np.array([r[cluster] for r in refs])
    clusters = np.array(sorted(counts))
    bc = spark.sparkContext.broadcast((ref_keys, ref_vec, ref_cl, clusters))

    def fn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rk, rv, rc, cl = bc.value
        index = {p: i for i, p in enumerate(rk)}
        ref_counts = np.array([(rc == c).sum() for c in cl], dtype=np.float64)
        # A piece is compared with all reference points at once.
        for b in pieces(batches):
            lv = np.stack([np.asarray(v) for v in b[col]])
            sums = _distance_sums(lv, rv, rc, cl)
            a_list, b_list = [], []
            for i, (p, c) in enumerate(zip(b[key], b[cluster])):
                own = int(np.where(cl == c)[0][0])
                cnt = ref_counts.copy()
                if p in index:
                    cnt[own] -= 1
                means = np.where(cnt > 0, sums[i] / np.maximum(cnt, 1), np.inf)
                a = means[own] if cnt[own] > 0 else None
                other = np.delete(means, own)
                a_list.append(a)
                b_list.append(float(other.min()) if other.size else None)
            yield pd.DataFrame({key: b[key], cluster: b[cluster], "a": a_list, "b": b_list})

    schema = T.StructType([T.StructField(key, T.StringType()), df.schema[cluster],
                           T.StructField("a", T.DoubleType()), T.StructField("b", T.DoubleType())])
    sizes = spark.createDataFrame([(c, int(v)) for c, v in counts.items()],
                                  T.StructType([df.schema[cluster], T.StructField("_size", T.LongType())]))
    scored = df.select(key, cluster, col).mapInPandas(fn, schema).join(F.broadcast(sizes), on=cluster)
    s = F.when((F.col("_size") <= 1) | F.col("a").isNull(), F.lit(0.0)).otherwise(
        F.when(F.greatest("a", "b") > 0, (F.col("b") - F.col("a")) / F.greatest("a", "b")).otherwise(F.lit(0.0))
    )
    return n, k, float(scored.agg(F.avg(s)).first()[0])


# ------------------------------------------------- scores of many clusterings

def standardize_each(df: DataFrame, group: str, col: str = "embedding") -> DataFrame:
    """As :func:`standardize`, with the means and deviations of each row's own ``group``."""
    summary = Summarizer.metrics("mean", "variance", "count").summary(array_to_vector(F.col(col)))
    models = {r[group]: _standardizer(r.s) for r in df.groupBy(group).agg(summary.alias("s")).collect()}

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def scaled(of: pd.Series, vectors: pd.Series) -> pd.Series:
        if not len(of):
            return vectors
        mean, std = (np.stack([getattr(models[g], name) for g in of]) for name in ("mean", "std"))
        return pd.Series(list(np.where(std > 0, (np.stack(vectors.to_numpy()) - mean) / np.where(std > 0, std, 1.0), 0.0)))

    return df.withColumn(col, scaled(group, col))


def silhouette_of_each(
    points: DataFrame, group: str, stats: dict[int, tuple[list, ClusterStats]], col: str = "embedding", cluster: str = "cluster", key: str = "path",
    block: int = 24_000,
) -> dict[int, float]:
    """Exact mean silhouette of every ``group`` that has one, as :func:`silhouette_exact`, all in one job."""
    stats = {g: (ids, s) for g, (ids, s) in stats.items() if 2 <= s.k <= s.n - 1}
    if not stats:
        return {}
    clusters = np.array(sorted({c for ids, _ in stats.values() for c in ids}))
    # Few groups are cut into more blocks, so that all cores have work.
    blocks = point_blocks(max(s.n for _, s in stats.values()), block, math.ceil(math.sqrt(72 / len(stats))))
    names = [f"_sum{i}" for i in range(len(clusters))]

    def fn(pair: pd.DataFrame) -> pd.DataFrame:
        return pair[[group, key, cluster]].assign(**dict(zip(names, _pair_sums(pair, col, cluster, clusters).T)))

    keys = [group, key, cluster]
    schema = T.StructType([*(points.schema[c] for c in keys), *(T.StructField(c, T.DoubleType()) for c in names)])
    pairs = _in_pairs(points.where(F.col(group).isin(list(stats))).select(*keys, col), key, blocks)
    tasks = min(1000, len(stats) * blocks * (blocks + 1) // 2)
    sums = pairs.repartition(tasks, group, "_left", "_right").groupBy(group, "_left", "_right").applyInPandas(fn, schema).groupBy(*keys).agg(
        *[F.sum(c).alias(c) for c in names])
    sizes = [(g, *(int(dict(zip(ids, s.sizes)).get(c, 0)) for c in clusters)) for g, (ids, s) in stats.items()]
    size = points.sparkSession.createDataFrame(sizes, T.StructType([
        points.schema[group], *(T.StructField(f"_size{i}", T.LongType()) for i in range(len(clusters)))]))
    a, b, nothing = F.lit(0.0), [], F.lit(None).cast("double")
    for i, c in enumerate(clusters.tolist()):
        own, n = F.col(cluster) == c, F.col(f"_size{i}")
        # Without another point in its cluster a point counts as 0.
        a = F.when(own, F.when(n > 1, F.col(names[i]) / (n - 1))).otherwise(a)
        b.append(F.when(~own & (n > 0), F.col(names[i]) / n))
    rows = sums.join(F.broadcast(size), group).select(group, a.alias("a"), F.least(nothing, *b).alias("b"))
    value = F.when(F.col("a").isNotNull() & (F.greatest("a", "b") > 0), (F.col("b") - F.col("a")) / F.greatest("a", "b")).otherwise(0.0)
    return {r[group]: r.s for r in rows.groupBy(group).agg(F.avg(value).alias("s")).collect()}


def stats_of_each(df: DataFrame, group: str, col: str = "embedding", cluster: str = "cluster") -> dict[int, tuple[list, ClusterStats]]:
    """The clusters of every ``group`` and their :class:`ClusterStats`."""
    summary = Summarizer.metrics("mean", "count", "normL2").summary(array_to_vector(F.col(col)))
    found: dict[int, list] = {}
    for r in df.groupBy(group, cluster).agg(summary.alias("s")).orderBy(group, cluster).collect():
        found.setdefault(r[group], []).append(r)
    return {g: ([r[cluster] for r in rows], ClusterStats(
        np.array([r.s["count"] for r in rows], dtype=np.float64), np.stack([r.s["mean"].toArray() for r in rows]),
        np.array([float(np.sum(r.s["normL2"].toArray() ** 2)) for r in rows]))) for g, rows in found.items()}


def centre_distances(
    df: DataFrame, group: str, stats: dict[int, tuple[list, ClusterStats]], known: dict[int, tuple[list, ClusterStats]],
    col: str = "embedding", cluster: str = "cluster",
) -> DataFrame:
    """Per row its distance ``d`` to the centre of its own cluster, and whether the nearest ``known`` centre of its group is its own.

    Ties go to the smallest cluster; ``hit`` is null where a group has no known centres.
    """
    def fn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in pieces(batches):
            for g, rows in b.groupby(group):
                x, own = np.stack(rows[col].to_numpy()), rows[cluster].to_numpy()
                ids, centres = stats[g][0], stats[g][1].centroids
                out = rows.drop(columns=col).assign(d=np.linalg.norm(x - centres[np.searchsorted(ids, own)], axis=1), hit=None)
                if g in known:
                    ids, centres = known[g][0], known[g][1].centroids
                    out["hit"] = np.array(ids)[np.linalg.norm(x[:, None, :] - centres[None], axis=2).argmin(axis=1)] == own
                yield out

    schema = T.StructType([*(f for f in df.schema if f.name != col), T.StructField("d", T.DoubleType()), T.StructField("hit", T.BooleanType())])
    return df.select(*[f.name for f in schema if f.name in df.columns], col).mapInPandas(fn, schema)


# ----------------------------------------------------------------------- PCA

def pca_variance(df: DataFrame, k: int = 50, col: str = "embedding") -> tuple[DataFrame, dict[str, np.ndarray]]:
    """Explained variance of the top-k principal components (sample covariance).

    MLlib computes the covariance distributedly (width x width) and the
    eigen-decomposition on the driver.  The mean and components, returned as
    well, project new rows.
    """
    vectors = df.select(array_to_vector(F.col(col)).alias("features"))
    width = len(df.select(col).first()[0])
    kk = min(k, width)
    model = PCA(k=kk, inputCol="features", outputCol="pca").fit(vectors)
    stats = vectors.select(Summarizer.metrics("mean", "variance").summary(F.col("features")).alias("s")).first()
    total = float(np.sum(stats.s["variance"].toArray()))
    ratios = model.explainedVariance.toArray()
    rows = []
    cum = 0.0
    for i, r in enumerate(ratios):
        cum += float(r)
        rows.append((i + 1, float(r) * total, float(r), cum))
    spark = df.sparkSession
    out = spark.createDataFrame(rows, "component int, variance double, ratio double, cumulative double")
    return out, {"mean": stats.s["mean"].toArray(), "components": model.pc.toArray()}


def project_pca(df: DataFrame, model: dict[str, np.ndarray], col: str = "embedding", out_col: str = "reduced") -> DataFrame:
    """Centre rows by the fitted mean and project them onto the components."""
    mean, components = model["mean"], model["components"]

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def reduce(vectors: pd.Series) -> pd.Series:
        return pd.Series(list((np.stack(vectors.to_numpy()) - mean) @ components)) if len(vectors) else vectors

    return df.withColumn(out_col, reduce(col))
