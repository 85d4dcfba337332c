"""Cluster scores and embedding jobs against brute force and hand examples."""

from __future__ import annotations

import math

import numpy as np
import pytest

from leafline.operators import clustering
from leafline.sources.tables import read_table


def _points(spark, rows):
    return spark.createDataFrame([(f"p{i:03d}", [float(x) for x in v], c) for i, (v, c) in enumerate(rows)],
                                 "path string, embedding array<double>, cluster int")


def _brute(points, labels):
    n = len(points)
    ks = sorted(set(labels))
    d = np.sqrt(((points[:, None, :] - points[None, :, :]) ** 2).sum(-1))
    scores = []
    for i in range(n):
        own = [j for j in range(n) if labels[j] == labels[i] and j != i]
        if not own:
            scores.append(0.0)
            continue
        a = d[i, own].mean()
        b = min(d[i, [j for j in range(n) if labels[j] == c]].mean() for c in ks if c != labels[i])
        scores.append((b - a) / max(a, b))
    return float(np.mean(scores))


def test_one_dimensional_examples(spark):
    pts = _points(spark, [([0], 0), ([2], 0), ([10], 1), ([12], 1)])
    n, k, s = clustering.silhouette_exact(spark, pts, block=3)
    assert (n, k) == (4, 2) and s == pytest.approx(0.797980, abs=1e-6)
    ids, stats = clustering.cluster_stats(pts)
    assert clustering.calinski_harabasz(stats) == pytest.approx(50.0)
    spread = clustering.mean_distance_to_centroid(spark, pts, ids, stats)
    assert clustering.davies_bouldin(spread, ids, stats) == pytest.approx(0.2)
    _, _, est = clustering.silhouette_sample_estimate(spark, pts)
    assert est == pytest.approx(0.797980, abs=1e-6)


def test_silhouette_matches_brute_force_with_singleton(spark):
    rng = np.random.default_rng(3)
    vecs = rng.normal(size=(37, 5))
    labels = [i % 4 for i in range(36)] + [9]
    pts = _points(spark, list(zip(vecs.tolist(), labels)))
    _, _, exact = clustering.silhouette_exact(spark, pts, block=8)
    assert exact == pytest.approx(_brute(vecs, labels), abs=1e-9)
    _, _, est = clustering.silhouette_sample_estimate(spark, pts, per_cluster=6)
    assert abs(est - exact) < 0.1


def test_single_cluster_is_null(spark):
    pts = _points(spark, [([0], 0), ([1], 0)])
    assert clustering.silhouette_exact(spark, pts)[2] is None


def test_standardize_population_deviation(spark):
    df = spark.createDataFrame([("a", [1.0, 5.0]), ("b", [3.0, 5.0])], "path string, embedding array<double>")
    out = {r.path: r.embedding for r in clustering.standardize(df, clustering.fit_standardizer(df)).collect()}
    assert out["a"] == [-1.0, 0.0] and out["b"] == [1.0, 0.0]


def test_cluster_sizes_follow_from_the_assignments(spark):
    rows = spark.createDataFrame([(str(i), 0 if i < 1 else 1) for i in range(32)], "path string, cluster_id int")
    got = {r.cluster_id: (r.image_count, r.percentage) for r in clustering.cluster_distribution(rows).collect()}
    assert got == {0: (1, 3.12), 1: (31, 96.88)}


def test_exact_silhouette_sends_each_point_to_few_blocks(spark):
    assert clustering.point_blocks(90_000) == clustering.point_blocks(900) == 8 and clustering.point_blocks(240_000) == 20
    rng = np.random.default_rng(5)
    points, cluster = rng.normal(size=(90, 3)), rng.integers(0, 3, 90)
    apart = np.linalg.norm(points[:, None] - points[None], axis=2)
    scores = []
    for i in range(90):
        means = [apart[i, cluster == c].sum() / ((cluster == c).sum() - (c == cluster[i])) for c in range(3)]
        own, other = means[cluster[i]], min(m for c, m in enumerate(means) if c != cluster[i])
        scores.append((other - own) / max(own, other))
    rows = spark.createDataFrame([(str(i), int(c), p.tolist()) for i, (c, p) in enumerate(zip(cluster, points))], "path string, cluster int, embedding array<double>")
    for block in (7, 12_000):
        assert clustering.silhouette_exact(spark, rows, block=block) == (90, 3, pytest.approx(np.mean(scores), abs=1e-6))


def test_vectors_of_several_pieces_stay_whole_and_in_order(spark):
    values = np.arange(1201.0)
    points = _points(spark, [([v, 5.0], 0) for v in values]).coalesce(1)
    model = clustering.fit_standardizer(points)
    scaled = clustering.assign_clusters(clustering.standardize(points, model), np.array([[-1.0, 0.0], [1.0, 0.0]])).collect()
    expected = (values - values.mean()) / values.std()
    np.testing.assert_allclose([r.embedding for r in scaled], np.stack([expected, 0 * expected], axis=1), atol=1e-12)
    assert [r.cluster for r in scaled] == [int(v > 600) for v in values]
