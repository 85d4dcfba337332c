"""Crop-table preparation against SQL checks, brute force and hand examples."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck
from leafline.functions.normal import SCORE_LIMIT
from leafline.operators import tabular
from leafline.plans import crops


@pytest.mark.parametrize("fn,sql", [
    (crops.load_crop_samples, crops.LOAD_CROP_SAMPLES_SQL),
    (crops.crop_means, crops.IMPUTE_MEAN_SQL),
    (crops.crop_modes, crops.IMPUTE_MODE_SQL),
    (crops.crop_codes, crops.ENCODE_LABELS_SQL),
    (crops.crop_category_dims, crops.CATEGORY_DIMS_SQL),
    (crops.crop_clipped, crops.CLIP_TO_LIMITS_SQL),
])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, fn, sql):
    tables = request.getfixturevalue(which)
    assert_same_rows(fn(spark, tables), duck(sql, tables))


def test_mean_and_mode_examples(spark):
    df = spark.createDataFrame([(1, 1.0, "b"), (2, None, "a"), (3, 3.0, "b"), (4, float("nan"), "a"), (5, 2.0, None)],
                               "id long, x double, c string")
    means = tabular.fit_means(df, ["x"])
    assert means["x"] == pytest.approx(2.0)
    assert tabular.fit_modes(df, ["c"])["c"] == "a"
    out = tabular.impute_mode(tabular.impute_mean(df, means), {"c": "a"}).orderBy("id").collect()
    assert [r.x for r in out] == [1.0, 2.0, 3.0, 2.0, 2.0]
    assert out[4].c == "a"


def test_codes_sort_in_own_type(spark):
    df = spark.createDataFrame([(1, 10), (2, 2), (3, 10)], "id long, v int")
    codes = tabular.fit_codes(df, ["v"])
    out = tabular.encode_labels(spark, df, codes).orderBy("id").collect()
    assert [r.v_code for r in out] == [1, 0, 1]


def test_unseen_code_is_an_error(spark):
    df = spark.createDataFrame([(1, "a")], "id long, v string")
    with pytest.raises(Exception):
        tabular.encode_labels(spark, df, {"v": ["b"]}).collect()


def test_quantile_example(spark):
    df = spark.createDataFrame([(i, float(i)) for i in range(1, 6)], "id long, x double")
    model = tabular.fit_quantiles(df, ["x"])
    out = [r.x for r in tabular.quantile_normalize(df, model).orderBy("id").collect()]
    assert out == pytest.approx([-SCORE_LIMIT, -0.6744897501960817, 0.0, 0.6744897501960817, SCORE_LIMIT])


def _brute_force_scores(values: np.ndarray) -> np.ndarray:
    """Reference by definition: knots by linear order statistics, CDF by interpolation."""
    import statistics
    finite = np.sort(values[~np.isnan(values)])
    n = finite.size
    m = min(1000, n)
    probs = [i / (m - 1) for i in range(m)] if m > 1 else [0.0]
    knots = []
    steps = max(m - 1, 1)
    for i in range(m):
        lo, rem = divmod(i * (n - 1), steps)
        hi = min(lo + 1, n - 1)
        t = rem / steps
        knots.append(finite[lo] if finite[lo] == finite[hi] else finite[lo] + t * (finite[hi] - finite[lo]))
    nd = statistics.NormalDist()
    out = []
    for x in values:
        if np.isnan(x):
            out.append(np.nan)
            continue
        if x <= knots[0]:
            p = 0.0
        elif x >= knots[-1]:
            p = 1.0
        else:
            eq = [i for i, k in enumerate(knots) if k == x]
            if eq:
                p = (probs[eq[0]] + probs[eq[-1]]) / 2
            else:
                j = max(i for i, k in enumerate(knots) if k < x)
                p = probs[j] + (x - knots[j]) * (probs[j + 1] - probs[j]) / (knots[j + 1] - knots[j])
        z = -SCORE_LIMIT if p <= 0 else SCORE_LIMIT if p >= 1 else nd.inv_cdf(p)
        out.append(min(max(z, -SCORE_LIMIT), SCORE_LIMIT))
    return np.array(out)


def test_quantile_matches_brute_force(spark, sf001):
    got = crops.crop_quantile_scores(spark, sf001).toPandas().sort_values("sample_id")
    raw = crops.load_crop_samples(spark, sf001).toPandas().sort_values("sample_id")
    for c in ["N", "ph", "rainfall"]:
        expect = _brute_force_scores(raw[c].to_numpy(dtype=float, na_value=np.nan))
        np.testing.assert_allclose(got[c].to_numpy(dtype=float, na_value=np.nan), expect, atol=1e-9)


def test_quantile_with_ties_takes_middle(spark):
    rows = [(i, v) for i, v in enumerate([1.0, 2.0, 2.0, 2.0, 3.0, None])]
    df = spark.createDataFrame(rows, "id long, x double")
    model = tabular.fit_quantiles(df, ["x"])
    got = [r.x for r in tabular.quantile_normalize(df, model).orderBy("id").collect()]
    assert got[1] == pytest.approx(0.0) and got[5] is None


def test_approx_quantiles_within_tolerance(spark, sf001):
    from leafline.functions.normal import norm_cdf
    exact = crops.crop_quantile_scores(spark, sf001).toPandas().sort_values("sample_id")
    approx = crops.crop_quantile_scores_approx(spark, sf001).toPandas().sort_values("sample_id")
    for c in ["N", "P", "K", "temperature", "humidity", "ph", "rainfall"]:
        e = exact[c].to_numpy(dtype=float, na_value=np.nan)
        a = approx[c].to_numpy(dtype=float, na_value=np.nan)
        assert np.array_equal(np.isnan(e), np.isnan(a))
        ok = ~np.isnan(e)
        assert np.max(np.abs(norm_cdf(e[ok]) - norm_cdf(a[ok]))) <= 0.002


def test_roundtrip_law(spark, sf001):
    rt = crops.crop_quantile_roundtrip(spark, sf001).toPandas()
    raw = crops.load_crop_samples(spark, sf001).toPandas()
    for c, grp in rt.groupby("column_name"):
        lo, hi = raw[c].min(), raw[c].max()
        assert np.all(np.abs(grp.restored - grp.value) <= 1e-4 * (hi - lo) + 1e-12)
        assert grp.restored.between(lo, hi).all()
    assert len(rt) == int(raw[["N", "P", "K", "temperature", "humidity", "ph", "rainfall"]].notna().sum().sum())


def test_clip_example(spark):
    df = spark.createDataFrame([(1, 50.0, 4.0, None)], "sample_id long, temperature double, ph double, N double")
    out = tabular.clip_to_limits(df, {"temperature": (18, 35), "ph": (5.5, 7.5), "N": (20, 180)}, keep=["sample_id"]).first()
    assert (out.temperature, out.ph, out.N) == (35, 5.5, None)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_stratified_split_quotas(spark, request, which):
    tables = request.getfixturevalue(which)
    out = crops.crop_train_test_split(spark, tables).toPandas()
    n = len(out)
    t = math.ceil(0.2 * n)
    assert (out.split == "test").sum() == t
    counts = out.groupby("label").size()
    floors = {k: (t * c) // n for k, c in counts.items()}
    tests = out[out.split == "test"].groupby("label").size().reindex(counts.index, fill_value=0)
    for k in counts.index:
        assert tests[k] - floors[k] in (0, 1)
    assert out.sample_id.is_unique


def test_split_is_partitioning_independent(spark, sf001):
    a = crops.crop_train_test_split(spark, sf001).toPandas().sort_values("sample_id").reset_index(drop=True)
    df = crops.read_table(spark, sf001, "crop_samples").select("sample_id", "label").repartition(7)
    b = tabular.stratified_split(spark, df, "label", "sample_id").toPandas().sort_values("sample_id").reset_index(drop=True)
    pd.testing.assert_series_equal(a.split, b.split)


def test_feature_vectors(spark, sf001):
    fv = crops.crop_feature_vectors(spark, sf001).toPandas()
    assert all(len(f) == 10 for f in fv.features)
    assert fv.sample_id.is_unique
    assert not any(np.isnan(np.array(list(fv.features))).ravel())
