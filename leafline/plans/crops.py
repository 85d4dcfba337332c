"""Crop-table jobs: load, impute, encode, normalize, clip and split.

Each ``*_report`` style function takes a Spark session and the folder that
holds the farm tables and returns a DataFrame; the SQL constants beside them
state the same results in plain SQL over the raw tables and serve as
independent checks in the test suite.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leafline.functions.columns import nan_to_null
from leafline.functions.vocab import CROP_CATEGORICALS, CROP_LABEL, CROP_NUMERICS, SETPOINT_LIMITS
from leafline.operators import tabular
from leafline.session import job_folder
from leafline.sources.csv_files import profile_csv, read_csv, write_csv
from leafline.sources.tables import SCHEMAS, read_table


def load_crop_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The crop table with its declared schema; NaN becomes null, nothing else changes."""
    return tabular.nulls_for_nan(read_table(spark, tables_dir, "crop_samples"), [*CROP_NUMERICS])


LOAD_CROP_SAMPLES_SQL = """
SELECT sample_id,
       CASE WHEN isnan(N) THEN NULL ELSE N END AS N,
       CASE WHEN isnan(P) THEN NULL ELSE P END AS P,
       CASE WHEN isnan(K) THEN NULL ELSE K END AS K,
       CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS temperature,
       CASE WHEN isnan(humidity) THEN NULL ELSE humidity END AS humidity,
       CASE WHEN isnan(ph) THEN NULL ELSE ph END AS ph,
       CASE WHEN isnan(rainfall) THEN NULL ELSE rainfall END AS rainfall,
       soil_type, water_source_type, growth_stage, label
FROM crop_samples
"""


def crop_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numerics with nulls filled by the column mean over the whole table."""
    samples = load_crop_samples(spark, tables_dir)
    means = tabular.fit_means(samples, CROP_NUMERICS)
    return tabular.impute_mean(samples, means).select("sample_id", *CROP_NUMERICS)


def _mean_fill(c: str) -> str:
    v = f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"
    return f"COALESCE({v}, AVG({v}) OVER ()) AS {c}"


IMPUTE_MEAN_SQL = (
    "SELECT sample_id, " + ", ".join(_mean_fill(c) for c in CROP_NUMERICS) + " FROM crop_samples"
)


def crop_modes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categoricals with nulls filled by the most frequent value (ties: smallest)."""
    samples = read_table(spark, tables_dir, "crop_samples")
    modes = tabular.fit_modes(samples, CROP_CATEGORICALS)
    return tabular.impute_mode(samples, modes).select("sample_id", *CROP_CATEGORICALS)


def _mode_cte(c: str) -> str:
    return (
        f"mode_{c} AS (SELECT {c} AS v FROM crop_samples WHERE {c} IS NOT NULL "
        f"GROUP BY {c} ORDER BY COUNT(*) DESC, {c} ASC LIMIT 1)"
    )


_MODE_CTES = ", ".join(_mode_cte(c) for c in CROP_CATEGORICALS)
_MODE_FILLS = ", ".join(f"COALESCE({c}, (SELECT v FROM mode_{c})) AS {c}" for c in CROP_CATEGORICALS)
IMPUTE_MODE_SQL = f"WITH {_MODE_CTES} SELECT sample_id, {_MODE_FILLS} FROM crop_samples"
_IMPUTED = f"{_MODE_CTES}, imputed AS (SELECT sample_id, label, {_MODE_FILLS} FROM crop_samples)"


def _save_state(spark: SparkSession, state: str, folder: str) -> None:
    """Write a fitted state, one line of JSON, to a new folder."""
    spark.createDataFrame([(state,)], "state string").coalesce(1).write.text(folder)


def _imputed_categoricals(spark: SparkSession, tables_dir: str) -> DataFrame:
    samples = read_table(spark, tables_dir, "crop_samples")
    return tabular.impute_mode(samples, tabular.fit_modes(samples, CROP_CATEGORICALS))


def crop_codes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Codes 0..k-1 of the imputed categoricals and the label, by sorted value.

    The dictionaries are written to ``out_dir`` as JSON, to code new rows alike.
    """
    imputed = _imputed_categoricals(spark, tables_dir)
    cols = [*CROP_CATEGORICALS, CROP_LABEL]
    codes = tabular.fit_codes(imputed, cols)
    _save_state(spark, json.dumps(codes), out_dir or job_folder(spark, "crop_codes"))
    return tabular.encode_labels(spark, imputed, codes).select("sample_id", *[c + "_code" for c in cols])


ENCODE_LABELS_SQL = (
    f"WITH {_IMPUTED} SELECT sample_id, "
    + ", ".join(
        f"CAST(DENSE_RANK() OVER (ORDER BY {c}) - 1 AS INTEGER) AS {c}_code"
        for c in [*CROP_CATEGORICALS, CROP_LABEL]
    )
    + " FROM imputed"
)


def crop_category_dims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position and distinct count of each categorical after imputation."""
    return tabular.category_dims(spark, _imputed_categoricals(spark, tables_dir), CROP_CATEGORICALS)


CATEGORY_DIMS_SQL = f"WITH {_IMPUTED} " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {i} AS position, COUNT(DISTINCT {c}) AS cardinality FROM imputed"
    for i, c in enumerate(CROP_CATEGORICALS)
)


def crop_feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature array: categorical codes, then mean-imputed numerics; plus label code."""
    samples = load_crop_samples(spark, tables_dir)
    samples = tabular.impute_mean(samples, tabular.fit_means(samples, CROP_NUMERICS))
    samples = tabular.impute_mode(samples, tabular.fit_modes(samples, CROP_CATEGORICALS))
    cols = [*CROP_CATEGORICALS, CROP_LABEL]
    coded = tabular.encode_labels(spark, samples, tabular.fit_codes(samples, cols))
    feats = tabular.assemble_features(coded, [c + "_code" for c in CROP_CATEGORICALS], CROP_NUMERICS)
    return feats.select("sample_id", "features", "label_code")


def crop_quantile_scores(spark: SparkSession, tables_dir: str, approximate: bool = False, out_dir: str | None = None) -> DataFrame:
    """Each numeric mapped through its empirical CDF onto the normal scale.

    The knots are written to ``out_dir``; ``QuantileModel.from_json`` reads them back.
    """
    samples = load_crop_samples(spark, tables_dir)
    model = tabular.fit_quantiles(samples, CROP_NUMERICS, approximate=approximate)
    _save_state(spark, model.to_json(), out_dir or job_folder(spark, "crop_knots"))
    return tabular.quantile_normalize(samples, model).select("sample_id", *CROP_NUMERICS)


def crop_quantile_scores_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As ``crop_quantile_scores`` with approximate knots of bounded memory."""
    return crop_quantile_scores(spark, tables_dir, approximate=True)


def crop_quantile_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sample and numeric: value, its normal score, and the score mapped back."""
    samples = load_crop_samples(spark, tables_dir)
    model = tabular.fit_quantiles(samples, CROP_NUMERICS)
    long = samples.select(
        "sample_id",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in CROP_NUMERICS])).alias("kv"),
    ).select("sample_id", "kv.column_name", "kv.value").where(F.col("value").isNotNull())
    score = F.lit(None).cast("double")
    restored = F.lit(None).cast("double")
    for c in CROP_NUMERICS:
        knots = model.knots[c]
        is_c = F.col("column_name") == F.lit(c)
        score = F.when(is_c, tabular.quantile_score(F.col("value"), knots)).otherwise(score)
    scored = long.withColumn("score", score)
    for c in CROP_NUMERICS:
        is_c = F.col("column_name") == F.lit(c)
        restored = F.when(is_c, tabular.quantile_restore(F.col("score"), model.knots[c])).otherwise(restored)
    return scored.withColumn("restored", restored)


def crop_clipped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six growing variables clamped into their set-point limits."""
    return tabular.clip_to_limits(load_crop_samples(spark, tables_dir), SETPOINT_LIMITS, keep=["sample_id"])


def _clip_sql(c: str, lo: float, hi: float) -> str:
    v = f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"
    return f"CASE WHEN {v} IS NULL THEN NULL ELSE LEAST(GREATEST({v}, {lo}), {hi}) END AS {c}"


CLIP_TO_LIMITS_SQL = (
    "SELECT sample_id, " + ", ".join(_clip_sql(c, lo, hi) for c, (lo, hi) in SETPOINT_LIMITS.items())
    + " FROM crop_samples"
)


def crop_train_test_split(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Stratified 80/20 split: exactly ceil(0.2 n) test rows shared by label."""
    samples = read_table(spark, tables_dir, "crop_samples").select("sample_id", "label")
    return tabular.stratified_split(spark, samples, "label", "sample_id", 0.2, seed).select("sample_id", "label", "split")


def csv_exchange(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the crop table as CSV with a header line and load it back as typed columns."""
    out_dir = out_dir or job_folder(spark, "crop_csv")
    write_csv(read_table(spark, tables_dir, "crop_samples"), out_dir)
    table = read_csv(spark, out_dir, SCHEMAS["crop_samples"])
    return tabular.nulls_for_nan(table, CROP_NUMERICS)


def csv_profile(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the crop table as CSV and tell each column's type and content from the written text."""
    out_dir = out_dir or job_folder(spark, "crop_csv")
    write_csv(read_table(spark, tables_dir, "crop_samples"), out_dir)
    return profile_csv(spark, out_dir)


_PROFILED = [(f.name, T.StringType() == f.dataType, T.DoubleType() == f.dataType) for f in SCHEMAS["crop_samples"]]
PROFILE_CROP_CSV_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, {i} AS position, '{'string' if text else 'double' if real else 'integer'}' AS type, "
    f"COUNT(*) FILTER (v IS NULL) AS missing, COUNT(DISTINCT v) AS distinct_values, {'NULL, NULL' if text else 'CAST(MIN(v) AS DOUBLE), CAST(MAX(v) AS DOUBLE)'} "
    f"FROM (SELECT {f'CASE WHEN isnan({name}) THEN NULL ELSE {name} END' if real else name} AS v FROM crop_samples)"
    for i, (name, text, real) in enumerate(_PROFILED)).replace("NULL, NULL", "CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS max").replace(
    "CAST(MIN(v) AS DOUBLE), CAST(MAX(v) AS DOUBLE)", "CAST(MIN(v) AS DOUBLE) AS min, CAST(MAX(v) AS DOUBLE) AS max")
