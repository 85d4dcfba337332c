"""Comma-separated text that keeps every value: quotes doubled, line breaks and outer spaces kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FORMAT = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_csv(df: DataFrame, folder: str, rows_per_file: int = 1_000_000) -> None:
    """Write a new folder of CSV files; null becomes an empty field.

    A file whose texts may hold line breaks is read by one task, hence the
    bound on its rows.
    """
    df.write.options(**_FORMAT, emptyValue="", maxRecordsPerFile=rows_per_file).csv(folder)


def _text(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.options(**_FORMAT, multiLine=True, inferSchema=False).csv(folder)


def profile_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Type and content of each column of a CSV folder, judged by the text of all its rows.

    A column is ``integer`` or ``double`` if all its fields are such numbers,
    else ``string``; empty fields and NaN are missing.  White space makes a
    field text.  Equal fields are put together before they are looked at.
    """
    text = _text(spark, folder)
    fields = F.posexplode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("field")) for c in text.columns]))
    distinct = text.select(fields.alias("position", "f")).groupBy("position", "f.column_name", "f.field").agg(F.count(F.lit(1)).alias("n"))
    missing = F.coalesce(F.col("field").isin("", "NaN"), F.lit(True))
    known = distinct.withColumn("missing", F.when(missing, F.col("n")).otherwise(0)).withColumn("field", F.when(~missing, F.col("field")))
    whole, number = (F.col("field").rlike(pattern) for pattern in (r"\A[+-]?[0-9]+\z", r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"))
    value = F.when(number, F.col("field").try_cast("double"))
    # Whole numbers are told apart by their digits, as doubles would merge very large ones.
    digits = F.when(whole, F.regexp_replace(F.regexp_replace("field", r"\A\+", ""), r"\A(-?)0+(?=[0-9])", "$1"))
    digits = F.when(digits == "-0", "0").otherwise(digits)
    found = known.groupBy("position", "column_name").agg(
        F.sum("missing").alias("missing"), F.count("field").alias("texts"), F.count_if(whole).alias("whole"), F.count_if(number).alias("numbers"),
        F.count_distinct(digits).alias("integers"), F.count_distinct(value).alias("values"), F.min(value).alias("low"), F.max(value).alias("high"))
    kind = F.when(F.col("texts") == 0, "string").when(F.col("whole") == F.col("texts"), "integer").when(
        F.col("numbers") == F.col("texts"), "double").otherwise("string")
    numeric = F.col("type") != "string"
    return found.withColumn("type", kind).select(
        "column_name", "position", "type", "missing",
        F.when(F.col("type") == "integer", F.col("integers")).when(numeric, F.col("values")).otherwise(F.col("texts")).alias("distinct_values"),
        F.when(numeric, F.col("low")).alias("min"), F.when(numeric, F.col("high")).alias("max"))


def read_csv(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Read the schema's columns, found by header name in any order; empty fields become null."""
    text = _text(spark, folder)
    return text.select(*[F.when(F.col(f"`{f.name}`") != "", F.col(f"`{f.name}`")).cast(f.dataType).alias(f.name) for f in schema])
