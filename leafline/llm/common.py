"""Session and table helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leafline.session import checkpoint_root

# Rows per Arrow batch: texts may be long, so a worker holds few of them at a time.
TEXT_BATCH_ROWS = 512


def read_corpus(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of the corpus."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def small_text_batches(spark: SparkSession) -> None:
    """Send texts to Python workers in batches of at most 512 rows.

    Lowers the session's ``spark.sql.execution.arrow.maxRecordsPerBatch`` if it
    is larger; the setting is read when a plan runs, so it stays in place.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key, "10000")) <= TEXT_BATCH_ROWS:
        spark.conf.set(key, str(TEXT_BATCH_ROWS))


def saved(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` with a reliable checkpoint in the cluster's shared folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def text_or_empty(column: str) -> Column:
    """The column as text, null read as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))
