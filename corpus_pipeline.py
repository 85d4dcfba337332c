"""Prepare a training corpus from raw documents, stage by stage.

Every stage works on all that its predecessor kept; results are written as
Parquet in the cluster's shared folder and read again, so a lost executor costs
no earlier stage.  The last stage returns token ids.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leafline.llm import byte_pairs, contamination, credentials, near_duplicates, passage_quality
from leafline.llm.common import read_corpus
from leafline.session import job_folder


def drop_poor_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents whose passages score at least one half in quality.

    The classifier learns from the labelled documents of the corpus, without
    those held out to measure it.
    """
    labels = read_corpus(spark, tables_dir, "labels").filter(~passage_quality.is_held_out())
    model = passage_quality.fit_quality(read_corpus(spark, tables_dir, "documents"), labels)
    return passage_quality.score_quality(docs, model, out="_score").filter("_score >= 0.5").drop("_score")


def keep_one_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies; repeated rows stay once.

    Rows without an id cannot be told apart and are kept.
    """
    classes = near_duplicates.near_duplicates(docs)
    copies = classes.filter("class_id != doc_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of which benchmark items cover a twentieth or more of the words."""
    found = contamination.find_items(docs, read_corpus(spark, tables_dir, "benchmark"), out="_found")
    return found.filter(~contamination.is_contaminated("_found")).drop("_found")


def hide_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace credentials inside texts by a mark; all documents stay."""
    hidden = credentials.redact(credentials.find_secrets(docs, out="_secrets"), secrets="_secrets").drop("_secrets")
    return hidden.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else hidden


def to_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode every text; returns the documents' columns without the text, and token_ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return byte_pairs.encode_texts(docs, tokenizer).drop("text")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", drop_poor_texts),
    ("near duplicates", keep_one_copy),
    ("benchmark decontamination", drop_benchmark_copies),
    ("secret scan", hide_secrets),
    ("token encoding", to_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs, folder = read_corpus(spark, tables_dir, "documents"), job_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
