"""The corpus pipeline on small and odd tables."""

from __future__ import annotations

import os

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from leafline.llm import byte_pairs


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_stages_keep_columns_and_rows(spark, request, tables):
    folder = request.getfixturevalue(tables)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    rows = docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = spark.createDataFrame(stage(spark, docs, folder).collect(), docs.schema)
        assert 0 < kept.count() <= rows
        docs, rows = kept, kept.count()
    assert corpus_pipeline.STAGES[-1][1](spark, docs, folder).count() == rows


def test_an_empty_table_stays_empty(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf0001).count() == 0


def test_run_takes_out_what_each_stage_is_for(spark, sf001, scratch):
    """Every stage has a planted document of its own; clean documents come through whole."""
    tables = {name: spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("documents", "labels", "benchmark")}
    good = tables["documents"].join(tables["labels"].where("quality = 1 AND toxic = 0"), "doc_id", "left_semi")
    clean = [r.text for r in good.where("lang = 'en' AND length(text) BETWEEN 2500 AND 4000").orderBy("doc_id").limit(4).collect()]
    item = tables["benchmark"].orderBy("item_id").first().text
    words = clean[1].split()
    planted = {  # made up for the test; numbers above those of the table
        900_000_001: " ".join(reversed(words)),
        900_000_002: " ".join(reversed(words)),  # an exact copy
        900_000_003: " ".join([*reversed(words), "ending"]),  # a near copy
        900_000_004: " ".join(clean[2].split()[::-1][:200]) + " " + item,  # holds a benchmark item
        900_000_005: " ".join(clean[3].split()[::-1]) + " password: hunter2222",
        900_000_006: "BUY!! NOW$$$ CHEAP*** " * 150,
    }
    added = spark.createDataFrame([(i, t, "en", "src0", len(t)) for i, t in planted.items()], "doc_id long, text string, lang string, source string, n_chars long")
    columns = tables["documents"].columns
    tables["documents"].unionByName(added.select(*[F.col(c).cast(tables["documents"].schema[c].dataType) for c in columns])).write.parquet(f"{scratch}/documents.parquet")
    for name in ("labels", "benchmark"):
        tables[name].write.parquet(f"{scratch}/{name}.parquet")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    found = corpus_pipeline.run(spark, scratch).where("doc_id > 900000000")
    texts = {r.doc_id: r.decoded for r in byte_pairs.decode_ids(found, tokenizer).collect()}
    assert texts == {900_000_001: planted[900_000_001], 900_000_005: planted[900_000_005].replace("password: hunter2222", "[secret]")}
