"""Near duplicates in groups of very many short texts."""

from __future__ import annotations

from leafline.llm import near_duplicates


def test_many_short_copies_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", 90)
    # Eleven of each text's twelve shingles are common to all: any two are 11/13 alike.
    docs = spark.range(500).selectExpr("id AS doc_id", "concat('a b c d e f g h i j k l m n o ', id) AS text")
    rows = near_duplicates.near_duplicates(docs).collect()
    assert {r.class_id for r in rows} == {0} and {r.n_links for r in rows} == {499}
