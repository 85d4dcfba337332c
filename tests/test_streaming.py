"""The selection stream equals the batch job: several micro-batches, late rows, a restart and repeated input."""

from __future__ import annotations

from conftest import assert_same_rows
from leafline.operators import farms
from leafline.sources.tables import read_table
from leafline.streaming import selections


def _same(got, expected):
    assert_same_rows(got.select(*expected.columns), [r.asDict() for r in expected.collect()], expected.columns)


def test_selection_stream_equals_batch(spark, sf001, scratch):
    table = read_table(spark, sf001, "crop_selections")
    out, source = f"{scratch}/out", f"{scratch}/source"
    # Rows shuffled over the files: most come late.  The second run starts from the first one's checkpoint.
    for half in table.randomSplit([0.5, 0.5], seed=3):
        half.repartition(2).write.mode("append").parquet(source)
        selections.start_selection_changes(spark, source, out, max_files=1).awaitTermination()
    expected = farms.selection_changes(table)
    _same(selections.changes_table(spark, out), expected)
    _same(selections.published_table(spark, out), farms.last_change(expected))
    table.limit(50).write.mode("append").parquet(source)
    selections.start_selection_changes(spark, source, out).awaitTermination()
    _same(selections.changes_table(spark, out), expected)
