"""Farm documents and crop-selection changes against SQL checks and examples."""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import assert_same_rows, duck
from leafline.operators import farms
from leafline.plans import farms as plans
from leafline.plans import recommender


@pytest.mark.parametrize("fn,sql", [
    (plans.new_farm_documents, plans.INIT_FARM_STATE_SQL),
    (plans.crop_selection_changes, plans.SELECTION_CHANGES_SQL),
    (recommender.published_predictions, plans.UPSERT_AI_OUTPUT_SQL),
    (plans.synced_farm_state, plans.FARM_STATE_SYNC_SQL),
])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, fn, sql):
    tables = request.getfixturevalue(which)
    assert_same_rows(fn(spark, tables), duck(sql, tables))


def test_change_example(spark):
    t0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    crops = ["rice", "rice", None, "rice", "maize", "", "maize", "rice"]
    rows = [(1, t0 + dt.timedelta(hours=7 * i), i, c, 1) for i, c in enumerate(crops)]
    df = spark.createDataFrame(rows, "farm_id long, ts timestamp, seq long, selected_crop string, client int")
    out = [r.selected_crop for r in farms.selection_changes(df).orderBy("seq").collect()]
    assert out == ["rice", "maize", "rice"]
    aba = spark.createDataFrame([(2, t0 + dt.timedelta(days=i), i, c, 1) for i, c in enumerate("ABA")],
                                "farm_id long, ts timestamp, seq long, selected_crop string, client int")
    assert farms.selection_changes(aba).count() == 3


def test_state_written_twice_stays_the_same(spark, sf001, scratch):
    first = plans.new_farm_documents(spark, sf001, scratch)
    assert first.count() > 0
    assert plans.new_farm_documents(spark, sf001, scratch).count() == 0
    assert spark.read.parquet(scratch + "/documents").count() == first.count()
    records = recommender.published_predictions(spark, sf001, scratch).collect()
    assert sorted(recommender.published_predictions(spark, sf001, scratch).collect()) == sorted(records)
    stored = spark.read.parquet(scratch + "/ai_output").where("status = 'ok'").first()
    assert stored.ai_output.suggested_conditions.ph is not None
