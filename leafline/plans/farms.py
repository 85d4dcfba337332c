"""Farm-state jobs: default documents, selection changes and published predictions."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from leafline.functions.vocab import CROPS
from leafline.operators import farms
from leafline.session import job_folder
from leafline.sources.tables import read_table


def new_farm_documents(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Append a default document for every farm that owns trays but has none; returns those appended.

    With the ``state_dir`` of an earlier run, its documents count as existing.
    """
    folder = f"{state_dir or job_folder(spark, 'farm_state')}/documents"
    docs = read_table(spark, tables_dir, "farm_docs")
    # An empty write makes the table where there is none yet.
    docs.limit(0).write.mode("append").parquet(folder)
    known = docs.unionByName(spark.read.schema(docs.schema).parquet(folder))
    run = f"{folder}-new/{uuid.uuid4().hex}"
    farms.missing_documents(read_table(spark, tables_dir, "trays"), known).write.parquet(run)
    new = spark.read.schema(docs.schema).parquet(run)
    new.write.mode("append").parquet(folder)
    return new


def crop_selection_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each farm's selections that are non-empty and differ from the last emitted crop."""
    return farms.selection_changes(read_table(spark, tables_dir, "crop_selections"))


def synced_farm_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every farm's document, created where missing, with its latest published crop."""
    return farms.sync_documents(
        read_table(spark, tables_dir, "trays"),
        read_table(spark, tables_dir, "farm_docs"),
        crop_selection_changes(spark, tables_dir),
    )


_CROPS_SQL = "[" + ", ".join(f"'{c}'" for c in CROPS) + "]"
_ZERO_SQL = "{'temperature': 0.0, 'humidity': 0.0, 'ph': 0.0, 'N': 0.0, 'P': 0.0, 'K': 0.0}"

INIT_FARM_STATE_SQL = f"""
SELECT DISTINCT t.farm_id, {_CROPS_SQL} AS available_crops, 'rice' AS selected_crop,
       {_ZERO_SQL} AS sensors,
       {{'predicted_crop': '', 'suggested_conditions': {_ZERO_SQL}}} AS ai_output
FROM trays t WHERE t.farm_id NOT IN (SELECT farm_id FROM farm_docs)
"""

_CHANGES_SQL = """
changes AS (
  SELECT farm_id, ts, seq, selected_crop FROM (
    SELECT *, LAG(selected_crop) OVER (PARTITION BY farm_id ORDER BY ts, seq) AS prev FROM (
      SELECT DISTINCT ON (farm_id, seq) farm_id, ts, seq, selected_crop FROM crop_selections
      WHERE selected_crop IS NOT NULL AND selected_crop <> ''))
  WHERE prev IS NULL OR prev <> selected_crop)
"""

SELECTION_CHANGES_SQL = f"WITH {_CHANGES_SQL} SELECT * FROM changes"

UPSERT_AI_OUTPUT_SQL = f"""
WITH {_CHANGES_SQL}
SELECT farm_id, selected_crop AS predicted_crop, ts AS updated_ts, seq AS updated_seq FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY farm_id ORDER BY ts DESC, seq DESC) AS rn FROM changes) WHERE rn = 1
"""

FARM_STATE_SYNC_SQL = f"""
WITH {_CHANGES_SQL},
last AS (SELECT farm_id, selected_crop AS crop FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY farm_id ORDER BY ts DESC, seq DESC) AS rn FROM changes) WHERE rn = 1),
farms AS (SELECT farm_id FROM trays UNION SELECT farm_id FROM farm_docs)
SELECT f.farm_id,
       CASE WHEN d.farm_id IS NULL THEN {_CROPS_SQL} ELSE d.available_crops END AS available_crops,
       CASE WHEN d.farm_id IS NULL THEN 'rice' ELSE d.selected_crop END AS selected_crop,
       COALESCE(l.crop, CASE WHEN d.farm_id IS NULL THEN '' ELSE d.ai_output.predicted_crop END) AS predicted_crop,
       d.farm_id IS NULL AS is_new
FROM farms f LEFT JOIN farm_docs d ON f.farm_id = d.farm_id LEFT JOIN last l ON f.farm_id = l.farm_id
"""
