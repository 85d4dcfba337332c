"""Crop periods, reviewed diagnoses, CSV exchange, saved crop models and the balanced leaf dataset."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

from conftest import assert_same_rows, duck
from leafline.functions.vocab import CROP_NUMERICS, SETPOINT_LIMITS
from leafline.operators import sensors as sensor_ops
from leafline.plans import crops, health, recommender, sensors
from leafline.sources.csv_files import read_csv, write_csv
from leafline.sources.tables import SCHEMAS, read_table


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_crop_periods(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_same_rows(sensors.crop_period_conditions(spark, folder), duck(sensors.CROP_PERIOD_CONDITIONS_SQL, folder))


def test_reviewed_diagnoses(spark, sf0001):
    got = health.fused_diagnosis_accuracy(spark, sf0001).toPandas()
    assert (got.camera_correct <= got.frames).all() and (got.diagnosis_correct <= got.frames).all()
    camera = got[got.source == "camera"]
    assert (camera.camera_correct == camera.diagnosis_correct).all()
    accuracy = health.frame_accuracy(spark, sf0001).toPandas()
    assert got.camera_correct.sum() == accuracy.correct.sum()
    assert got[got.source.isin(["camera", "fused"])].frames.sum() == accuracy.total.sum()


def test_csv_keeps_every_text(spark, scratch):
    texts = ["a,b", 'say "x"', "\\", 'end\\"', " outer ", "two\nlines", "two\r\nlines", "Ünï", "NULL", "#", None, ""]
    rows = [(i, 0.1 + i, *[None] * 6, t, None, 1, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, SCHEMAS["crop_samples"])
    write_csv(df, os.path.join(scratch, "csv"))
    back = {r.sample_id: r for r in read_csv(spark, os.path.join(scratch, "csv"), SCHEMAS["crop_samples"]).collect()}
    assert [back[i].soil_type for i in range(len(texts))] == [t or None for t in texts]
    assert [back[i].N for i in range(len(texts))] == [0.1 + i for i in range(len(texts))]


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_crop_csv_exchange(spark, request, tables, scratch):
    folder = request.getfixturevalue(tables)
    got = crops.csv_exchange(spark, folder, os.path.join(scratch, "csv"))
    expected = crops.load_crop_samples(spark, folder)
    assert_same_rows(got, [r.asDict() | {c: r[c] or None for c in ("soil_type", "label")} for r in expected.collect()])


def test_setpoints_of_saved_models(spark, sf0001):
    """The search must end where one written out by single numbers ends."""
    model = read_table(spark, sf0001, "crop_models").orderBy("model_id").first()

    def probability(x, c):
        h = [1 / (1 + math.exp(-(model.hidden_bias[j] + sum(model.hidden_weights[10 * j + i] * x[i] for i in range(10))))) for j in range(21)]
        z = [model.output_bias[k] + sum(model.output_weights[21 * k + j] * h[j] for j in range(21)) for k in range(22)]
        top = max(z)
        return math.exp(z[c] - top) / sum(math.exp(v - top) for v in z)

    got = recommender.setpoints_of_saved_models(spark, sf0001).where(f"model_id = {model.model_id}").toPandas().set_index("crop")
    assert list(got.index) == list(model.crops)
    crop, x, m, v = 5, list(model.start), [0.0] * 10, [0.0] * 10
    for t in range(1, 101):
        slope = []
        for i in range(3, 10):
            up, down = list(x), list(x)
            up[i] += 1e-5
            down[i] -= 1e-5
            slope.append(-(probability(up, crop) - probability(down, crop)) / 2e-5)
        for i, g in zip(range(3, 10), slope):
            m[i], v[i] = 0.9 * m[i] + 0.1 * g, 0.999 * v[i] + 0.001 * g * g
            x[i] = min(3, max(-3, x[i] - 0.1 * (m[i] / (1 - 0.9**t)) / (math.sqrt(v[i] / (1 - 0.999**t)) + 1e-8)))
    for name, (lo, hi) in SETPOINT_LIMITS.items():
        at = CROP_NUMERICS.index(name)
        place = 0.5 * (1 + math.erf(x[3 + at] / math.sqrt(2)))
        value = np.interp(place, np.linspace(0, 1, 101), model.knots[101 * at:101 * at + 101])
        assert got.loc[model.crops[crop], name] == pytest.approx(min(hi, max(lo, value)), rel=1e-3)


def test_crops_for_trays(spark, sf0001):
    got = recommender.crops_for_trays(spark, sf0001).toPandas()
    assert sorted(got.tray_id) == sorted(r.tray_id for r in read_table(spark, sf0001, "trays").collect())
    known = got[got.crop.notna()]
    assert got.model_id.nunique() == 1 and known.probability.between(1 / 22, 1).all()


def test_firmware_is_text_only(spark):
    payloads = ['{"fw": "1.2"}', '{"fw": "v2"}', '{"fw": 12}', '{"fw": {"a": 1}}', '{"fw": "[x"}', '{"fw": true}', '{"ph": 1}', '{"fw": "true"}']
    df = spark.createDataFrame(list(enumerate(payloads)), "seq int, payload string")
    got = [r.fw for r in sensor_ops.parse_payloads(df).orderBy("seq").collect()]
    assert got == ["1.2", "v2", None, None, "[x", None, None, "true"]
