"""Sensor and camera jobs against SQL checks and hand examples."""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import assert_same_rows, duck
from leafline.operators import sensors as sensors_operators
from leafline.operators import sensors
from leafline.plans import sensors as plans


@pytest.mark.parametrize("fn,sql", [
    (plans.parsed_packets, plans.READ_SENSOR_JSON_SQL),
    (plans.validated_packets, plans.VALIDATE_READINGS_SQL),
    (plans.sensor_readings, plans.INGEST_SENSOR_PACKETS_SQL),
    (plans.tray_link_quality, plans.SENSOR_LINK_QUALITY_SQL),
    (plans.reading_gates, plans.SENSOR_GATE_SQL),
    (plans.tray_latest_reading, plans.LATEST_STATE_SQL),
    (plans.frames_with_readings, plans.ATTACH_LIVE_READINGS_SQL),
    (plans.fused_diagnosis, plans.FUSE_DIAGNOSIS_SQL),
    (plans.tray_diagnoses, plans.TRAY_DIAGNOSIS_STREAM_SQL),
    (plans.tray_monitoring_windows, plans.MONITORING_WINDOWS_SQL),
    (plans.dashboard_state, plans.DASHBOARD_LATEST_STATE_SQL),
    (plans.tray_pi_signal, plans.PI_SIGNAL_SQL),
])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, fn, sql):
    tables = request.getfixturevalue(which)
    df = fn(spark, tables)
    cols = [c for c in df.columns if c != "fw"]
    assert_same_rows(df.select(*cols), duck(sql, tables), cols)


def test_pi_example(spark):
    t0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    readings = spark.createDataFrame(
        [(1, i, t0 + dt.timedelta(seconds=i), v) for i, v in enumerate([20.0, 22.0, 26.0])],
        "tray_id long, seq long, device_ts timestamp, temperature double",
    )
    sp = spark.createDataFrame([(1, 25.0)], "tray_id long, temperature double")
    out = sensors.pi_signal(readings, sp, kp=2, ki=0.5, variables=["temperature"], chunk_seconds=1).orderBy("seq").collect()
    assert [r.control for r in out] == pytest.approx([10.0, 7.5, -1.0])


def test_fuse_example(spark):
    df = spark.createDataFrame(
        [(1, [0.6, 0.0, 0.4, 0.0, 0.0, 0.0, 0.0], [0.0, 0.0, 1.0, 0.0, 0.0, 0.0, 0.0]), (2, None, None),
         (3, None, [1.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0])],
        "frame_id long, neural_probs array<double>, gate array<double>",
    )
    out = {r.frame_id: r for r in sensors.fuse(df).collect()}
    assert out[1].fused[0] == pytest.approx(0.42) and out[1].fused[2] == pytest.approx(0.58)
    assert out[1].diagnosis_id == 2 and out[1].source == "fused"
    assert out[2].fused is None and out[2].diagnosis_id is None and out[2].source == "none"
    assert out[3].source == "sensor" and out[3].diagnosis == "Healthy"


def test_asof_crosses_chunks_and_tolerance(spark):
    t0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    readings = spark.createDataFrame(
        [(1, 1, t0), (1, 2, t0), (1, 3, t0 + dt.timedelta(hours=5))],
        "tray_id long, seq long, device_ts timestamp",
    )
    frames = spark.createDataFrame(
        [(10, 1, t0 + dt.timedelta(hours=3)), (11, 1, t0 + dt.timedelta(hours=30)), (12, 1, t0 - dt.timedelta(hours=1)),
         (13, 1, t0 + dt.timedelta(hours=5))],
        "frame_id long, tray_id long, ts timestamp",
    )
    out = {r.frame_id: r for r in sensors.attach_latest(frames, readings).collect()}
    assert out[10].reading_seq == 2 and out[10].lag_seconds == 3 * 3600
    assert out[11].reading_seq is None
    assert out[12].reading_seq is None
    assert out[13].reading_seq == 3


def test_text_after_an_object_is_not_an_object(spark):
    payloads = ['{"ph":1}', '{"ph":1} x', '{"ph":1},{"ph":2}', "[1]", "", " {} ", '{"ph":1']
    rows = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "i int, payload string")
    parsed = [r.parsed for r in sensors_operators.parse_payloads(rows).orderBy("i").collect()]
    assert parsed == [True, False, False, False, False, True, False]


def test_quarantine_lists_every_bad_payload_once(spark, sf0001):
    got = {tuple(r) for r in plans.sensor_quarantine(spark, sf0001).collect()}
    expected = {(r["tray_id"], r["seq"], r["payload"]) for r in duck(
        "SELECT DISTINCT tray_id, seq, payload FROM sensor_packets WHERE NOT json_valid(payload) OR json_type(payload) <> 'OBJECT'", sf0001)}
    assert got == expected and got
