"""Tray sensor and camera jobs: ingest, link quality, live state, diagnosis, control."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leafline.functions.vocab import HEALTH_CLASSES, SENSOR_FIELDS, SENSOR_VALID_RANGES
from leafline.operators import farms, sensors
from leafline.session import checkpoint_root
from leafline.sources.tables import read_table

PI_GAINS = {"kp": 2.0, "ki": 0.5}


def parsed_packets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every packet row with its JSON parsed into typed fields; no checks, no de-duplication."""
    packets = read_table(spark, tables_dir, "sensor_packets")
    return sensors.parse_payloads(packets).select(*sensors.PACKET_KEYS, "parsed", *SENSOR_FIELDS)


def validated_packets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed packet rows with out-of-range values nulled and counted."""
    parsed = sensors.parse_payloads(read_table(spark, tables_dir, "sensor_packets")).where("parsed")
    return sensors.validate(parsed).select(*sensors.PACKET_KEYS, *SENSOR_FIELDS, "nulled")


def sensor_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One validated reading per distinct packet, from its first arrival."""
    return sensors.ingest(read_table(spark, tables_dir, "sensor_packets"))[0]


def sensor_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct packets whose payload is not a JSON object; each row is judged alone."""
    packets = sensors.parse_payloads(read_table(spark, tables_dir, "sensor_packets"))
    return packets.where(~F.col("parsed")).select("tray_id", "seq", "payload").distinct()


def tray_link_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tray: packets, copies, malformed, late and faulty counts, malformed share."""
    return sensors.link_quality(read_table(spark, tables_dir, "sensor_packets"))


def reading_gates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-class rule votes of every validated reading."""
    return sensors.sensor_gate(sensor_readings(spark, tables_dir)).select("tray_id", "seq", "gate", "votes")


def tray_latest_reading(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest validated reading of each tray."""
    return sensors.latest_reading(sensor_readings(spark, tables_dir))


def frames_with_readings(spark: SparkSession, tables_dir: str, tolerance_seconds: float = 86400.0) -> DataFrame:
    """Each camera frame with its tray's latest reading at that moment (as-of pairing)."""
    frames = read_table(spark, tables_dir, "camera_frames").select("frame_id", "tray_id", "ts")
    return sensors.attach_latest(frames, sensor_readings(spark, tables_dir), tolerance_seconds).select(
        "frame_id", "tray_id", "ts", "reading_seq", "reading_ts", "lag_seconds"
    )


def frame_diagnoses(spark: SparkSession, tables_dir: str, tolerance_seconds: float = 86400.0, w: float = 0.7) -> DataFrame:
    """Camera probabilities fused 70/30 with the rule gate of the live reading."""
    frames = read_table(spark, tables_dir, "camera_frames").select("frame_id", "tray_id", "ts", "seq", "neural_probs")
    return sensors.diagnose_frames(frames, sensor_readings(spark, tables_dir), tolerance_seconds, w)


def fused_diagnosis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per frame: the fused class vector and its arg-max."""
    return frame_diagnoses(spark, tables_dir).select("frame_id", "fused", "diagnosis_id")


def tray_diagnoses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per frame: live reading, fused vector, diagnosis and which inputs it used."""
    return frame_diagnoses(spark, tables_dir).select(
        "frame_id", "tray_id", "ts", "reading_seq", "fused", "diagnosis_id", "diagnosis", "source"
    )


def tray_monitoring_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each tray's last diagnosis in every 30-second monitoring cycle."""
    return sensors.monitoring_windows(frame_diagnoses(spark, tables_dir))


def farm_setpoints_by_tray(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tray, the set-points its farm published (farms without a crop get none)."""
    trays = read_table(spark, tables_dir, "trays").select("tray_id", "farm_id")
    docs = read_table(spark, tables_dir, "farm_docs").where(
        F.col("ai_output").isNotNull()
        & F.col("ai_output.predicted_crop").isNotNull()
        & (F.col("ai_output.predicted_crop") != "")
    )
    cond = docs.select("farm_id", *[F.col(f"ai_output.suggested_conditions.{v}").alias(v) for v in sensors.CONTROL_VARIABLES])
    return trays.join(cond, on="farm_id", how="inner").drop("farm_id")


def tray_pi_signal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PI control signal per tray and variable toward the farm's published set-points."""
    return sensors.pi_signal(
        sensor_readings(spark, tables_dir), farm_setpoints_by_tray(spark, tables_dir), **PI_GAINS
    )


def latest_values(spark: SparkSession, tables_dir: str, fields: Sequence[str] = SENSOR_FIELDS) -> DataFrame:
    """For every tray, the last value of each sensor field that is not null."""
    order = F.struct("device_ts", "seq")
    values = sensor_readings(spark, tables_dir).groupBy("tray_id").agg(
        *[F.max_by(F.col(f), F.when(F.col(f).isNotNull(), order)).alias(f) for f in fields])
    return read_table(spark, tables_dir, "trays").select("tray_id").join(values, "tray_id", "left")


def crop_period_conditions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean growing conditions of each farm's trays while each crop was selected."""
    readings = sensor_readings(spark, tables_dir).join(
        read_table(spark, tables_dir, "trays").select("tray_id", "farm_id"), "tray_id")
    changes = farms.selection_changes(read_table(spark, tables_dir, "crop_selections"))
    return farms.period_conditions(changes, readings)


def dashboard_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tray: latest non-null value of each field, reading time and latest diagnosis."""
    readings = sensor_readings(spark, tables_dir)
    order = F.struct("device_ts", "seq")
    values = readings.groupBy("tray_id").agg(
        F.max("device_ts").alias("as_of"),
        *[F.max_by(F.col(f), F.when(F.col(f).isNotNull(), order)).alias(f) for f in SENSOR_FIELDS],
    )
    diag = (
        frame_diagnoses(spark, tables_dir)
        .where(F.col("diagnosis").isNotNull())
        .groupBy("tray_id")
        .agg(F.max_by(F.struct(F.col("diagnosis"), F.col("ts").alias("diagnosis_ts")), F.struct("ts", "seq")).alias("_d"))
        .select("tray_id", "_d.diagnosis", "_d.diagnosis_ts")
    )
    trays = read_table(spark, tables_dir, "trays").select("tray_id", "farm_id")
    return (
        trays.join(values, on="tray_id", how="left")
        .join(diag, on="tray_id", how="left")
        .select("tray_id", "farm_id", "as_of", *SENSOR_FIELDS, "diagnosis", "diagnosis_ts")
    )


def sensor_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly count, mean and range of every tray's sensor values."""
    return sensors.hourly_history(sensor_readings(spark, tables_dir))


def health_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each tray's spells of illness, from the first frame that shows it to the next other diagnosis."""
    return sensors.health_episodes(frame_diagnoses(spark, tables_dir))


# ----------------------------------------------------------------- SQL checks

def conditions_before_illness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean sensor values in the day before each kind of plant stress first showed, beside the overall means."""
    checkpoint_root(spark)
    # Episodes are few and used three times.
    return sensors.conditions_before(health_episodes(spark, tables_dir).checkpoint(), sensor_readings(spark, tables_dir))


_NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _field_sql(f: str) -> str:
    path = f"'$.\"{f}\"'"
    return (
        f"CASE WHEN NOT parsed THEN NULL "
        f"WHEN json_type(payload, {path}) IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract_string(payload, {path}) AS DOUBLE) "
        f"WHEN json_type(payload, {path}) = 'VARCHAR' AND regexp_full_match(json_extract_string(payload, {path}), '{_NUMBER}') "
        f"THEN CAST(json_extract_string(payload, {path}) AS DOUBLE) END AS {f}"
    )


_PARSED_SQL = (
    "checked AS (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS valid_json FROM {src}), "
    "parsed AS (SELECT tray_id, seq, device_ts, received_at, "
    "CASE WHEN json_type(valid_json) = 'OBJECT' THEN valid_json END AS payload, "
    "COALESCE(json_type(valid_json) = 'OBJECT', false) AS parsed FROM checked), "
    "typed AS (SELECT tray_id, seq, device_ts, received_at, parsed, "
    + ", ".join(_field_sql(f) for f in SENSOR_FIELDS)
    + " FROM parsed)"
)


def _valid_sql(f: str) -> str:
    lo, hi = SENSOR_VALID_RANGES[f]
    conds = []
    if lo is not None:
        conds.append(f"{f} >= {lo}")
    if hi is not None:
        conds.append(f"{f} <= {hi}")
    return " AND ".join(conds)


_VALIDATED_COLS = ", ".join(
    (f"CASE WHEN {_valid_sql(f)} THEN {f} END AS {f}" if f in SENSOR_VALID_RANGES else f) for f in SENSOR_FIELDS
)
_NULLED = " + ".join(
    f"CASE WHEN {f} IS NOT NULL AND NOT ({_valid_sql(f)}) THEN 1 ELSE 0 END" for f in SENSOR_VALID_RANGES
)

READ_SENSOR_JSON_SQL = "WITH " + _PARSED_SQL.format(src="sensor_packets") + " SELECT * FROM typed"

VALIDATE_READINGS_SQL = (
    "WITH " + _PARSED_SQL.format(src="sensor_packets")
    + f" SELECT tray_id, seq, device_ts, received_at, {_VALIDATED_COLS}, CAST({_NULLED} AS INTEGER) AS nulled"
    " FROM typed WHERE parsed"
)

_FIRSTS = (
    "firsts AS (SELECT tray_id, seq, device_ts, received_at, payload, copies FROM ("
    "SELECT *, ROW_NUMBER() OVER (PARTITION BY tray_id, seq ORDER BY received_at) AS rn, "
    "COUNT(*) OVER (PARTITION BY tray_id, seq) - 1 AS copies FROM sensor_packets) WHERE rn = 1)"
)

INGEST_SENSOR_PACKETS_SQL = (
    "WITH " + _FIRSTS + ", " + _PARSED_SQL.format(src="firsts")
    + f", readings AS (SELECT tray_id, seq, device_ts, received_at, {_VALIDATED_COLS} FROM typed WHERE parsed)"
    " SELECT * FROM readings"
)

SENSOR_LINK_QUALITY_SQL = (
    "WITH " + _FIRSTS + ", " + _PARSED_SQL.format(src="firsts")
    + f", v AS (SELECT t.*, f.copies, ({_NULLED}) AS nulled FROM typed t JOIN firsts f USING (tray_id, seq))"
    " SELECT tray_id, COUNT(*) AS packets, SUM(copies)::BIGINT AS copies,"
    " COUNT(*) FILTER (WHERE NOT parsed) AS malformed,"
    " COUNT(*) FILTER (WHERE epoch_us(received_at) - epoch_us(device_ts) > 60000000) AS late,"
    " COUNT(*) FILTER (WHERE parsed AND nulled > 0) AS faulty,"
    " COUNT(*) FILTER (WHERE NOT parsed) / COUNT(*) AS malformed_share"
    " FROM v GROUP BY tray_id"
)

_READINGS_CTES = INGEST_SENSOR_PACKETS_SQL.replace(" SELECT * FROM readings", "")

_GATES_CTE = """, votes AS (
  SELECT tray_id, seq, N, P, K, temperature, ph,
         CASE WHEN N < 20 THEN 1 ELSE 0 END AS vn, CASE WHEN P < 10 THEN 1 ELSE 0 END AS vp,
         CASE WHEN K < 20 THEN 1 ELSE 0 END AS vk,
         CASE WHEN temperature < 18 OR temperature > 35 THEN 1 ELSE 0 END AS vt,
         CASE WHEN ph < 5.5 OR ph > 7.5 THEN 1 ELSE 0 END AS vph
  FROM readings),
gates AS (
  SELECT tray_id, seq,
    CASE WHEN N IS NULL AND P IS NULL AND K IS NULL AND temperature IS NULL AND ph IS NULL THEN NULL
         WHEN vn + vp + vk + vt + vph = 0 THEN [1.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0]
         ELSE [0.0, 0.0, vn / (vn + vp + vk + vt + vph), vp / (vn + vp + vk + vt + vph), vk / (vn + vp + vk + vt + vph),
               vt / (vn + vp + vk + vt + vph), vph / (vn + vp + vk + vt + vph)] END AS gate,
    CAST(vn + vp + vk + vt + vph AS INTEGER) AS votes
  FROM votes)"""

SENSOR_GATE_SQL = _READINGS_CTES + _GATES_CTE + " SELECT * FROM gates"

LATEST_STATE_SQL = (
    _READINGS_CTES
    + " SELECT tray_id, seq, device_ts, " + ", ".join(SENSOR_FIELDS)
    + " FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY tray_id ORDER BY device_ts DESC, seq DESC) AS rn FROM readings)"
    " WHERE rn = 1"
)

ATTACH_LIVE_READINGS_SQL = (
    _READINGS_CTES
    + """, pairs AS (
  SELECT f.frame_id, f.tray_id, f.ts, r.seq AS reading_seq, r.device_ts AS reading_ts,
         ROW_NUMBER() OVER (PARTITION BY f.frame_id ORDER BY r.device_ts DESC, r.seq DESC) AS rn
  FROM camera_frames f JOIN readings r
    ON r.tray_id = f.tray_id AND r.device_ts <= f.ts AND r.device_ts >= f.ts - INTERVAL 1 DAY)
SELECT f.frame_id, f.tray_id, f.ts, p.reading_seq, p.reading_ts,
       (epoch_us(f.ts) - epoch_us(p.reading_ts)) / 1e6 AS lag_seconds
FROM camera_frames f LEFT JOIN (SELECT * FROM pairs WHERE rn = 1) p ON f.frame_id = p.frame_id"""
)

_NAMES_SQL = "[" + ", ".join(f"'{n}'" for n in HEALTH_CLASSES) + "]"

_DIAGNOSES = (
    _READINGS_CTES
    + _GATES_CTE
    + """, pairs AS (
  SELECT f.frame_id, r.seq AS reading_seq,
         ROW_NUMBER() OVER (PARTITION BY f.frame_id ORDER BY r.device_ts DESC, r.seq DESC) AS rn
  FROM camera_frames f JOIN readings r
    ON r.tray_id = f.tray_id AND r.device_ts <= f.ts AND r.device_ts >= f.ts - INTERVAL 1 DAY),
joined AS (
  SELECT f.frame_id, f.tray_id, f.ts, f.seq, f.neural_probs, p.reading_seq, g.gate
  FROM camera_frames f
  LEFT JOIN (SELECT * FROM pairs WHERE rn = 1) p ON f.frame_id = p.frame_id
  LEFT JOIN gates g ON g.tray_id = f.tray_id AND g.seq = p.reading_seq),
fused AS (
  SELECT *,
    CASE WHEN neural_probs IS NOT NULL AND gate IS NOT NULL
           THEN list_transform(range(1, 8), lambda i: 0.7 * neural_probs[i] + 0.3 * gate[i])
         WHEN neural_probs IS NOT NULL THEN neural_probs
         ELSE gate END AS fused,
    CASE WHEN neural_probs IS NOT NULL AND gate IS NOT NULL THEN 'fused'
         WHEN neural_probs IS NOT NULL THEN 'camera'
         WHEN gate IS NOT NULL THEN 'sensor' ELSE 'none' END AS source
  FROM joined),
diag AS (
  SELECT *, CAST(list_position(fused, list_max(fused)) - 1 AS INTEGER) AS diagnosis_id,
         """ + _NAMES_SQL + """[list_position(fused, list_max(fused))] AS diagnosis
  FROM fused)"""
)

FUSE_DIAGNOSIS_SQL = _DIAGNOSES + " SELECT frame_id, fused, diagnosis_id FROM diag"

TRAY_DIAGNOSIS_STREAM_SQL = (
    _DIAGNOSES + " SELECT frame_id, tray_id, ts, reading_seq, fused, diagnosis_id, diagnosis, source FROM diag"
)

# Last diagnosis per window, by (ts, seq).
MONITORING_WINDOWS_SQL = (
    _DIAGNOSES
    + """, w AS (
  SELECT *, to_timestamp(floor(epoch_us(ts) / 30000000) * 30) AS window_start FROM diag WHERE diagnosis_id IS NOT NULL),
r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY tray_id, window_start ORDER BY ts DESC, seq DESC) AS rn,
         COUNT(*) OVER (PARTITION BY tray_id, window_start) AS frames
  FROM w)
SELECT tray_id, window_start, window_start + INTERVAL 30 SECOND AS window_end, frames, diagnosis_id, diagnosis
FROM r WHERE rn = 1"""
)

DASHBOARD_LATEST_STATE_SQL = (
    _DIAGNOSES
    + ", vals AS (SELECT tray_id, MAX(device_ts) AS as_of, "
    + ", ".join(
        f"arg_max({f}, CAST(epoch_us(device_ts) AS HUGEINT) * 1000000 + seq) FILTER (WHERE {f} IS NOT NULL) AS {f}" for f in SENSOR_FIELDS
    )
    + " FROM readings GROUP BY tray_id),"
    """ d AS (SELECT tray_id, diagnosis, ts AS diagnosis_ts FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY tray_id ORDER BY ts DESC, seq DESC) AS rn FROM diag WHERE diagnosis IS NOT NULL)
      WHERE rn = 1)
SELECT t.tray_id, t.farm_id, v.as_of, """
    + ", ".join(f"v.{f}" for f in SENSOR_FIELDS)
    + """, d.diagnosis, d.diagnosis_ts
FROM trays t LEFT JOIN vals v ON t.tray_id = v.tray_id LEFT JOIN d ON t.tray_id = d.tray_id"""
)

PI_SIGNAL_SQL = (
    _READINGS_CTES
    + """, sp AS (
  SELECT t.tray_id, d.ai_output.suggested_conditions AS c
  FROM trays t JOIN farm_docs d ON t.farm_id = d.farm_id
  WHERE d.ai_output IS NOT NULL AND d.ai_output.predicted_crop IS NOT NULL AND d.ai_output.predicted_crop <> ''),
longr AS ("""
    + " UNION ALL ".join(
        f"SELECT r.tray_id, '{v}' AS variable, r.seq, r.device_ts, r.{v} AS value, sp.c.{v} AS setpoint "
        f"FROM readings r JOIN sp ON r.tray_id = sp.tray_id WHERE r.{v} IS NOT NULL AND sp.c.{v} IS NOT NULL"
        for v in ("temperature", "humidity", "ph", "N", "P", "K")
    )
    + """),
steps AS (
  SELECT *, setpoint - value AS error,
         COALESCE((epoch_us(device_ts) - epoch_us(LAG(device_ts) OVER (PARTITION BY tray_id, variable ORDER BY device_ts, seq))) / 1e6, 0.0) AS dt
  FROM longr),
ints AS (
  SELECT *, SUM(error * dt) OVER (PARTITION BY tray_id, variable ORDER BY device_ts, seq
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS integral
  FROM steps)
SELECT tray_id, variable, seq, device_ts, error, integral, 2.0 * error + 0.5 * integral AS control FROM ints"""
)

SENSOR_HISTORY_SQL = (
    _READINGS_CTES + ", longr AS ("
    + " UNION ALL ".join(f"SELECT tray_id, device_ts, '{f}' AS variable, {f} AS value FROM readings" for f in SENSOR_FIELDS)
    + """)
SELECT tray_id, to_timestamp(floor(epoch_us(device_ts) / 3600000000) * 3600) AS hour_start, variable,
       COUNT(value) AS n, AVG(value) AS mean, MIN(value) AS min, MAX(value) AS max
FROM longr WHERE value IS NOT NULL GROUP BY ALL"""
)

TRAY_HEALTH_EPISODES_SQL = (
    _DIAGNOSES
    + """, o AS (
  SELECT *, LAG(diagnosis_id) OVER w AS prev FROM diag WHERE diagnosis_id IS NOT NULL
  WINDOW w AS (PARTITION BY tray_id ORDER BY ts, seq, frame_id)),
r AS (
  SELECT *, SUM(CASE WHEN prev IS NULL OR prev <> diagnosis_id THEN 1 ELSE 0 END)
              OVER (PARTITION BY tray_id ORDER BY ts, seq, frame_id ROWS UNBOUNDED PRECEDING) AS run FROM o),
e AS (
  SELECT tray_id, run, diagnosis_id, diagnosis, MIN(ts) AS started_at, MAX(ts) AS last_seen_at, COUNT(*) AS frames,
         arg_min(frame_id, (ts, seq, frame_id)) AS first_frame_id
  FROM r GROUP BY ALL)
SELECT * FROM (
  SELECT first_frame_id, tray_id, diagnosis_id, diagnosis, started_at, last_seen_at,
         LEAD(started_at) OVER (PARTITION BY tray_id ORDER BY run) AS ended_at, frames FROM e)
WHERE diagnosis_id <> 0"""
)

CROP_PERIOD_CONDITIONS_SQL = (
    _READINGS_CTES
    + """, picks AS (
  SELECT *, LAG(selected_crop) OVER (PARTITION BY farm_id ORDER BY ts, seq) AS prev FROM (
    SELECT DISTINCT ON (farm_id, seq) farm_id, ts, seq, selected_crop FROM crop_selections
    WHERE selected_crop IS NOT NULL AND selected_crop <> '')),
periods AS (
  SELECT farm_id, seq, selected_crop, ts AS period_start, LEAD(ts) OVER (PARTITION BY farm_id ORDER BY ts, seq) AS period_end
  FROM picks WHERE prev IS NULL OR prev <> selected_crop),
farm_readings AS (SELECT r.*, t.farm_id FROM readings r JOIN trays t ON r.tray_id = t.tray_id)
SELECT p.farm_id, p.seq, p.selected_crop, p.period_start, p.period_end, COUNT(r.seq) AS readings,
       AVG(temperature) AS temperature, AVG(humidity) AS humidity, AVG(ph) AS ph, AVG(N) AS N, AVG(P) AS P, AVG(K) AS K
FROM periods p LEFT JOIN farm_readings r
  ON r.farm_id = p.farm_id AND r.device_ts >= p.period_start AND (p.period_end IS NULL OR r.device_ts < p.period_end)
GROUP BY p.farm_id, p.seq, p.selected_crop, p.period_start, p.period_end"""
)

CONDITIONS_BEFORE_ILLNESS_SQL = (
    TRAY_HEALTH_EPISODES_SQL.replace("WITH ", "WITH episodes AS (WITH ", 1) + "), " + _READINGS_CTES.strip().removeprefix("WITH ")
    + ", tall AS (SELECT tray_id, device_ts, unnest([" + ", ".join(f"{{'variable': '{f}', 'value': {f}}}" for f in SENSOR_FIELDS)
    + """], recursive := true) FROM readings),
overall AS (SELECT variable, AVG(value) AS mean_all FROM tall GROUP BY variable),
counts AS (SELECT diagnosis_id, diagnosis, COUNT(*) AS episodes FROM episodes GROUP BY ALL),
before AS (
  SELECT e.diagnosis_id, l.variable, COUNT(l.value) AS n, AVG(l.value) AS mean_before FROM episodes e JOIN tall l
  ON e.tray_id = l.tray_id AND l.device_ts < e.started_at AND l.device_ts >= e.started_at - INTERVAL 24 HOUR GROUP BY ALL)
SELECT c.diagnosis_id, c.diagnosis, o.variable, c.episodes, COALESCE(b.n, 0) AS n, b.mean_before, o.mean_all
FROM counts c CROSS JOIN overall o LEFT JOIN before b ON b.diagnosis_id = c.diagnosis_id AND b.variable = o.variable
""")
