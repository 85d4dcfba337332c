"""Tray sensor and camera operators: parse, validate, gate, pair, fuse, control.

Design notes for scale:

* Packet de-duplication groups by (tray_id, seq), so the hot tray's packets
  spread over as many groups as it has sequence numbers.
* Per-tray "latest" views use ``max_by`` aggregations, which combine
  map-side; no tray's rows ever meet in one task.
* Ordered scans (as-of pairing, running integrals) work per (key, time chunk)
  and stitch chunks through small per-chunk summaries (see ``ordering``).
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leafline.functions.columns import argmax, class_name, decimal_or_null, in_range, seconds_between
from leafline.functions.vocab import HEALTH_CLASSES, SENSOR_FIELDS, SENSOR_VALID_RANGES, SETPOINT_LIMITS
from leafline.operators.ordering import lag_across_chunks, running_sum_across_chunks, time_chunk

PAYLOAD_SCHEMA = T.StructType(
    [T.StructField(f, T.StringType()) for f in SENSOR_FIELDS] + [T.StructField("fw", T.StringType())]
)

PACKET_KEYS = ["tray_id", "seq", "device_ts", "received_at"]


def parse_payloads(packets: DataFrame) -> DataFrame:
    """Add ``parsed`` and the twelve typed fields plus ``fw`` from the JSON payload.

    ``parsed`` is true only for a JSON object.  Fields are read as text with a
    fixed schema (key names match exactly), then kept when the text is a
    number -- a JSON number or a quoted decimal -- and cast to double.
    Values are not range-checked here.
    """
    # One value only: the keys of an object are found even if more text follows it.
    alone = F.json_array_length(F.concat(F.lit("["), F.col("payload"), F.lit("]"))) == 1
    is_object = F.json_object_keys(F.col("payload")).isNotNull() & alone
    body = F.from_json(F.col("payload"), PAYLOAD_SCHEMA)
    out = packets.withColumn("parsed", F.coalesce(is_object, F.lit(False))).withColumn("_body", body)
    fields = {
        f: F.when(F.col("parsed"), decimal_or_null(F.col("_body").getField(f))) for f in SENSOR_FIELDS
    }
    # Read as text, a number or an object looks like a string; only then ask for the value's own type.
    fw = F.col("_body").getField("fw")
    is_text = F.schema_of_variant(F.try_variant_get(F.try_parse_json("payload"), "$.fw", "variant")) == "STRING"
    fields["fw"] = F.when(F.col("parsed") & (~fw.rlike(r"^([\[{]|[+-]?[0-9.]+([eE][+-]?[0-9]+)?$|(true|false)$)") | is_text), fw)
    return out.withColumns(fields).drop("_body")


def validate(readings: DataFrame, ranges: Mapping[str, tuple[float | None, float | None]] = SENSOR_VALID_RANGES) -> DataFrame:
    """Null out values outside their valid range; ``nulled`` counts them per row."""
    bad = [
        F.when(F.col(f).isNotNull() & ~in_range(F.col(f), lo, hi), F.lit(1)).otherwise(F.lit(0))
        for f, (lo, hi) in ranges.items()
    ]
    nulled = bad[0]
    for b in bad[1:]:
        nulled = nulled + b
    return readings.withColumn("nulled", nulled.cast("int")).withColumns(
        {f: F.when(in_range(F.col(f), lo, hi), F.col(f)) for f, (lo, hi) in ranges.items()}
    )


def first_arrivals(packets: DataFrame) -> DataFrame:
    """One row per (tray_id, seq): the copy with the earliest ``received_at``.

    Also counts the extra copies.  Resends carry the same payload, so keeping
    the first arrival keeps the packet as the device sent it.
    """
    return packets.groupBy("tray_id", "seq").agg(
        F.min_by(F.struct("device_ts", "received_at", "payload"), F.col("received_at")).alias("_first"),
        (F.count(F.lit(1)) - 1).alias("copies"),
    ).select("tray_id", "seq", "_first.device_ts", "_first.received_at", "_first.payload", "copies")


def ingest(packets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed, validated readings (one per packet) and the quarantined packets."""
    firsts = parse_payloads(first_arrivals(packets))
    readings = validate(firsts.where("parsed")).select(*PACKET_KEYS, *SENSOR_FIELDS, "fw")
    quarantine = firsts.where(~F.col("parsed")).select("tray_id", "seq", "payload")
    return readings, quarantine


def link_quality(packets: DataFrame, late_after_seconds: float = 60.0) -> DataFrame:
    """Per tray: packets, extra copies, malformed, late and faulty packet counts."""
    firsts = validate(parse_payloads(first_arrivals(packets)))
    late = seconds_between(F.col("received_at"), F.col("device_ts")) > F.lit(late_after_seconds)
    return (
        firsts.groupBy("tray_id")
        .agg(
            F.count(F.lit(1)).alias("packets"),
            F.sum("copies").alias("copies"),
            F.count_if(~F.col("parsed")).alias("malformed"),
            F.count_if(late).alias("late"),
            F.count_if(F.col("parsed") & (F.col("nulled") > 0)).alias("faulty"),
        )
        .withColumn("malformed_share", F.col("malformed") / F.col("packets"))
        .select("tray_id", "packets", F.col("copies").cast("long"), "malformed", "late", "faulty", "malformed_share")
    )


def latest_reading(readings: DataFrame, fields: Sequence[str] = SENSOR_FIELDS) -> DataFrame:
    """Per tray, the whole reading with the largest (device_ts, seq)."""
    cols = ["seq", "device_ts", *fields]
    return readings.groupBy("tray_id").agg(
        F.max_by(F.struct(*cols), F.struct("device_ts", "seq")).alias("_r")
    ).select("tray_id", *[F.col(f"_r.{c}").alias(c) for c in cols])


# ------------------------------------------------------------------ rule gate

def sensor_gate(readings: DataFrame, limits: Mapping[str, tuple[float, float]] = SETPOINT_LIMITS) -> DataFrame:
    """Seven-class vote vector from nutrient, pH and temperature breaches.

    N, P or K below its lower limit votes for that deficiency; temperature or
    pH outside its range votes for its stress class; no vote means Healthy.
    The gate is null when all five inputs are null.
    """
    def low(c):
        return F.when(F.col(c) < F.lit(limits[c][0]), 1).otherwise(0)

    def outside(c):
        lo, hi = limits[c]
        return F.when((F.col(c) < F.lit(lo)) | (F.col(c) > F.lit(hi)), 1).otherwise(0)

    votes = [F.lit(0), F.lit(0), low("N"), low("P"), low("K"), outside("temperature"), outside("ph")]
    total = votes[2] + votes[3] + votes[4] + votes[5] + votes[6]
    all_null = F.col("N").isNull() & F.col("P").isNull() & F.col("K").isNull() & F.col("temperature").isNull() & F.col("ph").isNull()
    shares = [F.when(total == 0, F.lit(1.0)).otherwise(F.lit(0.0))] + [
        F.when(total == 0, F.lit(0.0)).otherwise(v / total) for v in votes[1:]
    ]
    return readings.withColumn("votes", total.cast("int")).withColumn(
        "gate", F.when(~all_null, F.array(*[s.cast("double") for s in shares]))
    )


# -------------------------------------------------------------- as-of pairing

def attach_latest(
    frames: DataFrame,
    readings: DataFrame,
    tolerance_seconds: float = 86400.0,
    chunk_seconds: int = 3600,
) -> DataFrame:
    """For each frame, its tray's latest reading at or before ``ts`` within tolerance.

    Ties on ``device_ts`` go to the highest ``seq``.  Adds ``reading_seq``,
    ``reading_ts`` and ``lag_seconds``.

    Frames and readings are merged per (tray, hour chunk) and scanned in time
    order, so a hot tray's rows spread over many tasks.  A frame with no
    earlier reading in its own chunk looks up the last reading of each of the
    ceil(tolerance / chunk) previous chunks -- a bounded equi-join against a
    per-chunk summary, never a range join over raw rows.
    """
    f = frames.select(
        "frame_id", "tray_id", "ts",
        time_chunk(F.col("ts"), chunk_seconds).alias("_chunk"),
    )
    r = readings.select("tray_id", "seq", "device_ts", time_chunk(F.col("device_ts"), chunk_seconds).alias("_chunk"))

    merged = f.select(
        "tray_id", "_chunk", F.col("ts").alias("_t"), F.lit(1).alias("_kind"),
        F.lit(None).cast("long").alias("_s"), "frame_id",
    ).unionByName(
        r.select(
            "tray_id", "_chunk", F.col("device_ts").alias("_t"), F.lit(0).alias("_kind"),
            F.col("seq").alias("_s"), F.lit(None).cast("long").alias("frame_id"),
        )
    )
    scan = Window.partitionBy("tray_id", "_chunk").orderBy("_t", "_kind", "_s").rowsBetween(Window.unboundedPreceding, 0)
    in_chunk = (
        merged.withColumn(
            "_best",
            F.last(F.when(F.col("_kind") == 0, F.struct(F.col("_t").alias("t"), F.col("_s").alias("s"))), ignorenulls=True).over(scan),
        )
        .where(F.col("_kind") == 1)
        .select("frame_id", "_best")
    )
    lookback = max(1, math.ceil(tolerance_seconds / chunk_seconds))
    summary = r.groupBy("tray_id", "_chunk").agg(F.max(F.struct(F.col("device_ts").alias("t"), F.col("seq").alias("s"))).alias("_last"))
    earlier = (
        f.join(in_chunk, on="frame_id", how="inner")
        .where(F.col("_best").isNull())
        .select("frame_id", "tray_id", F.explode(F.sequence(F.col("_chunk") - lookback, F.col("_chunk") - 1)).alias("_chunk"))
        .join(summary, on=["tray_id", "_chunk"], how="inner")
        .groupBy("frame_id")
        .agg(F.max("_last").alias("_prev"))
    )
    best = F.coalesce(F.col("_best"), F.col("_prev"))
    paired = (
        frames.join(in_chunk, on="frame_id", how="left")
        .join(earlier, on="frame_id", how="left")
        .withColumn("_pick", best)
        .withColumn(
            "_pick",
            F.when(
                F.col("_pick").isNotNull()
                & (seconds_between(F.col("ts"), F.col("_pick.t")) <= F.lit(tolerance_seconds)),
                F.col("_pick"),
            ),
        )
    )
    return (
        paired.withColumn("reading_seq", F.col("_pick.s"))
        .withColumn("reading_ts", F.col("_pick.t"))
        .withColumn("lag_seconds", seconds_between(F.col("ts"), F.col("_pick.t")))
        .drop("_best", "_prev", "_pick")
    )


# --------------------------------------------------------------------- fusion

def fused_vector(neural: Column, gate: Column, w: float, width: int = len(HEALTH_CLASSES)) -> Column:
    """w * neural + (1 - w) * gate, or whichever is present."""
    blended = F.array(*[F.lit(w) * neural[i] + F.lit(1.0 - w) * gate[i] for i in range(width)])
    return F.when(neural.isNotNull() & gate.isNotNull(), blended).when(neural.isNotNull(), neural).when(gate.isNotNull(), gate)


def fuse(df: DataFrame, neural: str = "neural_probs", gate: str = "gate", w: float = 0.7, width: int = len(HEALTH_CLASSES)) -> DataFrame:
    """The fused class vector of camera and gate, its arg-max diagnosis and which of the two were there."""
    n, g = F.col(neural), F.col(gate)
    fused = fused_vector(n, g, w, width)
    source = (
        F.when(n.isNotNull() & g.isNotNull(), F.lit("fused"))
        .when(n.isNotNull(), F.lit("camera"))
        .when(g.isNotNull(), F.lit("sensor"))
        .otherwise(F.lit("none"))
    )
    return (
        df.withColumn("fused", fused)
        .withColumn("diagnosis_id", argmax(F.col("fused")))
        .withColumn("diagnosis", class_name(F.col("diagnosis_id")))
        .withColumn("source", source)
    )


def diagnose_frames(frames: DataFrame, readings: DataFrame, tolerance_seconds: float = 86400.0, w: float = 0.7) -> DataFrame:
    """Pair frames with their tray's live reading, gate it and fuse with the camera."""
    paired = attach_latest(frames, readings, tolerance_seconds)
    gates = sensor_gate(readings).select(
        F.col("tray_id").alias("_g_tray"), F.col("seq").alias("_g_seq"), "gate"
    )
    with_gate = paired.join(
        gates,
        (paired["tray_id"] == gates["_g_tray"]) & (paired["reading_seq"] == gates["_g_seq"]),
        "left",
    ).drop("_g_tray", "_g_seq")
    return fuse(with_gate, w=w)


def monitoring_windows(diagnoses: DataFrame, window: str = "30 seconds") -> DataFrame:
    """Each tray's last diagnosis (by ts, seq) per monitoring window, with a frame count."""
    valid = diagnoses.where(F.col("diagnosis_id").isNotNull())
    return (
        valid.groupBy("tray_id", F.window("ts", window).alias("w"))
        .agg(
            F.count(F.lit(1)).alias("frames"),
            F.max_by(F.struct("diagnosis_id", "diagnosis"), F.struct("ts", "seq")).alias("_last"),
        )
        .select(
            "tray_id",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "frames",
            F.col("_last.diagnosis_id").alias("diagnosis_id"),
            F.col("_last.diagnosis").alias("diagnosis"),
        )
    )


def health_episodes(diagnoses: DataFrame, chunk_seconds: int = 86400) -> DataFrame:
    """Longest unbroken runs of one diagnosis other than Healthy, per tray in time order.

    Frames are numbered by the changes of diagnosis before them.  A frame that
    changes the diagnosis begins its own run and also ends the one before, so
    one grouping by run number gives both; no tray is sorted in one task.
    """
    keys, order = ["tray_id"], ["ts", "seq", "frame_id"]
    rows = diagnoses.where(F.col("diagnosis_id").isNotNull()).select(
        *keys, *order, "diagnosis_id", "diagnosis", time_chunk(F.col("ts"), chunk_seconds).alias("_chunk"))
    rows = lag_across_chunks(rows, keys, order, ["diagnosis_id"], "_chunk", prefix="_prev_")
    changed = ~F.col("_prev_diagnosis_id").eqNullSafe(F.col("diagnosis_id"))
    rows = running_sum_across_chunks(rows.withColumn("_change", changed.cast("long")), keys, order, "_change", "_chunk", "_run")
    frame = F.struct("ts", "seq", "frame_id", "diagnosis_id", "diagnosis")
    nothing = F.lit(None)
    own = F.struct(F.col("_run").cast("long").alias("run"), frame.alias("frame"), nothing.cast("timestamp").alias("ended_at"))
    end = F.struct((F.col("_run") - 1).cast("long").alias("run"), F.when(F.lit(False), frame).alias("frame"), F.col("ts").alias("ended_at"))
    runs = rows.select("tray_id", F.explode(F.when(F.col("_change") == 1, F.array(own, end)).otherwise(F.array(own))).alias("e"))
    return (
        runs.groupBy("tray_id", "e.run")
        .agg(F.min("e.frame").alias("first"), F.max("e.frame.ts").alias("last_seen_at"),
             F.max("e.ended_at").alias("ended_at"), F.count("e.frame").alias("frames"))
        .where(F.col("first.diagnosis_id") != 0)
        .select(F.col("first.frame_id").alias("first_frame_id"), "tray_id", "first.diagnosis_id", "first.diagnosis",
                F.col("first.ts").alias("started_at"), "last_seen_at", "ended_at", "frames")
    )


def conditions_before(episodes: DataFrame, readings: DataFrame, hours: int = 24, fields: Sequence[str] = SENSOR_FIELDS) -> DataFrame:
    """Per diagnosis and sensor field: the mean in the ``hours`` before its episodes began, and over all readings.

    Readings meet the episodes of their tray by whole hours, so a tray is many
    keys; hours that lie wholly in the time before an episode are summed first.
    """
    def sums(names: Sequence[str]) -> list[Column]:
        return [F.struct(F.count(c).alias("n"), F.sum(c).alias("sum")).alias(c) for c in names]

    span = hours * 3600
    chunked = readings.select("tray_id", "device_ts", *fields, time_chunk(F.col("device_ts"), 3600).alias("hour"))
    starts = episodes.select("tray_id", "diagnosis_id", F.unix_micros("started_at").alias("at"), time_chunk(F.col("started_at"), 3600).alias("begin"))
    whole = starts.select("tray_id", "diagnosis_id", F.explode(F.sequence(F.col("begin") - hours + 1, F.col("begin") - 1)).alias("hour"))
    whole = whole.join(chunked.groupBy("tray_id", "hour").agg(*sums(fields)), ["tray_id", "hour"])
    edges = starts.select("tray_id", "diagnosis_id", "at", F.explode(F.array(F.col("begin") - hours, "begin")).alias("hour"))
    before = F.col("at") - F.unix_micros("device_ts")
    edges = edges.join(chunked, ["tray_id", "hour"]).where((before > 0) & (before <= span * 1_000_000))
    parts = whole.select("diagnosis_id", *fields).unionByName(edges.select(
        "diagnosis_id", *[F.struct(F.when(F.col(f).isNotNull(), 1).otherwise(0).cast("long").alias("n"), F.col(f).alias("sum")).alias(f) for f in fields]))

    def rows(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
        return totals.select(*keys, F.inline(F.array(*[F.struct(F.lit(f).alias("variable"), F.col(f"{f}.n").alias("n"), F.col(f"{f}.sum").alias("sum")) for f in fields])))

    found = rows(parts.groupBy("diagnosis_id").agg(*[F.struct(F.sum(f"{f}.n").alias("n"), F.sum(f"{f}.sum").alias("sum")).alias(f) for f in fields]), ["diagnosis_id"])
    overall = rows(readings.agg(*sums(fields)), []).select("variable", (F.col("sum") / F.col("n")).alias("mean_all"))
    counts = episodes.groupBy("diagnosis_id", "diagnosis").agg(F.count(F.lit(1)).alias("episodes"))
    n = F.coalesce("n", F.lit(0)).cast("long")
    return counts.join(F.broadcast(overall)).join(found, ["diagnosis_id", "variable"], "left").select(
        "diagnosis_id", "diagnosis", "variable", "episodes", n.alias("n"), F.when(n > 0, F.col("sum") / n).alias("mean_before"), "mean_all")


def hour_start(ts: Column) -> Column:
    """Start of the whole UTC hour that holds ``ts``."""
    return F.timestamp_seconds(time_chunk(ts, 3600) * 3600)


def hourly_sums(readings: DataFrame, fields: Sequence[str] = SENSOR_FIELDS, by: Sequence[str] = ()) -> DataFrame:
    """One row per tray and whole UTC hour with a struct of count, mean, least and largest value per sensor field.

    ``by`` names columns that the tray and hour decide, by which the readings are already dealt out.
    """
    return readings.groupBy(*by, "tray_id", hour_start(F.col("device_ts")).alias("hour_start")).agg(*[
        F.struct(F.lit(f).alias("variable"), F.count(f).alias("n"), F.avg(f).alias("mean"), F.min(f).alias("min"),
                 F.max(f).alias("max")).alias(f) for f in fields
    ])


def history_rows(sums: DataFrame, fields: Sequence[str] = SENSOR_FIELDS) -> DataFrame:
    """One row per tray, hour and field that has any value, from :func:`hourly_sums`."""
    return sums.select("tray_id", "hour_start", F.inline(F.array(*fields))).where("n > 0")


def hourly_history(readings: DataFrame, fields: Sequence[str] = SENSOR_FIELDS) -> DataFrame:
    """Count, mean, least and largest value per tray, whole UTC hour and sensor field that has any."""
    return history_rows(hourly_sums(readings, fields), fields)


# --------------------------------------------------------------------- control

CONTROL_VARIABLES = ("temperature", "humidity", "ph", "N", "P", "K")


def control_errors(
    readings: DataFrame, setpoints: DataFrame, variables: Sequence[str] = CONTROL_VARIABLES, keep: Sequence[str] = ()
) -> DataFrame:
    """One row per reading and controlled variable that has a value and a set-point: how far it is off."""
    def long(df: DataFrame, cols: Sequence[str], value: str) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(v).alias("variable"), F.col(v).alias(value)) for v in variables])
        return df.select(*cols, F.inline(pairs)).where(F.col(value).isNotNull())

    values = long(readings, ["tray_id", "seq", "device_ts", *keep], "value")
    return values.join(long(setpoints, ["tray_id"], "setpoint"), on=["tray_id", "variable"], how="inner").select(
        "tray_id", "variable", "seq", "device_ts", *keep, (F.col("setpoint") - F.col("value")).alias("error")
    )


def pi_signal(
    readings: DataFrame,
    setpoints: DataFrame,
    kp: float,
    ki: float,
    variables: Sequence[str] = CONTROL_VARIABLES,
    chunk_seconds: int = 86400,
) -> DataFrame:
    """Proportional-integral signal per tray and variable; drives no device.

    ``setpoints`` has ``tray_id`` and one column per variable.  Per (tray,
    variable), readings with a value are taken in (device_ts, seq) order:
    error = set-point - value, dt = seconds since the previous such reading
    (0 first), integral = running sum of error * dt, control = kp*error +
    ki*integral.  The previous reading and the running sum are found per day
    chunk and stitched across chunks, so one busy tray is not one task.
    """
    joined = control_errors(readings, setpoints, variables).withColumn("_chunk", time_chunk(F.col("device_ts"), chunk_seconds))
    keys = ["tray_id", "variable"]
    order = ["device_ts", "seq"]
    lagged = lag_across_chunks(joined, keys, order, ["device_ts"], "_chunk", prefix="_prev_")
    stepped = (
        lagged.withColumn("_dt", F.coalesce(seconds_between(F.col("device_ts"), F.col("_prev_device_ts")), F.lit(0.0)))
        .withColumn("_area", F.col("error") * F.col("_dt"))
    )
    summed = running_sum_across_chunks(stepped, keys, order, "_area", "_chunk", "integral")
    return summed.withColumn("control", F.lit(kp) * F.col("error") + F.lit(ki) * F.col("integral")).select(
        "tray_id", "variable", "seq", "device_ts", "error", "integral", "control"
    )
