"""Reports for maintenance: worn bearings, alarms and the severity of vibration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shaftwatch import CHANNELS, DEFAULT_FRAME_LENGTH
from shaftwatch.operators import bearings, features, framing, runs, severity
from shaftwatch.plans.models import DEFAULT_MODEL_ID, predict_or_sentinel, predict_or_sentinel_sql
from shaftwatch.plans.spectra import channel_dft_sql
from shaftwatch.session import fresh_dir
from shaftwatch.tables import read_table

W = DEFAULT_FRAME_LENGTH
MIN_FRAMES = 5
#: One g in mm/s2, the unit of the samples, and the velocities in mm/s at which zones B, C and D begin.
GRAVITY = 9806.65
ZONE_LIMITS = (0.71, 1.8, 4.5)


def bearing_defect_report(spark: SparkSession, tables_dir: str, frame_length: int = W) -> DataFrame:
    """How strongly each recording vibrates at the four defect frequencies of the bearings that
    its machine had then, so that worn bearings are told from unbalance.

    The shaft's frequency is the mean of a frame's finite ``Measured_RPM``; frames without one, or
    with null vibration values, do not count.
    """
    samples, recordings, fitted = (read_table(spark, tables_dir, t) for t in ("vibration_samples", "recordings", "bearings"))
    frames = framing.frame_samples(samples, frame_length, ("Measured_RPM", *CHANNELS))
    speeds = F.filter(
        F.transform(framing.SAMPLES, lambda s: s["Measured_RPM"]), lambda x: x.isNotNull() & (F.abs(x) < float("inf"))
    )
    total = F.aggregate(speeds, F.lit(0.0), lambda acc, x: acc + x)
    turning = frames.withColumn("rotation_hz", F.when(F.size(speeds) > 0, total / F.size(speeds) / 60))
    clean = framing.clean_frames(framing.channel_arrays(turning.where("rotation_hz is not null")))
    known = clean.join(bearings.fitted_bearings(recordings, fitted), "recording_id")
    return bearings.defect_magnitudes(features.with_channel_spectra(known, frame_length), frame_length).select(
        "recording_id", "machine_id", "bearing_id", "position", "defect", "channel", "frames", "frequency_hz",
        "magnitude", "prominence",
    )


def bearing_defect_sql(frame_length: int = W) -> str:
    last = frame_length // 2 - 1
    return f"""
WITH pos AS (
  SELECT *, (row_number() OVER (PARTITION BY recording_id ORDER BY Id) - 1) // {frame_length} AS frame_id
  FROM vibration_samples
),
speed AS (
  SELECT recording_id, frame_id, avg(Measured_RPM) FILTER (isfinite(Measured_RPM)) / 60 AS f FROM pos GROUP BY ALL
),
spectra AS MATERIALIZED ({channel_dft_sql(frame_length)}),
level AS (
  SELECT recording_id, frame_id, c, avg(m) AS overall FROM spectra WHERE k BETWEEN 1 AND {last} GROUP BY ALL
),
geometry AS (
  SELECT *, ball_diameter_mm / pitch_diameter_mm * cos(radians(contact_angle_deg)) AS r FROM bearings
  WHERE rolling_elements > 0 AND ball_diameter_mm > 0 AND pitch_diameter_mm > 0
),
defects AS (
  SELECT *, 'outer_race' AS defect, rolling_elements / 2 * (1 - r) AS factor FROM geometry
  UNION ALL SELECT *, 'inner_race', rolling_elements / 2 * (1 + r) FROM geometry
  UNION ALL SELECT *, 'ball', pitch_diameter_mm / (2 * ball_diameter_mm) * (1 - r * r) FROM geometry
  UNION ALL SELECT *, 'cage', (1 - r) / 2 FROM geometry
),
want AS (
  SELECT s.recording_id, s.frame_id, q.machine_id, d.bearing_id, d.position, d.defect, d.factor * s.f AS hertz,
         round(d.factor * s.f * {frame_length} / q.sample_rate_hz) AS k
  FROM speed s JOIN recordings q USING (recording_id) JOIN defects d ON d.machine_id = q.machine_id
   AND d.fitted_at <= q.started_at AND (d.removed_at IS NULL OR q.started_at < d.removed_at)
)
SELECT w.recording_id, w.machine_id, w.bearing_id, w.position, w.defect, CAST(x.c AS INTEGER) AS channel,
       count(*) AS frames, avg(hertz) AS frequency_hz, avg(m) AS magnitude,
       CASE WHEN avg(overall) <> 0 THEN avg(m) / avg(overall) END AS prominence
FROM want w JOIN spectra x ON x.recording_id = w.recording_id AND x.frame_id = w.frame_id AND x.k = w.k
JOIN level l ON l.recording_id = x.recording_id AND l.frame_id = x.frame_id AND l.c = x.c
WHERE w.k BETWEEN 1 AND {last}
GROUP BY ALL
"""


BEARING_DEFECT_SQL = bearing_defect_sql()


def unbalance_episodes(
    spark: SparkSession, tables_dir: str, model_id: int = DEFAULT_MODEL_ID, min_frames: int = MIN_FRAMES
) -> DataFrame:
    """Alarm list: where a model finds a shaft unbalanced for ``min_frames`` frames or more in a row.

    Frames that cannot be scored are passed over. Predictions are written once, as they are
    needed twice.
    """
    path = fresh_dir(spark, "frame-predictions")
    predict_or_sentinel(spark, tables_dir, model_id).drop("label").write.parquet(path)
    found = runs.alarm_runs(spark.read.parquet(path), min_frames)
    spec = read_table(spark, tables_dir, "models").where(F.col("model_id") == model_id).select("frame_length").first()
    info = read_table(spark, tables_dir, "recordings").select("recording_id", "machine_id", "started_at", "sample_rate_hz")

    def time_of(frame: str) -> F.Column:
        since = F.expr(f"({frame}) * {int(spec['frame_length'])} * 1000000L div sample_rate_hz")
        return F.timestamp_micros(F.unix_micros("started_at") + since)

    return found.join(info, "recording_id").select(
        "recording_id", "machine_id", "first_frame", "last_frame", "frames",
        time_of("first_frame").alias("episode_start"), time_of("last_frame + 1").alias("episode_end"),
    )


def unbalance_episodes_sql(model_id: int = DEFAULT_MODEL_ID, frame_length: int = W, min_frames: int = MIN_FRAMES) -> str:
    return f"""
WITH p AS (SELECT * FROM ({predict_or_sentinel_sql(model_id, frame_length)}) WHERE prediction <> -1),
n AS (
  SELECT *, count(*) FILTER (prediction = 0) OVER (PARTITION BY recording_id ORDER BY frame_id) AS run FROM p
),
e AS (
  SELECT recording_id, min(frame_id) AS first_frame, max(frame_id) AS last_frame, count(*) AS frames
  FROM n WHERE prediction = 1 GROUP BY recording_id, run HAVING count(*) >= {min_frames}
)
SELECT e.recording_id, r.machine_id, first_frame, last_frame, frames,
       r.started_at + to_microseconds(first_frame * {frame_length} * 1000000 // r.sample_rate_hz) AS episode_start,
       r.started_at + to_microseconds((last_frame + 1) * {frame_length} * 1000000 // r.sample_rate_hz) AS episode_end
FROM e JOIN recordings r USING (recording_id)
"""


UNBALANCE_EPISODES_SQL = unbalance_episodes_sql()


def vibration_severity_report(
    spark: SparkSession,
    tables_dir: str,
    frame_length: int = W,
    unit: float = GRAVITY,
    limits: tuple[float, float, float] = ZONE_LIMITS,
) -> DataFrame:
    """Vibration velocity of every recording and channel, and its severity zone from A (as new)
    to D (damage is likely), by which maintenance decides whether a machine may go on running.

    The median over a recording's frames counts, so that single knocks do not. Frames with
    values that are not finite, and recordings without a sample rate, are left out.
    """
    samples, recordings = (read_table(spark, tables_dir, t) for t in ("vibration_samples", "recordings"))
    frames = framing.channel_arrays(framing.frame_samples(samples, frame_length))
    usable = frames.where(severity.all_finite(F.col("v1"), F.col("v2"), F.col("v3")))
    info = recordings.where("sample_rate_hz > 0").select("recording_id", "machine_id", "sample_rate_hz")
    spectra = features.with_channel_spectra(usable.join(info, "recording_id"), frame_length)
    speeds = F.array(*[severity.velocity(f"s{c}", unit, frame_length) for c in (1, 2, 3)])
    path = fresh_dir(spark, "frame-velocities")
    spectra.select("recording_id", "machine_id", "frame_id", F.posexplode(speeds).alias("place", "velocity")).write.parquet(path)
    found = severity.medians_and_peaks(
        spark.read.parquet(path), ["recording_id", "machine_id", "place"], "velocity", "frame_id"
    )
    zone = F.lit("D")
    for name, limit in zip("CBA", reversed(limits)):
        zone = F.when(F.col("median") < limit, name).otherwise(zone)
    return found.select(
        "recording_id", "machine_id", (F.col("place") + 1).alias("channel"), "frames", F.col("median").alias("velocity"),
        F.col("peak").alias("max_velocity"), F.col("peak_at").alias("max_frame"), zone.alias("zone"),
    )


def vibration_severity_sql(frame_length: int = W) -> str:
    return f"""
WITH v AS (
  SELECT d.recording_id, r.machine_id, d.c, d.frame_id,
         sqrt(sum(2 * pow({GRAVITY} * m / (2 * pi() * k * r.sample_rate_hz), 2))) AS v
  FROM ({channel_dft_sql(frame_length)}) d JOIN recordings r USING (recording_id)
  WHERE k >= 1 AND k * r.sample_rate_hz BETWEEN 10 * {frame_length} AND 1000 * {frame_length}
  GROUP BY ALL
),
g AS (SELECT recording_id, machine_id, c, count(*) AS frames, median(v) AS velocity, max(v) AS top FROM v GROUP BY ALL)
SELECT g.recording_id, g.machine_id, CAST(g.c AS INTEGER) AS channel, frames, velocity, top AS max_velocity,
       min(frame_id) AS max_frame,
       CASE WHEN velocity < 0.71 THEN 'A' WHEN velocity < 1.8 THEN 'B' WHEN velocity < 4.5 THEN 'C' ELSE 'D' END AS zone
FROM g JOIN v ON v.recording_id = g.recording_id AND v.c = g.c AND v.v >= top * (1 - 1e-9)
GROUP BY ALL
"""


VIBRATION_SEVERITY_SQL = vibration_severity_sql()
