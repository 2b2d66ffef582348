"""The per-recording health report: quality, stuck sensors, vibration level and the
share of frames a model finds unbalanced, in one row per recording."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shaftwatch import DEFAULT_FRAME_LENGTH
from shaftwatch.plans import frames, models, spectra
from shaftwatch.tables import read_table

W = DEFAULT_FRAME_LENGTH


def recording_health_report(
    spark: SparkSession, tables_dir: str, model_id: int = models.DEFAULT_MODEL_ID
) -> DataFrame:
    """One row per recording with samples: samples and complete frames; frames flagged for
    null values or a flat channel; stuck-value spans and the samples they cover; the
    largest RMS drift of any channel against the recording's first minute; and the
    unbalanced share under ``model_id`` (frames of that model's length)."""
    counts = frames.frame_counts(spark, tables_dir)
    flagged = frames.frame_quality(spark, tables_dir).groupBy("recording_id").agg(
        F.count(F.lit(1)).alias("flagged_frames")
    )
    stuck = frames.stuck_channel_spans(spark, tables_dir).groupBy("recording_id").agg(
        F.count(F.lit(1)).alias("stuck_spans"), F.sum("n_samples").alias("stuck_samples")
    )
    drift = spectra.frame_rms_trend(spark, tables_dir).groupBy("recording_id").agg(
        F.max("drift").alias("max_rms_drift")
    )
    rate = models.recording_unbalance_rate(spark, tables_dir, model_id).select(
        "recording_id", "machine_id", "unbalanced_share"
    )
    zero = F.lit(0).cast("long")
    return (
        counts.join(flagged, "recording_id", "left")
        .join(stuck, "recording_id", "left")
        .join(drift, "recording_id", "left")
        .join(rate, "recording_id", "left")
        .select(
            "recording_id",
            "machine_id",
            "level",
            "dataset",
            "samples",
            "frames",
            F.coalesce(F.col("flagged_frames"), zero).alias("flagged_frames"),
            F.coalesce(F.col("stuck_spans"), zero).alias("stuck_spans"),
            F.coalesce(F.col("stuck_samples"), zero).alias("stuck_samples"),
            "max_rms_drift",
            "unbalanced_share",
        )
    )


def recording_health_report_sql(model_id: int = models.DEFAULT_MODEL_ID) -> str:
    return f"""
WITH c AS ({frames.FRAME_COUNTS_SQL}),
q AS (SELECT recording_id, count(*) AS flagged_frames FROM ({frames.FRAME_QUALITY_SQL}) GROUP BY 1),
s AS (
  SELECT recording_id, count(*) AS stuck_spans, sum(n_samples) AS stuck_samples
  FROM ({frames.STUCK_CHANNEL_SPANS_SQL}) GROUP BY 1
),
d AS (SELECT recording_id, max(drift) AS max_rms_drift FROM ({spectra.FRAME_RMS_TREND_SQL}) GROUP BY 1),
u AS (
  SELECT recording_id, machine_id, unbalanced_share
  FROM ({models.recording_unbalance_rate_sql(model_id)})
)
SELECT c.recording_id, u.machine_id, c.level, c.dataset, c.samples, c.frames,
       coalesce(q.flagged_frames, 0) AS flagged_frames, coalesce(s.stuck_spans, 0) AS stuck_spans,
       coalesce(s.stuck_samples, 0) AS stuck_samples, d.max_rms_drift, u.unbalanced_share
FROM c LEFT JOIN q USING (recording_id) LEFT JOIN s USING (recording_id)
LEFT JOIN d USING (recording_id) LEFT JOIN u USING (recording_id)
"""


RECORDING_HEALTH_REPORT_SQL = recording_health_report_sql()


def weekly_unbalance_trend(
    spark: SparkSession, tables_dir: str, model_id: int = models.DEFAULT_MODEL_ID
) -> DataFrame:
    """Per machine and calendar week (Monday start, UTC) of the recordings' start times:
    recordings, frames scored, invalid and unbalanced frames and the unbalanced share
    under ``model_id``, so that a machine's drift toward unbalance shows over months."""
    rate = models.recording_unbalance_rate(spark, tables_dir, model_id).where(
        F.col("machine_id").isNotNull()
    )
    starts = read_table(spark, tables_dir, "recordings").select("recording_id", "started_at")
    weekly = (
        rate.join(starts, "recording_id")
        .withColumn("week_start", _utc_week_start(F.col("started_at")))
        .groupBy("machine_id", "week_start")
        .agg(
            F.count(F.lit(1)).alias("recordings"),
            F.sum("frames").alias("frames"),
            F.sum("invalid").alias("invalid"),
            F.sum("unbalanced").alias("unbalanced"),
        )
    )
    return weekly.withColumn(
        "unbalanced_share",
        F.when(
            F.col("frames") - F.col("invalid") > 0,
            F.col("unbalanced") / (F.col("frames") - F.col("invalid")),
        ),
    )


def _utc_week_start(ts):
    """The Monday (UTC) of a timestamp's week, whatever the session time zone: days since
    1970-01-01, a Thursday, minus the days since the last Monday."""
    days = F.floor(F.unix_seconds(ts) / 86400).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days - F.pmod(days + 3, F.lit(7)))


def weekly_unbalance_trend_sql(model_id: int = models.DEFAULT_MODEL_ID, frame_length: int = W) -> str:
    """``frame_length`` is the model's frame length."""
    return f"""
WITH u AS ({models.recording_unbalance_rate_sql(model_id, frame_length)}),
w AS (
  SELECT u.machine_id, CAST(date_trunc('week', r.started_at AT TIME ZONE 'UTC') AS DATE) AS week_start,
         count(*) AS recordings, sum(u.frames) AS frames, sum(u.invalid) AS invalid,
         sum(u.unbalanced) AS unbalanced
  FROM u JOIN recordings r USING (recording_id)
  WHERE u.machine_id IS NOT NULL
  GROUP BY 1, 2
)
SELECT *, CASE WHEN frames - invalid > 0 THEN unbalanced / (frames - invalid) END AS unbalanced_share
FROM w
"""


WEEKLY_UNBALANCE_TREND_SQL = weekly_unbalance_trend_sql()
