"""The whole monitoring chain: raw recording files to predictions, one call per run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shaftwatch.operators import models
from shaftwatch.sources import loader
from shaftwatch.sources.batches import BatchTable
from shaftwatch.sources.csv_lines import read_line_files
from shaftwatch.streaming.jobs import message_predictions

PREDICTIONS = (
    "file_name string, recording_id long, frame_id long, key string, frame_start timestamp, prediction int"
)


def monitor_recording_files(
    spark: SparkSession,
    root: str,
    recordings: DataFrame,
    models_df: DataFrame,
    params: DataFrame,
    model_id: int,
    samples: str,
    quarantine: str,
    messages: str,
    predictions: str,
    kafka_options: dict | None = None,
) -> DataFrame:
    """Load every new file below ``root``, publish its frames and score each message.

    The last four folders are the targets: ``samples`` (the sample table), ``quarantine``
    (rejected lines with their reason), ``messages`` (one per complete frame) and
    ``predictions``. With ``kafka_options`` messages also go to a topic. Each step takes what the
    step before it has committed and it has not, so a run that was stopped anywhere is finished
    by the next one, with nothing lost or repeated. An incomplete model stops the job
    before anything is loaded. Returns the predictions of all runs: ``frame_start`` is when the
    frame began, and ``file_name`` is relative to ``root``.
    """
    network = models.load_networks(models_df, params, [model_id])[0]
    loader.load_files(spark, read_line_files(spark, root, root=root), recordings, samples, quarantine)
    loader.publish_loaded(spark, samples, messages, network.frame_length, kafka_options)

    published, scored = BatchTable(spark, messages, "publish_batch"), BatchTable(spark, predictions, "scored_batch")
    sent = published.commits()
    # One row per load.
    for row in [] if sent is None else sorted(sent.select("batch", "path").distinct().collect()):
        if scored.committed(row.batch) is None:
            found = _scored(spark, spark.read.parquet(row.path), recordings, models_df, params, model_id, network.frame_length)
            path = scored.new_attempt_path(row.batch)
            scored.write_batch(row.batch, found, path)
            scored.commit(row.batch, path, spark.range(1))
    paths = scored.committed_paths()
    return spark.read.schema(PREDICTIONS).parquet(*paths) if paths else spark.createDataFrame([], PREDICTIONS)


def _scored(
    spark: SparkSession,
    messages: DataFrame,
    recordings: DataFrame,
    models_df: DataFrame,
    params: DataFrame,
    model_id: int,
    frame_length: int,
) -> DataFrame:
    """Prediction and start time of every message of one load."""
    records = messages.select(
        F.lit("").alias("topic"),
        F.lit(0).alias("kafka_partition"),
        F.lit(0).cast("long").alias("kafka_offset"),
        F.lit(None).cast("timestamp").alias("timestamp"),
        F.col("value").cast("binary").alias("value"),
        "recording_id",
        "frame_id",
        "key",
    )
    found = message_predictions(spark, records, models_df, params, model_id, keep=("recording_id", "frame_id", "key"))
    info = recordings.select("recording_id", F.col("source_file").alias("file_name"), "started_at", "sample_rate_hz")
    late_by = F.expr(f"frame_id * {frame_length} * 1000000L div sample_rate_hz")
    return found.join(info, "recording_id").select(
        "file_name",
        "recording_id",
        "frame_id",
        "key",
        F.timestamp_micros(F.unix_micros("started_at") + late_by).alias("frame_start"),
        "prediction",
    )
