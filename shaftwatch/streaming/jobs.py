"""Structured Streaming jobs: frames, predictions, dominant frequencies and messages
from the streamed sample table; quarantine and inference on the sensor topic.

Every job takes its source, sink and checkpoint location, reads a bounded amount per
micro-batch and appends to a Parquet sink exactly once. Run with ``available_now`` (the
default) a job processes what has arrived, stops and returns the sink's rows; otherwise it
keeps running on a one-second trigger and returns the query. ``sink_format`` "console"
prints the rows: of messages instead of writing them, of samples as well.

Jobs over the sample table also take ``samples``, a function that reads the stored table, as
a frame's place is certain only when no earlier sample is missing. Their sinks are made of
committed micro-batches, read with :meth:`shaftwatch.streaming.frames.FrameStream.emitted`.
Samples that arrive after a later frame of their recording go to ``rejects`` (by default the
folder of the sink with ``-rejected``), with the reason. Further ``options`` are those of
:func:`_sample_job`.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, DoubleType

from shaftwatch import CHANNELS, DEFAULT_FRAME_LENGTH, MEASURES
from shaftwatch.functions import spectrum
from shaftwatch.operators import features, framing, models, publishing, scoring
from shaftwatch.operators.ordering import DEFAULT_BLOCK_SIZE
from shaftwatch.sources import messages
from shaftwatch.sources.batches import BatchTable
from shaftwatch.streaming import frames as sframes

W = DEFAULT_FRAME_LENGTH
#: Most files of a version of the hourly counts.
VERSION_FILES = 8


def _sample_job(
    spark: SparkSession,
    source: str,
    samples: Callable[[], DataFrame],
    recordings: DataFrame,
    sink: str,
    checkpoint: str,
    finish: Callable[[DataFrame], DataFrame],
    frame_length: int,
    columns: Sequence[str] = CHANNELS,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
    block_size: int = DEFAULT_BLOCK_SIZE,
    sink_format: str = "parquet",
    rejects: str | None = None,
) -> DataFrame | StreamingQuery:
    """Run ``finish`` over frames as their samples complete."""
    job = sframes.FrameStream(
        spark, samples, recordings, finish, sink.rstrip("/"), rejects or f"{sink.rstrip('/')}-rejected",
        f"{checkpoint.rstrip('/')}-frames", frame_length, columns, block_size, sink_format == "console",
    )
    return job.run(sframes.read_sample_stream(spark, source, max_files_per_trigger), checkpoint, available_now)


def stream_frames(
    spark: SparkSession,
    source: str,
    samples: Callable[[], DataFrame],
    recordings: DataFrame,
    sink: str,
    checkpoint: str,
    frame_length: int = W,
    **options,
) -> DataFrame | StreamingQuery:
    """Frames as their samples complete; returns all frames so far."""

    def finish(frames: DataFrame) -> DataFrame:
        return framing.channel_arrays(frames).select(
            "recording_id", "frame_id", "first_id", "level", "dataset", "label", "v1", "v2", "v3"
        )

    return _sample_job(spark, source, samples, recordings, sink, checkpoint, finish, frame_length, **options)


def stream_predictions(
    spark: SparkSession,
    source: str,
    samples: Callable[[], DataFrame],
    recordings: DataFrame,
    models_df: DataFrame,
    params: DataFrame,
    model_id: int,
    sink: str,
    checkpoint: str,
    **options,
) -> DataFrame | StreamingQuery:
    """Predictions (1, 0, -1) of one model for frames as they complete.

    The model is checked at start: an incomplete model stops the job before it reads.
    """
    nets = models.load_networks(models_df, params, [model_id])
    frame_length = nets[0].frame_length

    def finish(frames: DataFrame) -> DataFrame:
        scored = scoring.predict(spark, framing.channel_arrays(frames), nets, frame_length, (), ("label",))
        return scored.select("recording_id", "frame_id", "label", "prediction")

    return _sample_job(spark, source, samples, recordings, sink, checkpoint, finish, frame_length, **options)


def stream_dominant_frequencies(
    spark: SparkSession,
    source: str,
    samples: Callable[[], DataFrame],
    recordings: DataFrame,
    sink: str,
    checkpoint: str,
    frame_length: int = W,
    **options,
) -> DataFrame | StreamingQuery:
    """Dominant frequency of each channel for clean frames as they complete."""

    def finish(frames: DataFrame) -> DataFrame:
        clean = framing.clean_frames(framing.channel_arrays(frames))
        return features.dominant_bins(features.with_channel_spectra(clean, frame_length), frame_length)

    return _sample_job(spark, source, samples, recordings, sink, checkpoint, finish, frame_length, **options)


def stream_frame_messages(
    spark: SparkSession,
    source: str,
    samples: Callable[[], DataFrame],
    recordings: DataFrame,
    sink: str,
    checkpoint: str,
    frame_length: int = W,
    **options,
) -> DataFrame | StreamingQuery:
    """One message per frame once its samples are complete, written to a folder sink."""
    finish = publishing.frame_messages
    return _sample_job(spark, source, samples, recordings, sink, checkpoint, finish, frame_length, MEASURES, **options)


def read_topic(
    spark: SparkSession,
    source: str,
    max_per_trigger: int = 1,
    kafka_options: dict | None = None,
) -> DataFrame:
    """The sensor topic as a stream: Kafka when options are given, else landed files.

    Intake is capped per micro-batch: ``maxOffsetsPerTrigger`` for Kafka (one message,
    the classic monitoring setting), ``maxFilesPerTrigger`` for files.
    """
    if kafka_options:
        raw = (
            spark.readStream.format("kafka")
            .options(**kafka_options)
            .option("maxOffsetsPerTrigger", str(max_per_trigger))
            .load()
        )
        return raw.select(
            "key",
            "value",
            "topic",
            F.col("partition").alias("kafka_partition"),
            F.col("offset").alias("kafka_offset"),
            "timestamp",
            F.col("timestampType").alias("timestamp_type"),
        )
    return (
        spark.readStream.schema(messages.MESSAGE_SCHEMA)
        .option("maxFilesPerTrigger", str(max_per_trigger))
        .parquet(source)
    )


def stream_quarantine(
    spark: SparkSession,
    topic: DataFrame,
    sink: str,
    checkpoint: str,
    frame_length: int = W,
    available_now: bool = True,
    sink_format: str = "parquet",
) -> DataFrame | StreamingQuery:
    """Unusable records of the topic with their reason, appended to a quarantine table."""
    decoded = messages.decode(topic, frame_length)
    out = decoded.where(F.col("reason").isNotNull()).select(
        *messages.RECORD_KEYS,
        F.col("timestamp").alias("kafka_timestamp"),
        F.col("value").cast("string").alias("value"),
        "reason",
    )
    return sframes.run_to_sink(out, sink, checkpoint, available_now, sink_format)


def message_predictions(
    spark: SparkSession,
    topic: DataFrame,
    models_df: DataFrame,
    params: DataFrame,
    model_id: int,
    score_incomplete_model: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Status and prediction (1, 0, or -1 when unusable) of every record, streamed or not.

    The model is checked at once: an incomplete one raises unless ``score_incomplete_model``
    is set, in which case every prediction is -1. ``keep`` names columns to carry along.
    """
    spec = models_df.where(F.col("model_id") == model_id).first()
    if spec is None:
        raise models.IncompleteModel(f"model {model_id} does not exist")
    frame_length = int(spec["frame_length"])
    try:
        nets = models.load_networks(models_df, params, [model_id])
    except models.IncompleteModel:
        if not score_incomplete_model:
            raise
        nets = []
    decoded = messages.serving_features(messages.decode(topic, frame_length), frame_length)
    usable = F.col("status") != "invalid"
    if nets:
        net = nets[0]
        none = F.lit(None).cast(ArrayType(DoubleType()))
        if net.layout == features.CONCAT:
            joined = F.concat(F.col("x1"), F.col("x2"), F.col("x3"))
            concat = spectrum.remove_dc(
                spectrum.magnitude_spectrum(joined, frame_length // 2), frame_length // 2
            )
            inter = none
        else:
            concat = none
            inter = F.col("features").cast(ArrayType(DoubleType()))
        prob = F.element_at(models.probabilities(spark, nets, concat, inter), 1)
        pred = F.when(~usable, F.lit(-1)).otherwise(
            models.prediction(prob, F.lit(float(net.threshold)))
        )
    else:
        pred = F.lit(-1)
    return decoded.select(
        *messages.RECORD_KEYS,
        F.col("timestamp").alias("kafka_timestamp"),
        "status",
        pred.cast("int").alias("prediction"),
        *keep,
    )


def stream_inference(
    spark: SparkSession,
    topic: DataFrame,
    models_df: DataFrame,
    params: DataFrame,
    model_id: int,
    sink: str,
    checkpoint: str,
    score_incomplete_model: bool = False,
    available_now: bool = True,
    sink_format: str = "parquet",
) -> DataFrame | StreamingQuery:
    """Score every record of the topic with one saved model; see :func:`message_predictions`."""
    out = message_predictions(spark, topic, models_df, params, model_id, score_incomplete_model)
    return sframes.run_to_sink(out, sink, checkpoint, available_now, sink_format)


def _window_table(spark: SparkSession, sink: str) -> BatchTable:
    return BatchTable(spark, sink, "version")


def unbalance_windows(spark: SparkSession, sink: str) -> DataFrame | None:
    """The current row of every window that :func:`live_unbalance_monitor` keeps at ``sink``;
    None before its first micro-batch."""
    commits = _window_table(spark, sink).commits()
    return None if commits is None else spark.read.parquet(commits.agg(F.max_by("path", "version")).first()[0])


def live_unbalance_monitor(
    spark: SparkSession,
    topic: DataFrame,
    models_df: DataFrame,
    params: DataFrame,
    model_id: int,
    sink: str,
    checkpoint: str,
    window: str = "1 hour",
    available_now: bool = False,
    show: bool = False,
) -> DataFrame | StreamingQuery:
    """Keep counting how many messages of each window were balanced, unbalanced or unusable.

    Every record counts once, in the window of its own timestamp, however late it arrives.
    The counts live in the checkpoint, one row per topic and window; each micro-batch
    replaces the table at ``sink`` by a new version, which becomes visible as a whole; one that
    is repeated after a stop gives the same version. Read the table with :func:`unbalance_windows`. The job runs about once a second until the returned query is
    stopped; with ``available_now`` it ends with what has arrived and returns the table.
    ``show`` prints 20 rows of every version.
    """
    scored = message_predictions(spark, topic, models_df, params, model_id)
    counted = scored.groupBy("topic", F.window("kafka_timestamp", window).alias("_w")).agg(
        F.count(F.lit(1)).alias("messages"),
        *[F.count_if(F.col("prediction") == p).alias(name) for name, p in (("invalid", -1), ("balanced", 0), ("unbalanced", 1))],
    )
    usable = F.col("messages") - F.col("invalid")
    rows = counted.select(
        "topic", F.col("_w.start").alias("window_start"), "messages", "invalid", "balanced", "unbalanced",
        F.when(usable > 0, F.col("unbalanced") / usable).alias("unbalanced_share"),
    )

    def replace(version: DataFrame, batch_id: int) -> None:
        table, name = _window_table(spark, sink), f"b{batch_id}"
        path = table.new_attempt_path(name)
        # Few files, while each part of the state keeps a task of its own.
        table.write_batch(name, version.repartition(VERSION_FILES), path)
        table.commit(name, path, spark.range(1).select(F.lit(batch_id).cast("long").alias("version")))
        if show:
            spark.read.parquet(path).orderBy(F.desc("window_start"), "topic").show(20, truncate=False)

    writer = rows.writeStream.outputMode("complete").foreachBatch(replace).option("checkpointLocation", checkpoint)
    if not available_now:
        return writer.trigger(processingTime="1 second").start()
    writer.trigger(availableNow=True).start().awaitTermination()
    found = unbalance_windows(spark, sink)
    return spark.createDataFrame([], rows.schema) if found is None else found
