"""Frame messages: one JSON array of samples per complete frame, keyed by frame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shaftwatch import MEASURES
from shaftwatch.operators import framing

#: No message is lost or doubled by the producer, and whole frames travel compressed.
PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.enable.idempotence": "true",
    "kafka.compression.type": "snappy",
    "kafka.linger.ms": "5",
    "kafka.batch.size": "32768",
}


def message_key(recording_id: F.Column, frame_id: F.Column) -> F.Column:
    """``recording_id:frame_id``: the same frame always gets the same key, so a retried
    publication can be recognised downstream."""
    return F.concat_ws(":", recording_id.cast("string"), frame_id.cast("string"))


def frame_messages(frames: DataFrame, random_keys: bool = False) -> DataFrame:
    """Messages from frames holding ``samples`` structs of Id and the five measures.

    A null measure is written as JSON null rather than left out. Keys are
    ``recording_id:frame_id`` unless ``random_keys`` asks for a random UUID per message.
    """
    value = F.to_json(F.col(framing.SAMPLES), {"ignoreNullFields": "false"})
    key = F.expr("uuid()") if random_keys else message_key(F.col("recording_id"), F.col("frame_id"))
    return frames.select(
        "recording_id",
        "frame_id",
        key.alias("key"),
        value.alias("value"),
        F.col(framing.SAMPLES)[0]["Id"].alias("first_id"),
        F.element_at(framing.SAMPLES, -1)["Id"].alias("last_id"),
        F.col(framing.N_SAMPLES).cast("int").alias("n_samples"),
    )


def sample_table_messages(samples: DataFrame, frame_length: int) -> DataFrame:
    """One message per complete frame of the sample table."""
    frames = framing.frame_samples(samples, frame_length, MEASURES)
    return frame_messages(frames)


def write_messages(messages: DataFrame, sink: str, kafka_options: dict | None = None) -> None:
    """Write messages to a folder sink (Parquet), or to a Kafka topic when options are given.

    Kafka writes need the Spark Kafka connector on the classpath and ``kafka.*`` options
    such as ``kafka.bootstrap.servers`` plus ``topic``; they override ``PRODUCER_OPTIONS``.
    """
    if kafka_options:
        options = PRODUCER_OPTIONS | kafka_options
        messages.select("key", "value").write.format("kafka").options(**options).save()
    else:
        messages.write.mode("errorifexists").parquet(sink)
