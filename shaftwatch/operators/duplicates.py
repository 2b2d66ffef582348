"""Repeated loads in the sample table and redelivered or late records on the topic.

All of these are aggregations on the repeated content itself, so a hot value is folded
map-side before any shuffle; no group's rows are ever collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shaftwatch import MEASURES
from shaftwatch.functions.arith import floor_div


def first_occurrences(samples: DataFrame) -> DataFrame:
    """Rows whose measure tuple does not occur at a smaller Id of the same recording.

    Grouping keeps null equal to null, and the smallest Id of each group is the row that
    stays. Id and values come back unchanged (grouping itself would turn -0.0 into 0.0).
    """
    return (
        samples.groupBy("recording_id", *MEASURES)
        .agg(F.min("Id").alias("Id"), F.min_by(F.struct(*MEASURES), "Id").alias("_first"))
        .select("Id", "recording_id", "_first.*")
    )


def repeated_loads(samples: DataFrame) -> DataFrame:
    """Per recording with repeats: rows, distinct tuples, repeated rows, first repeat."""
    kept = first_occurrences(samples)
    totals = samples.groupBy("recording_id").agg(F.count(F.lit(1)).alias("rows"))
    distinct = kept.groupBy("recording_id").agg(
        F.count(F.lit(1)).alias("distinct_rows")
    )
    repeats = (
        samples.select("Id", "recording_id")
        .join(kept.select("Id"), "Id", "left_anti")
        .groupBy("recording_id")
        .agg(F.min("Id").alias("first_repeat_id"))
    )
    return (
        totals.join(distinct, "recording_id")
        .join(repeats, "recording_id")
        .select(
            "recording_id",
            "rows",
            "distinct_rows",
            (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
            "first_repeat_id",
        )
    )


def redelivered_messages(messages: DataFrame) -> DataFrame:
    """Groups of two or more records with the same topic, key and value bytes.

    Values (up to a megabyte each) are grouped by their length and SHA-256 digest rather
    than by the bytes themselves, so the shuffle carries 40 bytes per record instead of
    the payload; two different values with the same length and digest are not a
    practical possibility. A null value groups with null values.
    """
    earliest = F.min(
        F.struct(
            F.col("timestamp").alias("t"),
            F.col("kafka_partition").alias("p"),
            F.col("kafka_offset").alias("o"),
        )
    )
    grouped = (
        messages.withColumn("_digest", F.sha2(F.col("value"), 256))
        .withColumn("_length", F.length("value"))
        .groupBy("topic", "key", "_length", "_digest")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            earliest.alias("_first"),
            F.max("timestamp").alias("last_timestamp"),
        )
        .where(F.col("copies") >= 2)
    )
    return grouped.select(
        "topic",
        F.col("key").cast("string").alias("key"),
        "copies",
        F.col("_first.t").alias("first_timestamp"),
        "last_timestamp",
        F.col("_first.p").alias("first_partition"),
        F.col("_first.o").alias("first_offset"),
    )


def late_records(messages: DataFrame, block_size: int = 1 << 16) -> DataFrame:
    """Records older than some record at a smaller offset of the same partition.

    The running maximum of earlier timestamps is computed in two levels, like positions:
    per (partition, offset block) a block maximum, then a running maximum over blocks
    (a small table), then a running maximum inside each block. A partition, which can
    hold a large share of the topic, is never sorted in one task.
    """
    keys = ["topic", "kafka_partition"]
    rec = messages.select(
        *keys,
        "kafka_offset",
        F.col("timestamp").alias("kafka_timestamp"),
        floor_div(F.col("kafka_offset"), block_size).alias("_blk"),
    )
    block_max = rec.groupBy(*keys, "_blk").agg(F.max("kafka_timestamp").alias("_bmax"))
    earlier_blocks = (
        Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    )
    block_max = block_max.withColumn("_prior", F.max("_bmax").over(earlier_blocks)).drop(
        "_bmax"
    )
    inside = (
        Window.partitionBy(*keys, "_blk")
        .orderBy("kafka_offset")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    joined = rec.join(block_max, [*keys, "_blk"]).withColumn(
        "_before", F.greatest(F.col("_prior"), F.max("kafka_timestamp").over(inside))
    )
    lag = F.unix_micros(F.col("_before")) - F.unix_micros(F.col("kafka_timestamp"))
    return joined.where(F.col("_before") > F.col("kafka_timestamp")).select(
        *keys,
        "kafka_offset",
        "kafka_timestamp",
        (lag / F.lit(1_000_000.0)).alias("lag_seconds"),
    )
