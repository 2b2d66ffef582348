"""Runs of repeated values along a recording: a gaps-and-islands pass without ranking a
recording in one task.

After block-wise positions (see :mod:`shaftwatch.operators.ordering`), each sample is
compared with the previous one of its recording: inside an Id block by a window lag, and
for the first sample of a block against the last sample of the previous block, taken
from a small per-block table. Runs are summed up where their block lies, so samples are
shuffled once. Only runs that are long enough or touch an edge of their block leave it, to be
joined with their continuation in the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shaftwatch import CHANNELS
from shaftwatch.operators.ordering import BLOCK, DEFAULT_BLOCK_SIZE, block_of, with_position


def repeated_value_runs(
    samples: DataFrame, min_length: int = 16, block_size: int = DEFAULT_BLOCK_SIZE
) -> DataFrame:
    """Per recording and channel, maximal runs of at least ``min_length`` consecutive
    samples holding exactly the same non-null value."""
    samples = samples.select("Id", "recording_id", *CHANNELS)
    positioned = with_position(samples, "recording_id", "Id", "sample_idx", block_size, keep_block=True)
    keys = ["recording_id", "channel"]
    # One row per block: its last Id, and the values of the previous block's last sample.
    tails = samples.groupBy("recording_id", block_of("Id", block_size).alias(BLOCK)).agg(
        F.max("Id").alias("_end"), *[F.max_by(c, "Id").alias(f"_last_{c}") for c in CHANNELS]
    )
    blocks = Window.partitionBy("recording_id").orderBy(BLOCK)
    carried = [F.lag(f"_last_{c}").over(blocks).alias(f"_carry_{c}") for c in CHANNELS]
    rows = positioned.join(tails.select("recording_id", BLOCK, "_end", *carried), ["recording_id", BLOCK])
    in_block = Window.partitionBy("recording_id", BLOCK).orderBy("Id")
    first_in_block = F.row_number().over(in_block) == 1
    for c in CHANNELS:
        rows = rows.withColumn(f"_prev_{c}", F.when(first_in_block, F.col(f"_carry_{c}")).otherwise(F.lag(c).over(in_block)))
    for c in CHANNELS:
        prev = F.col(f"_prev_{c}")
        start = (F.col(c).isNull() | prev.isNull() | (F.col(c) != prev)).cast("long")
        # 0 for samples that continue a run of the previous block.
        rows = rows.withColumn(f"_run_{c}", F.sum(start).over(in_block.rowsBetween(Window.unboundedPreceding, 0)))
    channels = [
        F.struct(F.lit(i + 1).alias("channel"), F.col(c).alias("value"), F.col(f"_run_{c}").alias("_run"))
        for i, c in enumerate(CHANNELS)
    ]
    long = rows.select("recording_id", BLOCK, "Id", "sample_idx", "_end", F.explode(F.array(*channels)).alias("_c"))
    long = long.select("recording_id", BLOCK, "Id", "sample_idx", "_end", "_c.*").where(F.col("value").isNotNull())
    parts = long.groupBy("recording_id", BLOCK, "channel", "_run").agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.min("Id").alias("start_id"),
        F.max("Id").alias("end_id"),
        F.min("sample_idx").alias("start_idx"),
        F.first("value").alias("value"),
        F.first("_end").alias("_end"),
    )
    parts = parts.where((F.col("n_samples") >= min_length) | (F.col("_run") == 0) | (F.col("end_id") == F.col("_end")))
    in_order = Window.partitionBy(*keys).orderBy(BLOCK, "_run").rowsBetween(Window.unboundedPreceding, 0)
    whole = parts.withColumn("_whole", F.count_if(F.col("_run") > 0).over(in_order))
    runs = whole.groupBy(*keys, "_whole").agg(
        F.sum("n_samples").alias("n_samples"),
        F.min("start_id").alias("start_id"),
        F.max("end_id").alias("end_id"),
        F.min("start_idx").alias("start_idx"),
        F.first("value").alias("value"),
    )
    return runs.where(F.col("n_samples") >= min_length).select(
        "recording_id",
        F.col("channel").cast("int").alias("channel"),
        "start_id",
        "end_id",
        "start_idx",
        "n_samples",
        "value",
    )


def alarm_runs(
    scored: DataFrame, min_frames: int = 5, block_size: int = 1 << 16
) -> DataFrame:
    """Per recording, runs of at least ``min_frames`` frames predicted 1.

    ``scored`` has recording_id, frame_id and prediction; frames predicted -1 are passed over. All
    frames of a run have the same number of balanced frames before them, which is counted
    inside blocks of ``block_size`` frames and carried over by the blocks' totals.
    """
    usable = scored.where("prediction <> -1").select(
        "recording_id", "frame_id", (F.col("prediction") == 0).cast("long").alias("_zero"),
        F.floor(F.col("frame_id") / block_size).alias(BLOCK),
    )
    earlier = Window.partitionBy("recording_id").orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    # One row per block of frames.
    before = usable.groupBy("recording_id", BLOCK).agg(F.sum("_zero").alias("_n")).select(
        "recording_id", BLOCK, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")
    )
    inside = Window.partitionBy("recording_id", BLOCK).orderBy("frame_id")
    numbered = usable.join(before, ["recording_id", BLOCK]).withColumn("_run", F.col("_before") + F.sum("_zero").over(inside))
    return (
        numbered.where("_zero = 0")
        .groupBy("recording_id", "_run")
        .agg(F.min("frame_id").alias("first_frame"), F.max("frame_id").alias("last_frame"), F.count(F.lit(1)).alias("frames"))
        .where(F.col("frames") >= min_frames)
        .drop("_run")
    )
