"""Tumbling frames of W consecutive samples per recording.

A sample's position is its rank by ``Id`` within its recording, and ``frame_id`` is that
position divided by W. Frames are assembled inside the (recording, Id block) groups that
:mod:`shaftwatch.operators.ordering` already shuffled for the positions, so frames lying
wholly inside one block are built without a second shuffle. Only the few frames that
straddle a block edge are merged from their pieces, in a small second aggregation.
Every frame holds at most W samples, so no group grows with the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shaftwatch import CHANNELS, DEFAULT_FRAME_LENGTH
from shaftwatch.functions.arith import floor_div
from shaftwatch.operators.ordering import (
    BLOCK,
    BLOCK_ROWS,
    BLOCK_START,
    DEFAULT_BLOCK_SIZE,
    with_position,
)

#: Frame numbers that one row holds at most while frame keys are listed.
KEYS_AT_ONCE = 4096

SAMPLES = "samples"
N_SAMPLES = "n_samples"


def sample_positions(
    samples: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE
) -> DataFrame:
    """Add ``sample_idx``: zero-based rank by ``Id`` within ``recording_id``."""
    return with_position(samples, "recording_id", "Id", "sample_idx", block_size)


def label_of(level: Column) -> Column:
    """0 for a balanced recording (level 0), 1 for levels 1 to 4, null when unknown."""
    return F.when(level == 0, F.lit(0)).when(level.isNotNull(), F.lit(1)).cast("int")


def frame_samples(
    samples: DataFrame,
    frame_length: int = DEFAULT_FRAME_LENGTH,
    columns: Sequence[str] = CHANNELS,
    block_size: int = DEFAULT_BLOCK_SIZE,
    complete_only: bool = True,
    group: str = "recording_id",
) -> DataFrame:
    """One row per frame: ``group``, frame_id, n_samples and ``samples``.

    ``samples`` is an array of structs (Id, *columns) in Id order; positions are ranks
    by Id within ``group`` (a recording, or a loaded file). With ``complete_only`` (the
    default) a group's last ``n mod W`` samples, which form no whole frame, are left out.
    """
    width = int(frame_length)
    if width <= 0:
        raise ValueError("frame_length must be positive")
    block = max(int(block_size), 1)
    cols = [c for c in columns if c not in ("Id", group)]
    positioned = with_position(
        samples.select("Id", group, *cols), group, "Id", "sample_idx", block, keep_block=True
    )
    frame_id = floor_div(F.col("sample_idx"), width)
    whole = (frame_id * width >= F.col(BLOCK_START)) & (
        (frame_id + 1) * width <= F.col(BLOCK_START) + F.col(BLOCK_ROWS)
    )
    parts = (
        positioned.withColumn("frame_id", frame_id)
        .withColumn("_whole", whole)
        .groupBy(group, BLOCK, "frame_id", "_whole")
        .agg(
            F.count(F.lit(1)).alias(N_SAMPLES),
            F.collect_list(F.struct("Id", *cols)).alias(SAMPLES),
        )
    )
    inside = parts.where(F.col("_whole")).select(
        group,
        "frame_id",
        F.col(N_SAMPLES).cast("int").alias(N_SAMPLES),
        F.array_sort(SAMPLES).alias(SAMPLES),
    )
    edges = parts.where(~F.col("_whole"))
    merged = edges.groupBy(group, "frame_id").agg(
        F.sum(N_SAMPLES).cast("int").alias(N_SAMPLES),
        F.array_sort(F.flatten(F.collect_list(SAMPLES))).alias(SAMPLES),
    )
    frames = inside.unionByName(merged)
    if complete_only:
        frames = frames.where(F.col(N_SAMPLES) == width)
    return frames


def channel_arrays(frames: DataFrame, columns: Sequence[str] = CHANNELS) -> DataFrame:
    """Replace ``samples`` by first_id and one array per channel (v1, v2, v3)."""
    arrays = [
        F.transform(SAMPLES, _field(c)).alias(f"v{i + 1}") for i, c in enumerate(columns)
    ]
    return frames.select(
        "*", F.col(SAMPLES)[0]["Id"].alias("first_id"), *arrays
    ).drop(SAMPLES)


def _field(name: str):
    return lambda s: s[name]


def null_count(arr: Column) -> Column:
    return F.size(F.filter(arr, lambda x: x.isNull()))


def has_nulls(*arrays: Column) -> Column:
    return F.greatest(*[F.exists(a, lambda x: x.isNull()) for a in arrays])


def with_recording(frames: DataFrame, recordings: DataFrame, *extra: str) -> DataFrame:
    """Attach level, dataset and label (and ``extra`` columns) of each frame's recording."""
    info = recordings.select("recording_id", "level", "dataset", *extra)
    return frames.join(info, "recording_id", "left").withColumn(
        "label", label_of(F.col("level"))
    )


def signal_frames(
    samples: DataFrame,
    recordings: DataFrame,
    frame_length: int = DEFAULT_FRAME_LENGTH,
    block_size: int = DEFAULT_BLOCK_SIZE,
) -> DataFrame:
    """Complete frames with channel arrays and recording labels."""
    frames = channel_arrays(frame_samples(samples, frame_length, CHANNELS, block_size))
    return with_recording(frames, recordings).select(
        "recording_id",
        "frame_id",
        "first_id",
        "level",
        "dataset",
        "label",
        "v1",
        "v2",
        "v3",
    )


def clean_frames(frames: DataFrame) -> DataFrame:
    """Frames whose three channels hold no null value."""
    return frames.where(~has_nulls(F.col("v1"), F.col("v2"), F.col("v3")))


def recording_frame_counts(
    samples: DataFrame, recordings: DataFrame, frame_length: int = DEFAULT_FRAME_LENGTH
) -> DataFrame:
    """Per recording with samples: samples, frames, tail, level, dataset and seconds."""
    width = int(frame_length)
    counts = samples.groupBy("recording_id").agg(F.count(F.lit(1)).alias("samples"))
    info = recordings.select("recording_id", "level", "dataset", "sample_rate_hz")
    return counts.join(info, "recording_id", "left").select(
        "recording_id",
        "level",
        "dataset",
        "samples",
        floor_div(F.col("samples"), width).alias("frames"),
        (F.col("samples") % width).cast("long").alias("tail"),
        (F.col("samples") / F.col("sample_rate_hz")).cast("double").alias("seconds"),
    )


def complete_frame_ids(counts: DataFrame) -> DataFrame:
    """One row per complete frame from per-recording counts, without touching samples.

    The complete frames of a recording are numbered 0..frames-1 with no gaps, so their
    keys follow from the sample count alone. They are listed in three levels, so that no row
    holds more than ``KEYS_AT_ONCE`` numbers for recordings of up to its cube of frames.
    """
    keys = counts.where(F.col("frames") > 0).withColumn("frame_id", F.lit(0).cast("long"))
    for step in (KEYS_AT_ONCE**2, KEYS_AT_ONCE, 1):
        last = F.least(F.col("frames") - 1, F.col("frame_id") + (step * KEYS_AT_ONCE - 1))
        keys = keys.withColumn("frame_id", F.explode(F.sequence("frame_id", last, F.lit(step).cast("long"))))
    return keys.withColumn("label", label_of(F.col("level")))


def frame_flags(frames: DataFrame) -> DataFrame:
    """Frames with null values or flat channels, with both counts."""
    arrays = [F.col("v1"), F.col("v2"), F.col("v3")]

    def flat(a: Column) -> Column:
        return ((null_count(a) == 0) & (F.array_min(a) == F.array_max(a))).cast("int")

    nulls = sum((null_count(a) for a in arrays[1:]), null_count(arrays[0]))
    flats = flat(arrays[0]) + flat(arrays[1]) + flat(arrays[2])
    return (
        frames.select(
            "recording_id",
            "frame_id",
            nulls.cast("int").alias("null_values"),
            flats.cast("int").alias("flat_channels"),
        )
        .where((F.col("null_values") > 0) | (F.col("flat_channels") > 0))
    )
