"""Frames assembled from the sample table read as a stream.

A sample's place is its rank by Id within its recording. Loads append ever larger Ids, but
within a load samples arrive in any order, so the stream alone cannot tell whether a smaller
Id is still to come; the stored table can. Every micro-batch therefore

1. sets aside samples that are older than a frame already emitted for their recording (they
   break the load order and change no frame) in a reject table, with the reason;
2. adds the others to the samples that wait, each written once to a folder of its own;
3. looks up in the stored table, as it is now, the first sample of each recording that has
   not arrived, and emits the whole frames that lie before it.

What a recording has emitted and which folders still hold waiting samples is one small row
per recording, written with every micro-batch. A single commit record makes frames and
progress visible together, so a job that was stopped anywhere repeats and loses no frame. A
recording's samples are spread over as many tasks as it has Id blocks.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from shaftwatch import CHANNELS, DEFAULT_FRAME_LENGTH, MEASURES
from shaftwatch.operators import framing
from shaftwatch.operators.ordering import DEFAULT_BLOCK_SIZE
from shaftwatch.sources.batches import BatchTable

SAMPLE_SCHEMA = StructType(
    [StructField("Id", LongType()), StructField("recording_id", LongType())]
    + [StructField(m, DoubleType()) for m in MEASURES]
)
PROGRESS_SCHEMA = (
    "recording_id long, frames long, last_id long, waiting array<struct<folder: string, newest: long>>"
)
TOUCHED_SCHEMA = f"{PROGRESS_SCHEMA}, newest long"
#: Stands for the last Id of a recording without frames.
FIRST = -(1 << 63)
LATE = "older than an emitted frame of its recording"


@dataclass
class FrameStream:
    """Turns streamed samples into rows of complete frames.

    ``samples`` reads the stored sample table as it is at the moment of the call. ``finish``
    turns frames (in the layout of :func:`shaftwatch.operators.framing.frame_samples`, with level,
    dataset, label and sample_rate_hz) into the rows to keep. Rows go to batches of ``sink``,
    samples that break the load order to batches of ``rejects``, and what must outlive a stop
    to ``state``.
    """

    spark: SparkSession
    samples: Callable[[], DataFrame]
    recordings: DataFrame
    finish: Callable[[DataFrame], DataFrame]
    sink: str
    rejects: str
    state: str
    frame_length: int = DEFAULT_FRAME_LENGTH
    columns: Sequence[str] = CHANNELS
    block_size: int = DEFAULT_BLOCK_SIZE
    show: bool = False

    def output(self) -> BatchTable:
        return BatchTable(self.spark, self.sink, "micro_batch")

    def emitted(self) -> DataFrame:
        """All rows of committed micro-batches."""
        paths = self.output().committed_paths()
        if not paths:
            return self.spark.createDataFrame([], self._shape())
        return self.spark.read.schema(self._shape()).parquet(*paths)

    def _shape(self) -> StructType:
        return self.finish(self._frames(self.spark.createDataFrame([], SAMPLE_SCHEMA), self._none())).schema

    def _none(self) -> DataFrame:
        return self.spark.createDataFrame([], PROGRESS_SCHEMA)

    def _frames(self, ready: DataFrame, progress: DataFrame) -> DataFrame:
        """Whole frames of samples that follow those a recording has emitted."""
        frames = framing.frame_samples(ready, self.frame_length, self.columns, self.block_size)
        before = progress.select("recording_id", F.col("frames").alias("_before"))
        numbered = frames.join(F.broadcast(before), "recording_id", "left").withColumn(
            "frame_id", F.col("frame_id") + F.coalesce("_before", F.lit(0))
        )
        return framing.with_recording(numbered.drop("_before"), self.recordings, "sample_rate_hz")

    def _missing(self, waiting: DataFrame, touched: list[Row]) -> DataFrame:
        """``touched`` with the first stored sample of each recording that has not arrived."""
        known = self.spark.createDataFrame(touched, TOUCHED_SCHEMA)
        low, high = min(r.last_id for r in touched), max(r.newest for r in touched)
        missing = (
            self.samples()
            .select("Id", "recording_id")
            .where((F.col("Id") > low) & (F.col("Id") <= high))
            .join(F.broadcast(known.select("recording_id", "last_id")), "recording_id")
            .where("Id > last_id")
            .join(waiting.select("recording_id", "Id"), ["recording_id", "Id"], "left_anti")
            .groupBy("recording_id")
            .agg(F.min("Id").alias("missing"))
        )
        rows = {r.recording_id: r.missing for r in missing.collect()}
        until = [(r.recording_id, rows.get(r.recording_id, r.newest + 1)) for r in touched]
        return self.spark.createDataFrame(until, "recording_id long, _until long")

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Handle one micro-batch; one that was committed before a stop is left alone.

        What comes to the driver is a row for each recording that the micro-batch touches.
        """
        spark, name, table = self.spark, f"b{batch_id}", self.output()
        if table.committed(name) is not None:
            return
        progress = self._none()
        if batch_id:
            progress = spark.read.schema(PROGRESS_SCHEMA).parquet(table.committed(f"b{batch_id - 1}")["progress"])
        own, path = f"{self.state}/{name}-{uuid.uuid4().hex[:8]}", table.new_attempt_path(name)
        rows = batch.select("Id", "recording_id", *self.columns).where("Id is not null and recording_id is not null")
        late = F.coalesce(F.col("Id") <= F.col("last_id"), F.lit(False))
        last = F.broadcast(progress.select("recording_id", "last_id"))
        placed = rows.join(last, "recording_id", "left").withColumn("late", late)
        placed.drop("last_id").write.parquet(f"{own}/samples")
        arrived = spark.read.schema(placed.drop("last_id").schema).parquet(f"{own}/samples")
        touched = (
            arrived.groupBy("recording_id")
            .agg(F.max(F.when(~F.col("late"), F.col("Id"))).alias("newest"), F.count_if("late").alias("n_late"))
            .join(progress, "recording_id", "left")
            .collect()
        )
        if any(r.n_late for r in touched):
            self._reject(arrived.where("late").drop("late"), name)
        folder = f"{own}/samples"
        touched = [
            Row(
                recording_id=r.recording_id,
                frames=r.frames or 0,
                last_id=FIRST if r.last_id is None else r.last_id,
                waiting=[*(r.waiting or ()), Row(folder=folder, newest=r.newest)],
                newest=max([r.newest, *(w.newest for w in r.waiting or ())]),
            )
            for r in touched
            if r.newest is not None
        ]
        moved = self._emit(arrived, touched, progress, path) if touched else []
        if not moved:
            table.write_batch(name, spark.createDataFrame([], self._shape()), path)
        if self.show:
            spark.read.schema(self._shape()).parquet(path).show(20, truncate=False)
        ends = {r.recording_id: (r.more, r.last_id) for r in moved}
        now = []
        for r in touched:
            more, last_id = ends.get(r.recording_id, (0, r.last_id))
            now.append((r.recording_id, r.frames + more, last_id, [w for w in r.waiting if w.newest > last_id]))
        changed = spark.createDataFrame(now, PROGRESS_SCHEMA)
        same = progress.join(F.broadcast(changed.select("recording_id")), "recording_id", "left_anti")
        same.unionByName(changed).coalesce(1).write.parquet(f"{own}/progress")
        table.commit(name, path, spark.range(1).select(F.lit(f"{own}/progress").alias("progress")))

    def _emit(self, arrived: DataFrame, touched: list[Row], progress: DataFrame, path: str) -> list[Row]:
        """Write the whole frames that are certain now to ``path``.

        Returns how many frames (``more``) each recording gained, and its ``last_id`` in them.
        """
        folders = sorted({w.folder for r in touched for w in r.waiting})
        known = self.spark.createDataFrame(touched, TOUCHED_SCHEMA).select("recording_id", "last_id")
        waiting = self.spark.read.schema(arrived.schema).parquet(*folders).where("not late").drop("late")
        waiting = waiting.join(F.broadcast(known), "recording_id").where("Id > last_id").drop("last_id")
        until = self._missing(waiting, touched)
        ready = waiting.join(F.broadcast(until), "recording_id").where("Id < _until").drop("_until")
        ready = ready.dropDuplicates(["recording_id", "Id"])
        ends = framing.sample_positions(ready.select("recording_id", "Id"), self.block_size)
        moved = (
            ends.where((F.col("sample_idx") + 1) % self.frame_length == 0)
            .groupBy("recording_id")
            .agg(F.max("Id").alias("last_id"), F.count(F.lit(1)).alias("more"))
            .collect()
        )
        if moved:
            self.finish(self._frames(ready, progress)).write.parquet(path)
        return moved

    def _reject(self, late: DataFrame, name: str) -> None:
        """Set late samples aside; a repeated micro-batch finds the same ones."""
        table = BatchTable(self.spark, self.rejects, "micro_batch")
        if table.committed(name) is None:
            path = table.new_attempt_path(name)
            table.write_batch(name, late.withColumn("reason", F.lit(LATE)), path)
            table.commit(name, path, self.spark.range(1))

    def run(self, stream: DataFrame, checkpoint: str, available_now: bool = True) -> DataFrame | StreamingQuery:
        """Handle what has arrived and return all rows so far; or keep running, about once a
        second, and return the query."""
        writer = stream.writeStream.foreachBatch(self.add).option("checkpointLocation", checkpoint)
        if not available_now:
            return writer.trigger(processingTime="1 second").start()
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return self.emitted()


def read_sample_stream(
    spark: SparkSession, source: str, max_files_per_trigger: int = 1
) -> DataFrame:
    """The sample table's files as a stream, a bounded number of files per micro-batch."""
    return (
        spark.readStream.schema(SAMPLE_SCHEMA)
        .option("maxFilesPerTrigger", str(max_files_per_trigger))
        .parquet(source)
    )


def run_to_sink(
    frames: DataFrame,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
    sink_format: str = "parquet",
) -> DataFrame | StreamingQuery:
    """Append a streaming DataFrame to a sink.

    With ``available_now`` it processes what has arrived, stops, and returns the sink's
    rows. Otherwise it runs on a one-second trigger, and the running query is returned (as
    it is for the console, which keeps no rows).

    ``sink_format`` "parquet" (the default) is an exactly-once file sink at ``sink``;
    "console" prints every micro-batch in full, for watching a monitor by hand.
    """
    writer = frames.writeStream.option("checkpointLocation", checkpoint).outputMode("append")
    if sink_format == "console":
        writer = writer.format("console").option("truncate", "false").option("numRows", 20)
    else:
        writer = writer.format(sink_format).option("path", sink)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 second"
    )
    query = writer.start()
    if available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
        if sink_format != "console":
            return frames.sparkSession.read.format(sink_format).schema(frames.schema).load(sink)
    return query
