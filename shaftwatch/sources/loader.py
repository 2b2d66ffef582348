"""Loading arrived recording files into the sample table, and publishing what was loaded.

The sample table is a :class:`~shaftwatch.sources.batches.BatchTable`: every load run is
one committed batch. A run

1. finishes the batch of a stopped run, if an intent has no commit, with the same files
   and the same first Id, so that no line is lost or loaded twice;
2. takes the files of the line table that no committed batch has loaded;
3. records an intent (files and first Id), validates every line, gives accepted lines
   new Ids (larger than every existing Id, increasing with line_no within a file) and
   writes accepted rows and rejected lines, the latter to a quarantine table;
4. commits the batch, which makes the rows visible.

New Ids come from per-file counts of accepted lines, a small table with one row per file,
so no task ever ranks lines across files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from shaftwatch import MEASURES
from shaftwatch.operators import framing, publishing
from shaftwatch.sources import csv_lines
from shaftwatch.sources.batches import BatchTable, new_batch_id

# Rows per written file: the load is appended in batches of this many rows.
DEFAULT_BATCH_ROWS = 10_000
SAMPLE_COLUMNS = ("Id", "recording_id", *MEASURES)
_INTENT_SCHEMA = StructType(
    [StructField("file_name", StringType()), StructField("base_id", LongType())]
)


@dataclass
class LoadResult:
    batches: list[str]
    rows: DataFrame | None


def seed_table(spark: SparkSession, samples: DataFrame, table_root: str) -> None:
    """Start a sample table from existing rows, committed as its first batch."""
    table = BatchTable(spark, table_root)
    batch = "b0initial"
    path = table.new_attempt_path(batch)
    table.write_batch(batch, samples.select(*SAMPLE_COLUMNS), path)
    last = samples.agg(F.max("Id")).first()[0]
    record = spark.createDataFrame(
        [(None, None, int(last) if last is not None else None)],
        "file_name string, base_id bigint, last_id bigint",
    )
    table.commit(batch, path, record)


def read_samples(spark: SparkSession, table_root: str) -> DataFrame:
    """The committed rows of a sample table, in the sample table's columns."""
    df = BatchTable(spark, table_root).read()
    if df is None:
        raise ValueError(f"no committed sample table at {table_root}")
    return df.select(*SAMPLE_COLUMNS)


def _last_id(table: BatchTable) -> int:
    commits = table.commits()
    if commits is None:
        return 0
    # One row per committed batch and file.
    last = commits.agg(F.max("last_id")).first()[0]
    return int(last) if last is not None else 0


def _loaded_files(table: BatchTable) -> DataFrame | None:
    commits = table.commits()
    if commits is None:
        return None
    return commits.where(F.col("file_name").isNotNull()).select("file_name").distinct()


def new_rows(lines: DataFrame, recordings: DataFrame, base_id: int) -> tuple[DataFrame, DataFrame]:
    """Accepted rows with new Ids after ``base_id``, and the rejected lines."""
    valid = csv_lines.valid_rows(lines)
    per_file = valid.groupBy("file_name").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1)
    # One row per file of the batch.
    offsets = per_file.select(
        "file_name", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    rec = recordings.select("recording_id", F.col("source_file").alias("file_name"))
    rows = (
        valid.join(offsets, "file_name")
        .join(rec, "file_name", "left")
        .select(
            (F.lit(int(base_id)) + 1 + F.col("_offset") + F.col("sample_idx")).cast("long").alias("Id"),
            "recording_id",
            "file_name",
            "line_no",
            *MEASURES,
        )
    )
    return rows, csv_lines.rejected_lines(lines)


def _run_batch(
    spark: SparkSession,
    table: BatchTable,
    quarantine: BatchTable,
    lines: DataFrame,
    recordings: DataFrame,
    batch: str,
    files: DataFrame,
    base_id: int,
    batch_rows: int,
) -> DataFrame:
    batch_lines = lines.join(files.select("file_name"), "file_name", "left_semi")
    rows, rejects = new_rows(batch_lines, recordings, base_id)
    if batch not in _committed_batches(quarantine):
        q_path = quarantine.new_attempt_path(batch)
        quarantine.write_batch(batch, rejects, q_path, maxRecordsPerFile=batch_rows)
        quarantine.commit(batch, q_path, files.select("file_name").distinct())
    path = table.new_attempt_path(batch)
    table.write_batch(batch, rows, path, maxRecordsPerFile=batch_rows)
    written = spark.read.parquet(path)
    record = (
        files.select("file_name")
        .distinct()
        .join(
            written.groupBy("file_name").agg(F.max("Id").alias("last_id")), "file_name", "left"
        )
        .withColumn("base_id", F.lit(int(base_id)).cast("long"))
    )
    table.commit(batch, path, record)
    return written


def _committed_batches(table: BatchTable) -> set[str]:
    commits = table.commits()
    if commits is None:
        return set()
    # One row per committed batch.
    return {r[0] for r in commits.select("batch").distinct().collect()}


def load_files(
    spark: SparkSession,
    lines: DataFrame,
    recordings: DataFrame,
    table_root: str,
    quarantine_root: str,
    batch_rows: int = DEFAULT_BATCH_ROWS,
) -> LoadResult:
    """Load every not yet loaded file of ``lines`` into the sample table at ``table_root``.

    Returns the batches written by this run and their rows (Id, recording_id,
    file_name, line_no and the measures).
    """
    table = BatchTable(spark, table_root)
    quarantine = BatchTable(spark, quarantine_root, "quarantine_batch")
    done: list[str] = []
    outputs: list[DataFrame] = []
    for intent in _group_intents(table.pending_intents()):
        batch, base_id, names = intent
        files = spark.createDataFrame([(n, base_id) for n in names], _INTENT_SCHEMA)
        outputs.append(
            _run_batch(spark, table, quarantine, lines, recordings, batch, files, base_id, batch_rows)
        )
        done.append(batch)
    arrived = lines.select("file_name").distinct()
    loaded = _loaded_files(table)
    pending = arrived if loaded is None else arrived.join(loaded, "file_name", "left_anti")
    # File names of one load: bounded by the files that arrived since the last run.
    names = sorted(r[0] for r in pending.collect())
    if names:
        batch = new_batch_id()
        base_id = _last_id(table)
        files = spark.createDataFrame([(n, base_id) for n in names], _INTENT_SCHEMA)
        table.record_intent(batch, files)
        outputs.append(
            _run_batch(spark, table, quarantine, lines, recordings, batch, files, base_id, batch_rows)
        )
        done.append(batch)
    rows = None
    for out in outputs:
        rows = out if rows is None else rows.unionByName(out)
    return LoadResult(done, rows)


def _group_intents(rows: list) -> list[tuple[str, int, list[str]]]:
    grouped: dict[str, tuple[int, list[str]]] = {}
    for r in rows:
        base, names = grouped.setdefault(r["batch"], (int(r["base_id"]), []))
        names.append(r["file_name"])
    return [(b, base, sorted(names)) for b, (base, names) in sorted(grouped.items())]


def publish_loaded(
    spark: SparkSession,
    table_root: str,
    sink_root: str,
    frame_length: int,
    kafka_options: dict | None = None,
) -> DataFrame | None:
    """Publish the complete frames of every loaded batch not yet published.

    Per loaded file that matches a recording, accepted rows are numbered from 0 in
    line order; each complete frame of W rows becomes one message keyed
    ``recording_id:frame_id``. Each load batch is published once: its messages are a
    committed batch of the sink, so a rerun publishes only what a stopped run did not.
    With ``kafka_options`` they also go to a topic, before the commit: a run that stops in
    between sends them again, under the same keys.
    """
    table = BatchTable(spark, table_root)
    sink = BatchTable(spark, sink_root, "publish_batch")
    commits = table.commits()
    if commits is None:
        return None
    loads = commits.where(F.col("file_name").isNotNull()).select("batch", "path").distinct()
    done = _committed_batches(sink)
    published = []
    # One row per committed load batch.
    for row in sorted(loads.collect()):
        batch, path = row["batch"], row["path"]
        if batch in done:
            continue
        rows = spark.read.parquet(path).where(F.col("recording_id").isNotNull())
        frames = framing.frame_samples(
            rows.select("Id", "file_name", "recording_id", *MEASURES),
            frame_length,
            ("recording_id", *MEASURES),
            group="file_name",
        )
        frames = frames.withColumn("recording_id", F.col(framing.SAMPLES)[0]["recording_id"])
        frames = frames.withColumn(
            framing.SAMPLES,
            F.transform(
                framing.SAMPLES,
                lambda s: F.struct(s["Id"].alias("Id"), *[s[m].alias(m) for m in MEASURES]),
            ),
        )
        messages = publishing.frame_messages(frames)
        out = sink.new_attempt_path(batch)
        publishing.write_messages(messages, out)
        if kafka_options:
            publishing.write_messages(spark.read.parquet(out), out, kafka_options)
        sink.commit(batch, out, spark.createDataFrame([(batch,)], "load_batch string"))
        published.append(spark.read.parquet(out))
    result = None
    for p in published:
        result = p if result is None else result.unionByName(p)
    return result


def ingest_and_publish(
    spark: SparkSession,
    lines: DataFrame,
    recordings: DataFrame,
    table_root: str,
    quarantine_root: str,
    sink_root: str,
    frame_length: int,
    batch_rows: int = DEFAULT_BATCH_ROWS,
) -> tuple[LoadResult, DataFrame | None]:
    """Load arrived files, then publish every complete frame of what was loaded."""
    loaded = load_files(spark, lines, recordings, table_root, quarantine_root, batch_rows)
    return loaded, publish_loaded(spark, table_root, sink_root, frame_length)
