"""Append-only tables made of committed batches, for loads that survive a stop.

A batch is written to a fresh attempt folder ``<root>/<column>=<batch>-<attempt>`` and
becomes visible only when its commit record is written to ``<root>/_commits``. An
intent record, written before the data, names the batch and everything needed to
redo it identically, so a run that stopped half-way is finished by the next run with the
same rows. Folders of abandoned attempts are never read and never deleted; readers go
through :meth:`BatchTable.read`, which lists committed attempts only. Folders whose names
start with ``_`` are ignored by Spark's file readers, so the records never mix with data.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _has_records(spark: SparkSession, path: str, names: str = "batch=*/part-*") -> bool:
    """Whether any record below ``path`` was written to its end."""
    fs, p = _fs(spark, f"{path}/{names}")
    return bool(fs.globStatus(p))


class BatchTable:
    """A folder of committed batches; ``column`` names the batch partition column."""

    def __init__(self, spark: SparkSession, root: str, column: str = "load_batch"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.column = column

    @property
    def commits_path(self) -> str:
        return f"{self.root}/_commits"

    @property
    def intents_path(self) -> str:
        return f"{self.root}/_intents"

    def _records(self, path: str) -> DataFrame | None:
        if not _has_records(self.spark, path):
            return None
        return self.spark.read.option("mergeSchema", "true").parquet(path)

    def commits(self) -> DataFrame | None:
        """Commit records: batch, path and whatever the writer recorded with them."""
        return self._records(self.commits_path)

    def committed(self, batch: str) -> Row | None:
        """The first commit record of one batch, without reading those of all others."""
        path = f"{self.commits_path}/batch={batch}"
        return self.spark.read.parquet(path).first() if _has_records(self.spark, path, "part-*") else None

    def intents(self) -> DataFrame | None:
        return self._records(self.intents_path)

    def committed_paths(self) -> list[str]:
        commits = self.commits()
        if commits is None:
            return []
        # One row per committed batch: the number of loads, not of rows.
        return sorted({r[0] for r in commits.select("path").distinct().collect()})

    def read(self, merge_schema: bool = True) -> DataFrame | None:
        paths = self.committed_paths()
        if not paths:
            return None
        return (
            self.spark.read.option("basePath", self.root)
            .option("mergeSchema", str(merge_schema).lower())
            .parquet(*paths)
        )

    def pending_intents(self) -> list:
        """Intents whose batch has no commit record yet (the work of a stopped run)."""
        intents = self.intents()
        if intents is None:
            return []
        commits = self.commits()
        if commits is not None:
            intents = intents.join(commits.select("batch").distinct(), "batch", "left_anti")
        # One row per file of a batch that a stopped run left unfinished.
        return intents.collect()

    def record_intent(self, batch: str, record: DataFrame) -> None:
        """Write what the batch will do; the folder name carries the batch id."""
        self._write_record(record, f"{self.intents_path}/batch={batch}")

    @staticmethod
    def _write_record(record: DataFrame, path: str) -> None:
        """Write a record as one file, so that it is seen whole or not at all.

        The folder may be left from a run that stopped while it wrote the same record.
        """
        record.coalesce(1).write.mode("append").parquet(path)

    def new_attempt_path(self, batch: str) -> str:
        return f"{self.root}/{self.column}={batch}-{uuid.uuid4().hex[:8]}"

    def write_batch(self, batch: str, rows: DataFrame, path: str, **options) -> None:
        writer = rows.write.mode("errorifexists")
        for k, v in options.items():
            writer = writer.option(k, v)
        writer.parquet(path)

    def commit(self, batch: str, path: str, record: DataFrame) -> None:
        """Make the batch at ``path`` visible, with ``record`` (one row per loaded item)."""
        self._write_record(record.withColumn("path", F.lit(path)), f"{self.commits_path}/batch={batch}")


def new_batch_id() -> str:
    """A batch id; the letter prefix keeps partition discovery from reading it as a number."""
    return "b" + uuid.uuid4().hex[:16]
