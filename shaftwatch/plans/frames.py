"""Jobs over the loaded sample table: positions, frames, counts, quality and repeats.

Each job takes a session and the folder that holds the project's tables and returns a
DataFrame. ``*_SQL`` constants state the same results in plain SQL over tables of the
same names; they serve as independent checks of the Spark plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shaftwatch import DEFAULT_FRAME_LENGTH, DEFAULT_SEED
from shaftwatch.operators import duplicates, framing, splits
from shaftwatch.operators.runs import repeated_value_runs
from shaftwatch.session import fresh_dir
from shaftwatch.tables import read_table

W = DEFAULT_FRAME_LENGTH


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return (
        read_table(spark, tables_dir, "vibration_samples"),
        read_table(spark, tables_dir, "recordings"),
    )


def sample_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zero-based position of every sample within its recording, in Id order."""
    samples = read_table(spark, tables_dir, "vibration_samples").select("Id", "recording_id")
    return framing.sample_positions(samples).select("Id", "recording_id", "sample_idx")


SAMPLE_POSITIONS_SQL = """
SELECT Id, recording_id,
       row_number() OVER (PARTITION BY recording_id ORDER BY Id) - 1 AS sample_idx
FROM vibration_samples
"""


def frame_signal(
    spark: SparkSession, tables_dir: str, frame_length: int = W
) -> DataFrame:
    """Complete tumbling frames of every recording, one array per channel, labelled."""
    samples, recordings = _inputs(spark, tables_dir)
    return framing.signal_frames(samples, recordings, frame_length)


def frames_sql(frame_length: int = W) -> str:
    """Complete frames in plain SQL (the shared first step of many checks)."""
    return f"""
WITH pos AS (
  SELECT *, row_number() OVER (PARTITION BY recording_id ORDER BY Id) - 1 AS sample_idx
  FROM vibration_samples
), fr AS (
  SELECT recording_id, sample_idx // {frame_length} AS frame_id, count(*) AS n,
         min(Id) AS first_id,
         list(Vibration_1 ORDER BY Id) AS v1,
         list(Vibration_2 ORDER BY Id) AS v2,
         list(Vibration_3 ORDER BY Id) AS v3
  FROM pos GROUP BY 1, 2 HAVING count(*) = {frame_length}
)
SELECT fr.recording_id, fr.frame_id, fr.first_id, r.level, r.dataset,
       CASE WHEN r.level = 0 THEN 0 WHEN r.level IS NOT NULL THEN 1 END AS label,
       fr.v1, fr.v2, fr.v3
FROM fr LEFT JOIN recordings r USING (recording_id)
"""


FRAME_SIGNAL_SQL = frames_sql()


def frame_counts(spark: SparkSession, tables_dir: str, frame_length: int = W) -> DataFrame:
    """Samples, complete frames, dropped tail and duration of every recording."""
    samples, recordings = _inputs(spark, tables_dir)
    return framing.recording_frame_counts(samples, recordings, frame_length)


FRAME_COUNTS_SQL = f"""
SELECT s.recording_id, r.level, r.dataset, count(*) AS samples,
       count(*) // {W} AS frames, count(*) % {W} AS tail,
       count(*) / r.sample_rate_hz AS seconds
FROM vibration_samples s LEFT JOIN recordings r USING (recording_id)
GROUP BY s.recording_id, r.level, r.dataset, r.sample_rate_hz
"""


def frame_quality(spark: SparkSession, tables_dir: str, frame_length: int = W) -> DataFrame:
    """Complete frames holding null channel values or a flat (stuck) channel."""
    samples = read_table(spark, tables_dir, "vibration_samples")
    frames = framing.channel_arrays(framing.frame_samples(samples, frame_length))
    return framing.frame_flags(frames)


def frame_quality_sql(frame_length: int = W) -> str:
    return f"""
WITH f AS ({frames_sql(frame_length)}),
q AS (
  SELECT recording_id, frame_id,
    CAST(len(list_filter(v1, lambda x: x IS NULL)) + len(list_filter(v2, lambda x: x IS NULL))
         + len(list_filter(v3, lambda x: x IS NULL)) AS INTEGER) AS null_values,
    CAST((len(list_filter(v1, lambda x: x IS NULL)) = 0 AND list_min(v1) = list_max(v1))::INT
       + (len(list_filter(v2, lambda x: x IS NULL)) = 0 AND list_min(v2) = list_max(v2))::INT
       + (len(list_filter(v3, lambda x: x IS NULL)) = 0 AND list_min(v3) = list_max(v3))::INT
       AS INTEGER) AS flat_channels
  FROM f
)
SELECT * FROM q WHERE null_values > 0 OR flat_channels > 0
"""


FRAME_QUALITY_SQL = frame_quality_sql()


def duplicate_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recordings holding repeated sample content, with the first repeated Id."""
    return duplicates.repeated_loads(read_table(spark, tables_dir, "vibration_samples"))


_TUPLE = "recording_id, V_in, Measured_RPM, Vibration_1, Vibration_2, Vibration_3"

DUPLICATE_LOADS_SQL = f"""
WITH ranked AS (
  SELECT Id, recording_id,
         row_number() OVER (PARTITION BY {_TUPLE} ORDER BY Id) AS k
  FROM vibration_samples
)
SELECT recording_id, count(*) AS rows, count(*) FILTER (WHERE k = 1) AS distinct_rows,
       count(*) FILTER (WHERE k > 1) AS repeated_rows,
       min(Id) FILTER (WHERE k > 1) AS first_repeat_id
FROM ranked GROUP BY recording_id HAVING count(*) FILTER (WHERE k > 1) > 0
"""


def remove_repeated_loads(
    spark: SparkSession, tables_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write the sample table without repeated loads as a new table and read it back.

    ``output_path`` defaults to a new folder below the session's checkpoint folder; the
    source table is only read.
    """
    kept = duplicates.first_occurrences(read_table(spark, tables_dir, "vibration_samples"))
    path = output_path or fresh_dir(spark, "samples-deduplicated")
    kept.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


REMOVE_REPEATED_LOADS_SQL = f"""
SELECT Id, recording_id, V_in, Measured_RPM, Vibration_1, Vibration_2, Vibration_3
FROM (SELECT *, row_number() OVER (PARTITION BY {_TUPLE} ORDER BY Id) AS k
      FROM vibration_samples)
WHERE k = 1
"""


def _frame_keys(spark: SparkSession, tables_dir: str, frame_length: int) -> DataFrame:
    samples, recordings = _inputs(spark, tables_dir)
    counts = framing.recording_frame_counts(samples, recordings, frame_length)
    return framing.complete_frame_ids(counts)


def _development_frames(spark: SparkSession, tables_dir: str, frame_length: int) -> DataFrame:
    return _frame_keys(spark, tables_dir, frame_length).where(F.col("dataset") == "D")


def train_test_split(
    spark: SparkSession, tables_dir: str, frame_length: int = W, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Exactly ceil(n/10) development frames in test, chosen by a seeded hash."""
    frames = _development_frames(spark, tables_dir, frame_length)
    return splits.exact_split(frames, seed).select("recording_id", "frame_id", "label", "split")


def approx_train_test_split(
    spark: SparkSession, tables_dir: str, frame_length: int = W, seed: int = DEFAULT_SEED
) -> DataFrame:
    """About one tenth of development frames in test, by an independent draw per frame."""
    frames = _development_frames(spark, tables_dir, frame_length)
    return splits.approximate_split(frames, seed).select(
        "recording_id", "frame_id", "label", "split"
    )


def validation_subsets(
    spark: SparkSession, tables_dir: str, frame_length: int = W
) -> DataFrame:
    """Evaluation frames in level order, cut into five equal positional subsets."""
    frames = _frame_keys(spark, tables_dir, frame_length).where(F.col("dataset") == "E")
    return splits.positional_subsets(frames).select(
        "recording_id", "frame_id", "level", "label", "pos", "subset"
    )


def validation_subsets_sql(frame_length: int = W) -> str:
    return f"""
WITH f AS ({frames_sql(frame_length)}),
e AS (
  SELECT recording_id, frame_id, level, label,
         row_number() OVER (ORDER BY level, recording_id, frame_id) - 1 AS pos,
         count(*) OVER () AS n
  FROM f WHERE dataset = 'E'
)
SELECT recording_id, frame_id, level, label, pos,
       CAST(pos // (n // 5) + 1 AS INTEGER) AS subset
FROM e WHERE n // 5 > 0 AND pos < 5 * (n // 5)
"""


VALIDATION_SUBSETS_SQL = validation_subsets_sql()


STUCK_MIN_SAMPLES = 16


def stuck_channel_spans(
    spark: SparkSession, tables_dir: str, min_samples: int = STUCK_MIN_SAMPLES
) -> DataFrame:
    """Stretches where a channel repeats exactly the same value sample after sample."""
    samples = read_table(spark, tables_dir, "vibration_samples")
    return repeated_value_runs(samples, min_samples)


def stuck_channel_spans_sql(min_samples: int = STUCK_MIN_SAMPLES) -> str:
    return f"""
WITH pos AS (
  SELECT *, row_number() OVER (PARTITION BY recording_id ORDER BY Id) - 1 AS sample_idx
  FROM vibration_samples
),
l AS (
  SELECT recording_id, Id, sample_idx, 1 AS channel, Vibration_1 AS value FROM pos
  UNION ALL SELECT recording_id, Id, sample_idx, 2, Vibration_2 FROM pos
  UNION ALL SELECT recording_id, Id, sample_idx, 3, Vibration_3 FROM pos
),
s AS (
  SELECT *, CASE WHEN value IS NULL OR lag(value) OVER w IS NULL OR value <> lag(value) OVER w
                 THEN 1 ELSE 0 END AS st
  FROM l WINDOW w AS (PARTITION BY recording_id, channel ORDER BY Id)
),
r AS (
  SELECT *, sum(st) OVER (PARTITION BY recording_id, channel ORDER BY Id) AS run FROM s
)
SELECT recording_id, CAST(channel AS INTEGER) AS channel, min(Id) AS start_id, max(Id) AS end_id,
       min(sample_idx) AS start_idx, count(*) AS n_samples, min(value) AS value
FROM r WHERE value IS NOT NULL
GROUP BY recording_id, channel, run HAVING count(*) >= {min_samples}
"""


STUCK_CHANNEL_SPANS_SQL = stuck_channel_spans_sql()
