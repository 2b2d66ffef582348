"""Publishing complete frames of the sample table as messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shaftwatch import DEFAULT_FRAME_LENGTH
from shaftwatch.operators import publishing
from shaftwatch.session import fresh_dir
from shaftwatch.tables import read_table

W = DEFAULT_FRAME_LENGTH


def publish_frame_messages(
    spark: SparkSession,
    tables_dir: str,
    frame_length: int = W,
    sink: str | None = None,
    kafka_options: dict | None = None,
) -> DataFrame:
    """Write one message per complete frame to a folder sink (or a topic); return them.

    ``sink`` defaults to a new folder below the session's checkpoint folder.
    """
    messages = publishing.sample_table_messages(
        read_table(spark, tables_dir, "vibration_samples"), frame_length
    )
    if kafka_options:
        publishing.write_messages(messages, "", kafka_options)
        return messages
    path = sink or fresh_dir(spark, "frame-messages")
    publishing.write_messages(messages, path)
    return spark.read.parquet(path)


def frame_messages_sql(frame_length: int = W) -> str:
    return f"""
WITH pos AS (
  SELECT *, row_number() OVER (PARTITION BY recording_id ORDER BY Id) - 1 AS sample_idx
  FROM vibration_samples
)
SELECT recording_id, sample_idx // {frame_length} AS frame_id,
       CAST(recording_id AS VARCHAR) || ':' || CAST(sample_idx // {frame_length} AS VARCHAR) AS key,
       to_json(list({{'Id': Id, 'V_in': V_in, 'Measured_RPM': Measured_RPM,
                      'Vibration_1': Vibration_1, 'Vibration_2': Vibration_2,
                      'Vibration_3': Vibration_3}} ORDER BY Id))::VARCHAR AS value,
       min(Id) AS first_id, max(Id) AS last_id, CAST(count(*) AS INTEGER) AS n_samples
FROM pos GROUP BY recording_id, sample_idx // {frame_length}
HAVING count(*) = {frame_length}
"""


PUBLISH_FRAME_MESSAGES_SQL = frame_messages_sql()
