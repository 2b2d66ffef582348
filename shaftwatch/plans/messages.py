"""Jobs over the landed sensor topic: payload status, parsing, serving features,
redeliveries and late records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shaftwatch import DEFAULT_FRAME_LENGTH
from shaftwatch.operators import duplicates
from shaftwatch.plans.models import MODEL_INTEGRITY_SQL, forward_pass_sql
from shaftwatch.sources import messages
from shaftwatch.tables import read_table

W = DEFAULT_FRAME_LENGTH


def _topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sensor_messages")


def message_frame_status(spark: SparkSession, tables_dir: str, frame_length: int = W) -> DataFrame:
    """Each record's payload as ok, padded, truncated or invalid, with its sample count."""
    return messages.status_table(_topic(spark, tables_dir), frame_length)


def parse_sensor_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's value decoded into per-sample float channels, with key and timestamp."""
    return messages.parsed(_topic(spark, tables_dir))


def message_features(spark: SparkSession, tables_dir: str, frame_length: int = W) -> DataFrame:
    """Interleaved serving spectrum of each record's first W samples, with its status."""
    decoded = messages.decode(_topic(spark, tables_dir), frame_length)
    return messages.serving_features(decoded, frame_length).select(
        *messages.RECORD_KEYS, "status", "features"
    )


def duplicate_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of redelivered records repeating the same key and value."""
    return duplicates.redelivered_messages(_topic(spark, tables_dir))


def late_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records older than a record at an earlier offset of the same partition."""
    return duplicates.late_records(_topic(spark, tables_dir))


_NUM = "('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')"


def decoded_sql(frame_length: int = W) -> str:
    """Records with elements, reason and status, as DuckDB JSON functions state them."""
    def num(c: str) -> str:
        return f"coalesce(json_type(e, '$.{c}') IN {_NUM}, false)"

    return f"""
WITH b AS (
  SELECT *, regexp_replace(decode(value), '^\\s+|\\s+$', '', 'g') AS body FROM sensor_messages
),
j AS (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS j FROM b),
e AS (
  SELECT *, CASE WHEN json_type(j) = 'ARRAY' THEN json_extract(j, '$[*]')
                 WHEN json_type(j) = 'OBJECT' THEN [j] END AS elems
  FROM j
),
r AS (
  SELECT *,
    CASE WHEN value IS NULL THEN 'null_value'
         WHEN j IS NULL THEN 'not_json'
         WHEN elems IS NULL THEN 'not_array'
         WHEN len(elems) = 0 THEN 'empty'
         WHEN list_bool_or(list_transform(elems, lambda e: e IS NULL OR json_type(e) = 'NULL'))
           THEN 'null_element'
         WHEN list_bool_or(list_transform(elems, lambda e: NOT ({num('Vibration_1')} AND
              {num('Vibration_2')} AND {num('Vibration_3')}))) THEN 'bad_channel'
    END AS reason,
    CAST(len(elems) AS INTEGER) AS n_samples
  FROM e
)
SELECT *, CASE WHEN reason IS NOT NULL THEN 'invalid'
               WHEN n_samples = {frame_length} THEN 'ok'
               WHEN n_samples < {frame_length} THEN 'padded' ELSE 'truncated' END AS status
FROM r
"""


MESSAGE_FRAME_STATUS_SQL = f"""
SELECT topic, kafka_partition, kafka_offset, timestamp AS kafka_timestamp, n_samples, status
FROM ({decoded_sql()})
"""

PARSE_SENSOR_MESSAGES_SQL = f"""
SELECT topic, kafka_partition, kafka_offset, decode(key) AS key, timestamp AS kafka_timestamp,
       CASE WHEN status <> 'invalid' THEN list_transform(elems, lambda e: {{
         'Vibration_1': CAST(json_extract(e, '$.Vibration_1') AS FLOAT),
         'Vibration_2': CAST(json_extract(e, '$.Vibration_2') AS FLOAT),
         'Vibration_3': CAST(json_extract(e, '$.Vibration_3') AS FLOAT)}}) END AS data,
       CASE WHEN status <> 'invalid' THEN n_samples END AS n_samples
FROM ({decoded_sql()})
"""

DUPLICATE_MESSAGES_SQL = """
SELECT topic, decode(key) AS key, count(*) AS copies, min(timestamp) AS first_timestamp,
       max(timestamp) AS last_timestamp,
       arg_min(kafka_partition, (timestamp, kafka_partition, kafka_offset)) AS first_partition,
       arg_min(kafka_offset, (timestamp, kafka_partition, kafka_offset)) AS first_offset
FROM sensor_messages GROUP BY topic, key, value HAVING count(*) >= 2
"""

LATE_MESSAGES_SQL = """
WITH w AS (
  SELECT topic, kafka_partition, kafka_offset, timestamp AS kafka_timestamp,
         max(timestamp) OVER (PARTITION BY topic, kafka_partition ORDER BY kafka_offset
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM sensor_messages
)
SELECT topic, kafka_partition, kafka_offset, kafka_timestamp,
       (epoch_us(before) - epoch_us(kafka_timestamp)) / 1e6 AS lag_seconds
FROM w WHERE before > kafka_timestamp
"""


def message_features_sql(frame_length: int = W) -> str:
    n_bins = frame_length // 2
    return f"""
WITH d AS ({decoded_sql(frame_length)}),
ok AS (SELECT * FROM d WHERE status <> 'invalid'),
x AS (
  SELECT topic, kafka_partition, kafka_offset, c, n - 1 AS n,
         CAST(CAST(json_extract(elems[n], '$.Vibration_' || c) AS FLOAT) AS DOUBLE) AS x
  FROM ok, range(1, 4) cc(c), LATERAL (SELECT range AS n FROM range(1, least(len(elems), {frame_length}) + 1)) nn
),
bins AS (SELECT range AS k FROM range(0, {n_bins})),
s AS (
  SELECT topic, kafka_partition, kafka_offset, c, k,
         sqrt(pow(sum(x * cos(2 * pi() * ((k * n) % {frame_length}) / {frame_length})), 2)
            + pow(sum(x * sin(2 * pi() * ((k * n) % {frame_length}) / {frame_length})), 2)) AS m
  FROM x, bins GROUP BY ALL
),
f AS (
  SELECT topic, kafka_partition, kafka_offset,
         list(CAST(m AS FLOAT) ORDER BY k * 3 + c) FILTER (WHERE k * 3 + c - 1 < {n_bins}) AS features
  FROM s GROUP BY ALL
)
SELECT d.topic, d.kafka_partition, d.kafka_offset, d.status,
       coalesce(f.features, list_transform(range({n_bins}), lambda i: 0.0::FLOAT)) AS features
FROM d LEFT JOIN f USING (topic, kafka_partition, kafka_offset)
"""


MESSAGE_FEATURES_SQL = message_features_sql()


QUARANTINE_SQL = f"""
SELECT topic, kafka_partition, kafka_offset, timestamp AS kafka_timestamp,
       decode(value) AS value, reason
FROM ({decoded_sql()}) WHERE reason IS NOT NULL
"""


def stream_inference_sql(model_id: int, frame_length: int = W) -> str:
    """Status and prediction of every record under one complete model."""
    keys = ("topic", "kafka_partition", "kafka_offset")
    n_bins = frame_length // 2
    inter = f"""
SELECT m.model_id, f.topic, f.kafka_partition, f.kafka_offset, f.features
FROM ({message_features_sql(frame_length)}) f, models m
WHERE m.model_id = {model_id} AND m.layout = 'interleaved' AND f.status <> 'invalid'
"""
    concat = f"""
WITH d AS ({decoded_sql(frame_length)}),
x AS (
  SELECT topic, kafka_partition, kafka_offset, (c - 1) * {frame_length} + n - 1 AS n,
         CAST(CAST(json_extract(elems[n], '$.Vibration_' || c) AS FLOAT) AS DOUBLE) AS x
  FROM d, range(1, 4) cc(c),
       LATERAL (SELECT range AS n FROM range(1, least(len(elems), {frame_length}) + 1)) nn
  WHERE d.status <> 'invalid'
),
bins AS (SELECT range AS k FROM range(1, {n_bins})),
s AS (
  SELECT topic, kafka_partition, kafka_offset, k,
         sqrt(pow(sum(x * cos(2 * pi() * ((k * n) % {3 * frame_length}) / {3 * frame_length})), 2)
            + pow(sum(x * sin(2 * pi() * ((k * n) % {3 * frame_length}) / {3 * frame_length})), 2)) AS m
  FROM x, bins GROUP BY ALL
),
raw AS (
  SELECT topic, kafka_partition, kafka_offset, [0.0] || list(m ORDER BY k) AS features
  FROM s GROUP BY ALL
)
SELECT m.model_id, raw.topic, raw.kafka_partition, raw.kafka_offset,
       list_transform(list_zip(raw.features, m.scaler_center, m.scaler_scale),
                      lambda z: (z[1] - z[2]) / CASE WHEN z[3] = 0 THEN 1.0 ELSE z[3] END) AS features
FROM raw, models m WHERE m.model_id = {model_id} AND m.layout = 'concat'
"""
    probs = forward_pass_sql(f"{inter} UNION ALL SELECT * FROM ({concat})", keys)
    return f"""
WITH d AS ({decoded_sql(frame_length)}),
ok AS (SELECT complete FROM ({MODEL_INTEGRITY_SQL}) WHERE model_id = {model_id}),
p AS ({probs}),
m AS (SELECT * FROM models WHERE model_id = {model_id})
SELECT d.topic, d.kafka_partition, d.kafka_offset, d.timestamp AS kafka_timestamp, d.status,
       CASE WHEN d.status = 'invalid' OR NOT (SELECT complete FROM ok) THEN -1
            WHEN p.probability IS NULL OR isnan(p.probability) THEN 0
            WHEN p.probability >= (SELECT threshold FROM m) THEN 1 ELSE 0 END AS prediction
FROM d LEFT JOIN p USING (topic, kafka_partition, kafka_offset)
"""


def live_unbalance_sql(model_id: int, frame_length: int = W) -> str:
    """Hourly counts of balanced, unbalanced and unusable messages under one complete model."""
    return f"""
WITH p AS ({stream_inference_sql(model_id, frame_length)}),
c AS (
  SELECT topic, date_trunc('hour', kafka_timestamp) AS window_start, count(*) AS messages,
         count(*) FILTER (prediction = -1) AS invalid, count(*) FILTER (prediction = 0) AS balanced,
         count(*) FILTER (prediction = 1) AS unbalanced
  FROM p GROUP BY ALL
)
SELECT *, CASE WHEN messages > invalid THEN unbalanced / (messages - invalid) END AS unbalanced_share FROM c
"""
