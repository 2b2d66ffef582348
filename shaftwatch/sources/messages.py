"""Frame messages on the sensor topic: decoding, payload status and serving features.

A value is UTF-8 JSON, normally an array of sample objects; a bare object counts as a
one-element array. Values are parsed once into Spark's VARIANT type, which is enough to
classify the payload and to read the three float channels by exact, case-sensitive
name, all inside the JVM. The same column functions serve batch reads of the landed
topic and Structured Streaming reads of it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from shaftwatch import CHANNELS
from shaftwatch.functions import spectrum

# Columns of a landed message topic, as a stream source or a table.
MESSAGE_SCHEMA = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("kafka_partition", IntegerType()),
        StructField("kafka_offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestamp_type", IntegerType()),
    ]
)

SAMPLE_STRUCT = StructType([StructField(c, FloatType()) for c in CHANNELS])
RECORD_KEYS = ("topic", "kafka_partition", "kafka_offset")
_NUMBER = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$"
REASONS = ("null_value", "not_json", "not_array", "empty", "null_element", "bad_channel")


def _is_number(element: Column, name: str) -> Column:
    kind = F.schema_of_variant(F.variant_get(element, f"$.{name}", "variant"))
    return F.coalesce(kind.rlike(_NUMBER), F.lit(False))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used.

    A filter on a result repeats the whole expression for every use of a column in it.
    """
    return F.transform(F.array(value), use)[0]


def _single_value(body: Column) -> Column:
    """The JSON value that ``body`` consists of; null if it is none or more follows it."""
    # The parser ignores what follows the first value; inside brackets and braces it cannot.
    closed = (
        F.try_parse_json(F.concat(F.lit("["), body, F.lit("]"))).isNotNull()
        & F.try_parse_json(F.concat(F.lit('{"v":'), body, F.lit("}"))).isNotNull()
    )
    return F.when(closed, F.try_parse_json(body))


def _elements(json: Column) -> Column:
    """The elements of an array; a bare object is one element."""
    as_object = F.try_variant_get(json, "$", "map<string,variant>")
    return F.coalesce(F.try_variant_get(json, "$", "array<variant>"), F.when(as_object.isNotNull(), F.array(json)))


def _fault(payload: Column) -> Column:
    """The first reason why a decoded value cannot be used; null for a usable one."""
    e = payload["elems"]
    null_element = F.exists(e, lambda x: x.isNull() | F.is_variant_null(x))
    bad_channel = F.exists(
        e, lambda x: ~(_is_number(x, CHANNELS[0]) & _is_number(x, CHANNELS[1]) & _is_number(x, CHANNELS[2]))
    )
    return (
        F.when(~payload["json"], "not_json")
        .when(e.isNull(), "not_array")
        .when(F.size(e) == 0, "empty")
        .when(null_element, "null_element")
        .when(bad_channel, "bad_channel")
    )


def decode(messages: DataFrame, frame_length: int) -> DataFrame:
    """Add ``_elems`` (array<variant>), ``n_samples``, ``reason`` and ``status``."""
    # A field may stand in an object twice; the last one counts.
    messages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    body = F.trim(F.col("value").cast("string"), F.lit(" \t\r\n"))
    payload = _once(_once(body, _single_value), lambda json: F.struct(json.isNotNull().alias("json"), _elements(json).alias("elems")))
    staged = messages.withColumn("_payload", payload).withColumn("_elems", F.col("_payload.elems"))
    e = F.col("_elems")
    reason = F.when(F.col("value").isNull(), "null_value").otherwise(_once(F.col("_payload"), _fault))
    n = F.size(e)
    status = (
        F.when(F.col("reason").isNotNull(), "invalid")
        .when(n == frame_length, "ok")
        .when(n < frame_length, "padded")
        .otherwise("truncated")
    )
    return (
        staged.withColumn("n_samples", F.when(e.isNotNull(), n).cast("int"))
        .withColumn("reason", reason)
        .withColumn("status", status)
        .drop("_payload")
    )


def frame_data(elems: Column) -> Column:
    """array<struct<Vibration_1..3: float>> read from the decoded elements."""
    return F.transform(
        elems,
        lambda x: F.struct(
            *[F.try_variant_get(x, f"$.{c}", "float").alias(c) for c in CHANNELS]
        ),
    )


def status_table(messages: DataFrame, frame_length: int) -> DataFrame:
    decoded = decode(messages, frame_length)
    return decoded.select(
        *RECORD_KEYS,
        F.col("timestamp").alias("kafka_timestamp"),
        "n_samples",
        "status",
    )


def parsed(messages: DataFrame, frame_length: int = 4096) -> DataFrame:
    """Per record: key text, timestamp, the float channels of every element, n_samples."""
    decoded = decode(messages, frame_length)
    usable = F.col("status") != "invalid"
    return decoded.select(
        *RECORD_KEYS,
        F.col("key").cast("string").alias("key"),
        F.col("timestamp").alias("kafka_timestamp"),
        F.when(usable, frame_data(F.col("_elems"))).alias("data"),
        F.when(usable, F.col("n_samples")).alias("n_samples"),
    )


def channel_values(data: Column, channel: str, frame_length: int) -> Column:
    """First W values of one channel as doubles (from float32), zero-padded to W."""
    values = F.transform(data, lambda d: d[channel].cast("double"))
    return spectrum.fit_length(values, frame_length)


def serving_features(decoded: DataFrame, frame_length: int) -> DataFrame:
    """Add ``features``: interleaved spectrum of the first W samples, as float; zeros for
    invalid payloads. Also adds ``x1``..``x3``, the fitted channels, for other layouts."""
    bins = frame_length // 2
    data = frame_data(F.col("_elems"))
    usable = F.col("status") != "invalid"
    with_x = decoded.select(
        "*",
        *[
            F.when(usable, channel_values(data, c, frame_length)).alias(f"x{i + 1}")
            for i, c in enumerate(CHANNELS)
        ],
    )
    spectra = [spectrum.channel_spectrum(F.col(f"x{i}"), frame_length) for i in (1, 2, 3)]
    inter = spectrum.interleave(*spectra, bins)
    zeros = F.array_repeat(F.lit(0.0).cast("float"), bins)
    return with_x.withColumn(
        "features",
        F.when(usable, inter.cast(ArrayType(FloatType()))).otherwise(zeros),
    )
