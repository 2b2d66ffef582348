"""Vibration velocity of frames, and medians of groups of any size."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Hertz over which severity is judged, and the share of ranks by which a sketch can be wrong.
BAND = (10.0, 1000.0)
ACCURACY = 10_000


def all_finite(*arrays: Column) -> Column:
    """Whether the arrays hold neither null nor NaN nor an infinity."""
    return F.forall(F.concat(*arrays), lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))


def velocity(spectrum: str, unit: float, frame_length: int, band: tuple[float, float] = BAND) -> Column:
    """RMS velocity from an acceleration spectrum whose values are multiples of ``unit``.

    Bin k stands for k * ``sample_rate_hz`` / W hertz. Integrating once divides its amplitude
    by 2 pi times that frequency.
    """
    rate = F.col("sample_rate_hz")
    first = F.greatest(F.ceil(band[0] * frame_length / rate), F.lit(1)).cast("int")
    last = F.least(F.floor(band[1] * frame_length / rate), F.lit(frame_length // 2 - 1)).cast("int")
    inside = F.slice(spectrum, first + 1, F.greatest(last - first + 1, F.lit(0)))
    squares = F.transform(inside, lambda x, i: (x / (i + first)) * (x / (i + first)))
    total = F.aggregate(squares, F.lit(0.0), lambda acc, x: acc + x)
    return F.sqrt(total) * (math.sqrt(2) * unit / (2 * math.pi)) / rate


def medians_and_peaks(rows: DataFrame, keys: Sequence[str], value: str, place: str) -> DataFrame:
    """Of every group: ``frames``, the exact ``median`` and the ``peak`` of ``value``, and the
    smallest ``place`` of the peak (``peak_at``; values within 1e-9 of it count as equal).

    ``value`` is finite. A group can hold a third of all rows: a sketch first brackets the
    median, and only the few distinct values within the bracket are put in order. ``rows`` are
    read twice, so they should be stored.
    """
    margin = 4 / ACCURACY
    sketch = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("frames"),
        F.percentile_approx(value, [0.5 - margin, 0.5 + margin], ACCURACY).alias("_bracket"),
        F.max(value).alias("peak"),
    )
    low, high = F.col("_bracket")[0], F.col("_bracket")[1]
    inside = F.when(F.col(value) > high, float("inf")).when(F.col(value) >= low, F.col(value)).otherwise(-float("inf"))
    counted = (
        rows.join(sketch, [*keys])
        .groupBy(*keys, "frames", "peak", inside.alias("_value"))
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.min(F.when(F.col(value) >= F.col("peak") * (1 - 1e-9), F.col(place))).alias("_at"),
        )
    )
    upto = F.sum("_rows").over(Window.partitionBy(*keys).orderBy("_value"))
    middle = [F.min(F.when(F.col("_upto") * 2 > F.col("frames") - less, F.col("_value"))) for less in (1, 0)]
    return (
        counted.withColumn("_upto", upto)
        .groupBy(*keys, "frames", "peak")
        .agg(((middle[0] + middle[1]) / 2).alias("median"), F.min("_at").alias("peak_at"))
    )
