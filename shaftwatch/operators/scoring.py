"""Frame predictions under one or several saved models, in a single pass over frames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from shaftwatch.functions import spectrum
from shaftwatch.operators import features, framing, models

KEYS = ("recording_id", "frame_id")


def frame_inputs(frames: DataFrame, frame_length: int, layouts: set[str]) -> DataFrame:
    """Add ``_null`` (frame holds a null value) and the raw spectra the layouts need."""
    none = F.lit(None).cast(ArrayType(DoubleType()))
    concat = (
        spectrum.concat_spectrum(F.col("v1"), F.col("v2"), F.col("v3"), frame_length)
        if features.CONCAT in layouts
        else none
    )
    inter = (
        features.interleaved_features(frame_length)
        if features.INTERLEAVED in layouts
        else none
    )
    return frames.select(
        "*",
        framing.has_nulls(F.col("v1"), F.col("v2"), F.col("v3")).alias("_null"),
        concat.alias("_concat"),
        inter.alias("_inter"),
    )


def predict(
    spark: SparkSession,
    frames: DataFrame,
    networks: list[models.Network],
    frame_length: int,
    invalid_model_ids: list[int] = (),
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """One row per frame and model: probability and prediction (1, 0 or -1).

    ``frames`` are complete frames with v1..v3. A frame with a null value, and every
    frame under a model in ``invalid_model_ids``, gets prediction -1 and a null
    probability. ``keep`` names frame columns to carry along. Without any model there are
    no rows.
    """
    layouts = {n.layout for n in networks}
    inputs = frame_inputs(frames, frame_length, layouts)
    entries = [
        F.struct(
            F.lit(n.model_id).cast("long").alias("model_id"),
            F.lit(float(n.threshold)).alias("threshold"),
            F.lit(i).alias("slot"),
        )
        for i, n in enumerate(networks)
    ] + [
        F.struct(
            F.lit(int(m)).cast("long").alias("model_id"),
            F.lit(None).cast("double").alias("threshold"),
            F.lit(None).cast("int").alias("slot"),
        )
        for m in invalid_model_ids
    ]
    chosen = F.array(*entries).cast("array<struct<model_id: bigint, threshold: double, slot: int>>")
    if networks:
        probs = models.probabilities(spark, networks, F.col("_concat"), F.col("_inter"))
    else:
        probs = F.lit(None).cast(ArrayType(DoubleType()))
    scored = inputs.select(*KEYS, *keep, "_null", probs.alias("_p"), F.explode(chosen).alias("_m"))
    prob = F.when(
        ~F.col("_null") & F.col("_m.slot").isNotNull(),
        F.element_at("_p", F.col("_m.slot") + 1),
    )
    pred = F.when(F.col("_null") | F.col("_m.slot").isNull(), F.lit(-1)).otherwise(
        models.prediction(F.col("probability"), F.col("_m.threshold"))
    )
    return (
        scored.select(*KEYS, *keep, F.col("_m.model_id").alias("model_id"), "_null", "_m",
                      prob.alias("probability"))
        .withColumn("prediction", pred.cast("int"))
        .drop("_null", "_m")
    )
