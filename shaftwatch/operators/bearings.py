"""Defect frequencies of rolling bearings, read from the spectra of frames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fitted_bearings(recordings: DataFrame, bearings: DataFrame) -> DataFrame:
    """Per recording: the bearings that were fitted to its machine when it began.

    Adds ``machine_id``, ``sample_rate_hz`` and ``defects``, an array with each bearing's four
    defects and their frequency as a multiple (``factor``) of the shaft's. Bearings without
    a full, positive geometry have none, and recordings without any bearing are left out.
    """
    n, d, pitch = (F.col(c) for c in ("rolling_elements", "ball_diameter_mm", "pitch_diameter_mm"))
    ratio = d / pitch * F.cos(F.radians("contact_angle_deg"))
    factors = {
        "outer_race": n / 2 * (1 - ratio),
        "inner_race": n / 2 * (1 + ratio),
        "ball": pitch / (2 * d) * (1 - ratio * ratio),
        "cage": (1 - ratio) / 2,
    }
    known = bearings.where((n > 0) & (d > 0) & (pitch > 0) & F.col("contact_angle_deg").isNotNull()).select(
        "machine_id",
        "fitted_at",
        "removed_at",
        F.explode(
            F.array(
                *[
                    F.struct("bearing_id", "position", F.lit(name).alias("defect"), factor.alias("factor"))
                    for name, factor in factors.items()
                ]
            )
        ).alias("_defect"),
    )
    in_use = (F.col("fitted_at") <= F.col("started_at")) & (
        F.col("removed_at").isNull() | (F.col("started_at") < F.col("removed_at"))
    )
    return (
        recordings.select("recording_id", "machine_id", "sample_rate_hz", "started_at")
        .join(known, "machine_id")
        .where(in_use)
        .groupBy("recording_id", "machine_id", "sample_rate_hz")
        .agg(F.collect_list("_defect").alias("defects"))
    )


def defect_magnitudes(spectra: DataFrame, frame_length: int) -> DataFrame:
    """Mean magnitude at every defect frequency, per recording, bearing, defect and channel.

    ``spectra`` are frames with s1..s3, ``rotation_hz`` and the columns of :func:`fitted_bearings`.
    Defects whose nearest bin lies outside 1..W/2-1 do not count in a frame. ``prominence``
    compares the magnitude with the mean of those bins. Only numbers leave a frame: its
    spectra are read where they are.
    """
    last = frame_length // 2 - 1

    def mean(name: str) -> F.Column:
        return F.aggregate(F.slice(name, 2, last), F.lit(0.0), lambda total, x: total + x) / last

    def read(defect: F.Column) -> F.Column:
        hertz = defect["factor"] * F.col("rotation_hz")
        place = F.round(hertz * frame_length / F.col("sample_rate_hz")).cast("int")
        return F.struct(
            *[defect[c].alias(c) for c in ("bearing_id", "position", "defect")],
            hertz.alias("frequency_hz"),
            F.when(place.between(1, last), F.array(*[F.get(f"s{c}", place) for c in (1, 2, 3)])).alias("at"),
        )

    found = spectra.select(
        "recording_id",
        "machine_id",
        F.array(*[mean(f"s{c}") for c in (1, 2, 3)]).alias("_mean"),
        F.explode(F.transform("defects", read)).alias("_d"),
    ).where("_d.at is not null")
    per_channel = found.select("recording_id", "machine_id", "_d.*", "_mean", F.posexplode("_d.at").alias("_c", "_at"))
    return (
        per_channel.groupBy(
            "recording_id", "machine_id", "bearing_id", "position", "defect", (F.col("_c") + 1).cast("int").alias("channel")
        )
        .agg(
            F.count(F.lit(1)).alias("frames"),
            F.avg("frequency_hz").alias("frequency_hz"),
            F.avg("_at").alias("magnitude"),
            F.avg(F.get("_mean", F.col("_c"))).alias("_all"),
        )
        .withColumn("prominence", F.when(F.col("_all") != 0, F.col("magnitude") / F.col("_all")))
        .drop("_all")
    )
