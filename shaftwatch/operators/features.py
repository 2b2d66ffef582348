"""Spectral features of frames: per-channel, concatenated and interleaved layouts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shaftwatch.functions import spectrum

CONCAT = "concat"
INTERLEAVED = "interleaved"
LAYOUTS = (CONCAT, INTERLEAVED)
TIE_TOLERANCE = 1e-9


def with_channel_spectra(frames: DataFrame, frame_length: int) -> DataFrame:
    """Add s1, s2, s3: the first W/2 DFT magnitudes of v1, v2, v3."""
    return frames.select(
        "*",
        *[
            spectrum.channel_spectrum(F.col(f"v{c}"), frame_length).alias(f"s{c}")
            for c in (1, 2, 3)
        ],
    )


def concat_features(frame_length: int) -> Column:
    """Training layout: one DFT over v1 ++ v2 ++ v3, W/2 bins, DC zeroed."""
    return spectrum.concat_spectrum(F.col("v1"), F.col("v2"), F.col("v3"), frame_length)


def interleaved_features(frame_length: int) -> Column:
    """Serving layout: channel spectra flattened bin by bin, first W/2 values."""
    bins = frame_length // 2
    spectra = [spectrum.channel_spectrum(F.col(f"v{c}"), frame_length) for c in (1, 2, 3)]
    return spectrum.interleave(*spectra, bins)


def layout_features(layout: str, frame_length: int) -> Column:
    if layout == CONCAT:
        return concat_features(frame_length)
    if layout == INTERLEAVED:
        return interleaved_features(frame_length)
    raise ValueError(f"unknown spectrum layout {layout!r}")


def dominant_bins(spectra: DataFrame, frame_length: int) -> DataFrame:
    """Per frame and channel: the strongest non-DC bin, its magnitude and frequency.

    Magnitudes within ``TIE_TOLERANCE`` (relative) of the largest count as tied, and
    the smallest such bin wins. Needs s1..s3 and ``sample_rate_hz``.
    """
    per_channel = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("channel"), F.col(f"s{c}").alias("s"))
                for c in (1, 2, 3)
            ]
        )
    ).alias("_c")
    rows = spectra.select("recording_id", "frame_id", "sample_rate_hz", per_channel)
    picked = rows.select(
        "recording_id",
        "frame_id",
        F.col("_c.channel").cast("int").alias("channel"),
        spectrum.peak_bin(F.col("_c.s"), 1, TIE_TOLERANCE).alias("bin"),
        "sample_rate_hz",
        F.col("_c.s").alias("_s"),
    ).where(F.col("bin") > 0)
    return picked.select(
        "recording_id",
        "frame_id",
        "channel",
        "bin",
        (F.col("bin") * F.col("sample_rate_hz") / F.lit(float(frame_length))).alias(
            "frequency_hz"
        ),
        F.element_at("_s", F.col("bin") + 1).alias("magnitude"),
    )


def spectrum_profile(spectra: DataFrame) -> DataFrame:
    """Per dataset, level, channel and bin: frames, mean and largest magnitude.

    The spectra are exploded to one row per bin and folded by a map-side partial
    aggregate, so only (group, bin) partial sums are shuffled.
    """
    per_channel = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("channel"), F.col(f"s{c}").alias("s"))
                for c in (1, 2, 3)
            ]
        )
    ).alias("_c")
    rows = spectra.select("dataset", "level", per_channel).select(
        "dataset",
        "level",
        F.col("_c.channel").cast("int").alias("channel"),
        F.posexplode("_c.s").alias("bin", "m"),
    )
    return rows.groupBy("dataset", "level", "channel", F.col("bin").cast("int").alias("bin")).agg(
        F.count(F.lit(1)).alias("frames"),
        F.avg("m").alias("mean_magnitude"),
        F.max("m").alias("max_magnitude"),
    )


ORDERS = (1, 2, 3)


def order_amplitudes(spectra: DataFrame, frame_length: int, orders=ORDERS) -> DataFrame:
    """Magnitude at whole multiples (orders) of the shaft's rotation frequency.

    Unbalance shows as vibration at the rotation frequency itself (order 1). Per frame
    the rotation frequency is the mean ``Measured_RPM`` / 60; order ``k`` falls in bin
    ``round(k * f_rot * W / sample_rate_hz)``. Needs s1..s3, ``rpm`` and
    ``sample_rate_hz``; bins outside 1..W/2-1 give no row.
    """
    bins = frame_length // 2
    f_rot = F.col("rpm") / F.lit(60.0)
    rows = spectra.select(
        "recording_id",
        "frame_id",
        f_rot.alias("rotation_hz"),
        "sample_rate_hz",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("channel"), F.col(f"s{c}").alias("s"), F.lit(k).alias("order"))
                    for c in (1, 2, 3)
                    for k in orders
                ]
            )
        ).alias("_c"),
    )
    bin_ = F.round(
        F.col("_c.order") * F.col("rotation_hz") * F.lit(float(frame_length)) / F.col("sample_rate_hz")
    ).cast("int")
    return (
        rows.withColumn("bin", bin_)
        .where((F.col("bin") >= 1) & (F.col("bin") < bins))
        .select(
            "recording_id",
            "frame_id",
            F.col("_c.channel").cast("int").alias("channel"),
            F.col("_c.order").cast("int").alias("order"),
            "rotation_hz",
            "bin",
            (F.col("bin") * F.col("sample_rate_hz") / F.lit(float(frame_length))).alias("frequency_hz"),
            F.element_at("_c.s", F.col("bin") + 1).alias("magnitude"),
        )
    )


def band_energies(spectra: DataFrame, frame_length: int, bands) -> DataFrame:
    """Per frame, channel and band [low, high) in hertz: 2 * sum(|X[k]|^2) / W^2 over the
    band's bins, the mean-square value the band carries. Needs s1..s3 and sample_rate_hz."""
    per_channel = F.explode(
        F.array(*[F.struct(F.lit(c).alias("channel"), F.col(f"s{c}").alias("s")) for c in (1, 2, 3)])
    ).alias("_c")
    rows = spectra.select("recording_id", "frame_id", "sample_rate_hz", per_channel)
    band_list = F.array(
        *[F.struct(F.lit(float(lo)).alias("lo"), F.lit(float(hi)).alias("hi")) for lo, hi in bands]
    )
    w = F.lit(float(frame_length))

    def energy(b):
        bins = F.filter(
            F.transform("_c.s", lambda m, k: F.struct(m.alias("m"), (k * F.col("sample_rate_hz") / w).alias("f"))),
            lambda x: (x["f"] >= b["lo"]) & (x["f"] < b["hi"]),
        )
        total = F.aggregate(bins, F.lit(0.0), lambda acc, x: acc + x["m"] * x["m"])
        return F.struct(b["lo"].alias("lo"), b["hi"].alias("hi"), (2 * total / (w * w)).alias("e"))

    out = rows.select(
        "recording_id",
        "frame_id",
        F.col("_c.channel").cast("int").alias("channel"),
        F.explode(F.transform(band_list, energy)).alias("_b"),
    )
    return out.select(
        "recording_id",
        "frame_id",
        "channel",
        F.col("_b.lo").alias("band_low_hz"),
        F.col("_b.hi").alias("band_high_hz"),
        F.col("_b.e").alias("energy"),
    )
