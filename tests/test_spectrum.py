"""Spectra: hand-worked cases, the FFT against the DFT definition, Parseval's identity."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shaftwatch.functions import spectrum
from shaftwatch.operators import features

V1 = [1.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0]
V2 = [2.0] * 8
V3 = [1.0, 0.0, -1.0, 0.0, 1.0, 0.0, -1.0, 0.0]


@pytest.fixture(scope="module")
def frame(spark):
    return spark.createDataFrame(
        [(1, 0, V1, V2, V3)],
        "recording_id long, frame_id long, v1 array<double>, v2 array<double>, v3 array<double>",
    )


def test_channel_spectra_hand_worked(frame):
    row = features.with_channel_spectra(frame, 8).first()
    assert np.allclose(row["s1"], [1, 1, 1, 1])
    assert np.allclose(row["s2"], [16, 0, 0, 0])
    assert np.allclose(row["s3"], [0, 0, 4, 0])


def test_interleaved_and_concat_hand_worked(frame):
    row = frame.select(
        features.interleaved_features(8).alias("i"), features.concat_features(8).alias("c")
    ).first()
    assert np.allclose(row["i"], [1, 16, 0, 1])
    assert np.allclose(row["c"], [0, 13.108363, 7.017743, 1], atol=1e-6)


def test_concat_raw_keeps_dc(frame):
    raw = frame.select(
        spectrum.magnitude_spectrum(F.concat("v1", "v2", "v3"), 4).alias("r")
    ).first()["r"]
    assert np.allclose(raw, [17, 13.108363, 7.017743, 1], atol=1e-6)


def dft(x, n_bins):
    n = np.arange(len(x))
    return [abs(np.sum(x * np.exp(-2j * np.pi * k * n / len(x)))) for k in range(n_bins)]


def test_fft_matches_definition_full_size(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=4096)
    df = spark.createDataFrame([(x.tolist(),)], "v array<double>")
    got = np.asarray(df.select(spectrum.magnitude_spectrum(F.col("v"), 2048)).first()[0])
    want = np.abs(np.fft.rfft(x))[:2048]
    assert np.allclose(got, want, rtol=1e-9, atol=1e-9)
    assert np.allclose(got[:16], dft(x, 16), rtol=1e-9)


def test_sine_lands_in_its_bin(spark):
    t = np.arange(4096) / 4096
    x = 0.25 * np.sin(2 * np.pi * 50 * t)
    df = spark.createDataFrame([(x.tolist(),)], "v array<double>")
    s = np.asarray(df.select(spectrum.magnitude_spectrum(F.col("v"), 2048)).first()[0])
    assert np.isclose(s[50], 2048 * 0.25)
    assert int(np.argmax(s)) == 50


def test_parseval(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=64)
    full = np.abs(np.fft.fft(x))
    assert np.isclose(np.sum(x**2), np.sum(full**2) / 64)
    df = spark.createDataFrame([(x.tolist(),)], "v array<double>")
    half = np.asarray(df.select(spectrum.magnitude_spectrum(F.col("v"), 33)).first()[0])
    energy = (half[0] ** 2 + 2 * np.sum(half[1:32] ** 2) + half[32] ** 2) / 64
    assert np.isclose(energy, np.sum(x**2))


def test_batches_with_nulls_and_unequal_lengths():
    arr = pa.array([[1.0, 0, 0, 0], None, [2.0, 2.0], [1.0, None, 1.0, 0]], pa.list_(pa.float64()))
    out = spectrum.magnitudes(arr, 2).to_pylist()
    assert out[0] == [1.0, 1.0]
    assert out[1] is None
    assert out[2] == [4.0, 0.0]
    assert all(np.isnan(out[3]))


def test_peak_ties_go_to_the_smallest_bin():
    arr = pa.array([[9.0, 1, 5, 5, 2], [0.0, 3, 3 * (1 + 1e-12), 1], None], pa.list_(pa.float64()))
    assert spectrum.peaks(arr, 1, 1e-9).to_pylist() == [2, 1, None]


def test_fit_length(spark):
    df = spark.createDataFrame([([1.0, 2.0],), ([1.0, 2.0, 3.0, 4.0, 5.0],)], "v array<double>")
    got = [r[0] for r in df.select(spectrum.fit_length(F.col("v"), 4)).collect()]
    assert got == [[1.0, 2.0, 0.0, 0.0], [1.0, 2.0, 3.0, 4.0]]


def test_band_energy_of_a_sine(spark):
    t = np.arange(1024) / 1024
    x = 0.5 * np.sin(2 * np.pi * 50 * t)
    df = spark.createDataFrame(
        [(1, 0, 1024, x.tolist(), [0.0] * 1024, [0.0] * 1024)],
        "recording_id long, frame_id long, sample_rate_hz int, v1 array<double>, v2 array<double>, v3 array<double>",
    )
    spectra = features.with_channel_spectra(df, 1024)
    got = {
        (r["channel"], r["band_low_hz"]): r["energy"]
        for r in features.band_energies(spectra, 1024, ((10.0, 100.0), (100.0, 512.0))).collect()
    }
    assert np.isclose(got[(1, 10.0)], 0.125) and np.isclose(got[(1, 100.0)], 0.0, atol=1e-12)
    assert got[(2, 10.0)] == 0.0


def test_frames_are_transformed_a_few_at_a_time(monkeypatch):
    """A large batch gives the same spectra, without holding the transforms of all its rows."""
    values, seen, rfft = np.random.default_rng(3).normal(size=(150, 32)), [], np.fft.rfft
    monkeypatch.setattr(np.fft, "rfft", lambda x, axis: seen.append(len(x)) or rfft(x, axis=axis))
    found = spectrum.magnitudes(pa.array(values.tolist()), 16)
    assert max(seen) <= spectrum.TRANSFORMED_TOGETHER < len(values)
    assert np.allclose(np.array(found.to_pylist()), np.abs(rfft(values, axis=1))[:, :16])
