"""Magnitude spectra of frames, as Arrow-batched column functions.

The discrete Fourier transform is the one step of the pipeline that Spark has no
built-in for. ``magnitude_spectrum`` hands whole Arrow batches of equal-length arrays to
NumPy's real FFT, one call per batch, with no per-row Python objects. Everything around
it (concatenating channels, taking bins, zeroing DC, interleaving) stays in native
array expressions.

Conventions: ``DFT_N(x)[k] = sum_n x[n] * exp(-2 pi i k n / N)``, no normalisation and
no taper; only the first ``n_bins`` magnitudes are kept.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType


#: Rows that are transformed in one go, which bounds the memory of a task.
TRANSFORMED_TOGETHER = 64


def _list_values(arr: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row lengths, validity and the flattened float64 values of a list array."""
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    valid = ~np.asarray(arr.is_null().to_numpy(zero_copy_only=False), dtype=bool)
    lengths = np.asarray(
        arr.value_lengths().fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64
    )
    flat = arr.flatten()
    values = np.asarray(flat.to_numpy(zero_copy_only=False), dtype=np.float64)
    return lengths, valid, values


def magnitudes(batch: pa.Array, n_bins: int) -> pa.Array:
    """|rfft| of every list in ``batch``, first ``n_bins`` bins, as a list array.

    Rows are grouped by length so that each group is one 2-D FFT call. Null rows stay
    null; a null element becomes NaN and spreads to the row's bins.
    """
    lengths, valid, values = _list_values(batch)
    n = len(lengths)
    out = np.zeros((n, n_bins), dtype=np.float64)
    rows = np.nonzero(valid)[0]
    if len(rows) and len(values) == len(rows) * lengths[rows[0]]:
        # Common case: every row has the same length, so the values reshape in place.
        if (lengths[rows] == lengths[rows[0]]).all():
            return _pack(_fill(out, rows, values.reshape(len(rows), -1), n_bins), valid)
    starts = np.concatenate([[0], np.cumsum(lengths)[:-1]]) if n else lengths
    for length in np.unique(lengths[valid]):
        rows = np.nonzero(valid & (lengths == length))[0]
        if length == 0:
            continue
        idx = starts[rows][:, None] + np.arange(length)[None, :]
        _fill(out, rows, values[idx], n_bins)
    return _pack(out, valid)


def _fill(out: np.ndarray, rows: np.ndarray, frames: np.ndarray, n_bins: int) -> np.ndarray:
    keep = min(n_bins, frames.shape[1] // 2 + 1)
    for at in range(0, len(rows), TRANSFORMED_TOGETHER):
        some = slice(at, at + TRANSFORMED_TOGETHER)
        out[rows[some], :keep] = np.abs(np.fft.rfft(frames[some], axis=1)[:, :keep])
    return out


def _pack(out: np.ndarray, valid: np.ndarray) -> pa.Array:
    n, n_bins = out.shape
    offsets = pa.array(np.arange(0, (n + 1) * n_bins, n_bins, dtype=np.int32)[: n + 1])
    mask = pa.array(~valid) if not valid.all() else None
    return pa.ListArray.from_arrays(offsets, pa.array(out.ravel()), mask=mask)


def peaks(batch: pa.Array, first_bin: int, tolerance: float) -> pa.Array:
    """Per row: the smallest bin >= ``first_bin`` whose magnitude is within ``tolerance``
    (relative) of the row's largest magnitude from ``first_bin`` on; null for null rows."""
    lengths, valid, values = _list_values(batch)
    n = len(lengths)
    out = np.full(n, -1, dtype=np.int64)
    starts = np.concatenate([[0], np.cumsum(lengths)[:-1]]) if n else lengths
    for length in np.unique(lengths[valid]):
        if length <= first_bin:
            continue
        rows = np.nonzero(valid & (lengths == length))[0]
        idx = starts[rows][:, None] + np.arange(first_bin, length)[None, :]
        mags = values[idx]
        top = mags.max(axis=1, keepdims=True)
        out[rows] = first_bin + np.argmax(mags >= top * (1.0 - tolerance), axis=1)
    mask = ~valid | (out < 0)
    return pa.array(out.astype(np.int32), mask=mask)


@functools.lru_cache(maxsize=None)
def _peak_udf(first_bin: int, tolerance: float):
    def peak(batch: pa.Array) -> pa.Array:
        return peaks(batch, first_bin, tolerance)

    # Marked nondeterministic so that a filter on the result does not evaluate it twice.
    return F.arrow_udf(peak, IntegerType()).asNondeterministic()


def peak_bin(spectrum_col: Column, first_bin: int = 1, tolerance: float = 1e-9) -> Column:
    """Index of the strongest bin from ``first_bin`` on, ties to the smallest index."""
    return _peak_udf(int(first_bin), float(tolerance))(spectrum_col)


@functools.lru_cache(maxsize=None)
def _spectrum_udf(n_bins: int):
    def spectrum(batch: pa.Array) -> pa.Array:
        return magnitudes(batch, n_bins)

    return F.arrow_udf(spectrum, ArrayType(DoubleType()))


def magnitude_spectrum(values: Column, n_bins: int) -> Column:
    """First ``n_bins`` magnitudes of the DFT of an ``array<double>`` column."""
    return _spectrum_udf(int(n_bins))(values)


def channel_spectrum(channel: Column, frame_length: int) -> Column:
    """Per-channel spectrum: W/2 bins of a W-sample channel (DC kept)."""
    return magnitude_spectrum(channel, frame_length // 2)


def concat_spectrum(v1: Column, v2: Column, v3: Column, frame_length: int) -> Column:
    """Training spectrum: one DFT over the channels joined end to end, W/2 bins, DC zeroed."""
    bins = frame_length // 2
    raw = magnitude_spectrum(F.concat(v1, v2, v3), bins)
    return remove_dc(raw, bins)


def remove_dc(spectrum: Column, n_bins: int) -> Column:
    """Set bin 0 to zero and keep the length."""
    return F.concat(F.array(F.lit(0.0)), F.slice(spectrum, 2, max(n_bins - 1, 0)))


def interleave(s1: Column, s2: Column, s3: Column, n_bins: int) -> Column:
    """Bin-by-bin flattening of three channel spectra, first ``n_bins`` values.

    Value ``j`` is bin ``j div 3`` of channel ``(j mod 3) + 1``.
    """
    zipped = F.arrays_zip(s1.alias("a"), s2.alias("b"), s3.alias("c"))
    flat = F.flatten(F.transform(zipped, lambda z: F.array(z["a"], z["b"], z["c"])))
    return F.slice(flat, 1, n_bins)


def fit_length(values: Column, frame_length: int) -> Column:
    """First W values, or the values followed by zeros up to W."""
    padding = F.array_repeat(F.lit(0.0), frame_length)
    return F.slice(F.concat(values, padding), 1, frame_length)
