"""Saved dense networks: integrity checks, loading and Arrow-batched scoring.

A model is a row of ``models`` (depth, spectrum layout, frame length, widths, LeakyReLU
slope, threshold and, for the concat layout, the scaler) plus one ``model_params`` row per
(layer, unit) holding its bias and input weights. Layer 0 reads the features; layer
``depth`` is the single sigmoid output.

Scoring broadcasts the weights of the models being scored, after checking their size,
and evaluates all of them in one pass over the frames: one Arrow batch is one matrix
product per layer and model, with no per-row Python work.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from shaftwatch.operators.features import CONCAT, INTERLEAVED

# Upper bound on the weights broadcast for one scoring pass (float64 bytes).
MAX_BROADCAST_BYTES = 512 * 1024 * 1024
#: Frames that a network scores in one go, which bounds the memory of a task.
SCORED_TOGETHER = 256

REASONS = ("missing_params", "extra_params", "bad_width", "not_finite", "bad_scaler")


class IncompleteModel(RuntimeError):
    """A saved model whose parameters fail the integrity checks."""


def expected_units(models: DataFrame) -> DataFrame:
    """(model_id, layer, unit) rows that a complete model must hold."""
    layers = models.select(
        "model_id",
        "depth",
        "hidden_width",
        F.explode(F.sequence(F.lit(0), F.col("depth"))).alias("layer"),
    )
    width = F.when(F.col("layer") == F.col("depth"), F.lit(1)).otherwise(F.col("hidden_width"))
    return layers.where(width > 0).select(
        "model_id", "layer", F.explode(F.sequence(F.lit(0), width - 1)).alias("unit")
    )


def integrity(models: DataFrame, params: DataFrame) -> DataFrame:
    """One row per model: n_params, expected_params, complete and the first failing check."""
    m = models.select(
        "model_id", "depth", "layout", "input_width", "hidden_width",
        "scaler_center", "scaler_scale",
    )
    p = params.join(m.select("model_id", "depth", "input_width", "hidden_width"), "model_id")
    want_width = F.when(F.col("layer") == 0, F.col("input_width")).otherwise(F.col("hidden_width"))
    finite = F.forall(
        "weights", lambda w: ~F.isnan(w) & (F.abs(w) != F.lit(float("inf")))
    ) & ~F.isnan("bias") & (F.abs("bias") != F.lit(float("inf")))
    per_unit = p.groupBy("model_id", "layer", "unit").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max((F.size("weights") != want_width).cast("int")).alias("bad_width"),
        F.max((~finite).cast("int")).alias("not_finite"),
    )
    expected = expected_units(m)
    missing = expected.join(per_unit, ["model_id", "layer", "unit"], "left_anti").groupBy(
        "model_id"
    ).agg(F.count(F.lit(1)).alias("_missing"))
    outside = per_unit.join(expected, ["model_id", "layer", "unit"], "left_anti").groupBy(
        "model_id"
    ).agg(F.count(F.lit(1)).alias("_outside"))
    unit_stats = per_unit.groupBy("model_id").agg(
        F.sum("copies").alias("n_params"),
        F.max((F.col("copies") > 1).cast("int")).alias("_twice"),
        F.max("bad_width").alias("_bad_width"),
        F.max("not_finite").alias("_not_finite"),
    )
    joined = (
        m.join(unit_stats, "model_id", "left")
        .join(missing, "model_id", "left")
        .join(outside, "model_id", "left")
    )
    good_scaler = (
        (F.col("layout") != CONCAT)
        | (
            F.col("scaler_center").isNotNull()
            & F.col("scaler_scale").isNotNull()
            & (F.size("scaler_center") == F.col("input_width"))
            & (F.size("scaler_scale") == F.col("input_width"))
        )
    )
    reason = (
        F.when(F.coalesce(F.col("_missing"), F.lit(0)) > 0, "missing_params")
        .when((F.coalesce(F.col("_outside"), F.lit(0)) > 0) | (F.col("_twice") == 1), "extra_params")
        .when(F.col("_bad_width") == 1, "bad_width")
        .when(F.col("_not_finite") == 1, "not_finite")
        .when(~good_scaler, "bad_scaler")
    )
    return joined.select(
        "model_id",
        F.coalesce(F.col("n_params"), F.lit(0)).cast("long").alias("n_params"),
        (F.col("hidden_width") * F.col("depth") + 1).cast("long").alias("expected_params"),
        reason.isNull().alias("complete"),
        reason.alias("reason"),
    )


@dataclass
class Network:
    """A complete model, held as NumPy arrays for scoring on executors."""

    model_id: int
    depth: int
    layout: str
    frame_length: int
    input_width: int
    leaky_slope: float
    threshold: float
    center: np.ndarray | None
    scale: np.ndarray | None
    layers: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)

    def inputs(self, raw: np.ndarray) -> np.ndarray:
        if self.center is not None:
            scale = np.where(self.scale == 0, 1.0, self.scale)
            return (raw - self.center) / scale
        return raw

    def probability(self, raw: np.ndarray) -> np.ndarray:
        a = self.inputs(raw)
        for i, (w, b) in enumerate(self.layers):
            z = a @ w.T + b
            if i < len(self.layers) - 1:
                a = np.where(z >= 0, z, self.leaky_slope * z)
            else:
                with np.errstate(over="ignore"):
                    return 1.0 / (1.0 + np.exp(-z[:, 0]))
        raise ValueError("network without layers")

    @property
    def nbytes(self) -> int:
        return sum(w.nbytes + b.nbytes for w, b in self.layers)


def spec_bytes(spec) -> int:
    """Float64 bytes of a complete model's weights, from its spec row alone."""
    depth, width, k = int(spec["depth"]), int(spec["hidden_width"]), int(spec["input_width"])
    sizes = [k] + [width] * depth + [1]
    return 8 * sum((sizes[i] + 1) * sizes[i + 1] for i in range(len(sizes) - 1))


def passes(models: DataFrame, model_ids: list[int], max_bytes: int = MAX_BROADCAST_BYTES) -> list[list[int]]:
    """``model_ids`` in groups whose weights together stay under ``max_bytes``.

    A model that is larger by itself forms a group of its own, which :func:`load_models`
    refuses.
    """
    widths = models.where(F.col("model_id").isin(model_ids)).select(
        "model_id", "depth", "hidden_width", "input_width"
    )
    groups: list[list[int]] = []
    room = 0
    # One narrow row per chosen model.
    for spec in sorted(widths.dropna().collect()):
        size = spec_bytes(spec)
        if not groups or size > room:
            groups.append([])
            room = max_bytes
        groups[-1].append(spec["model_id"])
        room -= size
    known = {m for group in groups for m in group}
    unsized = [m for m in model_ids if m not in known]  # incomplete or absent: nothing to load
    return [*groups[:-1], [*(groups[-1] if groups else []), *unsized]]


def load_models(
    models: DataFrame,
    params: DataFrame,
    model_ids: list[int],
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> tuple[list[Network], list[int]]:
    """Complete models among ``model_ids`` as :class:`Network` objects, and the ids of
    incomplete ones.

    Three small jobs: the chosen model rows, their integrity checks and, for complete
    models whose combined weights stay under ``max_bytes``, their parameter rows.
    Raises ``ValueError`` over the limit: score such models in the groups of :func:`passes`.
    """
    ids = sorted({int(m) for m in model_ids})
    if not ids:
        return [], []
    chosen = models.where(F.col("model_id").isin(ids))
    # Model rows and checks: one row per chosen model.
    specs = {r["model_id"]: r for r in chosen.collect()}
    checks = {r["model_id"]: r for r in integrity(chosen, params).collect()}
    good = [m for m in ids if m in checks and checks[m]["complete"]]
    bad = [m for m in ids if m in checks and not checks[m]["complete"]]
    size = sum(spec_bytes(specs[m]) for m in good)
    if size > max_bytes:
        raise ValueError(
            f"weights of models {good} take {size} bytes, over the broadcast limit of "
            f"{max_bytes}; score fewer models per pass"
        )
    by_model: dict[int, list] = {}
    if good:
        # Parameter rows of complete models only: bounded by the size checked above.
        rows = (
            params.where(F.col("model_id").isin(good))
            .select("model_id", "layer", "unit", "bias", "weights")
            .collect()
        )
        for r in rows:
            by_model.setdefault(r["model_id"], []).append(r)
    return [_network(specs[m], by_model[m]) for m in good], bad


def _network(spec, rows: list) -> Network:
    layers = []
    for layer in range(spec["depth"] + 1):
        units = sorted((r for r in rows if r["layer"] == layer), key=lambda r: r["unit"])
        w = np.array([np.asarray(u["weights"], dtype=np.float64) for u in units])
        b = np.array([float(u["bias"]) for u in units], dtype=np.float64)
        layers.append((w, b))
    concat = spec["layout"] == CONCAT
    return Network(
        model_id=int(spec["model_id"]),
        depth=int(spec["depth"]),
        layout=spec["layout"],
        frame_length=int(spec["frame_length"]),
        input_width=int(spec["input_width"]),
        leaky_slope=float(spec["leaky_slope"]),
        threshold=float(spec["threshold"]),
        center=np.asarray(spec["scaler_center"], dtype=np.float64) if concat else None,
        scale=np.asarray(spec["scaler_scale"], dtype=np.float64) if concat else None,
        layers=layers,
    )


def load_networks(
    models: DataFrame,
    params: DataFrame,
    model_ids: list[int],
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> list[Network]:
    """Complete models in the order of ``model_ids``; :class:`IncompleteModel` for a
    model that does not exist or fails :func:`integrity`."""
    nets, bad = load_models(models, params, model_ids, max_bytes)
    found = {n.model_id: n for n in nets}
    for m in model_ids:
        if int(m) in bad:
            raise IncompleteModel(f"model {m} is incomplete")
        if int(m) not in found:
            raise IncompleteModel(f"model {m} does not exist")
    return [found[int(m)] for m in model_ids]


def _matrix(arr: pa.Array, width: int) -> np.ndarray:
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    n = len(arr)
    out = np.full((n, width), np.nan)
    valid = ~np.asarray(arr.is_null().to_numpy(zero_copy_only=False), dtype=bool)
    lengths = np.asarray(arr.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    values = np.asarray(arr.flatten().to_numpy(zero_copy_only=False), dtype=np.float64)
    good = valid & (lengths == width)
    if good.all():
        return values.reshape(n, width)
    starts = np.concatenate([[0], np.cumsum(lengths)[:-1]]) if n else lengths
    out[good] = values[starts[good][:, None] + np.arange(width)]
    return out


def probabilities(
    spark: SparkSession, networks: list[Network], concat_raw: Column, interleaved: Column
) -> Column:
    """``array<double>``: each network's probability for the row, in network order.

    ``concat_raw`` is the unscaled concat spectrum and ``interleaved`` the interleaved
    one; each network picks its layout and applies its own scaler. Wrong-length or null
    inputs give NaN.
    """
    shared = spark.sparkContext.broadcast(networks)
    widths = [n.input_width for n in networks]

    def score(concat_batch: pa.Array, inter_batch: pa.Array) -> pa.Array:
        nets = shared.value
        n = len(concat_batch)
        out = np.full((n, len(nets)), np.nan)
        cache: dict[tuple[str, int], np.ndarray] = {}
        for j, net in enumerate(nets):
            key = (net.layout, widths[j])
            if key not in cache:
                src = concat_batch if net.layout == CONCAT else inter_batch
                cache[key] = _matrix(src, widths[j])
            with np.errstate(invalid="ignore"):
                for at in range(0, n, SCORED_TOGETHER):
                    some = slice(at, at + SCORED_TOGETHER)
                    out[some, j] = net.probability(cache[key][some])
        offsets = pa.array(np.arange(0, (n + 1) * len(nets), len(nets), dtype=np.int32)[: n + 1])
        return pa.ListArray.from_arrays(offsets, pa.array(out.ravel()))

    udf = F.arrow_udf(score, ArrayType(DoubleType())).asNondeterministic()
    return udf(concat_raw, interleaved)


def prediction(probability: Column, threshold: Column) -> Column:
    """1 when the probability is at least the threshold, 0 when below or NaN."""
    return (
        F.when(probability.isNull() | F.isnan(probability), F.lit(0))
        .when(probability >= threshold, F.lit(1))
        .otherwise(F.lit(0))
        .cast("int")
    )


LAYOUTS = (CONCAT, INTERLEAVED)
