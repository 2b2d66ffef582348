"""Integrity checks and scoring of saved models, on made-up parameter tables."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shaftwatch.operators import models
from shaftwatch.plans import models as reports

MODEL_SCHEMA = (
    "model_id long, depth int, layout string, frame_length int, input_width int, hidden_width int, "
    "leaky_slope double, threshold double, scaler_center array<double>, scaler_scale array<double>, status string"
)
PARAM_SCHEMA = "model_id long, layer int, unit int, bias double, weights array<float>"


def _weight(layer, i, j):
    # Fixed, made-up weights that a plain SQL or NumPy reading can reproduce.
    return ((6 * i + 5 * j + 6 * layer + 2) % 11 - 5) / 5


def _tables(spark):
    spec = [
        (1, 1, "interleaved", 8, 4, 3, 0.05, 0.5, None, None, "ready"),
        (2, 1, "interleaved", 8, 4, 3, 0.05, 0.5, None, None, "failed"),
        (3, 0, "concat", 8, 4, 0, 0.05, 0.5, [0.0] * 3, [1.0] * 3, "ready"),
        (4, 0, "interleaved", 8, 4, 0, 0.05, 0.5, None, None, "ready"),
    ]
    params = []
    for mid in (1, 2):
        params += [(mid, 0, j, (j % 3 - 1) / 100, [_weight(0, i, j) for i in range(4)]) for j in range(3)]
    params.append((1, 1, 0, 0.0, [_weight(1, i, 0) for i in range(3)]))
    params.append((3, 0, 0, 0.0, [0.1] * 4))
    params.append((4, 0, 0, float("nan"), [0.1] * 4))
    return spark.createDataFrame(spec, MODEL_SCHEMA), spark.createDataFrame(params, PARAM_SCHEMA)


def test_integrity(spark):
    m, p = _tables(spark)
    got = {r["model_id"]: (r["complete"], r["reason"], r["n_params"], r["expected_params"]) for r in models.integrity(m, p).collect()}
    assert got == {
        1: (True, None, 4, 4),
        2: (False, "missing_params", 3, 4),
        3: (False, "bad_scaler", 1, 1),
        4: (False, "not_finite", 1, 1),
    }


def test_scoring_matches_numpy(spark):
    m, p = _tables(spark)
    (net,) = models.load_networks(m, p, [1])
    x = np.array([[1.0, 16.0, 0.0, 1.0], [0.5, -2.0, 3.0, 0.0]])
    w0 = np.array([[_weight(0, i, j) for i in range(4)] for j in range(3)], dtype=np.float32).astype(float)
    b0 = np.array([(j % 3 - 1) / 100 for j in range(3)])
    z = x @ w0.T + b0
    a = np.where(z >= 0, z, 0.05 * z)
    w1 = np.array([[_weight(1, i, 0) for i in range(3)]], dtype=np.float32).astype(float)
    want = 1 / (1 + np.exp(-(a @ w1.T)[:, 0]))
    df = spark.createDataFrame([(list(r),) for r in x.tolist()], "f array<double>")
    none = F.lit(None).cast("array<double>")
    got = [r[0][0] for r in df.select(models.probabilities(spark, [net], none, F.col("f"))).collect()]
    assert np.allclose(got, want)
    with pytest.raises(models.IncompleteModel):
        models.load_networks(m, p, [2])


def test_threshold(spark):
    df = spark.createDataFrame([(0.49,), (0.5,), (float("nan"),), (None,)], "p double")
    got = [r[0] for r in df.select(models.prediction(F.col("p"), F.lit(0.5))).collect()]
    assert got == [0, 1, 0, 0]


def test_more_models_than_fit_one_pass(spark, scratch):
    import os

    m, p = _tables(spark)
    folder = os.path.join(scratch, "many-models")
    for table, name in ((m, "models"), (p, "model_params")):
        copies = [table.where("model_id = 1").withColumn("model_id", F.lit(i).cast("long")) for i in (5, 6)]
        table.union(copies[0]).union(copies[1]).write.parquet(f"{folder}/{name}.parquet")
    wave = [[float((i * c) % 5) for i in range(8)] for c in (1, 2, 3)]
    frames = spark.createDataFrame(
        [(1, 0, *wave), (1, 1, wave[0], wave[1], [None] * 8)],
        "recording_id long, frame_id long, v1 array<double>, v2 array<double>, v3 array<double>",
    )

    def rows(ids, **limit):
        found = reports.model_predictions(spark, folder, ids, 8, (), frames, **limit)
        return sorted(map(tuple, found.select("model_id", "frame_id", "prediction", "probability").collect()))

    whole = rows([1, 2, 5, 6])
    assert len(whole) == 8 and {r[2] for r in whole if r[0] == 2 or r[1] == 1} == {-1}
    saved = spark.read.parquet(f"{folder}/models.parquet")
    assert models.passes(saved, [1, 2, 5, 6], 200) == [[1], [2], [5], [6]]
    passed = rows([1, 2, 5, 6], max_bytes=200)
    assert [r[:-1] for r in passed] == [r[:-1] for r in whole]
    for own, other in zip(passed, whole):  # the last bit of a matrix product depends on the batch
        assert own[-1] == (other[-1] if other[-1] is None else pytest.approx(other[-1]))
    assert rows([]) == []
    with pytest.raises(ValueError):
        rows([99])


def test_matrix_leaves_out_rows_of_other_lengths():
    import pyarrow as pa

    got = models._matrix(pa.array([[1.0, 2.0], None, [3.0], [4.0, 5.0]]), 2)
    assert np.array_equal(got, [[1, 2], [np.nan] * 2, [np.nan] * 2, [4, 5]], equal_nan=True)
