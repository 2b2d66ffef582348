"""Positions and frames against a brute-force reading, on small tables with odd rows:
nulls, repeated content, Id gaps, rows out of order and recordings of every length."""

from __future__ import annotations

import random

import pytest

from shaftwatch.operators import duplicates, framing
from shaftwatch.operators.ordering import with_position

SCHEMA = (
    "Id long, recording_id long, V_in double, Measured_RPM double, "
    "Vibration_1 double, Vibration_2 double, Vibration_3 double"
)


def made_up_samples(seed: int = 5):
    """Invented sample rows: three recordings interleaved in batches, gaps in the Ids,
    a few null measures and a repeated stretch."""
    rng = random.Random(seed)
    rows, next_id = [], 100
    lengths = {1: 53, 2: 16, 3: 7}
    left = dict(lengths)
    while any(left.values()):
        rec = rng.choice([r for r, n in left.items() if n])
        for _ in range(min(left[rec], rng.randint(1, 6))):
            v = [round(rng.uniform(-1, 1), 3) for _ in range(3)]
            if rng.random() < 0.05:
                v[rng.randrange(3)] = None
            rows.append((next_id, rec, 2.5, 600.0, *v))
            next_id += 1
            left[rec] -= 1
        if rng.random() < 0.2:
            next_id += 1000
    # The first five rows of recording 2 loaded again, later, under new Ids.
    again = [r for r in rows if r[1] == 2][:5]
    rows += [(next_id + i, *r[1:]) for i, r in enumerate(again)]
    rng.shuffle(rows)
    return rows


def brute_frames(rows, width):
    by_rec = {}
    for r in sorted(rows):
        by_rec.setdefault(r[1], []).append(r)
    out = {}
    for rec, rs in by_rec.items():
        for f in range(len(rs) // width):
            part = rs[f * width : (f + 1) * width]
            out[(rec, f)] = (part[0][0], tuple(p[4] for p in part), tuple(p[6] for p in part))
    return out


@pytest.fixture(scope="module")
def samples(spark):
    return spark.createDataFrame(made_up_samples(), SCHEMA)


@pytest.mark.parametrize("block", [1, 3, 8, 1 << 20])
def test_positions_match_ranks(spark, samples, block):
    got = {
        r["Id"]: r["sample_idx"]
        for r in with_position(samples, "recording_id", "Id", "sample_idx", block).collect()
    }
    rows = sorted(made_up_samples())
    want, seen = {}, {}
    for r in rows:
        want[r[0]] = seen.get(r[1], 0)
        seen[r[1]] = want[r[0]] + 1
    assert got == want


@pytest.mark.parametrize("width,block", [(4, 1), (4, 6), (5, 1000), (16, 1 << 20)])
def test_frames_match_brute_force(samples, width, block):
    frames = framing.channel_arrays(framing.frame_samples(samples, width, block_size=block))
    got = {
        (r["recording_id"], r["frame_id"]): (r["first_id"], tuple(r["v1"]), tuple(r["v3"]))
        for r in frames.collect()
    }
    assert got == brute_frames(made_up_samples(), width)


def test_frames_do_not_depend_on_partitioning(samples):
    a = framing.frame_samples(samples, 4, block_size=5)
    b = framing.frame_samples(samples.repartition(7, "V_in").sortWithinPartitions("Vibration_1"), 4, block_size=5)
    assert _key(a) == _key(b)


def _key(df):
    return sorted((r["recording_id"], r["frame_id"], str(r["samples"])) for r in df.collect())


def test_frame_counts_and_tails(spark, samples):
    recs = spark.createDataFrame(
        [(1, 0, "D", 4096), (2, 3, "E", 2048)], "recording_id long, level int, dataset string, sample_rate_hz int"
    )
    got = {r["recording_id"]: r for r in framing.recording_frame_counts(samples, recs, 8).collect()}
    assert (got[1]["samples"], got[1]["frames"], got[1]["tail"]) == (53, 6, 5)
    assert got[2]["samples"] == 21 and got[2]["frames"] == 2 and got[2]["seconds"] == 21 / 2048
    assert got[3]["level"] is None and got[3]["seconds"] is None


def test_frame_flags(spark):
    rows = [(i, 1, 1.0, 1.0, float(i), 0.5, None if i == 2 else float(i)) for i in range(4)]
    rows += [(10 + i, 2, 1.0, 1.0, 0.0, 0.0, float(i)) for i in range(4)]
    df = spark.createDataFrame(rows, SCHEMA)
    frames = framing.channel_arrays(framing.frame_samples(df, 4))
    got = {r["recording_id"]: (r["null_values"], r["flat_channels"]) for r in framing.frame_flags(frames).collect()}
    assert got == {1: (1, 1), 2: (0, 2)}


def test_repeated_loads(samples):
    report = {r["recording_id"]: r for r in duplicates.repeated_loads(samples).collect()}
    rows = made_up_samples()
    rec2 = sorted(r for r in rows if r[1] == 2)
    assert report[2]["rows"] == 21 and report[2]["repeated_rows"] >= 5
    seen, first = set(), None
    for r in rec2:
        key = r[2:]
        if key in seen and first is None:
            first = r[0]
        seen.add(key)
    assert report[2]["first_repeat_id"] == first
    kept = duplicates.first_occurrences(samples).where("recording_id = 2").count()
    assert kept == report[2]["distinct_rows"] == len(seen)


def _brute_runs(rows, min_length):
    out = set()
    by_rec = {}
    for r in sorted(rows):
        by_rec.setdefault(r[1], []).append(r)
    for rec, rs in by_rec.items():
        for ch in (1, 2, 3):
            i = 0
            while i < len(rs):
                j = i
                v = rs[i][3 + ch]
                while v is not None and j + 1 < len(rs) and rs[j + 1][3 + ch] == v:
                    j += 1
                if v is not None and j - i + 1 >= min_length:
                    out.add((rec, ch, rs[i][0], rs[j][0], i, j - i + 1, v))
                i = j + 1
    return out


@pytest.mark.parametrize("block", [2, 5, 1 << 20])
def test_repeated_value_runs(spark, block):
    from shaftwatch.operators.runs import repeated_value_runs

    # Made-up samples: stuck stretches that cross Id blocks, with nulls and Id gaps.
    rows, i = [], 0
    for rec in (1, 2):
        for k in range(40):
            stuck = 10 <= k < 22
            v3 = 0.0 if stuck else float(k % 7)
            v1 = None if k == 15 else (5.0 if 25 <= k < 31 else float(k))
            rows.append((i, rec, 1.0, 1.0, v1, float(k // 20), v3))
            i += 3 if k % 9 == 0 else 1
    df = spark.createDataFrame(rows, SCHEMA)
    got = {tuple(r) for r in repeated_value_runs(df, 4, block).collect()}
    assert got == _brute_runs(rows, 4)


def test_kept_rows_have_their_values_unchanged(spark):
    rows = [(1, 1, 2.5, 600.0, -0.0, None, 1.0), (2, 1, 2.5, 600.0, 0.0, None, 1.0)]
    (row,) = duplicates.first_occurrences(spark.createDataFrame(rows, SCHEMA)).collect()
    assert row["Id"] == 1 and str(row["Vibration_1"]) == "-0.0"


def test_frame_keys_are_listed_without_gaps(spark, monkeypatch):
    monkeypatch.setattr(framing, "KEYS_AT_ONCE", 4)
    counts = spark.createDataFrame([(n, n, 0) for n in (0, 1, 4, 5, 16, 17, 63)], "recording_id long, frames long, level int")
    found = sorted((r.recording_id, r.frame_id) for r in framing.complete_frame_ids(counts).collect())
    assert found == [(n, i) for n in (1, 4, 5, 16, 17, 63) for i in range(n)]


def test_stuck_channels_are_searched_without_shuffling_each_channel(spark):
    from shaftwatch.operators.runs import repeated_value_runs

    df = spark.createDataFrame([(1, 1, 1.0, 1.0, 1.0, 1.0, 1.0)], SCHEMA)
    plan = repeated_value_runs(df, 4)._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert shuffles and not any("channel#" in line and "_block#" in line for line in shuffles)
