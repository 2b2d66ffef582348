"""Alarm runs and bearing defects on small made-up tables."""

from __future__ import annotations

import datetime
import math
import random
import statistics
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from shaftwatch.operators import bearings, runs, severity

DAY = datetime.datetime(2026, 5, 1, tzinfo=datetime.timezone.utc)


@pytest.mark.parametrize("block", [3, 1 << 16])
def test_alarm_runs_cross_blocks_and_pass_over_unusable_frames(spark, block):
    draw = random.Random(6)
    scored = [(r, i, draw.choice([1, 1, 1, 1, -1, 0])) for r in (1, 2) for i in range(80) if draw.random() < 0.95]
    scored += [(3, i, 1) for i in range(20)] + [(4, i, -1) for i in range(9)]
    expected = []
    for recording in (1, 2, 3, 4):
        usable = [(i, p) for r, i, p in scored if r == recording and p != -1]
        for label, run in groupby(usable, key=lambda x: x[1]):
            frames = [i for i, _ in run]
            if label == 1 and len(frames) >= 4:
                expected.append((recording, frames[0], frames[-1], len(frames)))
    draw.shuffle(scored)
    table = spark.createDataFrame(scored, "recording_id long, frame_id long, prediction int")
    found = runs.alarm_runs(table, 4, block).select("recording_id", "first_frame", "last_frame", "frames")
    assert len(expected) > 5 and sorted(map(tuple, found.collect())) == expected


def test_a_recording_belongs_to_the_bearing_fitted_when_it_began(spark):
    hours = [DAY + datetime.timedelta(hours=h) for h in range(4)]
    recordings = spark.createDataFrame(
        [(i, 7, 4096, hour) for i, hour in enumerate(hours)] + [(9, 8, 4096, DAY)],
        "recording_id long, machine_id long, sample_rate_hz int, started_at timestamp",
    )
    fitted = spark.createDataFrame(
        [
            (1, 7, "drive end", 8, 10.0, 40.0, 60.0, hours[0], hours[2]),
            (2, 7, "drive end", 9, 10.0, 40.0, 0.0, hours[2], None),
            (3, 7, "fan end", None, None, None, None, hours[0], None),
            (4, 7, "fan end", 8, 10.0, None, 0.0, hours[0], None),
        ],
        "bearing_id long, machine_id long, position string, rolling_elements int, ball_diameter_mm double, "
        "pitch_diameter_mm double, contact_angle_deg double, fitted_at timestamp, removed_at timestamp",
    )
    found = {r.recording_id: {(d.bearing_id, d.defect): d.factor for d in r.defects} for r in bearings.fitted_bearings(recordings, fitted).collect()}
    assert {k: {b for b, _ in v} for k, v in found.items()} == {0: {1}, 1: {1}, 2: {2}, 3: {2}}
    ratio = 0.25 * math.cos(math.radians(60))
    assert found[0][1, "outer_race"] == pytest.approx(4 * (1 - ratio))
    assert found[0][1, "ball"] == pytest.approx(2 * (1 - ratio**2))
    assert found[3][2, "inner_race"] == pytest.approx(4.5 * 1.25) and found[3][2, "cage"] == pytest.approx(0.375)


def test_medians_of_groups_equal_the_plain_ones(spark):
    draw = random.Random(8)
    groups = {size: [draw.choice([0.5, draw.random()]) for _ in range(size)] for size in (1, 2, 3, 4, 7, 1000, 30_001)}
    groups[6] = [0.0] * 6
    table = spark.createDataFrame([(k, i, x) for k, v in groups.items() for i, x in enumerate(v)], "k long, i long, x double")
    found = {r.k: (r.frames, r["median"], r.peak, r.peak_at) for r in severity.medians_and_peaks(table, ["k"], "x", "i").collect()}
    assert found == {k: (len(v), pytest.approx(statistics.median(v)), max(v), v.index(max(v))) for k, v in groups.items()}


def test_a_sine_has_the_velocity_of_its_integral(spark):
    rate = width = 2048  # one g at 100 Hz: 9806.65 / (2 pi 100) / sqrt(2) = 11.04 mm/s
    wave = [math.sin(2 * math.pi * 100 * i / rate) for i in range(width)]
    magnitudes = [0.0] * (width // 2)
    magnitudes[100] = width / 2
    row = spark.createDataFrame([(wave, magnitudes, rate)], "v array<double>, s array<double>, sample_rate_hz int")
    got = row.select(severity.velocity("s", 9806.65, width).alias("speed"), severity.all_finite(F.col("v")).alias("fine")).first()
    assert got.fine and got.speed == pytest.approx(9806.65 / (2 * math.pi * 100) / math.sqrt(2))
