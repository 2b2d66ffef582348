"""Monitoring jobs that run again and again: late records, stops and restarts."""

from __future__ import annotations

import datetime
import json
import os

import pytest
from pyspark.sql import functions as F

from shaftwatch.operators import models
from shaftwatch.plans import monitoring
from shaftwatch.sources import csv_lines, loader
from shaftwatch.sources.batches import BatchTable
from shaftwatch.sources.messages import MESSAGE_SCHEMA
from shaftwatch.streaming import jobs

MODELS = (
    "model_id long, depth int, layout string, frame_length int, input_width int, hidden_width int, leaky_slope double, "
    "threshold double, scaler_center array<double>, scaler_scale array<double>, trained_at timestamp, status string"
)
PARAMS = "model_id long, layer int, unit int, bias double, weights array<float>"


def _models(spark):
    """Model 1 finds a frame of 4 samples unbalanced when its first channel's mean is high; model 2
    lacks its weights."""
    rows = [(i, 0, "interleaved", 4, 2, 0, 0.05, 0.5, None, None, None, "ready") for i in (1, 2)]
    return spark.createDataFrame(rows, MODELS), spark.createDataFrame([(1, 0, 0, -2.0, [1.0, 0.0])], PARAMS)


def _message(offset, hour, value):
    """A made-up record whose samples all have ``value`` on the first channel."""
    samples = [{"Vibration_1": value, "Vibration_2": 0.1, "Vibration_3": 0.1, "n": 1}] * 4
    text = "oops" if value is None else json.dumps(samples).replace('"n": 1', '"n": 1, "n": 2')
    return (None, text.encode(), "t", 0, offset, _time(hour), 0)


def _time(hour):
    return datetime.datetime(2026, 5, 1, hour, 30, tzinfo=datetime.timezone.utc)


def test_late_records_correct_their_hour_across_restarts(spark, scratch, monkeypatch):
    root = f"{scratch}/live"
    run = [*_models(spark), 1, f"{root}/table", f"{root}/ckpt"]

    def arrive(*rows):
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/in")

    def shown(table):
        columns = ("messages", "invalid", "balanced", "unbalanced", "unbalanced_share")
        return {r.hour: tuple(r[c] for c in columns) for r in table.withColumn("hour", F.hour("window_start")).collect()}

    arrive(_message(0, 5, 2.0), _message(1, 5, 0.1), _message(2, 6, None))
    topic = jobs.read_topic(spark, f"{root}/in")
    first = jobs.live_unbalance_monitor(spark, topic, *run, available_now=True)
    assert shown(first) == {5: (2, 0, 1, 1, 0.5), 6: (1, 1, 0, 0, None)}

    arrive(_message(3, 7, 2.0), _message(4, 5, 2.0), _message(4, 5, 2.0))
    commit = BatchTable.commit

    def stops(table, *args):
        commit(table, *args)
        raise OSError("stopped for the test")

    monkeypatch.setattr(BatchTable, "commit", stops)
    with pytest.raises(Exception, match="stopped for the test"):
        jobs.live_unbalance_monitor(spark, topic, *run, available_now=True)
    monkeypatch.setattr(BatchTable, "commit", commit)
    query = jobs.live_unbalance_monitor(spark, topic, *run)
    try:
        arrive(_message(5, 6, 0.1))
        query.processAllAvailable()
    finally:
        query.stop()
    expected = {5: (4, 0, 1, 3, 0.75), 6: (2, 1, 1, 0, 0.0), 7: (1, 0, 0, 1, 1.0)}
    assert shown(jobs.unbalance_windows(spark, f"{root}/table")) == expected


def test_the_parts_of_the_live_counts_are_not_merged_in_one_task(spark, scratch, monkeypatch):
    root, plans, write = f"{scratch}/live-parts", [], BatchTable.write_batch
    rows = [_message(0, 5, 2.0), _message(1, 6, 0.1)]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).write.parquet(f"{root}/in")

    def noted(table, name, version, path):
        plans.append(version._jdf.queryExecution().optimizedPlan().toString())
        write(table, name, version, path)

    monkeypatch.setattr(BatchTable, "write_batch", noted)
    topic = jobs.read_topic(spark, f"{root}/in", 10)
    run = (*_models(spark), 1, f"{root}/table", f"{root}/checkpoint")
    assert jobs.live_unbalance_monitor(spark, topic, *run, available_now=True).count() == 2
    assert plans and not any("Repartition 1, false" in plan for plan in plans)


def _write_files(root, names):
    for name, level in names:
        os.makedirs(os.path.dirname(f"{root}/{name}"), exist_ok=True)
        rows = [f"2,600,{level},0.1,0.1" for _ in range(9)] + ["2,600,bad,0.1,0.1"]
        with open(f"{root}/{name}", "w") as file:
            file.write("\n".join(["V_in,Measured_RPM,Vibration_1,Vibration_2,Vibration_3", *rows, ""]))


def test_a_chain_stopped_after_any_step_scores_every_message_once(spark, scratch, monkeypatch):
    root = f"{scratch}/plant files+1"
    names = [("a b/run+1_0D.csv", 0.1), ("a b/c/run%20_1D.csv", 2.0), ("stray.csv", 1.0)]
    _write_files(root, names)
    recordings = spark.createDataFrame(
        [(i, name, _time(5), 3) for i, (name, _) in enumerate([*names[:2], ("late_2E.csv", 0)])],
        "recording_id long, source_file string, started_at timestamp, sample_rate_hz int",
    )
    table = f"{scratch}/chain"
    targets = [table, *(f"{table}-{name}" for name in ("quarantine", "messages", "predictions"))]
    with pytest.raises(models.IncompleteModel):
        monitoring.monitor_recording_files(spark, root, recordings, *_models(spark), 2, *targets)
    assert not os.path.exists(table)
    commit, done = BatchTable.commit, []

    def stops(table, *args):
        commit(table, *args)
        done.append(table.column)
        raise OSError("stopped for the test")

    monkeypatch.setattr(BatchTable, "commit", stops)
    for _ in range(4):
        with pytest.raises(OSError, match="stopped for the test"):
            monitoring.monitor_recording_files(spark, root, recordings, *_models(spark), 1, *targets)
    assert done == ["quarantine_batch", "load_batch", "publish_batch", "scored_batch"]
    monkeypatch.setattr(BatchTable, "commit", commit)
    _write_files(root, [("late_2E.csv", 2.0)])
    found = monitoring.monitor_recording_files(spark, root, recordings, *_models(spark), 1, *targets)
    rows = sorted((r.file_name, r.key, r.prediction, str(r.frame_start - _time(5).replace(tzinfo=None))) for r in found.collect())
    assert rows == [
        (name, f"{i}:{frame}", label, start)
        for i, name, label in ((1, "a b/c/run%20_1D.csv", 1), (0, "a b/run+1_0D.csv", 0), (2, "late_2E.csv", 1))
        for frame, start in ((0, "0:00:00"), (1, "0:00:01.333333"))
    ]
    assert loader.read_samples(spark, table).count() == 36
    assert csv_lines.read_line_files(spark, root, root=root).select("file_name").distinct().count() == 4
