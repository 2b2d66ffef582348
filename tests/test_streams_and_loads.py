"""Streaming jobs equal their batch form, also across a restart; loads are idempotent."""

from __future__ import annotations

import os

import numpy as np
import pytest

from pyspark.sql import functions as F

from shaftwatch.operators import features, framing, publishing
from shaftwatch.plans import models as reports
from shaftwatch.sources import loader
from shaftwatch.sources.batches import BatchTable
from shaftwatch.streaming import frames, jobs
from shaftwatch.tables import read_table
from tests.helpers import spark_bag
from tests.test_framing import SCHEMA, made_up_samples


def _write_parts(df, root, n, order):
    lo, hi = df.agg(F.min("Id"), F.max("Id")).first()
    part = F.floor((F.col("Id") - lo) * n / (hi - lo + 1))
    for i in order:
        df.where(part == i).coalesce(1).write.mode("append").parquet(root)


def _frames_key(df):
    return sorted((r["recording_id"], r["frame_id"], r["first_id"], tuple(r["v1"])) for r in df.collect())


RECORDINGS = "recording_id long, level int, dataset string, sample_rate_hz int"


def _recordings(spark):
    return spark.createDataFrame([(1, 0, "D", 4096), (2, 1, "E", 4096)], RECORDINGS)


@pytest.mark.parametrize("block", [3, 1 << 20])
def test_stream_equals_batch_out_of_order_and_after_restart(spark, scratch, block):
    samples, recs = spark.createDataFrame(made_up_samples(), SCHEMA), _recordings(spark)
    root = os.path.join(scratch, f"stream-frames-{block}")
    run = [spark, f"{root}/in", lambda: samples, recs, f"{root}/out", f"{root}/ckpt", 4]
    _write_parts(samples, f"{root}/in", 4, [3, 1])
    n_first = jobs.stream_frames(*run, block_size=block).count()
    _write_parts(samples, f"{root}/in", 4, [2, 0])
    final = jobs.stream_frames(*run, block_size=block)
    assert n_first <= final.count()
    assert _frames_key(final) == _frames_key(framing.signal_frames(samples, recs, 4))
    assert BatchTable(spark, f"{root}/out-rejected", "micro_batch").read() is None


def test_samples_that_break_the_load_order_change_no_frame(spark, scratch):
    """Frames 0 and 1 are out when Id 2 arrives; the job is stopped and started in between."""
    recs = spark.createDataFrame([(1, 0, "D", 4096)], RECORDINGS)
    rows = [(i, 1, 2.0, 600.0, i / 10, 0.5, -0.5) for i in range(1, 41) if i != 2]
    late = [(2, 1, 2.0, 600.0, 9.0, 9.0, 9.0)]
    root = os.path.join(scratch, "stream-late")
    stored = []
    run = [spark, f"{root}/in", lambda: spark.createDataFrame(stored, SCHEMA), recs, f"{root}/out", f"{root}/ckpt", 4]
    for load in (rows[:9], late + rows[9:14], rows[14:]):
        stored += load
        spark.createDataFrame(load, SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/in")
        final = jobs.stream_frames(*run)
    assert _frames_key(final) == _frames_key(framing.signal_frames(spark.createDataFrame(rows, SCHEMA), recs, 4))
    rejected = BatchTable(spark, f"{root}/out-rejected", "micro_batch").read().collect()
    assert [(r.Id, r.recording_id, r.reason) for r in rejected] == [(2, 1, frames.LATE)]


def test_a_stop_before_or_after_a_commit_loses_and_repeats_nothing(spark, scratch, monkeypatch):
    samples, recs = spark.createDataFrame(made_up_samples(), SCHEMA), _recordings(spark)
    root = os.path.join(scratch, "stream-stopped")
    run = [spark, f"{root}/in", lambda: samples, recs, f"{root}/out", f"{root}/ckpt", 4]
    _write_parts(samples, f"{root}/in", 3, [1, 0, 2])
    commit, calls = BatchTable.commit, []

    def stops(table, *args):
        calls.append(args)
        if len(calls) != 2:
            commit(table, *args)
        if len(calls) in (2, 3):
            raise OSError("stopped for the test")

    monkeypatch.setattr(BatchTable, "commit", stops)
    for _ in range(2):
        with pytest.raises(Exception, match="stopped for the test"):
            jobs.stream_frames(*run)
    assert _frames_key(jobs.stream_frames(*run)) == _frames_key(framing.signal_frames(samples, recs, 4))
    assert len(calls) == 4


def test_a_running_job_takes_up_new_loads(spark, scratch):
    samples, recs = spark.createDataFrame(made_up_samples(), SCHEMA), _recordings(spark)
    low, high = samples.agg(F.min("Id"), F.max("Id")).first()
    early = F.col("Id") <= (low + high) // 2
    root = os.path.join(scratch, "stream-running")
    stored = [samples.where(early)]
    stored[0].coalesce(1).write.parquet(f"{root}/in")
    run = [spark, f"{root}/in", lambda: stored[-1], recs, f"{root}/out", f"{root}/ckpt", 4]
    query = jobs.stream_frames(*run, available_now=False)
    try:
        query.processAllAvailable()
        shown = BatchTable(spark, f"{root}/out", "micro_batch")
        assert _frames_key(shown.read()) == _frames_key(framing.signal_frames(stored[0], recs, 4))
        stored.append(samples)
        samples.where(~early).coalesce(1).write.mode("append").parquet(f"{root}/in")
        query.processAllAvailable()
        assert _frames_key(shown.read()) == _frames_key(framing.signal_frames(samples, recs, 4))
    finally:
        query.stop()


def test_frame_jobs_equal_their_batch_forms(spark, scratch, sf001):
    """Predictions, dominant frequencies and messages of streamed samples, with small frames."""
    samples, recs = (read_table(spark, sf001, name) for name in ("vibration_samples", "recordings"))
    samples = samples.where("recording_id > 1")
    root = os.path.join(scratch, "stream-jobs")
    _write_parts(samples, f"{root}/in", 2, [1, 0])
    run = [spark, f"{root}/in", lambda: samples, recs]
    net, params = read_table(spark, sf001, "models"), read_table(spark, sf001, "model_params")
    small = net.where("frame_length = 256 and status = 'ready'").first() or net.where("frame_length = 256").first()
    scored = jobs.stream_predictions(*run, net, params, small.model_id, f"{root}/p", f"{root}/pc")
    batch = reports.model_predictions(spark, sf001, [small.model_id], 256, ("label",), framing.signal_frames(samples, recs, 256))
    columns = ["recording_id", "frame_id", "label", "prediction"]
    assert sorted(map(tuple, scored.select(columns).collect())) == sorted(map(tuple, batch.select(columns).collect()))
    tones = jobs.stream_dominant_frequencies(*run, f"{root}/d", f"{root}/dc", 256)
    clean = framing.clean_frames(framing.channel_arrays(framing.with_recording(framing.frame_samples(samples, 256), recs, "sample_rate_hz")))
    expected = features.dominant_bins(features.with_channel_spectra(clean, 256), 256)
    assert spark_bag(tones) == spark_bag(expected)
    sent = jobs.stream_frame_messages(*run, f"{root}/m", f"{root}/mc", 256)
    assert spark_bag(sent) == spark_bag(publishing.sample_table_messages(samples, 256))


def test_records_left_half_written_do_not_block_later_runs(spark, scratch):
    root = os.path.join(scratch, "table-c")
    for kind in ("_intents", "_commits"):
        os.makedirs(f"{root}/{kind}/batch=b1/_temporary/0")
    table = BatchTable(spark, root)
    assert table.commits() is None and table.pending_intents() == []
    record = spark.createDataFrame([("a.csv", 1)], "file_name string, base_id long")
    table.record_intent("b1", record)
    assert [r.file_name for r in table.pending_intents()] == ["a.csv"]
    table.commit("b1", f"{root}/load_batch=b1-x", record)
    assert table.pending_intents() == [] and table.committed_paths() == [f"{root}/load_batch=b1-x"]


def _lines(spark):
    # Made-up raw files for the test only: one matches a recording, one does not.
    rows = [("r_2E.csv", 1, "V_in,Measured_RPM,Vibration_1,Vibration_2,Vibration_3")]
    rows += [("r_2E.csv", i + 2, f"2,600,{i / 10},0.5,-0.5") for i in range(9)]
    rows += [("r_2E.csv", 11, "2,600,bad,0.5,-0.5")]
    rows += [("x.csv", 1, "V_in,Measured_RPM,Vibration_1,Vibration_2,Vibration_3"), ("x.csv", 2, "1,2,3,4,5")]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_load_then_rerun_adds_nothing(spark, scratch):
    samples = spark.createDataFrame(made_up_samples(), SCHEMA)
    recs = spark.createDataFrame([(2, "r_2E.csv")], "recording_id long, source_file string")
    root = os.path.join(scratch, "table-a")
    loader.seed_table(spark, samples, root)
    first = loader.load_files(spark, _lines(spark), recs, root, root + "-q")
    rows = first.rows.collect()
    top = samples.agg(F.max("Id")).first()[0]
    assert len(rows) == 10 and min(r["Id"] for r in rows) == top + 1
    ids = [r["Id"] for r in sorted(rows, key=lambda r: (r["file_name"], r["line_no"]))]
    assert ids == sorted(ids) and len(set(ids)) == 10
    again = loader.load_files(spark, _lines(spark), recs, root, root + "-q")
    assert again.rows is None
    table = loader.read_samples(spark, root)
    assert table.count() == samples.count() + 10
    quarantine = BatchTable(spark, root + "-q", "quarantine_batch").read()
    assert [r["line_no"] for r in quarantine.collect()] == [11]
    msgs = loader.publish_loaded(spark, root, root + "-m", 4)
    assert sorted(r["key"] for r in msgs.collect()) == ["2:0", "2:1"]
    assert loader.publish_loaded(spark, root, root + "-m", 4) is None


def test_stopped_load_is_finished_with_the_same_ids(spark, scratch):
    samples = spark.createDataFrame(made_up_samples(), SCHEMA)
    recs = spark.createDataFrame([(2, "r_2E.csv")], "recording_id long, source_file string")
    root = os.path.join(scratch, "table-b")
    loader.seed_table(spark, samples, root)
    table = BatchTable(spark, root)
    base = samples.agg(F.max("Id")).first()[0]
    intent = spark.createDataFrame([("r_2E.csv", base), ("x.csv", base)], "file_name string, base_id long")
    table.record_intent("bstopped", intent)  # a run that stopped after its intent
    result = loader.load_files(spark, _lines(spark), recs, root, root + "-q")
    assert result.batches == ["bstopped"]
    ids = sorted(r["Id"] for r in result.rows.collect())
    assert ids == list(range(base + 1, base + 11))
    assert loader.read_samples(spark, root).count() == samples.count() + 10
