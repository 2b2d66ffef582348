"""Jobs against plain-SQL statements of the same results, over the sf0.01 tables with
32-sample frames (many frames) and the default 4096 (a few frames)."""

from __future__ import annotations

import pytest

from shaftwatch.plans import csv, frames, maintenance, messages, models, reports, spectra
from tests.conftest import duck
from tests.helpers import assert_same

W = 32
MODEL = 900002  # depth 1, concat layout, 32-sample frames
INTERLEAVED_MODEL = 900008  # depth 2, interleaved layout, 32-sample frames

CASES = {
    "sample_index": (lambda s, d: frames.sample_index(s, d), lambda: frames.SAMPLE_POSITIONS_SQL),
    "frame_signal": (lambda s, d: frames.frame_signal(s, d, W), lambda: frames.frames_sql(W)),
    "frame_counts": (lambda s, d: frames.frame_counts(s, d), lambda: frames.FRAME_COUNTS_SQL),
    "frame_quality": (lambda s, d: frames.frame_quality(s, d, W), lambda: frames.frame_quality_sql(W)),
    "duplicate_loads": (lambda s, d: frames.duplicate_loads(s, d), lambda: frames.DUPLICATE_LOADS_SQL),
    "validation_subsets": (lambda s, d: frames.validation_subsets(s, d, W), lambda: frames.validation_subsets_sql(W)),
    "channel_spectra": (lambda s, d: spectra.channel_spectra(s, d, W), lambda: spectra.channel_spectra_sql(W)),
    "concat_spectrum": (lambda s, d: spectra.concat_spectrum(s, d, W), lambda: spectra.concat_dft_sql(W)),
    "dominant_frequency": (lambda s, d: spectra.dominant_frequency(s, d, W), lambda: spectra.dominant_frequency_sql(W)),
    "level_spectrum_profile": (lambda s, d: spectra.level_spectrum_profile(s, d, W), lambda: spectra.level_spectrum_profile_sql(W)),
    "shaft_order_amplitude": (lambda s, d: spectra.shaft_order_amplitude(s, d, W), lambda: spectra.shaft_order_amplitude_sql(W)),
    "shaft_order_amplitude_4096": (lambda s, d: spectra.shaft_order_amplitude(s, d), lambda: spectra.SHAFT_ORDER_AMPLITUDE_SQL),
    "frame_rms_trend": (lambda s, d: spectra.frame_rms_trend(s, d, W, 10), lambda: spectra.frame_rms_trend_sql(W, 10)),
    "machine_spectrum_drift": (lambda s, d: spectra.machine_spectrum_drift(s, d, W), lambda: spectra.machine_spectrum_drift_sql(W)),
    "spectral_band_energy": (lambda s, d: spectra.spectral_band_energy(s, d, W, ((1.0, 200.0), (200.0, 4096.0))), lambda: spectra.spectral_band_energy_sql(W, ((1.0, 200.0), (200.0, 4096.0)))),
    "recording_health_report": (lambda s, d: reports.recording_health_report(s, d), lambda: reports.RECORDING_HEALTH_REPORT_SQL),
    "weekly_unbalance_trend": (lambda s, d: reports.weekly_unbalance_trend(s, d, MODEL), lambda: reports.weekly_unbalance_trend_sql(MODEL, W)),
    "bearing_defect_report": (lambda s, d: maintenance.bearing_defect_report(s, d, 256), lambda: maintenance.bearing_defect_sql(256)),
    "unbalance_episodes": (lambda s, d: maintenance.unbalance_episodes(s, d, MODEL, 3), lambda: maintenance.unbalance_episodes_sql(MODEL, W, 3)),
    "vibration_severity_report": (lambda s, d: maintenance.vibration_severity_report(s, d, 512), lambda: maintenance.vibration_severity_sql(512)),
    "robust_scale": (lambda s, d: spectra.robust_scale(s, d), lambda: spectra.ROBUST_SCALE_SQL),
    "robust_scaler_fit": (lambda s, d: spectra.robust_scaler_fit(s, d, W), lambda: spectra.robust_scaler_fit_sql(W)),
    "model_integrity": (lambda s, d: models.model_integrity(s, d), lambda: models.MODEL_INTEGRITY_SQL),
    "score_frames": (lambda s, d: models.score_frames(s, d, MODEL), lambda: models.score_frames_sql(MODEL, W)),
    "predict_interleaved": (lambda s, d: models.predict_or_sentinel(s, d, INTERLEAVED_MODEL), lambda: models.predict_or_sentinel_sql(INTERLEAVED_MODEL, W)),
    "recording_unbalance_rate": (lambda s, d: models.recording_unbalance_rate(s, d, MODEL), lambda: models.recording_unbalance_rate_sql(MODEL, W)),
    "machine_unbalance_summary": (lambda s, d: models.machine_unbalance_summary(s, d, MODEL), lambda: models.machine_unbalance_summary_sql(MODEL, W)),
    "log_loss": (lambda s, d: models.log_loss(s, d, MODEL), lambda: models.log_loss_sql(MODEL, "E", W)),
    "subset_accuracy": (lambda s, d: models.subset_accuracy(s, d, MODEL), lambda: models.subset_accuracy_sql(MODEL, W)),
    "accuracy_matrix": (lambda s, d: models.accuracy_matrix(s, d, W), lambda: models.accuracy_matrix_sql(W)),
    "accuracy_by_factor": (lambda s, d: models.accuracy_by_factor(s, d, W), lambda: models.accuracy_by_factor_sql(W)),
    "pairwise_accuracy": (lambda s, d: models.pairwise_accuracy(s, d, W), lambda: models.pairwise_accuracy_sql(W)),
    "confusion_matrix": (lambda s, d: models.confusion_matrix(s, d, W), lambda: models.confusion_matrix_sql(W)),
    "best_epoch": (lambda s, d: models.best_epoch(s, d), lambda: models.BEST_EPOCH_SQL),
    "valid_numeric_rows": (lambda s, d: csv.valid_numeric_rows(s, d), lambda: csv.VALID_NUMERIC_ROWS_SQL),
    "rejected_csv_lines": (lambda s, d: csv.rejected_csv_lines(s, d), lambda: csv.REJECTED_CSV_LINES_SQL),
    "csv_recordings_scan": (lambda s, d: csv.csv_recordings_scan(s, d), lambda: csv.CSV_RECORDINGS_SCAN_SQL),
    "message_frame_status": (lambda s, d: messages.message_frame_status(s, d, W), lambda: _status_sql()),
    "message_features": (lambda s, d: messages.message_features(s, d, W), lambda: messages.message_features_sql(W)),
    "duplicate_messages": (lambda s, d: messages.duplicate_messages(s, d), lambda: messages.DUPLICATE_MESSAGES_SQL),
    "late_messages": (lambda s, d: messages.late_messages(s, d), lambda: messages.LATE_MESSAGES_SQL),
}


def _status_sql():
    return f"""
SELECT topic, kafka_partition, kafka_offset, timestamp AS kafka_timestamp, n_samples, status
FROM ({messages.decoded_sql(W)})
"""


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_sql(spark, sf001, con, name):
    job, sql = CASES[name]
    assert_same(job(spark, sf001), con, sql()) >= 0


def test_many_frames_were_checked(spark, sf001):
    assert frames.frame_signal(spark, sf001, W).count() > 1000
