"""Spectral jobs: channel and training spectra, dominant frequencies, level profiles and
the robust scaler, plus the training feature table that joins them all up.

The SQL checks write the DFT out as sums of x*cos and x*sin over the bins; that form is
quadratic in W and serves only as an independent statement of the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shaftwatch import DEFAULT_FRAME_LENGTH, DEFAULT_SEED
from shaftwatch.operators import features, framing, scaler, splits
from shaftwatch.plans.frames import frames_sql
from shaftwatch.session import fresh_dir
from shaftwatch.tables import read_table

W = DEFAULT_FRAME_LENGTH
K = W // 2


def clean_signal_frames(
    spark: SparkSession, tables_dir: str, frame_length: int = W
) -> DataFrame:
    """Complete frames without null channel values, with labels and sample rate."""
    samples = read_table(spark, tables_dir, "vibration_samples")
    recordings = read_table(spark, tables_dir, "recordings")
    frames = framing.clean_frames(
        framing.channel_arrays(framing.frame_samples(samples, frame_length))
    )
    return framing.with_recording(frames, recordings, "sample_rate_hz", "machine_id")


def channel_spectra(spark: SparkSession, tables_dir: str, frame_length: int = W) -> DataFrame:
    """Magnitude spectrum (first W/2 bins) of each channel of every clean frame."""
    frames = clean_signal_frames(spark, tables_dir, frame_length)
    return features.with_channel_spectra(frames, frame_length).select(
        "recording_id", "frame_id", "s1", "s2", "s3"
    )


def clean_frames_sql(frame_length: int = W) -> str:
    return f"""
SELECT f.*, r.sample_rate_hz FROM ({frames_sql(frame_length)}) f
LEFT JOIN recordings r USING (recording_id)
WHERE len(list_filter(f.v1 || f.v2 || f.v3, lambda x: x IS NULL)) = 0
"""


def channel_dft_sql(frame_length: int = W) -> str:
    """Per frame, channel and bin: the DFT magnitude, as sums over samples."""
    n_bins = frame_length // 2
    return f"""
WITH cf AS ({clean_frames_sql(frame_length)}),
x AS (
  SELECT recording_id, frame_id, 1 AS c, unnest(v1) AS x, generate_subscripts(v1, 1) - 1 AS n FROM cf
  UNION ALL
  SELECT recording_id, frame_id, 2 AS c, unnest(v2) AS x, generate_subscripts(v2, 1) - 1 AS n FROM cf
  UNION ALL
  SELECT recording_id, frame_id, 3 AS c, unnest(v3) AS x, generate_subscripts(v3, 1) - 1 AS n FROM cf
),
bins AS (SELECT range AS k FROM range(0, {n_bins}))
SELECT recording_id, frame_id, c, k,
       sqrt(pow(sum(x * cos(2 * pi() * ((k * n) % {frame_length}) / {frame_length})), 2)
          + pow(sum(x * sin(2 * pi() * ((k * n) % {frame_length}) / {frame_length})), 2)) AS m
FROM x, bins GROUP BY recording_id, frame_id, c, k
"""


def channel_spectra_sql(frame_length: int = W) -> str:
    return f"""
WITH d AS ({channel_dft_sql(frame_length)})
SELECT recording_id, frame_id,
       list(m ORDER BY k) FILTER (WHERE c = 1) AS s1,
       list(m ORDER BY k) FILTER (WHERE c = 2) AS s2,
       list(m ORDER BY k) FILTER (WHERE c = 3) AS s3
FROM d GROUP BY recording_id, frame_id
"""


CHANNEL_SPECTRA_SQL = channel_spectra_sql()


def concat_spectrum(spark: SparkSession, tables_dir: str, frame_length: int = W) -> DataFrame:
    """Training spectrum of every clean frame: one DFT over the joined channels."""
    frames = clean_signal_frames(spark, tables_dir, frame_length)
    return frames.select(
        "recording_id",
        "frame_id",
        "label",
        features.concat_features(frame_length).alias("features"),
    )


def concat_dft_sql(frame_length: int = W) -> str:
    n_total = 3 * frame_length
    n_bins = frame_length // 2
    return f"""
WITH cf AS ({clean_frames_sql(frame_length)}),
x AS (
  SELECT recording_id, frame_id, label, unnest(v1 || v2 || v3) AS x,
         generate_subscripts(v1 || v2 || v3, 1) - 1 AS n
  FROM cf
),
bins AS (SELECT range AS k FROM range(0, {n_bins})),
d AS (
  SELECT recording_id, frame_id, label, k,
         CASE WHEN k = 0 THEN 0.0 ELSE
         sqrt(pow(sum(x * cos(2 * pi() * ((k * n) % {n_total}) / {n_total})), 2)
            + pow(sum(x * sin(2 * pi() * ((k * n) % {n_total}) / {n_total})), 2)) END AS m
  FROM x, bins GROUP BY recording_id, frame_id, label, k
)
SELECT recording_id, frame_id, label, list(m ORDER BY k) AS features
FROM d GROUP BY recording_id, frame_id, label
"""


CONCAT_SPECTRUM_SQL = concat_dft_sql()


def dominant_frequency(spark: SparkSession, tables_dir: str, frame_length: int = W) -> DataFrame:
    """Strongest non-DC bin of each channel of every clean frame, in bins and hertz."""
    frames = clean_signal_frames(spark, tables_dir, frame_length)
    spectra = features.with_channel_spectra(frames, frame_length)
    return features.dominant_bins(spectra, frame_length)


def dominant_frequency_sql(frame_length: int = W) -> str:
    return f"""
WITH d AS ({channel_dft_sql(frame_length)}),
top AS (
  SELECT recording_id, frame_id, c, max(m) AS mx FROM d WHERE k >= 1 GROUP BY ALL
),
pick AS (
  SELECT d.recording_id, d.frame_id, d.c, min(d.k) AS bin
  FROM d JOIN top USING (recording_id, frame_id, c)
  WHERE d.k >= 1 AND d.m >= top.mx * (1 - 1e-9) GROUP BY ALL
)
SELECT p.recording_id, p.frame_id, CAST(p.c AS INTEGER) AS channel, CAST(p.bin AS INTEGER) AS bin,
       p.bin * r.sample_rate_hz / {frame_length}.0 AS frequency_hz, d.m AS magnitude
FROM pick p
JOIN d ON d.recording_id = p.recording_id AND d.frame_id = p.frame_id AND d.c = p.c AND d.k = p.bin
LEFT JOIN recordings r ON r.recording_id = p.recording_id
"""


DOMINANT_FREQUENCY_SQL = dominant_frequency_sql()


def level_spectrum_profile(
    spark: SparkSession, tables_dir: str, frame_length: int = W
) -> DataFrame:
    """Mean and largest magnitude per dataset, level, channel and bin."""
    frames = clean_signal_frames(spark, tables_dir, frame_length).where(
        F.col("dataset").isNotNull()
    )
    spectra = features.with_channel_spectra(frames, frame_length)
    return features.spectrum_profile(spectra)


def level_spectrum_profile_sql(frame_length: int = W) -> str:
    return f"""
WITH d AS ({channel_dft_sql(frame_length)})
SELECT r.dataset, r.level, CAST(d.c AS INTEGER) AS channel, CAST(d.k AS INTEGER) AS bin,
       count(*) AS frames, avg(d.m) AS mean_magnitude, max(d.m) AS max_magnitude
FROM d JOIN recordings r USING (recording_id)
GROUP BY r.dataset, r.level, d.c, d.k
"""


LEVEL_SPECTRUM_PROFILE_SQL = level_spectrum_profile_sql()


def _development_spectra(spark: SparkSession, tables_dir: str, frame_length: int) -> DataFrame:
    frames = clean_signal_frames(spark, tables_dir, frame_length).where(
        F.col("dataset") == "D"
    )
    return frames.select(features.concat_features(frame_length).alias("features"))


def robust_scaler_fit(spark: SparkSession, tables_dir: str, frame_length: int = W) -> DataFrame:
    """Exact per-feature median and 5th-95th percentile range of development spectra."""
    return scaler.fit_exact(_development_spectra(spark, tables_dir, frame_length))


def scaler_sql(fitting_rows_sql: str) -> str:
    return f"""
WITH rows AS ({fitting_rows_sql}),
v AS (SELECT unnest(features) AS x, generate_subscripts(features, 1) - 1 AS feature FROM rows),
p AS (
  SELECT feature, quantile_cont(x, 0.05) AS p05, quantile_cont(x, 0.5) AS p50,
         quantile_cont(x, 0.95) AS p95, count(*) AS n
  FROM v GROUP BY feature
)
SELECT CAST(feature AS INTEGER) AS feature, p50 AS center,
       CASE WHEN p95 - p05 = 0 THEN 1.0 ELSE p95 - p05 END AS scale, n
FROM p
"""


def robust_scaler_fit_sql(frame_length: int = W) -> str:
    return scaler_sql(
        f"SELECT features FROM ({concat_dft_sql(frame_length)}) s "
        "JOIN recordings r USING (recording_id) WHERE r.dataset = 'D'"
    )


ROBUST_SCALER_FIT_SQL = robust_scaler_fit_sql()


def approx_robust_scaler_fit(
    spark: SparkSession, tables_dir: str, frame_length: int = W
) -> DataFrame:
    """Robust scaler from approximate percentiles, for very large fitting sets."""
    return scaler.fit_approximate(_development_spectra(spark, tables_dir, frame_length))


def robust_scale(spark: SparkSession, tables_dir: str, model_id: int = 900031) -> DataFrame:
    """Every clean frame's training spectrum scaled with a saved model's scaler."""
    models = read_table(spark, tables_dir, "models").where(F.col("model_id") == model_id)
    spec = models.select("frame_length", "input_width", "layout").first()
    if spec is None or spec["layout"] != features.CONCAT:
        raise ValueError(f"model {model_id} is not a saved concat-layout model")
    frame_length = int(spec["frame_length"])
    frames = clean_signal_frames(spark, tables_dir, frame_length)
    return scaled_frames(
        frames, models, model_id, frame_length, int(spec["input_width"])
    ).select(
        "recording_id", "frame_id", "scaled"
    )


def scaled_frames(
    frames: DataFrame, model_row: DataFrame, model_id: int, frame_length: int, width: int
) -> DataFrame:
    """Add ``scaled``: concat features scaled by the model's stored scaler.

    ``model_row`` is the model table filtered to ``model_id``, so the join broadcasts a
    single row; a model whose scaler arrays are missing or not ``width`` long gives no
    rows.
    """
    stats = model_row.where(
        (F.size("scaler_center") == width) & (F.size("scaler_scale") == width)
    ).select("model_id", "scaler_center", "scaler_scale")
    raw = frames.withColumn("_features", features.concat_features(frame_length))
    joined = raw.withColumn("model_id", F.lit(int(model_id)).cast("long")).join(
        F.broadcast(stats), "model_id"
    )
    return joined.withColumn(
        "scaled",
        scaler.scale_features(F.col("_features"), F.col("scaler_center"), F.col("scaler_scale")),
    ).drop("_features", "scaler_center", "scaler_scale")


ROBUST_SCALE_SQL = f"""
WITH s AS ({CONCAT_SPECTRUM_SQL}), m AS (SELECT * FROM models WHERE model_id = 900031)
SELECT s.recording_id, s.frame_id,
       list_transform(list_zip(s.features, m.scaler_center, m.scaler_scale),
                      lambda z: (z[1] - z[2]) / CASE WHEN z[3] = 0 THEN 1.0 ELSE z[3] END) AS scaled
FROM s, m
WHERE len(m.scaler_center) = {K} AND len(m.scaler_scale) = {K}
"""


def build_training_features(
    frames: DataFrame,
    frame_length: int,
    output_path: str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write the labelled, split and robust-scaled feature table and its scaler.

    ``frames`` are clean frames of known recordings with level, dataset and channel
    arrays. Development frames are split train/test exactly, evaluation frames get
    their positional subset. The scaler is fitted on train rows only and saved with W
    and the layout. Features go to ``output_path/features`` partitioned by recording,
    the scaler to ``output_path/scaler``; the raw spectra are checkpointed once so that
    the transform runs a single time.
    """
    dev = splits.exact_split(frames.where(F.col("dataset") == "D"), seed).withColumn(
        "subset", F.lit(None).cast("int")
    )
    ev = frames.where(F.col("dataset") == "E").withColumn("split", F.lit("validation"))
    subsets = splits.positional_subsets(
        ev.select("recording_id", "frame_id", "level"), dense_frame_ids=False
    ).select("recording_id", "frame_id", "subset")
    ev = ev.join(subsets, ["recording_id", "frame_id"], "left")
    cols = ["recording_id", "frame_id", "level", "dataset", "label", "split", "subset"]
    raw = (
        dev.select(*cols, "v1", "v2", "v3")
        .unionByName(ev.select(*cols, "v1", "v2", "v3"))
        .select(*cols, features.concat_features(frame_length).alias("raw"))
    ).checkpoint()
    stats = scaler.fit_exact(raw.where(F.col("split") == "train"), "raw", materialize=False)
    stats.write.mode("errorifexists").parquet(f"{output_path}/scaler_stats")
    arrays = scaler.scaler_arrays(spark_read(raw, f"{output_path}/scaler_stats")).select(
        F.lit(int(frame_length)).alias("frame_length"),
        F.lit(features.CONCAT).alias("layout"),
        "center",
        "scale",
    )
    arrays.write.mode("errorifexists").parquet(f"{output_path}/scaler")
    saved = spark_read(raw, f"{output_path}/scaler").select("frame_length", "center", "scale")
    # The saved scaler is one row per frame length, so this join broadcasts one row.
    scaled = raw.withColumn("frame_length", F.lit(int(frame_length))).join(
        F.broadcast(saved), "frame_length"
    )
    out = scaled.select(
        *cols,
        scaler.scale_features(F.col("raw"), F.col("center"), F.col("scale")).alias("features"),
    )
    out.write.mode("errorifexists").partitionBy("recording_id").parquet(
        f"{output_path}/features"
    )
    # The stored schema, so that an empty feature table reads back as well.
    written = raw.sparkSession.read.schema(out.schema).parquet(f"{output_path}/features")
    return written.select(
        F.col("recording_id").cast("long").alias("recording_id"),
        *[c for c in cols if c != "recording_id"],
        "features",
    )


def spark_read(df: DataFrame, path: str) -> DataFrame:
    return df.sparkSession.read.parquet(path)


def training_features(spark: SparkSession, tables_dir: str, frame_length: int = W) -> DataFrame:
    """Labelled, split and robust-scaled training spectra, written as a table."""
    frames = clean_signal_frames(spark, tables_dir, frame_length).where(
        F.col("dataset").isNotNull()
    )
    return build_training_features(frames, frame_length, fresh_dir(spark, "training-features"))


def shaft_order_amplitude(spark: SparkSession, tables_dir: str, frame_length: int = W) -> DataFrame:
    """Vibration magnitude at 1x, 2x and 3x the shaft's rotation frequency, per clean frame
    of a known recording and channel: the classic unbalance indicator (1x)."""
    samples = read_table(spark, tables_dir, "vibration_samples")
    recordings = read_table(spark, tables_dir, "recordings")
    cols = ("Measured_RPM", "Vibration_1", "Vibration_2", "Vibration_3")
    frames = framing.frame_samples(samples, frame_length, cols)
    frames = frames.select(
        "*",
        F.aggregate(
            F.transform(framing.SAMPLES, lambda s: s["Measured_RPM"]),
            F.lit(0.0),
            lambda acc, x: acc + x,
        ).alias("_rpm_sum"),
        F.size(F.filter(framing.SAMPLES, lambda s: s["Measured_RPM"].isNull())).alias("_rpm_nulls"),
    )
    frames = framing.channel_arrays(frames.withColumn(
        "rpm", F.when(F.col("_rpm_nulls") == 0, F.col("_rpm_sum") / F.col(framing.N_SAMPLES))
    ).drop("_rpm_sum", "_rpm_nulls"))
    clean = framing.clean_frames(frames).where(F.col("rpm").isNotNull())
    known = clean.join(recordings.select("recording_id", "sample_rate_hz"), "recording_id")
    return features.order_amplitudes(features.with_channel_spectra(known, frame_length), frame_length)


def shaft_order_amplitude_sql(frame_length: int = W) -> str:
    n_bins = frame_length // 2
    return f"""
WITH pos AS (
  SELECT *, row_number() OVER (PARTITION BY recording_id ORDER BY Id) - 1 AS sample_idx
  FROM vibration_samples
),
fr AS (
  SELECT recording_id, sample_idx // {frame_length} AS frame_id, avg(Measured_RPM) AS rpm,
         count(*) FILTER (WHERE Measured_RPM IS NULL OR Vibration_1 IS NULL
                          OR Vibration_2 IS NULL OR Vibration_3 IS NULL) AS bad
  FROM pos GROUP BY 1, 2 HAVING count(*) = {frame_length}
),
ok AS (
  SELECT fr.recording_id, fr.frame_id, fr.rpm / 60.0 AS rotation_hz, r.sample_rate_hz
  FROM fr JOIN recordings r USING (recording_id) WHERE fr.bad = 0
),
want AS (
  SELECT ok.*, o.k AS "order", c.c AS channel,
         CAST(round(o.k * rotation_hz * {frame_length} / sample_rate_hz) AS INTEGER) AS bin
  FROM ok, (VALUES (1), (2), (3)) o(k), (VALUES (1), (2), (3)) c(c)
),
x AS (
  SELECT w.recording_id, w.frame_id, w.channel, w."order", w.bin, w.rotation_hz, w.sample_rate_hz,
         p.sample_idx - w.frame_id * {frame_length} AS n,
         CASE w.channel WHEN 1 THEN p.Vibration_1 WHEN 2 THEN p.Vibration_2 ELSE p.Vibration_3 END AS x
  FROM want w JOIN pos p ON p.recording_id = w.recording_id
   AND p.sample_idx // {frame_length} = w.frame_id
  WHERE w.bin >= 1 AND w.bin < {n_bins}
)
SELECT recording_id, frame_id, CAST(channel AS INTEGER) AS channel, CAST("order" AS INTEGER) AS "order",
       rotation_hz, bin, bin * sample_rate_hz / {frame_length}.0 AS frequency_hz,
       sqrt(pow(sum(x * cos(2 * pi() * ((bin * n) % {frame_length}) / {frame_length})), 2)
          + pow(sum(x * sin(2 * pi() * ((bin * n) % {frame_length}) / {frame_length})), 2)) AS magnitude
FROM x GROUP BY ALL
"""


SHAFT_ORDER_AMPLITUDE_SQL = shaft_order_amplitude_sql()


BASELINE_FRAMES = 60


def frame_rms_trend(
    spark: SparkSession,
    tables_dir: str,
    frame_length: int = W,
    baseline_frames: int = BASELINE_FRAMES,
) -> DataFrame:
    """RMS of each channel frame by frame, against the recording's opening baseline.

    Per clean frame of a known recording and channel: rms = sqrt(mean of squares);
    baseline_rms = the mean rms over the recording's first ``baseline_frames`` frames
    (one minute of one-second frames); drift = rms / baseline_rms, null when the baseline
    is 0. A shaft that degrades during a run shows as a drift growing above 1.
    """
    frames = clean_signal_frames(spark, tables_dir, frame_length).where(F.col("dataset").isNotNull())

    def rms(col: str):
        squares = F.aggregate(F.transform(col, lambda x: x * x), F.lit(0.0), lambda a, b: a + b)
        return F.sqrt(squares / F.size(col))

    per = frames.select(
        "recording_id",
        "frame_id",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("channel"), rms(f"v{c}").alias("rms")) for c in (1, 2, 3)])
        ).alias("_r"),
    ).select("recording_id", "frame_id", F.col("_r.channel").alias("channel"), F.col("_r.rms").alias("rms"))
    # One row per recording and channel.
    baseline = (
        per.where(F.col("frame_id") < baseline_frames)
        .groupBy("recording_id", "channel")
        .agg(F.avg("rms").alias("baseline_rms"))
    )
    return per.join(baseline, ["recording_id", "channel"], "left").select(
        "recording_id",
        "frame_id",
        "channel",
        "rms",
        "baseline_rms",
        F.when(F.col("baseline_rms") != 0, F.col("rms") / F.col("baseline_rms")).alias("drift"),
    )


def frame_rms_trend_sql(frame_length: int = W, baseline_frames: int = BASELINE_FRAMES) -> str:
    return f"""
WITH f AS ({clean_frames_sql(frame_length)}),
x AS (
  SELECT recording_id, frame_id, 1 AS channel, unnest(v1) AS x FROM f WHERE dataset IS NOT NULL
  UNION ALL
  SELECT recording_id, frame_id, 2, unnest(v2) FROM f WHERE dataset IS NOT NULL
  UNION ALL
  SELECT recording_id, frame_id, 3, unnest(v3) FROM f WHERE dataset IS NOT NULL
),
r AS (SELECT recording_id, frame_id, channel, sqrt(avg(x * x)) AS rms FROM x GROUP BY ALL),
b AS (
  SELECT recording_id, channel, avg(rms) AS baseline_rms FROM r
  WHERE frame_id < {baseline_frames} GROUP BY ALL
)
SELECT r.recording_id, r.frame_id, CAST(r.channel AS INTEGER) AS channel, r.rms, b.baseline_rms,
       CASE WHEN b.baseline_rms <> 0 THEN r.rms / b.baseline_rms END AS drift
FROM r LEFT JOIN b USING (recording_id, channel)
"""


FRAME_RMS_TREND_SQL = frame_rms_trend_sql()


def machine_spectrum_drift(spark: SparkSession, tables_dir: str, frame_length: int = W) -> DataFrame:
    """Per machine, the mean spectrum of its newest recording against its balanced ones.

    For each machine whose newest recording (latest started_at, ties to the largest id)
    has clean frames and which has other balanced (level 0) recordings with clean frames:
    per channel and bin, the newest recording's mean magnitude, the mean over the frames
    of those balanced recordings, and their ratio (null when the baseline is 0). Bins
    where an unbalanced shaft departs from its balanced past stand out as ratios above 1.
    """
    recordings = read_table(spark, tables_dir, "recordings")
    frames = clean_signal_frames(spark, tables_dir, frame_length).where(F.col("dataset").isNotNull())
    spectra = features.with_channel_spectra(frames, frame_length)
    per_channel = F.explode(
        F.array(*[F.struct(F.lit(c).alias("channel"), F.col(f"s{c}").alias("s")) for c in (1, 2, 3)])
    ).alias("_c")
    bins = spectra.select("recording_id", per_channel).select(
        "recording_id",
        F.col("_c.channel").cast("int").alias("channel"),
        F.posexplode("_c.s").alias("bin", "m"),
    )
    # Per recording, channel and bin: partial sums folded map-side before the shuffle.
    sums = bins.groupBy("recording_id", "channel", "bin").agg(
        F.sum("m").alias("_sum"), F.count(F.lit(1)).alias("_n")
    )
    with_frames = sums.select("recording_id").distinct()
    recs = recordings.join(with_frames, "recording_id").select(
        "recording_id", "machine_id", "level", "started_at"
    )
    newest = recs.groupBy("machine_id").agg(
        F.max_by("recording_id", F.struct("started_at", "recording_id")).alias("newest_id")
    )
    roles = recs.join(newest, "machine_id")
    latest = roles.where(F.col("recording_id") == F.col("newest_id")).select("recording_id", "machine_id")
    base = roles.where((F.col("recording_id") != F.col("newest_id")) & (F.col("level") == 0)).select(
        "recording_id", "machine_id"
    )
    now = sums.join(latest, "recording_id").select(
        "machine_id", F.col("recording_id").alias("newest_recording_id"), "channel", "bin",
        (F.col("_sum") / F.col("_n")).alias("newest_mean"),
    )
    past = (
        sums.join(base, "recording_id")
        .groupBy("machine_id", "channel", "bin")
        .agg((F.sum("_sum") / F.sum("_n")).alias("baseline_mean"))
    )
    return now.join(past, ["machine_id", "channel", "bin"]).select(
        "machine_id",
        "newest_recording_id",
        "channel",
        F.col("bin").cast("int").alias("bin"),
        "newest_mean",
        "baseline_mean",
        F.when(F.col("baseline_mean") != 0, F.col("newest_mean") / F.col("baseline_mean")).alias("ratio"),
    )


def machine_spectrum_drift_sql(frame_length: int = W) -> str:
    return f"""
WITH d AS ({channel_dft_sql(frame_length)}),
k AS (SELECT d.* FROM d JOIN recordings r USING (recording_id)),
s AS (SELECT recording_id, c, k, sum(m) AS sm, count(*) AS n FROM k GROUP BY ALL),
recs AS (
  SELECT r.recording_id, r.machine_id, r.level, r.started_at FROM recordings r
  WHERE r.recording_id IN (SELECT recording_id FROM s)
),
newest AS (
  SELECT machine_id, arg_max(recording_id, (started_at, recording_id)) AS newest_id
  FROM recs GROUP BY machine_id
),
now AS (
  SELECT n.machine_id, s.recording_id AS newest_recording_id, s.c, s.k, s.sm / s.n AS newest_mean
  FROM s JOIN newest n ON n.newest_id = s.recording_id
),
past AS (
  SELECT n.machine_id, s.c, s.k, sum(s.sm) / sum(s.n) AS baseline_mean
  FROM s JOIN recs r USING (recording_id) JOIN newest n ON n.machine_id = r.machine_id
  WHERE r.level = 0 AND r.recording_id <> n.newest_id
  GROUP BY ALL
)
SELECT now.machine_id, newest_recording_id, CAST(now.c AS INTEGER) AS channel,
       CAST(now.k AS INTEGER) AS bin, newest_mean, baseline_mean,
       CASE WHEN baseline_mean <> 0 THEN newest_mean / baseline_mean END AS ratio
FROM now JOIN past ON past.machine_id = now.machine_id AND past.c = now.c AND past.k = now.k
"""


MACHINE_SPECTRUM_DRIFT_SQL = machine_spectrum_drift_sql()


# Frequency bands in hertz, [low, high): low-frequency, shaft-order, bearing and high band.
BANDS_HZ = ((10.0, 100.0), (100.0, 500.0), (500.0, 1000.0), (1000.0, 2048.0))


def spectral_band_energy(
    spark: SparkSession, tables_dir: str, frame_length: int = W, bands=BANDS_HZ
) -> DataFrame:
    """Per clean frame of a known recording, channel and frequency band: the signal's
    mean-square value carried by that band, 2 * sum(|X[k]|^2) / W^2 over its bins (by
    Parseval's identity the bands of a full spectrum add up to the frame's mean square,
    apart from the DC and Nyquist bins)."""
    frames = clean_signal_frames(spark, tables_dir, frame_length).join(
        read_table(spark, tables_dir, "recordings").select("recording_id"), "recording_id"
    )
    spectra = features.with_channel_spectra(frames, frame_length)
    return features.band_energies(spectra, frame_length, bands)


def spectral_band_energy_sql(frame_length: int = W, bands=BANDS_HZ) -> str:
    values = ", ".join(f"({float(lo)}, {float(hi)})" for lo, hi in bands)
    return f"""
WITH d AS ({channel_dft_sql(frame_length)}),
k AS (
  SELECT d.*, r.sample_rate_hz * d.k / {float(frame_length)} AS f
  FROM d JOIN recordings r USING (recording_id)
),
b(lo, hi) AS (VALUES {values})
SELECT k.recording_id, k.frame_id, CAST(k.c AS INTEGER) AS channel, b.lo AS band_low_hz,
       b.hi AS band_high_hz,
       2 * coalesce(sum(k.m * k.m) FILTER (WHERE k.f >= b.lo AND k.f < b.hi), 0)
         / ({float(frame_length)} * {float(frame_length)}) AS energy
FROM k, b GROUP BY k.recording_id, k.frame_id, k.c, b.lo, b.hi
"""


SPECTRAL_BAND_ENERGY_SQL = spectral_band_energy_sql()
