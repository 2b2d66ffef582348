"""Jobs over saved models: integrity, batch scoring, monitoring views and evaluation
reports (accuracy per subset, level and pair of levels, confusion counts, log loss).

Single-model jobs take ``model_id``; report jobs score every model of one frame length
in one pass over the frames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shaftwatch import DEFAULT_FRAME_LENGTH
from shaftwatch.operators import framing, models, scoring, splits
from shaftwatch.plans.frames import frames_sql
from shaftwatch.plans.spectra import channel_dft_sql, concat_dft_sql
from shaftwatch.session import fresh_dir
from shaftwatch.tables import read_table

W = DEFAULT_FRAME_LENGTH
DEFAULT_MODEL_ID = 900032
LOSS_CLIP = 1e-7


def _model_tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "models"), read_table(spark, tables_dir, "model_params")


def model_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every saved model checked for complete, consistent parameters."""
    return models.integrity(*_model_tables(spark, tables_dir))


MODEL_INTEGRITY_SQL = """
WITH exp AS (
  SELECT m.model_id, l.layer, u.unit
  FROM models m,
       LATERAL (SELECT range AS layer FROM range(0, m.depth + 1)) l,
       LATERAL (SELECT range AS unit FROM range(0, CASE WHEN l.layer = m.depth THEN 1
                                                        ELSE m.hidden_width END)) u
),
pu AS (
  SELECT p.model_id, p.layer, p.unit, count(*) AS copies,
         max(CASE WHEN len(p.weights) <> CASE WHEN p.layer = 0 THEN m.input_width
                                              ELSE m.hidden_width END THEN 1 ELSE 0 END) AS bw,
         max(CASE WHEN isnan(p.bias) OR isinf(p.bias)
                    OR len(list_filter(p.weights, lambda w: isnan(w) OR isinf(w))) > 0
                  THEN 1 ELSE 0 END) AS nf
  FROM model_params p JOIN models m USING (model_id)
  GROUP BY p.model_id, p.layer, p.unit
),
chk AS (
  SELECT m.*,
    (SELECT coalesce(sum(copies), 0) FROM pu WHERE pu.model_id = m.model_id) AS n_params,
    (SELECT count(*) FROM exp e WHERE e.model_id = m.model_id AND NOT EXISTS (
       SELECT 1 FROM pu WHERE pu.model_id = e.model_id AND pu.layer = e.layer
                          AND pu.unit = e.unit)) AS missing,
    (SELECT count(*) FROM pu WHERE pu.model_id = m.model_id AND (pu.copies > 1 OR NOT EXISTS (
       SELECT 1 FROM exp e WHERE e.model_id = pu.model_id AND e.layer = pu.layer
                             AND e.unit = pu.unit))) AS extra,
    (SELECT coalesce(max(bw), 0) FROM pu WHERE pu.model_id = m.model_id) AS bw,
    (SELECT coalesce(max(nf), 0) FROM pu WHERE pu.model_id = m.model_id) AS nf
  FROM models m
),
r AS (
  SELECT model_id, n_params, hidden_width * depth + 1 AS expected_params,
    CASE WHEN missing > 0 THEN 'missing_params'
         WHEN extra > 0 THEN 'extra_params'
         WHEN bw > 0 THEN 'bad_width'
         WHEN nf > 0 THEN 'not_finite'
         WHEN layout = 'concat' AND (scaler_center IS NULL OR scaler_scale IS NULL
              OR len(scaler_center) <> input_width OR len(scaler_scale) <> input_width)
           THEN 'bad_scaler' END AS reason
  FROM chk
)
SELECT model_id, n_params, expected_params, reason IS NULL AS complete, reason FROM r
"""


def _spec(models_df: DataFrame, model_id: int):
    row = models_df.where(F.col("model_id") == model_id).first()
    if row is None:
        raise ValueError(f"no model {model_id}")
    return row


def _frames(spark: SparkSession, tables_dir: str, frame_length: int) -> DataFrame:
    samples = read_table(spark, tables_dir, "vibration_samples")
    recordings = read_table(spark, tables_dir, "recordings")
    frames = framing.channel_arrays(framing.frame_samples(samples, frame_length))
    return framing.with_recording(frames, recordings, "machine_id")


def model_predictions(
    spark: SparkSession,
    tables_dir: str,
    model_ids: list[int],
    frame_length: int,
    keep: tuple[str, ...] = ("label", "level", "dataset", "machine_id"),
    frames: DataFrame | None = None,
    max_bytes: int = models.MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Predictions of several models over all complete frames of one frame length.

    Incomplete models are scored -1 throughout instead of failing the job. Models whose
    weights take more than ``max_bytes`` together are scored in several passes over the
    frames, each written before the next one's weights are loaded.
    """
    models_df, params = _model_tables(spark, tables_dir)
    source = frames if frames is not None else _frames(spark, tables_dir, frame_length)

    def score(ids: list[int]) -> DataFrame:
        nets, bad = models.load_models(models_df, params, ids, max_bytes)
        if ids and not nets and not bad:
            raise ValueError(f"no model among {ids}")
        return scoring.predict(spark, source, nets, frame_length, bad, keep)

    groups = models.passes(models_df, model_ids, max_bytes)
    if len(groups) == 1:
        return score(groups[0])
    path = fresh_dir(spark, "predictions")
    for ids in groups:
        score(ids).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def _single(spark: SparkSession, tables_dir: str, model_id: int) -> tuple[DataFrame, int]:
    models_df, _ = _model_tables(spark, tables_dir)
    spec = _spec(models_df, model_id)
    frame_length = int(spec["frame_length"])
    return model_predictions(spark, tables_dir, [model_id], frame_length), frame_length


def score_frames(spark: SparkSession, tables_dir: str, model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    """Probability of unbalance for every clean complete frame under one model."""
    models_df, params = _model_tables(spark, tables_dir)
    spec = _spec(models_df, model_id)
    frame_length = int(spec["frame_length"])
    nets, _ = models.load_models(models_df, params, [model_id])
    frames = _frames(spark, tables_dir, frame_length)
    if not nets:
        # An incomplete model scores nothing: same columns, no rows.
        return frames.select(*scoring.KEYS, F.lit(None).cast("double").alias("probability")).where(
            F.lit(False)
        )
    scored = scoring.predict(spark, frames, nets, frame_length)
    return scored.where(F.col("prediction") != -1).select(*scoring.KEYS, "probability")


def predict_or_sentinel(
    spark: SparkSession, tables_dir: str, model_id: int = DEFAULT_MODEL_ID
) -> DataFrame:
    """1, 0 or -1 for every complete frame under one model, with the frame's label."""
    scored, _ = _single(spark, tables_dir, model_id)
    return scored.select(*scoring.KEYS, "label", "prediction")


def _rates(scored: DataFrame, keys: list[str]) -> DataFrame:
    return scored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("frames"),
        F.sum((F.col("prediction") == -1).cast("long")).alias("invalid"),
        F.sum((F.col("prediction") == 1).cast("long")).alias("unbalanced"),
    ).withColumn(
        "unbalanced_share",
        F.when(
            F.col("frames") - F.col("invalid") > 0,
            F.col("unbalanced") / (F.col("frames") - F.col("invalid")),
        ),
    )


def recording_unbalance_rate(
    spark: SparkSession, tables_dir: str, model_id: int = DEFAULT_MODEL_ID
) -> DataFrame:
    """Per recording: frames scored, invalid, unbalanced and the unbalanced share."""
    scored, _ = _single(spark, tables_dir, model_id)
    rates = _rates(scored, ["recording_id", "machine_id", "level", "dataset"])
    return rates.select(
        "recording_id", "machine_id", "level", "dataset", "frames", "invalid", "unbalanced",
        "unbalanced_share",
    )


def machine_unbalance_summary(
    spark: SparkSession, tables_dir: str, model_id: int = DEFAULT_MODEL_ID
) -> DataFrame:
    """Per machine: frames scored and unbalanced share, with its newest recording's share."""
    scored, _ = _single(spark, tables_dir, model_id)
    recordings = read_table(spark, tables_dir, "recordings")
    machines = read_table(spark, tables_dir, "machines")
    per_rec = _rates(scored.where(F.col("level").isNotNull()), ["recording_id", "machine_id"])
    per_rec = per_rec.join(recordings.select("recording_id", "started_at"), "recording_id")
    latest = F.max_by(
        F.struct(F.col("recording_id").alias("id"), F.col("unbalanced_share").alias("share")),
        F.struct("started_at", "recording_id"),
    )
    per_machine = per_rec.groupBy("machine_id").agg(
        F.count(F.lit(1)).alias("recordings"),
        F.sum("frames").alias("frames"),
        F.sum("invalid").alias("invalid"),
        F.sum("unbalanced").alias("unbalanced"),
        latest.alias("_latest"),
    )
    return per_machine.join(machines.select("machine_id", "machine_name"), "machine_id", "left").select(
        "machine_id",
        "machine_name",
        "recordings",
        "frames",
        "invalid",
        "unbalanced",
        F.when(
            F.col("frames") - F.col("invalid") > 0,
            F.col("unbalanced") / (F.col("frames") - F.col("invalid")),
        ).alias("unbalanced_share"),
        F.col("_latest.id").alias("latest_recording_id"),
        F.col("_latest.share").alias("latest_share"),
    )


def log_loss(
    spark: SparkSession, tables_dir: str, model_id: int = DEFAULT_MODEL_ID, dataset: str = "E"
) -> DataFrame:
    """Mean binary cross-entropy of one model on the clean frames of one dataset."""
    scored, _ = _single(spark, tables_dir, model_id)
    rows = scored.where((F.col("dataset") == dataset) & (F.col("prediction") != -1))
    p = F.least(F.greatest(F.col("probability"), F.lit(LOSS_CLIP)), F.lit(1 - LOSS_CLIP))
    y = F.col("label").cast("double")
    loss = -(y * F.log(p) + (1 - y) * F.log(1 - p))
    agg = rows.agg(F.count(F.lit(1)).alias("frames"), F.avg(loss).alias("loss"))
    return agg.select(
        F.lit(int(model_id)).cast("long").alias("model_id"),
        F.lit(dataset).alias("dataset"),
        "frames",
        F.when(F.col("frames") > 0, F.col("loss")).alias("loss"),
    )


def _evaluation_subsets(spark: SparkSession, tables_dir: str, frame_length: int) -> DataFrame:
    """Positional subsets of the evaluation frames, from sample counts alone."""
    samples = read_table(spark, tables_dir, "vibration_samples")
    recordings = read_table(spark, tables_dir, "recordings")
    counts = framing.recording_frame_counts(samples, recordings, frame_length)
    keys = framing.complete_frame_ids(counts).where(F.col("dataset") == "E")
    return splits.positional_subsets(keys).select("recording_id", "frame_id", "subset")


def _evaluation(scored: DataFrame, subsets: DataFrame) -> DataFrame:
    """Evaluation frames in positional subsets with their predictions."""
    return scored.where(F.col("dataset") == "E").join(subsets, ["recording_id", "frame_id"])


def _correct() -> F.Column:
    return ((F.col("prediction") == F.col("label")) & (F.col("prediction") != -1)).cast("long")


def subset_accuracy(
    spark: SparkSession, tables_dir: str, model_id: int = DEFAULT_MODEL_ID
) -> DataFrame:
    """Accuracy of one model on each of the five positional validation subsets."""
    scored, frame_length = _single(spark, tables_dir, model_id)
    return (
        _evaluation(scored, _evaluation_subsets(spark, tables_dir, frame_length))
        .groupBy("model_id", "subset")
        .agg(F.count(F.lit(1)).alias("frames"), F.sum(_correct()).alias("correct"))
        .withColumn("accuracy", F.col("correct") / F.col("frames"))
        .select("model_id", "subset", "frames", "correct", "accuracy")
    )


def _models_of_length(spark: SparkSession, tables_dir: str, frame_length: int) -> list[int]:
    models_df, _ = _model_tables(spark, tables_dir)
    # One row per saved model of this frame length.
    rows = models_df.where(F.col("frame_length") == frame_length).select("model_id").collect()
    return sorted(int(r[0]) for r in rows)


def _all_predictions(spark: SparkSession, tables_dir: str, frame_length: int) -> DataFrame:
    ids = _models_of_length(spark, tables_dir, frame_length)
    return model_predictions(spark, tables_dir, ids, frame_length)


def accuracy_matrix(spark: SparkSession, tables_dir: str, frame_length: int = W) -> DataFrame:
    """One row per model: accuracy on validation subsets 1 to 5 and their mean."""
    scored = _all_predictions(spark, tables_dir, frame_length)
    per = (
        _evaluation(scored, _evaluation_subsets(spark, tables_dir, frame_length))
        .groupBy("model_id", "subset")
        .agg((F.sum(_correct()) / F.count(F.lit(1))).alias("acc"))
    )
    wide = per.groupBy("model_id").pivot("subset", [1, 2, 3, 4, 5]).agg(F.first("acc"))
    classes = [F.col(str(i)).alias(f"class_{i}") for i in range(1, 6)]
    models_df, _ = _model_tables(spark, tables_dir)
    base = models_df.where(F.col("frame_length") == frame_length).select("model_id", "depth", "layout")
    out = base.join(wide.select("model_id", *classes), "model_id", "left")
    vals = [F.col(f"class_{i}") for i in range(1, 6)]
    n = sum((v.isNotNull().cast("int") for v in vals[1:]), vals[0].isNotNull().cast("int"))
    total = sum((F.coalesce(v, F.lit(0.0)) for v in vals[1:]), F.coalesce(vals[0], F.lit(0.0)))
    return out.select(
        "model_id", "depth", "layout", *vals, F.when(n > 0, total / n).alias("average")
    )


def accuracy_by_factor(spark: SparkSession, tables_dir: str, frame_length: int = W) -> DataFrame:
    """Accuracy of each model per evaluation level, against the level's unbalance factor.

    The factor is the one that most of the level's recordings have, the smallest on ties;
    it is null only where no recording of the level has one.
    """
    scored = _all_predictions(spark, tables_dir, frame_length).where(F.col("dataset") == "E")
    recordings = read_table(spark, tables_dir, "recordings")
    samples = read_table(spark, tables_dir, "vibration_samples")
    counts = framing.recording_frame_counts(samples, recordings, frame_length)
    with_frames = counts.where(F.col("frames") > 0).select("recording_id")
    factors = (
        recordings.where(F.col("dataset") == "E")
        .join(with_frames, "recording_id")
        .groupBy("level", "unbalance_factor_mmg")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("level")
        .agg(
            F.min_by(
                "unbalance_factor_mmg",
                F.struct(F.isnull("unbalance_factor_mmg"), -F.col("_n"), F.col("unbalance_factor_mmg")),
            ).alias("factor_mmg")
        )
    )
    per = scored.groupBy("model_id", "level").agg(
        F.count(F.lit(1)).alias("frames"),
        (F.sum(_correct()) / F.count(F.lit(1))).alias("accuracy"),
    )
    mean = Window.partitionBy("model_id")
    return per.join(factors, "level").select(
        "model_id",
        "level",
        "factor_mmg",
        "frames",
        "accuracy",
        (F.avg("accuracy").over(mean) * 100).alias("mean_pct"),
    )


def pairwise_accuracy(spark: SparkSession, tables_dir: str, frame_length: int = W) -> DataFrame:
    """Accuracy on balanced evaluation frames pooled with each unbalanced level."""
    scored = _all_predictions(spark, tables_dir, frame_length).where(F.col("dataset") == "E")
    per = scored.groupBy("model_id", "level").agg(
        F.count(F.lit(1)).alias("n"), F.sum(_correct()).alias("c")
    )
    base = per.where(F.col("level") == 0).select(
        "model_id", F.col("n").alias("n0"), F.col("c").alias("c0")
    )
    pairs = per.where(F.col("level").between(1, 4)).join(base, "model_id")
    pairs = pairs.select(
        "model_id",
        "level",
        (F.col("n") + F.col("n0")).alias("frames"),
        ((F.col("c") + F.col("c0")) / (F.col("n") + F.col("n0"))).alias("accuracy"),
    )
    return pairs.withColumn("mean", F.avg("accuracy").over(Window.partitionBy("model_id")))


def confusion_matrix(spark: SparkSession, tables_dir: str, frame_length: int = W) -> DataFrame:
    """True and false positives and negatives per model on evaluation frames.

    A model without evaluation frames has counts of 0.
    """
    scored = _all_predictions(spark, tables_dir, frame_length).where(F.col("dataset") == "E")
    y, p = F.col("label"), F.col("prediction")

    def count(cond):
        return F.sum(cond.cast("long"))

    agg = scored.groupBy("model_id").agg(
        count((y == 1) & (p == 1)).alias("tp"),
        count((y == 0) & (p == 1)).alias("fp"),
        count((y == 0) & (p == 0)).alias("tn"),
        count((y == 1) & (p == 0)).alias("fn"),
        count(p == -1).alias("invalid"),
    )
    models_df, _ = _model_tables(spark, tables_dir)
    every = models_df.where(F.col("frame_length") == frame_length).select("model_id")
    return every.join(agg, "model_id", "left").fillna(0, ["tp", "fp", "tn", "fn", "invalid"]).select(
        "model_id", "tp", "fp", "tn", "fn", "invalid",
        F.when(F.col("tp") + F.col("fp") > 0, F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
        F.when(F.col("tp") + F.col("fn") > 0, F.col("tp") / (F.col("tp") + F.col("fn"))).alias("recall"),
    )


def best_epoch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trained model, the epoch with the lowest validation loss."""
    history = read_table(spark, tables_dir, "training_history").dropDuplicates()
    usable = F.col("val_loss").isNotNull() & ~F.isnan("val_loss")
    best = F.min_by(
        F.struct("epoch", "val_loss", "loss", "val_accuracy"),
        F.when(usable, F.struct("val_loss", "epoch")),
    )
    agg = history.groupBy("model_id").agg(
        F.countDistinct("epoch").alias("epochs"),
        best.alias("_b"),
        F.max(usable.cast("int")).alias("_any"),
    )
    return agg.select(
        "model_id",
        "epochs",
        F.when(F.col("_any") == 1, F.col("_b.epoch")).alias("best_epoch"),
        F.when(F.col("_any") == 1, F.col("_b.val_loss")).alias("val_loss"),
        F.when(F.col("_any") == 1, F.col("_b.loss")).alias("loss"),
        F.when(F.col("_any") == 1, F.col("_b.val_accuracy")).alias("val_accuracy"),
    )


BEST_EPOCH_SQL = """
WITH h AS (SELECT DISTINCT * FROM training_history),
u AS (
  SELECT *, row_number() OVER (PARTITION BY model_id ORDER BY val_loss, epoch) AS k
  FROM h WHERE val_loss IS NOT NULL AND NOT isnan(val_loss)
)
SELECT m.model_id, m.epochs, u.epoch AS best_epoch, u.val_loss, u.loss, u.val_accuracy
FROM (SELECT model_id, count(DISTINCT epoch) AS epochs FROM h GROUP BY model_id) m
LEFT JOIN u ON u.model_id = m.model_id AND u.k = 1
"""


# ---------------------------------------------------------------------------------------
# SQL statements of the scoring jobs: the forward pass written out as dot products of
# each layer's weights with the previous layer's activations, unrolled to depth 4.

MAX_DEPTH = 4


def interleaved_sql(frame_length: int) -> str:
    """Interleaved serving features of every clean frame, in double precision."""
    n_bins = frame_length // 2
    return f"""
SELECT recording_id, frame_id,
       list(m ORDER BY k * 3 + c) FILTER (WHERE k * 3 + c - 1 < {n_bins}) AS features
FROM ({channel_dft_sql(frame_length)}) GROUP BY recording_id, frame_id
"""


def model_features_sql(frame_length: int) -> str:
    """(model_id, recording_id, frame_id, features) for every complete model of length W."""
    return f"""
WITH ok AS (
  SELECT m.* FROM models m JOIN ({MODEL_INTEGRITY_SQL}) i USING (model_id)
  WHERE i.complete AND m.frame_length = {frame_length}
)
SELECT ok.model_id, s.recording_id, s.frame_id,
       list_transform(list_zip(s.features, ok.scaler_center, ok.scaler_scale),
                      lambda z: (z[1] - z[2]) / CASE WHEN z[3] = 0 THEN 1.0 ELSE z[3] END)
         AS features
FROM ({concat_dft_sql(frame_length)}) s, ok WHERE ok.layout = 'concat'
UNION ALL
SELECT ok.model_id, t.recording_id, t.frame_id, t.features
FROM ({interleaved_sql(frame_length)}) t, ok WHERE ok.layout = 'interleaved'
"""


def forward_pass_sql(features_sql: str, keys: tuple[str, ...] = ("recording_id", "frame_id")) -> str:
    """Probability per model and row of a (model_id, *keys, features) relation."""
    k = ", ".join(f"a.{c}" for c in keys)
    kz = ", ".join(f"z.{c}" for c in keys)
    parts = [f"a0 AS ({features_sql})"]
    outs = []
    for layer in range(MAX_DEPTH + 1):
        parts.append(
            f"""z{layer} AS (
  SELECT a.model_id, {k}, p.unit,
         p.bias + list_dot_product(CAST(a.features AS DOUBLE[]), CAST(p.weights AS DOUBLE[])) AS z
  FROM a{layer} a JOIN model_params p ON p.model_id = a.model_id AND p.layer = {layer})"""
        )
        parts.append(
            f"""a{layer + 1} AS (
  SELECT z.model_id, {kz},
         list(CASE WHEN z.z >= 0 THEN z.z ELSE m.leaky_slope * z.z END ORDER BY z.unit)
           AS features
  FROM z{layer} z JOIN models m USING (model_id) WHERE m.depth > {layer}
  GROUP BY z.model_id, {kz})"""
        )
        outs.append(
            f"SELECT z.model_id, {kz}, 1 / (1 + exp(-z.z)) AS probability "
            f"FROM z{layer} z JOIN models m USING (model_id) WHERE m.depth = {layer}"
        )
    return "WITH " + ",\n".join(parts) + "\n" + "\nUNION ALL\n".join(outs)


def probabilities_sql(frame_length: int) -> str:
    """Probability per complete model and clean frame of length W."""
    return forward_pass_sql(model_features_sql(frame_length))


def predictions_sql(frame_length: int) -> str:
    """Prediction of every model of length W for every complete frame of that length."""
    return f"""
SELECT m.model_id, f.recording_id, f.frame_id, f.label, f.level, f.dataset, r.machine_id,
       CASE WHEN p.probability IS NULL THEN -1
            WHEN isnan(p.probability) THEN 0
            WHEN p.probability >= m.threshold THEN 1 ELSE 0 END AS prediction,
       p.probability
FROM ({frames_sql(frame_length)}) f
CROSS JOIN (SELECT * FROM models WHERE frame_length = {frame_length}) m
LEFT JOIN recordings r ON r.recording_id = f.recording_id
LEFT JOIN ({probabilities_sql(frame_length)}) p
  ON p.model_id = m.model_id AND p.recording_id = f.recording_id AND p.frame_id = f.frame_id
"""


def _one_model(model_id: int, frame_length: int = W) -> str:
    return f"SELECT * FROM ({predictions_sql(frame_length)}) WHERE model_id = {model_id}"


def score_frames_sql(model_id: int = DEFAULT_MODEL_ID, frame_length: int = W) -> str:
    return (
        f"SELECT recording_id, frame_id, probability FROM ({_one_model(model_id, frame_length)}) "
        "WHERE prediction <> -1"
    )


def predict_or_sentinel_sql(model_id: int = DEFAULT_MODEL_ID, frame_length: int = W) -> str:
    return (
        f"SELECT recording_id, frame_id, label, prediction "
        f"FROM ({_one_model(model_id, frame_length)})"
    )


def recording_unbalance_rate_sql(model_id: int = DEFAULT_MODEL_ID, frame_length: int = W) -> str:
    return f"""
SELECT p.recording_id, r.machine_id, r.level, r.dataset, count(*) AS frames,
       count(*) FILTER (WHERE prediction = -1) AS invalid,
       count(*) FILTER (WHERE prediction = 1) AS unbalanced,
       CASE WHEN count(*) FILTER (WHERE prediction <> -1) > 0
            THEN (count(*) FILTER (WHERE prediction = 1))::DOUBLE
                 / count(*) FILTER (WHERE prediction <> -1) END AS unbalanced_share
FROM ({_one_model(model_id, frame_length)}) p LEFT JOIN recordings r USING (recording_id)
GROUP BY p.recording_id, r.machine_id, r.level, r.dataset
"""


def machine_unbalance_summary_sql(model_id: int = DEFAULT_MODEL_ID, frame_length: int = W) -> str:
    return f"""
WITH rr AS ({recording_unbalance_rate_sql(model_id, frame_length)}),
k AS (SELECT rr.*, r.started_at FROM rr JOIN recordings r USING (recording_id)),
latest AS (
  SELECT machine_id, recording_id AS latest_recording_id, unbalanced_share AS latest_share
  FROM (SELECT *, row_number() OVER (PARTITION BY machine_id
                                     ORDER BY started_at DESC, recording_id DESC) AS q FROM k)
  WHERE q = 1
)
SELECT k.machine_id, mc.machine_name, count(*) AS recordings, sum(frames) AS frames,
       sum(invalid) AS invalid, sum(unbalanced) AS unbalanced,
       CASE WHEN sum(frames) - sum(invalid) > 0
            THEN sum(unbalanced)::DOUBLE / (sum(frames) - sum(invalid)) END AS unbalanced_share,
       l.latest_recording_id, l.latest_share
FROM k JOIN latest l USING (machine_id) LEFT JOIN machines mc ON mc.machine_id = k.machine_id
GROUP BY k.machine_id, mc.machine_name, l.latest_recording_id, l.latest_share
"""


def log_loss_sql(model_id: int = DEFAULT_MODEL_ID, dataset: str = "E", frame_length: int = W) -> str:
    return f"""
WITH p AS (
  SELECT label, greatest(least(probability, 1 - {LOSS_CLIP}), {LOSS_CLIP}) AS q
  FROM ({_one_model(model_id, frame_length)})
  WHERE dataset = '{dataset}' AND prediction <> -1
)
SELECT {model_id}::BIGINT AS model_id, '{dataset}' AS dataset, count(*) AS frames,
       avg(-(label * ln(q) + (1 - label) * ln(1 - q))) AS loss
FROM p
"""


def _evaluation_sql(frame_length: int) -> str:
    return f"""
WITH p AS (SELECT * FROM ({predictions_sql(frame_length)}) WHERE dataset = 'E'),
pos AS (
  SELECT recording_id, frame_id,
         row_number() OVER (ORDER BY level, recording_id, frame_id) - 1 AS pos,
         count(*) OVER () AS n
  FROM (SELECT DISTINCT recording_id, frame_id, level FROM p)
)
SELECT p.*, CAST(pos.pos // (pos.n // 5) + 1 AS INTEGER) AS subset,
       (p.prediction = p.label AND p.prediction <> -1)::INT AS correct
FROM p JOIN pos USING (recording_id, frame_id)
WHERE pos.n // 5 > 0 AND pos.pos < 5 * (pos.n // 5)
"""


def subset_accuracy_sql(model_id: int = DEFAULT_MODEL_ID, frame_length: int = W) -> str:
    return f"""
SELECT model_id, subset, count(*) AS frames, sum(correct) AS correct,
       sum(correct) / count(*) AS accuracy
FROM ({_evaluation_sql(frame_length)}) WHERE model_id = {model_id}
GROUP BY model_id, subset
"""


def accuracy_matrix_sql(frame_length: int = W) -> str:
    return f"""
WITH a AS (
  SELECT model_id, subset, sum(correct) / count(*) AS acc
  FROM ({_evaluation_sql(frame_length)}) GROUP BY model_id, subset
),
w AS (
  SELECT m.model_id, m.depth, m.layout,
    max(acc) FILTER (WHERE subset = 1) AS class_1, max(acc) FILTER (WHERE subset = 2) AS class_2,
    max(acc) FILTER (WHERE subset = 3) AS class_3, max(acc) FILTER (WHERE subset = 4) AS class_4,
    max(acc) FILTER (WHERE subset = 5) AS class_5, avg(acc) AS average
  FROM models m LEFT JOIN a USING (model_id)
  WHERE m.frame_length = {frame_length}
  GROUP BY m.model_id, m.depth, m.layout
)
SELECT * FROM w
"""


def accuracy_by_factor_sql(frame_length: int = W) -> str:
    return f"""
WITH p AS (SELECT * FROM ({predictions_sql(frame_length)}) WHERE dataset = 'E'),
f AS (
  SELECT level, unbalance_factor_mmg AS factor_mmg FROM (
    SELECT level, unbalance_factor_mmg,
           row_number() OVER (PARTITION BY level ORDER BY unbalance_factor_mmg IS NULL, count(*) DESC,
                                                 unbalance_factor_mmg) AS q
    FROM recordings WHERE dataset = 'E'
      AND recording_id IN (SELECT recording_id FROM p)
    GROUP BY level, unbalance_factor_mmg)
  WHERE q = 1
),
a AS (
  SELECT model_id, level, count(*) AS frames,
         sum((prediction = label AND prediction <> -1)::INT) / count(*) AS accuracy
  FROM p GROUP BY model_id, level
)
SELECT a.model_id, a.level, f.factor_mmg, a.frames, a.accuracy,
       100 * avg(a.accuracy) OVER (PARTITION BY a.model_id) AS mean_pct
FROM a JOIN f USING (level)
"""


def pairwise_accuracy_sql(frame_length: int = W) -> str:
    return f"""
WITH p AS (SELECT * FROM ({predictions_sql(frame_length)}) WHERE dataset = 'E'),
per AS (
  SELECT model_id, level, count(*) AS n,
         sum((prediction = label AND prediction <> -1)::INT) AS c
  FROM p GROUP BY model_id, level
),
pairs AS (
  SELECT k.model_id, k.level, k.n + z.n AS frames, (k.c + z.c) / (k.n + z.n) AS accuracy
  FROM per k JOIN per z ON z.model_id = k.model_id AND z.level = 0
  WHERE k.level BETWEEN 1 AND 4
)
SELECT *, avg(accuracy) OVER (PARTITION BY model_id) AS mean FROM pairs
"""


def confusion_matrix_sql(frame_length: int = W) -> str:
    return f"""
WITH p AS (SELECT * FROM ({predictions_sql(frame_length)}) WHERE dataset = 'E'),
c AS (
  SELECT model_id,
    count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
    count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
    count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
    count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
    count(*) FILTER (WHERE prediction = -1) AS invalid
  FROM p GROUP BY model_id
),
m AS (
  SELECT model_id, coalesce(tp, 0) AS tp, coalesce(fp, 0) AS fp, coalesce(tn, 0) AS tn,
    coalesce(fn, 0) AS fn, coalesce(invalid, 0) AS invalid
  FROM models LEFT JOIN c USING (model_id) WHERE frame_length = {frame_length}
)
SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
          CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall
FROM m
"""
