"""Text quality by a regularised quadratic discriminant.

Every text becomes a few statistics that hardly depend on its language: how long it is, how
often words repeat, how many capitals, digits and signs it has. Good and bad texts each get
a normal distribution over these, whose covariance is shrunk towards that of all texts, so
that few examples suffice. A text's score is the difference of its two log densities, from
Mahalanobis distances by Cholesky factors that are computed once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shaftwatch.session import fresh_dir
from shaftwatch.tables import read_table

FOLDS = 3
HELD_OUT_FOLD = 1
#: Weight of the common covariance in that of each class, and of its diagonal in the common one.
TOWARDS_COMMON = 0.2
TOWARDS_DIAGONAL = 0.2
#: Added to shares before their logarithm, so that none and nearly none are alike.
FLOOR = 0.003
#: Least spread of a statistic, as some never vary among good texts.
LEAST_SPREAD = 0.05

STATISTICS = (
    "words", "word_length", "length_spread", "distinct", "commonest", "repeated", "capitals", "digits", "stops",
    "signs", "signed_words", "line_words", "entropy",
)


def held_out(doc_id: str) -> Column:
    """True for the third of the documents that the model does not learn from (by CRC-32 of the
    id); false for a null id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % FOLDS == HELD_OUT_FOLD, F.lit(False))


def statistics(text: str | None) -> list[float]:
    """The statistics of a whole text, on logarithmic scales. Null counts as empty."""
    words = (text or "").split()
    bytes_of = np.bincount(np.frombuffer((text or "").encode(), np.uint8), minlength=256)
    size, many = max(bytes_of.sum(), 1), max(len(words), 1)
    capitals, small = bytes_of[65:91].sum(), bytes_of[97:123].sum()
    digits, stops = bytes_of[48:58].sum(), bytes_of[[33, 44, 46, 58, 59, 63]].sum()
    signs = bytes_of[33:128].sum() - capitals - small - digits - bytes_of[[39, 44, 45, 46]].sum()
    times = Counter(words)
    lengths = np.fromiter(map(len, words), float, len(words)) if words else np.zeros(1)
    shares = bytes_of[bytes_of > 0] / size
    return [
        np.log1p(len(words)),
        np.log1p(lengths.mean()),
        np.log1p(lengths.std()),
        np.log1p(len(times)) / np.log1p(many),
        np.log(FLOOR + max(times.values(), default=0) / many),
        np.log(FLOOR + sum(map(str.__eq__, words, words[1:])) / many),
        np.log(FLOOR + capitals / max(capitals + small, 1)),
        np.log(FLOOR + digits / size),
        np.log(FLOOR + stops / size),
        np.log(FLOOR + signs / size),
        np.log(FLOOR + sum(not word[-1].isalnum() for word in words) / many),
        np.log1p(many / (1 + bytes_of[10])),
        -(shares * np.log(shares)).sum(),
    ]


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``statistics`` of every row of ``docs``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "statistics": [statistics(text) for text in batch["text"]]})

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, statistics array<double>")


@dataclass
class Discriminant:
    """Mean, inverse Cholesky factor and log determinant of each class (bad, good)."""

    means: list[np.ndarray]
    factors: list[np.ndarray]
    log_determinants: list[float]

    def differences(self, rows: np.ndarray) -> np.ndarray:
        """Log density as a good text less that as a bad one, of every row."""
        bad, good = (
            (((rows - mean) @ factor.T) ** 2).sum(axis=1) + log_determinant
            for mean, factor, log_determinant in zip(self.means, self.factors, self.log_determinants)
        )
        return (bad - good) / 2


def discriminant(moments: dict[int, tuple[float, np.ndarray, np.ndarray]]) -> Discriminant | None:
    """The model from each class's count, sums and sums of products; None unless both have rows."""
    if not moments.keys() >= {0, 1}:
        return None
    means = [moments[label][1] / moments[label][0] for label in (0, 1)]
    own = [moments[label][2] / moments[label][0] - np.outer(mean, mean) for label, mean in zip((0, 1), means)]
    common = (own[0] + own[1]) / 2
    spread = np.diag(np.maximum(np.diag(common), LEAST_SPREAD**2))
    common = (1 - TOWARDS_DIAGONAL) * common + TOWARDS_DIAGONAL * spread
    lower = [np.linalg.cholesky((1 - TOWARDS_COMMON) * one + TOWARDS_COMMON * common) for one in own]
    return Discriminant(means, [np.linalg.inv(x) for x in lower], [2 * float(np.log(np.diag(x)).sum()) for x in lower])


def fit(rows: DataFrame, labels: DataFrame) -> Discriminant | None:
    """A model from all of ``rows`` (as :func:`measured`) with a label, 0 or 1, that are not held out.

    Labels meet the statistics, never the texts, and the sums are formed by Spark: whatever the
    number of rows, a few hundred sums come to the driver. A document labelled both ways counts
    for both.
    """
    known = labels.select("doc_id", F.col("quality").cast("int").alias("label")).where("label in (0, 1)").distinct()
    learnt = rows.where(~held_out("doc_id")).join(known, "doc_id").select("label", F.array_insert("statistics", 1, F.lit(1.0)).alias("x"))
    products = F.flatten(F.transform("x", lambda a: F.transform("x", lambda b: a * b)))
    sums = learnt.select("label", F.posexplode(products).alias("place", "value")).groupBy("label", "place").agg(F.sum("value").alias("sum"))
    moments = {}
    for label, own in sums.toPandas().groupby("label"):
        size = 1 + len(STATISTICS)
        square = own.sort_values("place")["sum"].to_numpy().reshape(size, size)
        moments[label] = (square[0, 0], square[0, 1:], square[1:, 1:])
    return discriminant(moments)


def scored(rows: DataFrame, model: Discriminant | None) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1; good from 0.5 on) of every row of ``rows``, as :func:`measured`.

    Without a model every score is 0.5, so that nothing is called bad.
    """

    @F.pandas_udf("double")
    def score(values: pd.Series) -> pd.Series:
        if model is None or not len(values):
            return pd.Series(np.full(len(values), 0.5))
        apart = model.differences(np.stack(values.to_numpy())) / len(STATISTICS)
        return pd.Series(1 / (1 + np.exp(-np.clip(apart, -30, 30))))

    return rows.select("doc_id", score("statistics").alias("score"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learnt from labels of documents that are not held out.

    Texts are read once; their statistics are written below the checkpoint folder.
    """
    path = fresh_dir(spark, "text-statistics")
    measured(read_table(spark, tables_dir, "documents")).write.parquet(path)
    rows = spark.read.parquet(path)
    return scored(rows, fit(rows, read_table(spark, tables_dir, "labels"))).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
