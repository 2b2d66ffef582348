"""The quality model against plain densities, and on held-out made-up texts."""

from __future__ import annotations

import random
from zlib import crc32

import numpy as np
import pytest

from shaftwatch.llm import quality

WORDS = "the shaft was checked and the bearing is worn so they will replace it in the morning Monday".split()


def _texts(n, seed):
    """Made-up sentences (good) and made-up junk (bad): repeated words, shouting, stray signs."""
    draw = random.Random(seed)
    for i in range(n):
        words = draw.choices(WORDS, k=draw.randint(15, 80))
        kind = i % 8
        if kind == 0:
            yield 0, " ".join([words[0]] * len(words))
        elif kind == 1:
            yield 0, "!! ".join(words).upper()
        elif kind == 2:
            yield 0, "### ".join(words)
        else:
            yield 1, " ".join(words) + "."


def test_scores_equal_plain_normal_densities():
    draw = np.random.default_rng(1)
    size = len(quality.STATISTICS)
    classes = {k: draw.normal(k, 1 + k, (60, size)) @ draw.normal(0, 1, (size, size)) for k in (0, 1)}
    model = quality.discriminant({k: (len(x), x.sum(0), x.T @ x) for k, x in classes.items()})
    own = {k: np.cov(x.T, bias=True) for k, x in classes.items()}
    common = (own[0] + own[1]) / 2
    a, b = quality.TOWARDS_COMMON, quality.TOWARDS_DIAGONAL
    common = (1 - b) * common + b * np.diag(np.diag(common))
    rows = np.concatenate([classes[0][:5], classes[1][:5]])
    expected = np.zeros(len(rows))
    for k, sign in ((0, -1), (1, 1)):
        cov = (1 - a) * own[k] + a * common
        apart = rows - classes[k].mean(0)
        expected += sign * (-0.5 * np.einsum("ij,jk,ik->i", apart, np.linalg.inv(cov), apart) - 0.5 * np.linalg.slogdet(cov)[1])
    assert model.differences(rows) == pytest.approx(expected)


def test_held_out_documents_are_told_apart(spark, scratch):
    texts = list(_texts(400, 3))
    docs = [(i, text, "x", 9.0) for i, (_, text) in enumerate(texts)]
    docs += [docs[7], (1000, None, None, None), (1001, "", "x", 0.0), (1002, "word " * 50000, "x", 0.0), (None, "a b", "x", 0.0)]
    labels = [(i, label) for i, (label, _) in enumerate(texts)] + [(3, 1), (5000, 0), (None, 1), (1000, None)]
    spark.createDataFrame(docs, "doc_id long, text string, label string, score double").write.parquet(f"{scratch}/judged/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{scratch}/judged/labels.parquet")
    found = quality.document_quality(spark, f"{scratch}/judged").collect()
    assert len(found) == len(docs)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in found)
    assert all(r.held_out == (r.doc_id is not None and crc32(str(r.doc_id).encode()) % 3 == 1) for r in found)
    apart = [(r.predicted, texts[r.doc_id][0]) for r in found if r.held_out and r.doc_id < 400]
    assert len(apart) > 80 and np.mean([a == b for a, b in apart]) > 0.97
    assert {r.doc_id: r.predicted for r in found}[1002] == 0


def test_labels_of_held_out_documents_have_no_influence(spark):
    texts = list(_texts(60, 5))
    rows = quality.measured(spark.createDataFrame([(i, t) for i, (_, t) in enumerate(texts)], "doc_id long, text string"))
    labels = spark.createDataFrame([(i, k) for i, (k, _) in enumerate(texts)], "doc_id long, quality int")
    turned = labels.selectExpr("doc_id", "case when crc32(string(doc_id)) % 3 = 1 then 1 - quality else quality end as quality")
    models = [quality.fit(rows, x) for x in (labels, turned)]
    assert models[0].differences(np.ones((1, 13))) == pytest.approx(models[1].differences(np.ones((1, 13))))


def test_one_class_or_no_documents(spark):
    docs = spark.createDataFrame([(i, "all is well") for i in range(9)], "doc_id long, text string")
    rows = quality.measured(docs)
    good = spark.createDataFrame([(i, 1) for i in range(9)], "doc_id long, quality int")
    assert quality.fit(rows, good) is None
    assert {r.score for r in quality.scored(rows, None).collect()} == {0.5}
    assert quality.scored(quality.measured(docs.limit(0)), quality.fit(rows.limit(0), good)).count() == 0
