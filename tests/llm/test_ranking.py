"""Ranked search against scoring every document for every item.

All texts are made up for the tests.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from shaftwatch.llm import ranking

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
WORDS = "the shaft turns Bearing worn ÄRGER ärger 日本 x1 a b c d e f g h-i j_k oil.leak Temperature".split()


def _terms(text):
    return ["".join(c.lower() if c.isascii() else c for c in word) for word in TERM.findall(text or "")]


def _scored(docs, items, best):
    """All documents scored for all items in plain Python."""
    held = [(doc_id, Counter(_terms(text))) for doc_id, text in docs]
    held = [(doc_id, counts) for doc_id, counts in held if counts]
    n_docs, n_terms = len(held), sum(sum(counts.values()) for _, counts in held)
    asked = {}
    for item, text in items:
        asked.setdefault(item, set()).update(_terms(text))
    rows = []
    for item, terms in asked.items():
        scores = []
        for doc_id, counts in held:
            m = 100 - 90 + 90 * sum(counts.values()) * n_docs // n_terms
            score = 0
            for term in terms & counts.keys():
                df = sum(term in other for _, other in held)
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
                score += weight * (1000000000 * counts[term] // (1000 * counts[term] + 8 * m))
            if score > 0:
                scores.append((-score, doc_id is None, doc_id or 0, doc_id))
        for rank, (score, _, _, doc_id) in enumerate(sorted(scores, key=lambda s: s[:3])[:best], 1):
            rows.append((item, rank, doc_id, -score))
    return sorted(rows, key=str)


@pytest.mark.parametrize("postings, query_block", [(ranking.BLOCK_POSTINGS, 1000), (200, 3)])
def test_ranking_equals_scoring_everything(spark, monkeypatch, postings, query_block):
    monkeypatch.setattr(ranking, "BLOCK_POSTINGS", postings)
    draw = random.Random(4)
    weights = [1 / (1 + i) for i in range(len(WORDS))]
    docs = [(i * 7 % 401, " ".join(draw.choices(WORDS, weights, k=draw.randint(1, 30)))) for i in range(400)]
    docs += [(1000 + i, docs[5][1]) for i in range(30)]
    docs += [docs[3], (500, None), (501, ""), (502, "... !"), (503, "oil " * 5000), (None, docs[5][1])]
    items = [(i, " ".join(draw.choices(WORDS, k=draw.randint(1, 9)))) for i in range(12)]
    items += [(20, None), (21, ""), (22, "nowhere"), (3, "oil"), (None, "oil"), (23, docs[5][1])]
    found = ranking.ranked(
        spark.createDataFrame([(*row, 1) for row in docs], "doc_id long, text string, score int").repartition(3),
        spark.createDataFrame([(*row, "x") for row in items], "item_id long, text string, rank string"),
        query_block=query_block,
    )
    expected = _scored(docs, [item for item in items if item[0] is not None], ranking.BEST)
    assert len(expected) > 100 and sorted(map(tuple, found.collect()), key=str) == expected


def test_pair_bounds_are_tighter_and_never_too_low():
    draw = np.random.default_rng(2)
    terms, docs = draw.integers(0, 6, 400), draw.integers(0, 200, 400)
    postings = np.unique(np.c_[terms, docs], axis=0)
    impacts = draw.integers(1, 1000, len(postings))
    block = ranking.Block(np.arange(200), postings[:, 0], postings[:, 1], impacts)
    order = block.order(list(range(6)))
    for pair in zip(order, order[1:]):
        block.intersect(*pair)
    bounds = block.bounds(order)
    for i in range(len(order)):
        rest = np.isin(postings[:, 0], order[i:])
        assert np.bincount(postings[rest, 1], impacts[rest]).max() <= bounds[i]
    assert bounds[0] < sum(block.most.values())


def test_nothing_to_search(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "oil")], "item_id long, text string")
    assert ranking.ranked(docs, items).count() == 0
    assert ranking.ranked(items.selectExpr("item_id as doc_id", "text"), items.limit(0)).count() == 0
