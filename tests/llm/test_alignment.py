"""Token alignment against a plain pairwise comparison of both tokenizations.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from shaftwatch.llm import alignment

BITS = ["foo", "Bar", " ", "  ", "\n", "\t", "é", "日本", "𓀀", "'s", "12", "!!", "▁", "\x00", "\x1c", "\x85", " "]
BITS += ["<|endoftext|>", "<s>", "<unk>", "á", "the", "\r\n", "<0x41>", " the", " shaft"]


def _paths():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR names no folder of vocabularies")
    names = (alignment.BYTE_VOCABULARY, alignment.PIECE_VOCABULARY)
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in names]


def _compared(aligner, text):
    """A and B ids of the whole text, its groups, and every overlapping pair of tokens."""
    data = f" {text}".encode()
    a = aligner.bytewise.encode(f" {text}", add_special_tokens=False).ids if text else []
    b = aligner.piecewise.encode(text) if text else []
    a_parts, b_parts = [aligner.a_bytes[i] for i in a], [aligner.b_bytes[i] for i in b]
    if not text or b"".join(a_parts) != data or b"".join(b_parts) != data:
        return [], [], "", []
    a_ends, b_ends = (np.cumsum([len(x) for x in parts]).tolist() for parts in (a_parts, b_parts))
    groups, last = [], 0
    for end in sorted(set(a_ends) & set(b_ends)):
        own = [",".join(str(i) for i, e in zip(ids, ends) if last < e <= end) for ids, ends in ((a, a_ends), (b, b_ends))]
        groups.append("|".join(own))
        last = end
    links = [
        (i, j)
        for i, a_end, x in zip(a, a_ends, a_parts)
        for j, b_end, y in zip(b, b_ends, b_parts)
        if a_end - len(x) < b_end and b_end - len(y) < a_end
    ]
    return a, b, ";".join(groups), links


def test_alignment_of_odd_texts_equals_comparing_all_tokens():
    aligner = alignment.Aligner(*_paths())
    draw = random.Random(3)
    texts = [None, ""] + ["".join(draw.choices(BITS, k=draw.randint(1, 12))) for _ in range(1500)]
    empty = 0
    for text, (n_a, n_b, groups, links) in zip(texts, aligner.align(texts)):
        a, b, shown, pairs = _compared(aligner, text)
        assert (n_a, n_b, groups.decode()[:-1]) == (len(a), len(b), shown), text
        assert Counter(np.frombuffer(links, "<i4").tolist()) == Counter(i * len(aligner.b_bytes) + j for i, j in pairs)
        empty += not a
    assert 2 < empty < len(texts) / 2  # some texts hold the sign that stands for a space in B


@pytest.mark.parametrize("sent_pairs", [alignment.SENT_PAIRS, 7])
def test_documents_and_their_corpus_wide_counts(spark, scratch, sent_pairs, monkeypatch):
    paths = _paths()
    aligner = alignment.Aligner(*paths)
    monkeypatch.setattr(alignment.with_pair_sums, "__defaults__", (sent_pairs,))
    texts = ["the shaft turns", "the bearing is worn", "the shaft turns", None, "", "▁", "日本 𓀀é", "the " * 3000]
    rows = [(i, text, "x", 1) for i, text in enumerate(texts)] + [(0, texts[0], None, None)]
    folder = f"{scratch}/aligned-{sent_pairs}"
    spark.createDataFrame(rows, "doc_id long, text string, links string, row int").write.parquet(f"{folder}/documents.parquet")
    found = alignment.document_alignment(spark, folder)
    compared = [(row[0], *_compared(aligner, row[1])) if len(row[1] or "") < 1000 else None for row in rows]
    compared[7] = (7, *_long(aligner, texts[7]))
    counts = Counter(pair for row in compared for pair in row[4])
    most = defaultdict(int)
    for (_, j), n in counts.items():
        most[j] = max(most[j], n)
    expected = [
        (
            doc_id, len(a), len(b), shown.count(";") + 1 if a else 0, len(links),
            sum(counts[pair] == most[pair[1]] for pair in links), sum(counts[pair] for pair in links),
            hashlib.sha256(shown.encode()).hexdigest() if a else "",
        )
        for doc_id, a, b, shown, links in compared
    ]
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def _long(aligner, text):
    """As :func:`_compared`, for a text whose words both vocabularies take whole but for its end."""
    a, b, shown, links = _compared(aligner, "the the ")
    last_a, last_b = a[2:], b[2:]
    times = text.count("the")
    parts = shown.split(";")
    assert len(parts) == 3 and len(links) == 3
    return a[:1] * times + last_a, b[:1] * times + last_b, ";".join(parts[:1] * times + parts[2:]), links[:1] * times + links[2:]


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    rows = alignment.aligned(docs, *_paths())
    assert rows.count() == 0 and alignment.pair_counts(rows, 10).count() == 0
