"""Removing passages that repeat across documents.

Texts are cut into units: lines, the sentences in them, and the ends of sentences from a
capital on, where a pasted passage can begin. Every unit is normalised and hashed, the
digests are grouped over the whole corpus, the earliest occurrence of each stays, and the
others are removed. The places of what was removed are kept. A run of repeated units can be
asked to have some length, so that set phrases and notices within a text stay.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from shaftwatch.tables import read_table

#: Shorter units repeat by chance and stay.
LEAST_WORDS = 5

#: Shorter ends of sentences can be names, and go only if what follows them repeats too.
ALONE_WORDS = 8

#: Characters that a run of repeated units has at least when documents are cleaned.
RUN_CHARS = 150

#: Characters between two repeated units of one run at most: a unit too short to be judged.
GAP_CHARS = 40

_WORD = re.compile(r"[^\W_]+")
_LINE = re.compile(r"[^\n]+")
_SENTENCE = re.compile(r"[^\n.!?]+[.!?]*")
_CAPITAL = re.compile(r"(?<=\s)[^\W\d_a-z]")
#: Odd factors of the two halves of a digest, and what undoes them.
_FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
_UNDOING = tuple(pow(factor, -1, 1 << 64) for factor in _FACTORS)


def _powers(base: int, count: int) -> np.ndarray:
    """``base`` to the powers 0 to ``count``, modulo 2^64."""
    return np.cumprod(np.r_[np.uint64(1), np.full(count, base, np.uint64)], dtype=np.uint64)


def text_units(text: str | None, least_words: int = LEAST_WORDS) -> dict[str, np.ndarray]:
    """The units of a text: ``start``, ``end``, digest (``high``, ``low``) and ``alone``.

    Digests disregard case and punctuation. A unit with the same words as the one around it
    is not listed again. ``alone`` says whether a unit counts if nothing after it repeats.
    A digest is a sum of word hashes times powers by place, so that those of all units,
    which lie within each other, come from one pass over the words.
    """
    text = text or ""
    words = list(_WORD.finditer(text))
    lines = [found.span() for found in _LINE.finditer(text)]
    sentences = [found.span() for found in _SENTENCE.finditer(text)]
    spans = np.array(lines + sentences, np.int64).reshape(-1, 2)
    capitals = np.array([found.start() for found in _CAPITAL.finditer(text) if found[0].isupper()], np.int64)
    if len(capitals):
        around = np.searchsorted([start for start, _ in sentences], capitals, side="right") - 1
        spans = np.r_[spans, np.c_[capitals, spans[len(lines) + around, 1]]]
    places = np.array([word.start() for word in words], np.int64)
    first, last = np.searchsorted(places, spans[:, 0]), np.searchsorted(places, spans[:, 1])
    spaces = np.r_[0, np.cumsum(np.frombuffer(text.encode("utf-32-le"), np.uint32) == ord(" "))]
    long = (last - first >= least_words) & (spaces[spans[:, 1]] - spaces[spans[:, 0]] + 1 >= least_words)
    _, outer = np.unique(first * (len(words) + 1) + last, return_index=True)
    kept = outer[long[outer]]
    first, last = first[kept], last[kept]
    hashes = np.array([xxh3_64_intdigest(word[0].lower()) for word in words], np.uint64)
    halves = []
    for factor, undoing in zip(_FACTORS, _UNDOING):
        hashes = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(factor)
        sums = np.r_[np.uint64(0), np.cumsum(hashes * _powers(factor, len(words))[:-1], dtype=np.uint64)]
        halves.append(((sums[last] - sums[first]) * _powers(undoing, len(words))[first]).view(np.int64))
    alone = (kept < len(lines) + len(sentences)) | (last - first >= ALONE_WORDS)
    return {"start": spans[kept, 0], "end": spans[kept, 1], "high": halves[0], "low": halves[1], "alone": alone}


def repeated_units(docs: DataFrame, least_words: int = LEAST_WORDS, run_chars: int = 0) -> DataFrame:
    """Every unit that occurred before: ``doc_id``, ``start``, ``end``, ``first_doc_id`` and ``version``.

    Units count only in runs of at least ``run_chars`` repeated characters.

    Occurrences rank by doc_id, then by place in the text. Units within a repeated one are
    not listed. Offsets count code points. Rows that repeat a doc_id and its text count as one
    document; other texts under the same doc_id are told apart by ``version``, a hash of the
    text. Rows without a doc_id take no part.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [text_units(text, least_words) for text in batch["text"]]
            if found:
                counts = [len(units["start"]) for units in found]
                own = {key: np.repeat(batch[key].to_numpy(), counts) for key in ("doc_id", "version")}
                yield pd.DataFrame(own | {k: np.concatenate([units[k] for units in found]) for k in found[0]})

    units = (
        docs.where("doc_id is not null")
        .select("doc_id", F.hash("text").alias("version"), "text")
        .mapInPandas(run, "doc_id long, version int, start int, end int, high long, low long, alone boolean")
        .checkpoint()
    )
    firsts = (
        units.groupBy("high", "low")
        .agg(F.min(F.struct("doc_id", "version", "start")).alias("first"), F.count(F.lit(1)).alias("times"))
        .where("times > 1")
        .select("high", "low", "first")
        .checkpoint()
    )
    in_text = Window.partitionBy("doc_id", "version").orderBy("start", F.desc("end"), "first_doc_id")
    reached = F.max("end").over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    found = (
        units.join(firsts, ["high", "low"])
        .where(F.struct("doc_id", "version", "start") != F.col("first"))
        .select("doc_id", "version", "start", "end", "alone", F.col("first.doc_id").alias("first_doc_id"))
        .withColumn("reached", reached)
        .where("reached is null or end > reached")
        .withColumn("next", F.lead("start").over(in_text))
        .where("alone or next <= end + 1")
    )
    apart = F.coalesce(F.col("start") > F.lag("end").over(in_text) + GAP_CHARS, F.lit(True)).cast("int")
    in_run = Window.partitionBy("doc_id", "version", "run")
    return (
        found.withColumn("apart", apart)
        .withColumn("run", F.sum("apart").over(in_text.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("chars", F.sum(F.col("end") - F.greatest("start", F.coalesce("reached", F.lit(0)))).over(in_run))
        .where(F.col("chars") >= run_chars)
        .select("doc_id", "start", "end", "first_doc_id", "version")
    )


def without_repeats(docs: DataFrame, least_words: int = LEAST_WORDS, run_chars: int = 0) -> DataFrame:
    """The documents that repeat something, without what they repeat.

    Returns ``doc_id``, the shortened ``text``, the ``removed`` places (``start``, ``end`` in
    the original text) and ``first_doc_ids``, where the removed units occurred first.
    Documents that repeat nothing are not listed: their texts stay as they are.
    """
    removed = (
        repeated_units(docs, least_words, run_chars)
        .groupBy("doc_id", "version")
        .agg(
            F.sort_array(F.collect_set(F.struct("start", "end"))).alias("removed"),
            F.sort_array(F.collect_set("first_doc_id")).alias("first_doc_ids"),
        )
    )
    begin = F.concat(F.array(F.lit(0)), F.col("removed.end"))
    until = F.concat(F.col("removed.start"), F.array(F.char_length("text")))
    left = F.zip_with(begin, until, lambda a, b: F.substring("text", a + 1, b - a))
    texts = docs.select("doc_id", "text", F.hash("text").alias("version"))
    return texts.join(removed, ["doc_id", "version"]).select(
        "doc_id", F.array_join(left, "").alias("text"), "removed", "first_doc_ids"
    )


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with passages that occurred before, without them, and where those were."""
    return without_repeats(read_table(spark, tables_dir, "documents"), run_chars=RUN_CHARS)
