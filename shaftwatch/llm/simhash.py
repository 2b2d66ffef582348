"""Near-duplicate documents by SimHash fingerprints.

A document's 64-bit fingerprint takes each bit from the majority of its shingles' hashes,
so texts that share most shingles differ in few bits. Fingerprints within ``max_bits``
bits are linked without comparing all pairs: the 64 bits are cut into so few segments that
two such fingerprints differ by at most one bit in one of them, each segment is indexed
under every variant with one bit left out, and an equality join on the variants yields the
candidates, whose distance is then checked.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from shaftwatch.llm.components import connected_components
from shaftwatch.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
#: Fingerprints that may share a segment before they are linked through common neighbours.
CROWD = 512


def text_fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned 64-bit fingerprint of one text; 0 if it is null or has no words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        digests = xxh64_digest(joined, SEED)
    else:
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(lengths + 1) - 1
        starts = (ends - lengths)[: 1 - shingle_words or None].tolist()
        digests = b"".join(
            [xxh64_digest(joined[a:b], SEED) for a, b in zip(starts, ends[shingle_words - 1 :].tolist())]
        )
    hashes = np.frombuffer(digests, np.uint8).reshape(-1, 8)
    ones = np.unpackbits(hashes, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Column form of :func:`text_fingerprint`, as a signed long of the same bits."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        found = [text_fingerprint(x, shingle_words) for x in texts]
        return pd.Series(np.array(found, dtype=np.uint64).view(np.int64))

    return of(text)


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _segments(max_bits: int) -> list[list[int]]:
    """Bit masks by segment: the whole segment first, then each of its single bits."""
    count = max_bits // 2 + 1
    edges = [round(64 * i / count) for i in range(count + 1)]
    return [[((1 << b) - (1 << a)), *(1 << i for i in range(a, b))] for a, b in zip(edges, edges[1:])]


def _variants(prints: DataFrame, max_bits: int, bit_set: bool) -> DataFrame:
    """Segment variants of every fingerprint: ``part``, ``rest`` and the fingerprint.

    Each segment appears whole, and once without each bit that is set (or, for the other
    side of the join, not set). Fingerprints that differ in one bit of a segment then meet
    in exactly one variant.
    """
    masks = [
        F.struct(F.lit(_signed(whole & ~bit)).alias("mask"), F.lit(_signed(bit)).alias("bit"))
        for whole, *bits in _segments(max_bits)
        for bit in (0, *bits)
    ]
    there = F.col("fingerprint").bitwiseAND(F.col("variant.bit"))
    return (
        prints.select("fingerprint", F.posexplode(F.array(*masks)).alias("part", "variant"))
        .where((there == F.col("variant.bit")) if bit_set else (there == 0))
        .select("part", F.col("fingerprint").bitwiseAND(F.col("variant.mask")).alias("rest"), "fingerprint")
    )


def _crowded(prints: DataFrame, max_bits: int, crowd: int) -> DataFrame:
    """Variants (``part``, ``rest``) of segments that more than ``crowd`` fingerprints share."""
    wholes = [F.lit(_signed(whole)) for whole, *_ in _segments(max_bits)]
    heavy = (
        prints.select(F.posexplode(F.array(*wholes)).alias("segment", "mask"), "fingerprint")
        .groupBy("segment", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("value"))
        .count()
        .where(F.col("count") > crowd)
    )
    masks, part = [], 0
    for segment, (whole, *bits) in enumerate(_segments(max_bits)):
        for bit in (0, *bits):
            masks.append(
                F.struct(
                    F.lit(segment).alias("segment"),
                    F.lit(part).alias("part"),
                    F.lit(_signed(whole & ~bit)).alias("mask"),
                )
            )
            part += 1
    return (
        heavy.select("segment", "value", F.explode(F.array(*masks)).alias("m"))
        .where(F.col("m.segment") == F.col("segment"))
        .select("m.part", F.col("value").bitwiseAND(F.col("m.mask")).alias("rest"))
        .distinct()
    )


def _links_by_neighbour(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links of fingerprints in crowded segments, without comparing them in pairs.

    Two fingerprints within ``max_bits`` have a bit pattern between them, half the
    distance from one and the rest from the other. Every fingerprint is listed under the
    patterns around it and linked to the least that is near each pattern: a number of rows
    that grows with the fingerprints, not with their pairs.
    """

    def around(radius: int) -> DataFrame:
        flips = [sum(1 << i for i in bits) for n in range(radius + 1) for bits in combinations(range(64), n)]
        flip = F.explode(F.array(*[F.lit(_signed(x)) for x in flips]))
        return prints.select("fingerprint", flip.alias("flip")).select(
            F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("pattern"), "fingerprint"
        )

    near = around(max_bits // 2).groupBy("pattern").agg(F.min("fingerprint").alias("a"))
    far = around(max_bits - max_bits // 2).withColumnRenamed("fingerprint", "b")
    return near.join(far, "pattern").where("a <> b").select("a", "b").distinct()


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS, crowd: int = CROWD) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``fingerprint`` s within ``max_bits`` bits.

    Every pair in reach is connected, directly or (in segments shared by more than
    ``crowd`` fingerprints) through links that are themselves within ``max_bits``.
    """
    left, right = _variants(prints, max_bits, False), _variants(prints, max_bits, True)
    crowded = _crowded(prints, max_bits, crowd).checkpoint()
    beyond = None
    if not crowded.isEmpty():
        both = left.union(right)
        members = both.join(crowded, ["part", "rest"], "left_semi").select("fingerprint").distinct()
        beyond = _links_by_neighbour(members.checkpoint(), max_bits)
        left = left.join(crowded, ["part", "rest"], "left_anti")
        right = right.join(crowded, ["part", "rest"], "left_anti")
    wholes, part = [], 0
    for segment in _segments(max_bits):
        wholes.append(part)
        part += len(segment)
    a, b = F.col("l.fingerprint"), F.col("r.fingerprint")
    links = (
        left.alias("l")
        .join(
            right.alias("r"),
            (F.col("l.part") == F.col("r.part"))
            & (F.col("l.rest") == F.col("r.rest"))
            & (~F.col("l.part").isin(wholes) | (a < b))
            & (F.bit_count(a.bitwiseXOR(b)) <= max_bits),
        )
        .select(a.alias("a"), b.alias("b"))
    )
    return links if beyond is None else links.union(beyond)


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, crowd: int = CROWD
) -> DataFrame:
    """The group of near copies that every document belongs to.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id``,
    ``fingerprint`` (long) and ``component_id``, the least doc_id that is reachable over
    fingerprints at most ``max_bits`` apart. One row comes back for every row of ``docs``,
    repeated ones included. Texts that are null or hold no words have fingerprint 0 and are
    linked like any other; a text of fewer words than a shingle is one shingle. An empty
    table gives an empty result.
    """
    prints = docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")).checkpoint()
    firsts = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    roots = connected_components(fingerprint_links(firsts.select("fingerprint"), max_bits, crowd))
    linked = firsts.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint").checkpoint()
    least = linked.groupBy("root").agg(F.min("first_id").alias("linked_id"))
    group = (
        firsts.join(linked.join(least, "root").select("fingerprint", "linked_id"), "fingerprint", "left")
        .select("fingerprint", F.coalesce("linked_id", "first_id").alias("component_id"))
        .checkpoint()
    )
    return prints.join(group, "fingerprint").select("doc_id", "fingerprint", "component_id")


def without_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """``docs`` with one document of each group of near copies: that of the least doc_id.

    All columns are kept. Rows that repeat a doc_id count as one document, of which one row
    stays; rows without a doc_id cannot be told apart and all stay.
    """
    groups = near_duplicates(docs.select("doc_id", "text"), shingle_words, max_bits)
    copies = groups.where(F.col("component_id") < F.col("doc_id")).select("doc_id").distinct()
    repeated = docs.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id")
    kept = docs.join(copies, "doc_id", "left_anti").select(docs.columns)
    if repeated.isEmpty():
        return kept
    once = kept.where("doc_id is not null").dropDuplicates(["doc_id"])
    return once.unionByName(kept.where("doc_id is null"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint (16 hex digits) and group of near copies of every document."""
    groups = near_duplicates(read_table(spark, tables_dir, "documents"))
    return groups.select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
