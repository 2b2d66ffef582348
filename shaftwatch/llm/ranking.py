"""Ranked lexical search with bounds on pairs of terms.

Texts are reduced to the terms that the queries ask for. A task turns its documents into
inverted lists with whole-number impacts, and before any query runs it intersects the lists
of terms that stand next to each other in a query's order: the largest joint impact found
there bounds what the two terms can add to one document. A query takes its terms by falling
impact. Once the terms that are left could not lift an unseen document into the top, even by
the best combination of single and pair bounds, no further document is looked at.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shaftwatch.session import fresh_dir
from shaftwatch.tables import read_table

BEST = 10
#: Queries answered in one pass over the documents, about.
QUERY_BLOCK = 5000
#: Postings of the documents that a task indexes together, about.
BLOCK_POSTINGS = 2_000_000
NO_ID = np.iinfo(np.int64).max

#: Bytes of terms: letters and digits, A-Z in lower case, and all of other alphabets.
_TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a text in UTF-8, in order."""
    return (text or b"").translate(_TERM_BYTES).split()


def matched_terms(docs: DataFrame, terms: list[bytes]) -> DataFrame:
    """Every document's length and its occurrences of ``terms``.

    Returns ``doc_id``, ``length`` (all terms, with repeats), ``terms`` (places in the list) and
    ``counts``. Documents without any term are left out, as nothing can be found in them.
    """
    shared = docs.sparkSession.sparkContext.broadcast({term: i for i, term in enumerate(terms)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = shared.value
        for batch in batches:
            kept, lengths, found, counts = [], [], [], []
            for row, text in enumerate(batch["text"]):
                words = terms_of(text.as_py())
                if words:
                    own = [i for i in map(numbers.get, words) if i is not None]
                    distinct, repeats = np.unique(np.array(own, np.int32), return_counts=True)
                    kept.append(row)
                    lengths.append(len(words))
                    found.append(distinct)
                    counts.append(repeats)
            stops = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
            lists = [
                pa.ListArray.from_arrays(stops, pa.array(np.concatenate(x) if x else [], pa.int32())) for x in (found, counts)
            ]
            ids = batch["doc_id"].take(pa.array(kept, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(lengths, pa.int64()), *lists], ["doc_id", "length", "terms", "counts"]
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id long, length long, terms array<int>, counts array<int>")


class Block:
    """Inverted lists of some documents, with the joint impacts of pairs of terms."""

    def __init__(self, ids: np.ndarray, terms: np.ndarray, docs: np.ndarray, impacts: np.ndarray) -> None:
        """``terms``, ``docs`` (places in ``ids``, which rise) and ``impacts`` have one entry per posting."""
        self.ids = ids
        order = np.lexsort((docs, terms))
        terms, docs, impacts = terms[order], docs[order], impacts[order]
        names, starts = np.unique(terms, return_index=True)
        stops = np.append(starts[1:], len(terms))
        self.lists = {int(t): (docs[a:b], impacts[a:b]) for t, a, b in zip(names, starts, stops)}
        self.most = {t: int(values.max()) for t, (_, values) in self.lists.items()}
        self.joint: dict[tuple[int, int], int] = {}

    def order(self, query: list[int]) -> list[int]:
        """The query's terms that occur here, by falling impact."""
        return sorted((t for t in query if self.most.get(t)), key=lambda t: (-self.most[t], t))

    def intersect(self, first: int, second: int) -> None:
        """Store the most that two terms add to one document, whether it holds both or one."""
        if (first, second) not in self.joint:
            (docs, impacts), (others, other_impacts) = self.lists[first], self.lists[second]
            at = np.minimum(np.searchsorted(others, docs), len(others) - 1)
            both = others[at] == docs
            together = impacts[both] + other_impacts[at[both]]
            self.joint[first, second] = max(self.most[first], self.most[second], int(together.max(initial=0)))

    def bounds(self, terms: list[int]) -> list[int]:
        """The most that the terms from each place on can add to one document."""
        bounds = [0] * (len(terms) + 1)
        for i in range(len(terms) - 1, -1, -1):
            bounds[i] = bounds[i + 1] + self.most[terms[i]]
            if i + 1 < len(terms):
                bounds[i] = min(bounds[i], bounds[i + 2] + self.joint[terms[i], terms[i + 1]])
        return bounds

    def search(self, terms: list[int], best: int, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``best`` documents that score ``least`` or more, highest first.

        Equal scores go by id. ``terms`` are in the order of :meth:`order`, with every two
        neighbours intersected.
        """
        bounds, seen = self.bounds(terms), np.zeros(len(self.ids), bool)
        top, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for i, term in enumerate(terms):
            if bounds[i] < least:
                break
            docs, sums = self.lists[term]
            new = ~seen[docs]
            docs, sums = docs[new], sums[new]
            seen[docs] = True
            for j in range(i + 1, len(terms) + 1):
                enough = sums + bounds[j] >= least
                docs, sums = docs[enough], sums[enough]
                if j == len(terms) or not len(docs):
                    break
                others, impacts = self.lists[terms[j]]
                at = np.minimum(np.searchsorted(others, docs), len(others) - 1)
                sums = sums + np.where(others[at] == docs, impacts[at], 0)
            top, scores = np.append(top, docs), np.append(scores, sums)
            order = np.lexsort((top, -scores))[:best]
            top, scores = top[order], scores[order]
            if len(top) == best:
                least = max(least, int(scores[-1]))
        return self.ids[top], scores


def term_weights(frequencies: pd.Series, documents: int) -> dict[int, int]:
    """Whole-number weight of every term: the rarer, the higher."""
    return {int(t): math.floor(1000 * math.log((2 * documents + 2) / (2 * int(df) + 1))) for t, df in frequencies.items()}


def _top(matched: DataFrame, queries: list[tuple[int, list[int]]], best: int) -> DataFrame:
    """``item_id``, ``doc_id`` and ``score``: the best documents of every part of ``matched``."""
    totals = matched.agg(F.count(F.lit(1)).alias("documents"), F.sum("length").alias("length")).first()
    documents, all_terms = totals["documents"], totals["length"] or 1
    holding = matched.select(F.explode("terms").alias("term")).groupBy("term").count().toPandas()
    weights = term_weights(holding.set_index("term")["count"], documents)
    shared = matched.sparkSession.sparkContext.broadcast((queries, weights))

    def indexed(batches: list[pa.RecordBatch], weight: np.ndarray) -> Block:
        table = pa.Table.from_batches(batches)
        ids = table["doc_id"].fill_null(NO_ID).to_numpy()
        lengths, lists = table["length"].to_numpy(), table["terms"].combine_chunks()
        terms = lists.flatten().to_numpy()
        counts = table["counts"].combine_chunks().flatten().to_numpy().astype(np.int64)
        order = np.argsort(ids, kind="stable")
        place = np.empty(len(ids), np.int64)
        place[order] = np.arange(len(ids))
        owner = np.repeat(np.arange(len(ids)), lists.value_lengths().to_numpy())
        damping = 10 + 90 * lengths * documents // all_terms
        impacts = weight[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * damping[owner]))
        return Block(ids[order], terms, place[owner], impacts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights = shared.value
        weight = np.zeros(1 + max(weights, default=0), np.int64)
        weight[list(weights)] = list(weights.values())
        found = {item: (np.zeros(0, np.int64), np.zeros(0, np.int64)) for item, _ in queries}

        def answer(block: Block) -> None:
            ordered = [(item, block.order(terms)) for item, terms in queries]
            for _, terms in ordered:
                for pair in zip(terms, terms[1:]):
                    block.intersect(*pair)
            for item, terms in ordered:
                ids, scores = found[item]
                least = int(scores[-1]) if len(ids) == best else 1
                more_ids, more_scores = block.search(terms, best, least)
                ids, scores = np.append(ids, more_ids), np.append(scores, more_scores)
                order = np.lexsort((ids, -scores))[:best]
                found[item] = ids[order], scores[order]

        held, postings = [], 0
        for batch in batches:
            held.append(batch)
            postings += len(batch["terms"].flatten())
            if postings >= BLOCK_POSTINGS:
                answer(indexed(held, weight))
                held, postings = [], 0
        if postings:
            answer(indexed(held, weight))
        for item, (ids, scores) in found.items():
            if len(ids):
                items = pa.array(np.full(len(ids), item))
                own = pa.array(ids, mask=ids == NO_ID)
                yield pa.RecordBatch.from_arrays([items, own, pa.array(scores)], ["item_id", "doc_id", "score"])

    return matched.mapInArrow(run, "item_id long, doc_id long, score long")


def ranked(docs: DataFrame, items: DataFrame, best: int = BEST, query_block: int = QUERY_BLOCK) -> DataFrame:
    """The ``best`` documents for every item: ``item_id``, ``rank`` (from 1), ``doc_id``, ``score``.

    A document scores for each of the item's distinct terms that it holds, more for rare terms
    and short texts; only scores above 0 count. Equal scores go by ascending ``doc_id``, null last.
    Rows that share a ``doc_id`` are ranked one by one; rows that share an ``item_id`` are one
    item with the terms of all. Null and empty texts have no terms. Items are answered in
    blocks of about ``query_block``, with one pass over the documents for each.
    """
    spark = docs.sparkSession
    asked = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("binary").alias("text"))
    asked = asked.where("item_id is not null and text is not null")
    blocks = 1 + asked.count() // query_block
    found = None
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toPandas()
        wanted: dict[int, set[bytes]] = {}
        for item, text in zip(rows["item_id"].tolist(), rows["text"]):
            wanted.setdefault(item, set()).update(terms_of(bytes(text)))
        terms = sorted(set().union(*wanted.values()))
        numbers = {term: i for i, term in enumerate(terms)}
        path = fresh_dir(spark, "matched-terms")
        matched_terms(docs, terms).write.parquet(path)
        queries = [(item, sorted(map(numbers.__getitem__, own))) for item, own in sorted(wanted.items())]
        own = _top(spark.read.parquet(path), queries, best)
        found = own if found is None else found.union(own)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best).select(
        "item_id", "rank", "doc_id", "score"
    )


def benchmark_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that most resemble each benchmark item by its words."""
    return ranked(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
