"""Exact top-k search by inner product over quantised vectors.

Every query is scored against every stored vector, term at a time: a term is a vector
position, its postings are the vectors with a weight there, and each term of a query adds
its weighted postings to a dense array of scores. Queries and vectors are cut into blocks
of bounded size; a task scores one block of queries against one block of vectors and keeps
its best k, and the blocks' winners are merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shaftwatch.tables import read_table

SCALE = 64
K = 20
QUERY_EVERY = 20
QUERY_BLOCK = 2048
VECTOR_BLOCK = 8192


def quantised(vector: Column, scale: int = SCALE) -> Column:
    """``floor(scale * x)`` of every component, or null if one is null or not finite."""
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Ids in order and one row of weights each; shorter vectors are filled with zeros."""
    order = sorted(range(len(rows)), key=lambda i: (rows["id"].iat[i], list(rows["terms"].iat[i])))
    ids = rows["id"].to_numpy(np.int64)[order]
    weights = np.zeros((len(ids), max(map(len, rows["terms"]), default=0)), np.int64)
    for row, i in enumerate(order):
        weights[row, : len(rows["terms"].iat[i])] = rows["terms"].iat[i]
    first = np.r_[True, ids[1:] != ids[:-1]] if len(ids) else np.zeros(0, bool)
    return ids[first], weights[first]


def _postings(weights: np.ndarray) -> list[tuple[np.ndarray | slice, np.ndarray]]:
    """Per term, the rows that have a weight (all rows, if most do) and the weights."""
    found: list[tuple[np.ndarray | slice, np.ndarray]] = []
    for column in np.ascontiguousarray(weights.T):
        rows = np.flatnonzero(column)
        found.append((slice(None), column) if 2 * len(rows) > len(column) else (rows, column[rows]))
    return found


def best_of_block(queries: pd.DataFrame, vectors: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best vectors of the block for every query of the block."""
    query_ids, query_weights = _matrix(queries)
    ids, weights = _matrix(vectors)
    postings = _postings(weights)
    out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for query_id, terms in zip(query_ids, query_weights):
        scores = np.zeros(len(ids), np.int64)
        for term in np.flatnonzero(terms[: len(postings)]):
            rows, column = postings[term]
            scores[rows] += terms[term] * column
        others = ids != query_id
        own, left = ids[others], scores[others]
        if len(left) > k:
            enough = np.flatnonzero(left >= np.partition(left, len(left) - k)[len(left) - k])
            own, left = own[enough], left[enough]
        best = np.lexsort((own, -left))[:k]
        out.append((np.full(len(best), query_id), own[best], left[best]))
    columns = [np.concatenate(x) if out else np.zeros(0, np.int64) for x in (list(zip(*out)) or [[]] * 3)]
    return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), columns)))


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = K,
    query_block: int = QUERY_BLOCK,
    vector_block: int = VECTOR_BLOCK,
) -> DataFrame:
    """The k vectors with the highest inner product for every query, the query's id excepted.

    Both tables hold ``id`` (long) and ``terms`` (array of long weights). Rows with a null
    id or null terms take no part; an id that is repeated counts once (with the least of
    its vectors); missing trailing terms weigh zero; ties go to the smaller id. Scores are
    exact while they fit in 64 bits. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score``; no queries or no vectors give no rows.
    """
    queries = queries.where("id is not null and terms is not null").select("id", "terms")
    vectors = vectors.where("id is not null and terms is not null").select("id", "terms")
    query_blocks = -(-queries.count() // query_block) or 1
    vector_blocks = -(-vectors.count() // vector_block) or 1

    def dealt(rows: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        """Rows with their own block, once for each block of the other side."""
        block = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
        return rows.select("id", "terms", block.alias(own), F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    def scored(some: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        return best_of_block(some, rows, k)

    found = (
        dealt(queries, "query_part", query_blocks, "vector_part", vector_blocks)
        .groupBy("query_part", "vector_part")
        .cogroup(
            dealt(vectors, "vector_part", vector_blocks, "query_part", query_blocks).groupBy(
                "query_part", "vector_part"
            )
        )
        .applyInPandas(scored, "query_id long, vec_id long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth vector, by quantised inner product."""
    vectors = read_table(spark, tables_dir, "embeddings").select(
        F.col("vec_id").alias("id"), quantised(F.col("embedding")).alias("terms")
    )
    return top_k(vectors.where(F.col("id") % QUERY_EVERY == 0), vectors)
