"""Assigning records to weighted shards by rendezvous hashing.

Every shard scores a record by a hash of the record's key and the shard's number, scaled by
the shard's weight, and the highest score wins. The scores of the other shards do not
change when a shard is added, so the new one only takes records into itself, about its
share of them, and nothing else moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shaftwatch.tables import read_table

SHARDS = 40
#: Records numbered by one task, about.
BLOCK_ROWS = 100_000
OVERHEAD_BYTES = 16


def rendezvous(key: Column, weights: Sequence[float], first: int = 0) -> Column:
    """The best shard for a key: a struct of ``score`` and ``shard``, shards from ``first``."""
    entries = []
    for shard, weight in enumerate(weights, first):
        drawn = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 12) + 0.5) / float(1 << 52)
        entries.append(F.struct((-float(weight) / F.log(drawn)).alias("score"), F.lit(shard).alias("shard")))
    return F.array_max(F.array(*entries))


def sharded(docs: DataFrame, weights: Sequence[float], added_weight: float = 1.0) -> DataFrame:
    """``docs`` with ``shard``, and ``grown_shard`` as it would be with one more shard.

    Only ``doc_id`` and the weights decide; rows with the same (or no) id share a shard.
    Columns that have these names already are replaced.
    """
    shard = rendezvous(F.col("doc_id"), weights)
    added = rendezvous(F.col("doc_id"), [added_weight], len(weights))
    return (
        docs.withColumn("_best", shard)
        .withColumn("shard", F.col("_best.shard"))
        .withColumn("grown_shard", F.greatest("_best", added).getField("shard"))
        .drop("_best")
    )


def with_slots(rows: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``rows`` with ``slot``: their number within ``shard``, from 0 and without gaps.

    A shard can be far too large for one task, so its records are dealt into blocks by a
    hash of the id; blocks are counted first, and each numbers its own records from where
    the earlier ones end. Rows that are equal in every column may swap their slots.
    """
    blocks = max(1, -(-rows.count() // block_rows))
    rows = rows.withColumn("_block", F.pmod(F.xxhash64("doc_id", F.lit("slot")), F.lit(blocks)))
    earlier = Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy("shard", "_block")
        .count()
        .select("shard", "_block", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_start"))
    )
    own = [c for c in rows.columns if c not in ("shard", "_block", "doc_id")]
    inside = Window.partitionBy("shard", "_block").orderBy("doc_id", *own)
    return (
        rows.withColumn("_place", F.row_number().over(inside) - 1)
        .join(starts, ["shard", "_block"])
        .withColumn("slot", F.col("_start") + F.col("_place"))
        .drop("_block", "_place", "_start")
    )


def document_shards(spark: SparkSession, tables_dir: str, shards: int = SHARDS) -> DataFrame:
    """Shard and slot of every document, by its id alone, over equal shards.

    A null text has no bytes, and the checksum of none (0).
    """
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + OVERHEAD_BYTES).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    placed = with_slots(sharded(rows, [1.0] * shards).checkpoint())
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )
