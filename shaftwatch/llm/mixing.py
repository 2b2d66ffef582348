"""Mixing sources to target weights.

Each source has a budget of words. Documents are ordered by a hash of their id, and the
budget becomes a threshold on that hash: word counts are summed by source and hash bucket,
the bucket in which the budget runs out is split into finer buckets, and so on, until the
threshold is as fine as single documents. Taking the documents below the threshold is then
a plain filter: nothing is sorted, and a larger budget always contains a smaller one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shaftwatch.tables import read_table

WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MOST_REPEATS = 2
#: The hash has LEVELS digits of DIGIT_BITS bits; each level refines one bucket by a digit.
DIGIT_BITS = 12
LEVELS = 4
#: Sources whose budgets are sent to every task; more are joined by shuffling.
SENT_SOURCES = 100_000


def word_count(text: Column) -> Column:
    """Words (runs of anything but ASCII white space) of a text; 0 if it is null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    share: float = SHARE,
    most_repeats: float = MOST_REPEATS,
) -> DataFrame:
    """Target words of every source, from ``source`` and ``source_size``.

    Sources in order of their names (null last) take the weights in turn and share
    ``share`` times all words by weight. No target exceeds ``most_repeats`` times its
    source's words; what is cut off is shared by weight among the others. That is one water
    level: sources reach their limits in order of limit over weight. The level that spends
    all words if the first n are at their limits rises with n until those are the right n,
    and falls after, so the highest is the true one.
    """
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    weighed = sizes.withColumn("place", F.row_number().over(by_name) - 1).select(
        "source",
        "source_size",
        F.get(cycle, F.col("place") % len(weights)).alias("weight"),
        (F.col("source_size") * float(most_repeats)).alias("most"),
    )
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").isNull(), "source")
    everything = Window.partitionBy()
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onward = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (
        F.sum("source_size").over(everything) * float(share) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    ) / F.sum("weight").over(onward)
    return (
        weighed.withColumn("level", level)
        .withColumn("level", F.max("level").over(everything))
        .select("source", "source_size", F.least("most", F.col("level") * F.col("weight")).alias("target"))
    )


def _digit(level: int) -> Column:
    shift = DIGIT_BITS * (LEVELS - 1 - level)
    return F.shiftright("place", shift).bitwiseAND((1 << DIGIT_BITS) - 1)


def _sent(by_source: DataFrame) -> DataFrame:
    """A table with a row for each source, marked for broadcast if it is known to be small."""
    return F.broadcast(by_source) if by_source.count() <= SENT_SOURCES else by_source


def _thresholds(sized: DataFrame, budgets: DataFrame) -> DataFrame:
    """Per source, the first hash that the budget no longer covers (``limit``).

    ``budgets`` has ``source`` and ``budget``. At each level the words of the open bucket
    are summed by their next digit; the threshold moves to the digit in which the budget
    runs out. The last, finest bucket is taken if that comes nearer to the budget.
    """
    left = budgets.select("source", F.lit(0).cast("long").alias("limit"), F.col("budget").alias("left"))
    for level in range(LEVELS):
        width = 1 << (DIGIT_BITS * (LEVELS - 1 - level))
        same = F.col("s.source").eqNullSafe(F.col("o.source"))
        open_bucket = F.shiftright("s.place", DIGIT_BITS * (LEVELS - level)) == F.shiftright(
            "o.limit", DIGIT_BITS * (LEVELS - level)
        )
        histogram = (
            sized.alias("s")
            .join(_sent(left).alias("o"), same & open_bucket)
            .groupBy("s.source", "o.limit", "o.left", _digit(level).alias("digit"))
            .agg(F.sum("size").alias("words"))
        )
        upto = Window.partitionBy("source").orderBy("digit")
        filled = histogram.withColumn("upto", F.sum("words").over(upto))
        inside = F.col("upto") <= F.col("left")
        taken = F.coalesce(F.max(F.when(inside, F.col("upto"))), F.lit(0))
        # the digit in which the budget runs out; past the end if it covers the whole bucket
        digit = F.coalesce(F.min(F.when(~inside, F.col("digit"))), F.max("digit") + 1)
        after = F.coalesce(F.min(F.when(~inside, F.col("words"))), F.lit(0))
        left = filled.groupBy("source", "limit", "left").agg(
            taken.alias("taken"), digit.alias("digit"), after.alias("after")
        ).select(
            "source",
            (F.col("limit") + F.col("digit") * width).alias("limit"),
            (F.col("left") - F.col("taken")).alias("left"),
            "after",
        )
        left = left.checkpoint()
    nearer = (F.col("after") > 0) & (F.col("after") - F.col("left") < F.col("left"))
    return left.select("source", (F.col("limit") + nearer.cast("long")).alias("limit"))


def _place() -> Column:
    """A document's place in the order in which the mix takes documents."""
    drawn = F.xxhash64(F.coalesce("doc_id", F.lit(-1)), F.lit("mix"))
    return F.shiftrightunsigned(drawn, 64 - DIGIT_BITS * LEVELS)


def _planned(docs: DataFrame, weights: Sequence[float], share: float, most_repeats: float) -> tuple[DataFrame, DataFrame]:
    """Size and place of every document, and per source its target, whole rounds and limit."""
    sized = docs.select(
        "doc_id", "source", word_count(F.col("text")).alias("size"), _place().alias("place")
    ).checkpoint()
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    rounds = F.coalesce(F.floor(F.col("target") / F.nullif("source_size", F.lit(0))), F.lit(0))
    targets = source_targets(sizes, weights, share, most_repeats).withColumn("whole", rounds).checkpoint()
    budgets = targets.select("source", (F.col("target") - F.col("whole") * F.col("source_size")).alias("budget"))
    limits = _thresholds(sized, budgets)
    plan = targets.alias("t").join(limits.alias("l"), F.col("t.source").eqNullSafe(F.col("l.source")), "left")
    return sized, plan.select("t.*", F.coalesce("l.limit", F.lit(0)).alias("limit")).checkpoint()


def _with_repeats(rows: DataFrame, plan: DataFrame, most_repeats: int, *extra: str) -> DataFrame:
    taken = F.col("p.whole") + (F.col("s._place") < F.col("p.limit")).cast("long")
    return (
        rows.alias("s")
        .join(_sent(plan).alias("p"), F.col("s.source").eqNullSafe(F.col("p.source")))
        .select("s.*", *[f"p.{x}" for x in extra], F.least(taken, F.lit(most_repeats)).alias("_repeats"))
        .drop("_place")
    )


def mixed(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    share: float = SHARE,
    most_repeats: int = MOST_REPEATS,
) -> DataFrame:
    """How often the mix takes every document.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; a null source is a source of its
    own and a null text has no words. A source whose target exceeds its words is taken
    whole as often as it fits, and the rest of the target is drawn by hash threshold, so
    its words come within half a document of the target. The same ids give the same mix on
    every run; rows that repeat an id are taken together. Returns ``doc_id``, ``source``,
    ``size``, ``source_size``, ``target`` and ``repeats``; an empty table gives none.
    """
    sized, plan = _planned(docs, weights, share, most_repeats)
    rows = _with_repeats(sized.withColumnRenamed("place", "_place"), plan, most_repeats, "source_size", "target")
    return rows.withColumnRenamed("_repeats", "repeats")


def mixture(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    share: float = SHARE,
    most_repeats: int = MOST_REPEATS,
) -> DataFrame:
    """The documents of the mix, each as often as :func:`mixed` takes it, with all columns.

    Only the sources' thresholds meet the documents: texts are filtered, not shuffled.
    """
    _, plan = _planned(docs, weights, share, most_repeats)
    whole = docs.select(F.struct("*").alias("doc"), "source", _place().alias("_place"))
    rows = _with_repeats(whole, plan, most_repeats).where("_repeats > 0")
    return rows.select("doc", F.explode(F.sequence(F.lit(1), "_repeats"))).select("doc.*")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes from every document, with its source's size and target."""
    return mixed(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken")
    )
