"""Document fingerprints from spot signatures.

Running text is full of common words, while menus, tables and markup are not. Wherever a
common word stands, it and the next content words form a signature; a document's
fingerprint is the set of its signatures. Two fingerprints are alike by the share of
signatures they have in common. The search for similar documents meets only sets that
share a rare signature, and never sets whose lengths alone rule out the wanted likeness.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from shaftwatch.tables import read_table

#: Common words of English, German, French and Spanish that start a signature.
ANCHORS = (
    "a an and are be for in is it of on or that the this to was with "
    "das dem den der des die ein eine für ist mit und von zu "
    "au dans de des du elle en est et la le les par pour que qui un une "
    "con del el es los no para por se su y"
).split()
#: Neighbouring documents ordered by one task, about.
BLOCK_DOCS = 5_000
#: Blocks whose first documents are found with a broadcast; more are joined by shuffling.
SENT_BLOCKS = 100_000
#: Likeness from which documents count as similar.
SIMILAR = 0.5


def _any_of(words: Iterable[str]) -> str:
    """A pattern for any of the words, which looks at each first letter once."""
    by_letter: dict[str, list[str]] = {}
    for word in sorted(set(words)):
        by_letter.setdefault(word[0], []).append(word[1:])
    return "(?:" + "|".join(f"{letter}(?:{'|'.join(ends)})" for letter, ends in by_letter.items()) + ")"


def with_signatures(docs: DataFrame, text: str, signatures: str) -> DataFrame:
    """``docs`` with the distinct signatures of a text column as sorted 64-bit hashes.

    A signature is a common word with the two content words after it; common words in
    between are passed over. A text without any is its own signature, and one without
    letters and digits, empty or null, has none.
    """
    anchor = _any_of(ANCHORS)
    plain = F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " "))
    tied = F.regexp_replace("_plain", rf"(?<![^ ])({anchor}) (?:{anchor} )*+", "$1:")
    chains = F.zip_with(
        "_words",
        F.slice("_words", 2, F.size("_words")),
        lambda start, after: F.when(
            start.contains(":") & after.isNotNull(), F.xxhash64(start, F.substring_index(after, ":", -1))
        ),
    )
    whole = F.when(F.col("_plain") == "", F.array().cast("array<bigint>")).otherwise(F.array(F.xxhash64("_plain")))
    return (
        docs.withColumn("_plain", plain)
        .withColumn("_words", F.split(tied, " "))
        .withColumn("_found", F.sort_array(F.array_distinct(F.array_compact(chains))))
        .withColumn(signatures, F.when(F.size("_found") > 0, F.col("_found")).otherwise(whole))
        .drop("_plain", "_words", "_found")
    )


def likeness(a: Column, b: Column, least: float = 0.0) -> Column:
    """Jaccard likeness of two signature sets, or 0 where it cannot reach ``least``.

    The likeness is at most the shorter length over the longer, so sets of very different
    lengths are told apart without looking into them. Two empty sets are alike.
    """
    shorter, longer = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    common = F.size(F.array_intersect(a, b))
    return (
        F.when(longer == 0, F.lit(1.0))
        .when((shorter == 0) | (shorter / longer < least), F.lit(0.0))
        .otherwise(common / (F.size(a) + F.size(b) - common))
    )


def similar_documents(docs: DataFrame, least: float = SIMILAR) -> DataFrame:
    """All similar documents: ``doc_id``, the earlier ``similar_to`` and their ``likeness``.

    Documents with equal signatures are each paired with the first of them only, which
    stands for all of them in the other pairs. So copies give one row each, while different
    versions of a text are paired each with each. Rows without an id take no part.

    No pair of at least the likeness ``least`` is missed. Two such sets share one of their
    rarest signatures, once as many are left out as ``least`` asks to be common, less one.
    Their lengths differ by a factor of 1 / ``least`` at most, so they lie in the same or in
    neighbouring length partitions.
    """
    if not 0 < least <= 1:
        raise ValueError(f"least must be above 0 and at most 1, not {least}")
    slack = 1e-9  # rounding must not lose pairs that just reach the likeness
    own = with_signatures(docs.where("doc_id is not null"), "text", "own").select("doc_id", "own").checkpoint()
    sets = (
        own.groupBy("own")
        .agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("copies"))
        .select(F.monotonically_increasing_id().alias("set"), "own", "first", "copies")
        .checkpoint()
    )
    copies = (
        own.join(sets.where("copies > 1").select("own", "first"), "own")
        .where("doc_id <> first")
        .select("doc_id", F.col("first").alias("similar_to"), F.lit(1.0).alias("likeness"))
        .distinct()
    )
    single = sets.select("set", F.size("own").alias("length"), F.explode("own").alias("signature"))
    times = single.groupBy("signature").agg(F.count(F.lit(1)).alias("times"))
    looked_at = F.col("length") - F.ceil(F.col("length") * least - slack) + 1
    rare = (
        single.join(times, "signature")
        .groupBy("set", "length")
        .agg(F.sort_array(F.collect_list(F.struct("times", "signature"))).alias("ranked"))
        .select("set", "length", F.explode(F.slice("ranked", F.lit(1), looked_at.cast("int"))).alias("rare"))
        .where("rare.times > 1")
        .withColumn("part", F.floor(F.log("length") / (math.log(1 / least) + slack)))
        .select("set", "length", "part", "rare.signature")
    )
    longer = rare.select(F.col("set").alias("other"), F.col("length").alias("other_length"), "part", "signature")
    shorter = rare.withColumn("part", F.explode(F.array("part", F.col("part") + 1)))
    met = (
        shorter.join(longer, ["signature", "part"])
        .where(F.struct("length", "set") < F.struct("other_length", "other"))
        .where(F.col("length") >= F.col("other_length") * least - slack)
        .select("set", "other")
        .distinct()
    )
    others = sets.select(F.col("set").alias("other"), F.col("own").alias("other_own"), F.col("first").alias("other_first"))
    versions = (
        met.join(sets, "set")
        .join(others, "other")
        .withColumn("likeness", likeness(F.col("own"), F.col("other_own"), least))
        .where((F.col("likeness") >= least) & (F.col("first") != F.col("other_first")))
        .select(F.greatest("first", "other_first").alias("doc_id"), F.least("first", "other_first").alias("similar_to"), "likeness")
    )
    return copies.unionByName(versions)


def as_text(signatures: Column) -> Column:
    """A fingerprint as one string of 16 hexadecimal digits for each signature."""
    return F.array_join(F.transform(signatures, lambda x: F.lpad(F.hex(x), 16, "0")), "")


def in_ring(docs: DataFrame, block_docs: int = BLOCK_DOCS) -> tuple[DataFrame, WindowSpec]:
    """Documents in the order of falling ids, the last followed by the first.

    Ids are cut into ranges that are ordered apart, and each range gets the first document
    of the range after it as a last ``guest``. So texts are shuffled once, no task orders
    them all, and ``lead`` over the returned window reaches the next document of every row
    that is not a guest. Rows without an id come last; rows that repeat one are ordered by
    text. Returns ``doc_id``, ``text`` (null: empty) and the columns of the window.
    """
    low, high, count = docs.agg(F.min("doc_id"), F.max("doc_id"), F.count(F.lit(1))).first()
    low, high = low or 0, high or 0
    width = max(1, (high - low + 1) * block_docs // max(1, count))
    rows = (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .withColumn("place", F.coalesce("doc_id", F.lit(low - 1)))
        .withColumn("block", F.floor((F.col("place") - low) / width))
        .withColumn("guest", F.lit(False))
    )
    falling = Window.orderBy(F.desc("block"))
    before = F.coalesce(F.lag("block").over(falling), F.min("block").over(Window.partitionBy()))
    heads = rows.groupBy("block").agg(F.max("place").alias("place")).select("place", before.alias("host"))
    heads = F.broadcast(heads) if count // block_docs <= SENT_BLOCKS else heads
    repeated = Window.partitionBy("host").orderBy("text")
    guests = (
        rows.join(heads, "place")
        .withColumn("nth", F.row_number().over(repeated))
        .where("nth = 1")
        .select("doc_id", "text", "place", F.col("host").alias("block"), F.lit(True).alias("guest"))
    )
    return rows.unionByName(guests), Window.partitionBy("block").orderBy("guest", F.desc("place"), "text")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of its text with the second half replaced.

    The replacement comes from the start of the next document. Also says how alike the
    document's fingerprint is to that of the edited text and to that of the next document.
    """
    rows, order = in_ring(read_table(spark, tables_dir, "documents"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(
        F.substring("text", F.lit(1), F.col("n_chars") - half), F.substring("next_text", F.lit(1), half)
    )
    own = with_signatures(rows.withColumn("next_text", F.lead("text").over(order)), "text", "own")
    pairs = (
        own.withColumn("after", F.lead("own").over(order))
        .where(~F.col("guest"))
        .withColumn("n_chars", F.char_length("text"))
        .withColumn("edited", edited)
    )
    return with_signatures(pairs, "edited", "changed").select(
        "doc_id",
        F.col("n_chars").cast("long").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        as_text(F.col("own")).alias("fingerprint"),
        as_text(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        likeness(F.col("own"), F.col("after")).alias("near_next"),
    )
