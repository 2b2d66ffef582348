"""Which labelled documents a model may learn from."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FOLDS = 5


def held_out(doc_id: Column | str) -> Column:
    """True for the fifth of the documents that no model learns from (by CRC-32 of the id).

    A null id is never held out and never learnt from.
    """
    fold = F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % FOLDS
    return F.coalesce(fold == 0, F.lit(False))


def fold(doc_id: str, parts: int) -> Column:
    """In which of ``parts`` equal parts of the documents that are not held out one falls."""
    return F.floor(F.crc32(F.col(doc_id).cast("string")) / FOLDS) % parts
