"""From raw documents to token ids: the corpus pipeline.

``STAGES`` lists the steps in order. Each takes the session, the documents that the step
before it kept, and the folder of the tables; all but the last return documents with the
same columns. ``run`` writes every step's result below the checkpoint folder and reads it
again for the next one, so a lost executor never costs more than the step at hand.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shaftwatch.llm import bpe, language, mixing, personal_data, simhash
from shaftwatch.session import fresh_dir
from shaftwatch.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop what is not running text in a language that the corpus teaches."""
    return language.in_known_language(docs, language.fit(docs))


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of every group of near copies."""
    return simhash.without_near_duplicates(docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace addresses, card and phone numbers by their kind."""
    return personal_data.redacted(docs, personal_data.fit(docs)).withColumn("n_chars", F.char_length("text").cast("long"))


def to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take every source's documents as often as its share of the mix asks for."""
    return mixing.mixture(docs)


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode every document with the vocabulary in ``TOKENIZER_DIR``."""
    return bpe.tokenized(docs, os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY)).select("doc_id", "ids")


STAGES = [
    ("language", known_languages),
    ("near duplicates", one_of_each),
    ("personal data", without_personal_data),
    ("mix", to_weights),
    ("tokens", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; the token ids of the documents that are left."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
