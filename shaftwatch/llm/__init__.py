"""Preparing text corpora for training language models.

The free text that collects around machines (notes, manuals, tickets, crawled pages) is
identified by language, freed of copies, personal data and toxic passages, mixed, sharded
and tokenised here. Every operator takes and returns DataFrames; the corpus tables are
``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, toxic) and ``embeddings``
(vec_id, embedding).
"""
