"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1. An n-gram binds the vectors of its
three letters, each rotated by its place, by multiplication; a text bundles its n-grams by
addition; a language's prototype bundles the texts known to be in it. A document gets the
language whose prototype has the highest cosine with it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shaftwatch.llm.folds import held_out
from shaftwatch.tables import read_table

UNKNOWN = "und"
DIMENSIONS = 1024
SYMBOLS = 509
#: Cosine with a language that a long text needs to count as written in it. Pieces of known
#: texts resemble their language less the shorter they are, so the need grows with length; it
#: is 63 % of the full one at ``SETTLING_CHARS`` characters. At every length from 10 to 1,000
#: it lies below the scores of 95 % of such pieces.
LEAST_SCORE = 0.5
SETTLING_CHARS = 110
#: Letters and n-grams handled at once, which bounds the memory of a task.
CHUNK_CHARS = 500_000
CHUNK_GRAMS = 4096
#: N-grams whose cosines with the languages are kept between texts, at most.
REMEMBERED_GRAMS = 200_000
#: Characters and texts that teach a language at once.
TAUGHT_CHARS = 1_000_000
TAUGHT_TEXTS = 1024


@lru_cache(maxsize=1)
def _symbol_table() -> np.ndarray:
    """Symbol of every code point of the planes with letters: 0 for all but letters, which are folded."""
    table = np.zeros(1 << 18, np.int32)
    for point in range(1 << 18):
        letter = chr(point)
        if letter.isalpha():
            table[point] = 1 + ord(letter.lower()[0]) % SYMBOLS
    return table


class Profiler:
    """Turns texts into bundled n-gram vectors."""

    def __init__(self, dimensions: int = DIMENSIONS, seed: int = 7) -> None:
        self.table = _symbol_table()
        signs = np.random.default_rng(seed).integers(0, 2, (SYMBOLS + 1, dimensions), np.int8)
        letters = (2 * signs - 1).astype(np.int8)
        self.places = [np.roll(letters, shift, axis=1) for shift in (2, 1, 0)]

    def grams(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Distinct n-grams of the whole text and how often each occurs; none without letters."""
        points = np.frombuffer((text or "").encode("utf-32-le"), np.uint32)
        symbols = self.table[np.where(points < len(self.table), points, 0)]
        if not symbols.any():
            return np.zeros(0, np.int32), np.zeros(0, np.int64)
        symbols = np.concatenate([[0], symbols, [0]]).astype(np.int32)
        symbols = symbols[np.r_[True, (symbols[1:] != 0) | (symbols[:-1] != 0)]]
        size = np.int32(SYMBOLS + 1)
        return np.unique((symbols[:-2] * size + symbols[1:-1]) * size + symbols[2:], return_counts=True)

    def bound(self, grams: np.ndarray) -> np.ndarray:
        """The vectors of n-grams."""
        size = SYMBOLS + 1
        first, second, third = self.places
        return (first[grams // size**2] * second[grams // size % size] * third[grams % size]).astype(np.float32)

    def profiles(self, texts: list[str | None]) -> np.ndarray:
        """One bundled vector of length 1 for every text; zeros for texts without letters."""
        found = [self.grams(text) for text in texts]
        out = np.zeros((len(texts), self.places[0].shape[1]), np.float32)
        owner = np.repeat(np.arange(len(texts)), [len(grams) for grams, _ in found])
        every, column = np.unique(np.concatenate([g for g, _ in found]), return_inverse=True)
        counts = np.concatenate([c for _, c in found]).astype(np.float32)
        for start in range(0, len(every), CHUNK_GRAMS):
            here = (column >= start) & (column < start + CHUNK_GRAMS)
            some = every[start : start + CHUNK_GRAMS]
            weights = np.zeros((len(texts), len(some)), np.float32)
            weights[owner[here], column[here] - start] = counts[here]
            out += weights @ self.bound(some)
        return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)

    def bundle(self, texts: list[str | None]) -> np.ndarray:
        """The sum of the vectors of all texts, where each text weighs about the same.

        The vectors of n-grams are nearly orthogonal, so the length of a text's vector follows
        from its counts, and every n-gram is bound once for all texts.
        """
        found = [self.grams(text) for text in texts]
        every, column = np.unique(np.concatenate([g for g, _ in found]), return_inverse=True)
        weights = np.bincount(column, np.concatenate([c / max(np.linalg.norm(c), 1) for _, c in found]), len(every))
        out = np.zeros(self.places[0].shape[1])
        for start in range(0, len(every), CHUNK_GRAMS):
            out += weights[start : start + CHUNK_GRAMS].astype(np.float32) @ self.bound(every[start : start + CHUNK_GRAMS])
        return out


def chunks(texts: pd.Series, most: int = CHUNK_CHARS, texts_most: int = 256) -> Iterator[list[str | None]]:
    """The texts in order, in lists of about ``most`` characters and ``texts_most`` texts at most."""
    some: list[str | None] = []
    size = 0
    for text in texts:
        some.append(text)
        size += len(text or "")
        if size >= most or len(some) >= texts_most:
            yield some
            some, size = [], 0
    if some:
        yield some


@dataclass
class LanguageModel:
    """Language names and their prototypes, one row of length 1 each."""

    names: list[str]
    prototypes: np.ndarray

    def identify(self, profiler: Profiler, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and cosine (0 to 1) of every text; ``und`` and 0 without letters."""
        profiles = profiler.profiles(texts)
        if not self.names:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        cosines = profiles @ self.prototypes.T
        best = cosines.argmax(axis=1)
        names = [self.names[i] if known else UNKNOWN for i, known in zip(best, profiles.any(axis=1))]
        return names, np.clip(cosines[np.arange(len(texts)), best], 0, 1).astype(float)

    def namer(self, profiler: Profiler) -> Callable[[list[str | None]], list[str]]:
        """A function that gives the languages of texts as :meth:`identify` does, without cosines.

        Which language is nearest follows from how near each n-gram of the text is to every
        language, so the vectors of texts are not needed, and n-grams seen before cost little.
        """
        known, near = np.zeros(0, np.int32), np.zeros((0, len(self.names)), np.float32)

        def names(texts: list[str | None]) -> list[str]:
            nonlocal known, near
            found = [profiler.grams(text) for text in texts]
            sizes = np.array([len(grams) for grams, _ in found])
            some = np.flatnonzero(sizes)
            out = np.full(len(texts), UNKNOWN, object)
            if not self.names or not len(some):
                return out.tolist()
            grams, counts = (np.concatenate(own) for own in zip(*found))
            if len(known) > REMEMBERED_GRAMS:
                known, near = known[:0], near[:0]
            new = np.setdiff1d(grams, known)
            own = [profiler.bound(new[i : i + CHUNK_GRAMS]) @ self.prototypes.T for i in range(0, len(new), CHUNK_GRAMS)]
            known, near = np.concatenate([known, new]), np.concatenate([near, *own])
            order = np.argsort(known)
            known, near = known[order], near[order]
            weighed = near[np.searchsorted(known, grams)] * counts[:, None]
            totals = np.add.reduceat(weighed, (np.cumsum(sizes) - sizes)[some])
            out[some] = np.array(self.names, object)[totals.argmax(axis=1)]
            return out.tolist()

        return names


def fit(docs: DataFrame) -> LanguageModel:
    """Prototypes of all languages in ``lang``, from every text that is not held out.

    Executors bundle the texts of each language and Spark adds the bundles, so the driver gets
    one vector for each language.
    """

    def bundled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        profiler, totals = Profiler(), {}
        for batch in batches:
            for lang, rows in batch.groupby("lang"):
                for some in chunks(rows["text"], TAUGHT_CHARS, TAUGHT_TEXTS):
                    totals[lang] = totals.get(lang, 0) + profiler.bundle(some)
        if totals:
            yield pd.DataFrame({"lang": list(totals), "total": [total.tolist() for total in totals.values()]})

    taught = docs.where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & ~held_out("doc_id"))
    parts = taught.select("lang", "text").mapInPandas(bundled, "lang string, total array<double>")
    sums = parts.select("lang", F.posexplode("total").alias("place", "value")).groupBy("lang", "place").agg(F.sum("value").alias("value"))
    totals = {lang: own.sort_values("place")["value"].to_numpy() for lang, own in sums.toPandas().groupby("lang")}
    known = [(name, total / np.linalg.norm(total)) for name, total in sorted(totals.items()) if np.any(total)]
    return LanguageModel([name for name, _ in known], np.array([total for _, total in known], np.float32))


def identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every row of ``docs``.

    Texts are read whole. A text that is null or has no letters is ``und`` with score 0, as
    is every text when the model knows no language. Repeated rows are answered one by one.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        profiler = Profiler()
        for batch in batches:
            answers = [model.identify(profiler, some) for some in chunks(batch["text"])]
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"],
                    "lang_pred": [name for names, _ in answers for name in names],
                    "score": np.concatenate([scores for _, scores in answers]) if answers else [],
                }
            )

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, lang_pred string, score double")


def in_known_language(
    docs: DataFrame, model: LanguageModel, least: float = LEAST_SCORE, settling_chars: int = SETTLING_CHARS
) -> DataFrame:
    """The rows of ``docs`` that are running text in a known language, with all columns.

    Texts without letters go, and so do texts that resemble no language, such as one word
    over and over. The cosine they need rises smoothly from 0 to ``least`` with their length.
    """

    @F.pandas_udf("boolean")
    def known(texts: pd.Series) -> pd.Series:
        profiler, found = Profiler(), []
        for some in chunks(texts):
            names, scores = model.identify(profiler, some)
            needed = -least * np.expm1([-len(text or "") / settling_chars for text in some])
            found += [name != UNKNOWN and score >= need for name, score, need in zip(names, scores, needed)]
        return pd.Series(found, dtype=bool)

    return docs.where(known("text"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learnt from the documents that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    return identified(docs, fit(docs)).select(
        "doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score"
    )
