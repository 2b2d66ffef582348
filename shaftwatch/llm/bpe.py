"""Byte-pair encoding and decoding with a public vocabulary.

In a byte-pair encoding the last token of a word's prefix depends on nothing after it: it
is the one token that ends there and stands next to the prefix's remainder without a merge
across the seam. Distinct words are therefore put into a trie, and one depth-first walk
passes the last tokens down, so a prefix that many words share is encoded once. A word's
tokens are read backwards from its end.
"""

from __future__ import annotations

import gc
import json
import os
import re
import sys
import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shaftwatch.llm.language import chunks
from shaftwatch.tables import read_table

VOCABULARY = "word_bpe_49k.json"
WORD_END = "</w>"
#: Distinct words, and pairs of tokens, after which a task forgets those it met longest ago.
REMEMBERED_WORDS = 100_000
REMEMBERED_PAIRS = 500_000
#: Letters of the texts whose new words share one trie.
CHUNK_CHARS = 1_000_000

#: From here on, Unicode still gains letters.
_LATER = re.compile("[\u0370-\U0010ffff]")


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(byte if byte in plain else next(others)) for byte in range(256)]


def _word_pattern(last_point: int) -> str:
    """Runs of letters, contractions, single digits and runs of other signs.

    Letters and digits are those of Python's Unicode tables.
    The pattern is for texts without code points above ``last_point``: the fewer it has to
    tell apart, the faster it is.
    """
    spans: dict[str, list[list[int]]] = {"L": [], "N": [], "Z": [[9, 13], [0x85, 0x85]]}
    for point in range(last_point + 1):
        ranges = spans.get(unicodedata.category(chr(point))[0])
        if ranges is None:
            continue
        if ranges and ranges[-1][1] == point - 1:
            ranges[-1][1] = point
        else:
            ranges.append([point, point])
    letter, digit, space = ("".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in spans[kind]) for kind in "LNZ")
    return f"[{letter}]+|'(?:s|t|re|ve|m|ll|d)|[{digit}]|[^{space}{letter}{digit}]+"


class Vocabulary:
    """Tokens and merges of a word-end byte-pair vocabulary, as read from its JSON file."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        library = Tokenizer.from_file(path)
        self.normalizer, self.splitter = library.normalizer, library.pre_tokenizer
        model = content["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.special: dict[str, int] = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.tokens = [""] * (1 + max([*self.ids.values(), *self.special.values()]))
        for token, number in [*self.ids.items(), *self.special.items()]:
            self.tokens[number] = token
        self.ranks: dict[tuple[int, int], int] = {}
        self.halves: dict[int, tuple[int, int, int]] = {}
        for rank, (left, right) in enumerate(model["merges"]):
            pair = (self.ids[left], self.ids[right])
            self.ranks.setdefault(pair, rank)
            self.halves.setdefault(self.ids[left + right], (*pair, rank))
        self.longest = max(len(token.removesuffix(WORD_END)) for token in self.ids)


class Encoder:
    """Encodes and decodes whole texts; remembers the words that it has met."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.letters = byte_letters()
        self.patterns = [re.compile(_word_pattern(last)) for last in (0x7F, 0xFFFF, sys.maxunicode)]
        self.specials = re.compile("(" + "|".join(map(re.escape, vocabulary.special)) + ")")
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.edges: dict[tuple[int, bool], list[tuple[int, float]]] = {}
        self.fits: dict[tuple[int, int], bool] = {}

    def _edge(self, token: int, right: bool) -> list[tuple[int, float]]:
        """Tokens that stand at one end of ``token`` while it is merged, each with the rank that ends it."""
        found = self.edges.get((token, right))
        if found is None:
            found, inner, until = [], token, float("inf")
            while True:
                found.append((inner, until))
                if inner not in self.vocabulary.halves:
                    break
                *halves, until = self.vocabulary.halves[inner]
                inner = halves[right]
            self.edges[token, right] = found
        return found

    def _side_by_side(self, left: int, right: int) -> bool:
        """Whether the two tokens stay apart: no merge across their seam comes before their own."""
        fits = self.fits.get((left, right))
        if fits is None:
            ranks, fits = self.vocabulary.ranks, True
            for a, a_until in self._edge(left, True):
                for b, b_until in self._edge(right, False):
                    rank = ranks.get((a, b))
                    if rank is not None and rank < a_until and rank <= b_until:
                        fits = False
            self.fits[left, right] = fits
        return fits

    def _last_token(self, depth: int, near: str, last: list[tuple[int, int]], end: str) -> tuple[int, int]:
        """The token that ends a prefix of ``depth`` letters, and its length.

        ``near`` is the end of the prefix, as long as the longest token; ``last`` has the
        last token of every shorter prefix.
        """
        ids, fits = self.vocabulary.ids, self.fits
        for length in range(1, len(near) + 1):
            token = ids.get(near[-length:] + end)
            if token is None:
                continue
            if length == depth:
                return token, length
            pair = (last[depth - length][0], token)
            if fits[pair] if pair in fits else self._side_by_side(*pair):
                return token, length
        raise ValueError(f"the vocabulary lacks a token for {near[-1:] + end!r}")

    def learn(self, words: set[str]) -> None:
        """Encode new words in one walk over the trie of their bytes."""
        trie: dict = {}
        for word in words:
            node = trie
            for byte in word.encode():
                child = node.get(byte)
                if child is None:
                    child = node[byte] = {}
                node = child
            node[WORD_END] = word
        longest, letters = self.vocabulary.longest, self.letters
        last: list[tuple[int, int]] = []
        ahead = [(0, "", trie)]
        while ahead:
            depth, near, node = ahead.pop()
            del last[depth:]
            word = node.pop(WORD_END, None)
            if word is not None:
                token, length = self._last_token(depth, near, last, WORD_END)
                found, place = [token], depth - length
                while place:
                    token, length = last[place]
                    found.append(token)
                    place -= length
                self.known[word] = np.array(found[::-1], "<u4").tobytes()
            if node:
                last.append(self._last_token(depth, near, last, "") if depth else (-1, 0))
                for byte, child in node.items():
                    ahead.append((depth + 1, (near + letters[byte])[-longest:], child))

    def _words(self, text: str | None) -> list[str]:
        """The text's words and special tokens in order, normalised."""
        found = []
        for part in self.specials.split(text or ""):
            if part in self.vocabulary.special:
                found.append(part)
                continue
            if any(unicodedata.category(letter) == "Cn" for letter in set(_LATER.findall(part))):
                # Python's tables lack these letters, so the tokenizers library splits the text.
                part = self.vocabulary.normalizer.normalize_str(part)
                found.extend(part[start:end] for _, (start, end) in self.vocabulary.splitter.pre_tokenize_str(part))
                continue
            if not part.isascii():  # the capital sigma has one lower form here, at word ends too
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ")
            part = part.lower()
            wide = 0 if part.isascii() else 1 + (len(part.encode("utf-16-le")) > 2 * len(part))
            found.extend(self.patterns[wide].findall(part))
        return found

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Token ids of whole texts, each as little-endian unsigned 32-bit integers."""
        split = [self._words(text) for text in texts]
        words = set().union(*split).difference(self.vocabulary.special)
        if len(self.known) > REMEMBERED_WORDS:
            self.known, self.older = {}, self.known
        if len(self.fits) > REMEMBERED_PAIRS:
            self.fits = {}
        new = words.difference(self.known)
        again = new.intersection(self.older)
        self.known |= {word: self.older[word] for word in again}
        new -= again
        collecting = gc.isenabled()
        gc.disable()  # a trie has no cycles, and looking for them takes as long as the walk
        try:
            self.learn(new)
        finally:
            if collecting:
                gc.enable()
        self.known |= {word: np.array([i], "<u4").tobytes() for word, i in self.vocabulary.special.items()}
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def decode(self, ids: bytes) -> str:
        """The tokens of the ids, separated by spaces, special ones included."""
        return " ".join(map(self.vocabulary.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def tokenized(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Every document's token ids and the text that they decode to.

    Returns ``doc_id``, ``ids`` (binary: little-endian unsigned 32-bit integers) and
    ``decoded``, a row for each row of ``docs``. Null and empty texts have no tokens.
    The vocabulary, whose size does not depend on the corpus, is sent to every task once.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Encoder(Vocabulary(vocabulary_path)))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = shared.value  # the worker's later tasks go on with the words it has met
        for batch in batches:
            start = 0
            for some in chunks(batch["text"], CHUNK_CHARS, 4096):
                ids = encoder.encode(some)
                owners = batch["doc_id"].iloc[start : start + len(some)]
                start += len(some)
                yield pd.DataFrame({"doc_id": owners, "ids": ids, "decoded": [encoder.decode(x) for x in ids]})

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, ids binary, decoded string")


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document and digests of its ids and its decoded text.

    ``tokenizer_dir`` holds the vocabulary file; it defaults to ``TOKENIZER_DIR``.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    found = tokenized(read_table(spark, tables_dir, "documents"), path)
    return found.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
