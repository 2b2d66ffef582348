"""Alignment of two tokenizers over the same texts.

A byte-level vocabulary (A) and a vocabulary of pieces with byte fallback (B) cut the same
bytes differently. Both libraries report where each token lies in the text; these spans
are exact except where a character is split over several tokens, and there the tokens' own
bytes give the place. Wherever both cut, a group of A tokens stands for a group of B tokens;
wherever two tokens overlap, they are linked. How often two ids are linked in the whole
corpus tells which tokens correspond, such as when a model moves to the other vocabulary.

Neither tokenizer joins anything across a space that follows a visible character, so texts
are cut there and a piece that many texts share is aligned once per task.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shaftwatch.llm.bpe import byte_letters
from shaftwatch.llm.language import chunks
from shaftwatch.session import fresh_dir
from shaftwatch.tables import read_table

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
#: Pieces of text after which a task forgets those it met longest ago.
REMEMBERED_PIECES = 160_000
#: Pieces that are tokenised in one go; both libraries are fastest on texts of a few kilobytes.
LEARNT_TOGETHER = 400
#: Letters of the texts that are aligned together.
CHUNK_CHARS = 1_000_000
#: Pairs of ids whose counts are sent to every task at once, 16 bytes each.
SENT_PAIRS = 2_000_000
#: Rows whose links are looked up together, which bounds the memory of a task.
SUMMED_ROWS = 500

_BYTE_PIECE = re.compile("<0x([0-9A-F]{2})>")
#: A space that follows a visible character and does not end the text.
_CUT = re.compile(r"(?<=\S) (?!\Z)")


def _pairs(spans: list[tuple[int, int]]) -> np.ndarray:
    return np.fromiter(chain.from_iterable(spans), np.int64, 2 * len(spans)).reshape(-1, 2)


def _ends(spans: np.ndarray, exact: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Byte offsets at which tokens end: where ``exact`` those of ``spans``, and counted on
    from the last exact one by the tokens' own ``lengths`` elsewhere."""
    counted = np.cumsum(lengths)
    anchor = np.maximum.accumulate(np.where(exact, np.arange(len(exact)), -1))
    return counted + np.where(anchor < 0, 0, spans[anchor] - counted[anchor])


class Aligner:
    """Aligns whole texts; remembers the pieces of text that it has met."""

    def __init__(self, byte_path: str, piece_path: str) -> None:
        self.bytewise = Tokenizer.from_file(byte_path)
        self.bytewise.encode_special_tokens = True
        self.piecewise = SentencePieceProcessor(model_file=piece_path)
        values = {letter: byte for byte, letter in enumerate(byte_letters())}
        entries = [self.bytewise.id_to_token(i) or "" for i in range(self.bytewise.get_vocab_size())]
        #: Bytes of every id, special tokens (which no text gets) included.
        self.a_bytes = [bytes(values.get(c, 0x20) for c in entry) for entry in entries]
        pieces = [self.piecewise.id_to_piece(i) for i in range(self.piecewise.get_piece_size())]
        coded = [_BYTE_PIECE.fullmatch(piece) for piece in pieces]
        self.b_bytes = [
            bytes([int(code[1], 16)]) if code else piece.replace("▁", " ").encode() for piece, code in zip(pieces, coded)
        ]
        if len(entries) * len(pieces) >= 1 << 31:
            raise ValueError("pairs of ids of these vocabularies do not fit 32 bits")
        #: Pieces of text can be handled one by one if no vocabulary entry spans a cut.
        self.separable = not any("▁" in piece.lstrip("▁") for piece in pieces)
        self.a_lengths = np.array([len(x) for x in self.a_bytes])
        self.b_lengths = np.array([len(x) for x in self.b_bytes])
        marks = [[f"{i}{end}".encode() for end in ends] for n, ends in ((len(entries), ",|"), (len(pieces), ",;")) for i in range(n)]
        #: Every id as text with what follows it: A ids with "," and "|", then B ids with "," and ";".
        self.marks = np.array(marks, object).ravel()
        self.known: dict[str, tuple[int, bytes, bytes] | None] = {}
        self.older: dict[str, tuple[int, bytes, bytes] | None] = {}

    def _tokens(self, text: str, data: bytes) -> tuple[np.ndarray, ...] | None:
        """A ids, their ends in ``data``, B ids and their ends; None if a vocabulary changes the text.

        ``data`` is a space and the text, in UTF-8.
        """
        coded = self.bytewise.encode(f" {text}", add_special_tokens=False)
        a, spans = np.array(coded.ids, np.int64), _pairs(coded.offsets)
        pieces = self.piecewise.encode(text, return_type="offset_mapping", return_bytes=True, num_threads=1)
        b, b_spans = np.array(pieces["ids"], np.int64), _pairs(pieces["offsets"])
        if b"".join(map(self.a_bytes.__getitem__, a)) != data or b"".join(map(self.b_bytes.__getitem__, b)) != data:
            return None
        if len(data) > len(text) + 1:
            points = np.frombuffer(data, np.uint8)
            starts = np.append(np.flatnonzero((points & 0xC0) != 0x80), len(data))
            a_spans = starts[spans[:, 1]]
        else:
            a_spans = spans[:, 1]
        whole = np.append(spans[1:, 0] >= spans[:-1, 1], True)
        a_ends = _ends(a_spans, whole, self.a_lengths[a])
        b_ends = _ends(b_spans[:, 1] + 1, b_spans[:, 1] > b_spans[:, 0], self.b_lengths[b])
        return a, a_ends, b, b_ends

    def _learn(self, pieces: list[str]) -> None:
        """Align pieces of text that can stand side by side, all in one go."""
        text = " ".join(pieces)
        data = f" {text}".encode()
        tokens = self._tokens(text, data)
        if tokens is None:
            if len(pieces) == 1:
                self.known[pieces[0]] = None
            else:  # find the piece that a vocabulary changes
                for half in (pieces[: len(pieces) // 2], pieces[len(pieces) // 2 :]):
                    self._learn(half)
            return
        a, a_ends, b, b_ends = tokens
        cuts = np.union1d(a_ends, b_ends)
        at_a, at_b = np.searchsorted(a_ends, cuts), np.searchsorted(b_ends, cuts)
        links = (a[at_a] * len(self.b_bytes) + b[at_b]).astype("<i4")
        common = np.intersect1d(a_ends, b_ends, assume_unique=True)
        a_group, b_group = np.searchsorted(common, a_ends), np.searchsorted(common, b_ends)
        a_closes, b_closes = common[a_group] == a_ends, common[b_group] == b_ends
        order = np.argsort(np.r_[2 * a_group, 2 * b_group + 1], kind="stable")
        marks = np.r_[2 * a + a_closes, 2 * (len(self.a_bytes) + b) + b_closes][order]
        shown = self.marks[marks].tolist()
        ends = np.cumsum([1 + len(piece.encode()) for piece in pieces])
        a_stops, b_stops, link_stops = (np.searchsorted(x, ends, "right").tolist() for x in (a_ends, b_ends, cuts))
        packed, last_a, last_b, last_link = links.tobytes(), 0, 0, 0
        for piece, a_stop, b_stop, link in zip(pieces, a_stops, b_stops, link_stops):
            groups = b"".join(shown[last_a + last_b : a_stop + b_stop])
            sizes = (a_stop - last_a) + ((b_stop - last_b) << 32)
            self.known[piece] = (sizes, groups, packed[4 * last_link : 4 * link])
            last_a, last_b, last_link = a_stop, b_stop, link

    def align(self, texts: list[str | None]) -> list[tuple[int, int, bytes, bytes]]:
        """Of every text: numbers of A and B tokens, its groups as text, and its links.

        A group is written ``a1,a2|b1;``. A link is ``a * (size of B) + b``, 4 bytes each. A
        text that a vocabulary changes, and an empty one, has no tokens.
        """
        split = [(_CUT.split(text) if self.separable else [text]) if text else [] for text in texts]
        if len(self.known) > REMEMBERED_PIECES:
            self.known, self.older = {}, self.known
        new = set().union(*split).difference(self.known)
        again = new.intersection(self.older)
        self.known |= {piece: self.older[piece] for piece in again}
        new -= again
        ending = {piece for piece in new if not piece or piece[-1].isspace()}  # their last space could join the next one
        for piece in ending:
            self._learn([piece])
        others = sorted(new - ending)
        for start in range(0, len(others), LEARNT_TOGETHER):
            self._learn(others[start : start + LEARNT_TOGETHER])
        found = []
        for pieces in split:
            parts = [self.known[piece] for piece in pieces]
            if not parts or None in parts:
                found.append((0, 0, b"", b""))
                continue
            sizes, groups, links = zip(*parts)
            total = sum(sizes)
            found.append((total & 0xFFFFFFFF, total >> 32, b"".join(groups), b"".join(links)))
        return found


def aligned(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """How the tokens of both vocabularies correspond in every text.

    Returns a row for each row of ``docs``: ``doc_id``, ``n_a``, ``n_b`` (tokens), ``groups``
    (``a1,a2|b1;a3|b2,b3``: ids between places where both cut) and ``links`` (array of
    ``a * (size of B) + b``, one for every overlap of two tokens). Null and empty texts, and
    texts that a vocabulary does not keep as they are, have no tokens. The vocabularies, whose
    size does not depend on the corpus, are sent to every task once.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Aligner(byte_path, piece_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = shared.value  # the worker's later tasks go on with the pieces it has met
        for batch in batches:
            start = 0
            for some in chunks((x.as_py() for x in batch["text"]), CHUNK_CHARS, 4096):
                n_a, n_b, groups, links = zip(*aligner.align(some))
                stops = np.cumsum([0, *(len(x) // 4 for x in links)]).astype(np.int32)
                pairs = pa.array(np.frombuffer(b"".join(links), "<i4"), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].slice(start, len(some)),
                        pa.array(n_a, pa.int64()),
                        pa.array(n_b, pa.int64()),
                        pa.array([x[:-1].decode() for x in groups], pa.string()),
                        pa.ListArray.from_arrays(pa.array(stops), pairs),
                    ],
                    ["doc_id", "n_a", "n_b", "groups", "links"],
                )
                start += len(some)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(run, "doc_id long, n_a long, n_b long, groups string, links array<int>")


def pair_counts(links: DataFrame, b_size: int) -> DataFrame:
    """Links of every pair of ids in the whole corpus, and whether no A id is linked more often
    with the pair's B id: ``pair``, ``links``, ``best``."""
    counts = links.select(F.explode("links").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("links"))
    b_id = (F.col("pair") % b_size).alias("b_id")
    most = counts.groupBy(b_id).agg(F.max("links").alias("_most"))
    return counts.join(most, F.col("pair") % b_size == F.col("b_id")).select(
        "pair", "links", (F.col("links") == F.col("_most")).alias("best")
    )


def with_pair_sums(rows: DataFrame, counts: DataFrame, sent_pairs: int = SENT_PAIRS) -> DataFrame:
    """``rows`` with ``count_sum`` (corpus-wide counts summed over a row's ``links``) and
    ``n_best`` (its links that are the most frequent of their B id) instead of ``links``.

    ``rows`` have a unique ``row``. The vocabularies bound the number of pairs; their counts go to
    the tasks in slices of about ``sent_pairs``, each of which reads the links once.
    """
    sc = rows.sparkSession.sparkContext
    slices = 1 + counts.count() // sent_pairs
    schema = "row long, count_sum long, n_best long"

    def summed(part: int) -> DataFrame:
        own = counts.where(F.pmod(F.xxhash64("pair"), F.lit(slices)) == part).orderBy("pair").toPandas()
        shared = sc.broadcast((own["pair"].to_numpy(np.int32), own["links"].to_numpy(np.int64), own["best"].to_numpy(bool)))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            pairs, links, best = shared.value
            for batch in (whole.slice(i, SUMMED_ROWS) for whole in batches for i in range(0, len(whole), SUMMED_ROWS)):
                lists = batch["links"]
                flat = lists.flatten().to_numpy()
                stops = np.cumsum(np.r_[0, lists.value_lengths().to_numpy()])
                at = np.minimum(np.searchsorted(pairs, flat), max(len(pairs) - 1, 0))
                known = pairs[at] == flat if len(pairs) else np.zeros(len(flat), bool)
                at = at[known]
                sums = []
                for values in (links, best):
                    own_values = np.zeros(len(flat), np.int64)
                    own_values[known] = values[at]
                    running = np.r_[0, np.cumsum(own_values)]
                    sums.append(pa.array(running[stops[1:]] - running[stops[:-1]]))
                yield pa.RecordBatch.from_arrays([batch["row"], *sums], ["row", "count_sum", "n_best"])

        return rows.select("row", "links").mapInArrow(run, schema)

    parts = summed(0)
    for part in range(1, slices):
        parts = parts.union(summed(part))
    sums = parts.groupBy("row").agg(F.sum("count_sum").alias("count_sum"), F.sum("n_best").alias("n_best"))
    return rows.drop("links").join(sums, "row").drop("row")


def document_alignment(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How two public vocabularies correspond in every document.

    ``tokenizer_dir`` holds the vocabulary files; it defaults to ``TOKENIZER_DIR``. Texts are
    tokenised once; their links are written below the checkpoint folder and counted there.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    byte_path, piece_path = (os.path.join(folder, name) for name in (BYTE_VOCABULARY, PIECE_VOCABULARY))
    found = aligned(read_table(spark, tables_dir, "documents"), byte_path, piece_path)
    path = fresh_dir(spark, "token-links")
    found.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        "n_a",
        "n_b",
        F.when(F.col("n_a") > 0, F.size(F.split("groups", ";"))).otherwise(0).cast("long").alias("n_groups"),
        F.size("links").cast("long").alias("n_links"),
        F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256"),
        "links",
    ).write.parquet(path)
    rows = spark.read.parquet(path)
    b_size = SentencePieceProcessor(model_file=piece_path).get_piece_size()
    counted = fresh_dir(spark, "token-pairs")
    pair_counts(rows, b_size).write.parquet(counted)
    return with_pair_sums(rows, spark.read.parquet(counted)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
