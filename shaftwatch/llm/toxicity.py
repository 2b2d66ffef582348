"""Toxicity of texts by a small convolutional network, trained where the texts are.

A word's embedding is the mean of the hashed vectors of the word and its beginnings, so
that inflected and new forms of a known word are recognised. Filters of several widths
slide over the embeddings, each keeps its strongest response anywhere in the text, and a
logistic layer weighs the responses. One threshold per language turns the network's output
into a score whose cut is 0.5; the language is read from the text itself.

The network learns from every labelled text: each task takes the steps of its own texts, and
after every pass the weights are averaged over the tasks that changed them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shaftwatch.llm.folds import fold, held_out
from shaftwatch.llm.language import LanguageModel, Profiler, chunks
from shaftwatch.llm.language import fit as fit_languages
from shaftwatch.session import fresh_dir
from shaftwatch.tables import read_table

BUCKETS = 1 << 15
WIDTH = 16
FILTER_WIDTHS = (1, 2, 3)
FILTERS = 8
BEGINNINGS = (3, 4, 5, 6)
#: Most passes over the labelled texts, and how many of these one task learns from, about.
EPOCHS = 5
PART_TEXTS = 4096
#: Passes end when one lowers the loss by less.
LEAST_GAIN = 0.05
#: One in so many labelled texts is kept apart to choose the best pass and the thresholds.
APART = 4
#: Margins are counted in steps of this size when thresholds are set.
MARGIN_STEP = 0.01
RATE = 0.03
#: Texts' worth of doubt about how telling a word is.
CAUTION = 2
#: Bytes from which a word is hashed by itself.
LONG_WORD = 64
TEXTS_AT_ONCE = 256

_WORD = re.compile(r"[^\W\d_]+")
#: What each value of the last byte does to a CRC-32 sum.
_STEPS = np.array([crc32(bytes([255 ^ i])) ^ 0xFF000000 for i in range(256)], np.uint32)


@lru_cache(maxsize=1)
def _word_points() -> np.ndarray:
    """Which code points of the planes with letters belong to words."""
    table = np.zeros(1 << 18, bool)
    for run in _WORD.finditer("".join(map(chr, range(len(table))))):
        table[run.start() : run.end()] = True
    return table


def _fed(sums: np.ndarray, octets: np.ndarray | int) -> np.ndarray:
    """Unfinished CRC-32 sums after one more byte each."""
    return _STEPS[(sums ^ octets) & 255] ^ (sums >> 8)


def hashed_words(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hashed parts of every word of ``texts`` in order, keys that tell words apart, and how
    many words each text has.

    The parts are the CRC-32 of the word with a full stop and of its beginnings, for all words
    at once: byte by byte, where column ``n`` of ``sums`` keeps the sum of the first ``n`` letters.
    """
    table, most = _word_points(), BEGINNINGS[-1] + 1
    lowered = [(text or "").lower() + "\n" for text in texts]
    points = np.frombuffer("".join(lowered).encode("utf-32-le"), np.uint32)
    points = np.where(table[np.minimum(points, len(table) - 1)], points, np.uint32(ord(" ")))
    points[np.cumsum([len(text) for text in lowered]) - 1] = ord("\n")
    octets = np.frombuffer(points.tobytes().decode("utf-32-le").encode(), np.uint8)
    edges = np.flatnonzero(np.diff(octets > ord(" "), prepend=False))
    starts, sizes = edges[::2], edges[1::2] - edges[::2]
    counts = np.diff(np.searchsorted(starts, np.flatnonzero(octets == ord("\n"))), prepend=0)

    now, letters = np.full(len(starts), 0xFFFFFFFF, np.uint32), np.zeros(len(starts), np.int64)
    sums, left = np.zeros((len(starts), most + 1), np.uint32), np.arange(len(starts))
    for i in range(min(sizes.max(initial=0), LONG_WORD)):
        left = left[sizes[left] > i]
        octet = octets[starts[left] + i]
        now[left] = _fed(now[left], octet)
        letters[left] += octet & 0xC0 != 0x80
        sums[left, np.minimum(letters[left], most)] = now[left]
    whole = ~_fed(now, ord("."))
    for i in np.flatnonzero(sizes > LONG_WORD):
        whole[i] = crc32(octets[starts[i] : starts[i] + sizes[i]].tobytes() + b".")
    begun = [~sums[np.arange(len(sums)), np.minimum(letters, n)] for n in BEGINNINGS]
    parts = np.stack([whole, *begun], axis=1) % BUCKETS
    return parts.astype(np.int32), whole.astype(np.uint64) << 32 | begun[-1], counts


@dataclass
class Network:
    """Embeddings, one filter bank per width, the output layer and its language thresholds."""

    embeddings: np.ndarray
    filters: list[np.ndarray]
    output: np.ndarray
    bias: float
    thresholds: dict[str, float]

    def vectors(self, parts: np.ndarray) -> np.ndarray:
        """Embeddings of words with these parts."""
        return sum(self.embeddings.take(part, axis=0) for part in parts.T) / np.float32(parts.shape[1])

    def answers(self, parts: np.ndarray) -> np.ndarray:
        """What every column of every filter, wider ones last, answers to words with these parts."""
        return self.vectors(parts) @ np.concatenate([column for bank in self.filters for column in bank], axis=1)

    def responses(self, answers: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Strongest response of every filter in a text, and where each was found.

        ``words`` are rows of ``answers``. A text shorter than a filter gives it no response.
        """
        best, places, start, each = [], [], 0, answers[words]
        for bank in self.filters:
            width, count = len(bank), len(words) - len(bank) + 1
            if count < 1:
                best.append(np.zeros(FILTERS, np.float32))
                places.append(np.full(FILTERS, -1))
            else:
                sums = each[:count, start : start + FILTERS]
                for i in range(1, width):
                    sums = sums + each[i : i + count, start + i * FILTERS : start + (i + 1) * FILTERS]
                at = sums.argmax(axis=0)
                best.append(sums[at, np.arange(FILTERS)])
                places.append(at)
            start += width * FILTERS
        return np.concatenate(best), places

    def margins(self, vectors: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The output for every text, before its threshold.

        ``vectors`` are those of the words of all texts, one text after the other, and
        ``lengths`` the number of words of each. Only responses above 0 count, so places where
        a filter would reach into the next text answer 0.
        """
        ends, some = np.cumsum(lengths), np.flatnonzero(lengths)
        best = np.zeros((len(lengths), len(self.filters), FILTERS), np.float32)
        for i, bank in enumerate(self.filters):
            sums = vectors @ bank[0]
            for j in range(1, len(bank)):
                sums[:-j] += vectors[j:] @ bank[j]
            for j in range(1, len(bank)):
                sums[ends[lengths >= j] - j] = 0
            best[some, i] = np.maximum.reduceat(sums, (ends - lengths)[some])
        return np.maximum(best, 0).reshape(len(lengths), -1) @ self.output + self.bias


#: Where the bias stands among the weights: after the embeddings, the filters and the output.
BIAS = BUCKETS * WIDTH + sum(FILTER_WIDTHS) * WIDTH * FILTERS + FILTERS * len(FILTER_WIDTHS)


def _network(weights: np.ndarray) -> Network:
    """A network whose arrays are views of ``weights``, rows of ``WIDTH`` numbers: embeddings first."""
    flat, start = weights.reshape(-1), BUCKETS * WIDTH
    filters = []
    for width in FILTER_WIDTHS:
        size = width * WIDTH * FILTERS
        filters.append(flat[start : start + size].reshape(width, WIDTH, FILTERS))
        start += size
    return Network(weights[:BUCKETS], filters, flat[start:BIAS], float(flat[BIAS]), {})


def _first_weights(telling: np.ndarray, seed: int = 11) -> np.ndarray:
    """Weights before the first pass.

    The first number of an embedding starts as how telling the word's parts are, and the first
    filter reads it, so that a few examples are enough to begin with.
    """
    weights = np.random.default_rng(seed).normal(0, 0.1, (BIAS // WIDTH + 1, WIDTH)).astype(np.float32)
    net = _network(weights)
    net.embeddings[:, 0] = telling
    net.filters[0][0, :, 0] = np.eye(WIDTH)[0]
    net.output[:] = 0.1
    net.output[0] = 1
    weights.reshape(-1)[BIAS] = -1
    return weights


def _teach(net: Network, seen: Network, parts: np.ndarray, words: np.ndarray, label: int, weight: float) -> None:
    """One stochastic step with per-weight rates; only the places that won the pooling learn."""

    def step(weights: np.ndarray, past: np.ndarray, slope: np.ndarray, at=slice(None)) -> None:
        past[at] += slope**2
        weights[at] -= RATE * slope / np.sqrt(past[at])

    found, places = net.responses(net.answers(parts), words)
    error = 1 / (1 + np.exp(-np.clip(np.maximum(found, 0) @ net.output + net.bias, -30, 30))) - label
    if abs(error) < 0.02:
        return
    error *= weight
    slopes = np.where(found > 0, error * net.output, 0).astype(np.float32)
    step(net.output, seen.output, error * np.maximum(found, 0))
    net.bias -= 0.01 * error
    changed, to_words = [], []
    for bank, (weights, past, at) in enumerate(zip(net.filters, seen.filters, places)):
        some = slopes[bank * FILTERS : (bank + 1) * FILTERS]
        if some.any():
            won = words[at + np.arange(len(weights))[:, None]]
            changed.append(won.ravel())
            to_words.append((some[:, None] * weights.transpose(0, 2, 1)).reshape(-1, WIDTH))
            step(weights, past, net.embeddings[parts[won]].mean(axis=2).transpose(0, 2, 1) * some)
    if changed:
        rows, place = np.unique(parts[np.concatenate(changed)], return_inverse=True)
        shares = np.zeros((len(rows), len(place.ravel()) // parts.shape[1]), np.float32)
        np.add.at(shares, (place.reshape(-1, parts.shape[1]), np.arange(shares.shape[1])[:, None]), 1)
        step(net.embeddings, seen.embeddings, shares @ np.concatenate(to_words), rows)


def _texts(batch: pd.DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Parts of the distinct words, words as rows of these, and label of every text."""
    for parts, words, label in zip(batch["parts"], batch["words"], batch["toxic"]):
        yield parts.reshape(-1, 1 + len(BEGINNINGS)), words, label


def _counts(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """How many texts there are, and how many hold each hashed part: by ``apart``, then label."""
    of, held = np.zeros((2, 2), np.int64), np.zeros((2, 2, BUCKETS))
    kinds = rows.withColumn("apart", F.col("apart").cast("int"))
    for row in kinds.groupBy("apart", "toxic").count().collect():
        of[row["apart"], row["toxic"]] = row["count"]
    parts = kinds.select("apart", "toxic", F.explode(F.array_distinct("parts")).alias("part"))
    found = parts.groupBy("apart", "toxic", "part").count().toPandas()
    held[found["apart"], found["toxic"], found["part"]] = found["count"]
    return of, held


def _telling(of: np.ndarray, held: np.ndarray) -> np.ndarray:
    """How much likelier every hashed part is in toxic texts than in clean ones, as a logarithm."""
    clean, toxic = (held[k] + CAUTION * of[k] / of.sum() for k in (0, 1))
    return np.log(toxic / (of[1] + CAUTION)) - np.log(clean / (of[0] + CAUTION))


def _pass(rows: DataFrame, state: np.ndarray, weight: np.ndarray, epoch: int) -> np.ndarray:
    """The state of a network after a pass over all ``rows``.

    ``state`` holds the weights and, below them, the sums of squared slopes. Tasks send back the
    rows they changed, and Spark averages each over the tasks that did.
    """
    shared = rows.sparkSession.sparkContext.broadcast(state)
    columns = [f"w{i}" for i in range(WIDTH)]

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before, now = shared.value, shared.value.copy()
        net, seen = _network(now[: len(now) // 2]), _network(now[len(now) // 2 :])
        draw = np.random.default_rng(epoch)
        for batch in batches:
            for parts, words, label in _texts(batch.iloc[draw.permutation(len(batch))]):
                _teach(net, seen, parts, words, label, weight[label])
        now.reshape(-1)[BIAS] = net.bias
        changed = np.flatnonzero((now != before).any(axis=1))
        yield pd.DataFrame(now[changed], columns=columns).assign(place=changed)

    sent = rows.mapInPandas(learn, ", ".join(f"{name} float" for name in columns) + ", place long")
    means = sent.groupBy("place").agg(*[F.avg(name).alias(name) for name in columns]).toPandas()
    after = state.copy()
    after[means["place"]] = means[columns].to_numpy(np.float32)
    return after


def _judged(rows: DataFrame, net: Network) -> pd.DataFrame:
    """How many clean and ``toxic`` ``texts`` of each language have a margin in each ``step`` of
    ``MARGIN_STEP``."""
    shared = rows.sparkSession.sparkContext.broadcast(net)

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        net = shared.value
        for batch in batches:
            margins = np.array(
                [net.margins(net.vectors(parts)[words], np.array([len(words)]))[0] for parts, words, _ in _texts(batch)]
            )
            yield batch[["lang", "toxic"]].assign(step=np.floor(margins / MARGIN_STEP).astype(np.int64))

    steps = rows.mapInPandas(judge, "lang string, step long, toxic int").groupBy("lang", "step")
    return steps.agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("texts")).toPandas()


def _loss(judged: pd.DataFrame, weight: np.ndarray) -> float:
    """Mean logistic loss, where both labels weigh the same."""
    margins, toxic = (judged["step"] + 0.5) * MARGIN_STEP, judged["toxic"]
    clean = judged["texts"] - toxic
    losses = weight[1] * toxic * np.logaddexp(0, -margins) + weight[0] * clean * np.logaddexp(0, margins)
    return float(losses.sum() / max(judged["texts"].sum(), 1))


def _threshold(steps: np.ndarray, toxic: np.ndarray, texts: np.ndarray) -> float:
    """The cut with the best balance of precision and recall; ties take the highest.

    ``toxic`` of the ``texts`` whose margin lies in a step of ``MARGIN_STEP`` are toxic.
    """
    order = np.argsort(-steps)
    steps, hits = steps[order], np.cumsum(toxic[order])
    if not len(steps) or not hits[-1]:
        return 0.0
    best = int((2 * hits / (np.cumsum(texts[order]) + hits[-1])).argmax())
    below = steps[best + 1] + 1 if best + 1 < len(steps) else steps[best] - 1 / MARGIN_STEP
    return float((steps[best] + below) / 2 * MARGIN_STEP)


def _thresholds(judged: pd.DataFrame) -> dict[str, float]:
    """One cut for each language with at least 20 toxic texts, and one for the rest."""
    columns = ["step", "toxic", "texts"]
    found = {"": _threshold(*judged.groupby("step", as_index=False)[columns[1:]].sum()[columns].to_numpy().T)}
    for name, own in judged.groupby("lang"):
        if own["toxic"].sum() >= 20:
            found[name] = _threshold(*own[columns].to_numpy().T)
    return found


def labelled_texts(docs: DataFrame, labels: DataFrame, languages: LanguageModel) -> DataFrame:
    """Words, language, ``toxic`` and ``apart`` of every labelled text that is not held out.

    They are written once below the checkpoint folder, in parts of about ``PART_TEXTS`` texts
    and in an order that mixes them. ``parts`` holds the hashed parts of a text's distinct words
    one after the other, and ``words`` the places of all its words among these.
    """
    shared = docs.sparkSession.sparkContext.broadcast(languages)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = shared.value.namer(Profiler())
        for batch in batches:
            for start in range(0, len(batch), TEXTS_AT_ONCE):
                some = batch.iloc[start : start + TEXTS_AT_ONCE]
                parts, keys, counts = hashed_words(some["text"])
                ends = np.cumsum(counts)
                texts = [
                    (parts[first:end][at], own)
                    for first, end in zip(ends - counts, ends)
                    for _, at, own in [np.unique(keys[first:end], return_index=True, return_inverse=True)]
                ]
                apart = some["apart"].to_numpy(bool)
                lang = np.full(len(some), None, object)
                lang[apart] = [name for own in chunks(some["text"][apart]) for name in names(own)]
                yield pd.DataFrame(
                    {
                        "parts": [distinct.ravel() for distinct, _ in texts],
                        "words": [own.astype(np.int32) for _, own in texts],
                        "lang": lang,
                        "toxic": some["toxic"].to_numpy(),
                        "apart": apart,
                    }
                )

    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where(
        F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out("doc_id")
    )
    parts = max(1, -(-known.count() // PART_TEXTS))
    texts = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull() & ~held_out("doc_id"))
    rows = texts.repartition(parts, "doc_id").join(known.repartition(parts, "doc_id"), "doc_id")
    mixed, path = F.xxhash64("doc_id"), fresh_dir(docs.sparkSession, "labelled-texts")
    (
        rows.withColumn("apart", fold("doc_id", APART) == 0)
        .sortWithinPartitions(mixed, "doc_id", "text", "toxic")
        .select("text", "toxic", "apart")
        .mapInPandas(encode, "parts array<int>, words array<int>, lang string, toxic int, apart boolean")
        .write.option("compression", "zstd").parquet(path)
    )
    return docs.sparkSession.read.parquet(path)


def fit(docs: DataFrame, labels: DataFrame, languages: LanguageModel) -> Network | None:
    """A network from all labelled texts that are not held out; None unless some are clean and some toxic.

    Both labels weigh the same. The texts kept apart take no steps: they tell when another pass
    gains little, and set the thresholds. Only then do they count in how telling words are. What
    comes to the driver has the size of the network, whatever the number of texts.
    """
    rows = labelled_texts(docs, labels, languages)
    taught, apart = rows.where("not apart"), rows.where("apart")
    of, held = _counts(rows)
    if not of[0].all():
        return None
    telling, weight = _telling(of[0], held[0]), of[0].sum() / (2 * of[0])
    weights = _first_weights(telling)
    state, net = np.concatenate([weights, np.ones_like(weights)]), _network(weights)
    judged = _judged(apart, net)
    for epoch in range(EPOCHS):
        state = _pass(taught, state, weight, epoch)
        after = _network(state[: len(weights)])
        now = _judged(apart, after)
        gain = _loss(judged, weight) - _loss(now, weight)
        if gain > 0:
            net, judged = after, now
        if gain < LEAST_GAIN:
            break
    net.thresholds.update(_thresholds(judged))
    net.embeddings[:, 0] += _telling(of.sum(axis=0), held.sum(axis=0)) - telling
    return net


def scored(docs: DataFrame, net: Network | None, languages: LanguageModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1; toxic from 0.5 on) of every row of ``docs``.

    Texts are read whole; null and empty ones are scored like a text without words. Without
    a network every score is 0. Network and language profiles have a fixed size and are sent
    to every task once.
    """
    shared = docs.sparkSession.sparkContext.broadcast((net, languages))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        net, languages = shared.value
        names = languages.namer(Profiler())
        for batch in batches:
            scores: list[float] = []
            for some in chunks(batch["text"]):
                if net is None:
                    scores += [0.0] * len(some)
                    continue
                parts, _, counts = hashed_words(some)
                margins = net.margins(net.vectors(parts), counts)
                cuts = [net.thresholds.get(name, net.thresholds[""]) for name in names(some)]
                scores += (1 / (1 + np.exp(-np.clip(margins - cuts, -30, 30)))).tolist()
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": scores})

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, score double")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from labels of documents that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    languages = fit_languages(docs)
    net = fit(docs, read_table(spark, tables_dir, "labels"), languages)
    return scored(docs, net, languages).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
