"""Finding and redacting personal data: e-mail and IP addresses, payment cards and phones.

Strict patterns find the clear cases. They miss data that runs into other numbers, such as
a phone number followed by a card number. Generators therefore propose every span of digit
groups that could be an address, a card or a phone, overlapping ones included; boosted
trees score them by format and context; and the best that pass a calibrated threshold and
touch nothing already found are added; every kind has its own threshold. The trees learn from candidates that stand alone,
where the strict patterns tell right from wrong. Phone numbers without a country code, which
no strict pattern accepts, are taught by taking the code off those that have one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shaftwatch.llm.boosting import BINS, BoostedTrees
from shaftwatch.tables import read_table

KINDS = ("email", "ip", "card", "phone")
#: Documents whose candidates train the trees, about, and the precision that is asked for.
TRAINING_DOCS = 20_000
PRECISION = 0.98
#: Candidates scored at once, which bounds the memory that a long text needs.
CHUNK_CANDIDATES = 50_000

Span = tuple[int, int, int]  # start, place of the kind in KINDS, end

_LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_NUMBERS = re.compile(r"[0-9+][0-9 ().+-]{6,}")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_COUNTRY = re.compile(r"\+[0-9]{1,3}[ .-]*(?=[(0-9])")
_GROUP = re.compile(r"[0-9]+")
_HINTS = re.compile(r"(?:phone|tel|call|mobile|fax|card|visa|ip|host|server)\W{0,3}$", re.IGNORECASE)


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(_GROUP.findall(text))


def _emails(text: str) -> Iterator[Span]:
    """Every @ with a domain after it and a local part before it, which is taken whole."""
    free, at = 0, text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at + 1)
        start = at
        while domain and start > free and _LOCAL_PART.match(text[start - 1]):
            start -= 1
        if domain and start < at:
            yield start, 0, domain.end()
            free = domain.end()
        at = text.find("@", max(at + 1, free))


def _plain_numbers(run: str) -> Iterator[Span]:
    for found in _IP.finditer(run):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in found[0].split(".")):
            yield found.start(), 1, found.end()
    for found in _CARD.finditer(run):
        digits = _digits(found[0])
        if 14 <= len(digits) <= 19 and luhn(digits):
            yield found.start(), 2, found.end()
    for found in _PHONE.finditer(run):
        if 10 <= len(_digits(found[0])) <= 15:
            yield found.start(), 3, found.end()


def _proposed(run: str) -> Iterator[Span]:
    """Spans of digit groups that could be an IP address, a card or a phone."""
    groups = [(m.start(), m.end()) for m in _GROUP.finditer(run)]
    for i, (start, _) in enumerate(groups):
        digits = 0
        gaps: list[str] = []
        for j in range(i, min(i + 19, len(groups))):
            if j > i:
                gaps.append(run[groups[j - 1][1] : groups[j][0]])
            digits += groups[j][1] - groups[j][0]
            if digits > 19:
                break
            end = groups[j][1]
            if gaps == ["."] * 3:
                yield start, 1, end
            if digits >= 14 and all(gap in (" ", "-") for gap in gaps):
                yield start, 2, end
            if 10 <= digits <= 15 and all(len(gap) <= 2 and "+" not in gap for gap in gaps):
                ahead = start
                while ahead and run[ahead - 1] in "+(":
                    ahead -= 1
                yield ahead, 3, end


def _sign(letter: str) -> int:
    """What stands next to a span: nothing or white space, a letter or digit, a quote or =, else."""
    return 0 if not letter or letter.isspace() else 1 if letter.isalnum() else 2 if letter in "\"'=" else 3


def _features(text: str, span: Span) -> list[int]:
    start, kind, end = span
    own = text[start:end]
    groups = _GROUP.findall(own)
    digits = "".join(groups)
    lengths = [len(g) for g in groups]
    values = [
        kind,
        len(digits),
        len(groups),
        max(lengths),
        min(lengths),
        own.count("+"),
        own.count("("),
        own.count("."),
        own.count("-"),
        int(luhn(digits)),
        int(all(len(g) <= 3 and int(g) <= 255 for g in groups)),
        _sign(text[max(0, start - 1) : start]),
        _sign(text[end : end + 1]),
        int(bool(_HINTS.search(text[max(0, start - 12) : start]))),
    ]
    return [min(value, BINS - 1) for value in values]


def _numbers(text: str) -> Iterator[tuple[int, str, list[Span]]]:
    """Runs of digits and phone signs: where they start, the run, and its clear cases."""
    for found in _NUMBERS.finditer(text):
        yield found.start(), found[0], list(_plain_numbers(found[0]))


def _moved(span: Span, by: int) -> Span:
    return span[0] + by, span[1], span[2] + by


@dataclass
class PersonalData:
    """The trained trees (none if there was nothing to learn from) and each kind's threshold."""

    trees: BoostedTrees | None
    thresholds: tuple[float, ...] = (1.0,) * len(KINDS)

    def find(self, text: str | None) -> tuple[list[Span], list[Span]]:
        """Clear cases, and all spans, of a whole text; both in order of start and kind."""
        text = text or ""
        clear, added = list(_emails(text)), []
        candidates: list[Span] = []
        for start, run, plain in _numbers(text):
            clear += [_moved(span, start) for span in plain]
            candidates += [_moved(span, start) for span in _proposed(run)]
        if candidates and self.trees:
            taken = bytearray(len(text))
            for span in clear:
                _take(taken, span)
            candidates = [c for c in candidates if not _touches(c, taken) and not _in_word(text, c)]
        if candidates and self.trees:
            scores = self._scores(text, candidates)
            national = [kind == 3 and text[start] != "+" for start, kind, _ in candidates]
            for i in np.lexsort((np.arange(len(scores)), -scores, national)):
                if scores[i] >= self.thresholds[candidates[i][1]] and not _touches(candidates[i], taken):
                    added.append(_with_bracket(text, candidates[i]))
                    _take(taken, candidates[i])
        return sorted(clear), sorted(clear + added)

    def _scores(self, text: str, candidates: list[Span]) -> np.ndarray:
        parts = [candidates[i : i + CHUNK_CANDIDATES] for i in range(0, len(candidates), CHUNK_CANDIDATES)]
        return np.concatenate([self.trees.predict(np.array([_features(text, c) for c in part])) for part in parts])

    def redact(self, text: str | None) -> str | None:
        """The text with every span replaced by its kind in brackets; null stays null."""
        if text is None:
            return None
        parts, done = [], 0
        for start, kind, end in self.find(text)[1]:
            if end > done:
                parts += [text[done : max(start, done)], f"[{KINDS[kind].upper()}]" if start >= done else ""]
                done = end
        return "".join([*parts, text[done:]])


def _with_bracket(text: str, span: Span) -> Span:
    """The span with the bracket before it, if it holds the closing one only."""
    start, kind, end = span
    opens = start and text[start - 1] == "(" and text.count(")", start, end) > text.count("(", start, end)
    return start - bool(opens), kind, end


def _in_word(text: str, span: Span) -> bool:
    """Whether letters or digits run on beside a span, as in hexadecimal keys."""
    return 1 in (_sign(text[max(0, span[0] - 1) : span[0]]), _sign(text[span[2] : span[2] + 1]))


def _take(taken: bytearray, span: Span) -> None:
    """Mark the places of a span as taken."""
    taken[span[0] : span[2]] = b"\1" * (span[2] - span[0])


def _touches(span: Span, taken: bytearray) -> bool:
    """Whether a place of the span is taken already."""
    return taken.find(1, span[0], span[2]) >= 0


def _without_country(phone: str) -> Iterator[tuple[str, int]]:
    """National ways to write a phone number (1), and its digits as a date and hour, which is none (0)."""
    code = _COUNTRY.match(phone)
    own = phone[code.end() :] if code else ""
    groups = _GROUP.findall(own)
    digits = "".join(groups)
    if len(groups) > 1 and len(digits) >= 10:
        yield own, 1
        yield "-".join(groups), 1
        yield f"{digits[:4]}-{digits[4:6]}-{digits[6:8]} {digits[8:10]}", 0
    if len(groups) > 1 and 9 <= len(digits) <= 14:
        yield "0" + " ".join(groups), 1
        yield f"0{digits[:2]} {digits[2:6]} {digits[6:]}", 1


def _lessons(texts: pd.Series) -> tuple[list[list[int]], list[int]]:
    """Candidates that stand alone in their run, and whether a strict pattern accepts them.

    Accepted phone numbers also give lessons without their country code, in the same context.
    """
    rows, labels = [], []
    for text in texts:
        for start, run, plain in _numbers(text or ""):
            alone = (len(run) - len(run.lstrip(" .-")), len(run.rstrip(" .-(+)")))
            for span in _proposed(run):
                if (span[0], span[2]) == alone:
                    rows.append(_features(text, _moved(span, start)))
                    labels.append(int(span in plain))
                    if span[1] == 3 and span in plain:
                        before, after = text[: start + span[0]][-20:], text[start + span[2] :][:1]
                        for other, label in _without_country(run[span[0] : span[2]]):
                            rows.append(_features(before + other + after, (len(before), 3, len(before) + len(other))))
                            labels.append(label)
    return rows, labels


def drawn(docs: DataFrame, count: int) -> DataFrame:
    """About ``count`` of the documents, drawn by a hash; equal texts are drawn one by one."""
    share = count / max(1, docs.count())
    return docs.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) / float(1 << 30) < share)


def fit(docs: DataFrame, training_docs: int = TRAINING_DOCS, precision: float = PRECISION) -> PersonalData:
    """Trees from the candidates of about ``training_docs`` documents, drawn by a hash.

    A third of the candidates is kept apart to set each kind's threshold: the lowest at
    which the wanted share of what passes is right.
    """

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, labels = _lessons(batch["text"])
            yield pd.DataFrame({"features": rows, "label": labels})

    lessons = (
        drawn(docs, training_docs).select("text").mapInPandas(learn, "features array<int>, label int").toPandas()
    )
    if lessons["label"].nunique() < 2:
        return PersonalData(None)
    rows, labels = np.stack(lessons["features"]), lessons["label"].to_numpy()
    order = np.lexsort((*rows.T, labels))  # the same lessons in any order give the same trees
    rows, labels = rows[order], labels[order]
    apart = np.arange(len(rows)) % 3 == 0
    trees = BoostedTrees().fit(rows[~apart], labels[~apart])
    scores, kinds = trees.predict(rows[apart]), rows[apart][:, 0]
    own = [kinds == kind for kind in range(len(KINDS))]
    return PersonalData(trees, tuple(_threshold(scores[one], labels[apart][one], precision) for one in own))


def _threshold(scores: np.ndarray, labels: np.ndarray, precision: float) -> float:
    """The lowest score, from 0.5 on, down to which the wanted share is right; 1 if there is none."""
    by_score = np.argsort(-scores, kind="stable")
    right = np.cumsum(labels[by_score]) / np.arange(1, len(scores) + 1)
    good = np.flatnonzero(right >= precision)
    return max(0.5, float(scores[by_score][good[-1]])) if len(good) else 1.0


def spans(text: Column, finder: PersonalData) -> Column:
    """``clear`` and ``spans`` of a text column: arrays of ``kind:start:end`` in code points."""

    @F.pandas_udf("clear array<string>, spans array<string>")
    def find(texts: pd.Series) -> pd.DataFrame:
        found = [finder.find(text) for text in texts]
        named = [[[f"{KINDS[kind]}:{start}:{end}" for start, kind, end in some] for some in pair] for pair in found]
        return pd.DataFrame({"clear": [pair[0] for pair in named], "spans": [pair[1] for pair in named]})

    return find(text)


def redacted(docs: DataFrame, finder: PersonalData) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind; all rows and columns stay."""

    @F.pandas_udf("string")
    def redact(texts: pd.Series) -> pd.Series:
        return texts.map(finder.redact, na_action=None)

    return docs.withColumn("text", redact("text")).select(docs.columns)


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts and digest of the clear cases, and all spans."""
    docs = read_table(spark, tables_dir, "documents")
    found = docs.select("doc_id", spans(F.col("text"), fit(docs)).alias("found"))

    def count(kind: str) -> Column:
        own = F.filter("found.clear", lambda span: span.startswith(f"{kind}:"))
        return F.size(own).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(count, KINDS),
        F.sha2(F.array_join("found.clear", ",").cast("binary"), 256).alias("base_sha256"),
        F.array_join("found.spans", ",").alias("spans"),
    )
