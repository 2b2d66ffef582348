"""Raw recording files, one row per text line: positional and header-based reading,
validation of numbers, rejects with reasons and per-file load reports.

Lines are split at every comma with no quoting, after removing one trailing carriage
return. A field is a number when, trimmed of spaces and tabs, it is a plain decimal
(optional sign, digits with at most one point, optional exponent) whose double value is
finite. Everything is column expressions over the line table; a file's lines are numbered
with the block-wise ranking of :mod:`shaftwatch.operators.ordering`, so a large file is
never ranked in one task.
"""

from __future__ import annotations

from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shaftwatch import MEASURES
from shaftwatch.functions.arith import floor_div
from shaftwatch.operators.ordering import with_position

# A plain decimal number: optional sign, digits with at most one point, optional exponent.
NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
NON_FINITE_WORD = r"(?i)\A(nan|[+-]?infinity)\z"
# A line whose first five fields are numbers (spaces and tabs around them allowed). Further
# fields may hold anything, also signs that patterns take for line ends.
_FIELD = rf"[ \t]*{NUMBER}[ \t]*"
NUMERIC_LINE = rf"(?s)\A({_FIELD},){{4}}{_FIELD}(,.*)?\z"
FIELD_COLS = ("f1", "f2", "f3", "f4", "f5")
# File names end in _<level><dataset>.csv: level 0-4, dataset D or E, either case.
FILE_CODE = r"_([0-4])([DdEe])\.[cC][sS][vV]$"
LINE_BLOCK = 1 << 16


def stripped(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def trimmed(field: Column) -> Column:
    return F.trim(field, F.lit(" \t"))


def positional_fields(lines: DataFrame) -> DataFrame:
    """Data lines (line_no > 1, not blank) with f1..f5 as written and n_fields."""
    text = stripped(F.col("line"))
    parts = F.split(text, ",", -1)
    return (
        lines.where((F.col("line_no") > 1) & (text != ""))
        .withColumn("_fields", parts)
        .select(
            "file_name",
            "line_no",
            "line",
            "_fields",
            *[F.get(F.col("_fields"), i).alias(c) for i, c in enumerate(FIELD_COLS)],
            F.size("_fields").cast("int").alias("n_fields"),
        )
    )


def is_decimal(field: Column) -> Column:
    return F.coalesce(field.rlike(rf"\A{_FIELD}\z"), F.lit(False))


def as_double(field: Column) -> Column:
    """The field as a double when it is a plain decimal number, else null."""
    return F.when(is_decimal(field), F.trim(field, F.lit(" \t")).cast("double"))


def is_finite(value: Column) -> Column:
    return value.isNotNull() & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))


def rejection(fields: list[Column], n_fields: Column, line_ok: Column | None = None) -> Column:
    """Why a data line is rejected (null when accepted), first applicable reason first.

    ``line_ok`` may give a cheaper test that all five fields are numbers (one pattern
    over the whole line); the per-field tests then run only for lines that fail it.
    """
    shape_ok = line_ok
    if shape_ok is None:
        for f in fields:
            c = is_decimal(f)
            shape_ok = c if shape_ok is None else shape_ok & c
    all_finite = None
    for f in fields:
        # The fields are known to be plain decimals here, so the cast cannot misread.
        c = is_finite(F.trim(f, F.lit(" \t")).try_cast("double"))
        all_finite = c if all_finite is None else all_finite & c
    numeric = None
    for f in fields:
        c = is_decimal(f) | F.coalesce(trimmed(f).rlike(NON_FINITE_WORD), F.lit(False))
        numeric = c if numeric is None else numeric & c
    return (
        F.when((n_fields >= 5) & shape_ok & all_finite, F.lit(None).cast("string"))
        .when(n_fields < 5, "too_few_fields")
        .when(~numeric, "not_numeric")
        .otherwise("not_finite")
    )


def checked_lines(lines: DataFrame) -> DataFrame:
    """Data lines with f1..f5, n_fields, ``reason`` (null when accepted) and the values.

    Values are set on accepted lines only.
    """
    fields = positional_fields(lines)
    cols = [F.col(c) for c in FIELD_COLS]
    line_ok = F.coalesce(stripped(F.col("line")).rlike(NUMERIC_LINE), F.lit(False))
    checked = fields.withColumn("reason", rejection(cols, F.col("n_fields"), line_ok))
    return checked.select(
        "*",
        *[
            F.when(F.col("reason").isNull(), F.trim(F.col(c), F.lit(" \t")).try_cast("double")).alias(m)
            for c, m in zip(FIELD_COLS, MEASURES)
        ],
    )


def number_samples(accepted: DataFrame, group: str = "file_name") -> DataFrame:
    """Add ``sample_idx``: rank of an accepted line among its file's accepted lines."""
    return with_position(accepted, group, "line_no", "sample_idx", LINE_BLOCK)


def valid_rows(lines: DataFrame) -> DataFrame:
    """Accepted lines with their sample index and five doubles."""
    accepted = checked_lines(lines).where(F.col("reason").isNull())
    return number_samples(accepted.select("file_name", "line_no", *MEASURES)).select(
        "file_name", "line_no", "sample_idx", *MEASURES
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Rejected data lines as stored, with the reason."""
    return checked_lines(lines).where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "line", "reason"
    )


def file_code(file_name: Column) -> tuple[Column, Column]:
    """(level, dataset) coded at the end of a file name, null without a match."""
    level = F.regexp_extract(file_name, FILE_CODE, 1)
    dataset = F.regexp_extract(file_name, FILE_CODE, 2)
    return (
        F.when(level != "", level.cast("int")),
        F.when(dataset != "", F.upper(dataset)),
    )


def header_positions(lines: DataFrame) -> DataFrame:
    """Per file: 1-based position of each measure named in its header, null if absent."""
    header = lines.where(F.col("line_no") == 1).select(
        "file_name",
        F.transform(
            F.split(stripped(F.col("line")), ",", -1),
            lambda h: F.lower(F.regexp_replace(h, r"^\s+|\s+$", "")),
        ).alias("_names"),
    )
    return header.select(
        "file_name",
        *[
            F.when(F.array_position("_names", m.lower()) > 0, F.array_position("_names", m.lower()))
            .cast("int")
            .alias(f"_pos_{m}")
            for m in MEASURES
        ],
    )


def header_rows(lines: DataFrame) -> DataFrame:
    """Accepted samples read by header name, tagged with level and dataset of the file."""
    positions = header_positions(lines)
    have_all = None
    for m in MEASURES:
        cond = F.col(f"_pos_{m}").isNotNull()
        have_all = cond if have_all is None else have_all & cond
    positions = positions.where(have_all)
    fields = positional_fields(lines).join(positions, "file_name")
    # A line may be shorter than the header; what it lacks is null, and the line is rejected.
    picked = [F.get("_fields", F.col(f"_pos_{m}") - 1) for m in MEASURES]
    checked = fields.select(
        "file_name",
        "line_no",
        rejection(picked, F.col("n_fields")).alias("reason"),
        *[F.trim(p, F.lit(" \t")).try_cast("double").alias(m) for p, m in zip(picked, MEASURES)],
    ).where(F.col("reason").isNull())
    level, dataset = file_code(F.col("file_name"))
    numbered = number_samples(checked.drop("reason"))
    return numbered.select(
        "file_name",
        "sample_idx",
        level.alias("level"),
        dataset.alias("dataset"),
        *MEASURES,
    )


def load_report(lines: DataFrame, recordings: DataFrame, frame_length: int) -> DataFrame:
    """Per file: lines, blank, accepted, rejects by reason, frames and tail."""
    text = stripped(F.col("line"))
    data = lines.where(F.col("line_no") > 1)
    blank = data.where(text == "").groupBy("file_name").agg(F.count(F.lit(1)).alias("blank"))
    checked = checked_lines(lines)

    def count(cond: Column) -> Column:
        return F.sum(cond.cast("long"))

    per = checked.groupBy("file_name").agg(
        count(F.col("reason").isNull()).alias("accepted"),
        count(F.col("reason") == "too_few_fields").alias("too_few_fields"),
        count(F.col("reason") == "not_numeric").alias("not_numeric"),
        count(F.col("reason") == "not_finite").alias("not_finite"),
    )
    totals = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"))
    rec = recordings.select("recording_id", F.col("source_file").alias("file_name"))
    out = totals.join(blank, "file_name", "left").join(per, "file_name", "left").join(
        rec, "file_name", "left"
    )
    zero = F.lit(0).cast("long")
    acc = F.coalesce(F.col("accepted"), zero)
    return out.select(
        "file_name",
        "recording_id",
        "lines",
        F.coalesce(F.col("blank"), zero).alias("blank"),
        acc.alias("accepted"),
        F.coalesce(F.col("too_few_fields"), zero).alias("too_few_fields"),
        F.coalesce(F.col("not_numeric"), zero).alias("not_numeric"),
        F.coalesce(F.col("not_finite"), zero).alias("not_finite"),
        floor_div(acc, frame_length).alias("frames"),
        (acc % frame_length).cast("long").alias("tail"),
    )


def read_line_files(spark, paths, line_sep: str = "\n", root: str | None = None) -> DataFrame:
    """Raw text files as the line table: file_name, 1-based line_no and the line.

    Lines keep a trailing carriage return (only ``line_sep`` ends a line). Spark splits
    large files into blocks; a line's number is the count of lines in earlier blocks of
    its file (a small table of per-block counts) plus its rank inside its own block, in
    the order the reader returns it. No task ever numbers a whole file.

    Folders are read with all that lies below them. With ``root``, a folder above the files, names are relative to it, as in the recordings'
    ``source_file``; otherwise they are full URIs.
    """
    name = F.col("_metadata.file_path")
    if root is not None:
        folder = f"{urlsplit(root).path.rstrip('/')}/"
        plain = F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
        name = plain.substr(F.locate(folder, plain) + len(folder), F.length(plain))
    raw = (
        spark.read.option("lineSep", line_sep)
        .option("recursiveFileLookup", "true")
        .text(paths)
        .select(
            name.alias("file_name"),
            F.col("_metadata.file_block_start").alias("_split"),
            F.monotonically_increasing_id().alias("_seq"),
            F.col("value").alias("line"),
        )
    )
    numbered = with_position(raw, ["file_name", "_split"], "_seq", "_in_split", LINE_BLOCK)
    per_split = raw.groupBy("file_name", "_split").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("file_name").orderBy("_split").rowsBetween(
        Window.unboundedPreceding, -1
    )
    # One row per file split.
    offsets = per_split.select(
        "file_name", "_split", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    return numbered.join(offsets, ["file_name", "_split"]).select(
        "file_name",
        (F.col("_offset") + F.col("_in_split") + 1).cast("long").alias("line_no"),
        "line",
    )
