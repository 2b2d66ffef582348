"""Jobs over raw recording files that have arrived but are not loaded yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shaftwatch import DEFAULT_FRAME_LENGTH
from shaftwatch.sources import csv_lines
from shaftwatch.tables import read_table

W = DEFAULT_FRAME_LENGTH


def csv_positional_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines split at commas, first five fields as text, with the field count."""
    lines = read_table(spark, tables_dir, "csv_lines")
    return csv_lines.positional_fields(lines).select(
        "file_name", "line_no", *csv_lines.FIELD_COLS, "n_fields"
    )


def valid_numeric_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted data lines as doubles, numbered per file."""
    return csv_lines.valid_rows(read_table(spark, tables_dir, "csv_lines"))


def rejected_csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every data line the loader rejects, as stored, with the first reason that applies."""
    return csv_lines.rejected_lines(read_table(spark, tables_dir, "csv_lines"))


def csv_load_report(spark: SparkSession, tables_dir: str, frame_length: int = W) -> DataFrame:
    """Per arrived file: accepted, rejected by reason and blank lines, frames and tail."""
    return csv_lines.load_report(
        read_table(spark, tables_dir, "csv_lines"),
        read_table(spark, tables_dir, "recordings"),
        frame_length,
    )


def csv_recordings_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted samples read by header name, tagged with level and dataset of the file."""
    return csv_lines.header_rows(read_table(spark, tables_dir, "csv_lines"))


_FIELDS_SQL = r"""
WITH l AS (
  SELECT file_name, line_no, line, regexp_replace(line, '\r$', '') AS t
  FROM csv_lines WHERE line_no > 1
)
SELECT file_name, line_no, line, string_split(t, ',') AS parts,
       string_split(t, ',')[1] AS f1, string_split(t, ',')[2] AS f2,
       string_split(t, ',')[3] AS f3, string_split(t, ',')[4] AS f4,
       string_split(t, ',')[5] AS f5, CAST(len(string_split(t, ',')) AS INTEGER) AS n_fields
FROM l WHERE t <> ''
"""

CSV_POSITIONAL_SCAN_SQL = f"""
SELECT file_name, line_no, f1, f2, f3, f4, f5, n_fields FROM ({_FIELDS_SQL})
"""


def _trim(x: str) -> str:
    return f"regexp_replace({x}, '^[ \\t]+|[ \\t]+$', '', 'g')"


def _dec(x: str) -> str:
    return f"coalesce(regexp_full_match({_trim(x)}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?'), false)"


def _word(x: str) -> str:
    return f"coalesce(regexp_full_match({_trim(x)}, '(?i)(nan|[+-]?infinity)'), false)"


def _val(x: str) -> str:
    return f"CASE WHEN {_dec(x)} THEN TRY_CAST({_trim(x)} AS DOUBLE) END"


def _fin(x: str) -> str:
    return f"({_dec(x)} AND {_val(x)} IS NOT NULL AND NOT isinf({_val(x)}) AND NOT isnan({_val(x)}))"


def checked_sql(fields: list[str], source: str = _FIELDS_SQL) -> str:
    numeric = " AND ".join(f"({_dec(f)} OR {_word(f)})" for f in fields)
    finite = " AND ".join(_fin(f) for f in fields)
    values = ", ".join(f"{_val(f)} AS {m}" for f, m in zip(fields, ["V_in", "Measured_RPM", "Vibration_1", "Vibration_2", "Vibration_3"]))
    return f"""
SELECT *, CASE WHEN n_fields < 5 THEN 'too_few_fields'
               WHEN NOT ({numeric}) THEN 'not_numeric'
               WHEN NOT ({finite}) THEN 'not_finite' END AS reason,
       {values}
FROM ({source})
"""


CHECKED_SQL = checked_sql(["f1", "f2", "f3", "f4", "f5"])

VALID_NUMERIC_ROWS_SQL = f"""
SELECT file_name, line_no,
       row_number() OVER (PARTITION BY file_name ORDER BY line_no) - 1 AS sample_idx,
       V_in, Measured_RPM, Vibration_1, Vibration_2, Vibration_3
FROM ({CHECKED_SQL}) WHERE reason IS NULL
"""

REJECTED_CSV_LINES_SQL = f"""
SELECT file_name, line_no, line, reason FROM ({CHECKED_SQL}) WHERE reason IS NOT NULL
"""

CSV_LOAD_REPORT_SQL = f"""
WITH c AS ({CHECKED_SQL}),
t AS (
  SELECT file_name, count(*) AS lines,
         count(*) FILTER (WHERE line_no > 1 AND regexp_replace(line, '\\r$', '') = '') AS blank
  FROM csv_lines GROUP BY file_name
),
a AS (
  SELECT file_name, count(*) FILTER (WHERE reason IS NULL) AS accepted,
         count(*) FILTER (WHERE reason = 'too_few_fields') AS too_few_fields,
         count(*) FILTER (WHERE reason = 'not_numeric') AS not_numeric,
         count(*) FILTER (WHERE reason = 'not_finite') AS not_finite
  FROM c GROUP BY file_name
)
SELECT t.file_name, r.recording_id, t.lines, t.blank, coalesce(a.accepted, 0) AS accepted,
       coalesce(a.too_few_fields, 0) AS too_few_fields, coalesce(a.not_numeric, 0) AS not_numeric,
       coalesce(a.not_finite, 0) AS not_finite,
       coalesce(a.accepted, 0) // {W} AS frames, coalesce(a.accepted, 0) % {W} AS tail
FROM t LEFT JOIN a USING (file_name) LEFT JOIN recordings r ON r.source_file = t.file_name
"""

CSV_RECORDINGS_SCAN_SQL = f"""
WITH h AS (
  SELECT file_name,
         list_transform(string_split(regexp_replace(line, '\\r$', ''), ','),
                        lambda x: lower(trim(x))) AS names
  FROM csv_lines WHERE line_no = 1
),
p AS (
  SELECT file_name, list_position(names, 'v_in') AS p1, list_position(names, 'measured_rpm') AS p2,
         list_position(names, 'vibration_1') AS p3, list_position(names, 'vibration_2') AS p4,
         list_position(names, 'vibration_3') AS p5
  FROM h
),
d AS (
  SELECT f.*, f.parts[p.p1] AS g1, f.parts[p.p2] AS g2, f.parts[p.p3] AS g3,
         f.parts[p.p4] AS g4, f.parts[p.p5] AS g5
  FROM ({_FIELDS_SQL}) f JOIN p USING (file_name)
  WHERE p.p1 > 0 AND p.p2 > 0 AND p.p3 > 0 AND p.p4 > 0 AND p.p5 > 0
),
c AS ({checked_sql(["g1", "g2", "g3", "g4", "g5"], "SELECT * FROM d")})
SELECT file_name,
       row_number() OVER (PARTITION BY file_name ORDER BY line_no) - 1 AS sample_idx,
       CASE WHEN regexp_matches(file_name, '_[0-4][DdEe]\\.[cC][sS][vV]$')
            THEN CAST(regexp_extract(file_name, '_([0-4])([DdEe])\\.[cC][sS][vV]$', 1) AS INTEGER) END AS level,
       CASE WHEN regexp_matches(file_name, '_[0-4][DdEe]\\.[cC][sS][vV]$')
            THEN upper(regexp_extract(file_name, '_([0-4])([DdEe])\\.[cC][sS][vV]$', 2)) END AS dataset,
       V_in, Measured_RPM, Vibration_1, Vibration_2, Vibration_3
FROM c WHERE reason IS NULL
"""
