"""Parsing raw CSV lines that were uploaded for screening into typed sample rows.

The input is one row per physical line: (file_name, line_no, line). Line 1 of each file is its
header. Every line loses a leading byte-order mark and one trailing carriage return; empty lines
are skipped. Fields are split on commas outside double quotes, a doubled quote inside quotes is one
quote, and a field whose trimmed text is empty, NA, NaN, null or N/A (any case) is NULL. Numbers
and timestamps must match their format exactly after trimming; anything else quarantines the line
with a reason instead of failing the job. All of it runs as built-in column expressions, so lines
are parsed where they are read, with no Python in the loop.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Columns of an uploaded screening sample, in file order, with their parsed types.
UPLOAD_COLUMNS: tuple[tuple[str, str], ...] = (
    ("app_id", "bigint"),
    ("applied_at", "timestamp"),
    ("age", "bigint"),
    ("annual_income", "double"),
    ("loan_amount", "double"),
    ("term_months", "bigint"),
    ("bureau_score", "bigint"),
    ("max_dpd_12m", "bigint"),
    ("city", "string"),
    ("notes", "string"),
    ("target", "bigint"),
)

# Spellings of a missing value, compared case-insensitively after trimming.
MISSING_TOKENS = ("", "na", "nan", "null", "n/a")

INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
# Stands for a comma outside quotes while a line is split.
FIELD_END = "\x01\x02"


@dataclass(frozen=True)
class ParsedUpload:
    accepted: DataFrame
    quarantined: DataFrame


def clean_line(line: Column) -> Column:
    """Drop a leading U+FEFF and exactly one trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(line, "^﻿", ""), "\r\\z", "")


def split_fields(line: Column) -> Column:
    """Fields of a line. Between quotes, every other part lies outside them; only commas there end a field."""
    parts = F.transform(F.split(line, '"', -1), lambda part, k: F.when(k % 2 == 0, F.replace(part, F.lit(","), F.lit(FIELD_END))).otherwise(part))
    return F.when(F.instr(line, '"') > 0, F.split(F.array_join(parts, '"'), FIELD_END, -1)).otherwise(F.split(line, ",", -1))


def unquote(field: Column) -> Column:
    """A field wrapped in double quotes (blanks around allowed) loses them; "" becomes "."""
    inner = F.regexp_extract(field, r'(?s)^\s*"(.*)"\s*$', 1)
    quoted = field.rlike(r'(?s)^\s*".*"\s*$')
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def is_missing_token(field: Column) -> Column:
    return F.lower(F.trim(field)).isin(*MISSING_TOKENS)


def typed(field: Column, kind: str) -> tuple[Column, Column]:
    """(value, ok) for one unquoted field; ok is false when a non-missing field does not parse."""
    t = F.trim(field)
    missing = is_missing_token(field)
    if kind == "bigint":
        value = F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))
    elif kind == "double":
        value = F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
    elif kind == "timestamp":
        value = F.when(
            t.rlike(TIMESTAMP_PATTERN),
            F.try_to_timestamp(F.concat(t, F.lit(" +00:00")), F.lit("yyyy-MM-dd HH:mm:ss XXX")),
        )
    else:
        value = field
    value = F.when(missing, F.lit(None)).otherwise(value)
    ok = missing | value.isNotNull()
    return value.cast(kind), ok


def parse_lines(lines: DataFrame, columns: tuple[tuple[str, str], ...] = UPLOAD_COLUMNS) -> DataFrame:
    """Parse each line on its own (no state, so it also runs on a stream).

    Returns (file_name, line_no, line, kind, header_ok, reason, typed columns...): kind is 'header'
    for line 1 (header_ok tells whether its names match), 'row' for other non-empty lines with
    ``reason`` NULL when the line parses. Empty data lines are dropped.
    """
    names = [c for c, _ in columns]
    base = lines.select("file_name", "line_no", "line", clean_line(F.col("line")).alias("_clean"))
    base = base.where((F.col("line_no") == 1) | (F.col("_clean") != ""))
    is_header = F.col("line_no") == 1
    header_ok = F.transform(F.split("_clean", ",", -1), lambda h: F.trim(unquote(h))) == F.array(
        *[F.lit(n) for n in names]
    )
    fields = split_fields(F.col("_clean"))
    values, checks = [], []
    for i, (name, kind) in enumerate(columns):
        v, ok = typed(unquote(F.get(fields, i)), kind)
        values.append(F.when(~is_header, v).alias(name))
        checks.append((name, ok))
    reason = F.when(is_header, F.lit(None)).when(F.size(fields) != len(columns), F.lit("field_count"))
    for name, ok in checks:
        reason = reason.when(~ok, F.lit(f"bad_value:{name}"))
    return base.select(
        "file_name",
        "line_no",
        "line",
        F.when(is_header, "header").otherwise("row").alias("kind"),
        F.when(is_header, header_ok).alias("header_ok"),
        reason.cast("string").alias("reason"),
        *values,
    )


def resolve(parsed: DataFrame, columns: tuple[tuple[str, str], ...] = UPLOAD_COLUMNS) -> ParsedUpload:
    """Accepted rows and quarantined lines once each file's header is known.

    Lines of a file whose header is missing or wrong are quarantined with that reason.
    """
    names = [c for c, _ in columns]
    headers = parsed.where(F.col("kind") == "header").select("file_name", F.col("header_ok").alias("_file_ok"))
    rows = parsed.where(F.col("kind") == "row").drop("header_ok")
    # One row per file: Spark's adaptive planner broadcasts it when its runtime size allows.
    rows = rows.join(headers, "file_name", "left").select(
        "file_name", "line_no", "line", *names,
        F.when(F.col("_file_ok").isNull(), F.lit("no_header"))
        .when(~F.col("_file_ok"), F.lit("bad_header"))
        .otherwise(F.col("reason"))
        .alias("reason"),
    )
    accepted = rows.where(F.col("reason").isNull()).select("file_name", "line_no", *names)
    bad_rows = rows.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
    bad_headers = parsed.where((F.col("kind") == "header") & ~F.col("header_ok")).select(
        "file_name", "line_no", "line", F.lit("bad_header").alias("reason")
    )
    return ParsedUpload(accepted, bad_rows.unionByName(bad_headers))


def parse_upload_lines(lines: DataFrame, columns: tuple[tuple[str, str], ...] = UPLOAD_COLUMNS) -> ParsedUpload:
    """Split uploaded lines into typed accepted rows and quarantined lines with a reason."""
    return resolve(parse_lines(lines, columns), columns)
