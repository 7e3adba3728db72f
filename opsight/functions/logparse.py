"""Column expressions that read fields out of server log lines.

Everything here is a built-in Spark expression (regular expressions, safe casts),
so parsing stays inside whole-stage code generation and never calls Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A current-format line starts with its timestamp, e.g. "20250903 13:59:11.319".
TIMESTAMP_PREFIX = r"^(\d{8} \d{2}:\d{2}:\d{2}\.\d{3})"
TIMESTAMP_FORMAT = "yyyyMMdd HH:mm:ss.SSS"

# Event types the lock jobs keep.
LOCK_EVENT_TYPES = ("LOCK", "DEADLOCK", "TTIMEOUT", "SDBL")


def clean_line(line: Column) -> Column:
    """Remove bytes that are not UTF-8 and U+FFFD replacement characters, then trim white space at both ends (``\\r`` too)."""
    return F.btrim(F.replace(F.make_valid_utf8(line), F.lit("\ufffd"), F.lit("")), F.lit(" \t\n\x0b\f\r"))


def line_timestamp_text(line: Column) -> Column:
    """The ``yyyyMMdd HH:mm:ss.SSS`` prefix of a line, or '' when the line lacks one."""
    return F.regexp_extract(cut(line, len(TIMESTAMP_FORMAT)), TIMESTAMP_PREFIX, 1)


def line_timestamp(line: Column) -> Column:
    """The line's timestamp with milliseconds; null when absent or not a real date and time."""
    text = line_timestamp_text(line)
    return F.when(text != "", F.try_to_timestamp(text, F.lit(TIMESTAMP_FORMAT)))


def to_number(digits: Column, kind: str = "bigint") -> Column:
    """The number written in ``digits``; null when there are none or too many.

    Most lines lack most keys, and a failed cast costs far more than a comparison, so '' is never cast.
    """
    return F.nullif(digits, F.lit("")).try_cast(kind)


def first_number(line: Column, key: str, default: int | None = 0) -> Column:
    """Digits of the first ``key=<digits>`` in the line as a long.

    Absent keys and values beyond a signed 64-bit integer give ``default``.
    """
    value = to_number(F.regexp_extract(line, key + r"=(\d+)", 1))
    return value if default is None else F.coalesce(value, F.lit(default))


def first_quoted(line: Column, key: str) -> Column:
    """Text inside the double quotes of the first ``key="..."``; '' when absent."""
    return F.regexp_extract(line, key + r'="([^"]*)"', 1)


def first_bare(line: Column, key: str) -> Column:
    """Text after the first ``key=`` up to the next comma; '' when absent."""
    return F.regexp_extract(line, key + r"=([^,]+)", 1)


def first_optionally_quoted(line: Column, key: str) -> Column:
    """Text after ``key=`` and an optional opening quote, up to the next quote or comma."""
    return F.regexp_extract(line, key + r'="?([^",]+)"?', 1)


def contains_ci(line: Column, *words: str) -> Column:
    """1 when the line contains any of ``words`` in any letter case, else 0."""
    lowered = F.lower(line)
    cond = None
    for w in words:
        c = lowered.contains(w.lower())
        cond = c if cond is None else (cond | c)
    return F.when(cond, 1).otherwise(0)


def cut(col: Column, n: int) -> Column:
    """The first ``n`` characters."""
    return F.substring(col, 1, n)


def file_name(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/\\]*)$", 1)
