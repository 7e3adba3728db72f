"""Ingestion: typed event tables and quality counts from server log lines.

Input is a DataFrame of ``host, file_path, line_no, line`` (see
:mod:`opsight.sources.logs`).  A line is identified by ``file_path`` and
``line_no``; files shipped twice repeat their rows, and each such line counts
once.  Lines are filtered and narrowed *before* the de-duplicating shuffle, so the
shuffle carries only kept, parsed rows.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsight.functions.logparse import (LOCK_EVENT_TYPES, TIMESTAMP_PREFIX, contains_ci, cut, file_name,
                                        first_bare, first_number, first_optionally_quoted, first_quoted,
                                        line_timestamp, line_timestamp_text, to_number)
from opsight.sources.logs import current_log_lines

LINE_KEY = ["file_path", "line_no"]
# Tables that take few of the typed lines, and which.
FEW_LINES = {"lock_events": "event_type IS NOT NULL", "techlog": "event_datetime IS NULL"}


def typed_lines(lines: DataFrame) -> DataFrame:
    """Cleaned log lines with the time and the lock event type by which the tables choose their rows.

    Parsers call this themselves; where several of them read the same lines, keep its result so that it is computed once.
    """
    if "event_datetime" in lines.columns:
        return lines
    line = F.col("line")
    return current_log_lines(lines).select("*", line_timestamp(line).alias("event_datetime"), lock_event_type(line).alias("event_type"))


def _with_time(df: DataFrame) -> DataFrame:
    return (df.where(F.col("event_datetime").isNotNull())
            .withColumn("event_date", F.to_date("event_datetime"))
            .withColumn("event_hour", F.hour("event_datetime"))
            .withColumn("event_minute", F.minute("event_datetime")))


def parse_session_events(lines: DataFrame, dedupe: bool = True) -> DataFrame:
    """Every timestamped line of any event type as one ``session_events`` row.

    Fields take their first match in the line; absent numbers (or numbers beyond a
    signed 64-bit value) are 0 and absent text is ''.  The three flags match
    case-insensitively anywhere in the line.
    """
    line = F.col("line")
    df = _with_time(typed_lines(lines)).select(
        "host", "file_path", "line_no", "event_date", "event_hour", "event_minute", "event_datetime",
        first_number(line, "session").alias("session_id"),
        cut(first_quoted(line, "userName"), 100).alias("user_name"),
        cut(first_quoted(line, "computerName"), 100).alias("computer_name"),
        cut(first_bare(line, "processName"), 50).alias("process_name"),
        cut(first_quoted(line, "app-id"), 50).alias("app_name"),
        first_number(line, "duration").alias("duration"),
        first_number(line, "lockWaitTime").alias("lock_wait_time"),
        first_number(line, "lockTime").alias("lock_time"),
        contains_ci(line, "deadlock").alias("is_deadlock"),
        contains_ci(line, "exception", "error").alias("is_exception"),
        contains_ci(line, "ttimeout").alias("is_timeout"),
        cut(line, 1000).alias("raw_line"),
    )
    return df.dropDuplicates(LINE_KEY) if dedupe else df


def names_lock_type(line: Column) -> Column:
    """Whether a lock type stands anywhere in the line, which is found much faster than the words of a line are taken apart."""
    return reduce(or_, [line.contains(t) for t in LOCK_EVENT_TYPES])


def may_name_lock_type(line: Column) -> Column:
    """The same for a line as it was read: one with bytes that cleaning removes may name a type only afterwards."""
    return names_lock_type(line) | line.contains("\ufffd") | ~F.is_valid_utf8(line)


def lock_event_type(line: Column) -> Column:
    """The word right after the timestamp, else the first ``,WORD,`` of the line, when it is a lock type."""
    after_ts = F.regexp_extract(line, TIMESTAMP_PREFIX + r"[ ,]([A-Z_]+)", 2)
    fallback = F.regexp_extract(line, r",([A-Z_]+),", 1)
    types = list(LOCK_EVENT_TYPES)
    # Most lines name no lock type at all, so their words are not taken apart.
    return F.when(names_lock_type(line), F.when(after_ts.isin(types), after_ts).when(fallback.isin(types), fallback))


def parse_lock_events(lines: DataFrame, dedupe: bool = True) -> DataFrame:
    """Lines of type LOCK, DEADLOCK, TTIMEOUT or SDBL as ``lock_events`` rows.

    The type is tested before any other field is extracted, so the wide field
    extraction runs on lock lines only.
    """
    line = F.col("line")
    df = _with_time(typed_lines(lines).where(F.col("event_type").isNotNull())).select(
        "host", "file_path", "line_no", "event_date", "event_hour", "event_minute", "event_datetime",
        "event_type",
        first_number(line, "session").alias("session_id"),
        first_number(line, "transaction").alias("transaction_id"),
        cut(first_quoted(line, "userName"), 100).alias("user_name"),
        cut(first_bare(line, "processName"), 50).alias("process_name"),
        cut(first_optionally_quoted(line, "tableName"), 200).alias("table_name"),
        cut(first_optionally_quoted(line, "lockType"), 20).alias("lock_type"),
        cut(first_optionally_quoted(line, "lockMode"), 20).alias("lock_mode"),
        cut(first_optionally_quoted(line, "lockName"), 200).alias("lock_name"),
        first_number(line, "lockWaitTime").alias("lock_wait_time"),
        first_number(line, "lockTime").alias("lock_time"),
        first_number(line, "dbpid").alias("dbpid"),
        F.lit("").alias("raw_line"),
    )
    return df.dropDuplicates(LINE_KEY) if dedupe else df


# Keys of a legacy line, tried in this order on each comma-separated part; the first
# key found anywhere in the part claims it.  Integer keys carry digits, the others a
# double-quoted text.  ``data`` and ``block`` claim a part but are not stored.
LEGACY_KEYS = [
    ("duration", "duration", True), ("waitTime", "wait_time", True), ("lockTime", "lock_time", True),
    ("transaction", "transaction", True), ("connection", "connection", True), ("session", "session", True),
    ("user", "user", False), ("computer", "computer", False), ("app-id", "app_id", False),
    ("data", "data", False), ("context", "context", False), ("dbms", "dbms", False),
    ("dbpid", "dbpid", True), ("block", "block", False), ("func", "func", False),
]

LEGACY_TIME = r"^(\d{2}):(\d{2}):(\d{2})\.(\d{3})$"


def _legacy_pattern(key: str, numeric: bool) -> str:
    return key + (r"=(\d+)" if numeric else r'="([^"]*)"')


def parse_legacy_log(lines: DataFrame, date_format: str = "yyyyMMdd", dedupe: bool = True) -> DataFrame:
    """Legacy comma-separated lines (time only) as ``techlog`` rows.

    The date comes from the first 8 digits of the file name read with
    ``date_format``.  Lines need at least 5 comma-separated parts.  A first part
    with fewer than two colons leaves the time null; otherwise it must be
    ``HH:mm:ss.SSS`` with a valid hour, minute and second, or the line is dropped.
    In later parts the last occurrence of a key wins; a quoted value cut by a comma
    matches no key.
    """
    # A line that starts with a date is of the current format: its first part is no legacy time.
    src = typed_lines(lines).where(F.col("event_datetime").isNull())
    parts = F.split(F.col("line"), ",", -1)
    df = src.withColumn("_parts", parts).where(F.size("_parts") >= 5)
    head = F.col("_parts")[0]
    colons = F.size(F.split(head, ":", -1)) - 1
    h = to_number(F.regexp_extract(head, LEGACY_TIME, 1), "int")
    m = to_number(F.regexp_extract(head, LEGACY_TIME, 2), "int")
    s = to_number(F.regexp_extract(head, LEGACY_TIME, 3), "int")
    ms = to_number(F.regexp_extract(head, LEGACY_TIME, 4), "int")
    valid_time = head.rlike(LEGACY_TIME) & (h < 24) & (m < 60) & (s < 60)
    df = df.where((colons < 2) | valid_time)
    no_time = colons < 2

    def tag(part: Column) -> Column:
        expr = None
        for key, name, numeric in LEGACY_KEYS:
            pat = _legacy_pattern(key, numeric)
            # A number followed by anything else, such as 12abc, claims the part but gives no value.
            value = F.struct(F.lit(name).alias("k"), F.regexp_extract(part, pat + "$" * numeric, 1).alias("v"))
            # Most parts lack most keys, which a plain search settles sooner than a pattern.
            claims = part.contains(key + "=") & part.rlike(pat)
            expr = F.when(claims, value) if expr is None else expr.when(claims, value)
        return expr

    tagged = F.filter(F.transform(F.slice(F.col("_parts"), 2, 1 << 30), tag), lambda x: x.isNotNull())
    df = df.withColumn("_tags", F.reverse(tagged)).withColumns({"_keys": F.col("_tags.k"), "_values": F.col("_tags.v")})

    def last_value(name: str) -> Column:
        return F.get("_values", F.array_position("_keys", name).cast("int") - 1)

    digits = F.regexp_extract(file_name(F.col("file_path")), r"(\d{8})", 1)
    out = [
        "host", "file_path", "line_no",
        F.when(digits != "", F.try_to_date(digits, date_format)).alias("event_date"),
        F.when(~no_time, h).alias("hour"), F.when(~no_time, m).alias("minute"),
        F.when(~no_time, s).alias("second"), F.when(~no_time, ms).alias("millisecond"),
    ]
    for key, name, numeric in LEGACY_KEYS:
        if name in ("data", "block"):
            continue
        v = last_value(name)
        out.append((to_number(v) if numeric else v).alias(name))
    out.append(F.col("line").alias("raw_line"))
    order = ["host", "file_path", "line_no", "event_date", "hour", "minute", "second", "millisecond",
             "duration", "wait_time", "lock_time", "transaction", "connection", "session", "user", "computer",
             "app_id", "context", "dbms", "dbpid", "func", "raw_line"]
    df = df.select(*out).select(*order)
    return df.dropDuplicates(LINE_KEY) if dedupe else df


def ingest_stats(lines: DataFrame) -> DataFrame:
    """Per-file and total counts of lines read, kept, skipped and in error.

    skipped: blank or not starting with ``dddddddd dd:dd:dd.ddd``; errors: that shape
    but an impossible date or time; rows_kept: a valid timestamp.  numeric_overflows
    counts kept lines whose session, duration, lockWaitTime or lockTime digits exceed
    a signed 64-bit value.  The total row has a null ``file_path``.
    """
    src = current_log_lines(lines).dropDuplicates(LINE_KEY)
    line = F.col("line")
    shaped = line_timestamp_text(line) != ""
    kept = line_timestamp(line).isNotNull()
    overflow = None
    for key in ("session", "duration", "lockWaitTime", "lockTime"):
        digits = F.regexp_extract(line, key + r"=(\d+)", 1)
        o = (digits != "") & digits.try_cast("bigint").isNull()
        overflow = o if overflow is None else (overflow | o)
    per_file = (src.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("lines_read"),
        F.count_if(kept).alias("rows_kept"),
        F.count_if(~shaped).alias("skipped"),
        F.count_if(shaped & ~kept).alias("errors"),
        F.count_if(kept & overflow).alias("numeric_overflows"))
        .withColumn("files", F.lit(1).cast("long")))
    cols = ["files", "lines_read", "rows_kept", "skipped", "errors", "numeric_overflows"]
    total = per_file.agg(*[F.sum(c).cast("long").alias(c) for c in cols]).select(
        F.lit(None).cast("string").alias("file_path"), *cols)
    return per_file.select("file_path", *cols).unionByName(total)
