"""Hourly and daily rollups of the event tables.

True aggregates per group: counts, sums, means, maxima, exact distinct counts and
exactly interpolated 95th percentiles (``percentile`` at rank 0.95*(n-1)).  The
``approx_*`` variants trade the exact distincts and percentile for mergeable
sketches (HyperLogLog and a quantile summary) when a fleet's groups are large.
All aggregates combine partially on the map side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Distinct-count sketches of 2^14 registers have a relative deviation of 0.8%: a 5% error is six deviations away.
SKETCH_BITS = 14


def calendar_flags(date_col: str, hour_col: str) -> list[Column]:
    """is_weekend (Saturday or Sunday) and is_work_hour (hours 9 to 18 inclusive) as 0/1."""
    return [F.when(F.dayofweek(date_col).isin(1, 7), 1).otherwise(0).alias("is_weekend"),
            F.when(F.col(hour_col).between(9, 18), 1).otherwise(0).alias("is_work_hour")]


def p95(col: str) -> Column:
    return F.percentile(F.col(col), F.lit(0.95))


def approx_distinct(col: str) -> Column:
    """Estimated number of distinct values; the sketch of a small group is no larger than its values.

    Sketches leave out the empty text, which counts as a value here, so values get a first character.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), F.col(col).cast("string")), F.lit(SKETCH_BITS)))


def session_hourly_stats(sessions: DataFrame, keys: Sequence[str] = ("host",)) -> DataFrame:
    """Per key, date and hour: event rows, distinct users and computers, duration and wait statistics,
    flag sums, events per minute and calendar flags."""
    g = [*keys, "event_date", "event_hour"]
    main = sessions.groupBy(*g).agg(
        F.count(F.lit(1)).alias("total_sessions"),
        F.count_distinct("user_name").alias("users"),
        F.count_distinct("computer_name").alias("computers"),
        F.avg("duration").alias("avg_duration"),
        p95("duration").alias("p95_duration"),
        F.max("duration").alias("max_duration"),
        F.avg("lock_wait_time").alias("avg_wait"),
        F.sum("lock_wait_time").alias("total_wait"),
        F.sum("is_deadlock").cast("long").alias("deadlocks"),
        F.sum("is_exception").cast("long").alias("exceptions"),
        F.sum("is_timeout").cast("long").alias("timeouts"),
    )
    per_minute = (sessions.groupBy(*g, "event_minute").agg(F.count(F.lit(1)).alias("n"))
                  .groupBy(*g).agg(F.max("n").alias("max_events_per_minute")))
    return (main.join(per_minute, g)
            .select(*g, "total_sessions", "users", "computers", "avg_duration", "p95_duration", "max_duration",
                    "avg_wait", "total_wait", "deadlocks", "exceptions", "timeouts",
                    (F.col("total_sessions") / 60.0).alias("avg_events_per_minute"), "max_events_per_minute",
                    *calendar_flags("event_date", "event_hour")))


def approx_session_hourly_stats(sessions: DataFrame, keys: Sequence[str] = ("host",)) -> DataFrame:
    """:func:`session_hourly_stats` counts with sketched distinct users and computers and p95."""
    g = [*keys, "event_date", "event_hour"]
    return sessions.groupBy(*g).agg(
        F.count(F.lit(1)).alias("total_sessions"),
        approx_distinct("user_name").alias("users"),
        approx_distinct("computer_name").alias("computers"),
        F.percentile_approx("duration", 0.95, 10000).alias("p95_duration"),
        F.max("duration").alias("max_duration"))


def _is(col: str, value: str) -> Column:
    return F.col(col) == value


def _lock_counts() -> list[Column]:
    return [F.count(F.lit(1)).alias("locks"),
            F.count_if(_is("event_type", "DEADLOCK")).alias("deadlocks"),
            F.count_if(_is("event_type", "TTIMEOUT")).alias("timeouts")]


def most_frequent(df: DataFrame, group: Sequence[str], col: str, out: str) -> DataFrame:
    """Per group, the most frequent value of ``col`` (ties to the smallest value)."""
    counts = df.groupBy(*group, col).agg(F.count(F.lit(1)).alias("_n"))
    return counts.groupBy(*group).agg(
        F.min_by(F.col(col), F.struct(-F.col("_n"), F.col(col))).alias(out))


def lock_hourly_stats(locks: DataFrame, keys: Sequence[str] = ("host",)) -> DataFrame:
    """Per key, date and hour: counts, wait and hold statistics, distinct tables, sessions,
    transactions and users, the busiest non-empty table and calendar flags."""
    g = [*keys, "event_date", "event_hour"]
    main = locks.groupBy(*g).agg(
        *_lock_counts(),
        F.avg("lock_wait_time").alias("avg_wait"),
        F.max("lock_wait_time").alias("max_wait"),
        F.min("lock_wait_time").alias("min_wait"),
        p95("lock_wait_time").alias("p95_wait"),
        F.avg("lock_time").alias("avg_hold"),
        F.max("lock_time").alias("max_hold"),
        F.count_distinct("table_name").alias("tables"),
        F.count_distinct("session_id").alias("sessions"),
        F.count_distinct("transaction_id").alias("transactions"),
        F.count_distinct("user_name").alias("users"))
    top = most_frequent(locks.where(F.col("table_name") != ""), g, "table_name", "top_table")
    return (main.join(top, g, "left")
            .select(*g, "locks", "deadlocks", "timeouts", "avg_wait", "max_wait", "min_wait", "p95_wait",
                    "avg_hold", "max_hold", "tables", "sessions", "transactions", "users", "top_table",
                    (F.col("locks") / 60.0).alias("lock_intensity"),
                    F.col("deadlocks").cast("double").alias("deadlock_rate"),
                    *calendar_flags("event_date", "event_hour")))


def lock_table_stats(locks: DataFrame, keys: Sequence[str] = ("host",)) -> DataFrame:
    """Per key, date and non-empty table: counts, wait and hold statistics and distinct
    sessions, transactions and users."""
    g = [*keys, "event_date", "table_name"]
    return (locks.where(F.col("table_name") != "").groupBy(*g).agg(
        *_lock_counts(),
        F.avg("lock_wait_time").alias("avg_wait"),
        F.max("lock_wait_time").alias("max_wait"),
        p95("lock_wait_time").alias("p95_wait"),
        F.avg("lock_time").alias("avg_hold"),
        F.max("lock_time").alias("max_hold"),
        F.count_distinct("session_id").alias("sessions"),
        F.count_distinct("transaction_id").alias("transactions"),
        F.count_distinct("user_name").alias("users"))
        .withColumn("growth_rate", F.lit(0.0)))


def approx_lock_table_stats(locks: DataFrame, keys: Sequence[str] = ("host",)) -> DataFrame:
    """:func:`lock_table_stats` with sketched distinct sessions and users and p95 wait."""
    g = [*keys, "event_date", "table_name"]
    return locks.where(F.col("table_name") != "").groupBy(*g).agg(
        F.count(F.lit(1)).alias("locks"),
        F.count_if(_is("event_type", "DEADLOCK")).alias("deadlocks"),
        F.max("lock_wait_time").alias("max_wait"),
        F.percentile_approx("lock_wait_time", 0.95, 10000).alias("p95_wait"),
        approx_distinct("session_id").alias("sessions"),
        approx_distinct("user_name").alias("users"))


def lock_user_stats(locks: DataFrame, keys: Sequence[str] = ("host",)) -> DataFrame:
    """Per key, date and non-empty user: counts, wait and distinct tables and sessions."""
    g = [*keys, "event_date", "user_name"]
    return locks.where(F.col("user_name") != "").groupBy(*g).agg(
        *_lock_counts(),
        F.avg("lock_wait_time").alias("avg_wait"),
        F.max("lock_wait_time").alias("max_wait"),
        F.count_distinct("table_name").alias("tables"),
        F.count_distinct("session_id").alias("sessions"))


def techlog_hourly(techlog: DataFrame, keys: Sequence[str] = ("host",)) -> DataFrame:
    """Per key, date and hour of the legacy techlog: rows, duration, wait and lock-time statistics,
    distinct sessions, users and computers, and lines mentioning ``Exception``."""
    g = [*keys, "event_date", "hour"]
    return (techlog.where(F.col("event_date").isNotNull() & F.col("hour").isNotNull()).groupBy(*g).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("duration").alias("avg_duration"),
        F.max("duration").alias("max_duration"),
        p95("duration").alias("p95_duration"),
        F.coalesce(F.sum("wait_time"), F.lit(0)).cast("long").alias("sum_wait"),
        F.avg("wait_time").alias("avg_wait"),
        F.coalesce(F.sum("lock_time"), F.lit(0)).cast("long").alias("sum_lock_time"),
        F.avg("lock_time").alias("avg_lock_time"),
        F.count_if(F.col("lock_time") > 0).alias("lock_rows"),
        F.count_distinct("session").alias("sessions"),
        F.count_distinct("user").alias("users"),
        F.count_distinct("computer").alias("computers"),
        F.count_if(F.col("raw_line").contains("Exception")).alias("exception_rows")))


def session_metrics_from_techlog(techlog: DataFrame) -> DataFrame:
    """Legacy ``session_metrics`` rows built from techlog rows that have a date and time."""
    t = techlog.where(F.col("event_date").isNotNull() & F.col("hour").isNotNull())
    seconds = F.col("second").cast("decimal(8,3)") + F.col("millisecond").cast("decimal(8,3)") / 1000
    event_time = F.make_timestamp(F.year("event_date"), F.month("event_date"), F.dayofmonth("event_date"),
                                  F.col("hour"), F.col("minute"), seconds)
    return t.select(
        "host", event_time.alias("event_time"), F.col("session").cast("string").alias("session_id"),
        F.col("user").alias("user_name"), F.col("computer"),
        F.col("duration").cast("double").alias("duration"),
        F.col("lock_time").cast("double").alias("lock_time"),
        F.col("wait_time").cast("double").alias("wait_time"),
        F.when(F.col("context").contains("Exception"), F.col("context")).alias("error"))


def hourly_session_metrics(metrics: DataFrame, keys: Sequence[str] = ("host",)) -> DataFrame:
    """Per key and clock hour of ``session_metrics``: distinct sessions, rows, duration mean and p95,
    lock time and error rows."""
    return (metrics.withColumn("hour_start", F.date_trunc("hour", "event_time"))
            .groupBy(*keys, "hour_start").agg(
                F.count_distinct("session_id").alias("sessions"),
                F.count(F.lit(1)).alias("rows"),
                F.avg("duration").alias("avg_duration"),
                p95("duration").alias("p95_duration"),
                F.sum("lock_time").alias("sum_lock_time"),
                F.avg("lock_time").alias("avg_lock_time"),
                F.count_if(F.col("lock_time") > 0).alias("lock_rows"),
                F.count_if(F.col("error").isNotNull()).alias("error_rows")))
