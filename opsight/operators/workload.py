"""Workload reports over the legacy ``techlog`` table.

``as_of`` replaces the wall clock.  "The last N dates" means
``event_date`` in ``[date(as_of) - N, date(as_of)]``.  Top-k reports rank per key
with ``row_number`` so a fleet is answered in one pass, ties broken by name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def as_of_ts(as_of: str) -> Column:
    return F.to_timestamp(F.lit(as_of))


def last_dates(date_col: str, as_of: str, days: int) -> Column:
    d = F.to_date(as_of_ts(as_of))
    return F.col(date_col).between(F.date_sub(d, days), d)


def top_k(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int | None) -> DataFrame:
    """Rows ranked 1..k per key by ``order``; ``rank`` first after the keys."""
    w = Window.partitionBy(*keys).orderBy(*order)
    ranked = df.withColumn("rank", F.row_number().over(w))
    if k is not None:
        ranked = ranked.where(F.col("rank") <= k)
    return ranked


def slowest_contexts(techlog: DataFrame, as_of: str, k: int = 20, keys: Sequence[str] = ("host",)) -> DataFrame:
    """Contexts with the highest mean duration in the current and previous clock hour of today."""
    ts = as_of_ts(as_of)
    rows = techlog.where((F.col("event_date") == F.to_date(ts)) & (F.col("hour") >= F.hour(ts) - 1)
                         & (F.col("hour") <= F.hour(ts)))
    agg = rows.groupBy(*keys, "context").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("duration").alias("avg_duration"),
        F.max("duration").alias("max_duration"), F.sum("duration").alias("total_duration"))
    out = top_k(agg, keys, [F.col("avg_duration").desc_nulls_last(), F.col("context").asc_nulls_last()], k)
    return out.select(*keys, F.col("rank").cast("int"), "context", "rows", "avg_duration", "max_duration",
                      "total_duration")


def daily_lock_time(techlog: DataFrame, as_of: str, days: int = 30, keys: Sequence[str] = ("host",)) -> DataFrame:
    """Per date: operations, total and mean lock time, and locks held longer than one second."""
    return techlog.where(last_dates("event_date", as_of, days)).groupBy(*keys, "event_date").agg(
        F.count(F.lit(1)).alias("operations"),
        F.coalesce(F.sum("lock_time"), F.lit(0)).cast("long").alias("total_lock_time"),
        F.avg("lock_time").alias("avg_lock_time"),
        F.count_if(F.col("lock_time") > 1_000_000).alias("long_locks"))


def top_users_by_load(techlog: DataFrame, as_of: str, days: int = 7, k: int = 20,
                      keys: Sequence[str] = ("host",)) -> DataFrame:
    """Users with the largest total duration, with counts and distinct sessions."""
    rows = techlog.where(last_dates("event_date", as_of, days) & F.col("user").isNotNull() & (F.col("user") != ""))
    agg = rows.groupBy(*keys, "user").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("duration").alias("avg_duration"),
        F.sum("duration").alias("total_duration"), F.count_distinct("session").alias("sessions"))
    out = top_k(agg, keys, [F.col("total_duration").desc_nulls_last(), F.col("user").asc()], k)
    return out.select(*keys, F.col("rank").cast("int"), "user", "rows", "avg_duration", "total_duration", "sessions")


def deadlock_hours(techlog: DataFrame, as_of: str, days: int = 30, keys: Sequence[str] = ("host",)) -> DataFrame:
    """Hours in which lock-holding lines mention a deadlock, newest first."""
    rows = techlog.where(last_dates("event_date", as_of, days) & F.col("hour").isNotNull()
                         & (F.col("lock_time") > 0))
    agg = rows.groupBy(*keys, "event_date", "hour").agg(
        F.count_if(F.lower("raw_line").contains("deadlock")).alias("deadlocks"),
        F.avg("lock_time").alias("avg_lock_time"), F.max("lock_time").alias("max_lock_time"))
    return agg.where(F.col("deadlocks") > 0).orderBy(F.col("event_date").desc(), F.col("hour").desc(), *keys)


def load_by_hour_of_day(techlog: DataFrame, as_of: str, days: int = 7, keys: Sequence[str] = ("host",)) -> DataFrame:
    """Per hour of day: distinct sessions, mean wait and mean duration."""
    rows = techlog.where(last_dates("event_date", as_of, days) & F.col("hour").isNotNull())
    return rows.groupBy(*keys, "hour").agg(
        F.count_distinct("session").alias("sessions"), F.avg("wait_time").alias("avg_wait"),
        F.avg("duration").alias("avg_duration"))


def daily_workload(techlog: DataFrame, as_of: str, days: int = 60, keys: Sequence[str] = ("host",)) -> DataFrame:
    """Per date: operations, total and peak duration and mean lock time."""
    return techlog.where(last_dates("event_date", as_of, days)).groupBy(*keys, "event_date").agg(
        F.count(F.lit(1)).alias("operations"),
        F.coalesce(F.sum("duration"), F.lit(0)).cast("long").alias("total_duration"),
        F.max("duration").alias("peak_duration"), F.avg("lock_time").alias("avg_lock_time"))


# Text after "Exception in <where>: " up to a newline or the end of the line.
ERROR_TEXT = r"Exception in .*?: ([^\n]*)"


def top_errors(techlog: DataFrame, as_of: str, days: int = 7, k: int = 20, keys: Sequence[str] = ("host",)) -> DataFrame:
    """The most frequent exception texts with the number of sessions they hit."""
    rows = techlog.where(last_dates("event_date", as_of, days) & F.col("raw_line").contains("Exception"))
    rows = rows.withColumn("error_text", F.regexp_extract("raw_line", ERROR_TEXT, 1))
    agg = rows.groupBy(*keys, "error_text").agg(F.count(F.lit(1)).alias("occurrences"),
                                                F.count_distinct("session").alias("sessions"))
    out = top_k(agg, keys, [F.col("occurrences").desc(), F.col("error_text").asc()], k)
    return out.select(*keys, F.col("rank").cast("int"), "error_text", "occurrences", "sessions")


def daily_activity_zscore(techlog: DataFrame, as_of: str, days: int = 30, keys: Sequence[str] = ("host",)) -> DataFrame:
    """Daily rows and sessions with the z-score of the count against the last seven daily rows."""
    daily = techlog.where(last_dates("event_date", as_of, days)).groupBy(*keys, "event_date").agg(
        F.count(F.lit(1)).alias("operations"), F.count_distinct("session").alias("sessions"))
    w = Window.partitionBy(*keys).orderBy("event_date").rowsBetween(-6, 0)
    out = (daily.withColumn("mean_7", F.avg("operations").over(w))
           .withColumn("std_7", F.stddev_samp("operations").over(w)))
    z = F.when(F.col("std_7").isNotNull() & (F.col("std_7") != 0) & ~F.isnan("std_7"),
               (F.col("operations") - F.col("mean_7")) / F.col("std_7"))
    return out.withColumn("std_7", F.when(~F.isnan("std_7"), F.col("std_7"))).withColumn("zscore", z)
