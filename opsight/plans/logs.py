"""Jobs over the server log lines: ingestion, rollups, workload and lock reports.

Each job takes a session and the folder holding the raw tables and returns a
DataFrame.  Reports read the stored event tables (see `plans.events`), and of those only
the months they need.  ``as_of`` defaults to the end of the sample
fleet's observed span and can be passed explicitly.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsight.operators import deadlocks, ingest, locks, rollups, sessions, workload
from opsight.plans import stored_tables
from opsight.plans.events import events, job_dir
from opsight.session import DEFAULT_AS_OF, scratch_path
from opsight.sources.tables import read_table


def session_events(spark: SparkSession, base_dir: str, as_of: str | None = None, days: int | None = None) -> DataFrame:
    return events(spark, base_dir, "session_events", as_of, days)


def lock_events(spark: SparkSession, base_dir: str, as_of: str | None = None, days: int | None = None) -> DataFrame:
    return events(spark, base_dir, "lock_events", as_of, days)


def legacy_techlog(spark: SparkSession, base_dir: str, as_of: str | None = None, days: int | None = None) -> DataFrame:
    return events(spark, base_dir, "techlog", as_of, days)


# Ingestion -----------------------------------------------------------------------------------

def ingest_session_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed session-event rows of every timestamped log line."""
    return session_events(spark, base_dir)


def ingest_lock_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed lock-event rows of LOCK, DEADLOCK, TTIMEOUT and SDBL lines."""
    return lock_events(spark, base_dir)


def ingest_legacy_techlog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Legacy-format lines as techlog rows, dated by their file name."""
    return legacy_techlog(spark, base_dir)


def ingest_file_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines read, kept, skipped and in error per log file, plus a total row."""
    return ingest.ingest_stats(read_table(spark, base_dir, "techlog_lines"))


# Rollups -------------------------------------------------------------------------------------

def session_hourly_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollups.session_hourly_stats(session_events(spark, base_dir))


def approx_session_hourly_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollups.approx_session_hourly_stats(session_events(spark, base_dir))


def lock_hourly_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollups.lock_hourly_stats(lock_events(spark, base_dir))


def lock_table_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollups.lock_table_stats(lock_events(spark, base_dir))


def approx_lock_table_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollups.approx_lock_table_stats(lock_events(spark, base_dir))


def lock_user_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollups.lock_user_stats(lock_events(spark, base_dir))


def techlog_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollups.techlog_hourly(legacy_techlog(spark, base_dir))


def hourly_session_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollups.hourly_session_metrics(rollups.session_metrics_from_techlog(legacy_techlog(spark, base_dir)))


def concurrent_sessions(spark: SparkSession, base_dir: str, idle_seconds: int = 3600) -> DataFrame:
    """Sessions open at once per host and day, at the peak."""
    return sessions.concurrent_sessions(session_events(spark, base_dir), idle_seconds)


# Workload reports on the legacy techlog ------------------------------------------------------

def slowest_contexts(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return workload.slowest_contexts(legacy_techlog(spark, base_dir, as_of, 1), as_of)


def daily_lock_time(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return workload.daily_lock_time(legacy_techlog(spark, base_dir, as_of, 30), as_of)


def top_users_by_load(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return workload.top_users_by_load(legacy_techlog(spark, base_dir, as_of, 7), as_of)


def deadlock_hours(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return workload.deadlock_hours(legacy_techlog(spark, base_dir, as_of, 31), as_of)


def load_by_hour_of_day(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return workload.load_by_hour_of_day(legacy_techlog(spark, base_dir, as_of, 7), as_of)


def daily_workload(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return workload.daily_workload(legacy_techlog(spark, base_dir, as_of, 60), as_of)


def top_errors(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return workload.top_errors(legacy_techlog(spark, base_dir, as_of, 7), as_of)


def daily_activity_zscore(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return workload.daily_activity_zscore(legacy_techlog(spark, base_dir, as_of, 31), as_of)


# Lock analysis -------------------------------------------------------------------------------

def lock_daily_stats(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return locks.lock_daily_stats(lock_events(spark, base_dir, as_of, 30), as_of)


def lock_hourly_trend(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return locks.lock_hourly_trend(lock_events(spark, base_dir, as_of, 8), as_of)


def top_lock_tables(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return locks.top_lock_tables(lock_events(spark, base_dir, as_of, 8), as_of)


def top_lock_users(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return locks.top_lock_users(lock_events(spark, base_dir, as_of, 8), as_of)


def conflict_pairs(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return locks.conflict_pairs(lock_events(spark, base_dir, as_of, 8), as_of)


def locks_by_hour_of_day(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return locks.locks_by_hour_of_day(lock_events(spark, base_dir, as_of, 8), as_of)


def lock_moving_average(spark: SparkSession, base_dir: str) -> DataFrame:
    return locks.lock_moving_average(lock_events(spark, base_dir))


def deadlock_forecast(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return locks.deadlock_forecast(locks.lock_daily_stats(lock_events(spark, base_dir, as_of, 30), as_of, 30))


def deadlock_check(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Deadlock risk of every known host, stored once per host and hour.

    Of months before the last week, only the hosts' names are read.
    """
    checks = locks.deadlock_check(lock_events(spark, base_dir, as_of, 8), as_of, known=lock_events(spark, base_dir))
    return stored_tables.store_hour(checks, job_dir(spark, base_dir, "checks") + "/deadlock_checks", as_of)


def lock_trend_report(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return locks.lock_trend_report(locks.lock_daily_stats(lock_events(spark, base_dir, as_of, 30), as_of, 30))


# Deadlock history ----------------------------------------------------------------------------

def deadlock_incidents(spark: SparkSession, base_dir: str, gap_minutes: int = 15) -> DataFrame:
    """Deadlocks grouped into incidents, with the tables involved and the errors and slow queries around them."""
    return deadlocks.deadlock_incidents(lock_events(spark, base_dir), read_table(spark, base_dir, "user_errors"),
                                        read_table(spark, base_dir, "slow_queries"), gap_minutes)


def deadlock_warning_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each risk level of the hourly check was followed by a deadlock."""
    return deadlocks.warning_quality(lock_events(spark, base_dir))


def train_deadlock_model(spark: SparkSession, base_dir: str, test_days: int = 28) -> DataFrame:
    """Learn each host's chance of a deadlock in the coming hour, store the model, and judge the last ``test_days`` with it.

    The forest sees only hours before ``test_days`` days before the last event's date.
    """
    hours = deadlocks.lock_hours(lock_events(spark, base_dir))
    rows = deadlocks.deadlock_features(hours)
    start = hours.agg(F.date_sub(F.to_date(F.max("hour")), test_days).cast("timestamp")).first()[0]
    later = F.col("hour") >= F.lit(start)
    path = scratch_path(spark, "deadlock-model")
    deadlocks.fit_deadlock_model(rows.filter(~later)).save(path)
    return deadlocks.deadlock_probability(PipelineModel.load(path), rows.filter(later))
