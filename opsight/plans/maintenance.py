"""Upkeep of the stored tables: each keeps its rows for a set time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsight.operators.workload import as_of_ts
from opsight.plans import events, monitoring, stored_tables
from opsight.plans.retention import expire
from opsight.session import DEFAULT_AS_OF, scratch_path

# Stored table, its date column and how long rows stay.
KEEP = [
    ("disk_usage", "date", "90 DAYS"), ("disk_forecast", "metric_date", "90 DAYS"), ("disk_alerts", "run_date", "180 DAYS"),
    ("session_events", "event_date", "3 MONTHS"), ("lock_events", "event_date", "3 MONTHS"), ("techlog", "event_date", "6 MONTHS"),
]


def _stored(spark: SparkSession, root: str, name: str) -> DataFrame:
    return events.stored(spark, root, name) if name in events.PARSERS else stored_tables.read_table(spark, f"{root}/{name}")


def apply_retention(spark: SparkSession, root: str, as_of: str) -> DataFrame:
    """Drop what each stored table under ``root`` has held longer than its time, and report the counts.

    Rows dated strictly before the cutoff go; rows without a date stay.  Another run at the same time removes nothing.
    """
    def count(name: str) -> int:
        return _stored(spark, root, name).count()

    report: list[tuple[str, dt.date, int, int, int]] = []
    for name, column, time in KEEP:
        cutoff = spark.range(1).select(F.to_date(F.to_date(as_of_ts(as_of)) - F.expr(f"INTERVAL {time}"))).first()[0]
        before = count(name)
        expire(spark, f"{root}/{name}", column, cutoff)
        after = count(name)
        report.append((name, cutoff, before, before - after, after))
    return spark.createDataFrame(report, "table_name string, cutoff date, rows_before long, rows_removed long, rows_after long")


def cleanup_old_data(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF, root: str | None = None) -> DataFrame:
    """Bring the event and disk tables under ``root`` up to date, then apply their keep times.

    Without ``root``, the tables are loaded into a folder of their own, so that reports over the whole history keep theirs.
    """
    root = root or scratch_path(spark, "stored")
    events.load_events(spark, base_dir, root)
    monitoring.store_disk_results(monitoring.usage(spark, base_dir), root)
    return apply_retention(spark, root, as_of)
