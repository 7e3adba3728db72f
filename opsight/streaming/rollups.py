"""Lock rollups kept current from the log stream: hours and days are rolled up once, when the watermark has passed them.

The rollups are those of the batch reports, computed over only the hours or days that have just closed and stored by key.
Lines that arrive later stay in the stored events; `repair_lock_rollups` counts them.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsight.operators import rollups
from opsight.plans.events import append_events, stored, unique_lines
from opsight.plans.stored_tables import read_versions, replace_rows
from opsight.sources.tables import SCHEMAS
from opsight.streaming.checks import HOUR, latest, run_to_end, since
from opsight.streaming.logs import file_stream

DAY = dt.timedelta(days=1)


def hourly_with_sums(locks: DataFrame) -> DataFrame:
    """Hourly lock statistics with total waits and holds, so that means over longer times can be built from hours."""
    sums = [F.round(F.col(f"avg_{c}") * F.col("locks")).cast("long").alias(f"sum_{c}") for c in ("wait", "hold")]
    return rollups.lock_hourly_stats(locks).select("*", *sums)


# Stored table: its rollup, its key and the time that one row covers.
LOCK_ROLLUPS = {
    "lock_hourly_stats": (hourly_with_sums, ["host", "event_date", "event_hour"], HOUR),
    "lock_table_stats": (rollups.lock_table_stats, ["host", "event_date", "table_name"], DAY),
    "lock_user_stats": (rollups.lock_user_stats, ["host", "event_date", "user_name"], DAY),
}


def _reached(spark: SparkSession, root: str, name: str) -> dt.datetime | None:
    """The end of the last hour or day that a stored rollup covers."""
    rows, (_, keys, step) = read_versions(spark, os.path.join(root, name)), LOCK_ROLLUPS[name]
    if rows is None:
        return None
    hour = F.col("event_hour") if "event_hour" in keys else F.lit(0)
    last = latest(rows.filter(~F.col("marker")).withColumn("start", F.col("event_date").cast("timestamp") + F.make_dt_interval(hours=hour)), "start")
    return last and last + step


def close_lock_rollups(spark: SparkSession, root: str, closed: dt.datetime) -> None:
    """Roll up the stored lock events of all hours and days that end at or before ``closed`` and are not rolled up yet."""
    for name, (roll_up, keys, step) in LOCK_ROLLUPS.items():
        end = closed if step == HOUR else closed.replace(hour=0)
        events = since(stored(spark, root, "lock_events"), "event_datetime", _reached(spark, root, name))
        replace_rows(roll_up(events.filter(F.col("event_datetime") < F.lit(end)).drop("month")), os.path.join(root, name), keys, "event_date")


def repair_lock_rollups(spark: SparkSession, root: str, month: str) -> None:
    """Build the rollups of a month (``yyyy-MM``) anew from all its stored events, as far as the stream has rolled it up."""
    for name, (roll_up, keys, _) in LOCK_ROLLUPS.items():
        end = _reached(spark, root, name)
        if end is not None:
            events = stored(spark, root, "lock_events").filter((F.col("month") == month) & (F.col("event_datetime") < F.lit(end)))
            replace_rows(roll_up(events.drop("month")), os.path.join(root, name), keys, "event_date")


def stream_lock_rollups(spark: SparkSession, lines_path: str, root: str, watermark_hours: int = 2,
                        max_files_per_trigger: int | None = None) -> None:
    """Read the log stream to its end, storing lock events and the rollups of every hour and day that has closed."""
    def write(batch: DataFrame, batch_id: int) -> None:
        append_events(unique_lines(batch, "lock_events"), root, "lock_events")
        newest = latest(stored(spark, root, "lock_events"), "event_datetime")
        if newest is not None:
            close_lock_rollups(spark, root, (newest - watermark_hours * HOUR).replace(minute=0, second=0, microsecond=0))

    run_to_end(file_stream(spark, lines_path, SCHEMAS["techlog_lines"], max_files_per_trigger), write, root, "lock_rollups")
