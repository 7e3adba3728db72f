"""Hourly checks and metric rules over streams, each hour or instant judged once, when the watermark has passed it.

A micro-batch first adds its events to stored tables, leaving out what they hold already.  Then
everything between the last stored result and the watermark is judged in one plan, with the
operators of the batch reports, over just the trailing window that they need.  Results carry
their own progress, so a replayed batch or a restart finds its hours done and adds nothing.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsight.operators import anomalies, deadlocks, metrics
from opsight.plans.events import append_events, exists, stored, unique_lines
from opsight.sources.tables import SCHEMAS
from opsight.streaming.logs import file_stream

HOUR = dt.timedelta(hours=1)
WEEK = dt.timedelta(days=7)


def latest(rows: DataFrame, column: str) -> dt.datetime | None:
    """The largest value of a column in the newest month of a stored table."""
    month = rows.filter("month <> 'none'").agg(F.max("month")).first()[0]
    return rows.filter(F.col("month") == month).agg(F.max(column)).first()[0] if month else None


def since(rows: DataFrame, column: str, start: dt.datetime | None) -> DataFrame:
    if start is None:
        return rows
    return rows.filter((F.col("month") >= start.strftime("%Y-%m")) & (F.col(column) >= F.lit(start)))


def _table(spark: SparkSession, path: str) -> DataFrame | None:
    return spark.read.parquet(path) if exists(spark, path) else None


def _append(rows: DataFrame, time: str, path: str) -> None:
    rows.withColumn("month", F.date_format(time, "yyyy-MM")).write.mode("append").partitionBy("month").parquet(path)


def close_lock_hours(spark: SparkSession, root: str, closed: dt.datetime) -> None:
    """Append the deadlock checks of all hours that end at or before ``closed`` and have none yet."""
    path = os.path.join(root, "deadlock_checks")
    checks, events = _table(spark, path), stored(spark, root, "lock_events")
    last = latest(checks, "hour") if checks is not None else None
    if last is not None and last + HOUR >= closed:
        return
    start = last + HOUR if last else None
    hours = deadlocks.lock_hours(since(events, "event_datetime", start and start - WEEK).filter(F.col("event_datetime") < F.lit(closed)))
    known = hours.groupBy("host").agg(F.min("hour").alias("first"))
    if checks is not None:
        known = known.unionByName(checks.filter((F.col("month") == last.strftime("%Y-%m")) & (F.col("hour") == F.lit(last)))
                                  .select("host", F.lit(start).alias("first"))).groupBy("host").agg(F.min("first").alias("first"))
    found = deadlocks.hourly_checks(hours, known.withColumn("last", F.lit(closed - HOUR)))
    _append(found if start is None else found.filter(F.col("hour") >= F.lit(start)), "hour", path)


def close_session_hours(spark: SparkSession, root: str, closed: dt.datetime, model) -> None:
    """Append the anomaly checks of all hours that end at or before ``closed`` and have none yet, for every host with a model."""
    path = os.path.join(root, "anomaly_checks")
    checks, events = _table(spark, path), stored(spark, root, "session_events")
    last = latest(checks, "hour_start") if checks is not None else None
    if last is not None and last + HOUR >= closed:
        return
    events = since(events, "event_datetime", last and last + HOUR).filter(F.col("event_datetime") < F.lit(closed))
    counted = events.groupBy("host", F.date_trunc("hour", "event_datetime").alias("hour_start")).agg(
        F.count("*").alias("sessions"), F.count_distinct("user_name").alias("users"), F.avg("duration").alias("avg_duration"),
        *[F.sum(f"is_{c[:-1]}").cast("long").alias(c) for c in ("deadlocks", "exceptions", "timeouts")])
    first = last + HOUR if last else events.agg(F.date_trunc("hour", F.min("event_datetime"))).first()[0]
    if first is None:
        return
    grid = model.scaler.select("host").distinct().withColumn(
        "hour_start", F.explode(F.sequence(F.lit(first), F.lit(closed - HOUR), F.expr(deadlocks.ONE_HOUR))))
    hours = grid.join(counted, ["host", "hour_start"], "left").fillna(0, ["sessions", "users", "deadlocks", "exceptions", "timeouts"])
    hours = (hours.withColumn("check_time", F.col("hour_start") + F.expr(deadlocks.ONE_HOUR) - F.expr("INTERVAL 1 MICROSECOND"))
             .withColumn("event_hour", F.hour("hour_start"))
             .withColumn("is_weekend", F.dayofweek("hour_start").isin(1, 7).cast("int")))
    _append(anomalies.judge_hours(hours, model.features, model.thresholds, model.forests, model.scaler).drop("max_sigma"), "hour_start", path)


def run_to_end(stream: DataFrame, write: Callable[[DataFrame, int], None], root: str, name: str) -> None:
    (stream.writeStream.foreachBatch(write).option("checkpointLocation", os.path.join(root, f"_checkpoint_{name}"))
     .trigger(availableNow=True).start().awaitTermination())


def stream_checks(spark: SparkSession, lines_path: str, root: str, model=None, watermark_hours: int = 2,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Check every hour that the watermark closes for deadlock risk and, with a ``model``, for session anomalies.

    The watermark lies ``watermark_hours`` behind the event stream that has come less far.  Returns the stored
    deadlock checks; anomaly checks are stored beside them.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        for name in ("session_events", "lock_events"):
            append_events(unique_lines(batch, name), root, name)
        reached = [latest(stored(spark, root, name), "event_datetime") for name in ("session_events", "lock_events")]
        if None in reached:
            return
        closed = (min(reached) - watermark_hours * HOUR).replace(minute=0, second=0, microsecond=0)
        close_lock_hours(spark, root, closed)
        if model is not None:
            close_session_hours(spark, root, closed, model)

    run_to_end(file_stream(spark, lines_path, SCHEMAS["techlog_lines"], max_files_per_trigger), write, root, "checks")
    return spark.read.parquet(os.path.join(root, "deadlock_checks")).drop("month", "hour")


SAMPLE_KEY = ["metric", "host", "instance", "volume", "sample_time"]


def stream_metric_rules(spark: SparkSession, replies_path: str, root: str, watermark_hours: int = 1,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Evaluate the lock-time rate rule and the session control chart for every instant that the watermark passes."""
    samples_path, rules_path, reached_path = (os.path.join(root, n) for n in ("samples", "rule_evaluations", "reached"))

    def write(batch: DataFrame, batch_id: int) -> None:
        new = metrics.metric_samples(batch).select(*SAMPLE_KEY, "value").persist()
        try:
            new.agg(F.max("sample_time").alias("reached")).write.mode("append").parquet(reached_path)
            used = new.filter(F.col("metric").isin("lock_time_seconds_total", "active_sessions")).withColumn("month", F.date_format("sample_time", "yyyy-MM"))
            old = _table(spark, samples_path)
            if old is not None:
                months = [r.month for r in used.select("month").distinct().collect()]
                same = [F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in SAMPLE_KEY]
                used = used.alias("new").join(old.filter(F.col("month").isin(months)).alias("old"), same, "left_anti")
            _append(used, "sample_time", samples_path)
        finally:
            new.unpersist()
        reached = spark.read.parquet(reached_path).agg(F.max("reached")).first()[0]
        if reached is None:
            return
        closed = reached - watermark_hours * HOUR
        done = _table(spark, rules_path)
        last = latest(done, "eval_time") if done is not None else None
        samples = since(spark.read.parquet(samples_path), "sample_time", last and last - WEEK)
        rate, chart = metrics.lock_time_rate_rule(samples), metrics.session_control_chart(samples)
        found = rate.select("rule", "instance", "eval_time", "ratio", "active").unionByName(
            chart.select("rule", "instance", F.col("sample_time").alias("eval_time"), F.col("z").alias("ratio"), "active"))
        found = found.filter(F.col("eval_time") <= F.lit(closed))
        _append(found if last is None else found.filter(F.col("eval_time") > F.lit(last)), "eval_time", rules_path)

    run_to_end(file_stream(spark, replies_path, SCHEMAS["metric_responses"], max_files_per_trigger), write, root, "rules")
    return spark.read.parquet(rules_path).drop("month")
