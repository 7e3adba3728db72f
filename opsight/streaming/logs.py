"""Structured Streaming versions of log ingestion and the hourly rollups.

* :func:`stream_ingest` parses newly arrived log lines into the session and lock
  event tables from one stream.  The file source checkpoints which files it has
  read, and every micro-batch leaves out lines that the sinks already hold (looked up
  only in the months of the batch), so a replayed batch after a restart adds nothing
  twice.  A failing batch raises and stops the query.
* :func:`stream_session_rollup` keeps the hourly session rollup with a 2-hour
  watermark in append mode: an hour is emitted once, when the watermark passes
  its end.  Exact distinct counts use ``size(collect_set(...))``, which streaming
  aggregation supports.  The per-minute maximum is a second stream whose minute
  counts feed an hour window (chained stateful aggregation).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from opsight.operators import ingest
from opsight.operators.rollups import calendar_flags
from opsight.plans.events import append_events, stored, unique_lines
from opsight.sources.tables import SCHEMAS


def line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Log-line rows (host, file_path, line_no, line) arriving as Parquet files under ``path``."""
    return file_stream(spark, path, SCHEMAS["techlog_lines"], max_files_per_trigger)


def file_stream(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows arriving as Parquet files under ``path``.

    ``path`` is a folder that receives files, or one Parquet file, which is then
    watched as the only matching name in its folder.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.endswith(".parquet") and not _is_dir(spark, path):
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return reader.parquet(path)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def stream_ingest(spark: SparkSession, lines_path: str, out_dir: str, available_now: bool = True,
                  max_files_per_trigger: int | None = None):
    """Start (and with ``available_now`` finish) the ingestion stream; returns the query."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        for name in ("session_events", "lock_events"):
            append_events(unique_lines(batch, name), out_dir, name)

    writer = (line_stream(spark, lines_path, max_files_per_trigger).writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", os.path.join(out_dir, "_checkpoint_ingest")))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_sink(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    return stored(spark, out_dir, name).drop("month")


def _events_stream(spark: SparkSession, lines_path: str, watermark: str) -> DataFrame:
    events = ingest.parse_session_events(line_stream(spark, lines_path), dedupe=False)
    return events.withWatermark("event_datetime", watermark).dropDuplicatesWithinWatermark(["file_path", "line_no"])


def stream_session_rollup(spark: SparkSession, lines_path: str, out_dir: str, watermark: str = "2 hours") -> DataFrame:
    """Run the hourly session rollup stream to the end of the available input; return the emitted rows."""
    hour_sink, minute_sink = os.path.join(out_dir, "session_hourly"), os.path.join(out_dir, "session_minute_peak")
    ev = _events_stream(spark, lines_path, watermark)
    hours = ev.groupBy("host", F.window("event_datetime", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("total_sessions"), F.size(F.collect_set("user_name")).cast("long").alias("users"),
        F.size(F.collect_set("computer_name")).cast("long").alias("computers"), F.avg("duration").alias("avg_duration"),
        F.percentile("duration", F.lit(0.95)).alias("p95_duration"), F.max("duration").alias("max_duration"),
        F.avg("lock_wait_time").alias("avg_wait"), F.sum("lock_wait_time").alias("total_wait"),
        F.sum("is_deadlock").cast("long").alias("deadlocks"), F.sum("is_exception").cast("long").alias("exceptions"),
        F.sum("is_timeout").cast("long").alias("timeouts"))
    q1 = (hours.writeStream.outputMode("append").format("parquet").option("path", hour_sink)
          .option("checkpointLocation", hour_sink + "_checkpoint").trigger(availableNow=True).start())
    ev2 = _events_stream(spark, lines_path, watermark)
    minutes = ev2.groupBy("host", F.window("event_datetime", "1 minute").alias("m")).agg(F.count(F.lit(1)).alias("n"))
    peaks = minutes.groupBy("host", F.window(F.window_time("m"), "1 hour").alias("w")).agg(
        F.max("n").alias("max_events_per_minute"))
    q2 = (peaks.writeStream.outputMode("append").format("parquet").option("path", minute_sink)
          .option("checkpointLocation", minute_sink + "_checkpoint").trigger(availableNow=True).start())
    q1.awaitTermination()
    q2.awaitTermination()
    h = spark.read.parquet(hour_sink)
    p = spark.read.parquet(minute_sink)
    j = h.join(p, ["host", "w"], "left")
    return j.select("host", F.to_date(F.col("w.start")).alias("event_date"), F.hour(F.col("w.start")).alias("event_hour"),
                    "total_sessions", "users", "computers", "avg_duration", "p95_duration", "max_duration", "avg_wait",
                    "total_wait", "deadlocks", "exceptions", "timeouts",
                    (F.col("total_sessions") / 60.0).alias("avg_events_per_minute"),
                    "max_events_per_minute").select("*", *calendar_flags("event_date", "event_hour"))
