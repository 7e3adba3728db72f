"""Streaming jobs run to the end of the available input (``availableNow``), returning their sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from opsight.plans import monitoring
from opsight.session import DEFAULT_AS_OF, scratch_path, use_utc
from opsight.sources.tables import table_path
from opsight.streaming import alerts as stream_alerts
from opsight.streaming import checks, rollups
from opsight.streaming import logs as stream_logs


def stream_ingest_logs(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse the log-line table as a stream into session and lock event sinks; return the session sink."""
    use_utc(spark)
    out = out_dir or scratch_path(spark, "stream-ingest")
    stream_logs.stream_ingest(spark, table_path(base_dir, "techlog_lines"), out)
    return stream_logs.read_sink(spark, out, "session_events")


def stream_rollups(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hourly session rollup and lock rollups kept by streams; the session hours emitted.  Lock rollups are stored beside them."""
    use_utc(spark)
    out = out_dir or scratch_path(spark, "stream-rollups")
    rollups.stream_lock_rollups(spark, table_path(base_dir, "techlog_lines"), out)
    return stream_logs.stream_session_rollup(spark, table_path(base_dir, "techlog_lines"), out)


def stream_checks(spark: SparkSession, base_dir: str, out_dir: str | None = None, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Deadlock and anomaly checks of every hour that the log stream has closed; the stored deadlock checks.

    Anomalies are judged with the newest anomaly model of the week before ``as_of``.
    """
    use_utc(spark)
    out = out_dir or scratch_path(spark, "stream-checks")
    return checks.stream_checks(spark, table_path(base_dir, "techlog_lines"), out, monitoring.trained(spark, base_dir, as_of))


def stream_metric_rules(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lock-time rate rule and session control chart over the stream of metric replies; the stored evaluations."""
    use_utc(spark)
    return checks.stream_metric_rules(spark, table_path(base_dir, "metric_responses"), out_dir or scratch_path(spark, "stream-rules"))


def stream_alert_state(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """State of every alert series after all rule evaluations were streamed in event time."""
    use_utc(spark)
    out = out_dir or scratch_path(spark, "stream-alerts")
    evaluations = scratch_path(spark, "rule-evaluations")
    monitoring.rule_evaluations(spark, base_dir).write.parquet(evaluations)
    return stream_alerts.alert_states(stream_alerts.stream_alerts(spark, evaluations, out))
