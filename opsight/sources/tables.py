"""Readers for the raw input tables of a monitored fleet.

Each table has a declared schema; reading casts the stored columns to it, so
zone-less timestamps become session (UTC) timestamps and later operators never
depend on what a writer happened to infer.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opsight.session import use_utc

_S, _I, _L, _D, _TS, _DT, _B = (
    T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.TimestampType(), T.DateType(), T.BooleanType())


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "techlog_lines": _schema(("host", _S), ("file_path", _S), ("line_no", _I), ("line", _S)),
    "metric_responses": _schema(("host", _S), ("scraped_at", _TS), ("query", _S), ("http_status", _I), ("body", _S)),
    "alert_payloads": _schema(("received_at", _TS), ("receiver", _S), ("payload", _S)),
    "slow_queries": _schema(("query_id", _L), ("host", _S), ("captured_at", _TS), ("query_text", _S),
                            ("duration", _L), ("index_used", _S), ("stats_age_days", _I)),
    "user_errors": _schema(("error_id", _L), ("occurred_at", _TS), ("host", _S), ("user_name", _S),
                           ("user_role", _S), ("operation_name", _S), ("error_text", _S)),
    "user_activity": _schema(("user_name", _S), ("department", _S), ("role", _S), ("activity_date", _DT),
                             ("documents_processed", _L), ("avg_time_per_document", _D), ("active_hours", _D),
                             ("error_count", _L)),
    "table_sizes": _schema(("snapshot_date", _DT), ("host", _S), ("database", _S), ("table_name", _S),
                           ("size_gb", _D)),
    "license_usage": _schema(("month", _DT), ("tenant", _S), ("total_users", _L)),
    "license_budgets": _schema(("tenant", _S), ("budget", _D)),
    "operation_runs": _schema(("run_id", _L), ("host", _S), ("operation", _S), ("run_date", _DT),
                              ("documents_count", _L), ("lines_count", _L), ("platform_version", _I),
                              ("config_version", _I), ("active_users_count", _I), ("db_size_gb", _D),
                              ("duration_minutes", _D)),
    "settings_trials": _schema(("trial_id", _L), ("host", _S), ("measured_at", _TS), ("is_current", _B),
                               ("ras_processes", _I), ("rmng_processes", _I), ("rphost_processes", _I),
                               ("shared_memory_gb", _D), ("cache_size_mb", _I), ("avg_response_time", _D)),
    "support_tickets": _schema(("ticket_id", _L), ("queue", _S), ("category", _S), ("created_at", _TS),
                               ("first_response_hours", _D), ("resolution_hours", _D)),
    "releases": _schema(("product", _S), ("release_type", _S), ("version", _S), ("release_date", _DT)),
}


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str, files: list[str] | None = None) -> DataFrame:
    """Read one raw table from ``base_dir``, or only some of its ``files``, and cast it to its declared schema."""
    use_utc(spark)
    df = spark.read.parquet(*(files or [table_path(base_dir, name)]))
    schema = SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
