"""The stored event tables hold each line once, however and how often the logs are loaded. The log lines are made up."""

import os

from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from opsight.functions.logparse import first_number
from opsight.operators import ingest
from opsight.streaming import logs as stream_logs

QUIET = [("h", "/logs/h/rphost_1/25100914.log", i, f"20251009 14:00:0{i}.000 CALL,1,x,session={i}") for i in range(3)]
LOCKS = [("h", "/logs/h/rphost_1/25110101.log", i, f"20251101 01:00:0{i}.000 LOCK,1,x,session={i},tableName=t") for i in range(4)]
SCHEMA = "host string, file_path string, line_no int, line string"


def _write(spark, rows, folder):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _keys(rows):
    return sorted((r.file_path, r.line_no) for r in rows.collect())


def test_absent_numbers_are_not_cast(spark):
    line = F.col("line")
    rows = spark.createDataFrame([("session=12,",), ("session=,",), ("session=99999999999999999999",), (None,)], "line string")
    assert [r[0] for r in rows.select(first_number(line, "session", None)).collect()] == [12, None, None, None]
    plan = rows.select(first_number(line, "session"))._jdf.queryExecution().optimizedPlan().toString().lower()
    assert "cast(regexp_extract" not in plan, plan


def test_lock_types_and_last_legacy_values(spark):
    legacy = ("h", "/logs/h/old/20251101.log", 1, '10:00:00.123,CALL,session=7,user="a",user="b",duration=12abc')
    lines = spark.createDataFrame([LOCKS[0], QUIET[0], legacy], SCHEMA)
    kinds = lines.select(ingest.lock_event_type(F.col("line")))
    assert [r[0] for r in kinds.collect()] == ["LOCK", None, None]
    assert "contains(" in kinds._jdf.queryExecution().optimizedPlan().toString().lower()
    row = ingest.parse_legacy_log(lines).first()
    assert (row.hour, row.millisecond, row.session, row.user, row.duration, row.context) == (10, 123, 7, "b", None, None)


def test_stream_survives_batches_without_locks_and_restarts(spark, tmp_path):
    lines, out = str(tmp_path / "in"), str(tmp_path / "out")
    for rows in (QUIET, LOCKS[:2]):
        _write(spark, rows, lines)
    stream_logs.stream_ingest(spark, lines, out, max_files_per_trigger=1)
    _write(spark, LOCKS, lines)
    stream_logs.stream_ingest(spark, lines, out, max_files_per_trigger=1)
    everything = spark.createDataFrame(QUIET + LOCKS, SCHEMA)
    assert _keys(stream_logs.read_sink(spark, out, "session_events")) == _keys(ingest.parse_session_events(everything))
    assert _keys(stream_logs.read_sink(spark, out, "lock_events")) == _keys(ingest.parse_lock_events(everything))
