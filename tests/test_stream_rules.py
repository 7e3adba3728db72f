"""Streams against their batch twins, in one trigger, in several, and after restarts.  All events and samples are made up for the tests."""

import datetime as dt
import json
import os
import random

import pytest
from pyspark.sql import functions as F

from opsight.operators import deadlocks, ingest, metrics
from opsight.sources.tables import SCHEMAS
from opsight.streaming import checks
from opsight.streaming.alerts import alert_states, stream_alerts

START = dt.datetime(2025, 3, 1)


def write_parts(df, folder, parts):
    """One file per part, in order, each newer than the one before."""
    for i, part in enumerate(parts):
        df.filter(part).coalesce(1).write.mode("append").parquet(folder)
        for name in os.listdir(folder):
            path = os.path.join(folder, name)
            if name.endswith(".parquet") and os.stat(path).st_mtime > 1e6:
                os.utime(path, (1000 + i, 1000 + i))


def rows_of(df):
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def lines(spark):
    rng, rows = random.Random(6), []
    for host, first_day in (("a", 0), ("b", 4)):
        for n in range(400):
            at = START + dt.timedelta(days=first_day + n * (11 - first_day) / 400, milliseconds=rng.randrange(3_000_000))
            kind = rng.choice(["LOCK", "LOCK", "DEADLOCK", "CALL"])
            rows.append((host, f"/logs/{host}/x.log", n, f"{at:%Y%m%d %H:%M:%S}.{at.microsecond // 1000:03d},{kind},3,session={n % 7},"
                         f'userName="u",lockWaitTime={rng.randrange(2_000_000)},tableName=t{n % 3}'))
    return spark.createDataFrame(rows, SCHEMAS["techlog_lines"])


def test_checks_of_closed_hours(spark, lines, tmp_path):
    locks = ingest.parse_lock_events(lines)
    sessions = ingest.parse_session_events(lines)
    last = min(t.agg(F.max("event_datetime")).first()[0] for t in (locks, sessions)) - dt.timedelta(hours=2)
    closed = last.replace(minute=0, second=0, microsecond=0)
    hours = deadlocks.lock_hours(locks)
    spans = hours.groupBy("host").agg(F.min("hour").alias("first")).withColumn("last", F.lit(closed - checks.HOUR))
    want = rows_of(deadlocks.hourly_checks(hours, spans).drop("hour"))
    assert len(want) > 300
    once = checks.stream_checks(spark, _folder(lines, tmp_path / "once", ["true"]), str(tmp_path / "out1"))
    assert rows_of(once) == want

    source = _folder(lines, tmp_path / "parts", ["line < '20250304'", "line between '20250304' and '20250306 11'"])
    out = str(tmp_path / "out2")
    early = rows_of(checks.stream_checks(spark, source, out, max_files_per_trigger=1))
    assert 0 < len(early) < len(want)
    assert rows_of(checks.stream_checks(spark, source, out)) == early
    write_parts(lines, source, ["line > '20250306 11'"])
    both = rows_of(checks.stream_checks(spark, source, out, max_files_per_trigger=1))
    assert both == want


def _folder(df, path, parts):
    write_parts(df, str(path), parts)
    return str(path)


def test_metric_rules(spark, tmp_path):
    rng, rows, counter = random.Random(3), [], 0.0
    for n in range(24 * 2 * 10):
        at = START + dt.timedelta(minutes=30 * n)
        counter = counter + rng.random() * (9 if n > 400 else 1) if n % 97 else 0.0
        for name, value in (("lock_time_seconds_total", counter), ("active_sessions", rng.gauss(50, 5) + (60 if n % 131 == 130 else 0))):
            body = {"status": "success", "data": {"resultType": "vector", "result": [
                {"metric": {"__name__": name, "instance": "a:1"}, "value": [at.replace(tzinfo=dt.UTC).timestamp(), str(value)]}]}}
            rows += [("a", at, name, 200, json.dumps(body))] * (2 if n % 50 == 0 else 1)
    replies = spark.createDataFrame(rows, SCHEMAS["metric_responses"])
    samples = metrics.metric_samples(replies)
    end = START + dt.timedelta(minutes=30 * 479) - dt.timedelta(hours=1)
    want = rows_of(metrics.lock_time_rate_rule(samples).select("rule", "instance", "eval_time", "ratio", "active").union(
        metrics.session_control_chart(samples).select("rule", "instance", "sample_time", "z", "active")).filter(F.col("eval_time") <= F.lit(end)))
    assert {r[-1] for r in want} >= {True, False} and len(want) > 1000
    once = checks.stream_metric_rules(spark, _folder(replies, tmp_path / "once", ["true"]), str(tmp_path / "out1"))
    assert rows_of(once) == want
    day = [F.col("scraped_at") < F.lit(START + dt.timedelta(days=4)), F.col("scraped_at").between(START + dt.timedelta(days=4), START + dt.timedelta(days=8))]
    source, out = _folder(replies, tmp_path / "parts", day), str(tmp_path / "out2")
    checks.stream_metric_rules(spark, source, out, max_files_per_trigger=1)
    write_parts(replies, source, [F.col("scraped_at") > F.lit(START + dt.timedelta(days=8)), F.col("scraped_at") < F.lit(START + dt.timedelta(days=1))])
    assert rows_of(checks.stream_metric_rules(spark, source, out, max_files_per_trigger=1)) == want
