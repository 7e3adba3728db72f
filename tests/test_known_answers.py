"""Hand-built inputs on both sides of thresholds, with answers worked out by hand."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F
from opsight.operators import  ingest, locks, rollups

LOCK_COLS = ("host string, event_date date, event_hour int, event_minute int, event_datetime timestamp, "
             "event_type string, session_id long, transaction_id long, user_name string, table_name string, "
             "lock_wait_time long, lock_time long")


def _lock(host, ts, etype, session, table, wait):
    t = dt.datetime.fromisoformat(ts)
    return (host, t.date(), t.hour, t.minute, t, etype, session, 1, "u", table, wait, 0)


def test_deadlock_check_critical_branch(spark):
    # Made-up lock events: three deadlocks and a 2,345 ms wait in the last hour, rising waits over the week.
    rows = [_lock("h1", "2025-11-30 23:30:00", "DEADLOCK", s, "_T1", 2_345_000) for s in (1, 2, 3)]
    for d, w in [(24, 100_000), (25, 100_000), (26, 100_000), (27, 300_000), (28, 300_000), (29, 300_000)]:
        rows.append(_lock("h1", f"2025-11-{d} 10:00:00", "LOCK", 9, "_T2", w))
    df = spark.createDataFrame(rows, LOCK_COLS)
    r = locks.deadlock_check(df, "2025-11-30 23:59:59").collect()[0]
    assert r.deadlocks_last_hour == 3 and r.max_wait_ms == 2345.0
    assert r.risk_score == 120 and r.risk_level == "critical"
    assert r.factors[:2] == ["deadlocks", "max_wait"]


def test_weekly_wait_trend_halves(spark):
    # Daily mean waits 200..500 ms over seven dates: halves 250 and 425 ms, +70 %.
    rows = [_lock("h", f"2025-11-{24 + i} 12:00:00", "LOCK", 1, "_T", 200_000 + 50_000 * i) for i in range(7)]
    r = locks.weekly_wait_trend(spark.createDataFrame(rows, LOCK_COLS), "2025-11-30 23:59:59").collect()[0]
    assert abs(r.first_half_ms - 250) < 1e-9 and abs(r.second_half_ms - 425) < 1e-9
    assert abs(r.trend_pct - 70) < 1e-9


def test_conflict_pairs_equals_brute_force(spark):
    rng = np.random.default_rng(7)
    rows = []
    for i in range(300):
        sec = int(rng.integers(0, 20))
        rows.append(_lock("h", f"2025-11-29 10:00:{sec:02d}", "DEADLOCK", int(rng.integers(0, 5)),
                          ["", "_A", "_B", "_C"][int(rng.integers(0, 4))], 0))
    df = spark.createDataFrame(rows, LOCK_COLS)
    got = {(r.table_a, r.table_b): r.pairs for r in locks.conflict_pairs(df, "2025-11-30 23:59:59").collect()}
    want = {}
    for a in rows:
        for b in rows:
            if a[4] == b[4] and a[6] != b[6] and a[9] < b[9]:
                want[(a[9], b[9])] = want.get((a[9], b[9]), 0) + 1
    assert got == want


def test_session_parse_odd_lines(spark):
    # Made-up log lines covering blank, undated, impossible dates, overflow, CRLF and Cyrillic.
    lines = [
        "20240105 09:00:01.250 SESSION,3,app.exe,processName=worker,userName=\"u1\",computerName=\"pc-1\",session=11,duration=900",
        "",
        "no timestamp here",
        "20240230 09:00:01.250 SESSION,3,x,session=1",
        "20240105 09:00:02.000,LOCK,3,app.exe,processName=worker,session=11,transaction=5,tableName=\"_Tab01\",lockMode=\"S\",lockWaitTime=40,lockTime=70",
        "20240105 09:00:03.100 DEADLOCK,3,app.exe,session=12,tableName=_Tab02,dbpid=77,lockWaitTime=2000000\r",
        "20240105 09:00:04.000 CALL,3,x,userName=\"Иванов\",session=99999999999999999999,duration=5,Descr=\"Error\"",
    ]
    df = spark.createDataFrame([("h", "/logs/h/rphost_1/24010509.log", i + 1, l) for i, l in enumerate(lines)],
                               "host string, file_path string, line_no int, line string")
    s = {r.line_no: r for r in ingest.parse_session_events(df).collect()}
    assert sorted(s) == [1, 5, 6, 7]
    assert s[1].user_name == "u1" and s[1].duration == 900 and s[1].process_name == "worker"
    assert s[6].is_deadlock == 1 and s[6].lock_wait_time == 2_000_000 and not s[6].raw_line.endswith("\r")
    assert s[7].session_id == 0 and s[7].is_exception == 1 and s[7].user_name == "Иванов"
    lk = {r.line_no: r for r in ingest.parse_lock_events(df).collect()}
    assert sorted(lk) == [5, 6]
    assert lk[5].table_name == "_Tab01" and lk[5].lock_mode == "S" and lk[6].table_name == "_Tab02"
    st = {r.file_path: r for r in ingest.ingest_stats(df).collect()}
    total = st[None]
    assert (total.lines_read, total.rows_kept, total.skipped, total.errors, total.numeric_overflows) == (7, 4, 2, 1, 1)


def test_legacy_parse_last_occurrence_and_quotes(spark):
    # Made-up legacy lines: repeated key, a quoted value cut by a comma, a one-colon time.
    lines = [
        "09:00:04.500,CALL,3,user=\"u2\",session=13,duration=800,waitTime=20,context=\"Post\",duration=900",
        "09:00:05.500,CALL,3,user=\"u2\",context=\"a, b\",session=14",
        "09:00,CALL,3,user=\"u3\",session=15",
        "25:00:00.000,CALL,3,user=\"u3\",session=16",
    ]
    df = spark.createDataFrame([("h", "/logs/h/old_1/20240105.log", i + 1, l) for i, l in enumerate(lines)],
                               "host string, file_path string, line_no int, line string")
    t = {r.line_no: r for r in ingest.parse_legacy_log(df).collect()}
    assert sorted(t) == [1, 2, 3]
    assert t[1].duration == 900 and t[1].wait_time == 20 and t[1].event_date == dt.date(2024, 1, 5)
    assert t[2].context is None and t[2].session == 14
    assert t[3].hour is None and t[3].user == "u3"


def test_sketched_counts_of_small_groups_are_exact(spark):
    rows = spark.range(3000).select(
        F.lit("h").alias("host"), F.lit("2025-11-01").cast("date").alias("event_date"), F.concat(F.lit("t"), F.col("id") % 2).alias("table_name"),
        F.lit("LOCK").alias("event_type"), F.col("id").alias("lock_wait_time"), F.col("id").alias("session_id"),
        F.when(F.col("id") % 5 > 0, F.col("id").cast("string")).otherwise("").alias("user_name"))
    got = {r.table_name: (r.locks, r.sessions, r.users) for r in rollups.approx_lock_table_stats(rows).collect()}
    assert got == {"t0": (1500, 1500, 1201), "t1": (1500, 1500, 1201)}


def test_legacy_number_with_letters_is_null(spark):
    rows = [("h", "/logs/h/20250301.log", i, line) for i, line in enumerate([
        "10:00:00.000,CALL,1,duration=12abc,session=7", "10:00:00.000,CALL,1,duration=5,duration=12", "10:00:00.000,CALL,1,duration=5,duration=1x"])]
    lines = spark.createDataFrame(rows, "host string, file_path string, line_no int, line string")
    got = [(r.duration, r.session) for r in ingest.parse_legacy_log(lines).orderBy("line_no").collect()]
    assert got == [(None, 7), (12, None), (None, None)]
