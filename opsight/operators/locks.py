"""Lock analysis and deadlock risk over the ``lock_events`` table.

Counts follow one rule everywhere: *locks* counts every row (SDBL included),
*deadlocks* the DEADLOCK rows, *timeouts* the TTIMEOUT rows; waits are
``lock_wait_time`` in microseconds, zeros included.  ``as_of`` replaces the wall
clock.  Every report is keyed (by host by default), so one job scores a whole
fleet; per-host series steps (row indexes, halves, first/last weeks) are window
functions over already aggregated daily rows, never over raw events.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsight.operators.rollups import p95
from opsight.operators.workload import as_of_ts, top_k

KEYS = ("host",)


def _counts() -> list[Column]:
    return [F.count(F.lit(1)).alias("locks"),
            F.count_if(F.col("event_type") == "DEADLOCK").alias("deadlocks"),
            F.count_if(F.col("event_type") == "TTIMEOUT").alias("timeouts")]


def recent_dates(locks: DataFrame, as_of: str, days: int) -> DataFrame:
    """Rows of the last ``days`` dates (``days + 1`` calendar dates) up to ``as_of``."""
    ts = as_of_ts(as_of)
    return locks.where((F.col("event_date") >= F.date_sub(F.to_date(ts), days)) & (F.col("event_datetime") <= ts))


def trailing(locks: DataFrame, as_of: str, interval: str) -> DataFrame:
    """Rows with ``event_datetime`` in ``[as_of - interval, as_of]``."""
    ts = as_of_ts(as_of)
    return locks.where(F.col("event_datetime").between(ts - F.expr(f"INTERVAL {interval}"), ts))


def lock_daily_stats(locks: DataFrame, as_of: str, days: int = 30, keys: Sequence[str] = KEYS) -> DataFrame:
    """Per date: counts with mean, maximum and 95th-percentile wait."""
    return recent_dates(locks, as_of, days).groupBy(*keys, "event_date").agg(
        *_counts(), F.avg("lock_wait_time").alias("avg_wait"), F.max("lock_wait_time").alias("max_wait"),
        p95("lock_wait_time").alias("p95_wait"))


def lock_hourly_trend(locks: DataFrame, as_of: str, days: int = 7, keys: Sequence[str] = KEYS) -> DataFrame:
    """Per clock hour of the trailing window: counts, wait, distinct sessions and tables."""
    rows = trailing(locks, as_of, f"{days} DAYS").withColumn("hour_start", F.date_trunc("hour", "event_datetime"))
    return rows.groupBy(*keys, "hour_start").agg(
        *_counts(), F.avg("lock_wait_time").alias("avg_wait"), F.max("lock_wait_time").alias("max_wait"),
        F.count_distinct("session_id").alias("sessions"), F.count_distinct("table_name").alias("tables"))


def top_lock_tables(locks: DataFrame, as_of: str, days: int | None = 7, interval: str | None = None, k: int = 50,
                    measure: str = "lock_wait_time", keep_empty: bool = False,
                    keys: Sequence[str] = KEYS) -> DataFrame:
    """The k tables with the most lock events per key over the last ``days`` dates or a trailing
    ``interval`` (e.g. ``'1 HOUR'``), with deadlocks, timeouts, the measure in ms and distinct sessions."""
    rows = trailing(locks, as_of, interval) if interval else recent_dates(locks, as_of, days)
    if not keep_empty:
        rows = rows.where(F.col("table_name") != "")
    agg = rows.groupBy(*keys, "table_name").agg(
        *_counts(), (F.avg(measure) / 1000.0).alias("avg_ms"), (F.max(measure) / 1000.0).alias("max_ms"),
        F.count_distinct("session_id").alias("sessions"))
    out = top_k(agg, keys, [F.col("locks").desc(), F.col("table_name").asc()], k)
    return out.select(*keys, F.col("rank").cast("int"), "table_name", "locks", "deadlocks", "timeouts",
                      "avg_ms", "max_ms", "sessions")


def top_lock_users(locks: DataFrame, as_of: str, days: int = 7, k: int = 20, keys: Sequence[str] = KEYS) -> DataFrame:
    """The k users (the empty name included) with the most lock events per key."""
    agg = recent_dates(locks, as_of, days).groupBy(*keys, "user_name").agg(
        F.count(F.lit(1)).alias("locks"), F.count_if(F.col("event_type") == "DEADLOCK").alias("deadlocks"),
        F.count_distinct("table_name").alias("tables"))
    out = top_k(agg, keys, [F.col("locks").desc(), F.col("user_name").asc()], k)
    return out.select(*keys, F.col("rank").cast("int"), "user_name", "locks", "deadlocks", "tables")


def conflict_pairs(locks: DataFrame, as_of: str, event_type: str = "DEADLOCK", days: int = 7,
                   bucket: str = "second", k: int | None = None, keys: Sequence[str] = KEYS) -> DataFrame:
    """Ordered pairs of events of one type in the same time bucket, from different sessions, on
    tables ``a < b``.

    Rows are never paired one by one.  With ``N_t`` events of table t in a bucket and
    ``n_ts`` of them from session s, the pairs of tables (a, b) from different sessions
    are ``sum_bucket N_a*N_b - sum_(bucket, session) n_as*n_bs``: two joins of per-table
    counts, whose fan-out is bounded by the number of distinct tables in a bucket, not
    by the number of events.
    """
    rows = (recent_dates(locks, as_of, days).where(F.col("event_type") == event_type)
            .withColumn("bucket", F.date_trunc(bucket, "event_datetime")))
    g = [*keys, "bucket"]
    per_session = rows.groupBy(*g, "session_id", "table_name").agg(F.count(F.lit(1)).alias("n"))
    per_table = per_session.groupBy(*g, "table_name").agg(F.sum("n").alias("n"))

    def table_pairs(df: DataFrame, on: list[str]) -> DataFrame:
        a = df.select(*on, F.col("table_name").alias("table_a"), F.col("n").alias("na"))
        b = df.select(*on, F.col("table_name").alias("table_b"), F.col("n").alias("nb"))
        return (a.join(b, on).where(F.col("table_a") < F.col("table_b"))
                .groupBy(*keys, "table_a", "table_b").agg(F.sum(F.col("na") * F.col("nb")).alias("p")))

    all_sessions = table_pairs(per_table, g)
    same_session = table_pairs(per_session, [*g, "session_id"]).withColumnRenamed("p", "q")
    pairs = (all_sessions.join(same_session, [*keys, "table_a", "table_b"], "left")
             .select(*keys, "table_a", "table_b",
                     (F.col("p") - F.coalesce(F.col("q"), F.lit(0))).cast("long").alias("pairs"))
             .where(F.col("pairs") > 0))
    if k is not None:
        pairs = top_k(pairs, keys, [F.col("pairs").desc(), F.col("table_a"), F.col("table_b")], k).drop("rank")
    return pairs


def locks_by_hour_of_day(locks: DataFrame, as_of: str, days: int = 7, keys: Sequence[str] = KEYS) -> DataFrame:
    """Per hour of day: mean wait, lock count and distinct sessions."""
    return recent_dates(locks, as_of, days).groupBy(*keys, "event_hour").agg(
        F.avg("lock_wait_time").alias("avg_wait"), F.count(F.lit(1)).alias("locks"),
        F.count_distinct("session_id").alias("sessions"))


def lock_moving_average(locks: DataFrame, measure: str = "lock_wait_time", keys: Sequence[str] = KEYS) -> DataFrame:
    """Daily mean of the measure and the plain mean of the last seven daily means (rows, not days)."""
    daily = locks.groupBy(*keys, "event_date").agg(F.avg(measure).alias("daily_mean"))
    w = Window.partitionBy(*keys).orderBy("event_date").rowsBetween(-6, 0)
    return daily.withColumn("moving_avg_7", F.avg("daily_mean").over(w))


def lock_last_hour(locks: DataFrame, as_of: str, keys: Sequence[str] = KEYS) -> DataFrame:
    """Trailing hour per key: counts and mean and maximum wait in ms (0 when there are none)."""
    return trailing(locks, as_of, "1 HOUR").groupBy(*keys).agg(
        *_counts(), (F.avg("lock_wait_time") / 1000.0).alias("avg_wait_ms"),
        (F.max("lock_wait_time") / 1000.0).alias("max_wait_ms"))


def weekly_wait_trend(locks: DataFrame, as_of: str, keys: Sequence[str] = KEYS) -> DataFrame:
    """Percent change between the mean daily wait of the first and second half of the trailing week.

    Dates are split at ``floor(n/2)``; with fewer than 2 dates or a zero first mean the
    trend is 0.
    """
    daily = trailing(locks, as_of, "7 DAYS").groupBy(*keys, "event_date").agg(
        F.avg("lock_wait_time").alias("daily_wait"))
    w = Window.partitionBy(*keys).orderBy("event_date")
    daily = (daily.withColumn("i", F.row_number().over(w))
             .withColumn("n", F.count(F.lit(1)).over(Window.partitionBy(*keys))))
    half = F.floor(F.col("n") / 2)
    agg = daily.groupBy(*keys).agg(
        F.max("n").alias("n"),
        F.avg(F.when(F.col("i") <= half, F.col("daily_wait"))).alias("mean1"),
        F.avg(F.when(F.col("i") > half, F.col("daily_wait"))).alias("mean2"))
    trend = F.when((F.col("n") >= 2) & (F.col("mean1") != 0),
                   (F.col("mean2") - F.col("mean1")) / F.col("mean1") * 100).otherwise(0.0)
    return agg.select(*keys, (F.col("mean1") / 1000.0).alias("first_half_ms"),
                      (F.col("mean2") / 1000.0).alias("second_half_ms"), trend.alias("trend_pct"))


def risk_level(score: Column, critical: int, high: int, warning: int) -> Column:
    return (F.when(score >= critical, "critical").when(score >= high, "high")
            .when(score >= warning, "warning").otherwise("normal"))


def deadlock_check(locks: DataFrame, as_of: str, keys: Sequence[str] = KEYS, top_n: int = 10,
                   known: DataFrame | None = None) -> DataFrame:
    """One deadlock-risk check per key with any lock event up to ``as_of``.

    +50 for any deadlock in the last hour; +30 if the maximum wait exceeds 1,000 ms,
    else +15 if the mean wait exceeds 500 ms; +40 if the weekly wait trend exceeds
    100 %, else +20 above 50 %.  Levels: >= 70 critical, >= 40 high, >= 20 warning.
    The hour's busiest tables are attached, most locks first.  With ``known``, the whole history, ``locks``
    need only hold the last week.
    """
    ts = as_of_ts(as_of)
    hosts = (locks if known is None else known).where(F.col("event_datetime") <= ts).select(*keys).distinct()
    last = lock_last_hour(locks, as_of, keys)
    trend = weekly_wait_trend(locks, as_of, keys).select(*keys, "trend_pct")
    tables = (top_lock_tables(locks, as_of, interval="1 HOUR", k=top_n, keys=keys)
              .groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct(
                  "rank", "table_name", "locks", "deadlocks", F.col("avg_ms").alias("avg_wait_ms")))).alias("t"))
              .select(*keys, F.transform("t", lambda x: F.struct(
                  x["table_name"].alias("table_name"), x["locks"].alias("locks"), x["deadlocks"].alias("deadlocks"),
                  x["avg_wait_ms"].alias("avg_wait_ms"))).alias("top_tables")))
    df = (hosts.join(last, list(keys), "left").join(trend, list(keys), "left").join(tables, list(keys), "left"))
    df = df.select(
        *keys, ts.alias("check_time"),
        F.coalesce("locks", F.lit(0)).cast("long").alias("locks_last_hour"),
        F.coalesce("deadlocks", F.lit(0)).cast("long").alias("deadlocks_last_hour"),
        F.coalesce("timeouts", F.lit(0)).cast("long").alias("timeouts_last_hour"),
        F.coalesce("avg_wait_ms", F.lit(0.0)).alias("avg_wait_ms"),
        F.coalesce("max_wait_ms", F.lit(0.0)).alias("max_wait_ms"),
        F.coalesce("trend_pct", F.lit(0.0)).alias("trend_pct"),
        F.coalesce("top_tables", F.array().cast(
            "array<struct<table_name:string,locks:bigint,deadlocks:bigint,avg_wait_ms:double>>")).alias("top_tables"))
    return with_risk(df).select(*keys, *CHECK_COLUMNS, "factors", "top_tables")


CHECK_COLUMNS = ["check_time", "locks_last_hour", "deadlocks_last_hour", "timeouts_last_hour", "avg_wait_ms", "max_wait_ms",
                 "trend_pct", "risk_score", "risk_level"]


def with_risk(checks: DataFrame) -> DataFrame:
    """Add the score, level and hit factors that :func:`deadlock_check` describes."""
    dl = F.col("deadlocks_last_hour") > 0
    mx = F.col("max_wait_ms") > 1000
    av = ~mx & (F.col("avg_wait_ms") > 500)
    th = F.col("trend_pct") > 100
    tr = ~th & (F.col("trend_pct") > 50)
    score = (F.when(dl, 50).otherwise(0) + F.when(mx, 30).when(av, 15).otherwise(0)
             + F.when(th, 40).when(tr, 20).otherwise(0))
    factors = F.array_compact(F.array(F.when(dl, "deadlocks"), F.when(mx, "max_wait"), F.when(av, "avg_wait"),
                                      F.when(th, "trend_high"), F.when(tr, "trend_rising")))
    return (checks.withColumn("risk_score", score.cast("int"))
            .withColumn("risk_level", risk_level(F.col("risk_score"), 70, 40, 20)).withColumn("factors", factors))


def _indexed(daily: DataFrame, keys: Sequence[str]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy("event_date")
    return (daily.withColumn("i", F.row_number().over(w) - 1)
            .withColumn("n", F.count(F.lit(1)).over(Window.partitionBy(*keys))))


def deadlock_forecast(daily: DataFrame, days_ahead: int = 7, min_rows: int = 14, keys: Sequence[str] = KEYS) -> DataFrame:
    """Straight-line projection of daily locks and mean wait on the row index, with a deadlock
    probability per day ahead (``min(100, wait/100000)``)."""
    idx = _indexed(daily, keys).where(F.col("n") >= min_rows)
    fit = idx.groupBy(*keys).agg(
        F.max("n").alias("n"),
        F.regr_slope("locks", "i").alias("locks_slope"), F.regr_intercept("locks", "i").alias("locks_icpt"),
        F.regr_slope("avg_wait", "i").alias("wait_slope"), F.regr_intercept("avg_wait", "i").alias("wait_icpt"))
    x = F.col("n") + F.col("day_ahead") - 1
    out = (fit.withColumn("day_ahead", F.explode(F.sequence(F.lit(1), F.lit(days_ahead))))
           .withColumn("predicted_locks", F.col("locks_icpt") + F.col("locks_slope") * x)
           .withColumn("predicted_wait", F.col("wait_icpt") + F.col("wait_slope") * x)
           .withColumn("probability", F.least(F.lit(100.0), F.col("predicted_wait") / 100000.0)))
    first = Window.partitionBy(*keys)
    out = out.withColumn("days_to_deadlock",
                         F.min(F.when(F.col("probability") > 70, F.col("day_ahead"))).over(first))
    return out.select(*keys, F.col("day_ahead").cast("int"), "predicted_locks", "predicted_wait", "probability",
                      F.col("days_to_deadlock").cast("int"), "locks_slope", "wait_slope")


def _trend(cur: Column, base: Column) -> Column:
    return F.when(base == 0, F.when(cur > 0, 100.0).otherwise(0.0)).otherwise((cur - base) / base * 100)


def lock_trend_report(daily: DataFrame, keys: Sequence[str] = KEYS, window: int = 7) -> DataFrame:
    """Compare the first and last ``window`` daily rows per key, score the trend risk, and attach the
    deadlock forecast for high and critical keys.

    +30 if current deadlocks > 0; +25 if current wait > 1,000,000 µs, else +20 or +10
    when the wait trend exceeds 100 % or 50 %; +15 or +10 when the lock trend exceeds
    100 % or 50 %.  Levels: >= 50 critical, >= 25 high, >= 10 warning.
    """
    idx = _indexed(daily, keys).where(F.col("n") >= window)
    base = F.col("i") < window
    cur = F.col("i") >= F.col("n") - window

    def mean(c: str, cond: Column) -> Column:
        return F.avg(F.when(cond, F.col(c).cast("double")))

    agg = idx.groupBy(*keys).agg(
        F.max("n").cast("int").alias("days_observed"),
        mean("locks", base).alias("b_locks"), mean("deadlocks", base).alias("b_dl"), mean("avg_wait", base).alias("b_w"),
        mean("locks", cur).alias("current_locks"), mean("deadlocks", cur).alias("current_deadlocks"),
        mean("avg_wait", cur).alias("current_wait"),
        F.max("deadlocks").alias("peak_deadlocks"),
        F.min_by("event_date", F.struct(-F.col("deadlocks"), F.col("event_date"))).alias("peak_deadlocks_date"),
        F.max("max_wait").alias("peak_wait"),
        F.min_by("event_date", F.struct(-F.col("max_wait"), F.col("event_date"))).alias("peak_wait_date"))
    agg = (agg.withColumn("locks_trend_pct", _trend(F.col("current_locks"), F.col("b_locks")))
           .withColumn("deadlocks_trend_pct", _trend(F.col("current_deadlocks"), F.col("b_dl")))
           .withColumn("wait_trend_pct", _trend(F.col("current_wait"), F.col("b_w"))))
    wt, lt = F.col("wait_trend_pct"), F.col("locks_trend_pct")
    score = (F.when(F.col("current_deadlocks") > 0, 30).otherwise(0)
             + F.when(F.col("current_wait") > 1_000_000, 25).when(wt > 100, 20).when(wt > 50, 10).otherwise(0)
             + F.when(lt > 100, 15).when(lt > 50, 10).otherwise(0))
    agg = agg.withColumn("risk_score", score.cast("int")).withColumn(
        "risk_level", risk_level(F.col("risk_score"), 50, 25, 10))
    fc = deadlock_forecast(daily, keys=keys).groupBy(*keys).agg(
        F.first("days_to_deadlock").alias("f_days"), F.max("probability").alias("f_prob"))
    hot = F.col("risk_level").isin("high", "critical")
    out = agg.join(fc, list(keys), "left")
    return out.select(*keys, "days_observed", "current_locks", "current_deadlocks", "current_wait",
                      "locks_trend_pct", "deadlocks_trend_pct", "wait_trend_pct", "peak_deadlocks",
                      "peak_deadlocks_date", "peak_wait", "peak_wait_date", "risk_score", "risk_level",
                      F.when(hot, F.col("f_days")).cast("int").alias("days_to_deadlock"),
                      F.when(hot, F.col("f_prob")).alias("max_probability"))
