"""The history of deadlocks: checks replayed for every past hour, their value as warnings, incidents, and a learned forecast.

Everything hourly starts from one row per host and hour with lock events.  Trailing windows are
differences of running totals over those rows, so the work grows with the number of hours and
not with hours times history.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsight.operators.locks import CHECK_COLUMNS, with_risk

ONE_HOUR = "INTERVAL 1 HOUR"
WEEK_HOURS = 168


def lock_hours(locks: DataFrame) -> DataFrame:
    """Per host and clock hour with lock events: counts, and the sum and maximum of waits."""
    return locks.groupBy("host", F.date_trunc("hour", "event_datetime").alias("hour")).agg(
        F.count("*").alias("locks"), F.count_if(F.col("event_type") == "DEADLOCK").alias("deadlocks"),
        F.count_if(F.col("event_type") == "TTIMEOUT").alias("timeouts"),
        F.sum("lock_wait_time").alias("wait"), F.max("lock_wait_time").alias("max_wait"))


def every_hour(hours: DataFrame, spans: DataFrame) -> DataFrame:
    """``hours`` with zeros for those without events, from ``first`` to ``last`` of each host in ``spans``."""
    grid = spans.select("host", F.explode(F.sequence("first", "last", F.expr(ONE_HOUR))).alias("hour"))
    return grid.join(hours, ["host", "hour"], "left").fillna(0)


def hourly_checks(hours: DataFrame, spans: DataFrame | None = None) -> DataFrame:
    """The deadlock check of `opsight.operators.locks.deadlock_check` as of the end of every hour.

    ``hours`` come from `lock_hours`.  ``spans`` (``host``, ``first``, ``last``) says which hours to check;
    by default, those from a host's first lock event to its last.  Events before ``first`` are
    not counted, so it must lie a week before the first check that is used.  ``check_time`` is the
    last microsecond of ``hour``; event times are whole milliseconds.
    """
    if spans is None:
        spans = hours.groupBy("host").agg(F.min("hour").alias("first"), F.max("hour").alias("last"))
    by_host = Window.partitionBy("host").orderBy("hour")
    grid = (every_hour(hours, spans).withColumn("date", F.to_date("hour"))
            .withColumn("n", F.sum("locks").over(by_host)).withColumn("w", F.sum("wait").over(by_host)))

    # Totals at the midnights before and within the week that ends with the hour.
    by_date = Window.partitionBy("host").orderBy("date")
    days = grid.groupBy("host", "date").agg(F.min(F.col("n") - F.col("locks")).alias("n"), F.min(F.col("w") - F.col("wait")).alias("w"))
    midnights = [F.coalesce(F.lag(F.struct("n", "w"), k).over(by_date), F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("w")))
                 for k in range(6, 0, -1)]
    days = days.select("host", "date", F.array(*midnights, F.struct("n", "w")).alias("midnights"))
    week_ago = F.struct(*[F.coalesce(F.lag(c, WEEK_HOURS).over(by_host), F.lit(0)).alias(c) for c in ("n", "w")])
    grid = grid.withColumn("week_ago", week_ago).join(days, ["host", "date"])
    marks = F.concat(F.array("week_ago"), "midnights", F.array(F.struct("n", "w")))
    daily = F.transform(F.sequence(F.lit(1), F.lit(8)), lambda i: F.struct(
        (F.get("marks", i)["n"] - F.get("marks", i - 1)["n"]).alias("n"), (F.get("marks", i)["w"] - F.get("marks", i - 1)["w"]).alias("w")))
    means = F.transform(F.filter(daily, lambda d: d["n"] > 0), lambda d: d["w"] / d["n"])
    grid = grid.withColumn("marks", marks).withColumn("means", means)
    half = F.floor(F.size("means") / 2).cast("int")

    def mean(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda a, b: a + b) / F.size(values)

    grid = grid.withColumn("early", F.slice("means", F.lit(1), half)).withColumn("late", F.slice("means", half + 1, F.size("means") + 1))
    before = F.when(half > 0, mean(F.col("early")))
    trend = F.when(before > 0, (mean(F.col("late")) - before) / before * 100).otherwise(0.0)
    return with_risk(grid.select(
        "host", "hour", (F.col("hour") + F.expr(ONE_HOUR) - F.expr("INTERVAL 1 MICROSECOND")).alias("check_time"),
        F.col("locks").alias("locks_last_hour"), F.col("deadlocks").alias("deadlocks_last_hour"), F.col("timeouts").alias("timeouts_last_hour"),
        F.when(F.col("locks") > 0, F.col("wait") / F.col("locks") / 1000).otherwise(0.0).alias("avg_wait_ms"),
        (F.col("max_wait") / 1000).alias("max_wait_ms"), trend.alias("trend_pct"))).select("host", "hour", *CHECK_COLUMNS)


def warning_quality(locks: DataFrame) -> DataFrame:
    """How often a deadlock followed in the hour after a check of each risk level, over each host's whole history."""
    checks = hourly_checks(lock_hours(locks))
    following = F.lead("deadlocks_last_hour").over(Window.partitionBy("host").orderBy("hour"))
    checks = checks.withColumn("next", following).filter("next is not null")
    levels = checks.groupBy("host", "risk_level").agg(F.count("*").alias("checks"), F.count_if(F.col("next") > 0).alias("followed"))
    followed = F.sum("followed").over(Window.partitionBy("host"))
    return levels.select("host", "risk_level", "checks", "followed", (F.col("followed") / F.col("checks")).alias("precision"),
                         F.when(followed > 0, F.col("followed") / followed).alias("recall"))


def deadlock_incidents(locks: DataFrame, errors: DataFrame, slow_queries: DataFrame, gap_minutes: int = 15,
                       slow_us: int = 5_000_000) -> DataFrame:
    """Deadlocks of a host with at most ``gap_minutes`` between neighbours, with the errors and slow queries around them.

    Errors and queries are matched by host and clock hour first, so an incident meets only
    those of the hours that it touches.
    """
    gap = F.expr(f"INTERVAL {gap_minutes} MINUTES")
    by_host = Window.partitionBy("host").orderBy("event_datetime")
    previous = F.lag("event_datetime").over(by_host)
    hits = locks.filter("event_type = 'DEADLOCK'").select("host", "event_datetime", "session_id", "table_name", "lock_wait_time")
    hits = hits.withColumn("starts", F.when(previous.isNull() | (F.col("event_datetime") > previous + gap), 1).otherwise(0))
    hits = hits.withColumn("incident", F.sum("starts").over(by_host))
    found = hits.groupBy("host", "incident").agg(
        F.min("event_datetime").alias("incident_start"), F.max("event_datetime").alias("incident_end"), F.count("*").alias("deadlocks"),
        F.count_distinct("session_id").alias("sessions"),
        F.array_sort(F.collect_set(F.when(F.col("table_name") != "", F.col("table_name")))).alias("tables"),
        (F.max("lock_wait_time") / 1000).alias("max_wait_ms")).drop("incident")
    low, high = F.col("incident_start") - gap, F.col("incident_end") + gap
    near = found.select("host", "incident_start", low.alias("low"), high.alias("high"),
                        F.explode(F.sequence(F.date_trunc("hour", low), high, F.expr(ONE_HOUR))).alias("hour"))
    around = (errors.select("host", F.col("occurred_at").alias("at"), "user_name", F.lit(1).alias("error"))
              .unionByName(slow_queries.filter(F.col("duration") > slow_us).select(
                  "host", F.col("captured_at").alias("at"), F.lit(None).cast("string").alias("user_name"), F.lit(0).alias("error"))))
    around = (near.join(around.withColumn("hour", F.date_trunc("hour", "at")), ["host", "hour"]).filter("at between low and high")
              .groupBy("host", "incident_start").agg(F.count_if(F.col("error") == 1).alias("user_errors"), F.count_distinct("user_name").alias("users_hit"),
                                                     F.count_if(F.col("error") == 0).alias("slow_queries")))
    return found.join(around, ["host", "incident_start"], "left").fillna(0, ["user_errors", "users_hit", "slow_queries"])


FEATURES = ["locks_last_hour", "deadlocks_last_hour", "timeouts_last_hour", "avg_wait_ms", "max_wait_ms", "trend_pct", "risk_score",
            "locks_day", "deadlocks_day", "deadlocks_week", "same_hour_yesterday", "same_hour_last_week", "locks_yesterday", "locks_last_week",
            "hour_of_day", "day_of_week", "day_of_month", "last_day"]


def deadlock_features(hours: DataFrame) -> DataFrame:
    """Per host and hour: whether it had a deadlock, and what was known when it began."""
    by_host = Window.partitionBy("host").orderBy("hour")

    def over(column: str, hours_back: int) -> Column:
        return F.coalesce(F.sum(column).over(by_host.rowsBetween(-hours_back, -1)), F.lit(0))

    def at(column: str, hours_back: int) -> Column:
        return F.coalesce(F.lag(column, hours_back).over(by_host), F.lit(0))

    checks = hourly_checks(hours)
    known = [F.coalesce(F.lag(c).over(by_host), F.lit(0)).cast("double").alias(c) for c in FEATURES[:7]]
    rows = checks.select(
        "host", "hour", (F.col("deadlocks_last_hour") > 0).cast("int").alias("had_deadlock"), *known,
        over("locks_last_hour", 24).alias("locks_day"), over("deadlocks_last_hour", 24).alias("deadlocks_day"),
        over("deadlocks_last_hour", WEEK_HOURS).alias("deadlocks_week"),
        at("deadlocks_last_hour", 24).alias("same_hour_yesterday"), at("deadlocks_last_hour", WEEK_HOURS).alias("same_hour_last_week"),
        at("locks_last_hour", 24).alias("locks_yesterday"), at("locks_last_hour", WEEK_HOURS).alias("locks_last_week"))
    return (rows.withColumn("hour_of_day", F.hour("hour")).withColumn("day_of_week", F.dayofweek("hour"))
            .withColumn("day_of_month", F.dayofmonth("hour"))
            .withColumn("last_day", (F.to_date("hour") == F.last_day("hour")).cast("int")))


def fit_deadlock_model(train: DataFrame, seed: int = 42) -> PipelineModel:
    """A random forest for ``had_deadlock``; rows are ordered first, so that the same history gives the same trees."""
    assemble = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestClassifier(labelCol="had_deadlock", featuresCol="features", numTrees=60, maxDepth=7, minInstancesPerNode=10, seed=seed)
    rows = assemble.transform(train).select("host", "hour", "features", "had_deadlock").orderBy("host", "hour")
    return PipelineModel([assemble, forest.fit(rows)])


def deadlock_probability(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows of `deadlock_features` with the model's ``probability`` of a deadlock in that hour."""
    chances = vector_to_array("probability")
    return model.transform(rows).select("host", F.col("hour").alias("hour_start"), "had_deadlock",
                                        F.when(F.size(chances) > 1, F.get(chances, F.lit(1))).otherwise(0.0).alias("probability"))
