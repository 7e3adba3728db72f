"""Stored metric replies as typed samples, and the metric alert rules evaluated over them.

A reply is one instant-query answer of the metrics server.  Rules are evaluated in
event time over the samples: an as-of lookup for the forecast breach rule, a
reset-aware counter rate for the lock-time rule and a trailing control chart for
sessions.  Per-series windows run over time-bucketed partial aggregates, so a
long or dense series never has to be held whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

REPLY_SCHEMA = T.StructType([
    T.StructField("status", T.StringType()),
    T.StructField("data", T.StructType([
        T.StructField("resultType", T.StringType()),
        T.StructField("result", T.ArrayType(T.StructType([
            T.StructField("metric", T.MapType(T.StringType(), T.StringType())),
            T.StructField("value", T.ArrayType(T.StringType())),
        ]))),
    ])),
])


def _parsed(responses: DataFrame) -> DataFrame:
    return responses.withColumn("_reply", F.from_json("body", REPLY_SCHEMA, {"mode": "PERMISSIVE"}))


def _valid_json(body: Column) -> Column:
    return F.get_json_object(body, "$").isNotNull()


def reply_skip_counts(responses: DataFrame) -> DataFrame:
    """Replies that yield no sample, counted by reason: HTTP status, invalid JSON, error status, empty result."""
    r = _parsed(responses)
    reason = (F.when(F.col("http_status") != 200, "http_status")
              .when(~_valid_json(F.col("body")) | F.col("_reply").isNull(), "invalid_json")
              .when(F.coalesce(F.col("_reply.status"), F.lit("")) != "success", "error_status")
              .when(F.coalesce(F.size("_reply.data.result"), F.lit(0)) <= 0, "empty_result"))
    return r.select(reason.alias("reason")).where(F.col("reason").isNotNull()).groupBy("reason").count()


def metric_samples(responses: DataFrame) -> DataFrame:
    """One typed sample per result series of every successful reply.

    ``sample_time`` is ``value[0]`` (epoch seconds, kept to the millisecond) and
    ``value`` is ``value[1]`` as a double ('NaN' gives NaN, other text null).  Repeated
    replies give one sample per host, metric, label set and sample time.
    """
    r = _parsed(responses).where((F.col("http_status") == 200) & _valid_json(F.col("body"))
                                 & (F.col("_reply.status") == "success")
                                 & (F.size("_reply.data.result") > 0))
    s = r.select("host", "scraped_at", F.explode("_reply.data.result").alias("s"))
    millis = F.round(F.col("s.value")[0].try_cast("decimal(24,6)") * 1000, 0).cast("long")
    s = s.select(
        "host", F.col("s.metric")["__name__"].alias("metric"), F.col("s.metric")["instance"].alias("instance"),
        F.col("s.metric")["volume"].alias("volume"), F.col("s.metric").alias("labels"),
        F.timestamp_millis(millis).alias("sample_time"),
        F.try_element_at(F.col("s.value"), F.lit(2)).try_cast("double").alias("value"), "scraped_at")
    s = s.where(F.col("sample_time").isNotNull())
    label_key = F.array_sort(F.map_entries("labels"))
    first = (s.withColumn("_lk", label_key)
             .groupBy("host", "metric", "_lk", "sample_time")
             .agg(F.min_by(F.struct("instance", "volume", "labels", "value", "scraped_at"),
                           F.struct("scraped_at", F.col("value").isNull())).alias("r")))
    return first.select("host", "metric", "r.instance", "r.volume", "r.labels", "sample_time", "r.value",
                        "r.scraped_at")


def _usable(samples: DataFrame, metrics: Sequence[str]) -> DataFrame:
    return samples.where(F.col("metric").isin(list(metrics)) & F.col("value").isNotNull() & ~F.isnan("value"))


# Forecast breach rules: name, severity, hold and the exported forecast they read.
BREACH_RULES = [("DiskWillFillIn7Days", "warning", "1 hour", "forecast_disk_usage_7d"),
                ("DiskWillFillIn14Days", "info", "2 hours", "forecast_disk_usage_14d")]
LIMIT_METRIC = "disk_limit_gb"


def forecast_breach_rule(samples: DataFrame, lookback_hours: int = 3) -> DataFrame:
    """Hourly: each volume's exported forecast minus its configured limit, active when positive.

    A series' value at hour t is its latest sample in ``(t - lookback, t]``.  Each
    sample is offered to the ``lookback_hours`` whole hours it can answer (a fan-out
    bounded by the lookback), then the latest sample per hour wins.
    """
    metrics = [r[3] for r in BREACH_RULES] + [LIMIT_METRIC]
    s = _usable(samples, metrics)
    span_end = s.agg(F.max("sample_time").alias("_end"))
    first_hour = F.date_trunc("hour", F.col("sample_time") + F.expr("INTERVAL 1 HOUR") - F.expr("INTERVAL 1 MICROSECOND"))
    hours = F.sequence(first_hour, F.col("sample_time") + F.expr(f"INTERVAL {lookback_hours} HOURS")
                       - F.expr("INTERVAL 1 MICROSECOND"), F.expr("INTERVAL 1 HOUR"))
    at = (s.withColumn("eval_time", F.explode(hours))
          .crossJoin(F.broadcast(span_end)).where(F.col("eval_time") <= F.col("_end"))
          .groupBy("metric", "instance", "volume", "eval_time")
          .agg(F.max_by("value", "sample_time").alias("value")))
    limit = at.where(F.col("metric") == LIMIT_METRIC).select("instance", "volume", "eval_time",
                                                              F.col("value").alias("limit"))
    rules = F.broadcast(at.sparkSession.createDataFrame(
        [(m, name, sev) for name, sev, _hold, m in BREACH_RULES], "metric string, rule string, severity string"))
    fc = at.where(F.col("metric") != LIMIT_METRIC).join(rules, "metric")
    out = fc.join(limit, ["instance", "volume", "eval_time"])
    value = F.col("value") - F.col("limit")
    return out.select("rule", "severity", "instance", "volume", "eval_time", value.alias("value"),
                      (value > 0).alias("active"))


def lock_time_rate_rule(samples: DataFrame, metric: str = "lock_time_seconds_total", step_minutes: int = 15,
                        short_minutes: int = 60, long_minutes: int = 1440, threshold: float = 1.5) -> DataFrame:
    """Every step: the counter's rate over the short window divided by its rate over the long one.

    The increase over ``(t - w, t]`` sums consecutive differences, a drop counting as
    a reset (the new value is the increase).  Samples are first reduced to one row
    per step bucket (sum of differences, sample count, first and last time), so the
    windows slide over buckets, not raw samples.
    """
    step_s = step_minutes * 60
    s = _usable(samples, [metric])
    w_series = Window.partitionBy("instance").orderBy("sample_time")
    prev = F.lag("value").over(w_series)
    s = s.withColumn("d", F.when(prev.isNull(), F.lit(None))
                     .when(F.col("value") >= prev, F.col("value") - prev).otherwise(F.col("value")))
    epoch = F.unix_micros("sample_time")
    s = s.withColumn("step", F.ceil(epoch / F.lit(step_s * 1_000_000)).cast("long"))
    buckets = s.groupBy("instance", "step").agg(
        F.sum("d").alias("sum_d"), F.count(F.lit(1)).alias("n"),
        F.min("sample_time").alias("t0"), F.max("sample_time").alias("t1"),
        F.min_by("d", "sample_time").alias("d0"))
    bounds = buckets.groupBy("instance").agg(F.min("step").alias("lo"), F.max("step").alias("hi"))
    span_end = s.agg(F.ceil(F.max(epoch) / F.lit(step_s * 1_000_000)).cast("long").alias("_end_step"),
                     F.max("sample_time").alias("_end"))
    grid = (bounds.crossJoin(F.broadcast(span_end))
            .select("instance", F.explode(F.sequence("lo", F.least(F.col("hi") + long_minutes // step_minutes,
                                                                    F.col("_end_step")))).alias("step"), "_end"))
    g = grid.join(buckets.withColumn("d0", F.coalesce("d0", F.lit(0.0))), ["instance", "step"], "left")
    g = (g.withColumn("eval_time", F.timestamp_micros(F.col("step") * step_s * 1_000_000))
         .where(F.col("eval_time") <= F.col("_end")))

    def rate(minutes: int) -> Column:
        frame = Window.partitionBy("instance").orderBy("step").rangeBetween(-(minutes // step_minutes) + 1, 0)
        n = F.sum("n").over(frame)
        inc = F.coalesce(F.sum("sum_d").over(frame), F.lit(0.0)) - F.first("d0", ignorenulls=True).over(frame)
        secs = (F.unix_micros(F.max("t1").over(frame)) - F.unix_micros(F.min("t0").over(frame))) / 1e6
        return F.when((n >= 2) & (secs > 0), inc / secs)

    out = (g.withColumn("rate_1h", rate(short_minutes)).withColumn("rate_24h", rate(long_minutes))
           .where(F.col("rate_24h").isNotNull()))
    ratio = F.when(F.col("rate_24h") != 0, F.col("rate_1h") / F.col("rate_24h"))
    return out.select(F.lit("LockTimeIncreasingRapidly").alias("rule"), F.lit("warning").alias("severity"),
                      "instance", "eval_time", "rate_1h", "rate_24h", ratio.alias("ratio"),
                      (ratio > threshold).alias("active"))


def session_control_chart(samples: DataFrame, metric: str = "active_sessions", days: int = 7, k: float = 3.0) -> DataFrame:
    """Each sample against the trailing mean and population deviation of ``(t - days, t]``."""
    s = _usable(samples, [metric]).withColumn("_ms", F.unix_millis("sample_time"))
    frame = Window.partitionBy("instance").orderBy("_ms").rangeBetween(-days * 86_400_000 + 1, 0)
    s = s.withColumn("mean", F.avg("value").over(frame)).withColumn("std", F.stddev_pop("value").over(frame))
    z = F.when(F.col("std") != 0, (F.col("value") - F.col("mean")) / F.col("std"))
    return s.select(F.lit("UserSessionsAnomaly").alias("rule"), F.lit("warning").alias("severity"), "instance",
                    "sample_time", "value", "mean", "std", (F.col("mean") - k * F.col("std")).alias("lower"),
                    (F.col("mean") + k * F.col("std")).alias("upper"), z.alias("z"), (F.abs(z) > k).alias("active"))
