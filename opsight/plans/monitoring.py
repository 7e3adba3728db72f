"""Jobs over metric replies, alert deliveries and the anomaly model.

Capacity jobs start from the stored metric replies; anomaly jobs from the log
lines; the alert jobs combine both.  Each job returns a DataFrame.
"""

from __future__ import annotations

import os
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsight.operators import alerts, anomalies, capacity, metrics, rollups
from opsight.operators.iforest import ForestModel, fit_isolation_forest
from opsight.plans import logs, stored_tables
from opsight.plans.events import job_dir
from opsight.session import DEFAULT_AS_OF, exists, scratch_path
from opsight.sources.tables import read_table


def samples(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.metric_samples(read_table(spark, base_dir, "metric_responses"))


def usage(spark: SparkSession, base_dir: str) -> DataFrame:
    return capacity.disk_usage_daily(samples(spark, base_dir))


# Metric samples and capacity ------------------------------------------------------------------

def metric_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed samples of every successful stored metric reply."""
    return samples(spark, base_dir)


def collect_disk_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily used, free and total GB per host and volume."""
    return usage(spark, base_dir)


def disk_forecast_report(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return capacity.disk_forecast_report(usage(spark, base_dir), as_of)


def disk_warnings(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return capacity.disk_warnings(disk_forecast_report(spark, base_dir, as_of))


def legacy_disk_forecast(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return capacity.legacy_disk_forecast(usage(spark, base_dir), as_of)


def backfilled(spark: SparkSession, base_dir: str) -> DataFrame:
    return capacity.backfill_forecasts(usage(spark, base_dir))


def backfill_disk_status(spark: SparkSession, base_dir: str) -> DataFrame:
    u = usage(spark, base_dir)
    return capacity.disk_status(u, capacity.backfill_forecasts(u))


def forecast_overlay(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return capacity.forecast_overlay(backfilled(spark, base_dir), as_of)


def range_growth_rate(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return capacity.range_growth_rate(backfilled(spark, base_dir), as_of)


def latest_forecast_per_disk(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    f = backfilled(spark, base_dir).where(F.col("metric_date") <= F.to_date(F.lit(as_of)))
    return capacity.latest_per_key(f, capacity.DISK_KEYS, "metric_date").select(
        "host", "disk_letter", "metric_date", "actual_used_gb", "forecast_7d_gb", "forecast_14d_gb",
        "forecast_30d_gb", "days_to_limit", "status")


def disk_forecast_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Errors of all past disk forecasts, per disk and horizon."""
    u = usage(spark, base_dir)
    return capacity.forecast_accuracy(u, capacity.backfill_forecasts(u))


QUALITY = ["mae", "r2", "train_samples", "test_samples"]


def store_disk_results(used: DataFrame, root: str) -> None:
    """Run the daily disk job for every date in ``used`` and store what it finds under ``root``.

    Tables ``disk_usage``, ``disk_forecast``, ``model_quality`` and ``disk_alerts``; the results of a date and disk
    replace those of an earlier run, its alerts also when it has none any more.
    """
    forecasts = capacity.backfill_forecasts(used).persist()
    hits = capacity.disk_warnings(forecasts).withColumnRenamed("metric_date", "run_date")
    by_run, by_metric = ["host", "disk_letter", "run_date"], ["host", "disk_letter", "metric_date"]
    runs = used.select("host", "disk_letter", F.col("date").alias("run_date"))
    try:
        stored_tables.replace_rows(used, f"{root}/disk_usage", ["host", "disk_letter", "date"], "date")
        stored_tables.replace_rows(forecasts.drop(*QUALITY), f"{root}/disk_forecast", by_metric, "metric_date")
        stored_tables.replace_rows(forecasts.select(*by_metric, *QUALITY).withColumnRenamed("metric_date", "run_date"), f"{root}/model_quality", by_run, "run_date")
        stored_tables.replace_rows(hits, f"{root}/disk_alerts", by_run, "run_date", replaced=runs)
    finally:
        forecasts.unpersist()


def run_disk_monitoring(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Usage, forecasts, fit quality and alerts of every observed day in stored tables; the stored alerts."""
    root = out_dir or scratch_path(spark, "disk-monitoring")
    store_disk_results(usage(spark, base_dir), root)
    return stored_tables.read_table(spark, f"{root}/disk_alerts").select(
        "run_date", "host", "disk_letter", "kind", "horizon_days", "level", "value", "threshold")


# Metric rules and alert lifecycle -------------------------------------------------------------

def forecast_breach_rule(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.forecast_breach_rule(samples(spark, base_dir))


def lock_time_rate_rule(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.lock_time_rate_rule(samples(spark, base_dir))


def session_control_chart(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.session_control_chart(samples(spark, base_dir))


def rule_evaluations(spark: SparkSession, base_dir: str) -> DataFrame:
    s = samples(spark, base_dir)
    return alerts.evaluations(metrics.forecast_breach_rule(s), metrics.lock_time_rate_rule(s),
                              metrics.session_control_chart(s))


def alert_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    return alerts.alert_episodes(rule_evaluations(spark, base_dir))


def group_notifications(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return alerts.group_notifications(alert_episodes(spark, base_dir), as_of)


def webhook_alert_intake(spark: SparkSession, base_dir: str) -> DataFrame:
    """Firing alerts of the stored webhook deliveries, one row per alert."""
    return alerts.webhook_alerts(read_table(spark, base_dir, "alert_payloads")).drop("starts_at", "ends_at", "fingerprint")


def alert_intervals(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Firing intervals of webhook alerts and of rule episodes, as name, instance, severity, start, end.

    The alert manager writes year 1 as the end of an alert that is still firing.
    """
    end = F.try_to_timestamp("ends_at")
    hooks = alerts.webhook_alerts(read_table(spark, base_dir, "alert_payloads")).select(
        "alertname", "instance", "severity",
        F.to_timestamp("starts_at").alias("starts_at"), F.when(F.year(end) > 1, end).alias("ends_at"))
    eps = alert_episodes(spark, base_dir).where(F.col("firing_since").isNotNull()).select(
        F.col("rule").alias("alertname"), "instance", "severity", F.col("firing_since").alias("starts_at"),
        F.col("resolved_at").alias("ends_at"))
    return hooks.unionByName(eps)


def inhibit_alerts(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return alerts.inhibit_alerts(alert_intervals(spark, base_dir, as_of))


# Session anomalies ----------------------------------------------------------------------------

def hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollups.session_hourly_stats(logs.session_events(spark, base_dir))


def session_features(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    recent = logs.session_events(spark, base_dir, as_of, 31)
    return anomalies.session_features(rollups.session_hourly_stats(recent), as_of)


def sigma_thresholds(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return anomalies.sigma_thresholds(session_features(spark, base_dir, as_of))


class TrainedModel(NamedTuple):
    """What one training stores: its feature rows, forests, scaler, sigma thresholds and scores."""
    features: DataFrame
    forests: ForestModel
    scaler: DataFrame
    thresholds: DataFrame
    scores: DataFrame


MODEL_PARTS = ("features", "scaler", "thresholds", "scores")


def _model_root(spark: SparkSession, base_dir: str) -> str:
    return job_dir(spark, base_dir, "anomaly-models")


def _load_model(spark: SparkSession, folder: str) -> TrainedModel:
    part = {name: spark.read.parquet(f"{folder}/{name}") for name in MODEL_PARTS}
    return TrainedModel(forests=ForestModel.load(spark, f"{folder}/forests"), **part)


def store_anomaly_model(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> TrainedModel:
    """Train on the last 30 days and store the result; it counts only once its line in the list is written."""
    root = _model_root(spark, base_dir)
    folder = os.path.join(root, uuid.uuid4().hex)
    session_features(spark, base_dir, as_of).write.parquet(f"{folder}/features")
    feats = spark.read.parquet(f"{folder}/features")
    forests, scaler, scores = anomalies.train_anomaly_model(feats)
    forests.save(f"{folder}/forests")
    for name, part in (("scaler", scaler), ("thresholds", anomalies.sigma_thresholds(feats)), ("scores", scores)):
        part.write.parquet(f"{folder}/{name}")
    spark.range(1).select(F.lit(folder).alias("folder"), F.lit(as_of).cast("timestamp").alias("as_of"),
                          F.current_timestamp().alias("trained_at")).write.mode("append").parquet(f"{root}/trainings")
    return _load_model(spark, folder)


def trained(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> TrainedModel:
    """The newest stored model of the week before ``as_of``; trains one only where there is none."""
    listed = f"{_model_root(spark, base_dir)}/trainings"
    if exists(spark, listed):
        at = F.lit(as_of).cast("timestamp")
        last = spark.read.schema("folder string, as_of timestamp, trained_at timestamp").parquet(listed).where(
            (F.col("as_of") <= at) & (F.col("as_of") > at - F.expr("INTERVAL 7 DAYS"))).orderBy(
            F.desc("as_of"), F.desc("trained_at")).first()
        if last:
            return _load_model(spark, last.folder)
    return store_anomaly_model(spark, base_dir, as_of)


def train_anomaly_model(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Weekly training; stores the model that the checks load and returns the scored training rows."""
    return store_anomaly_model(spark, base_dir, as_of).scores


def score_session_hours(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Scores of all hours; an hour used in training keeps the score it got there."""
    model = trained(spark, base_dir, as_of)
    everything = anomalies.session_features(hourly(spark, base_dir), None)
    others = everything.join(model.scores, ["host", *anomalies.HOUR_ID], "left_anti")
    return model.scores.unionByName(anomalies.score_features(others, model.forests, model.scaler))


def anomaly_summary(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    model = trained(spark, base_dir, as_of)
    return anomalies.anomaly_summary(model.scores, model.features)


def check_sessions(spark: SparkSession, base_dir: str, as_of: str) -> DataFrame:
    """The last hour of every host with a model, judged and stored once per host and hour."""
    model = trained(spark, base_dir, as_of)
    checks = anomalies.anomaly_check(logs.session_events(spark, base_dir, as_of, 1), model.features, model.thresholds,
                                     model.forests, model.scaler, as_of)
    return stored_tables.store_hour(checks, job_dir(spark, base_dir, "checks") + "/anomaly_checks", as_of)


def anomaly_check(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return check_sessions(spark, base_dir, as_of).drop("max_sigma")


def legacy_session_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    metrics_rows = rollups.hourly_session_metrics(rollups.session_metrics_from_techlog(logs.legacy_techlog(spark, base_dir)))
    feats = anomalies.legacy_session_features(metrics_rows)
    cols = anomalies.LEGACY_FEATURES
    stats = anomalies.scaler_stats(feats, cols)
    z = anomalies.standardize(feats, stats, cols)
    _model, scored = fit_isolation_forest(z, cols, ["hour_start"], ["host"], contamination=0.05, seed=42)
    return scored.select("host", "hour_start", "score", "label")


# Routing and outbox ---------------------------------------------------------------------------

def findings(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF):
    checks = logs.deadlock_check(spark, base_dir, as_of)
    report = disk_forecast_report(spark, base_dir, as_of)
    warnings = capacity.disk_warnings(report)
    return checks, report, warnings, check_sessions(spark, base_dir, as_of)


def route_findings(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    checks, report, warnings, checks_a = findings(spark, base_dir, as_of)
    return alerts.route_findings(checks, report, warnings, checks_a, as_of)


def alert_outbox(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF, target: str = "jira") -> DataFrame:
    """Notices of all findings and webhook alerts for one tracker; those not stored yet join its outbox.  Nothing is sent."""
    checks, report, warnings, checks_a = findings(spark, base_dir, as_of)
    routed = alerts.route_findings(checks, report, warnings, checks_a, as_of)
    hooks = alerts.webhook_alerts(read_table(spark, base_dir, "alert_payloads"))
    notices = alerts.alert_outbox(routed, hooks, checks, target)
    return stored_tables.add_new_rows(notices, job_dir(spark, base_dir, "outbox") + f"/{target}", "notice_id")
