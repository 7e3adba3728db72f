"""Jobs of the extended analytics: statements, errors, users, table growth, licences,
operations, tickets, releases and server settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsight.operators import business, forecasting, text
from opsight.operators.iforest import fit_isolation_forest
from opsight.plans import monitoring
from opsight.session import DEFAULT_AS_OF
from opsight.sources.tables import read_table


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


# Slow statements ------------------------------------------------------------------------------

def query_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return text.query_tables(text.slow_queries(_t(spark, base_dir, "slow_queries")))


def slow_query_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kinds of slow statements by month, and how their duration changed."""
    return text.slow_query_trends(_t(spark, base_dir, "slow_queries"))


def query_tfidf(spark: SparkSession, base_dir: str) -> DataFrame:
    return text.query_tfidf(_t(spark, base_dir, "slow_queries"))


def cluster_queries(spark: SparkSession, base_dir: str) -> DataFrame:
    return text.cluster_queries(_t(spark, base_dir, "slow_queries"))[0]


def query_duration_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    slow = text.slow_queries(_t(spark, base_dir, "slow_queries")).select("query_id", "duration")
    _model, scored = fit_isolation_forest(slow.withColumn("d", F.col("duration").cast("double")), ["d"], ["query_id"],
                                          contamination=0.1, seed=42)
    return scored.join(slow, "query_id").select("query_id", "duration", "score",
                                                (F.col("label") == -1).alias("is_outlier"))


def index_advice(spark: SparkSession, base_dir: str) -> DataFrame:
    return text.index_advice(_t(spark, base_dir, "slow_queries"))


# User errors ----------------------------------------------------------------------------------

def labelled_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    return text.label_errors(_t(spark, base_dir, "user_errors"))


def label_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    return labelled_errors(spark, base_dir).select("error_id", "user_name", "user_role", "error_type")


def classify_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    return text.classify_errors(labelled_errors(spark, base_dir))[0]


def errors_by_role(spark: SparkSession, base_dir: str) -> DataFrame:
    return text.errors_by_role(labelled_errors(spark, base_dir))


def error_prone_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return text.error_prone_users(labelled_errors(spark, base_dir))


def error_advice(spark: SparkSession, base_dir: str) -> DataFrame:
    e = labelled_errors(spark, base_dir)
    return text.error_advice(text.errors_by_role(e), text.error_prone_users(e))


# Users ----------------------------------------------------------------------------------------

def user_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return business.user_profiles(_t(spark, base_dir, "user_activity"))


def cluster_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return business.cluster_users(user_profiles(spark, base_dir))[0]


def low_performers(spark: SparkSession, base_dir: str) -> DataFrame:
    return business.low_performers(user_profiles(spark, base_dir))


# Table growth ---------------------------------------------------------------------------------

def table_growth_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return business.table_growth_features(_t(spark, base_dir, "table_sizes"))


def forecast_table_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    return business.forecast_table_growth(table_growth_features(spark, base_dir))


def joint_table_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    return business.joint_table_growth(_t(spark, base_dir, "table_sizes"))


def table_growth_report(spark: SparkSession, base_dir: str) -> DataFrame:
    feats = table_growth_features(spark, base_dir)
    return business.table_growth_report(business.forecast_table_growth(feats), feats)


# Licences -------------------------------------------------------------------------------------

def license_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return business.license_features(_t(spark, base_dir, "license_usage"))


def fit_license_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    return business.fit_license_demand(license_features(spark, base_dir))


# Heavy operations -----------------------------------------------------------------------------

def forecast_license_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence demand and cost of each tenant for the next year, with a backtest on the last one."""
    return business.forecast_license_demand(read_table(spark, base_dir, "license_usage"))


def license_budget(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence cost of the last 12 months against each tenant's planned budget; tenants without one are left out."""
    budgets = read_table(spark, base_dir, "license_budgets").filter("budget is not null")
    return business.license_budget(read_table(spark, base_dir, "license_usage"), budgets)


def operation_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return business.operation_features(_t(spark, base_dir, "operation_runs"))


def fit_operation_duration(spark: SparkSession, base_dir: str) -> DataFrame:
    return business.fit_operation_duration(_t(spark, base_dir, "operation_runs"))[0]


# Support tickets and load forecasts -----------------------------------------------------------

def daily_tickets(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecasting.daily_tickets(_t(spark, base_dir, "support_tickets"))


def forecast_ticket_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecasting.forecast_ticket_volume(daily_tickets(spark, base_dir))


def forecast_bottlenecks(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecasting.forecast_bottlenecks(forecast_ticket_volume(spark, base_dir))


def arima_ticket_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecasting.arima_ticket_forecast(_t(spark, base_dir, "support_tickets"))


def forecast_server_load(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecasting.forecast_server_load(monitoring.hourly(spark, base_dir))


# Releases and settings ------------------------------------------------------------------------

def release_cadence(spark: SparkSession, base_dir: str) -> DataFrame:
    return business.release_cadence(_t(spark, base_dir, "releases"))


def next_release(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return business.next_release(release_cadence(spark, base_dir), as_of)


def rank_settings(spark: SparkSession, base_dir: str) -> DataFrame:
    return business.rank_settings(_t(spark, base_dir, "settings_trials"))


def settings_report(spark: SparkSession, base_dir: str) -> DataFrame:
    trials = _t(spark, base_dir, "settings_trials")
    return business.settings_report(trials, business.rank_settings(trials))
