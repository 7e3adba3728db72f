"""Business analytics: user efficiency, table growth, licence demand, heavy operations,
release cadence and server settings.

Series work (lags, rolling means) is done with window functions over already
small per-series tables; per-series least-squares fits run as
``groupBy(series).applyInPandas`` on one series at a time.  MLlib fits the
k-means and random-forest models.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opsight.functions.ranks import with_rank
from opsight.functions.series import min_norm_lstsq, r2_score
from opsight.operators.anomalies import scaler_stats, standardize
from opsight.operators.iforest import fit_isolation_forest
from opsight.operators.text import split_flag
from opsight.operators.workload import as_of_ts
from opsight.session import shared_dir

# User efficiency --------------------------------------------------------------------------------

PROFILE_FEATURES = ["avg_documents", "avg_time_per_document", "avg_active_hours", "avg_errors"]


def user_profiles(activity: DataFrame) -> DataFrame:
    """Per user: mean daily documents, time per document, active hours and errors, with the
    department and role of the earliest day."""
    a = activity.dropDuplicates(["user_name", "activity_date"])
    return a.groupBy("user_name").agg(
        F.min_by(F.struct("department", "role"), "activity_date").alias("first"),
        F.count_distinct("activity_date").alias("days"),
        F.avg("documents_processed").alias("avg_documents"), F.avg("avg_time_per_document").alias("avg_time_per_document"),
        F.avg("active_hours").alias("avg_active_hours"), F.avg("error_count").alias("avg_errors")).select(
        "user_name", "first.department", "first.role", "days", *PROFILE_FEATURES)


def _standardized_profiles(profiles: DataFrame) -> DataFrame:
    stats = scaler_stats(profiles, PROFILE_FEATURES, keys=())
    z = standardize(profiles.select("user_name", *PROFILE_FEATURES), stats, PROFILE_FEATURES, keys=())
    return z.select("user_name", *[F.col(c).alias(f"z_{c}") for c in PROFILE_FEATURES])


def settle_single_moves(points: DataFrame, key: str, features: list[str], batch: int = 1000,
                        tolerance: float = 1e-7) -> DataFrame:
    """Move single points to other clusters while that lowers the within-cluster sum of squares.

    k-means stops at assignments that one move can still improve.  Every pass finds the
    ``batch`` best moves, applies those that still help after the ones before them, and
    looks again; it ends when no move gains more than ``tolerance`` of the whole sum.
    Only the cluster sums and the moves of a pass reach the driver.
    """
    spark = points.sparkSession
    shared_dir(spark)
    while True:
        points = points.checkpoint()
        stats = points.groupBy("cluster").agg(
            F.count("*").alias("n"), F.array(*[F.sum(f) for f in features]).alias("sums"),
            F.sum(sum(F.col(f) * F.col(f) for f in features)).alias("squares")).collect()
        n = {r.cluster: r.n for r in stats}
        sums = {r.cluster: np.array(r.sums) for r in stats}
        least = tolerance * sum(r.squares - sums[r.cluster] @ sums[r.cluster] / r.n for r in stats)
        away = {c: sum((F.col(f) - float(m)) ** 2 for f, m in zip(features, sums[c] / n[c], strict=True)) for c in n}
        leave = F.coalesce(F.lit(None).cast("double"), *[
            F.when(F.col("cluster") == c, away[c] * (n[c] / (n[c] - 1))) for c in n if n[c] > 1])
        gains = [F.struct(F.when(F.col("cluster") != c, leave - away[c] * (n[c] / (n[c] + 1))).alias("gain"),
                          F.lit(c).alias("to")) for c in n]
        if len(gains) < 2:
            return points
        moves = points.withColumn("move", F.array_max(F.array(*gains))).filter(
            F.col(key).isNotNull() & (F.col("move.gain") > least)).orderBy(F.desc("move.gain"), key).limit(batch).collect()
        moved = []
        for r in moves:
            x, a, b = np.array([r[f] for f in features]), r.cluster, r.move.to
            if n[a] > 1 and (np.sum((x - sums[a] / n[a]) ** 2) * n[a] / (n[a] - 1)
                             - np.sum((x - sums[b] / n[b]) ** 2) * n[b] / (n[b] + 1)) > least:
                n[a], n[b], sums[a], sums[b] = n[a] - 1, n[b] + 1, sums[a] - x, sums[b] + x
                moved.append((r[key], b))
        if not moved:
            return points
        to = spark.createDataFrame(moved, T.StructType([points.schema[key], T.StructField("to", T.IntegerType())]))
        points = points.join(F.broadcast(to), key, "left").withColumn("cluster", F.coalesce("to", "cluster")).drop("to")


def cluster_users(profiles: DataFrame, k: int = 3, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """k-means of standardized profiles, refined by single moves; returns (cluster report, assignments)."""
    z = _standardized_profiles(profiles)
    vec = VectorAssembler(inputCols=[f"z_{c}" for c in PROFILE_FEATURES], outputCol="features").transform(z)
    model = KMeans(k=k, seed=seed, maxIter=100, tol=1e-9, predictionCol="cluster").fit(vec)
    features = [f"z_{c}" for c in PROFILE_FEATURES]
    placed = model.transform(vec).select("user_name", F.col("cluster").cast("int"), *features)
    assigned = settle_single_moves(placed, "user_name", features).select("user_name", "cluster")
    j = profiles.join(assigned, "user_name")
    role_counts = j.groupBy("cluster", "role").agg(F.count(F.lit(1)).alias("n")).groupBy("cluster").agg(
        F.map_from_entries(F.collect_list(F.struct("role", "n"))).alias("roles"))
    rep = j.groupBy("cluster").agg(F.count(F.lit(1)).alias("users"), *[F.avg(c).alias(c) for c in PROFILE_FEATURES])
    best = Window.orderBy(F.col("avg_documents").desc(), "cluster")
    rep = rep.withColumn("is_busiest", F.row_number().over(best) == 1).join(role_counts, "cluster")
    rep = rep.withColumn("roles", F.when(F.col("is_busiest"), F.col("roles")))
    return rep.select("cluster", "users", *PROFILE_FEATURES, "is_busiest", "roles"), assigned


def low_performers(profiles: DataFrame, contamination: float = 0.1, seed: int = 42) -> DataFrame:
    """Forest outliers among users whose mean documents fall below the median, lowest first."""
    z = _standardized_profiles(profiles)
    _model, scored = fit_isolation_forest(z, [f"z_{c}" for c in PROFILE_FEATURES], ["user_name"],
                                          contamination=contamination, seed=seed)
    med = profiles.agg(F.percentile("avg_documents", F.lit(0.5)).alias("median_documents"))
    j = (scored.join(profiles.select("user_name", "avg_documents"), "user_name").crossJoin(F.broadcast(med))
         .where((F.col("score") < 0) & (F.col("avg_documents") < F.col("median_documents"))))
    return with_rank(j, "avg_documents", "user_name").select("rank", "user_name", "avg_documents", "score", "median_documents")


# Table growth ----------------------------------------------------------------------------------

TABLE_SERIES = ["host", "database", "table_name"]
GROWTH_FEATURES = ["day", "month", "quarter", "lag_30", "lag_90", "mean_30"]


def table_growth_features(sizes: DataFrame) -> DataFrame:
    """Per series and day: calendar terms, 30- and 90-row lags and a 30-row mean of size."""
    s = sizes.dropDuplicates([*TABLE_SERIES, "snapshot_date"]).where(F.col("size_gb").isNotNull())
    w = Window.partitionBy(*TABLE_SERIES).orderBy("snapshot_date")
    return s.select(
        *TABLE_SERIES, "snapshot_date", "size_gb",
        F.datediff("snapshot_date", F.min("snapshot_date").over(Window.partitionBy(*TABLE_SERIES))).alias("day"),
        F.month("snapshot_date").alias("month"), F.quarter("snapshot_date").alias("quarter"),
        F.year("snapshot_date").alias("year"), F.lag("size_gb", 30).over(w).alias("lag_30"),
        F.lag("size_gb", 90).over(w).alias("lag_90"), F.avg("size_gb").over(w.rowsBetween(-29, 0)).alias("mean_30"))


def forecast_table_growth(features: DataFrame, steps: int = 180, min_rows: int = 60) -> DataFrame:
    """Recursive per-series forecast from a minimum-norm fit on calendar terms, lags and the mean."""
    schema = T.StructType([T.StructField("host", T.StringType()), T.StructField("database", T.StringType()),
                           T.StructField("table_name", T.StringType()), T.StructField("step", T.IntegerType()),
                           T.StructField("forecast_date", T.DateType()), T.StructField("forecast_gb", T.DoubleType())])

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("snapshot_date")
        if len(pdf) < min_rows:
            return pd.DataFrame(columns=[f.name for f in schema.fields])
        x = np.column_stack([np.ones(len(pdf))] + [pdf[c].astype(float).fillna(0.0).to_numpy() for c in GROWTH_FEATURES])
        coef = min_norm_lstsq(x, pdf["size_gb"].to_numpy(dtype=float))
        last = float(pdf["size_gb"].iloc[-1])
        last_day = int(pdf["day"].iloc[-1])
        last_date = pd.Timestamp(pdf["snapshot_date"].iloc[-1])
        preds, rows = [], []
        for j in range(1, steps + 1):
            date = last_date + pd.Timedelta(days=j)
            lag30 = preds[j - 31] if j > 30 else last
            lag90 = preds[j - 91] if j > 90 else last
            mean30 = float(np.mean(preds[j - 31:j - 1])) if j > 30 else last
            q = (date.month - 1) // 3 + 1
            v = float(coef @ np.array([1.0, last_day + j, date.month, q, lag30, lag90, mean30]))
            preds.append(v)
            rows.append((j, date.date(), v))
        out = pd.DataFrame(rows, columns=["step", "forecast_date", "forecast_gb"])
        for c in TABLE_SERIES:
            out[c] = pdf[c].iloc[0]
        return out[[f.name for f in schema.fields]]

    return features.groupBy(*TABLE_SERIES).applyInPandas(fit, schema)


def joint_table_growth(sizes: DataFrame) -> DataFrame:
    """All series on one date grid with forward fill, each fitted on day, month and quarter."""
    s = sizes.dropDuplicates([*TABLE_SERIES, "snapshot_date"]).where(F.col("size_gb").isNotNull())
    span = s.agg(F.min("snapshot_date").alias("g0"), F.max("snapshot_date").alias("g1"))
    starts = s.groupBy(*TABLE_SERIES).agg(F.min("snapshot_date").alias("s0")).crossJoin(F.broadcast(span))
    grid = starts.select(*TABLE_SERIES, "g0", F.explode(F.sequence("s0", "g1")).alias("snapshot_date"))
    g = grid.join(s.select(*TABLE_SERIES, "snapshot_date", "size_gb"), [*TABLE_SERIES, "snapshot_date"], "left")
    w = Window.partitionBy(*TABLE_SERIES).orderBy("snapshot_date").rowsBetween(Window.unboundedPreceding, 0)
    g = g.withColumn("size_gb", F.last("size_gb", ignorenulls=True).over(w)).select(
        *TABLE_SERIES, "size_gb", F.datediff("snapshot_date", "g0").alias("day"),
        F.month("snapshot_date").alias("month"), F.quarter("snapshot_date").alias("quarter"))
    schema = ("host string, database string, table_name string, intercept double, coef_day double, "
              "coef_month double, coef_quarter double, rows long, r2 double")

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        x = np.column_stack([np.ones(len(pdf)), pdf["day"], pdf["month"], pdf["quarter"]]).astype(float)
        y = pdf["size_gb"].to_numpy(dtype=float)
        c = min_norm_lstsq(x, y)
        return pd.DataFrame([{**{k: pdf[k].iloc[0] for k in TABLE_SERIES}, "intercept": c[0], "coef_day": c[1],
                              "coef_month": c[2], "coef_quarter": c[3], "rows": len(pdf), "r2": r2_score(y, x @ c)}])

    return g.groupBy(*TABLE_SERIES).applyInPandas(fit, schema)


def table_growth_report(forecast: DataFrame, features: DataFrame, limit: float = 300.0) -> DataFrame:
    """Forecast size at 30, 90 and 180 days, first-month growth, and the first step above the limit."""
    current = features.groupBy(*TABLE_SERIES).agg(F.max_by("size_gb", "snapshot_date").alias("current_gb"))
    above = F.when(F.col("forecast_gb") > limit, F.struct("step", "forecast_date", "forecast_gb"))
    agg = forecast.groupBy(*TABLE_SERIES).agg(
        F.max(F.when(F.col("step") == 30, F.col("forecast_gb"))).alias("forecast_30d"),
        F.max(F.when(F.col("step") == 90, F.col("forecast_gb"))).alias("forecast_90d"),
        F.max(F.when(F.col("step") == 180, F.col("forecast_gb"))).alias("forecast_180d"),
        F.min(above).alias("hit"))
    j = agg.join(current, TABLE_SERIES)
    return j.select(*TABLE_SERIES, "current_gb", "forecast_30d", "forecast_90d", "forecast_180d",
                    ((F.col("forecast_30d") - F.col("current_gb")) / 30).alias("growth_rate"),
                    F.col("hit.step").alias("limit_step"), F.col("hit.forecast_date").alias("limit_date"),
                    F.col("hit.forecast_gb").alias("size_at_limit"))


# Licences --------------------------------------------------------------------------------------

def license_features(usage: DataFrame) -> DataFrame:
    """Monthly licence features per tenant (rows, missing months not filled)."""
    u = usage.dropDuplicates(["tenant", "month"])
    w = Window.partitionBy("tenant").orderBy("month")
    prev = F.lag("total_users").over(w)
    return u.select(
        "tenant", "month", "total_users", (F.row_number().over(w) - 1).cast("int").alias("month_index"),
        F.quarter("month").alias("quarter"), F.year("month").alias("year"),
        F.lag("total_users", 3).over(w).alias("lag_3"), F.lag("total_users", 6).over(w).alias("lag_6"),
        F.lag("total_users", 12).over(w).alias("lag_12"), F.avg("total_users").over(w.rowsBetween(-2, 0)).alias("mean_3"),
        F.avg("total_users").over(w.rowsBetween(-5, 0)).alias("mean_6"),
        F.when(prev.isNotNull() & (prev != 0) & F.col("total_users").isNotNull(),
               (F.col("total_users") - prev) / prev * 100).alias("pct_change"))


def fit_license_demand(features: DataFrame) -> DataFrame:
    """Per tenant: minimum-norm fit of a degree-2 polynomial in month index, lags 3 and 6 and the
    3-row mean; rows used, in-sample r2 and the fit at the last used row."""
    cols = ["month_index", "lag_3", "lag_6", "mean_3"]
    rows = features.dropna(subset=["total_users", *cols])

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("month")
        v = pdf[cols].to_numpy(dtype=float)
        terms = [np.ones(len(pdf))] + [v[:, i] for i in range(4)] + [v[:, i] ** 2 for i in range(4)]
        terms += [v[:, i] * v[:, j] for i in range(4) for j in range(i + 1, 4)]
        x = np.column_stack(terms)
        y = pdf["total_users"].to_numpy(dtype=float)
        c = min_norm_lstsq(x, y)
        fitted = x @ c
        return pd.DataFrame([{"tenant": pdf["tenant"].iloc[0], "rows": len(pdf), "r2": r2_score(y, fitted),
                              "fitted_last": float(fitted[-1])}])

    return rows.groupBy("tenant").applyInPandas(fit, "tenant string, rows long, r2 double, fitted_last double")


def license_budget(usage: DataFrame, budgets: DataFrame, months: int = 12, price: float = 1800.0,
                   safety: float = 1.1) -> DataFrame:
    """Licences with a safety margin and their cost over each tenant's last ``months`` months,
    growth against the first month, and a budget verdict (``budgets``: tenant, budget)."""
    u = usage.dropDuplicates(["tenant", "month"]).where(F.col("total_users").isNotNull())
    newest = Window.partitionBy("tenant").orderBy(F.col("month").desc())
    u = u.withColumn("_r", F.row_number().over(newest)).where(F.col("_r") <= months)
    u = u.withColumn("licenses", F.floor(F.col("total_users") * safety).cast("long")).withColumn(
        "cost", F.col("licenses") * price)
    first = Window.partitionBy("tenant").orderBy("month")
    whole = Window.partitionBy("tenant")
    u = (u.withColumn("_first", F.first("licenses").over(first.rowsBetween(Window.unboundedPreceding, 0)))
         .withColumn("growth_pct", F.when(F.col("_first") != 0, (F.col("licenses") - F.col("_first")) / F.col("_first") * 100))
         .withColumn("total_cost", F.sum("cost").over(whole))).join(budgets, "tenant")
    over = F.col("total_cost") > F.col("budget")
    return u.select("tenant", "month", "licenses", "cost", "growth_pct", "total_cost",
                    F.when(over, "critical").otherwise("ok").alias("status"),
                    F.when(over, F.col("total_cost") - F.col("budget")).otherwise(F.col("budget") - F.col("total_cost"))
                    .alias("deficit"))


def forecast_license_demand(usage: DataFrame, months: int = 12, min_rows: int = 24, fit_rows: int = 24, price: float = 1800.0,
                            safety: float = 1.1) -> DataFrame:
    """Users, licences and cost of the next ``months`` per tenant, and the same forecast made ``months`` ago beside what came.

    Growth is a constant rate: a straight line through the logarithms of the last ``fit_rows`` monthly
    figures.  The backtest is fitted on the rows up to its cut-off only.
    """
    u = usage.dropDuplicates(["tenant", "month"]).filter("total_users is not null")
    whole = Window.partitionBy("tenant")
    u = (u.withColumn("last", F.max("month").over(whole)).withColumn("n", F.count("*").over(whole)).filter(F.col("n") >= min_rows)
         .withColumn("x", F.months_between("month", F.lit("2000-01-01"))))
    ends = F.array(F.struct(F.lit("forecast").alias("kind"), F.col("last").alias("end")),
                   F.struct(F.lit("backtest").alias("kind"), F.add_months("last", -months).alias("end")))
    known = u.select("tenant", "month", "x", "total_users", F.inline(ends)).filter("month <= end")
    newest = Window.partitionBy("tenant", "kind").orderBy(F.desc("month"))
    fits = known.withColumn("r", F.row_number().over(newest)).filter(F.col("r") <= fit_rows).groupBy("tenant", "kind", "end").agg(
        F.regr_slope(F.log1p("total_users"), "x").alias("slope"), F.regr_intercept(F.log1p("total_users"), "x").alias("intercept"))
    ahead = fits.filter("kind = 'forecast'").select("tenant", "kind", F.explode(
        F.transform(F.sequence(F.lit(1), F.lit(months)), lambda i: F.add_months("end", i))).alias("month"), F.lit(None).cast("long").alias("actual_users"))
    came = u.filter(F.col("month") > F.add_months("last", -months)).select("tenant", F.lit("backtest").alias("kind"), "month",
                                                                          F.col("total_users").alias("actual_users"))
    rows = ahead.unionByName(came).join(fits, ["tenant", "kind"])
    predicted = F.greatest(F.lit(0.0), F.expm1(F.col("intercept") + F.col("slope") * F.months_between("month", F.lit("2000-01-01"))))
    rows = rows.withColumn("predicted_users", predicted).withColumn("licenses", F.floor(F.col("predicted_users") * safety).cast("long"))
    return rows.select("tenant", "month", "kind", "predicted_users", "actual_users", "licenses", (F.col("licenses") * price).alias("cost"))


# Heavy operations ------------------------------------------------------------------------------

OPERATION_FEATURES = ["documents_count", "lines_count", "platform_version", "config_version", "active_users_count",
                      "db_size_gb", "month", "day_of_month", "day_of_week", "is_weekend", "is_month_start",
                      "is_month_end", "is_quarter_end", "is_year_end"]


def operation_features(runs: DataFrame) -> DataFrame:
    d = F.col("run_date")
    dow = F.weekday(d)
    day = F.dayofmonth(d)

    def flag(c):
        return F.when(c, 1).otherwise(0)

    return runs.select(
        "run_id", F.month(d).alias("month"), day.alias("day_of_month"), dow.alias("day_of_week"),
        flag(dow >= 5).alias("is_weekend"), flag(day <= 5).alias("is_month_start"), flag(day >= 25).alias("is_month_end"),
        flag((F.month(d) % 3 == 0) & (day >= 25)).alias("is_quarter_end"),
        flag((F.month(d) == 12) & (day >= 25)).alias("is_year_end"),
        F.log1p("documents_count").alias("log_documents"), F.log1p("lines_count").alias("log_lines"),
        F.log1p("db_size_gb").alias("log_db_size"))


def fit_operation_duration(runs: DataFrame, seed: int = 42, trees: int = 100, depth: int = 10) -> tuple[DataFrame, PipelineModel]:
    """Random-forest regression of duration; ranked importances with the test R², and the model."""
    data = runs.join(operation_features(runs), "run_id").where(F.col("duration_minutes").isNotNull())
    data = data.withColumn("train", split_flag("run_id", seed))
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=OPERATION_FEATURES, outputCol="features"),
        RandomForestRegressor(labelCol="duration_minutes", numTrees=trees, maxDepth=depth, seed=seed)])
    model = pipe.fit(data.where("train"))
    r2 = RegressionEvaluator(labelCol="duration_minutes", metricName="r2").evaluate(model.transform(data.where(~F.col("train"))))
    imp = model.stages[-1].featureImportances.toArray()
    rows = [(f, float(v)) for f, v in zip(OPERATION_FEATURES, imp)]
    out = runs.sparkSession.createDataFrame(rows, "feature string, importance double")
    w = Window.orderBy(F.col("importance").desc(), "feature")
    return out.select("feature", "importance", F.row_number().over(w).cast("int").alias("rank"),
                      F.lit(float(r2)).alias("test_r2")), model


# Releases --------------------------------------------------------------------------------------

def release_cadence(releases: DataFrame) -> DataFrame:
    """Per product: releases, gap statistics, the last release, and the slope of the gaps."""
    r = releases.dropDuplicates(["product", "version"])
    w = Window.partitionBy("product").orderBy("release_date", "version")
    g = r.withColumn("gap", F.datediff("release_date", F.lag("release_date").over(w)))
    g = g.withColumn("gi", F.when(F.col("gap").isNotNull(), F.row_number().over(w) - 2))
    agg = g.groupBy("product").agg(
        F.first("release_type").alias("release_type"), F.count(F.lit(1)).alias("releases"),
        F.avg("gap").alias("avg_gap"), F.stddev_samp("gap").alias("std_gap"), F.min("gap").alias("min_gap"),
        F.max("gap").alias("max_gap"), F.max_by(F.struct("release_date", "version"), F.struct("release_date", "version")).alias("last"),
        F.count("gap").alias("_m"), F.regr_slope("gap", "gi").alias("_slope"))
    return agg.select("product", "release_type", "releases", "avg_gap", F.when(~F.isnan("std_gap"), F.col("std_gap")).alias("std_gap"),
                      F.col("min_gap").cast("int"), F.col("max_gap").cast("int"), F.col("last.release_date").alias("last_date"),
                      F.col("last.version").alias("last_version"), F.when(F.col("_m") > 3, F.col("_slope")).alias("gap_trend"))


def next_release(cadence: DataFrame, as_of: str) -> DataFrame:
    """Next release date and version per product, with upgrade priority and deadline."""
    c = cadence.where(F.col("avg_gap").isNotNull())
    std = F.coalesce(F.col("std_gap"), F.lit(0.0))
    nd = F.date_add("last_date", F.floor("avg_gap").cast("int"))
    parts = F.split("last_version", r"\.")
    third = F.try_element_at(parts, F.lit(3))
    bumped = F.when(third.rlike(r"^\d+$"), F.concat_ws(".", F.slice(parts, 1, 2), (third.cast("long") + 1).cast("string")))
    days = F.datediff(nd, F.to_date(as_of_ts(as_of)))
    platform = (F.col("release_type") == "platform") & (days < 60)
    config = (F.col("release_type") == "configuration") & (days < 90)
    return c.select("product", nd.alias("next_date"),
                    F.date_add("last_date", F.floor(F.col("avg_gap") - std).cast("int")).alias("earliest"),
                    F.date_add("last_date", F.floor(F.col("avg_gap") + std).cast("int")).alias("latest"),
                    F.coalesce(bumped, F.lit("?.?.?")).alias("next_version"), F.lit(0.85).alias("probability"),
                    days.alias("days_to_release"),
                    F.when(platform, "high").when(config, "medium").alias("priority"),
                    F.when(platform, F.date_sub(nd, 30)).when(config, F.date_sub(nd, 45)).alias("deadline"))


# Server settings -------------------------------------------------------------------------------

SETTINGS = ["ras_processes", "rmng_processes", "rphost_processes", "shared_memory_gb", "cache_size_mb"]
# Candidate grid of each setting: (first, last, step).
SETTING_GRID = [(1, 8, 1), (2, 16, 2), (4, 32, 4), (1, 16, 1), (512, 4096, 512)]


def candidate_grid(spark) -> DataFrame:
    """Every combination of the setting grid, decoded from one id column (no join)."""
    sizes = [(hi - lo) // st + 1 for lo, hi, st in SETTING_GRID]
    total = int(np.prod(sizes))
    df = spark.range(total)
    cols, div = [], 1
    for (name, (lo, _hi, st)), n in reversed(list(zip(zip(SETTINGS, SETTING_GRID), sizes))):
        cols.append((name, (F.floor(F.col("id") / div) % n) * st + lo))
        div *= n
    out = df.select(*[c.alias(n) for n, c in reversed(cols)])
    return out.select(*[F.col(c).cast("double" if c == "shared_memory_gb" else "int").alias(c) for c in SETTINGS])


def rank_settings(trials: DataFrame, k: int = 10, trees: int = 50, depth: int = 10, seed: int = 42) -> DataFrame:
    """Random-forest surrogate of response time; the k best settings of the candidate grid."""
    asm = VectorAssembler(inputCols=SETTINGS, outputCol="features")
    rf = RandomForestRegressor(labelCol="avg_response_time", numTrees=trees, maxDepth=depth, seed=seed)
    model = Pipeline(stages=[asm, rf]).fit(trials)
    r2 = RegressionEvaluator(labelCol="avg_response_time", metricName="r2").evaluate(model.transform(trials))
    pred = model.transform(candidate_grid(trials.sparkSession)).select(*SETTINGS, F.col("prediction").alias(
        "predicted_response_time"))
    top = pred.orderBy("predicted_response_time", *SETTINGS).limit(k)
    w = Window.orderBy("predicted_response_time", *SETTINGS)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *SETTINGS, "predicted_response_time",
                      F.lit(float(r2)).alias("r2"))


def settings_report(trials: DataFrame, best: DataFrame) -> DataFrame:
    """Each host's current settings against the best candidate, per non-zero parameter."""
    w = Window.partitionBy("host").orderBy(F.col("measured_at").desc(), "trial_id")
    cur = trials.where("is_current").withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
    cur_long = cur.unpivot(["host"], [F.col(c).cast("double").alias(c) for c in SETTINGS], "parameter", "current")
    b = best.where(F.col("rank") == 1)
    best_long = b.unpivot([], [F.col(c).cast("double").alias(c) for c in SETTINGS], "parameter", "optimal")
    j = cur_long.where(F.col("current") != 0).join(F.broadcast(best_long), "parameter")
    chg = (F.col("optimal") - F.col("current")) / F.col("current") * 100
    j = j.withColumn("change_pct", chg).withColumn("impact", 0.3 * F.abs(chg))
    sev = F.when(F.abs(chg) > 50, "critical").when(F.abs(chg) > 20, "attention").otherwise("normal")
    return j.select("host", "parameter", "current", "optimal", "change_pct", "impact", sev.alias("severity"),
                    F.sum("impact").over(Window.partitionBy("host")).alias("total_impact"))
