"""Stored disk results replaced by key, forecast errors worked out by hand, and the licence forecast.  Figures are made up for the tests."""

import datetime as dt
import os

import pytest

from opsight.operators import business
from opsight.plans import analytics

DAY = dt.date(2025, 3, 1)


def files(root):
    return {os.path.join(d, f) for d, _, names in os.walk(root) for f in names if f.endswith(".parquet")}


def disk(spark, first, last, growth=2.0, letter="C:"):
    rows = [("a", DAY + dt.timedelta(days=i), letter, 100.0 + growth * i, 400.0 - growth * i, 500.0) for i in range(first, last)]
    return spark.createDataFrame(rows, "host string, date date, disk_letter string, used_gb double, free_gb double, total_gb double")


def test_licence_backtest(spark, data_root):
    rows = analytics.forecast_license_demand(spark, f"{data_root}/sf0.1").toPandas()
    past, ahead = rows[rows.kind == "backtest"], rows[rows.kind == "forecast"]
    assert (abs(past.predicted_users - past.actual_users) / past.actual_users).mean() < 0.1
    assert (ahead.groupby("tenant").size() == 12).all() and ahead.actual_users.isna().all() and not rows.duplicated(["tenant", "month"]).any()


def test_licence_backtest_ignores_later_months(spark):
    months = [dt.date(2023 + i // 12, 1 + i % 12, 1) for i in range(30)]
    steady = [("t", m, round(100 * 1.02 ** i)) for i, m in enumerate(months)]
    changed = steady[:18] + [(t, m, 5) for t, m, _ in steady[18:]]
    short = [("s", m, 9) for m in months[:23]] + [("s", months[23], None)]

    def backtest(rows):
        df = business.forecast_license_demand(spark.createDataFrame(rows + rows[:3], "tenant string, month date, total_users long"))
        return sorted((r.month, r.predicted_users, r.licenses, r.cost) for r in df.filter("kind = 'backtest'").collect())

    assert backtest(steady + short) == backtest(changed) and len(backtest(steady)) == 12
    month, users, licences, cost = backtest(steady)[-1]
    assert users == pytest.approx(100 * 1.02 ** 29, rel=0.02) and licences == int(users * 1.1) and cost == licences * 1800
