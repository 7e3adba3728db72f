"""Seasonal and ARIMA forecasts of ticket volume and server load, one series per group.

Spark builds the daily or hourly series (zero-filled between each series' first and
last period) and fits every series in parallel with ``groupBy(series).applyInPandas``;
a series is a few hundred to a few thousand periods, so each group is small.

The seasonal model follows the structure of Taylor and Letham, "Forecasting at
Scale" (2018): a trend plus Fourier seasonalities plus holiday windows, fitted by
ridge regression on ``log1p(y)`` so the effects multiply.  Ticket intervals come
from residual quantiles, load intervals from the residual spread on the log scale.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsight.functions.series import arima_forecast, fourier, ridge

Z80 = 1.2815515655446004


def daily_tickets(tickets: DataFrame, keys: Sequence[str] = ("queue",)) -> DataFrame:
    """Per key and creation date: tickets and mean first-response and resolution hours."""
    return tickets.groupBy(*keys, F.to_date("created_at").alias("created_date")).agg(
        F.count(F.lit(1)).alias("tickets"), F.avg("first_response_hours").alias("avg_first_response_hours"),
        F.avg("resolution_hours").alias("avg_resolution_hours"))


def zero_filled_days(daily: DataFrame, keys: Sequence[str], date_col: str, value_col: str) -> DataFrame:
    """Each series with every date between its first and last, missing dates as 0."""
    b = daily.groupBy(*keys).agg(F.min(date_col).alias("_a"), F.max(date_col).alias("_b"))
    grid = b.select(*keys, F.explode(F.sequence("_a", "_b")).alias(date_col))
    return grid.join(daily.select(*keys, date_col, value_col), [*keys, date_col], "left").fillna({value_col: 0})


def _quarter_end_window(dates: pd.DatetimeIndex, days: int = 2) -> np.ndarray:
    qe = dates + pd.offsets.QuarterEnd(0)
    prev_qe = dates - pd.offsets.QuarterEnd(1)
    near = (np.abs((qe - dates).days) <= days) | (np.abs((dates - prev_qe).days) <= days)
    return near.astype(float)


def _daily_design(dates: pd.DatetimeIndex, t0: pd.Timestamp) -> np.ndarray:
    t = (dates - t0).days.to_numpy(dtype=float)
    dow = np.eye(7)[dates.dayofweek.to_numpy()][:, 1:]
    return np.column_stack([np.ones(len(t)), t / 365.25, fourier(t, 365.25, 4), dow, _quarter_end_window(dates)])


def forecast_ticket_volume(daily: DataFrame, horizon: int = 30, keys: Sequence[str] = ("queue",),
                           lam: float = 1.0) -> DataFrame:
    """Daily tickets per key ``horizon`` days ahead: trend, yearly and weekly seasonality and
    quarter-end windows (±2 days), with an 80 % interval."""
    series = zero_filled_days(daily, keys, "created_date", "tickets")
    key_schema = ", ".join(f"{k} string" for k in keys)
    schema = f"{key_schema}, forecast_date date, yhat double, lower double, upper double"

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("created_date")
        dates = pd.DatetimeIndex(pd.to_datetime(pdf["created_date"]))
        y = np.log1p(pdf["tickets"].to_numpy(dtype=float))
        x = _daily_design(dates, dates[0])
        coef = ridge(x, y, lam)
        # The mean of many possible days, each with a residual seen before: turning back only the
        # mean logarithm would forecast too few tickets.
        spread = np.quantile(y - x @ coef, np.linspace(0.005, 0.995, 100))
        fut = pd.date_range(dates[-1] + pd.Timedelta(days=1), periods=horizon, freq="D")
        days = np.maximum(np.expm1((_daily_design(fut, dates[0]) @ coef)[:, None] + spread), 0.0)
        yhat, low, high = days.mean(axis=1), np.floor(np.quantile(days, 0.1, axis=1)), np.ceil(np.quantile(days, 0.9, axis=1))
        out = pd.DataFrame({"forecast_date": fut.date, "yhat": yhat, "lower": np.minimum(low, yhat), "upper": np.maximum(high, yhat)})
        for k in keys:
            out[k] = pdf[k].iloc[0]
        return out[[*keys, "forecast_date", "yhat", "lower", "upper"]]

    return series.groupBy(*keys).applyInPandas(fit, schema)


def _hourly_design(ts: pd.DatetimeIndex, t0: pd.Timestamp) -> np.ndarray:
    hours = ((ts - t0) / pd.Timedelta(hours=1)).to_numpy(dtype=float)
    hod = np.eye(24)[ts.hour.to_numpy()][:, 1:]
    weekend = (ts.dayofweek.to_numpy() >= 5).astype(float)
    dow = np.eye(7)[ts.dayofweek.to_numpy()][:, 1:]
    return np.column_stack([np.ones(len(hours)), hours / 8766.0, hod, dow, hod * weekend[:, None],
                            fourier(hours, 8766.0, 2)])


def forecast_server_load(hourly: DataFrame, horizon: int = 168, keys: Sequence[str] = ("host",),
                         lam: float = 1.0) -> DataFrame:
    """Hourly sessions per key ``horizon`` hours ahead: trend, daily, weekly and yearly seasonality."""
    h = hourly.select(*keys, F.make_timestamp(F.year("event_date"), F.month("event_date"), F.dayofmonth("event_date"),
                                              F.col("event_hour"), F.lit(0), F.lit(0)).alias("hour"),
                      F.col("total_sessions").cast("double").alias("y"))
    b = h.groupBy(*keys).agg(F.min("hour").alias("_a"), F.max("hour").alias("_b"))
    grid = b.select(*keys, F.explode(F.sequence("_a", "_b", F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    series = grid.join(h, [*keys, "hour"], "left").fillna({"y": 0.0})
    key_schema = ", ".join(f"{k} string" for k in keys)
    schema = f"{key_schema}, forecast_hour timestamp, yhat double, lower double, upper double"

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("hour")
        ts = pd.DatetimeIndex(pd.to_datetime(pdf["hour"]))
        y = np.log1p(pdf["y"].to_numpy(dtype=float))
        x = _hourly_design(ts, ts[0])
        coef = ridge(x, y, lam)
        sd = float(np.std(y - x @ coef))
        fut = pd.date_range(ts[-1] + pd.Timedelta(hours=1), periods=horizon, freq="h")
        f = _hourly_design(fut, ts[0]) @ coef
        out = pd.DataFrame({"forecast_hour": fut, "yhat": np.maximum(np.expm1(f), 0.0),
                            "lower": np.maximum(np.expm1(f - Z80 * sd), 0.0),
                            "upper": np.maximum(np.expm1(f + Z80 * sd), 0.0)})
        for k in keys:
            out[k] = pdf[k].iloc[0]
        return out[[*keys, "forecast_hour", "yhat", "lower", "upper"]]

    return series.groupBy(*keys).applyInPandas(fit, schema)


def arima_ticket_forecast(tickets: DataFrame, order: tuple[int, int, int] = (7, 1, 7), steps: int = 30) -> DataFrame:
    """ARIMA forecasts of daily tickets per queue and per category, with a 95 % interval."""
    parts = []
    for dim in ("queue", "category"):
        d = daily_tickets(tickets, (dim,)).select(F.lit(dim).alias("dimension"), F.col(dim).alias("series"),
                                                  "created_date", "tickets")
        parts.append(zero_filled_days(d, ["dimension", "series"], "created_date", "tickets"))
    series = parts[0].unionByName(parts[1])
    p, dd, q = order
    schema = "dimension string, series string, step int, forecast_date date, forecast double, lower double, upper double"

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("created_date")
        level, lo, hi = arima_forecast(pdf["tickets"].to_numpy(dtype=float), p, dd, q, steps)
        last = pd.Timestamp(pdf["created_date"].iloc[-1])
        return pd.DataFrame({"dimension": pdf["dimension"].iloc[0], "series": pdf["series"].iloc[0],
                             "step": np.arange(1, steps + 1),
                             "forecast_date": [(last + pd.Timedelta(days=i)).date() for i in range(1, steps + 1)],
                             "forecast": level, "lower": lo, "upper": hi})

    return series.groupBy("dimension", "series").applyInPandas(fit, schema)


def forecast_bottlenecks(forecast: DataFrame, threshold: float = 50.0, keys: Sequence[str] = ("queue",)) -> DataFrame:
    """Forecast days above the capacity threshold, with the excess."""
    return forecast.where(F.col("yhat") > threshold).select(*keys, "forecast_date", "yhat",
                                                             (F.col("yhat") - threshold).alias("excess"))
