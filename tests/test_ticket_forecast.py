"""Ticket forecasts against 30 days that the model has not seen."""

import os

from pyspark.sql import functions as F

from opsight.operators import forecasting
from opsight.sources.tables import read_table


def test_forecast_fits_held_out_days(spark):
    tickets = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"), "support_tickets")
    daily = forecasting.daily_tickets(tickets)
    ends = daily.groupBy("queue").agg(F.date_sub(F.max("created_date"), 30).alias("cut"))
    seen = daily.join(ends, "queue").filter("created_date <= cut").drop("cut")
    truth = forecasting.zero_filled_days(daily, ["queue"], "created_date", "tickets").withColumnRenamed("created_date", "forecast_date")
    rows = forecasting.forecast_ticket_volume(seen).join(truth, ["queue", "forecast_date"]).toPandas()
    inside = ((rows.lower <= rows.tickets) & (rows.tickets <= rows.upper)).mean()
    assert 0.7 <= inside <= 0.92
    assert abs(rows.yhat.mean() / rows.tickets.mean() - 1) < 0.2
    assert ((0 <= rows.yhat) & (rows.lower <= rows.yhat) & (rows.yhat <= rows.upper)).all()
