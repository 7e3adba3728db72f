"""How many user sessions a server holds at once, for sizing servers and concurrent licences."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def user_sessions(events: DataFrame, idle_seconds: int = 3600) -> DataFrame:
    """Sessions per host, from their first to their last event.

    Servers use session numbers again, so a pause of more than ``idle_seconds`` begins a new session.
    Events without a session number (0) or a time belong to none.  Events are first summed up by stretches of
    ``idle_seconds``, which no such pause can divide, so that few rows need sorting.
    """
    idle = idle_seconds * 1_000_000
    at = F.unix_micros("event_datetime")
    stretches = (events.where((F.col("session_id") > 0) & F.col("event_datetime").isNotNull())
                 .groupBy("host", "session_id", F.floor(at / F.lit(idle)).alias("stretch"))
                 .agg(F.min("event_datetime").alias("first"), F.max("event_datetime").alias("last")))
    number = Window.partitionBy("host", "session_id").orderBy("stretch")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(number))
    return (stretches.withColumn("new", F.coalesce((pause > idle).cast("int"), F.lit(1)))
            .withColumn("part", F.sum("new").over(number)).groupBy("host", "session_id", "part")
            .agg(F.min("first").alias("opened_at"), F.max("last").alias("closed_at")).drop("part"))


def concurrent_sessions(events: DataFrame, idle_seconds: int = 3600) -> DataFrame:
    """Per host and date: sessions open at any moment, the most open at once and when first, and the hours they were open.

    A session counts from its first to its last event, both moments included; one that runs past midnight counts on each date.
    """
    sessions = user_sessions(events, idle_seconds)
    days = sessions.select("host", "opened_at", "closed_at", F.explode(F.sequence(F.to_date("opened_at"), F.to_date("closed_at"))).alias("date"))
    midnight, next_midnight = F.col("date").cast("timestamp"), F.date_add("date", 1).cast("timestamp")
    days = days.select("host", "date", F.greatest("opened_at", midnight).alias("since"), F.least("closed_at", next_midnight).alias("until"))
    micros = F.unix_micros("until") - F.unix_micros("since")
    per_day = days.groupBy("host", "date").agg(F.count("*").alias("sessions"), (F.sum(micros) / 3.6e9).alias("open_hours"))
    moments = (days.select("host", "date", F.inline(F.array(
        F.struct(F.col("since").alias("moment"), F.lit(1).alias("opens"), F.lit(0).alias("closes")),
        F.struct(F.col("until").alias("moment"), F.lit(0).alias("opens"), F.lit(1).alias("closes")))))
        .groupBy("host", "date", "moment").agg(F.sum("opens").alias("opens"), F.sum("closes").alias("closes")))
    so_far = Window.partitionBy("host", "date").orderBy("moment")
    # Sessions that end at a moment are still open at it.
    is_open = F.sum("opens").over(so_far) - F.sum("closes").over(so_far) + F.col("closes")
    peaks = moments.withColumn("open", is_open).groupBy("host", "date").agg(
        F.max("open").alias("peak_sessions"), F.min_by("moment", F.struct(-F.col("open"), "moment")).alias("peak_at"))
    same = [per_day.host.eqNullSafe(peaks.host), per_day.date == peaks.date]
    return per_day.join(peaks, same).select(per_day.host, per_day.date, "sessions", "peak_sessions", "peak_at", "open_hours")
