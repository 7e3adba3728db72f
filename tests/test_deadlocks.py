"""Deadlock history: replayed checks against single ones, incidents worked out by hand, and the forecast's laws.  Events are made up for the tests."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from opsight.operators import deadlocks, locks
from opsight.plans import logs

START = dt.datetime(2025, 3, 1)


@pytest.fixture(scope="module")
def history(spark):
    """Two hosts over 12 days, one with days without events and waits that rise."""
    rng = random.Random(8)
    rows = []
    for host, days in (("a", [0, 1, 2, 5, 6, 7, 8, 11]), ("b", range(12))):
        for day in days:
            for _ in range(rng.randrange(4, 30)):
                at = START + dt.timedelta(days=day, milliseconds=rng.randrange(86_400_000) if rng.random() < .9 else rng.randrange(24) * 3_600_000)
                kind = rng.choice(["LOCK"] * 8 + ["DEADLOCK", "TTIMEOUT", "SDBL"])
                rows.append((host, at, at.date(), kind, rng.randrange(5), rng.choice(["", "t1", "t2"]), int(rng.expovariate(1 / 300_000) * (1 + day))))
    return spark.createDataFrame(rows, "host string, event_datetime timestamp, event_date date, event_type string, session_id long, "
                                       "table_name string, lock_wait_time long").cache()


def test_replayed_checks_equal_single_checks(history):
    replayed = {(r.host, r.hour): r for r in deadlocks.hourly_checks(deadlocks.lock_hours(history)).collect()}
    hours = sorted({h for _, h in replayed})
    assert len(replayed) > 400
    for hour in [*hours[:3], *random.Random(1).sample(hours, 12), hours[-1]]:
        as_of = str(hour + dt.timedelta(minutes=59, seconds=59, microseconds=999_999))
        for want in locks.deadlock_check(history, as_of).collect():
            got = replayed.get((want.host, hour))
            if got:
                for column in locks.CHECK_COLUMNS:
                    assert getattr(got, column) == pytest.approx(getattr(want, column)) if column != "check_time" else got.check_time == want.check_time


def test_warning_quality_laws(history):
    quality = deadlocks.warning_quality(history).collect()
    checks = deadlocks.hourly_checks(deadlocks.lock_hours(history)).collect()
    for host in ("a", "b"):
        levels = [r for r in quality if r.host == host]
        own = sorted((r for r in checks if r.host == host), key=lambda r: r.hour)
        assert sum(r.checks for r in levels) == len(own) - 1
        assert sum(r.followed for r in levels) == sum(r.deadlocks_last_hour > 0 for r in own[1:])
        assert sum(r.recall for r in levels) == pytest.approx(1)
        for r in levels:
            followed = [b.deadlocks_last_hour > 0 for a, b in zip(own, own[1:]) if a.risk_level == r.risk_level]
            assert (r.checks, r.followed, r.precision) == (len(followed), sum(followed), pytest.approx(sum(followed) / len(followed)))


def test_incidents_by_hand(spark):
    def at(minutes):
        return START + dt.timedelta(minutes=minutes)

    rows = [("a", at(0), "DEADLOCK", 0, "t2", 5000), ("a", at(15), "DEADLOCK", 7, "t1", 1000), ("a", at(15), "DEADLOCK", 7, "", 9000),
            ("a", at(31), "DEADLOCK", 1, "T", 0), ("a", at(20), "LOCK", 1, "x", 99_000), ("b", at(0), "DEADLOCK", 1, "", 0)]
    events = spark.createDataFrame(rows, "host string, event_datetime timestamp, event_type string, session_id long, table_name string, lock_wait_time long")
    errors = spark.createDataFrame([("a", at(-15), "u"), ("a", at(-16), "v"), ("a", at(25), "w"), ("a", at(25), "u"), ("a", at(46), "u"), ("c", at(0), "u")],
                                   "host string, occurred_at timestamp, user_name string")
    slow = spark.createDataFrame([("a", at(30), 5_000_001), ("a", at(10), 5_000_000), ("b", at(16), 9_000_000)], "host string, captured_at timestamp, duration long")
    got = sorted(deadlocks.deadlock_incidents(events, errors, slow).collect())
    assert [tuple(r) for r in got] == [
        ("a", at(0), at(15), 3, 2, ["t1", "t2"], 9.0, 3, 2, 1), ("a", at(31), at(31), 1, 1, ["T"], 0.0, 3, 2, 1), ("b", at(0), at(0), 1, 1, [], 0.0, 0, 0, 0)]


def test_later_events_change_no_feature(history):
    cut = START + dt.timedelta(days=8, hours=5)
    known = [c for c in deadlocks.FEATURES]
    whole = deadlocks.deadlock_features(deadlocks.lock_hours(history)).filter(F.col("hour") < F.lit(cut)).select("host", "hour", *known)
    early = deadlocks.deadlock_features(deadlocks.lock_hours(history.filter(F.col("event_datetime") < F.lit(cut)))).select("host", "hour", *known)
    assert early.count() > 200 and early.exceptAll(whole).count() == 0


def test_forecast_ranks_hours_and_reloads(spark, data_root):
    rows = logs.train_deadlock_model(spark, f"{data_root}/sf0.1").toPandas()
    assert rows.probability.between(0, 1).all()
    hit, quiet = rows[rows.had_deadlock == 1].probability, rows[rows.had_deadlock == 0].probability
    ranks = rows.probability.rank()
    auc = (ranks[rows.had_deadlock == 1].sum() - len(hit) * (len(hit) + 1) / 2) / (len(hit) * len(quiet))
    share = logs.lock_events(spark, f"{data_root}/sf0.1")
    train = deadlocks.deadlock_features(deadlocks.lock_hours(share)).filter(F.col("hour") < F.lit(rows.hour_start.min().to_pydatetime()))
    base = train.agg(F.avg("had_deadlock")).first()[0]
    print(len(hit), auc, ((rows.probability - rows.had_deadlock) ** 2).mean(), ((base - rows.had_deadlock) ** 2).mean())
    assert len(hit) < 100 or auc >= 0.7
    assert ((rows.probability - rows.had_deadlock) ** 2).mean() < ((base - rows.had_deadlock) ** 2).mean()
