"""Concurrent sessions and trends of slow statements against hand-worked and brute-force results.  All rows are made up."""

import datetime as dt
import random

import pytest

from opsight.operators.sessions import concurrent_sessions

HOUR = dt.timedelta(hours=1)
START = dt.datetime(2025, 5, 1)


def by_hand(events):
    """Peak per host and day, from every moment at which a session begins or a day starts."""
    spans = []
    for host, number in {e[:2] for e in events if e[1]}:
        times = sorted({t for h, n, t in events if (h, n) == (host, number)})
        for i, t in enumerate(times):
            if i == 0 or t - times[i - 1] > HOUR:
                spans.append([host, t, t])
            spans[-1][2] = t
    found = {}
    for host in {s[0] for s in spans}:
        for day in {t.date() for s in spans for t in s[1:]}:
            begin = dt.datetime.combine(day, dt.time())
            end = begin + 24 * HOUR
            mine = [(max(a, begin), min(b, end)) for h, a, b in spans if h == host and a < end and b >= begin]
            if mine:
                count, at = max((sum(a <= t <= b for a, b in mine), -t.timestamp()) for t, _ in mine)
                hours = sum((b - a).total_seconds() for a, b in mine) / 3600
                found[host, day] = (len(mine), count, dt.datetime.fromtimestamp(-at), pytest.approx(hours))
    return found


def test_concurrent_sessions(spark):
    rng = random.Random(3)
    events = [(rng.choice("ab"), rng.randrange(6), START + dt.timedelta(minutes=10 * rng.randrange(500))) for _ in range(900)]
    midnight = START + 24 * HOUR
    events += [("c", 1, midnight - HOUR), ("c", 1, midnight), ("c", 2, midnight), ("c", 3, midnight + HOUR * 2), ("c", 3, midnight + HOUR * 3)]
    rows = spark.createDataFrame(events + events[:50] + [("c", 4, None)], "host string, session_id long, event_datetime timestamp")
    got = {(r.host, r.date): (r.sessions, r.peak_sessions, r.peak_at, r.open_hours) for r in concurrent_sessions(rows).collect()}
    assert got == by_hand(events)
    assert got["c", midnight.date()] == (3, 2, midnight, 1.0)
