"""User clusters: no single move may lower the within-cluster sum of squares."""

import os

import numpy as np

from opsight.operators import business
from opsight.sources.tables import read_table


def _spread(x, c):
    return sum(((x[c == k] - x[c == k].mean(axis=0)) ** 2).sum() for k in set(c))


def _assert_settled(x, c):
    now = _spread(x, c)
    for i in range(len(x)):
        for k in set(c) - {c[i]}:
            other = c.copy()
            other[i] = k
            assert _spread(x, other) >= now * (1 - 1e-6)


def test_single_moves_end_where_none_helps(spark):
    r = np.random.default_rng(4)
    rows = [(f"u{i}", int(r.integers(3)), float(a), float(b)) for i, (a, b) in enumerate(r.normal(size=(60, 2)))]
    points = spark.createDataFrame(rows, "name string, cluster int, a double, b double")
    got = business.settle_single_moves(points, "name", ["a", "b"], batch=7).collect()
    assert sorted(g.name for g in got) == sorted(x[0] for x in rows)
    _assert_settled(np.array([(g.a, g.b) for g in got]), np.array([g.cluster for g in got]))
    one = points.withColumn("cluster", points.cluster * 0)
    assert business.settle_single_moves(one, "name", ["a", "b"]).count() == 60
    assert business.settle_single_moves(points.limit(0), "name", ["a", "b"]).count() == 0


def test_user_clusters_are_settled(spark):
    activity = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), "user_activity")
    profiles = business.user_profiles(activity)
    report, assigned = business.cluster_users(profiles)
    got = assigned.join(profiles, "user_name").collect()
    x = np.array([[g[f] for f in business.PROFILE_FEATURES] for g in got])
    _assert_settled((x - x.mean(axis=0)) / x.std(axis=0), np.array([g.cluster for g in got]))
    assert sum(r.users for r in report.collect()) == len(got)
