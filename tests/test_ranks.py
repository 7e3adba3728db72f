"""Ranks over a whole table.  All users are made up for the test."""

import random

from pyspark.sql import functions as F

from opsight.functions.ranks import with_rank


def test_ranks_follow_the_order(spark):
    rng = random.Random(1)
    rows = [(rng.choice([None, 1, 2, 2, 2, 7]), f"u{i}") for i in range(500)]
    df = spark.createDataFrame(rows, "n int, name string").repartition(7)
    got = sorted((r["rank"], r.n, r.name) for r in with_rank(df, F.desc_nulls_last("n"), "name").collect())
    want = sorted(rows, key=lambda r: (r[0] is None, -(r[0] or 0), r[1]))
    assert got == [(i, *r) for i, r in enumerate(want, 1)]
    assert with_rank(df.limit(0), "n", "name").collect() == []
