"""Places and running totals within keys of any size.

A window per key puts a whole key into one task.  Here rows are sorted over range partitions
instead, so a key with a large share of all rows is spread over many tasks, and only one
row per key and partition is needed to carry totals from one partition to the next.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opsight.session import scratch_path

PART = "_part"


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to the shared folder and read back, so later steps never compute them again."""
    spark = rows.sparkSession
    path = scratch_path(spark, name)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def spread(rows: DataFrame, keys: Sequence[str], order: Sequence[str], name: str) -> DataFrame:
    """``rows`` in stored range partitions by ``keys`` and ``order``, numbered in column ``_part``.

    Nulls sort first.  Keys must not be null, as `running_totals` joins on them.
    """
    return stored(rows.repartitionByRange(*keys, *order).withColumn(PART, F.spark_partition_id()), name)


def running_totals(rows: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Add ``running_<column>``, the sum of a column up to and with each row of its key, and ``all_<column>``.

    ``rows`` come from `spread` with the same keys and order.
    """
    at = [*keys, PART]
    sums = rows.groupBy(*at).agg(*[F.sum(c).alias(f"_{c}") for c in columns])
    whole = Window.partitionBy(*keys)
    earlier = whole.orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select(*at, *[F.coalesce(F.sum(f"_{c}").over(earlier), F.lit(0)).alias(f"_before_{c}") for c in columns],
                         *[F.sum(f"_{c}").over(whole).alias(f"all_{c}") for c in columns])
    here = Window.partitionBy(*at).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return rows.join(before, at).select(
        *rows.columns, *[(F.sum(c).over(here) + F.col(f"_before_{c}")).alias(f"running_{c}") for c in columns],
        *[f"all_{c}" for c in columns])
