"""Numbers for all rows of a table in one order, without gathering them in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsight.session import shared_dir


def with_rank(df: DataFrame, *order: Column | str) -> DataFrame:
    """Add ``rank``, the place of each row (from 1) in ``order``, which should leave no ties.

    Rows are sorted in ranges, counted within them, and moved on by the sizes of the ranges before.  The sorted rows are
    checkpointed, since ranges drawn anew could differ.
    """
    shared_dir(df.sparkSession)
    rows = (df.repartitionByRange(*order).sortWithinPartitions(*order)
            .withColumn("_range", F.spark_partition_id()).withColumn("_row", F.monotonically_increasing_id()).checkpoint())
    ranges = rows.groupBy("_range").agg(F.count("*").alias("_n"), F.min("_row").alias("_first"))  # a row per partition
    before = F.sum("_n").over(Window.orderBy("_range")) - F.col("_n")
    ranges = ranges.select("_range", (before + 1 - F.col("_first")).alias("_shift"))
    return (rows.join(F.broadcast(ranges), "_range").withColumn("rank", (F.col("_row") + F.col("_shift")).cast("int"))
            .drop("_range", "_row", "_shift"))
