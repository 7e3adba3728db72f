"""How far back stored tables reach.

A retention pass notes the first day that a table keeps.  From then on readers leave out older rows, whole
months without opening their files, and writers no longer add any.  No file is edited or deleted, so running
reports are not disturbed; the month folders before that day can be removed by the storage's own lifecycle rules.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsight.session import exists

SCHEMA = "table_name string, date_column string, first_day date"


def unexpired(rows: DataFrame, path: str) -> DataFrame:
    """Those of ``rows``, with their partition column ``month``, that the table at ``path`` still keeps.

    Rows without a date stay; their month sorts after all dates.
    """
    spark, (root, name) = rows.sparkSession, os.path.split(path)
    ledger = os.path.join(root, "retention")
    if not exists(spark, ledger):
        return rows
    last = spark.read.schema(SCHEMA).parquet(ledger).filter(F.col("table_name") == name).orderBy(F.desc("first_day")).first()
    if last is None:
        return rows
    day = F.col(last.date_column)
    return rows.filter((F.col("month") >= last.first_day.strftime("%Y-%m")) & (day.isNull() | (F.to_date(day) >= F.lit(last.first_day))))


def expire(spark: SparkSession, path: str, date_column: str, first_day: dt.date) -> None:
    """From now on the table at ``path`` holds no rows dated before ``first_day``."""
    root, name = os.path.split(path)
    spark.createDataFrame([(name, date_column, first_day)], SCHEMA).coalesce(1).write.mode("append").parquet(os.path.join(root, "retention"))
