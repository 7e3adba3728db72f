"""Log lines as a DataFrame: from raw text files or from a stored line table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opsight.functions.logparse import clean_line

# Files the log jobs read: current hourly logs and their gzip-compressed copies.
LOG_FILE_PATTERN = r"\.log(\.gz)?$"


def number_lines(lines: DataFrame) -> DataFrame:
    """Add the 1-based ``line_no`` of each line in its file, from columns ``file_path`` and ``block``, where its split starts.

    Lines of a split lie together in one partition, so their row ids count them; only the splits are put in order.
    """
    rows = lines.withColumn("position", F.monotonically_increasing_id())
    blocks = rows.groupBy("file_path", "block").agg(F.min("position").alias("first"), F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("file_path").orderBy("block")) - F.col("n")
    blocks = blocks.select("file_path", "block", (before + 1 - F.col("first")).alias("shift"))
    return (rows.join(blocks, ["file_path", "block"]).withColumn("line_no", (F.col("position") + F.col("shift")).cast("int"))
            .drop("position", "shift", "block"))


def read_logs(spark: SparkSession, folder: str, files: list[str]) -> DataFrame:
    """Lines of text ``files``, plain or gzip, as host, file_path, line_no and line.

    The host is the name of the file's topmost folder below ``folder``.  Bytes that are not UTF-8 are removed when lines are parsed.
    A file that cannot be read fails the job.
    """
    at = spark._jvm.org.apache.hadoop.fs.Path(folder)
    depth = len(at.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(at).toUri().getPath().split("/"))
    lines = (spark.read.option("lineSep", "\n").option("ignoreCorruptFiles", "false").option("ignoreMissingFiles", "false").text(files)
             .select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_block_start").alias("block")))
    parts = F.split(F.regexp_replace("file_path", "^[^:/]+:(//[^/]*)?", ""), "/")
    return number_lines(lines).select(parts[depth].alias("host"), "file_path", "line_no", "line")


def current_log_lines(lines: DataFrame) -> DataFrame:
    """Lines of ``*.log`` and ``*.log.gz`` files, U+FFFD removed and trimmed (``\\r`` included)."""
    return (lines.where(F.col("file_path").rlike(LOG_FILE_PATTERN))
            .select("host", "file_path", "line_no", clean_line(F.col("line")).alias("line")))
