"""Import of text logs, and numbering of lines.  All log lines are made up for the test."""

import gzip
import os

import pytest
from opsight.sources.logs import read_logs


def put(folder, name, data):
    path = folder / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(gzip.compress(data) if name.endswith(".gz") else data)


def text(day, events_, first=1):
    return b"".join(b'202511%02d 10:00:0%d.000 %s,1,x,session=%d,userName="J\xffo"\r\n' % (day, i, e, i) for i, e in enumerate(events_, first))


def test_lines_keep_their_numbers_when_a_file_is_split(spark, tmp_path):
    put(tmp_path, "h/big.log", b"".join(b"line %d\n" % i for i in range(1, 3001)))
    put(tmp_path, "h/small.log", b"line 1\nline 2")
    limit = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = read_logs(spark, str(tmp_path), [str(tmp_path / "h/big.log"), str(tmp_path / "h/small.log")]).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", limit)
    assert len(rows) == 3002 and all(r.line == f"line {r.line_no}" and r.host == "h" for r in rows)
