"""Streaming over a delivery log: restarts neither lose nor repeat a file."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from grantlake.operators import normalize
from grantlake.sinks.parquet import append_once
from grantlake.sources import xml_files
from tests.test_jobs import record
from tests.test_xml import NS, RECORD, document

SCHEMA = "path string, modification_time timestamp, size_bytes bigint, content binary"


def arrivals():
    # Made-up deliveries for the test: two good files, a truncated one, an
    # empty one, one with repeated records and bad amounts, and a non-XML name.
    day = dt.datetime(2024, 1, 1)
    docs = [
        ("a.xml", document(record("1", "2021-01-01") + record("2", "2022-02-02"))),
        ("b.xml", document(record("1", "2021-01-01", car="LATER"))),
        ("bad.xml", document(RECORD)[:-25]),
        ("empty.xml", b""),
        ("sub/c.xml", document(record("3", "2016-03-03", amount="abc") * 2)),
        ("note.txt", document(record("4", "2020-01-01"))),
    ]
    return [(p, day + dt.timedelta(days=i), len(c), bytearray(c)) for i, (p, c) in enumerate(docs)]


def deliver(spark, log_dir, rows, name):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(os.path.join(log_dir, name))


def batch_parse(spark):
    return xml_files.parse(spark.createDataFrame(arrivals(), SCHEMA), NS)


def test_half_published_batch_is_completed(spark):
    # As after a crash between the moves: one file is in the table, the other still in the batch's folder.
    work = tempfile.mkdtemp(prefix="moves-")
    rows = spark.createDataFrame([(1, 2020), (2, 2021)], "x int, ANNO int")
    append_once(rows, f"{work}/table", f"{work}/batch", partition_by=("ANNO",))
    os.rename(f"{work}/table/ANNO=2021", f"{work}/batch/ANNO=2021-moved")
    os.rmdir(f"{work}/batch/ANNO=2021")
    os.rename(f"{work}/batch/ANNO=2021-moved", f"{work}/batch/ANNO=2021")
    append_once(rows, f"{work}/table", f"{work}/batch", partition_by=("ANNO",))
    assert sorted(map(tuple, spark.read.parquet(f"{work}/table").collect())) == [(1, 2020), (2, 2021)]
