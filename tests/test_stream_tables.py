"""Tables kept current by streams: the same result for any order, number of batches and restarts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.operators import words as W
from quarry.plans import messages as J
from quarry.sources.broker import RECORD_SCHEMA, file_source
from tests.compare import assert_same, duck

JOBS = [(J.stream_current_values, J.STREAM_CURRENT_VALUES_SQL), (J.stream_key_sessions, J.STREAM_KEY_SESSIONS_SQL)]


@pytest.mark.parametrize("job, sql", JOBS, ids=lambda x: getattr(x, "__name__", "sql"))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stream_tables_match_sql(spark, data_root, job, sql, scale):
    tables = str(data_root / scale)
    assert_same(job(spark, tables), duck(tables, sql))


@pytest.mark.parametrize("job, sql", JOBS, ids=lambda x: getattr(x, "__name__", "sql"))
@pytest.mark.parametrize("latest_first", [False, True])
def test_order_batches_and_restarts_change_nothing(spark, medium, tmp_path, job, sql, latest_first):
    records = J.records(spark, medium)
    log = str(tmp_path / "log")
    source = file_source(log, max_files_per_trigger=1)
    parts = range(6)
    for run in (parts[:2], parts[2:5], parts[5:]):  # the stream stops in between
        for part in run:
            third = F.ntile(6).over(W.Window.orderBy(F.col("timestamp").desc() if latest_first else F.col("timestamp"), "topic", "partition", "offset"))
            piece = records.withColumn("nth", third).filter(F.col("nth") == part + 1).drop("nth")
            piece.coalesce(1).write.mode("append").parquet(log)
        result = job(spark, medium, source)
    assert_same(result, duck(medium, sql))


def _records(spark, rows):
    # made-up records: (timestamp in minutes, offset, key, value)
    data = [("t", 0, o, float(t), 0, None if k is None else bytearray(k), None if v is None else bytearray(v)) for t, o, k, v in rows]
    columns = "topic string, partition int, offset long, minute double, timestampType int, key binary, value binary"
    df = spark.createDataFrame(data, columns).withColumn("timestamp", F.timestamp_micros((F.col("minute") * 60_000_000).cast("long")))
    return df.select(*RECORD_SCHEMA.names)


def test_a_late_record_brings_no_deleted_key_back(spark, tmp_path):
    log = str(tmp_path / "log")
    source = file_source(log, max_files_per_trigger=1)
    batches = [
        [(5, 1, b"a", b"new"), (5, 2, b"b", b""), (5, 3, None, b"no key")],
        [(9, 4, b"a", None), (9, 5, b"", b"the empty key")],
        [(7, 6, b"a", b"late"), (1, 7, b"b", b"older")],
    ]
    for rows in batches:
        _records(spark, rows).coalesce(1).write.mode("append").parquet(log)
        got = {bytes(r.key): bytes(r.value) for r in J.stream_current_values(spark, "", source).collect()}
    assert got == {b"b": b"", b"": b"the empty key"}


def test_a_late_record_joins_two_sessions(spark, tmp_path):
    log = str(tmp_path / "log")
    source = file_source(log, max_files_per_trigger=1)
    seen = []
    for rows in ([(0, 1, b"a", b""), (10, 2, b"a", b""), (25, 3, b"a", b""), (25, 3, b"a", b"")], [(17.5, 4, b"a", b"")], [(35.0001, 5, b"a", b"")]):
        _records(spark, rows).coalesce(1).write.mode("append").parquet(log)
        seen.append(sorted(r.records for r in J.stream_key_sessions(spark, "", source).collect()))
    assert seen == [[1, 2], [4], [1, 4]]
