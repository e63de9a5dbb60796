"""Message-log reports and streams against DuckDB and plain-Python counts."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F

from quarry.operators import messages as M
from quarry.plans import messages as J
from quarry.plans import publish as PUB
from quarry.sources.broker import DEFAULT_TOPICS, file_source
from tests.compare import assert_same, duck


def _tokens(text: str) -> list[str]:
    if text != "" and text.rstrip(" ") == "":
        return []
    return text.rstrip(" ").split(" ")


def _log(tables: str) -> list[tuple]:
    path = Path(tables) / "stream_records.parquet"
    return duckdb.sql(
        f"SELECT topic, partition, \"offset\", any_value(timestamp), any_value(key), any_value(value) "
        f"FROM '{path}' GROUP BY ALL"
    ).fetchall()


def _decode(b):
    return None if b is None else bytes(b).decode("utf-8", "replace")


@pytest.mark.parametrize(
    "job, sql",
    [
        (J.offset_gap_report, J.OFFSET_GAP_REPORT_SQL),
        (J.late_record_report, J.LATE_RECORD_REPORT_SQL),
        (J.stream_topic_minute_counts, J.STREAM_TOPIC_MINUTE_COUNTS_SQL),
        (J.stream_bad_payloads, J.STREAM_BAD_PAYLOADS_SQL),
        (J.late_share_by_topic_hour, J.LATE_SHARE_BY_TOPIC_HOUR_SQL),
    ],
    ids=["offset_gap_report", "late_record_report", "stream_topic_minute_counts", "stream_bad_payloads", "late_share"],
)
def test_log_reports_match_sql(spark, medium, job, sql):
    assert_same(job(spark, medium), duck(medium, sql))


def test_late_records_blocks_do_not_change_result(spark, medium):
    recs = J.records(spark, medium)
    whole = M.late_records(recs, block=1 << 40)
    blocked = M.late_records(recs, block=7)
    assert sorted(whole.collect()) == sorted(blocked.collect())


def test_word_counts_by_topic_and_streams(spark, medium):
    log = _log(medium)
    by_topic = Counter()
    subscribed = Counter()
    for topic, _, _, _, _, value in log:
        v = _decode(value)
        if v is None:
            continue
        for t in _tokens(v):
            by_topic[(topic, t)] += 1
            if topic in DEFAULT_TOPICS:
                subscribed[t] += 1
    got = {(r.topic, r.word): r.n for r in J.message_word_count_by_topic(spark, medium).collect()}
    assert got == dict(by_topic)
    cumulative = {r.word: r.n for r in J.stream_cumulative_word_count(spark, medium).collect()}
    assert cumulative == dict(subscribed)
    per_batch = Counter()
    for r in J.stream_word_count(spark, medium).collect():
        per_batch[r.word] += r.n
    assert per_batch == subscribed


def test_subscribed_and_archive_hold_each_record_once(spark, medium):
    log = _log(medium)
    want = {(t, p, o): (_decode(k), _decode(v)) for t, p, o, _, k, v in log if t in DEFAULT_TOPICS}
    got = {(r.topic, r.partition, r.offset): (r.key, r.value) for r in J.subscribed_messages(spark, medium).collect()}
    assert got == want
    archived = J.stream_archive(spark, medium)
    assert archived.count() == len(log)
    assert archived.select("topic", "partition", "offset").distinct().count() == len(log)


def test_stream_restarts_do_not_recount(spark, medium, tmp_path):
    # land the log as several files so the stream sees several batches
    landing = str(tmp_path / "landing")
    J.records(spark, medium).repartition(6).write.parquet(landing)
    src = file_source(landing, "*.parquet", max_files_per_trigger=2)
    first = {r.word: r.n for r in J.stream_cumulative_word_count(spark, medium, src).collect()}
    again = {r.word: r.n for r in J.stream_cumulative_word_count(spark, medium, src).collect()}
    plain = {r.word: r.n for r in M.word_count(M.distinct_records(J.records(spark, medium).filter(F.col("topic").isin(list(DEFAULT_TOPICS))))).collect()}
    assert first == again == plain
    batches = J.stream_word_count(spark, medium, src)
    assert batches.select("batch_id").distinct().count() >= 3
    total = Counter()
    for r in batches.collect():
        total[r.word] += r.n
    assert dict(total) == plain


def test_bad_payload_reasons(spark):
    rows = [
        ("t", 0, 1, None),
        ("t", 0, 2, bytearray(b"")),
        ("t", 0, 3, bytearray(b"\xc0\xaf")),
        ("t", 0, 4, bytearray(b"\xed\xa0\x80")),
        ("t", 0, 5, bytearray(b"\xe6\x95")),
        ("t", 0, 6, bytearray("fine é".encode())),
    ]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, value binary")
    got = {r.offset: r.reason for r in M.bad_payloads(df).collect()}
    assert got == {1: "null", 2: "empty", 3: "invalid_utf8", 4: "invalid_utf8", 5: "invalid_utf8"}


def test_published_word_count_equals_counting_every_message(spark, small):
    msgs = PUB.publish_messages(spark, small)
    counted = Counter()
    for r in msgs.groupBy("topic", "value").count().collect():
        for t in _tokens(r.value):
            counted[(r.topic, t)] += r["count"]
    got = {(r.topic, r.word): r.n for r in PUB.published_word_count(spark, small).collect()}
    assert got == dict(counted)
    reqs = PUB.requests(spark, small).collect()
    assert msgs.count() == sum(r.n_events * len(r.topics.split(",")) for r in reqs)


def test_processing_time_stream_resumes_after_stop(spark, medium, tmp_path):
    from quarry.operators import messages as Mops
    from quarry.streaming import jobs as S

    (tmp_path / "broker").mkdir()
    landing = str(tmp_path / "broker")
    out, ckpt = str(tmp_path / "counts"), str(tmp_path / "ckpt")
    log = J.records(spark, medium)
    parts = [log.filter(F.abs(F.hash("topic", "partition", "offset")) % 4 == i) for i in range(4)]
    src = file_source(landing, "*.parquet", max_files_per_trigger=1)
    query = S.word_count_per_batch(spark, src, out, ckpt, DEFAULT_TOPICS, S.PROCESSING_TIME, show=False)
    try:
        for part in parts[:3]:
            part.coalesce(1).write.mode("append").parquet(landing)
            query.processAllAvailable()
    finally:
        query.stop()
    first = {r.batch_id for r in spark.read.parquet(out).select("batch_id").distinct().collect()}
    parts[3].coalesce(1).write.mode("append").parquet(landing)
    again = S.word_count_per_batch(spark, src, out, ckpt, DEFAULT_TOPICS, S.AVAILABLE_NOW, show=False)
    again.awaitTermination()
    batches = spark.read.parquet(out)
    ids = {r.batch_id for r in batches.select("batch_id").distinct().collect()}
    assert len(first) >= 3 and ids > first and min(ids - first) > max(first)
    total = Counter()
    for r in batches.collect():
        total[r.word] += r.n
    wanted = log.filter(F.col("topic").isin(list(DEFAULT_TOPICS)))
    plain = {r.word: r.n for r in Mops.word_count(Mops.distinct_records(wanted)).collect()}
    assert dict(total) == plain


def test_event_date_is_utc_in_any_session_zone(spark):
    import datetime as dt

    from quarry.operators import messages as Mops

    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(1,)], "x int").select(
            F.lit(dt.datetime(2026, 3, 2, 3, 30, tzinfo=dt.timezone.utc)).alias("ts")
        )
        assert df.select(Mops.utc_date("ts").alias("d")).first().d == dt.date(2026, 3, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_publishing_twice_leaves_every_message_twice(spark, small, tmp_path):
    from quarry.operators import publish as Pops
    from quarry.sources.broker import publish_to_files

    path = str(tmp_path / "sent")
    messages = Pops.fan_out(PUB.requests(spark, small))
    for _ in range(2):
        publish_to_files(messages, path)
    sent = Counter((r.topic, r.value) for r in messages.collect())
    got = Counter((r.topic, bytes(r.value).decode("utf-8")) for r in spark.read.parquet(path).collect())
    assert got == {k: 2 * n for k, n in sent.items()}


def test_streams_read_a_table_of_part_files_as_it_grows(spark, small, tmp_path):
    log = J.records(spark, small)
    table = str(tmp_path / "tables" / "stream_records.parquet")
    first, rest = (log.filter(F.col("offset") % 2 == i) for i in (0, 1))
    first.repartition(3).write.parquet(table)
    J.stream_cumulative_word_count(spark, str(tmp_path / "tables")).collect()
    rest.repartition(2).write.mode("append").parquet(table)
    grown = {r.word: r.n for r in J.stream_cumulative_word_count(spark, str(tmp_path / "tables")).collect()}
    assert grown == {r.word: r.n for r in J.stream_cumulative_word_count(spark, small).collect()}


def test_publishing_matches_sql(spark, medium):
    from tests.compare import assert_same, duck

    assert_same(PUB.published_word_count(spark, medium), duck(medium, PUB.PUBLISHED_WORD_COUNT_SQL))
    assert_same(PUB.publish_messages(spark, medium), duck(medium, PUB.PUBLISH_MESSAGES_SQL))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reconciliation_matches_sql(spark, data_root, scale):
    tables = str(data_root / scale)
    got = PUB.publish_reconciliation(spark, tables)
    assert_same(got, duck(tables, PUB.PUBLISH_RECONCILIATION_SQL))
    assert got.agg(F.sum("sent")).first()[0] == PUB.P.fan_out(PUB.requests(spark, tables)).count()


def test_windowed_counts_match_a_plain_count(spark, medium):
    want = Counter()
    for topic, _, _, stamp, _, value in _log(medium):
        if topic in DEFAULT_TOPICS and value is not None:
            want.update((stamp.replace(second=0, microsecond=0, tzinfo=None), w) for w in _tokens(_decode(value)))
    rows = J.stream_windowed_word_count(spark, medium).collect()
    assert {(r.window_start.replace(tzinfo=None), r.word): r.n for r in rows} == want
