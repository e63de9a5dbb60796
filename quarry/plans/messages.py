"""Jobs over the captured message log (``stream_records``).

Bounded reports read the table directly. Stream jobs read it through the
file transport of :mod:`quarry.sources.broker` (the same code reads Kafka in
production), run until everything that has arrived is processed, and
return the stored result. Their checkpoints and tables live below the
session's shared folder, so a rerun resumes instead of starting over.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import messages as M
from quarry.session import files_state, is_folder, job_dir
from quarry.sources.broker import DEFAULT_TOPICS, BrokerSource, file_source
from quarry.sources.tables import read_table, table_path
from quarry.streaming import jobs as S
from quarry.streaming.batch_log import current, read_log
from quarry.streaming.merged_table import MergedTable

STREAM_TABLE = "stream_records"


def records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, STREAM_TABLE)


def log_source(spark: SparkSession, tables_dir: str) -> BrokerSource:
    """The captured log as a file-transport source.

    A folder of part files is read as it grows. A single file can only be
    replaced, so its size and time belong to the name of what is stored for it.
    """
    table = table_path(tables_dir, STREAM_TABLE)
    if is_folder(spark, table):
        return file_source(table)
    return file_source(tables_dir.rstrip("/"), glob=f"{STREAM_TABLE}.parquet", version=files_state(spark, table))


def _store(spark: SparkSession, name: str, source: BrokerSource) -> str:
    return job_dir(spark, name, hashlib.sha1(source.describe().encode()).hexdigest()[:16])


def _bounded(spark: SparkSession) -> dict:
    """Keyword arguments for a run that processes what has arrived and stops."""
    return {"trigger": S.AVAILABLE_NOW, "state_partitions": S.cluster_partitions(spark)}


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# --- bounded reports -----------------------------------------------------------


def message_word_count_by_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts per topic over the whole log, each record once."""
    return M.word_count(M.distinct_records(records(spark, tables_dir)), by=("topic",))


def stream_key_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic and key: records and first and last time stamps."""
    return M.key_activity(M.distinct_records(records(spark, tables_dir)))


def offset_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: offsets seen, missing offsets and repeated rows."""
    return M.offset_gaps(records(spark, tables_dir))


def late_record_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records more than ten minutes older than an earlier record of their partition."""
    return M.late_records(records(spark, tables_dir))


def late_share_by_topic_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic and hour of record time: records, late records and their share."""
    return M.late_share(records(spark, tables_dir))


def stream_bad_payloads(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write records with a null, empty or invalid UTF-8 value to their own table."""
    out = output or _store(spark, "stream_bad_payloads", log_source(spark, tables_dir))
    M.bad_payloads(M.distinct_records(records(spark, tables_dir))).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


# --- streams -------------------------------------------------------------------


def subscribed_messages(
    spark: SparkSession, tables_dir: str, topics=DEFAULT_TOPICS, source: BrokerSource | None = None
) -> DataFrame:
    """The subscribed topics' records as text, each record once."""
    src = source or log_source(spark, tables_dir)
    store = _store(spark, "subscribed_messages", src)
    _run(S.subscribed_messages(spark, src, f"{store}/table", f"{store}/checkpoint", topics, **_bounded(spark)))
    return spark.read.parquet(f"{store}/table").select("topic", "partition", "offset", "timestamp", "key", "value")


def stream_archive(spark: SparkSession, tables_dir: str, source: BrokerSource | None = None) -> DataFrame:
    """Every record stored once, decoded, partitioned by topic and date."""
    src = source or log_source(spark, tables_dir)
    store = _store(spark, "stream_archive", src)
    _run(S.archive(spark, src, f"{store}/table", f"{store}/checkpoint", **_bounded(spark)))
    return spark.read.parquet(f"{store}/table").select(
        "topic", "partition", "offset", "timestamp", "timestampType", "key", "value", "event_date"
    )


def _per_batch_counts(spark: SparkSession, tables_dir: str, source: BrokerSource | None) -> str:
    src = source or log_source(spark, tables_dir)
    store = _store(spark, "stream_word_count", src)
    _run(
        S.word_count_per_batch(
            spark,
            src,
            f"{store}/counts",
            f"{store}/checkpoint",
            DEFAULT_TOPICS,
            preview_output=f"{store}/preview",
            **_bounded(spark),
        )
    )
    return store


def _batches(spark: SparkSession, root: str) -> DataFrame:
    log = read_log(spark, root)
    if log is None:
        return spark.createDataFrame([], "batch_id bigint, word string, n bigint")
    return log.select("batch_id", "word", "n")


def stream_word_count(spark: SparkSession, tables_dir: str, source: BrokerSource | None = None) -> DataFrame:
    """Token counts of each micro-batch of the subscribed topics, per batch."""
    store = _per_batch_counts(spark, tables_dir, source)
    return _batches(spark, f"{store}/counts")


def stream_batch_preview(spark: SparkSession, tables_dir: str, source: BrokerSource | None = None) -> DataFrame:
    """The first ten (word, count) pairs of each micro-batch, most frequent first."""
    store = _per_batch_counts(spark, tables_dir, source)
    return _batches(spark, f"{store}/preview")


def _current_of(spark: SparkSession, root: str, keys: list[str], values: list[str], empty: str) -> DataFrame:
    log = read_log(spark, root)
    if log is None:
        return spark.createDataFrame([], empty)
    return current(log, keys, values)


def stream_cumulative_word_count(
    spark: SparkSession, tables_dir: str, source: BrokerSource | None = None
) -> DataFrame:
    """Running token counts over the subscribed topics after every batch."""
    src = source or log_source(spark, tables_dir)
    store = _store(spark, "stream_cumulative_word_count", src)
    _run(S.cumulative_word_count(spark, src, f"{store}/updates", f"{store}/checkpoint", DEFAULT_TOPICS, **_bounded(spark)))
    return _current_of(spark, f"{store}/updates", ["word"], ["n"], "word string, n bigint")


def stream_windowed_word_count(
    spark: SparkSession, tables_dir: str, source: BrokerSource | None = None
) -> DataFrame:
    """Token counts per one-minute window of record time, late records included."""
    src = source or log_source(spark, tables_dir)
    store = _store(spark, "stream_windowed_word_count", src)
    _run(S.windowed_word_count(spark, src, f"{store}/updates", f"{store}/checkpoint", DEFAULT_TOPICS, **_bounded(spark)))
    return _current_of(
        spark, f"{store}/updates", ["window_start", "word"], ["n"], "window_start timestamp, word string, n bigint"
    )


def stream_topic_minute_counts(spark: SparkSession, tables_dir: str, source: BrokerSource | None = None) -> DataFrame:
    """Per topic and minute: records, value bytes, null values and distinct keys."""
    src = source or log_source(spark, tables_dir)
    store = _store(spark, "stream_topic_minute_counts", src)
    _run(S.topic_minute_traffic(spark, src, f"{store}/updates", f"{store}/checkpoint", **_bounded(spark)))
    parts = _current_of(
        spark,
        f"{store}/updates",
        ["topic", "window_start", "key"],
        ["records", "value_bytes", "null_values"],
        "topic string, window_start timestamp, key binary, records bigint, value_bytes bigint, null_values bigint",
    )
    return M.minute_traffic(parts)


def stream_distinct_keys_estimate(
    spark: SparkSession, tables_dir: str, source: BrokerSource | None = None
) -> DataFrame:
    """Estimated distinct keys per topic and hour of record time."""
    src = source or log_source(spark, tables_dir)
    store = _store(spark, "stream_distinct_keys_estimate", src)
    _run(S.distinct_estimate(spark, src, f"{store}/updates", f"{store}/checkpoint", "keys", None, **_bounded(spark)))
    est = _current_of(
        spark, f"{store}/updates", ["topic", "window_start"], ["estimate"],
        "topic string, window_start timestamp, estimate bigint",
    )
    return est.select("topic", "window_start", F.col("estimate").alias("keys_est"))


def stream_distinct_words_estimate(
    spark: SparkSession, tables_dir: str, source: BrokerSource | None = None
) -> DataFrame:
    """Estimated distinct tokens of the subscribed topics per hour of record time."""
    src = source or log_source(spark, tables_dir)
    store = _store(spark, "stream_distinct_words_estimate", src)
    _run(S.distinct_estimate(spark, src, f"{store}/updates", f"{store}/checkpoint", "words", DEFAULT_TOPICS, **_bounded(spark)))
    est = _current_of(spark, f"{store}/updates", ["window_start"], ["estimate"], "window_start timestamp, estimate bigint")
    return est.select("window_start", F.col("estimate").alias("words_est"))


def _merged(spark: SparkSession, table: MergedTable, query, empty: str) -> DataFrame:
    """The stored table once ``query`` has merged all that has arrived into it."""
    _run(query)
    table.compact(spark)
    rows = table.read(spark)
    return spark.createDataFrame([], empty) if rows is None else rows


def stream_current_values(spark: SparkSession, tables_dir: str, source: BrokerSource | None = None) -> DataFrame:
    """The latest message of each topic and key; a message without a value deletes its key.

    The stored table remembers deletions, so neither late nor repeated records
    bring a key back, and a rerun goes on where the last one stopped.
    """
    src = source or log_source(spark, tables_dir)
    store = _store(spark, "stream_current_values", src)
    table = MergedTable(f"{store}/values", M.latest_per_key)
    query = S.current_values(spark, src, table, f"{store}/checkpoint", S.AVAILABLE_NOW)
    columns = "topic string, key binary, value binary, timestamp timestamp, partition int, offset bigint"
    return _merged(spark, table, query, columns).filter(F.col("value").isNotNull())


def stream_key_sessions(spark: SparkSession, tables_dir: str, source: BrokerSource | None = None) -> DataFrame:
    """Bursts of messages of each topic and key, divided by more than ten quiet minutes."""
    src = source or log_source(spark, tables_dir)
    store = _store(spark, "stream_key_sessions", src)
    table = MergedTable(f"{store}/sessions", M.joined_sessions)
    query = S.key_sessions(spark, src, table, f"{store}/checkpoint", **_bounded(spark))
    columns = "topic string, key binary, session_start timestamp, session_end timestamp, records bigint"
    return _merged(spark, table, query, columns)


def stream_trending_words(spark: SparkSession, tables_dir: str, source: BrokerSource | None = None) -> DataFrame:
    """The ten words of each hour that suddenly became frequent in the subscribed topics.

    The stream keeps hourly counts in a stored table; rankings are taken from
    it, so a late record changes those of its own hour and the next 24.
    """
    src = source or log_source(spark, tables_dir)
    store = _store(spark, "stream_trending_words", src)
    table = MergedTable(f"{store}/hours", M.summed_hourly)
    query = S.hourly_word_count(spark, src, table, f"{store}/checkpoint", DEFAULT_TOPICS, **_bounded(spark))
    return M.trending(_merged(spark, table, query, "window_start timestamp, word string, n bigint"))


# DuckDB statements stating the same results over the table ``stream_records``;
# the test suite runs them as an independent check of the Spark jobs. DuckDB
# decodes invalid UTF-8 with the same replacement rule through a helper table
# built in the tests, so only byte-exact statements appear here.
DISTINCT_RECORDS_SQL = """
WITH recs AS (
  SELECT topic, partition, "offset", min(timestamp) AS timestamp, any_value(timestampType) AS timestampType,
         any_value(key) AS key, any_value(value) AS value, count(*) AS copies
  FROM stream_records GROUP BY topic, partition, "offset")
"""

OFFSET_GAP_REPORT_SQL = """
SELECT topic, partition, min("offset") AS first_offset, max("offset") AS last_offset,
       count(DISTINCT "offset") AS records,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing,
       count(*) - count(DISTINCT "offset") AS repeated_rows
FROM stream_records GROUP BY topic, partition
"""

LATE_RECORD_REPORT_SQL = DISTINCT_RECORDS_SQL + """,
prior AS (
  SELECT topic, partition, "offset", timestamp,
         max(timestamp) OVER (PARTITION BY topic, partition ORDER BY "offset"
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before
  FROM recs)
SELECT topic, partition, "offset", timestamp, max_before,
       (epoch_us(max_before) - epoch_us(timestamp)) / 1000000.0 AS lag_seconds
FROM prior WHERE max_before > timestamp + INTERVAL 10 MINUTE
"""

STREAM_TOPIC_MINUTE_COUNTS_SQL = DISTINCT_RECORDS_SQL + """
SELECT topic, time_bucket(INTERVAL 1 MINUTE, timestamp) AS window_start, count(*) AS records,
       coalesce(sum(octet_length(value)), 0) AS value_bytes, count(*) FILTER (WHERE value IS NULL) AS null_values,
       count(DISTINCT key) AS keys
FROM recs GROUP BY 1, 2
"""

STREAM_BAD_PAYLOADS_SQL = DISTINCT_RECORDS_SQL + """
SELECT topic, partition, "offset",
       CASE WHEN value IS NULL THEN 'null' WHEN octet_length(value) = 0 THEN 'empty' ELSE 'invalid_utf8' END AS reason,
       value
FROM recs
WHERE value IS NULL OR octet_length(value) = 0 OR try(decode(value)) IS NULL
"""

LATE_SHARE_BY_TOPIC_HOUR_SQL = DISTINCT_RECORDS_SQL + """,
prior AS (
  SELECT topic, timestamp,
         max(timestamp) OVER (PARTITION BY topic, partition ORDER BY "offset"
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before
  FROM recs)
SELECT topic, time_bucket(INTERVAL 1 HOUR, timestamp) AS window_start, count(*) AS records,
       count(*) FILTER (WHERE max_before > timestamp + INTERVAL 10 MINUTE) AS late,
       count(*) FILTER (WHERE max_before > timestamp + INTERVAL 10 MINUTE) / count(*) AS share
FROM prior GROUP BY 1, 2
"""

STREAM_CURRENT_VALUES_SQL = """
SELECT topic, key, value, timestamp, partition, "offset" FROM (
  SELECT *, row_number() OVER (PARTITION BY topic, key ORDER BY timestamp DESC, partition DESC, "offset" DESC) AS rn
  FROM stream_records WHERE key IS NOT NULL)
WHERE rn = 1 AND value IS NOT NULL
"""

STREAM_KEY_SESSIONS_SQL = DISTINCT_RECORDS_SQL + """,
steps AS (
  SELECT topic, key, timestamp,
         coalesce(timestamp > lag(timestamp) OVER w + INTERVAL 10 MINUTE, true) AS opens
  FROM recs WHERE key IS NOT NULL WINDOW w AS (PARTITION BY topic, key ORDER BY timestamp)),
numbered AS (
  SELECT topic, key, timestamp,
         sum(opens::INT) OVER (PARTITION BY topic, key ORDER BY timestamp ROWS UNBOUNDED PRECEDING) AS nth
  FROM steps)
SELECT topic, key, min(timestamp) AS session_start, max(timestamp) AS session_end, count(*) AS records
FROM numbered GROUP BY topic, key, nth
"""
