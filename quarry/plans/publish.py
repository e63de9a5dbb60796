"""Publishing requested messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import publish as P
from quarry.session import fresh_dir
from quarry.sources.broker import publish, publish_to_files
from quarry.sources.tables import read_table

REQUEST_TABLE = "publish_requests"


def requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, REQUEST_TABLE)


def publish_messages(
    spark: SparkSession, tables_dir: str, servers: str | None = None, landing: str | None = None
) -> DataFrame:
    """Fan every request out and publish it, unkeyed, with leader-only acknowledgement.

    With ``servers`` the messages go to Kafka; otherwise they are appended
    to the files at ``landing`` (by default a new folder for this run). Returns the published messages.
    """
    messages = P.fan_out(requests(spark, tables_dir))
    if servers:
        publish(messages, servers, acks="1")
    else:
        publish_to_files(messages, landing or fresh_dir(spark, "publish_messages", "broker"))
    return messages


def published_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic, token counts of everything the requests would publish."""
    return P.published_word_count(requests(spark, tables_dir))


def publish_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lost and unexpected messages: what the requests send against what the message log holds."""
    return P.reconciliation(requests(spark, tables_dir), read_table(spark, tables_dir, "stream_records"))


# DuckDB statements stating the same results over ``publish_requests``; the
# test suite runs them as an independent check of the Spark jobs.
TOPIC_POSITIONS_SQL = """
WITH positions AS (
  SELECT request_id, message, n_events, string_split(topics, ',') AS parts
  FROM publish_requests WHERE n_events > 0),
pos AS (
  SELECT request_id, message, n_events, CAST(i AS INTEGER) AS topic_pos, parts[i + 1] AS topic
  FROM positions, LATERAL (SELECT unnest(range(len(parts))) AS i))
"""

PUBLISHED_WORD_COUNT_SQL = TOPIC_POSITIONS_SQL + """
SELECT topic, word, CAST(sum(n_events) AS BIGINT) AS n
FROM (SELECT topic, n_events, unnest(string_split(rtrim('runtime :' || message, ' '), ' ')) AS word FROM pos)
GROUP BY topic, word
"""

PUBLISH_MESSAGES_SQL = TOPIC_POSITIONS_SQL + """
SELECT request_id, topic_pos, event_no, topic, CAST(NULL AS VARCHAR) AS key, 'runtime :' || message AS value
FROM pos, LATERAL (SELECT unnest(range(n_events)) AS event_no)
"""

PUBLISH_RECONCILIATION_SQL = TOPIC_POSITIONS_SQL + """,
sent AS (
  SELECT topic, encode('runtime :' || message) AS value, CAST(sum(n_events) AS BIGINT) AS sent FROM pos GROUP BY 1, 2),
received AS (
  SELECT topic, value, count(*) AS received FROM (
    SELECT topic, partition, "offset", any_value(value) AS value FROM stream_records
    WHERE starts_with(hex(value), hex('runtime :')) GROUP BY 1, 2, 3)
  GROUP BY 1, 2)
SELECT topic, value, coalesce(sent, 0) AS sent, coalesce(received, 0) AS received,
       greatest(coalesce(sent, 0) - coalesce(received, 0), 0) AS missing,
       greatest(coalesce(received, 0) - coalesce(sent, 0), 0) AS unexpected
FROM sent FULL JOIN received USING (topic, value)
"""
