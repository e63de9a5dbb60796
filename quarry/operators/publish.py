"""Fan-out of publish requests into broker messages, and what they would carry.

A request names a message, a comma-separated topic list and a repeat count
``n_events``; it sends the value ``"runtime :" + message`` to every listed
topic position ``n_events`` times, unkeyed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import split_tokens
from quarry.operators.messages import distinct_records

# Text put in front of every published message.
MESSAGE_PREFIX = "runtime :"


def topic_positions(requests: DataFrame) -> DataFrame:
    """One row per request and topic list position: ``topic_pos, topic``.

    The list is split at every comma and the parts are kept verbatim, so a
    topic listed twice gets two positions.
    """
    return requests.select(
        "*", F.posexplode(F.split(F.col("topics"), ",", -1)).alias("topic_pos", "topic")
    ).withColumn("topic_pos", F.col("topic_pos").cast("int"))


def fan_out(requests: DataFrame, chunk: int = 100_000) -> DataFrame:
    """Every message the requests send: ``request_id, topic_pos, event_no, topic, key, value``.

    Event numbers are generated in chunks of ``chunk``: the chunk rows are
    spread over the cluster first and each task expands its own chunks, so a
    request for a billion events never becomes one array or one task.
    """
    positions = topic_positions(requests.filter(F.col("n_events") > 0))
    n = F.col("n_events")
    chunks = positions.select(
        "request_id",
        "topic_pos",
        "topic",
        "message",
        "n_events",
        F.explode(F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / F.lit(chunk)).cast("long"))).alias("chunk"),
    ).repartition("request_id", "topic_pos", "chunk")
    first = F.col("chunk") * F.lit(chunk)
    last = F.least(first + F.lit(chunk), n) - 1
    return chunks.select(
        "request_id",
        "topic_pos",
        F.explode(F.sequence(first, last)).alias("event_no"),
        "topic",
        F.lit(None).cast("string").alias("key"),
        F.concat(F.lit(MESSAGE_PREFIX), F.col("message")).alias("value"),
    )


def published_word_count(requests: DataFrame) -> DataFrame:
    """Per topic and token, occurrences over all messages the requests would send.

    A message's tokens are counted once and weighted by ``n_events``, so the
    messages themselves are never generated.
    """
    positions = topic_positions(requests.filter(F.col("n_events") > 0))
    words = positions.select(
        "topic",
        "n_events",
        F.explode(split_tokens(F.concat(F.lit(MESSAGE_PREFIX), F.col("message")))).alias("word"),
    )
    return words.groupBy("topic", "word").agg(F.sum("n_events").cast("bigint").alias("n"))


def reconciliation(requests: DataFrame, records: DataFrame) -> DataFrame:
    """Messages that ``requests`` send against those found among broker ``records``, per topic and value.

    Sent messages are weighted by their repeat count and never generated;
    received ones are the distinct records whose value begins with the prefix
    of published messages. Both sides are counted before they meet.
    """
    value = F.concat(F.lit(MESSAGE_PREFIX), F.col("message")).cast("binary").alias("value")
    positions = topic_positions(requests.filter(F.col("n_events") > 0))
    sent = positions.groupBy("topic", value).agg(F.sum("n_events").cast("bigint").alias("sent"))
    published = records.filter(F.startswith("value", F.lit(MESSAGE_PREFIX).cast("binary")))
    received = distinct_records(published).groupBy("topic", "value").agg(F.count(F.lit(1)).alias("received"))
    both = sent.join(received, ["topic", "value"], "full_outer").fillna(0, ["sent", "received"])
    more = F.col("sent") - F.col("received")
    return both.select(
        "topic", "value", "sent", "received", F.greatest(more, F.lit(0)).alias("missing"), F.greatest(-more, F.lit(0)).alias("unexpected")
    )
