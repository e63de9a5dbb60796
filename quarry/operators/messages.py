"""Transforms over broker records (``topic, partition, offset, timestamp, ...``).

The capture is at-least-once, so a record (identified by topic, partition
and offset) may appear on several rows; :func:`distinct_records` keeps one.
Values and keys are decoded as UTF-8 with invalid bytes replaced by U+FFFD.
The same transforms serve bounded reports and streaming jobs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import decode_utf8, split_tokens

RECORD_KEY = ["topic", "partition", "offset"]


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset)."""
    return records.dropDuplicates(RECORD_KEY)


def decoded(records: DataFrame, keep: tuple[str, ...] = ("topic", "partition", "offset", "timestamp")) -> DataFrame:
    """``keep`` columns plus ``key`` and ``value`` as text."""
    return records.select(
        *keep, decode_utf8("key").alias("key"), decode_utf8("value").alias("value")
    )


def message_words(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token of each record's decoded value: ``keep`` and ``word``."""
    return records.select(*keep, F.explode(split_tokens(decode_utf8("value"))).alias("word"))


def word_count(records: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Token counts of record values, optionally per ``by``: ``*by, word, n``."""
    return message_words(records, by).groupBy(*by, "word").agg(F.count(F.lit(1)).alias("n"))


def key_activity(records: DataFrame) -> DataFrame:
    """Per topic and key (compared as bytes): records, first and last time stamps."""
    per_key = records.groupBy("topic", "key").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )
    return per_key.select("topic", decode_utf8("key").alias("key"), "records", "first_ts", "last_ts")


def offset_gaps(records: DataFrame) -> DataFrame:
    """Per topic partition: offset range, distinct records, missing offsets, repeated rows."""
    per_offset = records.groupBy(*RECORD_KEY).agg(F.count(F.lit(1)).alias("copies"))
    return (
        per_offset.groupBy("topic", "partition")
        .agg(
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
            F.count(F.lit(1)).alias("records"),
            F.sum(F.col("copies") - 1).cast("bigint").alias("repeated_rows"),
        )
        .select(
            "topic",
            "partition",
            "first_offset",
            "last_offset",
            "records",
            (F.col("last_offset") - F.col("first_offset") + 1 - F.col("records")).alias("missing"),
            "repeated_rows",
        )
    )


def late_records(records: DataFrame, lag_minutes: float = 10.0, block: int = 1 << 20) -> DataFrame:
    """Records stamped more than ``lag_minutes`` before an earlier record of their partition.

    ``max_before`` (the latest time stamp at a smaller offset of the same
    topic partition) is a running maximum. A topic partition is cut into
    blocks of ``block`` offsets, and one shuffle by (topic, partition, block)
    serves the deduplication of repeated rows, the running maximum inside
    each block and the per-block maxima; a small table of per-block prefixes
    (the maximum of all earlier blocks) completes it. No task ever holds a
    whole topic partition.
    """
    part = ["topic", "partition"]
    blocked = (
        records.select(*RECORD_KEY, "timestamp")
        .filter(F.col("topic").isNotNull() & F.col("partition").isNotNull() & F.col("offset").isNotNull())
        .withColumn("block", F.expr(f"offset div {int(block)}"))
        .filter(F.col("block").isNotNull())
        .repartition(*part, "block")
        .dropDuplicates([*part, "block", "offset"])
    )
    inside = Window.partitionBy(*part, "block").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    local = blocked.withColumn("before_here", F.max("timestamp").over(inside))
    per_block = local.groupBy(*part, "block").agg(F.max("timestamp").alias("block_max"))
    earlier = Window.partitionBy(*part).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_block.select(*part, "block", F.max("block_max").over(earlier).alias("before_block"))
    max_before = F.greatest(F.col("before_here"), F.col("before_block"))
    lag = (F.unix_micros("max_before") - F.unix_micros("timestamp")) / F.lit(1_000_000.0)
    limit = F.expr(f"INTERVAL {int(lag_minutes * 60)} SECONDS")
    return (
        local.join(prefix, [*part, "block"])
        .select(*RECORD_KEY, "timestamp", max_before.alias("max_before"))
        .filter(F.col("max_before") > F.col("timestamp") + limit)
        .select(*RECORD_KEY, "timestamp", "max_before", lag.alias("lag_seconds"))
    )


def bad_payload_reason(value: Column | str = "value") -> Column:
    """``null``, ``empty`` or ``invalid_utf8`` for a bad value, else null."""
    v = F.col(value) if isinstance(value, str) else value
    return (
        F.when(v.isNull(), F.lit("null"))
        .when(F.length(v) == 0, F.lit("empty"))
        .when(~F.is_valid_utf8(v.cast("string")), F.lit("invalid_utf8"))
    )


def bad_payloads(records: DataFrame) -> DataFrame:
    """Records whose value is null, empty or not valid UTF-8, with the reason."""
    return (
        records.withColumn("reason", bad_payload_reason("value"))
        .filter(F.col("reason").isNotNull())
        .select(*RECORD_KEY, "reason", "value")
    )


MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(t) / F.lit(MICROS_PER_DAY)).cast("int"))


def window_start(ts: Column | str, length: str) -> Column:
    """Start of the tumbling window of ``length`` holding ``ts`` (aligned to the epoch)."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.window(t, length).start


def minute_traffic_parts(records: DataFrame) -> DataFrame:
    """Per topic, minute and key: records, value bytes and null values.

    Summing these over keys gives a minute's totals, and counting the
    non-null keys its distinct keys; keeping the key in the grouping lets a
    stream update the counts incrementally.
    """
    return records.groupBy("topic", window_start("timestamp", "1 minute").alias("window_start"), "key").agg(
        F.count(F.lit(1)).alias("records"),
        F.coalesce(F.sum(F.length("value")), F.lit(0)).cast("bigint").alias("value_bytes"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("null_values"),
    )


def minute_traffic(parts: DataFrame) -> DataFrame:
    """Per topic and minute: records, value bytes, null values and distinct keys."""
    return parts.groupBy("topic", "window_start").agg(
        F.sum("records").cast("bigint").alias("records"),
        F.sum("value_bytes").cast("bigint").alias("value_bytes"),
        F.sum("null_values").cast("bigint").alias("null_values"),
        F.count("key").alias("keys"),
    )


def late_share(records: DataFrame, length: str = "1 hour", lag_minutes: float = 10.0) -> DataFrame:
    """Per topic and window of record time: records, late records and their share.

    A record is late as in :func:`late_records`; each record counts once.
    """
    window = window_start("timestamp", length).alias("window_start")
    totals = distinct_records(records).groupBy("topic", window).agg(F.count(F.lit(1)).alias("records"))
    late = late_records(records, lag_minutes).groupBy("topic", window).agg(F.count(F.lit(1)).alias("late"))
    return (
        totals.join(late, ["topic", "window_start"], "left")
        .select(
            "topic",
            "window_start",
            "records",
            F.coalesce("late", F.lit(0)).cast("bigint").alias("late"),
            (F.coalesce("late", F.lit(0)) / F.col("records")).cast("double").alias("share"),
        )
    )


def latest_per_key(records: DataFrame) -> DataFrame:
    """The current record of each topic and key, deletions (null values) included.

    The latest is the one with the largest time stamp, then partition, then
    offset. Applied to its own results and further records, this gives the
    current records of them all, whatever the order; a deletion stays, so that
    an older record cannot bring its key back.
    """
    order = ("timestamp", "partition", "offset")
    latest = F.max(F.struct(*order, "value")).alias("r")
    keyed = records.filter(F.col("key").isNotNull())
    return keyed.groupBy("topic", "key").agg(latest).select("topic", "key", "r.value", *[f"r.{c}" for c in order])


def single_record_sessions(records: DataFrame) -> DataFrame:
    """Each record with a key as a session of its own, to be joined by :func:`joined_sessions`."""
    return records.filter(F.col("key").isNotNull()).select(
        "topic",
        "key",
        F.col("timestamp").alias("session_start"),
        F.col("timestamp").alias("session_end"),
        F.lit(1).cast("bigint").alias("records"),
    )


def joined_sessions(sessions: DataFrame, gap_minutes: int = 10) -> DataFrame:
    """Sessions of each topic and key, with those at most ``gap_minutes`` apart made one.

    Sessions that begin in the same span of that length always belong together;
    they are joined first, before any shuffle, so that what is left of a busy
    key depends on the time it covers and not on its records.
    """
    span = gap_minutes * 60_000_000
    joined = [
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("records").alias("records"),
    ]
    number = F.floor(F.unix_micros("session_start") / F.lit(span)).alias("span")
    spans = sessions.groupBy("topic", "key", number).agg(*joined)
    in_order = Window.partitionBy("topic", "key").orderBy("session_start", "span")
    before = F.max("session_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = before.isNull() | (F.unix_micros("session_start") > F.unix_micros(before) + F.lit(span))
    numbered = spans.withColumn("opens", opens.cast("int")).withColumn("nth", F.sum("opens").over(in_order))
    return numbered.groupBy("topic", "key", "nth").agg(*joined).drop("nth")


def summed_hourly(counts: DataFrame) -> DataFrame:
    """Counts of the same hour and word added up: ``window_start, word, n``."""
    return counts.groupBy("window_start", "word").agg(F.sum("n").alias("n"))


def trending(counts: DataFrame, k: int = 10, hours: int = 24) -> DataFrame:
    """The ``k`` words of each hour that gained most: ``window_start, rank, word, n, n_before, score``.

    ``counts`` has one row for each hour and word. ``n_before`` is the word's
    count in the ``hours`` before; ``score`` divides ``n`` by one more than its
    mean there. Ties go to the word that sorts first.
    """
    hour = F.floor(F.unix_micros("window_start") / F.lit(3_600_000_000))
    earlier = Window.partitionBy("word").orderBy("hour").rangeBetween(-hours, -1)
    before = F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n_before")
    gained = counts.withColumn("hour", hour).select("window_start", "word", "n", before)
    scored = gained.withColumn("score", hours * F.col("n") / (hours + F.col("n_before")))
    order = Window.partitionBy("window_start").orderBy(F.col("score").desc(), F.col("word").asc())
    ranked = scored.withColumn("rank", F.row_number().over(order).cast("int")).filter(F.col("rank") <= k)
    return ranked.select("window_start", "rank", "word", "n", "n_before", "score")
