"""Structured Streaming jobs over broker records and landed files.

Every job takes a streaming DataFrame (or a broker source), a checkpoint
folder and a trigger, and returns the running ``StreamingQuery``. The
production trigger cuts micro-batches on processing time; bounded runs pass
``{"availableNow": True}`` to process what has arrived and stop. A restart
with the same checkpoint resumes where the last committed batch ended.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.functions.text import decode_utf8
from quarry.operators import messages as M
from quarry.operators import projects as PR
from quarry.operators import words as W
from quarry.sources.broker import DEFAULT_TOPICS, BrokerSource, read_stream
from quarry.streaming.batch_log import write_batch
from quarry.streaming.merged_table import MergedTable

PROCESSING_TIME = {"processingTime": "2 seconds"}
AVAILABLE_NOW = {"availableNow": True}


SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def cluster_partitions(spark: SparkSession) -> int:
    """One state partition per core the cluster offers."""
    return max(int(spark.sparkContext.defaultParallelism), 1)


def _start(
    writer, checkpoint: str, trigger: dict, state_partitions: int | None = None
) -> StreamingQuery:
    """Start ``writer`` with its checkpoint and trigger.

    A stateful query fixes its number of state partitions when it first
    starts (later restarts read it from the checkpoint). ``state_partitions``
    sets it for this query only, without changing the session.
    """
    writer = writer.option("checkpointLocation", checkpoint).trigger(**trigger)
    if not state_partitions:
        return writer.start()
    session = SparkSession.getActiveSession() or SparkSession.builder.getOrCreate()
    previous = session.conf.get(SHUFFLE_PARTITIONS)
    session.conf.set(SHUFFLE_PARTITIONS, str(int(state_partitions)))
    try:
        return writer.start()
    finally:
        session.conf.set(SHUFFLE_PARTITIONS, previous)


def distinct_arrivals(records: DataFrame, horizon: str | None = None) -> DataFrame:
    """One row per record key (topic, partition, offset) in a stream.

    Without ``horizon`` every key seen is kept in state, so a copy arriving
    at any later time is dropped; state grows with the number of records.
    With ``horizon`` (for example ``"1 hour"``) the state holds only keys that
    arrived within that span of processing time, so state stays bounded; a
    copy arriving later than that counts again. The horizon is measured on
    arrival, never on the record's own time stamp, so late records are never
    dropped.
    """
    if horizon is None:
        return M.distinct_records(records)
    arrivals = records.withColumn("_arrived", F.current_timestamp()).withWatermark("_arrived", horizon)
    return arrivals.dropDuplicatesWithinWatermark(M.RECORD_KEY).drop("_arrived")


def _log_updates(root: str, prepare: Callable[[DataFrame], DataFrame] | None = None):
    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = prepare(batch) if prepare else batch
        write_batch(rows, root, batch_id)

    return sink


def subscribed_messages(
    spark: SparkSession,
    source: BrokerSource,
    table: str,
    checkpoint: str,
    topics=DEFAULT_TOPICS,
    trigger: dict = PROCESSING_TIME,
    state_partitions: int | None = None,
    dedupe_horizon: str | None = None,
) -> StreamingQuery:
    """Land the decoded records of ``topics`` in ``table``, each record once."""
    records = distinct_arrivals(read_stream(spark, source, topics), dedupe_horizon)
    rows = M.decoded(records)
    return _start(rows.writeStream.format("parquet").option("path", table), checkpoint, trigger, state_partitions)


def archive(
    spark: SparkSession,
    source: BrokerSource,
    table: str,
    checkpoint: str,
    trigger: dict = PROCESSING_TIME,
    state_partitions: int | None = None,
    dedupe_horizon: str | None = None,
) -> StreamingQuery:
    """Land every record once in ``table``, partitioned by topic and UTC date.

    The file sink commits each batch through its own log, and the record key
    is deduplicated in state, so neither a replay nor a repeated capture row
    stores a record twice.
    """
    records = distinct_arrivals(read_stream(spark, source), dedupe_horizon)
    rows = records.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        "timestampType",
        decode_utf8("key").alias("key"),
        decode_utf8("value").alias("value"),
        M.utc_date("timestamp").alias("event_date"),
    )
    # a busy topic's day is written by several tasks
    rows = rows.repartition("topic", "event_date", F.pmod("offset", F.lit(8)))
    writer = rows.writeStream.format("parquet").option("path", table).partitionBy("topic", "event_date")
    return _start(writer, checkpoint, trigger, state_partitions)


def word_count_per_batch(
    spark: SparkSession,
    source: BrokerSource,
    output: str,
    checkpoint: str,
    topics=DEFAULT_TOPICS,
    trigger: dict = PROCESSING_TIME,
    state_partitions: int | None = None,
    dedupe_horizon: str | None = None,
    preview: int = 10,
    preview_output: str | None = None,
    show: bool = True,
) -> StreamingQuery:
    """Count the tokens of each micro-batch on its own (counts never carry over).

    Each batch's ``word, n`` goes to ``output/batch_id=<n>`` (replaced if the
    batch is replayed); the first ``preview`` pairs (most frequent first) are
    shown and, with ``preview_output``, stored the same way.
    """
    records = distinct_arrivals(read_stream(spark, source, topics), dedupe_horizon)

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(M.word_count(batch), output, batch_id)
        if preview_output is not None or show:
            counts = batch.sparkSession.read.parquet(f"{output}/batch_id={batch_id}")
            first = counts.orderBy(F.col("n").desc(), F.col("word").asc()).limit(preview)
            if preview_output is not None:
                write_batch(first, preview_output, batch_id)
            if show:
                print(f"batch {batch_id}")
                first.show(preview, truncate=False)

    return _start(records.writeStream.foreachBatch(sink), checkpoint, trigger, state_partitions)


def running_word_count(
    words_of: DataFrame,
    updates: str,
    checkpoint: str,
    trigger: dict = PROCESSING_TIME,
    state_partitions: int | None = None,
    by: tuple[str, ...] = (),
) -> StreamingQuery:
    """Keep running token counts (per ``by``) in state; log each batch's changes.

    ``words_of`` is a streaming DataFrame with a ``word`` column (and ``by``).
    """
    counts = words_of.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("n"))
    writer = counts.writeStream.outputMode("update").foreachBatch(_log_updates(updates))
    return _start(writer, checkpoint, trigger, state_partitions)


def cumulative_word_count(
    spark: SparkSession,
    source: BrokerSource,
    updates: str,
    checkpoint: str,
    topics=DEFAULT_TOPICS,
    trigger: dict = PROCESSING_TIME,
    state_partitions: int | None = None,
    dedupe_horizon: str | None = None,
) -> StreamingQuery:
    """Running token counts over the subscribed topics."""
    records = distinct_arrivals(read_stream(spark, source, topics), dedupe_horizon)
    return running_word_count(M.message_words(records), updates, checkpoint, trigger, state_partitions=state_partitions)


def windowed_word_count(
    spark: SparkSession,
    source: BrokerSource,
    updates: str,
    checkpoint: str,
    topics=DEFAULT_TOPICS,
    trigger: dict = PROCESSING_TIME,
    state_partitions: int | None = None,
    dedupe_horizon: str | None = None,
    length: str = "1 minute",
) -> StreamingQuery:
    """Token counts per tumbling window of record time; late records update their window."""
    records = distinct_arrivals(read_stream(spark, source, topics), dedupe_horizon)
    words_of = M.message_words(records.withColumn("window_start", M.window_start("timestamp", length)), ("window_start",))
    return running_word_count(words_of, updates, checkpoint, trigger, by=("window_start",), state_partitions=state_partitions)


def topic_minute_traffic(
    spark: SparkSession,
    source: BrokerSource,
    updates: str,
    checkpoint: str,
    trigger: dict = PROCESSING_TIME,
    state_partitions: int | None = None,
    dedupe_horizon: str | None = None,
) -> StreamingQuery:
    """Per topic, minute and key: records, bytes and null values, kept in state."""
    records = distinct_arrivals(read_stream(spark, source), dedupe_horizon)
    parts = M.minute_traffic_parts(records)
    writer = parts.writeStream.outputMode("update").foreachBatch(_log_updates(updates))
    return _start(writer, checkpoint, trigger, state_partitions)


def distinct_estimate(
    spark: SparkSession,
    source: BrokerSource,
    updates: str,
    checkpoint: str,
    what: str = "keys",
    topics=None,
    trigger: dict = PROCESSING_TIME,
    state_partitions: int | None = None,
    dedupe_horizon: str | None = None,
    length: str = "1 hour",
    rsd: float = 0.02,
) -> StreamingQuery:
    """HyperLogLog++ estimate of distinct keys (per topic) or tokens per window.

    ``what="keys"`` counts distinct non-null keys per topic and window;
    ``what="words"`` counts distinct tokens of the values per window.
    """
    records = read_stream(spark, source, topics)
    window = M.window_start("timestamp", length).alias("window_start")
    if what == "keys":
        est = records.groupBy("topic", window).agg(F.approx_count_distinct("key", rsd).alias("estimate"))
    elif what == "words":
        words_of = M.message_words(distinct_arrivals(records, dedupe_horizon), ("timestamp",))
        est = words_of.groupBy(window).agg(F.approx_count_distinct("word", rsd).alias("estimate"))
    else:
        raise ValueError(f"unknown estimate {what!r}")
    writer = est.writeStream.outputMode("update").foreachBatch(_log_updates(updates))
    return _start(writer, checkpoint, trigger, state_partitions)


def current_values(
    spark: SparkSession, source: BrokerSource, table: MergedTable, checkpoint: str, trigger: dict = PROCESSING_TIME
) -> StreamingQuery:
    """Keep the current record of each topic and key in ``table`` (see ``latest_per_key``).

    A record that arrives twice changes nothing, so no state is kept beside the table.
    """
    records = read_stream(spark, source)
    return _start(records.writeStream.foreachBatch(table.add), checkpoint, trigger)


def key_sessions(
    spark: SparkSession,
    source: BrokerSource,
    table: MergedTable,
    checkpoint: str,
    trigger: dict = PROCESSING_TIME,
    state_partitions: int | None = None,
    dedupe_horizon: str | None = None,
) -> StreamingQuery:
    """Keep the sessions of each topic and key in ``table``; a late record may join two of them."""
    records = M.single_record_sessions(distinct_arrivals(read_stream(spark, source), dedupe_horizon))
    return _start(records.writeStream.foreachBatch(table.add), checkpoint, trigger, state_partitions)


def hourly_word_count(
    spark: SparkSession,
    source: BrokerSource,
    table: MergedTable,
    checkpoint: str,
    topics=DEFAULT_TOPICS,
    trigger: dict = PROCESSING_TIME,
    state_partitions: int | None = None,
    dedupe_horizon: str | None = None,
) -> StreamingQuery:
    """Keep the counts of each hour's non-empty tokens in ``table``, late records included."""
    records = distinct_arrivals(read_stream(spark, source, topics), dedupe_horizon)
    words = M.message_words(records.withColumn("window_start", M.window_start("timestamp", "1 hour")), ("window_start",))
    ones = words.filter("word != ''").withColumn("n", F.lit(1).cast("bigint"))
    return _start(ones.writeStream.foreachBatch(table.add), checkpoint, trigger, state_partitions)


def file_word_count(
    lines: DataFrame, table: MergedTable, checkpoint: str, trigger: dict = PROCESSING_TIME
) -> StreamingQuery:
    """Keep corpus word counts in ``table`` over a stream of landed text files.

    ``lines`` is a streaming DataFrame of lines with a ``value`` column, from
    a file source (each new file is read once).
    """
    words = W.words(lines).select("word", F.lit(1).cast("bigint").alias("n"))
    return _start(words.writeStream.foreachBatch(table.add), checkpoint, trigger)


def project_dump_ingest(
    lines: DataFrame,
    table: str,
    quarantine: str,
    checkpoint: str,
    trigger: dict = PROCESSING_TIME,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Parse arriving dump lines into typed records; set malformed lines aside.

    Typed rows are appended to ``table`` partitioned by ``dump_date`` (with
    the batch id below it, so a replayed batch overwrites only its own
    files); lines that are not JSON objects go to ``quarantine``.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        parsed = PR.parse_lines(batch).persist()
        try:
            bad = parsed.filter(~F.col("blank") & ~F.col("valid")).select("line_id", "path", "line_no", "value")
            write_batch(bad, quarantine, batch_id)
            good = parsed.filter(F.col("valid")).withColumn("dump_date", PR.dump_date("path"))
            typed = PR.typed(good).withColumn("batch_id", F.lit(batch_id).cast("long"))
            (
                typed.write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("dump_date", "batch_id")
                .parquet(table)
            )
        finally:
            parsed.unpersist()

    return _start(lines.writeStream.foreachBatch(sink), checkpoint, trigger, state_partitions)
