"""Message-broker sources and sinks.

Production uses Spark's Kafka connector (``org.apache.spark:spark-sql-kafka-0-10``).
The same jobs also run over a *file transport*: a folder of Parquet files
with the broker's record columns, read by the streaming file source (each
new file is read once, in order of arrival). Everything downstream sees the
same DataFrame shape either way.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Columns of a record as the broker source delivers it.
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

RECORD_COLUMNS = [f.name for f in RECORD_SCHEMA.fields]

# The topics the stream jobs subscribe to by default.
DEFAULT_TOPICS = ("test", "topic_test", "test_topic")


def topic_list(topics: str | tuple[str, ...] | list[str]) -> list[str]:
    """A comma-separated topic list (or a sequence) as distinct topic names."""
    parts = topics.split(",") if isinstance(topics, str) else list(topics)
    out: list[str] = []
    for p in parts:
        if p not in out:
            out.append(p)
    return out


@dataclass(frozen=True)
class BrokerSource:
    """Where records come from.

    ``kind="kafka"`` reads ``servers``; ``kind="files"`` reads Parquet files
    of :data:`RECORD_SCHEMA` under ``path`` whose names match ``glob``.
    """

    kind: str = "kafka"
    servers: str = "localhost:9092"
    path: str = ""
    glob: str = "*.parquet"
    starting_offsets: str = "earliest"
    max_files_per_trigger: int | None = None
    options: dict = field(default_factory=dict)
    version: str = ""

    def describe(self) -> str:
        return f"{self.kind}:{self.servers if self.kind == 'kafka' else self.path + '/' + self.glob}{self.version}"


def file_source(
    path: str, glob: str = "*.parquet", max_files_per_trigger: int | None = None, version: str = ""
) -> BrokerSource:
    return BrokerSource(kind="files", path=path, glob=glob, max_files_per_trigger=max_files_per_trigger, version=version)


def read_stream(spark: SparkSession, source: BrokerSource, topics=None) -> DataFrame:
    """A streaming DataFrame of records (:data:`RECORD_COLUMNS`).

    With ``topics``, only those topics are read (matched exactly).
    """
    wanted = topic_list(topics) if topics is not None else None
    if source.kind == "kafka":
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", source.servers)
            .option("startingOffsets", source.starting_offsets)
        )
        if wanted is not None:
            reader = reader.option("subscribe", ",".join(wanted))
        else:
            reader = reader.option("subscribePattern", ".*")
        for key, value in source.options.items():
            reader = reader.option(key, value)
        df = reader.load().select(*RECORD_COLUMNS)
    elif source.kind == "files":
        reader = spark.readStream.schema(RECORD_SCHEMA).option("pathGlobFilter", source.glob)
        if source.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", source.max_files_per_trigger)
        df = reader.parquet(source.path).select(*RECORD_COLUMNS)
        if wanted is not None:
            df = df.filter(F.col("topic").isin(wanted))
    else:
        raise ValueError(f"unknown broker source kind {source.kind!r}")
    return df


def read_batch(spark: SparkSession, source: BrokerSource, topics=None) -> DataFrame:
    """The records currently held by ``source`` as a bounded DataFrame."""
    wanted = topic_list(topics) if topics is not None else None
    if source.kind == "kafka":
        reader = (
            spark.read.format("kafka")
            .option("kafka.bootstrap.servers", source.servers)
            .option("startingOffsets", "earliest")
            .option("endingOffsets", "latest")
        )
        reader = reader.option("subscribe", ",".join(wanted)) if wanted else reader.option("subscribePattern", ".*")
        return reader.load().select(*RECORD_COLUMNS)
    df = spark.read.schema(RECORD_SCHEMA).option("pathGlobFilter", source.glob).parquet(source.path)
    df = df.select(*RECORD_COLUMNS)
    return df.filter(F.col("topic").isin(wanted)) if wanted else df


def publish(messages: DataFrame, servers: str = "localhost:9092", acks: str = "1") -> None:
    """Send ``topic, key, value`` rows to Kafka, each to the topic in its row.

    ``acks=1`` waits for the partition leader only.
    """
    (
        messages.select("topic", F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("kafka.acks", acks)
        .save()
    )


def publish_to_files(messages: DataFrame, path: str) -> None:
    """Append ``topic, key, value`` rows to the Parquet files below ``path``.

    A broker would add partition, offset and time; files hold what was sent,
    so publishing twice leaves every message twice.
    """
    sent = messages.select("topic", F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
    sent.write.mode("append").parquet(path)
