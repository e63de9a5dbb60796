"""What the corpus operators share: reading tables, storing results, samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import fresh_dir

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """One Parquet table of a folder."""
    return spark.read.parquet(f"{tables_dir}/{table}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once below the shared checkpoint folder, and read back.

    Later steps then start from files that every executor reaches, whichever
    executors were lost meanwhile, and Spark knows the size of the table.
    """
    path = fresh_dir(df.sparkSession, "llm", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(doc_id: Column | str, folds: int) -> Column:
    """The fold of a document: CRC-32 of its id in decimal, modulo ``folds``."""
    return (F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % folds).cast("int")


def body(text: str = "text") -> Column:
    """The text, where null counts as empty."""
    return F.coalesce(F.col(text), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-cases A-Z and nothing else."""
    return F.translate(text, ASCII_UPPER, ASCII_UPPER.lower())


def spread_pieces(chars: int, pieces: int = 16) -> Column:
    """The text, or if it is longer than ``chars``, that much of it in pieces from all over, divided by spaces."""
    size, length = chars // pieces, F.length("text")
    starts = F.transform(F.sequence(F.lit(0), F.lit(pieces - 1)), lambda i: (i * (length - size) / (pieces - 1)).cast("int") + 1)
    spread = F.array_join(F.transform(starts, lambda start: F.substring(F.col("text"), start, F.lit(size))), " ")
    return F.when(length <= chars, F.col("text")).otherwise(spread)


def different_words() -> Column:
    """Every word of the text once, divided by spaces; words are divided by ASCII characters that are no letters."""
    return F.array_join(F.array_distinct(F.split("text", r"[\x00-@\[-`{-\x7F]+")), " ")


def sample_texts(documents: DataFrame, ids: DataFrame, rows: int, text: Column, by: str) -> list:
    """Rows (text, and the other columns of ``ids``) of at most ``rows`` documents for each value of ``by``.

    A model is fitted on the driver from this sample. ``rows`` bounds it
    whatever the size of the corpus, and ``text`` says what is taken of each
    text. Documents are picked by the order of their hashed id, so that the
    same ones are picked each time, and those of all values in one pass.
    """
    order = Window.partitionBy(by).orderBy(F.xxhash64("doc_id"), "doc_id")
    picked = ids.where(F.col("doc_id").isNotNull()).distinct().withColumn("_nth", F.row_number().over(order)).where(F.col("_nth") <= rows)
    texts = documents.where(F.length("text") > 0).select("doc_id", "text")
    found = texts.join(F.broadcast(picked.drop("_nth")), "doc_id").withColumn("text", text)
    return found.orderBy(F.xxhash64("doc_id"), "doc_id", "text").collect()


def without(documents: DataFrame, dropped: DataFrame) -> DataFrame:
    """``documents`` but for those whose ``doc_id`` is in ``dropped``; all columns stay as they are."""
    ids = stored(dropped.select(F.col("doc_id").alias("_dropped_id")).distinct(), "dropped")
    return documents.join(ids, F.col("doc_id").eqNullSafe(F.col("_dropped_id")), "left_anti")
