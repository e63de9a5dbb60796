"""Full-text search: an index of words and files, and scores by relevance (BM25)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.words import normalized_word_count

#: How quickly repeats of a word stop counting, and how much long files are held back.
SATURATION, LENGTH_SHARE = 1.2, 0.75


def write_index(lines: DataFrame, path: str) -> None:
    """Stores which words each file holds, replacing an earlier index at ``path``.

    ``words``: ``word, path, n`` and ``length`` (the file's words), sorted by word,
    so that a search reads few row groups. ``files``: ``path, length`` of every file,
    also of those without words.
    """
    spark = lines.sparkSession
    normalized_word_count(lines, by=("path",)).write.mode("overwrite").parquet(f"{path}/counts")
    counts = spark.read.parquet(f"{path}/counts")
    lengths = counts.groupBy("path").agg(F.sum("n").alias("length"))
    files = lines.select("path").distinct().join(lengths, "path", "left").fillna(0, ["length"])
    files.write.mode("overwrite").parquet(f"{path}/files")
    joined = counts.join(spark.read.parquet(f"{path}/files"), "path")
    joined.repartitionByRange("word", "path").sortWithinPartitions("word").write.mode("overwrite").parquet(f"{path}/words")


def search(spark: SparkSession, path: str, phrases: list[str]) -> DataFrame:
    """Files that hold a word of a phrase, from the index at ``path``: ``search, path, matched, score``.

    Phrases are split into words as the files were. A word counts the more, the
    fewer files hold it and the larger its part of the file is.
    """
    asked = spark.createDataFrame([(p, p) for p in phrases], "search string, value string")
    wanted = normalized_word_count(asked, by=("search",)).select("search", "word").collect()  # the words of the phrases
    words = spark.createDataFrame([tuple(r) for r in wanted], "search string, word string")
    files = spark.read.parquet(f"{path}/files").agg(F.count(F.lit(1)).alias("n"), F.avg("length").alias("mean")).first()
    held = spark.read.parquet(f"{path}/words").filter(F.col("word").isin([r.word for r in wanted]))
    rarity = held.groupBy("word").agg(F.count(F.lit(1)).alias("d"))
    d, n = F.col("d"), F.lit(files.n)
    weight = F.log(1 + (n - d + 0.5) / (d + 0.5)).alias("weight")
    part = F.col("n") / (F.col("n") + SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / F.lit(files.mean)))
    found = held.join(rarity.select("word", weight), "word").join(F.broadcast(words), "word")
    return found.groupBy("search", "path").agg(
        F.count(F.lit(1)).cast("int").alias("matched"), F.sum(F.col("weight") * (SATURATION + 1) * part).alias("score")
    )
