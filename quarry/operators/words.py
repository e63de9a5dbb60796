"""Token statistics over lines of text.

Every operator takes a DataFrame of lines (a text column plus optional ids)
and returns a DataFrame. Counting is always a ``groupBy``: Spark combines
counts map-side before the shuffle, so a hot token (the empty token, "the",
a boilerplate line) shrinks to one partial count per partition instead of
pushing all its rows into one task.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.text import (
    code_points,
    split_tokens,
    split_unicode_space,
    strip_edge_punctuation,
)


def tokenize(lines: DataFrame, text: str = "value", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One row per token: the ``keep`` columns, ``pos`` (0-based) and ``token``."""
    return lines.select(*keep, F.posexplode(split_tokens(text)).alias("pos", "token"))


def words(lines: DataFrame, text: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token occurrence: the ``keep`` columns and ``word``."""
    return lines.select(*keep, F.explode(split_tokens(text)).alias("word"))


def _dealt(lines: DataFrame, text: str) -> DataFrame:
    """The lines in tasks of moderate size, whatever the size of the files they are read from.

    Words counted for each file hardly combine before the shuffle, so a task holds
    nearly as many counts as its lines have words.
    """
    return lines.hint("rebalance", text)


def word_count(lines: DataFrame, text: str = "value", by: tuple[str, ...] = ()) -> DataFrame:
    """Occurrences of each exact token, optionally per group ``by``: ``*by, word, n``."""
    return words(_dealt(lines, text) if by else lines, text, by).groupBy(*by, "word").agg(F.count(F.lit(1)).alias("n"))


def summed_counts(counts: DataFrame) -> DataFrame:
    """Counts of the same word added up: ``word, n``."""
    return counts.groupBy("word").agg(F.sum("n").alias("n"))


def top_words(counts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words: ``rank, word, n``.

    Ties in ``n`` go to the word that sorts first by code point (Spark compares
    strings by their UTF-8 bytes, which is the same order). The limit is a
    distributed top-k: each partition keeps its best ``k`` before the merge.
    """
    best = counts.orderBy(F.col("n").desc(), F.col("word").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("word").asc()))
    return best.select(rank.cast("int").alias("rank"), "word", "n")


def word_document_frequency(lines: DataFrame, text: str = "value") -> DataFrame:
    """For each token, the files and the lines holding it: ``word, files, lines``.

    A line's tokens are made distinct inside the line before exploding, so a
    (word, line) pair appears once without a separate shuffle; counting per
    (word, file) and then per word are combining ``groupBy`` steps, so no
    single token gathers all of its rows in one task.
    """
    per_line = _dealt(lines, text).select("path", F.explode(F.array_distinct(split_tokens(text))).alias("word"))
    per_file = per_line.groupBy("word", "path").agg(F.count(F.lit(1)).alias("line_hits"))
    return per_file.groupBy("word").agg(
        F.count(F.lit(1)).alias("files"), F.sum("line_hits").alias("lines")
    )


def bigram_count(lines: DataFrame, text: str = "value") -> DataFrame:
    """Adjacent token pairs within a line: ``first, second, n``."""
    toks = F.col("toks")
    pairs = F.arrays_zip(
        F.slice(toks, 1, F.greatest(F.size(toks) - 1, F.lit(0))).alias("first"),
        F.slice(toks, 2, F.greatest(F.size(toks) - 1, F.lit(0))).alias("second"),
    )
    return (
        lines.select(split_tokens(text).alias("toks"))
        .select(F.explode(pairs).alias("p"))
        .select(F.col("p.first").alias("first"), F.col("p.second").alias("second"))
        .groupBy("first", "second")
        .agg(F.count(F.lit(1)).alias("n"))
    )


@F.pandas_udf(T.StringType())
def _nfc_lower(s: pd.Series) -> pd.Series:
    return s.map(lambda w: unicodedata.normalize("NFC", w).lower())


def normalized_word_count(lines: DataFrame, text: str = "value", by: tuple[str, ...] = ()) -> DataFrame:
    """Words with case, Unicode form and edge punctuation ignored: ``*by, word, n``.

    Lines split at runs of Unicode white space. The raw pieces are counted
    first; ASCII pieces are lower-cased in the JVM (NFC changes nothing in
    ASCII), and only the distinct non-ASCII spellings reach the Python
    normaliser (NFC and full lower-casing, which Spark lacks).
    """
    raw = (
        (_dealt(lines, text) if by else lines).select(*by, F.explode(split_unicode_space(text)).alias("piece"))
        .groupBy(*by, "piece")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    ascii_only = F.col("piece").rlike(r"^[\x00-\x7F]*$")
    simple = raw.filter(ascii_only).select(*by, F.lower("piece").alias("folded"), "n")
    other = raw.filter(~ascii_only).select(*by, _nfc_lower("piece").alias("folded"), "n")
    folded = simple.unionByName(other)
    normal = folded.select(*by, strip_edge_punctuation("folded").alias("word"), "n")
    return normal.filter(F.col("word") != "").groupBy(*by, "word").agg(F.sum("n").alias("n"))


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Line texts found on two or more lines: ``value, lines, files, first_line_id``."""
    per_file = lines.groupBy("value", "path").agg(
        F.count(F.lit(1)).alias("lines"), F.min("line_id").alias("first_line_id")
    )
    return (
        per_file.groupBy("value")
        .agg(
            F.sum("lines").alias("lines"),
            F.count(F.lit(1)).alias("files"),
            F.min("first_line_id").alias("first_line_id"),
        )
        .filter(F.col("lines") >= 2)
    )


def file_line_stats(lines: DataFrame) -> DataFrame:
    """Per file: lines, blank lines, tokens, characters and the longest line."""
    chars = code_points("value")
    return lines.groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("value").rlike(r"^[ \t]*$"), 1)).alias("blank_lines"),
        F.sum(F.size(split_tokens("value"))).cast("bigint").alias("tokens"),
        F.sum(chars).cast("bigint").alias("chars"),
        F.max(chars).cast("bigint").alias("max_line_chars"),
    )


def word_length_histogram(counts: DataFrame) -> DataFrame:
    """Token lengths in code points: ``length, tokens, words`` from word counts."""
    return counts.groupBy(code_points("word").cast("int").alias("length")).agg(
        F.sum("n").alias("tokens"), F.count(F.lit(1)).alias("words")
    )


def distinct_word_estimate(lines: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of the distinct tokens of each file: ``path, words_est``."""
    return (
        words(lines, "value", ("path",))
        .groupBy("path")
        .agg(F.approx_count_distinct("word", rsd).cast("bigint").alias("words_est"))
    )


def heavy_hitters(lines: DataFrame, share: float = 0.001, text: str = "value") -> DataFrame:
    """Tokens making up at least ``share`` of all tokens: ``word, n_est``.

    The total token count is a scalar from a narrow scan (no shuffle); the
    counts themselves come from the combining ``groupBy`` of :func:`word_count`.
    """
    total = lines.agg(F.sum(F.size(split_tokens(text)))).first()[0] or 0
    return (
        word_count(lines, text)
        .filter(F.col("n") >= F.lit(float(total) * share))
        .select("word", F.col("n").alias("n_est"))
    )


def file_top_terms(lines: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` tokens of each file with the highest tf-idf: ``path, rank, word, score``.

    tf is the token's share of the file's non-empty tokens and idf the natural
    log of (files / files containing the token). Both totals are combining
    ``groupBy`` results joined back on their key (a word found in every file
    is one partial count per partition, and adaptive execution splits a skewed
    join partition); the ranking window keeps only the best ``k`` per file,
    which Spark computes partially before its shuffle.
    """
    n_files = lines.select("path").distinct().count()
    tokens = words(lines, "value", ("path",)).filter(
        F.col("path").isNotNull() & F.col("word").isNotNull() & (F.col("word") != "")
    )
    per_file = tokens.groupBy("path", "word").agg(F.count(F.lit(1)).alias("n"))
    file_tokens = per_file.groupBy("path").agg(F.sum("n").alias("file_tokens"))
    # counting the rows through ``n`` (always at least 1) keeps this use of
    # ``per_file`` identical to the others, so all three share one shuffle
    doc_freq = per_file.groupBy("word").agg(F.count(F.when(F.col("n") > 0, 1)).alias("doc_freq"))
    idf = F.log(F.lit(float(n_files)) / F.col("doc_freq"))
    scored = (
        per_file.join(file_tokens, "path")
        .join(doc_freq, "word")
        .select("path", "word", (F.col("n") / F.col("file_tokens") * idf).alias("score"))
    )
    order = Window.partitionBy("path").orderBy(F.col("score").desc(), F.col("word").asc())
    return (
        scored.withColumn("rank", F.row_number().over(order).cast("int"))
        .filter(F.col("rank") <= k)
        .select("path", "rank", "word", "score")
    )
