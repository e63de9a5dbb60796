"""Batch jobs over lines of text files.

Each job takes a ``SparkSession`` and the folder holding the input tables and
returns a DataFrame. Jobs that publish files write them below the session's
shared folder (``spark.checkpoint.dir``) before returning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

import hashlib

from quarry.operators import words as W
from quarry.operators.search import search, write_index
from quarry.operators.word_graph import ranks
from quarry.session import job_dir
from quarry.sources.files import text_scan
from quarry.sources.landing import few_listing_tasks, read_line_files
from quarry.streaming import jobs as S
from quarry.streaming.merged_table import MergedTable
from quarry.sinks.text import save_pairs
from quarry.sources.tables import read_table

TEXT_TABLE = "text_lines"


def text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TEXT_TABLE)


def word_count_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Count every space-separated token and save ``(word,n)`` lines.

    The counts are computed once and stored as ``table/`` below ``output``;
    the ``(word,n)`` lines in ``text/`` are written from that table. Both
    folders are replaced on every run. Returns the stored counts.
    """
    out = output or job_dir(spark, "word_count_job", hashlib.sha1(tables_dir.encode()).hexdigest()[:16])
    W.word_count(text_lines(spark, tables_dir).select("value")).write.mode("overwrite").parquet(f"{out}/table")
    counts = spark.read.parquet(f"{out}/table")
    save_pairs(counts, f"{out}/text")
    return counts


def word_count_text_files(spark: SparkSession, input_path: str, output: str) -> DataFrame:
    """Count every space-separated token of the text files at ``input_path``.

    Writes ``(word,n)`` lines into ``output`` (replacing earlier output) and
    returns the counts.
    """
    counts = W.word_count(text_scan(spark, input_path))
    save_pairs(counts, output)
    return counts


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token of every line with its line id and 0-based position."""
    return W.tokenize(text_lines(spark, tables_dir).select("line_id", "value"))


def word_count_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each token within each file."""
    return W.word_count(text_lines(spark, tables_dir).select("path", "value"), by=("path",))


def top_words(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent tokens over all lines."""
    return W.top_words(W.word_count(text_lines(spark, tables_dir).select("value")), k)


def word_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each token, how many files and how many lines hold it."""
    return W.word_document_frequency(text_lines(spark, tables_dir).select("path", "line_id", "value"))


def bigram_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of adjacent tokens within lines."""
    return W.bigram_count(text_lines(spark, tables_dir).select("value"))


def normalized_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts ignoring case, Unicode form and edge punctuation."""
    return W.normalized_word_count(text_lines(spark, tables_dir).select("value"))


def duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line texts repeated on two or more lines (boilerplate and copies)."""
    return W.duplicate_lines(text_lines(spark, tables_dir).select("line_id", "path", "value"))


def file_line_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: lines, blank lines, tokens, characters and the longest line."""
    return W.file_line_stats(text_lines(spark, tables_dir).select("path", "value"))


def word_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token occurrences and distinct tokens per token length."""
    return W.word_length_histogram(W.word_count(text_lines(spark, tables_dir).select("value")))


def distinct_word_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct tokens per file (HyperLogLog++)."""
    return W.distinct_word_estimate(text_lines(spark, tables_dir).select("path", "value"))


def approx_top_words(spark: SparkSession, tables_dir: str, share: float = 0.001) -> DataFrame:
    """Tokens making up at least ``share`` of all tokens, with their counts."""
    return W.heavy_hitters(text_lines(spark, tables_dir).select("value"), share)


def file_top_terms(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most characteristic tokens of each file by tf-idf."""
    return W.file_top_terms(text_lines(spark, tables_dir).select("path", "value"), k)


def word_graph_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words ranked by their importance in the graph of which word follows which."""
    return ranks(spark, text_lines(spark, tables_dir).select("value"))


SEARCHES = ("copyright 2026", "generated file", "naïve e-mail")


def text_search(spark: SparkSession, tables_dir: str, searches: tuple[str, ...] = SEARCHES, index: str | None = None) -> DataFrame:
    """Build the search index of all files, and score the files by relevance to ``searches``."""
    index = index or job_dir(spark, "text_search", hashlib.sha1(tables_dir.encode()).hexdigest()[:16])
    write_index(text_lines(spark, tables_dir).select("path", "value"), index)
    return search(spark, index, list(searches))


def word_count_file_stream(
    spark: SparkSession,
    landing: str,
    store: str | None = None,
    trigger: dict = S.AVAILABLE_NOW,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep corpus word counts current as line files land in ``landing``.

    Each new file is counted once (the stream's checkpoint remembers the files
    read), and every batch's counts are merged into the stored word table.
    Returns that table after the files that have arrived are processed.
    """
    store = store or job_dir(spark, "word_count_file_stream", hashlib.sha1(landing.encode()).hexdigest()[:16])
    table = MergedTable(f"{store}/counts", W.summed_counts)
    with few_listing_tasks(spark):
        query = S.file_word_count(read_line_files(spark, landing, max_files_per_trigger), table, f"{store}/checkpoint", trigger)
        query.awaitTermination()
    table.compact(spark)
    counts = table.read(spark)
    return spark.createDataFrame([], "word string, n bigint") if counts is None else counts


# DuckDB statements stating the same results over the table ``text_lines``;
# the test suite runs them as an independent check of the Spark jobs.
TOKENS_OF_LINES_SQL = """
WITH lines AS (
  SELECT line_id, path, value,
         CASE WHEN value <> '' AND rtrim(value, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ' '), ' ') END AS toks
  FROM text_lines),
tokens AS (
  SELECT line_id, path, CAST(i AS INTEGER) AS pos, toks[i + 1] AS word
  FROM lines, LATERAL (SELECT unnest(range(len(toks))) AS i))
"""

WORD_COUNT_SQL = TOKENS_OF_LINES_SQL + "SELECT word, count(*) AS n FROM tokens GROUP BY word"

TOKENIZE_SQL = TOKENS_OF_LINES_SQL + "SELECT line_id, pos, word AS token FROM tokens"

WORD_COUNT_BY_FILE_SQL = (
    TOKENS_OF_LINES_SQL + "SELECT path, word, count(*) AS n FROM tokens GROUP BY path, word"
)

TOP_WORDS_SQL = TOKENS_OF_LINES_SQL + """
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
FROM (SELECT word, count(*) AS n FROM tokens GROUP BY word)
ORDER BY n DESC, word LIMIT 100
"""

WORD_DOCUMENT_FREQUENCY_SQL = TOKENS_OF_LINES_SQL + """
SELECT word, count(DISTINCT path) AS files, count(DISTINCT line_id) AS lines
FROM tokens GROUP BY word
"""

BIGRAM_COUNT_SQL = TOKENS_OF_LINES_SQL + """
SELECT a.word AS first, b.word AS second, count(*) AS n
FROM tokens a JOIN tokens b ON a.line_id = b.line_id AND b.pos = a.pos + 1
GROUP BY a.word, b.word
"""

DUPLICATE_LINES_SQL = """
SELECT value, count(*) AS lines, count(DISTINCT path) AS files, min(line_id) AS first_line_id
FROM text_lines GROUP BY value HAVING count(*) >= 2
"""

FILE_LINE_STATS_SQL = """
SELECT path, count(*) AS lines,
       count(*) FILTER (WHERE regexp_full_match(value, '[ \t]*')) AS blank_lines,
       sum(CASE WHEN value <> '' AND rtrim(value, ' ') = '' THEN 0
                ELSE len(string_split(rtrim(value, ' '), ' ')) END) AS tokens,
       sum(length(value)) AS chars, max(length(value)) AS max_line_chars
FROM text_lines GROUP BY path
"""

WORD_LENGTH_HISTOGRAM_SQL = TOKENS_OF_LINES_SQL + """
SELECT CAST(length(word) AS INTEGER) AS length, sum(n) AS tokens, count(*) AS words
FROM (SELECT word, count(*) AS n FROM tokens GROUP BY word) GROUP BY length(word)
"""

FILE_TOP_TERMS_SQL = TOKENS_OF_LINES_SQL + """,
per_file AS (SELECT path, word, count(*) AS n FROM tokens WHERE word <> '' GROUP BY path, word),
scored AS (
  SELECT path, word,
         n / sum(n) OVER (PARTITION BY path)
           * ln((SELECT count(DISTINCT path) FROM text_lines) / count(*) OVER (PARTITION BY word)) AS score
  FROM per_file),
ranked AS (
  SELECT path, CAST(row_number() OVER (PARTITION BY path ORDER BY score DESC, word) AS INTEGER) AS rank,
         word, score
  FROM scored)
SELECT path, rank, word, score FROM ranked WHERE rank <= 5
"""
