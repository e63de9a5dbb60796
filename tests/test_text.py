"""Token jobs against DuckDB statements and hand-worked lines."""

from __future__ import annotations

import pytest

from quarry.functions.text import split_tokens
from quarry.plans import text as T
from tests.compare import assert_same, duck

CASES = [
    ("a b", ["a", "b"]),
    ("a  b", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("a b  ", ["a", "b"]),
    ("", [""]),
    ("   ", []),
    ("a\tb", ["a\tb"]),
    ("a\t ", ["a\t"]),
    ("A a,", ["A", "a,"]),
    (" x y", [" x", "y"]),
]


def test_split_tokens_edge_lines(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(CASES)], "i int, v string")
    got = {r.i: r.t for r in df.select("i", split_tokens("v").alias("t")).collect()}
    for i, (_, want) in enumerate(CASES):
        assert got[i] == want, CASES[i]


@pytest.mark.parametrize(
    "job, sql",
    [
        (T.word_count_job, T.WORD_COUNT_SQL),
        (T.tokenize, T.TOKENIZE_SQL),
        (T.word_count_by_file, T.WORD_COUNT_BY_FILE_SQL),
        (T.top_words, T.TOP_WORDS_SQL),
        (T.word_document_frequency, T.WORD_DOCUMENT_FREQUENCY_SQL),
        (T.bigram_count, T.BIGRAM_COUNT_SQL),
        (T.duplicate_lines, T.DUPLICATE_LINES_SQL),
        (T.file_line_stats, T.FILE_LINE_STATS_SQL),
        (T.word_length_histogram, T.WORD_LENGTH_HISTOGRAM_SQL),
        (T.file_top_terms, T.FILE_TOP_TERMS_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_text_jobs_match_sql(spark, medium, job, sql):
    assert_same(job(spark, medium), duck(medium, sql))
