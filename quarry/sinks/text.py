"""Text-file sinks: one line per row, in the formats the jobs publish."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pair_lines(df: DataFrame, key: str = "word", count: str = "n") -> DataFrame:
    """``(key,count)`` lines, unquoted and unescaped, as a ``value`` column."""
    return df.select(F.format_string("(%s,%d)", F.col(key), F.col(count)).alias("value"))


def write_lines(lines: DataFrame | Column, path: str, column: str = "value") -> None:
    """Write one text line per row into ``path``, replacing earlier output."""
    lines.select(column).write.mode("overwrite").text(path)


def save_pairs(df: DataFrame, path: str, key: str = "word", count: str = "n") -> None:
    """Write ``(key,count)`` lines into ``path``, replacing earlier output."""
    write_lines(pair_lines(df, key, count), path)
