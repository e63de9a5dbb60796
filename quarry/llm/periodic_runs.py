"""Runs of words that repeat with a period, found tile by tile.

A run is a stretch of words with a smallest period that it goes through at
least four times. Periods are looked for octave by octave: from 1, from 2, from
4 and so on, up to twice as much. For each octave a document is cut into
overlapping tiles, the longer the longer the periods, and each tile is solved
on its own. Every run of an octave's periods covers a boundary of its tile's
grid, where a Z-function shows the periods and how far they reach. What tiles
see of a run is stitched together by document and period.

Tiles in which words nowhere go three times through a period of the octave hold
no run and are never made.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from quarry.llm.corpus import stored
from quarry.llm.words import SPACES, RunningHashes, packed_values, portions, text_bytes, unpacked_values

#: A run has at least so many words, and goes so often through its period.
LEAST_WORDS, LEAST_TURNS = 6, 4
#: Words of a tile without its margins: so many, or so many times the octave's first period.
TILE_WORDS, TILE_PERIODS = 4096, 64

_IS_WORD = np.ones(256, bool)
_IS_WORD[list(SPACES)] = False

_FOUND = pa.schema(
    [("row", pa.int64()), ("doc_id", pa.int64()), ("words_sha256", pa.string()), ("text", pa.string())]
    + [("octave", pa.int32()), ("at", pa.int64()), ("margin", pa.int32()), ("words", pa.binary())]
)
_FOUND_SCHEMA = (
    "row long, doc_id long, words_sha256 string, text string, octave int, at long, margin int, words binary"
)


def repeated_groups(words: np.ndarray, octave: int) -> tuple[np.ndarray, np.ndarray]:
    """Boundaries (multiples of 2**octave) from which on words go three times through a period of the octave.

    Returns the boundaries and the periods. Words are compared by running hashes:
    first a group of the length of the octave's longest period with all that
    follow at a distance of the octave, then, for the few that are equal, all
    words of two periods. None is missed; a few others may be among them.
    """
    step = 1 << octave
    count = len(words) - 2 * step + 1
    if count <= step:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    hashes = RunningHashes(words)
    groups = np.zeros(-(-count // step) * step, np.uint64)
    groups[:count] = (hashes.sums[2 * step :] - hashes.sums[:count]) * hashes.inverses[:count]
    groups = groups.reshape(-1, step)
    cell, more = np.nonzero(groups[1:] == groups[:-1, :1])
    at, period = cell * step, more + step
    fits = at + 3 * period <= len(words)
    at, period = at[fits], period[fits]
    same = hashes.at(at, 2 * period) == hashes.at(at + period, 2 * period)
    return at[same], period[same]


def z_function(words: list[int]) -> list[int]:
    """For each place, how many words from there on equal those from the start on (0 for the start itself)."""
    n, left, right = len(words), 0, 0
    z = [0] * n
    for i in range(1, n):
        k = min(right - i, z[i - left]) if i < right else 0
        while i + k < n and words[k] == words[i + k]:
            k += 1
        z[i] = k
        if i + k > right:
            left, right = i, i + k
    return z


def _agree(a: np.ndarray, b: np.ndarray) -> int:
    """How many of the first values are equal."""
    size, at = 64, 0
    while at < len(b):
        unequal = np.flatnonzero(a[at : at + size][: len(b) - at] != b[at : at + size])
        if len(unequal):
            return at + int(unequal[0])
        at, size = at + size, size * 4
    return len(b)


def periodic_stretches(words: np.ndarray, octave: int, margin: int = 0) -> list[tuple[int, int, int]]:
    """(start, stop, smallest period) of the longest periodic stretches of a tile.

    Those of the octave's periods that cover a boundary, four periods long or
    cut off by the tile's edges. The tile's grid starts at ``margin``.
    """
    step, found = 1 << octave, set()
    grid, distance = repeated_groups(words[margin:], octave)
    cuts = np.flatnonzero(np.diff(grid, prepend=-1))
    known_to = 0
    for at, periods in zip((grid[cuts] + margin).tolist(), np.split(distance, cuts[1:]), strict=False):
        if at + 6 * step <= known_to:  # within a stretch whose period is known, no other run of this octave fits
            continue
        ahead = words[at : at + 8 * step].tolist()
        z = z_function(ahead)
        reach = np.arange(len(z)) + np.array(z)
        reach[0] = 0
        shorter = np.maximum.accumulate(reach)
        for period in periods.tolist():
            if z[period] < 2 * period or shorter[period - 1] >= 2 * period:  # another hash, or a multiple of a period
                continue
            stop = at + period + _agree(words[at:], words[at + period :])
            start = at - _agree(words[:at][::-1], words[: at + period][::-1][:at]) if at else 0
            known_to = max(known_to, stop)
            if stop - start >= max(LEAST_WORDS, LEAST_TURNS * period) or start == 0 or stop == len(words):
                found.add((start, stop, period))
        whole = np.flatnonzero(reach[: 2 * step] == len(ahead))
        if len(whole):
            known_to = max(known_to, at + int(whole[0]) + _agree(words[at:], words[at + int(whole[0]) :]))
    return sorted(found)


def _tiles(words: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, int, int, int, np.ndarray]]:
    """(text, octave, place in the text, margin, words) of all tiles that may hold runs.

    ``words`` are those of all texts, which begin at ``starts``.
    """
    longest, octave = int(np.diff(starts).max(initial=0)), 0
    while LEAST_TURNS << octave <= longest:
        step = 1 << octave
        tile = max(TILE_WORDS, TILE_PERIODS * step)
        at, distance = repeated_groups(words, octave)
        text = np.searchsorted(starts, at, "right") - 1
        inside = at + 3 * distance <= starts[text + 1]
        text, at = text[inside], at[inside]
        for i, number in sorted(set(zip(text.tolist(), ((at - starts[text]) // tile).tolist(), strict=True))):
            core = number * tile
            begin = max(0, core - step)
            end = min(starts[i + 1] - starts[i], core + tile + 6 * step)
            yield i, octave, begin, core - begin, words[starts[i] + begin : starts[i] + end]
        octave += 1


def _look_through(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each document, and one for each tile."""
    row = TaskContext.get().partitionId() << 32
    for part in (part for batch in batches for part in portions(batch)):
        yield pa.RecordBatch.from_pylist(_rows(part, row), schema=_FOUND)
        row += part.num_rows


def _rows(part: pa.RecordBatch, row: int) -> list[dict]:
    data, ends = text_bytes(part.column(1))
    inside = _IS_WORD[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    edges = ends[(ends > 0) & (ends < len(data))]
    opens[edges] |= inside[edges]
    places = np.flatnonzero(opens)
    starts = np.searchsorted(places, ends)
    letters, offsets = data[inside], np.flatnonzero(opens[inside])
    buffers = pa.py_buffer(np.r_[offsets, len(letters)].astype(np.int64)), pa.py_buffer(letters)
    words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(places), [None, *buffers]).dictionary_encode().indices
    # the words of each text with one space between them
    later = np.ones(len(places), bool)
    later[starts[:-1][np.diff(starts) > 0]] = False
    gaps = places[later] - 1
    inside[gaps] = True
    line = data.copy()
    line[gaps] = 32
    line, cuts = memoryview(line[inside]), np.r_[0, np.cumsum(inside)][ends].tolist()
    tiles = [
        {"row": row + i, "octave": octave, "at": at, "margin": margin, "words": packed_values(tile)}
        for i, octave, at, margin, tile in _tiles(words.to_numpy(), starts)
    ]
    tiled = {tile["row"] for tile in tiles}
    texts = [line[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]
    documents = [
        {
            "row": row + i,
            "doc_id": doc_id,
            "words_sha256": hashlib.sha256(text).hexdigest(),
            "text": str(text, "utf-8", "replace") if row + i in tiled else None,
        }
        for i, (doc_id, text) in enumerate(zip(part.column(0).to_pylist(), texts, strict=True))
    ]
    return documents + tiles


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for tile in batch.to_pylist():
            words = unpacked_values(tile["words"], np.int32)
            for start, stop, period in periodic_stretches(words, tile["octave"], tile["margin"]):
                out.append((tile["row"], period, start + tile["at"], stop + tile["at"]))
        columns = zip(*out, strict=True) if out else [[]] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["row", "period", "start", "stop"])


def stitched(fragments: DataFrame) -> DataFrame:
    """(row, start, length, period) of all runs, from what tiles saw of them.

    Two stretches of one period belong together if they share at least as many words.
    """
    near = Window.partitionBy("row", "period").orderBy("start", "stop")
    before = F.max("stop").over(near.rowsBetween(Window.unboundedPreceding, -1))
    apart = before.isNull() | (F.col("start") + F.col("period") > before)
    runs = (
        fragments.withColumn("apart", apart.cast("long"))
        .withColumn("nth", F.sum("apart").over(near))
        .groupBy("row", "period", "nth")
        .agg(F.min("start").alias("start"), (F.max("stop") - F.min("start")).alias("length"))
    )
    return runs.where(F.col("length") >= F.greatest(F.lit(LEAST_WORDS), LEAST_TURNS * F.col("period")))


@F.pandas_udf(StringType())
def _collapse(text: pd.Series, begins: pd.Series, ends: pd.Series) -> pd.Series:
    """The words of each text but for those from a run's second turn on."""

    def one(line: str | None, begin: np.ndarray | None, end: np.ndarray | None) -> str | None:
        if line is None or begin is None:
            return None
        words = line.split(" ")
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, begin, 1)
        np.add.at(change, end, -1)
        return " ".join(words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0))

    return pd.Series([one(*x) for x in zip(text, begins, ends, strict=True)], dtype=object)


def periodic_runs(documents: DataFrame) -> DataFrame:
    """One row per document: its runs of repeating words, and its text without them.

    Words are divided by ASCII white space and numbered from 0. ``runs`` has
    (start, length, period) of every run in this order: at least six words,
    at least four times as long as its smallest period, and not to be extended.
    ``collapsed`` keeps of each run one turn, words joined by one space; it is
    null if there is no run. ``words_sha256`` is the digest of all words joined
    by one space. Null and empty texts have no words. Rows that repeat a
    ``doc_id`` are documents of their own, and an empty table gives no rows.
    ``doc_id`` must be an integer; other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = stored(texts.mapInArrow(_look_through, _FOUND_SCHEMA), "run-tiles")
    tiles = found.where("octave IS NOT NULL").select("row", "octave", "at", "margin", "words")
    fragments = tiles.repartition("row", "octave", "at").mapInArrow(_solve, "row long, period long, start long, stop long")
    # the runs of one document are at most a sixth of its words
    runs = stitched(fragments).groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "length", "period"))).alias("runs"))
    rows = found.where("octave IS NULL").select("row", "doc_id", "words_sha256", "text").join(runs, "row", "left")
    begins = F.transform("runs", lambda r: r["start"] + r["period"])
    ends = F.transform("runs", lambda r: r["start"] + r["length"])
    none = F.array().cast("array<struct<start: long, length: long, period: long>>")
    return rows.select(
        "doc_id", F.coalesce("runs", none).alias("runs"), _collapse("text", begins, ends).alias("collapsed"), "words_sha256"
    )


def run_report(documents: DataFrame) -> DataFrame:
    """One row per document: how many runs it has, the longest one, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then that of the smaller period.
    ``runs_sha256`` covers a line ``start,length,period`` for each run.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best = periodic_runs(documents).withColumn("best", longest)
    length, period = F.col("best.length"), -F.col("best.col3")
    return best.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("best.col2")).alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.coalesce(F.sha2("collapsed", 256), "words_sha256").alias("collapsed_sha256"),
    )
