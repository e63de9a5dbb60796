"""Benchmark texts inside documents, found by greedy string tiling.

Runs of five words that a benchmark text and a document share are the seeds
that bring the two together. Tiling then marks the longest matches first,
each word at most once, down to runs of five words. As tiles may stand in any
order, a passage whose sentences were moved around is caught as well. A
document is contaminated by a benchmark text when tiles cover enough of it.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.corpus import read, stored
from quarry.llm.words import RunningHashes, portions, shingle_hashes, word_hashes

#: The shortest tile, and the share of a benchmark text's words that tiles must cover.
TILE_WORDS = 5
COVERAGE = 0.8
#: Seeds are first looked up by their highest bits in a table of this many places.
SIEVE_BITS = 22


def _seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, bounds = word_hashes(batch.column(1))
        items = [words[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                pa.array([w.view(np.int64) for w in items], pa.list_(pa.int64())),
                pa.array([np.unique(shingle_hashes(w, TILE_WORDS).view(np.int64)) for w in items], pa.list_(pa.int64())),
            ],
            ["item_id", "item_words", "seeds"],
        )


def _seeded_parts(sieve: np.ndarray):
    """Keeps of each document the words that lie in runs which a benchmark text may hold too."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for batch in batches for part in portions(batch)):
            words, bounds = word_hashes(batch.column(1))
            runs = shingle_hashes(words, TILE_WORDS)
            hit = np.flatnonzero(sieve[runs >> np.uint64(64 - SIEVE_BITS)])
            owner = np.searchsorted(bounds, hit, "right") - 1
            inside = hit + TILE_WORDS <= bounds[owner + 1]  # the run does not reach into the next text
            hit, owner = hit[inside], owner[inside]
            rows = {"doc_id": [], "words": [], "places": [], "seeds": []}
            edges = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]]) if len(owner) else []
            for a, b in zip(edges, [*edges[1:], len(owner)], strict=False):
                places = np.unique(hit[a:b, None] + np.arange(TILE_WORDS))
                rows["doc_id"].append(batch.column(0)[int(owner[a])].as_py())
                rows["words"].append(words[places].view(np.int64))
                rows["places"].append(places - bounds[owner[a]])
                rows["seeds"].append(np.unique(runs[hit[a:b]]).view(np.int64))
            lists = [pa.array(rows[c], pa.list_(pa.int64())) for c in ("words", "places", "seeds")]
            yield pa.RecordBatch.from_arrays([pa.array(rows["doc_id"], pa.int64()), *lists], ["doc_id", "words", "places", "seeds"])

    return find


def _free_ahead(free: np.ndarray, places: np.ndarray) -> np.ndarray:
    """For each word, how many unmarked ones follow without a gap, itself included."""
    ends = np.flatnonzero(~free | np.r_[places[1:] != places[:-1] + 1, True])
    at = np.arange(len(free))
    end = ends[np.searchsorted(ends, at)]
    return end - at + free[end]


def tiles(text: np.ndarray, places: np.ndarray, item: np.ndarray, least: int = TILE_WORDS) -> list[tuple[int, int, int]]:
    """Greedy string tiling: (place in the text, place in the item, words) of each tile.

    The longest match of unmarked words is marked first, of equally long ones
    the first in the text and then in the item, down to ``least`` words.
    ``places`` tells where the words of ``text`` stand, so that a tile never
    bridges a gap. Running hashes tell whether there is any match of a length,
    so the longest is found by halving; pairs of places are never all compared,
    also where one word is repeated again and again.
    """
    sides = [(RunningHashes(x), np.ones(len(x), bool), at) for x, at in ((text, places), (item, np.arange(len(item))))]
    found, most = [], min(len(text), len(item))

    def runs(length: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Places and hashes of all unmarked runs of a length, in both texts."""
        starts = [np.flatnonzero(ahead >= length) for ahead in aheads]
        return [(x, hashes.at(x, length)) for x, (hashes, *_) in zip(starts, sides, strict=True)]

    while most >= least:
        aheads = [_free_ahead(free, at) for _, free, at in sides]
        low, high = least - 1, min(most, *(int(ahead.max(initial=0)) for ahead in aheads))
        while low < high:
            middle = (low + high + 1) // 2
            (_, a), (_, b) = runs(middle)
            low, high = (middle, high) if len(a) and np.isin(b, a).any() else (low, middle - 1)
        if low < least:
            break
        (a_at, a), (b_at, b) = runs(low)
        waiting = defaultdict(deque)
        for j, value in zip(b_at.tolist(), b.tolist(), strict=True):
            waiting[value].append(j)
        shared, marked_to = np.isin(a, b), 0
        for i, value in zip(a_at[shared].tolist(), a[shared].tolist(), strict=True):
            partners = waiting[value]
            while i >= marked_to and partners:
                j = partners.popleft()
                if sides[1][1][j : j + low].all() and np.array_equal(text[i : i + low], item[j : j + low]):
                    found.append((int(places[i]), j, low))
                    sides[0][1][i : i + low] = sides[1][1][j : j + low] = False
                    marked_to = i + low
        most = low - 1
    return found


def _tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for r in batch.to_pylist():
            found = tiles(*(np.array(r[c], np.int64) for c in ("words", "places", "item_words")))
            covered = sum(n for *_, n in found)
            spans = [{"start": a, "item_start": b, "words": n} for a, b, n in sorted(found)]
            rows.append(
                {
                    "doc_id": r["doc_id"],
                    "item_id": r["item_id"],
                    "coverage": covered / len(r["item_words"]),
                    "tiles": spans,
                }
            )
        yield pa.RecordBatch.from_pylist(rows, schema=_ARROW_TILED)


_ARROW_TILED = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("item_id", pa.int64()),
        ("coverage", pa.float64()),
        ("tiles", pa.list_(pa.struct([("start", pa.int64()), ("item_start", pa.int64()), ("words", pa.int64())]))),
    ]
)


def contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, coverage, tiles) for each benchmark text that a document holds.

    ``coverage`` is the share of the benchmark text's words in tiles of at
    least five words; from 0.8 on the document counts as contaminated. Tiles
    give the places of their words in both texts. Words end at white space,
    A-Z count as a-z. A benchmark text of fewer than five words, like a null
    or empty one, cannot be told from chance and is never reported; nor are
    null and empty documents. Both ids must be integers; rows that repeat a
    pair of them are reported once. Other columns are ignored.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("item_id IS NOT NULL")
    items = stored(items.mapInArrow(_seeds, "item_id long, item_words array<long>, seeds array<long>"), "benchmark-seeds")
    item_seeds = items.select("item_id", F.explode("seeds").alias("seed"))
    slot = F.shiftrightunsigned("seed", 64 - SIEVE_BITS).cast("int").alias("slot")
    sieve = np.zeros(1 << SIEVE_BITS, bool)
    sieve[item_seeds.select(slot).distinct().toArrow().column(0).to_numpy()] = True  # 2**22 places at most
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    parts = documents.mapInArrow(
        _seeded_parts(sieve), "doc_id long, words array<long>, places array<long>, seeds array<long>"
    )
    parts = stored(parts, "benchmark-parts")
    pairs = (
        parts.select("doc_id", F.explode("seeds").alias("seed")).join(item_seeds, "seed").select("doc_id", "item_id").distinct()
    )
    tiled = (
        pairs.join(parts.drop("seeds"), "doc_id")
        .join(items.drop("seeds"), "item_id")
        .select("doc_id", "item_id", "words", "places", "item_words")
        .mapInArrow(_tile, "doc_id long, item_id long, coverage double, tiles array<struct<start:long,item_start:long,words:long>>")
    )
    return tiled.where(F.col("coverage") >= COVERAGE).dropDuplicates(["doc_id", "item_id"])


def decontamination_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark texts inside all documents of a folder."""
    return contaminated(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
