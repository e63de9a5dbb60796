"""Near duplicates from Order MinHash sketches, verified by banded alignment.

A text is the sequence of its runs of five words (shingles). Repeated ones
are told apart by counting their occurrences. A sketch takes the few shingles
with the smallest hashes and keeps them in the order of the text, so that it
is sensitive to edit similarity: the same shingles in another order give
another sketch. Short texts have few shingles to draw from, so they also get
the hashes of all their shingles but one or two. Texts that share one of several
sketches are compared by an alignment of their shingles in a band as wide as the
least similarity allows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.corpus import read, stored
from quarry.llm.words import mix, portions, shingle_hashes, word_hashes

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: 16 sketches of 4 shingles: texts at a similarity of 0.8 share one with a probability of 0.9998.
SKETCHES, SKETCH_SHINGLES = 16, 4
#: Up to so many shingles, similar texts differ by two at most.
FEW_SHINGLES = 13

#: Texts in a block, of which a task compares two.
BLOCK_TEXTS = 256

_SEEDS = mix(np.arange(1, SKETCHES + 1, dtype=np.uint64) * np.uint64(0xA0761D6478BD642F)) | np.uint64(1)

_PLACES = mix(np.arange(101, 101 + SKETCH_SHINGLES, dtype=np.uint64)) | np.uint64(1)
_ORDER = mix(np.arange(201, 201 + FEW_SHINGLES, dtype=np.uint64)) | np.uint64(1)
_HASHED_AT_ONCE = 1 << 22


def shingles(words: np.ndarray) -> np.ndarray:
    """The hashes of a text's shingles; a text of fewer than five words is one shingle."""
    return shingle_hashes(words, min(SHINGLE_WORDS, max(1, len(words))))


def order_sketches(items: np.ndarray) -> np.ndarray:
    """One hash per sketch: the smallest occurrence-labelled ``items``, in their order."""
    if not len(items):
        return np.zeros(0, np.uint64)
    ranks = np.sort(items)
    if (ranks[1:] == ranks[:-1]).any():
        order = np.argsort(items, kind="stable")
        same = np.r_[False, items[order][1:] == items[order][:-1]]
        place = np.arange(len(items))
        occurrence = place - np.maximum.accumulate(np.where(same, 0, place))
        items = items.copy()
        items[order] += occurrence.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    taken = min(SKETCH_SHINGLES, len(items))
    out = []
    at_once = max(1, _HASHED_AT_ONCE // len(items))
    for i in range(0, SKETCHES, at_once):
        seeds = _SEEDS[i : i + at_once, None]
        hashed = (items ^ seeds) * seeds
        hashed ^= hashed >> np.uint64(29)
        smallest = np.sort(np.argpartition(hashed, taken - 1, axis=1)[:, :taken], axis=1)
        out.append((items[smallest] * _PLACES[:taken]).sum(axis=1, dtype=np.uint64))
    return mix(np.concatenate(out) ^ np.uint64(taken))


def short_keys(items: np.ndarray) -> np.ndarray:
    """Hashes of a short text's ``items``: of all, without any one of them, and without two at the ends."""
    n = len(items)
    if not SKETCH_SHINGLES <= n <= FEW_SHINGLES:
        return np.zeros(0, np.uint64)
    kept = [items, *(np.delete(items, i) for i in range(n)), items[2:], items[1:-1], items[:-2]]
    hashed = [(x * _ORDER[: len(x)]).sum(dtype=np.uint64) for x in kept if len(x) >= SKETCH_SHINGLES]
    return np.unique(mix(np.array(hashed, np.uint64)))


def aligned(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Shingles that align in order, divided by all shingles of both texts; 0 if surely below ``least``.

    A longest common subsequence, computed row by row within the band of
    diagonals that an alignment of that similarity cannot leave.
    """
    total = len(a) + len(b)
    if not total:
        return 1.0
    needed = int(np.ceil(least * total / (1 + least) - 1e-9))
    if min(len(a), len(b)) < needed:
        return 0.0
    n = min(len(a), len(b))
    differs = np.flatnonzero(a[:n] != b[:n])
    head = int(differs[0]) if len(differs) else n
    a, b, n = a[head:], b[head:], n - head
    differs = np.flatnonzero(a[len(a) - n :][::-1] != b[len(b) - n :][::-1])
    tail = int(differs[0]) if len(differs) else n
    a, b = a[: len(a) - tail], b[: len(b) - tail]
    common = head + tail
    if len(a) and len(b):
        if common + np.isin(a, b).sum() < needed:
            return 0.0
        band = total - 2 * needed  # so many shingles may stay unmatched
        low, high = -band, band + 1
        row = np.zeros(high - low + 1, np.int64)  # row[k]: best up to b's place i + low + k
        padded = np.concatenate([np.zeros(band + 1, b.dtype), b, np.zeros(band + len(a) + 2, b.dtype)])
        places = np.arange(low, high + 1)
        for i in range(len(a)):
            j = places + i
            match = (padded[i + 1 : i + 1 + len(row)] == a[i]) & (j >= 0) & (j < len(b))
            moved = np.append(row[1:], row[-1])  # the row above, at the same place of b
            row = np.maximum.accumulate(np.maximum(moved, np.where(match, row + 1, 0)))
        end = min(max(len(b) - len(a) - low, 0), len(row) - 1)
        common += int(row[end])
    return common / (total - common) if common >= needed else 0.0


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for batch in batches for part in portions(batch)):
        words, bounds = word_hashes(batch.column(1))
        contents, sketches = [], []
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            contents.append(hashlib.blake2b(words[a:b].tobytes(), digest_size=16).digest())
            items = shingles(words[a:b])
            sketches.append(np.concatenate([order_sketches(items), short_keys(items)]).view(np.int64))
        columns = [batch.column(0), pa.array(contents, pa.binary()), pa.array(sketches, pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "content", "sketches"])


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        (words_a, bounds_a), (words_b, bounds_b) = (word_hashes(batch.column(i)) for i in (2, 3))
        similar = [
            aligned(shingles(words_a[bounds_a[i] : bounds_a[i + 1]]), shingles(words_b[bounds_b[i] : bounds_b[i + 1]]))
            for i in range(batch.num_rows)
        ]
        columns = [batch.column(0), batch.column(1), pa.array(np.array(similar, float) >= SIMILARITY)]
        yield pa.RecordBatch.from_arrays(columns, ["a", "b", "similar"])


def _labelled(items: np.ndarray) -> np.ndarray:
    """Sorted ``items``, where repeated ones differ by their occurrence."""
    items = np.sort(items)
    place = np.arange(len(items))
    same = np.r_[False, items[1:] == items[:-1]]
    occurrence = place - np.maximum.accumulate(np.where(same, 0, place))
    return np.sort(items + occurrence.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _compare_blocks(table: pa.Table) -> pa.Table:
    """Links between the open texts of a block and the members of another, one for each class that a text meets."""
    words, bounds = word_hashes(table["text"])
    items = [shingles(words[i:j]) for i, j in zip(bounds[:-1], bounds[1:], strict=True)]
    ids, roots, is_open = (table[c].to_pylist() for c in ("doc_id", "root", "open"))
    members = [i for i, x in enumerate(is_open) if not x]
    sets = [_labelled(items[i]) for i in members]
    sizes = np.array([len(x) for x in sets])
    row, owner = np.concatenate([*sets, np.zeros(0, np.uint64)]), np.repeat(np.arange(len(members)), sizes)
    found = []
    for i in (i for i, x in enumerate(is_open) if x):
        own = _labelled(items[i])
        at = np.minimum(np.searchsorted(own, row), len(own) - 1)
        common = np.bincount(owner[own[at] == row], minlength=len(members))
        met = {roots[i]}
        for k in np.flatnonzero(common >= SIMILARITY * (len(own) + sizes - common) - 1e-6).tolist():
            j = members[k]
            if roots[j] not in met and aligned(items[i], items[j]) >= SIMILARITY:
                met.add(roots[j])
                found.append((ids[i], ids[j]))
    return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})


def near_classes(texts: DataFrame, sketches: DataFrame) -> DataFrame:
    """(node, root) for every text that resembles another one; the root is the smallest of its class.

    Texts with a common sketch form a group. All texts of a group are compared
    with its centre, the text that shares most sketches with others. Only
    those that did not get into the centre's class are then compared with the
    whole group, block by block, so that no link between classes is lost and
    no task holds more than two blocks of a group.
    """
    group = ["nth", "sketch"]
    members = sketches.select("doc_id", F.posexplode("sketches").alias("place", "sketch"))
    # the keys of short texts follow the sketches and match in any order
    members = members.select("doc_id", F.least("place", F.lit(SKETCHES)).alias("nth"), "sketch")
    sizes = members.groupBy(*group).agg(F.count(F.lit(1)).alias("texts")).where("texts > 1")
    members = stored(members.join(sizes, group), "near-members")
    popularity = members.groupBy("doc_id").agg((-F.sum("texts")).alias("rank"))
    texts = stored(texts.join(popularity, "doc_id"), "near-texts")
    order = F.struct("rank", F.xxhash64("doc_id").alias("tie"), F.col("doc_id").alias("centre"))
    ranked = members.join(texts.select("doc_id", "rank"), "doc_id")
    centres = ranked.groupBy(*group).agg(F.min(order).alias("first")).select(*group, "first.centre")
    members = stored(members.join(centres, group), "near-centres")

    pairs = members.select(F.greatest("doc_id", "centre").alias("a"), F.least("doc_id", "centre").alias("b"))
    verified = (
        pairs.where("a != b")
        .distinct()
        .join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
        .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
        .select("a", "b", "text_a", "text_b")
        .mapInArrow(_verify, "a long, b long, similar boolean")
    )
    links = stored(verified.where("similar").select("a", "b"), "near-links")
    roots = connected_components(links)

    own, other = roots.toDF("doc_id", "own"), roots.toDF("centre", "other")
    members = members.join(own, "doc_id", "left").withColumn("root", F.coalesce("own", "doc_id"))
    members = members.join(other, "centre", "left").withColumn("open", F.col("root") != F.coalesce("other", "centre"))
    members = stored(members.select(*group, "doc_id", "texts", "root", "open"), "near-open")
    opened = members.where("open AND texts > 2").groupBy(*group).agg(F.count(F.lit(1)).alias("opened"))
    members = members.join(opened, group).withColumns(
        {"of_open": F.ceil(F.col("opened") / BLOCK_TEXTS), "of_all": F.ceil(F.col("texts") / BLOCK_TEXTS)}
    )

    def dealt(rows: DataFrame, own: str, own_blocks: str, other: str, other_blocks: str, is_open: bool) -> DataFrame:
        """Each row in its own block, once for each block of the other side."""
        mine = F.pmod(F.xxhash64("doc_id"), F.col(own_blocks)).alias(own)
        theirs = F.explode(F.sequence(F.lit(0), F.col(other_blocks) - 1)).alias(other)
        return rows.select(*group, "doc_id", "root", F.lit(is_open).alias("open"), mine, theirs)

    both = dealt(members.where("open"), "x", "of_open", "y", "of_all", True).unionByName(
        dealt(members, "y", "of_all", "x", "of_open", False)
    )
    more = both.join(texts.select("doc_id", "text"), "doc_id").groupBy(*group, "x", "y")
    more = stored(more.applyInArrow(_compare_blocks, "a long, b long"), "near-links")
    return roots if more.isEmpty() else connected_components(links.union(more))


def near_duplicates(documents: DataFrame) -> DataFrame:
    """One row per document with its class of near duplicates, and whether it stays.

    Texts are near duplicates when at least 0.8 of their shingles of five
    words (all that occur in either) align in order; classes are what such
    links connect. The smallest ``doc_id`` of a class stays. Words end at
    white space, A-Z count as a-z. Texts with the same words are in one class,
    also null, empty and blank ones, which have none; texts of fewer than five
    words are near duplicates only of the same words. ``doc_id`` must be an
    integer; rows that repeat one are kept or dropped together. An empty table
    gives no rows; other columns are ignored.

    Columns: doc_id, class_id (the smallest doc_id of the class), kept.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketched = stored(
        texts.mapInArrow(_sketch, "doc_id long, content binary, sketches array<long>"), "near-sketches"
    )
    # texts with the same words are one text from here on
    distinct = sketched.groupBy("content").agg(F.min(F.struct("doc_id", "sketches")).alias("first"))
    distinct = stored(distinct.select("content", "first.*"), "near-distinct")
    roots = near_classes(texts, distinct.where("doc_id IS NOT NULL"))
    classes = distinct.select("content", "doc_id").join(roots, distinct.doc_id == roots.node, "left")
    classes = classes.select("content", F.coalesce("root", "doc_id").alias("class_id"))
    return (
        sketched.select("doc_id", "content")
        .join(classes, "content")
        .select("doc_id", "class_id", F.col("class_id").eqNullSafe(F.col("doc_id")).alias("kept"))
    )


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near duplicates among all documents of a folder."""
    return near_duplicates(read(spark, tables_dir, "documents"))
