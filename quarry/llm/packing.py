"""Packing documents into training sequences by order-preserving dynamic programming.

All documents, in the order of their ids, form one row of tokens, which is
cut into windows. Cuts at the end of a document are free, those at the end of
a sentence cost little, those within a long sentence more. The plan of least
cost, padding included, comes from a sliding minimum kept in a monotone queue,
so that each possible cut is looked at once.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.corpus import read
from quarry.llm.encoding import encoder, tokenizer_file
from quarry.llm.words import cut_bytes, portions

WINDOW = 1024
END_ID = 0
#: What a cut costs, in tokens of padding: after a sentence, and within one.
SENTENCE_COST, WORD_COST = 2.0, 6.0
#: Within a sentence, cuts are possible about every so many tokens.
STEP = 32

_PIECE = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def possible_cuts(sentence: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in a document's tokens where it may be cut, and what each cut costs.

    ``lengths`` are the tokens of each word, ``sentence`` tells whether it ends
    a sentence; the end id follows the last word.
    """
    ends = np.cumsum(lengths)
    steps = np.r_[True, ends[1:] // STEP != ends[:-1] // STEP] if len(ends) else np.zeros(0, bool)
    chosen = sentence | steps
    places, costs = ends[chosen], np.where(sentence[chosen], SENTENCE_COST, WORD_COST)
    if len(lengths) and lengths.max() > WINDOW // 2:  # words too long for a window are cut anywhere
        inside = np.setdiff1d(np.arange(STEP, ends[-1], STEP), places)
        places, costs = np.r_[places, inside], np.r_[costs, np.full(len(inside), 2 * WORD_COST)]
        order = np.argsort(places, kind="stable")
        places, costs = places[order], costs[order]
    total = int(ends[-1]) + 1 if len(ends) else 1
    keep = (places > 0) & (places < total - 1) & np.r_[True, places[1:] != places[:-1]][: len(places)]
    return np.r_[places[keep], total], np.r_[costs[keep], 0.0]


def best_cuts(places: np.ndarray, costs: np.ndarray, window: int = WINDOW) -> list[int]:
    """Ends of the windows of least total cost; the last one ends at the last place.

    ``places`` rise by at most ``window``, starting from 0, which is not one of
    them. A window costs its padding, none if it is exactly half full, and
    what the cut at its end costs.
    """
    at = np.r_[0, places]
    exact: dict[int, list[int]] = {}
    for size in (window // 2, window):  # windows that need no padding; shorter ones would waste whole sequences
        start = np.searchsorted(at, at - size)
        for j in np.flatnonzero((at[start] == at - size) & (at >= size)).tolist():
            exact.setdefault(j, []).append(int(start[j]))
    at, price = at.tolist(), [0.0, *costs.tolist()]
    best, before = [0.0] * len(at), [0] * len(at)
    queue = deque([(0.0, 0)])  # (cost up to a place plus the place, its number), rising
    for j in range(1, len(at)):
        place = at[j]
        while at[queue[0][1]] < place - window:
            queue.popleft()
        value, start = queue[0]
        value += window - place
        for i in exact.get(j, ()):
            if best[i] < value:
                value, start = best[i], i
        best[j] = value = value + price[j]
        before[j] = start
        key = value + place
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, j))
    cuts, j = [], len(at) - 1
    while j:
        cuts.append(at[j])
        j = before[j]
    return cuts[::-1]


def _pack(tokenizer: str):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        sequence = TaskContext.get().partitionId() << 32
        for portion in (p for batch in batches for p in portions(batch)):
            found = encode.encode(portion.column(1))
            ids, doc_tokens = found.closed(END_ID)
            bounds = np.r_[0, np.cumsum(doc_tokens)]
            places, costs = [], []
            for begin, a, b in zip(bounds.tolist(), found.bounds.tolist(), found.bounds[1:].tolist(), strict=False):
                where, cost = possible_cuts(found.ends_sentence[a:b], found.lengths[a:b])
                places.append(where + begin)
                costs.append(cost)
            cuts = best_cuts(np.concatenate(places), np.concatenate(costs))
            starts = np.union1d(np.r_[0, cuts[:-1]], bounds[:-1]).astype(np.int64)
            stops = np.r_[starts[1:], bounds[-1]]
            owner = np.searchsorted(bounds, starts, "right") - 1
            window = np.searchsorted(cuts, starts, "right")
            opened = np.r_[0, cuts]
            yield pa.RecordBatch.from_arrays(
                [
                    portion.column(0).take(pa.array(owner)),
                    pa.array(starts - bounds[owner]),
                    pa.array(stops - starts),
                    cut_bytes(ids, np.r_[starts, bounds[-1]]),
                    pa.array(doc_tokens[owner]),
                    pa.array(window + sequence),
                    pa.array(starts - opened[window]),
                ],
                ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
            )
            sequence += len(cuts)

    return pack


def packed(documents: DataFrame, tokenizer: str) -> DataFrame:
    """The pieces of all documents in sequences of at most 1024 tokens.

    A document is the ids of its text (none if null or empty) and the id 0.
    One row per piece: ``doc_id``, ``start`` (the document's ids before it),
    ``length``, ``ids`` (unsigned 32-bit little-endian numbers),
    ``doc_tokens``, ``sequence_id`` and ``offset`` (the piece's place in its
    sequence). Documents keep the order of their ids, also from one sequence
    to the next; rows that repeat an id are packed one after the other. About
    a megabyte of text is planned together. Sequences are meant to be
    padded to 1024, but for those of 512, which are stored as they are.
    ``doc_id`` must be an integer; other columns are ignored. ``tokenizer`` is
    the path of a ``tokenizers`` file that every worker can read.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return ordered.mapInArrow(_pack(tokenizer), _PIECE)


def packing_job(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All documents packed, each piece's ids given by their CRC-32."""
    pieces = packed(read(spark, tables_dir, "documents"), tokenizer_file(tokenizer, "byte_bpe_50k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
