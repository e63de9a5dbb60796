"""A bigram language model with interpolated modified Kneser-Ney smoothing.

The corpus is counted in Spark and stored as sorted arrays of hashes in a
folder that all workers see. To score texts, workers map these files into
memory and touch only what they look up.

What Kneser-Ney smoothing needs besides plain counts is the number of
*different* words after and before a word. A pair that occurs c times counts
one c-th at each occurrence, so a second pass over the corpus sums these
numbers by word without ever gathering the pairs of a word.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.corpus import fold, read
from quarry.llm.hash_counts import (
    ARROW_BLOCK,
    BLOCK_SCHEMA,
    QUOTIENT_BITS,
    REMAINDER_BITS,
    block_bits,
    blocks,
    merged,
    shortened,
)
from quarry.llm.words import mix, word_hashes
from quarry.session import fresh_dir, local_path

FOLDS = 10
#: What stands before a text's first word, and the end that follows its last one.
_BEGIN, _END = mix(np.array([11, 12], np.uint64))
#: Tokens that a worker looks up at once.
_AT_ONCE = 1 << 20
#: Columns that are summed for each word: its tokens, the different words before
#: it, and the different words that follow it once, twice, and more often.
TOKENS, BEFORE, ONCE, TWICE, OFTEN = range(5)

_SUMMARY = "entries long, tokens long, distinct double, of1 long, of2 long, of3 long, of4 long"


@dataclass(frozen=True)
class HashTable:
    """Sorted hashes with a row of numbers for each, in three files for each block.

    ``written`` are the blocks that have hashes; there are 65,536 at most.
    """

    folder: str
    bits: int
    written: frozenset[int] = frozenset()

    def write(self, block: int, values: np.ndarray, numbers: np.ndarray) -> None:
        """Writes a block; files appear only when complete, so a repeated task does no harm."""
        quotients = (values >> np.uint64(REMAINDER_BITS)).astype(np.int64)
        starts = np.searchsorted(quotients, np.arange((1 << QUOTIENT_BITS) + 1)).astype(np.uint32)
        for name, array in (("starts", starts), ("remainders", values.astype(np.uint32)), ("numbers", numbers)):
            unfinished = f"{self.folder}/.{block}-{name}-{os.getpid()}-{os.urandom(4).hex()}"
            with open(unfinished, "wb") as file:
                np.save(file, array)
            os.replace(unfinished, f"{self.folder}/{block}-{name}.npy")

    def find(self, hashes: np.ndarray, width: int) -> np.ndarray:
        """The numbers of sorted 64-bit ``hashes``; zeros for those that are not stored.

        A block that was written and is gone is an error.
        """
        values = shortened(hashes, self.bits)
        out = np.zeros((len(values), width))
        of = values >> np.uint64(QUOTIENT_BITS + REMAINDER_BITS)
        edges = np.flatnonzero(np.r_[True, of[1:] != of[:-1], True]) if len(of) else np.zeros(1, int)
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
            if int(of[a]) not in self.written:
                continue
            starts, remainders, numbers = _mapped(self.folder, int(of[a]))
            quotients = (values[a:b] >> np.uint64(REMAINDER_BITS)).astype(np.int64) & ((1 << QUOTIENT_BITS) - 1)
            wanted = values[a:b].astype(np.uint32)
            low, end = starts[quotients].astype(np.int64), starts[quotients + 1].astype(np.int64)
            high = end.copy()
            while (searching := np.flatnonzero(low < high)).size:  # a binary search in the run of each quotient
                middle = (low[searching] + high[searching]) >> 1
                less = remainders[middle] < wanted[searching]
                low[searching[less]] = middle[less] + 1
                high[searching[~less]] = middle[~less]
            hit = np.flatnonzero(low < end)
            hit = hit[remainders[low[hit]] == wanted[hit]]
            out[a + hit] = numbers[low[hit]]
        return out


@lru_cache(maxsize=4096)
def _mapped(folder: str, block: int) -> list[np.ndarray]:
    return [np.load(f"{folder}/{block}-{name}.npy", mmap_mode="r") for name in ("starts", "remainders", "numbers")]


@dataclass(frozen=True)
class Discounts:
    """What is taken from counts of 1, 2 and more, for unseen words to share."""

    once: float
    twice: float
    often: float

    @classmethod
    def of(cls, n1: float, n2: float, n3: float, n4: float) -> Discounts:
        """From how many entries are counted 1, 2, 3 and 4 times; fixed values if one of these is missing."""
        if not (n1 and n2 and n3 and n4):
            return cls(0.5, 0.75, 0.9)
        y = n1 / (n1 + 2 * n2)
        raw = 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3
        return cls(*(min(max(d, 0.05), k - 0.05) for k, d in enumerate(raw, 1)))

    def take(self, counts: np.ndarray) -> np.ndarray:
        """The counts less their discount."""
        return np.maximum(counts - np.select([counts < 0.5, counts < 1.5, counts < 2.5], [0, self.once, self.twice], self.often), 0)


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The tokens of all texts, the token before each, and where each text starts."""
    words, bounds = word_hashes(texts)
    row = np.insert(words, bounds[1:], _END)
    starts = bounds[:-1] + np.arange(len(bounds) - 1)
    before = np.r_[_BEGIN, row[:-1]]
    before[starts] = _BEGIN
    return row, before, starts


def _pairs(before: np.ndarray, row: np.ndarray) -> np.ndarray:
    return mix(before * np.uint64(0x9E3779B97F4A7C15) + row)


def _parts(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Cuts a batch into ranges of texts with about as many tokens as are looked up at once."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False) // 5 + 1)
    begin = 0
    while begin < len(sizes):
        before = sizes[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(sizes, before + _AT_ONCE, "right")))
        yield begin, end
        begin = end


def _count_pairs(bits: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                row, before, _ = tokens(batch.column(0))
                pairs, counts = np.unique(shortened(_pairs(before, row), bits), return_counts=True)
                yield pa.RecordBatch.from_pylist(list(blocks(pairs, counts.astype(np.uint32))), schema=ARROW_BLOCK)

    return count


def _count_words(pairs: HashTable, bits: int):
    """Sums what a word needs, each pair of words weighing one over its count."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for a, b in _parts(batch.column(0)):
                row, before, starts = tokens(batch.column(0).slice(a, b - a))
                keys, which = np.unique(_pairs(before, row), return_inverse=True)
                counts = pairs.find(keys, 1)[:, 0][which]
                share = 1 / np.maximum(counts, 1)
                words, which = np.unique(np.r_[row, before], return_inverse=True)
                own, next_to = which[: len(row)], which[len(row) :]
                sums = np.zeros((len(words), 5), np.float32)
                sums[:, TOKENS] = np.bincount(own, minlength=len(words))
                sums[:, BEFORE] = np.bincount(own, share, minlength=len(words))
                for column, chosen in ((ONCE, counts == 1), (TWICE, counts == 2), (OFTEN, counts > 2)):
                    sums[:, column] = np.bincount(next_to[chosen], share[chosen], minlength=len(words))
                sums[np.searchsorted(words, _BEGIN), TOKENS] = len(starts)  # as often as a text begins
                found.append((words, sums))
            if found:
                words = np.concatenate([w for w, _ in found])
                order = np.argsort(words, kind="stable")
                values = shortened(words[order], bits)
                first = np.flatnonzero(np.r_[True, values[1:] != values[:-1]])
                sums = np.add.reduceat(np.concatenate([s for _, s in found])[order], first, axis=0)
                yield pa.RecordBatch.from_pylist(list(blocks(values[first], sums)), schema=ARROW_BLOCK)

    return count


def _write(table: HashTable, dtype: np.dtype, width: int, of: int):
    """Merges a block, writes it, and tells how many entries column ``of`` counts 1 to 4 times."""

    def write(rows: pa.Table) -> pa.Table:
        values, sums = merged(rows, dtype, width)
        kept = sums.astype(np.float64 if width > 1 else np.uint8 if sums.max() < 256 else np.int64)
        if width > 1:
            kept[:, BEFORE:] = np.rint(kept[:, BEFORE:])
            kept = kept.astype(np.float32) if kept.max() < 1 << 24 else kept
        table.write(rows["block"][0].as_py(), values, kept)
        times = np.rint(sums[:, of])
        summary = [len(values), int(sums[:, 0].sum()), float(times.sum()), *(int((times == k).sum()) for k in range(1, 5))]
        row = {name.split()[0]: [x] for name, x in zip(_SUMMARY.split(", "), summary, strict=True)}
        return pa.table(row | {"block": [rows["block"][0].as_py()]})

    return write


@dataclass(frozen=True)
class LanguageModel:
    """The two tables of a trained model, and its totals."""

    pairs: HashTable
    words: HashTable
    pair_discounts: Discounts
    word_discounts: Discounts
    train_tokens: int
    vocabulary: int
    distinct_pairs: float
    unseen: float

    def score(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """For each text: its tokens, those known, and its log10 probability by single words and by the model."""
        row, before, starts = tokens(texts)
        if not len(starts):
            return {"n_tokens": starts, "n_known": starts, "base_score": np.zeros(0), "score": np.zeros(0)}
        keys, which = np.unique(_pairs(before, row), return_inverse=True)
        pair = self.pair_discounts.take(self.pairs.find(keys, 1)[:, 0])[which]
        words, which = np.unique(np.r_[row, before], return_inverse=True)
        stats = self.words.find(words, 5)
        own, context = which[: len(row)], which[len(row) :]
        count = stats[own, TOKENS]
        alone = self.word_discounts.take(stats[:, BEFORE]) / max(self.distinct_pairs, 1)
        alone += self.unseen / (self.vocabulary + 1)
        d = self.pair_discounts
        left = stats[:, ONCE] * d.once + stats[:, TWICE] * d.twice + stats[:, OFTEN] * d.often
        total = stats[:, TOKENS]
        left = np.where(total > 0, left / np.maximum(total, 1), 1.0)
        chance = pair / np.maximum(total, 1)[context] + left[context] * alone[own]
        base = (count + 0.1) / (self.train_tokens + 0.1 * (self.vocabulary + 1))
        return {
            "n_tokens": np.diff(np.r_[starts, len(row)]),
            "n_known": np.add.reduceat((count > 0).astype(np.int64), starts),
            "base_score": np.add.reduceat(np.log10(base), starts),
            "score": np.add.reduceat(np.log10(chance), starts),
        }


def _written(counted: DataFrame, table: HashTable, dtype: np.dtype, width: int, of: int) -> tuple[list, HashTable]:
    """Writes all blocks of a table; returns the sums of their summaries, and the table with its blocks."""
    summaries = counted.groupBy("block").applyInArrow(_write(table, dtype, width, of), f"{_SUMMARY}, block long")
    totals = [F.sum(name.split()[0]) for name in _SUMMARY.split(", ")]
    *sums, written = summaries.agg(*totals, F.collect_set("block")).first()
    return [x or 0 for x in sums], replace(table, written=frozenset(written))


def train_language_model(texts: DataFrame, folder: str) -> LanguageModel:
    """Counts all words and pairs of words of the first column of ``texts``, and stores them in ``folder``.

    The folder must be new, and mounted under the same path on all machines.
    Null texts count as empty; every text ends with one end token.
    """
    size = texts.agg(F.sum(F.coalesce(F.length(texts.columns[0]), F.lit(0)) / 5 + 1)).first()[0] or 0
    bits = block_bits(int(size))
    pairs, words = HashTable(f"{folder}/pairs", bits), HashTable(f"{folder}/words", max(0, bits - 3))
    for table in (pairs, words):
        os.makedirs(table.folder)
    counted = texts.mapInArrow(_count_pairs(pairs.bits), BLOCK_SCHEMA)
    of_pairs, pairs = _written(counted, pairs, np.dtype(np.uint32), 1, 0)
    counted = texts.mapInArrow(_count_words(pairs, words.bits), BLOCK_SCHEMA)
    (entries, _, distinct, *of_words), words = _written(counted, words, np.dtype(np.float32), 5, BEFORE)
    discounts = Discounts.of(*of_words)
    n1, n2 = of_words[:2]
    vocabulary = max(0, entries - 1)  # without what stands before the first word
    freed = discounts.once * n1 + discounts.twice * n2 + discounts.often * (vocabulary - n1 - n2)
    return LanguageModel(
        pairs, words, Discounts.of(*of_pairs[3:]), discounts, of_pairs[1], vocabulary, distinct,
        freed / distinct if distinct else 1.0,
    )


def score_texts(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, n_tokens, n_known, base_score, score) of every whole text.

    Scores are log10 probabilities: ``base_score`` from single words with 0.1
    added to each count, ``score`` from the model. Null and empty texts have
    one token, their end. Perplexity is 10 ** (-score / n_tokens).
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in _parts(batch.column(1)):
                scores = model.score(batch.column(1).slice(a, b - a))
                columns = [batch.column(0).slice(a, b - a), *map(pa.array, scores.values())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", *scores])

    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double"
    return documents.select("doc_id", "text").mapInArrow(score, schema)


def language_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trains on all documents but those of fold 0, and scores all of them."""
    folder = local_path(fresh_dir(spark, "llm", "language-model"))
    if folder is None:
        raise ValueError("workers map the model into memory: spark.checkpoint.dir must be a mounted folder")
    documents = read(spark, tables_dir, "documents")
    model = train_language_model(documents.where(fold("doc_id", FOLDS) != 0).select("text"), folder)
    scored = score_texts(documents, model)
    return scored.select(
        "doc_id",
        (fold("doc_id", FOLDS) == 0).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )
