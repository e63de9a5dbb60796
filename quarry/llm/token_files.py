"""Token ids in files compressed with a Re-Pair grammar.

A shard holds the ids of consecutive documents. Frequent pairs of neighbours
are replaced by new symbols, again and again; what is stored are the rules,
the number of ids that each rule stands for, and the shortened row. With
these lengths any range of ids can be decoded without what stands before it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.corpus import read
from quarry.llm.encoding import encoder, tokenizer_file
from quarry.llm.words import cut_bytes, portions
from quarry.session import fresh_dir

END_ID = 1
#: A shard is closed once it holds so many ids; a document is never split.
SHARD_IDS = 1 << 20
#: Rounds of replacement, new symbols in all, and how often a pair must occur to get one.
ROUNDS, SYMBOLS, LEAST = 6, 1 << 14, 16
_SLOTS = 1 << 20

SHARD_SCHEMA = (
    "part int, shard int, n_ids long, first_symbol int, rules binary, rule_lengths binary, symbols binary,"
    " doc_ids array<long>, doc_lengths array<long>"
)


@dataclass(frozen=True)
class Grammar:
    """``rules[k]`` are the two symbols that symbol ``first + k`` stands for; ``lengths[k]`` its ids."""

    first: int
    rules: np.ndarray
    lengths: np.ndarray
    symbols: np.ndarray

    def expansions(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of every symbol in a row, where each starts, and how many there are."""
        lengths = np.r_[np.ones(self.first, np.int64), self.lengths]
        starts = np.cumsum(lengths) - lengths
        ids = np.empty(int(lengths.sum()), np.uint32)
        ids[: self.first] = np.arange(self.first)
        for k, (a, b) in enumerate(self.rules.tolist(), self.first):
            at, cut = starts[k], starts[k] + lengths[a]
            ids[at:cut] = ids[starts[a] : starts[a] + lengths[a]]
            ids[cut : at + lengths[k]] = ids[starts[b] : starts[b] + lengths[b]]
        return ids, starts, lengths

    def decode(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """The ids from ``start`` to ``stop``, by default all; only their symbols are expanded."""
        ids, starts, lengths = self.expansions()
        ends = np.cumsum(lengths[self.symbols])
        total = int(ends[-1]) if len(ends) else 0
        stop = total if stop is None else min(stop, total)
        if start >= stop:
            return np.zeros(0, np.uint32)
        a, b = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
        chosen, before = self.symbols[a:b], int(ends[a - 1]) if a else 0
        sizes = lengths[chosen]
        out = ids[np.repeat(starts[chosen] - (np.cumsum(sizes) - sizes), sizes) + np.arange(int(sizes.sum()))]
        return out[start - before : stop - before]


def _slots(pairs: np.ndarray) -> np.ndarray:
    return (pairs * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(44)).astype(np.int64)


def compress(ids: np.ndarray, ends: np.ndarray, first: int) -> Grammar:
    """A grammar for ``ids``, all below ``first``; no rule reaches over the places in ``ends``.

    ``ends`` marks the last id of each document. Each round counts all pairs
    of neighbours, gives the most frequent ones a symbol, and replaces them
    from left to right.
    """
    row, last = ids.astype(np.uint32), np.zeros(len(ids), bool)
    last[ends] = True
    rules, lengths = np.zeros((0, 2), np.uint32), np.zeros(0, np.int64)
    for turn in range(ROUNDS):
        room = (SYMBOLS - len(rules)) // (ROUNDS - turn)
        if len(row) < 2 or not room:
            break
        pairs = row[:-1].astype(np.uint64) << np.uint64(32) | row[1:]
        slots = _slots(pairs)
        slots[last[:-1]] = 0  # slot 0 is given up for pairs that span two documents
        often = np.bincount(slots, minlength=_SLOTS) >= LEAST
        often[0] = False
        at = np.flatnonzero(often[slots])
        if not len(at):
            break
        ordered = np.sort(pairs[at])
        begins = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
        counts = np.diff(np.r_[begins, len(ordered)])
        best = np.argsort(-counts, kind="stable")[:room]
        best = ordered[begins[best[counts[best] >= LEAST]]]
        own = _slots(best)
        only = np.sort(np.unique(own, return_index=True)[1])  # of pairs that share a slot, one waits for the next round
        best, own = best[only], own[only]
        if not len(best):
            break
        chosen_pair, symbol = np.zeros(_SLOTS, np.uint64), np.zeros(_SLOTS, np.uint32)
        chosen_pair[own], symbol[own] = best, first + len(rules) + np.arange(len(best))
        at = at[chosen_pair[slots[at]] == pairs[at]]
        new = symbol[slots[at]]
        opens = np.r_[True, at[1:] != at[:-1] + 1]  # of overlapping pairs, every other one is replaced
        place = np.arange(len(at))
        chosen = (place - np.maximum.accumulate(np.where(opens, place, 0))) % 2 == 0
        at, new = at[chosen], new[chosen]
        added = np.stack([best >> np.uint64(32), best & np.uint64(0xFFFFFFFF)], axis=1).astype(np.uint32)
        known = np.r_[np.ones(first, np.int64), lengths]
        rules, lengths = np.concatenate([rules, added]), np.r_[lengths, known[added].sum(axis=1)]
        row[at] = new
        last[at] = last[at + 1]
        keep = np.ones(len(row), bool)
        keep[at + 1] = False
        row, last = row[keep], last[keep]
    return Grammar(first, rules, lengths, row)


def _row(part: int, shard: int, row: np.ndarray, doc_ids: list, doc_lengths: list, first: int) -> pa.RecordBatch:
    grammar = compress(row, np.cumsum(doc_lengths) - 1, first)
    narrow = np.uint16 if first + len(grammar.rules) <= 1 << 16 else np.uint32
    return pa.RecordBatch.from_pylist(
        [
            {
                "part": part,
                "shard": shard,
                "n_ids": len(row),
                "first_symbol": first,
                "rules": grammar.rules.tobytes(),
                "rule_lengths": grammar.lengths.astype(np.uint32).tobytes(),
                "symbols": grammar.symbols.astype(narrow).tobytes(),
                "doc_ids": doc_ids,
                "doc_lengths": doc_lengths,
            }
        ],
        schema=_ARROW_SHARD,
    )


_ARROW_SHARD = pa.schema(
    [("part", pa.int32()), ("shard", pa.int32()), ("n_ids", pa.int64()), ("first_symbol", pa.int32())]
    + [(c, pa.binary()) for c in ("rules", "rule_lengths", "symbols")]
    + [(c, pa.list_(pa.int64())) for c in ("doc_ids", "doc_lengths")]
)


def read_shard(row: dict) -> Grammar:
    """The grammar of one stored row."""
    rules = np.frombuffer(row["rules"], np.uint32).reshape(-1, 2)
    narrow = np.uint16 if row["first_symbol"] + len(rules) <= 1 << 16 else np.uint32
    lengths = np.frombuffer(row["rule_lengths"], np.uint32).astype(np.int64)
    return Grammar(row["first_symbol"], rules, lengths, np.frombuffer(row["symbols"], narrow))


def _shards(tokenizer: str):
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        part, shard, first = TaskContext.get().partitionId(), 0, encode.tokenizer.get_vocab_size()
        ids, doc_ids, doc_lengths, held = [], [], [], 0
        for portion in (p for batch in batches for p in portions(batch)):
            found, lengths = encode.encode(portion.column(1)).closed(END_ID)
            ids.append(found)
            doc_ids += portion.column(0).to_pylist()
            doc_lengths += lengths.tolist()
            held += len(found)
            if held >= SHARD_IDS:
                yield _row(part, shard, np.concatenate(ids), doc_ids, doc_lengths, first)
                ids, doc_ids, doc_lengths, held, shard = [], [], [], 0, shard + 1
        if doc_ids:
            yield _row(part, shard, np.concatenate(ids), doc_ids, doc_lengths, first)

    return build


def write_token_files(documents: DataFrame, tokenizer: str, path: str) -> None:
    """Writes the ids of all documents, in the order of ``doc_id``, as Parquet files of shards.

    A document is the ids of its text (none if null or empty) and the id 1.
    Rows that repeat a ``doc_id`` are all written. ``doc_id`` must be an
    integer; other columns are ignored. ``path`` must not exist.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(_shards(tokenizer), SHARD_SCHEMA).write.parquet(path)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids = read_shard(row).decode()
            ends = np.cumsum(row["doc_lengths"])
            starts = ends - row["doc_lengths"]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(row["doc_ids"], pa.int64()),
                    pa.array(starts + row["before"]),
                    pa.array(ends - starts),
                    cut_bytes(ids, np.r_[0, ends]),
                ],
                ["doc_id", "start", "n_tokens", "ids"],
            )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of all documents in token files.

    ``start`` counts the ids of all documents before; ``ids`` are unsigned
    32-bit little-endian numbers.
    """
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    sizes = shards.select("part", "shard", "n_ids")
    # one row for each part of the files, then one for each shard of a part
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("part_ids"))
    before_part = F.sum("part_ids").over(Window.orderBy("part")) - F.col("part_ids")
    before_shard = F.sum("n_ids").over(Window.partitionBy("part").orderBy("shard")) - F.col("n_ids")
    before = sizes.withColumn("in_part", before_shard).join(parts.withColumn("of_parts", before_part), "part")
    before = before.select("part", "shard", (F.col("in_part") + F.col("of_parts")).alias("before"))
    return shards.join(before, ["part", "shard"]).mapInArrow(
        _documents, "doc_id long, start long, n_tokens long, ids binary"
    )


def token_files_job(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Writes the token files of all documents, reads them back, and gives each document's place and CRC-32."""
    path = fresh_dir(spark, "llm", "token-files")
    write_token_files(read(spark, tables_dir, "documents"), tokenizer_file(tokenizer, "word_bpe_49k.json"), path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
