"""Alignment of the tokens that two tokenizers make of the same texts.

Both tokenizers read a space and the text. Sorted merges of the places where
tokens start tell for each token which one of the other side covers its first
byte; both directions together give all pairs of tokens that overlap. Places
where tokens of both sides end cut them into groups.

How many documents hold a pair of ids is counted over the whole corpus: the
documents are dealt into portions, each portion sends its different pairs to
blocks of the pair's hash, and gets their counts back from there.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.corpus import read, stored
from quarry.llm.encoding import PIECE_SPACE, SentencePieceEncoder, WordEncoder, tokenizer_file
from quarry.llm.words import mix, packed_values, portions, text_bytes, unpacked_values

#: Bytes of text whose pairs are counted together.
SHARE_BYTES = 1 << 23
#: Bytes of text for each block of pairs.
BLOCK_BYTES = 1 << 25

_DOC = pa.struct(
    [("doc_id", pa.int64())] + [(c, pa.int64()) for c in ("n_a", "n_b", "n_groups", "n_links")] + [("groups_sha256", pa.string())]
)
#: A portion (``block`` is null) has its documents, and of each which pairs they hold and how often;
#: what it sends to a block are pairs and the number of its documents with each.
_SENT = pa.schema(
    [("portion", pa.int64()), ("block", pa.int32()), ("docs", pa.list_(_DOC))]
    + [(c, pa.binary()) for c in ("steps", "times", "pairs", "holders")]
)
_SENT_SCHEMA = (
    "portion long, block int, docs array<struct<doc_id: long, n_a: long, n_b: long, n_groups: long, n_links: long,"
    " groups_sha256: string>>, steps binary, times binary, pairs binary, holders binary"
)
_RESULT = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long"
)


def byte_characters() -> dict[str, int]:
    """The byte that each character stands for in the entries of a byte-level vocabulary.

    Printable bytes of Latin-1 stand for themselves; the others follow from U+0100 on.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


def _piece_bytes(piece: str) -> bytes:
    byte = re.fullmatch("<0x([0-9A-F]{2})>", piece)
    return bytes([int(byte[1], 16)]) if byte else piece.replace(PIECE_SPACE, " ").encode()


class Vocabulary:
    """A tokenizer with the bytes of each of its tokens."""

    def __init__(self, encoder: WordEncoder, tokens: list[bytes]):
        self.encoder, self.size = encoder, len(tokens)
        self.data = np.frombuffer(b"".join(tokens), np.uint8)
        self.lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.starts = np.cumsum(self.lengths) - self.lengths

    def tokens(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, which begin with a space, and where those of each text start and end."""
        found = self.encoder.encode(texts)
        return found.ids, np.r_[0, np.cumsum(found.lengths)][found.bounds]

    def spelled(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of all tokens in a row."""
        sizes = self.lengths[ids]
        at = np.arange(int(sizes.sum()))
        at += np.repeat(self.starts[ids] - (np.cumsum(sizes) - sizes), sizes)
        return self.data[at]


@lru_cache(maxsize=1)
def vocabularies(byte_level: str, pieces: str) -> tuple[Vocabulary, Vocabulary]:
    """This worker's tokenizers: a byte-level one of ``tokenizers``, and one of ``sentencepiece``."""
    a, b, characters = WordEncoder(byte_level), SentencePieceEncoder(pieces), byte_characters()
    entries = [a.tokenizer.id_to_token(i) or "" for i in range(a.tokenizer.get_vocab_size())]
    own = [bytes(characters[c] for c in x) if all(c in characters for c in x) else x.encode() for x in entries]
    other = [_piece_bytes(b.tokenizer.id_to_piece(i)) for i in range(b.tokenizer.get_piece_size())]
    return Vocabulary(a, own), Vocabulary(b, other)


@dataclass(frozen=True)
class Alignment:
    """Tokens of some texts by two tokenizers, laid end to end.

    ``a`` and ``b`` are the ids, ``a_text`` and ``b_text`` the number of each
    token's text, ``a_group`` and ``b_group`` that of its group, counted over
    all texts. ``links`` are the pairs of places in ``a`` and ``b`` that overlap.
    """

    a: np.ndarray
    b: np.ndarray
    a_text: np.ndarray
    b_text: np.ndarray
    a_group: np.ndarray
    b_group: np.ndarray
    links: tuple[np.ndarray, np.ndarray]


def _spelled_right(vocabulary: Vocabulary, ids: np.ndarray, bounds: np.ndarray, data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Of each text, whether its tokens spell it."""
    total = np.r_[0, np.cumsum(vocabulary.lengths[ids])][bounds]
    right = np.diff(total) == np.diff(ends)
    if right.all():
        wrong = np.flatnonzero(vocabulary.spelled(ids) != data)
        right[np.searchsorted(ends, wrong, "right") - 1] = False
        return right
    for i in np.flatnonzero(right):
        right[i] = np.array_equal(vocabulary.spelled(ids[bounds[i] : bounds[i + 1]]), data[ends[i] : ends[i + 1]])
    return right


def align(texts: pa.Array, first: Vocabulary, second: Vocabulary) -> Alignment:
    """Aligns the tokens of texts; null and empty ones have none, nor has a text that its tokens don't spell."""
    spaced = pc.binary_join_element_wise("", pc.fill_null(texts, ""), " ")
    data, ends = text_bytes(spaced)
    sides = [(v, *v.tokens(spaced)) for v in (first, second)]
    right = np.logical_and(*(_spelled_right(v, ids, bounds, data, ends) for v, ids, bounds in sides))
    right &= np.diff(ends) > 1
    frames = []
    for v, ids, bounds in sides:
        text = np.repeat(np.arange(len(right)), np.diff(bounds))
        if not right.all():
            ids, text = ids[right[text]], text[right[text]]
        sizes = v.lengths[ids]
        stops = np.cumsum(sizes)
        frames.append((ids, text, stops, pd.DataFrame({"document": text, "start": stops - sizes, "token": np.arange(len(ids))})))
    (a, a_text, a_stops, a_frame), (b, b_text, b_stops, b_frame) = frames
    # starts are counted over all texts, so both frames are in order
    covering = pd.merge_asof(a_frame, b_frame, on="start", by="document", suffixes=("", "_other"))
    covered = pd.merge_asof(b_frame, a_frame, on="start", by="document", suffixes=("", "_other"))
    inner = b_frame["start"].to_numpy() != a_frame["start"].to_numpy()[covered["token_other"]] if len(b) else np.zeros(0, bool)
    links = (
        np.r_[covering["token"].to_numpy(), covered["token_other"].to_numpy()[inner]].astype(np.int64),
        np.r_[covering["token_other"].to_numpy(), covered["token"].to_numpy()[inner]].astype(np.int64),
    )
    both = np.zeros(int(a_stops[-1]) + 1 if len(a) else 1, np.int8)
    both[a_stops] += 1
    both[b_stops] += 1
    cuts = np.cumsum(both == 2) if len(a) else np.zeros(1, np.int64)
    return Alignment(a, b, a_text, b_text, cuts[a_stops - 1], cuts[b_stops - 1], links)


@lru_cache(maxsize=1)
def _numbers(count: int) -> pa.Array:
    """Each id in decimal with a comma, a bar and a semicolon after it."""
    return pa.array([f"{i}{mark}" for i in range(count) for mark in ",|;"])


def group_texts(found: Alignment, texts: int, ids: int) -> tuple[memoryview, np.ndarray]:
    """The groups of all texts, like ``a1,a2|b1;a3|b2``, and where each text's starts and ends.

    A semicolon follows the last group of a text too. ``ids`` is above all ids.
    """
    if not len(found.a):
        return memoryview(b""), np.zeros(texts + 1, np.int64)
    groups = int(found.a_group[-1]) + 1
    a_sizes, b_sizes = np.bincount(found.a_group, minlength=groups), np.bincount(found.b_group, minlength=groups)
    a_before, b_before = np.cumsum(a_sizes), np.cumsum(b_sizes)
    out = np.empty(len(found.a) + len(found.b), np.int64)
    out[np.arange(len(found.a)) + (b_before - b_sizes)[found.a_group]] = found.a * np.int64(3)
    out[np.arange(len(found.b)) + a_before[found.b_group]] = found.b * np.int64(3)
    out[a_before + b_before - b_sizes - 1] += 1
    out[a_before + b_before - 1] += 2
    shown = _numbers(ids).take(pa.array(out))
    counts = np.bincount(found.a_text, minlength=texts) + np.bincount(found.b_text, minlength=texts)
    places = np.frombuffer(shown.buffers()[1], np.int32)[: len(out) + 1]
    return memoryview(shown.buffers()[2]), places[np.r_[0, np.cumsum(counts)]].astype(np.int64)


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different values of a sorted array, and how often each occurs."""
    first = np.flatnonzero(np.r_[True, values[1:] != values[:-1]][: len(values)])
    return values[first], np.diff(np.r_[first, len(values)])


class _Portion:
    """Documents aligned so far, and which pairs of ids each holds."""

    def __init__(self, first: Vocabulary, second: Vocabulary, blocks: int):
        self.first, self.second, self.blocks = first, second, blocks
        self.docs, self.keys, self.times, self.bytes, self.count = [], [], [], 0, 0

    def add(self, doc_ids: pa.Array, texts: pa.Array) -> None:
        n, base = len(texts), self.first.size * self.second.size
        found = align(texts, self.first, self.second)
        text, bounds = group_texts(found, n, max(self.first.size, self.second.size))
        digests = [hashlib.sha256(text[a : b - 1]).hexdigest() if b > a else "" for a, b in zip(bounds, bounds[1:], strict=False)]
        opens = np.flatnonzero(np.diff(found.a_group, prepend=-1))
        of = found.a_text[found.links[0]]
        numbers = (found.a_text, found.b_text, found.a_text[opens], of)
        counts = [pa.array(np.bincount(x, minlength=n)) for x in numbers]
        self.docs.append(pa.StructArray.from_arrays([doc_ids, *counts, pa.array(digests, pa.string())], fields=list(_DOC)))
        keys = found.a[found.links[0]].astype(np.int64) * self.second.size + found.b[found.links[1]]
        keys += (of + self.count) * base
        keys.sort()
        keys, times = _runs(keys)
        self.keys.append(keys)
        self.times.append(times.astype(np.uint32))
        self.count += n

    def rows(self, portion: int) -> Iterator[dict]:
        """What is sent to each block, in the order of their numbers, and the portion itself."""
        base = self.first.size * self.second.size
        keys, times = np.concatenate(self.keys), np.concatenate(self.times)
        document, pair = np.divmod(keys, base)
        pairs, holders = _runs(np.sort(pair))
        steps = np.diff(document * len(pairs) + np.searchsorted(pairs, pair), prepend=0)
        block = mix(pairs.astype(np.uint64) + np.uint64(1)) % np.uint64(self.blocks)
        order = np.argsort(block, kind="stable")
        numbers, sizes = _runs(block[order])
        for number, part in zip(numbers.tolist(), np.split(order, np.cumsum(sizes)[:-1]), strict=True):
            sent = {"pairs": packed_values(np.diff(pairs[part], prepend=0)), "holders": packed_values(holders[part])}
            yield {"portion": portion, "block": number} | sent
        docs = pa.concat_arrays(self.docs).to_pylist()
        yield {"portion": portion, "docs": docs, "steps": packed_values(steps), "times": packed_values(times)}


def _aligned(byte_level: str, pieces: str, blocks: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides, number = vocabularies(byte_level, pieces), TaskContext.get().partitionId() << 32
        portion = _Portion(*sides, blocks)
        for part in (part for batch in batches for part in portions(batch)):
            portion.add(part.column(0), part.column(1))
            portion.bytes += pc.sum(pc.binary_length(part.column(1))).as_py() or 0
            if portion.bytes >= SHARE_BYTES:
                yield pa.RecordBatch.from_pylist(list(portion.rows(number)), schema=_SENT)
                portion, number = _Portion(*sides, blocks), number + 1
        if portion.count:
            yield pa.RecordBatch.from_pylist(list(portion.rows(number)), schema=_SENT)

    return run


def _counted(second_size: int):
    """Adds up the documents of each pair of a block; each portion gets the counts of what it sent.

    One more row, without a portion, has the highest count of each id of the first side.
    """

    def count(sent: pa.Table) -> pa.Table:
        pairs = [np.cumsum(unpacked_values(x, np.int64)) for x in sent["pairs"].to_pylist()]
        holders = np.concatenate([unpacked_values(x, np.int64) for x in sent["holders"].to_pylist()])
        together = np.concatenate(pairs)
        order = np.argsort(together)
        known, times = _runs(together[order])
        counts = np.add.reduceat(holders[order], np.cumsum(times) - times)
        ids, own = _runs(known // second_size)
        highest = np.maximum.reduceat(counts, np.cumsum(own) - own)
        empty = [None] * len(pairs)
        return pa.table(
            {
                "portion": pa.array([*sent["portion"].to_pylist(), None], pa.int64()),
                "pairs": pa.array([*sent["pairs"].to_pylist(), None], pa.binary()),
                "counts": pa.array([*(packed_values(counts[np.searchsorted(known, x)]) for x in pairs), None], pa.binary()),
                "ids": pa.array([*empty, ids], pa.list_(pa.int64())),
                "highest": pa.array([*empty, highest], pa.list_(pa.int64())),
            }
        )

    return count


def _summed(highest: np.ndarray, second_size: int):
    """The documents of a portion with the sums over their links."""

    def add(portion: pa.Table, answers: pa.Table) -> pa.Table:
        (row,) = portion.to_pylist()
        none = np.zeros(0, np.int64)
        pairs = np.concatenate([none, *(np.cumsum(unpacked_values(x, np.int64)) for x in answers["pairs"].to_pylist())])
        counts = np.concatenate([none, *(unpacked_values(x, np.int64) for x in answers["counts"].to_pylist())])
        order = np.argsort(pairs)
        counts, best = counts[order], (counts == highest[pairs // second_size])[order]
        document, place = np.divmod(np.cumsum(unpacked_values(row["steps"], np.int64)), max(1, len(pairs)))
        times = unpacked_values(row["times"], np.uint32).astype(np.int64)
        owners, held = _runs(document)
        begin = np.cumsum(held) - held
        docs = pa.Table.from_pylist(row["docs"], schema=pa.schema(list(_DOC)))
        for name, values in (("n_best", best), ("count_sum", counts)):
            sums = np.zeros(len(docs), np.int64)
            if len(owners):
                sums[owners] = np.add.reduceat(times * values[place], begin)
            docs = docs.append_column(name, pa.array(sums))
        return docs

    return add


def aligned_tokens(documents: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """One row per document: how the tokens of two tokenizers align in its text.

    ``byte_level`` is a file of ``tokenizers`` with a byte-level vocabulary (A),
    ``pieces`` one of ``sentencepiece`` (B); every worker must be able to read
    both. Special tokens within texts are plain text. Both sides encode a space
    and the text. Texts that are null or empty, and those that the tokens of a
    side don't spell (as a normalising tokenizer changes them), have no tokens:
    all their numbers are 0. Rows that repeat a ``doc_id`` are documents of
    their own; an empty table gives no rows. ``doc_id`` must be an integer;
    other columns are ignored.

    ``n_a`` and ``n_b`` count tokens, ``n_groups`` the groups between places
    where tokens of both sides end, ``n_links`` the pairs of tokens that share
    bytes. A pair of ids counts as often as documents hold it linked:
    ``count_sum`` adds these counts over a document's links, and ``n_best``
    tells how many of its links have the highest count of their A id.
    ``groups_sha256`` is the digest of the groups as :func:`group_texts` gives
    them, empty if there are none.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    sent = stored(texts.mapInArrow(_aligned(byte_level, pieces, 1 + size // BLOCK_BYTES), _SENT_SCHEMA), "aligned")
    second_size = vocabularies(byte_level, pieces)[1].size
    answers = stored(
        sent.where("block IS NOT NULL").select("portion", "block", "pairs", "holders").groupBy("block").applyInArrow(
            _counted(second_size), "portion long, pairs binary, counts binary, ids array<long>, highest array<long>"
        ),
        "pair-counts",
    )
    each = answers.where("portion IS NULL").select(F.explode(F.arrays_zip("ids", "highest")).alias("x"))
    highest = np.zeros(vocabularies(byte_level, pieces)[0].size, np.int64)
    for row in each.groupBy("x.ids").agg(F.max("x.highest").alias("count")).collect():  # one for each id at most
        highest[row.ids] = row["count"]
    portions = sent.where("block IS NULL").select("portion", "docs", "steps", "times").groupBy("portion")
    back = answers.where("portion IS NOT NULL").select("portion", "pairs", "counts").groupBy("portion")
    return portions.cogroup(back).applyInArrow(_summed(highest, second_size), _RESULT)


def token_alignment_job(
    spark: SparkSession, tables_dir: str, byte_level: str | None = None, pieces: str | None = None
) -> DataFrame:
    """Tokens of all documents of a folder by two tokenizers, aligned."""
    files = tokenizer_file(byte_level, "byte_bpe_50k.json"), tokenizer_file(pieces, "piece_bpe_32k.model")
    return aligned_tokens(read(spark, tables_dir, "documents"), *files)
