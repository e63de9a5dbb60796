"""Hashes of all words of a batch of texts, computed on whole byte buffers.

A word's hash is a polynomial over its bytes modulo 2**64, each byte mapped
to a random 64-bit value first, so that prefix sums over a buffer give the
hashes of all its words without a loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from zstandard import ZstdCompressor, ZstdDecompressor

SPACES = bytes([9, 10, 11, 12, 13, 32])
#: Every ASCII byte that is not a letter; bytes of non-ASCII characters count as letters.
NOT_LETTERS = bytes(b for b in range(128) if not chr(b).isalpha())

#: Bytes of text that are worked on together, unless one text is longer.
PORTION_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_BLOCK_BYTES = 1 << 18


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all others (in place)."""
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


_EXACT_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_BYTE_VALUES = _EXACT_VALUES.copy()
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]  # A-Z count as a-z


@lru_cache(maxsize=4)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The base's powers 0 to n - 1, and their inverses, modulo 2**64."""
    inverse = pow(_BASE, -1, 1 << 64)
    out = []
    for factor in (_BASE, inverse):
        powers = np.full(n, factor, np.uint64)
        powers[0] = 1
        out.append(np.multiply.accumulate(powers))
    return out[0], out[1]


class RunningHashes:
    """Hashes of any run of 64-bit values, from two sums each (Karp and Rabin).

    Equal runs have equal hashes; others hardly ever do, and must be compared
    where it matters.
    """

    def __init__(self, values: np.ndarray):
        n = len(values)
        powers, self.inverses = _powers(1 << n.bit_length())
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(mix(values.astype(np.uint64) + np.uint64(1)) * powers[:n], out=self.sums[1:])

    def at(self, starts: np.ndarray, length: int | np.ndarray) -> np.ndarray:
        return (self.sums[starts + length] - self.sums[starts]) * self.inverses[starts]


def cut_bytes(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The bytes of ``values`` from each of the ``bounds`` to the next, without a copy."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    return pa.BinaryArray.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(values)])


def portions(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices whose texts (the second column) have at most ``PORTION_BYTES``; longer texts stand alone."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    begin = 0
    while begin < len(sizes):
        before = sizes[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(sizes, before + PORTION_BYTES, "right")))
        yield batch.slice(begin, end - begin)
        begin = end


def packed_values(values: np.ndarray) -> bytes:
    """The values of an array, compressed."""
    return ZstdCompressor(1).compress(np.ascontiguousarray(values))


def unpacked_values(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(ZstdDecompressor().decompress(data), kind)


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts and ends."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, exact: bool = True) -> np.ndarray:
    """Hashes of spans of bytes that follow each other; A-Z count as a-z unless ``exact``."""
    values = _EXACT_VALUES if exact else _BYTE_VALUES
    hashes = np.empty(len(starts), np.uint64)
    begin = 0
    while begin < len(starts):
        end = max(begin + 1, int(np.searchsorted(ends, starts[begin] + _BLOCK_BYTES, "right")))
        low, high = starts[begin], ends[end - 1]
        powers, inverses = _powers(max(_BLOCK_BYTES, 1 << int(high - low - 1).bit_length()))
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(values[data[low:high]] * powers[: high - low], out=sums[1:])
        a, b = starts[begin:end] - low, ends[begin:end] - low
        hashes[begin:end] = (sums[b] - sums[a]) * inverses[a]
        begin = end
    return mix(hashes)


def word_hashes(texts: pa.Array | pa.ChunkedArray, separators: bytes = SPACES) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words start and end.

    ``hashes[bounds[i]:bounds[i + 1]]`` belongs to text i. Words are the runs
    of bytes between ``separators``; A-Z count as a-z. A null text has none.
    """
    data, text_bounds = text_bytes(texts)
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    inside = inside[data]
    if not inside.any():
        return np.zeros(0, np.uint64), np.zeros(len(text_bounds), np.int64)
    edges = text_bounds[(text_bounds > 0) & (text_bounds < len(data))]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    first[edges] |= inside[edges]
    last[:-1] &= ~inside[1:]
    last[edges - 1] |= inside[edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return span_hashes(data, starts, ends, exact=False), np.searchsorted(starts, text_bounds)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` consecutive words (none if there are fewer)."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out *= np.uint64(_BASE)
        out += words[i : i + n]
    return mix(out)
