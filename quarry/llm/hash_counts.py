"""Sums for very many 64-bit hashes, in blocks that merge without loss.

A hash is cut into a block, a quotient of 16 bits and a remainder of 32. A
block stores, for each quotient in use, its sorted remainders, each with a
row of numbers. Partitions build their own blocks; blocks of the same number
merge because their remainders are sorted, and equal ones add their numbers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

QUOTIENT_BITS, REMAINDER_BITS = 16, 32
#: Hashes that one block is meant to hold.
BLOCK_HASHES = 1 << 20

_COLUMNS = ("quotients", "run_lengths", "remainders", "numbers")
BLOCK_SCHEMA = "block long, " + ", ".join(f"{c} binary" for c in _COLUMNS)
ARROW_BLOCK = pa.schema([("block", pa.int64())] + [(c, pa.binary()) for c in _COLUMNS])


def block_bits(hashes: int) -> int:
    """How many leading bits number the blocks, so that blocks keep their size as data grows."""
    return min(16, max(0, math.ceil(math.log2(max(1, hashes) / BLOCK_HASHES))))


def shortened(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The leading bits of 64-bit hashes that blocks tell apart."""
    return hashes >> np.uint64(64 - bits - QUOTIENT_BITS - REMAINDER_BITS)


def blocks(values: np.ndarray, numbers: np.ndarray) -> Iterator[dict]:
    """Blocks of sorted distinct shortened hashes, with one row of ``numbers`` for each."""
    of = values >> np.uint64(QUOTIENT_BITS + REMAINDER_BITS)
    edges = np.flatnonzero(np.r_[True, of[1:] != of[:-1], True]) if len(of) else np.zeros(1, int)
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
        quotients, runs = np.unique((values[a:b] >> np.uint64(REMAINDER_BITS)).astype(np.uint16), return_counts=True)
        yield {
            "block": int(of[a]),
            "quotients": quotients.tobytes(),
            "run_lengths": runs.astype(np.uint32).tobytes(),
            "remainders": values[a:b].astype(np.uint32).tobytes(),
            "numbers": numbers[a:b].tobytes(),
        }


def merged(rows: pa.Table, dtype: np.dtype, width: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Sorted values (quotient and remainder) of all rows of one block, and the sums of their numbers."""
    values, numbers = [], []
    for row in rows.to_pylist():
        quotients = np.frombuffer(row["quotients"], np.uint16).astype(np.uint64) << np.uint64(REMAINDER_BITS)
        runs = np.frombuffer(row["run_lengths"], np.uint32)
        values.append(np.repeat(quotients, runs) | np.frombuffer(row["remainders"], np.uint32))
        numbers.append(np.frombuffer(row["numbers"], dtype).reshape(-1, width))
    values, numbers = np.concatenate(values), np.concatenate(numbers)
    order = np.argsort(values, kind="stable")  # merges runs that are sorted already
    values = values[order]
    first = np.flatnonzero(np.r_[True, values[1:] != values[:-1]])
    wide = np.float64 if np.issubdtype(dtype, np.floating) else np.int64
    return values[first], np.add.reduceat(numbers[order], first, axis=0, dtype=wide)
