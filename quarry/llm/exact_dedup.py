"""Exact duplicates, found through counting quotient filters.

Each partition of the corpus builds its own filter of fingerprints: quotients
with sorted remainders and their counts. The filters merge without loss, since
their sorted remainders interleave. Only documents whose fingerprint is counted
more than once are then compared, byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.corpus import ascii_lower, body, read, stored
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


def _filters(bits: int):
    """The counting quotient filter of a partition, in blocks."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = [b.column(0).to_numpy(zero_copy_only=False).view(np.uint64) for b in batches if b.num_rows]
        if seen:
            values, counts = np.unique(shortened(np.concatenate(seen), bits), return_counts=True)
            yield pa.RecordBatch.from_pylist(list(blocks(values, counts.astype(np.uint32))), schema=ARROW_BLOCK)

    return build


def _repeated(filters: pa.Table) -> pa.Table:
    values, counts = merged(filters, np.dtype(np.uint32))
    block = np.uint64(filters["block"][0].as_py()) << np.uint64(QUOTIENT_BITS + REMAINDER_BITS)
    return pa.table({"value": (values[counts[:, 0] > 1] | block).view(np.int64)})


def repeated_fingerprints(fingerprints: DataFrame, bits: int) -> DataFrame:
    """The shortened fingerprints that occur more than once, from a column of 64-bit ones."""
    filters = fingerprints.mapInArrow(_filters(bits), BLOCK_SCHEMA)
    return filters.groupBy("block").applyInArrow(_repeated, "value long")


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """One row per document: which document stays for its text, and how many share it.

    Texts are equal when they are identical after lower-casing A-Z; a null
    text counts as empty, and empty texts equal each other. The largest
    ``doc_id`` of equal texts stays. Rows that repeat both text and ``doc_id``
    all count in ``group_size`` and are all marked as kept. An empty table
    gives no rows; other columns of ``documents`` are ignored.

    Columns: doc_id, keep_id, group_size, kept, text_sha256.
    """
    content = documents.select("doc_id", ascii_lower(body()).alias("content"))
    digests = stored(
        content.select("doc_id", F.xxhash64("content").alias("fingerprint"), F.sha2("content", 256).alias("text_sha256")),
        "exact-digests",
    )
    bits = block_bits(digests.count())
    repeated = stored(repeated_fingerprints(digests.select("fingerprint"), bits), "exact-repeated")
    value = F.shiftrightunsigned("fingerprint", 64 - bits - QUOTIENT_BITS - REMAINDER_BITS)
    groups = (
        content.withColumn("fingerprint", F.xxhash64("content"))
        .withColumn("value", value)
        .join(repeated, "value", "left_semi")
        .groupBy("content")
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .where("group_size > 1")
        .select(F.sha2("content", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    return digests.join(groups, "text_sha256", "left").select(
        "doc_id",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce("keep_id", "doc_id").eqNullSafe(F.col("doc_id")).alias("kept"),
        "text_sha256",
    )


def exact_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact duplicates among all documents of a folder."""
    return exact_duplicates(read(spark, tables_dir, "documents"))
