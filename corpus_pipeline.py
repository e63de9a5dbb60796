"""A corpus made ready for training: filtered, without copies or benchmark texts, packed.

``run`` applies the stages to the ``documents`` of a folder. Each stage gets
what its predecessor kept, written as Parquet and read again, so a lost
executor never costs more than the stage at work. All but the last return the
columns of ``documents``; the last returns pieces of training sequences.

All stages accept null and empty texts, repeated rows, further columns and
empty tables. Rows that share a ``doc_id`` stay or go together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.llm.corpus import read, without
from quarry.llm.decontamination import contaminated
from quarry.llm.encoding import tokenizer_file
from quarry.llm.exact_dedup import exact_duplicates
from quarry.llm.near_dedup import near_duplicates
from quarry.llm.packing import packed
from quarry.llm.quality import THRESHOLD, learn_quality, score_quality
from quarry.session import fresh_dir


def good_quality(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    model = learn_quality(documents, read(spark, tables_dir, "labels"))
    scored = score_quality(documents, model)
    return scored.where(scored.quality_score >= THRESHOLD).select(*(f"`{c}`" for c in documents.columns))


def distinct_texts(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text."""
    return without(documents, exact_duplicates(documents).where("NOT kept"))


def dissimilar_texts(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return without(documents, near_duplicates(documents).where("NOT kept"))


def unseen_benchmarks(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark text."""
    return without(documents, contaminated(documents, read(spark, tables_dir, "benchmark")))


def training_sequences(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """All documents as pieces of sequences of at most 1024 tokens."""
    return packed(documents, tokenizer_file(None, "byte_bpe_50k.json"))


STAGES = [
    ("quality", good_quality),
    ("exact duplicates", distinct_texts),
    ("near duplicates", dissimilar_texts),
    ("benchmark texts", unseen_benchmarks),
    ("packing", training_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder."""
    result = read(spark, tables_dir, "documents")
    for _, stage in STAGES:
        path = fresh_dir(spark, "llm", "pipeline")
        stage(spark, result, tables_dir).write.parquet(path)
        result = spark.read.parquet(path)
    return result
