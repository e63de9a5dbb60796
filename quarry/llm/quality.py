"""Text quality from compression: does a text compress better with good or bad examples?

Two zstandard dictionaries are built, one from good and one from bad text. A
text is cut into blocks, each compressed on its own with either dictionary.
The difference of the compressed sizes, divided by the size of the text,
says which examples it resembles; a logistic curve turns it into a
probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.corpus import fold, read, sample_texts, spread_pieces
from quarry.llm.words import text_bytes

BLOCK_BYTES = 2048
DICTIONARY_BYTES = 32_768
LEVEL = 3
FOLDS = 5
THRESHOLD = 0.3


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries of good and bad text, and the logistic curve over their difference."""

    good: bytes
    bad: bytes
    slope: float
    intercept: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The probability that each text is good; a text without bytes gets the curve's middle."""
        difference = size_differences(self.good, self.bad, texts)
        return 1 / (1 + np.exp(-np.clip(self.slope * difference + self.intercept, -500, 500)))


def size_differences(good: bytes, bad: bytes, texts: pa.Array) -> np.ndarray:
    """(size with the bad dictionary - size with the good one) / bytes of the text."""
    data, bounds = text_bytes(texts)
    view = memoryview(data)
    sizes = []
    for dictionary in (good, bad):
        compressor = _compressor(dictionary)
        sizes.append(
            [
                sum(len(compressor.compress(view[i : min(i + BLOCK_BYTES, b)])) for i in range(a, b, BLOCK_BYTES))
                for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)
            ]
        )
    return (np.array(sizes[1], float) - np.array(sizes[0], float)) / np.maximum(1, np.diff(bounds))


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(
        dict_data=data, level=LEVEL, write_checksum=False, write_content_size=False, write_dict_id=False
    )


def _dictionary(texts: list[str]) -> bytes:
    blocks = [t.encode()[i : i + BLOCK_BYTES] for t in texts for i in range(0, len(t.encode()), BLOCK_BYTES)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, blocks).as_bytes()
    except zstandard.ZstdError:  # too few samples to select from: their last bytes serve as they are
        return b"".join(blocks)[-DICTIONARY_BYTES:] or b" " * 8


def fit_quality(texts: list[str], labels: list[int]) -> QualityModel:
    """Builds the dictionaries from every other example, and the curve from the rest."""
    good, bad = (_dictionary([t for t, y in zip(texts[::2], labels[::2], strict=True) if y == k]) for k in (1, 0))
    x = size_differences(good, bad, pa.array(texts[1::2], pa.string()))
    y = np.array(labels[1::2], float)
    scale = float(x.std()) or 1.0
    design = np.stack([x / scale, np.ones_like(x)], axis=1)
    weights = np.zeros(2)
    for _ in range(50):  # Newton steps of a logistic regression, held back by a small penalty
        p = 1 / (1 + np.exp(-design @ weights))
        hessian = design.T @ (design * (p * (1 - p))[:, None]) + 0.1 * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (y - p) - 0.1 * weights)
        weights += np.clip(step, -2, 2)
    return QualityModel(good, bad, float(weights[0] / scale), float(weights[1]))


def learn_quality(documents: DataFrame, labels: DataFrame, rows: int = 3000, chars: int = 16_384) -> QualityModel:
    """Fits on at most ``rows`` good and ``rows`` bad labelled documents.

    Of texts longer than ``chars``, pieces from all over are learnt from.

    Documents of fold 0 are never learnt from. Rows without a label are
    ignored. Both classes then weigh in the curve as often as they occur
    among the labelled documents. Without texts of both kinds every text gets
    the same score: 0.5, or 0.27 if all labelled ones are bad.
    """
    known = labels.where(fold("doc_id", FOLDS) != 0).where("quality IN (0, 1)").select("doc_id", "quality").distinct()
    picked = sample_texts(documents, known, rows, spread_pieces(chars), by="quality")
    share = {r["quality"]: r["count"] for r in known.groupBy("quality").count().collect()}
    if len({r.quality for r in picked}) < 2:  # nothing to compare with: all texts get the same score
        return QualityModel(b" " * 8, b" " * 8, 0.0, 0.0 if 1 in share or not share else -1.0)
    picked.sort(key=lambda r: (hash((r.doc_id, 7)), r.doc_id))
    model = fit_quality([r.text for r in picked], [r.quality for r in picked])
    sampled = [sum(r.quality == k for r in picked) for k in (0, 1)]
    prior = np.log(share[1] / share[0]) - np.log(max(1, sampled[1]) / max(1, sampled[0]))
    return QualityModel(model.good, model.bad, model.slope, float(model.intercept + prior))


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``documents`` with a column ``quality_score`` (0 to 1) for every whole text.

    An existing column of that name is replaced. Null and empty texts get the
    score of a text that resembles neither side.
    """
    documents = documents.drop("quality_score")
    column = next((c for c in documents.columns if c.lower() == "text"), "text")
    shared = documents.sparkSession.sparkContext.broadcast(model)  # two dictionaries of fixed size

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = shared.value.scores(batch.column(batch.schema.get_field_index(column)))
            yield batch.append_column("quality_score", pa.array(scores, pa.float64()))

    return documents.mapInArrow(score, T.StructType([*documents.schema.fields, T.StructField("quality_score", T.DoubleType())]))


def quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document: doc_id, held_out, score, predicted (1 from a score of 0.3 on)."""
    documents = read(spark, tables_dir, "documents").select("doc_id", "text")
    model = learn_quality(documents, read(spark, tables_dir, "labels"))
    return score_quality(documents, model).select(
        "doc_id",
        (fold("doc_id", FOLDS) == 0).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= THRESHOLD).cast("int").alias("predicted"),
    )
