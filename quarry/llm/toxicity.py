"""Toxicity, learnt from confirmed toxic texts and unlabelled ones.

Non-negative positive-unlabelled learning: no text needs to be known as
clean. The risk on clean text is estimated as the risk on unlabelled text
minus the share that toxic text contributes to it, given by the class prior.
Where a step would push that estimate below zero, it is undone instead of
followed, which keeps the classifier from overfitting its positive examples.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.corpus import different_words, fold, read, sample_texts
from quarry.llm.words import NOT_LETTERS, word_hashes

FOLDS, HELD_OUT = 4, 2
THRESHOLD = 0.3
#: A word becomes a feature if it occurs in so many toxic examples at least,
#: and in so many times the share of unlabelled ones.
LEAST_TEXTS, LEAST_RATIO = 5, 3


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier over which of its ``words`` (sorted hashes) occur in a text."""

    words: np.ndarray
    weights: np.ndarray
    intercept: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The probability that each text is toxic."""
        rows, columns = occurrences(texts, self.words)
        margins = np.bincount(rows, self.weights[columns], minlength=len(texts)) + self.intercept
        return sigmoid(margins)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def occurrences(texts: pa.Array, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (text, word) for each of the sorted ``words`` that a text holds, however often."""
    hashes, bounds = word_hashes(texts, NOT_LETTERS)
    if not len(words) or not len(hashes):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    found = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
    hit = np.flatnonzero(words[found] == hashes)
    rows = np.searchsorted(bounds, hit, "right") - 1
    return np.divmod(np.unique(rows * len(words) + found[hit]), len(words))


def fit_toxicity(
    toxic: list[str], unlabelled: list[str], prior: float, steps: int = 400, rate: float = 0.05, penalty: float = 3e-4
) -> ToxicityModel:
    """Minimises the non-negative risk with Adam steps over all examples at once."""
    texts = [pa.array(t, pa.string()) for t in (toxic, unlabelled)]
    words = np.unique(word_hashes(texts[0], NOT_LETTERS)[0])
    held = [np.bincount(occurrences(t, words)[1], minlength=len(words)) for t in texts]
    ratio = min(LEAST_RATIO, (1 + 1 / prior) / 2)  # 1 / prior is the most that a word can reach
    telling = held[0] / len(toxic) >= ratio * (held[1] + 1) / len(unlabelled)
    words = words[telling & (held[0] >= min(LEAST_TEXTS, 2 + len(toxic) // 20))]
    n = len(words)
    sides = [(*occurrences(t, words), len(t)) for t in texts]
    weights = np.zeros(n + 1)
    weights[n] = np.log(prior / (1 - prior))
    mean, square = np.zeros(n + 1), np.zeros(n + 1)

    def slope(side: int, pull: np.ndarray) -> np.ndarray:
        rows, columns, size = sides[side]
        return np.append(np.bincount(columns, pull[rows], minlength=n), pull.sum()) / size

    for step in range(1, steps + 1):
        p, u = (
            sigmoid(np.bincount(rows, weights[columns], minlength=size) + weights[n]) for rows, columns, size in sides
        )
        clean_risk = -np.log1p(-np.minimum(u, 1 - 1e-12)).mean() + prior * np.log1p(-np.minimum(p, 1 - 1e-12)).mean()
        clean_slope = slope(1, u) - prior * slope(0, p)
        gradient = prior * slope(0, p - 1) + clean_slope if clean_risk >= 0 else -clean_slope
        gradient[:n] += penalty * weights[:n]
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient**2
        weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return ToxicityModel(words, weights[:n], float(weights[n]))


def learn_toxicity(
    documents: DataFrame, labels: DataFrame, prior: float | None = None, rows: int = 4000
) -> ToxicityModel:
    """Fits on all words of at most ``rows`` confirmed toxic and ``rows`` unlabelled documents.

    Documents of fold 2 are left out. ``prior`` is the share of toxic text in
    the corpus; by default the share among the labelled documents. Without any
    toxic example every text gets a score of 0.001.
    """
    known = labels.where(fold("doc_id", FOLDS) != HELD_OUT).where("toxic IN (0, 1)")
    toxic = sample_texts(documents, known.where("toxic = 1").select("doc_id", "toxic"), rows, different_words(), by="toxic")
    if not toxic:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), float(np.log(0.001 / 0.999)))
    anything = documents.where(fold("doc_id", FOLDS) != HELD_OUT).select("doc_id").distinct()
    anything = anything.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows).withColumn("toxic", F.lit(None).cast("int"))
    unlabelled = sample_texts(documents, anything, rows, different_words(), by="toxic")
    if prior is None:
        prior = known.agg(F.avg("toxic")).first()[0]
    return fit_toxicity([r.text for r in toxic], [r.text for r in unlabelled], min(max(prior, 0.001), 0.9))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, toxicity) for every whole text; null and empty texts get the score of a text without known words."""
    shared = documents.sparkSession.sparkContext.broadcast(model)  # bounded by the words of the sample

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(shared.value.scores(batch.column(1)), pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), scores], ["doc_id", "toxicity"])

    schema = T.StructType([documents.schema["doc_id"], T.StructField("toxicity", T.DoubleType())])
    return documents.select("doc_id", "text").mapInArrow(score, schema)


def toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score, predicted (1 from a score of 0.3 on)."""
    documents = read(spark, tables_dir, "documents")
    model = learn_toxicity(documents, read(spark, tables_dir, "labels"))
    return score_toxicity(documents, model).select(
        "doc_id",
        (fold("doc_id", FOLDS) == HELD_OUT).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"),
    )
