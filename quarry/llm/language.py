"""Language identification with a convolutional network over bytes.

Texts are cut into windows of a fixed length. Filters of several widths slide
over a window's bytes, each filter keeps its largest response, and a softmax
over these responses gives the window's language. A text's languages are the
mean over all its windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.corpus import body, fold, read, sample_texts, spread_pieces
from quarry.llm.words import text_bytes

FOLDS = 5
WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass
class ByteNetwork:
    """``filters[k][j]`` holds the response of each filter of width k to each byte at place j."""

    languages: list[str]
    filters: list[np.ndarray]
    weights: np.ndarray
    bias: np.ndarray

    def responses(self, windows: np.ndarray) -> list[np.ndarray]:
        """Per width, the response of each filter at each place of each window."""
        out = []
        for tables in self.filters:
            places = windows.shape[1] - len(tables) + 1
            total = tables[0].take(windows[:, :places], axis=0)
            for j in range(1, len(tables)):
                total += tables[j].take(windows[:, j : j + places], axis=0)
            out.append(total)
        return out

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        pooled = np.concatenate([np.maximum(r.max(axis=1), 0) for r in self.responses(windows)], axis=1)
        return softmax(pooled @ self.weights + self.bias)


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def cut_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all texts, where each window starts, and the text that it belongs to."""
    data, bounds = text_bytes(texts)
    windows = -(-np.diff(bounds) // WINDOW)
    owner = np.repeat(np.arange(len(windows)), windows)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
    return data, bounds[:-1][owner] + nth * WINDOW, owner


def window_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Windows as rows of lower-case bytes, filled up with zeros after their text's end."""
    places = starts[:, None] + np.arange(WINDOW)
    return np.where(places < ends[:, None], _LOWER[data[np.minimum(places, len(data) - 1)]], 0)


def predict(network: ByteNetwork, texts: pa.Array, batch: int = 128) -> np.ndarray:
    """Probabilities of the languages for each text; equal ones for a text without bytes."""
    data, starts, owner = cut_windows(texts)
    ends = text_bytes(texts)[1][1:][owner]
    total = np.zeros((len(texts), len(network.languages)))
    sizes = np.minimum(WINDOW, ends - starts)
    for i in range(0, len(starts), batch):
        part = slice(i, i + batch)
        p = network.probabilities(window_bytes(data, starts[part], ends[part])) * sizes[part, None]
        first = np.flatnonzero(np.r_[True, owner[part][1:] != owner[part][:-1]])
        total[owner[part][first]] += np.add.reduceat(p, first)
    weight = total.sum(axis=1, keepdims=True)
    return np.where(weight > 0, total / np.maximum(weight, 1e-12), 1 / len(network.languages))


def fit_network(
    texts: list[str], languages: list[str], epochs: int = 6, batch: int = 64, rate: float = 0.01, seed: int = 0
) -> ByteNetwork:
    """Trains on every window of the examples with Adam steps."""
    names = sorted(set(languages))
    random = np.random.default_rng(seed)
    network = ByteNetwork(
        names,
        [random.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS],
        random.normal(0, 0.1, (FILTERS * len(WIDTHS), len(names))).astype(np.float32),
        np.zeros(len(names), np.float32),
    )
    column = pa.array(texts, pa.string())
    data, starts, owner = cut_windows(column)
    ends = text_bytes(column)[1][1:][owner]
    truth = np.array([names.index(x) for x in languages])[owner]
    parameters = [*network.filters, network.weights, network.bias]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
    step = 0
    for _ in range(epochs):
        order = random.permutation(len(starts))
        for i in range(0, len(order), batch):
            step += 1
            chosen = order[i : i + batch]
            windows = window_bytes(data, starts[chosen], ends[chosen])
            responses = network.responses(windows)
            peaks = [r.argmax(axis=1) for r in responses]
            pooled = np.concatenate(
                [np.maximum(np.take_along_axis(r, p[:, None], 1)[:, 0], 0) for r, p in zip(responses, peaks, strict=True)], 1
            )
            error = softmax(pooled @ network.weights + network.bias)
            error[np.arange(len(chosen)), truth[chosen]] -= 1
            error /= len(chosen)
            back = (error @ network.weights.T) * (pooled > 0)
            gradients = []
            for k, (width, peak) in enumerate(zip(WIDTHS, peaks, strict=True)):
                part = back[:, k * FILTERS : (k + 1) * FILTERS]
                gradient = np.zeros((width, 256, FILTERS), np.float32)
                for j in range(width):  # only the place of the largest response learns
                    bytes_there = np.take_along_axis(windows, peak + j, axis=1)
                    np.add.at(gradient[j], (bytes_there, np.arange(FILTERS)), part)
                gradients.append(gradient)
            gradients += [pooled.T @ error, error.sum(axis=0)]
            for p, g, (mean, square) in zip(parameters, gradients, moments, strict=True):
                mean += 0.1 * (g - mean)
                square += 0.001 * (g * g - square)
                p -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return network


def learn_languages(documents: DataFrame, rows: int = 600, chars: int = 1024) -> ByteNetwork:
    """Trains on at most ``rows`` documents of each language.

    Of texts longer than ``chars``, pieces from all over are learnt from.
    Documents of fold 0 and those without a language are left out. The number
    of languages must be small, as it is for any classifier. If there is none,
    all texts are ``und``.
    """
    known = documents.where(fold("doc_id", FOLDS) != 0).where("lang IS NOT NULL").select("doc_id", "lang")
    examples = sample_texts(documents.select("doc_id", "text"), known, rows, spread_pieces(chars), by="lang")
    examples.sort(key=lambda r: r.lang)
    if not examples:
        return fit_network([" "], ["und"], epochs=1)
    return fit_network([r.text for r in examples], [r.lang for r in examples])


def identify_languages(documents: DataFrame, network: ByteNetwork) -> DataFrame:
    """(doc_id, lang_pred, score) for every whole text; ``und`` with score 0 if it has no letter."""
    shared = documents.sparkSession.sparkContext.broadcast(network)  # of fixed size for each language

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            p = predict(shared.value, batch.column(1))
            best = np.array(shared.value.languages, object)[p.argmax(axis=1)]
            columns = [batch.column(0), batch.column(2), pa.array(best, pa.string()), pa.array(p.max(axis=1), pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "letters", "lang_pred", "score"])

    schema = T.StructType(
        [
            documents.schema["doc_id"],
            T.StructField("letters", T.BooleanType()),
            T.StructField("lang_pred", T.StringType()),
            T.StructField("score", T.DoubleType()),
        ]
    )
    texts = documents.select("doc_id", "text", body().rlike(r"\p{L}").alias("letters"))
    return texts.mapInArrow(label, schema).select(
        "doc_id",
        F.when(F.col("letters"), F.col("lang_pred")).otherwise("und").alias("lang_pred"),
        F.when(F.col("letters"), F.col("score")).otherwise(0.0).alias("score"),
    )


def language_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document: doc_id, held_out, lang_pred, score."""
    documents = read(spark, tables_dir, "documents")
    found = identify_languages(documents, learn_languages(documents))
    return found.select("doc_id", (fold("doc_id", FOLDS) == 0).alias("held_out"), "lang_pred", "score")
