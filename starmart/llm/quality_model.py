"""Text quality from random-indexing word vectors and a small neural network.

Each word counts as two items: its letters and its written form (the order of
capitals, small letters, digits and signs, and whether it repeats the word
before). An item's vector is the sum of the fixed random vectors of its
neighbours over the whole corpus. A document is the mean vector of its items;
a two-layer network turns that into a probability, calibrated by a temperature
on labelled documents that the weights were not fitted to.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from starmart.llm import tables
from starmart.llm import words as W
from starmart.llm.storage import documents
from starmart.workspace import read_table

ITEMS = 4096
DIMENSIONS = 32
FEATURES = 2 * DIMENSIONS + 1

_CLASS = np.arange(256, dtype=np.uint64)
_CLASS[65:91] = 1
_CLASS[97:123] = 2
_CLASS[128:] = 2
_CLASS[48:58] = 3


def _items(words: W.Words) -> list[np.ndarray]:
    """Bucket of each word's written form and of its letters."""
    kinds = _CLASS[words.data]
    change = np.ones(len(kinds), bool)
    change[1:] = kinds[1:] != kinds[:-1]
    change[words.starts] = True
    before = np.concatenate([[0], np.cumsum(change)])
    forms = W.polynomial(kinds[change], before[words.starts], before[words.ends])
    again = np.zeros(len(forms), np.uint64)
    again[1:] = words.hashes[1:] == words.hashes[:-1]
    return [(W.mix(forms + again) % ITEMS).astype(np.int64), (words.hashes % ITEMS).astype(np.int64)]


def _random_index() -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of the two non-zero entries of each item's random vector."""
    rng = np.random.default_rng(11)
    return rng.integers(0, DIMENSIONS, (ITEMS, 2)), rng.choice([-1.0, 1.0], (ITEMS, 2))


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    places, signs = _random_index()
    table = np.zeros((2, ITEMS * DIMENSIONS))
    for batch in batches:
        for _, _, data, bounds in W.text_chunks(batch.column("text")):
            words = W.split_words(data, bounds, fold_case=True)
            inner = np.ones(len(words.hashes) + 1, bool)
            inner[words.texts] = False
            right = np.flatnonzero(inner[:-1])
            for k, items in enumerate(_items(words)):
                for one, other in ((items[right - 1], items[right]), (items[right], items[right - 1])):
                    for n in range(2):
                        table[k] += np.bincount(one * DIMENSIONS + places[other, n], signs[other, n], ITEMS * DIMENSIONS)
    yield tables.as_rows(table)


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Unit vectors (2, ITEMS, DIMENSIONS) of all items, from every text of ``docs``."""
    sums = tables.total(docs.select("text").mapInArrow(_contexts, tables.SCHEMA), (2, ITEMS, DIMENSIONS))
    return (sums / np.maximum(np.linalg.norm(sums, axis=2, keepdims=True), 1)).astype(np.float32)


def _pooled(data: np.ndarray, bounds: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    words = W.split_words(data, bounds, fold_case=True)
    counts = words.counts
    out = np.zeros((len(counts), FEATURES), np.float32)
    full = np.flatnonzero(counts)
    if len(full):
        for k, items in enumerate(_items(words)):
            sums = np.add.reduceat(vectors[k][items], words.texts[full], axis=0)
            out[full, k * DIMENSIONS : (k + 1) * DIMENSIONS] = sums / counts[full, None]
    out[:, -1] = np.log1p(counts)
    return out


@dataclass
class QualityModel:
    """Word vectors, feature scaling, network weights and temperature."""

    vectors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def probability(self, features: np.ndarray) -> np.ndarray:
        hidden = np.maximum((features - self.centre) / self.scale @ self.weights[0] + self.weights[1], 0)
        logit = (hidden @ self.weights[2] + self.weights[3]) / self.temperature
        return 1 / (1 + np.exp(-np.clip(logit, -40, 40)))


def _fit_network(x: np.ndarray, y: np.ndarray, hidden: int, steps: int) -> list[np.ndarray]:
    """Weights of a two-layer network by Adam on the log loss."""
    rng = np.random.default_rng(3)
    weights = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden), rng.normal(0, hidden**-0.5, hidden), np.zeros(())]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        rows = rng.integers(0, len(x), 256)
        a = x[rows] @ weights[0] + weights[1]
        h = np.maximum(a, 0)
        error = (1 / (1 + np.exp(-np.clip(h @ weights[2] + weights[3], -40, 40))) - y[rows]) / len(rows)
        back = np.outer(error, weights[2]) * (a > 0)
        slopes = [x[rows].T @ back + 1e-4 * weights[0], back.sum(0), h.T @ error + 1e-4 * weights[2], error.sum()]
        for k, slope in enumerate(slopes):
            first[k] = 0.9 * first[k] + 0.1 * slope
            second[k] = 0.999 * second[k] + 0.001 * slope**2
            weights[k] = weights[k] - 0.005 * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    return weights


def _features(vectors: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, bounds in W.text_chunks(batch.column("text")):
                rows = [r.tobytes() for r in _pooled(data, bounds, vectors)]
                yield pa.record_batch([batch.column("label")[first:last], pa.array(rows, pa.binary())], names=["label", "features"])

    return run


def fit(docs: DataFrame, labels: DataFrame, sample: int = 20_000, hidden: int = 24, steps: int = 4000) -> QualityModel:
    """Learn quality from ``labels`` (doc_id, label 0/1) of ``docs`` (doc_id, text).

    Word vectors come from all of ``docs``. The network sees at most ``sample``
    labelled documents, chosen by a hash of doc_id; null labels and ids are left
    out. With no label at all every document scores 0.5.
    """
    vectors = word_vectors(docs)
    chosen = labels.where("doc_id is not null and label is not null").orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(sample)
    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen.select("doc_id", F.col("label").cast("int").alias("label"))), "doc_id")
        .select("label", "text")
        .mapInArrow(_features(vectors), "label int, features binary")
        .orderBy("features", "label")
        .collect()
    )
    x = np.frombuffer(b"".join(r.features for r in rows), np.float32).reshape(-1, FEATURES)
    y = np.array([r.label for r in rows], float)
    if not len(rows):
        zero = [np.zeros((FEATURES, 1)), np.zeros(1), np.zeros(1), np.zeros(())]
        return QualityModel(vectors, np.zeros(FEATURES), np.ones(FEATURES), zero)
    order = np.random.default_rng(5).permutation(len(y))
    spare, use = order[: len(order) // 5], order[len(order) // 5 :]
    centre, scale = x[use].mean(0), x[use].std(0) + 1e-3
    model = QualityModel(vectors, centre, scale, _fit_network((x[use] - centre) / scale, y[use], hidden, steps))
    if len(spare):
        def loss(temperature: float) -> float:
            model.temperature = temperature
            p = np.clip(model.probability(x[spare]), 1e-9, 1 - 1e-9)
            return -np.mean(np.where(y[spare] > 0.5, np.log(p), np.log(1 - p)))

        model.temperature = min(np.geomspace(0.5, 8, 40), key=loss)
    return model


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with a column quality_score, the probability of label 1.

    Null and empty texts are scored like a text without words. All other
    columns stay as they are, except an earlier quality_score, which is replaced.
    """
    docs = docs.drop("quality_score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, bounds in W.text_chunks(batch.column("text")):
                scores = pa.array(model.probability(_pooled(data, bounds, model.vectors)), pa.float64())
                rows = batch.slice(first, last - first)
                yield pa.record_batch([*rows.columns, scores], names=[*rows.schema.names, "quality_score"])

    schema = StructType([*docs.schema.fields, StructField("quality_score", DoubleType())])
    return docs.mapInArrow(run, schema)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; a third of the documents, by checksum of the id, never lends its label."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = read_table(spark, data_dir, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    scored = score(docs, fit(docs, labels))
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.5).cast("int").alias("predicted"),
    )
