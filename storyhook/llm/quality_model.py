"""Text quality scores from a factorisation machine.

A document is described by its hashed words, by statistics of its structure,
each cut into steps, and by metadata columns where these are named. The model weighs every feature and, through a
short vector per feature, every pair of features. Pairs are never listed: half
the difference between the square of the summed vectors and the sum of their
squares gives all interactions in time linear in the number of features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storyhook.llm.text_arrays import chunks, shingle_sets, word_hashes

WORD_BUCKETS = 1 << 13
# Labelled documents a model is fitted on at most.
TRAINING_ROWS = 6000
_STEPS = np.array([0.0, 0.002, 0.005, 0.01, 0.02, 0.04, 0.07, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 0.97])
_UPPER, _LOWER, _DIGIT, _MARK, _BLANK, _BREAK, _OTHER = range(7)


def _byte_kinds() -> np.ndarray:
    kind = np.full(256, _OTHER)
    kind[:128] = _MARK
    for low, high, k in (("A", "Z", _UPPER), ("a", "z", _LOWER), ("0", "9", _DIGIT)):
        kind[ord(low) : ord(high) + 1] = k
    kind[[9, 13, 32]] = _BLANK
    kind[10] = _BREAK
    return kind


_KIND = _byte_kinds()
_N_STATS = 11
N_FEATURES = WORD_BUCKETS + _N_STATS * 32
# Further features that metadata values are hashed to.
METADATA_BUCKETS = 1 << 12


def _statistics(data: np.ndarray, offsets: np.ndarray, distinct: np.ndarray) -> np.ndarray:
    """Structure of each text as one feature number per statistic."""
    rows = len(offsets) - 1
    size = np.diff(offsets)
    row = np.repeat(np.arange(rows), size)
    kinds = np.bincount(row * 7 + _KIND[data], minlength=rows * 7).reshape(rows, 7)
    words, counts = word_hashes(data, offsets)
    n = np.maximum(counts, 1)
    same = np.zeros(rows)  # words that repeat the word before them
    if len(words) > 1:
        at = np.repeat(np.arange(rows), counts)
        same = np.bincount(at[1:][(words[1:] == words[:-1]) & (at[1:] == at[:-1])], minlength=rows)
    shares = [kinds[:, k] / np.maximum(size, 1) for k in (_UPPER, _DIGIT, _MARK, _BREAK, _OTHER)]
    shares += [distinct / n, same / n, kinds[:, _MARK] / np.maximum(n * 5, 1), kinds[:, _MARK] / np.maximum(kinds[:, _LOWER] + kinds[:, _OTHER], 1)]
    steps = [np.searchsorted(_STEPS, s, "right") for s in shares]
    steps += [np.minimum(31, np.log2(size + 1)).astype(int), np.minimum(31, size // n)]
    return np.stack([WORD_BUCKETS + i * 32 + s for i, s in enumerate(steps)], 1)


def _metadata(columns: tuple[str, ...]) -> Column:
    """The feature of each column's value; a missing value has one too."""
    value = lambda c: F.pmod(F.xxhash64(F.lit(c), F.col(c).isNull(), F.col(c).cast("string")), F.lit(METADATA_BUCKETS))
    return F.array(*(N_FEATURES + value(c) for c in columns)).cast("array<int>").alias("metadata")


def _batch_features(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """First row, then :func:`features`, of each part of a batch."""
    metadata = batch.column("metadata").flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    metadata = metadata.reshape(batch.num_rows, len(metadata) // max(1, batch.num_rows))
    for row, data, offsets in chunks(batch.column("text")):
        yield row, *features(data, offsets, metadata[row : row + len(offsets) - 1])


def features(data: np.ndarray, offsets: np.ndarray, metadata: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers and values of all rows, and how many each row has."""
    hashes, sizes = shingle_sets(data, offsets, 1)
    stats = np.concatenate([_statistics(data, offsets, sizes), metadata], 1)
    value = np.repeat(1 / np.sqrt(np.maximum(sizes, 1)), sizes)
    at = np.repeat(np.cumsum(sizes), stats.shape[1])
    index = np.insert((hashes % np.uint64(WORD_BUCKETS)).astype(np.int64), at, stats.ravel())
    return index, np.insert(value, at, 1.0), sizes + stats.shape[1]


@dataclass
class QualityModel:
    """Weights of a fitted factorisation machine, and the metadata it reads."""

    bias: float
    linear: np.ndarray
    vectors: np.ndarray
    metadata: tuple[str, ...] = ()

    def score(self, index: np.ndarray, value: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Probability of good quality per row."""
        starts = np.cumsum(counts) - counts
        summed = lambda x: np.add.reduceat(x, starts)
        parts = self.vectors[index] * value[:, None]
        pairs = 0.5 * (summed(parts) ** 2 - summed(parts**2)).sum(1)
        return 1 / (1 + np.exp(-np.clip(self.bias + summed(self.linear[index] * value) + pairs, -30, 30)))


def fit(index: list[np.ndarray], value: list[np.ndarray], good: np.ndarray, metadata: tuple[str, ...] = (), rank: int = 8, epochs: int = 12, seed: int = 1) -> QualityModel:
    """Fit by adaptive gradient steps on small batches."""
    size = N_FEATURES + (METADATA_BUCKETS if metadata else 0)
    rng = np.random.default_rng(seed)
    share = np.clip(good.mean() if len(good) else 0.5, 0.01, 0.99)
    bias, linear = float(np.log(share / (1 - share))), np.zeros(size, np.float32)
    vectors = rng.normal(0, 0.02, (size, rank)).astype(np.float32)
    past_linear, past_vectors = np.full_like(linear, 1e-3), np.full_like(vectors, 1e-3)
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(good)), max(1, len(good) // 128)) if len(good) else []:
            x = np.zeros((len(rows), size), np.float32)
            for k, r in enumerate(rows):
                np.add.at(x[k], index[r], value[r].astype(np.float32))
            used = np.flatnonzero(x.any(0))
            x, v = x[:, used], vectors[used]
            summed, squares = x @ v, x**2
            raw = bias + x @ linear[used] + 0.5 * (summed**2 - squares @ v**2).sum(1)
            error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - good[rows]).astype(np.float32) / len(rows)
            step_linear = x.T @ error + 1e-5 * linear[used]
            step_vectors = x.T @ (error[:, None] * summed) - v * (squares.T @ error)[:, None] + 1e-5 * v
            past_linear[used] += step_linear**2
            past_vectors[used] += step_vectors**2
            linear[used] -= 0.1 * step_linear / np.sqrt(past_linear[used])
            vectors[used] -= 0.05 * step_vectors / np.sqrt(past_vectors[used])
            bias -= 0.1 * float(error.sum())
    return QualityModel(bias, linear, vectors, metadata)


def train(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS, metadata: tuple[str, ...] = ()) -> QualityModel:
    """Fit on at most ``max_rows`` documents, picked by a hash of their id.

    ``labels`` has ``doc_id, good`` (1 or 0); rows without a label are left
    out. Without any usable row every text scores one half. ``metadata`` names
    columns of ``docs`` whose values the model is to weigh as well.
    """
    picked = labels.where("doc_id is not null and good is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, index, value, counts in _batch_features(batch):
                ends = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
                lists = [pa.ListArray.from_arrays(ends, pa.array(x)) for x in (index.astype(np.int32), value.astype(np.float32))]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(row, len(counts)), batch.column("good").slice(row, len(counts)), *lists], ["doc_id", "good", "index", "value"])

    labelled = docs.select("doc_id", "text", _metadata(metadata)).join(picked.select("doc_id", F.col("good").cast("double")), "doc_id")
    rows = labelled.select(F.col("doc_id").cast("long"), "good", "text", "metadata").mapInArrow(run, "doc_id long, good double, index array<int>, value array<float>").toArrow().sort_by("doc_id")
    split = lambda name: [x.values.to_numpy() for x in rows.column(name)]
    return fit(split("index"), split("value"), rows.column("good").to_numpy(), metadata)


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, score`` for every row of ``docs`` (``doc_id, text``). Null
    texts are scored as empty ones; of the other columns only the model's
    metadata are read."""
    # Plain arrays: workers need no copy of this package to read them.
    shared = docs.sparkSession.sparkContext.broadcast((model.bias, model.linear, model.vectors))  # of fixed size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = QualityModel(*shared.value)
        for batch in batches:
            for row, *found in _batch_features(batch):
                scores = fitted.score(*found)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(row, len(scores)), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text", _metadata(model.metadata)).mapInArrow(run, "doc_id long, score double")
