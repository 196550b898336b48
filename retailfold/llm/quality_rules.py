"""Reject documents of low quality by base counts and a learned n-gram classifier.

The classifier is a logistic regression on hashed word, word-pair and character n-grams. It is
trained on labelled documents in one small task, calibrated to probabilities on documents it has
not seen, and applied to every document in Arrow batches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailfold.llm.ngrams import BUCKETS, FAMILIES, base_counts, hashed_ngrams, labelled_sample
from retailfold.llm.words import row_blocks

#: Most labelled documents of each class to train on.
TRAIN_PER_CLASS = 1000
#: Fixed thresholds: fewest words, largest percentage of words in repeated windows, least probability of good quality.
MIN_WORDS, MAX_REPEAT_PERCENT, MIN_PROBABILITY = 50, 50, 0.5

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def margins(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """The sum over the n-gram families of the mean weight of a text's n-grams, plus the bias."""
    out = np.full(len(texts), weights[-1], np.float64)
    for at, offsets in hashed_ngrams(texts):
        total = np.concatenate([[0], np.cumsum(weights[at], dtype=np.float64)])
        out += np.diff(total[offsets]) / np.maximum(np.diff(offsets), 1)
    return out


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(texts: list[pa.Array], labels: np.ndarray, share: float, steps: int = 80, rate: float = 0.5, penalty: float = 1e-4) -> np.ndarray:
    """Train on four fifths of the texts and calibrate on the rest.

    Returns the weights, the bias and the two calibration factors. ``share`` is the share of label 1
    among all labelled documents; calibration weighs both classes by it. With one class only, the
    result is the constant ``share``.
    """
    columns, values, rows, n = [], [], [], 0
    for part in texts:
        for at, offsets in hashed_ngrams(part):
            row = np.repeat(np.arange(len(part), dtype=np.int64), np.diff(offsets))
            key, count = np.unique(row * (FAMILIES * BUCKETS) + at, return_counts=True)
            own = key // (FAMILIES * BUCKETS)
            columns.append((key % (FAMILIES * BUCKETS)).astype(np.int32))
            values.append((count / np.diff(offsets)[own]).astype(np.float32))
            rows.append((own + n).astype(np.int32))
        n += len(part)
    weights = np.zeros(FAMILIES * BUCKETS + 1)
    if len(set(labels.tolist())) < 2:
        return np.concatenate([weights, [0, np.log(max(share, 1e-6) / max(1 - share, 1e-6))]]).astype(np.float32)
    column, value, row = np.concatenate(columns), np.concatenate(values), np.concatenate(rows)
    held_out = np.arange(n) % 5 == 4
    balance = np.where(labels == 1, 0.5 / max((labels[~held_out] == 1).sum(), 1), 0.5 / max((labels[~held_out] == 0).sum(), 1)) * ~held_out
    squares = np.full(len(weights), 1e-8)
    for _ in range(steps):
        error = (sigmoid(np.bincount(row, value * weights[column], n) + weights[-1]) - labels) * balance
        gradient = np.append(np.bincount(column, value * error[row], len(weights) - 1), error.sum()) + penalty * weights / len(weights)
        squares += gradient**2
        weights -= rate * gradient / np.sqrt(squares)
    margin = np.bincount(row, value * weights[column], n) + weights[-1]
    seen = held_out if len(set(labels[held_out].tolist())) == 2 else ~held_out
    x, y = margin[seen], labels[seen]
    weight = np.where(y == 1, share / (y == 1).sum(), (1 - share) / (y == 0).sum())
    target = np.where(y == 1, 1 - 0.5 / ((y == 1).sum() + 1), 0.5 / ((y == 0).sum() + 1))
    a, b = 1.0, 0.0
    for _ in range(50):  # Newton steps of a logistic regression on the margin
        p = sigmoid(a * x + b)
        gradient = np.array([(weight * (p - target) * x).sum() + 1e-3 * (a - 1), (weight * (p - target)).sum()])
        curve = weight * p * (1 - p)
        hessian = np.array([[(curve * x * x).sum() + 1e-3, (curve * x).sum()], [(curve * x).sum(), curve.sum() + 1e-6]])
        step = np.linalg.solve(hessian, gradient)
        a, b = a - np.clip(step[0], -1, 1), b - np.clip(step[1], -1, 1)
    return np.concatenate([weights, [a, b]]).astype(np.float32)


def train(docs: DataFrame, labels: DataFrame, most_per_class: int = TRAIN_PER_CLASS) -> np.ndarray:
    """Fit the classifier on labelled documents: one bounded task, whose few hundred kilobytes of weights are returned."""
    sample, share = labelled_sample(docs, labels, "quality", most_per_class)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [part for batch in batches for part in row_blocks(batch, "text", 1 << 20)]
        known = np.concatenate([np.zeros(0), *[part.column("label").to_numpy(zero_copy_only=False) for part in parts]])
        model = fit([part.column("text") for part in parts], known, share)
        yield pa.RecordBatch.from_arrays([pa.array([model.tobytes()], pa.binary())], names=["model"])

    rows = sample.mapInArrow(run, "model binary").collect()
    return np.frombuffer(rows[0]["model"], np.float32) if rows else fit([], np.zeros(0), share)


def apply_quality_rules(docs: DataFrame, model: np.ndarray) -> DataFrame:
    """Add the counts, ``base_failed``, ``quality`` (a probability) and ``kept`` to every row of ``docs``.

    A document is kept when it passes the base rules and its probability of good quality reaches
    ``MIN_PROBABILITY``. Null and empty texts have no words and fail. Repeated rows are judged alike.
    Columns of ``docs`` with the names that are added are replaced; all others pass through.
    """
    added = {**dict.fromkeys(COUNTS, "long"), "base_failed": "boolean", "quality": "double", "kept": "boolean"}
    docs = docs.drop(*added)
    schema = docs.withColumns({name: F.lit(None).cast(kind) for name, kind in added.items()}).schema
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, (a, b) = shared.value[:-2], shared.value[-2:]
        for batch in batches:
            for part in row_blocks(batch, "text"):
                texts = part.column("text")
                counts = base_counts(texts)
                failed = (counts["n_words"] < MIN_WORDS) | (100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"])
                quality = sigmoid(a * margins(texts, weights) + b)
                new = [*counts.values(), failed, quality, ~failed & (quality >= MIN_PROBABILITY)]
                yield pa.RecordBatch.from_arrays([*part.columns, *map(pa.array, new)], names=[*part.schema.names, *added])

    return docs.mapInArrow(judge, schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality verdict on every document."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "labels"))
    return apply_quality_rules(docs.select("doc_id", "text"), train(docs, labels)).drop("text")
