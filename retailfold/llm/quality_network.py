"""Score documents for quality with random-indexing word vectors and a small neural network.

Every word has a sparse random index vector. A word's context vector is the sum of the index
vectors of its neighbours over the whole corpus; a document is the weighted mean of its words'
context vectors beside the mean random index of its character strings. A two-layer network on those
vectors, trained on labelled documents and calibrated by temperature, gives the score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailfold.llm.ngrams import labelled_sample, repeated_window_words
from retailfold.llm.words import mix, row_blocks, text_bytes, word_hashes

#: Words are hashed into so many vectors of so many dimensions; the table's size does not depend on the corpus.
WORD_SLOTS, DIMENSIONS = 1 << 14, 32
#: Dimensions of the random index of character strings.
CHARACTER_DIMENSIONS = 128
#: Non-zero entries of an index vector.
NONZERO = 2
#: Parts in which the context vectors are summed, so that no task holds more than one part of each input.
PARTS = 16
TRAIN_PER_CLASS = 1500
HIDDEN = 32


def word_slots(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash and the vector slot of every word, and the row offsets."""
    hashes, offsets = word_hashes(*text_bytes(texts))
    return hashes, (hashes & np.uint64(WORD_SLOTS - 1)).astype(np.int64), offsets


def context_sums(texts: pa.Array) -> np.ndarray:
    """For every word slot the summed index vectors of the words before and after, and in a last column the slot's word count."""
    hashes, slots, offsets = word_slots(texts)
    out = np.zeros((WORD_SLOTS, DIMENSIONS + 1))
    out[:, -1] = np.bincount(slots, minlength=WORD_SLOTS)
    if len(hashes) < 2:
        return out
    joined = np.ones(len(hashes) - 1, bool)
    inner = offsets[1:-1]
    joined[inner[(inner > 0) & (inner < len(hashes))] - 1] = False
    left = np.flatnonzero(joined)
    for word, neighbour in ((left, left + 1), (left + 1, left)):
        for k in range(NONZERO):
            bits = hashes[neighbour] >> np.uint64(20 + 8 * k)
            sign = (bits >> np.uint64(7) & np.uint64(1)).astype(np.float32) * 2 - 1
            at = slots[word] * DIMENSIONS + (bits & np.uint64(DIMENSIONS - 1)).astype(np.int64)
            out[:, :-1] += np.bincount(at, sign, WORD_SLOTS * DIMENSIONS).reshape(WORD_SLOTS, DIMENSIONS)
    return out


def corpus_vectors(docs: DataFrame) -> np.ndarray:
    """Context vectors and counts over all documents: one fixed-size table, whatever the number of documents."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((WORD_SLOTS, DIMENSIONS + 1))
        for batch in batches:
            for part in row_blocks(batch, "text"):
                total += context_sums(part.column("text"))
        yield pa.RecordBatch.from_arrays([pa.array(range(PARTS), pa.int32()), pa.array([x.astype(np.float32).tobytes() for x in np.split(total, PARTS)], pa.binary())], names=["part", "sums"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, sums in zip(batch.column("part").to_pylist(), batch.column("sums"), strict=True):
                totals[part] = totals.get(part, 0) + np.frombuffer(sums.as_py(), np.float32).astype(np.float64)
        yield pa.RecordBatch.from_arrays([pa.array(totals, pa.int32()), pa.array([x.tobytes() for x in totals.values()], pa.binary())], names=["part", "sums"])

    schema = "part int, sums binary"
    rows = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(gather, schema).repartition(PARTS, "part").mapInArrow(add, schema).collect()
    sums = {r["part"]: np.frombuffer(r["sums"]) for r in rows}
    if not sums:
        return np.zeros((WORD_SLOTS, DIMENSIONS + 1), np.float32)
    table = np.concatenate([sums[i] for i in range(PARTS)]).reshape(WORD_SLOTS, DIMENSIONS + 1)
    length = np.linalg.norm(table[:, :-1], axis=1, keepdims=True)
    rarity = 1e-3 / (1e-3 + table[:, -1:] / max(table[:, -1].sum(), 1))
    return np.hstack([table[:, :-1] / np.maximum(length, 1e-9) * rarity, rarity]).astype(np.float32)


def document_vectors(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """One row of network inputs for every text; texts without words get zeros."""
    data, offsets = text_bytes(texts)
    hashes, slots, word_offsets = word_slots(texts)
    n, n_words = len(texts), np.diff(word_offsets)
    pooled = np.zeros((n, DIMENSIONS + 1))
    for i in range(0, len(slots), 1 << 16):
        own = vectors[slots[i : i + (1 << 16)]]
        bounds = np.clip(word_offsets, i, i + len(own)) - i
        there = np.flatnonzero(np.diff(bounds))
        if len(there):
            pooled[there] += np.add.reduceat(own, bounds[there], axis=0)
    pooled[:, :-1] /= np.maximum(pooled[:, -1:], 1e-9)
    pooled[:, -1] /= np.maximum(n_words, 1)

    size = np.diff(offsets)
    row = np.repeat(np.arange(n), np.maximum(size - 2, 0))
    start = np.repeat(offsets[:-1] - np.cumsum(np.maximum(size - 2, 0)) + np.maximum(size - 2, 0), np.maximum(size - 2, 0)) + np.arange(len(row))
    packed = data[start].astype(np.uint64) | data[start + 1].astype(np.uint64) << np.uint64(8) | data[start + 2].astype(np.uint64) << np.uint64(16)
    bits = mix(packed + np.uint64(1))
    characters = np.zeros((n, CHARACTER_DIMENSIONS))
    for k in range(NONZERO):
        own = bits >> np.uint64(16 * k)
        sign = (own >> np.uint64(15) & np.uint64(1)).astype(np.float32) * 2 - 1
        characters += np.bincount(row * CHARACTER_DIMENSIONS + (own & np.uint64(CHARACTER_DIMENSIONS - 1)).astype(np.int64), sign, n * CHARACTER_DIMENSIONS).reshape(n, -1)
    characters /= np.maximum(size, 1)[:, None]
    repeated = repeated_window_words(hashes, word_offsets) / np.maximum(n_words, 1)
    return np.column_stack([pooled, characters, repeated, np.log1p(n_words), size / np.maximum(n_words, 1) / 10])


def forward(x: np.ndarray, model: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.tanh((x - model["mean"]) / model["scale"] @ model["w1"] + model["b1"])
    return hidden, hidden @ model["w2"] + model["b2"]


def fit(x: np.ndarray, y: np.ndarray, share: float, steps: int = 300, rate: float = 0.01, decay: float = 1e-3) -> dict[str, np.ndarray]:
    """Train on four fifths of the rows by Adam and set the temperature on the rest; classes weigh the same in training.

    With fewer than two classes the score is the constant ``share``.
    """
    rng = np.random.default_rng(0)
    width = x.shape[1]
    model = {"mean": x.mean(0) if len(x) else np.zeros(width), "scale": x.std(0) + 1e-3 if len(x) else np.ones(width)}
    parts = {"w1": rng.normal(0, width**-0.5, (width, HIDDEN)), "b1": np.zeros(HIDDEN), "w2": rng.normal(0, HIDDEN**-0.5, HIDDEN), "b2": np.zeros(1)}
    prior = np.log(max(share, 1e-6) / max(1 - share, 1e-6))
    if len(set(y.tolist())) < 2:
        return model | {k: v * 0 for k, v in parts.items()} | {"temperature": np.ones(1), "prior": np.array([prior])}
    held_out = np.arange(len(y)) % 5 == 4
    if len(set(y[~held_out].tolist())) < 2 or len(set(y[held_out].tolist())) < 2:
        held_out[:] = False
    a, b = x[~held_out], y[~held_out]
    weight = np.where(b == 1, 0.5 / (b == 1).sum(), 0.5 / (b == 0).sum())
    first, second = ({k: np.zeros_like(v) for k, v in parts.items()} for _ in range(2))
    scaled = (a - model["mean"]) / model["scale"]
    for step in range(1, steps + 1):
        hidden, out = forward(a, model | parts)
        error = weight * (1 / (1 + np.exp(-np.clip(out, -30, 30))) - b)
        back = np.outer(error, parts["w2"]) * (1 - hidden**2)
        gradient = {"w1": scaled.T @ back + decay * parts["w1"], "b1": back.sum(0), "w2": hidden.T @ error + decay * parts["w2"], "b2": np.array([error.sum()])}
        for k, g in gradient.items():
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.999 * second[k] + 0.001 * g * g
            parts[k] = parts[k] - rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    model |= parts
    seen = held_out if held_out.any() else ~held_out
    out, y = forward(x[seen], model)[1], y[seen]
    weight = np.where(y == 1, 0.5 / (y == 1).sum(), 0.5 / (y == 0).sum())
    temperatures = np.geomspace(0.25, 16, 61)
    loss = [(weight * np.logaddexp(0, np.where(y == 1, -out, out) / t)).sum() for t in temperatures]
    return model | {"temperature": temperatures[[int(np.argmin(loss))]], "prior": np.zeros(1)}


def predict(x: np.ndarray, model: dict[str, np.ndarray]) -> np.ndarray:
    """The probability of label 1, both labels being equally likely beforehand."""
    out = forward(x, model)[1] / model["temperature"] + model["prior"]
    return 1 / (1 + np.exp(-np.clip(out, -30, 30)))


def train(docs: DataFrame, labels: DataFrame, vectors: np.ndarray, label: str = "quality", most_per_class: int = TRAIN_PER_CLASS) -> dict[str, np.ndarray]:
    """Fit the network to at most ``most_per_class`` labelled documents of each class.

    The documents' short input vectors, a bounded number, come back from the executors.
    """
    sample, share = labelled_sample(docs, labels, label, most_per_class)
    shared = docs.sparkSession.sparkContext.broadcast(vectors)

    def embed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_blocks(batch, "text", 1 << 20):
                x = document_vectors(part.column("text"), shared.value)
                yield pa.RecordBatch.from_arrays([pa.array([r.tobytes() for r in x], pa.binary()), part.column("label")], names=["x", "label"])

    rows = sample.mapInArrow(embed, "x binary, label int").collect()
    rng = np.random.default_rng(1)
    order = rng.permutation(len(rows))
    width = document_vectors(pa.array([""]), vectors).shape[1]
    x = np.array([np.frombuffer(r["x"]) for r in rows]).reshape(-1, width)[order]
    return fit(x, np.array([r["label"] for r in rows], float)[order], share)


def score_documents(docs: DataFrame, vectors: np.ndarray, model: dict[str, np.ndarray]) -> DataFrame:
    """Add ``score``, the calibrated probability of label 1, to every row of ``docs``.

    Null and empty texts are scored as texts without words. A column named ``score`` is replaced; all
    others pass through.
    """
    docs = docs.drop("score")
    schema = docs.withColumn("score", F.lit(None).cast("double")).schema
    shared = docs.sparkSession.sparkContext.broadcast((vectors, model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_blocks(batch, "text"):
                score = predict(document_vectors(part.column("text"), shared.value[0]), shared.value[1])
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(score)], names=[*part.schema.names, "score"])

    return docs.mapInArrow(run, schema)


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the third whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, learned from the labels outside the held-out third."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "labels"))
    vectors = corpus_vectors(docs)
    model = train(docs, labels.where(~held_out(F.col("doc_id"))), vectors)
    scored = score_documents(docs.select("doc_id", "text"), vectors, model)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
