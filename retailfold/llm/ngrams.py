"""Counts and hashed n-grams of whole texts, computed for Arrow batches with numpy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailfold.llm.words import SEPARATOR, mix, text_bytes, windows, word_hashes

#: Size of each of the three hashed feature tables (word, word pair, four characters).
BUCKETS = 1 << 17
FAMILIES = 3

_SYMBOL = np.zeros(256, bool)
_SYMBOL[[ord(c) for c in "#*$%&|<>"]] = True


def row_sums(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many flags are set in every row."""
    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[offsets])


def repeated_window_words(hashes: np.ndarray, offsets: np.ndarray, size: int = 3) -> np.ndarray:
    """Words of every row that lie in a ``size``-word window found twice or more in that row."""
    counts = np.diff(offsets)
    found, found_offsets = windows(hashes, offsets, size)
    rows = np.repeat(np.arange(len(counts)), np.diff(found_offsets))
    at = np.repeat(offsets[:-1] - found_offsets[:-1], np.diff(found_offsets)) + np.arange(len(found))
    whole = counts[rows] >= size
    keys, at = mix(found[whole] ^ mix(rows[whole].astype(np.uint64))), at[whole]
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    repeated = np.zeros(len(keys), bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    covered = np.zeros(len(hashes) + size, bool)
    for i in range(size):
        covered[at[repeated] + i] = True
    return row_sums(covered[: len(hashes)], offsets)


def duplicate_lines(text: str | None) -> int:
    """Lines that hold a word and equal an earlier line."""
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\n\v\f\r")]
    return len(lines) - len(set(lines))


def base_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Word, symbol and repetition counts of every text."""
    data, offsets = text_bytes(texts)
    hashes, word_offsets = word_hashes(data, offsets)
    return {
        "n_words": np.diff(word_offsets),
        "word_chars": row_sums(~SEPARATOR[data] & ((data & 0xC0) != 0x80), offsets),
        "n_symbols": row_sums(_SYMBOL[data], offsets),
        "n_dup_lines": np.array([duplicate_lines(x.as_py()) for x in texts], np.int64),
        "n_repeat_words": repeated_window_words(hashes, word_offsets),
    }


def hashed_ngrams(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """(table positions, row offsets) of the words, word pairs and four-byte strings of every text.

    A pair of equal words counts as one and the same pair whatever the word, so that repetition is a
    feature of its own.
    """
    data, offsets = text_bytes(texts)
    hashes, word_offsets = word_hashes(data, offsets)
    pairs, pair_offsets = windows(hashes, word_offsets, 2)
    at = np.repeat(word_offsets[:-1] - pair_offsets[:-1], np.diff(pair_offsets)) + np.arange(len(pairs))
    pairs[np.concatenate([hashes[1:] == hashes[:-1], [False]])[at] if len(hashes) else []] = 0
    n = np.maximum(np.diff(offsets) - 3, 0)
    gram_offsets = np.concatenate([[0], np.cumsum(n)])
    start = np.repeat(offsets[:-1] - gram_offsets[:-1], n) + np.arange(gram_offsets[-1])
    packed = np.zeros(len(start), np.uint32)
    for i in range(4):
        packed = packed << np.uint32(8) | data[start + i]
    packed = (packed * np.uint32(2654435761)) >> np.uint32(15)
    mask = np.uint64(BUCKETS - 1)
    return [
        ((hashes & mask).astype(np.int32), word_offsets),
        ((pairs & mask).astype(np.int32) + BUCKETS, pair_offsets),
        (packed.astype(np.int32) + 2 * BUCKETS, gram_offsets),
    ]


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most_per_class: int) -> tuple[DataFrame, float]:
    """(text, label) of at most ``most_per_class`` labelled documents of each class, and the share of class 1 among all labels.

    The sample is the same on every run: the labelled ids with the smallest hashes. It is small by
    its bound, so it is broadcast to the documents and collected into one partition. Labels other
    than 0 and 1, and null ids, are ignored.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1)).select(F.col("doc_id").alias("_id"), F.col(label).cast("int").alias("_label"))
    share = known.agg(F.avg("_label")).first()[0]
    order = [F.xxhash64("_id"), F.col("_id"), F.col("_label")]
    picked = known.where("_label = 0").orderBy(*order).limit(most_per_class).unionByName(known.where("_label = 1").orderBy(*order).limit(most_per_class))
    sample = docs.select("doc_id", "text").join(F.broadcast(picked), F.col("doc_id") == F.col("_id")).dropDuplicates(["doc_id"])
    return sample.select(F.col("text").cast("string").alias("text"), F.col("_label").alias("label")).repartition(1).sortWithinPartitions("label", F.xxhash64("text")), share if share is not None else 0.5
