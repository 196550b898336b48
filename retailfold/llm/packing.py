"""Pack tokenised documents into training sequences, with lexically similar documents side by side.

Documents fill whole sequences as far as they can. What is left of each is packed by retrieval: a tree
of cuts through the space of term weights puts rests of similar wording into one shard, a BM25 inverted
index over each shard returns the unused rests most similar to a seed, and these fill the seed's
sequence greedily.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailfold.llm.groups import runs
from retailfold.llm.words import row_blocks
from retailfold.sources.tables import materialize

SEQUENCE = 1024
#: Rests in one shard of the index, on average.
SHARD_ROWS = 512
#: Dimensions of the vectors by which rests are put into shards.
DIMENSIONS = 64
#: Rests sampled for each shard to place the cuts (2 bytes of driver memory a rest), and for small collections in all.
SAMPLE_PER_SHARD, LEAST_SAMPLE = 8, 1 << 14
#: Saturation and length weight of BM25.
K1, B = 1.2, 0.75
#: The id that ends every document.
END_ID = 0

#: How the byte-level vocabulary splits a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space of a length at which the pattern still works, by the same definition as ``\s`` there.
LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{10000,}")


def read_vocabulary(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Ranks and special tokens of a byte-level BPE tokenizer file.

    Its entries spell printable bytes as themselves and the others, in order, as characters from 256 on.
    """
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spelt = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    return {bytes(spelt[c] for c in t): i for t, i in content["model"]["vocab"].items() if t not in special}, special


def encode_text(encoding: tiktoken.Encoding, spaces: tiktoken.Encoding, text: str) -> np.ndarray:
    """The ids of a text; ``spaces`` has the same vocabulary but never splits white space. The split pattern cannot match very long runs of white space, so these are cut out here.

    Like the pattern, this leaves the last character of a run to the word behind it.
    """
    out, at = [], 0
    for run in LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        out += [encoding.encode_to_numpy(text[at : run.start()], allowed_special="all"), spaces.encode_to_numpy(text[run.start() : end])]
        at = end
    return np.concatenate([*out, encoding.encode_to_numpy(text[at:], allowed_special="all")])


def checksum(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4").tobytes())


def directions(size: int) -> np.ndarray:
    """A fixed random direction for each of ``size`` terms."""
    return np.random.default_rng(1).standard_normal((size, DIMENSIONS), np.float32)


def term_vectors(rests: list[np.ndarray], rarity: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Random projections of the rests' BM25 term weights, of unit length: similar rests point the same way."""
    out = np.zeros((len(rests), DIMENSIONS), np.float32)
    for i, ids in enumerate(rests):
        term, n = np.unique(ids, return_counts=True)
        out[i] = (rarity[term] * n * (K1 + 1) / (n + K1)).astype(np.float32) @ axes[term]
    return (out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)).astype(np.float16)


class Cuts:
    """A binary tree that halves a sample along its widest direction until a part stands for one shard.

    Parts that no cut divides, such as many copies of one text, become several shards.
    """

    def __init__(self, sample: np.ndarray, n_shards: int) -> None:
        self.axis, self.at, self.below, self.first, self.shards = [], [], [], [], []
        self.n_shards = 0
        self.add(sample.astype(np.float32), len(sample) / n_shards)
        self.axis, self.at = np.array(self.axis, np.float32), np.array(self.at, np.float32)
        self.below, self.first, self.shards = np.array(self.below), np.array(self.first), np.array(self.shards)

    def add(self, x: np.ndarray, per_shard: float) -> int:
        """Add the tree of ``x``; returns its node. ``below`` holds both children of a node, -1 at a leaf."""
        node = len(self.at)
        axis, at, upper = np.zeros(DIMENSIONS, np.float32), 0.0, np.zeros(len(x), bool)
        if len(x) > 1.5 * per_shard:
            spread = x - x.mean(0)
            axis = np.linalg.eigh(spread.T @ spread)[1][:, -1]
            along = x @ axis
            at = np.median(along)
            if np.mean(np.abs(along - at) < 1e-5) > 0.1:  # copies: cut beside them, so that rounding does not part them
                at = min((at - 1e-4, at + 1e-4), key=lambda c: abs(np.mean(along > c) - 0.5))
            upper = along > at
        self.axis.append(axis)
        self.at.append(at)
        self.below.append((-1, -1))
        self.first.append(self.n_shards)
        self.shards.append(max(1, round(len(x) / per_shard)) if per_shard else 1)
        if upper.any() and not upper.all():
            self.below[node] = (self.add(x[~upper], per_shard), self.add(x[upper], per_shard))
        else:
            self.n_shards += self.shards[node]
        return node

    def shard(self, x: np.ndarray, salt: np.ndarray) -> np.ndarray:
        """The shard of every vector; ``salt`` spreads those of one leaf over its shards."""
        node = np.zeros(len(x), np.int64)
        while len(open_rows := np.flatnonzero(self.below[node, 0] >= 0)):
            own = node[open_rows]
            upper = np.einsum("ij,ij->i", x[open_rows].astype(np.float32), self.axis[own]) > self.at[own]
            node[open_rows] = self.below[own, upper.astype(np.int64)]
        return self.first[node] + salt % self.shards[node]


class Index:
    """BM25 over the rests of one shard, with document frequencies of the whole collection."""

    def __init__(self, rests: list[np.ndarray], rarity: np.ndarray, mean_length: float) -> None:
        found = [np.unique(ids, return_counts=True) for ids in rests]
        self.terms = [f[0].astype(np.int64) for f in found]
        term, n = np.concatenate(self.terms), np.concatenate([f[1] for f in found])
        own = np.repeat(np.arange(len(rests)), [len(t) for t in self.terms])
        length = np.array([len(r) for r in rests])[own] / mean_length
        order = np.argsort(term, kind="stable")
        self.rests = own[order]
        self.weights = (rarity[term] * n * (K1 + 1) / (n + K1 * (1 - B + B * length)))[order]
        self.starts = np.searchsorted(term[order], np.arange(len(rarity) + 1))
        self.text = np.unique([checksum(ids) for ids in rests], return_inverse=True)[1]

    def scores(self, i: int, n: int) -> np.ndarray:
        a, b = self.starts[self.terms[i]], self.starts[self.terms[i] + 1]
        size = b - a
        at = np.repeat(a - np.cumsum(size) + size, size) + np.arange(size.sum())
        return np.bincount(self.rests[at], self.weights[at], n)

    def near(self, i: int, left: np.ndarray) -> np.ndarray:
        """The rests with ids ``left``, by falling score; further copies of a text come after all others."""
        order = np.argsort(-self.scores(i, len(left)), kind="stable")
        order = order[left[order] > 0]
        again = np.ones(len(order), bool)
        again[np.unique(self.text[order], return_index=True)[1]] = False
        again |= self.text[order] == self.text[i]
        return np.concatenate([order[~again], order[again]])


def fill(lengths: np.ndarray, index: Index) -> list[list[tuple[int, int, int]]]:
    """Sequences of (rest, start, length). All hold ``SEQUENCE`` ids but the last few, whose lengths are powers of two.

    The longest unused rest is the seed. Its neighbours follow by falling score if they fit as a whole;
    the best of those that do not is cut to fill the gap, and its remainder stays to be used.
    """
    start, left = np.zeros(len(lengths), np.int64), lengths.astype(np.int64).copy()
    out, total = [], int(left.sum())
    while total >= SEQUENCE:
        seed = int(np.argmax(left))
        sequence, room = [(seed, int(start[seed]), int(left[seed]))], SEQUENCE - int(left[seed])
        left[seed] = 0
        if room:
            near = index.near(seed, left)
            sizes = left[near]
            cut, at = -1, 0
            while room and at < len(near):
                fits = np.flatnonzero(sizes[at:] <= room)
                step = int(fits[0]) if len(fits) else len(near) - at
                if step and cut < 0:
                    cut = int(near[at])
                if at + step == len(near):
                    break
                i = int(near[at + step])
                sequence.append((i, int(start[i]), int(left[i])))
                room -= int(left[i])
                left[i] = 0
                at += step + 1
            if room:
                sequence.append((cut, int(start[cut]), room))
                start[cut] += room
                left[cut] -= room
        out.append(sequence)
        total -= SEQUENCE
    open_rests = [int(i) for i in np.flatnonzero(left)]
    for size in (1 << b for b in range(SEQUENCE.bit_length() - 1, -1, -1) if total >> b & 1):
        sequence = []
        while size:
            i = open_rests[0]
            n = min(size, int(left[i]))
            sequence.append((i, int(start[i]), n))
            start[i] += n
            left[i] -= n
            size -= n
            if not left[i]:
                open_rests.pop(0)
        out.append(sequence)
    return out


PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def pack_documents(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text", with_ids: bool = False) -> DataFrame:
    """Cut and pack all documents into sequences of ``SEQUENCE`` ids; one row for each piece.

    A document is its text's ids and ``END_ID``; null and empty texts are ``END_ID`` alone. A piece says
    which ids of its document it holds (``start``, ``length``), their checksum, and where they lie
    (``sequence_id``, ``offset``). Only the last sequences of a shard are shorter than ``SEQUENCE``, and
    their lengths are powers of two, so nothing is padded. Repeated rows are packed each. With
    ``with_ids`` the pieces carry their ``ids``, so that sequences can be written out. ``tokenizer`` is
    the path of a byte-level BPE file in the JSON format of the tokenizers library, read by the driver.
    """
    spark = docs.sparkSession
    ranks, special = read_vocabulary(tokenizer)
    size = max([*ranks.values(), *special.values()]) + 1
    kind = np.uint16 if size <= 1 << 16 else np.uint32
    vocabulary = spark.sparkContext.broadcast((ranks, special))
    names = [c.split()[0] for c in PIECES.split(", ")]

    def table(rows: list[tuple], rests: list[bytes | None]) -> pa.RecordBatch:
        columns = zip(*rows, strict=True) if rows else [[]] * len(names)
        return pa.RecordBatch.from_arrays([*[pa.array(c, pa.int64()) for c in columns], pa.array(rests, pa.binary())], names=[*names, "ids"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Whole sequences of single documents, and each document's rest, which has no sequence yet."""
        ranks, special = vocabulary.value
        encoding = tiktoken.Encoding("documents", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        spaces = tiktoken.Encoding("spaces", pat_str=r"\s+", mergeable_ranks=ranks, special_tokens=special)
        sequence = TaskContext.get().partitionId() << 38
        for batch in batches:
            for part in row_blocks(batch, "text", 1 << 20):
                rows, rests = [], []
                for number, text in zip(part.column("doc_id").to_pylist(), part.column("text"), strict=True):
                    ids = np.append(encode_text(encoding, spaces, text.as_py() or ""), END_ID).astype(kind)
                    for at in range(0, len(ids), SEQUENCE):
                        piece = ids[at : at + SEQUENCE]
                        whole = len(piece) == SEQUENCE
                        rows.append((number, at, len(piece), checksum(piece) if whole else None, len(ids), 2 * sequence if whole else None, 0 if whole else None))
                        rests.append(piece.tobytes() if with_ids or not whole else None)
                        sequence += whole
                yield table(rows, rests)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for ids in batch.column("ids"):
                total[np.unique(np.frombuffer(ids.as_py(), kind))] += 1
        there = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(there), pa.array(total[there])], names=["token", "n"])

    pieces = materialize(docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text")).mapInArrow(encode, f"{PIECES}, ids binary"))
    rests = pieces.where("sequence_id is null")
    n_rests, mean_length = rests.agg(F.count("*"), F.coalesce(F.avg("length"), F.lit(1.0))).first()
    frequency = np.zeros(size)
    for r in rests.select("ids").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).collect():
        frequency[r["token"]] = r["n"]
    rarity = spark.sparkContext.broadcast(np.log1p((n_rests - frequency + 0.5) / (frequency + 0.5)))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 38
        for shard in runs(batches, "shard"):
            own = [np.frombuffer(x.as_py(), kind) for x in shard.column("ids")]
            ids, starts, totals = (shard.column(c).to_pylist() for c in ("doc_id", "start", "doc_tokens"))
            rows, packed = [], []
            for sequence in fill(np.array([len(x) for x in own]), Index(own, rarity.value, mean_length)):
                offset = 0
                for i, start, length in sequence:
                    piece = own[i][start : start + length]
                    rows.append((ids[i], starts[i] + start, length, checksum(piece), totals[i], 2 * number + 1, offset))
                    packed.append(piece.tobytes() if with_ids else None)
                    offset += length
                number += 1
            yield table(rows, packed)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        axes = directions(size)
        for batch in batches:
            x = term_vectors([np.frombuffer(ids.as_py(), kind) for ids in batch.column("ids")], rarity.value, axes)
            yield pa.RecordBatch.from_arrays([pa.array([row.tobytes() for row in x], pa.binary())], names=["x"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        axes = directions(size)
        for batch in batches:
            x = term_vectors([np.frombuffer(ids.as_py(), kind) for ids in batch.column("ids")], rarity.value, axes)
            shard = cuts.value.shard(x, batch.column("salt").to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(shard, pa.int64()), *batch.columns[1:]], names=["shard", *batch.schema.names[1:]])

    n_shards = max(1, -(-n_rests // SHARD_ROWS))
    share = max(SAMPLE_PER_SHARD / SHARD_ROWS, LEAST_SAMPLE / max(n_rests, 1))
    drawn = F.pmod(F.xxhash64("doc_id", "ids", F.lit("sample")), F.lit(1 << 30)) < int(share * (1 << 30))
    sample = [r["x"] for r in rests.where(drawn).select("ids").mapInArrow(project, "x binary").collect()] if n_shards > 1 else []
    cuts = spark.sparkContext.broadcast(Cuts(np.frombuffer(b"".join(sorted(sample)), np.float16).reshape(-1, DIMENSIONS), n_shards))
    order = ["shard", "doc_id", "start", "ids"]
    salted = rests.select(F.pmod(F.xxhash64("doc_id", "ids"), F.lit(1 << 30)).alias("salt"), "doc_id", "start", "doc_tokens", "ids")
    sharded = salted.mapInArrow(place, "shard long, doc_id long, start long, doc_tokens long, ids binary")
    packed = sharded.repartition("shard").sortWithinPartitions(*order).mapInArrow(pack, f"{PIECES}, ids binary")
    out = pieces.where("sequence_id is not null").unionByName(packed)
    return out if with_ids else out.drop("ids")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
