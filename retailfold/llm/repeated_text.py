"""Remove long passages that occur more than once in a collection of texts.

Every string of ``length`` bytes that starts in a text is a suffix cut to that length. Suffixes are
indexed in sorted arrays: each batch gets one, which is merge-scanned against the arrays of earlier
batches for equal entries, and arrays of equal size are merged, so their number grows with the
logarithm of the input. Since only equality over the full length matters, suffixes are ordered by
64-bit fingerprints.

The least fingerprint of the short strings inside a suffix is its key. Equal suffixes have equal
keys, so keys divide the index over tasks, and stretches of text whose key occurs nowhere else, or
that occur elsewhere as a whole, are settled without being indexed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailfold.llm.words import mix, row_blocks, text_bytes
from retailfold.sources.tables import materialize

LENGTH = 400
#: Length of the short strings that give keys.
KEY_BYTES = 32
#: Longest piece of text handled at once, which takes about 100 times its size; longer texts are read in overlapping pieces.
PIECE_BYTES = 1 << 18
#: Suffixes in one index. Equal ones share a key, so a task starts a new index between two keys.
INDEX_SUFFIXES = 1 << 20
#: Stretches (of about 600 bytes) that are added to an index at once.
INDEX_ROWS = 1000
#: Stretches with one key that are indexed by one task; keys with more are divided by fingerprint.
KEY_STRETCHES = 20_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base)
    out[0] = 1
    return np.multiply.accumulate(out)


class Fingerprints:
    """Fingerprints of any substring of ``data``, from one pass over it."""

    def __init__(self, data: np.ndarray) -> None:
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_VALUES[data] * powers(_BASE, len(data)) if len(data) else [], out=self.sums[1:])
        self.down = powers(_INVERSE, len(data) + 1)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.down[start])

    def every(self, length: int) -> np.ndarray:
        """Of the ``length`` bytes from each position on."""
        return mix((self.sums[length:] - self.sums[:-length]) * self.down[:-length])


def sliding(values: np.ndarray, width: int, least: np.ufunc) -> np.ndarray:
    """The least (or largest) of each ``width`` neighbouring values."""
    n = len(values) - width + 1
    padded = np.concatenate([values, np.full(-len(values) % width, values[-1])]).reshape(-1, width)
    head = least.accumulate(padded, axis=1).ravel()
    tail = least.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return least(tail[:n], head[width - 1 : width - 1 + n])


def stretches(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Maximal runs of suffixes with one key.

    Returns row, first start, last start, key, fingerprint of all text covered, and whether the run
    may hold equal suffixes itself.
    """
    if len(data) < length:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64, bool))
    prints = Fingerprints(data)
    short = prints.every(KEY_BYTES)
    width = length - KEY_BYTES + 1
    key = sliding(short, width, np.minimum)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(key)]
    whole = np.arange(len(key)) + length <= offsets[1:][row]
    change = np.ones(len(key) + 1, bool)
    change[1:-1] = (key[1:] != key[:-1]) | (row[1:] != row[:-1]) | (whole[1:] != whole[:-1])
    cuts = np.flatnonzero(change)
    first, last = cuts[:-1][whole[cuts[:-1]]], cuts[1:][whole[cuts[:-1]]] - 1
    # Equal suffixes within a run need the string that gives its key at two places.
    reach = np.concatenate([np.zeros(width - 1, np.uint64), key, np.zeros(width - 1, np.uint64)])
    keyed = np.flatnonzero(sliding(reach, width, np.maximum) == short)
    a, b = np.searchsorted(keyed, first), np.searchsorted(keyed, last + width)
    own = np.repeat(np.arange(len(first)), b - a)
    at = keyed[np.arange(len(own)) - np.repeat(np.cumsum(b - a) - (b - a), b - a) + a[own]] if len(own) else own
    inner = np.bincount(own, short[at] == key[first][own], len(first)) > 1
    base = offsets[row[first]]
    return row[first], first - base, last - base, key[first], prints.of(first, last + length), inner


def pieces(batch: pa.RecordBatch, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, int]]:
    """(row numbers, bytes, offsets, start in the text) of bounded parts of a batch that hold every suffix once."""
    done = 0
    for part in row_blocks(batch, "text", PIECE_BYTES):
        data, offsets = text_bytes(part.column("text"))
        rows = np.arange(done, done + part.num_rows)
        if len(data) <= 2 * PIECE_BYTES:
            yield rows, data, offsets, 0
        else:
            for row, a, b in zip(rows, offsets, offsets[1:], strict=False):
                for at in range(int(a), int(b), PIECE_BYTES):
                    piece = data[at : min(at + PIECE_BYTES + length - 1, int(b))]
                    yield np.array([row]), piece, np.array([0, len(piece)]), at - int(a)
        done += part.num_rows


class SuffixIndex:
    """A family of sorted suffix arrays whose sizes grow geometrically.

    ``add`` merge-scans a batch of suffixes against all arrays and marks both sides of every match;
    ``repeated`` gives the numbers of the suffixes that occur more than once.
    """

    def __init__(self) -> None:
        self.levels: list[list[np.ndarray]] = []  # fingerprints, numbers, whether repeated

    def add(self, prints: np.ndarray, numbers: np.ndarray) -> None:
        new = self.merged([np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, bool)], [prints, numbers, np.zeros(len(prints), bool)])
        for level in self.levels:
            at = np.minimum(np.searchsorted(level[0], new[0]), len(level[0]) - 1)
            found = level[0][at] == new[0]
            new[2] |= found
            level[2][at[found]] = True  # further equal entries of the level have been marked when they met
        while self.levels and len(self.levels[-1][0]) <= 2 * len(new[0]):
            new = self.merged(self.levels.pop(), new)
        if len(new[0]):
            self.levels.append(new)

    @staticmethod
    def merged(a: list[np.ndarray], b: list[np.ndarray]) -> list[np.ndarray]:
        out = [np.concatenate(x) for x in zip(a, b, strict=True)]
        order = np.argsort(out[0], kind="stable")
        prints, numbers, repeated = (x[order] for x in out)
        same = prints[1:] == prints[:-1]
        repeated[1:] |= same
        repeated[:-1] |= same
        return [prints, numbers, repeated]

    def repeated(self) -> np.ndarray:
        return np.sort(np.concatenate([np.zeros(0, np.int64), *[numbers[flags] for _, numbers, flags in self.levels]]))


class Stretches:
    """The indexed suffixes of stretches of text, and where each stretch comes from."""

    def __init__(self, length: int) -> None:
        self.length, self.total, self.family = length, 0, SuffixIndex()
        self.ids, self.starts, self.bases = [], [], []

    def __len__(self) -> int:
        return self.total

    def add(self, part: pa.RecordBatch) -> None:
        if not part.num_rows:
            return
        data, offsets = text_bytes(part.column("text"))
        n = np.diff(offsets) - self.length + 1
        own = np.repeat(np.arange(len(n)), n)
        at = np.arange(len(own)) - np.repeat(np.cumsum(n) - n, n) + offsets[own]
        prints = Fingerprints(data).of(at, at + self.length)
        parts, share = (part.column(c).to_numpy(zero_copy_only=False) for c in ("parts", "share"))
        mine = (prints % parts[own].astype(np.uint64)).astype(np.int64) == share[own]
        self.family.add(prints[mine], (np.arange(len(own)) + self.total)[mine])
        is_open = part.column("open").to_numpy(zero_copy_only=False)
        self.ids.append(np.where(is_open, part.column("id").to_numpy(), 0))
        self.starts.append(np.where(is_open, part.column("first").to_numpy(), -1))
        self.bases.append(np.cumsum(n) - n + self.total)
        self.total += len(own)

    def repeated(self) -> pa.RecordBatch:
        """(id, first, last): ranges of starts of repeated suffixes, for stretches that are still open."""
        ids, starts, bases = map(np.concatenate, (self.ids, self.starts, self.bases))
        numbers = self.family.repeated()
        own = np.searchsorted(bases, numbers, side="right") - 1
        there = starts[own] >= 0
        numbers, own = numbers[there], own[there]
        cuts = np.concatenate([[True], (numbers[1:] != numbers[:-1] + 1) | (own[1:] != own[:-1])]) if len(numbers) else np.zeros(0, bool)
        first = np.flatnonzero(cuts)
        last = np.append(first[1:], len(numbers))[: len(first)] - 1
        base = starts[own] - bases[own]
        return pa.RecordBatch.from_arrays(list(map(pa.array, (ids[own[first]], (numbers + base)[first], (numbers + base)[last]))), names=["id", "first", "last"])


def repeated_ranges(texts: DataFrame, length: int) -> DataFrame:
    """(id, first, last): ranges of starts in the texts (id, text) from which ``length`` bytes also start elsewhere.

    Rows with the same id must hold equal texts; both count, so their suffixes are repeated. Further
    columns are not used, but stay in the exchange of the texts, so that a caller's join by id can reuse it.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id").to_numpy(zero_copy_only=False)
            for rows, data, offsets, start in pieces(batch, length):
                row, first, last, key, whole, inner = stretches(data, offsets, length)
                columns = [ids[rows[row]], first + start, last + start, key.view(np.int64), whole.view(np.int64), inner]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["id", "first", "last", "key", "whole", "inner"])

    found = materialize(texts.select("id", "text").mapInArrow(scan, "id long, first long, last long, key long, whole long, inner boolean"))
    kinds = found.groupBy("key", "whole").agg(F.count("*").alias("n"), F.min(F.struct("id", "first", "last", "inner")).alias("one"))
    keys = kinds.groupBy("key").agg(F.count("*").alias("kinds")).where("kinds > 1")
    kinds = materialize(kinds.join(keys, "key", "left").where("n > 1 or kinds > 1 or one.inner"))
    settled = found.join(kinds.where("n > 1").select("key", "whole"), ["key", "whole"], "left_semi").select("id", "first", "last")
    open_kinds = kinds.where("kinds > 1 or (n = 1 and one.inner)").select(
        "one.id", F.struct("one.first", "one.last", "key", (F.col("n") == 1).alias("open"), F.ceil(F.coalesce("kinds", F.lit(1)) / KEY_STRETCHES).cast("int").alias("parts")).alias("stretch")
    )
    wanted = open_kinds.groupBy("id").agg(F.collect_list("stretch").alias("stretches"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The text of every stretch that is to be indexed."""
        for batch in batches:
            for i in range(batch.num_rows):
                text = memoryview((batch.column("text")[i].as_py() or "").encode())
                own = batch.column("stretches")[i].as_py()
                columns = [[s[c] for s in own] for c in ("first", "key", "open", "parts")]
                types = (pa.int64(), pa.int64(), pa.bool_(), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([batch.column("id")[i].as_py()] * len(own), pa.int64()), *[pa.array(c, t) for c, t in zip(columns, types, strict=True)], pa.array([bytes(text[s["first"] : s["last"] + length]) for s in own], pa.binary())],
                    names=["id", "first", "key", "open", "parts", "text"],
                )

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Index the suffixes of a task's stretches, which come sorted by key; give the repeated ones as ranges."""
        stock, last = Stretches(length), None
        for part in (b.slice(at, INDEX_ROWS) for b in batches for at in range(0, b.num_rows, INDEX_ROWS)):
            keys = part.column("key").to_numpy()
            if len(stock) > INDEX_SUFFIXES and keys[-1] != last:
                same = int(np.argmax(keys != last))  # the rest of the key that is being indexed
                stock.add(part.slice(0, same))
                yield stock.repeated()
                stock, part = Stretches(length), part.slice(same)
            stock.add(part)
            last = keys[-1]
        if len(stock):
            yield stock.repeated()

    segments = texts.join(wanted, "id").mapInArrow(cut, "id long, first long, key long, open boolean, parts int, text binary")
    segments = segments.withColumn("share", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return settled.unionByName(segments.repartition("key", "share").sortWithinPartitions("key", "share").mapInArrow(index, "id long, first long, last long"))


def covered(ranges: list[dict], length: int) -> list[tuple[int, int]]:
    """The byte runs covered by suffixes that start in the ranges, joined where they touch."""
    out: list[tuple[int, int]] = []
    for r in sorted((r["first"], r["last"] + length) for r in ranges):
        if out and r[0] <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], r[1]))
        else:
            out.append(r)
    return out


def remove_repeated(docs: DataFrame, length: int = LENGTH, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Remove from every text all bytes covered by a ``length``-byte string that also starts elsewhere in ``docs``.

    Adds ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256`` to every row, and replaces the text
    by what is left (a character cut in two is dropped), or drops it unless ``keep_text``. Matches lie
    within one text; all copies are removed, also those within a text, and texts are judged as they
    came. Null texts count as empty. All rows are kept, repeated ones too: their long texts repeat each
    other. Columns with the added names are replaced, other columns pass through.
    """
    added = ["n_bytes", "n_removed", "n_spans", "kept_sha256"]
    others = [c for c in docs.columns if c not in (text, *added)]
    # own names for the pass through Python, which may clash with none
    rows = docs.select(*[docs[c].alias(f"c{i}") for i, c in enumerate(others)], F.coalesce(docs[text].cast("string"), F.lit("")).alias("text")).withColumn("id", F.xxhash64("text"))
    ranges = repeated_ranges(rows, length).groupBy("id").agg(F.collect_set(F.struct("first", "last")).alias("ranges"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for value, own in zip(batch.column("text"), batch.column("ranges"), strict=True):
                whole = value.as_py().encode()
                gone = covered(own.as_py() or [], length)
                kept = b"".join(whole[a:b] for a, b in zip([0, *[r[1] for r in gone]], [*[r[0] for r in gone], len(whole)], strict=True))
                out.append((kept.decode(errors="ignore") if keep_text else None, len(whole), len(whole) - len(kept), len(gone), hashlib.sha256(kept).hexdigest()))
            types = (pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string())
            columns = [pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)] if out else [pa.array([], t) for t in types]
            passed = [f"c{i}" for i in range(len(others))]
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in passed], *columns], names=[*passed, "kept", *added])

    schema = T.StructType([T.StructField(f"c{i}", docs.schema[c].dataType) for i, c in enumerate(others)])
    for name, kind in zip(["kept", *added], [T.StringType(), *[T.LongType()] * 3, T.StringType()], strict=True):
        schema = schema.add(name, kind)
    result = rows.join(ranges, "id", "left").drop("id").mapInArrow(cut, schema)
    return result.select(*[F.col(f"c{i}").alias(c) for i, c in enumerate(others)], *([F.col("kept").alias(text)] if keep_text else []), *added)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing repeated passages of 400 bytes leaves of every document, with the text that is left."""
    return remove_repeated(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
