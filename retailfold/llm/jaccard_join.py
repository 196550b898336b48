"""Link documents whose sets of word shingles are similar: a grouped prefix join.

Two sets of Jaccard similarity t or more share a shingle among the first n - ceil(t n) + 1 of each, in
any common order. With the rarest shingles first, those prefixes meet few strangers. Documents with
the same prefix and size form one group; pairs of groups that meet are filtered by size and position,
then expanded to their members, filtered by a sketch and verified exactly.

Shingles that occur in one text only can be in no intersection. A first exchange finds the others, so
that all later steps handle only texts that can have a partner, with their shared shingles alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailfold.llm.groups import components, in_blocks, runs
from retailfold.llm.words import row_blocks, text_bytes, windows, word_hashes
from retailfold.sources.tables import materialize

SHINGLE_WORDS = 5
#: Least Jaccard similarity, in percent.
PERCENT = 80
#: Shingles in this share of all texts or more skip the exchange: they are known to be shared, and come last in the order.
HOT_SHARE = 1 / 256
#: Texts and shingles packed into one row of the exchange, at most. A text's number there has 16 bits.
PACK_TEXTS, PACK_SHINGLES = 50_000, 4_000_000
#: Most texts read at once, however large Arrow batches are; texts of a pack are numbered with 16 bits.
BATCH_TEXTS = 10_000
TEXTS_PER_PART = 4_000
#: Members of a group in one row, and rows compared at once.
GROUP_MEMBERS, BLOCK_ROWS = 16, 1024
SKETCH_WORDS = 8

_LOW = np.uint64(0xFFFF)
_BITS = np.uint64(16)
_HOT = 0xFFFF


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The distinct shingles of every text as sorted 48-bit hashes."""
    found, offsets = windows(*word_hashes(*text_bytes(texts), lower=True), SHINGLE_WORDS)
    found >>= _BITS
    return [np.unique(found[a:b]) for a, b in zip(offsets, offsets[1:], strict=False)]


def hot_shingles(texts: DataFrame) -> tuple[np.ndarray, int]:
    """The shingles found in about ``HOT_SHARE`` of all texts or more, and the number of texts.

    At most 2 / ``HOT_SHARE`` times the mean set size can be that frequent, so the list stays small.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_blocks(batch, "text"):
                sets = shingle_sets(part.column("text"))
                shingle, n = np.unique(np.concatenate(sets), return_counts=True)
                often = n >= max(8, len(sets) * HOT_SHARE)
                yield pa.RecordBatch.from_arrays([pa.array([-1, *shingle[often].astype(np.int64)]), pa.array([len(sets), *n[often]], pa.int64())], names=["shingle", "n"])

    counts = materialize(texts.mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n")))
    n_texts = (counts.where("shingle = -1").first() or [0, 0])[1]
    hot = counts.where((F.col("shingle") >= 0) & (F.col("n") >= max(8, n_texts * HOT_SHARE / 2))).select("shingle").collect()
    return np.sort(np.array([r[0] for r in hot], np.uint64)), n_texts


def split_by(part: np.ndarray, *columns: np.ndarray) -> Iterator[tuple]:
    """The rows of each part; ``part`` is sorted."""
    cuts = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1).tolist(), len(part)] if len(part) else []
    for a, b in zip(cuts, cuts[1:], strict=False):
        yield int(part[a]), *[c[a:b] for c in columns]


def packed(rows: list[tuple[int, bool, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    part, ready, texts, values = zip(*rows, strict=True) if rows else ([], [], [], [])
    columns = [pa.array(part, pa.int32()), pa.array(ready, pa.bool_()), *[pa.array([x.tobytes() for x in c], pa.binary()) for c in (texts, values)]]
    return pa.RecordBatch.from_arrays(columns, names=["part", "ready", "texts", "values"])


def shared_shingles(texts: DataFrame) -> DataFrame:
    """(id, n, shared) for every distinct id of ``texts`` (id, text): the set's size and its shingles that other texts have too.

    ``shared`` is ordered from rare to frequent, and null where it is too small for any partner.
    Texts with the same id must be equal; they count once.
    """
    hot, n_texts = hot_shingles(texts)
    spark = texts.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-n_texts // TEXTS_PER_PART))
    shared_hot = spark.sparkContext.broadcast(hot)
    schema = "part int, ready boolean, texts binary, values binary"

    def pack(ids: list[int], sets: list[np.ndarray]) -> pa.RecordBatch:
        """Values not ready are shingle and number in ``texts``; ready ones, by text, are shingle and frequency, or set size and 0."""
        ids = np.array(ids, np.int64)
        size = np.array([len(s) for s in sets], np.uint64)
        shingle, own = np.concatenate(sets), np.repeat(np.arange(len(sets), dtype=np.uint64), size.astype(np.int64))
        is_hot = np.isin(shingle, shared_hot.value)
        known_ids = np.concatenate([ids, ids[own[is_hot].astype(np.int64)]])
        known = np.concatenate([size << _BITS, shingle[is_hot] << _BITS | np.uint64(_HOT)])
        order = np.argsort(known_ids % parts, kind="stable")
        rows = [(p, True, i, v) for p, i, v in split_by((known_ids % parts)[order], known_ids[order], known[order])]
        values = np.sort(shingle[~is_hot] << _BITS | own[~is_hot])
        part = (values >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
        return packed(rows + [(p, False, ids, v) for p, v in split_by(part, values)])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, sets, n = [], [], 0
        for batch in (b.slice(at, BATCH_TEXTS) for b in batches for at in range(0, b.num_rows, BATCH_TEXTS)):
            for block in row_blocks(batch, "text"):
                ids += block.column("id").to_pylist()
                sets += (new := shingle_sets(block.column("text")))
                n += sum(map(len, new))
                if n >= PACK_SHINGLES or len(ids) > PACK_TEXTS - BATCH_TEXTS:
                    yield pack(ids, sets)
                    ids, sets, n = [], [], 0
        if ids:
            yield pack(ids, sets)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Find the shingles of a part that several texts have, and send them on by text."""
        for run in runs(batches, "part"):
            ready = run.column("ready").to_numpy()
            yield from run.filter(pa.array(ready)).to_batches()
            ids, values = [], []
            for text, value in zip(*(run.filter(pa.array(~ready)).column(c) for c in ("texts", "values")), strict=True):
                values.append(np.frombuffer(value.as_py(), np.uint64))
                ids.append(np.frombuffer(text.as_py(), np.int64)[(values[-1] & _LOW).astype(np.int64)])
            if not values:
                continue
            shingle, text = np.concatenate(values) >> _BITS, np.concatenate(ids)
            del values, ids
            order = np.argsort(shingle)
            shingle, text = shingle[order], text[order]
            again = np.concatenate([[False], shingle[1:] == shingle[:-1]])
            again[:-1] |= again[1:]
            shingle, text = shingle[again], text[again]
            order = np.lexsort((text, shingle))
            shingle, text = shingle[order], text[order]
            new = np.ones(len(shingle), bool)
            new[1:] = (shingle[1:] != shingle[:-1]) | (text[1:] != text[:-1])
            shingle, text = shingle[new], text[new]
            _, at, n = np.unique(shingle, return_inverse=True, return_counts=True)
            n = n[at]
            value = shingle << _BITS | np.minimum(n, _HOT - 1).astype(np.uint64)
            several = n > 1
            text, value = text[several], value[several]
            order = np.argsort(text % parts, kind="stable")
            yield packed([(p, True, i, v) for p, i, v in split_by((text % parts)[order], text[order], value[order])])

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in runs(batches, "part"):
            ids = np.frombuffer(b"".join(run.column("texts").to_pylist()), np.int64)
            values = np.frombuffer(b"".join(run.column("values").to_pylist()), np.uint64)
            order = np.lexsort((values >> _BITS, values & _LOW, ids))
            ids, values = ids[order], values[order]
            new = np.ones(len(ids), bool)
            new[1:] = (ids[1:] != ids[:-1]) | (values[1:] != values[:-1])
            out = []
            for text, own in split_by(ids[new], values[new]):
                n, shared = int(own[0] >> _BITS), own[1:] >> _BITS
                out.append((text, n, shared.astype(np.int64).tolist() if n and 100 * len(shared) >= PERCENT * n else None))
            columns = zip(*out, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.list_(pa.int64())), strict=True)], names=["id", "n", "shared"])

    sent = texts.mapInArrow(send, schema).repartition(parts, "part").sortWithinPartitions("part").mapInArrow(match, schema)
    return sent.repartition(parts, "part").sortWithinPartitions("part").mapInArrow(assemble, "id long, n long, shared array<long>")


def candidates(members: DataFrame, star: bool) -> DataFrame:
    """Pairs (a, b) of ``members`` (id, n, shared, label) that share a prefix shingle, differ in label and pass all filters.

    With ``star``, each member only meets the most central member of each shingle's list, the one in
    which the shingle comes first, and keeps the closest of those.
    """
    private = F.col("n") - F.size("shared")
    length = F.col("n") - F.ceil(F.col("n") * PERCENT / F.lit(100)) + 1 - private
    members = members.withColumn("private", private).withColumn("prefix", F.slice("shared", 1, F.greatest(length.cast("int"), F.lit(0)))).where("size(prefix) > 0")

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace the shared shingles by the parity of those that fall on each of 64 x ``SKETCH_WORDS`` bits."""
        for batch in batches:
            sketches = []
            for shared in batch.column("shared"):
                bits = np.bincount(np.array(shared.values.to_numpy(), np.int64) % (64 * SKETCH_WORDS), minlength=64 * SKETCH_WORDS) & 1
                sketches.append(np.packbits(bits.astype(np.uint8)).tobytes())
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in ("id", "label", "n", "private", "prefix")], pa.array(sketches, pa.binary())], names=["id", "label", "n", "private", "prefix", "sketch"])

    sketched = members.select("id", "label", "n", "private", "prefix", "shared").mapInArrow(sketch, "id long, label long, n long, private long, prefix array<long>, sketch binary")
    keys = ["n", "private", "prefix", "salt"]
    groups = sketched.withColumn("salt", F.lit(0)).groupBy(*keys[:-1]).agg(F.count("*").alias("size")).select(*[F.col(c).alias(f"_{c}") for c in keys[:-1]], "size")
    salted = sketched.join(groups, [F.col(c) == F.col(f"_{c}") for c in keys[:-1]]).withColumn("salt", F.pmod(F.xxhash64("id"), F.ceil(F.col("size") / GROUP_MEMBERS)))
    grouped = salted.groupBy(*keys).agg(F.min("id").alias("group"), F.collect_list(F.struct("id", "label", "sketch")).alias("members"))
    lists = materialize(grouped).select("group", "n", "private", "members", F.posexplode("prefix").alias("position", "shingle"))

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in runs(batches, "block"):
            part, group_n, private, position = (run.column(c).to_numpy() for c in ("part", "n", "private", "position"))
            inner = run.column("members").combine_chunks()
            own = np.repeat(np.arange(len(run)), np.diff(inner.offsets.to_numpy()))
            flat = inner.flatten()
            ids, labels = (flat.field(c).to_numpy(zero_copy_only=False) for c in ("id", "label"))
            if (labels == labels[0]).all() or star and part[0] != -1:
                continue
            sketches = np.frombuffer(b"".join(flat.field("sketch").to_pylist()), np.uint64).reshape(len(ids), -1)
            n, private, part = group_n[own], private[own], part[own]
            rest = n - private - position[own]
            center = int(np.lexsort((ids, private + position[own]))[0])
            found = []
            for i in [center] if star else range(len(ids) - 1):
                j = np.flatnonzero(ids != ids[i]) if star else np.arange(i + 1, len(ids))
                j = j[(labels[j] != labels[i]) & ((part[j] == -1) | (part[j] != part[i]))]
                both = n[j] + n[i]
                j = j[(100 * np.minimum(n[j], n[i]) >= PERCENT * np.maximum(n[j], n[i])) & ((100 + PERCENT) * np.minimum(rest[j], rest[i]) >= PERCENT * both)]
                if len(j):
                    apart = private[j] + private[i] + np.bitwise_count(sketches[j] ^ sketches[i]).sum(1, dtype=np.int64)
                    close = (100 + PERCENT) * (n[j] + n[i] - apart) >= 2 * PERCENT * (n[j] + n[i])
                    found.append((ids[j[close]], np.full(close.sum(), ids[i]), apart[close]))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)], names=["a", "b", "apart"])

    blocks = in_blocks(lists, "shingle", "group", BLOCK_ROWS, F.size("members")).select("block", "part", "n", "private", "position", "members")
    pairs = blocks.repartition("block").sortWithinPartitions("block").mapInArrow(meet, "a long, b long, apart long")
    if star:
        return pairs.groupBy("a").agg(F.min_by("b", F.struct("apart", "b")).alias("b"))
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def verified(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """The pairs whose sets reach the similarity, by their exact intersection."""
    a = members.select(F.col("id").alias("a"), F.col("n").alias("_n"), F.col("shared").alias("_shared"))
    b = members.select(F.col("id").alias("b"), "n", "shared")
    overlap = F.size(F.array_intersect("_shared", "shared"))
    return pairs.join(a, "a").join(b, "b").where(100 * overlap >= PERCENT * (F.col("n") + F.col("_n") - overlap)).select("a", "b")


def join_similar(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs``.

    Words are lower-cased in A-Z; a document's set holds its distinct five-word shingles, or its whole
    word sequence if shorter. Documents are linked when their sets' Jaccard similarity is 0.8 or more;
    ``component_id`` is the smallest id reachable by links. Null texts and texts without words have
    empty sets and are linked with nothing. Equal texts are handled as one and all get its result;
    rows that repeat an id are allowed. Shingles are told apart by 48-bit hashes.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text")).withColumn("id", F.xxhash64("text"))
    sets = materialize(shared_shingles(rows.select("id", "text")))
    members = sets.where("shared is not null")
    links = materialize(verified(candidates(members.withColumn("label", F.col("id")), star=True), members))
    labels = components(links).toDF("id", "label")
    labelled = members.join(labels, "id", "left").withColumn("label", F.coalesce("label", "id"))
    rest = verified(candidates(labelled.select("id", "n", "shared", "label"), star=False), members)
    labels = components(links.union(rest)).toDF("id", "label")
    texts = rows.select("doc_id", "id").join(sets.select("id", "n").join(labels, "id", "left"), "id")
    texts = materialize(texts.select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.coalesce("label", "id")).alias("label")))
    smallest = texts.where("label is not null").groupBy("label").agg(F.min("doc_id").alias("component_id"))
    return texts.join(smallest, "label", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of near-duplicate documents."""
    return join_similar(spark.read.parquet(f"{data_dir}/documents.parquet"))
