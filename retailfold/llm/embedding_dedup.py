"""Link embeddings that point the same way, found by Euclidean p-stable hashing.

Normalised vectors are projected on random directions and quantised; several quantised projections
together name a bucket, and several such tables give close vectors many chances to meet. Vectors that
meet are compared by their exact cosine.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailfold.llm.groups import components, in_blocks, local_roots, runs
from retailfold.llm.words import mix
from retailfold.sources.tables import materialize

#: Width of a quantisation step, for unit vectors.
WIDTH = 2.5
#: Unrelated vectors that share a bucket, on average.
BUCKET_ROWS = 256
#: Least chance that a pair exactly at the threshold meets in some table; closer pairs meet more surely.
RECALL = 0.97
#: Most rows compared at once.
BLOCK_ROWS = 1024


def same_step(distance: float) -> float:
    """The chance that two points at this distance fall into the same step of one projection."""
    r = WIDTH / distance
    return math.erf(r / math.sqrt(2)) - math.sqrt(2 / math.pi) / r * (1 - math.exp(-r * r / 2))


def plan_tables(n_rows: int, cosine: float) -> tuple[int, int]:
    """Projections for each table, and tables, so that buckets stay small and ``RECALL`` is reached."""
    far, near = same_step(math.sqrt(2)), same_step(max(math.sqrt(2 - 2 * cosine), 1e-6))
    projections = max(1, math.ceil(math.log(max(n_rows / BUCKET_ROWS, 1)) / -math.log(far)))
    return projections, max(1, math.ceil(math.log(1 - RECALL) / math.log(1 - near**projections)))


def bucket_codes(vectors: np.ndarray, projections: int, tables: int) -> np.ndarray:
    """The bucket of every unit vector in every table."""
    rng = np.random.default_rng(vectors.shape[1])
    directions = rng.normal(size=(vectors.shape[1], projections * tables))
    steps = np.floor((vectors @ directions + rng.uniform(0, WIDTH, projections * tables)) / WIDTH).astype(np.int64).astype(np.uint64)
    codes = np.zeros((len(vectors), tables), np.uint64) + np.arange(1, tables + 1, dtype=np.uint64) * np.uint64(1_000_003) + np.uint64(vectors.shape[1])
    for k in range(projections):
        codes = mix(codes * np.uint64(31) + steps[:, k::projections])
    return codes.view(np.int64)


def link_embeddings(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", cosine: float = 0.9) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row: the vectors of cosine ``cosine`` or more to it.

    Null, empty and zero vectors and those with null or non-finite components link with nothing, nor
    do vectors of different lengths. Equal vectors are linked at once and compared with others as one.
    Rows that repeat an id count as one vector each and share the component. Pairs found are checked
    exactly in double precision; a pair at the threshold is found with a chance of ``RECALL``.
    """
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(embedding).cast("array<double>").alias("v"))
    usable = F.coalesce(F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0), F.lit(False))
    rows = materialize(rows.select("vec_id", F.when(usable, F.col("v")).alias("v"), F.when(usable, F.xxhash64("v")).alias("h1"), F.when(usable, F.hash("v")).alias("h2")))
    classes = materialize(rows.where("v is not null").groupBy("h1", "h2").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("v").alias("v")))
    projections, tables = plan_tables(classes.count(), cosine)

    def hash_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, copies = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("id", "copies"))
            column = batch.column("v")
            lengths = np.diff(column.offsets.to_numpy())
            flat = column.flatten().to_numpy(zero_copy_only=False)
            starts = np.concatenate([[0], np.cumsum(lengths)])
            for width in np.unique(lengths):
                own = np.flatnonzero(lengths == width)
                for at in range(0, len(own), 2048):
                    part = own[at : at + 2048]
                    x = flat[starts[part][:, None] + np.arange(width)]
                    x = x / np.abs(x).max(1, keepdims=True)
                    x = x / np.linalg.norm(x, axis=1, keepdims=True)
                    codes = bucket_codes(x, projections, tables)
                    for table in range(tables):
                        columns = [ids[part], copies[part], codes[:, table], np.full(len(part), table, np.int32)]
                        yield pa.RecordBatch.from_arrays(
                            [*map(pa.array, columns), pa.array([c.tobytes() for c in codes[:, :table]], pa.binary()), pa.array([r.tobytes() for r in x], pa.binary())],
                            names=["id", "copies", "bucket", "table", "earlier", "x"],
                        )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in runs(batches, "block"):
            ids, copies, part = (run.column(c).to_numpy() for c in ("id", "copies", "part"))
            x = np.frombuffer(b"".join(run.column("x").to_pylist())).reshape(len(ids), -1)
            earlier = np.frombuffer(b"".join(run.column("earlier").to_pylist()), np.int64).reshape(len(ids), -1)
            found = np.triu(x @ x.T >= cosine, 1)
            if part[0] != -1:
                found &= part[:, None] != part[None, :]
            a, b = np.nonzero(found)
            if not len(a):
                continue
            new = np.ones(len(a), bool)  # a pair counts in the first table where it meets
            for codes in earlier.T:
                new &= codes[a] != codes[b]
            links = np.bincount(a[new], copies[b[new]], len(ids)) + np.bincount(b[new], copies[a[new]], len(ids))
            root = ids[local_roots(a, b, len(ids))]
            there = np.flatnonzero((links > 0) | (root != ids))
            yield pa.RecordBatch.from_arrays([pa.array(ids[there]), pa.array(root[there]), pa.array(links[there].astype(np.int64))], names=["a", "b", "links"])

    hashed = classes.select("id", "copies", "v").mapInArrow(hash_rows, "id long, copies long, bucket long, table int, earlier binary, x binary")
    blocks = in_blocks(hashed, "bucket", "id", BLOCK_ROWS).select("block", "part", "id", "copies", "earlier", "x")
    found = materialize(blocks.repartition("block").sortWithinPartitions("block", "id").mapInArrow(compare, "a long, b long, links long"))
    joined = components(found.select("a", "b")).toDF("id", "component_id")
    others = found.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("others"))
    per_class = classes.drop("v").join(others, "id", "left").join(joined, "id", "left")
    per_class = per_class.select("h1", "h2", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
    out = rows.select("vec_id", "h1", "h2").join(per_class, ["h1", "h2"], "left")
    out = out.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    return out.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def embedding_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate links and components of all embeddings."""
    return link_embeddings(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
