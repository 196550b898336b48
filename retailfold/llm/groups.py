"""Shared steps for operators on pairs: bounded blocks of large groups, and connected components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailfold.sources.tables import materialize


def in_blocks(rows: DataFrame, key: str, salt: str, most: int, items: Column | int = 1) -> DataFrame:
    """Split groups of more than ``most`` rows so that every pair of a group's rows still meets in one block.

    A group of n parts becomes the blocks (i, j) with i <= j; a row of part i goes to every block that
    names i. Adds ``block`` (a long naming the block across all groups) and ``part``. Rows of one part
    are to be compared with each other only in the block (i, i), which is where ``part`` is -1.
    Groups of a single item have no pairs and are dropped; ``items`` counts those of a row.
    """
    sizes = rows.groupBy(key).agg(F.count("*").alias("count"), F.sum(items if isinstance(items, Column) else F.lit(items)).alias("items")).where("items > 1").select(F.col(key).alias("_key"), F.ceil(F.col("count") / most).cast("int").alias("_parts"))
    split = rows.join(sizes, F.col(key) == F.col("_key")).withColumn("_own", F.pmod(F.xxhash64(salt, F.lit(7)), F.col("_parts")).cast("int"))
    split = split.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
    block = F.xxhash64("_key", F.least("_own", "_other"), F.greatest("_own", "_other"))
    return split.withColumn("block", block).withColumn("part", F.when(F.col("_own") == F.col("_other"), -1).otherwise(F.col("_own"))).drop("_key", "_parts", "_own", "_other")


def runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of each key, from batches that are sorted by it."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(), len(values)]
        if held and held[-1].column(key)[-1].as_py() != values[0]:
            yield pa.Table.from_batches(held)
            held = []
        for a, b in zip(cuts, cuts[1:], strict=False):
            held.append(batch.slice(a, b - a))
            if b < len(values):
                yield pa.Table.from_batches(held)
                held = []
    if held:
        yield pa.Table.from_batches(held)


def local_roots(left: np.ndarray, right: np.ndarray, n: int) -> np.ndarray:
    """For n items and links between them, the smallest item of everyone's component."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, root[left], low)
        np.minimum.at(new, root[right], low)
        new = new[new]
        new = np.minimum(new, new[root])
        if (new == root).all():
            return root
        root = new


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b): the smallest node reachable from it.

    Each step joins every group of linked nodes to the neighbour with the smallest hash and contracts
    the links, which takes a number of steps logarithmic in the longest chain. Steps are written to
    the shared checkpoint folder.
    """
    links = materialize(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    labels = links.select(F.col("a").alias("node")).union(links.select("b")).distinct().withColumn("label", F.col("node"))
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        target = F.min(F.struct(F.xxhash64("b").alias("order"), F.col("b").alias("node"))).alias("_best")
        moves = both.groupBy("a").agg(target).select("a", F.when(F.xxhash64("a") > F.col("_best.order"), F.col("_best.node")).otherwise(F.col("a")).alias("to"))
        moves = materialize(moves.where("a <> to"))
        first, second = moves.toDF("a", "_a"), moves.toDF("b", "_b")
        labels = materialize(labels.join(moves.toDF("label", "_to"), "label", "left").select("node", F.coalesce("_to", "label").alias("label")))
        links = links.join(first, "a", "left").join(second, "b", "left").select(F.coalesce("_a", "a").alias("a"), F.coalesce("_b", "b").alias("b"))
        links = materialize(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    return labels.join(labels.groupBy("label").agg(F.min("node").alias("component")), "label").select("node", "component")
