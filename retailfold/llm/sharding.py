"""Divide documents over shards of near equal size, keeping groups of equal texts together.

Longest-processing-time scheduling: the heaviest groups go first, each to the shard with the least
load so far, which a heap finds.
"""

from __future__ import annotations

import heapq
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from retailfold.sources.tables import materialize

#: Scheduled items for each shard. Groups above the average item are scheduled on their own, the
#: others in bundles, so that the schedule's length depends on the number of shards alone.
ITEMS_PER_SHARD = 256
#: Rows numbered by one task at most, on average.
ROWS_PER_TASK = 50_000


def schedule(items: list[tuple[int, str]], n_shards: int) -> dict[str, int]:
    """Give (size, name) items to shards, largest first, each to the least loaded shard; ties by name and shard number."""
    loads = [(0, shard) for shard in range(n_shards)]
    out = {}
    for size, name in sorted(items, key=lambda x: (-x[0], x[1])):
        load, shard = heapq.heappop(loads)
        out[name] = shard
        heapq.heappush(loads, (load + size, shard))
    return out


def assign_shards(rows: DataFrame, group: str, size: str, n_shards: int, order: list[str]) -> DataFrame:
    """Add ``shard`` (0 to ``n_shards`` - 1) and ``slot`` (the row's gapless number in its shard).

    Rows with the same ``group`` share a shard; a null group is one group. Shards' sums of ``size``
    differ by about one part in ``ITEMS_PER_SHARD`` or, where a single group exceeds a shard's fair
    part, by as much as that group makes unavoidable. ``order`` numbers the rows within a piece of a
    shard; rows equal in all of it are interchangeable. An empty input gives an empty result.
    ``rows`` is read several times: pass a stored table or a narrow one. Columns named ``shard`` or
    ``slot`` are replaced.
    """
    spark = rows.sparkSession
    rows = rows.drop("shard", "slot")
    n_bundles = n_shards * ITEMS_PER_SHARD
    bundle = F.concat(F.lit("b"), F.pmod(F.xxhash64(group), F.lit(n_bundles)))
    total, n_rows = rows.agg(F.coalesce(F.sum(size), F.lit(0)), F.count("*")).first()
    groups = rows.groupBy(group).agg(F.sum(size).alias("_size"))
    # At most n_bundles groups can exceed the average bundle, so both lists are bounded.
    own = groups.where(F.col("_size") > total / n_bundles).withColumn("_item", F.concat(F.lit("g"), F.coalesce(F.col(group).cast("string"), F.lit(""))))
    rest = groups.where(F.col("_size") <= total / n_bundles).groupBy(bundle.alias("_item")).agg(F.sum("_size").alias("_size"))
    items = [(r["_size"], r["_item"]) for r in own.select("_item", "_size").unionByName(rest).collect()]
    shards = spark.createDataFrame(list(schedule(items, n_shards).items()), "_item string, shard int")

    large = own.select(group).withColumn("_own", F.lit(True))
    item = F.when(F.col("_own"), F.concat(F.lit("g"), F.coalesce(F.col(group).cast("string"), F.lit("")))).otherwise(bundle)
    placed = (
        rows.join(F.broadcast(large.withColumnRenamed(group, "_group")), F.col(group).eqNullSafe(F.col("_group")), "left")
        .withColumn("_item", item)
        .join(F.broadcast(shards), "_item")
        .drop("_item", "_own", "_group")
    )
    return number_rows(placed, "shard", "slot", n_rows, n_shards, order)


def number_rows(rows: DataFrame, key: str, name: str, n_rows: int, n_keys: int, order: list[str]) -> DataFrame:
    """Number the rows of each ``key`` from 0 without gaps, each key's rows being numbered by several tasks."""
    pieces = max(1, math.ceil(n_rows / n_keys / ROWS_PER_TASK), min(16, n_rows // 1000))
    piece: Column = F.pmod(F.xxhash64(*order), F.lit(pieces))
    pieced = rows.withColumn("_piece", piece)
    before = Window.partitionBy(key).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = pieced.groupBy(key, "_piece").count().select(key, "_piece", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy(key, "_piece").orderBy(*order))
    return pieced.withColumn("_row", within).join(starts, [key, "_piece"]).withColumn(name, F.col("_start") + F.col("_row") - 1).drop("_piece", "_start", "_row")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of near equal size in bytes, equal texts together."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    text = F.coalesce("text", F.lit(""))
    rows = materialize(
        docs.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.md5(text.cast("binary")).alias("text_digest"))
    )
    placed = assign_shards(rows, "text_digest", "size", 40, ["doc_id", "size", "text_crc32", "text_digest"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
