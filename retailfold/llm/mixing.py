"""Sample documents so that sources, languages and topics take given shares of the tokens.

Iterative proportional fitting rakes the token totals of all (source, language, topic) cells until
every marginal meets its target; the resulting cell weights say how often a document is taken on average,
which can be more than once where a level is to gain.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from retailfold.llm.words import row_blocks, text_bytes, word_hashes
from retailfold.sources.tables import materialize

TOPICS = 8
TOPIC_DIMENSIONS = 64
#: Target shares are the present shares to this power, made to sum to one: below 1, small levels gain.
TEMPERATURE = 0.7
#: Share of all tokens to keep.
KEEP = 0.8
SWEEPS = 12
#: Sweeps between two writes of the cells, which keep plans short.
SWEEPS_PER_WRITE = 4
#: Cells raked by one task. Up to one task's worth, raking needs no exchange at all.
CELLS_PER_TASK = 1_000_000
#: Cell tables of at most so many rows (a few megabytes) are broadcast to the documents.
BROADCAST_CELLS = 50_000


def word_projection(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A random projection of every text's word frequencies, of unit length, and its number of words."""
    hashes, offsets = word_hashes(*text_bytes(texts), lower=True)
    n_words = np.diff(offsets)
    at = np.repeat(np.arange(len(texts)), n_words) * TOPIC_DIMENSIONS + (hashes >> np.uint64(8) & np.uint64(TOPIC_DIMENSIONS - 1)).astype(np.int64)
    sign = (hashes & np.uint64(1)).astype(np.float64) * 2 - 1
    x = np.bincount(at, sign, len(texts) * TOPIC_DIMENSIONS).reshape(-1, TOPIC_DIMENSIONS)
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9), n_words


def topic_centers(docs: DataFrame, topics: int = TOPICS) -> np.ndarray:
    """Cluster all documents by their words; returns the cluster centres."""

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_blocks(batch, "text"):
                x, n_words = word_projection(part.column("text"))
                x = x[n_words > 0]
                yield pa.RecordBatch.from_arrays([pa.array(x.tolist(), pa.list_(pa.float64()))], names=["x"])

    rows = materialize(docs.select(F.col("text").cast("string").alias("text")).mapInArrow(project, "x array<double>").select(array_to_vector("x").alias("features")))
    if rows.isEmpty():
        return np.zeros((1, TOPIC_DIMENSIONS))
    return np.array(KMeans(k=topics, seed=1, maxIter=10).fit(rows).clusterCenters())


def add_topics(docs: DataFrame, centers: np.ndarray) -> DataFrame:
    """Add ``topic``, the nearest centre, and ``tokens``, the number of words, to every row."""
    docs = docs.drop("topic", "tokens")
    schema = docs.withColumns({"topic": F.lit(None).cast("int"), "tokens": F.lit(None).cast("long")}).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_blocks(batch, "text"):
                x, n_words = word_projection(part.column("text"))
                topic = np.argmin((centers**2).sum(1) - 2 * x @ centers.T, axis=1).astype(np.int32)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(topic), pa.array(n_words.astype(np.int64))], names=[*part.schema.names, "topic", "tokens"])

    return docs.mapInArrow(run, schema)


def target_share(cells: DataFrame, column: str, total: float, temperature: float, targets: dict | None) -> Column:
    """The share of tokens that a cell's level of ``column`` is to have."""
    if targets is not None:
        whole = sum(targets.values())
        pairs = [F.lit(x) for level, share in targets.items() for x in (str(level), share / whole)]
        return F.coalesce(F.create_map(*pairs)[F.coalesce(F.col(column).cast("string"), F.lit(""))], F.lit(0.0))
    norm = cells.groupBy(column).agg(F.sum("tokens").alias("n")).agg(F.sum(F.pow(F.col("n") / total, F.lit(temperature)))).first()[0]
    return F.pow(F.sum("tokens").over(Window.partitionBy(column)) / total, F.lit(temperature)) / norm


def rake(cells: DataFrame, columns: list[str], temperature: float = TEMPERATURE, targets: dict[str, dict] | None = None) -> DataFrame:
    """Add ``weight`` to cells of (``columns``..., tokens > 0), so that tokens x weight meets every column's target shares.

    ``targets`` may give a column's shares by level (as text; null is the empty text); other columns
    get tempered ones. Levels without a target get weight 0. Weights keep the total of tokens.
    """
    n_cells, total = cells.agg(F.count("*"), F.sum("tokens").cast("double")).first()
    cells = materialize(cells.coalesce(-(-n_cells // CELLS_PER_TASK)))
    cells = cells.withColumns({f"_{c}": target_share(cells, c, total, temperature, (targets or {}).get(c)) for c in columns}).withColumn("weight", F.lit(1.0))
    for sweep in range(1, SWEEPS + 1):
        for c in columns:
            now = F.sum(F.col("tokens") * F.col("weight")).over(Window.partitionBy(c))
            cells = cells.withColumn("weight", F.when(now > 0, F.col("weight") * F.col(f"_{c}") * total / now).otherwise(0.0))
        if sweep % SWEEPS_PER_WRITE == 0:
            cells = materialize(cells)
    return cells.drop(*[f"_{c}" for c in columns])


def mix_documents(docs: DataFrame, columns: list[str], temperature: float = TEMPERATURE, targets: dict[str, dict] | None = None, keep: float = KEEP) -> DataFrame:
    """Add ``weight``, ``probability``, ``copies`` and ``sampled`` to ``docs``, which has ``doc_id``, ``tokens`` and ``columns``.

    ``copies`` says how often the mixture takes a document, and ``sampled`` whether it does at all.
    ``probability`` is the expected number of copies, ``keep`` times the weight: below 1 the chance to be
    taken; above 1 the document is repeated, as its cell has too few tokens for its target. The copies
    thus meet every target share and hold ``keep`` of all tokens, up to the luck of the draw.

    Null levels form a level of their own. Documents without tokens carry no weight in the mixture:
    weight and probability are 0 and they are not sampled. A document's draw depends on its id alone,
    so runs repeat and repeated rows share their fate. Columns with the added names are replaced.
    """
    docs = docs.drop("weight", "probability", "copies", "sampled")
    cells = materialize(docs.where("tokens > 0").groupBy(*columns).agg(F.sum("tokens").alias("tokens")))
    if cells.isEmpty():
        return docs.withColumns({"weight": F.lit(0.0), "probability": F.lit(0.0), "copies": F.lit(0).cast("long"), "sampled": F.lit(False)})
    cells = materialize(rake(cells, columns, temperature, targets).withColumn("probability", F.col("weight") * keep)).drop("tokens")
    cells = cells.toDF(*[f"_{c}" for c in columns], "weight", "probability")
    if cells.count() <= BROADCAST_CELLS:
        cells = F.broadcast(cells)
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns]
    joined = docs.join(cells, same, "left").drop(*[f"_{c}" for c in columns])
    draw = F.pmod(F.xxhash64("doc_id", F.lit("mixture")), F.lit(1 << 40)) / float(1 << 40)
    there = F.col("tokens") > 0
    joined = joined.withColumns({c: F.when(there, F.col(c)).otherwise(0.0) for c in ("weight", "probability")})
    return joined.withColumn("copies", F.ceil(F.col("probability") - draw).cast("long")).withColumn("sampled", F.col("copies") > 0)


def shares(mixed: DataFrame, column: str) -> DataFrame:
    """The share of tokens that every level of ``column`` has in the documents, is to have and has in the mixture."""
    sums = {"present": F.col("tokens"), "target": F.col("tokens") * F.col("weight"), "reached": F.col("tokens") * F.col("copies")}
    levels = mixed.groupBy(column).agg(*[F.sum(x).cast("double").alias(name) for name, x in sums.items()])
    totals = levels.agg(*[F.sum(name).alias(f"_{name}") for name in sums])
    return levels.crossJoin(F.broadcast(totals)).select(column, *[F.try_divide(name, f"_{name}").alias(name) for name in sums])


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sampling decision on every document, raked to tempered shares of source, language and topic."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "source", "lang", "text")
    rows = materialize(add_topics(docs, topic_centers(docs)).drop("text"))
    return mix_documents(rows, ["source", "lang", "topic"])
