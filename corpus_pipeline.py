"""Prepare a training corpus from raw documents: filter, remove duplicates, mix and pack.

Each stage takes the documents that the one before it kept. ``run`` writes every stage's result as
Parquet to the cluster's shared folder and reads it again, so a lost executor never sends the job back
beyond the current stage.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailfold.llm import jaccard_join, mixing, packing, quality_rules, repeated_text
from retailfold.sources.tables import shared_dir

#: Passages of so many bytes (about 40 words) that occur in several places are removed.
PASSAGE_BYTES = 250


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that pass the quality rules."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return quality_rules.apply_quality_rules(docs, quality_rules.train(docs, labels)).where("kept").select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each group linked by similar texts; one row for each id and text."""
    rows = docs.withColumn("_row", F.xxhash64("doc_id", "text"))  # an id may stand on several texts
    found = jaccard_join.join_similar(rows.select(F.col("_row").alias("doc_id"), "text")).toDF("_row", "n_shingles", "_group")
    ids = rows.select("_row", "doc_id").distinct()
    first = found.join(ids, "_row").groupBy("_group").agg(F.min(F.struct("doc_id", "_row")).alias("first"))
    # copies of a row go last, so that texts are moved once
    return rows.join(first.select("first._row"), "_row", "left_semi").dropDuplicates(["_row"]).select(docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents without the long passages that occur elsewhere too; documents with nothing left go."""
    left = repeated_text.remove_repeated(docs, PASSAGE_BYTES)
    return left.withColumn("n_chars", F.length("text").cast("long")).where(F.col("text").rlike(r"\S")).select(docs.columns)


def mix_to_targets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """A sample in which sources, languages and topics take their target shares; scarce documents are repeated."""
    rows = mixing.add_topics(docs, mixing.topic_centers(docs))
    mixed = mixing.mix_documents(rows, ["source", "lang", "topic"]).where("sampled")
    return mixed.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of all documents in training sequences, with their token ids."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), with_ids=True)


STAGES = [
    ("quality rules", keep_good_quality),
    ("similar documents", keep_one_of_similar),
    ("repeated passages", remove_repeated_passages),
    ("mixture", mix_to_targets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``data_dir``; returns the packed pieces."""
    folder = os.path.join(shared_dir(spark), f"corpus-{uuid.uuid4().hex}")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, str(number))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
