"""Ranked lexical search without random access: lists sorted by impact, read from the top.

Documents are first reduced to their counts of the searched terms. Every task then turns the documents
it holds, a bounded number at a time, into one list per term sorted by impact, and answers all queries:
it reads the lists in steps from the highest impact down and keeps for every document seen a lower and
an upper bound of its score, until the best documents, their order and their scores are settled. The
best of all tasks are merged at the end, so no task sees all documents of a frequent term.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailfold.llm.words import row_blocks, text_bytes, word_hashes
from retailfold.sources.tables import materialize

#: Entries of the lists that a task holds at once.
LIST_ENTRIES = 1 << 20
#: Each step reads the lists down to this part of the last step's impact.
STEP = 8
#: Bytes of query text answered in one pass over the documents; more queries take more passes.
QUERY_BYTES = 16 << 20

#: Letters and digits of ASCII in lower case, and all bytes of other characters; the rest separates terms.
_TERM_BYTES = np.full(256, 32, np.uint8)
for _b in [*range(48, 58), *range(97, 123), *range(128, 256)]:
    _TERM_BYTES[_b] = _b
_TERM_BYTES[65:91] = np.arange(97, 123)


def term_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the terms of every text, and n + 1 offsets into them."""
    data, offsets = text_bytes(texts)
    return word_hashes(_TERM_BYTES[data], offsets)


class Queries:
    """The distinct terms of every query, as numbers in the sorted list of all searched terms."""

    def __init__(self, ids: list, texts: list[str | None]) -> None:
        hashes, offsets = term_hashes(pa.array(texts, pa.large_string()))
        self.ids = ids
        self.terms, number = np.unique(hashes, return_inverse=True)
        self.own = [np.unique(number[a:b]) for a, b in zip(offsets, offsets[1:], strict=False)]


def count_terms(terms: np.ndarray, batch: pa.RecordBatch) -> pa.RecordBatch:
    """Per document: its number of terms, and the searched ones that it holds with their counts."""
    hashes, offsets = term_hashes(batch.column("text"))
    at = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
    hits = np.flatnonzero(terms[at] == hashes)
    row = np.searchsorted(offsets, hits, side="right") - 1
    keys, counts = np.unique(row * len(terms) + at[hits], return_counts=True)
    ends = np.searchsorted(keys // len(terms), np.arange(batch.num_rows + 1)).astype(np.int32)
    lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(x)) for x in ((keys % len(terms)).astype(np.int32), counts)]
    return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(offsets)), *lists], names=["doc_id", "n", "terms", "counts"])


def length_norms(n: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
    """The length part of a document's score, from its number of terms; exact for any size of the collection."""
    values, which = np.unique(n, return_inverse=True)
    return np.array([10 + 90 * int(v) * n_docs // n_terms for v in values], np.int64)[which]


class Lists:
    """For every searched term, the documents that hold it, sorted by falling impact."""

    def __init__(self, table: pa.Table, n_docs: int, n_terms: int, size: int) -> None:
        self.ids = table.column("doc_id").to_numpy()
        lists = [table.column(c).combine_chunks() for c in ("terms", "counts")]
        term, count = (c.flatten().to_numpy() for c in lists)
        doc = np.repeat(np.arange(len(self.ids)), np.diff(lists[0].offsets.to_numpy()))
        norm = length_norms(table.column("n").to_numpy(), n_docs, n_terms)[doc]
        impact = 1_000_000_000 * count // (1000 * count + 8 * norm)
        order = np.lexsort((-impact, term))
        self.doc, self.impact = doc[order], impact[order]
        self.falling = -self.impact  # rises within a list, for binary search
        self.ends = np.searchsorted(term[order], np.arange(size + 1))

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best documents for the terms, of those that reach ``least``.

        ``least`` is a score that k other documents have already; equals are returned too if they fit.
        """
        first, end = self.ends[terms], self.ends[terms + 1]
        terms, weights, first, end = (x[end > first] for x in (terms, weights, first, end))
        at = first.copy()
        read_doc, read_list = [], []
        low = np.zeros(len(self.ids), np.int64)
        possible = None  # once no unseen document can win, only these are followed
        level = max((weights * self.impact[first]).max(initial=0) // STEP, 1)
        while True:
            new_docs, new_lists = [], []
            for i in np.flatnonzero(at < end).tolist():
                # the list is sorted by falling impact: read on to the first entry below the level
                stop = at[i] + np.searchsorted(self.falling[at[i] : end[i]], -(level // weights[i]), side="right")
                docs = self.doc[at[i] : stop]
                gain = self.impact[at[i] : stop] * weights[i]
                if possible is not None:
                    followed = possible[docs]
                    docs, gain = docs[followed], gain[followed]
                low[docs] += gain  # a document stands in a list once
                new_docs.append(docs)
                new_lists.append(np.full(len(docs), i, np.int32))
                at[i] = stop
            read_doc, read_list = np.concatenate([*read_doc, *new_docs, np.zeros(0, np.int64)]), np.concatenate([*read_list, *new_lists, np.zeros(0, np.int32)])
            open_lists = at < end
            bound = np.zeros(len(at), np.int64)
            bound[open_lists] = weights[open_lists] * self.impact[at[open_lists]]
            kth = np.partition(low, -k)[-k] if len(low) >= k else 0
            kth = max(kth, least, 1)
            # what a document can still gain: the bounds of the open lists in which it was not yet seen
            high = low + bound.sum() - np.bincount(read_doc, bound[read_list], len(low)).astype(np.int64)
            winners = np.flatnonzero(high >= kth)
            if (high[winners] == low[winners]).all():
                order = np.lexsort((self.ids[winners], -low[winners]))[:k]
                return self.ids[winners[order]], low[winners[order]]
            if bound.sum() < kth:
                possible = high >= kth
                followed = possible[read_doc]
                read_doc, read_list = read_doc[followed], read_list[followed]
            read_doc, read_list = [read_doc], [read_list]
            level //= STEP


def answer(queries: Queries, docs: DataFrame, k: int) -> DataFrame:
    """(item, doc_id, score) of each query's best documents in every task, ``item`` being the query's number."""
    terms, own = queries.terms, queries.own
    if not len(terms):
        return docs.sparkSession.createDataFrame([], f"item int, doc_id {docs.schema['doc_id'].dataType.simpleString()}, score long")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_blocks(batch, "text"):
                yield count_terms(terms, part)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    counted = materialize(docs.mapInArrow(count, f"doc_id {id_type}, n long, terms array<int>, counts array<long>").where("n > 0"))
    n_docs, n_terms = counted.agg(F.count("*"), F.sum("n")).first()
    held = counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect()  # at most one row for each searched term
    weight = np.zeros(len(terms), np.int64)
    for term, df in held:
        weight[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in own]

        def search(held: list[pa.RecordBatch]) -> None:
            lists = Lists(pa.Table.from_batches(held), n_docs, n_terms, len(terms))
            for i, wanted in enumerate(own):
                wanted = wanted[weight[wanted] > 0]
                ids, scores = found[i]
                new_ids, new_scores = lists.best(wanted, weight[wanted], k, scores[-1] if len(scores) == k else 0)
                ids, scores = np.concatenate([ids, new_ids]), np.concatenate([scores, new_scores])
                order = np.lexsort((ids, -scores))[:k]
                found[i] = ids[order], scores[order]

        waiting, entries = [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                part = batch.slice(at, 4096)
                waiting.append(part)
                entries += len(part.column("terms").flatten())
                if entries >= LIST_ENTRIES:
                    search(waiting)
                    waiting, entries = [], 0
        if waiting:
            search(waiting)
        item = np.repeat(np.arange(len(own), dtype=np.int32), [len(ids) for ids, _ in found])
        yield pa.RecordBatch.from_arrays([pa.array(item), *(pa.array(np.concatenate(x)) for x in zip(*found, strict=True))], names=["item", "doc_id", "score"])

    return counted.mapInArrow(rank, "item int, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, k: int = 10, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` best documents for every item, equal scores by rising doc_id.

    A document's score is the sum over the item's distinct terms of their rarity times a saturated count
    that falls with the document's length, all in whole numbers. Documents without a common term are not
    listed. Null and empty texts have no terms. Rows of ``items`` that repeat an id count as one item
    with the terms of all of them; rows of ``docs`` that repeat an id are ranked one by one. Items are
    held by the driver and sent to the tasks in parts of ``QUERY_BYTES``, one pass over the documents each.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    items = items.where(F.col(item_id).isNotNull()).select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text"))
    items = materialize(items.groupBy("item_id").agg(F.concat_ws("\n", F.sort_array(F.collect_set("text"))).alias("text")))
    parts = math.ceil((items.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 1) / QUERY_BYTES)
    out = spark.createDataFrame([], f"item_id {items.schema['item_id'].dataType.simpleString()}, doc_id long, score long")
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).collect()
        queries = Queries([r.item_id for r in rows], [r.text for r in rows])
        names = spark.createDataFrame(list(enumerate(queries.ids)), f"item int, item_id {items.schema['item_id'].dataType.simpleString()}")
        out = out.union(answer(queries, docs, k).join(F.broadcast(names), "item").select("item_id", "doc_id", "score"))
    order = [F.desc("score"), "doc_id"]
    # twice, so that no task gets an item's rows of all tasks at once
    some = out.withColumn("_part", F.pmod(F.spark_partition_id(), F.lit(64)))
    some = some.withColumn("rank", F.row_number().over(Window.partitionBy("item_id", "_part").orderBy(*order))).where(F.col("rank") <= k)
    ranked = some.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*order))).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")


def benchmark_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents most similar in wording to every benchmark item, to look for leaked items."""
    return search(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
