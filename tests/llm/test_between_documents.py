"""Operators that compare documents or vectors with each other, against brute force. All texts are made up for the tests."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from retailfold.llm import embedding_dedup, groups, jaccard_join, repeated_text


def smallest_reachable(n, links):
    root = list(range(n))
    for _ in range(n):
        new = root.copy()
        for a, b in links:
            new[a] = new[b] = min(new[a], new[b])
        if new == root:
            return root
        root = new
    return root


def sentence(rng, n, vocabulary=400):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def shingles(text):
    own = (text or "").encode().lower().split()
    return {tuple(own[i : i + 5]) for i in range(max(len(own) - 4, min(len(own), 1)))}


@pytest.fixture(scope="module")
def texts():
    """Random texts, copies with a few changed words, exact copies, a shared passage and odd rows."""
    rng = random.Random(6)
    passage = sentence(rng, 60)
    out = [None, "", " \n ", "one", "One", "two words", None, "x " * 300, "x " * 300]
    for _ in range(25):
        words = sentence(rng, rng.randint(4, 200))
        out += [" ".join(words)] * rng.choice([1, 1, 3])
        for _ in range(rng.choice([0, 2, 6])):
            copy = words.copy()
            for _ in range(rng.randint(1, 5)):
                copy[rng.randrange(len(copy))] = f"n{rng.randrange(10**6)}"
            out.append(" ".join(copy).upper())
        out.append(" ".join(sentence(rng, rng.randint(0, 80)) + passage + sentence(rng, rng.randint(0, 80))))
    return out


def test_similar_texts_match_brute_force(spark, texts, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_ROWS", 4)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("label", F.lit("clash"))
    found = jaccard_join.join_similar(docs.repartition(3)).toPandas().sort_values("doc_id")
    sets = [shingles(t) for t in texts]
    links = [(i, j) for i, a in enumerate(sets) for j in range(i) if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j])]
    assert found.n_shingles.tolist() == [len(s) for s in sets]
    assert found.component_id.tolist() == smallest_reachable(len(texts), links)
    assert jaccard_join.join_similar(docs.limit(0)).count() == 0


def test_repeated_passages_match_brute_force(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("n_bytes", F.lit("clash"))
    length = 100
    whole = [(t or "").encode() for t in texts]
    starts = Counter(t[i : i + length] for t in whole for i in range(len(t) - length + 1))
    found = repeated_text.remove_repeated(docs.repartition(3), length).toPandas().set_index("doc_id")
    for i, t in enumerate(whole):
        gone = np.zeros(len(t), bool)
        for j in range(len(t) - length + 1):
            if starts[t[j : j + length]] > 1:
                gone[j : j + length] = True
        kept = bytes(np.frombuffer(t, np.uint8)[~gone])
        spans = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        row = found.loc[i]
        assert (row.n_bytes, row.n_removed, row.n_spans, row.kept_sha256, row.text) == (len(t), gone.sum(), spans, hashlib.sha256(kept).hexdigest(), kept.decode(errors="ignore"))
    assert repeated_text.remove_repeated(docs.limit(0)).count() == 0


def test_suffix_index_merges_levels():
    rng = np.random.default_rng(7)
    index, everything = repeated_text.SuffixIndex(), []
    for _ in range(20):
        everything.append(rng.integers(0, 4000, 100).astype(np.uint64))
        index.add(everything[-1], np.arange(100) + 100 * (len(everything) - 1))
    values, counts = np.unique(np.concatenate(everything), return_counts=True)
    assert index.repeated().tolist() == np.flatnonzero(np.isin(np.concatenate(everything), values[counts > 1])).tolist()
    assert len(index.levels) <= 6


def test_embedding_links_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", 16)
    rng = np.random.default_rng(8)
    centers = rng.normal(size=(20, 16))
    rows = [(centers[i % 20] + rng.normal(size=16) * 0.1 * (i % 5)).tolist() for i in range(200)]
    rows += [None, [], [0.0] * 16, [float("nan")] * 16, [None, *[1.0] * 15], [1.0, 2.0], [2.0, 4.0], rows[0], rows[0]]
    found = embedding_dedup.link_embeddings(spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")).toPandas().sort_values("vec_id")
    links = []
    for i, a in enumerate(rows):
        for j in range(i):
            b = rows[j]
            if a and b and len(a) == len(b) and None not in a + b and (length := np.linalg.norm(a) * np.linalg.norm(b)) > 0 and np.dot(a, b) / length >= 0.9:
                links.append((i, j))
    counts = Counter(x for pair in links for x in pair)
    assert found.n_links.sum() >= 0.9 * 2 * len(links)
    assert all(n <= counts[i] for i, n in zip(found.vec_id, found.n_links, strict=True))
    assert found.component_id.tolist() == smallest_reachable(len(rows), links)


def test_components_of_chains(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 99), (7, 7)]
    found = {r["node"]: r["component"] for r in groups.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys((99, 100, 101), 99)}
    assert groups.components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_similar_texts_in_very_large_arrow_batches(spark):
    """More texts in one batch than the numbers of a pack; every text has one close copy far from it."""
    half = 40_000
    number = F.col("id") % half
    words = F.array(*[F.concat(F.lit("w"), (number * 31 + i).cast("string")) for i in range(24)])
    text = F.concat_ws(" ", words, F.when(F.col("id") >= half, "more"))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100000")
    try:
        docs = spark.range(2 * half, numPartitions=1).select(F.col("id").alias("doc_id"), text.alias("text"))
        wrong = jaccard_join.join_similar(docs).where(F.col("component_id") != F.col("doc_id") % half).count()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert wrong == 0
