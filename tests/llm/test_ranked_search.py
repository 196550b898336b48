"""Ranked search against scores of every document. All texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from retailfold.llm import ranked_search


def terms(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in found]


def every_score(docs, items, k):
    counted = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    n_docs, n_terms = len(counted), sum(sum(c.values()) for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, c in counted:
            norm = 10 + 90 * sum(c.values()) * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * norm)) for t in set(terms(text)) if t in c)
            scores += [(-score, i)] * (score > 0)
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("entries", [200, 1 << 20])
def test_equals_scores_of_every_document(spark, monkeypatch, entries):
    monkeypatch.setattr(ranked_search, "LIST_ENTRIES", entries)
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", 4000)
    rng = random.Random(4)
    words = [f"w{i}" for i in range(60)] + ["Ünï", "ß", "中文", "7"]
    text = lambda n: rng.choice([" ", "-", "_\n"]).join(rng.choice(words[: rng.randint(2, 64)]) for _ in range(n))
    docs = [text(rng.randint(1, 80)) for _ in range(300)]
    docs += [docs[0].upper()] * 40 + [None, "", "...", "w1 " * 3000]  # many equal scores, and texts without terms
    items = [(i, text(rng.randint(1, 20))) for i in range(60)] + [(90, None), (91, ""), (92, "nowhere"), (93, "w1 w1 W1")]
    frame = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string").withColumn("score", F.lit("clash"))
    found = ranked_search.search(frame.repartition(5), spark.createDataFrame(items, "item_id long, text string"), k=7)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == every_score(list(enumerate(docs)), items, 7)


def test_repeated_and_missing_rows(spark):
    docs = spark.createDataFrame([(1, "red fox"), (1, "red fox"), (2, "blue"), (3, "green"), (4, "grey")], "doc_id long, text string")
    items = spark.createDataFrame([(5, "red"), (5, "red"), (5, "blue"), (None, "red")], "item_id long, text string")
    assert sorted((r.item_id, r["rank"], r.doc_id) for r in ranked_search.search(docs, items).collect()) == [(5, 1, 2), (5, 2, 1), (5, 3, 1)]
    assert ranked_search.search(docs.limit(0), items).count() == 0
    assert ranked_search.search(docs, items.limit(0)).count() == 0
