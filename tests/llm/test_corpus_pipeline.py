"""Which documents survive each stage of the corpus pipeline. All texts are made up for the tests."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed, n=120):
    rng = random.Random(seed)
    return [f"w{rng.randrange(5000)}" for _ in range(n)]


@pytest.fixture
def docs(spark):
    def make(rows):
        return spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], SCHEMA).repartition(3)

    return make


def test_one_of_similar_documents_stays(spark, docs):
    first, other = words(1), words(2)
    near = [*first[:-1], "changed"]
    rows = [(1, " ".join(first)), (5, " ".join(near)), (5, " ".join(other)), (7, " ".join(first)), (7, " ".join(first)), (8, None), (9, ""), (9, "")]
    kept = corpus_pipeline.keep_one_of_similar(spark, docs(rows), "")
    # the other text that stands under id 5 has no partner and stays
    assert sorted((r.doc_id, r.text or "") for r in kept.collect()) == [(1, " ".join(first)), (5, " ".join(other)), (8, ""), (9, "")]
    assert kept.columns == docs(rows).columns
    assert corpus_pipeline.keep_one_of_similar(spark, docs([]), "").count() == 0


def test_texts_are_not_moved_to_find_copies_of_rows(spark, docs):
    kept = corpus_pipeline.keep_one_of_similar(spark, docs([(1, "a b c"), (1, "a b c"), (2, "d")]), "")
    assert "hashpartitioning(doc_id" not in kept._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.text for r in kept.collect()) == ["a b c", "d"]


def test_repeated_passages_go_and_the_rest_stays(spark, docs):
    passage = " ".join(words(3, 80))
    own = [" ".join(words(s)) for s in (4, 5, 6)]
    rows = [(1, f"{own[0]}\n{passage}"), (2, f"{passage}\n{own[1]}"), (3, own[2]), (4, passage), (5, None), (6, "short"), (6, "short")]
    kept = corpus_pipeline.remove_repeated_passages(spark, docs(rows), "")
    found = {r.doc_id: r for r in kept.collect()}
    assert sorted(found) == [1, 2, 3, 6]  # nothing is left of the others
    assert (found[1].text.strip(), found[2].text.strip(), found[3].text) == tuple(own)
    assert all(r.n_chars == len(r.text) for r in found.values())
    assert corpus_pipeline.remove_repeated_passages(spark, docs([]), "").count() == 0
