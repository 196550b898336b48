"""Buying sequences against following every chain of every buyer."""

import datetime as dt
import random

import pytest

from retailfold.plans.sequences import buying_sequences
from retailfold.sources import tables
from retailfold.sources.schemas import PEOPLE, PURCHASES


def followed(rows, people, days, min_support):
    """{sequence: (length, users, support, confidence)} by growing each chain from all purchases of each buyer."""
    bought = {}
    for r in rows:
        if r.product_id is not None and r.created_at is not None and r.user_id in people:
            bought.setdefault(r.user_id, {}).setdefault(r.product_id, set()).add(r.created_at.date().toordinal())
    level = {}
    for user, products in bought.items():
        for product, at in products.items():
            level.setdefault((product,), {})[user] = at
    found = {}
    while level:
        level = {chain: users for chain, users in level.items() if 100 * len(users) / len(bought) >= min_support}
        grown = {}
        for chain, users in level.items():
            for user, ends in users.items():
                for product, at in bought[user].items():
                    if later := {d for d in at if any(1 <= d - e <= days for e in ends)}:
                        grown.setdefault((*chain, product), {})[user] = later
        for chain, users in grown.items():
            if 100 * len(users) / len(bought) >= min_support:
                share = 100 * len(users) / len(bought)
                found[">".join(map(str, chain))] = (len(chain), len(users), share, 100 * len(users) / len(level[chain[:-1]]))
        level = grown
    return found


def assert_same(purchases, people, days, min_support):
    rows = buying_sequences(purchases, people, days, min_support).collect()
    expected = followed(purchases.collect(), {r.id for r in people.collect()}, days, min_support)
    assert len(rows) == len(expected)
    assert {r.sequence: tuple(r)[1:] for r in rows} == {k: pytest.approx(v) for k, v in expected.items()}
    return expected


def test_real_table(spark, sf0001):
    assert assert_same(tables.purchases(spark, sf0001), tables.people(spark, sf0001), 30, 1)


def test_long_chains_and_a_very_active_buyer(spark):
    rng = random.Random(8)
    start = dt.datetime(2020, 1, 1, 23)
    rows = [(i, 1 if i % 3 == 0 else rng.randint(2, 12), rng.choice([1, 1, 2, 3, None]), start + dt.timedelta(days=rng.randint(0, 60))) for i in range(200)]
    rows += rows[:50] + [(500, 99, 1, start), (501, None, 1, start), (502, 2, 1, None)]
    purchases = spark.createDataFrame([(i, u, p, None, None, None, 1, at, start) for i, u, p, at in rows], PURCHASES)
    people = spark.createDataFrame([(i, None, None) for i in (*range(1, 13), 3)], PEOPLE)
    found = assert_same(purchases, people, 9, 25)
    assert max(length for length, *_ in found.values()) > 3


def test_rare_products_are_left_out_early(spark, monkeypatch):
    start = dt.datetime(2020, 1, 1)
    # each of 20 buyers has products 1 and 2, and one that nobody else has
    rows = [(3 * u + i, u, p, start + dt.timedelta(days=i)) for u in range(20) for i, p in enumerate((1, 2, 100 + u))]
    purchases = spark.createDataFrame([(i, u, p, None, None, None, 1, at, start) for i, u, p, at in rows], PURCHASES)
    people = spark.createDataFrame([(u, None, None) for u in range(20)], PEOPLE)
    kept, materialize = [], tables.materialize
    monkeypatch.setattr(tables, "materialize", lambda df: kept.append(materialize(df)) or kept[-1])
    assert [tuple(r) for r in buying_sequences(purchases, people, 30, 10).collect()] == [("1>2", 2, 20, 100.0, 100.0)]
    by_buyer = [df for df in kept if {"user_id", "product_id"} <= set(df.columns)]
    assert by_buyer and {r.product_id for df in by_buyer for r in df.collect()} == {1, 2}


def test_no_purchases(spark):
    assert buying_sequences(spark.createDataFrame([], PURCHASES), spark.createDataFrame([], PEOPLE)).collect() == []
