"""Approximate answers stay within their stated error of the exact ones."""

import math
import os
from collections import defaultdict

import pytest

from oracle import duckdb_rows
from conftest import data_root
from retailfold.plans import approx
from retailfold.sources import tables


def rank_window(sorted_values, value, tol):
    """Ranks (1-based) at which ``value`` occurs in ``sorted_values``."""
    ranks = [i + 1 for i, v in enumerate(sorted_values) if v == value]
    return ranks


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_total_quartiles_within_rank_error(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    _, rows = duckdb_rows(
        "SELECT product_id, total FROM purchases WHERE product_id IS NOT NULL AND total IS NOT NULL", data_dir
    )
    values = defaultdict(list)
    for p, t in rows:
        values[p].append(t)
    got = approx.approx_total_quartiles(tables.purchases(spark, data_dir)).collect()
    assert {r.product_id for r in got} == set(values)
    for r in got:
        vs = sorted(values[r.product_id])
        n = len(vs)
        for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            exact = math.ceil(p * n)
            ranks = rank_window(vs, q, 0.01 * n)
            assert ranks, (r.product_id, q)
            assert min(abs(k - exact) for k in ranks) <= 0.01 * n, (r.product_id, p)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_buyers_within_five_percent(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    _, rows = duckdb_rows(
        "SELECT product_id, count(DISTINCT user_id) FROM purchases WHERE product_id IS NOT NULL GROUP BY 1", data_dir
    )
    exact = dict(rows)
    got = {r.product_id: r.buyers for r in approx.approx_distinct_buyers(tables.purchases(spark, data_dir)).collect()}
    assert got.keys() == exact.keys()
    for p, n in exact.items():
        assert abs(got[p] - n) <= 0.05 * n, (p, got[p], n)


def test_spend_quantiles_within_rank_error(spark):
    data_dir = os.path.join(data_root(), "odd")
    _, rows = duckdb_rows(
        "SELECT sum(total) FROM purchases WHERE user_id IS NOT NULL GROUP BY user_id HAVING sum(total) IS NOT NULL",
        data_dir,
    )
    amounts = sorted(r[0] for r in rows)
    n = len(amounts)
    got = approx.approx_spend_quantiles(tables.purchases(spark, data_dir)).collect()
    assert [round(r.p, 1) for r in got] == [round(i / 10, 1) for i in range(1, 10)]
    for r in got:
        exact = math.ceil(r.p * n)
        ranks = rank_window(amounts, r.amount, 0.005 * n)
        assert ranks and min(abs(k - exact) for k in ranks) <= 0.005 * n


def test_small_products_have_near_exact_buyer_counts(spark):
    buyers = spark.range(20_000 * 15).selectExpr("id AS user_id", "id % 20000 AS product_id")
    got = approx.approx_distinct_buyers(buyers)
    assert got.where("buyers <> 15").count() == 0
