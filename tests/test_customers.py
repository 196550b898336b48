"""Customer jobs on hand-built rows with worked-out answers."""

import datetime as dt
from decimal import Decimal

import pytest

from retailfold.plans import customers
from retailfold.sources.schemas import PARTNER_MEMBERS, PEOPLE, PRODUCTS, PURCHASES


def buy(id, user, product, day="2020-01-15", subtotal="100", tax="8", total="108", quantity=1, loaded_hours=1):
    created = None if day is None else dt.datetime.fromisoformat(day)
    money = [None if x is None else Decimal(x) for x in (subtotal, tax, total)]
    return (id, user, product, *money, quantity, created, (created or dt.datetime(2020, 1, 1)) + dt.timedelta(hours=loaded_hours))


@pytest.fixture(scope="module")
def frames(spark):
    def make(rows, people=(1, 2, 3), products=(10, 20, 30)):
        return (
            spark.createDataFrame(rows, PURCHASES),
            spark.createDataFrame([(i, f"p{i}", "Organic") for i in people], PEOPLE),
            spark.createDataFrame([(i, f"t{i}", 4.0) for i in products], PRODUCTS),
        )

    return make


def test_basket_rules(frames):
    # ten baskets; two hold product 10, and one of these is the only one with product 20
    rows = [buy(i, 1, 30, f"2020-01-{i:02}") for i in range(1, 9)]
    rows += [buy(20, 2, 10), buy(21, 2, 10, quantity=5), buy(22, 2, 20), buy(23, 3, 10)]
    rows += [buy(24, 9, 10), buy(25, 9, 30), buy(26, 1, None), buy(27, None, 10), buy(28, 1, 10, None)]
    purchases, people, _ = frames(rows, people=(1, 2, 2, 3))
    got = {(r.product_x, r.product_y): tuple(r)[2:] for r in customers.basket_rules(purchases, people, chunk=1).collect()}
    assert got == {(10, 20): (1, 10.0, 50.0, 5.0), (20, 10): (1, 10.0, 100.0, 5.0)}


def test_cohort_retention_crosses_the_year_and_keeps_empty_months(frames):
    rows = [buy(1, 1, 10, "2019-12-31"), buy(2, 2, 10, "2019-12-01"), buy(3, 1, 10, "2020-02-01"), buy(4, 3, 10, "2020-02-09"), buy(5, 9, 10, "2020-06-01")]
    purchases, people, _ = frames(rows + rows)
    got = sorted(tuple(r) for r in customers.cohort_retention(purchases, people).collect())
    assert got == [("2019-12", 0, 2, 2, 100.0), ("2019-12", 1, 2, 0, 0.0), ("2019-12", 2, 2, 1, 50.0), ("2020-02", 0, 1, 1, 100.0)]


def test_partner_revenue(spark, frames):
    joined = dt.date(2020, 1, 15)
    members = [
        (1, "00000001", "air", joined),
        (2, "　1 ", "air", dt.date(2020, 1, 20)),  # the same person again
        (3, "N/A", "air", joined),
        (4, None, "air", joined),
        (5, "0000000000000000000000002", "card", None),
        (6, "99999999999999999999999", "card", joined),
    ]
    rows = [
        buy(1, 1, 10, "2020-01-15", total="5"),
        buy(1, 1, 10, "2020-01-15", total="7", loaded_hours=2),  # sent again later
        buy(2, 1, 10, "2020-01-14", total="11"),  # before joining
        buy(3, 1, 10, "2020-01-25", total=None),
        buy(4, 2, 10, "2020-01-25"),
    ]
    purchases, people, _ = frames(rows)
    found = customers.partner_revenue(purchases, people, spark.createDataFrame(members, PARTNER_MEMBERS))
    assert sorted(tuple(r) for r in found.collect()) == [("air", 4, 1, 1, 2, Decimal(5)), ("card", 2, 1, 0, 0, None)]


def test_recommendations_leave_out_what_was_bought_or_left_the_catalogue(frames):
    rows = [buy(1, 1, 10), buy(2, 1, 20), buy(3, 1, 99), buy(4, 2, 10), buy(5, 3, 30)]
    got = customers.recommend_products(*frames(rows)).collect()
    assert [(r.user_id, r.product_id, r["rank"]) for r in got] == [(2, 20, 1)]
    assert got[0].score == pytest.approx(0.5 * 0.5**0.5)


def test_what_is_found_for_a_customer_is_not_moved(frames):
    found = customers.recommend_products(*frames([buy(1, 1, 10), buy(2, 1, 20), buy(3, 2, 10)]))
    after, made, _ = found._jdf.queryExecution().executedPlan().toString().partition("Generate")
    assert made and "Exchange" not in after


def test_recommendations_are_the_same_without_a_broadcast(frames, monkeypatch):
    rows = [buy(i, i % 7, p) for i, p in enumerate([10, 20, 30, 20, 10, 30, 20, 30, 10, 10, 20, 99])]
    expected = sorted((r.user_id, r.product_id, r["rank"], round(r.score, 9)) for r in customers.recommend_products(*frames(rows)).collect())
    join = customers.salted_join
    monkeypatch.setattr(customers, "salted_join", lambda *args, **options: join(*args, **options, max_broadcast_bytes=-1))
    got = customers.recommend_products(*frames(rows)).collect()
    assert expected and sorted((r.user_id, r.product_id, r["rank"], round(r.score, 9)) for r in got) == expected


def test_audit_rules_and_their_bounds(frames):
    rows = [
        buy(1, 9, 99, total=None),
        buy(2, 1, 10, total="108.0099"),
        buy(3, 1, 10, total="108.01"),
        buy(3, 1, 10, total="107.99"),
        buy(4, 1, 10, subtotal="10000", tax=None),  # exactly 100 times the median
        buy(5, 1, 10, subtotal="-10000.01", tax=None),
        buy(6, 1, 10, subtotal="99999", tax=None, quantity=0),
        buy(7, None, None),
    ]
    got = sorted(tuple(r) for r in customers.audit_purchases(*frames(rows)).collect())
    assert got == [(1, "unknown_product", 1), (1, "unknown_user", 1), (3, "wrong_total", 2), (5, "extreme_price", 1)]


def test_empty_tables(spark, frames):
    purchases, people, products = frames([], (), ())
    members = spark.createDataFrame([], PARTNER_MEMBERS)
    assert customers.basket_rules(purchases, people).isEmpty()
    assert customers.cohort_retention(purchases, people).isEmpty()
    assert customers.partner_revenue(purchases, people, members).isEmpty()
    assert customers.recommend_products(purchases, people, products).isEmpty()
    assert customers.audit_purchases(purchases, people, products).isEmpty()
