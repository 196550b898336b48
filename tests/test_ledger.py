"""Repaired amounts, returns and partner programmes: hand-worked cases, and returns against units taken one at a time."""

import datetime as dt
import random
from decimal import Decimal

from retailfold.plans import ledger
from retailfold.sources import tables
from retailfold.sources.schemas import PARTNER_MEMBERS, PEOPLE, PURCHASES

START = dt.datetime(2020, 1, 1, 12)


def purchase(i, user=1, product=1, quantity=1, day=0, subtotal="10.00", tax="10.00", total="11.0000"):
    amounts = [None if x is None else Decimal(x) for x in (subtotal, tax, total)]
    at = None if day is None else START + dt.timedelta(days=day)
    return (i, user, product, *amounts, quantity, at, START + dt.timedelta(days=900))


def drawn_one_by_one(rows):
    """(return_id, purchase_id, units, days) by walking through the purchases and taking single units."""
    stock, found = {}, {}
    for r in sorted(rows, key=lambda r: (r.created_at, r.id)):
        units = stock.setdefault((r.user_id, r.product_id), [])
        if (r.quantity or 0) > 0:
            units += [r] * r.quantity
        for _ in range(-(r.quantity or 0)):
            sale = units.pop(0) if units else None
            key = (r.id, sale and sale.id, sale and (r.created_at.date() - sale.created_at.date()).days)
            found[key] = found.get(key, 0) + 1
    return sorted(((a, b, n, d) for (a, b, d), n in found.items()), key=str)


def matched(purchases):
    return sorted(map(tuple, ledger.match_returns(purchases).collect()), key=str)


def test_returns_draw_on_the_earliest_sales(spark):
    rows = [purchase(1), purchase(2, quantity=3, day=2), purchase(3, quantity=-2, day=5), purchase(4, quantity=-4, day=6), purchase(5, quantity=9, day=7)]
    rows += [purchase(6, user=2, quantity=-1), purchase(7, quantity=0), purchase(8, quantity=None), purchase(9, user=None, quantity=-1)]
    expected = [(3, 1, 1, 5), (3, 2, 1, 3), (4, 2, 2, 4), (4, None, 2, None), (6, None, 1, None)]
    assert matched(spark.createDataFrame(rows + rows[:4], PURCHASES)) == sorted(expected, key=str)


def test_returns_equal_units_taken_one_by_one(spark):
    rng = random.Random(3)
    rows = [purchase(i, rng.randint(1, 5), rng.randint(1, 3), rng.choice([-3, -2, -1, 0, 1, 2, 4]), rng.randint(0, 40)) for i in range(900)]
    purchases = spark.createDataFrame(rows, PURCHASES)
    assert matched(purchases) == drawn_one_by_one(purchases.collect())


def test_returns_of_the_real_table(spark, sf001):
    purchases = tables.purchases(spark, sf001)
    found = matched(purchases)
    assert found and found == drawn_one_by_one(ledger.counted_purchases(purchases).collect())


def test_repairs_and_their_log(spark, tmp_path):
    rows = [
        purchase(1),
        purchase(2),
        purchase(3, subtotal="10005.00", total="11005.5000"),  # keyed a thousand times too large
        purchase(4, total=None),
        purchase(5, total="11.0099"),  # less than a cent off
        purchase(6, total="11.0100"),
        purchase(7, subtotal=None, total="5.0000"),
        purchase(8, tax=None, total=None),
        purchase(9, quantity=0, subtotal="99999.00", total="109998.9000"),  # no unit price
        purchase(10, quantity=-1, subtotal="-10005.00", total=None),
    ]
    repaired = ledger.repair_purchases(spark.createDataFrame(rows + rows, PURCHASES), str(tmp_path))
    amounts = {r.id: (r.subtotal and str(r.subtotal), r.total and str(r.total)) for r in repaired.collect()}
    unchanged = {r[0]: (r[3] and str(r[3]), r[5] and str(r[5])) for r in rows}
    changed = {3: ("10.01", "11.0055"), 4: ("10.00", "11.0000"), 6: ("10.00", "11.0000"), 10: ("-10.01", "-11.0110")}
    assert amounts == unchanged | changed
    log = {r.id: (str(r.subtotal), str(r.total)) for r in spark.read.parquet(str(tmp_path / "purchase_repairs")).collect()}
    assert log == changed


def test_uplift_against_people_without_membership(spark):
    people = spark.createDataFrame([(i, None, None) for i in (1, 2, 3, 4, 5, 5)], PEOPLE)
    joined = (START + dt.timedelta(days=10)).date()
    members = [(1, "00000001", "card", joined), (2, " 1", "card", joined + dt.timedelta(days=3)), (3, "2", "card", joined), (4, "3", "card", None), (5, "x", "card", joined), (6, "2", "miles", START.date())]
    spent = [purchase(1, 1, day=9), purchase(2, 1, day=10), purchase(3, 1, day=14), purchase(4, 1, day=15), purchase(5, 4, day=5), purchase(6, 3, day=12), purchase(7, 9, day=0), purchase(8, 9, day=30)]
    found = ledger.partner_uplift(spark.createDataFrame(spent, PURCHASES), people, spark.createDataFrame(members, PARTNER_MEMBERS), days=5)
    # person 4 spends 11 in the days before, shared with person 5, who buys nothing; "miles" was joined too early to count
    assert [tuple(r) for r in found.collect()] == [("card", 2, 5.5, 11.0, 5.5, 0.0, 11.0)]
    everyone = spark.createDataFrame([(i, None, None) for i in (1, 2, 3)], PEOPLE)
    row = ledger.partner_uplift(spark.createDataFrame(spent, PURCHASES), everyone, spark.createDataFrame(members, PARTNER_MEMBERS), days=5).first()
    assert tuple(row) == ("card", 2, 5.5, 11.0, None, None, None)
