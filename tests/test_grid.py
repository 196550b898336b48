"""The grid of item pairs equals a brute-force sum, however it is cut into cells, and no pair is moved."""

import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from retailfold.operators import grid
from retailfold.operators.grid import best_partners, pair_grid


def brute_force(rows, include_zero):
    groups, total, sums = defaultdict(list), Counter(), Counter()
    for g, item, w in rows:
        groups[g].append((item, w))
        total[item] += w
    for members in groups.values():
        for a, x in members:
            for b, y in members:
                sums[a, b] += x * y
    pairs = [(a, b) for a in total for b in total if a != b and (include_zero or sums[a, b])]
    return sorted((a, b, sums[a, b], total[a], total[b]) for a, b in pairs)


@pytest.mark.parametrize("include_zero", [True, False])
@pytest.mark.parametrize("limits", [{}, {"pairs_per_cell": 20, "weights_per_cell": 30}])
def test_equals_brute_force(spark, include_zero, limits):
    rng = random.Random(5)
    rows = [(g, i, rng.randint(1, 9)) for g in range(40) for i in rng.sample(range(30), rng.randint(1, 4))] + [(99, 777, 3)]
    df = spark.createDataFrame(rows, "g long, item long, w long")

    def sums(dot, total_a, total_b):
        return dot, 0 * dot + total_a, total_b

    got = pair_grid(df, "g", "item", "w", sums, ["dot", "total_a", "total_b"], include_zero=include_zero, **limits)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, include_zero)


def test_a_list_goes_to_one_row_and_one_column_of_cells(spark):
    """With 400 cells for 100 items, each list is moved 40 times; in a grid of one column it was 401 times."""
    df = spark.range(100).selectExpr("id % 7 AS g", "id AS item", "1L AS w")
    dealt = grid._dealt(df, "g", "item", "w", F.sum("w"), pairs_per_cell=25, weights_per_cell=1000)
    assert dealt.rdd.getNumPartitions() == 400
    assert dealt.count() == 100 * 40


def test_large_and_small_groups_give_the_same_sums(spark, monkeypatch):
    rng = random.Random(6)
    rows = [(g, i, rng.randint(1, 9)) for g in range(30) for i in rng.sample(range(50), 40 if g < 3 else 4)]
    monkeypatch.setattr(grid, "LARGE_GROUP", 5)
    df = spark.createDataFrame(rows, "g long, item long, w long")
    got = pair_grid(df, "g", "item", "w", lambda dot, a, b: (dot, 0 * dot + a, b), ["dot", "a", "b"], include_zero=True)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, True)


@pytest.mark.parametrize("k", [1, 3])
@pytest.mark.parametrize("limits", [{}, {"pairs_per_cell": 200, "weights_per_cell": 100}])
def test_best_partners_equal_brute_force(spark, k, limits):
    rng = random.Random(7)
    # item 0 is in every group, group 0 holds every item, many cosines are equal, and some squares are beyond a long
    rows = [(0, i, rng.choice([5, 5, 40_000_000])) for i in range(60)]
    rows += [(g, i, rng.choice([5, 7, 10])) for g in range(1, 60) for i in {0, *rng.sample(range(60), rng.randint(0, 4))}]
    rows += [(1 << 40, 777, 5), (1 << 41, 888, 5), (1 << 41, 999, 5)]
    groups, square, sums = defaultdict(list), Counter(), Counter()
    for g, item, w in rows:
        groups[g].append((item, w))
        square[item] += w * w
    for members in groups.values():
        sums.update(Counter({(a, b): x * y for a, x in members for b, y in members if a != b}))
    expected = []
    for item in square:
        best = sorted((-Fraction(dot**2, square[b]), b, dot) for (a, b), dot in sums.items() if a == item)[:k]
        expected += [(item, b, dot, square[item], square[b], i + 1) for i, (_, b, dot) in enumerate(best)]
    df = spark.createDataFrame(rows, "g long, item long, w long")
    assert sorted(map(tuple, best_partners(df, "g", "item", "w", k, **limits).collect())) == sorted(expected)
