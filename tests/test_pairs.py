"""Pair sums equal a brute-force count, also when hot groups are salted."""

from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from retailfold.operators.pairs import all_ordered_pairs, co_occurrence


def brute_force(rows, include_self):
    by_group = defaultdict(list)
    for g, item, w in rows:
        by_group[g].append((item, w))
    out = defaultdict(lambda: [0, Decimal(0)])
    for members in by_group.values():
        for a, wa in members:
            for b, wb in members:
                if a == b and not include_self:
                    continue
                out[(a, b)][0] += 1
                out[(a, b)][1] += Decimal(wa) * Decimal(wb)
    return {k: (v[0], v[1]) for k, v in out.items()}


@pytest.fixture(scope="module")
def weighted(spark):
    rows = []
    # group 0 holds every item (a hot group); the others hold a few
    for item in range(40):
        rows.append((0, item, f"{(item % 7) / 2 + 0.5:.1f}"))
    for g in range(1, 30):
        for item in range(g % 6, 40, 9):
            rows.append((g, item, f"{(g * item) % 5 / 10 + 0.1:.1f}"))
    df = spark.createDataFrame(rows, "g long, item long, w string").selectExpr("g", "item", "CAST(w AS decimal(20,1)) AS w")
    return df, rows


@pytest.mark.parametrize("include_self", [True, False])
@pytest.mark.parametrize("chunk", [2000, 7])
def test_co_occurrence_matches_brute_force(weighted, include_self, chunk):
    df, rows = weighted
    got = co_occurrence(df, "g", "item", "w", include_self=include_self, chunk=chunk, scale=1)
    expected = brute_force(rows, include_self)
    result = {(r.item_a, r.item_b): (r.groups, r.dot) for r in got.collect()}
    assert result.keys() == expected.keys()
    for key, (groups, dot) in expected.items():
        assert result[key][0] == groups
        assert Decimal(result[key][1]) == dot


def test_all_ordered_pairs(spark):
    items = spark.createDataFrame([(i % 13,) for i in range(50)] + [(None,)], "p long")
    pairs = all_ordered_pairs(items, "p")
    values = list(range(13)) + [None]
    expected = {(a, b) for a in values for b in values if a != b}
    got = [(r.item_a, r.item_b) for r in pairs.collect()]
    assert len(got) == len(expected)
    assert set(got) == expected


def test_salted_join_equals_plain_join(spark):
    from retailfold.operators.joins import salted_join

    # key 1 holds most rows of the large side; key 4 has no dimension row; key 2 has two
    large = spark.createDataFrame([(i, 1 if i % 5 else (i % 4) + 1) for i in range(200)] + [(999, None)], "id long, k long")
    small = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b2"), (3, "c"), (None, "n")], "k long, v string")
    for how in ("inner", "left"):
        want = sorted(large.join(small, "k", how).collect(), key=str)
        # max_broadcast_bytes=-1 forces the salted path; the default broadcasts the small side
        salted = salted_join(large, small, "k", how=how, max_rows_per_task=7, max_broadcast_bytes=-1)
        assert sorted(salted.collect(), key=str) == want, how
        assert sorted(salted_join(large, small, "k", how=how).collect(), key=str) == want, how


def test_rows_without_a_key_are_spread(spark):
    from retailfold.operators.joins import salted_join

    large = spark.range(4000).select("id", F.when(F.col("id") < 10, F.col("id")).alias("k"))
    small = spark.range(10).select(F.col("id").alias("k"), F.lit("v").alias("v"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = salted_join(large, small, "k", how="left", max_broadcast_bytes=-1)
        tasks = joined.where("k IS NULL").groupBy(F.spark_partition_id().alias("task")).count().collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sum(t["count"] for t in tasks) == 3990 and max(t["count"] for t in tasks) < 1000
