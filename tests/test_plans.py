"""Physical plans stay on the scalable path: no cartesian or nested-loop joins, no Python evaluation."""

import os

import pytest

from conftest import data_root
from retailfold.jobs import JOBS
from retailfold.operators.pairs import salted_self_pairs
from retailfold.plans import basics, segments, trends
from retailfold.sources import tables

FORBIDDEN = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
    "ArrowEvalPython",
    # a constant array folded into the plan would ship with every task
    "UnsafeArrayData",
)


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_costly_operators(spark, name):
    df = JOBS[name](spark, os.path.join(data_root(), "sf0.01"))
    plan = physical_plan(df)
    assert not [op for op in FORBIDDEN if op in plan], plan


def test_filters_and_columns_reach_the_scan(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    purchases = tables.purchases(spark, data_dir)
    plan = physical_plan(basics.purchases_after(purchases))
    assert "GreaterThan(created_at" in plan
    plan = physical_plan(trends.z_chart(purchases, tables.products(spark, data_dir), 2017))
    assert "GreaterThanOrEqual(created_at" in plan and "LessThan(created_at" in plan
    assert "ReadSchema: struct<product_id:bigint,total:decimal(18,4),created_at:timestamp_ntz>" in plan


def test_global_order_has_no_single_task_window(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    purchases, people = tables.purchases(spark, data_dir), tables.people(spark, data_dir)
    ranked = basics.purchase_rank_in_product(purchases)
    # the only windows left are per band (and per product), never over a single partition of purchases
    assert "Exchange SinglePartition" not in physical_plan(ranked)
    deciles = segments.decile_analysis(purchases, people)
    plan = physical_plan(deciles)
    assert "ntile" not in plan


def test_pairs_are_shuffled_once_by_their_cells(spark):
    """Without broadcasts the join works on the partitions sized for it."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = spark.createDataFrame([(g, i, 1) for g in range(3) for i in range(9)], "g long, i long, w long")
        pairs = salted_self_pairs(rows, "g", "i", ("w",), chunk=4, pairs_per_task=10)
        plan = physical_plan(pairs)
        above = plan[: plan.index("REPARTITION_BY_NUM")]
        assert above.count("Exchange") == 1, plan
        assert pairs.count() == 3 * 81
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


@pytest.mark.parametrize("name", ["monthly_sales_filled", "quality_report", "abc_by_product", "monthly_cube"])
def test_the_feed_is_scanned_at_most_once(spark, name):
    """Steps after a stored table have no scan of the feed left in their plan."""
    plan = physical_plan(JOBS[name](spark, os.path.join(data_root(), "sf0.01")))
    assert plan.count("purchases.parquet") <= 1, plan
