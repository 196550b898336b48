"""Groups of items that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailfold.sources.tables import materialize


def linked_groups(links: DataFrame) -> DataFrame:
    """``node, group`` for every node of ``links`` (a, b): the smallest node that can be reached from it.

    In each round every node takes the smallest group among its neighbours and then that group's own, so
    chains shrink by more than half. Rounds are kept in the shared checkpoint folder.
    """
    links = materialize(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct())
    groups = links.select(F.col("a").alias("node")).distinct().withColumn("group", F.col("node"))
    while True:
        near = links.join(groups, links.b == groups.node).groupBy("a").agg(F.min("group").alias("near"))
        moved = materialize(groups.join(near, groups.node == near.a).select("node", F.least("group", "near").alias("group"), F.col("group").alias("before")))
        parents = moved.select(F.col("node").alias("group"), F.col("group").alias("parent"))
        jumped = materialize(moved.join(parents, "group", "left").select("node", F.least("group", "parent").alias("group"), "before"))
        if jumped.where(F.col("group") != F.col("before")).isEmpty():
            return jumped.select("node", "group")
        groups = jumped.select("node", "group")
