"""Item pairs that share a group (a buyer, a day) and the sums over them.

The co-occurrence of items ``x`` and ``y`` over groups ``g`` is
``sum_g w(g, x) * w(g, y)``: a sparse matrix product. It is computed as a
self-join of the ``(group, item, weight)`` table on the group, followed by an
aggregate on the item pair.

Skew: a group with ``m`` items produces ``m * m`` pairs, and a plain join puts
all of them in one task. Groups with more than ``chunk`` items are cut into
``k = ceil(m / chunk)`` parts by hash on both sides. Every part of the left meets
every part of the right in a cell of its own, so the pairs of one hot group are
built in ``k * k`` cells of about ``chunk * chunk`` pairs, spread over the tasks.
Ordinary groups keep ``k = 1`` and are not repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailfold.operators.ordering import banded_row_number
from retailfold.sources.tables import broadcast_if_small


def join_in_cells(left: DataFrame, right: DataFrame, group: list[str], tasks: int) -> DataFrame:
    """Inner join on ``group``, its hot groups cut on both sides, in ``tasks`` tasks.

    Both sides carry ``_k``, the number of parts of the row's group, and ``_h``, a hash that puts the
    row into one of them. Both are partitioned by the join's own keys, so no further shuffle follows.
    """
    part = F.pmod(F.col("_h"), F.col("_k")).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.col("_k") - 1))
    cell = [*group, "_i", "_j"]
    a = left.withColumn("_i", part).withColumn("_j", every).drop("_h", "_k").repartition(tasks, *cell)
    b = right.withColumn("_j", part).withColumn("_i", every).drop("_h", "_k").repartition(tasks, *cell)
    return a.join(b, cell).drop("_i", "_j")


def salted_self_pairs(
    df: DataFrame,
    group: str,
    item: str,
    value_cols: tuple[str, ...],
    chunk: int = 2000,
    pairs_per_task: int = 1_000_000,
) -> DataFrame:
    """All ordered pairs of rows that share ``group``, self pairs included.

    Output: ``group, item_a, item_b`` and each value column twice, suffixed
    ``_a`` and ``_b``. ``df`` must have one row per (group, item) for the pair
    count to be the co-occurrence.
    """
    sizes = df.groupBy(group).agg(F.count(F.lit(1)).alias("_m"))
    salts = sizes.select(group, F.greatest(F.lit(1), F.ceil(F.col("_m") / F.lit(chunk))).cast("int").alias("_k"))
    sized = df.join(salts, group)

    # The work is the number of pairs, not the input size: a small reduced
    # table can explode into many pairs. Size the join so each task builds
    # about ``pairs_per_task`` pairs, whatever partitioning the input had.
    total_pairs = sizes.agg(F.sum(F.col("_m") * F.col("_m"))).first()[0] or 0
    floor = df.sparkSession.sparkContext.defaultParallelism
    tasks = max(floor, -(-total_pairs // pairs_per_task))
    left, right = (
        sized.select(
            group,
            F.col(item).alias(f"item_{side}"),
            *[F.col(v).alias(f"{v}_{side}") for v in value_cols],
            F.xxhash64(item).alias("_h"),
            "_k",
        )
        for side in "ab"
    )
    return join_in_cells(left, right, [group], tasks)


def co_occurrence(
    df: DataFrame,
    group: str,
    item: str,
    weight: str,
    *,
    include_self: bool,
    chunk: int = 2000,
    scale: int | None = None,
    pairs_per_task: int = 1_000_000,
) -> DataFrame:
    """For each ordered item pair sharing a group: ``groups`` (how many) and ``dot``.

    ``dot`` is ``sum over shared groups of weight_a * weight_b``. With
    ``scale`` the weights are exact decimals with that many fraction digits:
    they are multiplied and summed exactly as 64-bit integers in units of
    ``10**-scale`` (which stays on Spark's fast primitive path, unlike wide
    decimals) and the sum is returned as a decimal with ``2 * scale`` digits.
    Without ``scale`` the arithmetic is in doubles. The aggregate has a partial
    stage before the pair shuffle, so a pair seen in many groups is combined
    map-side. Only pairs with ``item_a <= item_b`` are built and aggregated;
    the result is mirrored afterwards.
    """
    pairs = salted_self_pairs(df, group, item, (weight,), chunk, pairs_per_task)
    # the measure is symmetric: build each unordered pair once, mirror after aggregating
    keep = F.col("item_a") <= F.col("item_b") if include_self else F.col("item_a") < F.col("item_b")
    pairs = pairs.where(keep)
    if scale is not None:
        unit = 10**scale
        a = (F.col(f"{weight}_a") * F.lit(unit)).cast("long")
        b = (F.col(f"{weight}_b") * F.lit(unit)).cast("long")
        dot = (F.sum(a * b).cast("decimal(38,0)") / F.lit(unit * unit)).cast(f"decimal(38,{2 * scale})")
    else:
        dot = F.sum(F.col(f"{weight}_a").cast("double") * F.col(f"{weight}_b").cast("double"))
    half = pairs.groupBy("item_a", "item_b").agg(
        F.count(F.lit(1)).alias("groups"),
        dot.alias("dot"),
    )
    both = F.explode(
        F.when(
            F.col("item_a") == F.col("item_b"),
            F.array(F.struct(F.col("item_a").alias("a"), F.col("item_b").alias("b"))),
        ).otherwise(
            F.array(
                F.struct(F.col("item_a").alias("a"), F.col("item_b").alias("b")),
                F.struct(F.col("item_b").alias("a"), F.col("item_a").alias("b")),
            )
        )
    ).alias("_p")
    return half.select(both, "groups", "dot").select(
        F.col("_p.a").alias("item_a"), F.col("_p.b").alias("item_b"), "groups", "dot"
    )


def all_ordered_pairs(
    items: DataFrame, item: str, *, include_self: bool = False, pairs_per_task: int = 4_000_000
) -> DataFrame:
    """Every ordered pair of the distinct values of ``items[item]``, as ``item_a, item_b``.

    Built without a cartesian join: the values are numbered densely in a
    distributed way, each value is expanded into the sequence of partner numbers
    inside its own task, and the numbers are mapped back to values by an
    equi-join. The output has n * n rows, so it is only for bounded catalogues.
    """
    distinct = items.select(item).distinct()
    numbered = banded_row_number(distinct, [F.col(item).asc_nulls_first()], out="_idx")
    n = numbered.count()
    # each value expands into n rows: spread the values so a task emits about pairs_per_task rows
    tasks = max(items.sparkSession.sparkContext.defaultParallelism, -(-(n * n) // pairs_per_task))
    # the upper bound is a scalar subquery, evaluated at run time: a literal bound
    # would let the optimizer fold the sequence into an n-element constant array
    upper = numbered.agg(F.max("_idx")).scalar()
    expanded = numbered.repartition(tasks, item).select(
        F.col(item).alias("item_a"),
        F.explode(F.sequence(F.lit(1).cast("long"), upper)).alias("_idx"),
    )
    lookup = broadcast_if_small(numbered.select(F.col("_idx"), F.col(item).alias("item_b")))
    pairs = expanded.join(lookup, "_idx").drop("_idx")
    if not include_self:
        pairs = pairs.where(~F.col("item_a").eqNullSafe(F.col("item_b")))
    return pairs
