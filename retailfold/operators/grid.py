"""Sums over the common groups of every two items, made where they are given out.

A grid of all pairs of items has far more rows than the table it comes from, so no pair is moved
between tasks. The grid is cut into cells instead, each with a task of its own, which gets the lists of
groups and weights of the cell's items on both sides. It sums and gives out one item's pairs at a time,
or only the best of them.

The functions that run in Python workers are sent along, so a cluster needs no installed copy of them.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailfold.operators.partners import best_first
from retailfold.sources.tables import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: From the sums of one item with others, its total and theirs, some figures for each pair.
Measures = Callable[[np.ndarray, float, np.ndarray], tuple[np.ndarray, ...]]
#: Pairs of items in a cell, on average.
PAIRS_PER_CELL = 400_000_000
#: Weights that a cell holds on either side, on average.
WEIGHTS_PER_CELL = 16_000_000
#: Pairs given out at once, at least.
PAIRS_AT_ONCE = 1 << 16
#: Pairs in a cell that gives out only each item's best, on average.
PAIRS_COMPARED_PER_CELL = 20_000_000_000
#: Groups that share more items with a cell are summed one by one, smaller ones together.
LARGE_GROUP = 500


def _lists(side: pa.Table) -> tuple[np.ndarray, ...]:
    """Items, their totals, the offsets of their lists, and the groups and weights in these."""
    groups = side["groups"].combine_chunks()
    offsets = np.concatenate([[0], np.cumsum(groups.value_lengths().to_numpy())]).astype(np.int64)
    flat = (groups.flatten(), side["weights"].combine_chunks().flatten())
    return side["item"].to_numpy(), side["total"].to_numpy(), offsets, *[c.to_numpy() for c in flat]


def _sums(left: pa.Table, right: pa.Table) -> Iterator[tuple[int, int, np.ndarray]]:
    """Each item of ``left``, its total, and its sums with all items of ``right``."""
    a, total_a, offsets_a, groups_a, weights_a = _lists(left)
    b, _, offsets_b, groups_b, weights_b = _lists(right)
    order = np.argsort(groups_b, kind="stable")
    members = np.repeat(np.arange(len(b), dtype=np.int32), np.diff(offsets_b))[order]
    groups_b, weights_b = groups_b[order], weights_b[order].astype(np.int64)
    order = np.argsort(groups_a, kind="stable")  # a search in order stays in the processor's cache
    first, size = np.empty(len(order), np.int64), np.empty(len(order), np.int64)
    first[order] = np.searchsorted(groups_b, groups_a[order])
    size[order] = np.searchsorted(groups_b, groups_a[order], "right")
    size -= first
    met = size > 0
    offsets_a = np.concatenate([[0], np.cumsum(met)])[offsets_a].tolist()
    first, size, weights_a = first[met], size[met], weights_a[met].astype(np.int64)
    for item, total, i, j in zip(a.tolist(), total_a.tolist(), offsets_a, offsets_a[1:], strict=False):
        dot = np.zeros(len(b), np.int64)
        at, n, w = first[i:j], size[i:j], weights_a[i:j]
        large = n > LARGE_GROUP
        if large.any():
            for x, m, v in zip(at[large].tolist(), n[large].tolist(), w[large].tolist(), strict=True):
                dot[members[x : x + m]] += v * weights_b[x : x + m]  # a group has an item once
            at, n, w = at[~large], n[~large], w[~large]
        upto = np.cumsum(n)
        if len(upto):
            near = np.arange(upto[-1]) + np.repeat(at - upto + n, n)
            np.add.at(dot, members[near], np.repeat(w, n) * weights_b[near])
        yield item, total, dot


def _cell(left: pa.Table, right: pa.Table, measures: Measures, include_zero: bool) -> Iterator[tuple[np.ndarray, ...]]:
    """``item_a, item_b`` and the measures for each item of ``left`` with those of ``right``."""
    b, total_b = right["item"].to_numpy(), right["total"].to_numpy().astype(float)
    for item, total, dot in _sums(left, right):
        wanted = b != item
        if not include_zero:
            wanted &= dot != 0
        at = slice(None) if wanted.all() else np.flatnonzero(wanted)
        other = b[at]
        yield np.full(len(other), item), other, *measures(dot[at].astype(float), float(total), total_b[at])


def _best_of_cell(left: pa.Table, right: pa.Table, k: int) -> Iterator[tuple[np.ndarray, ...]]:
    """``item_a, item_b, dot, square_a, square_b`` for each item of ``left`` and the ``k`` of ``right`` with the highest cosine."""
    b, square_b = right["item"].to_numpy(), right["total"].to_numpy()
    place = {item: i for i, item in enumerate(b.tolist())}
    inverse = 1 / np.maximum(square_b, 1)
    width = max(1, len(b) // (16 * k))
    for item, square, dot in _sums(left, right):
        if item in place:
            dot[place[item]] = 0
        rough = dot.astype(float)
        rough *= rough
        rough *= inverse
        # the k-th of the highest in stretches of equal width is no higher than the k-th of all
        tops = rough[: len(b) // width * width].reshape(-1, width).max(axis=1)
        least = np.partition(tops, len(tops) - k)[len(tops) - k] if len(tops) >= k else 0.0
        near = np.flatnonzero(rough >= least * (1 - 1e-9)) if least else np.flatnonzero(dot)
        near = near[np.argsort(b[near])]
        best = near[best_first(dot[near], square_b[near], by_cosine=True)[:k]]
        yield np.full(len(best), item), b[best], dot[best], np.full(len(best), square), square_b[best]


def _together(parts: Iterator[tuple[np.ndarray, ...]], least: int) -> Iterator[list[np.ndarray]]:
    """The same rows in parts of at least ``least`` rows, but for the last."""
    held, n = [], 0
    for part in parts:
        held.append(part)
        n += len(part[0])
        if n >= least:
            yield [np.concatenate(c) for c in zip(*held, strict=True)]
            held, n = [], 0
    if held:
        yield [np.concatenate(c) for c in zip(*held, strict=True)]


def _dealt(df: DataFrame, group: str, item: str, weight: str, total: Column, pairs_per_cell: int, weights_per_cell: int) -> DataFrame:
    """``is_left, item, total, groups, weights``: the lists of all items, with a partition for each cell.

    ``total`` sums up an item's weights ``w``. A list goes to one row and one column of cells, so the grid
    is about as high as wide.
    """
    rows = df.select(*[F.col(c).cast("long").alias(name) for c, name in ((group, "g"), (item, "item"), (weight, "w"))])
    rows = rows.where("g IS NOT NULL AND item IS NOT NULL")
    lists = materialize(rows.groupBy("item").agg(total.alias("total"), F.collect_list(F.struct("g", "w")).alias("list")))
    largest = F.greatest(F.array_max("list.g"), -F.array_min("list.g"), F.array_max("list.w"))
    n, weights, largest = lists.agg(F.count("*"), F.sum(F.size("list")), F.max(largest)).first()
    cells = max(2 * df.sparkSession.sparkContext.defaultParallelism, n * n // pairs_per_cell)
    least = math.ceil((weights or 1) / weights_per_cell)
    rights = max(least, math.isqrt(cells))
    lefts = max(least, math.ceil(cells / rights))

    def block(blocks: int) -> Column:
        return F.pmod(F.xxhash64("item"), F.lit(blocks)).cast("int")

    def every(blocks: int) -> Column:
        # counted on from the item's own block: the array of a constant range would ship with every task
        return F.explode(F.sequence(block(blocks), block(blocks) + blocks - 1))

    kind = "array<int>" if (largest or 0) < 1 << 31 else "array<long>"
    values = ("item", "total", F.col("list.g").cast(kind).alias("groups"), F.col("list.w").cast(kind).alias("weights"))
    sent = lists.select(block(lefts).alias("i"), every(rights).alias("j"), F.lit(True).alias("is_left"), *values)
    sent = sent.union(lists.select(every(lefts).alias("i"), block(rights).alias("j"), F.lit(False).alias("is_left"), *values))
    return sent.repartitionById(lefts * rights, F.col("i") % lefts * rights + F.col("j") % rights).drop("i", "j")


def _by_cell(
    dealt: DataFrame, pairs: Callable[[pa.Table, pa.Table], Iterator[tuple[np.ndarray, ...]]], schema: str
) -> DataFrame:
    """What ``pairs`` makes of the left and the right side of each cell."""
    names = [column.split()[0] for column in schema.split(", ")]

    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if held:
            cell = pa.Table.from_batches(held)
            held.clear()
            left, right = cell.filter(cell["is_left"]), cell.filter(pc.invert(cell["is_left"]))
            del cell
            for part in _together(pairs(left, right), PAIRS_AT_ONCE):
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in part], names)

    return dealt.mapInArrow(made, schema)


def pair_grid(
    df: DataFrame,
    group: str,
    item: str,
    weight: str,
    measures: Measures,
    names: list[str],
    *,
    include_zero: bool,
    pairs_per_cell: int = PAIRS_PER_CELL,
    weights_per_cell: int = WEIGHTS_PER_CELL,
) -> DataFrame:
    """``item_a, item_b`` and the doubles ``names`` for every ordered pair of different items.

    ``df`` has one row for each group and item, with whole ids and positive whole weights. ``measures``
    gets the sums over common groups of both weights' product, and the items' sums of weights. Pairs
    without a common group have a sum of 0, and are left out without ``include_zero``.
    """
    dealt = _dealt(df, group, item, weight, F.sum("w"), pairs_per_cell, weights_per_cell)
    schema = ", ".join(["item_a long", "item_b long", *[f"{name} double" for name in names]])
    return _by_cell(dealt, lambda left, right: _cell(left, right, measures, include_zero), schema)


def best_partners(
    df: DataFrame,
    group: str,
    item: str,
    weight: str,
    k: int,
    *,
    pairs_per_cell: int = PAIRS_COMPARED_PER_CELL,
    weights_per_cell: int = WEIGHTS_PER_CELL,
) -> DataFrame:
    """``item_a, item_b, dot, square_a, square_b, rank``: each item's ``k`` other items with the highest cosine.

    ``df`` is that of :func:`pair_grid`, and the columns are those of
    :func:`~retailfold.operators.partners.ranked_partners`. Every cell compares all its pairs, but only
    the best ``k`` of an item leave it, to meet those of the item's other cells.
    """
    schema = "item_a long, item_b long, dot long, square_a long, square_b long"
    dealt = _dealt(df, group, item, weight, F.sum(F.col("w") * F.col("w")), pairs_per_cell, weights_per_cell)
    found = _by_cell(dealt, lambda left, right: _best_of_cell(left, right, k), schema)

    def ranked(part: pa.Table) -> pa.Table:
        part = part.drop_columns("part").sort_by([("item_a", "ascending"), ("item_b", "ascending")])
        a, dot, square = (part[c].to_numpy() for c in ("item_a", "dot", "square_b"))
        edges = [*np.flatnonzero(np.diff(a, prepend=a[0] - 1)).tolist(), len(a)]
        best = [i + best_first(dot[i:j], square[i:j], by_cosine=True)[:k] for i, j in zip(edges, edges[1:], strict=False)]
        ranks = np.concatenate([np.arange(1, len(x) + 1, dtype=np.int32) for x in best])
        return part.take(np.concatenate(best)).append_column("rank", pa.array(ranks))

    parts = 8 * df.sparkSession.sparkContext.defaultParallelism
    parted = found.withColumn("part", F.pmod(F.xxhash64("item_a"), F.lit(parts)))
    return parted.groupBy("part").applyInArrow(ranked, f"{schema}, rank int")
