"""Wide-to-long and long-to-wide reshaping."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unpivot_slots(df: DataFrame, ids: Sequence[str], prefix: str, slots: Sequence[int], value: str) -> DataFrame:
    """One row per id and slot from columns ``<prefix><slot>``; empty cells are kept as null rows.

    ``stack`` emits the rows inside the scan stage: no shuffle.
    """
    pairs = ", ".join(f"{int(s)}, `{prefix}{s}`" for s in slots)
    return df.select(*ids, F.expr(f"stack({len(slots)}, {pairs}) as (slot, {value})")).withColumn(
        "slot", F.col("slot").cast("int")
    )


def pivot_values(
    df: DataFrame,
    ids: Sequence[str],
    key: str,
    key_values: Sequence,
    agg: Column,
    names: Sequence[str],
) -> DataFrame:
    """Long to wide: one column per listed key value.

    The key values are given, so Spark does not run an extra job to find them,
    and the pivot is planned as one aggregate with a partial stage before the
    shuffle on ``ids``.
    """
    wide = df.groupBy(*ids).pivot(key, list(key_values)).agg(agg)
    return wide.select(*ids, *[F.col(str(v)).alias(n) for v, n in zip(key_values, names)])
