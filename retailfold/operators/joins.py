"""Joins of a large table to a dimension when a few keys hold much of the large table.

A sort-merge join sends all rows of one key to one task. When one buyer holds
a third of all purchases, that task holds a third of the data. The join below
finds such hot keys first (a grouped count with a map-side stage) and spreads
their rows over several salts by a hash of the row; the dimension rows of a
hot key are repeated once per salt, other keys keep a single salt. A
dimension small enough to broadcast (its bytes are measured first) is broadcast
instead, which never moves the large side. Rows without a key meet nothing and
are spread over all tasks. The result equals the plain join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailfold.sources.tables import BROADCAST_MAX_BYTES, size_in_bytes

#: Salts over which rows with a null key are spread.
NULL_KEY_SALTS = 1 << 16


def hot_keys(df: DataFrame, key: str, max_rows_per_task: int) -> DataFrame:
    """``key, _k``: keys with more than ``max_rows_per_task`` rows and the number of salts each needs.

    At most ``rows / max_rows_per_task`` keys qualify, so the table is bounded
    by construction and safe to broadcast.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return counts.where(F.col("_n") > max_rows_per_task).select(
        key, F.ceil(F.col("_n") / F.lit(max_rows_per_task)).cast("int").alias("_k")
    )


def salted_join(
    large: DataFrame,
    small: DataFrame,
    key: str,
    *,
    how: str = "inner",
    max_rows_per_task: int = 5_000_000,
    row_cols: Sequence[str] | None = None,
    max_broadcast_bytes: int = BROADCAST_MAX_BYTES,
) -> DataFrame:
    """``large.join(small, key, how)`` with hot keys of ``large`` split over several tasks.

    When ``small`` takes at most ``max_broadcast_bytes`` (measured first) it
    is broadcast instead; otherwise hot keys are salted. ``how`` is
    ``"inner"`` or ``"left"`` (rows of ``large`` are kept). The salt of a row is
    a hash of ``row_cols`` (default: all columns of ``large``), so it is the
    same when a task is retried.
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    if size_in_bytes(small) <= max_broadcast_bytes:
        # a broadcast join never moves the large side, so its hot keys cost nothing extra
        return large.join(F.broadcast(small), key, how)
    hot = F.broadcast(hot_keys(large, key, max_rows_per_task))
    cols = list(row_cols or large.columns)
    salted_large = large.join(hot, key, "left").withColumn(
        "_salt",
        F.pmod(F.xxhash64(*cols), F.when(F.col(key).isNull(), NULL_KEY_SALTS).otherwise(F.coalesce("_k", F.lit(1)))).cast("int"),
    ).drop("_k")
    repeated_small = small.join(hot, key, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_k"), F.lit(1)) - 1))
    ).drop("_k")
    return salted_large.join(repeated_small, [key, "_salt"], how).drop("_salt")
