"""Data-quality measures computed in one scan each."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _share(cond: Column) -> Column:
    """Share of rows where ``cond`` is true; null counts as false; null for no rows."""
    return F.try_divide(F.count_if(F.coalesce(cond, F.lit(False))).cast("double"), F.count(F.lit(1)).cast("double"))


def completeness_rate(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Per column, the share of rows with a value (column_name, rate)."""
    cols = list(cols or df.columns)
    wide = df.agg(*[_share(F.col(c).isNotNull()).alias(c) for c in cols])
    return wide.unpivot([], cols, "column_name", "rate")


def violation_rate(df: DataFrame, predicate: Column) -> DataFrame:
    """Share of rows that break a rule; a null outcome is not a violation."""
    return df.agg(_share(predicate).alias("rate"))


def duplicate_keys(df: DataFrame, keys: Sequence[str], out: str = "n") -> DataFrame:
    """Keys that occur on two or more rows, with their row count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out)).where(F.col(out) > 1)


def is_unique(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row with ``is_unique``: no key value (two nulls being equal) occurs twice.

    The repeat test is a grouped count followed by an emptiness test that stops
    at the first repeated key.
    """
    repeats = duplicate_keys(df, keys).limit(1)
    return repeats.agg((F.count(F.lit(1)) == 0).alias("is_unique"))


def uniqueness_checks(tables: Mapping[tuple[str, str], DataFrame]) -> DataFrame:
    """Uniqueness of several (table, column) keys as rows (table_name, column_name, is_unique)."""
    parts = []
    for (table, column), df in tables.items():
        parts.append(
            is_unique(df, [column]).select(
                F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "is_unique"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sign_profile(df: DataFrame, column: str, null_as: int = -1) -> DataFrame:
    """Row counts by the sign of ``column``; a null value counts as ``null_as``."""
    sign = F.coalesce(F.signum(F.col(column)).cast("int"), F.lit(null_as))
    return df.groupBy(sign.alias("sign")).agg(F.count(F.lit(1)).alias("n"))


def quality_report(
    df: DataFrame,
    rates: Mapping[str, Column],
    unique_key: str | None = None,
) -> DataFrame:
    """Several rates from one scan, plus an optional uniqueness flag for ``unique_key``.

    With a key, rows are counted per key value first; the rates and the flag are sums over those counts.
    """
    if unique_key is None:
        return df.agg(F.count(F.lit(1)).alias("rows"), *[_share(p).alias(name) for name, p in rates.items()])
    counts = df.groupBy(unique_key).agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.coalesce(p, F.lit(False))).alias(f"_{name}") for name, p in rates.items()]
    )
    rows = F.sum("_rows").cast("double")
    return counts.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("rows"),
        *[F.try_divide(F.sum(f"_{name}").cast("double"), rows).alias(name) for name in rates],
        F.coalesce(F.max("_rows") <= 1, F.lit(True)).alias(f"{unique_key}_unique"),
    )
