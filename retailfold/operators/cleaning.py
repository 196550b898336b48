"""Cleaning steps for the raw feeds: missing values, repeats and spellings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailfold.functions.columns import canonical_source, missing_reason, strip_space
from retailfold.operators.joins import salted_join

REQUIRED_PURCHASE_COLUMNS = ("user_id", "product_id", "created_at")


def drop_missing(df: DataFrame, cols: Sequence[str] = REQUIRED_PURCHASE_COLUMNS) -> DataFrame:
    """Keep rows where every column in ``cols`` is non-null.

    Only SQL null counts as missing; ``na.drop`` would also drop NaN doubles.
    """
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def fill_constant(df: DataFrame, column: str, value) -> DataFrame:
    """Replace nulls in ``column`` by a constant of the column's own type."""
    dtype = df.schema[column].dataType
    return df.withColumn(column, F.coalesce(F.col(column), F.lit(value).cast(dtype)))


def fill_from(df: DataFrame, column: str, fallback: Column) -> DataFrame:
    """Replace nulls in ``column`` by another expression."""
    dtype = df.schema[column].dataType
    return df.withColumn(column, F.coalesce(F.col(column), fallback.cast(dtype)))


def fill_mean(df: DataFrame, column: str) -> DataFrame:
    """Replace nulls in ``column`` by the mean of its known values; the column becomes a double.

    The mean is an uncorrelated scalar subquery: Spark computes the one value
    first and uses it as a constant, so the table is scanned twice but never
    shuffled.
    """
    mean = df.agg(F.avg(F.col(column).cast("double"))).scalar()
    filled = F.coalesce(F.col(column).cast("double"), mean)
    return df.select(*[filled.alias(c) if c == column else F.col(c) for c in df.columns])


def recode_source(df: DataFrame, column: str = "source", out: str = "source_clean") -> DataFrame:
    """Add the unified acquisition channel next to the stored spelling."""
    return df.withColumn(out, canonical_source(column))


def with_missing_reason(df: DataFrame, out: str = "reason") -> DataFrame:
    return df.withColumn(out, missing_reason())


def keep_first_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``key``: the smallest by the columns ``order`` (ascending, nulls last).

    Written as ``min`` of a struct whose leading fields are the order, so it is
    an ordinary aggregate: rows of one key are combined before the shuffle
    (map-side), and a key repeated on millions of rows costs no more than any
    other key. Rows equal on the whole order are told apart by the remaining
    columns in table order (nulls first), so the pick is deterministic.
    """
    sort_fields = []
    for i, c in enumerate(order):
        sort_fields += [F.col(c).isNull().alias(f"_n{i}"), F.col(c).alias(f"_o{i}")]
    rest = [c for c in df.columns if c not in key]
    packed = F.struct(*sort_fields, F.struct(*rest).alias("_row"))
    picked = df.groupBy(*key).agg(F.min(packed).alias("_best"))
    return picked.select(*key, *[F.col(f"_best._row.{c}").alias(c) for c in rest]).select(*df.columns)


# Which copy of a purchase id is kept: earliest arrival, then smallest amounts (nulls last).
PURCHASE_PICK_ORDER = ("loaded_at", "total", "quantity")


def split_purchases(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw purchases into usable rows and quarantined rows with their reason."""
    tagged = with_missing_reason(df)
    bad = tagged.where(F.col("reason").isNotNull())
    good = tagged.where(F.col("reason").isNull()).drop("reason")
    return good, bad


def clean_purchases(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cleaned purchases (one row per id) and the quarantine of unusable rows."""
    good, bad = split_purchases(df)
    kept = keep_first_per_key(good, ["id"], PURCHASE_PICK_ORDER)
    return kept.select(*df.columns), bad


def clean_people(df: DataFrame) -> DataFrame:
    """People dimension: one row per id, trimmed name and unified source.

    Rows sharing an id are copies, so any one of them may be kept; a
    ``dropDuplicates`` on the id is a partial aggregate before the shuffle.
    """
    return df.dropDuplicates(["id"]).select(
        "id",
        strip_space("name").alias("name"),
        canonical_source("source").alias("source_clean"),
    )


def padded_key_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    width: int = 8,
) -> DataFrame:
    """Left-join ``right`` to ``left`` where ``left_key`` equals ``right_key`` zero-padded to ``width``.

    The padded key is computed on the right side so the join stays an equi-join
    on the stored left key. A code repeated on many left rows (junk such as an
    empty code) is salted over several tasks.
    """
    padded = right.withColumn(left_key, F.lpad(F.col(right_key).cast("string"), width, "0"))
    return salted_join(left, padded, left_key, how="left")
