"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they run inside whole-stage code
generation on the executors; none needs a Python UDF.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_SUM = "decimal(28,4)"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_number(ts: str | Column = "created_at") -> Column:
    """Calendar month as the integer ``yyyymm``.

    Grouping on this integer avoids formatting a string for every purchase;
    :func:`month_text` turns the (far fewer) aggregated keys into text.
    """
    return (F.year(col(ts)) * 100 + F.month(col(ts))).cast("int")


def month_text(num: str | Column) -> Column:
    """``yyyymm`` integer as ``YYYY-MM`` text; null stays null."""
    n = col(num)
    return F.when(n.isNotNull(), F.format_string("%04d-%02d", (n / 100).cast("int"), n % 100))


def calendar_date(ts: str | Column = "created_at") -> Column:
    """Calendar day of a wall-clock timestamp."""
    return F.to_date(col(ts))


def money_sum(c: str | Column = "total") -> Column:
    """Exact sum of a money column; nulls are ignored and no values give null."""
    return F.sum(col(c)).cast(MONEY_SUM)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double; null for a null or zero divisor."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def first_character(c: str | Column) -> Column:
    """First character of a value written as text (``123`` gives ``"1"``)."""
    return F.substring(col(c).cast("string"), 1, 1)


def zero_pad_left(c: str | Column, width: int = 8) -> Column:
    """Decimal text of an id, left-padded with zeros; longer text keeps its first ``width`` characters."""
    return F.lpad(col(c).cast("string"), width, "0")


def zero_pad_right(c: str | Column, width: int = 8) -> Column:
    return F.rpad(col(c).cast("string"), width, "0")


# Canonical acquisition channels, each followed by the extra spellings that mean it.
# Matching ignores case and surrounding white space.
SOURCE_CHANNELS: dict[str, tuple[str, ...]] = {
    "Facebook": ("fb",),
    "Twitter": ("twtr",),
    "Google": ("google ads",),
    "Organic": (),
    "Affiliate": (),
    "Instagram": ("ig",),
}


def strip_space(c: str | Column) -> Column:
    """Text without leading and trailing white space of any kind, tabs and full-width spaces included."""
    return F.regexp_replace(col(c), r"(?U)^\s+|\s+$", "")


def canonical_source(c: str | Column = "source", channels: dict[str, Sequence[str]] | None = None) -> Column:
    """Unify spellings of an acquisition channel.

    Trimmed and compared without case to the canonical names and their aliases;
    a match gives the canonical name, blank or null gives null, and anything else
    stays as the trimmed text.
    """
    channels = SOURCE_CHANNELS if channels is None else channels
    trimmed = strip_space(c)
    key = F.lower(trimmed)
    expr = F.when(trimmed.isNull() | (trimmed == ""), F.lit(None).cast("string"))
    for name, aliases in channels.items():
        spellings = [name.lower(), *[a.lower() for a in aliases]]
        expr = expr.when(key.isin(spellings), F.lit(name))
    return expr.otherwise(trimmed)


def missing_reason() -> Column:
    """Why a purchase row cannot be used: the first of buyer, product or time that is null."""
    return (
        F.when(F.col("user_id").isNull(), F.lit("missing_user"))
        .when(F.col("product_id").isNull(), F.lit("missing_product"))
        .when(F.col("created_at").isNull(), F.lit("missing_time"))
    )


def interest_weight(quantity: str | Column = "quantity") -> Column:
    """Interest carried by one purchase: 0.5 for one unit, 0.7 for two to four, else 1.

    Null, zero and negative quantities fall in the last class.
    """
    q = col(quantity)
    return (
        F.when(q == 1, F.lit(0.5).cast("decimal(2,1)"))
        .when(q.between(2, 4), F.lit(0.7).cast("decimal(2,1)"))
        .otherwise(F.lit(1.0).cast("decimal(2,1)"))
    )


# Score ladders of the RFM analysis; the first matching row wins and anything else scores 1.
RECENCY_MAX_DAYS = ((5, 32), (4, 60), (3, 80), (2, 120))
FREQUENCY_MIN_ROWS = ((5, 10), (4, 7), (3, 3), (2, 2))
MONETARY_MIN_AMOUNT = ((5, 50000), (4, 40000), (3, 10000), (2, 2000))


def _ladder(c: Column, steps, compare) -> Column:
    expr = None
    for score, bound in steps:
        cond = compare(c, bound)
        expr = F.when(cond, F.lit(score)) if expr is None else expr.when(cond, F.lit(score))
    return expr.otherwise(F.lit(1)).cast("int")


def recency_score(c: str | Column = "recency", steps=RECENCY_MAX_DAYS) -> Column:
    return _ladder(col(c), steps, lambda x, b: x <= b)


def frequency_score(c: str | Column = "frequency", steps=FREQUENCY_MIN_ROWS) -> Column:
    last = steps[-1]
    head = steps[:-1]
    expr = None
    for score, bound in head:
        cond = col(c) >= bound
        expr = F.when(cond, F.lit(score)) if expr is None else expr.when(cond, F.lit(score))
    # the lowest scored class is an exact count in the ladder (two purchases)
    cond = col(c) == last[1]
    expr = F.when(cond, F.lit(last[0])) if expr is None else expr.when(cond, F.lit(last[0]))
    return expr.otherwise(F.lit(1)).cast("int")


def monetary_score(c: str | Column = "monetary", steps=MONETARY_MIN_AMOUNT) -> Column:
    return _ladder(col(c), steps, lambda x, b: x >= b)


def histogram_bucket(x: str | Column, lo: float = 1, hi: float = 4000, buckets: int = 5) -> Column:
    """Equal-width bucket of ``x``: 0 below ``lo``, ``buckets + 1`` at or above ``hi``, null for null."""
    v = col(x)
    inner = F.floor(F.lit(buckets) * (v.cast("double") - F.lit(lo)) / F.lit(hi - lo)) + 1
    return (
        F.when(v.isNull(), F.lit(None))
        .when(v < lo, F.lit(0))
        .when(v >= hi, F.lit(buckets + 1))
        .otherwise(inner)
        .cast("int")
    )
