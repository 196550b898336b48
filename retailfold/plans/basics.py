"""Everyday questions about the purchase feed: filters, lookups, rankings, summaries.

Each function is a short DataFrame plan; Catalyst pushes the filters and the
column selection into the Parquet scan. Ordered results use ``orderBy`` (a
range-partitioned sort), top-k results use ``orderBy(...).limit(k)``, which
Spark runs as a per-partition top-k followed by one small merge.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailfold.functions.columns import money_sum, zero_pad_left, zero_pad_right
from retailfold.operators.joins import salted_join
from retailfold.operators.ordering import banded_row_number
from retailfold.sources import tables
from retailfold.sources.schemas import PURCHASE_COLUMNS

_ALL = ", ".join(PURCHASE_COLUMNS)


def price_with_tax(purchases: DataFrame) -> DataFrame:
    """Subtotal with the tax rate (in percent) added, exact."""
    multiple = F.col("subtotal") + F.col("subtotal") * F.col("tax") / F.lit(100)
    return purchases.select("id", "subtotal", "tax", multiple.cast("decimal(22,6)").alias("multiple"))


PRICE_WITH_TAX_SQL = """
SELECT id, subtotal, tax, CAST(subtotal * (1 + tax / 100) AS DECIMAL(22,6)) AS multiple FROM purchases
"""


def purchases_after(purchases: DataFrame, day: dt.date = dt.date(2018, 11, 11)) -> DataFrame:
    """Purchases strictly after midnight at the start of ``day``."""
    start = F.lit(f"{day.isoformat()} 00:00:00").cast("timestamp_ntz")
    return purchases.where(F.col("created_at") > start)


PURCHASES_AFTER_DATE_SQL = f"SELECT {_ALL} FROM purchases WHERE created_at > TIMESTAMP '2018-11-11 00:00:00'"


def id_and_low_tax(purchases: DataFrame, min_id: int = 70, max_tax: float = 4) -> DataFrame:
    return purchases.where((F.col("id") > min_id) & (F.col("tax") < max_tax))


ID_AND_LOW_TAX_SQL = f"SELECT {_ALL} FROM purchases WHERE id > 70 AND tax < 4"


def id_or_low_tax(purchases: DataFrame, min_id: int = 70, max_tax: float = 4) -> DataFrame:
    return purchases.where((F.col("id") > min_id) | (F.col("tax") < max_tax))


ID_OR_LOW_TAX_SQL = f"SELECT {_ALL} FROM purchases WHERE id > 70 OR tax < 4"


def product_id_like(purchases: DataFrame, digits: str = "36") -> DataFrame:
    """Purchases whose product id, written in decimal, contains ``digits``."""
    return purchases.where(F.col("product_id").cast("string").contains(digits)).select("product_id")


PRODUCT_ID_LIKE_SQL = "SELECT product_id FROM purchases WHERE CAST(product_id AS VARCHAR) LIKE '%36%'"


def scalar_subquery_match(purchases: DataFrame, below: int = 10) -> DataFrame:
    """Rows whose id equals the smallest even id below ``below`` (an uncorrelated scalar subquery)."""
    pick = purchases.where(((F.col("id") % 2) == 0) & (F.col("id") < below)).agg(F.min("id")).scalar()
    return purchases.where(F.col("id") == pick)


SCALAR_SUBQUERY_MATCH_SQL = f"""
SELECT {_ALL} FROM purchases WHERE id = (SELECT min(id) FROM purchases WHERE id % 2 = 0 AND id < 10)
"""


def conditional_amount(purchases: DataFrame, threshold: int = 100) -> DataFrame:
    """``subtotal * tax`` for products above ``threshold``, else 100.0."""
    cal = F.when(F.col("product_id") > threshold, F.col("subtotal") * F.col("tax")).otherwise(F.lit(100.0))
    return purchases.select("product_id", cal.cast("decimal(18,4)").alias("cal"))


CONDITIONAL_AMOUNT_SQL = """
SELECT product_id, CAST(CASE WHEN product_id > 100 THEN subtotal * tax ELSE 100.0 END AS DECIMAL(18,4)) AS cal
FROM purchases
"""


def buyer_product_titles(purchases: DataFrame, products: DataFrame, people: DataFrame) -> DataFrame:
    """Distinct (product, title, buyer name) triples ordered by name.

    Purchases are cut to distinct (buyer, product) pairs before the joins.
    """
    pairs = purchases.select("user_id", "product_id").distinct()
    titles = tables.broadcast_if_small(products.select(F.col("id").alias("product_id"), "title"))
    joined = pairs.join(titles, "product_id").join(
        people.select(F.col("id").alias("user_id"), "name"), "user_id"
    )
    # the extra sort keys only let range partitioning split a frequent name
    return (
        joined.select("product_id", "title", "name")
        .distinct()
        .orderBy(F.col("name").asc_nulls_last(), F.col("product_id").asc_nulls_last(), F.col("title").asc_nulls_last())
    )


BUYER_PRODUCT_TITLES_SQL = """
SELECT DISTINCT p.product_id, pr.title, pe.name
FROM purchases p JOIN products pr ON p.product_id = pr.id JOIN people pe ON p.user_id = pe.id
"""


def purchases_with_titles_left(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Every purchase with its product's title and rating (null for unknown products)."""
    dim = products.select(F.col("id").alias("product_id"), "title", "rating")
    # every purchase row is kept: a product with a large share of the rows is salted over several tasks
    joined = salted_join(purchases.select("id", "product_id", "total"), dim, "product_id", how="left")
    return joined.select("id", "product_id", "total", "title", "rating")


PURCHASES_WITH_TITLES_LEFT_SQL = """
SELECT p.id, p.product_id, p.total, pr.title, pr.rating FROM purchases p LEFT JOIN products pr ON p.product_id = pr.id
"""


def user_revenue(purchases: DataFrame) -> DataFrame:
    """Spend per buyer id, lowest first (nulls last)."""
    return (
        purchases.groupBy("user_id")
        .agg(money_sum("total").alias("user_sum"))
        .orderBy(F.col("user_sum").asc_nulls_last(), F.col("user_id").asc_nulls_last())
    )


USER_REVENUE_SQL = "SELECT user_id, CAST(sum(total) AS DECIMAL(28,4)) AS user_sum FROM purchases GROUP BY 1"


def worst_selling_products(purchases: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the lowest revenue, ranked 1 to ``k``.

    The top-k runs per partition before one merge; the rank window then sees
    only ``k`` rows.
    """
    sums = purchases.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(money_sum("total").alias("product_sum"))
    order = [F.col("product_sum").asc_nulls_last(), F.col("product_id").asc()]
    top = sums.orderBy(*order).limit(k)
    return top.select("product_id", "product_sum", F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"))


WORST_SELLING_PRODUCTS_SQL = """
SELECT product_id, product_sum, CAST(rank AS INTEGER) AS rank FROM (
  SELECT product_id, CAST(sum(total) AS DECIMAL(28,4)) AS product_sum,
         row_number() OVER (ORDER BY sum(total) ASC NULLS LAST, product_id) AS rank
  FROM purchases WHERE product_id IS NOT NULL GROUP BY 1
) WHERE rank <= 10
"""


def revenue_summary(purchases: DataFrame) -> DataFrame:
    """Counts, sum, mean, extremes of totals and the first and last purchase time, in one scan."""
    return purchases.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("total").alias("n_total"),
        money_sum("total").alias("sum_total"),
        F.try_divide(F.sum("total").cast("double"), F.count("total").cast("double")).alias("avg_total"),
        F.min("total").alias("min_total"),
        F.max("total").alias("max_total"),
        F.min("created_at").alias("first_purchase"),
        F.max("created_at").alias("last_purchase"),
    )


REVENUE_SUMMARY_SQL = """
SELECT count(*) AS n_rows, count(total) AS n_total, CAST(sum(total) AS DECIMAL(28,4)) AS sum_total,
       CAST(sum(total) AS DOUBLE) / nullif(count(total), 0) AS avg_total, min(total) AS min_total,
       max(total) AS max_total, min(created_at) AS first_purchase, max(created_at) AS last_purchase
FROM purchases
"""


def most_frequent_buyer(purchases: DataFrame) -> DataFrame:
    """The buyer id on the most rows, smallest id on ties.

    Counted per buyer (distributed, with a partial aggregate), then a top-1.
    A ``mode`` aggregate would instead merge a map of every buyer in one task.
    """
    counts = purchases.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"))
    best = counts.orderBy(F.col("_n").desc(), F.col("user_id").asc()).limit(1)
    # a global aggregate always yields one row: null when no buyer is known
    return best.agg(F.max("user_id").alias("mode_user_id"))


MOST_FREQUENT_BUYER_SQL = """
SELECT (SELECT user_id FROM purchases WHERE user_id IS NOT NULL GROUP BY user_id
        ORDER BY count(*) DESC, user_id LIMIT 1) AS mode_user_id
"""


def most_frequent_buyer_per_product(purchases: DataFrame) -> DataFrame:
    """Per product (null as one group), the buyer id on most of its rows, smallest on ties.

    ``min`` of a (unknown buyer last, -count, id) struct is an ordinary
    aggregate with a map-side stage, so a product bought by millions of buyers
    is reduced in parallel rather than in one window task.
    """
    counts = purchases.groupBy("product_id", "user_id").agg(F.count(F.lit(1)).alias("_n"))
    best = counts.groupBy("product_id").agg(
        F.min(F.struct(F.col("user_id").isNull().alias("k0"), (-F.col("_n")).alias("k1"), F.col("user_id").alias("u"))).alias("_b")
    )
    return best.select("product_id", F.col("_b.u").alias("mode_user_id"))


MOST_FREQUENT_BUYER_PER_PRODUCT_SQL = """
WITH c AS (SELECT product_id, user_id, count(*) AS n FROM purchases GROUP BY 1, 2),
r AS (SELECT product_id, user_id,
             row_number() OVER (PARTITION BY product_id ORDER BY (user_id IS NULL), n DESC, user_id) AS rn FROM c)
SELECT product_id, user_id AS mode_user_id FROM r WHERE rn = 1
"""


def median_tax(purchases: DataFrame) -> DataFrame:
    """Exact interpolated median of the tax rate.

    Spark's exact ``percentile`` keeps a map of distinct values and their
    counts, so its state is bounded by the few distinct tax rates.
    """
    return purchases.agg(F.percentile(F.col("tax").cast("double"), 0.5).alias("median_tax"))


MEDIAN_TAX_SQL = "SELECT quantile_cont(CAST(tax AS DOUBLE), 0.5) AS median_tax FROM purchases"


def purchase_rank_in_product(purchases: DataFrame, bands: int | None = None) -> DataFrame:
    """Each product's purchases numbered by rising total (nulls last), then id and arrival.

    One product holds a large share of all rows, so a window partitioned by
    product would put that share in one task; the banded row number splits it.
    """
    rows = purchases.select("product_id", "id", "total", "loaded_at")
    order = [F.col("total").asc_nulls_last(), F.col("id").asc(), F.col("loaded_at").asc()]
    ranked = banded_row_number(rows, order, partition_cols=["product_id"], out="rn", bands=bands)
    return ranked.select("product_id", "id", "total", F.col("rn").cast("int").alias("rn"))


PURCHASE_RANK_IN_PRODUCT_SQL = """
SELECT product_id, id, total,
       CAST(row_number() OVER (PARTITION BY product_id ORDER BY total ASC NULLS LAST, id, loaded_at) AS INTEGER) AS rn
FROM purchases
"""


def high_tax_union_all(purchases: DataFrame, min_tax: float = 4) -> DataFrame:
    """Tax and time of purchases with tax above ``min_tax``, appended to themselves."""
    high = purchases.where(F.col("tax") > min_tax).select("tax", "created_at")
    return high.unionAll(high)


HIGH_TAX_UNION_ALL_SQL = """
SELECT tax, created_at FROM purchases WHERE tax > 4 UNION ALL SELECT tax, created_at FROM purchases WHERE tax > 4
"""


def greatest_id(purchases: DataFrame, products: DataFrame, people: DataFrame) -> DataFrame:
    """Larger and smaller of product id and buyer id per joined purchase, by buyer name."""
    catalogue = tables.broadcast_if_small(products.select(F.col("id").alias("product_id")))
    known = purchases.select("user_id", "product_id").join(catalogue, "product_id")
    # every purchase row is kept, so a buyer with a large share of all rows is salted over several tasks
    joined = salted_join(known, people.select(F.col("id").alias("user_id"), "name"), "user_id")
    return joined.select(
        "name",
        F.greatest("product_id", "user_id").alias("greatest_id"),
        F.least("product_id", "user_id").alias("least_id"),
    ).orderBy(
        # the extra sort keys only let range partitioning split the rows of a frequent name
        F.col("name").asc_nulls_last(),
        F.col("greatest_id").asc_nulls_last(),
        F.col("least_id").asc_nulls_last(),
    )


GREATEST_ID_SQL = """
SELECT pe.name, greatest(p.product_id, p.user_id) AS greatest_id, least(p.product_id, p.user_id) AS least_id
FROM purchases p JOIN products pr ON p.product_id = pr.id JOIN people pe ON p.user_id = pe.id
"""


def rounded_product_revenue(purchases: DataFrame, digits: int = 1) -> DataFrame:
    """Revenue per product rounded half away from zero, lowest first."""
    sums = purchases.groupBy("product_id").agg(F.sum("total").alias("_s"))
    return sums.select("product_id", F.round("_s", digits).cast("decimal(29,1)").alias("product_sum")).orderBy(
        F.col("product_sum").asc_nulls_last(), F.col("product_id").asc_nulls_last()
    )


ROUNDED_PRODUCT_REVENUE_SQL = """
SELECT product_id, CAST(round(sum(total), 1) AS DECIMAL(29,1)) AS product_sum FROM purchases GROUP BY 1
"""


def purchase_preview(purchases: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` rows of the feed (the limit is the feature: a quick look)."""
    return purchases.limit(n)


def padded_user_codes(purchases: DataFrame, width: int = 8) -> DataFrame:
    """Distinct buyer ids as zero-padded codes, left and right padded."""
    ids = purchases.select("user_id").distinct()
    return ids.select(zero_pad_left("user_id", width).alias("code"), zero_pad_right("user_id", width).alias("code_right"))


PADDED_USER_CODES_SQL = """
SELECT lpad(CAST(user_id AS VARCHAR), 8, '0') AS code, rpad(CAST(user_id AS VARCHAR), 8, '0') AS code_right
FROM (SELECT DISTINCT user_id FROM purchases)
"""


# ---------------------------------------------------------------- runners


def _p(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.purchases(spark, data_dir)


def run_price_with_tax(spark, data_dir):
    return price_with_tax(_p(spark, data_dir))


def run_purchases_after_date(spark, data_dir):
    return purchases_after(_p(spark, data_dir))


def run_id_and_low_tax(spark, data_dir):
    return id_and_low_tax(_p(spark, data_dir))


def run_id_or_low_tax(spark, data_dir):
    return id_or_low_tax(_p(spark, data_dir))


def run_product_id_like(spark, data_dir):
    return product_id_like(_p(spark, data_dir))


def run_scalar_subquery_match(spark, data_dir):
    return scalar_subquery_match(_p(spark, data_dir))


def run_conditional_amount(spark, data_dir):
    return conditional_amount(_p(spark, data_dir))


def run_buyer_product_titles(spark, data_dir):
    return buyer_product_titles(_p(spark, data_dir), tables.products(spark, data_dir), tables.people(spark, data_dir))


def run_purchases_with_titles_left(spark, data_dir):
    return purchases_with_titles_left(_p(spark, data_dir), tables.products(spark, data_dir))


def run_user_revenue(spark, data_dir):
    return user_revenue(_p(spark, data_dir))


def run_worst_selling_products(spark, data_dir):
    return worst_selling_products(_p(spark, data_dir))


def run_revenue_summary(spark, data_dir):
    return revenue_summary(_p(spark, data_dir))


def run_most_frequent_buyer(spark, data_dir):
    return most_frequent_buyer(_p(spark, data_dir))


def run_most_frequent_buyer_per_product(spark, data_dir):
    return most_frequent_buyer_per_product(_p(spark, data_dir))


def run_median_tax(spark, data_dir):
    return median_tax(_p(spark, data_dir))


def run_purchase_rank_in_product(spark, data_dir):
    return purchase_rank_in_product(_p(spark, data_dir))


def run_high_tax_union_all(spark, data_dir):
    return high_tax_union_all(_p(spark, data_dir))


def run_greatest_id(spark, data_dir):
    return greatest_id(_p(spark, data_dir), tables.products(spark, data_dir), tables.people(spark, data_dir))


def run_rounded_product_revenue(spark, data_dir):
    return rounded_product_revenue(_p(spark, data_dir))


def run_purchase_preview(spark, data_dir):
    return purchase_preview(_p(spark, data_dir))


def run_padded_user_codes(spark, data_dir):
    return padded_user_codes(_p(spark, data_dir))

