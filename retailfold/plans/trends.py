"""Sales trends: monthly revenue per product and the windows drawn on it.

Every trend starts from :func:`monthly_sales`, an aggregate that shrinks the
purchase feed to one row per product and month before any window runs. The
windows are then partitioned by product, so each task holds a handful of
product series (at most one row per month each), however skewed the purchases
of one product are.

Each ``*_SQL`` constant states the same result as a DuckDB query over tables
named ``purchases``, ``products`` and ``people``; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailfold.functions.columns import MONEY_SUM, histogram_bucket, money_sum, month_number, month_text, safe_ratio
from retailfold.operators.reshape import pivot_values
from retailfold.sources import tables


def counted_purchases(purchases: DataFrame) -> DataFrame:
    """Purchases that can be placed in a product's month: product and time known."""
    return purchases.where(F.col("product_id").isNotNull() & F.col("created_at").isNotNull())


def monthly_sales(purchases: DataFrame) -> DataFrame:
    """Revenue and row count per product and ``YYYY-MM`` month (months with rows only)."""
    grouped = (
        counted_purchases(purchases)
        .groupBy("product_id", month_number("created_at").alias("_m"))
        .agg(money_sum("total").alias("total"), F.count(F.lit(1)).alias("n"))
    )
    return grouped.select("product_id", month_text("_m").alias("sa_month"), "total", "n")


MONTHLY_SALES_SQL = """
SELECT product_id, strftime(created_at, '%Y-%m') AS sa_month,
       CAST(sum(total) AS DECIMAL(28,4)) AS total, count(*) AS n
FROM purchases
WHERE product_id IS NOT NULL AND created_at IS NOT NULL
GROUP BY 1, 2
"""


def monthly_sales_filled(purchases: DataFrame) -> DataFrame:
    """Monthly sales with every month from a product's first month to the latest month of all.

    The latest month is a scalar subquery; each product's months are generated
    in its own row with ``sequence``, then the sales are joined back on
    (product, month). The sales are stored first, so the feed is read once.
    """
    monthly = tables.materialize(monthly_sales(purchases))
    last = monthly.agg(F.max("sa_month")).scalar()
    first = monthly.groupBy("product_id").agg(F.min("sa_month").alias("_first"))
    months = first.select(
        "product_id",
        F.explode(
            F.sequence(
                F.to_date(F.concat(F.col("_first"), F.lit("-01"))),
                F.to_date(F.concat(last, F.lit("-01"))),
                F.expr("INTERVAL 1 MONTH"),
            )
        ).alias("_m"),
    ).select("product_id", F.date_format("_m", "yyyy-MM").alias("sa_month"))
    return months.join(monthly, ["product_id", "sa_month"], "left").select(
        "product_id",
        "sa_month",
        F.coalesce(F.col("total"), F.lit(0).cast(MONEY_SUM)).alias("total"),
        F.coalesce(F.col("n"), F.lit(0).cast("long")).alias("n"),
    )


MONTHLY_SALES_FILLED_SQL = """
WITH m AS (
  SELECT product_id, date_trunc('month', created_at)::DATE AS mon, sum(total) AS total, count(*) AS n
  FROM purchases WHERE product_id IS NOT NULL AND created_at IS NOT NULL GROUP BY 1, 2
), bounds AS (
  SELECT product_id, min(mon) AS first_mon, (SELECT max(mon) FROM m) AS last_mon FROM m GROUP BY 1
), grid AS (
  SELECT product_id, unnest(generate_series(first_mon, last_mon, INTERVAL 1 MONTH))::DATE AS mon FROM bounds
)
SELECT g.product_id, strftime(g.mon, '%Y-%m') AS sa_month,
       CAST(coalesce(m.total, 0) AS DECIMAL(28,4)) AS total, coalesce(m.n, 0) AS n
FROM grid g LEFT JOIN m ON g.product_id = m.product_id AND g.mon = m.mon
"""


def _series_window() -> Window:
    return Window.partitionBy("product_id").orderBy("sa_month")


def product_moving_avg(purchases: DataFrame, months: int = 6) -> DataFrame:
    """Mean of this and up to ``months - 1`` earlier months with sales, per product."""
    w = _series_window().rowsBetween(-(months - 1), 0)
    return monthly_sales(purchases).select(
        "product_id", "sa_month", F.avg(F.col("total").cast("double")).over(w).alias("moving_avg")
    )


PRODUCT_MOVING_AVG_SQL = f"""
SELECT product_id, sa_month,
       avg(CAST(total AS DOUBLE)) OVER (PARTITION BY product_id ORDER BY sa_month
                                         ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS moving_avg
FROM ({MONTHLY_SALES_SQL})
"""


def product_moving_avg_filled(purchases: DataFrame, months: int = 6) -> DataFrame:
    """Mean over this and the ``months - 1`` calendar months before it, months without sales counted as 0.

    Runs on :func:`monthly_sales_filled`, so the frame always spans calendar
    months (fewer at the start of a product's series).
    """
    w = _series_window().rowsBetween(-(months - 1), 0)
    return monthly_sales_filled(purchases).select(
        "product_id", "sa_month", F.avg(F.col("total").cast("double")).over(w).alias("moving_avg")
    )


PRODUCT_MOVING_AVG_FILLED_SQL = f"""
SELECT product_id, sa_month,
       avg(CAST(total AS DOUBLE)) OVER (PARTITION BY product_id ORDER BY sa_month
                                         ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS moving_avg
FROM ({MONTHLY_SALES_FILLED_SQL})
"""


def product_prev_month(purchases: DataFrame) -> DataFrame:
    """Monthly revenue beside the previous month with sales."""
    return monthly_sales(purchases).select(
        "product_id", "sa_month", "total", F.lag("total").over(_series_window()).alias("prev_total")
    )


PRODUCT_PREV_MONTH_SQL = f"""
SELECT product_id, sa_month, total,
       lag(total) OVER (PARTITION BY product_id ORDER BY sa_month) AS prev_total
FROM ({MONTHLY_SALES_SQL})
"""


def period_ratio(purchases: DataFrame, offset: int = 1) -> DataFrame:
    """Monthly revenue over the revenue ``offset`` months-with-sales earlier, as a ratio."""
    prev = F.lag("total", offset).over(_series_window())
    return monthly_sales(purchases).select(
        "product_id", "sa_month", "total", safe_ratio(F.col("total"), prev).alias("last_month_ratio")
    )


PERIOD_RATIO_SQL = f"""
SELECT product_id, sa_month, total,
       CAST(total AS DOUBLE) / nullif(CAST(lag(total) OVER (PARTITION BY product_id ORDER BY sa_month) AS DOUBLE), 0)
         AS last_month_ratio
FROM ({MONTHLY_SALES_SQL})
"""


def product_month_neighbors(purchases: DataFrame) -> DataFrame:
    """Monthly revenue beside the month two back and the next month in the product's series."""
    w = _series_window()
    return monthly_sales(purchases).select(
        "product_id",
        "sa_month",
        "total",
        F.lag("total", 2).over(w).alias("total_2_back"),
        F.lead("total", 1).over(w).alias("next_total"),
    )


PRODUCT_MONTH_NEIGHBORS_SQL = f"""
SELECT product_id, sa_month, total,
       lag(total, 2) OVER (PARTITION BY product_id ORDER BY sa_month) AS total_2_back,
       lead(total, 1) OVER (PARTITION BY product_id ORDER BY sa_month) AS next_total
FROM ({MONTHLY_SALES_SQL})
"""


def fan_chart(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly revenue per product indexed to its first month with sales (= 100).

    Purchases are reduced to (product, month) before meeting the catalogue, so
    the join sees one row per product and month instead of every purchase.
    """
    monthly = (
        purchases.where(F.col("product_id").isNotNull() & F.col("created_at").isNotNull())
        .groupBy("product_id", month_number("created_at").alias("_m"))
        .agg(money_sum("total").alias("amount"))
        .select("product_id", month_text("_m").alias("sa_month"), "amount")
    )
    titled = monthly.join(tables.broadcast_if_small(products.select(F.col("id").alias("product_id"), "title")), "product_id")
    w = Window.partitionBy("product_id").orderBy("sa_month").rowsBetween(Window.unboundedPreceding, 0)
    base = F.first_value(F.col("amount")).over(w)
    return titled.select(
        "sa_month",
        "product_id",
        "title",
        base.alias("base_data"),
        (F.lit(100.0) * safe_ratio(F.col("amount"), base)).alias("rate"),
    )


FAN_CHART_SQL = """
WITH m AS (
  SELECT p.product_id, pr.title, strftime(p.created_at, '%Y-%m') AS sa_month, sum(p.total) AS amount
  FROM purchases p JOIN products pr ON p.product_id = pr.id
  WHERE p.created_at IS NOT NULL
  GROUP BY 1, 2, 3
)
SELECT sa_month, product_id, title,
       CAST(first_value(amount) OVER (PARTITION BY product_id ORDER BY sa_month) AS DECIMAL(28,4)) AS base_data,
       100.0 * CAST(amount AS DOUBLE)
         / nullif(CAST(first_value(amount) OVER (PARTITION BY product_id ORDER BY sa_month) AS DOUBLE), 0) AS rate
FROM m
"""


def _year_window_sales(purchases: DataFrame, products: DataFrame, year: int, keys: list[str]) -> DataFrame:
    """Monthly sales of known products over ``year`` and the year before.

    The year range is a timestamp range, so it is pushed into the Parquet scan.
    Purchases are aggregated per product first and then semi-joined to the
    catalogue (product ids are unique there), which drops unknown products
    without multiplying rows.
    """
    start = F.lit(f"{year - 1}-01-01 00:00:00").cast("timestamp_ntz")
    end = F.lit(f"{year + 1}-01-01 00:00:00").cast("timestamp_ntz")
    in_range = purchases.where((F.col("created_at") >= start) & (F.col("created_at") < end) & F.col("product_id").isNotNull())
    per_product = in_range.groupBy("product_id", month_number("created_at").alias("_m")).agg(
        F.sum("total").alias("_amount")
    ).select("product_id", month_text("_m").alias("sa_month"), "_amount")
    catalogue = tables.broadcast_if_small(products.select(F.col("id").alias("product_id")))
    known = per_product.join(catalogue, "product_id", "left_semi")
    return known.groupBy(*keys, "sa_month").agg(F.sum("_amount").cast(MONEY_SUM).alias("monthly"))


def z_chart(purchases: DataFrame, products: DataFrame, year: int = 2017, keys: tuple[str, ...] = ()) -> DataFrame:
    """Monthly, year-to-date (cumulative) and moving annual (12 months with sales) revenue.

    With ``keys`` (for example ``("product_id",)``) each key gets its own chart.
    Without keys the window runs over at most 24 monthly rows.
    """
    keys = list(keys)
    monthly = _year_window_sales(purchases, products, year, keys)
    in_year = F.col("sa_month").startswith(f"{year}-")
    w = Window.partitionBy(*keys).orderBy("sa_month")
    cumulative = F.sum(F.when(in_year, F.col("monthly"))).over(w.rowsBetween(Window.unboundedPreceding, 0))
    moving = F.sum("monthly").over(w.rowsBetween(-11, 0))
    charted = monthly.select(
        *keys,
        "sa_month",
        "monthly",
        cumulative.cast(MONEY_SUM).alias("cumulative"),
        moving.cast(MONEY_SUM).alias("moving"),
    )
    return charted.where(in_year)


Z_CHART_SQL = """
WITH m AS (
  SELECT strftime(p.created_at, '%Y-%m') AS sa_month, sum(p.total) AS monthly
  FROM purchases p JOIN products pr ON p.product_id = pr.id
  WHERE p.created_at >= TIMESTAMP '2016-01-01' AND p.created_at < TIMESTAMP '2018-01-01'
  GROUP BY 1
), w AS (
  SELECT sa_month, monthly,
         sum(CASE WHEN sa_month LIKE '2017-%' THEN monthly END)
           OVER (ORDER BY sa_month ROWS UNBOUNDED PRECEDING) AS cumulative,
         sum(monthly) OVER (ORDER BY sa_month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS moving
  FROM m
)
SELECT sa_month, CAST(monthly AS DECIMAL(28,4)) AS monthly, CAST(cumulative AS DECIMAL(28,4)) AS cumulative,
       CAST(moving AS DECIMAL(28,4)) AS moving
FROM w WHERE sa_month LIKE '2017-%'
"""

Z_CHART_BY_PRODUCT_SQL = """
WITH m AS (
  SELECT p.product_id, strftime(p.created_at, '%Y-%m') AS sa_month, sum(p.total) AS monthly
  FROM purchases p JOIN products pr ON p.product_id = pr.id
  WHERE p.created_at >= TIMESTAMP '2016-01-01' AND p.created_at < TIMESTAMP '2018-01-01'
  GROUP BY 1, 2
), w AS (
  SELECT product_id, sa_month, monthly,
         sum(CASE WHEN sa_month LIKE '2017-%' THEN monthly END)
           OVER (PARTITION BY product_id ORDER BY sa_month ROWS UNBOUNDED PRECEDING) AS cumulative,
         sum(monthly) OVER (PARTITION BY product_id ORDER BY sa_month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS moving
  FROM m
)
SELECT product_id, sa_month, CAST(monthly AS DECIMAL(28,4)) AS monthly,
       CAST(cumulative AS DECIMAL(28,4)) AS cumulative, CAST(moving AS DECIMAL(28,4)) AS moving
FROM w WHERE sa_month LIKE '2017-%'
"""


def z_chart_calendar(purchases: DataFrame, products: DataFrame, year: int = 2017) -> DataFrame:
    """Z chart over calendar months: months without sales count as 0, so the moving
    total always spans exactly twelve months and every month of ``year`` has a row.

    The monthly totals (at most 24 rows) are joined to the 24 calendar months of
    ``year`` and the year before; the windows then run over those 24 rows.
    """
    monthly = _year_window_sales(purchases, products, year, [])
    start = F.lit(f"{year - 1}-01-01").cast("date")
    calendar = purchases.sparkSession.range(24).select(
        F.date_format(F.add_months(start, F.col("id").cast("int")), "yyyy-MM").alias("sa_month")
    )
    filled = calendar.join(monthly, "sa_month", "left").select(
        "sa_month", F.coalesce(F.col("monthly"), F.lit(0).cast(MONEY_SUM)).alias("monthly")
    )
    in_year = F.col("sa_month").startswith(f"{year}-")
    # 24 calendar months: the unpartitioned window holds 24 rows
    w = Window.orderBy("sa_month")
    charted = filled.select(
        "sa_month",
        "monthly",
        F.sum(F.when(in_year, F.col("monthly"))).over(w.rowsBetween(Window.unboundedPreceding, 0)).cast(MONEY_SUM).alias("cumulative"),
        F.sum("monthly").over(w.rowsBetween(-11, 0)).cast(MONEY_SUM).alias("moving"),
    )
    return charted.where(in_year)


Z_CHART_CALENDAR_SQL = """
WITH m AS (
  SELECT strftime(p.created_at, '%Y-%m') AS sa_month, sum(p.total) AS monthly
  FROM purchases p JOIN products pr ON p.product_id = pr.id
  WHERE p.created_at >= TIMESTAMP '2016-01-01' AND p.created_at < TIMESTAMP '2018-01-01'
  GROUP BY 1
), cal AS (
  SELECT strftime(d, '%Y-%m') AS sa_month
  FROM (SELECT unnest(generate_series(DATE '2016-01-01', DATE '2017-12-01', INTERVAL 1 MONTH)) AS d)
), f AS (SELECT cal.sa_month, coalesce(m.monthly, 0) AS monthly FROM cal LEFT JOIN m USING (sa_month)),
w AS (
  SELECT sa_month, monthly,
         sum(CASE WHEN sa_month LIKE '2017-%' THEN monthly END) OVER (ORDER BY sa_month ROWS UNBOUNDED PRECEDING) AS cumulative,
         sum(monthly) OVER (ORDER BY sa_month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS moving
  FROM f
)
SELECT sa_month, CAST(monthly AS DECIMAL(28,4)) AS monthly, CAST(cumulative AS DECIMAL(28,4)) AS cumulative,
       CAST(moving AS DECIMAL(28,4)) AS moving
FROM w WHERE sa_month LIKE '2017-%'
"""


def _product_months(purchases: DataFrame) -> DataFrame:
    """``_m, product_id, total, n``: purchases reduced to product and month before levels multiply the rows."""
    return (
        counted_purchases(purchases)
        .groupBy(month_number("created_at").alias("_m"), "product_id")
        .agg(money_sum("total").alias("total"), F.count(F.lit(1)).alias("n"))
    )


def monthly_rollup(purchases: DataFrame) -> DataFrame:
    """Revenue and counts per (month, product), per month, and overall, labelled by level."""
    rolled = (
        _product_months(purchases)
        .rollup("_m", "product_id")
        .agg(money_sum("total").alias("total"), F.sum("n").alias("n"), F.grouping_id().alias("_g"))
        .withColumn("sa_month", month_text("_m"))
    )
    level = F.when(F.col("_g") == 0, "product").when(F.col("_g") == 1, "month").otherwise("all")
    return rolled.select(level.alias("level"), "sa_month", "product_id", "total", "n")


MONTHLY_ROLLUP_SQL = """
SELECT CASE grouping(sa_month, product_id) WHEN 0 THEN 'product' WHEN 1 THEN 'month' ELSE 'all' END AS level,
       sa_month, product_id, CAST(sum(total) AS DECIMAL(28,4)) AS total, count(*) AS n
FROM (SELECT strftime(created_at, '%Y-%m') AS sa_month, product_id, total FROM purchases
      WHERE product_id IS NOT NULL AND created_at IS NOT NULL)
GROUP BY ROLLUP (sa_month, product_id)
"""


def monthly_cube(purchases: DataFrame) -> DataFrame:
    """Revenue and counts for every subset of (month, product), labelled by level."""
    cubed = (
        _product_months(purchases)
        .cube("_m", "product_id")
        .agg(money_sum("total").alias("total"), F.sum("n").alias("n"), F.grouping_id().alias("_g"))
        .withColumn("sa_month", month_text("_m"))
    )
    level = (
        F.when(F.col("_g") == 0, "product_month")
        .when(F.col("_g") == 1, "month")
        .when(F.col("_g") == 2, "product")
        .otherwise("all")
    )
    return cubed.select(level.alias("level"), "sa_month", "product_id", "total", "n")


MONTHLY_CUBE_SQL = """
SELECT CASE grouping(sa_month, product_id) WHEN 0 THEN 'product_month' WHEN 1 THEN 'month'
            WHEN 2 THEN 'product' ELSE 'all' END AS level,
       sa_month, product_id, CAST(sum(total) AS DECIMAL(28,4)) AS total, count(*) AS n
FROM (SELECT strftime(created_at, '%Y-%m') AS sa_month, product_id, total FROM purchases
      WHERE product_id IS NOT NULL AND created_at IS NOT NULL)
GROUP BY CUBE (sa_month, product_id)
"""


def histogram(df: DataFrame, column: str, lo: float = 1, hi: float = 4000, buckets: int = 5) -> DataFrame:
    """Equal-width bucket counts of ``column``; the null bucket is listed with count 0."""
    bucketed = df.select(histogram_bucket(column, lo, hi, buckets).alias("bucket"))
    return bucketed.groupBy("bucket").agg(F.count("bucket").alias("n"))


def rollup_histogram(purchases: DataFrame, lo: float = 1, hi: float = 4000, buckets: int = 5) -> DataFrame:
    """Histogram of all levels of :func:`monthly_rollup` totals, with a ``range`` label for the chart."""
    hist = histogram(monthly_rollup(purchases), "total", lo, hi, buckets)
    return hist.select("bucket", (F.col("bucket") * 100).cast("int").alias("range"), "n")


ROLLUP_HISTOGRAM_SQL = f"""
WITH r AS ({MONTHLY_ROLLUP_SQL}),
b AS (
  SELECT CASE WHEN total IS NULL THEN NULL WHEN total < 1 THEN 0 WHEN total >= 4000 THEN 6
              ELSE CAST(floor(5 * (CAST(total AS DOUBLE) - 1) / 3999) AS INTEGER) + 1 END AS bucket
  FROM r
)
SELECT bucket, bucket * 100 AS range, count(bucket) AS n FROM b GROUP BY bucket
"""


def pivot_monthly_sales(purchases: DataFrame) -> DataFrame:
    """Each product's revenue per year as twelve month columns ``m01`` .. ``m12``."""
    counted = counted_purchases(purchases).select(
        "product_id",
        F.year("created_at").alias("year"),
        F.month("created_at").alias("month"),
        "total",
    )
    months = list(range(1, 13))
    wide = pivot_values(counted, ["product_id", "year"], "month", months, F.sum("total"), [f"m{m:02d}" for m in months])
    return wide.select("product_id", "year", *[F.col(f"m{m:02d}").cast(MONEY_SUM).alias(f"m{m:02d}") for m in months])


PIVOT_MONTHLY_SALES_SQL = "SELECT product_id, CAST(year(created_at) AS INTEGER) AS year, " + ", ".join(
    f"CAST(sum(total) FILTER (WHERE month(created_at) = {m}) AS DECIMAL(28,4)) AS m{m:02d}" for m in range(1, 13)
) + " FROM purchases WHERE product_id IS NOT NULL AND created_at IS NOT NULL GROUP BY 1, 2"


# Runners: read the tables under ``data_dir`` and return (or publish) the result.


def run_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_sales(tables.purchases(spark, data_dir))


def run_monthly_sales_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_sales_filled(tables.purchases(spark, data_dir))


def run_product_moving_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_moving_avg(tables.purchases(spark, data_dir))


def run_product_moving_avg_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_moving_avg_filled(tables.purchases(spark, data_dir))


def run_product_prev_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_prev_month(tables.purchases(spark, data_dir))


def run_period_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return period_ratio(tables.purchases(spark, data_dir))


def run_product_month_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_month_neighbors(tables.purchases(spark, data_dir))


def run_fan_chart(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fan chart, written as the dashboard table ``fan_chart``."""
    result = fan_chart(tables.purchases(spark, data_dir), tables.products(spark, data_dir))
    return tables.publish(result, "fan_chart", out_dir)


def run_z_chart(spark: SparkSession, data_dir: str, out_dir: str | None = None, year: int = 2017) -> DataFrame:
    """Z chart of one year, written as the dashboard table ``z_chart``."""
    result = z_chart(tables.purchases(spark, data_dir), tables.products(spark, data_dir), year)
    return tables.publish(result, "z_chart", out_dir)


def run_z_chart_by_product(spark: SparkSession, data_dir: str, year: int = 2017) -> DataFrame:
    return z_chart(tables.purchases(spark, data_dir), tables.products(spark, data_dir), year, ("product_id",))


def run_z_chart_calendar(spark: SparkSession, data_dir: str, year: int = 2017) -> DataFrame:
    return z_chart_calendar(tables.purchases(spark, data_dir), tables.products(spark, data_dir), year)


def run_monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_rollup(tables.purchases(spark, data_dir))


def run_monthly_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_cube(tables.purchases(spark, data_dir))


def run_rollup_histogram(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rollup histogram, written as the dashboard table ``rollup_histogram``."""
    return tables.publish(rollup_histogram(tables.purchases(spark, data_dir)), "rollup_histogram", out_dir)


def run_pivot_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return pivot_monthly_sales(tables.purchases(spark, data_dir))
