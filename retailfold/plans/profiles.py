"""Profile tables: one row per customer or per catalogue product, combining the analyses."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailfold.functions.columns import (
    MONEY_SUM,
    calendar_date,
    canonical_source,
    frequency_score,
    interest_weight,
    monetary_score,
    month_number,
    month_text,
    recency_score,
)
from retailfold.operators.cleaning import clean_people
from retailfold.plans import affinity, segments
from retailfold.plans.hygiene import SOURCE_CLEAN_SQL
from retailfold.sources import tables


def buyer_product_summary(purchases: DataFrame) -> DataFrame:
    """One pass over the feed: per (buyer, product) rows, rows with a time, latest day, revenue, interest.

    Both profiles derive all of their per-buyer and per-product figures from
    this table, so the purchase feed is scanned and shuffled once per profile
    instead of once per figure. Within one query plan Spark reuses the
    summary's shuffle for every branch that reads it; the runners also keep it
    persisted while steps that run as separate jobs read it.
    """
    return purchases.groupBy("user_id", "product_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("created_at").alias("timed_rows"),
        F.max(calendar_date("created_at")).alias("last_day"),
        F.sum("total").alias("revenue"),
        F.sum(interest_weight("quantity")).alias("interest"),
    )


def favourite_products(summary: DataFrame) -> DataFrame:
    """``user_id, favorite_product``: the product on most of a buyer's rows, smallest on ties.

    ``min`` over a (-count, product) struct is an ordinary aggregate, merged
    map-side, so a buyer with many products is not one window task.
    """
    counts = summary.where(F.col("product_id").isNotNull())
    best = counts.groupBy("user_id").agg(
        F.min(F.struct((-F.col("rows")).alias("k"), F.col("product_id").alias("p"))).alias("_b")
    )
    return best.select("user_id", F.col("_b.p").alias("favorite_product"))


def customer_profile(
    purchases: DataFrame, people: DataFrame, as_of: dt.date = segments.AS_OF, summary: DataFrame | None = None
) -> DataFrame:
    """Identity, RFM metrics and scores, and favourite product for each distinct person.

    ``summary`` is :func:`buyer_product_summary` of ``purchases`` when the
    caller already has it.
    """
    persons = clean_people(people).withColumnRenamed("id", "user_id")
    summary = buyer_product_summary(purchases) if summary is None else summary
    per_user = summary.groupBy("user_id").agg(
        F.max("last_day").alias("recent_date"),
        F.sum("timed_rows").alias("frequency"),
        F.sum("revenue").cast(MONEY_SUM).alias("monetary"),
    )
    joined = persons.join(per_user, "user_id", "left").join(favourite_products(summary), "user_id", "left")
    metrics = joined.select(
        "user_id",
        "name",
        "source_clean",
        "recent_date",
        F.datediff(F.lit(as_of), F.col("recent_date")).cast("int").alias("recency"),
        F.coalesce(F.col("frequency"), F.lit(0)).cast("long").alias("frequency"),
        "monetary",
        "favorite_product",
    )
    return metrics.select(
        "user_id",
        "name",
        "source_clean",
        "recent_date",
        "recency",
        "frequency",
        "monetary",
        recency_score("recency").alias("r"),
        frequency_score("frequency").alias("f"),
        monetary_score("monetary").alias("m"),
        "favorite_product",
    )


CUSTOMER_PROFILE_SQL = f"""
WITH pe AS (SELECT DISTINCT id, trim(name) AS name, {SOURCE_CLEAN_SQL} AS source_clean FROM people),
u AS (SELECT user_id, max(CAST(created_at AS DATE)) AS recent_date, count(created_at) AS frequency,
             CAST(sum(total) AS DECIMAL(28,4)) AS monetary FROM purchases GROUP BY 1),
c AS (SELECT user_id, product_id, count(*) AS n FROM purchases WHERE product_id IS NOT NULL GROUP BY 1, 2),
fav AS (SELECT user_id, product_id AS favorite_product FROM (
          SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, product_id) AS rn FROM c) WHERE rn = 1),
m AS (
  SELECT pe.id AS user_id, pe.name, pe.source_clean, u.recent_date,
         CAST(DATE '2020-05-20' - u.recent_date AS INTEGER) AS recency, coalesce(u.frequency, 0) AS frequency,
         u.monetary, fav.favorite_product
  FROM pe LEFT JOIN u ON u.user_id = pe.id LEFT JOIN fav ON fav.user_id = pe.id
)
SELECT user_id, name, source_clean, recent_date, recency, frequency, monetary,
  CAST(CASE WHEN recency <= 32 THEN 5 WHEN recency <= 60 THEN 4 WHEN recency <= 80 THEN 3
            WHEN recency <= 120 THEN 2 ELSE 1 END AS INTEGER) AS r,
  CAST(CASE WHEN frequency >= 10 THEN 5 WHEN frequency >= 7 THEN 4 WHEN frequency >= 3 THEN 3
            WHEN frequency = 2 THEN 2 ELSE 1 END AS INTEGER) AS f,
  CAST(CASE WHEN monetary >= 50000 THEN 5 WHEN monetary >= 40000 THEN 4 WHEN monetary >= 10000 THEN 3
            WHEN monetary >= 2000 THEN 2 ELSE 1 END AS INTEGER) AS m,
  favorite_product
FROM m
"""


def product_profile(
    purchases: DataFrame, people: DataFrame, products: DataFrame, summary: DataFrame | None = None
) -> DataFrame:
    """Revenue, reach, rating, ABC class and closest partner for each catalogue product.

    Revenue, rows, distinct buyers, the ABC input and the interest scores all
    come from one (buyer, product) summary of the feed (``summary``, when the
    caller already has it); distinct buyers are the summary's rows per product,
    so no task collects a product's buyer set.
    """
    summary = buyer_product_summary(purchases) if summary is None else summary
    summary = summary.where(F.col("product_id").isNotNull())
    per_product = summary.groupBy("product_id").agg(
        F.sum("revenue").cast(MONEY_SUM).alias("revenue"),
        F.sum("rows").cast("long").alias("purchases"),
        F.count("user_id").cast("long").alias("buyers"),
    )
    catalogue = products.select(F.col("id").alias("product_id"), "title", "rating")
    amounts = per_product.join(catalogue.select("product_id"), "product_id").select(
        "product_id", F.col("revenue").alias("product_amount")
    )
    classes = segments.abc_classes(amounts, "product_id").select("product_id", "abc_rank")
    scores = summary.join(segments.people_copies(people), "user_id").select(
        "user_id", "product_id", (F.col("interest") * F.col("copies")).cast(affinity.SCORE_TYPE).alias("score")
    )
    partners = affinity.also_bought(scores, k=1).select("product_id", F.col("other_product_id").alias("top_partner"))
    joined = (
        catalogue.join(per_product, "product_id", "left")
        .join(classes, "product_id", "left")
        .join(partners, "product_id", "left")
    )
    return joined.select(
        "product_id",
        "title",
        "rating",
        "revenue",
        F.coalesce("purchases", F.lit(0)).cast("long").alias("purchases"),
        F.coalesce("buyers", F.lit(0)).cast("long").alias("buyers"),
        "abc_rank",
        "top_partner",
    )


PRODUCT_PROFILE_SQL = f"""
WITH s AS (
  SELECT product_id, CAST(sum(total) AS DECIMAL(28,4)) AS revenue, count(*) AS purchases,
         count(DISTINCT user_id) AS buyers
  FROM purchases WHERE product_id IS NOT NULL GROUP BY 1
), abc AS ({segments.ABC_BY_PRODUCT_SQL}),
ab AS ({affinity.ALSO_BOUGHT_SQL})
SELECT pr.id AS product_id, pr.title, pr.rating, s.revenue, coalesce(s.purchases, 0) AS purchases,
       coalesce(s.buyers, 0) AS buyers, abc.abc_rank, ab.other_product_id AS top_partner
FROM products pr LEFT JOIN s ON s.product_id = pr.id LEFT JOIN abc ON abc.product_id = pr.id
LEFT JOIN ab ON ab.product_id = pr.id AND ab.rank = 1
"""


def monthly_revenue_by_source(purchases: DataFrame, people: DataFrame) -> DataFrame:
    """Revenue, rows and distinct buyers per unified acquisition source and month.

    Purchases are reduced to (buyer, month) before meeting the people table, so
    the join and the final aggregate see one row per buyer and month; each such
    row is one distinct buyer of its (source, month).
    """
    per_user_month = (
        purchases.where(F.col("created_at").isNotNull())
        .groupBy("user_id", month_number("created_at").alias("_m"))
        .agg(F.sum("total").alias("_t"), F.count(F.lit(1)).alias("_n"))
    )
    sources = people.dropDuplicates(["id"]).select(F.col("id").alias("user_id"), canonical_source("source").alias("source_clean"))
    joined = per_user_month.join(sources, "user_id")
    summed = joined.groupBy("source_clean", "_m").agg(
        F.sum("_t").cast(MONEY_SUM).alias("total"),
        F.sum("_n").cast("long").alias("n"),
        F.count(F.lit(1)).cast("long").alias("buyers"),
    )
    return summed.select("source_clean", month_text("_m").alias("sa_month"), "total", "n", "buyers")


MONTHLY_REVENUE_BY_SOURCE_SQL = f"""
WITH pe AS (SELECT DISTINCT id, {SOURCE_CLEAN_SQL} AS source_clean FROM people)
SELECT pe.source_clean, strftime(p.created_at, '%Y-%m') AS sa_month, CAST(sum(p.total) AS DECIMAL(28,4)) AS total,
       count(*) AS n, count(DISTINCT p.user_id) AS buyers
FROM purchases p JOIN pe ON p.user_id = pe.id
WHERE p.created_at IS NOT NULL
GROUP BY 1, 2
"""


def run_customer_profile(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Customer profiles, written as the table ``customer_profile``."""
    purchases = tables.purchases(spark, data_dir)
    summary = buyer_product_summary(purchases).persist()
    try:
        result = customer_profile(purchases, tables.people(spark, data_dir), summary=summary)
        return tables.publish(result, "customer_profile", out_dir)
    finally:
        summary.unpersist()


def run_product_profile(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Product profiles, written as the table ``product_profile``."""
    purchases = tables.purchases(spark, data_dir)
    summary = buyer_product_summary(purchases).persist()
    try:
        result = product_profile(
            purchases, tables.people(spark, data_dir), tables.products(spark, data_dir), summary=summary
        )
        return tables.publish(result, "product_profile", out_dir)
    finally:
        summary.unpersist()


def run_monthly_revenue_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_revenue_by_source(tables.purchases(spark, data_dir), tables.people(spark, data_dir))
