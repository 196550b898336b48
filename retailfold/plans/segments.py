"""Customer and product segments: source overlap, NPS, deciles, ABC classes and RFM.

Joins to ``people`` follow the feed's bag semantics: a person stored twice
doubles that buyer's purchase rows. Instead of joining every purchase to the
people table, purchases are first aggregated per buyer (a partial aggregate, so
a buyer holding a third of all rows is combined map-side), and the buyer's
number of stored copies multiplies the counts and sums afterwards.

Global orders (deciles over all buyers, cumulative shares over all products)
use the banded operators of :mod:`retailfold.operators.ordering` rather than an
unpartitioned window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailfold.functions.columns import (
    MONEY_SUM,
    calendar_date,
    frequency_score,
    monetary_score,
    recency_score,
    safe_ratio,
)
from retailfold.operators.ordering import banded_row_number, banded_running_sum, ntile_from_position
from retailfold.sources import tables


def people_copies(people: DataFrame) -> DataFrame:
    """How many times each person id is stored: ``user_id, copies``."""
    return people.groupBy(F.col("id").alias("user_id")).agg(F.count(F.lit(1)).alias("copies"))


# ---------------------------------------------------------------- source segments


def source_product_flags(purchases: DataFrame, people: DataFrame, a: str, b: str) -> DataFrame:
    """Per product_id: whether buyers with source ``a`` / ``b`` (exact spelling) bought it.

    One join and one aggregate answer intersection, union and difference alike;
    people are cut to the two sources before the join.
    """
    sides = people.where(F.col("source").isin(a, b)).select(F.col("id").alias("user_id"), "source")
    # distinct (buyer, product) pairs first: a buyer's repeat purchases collapse map-side
    pairs = purchases.select("user_id", "product_id").distinct()
    joined = pairs.join(sides, "user_id")
    return joined.groupBy("product_id").agg(
        F.bool_or(F.col("source") == a).alias("in_a"),
        F.bool_or(F.col("source") == b).alias("in_b"),
    )


def segment_overlap(purchases: DataFrame, people: DataFrame, a: str = "Facebook", b: str = "Twitter") -> DataFrame:
    return source_product_flags(purchases, people, a, b).where("in_a AND in_b").select("product_id")


def segment_union(purchases: DataFrame, people: DataFrame, a: str = "Facebook", b: str = "Twitter") -> DataFrame:
    return source_product_flags(purchases, people, a, b).where("in_a OR in_b").select("product_id")


def segment_except(purchases: DataFrame, people: DataFrame, a: str = "Facebook", b: str = "Twitter") -> DataFrame:
    return source_product_flags(purchases, people, a, b).where("in_a AND NOT in_b").select("product_id")


_SIDES_SQL = """
WITH j AS (SELECT p.product_id, pe.source FROM purchases p JOIN people pe ON p.user_id = pe.id),
a AS (SELECT product_id FROM j WHERE source = 'Facebook'),
b AS (SELECT product_id FROM j WHERE source = 'Twitter')
"""
SEGMENT_OVERLAP_SQL = _SIDES_SQL + "SELECT product_id FROM a INTERSECT SELECT product_id FROM b"
SEGMENT_UNION_SQL = _SIDES_SQL + "SELECT product_id FROM a UNION SELECT product_id FROM b"
SEGMENT_EXCEPT_SQL = _SIDES_SQL + "SELECT product_id FROM a EXCEPT SELECT product_id FROM b"


# ---------------------------------------------------------------- NPS


def nps(purchases: DataFrame, people: DataFrame, products: DataFrame, promoter: float = 4, passive: float = 3) -> DataFrame:
    """Net promoter score over purchases, each carrying its product's rating.

    Purchases are counted per (buyer, product) before the joins, so the joins
    see one row per pair instead of one per purchase.
    """
    pairs = purchases.groupBy("user_id", "product_id").agg(F.count(F.lit(1)).alias("_n"))
    # one row per product, broadcast when within the bound: a best-selling product is then no single join task
    rated = tables.broadcast_if_small(products.where(F.col("rating") > 0).select(F.col("id").alias("product_id"), "rating"))
    joined = pairs.join(people_copies(people), "user_id").join(rated, "product_id")
    weight = F.col("_n") * F.col("copies")
    counts = joined.agg(
        F.coalesce(F.sum(weight), F.lit(0)).cast("long").alias("total"),
        F.coalesce(F.sum(F.when(F.col("rating") >= promoter, weight)), F.lit(0)).cast("long").alias("promoters"),
        F.coalesce(F.sum(F.when(F.col("rating") < passive, weight)), F.lit(0)).cast("long").alias("detractors"),
    )
    rp = safe_ratio(F.col("promoters"), F.col("total"))
    rd = safe_ratio(F.col("detractors"), F.col("total"))
    return counts.select(
        "total", "promoters", "detractors", rp.alias("ratio_promoters"), rd.alias("ratio_detractors"), (rp - rd).alias("nps")
    )


NPS_SQL = """
WITH r AS (
  SELECT pr.rating FROM purchases p JOIN people pe ON p.user_id = pe.id JOIN products pr ON p.product_id = pr.id
  WHERE pr.rating > 0
), c AS (
  SELECT count(*) AS total, count(*) FILTER (WHERE rating >= 4) AS promoters,
         count(*) FILTER (WHERE rating < 3) AS detractors FROM r
)
SELECT total, promoters, detractors,
       CAST(promoters AS DOUBLE) / nullif(total, 0) AS ratio_promoters,
       CAST(detractors AS DOUBLE) / nullif(total, 0) AS ratio_detractors,
       CAST(promoters AS DOUBLE) / nullif(total, 0) - CAST(detractors AS DOUBLE) / nullif(total, 0) AS nps
FROM c
"""


# ---------------------------------------------------------------- deciles


def buyer_amounts(purchases: DataFrame, people: DataFrame) -> DataFrame:
    """``user_id, amount``: spend of each buyer known to people, copies counted."""
    spend = purchases.groupBy("user_id").agg(F.sum("total").alias("_s"))
    joined = spend.join(people_copies(people), "user_id")
    return joined.select("user_id", (F.col("_s") * F.col("copies")).cast(MONEY_SUM).alias("amount"))


def decile_analysis(purchases: DataFrame, people: DataFrame, tiles: int = 10, bands: int | None = None) -> DataFrame:
    """Buyers cut into ``tiles`` equal groups by spend (largest first), with revenue shares.

    The position of each buyer in the global spend order comes from a banded
    row number, and the tile from the position, so no task ever holds all
    buyers. The per-tile table has ``tiles`` rows; its running share is a
    plain window.
    """
    amounts = buyer_amounts(purchases, people)
    order = [F.col("amount").desc_nulls_first(), F.col("user_id").asc_nulls_first()]
    ranked = banded_row_number(amounts, order, out="_pos", bands=bands)
    n = ranked.count()
    tiled = ranked.withColumn("decile", ntile_from_position(F.col("_pos"), n, tiles))
    per_tile = tiled.groupBy("decile").agg(
        F.count(F.lit(1)).alias("n_users"),
        F.sum("amount").cast("decimal(38,4)").alias("group_amount"),
        F.avg(F.col("amount").cast("double")).alias("avg_amount"),
    )
    grand = ranked.agg(F.sum("amount")).scalar()
    share = F.lit(100.0) * safe_ratio(F.col("group_amount"), grand)
    # one row per tile: the unpartitioned window below holds ``tiles`` rows
    running = Window.orderBy("decile").rowsBetween(Window.unboundedPreceding, 0)
    with_share = per_tile.withColumn("total_ratio", share)
    return with_share.select(
        "decile",
        "n_users",
        "group_amount",
        "avg_amount",
        "total_ratio",
        F.sum("total_ratio").over(running).alias("cumulative_ratio"),
    )


DECILE_ANALYSIS_SQL = """
WITH a AS (
  SELECT p.user_id, sum(p.total) AS amount FROM purchases p JOIN people pe ON p.user_id = pe.id GROUP BY 1
), t AS (
  SELECT *, ntile(10) OVER (ORDER BY amount DESC NULLS FIRST, user_id ASC) AS decile FROM a
), g AS (
  SELECT decile, count(*) AS n_users, CAST(sum(amount) AS DECIMAL(38,4)) AS group_amount,
         avg(CAST(amount AS DOUBLE)) AS avg_amount,
         100.0 * CAST(sum(amount) AS DOUBLE) / (SELECT CAST(sum(amount) AS DOUBLE) FROM a) AS total_ratio
  FROM t GROUP BY decile
)
SELECT CAST(decile AS INTEGER) AS decile, n_users, group_amount, avg_amount, total_ratio,
       sum(total_ratio) OVER (ORDER BY decile ROWS UNBOUNDED PRECEDING) AS cumulative_ratio
FROM g
"""


# ---------------------------------------------------------------- ABC


def abc_classes(amounts: DataFrame, key: str, cuts: tuple[float, float] = (70, 90), bands: int | None = None) -> DataFrame:
    """A/B/C classes from ``key, product_amount`` by cumulative share of revenue.

    The cumulative amount of a row includes every row with an equal or larger
    amount. Tied amounts are collapsed first (one row per distinct amount), a
    banded running sum over the distinct amounts gives the cumulative values,
    and these are joined back by amount. Class bounds are compared exactly, in
    decimals, before any ratio is rounded to a double.
    """
    amounts = tables.materialize(amounts)
    known = amounts.where(F.col("product_amount").isNotNull())
    levels = known.groupBy("product_amount").agg(F.sum("product_amount").alias("_tied"))
    running = banded_running_sum(levels, [F.col("product_amount").desc()], "_tied", "_cum", bands=bands)
    cumulative = running.select("product_amount", "_cum")
    grand = running.agg(F.sum("_tied")).scalar()
    joined = amounts.join(cumulative, "product_amount", "left")
    # shares of a negative total are compared with both sides negated; a zero total has no shares
    scaled = F.when(grand < 0, -F.col("_cum")).otherwise(F.col("_cum")) * F.lit(100)
    whole = F.abs(grand)
    a_cut, b_cut = cuts
    rank = (
        F.when(F.col("_cum").isNull() | (whole == 0), F.lit(None).cast("string"))
        .when((scaled >= 0) & (scaled <= whole * F.lit(a_cut)), F.lit("A"))
        .when((scaled > whole * F.lit(a_cut)) & (scaled <= whole * F.lit(b_cut)), F.lit("B"))
        .when((scaled > whole * F.lit(b_cut)) & (scaled <= whole * F.lit(101)), F.lit("C"))
    )
    return joined.select(
        key,
        "product_amount",
        (F.lit(100.0) * safe_ratio(F.col("product_amount"), grand)).alias("composition_ratio"),
        (F.lit(100.0) * safe_ratio(F.col("_cum"), grand)).alias("cumulative_ratio"),
        rank.alias("abc_rank"),
    )


def product_revenue(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """``product_id, title, product_amount`` for catalogue products that have purchases."""
    per_product = purchases.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(F.sum("total").alias("_a"))
    return per_product.join(products.select(F.col("id").alias("product_id"), "title"), "product_id")


def abc_analysis(purchases: DataFrame, products: DataFrame, bands: int | None = None) -> DataFrame:
    """ABC classes of titles (products sharing a title are merged)."""
    by_title = product_revenue(purchases, products).groupBy("title").agg(
        F.sum("_a").cast(MONEY_SUM).alias("product_amount")
    )
    return abc_classes(by_title, "title", bands=bands)


def abc_by_product(purchases: DataFrame, products: DataFrame, bands: int | None = None) -> DataFrame:
    """ABC classes of individual products."""
    by_product = product_revenue(purchases, products).select("product_id", F.col("_a").cast(MONEY_SUM).alias("product_amount"))
    return abc_classes(by_product, "product_id", bands=bands)


def _abc_sql(key: str, amount_sql: str) -> str:
    return f"""
WITH a AS ({amount_sql}),
tot AS (SELECT sum(product_amount) AS t FROM a),
c AS (
  SELECT {key}, product_amount,
         CASE WHEN product_amount IS NULL THEN NULL ELSE
           (SELECT sum(b.product_amount) FROM a b WHERE b.product_amount >= a.product_amount) END AS cum
  FROM a
)
SELECT {key}, CAST(product_amount AS DECIMAL(28,4)) AS product_amount,
       100.0 * CAST(product_amount AS DOUBLE) / (SELECT CAST(t AS DOUBLE) FROM tot) AS composition_ratio,
       100.0 * CAST(cum AS DOUBLE) / (SELECT CAST(t AS DOUBLE) FROM tot) AS cumulative_ratio,
       CASE WHEN cum IS NULL OR (SELECT t FROM tot) = 0 THEN NULL
            WHEN signed * 100 >= 0 AND signed * 100 <= (SELECT abs(t) FROM tot) * 70 THEN 'A'
            WHEN signed * 100 > (SELECT abs(t) FROM tot) * 70 AND signed * 100 <= (SELECT abs(t) FROM tot) * 90 THEN 'B'
            WHEN signed * 100 > (SELECT abs(t) FROM tot) * 90 AND signed * 100 <= (SELECT abs(t) FROM tot) * 101 THEN 'C'
       END AS abc_rank
FROM (SELECT *, CASE WHEN (SELECT t FROM tot) < 0 THEN -cum ELSE cum END AS signed FROM c)
"""


ABC_ANALYSIS_SQL = _abc_sql(
    "title",
    "SELECT pr.title, sum(p.total) AS product_amount FROM purchases p JOIN products pr ON p.product_id = pr.id GROUP BY 1",
)
ABC_BY_PRODUCT_SQL = _abc_sql(
    "product_id",
    "SELECT p.product_id, sum(p.total) AS product_amount FROM purchases p JOIN products pr ON p.product_id = pr.id GROUP BY 1",
)


# ---------------------------------------------------------------- RFM

AS_OF = dt.date(2020, 5, 20)


def rfm_metrics(
    purchases: DataFrame, people: DataFrame, as_of: dt.date = AS_OF, only_until_as_of: bool = False
) -> DataFrame:
    """Recency (days to ``as_of``), frequency (rows with a time) and monetary (spend) per buyer.

    By default purchases after ``as_of`` count too (recency can be negative).
    With ``only_until_as_of`` only purchases made on or before ``as_of`` count;
    the cut is a timestamp range, pushed into the Parquet scan.
    """
    if only_until_as_of:
        end = F.lit(f"{as_of + dt.timedelta(days=1)} 00:00:00").cast("timestamp_ntz")
        purchases = purchases.where(F.col("created_at") < end)
    per_user = purchases.groupBy("user_id").agg(
        F.max(calendar_date("created_at")).alias("recent_date"),
        F.count("created_at").alias("_rows"),
        F.sum("total").alias("_spend"),
    )
    joined = per_user.join(people_copies(people), "user_id")
    return joined.select(
        "user_id",
        "recent_date",
        F.datediff(F.lit(as_of), F.col("recent_date")).cast("int").alias("recency"),
        (F.col("_rows") * F.col("copies")).cast("long").alias("frequency"),
        (F.col("_spend") * F.col("copies")).cast(MONEY_SUM).alias("monetary"),
    )


def rfm_scores(metrics: DataFrame) -> DataFrame:
    """Adds the 1-to-5 scores ``r``, ``f`` and ``m`` to RFM metrics."""
    return metrics.select(
        "*",
        recency_score("recency").alias("r"),
        frequency_score("frequency").alias("f"),
        monetary_score("monetary").alias("m"),
    )


def rfm_segments(scores: DataFrame) -> DataFrame:
    """Buyers per occupied (r, f, m) cell."""
    return scores.groupBy("r", "f", "m").agg(F.count(F.lit(1)).alias("n")).select(
        (F.col("r") + F.col("f") + F.col("m")).cast("int").alias("total"), "r", "f", "m", "n"
    )


def rfm_rank_matrix(scores: DataFrame, weight: str = "cells") -> DataFrame:
    """Five rows, rank 5 to 1: how many occupied cells (``weight="cells"``) or buyers
    (``weight="users"``) have r, f or m equal to the rank."""
    if weight == "cells":
        units = scores.select("r", "f", "m").distinct()
    elif weight == "users":
        units = scores.select("r", "f", "m")
    else:
        raise ValueError("weight must be 'cells' or 'users'")
    counted = units.agg(
        *[F.count_if(F.col(d) == k).alias(f"{d}{k}") for k in range(1, 6) for d in ("r", "f", "m")]
    )
    stacked = ", ".join(f"{k}, `r{k}`, `f{k}`, `m{k}`" for k in range(5, 0, -1))
    return counted.select(F.expr(f"stack(5, {stacked}) AS (rank, r, f, m)")).select(
        F.col("rank").cast("int").alias("rank"),
        F.col("r").cast("long").alias("r"),
        F.col("f").cast("long").alias("f"),
        F.col("m").cast("long").alias("m"),
    )


RFM_METRICS_SQL = """
SELECT p.user_id, max(CAST(p.created_at AS DATE)) AS recent_date,
       CAST(DATE '2020-05-20' - max(CAST(p.created_at AS DATE)) AS INTEGER) AS recency,
       count(p.created_at) AS frequency, CAST(sum(p.total) AS DECIMAL(28,4)) AS monetary
FROM purchases p JOIN people pe ON p.user_id = pe.id
GROUP BY 1
"""

RFM_SCORES_SQL = f"""
SELECT *,
  CAST(CASE WHEN recency <= 32 THEN 5 WHEN recency <= 60 THEN 4 WHEN recency <= 80 THEN 3
            WHEN recency <= 120 THEN 2 ELSE 1 END AS INTEGER) AS r,
  CAST(CASE WHEN frequency >= 10 THEN 5 WHEN frequency >= 7 THEN 4 WHEN frequency >= 3 THEN 3
            WHEN frequency = 2 THEN 2 ELSE 1 END AS INTEGER) AS f,
  CAST(CASE WHEN monetary >= 50000 THEN 5 WHEN monetary >= 40000 THEN 4 WHEN monetary >= 10000 THEN 3
            WHEN monetary >= 2000 THEN 2 ELSE 1 END AS INTEGER) AS m
FROM ({RFM_METRICS_SQL})
"""

RFM_SCORES_BEFORE_AS_OF_SQL = RFM_SCORES_SQL.replace(
    "FROM purchases p JOIN people pe ON p.user_id = pe.id",
    "FROM purchases p JOIN people pe ON p.user_id = pe.id WHERE p.created_at < TIMESTAMP '2020-05-21 00:00:00'",
)

RFM_SEGMENTS_SQL = f"""
SELECT CAST(r + f + m AS INTEGER) AS total, r, f, m, count(*) AS n FROM ({RFM_SCORES_SQL}) GROUP BY r, f, m
"""


RFM_SCORES_TODAY_SQL = (
    "WITH t AS (SELECT CAST(current_timestamp AT TIME ZONE 'UTC' AS DATE) AS as_of) "
    "SELECT user_id, as_of, recent_date, recency, frequency, monetary, r, f, m FROM ("
    + RFM_SCORES_SQL.replace("DATE '2020-05-20'", "(SELECT as_of FROM t)")
    + ") CROSS JOIN t"
)


def _rank_matrix_sql(units: str) -> str:
    return f"""
WITH u AS ({units}), ranks AS (SELECT unnest([5, 4, 3, 2, 1]) AS rank)
SELECT CAST(rank AS INTEGER) AS rank,
       (SELECT count(*) FROM u WHERE u.r = ranks.rank) AS r,
       (SELECT count(*) FROM u WHERE u.f = ranks.rank) AS f,
       (SELECT count(*) FROM u WHERE u.m = ranks.rank) AS m
FROM ranks
"""


RFM_RANK_MATRIX_SQL = _rank_matrix_sql(f"SELECT DISTINCT r, f, m FROM ({RFM_SCORES_SQL})")
RFM_RANK_MATRIX_BY_USERS_SQL = _rank_matrix_sql(f"SELECT r, f, m FROM ({RFM_SCORES_SQL})")


# ---------------------------------------------------------------- runners


def _pp(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return tables.purchases(spark, data_dir), tables.people(spark, data_dir)


def run_segment_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment_overlap(*_pp(spark, data_dir))


def run_segment_union(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment_union(*_pp(spark, data_dir))


def run_segment_except(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment_except(*_pp(spark, data_dir))


def run_nps(spark: SparkSession, data_dir: str) -> DataFrame:
    return nps(*_pp(spark, data_dir), tables.products(spark, data_dir))


def run_decile_analysis(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decile table, written as the dashboard table ``decile_analysis``."""
    return tables.publish(decile_analysis(*_pp(spark, data_dir)), "decile_analysis", out_dir)


def run_abc_analysis(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """ABC classes of titles, written as the dashboard table ``abc_analysis``."""
    result = abc_analysis(tables.purchases(spark, data_dir), tables.products(spark, data_dir))
    return tables.publish(result, "abc_analysis", out_dir)


def run_abc_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return abc_by_product(tables.purchases(spark, data_dir), tables.products(spark, data_dir))


def run_rfm_metrics(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return rfm_metrics(*_pp(spark, data_dir), as_of=as_of)


def run_rfm_scores(spark: SparkSession, data_dir: str, out_dir: str | None = None, as_of: dt.date = AS_OF) -> DataFrame:
    """RFM scores, written as the table ``rfm_scores``."""
    return tables.publish(rfm_scores(rfm_metrics(*_pp(spark, data_dir), as_of=as_of)), "rfm_scores", out_dir)


def run_rfm_segments(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return rfm_segments(rfm_scores(rfm_metrics(*_pp(spark, data_dir), as_of=as_of)))


def run_rfm_rank_matrix(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return rfm_rank_matrix(rfm_scores(rfm_metrics(*_pp(spark, data_dir), as_of=as_of)), "cells")


def run_rfm_rank_matrix_by_users(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return rfm_rank_matrix(rfm_scores(rfm_metrics(*_pp(spark, data_dir), as_of=as_of)), "users")


def run_rfm_scores_before_as_of(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """RFM scores as of one day counting only purchases made up to it."""
    return rfm_scores(rfm_metrics(*_pp(spark, data_dir), as_of=as_of, only_until_as_of=True))


def run_rfm_scores_today(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM scores as of the UTC calendar date on which the job starts."""
    today = dt.datetime.now(dt.timezone.utc).date()
    scores = rfm_scores(rfm_metrics(*_pp(spark, data_dir), as_of=today))
    return scores.select(
        "user_id", F.lit(today).alias("as_of"), "recent_date", "recency", "frequency", "monetary", "r", "f", "m"
    )
