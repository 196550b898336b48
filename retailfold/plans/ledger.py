"""The purchase ledger: amounts repaired after keying errors, returns charged to their sales, and what partner programmes bring.

All three jobs work on the usable purchases, one row for each purchase id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailfold.functions.columns import calendar_date, money_sum, strip_space
from retailfold.operators.cleaning import drop_missing, keep_first_per_key
from retailfold.operators.joins import salted_join
from retailfold.plans.customers import EXTREME_FACTOR, PRICE_ROUNDING, median_prices
from retailfold.sources import tables
from retailfold.sources.schemas import PURCHASE_COLUMNS

#: Which row of a purchase id counts: the first to arrive, then the smallest values (nulls last).
PICK_ORDER = ("loaded_at", "total", "quantity", "user_id", "product_id", "subtotal", "tax", "created_at")


def counted_purchases(purchases: DataFrame) -> DataFrame:
    """One row for each id among the purchases with buyer, product and time."""
    return keep_first_per_key(drop_missing(purchases.select(*PURCHASE_COLUMNS)), ["id"], PICK_ORDER)


# ---------------------------------------------------------------- repairs


def repaired_amounts(purchases: DataFrame) -> DataFrame:
    """The counted purchases with repaired ``subtotal`` and ``total``, and the stored ones as ``old_subtotal``, ``old_total``.

    A unit price over ``EXTREME_FACTOR`` times the product's median was keyed a thousand times too large.
    After that, a total that is missing or a cent or more off becomes the subtotal with tax.
    """
    price = F.abs(F.col("subtotal") / F.when(F.col("quantity") != 0, F.col("quantity"))).cast("decimal(25,13)")
    rows = tables.materialize(counted_purchases(purchases).withColumn("price", price))  # read for the medians and for the repair
    medians = median_prices(rows.where("price IS NOT NULL").select("product_id", "price"))
    extreme = F.coalesce(F.col("price") - F.col("median") * EXTREME_FACTOR > F.lit(PRICE_ROUNDING).cast("decimal(10,9)"), F.lit(False))
    scaled = salted_join(rows, tables.materialize(medians), "product_id", how="left").select(
        *[c for c in PURCHASE_COLUMNS if c not in ("subtotal", "total")],
        F.col("subtotal").alias("old_subtotal"),
        F.col("total").alias("old_total"),
        F.when(extreme, F.col("subtotal") / 1000).otherwise(F.col("subtotal")).cast("decimal(12,2)").alias("subtotal"),
        F.when(extreme, F.col("total") / 1000).otherwise(F.col("total")).cast("decimal(18,4)").alias("total"),
    )
    hundredfold = F.col("subtotal") * (F.col("tax") + 100)
    wrong = hundredfold.isNotNull() & (F.col("total").isNull() | (F.abs(F.col("total") * 100 - hundredfold) >= 1))
    due = (hundredfold * F.lit("0.01").cast("decimal(3,2)")).cast("decimal(18,4)")
    return scaled.withColumn("total", F.when(wrong, due).otherwise(F.col("total")))


def repair_purchases(purchases: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Publish the repaired purchases as ``repaired_purchases`` and every change as ``purchase_repairs``; returns the former.

    The log has the old and new amounts of each changed purchase. It is written from the same stored
    rows as the table, so the two always agree.
    """
    rows = tables.materialize(repaired_amounts(purchases))
    changed = ~F.col("old_subtotal").eqNullSafe(F.col("subtotal")) | ~F.col("old_total").eqNullSafe(F.col("total"))
    tables.publish(rows.where(changed).select("id", "old_subtotal", "subtotal", "old_total", "total"), "purchase_repairs", out_dir)
    return tables.publish(rows.select(*PURCHASE_COLUMNS), "repaired_purchases", out_dir)


REPAIR_PURCHASES_SQL = """
WITH c AS (
  SELECT *, abs(CAST(subtotal AS DOUBLE) / nullif(quantity, 0)) AS price FROM purchases
  WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND created_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at, total NULLS LAST, quantity NULLS LAST, user_id, product_id,
                                                      subtotal NULLS LAST, tax NULLS LAST, created_at) = 1
), m AS (SELECT product_id, median(price) AS median FROM c GROUP BY 1),
s AS (
  SELECT c.* EXCLUDE (subtotal, total),
         CASE WHEN price - 100 * median > 1e-9 THEN CAST(subtotal * 0.001 AS DECIMAL(12,2)) ELSE subtotal END AS subtotal,
         CASE WHEN price - 100 * median > 1e-9 THEN CAST(total * 0.001 AS DECIMAL(18,4)) ELSE total END AS total
  FROM c JOIN m USING (product_id)
)
SELECT id, user_id, product_id, subtotal, tax,
       CASE WHEN subtotal * (100 + tax) IS NOT NULL AND (total IS NULL OR abs(total * 100 - subtotal * (100 + tax)) >= 1)
            THEN CAST(subtotal * (100 + tax) * 0.01 AS DECIMAL(18,4)) ELSE total END AS total,
       quantity, created_at, loaded_at
FROM s
"""


# ---------------------------------------------------------------- returns


def match_returns(purchases: DataFrame) -> DataFrame:
    """``return_id, purchase_id, units, days``: the sales that each returned unit came from, earliest sale first.

    Units are numbered in the order in which a buyer bought them of a product. A returned unit finds no
    sale when returns have run ahead of sales, and how far they ever ran ahead is a running maximum; the
    other returned units take the sold ones in their order. So a sale and a return are both stretches of unit numbers, and
    putting the starts of all stretches in one order gives the overlaps: no sale is compared with a
    return. Only buyers and products with a return are sorted at all.
    """
    pair = ["user_id", "product_id"]
    moves = counted_purchases(purchases).where("quantity <> 0").select(*pair, "id", "created_at", F.col("quantity").cast("long").alias("units"))
    moves = tables.materialize(moves)
    moves = moves.join(moves.where("units < 0").select(*pair).distinct(), pair, "left_semi")

    so_far = Window.partitionBy(*pair).orderBy("created_at", "id").rowsBetween(Window.unboundedPreceding, 0)
    sold, returned = F.greatest("units", F.lit(0)), F.greatest(-F.col("units"), F.lit(0))
    counted = moves.withColumns({"sold": F.sum(sold).over(so_far), "returned": F.sum(returned).over(so_far)})
    counted = counted.withColumn("unmatched", F.greatest(F.max(F.col("returned") - F.col("sold")).over(so_far), F.lit(0)))
    before = F.lag("unmatched", 1, 0).over(Window.partitionBy(*pair).orderBy("created_at", "id"))
    counted = tables.materialize(counted.withColumn("lost", F.col("unmatched") - before))  # units of this return without a sale

    is_sale = F.col("units") > 0
    end = F.when(is_sale, F.col("sold")).otherwise(F.col("returned") - F.col("unmatched"))
    length = F.when(is_sale, F.col("units")).otherwise(-F.col("units") - F.col("lost"))
    stretch = F.struct("id", F.to_date("created_at").alias("day"), end.alias("end"))
    starts = counted.where(length > 0).select(
        *pair, (end - length).alias("start"), F.when(is_sale, stretch).alias("sale"), F.when(~is_sale, stretch).alias("return")
    )
    by_start = Window.partitionBy(*pair).orderBy("start", F.col("sale").isNull())
    overlaps = starts.select(
        "start",
        F.lead("start").over(by_start).alias("next"),
        F.last("sale", ignorenulls=True).over(by_start.rowsBetween(Window.unboundedPreceding, 0)).alias("sale"),
        F.last("return", ignorenulls=True).over(by_start.rowsBetween(Window.unboundedPreceding, 0)).alias("return"),
    ).withColumn("units", F.least("next", "sale.end", "return.end") - F.col("start"))
    matched = overlaps.where("units > 0 AND return IS NOT NULL").select(
        F.col("return.id").alias("return_id"), F.col("sale.id").alias("purchase_id"), "units", F.date_diff("return.day", "sale.day").alias("days")
    )
    unmatched = counted.where("lost > 0").select(
        F.col("id").alias("return_id"), F.lit(None).cast("long").alias("purchase_id"), F.col("lost").alias("units"), F.lit(None).cast("int").alias("days")
    )
    return matched.unionByName(unmatched)


# ---------------------------------------------------------------- partner programmes


def partner_uplift(purchases: DataFrame, people: DataFrame, partner_members: DataFrame, days: int = 180) -> DataFrame:
    """Mean spending of each partner's members in the ``days`` before and after joining, against people without any membership.

    ``uplift`` is the members' change less that of the others over the same dates. Members count when
    all these dates lie within the dates of the purchases. The others' spending is reduced to one sum for
    each date first, so it is never joined to members.
    """
    daily = repaired_amounts(purchases).groupBy("user_id", calendar_date().alias("day")).agg(money_sum("total").alias("spent"))
    daily = tables.materialize(daily)
    persons = people.select(F.col("id").alias("user_id")).distinct()
    digits = F.regexp_extract(strip_space("member_code"), r"^0*([0-9]+)$", 1).try_cast("long")
    joined = partner_members.select(digits.alias("user_id"), "partner", "joined_on").where("user_id IS NOT NULL")
    joined = joined.groupBy("user_id", "partner").agg(F.min("joined_on").alias("since"))
    members = tables.materialize(joined.join(persons, "user_id", "left_semi"))
    others = tables.materialize(persons.join(members, "user_id", "left_anti"))

    first, last = daily.agg(F.min("day"), F.max("day")).first()
    inside = F.date_sub("since", days).between(F.lit(first), F.lit(last)) & (F.date_add("since", days - 1) <= F.lit(last))
    counted = tables.materialize(members.where(inside))

    offset = F.date_diff("day", "since")
    sums = [F.sum(F.when(test, F.col("spent"))) for test in (offset < 0, offset >= 0)]
    near = offset.between(-days, days - 1)
    spent = salted_join(daily, counted, "user_id").where(near).groupBy("user_id", "partner").agg(sums[0].alias("before"), sums[1].alias("after"))
    # one row for each date, and for each joining date its 2 * days neighbours: bounded by the calendar
    by_date = salted_join(daily, others, "user_id").groupBy("day").agg(F.sum("spent").alias("spent"))
    around = counted.select("since").distinct().withColumn("day", F.explode(F.sequence(F.date_sub("since", days), F.date_add("since", days - 1))))
    n_others = others.count()
    control = around.join(by_date, "day", "left").groupBy("since").agg(
        *[(F.coalesce(total.cast("double"), F.lit(0.0)) / F.lit(n_others or None)).alias(name) for total, name in zip(sums, ("control_before", "control_after"))]
    )
    known = counted.join(spent, ["user_id", "partner"], "left").join(tables.broadcast_if_small(control), "since")
    means = known.groupBy("partner").agg(
        F.count("*").alias("members"),
        *[F.avg(F.coalesce(F.col(c).cast("double"), F.lit(0.0))).alias(c) for c in ("before", "after")],
        *[F.avg(c).alias(c) for c in ("control_before", "control_after")],
    )
    return means.withColumn("uplift", (F.col("after") - F.col("before")) - (F.col("control_after") - F.col("control_before")))


PARTNER_UPLIFT_SQL = rf"""
WITH r AS ({REPAIR_PURCHASES_SQL}),
d AS (SELECT user_id, CAST(created_at AS DATE) AS day, sum(total) AS spent FROM r GROUP BY 1, 2),
m AS (
  SELECT p.id AS user_id, partner, min(joined_on) AS since
  FROM partner_members JOIN (SELECT DISTINCT id FROM people) p
    ON p.id = TRY_CAST(nullif(regexp_extract(member_code, '^\s*([0-9]+)\s*$', 1), '') AS BIGINT) GROUP BY 1, 2
), o AS (SELECT DISTINCT id FROM people WHERE id NOT IN (SELECT user_id FROM m)),
k AS (SELECT * FROM m WHERE since - 180 >= (SELECT min(day) FROM d) AND since + 179 <= (SELECT max(day) FROM d)),
s AS (
  SELECT k.user_id, partner, since, coalesce(sum(spent) FILTER (WHERE day < since), 0) AS before,
         coalesce(sum(spent) FILTER (WHERE day >= since), 0) AS after
  FROM k LEFT JOIN d ON d.user_id = k.user_id AND day BETWEEN since - 180 AND since + 179 GROUP BY 1, 2, 3
), a AS (SELECT day, sum(spent) AS spent FROM d WHERE user_id IN (FROM o) GROUP BY 1),
c AS (
  SELECT since, CAST(coalesce(sum(spent) FILTER (WHERE day < since), 0) AS DOUBLE) / nullif((SELECT count(*) FROM o), 0) AS before,
         CAST(coalesce(sum(spent) FILTER (WHERE day >= since), 0) AS DOUBLE) / nullif((SELECT count(*) FROM o), 0) AS after
  FROM (SELECT DISTINCT since FROM k) LEFT JOIN a ON day BETWEEN since - 180 AND since + 179 GROUP BY 1
)
SELECT partner, count(*) AS members, avg(CAST(s.before AS DOUBLE)) AS before, avg(CAST(s.after AS DOUBLE)) AS after,
       avg(c.before) AS control_before, avg(c.after) AS control_after,
       avg(CAST(s.after AS DOUBLE)) - avg(CAST(s.before AS DOUBLE)) - (avg(c.after) - avg(c.before)) AS uplift
FROM s JOIN c USING (since) GROUP BY 1
"""


# ---------------------------------------------------------------- runners


def run_repair_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return repair_purchases(tables.purchases(spark, data_dir))


def run_match_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return match_returns(tables.purchases(spark, data_dir))


def run_partner_uplift(spark: SparkSession, data_dir: str, days: int = 180) -> DataFrame:
    members = tables.read_table(spark, data_dir, "partner_members")
    return partner_uplift(tables.purchases(spark, data_dir), tables.people(spark, data_dir), members, days)
