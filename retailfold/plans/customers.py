"""What customers do next and together: baskets, retention, partner programmes, recommendations, and an audit of their purchases.

Every job reduces the feed to one row per customer and day, month or product before it joins or
pairs anything, and the joins to people and products split the rows of very active buyers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailfold.functions.columns import MONEY_SUM, calendar_date, money_sum, month_text, strip_space
from retailfold.operators.joins import salted_join
from retailfold.operators.pairs import co_occurrence
from retailfold.plans.affinity import ALSO_BOUGHT_SQL, INTEREST_SCORES_SQL, also_bought, interest_scores
from retailfold.sources import tables


def _person_ids(people: DataFrame) -> DataFrame:
    return people.select(F.col("id").alias("user_id")).distinct()


# ---------------------------------------------------------------- baskets


def basket_rules(purchases: DataFrame, people: DataFrame, chunk: int = 2000) -> DataFrame:
    """Support, confidence and lift of ordered product pairs that one customer bought on one day.

    A basket is the set of products of one customer and day, so the pairs grow with the size of
    single baskets and not with the catalogue.
    """
    bought = purchases.where("product_id IS NOT NULL AND created_at IS NOT NULL")
    bought = bought.select("user_id", calendar_date().alias("day"), "product_id").distinct()
    baskets = tables.materialize(
        salted_join(bought, _person_ids(people), "user_id").select(
            F.struct("user_id", "day").alias("basket"), "product_id", F.lit(1).alias("one")
        )
    )
    total = baskets.select("basket").distinct().agg(F.count("*").cast("double")).scalar()
    per_product = tables.broadcast_if_small(baskets.groupBy("product_id").agg(F.count("*").cast("double").alias("n")))
    both = co_occurrence(baskets, "basket", "product_id", "one", include_self=False, chunk=chunk, scale=0)
    joined = (
        both.select(F.col("item_a").alias("product_x"), F.col("item_b").alias("product_y"), F.col("groups").alias("baskets"))
        .join(per_product.select(F.col("product_id").alias("product_x"), F.col("n").alias("_nx")), "product_x")
        .join(per_product.select(F.col("product_id").alias("product_y"), F.col("n").alias("_ny")), "product_y")
    )
    return joined.select(
        "product_x",
        "product_y",
        "baskets",
        (100 * F.col("baskets") / total).alias("support"),
        (100 * F.col("baskets") / F.col("_nx")).alias("confidence"),
        (F.col("baskets") * total / (F.col("_nx") * F.col("_ny"))).alias("lift"),
    )


BASKET_RULES_SQL = """
WITH b AS (
  SELECT DISTINCT user_id, CAST(created_at AS DATE) AS day, product_id FROM purchases
  WHERE product_id IS NOT NULL AND created_at IS NOT NULL AND user_id IN (SELECT id FROM people)
), n AS (SELECT product_id, count(*) AS n FROM b GROUP BY 1),
t AS (SELECT count(*) AS total FROM (SELECT DISTINCT user_id, day FROM b)),
p AS (
  SELECT x.product_id AS product_x, y.product_id AS product_y, count(*) AS baskets
  FROM b x JOIN b y ON x.user_id = y.user_id AND x.day = y.day AND x.product_id <> y.product_id GROUP BY 1, 2
)
SELECT product_x, product_y, baskets, CAST(100 * baskets AS DOUBLE) / total AS support,
       CAST(100 * baskets AS DOUBLE) / nx.n AS confidence,
       CAST(baskets AS DOUBLE) * total / (CAST(nx.n AS DOUBLE) * ny.n) AS lift
FROM p CROSS JOIN t JOIN n nx ON nx.product_id = product_x JOIN n ny ON ny.product_id = product_y
"""


# ---------------------------------------------------------------- retention


def cohort_retention(purchases: DataFrame, people: DataFrame) -> DataFrame:
    """Of the customers with their first purchase in a month, the share that buys in each later month.

    Every cohort has a row for each month up to the last one with a purchase, also where nobody came back.
    """
    month = (F.year("created_at") * 12 + F.month("created_at") - 1).alias("month")
    active = purchases.where("created_at IS NOT NULL").select("user_id", month).distinct()
    active = salted_join(active, _person_ids(people), "user_id")
    cohorts = active.withColumn("cohort", F.min("month").over(Window.partitionBy("user_id")))
    # one row for each pair of months: small, and read three times
    counts = tables.materialize(
        cohorts.groupBy("cohort", (F.col("month") - F.col("cohort")).alias("months_after")).agg(F.count("*").alias("buyers"))
    )
    last = counts.agg(F.max(F.col("cohort") + F.col("months_after"))).scalar()
    grid = counts.where("months_after = 0").select(
        "cohort", F.col("buyers").alias("cohort_size"), F.explode(F.sequence(F.lit(0), last - F.col("cohort"))).alias("months_after")
    )
    buyers = F.coalesce("buyers", F.lit(0).cast("long"))
    number = F.floor(F.col("cohort") / 12) * 100 + F.col("cohort") % 12 + 1
    return grid.join(counts, ["cohort", "months_after"], "left").select(
        month_text(number.cast("int")).alias("cohort_month"),
        "months_after",
        "cohort_size",
        buyers.alias("buyers"),
        (100 * buyers.cast("double") / F.col("cohort_size")).alias("retention"),
    )


COHORT_RETENTION_SQL = """
WITH a AS (
  SELECT DISTINCT user_id, CAST(date_trunc('month', created_at) AS DATE) AS month FROM purchases
  WHERE created_at IS NOT NULL AND user_id IN (SELECT id FROM people)
), c AS (SELECT user_id, min(month) AS cohort FROM a GROUP BY 1),
s AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY 1),
m AS (SELECT cohort, date_diff('month', cohort, month) AS k, count(*) AS buyers FROM a JOIN c USING (user_id) GROUP BY 1, 2),
g AS (SELECT cohort, cohort_size, unnest(range(0, date_diff('month', cohort, (SELECT max(month) FROM a)) + 1)) AS k FROM s)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, CAST(k AS INTEGER) AS months_after, cohort_size,
       coalesce(buyers, 0) AS buyers, 100 * CAST(coalesce(buyers, 0) AS DOUBLE) / cohort_size AS retention
FROM g LEFT JOIN m USING (cohort, k)
"""


# ---------------------------------------------------------------- partner programmes


def partner_revenue(purchases: DataFrame, people: DataFrame, partner_members: DataFrame) -> DataFrame:
    """Members of each partner programme, and what they have bought since they joined.

    Member codes are compared as numbers. Of a purchase id's complete rows only the first to arrive
    counts, and it counts once for a partner however many memberships its buyer has there.
    """
    digits = F.regexp_extract(strip_space("member_code"), r"^0*([0-9]+)$", 1)
    coded = partner_members.select("partner", "joined_on", digits.try_cast("long").alias("user_id"))
    known = salted_join(coded, _person_ids(people).withColumn("person", F.col("user_id")), "user_id", how="left")
    members = tables.materialize(
        known.groupBy("partner", "person").agg(F.count("*").alias("memberships"), F.min("joined_on").alias("since"))
    )

    order = ["loaded_at", "total", "quantity", "user_id", "product_id", "subtotal", "tax", "created_at"]
    first = F.min(F.struct(*[c for name in order for c in (F.col(name).isNull().alias(f"no_{name}"), F.col(name))])).alias("row")
    rows = purchases.where("user_id IS NOT NULL AND product_id IS NOT NULL AND created_at IS NOT NULL").groupBy("id").agg(first)
    daily = rows.groupBy(F.col("row.user_id").alias("user_id"), calendar_date("row.created_at").alias("day")).agg(
        F.count("*").alias("purchases"), money_sum("row.total").alias("revenue")
    )
    joined_on = members.where("person IS NOT NULL AND since IS NOT NULL").select(F.col("person").alias("user_id"), "partner", "since")
    bought = salted_join(daily, joined_on, "user_id").where("since <= day")
    per_buyer = bought.groupBy("partner", "user_id").agg(F.sum("purchases").alias("purchases"), F.sum("revenue").alias("revenue"))
    sums = per_buyer.groupBy("partner").agg(
        F.count("*").alias("buyers"), F.sum("purchases").alias("purchases"), F.sum("revenue").cast(MONEY_SUM).alias("revenue")
    )
    partners = members.groupBy("partner").agg(F.sum("memberships").alias("memberships"), F.count("person").alias("members"))
    zero = F.lit(0).cast("long")
    return partners.join(sums, "partner", "left").select(
        "partner", "memberships", "members", F.coalesce("buyers", zero).alias("buyers"), F.coalesce("purchases", zero).alias("purchases"), "revenue"
    )


PARTNER_REVENUE_SQL = r"""
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at, total NULLS LAST, quantity NULLS LAST, user_id, product_id,
                                                        subtotal NULLS LAST, tax NULLS LAST, created_at) AS rn
  FROM purchases WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND created_at IS NOT NULL
), m AS (
  SELECT partner, joined_on, p.id AS person
  FROM partner_members LEFT JOIN (SELECT DISTINCT id FROM people) p
    ON p.id = TRY_CAST(nullif(regexp_extract(member_code, '^\s*([0-9]+)\s*$', 1), '') AS BIGINT)
), b AS (
  SELECT DISTINCT partner, r.id, user_id, total FROM r JOIN m ON person = user_id AND joined_on <= CAST(created_at AS DATE) WHERE rn = 1
), s AS (SELECT partner, count(DISTINCT user_id) AS buyers, count(*) AS purchases, sum(total) AS revenue FROM b GROUP BY 1)
SELECT partner, count(*) AS memberships, count(DISTINCT person) AS members, coalesce(any_value(buyers), 0) AS buyers,
       coalesce(any_value(purchases), 0) AS purchases, CAST(any_value(revenue) AS DECIMAL(28,4)) AS revenue
FROM m LEFT JOIN s USING (partner) GROUP BY 1
"""


# ---------------------------------------------------------------- recommendations

#: Scores whose products' partners a task sums up, ten for each score at most.
SCORES_PER_TASK = 500_000


def recommend_products(purchases: DataFrame, people: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """For each customer, the ``n`` best catalogue products that they have not bought.

    A product's score sums the customer's interest in the products they bought, times how similar
    these are to it, over those that have it among their ten closest partners. What the customer
    bought goes into the same aggregate as a mark, so leaving it out takes no further join.

    Scores meet the lists of partners where a customer's scores lie together, so what is found for a
    customer is summed and ranked there too. Only lists too large to broadcast take another exchange.
    """
    scores = tables.materialize(interest_scores(purchases, people))
    catalogue = products.select(F.col("id").alias("other_product_id")).distinct()
    similar = also_bought(scores).join(catalogue, "other_product_id", "left_semi")
    partner = F.struct(F.col("other_product_id").alias("product_id"), F.col("score").alias("similarity"))
    similar = tables.materialize(similar.groupBy("product_id").agg(F.collect_list(partner).alias("partners")))
    tasks = max(scores.sparkSession.sparkContext.defaultParallelism, scores.count() // SCORES_PER_TASK)
    met = salted_join(scores.repartition(tasks, "user_id"), similar, "product_id", how="left")
    owned = F.struct("product_id", F.lit(None).cast("double").alias("part"))
    found = F.transform("partners", lambda p: F.struct(p.product_id.alias("product_id"), (F.col("score").cast("double") * p.similarity).alias("part")))
    parts = met.select("user_id", F.inline(F.concat(F.array(owned), F.coalesce(found, F.array()))))
    summed = parts.groupBy("user_id", "product_id").agg(F.sum("part").alias("score"), F.bool_or(F.col("part").isNull()).alias("owned"))
    best = Window.partitionBy("user_id").orderBy(F.round("score", 6).desc(), "product_id")
    return summed.where("NOT owned").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n).drop("owned")


RECOMMEND_PRODUCTS_SQL = f"""
WITH i AS ({INTEREST_SCORES_SQL}), a AS ({ALSO_BOUGHT_SQL}),
f AS (
  SELECT i.user_id, a.other_product_id AS product_id, sum(CAST(i.score AS DOUBLE) * a.score) AS score
  FROM i JOIN a ON a.product_id = i.product_id
  WHERE a.other_product_id IN (SELECT id FROM products) GROUP BY 1, 2
), r AS (
  SELECT f.*, CAST(row_number() OVER (PARTITION BY user_id ORDER BY round(score, 6) DESC, product_id) AS INTEGER) AS rank
  FROM f ANTI JOIN i ON i.user_id = f.user_id AND i.product_id = f.product_id
)
SELECT user_id, product_id, score, rank FROM r WHERE rank <= 10
"""


# ---------------------------------------------------------------- audit

#: A unit price this many times its product's median is taken for an error.
EXTREME_FACTOR = 100
#: Unit prices are quotients rounded to 13 digits; differences below this are rounding.
PRICE_ROUNDING = "0.000000001"


def median_prices(prices: DataFrame) -> DataFrame:
    """``product_id, median`` of (product_id, price), exact: the middle price, or the mean of the middle two.

    Equal prices are counted first, so a product with very many rows is one short list of prices.
    """
    counts = prices.groupBy("product_id", "price").agg(F.count("*").alias("n"))
    product = Window.partitionBy("product_id")
    ranked = counts.withColumn("upto", F.sum("n").over(product.orderBy("price"))).withColumn("all", F.sum("n").over(product))
    lower, upper = F.floor((F.col("all") + 1) / 2), F.floor(F.col("all") / 2) + 1
    middle = ranked.groupBy("product_id").agg(
        F.min(F.when(F.col("upto") >= lower, F.col("price"))).alias("a"), F.min(F.when(F.col("upto") >= upper, F.col("price"))).alias("b")
    )
    return middle.select("product_id", ((F.col("a") + F.col("b")) / 2).alias("median"))


def audit_purchases(purchases: DataFrame, people: DataFrame, products: DataFrame) -> DataFrame:
    """``id, rule, n``: purchases that refer to nobody or nothing, or whose amounts cannot be right.

    The rules are ``unknown_user``, ``unknown_product``, ``wrong_total`` (off by a cent or more) and
    ``extreme_price``. Missing values break no rule.
    """
    price = F.abs(F.col("subtotal") / F.when(F.col("quantity") != 0, F.col("quantity"))).cast("decimal(25,13)")
    rows = purchases.select("id", "user_id", "product_id", "subtotal", "tax", "total", price.alias("price"))
    medians = median_prices(rows.where("product_id IS NOT NULL AND price IS NOT NULL").select("product_id", "price"))
    catalogue = products.select(F.col("id").alias("product_id"), F.lit(True).alias("in_catalogue")).distinct()
    known_products = tables.materialize(medians.join(catalogue, "product_id", "full"))
    rows = salted_join(rows, known_products, "product_id", how="left")
    rows = salted_join(rows, _person_ids(people).withColumn("in_people", F.lit(True)), "user_id", how="left")
    rules = {
        "unknown_user": F.col("user_id").isNotNull() & F.col("in_people").isNull(),
        "unknown_product": F.col("product_id").isNotNull() & F.col("in_catalogue").isNull(),
        "wrong_total": F.abs(F.col("total") * 100 - F.col("subtotal") * (F.col("tax") + 100)) >= 1,
        "extreme_price": F.col("price") - F.col("median") * EXTREME_FACTOR > F.lit(PRICE_ROUNDING).cast("decimal(10,9)"),
    }
    broken = F.array_compact(F.array(*[F.when(test, F.lit(name)) for name, test in rules.items()]))
    return rows.select("id", F.explode(broken).alias("rule")).groupBy("id", "rule").agg(F.count("*").alias("n"))


AUDIT_PURCHASES_SQL = """
WITH p AS (SELECT *, abs(CAST(subtotal AS DOUBLE) / nullif(quantity, 0)) AS price FROM purchases),
m AS (SELECT product_id, median(price) AS median FROM p WHERE product_id IS NOT NULL GROUP BY 1),
b AS (
  SELECT id, 'unknown_user' AS rule FROM p WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM people WHERE people.id = p.user_id)
  UNION ALL
  SELECT id, 'unknown_product' FROM p WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products WHERE products.id = p.product_id)
  UNION ALL
  SELECT id, 'wrong_total' FROM p WHERE abs(total * 100 - subtotal * (100 + tax)) >= 1
  UNION ALL
  SELECT id, 'extreme_price' FROM p JOIN m USING (product_id) WHERE price - 100 * median > 1e-9
)
SELECT id, rule, count(*) AS n FROM b GROUP BY 1, 2
"""


# ---------------------------------------------------------------- runners


def run_basket_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return basket_rules(tables.purchases(spark, data_dir), tables.people(spark, data_dir))


def run_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_retention(tables.purchases(spark, data_dir), tables.people(spark, data_dir))


def run_partner_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    members = tables.read_table(spark, data_dir, "partner_members")
    return partner_revenue(tables.purchases(spark, data_dir), tables.people(spark, data_dir), members)


def run_recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend_products(tables.purchases(spark, data_dir), tables.people(spark, data_dir), tables.products(spark, data_dir))


def run_audit_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit_purchases(tables.purchases(spark, data_dir), tables.people(spark, data_dir), tables.products(spark, data_dir))
