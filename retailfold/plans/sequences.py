"""What customers buy next: chains of products bought one after another."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailfold.functions.columns import calendar_date
from retailfold.operators.joins import salted_join
from retailfold.sources import tables


def _spans(dates: str, days: int) -> Column:
    """The spans of time 1 to ``days`` days after any of the sorted ``dates``, as few as possible: array of ``after, until``."""
    def apart(day: Column, other: Column) -> Column:
        return F.coalesce(F.abs(F.date_diff(day, other)) > days, F.lit(True))

    first = F.filter(dates, lambda day, i: apart(day, F.get(dates, i - 1)))
    last = F.filter(dates, lambda day, i: apart(day, F.get(dates, i + 1)))
    return F.zip_with(first, last, lambda a, b: F.struct(a.alias("after"), F.date_add(b, days).alias("until")))


def buying_sequences(purchases: DataFrame, people: DataFrame, days: int = 30, min_support: float = 1) -> DataFrame:
    """``sequence, length, users, support, confidence``: product chains that at least ``min_support`` percent of buyers follow.

    Each product of a chain is bought 1 to ``days`` days after the one before; what is bought in between does
    not matter. Chains grow by one product a round, and only chains that enough buyers follow are
    grown: a longer chain has no more followers than its beginning or its end.

    A buyer has one row for each chain, with the dates on which the chain can end. However often somebody
    bought a product, that is one list of dates, so very active buyers make no more rows than others
    with the same products.
    """
    bought = purchases.where("product_id IS NOT NULL AND created_at IS NOT NULL")
    bought = bought.select("user_id", "product_id", calendar_date().alias("day"))
    persons = people.select(F.col("id").alias("user_id"))
    buyers = bought.select("user_id").distinct().join(persons, "user_id", "left_semi").count()

    def common(items: DataFrame, item: str) -> DataFrame:
        """``item, users``: the items with enough rows, of which each buyer has one at least."""
        counts = items.groupBy(item).agg(F.count("*").alias("users"))
        return tables.materialize(counts.where(100 * F.col("users") / F.lit(float(buyers)) >= min_support))

    # a product has no more buyers than purchases, so most rare ones are left out before anything is moved
    often = tables.broadcast_if_small(common(bought, "product_id").select("product_id"))
    dates = salted_join(bought.join(often, "product_id", "left_semi"), persons.distinct(), "user_id")
    dates = tables.materialize(dates.groupBy("user_id", "product_id").agg(F.sort_array(F.collect_set("day")).alias("bought_on")))

    found = common(dates.select(F.array("product_id").alias("chain")), "chain")
    # only products that enough people bought can stand in a chain
    products = tables.broadcast_if_small(found.select(F.col("chain")[0].alias("product_id")))
    later = dates.join(products, "product_id", "left_semi")

    # few rows, but each meets all common products of its buyer: keep them in many tasks
    tasks = int(purchases.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    levels = []
    while not found.isEmpty():
        if levels:
            # a chain's end must be frequent as well: the chain a, b, c grows by d only if b, c, d is frequent
            size = len(levels) + 1
            ends = found.select(F.slice("chain", 1, size - 1).alias("shared"), F.col("chain")[size - 1].alias("product_id"))
            grown = found.select("chain", F.slice("chain", 2, size - 1).alias("shared")).join(ends, "shared").select("chain", "product_id")
            last = tables.broadcast_if_small(ends.select("product_id").distinct())
            kept = chains.join(tables.broadcast_if_small(grown), "chain").repartition(tasks, "user_id", "product_id")
            met, on = later.join(last, "product_id", "left_semi"), ["user_id", "product_id"]
        else:
            # both sides are the same rows, moved once
            met, on = later.repartition(tasks, "user_id"), ["user_id"]
            kept = met.select("user_id", F.array("product_id").alias("chain"), F.col("bought_on").alias("ends"))
        pairs = kept.withColumn("spans", _spans("ends", days)).drop("ends").join(met, on)
        # most pairs lie too far apart as a whole, which is quicker to see than to compare all their dates
        pairs = pairs.where((F.get("bought_on", F.size("bought_on") - 1) > F.col("spans")[0].after) & (F.col("bought_on")[0] <= F.get("spans", F.size("spans") - 1).until))
        reached = F.filter("bought_on", lambda day: F.exists("spans", lambda span: (day > span.after) & (day <= span.until)))
        longer = pairs.select("user_id", F.array_append("chain", F.col("product_id")).alias("chain"), reached.alias("ends"))
        chains = tables.materialize(longer.where(F.size("ends") > 0))
        before, found = found, common(chains, "chain")
        start = before.select(F.col("chain").alias("start"), F.col("users").alias("starters"))
        levels.append(found.join(start, F.slice("chain", 1, len(levels) + 1) == F.col("start")))

    if not levels:
        return purchases.sparkSession.createDataFrame([], "sequence string, length int, users bigint, support double, confidence double")
    rows = levels[0]
    for level in levels[1:]:
        rows = rows.unionByName(level)
    return rows.select(
        F.array_join(F.col("chain").cast("array<string>"), ">").alias("sequence"),
        F.size("chain").alias("length"),
        "users",
        (100 * F.col("users") / F.lit(float(buyers))).alias("support"),
        (100 * F.col("users") / F.col("starters")).alias("confidence"),
    )


def run_buying_sequences(spark: SparkSession, data_dir: str, days: int = 30, min_support: float = 1) -> DataFrame:
    return buying_sequences(tables.purchases(spark, data_dir), tables.people(spark, data_dir), days, min_support)
