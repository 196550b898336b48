"""What will be bought: demand by product and month, and customers who will come back."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailfold.functions.columns import calendar_date, month_number
from retailfold.plans.segments import AS_OF
from retailfold.sources import tables

# ---------------------------------------------------------------- demand


def _month_index(month: str) -> int:
    """Months since year 0 of a month written YYYY-MM."""
    year, number = month.split("-")
    return int(year) * 12 + int(number) - 1


def _month_name(index: int) -> str:
    return f"{index // 12:04}-{index % 12 + 1:02}"


def monthly_totals_ahead(known: dict[int, int], last: int, horizon: int) -> list[float]:
    """Purchases of all products expected in each month after ``last``, from those of the months up to it.

    Each month repeats the one a year earlier, scaled by the last twelve months' growth on the twelve
    before. With less than a year of history every month repeats the mean of those known.
    """
    first = min(known, default=last)
    recent, before = (sum(known.get(last - i, 0) for i in range(a, a + 12)) for a in (0, 12))
    if last - first < 11:
        return [recent / (last - first + 1)] * horizon
    growth = min(max(recent / before, 1 / 3), 3) if last - first >= 23 and before else 1.0
    months = {m: float(known.get(m, 0)) for m in range(last - 11, last + 1)}
    for m in range(last + 1, last + 1 + horizon):
        months[m] = months[m - 12] * growth
    return [months[m] for m in range(last + 1, last + 1 + horizon)]


def demand_forecast(purchases: DataFrame, last_month: str = "2019-12", horizon: int = 6) -> DataFrame:
    """Expected number of purchases of each product in each of the ``horizon`` months after ``last_month``.

    Single products sell too rarely for seasons and trends of their own, so these come from all products
    together, and a product takes its share of them. The share goes by its purchases of the last twelve
    months, drawn towards the average product by as much as chance alone makes products differ (the
    gamma-Poisson estimate). Purchases after ``last_month`` are not read.
    """
    last = _month_index(last_month)
    end = F.lit(f"{_month_name(last + 1)}-01 00:00:00").cast("timestamp_ntz")
    counted = purchases.where((F.col("created_at") < end) & F.col("product_id").isNotNull())
    number = month_number("created_at")
    index = F.floor(number / 100) * 12 + number % 100 - 1
    monthly = tables.materialize(counted.groupBy("product_id", index.cast("int").alias("month")).agg(F.count(F.lit(1)).alias("n")))
    totals = {r.month: r.n for r in monthly.groupBy("month").agg(F.sum("n").alias("n")).collect()}  # one row for each month

    sold = monthly.groupBy("product_id").agg(F.sum(F.when(F.col("month") > last - 12, F.col("n")).otherwise(0)).alias("sold"))
    mean, variance, whole = sold.agg(F.avg("sold"), F.var_pop("sold"), F.sum("sold")).first()
    beyond_chance = max((variance or 0.0) - (mean or 0.0), 0.0)
    trust = beyond_chance / variance if variance else 0.0  # 0: all products alike, 1: each for itself
    share = (F.col("sold") * trust + F.lit((mean or 0.0) * (1 - trust))) / F.lit(float(whole or 1))
    ahead = monthly_totals_ahead(totals, last, horizon)
    months = F.array(*[F.struct(F.lit(_month_name(last + 1 + i)).alias("sa_month"), F.lit(float(t)).alias("total")) for i, t in enumerate(ahead)])
    each = sold.withColumn("_month", F.explode(months))
    return each.select("product_id", F.col("_month.sa_month").alias("sa_month"), (share * F.col("_month.total")).alias("forecast"))


# ---------------------------------------------------------------- customers who come back

#: Past periods that the model learns from, and periods of history that each prediction looks at.
TAUGHT, HISTORY = 3, 12
FEATURES = ("ever", "last_1", "last_3", "last_6", "last_12")


#: Purchases that one task counts by buyer: it holds the figures of all their buyers at once.
ROWS_PER_TASK = 1_000_000


def buyer_periods(purchases: DataFrame, people: DataFrame, as_of: dt.date, days: int) -> DataFrame:
    """``user_id, n, older``: purchases of each known buyer by period of ``days`` days, counted back from ``as_of``."""
    end = F.lit(f"{as_of + dt.timedelta(days=1)} 00:00:00").cast("timestamp_ntz")
    periods = TAUGHT + HISTORY
    period = F.floor(F.datediff(F.lit(as_of), calendar_date("created_at")) / days)
    counts = [F.count_if(F.col("_period") == i) for i in range(periods)]
    past = purchases.where((F.col("created_at") < end) & F.col("user_id").isNotNull()).select("user_id", period.alias("_period"))
    tasks = max(past.sparkSession.sparkContext.defaultParallelism, -(-past.count() // ROWS_PER_TASK))
    per_user = past.repartition(tasks, "user_id").groupBy("user_id").agg(F.array(*counts).alias("n"), F.count_if(F.col("_period") >= periods).alias("older"))
    known = people.select(F.col("id").alias("user_id")).repartition(tasks, "user_id").distinct()  # dealt alike, so that buyers stay where they are
    return per_user.join(known.hint("merge"), "user_id", "left_semi")


def _sum_of(first: int, periods: int) -> Column:
    return sum((F.element_at("n", i + 1) for i in range(first, first + periods)), F.lit(0))


def _seen_from(period: int) -> list[Column]:
    """What is known of a buyer just after ``period``, on a logarithmic scale: purchases ever and in the last periods."""
    ever = F.col("older") + _sum_of(period, TAUGHT + HISTORY - period)
    return [F.log1p(c).alias(name) for name, c in zip(FEATURES, [ever, *(_sum_of(period, k) for k in (1, 3, 6, 12))], strict=True)]


def expected_share(buyers: list[int], known: list[int], days: int) -> float:
    """Share of known customers expected to buy in the next period.

    The last period's share, moved like the share of the same season a year earlier where that is known.
    """
    share = [b / k if k else 0.0 for b, k in zip(buyers, known, strict=True)]
    year = round(365 / days)
    step = 1.0
    if 0 < year < len(share) and min(buyers[year - 1], buyers[year]) >= 30:
        step = min(max(share[year - 1] / share[year], 0.5), 2.0)
    return min(share[0] * step, 1.0)


def shift_to_share(levels: list[tuple[float, int]], share: float) -> float:
    """What to add to all log-odds, given as (value, count), so that the mean probability becomes ``share``."""
    low, high = -40.0, 40.0
    total = sum(n for _, n in levels)
    for _ in range(60):
        middle = (low + high) / 2
        mean = sum(n / (1 + math.exp(-min(max(v + middle, -700), 700))) for v, n in levels) / total
        low, high = (middle, high) if mean < share else (low, middle)
    return (low + high) / 2


def repurchase_score(purchases: DataFrame, people: DataFrame, as_of: dt.date = AS_OF, days: int = 30) -> DataFrame:
    """Probability that each customer buys again within ``days`` days after ``as_of``.

    The purchases up to ``as_of`` are reduced to counts by period, once. A logistic regression learns from
    earlier periods who bought in the one that followed; applied to today's counts it ranks the customers.
    The scores are then moved together so that their sum is the number of buyers expected in this season.
    Purchases after ``as_of`` are not read.
    """
    per_user = tables.materialize(buyer_periods(purchases, people, as_of, days))
    periods = TAUGHT + HISTORY
    figures = [F.count_if(F.element_at("n", i + 1) > 0) for i in range(periods)]
    known = [F.count_if(F.col("older") + _sum_of(i + 1, periods - i - 1) > 0) for i in range(periods)]
    row = per_user.agg(*figures, *known).first()  # of each period, its buyers and those known before
    share = expected_share(list(row[:periods]), list(row[periods:]), days)

    taught = [
        per_user.select(*_seen_from(i), F.when(F.element_at("n", i) > 0, 1.0).otherwise(0.0).alias("label")).where("ever > 0")
        for i in range(1, TAUGHT + 1)
    ]
    lessons = taught[0]
    for other in taught[1:]:
        lessons = lessons.union(other)
    log_odds = F.lit(0.0)
    if lessons.agg(F.count_distinct("label")).first()[0] == 2:
        vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(lessons)
        model = LogisticRegression(regParam=1e-4, maxIter=50).fit(vectors)
        log_odds = sum((F.col(name) * float(w) for name, w in zip(FEATURES, model.coefficients, strict=True)), F.lit(float(model.intercept)))
    scored = per_user.select("user_id", *_seen_from(0)).select("user_id", log_odds.alias("_odds"))
    levels = [(r["level"], r["count"]) for r in scored.groupBy(F.round("_odds", 2).alias("level")).count().collect()]  # a few thousand at most
    shift = shift_to_share(levels, share) if levels else 0.0
    return scored.select("user_id", (1 / (1 + F.exp(-(F.col("_odds") + shift)))).alias("score"))


# ---------------------------------------------------------------- runners


def run_demand_forecast(spark: SparkSession, data_dir: str, last_month: str = "2019-12", horizon: int = 6) -> DataFrame:
    return demand_forecast(tables.purchases(spark, data_dir), last_month, horizon)


def run_repurchase_score(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF, days: int = 30) -> DataFrame:
    return repurchase_score(tables.purchases(spark, data_dir), tables.people(spark, data_dir), as_of, days)
