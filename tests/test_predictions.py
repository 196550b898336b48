"""Forecasts and customer scores against what happened afterwards."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from retailfold.plans import predictions
from retailfold.sources import tables
from retailfold.sources.schemas import PEOPLE, PURCHASES

AS_OF = dt.date(2020, 5, 20)


def test_totals_repeat_the_season_with_growth():
    known = {m: 10 + m % 12 for m in range(12)} | {m: 2 * (10 + m % 12) for m in range(12, 24)}
    assert predictions.monthly_totals_ahead(known, 23, 14) == [4.0 * (10 + i % 12) for i in range(12)] + [80.0, 88.0]
    assert predictions.monthly_totals_ahead({5: 4, 6: 8}, 6, 2) == [6.0, 6.0]
    assert predictions.monthly_totals_ahead({}, 6, 2) == [0.0, 0.0]


def test_forecast_beats_last_year_and_ignores_later_rows(spark, sf001):
    purchases = tables.purchases(spark, sf001)
    found = predictions.demand_forecast(purchases).toPandas()
    early = predictions.demand_forecast(purchases.where("created_at < '2020-01-01'")).toPandas()
    keys = ["product_id", "sa_month"]
    assert found.sort_values(keys).forecast.tolist() == pytest.approx(early.sort_values(keys).forecast.tolist())
    counted = purchases.where("product_id is not null").groupBy("product_id", F.date_format("created_at", "yyyy-MM").alias("sa_month")).count().toPandas()
    actual = counted.set_index(keys)["count"]
    n = actual.reindex(list(zip(found.product_id, found.sa_month)), fill_value=0).to_numpy()
    before = actual.reindex([(p, f"{int(m[:4]) - 1}{m[4:]}") for p, m in zip(found.product_id, found.sa_month)], fill_value=0).to_numpy()
    assert set(found.sa_month) == {f"2020-0{i}" for i in range(1, 7)}
    assert abs(found.forecast - n).sum() <= abs(before - n).sum()
    assert found.forecast.sum() == pytest.approx(n.sum(), rel=0.2)
    assert found.forecast.min() >= 0


def ranking(scores, bought):
    """Chance that a buyer scores higher than another customer; equal scores count half."""
    ranks = scores.rank()
    n = bought.sum()
    return (ranks[bought].sum() - n * (n + 1) / 2) / (n * (len(bought) - n))


def test_scores_rank_and_count_the_buyers(spark, sf001):
    purchases, people = tables.purchases(spark, sf001), tables.people(spark, sf001)
    day = F.to_date("created_at")
    facts = purchases.join(people.select(F.col("id").alias("user_id")).distinct(), "user_id", "left_semi").groupBy("user_id")
    facts = facts.agg(F.count_if(day <= AS_OF).alias("rows"), (F.count_if((day > AS_OF) & (day <= AS_OF + dt.timedelta(days=30))) > 0).alias("bought")).where("rows > 0")
    facts = facts.toPandas().set_index("user_id").sort_index()
    scores = predictions.repurchase_score(purchases, people).toPandas().set_index("user_id").sort_index().score
    assert scores.index.tolist() == facts.index.tolist()
    assert scores.between(0, 1).all()
    assert ranking(scores, facts.bought) >= ranking(facts.rows, facts.bought) - 0.02
    assert scores.sum() == pytest.approx(facts.bought.sum(), rel=0.3)
    early = predictions.repurchase_score(purchases.where(day <= AS_OF), people).toPandas().set_index("user_id").sort_index().score
    assert early.tolist() == pytest.approx(scores.tolist(), abs=1e-6)


def test_scores_without_anything_to_learn(spark):
    def buy(user, day):
        when = day and dt.datetime.fromisoformat(day)
        return (1, user, 1, None, None, None, 1, when, when or dt.datetime(2020, 1, 1))

    people = spark.createDataFrame([(1, "a", None), (1, "a", None), (2, "b", None)], PEOPLE)
    rows = [buy(1, "2020-05-20"), buy(1, None), buy(2, "2020-05-21"), buy(9, "2020-01-01"), buy(None, "2020-01-01")]
    found = predictions.repurchase_score(spark.createDataFrame(rows, PURCHASES), people).collect()
    assert [r.user_id for r in found] == [1]  # the other one first bought after the day
    assert 0 <= found[0].score <= 1
    assert predictions.repurchase_score(spark.createDataFrame([], PURCHASES), people).isEmpty()


def test_no_task_counts_most_buyers(spark, monkeypatch):
    monkeypatch.setattr(predictions, "ROWS_PER_TASK", 50, raising=False)
    purchases = spark.range(2000).selectExpr("id AS user_id", "TIMESTAMP_NTZ '2020-05-01 10:00:00' AS created_at")
    buyers = predictions.buyer_periods(purchases, spark.range(2000), predictions.AS_OF, 30)
    tasks = [r["count"] for r in buyers.groupBy(F.spark_partition_id().alias("task")).count().collect()]
    assert sum(tasks) == 2000 and max(tasks) < 200
