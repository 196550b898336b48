"""The dashboard's tables, rebuilt together from one cleaned copy of the purchase feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailfold.operators.cleaning import keep_first_per_key, split_purchases
from retailfold.plans import segments, trends
from retailfold.sources import releases, tables

#: The group of releases that refreshes make.
DASHBOARD = "dashboard"
#: The column whose sum is a table's revenue; tables without one have none.
REVENUE = {
    "fan_chart": None,
    "z_chart": "monthly",
    "decile_analysis": "group_amount",
    "abc_analysis": "product_amount",
    "rollup_histogram": None,
    "rfm_scores": "monetary",
    "nps": None,
}


def counted_once(purchases: DataFrame) -> DataFrame:
    """What the dashboard counts: one row per purchase id that has a buyer, a product and a time.

    Of several rows the earliest arrival counts, then the smallest values, missing ones last.
    """
    usable, _ = split_purchases(purchases)
    order = ("loaded_at", "total", "quantity", "user_id", "product_id", "subtotal", "tax", "created_at")
    return keep_first_per_key(usable, ["id"], order).select("user_id", "product_id", "total", "created_at")


def refresh_dashboard(spark: SparkSession, in_dir: str, out_dir: str, year: int = 2017, as_of: dt.date = segments.AS_OF) -> DataFrame:
    """Rebuild all dashboard tables and make them current at once; returns ``table_name, row_count, revenue``.

    The cleaned purchases are written first, as table ``purchases`` of the same release, with the four
    columns that the charts need: seven reads of these replace seven cleanings of the raw feed, and the
    figures can be traced to them. Exact copies of purchases or people change nothing. If any step fails,
    readers keep all tables of the refresh before (see :mod:`retailfold.sources.releases`).
    """
    products = tables.products(spark, in_dir)
    people = tables.materialize(tables.people(spark, in_dir).select("id").distinct())
    builders = {
        "purchases": lambda _: counted_once(tables.purchases(spark, in_dir)),
        "fan_chart": lambda done: trends.fan_chart(done["purchases"], products),
        "z_chart": lambda done: trends.z_chart(done["purchases"], products, year),
        "decile_analysis": lambda done: segments.decile_analysis(done["purchases"], people),
        "abc_analysis": lambda done: segments.abc_analysis(done["purchases"], products),
        "rollup_histogram": lambda done: trends.rollup_histogram(done["purchases"]),
        "rfm_scores": lambda done: segments.rfm_scores(segments.rfm_metrics(done["purchases"], people, as_of)),
        "nps": lambda done: segments.nps(done["purchases"], people, products),
    }
    written = releases.publish_release(spark, out_dir, DASHBOARD, builders, database=DASHBOARD)
    report = None
    for name, amount in REVENUE.items():
        revenue = F.sum(amount) if amount else F.lit(None)
        row = written[name].agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"), revenue.cast("decimal(38,4)").alias("revenue"))
        report = row if report is None else report.union(row)
    return report


def read_dashboard_table(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """A dashboard table as of the newest complete refresh."""
    return releases.read_release(spark, out_dir, DASHBOARD, name)


_TABLE_SQL = {
    "fan_chart": trends.FAN_CHART_SQL,
    "z_chart": trends.Z_CHART_SQL,
    "decile_analysis": segments.DECILE_ANALYSIS_SQL,
    "abc_analysis": segments.ABC_ANALYSIS_SQL,
    "rollup_histogram": trends.ROLLUP_HISTOGRAM_SQL,
    "rfm_scores": segments.RFM_SCORES_SQL,
    "nps": segments.NPS_SQL,
}

# the charts' own queries, over the cleaned purchases and one row per person
REFRESH_DASHBOARD_SQL = """
WITH counted AS (
  SELECT * FROM purchases WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND created_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at, total NULLS LAST, quantity NULLS LAST, user_id, product_id,
                                                  subtotal NULLS LAST, tax NULLS LAST, created_at) = 1
), persons AS (SELECT DISTINCT ON (id) * FROM people)
""" + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count, CAST({f'sum({amount})' if amount else 'NULL'} AS DECIMAL(38,4)) AS revenue FROM ("
    + _TABLE_SQL[name].replace("purchases", "counted").replace("people", "persons")
    + ")"
    for name, amount in REVENUE.items()
)


def run_refresh_dashboard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, year: int = 2017, as_of: dt.date = segments.AS_OF
) -> DataFrame:
    return refresh_dashboard(spark, data_dir, out_dir or tables.output_dir(spark), year, as_of)
