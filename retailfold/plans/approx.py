"""Approximate quantiles and distinct counts for large groups.

Exact quantiles need every value of a group in one place, and exact distinct
counts need every distinct value; both grow with the data. The sketches used
here (Spark's ``percentile_approx``, a Greenwald-Khanna summary, and
``hll_sketch_agg``, HyperLogLog) have buffers of bounded size that are
merged map-side, so a product holding a tenth of all purchases costs no more
memory than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailfold.functions.columns import MONEY_SUM
from retailfold.sources import tables

# percentile_approx accuracy: the rank error is at most n / accuracy
QUANTILE_ACCURACY = 10_000
# the distinct-count sketch has 2**14 registers: a standard error below 1%, and near exact counts for small groups
DISTINCT_LOG2_REGISTERS = 14


def approx_total_quartiles(purchases: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per product, approximate 25th, 50th and 75th percentiles of purchase totals."""
    rows = purchases.where(F.col("product_id").isNotNull() & F.col("total").isNotNull())
    q = rows.groupBy("product_id").agg(F.percentile_approx("total", [0.25, 0.5, 0.75], accuracy).alias("_q"))
    return q.select(
        "product_id",
        F.col("_q")[0].cast("decimal(18,4)").alias("q25"),
        F.col("_q")[1].cast("decimal(18,4)").alias("q50"),
        F.col("_q")[2].cast("decimal(18,4)").alias("q75"),
    )


def approx_distinct_buyers(purchases: DataFrame, log2_registers: int = DISTINCT_LOG2_REGISTERS) -> DataFrame:
    """Per product, an estimate of the number of distinct known buyers."""
    rows = purchases.where(F.col("product_id").isNotNull())
    sketch = F.hll_sketch_agg("user_id", log2_registers)
    return rows.groupBy("product_id").agg(F.hll_sketch_estimate(sketch).cast("long").alias("buyers"))


def approx_spend_quantiles(purchases: DataFrame, accuracy: int = QUANTILE_ACCURACY, tiles: int = 10) -> DataFrame:
    """Approximate decile edges (p = 0.1 .. 0.9) of per-buyer spend."""
    spend = (
        purchases.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.sum("total").alias("amount"))
        .where(F.col("amount").isNotNull())
    )
    ps = [round(i / tiles, 10) for i in range(1, tiles)]
    edges = spend.agg(F.percentile_approx("amount", ps, accuracy).alias("_e"))
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in ps]).alias("p"), F.col("_e").alias("amount"))
    return edges.select(F.inline(pairs)).select(
        F.col("p").cast("double").alias("p"), F.col("amount").cast(MONEY_SUM).alias("amount")
    )


def run_approx_total_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_total_quartiles(tables.purchases(spark, data_dir))


def run_approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_buyers(tables.purchases(spark, data_dir))


def run_approx_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_spend_quantiles(tables.purchases(spark, data_dir))
