"""Visits of users to the site, kept from a stream of events in any order.

Each micro-batch writes two tables under its own number ``seq``, and replaces both when it is run again:

* ``events/seq=N``: the events that no earlier batch held, by day;
* ``visit_parts/seq=N``: these events summed for each user and stretch of time as long as the gap.

Events in one stretch are never further apart than the gap, so they belong to one visit whatever
arrives later. Visits are therefore made from the sums alone: a late event adds to its stretch or
brings a new one, which can extend a visit or join two.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailfold.sources import tables
from retailfold.sources.schemas import EVENTS
from retailfold.streaming.feed import state_dir

SEEN = "events"
PARTS = "visit_parts"
VISITS = "visits"
GAP_MINUTES = 30


def _sums(events: DataFrame, gap_minutes: int) -> DataFrame:
    """One row for each user and stretch of ``gap_minutes``; a very active user is summed before the shuffle."""
    micros = F.unix_micros(F.col("ts").cast("timestamp"))
    is_purchase = F.col("event_type") == "purchase"
    return events.groupBy("user_id", F.floor(micros / (gap_minutes * 60_000_000)).alias("stretch")).agg(
        F.min("ts").alias("started_at"),
        F.max("ts").alias("ended_at"),
        F.count("*").alias("events"),
        F.count_if(is_purchase).alias("purchases"),
        F.sum(F.when(is_purchase, F.col("value"))).alias("purchase_value"),
    )


def add_events(batch: DataFrame, seq: int, base: str, gap_minutes: int = GAP_MINUTES) -> None:
    """Write what one micro-batch adds. Events equal in all columns count once, also across batches."""
    spark = batch.sparkSession
    columns = [f.name for f in EVENTS.fields]
    day = F.to_date("ts").alias("day")
    new = tables.materialize(batch.where("user_id IS NOT NULL AND ts IS NOT NULL").select(*columns, day).distinct())
    seen_path = os.path.join(base, SEEN)
    if tables.path_exists(spark, seen_path):
        seen = spark.read.schema(f"{EVENTS.toDDL()}, seq INT, day DATE").parquet(seen_path)
        days = [r.day for r in new.select("day").distinct().collect()]  # calendar days: the lookup reads these folders only
        seen = seen.where((F.col("seq") < seq) & F.col("day").isin(days)).select(*[F.col(c).alias(f"seen_{c}") for c in columns])
        same = [F.col(c).eqNullSafe(F.col(f"seen_{c}")) for c in columns]
        new = tables.materialize(new.join(seen, same, "left_anti"))
    new.repartitionByRange("day", "ts").write.mode("overwrite").partitionBy("day").parquet(os.path.join(seen_path, f"seq={seq}"))
    _sums(new, gap_minutes).write.mode("overwrite").parquet(os.path.join(base, PARTS, f"seq={seq}"))


def visits(parts: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """One row for each visit, from the sums that all batches wrote."""
    total = parts.groupBy("user_id", "stretch").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        *[F.sum(c).alias(c) for c in ("events", "purchases", "purchase_value")],
    )
    in_order = Window.partitionBy("user_id").orderBy("stretch")
    pause = F.col("started_at") - F.lag("ended_at").over(in_order)
    starts = total.withColumn("starts", F.coalesce(pause > F.make_dt_interval(mins=F.lit(gap_minutes)), F.lit(True)).cast("int"))
    numbered = starts.withColumn("visit", F.sum("starts").over(in_order))
    return numbered.groupBy("user_id", "visit").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        *[F.sum(c).alias(c) for c in ("events", "purchases", "purchase_value")],
    ).drop("visit")


def stream_visits(spark: SparkSession, source_dir: str, base: str, gap_minutes: int = GAP_MINUTES, max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in the events that have arrived since the last run, then write and return the visits table.

    Events come from everything named ``events*.parquet`` in ``source_dir``. A run that was stopped
    goes on with the batch it was at.
    """
    reader = spark.readStream.schema(EVENTS).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = reader.parquet(os.path.join(source_dir, "events*.parquet")).writeStream
    writer = writer.foreachBatch(lambda batch, seq: add_events(batch, seq, base, gap_minutes))
    writer.option("checkpointLocation", os.path.join(base, "_checkpoint")).trigger(availableNow=True).start().awaitTermination()
    parts_path = os.path.join(base, PARTS)
    schema = _sums(spark.createDataFrame([], EVENTS), gap_minutes).schema
    parts = spark.read.schema(schema).parquet(parts_path) if tables.path_exists(spark, parts_path) else spark.createDataFrame([], schema)
    return tables.publish(visits(parts, gap_minutes), VISITS, base)


def run_stream_visits(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return stream_visits(spark, data_dir, state_dir(spark, data_dir, "stream_visits", out_dir))


STREAM_VISITS_SQL = """
WITH e AS (SELECT DISTINCT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
s AS (SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > INTERVAL 30 MINUTES, true) AS starts FROM e),
v AS (SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY user_id ORDER BY ts RANGE UNBOUNDED PRECEDING) AS visit FROM s)
SELECT user_id, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS events,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases, sum(value) FILTER (WHERE event_type = 'purchase') AS purchase_value
FROM v GROUP BY user_id, visit
"""
