"""Keeping the purchase tables current as the feed arrives: stream and incremental runs.

Both ways of ingesting cut the feed into *slices* (a micro-batch of the stream,
or the rows of one scheduled run) and hand each slice to :func:`merge_slice`,
which writes everything derived from it under one slice number ``seq``:

* ``purchases/seq=N``: rows kept for ids not kept by an earlier slice, one per
  id (earliest arrival, then smallest total, then smallest quantity);
* ``purchases_quarantine/seq=N``: rows lacking buyer, product or time, with the reason;
* ``purchase_ids/seq=N``: ids first seen in this slice, with their first arrival;
* ``monthly_parts/seq=N``: revenue and rows per product and month of the newly kept rows;
* ``quality_parts/seq=N``: arrival-day counts of the slice's rows.

Every write replaces exactly its own ``seq=N`` folder, and a slice only reads
what slices before it wrote. Replaying a slice (a micro-batch re-run after a
failure, or a scheduled run retried) therefore rewrites the same folders with
the same rows: nothing is lost or counted twice. For streams the slice number
is the micro-batch id, which Structured Streaming's checkpoint makes stable
across restarts; for runs it is the next number after the last committed run.

Derived tables (monthly sales, daily quality) are the sums of their parts, so
late rows simply land in the part of the slice in which they arrive and are
added to their purchase month.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailfold.functions.columns import MONEY_SUM, month_number, month_text
from retailfold.operators.cleaning import PURCHASE_PICK_ORDER, keep_first_per_key, split_purchases
from retailfold.sources import tables
from retailfold.sources.schemas import PURCHASE_COLUMNS, PURCHASES

KEPT = "purchases"
QUARANTINE = "purchases_quarantine"
IDS = "purchase_ids"
MONTHLY = "monthly_parts"
QUALITY = "quality_parts"
RUNS = "_runs"
#: Columns of the tables kept in id blocks. A slice without rows leaves them without files that could tell.
BLOCK_COLUMNS = {KEPT: PURCHASES.fields, IDS: [PURCHASES["id"], T.StructField("first_loaded_at", T.TimestampNTZType())]}


# Id tables are partitioned by id block. Purchase ids rise with purchase time
# and rows arrive at most a few months late, so one slice touches a short range
# of blocks and its lookup of earlier slices reads only that range.
ID_BLOCK_SIZE = 1 << 20


def _id_block(c: str = "id"):
    return F.floor(F.col(c) / F.lit(ID_BLOCK_SIZE)).cast("long")


def _history(spark: SparkSession, base: str, name: str, before: int, blocks: tuple[int, int]) -> DataFrame | None:
    """Rows of slices numbered below ``before``, from the first to the last of ``blocks``; None when nothing was written yet."""
    df = _read_all(spark, base, name)
    if df is None:
        return None
    df = df.where(F.col("seq") < before)
    return df.where(F.col("id_block").between(*blocks)) if "id_block" in df.columns else df


def _write(df: DataFrame, base: str, name: str, seq: int, by_id_block: bool = False) -> None:
    target = os.path.join(base, name, f"seq={seq}")
    if by_id_block:
        # in ranges of ids every task holds few blocks, so it writes few files
        ranged = df.repartitionByRange("id").withColumn("id_block", _id_block())
        ranged.write.mode("overwrite").partitionBy("id_block").parquet(target)
    else:
        df.write.mode("overwrite").parquet(target)


def merge_slice(batch: DataFrame, seq: int, base: str) -> None:
    """Merge one slice of the raw feed into the tables under ``base`` (see module notes).

    The slice is persisted while its five outputs are derived from it and
    released at the end; the lookups against earlier slices are semi-joins
    that read only the id column of the history, and only in the id blocks
    the slice touches.
    """
    spark = batch.sparkSession
    batch = batch.select(*PURCHASE_COLUMNS).persist()
    try:
        good, bad = split_purchases(batch)
        _write(bad, base, QUARANTINE, seq)

        blocks = tuple(batch.agg(F.min(_id_block()), F.max(_id_block())).first())

        first_seen = batch.groupBy("id").agg(F.min("loaded_at").alias("first_loaded_at"))
        seen_before = _history(spark, base, IDS, seq, blocks)
        if seen_before is not None:
            old = seen_before.select("id").join(first_seen.select("id"), "id", "left_semi")
            first_seen = first_seen.join(old, "id", "left_anti")
        first_seen = first_seen.persist()
        _write(first_seen, base, IDS, seq, by_id_block=True)

        best = keep_first_per_key(good, ["id"], PURCHASE_PICK_ORDER)
        kept_before = _history(spark, base, KEPT, seq, blocks)
        if kept_before is not None:
            old = kept_before.select("id").join(best.select("id"), "id", "left_semi")
            best = best.join(old, "id", "left_anti")
        best = best.persist()
        _write(best, base, KEPT, seq, by_id_block=True)

        monthly = best.groupBy("product_id", month_number("created_at").alias("_m")).agg(
            F.sum("total").cast(MONEY_SUM).alias("total"), F.count(F.lit(1)).alias("n")
        ).select("product_id", month_text("_m").alias("sa_month"), "total", "n")
        _write(monthly, base, MONTHLY, seq)

        day = F.to_date("loaded_at")
        missing = F.col("user_id").isNull() | F.col("product_id").isNull() | F.col("created_at").isNull()
        late = F.col("created_at") < F.col("loaded_at") - F.expr("INTERVAL 24 HOURS")
        arrivals = batch.groupBy(day.alias("day")).agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(missing).alias("missing_rows"),
            F.count_if(F.coalesce(late, F.lit(False))).alias("late_rows"),
        )
        new_ids = first_seen.groupBy(F.to_date("first_loaded_at").alias("day")).agg(F.count(F.lit(1)).alias("new_ids"))
        quality = arrivals.join(new_ids, "day", "full").select(
            "day",
            F.coalesce("rows", F.lit(0)).alias("rows"),
            F.coalesce("missing_rows", F.lit(0)).alias("missing_rows"),
            F.coalesce("late_rows", F.lit(0)).alias("late_rows"),
            F.coalesce("new_ids", F.lit(0)).alias("new_ids"),
        )
        _write(quality, base, QUALITY, seq)
        best.unpersist()
        first_seen.unpersist()
    finally:
        batch.unpersist()


# ---------------------------------------------------------------- result tables


def _read_all(spark: SparkSession, base: str, name: str) -> DataFrame | None:
    path = os.path.join(base, name)
    if not tables.path_exists(spark, path):
        return None
    if name in BLOCK_COLUMNS:
        parts = [T.StructField("seq", T.IntegerType()), T.StructField("id_block", T.LongType())]
        return spark.read.schema(T.StructType(BLOCK_COLUMNS[name] + parts)).parquet(path)
    return spark.read.parquet(path)


def kept_purchases(spark: SparkSession, base: str) -> DataFrame:
    """The purchase table: one row per id, nine columns."""
    df = _read_all(spark, base, KEPT)
    if df is None:
        return spark.createDataFrame([], PURCHASES)
    return df.select(*PURCHASE_COLUMNS)


def quarantined_purchases(spark: SparkSession, base: str) -> DataFrame | None:
    return _read_all(spark, base, QUARANTINE)


def monthly_sales_table(spark: SparkSession, base: str) -> DataFrame:
    """Revenue and rows per product and month: the sum of the per-slice parts."""
    parts = _read_all(spark, base, MONTHLY)
    if parts is None:
        return spark.createDataFrame([], "product_id bigint, sa_month string, total decimal(28,4), n bigint")
    return parts.groupBy("product_id", "sa_month").agg(
        F.sum("total").cast(MONEY_SUM).alias("total"), F.sum("n").cast("long").alias("n")
    )


def quality_rates_table(spark: SparkSession, base: str) -> DataFrame:
    """Arrival-day counts: rows, missing, late and repeated rows."""
    parts = _read_all(spark, base, QUALITY)
    if parts is None:
        return spark.createDataFrame([], "day date, rows bigint, missing_rows bigint, late_rows bigint, repeat_rows bigint")
    sums = parts.groupBy("day").agg(
        F.sum("rows").alias("rows"),
        F.sum("missing_rows").alias("missing_rows"),
        F.sum("late_rows").alias("late_rows"),
        F.sum("new_ids").alias("new_ids"),
    )
    return sums.where(F.col("rows") > 0).select(
        "day",
        F.col("rows").cast("long").alias("rows"),
        F.col("missing_rows").cast("long").alias("missing_rows"),
        F.col("late_rows").cast("long").alias("late_rows"),
        (F.col("rows") - F.col("new_ids")).cast("long").alias("repeat_rows"),
    )


# ---------------------------------------------------------------- stream


def feed_stream(spark: SparkSession, source_dir: str, table: str = "purchases", max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw feed as a stream: everything named ``<table>*.parquet`` that arrives in ``source_dir``,
    single files as well as folders of part files, read with the declared schema.

    Files count however old they are: by default the source skips those dated a week before the newest.
    """
    reader = spark.readStream.schema(PURCHASES).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(os.path.join(source_dir, f"{table}*.parquet"))


def run_stream(
    spark: SparkSession,
    source_dir: str,
    base: str,
    *,
    table: str = "purchases",
    max_files_per_trigger: int | None = None,
    checkpoint: str | None = None,
    available_now: bool = True,
):
    """Run the feed stream into the tables under ``base``.

    With ``available_now`` the query processes what has arrived and stops
    (a scheduled catch-up); otherwise it keeps running and the caller gets the
    ``StreamingQuery``. The checkpoint records which files each micro-batch
    took, so a restart resumes after the last committed batch.
    """
    ckpt = checkpoint or os.path.join(base, "_checkpoint")
    writer = (
        feed_stream(spark, source_dir, table, max_files_per_trigger)
        .writeStream.foreachBatch(lambda df, batch_id: merge_slice(df, batch_id, base))
        .option("checkpointLocation", ckpt)
    )
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


# ---------------------------------------------------------------- scheduled runs


def _committed_runs(spark: SparkSession, base: str) -> DataFrame | None:
    return _read_all(spark, base, RUNS)


def incremental_load(spark: SparkSession, purchases: DataFrame, base: str) -> int | None:
    """One scheduled run: merge the rows that arrived after the last committed run.

    The run number and the arrival watermark come from the run log under
    ``base``. The run's outputs are written first and its log entry last, so a
    run that fails midway is simply repeated under the same number. Returns the
    run number, or None when there was nothing new.
    """
    runs = _committed_runs(spark, base)
    if runs is None:
        seq, since = 0, None
    else:
        last = runs.agg(F.max("seq").alias("seq"), F.max("max_loaded_at").alias("at")).first()
        seq, since = int(last["seq"]) + 1, last["at"]
    new = purchases if since is None else purchases.where(F.col("loaded_at") > F.lit(str(since)).cast("timestamp_ntz"))
    top = new.agg(F.max("loaded_at")).first()[0]
    if top is None:
        return None
    merge_slice(new, seq, base)
    log = spark.createDataFrame([(top,)], "max_loaded_at timestamp_ntz")
    _write(log, base, RUNS, seq)
    return seq


# ---------------------------------------------------------------- runners
# Every job keeps its own tables and checkpoint: jobs started at the same time never share a stream's state.


def state_dir(spark: SparkSession, data_dir: str, kind: str, out_dir: str | None) -> str:
    """The folder of one job's tables and checkpoint for one input folder."""
    root = out_dir or tables.output_dir(spark)
    tag = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:12]
    return os.path.join(root, kind, tag)


def run_stream_purchase_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    base = state_dir(spark, data_dir, "stream_purchase_ingest", out_dir)
    run_stream(spark, data_dir, base)
    return kept_purchases(spark, base)


def run_stream_monthly_sales(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    base = state_dir(spark, data_dir, "stream_monthly_sales", out_dir)
    run_stream(spark, data_dir, base)
    return monthly_sales_table(spark, base)


def run_stream_quality_rates(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    base = state_dir(spark, data_dir, "stream_quality_rates", out_dir)
    run_stream(spark, data_dir, base)
    return quality_rates_table(spark, base)


def run_incremental_load_purchases(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    base = state_dir(spark, data_dir, "incremental", out_dir)
    incremental_load(spark, tables.purchases(spark, data_dir), base)
    return kept_purchases(spark, base)


STREAM_QUALITY_RATES_SQL = """
WITH f AS (SELECT id, min(loaded_at) AS first_at FROM purchases GROUP BY id),
d AS (
  SELECT CAST(loaded_at AS DATE) AS day, count(*) AS rows,
         count(*) FILTER (WHERE user_id IS NULL OR product_id IS NULL OR created_at IS NULL) AS missing_rows,
         count(*) FILTER (WHERE created_at < loaded_at - INTERVAL 24 HOURS) AS late_rows
  FROM purchases GROUP BY 1
), n AS (SELECT CAST(first_at AS DATE) AS day, count(*) AS new_ids FROM f GROUP BY 1)
SELECT d.day, d.rows, d.missing_rows, d.late_rows, d.rows - coalesce(n.new_ids, 0) AS repeat_rows
FROM d LEFT JOIN n USING (day)
"""

STREAM_MONTHLY_SALES_SQL = """
WITH good AS (
  SELECT * FROM purchases WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND created_at IS NOT NULL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at, total ASC NULLS LAST, quantity ASC NULLS LAST,
                                              user_id, product_id, subtotal NULLS FIRST, tax NULLS FIRST,
                                              created_at) AS rn
  FROM good
)
SELECT product_id, strftime(created_at, '%Y-%m') AS sa_month, CAST(sum(total) AS DECIMAL(28,4)) AS total, count(*) AS n
FROM r WHERE rn = 1 GROUP BY 1, 2
"""
