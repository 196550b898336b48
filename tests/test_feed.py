"""Stream and incremental ingestion equal the batch cleaning however the feed is sliced."""

import os
import tempfile
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from oracle import assert_same_rows
from conftest import data_root
from retailfold.plans.hygiene import CLEAN_PURCHASES_SQL
from retailfold.sources import tables
from retailfold.sources.schemas import PURCHASES
from retailfold.streaming import feed


def arrival_cuts(spark, purchases, parts):
    qs = [i / parts for i in range(1, parts)]
    return purchases.agg(F.percentile_approx("loaded_at", qs, 1000)).first()[0]


def write_slices(purchases, cuts, folder):
    """Write the feed as files purchases-000.parquet, ... in arrival order."""
    bounds = [None, *cuts, None]
    paths = []
    for i, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
        part = purchases
        if lo is not None:
            part = part.where(F.col("loaded_at") > F.lit(lo))
        if hi is not None:
            part = part.where(F.col("loaded_at") <= F.lit(hi))
        tmp = os.path.join(folder, f"_tmp{i}")
        part.coalesce(1).write.mode("overwrite").parquet(tmp)
        (name,) = [f for f in os.listdir(tmp) if f.endswith(".parquet")]
        target = os.path.join(folder, f"purchases-{i:03d}.parquet")
        paths.append((os.path.join(tmp, name), target))
    return paths


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stream_in_slices_with_restart(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    purchases = tables.purchases(spark, data_dir)
    work = tempfile.mkdtemp(prefix="retailfold-feed-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    staged = write_slices(purchases, arrival_cuts(spark, purchases, 4), work)
    base = os.path.join(work, "tables")

    # first two files arrive, the stream catches up and stops
    for src, dst in staged[:2]:
        os.link(src, dst.replace(work, landing))
    feed.run_stream(spark, landing, base, max_files_per_trigger=1)
    # the rest arrives; the restarted stream resumes from its checkpoint
    for src, dst in staged[2:]:
        os.link(src, dst.replace(work, landing))
    feed.run_stream(spark, landing, base, max_files_per_trigger=1)
    # a third start finds nothing new and changes nothing
    feed.run_stream(spark, landing, base, max_files_per_trigger=1)

    assert_same_rows(feed.kept_purchases(spark, base), CLEAN_PURCHASES_SQL, data_dir)
    assert_same_rows(feed.monthly_sales_table(spark, base), feed.STREAM_MONTHLY_SALES_SQL, data_dir)
    assert_same_rows(feed.quality_rates_table(spark, base), feed.STREAM_QUALITY_RATES_SQL, data_dir)
    quarantine = feed.quarantined_purchases(spark, base)
    bad = purchases.where("user_id IS NULL OR product_id IS NULL OR created_at IS NULL").count()
    assert quarantine.count() == bad


def test_replayed_slice_changes_nothing(spark):
    data_dir = os.path.join(data_root(), "odd")
    purchases = tables.purchases(spark, data_dir)
    base = os.path.join(tempfile.mkdtemp(prefix="retailfold-replay-"), "tables")
    cut = arrival_cuts(spark, purchases, 2)[0]
    first = purchases.where(F.col("loaded_at") <= F.lit(cut))
    second = purchases.where(F.col("loaded_at") > F.lit(cut))
    feed.merge_slice(first, 0, base)
    feed.merge_slice(second, 1, base)
    feed.merge_slice(second, 1, base)  # a micro-batch re-run after a failure
    assert_same_rows(feed.kept_purchases(spark, base), CLEAN_PURCHASES_SQL, data_dir)
    assert_same_rows(feed.monthly_sales_table(spark, base), feed.STREAM_MONTHLY_SALES_SQL, data_dir)


def test_incremental_runs(spark):
    data_dir = os.path.join(data_root(), "odd")
    purchases = tables.purchases(spark, data_dir)
    base = os.path.join(tempfile.mkdtemp(prefix="retailfold-runs-"), "tables")
    cuts = arrival_cuts(spark, purchases, 3)
    seqs = []
    for cut in cuts:
        arrived = purchases.where(F.col("loaded_at") <= F.lit(cut))
        seqs.append(feed.incremental_load(spark, arrived, base))
    seqs.append(feed.incremental_load(spark, purchases, base))
    assert seqs == [0, 1, 2]
    assert feed.incremental_load(spark, purchases, base) is None  # nothing new: no run
    assert_same_rows(feed.kept_purchases(spark, base), CLEAN_PURCHASES_SQL, data_dir)
    ids = feed.kept_purchases(spark, base).groupBy("id").count().where("count > 1").count()
    assert ids == 0


def test_stream_reads_folder_tables_and_old_files(spark, sf0001, scratch_dir):
    """Part files in a folder are streamed, also when their dates lie far apart."""
    landing = os.path.join(scratch_dir, "folder-feed")
    feed_rows = tables.purchases(spark, sf0001)
    feed_rows.repartition(3).write.parquet(os.path.join(landing, "purchases.parquet"))
    parts = [f for f in os.scandir(os.path.join(landing, "purchases.parquet")) if f.name.endswith(".parquet")]
    os.utime(parts[0].path, (0, 86400))
    base = os.path.join(scratch_dir, "folder-feed-tables")
    feed.run_stream(spark, landing, base, max_files_per_trigger=1)
    expected = feed_rows.where("user_id is not null and product_id is not null and created_at is not null").select("id").distinct().count()
    assert feed.kept_purchases(spark, base).count() == expected


def test_slices_write_few_files(spark):
    """Ids over many blocks: about one file for each block and task, not one for each pair of them."""
    base = tempfile.mkdtemp(prefix="retailfold-files-")
    blocks = 40
    now = F.lit("2020-01-01 00:00:00").cast("timestamp_ntz")
    ids = spark.range(blocks * 50).select((F.col("id") * (feed.ID_BLOCK_SIZE // 50)).alias("id"))
    values = {"id": F.col("id"), "created_at": now, "loaded_at": now}
    batch = ids.select(*[values.get(f.name, F.lit(1)).cast(f.dataType).alias(f.name) for f in PURCHASES.fields])
    feed.merge_slice(batch, 0, base)
    files = spark.read.parquet(os.path.join(base, feed.KEPT)).inputFiles()
    assert blocks <= len(files) <= blocks + 8
    feed.merge_slice(batch, 1, base)
    assert feed.kept_purchases(spark, base).count() == blocks * 50


def test_stream_jobs_run_at_the_same_time(spark, sf0001):
    out = tempfile.mkdtemp(prefix="retailfold-streams-")
    jobs = {
        feed.run_stream_purchase_ingest: CLEAN_PURCHASES_SQL,
        feed.run_stream_monthly_sales: feed.STREAM_MONTHLY_SALES_SQL,
        feed.run_stream_quality_rates: feed.STREAM_QUALITY_RATES_SQL,
    }
    with ThreadPoolExecutor(3) as pool:
        results = list(pool.map(lambda job: job(spark, sf0001, out), jobs))
    for result, sql in zip(results, jobs.values()):
        assert_same_rows(result, sql, sf0001)
