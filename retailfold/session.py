"""A SparkSession configured for the retail jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs are tuned for.
#
# * Adaptive execution re-plans joins from the sizes it observes (a side is
#   broadcast only once it is measured under the broadcast threshold),
#   coalesces small shuffle partitions and splits skewed ones.
# * Shuffles start with many partitions and AQE merges them towards the
#   advisory size, so the same settings serve a small test and a full-size
#   run: a 100 TB feed shuffled at 256 MB per partition needs ~400k
#   partitions before coalescing, a 1 GB sample only a handful after it.
# * Scan splits of 256 MB keep Parquet tasks large enough to amortise
#   scheduling but small enough to fit executor memory.
# * Checkpoints written by the jobs (banded orderings, reduced pair inputs)
#   are removed by Spark's cleaner once nothing references them, so the shared
#   checkpoint folder does not grow run after run.
DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(app_name: str = "retailfold", master: str | None = None, conf: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with :data:`DEFAULTS` plus ``conf`` (``conf`` wins)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
