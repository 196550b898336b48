"""Reading the raw tables and publishing result tables.

Inputs are Parquet files named ``<table>.parquet`` under a data directory. They
are read with the declared schemas from :mod:`retailfold.sources.schemas`; the
nullability flags of the declared schema are not enforced by Spark, which is why
the cleaning jobs test for nulls themselves.

Results that a dashboard or a later job reads are written as Parquet tables
under an output directory. When a caller gives none, the directory comes from
the session: ``spark.retailfold.output.dir`` if set, else a folder in the
session's table warehouse (``spark.sql.warehouse.dir``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailfold.sources.schemas import SCHEMAS


class SchemaMismatchError(ValueError):
    """A source file cannot be read with the declared schema."""


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, in whatever store it names."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()).exists(location)


def _field_types(schema: T.StructType) -> dict[str, T.DataType]:
    return {f.name.lower(): f.dataType for f in schema.fields}


def check_schema(spark: SparkSession, path: str, expected: T.StructType) -> None:
    """Fail unless the file at ``path`` has every declared column with its declared type.

    Only the footer is read, so the check costs one metadata lookup per file.
    """
    found = _field_types(spark.read.parquet(path).schema)
    problems = []
    for field in expected.fields:
        actual = found.get(field.name.lower())
        if actual is None:
            problems.append(f"missing column {field.name}")
        elif actual != field.dataType:
            problems.append(f"{field.name} is {actual.simpleString()}, expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatchError(f"{path}: " + "; ".join(problems))


def read_table(spark: SparkSession, data_dir: str, name: str, *, validate: bool = False) -> DataFrame:
    """Read one raw table with its declared schema.

    The declared schema is passed to the reader, so only declared columns are
    scanned and Catalyst can prune further and push filters into the Parquet scan.
    """
    schema = SCHEMAS[name]
    path = table_path(data_dir, name)
    if validate:
        check_schema(spark, path, schema)
    return spark.read.schema(schema).parquet(path)


def purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "purchases")


def products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "products")


def people(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "people")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints, as named by the session.

    ``spark.checkpoint.dir`` when set; otherwise a folder in the session's
    table warehouse (``spark.sql.warehouse.dir``), which on a cluster is shared
    storage as well. Library code never invents a machine-local folder: every
    executor must see what another one wrote.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return os.path.join(warehouse, "_retailfold_checkpoints")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point reliable checkpoints at :func:`shared_dir` unless the context already has a folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and continue from the stored rows.

    Used for small reduced tables (scores per buyer and product, counts per
    product and day) that several later steps read: they are computed once
    instead of once per reader, and a lost executor does not send the job back
    to the raw purchases.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


# Largest size a side table may have to be broadcast. Above it the join is left
# to the planner (sort-merge or adaptive broadcast).
BROADCAST_MAX_BYTES = 128 << 20


def size_in_bytes(df: DataFrame) -> int:
    """Measured size of the rows: the bytes of every text, 16 for each row and value, and 16 for each item of an array and each of its fields."""
    row = F.lit(16).cast("long")
    for field in df.schema.fields:
        row = row + F.lit(16)
        if isinstance(field.dataType, T.StringType):
            row = row + F.coalesce(F.octet_length(field.name), F.lit(0))
        elif isinstance(field.dataType, T.ArrayType):
            values = 1 + len(getattr(field.dataType.elementType, "fields", []))
            row = row + 16 * values * F.greatest(F.size(field.name), F.lit(0))
    return df.agg(F.sum(row)).first()[0] or 0


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """``df`` marked for broadcast when its rows take at most ``max_bytes``, else unchanged.

    For small side tables derived from checkpoints or aggregates, whose size
    the planner cannot estimate before running them.
    """
    return F.broadcast(df) if size_in_bytes(df) <= max_bytes else df


def output_dir(spark: SparkSession) -> str:
    """Where result tables go: ``spark.retailfold.output.dir``, else the session's warehouse."""
    configured = spark.conf.get("spark.retailfold.output.dir", None)
    if configured:
        return configured
    return os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "retailfold")


def publish(df: DataFrame, name: str, out_dir: str | None = None, *, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as the Parquet table ``name`` (replacing it) and return the written table.

    Reading the table back cuts the lineage, so later steps and retried tasks
    start from the stored rows instead of recomputing the whole plan.
    """
    spark = df.sparkSession
    base = out_dir or output_dir(spark)
    path = os.path.join(base, name)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(path)
