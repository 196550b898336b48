"""Several tables published as one unit, a release.

The tables of a group are written under ``<out_dir>/<group>/<release>/<name>``. Only when all of them are
complete is the release recorded in ``<out_dir>/_<group>``, in one small file, and readers go by the newest
record. A run that fails midway is therefore never seen: every table of the release before stays in place.
Older releases are kept for readers that have just opened them; :func:`superseded` lists what may be removed.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Callable, Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailfold.sources import tables


def _records(group: str) -> str:
    return f"_{group}"


def publish_release(
    spark: SparkSession,
    out_dir: str,
    group: str,
    builders: Mapping[str, Callable[[dict[str, DataFrame]], DataFrame]],
    database: str | None = None,
) -> dict[str, DataFrame]:
    """Write one table after the other, then make all of them current at once; returns the written tables.

    Each builder gets the tables written before it. With ``database`` the catalogue's tables
    ``<database>.<name>`` are pointed at the release after it is recorded.
    """
    release = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]
    written: dict[str, DataFrame] = {}
    for name, build in builders.items():
        written[name] = tables.publish(build(written), os.path.join(group, release, name), out_dir)
    record = spark.createDataFrame([(release, ",".join(written))], "load_id string, tables string")
    record.coalesce(1).write.mode("append").parquet(os.path.join(out_dir, _records(group)))
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
        for name, table in written.items():
            _point_table(spark, f"`{database}`.`{name}`", os.path.dirname(unquote(table.inputFiles()[0])), table)
    return written


def _point_table(spark: SparkSession, name: str, location: str, written: DataFrame) -> None:
    """Make the catalogue's table ``name`` show the files at ``location``; files it showed before stay where they are."""
    if spark.catalog.tableExists(name):
        place = location.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{place}'")
        spark.catalog.refreshTable(name)
    else:
        spark.catalog.createTable(name, location, "parquet", written.schema)


def current_release(spark: SparkSession, out_dir: str, group: str) -> str | None:
    """The newest complete release under ``out_dir``; None before the first one."""
    path = os.path.join(out_dir, _records(group))
    if not tables.path_exists(spark, path):
        return None
    return spark.read.parquet(path).agg(F.max("load_id")).first()[0]


def read_release(spark: SparkSession, out_dir: str, group: str, name: str) -> DataFrame:
    """A table as of the newest complete release."""
    release = current_release(spark, out_dir, group)
    if release is None:
        raise FileNotFoundError(f"no complete release of {group} under {out_dir}")
    return spark.read.parquet(os.path.join(out_dir, group, release, name))


def superseded(spark: SparkSession, out_dir: str, group: str) -> list[str]:
    """Folders of complete releases older than the current one, oldest first: they may be removed once nobody reads them."""
    path = os.path.join(out_dir, _records(group))
    if not tables.path_exists(spark, path):
        return []
    releases = sorted(r.load_id for r in spark.read.parquet(path).select("load_id").collect())
    return [os.path.join(out_dir, group, release) for release in releases[:-1]]
