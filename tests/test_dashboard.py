"""Dashboard tables change together or not at all."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from retailfold.plans import dashboard, segments
from retailfold.sources import releases, tables


@pytest.fixture(scope="module")
def data_dir(spark, sf0001):
    """The small tables, with every purchase and person stored twice."""
    folder = tempfile.mkdtemp(prefix="retailfold-dashboard-")
    for name in ("purchases", "people"):
        rows = tables.read_table(spark, sf0001, name)
        rows.union(rows).write.parquet(tables.table_path(folder, name))
    tables.products(spark, sf0001).write.parquet(tables.table_path(folder, "products"))
    return folder


def report(rows):
    return {r.table_name: (r.row_count, r.revenue) for r in rows.collect()}


def test_copies_change_nothing_and_revenues_agree(spark, sf0001, data_dir):
    out = tempfile.mkdtemp(prefix="retailfold-dashboard-")
    once, twice = (report(dashboard.refresh_dashboard(spark, folder, out)) for folder in (sf0001, data_dir))
    assert once == twice
    assert once["decile_analysis"][1] == once["rfm_scores"][1] > 0
    assert once["nps"] == (1, None)
    assert len(releases.superseded(spark, out, dashboard.DASHBOARD)) == 1


def test_failed_refresh_leaves_every_table_in_place(spark, sf0001, monkeypatch):
    out = tempfile.mkdtemp(prefix="retailfold-dashboard-")
    assert releases.superseded(spark, out, dashboard.DASHBOARD) == []
    with pytest.raises(FileNotFoundError):
        dashboard.read_dashboard_table(spark, out, "z_chart")
    dashboard.refresh_dashboard(spark, sf0001, out, year=2018, as_of=dt.date(2019, 1, 1))
    before = {name: sorted(map(str, dashboard.read_dashboard_table(spark, out, name).collect())) for name in dashboard.REVENUE}

    with monkeypatch.context() as patch:  # the sixth table of the next refresh fails while it is computed
        patch.setattr(segments, "rfm_scores", lambda metrics: metrics.withColumn("r", F.raise_error(F.lit("stopped")).cast("int")))
        with pytest.raises(Exception, match="stopped"):
            dashboard.refresh_dashboard(spark, sf0001, out, year=2019)
    assert {name: sorted(map(str, dashboard.read_dashboard_table(spark, out, name).collect())) for name in before} == before
    assert spark.table("dashboard.z_chart").first().sa_month.startswith("2018")

    dashboard.refresh_dashboard(spark, sf0001, out, year=2019)
    assert {r.sa_month[:4] for r in dashboard.read_dashboard_table(spark, out, "z_chart").collect()} == {"2019"}
    assert spark.table("dashboard.z_chart").first().sa_month.startswith("2019")
    (old,) = releases.superseded(spark, out, dashboard.DASHBOARD)
    assert os.path.isdir(old)
