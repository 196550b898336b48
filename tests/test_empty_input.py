"""Every job runs on empty tables and returns its columns with sensible empty results."""

import os
import tempfile

import pytest

from retailfold.jobs import JOBS
from retailfold.sources.schemas import SCHEMAS

# one-row answers that must still hold a row when there is no data
ONE_ROW = {"nps", "quality_report", "violation_rate", "revenue_summary", "most_frequent_buyer", "median_tax"}
FIXED_ROWS = {"uniqueness_check": 2, "rfm_rank_matrix": 5, "rfm_rank_matrix_by_users": 5, "load_typed_tables": 3, "refresh_dashboard": 7, "z_chart_calendar": 12}


@pytest.fixture(scope="module")
def empty_dir(spark):
    folder = tempfile.mkdtemp(prefix="retailfold-empty-")
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_on_empty_tables(spark, empty_dir, name):
    result = JOBS[name](spark, empty_dir).collect()
    if name in ONE_ROW:
        assert len(result) == 1
    elif name in FIXED_ROWS:
        assert len(result) == FIXED_ROWS[name]
    elif name == "completeness_rate":
        assert len(result) == 9 and all(r.rate is None for r in result)
    elif name == "approx_spend_quantiles":
        assert all(r.amount is None for r in result)
    else:
        assert result == [], result[:3]
