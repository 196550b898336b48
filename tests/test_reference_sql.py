"""Every job with a reference query gives the same rows as DuckDB over the same files."""

import importlib
import os

import pytest

from oracle import assert_same_rows
from conftest import data_root
from retailfold.jobs import JOBS

# jobs whose reference query lives under another name
SHARED_SQL = {
    "stream_purchase_ingest": ("retailfold.plans.hygiene", "CLEAN_PURCHASES_SQL"),
    "incremental_load_purchases": ("retailfold.plans.hygiene", "CLEAN_PURCHASES_SQL"),
    "drop_missing": ("retailfold.plans.hygiene", "DROP_MISSING_SQL"),
}
# no exact reference query: approximate or learned by design, any rows allowed, or compared in a test of its own
WITHOUT_SQL = {"approx_total_quartiles", "approx_distinct_buyers", "approx_spend_quantiles", "purchase_preview", "demand_forecast", "repurchase_score", "duplicate_people", "buying_sequences", "match_returns"}


def reference_sql(name: str) -> str:
    if name in SHARED_SQL:
        module, const = SHARED_SQL[name]
        return getattr(importlib.import_module(module), const)
    module = importlib.import_module(JOBS[name].__module__)
    return getattr(module, f"{name.upper()}_SQL")


NAMES = sorted(n for n in JOBS if n not in WITHOUT_SQL)


def test_every_job_has_a_reference_or_a_reason():
    for name in NAMES:
        assert reference_sql(name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference(spark, name, folder):
    data_dir = os.path.join(data_root(), folder)
    assert_same_rows(JOBS[name](spark, data_dir), reference_sql(name), data_dir)
