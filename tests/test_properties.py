"""Laws the analyses obey on the real tables, whatever the data holds."""

import math
import os

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from retailfold.operators import reshape
from retailfold.plans import basics, hygiene, segments, trends
from retailfold.sources import tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data(spark, request):
    d = os.path.join(data_root(), request.param)
    return tables.purchases(spark, d), tables.people(spark, d), tables.products(spark, d), d


def rows(df, *order):
    """The rows as sorted tuples; nulls sort first."""
    picked = df.select(*order) if order else df
    return sorted((tuple(r) for r in picked.collect()), key=lambda t: tuple((v is not None, v if v is not None else 0) for v in t))


def test_results_do_not_depend_on_band_count(data):
    purchases, people, products, _ = data
    a = segments.decile_analysis(purchases, people, bands=1)
    b = segments.decile_analysis(purchases, people, bands=7)
    assert rows(a, "decile", "n_users", "group_amount") == rows(b, "decile", "n_users", "group_amount")
    c = segments.abc_by_product(purchases, products, bands=1)
    d = segments.abc_by_product(purchases, products, bands=5)
    assert rows(c, "product_id", "abc_rank") == rows(d, "product_id", "abc_rank")
    e = basics.purchase_rank_in_product(purchases, bands=2)
    f = basics.purchase_rank_in_product(purchases, bands=9)
    assert rows(e) == rows(f)


def test_unpivot_then_pivot_is_the_sheet(spark, data):
    *_, d = data
    sheet = tables.read_table(spark, d, "qualification_sheet")
    long = hygiene.unpivot_qualifications(sheet)
    assert long.count() == 3 * sheet.count()
    wide = reshape.pivot_values(
        long, ["id"], "slot", [1, 2, 3], F.first("qualification_id"), ["qualification_id_1", "qualification_id_2", "qualification_id_3"]
    )
    assert rows(wide) == rows(sheet)


def test_decile_shares_and_fan_chart_base(data):
    purchases, people, products, _ = data
    deciles = segments.decile_analysis(purchases, people).orderBy("decile").collect()
    assert math.isclose(sum(r.total_ratio for r in deciles), 100.0, rel_tol=1e-9)
    sizes = [r.n_users for r in deciles]
    assert max(sizes) - min(sizes) <= 1 and sizes == sorted(sizes, reverse=True)
    fan = trends.fan_chart(purchases, products)
    first = fan.groupBy("product_id").agg(F.min("sa_month").alias("m"))
    firsts = fan.join(first, (fan.product_id == first.product_id) & (fan.sa_month == first.m))
    assert all(r.rate is None or r.rate == 100.0 for r in firsts.select("rate").collect())


def test_rfm_matrix_by_users_sums_to_buyers(data):
    purchases, people, _, _ = data
    scores = segments.rfm_scores(segments.rfm_metrics(purchases, people))
    n = scores.count()
    matrix = segments.rfm_rank_matrix(scores, "users").collect()
    for dim in ("r", "f", "m"):
        assert sum(getattr(r, dim) for r in matrix) == n
    cells = segments.rfm_segments(scores)
    assert cells.agg(F.sum("n")).first()[0] == n


def test_rfm_before_as_of_never_has_negative_recency(data):
    purchases, people, _, _ = data
    scores = segments.rfm_scores(segments.rfm_metrics(purchases, people, only_until_as_of=True))
    assert scores.where("recency < 0").count() == 0
    everything = segments.rfm_scores(segments.rfm_metrics(purchases, people))
    assert everything.where("recency < 0").count() > 0  # the default keeps later purchases
