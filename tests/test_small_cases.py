"""Hand-built inputs with worked-out answers: boundaries, ties, gaps, nulls and empty input."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from retailfold.functions.columns import canonical_source, histogram_bucket
from retailfold.operators import cleaning, quality
from retailfold.plans import basics, hygiene, segments, trends
from retailfold.sources.schemas import PEOPLE, PRODUCTS, PURCHASES

T0 = dt.datetime(2020, 1, 15, 10, 0)


def purchase(id, user, product, total, quantity=1, created=T0, loaded=None, tax="8"):
    total_d = None if total is None else Decimal(str(total))
    return (
        id,
        user,
        product,
        total_d,
        None if tax is None else Decimal(tax),
        total_d,
        quantity,
        created,
        loaded or (created or T0) + dt.timedelta(minutes=5),
    )


def frame(spark, rows, schema=PURCHASES):
    return spark.createDataFrame(rows, schema)


def test_rfm_score_boundaries(spark):
    as_of = segments.AS_OF
    people = frame(spark, [(u, f"p{u}", "Organic") for u in range(1, 7)], PEOPLE)
    rows = []
    # recency 32 -> 5, 33 -> 4, 120 -> 2, 121 -> 1; frequency 2 -> 2, 10 -> 5
    rows.append(purchase(1, 1, 1, 50000, created=dt.datetime.combine(as_of - dt.timedelta(days=32), dt.time(23))))
    rows.append(purchase(2, 2, 1, 49999.99, created=dt.datetime.combine(as_of - dt.timedelta(days=33), dt.time(1))))
    rows += [purchase(3, 3, 1, 1000, created=dt.datetime.combine(as_of - dt.timedelta(days=120), dt.time(0)))] * 2
    rows += [purchase(4, 4, 1, 200, created=dt.datetime.combine(as_of - dt.timedelta(days=121), dt.time(0)))] * 10
    rows.append(purchase(5, 5, 1, None, created=None))
    rows.append(purchase(6, 6, 1, -5, created=dt.datetime.combine(as_of + dt.timedelta(days=3), dt.time(0))))
    scores = {r.user_id: r for r in segments.rfm_scores(segments.rfm_metrics(frame(spark, rows), people)).collect()}
    assert (scores[1].recency, scores[1].r, scores[1].m) == (32, 5, 5)
    assert (scores[2].recency, scores[2].r, scores[2].m) == (33, 4, 4)
    assert (scores[3].recency, scores[3].r, scores[3].f) == (120, 2, 2)
    assert (scores[4].recency, scores[4].r, scores[4].f, scores[4].m) == (121, 1, 5, 2)
    assert (scores[5].recent_date, scores[5].recency, scores[5].frequency, scores[5].r, scores[5].m) == (None, None, 0, 1, 1)
    assert (scores[6].recency, scores[6].r, scores[6].m) == (-3, 5, 1)


def test_rank_matrix_counts_cells_and_users(spark):
    scores = spark.createDataFrame([(5, 5, 5), (5, 5, 5), (1, 2, 3)], "r int, f int, m int")
    cells = {r["rank"]: (r.r, r.f, r.m) for r in segments.rfm_rank_matrix(scores, "cells").collect()}
    users = {r["rank"]: (r.r, r.f, r.m) for r in segments.rfm_rank_matrix(scores, "users").collect()}
    assert cells == {5: (1, 1, 1), 4: (0, 0, 0), 3: (0, 0, 1), 2: (0, 1, 0), 1: (1, 0, 0)}
    assert users == {5: (2, 2, 2), 4: (0, 0, 0), 3: (0, 0, 1), 2: (0, 1, 0), 1: (1, 0, 0)}


def test_abc_boundaries_are_exact_and_ties_share_a_class(spark):
    # totals 70, 20, 5, 5 out of 100: cumulative 70 (A, exactly on the bound), 90 (B), 100, 100 (C, tied)
    products = frame(spark, [(1, "a", 4.0), (2, "b", 4.0), (3, "c", 4.0), (4, "d", 4.0), (5, None, 1.0)], PRODUCTS)
    rows = [purchase(1, 1, 1, 70), purchase(2, 1, 2, 20), purchase(3, 1, 3, 5), purchase(4, 1, 4, 5)]
    got = {r.product_id: (r.cumulative_ratio, r.abc_rank) for r in segments.abc_by_product(frame(spark, rows), products).collect()}
    assert got == {1: (70.0, "A"), 2: (90.0, "B"), 3: (100.0, "C"), 4: (100.0, "C")}


def test_abc_leader_above_seventy_is_not_a(spark):
    products = frame(spark, [(1, "a", 4.0), (2, "b", 4.0)], PRODUCTS)
    rows = [purchase(1, 1, 1, 80), purchase(2, 1, 2, 20)]
    got = {r.title: r.abc_rank for r in segments.abc_analysis(frame(spark, rows), products).collect()}
    assert got == {"a": "B", "b": "C"}


def test_histogram_bucket_edges(spark):
    df = spark.createDataFrame([(v,) for v in [None, 0.99, 1.0, 800.8, 800.79, 3999.99, 4000.0]], "x double")
    got = [r.b for r in df.select(histogram_bucket("x").alias("b")).collect()]
    assert got == [None, 0, 1, 2, 1, 5, 6]


def test_nps_keeps_one_row_when_a_class_is_empty(spark):
    people = frame(spark, [(1, "a", "Organic")], PEOPLE)
    products = frame(spark, [(1, "x", 4.5), (2, "y", 0.0), (3, "z", None)], PRODUCTS)
    rows = [purchase(1, 1, 1, 10), purchase(2, 1, 2, 10), purchase(3, 1, 3, 10)]
    (r,) = segments.nps(frame(spark, rows), people, products).collect()
    assert (r.total, r.promoters, r.detractors, r.nps) == (1, 1, 0, 1.0)
    (empty,) = segments.nps(frame(spark, []), people, products).collect()
    assert (empty.total, empty.ratio_promoters, empty.nps) == (0, None, None)


def test_decile_sizes_and_shares(spark):
    people = frame(spark, [(u, f"p{u}", "Organic") for u in range(1, 24)], PEOPLE)
    rows = [purchase(u, u, 1, u * 10) for u in range(1, 24)]
    got = segments.decile_analysis(frame(spark, rows), people).orderBy("decile").collect()
    assert [r.n_users for r in got] == [3, 3, 3, 2, 2, 2, 2, 2, 2, 2]
    assert got[0].group_amount == Decimal("660.0000")  # 230 + 220 + 210
    assert abs(sum(r.total_ratio for r in got) - 100.0) < 1e-9
    assert abs(got[-1].cumulative_ratio - 100.0) < 1e-9


def test_fan_chart_starts_at_100_and_skips_gaps(spark):
    products = frame(spark, [(1, "x", 4.0)], PRODUCTS)
    rows = [
        purchase(1, 1, 1, 50, created=dt.datetime(2019, 1, 3)),
        purchase(2, 1, 1, 150, created=dt.datetime(2019, 4, 3)),
        purchase(3, 1, 1, 0, created=dt.datetime(2019, 6, 3)),
    ]
    got = {r.sa_month: r.rate for r in trends.fan_chart(frame(spark, rows), products).collect()}
    assert got == {"2019-01": 100.0, "2019-04": 300.0, "2019-06": 0.0}
    ratio = {r.sa_month: r.last_month_ratio for r in trends.period_ratio(frame(spark, rows)).collect()}
    assert ratio == {"2019-01": None, "2019-04": 3.0, "2019-06": 0.0}


def test_filled_months_run_to_the_latest_month(spark):
    rows = [
        purchase(1, 1, 1, 50, created=dt.datetime(2019, 11, 3)),
        purchase(2, 1, 2, 10, created=dt.datetime(2020, 2, 3)),
    ]
    got = sorted((r.product_id, r.sa_month, r.n) for r in trends.monthly_sales_filled(frame(spark, rows)).collect())
    assert got == [(1, "2019-11", 1), (1, "2019-12", 0), (1, "2020-01", 0), (1, "2020-02", 0), (2, "2020-02", 1)]


def test_source_recode_laws(spark):
    # spellings as they appear in a dirty acquisition-channel column
    values = ["Facebook", " facebook ", "FB", "twtr", "TWITTER", "Google Ads", "IG", "", "  ", None, "Referral ", "organic"]
    df = spark.createDataFrame([(v,) for v in values], "source string")
    got = [r.s for r in df.select(canonical_source("source").alias("s")).collect()]
    assert got == ["Facebook", "Facebook", "Facebook", "Twitter", "Twitter", "Google", "Instagram", None, None, None, "Referral", "Organic"]


def test_padded_codes_and_fill_from_first_character(spark):
    rows = [purchase(1, 7, 1, 1), purchase(2, 123456789, 1, 1), purchase(3, None, 1, 1)]
    got = sorted((r.code or "", r.code_right or "") for r in basics.padded_user_codes(frame(spark, rows)).collect())
    assert got == [("", ""), ("00000007", "70000000"), ("12345678", "12345678")]
    products = frame(spark, [(123, None, 1.0), (7, None, 2.0), (8, "  ", 3.0)], PRODUCTS)
    titles = {r.id: r.title for r in hygiene.fill_title_from_id(products).collect()}
    assert titles == {123: "1", 7: "7", 8: "  "}


def test_fill_mean_without_known_values(spark):
    rows = [purchase(1, 1, 1, 1, quantity=None), purchase(2, 1, 1, 1, quantity=None)]
    got = [r.quantity for r in hygiene.fill_quantity_mean(frame(spark, rows)).collect()]
    assert got == [None, None]
    rows.append(purchase(3, 1, 1, 1, quantity=-2))
    rows.append(purchase(4, 1, 1, 1, quantity=5))
    got = sorted(r.quantity for r in hygiene.fill_quantity_mean(frame(spark, rows)).collect())
    assert got == [-2.0, 1.5, 1.5, 5.0]


def test_quality_measures_on_empty_and_null_input(spark):
    empty = frame(spark, [])
    (report,) = hygiene.purchase_quality_report(empty).collect()
    assert (report.rows, report.id_rate, report.id_unique) == (0, None, True)
    (rate,) = hygiene.negative_total_rate(empty).collect()
    assert rate.rate is None
    rows = [purchase(1, 1, 1, None), purchase(1, 1, 1, -1), purchase(2, 1, 1, 0)]
    signs = {r.sign: r.n for r in hygiene.total_sign_profile(frame(spark, rows)).collect()}
    assert signs == {-1: 2, 0: 1}
    keys = spark.createDataFrame([(None,), (None,), (1,)], "k long")
    assert quality.is_unique(keys, ["k"]).first().is_unique is False
    assert quality.is_unique(keys.where("k = 1 OR k IS NULL").limit(2), ["k"]).first() is not None


def test_clean_purchases_pick_and_quarantine(spark):
    late = T0 + dt.timedelta(hours=3)
    rows = [
        purchase(1, 1, 1, 20, loaded=late),
        purchase(1, 1, 1, 30, loaded=T0),  # earliest arrival wins over a smaller total
        purchase(2, 1, 1, 5, quantity=None),
        purchase(2, 1, 1, 5, quantity=2),  # equal arrival and total: smaller quantity, nulls last
        purchase(3, None, 1, 5),
        purchase(3, None, None, 5),
        purchase(4, 1, None, 5, created=None),
        purchase(5, 1, 1, 5, created=None),
    ]
    for i, r in enumerate(rows):
        if r[0] == 2:
            rows[i] = r[:8] + (T0,)
    kept, bad = cleaning.clean_purchases(frame(spark, rows))
    picked = {r.id: (r.total, r.quantity) for r in kept.collect()}
    assert picked == {1: (Decimal("30.0000"), 1), 2: (Decimal("5.0000"), 2)}
    reasons = sorted((r.id, r.reason) for r in bad.collect())
    assert reasons == [(3, "missing_user"), (3, "missing_user"), (4, "missing_product"), (5, "missing_time")]


def test_load_fails_on_schema_mismatch_and_keeps_old_tables(spark):
    work = tempfile.mkdtemp(prefix="retailfold-load-")
    good_in, bad_in, out = (os.path.join(work, d) for d in ("good", "bad", "out"))
    for d in (good_in, bad_in):
        os.makedirs(d)
    sample = frame(spark, [purchase(1, 1, 1, 10)])
    people = frame(spark, [(1, "a", "Organic")], PEOPLE)
    products = frame(spark, [(1, "x", 4.0)], PRODUCTS)
    for folder, purchases in ((good_in, sample), (bad_in, sample.withColumn("total", F.col("total").cast("double")))):
        purchases.write.parquet(os.path.join(folder, "purchases.parquet"))
        people.write.parquet(os.path.join(folder, "people.parquet"))
        products.write.parquet(os.path.join(folder, "products.parquet"))
    counts = {r.table_name: r.row_count for r in hygiene.load_typed_tables(spark, good_in, out).collect()}
    assert counts == {"purchases": 1, "products": 1, "people": 1}
    first = hygiene.current_load(spark, out)
    with pytest.raises(Exception):
        hygiene.load_typed_tables(spark, bad_in, out)
    assert hygiene.current_load(spark, out) == first
    loaded = hygiene.read_loaded_table(spark, out, "purchases")
    assert loaded.count() == 1
    assert loaded.schema["total"].dataType == PURCHASES["total"].dataType
    # a second good load becomes current as a whole
    hygiene.load_typed_tables(spark, good_in, out)
    assert hygiene.current_load(spark, out) > first
    assert hygiene.read_loaded_table(spark, out, "people").count() == 1
    # by its name too, a table holds the last complete load alone
    assert spark.table("typed.purchases").count() == 1
    with pytest.raises(Exception):
        hygiene.load_typed_tables(spark, bad_in, out)
    assert spark.table("typed.purchases").collect() == sample.collect()


def test_preview_rows_are_input_rows(spark):
    rows = [purchase(i, 1, 1, i) for i in range(1, 25)]
    df = frame(spark, rows)
    got = basics.purchase_preview(df).collect()
    assert len(got) == 10
    assert all(tuple(r) in set(rows) for r in got)
    assert len(basics.purchase_preview(df.limit(3)).collect()) == 3


def test_most_frequent_buyer_ties_and_nulls(spark):
    rows = [purchase(1, 5, 1, 1), purchase(2, 3, 1, 1), purchase(3, None, 1, 1), purchase(4, None, 1, 1), purchase(5, None, 2, 1)]
    (top,) = basics.most_frequent_buyer(frame(spark, rows)).collect()
    assert top.mode_user_id == 3
    per = {r.product_id: r.mode_user_id for r in basics.most_frequent_buyer_per_product(frame(spark, rows)).collect()}
    assert per == {1: 3, 2: None}
    (none,) = basics.most_frequent_buyer(frame(spark, rows[2:])).collect()
    assert none.mode_user_id is None


def test_abc_with_negative_and_zero_totals(spark):
    one = spark.createDataFrame([("a", -5)], "k string, amount int").select("k", F.col("amount").cast("decimal(28,4)").alias("product_amount"))
    assert segments.abc_classes(one, "k").first()["abc_rank"] == "C"
    none = spark.createDataFrame([("a", -5), ("b", 5)], "k string, amount int").select("k", F.col("amount").cast("decimal(28,4)").alias("product_amount"))
    assert [r["abc_rank"] for r in segments.abc_classes(none, "k").collect()] == [None, None]


def test_white_space_of_any_kind_is_stripped(spark):
    frame = spark.createDataFrame([("\tfb\u3000",)], "source string")
    assert frame.select(canonical_source("source")).first()[0] == "Facebook"
