"""Named jobs: every analysis as a callable of ``(spark, data_dir)`` returning a DataFrame.

Jobs that publish a table (dashboards, cleaned tables, profiles) write it under
the output folder of the session (``spark.retailfold.output.dir``) and return
the written table; the others return a lazy DataFrame for the caller to save or
inspect.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from retailfold.plans import affinity, approx, basics, customers, dashboard, hygiene, identities, ledger, predictions, profiles, segments, sequences, trends
from retailfold.streaming import feed, visits

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # loading, cleaning, reshaping
    "load_typed_tables": hygiene.run_load_typed_tables,
    "clean_purchases": hygiene.run_clean_purchases,
    "clean_people": hygiene.run_clean_people,
    "distinct_purchases": hygiene.run_distinct_purchases,
    "drop_missing": hygiene.run_drop_missing,
    "fill_quantity_constant": hygiene.run_fill_quantity_constant,
    "fill_title_from_id": hygiene.run_fill_title_from_id,
    "fill_quantity_mean": hygiene.run_fill_quantity_mean,
    "recode_source": hygiene.run_recode_source,
    "padded_key_join": hygiene.run_padded_key_join,
    "unpivot_qualifications": hygiene.run_unpivot_qualifications,
    "pivot_monthly_sales": trends.run_pivot_monthly_sales,
    # data quality
    "duplicate_keys": hygiene.run_duplicate_keys,
    "uniqueness_check": hygiene.run_uniqueness_check,
    "sign_profile": hygiene.run_sign_profile,
    "completeness_rate": hygiene.run_completeness_rate,
    "violation_rate": hygiene.run_violation_rate,
    "quality_report": hygiene.run_quality_report,
    # trends
    "monthly_sales": trends.run_monthly_sales,
    "monthly_sales_filled": trends.run_monthly_sales_filled,
    "product_moving_avg": trends.run_product_moving_avg,
    "product_moving_avg_filled": trends.run_product_moving_avg_filled,
    "product_prev_month": trends.run_product_prev_month,
    "period_ratio": trends.run_period_ratio,
    "product_month_neighbors": trends.run_product_month_neighbors,
    "fan_chart": trends.run_fan_chart,
    "z_chart": trends.run_z_chart,
    "z_chart_by_product": trends.run_z_chart_by_product,
    "z_chart_calendar": trends.run_z_chart_calendar,
    "monthly_rollup": trends.run_monthly_rollup,
    "monthly_cube": trends.run_monthly_cube,
    "rollup_histogram": trends.run_rollup_histogram,
    # segments
    "segment_overlap": segments.run_segment_overlap,
    "segment_union": segments.run_segment_union,
    "segment_except": segments.run_segment_except,
    "nps": segments.run_nps,
    "decile_analysis": segments.run_decile_analysis,
    "abc_analysis": segments.run_abc_analysis,
    "abc_by_product": segments.run_abc_by_product,
    "rfm_metrics": segments.run_rfm_metrics,
    "rfm_scores": segments.run_rfm_scores,
    "rfm_scores_today": segments.run_rfm_scores_today,
    "rfm_scores_before_as_of": segments.run_rfm_scores_before_as_of,
    "rfm_segments": segments.run_rfm_segments,
    "rfm_rank_matrix": segments.run_rfm_rank_matrix,
    "rfm_rank_matrix_by_users": segments.run_rfm_rank_matrix_by_users,
    # affinity
    "association_rules": affinity.run_association_rules,
    "association_rules_nonzero": affinity.run_association_rules_nonzero,
    "association_within_days": affinity.run_association_within_days,
    "interest_scores": affinity.run_interest_scores,
    "item_dot_similarity": affinity.run_item_dot_similarity,
    "product_unit_scores": affinity.run_product_unit_scores,
    "item_cosine_similarity": affinity.run_item_cosine_similarity,
    "also_bought": affinity.run_also_bought,
    "item_euclidean_distance": affinity.run_item_euclidean_distance,
    # everyday questions
    "price_with_tax": basics.run_price_with_tax,
    "purchases_after_date": basics.run_purchases_after_date,
    "id_and_low_tax": basics.run_id_and_low_tax,
    "id_or_low_tax": basics.run_id_or_low_tax,
    "product_id_like": basics.run_product_id_like,
    "scalar_subquery_match": basics.run_scalar_subquery_match,
    "conditional_amount": basics.run_conditional_amount,
    "buyer_product_titles": basics.run_buyer_product_titles,
    "purchases_with_titles_left": basics.run_purchases_with_titles_left,
    "user_revenue": basics.run_user_revenue,
    "worst_selling_products": basics.run_worst_selling_products,
    "revenue_summary": basics.run_revenue_summary,
    "most_frequent_buyer": basics.run_most_frequent_buyer,
    "most_frequent_buyer_per_product": basics.run_most_frequent_buyer_per_product,
    "median_tax": basics.run_median_tax,
    "purchase_rank_in_product": basics.run_purchase_rank_in_product,
    "high_tax_union_all": basics.run_high_tax_union_all,
    "greatest_id": basics.run_greatest_id,
    "rounded_product_revenue": basics.run_rounded_product_revenue,
    "purchase_preview": basics.run_purchase_preview,
    "padded_user_codes": basics.run_padded_user_codes,
    # approximate aggregates
    "approx_total_quartiles": approx.run_approx_total_quartiles,
    "approx_distinct_buyers": approx.run_approx_distinct_buyers,
    "approx_spend_quantiles": approx.run_approx_spend_quantiles,
    # dashboard
    "refresh_dashboard": dashboard.run_refresh_dashboard,
    # profiles
    "customer_profile": profiles.run_customer_profile,
    "product_profile": profiles.run_product_profile,
    "monthly_revenue_by_source": profiles.run_monthly_revenue_by_source,
    # customers
    "basket_rules": customers.run_basket_rules,
    "cohort_retention": customers.run_cohort_retention,
    "partner_revenue": customers.run_partner_revenue,
    "recommend_products": customers.run_recommend_products,
    "audit_purchases": customers.run_audit_purchases,
    "duplicate_people": identities.run_duplicate_people,
    "buying_sequences": sequences.run_buying_sequences,
    # ledger
    "repair_purchases": ledger.run_repair_purchases,
    "match_returns": ledger.run_match_returns,
    "partner_uplift": ledger.run_partner_uplift,
    # predictions
    "demand_forecast": predictions.run_demand_forecast,
    "repurchase_score": predictions.run_repurchase_score,
    # feed ingestion
    "stream_purchase_ingest": feed.run_stream_purchase_ingest,
    "stream_monthly_sales": feed.run_stream_monthly_sales,
    "stream_quality_rates": feed.run_stream_quality_rates,
    "incremental_load_purchases": feed.run_incremental_load_purchases,
    "stream_visits": visits.run_stream_visits,
}

#: Jobs whose result is a table that they have written under another name.
WRITE_THEIR_RESULT = {"clean_purchases", "clean_people", "stream_purchase_ingest", "incremental_load_purchases", "repair_purchases", "stream_visits"}

DESCRIPTIONS: dict[str, str] = {
    "load_typed_tables": "Copy raw purchases, products and people into typed tables (schema-checked first, versioned loads); row counts",
    "clean_purchases": "One row per purchase id (earliest arrival, then smallest amounts); unusable rows quarantined with a reason",
    "clean_people": "People dimension: one row per id, trimmed name, unified acquisition channel",
    "distinct_purchases": "Remove exact repeated rows of the purchase feed",
    "drop_missing": "Purchases that have a buyer, a product and a purchase time",
    "fill_quantity_constant": "Missing quantities replaced by 99",
    "fill_title_from_id": "Missing product titles replaced by the first digit of the product id",
    "fill_quantity_mean": "Missing quantities replaced by the mean known quantity",
    "recode_source": "People with their acquisition channel spelled canonically",
    "padded_key_join": "Partner memberships matched to people by zero-padded member code",
    "unpivot_qualifications": "Qualification sheet as one row per member and slot",
    "pivot_monthly_sales": "Each product's yearly revenue as twelve month columns",
    "duplicate_keys": "Purchase ids occurring on more than one row, with their row count",
    "uniqueness_check": "Whether purchase ids and people ids are free of repeats",
    "sign_profile": "Purchase rows by sign of total (missing total counted as negative)",
    "completeness_rate": "Share of purchase rows with a value, per column",
    "violation_rate": "Share of purchase rows with a negative total",
    "quality_report": "Row count, completeness, negative-total share and id uniqueness in one pass",
    "monthly_sales": "Revenue and purchase count per product and month",
    "monthly_sales_filled": "Monthly revenue per product with months without sales as zero",
    "product_moving_avg": "Six-month moving average of monthly revenue over months with sales",
    "product_moving_avg_filled": "Six-month moving average over calendar months, empty months as zero",
    "product_prev_month": "Monthly revenue beside the previous month with sales",
    "period_ratio": "Monthly revenue relative to the previous month with sales",
    "product_month_neighbors": "Monthly revenue beside the month two back and the next month with sales",
    "fan_chart": "Monthly revenue indexed to each product's first month (= 100); dashboard table",
    "z_chart": "Monthly, year-to-date and moving annual revenue for one year; dashboard table",
    "z_chart_by_product": "Z chart per product",
    "z_chart_calendar": "Z chart over calendar months, months without sales as zero",
    "monthly_rollup": "Revenue and counts by month and product with month subtotals and a grand total",
    "monthly_cube": "Revenue and counts for every subset of month and product",
    "rollup_histogram": "Equal-width histogram of the monthly rollup totals; dashboard table",
    "segment_overlap": "Products bought by customers of both of two acquisition channels",
    "segment_union": "Products bought by customers of either of two acquisition channels",
    "segment_except": "Products bought by customers of the first channel but none of the second",
    "nps": "Net promoter score over purchases weighted by product rating",
    "decile_analysis": "Buyers in ten equal groups by spend with revenue shares; dashboard table",
    "abc_analysis": "A/B/C classes of product titles by cumulative revenue share; dashboard table",
    "abc_by_product": "A/B/C classes of individual products",
    "rfm_metrics": "Recency, frequency and monetary value per buyer",
    "rfm_scores": "RFM scores 1-5 per buyer; written as a table",
    "rfm_scores_today": "RFM scores as of the day the job runs",
    "rfm_scores_before_as_of": "RFM scores counting only purchases made up to the as-of date",
    "rfm_segments": "Buyers per occupied RFM score cell",
    "rfm_rank_matrix": "Five-row summary counting occupied RFM cells per rank",
    "rfm_rank_matrix_by_users": "Five-row summary counting buyers per RFM rank",
    "association_rules": "Support, confidence and lift of every ordered product pair on the same day",
    "association_rules_nonzero": "Same-day association measures for pairs that share at least one day",
    "association_within_days": "Association measures for pairs bought by one buyer within 30 days",
    "interest_scores": "A buyer's interest in each product, from purchase quantities",
    "item_dot_similarity": "Ranked dot-product similarity between products",
    "product_unit_scores": "Interest scores scaled to unit length per product",
    "item_cosine_similarity": "Ranked cosine similarity between products, self pairs included",
    "also_bought": "For each product, the ten most similar other products",
    "item_euclidean_distance": "Euclidean distance between products' interest vectors",
    "price_with_tax": "Subtotal with tax added, exact",
    "purchases_after_date": "Purchases after 2018-11-11 00:00",
    "id_and_low_tax": "Purchases with id above 70 and tax below 4%",
    "id_or_low_tax": "Purchases with id above 70 or tax below 4%",
    "product_id_like": "Purchases whose product id contains 36",
    "scalar_subquery_match": "Purchases whose id is the smallest even id below 10",
    "conditional_amount": "subtotal x tax for products above 100, else 100",
    "buyer_product_titles": "Distinct product, title and buyer name, by name",
    "purchases_with_titles_left": "Every purchase with its product title and rating (left join)",
    "user_revenue": "Spend per buyer, lowest first",
    "worst_selling_products": "The ten products with the lowest revenue",
    "revenue_summary": "Counts, sum, mean, extremes and first/last purchase in one row",
    "most_frequent_buyer": "The buyer on the most purchase rows",
    "most_frequent_buyer_per_product": "Per product, the buyer on most of its rows",
    "median_tax": "Exact interpolated median tax rate",
    "purchase_rank_in_product": "Each product's purchases numbered by rising total",
    "high_tax_union_all": "Tax and time of high-tax purchases, appended to themselves",
    "greatest_id": "Larger and smaller of product id and buyer id per purchase, by buyer name",
    "rounded_product_revenue": "Revenue per product rounded to one decimal, lowest first",
    "purchase_preview": "Any ten purchase rows for a quick look",
    "padded_user_codes": "Distinct buyer ids as zero-padded 8-character codes",
    "approx_total_quartiles": "Approximate quartiles of purchase totals per product",
    "approx_distinct_buyers": "Approximate distinct buyers per product",
    "approx_spend_quantiles": "Approximate decile edges of buyer spend",
    "refresh_dashboard": "Rebuild all seven dashboard tables from the cleaned feed and publish them as one unit",
    "customer_profile": "One row per customer: identity, RFM and favourite product; written as a table",
    "product_profile": "One row per product: revenue, reach, rating, ABC class, top partner; written as a table",
    "monthly_revenue_by_source": "Revenue, purchases and buyers per unified channel and month",
    "basket_rules": "Support, confidence and lift of products that one customer bought on one day",
    "cohort_retention": "Share of each month's new customers who buy again in each later month",
    "partner_revenue": "Members of each partner programme and their purchases since joining",
    "recommend_products": "For each customer, ten catalogue products they have not bought, by similar purchases",
    "audit_purchases": "Purchases with unknown references or impossible amounts, with the rule each breaks",
    "duplicate_people": "People who may be stored under several ids, by equal or nearly equal names",
    "buying_sequences": "Chains of products that customers buy one after another, at most 30 days apart",
    "repair_purchases": "Purchases with keying errors in their amounts corrected, and a log of every change",
    "match_returns": "Which sale each returned unit came from",
    "partner_uplift": "Whether members of a partner programme spend more after joining than people without one",
    "stream_visits": "Visits of each user from the stream of site events, late events included",
    "demand_forecast": "Expected purchases of each product in each of the next six months",
    "repurchase_score": "Probability that each customer buys again within 30 days",
    "stream_purchase_ingest": "Purchase feed stream into the cleaned purchase table, restart-safe",
    "stream_monthly_sales": "Monthly sales per product kept current from the feed stream",
    "stream_quality_rates": "Daily arrival counts: rows, missing, late and repeated rows, from the stream",
    "incremental_load_purchases": "Scheduled runs merging new feed rows into the purchase table by id",
}
