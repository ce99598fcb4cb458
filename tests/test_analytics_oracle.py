"""Analyses against reference SQL, and estimates against exact counts."""

from __future__ import annotations

import math
import os

import pytest

from marketlake import jobs
from marketlake.operators import analytics_sql as sql
from marketlake.operators.marts_sql import DELIVERY_DAYS_BODY
from marketlake.operators.cleaning_sql import silver_ctes
from tests.helpers import assert_matches_sql, duckdb_rows, spark_rows

CASES = [
    (jobs.run_revenue_by_category_english, sql.REVENUE_BY_CATEGORY_ENGLISH_SQL),
    (jobs.run_customer_state_revenue, sql.CUSTOMER_STATE_REVENUE_SQL),
    (jobs.run_seller_state_revenue, sql.SELLER_STATE_REVENUE_SQL),
    (jobs.run_interstate_flows, sql.INTERSTATE_FLOWS_SQL),
    (jobs.run_late_delivery_by_state, sql.LATE_DELIVERY_BY_STATE_SQL),
    (jobs.run_delivery_days_by_month, sql.DELIVERY_DAYS_BY_MONTH_SQL),
    (jobs.run_review_score_by_category, sql.REVIEW_SCORE_BY_CATEGORY_SQL),
    (jobs.run_review_score_by_delay, sql.REVIEW_SCORE_BY_DELAY_SQL),
    (jobs.run_review_response_hours, sql.REVIEW_RESPONSE_HOURS_SQL),
    (jobs.run_order_status_funnel, sql.ORDER_STATUS_FUNNEL_SQL),
    (jobs.run_weekday_hour_orders, sql.WEEKDAY_HOUR_ORDERS_SQL),
    (jobs.run_basket_size_distribution, sql.BASKET_SIZE_DISTRIBUTION_SQL),
    (jobs.run_payment_installments_profile, sql.PAYMENT_INSTALLMENTS_PROFILE_SQL),
    (jobs.run_order_payment_reconciliation, sql.ORDER_PAYMENT_RECONCILIATION_SQL),
    (jobs.run_shipping_limit_compliance, sql.SHIPPING_LIMIT_COMPLIANCE_SQL),
    (jobs.run_seller_scorecard, sql.SELLER_SCORECARD_SQL),
    (jobs.run_top_products_per_category, sql.TOP_PRODUCTS_PER_CATEGORY_SQL),
    (jobs.run_seller_monthly_top10, sql.SELLER_MONTHLY_TOP10_SQL),
    (jobs.run_freight_share_by_category, sql.FREIGHT_SHARE_BY_CATEGORY_SQL),
    (jobs.run_price_median_by_category, sql.PRICE_MEDIAN_BY_CATEGORY_SQL),
    (jobs.run_category_pair_cooccurrence, sql.CATEGORY_PAIR_COOCCURRENCE_SQL),
    (jobs.run_average_order_value_by_month, sql.AVERAGE_ORDER_VALUE_BY_MONTH_SQL),
    (jobs.run_cumulative_monthly_revenue, sql.CUMULATIVE_MONTHLY_REVENUE_SQL),
    (jobs.run_category_monthly_growth, sql.CATEGORY_MONTHLY_GROWTH_SQL),
    (jobs.run_customer_rfm, sql.CUSTOMER_RFM_SQL),
    (jobs.run_monthly_cohort_retention, sql.MONTHLY_COHORT_RETENTION_SQL),
    (jobs.run_customer_identity_map, sql.CUSTOMER_IDENTITY_MAP_SQL),
    (jobs.run_zip_centroids, sql.ZIP_CENTROIDS_SQL),
    (jobs.run_geolocation_prefix_conflicts, sql.GEOLOCATION_PREFIX_CONFLICTS_SQL),
    (jobs.run_seller_customer_distance, sql.SELLER_CUSTOMER_DISTANCE_SQL),
    (jobs.run_seller_delivery_performance, sql.SELLER_DELIVERY_PERFORMANCE_SQL),
    (jobs.run_freight_per_kg_by_lane, sql.FREIGHT_PER_KG_BY_LANE_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, query):
    assert_matches_sql(job(spark, sf001), query, sf001)


@pytest.mark.parametrize("job,query", CASES[:12], ids=[c[0].__name__ for c in CASES[:12]])
def test_odd_rows_match_reference_sql(spark, job, query):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_matches_sql(job(spark, odd), query, odd)


def test_approx_distinct_within_five_percent(spark, sf001):
    exact_sql = silver_ctes("orders", "customers") + sql._DP + """
    SELECT strftime(dp.purchased_at, '%Y-%m'), COUNT(DISTINCT c.customer_unique_id)
    FROM dp JOIN customers c ON dp.customer_id = c.customer_id GROUP BY 1"""
    exact = dict(duckdb_rows(exact_sql, sf001)[1])
    got = dict(spark_rows(jobs.run_approx_distinct_customers_by_month(spark, sf001)))
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n


def test_approx_quantiles_within_rank_error(spark, sf001):
    rows_sql = silver_ctes("orders", "customers") + ", d AS (" + DELIVERY_DAYS_BODY + """)
    SELECT c.customer_state, d.delivery_days FROM d JOIN customers c ON d.customer_id = c.customer_id"""
    values: dict = {}
    for state, days in duckdb_rows(rows_sql, sf001)[1]:
        values.setdefault(state, []).append(days)
    for state, orders, p50, p90 in spark_rows(jobs.run_approx_delivery_days_quantiles(spark, sf001)):
        vals = sorted(values[state])
        n = len(vals)
        assert orders == n
        for q, v in ((0.5, p50), (0.9, p90)):
            target, slack = math.ceil(q * n), math.ceil(0.01 * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert any(abs(r - target) <= slack for r in ranks), (state, q, v)


def test_approx_top_products_bounds(spark, sf001):
    exact_sql = silver_ctes("order_items") + """
    SELECT product_id, COUNT(*) FROM order_items WHERE product_id IS NOT NULL GROUP BY 1"""
    counts = dict(duckdb_rows(exact_sql, sf001)[1])
    total = sum(counts.values())
    got = dict(spark_rows(jobs.run_approx_top_products(spark, sf001)))
    for p, c in counts.items():
        if c >= 0.001 * total:
            assert p in got
        if c < 0.0005 * total:
            assert p not in got
    for p, est in got.items():
        assert abs(est - counts[p]) <= 0.0005 * total


def test_location_clusters_cover_located_customers(spark, sf001):
    rows = spark_rows(jobs.run_customer_location_clusters(spark, sf001))
    assert len(rows) == 8
    located_sql = silver_ctes("customers", "geolocation") + sql._ZC + f"""
    SELECT COUNT(*) FROM customers c JOIN zc ON zc.zip_prefix = {sql._prefix('c.customer_zip_code_prefix')}"""
    located = duckdb_rows(located_sql, sf001)[1][0][0]
    assert sum(r[1] for r in rows) == located
    assert all(-34 <= r[3] <= 6 and -74 <= r[4] <= -34 for r in rows)
