"""Runnable jobs: each takes a SparkSession and the folder of raw exports.

These are the entry points a scheduler or notebook calls. Read-only jobs clean
the silver tables on the fly and return a lazy DataFrame; jobs that store
tables write into a lake (by default under the session's shared checkpoint
directory, see :func:`marketlake.sources.lake.default_lake`) and return a
report read back from what they stored.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators import (
    analytics, approx, buyers, cube, customers, geography, graph, marts, models, nearby, order_state, payouts, quality, serving, text,
    timeline,
)
from marketlake.plans import landings, refresh, retention
from marketlake.sources.bronze import BronzeSource
from marketlake.sources.catalog import lake_sql
from marketlake.sources.lake import Lake, default_lake, work_path
from marketlake.sources.silver import SilverTables
from marketlake.sources.snapshots import ChangeLog
from marketlake.specs import ORDERS


def silver_from_bronze(spark: SparkSession, bronze_dir: str, fmt: str = "parquet") -> SilverTables:
    return SilverTables.from_bronze(BronzeSource(spark, bronze_dir, fmt))


# Gold tables: each job replaces its table in the lake and returns the stored rows.

def _store_gold(spark: SparkSession, bronze_dir: str, name: str, df: DataFrame) -> DataFrame:
    return refresh.store_gold_table(spark, _lake(spark, bronze_dir), name, df)


def run_revenue_by_category(spark: SparkSession, bronze_dir: str) -> DataFrame:
    s = silver_from_bronze(spark, bronze_dir)
    return _store_gold(spark, bronze_dir, "revenue_by_category", marts.revenue_by_category(s.orders, s.order_items, s.products))


def run_monthly_revenue(spark: SparkSession, bronze_dir: str) -> DataFrame:
    s = silver_from_bronze(spark, bronze_dir)
    return _store_gold(spark, bronze_dir, "monthly_revenue", marts.monthly_revenue(s.orders, s.order_items))


def run_avg_delivery_time_by_state(spark: SparkSession, bronze_dir: str) -> DataFrame:
    s = silver_from_bronze(spark, bronze_dir)
    return _store_gold(spark, bronze_dir, "avg_delivery_time_by_state", marts.avg_delivery_time_by_state(s.orders, s.customers))


def run_payment_method_breakdown(spark: SparkSession, bronze_dir: str) -> DataFrame:
    s = silver_from_bronze(spark, bronze_dir)
    return _store_gold(spark, bronze_dir, "payment_method_breakdown", marts.payment_method_breakdown(s.order_payments))


def run_top_sellers_by_revenue(spark: SparkSession, bronze_dir: str) -> DataFrame:
    s = silver_from_bronze(spark, bronze_dir)
    return _store_gold(spark, bronze_dir, "top_sellers_by_revenue", marts.top_sellers_by_revenue(s.order_items, s.sellers))


def run_order_delivery_days(spark: SparkSession, bronze_dir: str) -> DataFrame:
    s = silver_from_bronze(spark, bronze_dir)
    return marts.order_delivery_days(s.orders).select(
        "order_id", "customer_id", "purchased_at", "delivered_at", "delivery_days"
    )


# Dashboard datasets.

def run_headline_kpis(spark: SparkSession, bronze_dir: str) -> DataFrame:
    s = silver_from_bronze(spark, bronze_dir)
    return serving.headline_kpis(s.orders, s.order_items, s.customers, s.sellers)


def run_monthly_revenue_trend(spark: SparkSession, bronze_dir: str) -> DataFrame:
    s = silver_from_bronze(spark, bronze_dir)
    return serving.monthly_revenue_trend(marts.monthly_revenue(s.orders, s.order_items))


def run_top_categories(spark: SparkSession, bronze_dir: str) -> DataFrame:
    s = silver_from_bronze(spark, bronze_dir)
    return serving.top_categories(marts.revenue_by_category(s.orders, s.order_items, s.products))


def run_payment_methods(spark: SparkSession, bronze_dir: str) -> DataFrame:
    s = silver_from_bronze(spark, bronze_dir)
    return serving.payment_methods(marts.payment_method_breakdown(s.order_payments))


def run_delivery_time_ranking(spark: SparkSession, bronze_dir: str) -> DataFrame:
    s = silver_from_bronze(spark, bronze_dir)
    return serving.delivery_time_ranking(marts.avg_delivery_time_by_state(s.orders, s.customers))


def run_payment_method_share(spark: SparkSession, bronze_dir: str) -> DataFrame:
    s = silver_from_bronze(spark, bronze_dir)
    return serving.payment_method_share(marts.payment_method_breakdown(s.order_payments))


# Cleaning: each job replaces its silver folder and returns the stored rows.

def _lake(spark: SparkSession, bronze_dir: str) -> Lake:
    return default_lake(spark, bronze_dir)


def _clean(spark: SparkSession, bronze_dir: str, name: str) -> DataFrame:
    return refresh.clean_table(spark, BronzeSource(spark, bronze_dir), _lake(spark, bronze_dir), name)


def run_clean_orders(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return _clean(spark, bronze_dir, "orders")


def run_clean_customers(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return _clean(spark, bronze_dir, "customers")


def run_clean_order_items(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return _clean(spark, bronze_dir, "order_items")


def run_clean_order_payments(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return _clean(spark, bronze_dir, "order_payments")


def run_clean_order_reviews(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return _clean(spark, bronze_dir, "order_reviews")


def run_clean_products(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return _clean(spark, bronze_dir, "products")


def run_clean_sellers(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return _clean(spark, bronze_dir, "sellers")


def run_clean_geolocation(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return _clean(spark, bronze_dir, "geolocation")


def run_clean_category_translation(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return _clean(spark, bronze_dir, "product_category_translation")


# Lake refresh plans.

def run_refresh_silver(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return refresh.refresh_silver(spark, BronzeSource(spark, bronze_dir), _lake(spark, bronze_dir))


def run_register_silver_tables(spark: SparkSession, bronze_dir: str) -> DataFrame:
    lake = _lake(spark, bronze_dir)
    refresh.refresh_silver(spark, BronzeSource(spark, bronze_dir), lake, register=False)
    return refresh.register_silver_tables(spark, lake)


def run_build_gold_tables(spark: SparkSession, bronze_dir: str) -> DataFrame:
    lake = _lake(spark, bronze_dir)
    refresh.refresh_silver(spark, BronzeSource(spark, bronze_dir), lake)
    return refresh.build_gold_tables(spark, lake)


def run_export_dashboard_datasets(spark: SparkSession, bronze_dir: str) -> DataFrame:
    lake = _lake(spark, bronze_dir)
    refresh.refresh_silver(spark, BronzeSource(spark, bronze_dir), lake)
    refresh.build_gold_tables(spark, lake)
    return refresh.export_dashboard_datasets(spark, lake)


def run_refresh_lake_end_to_end(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return refresh.refresh_lake(spark, BronzeSource(spark, bronze_dir), _lake(spark, bronze_dir))


def run_resume_refresh_after_stop(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Re-run the whole refresh over whatever a stopped run left in the lake."""
    return refresh.refresh_lake(spark, BronzeSource(spark, bronze_dir), _lake(spark, bronze_dir))


# Delivered order lines and item revenue per customer state, as SQL text over the lake.
STATE_REVENUE_LAKE_SQL = """
SELECT c.customer_state, COUNT(*) AS order_lines,
       CAST(ROUND(SUM(CAST(i.price AS DECIMAL(24,6))), 2) AS DOUBLE) AS revenue
FROM orders o
JOIN order_items i ON o.order_id = i.order_id
JOIN customers c ON o.customer_id = c.customer_id
WHERE o.order_status = 'delivered'
GROUP BY c.customer_state
"""



def run_lake_sql_query(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Refresh silver and the catalog, then run SQL text with the lake as default database."""
    lake = _lake(spark, bronze_dir)
    refresh.refresh_silver(spark, BronzeSource(spark, bronze_dir), lake)
    return lake_sql(spark, lake, STATE_REVENUE_LAKE_SQL)


# Data-quality reports.

def run_quarantine_rejected_rows(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return refresh.write_quarantine(spark, BronzeSource(spark, bronze_dir), _lake(spark, bronze_dir))


def run_cast_failure_report(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return quality.cast_failure_report(BronzeSource(spark, bronze_dir))


def run_key_conflict_report(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return quality.key_conflict_report(silver_from_bronze(spark, bronze_dir))


def run_column_null_profile(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return quality.column_null_profile(BronzeSource(spark, bronze_dir))


def run_orphan_reference_report(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return quality.orphan_reference_report(silver_from_bronze(spark, bronze_dir))


# Sales, delivery, review and payment analyses.

def run_revenue_by_category_english(spark: SparkSession, bronze_dir: str) -> DataFrame:
    s = silver_from_bronze(spark, bronze_dir)
    return analytics.revenue_by_category_english(
        marts.revenue_by_category(s.orders, s.order_items, s.products), s.category_translation)


def run_customer_state_revenue(spark: SparkSession, bronze_dir: str) -> DataFrame:
    s = silver_from_bronze(spark, bronze_dir)
    return analytics.customer_state_revenue(s.orders, s.order_items, s.customers)


def run_seller_state_revenue(spark: SparkSession, bronze_dir: str) -> DataFrame:
    s = silver_from_bronze(spark, bronze_dir)
    return analytics.seller_state_revenue(s.order_items, s.sellers)


def run_interstate_flows(spark: SparkSession, bronze_dir: str) -> DataFrame:
    s = silver_from_bronze(spark, bronze_dir)
    return analytics.interstate_flows(s.orders, s.order_items, s.customers, s.sellers)


def run_late_delivery_by_state(spark: SparkSession, bronze_dir: str) -> DataFrame:
    s = silver_from_bronze(spark, bronze_dir)
    return analytics.late_delivery_by_state(s.orders, s.customers)


def run_delivery_days_by_month(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return analytics.delivery_days_by_month(silver_from_bronze(spark, bronze_dir).orders)


def run_review_score_by_category(spark: SparkSession, bronze_dir: str) -> DataFrame:
    s = silver_from_bronze(spark, bronze_dir)
    return analytics.review_score_by_category(s.order_reviews, s.order_items, s.products)


def run_review_score_by_delay(spark: SparkSession, bronze_dir: str) -> DataFrame:
    s = silver_from_bronze(spark, bronze_dir)
    return analytics.review_score_by_delay(s.orders, s.order_reviews)


def run_review_response_hours(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return analytics.review_response_hours(silver_from_bronze(spark, bronze_dir).order_reviews)


def run_order_status_funnel(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return analytics.order_status_funnel(silver_from_bronze(spark, bronze_dir).orders)


def run_weekday_hour_orders(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return analytics.weekday_hour_orders(silver_from_bronze(spark, bronze_dir).orders)


def run_basket_size_distribution(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return analytics.basket_size_distribution(silver_from_bronze(spark, bronze_dir).order_items)


def run_payment_installments_profile(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return analytics.payment_installments_profile(
        silver_from_bronze(spark, bronze_dir).order_payments)


def run_order_payment_reconciliation(spark: SparkSession, bronze_dir: str) -> DataFrame:
    s = silver_from_bronze(spark, bronze_dir)
    return analytics.order_payment_reconciliation(s.order_items, s.order_payments)


def run_shipping_limit_compliance(spark: SparkSession, bronze_dir: str) -> DataFrame:
    s = silver_from_bronze(spark, bronze_dir)
    return analytics.shipping_limit_compliance(s.orders, s.order_items)


def run_seller_scorecard(spark: SparkSession, bronze_dir: str) -> DataFrame:
    s = silver_from_bronze(spark, bronze_dir)
    return analytics.seller_scorecard(s.order_items, s.order_reviews)


def run_top_products_per_category(spark: SparkSession, bronze_dir: str) -> DataFrame:
    s = silver_from_bronze(spark, bronze_dir)
    return analytics.top_products_per_category(s.order_items, s.products)


def run_seller_monthly_top10(spark: SparkSession, bronze_dir: str) -> DataFrame:
    s = silver_from_bronze(spark, bronze_dir)
    return analytics.seller_monthly_top10(s.orders, s.order_items)


def run_freight_share_by_category(spark: SparkSession, bronze_dir: str) -> DataFrame:
    s = silver_from_bronze(spark, bronze_dir)
    return analytics.freight_share_by_category(s.order_items, s.products)


def run_price_median_by_category(spark: SparkSession, bronze_dir: str) -> DataFrame:
    s = silver_from_bronze(spark, bronze_dir)
    return analytics.price_median_by_category(s.order_items, s.products)


def run_category_pair_cooccurrence(spark: SparkSession, bronze_dir: str) -> DataFrame:
    s = silver_from_bronze(spark, bronze_dir)
    return analytics.category_pair_cooccurrence(s.order_items, s.products)


def run_average_order_value_by_month(spark: SparkSession, bronze_dir: str) -> DataFrame:
    s = silver_from_bronze(spark, bronze_dir)
    return analytics.average_order_value_by_month(s.orders, s.order_items)


def run_cumulative_monthly_revenue(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return analytics.cumulative_monthly_revenue(run_monthly_revenue(spark, bronze_dir))


def run_category_monthly_growth(spark: SparkSession, bronze_dir: str) -> DataFrame:
    s = silver_from_bronze(spark, bronze_dir)
    return analytics.category_monthly_growth(s.orders, s.order_items, s.products)


# Customer analyses.

def run_customer_rfm(spark: SparkSession, bronze_dir: str) -> DataFrame:
    s = silver_from_bronze(spark, bronze_dir)
    return customers.customer_rfm(s.orders, s.customers, s.order_items)


def run_monthly_cohort_retention(spark: SparkSession, bronze_dir: str) -> DataFrame:
    s = silver_from_bronze(spark, bronze_dir)
    return customers.monthly_cohort_retention(s.orders, s.customers)


def run_customer_identity_map(spark: SparkSession, bronze_dir: str) -> DataFrame:
    s = silver_from_bronze(spark, bronze_dir)
    return customers.customer_identity_map(s.customers, s.orders)


# Geography.

def run_zip_centroids(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return geography.zip_centroids(silver_from_bronze(spark, bronze_dir).geolocation)


def run_geolocation_prefix_conflicts(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return geography.geolocation_prefix_conflicts(silver_from_bronze(spark, bronze_dir).geolocation)


def run_seller_customer_distance(spark: SparkSession, bronze_dir: str) -> DataFrame:
    s = silver_from_bronze(spark, bronze_dir)
    return geography.seller_customer_distance(
        s.orders, s.order_items, s.customers, s.sellers, s.geolocation)


def run_customer_location_clusters(spark: SparkSession, bronze_dir: str) -> DataFrame:
    s = silver_from_bronze(spark, bronze_dir)
    return geography.customer_location_clusters(s.customers, s.geolocation)


# Estimates.

def run_approx_distinct_customers_by_month(spark: SparkSession, bronze_dir: str) -> DataFrame:
    s = silver_from_bronze(spark, bronze_dir)
    return approx.approx_distinct_customers_by_month(s.orders, s.customers)


def run_approx_delivery_days_quantiles(spark: SparkSession, bronze_dir: str) -> DataFrame:
    s = silver_from_bronze(spark, bronze_dir)
    return approx.approx_delivery_days_quantiles(s.orders, s.customers)


def run_approx_top_products(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return approx.approx_top_products(silver_from_bronze(spark, bronze_dir).order_items)


# Graph, text and current state.

def run_customer_seller_components(spark: SparkSession, bronze_dir: str) -> DataFrame:
    s = silver_from_bronze(spark, bronze_dir)
    return graph.customer_seller_components(s.orders, s.customers, s.order_items)


def run_review_word_frequency(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return text.review_word_frequency(silver_from_bronze(spark, bronze_dir).order_reviews)


def run_current_order_status(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Merge the orders export into the lake's current-state table and return it."""
    log = ChangeLog(spark, _lake(spark, bronze_dir).path("state", "current_order_status"))
    log.merge(_landed_orders(spark, bronze_dir), customers.current_order_status, ["order_id"])
    return log.current(["order_id"], customers.CURRENT_STATE_COLUMNS)


def _landed_orders(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return BronzeSource(spark, bronze_dir).read(ORDERS, with_ingested_at=True)


# Learned models: fit on earlier rows, score later ones, store the fitted pipeline.

def _model_path(spark: SparkSession, bronze_dir: str, name: str) -> str:
    return _lake(spark, bronze_dir).path("models", name)


def run_review_score_model(spark: SparkSession, bronze_dir: str) -> DataFrame:
    s = silver_from_bronze(spark, bronze_dir)
    return models.review_score_model(
        s.orders, s.order_reviews, s.order_items,
        _model_path(spark, bronze_dir, "review_score_model"))


def run_delivery_days_model(spark: SparkSession, bronze_dir: str) -> DataFrame:
    s = silver_from_bronze(spark, bronze_dir)
    return models.delivery_days_model(
        s.orders, s.order_items, s.products, s.customers, s.sellers, s.geolocation,
        _model_path(spark, bronze_dir, "delivery_days_model"))


def run_review_sentiment_model(spark: SparkSession, bronze_dir: str) -> DataFrame:
    s = silver_from_bronze(spark, bronze_dir)
    return models.review_sentiment_model(
        s.order_reviews, _model_path(spark, bronze_dir, "review_sentiment_model"))


def run_seller_delivery_performance(spark: SparkSession, bronze_dir: str) -> DataFrame:
    s = silver_from_bronze(spark, bronze_dir)
    return analytics.seller_delivery_performance(s.orders, s.order_items)


# The dashboard's four headline figures as separate one-row datasets.

def run_kpi_total_orders(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return serving.kpi_total_orders(silver_from_bronze(spark, bronze_dir).orders)


def run_kpi_total_revenue(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return serving.kpi_total_revenue(silver_from_bronze(spark, bronze_dir).order_items)


def run_kpi_total_customers(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return serving.kpi_total_customers(silver_from_bronze(spark, bronze_dir).customers)


def run_kpi_total_sellers(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return serving.kpi_total_sellers(silver_from_bronze(spark, bronze_dir).sellers)


def run_freight_per_kg_by_lane(spark: SparkSession, bronze_dir: str) -> DataFrame:
    s = silver_from_bronze(spark, bronze_dir)
    return analytics.freight_per_kg_by_lane(
        s.orders, s.order_items, s.products, s.customers, s.sellers)


# Orders over time, and tables and results kept in the lake.

def run_order_history(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return order_state.order_history(_landed_orders(spark, bronze_dir))


def run_open_orders_by_day(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return order_state.open_orders_by_day(_landed_orders(spark, bronze_dir))


def _order_line_facts(spark: SparkSession, bronze_dir: str) -> DataFrame:
    s = silver_from_bronze(spark, bronze_dir)
    return order_state.order_line_facts(
        _landed_orders(spark, bronze_dir), s.order_items, s.customers, s.sellers, s.products, s.category_translation)


def run_order_line_facts(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Build the wide order-line table as a gold table and return its stored rows."""
    return _store_gold(spark, bronze_dir, "order_line_facts", _order_line_facts(spark, bronze_dir))


def run_revenue_cube(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Build the table of delivered revenue with every subtotal and return its stored rows."""
    return _store_gold(spark, bronze_dir, "revenue_cube", cube.revenue_cube(_order_line_facts(spark, bronze_dir)))


def run_order_state_at_review(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return timeline.order_state_at_review(_landed_orders(spark, bronze_dir), silver_from_bronze(spark, bronze_dir).order_reviews)


def run_lane_peak_parcels(spark: SparkSession, bronze_dir: str) -> DataFrame:
    s = silver_from_bronze(spark, bronze_dir)
    return timeline.lane_peak_parcels(_landed_orders(spark, bronze_dir), s.order_items, s.customers, s.sellers)


def run_nearest_sellers_by_category(spark: SparkSession, bronze_dir: str) -> DataFrame:
    s = silver_from_bronze(spark, bronze_dir)
    return nearby.nearest_sellers_by_category(s.order_items, s.products, s.sellers, s.geolocation)


def run_next_category_bought(spark: SparkSession, bronze_dir: str) -> DataFrame:
    s = silver_from_bronze(spark, bronze_dir)
    return buyers.next_category_bought(s.orders, s.customers, s.order_items, s.products)


def run_active_buyers_by_day(spark: SparkSession, bronze_dir: str) -> DataFrame:
    s = silver_from_bronze(spark, bronze_dir)
    return buyers.active_buyers_by_day(s.orders, s.customers)


def run_seller_payouts(spark: SparkSession, bronze_dir: str) -> DataFrame:
    s = silver_from_bronze(spark, bronze_dir)
    return payouts.seller_payouts(_landed_orders(spark, bronze_dir), s.order_items, s.order_payments)


def run_conformed_addresses(spark: SparkSession, bronze_dir: str) -> DataFrame:
    s = silver_from_bronze(spark, bronze_dir)
    return geography.conformed_addresses(s.customers, s.sellers, s.geolocation)


def run_review_topic_by_score(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return text.review_topic_by_score(silver_from_bronze(spark, bronze_dir).order_reviews)


def run_revenue_forecast(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return analytics.revenue_forecast(run_monthly_revenue(spark, bronze_dir))


# Categories of the stored gold table that lack an English name, as SQL text over the lake.
UNTRANSLATED_CATEGORIES_LAKE_SQL = """
SELECT r.* FROM revenue_by_category r
LEFT ANTI JOIN (SELECT product_category_name FROM product_category_translation
                WHERE product_category_name_english IS NOT NULL) t
ON r.product_category_name = t.product_category_name
"""


def run_saved_sql_result(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Save the result of SQL text over the refreshed lake and return it as read back."""
    lake = _lake(spark, bronze_dir)
    refresh.write_silver(BronzeSource(spark, bronze_dir), lake)
    refresh.build_gold_tables(spark, lake)
    return lake_sql(spark, lake, UNTRANSLATED_CATEGORIES_LAKE_SQL, output="untranslated_categories")


def run_incremental_silver_refresh(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return landings.refresh_by_landing_month(BronzeSource(spark, bronze_dir), _lake(spark, bronze_dir))


# Persons without an order since then are erased.
ACTIVE_SINCE = datetime(2017, 1, 1)


def run_erase_inactive_persons(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Load a lake of its own from the exports and erase inactive persons from it."""
    lake = Lake(work_path(spark, "retention-lake"), f"marketlake_retention_{uuid.uuid4().hex[:12]}")
    refresh.write_silver(BronzeSource(spark, bronze_dir), lake)
    return retention.erase_inactive_persons(spark, lake, ACTIVE_SINCE)
