"""Gold tables and dashboard datasets against the reference SQL at sf0.01."""

from __future__ import annotations

import pytest

from marketlake import jobs
from marketlake.operators import marts_sql
from marketlake.operators.marts import GOLD_TABLES
from marketlake.plans import refresh
from marketlake.sources.lake import LAKE_ROOT_CONF, default_lake
from tests.helpers import assert_matches_sql, assert_same_rows, spark_rows

CASES = [
    (jobs.run_revenue_by_category, marts_sql.REVENUE_BY_CATEGORY_SQL),
    (jobs.run_monthly_revenue, marts_sql.MONTHLY_REVENUE_SQL),
    (jobs.run_avg_delivery_time_by_state, marts_sql.AVG_DELIVERY_TIME_BY_STATE_SQL),
    (jobs.run_payment_method_breakdown, marts_sql.PAYMENT_METHOD_BREAKDOWN_SQL),
    (jobs.run_top_sellers_by_revenue, marts_sql.TOP_SELLERS_BY_REVENUE_SQL),
    (jobs.run_order_delivery_days, marts_sql.ORDER_DELIVERY_DAYS_SQL),
    (jobs.run_headline_kpis, marts_sql.HEADLINE_KPIS_SQL),
    (jobs.run_top_categories, marts_sql.TOP_CATEGORIES_SQL),
    (jobs.run_payment_method_share, marts_sql.PAYMENT_METHOD_SHARE_SQL),
    (jobs.run_kpi_total_orders, marts_sql.KPI_TOTAL_ORDERS_SQL),
    (jobs.run_kpi_total_revenue, marts_sql.KPI_TOTAL_REVENUE_SQL),
    (jobs.run_kpi_total_customers, marts_sql.KPI_TOTAL_CUSTOMERS_SQL),
    (jobs.run_kpi_total_sellers, marts_sql.KPI_TOTAL_SELLERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("name", GOLD_TABLES)
def test_gold_table_is_stored_and_replaced(spark, sf001, sf0001, scratch, name):
    """The job's rows are in the lake's folder and catalog; a second run over other exports
    leaves nothing of the first."""
    spark.conf.set(LAKE_ROOT_CONF, scratch)
    try:
        job = getattr(jobs, f"run_{name}")
        for folder in (sf001, sf0001):
            rows = spark_rows(job(spark, folder))
            lake = default_lake(spark, folder)
            assert_same_rows(spark_rows(spark.read.parquet(lake.gold(name))), rows)
            assert_same_rows(spark_rows(spark.table(lake.qualified(name))), rows)
            assert_same_rows(spark_rows(refresh.build_gold(jobs.silver_from_bronze(spark, folder))[name]), rows)
    finally:
        spark.conf.unset(LAKE_ROOT_CONF)


def test_gold_orderings(spark, sf001):
    rows = spark_rows(jobs.run_revenue_by_category(spark, sf001))
    revenues = [r[2] for r in rows if r[2] is not None]
    assert revenues == sorted(revenues, reverse=True)
    months = [r[0] for r in spark_rows(jobs.run_monthly_revenue_trend(spark, sf001))]
    present = [m for m in months if m is not None]
    assert present == sorted(present) and months[: len(present)] == present
    ranking = spark_rows(jobs.run_delivery_time_ranking(spark, sf001))
    days = [r[2] for r in ranking if r[2] is not None]
    assert days == sorted(days)


def test_top_categories_has_ten(spark, sf001):
    assert len(spark_rows(jobs.run_top_categories(spark, sf001))) == 10


def test_kpis_one_row_on_empty_input(spark, sf001):
    from marketlake.operators import serving
    s = jobs.silver_from_bronze(spark, sf001)
    empty = [t.limit(0) for t in (s.orders, s.order_items, s.customers, s.sellers)]
    rows = spark_rows(serving.headline_kpis(*empty))
    assert rows == [(0, None, 0, 0)]
