"""Returning buyers and payouts to sellers."""

from __future__ import annotations

import os
from datetime import date, datetime

import pytest

from marketlake import jobs
from marketlake.operators import buyers, buyers_sql, payouts
from marketlake.specs import ORDERS
from marketlake.streaming.exports import landed_schema
from tests.conftest import data_root
from tests.helpers import assert_matches_sql

CASES = [
    (jobs.run_next_category_bought, buyers_sql.NEXT_CATEGORY_BOUGHT_SQL),
    (jobs.run_active_buyers_by_day, buyers_sql.ACTIVE_BUYERS_BY_DAY_SQL),
    (jobs.run_seller_payouts, buyers_sql.SELLER_PAYOUTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, query, folder):
    path = os.path.join(data_root(), folder)
    assert_matches_sql(job(spark, path), query, path)


def purchases(spark, rows):
    """Made-up delivered orders of one person, with the customer table."""
    orders = spark.createDataFrame([(i, "c", "delivered", at) for i, at in rows], "order_id string, customer_id string, order_status string, order_purchase_timestamp string")
    return orders, spark.createDataFrame([("c", "p")], "customer_id string, customer_unique_id string")


def test_next_orders_are_found_across_months(spark):
    orders, customers = purchases(spark, [("a", "2018-01-01 00:00:00"), ("b", "2018-01-02 12:00:00"), ("c", "2018-04-02 12:00:00"), ("none", "2018-02-01 00:00:00")])
    items = spark.createDataFrame([(o, p) for o in "abc" for p in o] + [("b", "a"), ("b", "a")], "order_id string, product_id string")
    products = spark.createDataFrame([("a", "toys"), ("b", "books"), ("c", "toys"), ("c", None)], "product_id string, product_category_name string")
    got = sorted(tuple(r) for r in buyers.next_category_bought(orders, customers, items, products).collect())
    assert got == [("books", "toys", 1, 1, 90.0), ("toys", "books", 1, 1, 1.5), ("toys", "toys", 2, 1, 45.75)]


def test_a_buyer_is_active_for_exactly_the_window(spark):
    orders, customers = purchases(spark, [("a", "2018-01-01 23:00:00"), ("b", "2018-01-04 01:00:00"), ("c", "2018-01-08 00:00:00")])
    got = buyers.active_buyers_by_day(orders, customers, window_days=3).orderBy("day").collect()
    assert [r.active_buyers for r in got] == [1, 1, 1, 1, 1, 1, 0, 1]
    assert [(r.day, r.first_time, r.returned, r.lost) for r in got if r.first_time + r.returned + r.lost] == [
        (date(2018, 1, 1), 1, 0, 0), (date(2018, 1, 7), 0, 0, 1), (date(2018, 1, 8), 0, 1, 0)]


def test_left_over_cents_go_to_the_largest_cut_off(spark):
    landed = spark.createDataFrame(
        [tuple({"order_id": i, "order_status": "delivered", "order_purchase_timestamp": "2018-01-05 00:00:00", "ingested_at": datetime(2018, 2, 1)}.get(c)
               for c in landed_schema(ORDERS).fieldNames()) for i in ("thirds", "negative", "no lines")], landed_schema(ORDERS))
    items = spark.createDataFrame(
        [("thirds", s, 1.0, None) for s in ("x", "y", None)] + [("negative", "x", 5.0, -6.0), ("negative", "y", 9.0, 0.0)],
        "order_id string, seller_id string, price double, freight_value double")
    payments = spark.createDataFrame([("thirds", 1.0), ("thirds", 0.01), ("negative", 2.0), ("no lines", 4.0)], "order_id string, payment_value double")
    got = {r.seller_id: (r.orders, r.payout) for r in payouts.seller_payouts(landed, items, payments).collect()}
    assert got == {"x": (1, 0.34), "y": (1, 0.34), None: (3, 6.33)}
