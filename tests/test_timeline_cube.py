"""Reviews and order states, parcels on the road, and the revenue cube."""

from __future__ import annotations

import os
from datetime import datetime

import pytest

from marketlake import jobs
from marketlake.operators import cube, cube_sql, timeline, timeline_sql
from marketlake.specs import ORDERS
from marketlake.streaming.exports import landed_schema
from tests.conftest import data_root
from tests.helpers import assert_matches_sql

CASES = [
    (jobs.run_order_state_at_review, timeline_sql.ORDER_STATE_AT_REVIEW_SQL),
    (jobs.run_lane_peak_parcels, timeline_sql.LANE_PEAK_PARCELS_SQL),
    (jobs.run_revenue_cube, cube_sql.REVENUE_CUBE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, query, folder):
    path = os.path.join(data_root(), folder)
    assert_matches_sql(job(spark, path), query, path)


def orders(spark, rows):
    """Made-up landed orders, given by column name."""
    schema = landed_schema(ORDERS)
    return spark.createDataFrame([tuple(row.get(c) for c in schema.fieldNames()) for row in rows], schema)


def test_a_state_is_known_from_the_second_it_landed_on(spark):
    landed = orders(spark, [
        {"order_id": "a", "order_status": status, "ingested_at": datetime(2018, month, 5, 10)}
        for month, status in ((1, "created"), (4, "shipped"), (4, "shipped"), (6, "delivered"))])
    answers = ["2018-01-05 09:59:59", "2018-01-05 10:00:00", "2018-03-31 00:00:00", "2018-04-05 10:00:00", "2018-05-01 00:00:00", "2019-01-01 00:00:00", "soon"]
    reviews = spark.createDataFrame(
        [(str(i), "a", i, at) for i, at in enumerate(answers)] + [("x", None, 1, answers[0]), ("y", "b", 1, answers[0])],
        "review_id string, order_id string, review_score int, review_answer_timestamp string")
    got = {r.review_id: (r.order_version, r.order_status) for r in timeline.order_state_at_review(landed, reviews).collect()}
    assert got == {
        "0": (None, None), "1": (1, "created"), "2": (1, "created"), "3": (2, "shipped"), "4": (2, "shipped"), "5": (3, "delivered"),
        "x": (None, None), "y": (None, None)}


def test_a_parcel_that_arrives_makes_room_in_the_same_second(spark):
    times = [("a", "01 10:00:00", "03 12:00:00"), ("b", "03 12:00:00", "04 12:00:00"), ("c", "03 11:00:00", "05 00:00:00"), ("d", "06 00:00:00", "06 00:00:00")]
    landed = orders(spark, [
        {"order_id": i, "customer_id": "c", "order_delivered_carrier_date": f"2018-01-{a}", "order_delivered_customer_date": f"2018-01-{b}", "ingested_at": datetime(2018, 1, 9)}
        for i, a, b in times])
    items = spark.createDataFrame([(i, "s") for i, *_ in times] * 2, "order_id string, seller_id string")
    customers = spark.createDataFrame([("c", "SP")], "customer_id string, customer_state string")
    sellers = spark.createDataFrame([("s", "RJ")], "seller_id string, seller_state string")
    rows = timeline.lane_peak_parcels(landed, items, customers, sellers).collect()
    assert [tuple(r) for r in rows] == [("RJ", "SP", 3, 2, datetime(2018, 1, 3, 11))]


def test_cube_without_lines_has_a_grand_total(spark):
    columns = "order_id string, order_status string, order_purchase_timestamp string, customer_unique_id string, customer_state string, product_category_name string, price double"
    assert [tuple(r) for r in cube.revenue_cube(spark.createDataFrame([], columns)).collect()] == [("", None, None, None, 0, 0, 0, None)]
