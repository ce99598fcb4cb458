"""Nearest sellers of each category against comparing every postcode with every seller."""

from __future__ import annotations

import os

import pytest

from marketlake import jobs
from marketlake.operators import nearby, nearby_sql
from tests.conftest import data_root
from tests.helpers import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, folder):
    path = os.path.join(data_root(), folder)
    assert_matches_sql(jobs.run_nearest_sellers_by_category(spark, path), nearby_sql.NEAREST_SELLERS_BY_CATEGORY_SQL, path, rel_tol=1e-6)


def test_no_distance_is_too_far(spark):
    """Made-up places: a nearer seller across a cell's border, one at the other end of the
    country, and one with two places."""
    places = [("10000", -20.01, -40.01), ("20000", -19.99, -40.01), ("30000", -20.4, -40.4), ("90000", 5.0, -73.0)]
    geolocation = spark.createDataFrame([(*p, "SP") for p in places], "geolocation_zip_code_prefix string, geolocation_lat double, geolocation_lng double, geolocation_state string")
    sellers = spark.createDataFrame([("a", "20000"), ("b", "30000"), ("c", "90000"), ("c", "30000"), ("d", "20000"), ("e", "11111")], "seller_id string, seller_zip_code_prefix string")
    products = spark.createDataFrame([("p", " Toys"), ("q", "toys"), ("r", "rare"), ("n", None)], "product_id string, product_category_name string")
    items = spark.createDataFrame([("a", "p"), ("b", "q"), ("c", "q"), ("d", "q"), ("e", "p"), ("c", "r"), ("a", "n")] * 2, "seller_id string, product_id string")
    rows = nearby.nearest_sellers_by_category(items, products, sellers, geolocation).collect()
    found = {(r.zip_prefix, r.category, r["rank"]): r.seller_id for r in rows}
    assert [found["10000", "toys", i] for i in (1, 2, 3)] == ["a", "d", "b"]
    assert [found["90000", "toys", i] for i in (1, 2, 3)] == ["c", "b", "a"]
    assert {found[p[0], "rare", 1] for p in places} == {"c"} and len(found) == len(rows) == 16
