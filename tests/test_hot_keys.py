"""Pre-aggregated joins under a hot seller and repeated dimension keys equal a
brute-force join computed in Python."""

from __future__ import annotations

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from marketlake.operators import analytics, marts
from tests.helpers import assert_same_rows, spark_rows


def _money(values):
    vals = [Decimal(str(v)) for v in values if v is not None]
    if not vals:
        return None
    return float(sum(vals).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def _tables(spark):
    # Made-up rows: seller h holds a third of all lines, seller d has two address
    # rows, product p2 has two rows with different categories, order o9 has two rows.
    items, orders = [], []
    for i in range(90):
        order = f"o{i % 30}"
        seller = "h" if i % 3 == 0 else ("d" if i % 3 == 1 else f"s{i % 7}")
        product = f"p{i % 4}"
        price = None if i % 17 == 0 else round(1.05 + i * 0.37, 2)
        items.append((order, str(i), product, seller, None, price, 1.0))
    for j in range(30):
        orders.append((f"o{j}", f"c{j % 5}", "delivered" if j % 4 else "shipped",
                       f"2017-0{1 + j % 9}-10 10:00:00", None, None, None, None))
    orders.append(("o9", "c2", "delivered", "2017-03-11 10:00:00", None, None, None, None))
    sellers = [("h", "01001", "sao paulo", "SP"), ("d", "20010", "rio", "RJ"),
               ("d", "20011", "niteroi", "RJ")] + [(f"s{k}", "30110", "bh", "MG") for k in range(7)]
    products = [("p0", "a"), ("p1", None), ("p2", "b"), ("p2", "c"), ("p3", "a")]
    item_df = spark.createDataFrame(
        items, "order_id string, order_item_id string, product_id string, seller_id string, "
               "shipping_limit_date string, price double, freight_value double")
    order_df = spark.createDataFrame(
        orders, "order_id string, customer_id string, order_status string, "
                "order_purchase_timestamp string, order_approved_at string, "
                "order_delivered_carrier_date string, order_delivered_customer_date string, "
                "order_estimated_delivery_date string")
    seller_df = spark.createDataFrame(
        sellers, "seller_id string, seller_zip_code_prefix string, seller_city string, "
                 "seller_state string")
    product_df = spark.createDataFrame(products, "product_id string, product_category_name string")
    return items, orders, sellers, products, item_df, order_df, seller_df, product_df


def test_top_sellers_with_hot_seller_and_two_addresses(spark):
    items, _, sellers, _, item_df, _, seller_df, _ = _tables(spark)
    groups = defaultdict(list)
    for it in items:
        for s in sellers:
            if s[0] == it[3]:
                groups[(s[0], s[2], s[3])].append(it[5])
    expected = [(k[0], k[1], k[2], len(v), _money(v)) for k, v in groups.items()]
    assert_same_rows(spark_rows(marts.top_sellers_by_revenue(item_df, seller_df)), expected)


def test_category_revenue_with_repeated_order_and_product_keys(spark):
    items, orders, _, products, item_df, order_df, _, product_df = _tables(spark)
    groups = defaultdict(list)
    for it in items:
        for o in orders:
            if o[0] == it[0]:
                for p in products:
                    if p[0] == it[2]:
                        groups[p[1]].append(it[5])
    expected = [(k, len(v), _money(v)) for k, v in groups.items()]
    got = spark_rows(marts.revenue_by_category(order_df, item_df, product_df))
    assert_same_rows(got, expected)


def test_seller_state_revenue_with_hot_seller(spark):
    items, _, sellers, _, item_df, _, seller_df, _ = _tables(spark)
    groups = defaultdict(lambda: ([], set(), []))
    for it in items:
        for s in sellers:
            if s[0] == it[3]:
                g = groups[s[3]]
                g[0].append(it[5])
                g[1].add(s[0])
                g[2].append(it[6])
    expected = [(k, len(v[0]), len(v[1]), _money(v[0]), _money(v[2])) for k, v in groups.items()]
    assert_same_rows(spark_rows(analytics.seller_state_revenue(item_df, seller_df)), expected)
