"""Golden rows of a small hand-checked set of exports with edge cases."""

from __future__ import annotations

import os

import pytest

from marketlake.operators import marts, serving
from marketlake.operators.cleaning import clean
from marketlake.sources.bronze import BronzeSource
from marketlake.sources.silver import SilverTables
from marketlake.specs import SPECS
from tests.helpers import spark_rows

# Made-up exports for the test: duplicates, missing ids, bad numbers, a quoted
# line break, a delivery across midnight, one in a daylight-saving gap of the
# Sao Paulo clock and a delivery recorded before its purchase.
EXPORTS = {
    "orders": '''order_id,customer_id,order_status,order_purchase_timestamp,order_approved_at,order_delivered_carrier_date,order_delivered_customer_date,order_estimated_delivery_date
o1,c1,delivered,2017-01-31 23:00:00,,,2017-02-01 01:00:00,
o1,c1,delivered,2017-01-31 23:00:00,,,2017-02-01 01:00:00,
o2,c2,delivered,2017-02-10 10:00:00,,,2017-02-15 09:59:59,
o3,c3,delivered,2017-02-20 08:00:00,,,"",
o4,c4,canceled,2017-03-01 12:00:00,,,2017-03-09 12:00:00,
o5,c5,delivered,2017-10-15 00:30:00,,,2017-10-16 00:45:00,
o6,,delivered,2017-03-05 12:00:00,,,2017-03-06 12:00:00,
,c1,delivered,2017-03-05 12:00:00,,,2017-03-06 12:00:00,
o7,c6,delivered,2017-04-03 00:00:00,,,2017-04-01 12:00:00,
o8,c1,delivered,,,,2017-05-05 10:00:00,
''',
    "customers": '''customer_id,customer_unique_id,customer_zip_code_prefix,customer_city,customer_state
c1,u1,01001,são paulo,SP
c2,u1,01001,são paulo,SP
c3,u2,20010,rio de janeiro,RJ
c4,u3,20010,rio de janeiro,RJ
c5,u4,30110,belo horizonte,MG
c6,u5,99999,,
,u6,01001,são paulo,SP
''',
    "order_items": '''order_id,order_item_id,product_id,seller_id,shipping_limit_date,price,freight_value
o1,1,p1,s1,,10.00,1.00
o1,1,p1,s1,,10.00,1.00
o1,1,p1,s1,,10.0,1.00
o1,2,p2,s2,,25.50,2.00
o2,1,p1,s1,,abc,1.00
o3,1,p3,s2,,40.25,n/a
o4,1,p2,s1,,100.00,5.00
o5,1,p9,s9,,7.00,0
o6,1,p1,s2,,3.00,0
o8,1,p2,,,1.25,0
o2,2,,s1,,999.00,0
''',
    "order_payments": '''order_id,payment_sequential,payment_type,payment_installments,payment_value
o1,1,credit_card,3,30.00
o1,2,voucher,1,10.00
o1,3,voucher,1,9.50
o2,1,credit_card,2.9,20.10
o3,1,credit_card,x,40.25
o4,1,boleto,1,105.00
o5,1,,1,
,1,boleto,1,50.00
''',
    "order_reviews": '''review_id,order_id,review_score,review_comment_title,review_comment_message,review_creation_date,review_answer_timestamp
r1,o1,5,,"bom, ""ótimo""",2017-02-02 00:00:00,2017-02-03 10:00:00
r2,o2,1,,"chegou tarde
caixa aberta, sem nota",2017-02-16 00:00:00,2017-02-17 10:00:00
r3,,4,,,,
r4,o3,five,,,,
''',
    "products": '''product_id,product_category_name,product_name_lenght,product_description_lenght,product_photos_qty,product_weight_g,product_length_cm,product_height_cm,product_width_cm
p1,brinquedos,12,200,1,250,16,10,14
p2,livros,30,500,2,heavy,20,3,15
p3,,,,,,,,
,livros,30,500,2,300,20,3,15
''',
    "sellers": '''seller_id,seller_zip_code_prefix,seller_city,seller_state
s1,13010,campinas,SP
s1,13010,campinas,SP
s2,80010,curitiba,PR
s2,86010,londrina,PR
s3,50010,recife,PE
,50010,recife,PE
''',
    "geolocation": '''geolocation_zip_code_prefix,geolocation_lat,geolocation_lng,geolocation_city,geolocation_state
01001,-23.55,-46.63,são paulo,SP
01001,-23.55,-46.63,são paulo,SP
01001,-23.56,-46.64,sao paulo,SP
,north,-43.17,rio de janeiro,RJ
''',
    "category_translation": '''product_category_name,product_category_name_english
brinquedos,toys
brinquedos,toys
livros,
''',
}

SILVER_ROWS = {
    "orders": 7, "customers": 6, "order_items": 9, "order_payments": 7, "order_reviews": 3,
    "products": 3, "sellers": 4, "geolocation": 3, "product_category_translation": 2,
}

GOLD = {
    "revenue_by_category": [("livros", 3, 126.75), (None, 1, 40.25), ("brinquedos", 3, 20.0)],
    "monthly_revenue": [("2017-01", 3, 45.5), ("2017-02", 2, 40.25), ("2017-10", 1, 7.0),
                        (None, 1, 1.25)],
    "avg_delivery_time_by_state": [(None, 1, -1.0), ("MG", 1, 1.0), ("SP", 2, 2.0)],
    "payment_method_breakdown": [("credit_card", 3, 90.35, 2.5), ("voucher", 2, 19.5, 1.0),
                                 ("boleto", 1, 105.0, 1.0), (None, 1, None, 1.0)],
    "top_sellers_by_revenue": [("s1", "campinas", "SP", 4, 120.0),
                               ("s2", "curitiba", "PR", 3, 68.75),
                               ("s2", "londrina", "PR", 3, 68.75)],
}


@pytest.fixture()
def exports(scratch):
    for table, body in EXPORTS.items():
        os.makedirs(os.path.join(scratch, table))
        with open(os.path.join(scratch, table, "export.csv"), "w", encoding="utf-8") as f:
            f.write(body)
    return scratch


def _gold(silver: SilverTables):
    return {
        "revenue_by_category": marts.revenue_by_category(
            silver.orders, silver.order_items, silver.products),
        "monthly_revenue": marts.monthly_revenue(silver.orders, silver.order_items),
        "avg_delivery_time_by_state": marts.avg_delivery_time_by_state(
            silver.orders, silver.customers),
        "payment_method_breakdown": marts.payment_method_breakdown(silver.order_payments),
        "top_sellers_by_revenue": marts.top_sellers_by_revenue(silver.order_items, silver.sellers),
    }


def test_silver_row_counts(spark, exports):
    silver = SilverTables.from_bronze(BronzeSource(spark, exports, "csv"))
    for name, n in SILVER_ROWS.items():
        assert silver.table(name).count() == n, name
    assert silver.order_reviews.where("review_comment_message LIKE '%\n%'").count() == 1


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo", "Asia/Kolkata"])
def test_gold_rows_in_order_in_any_time_zone(spark, exports, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        silver = SilverTables.from_bronze(BronzeSource(spark, exports, "csv"))
        for name, df in _gold(silver).items():
            assert spark_rows(df) == GOLD[name], (zone, name)
        kpis = serving.headline_kpis(silver.orders, silver.order_items, silver.customers,
                                     silver.sellers)
        assert spark_rows(kpis) == [(7, 197.0, 6, 3)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_results_ignore_partitioning_and_doubled_exports(spark, exports):
    source = BronzeSource(spark, exports, "csv")
    doubled = SilverTables(
        lambda spec: clean(source.read(spec).unionAll(source.read(spec)).repartition(5), spec))
    for name, df in _gold(doubled).items():
        assert spark_rows(df) == GOLD[name], name


def test_bad_purchase_time_fails_delivery_days(spark, scratch):
    os.makedirs(os.path.join(scratch, "orders"))
    with open(os.path.join(scratch, "orders", "o.csv"), "w") as f:
        f.write(EXPORTS["orders"].splitlines()[0] + "\n")
        # Made-up row: a purchase time in another format.
        f.write("o9,c1,delivered,31/01/2017 23:00,,,2017-02-01 01:00:00,\n")
    orders = SilverTables.from_bronze(BronzeSource(spark, scratch, "csv")).orders
    with pytest.raises(Exception, match="unparseable purchase time"):
        marts.order_delivery_days(orders).collect()
    assert SPECS["orders"].required == ("order_id", "customer_id")
