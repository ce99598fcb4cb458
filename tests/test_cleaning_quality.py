"""Cleaning jobs, quality reports and refresh plans against reference SQL."""

from __future__ import annotations

import os

import duckdb
import pytest

from marketlake import jobs
from marketlake.functions.casts import lenient_double, lenient_int
from marketlake.operators.cleaning import clean
from marketlake.operators import analytics_sql, cleaning_sql, quality_sql
from marketlake.plans import refresh
from marketlake.sources.bronze import BronzeSource
from marketlake.sources.lake import Lake
from marketlake.sources.bronze import MissingColumnError
from marketlake.specs import SPECS
from tests.helpers import assert_matches_sql, assert_same_rows, spark_rows

CLEAN_CASES = [
    (jobs.run_clean_orders, cleaning_sql.CLEAN_ORDERS_SQL),
    (jobs.run_clean_customers, cleaning_sql.CLEAN_CUSTOMERS_SQL),
    (jobs.run_clean_order_items, cleaning_sql.CLEAN_ORDER_ITEMS_SQL),
    (jobs.run_clean_order_payments, cleaning_sql.CLEAN_ORDER_PAYMENTS_SQL),
    (jobs.run_clean_order_reviews, cleaning_sql.CLEAN_ORDER_REVIEWS_SQL),
    (jobs.run_clean_products, cleaning_sql.CLEAN_PRODUCTS_SQL),
    (jobs.run_clean_sellers, cleaning_sql.CLEAN_SELLERS_SQL),
    (jobs.run_clean_geolocation, cleaning_sql.CLEAN_GEOLOCATION_SQL),
    (jobs.run_clean_category_translation, cleaning_sql.CLEAN_CATEGORY_TRANSLATION_SQL),
]


@pytest.mark.parametrize("job,sql", CLEAN_CASES, ids=[c[0].__name__ for c in CLEAN_CASES])
def test_cleaning_matches_reference_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sql, sf001)


REPORT_CASES = [
    (jobs.run_cast_failure_report, quality_sql.CAST_FAILURE_REPORT_SQL),
    (jobs.run_key_conflict_report, quality_sql.KEY_CONFLICT_REPORT_SQL),
    (jobs.run_column_null_profile, quality_sql.COLUMN_NULL_PROFILE_SQL),
    (jobs.run_orphan_reference_report, quality_sql.ORPHAN_REFERENCE_REPORT_SQL),
    (jobs.run_refresh_silver, quality_sql.REFRESH_SILVER_SQL),
    (jobs.run_build_gold_tables, quality_sql.BUILD_GOLD_TABLES_SQL),
    (jobs.run_export_dashboard_datasets, quality_sql.EXPORT_DASHBOARD_DATASETS_SQL),
    (jobs.run_refresh_lake_end_to_end, quality_sql.REFRESH_LAKE_END_TO_END_SQL),
    (jobs.run_register_silver_tables, quality_sql.REGISTER_SILVER_TABLES_SQL),
    (jobs.run_lake_sql_query, analytics_sql.STATE_REVENUE_REFERENCE_SQL),
]


@pytest.mark.parametrize("job,sql", REPORT_CASES, ids=[c[0].__name__ for c in REPORT_CASES])
def test_reports_match_reference_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sql, sf001)


def test_odd_tables_clean_like_sql(spark):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    for job, sql in CLEAN_CASES:
        assert_matches_sql(job(spark, odd), sql, odd)


def test_lenient_casts(spark):
    values = ["12.50", " 7 ", "12,50", "R$ 1", "n/a", "-3.7", "+2", "1e3", "2.5E-1", ".5", "5.",
              "", "  ", "NaN", "Infinity", "10x", "2.9", "-1", "0", None, "\t4\n"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = {r.v: (r.d, r.i) for r in df.select("v", lenient_double("v").alias("d"),
                                               lenient_int("v").alias("i")).collect()}
    assert got["12.50"] == (12.5, 12)
    assert got[" 7 "] == (7.0, 7)
    assert got["12,50"] == (None, None)
    assert got["R$ 1"] == (None, None)
    assert got["-3.7"] == (-3.7, -3)
    assert got["+2"] == (2.0, 2)
    assert got["1e3"] == (1000.0, 1000)
    assert got["2.5E-1"] == (0.25, 0)
    assert got[".5"] == (0.5, 0)
    assert got["5."] == (5.0, 5)
    assert got["2.9"] == (2.9, 2)
    assert got["\t4\n"] == (4.0, 4)
    for bad in ["", "  ", "NaN", "Infinity", "10x", "n/a", None]:
        assert got[bad] == (None, None)


def test_quarantine_and_silver_cover_distinct_rows(spark, sf001, scratch):
    lake = Lake(scratch, "quarantine_test")
    source = BronzeSource(spark, sf001)
    refresh.refresh_silver(spark, source, lake, register=False)
    rejected = spark_rows(refresh.write_quarantine(spark, source, lake))
    con = duckdb.connect()
    for spec_name, required in [("orders", ["order_id", "customer_id"]),
                                ("order_reviews", ["review_id", "order_id"])]:
        spec = SPECS[spec_name]
        path = os.path.join(sf001, f"{spec.bronze_table}.parquet")
        cols = ", ".join(spec.column_names)
        distinct = con.execute(
            f"SELECT COUNT(*) FROM (SELECT DISTINCT {cols} FROM read_parquet('{path}'))"
        ).fetchall()[0][0]
        silver = spark.read.parquet(lake.silver(spec_name)).count()
        mine = [r for r in rejected if r[0] == spec_name]
        assert silver + len(mine) == distinct
        for r in mine:
            assert r[1] and all(c in required for c in r[1])


def test_refresh_twice_gives_same_tables(spark, sf0001, scratch):
    lake = Lake(scratch, "twice_test")
    source = BronzeSource(spark, sf0001)
    first = spark_rows(refresh.refresh_lake(spark, source, lake))
    snapshot = {n: spark_rows(spark.read.parquet(lake.gold(n))) for n in
                ("revenue_by_category", "monthly_revenue")}
    second = spark_rows(refresh.refresh_lake(spark, source, lake))
    assert_same_rows(first, second)
    for n, rows in snapshot.items():
        assert_same_rows(spark_rows(spark.read.parquet(lake.gold(n))), rows)
    assert len(first) == 22


def test_resume_after_stop_replaces_partial_tables(spark, sf0001, scratch):
    lake = Lake(scratch, "resume_test")
    source = BronzeSource(spark, sf0001)
    clean_lake = Lake(os.path.join(scratch, "uninterrupted"), "resume_clean")
    expected = spark_rows(refresh.refresh_lake(spark, source, clean_lake))
    # A stopped run: silver orders doubled (stale), a gold folder with a partial
    # file, and no outputs at all.
    orders = jobs.silver_from_bronze(spark, sf0001).orders
    orders.unionAll(orders).write.mode("overwrite").parquet(lake.silver("orders"))
    os.makedirs(lake.gold("monthly_revenue"), exist_ok=True)
    with open(os.path.join(lake.gold("monthly_revenue"), "part-00000-partial.parquet"), "wb") as f:
        f.write(b"PAR1 not a whole file")
    got = spark_rows(refresh.refresh_lake(spark, source, lake))
    assert_same_rows(got, expected)
    for n in ("monthly_revenue", "revenue_by_category"):
        assert_same_rows(spark_rows(spark.read.parquet(lake.gold(n))),
                         spark_rows(spark.read.parquet(clean_lake.gold(n))))


def test_register_is_idempotent(spark, sf0001, scratch):
    lake = Lake(scratch, "register_test")
    refresh.refresh_silver(spark, BronzeSource(spark, sf0001), lake, register=False)
    first = spark_rows(refresh.register_silver_tables(spark, lake))
    second = spark_rows(refresh.register_silver_tables(spark, lake))
    assert first == second and len(first) == 52
    assert {r[3] for r in first} == {"string", "double", "int"}
    n = spark.table(f"{lake.database}.orders").count()
    assert n == spark.read.parquet(lake.silver("orders")).count()


def test_csv_export_reads_by_header(spark, scratch):
    # Made-up rows for the test: a quoted line break, doubled quotes and
    # columns in a different order from the table layout.
    folder = os.path.join(scratch, "order_reviews")
    os.makedirs(folder)
    with open(os.path.join(folder, "reviews.csv"), "w", encoding="utf-8") as f:
        f.write("order_id,review_id,review_score,review_comment_title,review_comment_message,"
                "review_creation_date,review_answer_timestamp\n")
        f.write('o1,r1,5,,"bom, ""ótimo""",2017-02-02 00:00:00,2017-02-03 10:00:00\n')
        f.write('o2,r2,1,,"chegou tarde\ncaixa aberta",2017-02-16 00:00:00,\n')
        f.write('o3,r3,five,,,,\n')
    spec = SPECS["order_reviews"]
    rows = spark_rows(clean(BronzeSource(spark, scratch, "csv").read(spec), spec)
                      .orderBy("review_id"))
    assert [r[0] for r in rows] == ["r1", "r2", "r3"]
    assert rows[0][1] == "o1" and rows[0][4] == 'bom, "ótimo"'
    assert rows[1][4] == "chegou tarde\ncaixa aberta"
    assert rows[2][2] is None


def test_csv_export_missing_column_fails(spark, scratch):
    folder = os.path.join(scratch, "sellers")
    os.makedirs(folder)
    with open(os.path.join(folder, "s.csv"), "w") as f:
        f.write("seller_id,seller_city,seller_state\ns1,x,SP\n")
    with pytest.raises(MissingColumnError):
        BronzeSource(spark, scratch, "csv").read(SPECS["sellers"])


def test_cleaning_filter_reaches_scan(spark, sf001):
    plan = jobs.silver_from_bronze(spark, sf001).orders._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(order_id), IsNotNull(customer_id)]" in plan
    assert "ingested_at" not in plan.split("ReadSchema")[1].split("\n")[0]
    assert "BatchEvalPython" not in plan


def test_reregistering_after_a_rewrite_reads_new_files(spark, scratch):
    lake = Lake(scratch, "rewrite_test")
    from marketlake.sources.catalog import ensure_database, register_table
    path = lake.silver("numbers")
    spark.range(3).write.mode("overwrite").parquet(path)
    ensure_database(spark, lake)
    register_table(spark, lake, "numbers", path)
    assert spark.table(f"{lake.database}.numbers").count() == 3
    spark.range(7).write.mode("overwrite").parquet(path)
    register_table(spark, lake, "numbers", path)
    assert spark.table(f"{lake.database}.numbers").count() == 7


def test_stored_silver_round_trips(spark, sf0001, scratch):
    from marketlake.operators import analytics
    from marketlake.sources.silver import SilverTables
    lake = Lake(scratch, "round_trip_test")
    source = BronzeSource(spark, sf0001)
    refresh.refresh_silver(spark, source, lake, register=False)
    stored = SilverTables.from_lake(spark, lake)
    fresh = SilverTables.from_bronze(source)
    for name in ("orders", "order_items", "order_reviews", "geolocation"):
        assert_same_rows(spark_rows(stored.table(name)), spark_rows(fresh.table(name)))
    assert_same_rows(
        spark_rows(analytics.customer_state_revenue(stored.orders, stored.order_items,
                                                    stored.customers)),
        spark_rows(analytics.customer_state_revenue(fresh.orders, fresh.order_items,
                                                    fresh.customers)))
