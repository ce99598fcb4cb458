"""Cases in which rows could be lost, mislabelled or rounded, on small made-up tables."""

from __future__ import annotations

import gzip
import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from marketlake.functions.money import exact_sum, mean, rounded_mean
from marketlake.functions.timeparse import try_parse_wall_clock
from marketlake.operators.marts import order_delivery_days
from marketlake.sources.bronze import BronzeSource, MissingColumnError, files_by_header, read_export_csv
from marketlake.sources.catalog import ensure_database, lake_sql, register_table
from marketlake.sources.lake import default_lake, write_table
from marketlake.specs import ORDERS, SELLERS
from marketlake.streaming import exports


def land(spark, folder, rows):
    """Orders as (id, purchase time, landing time); other columns are null."""
    columns = [c for c in exports.landed_schema(ORDERS).fieldNames()]
    table = [tuple({"order_id": i, "order_purchase_timestamp": bought, "ingested_at": landed}.get(c) for c in columns) for i, bought, landed in rows]
    spark.createDataFrame(table, exports.landed_schema(ORDERS)).coalesce(1).write.mode("append").parquet(folder)


def test_streams_lose_nothing_to_late_files_or_mistyped_dates(spark, scratch):
    day = lambda d, h=12: datetime(2018, 3, d, h)
    landings = [
        [("a", "2018-03-20 10:00:00", day(20)), ("odd", "2081-03-20 10:00:00", day(20))],
        [("b", "2018-03-02 10:30:00", day(3)), ("c", "2018-03-02 10:59:59", day(30)), ("b", "2018-03-02 10:30:00", day(3))],
        [("d", "2018-03-01 10:00:00", day(9))],
    ]
    for rows in landings:
        land(spark, f"{scratch}/in", rows)
        exports.start_hourly_orders(spark, f"{scratch}/in", f"{scratch}/hours", f"{scratch}/c1").awaitTermination()
        exports.start_late_arrivals(spark, f"{scratch}/in", f"{scratch}/late", f"{scratch}/c2").awaitTermination()
    hours = {r.window_start: r.orders for r in exports.read_hourly_orders(spark, f"{scratch}/hours").collect()}
    assert hours == {day(20, 10): 1, datetime(2081, 3, 20, 10): 1, day(2, 10): 1}
    closed = exports.read_hourly_orders(spark, f"{scratch}/hours", input_ended=False).collect()
    assert [r.window_start for r in closed] == [day(2, 10)]
    assert sorted(r.order_id for r in exports.read_late_arrivals(spark, f"{scratch}/late").collect()) == ["c", "d"]


def write_csv(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as f:
        f.write(text)


def test_headers_are_found_without_reading_files(spark, scratch):
    """Names with blanks, compressed and empty files; no Spark job looks at the lines."""
    folder = os.path.join(scratch, "sellers")
    write_csv(folder, "a b%.csv", "x,y\n1,2\n")
    write_csv(folder, "c.csv", "x,y")
    write_csv(folder, "empty.csv", "")
    with gzip.open(os.path.join(folder, "d.csv.gz"), "wt", encoding="utf-8") as file:
        file.write("y,\u00fc\n1,2\n")
    spark.sparkContext.setJobGroup("headers", "headers")
    found = files_by_header(spark, folder)
    jobs_run = spark.sparkContext.statusTracker().getJobIdsForGroup("headers")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert {header: len(files) for header, files in found.items()} == {"x,y": 2, "y,\u00fc": 1} and not jobs_run
    assert sorted(map(tuple, read_export_csv(spark, found["x,y"]).collect())) == [("1", "2")]


def test_csv_files_are_read_by_their_own_headers(spark, scratch):
    folder = os.path.join(scratch, SELLERS.bronze)
    write_csv(folder, "a.csv", "seller_id,seller_zip_code_prefix,seller_city,seller_state\ns1,01001,\"sao, paulo\",SP\n")
    write_csv(folder, "b.csv", "seller_state,seller_id,seller_city,seller_zip_code_prefix\nRJ,s2,rio,20000\n")
    rows = BronzeSource(spark, scratch, "csv").read(SELLERS).collect()
    assert sorted((r.seller_id, r.seller_state, r.seller_city) for r in rows) == [("s1", "SP", "sao, paulo"), ("s2", "RJ", "rio")]
    write_csv(folder, "c.csv", "seller_id,seller_city,seller_state\ns3,x,SP\n")
    with pytest.raises(MissingColumnError):
        BronzeSource(spark, scratch, "csv").read(SELLERS)


def test_means_and_money_keep_their_digits(spark):
    row = spark.range(1).select(
        rounded_mean(F.lit(24_499_999), F.lit(10_000_000), 1).alias("rounded"), mean(F.lit(1), F.lit(3)).alias("third")
    ).first()
    assert (row.rounded, row.third) == (2.4, 1 / 3)
    prices = spark.createDataFrame([(1e18,), (4e-7,)], "price double")
    assert str(prices.agg(exact_sum("price")).first()[0]).startswith("1000000000000000000.0000004")


def test_bad_purchase_times_fail_even_if_unused(spark):
    rows = [("o", "c", "delivered", "garbage", "2018-01-02 00:00:00")]
    orders = spark.createDataFrame(rows, "order_id string, customer_id string, order_status string, order_purchase_timestamp string, order_delivered_customer_date string")
    with pytest.raises(Exception, match="unparseable purchase time"):
        order_delivery_days(orders).select("order_id").collect()
    text = spark.createDataFrame([("2018-01-02 00:00:00\n",)], "t string")
    assert text.select(try_parse_wall_clock("t")).first()[0] is None


def test_lakes_keep_their_own_tables_and_columns(spark):
    lakes = [default_lake(spark, f"/exports/{name}") for name in ("a", "b")]
    for i, lake in enumerate(lakes):
        ensure_database(spark, lake)
        write_table(spark.range(i + 1), lake.gold("t"))
        register_table(spark, lake, "t", lake.gold("t"))
    assert [lake_sql(spark, lake, "SELECT * FROM t").count() for lake in lakes] == [1, 2]
    write_table(spark.range(3).withColumn("more", F.lit(1)), lakes[0].gold("t"))
    register_table(spark, lakes[0], "t", lakes[0].gold("t"))
    saved = lake_sql(spark, lakes[0], "SELECT * FROM t", output="copy")
    assert saved.columns == ["id", "more"] and saved.count() == 3
