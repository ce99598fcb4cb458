"""Order versions, backlog, wide lines, addresses, landings, erasure and saved results."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from marketlake import jobs
from marketlake.operators import analytics, analytics_sql, order_state_sql
from marketlake.operators.cleaning_sql import silver_sql
from marketlake.plans import landings, plans_sql, refresh, retention
from marketlake.sources.bronze import BronzeSource
from marketlake.sources.lake import Lake, shared_dir
from marketlake.sources.silver import SilverTables
from marketlake.specs import ORDERS
from tests.conftest import data_root
from tests.helpers import assert_matches_sql, spark_rows

CASES = [
    (jobs.run_order_history, order_state_sql.ORDER_HISTORY_SQL),
    (jobs.run_open_orders_by_day, order_state_sql.OPEN_ORDERS_BY_DAY_SQL),
    (jobs.run_order_line_facts, order_state_sql.ORDER_LINE_FACTS_SQL),
    (jobs.run_review_topic_by_score, analytics_sql.REVIEW_TOPIC_BY_SCORE_SQL),
    (jobs.run_saved_sql_result, analytics_sql.UNTRANSLATED_CATEGORIES_SQL),
    (jobs.run_erase_inactive_persons, plans_sql.ERASE_INACTIVE_PERSONS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, query, folder):
    path = os.path.join(data_root(), folder)
    assert_matches_sql(job(spark, path), query, path)


def test_landing_months_add_up_to_silver(spark):
    path = os.path.join(data_root(), "odd")
    refresh.write_silver(BronzeSource(spark, path), jobs._lake(spark, path))
    for _ in range(2):  # the first run replaces a full refresh, the second finds nothing new
        assert_matches_sql(jobs.run_incremental_silver_refresh(spark, path), plans_sql.INCREMENTAL_SILVER_REFRESH_SQL, path)
    silver = SilverTables.from_lake(spark, jobs._lake(spark, path))
    for spec in landings.LANDING_SPECS:
        assert_matches_sql(silver.table(spec.name), silver_sql(spec), path)
        assert_matches_sql(spark.table(jobs._lake(spark, path).qualified(spec.name)), silver_sql(spec), path)


def test_new_months_are_added_to_silver_even_after_a_stop(spark, scratch):
    """Files stored before stay as they are; a batch written but not yet moved is moved once."""
    path = os.path.join(data_root(), "odd")
    spec, lake = ORDERS, Lake(f"{scratch}/lake", "unused")
    everything = spark.read.parquet(f"{path}/bronze_orders.parquet")
    everything.where("ingested_at < '2017-11-15'").write.parquet(f"{scratch}/early/bronze_orders.parquet")
    landings.LandedTable(BronzeSource(spark, f"{scratch}/early"), lake, spec).take_in_new()
    files = lambda: {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{lake.silver(spec.name)}/*.parquet")}
    before = files()

    table = landings.LandedTable(BronzeSource(spark, path), lake, spec)
    table.write_batch("2017-11", "2017-11-000001")
    assert files() == before
    table.take_in_new()
    assert before.items() < files().items()
    assert_matches_sql(SilverTables.from_lake(spark, lake).orders, silver_sql(spec), path)


def test_stored_rows_are_compared_once_in_a_run(spark, scratch, monkeypatch):
    """However many months have landed, digests of stored rows are read a single time."""
    # Made-up orders: each lands in one of five months and again in the next.
    columns = [F.concat(F.lit(f"{c}-"), F.col("id").cast("string")).alias(c) for c in ORDERS.column_names]
    landing = F.explode(F.array(*[F.make_timestamp_ntz(F.lit(2018), F.col("id") % 5 + n, F.lit(3), F.lit(0), F.lit(0), F.lit(0)) for n in (1, 2)]))
    spark.range(200).select(*columns, landing.alias("ingested_at")).write.parquet(f"{scratch}/in/bronze_orders.parquet")
    lake, read = Lake(f"{scratch}/lake", "unused"), []
    landed = landings.LandedTable.landed
    monkeypatch.setattr(landings.LandedTable, "landed", lambda self, folder: read.append(folder) or landed(self, folder))
    table = landings.LandedTable(BronzeSource(spark, f"{scratch}/in"), lake, ORDERS)
    table.take_in_new()
    assert len(table.finished_batches()) == 6 and sorted(read) == sorted([table.folder, table.rejected])
    got = {r.landing_month: (r.input_rows, r.new_rows, r.repeated_rows) for r in table.report().collect()}
    assert got == {f"2018-0{m}": (40 * (m < 6) + 40 * (m > 1), 40 * (m < 6), 40 * (m > 1)) for m in range(1, 7)}


def test_no_file_names_an_erased_person(spark, scratch):
    path, lake = os.path.join(data_root(), "odd"), Lake(f"{scratch}/lake", f"erasure_{os.path.basename(scratch).replace('-', '_')}")
    refresh.write_silver(BronzeSource(spark, path), lake)
    silver = SilverTables.from_lake(spark, lake)
    gone = [r[0] for r in retention.inactive_persons(silver.orders, silver.customers, jobs.ACTIVE_SINCE).collect()]
    shared = shared_dir(spark).removeprefix("file:")
    before = set(os.listdir(shared))
    retention.erase_inactive_persons(spark, lake, jobs.ACTIVE_SINCE)
    assert [name.rsplit("-", 1)[0] for name in set(os.listdir(shared)) - before] == ["erasure-report"]
    left = {r[0] for r in spark.read.parquet(lake.silver("customers")).select("customer_unique_id").collect()}
    assert gone and not left & set(gone)


def test_forecast_carries_a_straight_line_on(spark):
    # Made-up months; the last is not complete, one is mistyped.
    months = [(f"2017-{m:02d}", 100, 1000.0 + 10 * m) for m in range(1, 13)]
    months += [("2018-01", 3, 5.0), ("2081-01", 1, 9.0), (None, 1, 1.0)]
    monthly = spark.createDataFrame(months, "year_month string, total_orders long, total_revenue double")
    assert spark_rows(analytics.revenue_forecast(monthly, ahead=2)) == [("2018-01", 1130.0), ("2018-02", 1140.0)]
    assert spark_rows(analytics.revenue_forecast(monthly.limit(0))) == []
