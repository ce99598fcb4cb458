"""Streaming jobs, the current-state table, graph components and word counts."""

from __future__ import annotations

import os
import unicodedata
from collections import Counter, defaultdict

import duckdb
import regex
from pyspark.sql import functions as F

from marketlake import jobs
from marketlake.operators import analytics_sql, cleaning_sql
from marketlake.operators.customers import CURRENT_STATE_COLUMNS, current_order_status
from marketlake.operators.graph import connected_components
from marketlake.operators.text import review_word_frequency
from marketlake.sources.snapshots import ChangeLog
from marketlake.streaming import exports
from tests.helpers import assert_matches_sql, assert_same_rows, duckdb_rows, spark_rows


def land_in_batches(spark, bronze_path, landing, start, batches=3):
    """Land the rows in ingested_at order as several appends, (re)starting the
    stream after each one."""
    rows = spark.read.parquet(bronze_path)
    micros = F.unix_micros(F.col("ingested_at").cast("timestamp"))
    edges = rows.select(F.percentile_approx(micros, [i / batches for i in range(1, batches)])
                        ).first()[0]
    lower = None
    for edge in list(edges) + [None]:
        cond = F.lit(True)
        if lower is not None:
            cond &= micros > F.lit(lower)
        if edge is not None:
            cond &= micros <= F.lit(edge)
        rows.where(cond).write.mode("append").parquet(landing)
        for q in start():
            q.awaitTermination()
        lower = edge


def test_stream_silver_orders_equals_batch_cleaning(spark, sf001, scratch):
    landing = os.path.join(scratch, "landing")
    land_in_batches(
        spark, os.path.join(sf001, "bronze_orders.parquet"), landing,
        lambda: exports.start_silver_orders(
            spark, landing, f"{scratch}/silver", f"{scratch}/quarantine", f"{scratch}/ckpt",
            max_files_per_trigger=2))
    assert_matches_sql(exports.read_silver_orders(spark, f"{scratch}/silver"),
                       cleaning_sql.CLEAN_ORDERS_SQL, sf001)
    quarantined = spark.read.parquet(f"{scratch}/quarantine")
    assert quarantined.where(F.col("order_id").isNotNull() & F.col("customer_id").isNotNull()).count() == 0


def test_stream_current_status_equals_batch(spark, sf001, scratch):
    landing = os.path.join(scratch, "landing")
    land_in_batches(
        spark, os.path.join(sf001, "bronze_orders.parquet"), landing,
        lambda: [exports.start_current_order_status(spark, landing, f"{scratch}/state",
                                                    f"{scratch}/ckpt")])
    got = exports.read_current_order_status(spark, f"{scratch}/state")
    assert_matches_sql(got, analytics_sql.CURRENT_ORDER_STATUS_SQL, sf001)


def test_stream_seller_revenue_counts_each_clean_line_once(spark, sf001, scratch):
    landing = os.path.join(scratch, "landing")
    path = os.path.join(sf001, "bronze_order_items.parquet")
    land_in_batches(spark, path, landing, lambda: [exports.start_seller_running_revenue(
        spark, landing, f"{scratch}/state", f"{scratch}/ckpt")])
    # Landing the whole export again (exact resends) must not change the totals.
    spark.read.parquet(path).write.mode("append").parquet(landing)
    exports.start_seller_running_revenue(
        spark, landing, f"{scratch}/state", f"{scratch}/ckpt").awaitTermination()
    expected_sql = cleaning_sql.silver_ctes("order_items") + """
    SELECT seller_id, COUNT(*) AS order_lines,
           CAST(ROUND(SUM(CAST(price AS DECIMAL(24,6))), 2) AS DOUBLE) AS revenue
    FROM order_items WHERE seller_id IS NOT NULL GROUP BY seller_id"""
    assert_matches_sql(exports.read_seller_running_revenue(f"{scratch}/state", spark),
                       expected_sql, sf001)


def test_current_status_merge_is_idempotent(spark, sf001, scratch):
    log = ChangeLog(spark, scratch)
    rows = spark.read.parquet(os.path.join(sf001, "bronze_orders.parquet"))
    older_half = rows.where(F.col("ingested_at") < F.lit("2017-06-01").cast("timestamp_ntz"))
    assert log.merge(older_half, current_order_status, ["order_id"]) == 1
    assert log.merge(rows, current_order_status, ["order_id"]) == 2
    # neither the same rows again nor older ones write anything
    assert log.merge(rows, current_order_status, ["order_id"]) is None
    assert log.merge(older_half, current_order_status, ["order_id"]) is None
    assert log.last_batch() == 2
    assert_matches_sql(log.current(["order_id"], CURRENT_STATE_COLUMNS),
                       analytics_sql.CURRENT_ORDER_STATUS_SQL, sf001)


def test_current_order_status_job(spark, sf001):
    assert_matches_sql(jobs.run_current_order_status(spark, sf001),
                       analytics_sql.CURRENT_ORDER_STATUS_SQL, sf001)


def _union_find_components(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for p, s in edges:
        parent[find(("p", p))] = find(("s", s))
    groups = defaultdict(list)
    for node in list(parent):
        groups[find(node)].append(node)
    out = {}
    for members in groups.values():
        label = min(n[1] for n in members if n[0] == "s")
        for kind, node_id in members:
            out[("person" if kind == "p" else "seller", node_id)] = (label, len(members))
    return out


def test_components_match_union_find(spark):
    # Made-up ids: two chains that meet late, a star and a lone pair.
    edges = [("p1", "s5"), ("p1", "s4"), ("p2", "s4"), ("p2", "s3"), ("p3", "s3"), ("p3", "s2"),
             ("p4", "s2"), ("p4", "s1"), ("p9", "s9"), ("p8", "s9"), ("p7", "s9"),
             ("p6", "s8"), ("p5", "s7"), ("p5", "s8"), ("p5", "s7")]
    df = spark.createDataFrame(edges, "person string, seller string").distinct()
    got = {(r[0], r[1]): (r[2], r[3]) for r in spark_rows(connected_components(df))}
    assert got == _union_find_components(edges)


def test_components_on_data_match_union_find(spark, sf0001):
    s = jobs.silver_from_bronze(spark, sf0001)
    from marketlake.operators.graph import purchase_edges
    edges = [tuple(r) for r in purchase_edges(s.orders, s.customers, s.order_items).collect()]
    got = {(r[0], r[1]): (r[2], r[3])
           for r in spark_rows(jobs.run_customer_seller_components(spark, sf0001))}
    assert got == _union_find_components(edges)


def _python_words(text):
    return regex.findall(r"[\p{L}\p{M}]+", unicodedata.normalize("NFC", text).lower())


def test_word_frequency_matches_python(spark, sf001):
    con = duckdb.connect()
    path = os.path.join(sf001, "bronze_order_reviews.parquet")
    msgs = [r[0] for r in con.execute(
        f"SELECT review_comment_message FROM (SELECT DISTINCT * EXCLUDE (ingested_at) "
        f"FROM read_parquet('{path}')) WHERE review_id IS NOT NULL AND order_id IS NOT NULL "
        f"AND review_comment_message IS NOT NULL").fetchall()]
    occ, rev = Counter(), Counter()
    for m in msgs:
        w = _python_words(m)
        occ.update(w)
        rev.update(set(w))
    got = {r[0]: (r[1], r[2]) for r in spark_rows(jobs.run_review_word_frequency(spark, sf001))}
    assert got == {w: (occ[w], rev[w]) for w in occ}


def test_word_frequency_ignores_case_and_composition(spark):
    # Made-up review texts: composed and decomposed accents, upper case, digits, emoji.
    texts = ["Não gostei!! NÃO", "não 10x nao 👍", None, "ÓTIMO ótimo ótimo"]
    df = spark.createDataFrame([(t,) for t in texts], "review_comment_message string")
    got = {r[0]: (r[1], r[2]) for r in spark_rows(review_word_frequency(df))}
    assert got["não"] == (3, 2)
    assert got["nao"] == (1, 1)
    assert got["ótimo"] == (3, 1)
    assert got["gostei"] == (1, 1) and got["x"] == (1, 1)
    assert "10" not in got and "👍" not in got


def test_hourly_cutoff_stream_matches_batch_rule(spark, sf001, scratch):
    landing = os.path.join(scratch, "landing")
    land_in_batches(
        spark, os.path.join(sf001, "bronze_orders.parquet"), landing,
        lambda: [exports.start_hourly_orders(spark, landing, f"{scratch}/state", f"{scratch}/ckpt")])
    got = exports.read_hourly_orders(spark, f"{scratch}/state")
    expected = """
    SELECT date_trunc('hour', t) AS window_start, COUNT(DISTINCT order_id) AS orders
    FROM (SELECT order_id, try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') AS t,
                 ingested_at FROM bronze_orders WHERE order_id IS NOT NULL) AS x
    WHERE t IS NOT NULL AND ingested_at <= date_trunc('hour', t) + INTERVAL 49 HOUR
    GROUP BY 1"""
    assert_matches_sql(got, expected, sf001)


def test_late_arrivals_stream(spark, sf001, scratch):
    landing = os.path.join(scratch, "landing")
    land_in_batches(
        spark, os.path.join(sf001, "bronze_orders.parquet"), landing,
        lambda: [exports.start_late_arrivals(spark, landing, f"{scratch}/late", f"{scratch}/ckpt")])
    got = spark_rows(exports.read_late_arrivals(spark, f"{scratch}/late"))
    expected_sql = """
    SELECT order_id, order_status, last_event_at, ingested_at,
           (epoch(ingested_at) - epoch(last_event_at)) / 3600.0 AS lag_hours
    FROM (SELECT *, greatest(try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S'),
                             try_strptime(order_approved_at, '%Y-%m-%d %H:%M:%S'),
                             try_strptime(order_delivered_carrier_date, '%Y-%m-%d %H:%M:%S'),
                             try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S'))
                 AS last_event_at
          FROM (SELECT DISTINCT * FROM bronze_orders) AS d) AS t
    WHERE last_event_at IS NOT NULL AND ingested_at > last_event_at + INTERVAL 7 DAY"""
    assert_same_rows(got, duckdb_rows(expected_sql, sf001)[1])


def test_change_log_compaction_keeps_latest_rows(spark, scratch):
    from marketlake.sources.snapshots import ChangeLog
    log = ChangeLog(spark, scratch)
    schema = "k string, v long"
    batches = [[("a", 1), ("b", 1)], [("a", 2)], [("c", 1)], [("b", 5), ("d", 1)], [("a", 9)]]
    for batch_id, rows in enumerate(batches):
        log.write(spark.createDataFrame(rows, schema), batch_id)
        if batch_id in (1, 3):
            log.compact(["k"], ["k", "v"], batch_id)
    got = {r.k: r.v for r in log.current(["k"], ["k", "v"]).collect()}
    assert got == {"a": 9, "b": 5, "c": 1, "d": 1}
    assert log.base.latest_version() == 3
    # Compacting again up to an older batch changes nothing.
    log.compact(["k"], ["k", "v"], 2)
    assert {r.k: r.v for r in log.current(["k"], ["k", "v"]).collect()} == got


def test_streams_compact_while_running(spark, sf001, scratch, monkeypatch):
    monkeypatch.setattr(exports, "COMPACT_EVERY", 1)
    landing = os.path.join(scratch, "landing")
    land_in_batches(
        spark, os.path.join(sf001, "bronze_orders.parquet"), landing,
        lambda: [exports.start_current_order_status(spark, landing, f"{scratch}/state",
                                                    f"{scratch}/ckpt", max_files_per_trigger=1)])
    assert os.path.isdir(os.path.join(scratch, "state", "base"))
    got = exports.read_current_order_status(spark, f"{scratch}/state")
    assert_matches_sql(got, analytics_sql.CURRENT_ORDER_STATUS_SQL, sf001)
