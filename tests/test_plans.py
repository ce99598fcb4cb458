"""Physical plan shape: pushdown, pruning, top-k and no Python in the hot path."""

from __future__ import annotations

import contextlib
import io

import pytest

from marketlake import jobs
from marketlake.operators.marts import GOLD_TABLES
from marketlake.plans import refresh


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def _gold(spark, folder):
    return refresh.build_gold(jobs.silver_from_bronze(spark, folder))


@pytest.mark.parametrize("name", GOLD_TABLES)
def test_gold_plans_stay_in_the_jvm(spark, sf001, name):
    assert "EvalPython" not in _plan(_gold(spark, sf001)[name])


def test_figures_stay_in_the_jvm(spark, sf001):
    assert "EvalPython" not in _plan(jobs.run_headline_kpis(spark, sf001))


def test_status_filter_reaches_the_scan(spark, sf001):
    plan = _plan(_gold(spark, sf001)["monthly_revenue"])
    assert "EqualTo(order_status,delivered)" in plan


def test_items_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(_gold(spark, sf001)["payment_method_breakdown"])
    schema = [line for line in plan.split("\n") if "ReadSchema" in line][0]
    assert "ingested_at" not in schema


def test_top_categories_is_a_top_k(spark, sf001):
    df = jobs.run_top_categories(spark, sf001)
    df.collect()
    assert "TakeOrderedAndProject" in _plan(df)


def test_ranked_top_k_limits_before_the_shuffle(spark, sf001):
    df = jobs.run_seller_monthly_top10(spark, sf001)
    df.collect()
    assert "WindowGroupLimit" in _plan(df)


def test_kpis_use_scalar_subqueries_not_joins(spark, sf001):
    plan = _plan(jobs.run_headline_kpis(spark, sf001))
    assert "Join" not in plan and "CartesianProduct" not in plan
