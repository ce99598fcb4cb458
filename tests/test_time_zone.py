"""Results of time-based analyses do not depend on the session time zone."""

from __future__ import annotations

import pytest

from marketlake import jobs
from tests.helpers import assert_same_rows, spark_rows

TIMED = [
    jobs.run_order_delivery_days,
    jobs.run_weekday_hour_orders,
    jobs.run_review_response_hours,
    jobs.run_late_delivery_by_state,
    jobs.run_customer_rfm,
    jobs.run_monthly_cohort_retention,
    jobs.run_shipping_limit_compliance,
    jobs.run_delivery_days_by_month,
]


@pytest.mark.parametrize("job", TIMED, ids=[j.__name__ for j in TIMED])
def test_same_rows_in_other_time_zones(spark, sf001, job):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        reference = spark_rows(job(spark, sf001))
        for zone in ("America/Sao_Paulo", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert_same_rows(spark_rows(job(spark, sf001)), reference)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
