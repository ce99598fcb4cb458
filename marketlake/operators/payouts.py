"""What buyers paid, split among the sellers of each order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.common import count_rows
from marketlake.functions.money import MONEY, exact_sum, to_money
from marketlake.operators.customers import current_order_status
from marketlake.operators.marts import is_delivered

# Whole cents paid for an order, and a seller's claim in units of the tenth decimal:
# their product still fits 38 digits, so shares and what is cut off are exact.
CENTS, CLAIM = "decimal(15,0)", "decimal(22,0)"


def seller_payouts(rows: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Monthly payouts per seller: each delivered order's payments, split by price and
    freight of the sellers' lines.

    Shares are rounded down to cents; the cents left over go to the largest amounts cut off.
    Where claims can't split a payment, because there are none or one is negative, it
    is listed without a seller. Payouts add up to all that was paid."""
    nothing = F.lit(0).cast(MONEY)
    paid = payments.groupBy("order_id").agg(
        (F.round(F.coalesce(exact_sum("payment_value"), nothing), 2) * 100).cast(CENTS).alias("paid"))
    value = F.coalesce(to_money("price"), nothing) + F.coalesce(to_money("freight_value"), nothing)
    claims = items.groupBy("order_id", "seller_id").agg((F.sum(value) * 10**10).cast(CLAIM).alias("claim"))
    orders = current_order_status(rows).where(is_delivered()).select(
        "order_id", F.substring("order_purchase_timestamp", 1, 7).alias("year_month"))

    order = Window.partitionBy("order_id")
    total = F.sum("claim").over(order).cast(CLAIM)
    split = orders.join(paid, "order_id").join(claims, "order_id", "left").select(
        "*", total.alias("total"), F.coalesce((total > 0) & (F.min("claim").over(order) >= 0) & (F.col("paid") >= 0), F.lit(False)).alias("fair"))
    due = F.col("paid") * F.col("claim")
    split = split.withColumns({
        "share": F.when(F.col("fair"), F.call_function("div", due, F.col("total"))),
        "cut_off": F.when(F.col("fair"), due % F.col("total")),
    })
    largest_first = order.orderBy(F.desc("cut_off"), F.asc_nulls_last("seller_id"))
    split = split.select(
        "*", F.row_number().over(largest_first).alias("place"), (F.col("paid") - F.sum("share").over(order)).alias("left_over"))
    return (
        split.where("fair or place = 1")
        .select("year_month", F.when(F.col("fair"), F.col("seller_id")).alias("seller_id"),
                F.when(F.col("fair"), F.col("share") + (F.col("place") <= F.col("left_over")).cast("long"))
                .otherwise(F.col("paid").cast("long")).alias("cents"))
        .groupBy("year_month", "seller_id")
        .agg(count_rows().alias("orders"), (F.sum("cents") / 100).alias("payout"))
    )
