"""Gold tables built from silver.

All joins are inner equi-joins on exact text: unmatched and NULL keys drop out
and repeated keys multiply rows. To keep shuffles small and skew-proof, fact
rows are aggregated per join key *before* they meet a dimension table (items
per order, per product or per seller), and the dimension join then carries one
row per key instead of one per order line. Because the partial aggregates are
joined with multiplicity and summed again, the results are those of the plain
join-then-group plan. Money is summed as exact decimals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.common import count_rows
from marketlake.functions.money import exact_sum, rounded, rounded_mean, to_money
from marketlake.functions.timeparse import try_parse_wall_clock, valid_wall_clock, whole_days

DELIVERED = "delivered"

GOLD_TABLES = (
    "revenue_by_category",
    "monthly_revenue",
    "avg_delivery_time_by_state",
    "payment_method_breakdown",
    "top_sellers_by_revenue",
)


def order_by_measure(df: DataFrame, measure: str, keys: list[str], descending: bool) -> DataFrame:
    """Sort by a measure with NULLs last, ties broken by the keys ascending (NULLs last)."""
    first = F.desc_nulls_last(measure) if descending else F.asc_nulls_last(measure)
    return df.orderBy(first, *[F.asc_nulls_last(k) for k in keys])


def is_delivered(status: Column | None = None) -> Column:
    """Status exactly 'delivered': case-sensitive and untrimmed."""
    return (F.col("order_status") if status is None else status) == F.lit(DELIVERED)


def has_text(c: str) -> Column:
    return F.col(c).isNotNull() & (F.col(c) != "")


def order_rows_per_id(orders: DataFrame) -> DataFrame:
    """How many silver rows each order_id has: the factor by which a join to
    orders multiplies a matching line."""
    return orders.groupBy("order_id").agg(count_rows().alias("_order_rows"))


def item_totals(items: DataFrame, key: str) -> DataFrame:
    """Order lines and exact price sum per key value."""
    return items.groupBy(key).agg(
        count_rows().alias("_lines"), exact_sum("price").alias("_revenue")
    )


def revenue_by_category(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines (not orders) and item revenue per untranslated category, all statuses."""
    per_product = (
        items.select("order_id", "product_id", "price")
        .join(order_rows_per_id(orders), "order_id")
        .groupBy("product_id")
        .agg(
            F.sum("_order_rows").alias("_lines"),
            F.sum(to_money("price") * F.col("_order_rows")).alias("_revenue"),
        )
    )
    out = (
        per_product.join(products.select("product_id", "product_category_name"), "product_id")
        .groupBy("product_category_name")
        .agg(
            F.sum("_lines").cast("bigint").alias("total_orders"),
            rounded(F.sum("_revenue")).alias("total_revenue"),
        )
    )
    return order_by_measure(out, "total_revenue", ["product_category_name"], descending=True)


def monthly_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Order lines and item revenue of delivered orders per purchase month.

    The month is the first seven characters of the purchase time text, as given.
    """
    delivered = orders.where(is_delivered()).select(
        "order_id", F.substring("order_purchase_timestamp", 1, 7).alias("year_month")
    )
    out = (
        delivered.join(item_totals(items, "order_id"), "order_id")
        .groupBy("year_month")
        .agg(
            F.sum("_lines").cast("bigint").alias("total_orders"),
            rounded(F.sum("_revenue")).alias("total_revenue"),
        )
    )
    return out.orderBy(F.asc_nulls_last("year_month"))


def order_delivery_days(orders: DataFrame) -> DataFrame:
    """Delivered order rows with parsed purchase and delivery times and whole
    elapsed days. Text that is present but not yyyy-MM-dd HH:mm:ss fails the job."""
    timed = (
        is_delivered()
        & has_text("order_purchase_timestamp")
        & has_text("order_delivered_customer_date")
    )
    checked = (
        valid_wall_clock("order_purchase_timestamp", "purchase time")
        & valid_wall_clock("order_delivered_customer_date", "delivery time")
    )
    rows = orders.where(F.when(timed, checked).otherwise(False))
    timed = rows.select(
        "order_id",
        "customer_id",
        try_parse_wall_clock("order_purchase_timestamp").alias("purchased_at"),
        try_parse_wall_clock("order_delivered_customer_date").alias("delivered_at"),
        *[c for c in rows.columns if c not in ("order_id", "customer_id")],
    )
    return timed.select(
        "order_id", "customer_id", "purchased_at", "delivered_at",
        whole_days("purchased_at", "delivered_at").alias("delivery_days"),
        *[c for c in timed.columns if c not in
          ("order_id", "customer_id", "purchased_at", "delivered_at")],
    )


def avg_delivery_time_by_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Delivered orders and mean whole delivery days per customer state."""
    per_customer = (
        order_delivery_days(orders)
        .groupBy("customer_id")
        .agg(count_rows().alias("_n"), F.sum("delivery_days").alias("_days"))
    )
    out = (
        per_customer.join(customers.select("customer_id", "customer_state"), "customer_id")
        .groupBy("customer_state")
        .agg(F.sum("_n").cast("bigint").alias("total_orders"), F.sum("_days").alias("_days"))
        .select(
            "customer_state", "total_orders",
            rounded_mean(F.col("_days"), F.col("total_orders"), 1).alias("avg_delivery_days"),
        )
    )
    return order_by_measure(out, "avg_delivery_days", ["customer_state"], descending=False)


def payment_method_breakdown(payments: DataFrame) -> DataFrame:
    """Payment rows (not orders), total value and mean instalments per payment type."""
    out = payments.groupBy("payment_type").agg(
        count_rows().alias("total_orders"),
        rounded(exact_sum("payment_value")).alias("total_value"),
        rounded_mean(F.sum("payment_installments"), F.count("payment_installments"), 1)
        .alias("avg_installments"),
    )
    return order_by_measure(out, "total_orders", ["payment_type"], descending=True)


def top_sellers_by_revenue(items: DataFrame, sellers: DataFrame) -> DataFrame:
    """Order lines and item revenue per seller and seller address; no row limit.

    A seller with two address rows yields two groups, each with all its lines.
    """
    per_seller = item_totals(items.where(F.col("seller_id").isNotNull()), "seller_id")
    out = (
        per_seller.join(sellers.select("seller_id", "seller_city", "seller_state"), "seller_id")
        .groupBy("seller_id", "seller_city", "seller_state")
        .agg(
            F.sum("_lines").cast("bigint").alias("total_orders"),
            rounded(F.sum("_revenue")).alias("total_revenue"),
        )
    )
    return order_by_measure(
        out, "total_revenue", ["seller_id", "seller_city", "seller_state"], descending=True
    )
