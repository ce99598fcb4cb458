"""Orders over time: their versions, the delivery backlog and wide order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.timeparse import try_parse_wall_clock
from marketlake.operators.customers import current_order_status
from marketlake.sources.lake import stored
from marketlake.specs import ORDERS

STATE_COLUMNS = [c for c in ORDERS.column_names if c != "order_id"]
# Orders in these states are no longer waited for.
CLOSED_STATUSES = ("canceled", "unavailable")


def order_history(rows: DataFrame) -> DataFrame:
    """Every version of each order with the time span in which it was the known state.

    Rows that landed at the same time count as their greatest; successive equal rows
    are one version. Copies collapse before the sort by landing time."""
    states = (
        rows.where(F.col("order_id").isNotNull())
        .groupBy("order_id", "ingested_at").agg(F.max(F.struct(*STATE_COLUMNS)).alias("state"))
    )
    in_time = Window.partitionBy("order_id").orderBy("ingested_at")
    versions = states.withColumn("_before", F.lag("state").over(in_time)).where(
        ~F.col("state").eqNullSafe(F.col("_before")))
    return versions.select(
        "order_id", F.row_number().over(in_time).cast("bigint").alias("version"), "state.*",
        F.col("ingested_at").alias("valid_from"),
        F.lead("ingested_at").over(in_time).alias("valid_to"),
    )


def open_orders_by_day(rows: DataFrame) -> DataFrame:
    """Orders bought, delivered, still open and overdue at the end of each calendar day.

    Each order becomes a few dated changes of these figures, which are summed per day
    before the running total, so the ordered window sees one row per day."""
    def day(column):
        return try_parse_wall_clock(column).cast("date")

    orders = current_order_status(rows).where(
        ~F.coalesce("order_status", F.lit("")).isin(*CLOSED_STATUSES)
    ).select(
        day("order_purchase_timestamp").alias("bought"),
        day("order_delivered_customer_date").alias("got"),
        F.date_add(day("order_estimated_delivery_date"), 1).alias("due"),
    ).where(F.col("bought").isNotNull())

    def change(at, purchased=0, delivered=0, opened=0, overdue=0):
        return F.struct(at.alias("day"), *[F.lit(n).alias(name) for name, n in (
            ("purchased", purchased), ("delivered", delivered), ("opened", opened), ("late", overdue))])

    bought, got = F.col("bought"), F.col("got")
    closes = F.when(got > bought, got)  # delivered on the day of purchase or before: never open
    was_open = got.isNull() | (got > bought)
    late_from = F.when(was_open & F.col("due").isNotNull(), F.greatest(bought, "due"))
    late_from = F.when(got.isNull() | (late_from < got), late_from)
    changes = F.array(
        change(bought, purchased=1), change(got, delivered=1),
        change(F.when(was_open, bought), opened=1), change(closes, opened=-1),
        change(late_from, overdue=1), change(F.when(late_from.isNotNull(), got), overdue=-1),
    )
    daily = orders.select(F.inline(changes)).where(F.col("day").isNotNull()).groupBy("day").agg(
        *[F.sum(c).alias(c) for c in ("purchased", "delivered", "opened", "late")])
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    everything = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    event = F.when(F.col("purchased") + F.col("delivered") > 0, F.col("day"))
    running = daily.select(
        F.col("day").alias("_from"), "purchased", "delivered",
        F.sum("opened").over(so_far).alias("open_orders"), F.sum("late").over(so_far).alias("overdue_orders"),
        F.lead("day").over(Window.orderBy("day")).alias("_next"), F.max(event).over(everything).alias("_last"),
    ).where("_from <= _last")
    until = F.greatest("_from", F.least(F.date_sub("_next", 1), "_last"))
    filled = running.withColumn("day", F.explode(F.sequence("_from", until)))

    def on_day(c):
        return F.when(F.col("day") == F.col("_from"), F.col(c)).otherwise(0).alias(c)

    return filled.select("day", on_day("purchased"), on_day("delivered"), "open_orders", "overdue_orders")


def order_line_facts(rows: DataFrame, items: DataFrame, customers: DataFrame, sellers: DataFrame,
                     products: DataFrame, translation: DataFrame) -> DataFrame:
    """Every order line once, with facts of its current order, customer, seller and product.

    Where an id repeats, each fact is its greatest text. Tables of facts hold one row per
    id and are stored first, so that the lines of a hot seller or product can be split."""
    def facts(df, key, *columns):
        return df.where(F.col(key).isNotNull()).groupBy(key).agg(*[F.max(c).alias(c) for c in columns])

    orders = current_order_status(rows).select(
        "order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_delivered_customer_date")
    bought = orders.join(
        stored(facts(customers, "customer_id", "customer_unique_id", "customer_state"), "customer-facts"),
        "customer_id", "left")
    english = stored(facts(translation, "product_category_name", "product_category_name_english"), "category-facts")
    goods = facts(products, "product_id", "product_category_name").join(english, "product_category_name", "left")
    return (
        items.join(stored(bought, "order-facts"), "order_id", "left")
        .join(stored(facts(sellers, "seller_id", "seller_state"), "seller-facts"), "seller_id", "left")
        .join(stored(goods, "product-facts"), "product_id", "left")
        .select("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value",
                "order_status", "order_purchase_timestamp", "order_delivered_customer_date",
                "customer_unique_id", "customer_state", "seller_state",
                "product_category_name", "product_category_name_english")
    )
