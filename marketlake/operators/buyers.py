"""How persons come back: what they buy next, and how the base of active buyers changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.common import count_rows
from marketlake.functions.money import mean
from marketlake.functions.timeparse import SECONDS_PER_DAY, elapsed_seconds
from marketlake.operators.customers import person_purchases
from marketlake.operators.timeline import month_of
from marketlake.sources.lake import stored

PERSON = "customer_unique_id"


def next_category_bought(orders: DataFrame, customers: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Categories of successive orders of a person: how often one follows another, and after how long.

    Orders are put in sequence month by month. The last one of a month is followed by the
    first one of the person's next month, so no single task sorts all that one id bought."""
    categories = products.where("product_category_name is not null").select("product_id", "product_category_name").distinct()
    goods = (
        items.select("order_id", "product_id").distinct()
        .join(stored(categories, "product-categories"), "product_id")
        .groupBy("order_id").agg(F.collect_set("product_category_name").alias("categories"))
    )
    placed = person_purchases(orders, customers).groupBy(PERSON, "order_id").agg(F.min("purchased_at").alias("at"))
    bought = stored(placed.join(goods, "order_id").select(
        PERSON, month_of("at").alias("month"), F.struct("at", "order_id", "categories").alias("bought")), "orders-of-persons")

    months = bought.groupBy(PERSON, "month").agg(F.min("bought").alias("first"))
    months = months.withColumn("later", F.lead("first").over(Window.partitionBy(PERSON).orderBy("month"))).drop("first")
    within = F.lead("bought").over(Window.partitionBy(PERSON, "month").orderBy("bought"))
    pairs = bought.withColumn("next", within).join(months, [PERSON, "month"]).withColumn("next", F.coalesce("next", "later"))
    return (
        pairs.where("next is not null")
        .select(PERSON, elapsed_seconds("bought.at", "next.at").alias("seconds"), "next", F.explode("bought.categories").alias("category"))
        .select(PERSON, "seconds", "category", F.explode("next.categories").alias("next_category"))
        .groupBy("category", "next_category")
        .agg(count_rows().alias("follow_ups"), F.count_distinct(PERSON).alias("persons"),
             mean(F.sum("seconds"), count_rows() * SECONDS_PER_DAY).alias("avg_days"))
    )


def active_buyers_by_day(orders: DataFrame, customers: DataFrame, window_days: int = 365) -> DataFrame:
    """Persons who bought within the last ``window_days``, and those gained and lost, for each calendar day.

    Only purchases that begin or end a person's active time count, so each day's figures
    are sums of changes and no day looks back at the purchases before it."""
    days = person_purchases(orders, customers).select(PERSON, F.col("purchased_at").cast("date").alias("day")).distinct()
    in_time = Window.partitionBy(PERSON).orderBy("day")
    days = days.select("day", F.lag("day").over(in_time).alias("before"), F.lead("day").over(in_time).alias("after"))

    def far(start: str, end: str):
        return F.datediff(end, start) > window_days

    def change(at, name):
        return F.struct(at.alias("day"), F.lit(name).alias("change"))

    changes = days.select("day", F.explode(F.array(
        change(F.when(F.col("before").isNull(), F.col("day")), "first_time"),
        change(F.when(far("before", "day"), F.col("day")), "returned"),
        change(F.when(F.col("after").isNull() | far("day", "after"), F.date_add("day", window_days)), "lost"),
    )).alias("c")).select("c.*").where("day is not null")
    names = ("first_time", "returned", "lost")
    daily = stored(changes.groupBy("day").agg(*[F.count_if(F.col("change") == name).alias(name) for name in names]), "buyer-changes")
    last = days.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    calendar = last.select(F.explode(F.sequence("first", "last")).alias("day"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)  # one row a day
    return calendar.join(daily, "day", "left").na.fill(0).select(
        "day", F.sum(F.col("first_time") + F.col("returned") - F.col("lost")).over(so_far).alias("active_buyers"), *names)
