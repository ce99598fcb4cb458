"""Orders matched with other events by time: what was known of an order when its review
was written, and how many parcels are on the road at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.timeparse import try_parse_wall_clock
from marketlake.operators.customers import current_order_status
from marketlake.operators.order_state import order_history
from marketlake.sources.lake import stored


def month_of(at: str) -> Column:
    return F.trunc(F.col(at).cast("date"), "month")


def order_state_at_review(rows: DataFrame, reviews: DataFrame) -> DataFrame:
    """Each answered review with the version of its order that was known at that time.

    An as-of join: versions and reviews of an order are merged in order of time, and each
    review takes the last version before it. Every month of an order is merged by itself,
    from the version known when the month began, so an id that many rows share is no
    single task's work."""
    versions = stored(order_history(rows).select(
        "order_id", F.col("valid_from").alias("at"),
        F.struct("version", "order_status", "order_delivered_customer_date").alias("state")), "order-versions")
    answered = reviews.select(
        "order_id", try_parse_wall_clock("review_answer_timestamp").alias("at"),
        F.struct("review_id", "review_score").alias("review")).where("at is not null")
    asked = answered.where("order_id is not null")

    latest = Window.partitionBy("order_id").orderBy("month")
    ends = versions.groupBy("order_id", month_of("at").alias("month")).agg(F.max_by("state", "at").alias("state"))
    months = ends.unionByName(asked.select("order_id", month_of("at").alias("month")).distinct(), allowMissingColumns=True)
    months = months.groupBy("order_id", "month").agg(F.first("state", ignorenulls=True).alias("state"))
    known = months.select(
        "order_id", "month", F.last("state", ignorenulls=True).over(latest.rowsBetween(Window.unboundedPreceding, -1)).alias("state"))

    events = (
        versions.select("order_id", month_of("at").alias("month"), "at", "state")
        .unionByName(known.where("state is not null"), allowMissingColumns=True)
        .unionByName(asked.select("order_id", month_of("at").alias("month"), "at", "review"), allowMissingColumns=True)
    )
    # at the same moment versions come before reviews
    in_time = Window.partitionBy("order_id", "month").orderBy("at", F.col("review").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    matched = events.withColumn("state", F.last("state", ignorenulls=True).over(in_time)).where("review is not null")
    unknown = answered.where("order_id is null")
    return matched.unionByName(unknown, allowMissingColumns=True).select(
        "review.review_id", "order_id", "review.review_score", F.col("at").alias("answered_at"),
        F.col("state.version").alias("order_version"), "state.order_status", "state.order_delivered_customer_date")


def lane_peak_parcels(rows: DataFrame, items: DataFrame, customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """The most parcels on the road at once from each seller state to each customer state.

    All that one seller sends for an order is a parcel. Parcels become changes of the
    number on the road, summed by second, then by day; the days' running total gives each
    day the number it starts with. So a busy lane is worked through day by day."""
    def states(df, key, state):
        return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(state).alias(state))

    orders = current_order_status(rows).select(
        "order_id", "customer_id", try_parse_wall_clock("order_delivered_carrier_date").alias("sent"),
        try_parse_wall_clock("order_delivered_customer_date").alias("got")).where("sent < got")
    orders = orders.join(stored(states(customers, "customer_id", "customer_state"), "customer-states"), "customer_id")
    parcels = (
        items.where("order_id is not null and seller_id is not null").select("order_id", "seller_id").distinct()
        .join(orders, "order_id")
        .join(stored(states(sellers, "seller_id", "seller_state"), "seller-states"), "seller_id")
        .where("seller_state is not null and customer_state is not null")
    )
    lane = ["seller_state", "customer_state"]
    change = F.inline(F.array(F.struct(F.col("sent").alias("at"), F.lit(1).alias("n")), F.struct(F.col("got").alias("at"), F.lit(-1).alias("n"))))
    changes = stored(parcels.select(*lane, change).groupBy(*lane, "at").agg(
        F.sum("n").alias("n"), F.count_if(F.col("n") > 0).alias("parcels")), "parcels-on-the-road")

    day = F.col("at").cast("date").alias("day")
    before = Window.partitionBy(*lane).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    starts = changes.groupBy(*lane, day).agg(F.sum("n").alias("n")).select(
        *lane, "day", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    so_far = Window.partitionBy(*lane, "day").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    levels = changes.select("*", day).join(starts, [*lane, "day"]).withColumn("level", F.col("start") + F.sum("n").over(so_far))
    return levels.groupBy(*lane).agg(
        F.sum("parcels").alias("parcels"), F.max("level").alias("peak_parcels"),
        F.min_by("at", F.struct(-F.col("level"), "at")).alias("peak_at"))
