"""Sales, delivery, review and payment analyses over silver tables.

Conventions shared by every analysis:

* joins are inner equi-joins on exact text; unmatched and NULL keys drop out and
  repeated keys multiply rows;
* fact rows are aggregated per join key before a dimension join (lines per
  order, per product, per seller), so hot keys collapse map-side and the join
  carries one row per key; sums of the partial aggregates equal those of the
  plain join;
* money is summed as exact decimals and rounded half away from zero;
* times are parsed as zone-free wall-clock values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.common import count_rows
from marketlake.functions.money import MONEY, exact_sum, mean, rounded, rounded_mean
from marketlake.functions.timeparse import (
    calendar_days,
    elapsed_hours,
    month_index,
    try_parse_wall_clock,
    whole_days,
    year_month,
)
from marketlake.operators.marts import is_delivered, order_by_measure, order_delivery_days



def _zero():
    return F.lit(0).cast(MONEY)


def delivered_purchases(orders: DataFrame) -> DataFrame:
    """Delivered order rows whose purchase time parses: order_id, customer_id,
    purchased_at and its year_month. Rows with other purchase text are left out."""
    return (
        orders.where(is_delivered())
        .select("order_id", "customer_id",
                try_parse_wall_clock("order_purchase_timestamp").alias("purchased_at"))
        .where(F.col("purchased_at").isNotNull())
        .withColumn("year_month", year_month("purchased_at"))
    )


def delivered_with_estimate(orders: DataFrame) -> DataFrame:
    """Rows of order_delivery_days whose estimated date also parses."""
    return (
        order_delivery_days(orders)
        .withColumn("estimated_at", try_parse_wall_clock("order_estimated_delivery_date"))
        .where(F.col("estimated_at").isNotNull())
    )


def per_order_item_sums(items: DataFrame) -> DataFrame:
    """Lines and exact price and freight sums per order_id."""
    return items.groupBy("order_id").agg(
        count_rows().alias("_lines"),
        exact_sum("price").alias("_price"),
        exact_sum("freight_value").alias("_freight"),
    )


def review_sums_per_order(reviews: DataFrame) -> DataFrame:
    """Review rows, scored rows and score sum per order_id."""
    return reviews.groupBy("order_id").agg(
        count_rows().alias("_reviews"),
        F.count("review_score").alias("_scored"),
        F.sum("review_score").alias("_score_sum"),
    )


def revenue_by_category_english(by_category: DataFrame, translation: DataFrame) -> DataFrame:
    """Category revenue with the English name; the smallest translation wins if
    a name has several, so no revenue row is duplicated or dropped."""
    names = (
        translation.where(F.col("product_category_name_english").isNotNull())
        .groupBy("product_category_name")
        .agg(F.min("product_category_name_english").alias("product_category_name_english"))
    )
    out = by_category.join(names, "product_category_name", "left").select(
        "product_category_name", "product_category_name_english", "total_orders", "total_revenue"
    )
    return order_by_measure(out, "total_revenue", ["product_category_name"], descending=True)


def customer_state_revenue(orders: DataFrame, items: DataFrame, customers: DataFrame) -> DataFrame:
    """Delivered order lines, orders, item revenue and freight per customer state."""
    order_states = (
        orders.where(is_delivered()).select("order_id", "customer_id")
        .join(customers.select("customer_id", "customer_state"), "customer_id")
    )
    return (
        order_states.join(per_order_item_sums(items), "order_id")
        .groupBy("customer_state")
        .agg(
            F.sum("_lines").cast("bigint").alias("order_lines"),
            F.count_distinct("order_id").alias("orders"),
            rounded(F.sum("_price")).alias("revenue"),
            rounded(F.sum("_freight")).alias("freight"),
        )
    )


def seller_state_revenue(items: DataFrame, sellers: DataFrame) -> DataFrame:
    """Order lines, sellers and item revenue and freight per seller state, all statuses."""
    per_seller = items.where(F.col("seller_id").isNotNull()).groupBy("seller_id").agg(
        count_rows().alias("_lines"),
        exact_sum("price").alias("_price"),
        exact_sum("freight_value").alias("_freight"),
    )
    return (
        per_seller.join(sellers.select("seller_id", "seller_state"), "seller_id")
        .groupBy("seller_state")
        .agg(
            F.sum("_lines").cast("bigint").alias("order_lines"),
            F.count_distinct("seller_id").alias("sellers"),
            rounded(F.sum("_price")).alias("revenue"),
            rounded(F.sum("_freight")).alias("freight"),
        )
    )


def interstate_flows(orders: DataFrame, items: DataFrame, customers: DataFrame,
                     sellers: DataFrame) -> DataFrame:
    """Delivered lines, revenue and mean freight from seller state to customer state."""
    order_states = (
        orders.where(is_delivered()).select("order_id", "customer_id")
        .join(customers.select("customer_id", "customer_state"), "customer_id")
    )
    per_state_seller = (
        order_states.join(items.select("order_id", "seller_id", "price", "freight_value"), "order_id")
        .groupBy("customer_state", "seller_id")
        .agg(
            count_rows().alias("_lines"),
            exact_sum("price").alias("_price"),
            exact_sum("freight_value").alias("_freight"),
            F.count("freight_value").alias("_freight_n"),
        )
    )
    return (
        per_state_seller.join(sellers.select("seller_id", "seller_state"), "seller_id")
        .groupBy("seller_state", "customer_state")
        .agg(
            F.sum("_lines").cast("bigint").alias("order_lines"),
            rounded(F.sum("_price")).alias("revenue"),
            mean(F.sum("_freight"), F.sum("_freight_n")).alias("avg_freight"),
        )
    )


def late_delivery_by_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Share of delivered orders that arrived after the estimated calendar date,
    and mean whole days early, per customer state."""
    per_customer = (
        delivered_with_estimate(orders)
        .select(
            "customer_id",
            (calendar_days("estimated_at", "delivered_at") > 0).alias("_late"),
            whole_days("delivered_at", "estimated_at").alias("_early"),
        )
        .groupBy("customer_id")
        .agg(
            count_rows().alias("_n"),
            F.count_if("_late").alias("_late_n"),
            F.sum("_early").alias("_early_sum"),
        )
    )
    return (
        per_customer.join(customers.select("customer_id", "customer_state"), "customer_id")
        .groupBy("customer_state")
        .agg(
            F.sum("_n").cast("bigint").alias("delivered_orders"),
            F.sum("_late_n").cast("bigint").alias("late_orders"),
            F.sum("_early_sum").alias("_early_sum"),
        )
        .select(
            "customer_state", "delivered_orders", "late_orders",
            (F.col("late_orders") / F.col("delivered_orders")).alias("late_rate"),
            mean(F.col("_early_sum"), F.col("delivered_orders"))
            .alias("avg_days_early"),
        )
    )


def delivery_days_by_month(orders: DataFrame) -> DataFrame:
    """Mean whole delivery days of delivered orders per purchase month."""
    out = (
        order_delivery_days(orders)
        .groupBy(year_month("purchased_at").alias("year_month"))
        .agg(count_rows().alias("orders"), F.sum("delivery_days").alias("_days"))
        .select("year_month", "orders",
                rounded_mean(F.col("_days"), F.col("orders"), 1).alias("avg_delivery_days"))
    )
    return out.orderBy(F.asc_nulls_last("year_month"))


def review_score_by_category(reviews: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Review volume and mean score per category; a review counts once per item
    line of its order."""
    per_product = (
        items.select("order_id", "product_id")
        .join(review_sums_per_order(reviews), "order_id")
        .groupBy("product_id")
        .agg(F.sum("_reviews").alias("_reviews"), F.sum("_scored").alias("_scored"),
             F.sum("_score_sum").alias("_score_sum"))
    )
    return (
        per_product.join(products.select("product_id", "product_category_name"), "product_id")
        .groupBy("product_category_name")
        .agg(F.sum("_reviews").cast("bigint").alias("review_lines"),
             F.sum("_scored").cast("bigint").alias("scored"),
             F.sum("_score_sum").alias("_score_sum"))
        .select("product_category_name", "review_lines", "scored",
                rounded_mean(F.col("_score_sum"), F.col("scored"), 2).alias("avg_score"))
    )


def review_score_by_delay(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Mean review score by whole days from the estimate to the delivery (positive = late)."""
    delays = delivered_with_estimate(orders).select(
        "order_id", whole_days("estimated_at", "delivered_at").alias("delay_days")
    )
    return (
        delays.join(review_sums_per_order(reviews), "order_id")
        .groupBy("delay_days")
        .agg(F.sum("_reviews").cast("bigint").alias("reviews"),
             F.sum("_scored").cast("bigint").alias("scored"),
             F.sum("_score_sum").alias("_score_sum"))
        .select("delay_days", "reviews", "scored",
                mean(F.col("_score_sum"), F.col("scored")).alias("avg_score"))
    )


def review_response_hours(reviews: DataFrame) -> DataFrame:
    """Hours from review request to answer, per review score."""
    timed = reviews.select(
        "review_score",
        try_parse_wall_clock("review_creation_date").alias("_created"),
        try_parse_wall_clock("review_answer_timestamp").alias("_answered"),
    ).where(F.col("_created").isNotNull() & F.col("_answered").isNotNull())
    return (
        timed.withColumn("_hours", elapsed_hours("_created", "_answered"))
        .groupBy("review_score")
        .agg(count_rows().alias("reviews"), F.avg("_hours").alias("avg_hours"),
             F.max("_hours").alias("max_hours"))
    )


def order_status_funnel(orders: DataFrame) -> DataFrame:
    """Distinct orders per purchase month text and status text."""
    return orders.groupBy(
        F.substring("order_purchase_timestamp", 1, 7).alias("year_month"), "order_status"
    ).agg(F.count_distinct("order_id").alias("orders"))


def weekday_hour_orders(orders: DataFrame) -> DataFrame:
    """Distinct orders by purchase weekday (1 = Monday) and hour, any status."""
    timed = orders.select(
        "order_id", try_parse_wall_clock("order_purchase_timestamp").alias("_at")
    ).where(F.col("_at").isNotNull())
    return timed.groupBy(
        (F.weekday(F.col("_at").cast("date")) + 1).alias("weekday"),
        F.hour("_at").alias("hour"),
    ).agg(F.count_distinct("order_id").alias("orders"))


def basket_size_distribution(items: DataFrame) -> DataFrame:
    """Orders by number of distinct line numbers."""
    return (
        items.groupBy("order_id")
        .agg(F.count_distinct("order_item_id").alias("lines"))
        .where(F.col("lines") >= 1)
        .groupBy("lines")
        .agg(count_rows().alias("orders"))
    )


def payment_installments_profile(payments: DataFrame) -> DataFrame:
    """Payments, value and mean ticket per payment type and instalment count."""
    return payments.groupBy("payment_type", "payment_installments").agg(
        count_rows().alias("payments"),
        rounded(exact_sum("payment_value")).alias("total_value"),
        mean(exact_sum("payment_value"), F.count("payment_value"))
        .alias("avg_value"),
    )


def order_payment_reconciliation(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders whose payments differ from goods plus freight by more than 0.01, or
    that have items but no payments or the reverse."""
    item_totals = items.groupBy("order_id").agg(
        F.round(F.coalesce(exact_sum("price"), _zero()) + F.coalesce(exact_sum("freight_value"), _zero()), 2)
        .alias("_items")
    )
    paid_totals = payments.groupBy("order_id").agg(
        F.round(F.coalesce(exact_sum("payment_value"), _zero()), 2).alias("_paid")
    )
    both = item_totals.join(paid_totals, "order_id", "full_outer")
    diff = F.col("_paid") - F.col("_items")
    return both.where(
        F.col("_items").isNull() | F.col("_paid").isNull() | (F.abs(diff) > F.lit(0.01).cast("decimal(3,2)"))
    ).select(
        "order_id",
        F.col("_items").cast("double").alias("items_total"),
        F.col("_paid").cast("double").alias("paid_total"),
        diff.cast("double").alias("difference"),
    )


def shipping_limit_compliance(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per seller, share of lines handed to the carrier after the shipping limit."""
    carried = orders.select(
        "order_id", try_parse_wall_clock("order_delivered_carrier_date").alias("_carrier")
    ).where(F.col("_carrier").isNotNull())
    limits = items.select(
        "order_id", "seller_id", try_parse_wall_clock("shipping_limit_date").alias("_limit")
    ).where(F.col("_limit").isNotNull() & F.col("seller_id").isNotNull())
    return (
        carried.join(limits, "order_id")
        .groupBy("seller_id")
        .agg(count_rows().alias("lines"),
             F.count_if(F.col("_carrier") > F.col("_limit")).alias("late_lines"))
        .withColumn("late_rate", F.col("late_lines") / F.col("lines"))
    )


def seller_scorecard(items: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per seller: lines, orders, item revenue and mean review score of its orders."""
    sold = items.where(F.col("seller_id").isNotNull())
    totals = sold.groupBy("seller_id").agg(
        count_rows().alias("order_lines"),
        F.count_distinct("order_id").alias("orders"),
        rounded(exact_sum("price")).alias("revenue"),
    )
    scores = (
        sold.select("seller_id", "order_id").distinct()
        .join(review_sums_per_order(reviews), "order_id")
        .groupBy("seller_id")
        .agg(mean(F.sum("_score_sum"), F.sum("_scored"))
             .alias("avg_review_score"))
    )
    return totals.join(scores, "seller_id", "left")


def _ranked_top(df: DataFrame, group: str, measure: str, k: int) -> DataFrame:
    """Rows whose rank (1 + rows of the group with a strictly greater measure,
    NULL lowest) is at most k; ties at the cut are kept. Spark applies the rank
    limit per partition before the shuffle, so only top rows move."""
    w = Window.partitionBy(group).orderBy(F.desc_nulls_last(measure))
    return df.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= k)


def top_products_per_category(items: DataFrame, products: DataFrame, k: int = 3) -> DataFrame:
    """The k best-selling products by item revenue in each category, ties kept."""
    per_product = items.groupBy("product_id").agg(
        count_rows().alias("_lines"), exact_sum("price").alias("_price")
    )
    per_pair = (
        per_product.join(products.select("product_id", "product_category_name"), "product_id")
        .groupBy("product_category_name", "product_id")
        .agg(F.sum("_lines").cast("bigint").alias("order_lines"),
             rounded(F.sum("_price")).alias("revenue"))
    )
    return _ranked_top(per_pair, "product_category_name", "revenue", k).select(
        "product_category_name", "product_id", "order_lines", "revenue",
        F.col("rank").cast("int").alias("rank"),
    )


def seller_monthly_top10(orders: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The k sellers with the highest delivered item revenue per purchase month, ties kept."""
    per_month = (
        delivered_purchases(orders).select("order_id", "year_month")
        .join(items.where(F.col("seller_id").isNotNull()).select("order_id", "seller_id", "price"),
              "order_id")
        .groupBy("year_month", "seller_id")
        .agg(count_rows().alias("order_lines"), rounded(exact_sum("price")).alias("revenue"))
    )
    return _ranked_top(per_month, "year_month", "revenue", k).select(
        "year_month", "seller_id", "order_lines", "revenue", F.col("rank").cast("int").alias("rank")
    )


def freight_share_by_category(items: DataFrame, products: DataFrame) -> DataFrame:
    """Freight's share of goods plus freight per category."""
    per_product = items.groupBy("product_id").agg(
        exact_sum("price").alias("_price"), exact_sum("freight_value").alias("_freight")
    )
    sums = (
        per_product.join(products.select("product_id", "product_category_name"), "product_id")
        .groupBy("product_category_name")
        .agg(F.coalesce(F.sum("_price"), _zero()).alias("_g"),
             F.coalesce(F.sum("_freight"), _zero()).alias("_f"))
    )
    denominator = F.col("_g") + F.col("_f")
    return sums.select(
        "product_category_name",
        rounded(F.col("_g")).alias("goods"),
        rounded(F.col("_f")).alias("freight"),
        F.when(denominator != 0, mean(F.col("_f"), denominator))
        .alias("freight_share"),
    )


def price_median_by_category(items: DataFrame, products: DataFrame) -> DataFrame:
    """Exact lower median item price per category (value at position ceil(n/2)).

    Lines are first counted per (category, price), so a category's group holds
    one row per distinct price, not one per line; a running count over prices
    then finds the median position.
    """
    per_price = (
        items.where(F.col("price").isNotNull())
        .groupBy("product_id", "price").agg(count_rows().alias("_n"))
        .join(products.select("product_id", "product_category_name"), "product_id")
        .groupBy("product_category_name", "price").agg(F.sum("_n").alias("_n"))
    )
    w_running = Window.partitionBy("product_category_name").orderBy("price").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    w_all = Window.partitionBy("product_category_name")
    return (
        per_price.select(
            "product_category_name", "price",
            F.sum("_n").over(w_running).alias("_upto"),
            F.sum("_n").over(w_all).alias("_total"),
        )
        .where(F.col("_upto") >= F.ceil(F.col("_total") / 2))
        .groupBy("product_category_name")
        .agg(F.first("_total").cast("bigint").alias("priced_lines"),
             F.min("price").alias("median_price"))
    )


def category_pair_cooccurrence(items: DataFrame, products: DataFrame) -> DataFrame:
    """Orders holding both categories of each unordered pair.

    Each order is reduced to its sorted set of distinct categories; orders are
    then counted per distinct set, and only the distinct sets are expanded into
    pairs (weighted by their order count). A set is bounded by the category
    vocabulary, and single-category orders produce nothing.
    """
    order_categories = items.select("order_id", "product_id").join(
        products.where(F.col("product_category_name").isNotNull())
        .select("product_id", "product_category_name"), "product_id")
    sets = (
        order_categories.groupBy("order_id")
        .agg(F.array_sort(F.collect_set("product_category_name")).alias("_set"))
        .where(F.size("_set") >= 2)
        .groupBy("_set").agg(count_rows().alias("_orders"))
    )
    pairs = F.flatten(F.transform(
        "_set",
        lambda a, i: F.transform(F.slice("_set", i + 2, F.size("_set")),
                                 lambda b: F.struct(a.alias("category_a"), b.alias("category_b"))),
    ))
    return (
        sets.select(F.explode(pairs).alias("_p"), "_orders")
        .groupBy(F.col("_p.category_a").alias("category_a"), F.col("_p.category_b").alias("category_b"))
        .agg(F.sum("_orders").cast("bigint").alias("orders"))
    )


def average_order_value_by_month(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders, goods, freight and average order value of delivered purchases per month."""
    joined = delivered_purchases(orders).select("order_id", "year_month").join(
        per_order_item_sums(items), "order_id")
    sums = joined.groupBy("year_month").agg(
        F.count_distinct("order_id").alias("orders"),
        F.coalesce(F.sum("_price"), _zero()).alias("_g"),
        F.coalesce(F.sum("_freight"), _zero()).alias("_f"),
    )
    return sums.select(
        "year_month", "orders", rounded(F.col("_g")).alias("goods"),
        rounded(F.col("_f")).alias("freight"),
        mean(F.col("_g") + F.col("_f"), F.col("orders")).alias("avg_order_value"),
    ).orderBy("year_month")


def cumulative_monthly_revenue(monthly: DataFrame) -> DataFrame:
    """Running total of monthly delivered revenue. The input has one row per
    calendar month, so the single ordered window stays small at any data size."""
    w = Window.orderBy("year_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        monthly.where(F.col("year_month").isNotNull())
        .select("year_month", "total_revenue",
                rounded(F.sum(F.col("total_revenue").cast("decimal(38,2)")).over(w))
                .alias("cumulative_revenue"))
        .orderBy("year_month")
    )


def category_monthly_growth(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Delivered revenue per category and month, with the previous calendar
    month's revenue of the same category and the growth over it."""
    per_product_month = (
        delivered_purchases(orders).select("order_id", "year_month")
        .join(items.select("order_id", "product_id", "price"), "order_id")
        .groupBy("product_id", "year_month").agg(exact_sum("price").alias("_price"))
    )
    revenue = (
        per_product_month.join(products.select("product_id", "product_category_name"), "product_id")
        .groupBy("product_category_name", "year_month")
        .agg(rounded(F.sum("_price")).alias("revenue"))
    )
    prev = revenue.select(
        F.col("product_category_name").alias("_cat"),
        (month_index("year_month") + 1).alias("_next"),
        F.col("revenue").alias("prev_revenue"),
    )
    joined = revenue.join(
        prev,
        revenue["product_category_name"].eqNullSafe(prev["_cat"])
        & (month_index(revenue["year_month"]) == prev["_next"]),
        "left",
    )
    growth: Column = F.when(
        F.col("prev_revenue").isNotNull() & (F.col("prev_revenue") != 0),
        F.col("revenue") / F.col("prev_revenue") - 1,
    )
    return joined.select(
        "product_category_name", "year_month", "revenue", "prev_revenue", growth.alias("growth")
    )


def seller_delivery_performance(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per seller: delivered order lines with a valid estimate, the share that
    arrived after the estimated calendar date, and the mean whole days late
    (negative when early), to rank sellers on fulfilment.

    Delivered orders are reduced to one row per order before the join on
    order_id (which reuses that partitioning), and the hot seller's lines are
    combined map-side in the final per-seller aggregation.
    """
    per_order = (
        delivered_with_estimate(orders)
        .select("order_id",
                (calendar_days("estimated_at", "delivered_at") > 0).cast("int").alias("_late"),
                whole_days("estimated_at", "delivered_at").alias("_delay"))
        .groupBy("order_id")
        .agg(count_rows().alias("_rows"), F.sum("_late").alias("_late"),
             F.sum("_delay").alias("_delay"))
    )
    return (
        items.where(F.col("seller_id").isNotNull()).select("order_id", "seller_id")
        .join(per_order, "order_id")
        .groupBy("seller_id")
        .agg(
            F.sum("_rows").cast("bigint").alias("delivered_lines"),
            F.sum("_late").cast("bigint").alias("late_lines"),
            F.sum("_delay").alias("_delay"),
        )
        .select(
            "seller_id", "delivered_lines", "late_lines",
            (F.col("late_lines") / F.col("delivered_lines")).alias("late_rate"),
            mean(F.col("_delay"), F.col("delivered_lines"))
            .alias("avg_days_late"),
        )
    )


def freight_per_kg_by_lane(orders: DataFrame, items: DataFrame, products: DataFrame,
                           customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """Freight paid per kilogram of goods on each shipping lane (seller state to
    customer state), over delivered order lines with a freight value and a
    positive product weight, to spot expensive lanes.

    Lines are summed per (customer state, seller) after the customer join, so
    the hot seller is a few rows per state when it meets the seller table.
    """
    weights = products.where(F.col("product_weight_g") > 0).select("product_id", "product_weight_g")
    weighted = (
        items.where(F.col("freight_value").isNotNull() & F.col("seller_id").isNotNull())
        .select("order_id", "product_id", "seller_id", "freight_value")
        .join(weights, "product_id")
    )
    per_lane = (
        orders.where(is_delivered()).select("order_id", "customer_id")
        .join(customers.select("customer_id", "customer_state"), "customer_id")
        .join(weighted, "order_id")
        .groupBy("customer_state", "seller_id")
        .agg(count_rows().alias("_lines"), exact_sum("freight_value").alias("_freight"),
             F.sum(F.col("product_weight_g").cast("decimal(24,6)")).alias("_grams"))
        .join(sellers.select("seller_id", "seller_state"), "seller_id")
        .groupBy("seller_state", "customer_state")
        .agg(F.sum("_lines").cast("bigint").alias("lines"), F.sum("_freight").alias("_freight"),
             F.sum("_grams").alias("_grams"))
    )
    return per_lane.select(
        "seller_state", "customer_state", "lines",
        rounded(F.col("_freight")).alias("freight"),
        rounded(F.col("_grams") / 1000, 3).alias("weight_kg"),
        (mean(F.col("_freight"), F.col("_grams")) * 1000).alias("freight_per_kg"),
    )


def revenue_forecast(monthly: DataFrame, ahead: int = 6, history: int = 12) -> DataFrame:
    """Expected revenue of the coming months: the straight line through the latest
    ``history`` months, carried on and never below zero.

    Months with under a tenth of the busiest month's orders are left out: they are
    starting up, not yet complete or mistyped."""
    busiest = monthly.select(F.max("total_orders")).scalar()
    known = monthly.where(F.col("total_orders") * 10 >= busiest).select(
        month_index("year_month").alias("at"), "total_revenue").where(F.col("at").isNotNull())
    line = known.orderBy(F.desc("at")).limit(history).agg(
        F.max("at").alias("last"),
        F.regr_slope("total_revenue", "at").alias("slope"), F.regr_intercept("total_revenue", "at").alias("start"))
    coming = line.where(F.col("last").isNotNull()).withColumn(
        "at", F.explode(F.sequence(F.col("last") + 1, F.col("last") + ahead)))
    expected = F.greatest(F.lit(0.0), F.col("start") + F.col("slope") * F.col("at"))
    return coming.select(
        F.format_string("%04d-%02d", F.floor(F.col("at") / 12), F.col("at") % 12 + 1).alias("year_month"),
        F.round(expected, 2).alias("expected_revenue"))
