"""Commerce facts and marts: orders, revenue, delivery and customer retention.

``order_fact`` reduces every child table to one row per order *before*
joining, so items, payments and reviews never multiply each other.  Each
mart is a function of the fact (and, for categories, of the order-category
bridge).  A "customer" is the person, ``customer_unique_id``; "delivered"
means ``order_status`` is exactly ``'delivered'``.

Scale notes
-----------
* Child aggregates are hash aggregates with a map-side partial step, so an
  order with many lines, or a hot product, is combined before the shuffle.
* Per-customer work (first month, order counts) is a ``groupBy`` on the
  customer, never a window over all of a customer's rows: a reseller owning a
  third of all orders is reduced by partial aggregation instead of landing in
  one task.  The later join back is on at most one row per customer and
  month, so its size per key is bounded by the number of months.
* Grand totals and the latest month are scalar subqueries (one row), not
  cross joins.  The only unpartitioned window (``lag`` over months) runs on
  one row per calendar month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martsmith.functions import (cents, from_cents, mean_cents, mean_of, month_start,
                                 months_apart, percent_of, rounded_ratio)

DELIVERED = "delivered"
FAILED_STATUSES = ("canceled", "unavailable")

ORDER_FACT_COLUMNS = (
    "order_id", "customer_id", "customer_unique_id", "customer_city", "customer_state",
    "order_status", "purchase_ts", "approved_ts", "carrier_ts", "delivered_ts",
    "estimated_delivery_ts", "items_count", "item_revenue", "freight_value", "payment_value",
    "avg_review_score",
)


def _is_delivered() -> Column:
    return F.col("order_status") == F.lit(DELIVERED)


def _money(name: str) -> Column:
    return from_cents(F.coalesce(F.col(name), F.lit(0).cast("bigint")))


def order_fact(orders: DataFrame, customers: DataFrame, items: DataFrame,
               payments: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per order whose customer exists, with per-order measures.

    Items give ``items_count``, ``item_revenue`` (price) and ``freight_value``;
    payments give ``payment_value``; reviews give ``avg_review_score`` (mean
    score rounded to 2 places, NULL without reviews).  Missing counts and
    money are 0.  Repeated child rows count every time.
    """
    base = (orders
            .select("order_id", "customer_id", "order_status",
                    F.col("order_purchase_timestamp").alias("purchase_ts"),
                    F.col("order_approved_at").alias("approved_ts"),
                    F.col("order_delivered_carrier_date").alias("carrier_ts"),
                    F.col("order_delivered_customer_date").alias("delivered_ts"),
                    F.col("order_estimated_delivery_date").alias("estimated_delivery_ts"))
            .join(customers.select("customer_id", "customer_unique_id", "customer_city",
                                   "customer_state"),
                  "customer_id", "inner"))
    item_totals = items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("items_count"),
        F.sum(cents("price")).alias("item_revenue"),
        F.sum(cents("freight_value")).alias("freight_value"))
    payment_totals = payments.groupBy("order_id").agg(
        F.sum(cents("payment_value")).alias("payment_value"))
    review_means = reviews.groupBy("order_id").agg(
        mean_of(F.sum("review_score"), F.count("review_score")).alias("avg_review_score"))
    fact = (base
            .join(item_totals, "order_id", "left")
            .join(payment_totals, "order_id", "left")
            .join(review_means, "order_id", "left"))
    return fact.select(
        "order_id", "customer_id", "customer_unique_id", "customer_city", "customer_state",
        "order_status", "purchase_ts", "approved_ts", "carrier_ts", "delivered_ts",
        "estimated_delivery_ts",
        F.coalesce("items_count", F.lit(0)).cast("bigint").alias("items_count"),
        _money("item_revenue").alias("item_revenue"),
        _money("freight_value").alias("freight_value"),
        _money("payment_value").alias("payment_value"),
        F.col("avg_review_score").cast("double"))


def order_category_bridge(items: DataFrame, products: DataFrame,
                          categories: DataFrame) -> DataFrame:
    """Item revenue (price, no freight) per order and product category.

    The category is the English name where one exists, else the product's own
    category, else ``'unknown'``.  Every item counts, whatever its order.
    """
    named = (items.select("order_id", "product_id", cents("price").alias("price"))
             .join(products.select("product_id", "product_category_name"), "product_id", "left")
             .join(categories.select("product_category_name", "product_category_name_english"),
                   "product_category_name", "left"))
    category = F.coalesce("product_category_name_english", "product_category_name",
                          F.lit("unknown"))
    return (named.groupBy("order_id", category.alias("category"))
            .agg(from_cents(F.sum("price")).alias("category_revenue")))


def kpi_snapshot_12m(fact: DataFrame, months: int = 12) -> DataFrame:
    """Headline KPIs over delivered orders in the last ``months`` calendar months.

    The window ends with the month of the latest purchase of *any* status.
    On-time means delivered no later than estimated; a missing time counts as
    late.  Always one row.
    """
    days = F.datediff(F.to_date("delivered_ts"), F.to_date("purchase_ts"))
    measures = {
        "orders": F.count(F.when(_is_delivered(), F.col("order_id"))),
        "rows": F.count_if(_is_delivered()),
        "revenue": F.sum(F.when(_is_delivered(), cents("payment_value"))),
        "review_sum": F.sum(F.when(_is_delivered(), cents("avg_review_score"))),
        "reviewed": F.count(F.when(_is_delivered(), F.col("avg_review_score"))),
        "on_time": F.count_if(_is_delivered() & (F.col("delivered_ts") <= F.col("estimated_delivery_ts"))),
        "day_sum": F.sum(F.when(_is_delivered(), days)),
        "day_n": F.count(F.when(_is_delivered(), days))}
    per_month = fact.groupBy(month_start("purchase_ts").alias("month")).agg(
        *[measure.alias(name) for name, measure in measures.items()])
    latest = F.max("month").over(Window.partitionBy())  # one row per month
    totals = (per_month.withColumn("latest", latest)
              .filter(F.col("month") >= F.add_months("latest", -(months - 1)))
              .agg(*[F.sum(name).alias(name) for name in measures])
              .withColumns({name: F.coalesce(name, F.lit(0)) for name in
                            ("orders", "rows", "reviewed", "on_time", "day_n")}))
    return totals.select(
        F.col("orders").cast("bigint"),
        from_cents("revenue").alias("gross_revenue"),
        mean_cents(F.col("revenue"), F.col("orders")).alias("aov"),
        mean_cents(F.col("review_sum"), F.col("reviewed")).alias("avg_review_score"),
        percent_of(F.col("on_time"), F.col("rows")).alias("on_time_delivery_pct"),
        mean_of(F.col("day_sum"), F.col("day_n")).alias("avg_delivery_days"))


def monthly_revenue_orders(fact: DataFrame) -> DataFrame:
    """Delivered orders and payment revenue per purchase month, with growth.

    Growth compares with the previous month that has a row; NULL for the
    first month or a zero base.  A NULL purchase time forms its own row,
    ordered after every month.
    """
    monthly = (fact.filter(_is_delivered())
               .groupBy(month_start("purchase_ts").alias("month"))
               .agg(F.count("order_id").alias("orders"),
                    F.sum(cents("payment_value")).alias("revenue")))
    previous = F.lag("revenue").over(Window.orderBy(F.col("month").asc_nulls_last()))
    return (monthly
            .select("month", "orders", "revenue", previous.alias("prev"))
            .select("month",
                    F.col("orders").cast("bigint"),
                    from_cents("revenue").alias("revenue"),
                    rounded_ratio(F.col("revenue") - F.col("prev"), F.col("prev"), factor=100)
                    .alias("mom_revenue_pct"))
            .orderBy(F.col("month").asc_nulls_last()))


def customer_order_counts(fact: DataFrame) -> DataFrame:
    """Delivered orders per customer (person)."""
    return (fact.filter(_is_delivered())
            .groupBy("customer_unique_id")
            .agg(F.count("order_id").alias("delivered_orders")))


def customer_repeat_rate(fact: DataFrame, min_orders: int = 2) -> DataFrame:
    """Share of customers with a delivered order who have at least ``min_orders``."""
    per_customer = customer_order_counts(fact)
    return (per_customer
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.count_if(F.col("delivered_orders") >= min_orders).alias("repeat_customers"))
            .select(F.col("customers").cast("bigint"),
                    F.col("repeat_customers").cast("bigint"),
                    percent_of(F.col("repeat_customers"), F.col("customers"))
                    .alias("repeat_rate_pct")))


def customer_months(fact: DataFrame) -> DataFrame:
    """Distinct (customer, purchase month) pairs with a delivered order, and
    each customer's first such month.

    One ``groupBy`` gathers a customer's months; there are never more of them
    than calendar months, however many orders a customer has.
    """
    active = fact.filter(_is_delivered() & F.col("customer_unique_id").isNotNull()
                         & F.col("purchase_ts").isNotNull())
    return (active.groupBy("customer_unique_id")
            .agg(F.collect_set(month_start("purchase_ts")).alias("months"))
            .select("customer_unique_id", F.array_min("months").alias("first_month"),
                    F.explode("months").alias("month")))


def new_vs_returning_monthly(fact: DataFrame) -> DataFrame:
    """Per month, customers buying for the first time versus returning ones."""
    return (customer_months(fact)
            .groupBy("month")
            .agg(F.count_if(F.col("month") == F.col("first_month")).cast("bigint")
                 .alias("new_customers"),
                 F.count_if(F.col("month") > F.col("first_month")).cast("bigint")
                 .alias("returning_customers"))
            .orderBy("month"))


def sla_state(fact: DataFrame, min_orders: int = 100) -> DataFrame:
    """Delivery speed, delay and on-time share per customer state.

    Uses delivered orders with both a delivery and an estimated time.  Delay
    is delivery date minus estimated date (negative when early); on time
    compares full timestamps.  Keeps states with at least ``min_orders``.
    """
    done = fact.filter(_is_delivered() & F.col("delivered_ts").isNotNull()
                       & F.col("estimated_delivery_ts").isNotNull())
    delivery_days = F.datediff(F.to_date("delivered_ts"), F.to_date("purchase_ts"))
    delay_days = F.datediff(F.to_date("delivered_ts"), F.to_date("estimated_delivery_ts"))
    per_state = done.groupBy("customer_state").agg(
        F.count("order_id").alias("delivered_orders"),
        F.count(F.lit(1)).alias("rows"),
        F.sum(delivery_days).alias("days_sum"),
        F.count(delivery_days).alias("days_n"),
        F.sum(delay_days).alias("delay_sum"),
        F.count(delay_days).alias("delay_n"),
        F.count_if(F.col("delivered_ts") <= F.col("estimated_delivery_ts")).alias("on_time"))
    return (per_state
            .filter(F.col("delivered_orders") >= min_orders)
            .select("customer_state",
                    F.col("delivered_orders").cast("bigint"),
                    mean_of(F.col("days_sum"), F.col("days_n")).alias("avg_delivery_days"),
                    mean_of(F.col("delay_sum"), F.col("delay_n")).alias("avg_delay_days"),
                    percent_of(F.col("on_time"), F.col("rows")).alias("on_time_pct"))
            .orderBy(F.col("on_time_pct").asc_nulls_last(), "customer_state"))


def top_categories(fact: DataFrame, bridge: DataFrame) -> DataFrame:
    """Item revenue and delivered orders per category, highest revenue first.

    An order counts once in each of its categories.  All categories are
    returned.
    """
    delivered_ids = fact.filter(_is_delivered()).select("order_id")
    rows = bridge.join(delivered_ids, "order_id", "left_semi")
    return (rows.groupBy("category")
            .agg(F.sum(cents("category_revenue")).alias("revenue"),
                 F.count_distinct("order_id").alias("orders"))
            .select("category", from_cents("revenue").alias("revenue"),
                    F.col("orders").cast("bigint"))
            .orderBy(F.col("revenue").desc(), "category"))


def payment_mix(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Payment value and its share per payment type, for delivered orders.

    Reads the raw payment and order tables, so orders whose customer is
    missing still count.  The share is by value.
    """
    delivered_ids = orders.filter(_is_delivered()).select("order_id")
    by_type = (payments.join(delivered_ids, "order_id", "left_semi")
               .groupBy("payment_type")
               .agg(F.sum(cents("payment_value")).alias("value")))
    total = by_type.agg(F.sum("value")).scalar()
    return (by_type
            .select("payment_type",
                    from_cents("value").alias("payment_value"),
                    percent_of(F.col("value"), total).alias("share_pct"))
            .orderBy(F.col("payment_value").desc(), "payment_type"))


def failed_order_trend(fact: DataFrame, failed: tuple[str, ...] = FAILED_STATUSES) -> DataFrame:
    """Per purchase month: all orders, failed orders and the failed share."""
    per_order = (fact.groupBy(month_start("purchase_ts").alias("month"), "order_id")
                 .agg(F.max(F.col("order_status").isin(*failed)).alias("failed")))
    return (per_order.groupBy("month")
            .agg(F.count(F.lit(1)).alias("total_orders"),
                 F.count_if(F.col("failed")).alias("failed_orders"))
            .select("month",
                    F.col("total_orders").cast("bigint"),
                    F.col("failed_orders").cast("bigint"),
                    percent_of(F.col("failed_orders"), F.col("total_orders"))
                    .alias("failed_order_pct"))
            .orderBy(F.col("month").asc_nulls_last()))


def cohort_retention(fact: DataFrame, max_month: int = 6) -> DataFrame:
    """Share of each first-purchase cohort active 0 to ``max_month`` months later.

    Not cumulative; a (cohort, month) cell without active customers has no row.
    """
    cells = (customer_months(fact)
             .select(F.col("first_month").alias("cohort_month"),
                     months_apart("month", "first_month").alias("month_number"))
             .filter(F.col("month_number").between(0, max_month))
             .groupBy("cohort_month", "month_number")
             .agg(F.count(F.lit(1)).alias("active_customers")))
    first = F.when(F.col("month_number") == 0, F.col("active_customers"))
    return (cells.withColumn("cohort_size", F.max(first).over(Window.partitionBy("cohort_month")))
            .select("cohort_month", "month_number",
                    F.col("active_customers").cast("bigint"),
                    percent_of(F.col("active_customers"), F.col("cohort_size"))
                    .alias("retention_pct"))
            .orderBy("cohort_month", "month_number"))


def monthly_customers_approx(fact: DataFrame, log_entries: int = 14) -> DataFrame:
    """Distinct customers with a delivered order per month, estimated.

    Each month gets a theta sketch of up to ``2 ** log_entries`` customer
    hashes: exact while a month has fewer customers, and within about 1%
    beyond.  Sketches are built per task and merged, so no task sees all ids
    of a month.  ``orders`` is exact.
    """
    active = fact.filter(_is_delivered() & F.col("customer_unique_id").isNotNull()
                         & F.col("purchase_ts").isNotNull())
    return (active.groupBy(month_start("purchase_ts").alias("month"))
            .agg(F.theta_sketch_estimate(F.theta_sketch_agg("customer_unique_id", log_entries))
                 .cast("double").alias("customers_estimate"),
                 F.count("order_id").cast("bigint").alias("orders"))
            .orderBy("month"))


# Delivery delay buckets, in display order: (label, lowest delay in days, highest or None).
DELAY_BUCKETS = (
    ("early", None, -1),
    ("on_time", 0, 0),
    ("late_1_3", 1, 3),
    ("late_4_7", 4, 7),
    ("late_8_plus", 8, None),
)


def _delay_bucket(delay: Column) -> tuple[Column, Column]:
    label, order = F.lit(None).cast("string"), F.lit(None).cast("int")
    for position, (name, low, high) in reversed(list(enumerate(DELAY_BUCKETS))):
        inside = F.lit(True)
        if low is not None:
            inside = inside & (delay >= low)
        if high is not None:
            inside = inside & (delay <= high)
        label = F.when(inside, F.lit(name)).otherwise(label)
        order = F.when(inside, F.lit(position)).otherwise(order)
    return label, order


def review_score_by_delay(fact: DataFrame, low_score: float = 2.0) -> DataFrame:
    """Mean review score of delivered orders per delivery-delay bucket.

    Delay is delivery date minus estimated date in days (negative when
    early).  Uses delivered orders with both dates and a review.
    ``low_score_pct`` is the share of those orders whose mean score is at
    most ``low_score``.  Shows how late deliveries drag scores down.
    """
    delay = F.datediff(F.to_date("delivered_ts"), F.to_date("estimated_delivery_ts"))
    label, order = _delay_bucket(delay)
    rows = fact.filter(_is_delivered() & F.col("delivered_ts").isNotNull()
                       & F.col("estimated_delivery_ts").isNotNull()
                       & F.col("avg_review_score").isNotNull())
    return (rows.groupBy(label.alias("delay_bucket"), order.alias("bucket_order"))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.sum(cents("avg_review_score")).alias("score_sum"),
                 F.count_if(F.col("avg_review_score") <= low_score).alias("low"))
            .select("delay_bucket", "bucket_order",
                    F.col("n").cast("bigint").alias("reviewed_orders"),
                    mean_cents(F.col("score_sum"), F.col("n")).alias("avg_review_score"),
                    percent_of(F.col("low"), F.col("n")).alias("low_score_pct"))
            .orderBy("bucket_order"))


def category_delivery_sla(fact: DataFrame, bridge: DataFrame, min_orders: int = 100) -> DataFrame:
    """Delivery speed, delay and on-time share per product category.

    Same measures as the per-state view, over delivered orders with both
    times, counting an order once in each of its categories.  Keeps
    categories with at least ``min_orders`` such orders.
    """
    done = fact.filter(_is_delivered() & F.col("delivered_ts").isNotNull()
                       & F.col("estimated_delivery_ts").isNotNull()
                       ).select("order_id", "purchase_ts", "delivered_ts", "estimated_delivery_ts")
    per_order = bridge.select("order_id", "category").join(done, "order_id", "inner")
    delivery_days = F.datediff(F.to_date("delivered_ts"), F.to_date("purchase_ts"))
    delay_days = F.datediff(F.to_date("delivered_ts"), F.to_date("estimated_delivery_ts"))
    per_category = per_order.groupBy("category").agg(
        F.count_distinct("order_id").alias("delivered_orders"),
        F.count(F.lit(1)).alias("rows"),
        F.sum(delivery_days).alias("days_sum"),
        F.count(delivery_days).alias("days_n"),
        F.sum(delay_days).alias("delay_sum"),
        F.count(delay_days).alias("delay_n"),
        F.count_if(F.col("delivered_ts") <= F.col("estimated_delivery_ts")).alias("on_time"))
    return (per_category
            .filter(F.col("delivered_orders") >= min_orders)
            .select("category",
                    F.col("delivered_orders").cast("bigint"),
                    mean_of(F.col("days_sum"), F.col("days_n")).alias("avg_delivery_days"),
                    mean_of(F.col("delay_sum"), F.col("delay_n")).alias("avg_delay_days"),
                    percent_of(F.col("on_time"), F.col("rows")).alias("on_time_pct"))
            .orderBy(F.col("on_time_pct").asc_nulls_last(), "category"))


def seller_state_revenue(fact: DataFrame, items: DataFrame, sellers: DataFrame) -> DataFrame:
    """Item revenue, freight, orders and active sellers per seller state.

    Counts the items of delivered orders.  Items whose seller has no row in
    the seller table fall under state ``'unknown'``.  Sorted by revenue.
    """
    delivered_ids = fact.filter(_is_delivered()).select("order_id")
    lines = (items.select("order_id", "seller_id", cents("price").alias("price"),
                          cents("freight_value").alias("freight"))
             .join(delivered_ids, "order_id", "left_semi")
             .join(sellers.select("seller_id", "seller_state"), "seller_id", "left"))
    state = F.coalesce(F.col("seller_state"), F.lit("unknown"))
    return (lines.groupBy(state.alias("seller_state"))
            .agg(F.sum("price").alias("revenue"), F.sum("freight").alias("freight"),
                 F.count_distinct("order_id").alias("orders"),
                 F.count_distinct("seller_id").alias("sellers"))
            .select("seller_state", from_cents("revenue").alias("item_revenue"),
                    from_cents("freight").alias("freight_value"),
                    F.col("orders").cast("bigint"), F.col("sellers").cast("bigint"))
            .orderBy(F.col("item_revenue").desc(), "seller_state"))
