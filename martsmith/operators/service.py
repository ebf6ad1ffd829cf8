"""Who delivers well, what sells together and where supply is short.

Views for operations teams over the order fact, the raw shop tables and the
trip fact.  Orders count once in each group they belong to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martsmith.functions import cents, from_cents, mean_cents, mean_of, microseconds_between, percent_of, rounded_ratio
from martsmith.functions.calendar import month_start, months_apart, weekday_sun0
from martsmith.session import stored

MICROS_PER_HOUR = 3_600_000_000
#: The month in the name of a monthly trip file.
FILE_MONTH = r"_tripdata_(\d{4}-(?:0[1-9]|1[0-2]))\.parquet$"
STAGES = {"approval": ("purchase_ts", "approved_ts"), "handover": ("approved_ts", "carrier_ts"),
          "transit": ("carrier_ts", "delivered_ts"), "total": ("purchase_ts", "delivered_ts")}


def _delivered(fact: DataFrame) -> DataFrame:
    return fact.filter(F.col("order_status") == "delivered")


def installment_mix(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Payment value, orders and their mean whole value per number of installments."""
    wide = Window.partitionBy("order_id")
    paid = (payments.join(orders.filter("order_status = 'delivered'").select("order_id"), "order_id", "left_semi")
            .groupBy("order_id", "payment_installments").agg(F.sum(cents("payment_value")).alias("value"))
            .withColumn("order_value", F.sum("value").over(wide)))
    return (paid.groupBy("payment_installments")
            .agg(F.sum("value").alias("value"), F.count(F.lit(1)).alias("orders"), F.sum("order_value").alias("whole"))
            .select("payment_installments", from_cents("value").alias("payment_value"), "orders",
                    mean_cents(F.col("whole"), F.col("orders")).alias("avg_order_value"))
            .orderBy("payment_installments"))


def _sold(fact: DataFrame, items: DataFrame, sellers: DataFrame) -> DataFrame:
    """One row per delivered order and seller, with the seller's state and revenue."""
    per_seller = items.groupBy("order_id", "seller_id").agg(
        F.sum(cents("price")).alias("revenue"), F.min("shipping_limit_date").alias("ship_by"))
    return (per_seller.join(_delivered(fact), "order_id")
            .join(sellers.select("seller_id", "seller_state"), "seller_id", "left")
            .withColumn("seller_state", F.coalesce("seller_state", F.lit("unknown"))))


def seller_delivery_sla(fact: DataFrame, items: DataFrame, sellers: DataFrame) -> DataFrame:
    """Delivery days and on-time share per seller state, beside its delivered sales."""
    timed = F.col("delivered_ts").isNotNull() & F.col("estimated_delivery_ts").isNotNull()
    days = F.when(timed, F.datediff(F.to_date("delivered_ts"), F.to_date("purchase_ts")))
    per_order = _sold(fact, items, sellers).groupBy(
        "seller_state", "order_id", timed.cast("int").alias("timed"), days.alias("days"),
        (F.col("delivered_ts") <= F.col("estimated_delivery_ts")).alias("on_time")).agg(F.sum("revenue").alias("revenue"))
    return (per_order.groupBy("seller_state")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("revenue"), F.sum("timed").alias("timed_orders"),
                 F.sum("days").alias("days"), F.count("days").alias("n_days"), F.count_if("on_time").alias("on_time"))
            .select("seller_state", "orders", from_cents("revenue").alias("item_revenue"), "timed_orders",
                    mean_of(F.col("days"), F.col("n_days")).alias("avg_delivery_days"),
                    percent_of(F.col("on_time"), F.col("timed_orders")).alias("on_time_pct"))
            .orderBy("seller_state"))


def seller_scorecard(fact: DataFrame, items: DataFrame, sellers: DataFrame) -> DataFrame:
    """Sales, late handovers to the carrier, on-time deliveries and review score of every seller."""
    on_time = F.col("delivered_ts") <= F.col("estimated_delivery_ts")
    # Late for any item means later than the earliest limit.
    late = F.col("carrier_ts") > F.col("ship_by")
    return (_sold(fact, items, sellers).groupBy("seller_id", "seller_state")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("revenue"),
                 F.count_if(late).alias("late"), F.count("carrier_ts").alias("handed"),
                 F.count_if(on_time).alias("on_time"), F.count(on_time).alias("timed"),
                 F.sum(cents("avg_review_score")).alias("score"), F.count("avg_review_score").alias("reviewed"))
            .select("seller_id", "seller_state", "orders", from_cents("revenue").alias("item_revenue"),
                    percent_of(F.col("late"), F.col("handed")).alias("late_handover_pct"),
                    percent_of(F.col("on_time"), F.col("timed")).alias("on_time_pct"),
                    mean_cents(F.col("score"), F.col("reviewed")).alias("avg_review_score"))
            .orderBy("seller_id"))


def category_bundles(fact: DataFrame, bridge: DataFrame) -> DataFrame:
    """Pairs of categories bought in one order, and how much more often than by chance (``lift``).

    An order's categories are paired inside its own row, which holds no more
    of them than there are categories.
    """
    rows = bridge.join(_delivered(fact).select("order_id"), "order_id", "left_semi")
    baskets = rows.groupBy("order_id").agg(F.array_sort(F.collect_list(
        F.struct("category", cents("category_revenue").alias("revenue")))).alias("all"))
    # One row per order and category: alone (b is null) and with each later one.
    first = baskets.select("all", F.posexplode("all").alias("at", "a"))
    later = F.slice("all", F.col("at") + 2, F.size("all"))
    pairs = first.select("a", "at", F.explode(F.concat(F.array(F.lit(None)), later)).alias("b"))
    counts = (pairs.groupBy(F.col("a.category").alias("category_a"), F.col("b.category").alias("category_b"))
              .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("b").isNull() & (F.col("at") == 0)).alias("baskets"),
                   F.sum(F.col("a.revenue") + F.col("b.revenue")).alias("revenue")))
    alone = (counts.filter("category_b is null")
             .select("category_a", F.col("n").alias("orders"), F.sum("baskets").over(Window.partitionBy()).alias("total")))
    return (counts.filter("category_b is not null")
            .join(alone.select("category_a", F.col("orders").alias("orders_a"), "total"), "category_a")
            .join(alone.select(F.col("category_a").alias("category_b"), F.col("orders").alias("orders_b")), "category_b")
            .select("category_a", "category_b", F.col("n").alias("orders_together"), "orders_a", "orders_b",
                    rounded_ratio(F.col("n").cast("decimal(18,0)") * F.col("total"),
                                  F.col("orders_a").cast("decimal(18,0)") * F.col("orders_b")).alias("lift"),
                    from_cents("revenue").alias("revenue_together"))
            .orderBy(F.desc("orders_together"), "category_a", "category_b"))


def _score(customers: DataFrame, value: str, name: str, bucket: Column) -> DataFrame:
    """Add a score from 1 to 5 by the share of customers whose ``value`` is strictly less.

    Customers are first counted per value, and values ranked within buckets,
    so that no task ranks all of them.
    """
    values = customers.groupBy(value).agg(F.count(F.lit(1)).alias("n")).withColumn("bucket", bucket)
    buckets = values.groupBy("bucket").agg(F.sum("n").alias("size"))
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.select("bucket", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("lower"),
                             F.sum("size").over(Window.partitionBy()).alias("all"))
    inside = Window.partitionBy("bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    less = F.col("lower") + F.coalesce(F.sum("n").over(inside), F.lit(0))
    scores = values.join(buckets, "bucket").select(
        value, (1 + F.call_function("div", 5 * less, F.col("all"))).cast("int").alias(name))
    return customers.join(scores, value)


def customer_segments(fact: DataFrame) -> DataFrame:
    """Recency, frequency and spend scores per customer, and who is due for a campaign.

    A customer is due one or two calendar months after a first and only order.
    """
    day = F.to_date("purchase_ts")
    customers = stored(  # each score reads it
        _delivered(fact).filter("customer_unique_id is not null").groupBy("customer_unique_id")
        .agg(F.min(day).alias("first_purchase"), F.max(day).alias("last_purchase"), F.count(F.lit(1)).alias("orders"),
             F.coalesce(F.sum(cents("payment_value")), F.lit(0)).alias("cents")))
    latest = customers.agg(F.max("last_purchase")).scalar()
    scored = _score(customers, "last_purchase", "recency_score", F.year("last_purchase"))
    scored = _score(scored, "orders", "frequency_score", F.floor(F.log2("orders")))
    scored = _score(scored, "cents", "monetary_score", F.floor(F.col("cents") / 1000))
    gap = months_apart(month_start(latest), month_start("last_purchase"))
    return (scored.select("customer_unique_id", "first_purchase", "last_purchase", "orders",
                          from_cents("cents").alias("revenue"), F.datediff(latest, "last_purchase").alias("recency_days"),
                          "recency_score", "frequency_score", "monetary_score",
                          ((F.col("orders") == 1) & gap.between(1, 2)).alias("campaign_due")))


def fulfillment_stages(fact: DataFrame) -> DataFrame:
    """Mean, median and 90th percentile of the hours spent in each delivery stage, per customer state.

    A percentile is looked up in two steps, first among whole hours and then
    inside the hour it falls in, so a large state is never sorted in one task.
    """
    spans = F.array(*[F.struct(F.lit(name).alias("stage"), microseconds_between(a, b).alias("us"))
                      for name, (a, b) in STAGES.items()])
    keys = ["customer_state", "stage"]
    values = (_delivered(fact).select("customer_state", F.explode(spans).alias("s")).select("customer_state", "s.*")
              .filter("us is not null").groupBy(*keys, "us").agg(F.count(F.lit(1)).alias("n"))
              .withColumn("hour", F.floor(F.col("us") / MICROS_PER_HOUR)))
    hours = values.groupBy(*keys, "hour").agg(F.sum("n").alias("size"), F.sum(F.col("us") * F.col("n")).alias("us_sum"))
    group = Window.partitionBy(*keys)
    earlier = group.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select(*keys, "hour", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("lower"),
                         F.sum("size").over(group).alias("orders"),
                         F.sum(F.col("us_sum").cast("decimal(38,0)")).over(group).alias("us_sum"))
    inside = Window.partitionBy(*keys, "hour").orderBy("us").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = (values.withColumn("upto", F.sum("n").over(inside)).join(
        hours.withColumnsRenamed({"customer_state": "_state", "stage": "_stage", "hour": "_hour"}),
        F.col("customer_state").eqNullSafe(F.col("_state")) & (F.col("stage") == F.col("_stage"))
        & (F.col("hour") == F.col("_hour")))
        .select(*keys, "us", "orders", "us_sum", (F.col("lower") + F.col("upto")).alias("upto")))
    per_hour = F.lit(MICROS_PER_HOUR)

    def percentile(tenths: int) -> Column:
        return rounded_ratio(F.min(F.when(F.col("upto") * 10 >= F.col("orders") * tenths, F.col("us"))), per_hour)

    return (placed.groupBy(*keys, "orders", "us_sum")
            .agg(percentile(5).alias("median_hours"), percentile(9).alias("p90_hours"))
            .select(*keys, "orders", rounded_ratio(F.col("us_sum"), F.col("orders") * per_hour).alias("avg_hours"),
                    "median_hours", "p90_hours")
            .orderBy(*keys))


def fleet_balance(fact: DataFrame) -> DataFrame:
    """Taxis that arrive in and leave each zone, by weekday and hour of day."""
    ends = F.array(*[
        F.struct(F.coalesce(f"{end}_zone", F.lit("Unknown")).alias("zone"),
                 F.coalesce(f"{end}_borough", F.lit("Unknown")).alias("borough"),
                 weekday_sun0(f"{end}_ts").cast("int").alias("dow"), F.hour(f"{end}_ts").alias("hour"),
                 F.lit(end == "pickup").alias("leaves")) for end in ("pickup", "dropoff")])
    counts = (fact.select(F.explode(ends).alias("e")).select("e.*").groupBy("zone", "borough", "dow", "hour")
              .agg(F.count_if("leaves").alias("departures"), F.count_if(~F.col("leaves")).alias("arrivals")))
    return (counts.withColumn("net_arrivals", F.col("arrivals") - F.col("departures"))
            .orderBy("zone", "borough", "dow", "hour"))


def demand_anomalies(fact: DataFrame) -> DataFrame:
    """Clock hours in which a borough had unusually many or few trips for that weekday and hour.

    The period is every clock hour of the months that trip files are named
    for; hours without trips count as 0 and trips outside the period are left
    out.  ``expected_trips`` is the median over the same weekday and hour.
    ``high`` and ``low`` lie more than one and a half interquartile ranges
    outside the quartiles.
    """
    counts = stored(fact.groupBy(
        F.coalesce("pickup_borough", F.lit("Unknown")).alias("pickup_borough"), "pickup_hour_ts",
        F.regexp_extract("source_file", FILE_MONTH, 1).alias("file_month")).agg(F.count(F.lit(1)).alias("trips")))
    # One row per borough and month of pickup, so that these windows stay small.
    seen = (counts.groupBy("pickup_borough", "file_month", F.date_format("pickup_hour_ts", "yyyy-MM").alias("month"))
            .agg(F.count(F.lit(1)))
            .withColumn("months", F.collect_set(F.when(F.col("file_month") != "", F.col("file_month")))
                        .over(Window.partitionBy())))
    month = F.to_date(F.concat("month", F.lit("-01"))).cast("timestamp_ntz")
    hours = (seen.filter(F.array_contains("months", F.col("month")))
             .groupBy("pickup_borough").agg(F.first("months").alias("months"))
             .select("pickup_borough", F.explode("months").alias("month"))
             .select("pickup_borough", F.explode(F.sequence(
                 month, month + F.expr("interval 1 month") - F.expr("interval 1 hour"),
                 F.expr("interval 1 hour"))).alias("pickup_hour_ts")))
    per_hour = counts.groupBy("pickup_borough", "pickup_hour_ts").agg(F.sum("trips").alias("trips"))
    full = hours.join(per_hour, ["pickup_borough", "pickup_hour_ts"], "left").select(
        "pickup_borough", "pickup_hour_ts", F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips"))
    alike = Window.partitionBy("pickup_borough", F.dayofweek("pickup_hour_ts"), F.hour("pickup_hour_ts"))
    history = F.array_sort(F.collect_list("trips").over(alike))  # one count for each week

    def quantile(share: float) -> Column:
        return F.element_at("history", F.ceil(F.size("history") * share).cast("int"))

    reach = 1.5 * (F.col("q3") - F.col("q1"))
    return (full.withColumn("history", history)
            .select("pickup_borough", "pickup_hour_ts", "trips", quantile(0.5).alias("expected_trips"),
                    quantile(0.25).alias("q1"), quantile(0.75).alias("q3"))
            .select("pickup_borough", "pickup_hour_ts", "trips", "expected_trips",
                    F.when(F.col("trips") > F.col("q3") + reach, "high")
                    .when(F.col("trips") < F.col("q1") - reach, "low").otherwise("normal").alias("status")))
