"""Dashboard views built on the facts and marts: headline numbers, leader
boards, grids, slices and one-line insights.

Leader boards (``orderBy().limit(n)``) are planned as a top-k that keeps at
most ``n`` rows per task, never a full sort.  Every ranking breaks ties by
its key columns, ascending, so results are repeatable.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martsmith.functions import (cents, from_cents, mean_cents, month_start, percent_of,
                                 rounded_ratio, weekday_sun0)
from martsmith.operators import commerce, mobility
from martsmith.operators.mobility import ROUTE_KEYS, UNKNOWN


# ---------------------------------------------------------------- commerce

def executive_kpis(fact: DataFrame) -> DataFrame:
    """All-time delivered revenue, orders, average order value and repeat rate."""
    per_customer = (fact.filter(F.col("order_status") == commerce.DELIVERED)
                    .groupBy("customer_unique_id")
                    .agg(F.sum(cents("payment_value")).alias("revenue"), F.count("order_id").alias("orders")))
    totals = per_customer.agg(
        F.sum("revenue").alias("revenue"), F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"),
        F.count(F.lit(1)).alias("customers"), F.count_if(F.col("orders") >= 2).alias("repeated"))
    return totals.select(
        from_cents("revenue").alias("gross_revenue"),
        F.col("orders").cast("bigint"),
        mean_cents(F.col("revenue"), F.col("orders")).alias("aov"),
        percent_of(F.col("repeated"), F.col("customers")).alias("repeat_rate_pct"))


def commerce_cube(fact: DataFrame, bridge: DataFrame) -> DataFrame:
    """Headline figures of delivered orders for every choice of purchase month, state and category.

    NULL stands for a filter left open.  An order counts in each of its
    categories, and once where the category is open.  Orders are first reduced
    to one row for each customer, month, state and category, which then adds to
    the cells with month or state open.
    """
    orders = fact.filter(F.col("order_status") == commerce.DELIVERED).select(
        "order_id", "customer_unique_id", "customer_state", month_start("purchase_ts").alias("month"),
        cents("payment_value").alias("revenue"))
    in_category = orders.join(bridge.select("order_id", "category"), "order_id")
    cell = ["month", "customer_state", "category"]
    sums = (F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"))
    per_customer = (
        orders.withColumn("category", F.lit(None).cast("string")).unionByName(in_category)
        .withColumn("orders", F.lit(1).cast("bigint")).groupBy(*cell, "customer_unique_id").agg(*sums)
        .withColumn("month", F.explode(F.array_distinct(F.array("month", F.lit(None)))))
        .withColumn("customer_state", F.explode(F.array_distinct(F.array("customer_state", F.lit(None)))))
        .groupBy(*cell, "customer_unique_id").agg(*sums))
    cells = per_customer.groupBy(*cell).agg(
        *sums, F.count(F.lit(1)).alias("customers"), F.count_if(F.col("orders") >= 2).alias("repeated"))
    return cells.select(
        *cell, "orders", from_cents("revenue").alias("gross_revenue"), mean_cents(F.col("revenue"), F.col("orders")).alias("aov"),
        "customers", percent_of(F.col("repeated"), F.col("customers")).alias("repeat_rate_pct"))


def category_leaders(categories: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` categories by revenue with their share of all category revenue."""
    total = F.sum(cents("revenue")).over(Window.partitionBy())  # one row per category
    return (categories
            .select("category", "revenue", "orders",
                    percent_of(cents("revenue"), total).alias("share_pct"))
            .orderBy(F.col("revenue").desc(), F.col("category").asc())
            .limit(n))


def cohort_matrix(retention: DataFrame, max_month: int = 6) -> DataFrame:
    """Cohort retention as one row per cohort with columns m0..m6 (NULL if empty)."""
    months = list(range(max_month + 1))
    grid = (retention.groupBy("cohort_month")
            .pivot("month_number", months)
            .agg(F.first("retention_pct")))
    return (grid.select("cohort_month",
                        *[F.col(str(m)).cast("double").alias(f"m{m}") for m in months])
            .orderBy("cohort_month"))


def review_trend(fact: DataFrame) -> DataFrame:
    """Mean review score of delivered orders per purchase month."""
    return (fact.filter(F.col("order_status") == commerce.DELIVERED)
            .groupBy(month_start("purchase_ts").alias("month"))
            .agg(F.count("avg_review_score").alias("reviewed_orders"),
                 F.sum(cents("avg_review_score")).alias("score_sum"))
            .select("month", F.col("reviewed_orders").cast("bigint"),
                    mean_cents(F.col("score_sum"), F.col("reviewed_orders"))
                    .alias("avg_review_score"))
            .orderBy(F.col("month").asc_nulls_last()))


def worst_states(sla: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` states with the longest mean delay against the estimate."""
    return (sla.orderBy(F.col("avg_delay_days").desc_nulls_last(), F.col("customer_state").asc())
            .limit(n))


@dataclass(frozen=True)
class OrderSlice:
    """A dashboard filter on orders; ``None`` means the filter is off.

    Dates are half-open, ``start <= purchase_ts < end``.
    """

    start: date | str | None = None
    end: date | str | None = None
    states: Sequence[str] | None = None
    categories: Sequence[str] | None = None


def filter_orders(fact: DataFrame, bridge: DataFrame, where: OrderSlice) -> DataFrame:
    """Order-fact rows that pass every filter of the slice, unchanged.

    A category filter keeps an order once if any of its categories matches
    (a semi join, so an order with several matching categories is not
    repeated).
    """
    out = fact
    if where.start is not None:
        out = out.filter(F.col("purchase_ts") >= F.to_timestamp_ntz(F.lit(str(where.start))))
    if where.end is not None:
        out = out.filter(F.col("purchase_ts") < F.to_timestamp_ntz(F.lit(str(where.end))))
    if where.states is not None:
        out = out.filter(F.col("customer_state").isin(list(where.states)))
    if where.categories is not None:
        matching = bridge.filter(F.col("category").isin(list(where.categories))).select("order_id")
        out = out.join(matching, "order_id", "left_semi")
    return out


def sliced_kpis(sliced: DataFrame) -> DataFrame:
    """Executive KPIs recomputed inside a slice; the repeat rate too."""
    return executive_kpis(sliced)


def _insight(name: str, subject: Column, value: Column) -> list[Column]:
    return [F.lit(name).alias("insight"), subject.cast("string").alias("subject"),
            value.cast("double").alias("value")]


def _first_row(df: DataFrame, order: list[Column]) -> DataFrame:
    return df.orderBy(*order).limit(1)


def commerce_insights(monthly: DataFrame, leaders: DataFrame, repeat: DataFrame,
                      sla: DataFrame, failures: DataFrame) -> DataFrame:
    """Five headline findings as (insight, subject, value) rows.

    Each comes from the top row of one mart; an empty mart gives no row.
    """
    latest = _first_row(monthly.filter(F.col("month").isNotNull()), [F.col("month").desc()])
    worst = _first_row(sla, [F.col("on_time_pct").asc_nulls_last(), F.col("customer_state")])
    peak = _first_row(failures.filter(F.col("month").isNotNull()),
                      [F.col("failed_order_pct").desc_nulls_last(), F.col("month")])
    top = _first_row(leaders, [F.col("revenue").desc(), F.col("category")])
    parts = [
        latest.select(*_insight("revenue_change_latest_month",
                                F.date_format("month", "yyyy-MM-dd"), F.col("mom_revenue_pct"))),
        top.select(*_insight("top_category_share", F.col("category"), F.col("share_pct"))),
        repeat.select(*_insight("repeat_rate", F.lit("all"), F.col("repeat_rate_pct"))),
        worst.select(*_insight("worst_on_time_state", F.col("customer_state"),
                               F.col("on_time_pct"))),
        worst.select(*_insight("worst_on_time_state_delay", F.col("customer_state"),
                               F.col("avg_delay_days"))),
        peak.select(*_insight("peak_failure_month", F.date_format("month", "yyyy-MM-dd"),
                              F.col("failed_order_pct"))),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# ---------------------------------------------------------------- mobility

def borough_demand(daily: DataFrame) -> DataFrame:
    """Trips, revenue and trip share per pickup borough over the whole period."""
    per_borough = (daily.groupBy("pickup_borough")
                   .agg(F.sum("trips").alias("trips"),
                        F.sum(cents("gross_revenue")).alias("revenue")))
    total = F.sum("trips").over(Window.partitionBy())  # a few boroughs
    return (per_borough.select(
        "pickup_borough", F.col("trips").cast("bigint"),
        from_cents("revenue").alias("gross_revenue"),
        percent_of(F.col("trips"), total).alias("trips_share_pct"))
        .orderBy(F.col("trips").desc(), "pickup_borough"))


def leaders(mart: DataFrame, keys: Sequence[str], n: int = 20) -> DataFrame:
    """Top ``n`` rows of a zone or route mart by trips, ties by the keys."""
    return mart.orderBy(F.col("trips").desc(), *[F.col(k).asc() for k in keys]).limit(n)


ZONE_KEYS = ("pickup_zone", "pickup_borough")


def demand_heatmap(hourly: DataFrame) -> DataFrame:
    """Total trips by hour of day (rows) and weekday d0..d6 (Sunday = d0)."""
    days = list(range(7))
    grid = (hourly.withColumn("dow", weekday_sun0("trip_date"))
            .groupBy("pickup_hour")
            .pivot("dow", days)
            .agg(F.sum("trips")))
    return (grid.select("pickup_hour",
                        *[F.coalesce(F.col(str(d)), F.lit(0)).cast("bigint").alias(f"d{d}")
                          for d in days])
            .orderBy("pickup_hour"))


def actual_vs_forecast(fact: DataFrame, forecast: DataFrame, days: int = 7) -> DataFrame:
    """The latest ``days`` actual daily totals followed by the forecast rows."""
    actual = (mobility.daily_trips(fact)
              .orderBy(F.col("trip_date").desc())
              .limit(days)
              .select(F.col("trip_date").alias("day"), F.lit("actual").alias("kind"),
                      F.col("trips").cast("bigint")))
    predicted = forecast.select(F.col("forecast_date").alias("day"), F.lit("forecast").alias("kind"),
                                F.col("forecast_trips").cast("bigint").alias("trips"))
    return actual.unionByName(predicted).orderBy("day", "kind")


def peak_hours(hourly: DataFrame) -> DataFrame:
    """Hours of the day ranked by mean trips per clock hour that has trips.

    At most 24 rows reach the ranking window, so it runs in one small task.
    """
    per_hour = (hourly.groupBy("pickup_hour")
                .agg(F.sum("trips").alias("trips"), F.count(F.lit(1)).alias("hours"))
                .select("pickup_hour", F.col("trips").cast("bigint"),
                        rounded_ratio(F.col("trips"), F.col("hours")).alias("avg_trips")))
    rank = F.row_number().over(Window.orderBy(F.col("avg_trips").desc(), F.col("pickup_hour")))
    return per_hour.withColumn("demand_rank", rank.cast("int")).orderBy("demand_rank")


@dataclass(frozen=True)
class TripSlice:
    """A dashboard filter on trips; ``None`` means the filter is off.

    Dates are half-open, ``start <= trip_date < end``; the borough ``Unknown``
    also matches trips whose pickup borough is NULL.
    """

    start: date | str | None = None
    end: date | str | None = None
    boroughs: Sequence[str] | None = None
    payment_labels: Sequence[str] | None = None


def filter_trips(fact: DataFrame, where: TripSlice) -> DataFrame:
    """Trip-fact rows that pass every filter of the slice, unchanged."""
    out = fact
    if where.start is not None:
        out = out.filter(F.col("trip_date") >= F.to_date(F.lit(str(where.start))))
    if where.end is not None:
        out = out.filter(F.col("trip_date") < F.to_date(F.lit(str(where.end))))
    if where.boroughs is not None:
        wanted = list(where.boroughs)
        match = F.col("pickup_borough").isin(wanted)
        if UNKNOWN in wanted:
            match = match | F.col("pickup_borough").isNull()
        out = out.filter(match)
    if where.payment_labels is not None:
        out = out.filter(F.col("payment_type_label").isin(list(where.payment_labels)))
    return out


def mobility_insights(peaks: DataFrame, boroughs: DataFrame, kpis: DataFrame,
                      payments: DataFrame, routes: DataFrame, forecast: DataFrame) -> DataFrame:
    """Six headline findings as (insight, subject, value) rows."""
    peak = peaks.filter(F.col("demand_rank") == 1)
    top_borough = _first_row(boroughs, [F.col("trips").desc(), F.col("pickup_borough")])
    top_payment = _first_row(payments, [F.col("trips").desc(), F.col("payment_type_label")])
    top_route = _first_row(routes, [F.col("trips").desc()] + [F.col(k) for k in ROUTE_KEYS])
    per_day = (forecast.agg(F.sum("forecast_trips").alias("s"), F.count(F.lit(1)).alias("n"))
               .filter(F.col("n") > 0))
    parts = [
        peak.select(*_insight("peak_hour", F.col("pickup_hour"), F.col("avg_trips"))),
        top_borough.select(*_insight("top_borough_share", F.col("pickup_borough"),
                                     F.col("trips_share_pct"))),
        kpis.select(*_insight("avg_total_fare", F.lit("all"), F.col("avg_total_fare"))),
        top_payment.select(*_insight("leading_payment_type", F.col("payment_type_label"),
                                     F.col("trips_share_pct"))),
        top_route.select(*_insight("top_route",
                                   F.concat_ws(" -> ", "pickup_zone", "dropoff_zone"),
                                   F.col("trips"))),
        per_day.select(*_insight("forecast_trips_per_day", F.lit("next_7_days"),
                                 rounded_ratio(F.col("s"), F.col("n")))),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def mobility_insights_from_totals(totals: DataFrame) -> DataFrame:
    """``mobility_insights`` from the rows of ``mobility.trip_totals``."""
    def of(grouping: str) -> DataFrame:
        return totals.filter(F.col("total_of") == grouping)

    hourly = of("hour").select(F.to_date("pickup_hour_ts").alias("trip_date"),
                               F.hour("pickup_hour_ts").alias("pickup_hour"), "trips", "revenue", "revenue_n")
    fare = hourly.agg(mean_cents(F.sum("revenue"), F.sum("revenue_n")).alias("avg_total_fare"))
    return mobility_insights(
        peak_hours(hourly),
        borough_demand(of("borough").withColumn("gross_revenue", from_cents("revenue"))),
        fare,
        mobility.payment_shares(of("payment")),
        of("route").filter(F.col("trips") >= mobility.MIN_ROUTE_TRIPS),
        mobility.forecast_from_daily(hourly.groupBy("trip_date").agg(F.sum("trips").alias("trips"))))
