"""Hand-worked cases for every commerce and mobility mart.

The rows below are made up for the tests: six orders, three people, a few
items, payments and reviews, and six taxi trips between two zones.  The
expected values were worked out by hand from each mart's definition.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martsmith.operators import commerce, dashboards, mobility, service
from martsmith.sources.trips import conform_trips, conform_zones

D = dt.date
TS = dt.datetime

ORDERS = T.StructType([
    T.StructField("order_id", T.StringType()), T.StructField("customer_id", T.StringType()),
    T.StructField("order_status", T.StringType()),
    T.StructField("order_purchase_timestamp", T.TimestampNTZType()),
    T.StructField("order_approved_at", T.TimestampNTZType()),
    T.StructField("order_delivered_carrier_date", T.TimestampNTZType()),
    T.StructField("order_delivered_customer_date", T.TimestampNTZType()),
    T.StructField("order_estimated_delivery_date", T.TimestampNTZType()),
])
CUSTOMERS = "customer_id string, customer_unique_id string, customer_city string, customer_state string"
ITEMS = "order_id string, product_id string, price double, freight_value double"
PAYMENTS = "order_id string, payment_type string, payment_value double"
REVIEWS = "order_id string, review_score int"
PRODUCTS = "product_id string, product_category_name string"
CATEGORIES = "product_category_name string, product_category_name_english string"


@pytest.fixture(scope="module")
def shop(spark):
    # Made-up orders: o6's customer has no customer row; o5 is canceled.
    orders = spark.createDataFrame([
        ("o1", "c1", "delivered", TS(2023, 1, 10, 10), None, None, TS(2023, 1, 15, 12), TS(2023, 1, 20)),
        ("o2", "c2", "delivered", TS(2023, 3, 5, 9), None, None, TS(2023, 3, 12, 8), TS(2023, 3, 12)),
        ("o3", "c3", "delivered", TS(2023, 3, 7, 23), None, None, None, TS(2023, 3, 20)),
        ("o4", "c4", "delivered", TS(2023, 3, 20, 12), None, None, TS(2023, 3, 22, 6), TS(2023, 3, 30)),
        ("o5", "c5", "canceled", TS(2024, 1, 2, 8), None, None, None, TS(2024, 1, 15)),
        ("o6", "c9", "delivered", TS(2023, 3, 9), None, None, TS(2023, 3, 10), TS(2023, 3, 15)),
    ], ORDERS)
    customers = spark.createDataFrame([
        ("c1", "u1", "x", "SP"), ("c2", "u1", "x", "SP"), ("c3", "u2", "y", "RJ"),
        ("c4", "u2", "y", "RJ"), ("c5", "u3", "x", "SP")], CUSTOMERS)
    items = spark.createDataFrame([
        ("o1", "p1", 40.0, 5.0), ("o1", "p2", 50.0, 5.0), ("o2", "p1", 45.0, 5.0),
        ("o3", "p3", 25.0, 5.0), ("o4", "p9", 40.0, 5.01)], ITEMS)
    payments = spark.createDataFrame([
        ("o1", "card", 80.0), ("o1", "voucher", 20.0), ("o2", "card", 50.0), ("o3", "cash", 30.0),
        ("o4", "card", 45.01), ("o6", "cash", 10.0)], PAYMENTS)
    reviews = spark.createDataFrame([
        ("o1", 5), ("o1", 4), ("o2", 3), ("o4", 4), ("o4", 5), ("o4", 5)], REVIEWS)
    products = spark.createDataFrame([("p1", "casa"), ("p2", "jogos"), ("p3", None)], PRODUCTS)
    categories = spark.createDataFrame([("casa", "home")], CATEGORIES)
    fact = commerce.order_fact(orders, customers, items, payments, reviews)
    bridge = commerce.order_category_bridge(items, products, categories)
    return {"orders": orders, "payments": payments, "fact": fact, "bridge": bridge}


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_order_fact(shop):
    fact = {r["order_id"]: r for r in shop["fact"].collect()}
    assert sorted(fact) == ["o1", "o2", "o3", "o4", "o5"]
    tail = ("items_count", "item_revenue", "freight_value", "payment_value", "avg_review_score")
    assert tuple(fact["o1"][c] for c in tail) == (2, 90.0, 10.0, 100.0, 4.5)
    assert tuple(fact["o5"][c] for c in tail) == (0, 0.0, 0.0, 0.0, None)
    assert fact["o4"]["avg_review_score"] == 4.67


def test_order_category_bridge(shop):
    assert sorted(rows(shop["bridge"])) == [
        ("o1", "home", 40.0), ("o1", "jogos", 50.0), ("o2", "home", 45.0),
        ("o3", "unknown", 25.0), ("o4", "unknown", 40.0)]


def test_kpi_snapshot_12m(shop):
    # The canceled o5 moves the window past o1; without per-order rounding
    # of reviews the mean would be 3.83.
    assert rows(commerce.kpi_snapshot_12m(shop["fact"])) == [(3, 125.01, 41.67, 3.84, 33.33, 4.5)]


def test_monthly_revenue_orders(shop):
    assert rows(commerce.monthly_revenue_orders(shop["fact"])) == [
        (D(2023, 1, 1), 1, 100.0, None), (D(2023, 3, 1), 3, 125.01, 25.01)]


def test_customer_repeat_rate(shop):
    assert rows(commerce.customer_repeat_rate(shop["fact"])) == [(2, 2, 100.0)]


def test_new_vs_returning(shop):
    assert rows(commerce.new_vs_returning_monthly(shop["fact"])) == [
        (D(2023, 1, 1), 1, 0), (D(2023, 3, 1), 1, 1)]


def test_sla_state(shop):
    assert rows(commerce.sla_state(shop["fact"], min_orders=1)) == [
        ("SP", 2, 6.0, -2.5, 50.0), ("RJ", 1, 2.0, -8.0, 100.0)]
    assert rows(commerce.sla_state(shop["fact"], min_orders=2)) == [("SP", 2, 6.0, -2.5, 50.0)]


def test_top_categories(shop):
    assert rows(commerce.top_categories(shop["fact"], shop["bridge"])) == [
        ("home", 85.0, 2), ("unknown", 65.0, 2), ("jogos", 50.0, 1)]


def test_payment_mix_counts_orders_without_customer(shop):
    assert rows(commerce.payment_mix(shop["payments"], shop["orders"])) == [
        ("card", 175.01, 74.47), ("cash", 40.0, 17.02), ("voucher", 20.0, 8.51)]


def test_failed_order_trend(shop):
    assert rows(commerce.failed_order_trend(shop["fact"])) == [
        (D(2023, 1, 1), 1, 0, 0.0), (D(2023, 3, 1), 3, 0, 0.0), (D(2024, 1, 1), 1, 1, 100.0)]


def test_cohort_retention_and_matrix(shop):
    retention = commerce.cohort_retention(shop["fact"])
    assert rows(retention) == [
        (D(2023, 1, 1), 0, 1, 100.0), (D(2023, 1, 1), 2, 1, 100.0), (D(2023, 3, 1), 0, 1, 100.0)]
    assert rows(dashboards.cohort_matrix(retention)) == [
        (D(2023, 1, 1), 100.0, None, 100.0, None, None, None, None),
        (D(2023, 3, 1), 100.0, None, None, None, None, None, None)]


def test_executive_kpis(shop):
    assert rows(dashboards.executive_kpis(shop["fact"])) == [(225.01, 4, 56.25, 100.0)]


def test_empty_input_gives_one_row(spark, shop):
    empty = shop["fact"].limit(0)
    assert rows(commerce.kpi_snapshot_12m(empty)) == [(0, None, None, None, None, None)]
    assert rows(commerce.customer_repeat_rate(empty)) == [(0, 0, None)]
    assert rows(commerce.monthly_revenue_orders(empty)) == []


TRIPS = T.StructType([
    T.StructField("VendorID", T.LongType()),
    T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
    T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
    T.StructField("trip_distance", T.DoubleType()),
    T.StructField("PULocationID", T.LongType()),
    T.StructField("DOLocationID", T.LongType()),
    T.StructField("payment_type", T.LongType()),
    T.StructField("fare_amount", T.DoubleType()),
    T.StructField("tip_amount", T.DoubleType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("source_file", T.StringType()),
])


@pytest.fixture(scope="module")
def trips(spark):
    # Made-up trips; 2024-10-06 is a Sunday.  t3 starts in an unknown zone
    # and ends before it starts, t5 is a refund and t6 has no drop-off time.
    f = "yellow_tripdata_2024-10.parquet"
    raw = spark.createDataFrame([
        (1, TS(2024, 10, 6, 8, 10), TS(2024, 10, 6, 8, 25, 30), 2.0, 1, 2, 1, 10.0, 2.0, 12.0, f),
        (1, TS(2024, 10, 6, 8, 50), TS(2024, 10, 6, 9, 0), 1.0, 1, 2, 2, 20.0, 0.0, 20.01, f),
        (1, TS(2024, 10, 7, 23, 55), TS(2024, 10, 7, 23, 50), 0.0, 99, 1, None, 0.0, 0.0, 0.0, f),
        (1, TS(2024, 10, 13, 18, 0), TS(2024, 10, 13, 18, 30), 5.0, 2, 1, 1, 40.0, 4.0, 44.0, f),
        (1, TS(2024, 10, 14, 10, 0), TS(2024, 10, 14, 10, 5), 1.0, 1, 1, 4, 5.0, 0.0, -5.0, f),
        (1, TS(2024, 10, 15, 10, 0), None, 1.0, 1, 2, 1, 5.0, 0.0, 5.0, f),
    ], TRIPS)
    zones = spark.createDataFrame([(1, "North", "Alpha", "x"), (2, "South", "Beta", "x")],
                                  "LocationID long, Borough string, Zone string, service_zone string")
    conformed = conform_trips(raw)
    return {"conformed": conformed, "fact": mobility.trip_fact(conformed, conform_zones(zones))}


def test_trip_fact(trips):
    fact = trips["fact"].orderBy("pickup_ts").collect()
    assert [r["trip_duration_min"] for r in fact] == [15.5, 10.0, -5.0, 30.0]
    assert [r["pickup_dow"] for r in fact] == [0, 0, 1, 0]
    assert fact[2]["pickup_borough"] is None and fact[2]["payment_type_label"] == "Other"


def test_trip_rejects(trips):
    assert sorted(r["reason"] for r in mobility.trip_rejects(trips["conformed"]).collect()) == [
        "bad_total", "missing_dropoff"]


def test_trip_kpi_snapshot(trips):
    assert rows(mobility.kpi_snapshot(trips["fact"])) == [(4, 19.0, 2.0, 12.63, 50.0, 10.0, 1.33)]


def test_hourly_demand(trips):
    assert [r[3:] for r in rows(mobility.hourly_demand(trips["fact"]))] == [
        (2, 32.01, 16.01, 12.75), (1, 0.0, 0.0, -5.0), (1, 44.0, 44.0, 30.0)]


def test_daily_borough_demand(trips):
    assert rows(mobility.daily_borough_demand(trips["fact"])) == [
        (D(2024, 10, 6), "North", 2, 32.01, 16.01), (D(2024, 10, 7), "Unknown", 1, 0.0, 0.0),
        (D(2024, 10, 13), "South", 1, 44.0, 44.0)]


def test_zone_demand_threshold(trips):
    assert rows(mobility.zone_demand(trips["fact"], min_trips=2)) == [
        ("Alpha", "North", 2, 32.01, 12.75)]
    assert rows(mobility.zone_demand(trips["fact"], min_trips=3)) == []


def test_trip_payment_mix(trips):
    assert rows(mobility.payment_mix(trips["fact"])) == [
        ("Credit card", 2, 50.0, 56.0), ("Cash", 1, 25.0, 20.01), ("Other", 1, 25.0, 0.0)]


def test_top_routes_threshold(trips):
    assert rows(mobility.top_routes(trips["fact"], min_trips=2)) == [
        ("Alpha", "Beta", "North", "South", 2, 16.01, 12.75)]


def test_forecast(trips):
    assert rows(mobility.forecast_next_days(trips["fact"])) == [
        (D(2024, 10, 14), 1, 1), (D(2024, 10, 20), 0, 2)]


def test_forecast_backtest_with_short_history(trips):
    # Fewer than eight dates: every date is a test day, none has history.
    assert rows(mobility.forecast_backtest(trips["fact"])) == [
        (D(2024, 10, 6), 0, 2, None, None), (D(2024, 10, 7), 1, 1, None, None),
        (D(2024, 10, 13), 0, 1, None, None)]
    assert rows(mobility.forecast_backtest(trips["fact"], test_days=1)) == [
        (D(2024, 10, 13), 0, 1, 2, 1)]


def test_peak_hours_and_heatmap(trips):
    hourly = mobility.hourly_demand(trips["fact"])
    assert rows(dashboards.peak_hours(hourly)) == [(8, 2, 2.0, 1), (18, 1, 1.0, 2), (23, 1, 1.0, 3)]
    grid = {r["pickup_hour"]: tuple(r)[1:] for r in dashboards.demand_heatmap(hourly).collect()}
    assert grid[8] == (2, 0, 0, 0, 0, 0, 0) and grid[23] == (0, 1, 0, 0, 0, 0, 0)


def test_filter_trips_unknown_matches_null_borough(trips):
    where = dashboards.TripSlice(boroughs=["Unknown"])
    assert dashboards.filter_trips(trips["fact"], where).count() == 1


def test_very_long_trips_do_not_overflow(spark):
    """Forty made-up trips of several thousand years each."""
    fact = spark.range(40).selectExpr(
        "timestamp_ntz'0001-01-01 00:00:00' pickup_ts", "timestamp_ntz'9000-01-01 00:00:30' dropoff_ts",
        "date'0001-01-01' trip_date", "'a' pickup_zone", "'b' dropoff_zone", "'c' pickup_borough", "'d' dropoff_borough",
        "1.0D total_amount", "1.0D trip_distance", "1.0D fare_amount", "0.1D tip_amount", "'Cash' payment_type_label")
    minutes = (dt.date(9000, 1, 1) - dt.date(1, 1, 1)).days * 1440 + 0.5
    assert mobility.kpi_snapshot(fact).first().avg_trip_duration_min == minutes
    assert mobility.zone_demand(fact, 1).first().avg_duration_min == minutes
    assert mobility.top_routes(fact, 1).first().avg_duration_min == minutes


def test_category_leaders_review_trend_and_worst_states(shop):
    fact = shop["fact"]
    leaders = dashboards.category_leaders(commerce.top_categories(fact, shop["bridge"]))
    assert rows(leaders) == [("home", 85.0, 2, 42.5), ("unknown", 65.0, 2, 32.5), ("jogos", 50.0, 1, 25.0)]
    assert rows(dashboards.review_trend(fact)) == [(D(2023, 1, 1), 1, 4.5), (D(2023, 3, 1), 2, 3.84)]
    worst = dashboards.worst_states(commerce.sla_state(fact, min_orders=1))
    assert [r.customer_state for r in worst.collect()] == ["SP", "RJ"]


def test_order_slices(shop):
    def sliced(**where):
        return dashboards.filter_orders(shop["fact"], shop["bridge"], dashboards.OrderSlice(**where))

    march = sliced(start="2023-03-01", states=("RJ",), categories=("unknown",))
    assert sorted(r.order_id for r in march.collect()) == ["o3", "o4"]
    assert rows(dashboards.sliced_kpis(march)) == [(75.01, 2, 37.51, 100.0)]
    assert rows(commerce.monthly_revenue_orders(march)) == [(D(2023, 3, 1), 2, 75.01, None)]
    assert [r.order_id for r in sliced(start="2023-03-07", end="2023-03-20").collect()] == ["o3"]


def test_commerce_insights(shop):
    fact = shop["fact"]
    got = dashboards.commerce_insights(
        commerce.monthly_revenue_orders(fact),
        dashboards.category_leaders(commerce.top_categories(fact, shop["bridge"])),
        commerce.customer_repeat_rate(fact), commerce.sla_state(fact, min_orders=1), commerce.failed_order_trend(fact))
    assert set(rows(got)) == {
        ("revenue_change_latest_month", "2023-03-01", 25.01), ("top_category_share", "home", 42.5),
        ("repeat_rate", "all", 100.0), ("worst_on_time_state", "SP", 50.0), ("worst_on_time_state_delay", "SP", -2.5),
        ("peak_failure_month", "2024-01-01", 100.0)}


def test_borough_zone_and_route_leaders(trips):
    fact = trips["fact"]
    assert rows(dashboards.borough_demand(mobility.daily_borough_demand(fact))) == [
        ("North", 2, 32.01, 50.0), ("South", 1, 44.0, 25.0), ("Unknown", 1, 0.0, 25.0)]
    zones = dashboards.leaders(mobility.zone_demand(fact, min_trips=1), dashboards.ZONE_KEYS, n=2)
    assert [r.pickup_zone for r in zones.collect()] == ["Alpha", "Beta"]
    routes = dashboards.leaders(mobility.top_routes(fact, min_trips=1), mobility.ROUTE_KEYS, n=1)
    assert [(r.pickup_zone, r.dropoff_zone, r.trips) for r in routes.collect()] == [("Alpha", "Beta", 2)]


def test_actual_vs_forecast_and_stray_dates(trips):
    fact = trips["fact"]
    assert rows(dashboards.actual_vs_forecast(fact, mobility.forecast_next_days(fact))) == [
        (D(2024, 10, 6), "actual", 2), (D(2024, 10, 7), "actual", 1), (D(2024, 10, 13), "actual", 1),
        (D(2024, 10, 14), "forecast", 1), (D(2024, 10, 20), "forecast", 2)]
    assert rows(mobility.stray_date_trips(fact)) == []
    other = "yellow_tripdata_2024-09.parquet"
    assert rows(mobility.stray_date_trips(fact.withColumn("source_file", F.lit(other)))) == [
        (other, D(2024, 10, 6), 2), (other, D(2024, 10, 7), 1), (other, D(2024, 10, 13), 1)]


def test_mobility_insights_from_totals(trips):
    got = dashboards.mobility_insights_from_totals(mobility.trip_totals(trips["fact"]))
    assert set(rows(got)) == {  # no route has 200 trips
        ("peak_hour", "8", 2.0), ("top_borough_share", "North", 50.0), ("avg_total_fare", "all", 19.0),
        ("leading_payment_type", "Credit card", 50.0), ("forecast_trips_per_day", "next_7_days", 1.5)}


def test_demand_anomalies(trips):
    got = service.demand_anomalies(trips["fact"]).collect()
    assert len(got) == 3 * 31 * 24  # boroughs by clock hours of October
    busy = {(r.pickup_borough, r.pickup_hour_ts, r.trips, r.expected_trips, r.status) for r in got if r.trips}
    assert busy == {("North", TS(2024, 10, 6, 8), 2, 0, "high"), ("Unknown", TS(2024, 10, 7, 23), 1, 0, "high"),
                    ("South", TS(2024, 10, 13, 18), 1, 0, "high")}


def test_commerce_cube(shop):
    cube = {tuple(r)[:3]: tuple(r)[3:] for r in dashboards.commerce_cube(shop["fact"], shop["bridge"]).collect()}
    jan, mar = D(2023, 1, 1), D(2023, 3, 1)
    assert cube[None, None, None] == (4, 225.01, 56.25, 2, 100.0)
    assert cube[jan, None, None] == cube[jan, "SP", None] == cube[jan, "SP", "jogos"] == (1, 100.0, 100.0, 1, 0.0)
    assert cube[mar, None, None] == (3, 125.01, 41.67, 2, 50.0)
    assert cube[None, None, "home"] == (2, 150.0, 75.0, 1, 100.0)  # o1 counts in both of its categories
    assert cube[None, "RJ", "unknown"] == (2, 75.01, 37.51, 1, 100.0)
    assert (jan, "RJ", None) not in cube and len(cube) == 22


def test_zones_by_hour(trips):
    assert rows(mobility.zone_hour_demand(trips["fact"])) == [
        ("Alpha", "North", 8, 2, 32.01, 12.75), ("Beta", "South", 18, 1, 44.0, 30.0), ("Unknown", "Unknown", 23, 1, 0.0, -5.0)]
    assert rows(service.fleet_balance(trips["fact"])) == [
        ("Alpha", "North", 0, 8, 2, 0, -2), ("Alpha", "North", 0, 18, 0, 1, 1), ("Alpha", "North", 1, 23, 0, 1, 1),
        ("Beta", "South", 0, 8, 0, 1, 1), ("Beta", "South", 0, 9, 0, 1, 1), ("Beta", "South", 0, 18, 1, 0, -1),
        ("Unknown", "Unknown", 1, 23, 1, 0, -1)]
