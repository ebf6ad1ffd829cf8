"""Laws that tie the marts together on the sf0.01 tables."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from martsmith.operators import commerce, mobility
from martsmith.plans import commerce_queries, mobility_queries


def test_commerce_laws(spark, sf001):
    fact = commerce_queries.order_fact(spark, sf001)
    assert fact.groupBy("order_id").count().filter("count > 1").count() == 0
    new_total = commerce.new_vs_returning_monthly(fact).agg(F.sum("new_customers")).first()[0]
    customers = commerce.customer_repeat_rate(fact).first()["customers"]
    cohort_zero = commerce.cohort_retention(fact).filter("month_number = 0").agg(
        F.sum("active_customers")).first()[0]
    assert new_total == customers == cohort_zero
    assert commerce.failed_order_trend(fact).agg(F.sum("total_orders")).first()[0] == fact.count()
    bridge = commerce_queries.order_category_bridge(spark, sf001)
    items = spark.read.parquet(os.path.join(sf001, "order_items.parquet"))
    assert round(bridge.agg(F.sum("category_revenue")).first()[0], 2) == round(
        items.agg(F.sum(F.round("price", 2))).first()[0], 2)


def test_mobility_laws(spark, sf001):
    fact = mobility_queries.trip_fact(spark, sf001)
    total = mobility.kpi_snapshot(fact).first()["total_trips"]
    assert total == fact.count()
    for mart in (mobility.hourly_demand(fact), mobility.daily_borough_demand(fact),
                 mobility.payment_mix(fact)):
        assert mart.agg(F.sum("trips")).first()[0] == total
    rejects = mobility.trip_rejects(mobility_queries.trip_conform(spark, sf001)).count()
    assert rejects + total == spark.read.parquet(os.path.join(sf001, "taxi_trips.parquet")).count()


def test_results_do_not_depend_on_session_time_zone(spark, sf001):
    utc = sorted(tuple(r) for r in mobility_queries.hourly_demand(spark, sf001).collect())
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        local = sorted(tuple(r) for r in mobility_queries.hourly_demand(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == local


def test_results_do_not_depend_on_partitioning(spark, sf001):
    base = sorted(tuple(r) for r in commerce_queries.top_categories(spark, sf001).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = sorted(tuple(r) for r in commerce_queries.top_categories(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert base == other


def test_monthly_customers_estimate_is_close_and_exact_when_small(spark, data_root):
    for folder in ("sf0.01", "sf0.1"):
        fact = commerce_queries.order_fact(spark, os.path.join(data_root, folder))
        exact = {r[0]: r[1] for r in fact.filter(
            "order_status = 'delivered' and customer_unique_id is not null "
            "and purchase_ts is not null").groupBy(F.trunc(F.to_date("purchase_ts"), "month"))
            .agg(F.count_distinct("customer_unique_id")).collect()}
        got = {r["month"]: r["customers_estimate"]
               for r in commerce.monthly_customers_approx(fact).collect()}
        assert set(got) == set(exact)
        for month, true_count in exact.items():
            assert abs(got[month] - true_count) <= 0.05 * true_count
            if true_count <= 1000:
                assert got[month] == true_count


def test_customer_sketch_of_large_months(spark):
    """Made-up months: up to 1,000 customers are counted exactly, 50,000 within 5%."""
    def month(n, start):
        return spark.range(n * 2).selectExpr(
            "cast(id as string) order_id", f"cast(id % {n} as string) customer_unique_id", "'delivered' order_status",
            f"timestamp_ntz'{start}' purchase_ts")

    fact = month(1_000, "2024-01-05 00:00:00").union(month(50_000, "2024-02-05 00:00:00"))
    small, large = commerce.monthly_customers_approx(fact).collect()
    assert (small.customers_estimate, small.orders, large.orders) == (1_000, 2_000, 100_000)
    assert abs(large.customers_estimate - 50_000) < 2_500
