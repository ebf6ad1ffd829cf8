"""Plan shape: no Python in the hot path, no all-pairs joins, zone lookups
broadcast, filters pushed into the scans."""

from __future__ import annotations

import pytest

from martsmith.plans import commerce_queries, mobility_queries
from tests.compare import plan_text

QUERIES = [
    commerce_queries.order_fact, commerce_queries.cohort_retention,
    commerce_queries.commerce_kpi_12m, commerce_queries.commerce_payment_mix,
    commerce_queries.monthly_customers_approx, commerce_queries.commerce_insights,
    mobility_queries.trip_fact, mobility_queries.mobility_kpi_snapshot,
    mobility_queries.weekday_forecast_7d, mobility_queries.mobility_insights,
]


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_no_python_udfs_or_cartesian_products(spark, sf001, query):
    plan = plan_text(query(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, node


def test_zone_lookups_are_broadcast(spark, sf001):
    plan = plan_text(mobility_queries.trip_fact(spark, sf001))
    assert plan.count("BroadcastHashJoin LeftOuter") == 2


def test_scan_reads_only_needed_columns_and_pushes_filters(spark, sf001):
    plan = plan_text(mobility_queries.hourly_demand(spark, sf001))
    scan = plan[plan.index("Scan parquet"):]
    assert "PushedFilters: [IsNotNull(tpep_pickup_datetime), IsNotNull(tpep_dropoff_datetime)" in scan
    read_schema = scan[scan.index("ReadSchema"):].splitlines()[0]
    assert "PULocationID" not in read_schema and "store_and_fwd_flag" not in read_schema


def test_unused_child_aggregates_are_pruned(spark, sf001):
    # Failed-order trend needs no item, payment or review measures.
    plan = plan_text(commerce_queries.failed_order_trend(spark, sf001))
    assert "order_items" not in plan and "order_payments" not in plan


@pytest.mark.parametrize("name", ["forecast_backtest", "weekday_forecast_7d", "trip_payment_mix", "borough_demand"])
def test_trips_are_read_once(spark, sf001, name):
    plan = getattr(mobility_queries, name)(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("tpep_pickup_datetime#") and plan.count("Relation [VendorID") == 1
