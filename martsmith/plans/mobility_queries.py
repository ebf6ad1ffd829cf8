"""Mobility queries over a folder holding the trip records and zone lookup.

The folder holds ``taxi_trips.parquet`` (trip records with the name of the
monthly file each came in) and ``taxi_zones.parquet``.  Each function takes a
session and that folder and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martsmith.operators import dashboards, mobility, planning, service
from martsmith.operators.dashboards import ZONE_KEYS, TripSlice
from martsmith.operators.mobility import ROUTE_KEYS
from martsmith.session import stored
from martsmith.sources.trips import conform_trips, conform_zones

# The dashboard's preset trip slice: February trips picked up in Northgate or
# in an unknown borough, paid by card or cash.
DASHBOARD_TRIP_SLICE = TripSlice(start="2025-02-01", end="2025-03-01",
                                 boroughs=("Northgate", "Unknown"),
                                 payment_labels=("Credit card", "Cash"))


def raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/taxi_trips.parquet")


def zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform_zones(spark.read.parquet(f"{data_dir.rstrip('/')}/taxi_zones.parquet"))


def trip_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform_trips(raw_trips(spark, data_dir))


def trip_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return mobility.trip_fact(trip_conform(spark, data_dir), zones(spark, data_dir))


def mobility_kpi_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return mobility.kpi_snapshot(trip_fact(spark, data_dir))


def hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return mobility.hourly_demand(trip_fact(spark, data_dir))


def daily_borough_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return mobility.daily_borough_demand(trip_fact(spark, data_dir))


def zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return mobility.zone_demand(trip_fact(spark, data_dir))


def trip_payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return mobility.payment_mix(trip_fact(spark, data_dir))


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return mobility.top_routes(trip_fact(spark, data_dir))


def weekday_forecast_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    return mobility.forecast_next_days(trip_fact(spark, data_dir))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return mobility.forecast_backtest(trip_fact(spark, data_dir))


def stray_date_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return mobility.stray_date_trips(trip_fact(spark, data_dir))


def borough_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboards.borough_demand(daily_borough_demand(spark, data_dir))


def zone_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboards.leaders(zone_demand(spark, data_dir), ZONE_KEYS)


def route_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboards.leaders(top_routes(spark, data_dir), ROUTE_KEYS)


def demand_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboards.demand_heatmap(hourly_demand(spark, data_dir))


def actual_vs_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    fact = trip_fact(spark, data_dir)
    return dashboards.actual_vs_forecast(fact, mobility.forecast_next_days(fact))


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboards.peak_hours(hourly_demand(spark, data_dir))


def filter_trips(spark: SparkSession, data_dir: str,
                 where: TripSlice = DASHBOARD_TRIP_SLICE) -> DataFrame:
    return dashboards.filter_trips(trip_fact(spark, data_dir), where)


def sliced_mobility_kpis(spark: SparkSession, data_dir: str,
                         where: TripSlice = DASHBOARD_TRIP_SLICE) -> DataFrame:
    return mobility.kpi_snapshot(filter_trips(spark, data_dir, where))


def sliced_hourly_demand(spark: SparkSession, data_dir: str,
                         where: TripSlice = DASHBOARD_TRIP_SLICE) -> DataFrame:
    return mobility.hourly_demand(filter_trips(spark, data_dir, where))


def mobility_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline findings; the trips are read once, and all findings come from their stored totals."""
    return dashboards.mobility_insights_from_totals(stored(mobility.trip_totals(trip_fact(spark, data_dir))))


def zone_hour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return mobility.zone_hour_demand(trip_fact(spark, data_dir))


def demand_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return service.demand_anomalies(trip_fact(spark, data_dir))


def fleet_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return service.fleet_balance(trip_fact(spark, data_dir))


def taxis_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    return planning.taxis_in_use(trip_fact(spark, data_dir))
