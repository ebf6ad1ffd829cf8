"""Stored trip marts after deliveries of new and corrected files."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from martsmith.operators import mobility

TRIP = ("source_file string, vendorid long, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
        "passenger_count double, trip_distance double, pulocationid long, dolocationid long, payment_type long, "
        "fare_amount double, tip_amount double, tolls_amount double, total_amount double, congestion_surcharge double, "
        "airport_fee double")


def trip(file: str, day: int, hour: int, minutes: int, total: float, payment: int = 1) -> tuple:
    start = datetime(2025, 1, day, hour)
    return (file, 1, start, start.replace(minute=minutes), 1.0, 2.0, 1, 2, payment, 10.0, 1.0, 0.0, total, None, None)


@pytest.fixture()
def zones(spark):
    return spark.createDataFrame([(1, "North", "A"), (2, "South", "B")], "location_id long, borough string, zone string")


def test_marts_from_sums_equal_those_from_trips(spark, zones):
    trips = [trip(f"f{n % 3}", 1 + n % 9, n % 24, n % 60, n / 4, n % 5) for n in range(700)]
    fact = mobility.trip_fact(spark.createDataFrame(trips, TRIP), zones)
    marts = mobility.marts_from_sums(mobility.file_sums(fact))
    assert date(2025, 1, 9) == max(r.trip_date for r in marts["daily_borough_demand"].collect())
    for name, plain in (("mobility_kpi_snapshot", mobility.kpi_snapshot), ("hourly_demand", mobility.hourly_demand),
                        ("daily_borough_demand", mobility.daily_borough_demand), ("zone_demand", mobility.zone_demand),
                        ("trip_payment_mix", mobility.payment_mix), ("top_routes", mobility.top_routes),
                        ("weekday_forecast_7d", mobility.forecast_next_days)):
        rows = [tuple(r) for r in marts[name].collect()]
        assert rows == [tuple(r) for r in plain(fact).collect()] and rows, name
