"""Hand-worked cases for the planning figures; all rides and orders are made up."""

from __future__ import annotations

import datetime as dt

from martsmith.operators import planning

TS, D = dt.datetime, dt.date
RIDES = "pickup_borough string, pickup_ts timestamp_ntz, dropoff_ts timestamp_ntz"
ORDERS = """order_status string, purchase_ts timestamp_ntz, approved_ts timestamp_ntz, carrier_ts timestamp_ntz,
            delivered_ts timestamp_ntz, estimated_delivery_ts timestamp_ntz"""


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_taxis_in_use(spark):
    def at(hour, minute=0):
        return TS(2025, 1, 1, hour, minute)

    rides = spark.createDataFrame([
        ("North", at(8), at(8, 30)), ("North", at(8, 30), at(9)),   # one after the other
        ("North", at(8, 45), at(12)),                               # through two quiet hours, up to noon
        (None, at(8, 50), at(9, 10)), ("Unknown", at(9, 5), at(9, 20)),
        ("North", at(7), at(7)), ("North", at(7, 5), at(7, 1)),     # no time taken
    ], RIDES)
    assert rows(planning.taxis_in_use(rides)) == [
        (None, at(8), 3, 1.42), (None, at(9), 3, 1.42), (None, at(10), 1, 1.0), (None, at(11), 1, 1.0),
        ("North", at(8), 2, 1.25), ("North", at(9), 1, 1.0), ("North", at(10), 1, 1.0), ("North", at(11), 1, 1.0),
        ("Unknown", at(8), 1, 0.17), ("Unknown", at(9), 2, 0.42)]
    assert rows(planning.taxis_in_use(rides.limit(0))) == []


def test_order_backlog(spark):
    def day(n, hour=12):
        return TS(2025, 3, n, hour)

    orders = spark.createDataFrame([
        ("delivered", day(1), day(1, 13), day(2), day(4, 0), day(3)),   # midnight of the 4th ends the 3rd: still open then
        ("shipped", day(1), day(2), day(2), None, None),
        (None, day(2), None, None, None, day(2)),                       # overdue from the day it was promised for
        ("canceled", day(4), None, None, None, day(1)),                 # never open, but the days reach its purchase
        ("delivered", day(1), None, None, None, day(1)),                # delivered at an unknown time
    ], ORDERS)
    got = {(r.day.day, r.stage): (r.open_orders, r.overdue_orders) for r in planning.order_backlog_daily(orders).collect()}
    assert got == {
        (1, "approval"): (1, 0), (1, "handover"): (1, 0), (1, "transit"): (0, 0),
        (2, "approval"): (1, 1), (2, "handover"): (0, 0), (2, "transit"): (2, 0),
        (3, "approval"): (1, 1), (3, "handover"): (0, 0), (3, "transit"): (2, 1),
        (4, "approval"): (1, 1), (4, "handover"): (0, 0), (4, "transit"): (1, 0)}
    assert rows(planning.order_backlog_daily(orders.limit(0))) == []


def test_shipping_thresholds(spark):
    orders = spark.createDataFrame([
        ("delivered", 20.0, 5.0),     # reaches 20 exactly; lacks 10 for 30, more than its freight
        ("delivered", 15.5, 14.5),    # lacks 4.50 for 20 and 14.50 for 30
        ("delivered", 0.0, 0.0), ("delivered", 5000.0, 7.0), ("shipped", 50.0, 9.0),
    ], "order_status string, item_revenue double, freight_value double")
    got = rows(planning.shipping_threshold_plan(orders))
    assert [r[0] for r in got] == list(range(10, 1001, 10))
    assert got[:4] == [(10, 3, 26.5, 0, 0.0), (20, 2, 12.0, 1, 4.5), (30, 1, 7.0, 1, 14.5), (40, 1, 7.0, 0, 0.0)]
    assert got[-1] == (1000, 1, 7.0, 0, 0.0)
    assert rows(planning.shipping_threshold_plan(orders.limit(0)))[-1] == (1000, 0, 0.0, 0, 0.0)
