"""Hand-worked cases for the seller, category and customer views; all orders are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from martsmith.operators import audit, commerce, service
from martsmith.sources.shop import ShopTables

TS, D = dt.datetime, dt.date


def day(month, n, hour=0):
    return TS(2025, month, n, hour)


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def shop(spark):
    fact = spark.createDataFrame([
        ("f1", "u1", "SP", "delivered", day(1, 10, 8), day(1, 10, 10), day(1, 11, 10), day(1, 15, 8), day(1, 20), 100.0, 5.0),
        ("f2", "u2", "SP", "delivered", day(2, 1), day(2, 1, 5), None, day(2, 4, 12), day(2, 4), 50.0, 2.0),
        ("f3", "u2", "RJ", "delivered", day(3, 5), None, day(3, 6), day(3, 16), day(3, 8), 30.0, 1.5),
        ("f4", "u3", "SP", "canceled", day(4, 1), day(4, 1), None, None, day(4, 9), 999.0, 1.0),
        ("f5", "u3", "SP", "delivered", day(3, 20), None, None, None, day(3, 30), 20.0, None),
    ], """order_id string, customer_unique_id string, customer_state string, order_status string, purchase_ts timestamp_ntz,
          approved_ts timestamp_ntz, carrier_ts timestamp_ntz, delivered_ts timestamp_ntz, estimated_delivery_ts timestamp_ntz,
          payment_value double, avg_review_score double""")
    items = spark.createDataFrame([
        ("f1", "s1", 40.0, 5.0, day(1, 11, 9)), ("f1", "s1", 10.0, 1.0, day(1, 12)), ("f1", "s2", 60.0, 2.0, day(1, 12)),
        ("f2", "s1", 50.0, 5.0, day(2, 2)), ("f3", "s9", 30.0, 3.0, day(3, 5, 12)), ("f4", "s1", 999.0, 9.0, day(4, 2)),
        ("f5", "s2", 20.0, 0.0, day(3, 25)),
    ], "order_id string, seller_id string, price double, freight_value double, shipping_limit_date timestamp_ntz")
    sellers = spark.createDataFrame([("s1", "A"), ("s2", "B")], "seller_id string, seller_state string")
    bridge = spark.createDataFrame([
        ("f1", "home", 50.0), ("f1", "toys", 60.0), ("f2", "home", 50.0), ("f3", "toys", 30.0), ("f4", "home", 999.0),
        ("f5", "home", 20.0)], "order_id string, category string, category_revenue double")
    return fact, items, sellers, bridge


def test_sellers(shop):
    fact, items, sellers, _ = shop
    assert rows(service.seller_scorecard(fact, items, sellers)) == [
        ("s1", "A", 2, 100.0, 100.0, 50.0, 3.5), ("s2", "B", 2, 80.0, 0.0, 100.0, 5.0),
        ("s9", "unknown", 1, 30.0, 100.0, 0.0, 1.5)]
    assert rows(service.seller_delivery_sla(fact, items, sellers)) == [
        ("A", 2, 100.0, 2, 4.0, 50.0), ("B", 2, 80.0, 1, 5.0, 100.0), ("unknown", 1, 30.0, 1, 11.0, 0.0)]
    assert rows(commerce.seller_state_revenue(fact, items, sellers)) == [
        ("A", 100.0, 11.0, 2, 1), ("B", 80.0, 2.0, 2, 1), ("unknown", 30.0, 3.0, 1, 1)]


def test_categories(shop):
    fact, _, _, bridge = shop
    assert rows(service.category_bundles(fact, bridge)) == [("home", "toys", 1, 3, 2, 0.67, 110.0)]
    assert rows(commerce.category_delivery_sla(fact, bridge, min_orders=2)) == [
        ("home", 2, 4.0, -2.5, 50.0), ("toys", 2, 8.0, 1.5, 50.0)]
    assert rows(commerce.category_delivery_sla(fact, bridge, min_orders=3)) == []


def test_reviews_by_delay(shop):
    assert rows(commerce.review_score_by_delay(shop[0])) == [
        ("early", 0, 1, 5.0, 0.0), ("on_time", 1, 1, 2.0, 100.0), ("late_8_plus", 4, 1, 1.5, 100.0)]


def test_installments(spark, shop):
    payments = spark.createDataFrame([
        ("f1", 1, 80.0), ("f1", 3, 20.0), ("f2", 1, 50.0), ("f3", 1, 30.0), ("f4", 1, 999.0), ("f5", 0, 20.0)],
        "order_id string, payment_installments int, payment_value double")
    assert rows(service.installment_mix(payments, shop[0])) == [(0, 20.0, 1, 20.0), (1, 160.0, 3, 60.0), (3, 20.0, 1, 100.0)]


def test_customers(shop):
    assert sorted(rows(service.customer_segments(shop[0]))) == [
        ("u1", D(2025, 1, 10), D(2025, 1, 10), 1, 100.0, 69, 1, 1, 4, True),
        ("u2", D(2025, 2, 1), D(2025, 3, 5), 2, 80.0, 15, 2, 4, 2, False),
        ("u3", D(2025, 3, 20), D(2025, 3, 20), 1, 20.0, 0, 4, 1, 1, False)]


def test_stages(shop):
    assert rows(service.fulfillment_stages(shop[0])) == [
        ("RJ", "total", 1, 264.0, 264.0, 264.0), ("RJ", "transit", 1, 240.0, 240.0, 240.0),
        ("SP", "approval", 2, 3.5, 2.0, 5.0), ("SP", "handover", 1, 24.0, 24.0, 24.0),
        ("SP", "total", 2, 102.0, 84.0, 120.0), ("SP", "transit", 1, 94.0, 94.0, 94.0)]


def test_audit(spark):
    times = "order_purchase_timestamp, order_approved_at, order_delivered_carrier_date, order_delivered_customer_date"
    tables = {
        "shop_orders": spark.createDataFrame([
            ("o1", "c1", "delivered", day(1, 1), None, day(1, 2), day(1, 3)),                 # sound
            ("o2", "c9", "delivered", day(1, 1), day(1, 1), None, None),                      # no customer, time or payment
            ("o3", "c1", "shipped", day(1, 5), None, day(1, 4), None),                        # sent before it was bought
        ], "order_id string, customer_id string, order_status string, " + times.replace(",", " timestamp_ntz,") + " timestamp_ntz"),
        "shop_customers": spark.createDataFrame([("c1",)], "customer_id string"),
        "order_items": spark.createDataFrame([
            ("o1", "p1", "s1", 10.1, 0.2), ("o3", "p1", "s8", 5.0, 1.0), ("o3", "p7", "s8", 5.0, 1.0), ("o7", "p1", "s1", 1.0, 1.0)],
            "order_id string, product_id string, seller_id string, price double, freight_value double"),
        "order_payments": spark.createDataFrame([("o1", 10.3), ("o3", 6.0), ("o3", 5.99), ("o8", 1.0)],
                                                "order_id string, payment_value double"),
        "order_reviews": spark.createDataFrame([("o1", 5), ("o9", 1), ("o9", 1)], "order_id string, review_score int"),
        "shop_products": spark.createDataFrame([("p1",)], "product_id string"),
        "shop_sellers": spark.createDataFrame([("s1",)], "seller_id string"),
    }
    unsound = audit.unsound_records(ShopTables(loader=tables.__getitem__))
    assert rows(audit.audit_report(unsound)) == [
        ("delivered_without_time", "o2", 1, None), ("item_without_order", "o7", 1, None),
        ("item_without_product", "o3", 1, None), ("item_without_seller", "o3", 2, None),
        ("order_without_customer", "o2", 1, None), ("order_without_payment", "o2", 1, None),
        ("payment_differs", "o3", 1, -0.01), ("payment_without_order", "o8", 1, None),
        ("review_without_order", "o9", 2, None), ("times_out_of_order", "o3", 1, None)]
    assert '"seller_id":"s8"' in unsound.filter("rule = 'item_without_seller'").first().record
