"""Hand-worked cases for delivery promises and complaint words; all orders and reviews are made up."""

from __future__ import annotations

import datetime as dt

from martsmith.operators import promises

TS, D = dt.datetime, dt.date


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_delivery_promises(spark):
    def order(name, bought, days, state="SP", status="delivered"):
        return name, state, status, bought, bought + dt.timedelta(days=days), bought + dt.timedelta(days=6)

    orders = [order(f"jan{n}", TS(2025, 1, 2), n + 1) for n in range(10)]  # 1 to 10 days: nine of ten take up to 9
    orders += [order("may1", TS(2025, 4, 2), 9), order("may2", TS(2025, 4, 3), 10), order("may3", TS(2025, 5, 3), 2),
               order("two", TS(2025, 1, 5), 3, None), order("none", TS(2025, 1, 5), 3), order("out", TS(2025, 1, 5), 3, "SP", "canceled")]
    fact = spark.createDataFrame(orders, """order_id string, customer_state string, order_status string,
        purchase_ts timestamp_ntz, delivered_ts timestamp_ntz, estimated_delivery_ts timestamp_ntz""")
    items = spark.createDataFrame(
        [(o[0], "s1") for o in orders if o[0] != "none"] + [("jan0", "s1"), ("two", "s2")], "order_id string, seller_id string")
    sellers = spark.createDataFrame([("s1", "A")], "seller_id string, seller_state string")
    assert rows(promises.delivery_promise_backtest(fact, items, sellers)) == [
        (D(2025, 1, 1), "A", None, 1, 0, None, None, 100.0),
        (D(2025, 1, 1), "A", "SP", 10, 0, None, None, 60.0),
        (D(2025, 1, 1), "unknown", None, 1, 0, None, None, 100.0),
        (D(2025, 4, 1), "A", "SP", 2, 10, 9, 50.0, 0.0),       # January is the earliest month that counts
        (D(2025, 5, 1), "A", "SP", 1, 2, 10, 100.0, 100.0)]    # and counts no more


def test_complaint_terms(spark):
    reviews = spark.createDataFrame([
        ("r1", "o1", 1, "RUIM", "ruim, não chegou"), ("r1", "o1", 1, "RUIM", "ruim, não chegou"),
        ("r1", "o2", 5, None, "não é ruim2bom"), ("r2", "o3", 5, None, "bom"), ("r3", "o3", 4, None, "nao"),
        ("r4", "o4", 1, None, None), ("r5", "o5", 2, "10!", "")],
        "review_id string, order_id string, review_score int, review_comment_title string, review_comment_message string")
    assert rows(promises.review_complaint_terms(reviews)) == [
        ("chegou", 1, 1, 4.0), ("não", 2, 1, 2.0), ("ruim", 2, 1, 2.0), ("bom", 2, 0, 0.0), ("nao", 1, 0, 0.0), ("é", 1, 0, 0.0)]
    assert {r.lift for r in promises.review_complaint_terms(reviews.filter("review_score > 2")).collect()} == {None}
    assert rows(promises.review_complaint_terms(reviews.limit(0))) == []
