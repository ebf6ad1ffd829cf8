"""Records of the raw shop tables that the analyses would drop or misread.

Every finding keeps the whole raw record, as JSON, beside the rule it breaks,
so that records of all tables fit one quarantine table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martsmith.functions import cents, from_cents
from martsmith.sources.shop import ShopTables

#: The times of an order, in the order in which they should come.
ORDER_TIMES = ("order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
               "order_delivered_customer_date")


def _finding(rule: str, records: DataFrame, difference: Column | None = None) -> DataFrame:
    columns = [c for c in records.columns if c != "difference"]
    return records.select(
        F.lit(rule).alias("rule"), "order_id", F.to_json(F.struct(*columns)).alias("record"),
        (F.lit(None) if difference is None else difference).cast("double").alias("difference"))


def _without(records: DataFrame, key: str, known: DataFrame) -> DataFrame:
    """Records whose ``key`` is missing from the other table; only that table's keys are read."""
    return records.join(known.select(key), key, "left_anti").select(records.columns)


def unsound_records(shop: ShopTables) -> DataFrame:
    """One row per raw record and rule it breaks: ``rule``, ``order_id``, ``record``, ``difference``.

    Records refer to rows that do not exist, delivered orders lack their
    delivery time, times run backwards, or an order's payments differ from its
    items and freight by ``difference``.  A record can break several rules.
    """
    orders, items, payments = shop.orders, shop.items, shop.payments
    times = F.array_compact(F.array(*ORDER_TIMES))
    paid = payments.groupBy("order_id").agg(F.sum(cents("payment_value")).alias("paid"))
    priced = items.groupBy("order_id").agg(F.sum(cents("price") + cents("freight_value")).alias("priced"))
    differing = paid.join(priced, "order_id").filter("paid <> priced").select(
        "order_id", (F.col("paid") - F.col("priced")).alias("difference"))
    findings = [
        _finding("order_without_customer", _without(orders, "customer_id", shop.customers)),
        _finding("item_without_order", _without(items, "order_id", orders)),
        _finding("payment_without_order", _without(payments, "order_id", orders)),
        _finding("review_without_order", _without(shop.reviews, "order_id", orders)),
        _finding("item_without_product", _without(items, "product_id", shop.products)),
        _finding("item_without_seller", _without(items, "seller_id", shop.sellers)),
        _finding("order_without_payment", _without(orders, "order_id", payments)),
        _finding("delivered_without_time", orders.filter(
            (F.col("order_status") == "delivered") & F.col("order_delivered_customer_date").isNull())),
        _finding("times_out_of_order", orders.filter(times != F.array_sort(times))),
        _finding("payment_differs", orders.join(differing, "order_id"), from_cents("difference")),
    ]
    return reduce(DataFrame.unionByName, findings)


def audit_report(unsound: DataFrame) -> DataFrame:
    """How many records of each order break each rule."""
    return (unsound.groupBy("rule", "order_id")
            .agg(F.count(F.lit(1)).alias("rows"), F.max("difference").alias("difference"))
            .orderBy("rule", "order_id"))
