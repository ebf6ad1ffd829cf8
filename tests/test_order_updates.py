"""The stored order fact after deliveries of new and changed records, and column profiles."""

from __future__ import annotations

import os
from datetime import datetime as T

import pytest

from martsmith.operators.quality import column_profile
from martsmith.plans import order_updates
from martsmith.plans.commerce_jobs import read_order_fact
from martsmith.plans.order_updates import apply_delivery, current_records
from martsmith.sources.shop import ShopTables

SCHEMAS = {
    "orders": "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz, "
              "order_approved_at timestamp_ntz, order_delivered_carrier_date timestamp_ntz, "
              "order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz",
    "customers": "customer_id string, customer_unique_id string, customer_city string, customer_state string",
    "items": "order_id string, order_item_id int, price double, freight_value double",
    "payments": "order_id string, payment_sequential int, payment_value double",
    "reviews": "order_id string, review_id string, review_score int",
}


def delivery(spark, **rows) -> ShopTables:
    return ShopTables(**{name: spark.createDataFrame(rows.get(name, []), schema) for name, schema in SCHEMAS.items()})


def order(number: int, month: int, status: str) -> tuple:
    return (f"o{number}", f"c{number}", status, T(2024, month, 3), None, None, None, None)


def files_of(folder: str) -> set[str]:
    return {name for name in os.listdir(folder) if name.endswith(".parquet")}


def test_deliveries_update_only_months_with_changes(spark, scratch):
    # Made-up records: the second delivery ships o2, adds o4 and a late review of o2.
    first = delivery(spark, orders=[order(1, 1, "delivered"), order(2, 2, "created"), order(3, 2, "delivered")],
                     customers=[(f"c{i}", f"u{i}", "x", "SP") for i in range(1, 5)],
                     items=[("o1", 1, 5.0, 1.0), ("o2", 1, 7.0, 1.0), ("o2", 2, 8.0, 1.0)],
                     payments=[("o2", 1, 17.0)], reviews=[("o2", "r1", 5)])
    second = delivery(spark, orders=[order(2, 2, "shipped"), order(4, 3, "created")],
                      items=[("o4", 1, 3.0, 0.5)], reviews=[("o2", "r2", 2), ("o2", "r2", 2)])
    assert {r.change for r in apply_delivery(spark, first, scratch, 1).collect()} == {"new"}
    january = f"{scratch}/fact_order/purchase_month=2024-01-01"
    files = files_of(january)
    for attempt in (1, 2):  # applying a delivery again changes nothing
        result = apply_delivery(spark, second, scratch, 2)
        changes = {r.order_id: r.change for r in result.collect()}
        stored = {r.order_id: r for r in read_order_fact(spark, f"{scratch}/fact_order").collect()}
        assert len(changes) == len(stored) == result.count() == 4
        assert (stored["o2"].order_status, stored["o2"].item_revenue, stored["o2"].avg_review_score) == ("shipped", 15.0, 3.0)
        assert files_of(january) == files
        if attempt == 1:
            assert changes == {"o1": "same", "o2": "changed", "o3": "same", "o4": "new"}
    assert set(changes.values()) == {"same"}


@pytest.mark.parametrize("step", ["write_months", "write_table"])
def test_a_stopped_update_reports_its_changes_when_run_again(spark, scratch, monkeypatch, step):
    # Made-up records: o1 ships, o3 is new, and o2 stays as it is in the month of o1.
    first = delivery(spark, orders=[order(1, 1, "created"), order(2, 1, "created")],
                     customers=[(f"c{i}", f"u{i}", "x", "SP") for i in range(1, 4)], payments=[("o2", 1, 9.0)])
    second = delivery(spark, orders=[order(1, 1, "shipped"), order(3, 2, "created")])
    write = getattr(order_updates, step)

    def stop_after(table, path, *more):
        write(table, path, *more)
        if "fact_order" in path or path.endswith("/rows"):
            raise RuntimeError("stopped")

    for records, number, expected in ((first, 1, {"o1": "new", "o2": "new"}),
                                      (second, 2, {"o1": "changed", "o2": "same", "o3": "new"})):
        with monkeypatch.context() as patch, pytest.raises(RuntimeError):
            patch.setattr(order_updates, step, stop_after)
            apply_delivery(spark, records, scratch, number)
        result = apply_delivery(spark, records, scratch, number).collect()
        assert {r.order_id: r.change for r in result} == expected and len(result) == len(expected)
    assert {r.order_id: r.payment_value for r in result} == {"o1": 0.0, "o2": 9.0, "o3": 0.0}


def test_a_small_delivery_leaves_other_records_out_before_a_shuffle(spark, scratch):
    records = delivery(spark, orders=[order(n, 1, "created") for n in range(50)], customers=[("c1", "u1", "x", "SP")])
    apply_delivery(spark, records, scratch, 1)
    spark.createDataFrame([("o7",)], "order_id string").write.parquet(f"{scratch}/few")
    rows = current_records(spark, f"{scratch}/records", "shop_orders", spark.read.parquet(f"{scratch}/few"))
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Exchange hashpartitioning") < plan.index("BroadcastHashJoin") < plan.index("FileScan")
    assert [r.order_id for r in rows.collect()] == ["o7"]


def test_orders_are_merged_with_older_deliveries_once_and_only_if_there_are_any(spark, scratch, monkeypatch):
    plans, write = [], order_updates.write_months

    def noted(table, path, *more):
        plans.append((table._jdf.queryExecution().optimizedPlan().toString(), table.inputFiles()))
        return write(table, path, *more)

    monkeypatch.setattr(order_updates, "write_months", noted)
    customers = [(f"c{i}", f"u{i}", "x", "SP") for i in range(1, 4)]
    apply_delivery(spark, delivery(spark, orders=[order(1, 1, "created"), order(2, 1, "created")], customers=customers), scratch, 1)
    result = apply_delivery(spark, delivery(spark, orders=[order(1, 1, "shipped"), order(3, 1, "created")]), scratch, 2)
    assert {r.order_id: r.change for r in result.collect()} == {"o1": "changed", "o2": "same", "o3": "new"}
    (first, _), (_, files) = plans
    assert "Window" not in first
    assert files and not [name for name in files if "/records/shop_orders/" in name]


def test_the_first_delivery_reads_each_table_once_for_the_fact(spark, scratch, monkeypatch):
    files, write = [], order_updates.write_months

    def noted(table, path, *more):
        plan = table._jdf.queryExecution().optimizedPlan().toString()
        files.append((plan.count("Relation"), "LeftAnti" in plan))
        return write(table, path, *more)

    monkeypatch.setattr(order_updates, "write_months", noted)
    customers = [(f"c{i}", f"u{i}", "x", "SP") for i in range(1, 3)]
    apply_delivery(spark, delivery(spark, orders=[order(1, 1, "created"), order(2, 2, "created")], customers=customers), scratch, 1)
    result = apply_delivery(spark, delivery(spark, orders=[order(1, 1, "shipped")]), scratch, 2)
    assert {r.order_id: r.change for r in result.collect()} == {"o1": "changed", "o2": "same"}
    assert files[0] == (5, False) and files[1][1]


def test_purchase_months_are_noted_while_orders_are_written(spark, scratch):
    # Made-up orders: one comes twice, one has no purchase time and one has no id.
    rows = [order(1, 1, "created"), order(1, 1, "created"), order(2, 2, "created"),
            ("o3", "c3", "created", None, None, None, None, None), (None, *order(4, 4, "created")[1:])]
    months = order_updates._write_orders(spark.createDataFrame(rows, SCHEMAS["orders"]), f"{scratch}/orders")
    assert sorted(map(str, months)) == ["2024-01-01", "2024-02-01", "None"]
    assert spark.read.parquet(f"{scratch}/orders").count() == len(rows)
    none = order_updates._write_orders(spark.createDataFrame([], SCHEMAS["orders"]), f"{scratch}/none")
    assert none == []


def test_moved_customer_changes_their_orders(spark, scratch):
    first = delivery(spark, orders=[order(1, 1, "delivered"), order(2, 2, "delivered")],
                     customers=[("c1", "u1", "x", "SP"), ("c2", "u2", "x", "SP")])
    apply_delivery(spark, first, scratch, 1)
    result = apply_delivery(spark, delivery(spark, customers=[("c1", "u1", "y", "RJ")]), scratch, 2)
    assert {(r.order_id, r.customer_state, r.change) for r in result.collect()} == {
        ("o1", "RJ", "changed"), ("o2", "SP", "same")}


def test_column_profile(spark):
    table = spark.createDataFrame([("ab", 0.0), ("ab", -0.0), ("é", None), (None, 1.5)], "name string, v double")
    got = {(r.table_name, r.column_name): tuple(r)[2:] for r in column_profile({"t": table, "none": table.limit(0)}).collect()}
    assert got == {("t", "name"): (4, 3, 2, 5), ("t", "v"): (4, 3, 2, None),
                   ("none", "name"): (0, 0, 0, 0), ("none", "v"): (0, 0, 0, None)}
