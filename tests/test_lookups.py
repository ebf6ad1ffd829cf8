"""Searches for one key read only the parts of a table that can hold it."""

from __future__ import annotations

from pyspark.sql import functions as F

from martsmith.plans.commerce_jobs import read_order_fact, write_order_fact
from martsmith.plans.commerce_queries import order_fact
from martsmith.sinks.tables import read_key, write_keyed


def scanned(df) -> dict[str, int]:
    """Files and rows that the scan of a collected result read."""
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return {name: scan.metrics().apply(name).value() for name in ("numFiles", "numOutputRows")}


def test_keys_are_found_in_their_folder(spark, scratch):
    # Made-up keys: "hot" has a third of all rows.
    rows = spark.range(6000).select(
        F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 500 == 1, F.lit(None)).otherwise(
            F.concat(F.lit("K"), (F.col("id") % 700).cast("string"))).alias("key"), "id")
    assert write_keyed(rows, f"{scratch}/t", "key", rows_per_folder=300) == 6000
    keys = {r.key: r["count"] for r in rows.groupBy("key").count().collect()}
    for key in ("hot", "K1", "K699", "k1", "K1 ", "", "none"):
        found = read_key(spark, f"{scratch}/t", "key", key)
        assert found.columns == ["key", "id"]
        assert [r.key for r in found.collect()] == [key] * keys.get(key, 0)
        assert scanned(found)["numFiles"] <= 2
        assert scanned(found)["numOutputRows"] <= keys.get(key, 0) + 1000


def test_row_groups_without_the_customer_are_skipped(spark, sf001, scratch):
    write_order_fact(order_fact(spark, sf001), f"{scratch}/fact")
    fact = read_order_fact(spark, f"{scratch}/fact")
    customer, orders = fact.groupBy("customer_unique_id").agg(F.collect_list("order_id")).orderBy("customer_unique_id").first()
    found = fact.filter(F.col("customer_unique_id") == customer)
    assert sorted(r.order_id for r in found.collect()) == sorted(orders)
    assert scanned(found)["numOutputRows"] < fact.count() / 3
