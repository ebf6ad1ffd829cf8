"""Keep the stored order fact up to date from deliveries of new and changed shop records.

Deliveries are stored side by side, one folder each, and never changed.  The
latest delivery that holds a key replaces all older rows of that key.  Only the
orders that a delivery can change are computed again: their ids are stored
first, so that Spark knows how few they are and filters all other records by
them before it shuffles anything.  Their current rows are stored too, as several
steps read them.  A delivery without others beside it is used as it is.  Purchase
months are noted while orders are written, so no step reads orders for them.

Purchase months with such orders are written anew.  Their rows as they were are
stored before that, so a run that stops midway and is started again gives the
same fact and reports the same changes.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from martsmith.functions import month_start
from martsmith.operators import commerce
from martsmith.operators.commerce import ORDER_FACT_COLUMNS
from martsmith.plans.commerce_jobs import read_order_fact
from martsmith.session import path_exists
from martsmith.sinks.tables import latest_version, mark_complete, new_version, partition_values, write_months, write_table
from martsmith.sources.shop import ShopTables

RECORD_KEYS = {
    "shop_orders": ("order_id",),
    "shop_customers": ("customer_id",),
    "order_items": ("order_id", "order_item_id"),
    "order_payments": ("order_id", "payment_sequential"),
    "order_reviews": ("order_id", "review_id"),
}


def current_records(spark: SparkSession, records_dir: str, name: str, ids: DataFrame | None = None) -> DataFrame:
    """The rows of a table after all stored deliveries; copies within one delivery are kept.

    ``ids`` has one column of a key and leaves out all rows with other values of it.
    """
    newest = F.max("delivery").over(Window.partitionBy(*RECORD_KEYS[name]))
    rows = spark.read.parquet(f"{records_dir}/{name}")
    if ids is not None:
        rows = rows.join(ids, ids.columns[0], "left_semi")
    return rows.withColumn("_newest", newest).filter("delivery = _newest").drop("delivery", "_newest")


def _stored_ids(ids: DataFrame, folder: str) -> DataFrame:
    """Distinct ids, read back from a table: its size tells Spark whether to send them to all tasks."""
    write_table(ids.distinct(), folder)
    return ids.sparkSession.read.parquet(folder)


def _write_orders(orders: DataFrame, folder: str) -> list[date | None]:
    """Store order records; returns the purchase months of those with an id, noted while writing."""
    seen, month = Observation(), F.struct(month_start("order_purchase_timestamp").alias("month"))
    noted = orders.observe(seen, F.collect_set(F.when(F.col("order_id").isNotNull(), month)).alias("months"))
    write_table(noted, folder)
    return [row["month"] for row in seen.get["months"]]


def _orders_of(spark: SparkSession, records_dir: str, delivered: dict[str, DataFrame], run: str) -> DataFrame:
    """Ids of all orders that a delivery may change."""
    moved = _stored_ids(delivered["shop_customers"].select("customer_id"), f"{run}/customers")
    ids = [rows.select("order_id") for name, rows in delivered.items() if name != "shop_customers"]
    ids.append(spark.read.parquet(f"{records_dir}/shop_orders").join(moved, "customer_id", "left_semi").select("order_id"))
    return _stored_ids(reduce(DataFrame.union, ids), f"{run}/orders")


def _changed_records(spark: SparkSession, records_dir: str, delivered: dict[str, DataFrame],
                     run: str) -> tuple[dict[str, DataFrame], DataFrame, list[date | None]]:
    """Current records of all orders that a delivery may change, and the ids and purchase months of these orders."""
    ids = _orders_of(spark, records_dir, delivered, run)
    months = _write_orders(current_records(spark, records_dir, "shop_orders", ids), f"{run}/current")
    orders = spark.read.schema(delivered["shop_orders"].schema).parquet(f"{run}/current")
    children = {n: current_records(spark, records_dir, n, ids) for n in ("order_items", "order_payments", "order_reviews")}
    customers = current_records(spark, records_dir, "shop_customers", orders.select("customer_id"))
    return {"shop_orders": orders, "shop_customers": customers, **children}, ids, months


def _before(spark: SparkSession, fact_dir: str, fact: DataFrame, months: list, root: str) -> str:
    """A folder with the fact's rows of some months as they were before a delivery was first applied.

    If the run before this one stopped, its folder is used: the fact may hold some of its changes.
    """
    try:
        last = latest_version(spark, root)
        if not path_exists(spark, f"{last}/applied"):
            return last
    except FileNotFoundError:
        pass
    folder = new_version(root)
    rows = read_order_fact(spark, fact_dir, months=months) if path_exists(spark, fact_dir) else fact.filter("false")
    write_table(rows, f"{folder}/rows")
    mark_complete(spark, folder)
    return folder


def apply_delivery(spark: SparkSession, records: ShopTables, root: str, delivery: int) -> DataFrame:
    """Store a delivery under ``root`` and bring ``<root>/fact_order`` up to date.

    ``delivery`` numbers deliveries in the order in which they count; the
    first one builds the fact.  An order's purchase time must not change.
    Returns the whole fact with ``change``: ``new``, ``changed`` or ``same``
    as compared with the fact before this delivery, or before this call if the
    delivery had been applied in full.
    """
    fact_dir, records_dir = f"{root}/fact_order", f"{root}/records"
    tables, delivered = records.by_name(RECORD_KEYS), {}
    for name, rows in tables.items():
        folder = f"{records_dir}/{name}/delivery={delivery}"
        if name == "shop_orders":
            months = _write_orders(rows, folder)
        else:
            write_table(rows, folder)
        delivered[name] = spark.read.schema(rows.schema).parquet(folder)

    if partition_values(spark, f"{records_dir}/shop_orders", "delivery") == {str(delivery)}:
        orders = delivered["shop_orders"].filter("order_id IS NOT NULL")
        current, ids = {**delivered, "shop_orders": orders}, orders.select("order_id")
    else:
        current, ids, months = _changed_records(spark, records_dir, delivered, new_version(f"{root}/ids"))
    changed = commerce.order_fact(*(current[name] for name in RECORD_KEYS))

    folder = _before(spark, fact_dir, changed, months, f"{root}/before/{delivery}")
    before = spark.read.parquet(f"{folder}/rows")
    fact = changed
    if before.select("order_id").head(1):  # else there is nothing to keep, and no need to shuffle ids for it
        fact = before.join(ids, "order_id", "left_anti").select(*ORDER_FACT_COLUMNS).union(changed)
    laid = (fact.withColumn("purchase_month", month_start("purchase_ts"))
            .hint("rebalance", "purchase_month", "customer_state")
            .sortWithinPartitions("purchase_month", "customer_state", "customer_unique_id"))
    write_months(laid, fact_dir, "purchase_month")
    mark_complete(spark, f"{folder}/applied")

    old = before.select("order_id", F.struct(*ORDER_FACT_COLUMNS).alias("_old"))
    change = (F.when(F.col("_old").isNull(), "new")
              .when(F.struct(*ORDER_FACT_COLUMNS).eqNullSafe(F.col("_old")), "same").otherwise("changed"))
    again = read_order_fact(spark, fact_dir, months=months).join(old, "order_id", "left")
    rest = read_order_fact(spark, fact_dir, months=months, others=True)
    return (again.select(*ORDER_FACT_COLUMNS, change.alias("change"))
            .union(rest.withColumn("change", F.lit("same"))))
