"""End-to-end commerce jobs: load raw exports, store the order fact and the
marts, check keys, validate and report.

The order of work follows what makes a rerun cheap and safe: the order fact
is written once, its key is checked on the stored copy, and every mart is
derived from that stored copy rather than recomputing the joins (which would
also cut a long lineage, so a lost executor only replays one short stage).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from martsmith.functions import month_start
from martsmith.operators import audit, commerce, quality
from martsmith.operators.commerce import ORDER_FACT_COLUMNS
from martsmith.session import new_run_dir, path_exists
from martsmith.sinks.tables import (latest_version, mark_complete, new_version, read_key, read_table, write_clustered,
                                    write_keyed, write_table, write_tables)
from martsmith.sources.csv import read_csv_table
from martsmith.sources.shop import SHOP_TABLES, ShopTables, normalize_names
from martsmith.sources.shop import read_table as read_raw

LOAD_REPORT_SCHEMA = StructType([
    StructField("table_name", StringType()),
    StructField("rows", LongType()),
    StructField("status", StringType()),
])
COUNT_SCHEMA = StructType([
    StructField("table_name", StringType()),
    StructField("rows", LongType()),
])

# Stored analytics tables, in the order they are written.
COMMERCE_TABLES = (
    "fact_order", "bridge_order_category", "kpi_snapshot_12m", "monthly_revenue_orders",
    "customer_repeat_rate", "new_vs_returning_monthly", "sla_state", "top_categories",
    "payment_mix", "failed_order_trend", "cohort_retention_0_6",
)


class MissingInputError(FileNotFoundError):
    """Strict loading found inputs missing (raised after the others loaded)."""


class KeyViolationError(RuntimeError):
    """The stored order fact has a NULL or repeated order_id."""


def load_raw(spark: SparkSession, source_dir: str, target_dir: str,
             manifest: Sequence[str] | Mapping[str, str] = SHOP_TABLES, strict: bool = False,
             fmt: str = "parquet", schemas: Mapping[str, StructType] | None = None) -> DataFrame:
    """Copy each raw table into ``<target_dir>/<name>`` with normalized names.

    ``manifest`` lists table names (read from ``<name>.<fmt>``) or maps each
    table name to its file name (for example ``{"shop_orders":
    "orders_dataset.csv"}``); CSV files are read with a header and quoted
    line breaks kept, and their columns get the types in ``schemas`` or, for
    tables without one, those that fit all values.  Every row is copied; nothing is filtered or
    de-duplicated.  A missing input is reported as ``missing`` and fails the
    run only when ``strict``, after the other tables are loaded.  An
    unreadable input or a missing source folder raises at once.
    """
    if not path_exists(spark, source_dir):
        raise MissingInputError(f"there is no folder {source_dir}")
    files = dict(manifest) if isinstance(manifest, Mapping) else {
        name: f"{name}.{fmt}" for name in manifest}
    report = []
    for name, file_name in files.items():
        source = f"{source_dir.rstrip('/')}/{file_name}"
        if not path_exists(spark, source):
            report.append((name, None, "missing"))
            continue
        raw = (read_csv_table(spark, source, (schemas or {}).get(name)) if file_name.endswith(".csv")
               else normalize_names(spark.read.parquet(source)))
        rows = write_table(raw, f"{target_dir}/{name}")
        report.append((name, rows, "loaded"))
    missing = [name for name, _, status in report if status == "missing"]
    if strict and missing:
        raise MissingInputError(f"missing inputs: {missing}")
    return spark.createDataFrame(report, LOAD_REPORT_SCHEMA)


def write_order_fact(fact: DataFrame, path: str) -> int:
    """Store the order fact grouped by purchase month, sorted by state and
    customer within each file, for the dashboard's lookups; a Bloom filter
    tells which row groups can hold a customer."""
    laid = fact.withColumn("purchase_month", month_start("purchase_ts"))
    return write_clustered(laid, path, "purchase_month", ["customer_state", "customer_unique_id"],
                           lookup_col="customer_unique_id")


def read_order_fact(spark: SparkSession, path: str, start: str | None = None, end: str | None = None,
                    months: Sequence[date] | None = None, others: bool = False) -> DataFrame:
    """The stored order fact, optionally only purchases in ``[start, end)``.

    The date range is also applied to the purchase-month folders, so only
    the months that can hold matching orders are read.  ``months`` reads the
    folders of the months that start on these days, or with ``others`` all
    but those.
    """
    df = spark.read.parquet(path)
    if months is not None:
        chosen = F.col("purchase_month").isin(list(months))
        df = df.filter(~chosen if others else chosen)
    if start is not None:
        df = df.filter((F.col("purchase_month") >= month_start(F.to_timestamp_ntz(F.lit(start))))
                       & (F.col("purchase_ts") >= F.to_timestamp_ntz(F.lit(start))))
    if end is not None:
        df = df.filter((F.col("purchase_month") <= month_start(F.to_timestamp_ntz(F.lit(end))))
                       & (F.col("purchase_ts") < F.to_timestamp_ntz(F.lit(end))))
    return df.select(*ORDER_FACT_COLUMNS)


def fact_key_violations(fact: DataFrame) -> DataFrame:
    return quality.key_violations([("fact_order", fact, "order_id")])


def marts_from_fact(fact: DataFrame, bridge: DataFrame, shop: ShopTables) -> dict[str, DataFrame]:
    """The ten commerce marts, keyed by their stored table names."""
    return {
        "kpi_snapshot_12m": commerce.kpi_snapshot_12m(fact),
        "monthly_revenue_orders": commerce.monthly_revenue_orders(fact),
        "customer_repeat_rate": commerce.customer_repeat_rate(fact),
        "new_vs_returning_monthly": commerce.new_vs_returning_monthly(fact),
        "sla_state": commerce.sla_state(fact),
        "top_categories": commerce.top_categories(fact, bridge),
        "payment_mix": commerce.payment_mix(shop.payments, shop.orders),
        "failed_order_trend": commerce.failed_order_trend(fact),
        "cohort_retention_0_6": commerce.cohort_retention(fact),
    }


def materialize(spark: SparkSession, shop: ShopTables, target_dir: str,
                register_prefix: str | None = "commerce_") -> DataFrame:
    """Rebuild the eleven commerce tables under ``target_dir``.

    The fact is written first and its key checked (``KeyViolationError`` on
    a NULL or repeated ``order_id``); the marts are read from the stored
    fact.  Each mart is small (bounded by months, states, categories or
    payment types) and is written as one sorted file.  Returns
    (table_name, rows).
    """
    root = target_dir.rstrip("/")
    counts = {}
    fact = commerce.order_fact(shop.orders, shop.customers, shop.items, shop.payments,
                               shop.reviews)
    counts["fact_order"] = write_order_fact(fact, f"{root}/fact_order")
    stored_fact = read_order_fact(spark, f"{root}/fact_order")
    bad = write_table(fact_key_violations(stored_fact), f"{root}/fact_order_key_violations")
    if bad:
        raise KeyViolationError(f"order_id is not a key of fact_order: {bad} values are null or repeated, "
                                f"all listed in {root}/fact_order_key_violations")
    bridge = commerce.order_category_bridge(shop.items, shop.products, shop.categories)
    counts["bridge_order_category"] = write_table(
        bridge.repartitionByRange("category", "order_id").sortWithinPartitions("category",
                                                                              "order_id"),
        f"{root}/bridge_order_category")
    stored_bridge = read_table(spark, f"{root}/bridge_order_category")
    counts.update(write_tables(marts_from_fact(stored_fact, stored_bridge, shop), root))
    if register_prefix is not None:
        register_views(spark, root, register_prefix)
    return spark.createDataFrame([(name, counts[name]) for name in COMMERCE_TABLES], COUNT_SCHEMA)


def register_views(spark: SparkSession, root: str, prefix: str = "commerce_") -> None:
    """Expose every stored commerce table as a temporary view for ad hoc SQL."""
    for name in COMMERCE_TABLES:
        read_table(spark, f"{root}/{name}").createOrReplaceTempView(f"{prefix}{name}")


def stored_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the four main stored commerce tables."""
    names = ("fact_order", "bridge_order_category", "monthly_revenue_orders",
             "cohort_retention_0_6")
    return quality.row_counts({f"analytics.{name}": read_table(spark, f"{root}/{name}")
                               for name in names})


def validation_checks(raw: ShopTables, fact: DataFrame, kpi: DataFrame, monthly: DataFrame,
                      cohorts: DataFrame) -> dict:
    return {
        "shop_orders": lambda: raw.orders,
        "shop_customers": lambda: raw.customers,
        "order_items": lambda: raw.items,
        "order_payments": lambda: raw.payments,
        "order_fact": lambda: fact,
        "commerce_kpi_12m": lambda: kpi,
        "monthly_revenue_orders": lambda: monthly,
        "cohort_retention": lambda: cohorts,
    }


def validate_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoke validation computed straight from the raw tables."""
    def guarded(name):
        return lambda: read_raw(spark, data_dir, name)

    checks = {name: guarded(name) for name in SHOP_TABLES[:4]}

    def fact():
        shop = ShopTables.from_dir(spark, data_dir)
        return commerce.order_fact(shop.orders, shop.customers, shop.items, shop.payments,
                                   shop.reviews)

    checks["order_fact"] = fact
    checks["commerce_kpi_12m"] = lambda: commerce.kpi_snapshot_12m(fact())
    checks["monthly_revenue_orders"] = lambda: commerce.monthly_revenue_orders(fact())
    checks["cohort_retention"] = lambda: commerce.cohort_retention(fact())
    return quality.validate(spark, checks)


def refresh(spark: SparkSession, source_dir: str, warehouse_dir: str, strict: bool = False,
            manifest: Sequence[str] | Mapping[str, str] = SHOP_TABLES) -> tuple[DataFrame, bool]:
    """The full commerce run: load, store the fact and marts, validate.

    Returns the validation report and whether every check passed.  Raises
    when a strict input is missing or the fact's key check fails; the tables
    of the last successful run then stay in use.
    """
    root = warehouse_dir.rstrip("/")
    raw = new_version(f"{root}/raw")
    load_raw(spark, source_dir, raw, manifest, strict=strict)
    mark_complete(spark, raw)
    materialize_stored(spark, root)
    return validate_stored(spark, root)


def materialize_stored(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Rebuild the fact and the marts from the raw tables that a refresh stored."""
    root = warehouse_dir.rstrip("/")
    version = new_version(f"{root}/analytics")
    report = materialize(spark, _stored_shop(spark, latest_version(spark, f"{root}/raw")), version)
    mark_complete(spark, version)
    return report


def validate_stored(spark: SparkSession, warehouse_dir: str) -> tuple[DataFrame, bool]:
    """Validate what a refresh stored: the report, and whether every check passed."""
    root = warehouse_dir.rstrip("/")
    stored_raw = _stored_shop(spark, latest_version(spark, f"{root}/raw"))
    a = latest_version(spark, f"{root}/analytics")
    checks = validation_checks(stored_raw, read_order_fact(spark, f"{a}/fact_order"),
                               read_table(spark, f"{a}/kpi_snapshot_12m"),
                               read_table(spark, f"{a}/monthly_revenue_orders"),
                               read_table(spark, f"{a}/cohort_retention_0_6"))
    report = quality.validate(spark, checks)
    return report, quality.all_passed(report)


def _stored_shop(spark: SparkSession, raw_root: str) -> ShopTables:
    def read(name: str) -> DataFrame:
        return normalize_names(spark.read.parquet(f"{raw_root}/{name}"))

    return ShopTables(loader=read)


def audit_raw(shop: ShopTables, quarantine_dir: str) -> DataFrame:
    """Copy unsound raw records to a quarantine table, by the rule they break, and report them per order.

    The raw tables stay as they are, and findings do not fail the run.
    """
    unsound = audit.unsound_records(shop)
    write_table(unsound, quarantine_dir, partition_by=["rule"])
    return audit.audit_report(unsound.sparkSession.read.schema(unsound.schema).parquet(quarantine_dir))


# ------------------------------------------------------------------ queries

def commerce_load_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every raw shop table into a fresh run folder and report rows."""
    return load_raw(spark, data_dir, new_run_dir(spark, "commerce-raw"))


def commerce_materialize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the eleven commerce tables in a fresh run folder."""
    return materialize(spark, ShopTables.from_dir(spark, data_dir),
                       new_run_dir(spark, "commerce-analytics"))


def commerce_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize into a fresh run folder, then count the main stored tables."""
    root = new_run_dir(spark, "commerce-analytics")
    materialize(spark, ShopTables.from_dir(spark, data_dir), root, register_prefix=None)
    return stored_row_counts(spark, root)


def commerce_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_sources(spark, data_dir)


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL or repeated ids in the order fact and the raw shop tables."""
    shop = ShopTables.from_dir(spark, data_dir)
    fact = commerce.order_fact(shop.orders, shop.customers, shop.items, shop.payments,
                               shop.reviews)
    return quality.key_violations([
        ("fact_order", fact, "order_id"),
        ("shop_orders", shop.orders, "order_id"),
        ("shop_customers", shop.customers, "customer_id"),
        ("shop_products", shop.products, "product_id"),
        ("order_reviews", shop.reviews, "review_id"),
    ])


def order_fact_layout_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the order fact with the lookup layout and read it back."""
    shop = ShopTables.from_dir(spark, data_dir)
    path = f"{new_run_dir(spark, 'order-fact')}/fact_order"
    write_order_fact(commerce.order_fact(shop.orders, shop.customers, shop.items,
                                         shop.payments, shop.reviews), path)
    return read_order_fact(spark, path)


def write_customer_orders(fact: DataFrame, path: str) -> int:
    """Store the order fact laid out to look up one customer's orders."""
    return write_keyed(fact, path, "customer_unique_id")


def customer_orders(spark: SparkSession, path: str, customer: str) -> DataFrame:
    """All orders of exactly this ``customer_unique_id``, from a table written by ``write_customer_orders``."""
    return read_key(spark, path, "customer_unique_id", customer).select(*commerce.ORDER_FACT_COLUMNS)


def customer_order_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the order fact by customer, and look up the one with most orders (of these, the first by name)."""
    shop, root = ShopTables.from_dir(spark, data_dir), new_run_dir(spark, "customer-orders")
    write_order_fact(commerce.order_fact(shop.orders, shop.customers, shop.items, shop.payments, shop.reviews),
                     f"{root}/fact_order")
    fact = read_order_fact(spark, f"{root}/fact_order")
    write_customer_orders(fact, f"{root}/by_customer")
    most = fact.groupBy("customer_unique_id").count().orderBy(F.desc("count"), "customer_unique_id").first()
    return customer_orders(spark, f"{root}/by_customer", most[0]) if most else fact


def commerce_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full commerce run into a fresh warehouse folder; its validation rows."""
    report, _ = refresh(spark, data_dir, new_run_dir(spark, "commerce-warehouse"))
    return report


def shop_data_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set unsound raw shop records aside in a fresh run folder; which rules they break."""
    return audit_raw(ShopTables.from_dir(spark, data_dir), f"{new_run_dir(spark, 'shop-audit')}/quarantine")
