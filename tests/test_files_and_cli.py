"""Monthly trip files with differing layouts, and the command line."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from martsmith.plans import cli, commerce_jobs, commerce_queries, mobility_jobs
from martsmith.sinks.tables import latest_version
from martsmith.sources.shop import SHOP_TABLES, ShopTables
from martsmith.sources.trips import TRIP_COLUMNS, conform_trips, conform_zones, list_trip_files, read_trip_files
from tests.compare import same_rows


def test_monthly_files_with_different_types_load_together(spark, sf001, scratch):
    raw = spark.read.parquet(f"{sf001}/taxi_trips.parquet").drop("source_file")
    landing = f"{scratch}/tlc"
    # Made-up layouts: January keeps the original types, February stores the
    # codes as doubles under lower-case names, March lacks the airport fee.
    jan = raw.limit(300)
    feb = raw.limit(200).select(*[F.col(c).cast("double").alias(c.lower())
                                  if c in ("VendorID", "PULocationID", "payment_type") else F.col(c)
                                  for c in raw.columns])
    mar = raw.limit(100).drop("Airport_fee")
    for month, frame in (("01", jan), ("02", feb), ("03", mar)):
        frame.coalesce(1).write.parquet(f"{landing}/yellow_tripdata_2025-{month}.parquet")
    files = list_trip_files(spark, landing)
    assert [os.path.basename(f) for f in files] == [
        f"yellow_tripdata_2025-0{m}.parquet" for m in (1, 2, 3)]
    trips = read_trip_files(spark, files)
    assert tuple(trips.columns) == TRIP_COLUMNS
    counts = {r[0]: r[1] for r in trips.groupBy("source_file").count().collect()}
    assert counts == {"yellow_tripdata_2025-01.parquet": 300, "yellow_tripdata_2025-02.parquet": 200,
                      "yellow_tripdata_2025-03.parquet": 100}
    march = trips.filter(F.col("source_file").endswith("03.parquet"))
    assert march.filter(F.col("airport_fee").isNotNull()).count() == 0
    assert trips.filter(F.col("source_file").endswith("02.parquet")
                        & F.col("vendorid").isNull()).count() == 0


def test_strict_load_without_files_fails(spark, scratch):
    os.makedirs(f"{scratch}/empty")
    with pytest.raises(mobility_jobs.NoInputError):
        mobility_jobs.load_files(spark, f"{scratch}/empty", f"{scratch}/out",
                                 f"{scratch}/empty/taxi_zone_lookup.csv", strict=True)


def test_cli_exit_codes(spark, data_root, scratch):
    sf = os.path.join(data_root, "sf0.001")
    assert cli.main(["commerce-refresh", "--source", sf, "--warehouse", f"{scratch}/shop"]) == 0
    # No route reaches 200 trips in the smallest tables, so validation fails.
    assert cli.main(["mobility-refresh", "--source", sf, "--warehouse", f"{scratch}/mob"]) == 1
    assert cli.main(["mobility-add-months", "--source", f"{scratch}/nothing", "--target",
                     f"{scratch}/trips", "--year", "2025", "--months", "13"]) == 2


def test_refresh_from_csv_exports_and_single_steps(spark, data_root, scratch):
    source, warehouse = f"{scratch}/exports", f"{scratch}/warehouse"
    tables = os.path.join(data_root, "sf0.01")
    for name in SHOP_TABLES:
        table = spark.read.parquet(f"{tables}/{name}.parquet")
        if name in ("shop_orders", "order_items"):
            table.coalesce(1).write.option("header", True).option("escape", '"').option(
                "timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").csv(f"{source}/{name}.csv")
        else:
            table.write.parquet(f"{source}/{name}.parquet")
    files = ["--files", "shop_orders=shop_orders.csv", "order_items=order_items.csv"]
    assert cli.main(["commerce-refresh", "--source", source, "--warehouse", warehouse, *files]) == 0
    stored = commerce_jobs.read_order_fact(spark, f"{latest_version(spark, f'{warehouse}/analytics')}/fact_order")
    ok, why = same_rows([tuple(r) for r in stored.collect()],
                        [tuple(r) for r in commerce_queries.order_fact(spark, tables).collect()])
    assert ok, why
    assert cli.main(["commerce-materialize", "--warehouse", warehouse]) == 0
    assert cli.main(["commerce-validate", "--warehouse", warehouse]) == 0
    marts = latest_version(spark, f"{warehouse}/analytics")
    stored.limit(0).write.mode("overwrite").parquet(f"{marts}/monthly_revenue_orders")
    assert cli.main(["commerce-validate", "--warehouse", warehouse]) == 1
    assert cli.main(["commerce-validate", "--warehouse", f"{scratch}/nothing"]) in (1, 2)


def test_failed_refresh_leaves_the_last_tables_in_use(spark, data_root, scratch):
    sf, bad, warehouse = os.path.join(data_root, "sf0.001"), f"{scratch}/bad", f"{scratch}/warehouse"
    assert cli.main(["commerce-refresh", "--source", sf, "--warehouse", warehouse]) == 0
    before = latest_version(spark, f"{warehouse}/analytics")
    for name in SHOP_TABLES:  # made up for the test: every order twice
        table = spark.read.parquet(f"{sf}/{name}.parquet")
        (table.union(table) if name == "shop_orders" else table).write.parquet(f"{bad}/{name}.parquet")
    assert cli.main(["commerce-refresh", "--source", bad, "--warehouse", warehouse]) == 2
    assert latest_version(spark, f"{warehouse}/analytics") == before
    fact = commerce_jobs.read_order_fact(spark, f"{before}/fact_order")
    assert fact.count() == commerce_queries.order_fact(spark, sf).count()


def test_failed_mobility_refresh_leaves_the_last_trips_in_use(spark, data_root, scratch):
    sf, landing, warehouse = os.path.join(data_root, "sf0.001"), f"{scratch}/landing", f"{scratch}/warehouse"
    raw, zones = (spark.read.parquet(f"{sf}/{name}.parquet") for name in ("taxi_trips", "taxi_zones"))
    mobility_jobs.refresh(spark, raw, zones, warehouse)
    before = mobility_jobs.stored_trips(spark, warehouse)
    # Made up for the test: the load stops at a fare in the middle of writing.
    broken = raw.withColumn("fare_amount", F.when(F.col("fare_amount") < 5, F.raise_error(F.lit("bad fare")).cast("double"))
                            .otherwise(F.col("fare_amount")))
    with pytest.raises(Exception, match="bad fare"):
        mobility_jobs.refresh(spark, broken, zones, warehouse)
    assert mobility_jobs.stored_trips(spark, warehouse) == before
    assert mobility_jobs.read_trips(spark, before).count() == raw.count()
    raw.drop("source_file").limit(50).coalesce(1).write.parquet(f"{landing}/yellow_tripdata_2031-01.parquet")
    assert cli.main(["mobility-add-months", "--source", landing, "--warehouse", warehouse, "--year", "2031",
                     "--months", "1"]) == 0
    assert mobility_jobs.read_trips(spark, before).count() == raw.count() + 50


def test_stored_tables_are_views(spark, data_root, scratch):
    sf = os.path.join(data_root, "sf0.001")
    shop = {r.table_name: r.rows for r in commerce_jobs.materialize(
        spark, ShopTables.from_dir(spark, sf), f"{scratch}/shop").collect()}
    trips = {r.table_name: r.rows for r in mobility_jobs.materialize(
        spark, conform_trips(spark.read.parquet(f"{sf}/taxi_trips.parquet")),
        conform_zones(spark.read.parquet(f"{sf}/taxi_zones.parquet")), f"{scratch}/trips").collect()}
    for prefix, tables in (("commerce_", shop), ("mobility_", trips)):
        for name, rows in tables.items():
            assert spark.sql(f"SELECT count(*) FROM {prefix}{name}").first()[0] == rows
    delivered = spark.sql("SELECT count(*) FROM commerce_fact_order WHERE order_status = 'delivered'").first()[0]
    assert delivered == spark.sql("SELECT sum(orders) FROM commerce_monthly_revenue_orders").first()[0] > 0
    assert trips["fact_trip"] == spark.sql("SELECT sum(trips) FROM mobility_hourly_demand").first()[0]
