"""Loading, storing, adding months, validating and exporting."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from martsmith.operators import mobility, quality
from martsmith.plans import commerce_jobs, mobility_jobs, mobility_queries
from martsmith.sinks.export import export_csv
from martsmith.sinks.tables import complete_folders, read_table, write_table
from martsmith.sources.shop import SHOP_TABLES
from tests.compare import plan_text, same_rows


def test_load_raw_reports_missing_and_strict(spark, sf001, scratch):
    manifest = ("shop_orders", "no_such_table", "category_names")
    report = {r["table_name"]: (r["rows"], r["status"]) for r in commerce_jobs.load_raw(
        spark, sf001, f"{scratch}/raw", manifest).collect()}
    assert report["no_such_table"] == (None, "missing")
    assert report["shop_orders"] == (spark.read.parquet(f"{sf001}/shop_orders.parquet").count(),
                                     "loaded")
    with pytest.raises(commerce_jobs.MissingInputError):
        commerce_jobs.load_raw(spark, sf001, f"{scratch}/strict", manifest, strict=True)
    # The others were loaded before the strict failure.
    assert spark.read.parquet(f"{scratch}/strict/category_names").count() == 60


def test_load_raw_twice_is_the_same(spark, sf001, scratch):
    first = sorted(tuple(r) for r in commerce_jobs.load_raw(spark, sf001, scratch).collect())
    second = sorted(tuple(r) for r in commerce_jobs.load_raw(spark, sf001, scratch).collect())
    assert first == second and len(first) == len(SHOP_TABLES)


def test_add_months_equals_full_load(spark, sf001, scratch):
    raw = spark.read.parquet(f"{sf001}/taxi_trips.parquet")
    target = f"{scratch}/trips"
    with pytest.raises(ValueError):
        mobility_jobs.add_months(spark, raw, target, 2025, [13])
    assert not os.path.exists(target)
    assert mobility_jobs.add_months(spark, raw, target, 2025, [1]) == ["2025-01"]
    assert mobility_jobs.add_months(spark, raw, target, 2025, [1, 2]) == ["2025-02"]
    assert mobility_jobs.add_months(spark, raw, target, 2025, [3]) == ["2025-03"]
    assert mobility_jobs.add_months(spark, raw, target, 2025, [2]) == []
    assert mobility_jobs.add_months(spark, raw, target, 2025, [2], replace=True) == ["2025-02"]
    assert {month for month, _ in complete_folders(spark, target, "source_month", "arrival")} == {
        "yellow_2025-01", "yellow_2025-02", "yellow_2025-03"}
    stored = [tuple(r) for r in mobility_jobs.read_trips(spark, target).collect()]
    full = [tuple(r) for r in mobility_queries.trip_conform(spark, sf001).collect()]
    ok, why = same_rows(stored, full)
    assert ok, why


def test_add_month_files_reads_only_chosen_files(spark, sf001, scratch):
    raw = spark.read.parquet(f"{sf001}/taxi_trips.parquet")
    landing = f"{scratch}/landing"
    for name in ("yellow_tripdata_2025-01.parquet", "yellow_tripdata_2025-02.parquet"):
        (raw.filter(F.col("source_file") == name).drop("source_file")
         .coalesce(1).write.parquet(f"{landing}/{name}"))
    target = f"{scratch}/trips"
    assert mobility_jobs.add_month_files(spark, landing, target, 2025, [2]) == ["2025-02"]
    got = mobility_jobs.read_trips(spark, target)
    assert got.select("source_file").distinct().collect()[0][0] == "yellow_tripdata_2025-02.parquet"
    assert got.count() == raw.filter(F.col("source_file").endswith("02.parquet")).count()


def test_validation_reports_every_failure(spark):
    def broken():
        return spark.read.parquet("/nonexistent/table")

    report = quality.validate(spark, {
        "fine": lambda: spark.range(3), "empty": lambda: spark.range(0), "broken": broken})
    rows = {r["name"]: r for r in report.collect()}
    assert rows["fine"]["passed"] and rows["fine"]["rows"] == 3
    assert not rows["empty"]["passed"] and rows["empty"]["rows"] == 0
    assert not rows["broken"]["passed"] and rows["broken"]["rows"] is None
    assert rows["broken"]["error"]
    assert not quality.all_passed(report)


def test_key_violations_include_null_keys(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,), ("b",)], "k string")
    got = sorted((tuple(r) for r in quality.key_violations([("t", df, "k")]).collect()),
                 key=lambda r: (r[1] is not None, r[1] or ""))
    assert got == [("t", None, 1), ("t", "a", 2)]


def test_materialize_rejects_repeated_order_ids(spark, sf001, scratch):
    shop = commerce_jobs.ShopTables.from_dir(spark, sf001)
    doubled = shop.replace(orders=shop.orders.unionByName(shop.orders))
    with pytest.raises(commerce_jobs.KeyViolationError):
        commerce_jobs.materialize(spark, doubled, scratch, register_prefix=None)


def test_export_csv_is_spreadsheet_friendly(spark, scratch):
    mart = spark.createDataFrame([
        ("a \"quoted\" name", 10449702.42, None), ("", 0.5, "x")], "name string, v double, z string")
    written = export_csv({"mart": mart}, scratch, {"mart": ["v"]})
    assert written[0][2] == 2
    files = glob.glob(f"{scratch}/mart/*.csv")
    assert len(files) == 1
    text = open(files[0], encoding="utf-8").read().splitlines()
    assert text[0] == "name,v,z"
    assert text[1] == '"",0.5,x'
    assert text[2] == '"a ""quoted"" name",10449702.42,'


def test_stored_trip_fact_prunes_date_folders(spark, sf001, scratch):
    path = f"{scratch}/fact_trip"
    mobility_jobs.write_trip_fact(mobility_queries.trip_fact(spark, sf001), path)
    sliced = mobility_jobs.read_trip_fact(spark, path).filter(
        (F.col("trip_date") >= "2025-02-01") & (F.col("trip_date") < "2025-02-08"))
    assert "PartitionFilters: [isnotnull(trip_date" in plan_text(sliced)
    assert sliced.count() == mobility_queries.trip_fact(spark, sf001).filter(
        (F.col("trip_date") >= "2025-02-01") & (F.col("trip_date") < "2025-02-08")).count()


def odd_trips(spark):
    """Made-up trips: 200 alike, others without a fare, known zone or payment code, and one that ends before it starts."""
    day = "2025-01-05 "
    rows = ([(day + "10:00:00", day + "10:12:30", 1.5, 1, 2, 1, 10.0, 2.0, 13.37)] * 200
            + [(day + "10:59:59", day + "11:00:00", 0.0, 9, None, None, None, None, 0.0),
               ("2025-01-06 00:00:00", day + "23:59:00", 2.25, 3, 1, 2, 0.0, 1.0, 5.55),
               ("2024-12-31 23:30:00", "2025-01-01 00:10:00", 9.0, None, 3, 1, 7.0, 0.5, 8.01)])
    columns = ("tpep_pickup_datetime string, tpep_dropoff_datetime string, trip_distance double, pulocationid long, "
               "dolocationid long, payment_type long, fare_amount double, tip_amount double, total_amount double")
    zones = spark.createDataFrame([(1, "Queens", "A"), (2, "Bronx", "B"), (3, None, None), (4, "Unknown", "C")],
                                  "location_id long, borough string, zone string")
    return mobility.trip_fact(mobility_jobs.conform_trips(spark.createDataFrame(rows, columns)), zones)


@pytest.mark.parametrize("rows", ["odd", "none"])
def test_marts_share_two_passes_over_the_trips(spark, scratch, rows):
    write_table(odd_trips(spark).limit(0) if rows == "none" else odd_trips(spark), f"{scratch}/fact")
    fact = read_table(spark, f"{scratch}/fact")
    marts = mobility_jobs.marts_from_fact(fact, f"{scratch}/sums")
    expected = {"kpi_snapshot": mobility.kpi_snapshot(fact), "hourly_demand": mobility.hourly_demand(fact),
                "daily_borough_demand": mobility.daily_borough_demand(fact), "zone_demand": mobility.zone_demand(fact),
                "payment_mix": mobility.payment_mix(fact), "top_routes": mobility.top_routes(fact),
                "forecast_next_7_days": mobility.forecast_next_days(fact)}
    assert list(marts) == list(expected)
    for name, mart in marts.items():
        assert mart.dtypes == expected[name].dtypes and mart.collect() == expected[name].collect(), name
        part = "by_route" if name in ("zone_demand", "top_routes") else "by_time"
        assert all(f"/sums/{part}/" in path for path in mart.inputFiles()), name


def test_an_export_counts_its_rows_while_it_writes_them(spark, scratch):
    # Made-up names, one with a line break; three files, so that one of them has to sort all rows.
    mart = spark.createDataFrame([("a", 2), ("line\nbreak", 3), ("b", 1), (None, None)], "name string, n int").repartition(3)
    assert export_csv({"mart": mart}, scratch, {"mart": ["n"]}) == [("mart", f"{scratch}/mart", 4)]
    text = open(glob.glob(f"{scratch}/mart/*.csv")[0], encoding="utf-8").read()
    assert text == 'name,n\n,\nb,1\na,2\n"line\nbreak",3\n'


def test_export_round_trip_of_stored_marts(spark, sf001, scratch):
    """Every exported CSV reads back to exactly its stored mart."""
    raw = spark.read.parquet(f"{sf001}/taxi_trips.parquet")
    zones = spark.read.parquet(f"{sf001}/taxi_zones.parquet")
    mobility_jobs.materialize(spark, mobility_jobs.conform_trips(raw),
                              mobility_jobs.conform_zones(zones), f"{scratch}/a",
                              register_prefix=None)
    report = {r["mart"]: r for r in mobility_jobs.export_marts(
        spark, f"{scratch}/a", f"{scratch}/csv").collect()}
    assert set(report) == set(mobility_jobs.EXPORT_ORDER)
    for name in mobility_jobs.EXPORT_ORDER:
        stored = spark.read.parquet(f"{scratch}/a/{name}")
        back = spark.read.schema(stored.schema).option("header", True).option(
            "timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").csv(report[name]["path"])
        assert report[name]["rows"] == stored.count()
        ok, why = same_rows([tuple(r) for r in back.collect()],
                            [tuple(r) for r in stored.collect()])
        assert ok, f"{name}: {why}"


def test_load_raw_from_csv_manifest(spark, scratch):
    # Made-up export with a padded, mixed-case header and a quoted line break.
    source = f"{scratch}/exports"
    os.makedirs(source)
    with open(f"{source}/orders_dataset.csv", "w", encoding="utf-8") as fh:
        fh.write(' Order_ID ,Order_Status,note\n'
                 'a1,delivered,"two\nlines"\n'
                 'a2,NA,plain\n')
    report = commerce_jobs.load_raw(
        spark, source, f"{scratch}/raw",
        {"shop_orders": "orders_dataset.csv", "shop_customers": "customers_dataset.csv"}).collect()
    assert sorted(tuple(r) for r in report) == [("shop_customers", None, "missing"),
                                                ("shop_orders", 2, "loaded")]
    stored = spark.read.parquet(f"{scratch}/raw/shop_orders")
    assert stored.columns == ["order_id", "order_status", "note"]
    assert sorted((tuple(r) for r in stored.collect()), key=str) == [
        ("a1", "delivered", "two\nlines"), ("a2", None, "plain")]


def test_stored_order_fact_prunes_month_folders(spark, sf001, scratch):
    path = f"{scratch}/fact_order"
    shop = commerce_jobs.ShopTables.from_dir(spark, sf001)
    fact = commerce_jobs.commerce.order_fact(shop.orders, shop.customers, shop.items,
                                             shop.payments, shop.reviews)
    commerce_jobs.write_order_fact(fact, path)
    sliced = commerce_jobs.read_order_fact(spark, path, "2023-02-15", "2023-05-01")
    assert "PartitionFilters: [isnotnull(purchase_month" in plan_text(sliced)
    expected = fact.filter((F.col("purchase_ts") >= "2023-02-15") & (F.col("purchase_ts") < "2023-05-01"))
    ok, why = same_rows([tuple(r) for r in sliced.collect()], [tuple(r) for r in expected.collect()])
    assert ok, why


def test_months_of_other_taxi_types_stay(spark, sf001, scratch):
    raw = spark.read.parquet(f"{sf001}/taxi_trips.parquet")
    green = raw.withColumn("source_file", F.regexp_replace("source_file", "yellow", "green"))
    target = f"{scratch}/trips"
    assert mobility_jobs.add_months(spark, raw, target, 2025, [1, 7]) == ["2025-01"]  # July has no rows
    assert mobility_jobs.add_months(spark, green, target, 2025, [1], taxi_type="green") == ["2025-01"]
    before = mobility_jobs.read_trips(spark, target).filter("source_file like 'yellow%'").count()
    assert mobility_jobs.add_months(spark, green, target, 2025, [1], replace=True, taxi_type="green") == ["2025-01"]
    stored = mobility_jobs.read_trips(spark, target)
    assert stored.filter("source_file like 'yellow%'").count() == before > 0
    assert stored.count() == 2 * before


def test_errors_are_reported_whole(spark):
    message = "first line\n" + "x" * 5000 + "\nlast line"

    def broken():
        raise RuntimeError(message)

    assert quality.validate(spark, {"broken": broken}).first().error == message


def test_repeated_order_ids_are_all_listed(spark, sf001, scratch):
    shop = commerce_jobs.ShopTables(loader=lambda name: (
        lambda df: df.union(df.limit(9)) if name == "shop_orders" else df)(spark.read.parquet(f"{sf001}/{name}.parquet")))
    with pytest.raises(commerce_jobs.KeyViolationError, match="9 values"):
        commerce_jobs.materialize(spark, shop, scratch, register_prefix=None)
    assert spark.read.parquet(f"{scratch}/fact_order_key_violations").count() == 9


def test_missing_source_folder_fails(spark, scratch):
    with pytest.raises(commerce_jobs.MissingInputError):
        commerce_jobs.load_raw(spark, f"{scratch}/none", f"{scratch}/out")


def test_month_without_its_marker_is_loaded_again(spark, sf001, scratch):
    raw, target = spark.read.parquet(f"{sf001}/taxi_trips.parquet"), f"{scratch}/trips"
    assert mobility_jobs.add_months(spark, raw, target, 2025, [1]) == ["2025-01"]
    rows = mobility_jobs.read_trips(spark, target).count()
    assert mobility_jobs.add_months(spark, raw, target, 2025, [1]) == []
    os.remove(f"{target}/source_month=yellow_2025-01/arrival=loaded/_COMPLETE")  # as after a run that stopped
    assert mobility_jobs.add_months(spark, raw, target, 2025, [1]) == ["2025-01"]
    assert mobility_jobs.read_trips(spark, target).count() == rows


def test_months_of_a_full_load_are_not_added_again(spark, sf001, scratch):
    raw = spark.read.parquet(f"{sf001}/taxi_trips.parquet")
    mobility_jobs.load(spark, raw, spark.read.parquet(f"{sf001}/taxi_zones.parquet"), scratch)
    assert mobility_jobs.add_months(spark, raw, f"{scratch}/taxi_trips", 2025, [1, 2, 3]) == []
