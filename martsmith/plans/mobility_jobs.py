"""End-to-end mobility jobs: load trips and zones, store the trip fact and
marts, validate, export the marts as CSV, and add months incrementally.

The stored trip table is partitioned by source month (``yellow_2025-01`` for
``yellow_tripdata_2025-01.parquet``), so adding a month rewrites only that
month's folder and a rerun of the same month replaces it instead of
doubling it.  A second level tells what streams brought from what jobs loaded.  The trip fact is stored by trip date with rows sorted by
pickup zone and time, so a date-range slice reads only matching folders.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from martsmith.operators import fares, mobility, quality
from martsmith.operators.mobility import TRIP_FACT_COLUMNS
from martsmith.session import new_run_dir
from martsmith.sinks.export import export_csv
from martsmith.sinks.tables import (complete_folders, latest_version, mark_complete, new_version, read_table,
                                    write_clustered, write_months, write_table, write_tables)
from martsmith.sources.trips import (ARRIVAL, LOADED, SOURCE_MONTH, TRIP_COLUMNS, ZONE_COLUMNS,
                                     by_source_month, conform_trips,
                                     conform_zones, list_trip_files, read_trip_files, read_zones)

SOURCE_REPORT_SCHEMA = StructType([
    StructField("source", StringType()),
    StructField("rows", LongType()),
])
COUNT_SCHEMA = StructType([
    StructField("table_name", StringType()),
    StructField("rows", LongType()),
])
EXPORT_SCHEMA = StructType([
    StructField("mart", StringType()),
    StructField("path", StringType()),
    StructField("rows", LongType()),
])

# Stored analytics tables, in the order they are written.
MOBILITY_TABLES = (
    "fact_trip", "kpi_snapshot", "hourly_demand", "daily_borough_demand", "zone_demand",
    "payment_mix", "top_routes", "forecast_next_7_days",
)
# Marts exported for the dashboard (every stored table but the fact), with their order.
EXPORT_ORDER = {
    "kpi_snapshot": (),
    "hourly_demand": ("pickup_hour_ts",),
    "daily_borough_demand": ("trip_date", "pickup_borough"),
    "zone_demand": ("trips_desc", "pickup_zone", "pickup_borough"),
    "payment_mix": ("trips_desc", "payment_type_label"),
    "top_routes": ("trips_desc", "pickup_zone", "dropoff_zone", "pickup_borough",
                   "dropoff_borough"),
    "forecast_next_7_days": ("forecast_date",),
}


class NoInputError(FileNotFoundError):
    """Strict loading found no trip files."""


def write_trips(trips: DataFrame, path: str) -> None:
    """Replace the stored trip table (conformed rows, by source month)."""
    write_months(by_source_month(trips), path, SOURCE_MONTH, ARRIVAL, keep_others=False)


def read_trips(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, TRIP_COLUMNS)


def load(spark: SparkSession, trips_raw: DataFrame, zones_raw: DataFrame,
         target_dir: str) -> DataFrame:
    """Store conformed trips and the strict zone lookup; report rows per source.

    The zone lookup is conformed first, so a missing required column fails
    the load before anything is written.
    """
    root = target_dir.rstrip("/")
    zones = conform_zones(zones_raw)
    write_trips(conform_trips(trips_raw), f"{root}/taxi_trips")
    zone_rows = write_table(zones, f"{root}/taxi_zones")
    per_file = (read_trips(spark, f"{root}/taxi_trips")
                .groupBy(F.col("source_file").alias("source"))
                .agg(F.count(F.lit(1)).cast("bigint").alias("rows")))
    zones_row = spark.createDataFrame([("taxi_zones", zone_rows)], SOURCE_REPORT_SCHEMA)
    return per_file.unionByName(zones_row)


def load_files(spark: SparkSession, data_dir: str, target_dir: str, zone_file: str,
               taxi_type: str = "yellow", strict: bool = False) -> DataFrame:
    """Load ``<type>_tripdata_*.parquet`` files and a zone lookup file."""
    files = list_trip_files(spark, data_dir, taxi_type)
    if not files and strict:
        raise NoInputError(f"no {taxi_type} trip files under {data_dir}")
    zones_raw = read_zones(spark, zone_file)
    return load(spark, read_trip_files(spark, files), zones_raw, target_dir)


def add_months(spark: SparkSession, trips_raw: DataFrame, target_dir: str, year: int,
               months: Iterable[int], replace: bool = False, taxi_type: str = "yellow") -> list[str]:
    """Add the chosen months of trip records to the stored trip table.

    A month is the set of records from ``<type>_tripdata_<year>-<mm>.parquet``.
    Months outside 1..12 are rejected before anything is written.  A month
    completely stored for this taxi type is skipped unless ``replace``; replacing
    rewrites only that month, and is refused if a stream brought it.  Returns
    the months that had rows and were written, as ``YYYY-MM``.
    """
    months = list(months)
    bad = [m for m in months if not 1 <= int(m) <= 12]
    if bad:
        raise ValueError(f"months must be 1..12, got {bad}")
    stored = complete_folders(spark, target_dir, SOURCE_MONTH, ARRIVAL)
    present = {month for month, _ in stored}
    wanted = [f"{year:04d}-{int(m):02d}" for m in months]
    todo = [m for m in dict.fromkeys(wanted) if replace or f"{taxi_type}_{m}" not in present]
    if not todo:
        return []
    streamed = [m for m in todo if any(month == f"{taxi_type}_{m}" and arrival != LOADED for month, arrival in stored)]
    if streamed:
        raise ValueError(f"a stream brought {streamed}; they cannot be replaced here")
    names = [f"{taxi_type}_tripdata_{m}.parquet" for m in todo]
    batch = by_source_month(conform_trips(trips_raw).filter(F.col("source_file").isin(names)))
    written = write_months(batch, target_dir, SOURCE_MONTH, ARRIVAL)
    return [m for m in todo if f"{taxi_type}_{m}" in written]


def add_month_files(spark: SparkSession, data_dir: str, target_dir: str, year: int,
                    months: Iterable[int], replace: bool = False,
                    taxi_type: str = "yellow") -> list[str]:
    """``add_months`` reading only the chosen monthly files from a folder."""
    months = list(months)
    labels = [f"{year:04d}-{int(m):02d}" for m in months if 1 <= int(m) <= 12]
    files = list_trip_files(spark, data_dir, taxi_type, months=labels)
    return add_months(spark, read_trip_files(spark, files), target_dir, year, months, replace,
                      taxi_type)


def write_trip_fact(fact: DataFrame, path: str) -> int:
    """Store the trip fact by trip date, sorted by pickup zone and time."""
    return write_clustered(fact, path, "trip_date", ["pickup_zone", "pickup_ts"])


def read_trip_fact(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, TRIP_FACT_COLUMNS)


def marts_from_fact(fact: DataFrame, sums_dir: str) -> dict[str, DataFrame]:
    """The seven mobility marts, keyed by their stored table names.

    Trips are summed up once for the marts by time, borough and payment, and once for those
    by zone and route.  The sums are stored in ``sums_dir``, as several marts read them;
    hours, days and pairs of zones bound their size.
    """
    write_tables({"by_time": mobility.trip_sums(fact), "by_route": mobility.route_sums(fact)}, sums_dir, single_file=False)
    sums, routes = (read_table(fact.sparkSession, f"{sums_dir}/{name}") for name in ("by_time", "by_route"))
    hours, boroughs, payments = (sums.filter(F.col("total_of") == name) for name in ("hour", "borough", "payment"))
    return {
        "kpi_snapshot": mobility.kpi_snapshot(boroughs),
        "hourly_demand": mobility.hourly_demand(hours),
        "daily_borough_demand": mobility.daily_borough_demand(boroughs),
        "zone_demand": mobility.zone_demand(routes),
        "payment_mix": mobility.payment_mix(payments),
        "top_routes": mobility.top_routes(routes),
        "forecast_next_7_days": mobility.forecast_next_days(boroughs),
    }


def materialize(spark: SparkSession, trips: DataFrame, zones: DataFrame, target_dir: str,
                register_prefix: str | None = "mobility_") -> DataFrame:
    """Rebuild the eight mobility tables from conformed trips and zones.

    The fact is written first; the marts are derived from the stored copy
    and each (bounded by hours, days, zones or labels) is one sorted file.
    What they are added up from stays beside them, in ``trip_sums``.
    """
    root = target_dir.rstrip("/")
    counts = {"fact_trip": write_trip_fact(mobility.trip_fact(trips, zones), f"{root}/fact_trip")}
    stored = read_trip_fact(spark, f"{root}/fact_trip")
    counts.update(write_tables(marts_from_fact(stored, f"{root}/trip_sums"), root))
    if register_prefix is not None:
        for name in MOBILITY_TABLES:
            read_table(spark, f"{root}/{name}").createOrReplaceTempView(f"{register_prefix}{name}")
    return spark.createDataFrame([(name, counts[name]) for name in MOBILITY_TABLES], COUNT_SCHEMA)


def export_marts(spark: SparkSession, analytics_dir: str, out_dir: str) -> DataFrame:
    """Export the seven stored marts (not the fact) as one CSV each."""
    marts = {}
    orders = {}
    for name, keys in EXPORT_ORDER.items():
        mart = read_table(spark, f"{analytics_dir.rstrip('/')}/{name}")
        marts[name] = mart
        orders[name] = [F.col("trips").desc() if k == "trips_desc" else F.col(k) for k in keys]
    written = export_csv(marts, out_dir, orders)
    return spark.createDataFrame(written, EXPORT_SCHEMA)


def stored_row_counts(spark: SparkSession, root: str) -> DataFrame:
    names = ("fact_trip", "hourly_demand", "daily_borough_demand", "top_routes",
             "forecast_next_7_days")
    return quality.row_counts({f"analytics.{name}": read_table(spark, f"{root}/{name}")
                               for name in names})


def validation_checks(trips: DataFrame, zones: DataFrame, fact: DataFrame,
                      marts: dict[str, DataFrame]) -> dict:
    return {
        "taxi_trips": lambda: trips,
        "taxi_zones": lambda: zones,
        "trip_fact": lambda: fact,
        "mobility_kpi_snapshot": lambda: marts["kpi_snapshot"],
        "hourly_demand": lambda: marts["hourly_demand"],
        "daily_borough_demand": lambda: marts["daily_borough_demand"],
        "top_routes": lambda: marts["top_routes"],
    }


def refresh(spark: SparkSession, trips_raw: DataFrame, zones_raw: DataFrame,
            warehouse_dir: str) -> tuple[DataFrame, bool]:
    """The full mobility run: load, store the fact and marts, validate, export.

    Returns the validation report and whether every check passed.  Exports
    run after validation; an export error stops the run.  If the load fails,
    the trips and zones of the last successful one stay in use.
    """
    root = warehouse_dir.rstrip("/")
    raw = new_version(f"{root}/raw")
    load(spark, trips_raw, zones_raw, raw)
    mark_complete(spark, raw)
    write_rejects(read_trips(spark, f"{raw}/taxi_trips"), f"{root}/quarantine/trip_rejects")
    materialize_stored(spark, root)
    report = validate_stored(spark, root)
    export_marts(spark, latest_version(spark, f"{root}/analytics"), f"{root}/exports")
    return report


def stored_trips(spark: SparkSession, warehouse_dir: str) -> str:
    """The folder of the trip table that the last refresh stored, to which months can be added."""
    return f"{latest_version(spark, f'{warehouse_dir.rstrip("/")}/raw')}/taxi_trips"


def materialize_stored(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Rebuild the fact and the marts from the raw tables that a refresh stored."""
    root = warehouse_dir.rstrip("/")
    raw, version = latest_version(spark, f"{root}/raw"), new_version(f"{root}/analytics")
    report = materialize(spark, read_trips(spark, f"{raw}/taxi_trips"), read_table(spark, f"{raw}/taxi_zones"), version)
    mark_complete(spark, version)
    return report


def validate_stored(spark: SparkSession, warehouse_dir: str) -> tuple[DataFrame, bool]:
    """Validate what a refresh stored: the report, and whether every check passed."""
    root = warehouse_dir.rstrip("/")
    raw, a = latest_version(spark, f"{root}/raw"), latest_version(spark, f"{root}/analytics")
    report = quality.validate(spark, validation_checks(
        read_trips(spark, f"{raw}/taxi_trips"), read_table(spark, f"{raw}/taxi_zones"),
        read_trip_fact(spark, f"{a}/fact_trip"),
        {name: read_table(spark, f"{a}/{name}") for name in MOBILITY_TABLES[1:]}))
    return report, quality.all_passed(report)


# ------------------------------------------------------------------ queries

def _raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def mobility_load_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load trips and zones into a fresh run folder; rows per source."""
    return load(spark, _raw(spark, data_dir, "taxi_trips"), _raw(spark, data_dir, "taxi_zones"),
                new_run_dir(spark, "mobility-raw"))


def mobility_materialize(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(spark, conform_trips(_raw(spark, data_dir, "taxi_trips")),
                       conform_zones(_raw(spark, data_dir, "taxi_zones")),
                       new_run_dir(spark, "mobility-analytics"))


def mobility_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_run_dir(spark, "mobility-analytics")
    materialize(spark, conform_trips(_raw(spark, data_dir, "taxi_trips")),
                conform_zones(_raw(spark, data_dir, "taxi_zones")), root, register_prefix=None)
    return stored_row_counts(spark, root)


def mobility_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoke validation computed straight from the raw tables."""
    def trips():
        return _raw(spark, data_dir, "taxi_trips")

    def zones():
        return _raw(spark, data_dir, "taxi_zones")

    def fact():
        return mobility.trip_fact(conform_trips(trips()), conform_zones(zones()))

    checks = {
        "taxi_trips": trips,
        "taxi_zones": zones,
        "trip_fact": fact,
        "mobility_kpi_snapshot": lambda: mobility.kpi_snapshot(fact()),
        "hourly_demand": lambda: mobility.hourly_demand(fact()),
        "daily_borough_demand": lambda: mobility.daily_borough_demand(fact()),
        "top_routes": lambda: mobility.top_routes(fact()),
    }
    return quality.validate(spark, checks)


def zone_lookup_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the strict zone lookup in a fresh run folder and read it back.

    A missing required column raises before anything is written.
    """
    path = f"{new_run_dir(spark, 'zones')}/taxi_zones"
    write_table(conform_zones(_raw(spark, data_dir, "taxi_zones")), path)
    return read_table(spark, path, ZONE_COLUMNS)


def write_rejects(trips: DataFrame, path: str) -> int:
    """Store the quarantine of trip records the fact leaves out."""
    return write_table(mobility.trip_rejects(trips), path)


def trip_fact_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the rejected trip records in a fresh run folder; read them back."""
    path = f"{new_run_dir(spark, 'trip-rejects')}/trip_rejects"
    write_rejects(conform_trips(_raw(spark, data_dir, "taxi_trips")), path)
    return read_table(spark, path, (*TRIP_COLUMNS, "reason"))


def mobility_export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize into a fresh run folder and export the seven marts as CSV."""
    root = new_run_dir(spark, "mobility-export")
    materialize(spark, conform_trips(_raw(spark, data_dir, "taxi_trips")),
                conform_zones(_raw(spark, data_dir, "taxi_zones")), f"{root}/analytics",
                register_prefix=None)
    return export_marts(spark, f"{root}/analytics", f"{root}/exports")


def mobility_add_months(spark: SparkSession, data_dir: str, year: int = 2025,
                        months: Sequence[int] = (1, 2, 3)) -> DataFrame:
    """Add each month in turn, then the second one again (skipped), and
    return the stored trip table."""
    target = f"{new_run_dir(spark, 'mobility-months')}/taxi_trips"
    raw = _raw(spark, data_dir, "taxi_trips")
    for month in months:
        add_months(spark, raw, target, year, [month])
    if len(months) > 1:
        add_months(spark, raw, target, year, [months[1]])
    return read_trips(spark, target)


def trip_fact_layout_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the trip fact by trip date and read it back."""
    path = f"{new_run_dir(spark, 'trip-fact')}/fact_trip"
    write_trip_fact(mobility.trip_fact(conform_trips(_raw(spark, data_dir, "taxi_trips")),
                                       conform_zones(_raw(spark, data_dir, "taxi_zones"))), path)
    return read_trip_fact(spark, path)


def mobility_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full mobility run into a fresh warehouse folder; its validation rows."""
    report, _ = refresh(spark, _raw(spark, data_dir, "taxi_trips"),
                        _raw(spark, data_dir, "taxi_zones"),
                        new_run_dir(spark, "mobility-warehouse"))
    return report


def fare_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store prices learned from all trip files but the last, and quote the trips of that one."""
    path = f"{new_run_dir(spark, 'fares')}/fares"
    fact = mobility.trip_fact(conform_trips(_raw(spark, data_dir, "taxi_trips")),
                              conform_zones(_raw(spark, data_dir, "taxi_zones")))
    latest = F.col("source_file") == fact.agg(F.max("source_file")).scalar()
    write_table(fares.learn_fares(fact.filter(~latest)), path)
    rides = fact.filter(latest).select("pickup_ts", "pickup_location_id", "dropoff_location_id", "total_amount")
    return fares.quote_fares(rides, read_table(spark, path))
