"""Command line for the batch jobs, meant for ``spark-submit``.

    spark-submit --py-files martsmith.zip martsmith/plans/cli.py commerce-refresh \
        --source s3://raw/shop --warehouse s3://wh/shop
    python -m martsmith mobility-refresh --source /data/tlc --warehouse /data/wh/mobility
    python -m martsmith mobility-add-months --source /data/tlc --warehouse /data/wh/mobility --year 2025 --months 1 2

The steps of a refresh can also be run one by one on what is stored:
``commerce-materialize``, ``commerce-validate``, ``mobility-materialize``,
``mobility-validate`` and ``mobility-export``.

A refresh or validation exits with status 1 when any validation check fails (the report is
printed either way) and with status 2 when the run stops on an error.
"""

from __future__ import annotations

import argparse
import sys

from martsmith.session import build_session, path_exists


def _mobility_inputs(spark, source: str, taxi_type: str, strict: bool):
    from martsmith.plans.mobility_jobs import NoInputError
    from martsmith.sources.trips import list_trip_files, read_trip_files

    root = source.rstrip("/")
    if path_exists(spark, f"{root}/taxi_trips.parquet"):
        trips = spark.read.parquet(f"{root}/taxi_trips.parquet")
        zones = spark.read.parquet(f"{root}/taxi_zones.parquet")
        return trips, zones
    files = list_trip_files(spark, root, taxi_type)
    if not files and strict:
        raise NoInputError(f"no {taxi_type} trip files under {root}")
    zone_file = f"{root}/taxi_zone_lookup.csv"
    from martsmith.sources.csv import read_csv_table
    return read_trip_files(spark, files), read_csv_table(spark, zone_file, infer_types=False)


def _jobs(command: str):
    from martsmith.plans import commerce_jobs, mobility_jobs

    return commerce_jobs if command.startswith("commerce") else mobility_jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="martsmith")
    sub = parser.add_subparsers(dest="command", required=True)
    c = sub.add_parser("commerce-refresh", help="load, store fact and marts, validate")
    c.add_argument("--source", required=True)
    c.add_argument("--warehouse", required=True)
    c.add_argument("--strict", action="store_true")
    c.add_argument("--files", nargs="+", metavar="TABLE=FILE", default=[],
                   help="names of the exports, such as shop_orders=orders.csv; the default is TABLE.parquet")
    for domain in ("commerce", "mobility"):
        v = sub.add_parser(f"{domain}-validate", help="validate what a refresh stored")
        v.add_argument("--warehouse", required=True)
        b = sub.add_parser(f"{domain}-materialize", help="rebuild the fact and marts from the stored raw tables")
        b.add_argument("--warehouse", required=True)
    e = sub.add_parser("mobility-export", help="write the stored marts as CSV files")
    e.add_argument("--warehouse", required=True)
    m = sub.add_parser("mobility-refresh", help="load, store fact and marts, validate, export")
    m.add_argument("--source", required=True)
    m.add_argument("--warehouse", required=True)
    m.add_argument("--taxi-type", default="yellow")
    m.add_argument("--strict", action="store_true")
    a = sub.add_parser("mobility-add-months", help="add monthly trip files to the trip table")
    a.add_argument("--source", required=True)
    place = a.add_mutually_exclusive_group(required=True)
    place.add_argument("--warehouse", help="add to the trips that the last refresh stored here")
    place.add_argument("--target", help="folder of any other trip table")
    a.add_argument("--year", type=int, required=True)
    a.add_argument("--months", type=int, nargs="+", required=True)
    a.add_argument("--replace", action="store_true")
    a.add_argument("--taxi-type", default="yellow")
    args = parser.parse_args(argv)

    spark = build_session(app_name=f"martsmith-{args.command}")
    try:
        if args.command == "commerce-refresh":
            from martsmith.plans.commerce_jobs import refresh
            from martsmith.sources.shop import SHOP_TABLES
            files = {t: f"{t}.parquet" for t in SHOP_TABLES} | dict(f.split("=", 1) for f in args.files)
            report, ok = refresh(spark, args.source, args.warehouse, strict=args.strict, manifest=files)
        elif args.command.endswith("-validate"):
            report, ok = _jobs(args.command).validate_stored(spark, args.warehouse)
        elif args.command.endswith("-materialize"):
            report, ok = _jobs(args.command).materialize_stored(spark, args.warehouse), True
        elif args.command == "mobility-export":
            from martsmith.sinks.tables import latest_version
            root = args.warehouse.rstrip("/")
            marts = latest_version(spark, f"{root}/analytics")
            report, ok = _jobs(args.command).export_marts(spark, marts, f"{root}/exports"), True
        elif args.command == "mobility-refresh":
            from martsmith.plans.mobility_jobs import refresh
            trips, zones = _mobility_inputs(spark, args.source, args.taxi_type, args.strict)
            report, ok = refresh(spark, trips, zones, args.warehouse)
        else:
            from martsmith.plans.mobility_jobs import add_month_files, stored_trips
            target = args.target or stored_trips(spark, args.warehouse)
            added = add_month_files(spark, args.source, target, args.year, args.months,
                                    args.replace, args.taxi_type)
            print("months written:", ", ".join(added) or "none")
            return 0
        report.show(truncate=False)
        return 0 if ok else 1
    except Exception as exc:
        print(f"{args.command} failed: {exc}", file=sys.stderr)
        return 2


if __name__ == "__main__":
    sys.exit(main())
