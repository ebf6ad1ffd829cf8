"""Conforming raw trip records, the strict zone lookup and CSV reading."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from martsmith.sources.csv import read_csv_table
from martsmith.sources.shop import normalize_names
from martsmith.sources.trips import (TRIP_COLUMNS, MissingColumnsError, conform_trips,
                                     conform_zones, read_zones)


def test_conform_names_types_and_bad_values(spark):
    # Made-up records in an older layout: codes as doubles and text, a text
    # timestamp, a NaN distance and an extra column.
    raw = spark.createDataFrame([
        (1.0, "2025-01-05 10:00:00", "2025-01-05 10:30:00", float("nan"), " 7", 10.5, "x"),
        (1.5, "not a time", None, 2.0, "1.0", 11.0, "y"),
    ], " VendorID double, TPEP_PICKUP_DATETIME string, tpep_dropoff_datetime string, "
       "trip_distance double, PULocationID string, Total_Amount double, store_and_fwd_flag string")
    out = conform_trips(raw).collect()
    assert list(conform_trips(raw).columns) == list(TRIP_COLUMNS)
    first, second = out
    assert first["vendorid"] == 1 and second["vendorid"] is None
    assert first["tpep_pickup_datetime"] == dt.datetime(2025, 1, 5, 10)
    assert second["tpep_pickup_datetime"] is None
    assert first["trip_distance"] is None
    assert first["pulocationid"] == 7 and second["pulocationid"] == 1
    assert first["total_amount"] == 10.5
    assert first["ratecodeid"] is None and first["source_file"] is None


def test_zone_lookup_tokens_and_strictness(spark):
    zones = spark.createDataFrame(
        [(264, "Unknown", "Unassigned", "N/A"), (265, None, "Outside", "NA"), (1, "EWR", "A", "")],
        "LocationID long, Borough string, Zone string, service_zone string")
    got = sorted(tuple(r) for r in conform_zones(zones).collect())
    assert got == [(1, "EWR", "A", None), (264, "Unknown", "Unassigned", None),
                   (265, None, "Outside", None)]
    with pytest.raises(MissingColumnsError):
        conform_zones(zones.drop("service_zone"))


def test_csv_reader_quotes_bom_and_tokens(spark, scratch):
    path = os.path.join(scratch, "zones.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('﻿"LocationID", Borough ,Zone,service_zone\n'
                 '1,EWR,"Newark, ""Airport""",EWR\n'
                 '2,Queens,"Jamaica\nBay",Boro Zone\n'
                 '264,Unknown,NV,N/A\n')
    zones = read_zones(spark, path)
    rows = sorted(tuple(r) for r in zones.collect())
    assert rows == [(1, "EWR", 'Newark, "Airport"', "EWR"), (2, "Queens", "Jamaica\nBay", "Boro Zone"),
                    (264, "Unknown", "NV", None)]
    table = read_csv_table(spark, path)
    assert table.columns == ["locationid", "borough", "zone", "service_zone"]
    assert dict(table.dtypes)["locationid"] == "bigint"


def test_normalize_names(spark):
    df = spark.createDataFrame([(1,)], "` Order_ID ` long")
    assert normalize_names(df).columns == ["order_id"]
