"""Streaming ingest and the continuously updated hourly mart, fed by monthly
trip files that arrive one at a time (written by the test)."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from martsmith.plans import mobility_jobs, mobility_queries
from martsmith.streaming.trips import read_hourly, read_ingested, start_hourly_demand, start_trip_ingest
from tests.compare import same_rows


def _arrive(raw, landing, name):
    raw.filter(F.col("source_file") == name).write.parquet(f"{landing}/{name[:-8]}")


def test_ingest_and_hourly_stream_survive_restarts(spark, data_root, scratch):
    sf = os.path.join(data_root, "sf0.001")
    raw = spark.read.parquet(f"{sf}/taxi_trips.parquet")
    names = sorted(r[0] for r in raw.select("source_file").distinct().collect())
    landing = f"{scratch}/landing"
    _arrive(raw, landing, names[0])
    target, hourly = f"{scratch}/trips", f"{scratch}/hourly"

    def run_both():
        start_trip_ingest(spark, landing, target, f"{scratch}/ck-ingest").awaitTermination()
        start_hourly_demand(spark, landing, hourly, f"{scratch}/ck-hourly").awaitTermination()

    run_both()
    assert read_ingested(spark, target).count() == raw.filter(
        F.col("source_file") == names[0]).count()
    for name in names[1:]:
        _arrive(raw, landing, name)
        run_both()
    run_both()  # a restart with nothing new changes nothing

    ok, why = same_rows([tuple(r) for r in read_ingested(spark, target).collect()],
                        [tuple(r) for r in mobility_queries.trip_conform(spark, sf).collect()])
    assert ok, why
    ok, why = same_rows([tuple(r) for r in read_hourly(spark, hourly).collect()],
                        [tuple(r) for r in mobility_queries.hourly_demand(spark, sf).collect()])
    assert ok, why


def test_streams_and_jobs_share_one_trip_table(spark, data_root, scratch):
    raw = spark.read.parquet(os.path.join(data_root, "sf0.01", "taxi_trips.parquet"))
    landing, target, progress = f"{scratch}/landing", f"{scratch}/trips", f"{scratch}/progress"
    mobility_jobs.add_months(spark, raw, target, 2025, [1])
    raw.filter("source_file like '%2025-02.parquet'").write.parquet(f"{landing}/february")
    for _ in range(2):  # the second run finds nothing new
        start_trip_ingest(spark, landing, target, progress).awaitTermination()
    assert mobility_jobs.add_months(spark, raw, target, 2025, [2, 3]) == ["2025-03"]
    assert mobility_jobs.read_trips(spark, target).count() == read_ingested(spark, target).count() == raw.count()
    with pytest.raises(ValueError, match="stream"):
        mobility_jobs.add_months(spark, raw, target, 2025, [2], replace=True)


def test_streams_accept_files_with_other_column_types(spark, data_root, scratch):
    sf = os.path.join(data_root, "sf0.001")
    raw = spark.read.parquet(f"{sf}/taxi_trips.parquet")
    landing, target, hourly = f"{scratch}/landing", f"{scratch}/trips", f"{scratch}/hourly"
    # Made up for the test: later files hold codes as doubles, and lack a column.
    changed = raw.withColumn("RatecodeID", F.col("RatecodeID").cast("double")).drop("store_and_fwd_flag")
    for name, frame in (("january", raw.filter("source_file like '%-01.parquet'")),
                        ("later", changed.filter("source_file not like '%-01.parquet'"))):
        frame.write.parquet(f"{landing}/{name}")
        start_trip_ingest(spark, landing, target, f"{scratch}/ck-ingest").awaitTermination()
        start_hourly_demand(spark, landing, hourly, f"{scratch}/ck-hourly").awaitTermination()
    ok, why = same_rows([tuple(r) for r in read_ingested(spark, target).collect()],
                        [tuple(r) for r in mobility_queries.trip_conform(spark, sf).collect()])
    assert ok, why
    ok, why = same_rows([tuple(r) for r in read_hourly(spark, hourly).collect()],
                        [tuple(r) for r in mobility_queries.hourly_demand(spark, sf).collect()])
    assert ok, why
