"""Continuous trip ingest and a continuously maintained hourly demand mart.

Both follow the names of trip files that arrive in a landing folder, and read
each file with its own layout, so later files may have other column types.
Which files were read is kept in a checkpoint folder: a stopped query resumes
where it left off without reading a file twice.

Each micro-batch writes to a folder of its own, so a batch that is retried
after a failure replaces its own rows, and readers never find a table that is
being replaced.

* ``start_trip_ingest`` adds conformed rows to the stored trip table, which
  jobs may load months into as well.
* ``start_hourly_demand`` stores sums per clock hour for each micro-batch.
  ``read_hourly`` adds them up, so a late record counts in its own hour.  They
  grow with the hours that each batch covers, not with the number of trips.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martsmith.functions import hour_start
from martsmith.operators import mobility
from martsmith.sinks.tables import write_months, write_table
from martsmith.sources.trips import ARRIVAL, SOURCE_MONTH, TRIP_COLUMNS, by_source_month, read_trip_files

# The columns of Spark's source for whole files; contents are not read unless selected.
FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def _follow_files(spark: SparkSession, landing_dir: str, checkpoint_dir: str,
                  add: Callable[[DataFrame, str], None], available_now: bool, processing_time: str,
                  max_files_per_trigger: int | None) -> StreamingQuery:
    """Call ``add`` with the conformed trips of newly arrived files and a name for the arrival."""
    reader = (spark.readStream.format("binaryFile").schema(FILE_SCHEMA)
              .option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = zlib.crc32(checkpoint_dir.encode())

    def process(batch: DataFrame, batch_id: int) -> None:
        files = sorted(row.path for row in batch.collect())  # names only
        if files:
            add(read_trip_files(spark, files, keep_source=True), f"stream-{stream:08x}-{batch_id}")

    writer = (reader.load(landing_dir).select("path").writeStream
              .option("checkpointLocation", checkpoint_dir).foreachBatch(process))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def start_trip_ingest(spark: SparkSession, landing_dir: str, target_dir: str, checkpoint_dir: str,
                      available_now: bool = True, processing_time: str = "1 minute",
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append newly arrived trip files to the stored trip table, exactly once.

    With ``available_now`` the query processes every file present and stops
    (for scheduled runs); otherwise it keeps running on ``processing_time``.
    ``source_file`` is taken from the records when they carry it, else from
    the name of the file they were read from.
    """
    def add(trips: DataFrame, arrival: str) -> None:
        write_months(by_source_month(trips, arrival), target_dir, SOURCE_MONTH, ARRIVAL)

    return _follow_files(spark, landing_dir, checkpoint_dir, add, available_now, processing_time, max_files_per_trigger)


def read_ingested(spark: SparkSession, target_dir: str) -> DataFrame:
    """The stored trip table, whether a stream or a job brought the rows."""
    return spark.read.parquet(target_dir).select(*TRIP_COLUMNS)


def start_hourly_demand(spark: SparkSession, landing_dir: str, result_dir: str, checkpoint_dir: str,
                        available_now: bool = True, processing_time: str = "1 minute",
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep in ``result_dir`` what ``read_hourly`` needs for the hourly demand of every trip seen."""
    def add(trips: DataFrame, arrival: str) -> None:
        pickup = F.col("tpep_pickup_datetime")
        rows = mobility.valid_trips(trips).select(
            hour_start(pickup).alias("pickup_hour_ts"), pickup.alias("pickup_ts"),
            F.col("tpep_dropoff_datetime").alias("dropoff_ts"), "total_amount")
        write_table(mobility.hourly_sums(rows).coalesce(1), f"{result_dir}/{ARRIVAL}={arrival}")

    return _follow_files(spark, landing_dir, checkpoint_dir, add, available_now, processing_time, max_files_per_trigger)


def read_hourly(spark: SparkSession, result_dir: str) -> DataFrame:
    """The hourly demand mart of all trips that have arrived."""
    sums = spark.read.parquet(result_dir).drop(ARRIVAL)
    added = [F.sum(c).alias(c) for c in sums.columns if c != "pickup_hour_ts"]
    return mobility.hourly_from_sums(sums.groupBy("pickup_hour_ts").agg(*added))
