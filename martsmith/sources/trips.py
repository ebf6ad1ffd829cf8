"""Yellow-taxi trip records and the taxi zone lookup.

Monthly trip files differ over time: names change case (``VendorID`` vs
``vendorid``), integer codes are stored as int, long or double, and columns
come and go.  ``conform_trips`` brings any such frame to one fixed schema in a
single projection, so it runs inside the scan's code-generated stage.

The zone lookup is strict: a file without one of its four columns is an
error, because every trip fact needs zone names for both trip ends.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DataType, DoubleType, LongType, StringType, StructField, StructType,
                               TimestampNTZType)

from martsmith.sources.csv import null_tokens_to_null, read_csv_table

# The conformed trip schema, in order: two timestamps, five integer codes and
# eight measures, plus the name of the file each record came from.
TRIP_SCHEMA = StructType([
    StructField("vendorid", LongType()),
    StructField("tpep_pickup_datetime", TimestampNTZType()),
    StructField("tpep_dropoff_datetime", TimestampNTZType()),
    StructField("passenger_count", DoubleType()),
    StructField("trip_distance", DoubleType()),
    StructField("ratecodeid", LongType()),
    StructField("pulocationid", LongType()),
    StructField("dolocationid", LongType()),
    StructField("payment_type", LongType()),
    StructField("fare_amount", DoubleType()),
    StructField("tip_amount", DoubleType()),
    StructField("tolls_amount", DoubleType()),
    StructField("total_amount", DoubleType()),
    StructField("congestion_surcharge", DoubleType()),
    StructField("airport_fee", DoubleType()),
    StructField("source_file", StringType()),
])
TRIP_COLUMNS = tuple(f.name for f in TRIP_SCHEMA.fields)

ZONE_SCHEMA = StructType([
    StructField("location_id", LongType()),
    StructField("borough", StringType()),
    StructField("zone", StringType()),
    StructField("service_zone", StringType()),
])
ZONE_COLUMNS = tuple(f.name for f in ZONE_SCHEMA.fields)

TAXI_TYPES = ("yellow", "green", "fhv", "fhvhv")

# Partition column of the stored trip table: the month named by the file.
SOURCE_MONTH = "source_month"
# How rows came into the stored trip table: by a job, or by one batch of a stream.
ARRIVAL = "arrival"
LOADED = "loaded"


def source_month(source_file: Column) -> Column:
    """``<type>_YYYY-MM`` from a ``<type>_tripdata_YYYY-MM.parquet`` file name, else NULL."""
    month = F.regexp_replace(F.regexp_extract(source_file, r"([a-z]+_tripdata_\d{4}-\d{2})\.parquet$", 1),
                             "_tripdata_", "_")
    return F.when(month != "", month)


def by_source_month(trips: DataFrame, arrival: str = LOADED) -> DataFrame:
    """Conformed trips with the columns by which the stored trip table is partitioned."""
    return (trips.select(*TRIP_COLUMNS)
            .withColumn(SOURCE_MONTH, source_month(F.col("source_file")))
            .withColumn(ARRIVAL, F.lit(arrival)))


class MissingColumnsError(ValueError):
    """A strict input lacks required columns."""


_INTEGRAL = ("byte", "short", "integer", "long")
_FRACTIONAL = ("float", "double")


def _whole_code(col: Column, source_type: DataType | None = None) -> Column:
    """An integer code: whole values pass, fractional or unparsable become NULL.

    Integral inputs are cast directly and floating inputs are checked in
    floating point (both stay primitive in generated code); only text goes
    through an exact decimal parse.
    """
    kind = source_type.typeName() if source_type is not None else None
    if kind in _INTEGRAL:
        return col.cast("bigint")
    if kind in _FRACTIONAL:
        value = col.cast("double")
        return F.when(~F.isnan(value) & (value == F.floor(value)), value.try_cast("bigint"))
    exact = col.try_cast("decimal(38,6)")
    return F.when(exact == F.floor(exact), exact.try_cast("bigint"))


def _measure(col: Column) -> Column:
    value = col.try_cast("double")
    return F.when(~F.isnan(value), value)


def _timestamp(col: Column, source_type: DataType | None) -> Column:
    if source_type is not None and source_type.typeName() == "timestamp":
        # A zoned timestamp is shown as its UTC wall-clock time, never shifted
        # by the session time zone.
        return F.to_timestamp_ntz(F.date_format(F.convert_timezone(F.lit("UTC"), col),
                                                "yyyy-MM-dd HH:mm:ss.SSSSSS"))
    return col.try_cast("timestamp_ntz")


def conform_trips(df: DataFrame, renames: dict[str, str] | None = None,
                  source_file: Column | None = None) -> DataFrame:
    """Bring raw trip records to ``TRIP_SCHEMA`` in one projection.

    Names match after trimming and lower-casing; ``renames`` maps other
    layouts' names (for example ``lpep_pickup_datetime``) onto ours.  Missing
    columns are NULL, extra ones are dropped, NaN and unparsable values become
    NULL, and integer codes keep only whole values.  ``source_file`` overrides
    the file-name column (by default the input's own ``source_file``).
    """
    lowered = {c.strip().lower(): c for c in df.columns}
    for src, dst in (renames or {}).items():
        if src.strip().lower() in lowered:
            lowered[dst] = lowered.pop(src.strip().lower())
    types = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for field in TRIP_SCHEMA.fields:
        name = field.name
        original = lowered.get(name)
        col = F.col(f"`{original}`") if original else None
        if name == "source_file":
            value = source_file if source_file is not None else (
                col.cast("string") if col is not None else F.lit(None).cast("string"))
        elif col is None:
            value = F.lit(None).cast(field.dataType)
        elif isinstance(field.dataType, TimestampNTZType):
            value = _timestamp(col, types.get(original))
        elif isinstance(field.dataType, LongType):
            value = _whole_code(col, types.get(original))
        else:
            value = _measure(col)
        out.append(value.cast(field.dataType).alias(name))
    return df.select(out)


def list_trip_files(spark: SparkSession, data_dir: str, taxi_type: str = "yellow",
                    months: Iterable[str] | None = None) -> list[str]:
    """Monthly trip files ``<type>_tripdata_<yyyy>-<mm>.parquet`` under a folder, sorted."""
    if taxi_type not in TAXI_TYPES:
        raise ValueError(f"unknown taxi type {taxi_type!r}; expected one of {TAXI_TYPES}")
    pattern = f"{data_dir.rstrip('/')}/{taxi_type}_tripdata_*.parquet"
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(pattern)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    statuses = fs.globStatus(hpath) or []
    files = sorted(str(s.getPath().toString()) for s in statuses)
    if months is not None:
        wanted = {f"{taxi_type}_tripdata_{m}.parquet" for m in months}
        files = [f for f in files if os.path.basename(f) in wanted]
    return files


def _file_name() -> Column:
    """The trip file that a row was read from; it may be a folder of part files."""
    named = F.regexp_extract("_metadata.file_path", r"/([^/]*_tripdata_[^/]*\.parquet)(?:/|$)", 1)
    return F.when(named != "", named).otherwise(F.col("_metadata.file_name"))


def read_trip_files(spark: SparkSession, files: Iterable[str], renames: dict[str, str] | None = None,
                    keep_source: bool = False) -> DataFrame:
    """Read trip files, conform them and tag rows with their file's base name.

    Column types may differ between files (a long in one month, a double in
    the next), which a scan with one schema rejects.  Files of equal layout
    are read by one scan.  With ``keep_source`` a name that rows carry in
    ``source_file`` is kept.
    """
    layouts: dict[str, list[str]] = {}
    for path in files:
        layouts.setdefault(spark.read.parquet(path).schema.json(), []).append(path)
    frames = []
    for layout, paths in layouts.items():
        raw = spark.read.schema(StructType.fromJson(json.loads(layout))).parquet(*paths)
        own = [F.col(f"`{c}`") for c in raw.columns if keep_source and c.strip().lower() == "source_file"]
        frames.append(conform_trips(raw, renames, source_file=F.coalesce(*own, _file_name())))
    return reduce(DataFrame.unionByName, frames) if frames else spark.createDataFrame([], TRIP_SCHEMA)


def conform_zones(df: DataFrame) -> DataFrame:
    """The zone lookup under its strict schema.

    ``locationid`` (any case) becomes ``location_id``.  The four columns are
    required; a missing one raises ``MissingColumnsError``.  Missing-value
    tokens such as ``N/A`` become NULL, while ``Unknown`` stays text.
    """
    names = {c.strip().lower(): c for c in df.columns}
    if "locationid" in names and "location_id" not in names:
        names["location_id"] = names.pop("locationid")
    missing = [c for c in ZONE_COLUMNS if c not in names]
    if missing:
        raise MissingColumnsError(f"zone lookup lacks required columns: {missing}")
    cols = []
    for field in ZONE_SCHEMA.fields:
        col = F.col(f"`{names[field.name]}`")
        if isinstance(field.dataType, StringType):
            cols.append(null_tokens_to_null(col.cast("string")).alias(field.name))
        else:
            source_type = df.schema[names[field.name]].dataType
            if source_type.typeName() in _INTEGRAL + _FRACTIONAL:
                cols.append(_whole_code(col, source_type).alias(field.name))
            else:
                cols.append(_whole_code(null_tokens_to_null(col.cast("string"))).alias(field.name))
    return df.select(cols)


def read_zones(spark: SparkSession, path: str) -> DataFrame:
    """Read a zone lookup file (CSV or Parquet) under the strict schema."""
    if path.endswith(".csv"):
        raw = read_csv_table(spark, path, infer_types=False)
    else:
        raw = spark.read.parquet(path)
    return conform_zones(raw)
