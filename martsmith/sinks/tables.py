"""Stored tables: Parquet folders written by Spark's parallel writers.

``write_table`` replaces a whole table.  ``write_clustered`` lays a table out
for range lookups: one folder per value of a grouping column (so a filter on
it reads only matching folders) and rows sorted by the lookup columns inside
each file (so Parquet min/max statistics skip row groups).  Rows are first
brought together by the grouping and first sort column; adaptive execution
splits a hot group across several tasks instead of sending it all to one.

``write_months`` replaces only the month folders present in the new data
(dynamic partition overwrite): each month becomes visible at job commit, so a
run that stops midway leaves no partial or doubled month, and months not in
the batch are untouched.

A set of tables that belong together is replaced by a new version: a folder
of its own, which readers find only after ``mark_complete``.  A run that
fails or stops leaves the version before it in use.  Older versions stay until
someone removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


COMPLETE = "_COMPLETE"
NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"


def new_version(root: str) -> str:
    """A new folder under ``root`` whose name sorts after those made before it."""
    return f"{root.rstrip('/')}/{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:6]}"


def _glob(spark: SparkSession, pattern: str) -> list[str]:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
    return [status.getPath().toString() for status in found]


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Put a marker into a folder whose files are all in place; readers of the table skip it."""
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{COMPLETE}")
    marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(marker).close()


def complete_versions(spark: SparkSession, root: str) -> list[str]:
    """All complete versions under ``root``, the newest last."""
    found = _glob(spark, f"{root.rstrip('/')}/*/{COMPLETE}")
    return [f"{root.rstrip('/')}/{name}" for name in sorted(marker.split("/")[-2] for marker in found)]


def latest_version(spark: SparkSession, root: str) -> str:
    """The newest complete version under ``root``."""
    found = complete_versions(spark, root)
    if not found:
        raise FileNotFoundError(f"there is no complete version under {root}")
    return found[-1]


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: Sequence[str] | None = None, lookup_col: str | None = None) -> int:
    """Write ``df`` as a Parquet table and return the number of rows written.

    The count is observed while writing (no second pass over the data).  Each
    row group gets a Bloom filter of ``lookup_col``, so that a search for one
    value skips the row groups that do not hold it.
    """
    seen = Observation()
    counted = df.observe(seen, F.count(F.lit(1)).alias("rows"))
    writer = counted.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if lookup_col:
        writer = writer.options(**{f"parquet.bloom.filter.enabled#{lookup_col}": "true",
                                   "parquet.bloom.filter.adaptive.enabled": "true"})
    writer.parquet(path)
    return int(seen.get["rows"])


def write_clustered(df: DataFrame, path: str, group_col: str, sort_cols: Sequence[str],
                    lookup_col: str | None = None) -> int:
    """Replace the table at ``path``, one folder per ``group_col`` value and
    rows sorted by ``sort_cols`` within each file.  Returns rows written.
    ``lookup_col`` is as in ``write_table``."""
    keys = [group_col, *sort_cols]
    # Adaptive execution splits large groups and joins small ones, so that
    # partitions have about spark.sql.adaptive.advisoryPartitionSizeInBytes.
    laid = df.hint("rebalance", *keys[:2]).sortWithinPartitions(*keys)
    return write_table(laid, path, partition_by=[group_col], lookup_col=lookup_col)


def write_keyed(df: DataFrame, path: str, key_col: str, rows_per_folder: int = 5_000_000) -> int:
    """Replace the table at ``path``, laid out to find all rows of one key with ``read_key``.

    Keys are dealt into folders by their hash.  A key with very many rows takes several files of
    its folder.  ``df`` should be a stored table, as its rows are counted first.
    """
    folders = 1 + df.count() // rows_per_folder
    laid = df.withColumn("key_folders", F.lit(folders)).withColumn("key_folder", _folder_of(F.col(key_col)))
    laid = laid.hint("rebalance", "key_folder", key_col).sortWithinPartitions("key_folder", key_col)
    return write_table(laid, path, partition_by=["key_folders", "key_folder"], lookup_col=key_col)


def _folder_of(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.col("key_folders")).cast("int")


def read_key(spark: SparkSession, path: str, key_col: str, key: str) -> DataFrame:
    """All rows of one key of a table written by ``write_keyed``; only its folder is read."""
    rows = spark.read.parquet(path).filter((F.col("key_folder") == _folder_of(F.lit(key))) & (F.col(key_col) == key))
    return rows.drop("key_folders", "key_folder")


def write_months(df: DataFrame, path: str, month_col: str, *more_cols: str, keep_others: bool = True) -> set[str]:
    """Replace only the folders of ``month_col`` (and further columns) present in ``df``.

    Without ``keep_others`` the whole table is replaced.
    Each folder is marked as complete after all of them are in place.
    Returns the months that had rows.
    """
    seen, columns = Observation(), [month_col, *more_cols]
    counted = df.observe(seen, F.collect_set(F.struct(*columns)).alias("folders"))
    # No repartition by month: a large month would land in a single task.  Each
    # input split writes its own files into the month folders it touches.
    (counted.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic" if keep_others else "static")
     .partitionBy(*columns)
     .parquet(path))
    for folder in seen.get["folders"]:
        mark_complete(df.sparkSession, "/".join([path.rstrip("/"), *[
            f"{c}={NULL_FOLDER if folder[c] is None else folder[c]}" for c in columns]]))
    return {folder[month_col] for folder in seen.get["folders"]}


def complete_folders(spark: SparkSession, path: str, *columns: str) -> set[tuple[str, ...]]:
    """Values of the partition columns of a table's complete folders (listing only)."""
    pattern = "/".join([path.rstrip("/"), *[f"{c}=*" for c in columns], COMPLETE])
    folders = (found.split("/")[-1 - len(columns):-1] for found in _glob(spark, pattern))
    return {tuple(part.partition("=")[2] for part in folder) for folder in folders}


def partition_values(spark: SparkSession, path: str, column: str) -> set[str]:
    """Values of a table's first partition column (listing only)."""
    return {found.rpartition("=")[2] for found in _glob(spark, f"{path.rstrip('/')}/{column}=*")}


def write_tables(frames: Mapping[str, DataFrame], root: str, parallelism: int = 4,
                 single_file: bool = True) -> dict[str, int]:
    """Write several small tables to ``<root>/<name>`` concurrently.

    Spark runs jobs submitted from different driver threads side by side, so
    a handful of small marts finish in about the time of the slowest one
    instead of the sum.  With ``single_file`` each table (bounded by months,
    days, zones or labels, never by raw rows) is written as one file.
    Returns rows written per table; the first failure is raised.
    """
    def write(item: tuple[str, DataFrame]) -> tuple[str, int]:
        name, frame = item
        return name, write_table(frame.coalesce(1) if single_file else frame,
                                 f"{root.rstrip('/')}/{name}")

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        return dict(pool.map(write, frames.items()))


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "overwrite",
               batch_size: int = 5000, properties: dict[str, str] | None = None) -> None:
    """Write ``df`` to a database table over JDBC, in batched inserts.

    Each task opens its own connection and inserts ``batch_size`` rows per
    round trip; ``numPartitions`` in ``properties`` caps concurrent
    connections.  The JDBC driver jar must be on the cluster's classpath.
    """
    writer = df.write.mode(mode).option("batchsize", batch_size)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.jdbc(url, table)


def read_table(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read a stored table, optionally in a fixed column order."""
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df
