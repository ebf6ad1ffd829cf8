"""Data-quality checks: row counts, smoke validation and key violations.

Counts are plain aggregates, so they run as one partial-plus-final
aggregation per table.  Validation counts each object on its own so that one
failing object does not hide the others: every check is attempted and its
error, if any, is reported.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

VALIDATION_SCHEMA = StructType([
    StructField("name", StringType()),
    StructField("rows", LongType()),
    StructField("passed", BooleanType()),
    StructField("error", StringType()),
])


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One (table_name, rows) row per table, zero counts included."""
    parts = [df.agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
             .select(F.lit(name).alias("table_name"), "rows")
             for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _check(name: str, build: Callable[[], DataFrame]) -> tuple:
    try:
        rows = build().count()
        return name, int(rows), rows > 0, None
    except Exception as exc:  # every check is attempted; the failure is reported
        return name, None, False, str(exc).strip() or type(exc).__name__


def validate(spark: SparkSession, checks: Mapping[str, Callable[[], DataFrame]],
             parallelism: int = 4) -> DataFrame:
    """Count every object; an empty object or one that fails to read fails.

    The counts run as concurrent Spark jobs (every check is attempted
    anyway).  Returns (name, rows, passed, error) in the order of ``checks``.
    """
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        results = list(pool.map(lambda item: _check(*item), checks.items()))
    return spark.createDataFrame(results, VALIDATION_SCHEMA)


def all_passed(report: DataFrame) -> bool:
    """Whether every validation row passed (the report is a handful of rows)."""
    return report.filter(~F.coalesce(F.col("passed"), F.lit(False))).limit(1).count() == 0


def key_violations(keyed: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """Key values that are NULL or appear on more than one row.

    ``keyed`` lists (table_name, table, key column).  Returns (table_name,
    key_value, rows); a NULL key forms its own group.
    """
    parts = []
    for table_name, df, key in keyed:
        groups = (df.groupBy(F.col(key).cast("string").alias("key_value"))
                  .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
                  .filter(F.col("key_value").isNull() | (F.col("rows") > 1)))
        parts.append(groups.select(F.lit(table_name).alias("table_name"), "key_value", "rows"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """What each column of some tables holds: one row per table and column.

    ``rows`` counts all rows, ``filled`` those with a value and
    ``distinct_values`` different values.  ``chars`` is the number of code
    points of a text column and NULL for other types.  Values are counted
    where they are read before they are shuffled, so common ones are no burden.
    """
    parts = []
    for table, df in tables.items():
        def cell(field: StructField, value: Column, n: int) -> Column:
            return F.struct(F.lit(table).alias("table_name"), F.lit(field.name).alias("column_name"),
                            F.lit(field.dataType.typeName() == "string").alias("is_text"),
                            value.cast("string").alias("value"), F.lit(n).cast("bigint").alias("n"))

        # Adding 0 gives both zeros of a floating-point column one text.
        cells = [cell(f, F.col(f"`{f.name}`") + 0 if f.dataType.typeName() in ("double", "float") else F.col(f"`{f.name}`"), 1)
                 for f in df.schema.fields]
        parts.append(df.select(F.inline(F.array(*cells))))
        names = [cell(f, F.lit(None), 0) for f in df.schema.fields]  # columns of empty tables are listed too
        parts.append(df.sparkSession.range(1).select(F.inline(F.array(*names))))
    keys = ["table_name", "column_name", "is_text"]
    counted = reduce(DataFrame.union, parts).groupBy(*keys, "value").agg(F.sum("n").alias("n"))
    filled = F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)
    return (counted.groupBy(*keys)
            .agg(F.sum("n").alias("rows"), F.sum(filled).alias("filled"), F.count("value").alias("distinct_values"),
                 F.sum(F.coalesce(F.col("n") * F.length("value"), F.lit(0))).alias("chars"))
            .select("table_name", "column_name", "rows", "filled", "distinct_values",
                    F.when(F.col("is_text"), F.col("chars")).alias("chars")))
