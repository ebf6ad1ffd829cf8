"""CSV export of small marts for a dashboard tool.

Each mart becomes one CSV file with a header, in the mart's sort order.  The
marts exported are aggregates whose size is bounded by calendar hours, days,
zones or payment labels, never by the number of trips, so writing each
through a single task is safe; the fact table is never exported this way.

Values are written the way a spreadsheet reads them back: quotes are doubled
(not backslash-escaped), spaces are kept, timestamps use a space instead of
``T``, and doubles are printed in plain notation (``10449702.42`` rather than
``1.044970242E7``).  NULL is an empty field, an empty string is ``""``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def _plain_number(col: Column) -> Column:
    text = col.cast("decimal(38,18)").cast("string")
    return F.regexp_replace(F.regexp_replace(text, r"(\.\d*?)0+$", "$1"), r"\.$", "")


def csv_ready(df: DataFrame) -> DataFrame:
    """Doubles as plain decimal text; other columns unchanged."""
    cols = []
    for field in df.schema.fields:
        col = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (DoubleType, FloatType)):
            cols.append(_plain_number(col).alias(field.name))
        else:
            cols.append(col)
    return df.select(cols)


def export_csv(marts: Mapping[str, DataFrame], out_dir: str,
               sort_by: Mapping[str, Sequence[str]] | None = None) -> list[tuple[str, str, int]]:
    """Write each mart to ``<out_dir>/<name>/`` as one header CSV file.

    Stops at the first error (it propagates).  Returns (name, folder, rows).
    """
    written = []
    for name, mart in marts.items():
        folder = f"{out_dir.rstrip('/')}/{name}"
        order, seen = list((sort_by or {}).get(name, ())), Observation()
        # One task writes the file, so it can sort the rows, too.
        frame = csv_ready(mart).observe(seen, F.count(F.lit(1)).alias("rows")).coalesce(1)
        if order:
            frame = frame.sortWithinPartitions(*order)
        (frame.write.mode("overwrite")
         .option("header", True)
         .option("escape", '"')
         .option("quote", '"')
         .option("ignoreLeadingWhiteSpace", False)
         .option("ignoreTrailingWhiteSpace", False)
         .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
         .option("timestampFormat", "yyyy-MM-dd HH:mm:ss")
         .option("dateFormat", "yyyy-MM-dd")
         .csv(folder))
        written.append((name, folder, int(seen.get["rows"])))
    return written
