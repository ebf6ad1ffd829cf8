"""CSV exports with a header row, read the way a spreadsheet-style reader does.

Quoted fields may hold commas, doubled quotes and line breaks.  Header names
are trimmed and lower-cased (a leading byte-order mark is dropped).  The
text tokens below become NULL, as they do in common spreadsheet and data
frame readers, so a zone file's ``N/A`` service zone reads as missing.

A large file is read by many tasks even if quoted text holds line breaks.  A
first pass counts the quotes in each split of a file; the sum over the splits
before it tells whether a split begins inside quotes, and so where its
first record begins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# Whole-cell text values read as missing (besides the empty string).
NULL_TOKENS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)


_OPTIONS = {"escape": '"', "quote": '"', "mode": "PERMISSIVE", "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false"}


def null_tokens_to_null(col: Column) -> Column:
    """NULL for the empty string and every missing-value token, else the text."""
    return F.when(col.isin("", *NULL_TOKENS), F.lit(None).cast("string")).otherwise(col)


def clean_header(name: str) -> str:
    return name.lstrip("﻿").strip().lower()


def read_csv_table(spark: SparkSession, path: str, schema: StructType | None = None,
                   multiline: bool = True, infer_types: bool = True) -> DataFrame:
    """Read a CSV with a header, normalizing names and missing-value tokens.

    ``multiline`` keeps quoted line breaks inside one row.  It costs a first pass
    over the file to find out where records begin, so turn it off for files that
    are known to have none.  With ``schema`` the named columns are cast to the
    given types (unparsable values become NULL); otherwise types are inferred
    when ``infer_types`` is set.
    """
    raw = spark.read.options(**_OPTIONS, header=True, multiLine=multiline).csv(path)
    splits = _split_states(spark, path) if multiline else None
    if splits:
        cells = F.from_csv("record", ", ".join(f"c{n} string" for n in range(len(raw.columns))), {**_OPTIONS, "multiLine": "true"})
        raw = _records(spark, path, splits).select(cells.alias("cells")).select("cells.*").toDF(*raw.columns)
    df = raw.toDF(*[clean_header(c) for c in raw.columns])
    df = df.select([null_tokens_to_null(F.col(f"`{c}`")).alias(c) for c in df.columns])
    if schema is not None:
        wanted = {f.name.lower(): f.dataType for f in schema.fields}
        df = df.select([F.col(f"`{c}`").try_cast(wanted[c]).alias(c) if c in wanted
                        else F.col(f"`{c}`") for c in df.columns])
    elif infer_types:
        df = _infer(df)
    return df


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of all files with the split that they begin in, in order within a split."""
    return spark.read.text(path, lineSep="\n").select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))


def _split_states(spark: SparkSession, path: str) -> dict[tuple[str, int], tuple[bool, int]] | None:
    """For each split, whether it begins inside quotes, and the split where that record began.

    None if splitting gains nothing, because every file is one split, or is not
    safe: quotes that stand inside unquoted text do not come in pairs.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    splits = _lines(spark, path).groupBy("file", "start").agg(
        F.sum(quotes).alias("quotes"), F.max(quotes % 2).alias("odd"), F.bool_or(F.col("value").rlike('[^",\r]"[^",\r]')).alias("stray"))
    before = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    opened = F.last(F.when(F.col("odd") == 1, F.col("start")), ignorenulls=True).over(before)
    rows = splits.select("file", "start", "quotes", "stray", F.coalesce(F.sum("quotes").over(before), F.lit(0)).alias("sum"),
                         F.coalesce(opened, F.lit(0)).alias("opened")).collect()  # one row for each split
    last = {row.file: row.sum + row.quotes for row in sorted(rows, key=lambda row: row.start)}
    if len(rows) == len(last) or any(row.stray for row in rows) or any(total % 2 for total in last.values()):
        return None
    return {(row.file, row.start): (row.sum % 2 == 1, row.opened) for row in rows}


def _records(spark: SparkSession, path: str, splits: dict[tuple[str, int], tuple[bool, int]]) -> DataFrame:
    """The records of all files as text, without headers and empty lines: (``record``)."""
    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, inside, parts, key = None, False, [], None

        def table(records: pa.Array | list[str], opened: int | None = None) -> pa.RecordBatch:
            n = len(records)
            return pa.RecordBatch.from_arrays(
                [pa.array(records, pa.string()), pa.array([split and split[0]] * n, pa.string()),
                 pa.array([opened] * n, pa.int64()), pa.array([split and split[1]] * n, pa.int64())],
                ["record", "file", "opened", "start"])

        for batch in batches:
            starts = np.asarray(batch["start"])
            files = batch["file"].dictionary_encode().indices.to_numpy()
            cuts = np.flatnonzero((np.diff(starts) != 0) | (np.diff(files) != 0)) + 1
            for low, high in zip([0, *cuts], [*cuts, len(starts)]):
                if low == high:
                    continue
                found = (batch["file"][int(low)].as_py(), int(starts[low]))
                header = False
                if found != split:
                    if parts:  # the record goes on in the next split
                        yield table(["\n".join(parts)], split[1] if key is None else key)
                    split, parts = found, []
                    inside, opened = splits[split]
                    key = opened if inside else None
                    header = split[1] == 0
                lines = batch["value"].slice(low, high - low)
                odd = np.asarray(pc.count_substring(lines, '"')) % 2 == 1
                after = (np.cumsum(odd) + inside) % 2 == 1
                before = np.append(inside, after[:-1])
                whole = ~before & ~odd
                records = []
                for n in np.flatnonzero(~whole).tolist():
                    parts.append(lines[n].as_py())
                    if not after[n]:
                        if key is None:
                            records.append("\n".join(parts))
                        else:  # the end of a record of an earlier split
                            yield table(["\n".join(parts)], key)
                        parts, key = [], None
                if header and whole[0]:
                    whole[0] = False
                elif header:
                    records = records[1:]
                inside = bool(after[-1])
                yield table(lines.filter(pa.array(whole)))
                yield table(records)
        if parts:
            yield table(["\n".join(parts)], split[1] if key is None else key)

    found = _lines(spark, path).mapInArrow(assemble, "record string, file string, opened long, start long")
    cut = found.filter("opened is not null").groupBy("file", "opened").agg(
        F.array_sort(F.collect_list(F.struct("start", "record"))).alias("parts"))
    whole = found.filter("opened is null").select("record").union(cut.select(F.array_join("parts.record", "\n")))
    return whole.select(F.regexp_replace("record", "\r$", "").alias("record")).filter("record <> ''")


def _infer(df: DataFrame) -> DataFrame:
    """Cast each text column to bigint, double or timestamp when every value parses."""
    probes = []
    for c in df.columns:
        col = F.col(f"`{c}`")
        for kind in ("bigint", "double", "timestamp_ntz"):
            probes.append(F.count_if(col.isNotNull() & col.try_cast(kind).isNull())
                          .alias(f"{kind}__{c}"))
    if not probes:
        return df
    bad = df.agg(*probes).first().asDict()
    out = []
    for c in df.columns:
        kind = None if _is_text_id(df, c) else next(
            (k for k in ("bigint", "double", "timestamp_ntz") if bad[f"{k}__{c}"] == 0), None)
        col = F.col(f"`{c}`")
        out.append(col.try_cast(kind).alias(c) if kind else col.cast(StringType()).alias(c))
    return df.select(out)


def _is_text_id(df: DataFrame, column: str) -> bool:
    """Codes such as zip prefixes keep their leading zeros as text."""
    return column.endswith(("_prefix", "_id"))
