"""CSV files with quoted line breaks, read by many tasks."""

from __future__ import annotations

import csv
import random

import pytest
from pyspark.sql import functions as F

from martsmith.sources.csv import read_csv_table


@pytest.fixture()
def small_splits(spark):
    """Splits of 2 kB, so that small files have many."""
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = {name: spark.conf.get(name) for name in names}
    for name in names:
        spark.conf.set(name, "2000")
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def write(path: str, rows: list[list[str]], end: str = "\n") -> None:
    with open(path, "w", encoding="utf-8", newline="") as out:
        csv.writer(out, lineterminator=end).writerows(rows)


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_split_files_keep_their_rows(spark, scratch, small_splits, end):
    pick = random.Random(6)
    cells = ["plain", "", "a,b", 'say ""hi""', "two\nlines", "cr\r\nlf", "\n\n", '"', "é日", " blanks ", "x" * 50, 'end"\n"', "N/A"]
    rows = {f: [[f"{f}{n}", pick.choice(cells), pick.choice(cells) * pick.choice([1, 1, 3])] for n in range(800)] for f in "ab"}
    rows["a"][400][1] = "long\n" * 2000  # longer than several splits
    for name, part in rows.items():
        write(f"{scratch}/{name}.csv", [["id", " Text", 'Third\n"one"'], *part], end)
    table = read_csv_table(spark, scratch, infer_types=False)
    assert table.columns == ["id", "text", 'third\n"one"']
    expected = sorted([c if c not in ("", "N/A") else None for c in row] for part in rows.values() for row in part)
    got = sorted((list(row) for row in table.collect()), key=lambda row: row[0])
    assert got == sorted(expected, key=lambda row: row[0])
    tasks = table.groupBy(F.spark_partition_id().alias("task")).count().collect()
    assert len(tasks) > 20 and max(row["count"] for row in tasks) < 400


def test_quotes_inside_unquoted_text_are_read_by_one_task(spark, scratch, small_splits):
    lines = ["id,size"] + [f'{n},{n}" wide' for n in range(900)]
    with open(f"{scratch}/t.csv", "w", encoding="utf-8") as out:
        out.write("\n".join(lines))
    assert {row.size for row in read_csv_table(spark, f"{scratch}/t.csv").collect()} == {f'{n}" wide' for n in range(900)}
