"""Exact rounding of ratios against Python's decimal arithmetic."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from martsmith.functions import cents, from_cents, percent_of, ratio_fixed, rounded_ratio


def expected(num: int, den: int, places: int, factor: int = 1) -> float | None:
    if den == 0:
        return None
    value = Decimal(num * factor) / Decimal(den)
    return float(value.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**15, 10**15), st.integers(-10**6, 10**6)),
                min_size=1, max_size=40))
def test_rounded_ratio_matches_decimal(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = df.select(rounded_ratio(F.col("n"), F.col("d")).alias("r"),
                    rounded_ratio(F.col("n"), F.col("d"), 0).alias("r0"),
                    percent_of(F.col("n"), F.col("d")).alias("p")).collect()
    for (n, d), row in zip(pairs, got):
        assert row["r"] == expected(n, d, 2)
        assert row["r0"] == expected(n, d, 0)
        assert row["p"] == expected(n, d, 2, 100)


def test_ties_round_away_from_zero(spark):
    df = spark.createDataFrame([(1, 8), (-1, 8), (5, 1000), (-5, 1000), (1, 3)], "n long, d long")
    assert [r[0] for r in df.select(rounded_ratio(F.col("n"), F.col("d"))).collect()] == [
        0.13, -0.13, 0.01, -0.01, 0.33]


def test_cents_and_back(spark):
    df = spark.createDataFrame([(12.34,), (0.1 + 0.2,), (-37.22,), (float("nan"),), (None,)],
                               "x double")
    got = df.select(cents("x").alias("c"), from_cents(cents("x")).alias("m")).collect()
    assert [r["c"] for r in got] == [1234, 30, -3722, None, None]
    assert [r["m"] for r in got] == [12.34, 0.3, -37.22, None, None]


def test_fixed_point_ratio(spark):
    df = spark.createDataFrame([(200, 1000), (-1, 3), (5, 0)], "t long, f long")
    got = [r[0] for r in df.select(ratio_fixed(F.col("t"), F.col("f"))).collect()]
    assert got == [200_000_000, -333_333_333, None]
