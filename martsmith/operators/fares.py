"""Quote the total price of a ride before it starts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martsmith.functions import money

#: A place with fewer rides has no price of its own.
MIN_RIDES = 20


def learn_fares(history: DataFrame, min_rides: int = MIN_RIDES) -> DataFrame:
    """Prices learned from earlier rides: ``place`` (all, pickup or dropoff), ``location_id`` and ``amount``.

    The amount for all places is the median price.  That of a pickup place is
    how far its median lies from there, and that of a drop-off place how far
    the rides to it lie, in the median, from what their pickup places explain.
    There is a row for each place at most; without history there is none.
    """
    def median(amount: str) -> Column:
        return F.percentile_approx(amount, 0.5, 10_000)

    def of_places(place: str, amount: str, rides: DataFrame) -> DataFrame:
        return (rides.groupBy(F.col(f"{place}_location_id").alias("location_id"))
                .agg(F.count(F.lit(1)).alias("rides"), median(amount).alias("amount"))
                .filter((F.col("rides") >= min_rides) & F.col("location_id").isNotNull())
                .select(F.lit(place).alias("place"), "location_id", "amount"))

    overall = history.agg(median("total_amount").alias("amount")).filter("amount is not null")
    rides = history.select("pickup_location_id", "dropoff_location_id",
                           (F.col("total_amount") - overall.scalar()).alias("above"))
    pickups = of_places("pickup", "above", rides)
    explained = pickups.select(F.col("location_id").alias("pickup_location_id"), "amount")
    rest = rides.join(explained, "pickup_location_id", "left").withColumn(
        "rest", F.col("above") - F.coalesce("amount", F.lit(0.0)))
    everywhere = overall.select(F.lit("all").alias("place"), F.lit(None).cast("bigint").alias("location_id"), "amount")
    return everywhere.union(pickups).union(of_places("dropoff", "rest", rest))


def quote_fares(rides: DataFrame, fares: DataFrame) -> DataFrame:
    """Add ``quoted_total`` to rides, from their two places alone; no rows if nothing was learned."""
    def of(place: str) -> DataFrame:
        return fares.filter(F.col("place") == place).select(
            F.col("location_id").alias(f"{place}_location_id"), F.col("amount").alias(f"{place}_amount"))

    base = fares.filter("place = 'all'").select("amount").scalar()
    total = base + F.coalesce("pickup_amount", F.lit(0.0)) + F.coalesce("dropoff_amount", F.lit(0.0))
    return (rides.join(of("pickup"), "pickup_location_id", "left").join(of("dropoff"), "dropoff_location_id", "left")
            .select(*[rides[c] for c in rides.columns], money(F.greatest(total, F.lit(0.0))).alias("quoted_total"), base.alias("base"))
            .filter("base is not null").drop("base"))
