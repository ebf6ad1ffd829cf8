"""Mobility facts and marts: taxi demand by time, place and payment, routes
and a weekday-mean forecast.

``trip_fact`` keeps every valid trip record (records have no key, so repeats
stay) and decorates it with time buckets, both ends' zone names and a payment
label.  All time buckets use the pickup time.  ``gross_revenue`` and the
fare means are over ``total_amount``.

Scale notes
-----------
* The zone lookup is a fixed-size dimension (one row per location id).  The
  joins leave the broadcast decision to Spark's size check
  (``spark.sql.autoBroadcastJoinThreshold``) so a lookup that ever grew past
  it would fall back to a shuffle join instead of failing.
* A hot pickup zone (one zone can hold a tenth of all trips) only feeds
  ``groupBy`` aggregates, which combine map-side before the shuffle.
* Means of durations are exact: whole seconds and the microseconds left over
  are summed apart, so the sums neither depend on row order nor overflow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martsmith.functions import (MICROS_PER_MINUTE, RATIO_SCALE, cents, from_cents, hour_start,
                                 mean_cents, microseconds_between, money, percent_of, ratio_fixed,
                                 rounded_ratio, weekday_sun0)

# Payment codes of the trip records and their dashboard labels.
PAYMENT_LABELS = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}
OTHER_PAYMENT = "Other"
UNKNOWN = "Unknown"
ROUTE_KEYS = ("pickup_zone", "dropoff_zone", "pickup_borough", "dropoff_borough")
MIN_ROUTE_TRIPS = 200

TRIP_FACT_COLUMNS = (
    "vendorid", "pickup_ts", "dropoff_ts", "trip_date", "pickup_hour_ts", "pickup_hour",
    "pickup_dow", "passenger_count", "trip_distance", "pickup_location_id",
    "dropoff_location_id", "pickup_borough", "pickup_zone", "dropoff_borough", "dropoff_zone",
    "payment_type", "payment_type_label", "fare_amount", "tip_amount", "tolls_amount",
    "total_amount", "congestion_surcharge", "airport_fee", "trip_duration_min", "source_file",
)

def _reject_rules() -> list[tuple[str, Column]]:
    """Rules a trip record must pass to enter the fact, in the order they are checked."""
    return [
        ("missing_pickup", F.col("tpep_pickup_datetime").isNull()),
        ("missing_dropoff", F.col("tpep_dropoff_datetime").isNull()),
        ("bad_total", F.col("total_amount").isNull() | (F.col("total_amount") < 0)),
        ("bad_distance", F.col("trip_distance").isNull() | (F.col("trip_distance") < 0)),
    ]


def reject_reason(rules: list[tuple[str, Column]] | None = None) -> Column:
    """The first rule a conformed trip record breaks, or NULL if it is valid."""
    rules = rules or _reject_rules()
    reason = F.lit(None).cast("string")
    for name, broken in reversed(rules):
        reason = F.when(broken, F.lit(name)).otherwise(reason)
    return reason


def payment_label(code: Column) -> Column:
    label = F.lit(OTHER_PAYMENT)
    for value, text in sorted(PAYMENT_LABELS.items(), reverse=True):
        label = F.when(code == value, F.lit(text)).otherwise(label)
    return label


def unique_zones(zones: DataFrame) -> DataFrame:
    """One (borough, zone) per location id.

    The lookup's ids are unique; stating it as an aggregate on the id lets
    Catalyst drop a zone join entirely from marts that never read zone names
    (a left join to a relation unique on the key cannot change row counts).
    Should an id ever repeat, the smallest (borough, zone) pair is kept, so
    results stay deterministic and trips are never duplicated.
    """
    return (zones.groupBy("location_id")
            .agg(F.min(F.struct("borough", "zone")).alias("names"))
            .select("location_id", "names.borough", "names.zone"))


def valid_trips(trips: DataFrame) -> DataFrame:
    """Conformed trip records that enter the fact."""
    return trips.filter(
        F.col("tpep_pickup_datetime").isNotNull() & F.col("tpep_dropoff_datetime").isNotNull()
        & (F.col("total_amount") >= 0) & (F.col("trip_distance") >= 0))


def trip_fact(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """One row per valid conformed trip record, with buckets, zones and labels.

    Valid means both times present, ``total_amount >= 0`` and
    ``trip_distance >= 0`` (NULL or NaN fails).  Unmatched zones stay NULL.
    Duration is fractional minutes and may be negative.
    """
    lookup = unique_zones(zones)
    pickup_zones = lookup.select(F.col("location_id").alias("pulocationid"),
                                 F.col("borough").alias("pickup_borough"),
                                 F.col("zone").alias("pickup_zone"))
    dropoff_zones = lookup.select(F.col("location_id").alias("dolocationid"),
                                  F.col("borough").alias("dropoff_borough"),
                                  F.col("zone").alias("dropoff_zone"))
    joined = (valid_trips(trips).join(pickup_zones, "pulocationid", "left")
              .join(dropoff_zones, "dolocationid", "left"))
    pickup = F.col("tpep_pickup_datetime")
    duration_us = microseconds_between("tpep_pickup_datetime", "tpep_dropoff_datetime")
    return joined.select(
        F.col("vendorid"),
        pickup.alias("pickup_ts"),
        F.col("tpep_dropoff_datetime").alias("dropoff_ts"),
        F.to_date(pickup).alias("trip_date"),
        hour_start(pickup).alias("pickup_hour_ts"),
        F.hour(pickup).alias("pickup_hour"),
        weekday_sun0(pickup).alias("pickup_dow"),
        F.col("passenger_count"),
        money("trip_distance").alias("trip_distance"),
        F.col("pulocationid").alias("pickup_location_id"),
        F.col("dolocationid").alias("dropoff_location_id"),
        "pickup_borough", "pickup_zone", "dropoff_borough", "dropoff_zone",
        F.col("payment_type"),
        payment_label(F.col("payment_type")).alias("payment_type_label"),
        money("fare_amount").alias("fare_amount"),
        money("tip_amount").alias("tip_amount"),
        money("tolls_amount").alias("tolls_amount"),
        money("total_amount").alias("total_amount"),
        from_cents(F.coalesce(cents("congestion_surcharge"), F.lit(0).cast("bigint")))
        .alias("congestion_surcharge"),
        from_cents(F.coalesce(cents("airport_fee"), F.lit(0).cast("bigint"))).alias("airport_fee"),
        (duration_us / F.lit(float(MICROS_PER_MINUTE))).alias("trip_duration_min"),
        F.col("source_file"))


def trip_rejects(trips: DataFrame) -> DataFrame:
    """Conformed trip records the fact leaves out, with the first broken rule."""
    return (trips.withColumn("reason", reject_reason())
            .filter(F.col("reason").isNotNull()))


def _duration_us() -> Column:
    return microseconds_between("pickup_ts", "dropoff_ts")


def _duration_sums() -> list[Column]:
    """Whole seconds, microseconds left over and the number of known durations."""
    us = _duration_us()
    return [F.sum(F.call_function("div", us, F.lit(1_000_000))).alias("s_sum"),
            F.sum(us % 1_000_000).alias("us_sum"), F.count(us).alias("us_n")]


def _mean_minutes() -> Column:
    """The mean duration from ``_duration_sums``."""
    total = F.col("s_sum").cast("decimal(28,0)") * F.lit(1_000_000).cast("decimal(7,0)") + F.col("us_sum")
    return rounded_ratio(total, F.col("us_n") * F.lit(MICROS_PER_MINUTE))


def kpi_snapshot(fact: DataFrame) -> DataFrame:
    """One row of headline trip KPIs over every fact row (repeats included).

    Every measure is a sum or a count, so the work is two levels of plain
    aggregation: per trip date (partially aggregated on each task, so only
    one small row per date and task is shuffled), then over the dates, which
    also gives the number of distinct dates without a distinct aggregate.
    """
    return kpi_from_days(fact.groupBy("trip_date").agg(*_demand_measures(fact), *_ride_measures(fact)))


def kpi_from_days(per_day: DataFrame) -> DataFrame:
    """``kpi_snapshot`` from one row of sums per trip date."""
    totals = per_day.agg(
        *[F.sum(c).alias(c) for c in ("trips", "revenue", "revenue_n", "dist_sum", "dist_n",
                                      "s_sum", "us_sum", "us_n", "card", "tip_ratio_sum",
                                      "tip_ratio_n")],
        F.count("trip_date").alias("days"))
    n = F.coalesce(F.col("trips"), F.lit(0))
    return totals.select(
        n.cast("bigint").alias("total_trips"),
        mean_cents(F.col("revenue"), F.col("revenue_n")).alias("avg_total_fare"),
        mean_cents(F.col("dist_sum"), F.col("dist_n")).alias("avg_trip_distance"),
        _mean_minutes().alias("avg_trip_duration_min"),
        percent_of(F.col("card"), n).alias("credit_card_share_pct"),
        rounded_ratio(F.col("tip_ratio_sum"), F.col("tip_ratio_n") * F.lit(10 ** RATIO_SCALE),
                      factor=100)
        .alias("avg_tip_pct_on_fare"),
        rounded_ratio(n, F.col("days")).alias("avg_daily_trips"))


def _added_up(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _demand_measures(fact: DataFrame) -> list[Column]:
    """Measures of trips, or of rows in which ``trip_sums`` or ``route_sums`` has summed them up."""
    if "total_of" in fact.columns:
        return _added_up("trips", "revenue", "revenue_n", "s_sum", "us_sum", "us_n")
    return [
        F.count(F.lit(1)).alias("trips"),
        F.sum(cents("total_amount")).alias("revenue"),
        F.count(cents("total_amount")).alias("revenue_n"),
        *_duration_sums(),
    ]


def _ride_measures(fact: DataFrame) -> list[Column]:
    """As ``_demand_measures``."""
    if "total_of" in fact.columns:
        return _added_up("dist_sum", "dist_n", "card", "tip_ratio_sum", "tip_ratio_n")
    tip_ratio = ratio_fixed(cents("tip_amount"), cents("fare_amount"))
    return [
        F.sum(cents("trip_distance")).alias("dist_sum"),
        F.count(cents("trip_distance")).alias("dist_n"),
        F.count_if(F.col("payment_type_label") == "Credit card").alias("card"),
        F.sum(tip_ratio).alias("tip_ratio_sum"),
        F.count(tip_ratio).alias("tip_ratio_n"),
    ]


def hourly_sums(fact: DataFrame) -> DataFrame:
    """Sums per clock hour; those of several sets of trips can be added up."""
    return fact.groupBy("pickup_hour_ts").agg(*_demand_measures(fact))


def hourly_demand(fact: DataFrame) -> DataFrame:
    """Trips, revenue, mean fare and duration per clock hour that has trips."""
    return hourly_from_sums(hourly_sums(fact))


def hourly_from_sums(per_hour: DataFrame) -> DataFrame:
    """``hourly_demand`` from the rows of ``hourly_sums``."""
    return (per_hour.select(
        "pickup_hour_ts",
        F.to_date("pickup_hour_ts").alias("trip_date"),
        F.hour("pickup_hour_ts").alias("pickup_hour"),
        F.col("trips").cast("bigint"),
        from_cents("revenue").alias("gross_revenue"),
        mean_cents(F.col("revenue"), F.col("revenue_n")).alias("avg_fare"),
        _mean_minutes().alias("avg_duration_min"))
        .orderBy("pickup_hour_ts"))


def _or_unknown(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(UNKNOWN)).alias(name)


def daily_borough_demand(fact: DataFrame) -> DataFrame:
    """Trips, revenue and mean fare per pickup date and pickup borough."""
    return boroughs_from_sums(fact.groupBy("trip_date", _or_unknown("pickup_borough")).agg(*_demand_measures(fact)[:3]))


def boroughs_from_sums(per_borough: DataFrame) -> DataFrame:
    """``daily_borough_demand`` from sums per pickup date and borough."""
    return (per_borough
            .select("trip_date", "pickup_borough",
                    F.col("trips").cast("bigint"),
                    from_cents("revenue").alias("gross_revenue"),
                    mean_cents(F.col("revenue"), F.col("revenue_n")).alias("avg_fare"))
            .orderBy("trip_date", "pickup_borough"))


def zone_demand(fact: DataFrame, min_trips: int = 100) -> DataFrame:
    """Trips, revenue and mean duration per pickup zone name and borough."""
    return zones_from_sums(
        fact.groupBy(_or_unknown("pickup_zone"), _or_unknown("pickup_borough")).agg(*_demand_measures(fact)), min_trips)


def zones_from_sums(per_zone: DataFrame, min_trips: int = 100) -> DataFrame:
    """``zone_demand`` from sums per pickup zone name and borough."""
    return (per_zone
            .filter(F.col("trips") >= min_trips)
            .select("pickup_zone", "pickup_borough",
                    F.col("trips").cast("bigint"),
                    from_cents("revenue").alias("gross_revenue"),
                    _mean_minutes().alias("avg_duration_min"))
            .orderBy(F.col("trips").desc(), "pickup_zone", "pickup_borough"))


def payment_mix(fact: DataFrame) -> DataFrame:
    """Trips, trip share (by count) and revenue per payment label."""
    return payment_shares(fact.groupBy("payment_type_label").agg(*_demand_measures(fact)[:2]))


def payment_shares(by_label: DataFrame) -> DataFrame:
    """``payment_mix`` from trips and revenue (cents) per label."""
    total = F.sum("trips").over(Window.partitionBy())  # a few labels
    return (by_label.select(
        "payment_type_label",
        F.col("trips").cast("bigint"),
        percent_of(F.col("trips"), total).alias("trips_share_pct"),
        from_cents(F.coalesce(F.col("revenue"), F.lit(0).cast("bigint"))).alias("gross_revenue"))
        .orderBy(F.col("trips").desc(), "payment_type_label"))


def trip_totals(fact: DataFrame) -> DataFrame:
    """Trips and revenue (cents) per clock hour, borough, payment label and route, in one pass.

    ``total_of`` names the grouping of a row: ``hour``, ``borough``,
    ``payment`` or ``route``; columns outside it are NULL.  The result is
    bounded by hours and pairs of zones, not by trips.
    """
    return _totals_of(fact, {"hour": ["pickup_hour_ts"], "borough": ["pickup_borough"],
                             "payment": ["payment_type_label"], "route": [*ROUTE_KEYS]}, _demand_measures(fact)[:3])


def _totals_of(fact: DataFrame, groupings: dict[str, list[str]], measures: list[Column]) -> DataFrame:
    """Measures for several groupings in one pass; ``total_of`` names the grouping of a row."""
    keys = list(dict.fromkeys(column for columns in groupings.values() for column in columns))
    rows = fact.withColumns({k: F.coalesce(F.col(k), F.lit(UNKNOWN)) for k in ROUTE_KEYS})
    total_of = F.lit(None).cast("string")
    for name, columns in groupings.items():
        left_out = sum(1 << i for i, key in enumerate(reversed(keys)) if key not in columns)
        total_of = F.when(F.grouping_id() == left_out, name).otherwise(total_of)
    return (rows.groupingSets([[F.col(c) for c in columns] for columns in groupings.values()], *keys)
            .agg(total_of.alias("total_of"), *measures))


def trip_sums(fact: DataFrame) -> DataFrame:
    """Trips summed up per clock hour, borough and day, and payment label, in one pass.

    ``total_of`` names the grouping of a row: ``hour``, ``borough`` or ``payment``.  The
    marts that group by these columns take the rows of one grouping in place of the fact.
    """
    return _totals_of(fact, {"hour": ["pickup_hour_ts"], "borough": ["trip_date", "pickup_borough"],
                             "payment": ["payment_type_label"]}, [*_demand_measures(fact), *_ride_measures(fact)])


def route_sums(fact: DataFrame) -> DataFrame:
    """Trips summed up per route, which ``zone_demand`` and ``top_routes`` take in place of the fact.

    Routes are many, so they have a pass of their own, which shuffles no measures but theirs.
    Rows that are summed up per route already are returned as they are.
    """
    if "total_of" in fact.columns:
        return fact
    return (fact.groupBy(*[_or_unknown(k) for k in ROUTE_KEYS]).agg(*_demand_measures(fact))
            .withColumn("total_of", F.lit("route")))


#: What the marts are added up from: one set of sums for each of these groupings.
MART_SUMS = {"day": ["trip_date"], "hour": ["pickup_hour_ts"], "borough": ["trip_date", "pickup_borough"],
             "payment": ["payment_type_label"], "route": [*ROUTE_KEYS]}


def file_sums(fact: DataFrame) -> DataFrame:
    """Sums of all marts for each source file, in one pass over the trips."""
    return _totals_of(fact, {name: ["source_file", *keys] for name, keys in MART_SUMS.items()},
                      [*_demand_measures(fact), *_ride_measures(fact)])


def marts_from_sums(sums: DataFrame) -> dict[str, DataFrame]:
    """The seven marts from the rows of ``file_sums`` of any number of files, each file once."""
    measures = [c for c in sums.columns if c not in {"source_file", "total_of"}.union(*MART_SUMS.values())]

    def total(name: str, keys: list[str] | None = None) -> DataFrame:
        return sums.filter(F.col("total_of") == name).groupBy(*(keys or MART_SUMS[name])).agg(*[F.sum(c).alias(c) for c in measures])

    return {
        "mobility_kpi_snapshot": kpi_from_days(total("day")),
        "hourly_demand": hourly_from_sums(total("hour")),
        "daily_borough_demand": boroughs_from_sums(total("borough")),
        "zone_demand": zones_from_sums(total("route", ["pickup_zone", "pickup_borough"])),
        "trip_payment_mix": payment_shares(total("payment")),
        "top_routes": routes_from_sums(total("route")),
        "weekday_forecast_7d": forecast_from_daily(total("day").select("trip_date", "trips")),
    }


def top_routes(fact: DataFrame, min_trips: int = MIN_ROUTE_TRIPS) -> DataFrame:
    """Directed zone-to-zone routes by name with at least ``min_trips`` trips."""
    return routes_from_sums(route_sums(fact), min_trips)


def routes_from_sums(per_route: DataFrame, min_trips: int = MIN_ROUTE_TRIPS) -> DataFrame:
    """``top_routes`` from sums per route."""
    return (per_route
            .filter(F.col("trips") >= min_trips)
            .select("pickup_zone", "dropoff_zone", "pickup_borough", "dropoff_borough",
                    F.col("trips").cast("bigint"),
                    mean_cents(F.col("revenue"), F.col("revenue_n")).alias("avg_fare"),
                    _mean_minutes().alias("avg_duration_min"))
            .orderBy(F.col("trips").desc(), "pickup_zone", "dropoff_zone", "pickup_borough",
                     "dropoff_borough"))


def daily_trips(fact: DataFrame) -> DataFrame:
    """Trips per trip date, for dates that have trips."""
    return fact.groupBy("trip_date").agg(_demand_measures(fact)[0])


def weekday_means(daily: DataFrame) -> DataFrame:
    """Mean daily trips per weekday (0 = Sunday), rounded to a whole number, and its latest date."""
    return (daily.groupBy(weekday_sun0("trip_date").alias("dow"))
            .agg(F.sum("trips").alias("trip_sum"), F.count(F.lit(1)).alias("days"),
                 F.max("trip_date").alias("latest"))
            .select("dow", "latest", rounded_ratio(F.col("trip_sum"), F.col("days"), 0)
                    .cast("bigint").alias("forecast_trips")))


def forecast_next_days(fact: DataFrame, horizon: int = 7) -> DataFrame:
    """Forecast for the ``horizon`` days after the latest trip date.

    Each day gets the historical mean of daily trips on its weekday; a
    weekday without history has no row.
    """
    return forecast_from_daily(daily_trips(fact), horizon)


def forecast_from_daily(daily: DataFrame, horizon: int = 7) -> DataFrame:
    """``forecast_next_days`` from one row per trip date."""
    return (weekday_means(daily)
            .withColumn("latest", F.max("latest").over(Window.partitionBy()))  # seven weekdays
            .withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
            .withColumn("forecast_date", F.date_add("latest", F.col("ahead")))
            .filter(weekday_sun0("forecast_date") == F.col("dow"))
            .select("forecast_date", "dow", "forecast_trips")
            .orderBy("forecast_date"))


def forecast_backtest(fact: DataFrame, test_days: int = 7) -> DataFrame:
    """The weekday-mean forecast checked on the latest ``test_days`` dates.

    History is every earlier date that has trips; the error is forecast
    minus actual (NULL when the weekday has no history).
    """
    daily = daily_trips(fact)
    newest_first = Window.orderBy(F.col("trip_date").desc())
    same_weekday = Window.partitionBy("dow")
    known = F.when(F.col("rank") > test_days, F.col("trips"))
    return (daily.select("trip_date", "trips", F.row_number().over(newest_first).alias("rank"),
                         weekday_sun0("trip_date").alias("dow"))
            .withColumn("forecast_trips", rounded_ratio(F.sum(known).over(same_weekday),
                                                        F.count(known).over(same_weekday), 0).cast("bigint"))
            .filter(F.col("rank") <= test_days)
            .select("trip_date", "dow",
                    F.col("trips").cast("bigint").alias("actual_trips"),
                    F.col("forecast_trips"),
                    (F.col("forecast_trips") - F.col("trips")).cast("bigint").alias("error"))
            .orderBy("trip_date"))


def stray_date_trips(fact: DataFrame) -> DataFrame:
    """Valid trips whose pickup date is outside the month named by their file."""
    file_month = F.regexp_extract("source_file", r"_tripdata_(\d{4}-\d{2})\.parquet$", 1)
    return (fact.select("source_file", "trip_date", file_month.alias("file_month"))
            .filter((F.col("file_month") != "")
                    & (F.date_format("trip_date", "yyyy-MM") != F.col("file_month")))
            .groupBy("source_file", "trip_date")
            .agg(F.count(F.lit(1)).cast("bigint").alias("trips"))
            .orderBy("source_file", "trip_date"))


def zone_hour_demand(fact: DataFrame) -> DataFrame:
    """Trips, revenue and mean duration per pickup zone name, borough and hour
    of day, for a zone-level demand heat map.  NULL names become 'Unknown'."""
    return (fact.groupBy(_or_unknown("pickup_zone"), _or_unknown("pickup_borough"), "pickup_hour")
            .agg(*_demand_measures(fact))
            .select("pickup_zone", "pickup_borough", "pickup_hour",
                    F.col("trips").cast("bigint"),
                    from_cents("revenue").alias("gross_revenue"),
                    _mean_minutes().alias("avg_duration_min"))
            .orderBy("pickup_zone", "pickup_borough", "pickup_hour"))
