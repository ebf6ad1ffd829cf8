from __future__ import annotations

from statistics import median


from martsmith.operators.fares import learn_fares, quote_fares
from martsmith.plans.mobility_jobs import fare_quotes
from martsmith.plans.mobility_queries import trip_fact

RIDES = "pickup_location_id bigint, dropoff_location_id bigint, total_amount double"


def test_prices_add_up_by_place(spark):
    # Made-up rides: 10 from most places, 30 more from place 2, and 5 more to place 9.
    rides = [(p, d, 10.0 + 30 * (p == 2) + 5 * (d == 9)) for p in (1, 2, 3, 4) for d in (7, 8, 9) for _ in range(5)]
    fares = learn_fares(spark.createDataFrame(rides, RIDES), min_rides=15)
    asked = spark.createDataFrame([(2, 9, 1.0), (1, 7, 2.0), (50, 9, 3.0), (50, None, 4.0), (None, 60, 5.0)], RIDES)
    got = {r.total_amount: r.quoted_total for r in quote_fares(asked, fares).collect()}
    assert got == {1.0: 45.0, 2.0: 10.0, 3.0: 15.0, 4.0: 10.0, 5.0: 10.0}
    nothing = learn_fares(spark.createDataFrame([], RIDES))
    assert nothing.count() == 0 and quote_fares(asked, nothing).count() == 0


def test_quotes_beat_the_median_price(spark, sf001):
    quotes = fare_quotes(spark, sf001).collect()
    fact = trip_fact(spark, sf001).select("source_file", "total_amount").collect()
    last = max(r.source_file for r in fact)
    usual = median(r.total_amount for r in fact if r.source_file != last)
    asked = [r.total_amount for r in fact if r.source_file == last]
    assert sorted(asked) == sorted(r.total_amount for r in quotes)
    plain = sum(abs(a - usual) for a in asked)
    assert sum(abs(r.total_amount - r.quoted_total) for r in quotes) <= 0.98 * plain
    assert min(r.quoted_total for r in quotes) >= 0
