"""Figures to plan with: taxis needed at once, open orders, free-shipping limits.

Each of these counts something that lasts: a ride, a wait, a range of limits.
A span adds to a count where it begins and takes away where it ends, so rows
are first summed per place of change, however long their spans are, and only
these sums are added up in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martsmith.functions import cents, from_cents, microseconds_between, rounded_ratio
from martsmith.functions.calendar import hour_start
from martsmith.session import stored

MICROS_PER_HOUR = 3_600_000_000
BACKLOG_STAGES = ("approval", "handover", "transit")
#: Free-shipping limits to compare: every 10 up to 1000, in cents.
LIMIT_STEP, LIMITS = 1000, 100


def taxis_in_use(fact: DataFrame) -> DataFrame:
    """The most and the mean taxis with passengers in every clock hour, per pickup borough and overall.

    A ride counts from its pickup until just before its drop-off, in the
    borough it began in; rows for all boroughs together have none.  Hours in
    which no taxi was taken are left out.
    """
    hour = F.expr("interval 1 hour")
    changes = [F.struct(borough.alias("pickup_borough"), F.col(end).alias("ts"), F.lit(change).alias("change"))
               for borough in (F.coalesce("pickup_borough", F.lit("Unknown")), F.lit(None).cast("string"))
               for end, change in (("pickup_ts", 1), ("dropoff_ts", -1))]
    moments = (fact.filter("dropoff_ts > pickup_ts").select(F.inline(F.array(*changes)))
               .groupBy("pickup_borough", hour_start("ts").alias("hour_ts"), "ts").agg(F.sum("change").alias("change")))
    # Within an hour, taxis are counted from those at its start; few rows are left for the sum over hours.
    inside = Window.partitionBy("pickup_borough", "hour_ts").orderBy("ts")
    hours = (moments.withColumn("taken", F.sum("change").over(inside))
             .groupBy("pickup_borough", "hour_ts")
             .agg(F.sum("change").alias("change"), F.max("taken").alias("most"), F.min("ts").alias("first"),
                  F.sum(F.col("change") * microseconds_between(F.col("ts"), F.col("hour_ts") + hour)).alias("time")))
    by_hour = Window.partitionBy("pickup_borough").orderBy("hour_ts")
    hours = (hours.withColumn("after", F.sum("change").over(by_hour)).withColumn("next", F.lead("hour_ts").over(by_hour))
             .withColumn("before", F.col("after") - F.col("change")))
    peak = F.greatest(F.col("before") + F.col("most"), F.when(F.col("first") > F.col("hour_ts"), F.col("before")))
    here = F.struct("hour_ts", peak.alias("peak_taxis"), (F.col("before") * MICROS_PER_HOUR + F.col("time")).alias("time"))
    # Hours without a pickup or drop-off, in which rides go on.
    quiet = F.when((F.col("after") > 0) & (F.col("next") > F.col("hour_ts") + hour),
                   F.sequence(F.col("hour_ts") + hour, F.col("next") - hour, hour))
    on = F.transform(quiet, lambda h: F.struct(
        h.alias("hour_ts"), F.col("after").alias("peak_taxis"), (F.col("after") * MICROS_PER_HOUR).alias("time")))
    return (hours.select("pickup_borough", F.explode(F.concat(F.array(here), F.coalesce(on, F.array()))).alias("h"))
            .filter("h.peak_taxis > 0")
            .select("pickup_borough", "h.hour_ts", "h.peak_taxis",
                    rounded_ratio(F.col("h.time"), F.lit(MICROS_PER_HOUR)).alias("avg_taxis"))
            .orderBy("pickup_borough", "hour_ts"))


def order_backlog_daily(fact: DataFrame) -> DataFrame:
    """Orders still open at the end of every day by stage, and those past their promised date.

    Days run from the first to the last purchase.  Orders that were canceled or
    unavailable, or delivered at an unknown time, are never open.
    """
    never = F.lit("9999-12-31").cast("date")
    bought, approved, handed, done = (
        F.coalesce(F.to_date(c), never) for c in ("purchase_ts", "approved_ts", "carrier_ts", "delivered_ts"))
    promised = F.coalesce(F.to_date("estimated_delivery_ts"), never)
    status = F.coalesce("order_status", F.lit(""))
    counted = ~status.isin("canceled", "unavailable") & ~((status == "delivered") & F.col("delivered_ts").isNull())
    spans = {"approval": (bought, F.least(approved, done)),
             "handover": (F.greatest(bought, approved), F.least(handed, done)),
             "transit": (F.greatest(bought, approved, handed), done)}

    def change(stage: str, day: Column, when: Column, open_orders: int, overdue: int, bought: int = 0) -> Column:
        return F.when(when, F.struct(F.lit(stage).alias("stage"), day.alias("day"), F.lit(open_orders).alias("open"),
                                     F.lit(overdue).alias("overdue"), F.lit(bought).alias("bought")))

    changes = [change(BACKLOG_STAGES[0], bought, F.lit(True), 0, 0, 1)]
    for stage, (start, end) in spans.items():
        late = F.greatest(start, promised)
        changes += [change(stage, start, counted & (start < end), 1, 0), change(stage, end, counted & (start < end), -1, 0),
                    change(stage, late, counted & (late < end), 0, 1), change(stage, end, counted & (late < end), 0, -1)]
    per_day = stored(  # one row for each stage and day, read twice
        fact.filter("purchase_ts is not null").select(F.inline(F.array_compact(F.array(*changes))))
        .groupBy("stage", "day").agg(*[F.sum(c).alias(c) for c in ("open", "overdue", "bought")]))
    days = (per_day.filter("bought > 0").agg(F.sequence(F.min("day"), F.max("day")).alias("days"))
            .select(F.explode("days").alias("day"))
            .select("day", F.explode(F.array(*map(F.lit, BACKLOG_STAGES))).alias("stage")))
    until = Window.partitionBy("stage").orderBy("day")
    return (days.join(per_day, ["day", "stage"], "left")
            .select("day", "stage", F.coalesce(F.sum("open").over(until), F.lit(0)).alias("open_orders"),
                    F.coalesce(F.sum("overdue").over(until), F.lit(0)).alias("overdue_orders"))
            .orderBy("day", "stage"))


def shipping_threshold_plan(fact: DataFrame) -> DataFrame:
    """What free shipping from each order value on would cost, and which orders it could lift.

    An order can be lifted if what it lacks is at most its own freight.
    """
    spark = fact.sparkSession
    orders = fact.filter("order_status = 'delivered'").select(
        cents("item_revenue").alias("value"), cents("freight_value").alias("freight"))
    reached = F.least(F.call_function("div", F.col("value"), F.lit(LIMIT_STEP)), F.lit(LIMITS))
    lifted = F.least(F.call_function("div", F.col("value") + F.col("freight"), F.lit(LIMIT_STEP)), F.lit(LIMITS))
    none = F.lit(0).cast("bigint")

    def change(step: Column, qualify: int, freight: Column, topup: int, value: Column) -> Column:
        return F.struct(step.cast("int").alias("step"), F.lit(qualify).alias("qualify"), freight.alias("freight"),
                        F.lit(topup).alias("topup"), value.alias("value"))

    # Limits up to the value qualify: they begin at the first and end after the last one reached.
    changes = F.array(
        change(F.lit(1), 1, F.col("freight"), 0, none), change(reached + 1, -1, -F.col("freight"), 0, none),
        change(reached + 1, 0, none, 1, F.col("value")), change(lifted + 1, 0, none, -1, -F.col("value")))
    sums = orders.select(F.inline(changes)).groupBy("step").agg(
        *[F.sum(c).alias(c) for c in ("qualify", "freight", "topup", "value")])
    upto = Window.orderBy("step")  # one row for each limit
    total = {c: F.coalesce(F.sum(c).over(upto), none) for c in ("qualify", "freight", "topup", "value")}
    limits = spark.range(1, LIMITS + 1).select(F.col("id").cast("int").alias("step"))
    return (limits.join(sums, "step", "left").select("step", *[v.alias(c) for c, v in total.items()])
            .select((F.col("step") * (LIMIT_STEP // 100)).alias("threshold"), F.col("qualify").alias("qualifying_orders"),
                    from_cents("freight").alias("freight_waived"), F.col("topup").alias("topup_orders"),
                    from_cents(F.col("topup") * F.col("step") * LIMIT_STEP - F.col("value")).alias("topup_revenue"))
            .orderBy("threshold"))
