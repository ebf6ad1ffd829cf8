"""What customers are promised, and what they complain about."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from martsmith.functions import percent_of, rounded_ratio
from martsmith.functions.calendar import month_start
from martsmith.session import stored

HISTORY_MONTHS = 3
#: A letter, and the letters and combining marks that follow it.
WORD = r"\p{L}[\p{L}\p{M}]*"


def delivery_promise_backtest(fact: DataFrame, items: DataFrame, sellers: DataFrame) -> DataFrame:
    """Delivery promises per seller state and customer state, tested on the month after they were learned.

    A promise is the fewest days that nine of ten orders delivered in the three
    months before did not exceed.  It is compared with the shop's own estimates.
    An order counts once in each lane it was sent on.
    """
    done = fact.filter("order_status = 'delivered' and delivered_ts is not null and estimated_delivery_ts is not null")
    sent = (items.select("order_id", "seller_id").join(sellers.select("seller_id", "seller_state"), "seller_id", "left")
            .select("order_id", F.coalesce("seller_state", F.lit("unknown")).alias("seller_state")).distinct())
    bought, delivered = month_start("purchase_ts"), month_start("delivered_ts")

    def use(month: Column, own: bool) -> Column:
        """An order as one of a month's own, or as history of a month."""
        return F.struct(month.alias("month"), F.lit(int(own)).alias("own"), F.lit(int(not own)).alias("past"))

    uses = F.array(use(bought, True), *[use(F.add_months(delivered, n), False) for n in range(1, HISTORY_MONTHS + 1)])
    lane = ["month", "seller_state", "customer_state"]
    # One row per lane, month and number of days: the rest works on these few.
    counts = (done.join(sent, "order_id")
              .select("seller_state", "customer_state", F.datediff(F.to_date("delivered_ts"), F.to_date("purchase_ts")).alias("days"),
                      (F.col("delivered_ts") <= F.col("estimated_delivery_ts")).cast("int").alias("on_time"), F.inline(uses))
              .groupBy(*lane, "days").agg(F.sum("own").alias("own"), F.sum("past").alias("past"),
                                          F.sum(F.col("own") * F.col("on_time")).alias("on_time")))
    whole = Window.partitionBy(*lane)
    counts = (counts.withColumn("upto", F.sum("past").over(whole.orderBy("days"))).withColumn("all", F.sum("past").over(whole))
              .withColumn("promise", F.min(F.when((F.col("all") > 0) & (10 * F.col("upto") >= 9 * F.col("all")), F.col("days")))
                          .over(whole)))
    return (counts.groupBy(*lane)
            .agg(F.sum("own").alias("orders"), F.sum("past").alias("history_orders"), F.first("promise").alias("promise_days"),
                 F.sum(F.when(F.col("promise").isNotNull(), F.when(F.col("days") <= F.col("promise"), F.col("own")).otherwise(0)))
                 .alias("kept"), F.sum("on_time").alias("on_time"))
            .filter("orders > 0")
            .select(*lane, "orders", "history_orders", "promise_days",
                    percent_of(F.col("kept"), F.col("orders")).alias("promise_kept_pct"),
                    percent_of(F.col("on_time"), F.col("orders")).alias("estimate_kept_pct"))
            .orderBy(*lane))


@F.pandas_udf(StringType())
def _composed(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: unicodedata.normalize("NFC", t), na_action="ignore")


def review_complaint_terms(reviews: DataFrame) -> DataFrame:
    """How much more often each word comes with a score of 1 or 2 than reviews with words do overall (``lift``).

    Words are compared in lower case and with composed accents.  A review counts
    once for each of its words; reviews without a word are left out.
    """
    text = F.concat_ws("\n", "review_comment_title", "review_comment_message")
    words = F.array_distinct(F.regexp_extract_all(_composed(F.lower(text)), F.lit(WORD), F.lit(0)))
    said = (reviews.dropDuplicates(["review_id", "order_id"])
            .select(F.col("review_score").isin(1, 2).alias("low"), words.alias("words")).filter(F.size("words") > 0))
    # The row without a word counts all reviews.
    counts = stored(said.select("low", F.explode(F.concat("words", F.array(F.lit(None).cast("string")))).alias("word"))
                    .groupBy("word").agg(F.count(F.lit(1)).alias("reviews"), F.count_if("low").alias("low_reviews")))
    overall = counts.filter("word is null")
    reviews_all, low_all = (overall.select(c).scalar().cast("decimal(18,0)") for c in ("reviews", "low_reviews"))
    return (counts.filter("word is not null")
            .select("word", "reviews", "low_reviews",
                    rounded_ratio(F.col("low_reviews") * reviews_all, F.col("reviews") * low_all).alias("lift"))
            .orderBy(F.desc("lift"), F.desc("reviews"), "word"))
