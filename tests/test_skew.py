"""A product holding a large share of all order lines does not end up in one
task: with the product lookup planned as a sort-merge join, adaptive
execution splits the hot partition (the plan shows ``skew=true``)."""

from __future__ import annotations

from pyspark.sql import functions as F

from martsmith.operators import commerce
from tests.compare import plan_text

SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_hot_product_is_split_across_tasks(spark):
    saved = {k: spark.conf.get(k, None) for k in SETTINGS}
    for key, value in SETTINGS.items():
        spark.conf.set(key, value)
    try:
        # Made-up lines: product p0 is on 40% of them.
        lines = spark.range(20000).select(
            F.concat(F.lit("o"), (F.col("id") % 7000).cast("string")).alias("order_id"),
            F.when(F.col("id") % 5 < 2, F.lit("p0"))
            .otherwise(F.concat(F.lit("p"), (F.col("id") % 997 + 1).cast("string")))
            .alias("product_id"),
            (F.col("id") % 50 + 0.99).alias("price"))
        products = spark.range(998).select(
            F.concat(F.lit("p"), F.col("id").cast("string")).alias("product_id"),
            F.concat(F.lit("cat"), (F.col("id") % 20).cast("string")).alias("product_category_name"))
        names = spark.createDataFrame([("cat0", "zero")], "product_category_name string, "
                                                          "product_category_name_english string")
        bridge = commerce.order_category_bridge(lines, products, names)
        total = bridge.agg(F.sum("category_revenue")).first()[0]
        assert round(total, 2) == round(lines.agg(F.sum("price")).first()[0], 2)
        bridge.collect()
        assert "skew=true" in plan_text(bridge, "simple")
    finally:
        for key, value in saved.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
