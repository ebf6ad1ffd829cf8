"""Commerce queries over a folder of raw shop tables.

Each function takes a session and the folder that holds the raw tables
(``shop_orders.parquet`` and friends) and returns a lazy DataFrame.  They are
the units the command line, the materialize job and the tests run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martsmith.operators import commerce, dashboards, planning, promises, service
from martsmith.operators.dashboards import OrderSlice
from martsmith.session import stored
from martsmith.sources.shop import ShopTables

# The dashboard's preset order slice: one year of purchases in the two
# largest states, for home-comfort products and products without a category.
DASHBOARD_ORDER_SLICE = OrderSlice(start="2023-01-01", end="2024-01-01", states=("QA", "RB"),
                                   categories=("home_comfort", "unknown"))


def _shop(spark: SparkSession, data_dir: str) -> ShopTables:
    return ShopTables.from_dir(spark, data_dir)


def fact_from(shop: ShopTables) -> DataFrame:
    return commerce.order_fact(shop.orders, shop.customers, shop.items, shop.payments,
                               shop.reviews)


def bridge_from(shop: ShopTables) -> DataFrame:
    return commerce.order_category_bridge(shop.items, shop.products, shop.categories)


def order_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return fact_from(_shop(spark, data_dir))


def order_category_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    return bridge_from(_shop(spark, data_dir))


def commerce_kpi_12m(spark: SparkSession, data_dir: str) -> DataFrame:
    return commerce.kpi_snapshot_12m(order_fact(spark, data_dir))


def monthly_revenue_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return commerce.monthly_revenue_orders(order_fact(spark, data_dir))


def customer_repeat_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return commerce.customer_repeat_rate(order_fact(spark, data_dir))


def new_vs_returning_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return commerce.new_vs_returning_monthly(order_fact(spark, data_dir))


def delivery_sla_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return commerce.sla_state(order_fact(spark, data_dir))


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = _shop(spark, data_dir)
    return commerce.top_categories(fact_from(shop), bridge_from(shop))


def commerce_payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = _shop(spark, data_dir)
    return commerce.payment_mix(shop.payments, shop.orders)


def failed_order_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return commerce.failed_order_trend(order_fact(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return commerce.cohort_retention(order_fact(spark, data_dir))


def executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboards.executive_kpis(order_fact(spark, data_dir))


def category_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboards.category_leaders(top_categories(spark, data_dir))


def cohort_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboards.cohort_matrix(cohort_retention(spark, data_dir))


def review_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboards.review_trend(order_fact(spark, data_dir))


def worst_sla_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboards.worst_states(delivery_sla_by_state(spark, data_dir))


def filter_orders(spark: SparkSession, data_dir: str,
                  where: OrderSlice = DASHBOARD_ORDER_SLICE) -> DataFrame:
    shop = _shop(spark, data_dir)
    return dashboards.filter_orders(fact_from(shop), bridge_from(shop), where)


def sliced_commerce_kpis(spark: SparkSession, data_dir: str,
                         where: OrderSlice = DASHBOARD_ORDER_SLICE) -> DataFrame:
    return dashboards.sliced_kpis(filter_orders(spark, data_dir, where))


def sliced_monthly_revenue(spark: SparkSession, data_dir: str,
                           where: OrderSlice = DASHBOARD_ORDER_SLICE) -> DataFrame:
    return commerce.monthly_revenue_orders(filter_orders(spark, data_dir, where))


def commerce_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline findings; the order fact's columns that they need are computed and stored once."""
    shop = _shop(spark, data_dir)
    fact = stored(fact_from(shop).select(
        "order_id", "customer_unique_id", "customer_state", "order_status", "purchase_ts", "delivered_ts",
        "estimated_delivery_ts", "payment_value"))
    categories = commerce.top_categories(fact, bridge_from(shop))
    return dashboards.commerce_insights(
        commerce.monthly_revenue_orders(fact), dashboards.category_leaders(categories),
        commerce.customer_repeat_rate(fact), commerce.sla_state(fact),
        commerce.failed_order_trend(fact))


def monthly_customers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return commerce.monthly_customers_approx(order_fact(spark, data_dir))


def flagship(spark: SparkSession, data_dir: str) -> DataFrame:
    """The headline trend: delivered orders and revenue per month with growth."""
    return monthly_revenue_orders(spark, data_dir)


def review_score_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    return commerce.review_score_by_delay(order_fact(spark, data_dir))


def category_delivery_sla(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = _shop(spark, data_dir)
    return commerce.category_delivery_sla(fact_from(shop), bridge_from(shop))


def seller_state_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = _shop(spark, data_dir)
    return commerce.seller_state_revenue(fact_from(shop), shop.items, shop.sellers)


def installment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = _shop(spark, data_dir)
    return service.installment_mix(shop.payments, shop.orders)


def seller_delivery_sla(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = _shop(spark, data_dir)
    return service.seller_delivery_sla(fact_from(shop), shop.items, shop.sellers)


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = _shop(spark, data_dir)
    return service.seller_scorecard(fact_from(shop), shop.items, shop.sellers)


def category_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = _shop(spark, data_dir)
    return service.category_bundles(fact_from(shop), bridge_from(shop))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return service.customer_segments(order_fact(spark, data_dir))


def fulfillment_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    return service.fulfillment_stages(order_fact(spark, data_dir))


def commerce_dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = _shop(spark, data_dir)
    return dashboards.commerce_cube(fact_from(shop), bridge_from(shop))


def order_backlog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return planning.order_backlog_daily(order_fact(spark, data_dir))


def shipping_threshold_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return planning.shipping_threshold_plan(order_fact(spark, data_dir))


def delivery_promise_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = _shop(spark, data_dir)
    return promises.delivery_promise_backtest(fact_from(shop), shop.items, shop.sellers)


def review_complaint_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return promises.review_complaint_terms(_shop(spark, data_dir).reviews)
