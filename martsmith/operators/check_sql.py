"""Check SQL for the queries, used to test the DataFrame code.

Each query has a ``sql/<name>.sql`` file written in plain SQL (DuckDB's
dialect) over the raw tables and over other named queries.  ``check_sql``
turns one of them into a single self-contained statement by prepending the
queries it reads as common table expressions, in dependency order.  The
arithmetic is on integers (cents, microseconds, counts), so the expected
values are exact and independent of any engine's decimal rules.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Named queries each check statement reads, besides the raw tables.
DEPENDS_ON: dict[str, tuple[str, ...]] = {
    "order_fact": (),
    "order_category_bridge": (),
    "commerce_kpi_12m": ("order_fact",),
    "monthly_revenue_orders": ("order_fact",),
    "customer_repeat_rate": ("order_fact",),
    "new_vs_returning_monthly": ("order_fact",),
    "delivery_sla_by_state": ("order_fact",),
    "top_categories": ("order_fact", "order_category_bridge"),
    "commerce_payment_mix": (),
    "failed_order_trend": ("order_fact",),
    "cohort_retention": ("order_fact",),
    "executive_kpis": ("order_fact", "customer_repeat_rate"),
    "category_leaders": ("top_categories",),
    "cohort_matrix": ("cohort_retention",),
    "review_trend": ("order_fact",),
    "worst_sla_states": ("delivery_sla_by_state",),
    "filter_orders": ("order_fact", "order_category_bridge"),
    "sliced_commerce_kpis": ("filter_orders",),
    "sliced_monthly_revenue": ("filter_orders",),
    "commerce_insights": ("monthly_revenue_orders", "category_leaders", "customer_repeat_rate",
                          "delivery_sla_by_state", "failed_order_trend"),
    "trip_conform": (),
    "zone_lookup_load": (),
    "trip_fact": ("trip_conform", "zone_lookup_load"),
    "trip_fact_rejects": ("trip_conform",),
    "mobility_kpi_snapshot": ("trip_fact",),
    "hourly_demand": ("trip_fact",),
    "daily_borough_demand": ("trip_fact",),
    "zone_demand": ("trip_fact",),
    "trip_payment_mix": ("trip_fact",),
    "top_routes": ("trip_fact",),
    "weekday_forecast_7d": ("trip_fact",),
    "forecast_backtest": ("trip_fact",),
    "stray_date_trips": ("trip_fact",),
    "borough_demand": ("daily_borough_demand",),
    "zone_leaders": ("zone_demand",),
    "route_leaders": ("top_routes",),
    "demand_heatmap": ("hourly_demand",),
    "actual_vs_forecast": ("trip_fact", "weekday_forecast_7d"),
    "peak_hours": ("hourly_demand",),
    "filter_trips": ("trip_fact",),
    "sliced_mobility_kpis": ("filter_trips",),
    "sliced_hourly_demand": ("filter_trips",),
    "mobility_insights": ("peak_hours", "borough_demand", "mobility_kpi_snapshot",
                          "trip_payment_mix", "route_leaders", "weekday_forecast_7d"),
    "key_violations": ("order_fact",),
    "commerce_load_raw": (),
    "commerce_row_counts": ("order_fact", "order_category_bridge", "monthly_revenue_orders",
                            "cohort_retention"),
    "commerce_materialize": ("order_fact", "order_category_bridge", "commerce_kpi_12m",
                             "monthly_revenue_orders", "customer_repeat_rate",
                             "new_vs_returning_monthly", "delivery_sla_by_state",
                             "top_categories", "commerce_payment_mix", "failed_order_trend",
                             "cohort_retention"),
    "commerce_validation": ("order_fact", "commerce_kpi_12m", "monthly_revenue_orders",
                            "cohort_retention"),
    "commerce_refresh": ("order_fact", "commerce_kpi_12m", "monthly_revenue_orders",
                         "cohort_retention"),
    "order_fact_layout_write": ("order_fact",),
    "mobility_load_raw": (),
    "mobility_row_counts": ("trip_fact", "hourly_demand", "daily_borough_demand", "top_routes",
                            "weekday_forecast_7d"),
    "mobility_materialize": ("trip_fact", "mobility_kpi_snapshot", "hourly_demand",
                             "daily_borough_demand", "zone_demand", "trip_payment_mix",
                             "top_routes", "weekday_forecast_7d"),
    "mobility_validation": ("trip_fact", "mobility_kpi_snapshot", "hourly_demand",
                            "daily_borough_demand", "top_routes"),
    "mobility_refresh": ("trip_fact", "mobility_kpi_snapshot", "hourly_demand",
                         "daily_borough_demand", "top_routes"),
    "mobility_add_months": ("trip_conform",),
    "trip_fact_layout_write": ("trip_fact",),
    "review_score_by_delay": ("order_fact",),
    "category_delivery_sla": ("order_fact", "order_category_bridge"),
    "seller_state_revenue": ("order_fact",),
    "zone_hour_demand": ("trip_fact",),
    "installment_mix": (),
    "seller_delivery_sla": ("order_fact",),
    "seller_scorecard": ("order_fact",),
    "category_bundles": ("order_fact", "order_category_bridge"),
    "customer_segments": ("order_fact",),
    "fulfillment_stages": ("order_fact",),
    "fleet_balance": ("trip_fact",),
    "demand_anomalies": ("trip_fact",),
    "commerce_dashboard_cube": ("order_fact", "order_category_bridge"),
    "customer_order_lookup": ("order_fact",),
    "shop_data_audit": (),
    "delivery_promise_backtest": ("order_fact",),
    "review_complaint_terms": (),
    "taxis_in_use": ("trip_fact",),
    "order_backlog_daily": ("order_fact",),
    "shipping_threshold_plan": ("order_fact",),
}


def sql_text(name: str) -> str:
    """The body of one check statement, without its dependencies."""
    return (SQL_DIR / f"{name}.sql").read_text()


def _ordered_dependencies(name: str) -> list[str]:
    seen: list[str] = []

    def visit(node: str) -> None:
        for dep in DEPENDS_ON[node]:
            visit(dep)
            if dep not in seen:
                seen.append(dep)

    visit(name)
    return seen


def check_sql(name: str) -> str:
    """One self-contained statement for ``name`` over the raw tables."""
    deps = _ordered_dependencies(name)
    body = sql_text(name)
    if not deps:
        return body
    ctes = ",\n".join(f"{dep} AS (\n{sql_text(dep)}\n)" for dep in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"


def check_names() -> list[str]:
    return sorted(DEPENDS_ON)
