-- Row counts of the eleven stored commerce tables.
SELECT 'fact_order' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM order_fact
UNION ALL SELECT 'bridge_order_category', CAST(count(*) AS BIGINT) FROM order_category_bridge
UNION ALL SELECT 'kpi_snapshot_12m', CAST(count(*) AS BIGINT) FROM commerce_kpi_12m
UNION ALL SELECT 'monthly_revenue_orders', CAST(count(*) AS BIGINT) FROM monthly_revenue_orders
UNION ALL SELECT 'customer_repeat_rate', CAST(count(*) AS BIGINT) FROM customer_repeat_rate
UNION ALL SELECT 'new_vs_returning_monthly', CAST(count(*) AS BIGINT) FROM new_vs_returning_monthly
UNION ALL SELECT 'sla_state', CAST(count(*) AS BIGINT) FROM delivery_sla_by_state
UNION ALL SELECT 'top_categories', CAST(count(*) AS BIGINT) FROM top_categories
UNION ALL SELECT 'payment_mix', CAST(count(*) AS BIGINT) FROM commerce_payment_mix
UNION ALL SELECT 'failed_order_trend', CAST(count(*) AS BIGINT) FROM failed_order_trend
UNION ALL SELECT 'cohort_retention_0_6', CAST(count(*) AS BIGINT) FROM cohort_retention
