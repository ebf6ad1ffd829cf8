-- Row counts of the four main commerce tables.
SELECT 'analytics.fact_order' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM order_fact
UNION ALL SELECT 'analytics.bridge_order_category', CAST(count(*) AS BIGINT) FROM order_category_bridge
UNION ALL SELECT 'analytics.monthly_revenue_orders', CAST(count(*) AS BIGINT) FROM monthly_revenue_orders
UNION ALL SELECT 'analytics.cohort_retention_0_6', CAST(count(*) AS BIGINT) FROM cohort_retention
