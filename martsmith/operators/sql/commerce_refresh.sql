-- Validation rows after the full commerce run.
SELECT name, rows, rows > 0 AS passed, CAST(NULL AS VARCHAR) AS error FROM (
    SELECT 'shop_orders' AS name, CAST(count(*) AS BIGINT) AS rows FROM shop_orders
    UNION ALL SELECT 'shop_customers', CAST(count(*) AS BIGINT) FROM shop_customers
    UNION ALL SELECT 'order_items', CAST(count(*) AS BIGINT) FROM order_items
    UNION ALL SELECT 'order_payments', CAST(count(*) AS BIGINT) FROM order_payments
    UNION ALL SELECT 'order_fact', CAST(count(*) AS BIGINT) FROM order_fact
    UNION ALL SELECT 'commerce_kpi_12m', CAST(count(*) AS BIGINT) FROM commerce_kpi_12m
    UNION ALL SELECT 'monthly_revenue_orders', CAST(count(*) AS BIGINT) FROM monthly_revenue_orders
    UNION ALL SELECT 'cohort_retention', CAST(count(*) AS BIGINT) FROM cohort_retention
)
