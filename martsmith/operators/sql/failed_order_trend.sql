-- All orders, failed orders and the failed share per purchase month.
WITH t AS (
    SELECT CAST(date_trunc('month', purchase_ts) AS DATE) AS month,
           CAST(count(DISTINCT order_id) AS HUGEINT) AS total,
           CAST(count(DISTINCT order_id) FILTER (WHERE order_status IN ('canceled', 'unavailable')) AS HUGEINT) AS failed
    FROM order_fact GROUP BY 1
)
SELECT month, CAST(total AS BIGINT) AS total_orders, CAST(failed AS BIGINT) AS failed_orders,
       CASE WHEN total > 0 THEN CAST((20000 * failed + total) // (2 * total) AS DOUBLE) / 100 END AS failed_order_pct
FROM t
