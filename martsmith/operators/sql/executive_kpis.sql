-- All-time delivered revenue, orders, average order value and repeat rate.
WITH d AS (
    SELECT CAST(count(DISTINCT order_id) AS HUGEINT) AS orders,
           CAST(sum(CAST(payment_value AS DECIMAL(18,2))) * 100 AS HUGEINT) AS rev_c
    FROM order_fact WHERE order_status = 'delivered'
)
SELECT CAST(rev_c AS DOUBLE) / 100 AS gross_revenue, CAST(orders AS BIGINT) AS orders,
       CASE WHEN orders > 0 THEN CAST(sign(rev_c) * ((2 * abs(rev_c) + orders) // (2 * orders)) AS DOUBLE) / 100 END AS aov,
       r.repeat_rate_pct
FROM d, customer_repeat_rate r
