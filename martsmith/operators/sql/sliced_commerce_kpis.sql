-- Executive KPIs over the preset order slice.
WITH d AS (
    SELECT CAST(count(DISTINCT order_id) AS HUGEINT) AS orders,
           CAST(sum(CAST(payment_value AS DECIMAL(18,2))) * 100 AS HUGEINT) AS rev_c
    FROM filter_orders WHERE order_status = 'delivered'
), per AS (
    SELECT customer_unique_id, count(DISTINCT order_id) AS n
    FROM filter_orders WHERE order_status = 'delivered' GROUP BY 1
), r AS (
    SELECT CAST(count(*) AS HUGEINT) AS customers,
           CAST(count(*) FILTER (WHERE n >= 2) AS HUGEINT) AS rep FROM per
)
SELECT CAST(rev_c AS DOUBLE) / 100 AS gross_revenue, CAST(orders AS BIGINT) AS orders,
       CASE WHEN orders > 0 THEN CAST(sign(rev_c) * ((2 * abs(rev_c) + orders) // (2 * orders)) AS DOUBLE) / 100 END AS aov,
       CASE WHEN customers > 0 THEN CAST((20000 * rep + customers) // (2 * customers) AS DOUBLE) / 100 END AS repeat_rate_pct
FROM d, r
