-- Delivered orders and revenue per purchase month, growth against the previous month with data.
WITH m AS (
    SELECT CAST(date_trunc('month', purchase_ts) AS DATE) AS month,
           count(DISTINCT order_id) AS orders,
           CAST(sum(CAST(payment_value AS DECIMAL(18,2))) * 100 AS HUGEINT) AS rev_c
    FROM order_fact WHERE order_status = 'delivered' GROUP BY 1
), l AS (
    SELECT *, lag(rev_c) OVER (ORDER BY month ASC NULLS LAST) AS prev_c FROM m
)
SELECT month, CAST(orders AS BIGINT) AS orders, CAST(rev_c AS DOUBLE) / 100 AS revenue,
       CASE WHEN prev_c IS NOT NULL AND prev_c <> 0
            THEN CAST(sign(rev_c - prev_c) * sign(prev_c)
                      * ((20000 * abs(rev_c - prev_c) + abs(prev_c)) // (2 * abs(prev_c))) AS DOUBLE) / 100
       END AS mom_revenue_pct
FROM l
