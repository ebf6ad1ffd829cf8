-- Share of customers with a delivered order who have at least two.
WITH per AS (
    SELECT customer_unique_id, count(DISTINCT order_id) AS n
    FROM order_fact WHERE order_status = 'delivered' GROUP BY 1
), t AS (
    SELECT CAST(count(*) AS HUGEINT) AS customers,
           CAST(count(*) FILTER (WHERE n >= 2) AS HUGEINT) AS rep FROM per
)
SELECT CAST(customers AS BIGINT) AS customers, CAST(rep AS BIGINT) AS repeat_customers,
       CASE WHEN customers > 0 THEN CAST((20000 * rep + customers) // (2 * customers) AS DOUBLE) / 100 END AS repeat_rate_pct
FROM t
