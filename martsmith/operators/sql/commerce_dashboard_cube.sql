-- Delivered orders, revenue and customers per month, state and category, each of which may be open (NULL).
WITH delivered AS (
    SELECT order_id, customer_unique_id, customer_state, CAST(date_trunc('month', purchase_ts) AS DATE) AS month,
           CAST(round(payment_value * 100) AS HUGEINT) AS rev_c
    FROM order_fact WHERE order_status = 'delivered'
), placed AS (
    SELECT *, NULL AS category FROM delivered
    UNION ALL SELECT d.*, b.category FROM delivered d JOIN order_category_bridge b USING (order_id)
), customers AS (
    SELECT month, customer_state, category, customer_unique_id, count(*) AS orders, sum(rev_c) AS rev_c
    FROM placed GROUP BY category, customer_unique_id, CUBE (month, customer_state)
), cells AS (
    SELECT month, customer_state, category, CAST(sum(orders) AS HUGEINT) AS orders, CAST(sum(rev_c) AS HUGEINT) AS rev_c,
           count(*) AS customers, CAST(count(*) FILTER (orders >= 2) AS HUGEINT) AS repeated
    FROM customers GROUP BY ALL
)
SELECT month, customer_state, category, CAST(orders AS BIGINT) AS orders, CAST(rev_c AS DOUBLE) / 100 AS gross_revenue,
       CAST((2 * rev_c + orders) // (2 * orders) AS DOUBLE) / 100 AS aov, customers,
       CAST((2 * 10000 * repeated + customers) // (2 * customers) AS DOUBLE) / 100 AS repeat_rate_pct
FROM cells
