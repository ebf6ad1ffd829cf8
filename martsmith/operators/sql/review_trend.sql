-- Mean per-order review score of delivered orders per purchase month.
WITH t AS (
    SELECT CAST(date_trunc('month', purchase_ts) AS DATE) AS month,
           CAST(count(avg_review_score) AS HUGEINT) AS n,
           CAST(sum(CAST(avg_review_score AS DECIMAL(18,2))) * 100 AS HUGEINT) AS s
    FROM order_fact WHERE order_status = 'delivered' GROUP BY 1
)
SELECT month, CAST(n AS BIGINT) AS reviewed_orders,
       CASE WHEN n > 0 THEN CAST(sign(s) * ((2 * abs(s) + n) // (2 * n)) AS DOUBLE) / 100 END AS avg_review_score
FROM t
