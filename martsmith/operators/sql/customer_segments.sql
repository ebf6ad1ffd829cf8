-- Recency, frequency and spend scores: 1 plus the whole part of five times the share of worse customers.
WITH c AS (
    SELECT customer_unique_id, CAST(min(purchase_ts) AS DATE) AS first_purchase, CAST(max(purchase_ts) AS DATE) AS last_purchase,
           count(*) AS orders, coalesce(sum(CAST(round(payment_value * 100) AS HUGEINT)), 0) AS cents
    FROM order_fact WHERE order_status = 'delivered' AND customer_unique_id IS NOT NULL GROUP BY 1
), s AS (
    SELECT *, count(*) OVER () AS n, max(last_purchase) OVER () AS latest, rank() OVER (ORDER BY last_purchase) - 1 AS r,
           rank() OVER (ORDER BY orders) - 1 AS f, rank() OVER (ORDER BY cents) - 1 AS m
    FROM c
)
SELECT customer_unique_id, first_purchase, last_purchase, CAST(orders AS BIGINT) AS orders, CAST(cents AS DOUBLE) / 100 AS revenue,
       CAST(date_diff('day', last_purchase, latest) AS INTEGER) AS recency_days, CAST(1 + 5 * r // n AS INTEGER) AS recency_score,
       CAST(1 + 5 * f // n AS INTEGER) AS frequency_score, CAST(1 + 5 * m // n AS INTEGER) AS monetary_score,
       orders = 1 AND date_diff('month', last_purchase, latest) BETWEEN 1 AND 2 AS campaign_due
FROM s
