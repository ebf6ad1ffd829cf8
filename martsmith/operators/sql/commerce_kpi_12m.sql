-- Delivered-order KPIs over the 12 calendar months ending with the latest purchase month.
WITH anchor AS (
    SELECT max(CAST(date_trunc('month', purchase_ts) AS DATE)) AS m FROM order_fact
), win AS (
    SELECT f.* FROM order_fact f, anchor a
    WHERE f.order_status = 'delivered'
      AND CAST(date_trunc('month', f.purchase_ts) AS DATE) >= a.m - INTERVAL 11 MONTH
      AND CAST(date_trunc('month', f.purchase_ts) AS DATE) <= a.m
), t AS (
    SELECT CAST(count(DISTINCT order_id) AS HUGEINT) AS orders,
           CAST(count(*) AS HUGEINT) AS n,
           CAST(sum(CAST(payment_value AS DECIMAL(18,2))) * 100 AS HUGEINT) AS rev_c,
           CAST(sum(CAST(avg_review_score AS DECIMAL(18,2))) * 100 AS HUGEINT) AS rs_c,
           CAST(count(avg_review_score) AS HUGEINT) AS rn,
           CAST(count(*) FILTER (WHERE delivered_ts <= estimated_delivery_ts) AS HUGEINT) AS on_time,
           CAST(sum(date_diff('day', CAST(purchase_ts AS DATE), CAST(delivered_ts AS DATE))) AS HUGEINT) AS ds,
           CAST(count(date_diff('day', CAST(purchase_ts AS DATE), CAST(delivered_ts AS DATE))) AS HUGEINT) AS dn
    FROM win
)
SELECT CAST(orders AS BIGINT) AS orders,
       CAST(rev_c AS DOUBLE) / 100 AS gross_revenue,
       CASE WHEN orders > 0 THEN CAST(sign(rev_c) * ((2 * abs(rev_c) + orders) // (2 * orders)) AS DOUBLE) / 100 END AS aov,
       CASE WHEN rn > 0 THEN CAST(sign(rs_c) * ((2 * abs(rs_c) + rn) // (2 * rn)) AS DOUBLE) / 100 END AS avg_review_score,
       CASE WHEN n > 0 THEN CAST((20000 * on_time + n) // (2 * n) AS DOUBLE) / 100 END AS on_time_delivery_pct,
       CASE WHEN dn > 0 THEN CAST(sign(ds) * ((200 * abs(ds) + dn) // (2 * dn)) AS DOUBLE) / 100 END AS avg_delivery_days
FROM t
