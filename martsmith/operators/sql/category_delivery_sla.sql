-- Delivery speed, delay and on-time share per category, categories with at least 100 orders.
WITH d AS (
    SELECT b.category, f.order_id, f.delivered_ts, f.estimated_delivery_ts,
           date_diff('day', CAST(f.purchase_ts AS DATE), CAST(f.delivered_ts AS DATE)) AS days,
           date_diff('day', CAST(f.estimated_delivery_ts AS DATE), CAST(f.delivered_ts AS DATE)) AS delay
    FROM order_category_bridge b JOIN order_fact f ON f.order_id = b.order_id
    WHERE f.order_status = 'delivered' AND f.delivered_ts IS NOT NULL AND f.estimated_delivery_ts IS NOT NULL
), t AS (
    SELECT category, count(DISTINCT order_id) AS orders, CAST(count(*) AS HUGEINT) AS n,
           CAST(sum(days) AS HUGEINT) AS ds, CAST(count(days) AS HUGEINT) AS dn,
           CAST(sum(delay) AS HUGEINT) AS ys, CAST(count(delay) AS HUGEINT) AS yn,
           CAST(count(*) FILTER (WHERE delivered_ts <= estimated_delivery_ts) AS HUGEINT) AS on_time
    FROM d GROUP BY category
)
SELECT category, CAST(orders AS BIGINT) AS delivered_orders,
       CASE WHEN dn > 0 THEN CAST(sign(ds) * ((200 * abs(ds) + dn) // (2 * dn)) AS DOUBLE) / 100 END AS avg_delivery_days,
       CASE WHEN yn > 0 THEN CAST(sign(ys) * ((200 * abs(ys) + yn) // (2 * yn)) AS DOUBLE) / 100 END AS avg_delay_days,
       CASE WHEN n > 0 THEN CAST((20000 * on_time + n) // (2 * n) AS DOUBLE) / 100 END AS on_time_pct
FROM t WHERE orders >= 100
