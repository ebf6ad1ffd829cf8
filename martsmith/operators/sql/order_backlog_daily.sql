-- Open orders at the end of each day by stage: every day is compared with every order.
WITH days AS (
    SELECT CAST(unnest(generate_series(min(CAST(purchase_ts AS DATE)), max(CAST(purchase_ts AS DATE)), INTERVAL 1 DAY)) AS DATE) AS day
    FROM order_fact
), s AS (SELECT day, unnest(['approval', 'handover', 'transit']) AS stage, CAST(day AS TIMESTAMP) + INTERVAL 1 DAY AS m FROM days), o AS (
    SELECT day, CASE WHEN approved_ts IS NULL OR approved_ts >= m THEN 'approval'
                     WHEN carrier_ts IS NULL OR carrier_ts >= m THEN 'handover' ELSE 'transit' END AS stage,
           coalesce(estimated_delivery_ts < m, false) AS overdue
    FROM order_fact JOIN (SELECT DISTINCT day, m FROM s) ON purchase_ts < m AND (delivered_ts IS NULL OR delivered_ts >= m)
    WHERE coalesce(order_status, '') NOT IN ('canceled', 'unavailable')
      AND NOT (coalesce(order_status, '') = 'delivered' AND delivered_ts IS NULL)
)
SELECT s.day, s.stage, count(o.day) AS open_orders, count(o.day) FILTER (WHERE overdue) AS overdue_orders
FROM s LEFT JOIN o ON s.day = o.day AND s.stage = o.stage GROUP BY 1, 2
