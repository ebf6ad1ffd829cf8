-- Delivery days and on-time share per seller state; an order counts once in each of its states.
WITH i AS (
    SELECT coalesce(s.seller_state, 'unknown') AS seller_state, i.order_id, CAST(round(i.price * 100) AS HUGEINT) AS c
    FROM order_items i LEFT JOIN shop_sellers s USING (seller_id)
    WHERE i.order_id IN (SELECT order_id FROM order_fact WHERE order_status = 'delivered')
), o AS (
    SELECT DISTINCT i.seller_state, f.order_id, f.delivered_ts IS NOT NULL AND f.estimated_delivery_ts IS NOT NULL AS timed,
           date_diff('day', CAST(f.purchase_ts AS DATE), CAST(f.delivered_ts AS DATE)) AS days,
           f.delivered_ts <= f.estimated_delivery_ts AS on_time
    FROM i JOIN order_fact f USING (order_id)
), t AS (
    SELECT seller_state, count(*) AS orders, CAST(count(*) FILTER (WHERE timed) AS HUGEINT) AS n,
           CAST(sum(days) FILTER (WHERE timed) AS HUGEINT) AS d, CAST(count(*) FILTER (WHERE on_time) AS HUGEINT) AS k
    FROM o GROUP BY 1
)
SELECT seller_state, CAST(orders AS BIGINT) AS orders,
       (SELECT CAST(sum(c) AS DOUBLE) / 100 FROM i WHERE i.seller_state = t.seller_state) AS item_revenue,
       CAST(n AS BIGINT) AS timed_orders,
       CASE WHEN n > 0 THEN CAST(sign(d) * ((200 * abs(d) + n) // (2 * n)) AS DOUBLE) / 100 END AS avg_delivery_days,
       CASE WHEN n > 0 THEN CAST((20000 * k + n) // (2 * n) AS DOUBLE) / 100 END AS on_time_pct
FROM t
