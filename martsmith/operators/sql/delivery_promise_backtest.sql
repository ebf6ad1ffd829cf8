-- Delivery promises per lane from the three months before, beside the shop's estimates.
WITH l AS (
    SELECT DISTINCT i.order_id, coalesce(s.seller_state, 'unknown') AS seller_state FROM order_items i LEFT JOIN shop_sellers s USING (seller_id)
), o AS (
    SELECT seller_state, customer_state, CAST(date_trunc('month', purchase_ts) AS DATE) AS month,
           CAST(date_trunc('month', delivered_ts) AS DATE) AS delivered, date_diff('day', CAST(purchase_ts AS DATE), CAST(delivered_ts AS DATE)) AS days,
           delivered_ts <= estimated_delivery_ts AS on_time
    FROM order_fact JOIN l USING (order_id)
    WHERE order_status = 'delivered' AND delivered_ts IS NOT NULL AND estimated_delivery_ts IS NOT NULL
), m AS (
    SELECT month, seller_state, customer_state, count(*) AS n, count(*) FILTER (WHERE on_time) AS k, list(days) AS own FROM o GROUP BY 1, 2, 3
), h AS (
    SELECT m.month, m.seller_state, m.customer_state, list_sort(list(o.days)) AS past
    FROM m JOIN o ON m.seller_state = o.seller_state AND m.customer_state IS NOT DISTINCT FROM o.customer_state
     AND o.delivered < m.month AND o.delivered >= m.month - INTERVAL 3 MONTH GROUP BY 1, 2, 3
), p AS (
    SELECT m.*, coalesce(len(past), 0) AS past_n, past[(9 * len(past) + 9) // 10] AS promise
    FROM m LEFT JOIN h ON m.month = h.month AND m.seller_state = h.seller_state AND m.customer_state IS NOT DISTINCT FROM h.customer_state
)
SELECT month, seller_state, customer_state, n AS orders, CAST(past_n AS BIGINT) AS history_orders, CAST(promise AS INTEGER) AS promise_days,
       CASE WHEN promise IS NOT NULL THEN CAST((20000 * len(list_filter(own, lambda d: d <= promise)) + n) // (2 * n) AS DOUBLE) / 100 END
           AS promise_kept_pct,
       CAST((20000 * k + n) // (2 * n) AS DOUBLE) / 100 AS estimate_kept_pct
FROM p
