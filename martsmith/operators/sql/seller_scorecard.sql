-- Sales, late handovers, on-time deliveries and review score of every seller with delivered orders.
WITH i AS (
    SELECT i.seller_id, f.order_id, CAST(round(i.price * 100) AS HUGEINT) AS c, f.carrier_ts, f.delivered_ts,
           f.estimated_delivery_ts AS due, CAST(round(f.avg_review_score * 100) AS HUGEINT) AS score,
           f.carrier_ts > i.shipping_limit_date AS late
    FROM order_items i JOIN order_fact f ON f.order_id = i.order_id AND f.order_status = 'delivered'
), o AS (
    SELECT seller_id, order_id, sum(c) AS c, bool_or(late) AS late, any_value(carrier_ts) AS carrier_ts,
           any_value(delivered_ts) AS delivered_ts, any_value(due) AS due, any_value(score) AS score
    FROM i GROUP BY 1, 2
), t AS (
    SELECT seller_id, count(*) AS orders, sum(c) AS c, CAST(count(*) FILTER (WHERE late) AS HUGEINT) AS late,
           CAST(count(carrier_ts) AS HUGEINT) AS handed, CAST(count(*) FILTER (WHERE delivered_ts <= due) AS HUGEINT) AS k,
           CAST(count(*) FILTER (WHERE delivered_ts IS NOT NULL AND due IS NOT NULL) AS HUGEINT) AS n,
           CAST(sum(score) AS HUGEINT) AS score, CAST(count(score) AS HUGEINT) AS reviewed
    FROM o GROUP BY 1
)
SELECT seller_id, coalesce((SELECT seller_state FROM shop_sellers s WHERE s.seller_id = t.seller_id), 'unknown') AS seller_state,
       CAST(orders AS BIGINT) AS orders, CAST(c AS DOUBLE) / 100 AS item_revenue,
       CASE WHEN handed > 0 THEN CAST((20000 * late + handed) // (2 * handed) AS DOUBLE) / 100 END AS late_handover_pct,
       CASE WHEN n > 0 THEN CAST((20000 * k + n) // (2 * n) AS DOUBLE) / 100 END AS on_time_pct,
       CASE WHEN reviewed > 0 THEN CAST((2 * score + reviewed) // (2 * reviewed) AS DOUBLE) / 100 END AS avg_review_score
FROM t
