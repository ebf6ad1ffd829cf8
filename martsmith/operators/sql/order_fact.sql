-- One row per order with a customer; child tables reduced per order first.
SELECT o.order_id, o.customer_id, c.customer_unique_id, c.customer_city, c.customer_state,
       o.order_status,
       o.order_purchase_timestamp AS purchase_ts,
       o.order_approved_at AS approved_ts,
       o.order_delivered_carrier_date AS carrier_ts,
       o.order_delivered_customer_date AS delivered_ts,
       o.order_estimated_delivery_date AS estimated_delivery_ts,
       CAST(COALESCE(i.items_count, 0) AS BIGINT) AS items_count,
       CAST(COALESCE(i.item_revenue, 0) AS DOUBLE) AS item_revenue,
       CAST(COALESCE(i.freight_value, 0) AS DOUBLE) AS freight_value,
       CAST(COALESCE(p.payment_value, 0) AS DOUBLE) AS payment_value,
       CASE WHEN r.n > 0
            THEN CAST(sign(r.s) * ((200 * abs(r.s) + r.n) // (2 * r.n)) AS DOUBLE) / 100
       END AS avg_review_score
FROM shop_orders o
JOIN shop_customers c ON c.customer_id = o.customer_id
LEFT JOIN (SELECT order_id, count(*) AS items_count,
                  sum(CAST(price AS DECIMAL(18,2))) AS item_revenue,
                  sum(CAST(freight_value AS DECIMAL(18,2))) AS freight_value
           FROM order_items GROUP BY order_id) i ON i.order_id = o.order_id
LEFT JOIN (SELECT order_id, sum(CAST(payment_value AS DECIMAL(18,2))) AS payment_value
           FROM order_payments GROUP BY order_id) p ON p.order_id = o.order_id
LEFT JOIN (SELECT order_id, CAST(sum(review_score) AS HUGEINT) AS s,
                  CAST(count(review_score) AS HUGEINT) AS n
           FROM order_reviews GROUP BY order_id) r ON r.order_id = o.order_id
