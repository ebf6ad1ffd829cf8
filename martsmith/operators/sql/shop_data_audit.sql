-- Raw shop records that break a rule, counted per rule and order.
WITH p AS (SELECT order_id, sum(CAST(round(payment_value * 100) AS HUGEINT)) AS c FROM order_payments GROUP BY 1),
i AS (SELECT order_id, sum(CAST(round(price * 100) AS HUGEINT) + CAST(round(freight_value * 100) AS HUGEINT)) AS c FROM order_items GROUP BY 1),
t AS (
    SELECT order_id, order_status AS s, order_purchase_timestamp AS a, order_approved_at AS b, order_delivered_carrier_date AS c,
           order_delivered_customer_date AS d
    FROM shop_orders
), f AS (
    SELECT 'order_without_customer' AS rule, order_id, NULL AS diff FROM shop_orders o
    WHERE NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.customer_id = o.customer_id)
    UNION ALL SELECT 'item_without_order', order_id, NULL FROM order_items WHERE order_id NOT IN (SELECT order_id FROM shop_orders)
    UNION ALL SELECT 'payment_without_order', order_id, NULL FROM order_payments WHERE order_id NOT IN (SELECT order_id FROM shop_orders)
    UNION ALL SELECT 'review_without_order', order_id, NULL FROM order_reviews WHERE order_id NOT IN (SELECT order_id FROM shop_orders)
    UNION ALL SELECT 'item_without_product', order_id, NULL FROM order_items WHERE product_id NOT IN (SELECT product_id FROM shop_products)
    UNION ALL SELECT 'item_without_seller', order_id, NULL FROM order_items WHERE seller_id NOT IN (SELECT seller_id FROM shop_sellers)
    UNION ALL SELECT 'order_without_payment', order_id, NULL FROM shop_orders WHERE order_id NOT IN (SELECT order_id FROM order_payments)
    UNION ALL SELECT 'delivered_without_time', order_id, NULL FROM t WHERE s = 'delivered' AND d IS NULL
    UNION ALL SELECT 'times_out_of_order', order_id, NULL FROM t WHERE b < a OR c < a OR c < b OR d < a OR d < b OR d < c
    UNION ALL SELECT 'payment_differs', o.order_id, p.c - i.c FROM shop_orders o JOIN p USING (order_id) JOIN i USING (order_id) WHERE p.c <> i.c
)
SELECT rule, order_id, count(*) AS rows, CAST(max(diff) AS DOUBLE) / 100 AS difference FROM f GROUP BY 1, 2
