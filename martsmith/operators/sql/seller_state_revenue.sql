-- Item revenue, freight, orders and active sellers per seller state, delivered orders only.
WITH l AS (
    SELECT i.order_id, i.seller_id, COALESCE(s.seller_state, 'unknown') AS seller_state,
           CAST(i.price AS DECIMAL(18,2)) AS price, CAST(i.freight_value AS DECIMAL(18,2)) AS freight
    FROM order_items i
    LEFT JOIN shop_sellers s ON s.seller_id = i.seller_id
    WHERE i.order_id IN (SELECT order_id FROM order_fact WHERE order_status = 'delivered')
)
SELECT seller_state, CAST(sum(price) AS DOUBLE) AS item_revenue, CAST(sum(freight) AS DOUBLE) AS freight_value,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders, CAST(count(DISTINCT seller_id) AS BIGINT) AS sellers
FROM l GROUP BY seller_state
