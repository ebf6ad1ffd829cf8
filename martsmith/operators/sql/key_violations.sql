-- NULL or repeated key values in the order fact and the raw shop tables.
SELECT 'fact_order' AS table_name, CAST(order_id AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS rows
FROM order_fact GROUP BY order_id HAVING count(*) > 1 OR order_id IS NULL
UNION ALL
SELECT 'shop_orders', CAST(order_id AS VARCHAR), CAST(count(*) AS BIGINT)
FROM shop_orders GROUP BY order_id HAVING count(*) > 1 OR order_id IS NULL
UNION ALL
SELECT 'shop_customers', CAST(customer_id AS VARCHAR), CAST(count(*) AS BIGINT)
FROM shop_customers GROUP BY customer_id HAVING count(*) > 1 OR customer_id IS NULL
UNION ALL
SELECT 'shop_products', CAST(product_id AS VARCHAR), CAST(count(*) AS BIGINT)
FROM shop_products GROUP BY product_id HAVING count(*) > 1 OR product_id IS NULL
UNION ALL
SELECT 'order_reviews', CAST(review_id AS VARCHAR), CAST(count(*) AS BIGINT)
FROM order_reviews GROUP BY review_id HAVING count(*) > 1 OR review_id IS NULL
