-- Rows loaded per raw shop table.
SELECT 'shop_orders' AS table_name, CAST(count(*) AS BIGINT) AS rows, 'loaded' AS status FROM shop_orders
UNION ALL SELECT 'shop_customers', CAST(count(*) AS BIGINT), 'loaded' FROM shop_customers
UNION ALL SELECT 'order_items', CAST(count(*) AS BIGINT), 'loaded' FROM order_items
UNION ALL SELECT 'order_payments', CAST(count(*) AS BIGINT), 'loaded' FROM order_payments
UNION ALL SELECT 'order_reviews', CAST(count(*) AS BIGINT), 'loaded' FROM order_reviews
UNION ALL SELECT 'shop_products', CAST(count(*) AS BIGINT), 'loaded' FROM shop_products
UNION ALL SELECT 'category_names', CAST(count(*) AS BIGINT), 'loaded' FROM category_names
UNION ALL SELECT 'shop_sellers', CAST(count(*) AS BIGINT), 'loaded' FROM shop_sellers
