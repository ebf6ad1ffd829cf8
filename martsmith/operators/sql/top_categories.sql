-- Item revenue and delivered orders per category.
SELECT b.category,
       CAST(sum(CAST(b.category_revenue AS DECIMAL(18,2))) AS DOUBLE) AS revenue,
       CAST(count(DISTINCT b.order_id) AS BIGINT) AS orders
FROM order_category_bridge b
WHERE b.order_id IN (SELECT order_id FROM order_fact WHERE order_status = 'delivered')
GROUP BY b.category
