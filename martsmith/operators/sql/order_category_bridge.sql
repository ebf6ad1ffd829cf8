-- Item price per order and category: English name, else own name, else 'unknown'.
SELECT i.order_id,
       COALESCE(n.product_category_name_english, p.product_category_name, 'unknown') AS category,
       CAST(sum(CAST(i.price AS DECIMAL(18,2))) AS DOUBLE) AS category_revenue
FROM order_items i
LEFT JOIN shop_products p ON p.product_id = i.product_id
LEFT JOIN category_names n ON n.product_category_name = p.product_category_name
GROUP BY 1, 2
