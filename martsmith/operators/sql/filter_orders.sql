-- The dashboard's preset order slice.
SELECT f.* FROM order_fact f
WHERE f.purchase_ts >= TIMESTAMP '2023-01-01 00:00:00'
  AND f.purchase_ts < TIMESTAMP '2024-01-01 00:00:00'
  AND f.customer_state IN ('QA', 'RB')
  AND f.order_id IN (SELECT order_id FROM order_category_bridge
                     WHERE category IN ('home_comfort', 'unknown'))
