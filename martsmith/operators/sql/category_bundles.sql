-- Pairs of categories in one delivered order and their lift over chance.
WITH r AS (
    SELECT order_id, category, CAST(round(category_revenue * 100) AS HUGEINT) AS c FROM order_category_bridge
    WHERE order_id IN (SELECT order_id FROM order_fact WHERE order_status = 'delivered')
), k AS (SELECT category, CAST(count(*) AS HUGEINT) AS n FROM r GROUP BY 1),
p AS (
    SELECT a.category AS category_a, b.category AS category_b, CAST(count(*) AS HUGEINT) AS n, sum(a.c + b.c) AS c
    FROM r a JOIN r b ON a.order_id = b.order_id AND a.category < b.category GROUP BY 1, 2
), x AS (
    SELECT p.*, a.n AS na, b.n AS nb, (SELECT count(DISTINCT order_id) FROM r) AS total
    FROM p JOIN k a ON a.category = category_a JOIN k b ON b.category = category_b
)
SELECT category_a, category_b, CAST(n AS BIGINT) AS orders_together, CAST(na AS BIGINT) AS orders_a, CAST(nb AS BIGINT) AS orders_b,
       CAST((200 * n * total + na * nb) // (2 * na * nb) AS DOUBLE) / 100 AS lift, CAST(c AS DOUBLE) / 100 AS revenue_together
FROM x
