-- Payment value, orders and mean whole order value per number of installments, delivered orders.
WITH p AS (
    SELECT p.order_id, p.payment_installments, CAST(round(p.payment_value * 100) AS HUGEINT) AS c
    FROM order_payments p WHERE p.order_id IN (SELECT order_id FROM shop_orders WHERE order_status = 'delivered')
), w AS (SELECT order_id, sum(c) AS whole FROM p GROUP BY order_id),
o AS (SELECT DISTINCT order_id, payment_installments FROM p),
m AS (SELECT payment_installments, count(*) AS n, CAST(sum(whole) AS HUGEINT) AS s FROM o JOIN w USING (order_id) GROUP BY 1),
v AS (SELECT payment_installments, sum(c) AS v FROM p GROUP BY 1)
SELECT payment_installments, CAST(v AS DOUBLE) / 100 AS payment_value, CAST(n AS BIGINT) AS orders,
       CAST((2 * s + n) // (2 * n) AS DOUBLE) / 100 AS avg_order_value
FROM m JOIN v USING (payment_installments)
