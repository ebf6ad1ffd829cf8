-- Payment value and share by type for delivered orders, from the raw tables.
WITH t AS (
    SELECT p.payment_type, CAST(sum(CAST(p.payment_value AS DECIMAL(18,2))) * 100 AS HUGEINT) AS v
    FROM order_payments p
    WHERE p.order_id IN (SELECT order_id FROM shop_orders WHERE order_status = 'delivered')
    GROUP BY 1
), g AS (SELECT sum(v) AS total FROM t)
SELECT payment_type, CAST(v AS DOUBLE) / 100 AS payment_value,
       CASE WHEN total <> 0 THEN CAST(sign(v) * sign(total) * ((20000 * abs(v) + abs(total)) // (2 * abs(total))) AS DOUBLE) / 100 END AS share_pct
FROM t, g
