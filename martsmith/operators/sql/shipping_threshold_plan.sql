-- Free-shipping thresholds: every delivered order is compared with every threshold, in cents.
WITH t AS (SELECT unnest(range(10, 1001, 10)) AS t), o AS (
    SELECT CAST(round(item_revenue * 100) AS BIGINT) AS v, CAST(round(freight_value * 100) AS BIGINT) AS f
    FROM order_fact WHERE order_status = 'delivered'
)
SELECT CAST(t AS INTEGER) AS threshold, count(v) FILTER (WHERE v >= 100 * t) AS qualifying_orders,
       CAST(coalesce(sum(f) FILTER (WHERE v >= 100 * t), 0) AS DOUBLE) / 100 AS freight_waived,
       count(v) FILTER (WHERE v < 100 * t AND 100 * t - v <= f) AS topup_orders,
       CAST(coalesce(sum(100 * t - v) FILTER (WHERE v < 100 * t AND 100 * t - v <= f), 0) AS DOUBLE) / 100 AS topup_revenue
FROM t LEFT JOIN o ON true GROUP BY t
