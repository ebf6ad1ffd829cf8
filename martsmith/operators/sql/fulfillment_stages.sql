-- Hours in each delivery stage per customer state; percentiles are values that occur.
WITH d AS (SELECT * FROM order_fact WHERE order_status = 'delivered'),
v AS (
    SELECT customer_state, 'approval' AS stage, date_diff('microsecond', purchase_ts, approved_ts) AS us FROM d
    UNION ALL SELECT customer_state, 'handover', date_diff('microsecond', approved_ts, carrier_ts) FROM d
    UNION ALL SELECT customer_state, 'transit', date_diff('microsecond', carrier_ts, delivered_ts) FROM d
    UNION ALL SELECT customer_state, 'total', date_diff('microsecond', purchase_ts, delivered_ts) FROM d
), t AS (
    SELECT customer_state, stage, CAST(count(*) AS HUGEINT) AS n, CAST(sum(us) AS HUGEINT) AS s,
           CAST(quantile_disc(us, 0.5) AS HUGEINT) AS m, CAST(quantile_disc(us, 0.9) AS HUGEINT) AS p
    FROM v WHERE us IS NOT NULL GROUP BY 1, 2
)
SELECT customer_state, stage, CAST(n AS BIGINT) AS orders,
       CAST(sign(s) * ((200 * abs(s) + n * 3600000000) // (2 * n * 3600000000)) AS DOUBLE) / 100 AS avg_hours,
       CAST(sign(m) * ((200 * abs(m) + 3600000000) // 7200000000) AS DOUBLE) / 100 AS median_hours,
       CAST(sign(p) * ((200 * abs(p) + 3600000000) // 7200000000) AS DOUBLE) / 100 AS p90_hours
FROM t
