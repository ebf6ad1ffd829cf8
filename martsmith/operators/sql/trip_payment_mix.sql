-- Trips, trip share and revenue per payment label.
WITH t AS (
    SELECT payment_type_label, CAST(count(*) AS HUGEINT) AS n,
           CAST(COALESCE(sum(CAST(total_amount AS DECIMAL(18,2))), 0) * 100 AS HUGEINT) AS rev_c
    FROM trip_fact GROUP BY 1
), g AS (SELECT sum(n) AS total FROM t)
SELECT payment_type_label, CAST(n AS BIGINT) AS trips,
       CAST((20000 * n + total) // (2 * total) AS DOUBLE) / 100 AS trips_share_pct,
       CAST(rev_c AS DOUBLE) / 100 AS gross_revenue
FROM t, g
