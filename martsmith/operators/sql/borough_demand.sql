-- Trips, revenue and trip share per pickup borough.
WITH t AS (
    SELECT pickup_borough, CAST(sum(trips) AS HUGEINT) AS n,
           CAST(sum(CAST(gross_revenue AS DECIMAL(18,2))) * 100 AS HUGEINT) AS rev_c
    FROM daily_borough_demand GROUP BY 1
), g AS (SELECT sum(n) AS total FROM t)
SELECT pickup_borough, CAST(n AS BIGINT) AS trips, CAST(rev_c AS DOUBLE) / 100 AS gross_revenue,
       CAST((20000 * n + total) // (2 * total) AS DOUBLE) / 100 AS trips_share_pct
FROM t, g
