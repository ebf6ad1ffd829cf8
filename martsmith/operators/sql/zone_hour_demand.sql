-- Trips, revenue and mean duration per pickup zone, borough and hour of day.
WITH t AS (
    SELECT COALESCE(pickup_zone, 'Unknown') AS pickup_zone, COALESCE(pickup_borough, 'Unknown') AS pickup_borough,
           pickup_hour, CAST(count(*) AS HUGEINT) AS n,
           CAST(sum(CAST(total_amount AS DECIMAL(18,2))) * 100 AS HUGEINT) AS rev_c,
           CAST(sum(date_diff('microsecond', pickup_ts, dropoff_ts)) AS HUGEINT) AS us,
           CAST(count(date_diff('microsecond', pickup_ts, dropoff_ts)) AS HUGEINT) AS us_n
    FROM trip_fact GROUP BY 1, 2, 3
)
SELECT pickup_zone, pickup_borough, pickup_hour, CAST(n AS BIGINT) AS trips, CAST(rev_c AS DOUBLE) / 100 AS gross_revenue,
       CASE WHEN us_n > 0 THEN CAST(sign(us) * ((200 * abs(us) + 60000000 * us_n) // (120000000 * us_n)) AS DOUBLE) / 100 END AS avg_duration_min
FROM t
