-- Directed routes by zone and borough name with at least 200 trips.
WITH t AS (
    SELECT COALESCE(pickup_zone, 'Unknown') AS pickup_zone, COALESCE(dropoff_zone, 'Unknown') AS dropoff_zone,
           COALESCE(pickup_borough, 'Unknown') AS pickup_borough, COALESCE(dropoff_borough, 'Unknown') AS dropoff_borough,
           CAST(count(*) AS HUGEINT) AS n,
           CAST(sum(CAST(total_amount AS DECIMAL(18,2))) * 100 AS HUGEINT) AS rev_c,
           CAST(count(total_amount) AS HUGEINT) AS rev_n,
           CAST(sum(date_diff('microsecond', pickup_ts, dropoff_ts)) AS HUGEINT) AS us,
           CAST(count(date_diff('microsecond', pickup_ts, dropoff_ts)) AS HUGEINT) AS us_n
    FROM trip_fact GROUP BY 1, 2, 3, 4
)
SELECT pickup_zone, dropoff_zone, pickup_borough, dropoff_borough, CAST(n AS BIGINT) AS trips,
       CASE WHEN rev_n > 0 THEN CAST(sign(rev_c) * ((2 * abs(rev_c) + rev_n) // (2 * rev_n)) AS DOUBLE) / 100 END AS avg_fare,
       CASE WHEN us_n > 0 THEN CAST(sign(us) * ((200 * abs(us) + 60000000 * us_n) // (120000000 * us_n)) AS DOUBLE) / 100 END AS avg_duration_min
FROM t WHERE n >= 200
