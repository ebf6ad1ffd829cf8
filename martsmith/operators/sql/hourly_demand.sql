-- Trips, revenue, mean fare and duration per clock hour with trips.
WITH t AS (
    SELECT pickup_hour_ts, CAST(count(*) AS HUGEINT) AS n,
           CAST(sum(CAST(total_amount AS DECIMAL(18,2))) * 100 AS HUGEINT) AS rev_c,
           CAST(count(total_amount) AS HUGEINT) AS rev_n,
           CAST(sum(date_diff('microsecond', pickup_ts, dropoff_ts)) AS HUGEINT) AS us,
           CAST(count(date_diff('microsecond', pickup_ts, dropoff_ts)) AS HUGEINT) AS us_n
    FROM trip_fact GROUP BY pickup_hour_ts
)
SELECT pickup_hour_ts, CAST(pickup_hour_ts AS DATE) AS trip_date,
       CAST(hour(pickup_hour_ts) AS INTEGER) AS pickup_hour, CAST(n AS BIGINT) AS trips,
       CAST(rev_c AS DOUBLE) / 100 AS gross_revenue,
       CASE WHEN rev_n > 0 THEN CAST(sign(rev_c) * ((2 * abs(rev_c) + rev_n) // (2 * rev_n)) AS DOUBLE) / 100 END AS avg_fare,
       CASE WHEN us_n > 0 THEN CAST(sign(us) * ((200 * abs(us) + 60000000 * us_n) // (120000000 * us_n)) AS DOUBLE) / 100 END AS avg_duration_min
FROM t
