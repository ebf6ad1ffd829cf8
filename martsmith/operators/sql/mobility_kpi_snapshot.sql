-- Headline trip KPIs over all fact rows.
WITH t AS (
    SELECT CAST(count(*) AS HUGEINT) AS n,
           CAST(sum(CAST(total_amount AS DECIMAL(18,2))) * 100 AS HUGEINT) AS tot_c,
           CAST(count(total_amount) AS HUGEINT) AS tot_n,
           CAST(sum(CAST(trip_distance AS DECIMAL(18,2))) * 100 AS HUGEINT) AS dist_c,
           CAST(count(trip_distance) AS HUGEINT) AS dist_n,
           CAST(sum(date_diff('microsecond', pickup_ts, dropoff_ts)) AS HUGEINT) AS us,
           CAST(count(date_diff('microsecond', pickup_ts, dropoff_ts)) AS HUGEINT) AS us_n,
           CAST(count(*) FILTER (WHERE payment_type_label = 'Credit card') AS HUGEINT) AS card,
           CAST(sum(CASE WHEN fare_amount > 0 THEN CAST(CAST(tip_amount AS DECIMAL(18,2)) AS DECIMAL(38,18)) / CAST(fare_amount AS DECIMAL(18,2)) END) * 1e18 AS HUGEINT) AS tip_r,
           CAST(count(CASE WHEN fare_amount > 0 THEN 1 END) AS HUGEINT) AS tip_n,
           CAST(count(DISTINCT trip_date) AS HUGEINT) AS days
    FROM trip_fact
)
SELECT CAST(n AS BIGINT) AS total_trips,
       CASE WHEN tot_n > 0 THEN CAST(sign(tot_c) * ((2 * abs(tot_c) + tot_n) // (2 * tot_n)) AS DOUBLE) / 100 END AS avg_total_fare,
       CASE WHEN dist_n > 0 THEN CAST(sign(dist_c) * ((2 * abs(dist_c) + dist_n) // (2 * dist_n)) AS DOUBLE) / 100 END AS avg_trip_distance,
       CASE WHEN us_n > 0 THEN CAST(sign(us) * ((200 * abs(us) + 60000000 * us_n) // (120000000 * us_n)) AS DOUBLE) / 100 END AS avg_trip_duration_min,
       CASE WHEN n > 0 THEN CAST((20000 * card + n) // (2 * n) AS DOUBLE) / 100 END AS credit_card_share_pct,
       CASE WHEN tip_n > 0 THEN CAST(sign(tip_r) * ((20000 * abs(tip_r) + tip_n * CAST(1e18 AS HUGEINT)) // (2 * tip_n * CAST(1e18 AS HUGEINT))) AS DOUBLE) / 100 END AS avg_tip_pct_on_fare,
       CASE WHEN days > 0 THEN CAST((200 * n + days) // (2 * days) AS DOUBLE) / 100 END AS avg_daily_trips
FROM t
