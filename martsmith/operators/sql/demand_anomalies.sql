-- Trips per borough and clock hour against the usual level of that weekday and hour.
WITH t AS (
    SELECT coalesce(pickup_borough, 'Unknown') AS pickup_borough, pickup_hour_ts,
           regexp_extract(source_file, '_tripdata_(\d{4}-\d{2})\.parquet$', 1) AS file_month
    FROM trip_fact
), hours AS (
    SELECT unnest(generate_series(m, m + INTERVAL 1 MONTH - INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS pickup_hour_ts
    FROM (SELECT DISTINCT CAST(file_month || '-01' AS TIMESTAMP) AS m FROM t WHERE file_month <> '')
), boroughs AS (
    SELECT DISTINCT pickup_borough FROM t WHERE pickup_hour_ts IN (SELECT pickup_hour_ts FROM hours)
), n AS (
    SELECT pickup_borough, pickup_hour_ts, count(t.file_month) AS trips
    FROM boroughs CROSS JOIN hours LEFT JOIN t USING (pickup_borough, pickup_hour_ts)
    GROUP BY 1, 2
), q AS (
    SELECT pickup_borough, dayofweek(pickup_hour_ts) AS dow, hour(pickup_hour_ts) AS h,
           quantile_disc(trips, 0.25) AS q1, quantile_disc(trips, 0.5) AS q2, quantile_disc(trips, 0.75) AS q3
    FROM n GROUP BY 1, 2, 3
)
SELECT n.pickup_borough, n.pickup_hour_ts, n.trips, q.q2 AS expected_trips,
       CASE WHEN trips > q3 + 1.5 * (q3 - q1) THEN 'high' WHEN trips < q1 - 1.5 * (q3 - q1) THEN 'low' ELSE 'normal' END AS status
FROM n JOIN q ON q.pickup_borough = n.pickup_borough AND q.dow = dayofweek(n.pickup_hour_ts) AND q.h = hour(n.pickup_hour_ts)
